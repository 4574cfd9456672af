"""Tokenize batches of text into dictionary-encoded arrays, so each distinct word is processed once."""

import sys
import unicodedata
from functools import cache
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# 2^64 divided by the golden ratio: an odd multiplier that mixes low bits into high bits.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Bags(NamedTuple):
    """Sparse bag-of-words counts: occurrences of each item per text, sorted by text, then item."""

    text: np.ndarray
    item: np.ndarray
    times: np.ndarray

    @classmethod
    def of(cls, text_ids: np.ndarray, item_ids: np.ndarray) -> "Bags":
        pairs, counts = np.unique(
            text_ids.astype(np.int64) << 32 | item_ids, return_counts=True
        )
        return cls(pairs >> 32, pairs & 0xFFFFFFFF, counts)


class TokenizedTexts(NamedTuple):
    """All tokens in order, as ``codes`` into ``vocabulary``, with the token count of each text."""

    vocabulary: pa.Array
    codes: np.ndarray
    lengths: np.ndarray

    def spellings(self) -> list[str]:
        return self.vocabulary.to_numpy(zero_copy_only=False).tolist()

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word in the vocabulary."""
        word_bytes = self.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64)

    def texts(self) -> np.ndarray:
        """Return the index of the text that each token belongs to."""
        return np.repeat(np.arange(len(self.lengths)), self.lengths)

    def bags(self) -> Bags:
        return Bags.of(self.texts(), self.codes)


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Tokenize texts on ASCII whitespace."""
    trimmed = pc.ascii_trim_whitespace(texts)
    tokens = pc.ascii_split_whitespace(pc.if_else(pc.equal(trimmed, ""), None, trimmed))
    encoded = tokens.flatten().dictionary_encode()
    lengths = pc.list_value_length(tokens).fill_null(0).to_numpy()
    return TokenizedTexts(encoded.dictionary, encoded.indices.to_numpy(), lengths)


def split_letter_words(texts: pa.Array) -> TokenizedTexts:
    """Tokenize texts into lowercase runs of Unicode letters and combining marks."""
    table = _letter_table()
    normalized = [
        table.take(code_points(text)).tobytes().decode("utf-32-le").encode()
        for text in texts.to_pylist()
    ]
    return split_words(pa.array(normalized, pa.binary()).view(pa.string()))


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's distinct ``width``-word shingles as sorted 64-bit hashes.

    Only ASCII letters are lowercased. A text with fewer than ``width`` words yields one shingle of
    all its words; a text with no words yields none.
    """
    words = split_words(pc.ascii_lower(texts))
    hashes = words.hashes()[words.codes]
    ngram_hashes = [hashes]
    for offset in range(1, width):
        prefix_hashes = ngram_hashes[-1][:-1]
        ngram_hashes.append(
            (prefix_hashes ^ prefix_hashes >> np.uint64(32)) * HASH_MULTIPLIER
            + hashes[offset:]
        )
    sets = []
    for start, end in pairwise([0, *np.cumsum(words.lengths).tolist()]):
        offset = max(min(width, end - start) - 1, 0)
        shingles = np.sort(ngram_hashes[offset][start : end - offset].view(np.int64))
        is_new = np.ones(len(shingles), bool)
        is_new[1:] = shingles[1:] != shingles[:-1]
        sets.append(shingles[is_new])
    return sets


@cache
def _letter_table() -> np.ndarray:
    """Build a code point table that lowercases letters and marks and maps the rest to a space."""
    characters = map(chr, range(sys.maxunicode + 1))
    normalized = (
        c.lower()[0] if unicodedata.category(c)[0] in "LM" else " " for c in characters
    )
    return np.fromiter(map(ord, normalized), "<u4")
