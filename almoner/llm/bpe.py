"""Encode text to token ids and decode it, using a byte-level BPE tokenizer JSON definition.

Ids come from the backtracking encoder and match the ``tokenizers`` library run without added
special tokens, truncation or padding. They are stored in the format training jobs read: one binary
value per text, packed as little-endian uint32. Decoding copies from a single buffer of token bytes
using an offset table.
"""

import json
import os
import re
import struct
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tokenizers
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from almoner.llm.backtracking import BacktrackingEncoder
from almoner.llm.tasks import (
    Columns,
    build_list_array,
    clean_text_column,
    with_arrow_columns,
)
from almoner.llm.words import split_words

# Each task caches token ids for up to this many words, then clears its cache.
MAX_CACHED_WORDS = 690_000
MAX_CACHED_WORD_LENGTH = 24

# Vocabularies map printable Latin-1 bytes to themselves and all other bytes to U+0100 onward.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_BYTE_TO_SYMBOL = {byte: byte for byte in _PRINTABLE_BYTES} | {
    byte: 0x100 + n
    for n, byte in enumerate(sorted(set(range(0x100)) - set(_PRINTABLE_BYTES)))
}
_SYMBOL_TO_BYTE = {symbol: byte for byte, symbol in _BYTE_TO_SYMBOL.items()}

# Code point offset added to a word's last symbol when the vocabulary has an end-of-word suffix.
_END_OF_WORD_OFFSET = 0x400

# Normalizer and pre-tokenizer steps of a tokenizer that lowercases text and drops whitespace.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
_pre_tokenize = regex.compile(_WORD_PATTERN).findall

# Latin text is already in NFC, and all Unicode versions classify and lowercase it the same way.
_NON_LATIN_PATTERN = f"[^\\x00-{chr(0x24F)}]"


def read_tokenizer(name: str, folder: str | None = None) -> str:
    """Read a tokenizer JSON definition from ``folder``, which defaults to $TOKENIZER_DIR."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


def encode_texts(
    documents: DataFrame,
    tokenizer: str,
    text_column: str = "text",
    decode: bool = False,
) -> DataFrame:
    """Tokenize each full text, adding ``token_ids``, ``n_tokens`` and optionally ``decoded``.

    ``tokenizer`` is a definition from ``read_tokenizer``. A special token that appears literally in
    a text is encoded as its own id. Null or empty text yields no tokens. Duplicate rows get
    identical results, existing output columns are overwritten, and empty input gives empty output.
    """
    task_codec = _TaskScopedCodec(
        documents.sparkSession.sparkContext.broadcast(tokenizer)
    )

    def encode_batch(texts: pa.Array) -> Columns:
        ids = task_codec.codec.encode(texts)
        columns = [ids, pc.binary_length(ids).to_numpy().astype(np.int64) // 4]
        return [*columns, task_codec.codec.decode(ids)] if decode else columns

    schema = "token_ids BINARY, n_tokens BIGINT" + (
        ", decoded STRING" if decode else ""
    )
    return with_arrow_columns(
        documents, clean_text_column(text_column), schema, encode_batch
    )


def decode_tokens(
    df: DataFrame, tokenizer: str, ids_column: str = "token_ids"
) -> DataFrame:
    """Decode packed token ids, including special tokens, adding or overwriting ``decoded``.

    If the tokenizer defines no decoder, the raw token strings are joined with spaces. Null decodes
    to an empty string, and out-of-vocabulary ids are skipped.
    """
    task_codec = _TaskScopedCodec(df.sparkSession.sparkContext.broadcast(tokenizer))
    ids = coalesce(col(ids_column), lit(b""))
    return with_arrow_columns(
        df, ids, "decoded STRING", lambda v: [task_codec.codec.decode(v)]
    )


class Codec:
    """Batch encoder and decoder for Arrow arrays, built from a tokenizer definition."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        _validate_tokenizer_spec(spec)
        model = spec["model"]
        vocabulary = model["vocab"]
        self._suffix = model.get("end_of_word_suffix")
        merges = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        self._encoder = BacktrackingEncoder(
            {token_id: self._spelling(token) for token, token_id in vocabulary.items()},
            [(vocabulary[a], vocabulary[b], vocabulary[a + b]) for a, b in merges],
        )
        self._special = {
            added["content"]: added["id"] for added in spec["added_tokens"]
        }
        special_pattern = (
            "|".join(map(re.escape, sorted(self._special, key=len, reverse=True)))
            or "(?!)"
        )
        self._split_special = re.compile(f"({special_pattern})").split
        self._is_unusual = re.compile(f"{_NON_LATIN_PATTERN}|{special_pattern}").search
        self._by_words = _steps(spec) == _WORD_NORMALIZERS
        self._known: dict[str, bytes] = {}
        # Use only the library's normalizer and pre-tokenizer, for their Unicode tables.
        without_merges = {
            "model": {**model, "vocab": {}, "merges": []},
            "added_tokens": [],
        }
        self._steps = tokenizers.Tokenizer.from_str(json.dumps(spec | without_merges))

        self._decodes_bytes = spec["decoder"] is not None
        table = [None] * (max([*vocabulary.values(), *self._special.values()]) + 1)
        for token, token_id in vocabulary.items():
            as_bytes = self._decodes_bytes and token not in self._special
            table[token_id] = (
                token.translate(_SYMBOL_TO_BYTE).encode("latin-1")
                if as_bytes
                else token
            )
        for token, token_id in self._special.items():
            table[token_id] = token
        # An Arrow binary array serves as the offset table: contiguous bytes plus per-token offsets.
        self._table = pa.array([*table, None], pa.binary())

    def encode(self, texts: pa.Array) -> pa.Array:
        if not self._by_words:
            return pa.array(map(self._encode_text, texts.to_pylist()), pa.binary())
        words = split_words(texts)
        get_cached = self._known.get
        ids = [
            get_cached(word) or self._encode_word(word) for word in words.spellings()
        ]
        ordered_ids = pa.array(ids, pa.binary()).take(words.codes)
        return pc.binary_join(build_list_array(ordered_ids, words.lengths), b"")

    def decode(self, packed_ids: pa.Array) -> pa.Array:
        ids = np.frombuffer(b"".join(packed_ids.to_pylist()), "<u4")
        lengths = pc.binary_length(packed_ids).to_numpy() // 4
        tokens = self._table.take(np.minimum(ids, len(self._table) - 1))
        if tokens.null_count:
            row_idx = np.repeat(np.arange(len(packed_ids)), lengths)[
                np.array(tokens.is_valid())
            ]
            tokens = tokens.drop_null()
            lengths = np.bincount(row_idx, minlength=len(packed_ids))
        joined = pc.binary_join(
            build_list_array(tokens, lengths), b"" if self._decodes_bytes else b" "
        )
        if self._decodes_bytes:
            return pa.array(
                [text.decode(errors="replace") for text in joined.to_pylist()]
            )
        return joined.view(pa.string())

    def _encode_word(self, word: str) -> bytes:
        """Encode one whitespace-delimited word, for tokenizers that discard whitespace."""
        if self._is_unusual(word):
            return self._remember(word, self._encode_text(word))
        get_cached = self._known.get
        pieces = _pre_tokenize(word.lower())
        return b"".join(
            [get_cached(piece) or self._encode_piece(piece) for piece in pieces]
        )

    def _encode_piece(self, piece: str) -> bytes:
        symbols = piece.encode().decode("latin-1").translate(_BYTE_TO_SYMBOL)
        return self._remember(piece, self._encode_symbols(symbols))

    def _encode_text(self, text: str) -> bytes:
        normalizer = self._steps.normalizer
        pre_tokenizer = self._steps.pre_tokenizer
        ids = []
        for part in self._split_special(text):
            if part in self._special:
                ids.append(struct.pack("<I", self._special[part]))
            elif part:
                normalized = normalizer.normalize_str(part) if normalizer else part
                ids += (
                    self._encode_symbols(word)
                    for word, _ in pre_tokenizer.pre_tokenize_str(normalized)
                )
        return b"".join(ids)

    def _encode_symbols(self, symbols: str) -> bytes:
        ids = self._encoder.encode(
            _mark_end_of_word(symbols) if self._suffix else symbols
        )
        return struct.pack(f"<{len(ids)}I", *ids)

    def _remember(self, word: str, ids: bytes) -> bytes:
        if len(self._known) >= MAX_CACHED_WORDS:
            self._known.clear()
        if len(word) <= MAX_CACHED_WORD_LENGTH:
            self._known[word] = ids
        return ids

    def _spelling(self, token: str) -> str:
        ends_word = self._suffix and token.endswith(self._suffix)
        return (
            _mark_end_of_word(token.removesuffix(self._suffix)) if ends_word else token
        )


@dataclass
class _TaskScopedCodec:
    """A lazily built, per-task codec, so that idle workers do not retain its word cache."""

    definition: Broadcast

    @cached_property
    def codec(self) -> Codec:
        return Codec(self.definition.value)


def _mark_end_of_word(symbols: str) -> str:
    return symbols[:-1] + chr(ord(symbols[-1]) + _END_OF_WORD_OFFSET)


def _steps(spec: dict) -> list[dict]:
    """Return the spec's normalizers followed by its pre-tokenizers."""
    stages = [
        (spec["normalizer"], "normalizers"),
        (spec["pre_tokenizer"], "pretokenizers"),
    ]
    return [step for stage, key in stages if stage for step in stage.get(key, [stage])]


def _validate_tokenizer_spec(spec: dict) -> None:
    model = spec["model"]
    unsupported = list(
        map(model.get, ("dropout", "continuing_subword_prefix", "ignore_merges"))
    )
    for added in spec["added_tokens"]:
        unsupported += [added["single_word"], added["lstrip"], added["rstrip"]]
        unsupported += [
            added["normalized"] and spec["normalizer"],
            len(added["content"].split()) > 1,
        ]
    is_byte_level = any(step["type"] == "ByteLevel" for step in _steps(spec))
    decoder = spec["decoder"] and spec["decoder"]["type"]
    if (
        model.get("type", "BPE") != "BPE"
        or not is_byte_level
        or decoder not in (None, "ByteLevel")
    ):
        raise ValueError("only byte-level BPE tokenizers are supported")
    if any(unsupported):
        raise ValueError(
            "dropout, subword prefixes and options of added tokens are not supported"
        )
