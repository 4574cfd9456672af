import hashlib
import random
import struct
import sys

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from almoner.llm import jobs
from almoner.llm.backtracking import BacktrackingEncoder
from almoner.llm.bpe import Codec, decode_tokens, encode_texts, read_tokenizer
from tests.llm.support import EDGE_CASE_DOCUMENTS, read_rows
from tests.support import assert_same_rows, collect_sorted_tuples

# Synthetic fragments that exercise edge cases in normalization, pre-tokenization and merging.
EDGE_CASE_FRAGMENTS = [
    *"aAbez019 \t\n'sSt.,!<>/|éÉßİΣσς²½ǅ中💧",
    *map(
        chr,
        [0, 0x1C, 0x1F, 0x85, 0xA0, 0xAD, 0x301, 0x30C, 0x200B, 0x2028, 0x3000, 0xFEFF],
    ),
    *(
        "'ll",
        "'RE",
        "</w>",
        "<|endoftext|>",
        "<|startoftext|>",
        "<|ENDOFTEXT|>",
        "the",
        "aaaa",
    ),
]


def packed(ids):
    return struct.pack(f"<{len(ids)}I", *ids)


def test_backtracking_matches_naive_bpe_for_random_merge_lists():
    rng = random.Random(1)
    for _ in range(150):
        tokens, merges = list("abc"), []
        while len(merges) < 25:
            left, right = (rng.randrange(rng.choice([3, len(tokens)])) for _ in "lr")
            if tokens[left] + tokens[right] not in tokens:
                merges.append((left, right, len(tokens)))
                tokens.append(tokens[left] + tokens[right])
        encoder = BacktrackingEncoder(dict(enumerate(tokens)), merges)
        for _ in range(40):
            word = "".join(rng.choices(tokens, k=rng.randint(1, 6)))
            expected = "".join(f"({tokens.index(symbol)})" for symbol in word)
            for left, right, token in merges:
                expected = expected.replace(f"({left})({right})", f"({token})")
            assert "".join(f"({token})" for token in encoder.encode(word)) == expected


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encode_and_decode_match_tokenizers_library(name):
    rng = random.Random(2)
    texts = [
        "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randrange(12)))
        for _ in range(4000)
    ]
    code_points = [*range(0x600), *rng.sample(range(0xE000, sys.maxunicode // 8), 1500)]
    texts += [
        f"a{chr(code_point)}1 {chr(code_point)}'s .{chr(code_point)}"
        for code_point in code_points
    ]
    texts += ["a" * 50_001, "ab" * 20_000, "!" * 30_000]
    codec = Codec(read_tokenizer(name))
    reference = Tokenizer.from_str(read_tokenizer(name))
    expected = [
        encoding.ids
        for encoding in reference.encode_batch(texts, add_special_tokens=False)
    ]
    ids = codec.encode(pa.array(texts))
    assert_same_rows(zip(texts, ids.to_pylist()), zip(texts, map(packed, expected)))
    assert codec.decode(ids).to_pylist() == reference.decode_batch(expected, False)


def test_token_digests_job_matches_tokenizers_library(spark, sample):
    reference = Tokenizer.from_str(read_tokenizer(jobs.TOKENIZER_FILE))

    def compute_digests(row):
        ids = reference.encode(row["text"] or "", add_special_tokens=False).ids
        payloads = (
            packed(ids),
            reference.decode(ids, skip_special_tokens=False).encode(),
        )
        return (
            row["doc_id"],
            len(ids),
            *(hashlib.sha256(data).hexdigest() for data in payloads),
        )

    expected = map(compute_digests, read_rows(sample, "documents"))
    assert_same_rows(collect_sorted_tuples(jobs.token_digests(spark, sample)), expected)


def test_byte_level_bpe_round_trips_edge_case_documents(odd_documents, no_documents):
    tokenizer = read_tokenizer("byte_bpe_50k.json")
    encoded_df = encode_texts(odd_documents, tokenizer)
    assert encoded_df.columns == odd_documents.columns
    actual = collect_sorted_tuples(
        decode_tokens(encoded_df, tokenizer), "doc_id", "decoded", "n_tokens = 0"
    )
    assert_same_rows(
        actual, [(row[0], row[1] or "", not row[1]) for row in EDGE_CASE_DOCUMENTS]
    )
    assert encode_texts(no_documents, tokenizer).isEmpty()


def test_decode_treats_null_as_empty_and_skips_unknown_ids(frame):
    tokens_df = frame("token_ids BINARY", [(None,), (packed([0, 2**32 - 1, 256]),)])
    decoded_df = decode_tokens(tokens_df, read_tokenizer(jobs.TOKENIZER_FILE))
    assert collect_sorted_tuples(decoded_df, "decoded") == [("",), ("! !</w>",)]
