import math
import random
import re
from collections import Counter, defaultdict
from zlib import crc32

import numpy as np
import pytest
from pyarrow.fs import LocalFileSystem, SubTreeFileSystem
from pyspark.errors import PythonException

from almoner.llm import kneser_ney, ngram_counts
from almoner.llm.hash_arrays import (
    ShardedHashTable,
    Rows,
    HashRuns,
    pack_rows,
    packet_bounds,
    unpack_rows,
)
from almoner.llm.jobs import document_perplexities
from almoner.llm.kneser_ney import fit_ngram_model, read_ngram_model, score_texts
from tests.llm.support import DOCUMENTS_SCHEMA, EDGE_CASE_DOCUMENTS, prose, read_rows
from tests.support import losing_machines, get_query_plan, collect_sorted_tuples


def tokenize(text):
    return [*re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower()), "end"]


def extract_ngrams(text, order):
    tokens = ["start"] * (order - 1) + tokenize(text)
    return zip(*(tokens[i:] for i in range(order)))


class ReferenceModel:
    """Textbook modified Kneser-Ney model, backed by dictionaries keyed by token tuples."""

    def __init__(self, texts, order):
        self.order = order
        self.uses = Counter(t for text in texts for t in tokenize(text))
        self.kept = Counter()
        self.total = Counter()
        self.freed = defaultdict(float)
        counts = Counter(
            ngram for text in texts for ngram in extract_ngrams(text, order)
        )
        for _ in range(order):
            n = Counter(counts.values())
            discounts = [0.5, 1, 1.5]
            if all(n[k] for k in (1, 2, 3, 4)):
                y = n[1] / (n[1] + 2 * n[2])
                estimates = [k - (k + 1) * y * n[k + 1] / n[k] for k in (1, 2, 3)]
                discounts = estimates if min(estimates) > 0 else discounts
            for ngram, count in counts.items():
                self.kept[ngram] = count - discounts[min(count, 3) - 1]
                self.freed[ngram[:-1]] += discounts[min(count, 3) - 1]
                self.total[ngram[:-1]] += count
            counts = Counter(ngram[1:] for ngram in counts)

    def chance(self, ngram):
        if not ngram:
            return 1 / (len(self.uses) + 1)
        backoff_prob = self.chance(ngram[1:])
        total = self.total[ngram[:-1]]
        return (
            (self.kept[ngram] + self.freed[ngram[:-1]] * backoff_prob) / total
            if total
            else backoff_prob
        )

    def scores(self, text):
        token_counts = [self.uses[token] for token in tokenize(text)]
        smoothed_total = self.uses.total() + 0.5 * (len(self.uses) + 1)
        unigram_score = math.fsum(
            math.log10((count + 0.5) / smoothed_total) for count in token_counts
        )
        score = math.fsum(
            math.log10(self.chance(ngram)) for ngram in extract_ngrams(text, self.order)
        )
        return len(token_counts), np.count_nonzero(token_counts), unigram_score, score


def assert_scores_match_reference(scored_df, rows, reference):
    actual = collect_sorted_tuples(
        scored_df, "doc_id", "n_tokens", "n_known", "base_score", "score"
    )
    expected = [(row[0], *reference.scores(row[1])) for row in rows]
    expected.sort(key=lambda row: (row[0] is not None, row))
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    np.testing.assert_allclose(
        [row[3:] for row in actual], [row[3:] for row in expected], 1e-9
    )


def generate_corpus(seed, size):
    """Generate (doc_id, text) rows heavily skewed toward one bigram, with some duplicate texts."""
    rng = random.Random(seed)
    texts = [f"{prose(seed + n, n % 40)} {'Of THE ' * (n % 20)}" for n in range(size)]
    return list(enumerate(texts + rng.choices(texts, k=size // 4)))


@pytest.fixture
def huge(monkeypatch):
    """Lower the size limits to force many shards, with counting and lookups run in batches."""
    monkeypatch.setattr(kneser_ney, "TOKENS_PER_SHARD", 1_000)
    monkeypatch.setattr(kneser_ney, "MAPPED_BYTES", 0)
    monkeypatch.setattr(ngram_counts, "TOKENS_PER_WAVE", 2_000)


def test_job_matches_reference_and_beats_unigram_baseline_on_holdout(spark, sample):
    rows = [(row["doc_id"], row["text"]) for row in read_rows(sample, "documents")]
    holdout_ids = {doc_id for doc_id, _ in rows if crc32(str(doc_id).encode()) % 5 == 1}
    reference = ReferenceModel(
        [text for doc_id, text in rows if doc_id not in holdout_ids], order=3
    )
    scored_df = document_perplexities(spark, sample)
    assert_scores_match_reference(scored_df, rows, reference)
    holdout_rows = scored_df.filter("held_out").collect()
    assert {row.doc_id for row in holdout_rows} == holdout_ids
    assert {row.train_tokens for row in holdout_rows} == {reference.uses.total()}
    assert sum(row.score for row in holdout_rows) > sum(
        row.base_score for row in holdout_rows
    )


@pytest.mark.parametrize("order", [1, 2, 5])
def test_scores_match_reference_for_each_order(frame, order):
    train_rows = generate_corpus(0, 200)
    rows = generate_corpus(150, 100)
    scored_df = score_texts(
        frame(DOCUMENTS_SCHEMA, rows),
        fit_ngram_model(frame(DOCUMENTS_SCHEMA, train_rows), order),
    )
    assert_scores_match_reference(
        scored_df, rows, ReferenceModel([text for _, text in train_rows], order)
    )
    assert "Exchange" not in get_query_plan(scored_df)


def test_sharding_and_batching_do_not_change_scores(frame, huge):
    train_rows = generate_corpus(0, 200)
    rows = [*generate_corpus(150, 100), (None, None), (None, "of"), (1, "of")]
    model = fit_ngram_model(frame(DOCUMENTS_SCHEMA, train_rows).repartition(3))
    assert model.counts.shard_bits > 3
    scored_df = score_texts(frame(DOCUMENTS_SCHEMA, rows).repartition(2), model)
    assert_scores_match_reference(
        scored_df, rows, ReferenceModel([text for _, text in train_rows], 3)
    )


def test_executor_loss_does_not_change_counts_or_scores(
    spark, frame, monkeypatch, tmp_path
):
    monkeypatch.setattr(kneser_ney, "TOKENS_PER_SHARD", 1_000)
    monkeypatch.setattr(kneser_ney, "MAPPED_BYTES", 0)
    train_rows = generate_corpus(0, 120)
    rows = generate_corpus(100, 60)
    with losing_machines(spark, tmp_path / "losses", every=1):
        model = fit_ngram_model(frame(DOCUMENTS_SCHEMA, train_rows).repartition(3))
        scored_df = score_texts(frame(DOCUMENTS_SCHEMA, rows).repartition(2), model)
    assert_scores_match_reference(
        scored_df, rows, ReferenceModel([text for _, text in train_rows], 3)
    )


def test_reference_probabilities_sum_to_one():
    reference = ReferenceModel([text for _, text in generate_corpus(0, 200)], 3)
    for context in [
        (b"of", b"the"),
        ("start", "start"),
        (b"new", b"a"),
        (b"a", b"new"),
    ]:
        assert sum(
            reference.chance((*context, t)) for t in [*reference.uses, b"new"]
        ) == pytest.approx(1)


@pytest.mark.parametrize("mapped_bytes", [0, 2**30])
def test_scores_all_edge_case_rows(
    odd_documents, no_documents, monkeypatch, mapped_bytes
):
    monkeypatch.setattr(kneser_ney, "MAPPED_BYTES", mapped_bytes)
    model = fit_ngram_model(odd_documents)
    reference = ReferenceModel([r[1] for r in EDGE_CASE_DOCUMENTS], 3)
    assert_scores_match_reference(
        score_texts(odd_documents, model), EDGE_CASE_DOCUMENTS, reference
    )
    assert score_texts(no_documents, model).isEmpty()


def test_empty_model_treats_all_tokens_as_unknown(frame, no_documents):
    scored_df = score_texts(
        frame(DOCUMENTS_SCHEMA, [(1, "a b")]), fit_ngram_model(no_documents)
    )
    assert collect_sorted_tuples(scored_df) == [(1, 3, 0, 0.0, 0.0, 1.0)]


def test_saved_model_is_relocatable_and_fails_on_overwrite_or_missing_shard(
    spark, frame, tmp_path
):
    documents_df = frame(DOCUMENTS_SCHEMA, generate_corpus(0, 20))
    path = tmp_path / "a model é"
    expected = collect_sorted_tuples(
        score_texts(documents_df, fit_ngram_model(documents_df, path=str(path)))
    )
    with pytest.raises(FileExistsError):
        fit_ngram_model(documents_df, path=str(path))
    path = path.rename(tmp_path / "moved")
    model = read_ngram_model(spark, str(path))
    assert collect_sorted_tuples(score_texts(documents_df, model)) == expected
    (path / "ngrams-2" / "0.arrow").unlink()
    with pytest.raises(PythonException, match="FileNotFoundError"):
        score_texts(documents_df, model).collect()


@pytest.mark.parametrize("size", [0, 1, 20_000])
@pytest.mark.parametrize("whole_keys", [False, True])
def test_hash_table_finds_only_stored_keys(tmp_path, size, whole_keys):
    rng = np.random.default_rng(size)
    keys = np.sort(rng.integers(2**62, 2**63, 2 * size + 1, np.uint64))
    counts = rng.zipf(1.3, (size, 2)).astype(np.uint64)
    (tmp_path / "t").mkdir()
    table = ShardedHashTable(
        tmp_path.as_uri(), "t", shard_bits=2, whole_keys=whole_keys
    )
    for _ in range(2):
        table.write(1, keys[1::2], counts)
    shard = table.open(1)
    actual = shard.counts[shard.find(keys)]
    assert (actual[1::2] == counts).all() and not actual[::2].any()
    assert not shard.tails.flags.owndata and len(list((tmp_path / "t").iterdir())) == 1


def test_hash_table_reads_from_filesystem_without_mmap(tmp_path, monkeypatch):
    filesystem = SubTreeFileSystem(str(tmp_path), LocalFileSystem())
    monkeypatch.setattr(
        ShardedHashTable, "_file", lambda _, shard: (filesystem, f"{shard}.arrow")
    )
    keys = np.array([3, 5, 8], np.uint64) << np.uint64(60)
    table = ShardedHashTable("", "t", 0)
    table.write(0, keys[::2], np.array([[4], [9]], np.uint64))
    shard = table.open(0)
    assert shard.counts[shard.find(keys)].ravel().tolist() == [4, 0, 9]


def test_distinguishes_hashes_differing_only_in_low_bits():
    hashes = np.random.default_rng(0).integers(0, 50, 1000, np.uint64) + np.uint64(
        2**63
    )
    runs, (keys, counts) = HashRuns(hashes), np.unique(hashes, return_counts=True)
    assert (runs.keys == keys).all() and (runs.keys[runs.places()] == hashes).all()
    (merged_keys,), (sums,) = runs.merged(Rows([hashes], [np.ones_like(hashes)]))
    assert (merged_keys == keys).all() and (sums == counts).all()


@pytest.mark.parametrize("narrow", [np.uint8, np.uint16, np.uint32])
def test_summing_counts_does_not_overflow_narrow_dtypes(narrow):
    hashes = np.array([7, 3, 7, 7], np.uint64)
    max_value = int(np.iinfo(narrow).max)
    _, (sums,) = HashRuns(hashes).merged(
        Rows([hashes], [np.array([max_value, 1, max_value, 2], narrow)])
    )
    assert sums.tolist() == [1, 2 * max_value + 2]


def test_packets_round_trip_counts_of_any_size_in_any_order():
    counts = np.array([0, 254, 255, 256, 1, 2**40, 255, 70_000], np.uint64)
    rows = Rows([~counts], [counts, np.ones(8, np.uint8)])
    packets = pack_rows(rows, np.array([0, 3, 3, 6, 8])).take([0, 3, 1, 0, 2])[1:]
    (hashes,), (unpacked_counts, ones) = unpack_rows(packets, n_hashes=1)
    assert unpacked_counts.tolist() == (~hashes).tolist() == np.roll(counts, 2).tolist()
    assert ones.tolist() == [1] * 8 and packet_bounds(packets).tolist() == [
        0,
        2,
        2,
        5,
        8,
    ]
