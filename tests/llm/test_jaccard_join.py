import random
import re

import pytest

from almoner.llm import jaccard_join, jobs, links
from almoner.llm.jaccard_join import drop_near_duplicates, jaccard_components
from almoner.operators.frames import run_concurrently
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    LONG_TEXT,
    EDGE_CASE_DOCUMENTS,
    run_duckdb_query,
    brute_force_components,
    generate_near_duplicates,
    prose,
)
from tests.support import assert_same_rows, collect_sorted_tuples


def brute_force_jaccard_join(rows, width, threshold_pct):
    def extract_shingles(text):
        words = re.findall(rb"\S+", (text or "").encode().lower())
        starts = range(max(len(words) - width, 0) + 1)
        return {tuple(words[i : i + width]) for i in starts} - {()}

    def is_similar(a, b):
        overlap = len(sets[a] & sets[b])
        return overlap and 100 * overlap >= threshold_pct * (
            len(sets[a]) + len(sets[b]) - overlap
        )

    ids = [row[0] for row in rows]
    sets = [extract_shingles(row[1]) for row in rows]
    return [
        (i, len(shingles), *result)
        for i, shingles, result in zip(
            ids, sets, brute_force_components(ids, is_similar)
        )
    ]


def make_numbered_words(count):
    return " ".join(f"w{i}" for i in range(count))


def generate_duplicate_cluster(seed, count, n_words=300):
    """Generate near-duplicates of one text, each with up to two words replaced.

    Individual edits recur across the copies, but exact duplicates are rare.
    """
    rng = random.Random(seed)
    original = prose(seed, n_words).split()

    def make_variant():
        edits = {rng.randrange(n_words): f"x{rng.randrange(10)}" for _ in range(2)}
        return " ".join(edits.get(i, word) for i, word in enumerate(original))

    return [make_variant() for _ in range(count)]


@pytest.fixture
def row_counts(monkeypatch):
    """Return a function that spies on a join step and records the row count of each call."""

    def spy_on(name):
        step, counts = getattr(jaccard_join, name), []

        def wrapper(*args):
            df = step(*args)
            counts.append(df.count())
            return df

        monkeypatch.setattr(jaccard_join, name, wrapper)
        return counts

    return spy_on


def test_recurring_edits_do_not_fragment_duplicate_cluster(frame, row_counts):
    group_counts = row_counts("_store_groups")
    components_df = jaccard_components(
        frame(DOCUMENTS_SCHEMA, list(enumerate(generate_duplicate_cluster(1, 3000)))),
        count_links=True,
    )
    assert set(collect_sorted_tuples(components_df, "component_id", "n_links")) == {
        (0, 2999)
    }
    assert group_counts[0] < 25


def test_deduplicating_large_cluster_compares_few_pairs_per_group(
    frame, row_counts, monkeypatch
):
    monkeypatch.setattr(jaccard_join, "SETS_PER_GROUP", 10)
    group_counts = row_counts("_store_groups")
    pair_counts = row_counts("_side_by_side")
    deduplicated_df = drop_near_duplicates(
        frame(DOCUMENTS_SCHEMA, list(enumerate(generate_duplicate_cluster(2, 3000))))
    )
    assert collect_sorted_tuples(deduplicated_df, "doc_id") == [(0,)]
    assert group_counts[-1] >= 300 and sum(pair_counts) < 10 * group_counts[-1]


def test_merging_large_clusters_first_matches_brute_force(
    frame, row_counts, monkeypatch
):
    monkeypatch.setattr(jaccard_join, "SETS_PER_GROUP", 3)
    monkeypatch.setattr(jaccard_join, "GROUPS_PER_CROWD", 3)
    remaining_pair_counts = row_counts("_pairs_across")
    rows = list(
        enumerate(
            generate_near_duplicates(3) + generate_duplicate_cluster(4, 150, n_words=80)
        )
    )
    actual = collect_sorted_tuples(jaccard_components(frame(DOCUMENTS_SCHEMA, rows)))
    assert actual == [
        expected[:3] for expected in brute_force_jaccard_join(rows, 5, 80)
    ]
    assert remaining_pair_counts[0] > 0


def test_small_groups_and_edge_cases_match_brute_force(cluttered, monkeypatch):
    monkeypatch.setattr(jaccard_join, "SETS_PER_GROUP", 6)
    boundary_texts = [
        make_numbered_words(23),
        make_numbered_words(20),
        "other " + make_numbered_words(19),
    ]
    short_texts = [
        "A b\x0bC",
        "a B c ",
        "a b",
        "É",
        "é",
        "a\N{NO-BREAK SPACE}b",
        "x " * 9,
        "x " * 4,
    ]
    long_texts = [
        LONG_TEXT + " more",
        LONG_TEXT[: len(LONG_TEXT) // 2] + prose(5, 150_000),
    ]
    rows = EDGE_CASE_DOCUMENTS + list(
        enumerate(
            generate_near_duplicates(1) + boundary_texts + short_texts + long_texts,
            start=100,
        )
    )
    documents_df = cluttered(DOCUMENTS_SCHEMA, rows)
    strict_rows, loose_rows = run_concurrently(
        lambda: collect_sorted_tuples(
            jaccard_components(documents_df, width=4, threshold=0.85, count_links=True)
        ),
        lambda: collect_sorted_tuples(
            jaccard_components(documents_df, width=1, threshold=0.5, count_links=True)
        ),
    )
    assert_same_rows(strict_rows, brute_force_jaccard_join(rows, 4, 85))
    assert_same_rows(loose_rows, brute_force_jaccard_join(rows, 1, 50))


def test_job_matches_reference_sql_and_handles_empty_input(spark, sample, no_documents):
    actual, empty_result = run_concurrently(
        lambda: collect_sorted_tuples(jobs.shingle_duplicates(spark, sample)),
        lambda: collect_sorted_tuples(jaccard_components(no_documents)),
    )
    assert_same_rows(actual, run_duckdb_query("shingle_duplicates", sample))
    assert empty_result == []


def test_keeps_one_row_per_component_with_broadcast_disabled(
    cluttered, large, monkeypatch
):
    monkeypatch.setattr(links, "MAX_BROADCAST_KEYS", 0)
    monkeypatch.setattr(jaccard_join, "PARTNERS_PER_COPY", 2)
    rows = list(enumerate(generate_near_duplicates(2)))
    singletons = [(500, None), (500, None), (None, rows[0][1]), (1, prose(77, 30))]
    documents_df = cluttered(DOCUMENTS_SCHEMA, rows + rows[:3] + singletons)
    deduplicated_df = drop_near_duplicates(documents_df)
    representatives = [
        row
        for row, result in zip(rows, brute_force_jaccard_join(rows, 5, 80))
        if result[2] == row[0]
    ]
    assert deduplicated_df.columns == documents_df.columns
    assert_same_rows(
        collect_sorted_tuples(deduplicated_df, "doc_id", "text"),
        representatives + singletons,
    )


def test_rejects_zero_threshold(no_documents):
    with pytest.raises(ValueError, match="threshold"):
        jaccard_components(no_documents, threshold=0)
