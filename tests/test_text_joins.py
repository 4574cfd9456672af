"""Tests that the similarity joins match a brute-force pairwise comparison."""

import random

import pytest
from pyspark.errors import PySparkException

from almoner.operators import blocking
from almoner.operators.edit_distance import EditIndex
from almoner.operators.phrase_search import find_phrases
from almoner.operators.trigram_similarity import find_similar_texts
from almoner.organizations.curation import find_similar_names
from almoner.organizations.matching import AliasMatcher
from almoner.session import temporarily
from almoner.sources.tables import SCHEMAS
from tests.awkward import Inventor
from tests.model import levenshtein
from tests.support import (
    assert_same_rows,
    largest_task_share,
    get_query_plan,
    collect_sorted_tuples,
)


def generate_texts_and_misspellings(seed):
    """Return small-alphabet texts and their misspellings. About a third share a long suffix."""
    rng = Inventor(seed)
    stems = ["".join(rng.choices("abé💧 ", k=rng.randrange(9))) for _ in range(150)]
    texts = sorted({stem + rng.choice(["", "", " foundation"]) for stem in stems})
    return texts, sorted({rng.misspelt(text) for text in texts})


def test_edit_distance_search_is_exact_when_oversized_blocks_are_split(
    frame, monkeypatch
):
    monkeypatch.setattr(blocking, "ENTRIES_PER_BLOCK", 6)
    texts, misspellings = generate_texts_and_misspellings(seed=3)
    probes = [(probe, i % 3) for i, probe in enumerate(misspellings)]
    index = EditIndex.build(
        frame("text STRING", zip([*texts, texts[-1], None])), max_edits=2
    )
    assert len(index.blocks.levels) > 1
    expected = [
        (probe, text, distance)
        for probe, max_edits in probes
        for text in texts
        if (distance := levenshtein(probe, text)) <= max_edits
    ]
    assert_same_rows(
        collect_sorted_tuples(index.search(frame("text STRING, edits INT", probes))),
        expected,
    )


def test_shared_suffix_leaves_no_oversized_blocks(frame):
    rng = random.Random(4)
    names = [
        "".join(rng.choices("abcdefghijkl", k=12)) + " trust fund" for _ in range(3000)
    ]
    index = EditIndex.build(frame("text STRING", zip(names)), max_edits=2)
    for level_df in index.blocks.levels:
        block_sizes_df = level_df.filter("NOT crowded").groupBy("block").count()
        assert block_sizes_df.filter(f"count > {blocking.ENTRIES_PER_BLOCK}").isEmpty()


def test_edit_distance_counts_edits_at_end_of_long_text(frame):
    prefix = "so very long " * 400
    index = EditIndex.build(frame("text STRING", [(prefix + "abc",)]), max_edits=2)
    probes_df = frame(
        "text STRING, edits INT", [(prefix + "axy", 2), (prefix + "xyz", 2)]
    )
    assert collect_sorted_tuples(
        index.search(probes_df), "right(probe, 3)", "distance"
    ) == [("axy", 2)]
    with pytest.raises(PySparkException, match="0 to 2 edits"):
        index.search(probes_df.selectExpr("text", "edits + 1")).collect()


def test_trigram_join_is_exact_when_oversized_blocks_are_split(frame, monkeypatch):
    monkeypatch.setattr(blocking, "ENTRIES_PER_BLOCK", 6)
    texts, misspellings = generate_texts_and_misspellings(seed=5)
    trigrams = {
        text: {text[i : i + 3] for i in range(len(text) - 2)}
        for text in texts + misspellings
    }
    expected = [
        (a, b, similarity)
        for a in misspellings
        for b in texts
        if trigrams[a]
        and (
            similarity := len(trigrams[a] & trigrams[b])
            / len(trigrams[a] | trigrams[b])
        )
        >= 0.75
    ]
    matches_df = find_similar_texts(
        frame("a STRING", zip(misspellings)), frame("b STRING", zip(texts)), 0.75
    )
    assert_same_rows(collect_sorted_tuples(matches_df), expected)
    assert "Join" not in get_query_plan(
        matches_df
    ), "trigrams must be intersected after the join, not in it"


def test_phrases_match_only_at_word_boundaries(frame):
    rng = random.Random(6)
    texts = {"".join(rng.choices("aé1 ._💧\n", k=25)) for _ in range(80)} | {
        "",
        "ab " * 3000 + "a",
    }
    phrases = {
        "".join(rng.choices("aé1 ._💧\n", k=rng.randrange(5))) for _ in range(80)
    }

    def find_first_match(text, phrase):
        for i in range(len(text)):
            adjacent_chars = (
                text[i - 1 : i] + text[i + len(phrase) : i + len(phrase) + 1]
            )
            if (
                phrase
                and text.startswith(phrase, i)
                and not any(map(str.isalnum, adjacent_chars))
            ):
                return i + 1
        return None

    expected = [
        (t, p, position)
        for t in texts
        for p in phrases
        if (position := find_first_match(t, p))
    ]
    matches_df = find_phrases(
        frame("t STRING", zip(texts)), frame("p STRING", zip(phrases))
    )
    assert_same_rows(collect_sorted_tuples(matches_df), expected)


def test_fuzzy_join_on_skewed_keyword_is_distributed_across_tasks(spark, frame):
    name = "clean water for all the villages of the north"
    catalog_df = frame(
        SCHEMAS["org_catalog"], [(org_id, name, [name]) for org_id in range(1200)]
    )
    misspellings = {
        f"{name[:i]}{char}{name[i:]}" for i in range(40) for char in "0123456789éüß"
    }
    targets_df = frame("target_key STRING", zip(misspellings))
    with temporarily(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        matcher = AliasMatcher(catalog_df)
        for pairs_df in (
            matcher.pairs(targets_df),
            find_similar_names(targets_df, catalog_df, 0.75),
        ):
            assert (
                pairs_df.count() == 1200 * len(misspellings)
                and largest_task_share(pairs_df) < 1 / 3
            )
        assert set(
            collect_sorted_tuples(matcher.contested(targets_df), "org_id", "contenders")
        ) == {(0, 1200)}


def test_unsplittable_block_uses_tiled_join(frame, large):
    entries_df = frame(
        "entry STRING, block BIGINT", [(str(i), i // 90) for i in range(93)]
    )
    index = blocking.BlockIndex.build(entries_df, lambda df: df, "false", ["entry"])
    candidates_df = index.candidates(entries_df.toDF("probe", "block"), lambda df: df)
    assert candidates_df.count() == candidates_df.distinct().count() == 90 * 90 + 3 * 3
    assert largest_task_share(candidates_df) < 1 / 4


def test_trigram_join_is_exact_when_blocks_are_split_before_and_after_shuffle(
    frame, monkeypatch
):
    monkeypatch.setattr(blocking, "ENTRIES_PER_BLOCK", 6)
    monkeypatch.setattr(blocking, "PARTS_PER_BLOCK", 1)
    texts, misspellings = generate_texts_and_misspellings(seed=5)
    trigrams = {
        text: {text[i : i + 3] for i in range(len(text) - 2)}
        for text in texts + misspellings
    }
    expected = [
        (a, b, similarity)
        for a in trigrams
        for b in texts
        if trigrams[a]
        and (
            similarity := len(trigrams[a] & trigrams[b])
            / len(trigrams[a] | trigrams[b])
        )
        >= 0.75
    ]
    matches_df = find_similar_texts(
        frame("a STRING", zip(trigrams)), frame("b STRING", zip(texts)), 0.75
    )
    assert_same_rows(collect_sorted_tuples(matches_df), expected)
