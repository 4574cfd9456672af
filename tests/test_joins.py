import pytest

from almoner.operators import joins
from almoner.operators.joins import (
    fits_broadcast,
    lookup,
    mark_present,
    narrowed,
    tiled_join,
)
from almoner.session import temporarily
from tests.support import (
    largest_task_share,
    get_query_plan,
    rows_moved,
    collect_sorted_tuples,
)


@pytest.fixture
def skewed(frame):
    """Return a DataFrame where a third of the rows share a hot key and a third have a null key."""
    return frame(
        "id BIGINT, key STRING",
        [(i, ["hot", None, f"k{i}"][i % 3]) for i in range(3000)],
    )


@pytest.fixture
def table(frame):
    return frame(
        "key STRING, value INT", [("hot", -1), *((f"k{i}", i) for i in range(1500))]
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(skewed, table, large, how):
    salted_df = lookup(skewed, table, "key", how)
    assert "_salt" in get_query_plan(salted_df)
    assert collect_sorted_tuples(salted_df) == collect_sorted_tuples(
        skewed.join(table, "key", how)
    )


def test_hot_key_is_distributed_across_tasks(skewed, table, large):
    assert largest_task_share(skewed.join(table, "key", "left")) > 1 / 3
    assert (
        largest_task_share(lookup(skewed.repartition(64, "id"), table, "key")) < 1 / 5
    )


def test_table_is_broadcast_only_within_threshold(spark, skewed, table):
    assert "BroadcastHashJoin" in get_query_plan(lookup(skewed, table, "key"))
    with temporarily(spark, {"spark.sql.autoBroadcastJoinThreshold": "1MB"}):
        assert fits_broadcast(table)
    with temporarily(spark, {"spark.sql.autoBroadcastJoinThreshold": "1000"}):
        assert "Broadcast" not in get_query_plan(lookup(skewed, table, "key"))


def test_table_of_unknown_size_is_not_broadcast(spark, skewed):
    unknown_size_df = spark.sparkContext.parallelize([("hot", 1)]).toDF(
        "key STRING, value INT"
    )
    assert "Broadcast" not in get_query_plan(lookup(skewed, unknown_size_df, "key"))


def test_large_table_is_prefiltered_by_batch_keys_without_being_shuffled(
    spark, frame, table, large, monkeypatch, tmp_path
):
    batch_df = frame("key STRING", [("K1",), ("K1",), ("HOT",), (None,)])
    assert collect_sorted_tuples(narrowed(table, "upper(key)", batch_df)) == [
        ("hot", -1),
        ("k1", 1),
    ]
    monkeypatch.setattr(joins, "BITMAP_WORDS", 16)
    matching_df = table.filter("value % 5 = 0")
    with rows_moved(spark, tmp_path / "log") as metrics:
        filtered_df = narrowed(table, "key", matching_df.select("key"))
    assert metrics["shuffled"] <= 16 and set(collect_sorted_tuples(matching_df)) < set(
        collect_sorted_tuples(filtered_df)
    ) < set(collect_sorted_tuples(table))


def test_mark_present_never_matches_null(frame):
    df = frame("code STRING", [("a",), ("b",), (None,)])
    flagged_df = mark_present(
        df, "code", frame("listed STRING", [("a",), (None,)]), "found"
    )
    assert collect_sorted_tuples(flagged_df) == [
        (None, False),
        ("a", True),
        ("b", False),
    ]


def test_tiled_join_splits_large_group_and_keeps_all_pairs(frame, large):
    left_df = frame(
        "a INT, key STRING", [*((i, "big") for i in range(60)), (60, "x"), (61, None)]
    )
    right_df = frame(
        "b INT, key STRING", [*((i, "big") for i in range(50)), (50, "x"), (51, None)]
    )
    joined_df = tiled_join(left_df, right_df, ["key"])
    assert collect_sorted_tuples(joined_df) == collect_sorted_tuples(
        left_df.join(right_df, "key")
    )
    assert largest_task_share(joined_df) < 1 / 4
