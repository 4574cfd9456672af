import random

from pyspark.sql.functions import desc

from almoner.operators.numbering import (
    max_value,
    number_rows,
    running_sums,
    with_previous,
)
from tests.support import largest_task_share, collect_sorted_tuples


def test_row_numbers_are_consecutive_and_ordered_across_range_partitions(frame, large):
    values = random.Random(0).sample(range(-(10**6), 10**6), 2000)
    df = frame("weight INT, id BIGINT", [(value % 2, value) for value in values])
    numbered_df, last_number = number_rows(
        df, [desc("weight"), "id"], "number", after=2**40
    )
    expected = sorted(values, key=lambda value: (-(value % 2), value))
    assert collect_sorted_tuples(numbered_df, "number", "id") == list(
        enumerate(expected, start=2**40 + 1)
    )
    assert last_number == 2**40 + 2000
    assert largest_task_share(numbered_df) < 1 / 2


def test_empty_input_does_not_advance_the_sequence(frame):
    empty_df = frame("id BIGINT", [])
    assert number_rows(empty_df, ["id"], "number", after=7).last == 7
    assert max_value(empty_df) == 0


def test_previous_values_span_range_partitions_and_reset_per_key(frame, large):
    df = frame(
        "key STRING, at INT", [*(("hot", 3 * i) for i in range(300)), ("other", 5)]
    )
    expected = [("hot", 3 * i, 3 * i - 3 if i else None) for i in range(300)]
    actual = collect_sorted_tuples(
        with_previous(df, "key", "at", "before"), "key", "at", "before"
    )
    assert actual == [*expected, ("other", 5, None)]


def test_running_sums_span_range_partitions_and_reset_per_key(frame, large):
    df = frame("key STRING, at INT", [*(("hot", i) for i in range(300)), ("other", 5)])
    sums_df = running_sums(df, ["at"], "2 * at", "before", within=["key"])
    expected = [("hot", i, i * (i - 1)) for i in range(300)]
    assert collect_sorted_tuples(sums_df) == [*expected, ("other", 5, 0)]
    assert largest_task_share(sums_df) < 1 / 2
