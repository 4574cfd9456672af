"""Approximate aggregations using fixed-size sketches, so that tasks shuffle summaries, not rows."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from almoner.functions.text import sql_literal
from almoner.operators.frames import materialize, materialize_with, summarize
from almoner.operators.joins import lookup

# 2^14 HyperLogLog registers give a standard error of 0.8%.
REGISTER_BITS = 14
# Sketches are first merged in this many groups, so that no single task has to merge them all.
MERGE_GROUPS = 512
_MERGE_GROUP = f"spark_partition_id() % {MERGE_GROUPS} AS merge_group"


def distinct_estimates(df: DataFrame, expressions: Mapping[str, str]) -> DataFrame:
    """Estimate the distinct count of each named SQL expression using HyperLogLog.

    Returns column_name, row_count, ``filled`` (the non-null count) and ``distinct_estimate``.
    """
    # Hash the values first, because the sketch ignores empty strings.
    hashes = (
        f"IF({expr} IS NULL, NULL, xxhash64({expr})) AS {name}"
        for name, expr in expressions.items()
    )
    partial_aggs = {
        name: f"struct(count({name}) AS filled, hll_sketch_agg({name}, {REGISTER_BITS}) AS sketch)"
        for name in expressions
    }
    partial_sketches = summarize(
        df.selectExpr(_MERGE_GROUP, *hashes),
        ["merge_group"],
        n="count(1)",
        **partial_aggs,
    )
    profiles = ", ".join(
        f"""({sql_literal(name)} AS column_name, coalesce(sum(n), 0) AS row_count,
            coalesce(sum({name}.filled), 0) AS filled,
            hll_sketch_estimate(hll_union_agg({name}.sketch)) AS distinct_estimate)"""
        for name in expressions
    )
    return summarize(partial_sketches, [], profiles=f"array({profiles})").selectExpr(
        "inline(profiles)"
    )


def frequent_values(values: DataFrame, min_share: float) -> DataFrame:
    """Find the frequent non-null values in a single-column DataFrame.

    Returns item, ``estimate`` and the exact ``total``. Every value with at least ``min_share`` of
    the rows is reported, and none with less than half of that. Estimates are accurate to within
    ``total * min_share / 8``.
    """
    top_k = math.ceil(2 / min_share)
    max_tracked = math.ceil(24 / min_share)
    partial_sketches = summarize(
        values.toDF("item").dropna().selectExpr("item", _MERGE_GROUP),
        ["merge_group"],
        n="count(1)",
        sketch=f"approx_top_k_accumulate(item, {max_tracked})",
    )
    # Group by a constant key so that empty input yields no rows instead of an empty sketch.
    merged = summarize(
        partial_sketches.selectExpr("*", "n > 0 AS any_rows"),
        ["any_rows"],
        total="sum(n)",
        sketch=f"approx_top_k_combine(sketch, {max_tracked})",
    )
    top_items = merged.selectExpr(
        f"inline(approx_top_k_estimate(sketch, {top_k}))", "total"
    )
    return top_items.toDF("item", "estimate", "total").filter(
        f"estimate >= total * {0.75 * min_share}"
    )


def quantile_estimates(
    df: DataFrame,
    group_col: str,
    value_col: str,
    percentiles: Sequence[int],
    accuracy: int = 1_000,
) -> DataFrame:
    """Estimate percentiles, returning the group ``size`` and an ``estimate`` per group and ``pct``.

    Each estimate is an actual value from the group, with a rank error of at most
    ``2 * size / accuracy``. The sketch operates on doubles, so a second pass recovers the exact
    value behind each result. If several values round to the same double, they are sketched again
    by their offset from the smallest one.
    """
    non_null = df.filter(f"{value_col} IS NOT NULL").selectExpr(
        f"struct({group_col}) AS null_safe",
        f"{value_col} AS value",
        f"CAST({value_col} AS DOUBLE) AS rounded",
    )
    fractions = ", ".join(str(percentile / 100) for percentile in percentiles)
    sketched = summarize(
        non_null,
        ["null_safe"],
        size="count(1)",
        answers=f"percentile_approx(rounded, array({fractions}), {accuracy})",
    )
    estimates = (
        f"inline(arrays_zip(array({', '.join(map(str, percentiles))}), answers))"
    )
    estimates = materialize(
        sketched.selectExpr("null_safe", "size", f"{estimates} AS (pct, rounded)")
    )
    candidates = lookup(non_null, estimates, ["null_safe", "rounded"], "inner")
    group_keys = ["null_safe", "pct", "size"]
    while True:
        spans = summarize(candidates, group_keys, low="min(value)", high="max(value)")
        spans, metrics = materialize_with(spans, open="any(low < high)")
        if not metrics["open"]:
            monotonic_estimate = (
                "max(low) OVER (PARTITION BY null_safe ORDER BY pct) AS estimate"
            )
            return spans.selectExpr(
                f"null_safe.{group_col}", "pct", "size", monotonic_estimate
            )
        candidates = _narrow_to_spans(non_null, spans, accuracy)


def _narrow_to_spans(non_null: DataFrame, spans: DataFrame, accuracy: int) -> DataFrame:
    """Return the values in each span whose offset, as a double, equals the target percentile's."""
    # Subtracting high-precision decimals directly would lose the last digit.
    fractional_offset = "double(value % 1 - low % 1)"
    offset = (
        f"double(floor(value - value % 1) - floor(low - low % 1)) + {fractional_offset}"
    )
    offset = f"IF(value BETWEEN low AND high, {offset}, NULL)"
    quantile_grid = ", ".join(f"{step / accuracy}D" for step in range(accuracy + 1))
    sketched = summarize(
        lookup(non_null, spans, "null_safe", "inner").filter("value <= high"),
        spans.columns,
        share="(size * pct / 100 - count_if(value < low)) / count_if(value >= low)",
        grid=f"percentile_approx({offset}, array({quantile_grid}), {accuracy})",
    )
    target_offset = (
        f"grid[int(round(least(greatest(share, 0), 1) * {accuracy}))] AS wanted"
    )
    targets = materialize(sketched.selectExpr(*spans.columns, target_offset))
    return lookup(non_null, targets, "null_safe", "inner").filter(f"{offset} = wanted")
