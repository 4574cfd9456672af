"""Deterministic row numbers and IDs, without moving a table into a single partition."""

from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, monotonically_increasing_id

from almoner.operators.frames import materialize, materialize_with, summarize, union_all

# monotonically_increasing_id stores a row's offset within its partition in this many low bits.
ROW_OFFSET_BITS = 33


class NumberedRows(NamedTuple):
    rows: DataFrame
    last: int


def max_value(*dfs: DataFrame) -> int:
    """Return the maximum across DataFrames of one integer column each, with a lower bound of 0."""
    values = union_all(df.toDF("value") for df in dfs)
    return max(values.selectExpr("max(value)").first()[0] or 0, 0)


def number_rows(
    df: DataFrame, order_by: Sequence[str | Column], output_col: str, after: int = 0
) -> NumberedRows:
    """Number rows consecutively from ``after + 1`` by ``order_by``, which must have no ties.

    Rows are range-partitioned, sorted and materialized with their offset in the partition. The
    per-partition row counts then determine each partition's starting number.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    partition_id = f"CAST(shiftright(_place, {ROW_OFFSET_BITS}) AS INT)"
    indexed, metrics = materialize_with(
        sorted_df.withColumn("_place", monotonically_increasing_id()),
        total="count(1)",
        last_range=f"coalesce(max({partition_id}), 0)",
    )
    partition_sizes = {}
    if metrics["last_range"]:
        partition_sizes = dict(
            summarize(indexed, [partition_id], size="count(1)").collect()
        )
    starts = accumulate(
        (partition_sizes.get(i, 0) for i in range(metrics["last_range"])),
        initial=after + 1,
    )
    start_sql = f"array({', '.join(f'{start}L' for start in starts)})[{partition_id}]"
    row_number = expr(f"{start_sql} + (_place & {(1 << ROW_OFFSET_BITS) - 1})")
    return NumberedRows(
        indexed.withColumn(output_col, row_number).drop("_place"),
        after + metrics["total"],
    )


def with_previous(df: DataFrame, key: str, position: str, output_col: str) -> DataFrame:
    """Add the position of the previous row with the same key, or null if there is none.

    Equivalent to ``lag``, but supports keys with too many rows for a single window partition.
    """
    ranked = number_rows(df, [key, position], "_rank").rows
    previous = ranked.selectExpr(
        key, "_rank + 1 AS _rank", f"{position} AS {output_col}"
    )
    return ranked.join(previous, ["_rank", key], "left").drop("_rank")


def running_sums(
    df: DataFrame,
    order_by: Sequence[str],
    amount: str,
    output_col: str,
    within: Sequence[str] = (),
) -> DataFrame:
    """Add the running sum of the SQL expression ``amount``, excluding the current row.

    ``order_by`` must have no ties. The sum restarts for each group of the ``within`` columns,
    which must not be null. Rows are range-partitioned and materialized, so each window holds
    either a single partition or one total per partition.
    """
    partitioned = df.repartitionByRange(*within, *order_by)
    partitioned, metrics = materialize_with(
        partitioned.selectExpr(
            "*", "spark_partition_id() AS _range", f"{amount} AS _amount"
        ),
        last_range="max(_range)",
    )
    partition_cols = [*within, "_range"]

    def exclusive_sum_sql(
        value: str, keys: Sequence[str], sort_cols: Sequence[str]
    ) -> str:
        window = f"PARTITION BY {', '.join(keys)} ORDER BY {', '.join(sort_cols)}"
        return f"sum({value}) OVER ({window} ROWS UNBOUNDED PRECEDING) - {value}"

    sum_sql = exclusive_sum_sql("_amount", partition_cols, order_by)
    if metrics["last_range"]:
        totals = summarize(partitioned, partition_cols, _total="sum(_amount)")
        offset_sql = exclusive_sum_sql("_total", [*within, "_range >= 0"], ["_range"])
        offsets = materialize(
            totals.selectExpr(*partition_cols, f"{offset_sql} AS _start")
        )
        partitioned = partitioned.join(offsets, partition_cols)
        sum_sql = f"_start + {sum_sql}"
    return partitioned.selectExpr(*df.columns, f"{sum_sql} AS {output_col}")
