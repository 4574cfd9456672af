"""DataFrame helpers for truncating lineage, estimating input sizes and running jobs concurrently."""

import contextvars
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql.functions import expr

from almoner.functions.text import sql_literal
from almoner.sources.folders import scratch_path, scratch_scope

MAX_CONCURRENT_STEPS = 8

# Spark's default minimum input size per scan task.
BYTES_PER_SCAN_TASK = 4 << 20


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to a Parquet table in shared scratch storage and read it back.

    The table survives executor loss. Unlike a checkpoint, it also gives downstream steps accurate
    size statistics, column pruning and predicate pushdown.
    """
    return _read_back(rows, scratch_path(rows.sparkSession))


def materialize_with_cleanup(
    spark: SparkSession, build: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``build`` and clean up its intermediate scratch tables."""
    path = scratch_path(spark)
    with scratch_scope(spark):
        return _read_back(build(), path)


def compressed_writer(rows: DataFrame) -> DataFrameWriter:
    """Return a zstd writer for internal Parquet. The default, Snappy, won't compress hex digests."""
    return rows.write.option("compression", "zstd")


def _read_back(rows: DataFrame, path: str) -> DataFrame:
    compressed_writer(rows).option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
    ).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def observe_metrics(rows: DataFrame, **figures: str) -> tuple[DataFrame, Observation]:
    """Attach named SQL aggregates to be computed during the DataFrame's next action."""
    observation = Observation()
    aggregates = (expr(f"{aggregate} AS {name}") for name, aggregate in figures.items())
    return rows.observe(observation, *aggregates), observation


def materialize_with(
    rows: DataFrame, **figures: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize rows and compute named SQL aggregates over them in the same pass."""
    rows, observation = observe_metrics(rows, **figures)
    return materialize(rows), observation.get


def source_bytes(rows: DataFrame) -> int:
    """Return the total size of a DataFrame's sources. Unknown sizes are treated as very large."""
    sources = rows._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(sources.apply(i).stats().sizeInBytes()) for i in range(sources.size())
    )


def repartition_if_small(rows: DataFrame, key: str) -> DataFrame:
    """Repartition an input too small to use every core, ahead of expensive per-row work."""
    cores = rows.sparkSession.sparkContext.defaultParallelism
    if source_bytes(rows) >= cores * BYTES_PER_SCAN_TASK:
        return rows
    return rows.repartition(cores, key)


def summarize(rows: DataFrame, keys: Sequence[str], **aggregates: str) -> DataFrame:
    """Group by SQL expressions and compute named SQL aggregates."""
    columns = (expr(f"{aggregate} AS {name}") for name, aggregate in aggregates.items())
    return rows.groupBy(*map(expr, keys)).agg(*columns)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union all DataFrames, matching columns by name."""
    dfs = list(dfs)
    if len(dfs) == 1:
        return dfs[0]
    mid = len(dfs) // 2
    return union_all(dfs[:mid]).unionByName(union_all(dfs[mid:]))


def schema_ddl(rows: DataFrame, columns: Sequence[str] | None = None) -> str:
    """Return a DataFrame's schema as a DDL string, optionally limited to ``columns``."""
    types = dict(rows.dtypes)
    return ", ".join(f"`{name}` {types[name]}" for name in columns or rows.columns)


def empty_frame(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame with the given DDL schema that the optimizer knows is empty."""
    return spark.sql(
        f"SELECT inline(array(from_json('{{}}', {sql_literal(schema)}))) LIMIT 0"
    )


def run_concurrently(*steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps as concurrent Spark jobs and return their results in order.

    A failure is raised only after every step has finished, so nothing is still writing when the
    caller cleans up.
    """
    if len(steps) <= 1:
        return [step() for step in steps]
    with_session = inheritable_thread_target(SparkSession.active())
    with ThreadPoolExecutor(MAX_CONCURRENT_STEPS) as pool:
        futures = [
            pool.submit(contextvars.copy_context().run, with_session(step))
            for step in steps
        ]
    return [future.result() for future in futures]
