"""Test helpers for writing small input datasets and comparing results."""

import json
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager, redirect_stdout
from functools import cache
from io import StringIO
from pathlib import Path
from threading import Event

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from almoner import cross_checks
from almoner.operators import blocking, joins, key_buckets
from almoner.session import temporarily
from almoner.sources import raw_files
from almoner.sources.tables import SCHEMAS


def parametrize_jobs(*jobs):
    """Parametrize a test that uses the ``run`` fixture over these jobs, on every dataset."""
    return pytest.mark.parametrize("job", jobs)


@contextmanager
def as_if_large(spark):
    """Lower all size thresholds so small inputs are shuffled, salted and split like large ones."""
    conf_overrides = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with temporarily(spark, conf_overrides), pytest.MonkeyPatch.context() as patch:
        patch.setattr(joins, "SKEW_FREE_BYTES", 1_000)
        patch.setattr(joins, "SAMPLED_SHARE", 0.5)
        patch.setattr(joins, "ROWS_PER_SALT", 10)
        patch.setattr(joins, "ROWS_PER_TILE", 4)
        patch.setattr(blocking, "ENTRIES_PER_BLOCK", 6)
        patch.setattr(key_buckets, "BYTES_PER_BUCKET", 1_000)
        patch.setattr(raw_files, "BYTES_PER_VOLUME", 20_000)
        yield


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(StringIO()) as output:
        df.explain()
    return output.getvalue()


def largest_task_share(df: DataFrame) -> float:
    """Return the fraction of a DataFrame's rows in its largest partition."""
    partition_sizes = Counter(collect_sorted_tuples(df, "spark_partition_id()"))
    return max(partition_sizes.values()) / partition_sizes.total()


def write_table(path, schema, rows):
    """Write tuples or dicts to a Parquet file. Missing columns are written as null."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    pq.write_table(pa.Table.from_pylist(records, arrow_schema), path)


def write_tables(folder: Path, **tables) -> Path:
    """Write every input table to ``folder``. Omitted tables are written empty."""
    folder.mkdir(exist_ok=True)
    for name, schema in SCHEMAS.items():
        write_table(folder / f"{name}.parquet", schema, tables.get(name, []))
    return folder


@cache
def read_tables(folder: Path) -> dict[str, list[dict]]:
    return {
        name: pq.read_table(folder / f"{name}.parquet").to_pylist() for name in SCHEMAS
    }


@cache
def by_sql(relation: str, folder: Path, **instead: str) -> pa.Table:
    """Run one of the library's SQL queries in DuckDB against an input folder.

    ``instead`` maps a table name to the name of a substitute table to read in its place.
    """
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = f"{folder}/{instead.get(name, name)}.parquet"
            connection.execute(f"CREATE VIEW {name} AS FROM '{path}'")
        return pa.table(connection.sql(cross_checks.build_query(relation)))


@contextmanager
def rows_moved(spark, folder: Path):
    """Count the rows 'read', 'shuffled' and 'written' within the ``with`` block."""
    row_counts = Counter()
    with _capture_task_events(spark, folder) as task_events:
        yield row_counts
    for event in task_events:
        if metrics := event.get("Task Metrics"):
            row_counts["read"] += metrics["Input Metrics"]["Records Read"]
            row_counts["shuffled"] += metrics["Shuffle Write Metrics"][
                "Shuffle Records Written"
            ]
            row_counts["written"] += metrics["Output Metrics"]["Records Written"]


@contextmanager
def bytes_moved(spark, folder: Path):
    """Count the bytes 'shuffled' and 'written' within the ``with`` block."""
    byte_counts = Counter()
    with _capture_task_events(spark, folder) as task_events:
        yield byte_counts
    for event in task_events:
        if metrics := event.get("Task Metrics"):
            byte_counts["shuffled"] += metrics["Shuffle Write Metrics"][
                "Shuffle Bytes Written"
            ]
            byte_counts["written"] += metrics["Output Metrics"]["Bytes Written"]


@contextmanager
def losing_machines(spark, folder: Path, every: int = 2):
    """Simulate worker loss: once per ``every`` jobs, kill a task and drop all shuffle output.

    The retried stage then combines results from the original and the recomputed upstream output.
    Fails if no task in the block hit a fetch failure, since recovery was then never exercised.
    """
    sc, stop_event = spark._jsc.sc(), Event()
    scheduler = sc.dagScheduler()
    next_task_id = sc.taskScheduler().nextTaskId
    host = sc.env().blockManager().blockManagerId().host()

    def wait_for_count(get_count, target):
        while get_count() < target and not stop_event.wait(0.003):
            pass
        return not stop_event.is_set()

    def inject_failures():
        while wait_for_count(scheduler.numTotalJobs, scheduler.numTotalJobs() + every):
            if wait_for_count(next_task_id, next_task_id() + 1) and not stop_event.wait(
                0.005
            ):
                scheduler.workerRemoved("worker", host, "lost in a test")
                sc.killTaskAttempt(next_task_id() - 1, False, "lost in a test")

    with _capture_task_events(spark, folder) as task_events, ThreadPoolExecutor(
        1
    ) as pool:
        future = pool.submit(inject_failures)
        try:
            yield
        finally:
            stop_event.set()
    future.result()
    assert "FetchFailed" in {
        event["Task End Reason"]["Reason"] for event in task_events
    }


@contextmanager
def _capture_task_events(spark, folder: Path):
    """Yield a list that is filled on exit with the task-end events from a dedicated event log."""
    folder.mkdir()
    jvm, sc = spark._jvm, spark._jsc.sc()
    conf = sc.getConf()
    for name in ("compress", "rolling.enabled"):
        conf.set(f"spark.eventLog.{name}", "false")
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events", jvm.scala.Option.empty(), jvm.java.net.URI(folder.as_uri()), conf
    )
    task_events = []
    sc.listenerBus().waitUntilEmpty()
    listener.start()
    sc.addSparkListener(listener)
    try:
        yield task_events
    finally:
        sc.listenerBus().waitUntilEmpty(60_000)
        sc.removeSparkListener(listener)
        listener.stop()
    events = map(json.loads, (folder / "events").read_bytes().splitlines())
    task_events += (event for event in events if "Task End Reason" in event)


def collect_sorted_tuples(df: DataFrame, *columns) -> list[tuple]:
    """Collect a small DataFrame as a list of tuples, sorted with nulls first."""
    table = (df.selectExpr(*columns) if columns else df).toArrow()
    rows = zip(*(column.to_pylist() for column in table.columns))
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def assert_same_rows(actual, expected):
    """Assert that lists of dicts or tuples match in any order, floats to 12 significant digits."""
    actual, expected = (
        Counter(map(_normalize_value, rows)) for rows in (actual, expected)
    )
    unexpected = list(actual - expected)
    missing = list(expected - actual)
    assert not unexpected and not missing, (
        f"{len(unexpected)} surplus: {sorted(unexpected, key=str)[:4]}\n"
        f"{len(missing)} missing: {sorted(missing, key=str)[:4]}"
    )


def _normalize_value(value):
    if isinstance(value, dict):
        value = list(value.values())
    if isinstance(value, (list, tuple)):
        return tuple(map(_normalize_value, value))
    return float(f"{value:.12g}") if isinstance(value, float) else value
