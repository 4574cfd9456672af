"""Replay a table as a stream, for example to backfill from historical data."""

from collections.abc import Callable
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from almoner.operators.frames import compressed_writer
from almoner.sources.folders import Folder, fingerprint
from almoner.sources.store import Snapshot, Store

DEFAULT_NUM_BATCHES = 3
BOUNDARY_ACCURACY = 100
# Sorted input yields few files per batch. Small row groups let many tasks read a file in parallel.
ROW_GROUP_BYTES = 4 << 20


def replay_as_stream(
    df: DataFrame,
    order_by: str,
    store: Store,
    writer_factory: Callable[[DataFrame, Store], DataStreamWriter],
    deliveries: int = DEFAULT_NUM_BATCHES,
) -> Snapshot:
    """Replay a table as a stream in roughly equal batches, ordered by an integer column.

    Each of the ``deliveries`` batches is a directory of one or more files, moved into the stream's
    inbox in a single rename. The query runs until the inbox is consumed, then restarts from its
    checkpoint for the next batch. An interrupted replay resumes where it stopped, and raises
    ``ValueError`` if the table's input files have changed since it started.
    """
    spark = df.sparkSession
    input_fingerprint = fingerprint(spark, map(unquote, df.inputFiles()))
    if "replay" not in store.snapshot().marks:
        with store.transaction() as transaction:
            pending_path = f"{transaction.files_path('replay')}/pending"
            batch_writer = compressed_writer(
                _assign_batches(df, order_by, deliveries)
            ).partitionBy("delivery")
            batch_writer.option("parquet.block.size", ROW_GROUP_BYTES).parquet(
                pending_path
            )
            transaction.marks["replayed_files"] = input_fingerprint
    marks = store.snapshot().marks
    if marks.get("replayed_files") != input_fingerprint:
        raise ValueError(f"{store.root} holds the replay of other input")
    replay_dir = Folder(spark, marks["replay"])
    replay_dir.make("inbox")
    reader = spark.readStream.schema(df.schema).option("recursiveFileLookup", True)

    def consume_inbox() -> None:
        stream_df = reader.parquet(f"{replay_dir.path}/inbox")
        writer_factory(stream_df, store).trigger(
            availableNow=True
        ).start().awaitTermination()

    pending_batches = sorted(
        (name for name in replay_dir.names("pending") if name.startswith("delivery=")),
        key=lambda name: int(name.removeprefix("delivery=")),
    )
    if not pending_batches and not replay_dir.names("inbox"):
        # Write one batch even for empty input, so the stream still creates its output tables.
        df.write.parquet(f"{replay_dir.path}/inbox/empty")
    if replay_dir.names("inbox"):
        consume_inbox()
    for name in pending_batches:
        replay_dir.rename(f"pending/{name}", f"inbox/{name}")
        consume_inbox()
    return store.snapshot()


def _assign_batches(df: DataFrame, order_by: str, deliveries: int) -> DataFrame:
    quantiles = ", ".join(str((i + 1) / deliveries) for i in range(deliveries))
    bounds_df = df.selectExpr(
        f"percentile_approx({order_by}, array({quantiles}), {BOUNDARY_ACCURACY})"
    )
    above_bound_exprs = [
        f"CAST({order_by} > {bound}L AS INT)"
        for bound in (bounds_df.first()[0] or [])[:-1]
    ]
    return df.selectExpr("*", f"{' + '.join(['0', *above_bound_exprs])} AS delivery")
