"""Exactly-once streaming sink for a store, with write volume roughly proportional to batch size."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from almoner.operators.frames import source_bytes, summarize
from almoner.sources.folders import scratch_scope
from almoner.sources.store import Snapshot, Store, Transaction

# Tiered compaction: this many directories in one tier are merged into one in the next. A table's
# directory count therefore grows logarithmically, and each row is rewritten once per tier.
FOLDERS_PER_TIER = 16

# Applies one micro-batch to the stored tables.
BatchHandler = Callable[[DataFrame, Transaction], None]


def create_store_writer(
    stream_df: DataFrame, store: Store, name: str, batch_handler: BatchHandler
) -> DataStreamWriter:
    """Return a stream writer that applies each micro-batch in a single transaction.

    The caller sets the trigger and starts the query. The batch ID is committed with the data, so a
    batch that Spark retries after a failure is detected and skipped. The checkpoint is kept inside
    the store so that the two stay together.
    """
    last_batch_key = f"last_batch_of_{name}"

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id <= store.snapshot().marks.get(last_batch_key, -1):
            # A stateful query only commits its state when the batch is evaluated.
            batch_df.write.format("noop").mode("append").save()
            return
        with scratch_scope(store.spark), store.transaction() as tables:
            batch_handler(batch_df, tables)
            _compact_full_tiers(tables, batch_id + 1)
            tables.marks[last_batch_key] = batch_id

    checkpoint_path = f"{store.root}/checkpoints/{name}"
    writer = stream_df.writeStream.outputMode("update").option(
        "checkpointLocation", checkpoint_path
    )
    return writer.foreachBatch(commit_batch)


def upsert(tables: Transaction, name: str, key: str, updates_df: DataFrame) -> None:
    """Upsert rows into a merge-on-read table. Nulls do not overwrite existing values.

    Read the table with ``read_current_state``. Updates are appended to ``<name>_changes`` and only
    merged into the base table once that change log outgrows it, which bounds write amplification
    by a constant factor.
    """
    if name not in tables:
        tables.replace(**{name: updates_df})
        return
    changes_table = f"{name}_changes"
    tables.append(
        **{
            changes_table: updates_df.selectExpr(
                "*", f"{tables.manifest['version']} AS revision"
            )
        }
    )
    if source_bytes(tables[changes_table]) > source_bytes(tables[name]):
        tables.replace(**{name: read_current_state(tables, name, key)})
        tables.drop(changes_table)


def read_current_state(
    tables: Snapshot,
    name: str,
    key: str,
    reader: Callable[[str], DataFrame] | None = None,
) -> DataFrame:
    """Read a table with its change log applied. ``reader`` loads each by name and may filter keys."""
    reader = reader or tables.__getitem__
    changes_table = f"{name}_changes"
    if changes_table not in tables:
        return reader(name)
    base_df = reader(name)
    columns = base_df.columns
    revisions_df = base_df.selectExpr("*", "0 revision").unionByName(
        reader(changes_table)
    )
    latest_value_exprs = {
        c: f"max_by({c}, IF({c} IS NULL, NULL, revision))" for c in columns if c != key
    }
    return summarize(revisions_df, [key], **latest_value_exprs).select(columns)


def _compact_full_tiers(tables: Transaction, num_batches: int) -> None:
    full_tiers = 0
    while num_batches % FOLDERS_PER_TIER ** (full_tiers + 1) == 0:
        full_tiers += 1
    for name in tables.table_names if full_tiers else []:
        tables.compact(name, appends=full_tiers * (FOLDERS_PER_TIER - 1) + 1)
