"""A versioned store of Parquet tables with atomic multi-table commits.

Data is only ever written to new folders. A small versioned manifest lists the folders that make
up each table, and a transaction commits by renaming the next manifest into place::

    <root>/data/<transaction>/<table>/part-*.parquet
    <root>/versions/00000007.json

The manifest also stores metadata (``marks``), such as completed stages, a stream's last batch or
job metrics, so progress is committed atomically with the data it describes. A store supports one
writer at a time. Earlier versions stay readable; cleaning them up is left to the folder's owner.
"""

import copy
import json
import logging
import posixpath
from collections.abc import Container, Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from almoner.functions.text import sql_literals
from almoner.operators.frames import (
    compressed_writer,
    run_concurrently,
    empty_frame,
    schema_ddl,
)
from almoner.sources.folders import Folder, ManagedFolder, output_folder, unique_name

log = logging.getLogger(__name__)


class Snapshot:
    """An immutable view of a store's tables at one version."""

    def __init__(self, spark: SparkSession, root: str, manifest: dict[str, Any]):
        self.spark = spark
        self.root = root
        self.manifest = manifest

    @property
    def marks(self) -> dict[str, Any]:
        return self.manifest["marks"]

    @property
    def table_names(self) -> list[str]:
        return sorted(self.manifest["tables"])

    def __contains__(self, name: str) -> bool:
        return name in self.manifest["tables"]

    def __getitem__(self, name: str) -> DataFrame:
        return self.rows_in(name, self.folders(name))

    def folders(self, name: str) -> list[str]:
        return self.manifest["tables"][name]["folders"]

    def rows_in(self, name: str, folders: Sequence[str]) -> DataFrame:
        """Read a table's rows from the given subset of its folders."""
        schema = self.manifest["tables"][name]["schema"]
        if not folders:
            return empty_frame(self.spark, schema)
        return self.spark.read.schema(schema).parquet(
            *(f"{self.root}/data/{f}" for f in folders)
        )


class Transaction(Snapshot):
    """The next, uncommitted version. It reads its own writes, which other readers cannot see."""

    def __init__(self, base: Snapshot):
        super().__init__(base.spark, base.root, copy.deepcopy(base.manifest))
        self.manifest["version"] += 1
        self.folder = ManagedFolder(self.spark, f"{self.root}/data", "tx")
        self.rolled_back = False

    def replace(self, /, **tables: DataFrame) -> None:
        """Write tables concurrently, overwriting any existing tables with the same names."""
        run_concurrently(
            *(partial(self._write, *table, append=False) for table in tables.items())
        )

    def append(self, **tables: DataFrame) -> None:
        """Append rows to tables, creating any that do not exist.

        The new rows may add trailing columns, which read as null for existing rows.
        """
        run_concurrently(
            *(partial(self._write, *table, append=True) for table in tables.items())
        )

    def drop(self, table: str) -> None:
        """Drop a table from this version onward."""
        del self.manifest["tables"][table]

    def compact(self, table: str, appends: int) -> None:
        """Compact a table's last ``appends`` folders into one."""
        entry = self.manifest["tables"][table]
        older_folders, entry["folders"] = (
            entry["folders"][:-appends],
            entry["folders"][-appends:],
        )
        if len(entry["folders"]) > 1:
            self._write(table, self[table], append=False)
        self.manifest["tables"][table]["folders"][:0] = older_folders

    def route(
        self,
        df: DataFrame,
        columns_by_table: Mapping[str, Sequence[str]],
        append: Container[str] = (),
    ) -> None:
        """Route rows to multiple tables in one pass, e.g. a table and its quarantine table.

        The ``destination`` column names each row's target table, and ``columns_by_table`` maps
        every target table to its columns. Tables are overwritten unless listed in ``append``.
        """
        df = nullify_hidden_columns(df, columns_by_table)
        name = unique_name("routed")
        compressed_writer(df).partitionBy("destination").parquet(
            f"{self.folder.path}/{name}"
        )
        partitions = {
            entry.partition("=")[2]: entry
            for entry in self.folder.names(name)
            if "=" in entry
        }
        if unknown_tables := partitions.keys() - columns_by_table.keys():
            raise ValueError(
                f"rows were routed to unlisted tables: {sorted(unknown_tables)}"
            )
        for table, columns in columns_by_table.items():
            folders = [f"{name}/{partitions[table]}"] if table in partitions else []
            self._record(table, schema_ddl(df, columns), folders, table in append)

    def files_path(self, label: str) -> str:
        """Return a path for non-table output, such as CSV, and record it in ``marks[label]``."""
        self.marks[label] = f"{self.folder.path}/{label}"
        log.info("%s: %s", label, self.marks[label])
        return self.marks[label]

    def report(self, subject: str, **metrics: Any) -> None:
        """Log a job's metrics and store them in this version's manifest."""
        log.info("%s: %s", subject, metrics)
        self.marks[subject] = metrics

    def roll_back(self) -> None:
        """Discard everything that this transaction wrote."""
        self.rolled_back = True
        self.folder.remove()

    def _write(self, table: str, df: DataFrame, append: bool) -> None:
        name = unique_name(table)
        df.write.parquet(f"{self.folder.path}/{name}")
        self._record(table, schema_ddl(df), [name], append)

    def _record(
        self, table: str, schema: str, folders: list[str], append: bool
    ) -> None:
        folders = [f"{self.folder.name}/{folder}" for folder in folders]
        if append and table in self:
            existing = self.manifest["tables"][table]
            if not f"{schema}, ".startswith(f"{existing['schema']}, "):
                raise ValueError(
                    f"cannot append ({schema}) to {table} ({existing['schema']})"
                )
            folders = existing["folders"] + folders
        self.manifest["tables"][table] = {"schema": schema, "folders": folders}


class Store:
    """A table store at ``root``, or a new one in the cluster's shared folder if none is given."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self._folder = Folder(spark, output_folder(spark, root))
        self.root = self._folder.path

    def snapshot(self) -> Snapshot:
        """Return the latest committed version, for consistent reads across tables."""
        latest = self._folder.last_match("versions/*.json")
        manifest = {"version": 0, "tables": {}, "marks": {}}
        if latest:
            manifest = json.loads(self._folder.read_text(f"versions/{latest}"))
        if (joint := manifest.pop("joint", None)) and not any(
            self._folder.files(joint["seal"])
        ):
            manifest |= joint["until_sealed"]
        return Snapshot(self.spark, self.root, manifest)

    def __getitem__(self, name: str) -> DataFrame:
        return self.snapshot()[name]

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        """Open a transaction that commits on exit unless the block raises or rolls back."""
        transaction = Transaction(self.snapshot())
        try:
            yield transaction
        except BaseException:
            transaction.roll_back()
            raise
        if not transaction.rolled_back:
            self._commit(transaction)

    def publish(self, **tables: DataFrame) -> Snapshot:
        """Overwrite tables in a single new transaction."""
        with self.transaction() as transaction:
            transaction.replace(**tables)
        return transaction

    def seed(self, **tables: DataFrame) -> Snapshot:
        """Write only the tables that do not exist in the store yet."""
        current = self.snapshot()
        missing_tables = {
            name: df for name, df in tables.items() if name not in current
        }
        return self.publish(**missing_tables) if missing_tables else current

    def _commit(self, transaction: Transaction) -> None:
        temp_path = f"data/{transaction.folder.name}/manifest.json"
        self._folder.create(
            temp_path, json.dumps(transaction.manifest, indent=1).encode()
        )
        self._folder.make("versions")
        self._folder.rename(
            temp_path, f"versions/{transaction.manifest['version']:08d}.json"
        )


@contextmanager
def joint_transaction(*stores: Store) -> Iterator[list[Transaction]]:
    """Open a transaction per store and commit them atomically. Stores must share a file system.

    Readers see the previous contents until a shared commit marker file (the ``seal``) exists.
    """
    first_store = stores[0]
    commit_marker = f"seals/{unique_name('joint')}"
    with ExitStack() as stack:
        transactions = [stack.enter_context(store.transaction()) for store in stores]
        for transaction in transactions:
            manifest = transaction.manifest
            manifest["joint"] = {
                "seal": posixpath.relpath(
                    f"{first_store.root}/{commit_marker}", transaction.root
                ),
                "until_sealed": copy.deepcopy(
                    {key: manifest[key] for key in ("tables", "marks")}
                ),
            }
        yield transactions
    if not any(transaction.rolled_back for transaction in transactions):
        Folder(first_store.spark, first_store.root).create(commit_marker, b"")


def nullify_hidden_columns(
    df: DataFrame, columns_by_table: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Null out columns that are not in each row's destination table, to save storage."""
    select_exprs = []
    for column in dict.fromkeys(
        column for columns in columns_by_table.values() for column in columns
    ):
        tables = sql_literals(
            table for table, columns in columns_by_table.items() if column in columns
        )
        select_exprs.append(
            f"IF(destination IN ({tables}), {column}, NULL) AS {column}"
        )
    return df.selectExpr("destination", *select_exprs)
