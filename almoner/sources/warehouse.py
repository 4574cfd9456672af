"""Spark catalog tables, read by name and updated one stage at a time.

Overwriting a file-based table truncates it first, so a failed write would lose its data. New data
is therefore written to a *pending table* with the same definition in a new folder, and publishing
switches the target table's location to that folder. Cleaning up old folders is left to the
warehouse's owner.

The catalog has no multi-table transactions. All of a stage's new locations are first recorded in a
table property, so that the next run can complete an interrupted publish.
"""

import json
import logging
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from functools import partial
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from almoner.functions.text import sql_literal
from almoner.operators.frames import run_concurrently, schema_ddl
from almoner.operators.joins import join_with_auto_broadcast
from almoner.sources.folders import ManagedFolder
from almoner.sources.tables import SCHEMAS, InputTables

log = logging.getLogger(__name__)

_PENDING_LOCATIONS_KEY = "almoner.pending_locations"


class _PendingTable(NamedTuple):
    table: str
    folder: ManagedFolder


class Warehouse(InputTables):
    """Catalog-backed tables. ``table_names`` maps each logical table name to its catalog name.

    Reads include this instance's pending tables. Only one writer at a time is supported. With
    ``dry_run``, nothing is published.
    """

    def __init__(
        self, spark: SparkSession, table_names: Mapping[str, str], dry_run: bool = False
    ):
        self.spark = spark
        self.figures: dict[str, dict[str, Any]] = {}
        self._names = table_names
        self._dry_run = dry_run
        self._drafts: dict[str, _PendingTable] = {}
        self._appended: tuple[str, DataFrame] | None = None
        for table in filter(spark.catalog.tableExists, table_names.values()):
            if (
                pending := self._about(table)
                .get("table_properties", {})
                .get(_PENDING_LOCATIONS_KEY)
            ):
                if dry_run:
                    raise ValueError(
                        f"a real run has to complete the publication of {table}"
                    )
                self._relocate(json.loads(pending))

    def __contains__(self, name: str) -> bool:
        return name in self._drafts or self.spark.catalog.tableExists(self._names[name])

    def __getitem__(self, name: str) -> DataFrame:
        table = self._drafts[name].table if name in self._drafts else self._names[name]
        df = self.spark.table(table)
        return df.to(StructType.fromDDL(SCHEMAS[name])) if name in SCHEMAS else df

    def replace(self, **tables: DataFrame) -> None:
        """Write pending replacements for unpartitioned tables concurrently, each once per stage.

        An existing table keeps its format and column types. Columns missing from the new data keep
        their stored values, using the new data's first column as the join key. Tables that do not
        exist yet are created as Parquet.
        """
        run_concurrently(*(partial(self._draft, *table) for table in tables.items()))

    def append_last(self, name: str, df: DataFrame) -> None:
        """Schedule an atomic insert into an existing table as the stage's last step."""
        self._appended = self._names[name], df.to(
            self.spark.table(self._names[name]).schema
        )

    def report(self, subject: str, **metrics: Any) -> None:
        log.info("%s: %s", subject, metrics)
        self.figures[subject] = metrics

    @contextmanager
    def stage(self) -> Iterator[None]:
        """Publish the block's writes on exit. If anything fails, all tables are left unchanged."""
        keep_folders = False
        try:
            yield
            if keep_folders := not self._dry_run:
                self._publish()
        finally:
            pending_tables, self._drafts, self._appended = self._drafts, {}, None
            for pending in pending_tables.values():
                self.spark.sql(f"DROP TABLE IF EXISTS {pending.table}")
                if not keep_folders:
                    pending.folder.remove()

    def _draft(self, name: str, df: DataFrame) -> None:
        table = self._names[name]
        catalog = self.spark.catalog
        namespace = table.rpartition(".")[0] or catalog.currentDatabase()
        definition = f"({schema_ddl(df)}) USING parquet"
        if catalog.tableExists(table):
            if self._about(table).get("partition_columns"):
                raise ValueError(
                    f"{table} is partitioned, so it cannot be replaced in one step"
                )
            join_key = df.columns[0]
            existing_df = self.spark.table(table)
            definition = f"LIKE {table}"
            if missing_cols := existing_df.drop(*df.columns).columns:
                df = join_with_auto_broadcast(
                    df, existing_df.select(join_key, *missing_cols), join_key
                )
        folder = ManagedFolder(
            self.spark, catalog.getDatabase(namespace).locationUri, name
        )
        pending = self._drafts[name] = _PendingTable(
            f"{namespace}.{folder.name.replace('-', '_')}", folder
        )
        self.spark.sql(
            f"CREATE TABLE {pending.table} {definition} LOCATION {sql_literal(folder.path)}"
        )
        df.to(self.spark.table(pending.table).schema).write.insertInto(pending.table)

    def _publish(self) -> None:
        for name, pending in self._drafts.items():
            self.spark.sql(
                f"CREATE TABLE IF NOT EXISTS {self._names[name]} LIKE {pending.table}"
            )
        new_locations = {
            self._names[name]: pending.folder.path
            for name, pending in self._drafts.items()
        }
        old_locations = {
            table: self._about(table)["location"] for table in new_locations
        }
        try:
            self._relocate(new_locations)
            if self._appended:
                table, df = self._appended
                df.write.insertInto(table)
        except Exception:
            self._relocate(old_locations)
            raise

    def _relocate(self, locations: Mapping[str, str]) -> None:
        marker_table = min(locations)
        locations_json = sql_literal(json.dumps(locations))
        self.spark.sql(
            f"ALTER TABLE {marker_table} SET TBLPROPERTIES ('{_PENDING_LOCATIONS_KEY}' = {locations_json})"
        )
        for table, location in sorted(locations.items()):
            self.spark.sql(f"ALTER TABLE {table} SET LOCATION {sql_literal(location)}")
        self.spark.sql(
            f"ALTER TABLE {marker_table} UNSET TBLPROPERTIES ('{_PENDING_LOCATIONS_KEY}')"
        )

    def _about(self, table: str) -> dict[str, Any]:
        return json.loads(
            self.spark.sql(f"DESCRIBE EXTENDED {table} AS JSON").first()[0]
        )
