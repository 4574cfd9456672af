"""Normalize typed records into staging tables.

Each record is parsed and converted once. Every staging table is then a projection of the typed
records. Only the three child tables need a join, to assign their ids.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from almoner.export.conversion import to_typed_records
from almoner.export.schema import TABLES, Table
from almoner.operators.frames import materialize_with
from almoner.operators.joins import join_with_auto_broadcast
from almoner.operators.numbering import running_sums

# Each table holds only a small part of a record, so keeping the records' partitioning would write
# many small files.
ROWS_PER_TASK = 200_000


def row_array_sql(table: Table) -> str:
    """Return SQL for the array of rows that a typed record contributes to a table."""
    return f"array_compact({table.name if table.array_key else f'array({table.name})'})"


def extract_table_rows(
    records: DataFrame, table: Table, *extra_columns: str
) -> DataFrame:
    """Explode typed records into a table's rows.

    The table's columns follow record_no, ``extra_columns`` and, for child tables, element_no.
    """
    return records.selectExpr(
        "record_no", *extra_columns, f"inline({row_array_sql(table)})"
    )


def extract_table(export: DataFrame, table: Table) -> DataFrame:
    """Extract one staging table directly from raw records, reading only the keys it needs."""
    return extract_table_rows(to_typed_records(export, [table]), table)


def extract_issues(records: DataFrame) -> DataFrame:
    """Return one row per audit issue: record_no, element_no, json_key, expected and raw_text.

    ``element_no`` is 0 for a top-level key, and ``expected`` is null for an undeclared key.
    """
    return records.selectExpr("record_no", "inline(array_compact(issues))")


@dataclass(frozen=True)
class NormalizedExport:
    """Materialized typed records that produce staging tables, with surrogate ids for child rows.

    A record's ids start after the elements of all lower-numbered records, so ids are deterministic
    and ordered by record, table and element. ``first_ids`` holds the id offset of each record that
    has child elements.
    """

    records: DataFrame
    tables: Sequence[Table]
    first_ids: DataFrame
    last_id: int
    sizes: Mapping[str, int]

    @classmethod
    def store(
        cls, records: DataFrame, tables: Sequence[Table] = TABLES, ids_after: int = 0
    ) -> "NormalizedExport":
        """Materialize typed records and reserve child ids above ``ids_after``."""
        records, metrics = materialize_with(
            records.selectExpr("*", f"{_element_count_sql(tables)} AS elements"),
            records="count(1)",
            elements="sum(elements)",
            **{table.name: f"sum({_element_count_sql([table])})" for table in tables},
        )
        counts = records.select("record_no", "elements").filter("elements > 0")
        counts = running_sums(counts, ["record_no"], "elements", "earlier")
        return cls(
            records,
            tables,
            counts.selectExpr("record_no", f"{ids_after}L + earlier AS ids_after"),
            last_id=ids_after + (metrics["elements"] or 0),
            sizes={
                table.name: max(metrics[table.name] or 0, metrics["records"])
                for table in tables
            },
        )

    def keeping(self, records: DataFrame) -> "NormalizedExport":
        """Return a copy restricted to the given subset of typed records, preserving their ids."""
        return replace(self, records=records)

    def rows(self, table: Table) -> DataFrame:
        """Return one staging table, including each row's source record and element numbers."""
        if not table.array_key:
            return extract_table_rows(self.records, table)
        table_offset = _element_count_sql(self.tables[: self.tables.index(table)])
        records = self.records.selectExpr(
            "record_no", table.name, f"{table_offset} AS before"
        )
        with_offsets = join_with_auto_broadcast(
            records, self.first_ids, "record_no", "inner"
        )
        rows = extract_table_rows(with_offsets, table, "ids_after + before AS id")
        return rows.withColumn("id", expr("id + element_no"))

    def staging_tables(self) -> dict[str, DataFrame]:
        """Return all staging tables by name, coalesced for writing."""
        return {
            table.name: self.rows(table).coalesce(
                1 + self.sizes[table.name] // ROWS_PER_TASK
            )
            for table in self.tables
        }


def _element_count_sql(tables: Sequence[Table]) -> str:
    return " + ".join(
        ["0", *(f"size({table.name})" for table in tables if table.array_key)]
    )
