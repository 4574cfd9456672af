"""Row-level diff of two exports after normalizing both into staging tables.

Rows are compared by a digest of their typed, cleaned values, so key order, element order, padding
and number or timestamp formatting are ignored. Only digests are shuffled for matching, and no
window partition is larger than one donor's two records.
"""

from pyspark.sql import DataFrame

from almoner.export.conversion import to_typed_records
from almoner.export.normalize import row_array_sql
from almoner.export.schema import TABLES, Table
from almoner.operators.frames import materialize, summarize, union_all
from almoner.operators.joins import join_with_auto_broadcast
from almoner.operators.merges import flag_duplicates


class ExportDiff:
    """Diff of two raw exports, each deduplicated to the first record per integer donor id."""

    def __init__(self, old_export: DataFrame, new_export: DataFrame):
        self._raw = union_all(
            export.selectExpr(
                f"struct({is_later} AS later, record_no AS number) AS record_no",
                "file_name",
                "json_text",
            )
            for is_later, export in ((False, old_export), (True, new_export))
        )
        self._records = materialize(to_typed_records(self._raw))
        ids = self._records.selectExpr(
            "record_no",
            "readable",
            "person.id AS entity_id",
            "IF(person.id IS NULL, NULL, struct(record_no.later, person.id)) AS donor",
        )
        reason_expr = """CASE WHEN NOT readable THEN 'unreadable' WHEN entity_id IS NULL THEN 'no_id'
            WHEN repeated THEN 'repeated' END AS reason"""
        flagged = flag_duplicates(ids, "donor", "record_no.number")
        self._judged = materialize(
            flagged.selectExpr("record_no", "entity_id", reason_expr)
        )
        self._donors = self._judged.filter("reason IS NULL").drop("reason")

        digests_expr = f"concat({', '.join(map(_row_digests_sql, TABLES))}) AS rows"
        row_digests = join_with_auto_broadcast(
            self._records.selectExpr("record_no", digests_expr),
            self._donors,
            "record_no",
        )
        row_digests = row_digests.dropna().selectExpr(
            "record_no", "entity_id", "record_no.later", "inline(rows)"
        )
        partition_clause = "PARTITION BY entity_id, table_name, digest"
        row_number = (
            f"row_number() OVER ({partition_clause}, later ORDER BY element_no)"
        )
        other_export_count = f"count(1) OVER ({partition_clause}) - count(1) OVER ({partition_clause}, later)"
        self._rows = materialize(
            row_digests.repartition("entity_id")
            .selectExpr("*", f"{row_number} <= {other_export_count} AS paired")
            .drop("digest")
        )

    def summary(self) -> DataFrame:
        """Count unchanged, removed and added rows, with ``presence``, per changed donor and table."""
        counts = summarize(
            self._rows,
            ["entity_id", "table_name"],
            unchanged="count_if(paired AND later)",
            removed="count_if(NOT paired AND NOT later)",
            added="count_if(NOT paired AND later)",
        )
        presence_expr = """CASE WHEN count(1) = 2 THEN 'both'
            WHEN any(record_no.later) THEN 'new' ELSE 'gone' END"""
        donors = summarize(self._donors, ["entity_id"], presence=presence_expr)
        return join_with_auto_broadcast(
            counts.filter("removed + added > 0"), donors, "entity_id"
        ).select("entity_id", "table_name", "presence", "unchanged", "removed", "added")

    def changed_rows(self) -> dict[str, DataFrame]:
        """Return each staging table's changed typed rows, with ``change`` 'removed' or 'added'."""
        unmatched = summarize(
            self._rows.filter("NOT paired"),
            ["record_no", "entity_id AS donor_id"],
            places="collect_list(struct(table_name, element_no))",
        )
        records = materialize(
            join_with_auto_broadcast(self._records, unmatched, "record_no", "inner")
        )
        metadata_columns = [
            "donor_id",
            "IF(record_no.later, 'added', 'removed') AS change",
        ]

        def extract_changed_rows(table: Table) -> DataFrame:
            positions_expr = (
                f"filter(places, place -> place.table_name = '{table.name}')"
            )
            row_expr = (
                f"{table.name}[place.element_no - 1]" if table.array_key else table.name
            )
            changed_rows_expr = (
                f"inline(transform({positions_expr}, place -> {row_expr}))"
            )
            return records.selectExpr(
                *metadata_columns, "record_no.number AS record_no", changed_rows_expr
            )

        return {table.name: extract_changed_rows(table) for table in TABLES}

    def set_aside(self) -> DataFrame:
        """Return the raw records excluded from the diff, with their export and reject reason."""
        rejected = self._judged.filter("reason IS NOT NULL")
        return join_with_auto_broadcast(
            self._raw, rejected, "record_no", "inner"
        ).selectExpr(
            "IF(record_no.later, 'later', 'earlier') AS export",
            "record_no.number AS record_no",
            "file_name",
            "json_text",
            "reason",
        )


def _row_digests_sql(table: Table) -> str:
    """Build SQL for an array of the position and digest of a typed record's rows in ``table``."""
    value_exprs = ", ".join(
        (
            f"unix_micros(row.{f.column})"
            if f.kind.sql_type == "TIMESTAMP_LTZ"
            else f"row.{f.column}"
        )
        for f in table.fields
    )
    return f"""transform({row_array_sql(table)}, row -> named_struct('table_name', '{table.name}',
        'element_no', {"row.element_no" if table.array_key else 0},
        'digest', unhex(sha2(to_json(struct({value_exprs})), 256))))"""
