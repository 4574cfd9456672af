"""Infer schemas and write typed tables for all ``group__column`` keys of an export.

Each value produces a bitmask of its compatible types, and a column gets the narrowest type in the
intersection of those masks. Intersection is commutative, so each task aggregates its own rows and
the result does not depend on row order or partitioning.

Only the schemas are collected to the driver. Each record is parsed once, and type conversion does
not shuffle any rows.
"""

from collections.abc import Callable
from itertools import batched
from typing import NamedTuple

from pyspark.sql import DataFrame, Row

from almoner.export.groups import with_group_cells
from almoner.export.records import VARIANT_MAP_SCHEMA, parse_records
from almoner.functions.json_values import DATE_PATTERN, INSTANT_PATTERN, as_text
from almoner.functions.text import sql_literal, sql_literals
from almoner.operators.constraints import require_no_violations
from almoner.operators.frames import (
    materialize,
    schema_ddl,
    repartition_if_small,
    summarize,
    union_all,
)
from almoner.sources.folders import scratch_path
from almoner.sources.store import Transaction

TABLES_PER_VALIDATION_BATCH = 64
_RESERVED_TABLES = ("schemas", "quarantined_records")
_COLUMN_KEY = ["table_name", "column_name"]


class ColumnType(NamedTuple):
    """A candidate column type and the regex that its raw cells must match.

    ``of_cell`` and ``of_value`` normalize a raw cell and a typed value to the same canonical string
    for checksumming. ``completed`` fills in omitted parts of a cell before it is cast.
    """

    sql_type: str
    pattern: str
    of_cell: Callable[[str], str] = str
    of_value: Callable[[str], str] = "CAST({} AS STRING)".format
    completed: Callable[[str], str] = str

    def convert(self, cell: str) -> str:
        return f"try_cast({self.completed(cell)} AS {self.sql_type})"

    def fits(self, cell: str) -> str:
        anchored_pattern = sql_literal(rf"\A(?:{self.pattern})\z")
        return f"{cell} RLIKE {anchored_pattern} AND {self.convert(cell)} IS NOT NULL"


def _normalize_number(cell: str) -> str:
    return rf"regexp_replace(regexp_replace({cell}, '[.]0*$|([.].*[1-9])0+$', '$1'), '^-0$', '0')"


def _with_utc_suffix(cell: str) -> str:
    return f"{cell} || CASE length({cell}) WHEN 10 THEN 'T00:00:00Z' WHEN 19 THEN 'Z' ELSE '' END"


def _to_unix_seconds(instant: str) -> str:
    return f"CAST(unix_seconds(try_cast({instant} AS TIMESTAMP_LTZ)) AS STRING)"


# Ordered from narrowest to widest. Columns that match none of these fall back to text.
INFERRED_TYPES = {
    "boolean": ColumnType("BOOLEAN", "true|false"),
    "integer": ColumnType("BIGINT", "-?(?:0|[1-9][0-9]{0,18})", _normalize_number),
    "decimal": ColumnType(
        "DECIMAL(38, 9)",
        "-?(?:0|[1-9][0-9]{0,28})(?:[.][0-9]{1,9})?",
        _normalize_number,
        "format_number({}, '0.#########')".format,
    ),
    "date": ColumnType("DATE", DATE_PATTERN),
    "instant": ColumnType(
        "TIMESTAMP_LTZ",
        f"{DATE_PATTERN}|{INSTANT_PATTERN}",
        lambda cell: _to_unix_seconds(_with_utc_suffix(cell)),
        _to_unix_seconds,
        _with_utc_suffix,
    ),
}
_ALL_TYPES = {**INFERRED_TYPES, "text": ColumnType("STRING", "(?s).*")}


def write_group_tables(txn: Transaction, export: DataFrame) -> DataFrame:
    """Write one table per group, with ``record_no`` and a typed column per key.

    Names that are not plain lowercase identifiers are sanitized. The ``schemas`` table records the
    stored names and inferred types. Empty cells become null except in text columns. Records that
    are not JSON objects go to ``quarantined_records``.

    Returns each column's type, ``row_count``, ``filled`` and ``distinct_values``, with the counts
    computed from the written tables. Raises if the stored values do not match the source checksums.
    """
    rows = _stage_rows_by_group(export)
    cells = rows.selectExpr(
        "record_no", "table_name", "explode(cells) AS (column_name, cell)"
    )
    malformed_records = rows.filter("stored_table IS NULL").select(
        "record_no", "unreadable.*"
    )
    txn.replace(schemas=_infer_schemas(cells), quarantined_records=malformed_records)
    schemas = txn["schemas"]
    columns = (
        "sort_array(collect_list(struct(column_name, stored_column, inferred_type)))"
    )
    tables = summarize(
        schemas, ["table_name", "stored_table"], columns=columns
    ).collect()
    empty_values = cells.selectExpr("record_no", *_COLUMN_KEY, "cell AS value").limit(0)
    batch_stats = [_compute_column_stats(empty_values)]
    for batch in batched(tables, TABLES_PER_VALIDATION_BATCH):
        txn.replace(
            **{table.stored_table: _to_typed_table(rows, table) for table in batch}
        )
        values = union_all(
            _unpivot_values(txn[table.stored_table], table) for table in batch
        )
        batch_stats.append(materialize(_compute_column_stats(values)))
    column_stats = schemas.join(union_all(batch_stats), _COLUMN_KEY, "left")
    require_no_violations(
        {"changed values": column_stats.filter("NOT checksum <=> stored_checksum")}
    )
    return column_stats.select(
        *_COLUMN_KEY, "inferred_type", "row_count", "filled", "distinct_values"
    )


def _stage_rows_by_group(export: DataFrame) -> DataFrame:
    """Stage a ``cells`` map per record and group, partitioned by group for partition pruning."""
    records = parse_records(
        repartition_if_small(export, "record_no"), VARIANT_MAP_SCHEMA
    ).selectExpr(
        "record_no",
        "IF(record IS NULL, struct(file_name, json_text), NULL) unreadable",
        "record",
    )
    table_cells = "filter(cells, cell -> cell.table_name = table_name)"
    entries = f"transform({table_cells}, cell -> struct(cell.column_name, {as_text('cell.value')}))"
    rows = (
        with_group_cells(records)
        .selectExpr(
            "*", "explode_outer(array_distinct(cells.table_name)) AS table_name"
        )
        .filter("table_name IS NOT NULL OR unreadable IS NOT NULL")
        .selectExpr(
            *(
                "record_no",
                "unreadable",
                "table_name",
                f"map_from_entries({entries}) AS cells",
            ),
            f"{_to_safe_identifier('table_name', *_RESERVED_TABLES)} AS stored_table",
        )
    )
    path = scratch_path(export.sparkSession)
    rows.write.partitionBy("stored_table").parquet(path)
    return export.sparkSession.read.schema(schema_ddl(rows)).parquet(path)


def _to_safe_identifier(name: str, *reserved: str) -> str:
    """Sanitize a name that is reserved or is not a plain lowercase identifier.

    Group and column names never contain a double underscore, so a generated name cannot collide
    with a source name.
    """
    is_safe = rf"{name} RLIKE '^[a-z][a-z0-9_]{{0,63}}\\z' AND {name} NOT IN ({sql_literals(reserved)})"
    slug = f"regexp_replace(lower(left({name}, 32)), '[^a-z0-9]', '_')"
    return f"IF({is_safe}, {name}, 'x_' || {slug} || '__' || left(sha1({name}), 16))"


def _infer_schemas(cells: DataFrame) -> DataFrame:
    """Return each column's inferred type, stored table and column names, and value checksum."""
    type_bits = (
        f"IF({dtype.fits('cell')}, {1 << bit}, 0)"
        for bit, dtype in enumerate(INFERRED_TYPES.values())
    )
    cells = cells.selectExpr(
        "*", f"IF(cell <> '', {' | '.join(type_bits)}, NULL) AS fitting"
    )
    type_checks = {
        name: f"getbit(fitting, {bit}) = 1" for bit, name in enumerate(INFERRED_TYPES)
    }
    checksums = {
        f"as_{name}": _checksum_sql(
            f"IF({type_checks.get(name, 'true')}, {dtype.of_cell('cell')}, NULL)"
        )
        for name, dtype in _ALL_TYPES.items()
    }
    cases = " ".join(
        f"WHEN {check} THEN ('{name}' t, as_{name} c)"
        for name, check in type_checks.items()
    )
    return (
        summarize(cells, _COLUMN_KEY, fitting="bit_and(fitting)", **checksums)
        .selectExpr(
            *_COLUMN_KEY, f"CASE {cases} ELSE ('text' t, as_text c) END AS chosen"
        )
        .selectExpr(
            *_COLUMN_KEY,
            "chosen.t AS inferred_type",
            f"{_to_safe_identifier('table_name', *_RESERVED_TABLES)} AS stored_table",
            f"{_to_safe_identifier('column_name', 'record_no')} AS stored_column",
            "chosen.c AS checksum",
        )
    )


def _to_typed_table(rows: DataFrame, table: Row) -> DataFrame:
    columns = (
        f"{_ALL_TYPES[type_name].convert(f'cells[{sql_literal(name)}]')} AS `{stored_name}`"
        for name, stored_name, type_name in table.columns
    )
    return rows.filter(rows.stored_table == table.stored_table).selectExpr(
        "record_no", *columns
    )


def _unpivot_values(rows: DataFrame, table: Row) -> DataFrame:
    cell_structs = ", ".join(
        f"({sql_literal(name)} AS column_name, {_ALL_TYPES[type_name].of_value(f'`{stored_name}`')} AS value)"
        for name, stored_name, type_name in table.columns
    )
    table_name_expr = f"{sql_literal(table.table_name)} AS table_name"
    return rows.selectExpr(
        "record_no", table_name_expr, f"inline(array({cell_structs}))"
    )


def _compute_column_stats(values: DataFrame) -> DataFrame:
    counts = {"row_count": "count(1)", "filled": "count(value)"}
    counts["distinct_values"] = "count(DISTINCT value)"
    return summarize(
        values, _COLUMN_KEY, **counts, stored_checksum=_checksum_sql("value")
    )


def _checksum_sql(value: str) -> str:
    return f"bit_xor(xxhash64(record_no, {value}) ^ xxhash64(record_no))"
