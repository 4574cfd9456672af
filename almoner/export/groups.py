"""Extract ``group__column`` keys from export records, including keys not declared in the schema."""

from pyspark.sql import DataFrame

from almoner.export.records import VARIANT_MAP_SCHEMA, parse_object_records
from almoner.export.schema import (
    FLAG_KEYS,
    GROUP_SEPARATOR,
    STAGED_COLUMN_NAMES,
    STAGED_GROUP_NAMES,
)
from almoner.functions.json_values import as_bigint, as_flag, as_text, is_present
from almoner.functions.text import sql_literal, sql_literals
from almoner.operators.frames import repartition_if_small

MEMBERSHIP_PREFIX = "membershipstatus" + GROUP_SEPARATOR


def extract_group_values(export: DataFrame) -> DataFrame:
    """Return one cleaned value per record, group table and column, excluding membership flags."""
    records = with_group_cells(
        parse_object_records(
            repartition_if_small(export, "record_no"), VARIANT_MAP_SCHEMA
        )
    )
    cells = records.selectExpr("record_no", "inline(cells)")
    return cells.selectExpr(
        "record_no", "table_name", "column_name", f"{as_text('value')} AS cell"
    )


def with_group_cells(records: DataFrame) -> DataFrame:
    """Replace the ``record`` map with a ``cells`` array of table_name, column_name and value.

    A group containing only JSON nulls is dropped unless it has a flag. Key segments after the
    second are ignored, and keys that resolve to the same column are deduplicated by keeping the
    last one. All of this happens within each row, so there is no shuffle.
    """
    separator = sql_literal(GROUP_SEPARATOR)
    group_entries = f"reverse(filter(map_entries(record), entry -> contains(entry.key, {separator})))"
    key_suffix = (
        f"substr(entry.key, instr(entry.key, {separator}) + {len(GROUP_SEPARATOR)})"
    )
    key_parts = f"""struct(substring_index(entry.key, {separator}, 1) AS a,
        substring_index({key_suffix}, {separator}, 1) AS b, entry.value)"""
    cell_struct = f"""struct({_rename_sql("part.a", STAGED_GROUP_NAMES)} AS table_name,
        {_rename_sql("part.b", STAGED_COLUMN_NAMES)} AS column_name, part.value,
        concat_ws({separator}, part.a, part.b) IN ({sql_literals(FLAG_KEYS)}) AS flag)"""
    qualified_names = f"transform(cells, cell -> concat_ws({separator}, cell.table_name, cell.column_name))"
    deduplicated_cells = """IF(size(array_distinct(names)) = size(names), cells,
        filter(cells, (cell, at) -> array_position(names, names[at]) = at + 1))"""
    populated_cells = f"filter(cells, cell -> cell.flag OR {is_present('cell.value')})"
    output_cells = (
        "filter(cells, cell -> NOT cell.flag AND array_contains(kept, cell.table_name))"
    )
    other_columns = records.drop("record").columns
    return (
        records.selectExpr(
            *other_columns, f"transform({group_entries}, entry -> {key_parts}) AS parts"
        )
        .selectExpr(*other_columns, f"transform(parts, part -> {cell_struct}) AS cells")
        .selectExpr("*", f"{qualified_names} AS names")
        .selectExpr(*other_columns, f"{deduplicated_cells} AS cells")
        .selectExpr("*", f"array_distinct({populated_cells}.table_name) AS kept")
        .selectExpr(*other_columns, f"explode_outer(array({output_cells})) AS cells")
    )


def extract_membership_flags(export: DataFrame) -> DataFrame:
    """Return the id and flags of each record with a flag key or any non-null membership value."""
    membership_entries = f"filter(map_entries(record), entry -> startswith(entry.key, {sql_literal(MEMBERSHIP_PREFIX)}))"
    is_populated = (
        f"entry.key IN ({sql_literals(FLAG_KEYS)}) OR {is_present('entry.value')}"
    )

    def get_value(key: str) -> str:
        return f"try_element_at(filter(entries, entry -> entry.key = {sql_literal(key)}), -1).value"

    columns = [f"{as_bigint(get_value(MEMBERSHIP_PREFIX + 'entity_id'))} AS entity_id"]
    columns += [
        f"{as_flag(get_value(key))} AS {key.removeprefix(MEMBERSHIP_PREFIX)}"
        for key in FLAG_KEYS
    ]
    row_array = f"IF(exists(entries, entry -> {is_populated}), array(struct({', '.join(columns)})), NULL)"
    return (
        parse_object_records(
            repartition_if_small(export, "record_no"), VARIANT_MAP_SCHEMA
        )
        .selectExpr("record_no", f"{membership_entries} AS entries")
        .selectExpr("record_no", f"inline({row_array})")
    )


def _rename_sql(name: str, name_mapping: dict[str, str]) -> str:
    cases = " ".join(
        f"WHEN {sql_literal(old)} THEN {sql_literal(new)}"
        for old, new in name_mapping.items()
    )
    return f"CASE {name} {cases} ELSE {name} END"
