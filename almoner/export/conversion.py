"""Convert raw export records to *typed records*.

A typed record is one row with a struct for the person and for each group (null if the record has
no such row) and an array of structs for each child table (null for non-object elements).
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame

from almoner.export.records import (
    VARIANT_MAP_SCHEMA,
    schema_for_keys,
    parse_array_elements,
    parse_records,
)
from almoner.export.schema import FLAG, TABLES, Field, FieldType, Table
from almoner.functions.json_values import as_bigint, is_non_empty, is_present, raw_text
from almoner.functions.text import sql_literal, sql_literals
from almoner.operators.frames import repartition_if_small


def to_typed_records(
    export: DataFrame,
    tables: Sequence[Table] = TABLES,
    audited: bool = False,
    inherit_ids: bool = False,
    first_element_columns: bool = False,
) -> DataFrame:
    """Parse the export into one row per record: record_no, ``readable`` and a column per table.

    With ``audited``, rows also have ``has_id`` and ``issues``, which lists undeclared keys and type
    mismatches. With ``inherit_ids``, a group or element without a person id inherits its record's
    id. With ``first_element_columns``, keys missing from an array's first object are set to null
    in all of its elements.
    """
    record_keys = dict.fromkeys(
        ["id", *(key for table in tables for key in table.record_keys)]
    )
    child_tables = [table for table in tables if table.array_key]
    converter = _ScalarConverter(
        field for table in tables if not table.array_key for field in table.fields
    )

    def build_field_sql(table: Table, field: Field) -> str:
        raw_expr = f"{'element' if table.array_key else 'record'}.{field.key}"
        typed_expr = (
            field.kind.convert(raw_expr) if table.array_key else converter.typed(field)
        )
        if first_element_columns and table.array_key:
            typed_expr = (
                f"IF(_first_{table.name}.{field.key} IS NULL, NULL, {typed_expr})"
            )
        if inherit_ids and field.column == table.person_column:
            typed_expr = (
                f"IF({is_non_empty(raw_expr)}, {typed_expr}, {as_bigint('record.id')})"
            )
        return typed_expr

    def build_table_sql(table: Table) -> str:
        struct_args = ", ".join(
            f"{sql_literal(f.column)}, {build_field_sql(table, f)}"
            for f in table.fields
        )
        if not table.array_key:
            return f"IF({_has_row_sql(table)}, named_struct({struct_args}), NULL)"
        row_expr = f"IF(element IS NULL, NULL, named_struct('element_no', at + 1, {struct_args}))"
        return f"transform(_raw_{table.name}, (element, at) -> {row_expr})"

    raw_array_exprs = [
        f"{_elements_sql(table)} AS _raw_{table.name}" for table in child_tables
    ]
    first_element_exprs = [
        f"get(array_compact(_raw_{t.name}), 0) AS _first_{t.name}" for t in child_tables
    ]
    output_columns = [
        "record_no",
        "record IS NOT NULL AS readable",
        *(table.name for table in tables),
    ]
    if audited:
        output_columns.append(f"{is_non_empty('record.id')} AS has_id")
        output_columns.append(
            f"{_issues_sql(record_keys, converter, child_tables)} AS issues"
        )
    return (
        parse_records(
            repartition_if_small(export, "record_no"), schema_for_keys(record_keys)
        )
        .selectExpr("*", *converter.columns(), *raw_array_exprs)
        .selectExpr("*", *first_element_exprs)
        .selectExpr(
            "*", *(f"{build_table_sql(table)} AS {table.name}" for table in tables)
        )
        .selectExpr(*output_columns)
    )


class _ScalarConverter:
    """Converts a record's top-level values in batches, using one array per field type.

    Applying one conversion to an array keeps the query plan and generated code small. A separate
    conversion for each of a hundred columns would take Spark seconds to compile in every task.
    """

    def __init__(self, fields: Iterable[Field]):
        self._fields: dict[FieldType, list[Field]] = {}
        for field in fields:
            self._fields.setdefault(field.kind, []).append(field)

    def _array(self, field_type: FieldType) -> str:
        return f"_scalars_{list(self._fields).index(field_type)}"

    def columns(self) -> list[str]:
        return [
            f"transform({_raw_values_sql(fields)}, v -> {field_type.convert('v')}) AS {self._array(field_type)}"
            for field_type, fields in self._fields.items()
        ]

    def typed(self, field: Field) -> str:
        return (
            f"get({self._array(field.kind)}, {self._fields[field.kind].index(field)})"
        )

    def misfits(self) -> list[str]:
        issue_exprs = []
        for field_type, fields in self._fields.items():
            if not field_type.lenient:
                key_expr = f"array({sql_literals(field.key for field in fields)})[nth]"
                issue_expr = _type_mismatch_issue_sql(
                    "v", f"{self._array(field_type)}[nth]", "0", key_expr, field_type
                )
                issue_exprs.append(
                    f"transform({_raw_values_sql(fields)}, (v, nth) -> {issue_expr})"
                )
        return issue_exprs


def _raw_values_sql(fields: Iterable[Field]) -> str:
    return f"array({', '.join(f'record.{field.key}' for field in fields)})"


def _elements_sql(table: Table) -> str:
    element_schema = schema_for_keys(field.key for field in table.fields)
    return parse_array_elements(f"record.{table.array_key}", element_schema)


def _has_row_sql(table: Table) -> str:
    """Build a SQL predicate for whether a record has a row in ``table``.

    A flag field produces a row even when it is JSON null, because null then means false.
    """
    flag_conditions = [
        f"record.{field.key} IS NOT NULL"
        for field in table.fields
        if field.kind is FLAG
    ]
    return " OR ".join(
        [
            *flag_conditions,
            f"exists({_raw_values_sql(table.fields)}, v -> {is_present('v')})",
        ]
    )


def _issues_sql(
    record_keys: Iterable[str],
    converter: _ScalarConverter,
    child_tables: Sequence[Table],
) -> str:
    issue_exprs = [
        _undeclared_key_issues_sql("json_object_keys(json_text)", record_keys, "0"),
        *converter.misfits(),
    ]
    for table in child_tables:
        element_maps = parse_array_elements(
            f"record.{table.array_key}", VARIANT_MAP_SCHEMA
        )
        undeclared_key_issues = _undeclared_key_issues_sql(
            "map_keys(element)", (f.key for f in table.fields), "at + 1"
        )
        type_mismatch_issues = ", ".join(
            _type_mismatch_issue_sql(
                f"element.{f.key}",
                f"row.{f.column}",
                "row.element_no",
                sql_literal(f.key),
                f.kind,
            )
            for f in table.fields
            if not f.kind.lenient
        )
        raw_and_typed = f"_raw_{table.name}, {table.name}"
        issue_exprs.append(
            f"flatten(transform({element_maps}, (element, at) -> {undeclared_key_issues}))"
        )
        issue_exprs.append(
            f"flatten(zip_with({raw_and_typed}, (element, row) -> array({type_mismatch_issues})))"
        )
    return (
        f"IF(record IS NULL, array(), array_compact(concat({', '.join(issue_exprs)})))"
    )


def _undeclared_key_issues_sql(
    keys_expr: str, declared_keys: Iterable[str], element_no: str
) -> str:
    undeclared_keys = f"array_except(coalesce({keys_expr}, array()), array({sql_literals(declared_keys)}))"
    return f"transform({undeclared_keys}, key -> {_issue_struct_sql(element_no, 'key', 'NULL', 'NULL')})"


def _type_mismatch_issue_sql(
    raw_expr: str,
    typed_expr: str,
    element_no: str,
    key_expr: str,
    field_type: FieldType,
) -> str:
    """Build SQL that yields an issue if a non-empty value failed to convert, otherwise null."""
    issue_expr = _issue_struct_sql(
        element_no, key_expr, sql_literal(field_type.name), raw_text(raw_expr)
    )
    return f"IF({typed_expr} IS NULL AND {is_non_empty(raw_expr)}, {issue_expr}, NULL)"


def _issue_struct_sql(
    element_no: str, key_expr: str, expected_type: str, raw_text_expr: str
) -> str:
    return f"""named_struct('element_no', {element_no}, 'json_key', {key_expr},
        'expected', CAST({expected_type} AS STRING), 'raw_text', CAST({raw_text_expr} AS STRING))"""
