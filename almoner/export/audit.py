"""Audits of the export against its declared schema and the staging constraints."""

from pyspark.sql import DataFrame

from almoner.export.records import (
    VARIANT_MAP_SCHEMA,
    schema_for_keys,
    parse_array_elements,
    parse_object_records,
)
from almoner.export.schema import CHILD_TABLES, GROUP_TABLES, RECORD_KEYS
from almoner.functions.json_values import is_present, json_type
from almoner.functions.text import sql_literal, sql_literals
from almoner.operators.frames import repartition_if_small, summarize, union_all
from almoner.operators.joins import lookup
from almoner.operators.merges import flag_duplicates

JSON_TYPES = ("null", "text", "number", "boolean", "nested")


def build_validation_checklist(records: DataFrame, *extra_columns: str) -> DataFrame:
    """Project audited typed records to row-level errors, keys to check and ``extra_columns``."""
    parent_mismatches = [
        f"({t.name} IS NOT NULL AND NOT {t.name}.entity_id <=> person.id)"
        for t in GROUP_TABLES
    ]
    parent_mismatches += [
        f"exists({t.name}, row -> row IS NOT NULL AND NOT row.contact_id <=> person.id)"
        for t in CHILD_TABLES
    ]
    checks = {
        "unreadable": "NOT readable",
        "unknown_key": "exists(issues, issue -> issue.expected IS NULL)",
        "bad_value": "exists(issues, issue -> issue.expected IS NOT NULL)",
        "missing_id": "readable AND NOT has_id",
        "bad_parent": f"person.id IS NOT NULL AND ({' OR '.join(parent_mismatches)})",
    }
    error_exprs = ", ".join(
        f"IF({condition}, {sql_literal(error)}, NULL)"
        for error, condition in checks.items()
    )
    return records.selectExpr(
        "record_no",
        f"array_compact(array({error_exprs})) AS faults",
        "person.id AS id",
        "array_compact(donations.md5_hash) AS hashes",
        """array_compact(array_union(donations.currency, reported_income.currency))
            AS currencies""",
        *extra_columns,
    )


def find_validation_errors(checklist: DataFrame, currencies: DataFrame) -> DataFrame:
    """Return a (record_no, fault) row for each error that makes staging reject a record.

    The checklist is scanned several times, so it should be read from a materialized table.
    """
    currency_codes = checklist.selectExpr("record_no", "explode(currencies) AS code")
    hashes = checklist.selectExpr("record_no", "posexplode(hashes) AS (at, md5_hash)")
    ids = checklist.select("record_no", "id")
    violations = {
        "bad_currency": lookup(currency_codes, currencies, "code", "left_anti"),
        "repeated_id": flag_duplicates(ids, "id", "record_no").filter("repeated"),
        "repeated_hash": flag_duplicates(hashes, "md5_hash", "(record_no, at)").filter(
            "repeated"
        ),
    }
    constraint_errors = union_all(
        df.selectExpr("record_no", f"{sql_literal(error)} AS fault")
        for error, df in violations.items()
    )
    return checklist.selectExpr("record_no", "explode(faults) AS fault").union(
        constraint_errors.distinct()
    )


def find_invalid_records(records: DataFrame, currencies: DataFrame) -> DataFrame:
    """Validate materialized, audited typed records; return (record_no, faults) for invalid ones."""
    return collect_errors_per_record(build_validation_checklist(records), currencies)


def collect_errors_per_record(checklist: DataFrame, currencies: DataFrame) -> DataFrame:
    """Return (record_no, faults) for each invalid record in a materialized checklist."""
    errors = find_validation_errors(checklist, currencies)
    return summarize(errors, ["record_no"], faults="sort_array(collect_set(fault))")


def profile_keys(export: DataFrame) -> DataFrame:
    """Profile each key by location: whether it is declared, its JSON types and its first record."""
    location_structs = ["('record' AS found_in, array(record) AS objects)"]
    declared_cases = [f"WHEN 'record' THEN json_key IN ({sql_literals(RECORD_KEYS)})"]
    for table in CHILD_TABLES:
        name, keys = sql_literal(table.array_key), sql_literals(
            field.key for field in table.fields
        )
        location_structs.append(
            f"({name} AS found_in, {parse_array_elements(f'record[{name}]', VARIANT_MAP_SCHEMA)} AS objects)"
        )
        declared_cases.append(f"WHEN {name} THEN json_key IN ({keys})")
    key_types = (
        parse_object_records(
            repartition_if_small(export, "record_no"), VARIANT_MAP_SCHEMA
        )
        .selectExpr("record_no", f"inline(array({', '.join(location_structs)}))")
        .selectExpr(
            "record_no", "found_in", "explode(array_compact(objects)) AS object"
        )
        .selectExpr(
            "record_no", "found_in", "inline(map_entries(object)) AS (json_key, value)"
        )
        .selectExpr(
            "record_no", "found_in", "json_key", f"{json_type('value')} AS json_type"
        )
    )
    return summarize(
        key_types,
        ["found_in", "json_key"],
        declared=f"CASE found_in {' '.join(declared_cases)} END",
        **{
            f"n_{name}": f"count_if(json_type = {sql_literal(name)})"
            for name in JSON_TYPES
        },
        first_record_no="min(record_no)",
    )


def profile_ragged_fields(export: DataFrame) -> DataFrame:
    """Measure the effect of inferring each array's schema from its first element.

    For each array and key, count the elements where the key would be kept (``carried``), filled
    with null (``padded``) or dropped despite having a value (``lost``). This library keeps every
    declared key instead.
    """
    array_keys = [table.array_key for table in CHILD_TABLES]
    stack_args = ", ".join(
        f"{sql_literal(key)}, array_compact({parse_array_elements(f'record.{key}', VARIANT_MAP_SCHEMA)})"
        for key in array_keys
    )
    element_values = (
        parse_object_records(
            repartition_if_small(export, "record_no"), schema_for_keys(array_keys)
        )
        .selectExpr(f"stack({len(array_keys)}, {stack_args}) AS (array_name, objects)")
        .selectExpr("*", "map_keys(get(objects, 0)) AS first_keys")
        .selectExpr("array_name", "first_keys", "explode(objects) AS object")
        .selectExpr(
            "*", "explode(array_union(first_keys, map_keys(object))) AS json_key"
        )
        .selectExpr(
            "array_name",
            "json_key",
            "array_contains(first_keys, json_key) AS is_column",
            "object[json_key] AS value",
        )
    )
    return summarize(
        element_values,
        ["array_name", "json_key"],
        carried="count_if(is_column AND value IS NOT NULL)",
        padded="count_if(value IS NULL)",
        lost=f"count_if(NOT is_column AND {is_present('value')})",
    )
