"""Parse raw export records, keeping each value as a variant until its declared type is applied."""

import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from almoner.functions.json_numbers import with_exact_numbers
from almoner.functions.text import sql_literal, sql_literals

STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Schema for reading a record with arbitrary keys, preserving their order.
VARIANT_MAP_SCHEMA = "MAP<STRING, VARIANT>"


def schema_for_keys(keys: Iterable[str]) -> str:
    """Return a struct schema that reads only the given keys, each as a variant."""
    return f"STRUCT<{', '.join(f'{key}: VARIANT' for key in keys)}>"


def allow_duplicate_keys(spark: SparkSession) -> None:
    """Configure Spark to keep the last value of a duplicate key instead of rejecting the object."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", True)


def parse_records(export: DataFrame, record_schema: str) -> DataFrame:
    """Parse json_text into a ``record`` column, which is null unless it is exactly one JSON object.

    Spark stops reading after the first value and returns partial results for malformed input. The
    text is therefore parsed as the first of two elements in an envelope. The second is a random
    sentinel that the input cannot forge, which detects text that is truncated, has trailing content
    or closes the envelope early.
    """
    allow_duplicate_keys(export.sparkSession)
    sentinel = f"seal_{uuid.uuid4().hex}"
    exact_json = with_exact_numbers("json_text")
    envelope = f"""concat('{{"{sentinel}":[', {exact_json}, ',{{"{sentinel}":1}}]}}')"""
    element_schema = record_schema.replace(
        "STRUCT<", f"STRUCT<{sentinel}: VARIANT, ", 1
    )
    envelope_schema = sql_literal(f"{sentinel} ARRAY<{element_schema}>, broken STRING")
    options = {**STRICT_JSON_OPTIONS, "columnNameOfCorruptRecord": "broken"}
    options_sql = sql_literals(part for option in options.items() for part in option)
    elements = f"_read.{sentinel}"
    is_valid = f"_read.broken IS NULL AND size({elements}) = 2 AND get({elements}, 1).{sentinel} IS NOT NULL"
    parsed = export.selectExpr(
        "*", f"from_json({envelope}, {envelope_schema}, map({options_sql})) AS _read"
    )
    return parsed.selectExpr(
        *export.columns, f"IF({is_valid}, {elements}[0], NULL) AS record"
    )


def parse_object_records(export: DataFrame, record_schema: str) -> DataFrame:
    """Return (record_no, record) for the records that are valid JSON objects."""
    parsed = parse_records(export, record_schema)
    return parsed.selectExpr("record_no", f"{explode_non_null('record')} AS record")


def explode_non_null(value: str) -> str:
    """Return a generator expression that emits one row for a non-null value and none for null.

    Used instead of a filter, which Spark would push down below the projection, parsing the JSON
    twice.
    """
    return f"explode(array_compact(array({value})))"


def parse_array_elements(array: str, element_schema: str) -> str:
    """Cast a variant to an array of ``element_schema``.

    Elements that are not objects become null. A value that is not an array yields an empty array.
    """
    return f"coalesce(try_cast({array} AS ARRAY<{element_schema}>), array())"
