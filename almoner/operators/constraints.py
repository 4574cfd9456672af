"""Constraint checks. Parquet does not enforce constraints, so each check returns its violations."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from almoner.functions.text import sql_literal
from almoner.operators.frames import summarize, union_all

EXAMPLES_IN_ERROR = 5


class ConstraintViolation(Exception):
    """Raised when data violates a constraint and must not be published."""


def count_missing_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count the nulls in each column. Returns (column_name, row_count, missing)."""
    counts = summarize(
        df, [], _rows="count(1)", **{name: f"count({name})" for name in columns}
    )
    non_null_counts = counts.unpivot("_rows", list(columns), "column_name", "_filled")
    return non_null_counts.selectExpr(
        "column_name", "_rows AS row_count", "_rows - _filled AS missing"
    )


def find_duplicate_keys(
    df: DataFrame, column: str, ignore_case: bool = False
) -> DataFrame:
    """Find duplicate non-null keys. Returns (column_name, key_value, occurrences)."""
    key_counts = _count_occurrences(df, f"lower({column})" if ignore_case else column)
    return _format_key_report(key_counts.filter("occurrences > 1"), column)


def find_orphan_keys(df: DataFrame, column: str, parent_keys: DataFrame) -> DataFrame:
    """Find non-null keys missing from the single-column DataFrame ``parent_keys``.

    Returns the same columns as ``find_duplicate_keys``.
    """
    key_counts = _count_occurrences(df, column)
    return _format_key_report(
        key_counts.join(parent_keys.toDF("key_value"), "key_value", "left_anti"), column
    )


def find_invalid_values(
    df: DataFrame, invalid_conditions: Mapping[str, str]
) -> DataFrame:
    """Find values matching their column's SQL condition. Returns (column_name, bad_text, occurrences)."""
    masked_df = df.selectExpr(
        *(
            f"IF({condition}, {name}, NULL) AS {name}"
            for name, condition in invalid_conditions.items()
        )
    )
    invalid_df = masked_df.unpivot(
        [], list(invalid_conditions), "column_name", "bad_text"
    ).dropna()
    return summarize(invalid_df, ["column_name", "bad_text"], occurrences="count(1)")


def require_no_violations(violations: Mapping[str, DataFrame]) -> None:
    """Raise with sample rows unless every DataFrame is empty. Keys describe the violations."""
    examples_df = union_all(
        df.selectExpr(
            f"concat({sql_literal(description)}, ': ', to_json(struct(*))) AS example"
        )
        for description, df in violations.items()
    )
    examples = examples_df.orderBy("example").take(EXAMPLES_IN_ERROR)
    if examples:
        raise ConstraintViolation("; ".join(row.example for row in examples))


def _count_occurrences(df: DataFrame, key_expr: str) -> DataFrame:
    non_null_df = df.filter(f"{key_expr} IS NOT NULL")
    return summarize(non_null_df, [f"{key_expr} AS key_value"], occurrences="count(1)")


def _format_key_report(key_counts: DataFrame, column: str) -> DataFrame:
    return key_counts.selectExpr(
        f"{sql_literal(column)} AS column_name",
        "CAST(key_value AS STRING) AS key_value",
        "occurrences",
    )
