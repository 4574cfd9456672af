"""Deduplication and merges by key. Parquet is immutable, so updates return the table's new state."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from almoner.functions.text import sql_literal
from almoner.operators.frames import materialize, summarize
from almoner.operators.joins import (
    KeySample,
    join_with_auto_broadcast,
    is_large,
    lookup,
    materialize_if_large,
    sparse_lookup,
)
from almoner.operators.key_filter import KeyFilter

# At this hash length, about 1% of ten billion distinct strings collide with another.
SHORT_HASH_BITS = 40


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row per key, ordered by the ``order_by`` SQL expressions with nulls first.

    This uses an aggregate, so each task reduces a hot key to one row before the shuffle.
    """
    value_cols = ", ".join(column for column in df.columns if column not in keys)
    first_row_sql = f"min_by(struct({value_cols}), struct({', '.join(order_by)}))"
    return summarize(df, keys, _first=first_row_sql).selectExpr(*keys, "_first.*")


def flag_duplicates(
    df: DataFrame,
    key: str,
    position: str,
    flag: str = "repeated",
    among: str = "true",
    keys_like: KeySample | None = None,
    few_reads: bool = False,
) -> DataFrame:
    """Flag rows whose non-null key already occurs at an earlier position.

    ``position`` is a SQL expression; only rows that satisfy ``among`` count as occurrences.
    Only duplicated keys are joined back, so the input rarely needs a shuffle.
    Large inputs are scanned extra times to reduce shuffling, unless ``few_reads`` is set.
    """
    occurrences = df.filter(f"{key} IS NOT NULL AND ({among})")
    if dict(df.dtypes)[key] == "string" and is_large(df) and not few_reads:
        occurrences = _duplicate_candidates(occurrences, key)
    key_stats = summarize(
        occurrences, [key], _first=f"min({position})", _rows="count(1)"
    )
    duplicate_keys = materialize_if_large(key_stats.filter("_rows > 1").drop("_rows"))
    is_duplicate = expr(f"coalesce({position} > _first, false)")
    joined = (lookup if few_reads else sparse_lookup)(
        df, duplicate_keys, key, keys_like=keys_like
    )
    return joined.withColumn(flag, is_duplicate).drop("_first")


def update_from(table: DataFrame, updates: DataFrame, key: str) -> DataFrame:
    """Overwrite matching rows with the columns of ``updates`` (one row per key), including nulls."""
    update_cols = [column for column in updates.columns if column != key]
    update_structs = updates.selectExpr(
        key, f"struct({', '.join(update_cols)}) AS _new"
    )
    select_exprs = [
        (
            f"IF(_new IS NULL, {column}, _new.{column}) AS {column}"
            if column in update_cols
            else column
        )
        for column in table.columns
    ]
    return join_with_auto_broadcast(table, update_structs, key).selectExpr(
        *select_exprs
    )


def rows_to_insert(
    table: DataFrame, candidates: DataFrame, key: str, order_by: Sequence[str]
) -> DataFrame:
    """Return the first candidate row for each ``key`` (a SQL expression) not yet in the table."""
    deduplicated = first_per_key(
        candidates.withColumn("_key", expr(key)), ["_key"], order_by
    )
    return deduplicated.join(
        table.selectExpr(f"{key} AS _key"), "_key", "left_anti"
    ).drop("_key")


def upsert_columns(
    table: DataFrame, source: DataFrame, key: str, columns: Sequence[str]
) -> DataFrame:
    """Upsert ``source``: insert full rows for new keys and update only ``columns`` for existing ones."""
    existing = table.selectExpr(key, "struct(*) AS _old")
    incoming = source.selectExpr(key, "struct(*) AS _new")

    def merge_column_sql(column: str) -> str:
        preferred, fallback = (
            ("_new", "_old") if column in columns else ("_old", "_new")
        )
        return f"IF({preferred} IS NULL, {fallback}.{column}, {preferred}.{column}) AS {column}"

    return existing.join(incoming, key, "full").selectExpr(
        *map(merge_column_sql, table.columns)
    )


def find_unmatched_keys(
    key: str, sides: dict[str, DataFrame], **aggregates: str
) -> DataFrame:
    """Return keys found in only one of two named DataFrames, with their ``side`` and aggregates."""
    (left_name, left), (right_name, right) = sides.items()
    left = left.selectExpr("*", "true AS _left")
    right = right.selectExpr("*", "false AS _left")
    combined = left.unionByName(right)
    side_sql = f"""CASE WHEN bool_and(_left) THEN {sql_literal(left_name)}
        WHEN NOT bool_or(_left) THEN {sql_literal(right_name)} END"""
    return summarize(combined, [key], side=side_sql, **aggregates).filter(
        "side IS NOT NULL"
    )


def _duplicate_candidates(df: DataFrame, key: str) -> DataFrame:
    """Return all rows with a duplicate key plus a few false positives, shuffling only short hashes."""
    short_hash = f"shiftrightunsigned(xxhash64({key}), {64 - SHORT_HASH_BITS})"
    duplicate_hashes = summarize(
        df, [f"{short_hash} AS _short"], _rows="count(1)"
    ).filter("_rows > 1")
    return KeyFilter.of(materialize(duplicate_hashes.drop("_rows"))).passing(
        df, short_hash
    )
