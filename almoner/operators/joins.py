"""Skew-tolerant equi-joins for data in which one key has a large share of all rows.

Adaptive query execution (AQE) splits some skewed joins, but not when the other side was just
aggregated on the join key, and above 2,000 shuffle partitions it mostly sees averaged block
sizes. These joins do not rely on AQE.
"""

import re
import uuid
from collections.abc import Callable, Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)

from almoner.operators.frames import (
    materialize,
    materialize_with,
    schema_ddl,
    source_bytes,
    summarize,
)
from almoner.operators.key_filter import KeyFilter

# A single task can easily handle an input this small, even if every row has the same key.
SKEW_FREE_BYTES = 32 << 20
ROWS_PER_SALT = 100_000
SAMPLED_SHARE = 0.001
# The hot key list is broadcast, so its size is capped. Any key beyond the cap is joined without
# salting and accounts for less than 0.01% of the rows.
MAX_HOT_KEYS = 10_000
# A key is frequent if it repeats in a sample of about this many rows. These keys are also broadcast.
FREQUENCY_SAMPLE_SIZE = 1_000_000
MAX_FREQUENT_KEYS = 200_000
ROWS_PER_TILE = 256
# Each task explodes the arrays from about this many bytes of a stored table and holds them in memory.
OVERLAP_BYTES_PER_TASK = 1 << 20
# Maximum number of 64-bit words in the broadcast bitmap used to prefilter a table.
BITMAP_WORDS = 1 << 20

TASK = "_task"

Expansion = Callable[[DataFrame], DataFrame]


class KeySample:
    """A lazily computed, cached sample of a table's key columns, shared by multiple lookups."""

    def __init__(self, rows: DataFrame):
        self.rows = rows

    @cached_property
    def drawn(self) -> DataFrame:
        return materialize(_sample(self.rows))


def fits_broadcast(table: DataFrame) -> bool:
    """Return whether a DataFrame's total input size is within the session's broadcast threshold."""
    threshold = table.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold")
    number, unit = re.fullmatch(
        r"(-?\d+)([kmgt]?)b?", threshold.strip().lower()
    ).groups()
    return source_bytes(table) <= int(number) * 1024 ** ["", "k", "m", "g", "t"].index(
        unit
    )


def is_large(rows: DataFrame) -> bool:
    """Return whether a DataFrame's input is large enough to justify extra work to avoid a shuffle."""
    return source_bytes(rows) > SKEW_FREE_BYTES


def materialize_if_large(table: DataFrame) -> DataFrame:
    """Materialize a result derived from large inputs, so that joins are planned on its own size."""
    return table if fits_broadcast(table) else materialize(table)


def join_with_auto_broadcast(
    rows: DataFrame, table: DataFrame, on: str | list[str], how: str = "left"
) -> DataFrame:
    """Join rows with distinct keys to a table, broadcasting it if it is known to be small."""
    return rows.join(broadcast(table) if fits_broadcast(table) else table, on, how)


def lookup(
    rows: DataFrame,
    table: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    keys_like: DataFrame | KeySample | None = None,
    expand: Expansion | None = None,
) -> DataFrame:
    """Join rows with possibly skewed or null keys to a table with few rows per key.

    The table is broadcast if it is known to be small. Otherwise hot keys are detected by sampling
    and only those are salted. Sampling affects partitioning only, never the result. If given,
    ``keys_like`` is sampled instead: a DataFrame with the same keys that is cheaper to read.

    ``how`` is 'left', 'inner', 'left_semi' or 'left_anti'. If the rows must be exploded first,
    pass that step as ``expand``. The sample is then taken before the expansion, and Spark, which
    cannot estimate a generator's output size, is prevented from broadcasting the expanded rows.
    """
    keys = [on] if isinstance(on, str) else list(on)
    sample_source = rows if keys_like is None else keys_like
    rows = expand(rows) if expand else rows
    if schema_ddl(rows, keys) != schema_ddl(table, keys):
        raise TypeError(
            f"{keys} must have the same types on both sides, so that they hash alike"
        )
    if fits_broadcast(table):
        return rows.join(broadcast(table), keys, how)
    rows, table, salt_cols = _salt_join_sides(
        rows, table, keys, _find_hot_keys(sample_source, keys, expand)
    )
    return rows.join(
        table.hint("merge") if expand else table, [*keys, *salt_cols], how
    ).drop(*salt_cols)


def overlap_lookup(
    rows: DataFrame, table: DataFrame, key: str, array_col: str, expand: Expansion
) -> DataFrame:
    """Run an inner ``lookup`` on a stored table, with one match per shared ``array_col`` element.

    Each row is shuffled once, by its key. Its array is exploded only in the task that joins it.
    """
    min_partitions = source_bytes(table) // OVERLAP_BYTES_PER_TASK
    *sides, salt_cols = _salt_join_sides(
        expand(rows), table, [key], _find_hot_keys(rows, [key], expand)
    )
    rows, table = (
        repartition_with_task_id(side, [key, *salt_cols], min_partitions).withColumn(
            array_col, explode(array_col)
        )
        for side in sides
    )
    temp_cols = [TASK, array_col, *salt_cols]
    return rows.join(table.hint("shuffle_hash"), [key, *temp_cols]).drop(*temp_cols)


def repartition_with_task_id(
    rows: DataFrame, keys: Sequence[str], min_partitions: int = 1
) -> DataFrame:
    """Repartition rows by ``keys`` and add the partition ID as the TASK column.

    Subsequent windows and joins whose keys include TASK need no further shuffle.
    """
    num_partitions = max(
        min_partitions, int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    partition_id = pmod(xxhash64(*keys), lit(num_partitions)).cast("int")
    return rows.withColumn(TASK, partition_id).repartitionById(num_partitions, TASK)


def sparse_lookup(
    rows: DataFrame,
    table: DataFrame,
    key: str,
    keys_like: DataFrame | KeySample | None = None,
) -> DataFrame:
    """Run a left ``lookup`` with few matches, using a Bloom filter to avoid shuffling the rest.

    Both DataFrames may be read twice.
    """
    if fits_broadcast(table) or not is_large(rows):
        return lookup(rows, table, key, keys_like=keys_like)
    candidates, unmatched = KeyFilter.of(table.select(key)).split(rows, key)
    joined = lookup(candidates, table, key, keys_like=keys_like)
    return joined.unionByName(unmatched, allowMissingColumns=True)


def frequent_key_lookup(
    rows: DataFrame, table: DataFrame, key: str, keys_like: DataFrame
) -> DataFrame:
    """Run a left ``lookup`` that joins frequent keys separately, to a small subset of the table.

    Only rows with the remaining keys are shuffled, and none of those keys is hot. Sampling
    affects partitioning only, never the result. All DataFrames may be read twice.
    """
    if fits_broadcast(table) or not is_large(keys_like):
        return lookup(rows, table, key, keys_like=keys_like)
    fraction = FREQUENCY_SAMPLE_SIZE / max(keys_like.count(), FREQUENCY_SAMPLE_SIZE)
    sample = keys_like.select(key).sample(fraction, seed=0)
    key_counts = summarize(
        sample, [f"xxhash64({key}) AS _popular"], n="count(1)"
    ).filter("n > 1")
    frequent_keys = materialize(
        key_counts.orderBy(desc("n")).limit(MAX_FREQUENT_KEYS).drop("n")
    )

    def join_frequent_keys(side: DataFrame, how: str) -> DataFrame:
        return side.join(
            broadcast(frequent_keys), expr(f"xxhash64({key}) = _popular"), how
        )

    frequent_table = materialize(join_frequent_keys(table, "left_semi"))
    joined = lookup(
        join_frequent_keys(rows, "left_semi"), frequent_table, key, keys_like=keys_like
    )
    return joined.unionByName(
        join_frequent_keys(rows, "left_anti").join(table, key, "left")
    )


def mark_present(
    rows: DataFrame,
    column: str,
    values: DataFrame,
    flag: str,
    keys_like: DataFrame | KeySample | None = None,
) -> DataFrame:
    """Flag rows whose ``column`` is in ``values``, a single-column DataFrame of distinct values."""
    present = values.toDF(column).selectExpr(column, f"true AS {flag}")
    flagged = lookup(rows, present, column, keys_like=keys_like)
    return flagged.withColumn(flag, expr(f"{flag} IS NOT NULL"))


def mark_mostly_present(
    rows: DataFrame, column: str, values: DataFrame, flag: str, source: DataFrame
) -> DataFrame:
    """Flag rows like ``mark_present``, optimized for large inputs where nearly all rows match.

    Only distinct values are shuffled, and the missing ones are joined back. They are read from
    ``source``: either ``rows`` or a cheaper DataFrame that contains all of the same values.
    """
    if fits_broadcast(values) or not is_large(source):
        return mark_present(rows, column, values, flag, source)
    distinct_values = source.select(column).dropna().distinct()
    missing = materialize(
        distinct_values.join(values.toDF(column), column, "left_anti")
    )
    flagged = sparse_lookup(
        rows, missing.selectExpr(column, f"false AS {flag}"), column, source
    )
    return flagged.withColumn(flag, expr(f"coalesce({flag}, {column} IS NOT NULL)"))


def narrowed(table: DataFrame, key: str, wanted: DataFrame) -> DataFrame:
    """Prefilter a large table to approximately the keys in the single-column DataFrame ``wanted``.

    The table is scanned but never shuffled: the keys are hashed into a bitmap of bounded size,
    which keeps all matching rows plus a few false positives. ``key`` is a SQL expression of the
    same type as ``wanted``. A table that is already small is returned unfiltered.
    """
    if fits_broadcast(table):
        return table

    def bitmap_position_sql(value: str) -> tuple[str, str]:
        return (
            f"pmod(xxhash64({value}) >> 6, {BITMAP_WORDS})",
            f"int(xxhash64({value}) & 63)",
        )

    word, bit = bitmap_position_sql("_wanted")
    bitmap = summarize(
        wanted.toDF("_wanted"), [f"{word} AS _word"], _bits=f"bit_or(1L << {bit})"
    )
    word, bit = bitmap_position_sql(key)
    is_set = expr(f"{word} = _word AND getbit(_bits, {bit}) = 1")
    return materialize(table.join(broadcast(bitmap), is_set, "left_semi"))


def tiled_join(left: DataFrame, right: DataFrame, on: Sequence[str]) -> DataFrame:
    """Inner-join two DataFrames that may both have many rows per key.

    The output for a large key is split into tiles of about ``ROWS_PER_TILE`` rows per side, which
    are spread across tasks. Rows are assigned to tiles by content hash, so each side needs an ID.
    """
    keys = list(on)
    tagged_keys = left.selectExpr(*keys, "true AS _left").union(
        right.selectExpr(*keys, "false")
    )
    tile_counts = summarize(
        tagged_keys.dropna(),
        keys,
        _down=f"ceil(count_if(_left) / {ROWS_PER_TILE})",
        _across=f"ceil(count_if(NOT _left) / {ROWS_PER_TILE})",
    )
    tile_counts, metrics = materialize_with(
        tile_counts.filter("_down * _across > 1"), keys="count(1)"
    )
    if not metrics["keys"]:
        return left.join(right, keys)
    tile_keys = [*keys, "_down", "_across"]
    num_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def assign_tiles(side: DataFrame, hash_col: str, replica_col: str) -> DataFrame:
        return (
            lookup(side.dropna(subset=keys), tile_counts, keys)
            .withColumn(
                hash_col,
                pmod(xxhash64(*side.columns), expr(f"coalesce({hash_col}, 1)")),
            )
            .withColumn(
                replica_col,
                expr(f"explode(sequence(0, coalesce({replica_col}, 1) - 1))"),
            )
            .repartition(num_partitions, *tile_keys)
        )

    left = assign_tiles(left, "_down", "_across")
    right = assign_tiles(right, "_across", "_down")
    return left.join(right.hint("merge"), tile_keys).drop("_down", "_across")


def _salt_join_sides(
    rows: DataFrame, table: DataFrame, keys: list[str], hot_keys: DataFrame | None
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Return both sides of a lookup, salted if any key is hot, and the salt columns to join on."""
    if hot_keys is None:
        return rows, table, []
    salt_col = f"_salt_{uuid.uuid4().hex}"
    # Salting by input partition also spreads identical rows and is deterministic on task retry.
    rows = _add_salt(
        rows, keys, hot_keys, salt_col, lambda n: pmod(spark_partition_id(), n)
    )
    table = _add_salt(
        table, keys, hot_keys, salt_col, lambda n: explode(sequence(lit(0), n - 1))
    )
    return rows, table, [salt_col]


def _add_salt(
    side: DataFrame,
    keys: list[str],
    hot_keys: DataFrame,
    name: str,
    salt_fn: Callable[[Column], Column],
) -> DataFrame:
    """Add the salt column ``name``, computed by ``salt_fn`` from the salt count of each row's key."""
    hot_keys = hot_keys.toDF(f"{name}_key", f"{name}_count")
    key_hash, salt_count = map(col, hot_keys.columns)
    joined = side.join(broadcast(hot_keys), xxhash64(*keys) == key_hash, "left")
    return joined.withColumn(name, salt_fn(coalesce(salt_count, lit(1)))).drop(
        *hot_keys.columns
    )


def _sample(rows: DataFrame) -> DataFrame:
    return rows.sample(SAMPLED_SHARE, seed=0)


def _find_hot_keys(
    source: DataFrame | KeySample, keys: list[str], expand: Expansion | None
) -> DataFrame | None:
    """Return the hash and salt count of each key that needs multiple tasks, or None if none does."""
    is_shared = isinstance(source, KeySample)
    if source_bytes(source.rows if is_shared else source) <= SKEW_FREE_BYTES:
        return None
    sample = source.drawn if is_shared else _sample(source)
    sample = (expand(sample) if expand else sample).select(
        xxhash64(*keys).alias("_hot_key")
    )
    salt_count_sql = f"CAST(ceil(count(1) / {SAMPLED_SHARE * ROWS_PER_SALT}) AS INT)"
    hot_keys = summarize(sample, ["_hot_key"], _salts=salt_count_sql).filter(
        "_salts > 1"
    )
    hot_keys, metrics = materialize_with(
        hot_keys.orderBy(desc("_salts")).limit(MAX_HOT_KEYS), n="count(1)"
    )
    return hot_keys if metrics["n"] else None
