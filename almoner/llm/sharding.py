"""Assign rows to shards with Maglev consistent hashing, using only Spark SQL expressions.

The lookup table follows Eisenbud et al., "Maglev" (2016). It has a prime number of slots, and each
shard has a preference order over them that depends only on its id. Shards claim their next free
slot round-robin, so slots are evenly distributed, and adding or removing a shard reassigns few
rows among the other shards. A row's slot is a hash of its key.
"""

import hashlib
import math
from collections.abc import Sequence
from itertools import cycle, islice

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, lit, pmod, posexplode, split, xxhash64

from almoner.llm.tasks import temp_column_name

# The lookup table is built before any row is read and then broadcast, so its size is capped.
MAX_SLOTS = 2_000_003


def build_lookup_table(shards: int | Sequence[int], n_slots: int = 65_537) -> list[int]:
    """Return the shard id for each slot. ``shards`` is a shard count or a sequence of shard ids.

    With 100 slots per shard, the shards' slot counts differ by at most 1%.
    """
    shard_ids = sorted(set(range(shards) if isinstance(shards, int) else shards))
    if not 1 < n_slots <= MAX_SLOTS or not _is_prime(n_slots):
        raise ValueError(f"n_slots must be a prime of at most {MAX_SLOTS}")
    if not 0 < len(shard_ids) <= n_slots:
        raise ValueError("there must be at least one shard, and a slot for each")
    next_slot = {shard_id: _hash("first", shard_id) % n_slots for shard_id in shard_ids}
    # Any step size visits every slot because n_slots is prime.
    step = {
        shard_id: _hash("step", shard_id) % (n_slots - 1) + 1 for shard_id in shard_ids
    }
    table = [None] * n_slots
    for shard_id in islice(cycle(shard_ids), n_slots):
        while table[next_slot[shard_id]] is not None:
            next_slot[shard_id] = (next_slot[shard_id] + step[shard_id]) % n_slots
        table[next_slot[shard_id]] = shard_id
    return table


def assign_shards(
    df: DataFrame,
    shards: int | Sequence[int] = 64,
    key: str = "doc_id",
    n_slots: int = 65_537,
) -> DataFrame:
    """Add or replace the ``slot`` and ``shard`` columns, without a shuffle.

    Assignment depends only on the key, not on text content, so duplicate rows go to the same shard,
    as do all rows with a null key. Empty input produces an empty result.
    """
    slot_col = temp_column_name()
    shard_col = temp_column_name()
    shard_by_slot = split(
        lit(",".join(map(str, build_lookup_table(shards, n_slots)))), ","
    )
    lookup_df = df.sparkSession.range(1, numPartitions=1).select(
        posexplode(shard_by_slot.cast("array<int>")).alias(slot_col, shard_col)
    )
    with_slot = df.withColumn(slot_col, pmod(xxhash64(key), lit(n_slots)).cast("int"))
    joined = with_slot.join(broadcast(lookup_df), slot_col)
    return joined.withColumns({"slot": col(slot_col), "shard": col(shard_col)}).drop(
        slot_col, shard_col
    )


def write_shards(sharded_df: DataFrame, path: str) -> DataFrame:
    """Write rows as Parquet to ``path/shard=N`` and read them back. ``path`` must not exist.

    Spark splits large shards across several tasks and files, and coalesces small ones into one task.
    """
    sharded_df.hint("rebalance", "shard").write.partitionBy("shard").parquet(path)
    return sharded_df.sparkSession.read.schema(sharded_df.schema).parquet(path)


def _hash(salt: str, shard_id: int) -> int:
    return int.from_bytes(
        hashlib.blake2b(f"{salt} {shard_id}".encode(), digest_size=8).digest()
    )


def _is_prime(number: int) -> bool:
    return all(number % divisor for divisor in range(2, math.isqrt(number) + 1))
