"""Tables partitioned by key hash, so that a small batch reads only the files that hold its keys.

The bucket count scales with table size. A lookup therefore reads about the same amount of data
from a large table as from a small one, until the table reaches MAX_BUCKETS and the buckets grow.

Each bucket covers a hash range and is sorted by hash. For a batch with few keys, Parquet's page
index limits the scan to about one page per key, regardless of bucket size and even if the batch
touches every bucket.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame

from almoner.operators.frames import (
    compressed_writer,
    schema_ddl,
    source_bytes,
    summarize,
    union_all,
)
from almoner.operators.joins import narrowed
from almoner.sources.folders import scratch_path

BYTES_PER_BUCKET = 4 << 20
# Capped because the buckets a batch needs are collected to the driver for partition pruning.
MAX_BUCKETS = 1 << 16
ROWS_PER_PAGE = 1000
# Each span adds a predicate to the scan filter. A batch with more spans reads its buckets in full.
MAX_SPANS = 256
_HASHES = 1 << 30

# An inclusive (min, max) hash range that falls within a single bucket of any table.
Span = tuple[int, int]


class Part(NamedTuple):
    """A subset of a table's rows, with _key_hash and _bucket columns if it has multiple buckets."""

    rows: DataFrame
    n_buckets: int = 1

    @classmethod
    def write(cls, df: DataFrame, key: str, path: str) -> "Part":
        """Write rows into hash buckets at a new path, skipping the write if they fit in one bucket."""
        n_buckets = min(
            1 << (source_bytes(df) // BYTES_PER_BUCKET).bit_length(), MAX_BUCKETS
        )
        if n_buckets == 1:
            return cls(df)
        hashed = df.selectExpr("*", _hash(key)).selectExpr("*", _bucket(n_buckets))
        # Unlike repartitioning, rebalancing lets several tasks write the bucket of a hot key.
        clustered = hashed.hint("rebalance", "_bucket").sortWithinPartitions(
            "_bucket", "_key_hash"
        )
        writer = compressed_writer(clustered).option(
            "parquet.page.row.count.limit", ROWS_PER_PAGE
        )
        writer.partitionBy("_bucket").parquet(path)
        return cls.read(df, n_buckets, path)

    @classmethod
    def read(cls, template_df: DataFrame, n_buckets: int, path: str) -> "Part":
        reader = template_df.sparkSession.read.schema(
            f"{schema_ddl(template_df)}, _key_hash INT, _bucket INT"
        )
        return cls(reader.parquet(path), n_buckets)

    def within(self, spans: Sequence[Span]) -> DataFrame:
        """Return rows whose key hash is in ``spans``, and possibly others from the same buckets."""
        if self.n_buckets == 1:
            return self.rows
        df = self.rows
        bucket_ids = sorted(
            {min_hash * self.n_buckets // _HASHES for min_hash, _ in spans}
        )
        if len(bucket_ids) < self.n_buckets:
            df = df.filter(f"_bucket IN ({', '.join(map(str, [-1, *bucket_ids]))})")
        if 0 < len(spans) <= MAX_SPANS:
            predicates = (
                f"_key_hash >= {min_hash} AND _key_hash <= {max_hash}"
                for min_hash, max_hash in spans
            )
            df = df.filter(" OR ".join(predicates))
        return df.drop("_key_hash", "_bucket")


@dataclass(frozen=True)
class KeyBuckets:
    """A table bucketed for repeated lookups by ``key``, a SQL expression."""

    key: str
    parts: Sequence[Part]

    @classmethod
    def of(cls, table: DataFrame, key: str) -> "KeyBuckets":
        return cls(
            key, [Part.write(table, key, scratch_path(table.sparkSession, "buckets"))]
        )

    def narrowed(self, wanted: DataFrame) -> DataFrame:
        """Return a superset of the rows whose key is in ``wanted``, one column of the key's type."""
        spans = []
        if any(part.n_buckets > 1 for part in self.parts):
            hashes = wanted.toDF("wanted").dropna().selectExpr(_hash("wanted"))
            bounds = {"least": "min(_key_hash)", "most": "max(_key_hash)"}
            spans = (
                summarize(hashes, [_bucket(MAX_BUCKETS)], **bounds)
                .select(*bounds)
                .collect()
            )
        return narrowed(
            union_all(part.within(spans) for part in self.parts), self.key, wanted
        )


def _hash(key: str) -> str:
    # The low bits of the hash are reserved for the bitmap that further filters a bucket's rows.
    return f"int(xxhash64({key}) >> 32 & {_HASHES - 1}) AS _key_hash"


def _bucket(n_buckets: int) -> str:
    return f"int(_key_hash div {_HASHES // n_buckets}) AS _bucket"
