"""Compute Kneser-Ney n-gram counts with Spark and store them in sharded hash tables.

A token is a word or an end-of-text marker, and the start of each text is padded to a full context.
Highest-order n-grams are counted directly from the texts. Lower orders use continuation counts (the
number of distinct preceding tokens), so each order is derived from the one above: for each n-gram,
the task that writes a shard emits one count for its suffix and its contribution to the totals of
its context.

Rows are pre-aggregated before every shuffle and partitioned by their own hash. This avoids skew: a
frequent context such as "of the" produces one row per task that saw it, and its n-grams are spread
across all shards.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import xxhash
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame

from almoner.llm.hash_arrays import (
    ShardedHashTable,
    Rows,
    HashRuns,
    open_memory_mapped,
    pack_rows,
    shard_ranges,
    unpack_rows,
)
from almoner.llm.tasks import slice_by_bytes
from almoner.llm.words import HASH_MULTIPLIER, split_words
from almoner.operators.frames import materialize, observe_metrics, union_all
from almoner.sources.folders import Folder, scratch_path

TEXT_BYTES_PER_BLOCK = 4 << 20
ROWS_PER_MERGE = 2_000_000

# The keys of a context, its n-grams and their suffixes share this many leading bits, taken from the
# hash of the context's last word. Each prefix is thus a partition that can be counted on its own.
PARTITION_BITS = 4
_PARTITION_MASK = np.uint64(2**64 - 2 ** (64 - PARTITION_BITS))

# Hashes are many times larger than compressed text, so large inputs are processed in waves (at most
# one per partition), with only one wave's shuffle files on disk. This is the minimum wave size.
TOKENS_PER_WAVE = 2 << 20
TOKENS_PER_TASK = 1 << 20

# Words never contain spaces, so none matches this marker. It also marks start-of-text in contexts.
_END_TOKEN_HASH = np.uint64(xxhash.xxh3_64_intdigest(b" end"))

BLOCKS_SCHEMA = "ids ARRAY<BIGINT>, n_tokens BIGINT, vocabulary BINARY, codes BINARY, lengths BINARY"
PACKETS_SCHEMA = "table STRING, shard BIGINT, packet ARRAY<BINARY>"


class Tokens(NamedTuple):
    """A dictionary-encoded block: ``codes`` into a ``vocabulary`` of hashes, and text lengths."""

    vocabulary: np.ndarray
    codes: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Tokens":
        words = split_words(pc.ascii_lower(texts))
        codes = np.insert(words.codes, np.cumsum(words.lengths), len(words.vocabulary))
        return cls(
            np.append(words.hashes(), _END_TOKEN_HASH),
            codes,
            words.lengths.astype(np.int32) + 1,
        )

    @classmethod
    def read(cls, block: pa.StructScalar) -> "Tokens":
        vocabulary, codes, lengths = (block[name].as_buffer() for name in cls._fields)
        codes = pa.decompress(codes, 4 * block["n_tokens"].as_py(), "zstd")
        high_plane, *lower_planes = np.frombuffer(codes, np.uint8).reshape(4, -1)[::-1]
        codes = high_plane.astype(np.int32)
        for plane in lower_planes:
            codes <<= 8
            codes |= plane
        return cls(
            np.frombuffer(vocabulary, np.uint64),
            codes,
            np.frombuffer(lengths, np.int32),
        )

    def as_block(self, ids: pa.Array) -> pa.RecordBatch:
        """Serialize to a BLOCKS_SCHEMA row. Codes are small, so their byte planes compress well."""
        planes = self.codes.view(np.uint8).reshape(-1, 4).T.tobytes()
        return pa.record_batch(
            {
                "ids": pa.ListArray.from_arrays([0, len(ids)], ids),
                "n_tokens": [len(self.codes)],
                "vocabulary": [self.vocabulary.tobytes()],
                "codes": [pa.compress(planes, "zstd", asbytes=True)],
                "lengths": [self.lengths.tobytes()],
            }
        )

    def ngrams(self, order: int, wave: int = 0, wave_bits: int = 0) -> list[np.ndarray]:
        """Return the hash of each token in a wave, then its context keys by increasing length."""
        in_wave = self.vocabulary >> np.uint64(64 - wave_bits) == wave
        positions = np.flatnonzero(np.roll(_gather_flags(in_wave, self.codes), 1))
        end_code = len(self.vocabulary) - 1
        history = [
            self.codes.take(positions - lag, mode="wrap") for lag in range(order)
        ]
        for lag in range(2, order):
            history[lag][history[lag - 1] == end_code] = end_code
        keys = [self.vocabulary.take(codes) for codes in history]
        for length in range(2, order):
            keys[length] = _extend_context_key(keys[length - 1], keys[length])
        return keys


class Corpus(NamedTuple):
    """Persisted token blocks, each with a ``block`` id and the ``wave`` in which it is scored."""

    blocks: DataFrame
    n_tokens: int
    folder: str

    @classmethod
    def of(cls, texts: DataFrame, *partition_columns: str) -> "Corpus":
        """Tokenize and persist (id, text) rows once, so that retried tasks read identical input."""

        def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            return (tokens.as_block(ids) for ids, tokens in iter_token_blocks(batches))

        spark = texts.sparkSession
        path = scratch_path(texts.sparkSession)
        blocks, observation = observe_metrics(
            texts.mapInArrow(tokenize, BLOCKS_SCHEMA), n_tokens="sum(n_tokens)"
        )
        blocks = blocks.selectExpr("*", "monotonically_increasing_id() AS block")
        blocks = blocks.selectExpr(
            "*", f"(block + spark_partition_id()) % {1 << PARTITION_BITS} wave"
        )
        blocks.write.partitionBy(*partition_columns).parquet(path, compression="none")
        stored_blocks = spark.read.schema(blocks.schema).parquet(path)
        return cls(
            stored_blocks, observation.get["n_tokens"] or 0, Folder(spark, path).uri
        )

    @property
    def wave_bits(self) -> int:
        return min((self.n_tokens // TOKENS_PER_WAVE >> 1).bit_length(), PARTITION_BITS)

    @property
    def tasks_per_wave(self) -> int:
        """Task count for a wave. Spark would size it by all input bytes, not the wave's share."""
        spark = self.blocks.sparkSession
        target_tasks = (self.n_tokens >> self.wave_bits) // TOKENS_PER_TASK
        max_tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
        return max(spark.sparkContext.defaultParallelism, min(target_tasks, max_tasks))


def iter_token_blocks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.Array, Tokens]]:
    """Yield the ids and tokens of (id, text) rows in blocks of bounded size."""
    for batch in batches:
        ids = batch["id"]
        for texts in slice_by_bytes(batch["text"], TEXT_BYTES_PER_BLOCK):
            yield ids[: len(texts)], Tokens.of(texts)
            ids = ids[len(texts) :]


class Table(NamedTuple):
    """Identifies the count table for n-grams of order ``n``, or for their contexts.

    In the shuffle, an n-gram row holds the first n columns of ``Tokens.ngrams``, its raw frequency
    in the texts and its Kneser-Ney count. A context row holds its key, the total count of its
    n-grams, and the number of those with a count of 1, 2, and 3 or more.
    """

    n: int
    of_contexts: bool = False

    @property
    def name(self) -> str:
        return f"{'contexts' if self.of_contexts else 'ngrams'}-{self.n}"

    @property
    def n_hashes(self) -> int:
        return 1 if self.of_contexts else self.n

    @property
    def empty_packet(self) -> str:
        """SQL expression for a packet with no rows."""
        return (
            f"array_repeat(X'', {self.n_hashes + 2 * (4 if self.of_contexts else 2)})"
        )

    def keys(self, ngrams: list[np.ndarray]) -> np.ndarray:
        """Return this table's key for each token."""
        if self.of_contexts or self.n == 1:
            return ngrams[self.n - 1]
        return _extend_context_key(ngrams[self.n - 1], ngrams[0])

    def summed(self, rows: Rows) -> tuple[np.ndarray, Rows]:
        """Sum counts by key, returning the sorted distinct keys and one row per key."""
        runs = HashRuns(rows.hashes[0] if self.of_contexts else self.keys(rows.hashes))
        return runs.keys, runs.merged(rows)


UNIGRAM_TABLE = Table(1)


@dataclass(frozen=True)
class NgramCounts:
    """Stored count tables up to ``order``. Only the unigram table keeps raw frequencies."""

    folder: str
    order: int
    shard_bits: int

    @property
    def tables(self) -> dict[str, Table]:
        higher_order = (
            Table(n, of_contexts)
            for n in range(2, self.order + 1)
            for of_contexts in (True, False)
        )
        return {table.name: table for table in (UNIGRAM_TABLE, *higher_order)}

    def arrays(self, table: Table) -> ShardedHashTable:
        return ShardedHashTable(
            self.folder, table.name, self.shard_bits, whole_keys=table == UNIGRAM_TABLE
        )

    def count(self, corpus: Corpus) -> None:
        """Count n-grams and write every shard. The corpus must be stored without partition columns.

        Each wave scans all blocks for its own key partitions. Tasks receive file names and
        memory-map the files, since copying every block to Python in each wave would cost more than
        the counting.
        """
        wave_bits = min(corpus.wave_bits, self.shard_bits) if self.order > 1 else 0
        n_shards = 1 << self.shard_bits - wave_bits
        unigram_packets = []
        files = materialize(
            corpus.blocks.selectExpr("concat(_metadata.file_name) name").distinct()
        )
        files = files.repartition(corpus.tasks_per_wave)
        for wave in range(1 << wave_bits):
            packets = files.mapInArrow(
                partial(self._read, corpus.folder, wave, wave_bits), PACKETS_SCHEMA
            )
            shards = range(wave * n_shards, (wave + 1) * n_shards)
            for n in range(self.order, 0, -1):
                tables_to_write = {Table(n), Table(n + 1, True)} & set(
                    self.tables.values()
                ) - {UNIGRAM_TABLE}
                packets = self._gathered(packets, sorted(tables_to_write), shards)
            unigram_packets.append(materialize(packets))
        final_stage = self._gathered(
            union_all(unigram_packets), [UNIGRAM_TABLE], range(1 << self.shard_bits)
        )
        final_stage.write.format("noop").mode("append").save()

    def _read(
        self, folder: str, wave: int, wave_bits: int, files: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        names = (name for batch in files for name in batch["name"].to_pylist())
        blocks = (
            block for name in names for block in _read_token_blocks(f"{folder}/{name}")
        )
        ngrams = (block.ngrams(self.order, wave, wave_bits) for block in blocks)
        occurrences = (
            Rows(hashes, [np.ones_like(hashes[0], np.uint8)] * 2) for hashes in ngrams
        )
        for rows in _batch_rows(occurrences, ROWS_PER_MERGE // 4):
            yield self._packets(Table(self.order), rows)

    def _gathered(
        self, packets: DataFrame, tables_to_write: list[Table], shards: range
    ) -> DataFrame:
        """Aggregate packets by table and shard, writing ``tables_to_write`` and forwarding the rest."""

        def aggregate_shard(
            key: tuple, batches: Iterator[pa.RecordBatch]
        ) -> Iterator[pa.RecordBatch]:
            table = self.tables[key[0].as_py()]
            shard = key[1].as_py()
            rows = None
            unpacked = (
                unpack_rows(batch["packet"], table.n_hashes) for batch in batches
            )
            for chunk in _batch_rows(unpacked, ROWS_PER_MERGE):
                keys, rows = table.summed(Rows.joined([rows, chunk]) if rows else chunk)
            if table in tables_to_write:
                yield from self._store(table, shard, keys, rows)
            else:
                yield self._packets(table, rows)

        # Empty packets ensure every shard gets a file, so a missing file can be treated as an error.
        shard_ids = packets.sparkSession.range(
            shards.start, shards.stop, numPartitions=1
        )
        empty_packets = (
            shard_ids.selectExpr(
                f"'{table.name}' table", "id shard", f"{table.empty_packet} packet"
            )
            for table in tables_to_write
        )
        return (
            union_all([packets, *empty_packets])
            .groupBy("table", "shard")
            .applyInArrow(aggregate_shard, PACKETS_SCHEMA)
        )

    def _store(
        self, table: Table, shard: int, keys: np.ndarray, rows: Rows
    ) -> Iterator[pa.RecordBatch]:
        if table.of_contexts or table == UNIGRAM_TABLE:
            self.arrays(table).write(shard, keys, np.stack(rows.counts).T)
            return
        (*suffix, context), (frequency, count) = rows
        self.arrays(table).write(shard, keys, count[:, None])
        count_flags = [
            mask.view(np.uint8) for mask in (count == 1, count == 2, count > 2)
        ]
        yield self._packets(
            Table(table.n, True), Rows([context], [count, *count_flags])
        )
        yield self._packets(
            Table(table.n - 1), Rows(suffix, [frequency, np.ones_like(count_flags[0])])
        )

    def _packets(self, table: Table, rows: Rows) -> pa.RecordBatch:
        return to_shard_packets(table, *table.summed(rows), self.shard_bits)


def to_shard_packets(
    table: Table, keys: np.ndarray, rows: Rows, shard_bits: int
) -> pa.RecordBatch:
    """Split rows by shard and serialize them as PACKETS_SCHEMA. ``keys`` must be ascending."""
    shards, bounds = shard_ranges(keys, shard_bits)
    names = pa.repeat(table.name, len(shards))
    return pa.record_batch(
        {"table": names, "shard": shards, "packet": pack_rows(rows, bounds)}
    )


def _read_token_blocks(uri: str) -> Iterator[Tokens]:
    with open_memory_mapped(*FileSystem.from_uri(uri)) as source:
        columns = ["n_tokens", *Tokens._fields]
        for batch in pq.ParquetFile(source).iter_batches(
            1, columns=columns, use_threads=False
        ):
            yield from map(Tokens.read, batch.to_struct_array())


def _gather_flags(flags: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """Return ``flags[codes]`` without the 64-bit copy of the codes that NumPy would make."""
    return pc.take(flags.view(np.uint8), codes).to_numpy().view(bool)


def _extend_context_key(context: np.ndarray, token: np.ndarray) -> np.ndarray:
    """Hash one more token into a context key, preserving the context's partition bits."""
    key = context >> np.uint64(32)
    key ^= context
    key *= HASH_MULTIPLIER
    key += token
    key &= ~_PARTITION_MASK
    key |= context & _PARTITION_MASK
    return key


def _batch_rows(chunks: Iterator[Rows], size: int) -> Iterator[Rows]:
    """Concatenate chunks into batches of at least ``size`` rows. The last may be smaller."""
    buffer, n_rows = [], 0
    for chunk in chunks:
        buffer.append(chunk)
        n_rows += len(chunk.hashes[0])
        if n_rows >= size:
            yield Rows.joined(buffer)
            buffer, n_rows = [], 0
    if buffer:
        yield Rows.joined(buffer)
