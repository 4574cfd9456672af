"""Lookup tables from 64-bit hashes to a few counts, stored as sorted, memory-mapped arrays.

A key's leading bits select its *shard*, a file written by a single task. The next bits select a
bucket of about eight keys in that file, and only the bits after those, the key's *tail*, are
stored. Count rows have low cardinality, so they are dictionary-encoded and each key stores its
row's rank (Pauls and Klein, "Faster and Smaller N-Gram Language Models", 2011). An entry therefore
takes about six bytes.

Rows are shuffled as *packets*: all of one task's rows for one shard, serialized as a binary value
per column. Nearly all counts are small, so each takes one byte and overflows are stored separately.
"""

import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem, LocalFileSystem

from almoner.llm.tasks import build_list_array
from almoner.llm.words import HASH_MULTIPLIER

KEYS_PER_BUCKET = 8

# Sentinel byte in a packet: the actual count is the next value in the overflow column.
_COUNT_OVERFLOW = 255


class Rows(NamedTuple):
    """A batch of 64-bit hash columns and count columns of any sufficiently wide unsigned dtype."""

    hashes: list[np.ndarray]
    counts: list[np.ndarray]

    @classmethod
    def joined(cls, batches: Sequence["Rows"]) -> "Rows":
        if len(batches) == 1:
            return batches[0]
        return cls(
            *(list(map(np.concatenate, zip(*columns))) for columns in zip(*batches))
        )


class HashRuns:
    """Hashes sorted in ascending order and grouped into runs of equal values."""

    def __init__(self, hashes: np.ndarray):
        # sort is several times faster than argsort, so pack the indices into the low bits. The
        # result is nearly sorted, which leaves very little work for the stable argsort.
        index_mask = np.uint64((1 << len(hashes).bit_length()) - 1)
        order = hashes & ~index_mask
        order |= np.arange(len(hashes), dtype=np.min_scalar_type(len(hashes)))
        order.sort()
        order &= index_mask
        self.order = order.view(np.int64)
        sorted_hashes = hashes.take(self.order)
        if (sorted_hashes[1:] < sorted_hashes[:-1]).any():
            sort_idx = np.argsort(sorted_hashes, kind="stable")
            self.order = self.order[sort_idx]
            sorted_hashes = sorted_hashes[sort_idx]
        self._is_first = np.ones(len(hashes), bool)
        self._is_first[1:] = sorted_hashes[1:] != sorted_hashes[:-1]
        self.starts = np.flatnonzero(self._is_first)
        self.keys = sorted_hashes.take(self.starts)

    def places(self) -> np.ndarray:
        """Return the index in ``keys`` of each input hash."""
        inverse = np.empty(len(self.order), np.int64)
        inverse[self.order] = np.cumsum(self._is_first) - 1
        return inverse

    def merged(self, rows: Rows) -> Rows:
        """Aggregate to one row per key, summing the counts."""
        first_rows = self.order.take(self.starts)
        dup_pos = np.flatnonzero(~self._is_first)
        group_idx = dup_pos - np.arange(1, len(dup_pos) + 1)
        dup_rows = self.order.take(dup_pos)

        def sum_by_key(counts: np.ndarray) -> np.ndarray:
            sums = counts.take(first_rows).astype(
                np.min_scalar_type(counts.sum()), copy=False
            )
            np.add.at(
                sums, group_idx, counts.take(dup_rows).astype(sums.dtype, copy=False)
            )
            return _downcast_counts(sums)

        return Rows(
            [hashes.take(first_rows) for hashes in rows.hashes],
            list(map(sum_by_key, rows.counts)),
        )


class Shard(NamedTuple):
    """A table shard. ``holders`` is the key count per row of ``counts``, whose last row is zeros."""

    shard_bits: int
    starts: np.ndarray
    tails: np.ndarray
    ranks: np.ndarray
    counts: np.ndarray
    holders: np.ndarray

    @property
    def n_bytes(self) -> int:
        return sum(array.nbytes for array in self[1:])

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's row index in ``counts``, or -1 (the all-zero row) if it is missing."""
        row_idx = np.full(len(keys), -1)
        if len(self.tails):
            bucket_bits = (len(self.starts) - 1).bit_length() - 1
            buckets, tails = _split_keys(
                keys, self.shard_bits, bucket_bits, self.tails.dtype
            )
            pos = self.starts.take(buckets).astype(np.int64)
            ends = self.starts.take(buckets + 1)
            for bit in reversed(range(int((ends - pos).max(initial=0)).bit_length())):
                probe = pos + ((1 << bit) - 1)
                pos += (
                    (self.tails.take(probe, mode="clip") < tails) & (probe < ends)
                ) << bit
            hits = np.flatnonzero(
                (self.tails.take(pos, mode="clip") == tails) & (pos < ends)
            )
            row_idx[hits] = self.ranks.take(pos.take(hits))
        return row_idx

    def counts_of(self, keys: np.ndarray) -> Rows:
        """Look up each key's counts, returning zeros for missing keys."""
        row_idx = self.find(keys)
        return Rows([], [column.take(row_idx) for column in self.counts.T])


@dataclass(frozen=True)
class ShardedHashTable:
    """A sharded hash table stored under the URI ``folder``.

    With ``whole_keys``, all 64 bits are stored. Otherwise tails are 32 bits, giving a false
    positive rate of about 1 in 500 million for missing keys, regardless of table size.
    """

    folder: str
    name: str
    shard_bits: int
    whole_keys: bool = False

    def write(self, shard: int, keys: np.ndarray, counts: np.ndarray) -> None:
        """Write a shard's keys, which must be unique and sorted ascending, with their count rows.

        The write is atomic and idempotent: a retry replaces the file with identical bytes.
        """
        bucket_bits = (len(keys) // (2 * KEYS_PER_BUCKET)).bit_length()
        tail_type = np.dtype(np.uint64 if self.whole_keys else np.uint32)
        buckets, tails = _split_keys(keys, self.shard_bits, bucket_bits, tail_type)
        row_hashes = np.zeros(len(keys), np.uint64)
        for column in counts.T:
            row_hashes ^= row_hashes >> np.uint64(32)
            row_hashes ^= column
            row_hashes *= HASH_MULTIPLIER
        runs = HashRuns(row_hashes)
        arrays = {
            "starts": buckets.searchsorted(np.arange((1 << bucket_bits) + 1)).astype(
                np.uint32
            ),
            "tails": tails,
            "ranks": runs.places().astype(np.min_scalar_type(len(runs.keys))),
            "counts": np.pad(counts[runs.order[runs.starts]], ((0, 1), (0, 0))).ravel(),
            "holders": np.r_[np.diff(runs.starts, append=len(keys)), 0],
        }
        batch = pa.record_batch(
            {name: build_list_array(a, [len(a)]) for name, a in arrays.items()}
        )
        fs, path = self._file(shard)
        tmp_path = f"{path}.{uuid.uuid4().hex}"
        with fs.open_output_stream(tmp_path) as sink, pa.ipc.new_file(
            sink, batch.schema
        ) as writer:
            writer.write_batch(batch)
        fs.move(tmp_path, path)

    def open(self, shard: int) -> Shard:
        with open_memory_mapped(*self._file(shard)) as source:
            batch = pa.ipc.open_file(source).get_batch(0)
        starts, tails, ranks, counts, keys_per_row = (
            c.values.to_numpy() for c in batch.columns
        )
        counts = counts.reshape(len(keys_per_row), -1)
        return Shard(self.shard_bits, starts, tails, ranks, counts, keys_per_row)

    def _file(self, shard: int) -> tuple[FileSystem, str]:
        return FileSystem.from_uri(f"{self.folder}/{self.name}/{shard}.arrow")


def open_memory_mapped(fs: FileSystem, path: str) -> pa.NativeFile:
    """Memory-map a local file, falling back to regular reads on other filesystems."""
    is_local = isinstance(fs, LocalFileSystem)
    return pa.memory_map(path) if is_local else fs.open_input_file(path)


def shard_ranges(keys: np.ndarray, shard_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the shard ids of sorted keys, and each shard's start offset plus the final end."""
    shards = (keys >> np.uint64(64 - shard_bits)).view(np.int64)
    starts = np.flatnonzero(np.diff(shards, prepend=-1))
    return shards[starts], np.r_[starts, len(keys)]


def pack_rows(rows: Rows, bounds: np.ndarray) -> pa.ListArray:
    """Serialize rows into one packet per pair of consecutive ``bounds``."""
    columns = [_slice_to_binary(hashes, bounds) for hashes in rows.hashes]
    for counts in rows.counts:
        byte_counts = counts.astype(np.uint8)
        overflow_idx = np.flatnonzero(counts >= _COUNT_OVERFLOW)
        byte_counts[overflow_idx] = _COUNT_OVERFLOW
        overflow = _slice_to_binary(
            counts.take(overflow_idx).astype(np.uint64),
            overflow_idx.searchsorted(bounds),
        )
        columns += _slice_to_binary(byte_counts, bounds), overflow
    n_packets = len(bounds) - 1
    packet_order = (
        np.arange(n_packets * len(columns)).reshape(len(columns), n_packets).T.ravel()
    )
    return build_list_array(
        pa.concat_arrays(columns).take(packet_order), np.full(n_packets, len(columns))
    )


def unpack_rows(packets: pa.ListArray, n_hashes: int) -> Rows:
    """Deserialize one or more packets and concatenate their rows."""
    hashes = [
        _read_packet_column(packets, col_idx, np.uint64) for col_idx in range(n_hashes)
    ]
    counts = []
    for col_idx in range(n_hashes, len(packets[0]), 2):
        byte_counts = _read_packet_column(packets, col_idx, np.uint8)
        overflow = _downcast_counts(
            _read_packet_column(packets, col_idx + 1, np.uint64)
        )
        counts.append(byte_counts.astype(overflow.dtype))
        counts[-1][byte_counts == _COUNT_OVERFLOW] = overflow
    return Rows(hashes, counts)


def packet_bounds(packets: pa.ListArray) -> np.ndarray:
    """Return the row offsets that delimit the packets, which must contain a hash column."""
    return np.r_[
        0, np.cumsum(pc.binary_length(pc.list_element(packets, 0)).to_numpy()) // 8
    ]


def _slice_to_binary(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    buffers = (bounds * values.itemsize).astype(np.int64), np.ascontiguousarray(values)
    slices = pa.Array.from_buffers(
        pa.large_binary(), len(bounds) - 1, [None, *map(pa.py_buffer, buffers)]
    )
    return slices.cast(pa.binary())


def _read_packet_column(packets: pa.ListArray, col_idx: int, dtype: type) -> np.ndarray:
    slices = packets.values.take(packets.offsets.to_numpy()[:-1] + col_idx)
    return np.frombuffer(slices.buffers()[2][: slices.total_values_length], dtype)


def _downcast_counts(counts: np.ndarray) -> np.ndarray:
    return counts.astype(np.min_scalar_type(counts.max(initial=0)), copy=False)


def _split_keys(
    keys: np.ndarray, shard_bits: int, bucket_bits: int, tail_type: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    local_keys = keys << np.uint64(shard_bits)
    tails = (
        local_keys << np.uint64(bucket_bits) >> np.uint64(64 - 8 * tail_type.itemsize)
    )
    return (local_keys >> np.uint64(64 - bucket_bits)).view(np.int64), tails.astype(
        tail_type
    )
