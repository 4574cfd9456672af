"""Product quantization of embeddings in exact integer arithmetic.

Each vector is quantized to an integer *point* and split into subvectors (``parts``). Each subvector
is replaced by the index of its nearest centroid in a codebook trained by k-means on all rows. There
is no floating-point rounding error, so codes are identical across machines and partitionings.

Distances are computed with matrix products, which BLAS supports only in floating point. Integers
are therefore split into limbs small enough that every sum of products stays below 2^53, where
doubles are exact, and the partial products are recombined as 64-bit integers.
"""

import hashlib
import json
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, struct

from almoner.llm.tasks import (
    Columns,
    build_list_array,
    slice_by_bytes,
    temp_column_name,
    with_arrow_columns,
)
from almoner.operators.frames import materialize, summarize
from almoner.operators.joins import lookup
from almoner.sources.folders import Folder, scratch_scope

EXACT_BITS = 53
# Subvectors with squared norms below this have a squared distance under 2^63, even after flooring.
MAX_SQUARED_NORM = 0.99 * 2**61
# Points per batch, chosen so that their distances to all centroids fit in the CPU cache.
MATMUL_BATCH_SIZE = 512


@dataclass(frozen=True)
class Codebooks:
    """Centroids for vectors of length ``dimension``; ``entries`` is (parts, centroids, width)."""

    dimension: int
    scale: int
    entries: np.ndarray

    @property
    def sha256(self) -> str:
        """Return the checksum of all components, serialized in order as comma-separated decimals."""
        serialized = ",".join(map(str, self.entries.ravel().tolist()))
        return hashlib.sha256(serialized.encode()).hexdigest()

    def cut(self, points: np.ndarray) -> np.ndarray:
        """Split points into zero-padded, equal-width subvectors of shape (parts, rows, width)."""
        parts, _, width = self.entries.shape
        padded = np.pad(
            points.astype(np.int64), ((0, 0), (0, parts * width - self.dimension))
        )
        return padded.reshape(len(points), parts, width).swapaxes(0, 1)

    def assign(self, parts: np.ndarray) -> np.ndarray:
        """Return the index of each subvector's nearest centroid, with shape (parts, rows)."""
        return np.array([nearest(*pair) for pair in zip(parts, self.entries)])


def exact_matmul(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute ``left @ right.T`` for integer matrices, exactly if the result fits in 64 bits."""
    bits = (EXACT_BITS - left.shape[1].bit_length()) // 2
    products = np.zeros((len(left), len(right)), np.int64)
    right_limbs = _split_limbs(right, bits)
    for i, left_limb in enumerate(_split_limbs(left, bits)):
        for j, right_limb in enumerate(right_limbs):
            # Intermediate terms may overflow; their sum is still correct modulo 2^64.
            products += (left_limb @ right_limb.T).astype(np.int64) << bits * (i + j)
    return products


def nearest(points: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Return the index of each point's nearest centroid, breaking ties by lowest index."""
    squared_norms = (entries * entries).sum(axis=1)
    indices = np.empty(len(points), np.int64)
    for start in range(0, len(points), MATMUL_BATCH_SIZE):
        batch = slice(start, start + MATMUL_BATCH_SIZE)
        indices[batch] = (
            squared_norms - 2 * exact_matmul(points[batch], entries)
        ).argmin(axis=1)
    return indices


def fit_codebooks(
    vectors: DataFrame,
    parts: int = 4,
    entries: int = 256,
    iterations: int = 4,
    scale: int = 1024,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> Codebooks:
    """Train codebooks on all rows that ``encode_vectors`` can encode.

    Each component x is quantized to ``floor(scale * x)``. The dimension is the most common vector
    length, with ties going to the larger. Centroids are initialized from the ``entries`` rows with
    the lowest ids, or from all rows if there are fewer; null ids sort last, and equal ids are
    ordered by content. Each iteration moves the centroid of every non-empty cluster to the floored
    mean of its subvectors. Duplicate rows are all counted.

    Each task pre-aggregates its rows to one sum per centroid, so an iteration shuffles no vectors
    and collects only a codebook-sized result. An empty table produces empty codebooks.
    """
    if min(parts, entries, scale) < 1 or entries > 256:
        raise ValueError(
            "parts and scale must be at least 1, and entries from 1 to 256"
        )
    df = vectors.select(
        col(id_column).alias("id"), _as_double_array(vector_column).alias("vector")
    )
    df = with_arrow_columns(
        df, col("vector"), "point BINARY", partial(_quantize_vectors, parts, scale)
    )
    with scratch_scope(vectors.sparkSession):
        points = materialize(df.filter("length(point) > 0").select("id", "point"))
        group_exprs = ["length(point) AS size", "spark_partition_id() AS task"]
        point_sizes = points.selectExpr("id", *group_exprs)
        partition_stats = materialize(
            summarize(point_sizes, ["size", "task"], n="count(1)", least="min(id)")
        )
        size_counts = summarize(partition_stats, ["size"], n="sum(n)")
        size = size_counts.selectExpr("max_by(size, (n, size))").first()[0]
        if size is None:
            return Codebooks(0, scale, np.zeros((parts, 0, 0), np.int64))
        points, dimension = points.filter(f"length(point) = {size}"), size // 4
        template = Codebooks(
            dimension, scale, np.zeros((parts, 0, -(-dimension // parts)))
        )
        seed_points = _lowest_id_points(
            points, partition_stats.filter(f"size = {size}"), entries
        )
        codebooks = replace(
            template, entries=template.cut(_unpack_points(seed_points, dimension))
        )
        for _ in range(iterations):
            codebooks = _run_kmeans_step(codebooks, points)
    return codebooks


def write_codebooks(spark: SparkSession, codebooks: Codebooks, path: str) -> None:
    """Save codebooks to a folder. Never overwrites, because stored codes depend on them."""
    folder = Folder(spark, path)
    entries = codebooks.entries
    if folder.last_match("codebooks.json"):
        raise FileExistsError(f"{folder.path} already holds codebooks")
    payload = {
        "dimension": codebooks.dimension,
        "scale": codebooks.scale,
        "shape": entries.shape,
        "components": entries.ravel().tolist(),
        "sha256": codebooks.sha256,
    }
    folder.create("codebooks.json", json.dumps(payload).encode())


def read_codebooks(spark: SparkSession, path: str) -> Codebooks:
    """Load codebooks from a folder, raising ``ValueError`` on a checksum mismatch."""
    payload = json.loads(Folder(spark, path).read_text("codebooks.json"))
    entries = np.array(payload["components"], np.int64).reshape(payload["shape"])
    codebooks = Codebooks(payload["dimension"], payload["scale"], entries)
    if codebooks.sha256 != payload["sha256"]:
        raise ValueError(f"the codebooks in {path} are damaged")
    return codebooks


def encode_vectors(
    vectors: DataFrame, codebooks: Codebooks, vector_column: str = "embedding"
) -> DataFrame:
    """Add or replace ``code`` (one byte per subvector) and ``error`` (squared quantization error).

    Rows are dropped if the vector is null or has a null or non-finite component. Ties go to the
    lowest centroid index, so duplicate rows get the same code. A vector that is empty, has the
    wrong dimension, or is too large for 64-bit distances (a subvector norm above 1.4 million at the
    default scale) is kept with a null code and error. An error that overflows 64 bits is null.
    Empty input produces empty output.
    """

    def encode(values: pa.Array) -> Columns:
        (points,) = _quantize_vectors(len(codebooks.entries), codebooks.scale, values)
        sizes = pc.binary_length(points).fill_null(0).to_numpy()
        is_encodable = (sizes == 4 * codebooks.dimension) & (sizes > 0)
        if not is_encodable.any():
            return points.is_valid(), [None] * len(values), [None] * len(values)
        subvectors = codebooks.cut(
            _unpack_points(points.filter(is_encodable), codebooks.dimension)
        )
        centroid_ids = codebooks.assign(subvectors)
        residuals = subvectors - np.take_along_axis(
            codebooks.entries, centroid_ids[:, :, None], axis=1
        )
        cumulative_errors = (residuals * residuals).sum(axis=2).cumsum(axis=0)
        errors = pa.array(
            cumulative_errors[-1], mask=(cumulative_errors < 0).any(axis=0)
        )
        codes = _pack_rows(centroid_ids.T.astype(np.uint8), np.arange(len(errors) + 1))
        indices = pa.array(np.cumsum(is_encodable) - 1, mask=~is_encodable)
        return points.is_valid(), codes.take(indices), errors.take(indices)

    valid_column = temp_column_name()
    schema = f"{valid_column} BOOLEAN, code BINARY, error BIGINT"
    return (
        with_arrow_columns(vectors, _as_double_array(vector_column), schema, encode)
        .filter(valid_column)
        .drop(valid_column)
    )


def decode_vectors(
    encoded_df: DataFrame, codebooks: Codebooks, output_column: str = "decoded"
) -> DataFrame:
    """Add or replace the vector reconstructed from ``code``; a null code gives an empty vector."""
    parts = len(codebooks.entries)

    def decode(codes: pa.Array) -> Columns:
        centroid_ids = np.frombuffer(b"".join(codes.drop_null().to_pylist()), np.uint8)
        subvectors = (
            centroids[centroid_ids[i::parts]]
            for i, centroids in enumerate(codebooks.entries)
        )
        points = np.hstack(list(subvectors))[:, : codebooks.dimension]
        lengths = np.array(codes.is_valid()) * codebooks.dimension
        return [build_list_array(points.ravel() / codebooks.scale, lengths)]

    return with_arrow_columns(
        encoded_df, col("code"), f"`{output_column}` ARRAY<DOUBLE>", decode
    )


def with_group_error(
    encoded_df: DataFrame, group_column: str, output_column: str
) -> DataFrame:
    """Add the total ``error`` per group, or null on 64-bit overflow. Null keys form one group."""
    key = temp_column_name()
    keyed_df = materialize(encoded_df).withColumn(
        key, struct(col(group_column).alias("value"))
    )
    total = (
        F.sum(col("error").cast("decimal(38, 0)")).try_cast("long").alias(output_column)
    )
    return lookup(
        keyed_df.drop(output_column), materialize(keyed_df.groupBy(key).agg(total)), key
    ).drop(key)


def _as_double_array(column: str) -> Column:
    return col(column).cast("array<double>")


def _split_limbs(values: np.ndarray, bits: int) -> list[np.ndarray]:
    """Split into base-``2^bits`` limbs as doubles, least significant first. The last is signed."""
    limbs = []
    while values.max(initial=0) > 1 << bits or values.min(initial=0) < -1 << bits:
        limbs.append(values & (1 << bits) - 1)
        values = values >> bits
    return [limb.astype(np.float64) for limb in (*limbs, values)]


def _quantize_vectors(parts: int, scale: int, vectors: pa.Array) -> Columns:
    """Quantize each vector to packed int32s: null if invalid, empty if its norm is too large."""
    lengths = pc.list_value_length(vectors).fill_null(0).to_numpy().astype(np.int64)
    components = vectors.flatten().to_numpy(zero_copy_only=False)
    row_ids = np.repeat(np.arange(len(vectors)), lengths)
    is_valid = np.array(vectors.is_valid())
    is_valid[row_ids[~np.isfinite(components)]] = False
    scaled = np.floor(np.clip(np.nan_to_num(components), -(2.0**31), 2.0**31) * scale)
    positions = np.arange(len(row_ids)) - (np.cumsum(lengths) - lengths)[row_ids]
    subvector_ids = row_ids * parts + positions // -(-lengths // parts)[row_ids]
    squared_norms = np.bincount(
        subvector_ids, scaled * scaled, len(vectors) * parts
    ).reshape(-1, parts)
    is_usable = is_valid & (squared_norms.max(axis=1) < MAX_SQUARED_NORM)
    points = _pack_rows(
        scaled[is_usable[row_ids]].astype(np.int32),
        np.r_[0, np.cumsum(lengths * is_usable)],
    )
    return [pc.if_else(is_valid, points, None)]


def _pack_rows(rows: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack the rows between each pair of consecutive offsets into one binary value."""
    buffers = (offsets * rows[:1].nbytes).astype(np.int64), np.ascontiguousarray(
        rows
    ).ravel()
    packed = pa.Array.from_buffers(
        pa.large_binary(), len(offsets) - 1, [None, *map(pa.py_buffer, buffers)]
    )
    return packed.cast(pa.binary())


def _unpack_points(points: pa.Array, dimension: int) -> np.ndarray:
    """Unpack points of equal dimension into a matrix with one row per point."""
    points = points.cast(pa.large_binary())
    _, offsets, data = points.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(points) + 1, 8 * points.offset)
    return np.frombuffer(data[offsets[0] : offsets[-1]], np.int32).reshape(
        -1, dimension
    )


def _lowest_id_points(
    points: DataFrame, partition_stats: DataFrame, count: int
) -> pa.Array:
    """Return the ``count`` points with the lowest ids, pruning by each partition's minimum id."""
    min_ids = partition_stats.dropna().select("least").orderBy("least").take(count)
    if len(min_ids) == count:
        points = points.filter(col("id") <= min_ids[-1].least)
    lowest_rows = points.orderBy(asc_nulls_last("id"), "point").take(count)
    return pa.array([bytes(row.point) for row in lowest_rows], pa.binary())


def _run_kmeans_step(codebooks: Codebooks, points: DataFrame) -> Codebooks:
    width = codebooks.entries.shape[2]

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(codebooks.entries.shape, np.int64)
        counts = np.zeros(sums.shape[:2], np.int64)
        for packed in (
            chunk for batch in batches for chunk in slice_by_bytes(batch["point"])
        ):
            subvectors = codebooks.cut(_unpack_points(packed, codebooks.dimension))
            for i, centroid_ids in enumerate(codebooks.assign(subvectors)):
                cells = centroid_ids[:, None] * width + np.arange(width)
                np.add.at(sums[i].ravel(), cells.ravel(), subvectors[i].ravel())
                counts[i] += np.bincount(centroid_ids, minlength=counts.shape[1])
        cells = np.flatnonzero(counts.repeat(width))
        columns = [cells, sums.ravel()[cells], counts.ravel()[cells // width]]
        yield pa.record_batch(columns, ["cell", "total", "n"])

    sums = points.select("point").mapInArrow(
        compute_partial_sums, "cell BIGINT, total BIGINT, n BIGINT"
    )
    sums = summarize(
        sums, ["cell"], total="sum(CAST(total AS DECIMAL(28, 0)))", n="sum(n)"
    )
    means = sums.selectExpr("cell", "(total - pmod(total, n)) DIV n AS mean").toArrow()
    entries = codebooks.entries.flatten()
    entries[means["cell"].to_numpy()] = means["mean"].to_numpy()
    return replace(codebooks, entries=entries.reshape(codebooks.entries.shape))
