"""Find near-duplicate embeddings using LSH, exact cosine similarity and connected components.

Each vector gets a 256-bit sketch, one sign bit per random hyperplane (Charikar, 2002). Each hash
table buckets vectors by a subset of those bits. Only sketches are shuffled once per table: a full
vector is shuffled only to the buckets where its sketch first collides with a similar one, and the
candidate pair is verified there by cosine similarity. Skewed buckets are split into bounded tiles.
"""

import math
from dataclasses import dataclass
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    expr,
    from_json,
    greatest,
    least,
    lit,
    posexplode,
    size,
    xxhash64,
)

from almoner.llm.links import (
    LINKS_SCHEMA,
    deduplicate_nodes,
    summarize_links,
    with_components,
)
from almoner.llm.tasks import (
    Columns,
    flat_map_groups,
    build_list_array,
    with_arrow_columns,
)
from almoner.operators.frames import (
    materialize_with_cleanup,
    materialize,
    materialize_with,
    summarize,
)
from almoner.operators.joins import lookup, narrowed

SKETCH_WORDS = 4
SKETCH_BITS = 64 * SKETCH_WORDS

# Target bucket size, which sets the bits per table. Buckets over twice this size are split.
VECTORS_PER_BUCKET = 400

TILE_KEY = ["table_no", "bucket", "part_a", "part_b"]


@dataclass(frozen=True)
class HashTables:
    """LSH parameters: each table's bit mask and the maximum Hamming distance for candidates."""

    masks: np.ndarray
    max_distance: int

    @classmethod
    def plan(
        cls, n_vectors: int, threshold: float, miss_rate: float, seed: int
    ) -> "HashTables":
        """Choose the fewest tables with a false negative rate <= ``miss_rate`` at the threshold."""
        n_bits = max(4, math.ceil(math.log2(max(n_vectors, 1) / VECTORS_PER_BUCKET)))
        flip_prob = math.acos(threshold) / math.pi
        distances = np.arange(SKETCH_BITS + 1)
        binom_coeffs = np.array(
            [math.comb(SKETCH_BITS, distance) for distance in distances], float
        )
        pmf = (
            binom_coeffs
            * flip_prob**distances
            * (1 - flip_prob) ** (SKETCH_BITS - distances)
        )
        max_distance = int(np.searchsorted(np.cumsum(pmf), 1 - miss_rate / 10))
        n_matching_masks = np.array(
            [math.comb(SKETCH_BITS - d, n_bits) for d in distances], float
        )
        collision_prob = (
            n_matching_masks / n_matching_masks[0] * (distances <= max_distance)
        )
        n_tables = 1
        while pmf @ (1 - collision_prob) ** n_tables > miss_rate:
            n_tables += 1
        mask_bits = np.tile(np.arange(SKETCH_BITS) < n_bits, (n_tables, 1))
        masks = np.packbits(
            np.random.default_rng(seed).permuted(mask_bits, axis=1), axis=1
        )
        return cls(masks.view(np.int64), max_distance)

    def first_meetings(self, tile: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return row index pairs within ``max_distance`` that collide in no earlier table.

        This ensures each candidate pair is evaluated in exactly one tile.
        """
        table_no, part_a, part_b = (
            tile[name][0].as_py() for name in TILE_KEY if name != "bucket"
        )
        sketches = (
            tile["sketch"]
            .flatten()
            .to_numpy()
            .view(np.uint64)
            .reshape(-1, SKETCH_WORDS)
        )
        parts = tile["part"].to_numpy()
        rows_a = np.flatnonzero(parts == part_a)
        rows_b = np.flatnonzero(parts == part_b)
        distance = np.zeros((len(rows_a), len(rows_b)), np.uint16)
        for word in sketches.T:
            distance += np.bitwise_count(word[rows_a, None] ^ word[rows_b])
        a, b = np.nonzero(distance <= self.max_distance)
        is_unique_pair = (a < b) | (part_a != part_b)
        a = rows_a[a[is_unique_pair]]
        b = rows_b[b[is_unique_pair]]
        for mask in self.masks[:table_no].view(np.uint64):
            if not len(a):
                break
            no_collision = ((sketches[a] ^ sketches[b]) & mask).any(axis=1)
            a, b = a[no_collision], b[no_collision]
        return a, b


def embedding_components(
    embeddings: DataFrame,
    threshold: float = 0.9,
    miss_rate: float = 1e-4,
    seed: int = 0,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Cluster vectors by linking pairs with double-precision cosine similarity >= ``threshold``.

    Returns one row per input row with its integer id, ``n_links`` (the number of other rows linked
    directly), ``component_id`` (the minimum id in its connected component) and ``kept`` (whether
    the two ids are equal). Pairs below the threshold are never linked. A pair exactly at the
    threshold is missed with probability at most ``miss_rate``, regardless of table size, and more
    similar pairs are missed far less often.

    Vectors that are null, empty or zero, or contain null or non-finite values, are never linked,
    nor are vectors of different lengths. A row with a null id has no links, gets a null
    ``component_id`` and is kept. Duplicate rows link to each other like any identical vectors.
    Other columns are ignored, and empty input gives empty output.
    """
    if not (0 < threshold <= 1 and 1e-12 <= miss_rate < 1):
        raise ValueError("threshold must lie in (0, 1] and miss_rate in [1e-12, 1)")
    is_float32 = embeddings.select(vector_column).dtypes[0][1] == "array<float>"
    vectors = embeddings.select(
        col(id_column).cast("long").alias("id"),
        col(vector_column)
        .cast("array<float>" if is_float32 else "array<double>")
        .alias("vector"),
    ).withColumn("version", xxhash64("vector", size("vector")))
    schema = "digest BINARY, sketch ARRAY<BIGINT>"
    sketches_df = materialize(
        with_arrow_columns(
            vectors, col("vector"), schema, partial(_compute_sketches, seed)
        ).selectExpr(
            "id",
            "version",
            "IF(id IS NOT NULL, digest, NULL) AS digest",
            "sketch",
            "size(vector) AS n_dimensions",
        )
    )
    nodes, metrics = materialize_with(
        deduplicate_nodes(sketches_df, "sketch", "n_dimensions"), n="count(1)"
    )
    tables = HashTables.plan(metrics["n"], threshold, miss_rate, seed)

    def build_links() -> DataFrame:
        candidates = materialize(
            _filter_candidates(_assign_tiles(nodes, tables), tables)
        )
        candidate_vectors = narrowed(vectors, "id", candidates.select("id"))
        node_vectors = nodes.selectExpr(
            "node.id", "version", "node", "copies", "sketch"
        ).join(candidate_vectors.dropDuplicates(["id", "version"]), ["id", "version"])
        verify = partial(_verify_candidates, tables, threshold)
        return flat_map_groups(
            candidates.join(node_vectors, ["id", "version"]),
            TILE_KEY,
            LINKS_SCHEMA,
            verify,
        )

    components = with_components(
        sketches_df,
        nodes,
        materialize_with_cleanup(embeddings.sparkSession, build_links),
    )
    kept_col = expr("id <=> component_id AS kept")
    return components.select(
        col("id").alias(id_column), "n_links", "component_id", kept_col
    )


def _compute_sketches(seed: int, vectors: pa.Array) -> Columns:
    """Compute each vector's digest and sketch. Null, empty, zero or non-finite ones get no digest."""
    lengths = pc.list_value_length(vectors).fill_null(0).to_numpy()
    digests = np.full(len(vectors), None)
    sketches = np.zeros((len(vectors), SKETCH_WORDS), np.int64)
    for length in np.unique(lengths[lengths > 0]):
        indices = np.flatnonzero(lengths == length)
        matrix = _to_matrix(vectors.take(indices))
        is_valid = np.isfinite(matrix).all(axis=1) & matrix.any(axis=1)
        indices = indices[is_valid]
        matrix = _rescale_rows(matrix[is_valid])
        signs = matrix @ _random_hyperplanes(int(length), seed) > 0
        sketches[indices] = np.packbits(signs, axis=1).view(np.int64)
        for idx, vector in zip(indices, matrix):
            digests[idx] = xxhash.xxh3_128_digest(vector)
    return digests, build_list_array(sketches.ravel(), [SKETCH_WORDS] * len(vectors))


def _assign_tiles(nodes: DataFrame, tables: HashTables) -> DataFrame:
    """Assign each node's sketch to a bucket per table, replicating it across skewed buckets' tiles."""
    masks = from_json(lit(str(tables.masks.tolist())), "ARRAY<ARRAY<BIGINT>>")
    masked_bits = ", ".join(
        f"sketch[{word}] & mask[{word}]" for word in range(SKETCH_WORDS)
    )

    def assign_buckets(df: DataFrame) -> DataFrame:
        df = df.select("*", posexplode(masks).alias("table_no", "mask"))
        bucket_expr = f"xxhash64(table_no, n_dimensions, {masked_bits}) AS bucket"
        return df.selectExpr("node.id", "version", "sketch", "table_no", bucket_expr)

    parts_expr = f"CAST(ceil(count(1) / {2 * VECTORS_PER_BUCKET}) AS INT)"
    skewed_buckets = materialize(
        summarize(assign_buckets(nodes), ["bucket"], parts=parts_expr).filter(
            "parts > 1"
        )
    )
    return (
        lookup(nodes, skewed_buckets, "bucket", expand=assign_buckets)
        .withColumn("part", expr("pmod(hash(id, version), coalesce(parts, 1))"))
        .withColumn("other", expr("explode(sequence(0, coalesce(parts, 1) - 1))"))
        .withColumns(
            {"part_a": least("part", "other"), "part_b": greatest("part", "other")}
        )
        .select(*TILE_KEY, "part", "id", "version", "sketch")
    )


def _filter_candidates(tiled_df: DataFrame, tables: HashTables) -> DataFrame:
    """Keep only rows that belong to a candidate pair within their tile."""

    def filter_tile(tile: pa.RecordBatch) -> Columns:
        candidate_idx = np.union1d(*tables.first_meetings(tile))
        return tile.drop_columns("sketch").take(candidate_idx).columns

    return flat_map_groups(
        tiled_df, TILE_KEY, tiled_df.drop("sketch").schema.toDDL(), filter_tile
    )


def _verify_candidates(
    tables: HashTables, threshold: float, tile: pa.RecordBatch
) -> Columns:
    a, b = tables.first_meetings(tile)
    matrix = _rescale_rows(_to_matrix(tile["vector"]))
    norms = np.linalg.norm(matrix, axis=1)
    is_match = (matrix @ matrix.T)[a, b] / (norms[a] * norms[b]) >= threshold
    return summarize_links(
        tile["node"], tile["copies"].to_numpy(), a[is_match], b[is_match]
    )


def _to_matrix(vectors: pa.Array) -> np.ndarray:
    values = vectors.flatten().to_numpy(zero_copy_only=False)
    return values.astype(np.float64).reshape(len(vectors), -1)


def _rescale_rows(matrix: np.ndarray) -> np.ndarray:
    """Scale rows by powers of two to avoid overflow when squaring. Cosines are unaffected."""
    _, exponents = np.frexp(np.abs(matrix).max(axis=1, keepdims=True))
    return np.ldexp(matrix, -exponents) + 0.0


@lru_cache(maxsize=4)
def _random_hyperplanes(n_dimensions: int, seed: int) -> np.ndarray:
    return np.random.RandomState(seed).standard_normal((n_dimensions, SKETCH_BITS))
