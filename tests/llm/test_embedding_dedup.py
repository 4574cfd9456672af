import math

import numpy as np
import pytest

from almoner.llm import embedding_dedup, jobs
from almoner.llm.embedding_dedup import HashTables, embedding_components
from almoner.llm.tables import SCHEMAS
from almoner.operators.frames import run_concurrently
from tests.llm.support import run_duckdb_query, brute_force_components
from tests.support import assert_same_rows, collect_sorted_tuples, write_table


def rotate_vector(rng, vector, cosine):
    orthogonal = rng.standard_normal(len(vector))
    orthogonal -= vector * (orthogonal @ vector)
    return vector * cosine + orthogonal / np.linalg.norm(orthogonal) * math.sqrt(
        1 - cosine**2
    )


def generate_similar_vectors():
    """Generate pairs on both sides of the threshold, a borderline cluster, a chain and duplicates."""
    rng = np.random.default_rng(1)
    base_vectors = [v / np.linalg.norm(v) for v in rng.standard_normal((200, 32))]
    vectors = base_vectors + [
        rotate_vector(rng, v, [0.9001, 0.8999][i % 2])
        for i, v in enumerate(base_vectors[:80])
    ]
    vectors += [rotate_vector(rng, base_vectors[100], 0.95) for _ in range(150)]
    vectors += [base_vectors[101] * scale for scale in [1] * 100 + [2, 3, -1]]
    for _ in range(40):
        vectors.append(rotate_vector(rng, vectors[-1], 0.93))
    return [vectors[i].tolist() for i in rng.permutation(len(vectors))]


def test_tiled_buckets_and_edge_case_rows_match_brute_force(cluttered, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "VECTORS_PER_BUCKET", 25)
    edge_cases = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ] * 2
    edge_cases += [[1e300, 1e300], [1e-310, 1.1e-310], [1.0, 1.0, 0.0], [5.0], [7.0]]
    rows = list(enumerate(generate_similar_vectors() + edge_cases))
    rows += [rows[0], (None, rows[0][1]), (rows[1][0], rows[2][1])]

    def normalize(vector):
        vector = np.array(vector or [0], float)
        if not np.isfinite(vector).all() or not vector.any():
            return np.zeros(0)
        return (
            vector
            / np.abs(vector).max()
            / np.linalg.norm(vector / np.abs(vector).max())
        )

    ids = [row[0] for row in rows]
    unit_vectors = [normalize(row[1]) for row in rows]
    components = brute_force_components(
        ids,
        lambda a, b: len(unit_vectors[a]) == len(unit_vectors[b])
        and unit_vectors[a] @ unit_vectors[b] >= 0.9,
    )
    result_df = embedding_components(
        cluttered("vec_id BIGINT, embedding ARRAY<DOUBLE>", rows)
    )
    assert_same_rows(
        collect_sorted_tuples(result_df),
        [(i, n, c, i == c) for i, (c, n) in zip(ids, components)],
    )


def test_large_table_keeps_all_edges_when_only_candidate_vectors_are_shuffled(
    frame, large
):
    rng = np.random.default_rng(3)
    base_vectors = [v / np.linalg.norm(v) for v in rng.standard_normal((600, 64))]
    vectors = [
        *base_vectors,
        *(rotate_vector(rng, vector, 0.95) for vector in base_vectors[:20]),
    ]
    rows = [(i, vector.tolist()) for i, vector in enumerate(vectors)]
    result_df = embedding_components(
        frame("vec_id BIGINT, embedding ARRAY<DOUBLE>", rows)
    )
    assert collect_sorted_tuples(result_df) == [
        (i, i % 600 < 20, i % 600, i < 600) for i in range(620)
    ]


def test_job_matches_reference_sql_and_handles_empty_input(spark, frame, tmp_path):
    rows = [
        (i, vector, i % 3)
        for i, vector in enumerate([*generate_similar_vectors(), None])
    ]
    write_table(tmp_path / "embeddings.parquet", SCHEMAS["embeddings"], rows)
    actual, empty_result = run_concurrently(
        lambda: collect_sorted_tuples(jobs.embedding_duplicates(spark, tmp_path)),
        lambda: collect_sorted_tuples(
            embedding_components(frame(SCHEMAS["embeddings"], []))
        ),
    )
    assert_same_rows(actual, run_duckdb_query("embedding_duplicates", tmp_path))
    assert empty_result == []


@pytest.mark.parametrize("n_vectors", [10, 10**5, 10**9])
def test_lsh_recall_at_threshold_holds_for_all_table_sizes(n_vectors):
    hash_tables = HashTables.plan(n_vectors, threshold=0.9, miss_rate=0.01, seed=0)
    bit_flips = (
        np.random.default_rng(2).random((20_000, 256)) < math.acos(0.9) / math.pi
    )
    signature_diffs = np.packbits(bit_flips, axis=1).view(np.int64)
    shares_bucket = np.any(
        [~(signature_diffs & mask).any(axis=1) for mask in hash_tables.masks], axis=0
    )
    assert (
        np.mean(shares_bucket & (bit_flips.sum(axis=1) <= hash_tables.max_distance))
        > 0.985
    )
