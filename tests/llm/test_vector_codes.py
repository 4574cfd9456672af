import hashlib
import json
import math
import random
from collections import Counter

import numpy as np
import pytest

from almoner.llm.jobs import vector_codes
from almoner.llm.vector_codes import (
    Codebooks,
    decode_vectors,
    encode_vectors,
    exact_matmul,
    fit_codebooks,
    nearest,
    read_codebooks,
    with_group_error,
    write_codebooks,
)
from tests.llm.support import read_rows
from tests.support import assert_same_rows, collect_sorted_tuples, write_table

VECTORS_SCHEMA = "vec_id BIGINT, embedding ARRAY<DOUBLE>, label INT"


def fit_reference_quantizer(
    vectors, num_subspaces, num_centroids, iterations, dtype=object
):
    """Return codebooks, codes and squared errors by brute force. Vectors must be sorted by id."""
    points = np.array(
        [[math.floor(1024 * x) for x in vector] for vector in vectors], dtype
    )
    codebooks, codes, errors = [], [], 0
    for subvectors in np.hsplit(points, num_subspaces):
        centroids = subvectors[:num_centroids].copy()
        for iteration in range(iterations + 1):
            distances = [
                ((centroids - point) ** 2).sum(axis=1).tolist() for point in subvectors
            ]
            assignments = np.array([row.index(min(row)) for row in distances])
            for cluster in set(assignments) if iteration < iterations else ():
                centroids[cluster] = subvectors[assignments == cluster].sum(
                    axis=0
                ) // int((assignments == cluster).sum())
        codebooks.append(centroids.tolist())
        codes.append(assignments.tolist())
        errors += np.array([min(row) for row in distances], object)
    return codebooks, list(map(bytes, zip(*codes))), errors.tolist()


def test_job_matches_reference_quantizer(spark, sample):
    rows = sorted(read_rows(sample, "embeddings"), key=lambda row: row["vec_id"])
    expected_codebooks, codes, errors = fit_reference_quantizer(
        [r["embedding"] for r in rows], 4, 256, 4, np.int64
    )
    checksum = hashlib.sha256(
        ",".join(map(str, np.ravel(expected_codebooks))).encode()
    ).hexdigest()
    error_by_label = Counter()
    for row, error in zip(rows, errors):
        error_by_label[row["label"]] += error
    expected = [
        (row["vec_id"], code.hex(), error, error_by_label[row["label"]], checksum)
        for row, code, error in zip(rows, codes, errors)
    ]
    assert collect_sorted_tuples(vector_codes(spark, sample)) == expected


@pytest.mark.parametrize(
    ("width", "left_bits", "right_bits"), [(1, 31, 31), (16, 29, 29), (700, 50, 2)]
)
def test_matmul_is_exact_beyond_double_precision(width, left_bits, right_bits):
    rng = np.random.default_rng(width)
    left, right = (
        rng.integers(-(2**b), 2**b, (40, width)) for b in (left_bits, right_bits)
    )
    left[0], right[0] = 2**left_bits - 1, 1 - 2**right_bits
    expected = left.astype(object) @ right.astype(object).T
    assert (exact_matmul(left, right) == expected).all()
    assert (
        (left.astype(float) @ right.astype(float).T).astype(np.int64) != expected
    ).any()


def test_nearest_breaks_ties_by_lowest_index_at_large_magnitudes():
    offset = 10**9
    centroids = np.array(
        [
            [offset + 2, offset],
            [offset, offset + 1],
            [offset + 1, offset],
            [offset, offset + 1],
        ]
    )
    assert nearest(
        np.array([[offset, offset], [offset + 2, offset - 5]]), centroids
    ).tolist() == [1, 0]


def test_encodes_large_tied_and_duplicate_vectors_exactly_across_partitions(
    frame, large
):
    rng = random.Random(1)
    values = [
        sign * (400_000 + step / 1024) for sign in (1, 1, 1, -1) for step in range(4)
    ]
    vectors = [rng.choices(values, k=4) for _ in range(150)]
    vectors = [vectors[0], *vectors, *[vectors[7]] * 70]
    rows = [
        (i - 9, vector, rng.choice([None, 1, 1, 2])) for i, vector in enumerate(vectors)
    ]
    vectors_df = frame(VECTORS_SCHEMA, rng.sample(rows, len(rows))).repartition(9)
    codebooks = fit_codebooks(vectors_df, parts=2, entries=6, iterations=3)
    expected_codebooks, codes, errors = fit_reference_quantizer(vectors, 2, 6, 3)
    assert codebooks.entries.tolist() == expected_codebooks
    totals = {
        k: sum(e for e, row in zip(errors, rows) if row[2] == k) for k in (None, 1, 2)
    }
    expected = [
        (vec_id, code, error, totals[label] if totals[label] < 2**63 else None)
        for (vec_id, _, label), code, error in zip(rows, codes, errors)
    ]
    encoded_df = with_group_error(
        encode_vectors(vectors_df, codebooks), "label", "total"
    )
    assert (
        collect_sorted_tuples(encoded_df, "vec_id", "code", "error", "total")
        == expected
    )


def test_worker_loss_does_not_double_count_vectors(frame, large, unreliable):
    vectors = np.random.default_rng(2).standard_normal((300, 4)).tolist()
    vectors_df = frame(
        VECTORS_SCHEMA, [(i, vector, 1) for i, vector in enumerate(vectors)]
    ).repartition(5)
    codebooks = fit_codebooks(vectors_df, parts=2, entries=5, iterations=3)
    expected_codebooks, codes, errors = fit_reference_quantizer(vectors, 2, 5, 3)
    assert codebooks.entries.tolist() == expected_codebooks
    encoded_df = encode_vectors(vectors_df, codebooks)
    assert collect_sorted_tuples(encoded_df, "vec_id", "code", "error") == list(
        zip(range(300), codes, errors)
    )


@pytest.mark.parametrize("shape", [(2, 3, 2), (4, 0, 0)])
def test_codebooks_round_trip_and_cannot_be_overwritten(spark, tmp_path, shape):
    entries = np.random.default_rng(3).integers(-(2**30), 2**30, shape)
    write_codebooks(spark, Codebooks(3, 512, entries), str(tmp_path))
    loaded = read_codebooks(spark, str(tmp_path))
    assert (loaded.dimension, loaded.scale) == (3, 512) and np.array_equal(
        loaded.entries, entries
    )
    with pytest.raises(FileExistsError):
        write_codebooks(spark, loaded, str(tmp_path))


def test_rejects_corrupted_codebooks(spark, tmp_path):
    write_codebooks(
        spark, Codebooks(1, 1024, np.array([[[7]]])), str(tmp_path / "sound")
    )
    # Simulate corruption by changing a stored component.
    corrupted = json.loads((tmp_path / "sound" / "codebooks.json").read_text()) | {
        "components": [8]
    }
    (tmp_path / "codebooks.json").write_text(json.dumps(corrupted))
    with pytest.raises(ValueError, match="damaged"):
        read_codebooks(spark, str(tmp_path))


def test_drops_invalid_vectors_and_gives_unencodable_vectors_null_codes(cluttered):
    valid_rows = [
        (2, [1.0, -0.0001, 0.5]),
        (2, [1.0, -0.0001, 0.5]),
        (None, [0.0, 0.0, -2.0]),
    ]
    unencodable_rows = [(3, []), (4, [1.0, 2.0]), (5, [1e300, 0.0, 0.0])]
    invalid_rows = [
        (-1, None),
        *((-2, [x, 0.0, 0.0]) for x in (None, math.nan, math.inf, -math.inf)),
    ]
    vectors_df = cluttered(
        VECTORS_SCHEMA, valid_rows + unencodable_rows + invalid_rows
    ).selectExpr("*", "1 code", "'x' error")
    codebooks = fit_codebooks(vectors_df, parts=2)
    assert codebooks.entries.tolist() == [
        [[1024, -1], [1024, -1], [0, 0]],
        [[512, 0], [512, 0], [-2048, 0]],
    ]
    decoded_df = decode_vectors(encode_vectors(vectors_df, codebooks), codebooks)
    assert decoded_df.columns == [*vectors_df.columns, "decoded"]
    assert_same_rows(
        collect_sorted_tuples(decoded_df, "vec_id", "code", "error", "decoded"),
        [
            *[(2, b"\0\0", 0, [1.0, -1 / 1024, 0.5])] * 2,
            (None, b"\2\2", 0, [0.0, 0.0, -2.0]),
            *((vec_id, None, None, []) for vec_id, _ in unencodable_rows),
        ],
    )


def test_error_is_null_on_int64_overflow(frame):
    vectors_df = frame(VECTORS_SCHEMA, [(1, [1.4e6] * 4), (2, [-1.4e6] * 4)])
    encoded_df = encode_vectors(
        vectors_df, fit_codebooks(vectors_df, entries=1, iterations=0)
    )
    assert collect_sorted_tuples(encoded_df, "vec_id", "code", "error") == [
        (1, bytes(4), 0),
        (2, bytes(4), None),
    ]


def test_codebooks_fit_on_empty_input_produce_null_codes(frame):
    codebooks = fit_codebooks(frame(VECTORS_SCHEMA, []))
    assert codebooks.sha256 == hashlib.sha256().hexdigest()
    assert with_group_error(
        encode_vectors(frame(VECTORS_SCHEMA, []), codebooks), "label", "x"
    ).isEmpty()
    assert collect_sorted_tuples(
        encode_vectors(frame(VECTORS_SCHEMA, [(1, [1.0])]), codebooks), "code"
    ) == [(None,)]


def test_encodes_vectors_with_provided_codebooks(frame):
    codebooks = Codebooks(2, 1024, np.array([[[0], [1024]], [[-1024], [512]]]))
    vectors_df = frame(
        VECTORS_SCHEMA, [(1, [1.0, -1.0], 0), (2, None, 0), (3, [1 / 1024, 0.5], 0)]
    )
    encoded_df = encode_vectors(vectors_df, codebooks)
    assert collect_sorted_tuples(encoded_df, "vec_id", "hex(code)", "error") == [
        (1, "0100", 0),
        (3, "0001", 1),
    ]


def test_job_matches_hand_computed_rows(spark, tmp_path):
    rows = [
        (5, [1.0, 0.5, -0.25, 0.0], 1),
        (7, None, 1),
        (9, [1.0, 0.0, -0.25, 2.0], None),
    ]
    write_table(
        tmp_path / "embeddings.parquet", VECTORS_SCHEMA.replace("DOUBLE", "FLOAT"), rows
    )
    checksum = hashlib.sha256(b"1024,1024,512,0,-256,-256,0,2048").hexdigest()
    assert collect_sorted_tuples(vector_codes(spark, str(tmp_path))) == [
        (5, "00000000", 0, 0, checksum),
        (9, "00010001", 0, 0, checksum),
    ]
