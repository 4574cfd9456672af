import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql.functions import col

from almoner.llm import merkle
from almoner.llm.jobs import document_proofs
from almoner.llm.merkle import (
    LeafLayout,
    build_manifest,
    compute_root_from_proof,
    read_manifest,
)
from almoner.llm.midstates import Path, Tile
from tests.llm.support import DOCUMENTS_SCHEMA, EDGE_CASE_DOCUMENTS, read_rows
from tests.support import assert_same_rows, rows_moved, collect_sorted_tuples

MANIFEST_COLUMNS = "doc_id", "leaf", "subroot", "root", "translate(proof, './', '')"


def sha256_hex(*texts):
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def leaf_of(row):
    doc_id, text, lang, source, n_chars = row
    values = doc_id, source, lang, n_chars, text
    return sha256_hex(
        *("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values)
    )


def build_reference_tree(nodes, fanout):
    """Return the Merkle root of the digests and each leaf's concatenated sibling hashes."""
    positions = list(range(len(nodes)))
    siblings = [""] * len(nodes)
    while len(nodes) > 1:
        chunks = [
            nodes[start : start + fanout] for start in range(0, len(nodes), fanout)
        ]
        for leaf, position in enumerate(positions):
            positions[leaf], slot = divmod(position, fanout)
            siblings[leaf] += "".join(
                chunks[positions[leaf]][:slot] + chunks[positions[leaf]][slot + 1 :]
            )
        nodes = [sha256_hex(*chunk) for chunk in chunks]
    return nodes[0], siblings


def build_reference_manifest(rows, fanout=2):
    rows_by_lang = defaultdict(list)
    for row in sorted(rows, key=lambda row: (row[0] is not None, row[0], leaf_of(row))):
        rows_by_lang[row[2]].append(row)
    langs = sorted(
        rows_by_lang, key=lambda lang: (lang is not None, (lang or "").encode())
    )
    subtrees = [
        build_reference_tree(list(map(leaf_of, rows_by_lang[lang])), fanout)
        for lang in langs
    ]
    root, subroot_proofs = build_reference_tree(
        [subroot for subroot, _ in subtrees], fanout
    )
    return [
        (row[0], leaf_of(row), subroot, root, leaf_proof + subroot_proof)
        for lang, (subroot, leaf_proofs), subroot_proof in zip(
            langs, subtrees, subroot_proofs
        )
        for row, leaf_proof in zip(rows_by_lang[lang], leaf_proofs)
    ]


def make_documents(counts_by_lang):
    langs = [lang for lang, count in counts_by_lang.items() for _ in range(count)]
    ids = random.Random(0).sample(range(-500, 500), len(langs))
    return [
        (doc_id, f"text é {doc_id}", lang, "web", 7) for doc_id, lang in zip(ids, langs)
    ]


def test_job_matches_reference_tree_and_writes_manifest(spark, sample, tmp_path):
    expected = build_reference_manifest(
        [tuple(row.values()) for row in read_rows(sample, "documents")]
    )
    proofs_df = document_proofs(spark, sample, str(tmp_path))
    assert_same_rows(collect_sorted_tuples(proofs_df, *MANIFEST_COLUMNS), expected)
    assert read_manifest(spark, f"{tmp_path}/manifest").root == expected[0][3]
    assert proofs_df.filter(
        compute_root_from_proof(col("leaf"), col("proof")) != col("root")
    ).isEmpty()


@pytest.mark.parametrize("fanout", [2, 3])
def test_multi_tier_tree_with_many_groups_matches_reference(frame, monkeypatch, fanout):
    monkeypatch.setattr(merkle, "NODES_PER_TILE", 4)
    counts_by_lang = {
        None: 2,
        "": 1,
        "en": 65,
        "Z": 16,
        "é": 17,
        "\uffff": 4,
        "💧": 5,
        "de": 3,
        "fr": 9,
    }
    rows = make_documents(counts_by_lang | {f"rare {n}": 1 for n in range(9)})
    manifest = build_manifest(
        frame(DOCUMENTS_SCHEMA, rows).repartition(5), LeafLayout(fanout=fanout)
    )
    assert_same_rows(
        collect_sorted_tuples(manifest.proofs(), *MANIFEST_COLUMNS),
        build_reference_manifest(rows, fanout),
    )
    assert (
        max(
            n
            for *_, n in collect_sorted_tuples(
                manifest.leaves.groupBy("tree", "tile").count()
            )
        )
        <= 4
    )


def test_audit_recomputes_root_per_changed_row_and_detects_missing_and_added_rows(
    frame, monkeypatch, large
):
    monkeypatch.setattr(merkle, "NODES_PER_TILE", 8)
    rows = make_documents({"en": 41, "de": 1, None: 6})
    changed = {row[0]: (*row[:4], 8) for row in [*rows[1::5], rows[40]]}
    added = (1000, "new", "en", "web", 3)
    modified_df = frame(
        DOCUMENTS_SCHEMA, [*(changed.get(row[0], row) for row in rows[1:]), added]
    )
    manifest = build_manifest(frame(DOCUMENTS_SCHEMA, rows))

    def compute_root_after_change(doc_id):
        return build_reference_manifest(
            [changed.get(doc_id, r) if r[0] == doc_id else r for r in rows]
        )[0][3]

    expected = [
        (row[0], compute_root_after_change(row[0]), row[0] not in changed)
        for row in rows[1:]
    ]
    audit_rows = collect_sorted_tuples(
        manifest.audit(modified_df), "doc_id", "folded_root", "verified"
    )
    assert_same_rows(audit_rows, [(rows[0][0], None, False), *expected])
    expected_additions = [(row[0], leaf_of(row)) for row in [*changed.values(), added]]
    assert_same_rows(
        collect_sorted_tuples(manifest.additions(modified_df)), expected_additions
    )


def test_proof_lookup_shuffles_only_tiles_of_requested_ids(
    spark, frame, monkeypatch, tmp_path
):
    monkeypatch.setattr(merkle, "NODES_PER_TILE", 32)
    rows = make_documents({"en": 900, "de": 1, None: 50})
    rows.append(rows[0])
    manifest = build_manifest(frame(DOCUMENTS_SCHEMA, rows))
    ids = [rows[0][0], rows[900][0]]
    requested_df = frame("wanted INT", zip([*ids, *ids, None, 1000]))
    with rows_moved(spark, tmp_path / "events") as metrics:
        actual = collect_sorted_tuples(
            manifest.proofs_of(requested_df), *MANIFEST_COLUMNS
        )
    assert_same_rows(
        actual, [row for row in build_reference_manifest(rows) if row[0] in ids]
    )
    assert len(actual) == 3 and metrics["shuffled"] < 100
    assert manifest.proofs_of(requested_df.limit(0)).isEmpty()


def test_executor_loss_does_not_change_proofs_of_duplicate_rows(
    frame, monkeypatch, large, unreliable
):
    monkeypatch.setattr(merkle, "NODES_PER_TILE", 32)
    rows = make_documents({"en": 300, "de": 100})
    rows += [rows[0]] * 200
    manifest = build_manifest(frame(DOCUMENTS_SCHEMA, rows).repartition(5))
    assert_same_rows(
        collect_sorted_tuples(manifest.proofs(), *MANIFEST_COLUMNS),
        build_reference_manifest(rows),
    )


def test_all_edge_case_rows_are_included_and_verified(odd_documents):
    audit_df = build_manifest(odd_documents).audit(odd_documents)
    expected = [(*row, True) for row in build_reference_manifest(EDGE_CASE_DOCUMENTS)]
    assert_same_rows(
        collect_sorted_tuples(audit_df, *MANIFEST_COLUMNS, "verified"), expected
    )


def test_single_leaf_is_root_and_empty_input_has_no_root(frame, no_documents):
    (row,) = make_documents({"en": 1})
    single_row_manifest = build_manifest(frame(DOCUMENTS_SCHEMA, [row]))
    assert collect_sorted_tuples(single_row_manifest.proofs()) == [
        (row[0], *[leaf_of(row)] * 3, "")
    ]
    empty_manifest = build_manifest(no_documents)
    assert empty_manifest.root is None and empty_manifest.audit(no_documents).isEmpty()


@pytest.mark.parametrize("fanout", [2, 5])
def test_resuming_from_midstate_matches_full_rehash(fanout):
    nodes = [sha256_hex(str(n)) for n in range(27)]
    replacement = sha256_hex("other")
    for i, path in enumerate(Tile([node.encode() for node in nodes], fanout).paths()):
        root = build_reference_tree([*nodes[:i], replacement, *nodes[i + 1 :]], fanout)[
            0
        ].encode()
        assert (
            path.fold(replacement.encode())
            == Path.of(path.proof).fold(replacement.encode())
            == root
        )
        left_siblings = nodes[i - i % fanout : i]
        assert path.slots[0].before.hexdigest() == sha256_hex(*left_siblings)
