import random
from functools import reduce

import regex
import xxhash
from pyspark.sql.functions import col

from almoner.llm import jobs, spot_signatures
from almoner.llm.neighbours import compute_similarity_to_next
from almoner.llm.spot_signatures import (
    ANTECEDENT_WINDOW,
    SpotSignatureConfig,
    fingerprint,
    jaccard_similarity,
    match_signatures,
    with_similarity_to,
    with_signatures,
)
from almoner.operators.frames import run_concurrently
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_DOCUMENTS,
    brute_force_components,
    generate_near_duplicates,
    prose,
)
from tests.support import (
    assert_same_rows,
    get_query_plan,
    collect_sorted_tuples,
    write_table,
)


def extract_reference_signatures(text, config=SpotSignatureConfig()):
    """Extract spot signatures in plain Python by scanning forward from each anchor word."""
    words = regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").lower())

    def build_chain(pos, skip_words):
        following = []
        for next_pos in range(pos + 1, len(words)):
            following += [words[next_pos]] * (words[next_pos] not in skip_words)
            if len(following) == config.chain_length * config.distance:
                break
        return words[pos], *following[config.distance - 1 :: config.distance]

    stopwords = {*config.anchors, *config.fillers}
    anchored = {
        build_chain(pos, stopwords)
        for pos, word in enumerate(words)
        if word in config.anchors
    }
    anchors = set(config.anchors)
    offsets = range(-ANTECEDENT_WINDOW, ANTECEDENT_WINDOW + 1)
    covered = {
        pos + offset
        for pos, word in enumerate(words)
        if word in anchors
        for offset in offsets
    }
    unanchored = sorted(
        {build_chain(pos, ()) for pos in range(len(words)) if pos not in covered},
        key=share_of,
    )
    sampled = {
        chain
        for rank, chain in enumerate(unanchored)
        if rank < 16 or share_of(chain) < 1 / 8
    }
    return anchored | sampled or {text or ""}


def share_of(chain):
    """Return a chain's signed 64-bit hash, normalized to the range 0 to 1."""
    unsigned_hash = reduce(
        lambda seed, word: xxhash.xxh64_intdigest(word.encode(), seed), chain, 42
    )
    return (unsigned_hash + 2**63) % 2**64 / 2**64


def jaccard(left, right):
    intersection_size = len(left & right)
    return intersection_size / (len(left) + len(right) - intersection_size)


def test_signature_similarity_matches_reference_jaccard(frame):
    article = prose(1, 80)
    pairs = [
        (article, f"Home | News | Login\n{article.upper()}"),
        ("the quick, and brown fox", "THE quick brown dog"),
        ("no anchor here today", "no anchor here now"),
        (None, ""),
        ("!?", "?!"),
        ("the " * 500 + "end", "the end"),
        *zip(generate_near_duplicates(3)[:40], generate_near_duplicates(4)),
    ]
    for config in (
        SpotSignatureConfig(),
        SpotSignatureConfig(chain_length=3, distance=2),
    ):
        signatures_df = with_signatures(
            frame("a STRING, b STRING", pairs), config, "a", "of_a"
        )
        signatures_df = with_signatures(signatures_df, config, "b", "of_b")
        similarity_cols = [
            jaccard_similarity(col("of_a"), col("of_b"), threshold)
            for threshold in (0, 0.9)
        ]
        expected = []
        for a, b in pairs:
            smaller, larger = sorted(
                [
                    extract_reference_signatures(a, config),
                    extract_reference_signatures(b, config),
                ],
                key=len,
            )
            similarity = jaccard(smaller, larger)
            expected.append(
                (a, b, similarity, similarity * (len(smaller) / len(larger) >= 0.9))
            )
        assert_same_rows(
            collect_sorted_tuples(
                signatures_df.select("a", "b", *similarity_cols).toDF(*"abcd")
            ),
            expected,
        )
    assert extract_reference_signatures(pairs[0][0]) == extract_reference_signatures(
        pairs[0][1]
    )


def test_fingerprints_edge_case_rows_without_python_udf_or_shuffle(
    odd_documents, no_documents
):
    signatures_df = with_signatures(odd_documents)
    assert signatures_df.columns == odd_documents.columns
    assert not regex.search("Python|Arrow|Exchange", get_query_plan(signatures_df))
    fingerprints = collect_sorted_tuples(
        signatures_df.select("text", fingerprint(col("signatures")).alias("printed"))
    )
    assert len(fingerprints) == len(EDGE_CASE_DOCUMENTS)
    assert all(
        len(digest) == 16 * len(extract_reference_signatures(text))
        for text, digest in fingerprints
    )
    assert len({digest for _, digest in fingerprints}) == len(
        {text or "" for text, _ in fingerprints}
    )
    assert with_signatures(no_documents).isEmpty()


def test_pruned_matching_equals_brute_force(cluttered, no_documents):
    rows = EDGE_CASE_DOCUMENTS + list(enumerate(generate_near_duplicates(5), start=100))
    actual, empty_result = run_concurrently(
        lambda: collect_sorted_tuples(
            match_signatures(cluttered(DOCUMENTS_SCHEMA, rows), threshold=0.9)
        ),
        lambda: collect_sorted_tuples(match_signatures(no_documents)),
    )
    ids = [row[0] for row in rows]
    signature_sets = [extract_reference_signatures(row[1]) for row in rows]
    components = brute_force_components(
        ids, lambda a, b: jaccard(signature_sets[a], signature_sets[b]) >= 0.9
    )
    assert_same_rows(
        actual,
        [
            (i, len(signatures), c)
            for i, signatures, (c, _) in zip(ids, signature_sets, components)
        ],
    )
    assert empty_result == []


def test_shared_footer_anchor_does_not_make_non_english_texts_duplicates(
    spark, tmp_path
):
    rng = random.Random(1)
    footer = " Read the privacy policy"
    words = ["".join(rng.choices("абвгдежзиклмн", k=6)) for _ in range(1540)]
    texts = [" ".join(words[start : start + 500]) for start in (0, 500, 1000, 1500)]
    rows = enumerate([*(text + footer for text in texts), texts[1]])
    write_table(tmp_path / "documents.parquet", DOCUMENTS_SCHEMA, rows)
    actual = collect_sorted_tuples(
        jobs.signature_duplicates(spark, tmp_path), "doc_id", "component_id"
    )
    assert actual == list(enumerate([0, 1, 2, 3, 1]))


def test_templated_pages_just_below_threshold_produce_no_candidate_pairs(
    frame, monkeypatch
):
    original_verify = spot_signatures._verified
    pair_counts = []

    def count_and_verify(pairs, *args):
        pair_counts.append(pairs.filter("a <> b").count())
        return original_verify(pairs, *args)

    def build_chain_text(name, count):
        return " ".join(f"the {name}x{n} y" for n in range(count))

    monkeypatch.setattr(spot_signatures, "_verified", count_and_verify)
    pages = [
        (n, f"{build_chain_text('template', 39)} {build_chain_text(n, 5)}")
        for n in range(1000)
    ]
    assert (
        match_signatures(frame(DOCUMENTS_SCHEMA, pages))
        .filter("doc_id <> component_id")
        .isEmpty()
    )
    assert pair_counts == [0, 0]


def test_computes_similarity_to_next_document_and_to_another_column(
    cluttered, no_documents
):
    edge_case_texts = {
        row[0]: row[1] for row in EDGE_CASE_DOCUMENTS if row[0] is not None
    }
    texts = edge_case_texts | dict(
        enumerate(generate_near_duplicates(6)[:60], start=2**62)
    )
    paired_df = compute_similarity_to_next(cluttered(DOCUMENTS_SCHEMA, texts.items()))
    similarity_df = with_similarity_to(
        paired_df.selectExpr("*", "left(text, 300) AS start"), "start"
    )
    ids = sorted(texts)
    signatures = {
        doc_id: extract_reference_signatures(text) for doc_id, text in texts.items()
    }
    prefix_signatures = {
        doc_id: extract_reference_signatures((text or "")[:300])
        for doc_id, text in texts.items()
    }
    expected = [
        (
            i,
            neighbour_id,
            jaccard(signatures[i], signatures[neighbour_id]),
            jaccard(signatures[i], prefix_signatures[i]),
        )
        for i, neighbour_id in zip(ids, [ids[-1], *ids])
    ]
    assert_same_rows(
        collect_sorted_tuples(
            similarity_df, "doc_id", "next.doc_id", "near_next", "near_start"
        ),
        expected,
    )
    assert compute_similarity_to_next(no_documents).isEmpty()
