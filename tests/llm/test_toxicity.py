"""Tests for toxicity scoring. All abusive sentences here are synthetic test data."""

import zlib
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from almoner.llm import jobs, toxicity
from almoner.llm.label_model import fit_label_model
from almoner.llm.lexicons import count_terms, learn_terms
from almoner.llm.tables import SCHEMAS
from almoner.llm.toxicity import TERM_PENALTY, Evidence, fit_toxicity, score_toxicity
from almoner.llm.words import split_letter_words
from almoner.operators.frames import run_concurrently
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    LONG_TEXT,
    EDGE_CASE_DOCUMENTS,
    prose,
    read_rows,
)
from tests.support import collect_sorted_tuples, write_table


def test_label_model_recovers_rates_and_correlated_voters_without_labels():
    rng = np.random.default_rng(0)
    true_labels = rng.random(50_000) < 0.2
    rates = np.array([[0.01, 0.02, 0.05, 0.1, 0.03], [0.7, 0.6, 0.8, 0.15, 0.5]])
    votes = rng.random((len(true_labels), 5)) < rates[true_labels.astype(int)]
    votes = np.column_stack(
        [votes, votes[:, 3] ^ (rng.random(len(true_labels)) < 0.01)]
    )
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    model = fit_label_model(patterns, counts, np.full(len(counts), np.nan))
    assert [{*edge} for edge in enumerate(model.parents) if len({*edge}) == 2] == [
        {3, 5}
    ]
    assert model.prior == pytest.approx(0.2, abs=0.01)
    independent_voters = [0, 1, 2, 4]
    assert model.rates[:, independent_voters, 0] == pytest.approx(
        rates[:, independent_voters], abs=0.02
    )
    assert model.accuracies == pytest.approx(
        [true_labels[fired].mean() for fired in votes.T], abs=0.02
    )
    p_correlated, p_independent = model.posterior(
        np.array([[0, 0, 0, 1, 0, 1], [1, 1, 0, 0, 0, 0]], bool)
    )
    assert p_correlated < 0.05 and p_independent > 0.9


def test_count_terms_matches_most_specific_term():
    words = split_letter_words(
        pa.array(["GRÖB, gröber gröbste gröbsten!", "", "ungröb gröber"])
    )
    hits = count_terms(words, ["gröb*", "gröbst*", "gröbste"])
    assert list(zip(*hits)) == [(0, 0, 1), (0, 1, 1), (0, 2, 1), (2, 0, 1)]


def test_learns_stem_only_from_multiple_distinct_words(frame):
    toxic_words = ["scum", "scum", "scum", "gröber", "gröbste", "gröbling"]
    rows = [(f"{prose(n, 20)} {toxic_words[n % 6]}", 1.0) for n in range(30)]
    rows += [(prose(n, 20), 0.0) for n in range(30, 300)]
    assert sorted(learn_terms(frame("text STRING, label DOUBLE", rows))) == [
        "gröb*",
        "scum",
    ]


def test_learns_all_predictive_terms_in_large_vocabulary(frame):
    toxic_words = ["".join(letters) for letters in product("qwxzjvfgpc", repeat=3)][
        :750
    ]
    texts = [f"{prose(n, 12)} {toxic_words[n % 750]}" for n in range(6000)]
    texts += [prose(n, 40) for n in range(6000, 12_000)]
    labels_df = frame(
        SCHEMAS["labels"], [(n, 1, int(n < 6000)) for n in range(len(texts))]
    )
    model = fit_toxicity(frame(DOCUMENTS_SCHEMA, enumerate(texts)), labels_df)
    assert set(toxic_words) <= set(model.terms)
    unseen_texts = [prose(-n - 20_000, 12) for n in range(750)]
    assert (
        model.scores(pa.array(map("{} {}".format, toxic_words, unseen_texts))).min()
        > 0.5
    )
    assert model.scores(pa.array(unseen_texts)).max() < 0.3


def test_learn_terms_ignores_duplicates_but_uses_texts_with_shared_passage(frame):
    rows = [
        (f"{prose(0, 200)} {prose(n, 1)} scum {prose(-n - 9, 1)}", 1.0)
        for n in range(30)
    ]
    rows += [(f"{prose(1, 50)} harmless", 1.0)] * 30 + [(prose(0, 200), 0.0)]
    rows += [(prose(n, 40), 0.0) for n in range(30, 300)]
    assert learn_terms(frame("text STRING, label DOUBLE", rows)) == ["scum"]


def test_classifier_minimizes_dense_logistic_loss(frame):
    rng = np.random.default_rng(0)
    terms = ["one", "two", "three", "four"]
    texts = [" ".join(rng.choice([*terms, *"abcdefgh"], 4)) for _ in range(300)]
    labels = rng.random(300) ** np.array([1 if "two" in text else 5 for text in texts])
    train_df = frame("text STRING, label DOUBLE", zip(texts, labels))
    weights = toxicity._fit_classifier(train_df, terms)
    # Training always includes one non-toxic example with no evidence of toxicity.
    texts, labels = [*texts, ""], np.r_[labels, 0]
    term_presence = [[term in text.split() for term in terms] for text in texts]
    features = np.hstack([term_presence, Evidence.of(pa.array(texts), terms).totals()])
    penalties = [
        *[TERM_PENALTY] * 4,
        0.01,
        *[toxicity.TOTAL_PENALTY] * (len(weights) - 5),
    ]
    gradient = (
        labels - 1 / (1 + np.exp(-features @ weights))
    ) @ features - penalties * weights
    assert np.abs(gradient).max() < 1e-3 and weights[1] > 1


def test_classifies_held_out_documents_accurately_without_label_leakage(
    spark, sample, tmp_path
):
    def is_held_out(doc_id):
        return zlib.crc32(str(doc_id).encode()) % 4 == 2

    labels = read_rows(sample, "labels")
    altered_labels = [
        row | {"toxic": 1} if is_held_out(row["doc_id"]) else row for row in labels
    ]
    write_table(tmp_path / "labels.parquet", SCHEMAS["labels"], altered_labels)
    docs_without_metadata = [
        row | {"lang": None, "source": None} for row in read_rows(sample, "documents")
    ]
    write_table(
        tmp_path / "documents.parquet",
        DOCUMENTS_SCHEMA,
        reversed(docs_without_metadata),
    )
    scores, altered_scores = run_concurrently(
        *(
            lambda path=path: collect_sorted_tuples(jobs.toxicity_scores(spark, path))
            for path in (sample, tmp_path)
        )
    )
    assert scores == altered_scores
    assert all(
        held_out == is_held_out(i) and (score >= 0.3) == pred
        for i, held_out, score, pred in scores
    )
    true_labels = {row["doc_id"]: row["toxic"] for row in labels}
    toxic_preds, clean_preds = (
        [
            pred
            for i, held_out, _, pred in scores
            if held_out and true_labels.get(i) == label
        ]
        for label in (1, 0)
    )
    assert np.mean(toxic_preds) >= 0.85 and np.mean(clean_preds) <= 0.02


def test_fits_from_heuristic_voters_alone_and_scores_edge_cases_low(
    cluttered, frame, no_documents
):
    toxic_phrases = [
        "you stupid loser",
        "Pathetic scum, shut up",
        "worthless idiots and clowns",
    ]
    toxic_texts = [f"{prose(n, 30)} {toxic_phrases[n % 3]}" for n in range(30)]
    toxic_texts.append(f"{LONG_TEXT} {' '.join(toxic_phrases * 1000)}")
    rows = EDGE_CASE_DOCUMENTS + [
        *enumerate(toxic_texts + [prose(n, 40) for n in range(100, 300)], 100)
    ]
    documents_df = cluttered(DOCUMENTS_SCHEMA, rows)
    unusable_labels_df = frame(
        SCHEMAS["labels"], [(None, 1, 1), (5, 1, None), (10**6, 0, 1)]
    )
    model, empty_model = run_concurrently(
        lambda: fit_toxicity(documents_df, unusable_labels_df),
        lambda: fit_toxicity(no_documents, unusable_labels_df),
    )
    scored_df = score_toxicity(documents_df, model)
    assert scored_df.columns == documents_df.columns
    scores = collect_sorted_tuples(scored_df, "text", "score")
    assert len(scores) == len(rows) and len(set(scores)) == len(
        {row[1] for row in rows}
    )
    assert all(
        score > 0.5 if text in toxic_texts else 0 <= score < 0.1
        for text, score in scores
    )
    assert score_toxicity(no_documents, empty_model).isEmpty()
    assert empty_model.scores(pa.array([""]))[0] < 0.3
