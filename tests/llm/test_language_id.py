import zlib
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from almoner.llm import jobs, language_id
from almoner.llm.language_id import (
    fit_languages,
    identify_languages,
    filter_known_languages,
)
from almoner.llm.words import split_letter_words
from tests.llm.support import DOCUMENTS_SCHEMA, EDGE_CASE_DOCUMENTS, read_rows
from tests.support import collect_sorted_tuples, write_table

SENTENCES = {
    "en": "the children were playing with their friends in the garden while it was still light",
    "de": "die Kinder spielten mit ihren Freunden im Garten, solange es draußen noch hell war",
    "ru": "дети играли со своими друзьями в саду, пока на улице было ещё светло",
}


@pytest.fixture
def model(frame):
    rows = [(text, lang) for lang, text in SENTENCES.items()] + [
        ("123", "none"),
        ("abc", None),
    ]
    return fit_languages(frame("text STRING, lang STRING", rows))


def test_identifies_holdout_documents_without_label_leakage(spark, sample, tmp_path):
    documents = read_rows(sample, "documents")
    holdout_ids = {
        r["doc_id"] for r in documents if zlib.crc32(str(r["doc_id"]).encode()) % 4 == 2
    }
    relabeled = [
        row | {"lang": "xx"} if row["doc_id"] in holdout_ids else row
        for row in documents
    ]
    write_table(tmp_path / "documents.parquet", DOCUMENTS_SCHEMA, reversed(relabeled))
    predictions = collect_sorted_tuples(jobs.document_languages(spark, sample))
    assert predictions == collect_sorted_tuples(
        jobs.document_languages(spark, tmp_path)
    )
    assert {row[0] for row in predictions if row[1]} == holdout_ids
    labels = {
        row["doc_id"]: row["lang"] for row in documents if row["lang"] and row["text"]
    }
    assert (
        np.mean(
            [
                row[2] == labels[row[0]]
                for row in predictions
                if row[1] and row[0] in labels
            ]
        )
        > 0.97
    )
    assert all(0 <= row[3] <= 1 for row in predictions)


def test_estimates_language_shares_and_ignores_single_foreign_word(frame, model):
    english, german, russian = (f"{text} " for text in SENTENCES.values())
    texts = [
        english * 20 + "Kinder",
        english * 10 + russian * 30 + german * 5,
        "你好 世界 朋友 " * 9,
    ]
    predictions_df = identify_languages(
        frame("doc_id INT, text STRING", enumerate(texts)), model
    )
    monolingual, mixed, unknown = collect_sorted_tuples(
        predictions_df, "doc_id", "lang_pred", "score", "languages"
    )
    assert model.languages == ["de", "en", "ru"]
    assert monolingual[1] == "en" and monolingual[3] == [{"lang": "en", "share": 1.0}]
    assert [entry["lang"] for entry in mixed[3]] == ["ru", "en", "de"] and mixed[
        1
    ] == "ru"
    expected_shares = np.array([13 * 30, 15 * 10, 14 * 5]) / 610
    assert [entry["share"] for entry in mixed[3]] == pytest.approx(
        expected_shares, abs=0.01
    )
    assert (
        unknown[1] in model.languages
        and unknown[2] < 0.1
        and unknown[3][0]["lang"] == "und"
    )


def test_selected_languages_match_exhaustive_search(frame, model):
    def find_best_subset(text):
        words = split_letter_words(pa.array([text]))
        likelihoods = model.likelihoods(words)[:, words.codes].astype(float)

        def penalised_log_likelihood(mask):
            shares = np.array(mask) / sum(mask)
            for _ in range(100):
                shares = shares * (likelihoods / (shares @ likelihoods)).mean(axis=1)
            penalty = language_id.PENALTY + np.log(len(words.codes)) / 2
            return np.log(shares @ likelihoods).sum() - penalty * sum(mask)

        best_mask = max(
            filter(any, product([0, 1], repeat=4)), key=penalised_log_likelihood
        )
        return sorted(np.compress(best_mask, [*model.languages, "und"]))

    mixes = product([0, 1, 3, 13], repeat=3)
    parts = (
        [s.split()[:n] for s, n in zip(SENTENCES.values(), mix)]
        for mix in mixes
        if 13 in mix
    )
    texts = [" ".join(sum(words, [])) for words in parts]
    predictions_df = identify_languages(frame("text STRING", zip(texts)), model)
    expected = sorted((text, find_best_subset(text)) for text in texts)
    assert (
        collect_sorted_tuples(predictions_df, "text", "sort_array(languages.lang)")
        == expected
    )


def test_model_stays_small_with_hundreds_of_languages(frame):
    # Each synthetic language uses its own disjoint set of five ideographs.
    words = ("".join(chr(0x4E00 + 5 * n + i) for i in range(5)) for n in range(450))
    df = frame(
        "text STRING, lang STRING", [(f"{w} {w[::-1]}", f"in {w}") for w in words]
    )
    model = fit_languages(df)
    assert len(model.languages) == 450 and model.values.nbytes < 1 << 20
    assert identify_languages(df, model).filter("lang_pred <> lang").isEmpty()


def test_long_text_is_not_truncated(frame, model):
    text = f"{SENTENCES['en']} " * 20_000 + f"{SENTENCES['de']} " * 30_000
    assert collect_sorted_tuples(
        identify_languages(frame("text STRING", [(text,)]), model), "lang_pred"
    ) == [("de",)]


def test_handles_edge_case_rows(odd_documents, no_documents, model):
    predictions = collect_sorted_tuples(
        identify_languages(odd_documents, model), "text", "lang_pred", "score"
    )
    assert len(predictions) == len(EDGE_CASE_DOCUMENTS)
    assert len(set(predictions)) == len({row[1] for row in EDGE_CASE_DOCUMENTS})
    for text, lang, score in predictions:
        has_letter = any(map(str.isalpha, text or ""))
        assert (
            lang in SENTENCES and 0 <= score <= 1
            if has_letter
            else (lang, score) == ("und", 0)
        )
    assert identify_languages(no_documents, model).isEmpty()


def test_breaks_ties_alphabetically(frame):
    tied_df = frame(
        "text STRING, lang STRING", [("same words", "b"), ("same words", "a")]
    )
    assert (
        collect_sorted_tuples(
            identify_languages(tied_df, fit_languages(tied_df)), "lang_pred"
        )
        == [("a",)] * 2
    )


def test_empty_model_predicts_undetermined_and_drops_only_texts_without_letters(
    odd_documents, no_documents
):
    model = fit_languages(no_documents)
    assert set(
        collect_sorted_tuples(identify_languages(odd_documents, model), "lang_pred")
    ) == {("und",)}
    assert filter_known_languages(odd_documents, model).count() == 7
