"""Tests for the corpus pipeline. All injected documents, including the toxic one, are synthetic."""

from collections import Counter
from functools import partial

import corpus_pipeline
from almoner.llm.tables import SCHEMAS
from almoner.operators.frames import run_concurrently, materialize
from tests.llm.support import DOCUMENTS_SCHEMA, EDGE_CASE_DOCUMENTS, read_rows
from tests.support import assert_same_rows, collect_sorted_tuples, write_table


def ids_of(rows):
    return Counter(doc_id for (doc_id,) in collect_sorted_tuples(rows, "doc_id"))


def test_each_stage_removes_its_injected_documents(spark, sample, frame):
    documents = read_rows(sample, "documents")
    labels = read_rows(sample, "labels")
    texts = {row["doc_id"]: row["text"] for row in documents if row["text"]}
    clean_ids = {
        row["doc_id"] for row in labels if (row["quality"], row["toxic"]) == (1, 0)
    } & {*texts}
    original_id = min(
        doc_id for doc_id in clean_ids if 2000 < len(texts[doc_id]) < 4000
    )
    injected = {
        10**6: "404 ... 500",
        10**6 + 1: "你好 世界 " * 50,
        10**6 + 2: texts[original_id][:900] + " you worthless idiot, you stupid clown",
        10**6 + 3: texts[original_id],
        10**6 + 4: f"{texts[original_id]} and a little more",
    }
    df = frame(
        DOCUMENTS_SCHEMA,
        documents + [(i, text, None, "src0") for i, text in injected.items()],
    )
    ids_by_stage = {}
    for name, stage in corpus_pipeline.STAGES:
        assert df.columns == list(documents[0])
        df = materialize(stage(spark, df, sample))
        ids_by_stage[name] = ids_of(df)
    known_language, non_toxic, deduplicated, mixed, encoded = ids_by_stage.values()
    assert [
        len(ids.keys() & injected) for ids in (known_language, non_toxic, deduplicated)
    ] == [3, 2, 0]
    assert clean_ids <= known_language.keys() and len(
        clean_ids - non_toxic.keys()
    ) <= 0.02 * len(clean_ids)
    assert (
        len({texts[doc_id] for doc_id in deduplicated})
        == deduplicated.total()
        > 0.8 * len(non_toxic)
    )
    assert (
        mixed.keys() < deduplicated.keys()
        and max(mixed.values()) <= 3
        and encoded == mixed
    )
    assert df.filter("n_tokens = 0 OR length(token_ids) <> 4 * n_tokens").isEmpty()


def test_each_stage_handles_edge_case_rows(spark, odd_documents, tmp_path):
    write_table(
        tmp_path / "labels.parquet",
        SCHEMAS["labels"],
        [(6, None, 0), (None, None, None)],
    )
    stages = (
        partial(stage, spark, odd_documents, tmp_path)
        for _, stage in corpus_pipeline.STAGES
    )
    *stage_dfs, encoded_df = run_concurrently(*stages)
    assert all(df.columns == odd_documents.columns for df in stage_dfs)
    input_ids = Counter(row[0] for row in EDGE_CASE_DOCUMENTS)
    known_language, non_toxic, deduplicated, mixed = map(ids_of, stage_dfs)
    assert input_ids - known_language == Counter([1, 2, 3, 4, 5, None])
    assert input_ids - deduplicated == Counter([6, 7])
    assert input_ids == non_toxic == ids_of(encoded_df) and mixed[6] == 6
    assert_same_rows(
        collect_sorted_tuples(stage_dfs[1]), collect_sorted_tuples(odd_documents)
    )


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    for name in ("documents", "labels"):
        write_table(tmp_path / f"{name}.parquet", SCHEMAS[name], [])
    assert collect_sorted_tuples(corpus_pipeline.run(spark, tmp_path)) == []
