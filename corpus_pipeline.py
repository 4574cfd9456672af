"""Build a filtered, deduplicated, mixed and tokenized training corpus from raw documents.

Each stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. Results
are materialized as Parquet in the shared directory, so losing an executor recomputes at most part
of one stage. All stages but the last return rows of ``docs`` with their columns unchanged,
including any extra columns, and every stage returns empty output for empty input.
Texts are never truncated, regardless of length.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from almoner.llm.bpe import encode_texts, read_tokenizer
from almoner.llm.jaccard_join import drop_near_duplicates
from almoner.llm.jobs import TOKENIZER_FILE, TOXICITY_THRESHOLD
from almoner.llm.language_id import fit_languages, filter_known_languages
from almoner.llm.mixing import mix_sources
from almoner.llm.tables import held_out, read_repartitioned, read_table
from almoner.llm.toxicity import drop_toxic, fit_toxicity
from almoner.operators.frames import materialize_with_cleanup


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are null, have no letters, or score below 30% for every corpus language.

    Rows with a null ``lang`` are excluded from training but scored like any other row.
    The threshold is inclusive, and duplicate rows are kept or dropped together.
    """
    return filter_known_languages(
        docs, fit_languages(docs.filter(~held_out())), min_score=0.3
    )


def filter_toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic texts using a model trained on the labels table. Keep null and empty texts.

    A score equal to the threshold counts as toxic, and duplicate rows are kept or dropped together.
    """
    labels_df = read_table(spark, sf_dir, "labels").filter(~held_out())
    return drop_toxic(docs, fit_toxicity(docs, labels_df), TOXICITY_THRESHOLD)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row with the lowest ID among near-duplicates (Jaccard >= 0.8 on 5-word shingles).

    Rows with no words or a null ID are never treated as duplicates and are always kept.
    """
    return drop_near_duplicates(docs, width=5, threshold=0.8)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample (at most 3x) and downsample documents to match source weights cycling 5, 2, 1.

    Upsampled copies keep their ``doc_id``, and a null source is treated as a separate source.
    """
    return mix_sources(docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's packed token IDs and a checksum of the decoded text.

    Null text is treated as empty, and duplicate rows are preserved.
    """
    return encode_texts(docs, read_tokenizer(TOKENIZER_FILE), decode=True).selectExpr(
        "doc_id",
        "lang",
        "source",
        "n_tokens",
        "token_ids",
        "sha2(decoded, 256) AS decoded_sha256",
    )


STAGES = [
    ("language_id", filter_languages),
    ("toxicity", filter_toxicity),
    ("near_duplicates", deduplicate),
    ("mixing", mix),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages in order on the documents table in ``sf_dir``."""
    docs = read_repartitioned(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_with_cleanup(spark, partial(stage, spark, docs, sf_dir))
    return docs
