"""Jobs that run each operator on a full table from an input folder, with production settings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, lit, lower, sha2

from almoner.llm.bpe import encode_texts, read_tokenizer
from almoner.llm.embedding_dedup import embedding_components
from almoner.llm.html_extraction import extract_main_text, fit_extractor
from almoner.llm.jaccard_join import jaccard_components
from almoner.llm.kneser_ney import fit_ngram_model, score_texts
from almoner.llm.language_id import fit_languages, identify_languages
from almoner.llm.layouts import generate_layout_examples
from almoner.llm.merkle import build_manifest
from almoner.llm.mixing import plan_mix, word_count
from almoner.llm.revisits import (
    deduplicate_responses,
    resolve_revisits,
    to_response_records,
)
from almoner.llm.sharding import assign_shards, write_shards
from almoner.llm.spot_signatures import match_signatures
from almoner.llm.tables import held_out, read_repartitioned, read_table
from almoner.llm.toxicity import fit_toxicity, score_toxicity
from almoner.llm.vector_codes import encode_vectors, fit_codebooks, with_group_error
from almoner.llm.warc_files import read_warc, write_warc
from almoner.operators.frames import materialize
from almoner.sources.folders import output_folder

TOKENIZER_FILE = "word_bpe_49k.json"
TOXICITY_THRESHOLD = 0.3


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster embeddings with cosine similarity of at least 0.9, keeping the first per cluster."""
    return embedding_components(
        read_table(spark, data_dir, "embeddings"), threshold=0.9
    )


def signature_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose spot signatures have a similarity of at least 0.8."""
    return match_signatures(
        read_repartitioned(spark, data_dir, "documents"), threshold=0.8
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page."""
    trees = fit_extractor(generate_layout_examples(spark))
    pages = extract_main_text(read_repartitioned(spark, data_dir, "pages"), trees)
    return pages.selectExpr(
        "page_id", "url", "text", "CAST(length(text) AS BIGINT) AS n_chars"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, excluding holdout labels from training."""
    documents = read_repartitioned(spark, data_dir, "documents")
    model = fit_toxicity(
        documents, read_table(spark, data_dir, "labels").filter(~held_out())
    )
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int")
    return score_toxicity(documents, model).select(
        "doc_id", held_out().alias("held_out"), "score", predicted.alias("predicted")
    )


def shingle_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose four-word shingles have a Jaccard similarity of at least 0.85."""
    return jaccard_components(
        read_repartitioned(spark, data_dir, "documents"), width=4, threshold=0.85
    )


def archive_pages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write pages to WARC files with deduplicated payloads, and list the archived records."""
    path = f"{output_folder(spark, out_dir)}/archives"
    write_warc(
        deduplicate_responses(
            to_response_records(read_table(spark, data_dir, "pages"))
        ),
        path,
    )
    records = read_warc(spark, path).filter("record_type <> 'warcinfo'")
    headers = records.withColumns(
        {"n_bytes": length("payload").cast("long"), "sha256": sha2("payload", 256)}
    ).drop("http_header", "payload")
    return resolve_revisits(
        materialize(headers), restored=["n_bytes", "sha256"]
    ).selectExpr(
        "page_id",
        "n_bytes AS payload_bytes",
        "sha256 AS payload_digest",
        "record_type",
        "original_page_id AS refers_to",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix sources with cycling weights 5, 2, 1, and count the words sampled from each document."""
    documents = read_table(spark, data_dir, "documents")
    sizes = materialize(
        documents.select("doc_id", "source", word_count("text").alias("size"))
    )
    return plan_mix(sizes, size_column="size").selectExpr(
        "doc_id", "size", "source_size", "target", "size * copies AS taken", "copies"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the languages of every document, excluding holdout documents from training."""
    documents = read_repartitioned(spark, data_dir, "documents")
    predictions = identify_languages(
        documents, fit_languages(documents.filter(~held_out()))
    )
    return predictions.select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score", "languages"
    )


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document, returning checksums of its token ids and decoded text."""
    documents = read_repartitioned(spark, data_dir, "documents")
    return encode_texts(
        documents, read_tokenizer(TOKENIZER_FILE), decode=True
    ).selectExpr(
        "doc_id",
        "n_tokens",
        "sha2(token_ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def shard_documents(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the documents as 64 shards, and return them with their slot and shard."""
    sharded = assign_shards(read_table(spark, data_dir, "documents"), shards=64)
    return write_shards(sharded, f"{output_folder(spark, out_dir)}/shards")


def vector_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantize every embedding to four bytes, and sum the quantization error per label."""
    embeddings = read_table(spark, data_dir, "embeddings")
    codebooks = fit_codebooks(embeddings, parts=4, entries=256, iterations=4)
    encoded = encode_vectors(embeddings, codebooks).select(
        "vec_id", "label", "code", "error"
    )
    return with_group_error(encoded, "label", "label_error").select(
        "vec_id",
        lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        lit(codebooks.sha256).alias("codebooks_sha256"),
    )


def document_proofs(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write a Merkle manifest of the documents, and return an inclusion proof for each."""
    documents = read_table(spark, data_dir, "documents")
    return build_manifest(
        documents, path=f"{output_folder(spark, out_dir)}/manifest"
    ).proofs()


def document_perplexities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a trigram model trained on four of five folds."""
    documents = read_repartitioned(spark, data_dir, "documents")
    in_holdout = held_out(folds=5, fold=1)
    model = fit_ngram_model(documents.filter(~in_holdout), order=3)
    return score_texts(documents, model).select(
        "doc_id",
        in_holdout.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )
