"""Schemas and readers for the corpus tables, and the holdout split used for evaluation."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from almoner.operators.frames import repartition_if_small

SCHEMAS = {
    "documents": "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT",
    "embeddings": "vec_id BIGINT, embedding ARRAY<FLOAT>, label INT",
    "pages": "page_id BIGINT, url STRING, html STRING",
    "labels": "doc_id BIGINT, quality INT, toxic INT",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from ``data_dir``, using the schema stored in its files."""
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{name}.parquet")


def read_repartitioned(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table for expensive per-row work, repartitioning it across all cores if it is small."""
    return repartition_if_small(
        read_table(spark, data_dir, name), key=SCHEMAS[name].split()[0]
    )


def held_out(id_column: str = "doc_id", folds: int = 4, fold: int = 2) -> Column:
    """Return whether a row is in the holdout fold. Rows with a null id are never held out."""
    return (crc32(col(id_column).cast("string")) % folds).eqNullSafe(fold)
