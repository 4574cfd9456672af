"""Parallel reading and writing of named text files in a folder.

The reader accepts a plain folder of downloaded files. Each output file is written by a single
task, so the writer splits large files into numbered volumes, each a complete file on its own.
File names can have any length and contain any character, so partition directories use a hash of
the name and a lookup table stores the original names::

    <folder>/volumes/kind=<kind>/name_digest=<digest>/volume=<n>/part-*
    <folder>/names/part-*.parquet

The reader also accepts this partitioned layout. A file's *kind* is a SQL expression over its
file_name, which lets the reader skip files without opening them.
"""

from pyspark.sql import DataFrame, SparkSession

from almoner.operators.frames import run_concurrently, materialize_with, summarize
from almoner.operators.joins import lookup
from almoner.operators.numbering import running_sums
from almoner.sources.folders import Folder

BYTES_PER_VOLUME = 64 << 20

_NAME_DIGEST = "sha1(file_name) AS name_digest"


def with_volumes(
    records: DataFrame, text: str, volume_bytes: int | None = None
) -> DataFrame:
    """Add each record's ``volume``, plus its file's ``volumes`` count and ``first_no``.

    A new volume starts whenever the file's cumulative text size, in record_no order, crosses a
    multiple of ``volume_bytes`` (default: BYTES_PER_VOLUME).
    """
    size_expr = f"coalesce(octet_length({text}), 0)"
    byte_limit = volume_bytes or BYTES_PER_VOLUME
    file_stats = summarize(
        records,
        ["file_name"],
        first_no="min(record_no)",
        volumes=f"CAST((sum({size_expr}) - max_by({size_expr}, record_no)) div {byte_limit} + 1 AS INT)",
    )
    file_stats, metrics = materialize_with(file_stats, continued="any(volumes > 1)")
    joined_df = lookup(records, file_stats, "file_name")
    volume_expr = "0"
    if metrics["continued"]:
        sizes = joined_df.filter("volumes > 1").selectExpr(
            "file_name", "record_no", f"{size_expr} AS size"
        )
        sizes = running_sums(
            sizes, ["record_no"], "size", "earlier", within=["file_name"]
        )
        joined_df = joined_df.join(
            sizes.select("record_no", "earlier"), "record_no", "left"
        )
        volume_expr = f"CAST(coalesce(earlier, 0) div {byte_limit} AS INT)"
    return joined_df.selectExpr(
        *records.columns, "first_no", "volumes", f"{volume_expr} AS volume"
    )


def write_lines(
    lines: DataFrame, file_names: DataFrame, folder: str, kind: str = "NULL"
) -> None:
    """Write (file_name, volume, record_no, line) rows to a new folder, in record_no order.

    ``file_names`` must contain every file_name. It is passed separately because it is cheaper to
    scan than ``lines``.
    """
    partition_cols = ["kind", "name_digest", "volume"]
    volumes = (
        lines.selectExpr("*", f"CAST({kind} AS STRING) AS kind", _NAME_DIGEST)
        .repartition("file_name", "volume")
        .sortWithinPartitions(*partition_cols, "record_no")
        .select(*partition_cols, "line")
    )
    file_names = file_names.select("file_name").distinct().selectExpr("*", _NAME_DIGEST)
    run_concurrently(
        lambda: volumes.write.partitionBy(*partition_cols).text(f"{folder}/volumes"),
        lambda: file_names.write.parquet(f"{folder}/names"),
    )


def read_files(
    spark: SparkSession,
    folder: str,
    source: str,
    schema: str,
    kind: str = "NULL",
    wanted: str = "true",
    **options: str | bool,
) -> DataFrame:
    """Read files with a Spark data source, filtering on ``kind`` with the SQL predicate ``wanted``.

    Adds file_name, plus ``volume``, ``split`` and ``position``, which order the rows within a file.
    """
    reader = spark.read.format(source).options(**options)
    root = Folder(spark, folder)
    data_path = f"{folder}/volumes" if root.last_match("names/part-*") else folder
    if is_partitioned := root.last_match("volumes/kind=*"):
        reader = reader.schema(f"{schema}, kind STRING, name_digest STRING, volume INT")
        df = reader.load(data_path)
    else:
        file_name_expr = (
            "url_decode(replace(_metadata.file_name, '+', '%2B')) AS file_name"
        )
        df = (
            reader.schema(schema)
            .load(data_path)
            .selectExpr("*", file_name_expr, "0 AS volume")
        )
        df = df.selectExpr("*", f"CAST({kind} AS STRING) AS kind")
    df = df.filter(wanted).selectExpr(
        "*",
        "_metadata.file_block_start AS split",
        "monotonically_increasing_id() AS position",
    )
    if is_partitioned:
        file_names = spark.read.schema("file_name STRING, name_digest STRING").parquet(
            f"{folder}/names"
        )
        df = lookup(df, file_names, "name_digest")
    return df.drop("kind", "name_digest")
