"""Read and write WARC 1.1 archives (ISO 28500) on any file system that Spark supports.

Tasks only encode and parse; all I/O goes through Spark's readers and output committer, so a
retried task leaves no partial or duplicate archive. Each record is a separate gzip member.
"""

import gzip
import io
import re
import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from almoner.llm.tasks import SLICE_BYTES, ship_library
from almoner.sources.folders import Folder

# Maps column names to WARC header fields, in write order.
FIELDS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "url": "WARC-Target-URI",
    "page_id": "Page-ID",
    "payload_digest": "WARC-Payload-Digest",
    "profile": "WARC-Profile",
    "refers_to": "WARC-Refers-To",
    "refers_to_url": "WARC-Refers-To-Target-URI",
    "refers_to_date": "WARC-Refers-To-Date",
    "block_digest": "WARC-Block-Digest",
    "content_type": "Content-Type",
}

# Record schema. ``other_fields`` holds the remaining header lines. A record's content block is
# its optional ``http_header`` followed by its ``payload``.
RECORDS = (
    ", ".join(
        f"{column} {'BIGINT' if column == 'page_id' else 'STRING'}" for column in FIELDS
    )
    + ", other_fields ARRAY<STRING>, http_header BINARY, payload BINARY"
)

_COLUMN_OF_FIELD = {field.lower(): column for column, field in FIELDS.items()}
_BLANK_LINE = b"\r\n\r\n"
_GZIP_MAGIC = b"\x1f\x8b"
_SPARK_PART_GLOB = "part-*.txt"
_LINE_BREAK = re.compile(r"[\r\n]+")
_HEADER_CONTINUATION = re.compile(r"\r\n[ \t]+")
_END_OF_HTTP_HEADER = re.compile(rb"\n\r?\n")


def warc_date(timestamp: datetime | None = None) -> str:
    """Format a timestamp as a WARC date, defaulting to the current time."""
    return f"{(timestamp or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"


def write_warc(
    records: DataFrame,
    path: str,
    archive_bytes: int = 16 << 20,
    compression_level: int = 3,
) -> None:
    """Write ``RECORDS`` rows to a new folder as gzipped archives of about ``archive_bytes`` each.

    Each file begins with a warcinfo record. Null fields are omitted, line breaks in a field become
    spaces, and a null block is written as empty. Files keep Spark's part-*.txt names, so no rename
    step is needed after the output is committed.
    """
    spark = records.sparkSession
    ship_library(spark)
    encode_partition = partial(
        _encode_archives, archive_bytes, compression_level, warc_date()
    )
    archives = records.to(StructType.fromDDL(RECORDS)).mapInArrow(
        encode_partition, "content BINARY"
    )
    # The text writer passes bytes through, and its line separator supplies each archive's last byte.
    writer = archives.selectExpr("CAST(content AS STRING)").write
    writer = writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True)
    writer.option("maxRecordsPerFile", 1).text(path, compression="none", lineSep="\0")


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read ``RECORDS`` rows from all .warc.gz, .warc and ``write_warc`` files under a folder.

    A .warc.gz file is streamed and can be any size; other files are read whole and must be under
    2 GB. Records are delimited by Content-Length, so payloads may contain arbitrary bytes. A
    corrupt or truncated archive fails the job, and output from an interrupted write is rejected.
    """
    ship_library(spark)

    def make_reader(pattern: str):
        return spark.read.options(recursiveFileLookup=True, pathGlobFilter=pattern)

    streamed_df = make_reader("*.warc.gz").text(path, lineSep=_BLANK_LINE.decode())
    part_files = make_reader(_SPARK_PART_GLOB).format("binaryFile").load(path)
    _require_complete(path, part_files)
    binary_files = (
        make_reader("*.warc").format("binaryFile").load(path).union(part_files)
    )
    chunks = streamed_df.selectExpr(
        "_metadata.file_path AS path",
        f"concat(CAST(value AS BINARY), X'{_BLANK_LINE.hex()}') AS content",
    ).union(binary_files.select("path", "content"))
    arrow_schema = to_arrow_schema(StructType.fromDDL(RECORDS))
    return chunks.mapInArrow(partial(_decode_archives, arrow_schema), RECORDS)


def encode_record(record: dict) -> bytes:
    block = (record.get("http_header") or b"") + (record.get("payload") or b"")
    fields = [
        f"{FIELDS[name]}: {record[name]}"
        for name in FIELDS
        if record.get(name) is not None
    ]
    fields += [*(record.get("other_fields") or []), f"Content-Length: {len(block)}"]
    header = "\r\n".join(
        ["WARC/1.1", *(_LINE_BREAK.sub(" ", line) for line in fields if line)]
    )
    return b"".join([header.encode(), _BLANK_LINE, block, _BLANK_LINE])


def parse_records(chunks: Iterable[bytes], path: str) -> Iterator[dict]:
    """Parse the records of one archive from byte chunks with arbitrary boundaries."""
    buffer, record, length = bytearray(), None, 0
    for chunk in chunks:
        buffer += chunk
        while True:
            if record is None:
                end = buffer.find(_BLANK_LINE)
                if end < 0:
                    break
                header = buffer[:end].strip()
                del buffer[: end + len(_BLANK_LINE)]
                if header:
                    record, length = _parse_header(
                        header.decode(errors="replace"), path
                    )
            elif len(buffer) >= length + len(_BLANK_LINE):
                if not buffer.startswith(_BLANK_LINE, length):
                    raise ValueError(f"a record of {path} is not as long as it says")
                yield record | _split_block(
                    bytes(buffer[:length]), record.get("content_type", "")
                )
                del buffer[: length + len(_BLANK_LINE)]
                record = None
            else:
                break
    if record is not None or buffer.strip():
        raise ValueError(f"{path} ends within a record")


def _require_complete(path: str, part_files: DataFrame) -> None:
    spark = part_files.sparkSession
    folders = (
        part_files.selectExpr("regexp_replace(path, '/[^/]*$', '')")
        .distinct()
        .collect()
    )
    incomplete = [
        folder
        for (folder,) in folders
        if not any(Folder(spark, folder).files("_SUCCESS"))
    ]
    if incomplete or Folder(spark, path).last_match("_temporary"):
        raise ValueError(
            f"the writing of {min(incomplete, default=path)} did not finish"
        )


def _decompress_chunks(content: bytes) -> Iterator[bytes]:
    return iter(
        partial(gzip.GzipFile(fileobj=io.BytesIO(content)).read, SLICE_BYTES), b""
    )


def _parse_header(header: str, path: str) -> tuple[dict, int]:
    version, *lines = _HEADER_CONTINUATION.sub(" ", header).split("\r\n")
    record, length = {"other_fields": []}, ""
    for line in lines:
        field, _, value = line.partition(":")
        field, value = field.lower(), value.strip(" \t")
        if field == "content-length":
            length = value
        elif field in _COLUMN_OF_FIELD:
            record[_COLUMN_OF_FIELD[field]] = (
                int(value) if field == "page-id" else value
            )
        else:
            record["other_fields"].append(line)
    if not version.startswith("WARC/") or not length.isdecimal():
        raise ValueError(
            f"{path} has no record header where one must begin: {header[:60]!r}"
        )
    return record, int(length)


def _split_block(block: bytes, content_type: str) -> dict:
    if not content_type.startswith("application/http"):
        return {"payload": block}
    blank_line = _END_OF_HTTP_HEADER.search(block)
    end = blank_line.end() if blank_line else len(block)
    return {"http_header": block[:end], "payload": block[end:]}


def _encode_archives(
    archive_bytes: int, level: int, date: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Encode records as gzipped archives, omitting each archive's last byte (always zero)."""

    def compress_member(content: bytes) -> bytes:
        return gzip.compress(content, level, mtime=0)

    def build_archive(members: list[bytes]) -> pa.RecordBatch:
        warcinfo = {
            "record_type": "warcinfo",
            "record_id": f"<{uuid.uuid4().urn}>",
            "date": date,
            "content_type": "application/warc-fields",
            "payload": b"software: almoner\r\nformat: WARC File Format 1.1\r\n",
        }
        # A gzip member ends with the high byte of its uncompressed size, which is nonzero from
        # 16 MB up. In that case, append an empty member so the archive still ends in zero.
        padding = [compress_member(b"")] if members[-1][-1] else []
        content = b"".join(
            [compress_member(encode_record(warcinfo)), *members, *padding]
        )
        return pa.record_batch({"content": pa.array([content[:-1]], pa.binary())})

    members, size = [], 0
    for batch in batches:
        for start in range(0, len(batch), 256):
            for record in batch[start : start + 256].to_pylist():
                members.append(compress_member(encode_record(record)))
                size += len(members[-1])
                if size >= archive_bytes:
                    yield build_archive(members)
                    members, size = [], 0
    if members:
        yield build_archive(members)


def _decode_archives(
    layout: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows = (
        row
        for batch in batches
        for row in zip(
            *(column.to_numpy(zero_copy_only=False) for column in batch.columns)
        )
    )
    records, size = [], 0
    for path, file_rows in groupby(rows, itemgetter(0)):
        chunks = map(itemgetter(1), file_rows)
        first = next(chunks)
        chunks = (
            _decompress_chunks(first)
            if first.startswith(_GZIP_MAGIC)
            else chain([first], chunks)
        )
        for record in parse_records(chunks, path):
            records.append(record)
            size += len(record["payload"]) + 1000
            if size >= SLICE_BYTES:
                yield pa.RecordBatch.from_pylist(records, layout)
                records, size = [], 0
    if records:
        yield pa.RecordBatch.from_pylist(records, layout)
