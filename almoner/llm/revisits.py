"""Deduplicate WARC payloads into revisit records, and resolve revisits back to their originals.

Records use the ``warc_files.RECORDS`` schema. To find originals, only headers are shuffled by
payload digest, after partial aggregation, so even a payload that makes up a third of a crawl
shuffles one row per task. Joins on such skewed digests are broadcast or salted.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    expr,
    format_string,
    length,
    lit,
    md5,
    nullif,
    regexp_replace,
    sha2,
    when,
)
from pyspark.sql.types import StructType

from almoner.llm.tasks import temp_column_name, clean_text_column
from almoner.llm.warc_files import RECORDS, read_warc, warc_date, write_warc
from almoner.operators.frames import materialize, summarize
from almoner.operators.joins import lookup
from almoner.sources.folders import scratch_scope

IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)

# Among duplicates, the original has the lowest page id (nulls last), then the earliest date.
_PRECEDENCE_COLUMNS = "page_id IS NULL AS unnumbered, page_id, date, record_id, url"


def to_response_records(
    pages: DataFrame,
    captured_at: datetime | None = None,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
) -> DataFrame:
    """Convert each page to a response record whose payload is the full HTML in UTF-8.

    Null HTML becomes an empty payload, and a null or empty URL becomes 'about:blank'. Whitespace
    and control characters in a URL become '%20'. Record ids are derived from the row, so duplicate
    rows share an id. Other columns are ignored, and empty input produces no records.
    """
    url = regexp_replace(clean_text_column(url_column), r"[\x00-\x20\x7F]", "%20")
    captures = pages.select(
        col(id_column).cast("long").alias("page_id"),
        coalesce(nullif(url, lit("")), lit("about:blank")).alias("url"),
        coalesce(col(html_column).cast("binary"), lit(b"")).alias("payload"),
        lit(warc_date(captured_at)).alias("date"),
    ).withColumn("payload_digest", _payload_digest())
    http_header = format_string(
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n",
        length("payload"),
    )
    headers = {
        "record_type": lit("response"),
        "record_id": _record_id("page_id", "url", "date", "payload_digest"),
        "content_type": lit("application/http; msgtype=response"),
        "http_header": http_header.cast("binary"),
    }
    return captures.withColumns(headers).to(StructType.fromDDL(RECORDS))


def deduplicate_responses(records: DataFrame, min_bytes: int = 100) -> DataFrame:
    """Convert responses with duplicate payloads to revisits of the original, with new headers.

    Payloads smaller than ``min_bytes`` are kept, as a reference would not be worthwhile. A row with
    the original's record id is treated as the same record and remains a response. Other record
    types and extra columns pass through unchanged.
    """
    is_response = col("record_type") == "response"
    digest = coalesce("payload_digest", when(is_response, _payload_digest()))
    key_col = temp_column_name()
    original_col = temp_column_name()
    keyed = records.withColumn("payload_digest", digest).withColumn(
        key_col,
        when(is_response & (length("payload") >= min_bytes), col("payload_digest")),
    )
    headers = materialize(
        keyed.selectExpr(key_col, f"struct({_PRECEDENCE_COLUMNS}) AS capture")
    )
    originals = summarize(
        headers.dropna(subset=key_col), [key_col], first="min(capture)", n="count(1)"
    )
    originals = materialize(
        originals.filter("n > 1").selectExpr(key_col, f"first AS {original_col}")
    )
    original = col(original_col)
    revisit_values = {
        "record_type": lit("revisit"),
        "record_id": _record_id("record_id", original["record_id"]),
        "profile": lit(IDENTICAL_PAYLOAD_PROFILE),
        "refers_to": original["record_id"],
        "refers_to_url": original["url"],
        "refers_to_date": original["date"],
        "block_digest": lit(None),
        "payload": lit(b""),
    }
    is_duplicate = col("record_id") != original["record_id"]
    updates = {
        name: when(is_duplicate, value).otherwise(col(name))
        for name, value in revisit_values.items()
    }
    return (
        lookup(keyed, originals, key_col, keys_like=headers)
        .withColumns(updates)
        .drop(key_col, original_col)
    )


def resolve_revisits(
    records: DataFrame, restored: Sequence[str] = ("payload",)
) -> DataFrame:
    """Fill each revisit's ``restored`` columns from the response with the same payload digest.

    Adds or replaces ``resolved`` and ``original_page_id``. A revisit whose original is missing is
    kept, marked unresolved, with the restored columns null. ``records`` is scanned several times,
    so it should be materialized. To avoid shuffling payloads, restore columns derived from them.
    """
    is_revisit = col("record_type").eqNullSafe("revisit")
    revisits = records.filter(is_revisit)
    original_col = temp_column_name()
    revisit_digests = materialize(revisits.select("payload_digest").distinct())
    responses = records.filter("record_type = 'response'")
    originals = summarize(
        lookup(responses, revisit_digests, "payload_digest", "left_semi"),
        ["payload_digest"],
        **{
            original_col: f"min_by(struct({', '.join(['page_id', *restored])}), struct({_PRECEDENCE_COLUMNS}))"
        },
    )
    original = col(original_col)
    status_columns = {
        "resolved": original.isNotNull(),
        "original_page_id": original["page_id"],
    }
    revisits = lookup(revisits, materialize(originals), "payload_digest").withColumns(
        {name: original[name] for name in restored} | status_columns
    )
    default_status = {"resolved": lit(True), "original_page_id": lit(None).cast("long")}
    return (
        records.filter(~is_revisit)
        .withColumns(default_status)
        .unionByName(revisits.drop(original_col))
    )


def deduplicate_archives(
    spark: SparkSession, source: str, destination: str, min_bytes: int = 100
) -> None:
    """Rewrite the archives under ``source`` to a new directory with payloads deduplicated.

    Existing revisits are resolved first, so that none ends up referring to a record that has itself
    become a revisit. A revisit whose original is not in ``source`` is copied unchanged.
    """
    with scratch_scope(spark):
        records = resolve_revisits(materialize(read_warc(spark, source)))
        revisit_columns = [
            "profile",
            "refers_to",
            "refers_to_url",
            "refers_to_date",
            "block_digest",
        ]
        response_values = dict.fromkeys(revisit_columns) | {"record_type": "response"}
        is_resolved_revisit = expr("record_type = 'revisit' AND resolved")
        for name, value in response_values.items():
            records = records.withColumn(
                name, when(is_resolved_revisit, value).otherwise(col(name))
            )
        write_warc(deduplicate_responses(records, min_bytes), destination)


def _payload_digest() -> Column:
    return concat(lit("sha256:"), sha2("payload", 256))


def _record_id(*parts: Column | str) -> Column:
    """Build a deterministic, name-based UUID, so that references stay valid across task retries."""
    hex_digest = md5(concat_ws(" ", *parts))
    uuid_pattern = "(.{8})(.{4}).(.{3}).(.{3})(.{12})"
    return regexp_replace(hex_digest, uuid_pattern, "<urn:uuid:$1-$2-3$3-8$4-$5>")
