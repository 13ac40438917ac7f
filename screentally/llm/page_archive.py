"""Archive web pages as WARC records, deduplicating identical payloads."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    conv,
    count,
    length,
    lit,
    lpad,
    md5,
    regexp_replace,
    sha1,
    struct,
    substring,
    substring_index,
    to_json,
    translate,
    when,
)

from screentally.llm.rows import broadcast_if_small
from screentally.llm.warc_source import read_warc, write_warc
from screentally.operators.joins import salted_join
from screentally.workspace import Scratch

# WARC 1.1 profile for a revisit record whose payload is identical to an earlier record's.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEAD = (
    "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
)
# Base32 alphabets used by Spark and by RFC 4648, respectively.
_BASE32_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def archive_pages(
    pages: DataFrame, folder: str, min_bytes: int = 0, captured: datetime | None = None
) -> None:
    """Write one WARC record per row of ``page_id``, ``url`` and ``html``.

    Records are timestamped with ``captured``, which defaults to the current time.

    Payloads of at least ``min_bytes`` are deduplicated: the page with the largest id is written as
    a response record and its duplicates as revisit records. Rows that tie for that id are all
    responses, and null ids sort first. Null HTML becomes an empty payload and a null URL becomes
    ``about:blank``. Other columns are ignored. Empty input produces a folder with no files.
    """
    payload = coalesce("html", lit("")).cast("binary")
    captures = pages.select(
        struct(col("page_id").cast("bigint").alias("id"), "url").alias("page"),
        sha1(payload).alias("digest"),
        payload.alias("payload"),
    )
    warc_date = (
        (captured or datetime.now(UTC)).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    with Scratch(pages.sparkSession) as scratch:
        digests = scratch.store(
            captures.where(length("payload") >= min_bytes).drop("payload")
        )
        originals = (
            digests.groupBy("digest")
            .agg(F.max("page").alias("original"), count("page").alias("pages"))
            .where("pages > 1")
            .drop("pages")
        )
        revisits = scratch.store(
            salted_join(digests, originals, ["digest"])
            .where(~col("page.id").eqNullSafe(col("original.id")))
            .distinct()
        )
        # Including page in the join key spreads duplicates of a payload across partitions.
        annotated = captures.join(
            broadcast_if_small(revisits), ["page", "digest"], "left"
        )
        write_warc(_records(annotated, warc_date), folder)


def read_archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Return the archived pages with the size and digest of their full payload.

    ``payload_bytes`` and ``payload_digest`` are computed from the payload for response records and
    read from the headers for revisit records. ``refers_to`` is the ``page_id`` of the response that
    a revisit references.
    """
    schema = (
        "warc_type string, warc_payload_digest string, page_id bigint, refers_to_page_id bigint, "
        "payload_length bigint, payload binary"
    )
    records = read_warc(
        spark, folder, schema, col("warc_type").isin("response", "revisit")
    )
    is_revisit = col("warc_type") == "revisit"
    payload_bytes = when(is_revisit, col("payload_length")).otherwise(length("payload"))
    header_digest = substring_index("warc_payload_digest", ":", -1)
    return records.withColumn("digest", sha1("payload")).select(
        "page_id",
        payload_bytes.alias("payload_bytes"),
        when(is_revisit, header_digest)
        .otherwise(_hex_to_base32("digest"))
        .alias("payload_digest"),
        col("warc_type").alias("record_type"),
        col("refers_to_page_id").alias("refers_to"),
    )


def _records(captures: DataFrame, warc_date: str) -> DataFrame:
    is_revisit = col("original").isNotNull()
    payload_bytes = length("payload")
    revisit_headers = {
        "warc_profile": lit(_REVISIT_PROFILE),
        "warc_refers_to": _record_id("original", warc_date),
        "warc_refers_to_target_uri": _target_uri("original"),
        "warc_refers_to_date": lit(warc_date),
        "refers_to_page_id": col("original.id"),
    }
    columns = {
        "warc_type": when(is_revisit, "revisit").otherwise("response"),
        "warc_record_id": _record_id("page", warc_date),
        "warc_date": lit(warc_date),
        "warc_target_uri": _target_uri("page"),
        "warc_payload_digest": concat(lit("sha1:"), _hex_to_base32("digest")),
        **{name: when(is_revisit, value) for name, value in revisit_headers.items()},
        "page_id": col("page.id"),
        "payload_length": payload_bytes,
        "content_type": lit("application/http; msgtype=response"),
        "http_head": concat(lit(_HTTP_HEAD), payload_bytes.cast("string")),
        "payload": when(~is_revisit, col("payload")),
    }
    return captures.select(*(column.alias(name) for name, column in columns.items()))


def _target_uri(page_col: str) -> Column:
    return coalesce(f"{page_col}.url", lit("about:blank"))


def _record_id(page_col: str, warc_date: str) -> Column:
    """Derive a record id from its content so a revisit can reference it without a lookup."""
    content = to_json(
        struct(col(page_col).alias("page"), "digest", lit(warc_date).alias("date"))
    )
    uuid_pattern = "^(.{8})(.{4}).(.{3}).(.{3})(.{12})$"
    return regexp_replace(md5(content), uuid_pattern, "<urn:uuid:$1-$2-3$3-8$4-$5>")


def _hex_to_base32(digest_col: str) -> Column:
    """Convert a 40-digit hex SHA-1 digest to RFC 4648 base32, ten hex digits at a time."""
    parts = (
        conv(substring(digest_col, start, 10), 16, 32) for start in range(1, 40, 10)
    )
    return translate(concat(*(lpad(part, 8, "0") for part in parts)), *_BASE32_DIGITS)
