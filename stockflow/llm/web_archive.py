"""Content-addressed web archive: payload bytes once, exact record headers apart.

Records are WARC 1.1. ``headers`` holds each record's header block and the HTTP
header as written, ``payloads`` each distinct payload under its SHA-256. Joining the
two gives the original record bytes. Every payload read is hashed again and must
match its address.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow.llm.runs import written

PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HEADERS = "page_id long, content_id string, header string"
PAYLOADS = "content_id string, payload binary"


def base32_sha1(data: Column) -> Column:
    """SHA-1 in base 32 (RFC 4648): five hexadecimal digits make four characters."""
    digest = F.sha1(data)
    groups = [F.lpad(F.conv(F.substring(digest, k, 5), 16, 32), 4, "0") for k in range(1, 41, 5)]
    return F.translate(F.concat(*groups), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _page_key(page_id: Column) -> Column:
    return F.coalesce(page_id.cast("string"), F.lit("none"))


def _record_id(page_id: Column) -> Column:
    """A name-based record id, the same in every run."""
    h = F.sha2(F.concat(F.lit("page:"), _page_key(page_id)), 256)
    return F.concat(F.lit("<urn:uuid:"), F.concat_ws("-", h.substr(1, 8), h.substr(9, 4), h.substr(13, 4),
                                                     h.substr(17, 4), h.substr(21, 12)), F.lit(">"))


def write_archive(pages: DataFrame, path: str, captured: str = "1970-01-01T00:00:00Z") -> None:
    """Write a record for each of ``pages`` (page_id, url, html) below ``path``.

    Of pages with equal payloads the one with the smallest page_id is a response and
    the others are revisits of it. A null html is an empty payload, a null url an
    empty one; a null page_id sorts last. Rows that repeat the response's page_id
    with the same payload are responses too and share its stored payload.
    """
    facts = pages.select(
        F.col("page_id").cast("long"), F.regexp_replace(F.coalesce("url", F.lit("")), r"\s", "%20").alias("url"),
        F.encode(F.coalesce("html", F.lit("")), "UTF-8").alias("payload"),
    ).withColumn("content_id", F.sha2("payload", 256))
    index = facts.select("page_id", "url", "content_id", base32_sha1(F.col("payload")).alias("sha1"),
                         F.octet_length("payload").alias("size"))
    first = index.groupBy("content_id").agg(F.min("page_id").alias("first_id"))
    refers = F.col("page_id").isNotNull() & (F.col("page_id") != F.col("first_id")) | (
        F.col("page_id").isNull() & F.col("first_id").isNotNull())
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                    F.col("size"), F.lit("\r\n\r\n"))
    block = F.length(http) + F.when(refers, 0).otherwise(F.col("size"))
    header = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: "), F.when(refers, "revisit").otherwise("response"),
        F.lit("\r\nWARC-Record-ID: "), _record_id(F.col("page_id")),
        F.lit(f"\r\nWARC-Date: {captured}\r\nWARC-Target-URI: "), F.col("url"),
        F.lit("\r\nWARC-Payload-Digest: sha1:"), F.col("sha1"),
        F.when(refers, F.concat(F.lit(f"\r\nWARC-Profile: {PROFILE}\r\nWARC-Refers-To: "),
                                _record_id(F.col("first_id")), F.lit("\r\nX-Refers-To-Page: "), F.col("first_id")))
        .otherwise(""),
        F.lit("\r\nContent-Type: application/http; msgtype=response\r\nContent-Length: "), block, F.lit("\r\n\r\n"), http)
    index.join(first, "content_id").select("page_id", "content_id", header.alias("header")).write.option("compression", "zstd").parquet(f"{path}/headers")
    # A key without nulls serves both the join and the removal of repeats, so payloads are shuffled once.
    key = ["content_id", "page"]
    keepers = first.select("content_id", _page_key(F.col("first_id")).alias("page"))
    (facts.select("content_id", _page_key(F.col("page_id")).alias("page"), "payload").join(keepers, key, "left_semi")
     .dropDuplicates(key).select("content_id", "payload").write.option("compression", "zstd").parquet(f"{path}/payloads"))


def _checked(payloads: DataFrame) -> DataFrame:
    return payloads.withColumn("payload", F.when(F.sha2("payload", 256) == F.col("content_id"), F.col("payload"))
                               .otherwise(F.raise_error(F.concat(F.lit("damaged payload "), "content_id")).cast("binary")))


def _stored(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    return (spark.read.schema(HEADERS).parquet(f"{path}/headers"),
            _checked(spark.read.schema(PAYLOADS).parquet(f"{path}/payloads")))


def field(name: str) -> Column:
    """A WARC header field, null if the record has none."""
    value = F.regexp_extract("header", rf"\r\n{name}: ([^\r\n]*)", 1)
    return F.when(value != "", value)


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """The original records: page_id, the exact bytes, closing line breaks included, and
    with them the header and the payload's address."""
    headers, payloads = _stored(spark, path)
    response = field("WARC-Type") == "response"
    # Only responses meet their payload; a common payload is not copied to its revisits.
    whole = headers.where(response).join(payloads, "content_id").select("page_id", "content_id", "header", "payload").unionByName(
        headers.where(~response).withColumn("payload", F.lit(b"")))
    return whole.select("page_id", F.concat(F.encode("header", "UTF-8"), "payload", F.lit(b"\r\n\r\n")).alias("record"),
                        "header", "content_id")


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """What each rebuilt record says, with size and digest measured on its payload, for a
    revisit on that of its response. A record whose header names another digest is an error."""
    start = F.octet_length("header")
    payload = F.substring(F.col("record"), start + 1, F.octet_length("record") - start - 4)
    response = field("WARC-Type") == "response"
    records = written(read_records(spark, path).select(
        "page_id", "content_id", field("WARC-Type").alias("record_type"), field("X-Refers-To-Page").cast("long").alias("refers_to"),
        field("WARC-Payload-Digest").alias("said"), F.when(response, F.octet_length(payload).cast("long")).alias("payload_bytes"),
        F.when(response, base32_sha1(payload)).alias("payload_digest")), "web_archive_index")
    measured = records.where("record_type = 'response'").select("content_id", "payload_bytes", "payload_digest").distinct()
    digest = F.when(F.col("said") == F.concat(F.lit("sha1:"), "payload_digest"), F.col("payload_digest")).otherwise(
        F.raise_error(F.concat(F.lit("wrong digest in a record of payload "), "content_id")))
    return records.drop("payload_bytes", "payload_digest").join(measured, "content_id").select(
        "page_id", "payload_bytes", digest.alias("payload_digest"), "record_type", "refers_to")
