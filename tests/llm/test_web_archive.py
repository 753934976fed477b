"""The archive's index, read from rebuilt records, against hashlib."""

from __future__ import annotations

import base64
import hashlib

import pytest
from pyspark.sql import functions as F

from stockflow.llm import web_archive
from stockflow.llm.runs import written


def _pages(spark):
    # Made up for the test: copies, empty and missing payloads, a long one, line breaks that look like a header's end.
    rows = [(5, "u", "x\r\n\r\ny"), (3, "v w", "x\r\n\r\ny"), (9, None, None), (8, "z", ""), (1, "a", "é" * 300_000),
            (None, "n", "x\r\n\r\ny"), (4, "b", "\r\n\r\n"), (3, "v w", "x\r\n\r\ny")]
    return spark.createDataFrame([(*r, "extra") for r in rows], "page_id long, url string, html string, payload string")


def test_index_tells_size_and_digest_of_every_payload(spark, scratch):
    web_archive.write_archive(_pages(spark), f"{scratch}/archive_index")
    got = web_archive.read_index(spark, f"{scratch}/archive_index").collect()
    first = {"x\r\n\r\ny": 3, "": 8, "é" * 300_000: 1, "\r\n\r\n": 4}
    want = []
    for page_id, html in ((r["page_id"], r["html"] or "") for r in _pages(spark).collect()):
        data, own = html.encode(), first[html] == page_id
        want.append((page_id, len(data), base64.b32encode(hashlib.sha1(data).digest()).decode(),
                     "response" if own else "revisit", None if own else first[html]))
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, want))


def test_empty_table(spark, scratch):
    web_archive.write_archive(_pages(spark).limit(0), f"{scratch}/archive_empty")
    assert web_archive.read_index(spark, f"{scratch}/archive_empty").collect() == []


def test_a_wrong_digest_is_an_error(spark, scratch):
    path = f"{scratch}/archive_damaged"
    web_archive.write_archive(_pages(spark), f"{path}_whole")
    headers = spark.read.parquet(f"{path}_whole/headers")
    headers.withColumn("header", F.regexp_replace("header", "sha1:...", "sha1:AAA")).write.parquet(f"{path}/headers")
    written(spark.read.parquet(f"{path}_whole/payloads"), "copy").write.parquet(f"{path}/payloads")
    with pytest.raises(Exception, match="wrong digest"):
        web_archive.read_index(spark, path).collect()
