"""The archive gives back every record, and names repeated payloads by their first page."""

from __future__ import annotations

import glob
import hashlib
from collections import Counter

import pytest

from genefold.llm import warc


@pytest.fixture(scope="module")
def pages(spark):
    """Made-up pages: null, empty, small and large copies, text in several scripts, and a repeated row."""
    big, other = "<p>é🙂</p>" * 200, "x" * 1000
    rows = [(1, "http://a/1", None, 0), (2, "http://a/2", "", 0), (3, "http://a/3", "small", 0), (4, None, "small", 0), (5, "http://a/\r\n5", big, 0),
            (9, "http://a/9", big, 0), (7, "http://a/7", big, 0), (8, "http://a/8", other, 0), (10, "http://b", "y" * 999, 0), (11, "http://b", "y" * 999, 0),
            (8, "http://a/8", other, 0), (6, "u", "line\r\n\r\nline\x00", 0)]
    return spark.createDataFrame(rows, "page_id long, url string, html string, digest int").repartition(3)


def test_round_trip(spark, pages, scratch):
    warc.write_archive(pages, f"{scratch}/archive")
    got = warc.read_archive(spark, f"{scratch}/archive").collect()
    body = {r["page_id"]: (r["html"] or "").encode() for r in pages.collect()}
    assert Counter(r["page_id"] for r in got) == Counter(r["page_id"] for r in pages.collect())
    for r in got:
        assert bytes(r["payload"]) == body[r["page_id"]]
        assert r["payload_bytes"] == len(body[r["page_id"]])
        assert r["payload_digest"] == hashlib.sha1(body[r["page_id"]]).hexdigest()
    assert {(r["page_id"], r["refers_to"]) for r in got if r["record_type"] == "revisit"} == {(5, 9), (7, 9)}
    assert {r["record_type"] for r in got} == {"revisit", "response"}
    stored = spark.read.parquet(f"{scratch}/archive/payloads")
    assert stored.count() == len(set(body.values()))


def test_exported_files_hold_whole_records(spark, pages, scratch):
    warc.write_archive(pages, f"{scratch}/archive")
    records = warc.read_archive(spark, f"{scratch}/archive")
    warc.export_warc(records, f"{scratch}/files")
    data = b"".join(open(p, "rb").read() for p in glob.glob(f"{scratch}/files/part-*"))
    seen = 0
    while data:
        head, _, rest = data.partition(b"\r\n\r\n")
        fields = dict(line.split(b": ", 1) for line in head.split(b"\r\n")[1:])
        length = int(fields[b"Content-Length"])
        assert head.startswith(b"WARC/1.1") and rest[length : length + 4] == b"\r\n\r\n"
        data, seen = rest[length + 4 :], seen + 1
    assert seen == pages.count()


def test_empty_table_and_damage(spark, pages, scratch):
    warc.write_archive(pages.limit(0), f"{scratch}/none")
    assert warc.read_archive(spark, f"{scratch}/none").count() == 0
    warc.write_archive(pages, f"{scratch}/archive")
    spark.read.parquet(f"{scratch}/archive/payloads").selectExpr("digest", "cast('other' AS binary) AS payload").write.parquet(f"{scratch}/bad/payloads")
    spark.read.parquet(f"{scratch}/archive/records").write.parquet(f"{scratch}/bad/records")
    with pytest.raises(Exception, match="damaged payload"):
        warc.read_archive(spark, f"{scratch}/bad").collect()
