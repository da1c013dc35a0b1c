"""Web archives: exact round trips, revisits, and damaged files made up for the tests."""

from __future__ import annotations

import hashlib

import pytest

from wafscope.llm import warc

SCHEMA = "page_id bigint, url string, html string"


def test_round_trip(spark, scratch):
    text = "<p>é\r\n\r\n" + "long enough to be referred to " * 9
    rows = [(3, "http://a.example/ü x", text), (1, None, text), (2, "http://b.example", text), (4, "u", "short"),
            (5, "u", "short"), (6, "u", None), (7, "u", ""), *[(i, "u", f"<p>page {i}" * i) for i in range(8, 60)]]
    warc.write_archives(spark.createDataFrame(rows, SCHEMA).repartition(2), f"{scratch}/w")
    found = {int(r["record_id"][14:-1]): r for r in warc.read_archives(spark, f"{scratch}/w").collect()}
    assert len(found) == len(rows)
    for key, _, html in rows:
        data, r = (html or "").encode(), found[key]
        assert (r["payload_bytes"], r["payload_digest"]) == (len(data), hashlib.sha256(data).hexdigest())
        revisit = key in (2, 3)
        assert r["record_type"] == ("revisit" if revisit else "response")
        assert r["refers_to"] == ("<urn:x-record:1>" if revisit else None)
        assert r["payload"] == (None if revisit else data)


def test_no_pages(spark, scratch):
    warc.write_archives(spark.createDataFrame([], SCHEMA), f"{scratch}/w")
    assert warc.read_archives(spark, f"{scratch}/w").count() == 0


def test_faults_are_told():
    """Deliberately damaged records and archives."""
    record = warc._record(1, "u", 2, hashlib.sha256(b"ab").hexdigest(), None, b"ab", "2020-01-01T00:00:00Z")
    assert warc.parse_record(record)[-1] is None
    assert "content-length" in warc.parse_record(record[:-5] + b"\r\n\r\n")[-1]
    assert "digest" in warc.parse_record(record.replace(b"ab\r\n", b"ac\r\n"))[-1]
    assert "warc-date" in warc.parse_record(record.replace(b"WARC-Date", b"X-Date"))[-1]
    archive = b"".join(warc._frames(iter([record])))
    assert list(warc.archived_records(archive)) == [record]
    with pytest.raises(ValueError):
        list(warc.archived_records(archive[:-3]))
    with pytest.raises(ValueError):
        list(warc.archived_records(b"nonsense"))
