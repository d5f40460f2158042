"""Revisits against captures made up for the test."""

from datetime import datetime, timedelta

from pyspark.sql import functions as F

from tabwright.llm.revisits import canonical_url, resolve_revisits

SCHEMA = "record_id long, url string, fetched_at timestamp, status int, headers map<string,string>, body string"
START = datetime(2024, 1, 1)


def capture(record, url, hours, status, etag=None, body=None, **more):
    headers = ({"ETag": etag} if etag else {}) | {k.replace("_", "-"): v for k, v in more.items()}
    return record, url, START + timedelta(hours=hours), status, headers, body


def test_revisits_take_the_latest_earlier_response(spark):
    a, b = "http://www.Example.com/a/?utm_source=x&b=2&a=1#top", "https://example.com/a?a=1&b=2"
    rows = [
        capture(1, a, 0, 200, '"1"', "one", Content_Length="3", Server="old"),
        capture(2, b, 5, 304, 'W/"1"', content_length="0", server="new"),
        capture(3, b, 400, 304, '"1"'),
        capture(4, a, 500, 200, '"2"', "two"),
        capture(5, b, 500, 304, '"1"'),
        capture(6, b, 900, 304, '"1"'),
        capture(7, b, 901, 304),
        capture(8, "http://example.com/other", 1, 304),
        capture(9, None, 1, 304),
        (10, b, None, 304, None, None),
    ]
    captures = spark.createDataFrame(rows + rows[:2], SCHEMA)
    found = {r.record_id: r for r in resolve_revisits(captures, stretch_hours=24).collect()}
    assert {k: (r.response_id, r.outcome, r.body) for k, r in found.items()} == {
        2: (1, "resolved", "one"),
        3: (1, "resolved", "one"),
        5: (1, "resolved", "one"),
        6: (None, "changed", None),
        7: (4, "resolved", "two"),
        8: (None, "no response", None),
        9: (None, "no response", None),
        10: (None, "no response", None),
    }
    assert found[2].headers == {"etag": 'W/"1"', "content-length": "3", "server": "new"}
    assert resolve_revisits(captures.limit(0)).count() == 0


def test_revisits_without_a_record_id_are_kept(spark):
    a = "http://example.com/a"
    rows = [
        capture(1, a, 0, 200, '"1"', "one"),
        capture(None, a, 5, 304, '"1"'),
        capture(None, a, 5, 304, '"1"'),
        capture(None, a, 6, 304, '"1"'),
        capture(None, a, 7, 304, '"2"'),
        capture(None, None, 8, 304),
        (None, None, None, 304, None, None),
    ]
    found = resolve_revisits(spark.createDataFrame(rows, SCHEMA)).collect()
    hours = {START + timedelta(hours=h): h for h in range(9)}
    assert {(hours.get(r.fetched_at), r.response_id, r.outcome, r.body) for r in found} == {
        (5, 1, "resolved", "one"),
        (6, 1, "resolved", "one"),
        (7, None, "changed", None),
        (8, None, "no response", None),
        (None, None, "no response", None),
    }
    assert len(found) == 5 and {r.record_id for r in found} == {None}


def test_canonical_urls(spark):
    urls = ["HTTPS://User:p@WWW.A.com:443/x/?b&utm_id=3&a=%20#f", "a.com", "http://a.com", "http://a.com/?", ""]
    rows = spark.createDataFrame([(u,) for u in urls], "url string").select(canonical_url(F.col("url"))).collect()
    assert [r[0] for r in rows] == ["a.com/x?a=%20&b", None, "a.com", "a.com", None]
