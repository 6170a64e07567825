"""Page-count and feed extraction cases. The pages and feeds below are made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from driftcast.functions.text import feed_time, html_count, strip_marker
from driftcast.plans.registry import feed_entries, feed_verdicts


@pytest.mark.parametrize("html,value", [
    ("<strong>7</strong><p>Now <strong>99500</strong></p>", 99500),
    ("<p>x</p><div><STRONG class=n> 42 </STRONG></div>", 42),
    ("<pre><strong>1</strong></pre>", None),
    ("<p><strong>99,500</strong>", None),
    ("<!-- <p><strong>5</strong> --><p>a <strong>6</strong>", 6),
    ("<script>var s = '<p><strong>5</strong>';</script><P class=x>b<strong >8", 8),
    ("<param><p>z<strong>99999999999999999999</strong>", None),
    ("", None), (None, None), ("<p>no count here", None),
])
def test_html_count(spark, html, value):
    df = spark.createDataFrame([(html,)], "html string")
    assert df.select(html_count(F.col("html"))).first()[0] == value


FEED = """<rss><channel><title>ignored</title>
  <item><title>a &amp; b added to the index</title><pubDate>11 Feb 2017 09:05:00 GMT</pubDate></item>
  <item><title><![CDATA[z added to the index]]></title><pubDate>Wed, 1 Feb 2017 09:05:00 +0100</pubDate></item>
  <item><pubDate>2017-02-01T09:05:00-02:30</pubDate></item>
</channel></rss>"""


def test_feed_entries(spark):
    feeds = spark.createDataFrame([
        (1, 9, dt.datetime(2017, 2, 12), FEED),
        (2, 9, dt.datetime(2017, 2, 12), FEED[:120]),
        (3, 9, dt.datetime(2017, 2, 12), "<html><body>503 Service Unavailable</body></html>"),
        (4, 9, dt.datetime(2017, 2, 12), None),
        (5, 9, dt.datetime(2017, 2, 12), "<rss><channel></channel></rss>"),
    ], "feed_id bigint, series_id bigint, fetched_at timestamp_ntz, xml string")
    got = [(r.feed_id, r.position, r.name, r.published) for r in feed_entries(feeds).orderBy("feed_id", "position").collect()]
    assert got == [(1, 0, "a & b", dt.datetime(2017, 2, 11, 9, 5)), (1, 1, "z", dt.datetime(2017, 2, 1, 8, 5)),
                   (1, 2, None, dt.datetime(2017, 2, 1, 11, 35))]
    verdicts = {r.feed_id: (r.status, r.items, r.bad_dates) for r in feed_verdicts(feeds).collect()}
    assert verdicts == {1: ("ok", 3, 0), 2: ("not_rss", 0, 0), 3: ("not_rss", 0, 0), 4: ("null", 0, 0),
                        5: ("ok", 0, 0)}


@pytest.mark.parametrize("raw,expected", [
    ("Sun, 20 Nov 2016 08:23:03 GMT", dt.datetime(2016, 11, 20, 8, 23, 3)),
    ("18 Nov 2016 02:13:19 +0530", dt.datetime(2016, 11, 17, 20, 43, 19)),
    ("Fri, 18 Nov 2016 02:13:19 Z", dt.datetime(2016, 11, 18, 2, 13, 19)),
    ("2016-11-18T02:13:19Z", dt.datetime(2016, 11, 18, 2, 13, 19)),
    ("2016-11-18T02:13:19+01:00", dt.datetime(2016, 11, 18, 1, 13, 19)),
    ("30 Feb 2016 02:13:19 GMT", None), ("yesterday", None), (None, None), ("18 Nov 2016", None),
])
def test_feed_time(spark, raw, expected):
    df = spark.createDataFrame([(raw,)], "raw string")
    assert df.select(feed_time(F.col("raw"))).first()[0] == expected


def test_strip_marker_removes_every_occurrence(spark):
    df = spark.createDataFrame([("x added to the index added to the index",), ("Y ADDED TO THE INDEX",), (None,)],
                               "t string")
    assert [r[0] for r in df.select(strip_marker(F.col("t"))).collect()] == ["x", "Y ADDED TO THE INDEX", None]
