"""Hand-checked results on a fifteen-row snapshot table.

The rows are made up for the test. Account xAAA1 cleans to AAA and BBB_fan to
BBB. Post p1 has two crawls in one hour, a missed day and falling likes; p2 is
an early-morning post with one junk counter; p3 is last open on 07-23.
Comment 102 has a missing reply count and 101 is seen only once.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from crawlpulse.config import ReportConfig
from crawlpulse.plans import drilldown, summaries
from crawlpulse.sources.snapshots import RAW_SCHEMA, clean_snapshots

FIXTURE_ROWS = [
    ("xAAA1", "2020-07-22 12:00:00", "2020-06-23 12:00:00", "p3", "500", "50", "20", None, None, None, None, None),
    ("xAAA1", "2020-07-22 20:00:00", "2020-07-22 13:00:00", "p1", "100", "10", "5", "1", "102", "2020-07-22 14:00", "10", "1"),
    ("xAAA1", "2020-07-23 10:10:00", "2020-07-22 13:00:00", "p1", "150", "12", "6", "1", "102", "2020-07-22 14:00", "15", "2"),
    ("xAAA1", "2020-07-23 10:10:00", "2020-07-22 13:00:00", "p1", "150", "12", "6", "2", "103", "2020-07-23 09:00", "3", None),
    ("xAAA1", "2020-07-23 10:50:00", "2020-07-22 13:00:00", "p1", "155", "14", "6", "1", "102", "2020-07-22 14:00", "16", None),
    ("xAAA1", "2020-07-23 10:50:00", "2020-07-22 13:00:00", "p1", "155", "14", "6", "2", "103", "2020-07-23 09:00", "5", None),
    ("xAAA1", "2020-07-23 12:00:00", "2020-06-23 12:00:00", "p3", "504", "50", "20", None, None, None, None, None),
    ("BBB_fan", "2020-07-24 07:00:00", "2020-07-24 06:00:00", "p2", "10", "1", "0", None, None, None, None, None),
    ("BBB_fan", "2020-07-24 08:00:00", "2020-07-24 06:00:00", "p2", "40", "4", "1", None, None, None, None, None),
    ("xAAA1", "2020-07-24 12:00:00", "2020-06-23 12:00:00", "p3", "510", "51", "20", None, None, None, None, None),
    ("BBB_fan", "2020-07-25 08:00:00", "2020-07-24 06:00:00", "p2", "n/a", "5", "1", None, None, None, None, None),
    ("BBB_fan", "2020-07-25 09:00:00", "2020-07-24 06:00:00", "p2", "70", "6", "2", None, None, None, None, None),
    ("xAAA1", "2020-07-25 09:00:00", "2020-07-22 13:00:00", "p1", "125", "14", "7", "1", "101", "2020-07-25 08:00", "2", "0"),
    ("xAAA1", "2020-07-25 09:00:00", "2020-07-22 13:00:00", "p1", "125", "14", "7", "1", "102", "2020-07-22 14:00", "31", "3"),
    ("xAAA1", "2020-07-25 09:00:00", "2020-07-22 13:00:00", "p1", "125", "14", "7", "2", "103", "2020-07-23 09:00", "9", None),
]

CFG = ReportConfig(as_of=dt.date(2020, 7, 25), first_report=dt.date(2020, 7, 22))
P1 = dt.datetime(2020, 7, 22, 13, 0)


def d(day: int) -> dt.date:
    return dt.date(2020, 7, day)


def t(day: int, hour: int, minute: int = 0) -> dt.datetime:
    return dt.datetime(2020, 7, day, hour, minute)


@pytest.fixture(scope="module")
def snaps(spark):
    return clean_snapshots(spark.createDataFrame(FIXTURE_ROWS, RAW_SCHEMA))


def rows(df, *cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_available_score(snaps):
    got = rows(summaries.available_score(snaps, CFG), "date", "user", "w", "c", "s")
    assert got == [
        (d(22), "AAA", 1, 0, 3),
        (d(23), "AAA", 2, 1, 8),
        (d(24), "AAA", 1, 2, 7),
        (d(24), "BBB", 1, 0, 3),
        (d(25), "AAA", 1, 2, 7),
        (d(25), "BBB", 1, 0, 3),
    ]


def test_available_score_wide(snaps):
    wide = summaries.available_score_wide(snaps, CFG, ["AAA", "BBB"])
    assert wide.columns == ["date", "w_AAA", "w_BBB", "c_AAA", "c_BBB", "s_AAA", "s_BBB"]
    assert rows(wide, *wide.columns) == [
        ("2020-07-22", 1, None, 0, None, 3, None),
        ("2020-07-23", 2, None, 1, None, 8, None),
        ("2020-07-24", 1, 1, 2, 0, 7, 3),
        ("2020-07-25", 1, 1, 2, 0, 7, 3),
    ]


def test_daily_increases(snaps):
    posts = rows(summaries.daily_post_increase(snaps, CFG), "date", "link", "like", "comment", "forward")
    assert posts == [
        (d(23), "p1", 55, 4, 1),
        (d(23), "p3", 4, 0, 0),
        (d(24), "p2", 40, 4, 1),
        (d(25), "p1", -30, 0, 1),
        (d(25), "p2", 30, 2, 1),
    ]
    comments = rows(
        summaries.daily_comment_increase(snaps, CFG),
        "date",
        "child_comment_comment_id",
        "child_comment_like",
        "child_comment_reply",
    )
    assert comments == [(d(23), "102", 6, -1), (d(25), "102", 15, 3), (d(25), "103", 4, 0)]


def test_daily_engagement(snaps):
    got = rows(summaries.daily_engagement(snaps, CFG), "date", "user", "score")
    assert got == [(d(23), "AAA", 69), (d(24), "BBB", 45), (d(25), "AAA", -7), (d(25), "BBB", 33)]
    wide = summaries.daily_engagement_wide(snaps, CFG, ["AAA", "BBB"])
    assert rows(wide, "date", "AAA", "BBB") == [
        (d(23), 69, None),
        (d(24), None, 45),
        (d(25), -7, 33),
    ]


def test_hourly_increases(snaps):
    posts = rows(summaries.hourly_post_increase(snaps, CFG), "hour", "link", "like", "comment", "forward")
    assert posts == [
        (t(23, 10), "p1", 55, 4, 1),
        (t(23, 12), "p3", 4, 0, 0),
        (t(24, 8), "p2", 30, 3, 1),
        (t(25, 9), "p1", -30, 0, 1),
        (t(25, 9), "p2", 30, 2, 1),
    ]
    comments = rows(
        summaries.hourly_comment_increase(snaps, CFG),
        "hour",
        "child_comment_comment_id",
        "child_comment_like",
        "child_comment_reply",
    )
    assert comments == [(t(23, 10), "102", 6, -1), (t(25, 9), "102", 15, 3), (t(25, 9), "103", 4, 0)]


def test_hourly_engagement(snaps):
    got = rows(summaries.hourly_engagement(snaps, CFG), "hour", "user", "score")
    assert got == [
        (t(23, 10), "AAA", 65),
        (t(23, 12), "AAA", 4),
        (t(24, 8), "BBB", 34),
        (t(25, 9), "AAA", -7),
        (t(25, 9), "BBB", 33),
    ]


def _one_post(df):
    # A Python datetime literal would be zoned; compare with a wall-clock literal.
    p1 = F.lit("2020-07-22 13:00:00").cast("timestamp_ntz")
    return df.where((df["user"] == "AAA") & (df["post_time"] == p1))


def test_post_series_and_rate(snaps):
    series = rows(_one_post(drilldown.post_series(snaps, CFG)), "crawler_time", "like", "comment", "forward")
    assert series == [
        (t(22, 20), 100, 10, 5),
        (t(23, 10, 10), 150, 12, 6),
        (t(23, 10, 50), 155, 14, 6),
        (t(25, 9), 125, 14, 7),
    ]
    rate = rows(_one_post(drilldown.post_rate(snaps, CFG)), "crawler_time", "like", "comment", "forward")
    # 5 likes in 40 minutes is 0.125: a tie, rounded to even.
    assert rate == [
        (t(23, 10, 10), 0.06, 0.0, 0.0),
        (t(23, 10, 50), 0.12, 0.05, 0.0),
        (t(25, 9), -0.01, 0.0, 0.0),
    ]


def test_comment_series_and_rates(snaps):
    l1 = rows(_one_post(drilldown.comment_series(snaps, CFG, 1)), "crawler_time", "comment", "action", "value")
    assert l1 == [
        (t(22, 20), "comment2", "like", 10),
        (t(22, 20), "comment2", "reply", 1),
        (t(23, 10, 10), "comment2", "like", 15),
        (t(23, 10, 10), "comment2", "reply", 2),
        (t(25, 9), "comment1", "like", 2),
        (t(25, 9), "comment1", "reply", 0),
        (t(25, 9), "comment2", "like", 31),
        (t(25, 9), "comment2", "reply", 3),
    ]
    l1r = rows(_one_post(drilldown.comment_rate(snaps, CFG, 1)), "crawler_time", "comment", "action", "increase")
    assert l1r == [
        (t(23, 10, 10), "comment1", "like", 0.01),
        (t(23, 10, 10), "comment1", "reply", 0.0),
        (t(25, 9), "comment1", "like", 0.01),
        (t(25, 9), "comment1", "reply", 0.0),
    ]
    l2 = rows(_one_post(drilldown.comment_series(snaps, CFG, 2)), "crawler_time", "comment", "action", "value")
    assert l2 == [
        (t(23, 10, 10), "comment1", "like", 3),
        (t(23, 10, 50), "comment1", "like", 5),
        (t(25, 9), "comment1", "like", 9),
    ]
    l2r = rows(_one_post(drilldown.comment_rate(snaps, CFG, 2)), "crawler_time", "comment", "action", "increase")
    assert l2r == [(t(23, 10, 50), "comment1", "like", 0.05), (t(25, 9), "comment1", "like", 0.0)]


def test_shuffled_and_doubled_input_gives_same_results(spark, snaps):
    doubled = clean_snapshots(spark.createDataFrame(list(reversed(FIXTURE_ROWS)) * 2, RAW_SCHEMA))
    for query in (summaries.available_score, summaries.daily_engagement, summaries.hourly_engagement):
        a = query(snaps, CFG)
        b = query(doubled, CFG)
        assert rows(a, *a.columns) == rows(b, *b.columns)
    a = drilldown.comment_rate(snaps, CFG, 1)
    b = drilldown.comment_rate(doubled, CFG, 1)
    assert rows(a, *a.columns) == rows(b, *b.columns)


def test_one_post_filter_and_display_order(snaps):
    series = drilldown.post_series(snaps, CFG)
    chosen = drilldown.sort_series(drilldown.one_post(series, "AAA", "2020-07-22 13:00"), "crawler_time")
    assert [r["like"] for r in chosen.collect()] == [100, 150, 155, 125]
    assert drilldown.one_post(series, "AAA", "not a time").count() == 0


def test_date_spine(spark):
    from crawlpulse.operators.eligibility import date_spine

    assert [r[0] for r in date_spine(spark, d(22), d(25)).collect()] == [d(22), d(23), d(24), d(25)]
    assert date_spine(spark, d(25), d(22)).count() == 0
