"""Edge cases of parsing, eligibility, ties and labels on small rows the tests build.

All rows here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import decimal
from decimal import Decimal

from pyspark.sql import functions as F

from crawlpulse.config import ReportConfig
from crawlpulse.functions import parse_count, parse_local_time
from crawlpulse.operators import eligibility
from crawlpulse.plans import drilldown, summaries
from crawlpulse.sources.snapshots import RAW_COLUMNS, RAW_SCHEMA, clean_snapshots


def raw_rows(spark, rows):
    """Raw rows from dicts; missing fields are null."""
    return spark.createDataFrame([tuple(r.get(c) for c in RAW_COLUMNS) for r in rows], RAW_SCHEMA)


def post(user, crawl, created, link, like="1", comment="1", forward="1", **extra):
    row = {
        "user": user,
        "crawler_time": crawl,
        "post_time": created,
        "link": link,
        "like": like,
        "comment": comment,
        "forward": forward,
    }
    row.update(extra)
    return row


def sorted_rows(df, *cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_parse_count(spark):
    df = spark.createDataFrame(
        [("12.7",), ("1e3",), ("n/a",), ("3000000000",), ("-3.9",), ("",), (None,), ("?",), ("NaN",), ("1d",), (" 5 ",), ("99999999999999999999",)],
        "v string",
    )
    got = [r[0] for r in df.select(parse_count("v")).collect()]
    assert got == [12, 1000, None, 3000000000, -3, None, None, None, None, None, 5, None]


def test_parse_local_time(spark):
    df = spark.createDataFrame(
        [
            ("2024-03-01 00:03",),
            ("2024/03/01 00:00:09",),
            ("2024-3-1 1:2:3",),
            ("2024-03-01",),
            ("2024-02-30 00:00:00",),
            ("2024-03-01T00:00:00",),
            ("",),
            (None,),
        ],
        "v string",
    )
    got = [r[0] for r in df.select(parse_local_time("v")).collect()]
    assert got == [
        dt.datetime(2024, 3, 1, 0, 3),
        dt.datetime(2024, 3, 1, 0, 0, 9),
        dt.datetime(2024, 3, 1, 1, 2, 3),
        None,
        None,
        None,
        None,
        None,
    ]


def test_window_boundaries_and_utc_aging(spark):
    cfg = ReportConfig(as_of=dt.date(2020, 8, 1), first_report=dt.date(2020, 8, 1))
    rows = [
        post("AAA", "2020-08-01 12:00:00", "2020-07-01 12:00:00", "a"),
        post("AAA", "2020-08-01 12:00:00", "2020-07-02 12:00:00", "b"),
        post("AAA", "2020-08-01 12:00:00", "2020-07-31 12:00:00", "c"),
        post("AAA", "2020-08-01 12:00:00", "2020-08-01 12:00:00", "d"),
        post("AAA", "2020-08-01 12:00:00", "2020-08-01 07:59:59", "e"),
        post("AAA", "2020-08-01 12:00:00", "2020-08-01 08:00:00", "f"),
    ]
    snaps = clean_snapshots(raw_rows(spark, rows))
    utc = sorted_rows(eligibility.eligible_posts(snaps, cfg), "link")
    assert utc == [("b",), ("c",), ("e",)]
    local = sorted_rows(eligibility.eligible_posts(snaps, cfg.with_(post_age_zone=cfg.local_zone)), "link")
    assert local == [("b",), ("c",)]


def test_recent_comment_on_expired_post_still_counts(spark):
    cfg = ReportConfig(as_of=dt.date(2020, 8, 1), first_report=dt.date(2020, 8, 1))
    row = post(
        "AAA",
        "2020-08-01 12:00:00",
        "2020-05-01 12:00:00",
        "old",
        child_comment_level="1",
        child_comment_comment_id="7",
        child_comment_comment_time="2020-07-30 10:00",
        child_comment_like="1",
    )
    snaps = clean_snapshots(raw_rows(spark, [row]))
    got = sorted_rows(summaries.available_score(snaps, cfg), "user", "w", "c", "s")
    assert got == [("AAA", 0, 1, 2)]


def test_old_baseline_counts_daily_but_not_after_recent_cut(spark):
    cfg = ReportConfig(as_of=dt.date(2020, 8, 1))
    rows = [
        post("AAA", "2020-06-02 12:00:00", "2020-06-01 12:00:00", "p", like="10"),
        post("AAA", "2020-08-01 12:00:00", "2020-07-15 12:00:00", "p", like="15"),
    ]
    snaps = clean_snapshots(raw_rows(spark, rows))
    daily = sorted_rows(summaries.daily_post_increase(snaps, cfg), "date", "like")
    assert daily == [(dt.date(2020, 8, 1), 5)]
    assert summaries.hourly_post_increase(snaps, cfg).count() == 0


def test_link_with_two_creation_times_counts_once_in_growth(spark):
    cfg = ReportConfig(as_of=dt.date(2020, 8, 1))
    rows = [
        post("AAA", "2020-07-31 10:00:00", "2020-07-20 12:00:00", "p", like="10"),
        post("AAA", "2020-08-01 10:00:00", "2020-07-20 12:01:00", "p", like="15"),
    ]
    snaps = clean_snapshots(raw_rows(spark, rows))
    assert sorted_rows(summaries.daily_post_increase(snaps, cfg), "date", "like") == [(dt.date(2020, 8, 1), 5)]
    score = sorted_rows(summaries.available_score(snaps, cfg).where("date = '2020-08-01'"), "w")
    assert score == [(2,)]


def test_comment_ids_sort_as_text(spark):
    rows = [
        post(
            "AAA",
            "2020-08-01 10:00:00",
            "2020-07-30 12:00:00",
            "p",
            child_comment_level="1",
            child_comment_comment_id=cid,
            child_comment_comment_time="2020-07-30 13:00",
            child_comment_like="1",
            child_comment_reply="0",
        )
        for cid in ("9", "10")
    ]
    snaps = clean_snapshots(raw_rows(spark, rows))
    labels = sorted_rows(drilldown.comment_labels(snaps, ReportConfig(as_of=dt.date(2020, 8, 1))), "child_comment_comment_id", "comment")
    assert labels == [("10", "comment1"), ("9", "comment2")]


def test_more_accounts_widen_the_table(spark):
    cfg = ReportConfig(as_of=dt.date(2020, 8, 1), first_report=dt.date(2020, 8, 1))
    rows = [post(u, "2020-08-01 10:00:00", "2020-07-30 12:00:00", f"l{u}") for u in ("AAA", "BBB", "CCC")]
    snaps = clean_snapshots(raw_rows(spark, rows))
    assert len(summaries.available_score_wide(snaps, cfg, ["AAA"]).columns) == 4
    assert len(summaries.available_score_wide(snaps, cfg, ["AAA", "BBB", "CCC"]).columns) == 10


def test_growth_sums_to_last_minus_first(spark):
    from crawlpulse.plans import growth

    rows = [
        post("AAA", f"2020-08-01 1{h}:00:00", "2020-07-30 12:00:00", "p", like=str(v))
        for h, v in enumerate([5, 9, 7, 20, 18])
    ]
    snaps = clean_snapshots(raw_rows(spark, rows))
    deltas = growth.post_counter_deltas(snaps).agg(F.sum("like")).first()[0]
    summary = growth.post_growth_summary(snaps).first()
    assert deltas == summary["like_growth"] == 13
    drops = sorted_rows(growth.negative_growth_events(snaps), "metric", "delta")
    assert drops == [("like", -2), ("like", -2)]


def test_numbers_with_an_exponent_are_cut_off_exactly(spark):
    numbers = ["12.9999999999999999999e0", "-0.99999999999999999999999e1", "123456789012345678901e-3", "9223372036854775807e0", "9223372036854775808e0"]
    numbers += [".5e1", "5.e-1", "0.000012345e6", "-0.00e500", "1e19", "9.2e18", "1e99999999999", "1e-99999999999", "0e99999999999", "+7.25E+1", "00012e2"]
    with decimal.localcontext(prec=600, Emax=decimal.MAX_EMAX, Emin=decimal.MIN_EMIN):
        exact = [int(Decimal(n)) if abs(Decimal(n).adjusted()) < 600 or not Decimal(n) else (0 if "-9" in n else 2**99) for n in numbers]
    df = spark.createDataFrame([(i, n) for i, n in enumerate(numbers)], "i int, v string")
    got = [r[0] for r in df.orderBy("i").select(parse_count("v")).collect()]
    assert got == [n if -(2**63) <= n < 2**63 else None for n in exact]
