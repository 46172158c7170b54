"""Rows worked by hand: numbers, CSV headers, selected comments, weekly change, reply ratios, late files and outputs."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from crawlpulse import jobs
from crawlpulse.config import ReportConfig
from crawlpulse.functions.parsing import parse_count
from crawlpulse.plans import drilldown, rankings, summaries
from crawlpulse.sources.snapshots import RAW_COLUMNS, clean_snapshots
from tests.conftest import data_dir


def snapshots(spark, rows):
    """Clean snapshots of made-up rows, given as dictionaries of the fields that aren't blank."""
    raw = spark.createDataFrame([tuple(r.get(c) for c in RAW_COLUMNS) for r in rows], ", ".join(f"`{c}` string" for c in RAW_COLUMNS))
    return clean_snapshots(raw)


def post(at, like, created="2024-04-01 08:00:00", **more):
    return {"user": "AB", "link": "u", "post_time": created, "crawler_time": at, "like": str(like), "comment": "0", "forward": "0", **more}


@pytest.mark.parametrize(
    "text,value",
    [("12.9999999999999999999", 12), ("-.5", 0), ("-7.99", -7), ("+3.", 3), ("1.25e2", 125), (".", None), ("99999999999999999999.5", None), (" 4.7 ", 4)],
)
def test_fractions_are_cut_off(spark, text, value):
    assert spark.createDataFrame([(text,)], "n string").select(parse_count("n")).first()[0] == value


def test_first_report_dates_compare_whole_weeks(spark):
    rows = [post(f"2024-04-{day:02d} 12:00:00", like) for day, like in ((2, 0), (3, 10), (9, 10), (10, 40))]
    cfg = ReportConfig(as_of=dt.date(2024, 4, 11), first_report=dt.date(2024, 4, 10))
    found = {r["date"].day: (r["this_week"], r["last_week"], r["change"]) for r in summaries.week_over_week(snapshots(spark, rows), cfg).collect()}
    assert found == {10: (30, 10, 20), 11: (30, 10, 20)}


def test_no_reply_ratio_when_likes_were_lost(spark):
    comment = {"child_comment_level": "1", "child_comment_comment_id": "9", "child_comment_comment_time": "2024-04-02 08:00"}
    rows = [post(f"2024-04-03 {h}:00:00", 1, child_comment_like=str(like), child_comment_reply=str(r), **comment) for h, like, r in (("10", 5, 0), ("11", 3, 4))]
    row = rankings.comment_reply_ratio(snapshots(spark, rows), ReportConfig(as_of=dt.date(2024, 4, 4))).first()
    assert (row["like_gain"], row["reply_gain"], row["replies_per_like"]) == (-2, 4, None)


def test_comments_of_selected_posts(spark):
    def seen(level, number, hour, like, reply=None):
        fields = {"child_comment_level": str(level), "child_comment_comment_id": number, "child_comment_like": str(like), "child_comment_reply": reply}
        return post(f"2024-04-03 {hour}:00:00", 1, **fields)

    snaps = snapshots(spark, [seen(1, "9", "10", 1, "0"), seen(1, "10", "10", 2, "3"), seen(2, "7", "10", 0), seen(2, "7", "11", 30), seen(2, "6", "11", 4)])
    picked = spark.createDataFrame([(1, "AB", "2024-04-01 08:00:00", dt.date(2024, 4, 5)), (2, "AB", "2024-04-01 08:00:00", dt.date(2024, 4, 20))], "selection_id long, user string, post_time string, as_of date")
    plain = lambda df, value: sorted((r["selection_id"], r["crawler_time"].hour, r["comment"], r["action"], r[value]) for r in df.collect())
    assert plain(drilldown.selection_comment_series(snaps, picked, 1), "value") == [
        (1, 10, "comment1", "like", 2),
        (1, 10, "comment1", "reply", 3),
        (1, 10, "comment2", "like", 1),
        (1, 10, "comment2", "reply", 0),
    ]
    assert plain(drilldown.selection_comment_series(snaps, picked, 2), "value") == [(1, 10, "comment2", "like", 0), (1, 11, "comment1", "like", 4), (1, 11, "comment2", "like", 30)]
    assert plain(drilldown.selection_comment_rate(snaps, picked, 2), "increase") == [(1, 11, "comment1", "like", 0.5)]


def test_results_of_two_folders_stay_apart(spark):
    first = jobs.clean_snapshots(spark, data_dir("sf0.001"))
    before = first.count()
    jobs.clean_snapshots(spark, data_dir("odd"))
    assert first.count() == before
