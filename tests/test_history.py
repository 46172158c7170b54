"""Reports over the history: revisions by late lines, post ages, account coverage, the merged table and post pages."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from crawlpulse import jobs
from crawlpulse.config import ReportConfig
from crawlpulse.plans import growth, revisions
from crawlpulse.sources.snapshots import table_path
from tests.conftest import data_dir
from tests.test_worked_examples import post, snapshots

OTHER_PAGES = {
    "overview": jobs.selection_overview,
    "post_series": jobs.selection_post_series,
    "post_rate": jobs.selection_post_rate,
    "comment_l1_series": jobs.selection_comment_l1_series,
    "comment_l1_rate": jobs.selection_comment_l1_rate,
    "comment_l2_series": jobs.selection_comment_l2_series,
    "comment_l2_rate": jobs.selection_comment_l2_rate,
}


def test_a_late_crawl_revises_two_days(spark):
    """The crawl of the 3rd lands on the 5th: too late for the first report of the 3rd, in time for that of the 4th."""
    crawls = [("2024-04-02", 10, "2024-04-02"), ("2024-04-03", 15, "2024-04-05"), ("2024-04-04", 40, "2024-04-04")]
    rows = None
    for day, like, landed in crawls:
        row = snapshots(spark, [post(f"{day} 12:00:00", like)]).withColumn("landed_at", F.lit(f"{landed} 20:00:00").cast("timestamp_ntz"))
        rows = row if rows is None else rows.unionByName(row)
    found = revisions.daily_engagement_revisions(rows, ReportConfig(as_of=dt.date(2024, 4, 5))).orderBy("date").collect()
    assert [tuple(r) for r in found] == [(dt.date(2024, 4, 3), "AB", None, 5, 5), (dt.date(2024, 4, 4), "AB", 25, 25, 0)]


def test_gains_by_post_age(spark):
    rows = [post("2024-04-01 12:00:00", 30), post("2024-04-03 12:00:00", 36), post("2024-04-04 12:00:00", 40)]
    rows += [post("2024-04-04 12:00:00", 0, created="2024-04-02 08:00:00", link="v"), post("2024-04-05 12:00:00", 20, created="2024-04-02 08:00:00", link="v")]
    found = growth.engagement_by_post_age(snapshots(spark, rows + rows[:2])).orderBy("age_days").collect()
    assert [tuple(r) for r in found] == [("AB", 0, 1, 30, 0, 0, 0.5), ("AB", 2, 1, 6, 0, 0, 0.6), ("AB", 3, 2, 24, 0, 0, 1.0)]


def test_post_pages_hold_what_the_charts_show(spark, tmp_path):
    folder = data_dir("sf0.001")
    pages = [tuple(r) for r in jobs.publish_post_pages(spark, folder, out_dir=str(tmp_path)).collect()]
    selections = spark.read.parquet(table_path(folder, "post_selections")).count()
    assert len(pages) == len({p[:2] for p in pages}) == 7 * selections
    for name, job in OTHER_PAGES.items():
        chart = job(spark, folder)
        shown = {r[0]: r[1] for r in chart.groupBy("selection_id").count().collect()}
        assert {p[0]: p[2] for p in pages if p[1] == name and p[2]} == shown
        assert spark.read.parquet(str(tmp_path / "post_pages" / name)).exceptAll(chart).isEmpty()
    assert sorted(pages) == sorted(tuple(r) for r in jobs.publish_post_pages(spark, folder, out_dir=str(tmp_path)).collect())
