"""Work on busy posts and long histories is spread over tasks, and rows move no more often than needed."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from crawlpulse.config import ReportConfig
from crawlpulse.plans import drilldown, growth, publish
from crawlpulse.sources.snapshots import RAW_SCHEMA, clean_snapshots

#: An invented post with nine comments, crawled at noon on four days.
DAYS = (18, 20, 24, 26)
CRAWLS = [
    ("AAA", f"2024-04-{day} 12:00:00", "2024-04-18 09:00:00", "p", "1", "1", "1", "1", str(c), "2024-04-18 10:00", str(day * 1440), "0")
    for day in DAYS
    for c in range(1, 10)
    if day < 26 or c > 1
]


def test_comments_of_one_busy_post_reach_its_selections_in_several_tasks(spark):
    snaps = clean_snapshots(spark.createDataFrame(CRAWLS, RAW_SCHEMA))
    # From April 26 on, only the last crawl of comments 2 to 9 is recent; from the 19th on, three days are.
    picks = [(i, "AAA", "2024-04-18 09:00", dt.date(2024, 5, 3) if i % 2 else dt.date(2024, 4, 26)) for i in range(20)]
    selections = spark.createDataFrame(picks, "selection_id bigint, user string, post_time string, as_of date")

    series = drilldown.selection_comment_series(snaps, selections, 1)
    rows = series.withColumn("task", F.spark_partition_id()).collect()
    assert len({r["task"] for r in rows}) > 1
    assert len(rows) == 10 * 2 * 8 + 10 * 2 * 26
    assert {r["comment"] for r in rows if r["selection_id"] == 1} == {f"comment{k}" for k in range(1, 9)}
    assert {r["comment"] for r in rows if r["selection_id"] == 0} == {f"comment{k}" for k in range(1, 10)}

    # The first recent crawl of a comment has no growth, though there are crawls before it.
    rates = drilldown.selection_comment_rate(snaps, selections, 1).where("action = 'like'").collect()
    assert {r["selection_id"] % 2 for r in rates} == {0}
    assert len(rates) == 10 * (26 - 9)
    assert {r["increase"] for r in rates} == {1.0}


def test_merging_histories_moves_rows_once(spark):
    snaps = clean_snapshots(spark.createDataFrame(CRAWLS + CRAWLS[:5], RAW_SCHEMA))
    merged = publish.distinct_by_date(snaps)
    assert merged.count() == len(CRAWLS)
    plan = merged._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange ") == 1


def test_dated_reports_parse_the_raw_rows_once(spark, tmp_path):
    read = spark.sparkContext.accumulator(0)

    @F.udf("boolean")
    def counted(link):
        read.add(1)
        return True

    snaps = clean_snapshots(spark.createDataFrame(CRAWLS, RAW_SCHEMA)).where(counted("link"))
    reports = [ReportConfig(as_of=dt.date(2024, 4, day)) for day in (25, 26)]
    assert publish.publish_dated_reports(spark, snaps, reports, str(tmp_path / "out")).count() == 8
    assert read.value == len(CRAWLS)


def test_comments_for_selections_are_read_once(spark):
    snaps = clean_snapshots(spark.createDataFrame(CRAWLS, RAW_SCHEMA))
    selections = spark.createDataFrame([(1, "AAA", "2024-04-18 09:00", dt.date(2024, 4, 26))], "selection_id bigint, user string, post_time string, as_of date")
    for level, rows in ((1, 2 * 26), (2, 0)):
        series = drilldown.selection_comment_series(snaps, selections, level)
        assert len(series.collect()) == rows
    series = drilldown.selection_comment_series(snaps, selections, 1)
    series.collect()
    assert "ReusedExchange" in series._jdf.queryExecution().executedPlan().toString()


def test_crawls_are_sorted_after_rows_are_dealt_out(spark):
    snaps = clean_snapshots(spark.createDataFrame(CRAWLS, RAW_SCHEMA))
    found = {
        growth.post_crawl_observations(snaps): 4,
        growth.comment_crawl_observations(snaps): len(CRAWLS),
    }
    for kept, rows in found.items():
        assert kept.count() == rows
        plan = kept._jdf.queryExecution().sparkPlan().toString()
        # Every aggregate stands above the exchange, none where the rows are read.
        assert "Aggregate" not in plan[plan.index("Exchange hashpartitioning") :]


def test_rows_of_post_pages_are_counted_by_selection_alone(spark, tmp_path):
    snaps = clean_snapshots(spark.createDataFrame(CRAWLS, RAW_SCHEMA))
    selections = spark.createDataFrame([(1, "AAA", "2024-04-18 09:00", dt.date(2024, 4, 26))], "selection_id bigint, user string, post_time string, as_of date")
    pages = publish.publish_post_pages(spark, snaps, selections, str(tmp_path / "pages"))
    assert {r["output"]: r["rows"] for r in pages.collect()}["comment_l1_series"] == 2 * 26
    plan = pages._jdf.queryExecution().optimizedPlan().toString()
    assert sum("Aggregate [selection_id" in line and "output" not in line.split("]")[0] for line in plan.splitlines()) == 7
