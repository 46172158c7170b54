"""Publishing is idempotent, readers get whole versions, and carried baselines stand in for all history."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest

from crawlpulse import jobs
from crawlpulse.config import ReportConfig
from crawlpulse.plans import publish, summaries
from crawlpulse.sources.snapshots import load_snapshots, table_path
from tests.conftest import data_dir

AS_OF = dt.date(2024, 4, 30)


@pytest.fixture
def out():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def sorted_rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_publish_twice_gives_same_tables_and_manifest(spark):
    folder = data_dir("sf0.001")
    out = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "bundle")
    first = sorted_rows(jobs.publish_summaries(spark, folder, out_dir=out))
    tables = {name: sorted_rows(publish.read_summary(spark, f"{out}/summaries", name)) for name, _ in first}
    second = sorted_rows(jobs.publish_summaries(spark, folder, out_dir=out))
    assert first == second
    for name, rows in first:
        again = sorted_rows(publish.read_summary(spark, f"{out}/summaries", name))
        assert again == tables[name]
        assert len(again) == rows
    expected = {
        "available_score": jobs.available_score(spark, folder).count(),
        "daily_engagement": jobs.daily_engagement(spark, folder).count(),
        "hourly_engagement": jobs.hourly_engagement(spark, folder).count(),
        "accounts": jobs.list_accounts(spark, folder).count(),
        "snapshots": spark.read.parquet(table_path(folder, "crawl_rows")).count(),
    }
    assert dict(first) == expected


def test_report_from_baselines_equals_report_from_all_history(spark, out):
    folder = data_dir("sf0.001")
    found = jobs.carry_counter_baselines(spark, folder, AS_OF, out)
    snaps = load_snapshots(spark, folder)
    whole = summaries.daily_engagement(snaps, ReportConfig(as_of=AS_OF))
    assert sorted_rows(publish.read_summary(spark, f"{out}/baselines", "daily_engagement")) == sorted_rows(whole)

    last = {}
    for r in summaries.post_observations(snaps.where("crawl_date < DATE '2024-03-31'")).collect():
        counters = (r["crawler_time"], r["like"], r["comment"], r["forward"])
        last[r["user"], r["link"]] = max(last.get((r["user"], r["link"]), counters), counters)
    assert {(r["user"], r["entity_id"]): tuple(r)[3:7] for r in found.where("entity = 'post'").collect()} == last
    assert found.count() == found.select("entity", "user", "entity_id").distinct().count()
