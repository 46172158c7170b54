"""Forecasts, the CSV export, entity history and how selections read the clean table."""

from __future__ import annotations

import csv
import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from crawlpulse import jobs
from crawlpulse.plans import drilldown, forecast
from crawlpulse.sources.snapshots import  clean_snapshots, load_snapshots, read_clean_snapshots, write_clean_snapshots
from tests.conftest import data_dir

NOW = dt.datetime(2024, 4, 24)


@pytest.fixture
def out():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def error(column):
    return F.avg(F.abs(F.log1p(F.col(column).cast("double")) - F.log1p(F.greatest("actual_like", F.lit(0)).cast("double"))))


def test_forecasts_know_only_the_past(spark):
    snaps = load_snapshots(spark, data_dir("sf0.01"))
    later = F.col("crawler_time") >= F.lit(NOW).cast("timestamp_ntz")
    changed = snaps.withColumns({"like": F.when(later, F.col("like") * 3 + 7).otherwise(F.col("like")), "comment": F.when(later, 0).otherwise(F.col("comment"))})
    found, other = (sorted((r["user"], r["link"], r["forecast_like"]) for r in forecast.forecast_post_likes(df, NOW).collect()) for df in (snaps, changed))
    assert len(found) > 30
    assert [f[:2] for f in found] == [f[:2] for f in other]
    assert [f[2] for f in found] == pytest.approx([f[2] for f in other])


def test_forecasts_are_nearer_than_the_last_count(spark):
    made = forecast.forecast_post_likes(load_snapshots(spark, data_dir("sf0.1")), NOW)
    of_forecast, of_last = made.agg(error("forecast_like"), error("last_like")).first()
    assert of_forecast <= 0.8 * of_last


def test_selections_read_only_recent_partitions(spark, out):
    folder = data_dir("sf0.001")
    write_clean_snapshots(load_snapshots(spark, folder), f"{out}/clean")
    clean = read_clean_snapshots(spark, f"{out}/clean")
    selections = spark.read.parquet(f"{folder}/post_selections.parquet").where("as_of >= DATE '2024-04-20'")
    first = selections.agg(F.min("as_of")).first()[0] - dt.timedelta(days=7)
    for found in (drilldown.selection_post_series(clean, selections), drilldown.selection_comment_rate(clean, selections, 1)):
        filters = [line.split("PartitionFilters: ")[1].split("]")[0] for line in plan_of(found).splitlines() if "Format: Parquet" in line and "/clean" in line]
        assert filters and all(f">= {first}" in f for f in filters)
    assert jobs.selection_post_series(spark, folder).count() > 0
    assert drilldown.selection_post_series(clean, selections.limit(0)).count() == 0
