"""Publish the dashboard's summary bundle as tables.

The clean snapshot table is written once, partitioned by crawl date, and the
summaries are computed from that written table: the lineage back to the raw
text is cut, and reports read only the partitions they filter on. Tables that
belong together become current together (see ``sources.versions``).
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crawlpulse.config import ReportConfig
from crawlpulse.plans import drilldown, lookups, state, summaries
from crawlpulse.plans.files import accept_files
from crawlpulse.sources import folders
from crawlpulse.sources.crawl_files import bind_lines, clean_crawl_rows, quarantined_lines
from crawlpulse.sources.snapshots import CLEAN_SCHEMA, read_clean_snapshots, write_clean_snapshots
from crawlpulse.sources.versions import Versions

SUMMARY_TABLES = ("available_score", "daily_engagement", "hourly_engagement", "accounts", "snapshots")

MANIFEST_SCHEMA = T.StructType(
    [T.StructField("output", T.StringType(), False), T.StructField("rows", T.LongType(), False)]
)


def summary_path(out_dir: str, table: str) -> str:
    return f"{out_dir.rstrip('/')}/{table}"


def manifest(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """(output, rows) for written tables; counts come from the tables as written."""
    rows = [(name, spark.read.parquet(path).count()) for name, path in paths.items()]
    return spark.createDataFrame(rows, MANIFEST_SCHEMA)


def publish_summaries(spark: SparkSession, snapshots: DataFrame, cfg: ReportConfig, out_dir: str) -> DataFrame:
    """Write the clean table and the summaries computed from it as a new version; return the manifest.

    Readers get the new tables (``read_summary``) once all five are written.
    """

    def write(folder: str) -> None:
        write_clean_snapshots(snapshots, summary_path(folder, "snapshots"))
        clean = read_clean_snapshots(spark, summary_path(folder, "snapshots"))
        parts = {
            "available_score": summaries.available_score(clean, cfg),
            "daily_engagement": summaries.daily_engagement(clean, cfg),
            "hourly_engagement": summaries.hourly_engagement(clean, cfg),
            "accounts": lookups.list_accounts(clean),
        }
        for name, df in parts.items():
            df.write.parquet(summary_path(folder, name))

    folder = Versions(out_dir).publish(spark, cfg.as_of.isoformat(), write, keep=2)
    return manifest(spark, {name: summary_path(folder, name) for name in SUMMARY_TABLES})


def read_summary(spark: SparkSession, out_dir: str, table: str, as_of: dt.date | None = None) -> DataFrame:
    """One published table of the current version, or of the last one for report date ``as_of``."""
    return Versions(out_dir).read(spark, table, as_of.isoformat() if as_of else "")


def write_state(spark: SparkSession, state: dict[str, DataFrame], folder: str) -> dict[str, DataFrame]:
    """Write state tables, partitioned by crawl date, and return them as read back."""
    for name, df in state.items():
        df.hint("rebalance", "crawl_date").write.partitionBy("crawl_date").parquet(summary_path(folder, name))
    # Dates are read as such even if a table has none.
    return {name: spark.read.schema(df.schema).parquet(summary_path(folder, name)) for name, df in state.items()}


def publish_dated_reports(spark: SparkSession, snapshots: DataFrame, reports: Sequence[ReportConfig], out_dir: str) -> DataFrame:
    """Publish the four summaries of each report date as a version of its own, in the given order.

    A report knows only what was crawled up to its date; rows without a crawl
    time are in every report. The raw rows are parsed once and set aside, then reduced
    to small tables by crawl date, from which each report reads its dates. Returns (as_of, output,
    rows, current); the last report is the current one.
    """
    source = folders.made(summary_path(out_dir, f"state-{uuid.uuid4().hex[:12]}"))
    snapshots.write.parquet(summary_path(source, "snapshots"))
    parsed = spark.read.schema(snapshots.schema).parquet(summary_path(source, "snapshots"))
    history = write_state(spark, state.summary_state(parsed), source)
    counts, versions = [], Versions(out_dir)
    for cfg in reports:
        known = F.col("crawl_date").isNull() | (F.col("crawl_date") <= F.lit(cfg.as_of))
        tables = state.summaries_of({name: df.where(known) for name, df in history.items()}, cfg)

        def write(folder: str) -> None:
            for name, df in tables.items():
                df.write.parquet(summary_path(folder, name))

        folder = versions.publish(spark, cfg.as_of.isoformat(), write)
        counts += [(cfg.as_of, name, spark.read.parquet(summary_path(folder, name)).count()) for name in tables]
    folders.remove(spark, source)
    found = spark.createDataFrame(counts, "as_of date, output string, rows bigint")
    return found.withColumn("current", F.col("as_of") == F.lit(reports[-1].as_of))


def carry_baselines(spark: SparkSession, snapshots: DataFrame, cfg: ReportConfig, out_dir: str) -> DataFrame:
    """Set aside what was last known before ``cfg``'s window, and report from there.

    Writes a new version with the clean snapshots, ``carried`` (what
    :func:`state.carried_state` keeps), ``baselines`` (the last counters before the
    window) and ``daily_engagement``, for which only the window's partitions are
    read beside the carried tables. Returns ``baselines``.
    """

    def write(folder: str) -> None:
        write_clean_snapshots(snapshots, summary_path(folder, "snapshots"))
        clean = read_clean_snapshots(spark, summary_path(folder, "snapshots"))
        older = state.carried_state(state.summary_state(clean.where(state.before_window(cfg))), cfg)
        for name, df in older.items():
            df.write.parquet(summary_path(folder, f"carried/{name}"))
        carried = {name: spark.read.parquet(summary_path(folder, f"carried/{name}")) for name in older}
        state.counter_baselines(carried).write.parquet(summary_path(folder, "baselines"))
        recent = state.summary_state(clean.where(~state.before_window(cfg)))
        tables = state.summaries_of(state.state_in_window(carried, recent, cfg), cfg)
        tables["daily_engagement"].write.parquet(summary_path(folder, "daily_engagement"))

    folder = Versions(out_dir).publish(spark, cfg.as_of.isoformat(), write, keep=2)
    return spark.read.parquet(summary_path(folder, "baselines"))


def publish_post_pages(spark: SparkSession, snapshots: DataFrame, selections: DataFrame, out_dir: str, recent_days: int = 7) -> DataFrame:
    """Write the single-post page of every selection: its overview and six charts, each as a table.

    The snapshots of the selected posts are set aside first, so that the raw
    rows are read once and not for each table. Returns (selection_id, output,
    rows): how many rows each selection has in each table, 0 for an empty chart.
    """
    source = summary_path(out_dir, "selected_snapshots")
    write_clean_snapshots(drilldown.selected_snapshots(snapshots, selections), source)
    snaps = read_clean_snapshots(spark, source)
    pages = {
        "overview": lookups.selection_overview(snaps, selections),
        "post_series": drilldown.selection_post_series(snaps, selections, recent_days),
        "post_rate": drilldown.selection_post_rate(snaps, selections, recent_days),
        "comment_l1_series": drilldown.selection_comment_series(snaps, selections, 1, recent_days),
        "comment_l1_rate": drilldown.selection_comment_rate(snaps, selections, 1, recent_days),
        "comment_l2_series": drilldown.selection_comment_series(snaps, selections, 2, recent_days),
        "comment_l2_rate": drilldown.selection_comment_rate(snaps, selections, 2, recent_days),
    }
    every = selections.select("selection_id", F.explode(F.array(*map(F.lit, pages))).alias("output"), F.lit(0).cast("bigint").alias("n"))
    for name, page in pages.items():
        page.write.mode("overwrite").parquet(summary_path(out_dir, name))
        # Counted by number alone, which is several times as fast as by number and name.
        counts = spark.read.parquet(summary_path(out_dir, name)).groupBy("selection_id").agg(F.count("*").alias("n"))
        every = every.unionByName(counts.select("selection_id", F.lit(name).alias("output"), "n"))
    return every.groupBy("selection_id", "output").agg(F.sum("n").alias("rows"))


def consolidate_snapshots(spark: SparkSession, snapshots: DataFrame, lines: DataFrame, out_dir: str) -> DataFrame:
    """Merge clean snapshots and the lines of landed crawl files into one clean table without repeated rows.

    Writes ``consolidated``, partitioned by crawl date, and ``malformed_lines``
    (file_name, line_no, line), and returns the first as read back. Rows are
    repeats when all clean columns are equal, null included.
    """
    bound = bind_lines(lines)
    quarantined_lines(bound).write.mode("overwrite").parquet(summary_path(out_dir, "malformed_lines"))
    landed = clean_crawl_rows(bound).select(*CLEAN_SCHEMA.fieldNames())
    merged = summary_path(out_dir, "consolidated")
    distinct_by_date(snapshots.unionByName(landed)).write.mode("overwrite").partitionBy("crawl_date").parquet(merged)
    return read_clean_snapshots(spark, merged)


def distinct_by_date(snapshots: DataFrame, parts: int = 16) -> DataFrame:
    """The distinct snapshots, those of a crawl date in at most ``parts`` tasks, ready to be written by date.

    Equal rows share a date and a part of it, so rows move once both to find repeats
    and to lie by date.
    """
    part = F.pmod(F.xxhash64(*snapshots.columns), F.lit(parts))
    return snapshots.withColumn("_part", part).repartition("crawl_date", "_part").distinct().drop("_part")


def load_accepted_files(spark: SparkSession, lines: DataFrame, out_dir: str) -> DataFrame:
    """Take in landed crawl files, each delivery once and none with a broken header.

    Writes a new version of three tables: ``rows``, the cleaned rows of accepted
    files; ``rejected_lines``, all lines of rejected ones; and ``malformed_lines`` of
    accepted ones. Returns one row per file: file_name, status, bad_columns and the
    number of ``rows`` taken from it.
    """

    def write(folder: str) -> None:
        accept_files(lines).write.parquet(summary_path(folder, "files"))
        files = spark.read.parquet(summary_path(folder, "files"))
        of = {status: lines.join(files.where(F.col("status") == status), "file_name", "left_semi") for status in ("accepted", "rejected")}
        bound = bind_lines(of["accepted"])
        clean_crawl_rows(bound).hint("rebalance", "crawl_date").write.partitionBy("crawl_date").parquet(summary_path(folder, "rows"))
        quarantined_lines(bound).write.parquet(summary_path(folder, "malformed_lines"))
        of["rejected"].select("file_name", "line_no", "line").write.parquet(summary_path(folder, "rejected_lines"))

    folder = Versions(out_dir).publish(spark, "files", write, keep=2)
    rows = spark.read.parquet(summary_path(folder, "rows")).groupBy("file_name").agg(F.count("*").alias("rows"))
    return spark.read.parquet(summary_path(folder, "files")).join(rows, "file_name", "left").fillna(0, ["rows"])
