"""How far reported engagement changed after the first full report, because crawl lines landed late.

Every snapshot row counts in two reports: the final one, which knows all rows,
and the first one, which knows a row from the first report date that it landed
in time for. Both are computed together, and all report dates at once: a row
enters an entity's history at the report date on which it becomes known, and a
running maximum over those dates gives each day's baseline. An entity has at
most one row per report date by then, however often it was crawled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crawlpulse.config import ReportConfig
from crawlpulse.functions import local_date
from crawlpulse.operators.eligibility import comment_created_date, created_between, post_created_date
from crawlpulse.operators.latest import earliest_first
from crawlpulse.operators.observations import (
    COMMENT_ID,
    COMMENT_METRICS,
    COMMENT_TIME,
    POST_METRICS,
    all_present,
    has_comment,
)


def _in_both_reports(rows: DataFrame, cfg: ReportConfig, wait_days: int) -> DataFrame:
    """Each row once per report, with the first report date that knows it (``known``)."""
    start = F.lit(cfg.first_report_date)
    in_time = F.greatest(F.date_sub(F.to_date("landed_at"), wait_days - 1), start)
    reports = F.array(
        F.struct(F.lit("first").alias("report"), in_time.alias("known")),
        F.struct(F.lit("final").alias("report"), start.alias("known")),
    )
    return rows.select("*", F.inline(reports))


def _gains(
    rows: DataFrame, entity: Sequence[str], time: str, created: Column, metrics: Sequence[str], cfg: ReportConfig
) -> DataFrame:
    """(report, date, user, gain): what each open entity gained on each report date, as that report saw it.

    ``time`` is the entity's creation time and ``created`` the date it is aged
    by. Growth follows the rules of the daily engagement.
    """
    day = local_date("crawler_time")
    last = F.struct(
        day.alias("day"), "crawler_time", *metrics, earliest_first(time).alias("_earliest"), local_date(time).alias("created")
    )
    entries = rows.where(all_present("crawler_time", *metrics)).withColumn("date", F.greatest(day, "known"))
    per_date = (
        entries.where(F.col("date") <= F.lit(cfg.as_of))
        .groupBy("report", *entity, "date")
        .agg(F.max(F.when(day == F.col("date"), last)).alias("now"), F.max(F.when(day < F.col("date"), last)).alias("older"))
    )
    before = Window.partitionBy("report", *entity).orderBy("date").rowsBetween(Window.unboundedPreceding, -1)
    history = per_date.withColumn("previous", F.greatest("older", F.max(F.greatest("now", "older")).over(before)))
    gain = sum(F.col(f"now.{m}") - F.when(F.col("now.created") == F.col("date"), 0).otherwise(F.col(f"previous.{m}")) for m in metrics)
    gains = history.where("now.created IS NOT NULL").select("report", *entity, "date", gain.alias("gain")).where("gain IS NOT NULL")

    open_from = (
        rows.where(F.col(time).isNotNull() & created_between(time, cfg, cfg.first_report_date))
        .groupBy("report", *entity, created.alias("created"))
        .agg(F.min("known").alias("known"))
    )
    same = [gains[c] == open_from[c] for c in ("report", *entity)]
    age = F.datediff(gains["date"], open_from["created"])
    return gains.join(open_from, [*same, age.between(1, cfg.window_days), gains["date"] >= open_from["known"]], "left_semi").select(
        "report", "date", "user", "gain"
    )


def daily_engagement_revisions(rows: DataFrame, cfg: ReportConfig, wait_days: int = 2) -> DataFrame:
    """(date, user, first_score, final_score, revision) per report date and account with a score in either report.

    ``rows`` are clean snapshots with their ``landed_at``. The first report of a
    date knows the rows that landed before the start of the day ``wait_days``
    after it. A report without a score has null, which counts as 0 in ``revision``.
    """
    known = _in_both_reports(rows.where(F.col("user").isNotNull()), cfg, wait_days)
    posts = known.where(F.col("link").isNotNull())
    # Growth of posts needs a creation time on the observation itself; comments without one still serve as baselines.
    post_gains = _gains(posts.where(F.col("post_time").isNotNull()), ("user", "link"), "post_time", post_created_date(cfg), POST_METRICS, cfg)
    replies = F.coalesce("child_comment_reply", F.lit(0).cast("bigint"))
    comments = known.where(has_comment(known)).withColumn("child_comment_reply", replies)
    comment_gains = _gains(comments, ("user", COMMENT_ID), COMMENT_TIME, comment_created_date(cfg), COMMENT_METRICS, cfg)
    scores = post_gains.unionByName(comment_gains).groupBy("date", "user").agg(
        *[F.sum(F.when(F.col("report") == r, F.col("gain"))).alias(f"{r}_score") for r in ("first", "final")]
    )
    zero = F.lit(0).cast("bigint")
    return scores.withColumn("revision", F.coalesce("final_score", zero) - F.coalesce("first_score", zero))
