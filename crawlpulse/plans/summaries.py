"""Dashboard summaries: content open for interaction and engagement gained.

All functions take clean snapshots (see ``sources.snapshots``) and a
``ReportConfig``. Daily growth uses the whole history as its baseline and is
gated by eligibility afterwards; hourly growth cuts to recent crawls first.
Everything is computed in long form; the wide dashboard tables pivot last.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlpulse.config import ReportConfig
from crawlpulse.functions import hour_bucket, local_date
from crawlpulse.operators.deltas import counter_delta
from crawlpulse.operators.eligibility import (
    comment_identities,
    eligible_comments_from,
    eligible_posts_from,
    gate_open_comments,
    gate_open_posts,
    post_identities,
)
from crawlpulse.operators.latest import earliest_first, latest_per_bucket
from crawlpulse.operators.observations import (
    COMMENT_ID,
    COMMENT_METRICS,
    COMMENT_TIME,
    POST_METRICS,
    comment_observations,
    post_observations,
)
from crawlpulse.operators.reshape import pivot_accounts

ENGAGEMENT_PARTS = (*POST_METRICS, *COMMENT_METRICS)


def _not_null(*cols: str):
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


# ---------------------------------------------------------------- available score


def available_score_from(
    posts: DataFrame, comments: DataFrame, cfg: ReportConfig, first: dt.date | None = None
) -> DataFrame:
    """(date, user, w, c, s) from post and comment identity rows.

    ``s = post_weight * w + comment_weight * c``. Posts and comments are
    tagged and unioned, then counted in one aggregation.
    """
    p = eligible_posts_from(posts, cfg, first).select("date", "user", F.lit(1).alias("_p"), F.lit(0).alias("_c"))
    c = eligible_comments_from(comments, cfg, first).select("date", "user", F.lit(0).alias("_p"), F.lit(1).alias("_c"))
    counts = p.unionByName(c).groupBy("date", "user").agg(
        F.sum("_p").cast("bigint").alias("w"), F.sum("_c").cast("bigint").alias("c")
    )
    return counts.withColumn("s", F.col("w") * cfg.post_weight + F.col("c") * cfg.comment_weight)


def available_score(snapshots: DataFrame, cfg: ReportConfig, first: dt.date | None = None) -> DataFrame:
    """(date, user, w, c, s): posts and own comments open per report date and account."""
    return available_score_from(post_identities(snapshots), comment_identities(snapshots), cfg, first)


def available_score_wide(snapshots: DataFrame, cfg: ReportConfig, accounts: list[str]) -> DataFrame:
    """The dashboard table: date as text and w_/c_/s_ columns per charted account."""
    long = available_score(snapshots, cfg)
    wide = pivot_accounts(long, "date", ["w", "c", "s"], accounts)
    return wide.select(F.date_format("date", "yyyy-MM-dd").alias("date"), *[c for c in wide.columns if c != "date"])


# ---------------------------------------------------------------- last observation per day or hour

_POST_ORDER = ("crawler_time", "like", "comment", "forward")
_COMMENT_ORDER = ("crawler_time", "child_comment_like", "child_comment_reply")


def post_kept(snapshots: DataFrame, bucket: str) -> DataFrame:
    """Last complete post observation per (user, link, ``bucket``), ``bucket`` being ``date`` or ``hour``.

    Latest crawl, then greatest counters, then earliest creation time. The
    output also carries the local crawl ``date``.
    """
    obs = post_observations(snapshots).withColumn("date", local_date("crawler_time"))
    if bucket == "hour":
        obs = obs.withColumn("hour", hour_bucket("crawler_time"))
    keys = ["user", "link", bucket]
    payload = ["crawler_time", "post_time", *POST_METRICS] + (["date"] if bucket == "hour" else [])
    order = [F.col(c) for c in _POST_ORDER] + [earliest_first("post_time")]
    return latest_per_bucket(obs, keys, order, payload)


def comment_kept(snapshots: DataFrame, bucket: str) -> DataFrame:
    """Last own-comment observation per (user, id, ``bucket``): latest crawl, then like, then reply.

    A missing reply reads as 0. Among full ties the earliest non-null comment
    time is kept. The output also carries the local crawl ``date``.
    """
    obs = comment_observations(snapshots).withColumn("date", local_date("crawler_time"))
    if bucket == "hour":
        obs = obs.withColumn("hour", hour_bucket("crawler_time"))
    keys = ["user", COMMENT_ID, bucket]
    payload = ["crawler_time", COMMENT_TIME, *COMMENT_METRICS] + (["date"] if bucket == "hour" else [])
    order = [F.col(c) for c in _COMMENT_ORDER] + [earliest_first(COMMENT_TIME)]
    return latest_per_bucket(obs, keys, order, payload)


# ---------------------------------------------------------------- daily growth


def daily_post_deltas_from(kept: DataFrame) -> DataFrame:
    """(date, user, link, like, comment, forward) from the last observation of each post and day.

    Growth is the day's value on the post's local creation date, else its
    value minus the previous kept day's; rows with neither are dropped.
    """
    deltas = counter_delta(
        kept,
        ["user", "link"],
        ["date"],
        POST_METRICS,
        same_day_as_creation=F.col("date") == local_date("post_time"),
    )
    return deltas.where(_not_null(*POST_METRICS)).select("date", "user", "link", *POST_METRICS)


def daily_post_deltas(snapshots: DataFrame) -> DataFrame:
    """(date, user, link, like, comment, forward): day-over-day post growth over all history.

    No report-date or eligibility filter.
    """
    return daily_post_deltas_from(post_kept(snapshots, "date"))


def daily_post_increase_from(
    kept: DataFrame, posts: DataFrame, cfg: ReportConfig, first: dt.date | None = None
) -> DataFrame:
    """(date, link, user, like, comment, forward) from daily kept observations and post identities."""
    first = first or cfg.first_report_date
    deltas = daily_post_deltas_from(kept).where(F.col("date").between(F.lit(first), F.lit(cfg.as_of)))
    return gate_open_posts(deltas, posts, cfg, first).select("date", "link", "user", *POST_METRICS)


def daily_post_increase(snapshots: DataFrame, cfg: ReportConfig, first: dt.date | None = None) -> DataFrame:
    """(date, link, user, like, comment, forward): daily growth of posts open on that date."""
    return daily_post_increase_from(post_kept(snapshots, "date"), post_identities(snapshots), cfg, first)


def daily_comment_deltas_from(kept: DataFrame) -> DataFrame:
    """(date, user, id, like, reply) from the last observation of each own comment and day.

    Like posts, with the comment's local creation date; rows with no comment
    time are dropped after serving as a baseline.
    """
    deltas = counter_delta(
        kept,
        ["user", COMMENT_ID],
        ["date"],
        COMMENT_METRICS,
        same_day_as_creation=F.col("date") == local_date(COMMENT_TIME),
    )
    cond = _not_null(*COMMENT_METRICS, COMMENT_TIME)
    return deltas.where(cond).select("date", "user", COMMENT_ID, *COMMENT_METRICS)


def daily_comment_deltas(snapshots: DataFrame) -> DataFrame:
    """(date, user, id, like, reply): day-over-day own-comment growth over all history."""
    return daily_comment_deltas_from(comment_kept(snapshots, "date"))


def daily_comment_increase_from(
    kept: DataFrame, comments: DataFrame, cfg: ReportConfig, first: dt.date | None = None
) -> DataFrame:
    """(date, id, user, like, reply) from daily kept observations and comment identities."""
    first = first or cfg.first_report_date
    deltas = daily_comment_deltas_from(kept).where(F.col("date").between(F.lit(first), F.lit(cfg.as_of)))
    return gate_open_comments(deltas, comments, cfg, first).select("date", COMMENT_ID, "user", *COMMENT_METRICS)


def daily_comment_increase(snapshots: DataFrame, cfg: ReportConfig, first: dt.date | None = None) -> DataFrame:
    """(date, id, user, like, reply): daily growth of own comments open on that date."""
    return daily_comment_increase_from(comment_kept(snapshots, "date"), comment_identities(snapshots), cfg, first)


def _engagement_parts(post_rows: DataFrame, comment_rows: DataFrame, bucket: str) -> DataFrame:
    """Sum the five growth parts per (bucket, user); a side without rows adds 0."""
    zero = F.lit(0).cast("bigint")
    p = post_rows.select(bucket, "user", *POST_METRICS, *[zero.alias(m) for m in COMMENT_METRICS])
    c = comment_rows.select(bucket, "user", *[zero.alias(m) for m in POST_METRICS], *COMMENT_METRICS)
    sums = p.unionByName(c).groupBy(bucket, "user").agg(
        *[F.sum(m).cast("bigint").alias(m) for m in ENGAGEMENT_PARTS]
    )
    score = sum((F.col(m) for m in ENGAGEMENT_PARTS[1:]), F.col(ENGAGEMENT_PARTS[0]))
    return sums.withColumn("score", score)


def daily_engagement_breakdown(snapshots: DataFrame, cfg: ReportConfig, first: dt.date | None = None) -> DataFrame:
    """(date, user, five parts, score): daily engagement split into its parts."""
    return _engagement_parts(
        daily_post_increase(snapshots, cfg, first), daily_comment_increase(snapshots, cfg, first), "date"
    )


def daily_engagement(snapshots: DataFrame, cfg: ReportConfig, first: dt.date | None = None) -> DataFrame:
    """(date, user, score): total engagement gained per report date and account."""
    return daily_engagement_breakdown(snapshots, cfg, first).select("date", "user", "score")


def daily_engagement_from(
    post_day: DataFrame, comment_day: DataFrame, posts: DataFrame, comments: DataFrame, cfg: ReportConfig
) -> DataFrame:
    """(date, user, score) from daily kept observations and identities, as maintained by a stream."""
    parts = _engagement_parts(
        daily_post_increase_from(post_day, posts, cfg), daily_comment_increase_from(comment_day, comments, cfg), "date"
    )
    return parts.select("date", "user", "score")


def daily_engagement_wide(snapshots: DataFrame, cfg: ReportConfig, accounts: list[str]) -> DataFrame:
    """One row per date, one score column per charted account."""
    return pivot_accounts(daily_engagement(snapshots, cfg), "date", ["score"], accounts, names="{account}")


# ---------------------------------------------------------------- hourly growth


def _recent(snapshots: DataFrame, cfg: ReportConfig) -> DataFrame:
    """Rows crawled on local date ``as_of - recent_days`` or later.

    Filters on ``crawl_date`` so a table partitioned by it reads only the
    recent folders.
    """
    return snapshots.where(F.col("crawl_date") >= F.lit(cfg.recent_start))


def hourly_post_increase_from(kept: DataFrame, posts: DataFrame, cfg: ReportConfig) -> DataFrame:
    """(date, hour, link, user, like, comment, forward) from hourly kept observations and post identities.

    Only hours crawled from ``as_of - recent_days`` on take part, so the first
    recent hour of a post has no baseline; there is no creation-day rule.
    """
    recent = kept.where(F.col("date") >= F.lit(cfg.recent_start))
    deltas = counter_delta(recent, ["user", "link"], ["hour"], POST_METRICS)
    deltas = deltas.where(_not_null(*POST_METRICS))
    deltas = deltas.where(F.col("date").between(F.lit(cfg.first_report_date), F.lit(cfg.as_of)))
    return gate_open_posts(deltas, posts, cfg).select("date", "hour", "link", "user", *POST_METRICS)


def hourly_post_increase(snapshots: DataFrame, cfg: ReportConfig) -> DataFrame:
    """(date, hour, link, user, like, comment, forward): hour-over-hour growth of open posts."""
    return hourly_post_increase_from(post_kept(_recent(snapshots, cfg), "hour"), post_identities(snapshots), cfg)


def hourly_comment_increase_from(kept: DataFrame, comments: DataFrame, cfg: ReportConfig) -> DataFrame:
    """(date, hour, id, user, like, reply) from hourly kept observations and comment identities.

    Recent hours only; the comment's local creation date keeps its raw value.
    """
    recent = kept.where(F.col("date") >= F.lit(cfg.recent_start))
    deltas = counter_delta(
        recent,
        ["user", COMMENT_ID],
        ["hour"],
        COMMENT_METRICS,
        same_day_as_creation=F.col("date") == local_date(COMMENT_TIME),
    )
    deltas = deltas.where(_not_null(*COMMENT_METRICS, COMMENT_TIME))
    deltas = deltas.where(F.col("date").between(F.lit(cfg.first_report_date), F.lit(cfg.as_of)))
    return gate_open_comments(deltas, comments, cfg).select("date", "hour", COMMENT_ID, "user", *COMMENT_METRICS)


def hourly_comment_increase(snapshots: DataFrame, cfg: ReportConfig) -> DataFrame:
    """(date, hour, id, user, like, reply): hour-over-hour growth of open own comments."""
    kept = comment_kept(_recent(snapshots, cfg), "hour")
    return hourly_comment_increase_from(kept, comment_identities(snapshots), cfg)


def hourly_engagement_breakdown(snapshots: DataFrame, cfg: ReportConfig) -> DataFrame:
    """(hour, user, five parts, score): hourly engagement split into its parts."""
    return _engagement_parts(hourly_post_increase(snapshots, cfg), hourly_comment_increase(snapshots, cfg), "hour")


def hourly_engagement(snapshots: DataFrame, cfg: ReportConfig) -> DataFrame:
    """(hour, user, score): engagement gained per crawl hour and account."""
    return hourly_engagement_breakdown(snapshots, cfg).select("hour", "user", "score")


def hourly_engagement_from(
    post_hour: DataFrame, comment_hour: DataFrame, posts: DataFrame, comments: DataFrame, cfg: ReportConfig
) -> DataFrame:
    """(hour, user, score) from hourly kept observations and identities, as maintained by a stream."""
    parts = _engagement_parts(
        hourly_post_increase_from(post_hour, posts, cfg), hourly_comment_increase_from(comment_hour, comments, cfg), "hour"
    )
    return parts.select("hour", "user", "score")


def hourly_engagement_wide(snapshots: DataFrame, cfg: ReportConfig, accounts: list[str]) -> DataFrame:
    """One row per hour, one score column per charted account."""
    return pivot_accounts(hourly_engagement(snapshots, cfg), "hour", ["score"], accounts, names="{account}")


# ---------------------------------------------------------------- rolling views


def daily_engagement_rolling(
    snapshots: DataFrame, cfg: ReportConfig, days: int = 7
) -> DataFrame:
    """(date, user, score_7d, days): engagement over the ``days`` dates ending each report date.

    Each daily row spreads to the report dates whose range covers it
    (``explode``), then one aggregation sums them: no window over accounts.
    """
    daily = daily_engagement(snapshots, cfg)
    lo = F.col("date")
    hi = F.least(F.date_add("date", days - 1), F.lit(cfg.as_of))
    spread = daily.select(
        F.explode(F.sequence(lo, hi)).alias("_d"), "user", "score"
    ).where(F.col("_d") >= F.lit(cfg.first_report_date))
    return spread.groupBy(F.col("_d").alias("date"), "user").agg(
        F.sum("score").cast("bigint").alias("score_7d"), F.count(F.lit(1)).alias("days")
    )


def week_over_week(snapshots: DataFrame, cfg: ReportConfig) -> DataFrame:
    """(date, user, this_week, last_week, change): engagement of the 7 days ending each report date vs the 7 before.

    Each daily row spreads to the report dates within 13 days after it and is
    counted in this week (0-6 days back) or last week (7-13 days back); one
    aggregation sums both. Days without a row add 0. Engagement is computed
    from 13 days before the first report date, so its weeks are whole too.
    """
    daily = daily_engagement(snapshots, cfg.with_(first_report=cfg.first_report_date - dt.timedelta(days=13)))
    hi = F.least(F.date_add("date", 13), F.lit(cfg.as_of))
    spread = daily.select(
        F.explode(F.sequence(F.col("date"), hi)).alias("_d"), "date", "user", "score"
    ).where(F.col("_d") >= F.lit(cfg.first_report_date))
    recent = F.datediff(F.col("_d"), F.col("date")) <= 6
    agg = spread.groupBy(F.col("_d").alias("date"), "user").agg(
        F.sum(F.when(recent, F.col("score")).otherwise(0)).cast("bigint").alias("this_week"),
        F.sum(F.when(~recent, F.col("score")).otherwise(0)).cast("bigint").alias("last_week"),
    )
    return agg.withColumn("change", F.col("this_week") - F.col("last_week"))
