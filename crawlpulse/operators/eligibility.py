"""Which posts and comments are open for interaction on which report date.

A post or comment is open on report date D when it was created on one of the
``window_days`` dates before D (D itself excluded). Instead of a range join
of every entity against a date spine, each entity expands to the report
dates it is open on with ``explode(sequence(...))``: a map-side step with no
join, no broadcast and at most ``window_days`` rows per entity.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crawlpulse.config import ReportConfig
from crawlpulse.functions import is_present, zone_date
from crawlpulse.operators.observations import COMMENT_ID, COMMENT_TIME


def date_spine(spark, first: dt.date, last: dt.date) -> DataFrame:
    """One row per date from ``first`` to ``last`` inclusive; empty when ``last < first``."""
    if last < first:
        return spark.range(0).select(F.lit(None).cast("date").alias("date")).limit(0)
    return spark.range(1).select(
        F.explode(F.sequence(F.lit(first), F.lit(last))).alias("date")
    )


def open_dates(created: Column, first: dt.date, last: dt.date, window_days: int) -> Column:
    """Array of report dates in [first, last] on which an entity created on ``created`` is open."""
    lo = F.greatest(F.date_add(created, 1), F.lit(first))
    hi = F.least(F.date_add(created, window_days), F.lit(last))
    return F.when(lo <= hi, F.sequence(lo, hi))


def post_created_date(cfg: ReportConfig) -> Column:
    """Creation date a post is aged by (its UTC date by default)."""
    return zone_date("post_time", cfg.local_zone, cfg.post_age_zone)


def comment_created_date(cfg: ReportConfig) -> Column:
    """Creation date a comment is aged by: its local date."""
    return F.to_date(F.col(COMMENT_TIME))


def created_between(col: str, cfg: ReportConfig, first: dt.date) -> Column:
    """A coarse, pushable bound on creation times that can be open on a report date in [first, as_of].

    Open entities were created on the ``window_days`` dates before a report
    date, in a zone at most a day away from local time; a day of margin on
    each side keeps every such entity. The exact rule is applied afterwards.
    """
    lo = first - dt.timedelta(days=cfg.window_days + 1)
    hi = cfg.as_of + dt.timedelta(days=1)
    lo_ts = F.lit(f"{lo.isoformat()} 00:00:00").cast("timestamp_ntz")
    hi_ts = F.lit(f"{hi.isoformat()} 00:00:00").cast("timestamp_ntz")
    return (F.col(col) >= lo_ts) & (F.col(col) < hi_ts)


def post_identities(snapshots: DataFrame, bound: Column | None = None) -> DataFrame:
    """Distinct (user, link, post_time) with an account and a creation time."""
    cond = F.col("user").isNotNull() & F.col("post_time").isNotNull()
    if bound is not None:
        cond = cond & bound
    return snapshots.where(cond).select("user", "link", "post_time").distinct()


def comment_identities(snapshots: DataFrame, bound: Column | None = None) -> DataFrame:
    """Distinct own comments (user, id, comment time) with an id, account and time."""
    cond = is_present(snapshots[COMMENT_ID]) & F.col("user").isNotNull() & F.col(COMMENT_TIME).isNotNull()
    if bound is not None:
        cond = cond & bound
    return snapshots.where(cond).select("user", COMMENT_ID, COMMENT_TIME).distinct()


def eligible_posts_from(posts: DataFrame, cfg: ReportConfig, first: dt.date | None = None) -> DataFrame:
    """(date, user, link, post_time) from post identity rows (user, link, post_time)."""
    first = first or cfg.first_report_date
    dates = open_dates(post_created_date(cfg), first, cfg.as_of, cfg.window_days)
    cond = F.col("user").isNotNull() & F.col("post_time").isNotNull() & created_between("post_time", cfg, first)
    return (
        posts.where(cond)
        .select("user", "link", "post_time")
        .distinct()
        .select(F.explode(dates).alias("date"), "user", "link", "post_time")
    )


def eligible_posts(snapshots: DataFrame, cfg: ReportConfig, first: dt.date | None = None) -> DataFrame:
    """(date, user, link, post_time): each post on each report date it is open on."""
    return eligible_posts_from(post_identities(snapshots), cfg, first)


def eligible_comments_from(comments: DataFrame, cfg: ReportConfig, first: dt.date | None = None) -> DataFrame:
    """(date, user, id, comment time) from comment identity rows (user, id, comment time)."""
    first = first or cfg.first_report_date
    dates = open_dates(comment_created_date(cfg), first, cfg.as_of, cfg.window_days)
    cond = (
        F.col("user").isNotNull() & F.col(COMMENT_TIME).isNotNull() & created_between(COMMENT_TIME, cfg, first)
    )
    return (
        comments.where(cond)
        .select("user", COMMENT_ID, COMMENT_TIME)
        .distinct()
        .select(F.explode(dates).alias("date"), "user", COMMENT_ID, COMMENT_TIME)
    )


def eligible_comments(snapshots: DataFrame, cfg: ReportConfig, first: dt.date | None = None) -> DataFrame:
    """(date, user, id, comment time): each own comment on each report date it is open on.

    Comments are aged by their own creation date, whatever the age of their post.
    """
    return eligible_comments_from(comment_identities(snapshots), cfg, first)


def gate_open_posts(
    deltas: DataFrame, posts: DataFrame, cfg: ReportConfig, first: dt.date | None = None
) -> DataFrame:
    """Keep delta rows (with ``date``, ``user``, ``link``) whose post is open on ``date``.

    ``posts`` holds post identity rows (user, link, post_time). A semi join
    on (user, link) with the age condition, so the deltas keep the
    (user, link) partitioning of the window that produced them and a link
    with several creation times still yields each delta once.
    """
    first = first or cfg.first_report_date
    ids = posts.where(F.col("post_time").isNotNull() & created_between("post_time", cfg, first)).select(
        F.col("user").alias("_u"), F.col("link").alias("_l"), post_created_date(cfg).alias("_created")
    ).distinct()
    age = F.datediff(deltas["date"], ids["_created"])
    cond = (deltas["user"] == ids["_u"]) & (deltas["link"] == ids["_l"]) & (age >= 1) & (age <= cfg.window_days)
    return deltas.join(ids, cond, "left_semi")


def gate_open_comments(
    deltas: DataFrame, comments: DataFrame, cfg: ReportConfig, first: dt.date | None = None
) -> DataFrame:
    """Keep delta rows (with ``date``, ``user``, comment id) whose comment is open on ``date``.

    ``comments`` holds comment identity rows (user, id, comment time).
    """
    first = first or cfg.first_report_date
    ids = comments.where(
        F.col(COMMENT_TIME).isNotNull() & created_between(COMMENT_TIME, cfg, first)
    ).select(
        F.col("user").alias("_u"), F.col(COMMENT_ID).alias("_id"), comment_created_date(cfg).alias("_created")
    ).distinct()
    age = F.datediff(deltas["date"], ids["_created"])
    cond = (
        (deltas["user"] == ids["_u"])
        & (deltas[COMMENT_ID] == ids["_id"])
        & (age >= 1)
        & (age <= cfg.window_days)
    )
    return deltas.join(ids, cond, "left_semi")
