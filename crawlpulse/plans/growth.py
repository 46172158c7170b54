"""Crawl-to-crawl counter growth over all history, and what it reveals."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crawlpulse.functions import local_date
from crawlpulse.operators.deltas import counter_delta
from crawlpulse.operators.latest import latest_per_bucket
from crawlpulse.operators.observations import (
    COMMENT_ID,
    COMMENT_METRICS,
    POST_METRICS,
    all_present,
    comment_observations,
    post_observations,
)
from crawlpulse.plans import summaries


def post_crawl_observations(snapshots: DataFrame) -> DataFrame:
    """One complete observation per (user, link, crawler_time): the greatest counters reported.

    Spark sorts rows to find them. They are dealt out by crawl first, as few of them
    repeat, so that a task sorts its share and not a whole part of the input.
    """
    cols = ("user", "link", "crawler_time", *POST_METRICS)
    keys = ["user", "link", "crawler_time"]
    obs = snapshots.where(all_present(*cols)).select(*cols).repartition(*keys)
    return latest_per_bucket(obs, keys, [F.col(m) for m in POST_METRICS], list(POST_METRICS))


def comment_crawl_observations(snapshots: DataFrame) -> DataFrame:
    """One observation per (user, id, crawler_time): the greatest like, then reply (missing reply = 0).

    Rows are dealt out by crawl first, like those of posts.
    """
    keys = ["user", COMMENT_ID, "crawler_time"]
    obs = comment_observations(snapshots, distinct=False).repartition(*keys)
    return latest_per_bucket(obs, keys, [F.col(m) for m in COMMENT_METRICS], list(COMMENT_METRICS))


def post_counter_deltas(snapshots: DataFrame) -> DataFrame:
    """(user, link, crawler_time, prev_crawler_time, like, comment, forward): growth between crawls."""
    kept = post_crawl_observations(snapshots)
    deltas = counter_delta(kept, ["user", "link"], ["crawler_time"], POST_METRICS, prev_time="prev_crawler_time")
    return deltas.where(F.col("prev_crawler_time").isNotNull()).select(
        "user", "link", "crawler_time", "prev_crawler_time", *POST_METRICS
    )


def comment_counter_deltas(snapshots: DataFrame) -> DataFrame:
    """(user, id, crawler_time, prev_crawler_time, like, reply): own-comment growth between crawls."""
    kept = comment_crawl_observations(snapshots)
    deltas = counter_delta(
        kept, ["user", COMMENT_ID], ["crawler_time"], COMMENT_METRICS, prev_time="prev_crawler_time"
    )
    return deltas.where(F.col("prev_crawler_time").isNotNull()).select(
        "user", COMMENT_ID, "crawler_time", "prev_crawler_time", *COMMENT_METRICS
    )


def post_growth_summary(snapshots: DataFrame) -> DataFrame:
    """(user, link, crawls, first_crawl, last_crawl, *_growth): first-to-last growth of each post.

    A plain aggregation (no window): the last and first observations are the
    max and min of a (crawler_time, counters) struct.
    """
    kept = post_crawl_observations(snapshots)
    obs = F.struct("crawler_time", *POST_METRICS)
    agg = kept.groupBy("user", "link").agg(
        F.count(F.lit(1)).alias("crawls"), F.min(obs).alias("_first"), F.max(obs).alias("_last")
    )
    return agg.select(
        "user",
        "link",
        "crawls",
        F.col("_first.crawler_time").alias("first_crawl"),
        F.col("_last.crawler_time").alias("last_crawl"),
        *[(F.col(f"_last.{m}") - F.col(f"_first.{m}")).alias(f"{m}_growth") for m in POST_METRICS],
    )


def negative_growth_events(snapshots: DataFrame) -> DataFrame:
    """(entity, user, entity_id, crawler_time, prev_crawler_time, metric, delta): every counter drop."""
    posts = post_counter_deltas(snapshots).select(
        F.lit("post").alias("entity"),
        "user",
        F.col("link").alias("entity_id"),
        "crawler_time",
        "prev_crawler_time",
        *POST_METRICS,
    )
    posts = posts.unpivot(
        ["entity", "user", "entity_id", "crawler_time", "prev_crawler_time"], list(POST_METRICS), "metric", "delta"
    )
    comments = comment_counter_deltas(snapshots).select(
        F.lit("comment").alias("entity"),
        "user",
        F.col(COMMENT_ID).alias("entity_id"),
        "crawler_time",
        "prev_crawler_time",
        *COMMENT_METRICS,
    )
    comments = comments.unpivot(
        ["entity", "user", "entity_id", "crawler_time", "prev_crawler_time"],
        list(COMMENT_METRICS),
        "metric",
        "delta",
    )
    return posts.unionByName(comments).where(F.col("delta") < 0)


def daily_latest_post_counters(snapshots: DataFrame) -> DataFrame:
    """(date, user, link, crawler_time, post_time, counters): the last crawl of each post and local day."""
    kept = summaries.post_kept(snapshots, "date")
    return kept.select("date", "user", "link", "crawler_time", "post_time", *POST_METRICS)


def hourly_latest_comment_counters(snapshots: DataFrame) -> DataFrame:
    """(hour, user, id, crawler_time, comment time, like, reply): last observation per comment and hour."""
    kept = summaries.comment_kept(snapshots, "hour")
    return kept.select(
        "hour", "user", COMMENT_ID, "crawler_time", "child_comment_comment_time", *COMMENT_METRICS
    )


def comment_growth_summary(snapshots: DataFrame) -> DataFrame:
    """(user, id, crawls, first_crawl, last_crawl, like_growth, reply_growth) for every own comment.

    Observations reduced as in ``comment_counter_deltas`` (one per crawl, a
    missing reply read as 0); growth is the last minus the first, so it equals
    the sum of that comment's deltas.
    """
    kept = comment_crawl_observations(snapshots)
    obs = F.struct("crawler_time", *COMMENT_METRICS)
    agg = kept.groupBy("user", COMMENT_ID).agg(
        F.count(F.lit(1)).alias("crawls"), F.min(obs).alias("_first"), F.max(obs).alias("_last")
    )
    return agg.select(
        "user",
        COMMENT_ID,
        "crawls",
        F.col("_first.crawler_time").alias("first_crawl"),
        F.col("_last.crawler_time").alias("last_crawl"),
        (F.col("_last.child_comment_like") - F.col("_first.child_comment_like")).alias("like_growth"),
        (F.col("_last.child_comment_reply") - F.col("_first.child_comment_reply")).alias("reply_growth"),
    )


def post_first_day_growth(snapshots: DataFrame) -> DataFrame:
    """(user, link, post_time, crawler_time, like, comment, forward): a post's counters at the end of its first day.

    Counters start at zero when a post is created, so the last complete
    observation on the local creation date (latest crawl, then greatest
    counters) is what the post gained on its first day. A link's creation
    time is its earliest one; posts never crawled on that date give no row.
    """
    obs = post_observations(snapshots)
    created = obs.groupBy("user", "link").agg(F.min("post_time").alias("_created"))
    same_day = obs.join(created, ["user", "link"]).where(
        local_date("crawler_time") == local_date("_created")
    )
    kept = latest_per_bucket(
        same_day,
        ["user", "link"],
        [F.col("crawler_time"), *[F.col(m) for m in POST_METRICS]],
        ["_created", "crawler_time", *POST_METRICS],
    )
    return kept.select("user", "link", F.col("_created").alias("post_time"), "crawler_time", *POST_METRICS)


def engagement_by_post_age(snapshots: DataFrame) -> DataFrame:
    """(user, age_days, posts, like, comment, forward, share_so_far): what posts gain at each age in days.

    A post's age counts from the local date of its earliest creation time. A
    gain counts at the age at which it was seen. ``share_so_far`` is the part of
    the account's whole gain that its posts had by that age; it shows how long
    posts are worth watching. Null when the whole gain is 0.
    """
    created = snapshots.where(F.col("post_time").isNotNull()).groupBy("user", "link").agg(local_date(F.min("post_time")).alias("created"))
    gains = summaries.daily_post_deltas(snapshots).join(created, ["user", "link"])
    per_age = gains.groupBy("user", F.datediff("date", "created").alias("age_days")).agg(
        F.count(F.lit(1)).alias("posts"), *[F.sum(m).alias(m) for m in POST_METRICS]
    )
    account = Window.partitionBy("user")
    gained = sum((F.col(m) for m in POST_METRICS[1:]), F.col(POST_METRICS[0]))
    so_far = F.sum(gained).over(account.orderBy("age_days").rowsBetween(Window.unboundedPreceding, 0))
    return per_age.withColumn("share_so_far", F.try_divide(so_far.cast("double"), F.sum(gained).over(account).cast("double")))
