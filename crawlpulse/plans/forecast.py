"""Forecast how many likes posts will reach, from how posts of the same age grew before.

Likes follow age: on the logarithm of both, growth is nearly straight over a
stretch of a post's life. The slope of each such stretch is learned from all
posts up to now, and a post's last count is carried along these slopes.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crawlpulse.functions import elapsed_seconds
from crawlpulse.plans.growth import post_crawl_observations

#: Width of the stretches in which growth counts as straight, on the logarithm of a post's age in hours.
STRETCH = 0.25


def _log_age(created: str, time: str) -> Column:
    return F.log1p(F.greatest(elapsed_seconds(created, time), F.lit(0)) / 3600.0)


def _log_likes(like: str) -> Column:
    return F.log1p(F.greatest(F.col(like), F.lit(0)).cast("double"))


def _stretches(df: DataFrame) -> DataFrame:
    """One row per stretch that lies between the log ages ``x1`` and ``x2``, with the part of it between them."""
    number = F.explode(F.sequence(F.floor(F.col("x1") / STRETCH), F.floor(F.col("x2") / STRETCH))).alias("stretch")
    part = F.least("x2", (F.col("stretch") + 1) * STRETCH) - F.greatest("x1", F.col("stretch") * STRETCH)
    return df.select("*", number).withColumn("part", part)


def growth_by_age(observations: DataFrame) -> DataFrame:
    """(stretch, slope): growth of log likes per log age, from (user, link, created, crawler_time, like)."""
    before = Window.partitionBy("user", "link").orderBy("crawler_time")
    steps = observations.select("user", "link", _log_age("created", "crawler_time").alias("x2"), _log_likes("like").alias("y2"), "crawler_time")
    steps = steps.withColumns({"x1": F.lag("x2").over(before), "y1": F.lag("y2").over(before)}).where("x1 < x2")
    gained = (F.col("y2") - F.col("y1")) * F.col("part") / (F.col("x2") - F.col("x1"))
    return _stretches(steps).groupBy("stretch").agg((F.sum(gained) / F.sum("part")).alias("slope"))


def forecast_post_likes(snapshots: DataFrame, now: dt.datetime) -> DataFrame:
    """(user, link, last_crawl, last_like, target_time, forecast_like, actual_like) for posts seen before ``now`` and since.

    The forecast is for each post's last observation. It knows that time, but
    apart from it only what was crawled before ``now``; without a creation time by
    then, or past every age known, likes are taken to stay as they are.
    """
    past = F.col("crawler_time") < F.lit(now).cast("timestamp_ntz")
    observations = post_crawl_observations(snapshots).select("user", "link", "crawler_time", "like")
    created = snapshots.where(past & F.col("post_time").isNotNull()).groupBy("user", "link").agg(F.min("post_time").alias("created"))
    slopes = growth_by_age(observations.where(past).join(created, ["user", "link"]))

    seen = F.struct("crawler_time", "like")
    posts = observations.groupBy("user", "link").agg(F.max(F.when(past, seen)).alias("known"), F.max(F.when(~past, seen)).alias("final"))
    posts = posts.where("known IS NOT NULL AND final IS NOT NULL").select(
        "user",
        "link",
        F.col("known.crawler_time").alias("last_crawl"),
        F.col("known.like").alias("last_like"),
        F.col("final.crawler_time").alias("target_time"),
        F.col("final.like").alias("actual_like"),
    )
    ahead = posts.join(created, ["user", "link"]).select("user", "link", _log_age("created", "last_crawl").alias("x1"), _log_age("created", "target_time").alias("x2"))
    # One row per stretch: a few dozen, however old posts get.
    growth = _stretches(ahead).join(F.broadcast(slopes), "stretch").groupBy("user", "link").agg(F.sum(F.col("slope") * F.col("part")).alias("growth"))
    reached = F.expm1(_log_likes("last_like") + F.coalesce("growth", F.lit(0.0)))
    found = posts.join(growth, ["user", "link"], "left").withColumn("forecast_like", F.greatest(reached, F.lit(0.0)))
    return found.select("user", "link", "last_crawl", "last_like", "target_time", "forecast_like", "actual_like")
