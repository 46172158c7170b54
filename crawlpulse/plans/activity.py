"""When counters changed, and at which hours of the week engagement comes in."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crawlpulse.functions.timecalc import wall_seconds
from crawlpulse.operators.observations import COMMENT_ID
from crawlpulse.plans import growth

COUNTERS = ("like", "comment", "forward", "reply")
HOUR, WEEK_HOURS = 3600, 168


def _entity_observations(snapshots: DataFrame) -> DataFrame:
    """(entity, user, entity_id, crawler_time, like, comment, forward, reply): one row per post or own comment and crawl."""
    none = F.lit(None).cast("bigint")
    posts = growth.post_crawl_observations(snapshots).select(
        F.lit("post").alias("entity"), "user", F.col("link").alias("entity_id"), "crawler_time", "like", "comment", "forward", none.alias("reply")
    )
    comments = growth.comment_crawl_observations(snapshots).select(
        F.lit("comment").alias("entity"),
        "user",
        F.col(COMMENT_ID).alias("entity_id"),
        "crawler_time",
        F.col("child_comment_like").alias("like"),
        none.alias("comment"),
        none.alias("forward"),
        F.col("child_comment_reply").alias("reply"),
    )
    return posts.unionByName(comments)


def counter_change_history(snapshots: DataFrame) -> DataFrame:
    """(entity, user, entity_id, first_seen, last_seen, crawls, like, comment, forward, reply): each spell of equal counters.

    Counters that return to earlier values begin a new spell.
    """
    entity = ["entity", "user", "entity_id"]
    in_order = Window.partitionBy(*entity).orderBy("crawler_time")
    counters = F.struct(*COUNTERS)
    observed = _entity_observations(snapshots).withColumn("_new", (~counters.eqNullSafe(F.lag(counters).over(in_order))).cast("int"))
    spells = observed.withColumn("_spell", F.sum("_new").over(in_order))
    return (
        spells.groupBy(*entity, "_spell")
        .agg(
            F.min("crawler_time").alias("first_seen"),
            F.max("crawler_time").alias("last_seen"),
            F.count("*").alias("crawls"),
            *[F.first(c).alias(c) for c in COUNTERS],
        )
        .drop("_spell")
    )


def engagement_by_weekday_hour(snapshots: DataFrame) -> DataFrame:
    """(user, weekday, hour, engagement): gains spread evenly over the time between the crawls that show them.

    Weekdays run from 1 (Monday) to 7. Whole weeks between two crawls are counted
    at once, so an interval never makes more rows than a week has hours and one.
    """
    times = ["prev_crawler_time", "crawler_time"]
    posts = growth.post_counter_deltas(snapshots).select("user", *times, (F.col("like") + F.col("comment") + F.col("forward")).alias("gain"))
    comments = growth.comment_counter_deltas(snapshots).select("user", *times, (F.col("child_comment_like") + F.col("child_comment_reply")).alias("gain"))
    # Posts and comments crawled together share their intervals.
    gains = posts.unionByName(comments).groupBy("user", *times).agg(F.sum("gain").alias("gain"))
    start, end = F.col("start"), F.col("end")
    spans = gains.select("user", "gain", wall_seconds(times[0]).alias("start"), wall_seconds(times[1]).alias("end")).where(start < end)
    weeks = F.floor((end - start) / (WEEK_HOURS * HOUR))
    rest = spans.withColumns({"weeks": weeks, "until": end - weeks * WEEK_HOURS * HOUR})
    first = F.floor(start / HOUR)
    last = F.when(F.col("weeks") > 0, F.greatest(first + WEEK_HOURS - 1, F.floor(F.col("until") / HOUR))).otherwise(F.floor(F.col("until") / HOUR))
    hours = rest.select("*", F.explode(F.sequence(first, last)).alias("at"))
    part = F.greatest(F.least("until", (F.col("at") + 1) * HOUR) - F.greatest("start", F.col("at") * HOUR), F.lit(0))
    whole = F.when(F.col("at") < first + WEEK_HOURS, F.col("weeks") * HOUR).otherwise(0)
    shares = hours.withColumn("seconds", part + whole).where("seconds > 0")
    # 1970 began on a Thursday.
    weekday = F.pmod(F.floor(F.col("at") / 24) + 3, F.lit(7)) + 1
    engagement = F.round(F.sum(F.col("gain") * F.col("seconds") / (end - start)), 6) + F.lit(0.0)
    return shares.groupBy("user", weekday.cast("int").alias("weekday"), F.pmod("at", F.lit(24)).cast("int").alias("hour")).agg(engagement.alias("engagement"))
