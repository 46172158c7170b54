"""Per-post engagement and top-k reports built on the summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crawlpulse.config import ReportConfig
from crawlpulse.functions import is_present
from crawlpulse.functions.timecalc import wall_seconds
from crawlpulse.operators.observations import COMMENT_ID, COMMENT_METRICS, POST_METRICS
from crawlpulse.plans import drilldown, summaries


def post_daily_engagement(snapshots: DataFrame, cfg: ReportConfig) -> DataFrame:
    """(date, user, link, post_score, comment_score, score): each post's daily engagement gain.

    A comment's growth is credited to every link its id was seen under for
    that account. Post and comment sides are tagged, unioned and summed in
    one aggregation instead of a full outer join.
    """
    zero = F.lit(0).cast("bigint")
    posts = summaries.daily_post_increase(snapshots, cfg).select(
        "date", "user", "link", sum((F.col(m) for m in POST_METRICS[1:]), F.col(POST_METRICS[0])).alias("_p"), zero.alias("_c")
    )
    comment_links = (
        snapshots.where(is_present(F.col(COMMENT_ID)))
        .select("user", COMMENT_ID, "link")
        .distinct()
    )
    comment_rows = summaries.daily_comment_increase(snapshots, cfg).select(
        "date", "user", COMMENT_ID, (F.col(COMMENT_METRICS[0]) + F.col(COMMENT_METRICS[1])).alias("_gain")
    )
    comments = comment_rows.join(comment_links, ["user", COMMENT_ID], "inner").select(
        "date", "user", "link", zero.alias("_p"), F.col("_gain").alias("_c")
    )
    sums = posts.unionByName(comments).groupBy("date", "user", "link").agg(
        F.sum("_p").cast("bigint").alias("post_score"), F.sum("_c").cast("bigint").alias("comment_score")
    )
    return sums.withColumn("score", F.col("post_score") + F.col("comment_score"))


def top_posts_daily(snapshots: DataFrame, cfg: ReportConfig, k: int = 3) -> DataFrame:
    """(date, user, rank, link, score): the k posts with the greatest daily gain per date and account.

    ``row_number() <= k`` lets Spark keep only the top k of each group in
    every map task before the shuffle.
    """
    per_post = post_daily_engagement(snapshots, cfg)
    w = Window.partitionBy("date", "user").orderBy(F.col("score").desc(), F.col("link").asc())
    ranked = per_post.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("date", "user", "rank", "link", "score")


def trending_posts_hourly(snapshots: DataFrame, cfg: ReportConfig, k: int = 5) -> DataFrame:
    """(hour, rank, user, link, like): the k open posts with the greatest like gain in each recent hour."""
    hourly = summaries.hourly_post_increase(snapshots, cfg)
    w = Window.partitionBy("hour").orderBy(F.col("like").desc(), F.col("user").asc(), F.col("link").asc())
    ranked = hourly.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("hour", "rank", "user", "link", "like")


def approx_rate_quantiles(snapshots: DataFrame, cfg: ReportConfig, accuracy: int = 10000) -> DataFrame:
    """(user, n, like_p50, like_p90): approximate quantiles of each account's per-minute like growth.

    ``percentile_approx`` merges fixed-size summaries, so an account with a
    third of all rows costs no more memory than a small one; with
    ``accuracy=10000`` the rank error is at most n/10000.
    """
    rates = drilldown.post_rate(snapshots, cfg)
    q = F.percentile_approx("like", [0.5, 0.9], accuracy)
    agg = rates.groupBy("user").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return agg.select("user", "n", F.col("_q")[0].alias("like_p50"), F.col("_q")[1].alias("like_p90"))


def account_engagement_totals(snapshots: DataFrame, cfg: ReportConfig) -> DataFrame:
    """(user, total_score, days, best_date, best_score): each account's engagement over the report dates.

    One aggregation over the daily engagement rows; the best day is the
    greatest score, the earliest date among ties.
    """
    daily = summaries.daily_engagement(snapshots, cfg)
    best = F.max(F.struct(F.col("score"), F.negative(F.datediff(F.col("date"), F.lit("1970-01-01").cast("date"))).alias("_d"), F.col("date")))
    agg = daily.groupBy("user").agg(
        F.sum("score").cast("bigint").alias("total_score"),
        F.count(F.lit(1)).alias("days"),
        best.alias("_best"),
    )
    return agg.select(
        "user", "total_score", "days", F.col("_best.date").alias("best_date"), F.col("_best.score").alias("best_score")
    )


def account_hourly_peaks(snapshots: DataFrame, cfg: ReportConfig) -> DataFrame:
    """(date, user, peak_hour, peak_score, hours): each account's busiest crawl hour per recent date.

    From hourly engagement: the hour with the greatest score (the earliest
    among ties) and the number of hours with engagement, in one aggregation.
    """
    hourly = summaries.hourly_engagement(snapshots, cfg).withColumn("date", F.to_date("hour"))
    best = F.max(F.struct(F.col("score"), (-wall_seconds("hour")).alias("_t"), F.col("hour")))
    agg = hourly.groupBy("date", "user").agg(best.alias("_best"), F.count(F.lit(1)).alias("hours"))
    return agg.select(
        "date", "user", F.col("_best.hour").alias("peak_hour"), F.col("_best.score").alias("peak_score"), "hours"
    )


def comment_reply_ratio(snapshots: DataFrame, cfg: ReportConfig) -> DataFrame:
    """(user, post_time, comments, like_gain, reply_gain, replies_per_like) for every post's recent top-level comments.

    Each comment's gain is its last recent observation minus its first (in
    the order of the drill-down rates: crawl time, then like, then reply);
    a post's gains are their sums. The ratio is null when no like was gained.
    """
    obs = drilldown.comment_level_observations(snapshots, 1, drilldown.L1_METRICS, F.lit(cfg.recent_start))
    order = F.struct("crawler_time", "child_comment_like", "child_comment_reply")
    per_comment = obs.groupBy(*drilldown.POST_KEY, COMMENT_ID).agg(F.min(order).alias("_a"), F.max(order).alias("_b"))
    gains = per_comment.select(
        *drilldown.POST_KEY,
        (F.col("_b.child_comment_like") - F.col("_a.child_comment_like")).alias("_like"),
        (F.col("_b.child_comment_reply") - F.col("_a.child_comment_reply")).alias("_reply"),
    )
    per_post = gains.groupBy(*drilldown.POST_KEY).agg(
        F.count(F.lit(1)).alias("comments"),
        F.sum("_like").cast("bigint").alias("like_gain"),
        F.sum("_reply").cast("bigint").alias("reply_gain"),
    )
    ratio = F.when(F.col("like_gain") > 0, F.col("reply_gain") / F.col("like_gain"))
    return per_post.withColumn("replies_per_like", ratio)
