"""Observations: one entity's counters at one crawl.

Snapshot rows repeat a post's counters on every comment row of a crawl, so the
raw rows of a busy post are many times its observations. Every function here
projects first and then takes rows distinct; Spark runs the distinct as a
map-side partial aggregation, so a post with a huge number of rows is reduced
to its (few) distinct observations before anything is shuffled by entity.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crawlpulse.functions import is_present

POST_METRICS = ("like", "comment", "forward")
COMMENT_METRICS = ("child_comment_like", "child_comment_reply")
COMMENT_ID = "child_comment_comment_id"
COMMENT_TIME = "child_comment_comment_time"


def all_present(*cols: str) -> Column:
    """True when none of ``cols`` is null."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


def has_comment(df: DataFrame) -> Column:
    """Rows that carry a comment: an id that is neither null nor ''."""
    return is_present(df[COMMENT_ID])


def post_observations(snapshots: DataFrame) -> DataFrame:
    """Complete post observations: distinct (user, link, post_time, crawler_time, counters).

    Rows missing any of the seven fields are dropped; comment fields are
    ignored. Conflicting counters reported at one crawl stay as separate rows.
    """
    cols = ("user", "link", "post_time", "crawler_time", *POST_METRICS)
    return snapshots.where(all_present(*cols)).select(*cols).distinct()


def comment_observations(snapshots: DataFrame, distinct: bool = True) -> DataFrame:
    """Own-comment observations for engagement: (user, crawler_time, id, time, like, reply).

    Rows need a comment id, an account, a crawl time and a like count. A
    missing reply count reads as 0, which shows later as a dip and a rebound.
    Where repeats do no harm, ``distinct=False`` saves a step.
    """
    cond = has_comment(snapshots) & all_present("user", "crawler_time", "child_comment_like")
    found = snapshots.where(cond).select("user", "crawler_time", COMMENT_ID, COMMENT_TIME, *COMMENT_METRICS)
    found = found.distinct() if distinct else found
    return found.withColumn("child_comment_reply", F.coalesce(F.col("child_comment_reply"), F.lit(0).cast("bigint")))
