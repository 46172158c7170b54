"""Drill-down time series of posts and their own comments.

The dashboard draws these for one selected post. Here every function runs for
all posts at once, keyed by the post's (user, post_time), which makes each a
distributed job; a single post is a filter on the result and Catalyst pushes
it into the scan. Selections made on the dashboard are joined in by
``selection_*`` functions; each selection carries its own report date, and
its recent window is the ``recent_days`` before it.

Recent means crawled on local date ``as_of - recent_days`` or later, with no
upper bound. Windows partition by post or comment after observations are
made distinct, so they hold one row per crawl.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crawlpulse.config import ReportConfig
from crawlpulse.functions import is_present, local_date, parse_local_time
from crawlpulse.operators.deltas import rate_per_minute
from crawlpulse.operators.observations import COMMENT_ID, POST_METRICS, all_present
from crawlpulse.operators.reshape import label_comments, label_ids, unpivot_actions

POST_KEY = ("user", "post_time")
L1_METRICS = ("child_comment_like", "child_comment_reply")
L2_METRICS = ("child_comment_like",)
#: A post's rows are dealt over so many tasks where they meet the selections.
PARTS = 16


def _recent_since(start: Column) -> Column:
    """Crawled on local date ``start`` or later; on ``crawl_date`` so partitions are pruned."""
    return F.col("crawl_date") >= start


def one_post(df: DataFrame, user: str, post_time: str) -> DataFrame:
    """Rows of one post: its account code and its creation time given as text.

    The time is parsed like the snapshots' (``y-M-d H:m[:s]``) and compared as
    a timestamp literal, which Spark pushes into the scan of a clean table.
    Text that does not parse selects nothing.
    """
    return df.where((F.col("user") == F.lit(user)) & (F.col("post_time") == parse_local_time(F.lit(post_time))))


def sort_series(df: DataFrame, *keys: str) -> DataFrame:
    """Order a small final result for display: ascending keys, nulls last."""
    return df.orderBy(*[F.asc_nulls_last(k) for k in keys])


def post_series(snapshots: DataFrame, cfg: ReportConfig) -> DataFrame:
    """(user, post_time, crawler_time, like, comment, forward): recent complete post counters."""
    cols = (*POST_KEY, "crawler_time", *POST_METRICS)
    return (
        snapshots.where(all_present(*cols) & _recent_since(F.lit(cfg.recent_start)))
        .select(*cols)
        .distinct()
    )


def post_rate(snapshots: DataFrame, cfg: ReportConfig) -> DataFrame:
    """(user, post_time, crawler_time, like, comment, forward): per-minute growth between recent crawls."""
    series = post_series(snapshots, cfg)
    rates = rate_per_minute(series, POST_KEY, ["crawler_time", *POST_METRICS], POST_METRICS)
    return rates.select(*POST_KEY, "crawler_time", *POST_METRICS)


def comment_level_observations(
    snapshots: DataFrame, level: int, metrics: tuple[str, ...], recent_start: Column
) -> DataFrame:
    """Distinct recent (user, post_time, id, crawler_time, metrics) of own comments at ``level``.

    Observations missing any of ``metrics`` are dropped.
    """
    cond = (
        (F.col("child_comment_level") == level)
        & is_present(snapshots[COMMENT_ID])
        & all_present(*POST_KEY, "crawler_time", *metrics)
        & _recent_since(recent_start)
    )
    return snapshots.where(cond).select(*POST_KEY, COMMENT_ID, "crawler_time", *metrics).distinct()


def comment_series(snapshots: DataFrame, cfg: ReportConfig, level: int) -> DataFrame:
    """(user, post_time, crawler_time, comment, action, value): recent comment totals in long form.

    Level 1 gives a ``like`` and a ``reply`` row per observation; level 2
    gives only ``like``. Comments are labelled per post in id text order.
    """
    metrics = L1_METRICS if level == 1 else L2_METRICS
    obs = comment_level_observations(snapshots, level, metrics, F.lit(cfg.recent_start))
    labelled = label_comments(obs, POST_KEY)
    long = unpivot_actions(labelled, [*POST_KEY, "crawler_time", "comment"], metrics, "value")
    return long.select(*POST_KEY, "crawler_time", "comment", "action", "value")


def comment_rate(snapshots: DataFrame, cfg: ReportConfig, level: int) -> DataFrame:
    """(user, post_time, crawler_time, comment, action, increase): per-minute comment growth.

    Labels number only the comments that keep at least one rate row, so
    they can differ from ``comment_series``.
    """
    metrics = L1_METRICS if level == 1 else L2_METRICS
    obs = comment_level_observations(snapshots, level, metrics, F.lit(cfg.recent_start))
    rates = rate_per_minute(obs, [*POST_KEY, COMMENT_ID], ["crawler_time", *metrics], metrics)
    labelled = label_comments(rates, POST_KEY)
    long = unpivot_actions(labelled, [*POST_KEY, "crawler_time", "comment"], metrics, "increase")
    return long.select(*POST_KEY, "crawler_time", "comment", "action", "increase")


def comment_labels(snapshots: DataFrame, cfg: ReportConfig) -> DataFrame:
    """(user, post_time, id, comment): the label each recent top-level comment gets in the charts."""
    obs = comment_level_observations(snapshots, 1, L1_METRICS, F.lit(cfg.recent_start))
    ids = obs.select(*POST_KEY, COMMENT_ID).distinct()
    return label_comments(ids, POST_KEY).select(*POST_KEY, COMMENT_ID, "comment")


# ---------------------------------------------------------------- dashboard selections


def selection_keys(selections: DataFrame) -> DataFrame:
    """Selections with their post key: the account code as entered and the parsed creation time."""
    return selections.select(
        "selection_id",
        F.col("user").alias("_sel_user"),
        parse_local_time(F.col("post_time").cast("string")).alias("_sel_time"),
        F.col("as_of").alias("_sel_as_of"),
    )


def of_selected_posts(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Rows of posts that some selection picks; the rows of one post meet the keys in ``PARTS`` tasks."""
    wanted = keys.select(F.col("_sel_user").alias("user"), F.col("_sel_time").alias("post_time")).distinct()
    wanted = wanted.withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))))
    parted = df.withColumn("_part", F.pmod(F.xxhash64(*df.columns), F.lit(PARTS)).cast("int"))
    return parted.join(wanted, [*POST_KEY, "_part"], "left_semi").select(*df.columns)


def selected_snapshots(snapshots: DataFrame, selections: DataFrame) -> DataFrame:
    """All snapshot rows of the posts that some selection picks."""
    return of_selected_posts(snapshots, selection_keys(selections))


SELECTION_GROUP = ("_sel_user", "_sel_time", "_sel_as_of")


def _selection_groups(keys: DataFrame) -> DataFrame:
    """Distinct (post key, report date) among the selections.

    Selections of one post on one report date show the same series, so the
    work is done once per group and handed to each selection at the end.
    """
    return keys.select(*SELECTION_GROUP).where(F.col("_sel_time").isNotNull()).distinct()


def _recent_selected(observations: DataFrame, keys: DataFrame, recent_days: int) -> DataFrame:
    """Each observation of a selected post, once per (post, report date) group, cut to the group's recent crawls.

    The keys are repeated for each of ``PARTS`` parts of a post's crawls, so even
    the observations of one viral post meet them in several tasks.
    """
    groups = _selection_groups(keys).withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))))
    df = observations.withColumn("_part", F.pmod(F.xxhash64("crawler_time"), F.lit(PARTS)).cast("int"))
    cond = (
        (df["user"] == groups["_sel_user"])
        & (df["post_time"] == groups["_sel_time"])
        & (df["_part"] == groups["_part"])
        & (local_date(df["crawler_time"]) >= F.date_sub(groups["_sel_as_of"], recent_days))
    )
    return df.join(groups, cond, "inner")


def _crawled_for(keys: DataFrame, recent_days: int) -> Column:
    """Rows crawled recently enough for the earliest report date selected.

    That date is looked up first, so that a clean table reads only the partitions
    from then on.
    """
    first = keys.agg(F.min("_sel_as_of")).first()[0]
    return F.lit(False) if first is None else _recent_since(F.lit(first - dt.timedelta(days=recent_days)))


def _to_selections(per_group: DataFrame, keys: DataFrame) -> DataFrame:
    """Hand each group's rows to every selection in the group."""
    return per_group.join(keys, list(SELECTION_GROUP), "inner")


def _group_post_series(snapshots: DataFrame, keys: DataFrame, recent_days: int) -> DataFrame:
    cols = (*POST_KEY, "crawler_time", *POST_METRICS)
    obs = snapshots.where(all_present(*cols) & _crawled_for(keys, recent_days)).select(*cols).distinct()
    return _recent_selected(obs, keys, recent_days).select(
        *SELECTION_GROUP, "crawler_time", *POST_METRICS
    )


def selection_post_series(snapshots: DataFrame, selections: DataFrame, recent_days: int = 7) -> DataFrame:
    """(selection_id, crawler_time, like, comment, forward): the selected post's recent counters."""
    keys = selection_keys(selections)
    series = _group_post_series(snapshots, keys, recent_days)
    return _to_selections(series, keys).select("selection_id", "crawler_time", *POST_METRICS)


def selection_post_rate(snapshots: DataFrame, selections: DataFrame, recent_days: int = 7) -> DataFrame:
    """(selection_id, crawler_time, like, comment, forward): the selected post's per-minute growth."""
    keys = selection_keys(selections)
    series = _group_post_series(snapshots, keys, recent_days)
    rates = rate_per_minute(series, list(SELECTION_GROUP), ["crawler_time", *POST_METRICS], POST_METRICS)
    return _to_selections(rates, keys).select("selection_id", "crawler_time", *POST_METRICS)


def _selected_comments(snapshots: DataFrame, keys: DataFrame, level: int, recent_days: int) -> DataFrame:
    """Distinct observations of own comments at ``level`` under the selected posts, each comment's rows in one partition.

    The number of partitions is fixed: Spark would merge them by the size of
    these rows, though each becomes a row for every selection of its post.
    """
    metrics = L1_METRICS if level == 1 else L2_METRICS
    cond = (
        (F.col("child_comment_level") == level)
        & is_present(F.col(COMMENT_ID))
        & all_present(*POST_KEY, "crawler_time", *metrics)
        & _crawled_for(keys, recent_days)
    )
    rows = snapshots.where(cond).select(*POST_KEY, COMMENT_ID, "crawler_time", *metrics)
    parts = int(snapshots.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return of_selected_posts(rows, keys).repartition(parts, *POST_KEY, COMMENT_ID).distinct()


def _comments_to_selections(rows: DataFrame, keys: DataFrame, recent_days: int, metrics: tuple[str, ...], value_name: str) -> DataFrame:
    """Label the comment rows of each post and hand them to its selections, in long form.

    A selection gets the rows whose date ``_seen`` lies in its recent window, and
    its labels number the comments of those rows. Rows are repeated for
    selections last, from lists of their ids.
    """
    wanted = keys.select(
        F.col("_sel_user").alias("user"),
        F.col("_sel_time").alias("post_time"),
        F.date_sub("_sel_as_of", recent_days).alias("_start"),
        "selection_id",
    )
    lists = wanted.groupBy(*POST_KEY, "_start").agg(F.collect_list("selection_id").alias("_ids"))
    # This asks for the same rows and columns as the join below, so Spark reads the snapshots once for both.
    rows = rows.where(F.col("_seen").isNotNull())
    latest = F.max(F.struct("_seen", "crawler_time", *metrics))
    last = rows.groupBy(*POST_KEY, COMMENT_ID).agg(latest["_seen"].alias("_last"))
    starts = wanted.select(*POST_KEY, "_start").distinct()
    shown = last.join(starts, list(POST_KEY)).where(F.col("_last") >= F.col("_start")).drop("_last")
    labels = label_ids(shown, [*POST_KEY, "_start"]).join(lists, [*POST_KEY, "_start"])
    # Merged where the rows lie; broadcasting them would leave the whole result to the tasks of the labels.
    labelled = rows.join(labels.hint("merge"), [*POST_KEY, COMMENT_ID]).where(F.col("_seen") >= F.col("_start"))
    long = unpivot_actions(labelled, ["_ids", "crawler_time", "comment"], metrics, value_name)
    return long.select(F.explode("_ids").alias("selection_id"), "crawler_time", "comment", "action", value_name)


def selection_comment_series(
    snapshots: DataFrame, selections: DataFrame, level: int, recent_days: int = 7
) -> DataFrame:
    """(selection_id, crawler_time, comment, action, value): the selected post's comment totals at ``level``."""
    keys = selection_keys(selections)
    metrics = L1_METRICS if level == 1 else L2_METRICS
    rows = _selected_comments(snapshots, keys, level, recent_days).withColumn("_seen", local_date(F.col("crawler_time")))
    return _comments_to_selections(rows, keys, recent_days, metrics, "value")


def selection_comment_rate(snapshots: DataFrame, selections: DataFrame, level: int, recent_days: int = 7) -> DataFrame:
    """(selection_id, crawler_time, comment, action, increase): the selected post's comment growth at ``level``.

    Growth is computed once per comment. It counts for a selection if the crawl
    before lies in its recent window too.
    """
    keys = selection_keys(selections)
    metrics = L1_METRICS if level == 1 else L2_METRICS
    obs = _selected_comments(snapshots, keys, level, recent_days)
    rates = rate_per_minute(obs, [*POST_KEY, COMMENT_ID], ["crawler_time", *metrics], metrics, prev_time="_previous")
    rows = rates.withColumn("_seen", local_date(F.col("_previous"))).drop("_previous")
    return _comments_to_selections(rows, keys, recent_days, metrics, "increase")
