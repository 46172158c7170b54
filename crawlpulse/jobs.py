"""Entry points: each job reads the tables it needs from a folder of Parquet tables.

Every function takes ``(spark, data_dir)`` plus optional settings and returns
a lazy DataFrame. The only values brought to the driver are the crawl date
span and the short list of charted accounts. Without ``as_of`` a job reports
as of the latest local crawl date found in the snapshots, the dataset's
"today". Jobs that write tables write under ``out_dir``, by default a
``crawlpulse`` folder in the session's warehouse.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlpulse.config import ReportConfig
from crawlpulse.operators import eligibility, observations
from crawlpulse.plans import activity, drilldown, export, files, forecast, growth, lookups, publish, quality, rankings, revisions, summaries
from crawlpulse.sources.crawl_files import bind_lines, clean_crawl_rows, read_crawl_lines
from crawlpulse.sources.snapshots import (
    load_snapshots,
    read_clean_snapshots,
    read_raw_snapshots,
    table_path,
    write_clean_snapshots,
)


def crawl_span(snapshots: DataFrame) -> tuple[dt.date | None, dt.date | None]:
    """First and last local crawl date of the snapshots (one small aggregate)."""
    row = snapshots.agg(F.min("crawl_date").alias("lo"), F.max("crawl_date").alias("hi")).first()
    return row["lo"], row["hi"]


def report_config(snapshots: DataFrame, as_of: dt.date | None = None, **settings) -> ReportConfig:
    """Settings for a report; ``as_of`` defaults to the latest crawl date."""
    if as_of is None:
        as_of = crawl_span(snapshots)[1]
    if as_of is None:
        raise ValueError("no crawl date found in the snapshots; pass as_of")
    return ReportConfig(as_of=as_of, **settings)


def charted_accounts(spark: SparkSession, data_dir: str) -> list[str]:
    """Accounts the dashboard charts, in chart order (a fixed, short list)."""
    tracked = spark.read.parquet(table_path(data_dir, "tracked_accounts"))
    rows = (
        tracked.where(F.col("chart_order").isNotNull())
        .orderBy("chart_order")
        .select("account_code")
        .collect()
    )
    return [r[0] for r in rows]


def _setup(spark: SparkSession, data_dir: str, as_of, **settings):
    snaps = load_snapshots(spark, data_dir)
    return snaps, report_config(snaps, as_of, **settings)


# ---------------------------------------------------------------- eligibility and scores


def eligible_posts(spark, data_dir, as_of=None):
    """Posts open for interaction on each report date (created in the 30 days before it, aged by UTC date)."""
    snaps, cfg = _setup(spark, data_dir, as_of)
    return eligibility.eligible_posts(snaps, cfg).select("date", "user", "link", "post_time")


def eligible_comments(spark, data_dir, as_of=None):
    """Own comments open for interaction on each report date (aged by their local creation date)."""
    snaps, cfg = _setup(spark, data_dir, as_of)
    return eligibility.eligible_comments(snaps, cfg).select(
        "date", "user", "child_comment_comment_id", "child_comment_comment_time"
    )


def available_score(spark, data_dir, as_of=None):
    """Posts (w) and own comments (c) open per report date and account, scored s = 3w + 2c."""
    snaps, cfg = _setup(spark, data_dir, as_of)
    return summaries.available_score(snaps, cfg)


def available_score_local_aging(spark, data_dir, as_of=None):
    """The available score with posts aged by their local creation date instead of UTC."""
    snaps, cfg = _setup(spark, data_dir, as_of)
    return summaries.available_score(snaps, cfg.with_(post_age_zone=cfg.local_zone))


def available_score_wide(spark, data_dir, as_of=None):
    """The available score as the dashboard table: one row per date, w_/c_/s_ columns per charted account."""
    snaps, cfg = _setup(spark, data_dir, as_of)
    return summaries.available_score_wide(snaps, cfg, charted_accounts(spark, data_dir))


def available_score_history(spark, data_dir, as_of=None):
    """The available score for every date of the crawl span, not only the 31 report dates."""
    snaps = load_snapshots(spark, data_dir)
    first, last = crawl_span(snaps)
    cfg = ReportConfig(as_of=as_of or last, first_report=first)
    return summaries.available_score(snaps, cfg)


# ---------------------------------------------------------------- daily and hourly growth


def daily_post_deltas(spark, data_dir):
    """Every post's day-over-day counter growth over all history, before report-date and eligibility filters."""
    return summaries.daily_post_deltas(load_snapshots(spark, data_dir))


def daily_post_increase(spark, data_dir, as_of=None):
    """Daily like, comment and repost growth of each post open on the report date."""
    snaps, cfg = _setup(spark, data_dir, as_of)
    return summaries.daily_post_increase(snaps, cfg)


def daily_comment_increase(spark, data_dir, as_of=None):
    """Daily like and reply growth of each own comment open on the report date."""
    snaps, cfg = _setup(spark, data_dir, as_of)
    return summaries.daily_comment_increase(snaps, cfg)


def daily_engagement(spark, data_dir, as_of=None):
    """Engagement gained per report date and account: the five growth parts summed."""
    snaps, cfg = _setup(spark, data_dir, as_of)
    return summaries.daily_engagement(snaps, cfg)


def daily_engagement_breakdown(spark, data_dir, as_of=None):
    """Daily engagement per account split into post likes, comments, reposts, comment likes and replies."""
    snaps, cfg = _setup(spark, data_dir, as_of)
    return summaries.daily_engagement_breakdown(snaps, cfg)


def daily_engagement_wide(spark, data_dir, as_of=None):
    """Daily engagement as charted: one row per date, one score column per charted account."""
    snaps, cfg = _setup(spark, data_dir, as_of)
    return summaries.daily_engagement_wide(snaps, cfg, charted_accounts(spark, data_dir))


def daily_engagement_history(spark, data_dir, as_of=None):
    """Daily engagement for every date of the crawl span, as each day's report would have shown it."""
    snaps = load_snapshots(spark, data_dir)
    first, last = crawl_span(snaps)
    cfg = ReportConfig(as_of=as_of or last, first_report=first)
    return summaries.daily_engagement(snaps, cfg)


def daily_engagement_rolling_7d(spark, data_dir, as_of=None):
    """Engagement per account over the seven days ending each report date."""
    snaps, cfg = _setup(spark, data_dir, as_of)
    return summaries.daily_engagement_rolling(snaps, cfg, days=7)


def account_week_over_week(spark, data_dir, as_of=None):
    """Each account's engagement over the 7 days ending each report date against the 7 days before."""
    snaps, cfg = _setup(spark, data_dir, as_of)
    return summaries.week_over_week(snaps, cfg)


def hourly_post_increase(spark, data_dir, as_of=None):
    """Hour-over-hour growth of open posts over the recent eight days."""
    snaps, cfg = _setup(spark, data_dir, as_of)
    return summaries.hourly_post_increase(snaps, cfg)


def hourly_comment_increase(spark, data_dir, as_of=None):
    """Hour-over-hour growth of open own comments over the recent eight days."""
    snaps, cfg = _setup(spark, data_dir, as_of)
    return summaries.hourly_comment_increase(snaps, cfg)


def hourly_engagement(spark, data_dir, as_of=None):
    """Engagement gained per crawl hour and account over the recent eight days."""
    snaps, cfg = _setup(spark, data_dir, as_of)
    return summaries.hourly_engagement(snaps, cfg)


def hourly_engagement_breakdown(spark, data_dir, as_of=None):
    """Hourly engagement per account split into its five parts."""
    snaps, cfg = _setup(spark, data_dir, as_of)
    return summaries.hourly_engagement_breakdown(snaps, cfg)


def hourly_engagement_wide(spark, data_dir, as_of=None):
    """Hourly engagement as charted: one row per hour, one score column per charted account."""
    snaps, cfg = _setup(spark, data_dir, as_of)
    return summaries.hourly_engagement_wide(snaps, cfg, charted_accounts(spark, data_dir))


# ---------------------------------------------------------------- drill-downs


def _selections(spark, data_dir):
    return spark.read.parquet(table_path(data_dir, "post_selections"))


def post_series(spark, data_dir, as_of=None):
    """Every post's recent cumulative like, comment and repost counts at each crawl."""
    snaps, cfg = _setup(spark, data_dir, as_of)
    return drilldown.post_series(snaps, cfg)


def post_rate(spark, data_dir, as_of=None):
    """Every post's per-minute like, comment and repost growth between successive recent crawls."""
    snaps, cfg = _setup(spark, data_dir, as_of)
    return drilldown.post_rate(snaps, cfg)


def comment_l1_series(spark, data_dir, as_of=None):
    """Recent like and reply totals of each top-level comment, labelled per post, in long form."""
    snaps, cfg = _setup(spark, data_dir, as_of)
    return drilldown.comment_series(snaps, cfg, level=1)


def comment_l1_rate(spark, data_dir, as_of=None):
    """Per-minute like and reply growth of each recent top-level comment, in long form."""
    snaps, cfg = _setup(spark, data_dir, as_of)
    return drilldown.comment_rate(snaps, cfg, level=1)


def comment_l2_series(spark, data_dir, as_of=None):
    """Recent like totals of each nested comment, labelled per post."""
    snaps, cfg = _setup(spark, data_dir, as_of)
    return drilldown.comment_series(snaps, cfg, level=2)


def comment_l2_rate(spark, data_dir, as_of=None):
    """Per-minute like growth of each recent nested comment."""
    snaps, cfg = _setup(spark, data_dir, as_of)
    return drilldown.comment_rate(snaps, cfg, level=2)


def comment_labels(spark, data_dir, as_of=None):
    """The chart label (comment1, comment2, ...) of each post's recent top-level comments."""
    snaps, cfg = _setup(spark, data_dir, as_of)
    return drilldown.comment_labels(snaps, cfg)


def _recent_for_selections(spark, data_dir, recent_days):
    """Snapshots from the first crawl date that any selection looks at on, and the selections."""
    snaps, selections = load_snapshots(spark, data_dir), _selections(spark, data_dir)
    first = selections.agg(F.min("as_of")).first()[0]
    if first is not None:
        snaps = snaps.where(F.col("crawl_date") >= F.lit(first - dt.timedelta(days=recent_days)))
    return snaps, selections


def selection_post_series(spark, data_dir, recent_days=7):
    """For each dashboard selection, the selected post's counters over the eight days up to its report date."""
    return drilldown.selection_post_series(*_recent_for_selections(spark, data_dir, recent_days), recent_days)


def selection_post_rate(spark, data_dir, recent_days=7):
    """For each dashboard selection, the selected post's per-minute growth over its recent crawls."""
    return drilldown.selection_post_rate(*_recent_for_selections(spark, data_dir, recent_days), recent_days)


def selection_comment_l1_series(spark, data_dir, recent_days=7):
    """For each dashboard selection, the recent likes and replies of the post's top-level comments."""
    return drilldown.selection_comment_series(*_recent_for_selections(spark, data_dir, recent_days), 1, recent_days)


def selection_comment_l2_series(spark, data_dir, recent_days=7):
    """For each dashboard selection, the recent likes of the post's nested comments."""
    return drilldown.selection_comment_series(*_recent_for_selections(spark, data_dir, recent_days), 2, recent_days)


def selection_comment_l1_rate(spark, data_dir, recent_days=7):
    """For each dashboard selection, the per-minute growth of the post's recent top-level comments."""
    return drilldown.selection_comment_rate(*_recent_for_selections(spark, data_dir, recent_days), 1, recent_days)


def selection_comment_l2_rate(spark, data_dir, recent_days=7):
    """For each dashboard selection, the per-minute growth of the post's recent nested comments."""
    return drilldown.selection_comment_rate(*_recent_for_selections(spark, data_dir, recent_days), 2, recent_days)


def selection_overview(spark, data_dir):
    """For each dashboard selection, the post's links, comment counts by level and summary line."""
    snaps = load_snapshots(spark, data_dir)
    return lookups.selection_overview(snaps, _selections(spark, data_dir))


# ---------------------------------------------------------------- lookups


def list_accounts(spark, data_dir):
    """Every account code in the history, for the account picker."""
    return lookups.list_accounts(load_snapshots(spark, data_dir))


def active_posts(spark, data_dir, as_of=None):
    """Each account's posts crawled on the report date, for the post picker."""
    snaps, cfg = _setup(spark, data_dir, as_of)
    return lookups.active_posts(snaps, cfg)


def default_post(spark, data_dir, as_of=None):
    """Each account's preselected post: the earliest-created one crawled on the report date."""
    snaps, cfg = _setup(spark, data_dir, as_of)
    return lookups.default_post(snaps, cfg)


def post_links(spark, data_dir):
    """The distinct URLs seen for each post key (account, creation time)."""
    return lookups.post_links(load_snapshots(spark, data_dir))


def comment_level_counts(spark, data_dir):
    """Distinct own comments of each post per level over all history."""
    return lookups.comment_level_counts(load_snapshots(spark, data_dir))


def comment_summary(spark, data_dir):
    """The one-line comment summary shown beside each post."""
    return lookups.comment_summary(load_snapshots(spark, data_dir))


# ---------------------------------------------------------------- history, growth and quality


def post_dimension(spark, data_dir):
    """One row per post identity with its first and last crawl and number of crawls."""
    return quality.post_dimension(load_snapshots(spark, data_dir))


def comment_dimension(spark, data_dir):
    """One row per own comment identity with its link, level, time and first crawl."""
    return quality.comment_dimension(load_snapshots(spark, data_dir))


def post_observations(spark, data_dir):
    """Every distinct complete set of post counters seen at a crawl."""
    return observations.post_observations(load_snapshots(spark, data_dir))


def post_counter_deltas(spark, data_dir):
    """Every post's counter changes between consecutive crawls over all history."""
    return growth.post_counter_deltas(load_snapshots(spark, data_dir))


def comment_counter_deltas(spark, data_dir):
    """Every own comment's like and reply changes between consecutive crawls."""
    return growth.comment_counter_deltas(load_snapshots(spark, data_dir))


def comment_growth_summary(spark, data_dir):
    """Each own comment's first-to-last like and reply growth over all history."""
    return growth.comment_growth_summary(load_snapshots(spark, data_dir))


def post_first_day_growth(spark, data_dir):
    """Each post's counters at the last crawl of its creation day: what it gained on its first day."""
    return growth.post_first_day_growth(load_snapshots(spark, data_dir))


def post_growth_summary(spark, data_dir):
    """Each post's first-to-last like, comment and repost growth over all history."""
    return growth.post_growth_summary(load_snapshots(spark, data_dir))


def engagement_by_post_age(spark, data_dir):
    """What each account's posts gain at each age in days, to judge how long a post is worth watching."""
    return growth.engagement_by_post_age(load_snapshots(spark, data_dir))


def negative_growth_events(spark, data_dir):
    """Every consecutive-crawl drop of a cumulative counter (deleted likes, comments, reposts, replies)."""
    return growth.negative_growth_events(load_snapshots(spark, data_dir))


def daily_latest_post_counters(spark, data_dir):
    """Each post's counters at its last crawl of every local day."""
    return growth.daily_latest_post_counters(load_snapshots(spark, data_dir))


def hourly_latest_comment_counters(spark, data_dir):
    """Each own comment's counters at its last crawl of every hour."""
    return growth.hourly_latest_comment_counters(load_snapshots(spark, data_dir))


def post_crawl_gaps(spark, data_dir):
    """How regularly each post was crawled: crawls and the longest gap between them."""
    return quality.post_crawl_gaps(load_snapshots(spark, data_dir))


def conflicting_post_counters(spark, data_dir):
    """Crawls that report one post with more than one set of counters."""
    return quality.conflicting_post_counters(load_snapshots(spark, data_dir))


def links_with_many_creation_times(spark, data_dir):
    """Links recorded with more than one creation time."""
    return quality.links_with_many_creation_times(load_snapshots(spark, data_dir))


def posts_sharing_key(spark, data_dir):
    """Account and creation-time pairs shared by more than one link."""
    return quality.posts_sharing_key(load_snapshots(spark, data_dir))


def crawl_coverage_hourly(spark, data_dir):
    """Rows, posts and comments recorded per crawl hour, to spot collection gaps."""
    return quality.crawl_coverage_hourly(load_snapshots(spark, data_dir))


def account_daily_activity(spark, data_dir):
    """Posts, comments and crawls recorded per account and local crawl day."""
    return quality.account_daily_activity(load_snapshots(spark, data_dir))


def tracked_account_coverage(spark, data_dir, as_of=None):
    """Whether the crawler has covered every followed account since tracking began."""
    snaps, cfg = _setup(spark, data_dir, as_of)
    return quality.tracked_account_coverage(snaps, spark.read.parquet(table_path(data_dir, "tracked_accounts")), cfg.as_of)


def counter_change_history(spark, data_dir):
    """From when to when each post and own comment showed which counters."""
    return activity.counter_change_history(load_snapshots(spark, data_dir))


def engagement_by_weekday_hour(spark, data_dir):
    """At which hours of the week each account's engagement comes in."""
    return activity.engagement_by_weekday_hour(load_snapshots(spark, data_dir))


def forecast_post_likes(spark, data_dir, now=None):
    """How many likes each post under observation will reach; ``now`` defaults to six days before the last crawl date."""
    snaps = load_snapshots(spark, data_dir)
    now = now or dt.datetime.combine(report_config(snaps).as_of - dt.timedelta(days=6), dt.time())
    return forecast.forecast_post_likes(snaps, now)


def approx_daily_comments_seen(spark, data_dir):
    """HyperLogLog estimate of distinct own comments per account and crawl day."""
    return quality.approx_daily_comments_seen(load_snapshots(spark, data_dir))


def _raw(spark, data_dir):
    return read_raw_snapshots(spark, table_path(data_dir, "crawl_rows"))


def parse_failures(spark, data_dir):
    """For each parsed raw column, how many values are present and how many fail to parse."""
    return quality.parse_failures(_raw(spark, data_dir))


def account_code_map(spark, data_dir):
    """Every raw display name with its account code, exposing names that collide or vanish."""
    return quality.account_code_map(_raw(spark, data_dir))


def repeated_raw_rows(spark, data_dir):
    """Raw rows written more than once, with their copy count."""
    return quality.repeated_raw_rows(_raw(spark, data_dir))


# ---------------------------------------------------------------- rankings


def post_daily_engagement(spark, data_dir, as_of=None):
    """Each post's daily engagement gain: its own growth plus its own comments' growth."""
    snaps, cfg = _setup(spark, data_dir, as_of)
    return rankings.post_daily_engagement(snaps, cfg)


def top_posts_daily(spark, data_dir, as_of=None):
    """The three posts with the greatest daily gain per report date and account."""
    snaps, cfg = _setup(spark, data_dir, as_of)
    return rankings.top_posts_daily(snaps, cfg)


def trending_posts_hourly(spark, data_dir, as_of=None):
    """The five open posts with the greatest like gain in each recent hour."""
    snaps, cfg = _setup(spark, data_dir, as_of)
    return rankings.trending_posts_hourly(snaps, cfg)


def account_engagement_totals(spark, data_dir, as_of=None):
    """Each account's total engagement over the report dates, days with engagement and best day."""
    snaps, cfg = _setup(spark, data_dir, as_of)
    return rankings.account_engagement_totals(snaps, cfg)


def account_hourly_peaks(spark, data_dir, as_of=None):
    """Each account's crawl hour with the most engagement on every recent date."""
    snaps, cfg = _setup(spark, data_dir, as_of)
    return rankings.account_hourly_peaks(snaps, cfg)


def comment_reply_ratio(spark, data_dir, as_of=None):
    """Replies gained per like gained on each post's recent top-level comments."""
    snaps, cfg = _setup(spark, data_dir, as_of)
    return rankings.comment_reply_ratio(snaps, cfg)


def approx_rate_quantiles(spark, data_dir, as_of=None):
    """Approximate median and 90th percentile of each account's per-minute like growth."""
    snaps, cfg = _setup(spark, data_dir, as_of)
    return rankings.approx_rate_quantiles(snaps, cfg)


# ---------------------------------------------------------------- landed crawl files


def _lines(spark, data_dir):
    return read_crawl_lines(spark, table_path(data_dir, "crawl_files"))


def clean_crawl_files(spark, data_dir):
    """The cleaned rows of all landed crawl files, each read by its own header."""
    return clean_crawl_rows(bind_lines(_lines(spark, data_dir)))


def daily_engagement_revisions(spark, data_dir, as_of=None):
    """How far each day's engagement changed after its first full report, as crawl lines landed late."""
    rows = clean_crawl_rows(bind_lines(_lines(spark, data_dir)), keys=("landed_at",))
    return revisions.daily_engagement_revisions(rows, report_config(rows, as_of))


def late_lines(spark, data_dir):
    """Per landed crawl file: data lines, readable lines and lines from an earlier day."""
    return files.late_lines(_lines(spark, data_dir))


def file_header_report(spark, data_dir):
    """Per landed crawl file: its header, whether it is standard or complete, and malformed lines."""
    return files.file_header_report(_lines(spark, data_dir))


def redelivered_files(spark, data_dir):
    """Crawl files that landed again as exact copies of an earlier file."""
    return files.redelivered_files(_lines(spark, data_dir))


# ---------------------------------------------------------------- jobs that write tables


def output_root(spark: SparkSession) -> str:
    """Default folder for written tables: ``crawlpulse`` under the session's warehouse."""
    warehouse = spark.conf.get("spark.sql.warehouse.dir")
    return f"{warehouse.rstrip('/')}/crawlpulse"


def _output_folder(spark, data_dir, out_dir, name):
    """Where a job writes table ``name``; without ``out_dir``, each ``data_dir`` has a folder of its own."""
    own = hashlib.sha256(data_dir.rstrip("/").encode()).hexdigest()[:16]
    return f"{(out_dir or f'{output_root(spark)}/{own}').rstrip('/')}/{name}"


def clean_snapshots(spark, data_dir, out_dir=None):
    """Write the clean snapshot table partitioned by crawl date; return it as read back."""
    path = _output_folder(spark, data_dir, out_dir, "snapshots")
    write_clean_snapshots(load_snapshots(spark, data_dir), path)
    return read_clean_snapshots(spark, path)


def quarantine_rows(spark, data_dir, out_dir=None):
    """Write raw rows holding unparseable fields to their own table; return it as read back."""
    path = _output_folder(spark, data_dir, out_dir, "quarantine")
    quality.quarantine_rows(_raw(spark, data_dir)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def publish_summaries(spark, data_dir, as_of=None, out_dir=None):
    """Write the clean table and the summary bundle for ``as_of``; return the manifest of rows written."""
    snaps, cfg = _setup(spark, data_dir, as_of)
    return publish.publish_summaries(spark, snaps, cfg, _output_folder(spark, data_dir, out_dir, "summaries"))


def publish_dated_reports(spark, data_dir, as_of=None, out_dir=None, days=7):
    """Publish the summaries for each of the last ``days`` report dates, each as it stood on its date."""
    snaps, cfg = _setup(spark, data_dir, as_of)
    reports = [cfg.with_(as_of=cfg.as_of - dt.timedelta(days=d)) for d in reversed(range(days))]
    return publish.publish_dated_reports(spark, snaps, reports, _output_folder(spark, data_dir, out_dir, "reports"))


def carry_counter_baselines(spark, data_dir, as_of=None, out_dir=None):
    """Every post's and own comment's last counters before the report window, from which the report then starts."""
    snaps, cfg = _setup(spark, data_dir, as_of)
    return publish.carry_baselines(spark, snaps, cfg, _output_folder(spark, data_dir, out_dir, "baselines"))


def publish_post_pages(spark, data_dir, out_dir=None):
    """Write the single-post page of every selection as seven tables; return how many rows each selection has in each."""
    out = _output_folder(spark, data_dir, out_dir, "post_pages")
    return publish.publish_post_pages(spark, load_snapshots(spark, data_dir), _selections(spark, data_dir), out)


def consolidate_snapshots(spark, data_dir, out_dir=None):
    """Merge the snapshot history and all landed crawl files into one clean table without repeated rows."""
    out = _output_folder(spark, data_dir, out_dir, "history")
    return publish.consolidate_snapshots(spark, load_snapshots(spark, data_dir), _lines(spark, data_dir), out)


def accept_crawl_files(spark, data_dir, out_dir=None):
    """Decide for each landed crawl file whether to take it in, and load the accepted ones."""
    return publish.load_accepted_files(spark, _lines(spark, data_dir), _output_folder(spark, data_dir, out_dir, "accepted_files"))


def export_dashboard_csv(spark, data_dir, out_dir=None):
    """Write the merged snapshot history as one CSV file for older dashboards; return its lines without the header."""
    out = _output_folder(spark, data_dir, out_dir, f"export-{uuid.uuid4().hex[:12]}")
    merged = publish.consolidate_snapshots(spark, load_snapshots(spark, data_dir), _lines(spark, data_dir), out)
    export.write_csv(spark, merged, f"{out}/snapshots.csv")
    return merged.select(export.csv_line(merged).alias("line"))
