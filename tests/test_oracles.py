"""Every query with an SQL statement of its result matches DuckDB on the same tables.

Run on the 0.01 scale tables and on the small copy whose rows carry extra
nulls, repeated rows and repeated keys.
"""

from __future__ import annotations

import pytest

from crawlpulse import jobs
from crawlpulse.plans import drilldown_sql, quality_sql, summaries_sql
from tests.conftest import assert_same_rows, data_dir, duck

CASES = {
    "eligible_posts": (jobs.eligible_posts, summaries_sql.ELIGIBLE_POSTS_SQL),
    "eligible_comments": (jobs.eligible_comments, summaries_sql.ELIGIBLE_COMMENTS_SQL),
    "available_score": (jobs.available_score, summaries_sql.AVAILABLE_SCORE_SQL),
    "available_score_local_aging": (jobs.available_score_local_aging, summaries_sql.AVAILABLE_SCORE_LOCAL_AGING_SQL),
    "available_score_history": (jobs.available_score_history, summaries_sql.AVAILABLE_SCORE_HISTORY_SQL),
    "available_score_wide": (jobs.available_score_wide, summaries_sql.AVAILABLE_SCORE_WIDE_SQL),
    "daily_post_deltas": (jobs.daily_post_deltas, summaries_sql.DAILY_POST_DELTAS_SQL),
    "daily_post_increase": (jobs.daily_post_increase, summaries_sql.DAILY_POST_INCREASE_SQL),
    "daily_comment_increase": (jobs.daily_comment_increase, summaries_sql.DAILY_COMMENT_INCREASE_SQL),
    "daily_engagement": (jobs.daily_engagement, summaries_sql.DAILY_ENGAGEMENT_SQL),
    "daily_engagement_breakdown": (jobs.daily_engagement_breakdown, summaries_sql.DAILY_ENGAGEMENT_BREAKDOWN_SQL),
    "daily_engagement_wide": (jobs.daily_engagement_wide, summaries_sql.DAILY_ENGAGEMENT_WIDE_SQL),
    "daily_engagement_history": (jobs.daily_engagement_history, summaries_sql.DAILY_ENGAGEMENT_HISTORY_SQL),
    "daily_engagement_rolling_7d": (jobs.daily_engagement_rolling_7d, summaries_sql.DAILY_ENGAGEMENT_ROLLING_7D_SQL),
    "hourly_post_increase": (jobs.hourly_post_increase, summaries_sql.HOURLY_POST_INCREASE_SQL),
    "hourly_comment_increase": (jobs.hourly_comment_increase, summaries_sql.HOURLY_COMMENT_INCREASE_SQL),
    "hourly_engagement": (jobs.hourly_engagement, summaries_sql.HOURLY_ENGAGEMENT_SQL),
    "hourly_engagement_breakdown": (jobs.hourly_engagement_breakdown, summaries_sql.HOURLY_ENGAGEMENT_BREAKDOWN_SQL),
    "hourly_engagement_wide": (jobs.hourly_engagement_wide, summaries_sql.HOURLY_ENGAGEMENT_WIDE_SQL),
    "post_daily_engagement": (jobs.post_daily_engagement, summaries_sql.POST_DAILY_ENGAGEMENT_SQL),
    "top_posts_daily": (jobs.top_posts_daily, summaries_sql.TOP_POSTS_DAILY_SQL),
    "trending_posts_hourly": (jobs.trending_posts_hourly, summaries_sql.TRENDING_POSTS_HOURLY_SQL),
    "post_series": (jobs.post_series, drilldown_sql.POST_SERIES_SQL),
    "post_rate": (jobs.post_rate, drilldown_sql.POST_RATE_SQL),
    "comment_l1_series": (jobs.comment_l1_series, drilldown_sql.COMMENT_L1_SERIES_SQL),
    "comment_l1_rate": (jobs.comment_l1_rate, drilldown_sql.COMMENT_L1_RATE_SQL),
    "comment_l2_series": (jobs.comment_l2_series, drilldown_sql.COMMENT_L2_SERIES_SQL),
    "comment_l2_rate": (jobs.comment_l2_rate, drilldown_sql.COMMENT_L2_RATE_SQL),
    "comment_labels": (jobs.comment_labels, drilldown_sql.COMMENT_LABELS_SQL),
    "selection_post_series": (jobs.selection_post_series, drilldown_sql.SELECTION_POST_SERIES_SQL),
    "selection_post_rate": (jobs.selection_post_rate, drilldown_sql.SELECTION_POST_RATE_SQL),
    "selection_comment_l1_rate": (jobs.selection_comment_l1_rate, drilldown_sql.SELECTION_COMMENT_L1_RATE_SQL),
    "selection_overview": (jobs.selection_overview, drilldown_sql.SELECTION_OVERVIEW_SQL),
    "list_accounts": (jobs.list_accounts, drilldown_sql.LIST_ACCOUNTS_SQL),
    "active_posts": (jobs.active_posts, drilldown_sql.ACTIVE_POSTS_SQL),
    "default_post": (jobs.default_post, drilldown_sql.DEFAULT_POST_SQL),
    "post_links": (jobs.post_links, drilldown_sql.POST_LINKS_SQL),
    "comment_level_counts": (jobs.comment_level_counts, drilldown_sql.COMMENT_LEVEL_COUNTS_SQL),
    "comment_summary": (jobs.comment_summary, drilldown_sql.COMMENT_SUMMARY_SQL),
    "clean_snapshots": (jobs.clean_snapshots, quality_sql.CLEAN_SNAPSHOTS_SQL),
    "post_dimension": (jobs.post_dimension, quality_sql.POST_DIMENSION_SQL),
    "comment_dimension": (jobs.comment_dimension, quality_sql.COMMENT_DIMENSION_SQL),
    "post_observations": (jobs.post_observations, quality_sql.POST_OBSERVATIONS_SQL),
    "crawl_coverage_hourly": (jobs.crawl_coverage_hourly, quality_sql.CRAWL_COVERAGE_HOURLY_SQL),
    "account_daily_activity": (jobs.account_daily_activity, quality_sql.ACCOUNT_DAILY_ACTIVITY_SQL),
    "conflicting_post_counters": (jobs.conflicting_post_counters, quality_sql.CONFLICTING_POST_COUNTERS_SQL),
    "links_with_many_creation_times": (
        jobs.links_with_many_creation_times,
        quality_sql.LINKS_WITH_MANY_CREATION_TIMES_SQL,
    ),
    "posts_sharing_key": (jobs.posts_sharing_key, quality_sql.POSTS_SHARING_KEY_SQL),
    "post_crawl_gaps": (jobs.post_crawl_gaps, quality_sql.POST_CRAWL_GAPS_SQL),
    "parse_failures": (jobs.parse_failures, quality_sql.PARSE_FAILURES_SQL),
    "quarantine_rows": (jobs.quarantine_rows, quality_sql.QUARANTINE_ROWS_SQL),
    "account_code_map": (jobs.account_code_map, quality_sql.ACCOUNT_CODE_MAP_SQL),
    "repeated_raw_rows": (jobs.repeated_raw_rows, quality_sql.REPEATED_RAW_ROWS_SQL),
    "post_counter_deltas": (jobs.post_counter_deltas, quality_sql.POST_COUNTER_DELTAS_SQL),
    "comment_counter_deltas": (jobs.comment_counter_deltas, quality_sql.COMMENT_COUNTER_DELTAS_SQL),
    "post_growth_summary": (jobs.post_growth_summary, quality_sql.POST_GROWTH_SUMMARY_SQL),
    "comment_growth_summary": (jobs.comment_growth_summary, quality_sql.COMMENT_GROWTH_SUMMARY_SQL),
    "post_first_day_growth": (jobs.post_first_day_growth, quality_sql.POST_FIRST_DAY_GROWTH_SQL),
    "account_engagement_totals": (jobs.account_engagement_totals, summaries_sql.ACCOUNT_ENGAGEMENT_TOTALS_SQL),
    "account_hourly_peaks": (jobs.account_hourly_peaks, summaries_sql.ACCOUNT_HOURLY_PEAKS_SQL),
    "account_week_over_week": (jobs.account_week_over_week, summaries_sql.ACCOUNT_WEEK_OVER_WEEK_SQL),
    "comment_reply_ratio": (jobs.comment_reply_ratio, drilldown_sql.COMMENT_REPLY_RATIO_SQL),
    "counter_change_history": (jobs.counter_change_history, quality_sql.COUNTER_CHANGE_HISTORY_SQL),
    "engagement_by_weekday_hour": (jobs.engagement_by_weekday_hour, quality_sql.ENGAGEMENT_BY_WEEKDAY_HOUR_SQL),
    "negative_growth_events": (jobs.negative_growth_events, quality_sql.NEGATIVE_GROWTH_EVENTS_SQL),
    "daily_latest_post_counters": (jobs.daily_latest_post_counters, quality_sql.DAILY_LATEST_POST_COUNTERS_SQL),
    "hourly_latest_comment_counters": (
        jobs.hourly_latest_comment_counters,
        quality_sql.HOURLY_LATEST_COMMENT_COUNTERS_SQL,
    ),
}

FOLDERS = ("sf0.01", "odd")


@pytest.fixture(scope="module", params=FOLDERS)
def folder(request):
    return request.param


@pytest.fixture(scope="module")
def con(folder):
    return duck(data_dir(folder))


@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_sql(spark, folder, con, name):
    job, sql = CASES[name]
    assert_same_rows(job(spark, data_dir(folder)), con, sql)
