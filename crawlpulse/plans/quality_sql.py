"""Quality, coverage and growth reports stated in DuckDB SQL, as an independent check."""

from __future__ import annotations

from crawlpulse.sources.snapshots_sql import NUMBER_RE, TIME_RE, with_clean

CLEAN_SNAPSHOTS_SQL = with_clean("SELECT * FROM clean")

POST_DIMENSION_SQL = with_clean(
    """SELECT "user", link, post_time, min(crawler_time) AS first_crawl, max(crawler_time) AS last_crawl,
              count(DISTINCT crawler_time) AS crawls FROM clean GROUP BY ALL"""
)

COMMENT_DIMENSION_SQL = with_clean(
    """SELECT "user", link, child_comment_comment_id, child_comment_level, child_comment_comment_time,
              min(crawler_time) AS first_crawl FROM clean
       WHERE child_comment_comment_id IS NOT NULL AND child_comment_comment_id <> '' GROUP BY ALL"""
)

POST_OBSERVATIONS_SQL = with_clean(
    """SELECT DISTINCT "user", link, post_time, crawler_time, "like", "comment", forward FROM clean
       WHERE "user" IS NOT NULL AND link IS NOT NULL AND post_time IS NOT NULL AND crawler_time IS NOT NULL
         AND "like" IS NOT NULL AND "comment" IS NOT NULL AND forward IS NOT NULL"""
)

CRAWL_COVERAGE_HOURLY_SQL = with_clean(
    """SELECT date_trunc('hour', crawler_time) AS hour, count(*) AS rows,
              count(DISTINCT ("user", link)) AS posts,
              count(DISTINCT CASE WHEN child_comment_comment_id <> '' THEN ("user", child_comment_comment_id) END)
                AS comments
       FROM clean WHERE crawler_time IS NOT NULL GROUP BY ALL"""
)

ACCOUNT_DAILY_ACTIVITY_SQL = with_clean(
    """SELECT CAST(crawler_time AS DATE) AS crawl_date, "user", count(DISTINCT link) AS posts,
              count(DISTINCT CASE WHEN child_comment_comment_id <> '' THEN child_comment_comment_id END) AS comments,
              count(DISTINCT (link, crawler_time)) AS crawls
       FROM clean WHERE crawler_time IS NOT NULL GROUP BY ALL"""
)

CONFLICTING_POST_COUNTERS_SQL = with_clean(
    """SELECT "user", link, crawler_time, count(*) AS versions, min("like") AS like_min, max("like") AS like_max
       FROM (SELECT DISTINCT "user", link, crawler_time, "like", "comment", forward FROM clean
             WHERE "user" IS NOT NULL AND link IS NOT NULL AND crawler_time IS NOT NULL
               AND "like" IS NOT NULL AND "comment" IS NOT NULL AND forward IS NOT NULL)
       GROUP BY ALL HAVING count(*) > 1"""
)

LINKS_WITH_MANY_CREATION_TIMES_SQL = with_clean(
    """SELECT "user", link, count(DISTINCT post_time) AS post_times, min(post_time) AS first_post_time,
              max(post_time) AS last_post_time FROM clean GROUP BY ALL HAVING count(DISTINCT post_time) > 1"""
)

POSTS_SHARING_KEY_SQL = with_clean(
    """SELECT "user", post_time, CAST(count(DISTINCT link) AS BIGINT) AS n_links, list_sort(list(DISTINCT link)) AS links
       FROM clean WHERE post_time IS NOT NULL GROUP BY ALL HAVING count(DISTINCT link) > 1"""
)

POST_CRAWL_GAPS_SQL = with_clean(
    """SELECT "user", link, count(crawler_time) AS crawls, min(crawler_time) AS first_crawl,
              max(crawler_time) AS last_crawl, max(gap) / 60.0 AS max_gap_minutes
       FROM (SELECT "user", link, crawler_time,
                    date_diff('second', lag(crawler_time) OVER (PARTITION BY "user", link ORDER BY crawler_time),
                              crawler_time) AS gap
             FROM (SELECT DISTINCT "user", link, crawler_time FROM clean))
       GROUP BY ALL"""
)

_PARSED = (
    ("crawler_time", "time"),
    ("post_time", "time"),
    ("like", "number"),
    ("comment", "number"),
    ("forward", "number"),
    ("child_comment_level", "number"),
    ("child_comment_comment_time", "time"),
    ("child_comment_like", "number"),
    ("child_comment_reply", "number"),
)


def _fails(col: str, kind: str) -> str:
    q = f'"{col}"'
    if kind == "time":
        ok = f"regexp_full_match({q}, '{TIME_RE}') AND try_cast(replace({q}, '/', '-') AS TIMESTAMP) IS NOT NULL"
    else:
        ok = (
            f"regexp_full_match(trim({q}), '{NUMBER_RE}') "
            f"AND try_cast(trunc(try_cast(trim({q}) AS DOUBLE)) AS BIGINT) IS NOT NULL"
        )
    return f"({q} IS NOT NULL AND {q} <> '' AND NOT coalesce({ok}, false))"


PARSE_FAILURES_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name, count(*) FILTER (WHERE "{c}" IS NOT NULL AND "{c}" <> '') AS present,
               count(*) FILTER (WHERE {_fails(c, k)}) AS unparsed FROM crawl_rows"""
    for c, k in _PARSED
)

QUARANTINE_ROWS_SQL = (
    "SELECT * FROM (SELECT *, list_filter(["
    + ", ".join(f"CASE WHEN {_fails(c, k)} THEN '{c}' END" for c, k in _PARSED)
    + "], lambda x: x IS NOT NULL) AS bad_columns FROM crawl_rows) WHERE len(bad_columns) > 0"
)

ACCOUNT_CODE_MAP_SQL = """
SELECT "user", regexp_replace("user", '[^A-Z]', '', 'g') AS account_code,
  count(*) OVER (PARTITION BY regexp_replace("user", '[^A-Z]', '', 'g')) AS names_sharing_code, rows
FROM (SELECT "user", count(*) AS rows FROM crawl_rows GROUP BY ALL)
"""

REPEATED_RAW_ROWS_SQL = """
SELECT "user", crawler_time, post_time, link, "like", "comment", forward, child_comment_level,
  child_comment_comment_id, child_comment_comment_time, child_comment_like, child_comment_reply, count(*) AS copies
FROM crawl_rows GROUP BY ALL HAVING count(*) > 1
"""

# Crawl-to-crawl growth.
_GROWTH = """
pk AS (
  SELECT * FROM (
    SELECT "user", link, crawler_time, "like", "comment", forward, row_number() OVER (
      PARTITION BY "user", link, crawler_time ORDER BY "like" DESC, "comment" DESC, forward DESC) AS rn
    FROM clean WHERE "user" IS NOT NULL AND link IS NOT NULL AND crawler_time IS NOT NULL
      AND "like" IS NOT NULL AND "comment" IS NOT NULL AND forward IS NOT NULL) WHERE rn = 1
),
pd AS (
  SELECT "user", link, crawler_time, lag(crawler_time) OVER w AS prev_crawler_time,
    "like" - lag("like") OVER w AS "like", "comment" - lag("comment") OVER w AS "comment",
    forward - lag(forward) OVER w AS forward
  FROM pk WINDOW w AS (PARTITION BY "user", link ORDER BY crawler_time)
),
ck AS (
  SELECT * FROM (
    SELECT "user", child_comment_comment_id, crawler_time, child_comment_like,
      coalesce(child_comment_reply, 0) AS child_comment_reply, row_number() OVER (
        PARTITION BY "user", child_comment_comment_id, crawler_time
        ORDER BY child_comment_like DESC, coalesce(child_comment_reply, 0) DESC) AS rn
    FROM clean WHERE child_comment_comment_id IS NOT NULL AND child_comment_comment_id <> ''
      AND "user" IS NOT NULL AND crawler_time IS NOT NULL AND child_comment_like IS NOT NULL) WHERE rn = 1
),
cd AS (
  SELECT "user", child_comment_comment_id, crawler_time, lag(crawler_time) OVER w AS prev_crawler_time,
    child_comment_like - lag(child_comment_like) OVER w AS child_comment_like,
    child_comment_reply - lag(child_comment_reply) OVER w AS child_comment_reply
  FROM ck WINDOW w AS (PARTITION BY "user", child_comment_comment_id ORDER BY crawler_time)
)"""

POST_COUNTER_DELTAS_SQL = with_clean("SELECT * FROM pd WHERE prev_crawler_time IS NOT NULL", _GROWTH)

COMMENT_COUNTER_DELTAS_SQL = with_clean("SELECT * FROM cd WHERE prev_crawler_time IS NOT NULL", _GROWTH)

POST_GROWTH_SUMMARY_SQL = with_clean(
    """SELECT "user", link, count(*) AS crawls, min(crawler_time) AS first_crawl, max(crawler_time) AS last_crawl,
         arg_max("like", crawler_time) - arg_min("like", crawler_time) AS like_growth,
         arg_max("comment", crawler_time) - arg_min("comment", crawler_time) AS comment_growth,
         arg_max(forward, crawler_time) - arg_min(forward, crawler_time) AS forward_growth
       FROM pk GROUP BY ALL""",
    _GROWTH,
)

NEGATIVE_GROWTH_EVENTS_SQL = with_clean(
    """
SELECT * FROM (
  SELECT 'post' AS entity, "user", link AS entity_id, crawler_time, prev_crawler_time, 'like' AS metric, "like" AS delta FROM pd
  UNION ALL SELECT 'post', "user", link, crawler_time, prev_crawler_time, 'comment', "comment" FROM pd
  UNION ALL SELECT 'post', "user", link, crawler_time, prev_crawler_time, 'forward', forward FROM pd
  UNION ALL SELECT 'comment', "user", child_comment_comment_id, crawler_time, prev_crawler_time,
                   'child_comment_like', child_comment_like FROM cd
  UNION ALL SELECT 'comment', "user", child_comment_comment_id, crawler_time, prev_crawler_time,
                   'child_comment_reply', child_comment_reply FROM cd
) WHERE delta < 0
""",
    _GROWTH,
)

DAILY_LATEST_POST_COUNTERS_SQL = with_clean(
    """
SELECT date, "user", link, crawler_time, post_time, "like", "comment", forward FROM (
  SELECT *, CAST(crawler_time AS DATE) AS date, row_number() OVER (
    PARTITION BY "user", link, CAST(crawler_time AS DATE)
    ORDER BY crawler_time DESC, "like" DESC, "comment" DESC, forward DESC, post_time ASC) AS rn
  FROM (SELECT DISTINCT "user", crawler_time, post_time, link, "like", "comment", forward FROM clean
        WHERE "user" IS NOT NULL AND crawler_time IS NOT NULL AND post_time IS NOT NULL AND link IS NOT NULL
          AND "like" IS NOT NULL AND "comment" IS NOT NULL AND forward IS NOT NULL)) WHERE rn = 1
"""
)

HOURLY_LATEST_COMMENT_COUNTERS_SQL = with_clean(
    """
SELECT hour, "user", child_comment_comment_id, crawler_time, child_comment_comment_time,
       child_comment_like, child_comment_reply FROM (
  SELECT *, date_trunc('hour', crawler_time) AS hour, row_number() OVER (
    PARTITION BY "user", child_comment_comment_id, date_trunc('hour', crawler_time)
    ORDER BY crawler_time DESC, child_comment_like DESC, child_comment_reply DESC,
             child_comment_comment_time ASC NULLS LAST) AS rn
  FROM (SELECT "user", crawler_time, child_comment_comment_id, child_comment_comment_time, child_comment_like,
               coalesce(child_comment_reply, 0) AS child_comment_reply FROM clean
        WHERE child_comment_comment_id IS NOT NULL AND child_comment_comment_id <> ''
          AND "user" IS NOT NULL AND crawler_time IS NOT NULL AND child_comment_like IS NOT NULL)) WHERE rn = 1
"""
)

COMMENT_GROWTH_SUMMARY_SQL = with_clean(
    """SELECT "user", child_comment_comment_id, count(*) AS crawls, min(crawler_time) AS first_crawl,
         max(crawler_time) AS last_crawl,
         arg_max(child_comment_like, crawler_time) - arg_min(child_comment_like, crawler_time) AS like_growth,
         arg_max(child_comment_reply, crawler_time) - arg_min(child_comment_reply, crawler_time) AS reply_growth
       FROM ck GROUP BY ALL""",
    _GROWTH,
)

POST_FIRST_DAY_GROWTH_SQL = with_clean(
    """
SELECT "user", link, created AS post_time, crawler_time, "like", "comment", forward FROM (
  SELECT o.*, c.created, row_number() OVER (
    PARTITION BY o."user", o.link ORDER BY o.crawler_time DESC, o."like" DESC, o."comment" DESC, o.forward DESC) AS rn
  FROM (SELECT DISTINCT "user", link, post_time, crawler_time, "like", "comment", forward FROM clean
        WHERE "user" IS NOT NULL AND link IS NOT NULL AND post_time IS NOT NULL AND crawler_time IS NOT NULL
          AND "like" IS NOT NULL AND "comment" IS NOT NULL AND forward IS NOT NULL) o
  JOIN (SELECT "user", link, min(post_time) AS created FROM clean
        WHERE "user" IS NOT NULL AND link IS NOT NULL AND post_time IS NOT NULL AND crawler_time IS NOT NULL
          AND "like" IS NOT NULL AND "comment" IS NOT NULL AND forward IS NOT NULL GROUP BY ALL) c
    ON o."user" = c."user" AND o.link = c.link
  WHERE CAST(o.crawler_time AS DATE) = CAST(c.created AS DATE)) WHERE rn = 1
"""
)

COUNTER_CHANGE_HISTORY_SQL = with_clean(
    """
SELECT entity, "user", entity_id, min(crawler_time) AS first_seen, max(crawler_time) AS last_seen, count(*) AS crawls,
  "like", "comment", forward, reply
FROM (
  -- Equal counters in a row keep the difference of both numbers.
  SELECT *, row_number() OVER (PARTITION BY entity, "user", entity_id ORDER BY crawler_time)
    - row_number() OVER (PARTITION BY entity, "user", entity_id, "like", "comment", forward, reply ORDER BY crawler_time) AS spell
  FROM (
    SELECT 'post' AS entity, "user", link AS entity_id, crawler_time, "like", "comment", forward, NULL::BIGINT AS reply FROM pk
    UNION ALL SELECT 'comment', "user", child_comment_comment_id, crawler_time, child_comment_like, NULL, NULL, child_comment_reply FROM ck
  )
) GROUP BY entity, "user", entity_id, "like", "comment", forward, reply, spell
""",
    _GROWTH,
)

ENGAGEMENT_BY_WEEKDAY_HOUR_SQL = with_clean(
    """
SELECT "user", isodow(h)::INT AS weekday, hour(h)::INT AS hour, round(sum(gain * seconds / total), 6) + 0.0 AS engagement
FROM (
  SELECT "user", gain, h, epoch(crawler_time) - epoch(prev_crawler_time) AS total,
    epoch(least(crawler_time, h + INTERVAL 1 HOUR)) - epoch(greatest(prev_crawler_time, h)) AS seconds
  FROM (
    SELECT *, unnest(generate_series(date_trunc('hour', prev_crawler_time), crawler_time, INTERVAL 1 HOUR)) AS h
    FROM (
      SELECT "user", crawler_time, prev_crawler_time, "like" + "comment" + forward AS gain FROM pd WHERE prev_crawler_time IS NOT NULL
      UNION ALL
      SELECT "user", crawler_time, prev_crawler_time, child_comment_like + child_comment_reply FROM cd WHERE prev_crawler_time IS NOT NULL
    )
  )
) WHERE seconds > 0 GROUP BY ALL
""",
    _GROWTH,
)
