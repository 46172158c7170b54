"""The summary queries stated in DuckDB SQL, as an independent check of ``summaries``.

Each constant runs over the raw tables registered as views under their names.
The SQL follows the dashboard's own shape: a date spine range-joined to the
posts and comments, ranking windows for the last crawl of a bucket, and full
outer joins of the two sides.
"""

from __future__ import annotations

from crawlpulse.sources.snapshots_sql import with_clean

# Shared CTEs: spine of report dates, entity identities and eligibility.
_ELIGIBILITY = """
spine AS (
  SELECT CAST(unnest(generate_series(p.as_of - 30, p.as_of, INTERVAL 1 DAY)) AS DATE) AS date FROM params p
),
posts AS (
  SELECT DISTINCT "user", link, post_time FROM clean WHERE "user" IS NOT NULL AND post_time IS NOT NULL
),
comments AS (
  SELECT DISTINCT "user", child_comment_comment_id, child_comment_comment_time FROM clean
  WHERE child_comment_comment_id IS NOT NULL AND child_comment_comment_id <> ''
    AND "user" IS NOT NULL AND child_comment_comment_time IS NOT NULL
),
ep AS (
  SELECT s.date, p."user", p.link, p.post_time FROM spine s JOIN posts p
    ON CAST(p.post_time - INTERVAL 8 HOUR AS DATE) BETWEEN s.date - 30 AND s.date - 1
),
ec AS (
  SELECT s.date, c."user", c.child_comment_comment_id, c.child_comment_comment_time FROM spine s JOIN comments c
    ON CAST(c.child_comment_comment_time AS DATE) BETWEEN s.date - 30 AND s.date - 1
)"""

ELIGIBLE_POSTS_SQL = with_clean("SELECT date, \"user\", link, post_time FROM ep", _ELIGIBILITY)

ELIGIBLE_COMMENTS_SQL = with_clean(
    "SELECT date, \"user\", child_comment_comment_id, child_comment_comment_time FROM ec", _ELIGIBILITY
)

_SCORE = """
SELECT coalesce(w.date, c.date) AS date, coalesce(w."user", c."user") AS "user",
       CAST(coalesce(w.n, 0) AS BIGINT) AS w, CAST(coalesce(c.n, 0) AS BIGINT) AS c,
       CAST(3 * coalesce(w.n, 0) + 2 * coalesce(c.n, 0) AS BIGINT) AS s
FROM (SELECT date, "user", count(*) AS n FROM ep GROUP BY ALL) w
FULL JOIN (SELECT date, "user", count(*) AS n FROM ec GROUP BY ALL) c
  ON w.date = c.date AND w."user" = c."user"
"""

AVAILABLE_SCORE_SQL = with_clean(_SCORE, _ELIGIBILITY)

AVAILABLE_SCORE_LOCAL_AGING_SQL = with_clean(
    _SCORE, _ELIGIBILITY.replace("CAST(p.post_time - INTERVAL 8 HOUR AS DATE)", "CAST(p.post_time AS DATE)")
)

AVAILABLE_SCORE_HISTORY_SQL = with_clean(
    _SCORE,
    _ELIGIBILITY.replace("generate_series(p.as_of - 30, p.as_of", "generate_series(p.first_crawl, p.as_of"),
)

AVAILABLE_SCORE_WIDE_SQL = with_clean(
    """
SELECT strftime(date, '%Y-%m-%d') AS date,
  max(CASE WHEN "user" = 'KVM' THEN w END) AS w_KVM, max(CASE WHEN "user" = 'LRT' THEN w END) AS w_LRT,
  max(CASE WHEN "user" = 'KVM' THEN c END) AS c_KVM, max(CASE WHEN "user" = 'LRT' THEN c END) AS c_LRT,
  max(CASE WHEN "user" = 'KVM' THEN s END) AS s_KVM, max(CASE WHEN "user" = 'LRT' THEN s END) AS s_LRT
FROM score WHERE "user" IN (SELECT account_code FROM tracked_accounts WHERE chart_order IS NOT NULL)
GROUP BY date
""",
    _ELIGIBILITY + ",\nscore AS (" + _SCORE + ")",
)

# Daily growth: last observation per day, creation-day rule, then report dates and eligibility.
_DAILY = """
pobs AS (
  SELECT DISTINCT "user", crawler_time, post_time, link, "like", "comment", forward FROM clean
  WHERE "user" IS NOT NULL AND crawler_time IS NOT NULL AND post_time IS NOT NULL AND link IS NOT NULL
    AND "like" IS NOT NULL AND "comment" IS NOT NULL AND forward IS NOT NULL
),
pkept AS (
  SELECT * FROM (
    SELECT *, CAST(crawler_time AS DATE) AS d, row_number() OVER (
      PARTITION BY "user", link, CAST(crawler_time AS DATE)
      ORDER BY crawler_time DESC, "like" DESC, "comment" DESC, forward DESC, post_time ASC) AS rn
    FROM pobs) WHERE rn = 1
),
pdelta AS (
  SELECT d AS date, "user", link,
    CASE WHEN CAST(post_time AS DATE) = d THEN "like" ELSE "like" - lag("like") OVER w END AS "like",
    CASE WHEN CAST(post_time AS DATE) = d THEN "comment" ELSE "comment" - lag("comment") OVER w END AS "comment",
    CASE WHEN CAST(post_time AS DATE) = d THEN forward ELSE forward - lag(forward) OVER w END AS forward
  FROM pkept WINDOW w AS (PARTITION BY "user", link ORDER BY crawler_time)
),
pinc AS (
  SELECT x.date, x.link, x."user", x."like", x."comment", x.forward FROM pdelta x, params
  WHERE x."like" IS NOT NULL AND x."comment" IS NOT NULL AND x.forward IS NOT NULL
    AND x.date BETWEEN params.as_of - 30 AND params.as_of
    AND EXISTS (SELECT 1 FROM ep WHERE ep.date = x.date AND ep."user" = x."user" AND ep.link = x.link)
),
cobs AS (
  SELECT "user", crawler_time, child_comment_comment_id, child_comment_comment_time, child_comment_like,
         coalesce(child_comment_reply, 0) AS child_comment_reply
  FROM (SELECT DISTINCT "user", crawler_time, child_comment_comment_id, child_comment_comment_time,
               child_comment_like, child_comment_reply FROM clean
        WHERE child_comment_comment_id IS NOT NULL AND child_comment_comment_id <> ''
          AND "user" IS NOT NULL AND crawler_time IS NOT NULL AND child_comment_like IS NOT NULL)
),
ckept AS (
  SELECT * FROM (
    SELECT *, CAST(crawler_time AS DATE) AS d, row_number() OVER (
      PARTITION BY "user", child_comment_comment_id, CAST(crawler_time AS DATE)
      ORDER BY crawler_time DESC, child_comment_like DESC, child_comment_reply DESC,
               child_comment_comment_time ASC NULLS LAST) AS rn
    FROM cobs) WHERE rn = 1
),
cdelta AS (
  SELECT d AS date, "user", child_comment_comment_id, child_comment_comment_time,
    CASE WHEN CAST(child_comment_comment_time AS DATE) = d THEN child_comment_like
         ELSE child_comment_like - lag(child_comment_like) OVER w END AS child_comment_like,
    CASE WHEN CAST(child_comment_comment_time AS DATE) = d THEN child_comment_reply
         ELSE child_comment_reply - lag(child_comment_reply) OVER w END AS child_comment_reply
  FROM ckept WINDOW w AS (PARTITION BY "user", child_comment_comment_id ORDER BY crawler_time)
),
cinc AS (
  SELECT x.date, x.child_comment_comment_id, x."user", x.child_comment_like, x.child_comment_reply FROM cdelta x, params
  WHERE x.child_comment_like IS NOT NULL AND x.child_comment_reply IS NOT NULL
    AND x.child_comment_comment_time IS NOT NULL
    AND x.date BETWEEN params.as_of - 30 AND params.as_of
    AND EXISTS (SELECT 1 FROM ec WHERE ec.date = x.date AND ec."user" = x."user"
                AND ec.child_comment_comment_id = x.child_comment_comment_id)
),
psum AS (
  SELECT date, "user", sum("like") AS "like", sum("comment") AS "comment", sum(forward) AS forward
  FROM pinc GROUP BY ALL
),
csum AS (
  SELECT date, "user", sum(child_comment_like) AS child_comment_like, sum(child_comment_reply) AS child_comment_reply
  FROM cinc GROUP BY ALL
),
breakdown AS (
  SELECT coalesce(p.date, c.date) AS date, coalesce(p."user", c."user") AS "user",
    CAST(coalesce(p."like", 0) AS BIGINT) AS "like", CAST(coalesce(p."comment", 0) AS BIGINT) AS "comment",
    CAST(coalesce(p.forward, 0) AS BIGINT) AS forward,
    CAST(coalesce(c.child_comment_like, 0) AS BIGINT) AS child_comment_like,
    CAST(coalesce(c.child_comment_reply, 0) AS BIGINT) AS child_comment_reply
  FROM psum p FULL JOIN csum c ON p.date = c.date AND p."user" = c."user"
)"""

DAILY_POST_INCREASE_SQL = with_clean("SELECT * FROM pinc", _ELIGIBILITY + "," + _DAILY)

DAILY_COMMENT_INCREASE_SQL = with_clean("SELECT * FROM cinc", _ELIGIBILITY + "," + _DAILY)

DAILY_POST_DELTAS_SQL = with_clean(
    """SELECT date, "user", link, "like", "comment", forward FROM pdelta
       WHERE "like" IS NOT NULL AND "comment" IS NOT NULL AND forward IS NOT NULL""",
    _ELIGIBILITY + "," + _DAILY,
)

DAILY_ENGAGEMENT_BREAKDOWN_SQL = with_clean(
    """SELECT *, CAST("like" + "comment" + forward + child_comment_like + child_comment_reply AS BIGINT) AS score
       FROM breakdown""",
    _ELIGIBILITY + "," + _DAILY,
)

DAILY_ENGAGEMENT_SQL = with_clean(
    """SELECT date, "user",
         CAST("like" + "comment" + forward + child_comment_like + child_comment_reply AS BIGINT) AS score
       FROM breakdown""",
    _ELIGIBILITY + "," + _DAILY,
)

DAILY_ENGAGEMENT_HISTORY_SQL = with_clean(
    """SELECT date, "user",
         CAST("like" + "comment" + forward + child_comment_like + child_comment_reply AS BIGINT) AS score
       FROM breakdown""",
    (_ELIGIBILITY + "," + _DAILY)
    .replace("generate_series(p.as_of - 30, p.as_of", "generate_series(p.first_crawl, p.as_of")
    .replace("BETWEEN params.as_of - 30 AND params.as_of", "BETWEEN params.first_crawl AND params.as_of"),
)

DAILY_ENGAGEMENT_WIDE_SQL = with_clean(
    """
SELECT date,
  max(CASE WHEN "user" = 'KVM' THEN score END) AS KVM, max(CASE WHEN "user" = 'LRT' THEN score END) AS LRT
FROM (SELECT date, "user", "like" + "comment" + forward + child_comment_like + child_comment_reply AS score
      FROM breakdown)
WHERE "user" IN (SELECT account_code FROM tracked_accounts WHERE chart_order IS NOT NULL)
GROUP BY date
""",
    _ELIGIBILITY + "," + _DAILY,
)

DAILY_ENGAGEMENT_ROLLING_7D_SQL = with_clean(
    """
SELECT s.date, e."user", CAST(sum(e.score) AS BIGINT) AS score_7d, count(*) AS days
FROM spine s JOIN (
  SELECT date, "user", "like" + "comment" + forward + child_comment_like + child_comment_reply AS score
  FROM breakdown) e ON e.date BETWEEN s.date - 6 AND s.date
GROUP BY s.date, e."user"
""",
    _ELIGIBILITY + "," + _DAILY,
)

# Hourly growth: recent crawls first, last observation per hour, then eligibility by date.
_HOURLY = """
hpobs AS (
  SELECT x.* FROM (SELECT DISTINCT "user", crawler_time, post_time, link, "like", "comment", forward FROM clean
    WHERE "user" IS NOT NULL AND crawler_time IS NOT NULL AND post_time IS NOT NULL AND link IS NOT NULL
      AND "like" IS NOT NULL AND "comment" IS NOT NULL AND forward IS NOT NULL) x, params
  WHERE CAST(x.crawler_time AS DATE) >= params.as_of - 7
),
hpkept AS (
  SELECT * FROM (
    SELECT *, date_trunc('hour', crawler_time) AS hour, row_number() OVER (
      PARTITION BY "user", link, date_trunc('hour', crawler_time)
      ORDER BY crawler_time DESC, "like" DESC, "comment" DESC, forward DESC, post_time ASC) AS rn
    FROM hpobs) WHERE rn = 1
),
hpdelta AS (
  SELECT CAST(crawler_time AS DATE) AS date, hour, "user", link,
    "like" - lag("like") OVER w AS "like", "comment" - lag("comment") OVER w AS "comment",
    forward - lag(forward) OVER w AS forward
  FROM hpkept WINDOW w AS (PARTITION BY "user", link ORDER BY crawler_time)
),
hpinc AS (
  SELECT x.date, x.hour, x.link, x."user", x."like", x."comment", x.forward FROM hpdelta x, params
  WHERE x."like" IS NOT NULL AND x.date <= params.as_of AND x.date >= params.as_of - 30
    AND EXISTS (SELECT 1 FROM ep WHERE ep.date = x.date AND ep."user" = x."user" AND ep.link = x.link)
),
hcobs AS (
  SELECT x.* FROM cobs x, params WHERE CAST(x.crawler_time AS DATE) >= params.as_of - 7
),
hckept AS (
  SELECT * FROM (
    SELECT *, date_trunc('hour', crawler_time) AS hour, row_number() OVER (
      PARTITION BY "user", child_comment_comment_id, date_trunc('hour', crawler_time)
      ORDER BY crawler_time DESC, child_comment_like DESC, child_comment_reply DESC,
               child_comment_comment_time ASC NULLS LAST) AS rn
    FROM hcobs) WHERE rn = 1
),
hcdelta AS (
  SELECT CAST(crawler_time AS DATE) AS date, hour, "user", child_comment_comment_id, child_comment_comment_time,
    CASE WHEN CAST(child_comment_comment_time AS DATE) = CAST(crawler_time AS DATE) THEN child_comment_like
         ELSE child_comment_like - lag(child_comment_like) OVER w END AS child_comment_like,
    CASE WHEN CAST(child_comment_comment_time AS DATE) = CAST(crawler_time AS DATE) THEN child_comment_reply
         ELSE child_comment_reply - lag(child_comment_reply) OVER w END AS child_comment_reply
  FROM hckept WINDOW w AS (PARTITION BY "user", child_comment_comment_id ORDER BY crawler_time)
),
hcinc AS (
  SELECT x.date, x.hour, x.child_comment_comment_id, x."user", x.child_comment_like, x.child_comment_reply
  FROM hcdelta x, params
  WHERE x.child_comment_like IS NOT NULL AND x.child_comment_reply IS NOT NULL
    AND x.child_comment_comment_time IS NOT NULL
    AND x.date <= params.as_of AND x.date >= params.as_of - 30
    AND EXISTS (SELECT 1 FROM ec WHERE ec.date = x.date AND ec."user" = x."user"
                AND ec.child_comment_comment_id = x.child_comment_comment_id)
),
hbreakdown AS (
  SELECT coalesce(p.hour, c.hour) AS hour, coalesce(p."user", c."user") AS "user",
    CAST(coalesce(p."like", 0) AS BIGINT) AS "like", CAST(coalesce(p."comment", 0) AS BIGINT) AS "comment",
    CAST(coalesce(p.forward, 0) AS BIGINT) AS forward,
    CAST(coalesce(c.child_comment_like, 0) AS BIGINT) AS child_comment_like,
    CAST(coalesce(c.child_comment_reply, 0) AS BIGINT) AS child_comment_reply
  FROM (SELECT hour, "user", sum("like") AS "like", sum("comment") AS "comment", sum(forward) AS forward
        FROM hpinc GROUP BY ALL) p
  FULL JOIN (SELECT hour, "user", sum(child_comment_like) AS child_comment_like,
                    sum(child_comment_reply) AS child_comment_reply FROM hcinc GROUP BY ALL) c
    ON p.hour = c.hour AND p."user" = c."user"
)"""

_ALL = _ELIGIBILITY + "," + _DAILY + "," + _HOURLY

HOURLY_POST_INCREASE_SQL = with_clean("SELECT * FROM hpinc", _ALL)

HOURLY_COMMENT_INCREASE_SQL = with_clean("SELECT * FROM hcinc", _ALL)

HOURLY_ENGAGEMENT_BREAKDOWN_SQL = with_clean(
    """SELECT *, CAST("like" + "comment" + forward + child_comment_like + child_comment_reply AS BIGINT) AS score
       FROM hbreakdown""",
    _ALL,
)

HOURLY_ENGAGEMENT_SQL = with_clean(
    """SELECT hour, "user",
         CAST("like" + "comment" + forward + child_comment_like + child_comment_reply AS BIGINT) AS score
       FROM hbreakdown""",
    _ALL,
)

HOURLY_ENGAGEMENT_WIDE_SQL = with_clean(
    """
SELECT hour,
  max(CASE WHEN "user" = 'KVM' THEN score END) AS KVM, max(CASE WHEN "user" = 'LRT' THEN score END) AS LRT
FROM (SELECT hour, "user", "like" + "comment" + forward + child_comment_like + child_comment_reply AS score
      FROM hbreakdown)
WHERE "user" IN (SELECT account_code FROM tracked_accounts WHERE chart_order IS NOT NULL)
GROUP BY hour
""",
    _ALL,
)

# Per-post daily engagement and top posts.
POST_DAILY_ENGAGEMENT_SQL = with_clean(
    """
SELECT coalesce(p.date, c.date) AS date, coalesce(p."user", c."user") AS "user", coalesce(p.link, c.link) AS link,
  CAST(coalesce(p.score, 0) AS BIGINT) AS post_score, CAST(coalesce(c.score, 0) AS BIGINT) AS comment_score,
  CAST(coalesce(p.score, 0) + coalesce(c.score, 0) AS BIGINT) AS score
FROM (SELECT date, "user", link, "like" + "comment" + forward AS score FROM pinc) p
FULL JOIN (
  SELECT i.date, i."user", m.link, sum(i.child_comment_like + i.child_comment_reply) AS score
  FROM cinc i JOIN (SELECT DISTINCT "user", child_comment_comment_id, link FROM clean
                    WHERE child_comment_comment_id IS NOT NULL AND child_comment_comment_id <> '') m
    ON i."user" = m."user" AND i.child_comment_comment_id = m.child_comment_comment_id
  GROUP BY ALL) c
  ON p.date = c.date AND p."user" = c."user" AND p.link = c.link
""",
    _ELIGIBILITY + "," + _DAILY,
)

TOP_POSTS_DAILY_SQL = (
    "SELECT date, \"user\", rank, link, score FROM (SELECT *, CAST(row_number() OVER "
    "(PARTITION BY date, \"user\" ORDER BY score DESC, link ASC) AS INTEGER) AS rank FROM ("
    + POST_DAILY_ENGAGEMENT_SQL
    + ")) WHERE rank <= 3"
)

TRENDING_POSTS_HOURLY_SQL = with_clean(
    """
SELECT hour, rank, "user", link, "like" FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY hour ORDER BY "like" DESC, "user" ASC, link ASC) AS INTEGER) AS rank
  FROM hpinc) WHERE rank <= 5
""",
    _ALL,
)

ACCOUNT_ENGAGEMENT_TOTALS_SQL = with_clean(
    """
SELECT "user", CAST(sum(score) AS BIGINT) AS total_score, count(*) AS days,
  arg_max(date, (score, -epoch(date))) AS best_date, max(score) AS best_score
FROM (SELECT date, "user", "like" + "comment" + forward + child_comment_like + child_comment_reply AS score
      FROM breakdown)
GROUP BY "user"
""",
    _ELIGIBILITY + "," + _DAILY,
)

ACCOUNT_HOURLY_PEAKS_SQL = with_clean(
    """
SELECT CAST(hour AS DATE) AS date, "user", arg_max(hour, (score, -epoch(hour))) AS peak_hour,
  max(score) AS peak_score, count(*) AS hours
FROM (SELECT hour, "user", "like" + "comment" + forward + child_comment_like + child_comment_reply AS score
      FROM hbreakdown)
GROUP BY ALL
""",
    _ALL,
)

ACCOUNT_WEEK_OVER_WEEK_SQL = with_clean(
    """
SELECT s.date, e."user",
  CAST(sum(CASE WHEN s.date - e.date <= 6 THEN e.score ELSE 0 END) AS BIGINT) AS this_week,
  CAST(sum(CASE WHEN s.date - e.date >= 7 THEN e.score ELSE 0 END) AS BIGINT) AS last_week,
  CAST(sum(CASE WHEN s.date - e.date <= 6 THEN e.score ELSE -e.score END) AS BIGINT) AS change
FROM spine s JOIN (
  SELECT date, "user", "like" + "comment" + forward + child_comment_like + child_comment_reply AS score
  FROM breakdown) e ON e.date BETWEEN s.date - 13 AND s.date
WHERE s.date >= (SELECT as_of - 30 FROM params)
GROUP BY s.date, e."user"
""",
    (_ELIGIBILITY + "," + _DAILY)
    .replace("generate_series(p.as_of - 30, p.as_of", "generate_series(p.as_of - 43, p.as_of")
    .replace("BETWEEN params.as_of - 30 AND params.as_of", "BETWEEN params.as_of - 43 AND params.as_of"),
)
