"""Drill-down and lookup queries stated in DuckDB SQL, as an independent check."""

from __future__ import annotations

from crawlpulse.sources.snapshots_sql import TIME_RE, with_clean


def _rate(metric: str, part: str, order: str) -> str:
    """Per-minute growth of ``metric`` rounded half to even to 2 decimals; null for a 0-second gap."""
    secs = f"date_diff('second', lag(crawler_time) OVER (PARTITION BY {part} ORDER BY {order}), crawler_time)"
    delta = f"({metric} - lag({metric}) OVER (PARTITION BY {part} ORDER BY {order}))"
    return (
        f"CASE WHEN {secs} > 0 THEN CAST(round_even({delta} * 6000.0 / {secs}, 0) AS BIGINT) / 100.0 END"
    )


_SERIES = """
series AS (
  SELECT DISTINCT c."user", c.post_time, c.crawler_time, c."like", c."comment", c.forward
  FROM clean c, params p
  WHERE c."user" IS NOT NULL AND c.post_time IS NOT NULL AND c.crawler_time IS NOT NULL
    AND c."like" IS NOT NULL AND c."comment" IS NOT NULL AND c.forward IS NOT NULL
    AND CAST(c.crawler_time AS DATE) >= p.as_of - 7
)"""

POST_SERIES_SQL = with_clean("SELECT * FROM series", _SERIES)

_PO = '"user", post_time'
_PORD = 'crawler_time, "like", "comment", forward'

POST_RATE_SQL = with_clean(
    f"""
SELECT * FROM (
  SELECT "user", post_time, crawler_time,
    {_rate('"like"', _PO, _PORD)} AS "like",
    {_rate('"comment"', _PO, _PORD)} AS "comment",
    {_rate('forward', _PO, _PORD)} AS forward
  FROM series) WHERE "like" IS NOT NULL
""",
    _SERIES,
)


def _level_obs(level: int, metrics: str, notnull: str) -> str:
    return f"""
obs AS (
  SELECT DISTINCT c."user", c.post_time, c.child_comment_comment_id, c.crawler_time, {metrics}
  FROM clean c, params p
  WHERE c.child_comment_level = {level} AND c.child_comment_comment_id IS NOT NULL
    AND c.child_comment_comment_id <> '' AND {notnull}
    AND c."user" IS NOT NULL AND c.post_time IS NOT NULL AND c.crawler_time IS NOT NULL
    AND CAST(c.crawler_time AS DATE) >= p.as_of - 7
)"""


_L1 = _level_obs(
    1,
    "c.child_comment_like, c.child_comment_reply",
    "c.child_comment_like IS NOT NULL AND c.child_comment_reply IS NOT NULL",
)
_L2 = _level_obs(2, "c.child_comment_like", "c.child_comment_like IS NOT NULL")

_LABELS = """
labels AS (
  SELECT "user", post_time, child_comment_comment_id,
    'comment' || CAST(dense_rank() OVER (PARTITION BY "user", post_time ORDER BY child_comment_comment_id) AS VARCHAR)
      AS comment
  FROM (SELECT DISTINCT "user", post_time, child_comment_comment_id FROM {src})
)"""

COMMENT_L1_SERIES_SQL = with_clean(
    """
SELECT o."user", o.post_time, o.crawler_time, l.comment, 'like' AS action, o.child_comment_like AS value
FROM obs o JOIN labels l USING ("user", post_time, child_comment_comment_id)
UNION ALL
SELECT o."user", o.post_time, o.crawler_time, l.comment, 'reply' AS action, o.child_comment_reply AS value
FROM obs o JOIN labels l USING ("user", post_time, child_comment_comment_id)
""",
    _L1 + "," + _LABELS.format(src="obs"),
)

COMMENT_LABELS_SQL = with_clean(
    'SELECT "user", post_time, child_comment_comment_id, comment FROM labels',
    _L1 + "," + _LABELS.format(src="obs"),
)

COMMENT_L2_SERIES_SQL = with_clean(
    """
SELECT o."user", o.post_time, o.crawler_time, l.comment, 'like' AS action, o.child_comment_like AS value
FROM obs o JOIN labels l USING ("user", post_time, child_comment_comment_id)
""",
    _L2 + "," + _LABELS.format(src="obs"),
)

_CPART = '"user", post_time, child_comment_comment_id'

COMMENT_L1_RATE_SQL = with_clean(
    """
SELECT r."user", r.post_time, r.crawler_time, l.comment, 'like' AS action, r.lk AS increase
FROM rates r JOIN labels l USING ("user", post_time, child_comment_comment_id)
UNION ALL
SELECT r."user", r.post_time, r.crawler_time, l.comment, 'reply' AS action, r.rp AS increase
FROM rates r JOIN labels l USING ("user", post_time, child_comment_comment_id)
""",
    _L1
    + f""",
rates AS (
  SELECT * FROM (
    SELECT "user", post_time, child_comment_comment_id, crawler_time,
      {_rate('child_comment_like', _CPART, 'crawler_time, child_comment_like, child_comment_reply')} AS lk,
      {_rate('child_comment_reply', _CPART, 'crawler_time, child_comment_like, child_comment_reply')} AS rp
    FROM obs) WHERE lk IS NOT NULL
),"""
    + _LABELS.format(src="rates"),
)

COMMENT_L2_RATE_SQL = with_clean(
    """
SELECT r."user", r.post_time, r.crawler_time, l.comment, 'like' AS action, r.lk AS increase
FROM rates r JOIN labels l USING ("user", post_time, child_comment_comment_id)
""",
    _L2
    + f""",
rates AS (
  SELECT * FROM (
    SELECT "user", post_time, child_comment_comment_id, crawler_time,
      {_rate('child_comment_like', _CPART, 'crawler_time, child_comment_like')} AS lk
    FROM obs) WHERE lk IS NOT NULL
),"""
    + _LABELS.format(src="rates"),
)

# Dashboard selections matched to posts by exact account code and parsed creation time.
_SEL = f"""
sel AS (
  SELECT selection_id, "user" AS su,
    CASE WHEN regexp_full_match(post_time, '{TIME_RE}') THEN try_cast(replace(post_time, '/', '-') AS TIMESTAMP) END AS st,
    as_of
  FROM post_selections
),
sseries AS (
  SELECT DISTINCT s.selection_id, c.crawler_time, c."like", c."comment", c.forward
  FROM sel s JOIN clean c ON c."user" = s.su AND c.post_time = s.st
  WHERE c.crawler_time IS NOT NULL AND c."like" IS NOT NULL AND c."comment" IS NOT NULL AND c.forward IS NOT NULL
    AND CAST(c.crawler_time AS DATE) >= s.as_of - 7
)"""

SELECTION_POST_SERIES_SQL = with_clean("SELECT * FROM sseries", _SEL)

SELECTION_POST_RATE_SQL = with_clean(
    f"""
SELECT * FROM (
  SELECT selection_id, crawler_time,
    {_rate('"like"', 'selection_id', _PORD)} AS "like",
    {_rate('"comment"', 'selection_id', _PORD)} AS "comment",
    {_rate('forward', 'selection_id', _PORD)} AS forward
  FROM sseries) WHERE "like" IS NOT NULL
""",
    _SEL,
)

_SPART = "selection_id, child_comment_comment_id"
_SORD = "crawler_time, child_comment_like, child_comment_reply"

SELECTION_COMMENT_L1_RATE_SQL = with_clean(
    """
SELECT r.selection_id, r.crawler_time, l.comment, 'like' AS action, r.lk AS increase
FROM rates r JOIN labels l USING (selection_id, child_comment_comment_id)
UNION ALL
SELECT r.selection_id, r.crawler_time, l.comment, 'reply' AS action, r.rp AS increase
FROM rates r JOIN labels l USING (selection_id, child_comment_comment_id)
""",
    _SEL
    + f""",
sobs AS (
  SELECT DISTINCT s.selection_id, c.child_comment_comment_id, c.crawler_time, c.child_comment_like, c.child_comment_reply
  FROM sel s JOIN clean c ON c."user" = s.su AND c.post_time = s.st
  WHERE c.child_comment_level = 1 AND c.child_comment_comment_id IS NOT NULL AND c.child_comment_comment_id <> ''
    AND c.child_comment_like IS NOT NULL AND c.child_comment_reply IS NOT NULL AND c.crawler_time IS NOT NULL
    AND CAST(c.crawler_time AS DATE) >= s.as_of - 7
),
rates AS (
  SELECT * FROM (
    SELECT selection_id, child_comment_comment_id, crawler_time,
      {_rate('child_comment_like', _SPART, _SORD)} AS lk,
      {_rate('child_comment_reply', _SPART, _SORD)} AS rp
    FROM sobs) WHERE lk IS NOT NULL
),
labels AS (
  SELECT selection_id, child_comment_comment_id,
    'comment' || CAST(dense_rank() OVER (PARTITION BY selection_id ORDER BY child_comment_comment_id) AS VARCHAR) AS comment
  FROM (SELECT DISTINCT selection_id, child_comment_comment_id FROM rates)
)""",
)

# Lookups.
LIST_ACCOUNTS_SQL = with_clean('SELECT DISTINCT "user" FROM clean')

ACTIVE_POSTS_SQL = with_clean(
    """SELECT DISTINCT c."user", c.post_time, strftime(c.post_time, '%Y-%m-%d %H:%M:%S') AS post_time_text
       FROM clean c, params p WHERE CAST(c.crawler_time AS DATE) = p.as_of AND c.post_time IS NOT NULL"""
)

DEFAULT_POST_SQL = with_clean(
    """SELECT "user", min(c.post_time) AS post_time, strftime(min(c.post_time), '%Y-%m-%d %H:%M:%S') AS post_time_text
       FROM clean c, params p WHERE CAST(c.crawler_time AS DATE) = p.as_of AND c.post_time IS NOT NULL
       GROUP BY "user\""""
)

POST_LINKS_SQL = with_clean('SELECT DISTINCT "user", post_time, link FROM clean WHERE post_time IS NOT NULL')

_LEVELS = """
levels AS (
  SELECT "user", post_time, child_comment_level, count(*) AS n FROM (
    SELECT DISTINCT "user", post_time, link, child_comment_level, child_comment_comment_id FROM clean
    WHERE post_time IS NOT NULL AND child_comment_comment_id IS NOT NULL AND child_comment_comment_id <> '')
  GROUP BY ALL
),
summ AS (
  SELECT k."user", k.post_time,
    concat_ws(' ',
      CASE WHEN l1.n IS NOT NULL THEN 'weibo has ' || l1.n || ' level-1 comment;' END,
      CASE WHEN l2.n IS NOT NULL THEN 'weibo has ' || l2.n || ' level-2 comment;' END) AS summary,
    l1.n AS level1, l2.n AS level2
  FROM (SELECT DISTINCT "user", post_time FROM clean WHERE post_time IS NOT NULL) k
  LEFT JOIN levels l1 ON l1."user" = k."user" AND l1.post_time = k.post_time AND l1.child_comment_level = 1
  LEFT JOIN levels l2 ON l2."user" = k."user" AND l2.post_time = k.post_time AND l2.child_comment_level = 2
)"""

COMMENT_LEVEL_COUNTS_SQL = with_clean("SELECT * FROM levels", _LEVELS)

COMMENT_SUMMARY_SQL = with_clean('SELECT "user", post_time, summary FROM summ', _LEVELS)

SELECTION_OVERVIEW_SQL = with_clean(
    """
SELECT s.selection_id, lk.links IS NOT NULL AS matched, coalesce(lk.links, []) AS links,
  CAST(coalesce(sm.level1, 0) AS BIGINT) AS level1, CAST(coalesce(sm.level2, 0) AS BIGINT) AS level2,
  coalesce(sm.summary, '') AS summary
FROM sel s
LEFT JOIN (SELECT "user", post_time, list_sort(list(DISTINCT link)) AS links FROM clean GROUP BY ALL) lk
  ON lk."user" = s.su AND lk.post_time = s.st
LEFT JOIN summ sm ON sm."user" = s.su AND sm.post_time = s.st
""",
    _SEL + "," + _LEVELS,
)

COMMENT_REPLY_RATIO_SQL = with_clean(
    """
SELECT "user", post_time, count(*) AS comments, CAST(sum(lk) AS BIGINT) AS like_gain,
  CAST(sum(rp) AS BIGINT) AS reply_gain,
  CASE WHEN sum(lk) > 0 THEN sum(rp) / sum(lk) END AS replies_per_like
FROM (
  SELECT "user", post_time, child_comment_comment_id,
    arg_max(child_comment_like, (crawler_time, child_comment_like, child_comment_reply))
      - arg_min(child_comment_like, (crawler_time, child_comment_like, child_comment_reply)) AS lk,
    arg_max(child_comment_reply, (crawler_time, child_comment_like, child_comment_reply))
      - arg_min(child_comment_reply, (crawler_time, child_comment_like, child_comment_reply)) AS rp
  FROM obs GROUP BY ALL)
GROUP BY ALL
""",
    _L1,
)
