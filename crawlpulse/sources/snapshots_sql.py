"""The snapshot cleaning rules stated in DuckDB SQL over the raw ``crawl_rows`` table.

Used by the tests as an independent statement of ``clean_snapshots``; query
SQL elsewhere builds on ``with_clean``.
"""

from __future__ import annotations

# Year-first wall-clock text to the minute or second, '-' or '/' between date fields.
TIME_RE = r"\d{4}[-/]\d{1,2}[-/]\d{1,2} \d{1,2}:\d{1,2}(:\d{1,2})?"
# A decimal number with optional sign, fraction and exponent.
NUMBER_RE = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"


def time_sql(col: str) -> str:
    return f"CASE WHEN regexp_full_match({col}, '{TIME_RE}') THEN try_cast(replace({col}, '/', '-') AS TIMESTAMP) END"


def count_sql(col: str, to: str = "BIGINT") -> str:
    return (
        f"CASE WHEN regexp_full_match(trim({col}), '{NUMBER_RE}') "
        f"THEN try_cast(trunc(try_cast(trim({col}) AS DOUBLE)) AS {to}) END"
    )


CLEAN_SNAPSHOTS_SQL = f"""
SELECT
  regexp_replace("user", '[^A-Z]', '', 'g') AS "user",
  {time_sql("crawler_time")} AS crawler_time,
  {time_sql("post_time")} AS post_time,
  link,
  {count_sql('"like"')} AS "like",
  {count_sql('"comment"')} AS "comment",
  {count_sql("forward")} AS forward,
  {count_sql("child_comment_level", "INTEGER")} AS child_comment_level,
  child_comment_comment_id,
  {time_sql("child_comment_comment_time")} AS child_comment_comment_time,
  {count_sql("child_comment_like")} AS child_comment_like,
  {count_sql("child_comment_reply")} AS child_comment_reply,
  CAST({time_sql("crawler_time")} AS DATE) AS crawl_date
FROM crawl_rows
"""

# Report settings derived like the jobs do: as_of is the latest local crawl date.
PARAMS_SQL = """
SELECT max(crawl_date) AS as_of, min(crawl_date) AS first_crawl FROM clean
"""


def with_clean(body: str, extra_ctes: str = "") -> str:
    """``WITH clean AS (...), params AS (...) [, extra] <body>``."""
    ctes = f"WITH clean AS ({CLEAN_SNAPSHOTS_SQL}), params AS ({PARAMS_SQL})"
    if extra_ctes:
        ctes += ",\n" + extra_ctes
    return ctes + "\n" + body
