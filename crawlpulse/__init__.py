"""crawlpulse: engagement analytics over repeated crawls of social-media posts, on Spark.

A crawler revisits tracked posts and records their cumulative like, comment and
repost counters together with the counters of the account's own comments under
them. crawlpulse cleans those snapshots and turns them into the figures an
engagement dashboard shows: how much content is open for interaction per day,
how much engagement each account gained per day and per hour, and per-post and
per-comment time series with per-minute growth rates.

Layout:

* ``functions`` - column expressions (parsing, calendar arithmetic, rates).
* ``sources``   - readers for raw snapshot rows and landed crawl files.
* ``operators`` - reusable DataFrame -> DataFrame steps (eligibility, latest
  observation per bucket, counter deltas, labels, reshaping).
* ``plans``     - the user-facing queries composed from the operators.
* ``streaming`` - Structured Streaming jobs over landing crawl files.
* ``jobs``      - entry points taking ``(spark, data_dir)``.
"""

from crawlpulse.config import ReportConfig

__all__ = ["ReportConfig"]
