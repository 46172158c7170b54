"""Growth of cumulative counters between successive observations.

Counters are cumulative, so growth is a value minus the previous observed
value of the same entity. Deleted likes make it negative, and it stays so.
Windows partition by entity only after observations are made distinct (see
``observations``), so a window group holds one row per crawl, day or hour of
one post or comment.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crawlpulse.functions import elapsed_seconds, rounded_rate


def counter_delta(
    df: DataFrame,
    entity: Sequence[str],
    order: Sequence[str | Column],
    metrics: Sequence[str],
    same_day_as_creation: Column | None = None,
    prev_time: str | None = None,
    time_col: str = "crawler_time",
) -> DataFrame:
    """Replace each metric by its growth since the entity's previous row.

    The first row of an entity gets null. When ``same_day_as_creation`` is
    given, rows where it is true keep their raw value instead: on the day an
    entity is created, everything it has was gained that day. Negative
    growth stays. ``prev_time`` names an output column holding the previous
    row's ``time_col``.
    """
    w = Window.partitionBy(*entity).orderBy(*order)
    out = df
    cols = {}
    for m in metrics:
        delta = F.col(m) - F.lag(m).over(w)
        if same_day_as_creation is not None:
            delta = F.when(same_day_as_creation, F.col(m)).otherwise(delta)
        cols[m] = delta
    if prev_time is not None:
        cols[prev_time] = F.lag(time_col).over(w)
    return out.withColumns(cols)


def rate_per_minute(
    df: DataFrame,
    entity: Sequence[str],
    order: Sequence[str | Column],
    metrics: Sequence[str],
    time_col: str = "crawler_time",
    prev_time: str | None = None,
) -> DataFrame:
    """Per-minute growth of each metric since the entity's previous row.

    Each metric becomes ``(value - previous) / minutes``, rounded half to even
    to 2 decimals. An entity's first row and rows 0 minutes after their
    predecessor have no rate and are dropped. ``prev_time`` names an output
    column holding the previous row's ``time_col``.
    """
    w = Window.partitionBy(*entity).orderBy(*order)
    seconds = elapsed_seconds(F.lag(time_col).over(w), F.col(time_col))
    cols = {"_seconds": seconds}
    cols.update({m: F.col(m) - F.lag(m).over(w) for m in metrics})
    if prev_time is not None:
        cols[prev_time] = F.lag(time_col).over(w)
    out = df.withColumns(cols)
    out = out.withColumns({m: rounded_rate(F.col(m), F.col("_seconds")) for m in metrics})
    cond = F.lit(True)
    for m in metrics:
        cond = cond & F.col(m).isNotNull()
    return out.where(cond).drop("_seconds")
