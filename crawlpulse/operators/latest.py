"""Latest observation of each entity per day or hour (a grouped top-1).

Implemented as a hash aggregate of ``max(struct(order keys..., payload...))``
rather than a ranking window: Spark computes it with a partial aggregation
before the shuffle, so each map task sends at most one row per entity and
bucket, however hot the entity is.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crawlpulse.functions.timecalc import wall_micros

def earliest_first(c: str) -> Column:
    """Sort key that makes the earliest timestamp the greatest; null stays smallest."""
    return -wall_micros(c)


def latest_per_bucket(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    payload: Sequence[str],
) -> DataFrame:
    """One row per ``keys``: the row with the greatest ``order`` tuple.

    ``order`` holds sort-key columns compared left to right (use
    ``earliest_first`` to prefer an earlier time). The output holds ``keys``
    and the ``payload`` columns of the winning row.
    """
    ordered = [o.alias(f"_k{i}") for i, o in enumerate(order)]
    best = F.max(F.struct(*ordered, *[F.col(p) for p in payload])).alias("_best")
    agg = df.groupBy(*keys).agg(best)
    return agg.select(*keys, *[F.col(f"_best.{p}").alias(p) for p in payload])
