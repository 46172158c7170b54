"""Calendar arithmetic on local wall-clock timestamps (``timestamp_ntz``).

Snapshot times are stored as local wall time without a zone, so differences
between them are exact for a zone without daylight saving and no expression
here depends on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def local_date(c: str | Column) -> Column:
    """Calendar date of a local timestamp."""
    return F.to_date(_col(c))


def zone_date(c: str | Column, local_zone: str, zone: str) -> Column:
    """Calendar date, in ``zone``, of a local wall-clock timestamp."""
    c = _col(c)
    if zone == local_zone:
        return F.to_date(c)
    return F.to_date(F.convert_timezone(F.lit(local_zone), F.lit(zone), c))


def hour_bucket(c: str | Column) -> Column:
    """Start of the local hour holding a timestamp, as ``timestamp_ntz``."""
    c = _col(c)
    return F.make_timestamp_ntz(
        F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), F.lit(0), F.lit(0)
    )


def wall_seconds(c: str | Column) -> Column:
    """Whole seconds from 1970-01-01 00:00:00 to a wall-clock timestamp, ignoring any zone.

    Built from calendar fields rather than ``timestamp_diff``, which converts
    through the session time zone and gains or loses an hour across a
    daylight-saving change there.
    """
    c = _col(c)
    days = F.datediff(F.to_date(c), F.lit("1970-01-01").cast("date")).cast("long")
    return days * 86400 + F.hour(c) * 3600 + F.minute(c) * 60 + F.second(c)


def wall_micros(c: str | Column) -> Column:
    """Microseconds from 1970-01-01 00:00:00 to a wall-clock timestamp, ignoring any zone."""
    c = _col(c)
    days = F.datediff(F.to_date(c), F.lit("1970-01-01").cast("date")).cast("long")
    seconds = F.extract(F.lit("SECOND"), c)
    return (days * 86400 + F.hour(c) * 3600 + F.minute(c) * 60) * 1000000 + (seconds * 1000000).cast("long")


def elapsed_seconds(start: str | Column, end: str | Column) -> Column:
    """Whole seconds from ``start`` to ``end`` on the wall clock."""
    return wall_seconds(end) - wall_seconds(start)


def rounded_rate(delta: str | Column, seconds: str | Column) -> Column:
    """Per-minute rate ``delta / (seconds / 60)``, rounded half to even to 2 decimals.

    ``delta * 6000 / seconds`` is a quotient of two integers; its double is
    correctly rounded, so ``rint`` resolves exact ties the same way exact
    arithmetic would. Going through a long removes ``-0.0``. A zero interval
    gives null.
    """
    scaled = F.try_divide(_col(delta).cast("double") * F.lit(6000.0), _col(seconds).cast("double"))
    return F.rint(scaled).cast("long") / F.lit(100.0)


def time_text(c: str | Column) -> Column:
    """A local timestamp written as ``yyyy-MM-dd HH:mm:ss``."""
    return F.date_format(_col(c), "yyyy-MM-dd HH:mm:ss")
