"""Parsing of the crawler's text fields into typed values.

Every function returns a Column and stays inside Spark's generated code: no
Python runs per row.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Year-first wall-clock text, to the minute or the second, with '-' or '/'
# between the date fields.
LOCAL_TIME_PATTERN = r"^\d{4}[-/]\d{1,2}[-/]\d{1,2} \d{1,2}:\d{1,2}(:\d{1,2})?$"

# A decimal number: optional sign, digits with an optional fraction, optional
# exponent.
NUMBER_PATTERN = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_local_time(c: str | Column) -> Column:
    """Text ``y-M-d H:m[:s]`` (or with '/') to a local ``timestamp_ntz``.

    Anything else, including impossible dates, becomes null.
    """
    c = _col(c)
    return F.when(
        c.rlike(LOCAL_TIME_PATTERN),
        F.coalesce(c.try_cast("timestamp_ntz"), F.translate(c, "/", "-").try_cast("timestamp_ntz")),
    )


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` applied to ``value``, which is written into the plan once however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _shifted(t: Column, to: str) -> Column:
    """A number with an exponent, its point moved as text and the fraction cut off."""
    whole = F.regexp_extract(t, r"^[+-]?(\d*)", 1)
    digits = F.concat(whole, F.regexp_extract(t, r"\.(\d*)", 1))
    exponent = F.regexp_extract(t, r"[eE]([+-]?\d+)$", 1).try_cast("int")
    read = F.struct(digits.alias("digits"), F.ltrim(digits, F.lit("0")).alias("rest"), (F.length(whole).cast("bigint") + exponent).alias("point"))

    def cut(n: Column) -> Column:
        # How many digits stand before the point, leading zeros left out. No integer has over 19.
        size = n["point"] - F.length(n["digits"]) + F.length(n["rest"])
        none = (n["rest"] == "") | (size <= 0) | (size.isNull() & t.rlike("[eE]-"))
        kept = F.least(size, F.lit(20)).cast("int")
        number = F.concat(F.when(t.startswith("-"), "-").otherwise(""), F.rpad(F.substring(n["rest"], F.lit(1), kept), kept, F.lit("0")))
        return F.when(none, F.lit(0).cast(to)).when(size <= 19, number.try_cast(to))

    return _with(read, cut)


def parse_count(c: str | Column, to: str = "bigint") -> Column:
    """A decimal number, truncated toward zero to an integer; junk becomes null.

    Surrounding spaces are ignored. Plain integers take the fast integer
    cast. In other numbers the fraction is cut off as text, however long it is.
    Values outside the integer range become null instead of failing.
    """
    c = _col(c)
    t = F.trim(c)
    whole = F.regexp_extract(t, r"^[+-]?\d*", 0)
    cut = F.when(whole.isin("", "+", "-"), F.lit(0).cast(to)).otherwise(whole.try_cast(to))
    # This way the rare case adds next to nothing to the code generated for each column.
    scaled = _with(t, lambda number: _shifted(number, to))
    slow = F.when(t.rlike(NUMBER_PATTERN), F.when(F.lower(t).contains("e"), scaled).otherwise(cut))
    return F.coalesce(c.try_cast(to), slow)


def account_code(c: str | Column) -> Column:
    """Account code of a display name: its characters A-Z, in order.

    Lower case, full-width letters, digits, CJK and punctuation vanish, so two
    names may share a code and a name may clean to ''.
    """
    return F.regexp_replace(_col(c), "[^A-Z]", "")


def is_present(c: str | Column) -> Column:
    """True when a raw field holds something: neither null nor ''."""
    c = _col(c)
    return c.isNotNull() & (c != "")
