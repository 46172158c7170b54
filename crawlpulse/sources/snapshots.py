"""The snapshot table: one row per crawl x post x visible own comment.

Raw rows arrive with every field as text. ``clean_snapshots`` binds the twelve
columns by name and casts them to the typed schema below, dropping nothing.
Post counters repeat on each comment row of a crawl; the operators undo that
denormalization with distinct projections.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crawlpulse.functions import account_code, local_date, parse_count, parse_local_time

# The twelve fields of a snapshot row, in the crawler's standard order.
RAW_COLUMNS = (
    "user",
    "crawler_time",
    "post_time",
    "link",
    "like",
    "comment",
    "forward",
    "child_comment_level",
    "child_comment_comment_id",
    "child_comment_comment_time",
    "child_comment_like",
    "child_comment_reply",
)

TIME_COLUMNS = ("crawler_time", "post_time", "child_comment_comment_time")
COUNT_COLUMNS = ("like", "comment", "forward", "child_comment_like", "child_comment_reply")

# Raw columns whose text is parsed, in the order data-quality reports list them.
PARSED_COLUMNS = (
    "crawler_time",
    "post_time",
    "like",
    "comment",
    "forward",
    "child_comment_level",
    "child_comment_comment_time",
    "child_comment_like",
    "child_comment_reply",
)

RAW_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in RAW_COLUMNS])

CLEAN_SCHEMA = T.StructType(
    [
        T.StructField("user", T.StringType(), True),
        T.StructField("crawler_time", T.TimestampNTZType(), True),
        T.StructField("post_time", T.TimestampNTZType(), True),
        T.StructField("link", T.StringType(), True),
        T.StructField("like", T.LongType(), True),
        T.StructField("comment", T.LongType(), True),
        T.StructField("forward", T.LongType(), True),
        T.StructField("child_comment_level", T.IntegerType(), True),
        T.StructField("child_comment_comment_id", T.StringType(), True),
        T.StructField("child_comment_comment_time", T.TimestampNTZType(), True),
        T.StructField("child_comment_like", T.LongType(), True),
        T.StructField("child_comment_reply", T.LongType(), True),
        T.StructField("crawl_date", T.DateType(), True),
    ]
)


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` in a folder of Parquet tables."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_raw_snapshots(spark: SparkSession, path: str) -> DataFrame:
    """Raw snapshot rows from Parquet, every field as text, bound by name."""
    df = spark.read.parquet(path)
    return df.select(*[F.col(c).cast("string").alias(c) for c in RAW_COLUMNS])


@cache
def raw_fields_parsed() -> dict[str, F.Column]:
    """The cleaned expression of every parsed raw column, keyed by column name.

    They are put together once and then used again: that takes thousands of calls to
    Spark, which a stream would otherwise repeat for every batch.
    """
    exprs = {c: parse_local_time(c) for c in TIME_COLUMNS}
    exprs.update({c: parse_count(c) for c in COUNT_COLUMNS})
    exprs["child_comment_level"] = parse_count("child_comment_level", "int")
    return exprs


@cache
def _clean_columns() -> tuple[F.Column, ...]:
    """The columns of the typed schema, from raw text columns."""
    exprs = raw_fields_parsed() | {"user": account_code("user"), "crawl_date": local_date(raw_fields_parsed()["crawler_time"])}
    return tuple(exprs.get(c, F.col(c)).alias(c) for c in CLEAN_SCHEMA.fieldNames())


def clean_snapshots(raw: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Cast raw text rows to the typed snapshot schema; one output row per input row.

    ``user`` becomes its account code; times become local ``timestamp_ntz``;
    counters become 64-bit integers truncated toward zero; ``link`` and the
    comment id are kept as text ('' stays ''). ``crawl_date`` is the local
    date of the crawl. Columns named in ``keys`` are carried through first.
    """
    return raw.select(*keys, *_clean_columns())


def load_snapshots(spark: SparkSession, data_dir: str, table: str = "crawl_rows") -> DataFrame:
    """Clean snapshots of the raw table ``table`` in ``data_dir``, parsed lazily inside each query's own scan."""
    return clean_snapshots(read_raw_snapshots(spark, table_path(data_dir, table)))


def write_clean_snapshots(snapshots: DataFrame, path: str) -> None:
    """Write the clean table, partitioned by local crawl date.

    The rebalance hint clusters rows by crawl date so each task writes few
    partition folders, while adaptive execution splits a heavy day over several
    tasks and merges light ones. Later reports filter on ``crawl_date`` and
    read only the folders they need.
    """
    (
        snapshots.hint("rebalance", "crawl_date")
        .write.mode("overwrite")
        .partitionBy("crawl_date")
        .parquet(path)
    )


def read_clean_snapshots(spark: SparkSession, path: str) -> DataFrame:
    """Read a clean table written by ``write_clean_snapshots``."""
    return spark.read.schema(CLEAN_SCHEMA).parquet(path).select(*CLEAN_SCHEMA.fieldNames())
