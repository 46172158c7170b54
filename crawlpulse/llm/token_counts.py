"""Keep token totals up to date from batches of added, removed and revised documents."""

from __future__ import annotations

import base64
import os
import uuid
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlpulse.llm.storage import settled

#: How the rank files' vocabularies cut text before merging bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
KEYS = ("source", "lang", "tokenizer")


@lru_cache(maxsize=2)
def _encoding(ranks: bytes):
    import tiktoken

    merges = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=merges, special_tokens={})


def tokens(docs: DataFrame, rank_file: str) -> DataFrame:
    """``docs`` (``doc_id``, ``text``, ``source``, ``lang``) without the text, with ``tokenizer`` (the file's name) and ``tokens``.

    ``rank_file`` holds a byte-level vocabulary as ranks and is sent to the
    tasks. Null and empty texts have no tokens.
    """
    with open(rank_file, "rb") as file:
        ranks = docs.sparkSession.sparkContext.broadcast(file.read())
    kind = docs.schema["doc_id"].dataType.simpleString()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = _encoding(ranks.value)
        for batch in batches:
            n = [len(encoding.encode_ordinary(t.as_py() or "")) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("doc_id", "source", "lang")), pa.array(n, pa.int64())], ["doc_id", "source", "lang", "tokens"])

    counted = docs.select("doc_id", F.col("source").cast("string").alias("source"), F.col("lang").cast("string").alias("lang"), "text").mapInArrow(
        count, f"doc_id {kind}, source string, lang string, tokens long"
    )
    return counted.withColumn("tokenizer", F.lit(os.path.basename(rank_file)))


def changes(before: DataFrame | None, after: DataFrame | None) -> DataFrame:
    """Signed rows for documents taken out (``before``) and put in (``after``).

    A new document is in ``after`` alone and a deleted one in ``before`` alone; a
    revised one is in both, with its old and its new count.
    """
    signed = [df.select(*KEYS, "tokens", F.lit(sign).alias("sign")) for df, sign in ((before, -1), (after, 1)) if df is not None]
    if not signed:
        raise ValueError("a batch takes documents out, puts some in, or both")
    return signed[0] if len(signed) == 1 else signed[0].union(signed[1])


def commit(signed: DataFrame, ledger: str, batch: str) -> None:
    """Add a batch of signed rows (from :func:`changes`) to the totals kept in the folder ``ledger``.

    The batch's sums are appended under a number of this attempt, with how many
    rows the attempt has. Committing a batch again, after a failure or by
    mistake, changes no total: :func:`totals` reads one whole attempt of each.
    """
    sums = signed.groupBy(*KEYS).agg(F.sum("sign").alias("documents"), F.sum(F.col("sign") * F.col("tokens")).alias("tokens"))
    attempt = settled(sums.withColumns({"batch": F.lit(batch), "attempt": F.lit(uuid.uuid4().hex)}))
    attempt.withColumn("attempt_rows", F.lit(attempt.count())).write.mode("append").parquet(ledger)


def totals(spark: SparkSession, ledger: str) -> DataFrame:
    """``source``, ``lang``, ``tokenizer``, ``documents`` and ``tokens`` over all batches committed to ``ledger``.

    Null sources and languages are groups of their own. Groups whose documents
    are all gone are left out. A ledger without a batch gives an empty result.
    """
    try:
        rows = spark.read.parquet(ledger)
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return spark.createDataFrame([], "source string, lang string, tokenizer string, documents long, tokens long")
    whole = rows.groupBy("batch", "attempt").agg(F.count("*").alias("there"), F.max("attempt_rows").alias("written")).filter("there = written")
    chosen = whole.groupBy("batch").agg(F.min("attempt").alias("attempt"))
    sums = rows.join(chosen, ["batch", "attempt"], "left_semi").groupBy(*KEYS).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
    return sums.filter("documents != 0 OR tokens != 0")
