"""Find documents whose texts are exactly equal by sorting the corpus by content."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: A text with fewer copies than this is never treated as a heavy one.
LEAST_HEAVY = 1000
#: Characters at the start of a text by which it is sorted first; splitters hold no more of it.
HEAD = 64


def exact_copies(
    docs: DataFrame,
    keep: str = "smallest",
    normalise: Callable[[Column], Column] = lambda text: text,
    carry: Sequence[str] = (),
    least_heavy: int = LEAST_HEAVY,
) -> DataFrame:
    """One row per document of ``docs`` (``doc_id``, ``text``), naming the equal document that stays.

    Texts are range-partitioned by their normalised bytes at sampled
    splitters and sorted, so equal texts become neighbours and are compared in
    full. Splitters hold the start of a text and a hash that tells apart texts
    with the same start, so the sample stays small however long texts are. A text with so many copies that it would fill a good part of one
    partition is settled before the sort by aggregating within each input
    split; there are at most four such texts per partition.

    Returns ``doc_id``, ``keep_id`` (the ``smallest`` or ``largest`` id of the
    group), ``group_size``, ``kept``, ``text_sha256`` (of the normalised text),
    ``text`` and, as the struct ``carried``, the columns named in ``carry``.

    A null text counts as empty. Rows that repeat an id and text share its
    decision. A null id stays only in a group without any other id. An empty
    table gives an empty result.
    """
    if keep not in ("smallest", "largest"):
        raise ValueError(f"keep is 'smallest' or 'largest', not {keep!r}")
    best = F.min if keep == "smallest" else F.max
    content = normalise(F.coalesce(F.col("text"), F.lit("")))
    carried = [F.struct(*carry).alias("carried")] if carry else []
    rows = docs.select("doc_id", "text", *carried).withColumn("text_sha256", F.sha2(content, 256))

    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    heavy_from = max(least_heavy, docs.count() // (4 * partitions))
    heavy = rows.groupBy(F.xxhash64(content).alias("hash")).count().filter(F.col("count") >= heavy_from).select("hash")
    settled = (
        rows.withColumn("hash", F.xxhash64(content))
        .join(F.broadcast(heavy), "hash", "left_semi")
        .groupBy("text_sha256")
        .agg(best("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    )
    flagged = rows.join(F.broadcast(settled), "text_sha256", "left")

    equal = Window.partitionBy("head", "hash", content)
    compared = (
        flagged.filter(F.col("group_size").isNull())
        .withColumns({"head": F.substring(content, 1, HEAD), "hash": F.xxhash64(content)})
        .repartitionByRange("head", "hash")
        .withColumn("keep_id", best("doc_id").over(equal))
        .withColumn("group_size", F.count("*").over(equal))
    )
    return compared.drop("head", "hash").unionByName(flagged.filter(F.col("group_size").isNotNull())).select(
        "doc_id",
        "keep_id",
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        "text_sha256",
        "text",
        *(["carried"] if carry else []),
    )
