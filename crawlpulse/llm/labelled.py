"""Bounded samples of labelled documents to learn from, and the split that keeps some for testing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: One in so many documents is held out.
FOLDS = 5


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is kept from learning, by the checksum of its id; a null id never is."""
    return F.coalesce(F.pmod(F.crc32(F.col(doc_id).cast("string")), F.lit(FOLDS)) == 0, F.lit(False))


def sample(docs: DataFrame, labels: DataFrame, label: str, per_label: int) -> list[tuple[object, str, object]]:
    """At most ``per_label`` rows ``(doc_id, text, label)`` of each label, the same ones in every run.

    Ids are dealt into ``per_label`` bins by hash. Of each bin, the one with the
    least second hash is taken, so the sample is spread over all ids, and tasks
    pass on one id per bin however many documents share a label. Rows held out, without a text or without a label are left out.
    """
    known = labels.select("doc_id", F.col(label).alias("label")).filter(F.col("label").isNotNull() & ~held_out())
    there = docs.filter("text is not null").select("doc_id").join(known, "doc_id")
    bins = there.groupBy("label", F.pmod(F.xxhash64("doc_id"), F.lit(per_label)).alias("bin")).agg(F.min_by("doc_id", F.xxhash64(F.lit("draw"), "doc_id")).alias("doc_id"))
    rows = docs.select("doc_id", "text").join(F.broadcast(bins.select("doc_id", "label")), "doc_id").filter("text is not null")
    return sorted(((r["doc_id"], r["text"], r["label"]) for r in rows.collect()), key=lambda r: (r[0], r[2], r[1]))
