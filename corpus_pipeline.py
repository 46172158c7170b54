"""Turn the documents of a folder into a training set: clean, deduplicate, decontaminate and mix them.

Each stage takes ``(spark, docs, data_dir)`` and returns the documents that go
on to the next one. ``run`` applies them in turn, keeping each stage's result in
the folder that all executors share.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlpulse.llm import decontamination, exact_copies, mixing, simhash, toxicity
from crawlpulse.llm.storage import new_folder


def _named(docs: DataFrame) -> DataFrame:
    """``docs`` with an id for each: documents without one go by their text."""
    return docs.withColumn("doc_id", F.coalesce("doc_id", -F.abs(F.xxhash64("text") / 2).cast("long") - 1))


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """``docs`` but for those whose id in :func:`_named` is among ``dropped``."""
    kept = _named(docs.withColumn("given_id", F.col("doc_id"))).join(dropped.select("doc_id"), "doc_id", "left_anti")
    return kept.withColumn("doc_id", F.col("given_id")).select(docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the labelled examples don't mark as toxic."""
    scored = toxicity.toxicity(_named(docs), spark.read.parquet(f"{data_dir}/labels.parquet"))
    return _without(docs, scored.filter("predicted = 1"))


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each set of equal texts, the newest, in a single row however often it is given."""
    others = [c for c in docs.columns if c not in ("doc_id", "text")]
    kept = exact_copies.exact_copies(docs, keep="largest", carry=others).filter("kept")
    carried = ["carried"] if others else []
    # Rows that repeat an id and text may differ elsewhere; which one stays must not depend on their order.
    order = F.xxhash64(F.to_json(F.struct(F.col("text").isNull().alias("missing"), *carried)))
    rows = kept.groupBy("text_sha256").agg(F.min_by(F.struct("doc_id", "text", *carried), order).alias("row")).select("row.*")
    return rows.select("doc_id", "text", *(f"{c}.*" for c in carried)).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near-duplicates, the oldest."""
    grouped = simhash.near_duplicates(_named(docs), shingle=4, distance=4)
    return _without(docs, grouped.filter("doc_id != component_id"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents of which less than a twentieth stands in benchmark items."""
    hits = decontamination.benchmark_hits(_named(docs), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    return _without(docs, hits.filter(decontamination.contaminated()))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents in training order, once for each time the mix takes them, with their ``training_position``."""
    return mixing.training_order(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact copies", drop_copies),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("source mix", mix_sources),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training set made from the ``documents`` table of ``data_dir``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        folder = new_folder(spark, name.replace(" ", "-"))
        stage(spark, docs, data_dir).write.parquet(folder)
        docs = spark.read.parquet(folder)
    return docs
