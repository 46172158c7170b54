"""Corpus jobs over a folder of Parquet tables: each takes (spark, data_dir) and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlpulse.llm import decontamination, exact_copies, language, lm_scoring, mixing, neighbours, repeats, simhash, token_alignment, toxicity, warc
from crawlpulse.llm.storage import new_folder, settled


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document, the newest document with exactly the same text, which stays."""
    found = exact_copies.exact_copies(_table(spark, data_dir, "documents"), keep="largest")
    return found.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """How toxic each document is, with the labelled documents it resembles."""
    return toxicity.toxicity(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document stands in benchmark items; from a twentieth of its words on, it is contaminated."""
    hits = decontamination.benchmark_hits(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
    return hits.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        decontamination.contaminated().alias("contaminated"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near-duplicates that each document belongs to, over four-word shingles and up to four differing bits."""
    return simhash.near_duplicates(_table(spark, data_dir, "documents"), shingle=4, distance=4)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents a training run of 1.5 times the corpus takes, how often and when, in the order of first use."""
    mixed = mixing.mix(_table(spark, data_dir, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "positions").orderBy(F.get("positions", F.lit(0)).asc_nulls_last(), "doc_id")


def document_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language each document's text is written in, learned from the documents whose language is known."""
    return language.languages(_table(spark, data_dir, "documents"))


def page_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages as WARC files, read them back and tell how each page was stored.

    A page without an id has none in the result either. Rows that repeat a page
    in every column are one capture.
    """
    folder = new_folder(spark, "archive")
    warc.write_archives(_table(spark, data_dir, "pages"), folder)
    page_id = F.regexp_extract(F.get("metadata", F.lit(0)), "page-id: ([^\r]*)", 1).try_cast("long")
    stored = settled(
        warc.captures(warc.read_records(spark, folder)).select(
            "record_id",
            page_id.alias("page_id"),
            F.col("response.type").alias("record_type"),
            F.col("response.refers_to").alias("refers_to"),
            F.col("response.payload_bytes").alias("payload_bytes"),
            F.col("response.payload_sha256").alias("payload_digest"),
        )
    )
    whole = stored.filter("record_type = 'response'")
    first = whole.select(F.col("record_id").alias("refers_to"), F.struct("page_id", "payload_bytes", "payload_digest").alias("first"))
    again = stored.filter("record_type = 'revisit'").join(first, "refers_to")
    return whole.select("page_id", "payload_bytes", "payload_digest", "record_type", F.lit(None).cast("long").alias("refers_to")).unionByName(
        again.select("page_id", "first.payload_bytes", "first.payload_digest", "record_type", F.col("first.page_id").alias("refers_to"))
    )


def quality_likeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much each document reads like those labelled as good, measured against the whole corpus."""
    good = _table(spark, data_dir, "labels").filter("quality = 1")
    return lm_scoring.cross_entropy_difference(_table(spark, data_dir, "documents"), good)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document repeats passages of at least 100 bytes from earlier ones, and what is left without them."""
    found = repeats.without_repeats(_table(spark, data_dir, "documents"))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, span: n + span["end"] - span["start"])
    return found.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"), "kept_sha256")


def document_token_alignment(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How a byte-level vocabulary's tokens lie over a SentencePiece model's in each document, and how usual those links are.

    Both files are in ``tokenizer_dir``, which defaults to the folder ``TOKENIZER_DIR``.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    aligned = token_alignment.align(_table(spark, data_dir, "documents"), os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2(F.col("groups").cast("binary"), 256))
    found = token_alignment.with_support(aligned.withColumn("groups_sha256", digest).drop("groups"))
    return found.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty most similar vectors for every vector whose id is divisible by 20."""
    vectors = _table(spark, data_dir, "embeddings")
    return neighbours.nearest(vectors, vectors.filter(F.col("vec_id") % 20 == 0), 20)
