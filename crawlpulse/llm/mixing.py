"""Mix sources into one training order with target weights that change as training goes on."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crawlpulse.llm.storage import settled

#: Weights of the sources in their order, repeating.
WEIGHTS = (3.0, 1.0, 2.0)
#: How strongly a source is drawn on at the start and at the end of training, in the order of the sources, repeating.
SCHEDULES = ((1.5, 0.5), (0.5, 1.5), (1.0, 1.0))
WORD = r"[^\x20\x09-\x0D]+"


def _cycle(values: Sequence[float], number: Column) -> Column:
    return F.element_at(F.array(*[F.lit(float(v)) for v in values]), (F.pmod(number, F.lit(len(values))) + 1).cast("int"))


def source_targets(
    sizes: DataFrame,
    share: float = 1.5,
    most: float = 2.0,
    weights: Sequence[float] = WEIGHTS,
    schedules: Sequence[tuple[float, float]] = SCHEDULES,
) -> DataFrame:
    """One row per source of ``sizes`` (``source``, ``size``) with the words that the mix wants of it.

    The sources share ``share`` times all words by weight. None gives more than
    ``most`` times its own words; what it can't give goes to the others by
    weight. With sources ordered by the level at which they are exhausted, the
    first one that isn't exhausted at the level left for it fixes the level of
    all that follow.
    """
    numbered = (
        sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("number", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1)
        .withColumn("weight", _cycle(weights, F.col("number")))
        .withColumn("cap", most * F.col("source_size"))
    )
    by_level = Window.orderBy(F.col("cap") / F.col("weight"), "number")
    everything = by_level.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    before = by_level.rowsBetween(Window.unboundedPreceding, -1)
    onward = by_level.rowsBetween(0, Window.unboundedFollowing)
    left = share * F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    return (
        numbered.withColumn("level", left / F.sum("weight").over(onward))
        .withColumn("open", F.col("level") < F.col("cap") / F.col("weight"))
        .withColumn("level", F.min_by(F.when(F.col("open"), F.col("level")), F.when(F.col("open"), F.col("cap") / F.col("weight"))).over(everything))
        .select(
            "source",
            "source_size",
            F.coalesce(F.least("cap", F.col("weight") * F.col("level")), "cap").alias("target"),
            _cycle([a for a, _ in schedules], F.col("number")).alias("at_start"),
            _cycle([b for _, b in schedules], F.col("number")).alias("at_end"),
        )
    )


def mix(
    docs: DataFrame,
    share: float = 1.5,
    most: float = 2.0,
    weights: Sequence[float] = WEIGHTS,
    schedules: Sequence[tuple[float, float]] = SCHEDULES,
    carry: Sequence[str] = (),
) -> DataFrame:
    """One row per document of ``docs`` (``doc_id``, ``text``, ``source``) with its places in the training order.

    A source's documents stand in a fixed order drawn from their ids, and are
    taken whole, in as many passes as its target needs; the last one taken is
    that which brings the source nearest to its target. A source's weight moves
    in a straight line over training, from its schedule's first value to the
    second. The integral of that line says which part of the source's words is
    due by a time; its inverse gives each taken document its time.

    Returns ``doc_id``, ``source``, ``size`` (words), ``source_size``,
    ``target``, ``taken`` (words the mix takes, repeats counted),
    ``positions`` (a time from 0 to 1 for each time the document is taken) and,
    as the struct ``carried``, the columns named in ``carry``.

    Null and blank texts have size 0 and are never taken. Null sources form one
    source. Rows that repeat an id count as documents of their own. An empty
    table gives an empty result.
    """
    sizes = docs.select(
        "doc_id",
        "source",
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        # Documents without an id are drawn by their text.
        F.xxhash64("doc_id", F.when(F.col("doc_id").isNull(), F.col("text"))).alias("draw"),
        F.xxhash64("text").alias("content"),
        *([F.struct(*carry).alias("carried")] if carry else []),
    )
    # Each source is cut along its order into about as many pieces as a piece has documents.
    bits = max(1, docs.count().bit_length() // 2)
    sizes = sizes.withColumn("piece", F.shiftright("draw", 64 - bits))
    pieces = settled(sizes.groupBy("source", "piece").agg(F.sum("size").alias("piece_size")))
    targets = source_targets(pieces.withColumnRenamed("piece_size", "size"), share, most, weights, schedules)

    along = Window.partitionBy("source").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    pieces = pieces.withColumn("ahead", F.coalesce(F.sum("piece_size").over(along), F.lit(0)))
    pieces = pieces.join(targets, pieces["source"].eqNullSafe(targets["source"])).drop(targets["source"])

    within = Window.partitionBy("source", "piece").orderBy("draw", "doc_id", "size", "content").rowsBetween(Window.unboundedPreceding, 0)
    placed = sizes.withColumn("upto", F.sum("size").over(within))
    placed = placed.join(
        pieces.withColumnsRenamed({"source": "of_source", "piece": "of_piece"}),
        F.col("source").eqNullSafe(F.col("of_source")) & (F.col("piece") == F.col("of_piece")),
    )
    middle = F.col("ahead") + F.col("upto") - F.col("size") / 2
    passes = F.greatest(F.lit(0), F.ceil((F.col("target") - middle) / F.col("source_size"))).cast("int")
    passes = F.when(F.col("size") > 0, passes).otherwise(0)
    a, b = F.col("at_start"), F.col("at_end")

    def time(k: Column) -> Column:
        due = F.least(F.lit(1.0), (k * F.col("source_size") + F.col("middle")) / F.col("target"))
        return (a + b) * due / (a + F.sqrt(a * a + (b * b - a * a) * due))

    return (
        placed.withColumn("middle", middle)
        .withColumn("passes", passes)
        .withColumn("positions", F.when(F.col("passes") > 0, F.transform(F.sequence(F.lit(0), F.col("passes") - 1), time)).otherwise(F.array().cast("array<double>")))
        .select("doc_id", "source", "size", "source_size", "target", (F.col("size") * F.col("passes")).alias("taken"), "positions", *(["carried"] if carry else []))
    )


def training_order(docs: DataFrame) -> DataFrame:
    """The documents that the mix takes with all their columns, once for each time they are taken, sorted by ``training_position``."""
    columns = [c for c in docs.columns if c != "training_position"]
    taken = mix(docs, carry=columns).select("carried", F.explode("positions").alias("training_position"))
    return taken.select(*[F.col("carried")[c].alias(c) for c in columns], "training_position").orderBy("training_position", "doc_id")
