"""Remove passages that already occur earlier in the corpus, byte by byte."""

from __future__ import annotations

import hashlib
from bisect import bisect_left
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crawlpulse.llm.storage import new_folder, settled

#: Bytes of the grams that make up the first buckets; a power of two.
GRAM = 32
#: Bytes of a text that are looked at together.
PIECE = 1 << 20
#: Buckets with more entries than this are refined further.
LARGE = 4096
#: Fewer large buckets than this are sent to every task; more are joined by a shuffle.
BROADCAST = 1 << 20

_A, _B = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)


def _refined(buckets: np.ndarray, offset: int) -> np.ndarray:
    """Buckets of strings twice as long, named by the buckets at a place and ``offset`` bytes later."""
    mixed = buckets[:-offset] * _A + buckets[offset:] * _B
    return mixed ^ (mixed >> np.uint64(29))


def grams(data: np.ndarray, size: int) -> np.ndarray:
    """The bucket of each run of ``size`` bytes, refined from single bytes by doubling; equal runs share one."""
    buckets = (data.astype(np.uint64) + np.uint64(1)) * _B
    length = 1
    while length < size:
        buckets = _refined(buckets, length)
        length *= 2
    return buckets


def stretches(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cut the strings of ``length`` bytes, by where they start, into stretches that share their least gram bucket.

    Returns that bucket, the first start and the number of strings of each
    stretch. Equal strings lie in stretches of the same bucket.
    """
    if len(data) < length:
        return np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64)
    first = grams(data, GRAM)
    least, width, span = first, 1, length - GRAM + 1
    while 2 * width <= span:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    if width < span:
        least = np.minimum(least[: len(least) - (span - width)], least[span - width :])
    starts = np.flatnonzero(np.r_[True, least[1:] != least[:-1]])
    counts = np.diff(np.r_[starts, len(least)])
    return least[starts], starts, counts


def _recurring(data: np.ndarray, buckets: np.ndarray) -> np.ndarray:
    """Which of a text's stretches may hold equal strings themselves, as the gram that names them recurs."""
    first = grams(data, GRAM)
    values, places = np.unique(first[np.isin(first, buckets)], return_counts=True)
    return np.isin(buckets, values[places > 1])


def _bytes(text: str | None) -> bytes:
    return (text or "").encode("utf-8", "surrogatepass")


def _cut(length: int):
    """Rows for each document's stretches.

    Each batch sends one row per bucket to meet those of other batches. Further
    rows of the bucket are known to be shared: they are dealt out by a number of
    their own and name their bucket apart, so no bucket gathers in one place.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            none = np.empty(0, np.int64)
            rows, buckets, starts, counts, again = [none], [none.view(np.uint64)], [none], [none], [none.astype(bool)]
            for row, text in enumerate(batch.column("text")):
                data = np.frombuffer(_bytes(text.as_py()), np.uint8)
                for at in range(0, max(0, len(data) - length + 1), PIECE):
                    piece = data[at : at + PIECE + length - 1]
                    b, s, n = stretches(piece, length)
                    buckets.append(b)
                    starts.append(s + at)
                    counts.append(n)
                    again.append(_recurring(piece, b))
                    rows.append(np.full(len(b), row))
            bucket = np.concatenate(buckets)
            _, first, which, times = np.unique(bucket, return_index=True, return_inverse=True, return_counts=True)
            later = np.ones(len(bucket), bool)
            later[first] = False
            shared = (times[which] > 1) | np.concatenate(again)
            dealt = np.where(later, bucket + np.arange(1, len(bucket) + 1).astype(np.uint64) * _A, bucket)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").take(pa.array(np.concatenate(rows))),
                    pa.array(dealt.view(np.int64)),
                    pa.array(np.concatenate(starts)),
                    pa.array(np.concatenate(counts)),
                    pa.array(bucket.view(np.int64), mask=~shared),
                ],
                ["doc_id", "dealt", "start", "count", "bucket"],
            )

    return run


def _places(data: np.ndarray, buckets: np.ndarray) -> dict[int, list[int]]:
    """Where the grams of each of some buckets start in a text."""
    places: dict[int, list[int]] = {int(b): [] for b in buckets}
    for at in range(0, len(data) - GRAM + 1, PIECE):
        first = grams(data[at : at + PIECE + GRAM - 1], GRAM)
        found = np.flatnonzero(np.isin(first, buckets))
        for bucket, place in zip(first[found].tolist(), (found + at).tolist()):
            places[bucket].append(place)
    return places


def _copied(length: int):
    """Rows for those stretches that share a bucket: their bytes and where their gram starts in them.

    A string belongs to the first gram of its bucket, so stretches are cut behind
    each. What a text has seen itself comes out as a span without bytes.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, found = [], []
            for row, (text, shared) in enumerate(zip(batch.column("text"), batch.column("shared"))):
                data, shared = _bytes(text.as_py()), shared.as_py()
                buckets = np.array([s["bucket"] for s in shared], np.int64).view(np.uint64)
                places, own, span = _places(np.frombuffer(data, np.uint8), np.unique(buckets)), set(), None
                for s, bucket in sorted(zip(shared, buckets.tolist()), key=lambda x: x[0]["start"]):
                    start, stop = s["start"], s["start"] + s["count"]
                    grams_there = places[bucket]
                    at = bisect_left(grams_there, start)
                    while start < stop:
                        last = min(grams_there[at], stop - 1)
                        part = data[start : last + length]
                        if part not in own:
                            own.add(part)
                            rows.append(row)
                            found.append((start, last + length, grams_there[at] - start, part))
                        elif span is not None and rows[span] == row and start <= found[span][1]:
                            found[span] = (found[span][0], last + length, None, None)
                        else:
                            span = len(rows)
                            rows.append(row)
                            found.append((start, last + length, None, None))
                        start, at = last + 1, at + 1
            starts, ends, offsets, parts = zip(*found) if found else ((), (), (), ())
            columns = [batch.column("doc_id").take(pa.array(rows, pa.int64())), *(pa.array(c, kind) for c, kind in ((starts, pa.int64()), (ends, pa.int64()), (offsets, pa.int32()))), pa.array(parts, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "end", "gram", "data"])

    return run


def _seen_before(length: int):
    """Spans of strings that an earlier row of their bucket has; rows come sorted by bucket, document and start."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bucket, seen = None, set()
        for batch in batches:
            rows, spans = [], []
            columns = (batch.column(c).to_pylist() for c in ("bucket", "start", "data"))
            for row, (b, start, data) in enumerate(zip(*columns)):
                if b != bucket:
                    bucket, seen = b, set()
                end = -1
                for at in range(len(data) - length + 1):
                    string = data[at : at + length]
                    if string in seen:
                        if start + at > end:
                            rows.append(row)
                            spans.append([start + at, 0])
                        end = spans[-1][1] = start + at + length
                    else:
                        seen.add(string)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(rows, pa.int64())), pa.array([s[0] for s in spans], pa.int64()), pa.array([s[1] for s in spans], pa.int64())],
                ["doc_id", "start", "end"],
            )

    return run


def _bytes_of(start: Column, size: Column) -> Column:
    return F.substring(F.col("data"), start + 1, size)


def _firsts(entries: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The first entry with each content, and the spans of the others, which repeat it whole."""
    order = F.struct(F.col("doc_id").isNull().alias("missing"), "doc_id", "start")
    named = entries.withColumn("digest", F.unhex(F.sha2("data", 256)))
    firsts = settled(named.groupBy("digest", "low", "high").agg(F.min(order).alias("first"), F.any_value("gram").alias("gram"), F.any_value("data").alias("data"), F.count("*").alias("n")))
    again = named.select("doc_id", "start", "end", "digest", order.alias("here")).join(firsts.filter("n > 1").select("digest", "first"), "digest").filter("here != first")
    return firsts.select("first.doc_id", "first.start", "gram", "data", "low", "high"), again.select("doc_id", "start", "end")


def _refined_entries(entries: DataFrame, length: int) -> tuple[DataFrame, list[DataFrame]]:
    """Entries with a ``bucket`` that few others share, and the spans known to be repeated by then.

    An entry's strings have between ``low`` and ``high`` (left out) bytes before
    their gram. What all of them have in common names the entry's bucket: the gram
    at first. Where a bucket is large, its entries are halved by that number, and
    their new buckets reach further to one side. Equal strings stay together, and in
    the end a bucket is one whole string, of which only the first entry is left.
    """
    done, spans = [], []
    while True:
        entries, again = _firsts(entries)
        spans.append(again)
        common = _bytes_of(F.col("gram") - F.col("low"), F.lit(length + 1) - F.col("high") + F.col("low"))
        entries = entries.withColumn("bucket", F.xxhash64(common))
        large = settled(entries.groupBy("bucket").count().filter(F.col("count") > LARGE).select("bucket"))
        n_large = large.count()
        large = F.broadcast(large) if n_large < BROADCAST else large
        done.append(entries.join(large, "bucket", "left_anti").select("bucket", "doc_id", "start", "data"))
        if not n_large:
            return reduce(DataFrame.unionByName, done), spans
        middle = F.floor((F.col("low") + F.col("high")) / 2).cast("int")
        halves = F.array(F.struct(F.col("low").alias("from"), middle.alias("to")), F.struct(middle.alias("from"), F.col("high").alias("to")))
        halved = entries.filter("high - low > 1").join(large, "bucket", "left_semi").select("*", F.inline(halves))
        skip = F.greatest(F.lit(0), F.col("gram") - F.col("to") + 1)
        stop = F.least(F.length("data") - length + 1, F.col("gram") - F.col("from") + 1)
        halved = halved.withColumns({"skip": skip, "stop": stop}).filter("skip < stop")
        entries = halved.select(
            "doc_id",
            (F.col("start") + F.col("skip")).alias("start"),
            (F.col("start") + F.col("stop") + length - 1).alias("end"),
            (F.col("gram") - F.col("skip")).alias("gram"),
            _bytes_of(F.col("skip").cast("int"), (F.col("stop") - F.col("skip") + length - 1).cast("int")).alias("data"),
            F.col("from").alias("low"),
            F.col("to").alias("high"),
        )


def _remaining(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What is left of each text without its spans."""
    for batch in batches:
        rows = []
        for text, spans in zip(batch.column("text"), batch.column("spans")):
            data = _bytes(text.as_py())
            removed: list[list[int]] = []
            for s in sorted((s["start"], min(s["end"], len(data))) for s in spans.as_py() or () if s["start"] < len(data)):
                if removed and s[0] <= removed[-1][1]:
                    removed[-1][1] = max(s[1], removed[-1][1])
                else:
                    removed.append([*s])
            ends = [0, *(b for _, b in removed)]
            left = b"".join(data[a:b] for a, b in zip(ends, [*(a for a, _ in removed), len(data)]))
            rows.append((len(data), removed, left, hashlib.sha256(left).hexdigest()))
        sizes, removed, left, digests = zip(*rows) if rows else ((), (), (), ())
        span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("doc_id"),
                pa.array(sizes, pa.int64()),
                pa.array([[{"start": a, "end": b} for a, b in r] for r in removed], span),
                pa.array(left, pa.binary()),
                pa.array(digests, pa.string()),
            ],
            ["doc_id", "n_bytes", "removed", "kept", "kept_sha256"],
        )


def without_repeats(docs: DataFrame, length: int = 100) -> DataFrame:
    """One row per document of ``docs`` (``doc_id``, ``text``) without the bytes that repeat earlier ones.

    A byte goes if it lies in a string of ``length`` bytes that also starts
    earlier: in a document with a smaller id, or further ahead in the same one.
    Strings are judged on the texts as given, whatever else is removed.

    As in building a suffix array by refining buckets, strings are first put
    into buckets of short grams, and the bucket of a longer one follows from
    those of its start and of a later offset. Each string is filed under the
    least gram bucket inside it, so one entry stands for a stretch of
    neighbouring strings. Of entries with the same bytes only the first goes on.
    Large buckets are refined by what their entries hold further on, again and
    again, until few entries share one; only those are compared string by
    string. Of documents with equal texts, only the first is looked at.

    Returns ``doc_id``, ``n_bytes``, ``removed`` (spans of bytes), ``kept`` (the
    other bytes joined) and ``kept_sha256``.

    A null text counts as empty. Null ids come last. Rows that repeat an id and
    its text are one document, returned as often as given; if texts under one
    id differ, what is removed from one goes from all. ``length`` is at least 32.
    """
    if length < GRAM:
        raise ValueError(f"length is at least {GRAM}, not {length}")
    kind = docs.schema["doc_id"].dataType.simpleString()
    firsts = docs.groupBy(F.sha2("text", 256)).agg(F.min("doc_id").alias("first")).select("first").distinct()
    texts = docs.select("doc_id", "text").join(firsts, F.col("doc_id").eqNullSafe(F.col("first")), "left")
    texts = texts.select("doc_id", "text", (F.col("first").isNull() & F.col("doc_id").isNotNull()).alias("is_copy"))
    originals = texts.filter(~F.col("is_copy")).select("doc_id", "text")
    entries = originals.mapInArrow(_cut(length), f"doc_id {kind}, dealt long, start long, count long, bucket long")
    shared = (
        entries.withColumn("entries", F.count("*").over(Window.partitionBy("dealt")))
        .filter("entries > 1 OR bucket IS NOT NULL")
        .groupBy(F.col("doc_id").alias("of"))
        .agg(F.collect_set(F.struct(F.coalesce("bucket", "dealt").alias("bucket"), "start", "count")).alias("shared"))
    )
    folder = new_folder(docs.sparkSession, "stretches")
    copied = originals.join(shared, F.col("doc_id").eqNullSafe(F.col("of"))).select("doc_id", "text", "shared")
    copied.mapInArrow(_copied(length), f"doc_id {kind}, start long, end long, gram int, data binary").write.option("compression", "zstd").parquet(folder)
    copied = docs.sparkSession.read.parquet(folder)
    strings = copied.filter("data IS NOT NULL").withColumns({"low": F.lit(0), "high": F.lit(length - GRAM + 1)})
    refined, known = _refined_entries(strings, length)
    compared = (
        refined.repartition("bucket")
        .sortWithinPartitions("bucket", F.col("doc_id").asc_nulls_last(), "start")
        .mapInArrow(_seen_before(length), f"doc_id {kind}, start long, end long")
    )
    found = reduce(DataFrame.unionByName, [copied.filter("data IS NULL").select("doc_id", "start", "end"), *known], compared)
    spans = found.groupBy(F.col("doc_id").alias("of")).agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    size = F.octet_length("text").cast("long")
    whole = F.when(F.col("is_copy") & (size >= length), F.array(F.struct(F.lit(0).cast("long").alias("start"), size.alias("end"))))
    return (
        texts.join(spans, F.col("doc_id").eqNullSafe(F.col("of")), "left")
        .select("doc_id", "text", F.coalesce(whole, "spans").alias("spans"))
        .mapInArrow(_remaining, f"doc_id {kind}, n_bytes long, removed array<struct<start: long, end: long>>, kept binary, kept_sha256 string")
    )
