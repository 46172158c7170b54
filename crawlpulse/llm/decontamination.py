"""Find the words of documents that benchmark items contain."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crawlpulse.llm.storage import settled

WINDOW = 13
SHINGLE = 5
#: Rows of one shingle that are joined in one task; a shingle with more of them is spread.
CROWD = 100_000
#: So many of the most frequent shingles are looked at for spreading: no other can hold more than a thousandth of all rows.
CROWDED = 1000

#: A filter takes 2 to the power of at most so many bits, 16 MB, and counts of shingles as many bytes.
FILTER_BITS, COUNT_BITS = 27, 21

#: What separates words: every ASCII character but digits and letters.
_LOWER = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower())
_PAD = b" " * 8
_ODD = np.uint64(0x9E3779B97F4A7C15)
#: What keeps the first 0 to 8 of eight bytes.
_FIRST = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def words(text: str | None) -> list[bytes]:
    """A text's words in UTF-8, with A to Z lower-cased."""
    return (text or "").encode("utf-8", "surrogatepass").translate(_LOWER).split()


class Words:
    """A text's :func:`words`, found and hashed in bulk.

    ``hashes`` are made of each word's first and last eight bytes. They only
    find places to compare, so words that share one do no harm.
    """

    def __init__(self, text: pa.StringScalar) -> None:
        given = text.as_buffer()
        self.text = b"".join((_PAD, b"" if given is None else bytes(given).translate(_LOWER), _PAD))
        inside = np.frombuffer(self.text, np.uint8) != 32
        edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
        self.starts, self.ends = edges[::2], edges[1::2]
        eight = np.ndarray(len(self.text) - 7, np.uint64, self.text, strides=(1,))
        length = self.ends - self.starts
        head = eight[self.starts] & _FIRST[np.minimum(length, 8)]
        self.hashes = head ^ np.where(length > 8, eight[self.ends - 8] * _ODD, np.uint64(0))

    def __len__(self) -> int:
        return len(self.starts)

    def between(self, start: int, end: int) -> list[bytes]:
        return self.text[self.starts[start] : self.ends[min(end, len(self)) - 1]].split()

    def shingles(self, size: int) -> np.ndarray:
        """A key for each run of ``size`` words."""
        n = max(0, len(self) - size + 1)
        keys = np.full(n, size, np.uint64)
        for i in range(size):
            keys = (keys ^ self.hashes[i : i + n]) * _ODD
            keys ^= keys >> np.uint64(32)
        return keys


@dataclass
class Filter:
    """Tells which keys may be among those it was made of, all of which pass.

    Each key sets two of 2 to the power of ``width`` bits, named by its first
    and its last bits. ``sizes`` are the lengths of the shingles in it.
    """

    bits: np.ndarray
    width: int
    sizes: list[int]

    @classmethod
    def of(cls, keys: DataFrame) -> Filter:
        """The filter of ``keys`` (``key``, ``size``), put together from pieces of 32,768 bits."""
        n, sizes = keys.agg(F.count("*"), F.collect_set("size")).first()
        width = min(FILTER_BITS, max(15, n.bit_length() + 8))
        both = F.array(F.shiftrightunsigned("key", 64 - width) + 1, F.col("key").bitwiseAND((1 << width) - 1) + 1)
        pieces = keys.select(F.explode(both).alias("bit")).groupBy(F.bitmap_bucket_number("bit").alias("piece")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("bit")).alias("bits"))
        bits = np.zeros(1 << (width - 3), np.uint8)
        for piece, part in pieces.collect():
            bits[(piece - 1) << 12 : piece << 12] = np.frombuffer(part, np.uint8)
        return cls(bits, width, sorted(sizes))

    def places(self, keys: np.ndarray) -> np.ndarray:
        """Where in ``keys`` those stand that pass."""
        found = np.arange(len(keys))
        for bit in (lambda k: k >> np.uint64(64 - self.width), lambda k: k & np.uint64((1 << self.width) - 1)):
            at = bit(keys[found])
            found = found[(self.bits[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8)) & 1 == 1]
        return found


def _slots(keys: np.ndarray) -> np.ndarray:
    return (keys >> np.uint64(64 - COUNT_BITS)).astype(np.int64)


def _shingled(items: DataFrame, shingle: int) -> DataFrame:
    """The distinct shingles of all items."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text in batch.column("text"):
                w = Words(text)
                keys = np.unique(w.shingles(min(shingle, len(w)))) if len(w) else np.empty(0, np.uint64)
                yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(np.full(len(keys), min(shingle, len(w)), np.int32))], ["key", "size"])

    return items.select("text").mapInArrow(cut, "key long, size int").distinct()


def _counts(docs: DataFrame, wanted: Filter) -> np.ndarray:
    """How often shingles that pass ``wanted`` occur in ``docs``, added up by the first bits of their keys."""
    held = docs.sparkSession.sparkContext.broadcast(wanted)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.empty(0, np.int64)]
            for text in batch.column("text"):
                w = Words(text)
                for size in held.value.sizes:
                    keys = w.shingles(size)
                    found.append(_slots(keys[held.value.places(keys)]))
            slots, n = np.unique(np.concatenate(found), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(slots), pa.array(n)], ["slot", "n"])

    counted = docs.select("text").mapInArrow(count, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(1 << COUNT_BITS, np.int64)
    counts[counted.column("slot").to_numpy()] = counted.column("n").to_numpy()
    return counts


def _windows(items: DataFrame, counts: np.ndarray, window: int, shingle: int) -> DataFrame:
    """Each distinct window with its rarest shingle's ``key``, ``size`` and ``offset``, and the items that hold it.

    Windows with a shingle that no document has are left out.
    """
    held = items.sparkSession.sparkContext.broadcast(counts)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for item, text in zip(batch.column("item"), batch.column("text")):
                w = Words(text)
                if not len(w):
                    continue
                length, size = min(window, len(w)), min(shingle, len(w))
                keys = w.shingles(size)
                n = held.value[_slots(keys)]
                rank = np.empty(len(keys), np.int64)
                rank[np.lexsort((keys, n))] = np.arange(len(keys))
                offset = np.lib.stride_tricks.sliding_window_view(rank, length - size + 1).argmin(axis=1)
                starts = np.arange(len(offset))
                starts = starts[n[starts + offset] > 0]
                for part in np.array_split(starts, len(starts) // 10_000 + 1):
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array(keys[part + offset[part]].view(np.int64)),
                            pa.array(np.full(len(part), size, np.int32)),
                            pa.array(offset[part]),
                            pa.array([w.between(a, a + length) for a in part], pa.list_(pa.binary())),
                            pa.array([item.as_py()] * len(part), pa.string()),
                        ],
                        ["key", "size", "offset", "window", "item"],
                    )

    cut_up = items.mapInArrow(cut, "key long, size int, offset long, window array<binary>, item string")
    return cut_up.groupBy("key", "size", "offset", "window").agg(F.collect_set("item").alias("items"))


def _places(docs: DataFrame, wanted: Filter, window: int, shingle: int) -> DataFrame:
    """For each document a row with its ``n_words``, and one for each place ``at`` where a shingle in ``wanted`` may stand.

    The latter hold the ``words`` from ``first`` on that a window around the
    shingle could cover. ``row`` tells documents apart, whatever their ids.
    """
    held = docs.sparkSession.sparkContext.broadcast(wanted)
    kind = docs.schema["doc_id"].dataType.simpleString()
    names = ["row", "doc_id", "n_words", "key", "at", "first", "words"]

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kinds = [pa.int64(), batch.schema.field("doc_id").type, *[pa.int64()] * 4, pa.list_(pa.binary())]
            rows = []

            def table() -> pa.RecordBatch:
                return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

            for row, doc_id, text in zip(*(batch.column(c).to_pylist() for c in ("row", "doc_id")), batch.column("text")):
                w = Words(text)
                rows.append((row, doc_id, len(w), None, None, None, None))
                for size in held.value.sizes:
                    around = window - size if size == shingle else 0
                    keys = w.shingles(size)
                    places = held.value.places(keys)
                    for at, key in zip(places.tolist(), keys[places].view(np.int64).tolist()):
                        first = max(0, at - around)
                        rows.append((row, None, None, key, at, first, w.between(first, at + size + around)))
                        if len(rows) == 10_000:
                            yield table()
                            rows = []
            if rows:
                yield table()

    numbered = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text")
    return numbered.mapInArrow(find, f"row long, doc_id {kind}, n_words long, key long, at long, first long, words array<binary>")


def _joined(places: DataFrame, windows: DataFrame, crowd: int) -> DataFrame:
    """Where each window begins (``start``) and ends (``end``) in each document ``row``, and the ``items`` that hold it.

    A shingle that stands at many places is spread over as many tasks as its
    places fill, and its windows are sent to each.
    """
    often = places.groupBy("key").count().orderBy(F.desc("count"), "key").limit(CROWDED).filter(F.col("count") > crowd)
    tasks = F.broadcast(settled(often.select("key", F.ceil(F.col("count") / crowd).alias("tasks"))))
    number = F.coalesce("tasks", F.lit(1))
    spread = places.join(tasks, "key", "left").withColumn("task", F.pmod(F.xxhash64("row", "at"), number)).drop("tasks")
    copied = windows.join(tasks, "key", "left").withColumn("task", F.explode(F.sequence(F.lit(0).cast("long"), number - 1))).drop("tasks", "size")
    start, size = F.col("at") - F.col("offset"), F.size("window")
    same = F.when(start >= F.col("first"), F.slice("words", (start - F.col("first") + 1).cast("int"), size) == F.col("window"))
    return spread.join(copied, ["key", "task"]).filter(same).select("row", start.alias("start"), (start + size).alias("end"), "items")


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, shingle: int = SHINGLE, crowd: int = CROWD) -> DataFrame:
    """One row per row of ``docs`` (``doc_id``, ``text``) with what it holds of ``benchmark`` (``item_id``, ``text``).

    A window is a run of ``window`` words of an item, or all of a shorter item.
    A document that contains a window contains each of its shingles, so it is
    enough to join the two on the window's rarest one. Where it occurs, the
    window's place follows from the shingle's offset; places that would begin
    before the document are dropped, and the others are compared word for word.
    Only filters and counts of fixed size are held by every task; they save
    work, and the join decides. A shingle at more than ``crowd`` places is
    joined in several tasks.

    Returns ``doc_id``, ``n_words``, ``n_hit`` (words inside any window),
    ``spans`` (those words' places, from the first to the one after the last)
    and ``items`` (ids as sorted strings).

    Null texts and texts without words have no words and no hits; items without
    words are never found. A null item id reads as the empty string. Repeated
    rows are returned as often as they are given, and so are rows without an id.
    An empty benchmark hits nothing.
    """
    shingle = min(shingle, window)
    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item"), "text").filter("text is not null")
    counts = _counts(docs, Filter.of(settled(_shingled(items, shingle))))
    windows = settled(_windows(items, counts, window, shingle))
    found = settled(_places(docs, Filter.of(windows.select("key", "size").distinct()), window, shingle))
    hits = _joined(found.filter("key is not null").drop("doc_id", "n_words"), windows, crowd)

    # Windows that touch or overlap make one span: a new one begins beyond all earlier ends.
    before = Window.partitionBy("row").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    begins = F.coalesce(F.col("start") > F.max("end").over(before), F.lit(True))
    spans = (
        hits.withColumn("begins", begins.cast("long"))
        .withColumn("span", F.sum("begins").over(Window.partitionBy("row").orderBy("start", "end")))
        .groupBy("row", "span")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"), F.array_distinct(F.flatten(F.collect_set("items"))).alias("items"))
        .groupBy("row")
        .agg(
            F.sum(F.col("end") - F.col("start")).alias("n_hit"),
            F.array_sort(F.collect_list(F.struct("start", "end"))).alias("spans"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"),
        )
    )
    none = F.array().cast("array<struct<start: long, end: long>>"), F.array().cast("array<string>")
    return (
        found.filter("key is null")
        .select("row", "doc_id", "n_words")
        .join(spans, "row", "left")
        .select("doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"), F.coalesce("spans", none[0]).alias("spans"), F.coalesce("items", none[1]).alias("items"))
    )


def contaminated(least_share: int = 20) -> Column:
    """Whether at least one word in ``least_share`` of a document found by :func:`benchmark_hits` is hit."""
    return (F.col("n_hit") > 0) & (least_share * F.col("n_hit") >= F.col("n_words"))
