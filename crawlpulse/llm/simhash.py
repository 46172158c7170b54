"""Group near-duplicate documents by the bits in which their SimHash fingerprints differ."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crawlpulse.llm.components import components
from crawlpulse.llm.storage import settled

BITS = 64
#: Shingles whose bits are counted at once.
CHUNK = 1 << 16
#: Up to this many fingerprints with one signature are compared pair by pair.
SMALL_RUN = 8


def fingerprint(text: str | None, shingle: int) -> int:
    """The SimHash of a text's word shingles: a bit is set if it is set in over half of their hashes.

    Words are split at ASCII white space and lower-cased from A to Z. A text
    with fewer words than a shingle is one shingle; one without words has 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate(len(w) + 1 for w in words))
    starts = [0, *ends[:-1]]
    spans = zip(starts, ends[min(shingle, len(words)) - 1 :])
    hashes = np.fromiter((xxhash.xxh64_intdigest(joined[a : b - 1], 42) for a, b in spans), dtype="<u8")
    ones = np.zeros(BITS, dtype=np.int64)
    for i in range(0, len(hashes), CHUNK):
        octets = hashes[i : i + CHUNK].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (a long holding the 64 bits) of each document."""

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(t.as_py(), shingle) for t in batch.column("text")], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found.view(np.int64))], ["doc_id", "fingerprint"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(of, f"doc_id {kind}, fingerprint long")


def segments(distance: int) -> list[tuple[int, int]]:
    """Cut the bits into the fewest segments of which one holds at most one of ``distance`` differing bits."""
    n = max(2, distance // 2 + 1)
    cuts = [round(i * BITS / n) for i in range(n + 1)]
    return list(zip(cuts, cuts[1:]))


def _signatures(distance: int) -> tuple[list[Column], list[int]]:
    """For each bit, its segment's other bits with the bit's number ahead; and the first bit of each segment."""
    columns = []
    for start, end in segments(distance):
        for bit in range(start, end):
            mask = ((1 << end) - (1 << start)) & ~(1 << bit)
            signed = mask - (1 << BITS) if mask >> (BITS - 1) else mask
            others = F.col("fingerprint").bitwiseAND(F.lit(signed).cast("long"))
            columns.append(F.shiftrightunsigned(others, start) * BITS + bit)
    return columns, [start for start, _ in segments(distance)]


def _linker(distance: int, firsts: list[int]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    first = np.isin(np.arange(BITS), firsts)

    def near(a: np.ndarray, b: np.ndarray, bit: np.ndarray) -> np.ndarray:
        # Equal segments share every signature; only the one for the first bit links them.
        differ = a ^ b
        return (np.bitwise_count(differ) <= distance) & (first[bit] | ((differ >> bit.astype(np.uint64)) & np.uint64(1) == 1))

    def spanning(run: np.ndarray, bit: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Links that join all fingerprints of a long run that are linked through it, fewer than it has members."""
        waiting, rest = [], run
        while len(rest) or waiting:
            if not waiting:
                waiting, rest = [rest[0]], rest[1:]
            at = waiting.pop()
            hit = near(rest, at, np.full(len(rest), bit))
            if hit.any():
                yield np.full(hit.sum(), at), rest[hit]
                waiting.extend(rest[hit])
                rest = rest[~hit]

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """``batches`` are sorted by signature; a run of equal ones may go on in the next batch."""
        held_s, held_f = np.empty(0, np.int64), np.empty(0, np.uint64)
        for batch in _with_end(batches):
            if batch is not None:
                s = np.concatenate([held_s, batch.column("signature").to_numpy(zero_copy_only=False)])
                f = np.concatenate([held_f, batch.column("fingerprint").to_numpy(zero_copy_only=False).view(np.uint64)])
                if not len(s):
                    continue
                whole = np.searchsorted(s, s[-1])
                held_s, held_f, s, f = s[whole:], f[whole:], s[:whole], f[:whole]
            else:
                s, f = held_s, held_f
            if len(s) < 2:
                continue
            starts = np.flatnonzero(np.r_[True, s[1:] != s[:-1]])
            lengths = np.diff(np.r_[starts, len(s)])
            small = np.repeat(lengths <= SMALL_RUN, lengths)
            bits = s & (BITS - 1)
            a, b = [], []
            for lag in range(1, min(SMALL_RUN, len(s))):
                i = np.flatnonzero((s[lag:] == s[:-lag]) & small[lag:])
                i = i[near(f[i], f[i + lag], bits[i])]
                a.append(f[i])
                b.append(f[i + lag])
            for k in np.flatnonzero(lengths > SMALL_RUN):
                for x, y in spanning(f[starts[k] : starts[k] + lengths[k]], int(bits[starts[k]])):
                    a.append(x)
                    b.append(y)
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x).view(np.int64)) for x in (a, b)], ["a", "b"])

    return links


def _with_end(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    yield from batches
    yield None


def near_duplicates(docs: DataFrame, shingle: int, distance: int) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hexadecimal digits) and ``component_id`` of each document of ``docs``.

    Two documents are linked if their fingerprints differ in at most
    ``distance`` bits; ``component_id`` is the least id reachable over links.

    The bits are cut into segments few enough that, in any linked pair, one
    segment differs by one bit at most. Each fingerprint is indexed under every
    segment with each one of its bits left out, so linked pairs meet under an
    equal signature, where their distance is verified. Copies count once: only
    distinct fingerprints are indexed. Fingerprints meeting in large numbers
    yield a spanning set of links, not all pairs.

    Null and blank texts have fingerprint 0 and are linked like others. A
    component whose ids are all null has a null id. Repeated rows are returned
    as often as given.
    """
    marked = settled(fingerprints(docs, shingle))
    distinct = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("least_id"))
    columns, firsts = _signatures(distance)
    found = (
        distinct.select("fingerprint", F.explode(F.array(*columns)).alias("signature"))
        .repartition("signature")
        .sortWithinPartitions("signature", "fingerprint")
        .mapInArrow(_linker(distance, firsts), "a long, b long")
    )
    roots = components(found)
    rooted = distinct.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    least = rooted.groupBy("root").agg(F.min("least_id").alias("component_id"))
    groups = rooted.join(least, "root").select("fingerprint", "component_id")
    return marked.join(groups, "fingerprint").select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
