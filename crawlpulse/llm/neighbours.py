"""Find, for a set of query vectors, the most similar of all vectors."""

from __future__ import annotations

import heapq
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from crawlpulse.llm.storage import settled

#: Bytes of vectors in one task, of the queries and of the vectors they are compared with.
QUERY_BYTES, SLICE_BYTES = 16 << 20, 64 << 20
#: How many queries and vectors are multiplied at once.
TILE = (512, 4096)
#: Float32 sums of products of 8-bit codes are exact over so many dimensions.
EXACT = 1024


class _Codes:
    """Vectors as 8-bit codes: code times scale is within ``error`` (a length) of the vector."""

    def __init__(self, vectors: np.ndarray):
        self.scale = np.abs(vectors).max(axis=1) / 127
        codes = np.rint(vectors / self.scale[:, None])
        self.codes = codes.astype(np.int8)
        self.error = np.linalg.norm(vectors - codes * self.scale[:, None], axis=1)
        self.norm = np.linalg.norm(vectors, axis=1)


def _bounds(q: _Codes, queries: slice, v: _Codes, vectors: slice) -> tuple[np.ndarray, np.ndarray]:
    """Least and greatest inner product that each query and vector of a tile can have, by their codes."""
    product = np.zeros((len(q.scale[queries]), len(v.scale[vectors])))
    for at in range(0, q.codes.shape[1], EXACT):
        left, right = (side.codes[rows, at : at + EXACT].astype(np.float32) for side, rows in ((q, queries), (v, vectors)))
        product += left @ right.T
    product *= q.scale[queries, None] * v.scale[vectors]
    # |qv - q'v'| = |q(v - v') + (q - q')v'|, and v' is no longer than v and its error. The last part covers rounding.
    slack = np.outer(q.norm[queries], v.error[vectors] + 1e-9 * v.norm[vectors]) + np.outer(q.error[queries], v.norm[vectors] + v.error[vectors])
    return product - slack, product + slack


def _nearest(query_ids: list, queries: np.ndarray, ids: list, vectors: np.ndarray, k: int) -> list[list[tuple]]:
    """For each query a heap of its ``k`` best ``(score, place)``, places counted down from the first vector."""
    q, v = _Codes(queries), _Codes(vectors)
    place = {one: i for i, one in enumerate(ids)}
    own = np.array([place.get(one, -1) for one in query_ids])
    heaps: list[list[tuple]] = [[] for _ in query_ids]
    at_once = max(1, (4 << 20) // vectors.shape[1])
    for first in range(0, len(ids), TILE[1]):
        there = slice(first, min(first + TILE[1], len(ids)))
        for top in range(0, len(query_ids), TILE[0]):
            here = slice(top, min(top + TILE[0], len(query_ids)))
            low, high = _bounds(q, here, v, there)
            mine = np.flatnonzero((own[here] >= there.start) & (own[here] < there.stop))
            low[mine, own[here][mine] - first] = high[mine, own[here][mine] - first] = -np.inf
            # No vector can be among the best whose greatest possible score is under k others' least.
            full = np.array([h[0][0] if len(h) == k else -np.inf for h in heaps[here]])
            floor = np.maximum(full, np.partition(low, -k, axis=1)[:, -k]) if low.shape[1] > k else full
            rows, columns = np.nonzero((high >= floor[:, None]) & (high > -np.inf))
            for part in range(0, len(rows), at_once):
                r, c = rows[part : part + at_once], columns[part : part + at_once] + first
                scores = (queries[r + top] * vectors[c]).sum(axis=1)
                # Vectors come in the order of their ids, so ties with what a full heap has lose.
                better = scores > full[r]
                for score, i, j in zip(scores[better].tolist(), (r[better] + top).tolist(), c[better].tolist()):
                    if len(heaps[i]) < k:
                        heapq.heappush(heaps[i], (score, -j))
                    elif (score, -j) > heaps[i][0]:
                        heapq.heapreplace(heaps[i], (score, -j))
    return heaps


def nearest(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The ``k`` vectors with the largest inner product with each query, its own row left out: ``query_id``, ``rank``, ``vec_id``, ``score``.

    ``vectors`` has ``vec_id`` and ``embedding``, an array of numbers; ``queries``
    has the ``vec_id`` of those to search for. Results are exact: scores are
    sums in double precision, rank 1 is the nearest, ties go to the smaller id,
    and a query with fewer than ``k`` others gets them all.

    Queries and vectors are dealt into groups of bounded size, and a task
    multiplies one group of queries with one of vectors in tiles of 8-bit codes.
    The codes' rounding errors bound each score; only pairs that can be among the
    best are computed in full, and each task passes on ``k`` rows per query.

    Without effect are null ids and vectors that are null, empty, all zeros or
    hold a null or a number that isn't finite. Of different vectors under one
    id, the one that sorts first counts. Vectors are compared with those of
    their own length only.
    """
    spark = vectors.sparkSession
    value = F.col("embedding").cast("array<double>")
    finite = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < math.inf)) & F.exists(value, lambda x: x != 0)
    rows = settled(vectors.filter(F.col("vec_id").isNotNull() & finite).groupBy("vec_id").agg(F.min("embedding").alias("embedding")))
    asked = settled(rows.join(queries.select("vec_id"), "vec_id", "left_semi"))

    size = F.sum(F.size("embedding").cast("long") * 8)
    n, n_bytes = rows.agg(F.count("*"), size).first()
    query_groups = math.ceil((asked.agg(size).first()[0] or 0) / QUERY_BYTES) or 1
    # As many tasks as the session wants, but none with less than a tile.
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    slices = max(math.ceil((n_bytes or 0) / SLICE_BYTES), min(tasks // query_groups, n // TILE[1]), 1)

    def dealt(df: DataFrame, own: int, other: int, names: tuple[str, str], asks: bool) -> DataFrame:
        group = F.pmod(F.xxhash64("vec_id"), F.lit(own)).cast("int")
        return df.select("vec_id", "embedding", F.lit(asks).alias("asks"), group.alias(names[0]), F.explode(F.sequence(F.lit(0), F.lit(other - 1))).alias(names[1]))

    pairs = dealt(asked, query_groups, slices, ("queries", "slice"), True).unionByName(dealt(rows, slices, query_groups, ("slice", "queries"), False))
    kind = vectors.schema["vec_id"].dataType

    def search(table: pa.Table) -> pa.Table:
        table = table.sort_by("vec_id")
        sides = []
        for asks in (True, False):
            part = table.filter(pa.compute.equal(table["asks"], asks))
            values = part["embedding"].combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(np.float64)
            sides.append((part["vec_id"].to_pylist(), values.reshape(len(part), -1) if len(part) else values))
        (query_ids, wanted), (ids, there) = sides
        heaps = _nearest(query_ids, wanted, ids, there, k) if query_ids and ids else []
        found = [(query, ids[-place], score) for query, heap in zip(query_ids, heaps) for score, place in heap]
        columns = list(zip(*found)) or [(), (), ()]
        return pa.table({"query_id": pa.array(columns[0], table.schema.field("vec_id").type), "vec_id": pa.array(columns[1], table.schema.field("vec_id").type), "score": pa.array(columns[2], pa.float64())})

    name = kind.simpleString()
    found = pairs.groupBy("queries", "slice", F.size("embedding").alias("dimensions")).applyInArrow(search, f"query_id {name}, vec_id {name}, score double")
    best = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", best).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
