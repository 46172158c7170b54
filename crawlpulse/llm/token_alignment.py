"""Align the tokens that two tokenizers cut the same texts into, and count which tokens stand for each other."""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlpulse.llm.storage import new_folder, settled
from crawlpulse.llm.token_counts import PATTERN

#: Texts are aligned together until they hold so many characters; a longer text is aligned alone.
PORTION = 1 << 20
#: Fewer than so many pairs of tokens are sent to every task.
COMMON = 1 << 20


@lru_cache(maxsize=1)
def _byte_level(file: bytes):
    """The tokenizer of a byte-level BPE file, and the bytes of each of its tokens."""
    import tiktoken

    model = json.loads(file)["model"]
    # Bytes that can't be printed stand as characters from U+0100 on.
    printed = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printed]
    as_byte = {chr(b): b for b in printed} | {chr(256 + i): b for i, b in enumerate(others)}
    merged = ["".join(m.split(" ") if isinstance(m, str) else m) for m in model["merges"]]
    ids = [model["vocab"][token] for token in merged]
    if ids != sorted(ids):
        raise ValueError("the vocabulary doesn't number its tokens in the order in which they are merged")
    alphabet = {token: model["vocab"][token] for token in as_byte}
    ranks = {bytes(as_byte[c] for c in token): rank for token, rank in (alphabet | dict(zip(merged, ids))).items()}
    return tiktoken.Encoding("byte-level", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}), {rank: token for token, rank in ranks.items()}


@lru_cache(maxsize=1)
def _pieces(file: bytes):
    """The tokenizer of a SentencePiece model, and the bytes of each of its pieces."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_proto=file)
    names = enumerate(map(model.id_to_piece, range(model.vocab_size())))
    return model, {i: bytes([int(name[3:5], 16)]) if model.is_byte(i) else name.replace("▁", " ").encode() for i, name in names}


class _Side:
    """One tokenizer's tokens as numbers: how long each is, and how it is written with a separator behind it."""

    def __init__(self, tokens: dict[int, bytes], within: str, last: str):
        self.tokens = [tokens.get(i, b"") for i in range(max(tokens) + 1)]
        self.length = np.array([len(t) for t in self.tokens])
        self.written = np.array([[f"{i}{within}", f"{i}{last}"] for i in range(len(self.tokens))], "S")

    def spells(self, ids: list[int], text: bytes) -> bool:
        return b"".join(map(self.tokens.__getitem__, ids)) == text

    def table(self, ids: list[list[int]]) -> pd.DataFrame:
        """One row per token: its document, number, and where it starts and ends in the joined texts."""
        token = np.fromiter(chain.from_iterable(ids), np.int64)
        end = np.cumsum(self.length[token])
        doc = np.repeat(np.arange(len(ids)), [len(one) for one in ids])
        return pd.DataFrame({"doc": doc, "start": end - self.length[token], "end": end, "token": token})


def _links(a: pd.DataFrame, b: pd.DataFrame) -> pd.DataFrame:
    """One row per overlap of an A and a B token. Of two tokens that overlap, the later one starts inside the other."""
    a, b = a[["doc", "start", "token"]], b[["doc", "start", "token"]]
    found = pd.merge_asof(a, b, on="start", by="doc", suffixes=("_a", "_b"))
    # Where both start together, the first direction has the link already.
    later = b[~np.isin(b["start"].to_numpy(), a["start"].to_numpy(), assume_unique=True)]
    return pd.concat([found, pd.merge_asof(later, a, on="start", by="doc", suffixes=("_b", "_a"))])


def _counted(links: pd.DataFrame, docs: int) -> pa.Array:
    """Each document's different links, with how often it has each."""
    keys = (links["doc"].to_numpy() << 42) | (links["token_a"].to_numpy() << 21) | links["token_b"].to_numpy()
    keys.sort()
    first = np.flatnonzero(np.diff(keys, prepend=-1))
    times, keys = np.diff(first, append=len(keys)), keys[first]
    columns = [pa.array(c.astype(np.int32)) for c in ((keys >> 21) & 0x1FFFFF, keys & 0x1FFFFF, times)]
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(keys >> 42, np.arange(docs + 1)).astype(np.int32)), pa.StructArray.from_arrays(columns, ["a", "b", "times"]))


def _groups(a: pd.DataFrame, b: pd.DataFrame, side_a: _Side, side_b: _Side, docs: int) -> tuple[np.ndarray, list[str]]:
    """Each document's number of groups, and its groups as text."""
    ends = np.intersect1d(a["end"].to_numpy(), b["end"].to_numpy(), assume_unique=True)
    group_a, group_b = np.searchsorted(ends, a["end"].to_numpy()), np.searchsorted(ends, b["end"].to_numpy())
    last_a, last_b = np.diff(group_a, append=len(ends)) > 0, np.diff(group_b, append=len(ends)) > 0
    # A group's A tokens stand before its B tokens.
    before_a = np.concatenate([[0], np.cumsum(np.bincount(group_b, minlength=len(ends)))])
    after_b = np.cumsum(np.bincount(group_a, minlength=len(ends)))
    written = np.empty(len(a) + len(b), max(side_a.written.dtype, side_b.written.dtype))
    written[np.arange(len(a)) + before_a[group_a]] = side_a.written[a["token"].to_numpy(), last_a.astype(int)]
    written[np.arange(len(b)) + after_b[group_b]] = side_b.written[b["token"].to_numpy(), last_b.astype(int)]
    tokens = np.bincount(a["doc"], minlength=docs) + np.bincount(b["doc"], minlength=docs)
    texts = [written[stop - n : stop].tobytes().translate(None, b"\0")[:-1].decode() for stop, n in zip(np.cumsum(tokens), tokens)]
    return np.bincount(a["doc"].to_numpy()[last_a], minlength=docs), texts


def _portions(texts: list[str | None]) -> Iterator[list[str]]:
    held, size = [], 0
    for text in texts:
        if held and size + len(text or "") > PORTION:
            yield held
            held, size = [], 0
        held.append(text or "")
        size += len(text or "")
    if held:
        yield held


def align(docs: DataFrame, byte_level_file: str, piece_file: str) -> DataFrame:
    """How the tokens of two tokenizers lie over each other in each document.

    Tokenizer A is a byte-level BPE file, B a SentencePiece model; both read each
    whole text (``doc_id``, ``text``) behind one space, special tokens being plain
    text. Tokens are placed by their bytes. Returns one row per row of ``docs``:

    * ``doc_id``; ``n_a`` and ``n_b``, the numbers of tokens;
    * ``n_groups`` and ``groups``: the text is cut wherever an A and a B token end
      together. ``1,2|7;3|8,9`` are two groups, A's ids before the bar;
    * ``links``: the different pairs of an A and a B token that overlap, with how
      many ``times`` the document has each.

    A text that is null or empty, or that the tokens of A or B don't spell (B may
    change characters), has no tokens: zeros, an empty string and no links.
    Rows that repeat an id are aligned each by itself.
    """
    context = docs.sparkSession.sparkContext
    with open(byte_level_file, "rb") as a, open(piece_file, "rb") as b:
        files = context.broadcast((a.read(), b.read()))
    kind = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (encoder, tokens), (model, pieces) = _byte_level(files.value[0]), _pieces(files.value[1])
        side_a, side_b = _Side(tokens, ",", "|"), _Side(pieces, ",", ";")
        for batch in batches:
            row = 0
            for texts in _portions(batch.column("text").to_pylist()):
                ids_a = [encoder.encode_ordinary(f" {text}") if text else [] for text in texts]
                ids_b = model.encode(texts, num_threads=1)
                for i, text in enumerate(texts):
                    there = f" {text}".encode()
                    if not (text and side_a.spells(ids_a[i], there) and side_b.spells(ids_b[i], there)):
                        ids_a[i], ids_b[i] = [], []
                a, b = side_a.table(ids_a), side_b.table(ids_b)
                n_groups, groups = _groups(a, b, side_a, side_b, len(texts))
                counts = [pa.array(n, pa.int64()) for n in (list(map(len, ids_a)), list(map(len, ids_b)), n_groups)]
                columns = [batch.column("doc_id").slice(row, len(texts)), *counts, pa.array(groups, pa.string()), _counted(_links(a, b), len(texts))]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_a", "n_b", "n_groups", "groups", "links"])
                row += len(texts)

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, n_a long, n_b long, n_groups long, groups string, links array<struct<a: int, b: int, times: int>>")


def with_support(aligned: DataFrame) -> DataFrame:
    """Adds to each row of ``aligned`` how well the corpus bears out its ``links``, which are left out.

    A pair of tokens counts as often as rows have it linked. ``n_links`` is the
    number of the row's links, repeats included, ``count_sum`` the sum of their
    counts, and ``n_best`` how many of them are the most frequent of all links of
    their A token. Rows without links get zeros.

    Pairs that very many rows have are few, so every task gets their counts;
    only the other pairs are joined by a shuffle, where none is frequent.
    """
    spark = aligned.sparkSession
    folder = new_folder(spark, "alignment")
    aligned.withColumn("row", F.monotonically_increasing_id()).write.option("compression", "zstd").parquet(folder)
    rows = spark.read.parquet(folder)
    links = rows.select("row", F.inline("links"))
    counts = settled(links.groupBy("a", "b").agg(F.count("*").alias("count")))
    # One row per token of A's vocabulary.
    most = counts.groupBy("a").agg(F.max("count").alias("most"))
    counts = counts.join(F.broadcast(most), "a").select("a", "b", "count", (F.col("count") == F.col("most")).alias("best"))
    # Fewer than COMMON pairs can have more than that share of all.
    often = (counts.agg(F.sum("count")).first()[0] or 0) / COMMON
    common, rare = F.broadcast(counts.filter(F.col("count") > often)), counts.filter(F.col("count") <= often)
    known = links.join(common, ["a", "b"]).unionByName(links.join(common, ["a", "b"], "left_anti").join(rare, ["a", "b"]))
    sums = known.groupBy("row").agg(
        F.sum("times").alias("n_links"), F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"), F.sum(F.col("times") * F.col("count")).alias("count_sum")
    )
    return rows.drop("links").join(sums, "row", "left").drop("row").fillna(0, ["n_links", "n_best", "count_sum"])
