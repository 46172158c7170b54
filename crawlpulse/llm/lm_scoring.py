"""Score documents by how much better a model of chosen texts predicts them than a model of the whole corpus."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: The share of a word's probability that comes from the word before it.
BIGRAM_SHARE = 0.7
#: The target's single words are smoothed with so many words drawn from the corpus.
PRIOR_WORDS = 1000
#: Bytes of text that are counted and scored together.
PIECE_BYTES = 8 << 20

#: Buckets that one piece, or one bucket of an earlier exchange, sends its counts to at most.
FAN_OUT = 256

_A, _B = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)


def words(text: str | None) -> list[bytes]:
    """What white space separates, as written: case and punctuation tell good texts from poor ones too."""
    return (text or "").encode("utf-8", "surrogatepass").split()


@dataclass
class Ngrams:
    """The distinct n-grams of some texts by hash: one for all words together first, then single words and pairs.

    ``single`` names the n-gram at each place, the start of each text included,
    and ``text`` the text that it is in. ``at`` lists the places of words, and
    ``pair`` the n-gram of each with what stands before it.
    """

    keys: np.ndarray
    n: np.ndarray
    target: np.ndarray
    text: np.ndarray
    single: np.ndarray
    at: np.ndarray
    pair: np.ndarray


def ngrams(texts: Iterable[str | None], is_target: np.ndarray) -> Ngrams:
    """Count the n-grams of ``texts``, and of those that are targets apart."""
    numbers: defaultdict[bytes, int] = defaultdict(count().__next__)
    runs = [np.empty(0, np.int64)]
    for text in texts:
        # The empty word stands for the start.
        w = [b"", *words(text)]
        runs.append(np.fromiter(map(numbers.__getitem__, w), np.int64, len(w)))
    single = np.concatenate(runs)
    text = np.repeat(np.arange(len(is_target)), [len(r) for r in runs[1:]])
    at = np.flatnonzero(np.diff(text, prepend=-1) == 0)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, numbers), np.uint64, len(numbers))
    pair, pairs = pd.factorize(hashes[single[at - 1]] * _A + hashes[single[at]] * _B)

    keys = np.concatenate([hashes, pairs])
    order = np.argsort(keys)
    place = np.empty(len(keys), np.int64)
    place[order] = np.arange(1, len(keys) + 1)
    single, pair = place[single], place[pair + len(hashes)]
    wanted = is_target[text]
    n, target = (np.bincount(np.r_[single[of], pair[of[at]]], minlength=len(keys) + 1) for of in (np.ones(len(text), bool), wanted))
    n[0], target[0] = len(at), wanted[at].sum()
    return Ngrams(np.r_[np.uint64(0), keys[order]], n, target, text, single, at, pair)


def losses(own: Ngrams, n: np.ndarray, target: np.ndarray, is_target: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The bits that each word costs under the target and the background model, whose counts are ``target`` and ``n``.

    What a text itself adds to the counts is taken off before it is scored.
    """
    text = own.text[own.at]
    size = np.bincount(text, minlength=len(is_target))[text]
    chosen = is_target[text]
    word, before = own.single[own.at], own.single[own.at - 1]

    def times(text: np.ndarray, which: np.ndarray) -> np.ndarray:
        """How often the text at each place has the n-gram there."""
        place, _ = pd.factorize(text * len(own.keys) + which)
        return np.bincount(place)[place]

    own_single, own_pair = times(own.text, own.single), times(text, own.pair)
    own_word, own_before = own_single[own.at], own_single[own.at - 1]

    def bits(counts: np.ndarray, taken: np.ndarray | int, single: np.ndarray) -> np.ndarray:
        others = counts[before] - taken * own_before
        share = np.where(others > 0, BIGRAM_SHARE, 0.0)
        return -np.log2(share * (counts[own.pair] - taken * own_pair) / np.maximum(others, 1) + (1 - share) * single)

    # A word that no other text has counts as if one had it.
    corpus = np.maximum(n[word] - own_word, 1) / max(n[0], 1)
    wanted = (target[word] - chosen * own_word + PRIOR_WORDS * corpus) / (target[0] - chosen * size + PRIOR_WORDS)
    return bits(target, chosen, wanted), bits(n, 1, corpus)


def _packed(parts: Iterable[np.ndarray]) -> pa.Array:
    """Counts as compressed bytes; most are small."""
    return pa.array([zstandard.compress(p.tobytes()) for p in parts], pa.binary())


def _unpacked(column: pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(map(zstandard.decompress, column.to_pylist())), np.int64)


def _packed_keys(parts: Iterable[np.ndarray]) -> pa.Array:
    """Ascending hashes as compressed gaps, whose high bytes are mostly zero and stand together."""
    gaps = (np.diff(p, prepend=np.uint64(0)).view(np.uint8).reshape(-1, 8).T for p in parts)
    return pa.array([zstandard.compress(g.tobytes()) for g in gaps], pa.binary())


def _unpacked_keys(column: pa.ChunkedArray) -> list[np.ndarray]:
    planes = (np.frombuffer(zstandard.decompress(k), np.uint8).reshape(8, -1) for k in column.to_pylist())
    return [np.cumsum(np.ascontiguousarray(p.T).view(np.uint64).reshape(-1), dtype=np.uint64) for p in planes]


def _texts(piece: pa.Table) -> tuple[Iterator[str | None], np.ndarray]:
    """The texts of a piece's documents, and which of them are targets."""
    docs = _documents(piece)
    named = piece.filter(piece["names_target"])["doc_id"].combine_chunks()
    return map(pa.StringScalar.as_py, docs["text"]), pc.is_in(docs["doc_id"], value_set=named).to_numpy()


def _documents(piece: pa.Table) -> pa.Table:
    return piece.filter(pc.invert(piece["names_target"]))


@dataclass(frozen=True)
class Exchange:
    """One of the steps in which counts meet: every sender splits its range of hashes among ``fan_out`` buckets.

    Senders and buckets are numbered alike, with one digit for each step. A
    sender's buckets differ from it in this step's digit only, which then tells
    their part of the range. So a bucket hears from ``fan_out`` senders, each
    with one part in ``fan_out`` of its hashes, and holds about as much as one
    of them, however many there are.
    """

    step: int
    fan_out: int

    @property
    def width(self) -> int:
        """How many hashes a bucket is for."""
        width = 1 << 64
        for _ in range(self.step + 1):
            width = -(-width // self.fan_out)
        return width

    def send(self, sender: int, keys: np.ndarray, n: np.ndarray, target: np.ndarray) -> pa.Table:
        """One row per bucket with the counts of its hashes, which are ascending and count from the start of the range."""
        bounds = np.array([b * self.width for b in range(self.fan_out) if b * self.width < 1 << 64], np.uint64)
        cuts = np.r_[np.searchsorted(keys, bounds), len(keys)]
        full = np.flatnonzero(cuts[1:] > cuts[:-1])
        slices = [slice(cuts[b], cuts[b + 1]) for b in full]
        place = self.fan_out**self.step
        buckets = sender + (full - sender // place % self.fan_out) * place
        parts = [_packed_keys(keys[s] - bounds[b] for b, s in zip(full, slices)), _packed(n[s] for s in slices), _packed(target[s] for s in slices)]
        return pa.table([pa.array(np.full(len(full), sender)), pa.array(buckets), *parts], ["sender", "bucket", "keys", "n", "target"])


def _asked(first: Exchange):
    """What a piece counted, for the buckets of the first exchange."""

    def ask(piece: pa.Table) -> pa.Table:
        own = ngrams(*_texts(piece))
        return first.send(piece["piece"][0].as_py(), own.keys, own.n, own.target)

    return ask


def _passed_on(following: Exchange):
    """The sums of a bucket, for the buckets of the next exchange."""

    def pass_on(bucket: pa.Table) -> pa.Table:
        bucket = bucket.sort_by("sender")
        keys, which = np.unique(np.concatenate(_unpacked_keys(bucket["keys"])), return_inverse=True)
        sums = (np.bincount(which, weights=_unpacked(bucket[c])).astype(np.int64) for c in ("n", "target"))
        return following.send(bucket["bucket"][0].as_py(), keys, *sums)

    return pass_on


def _replies(bucket: pa.Table, which: np.ndarray, sizes: list[int], sums: Iterable[np.ndarray]) -> pa.Table:
    """For each sender its own n-grams' sums, in its own order."""
    ends = np.cumsum(sizes)
    found = [_packed(every[which[a:b]] for a, b in zip(np.r_[0, ends[:-1]], ends)) for every in sums]
    return pa.table([bucket["sender"], bucket["bucket"], *found], ["sender", "bucket", "n", "target"])


def _answered(bucket: pa.Table) -> pa.Table:
    """The sums over all pieces, after the last exchange."""
    keys = _unpacked_keys(bucket["keys"])
    which, _ = pd.factorize(np.concatenate(keys))
    sums = (np.bincount(which, weights=_unpacked(bucket[c])).astype(np.int64) for c in ("n", "target"))
    return _replies(bucket, which, list(map(len, keys)), sums)


def _handed_back(bucket: pa.Table, answers: pa.Table) -> pa.Table:
    """The sums over all pieces, as the buckets of the next exchange answered them."""
    bucket, answers = bucket.sort_by("sender"), answers.sort_by("bucket")
    keys = _unpacked_keys(bucket["keys"])
    _, which = np.unique(np.concatenate(keys), return_inverse=True)
    return _replies(bucket, which, list(map(len, keys)), (_unpacked(answers[c]) for c in ("n", "target")))


def _scored(piece: pa.Table, answers: pa.Table) -> pa.Table:
    texts, is_target = _texts(piece)
    own = ngrams(texts, is_target)
    answers = answers.sort_by("bucket")
    n, target = _unpacked(answers["n"]), _unpacked(answers["target"])
    text = own.text[own.at]
    size = np.bincount(text, minlength=len(is_target))
    means = [np.bincount(text, weights=bits, minlength=len(is_target)) / np.maximum(size, 1) for bits in losses(own, n, target, is_target)]
    return pa.table([_documents(piece)["doc_id"], pa.array(size), *map(pa.array, means)], ["doc_id", "n_words", "target_loss", "background_loss"])


def cross_entropy_difference(docs: DataFrame, targets: DataFrame, piece_bytes: int = PIECE_BYTES, fan_out: int = FAN_OUT) -> DataFrame:
    """One row per document of ``docs`` (``doc_id``, ``text``) with how like the target documents it reads.

    ``targets`` (``doc_id``) names the documents to learn the target model from.
    The background model learns from all documents. Both hold every word and
    every pair of words of the corpus and are smoothed alike, so their losses
    can be compared word by word. A document is scored by what the others have.

    Documents are dealt by id into pieces of about ``piece_bytes`` of text. Each
    piece sends its counts to the buckets of their hashes, where all pieces'
    counts are added up, and gets back the sums for its own n-grams. More than
    ``fan_out`` pieces are added up in several exchanges (see :class:`Exchange`).
    So no task holds more of the models than about one piece's documents need.

    Returns ``doc_id``, ``n_words``, ``target_loss`` and ``background_loss``
    (mean bits per word) and ``score``, the first less the second: the lower, the
    more like the target.

    Texts without words have losses and score 0. Without target documents, the
    target model knows how frequent single words are in the corpus, and no pairs.
    Repeated rows are scored alike and count as often as given. A null id names
    no target.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    pieces, steps = int(size // piece_bytes) + 1, 1
    while fan_out**steps < pieces:
        steps += 1
    width = next(w for w in count(int(pieces ** (1 / steps))) if w**steps >= pieces)
    pieces, exchanges = width**steps, [Exchange(step, width) for step in range(steps)]
    named = targets.select(F.col("doc_id").cast(kind).alias("doc_id"), F.lit(None).cast("string").alias("text"), F.lit(True).alias("names_target"))
    rows = docs.select("doc_id", "text", F.lit(False).alias("names_target")).union(named.filter("doc_id IS NOT NULL").distinct())
    dealt = F.when(F.col("doc_id").isNull(), F.xxhash64("text")).otherwise(F.xxhash64("doc_id"))
    rows = rows.withColumn("piece", F.pmod(dealt, F.lit(pieces)))

    sent, answer = "sender long, bucket long, keys binary, n binary, target binary", "sender long, bucket long, n binary, target binary"
    asked = [rows.groupBy("piece").applyInArrow(_asked(exchanges[0]), sent)]
    for following in exchanges[1:]:
        asked.append(asked[-1].groupBy("bucket").applyInArrow(_passed_on(following), sent))
    answers = asked.pop().groupBy("bucket").applyInArrow(_answered, answer)
    while asked:
        answers = asked.pop().groupBy("bucket").cogroup(answers.groupBy("sender")).applyInArrow(_handed_back, answer)
    scored = rows.groupBy("piece").cogroup(answers.groupBy("sender")).applyInArrow(_scored, f"doc_id {kind}, n_words long, target_loss double, background_loss double")
    return scored.withColumn("score", F.col("target_loss") - F.col("background_loss"))
