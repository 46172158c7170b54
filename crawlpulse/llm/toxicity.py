"""Score documents for toxicity by the labelled examples most like them."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from heapq import nsmallest
from itertools import chain
from math import exp, log
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlpulse.llm.decontamination import words
from crawlpulse.llm.labelled import held_out, sample

#: Examples learned from, of each label at most.
EXAMPLES = 2048
#: Nearest examples that vote.
NEIGHBOURS = 15
#: Bytes of a word's openings, which stand for words that are spelled alike.
OPENINGS = (4, 6, 8)
#: Words whose terms are remembered at a time.
REMEMBERED = 1 << 17
#: Terms that more than one in so many examples have are searched block by block.
COMMON = 12
#: Similar examples that stand in one block.
BLOCK = 64
#: Similarities are told apart to so many digits.
DIGITS = 6
#: Toxic examples beyond the expected number that chance may give a term; only further ones make it telling.
CHANCE = 4
#: Votes grow with this power of the similarity, so that a copy of an example outweighs texts that share its common words.
SHARPNESS = 4
#: A vote of this similarity for the share of toxic ones among examples without telling terms is always cast.
PRIOR_SIMILARITY = 0.25
#: Examples at least so similar are copies of each other, which say little about new texts.
NEAR_COPY = 0.95


@dataclass
class Terms:
    """The words of the examples and the openings of longer ones (marked by a hyphen), with their numbers and weights.

    New terms are numbered as they are met until the weights are set.
    """

    numbers: dict[bytes, int] = field(default_factory=dict)
    weights: np.ndarray | None = None
    forms: dict[bytes, tuple[int, ...]] = field(default_factory=dict)

    def of(self, word: bytes) -> tuple[int, ...]:
        """The numbers of a word and its openings, as far as they are known."""
        found = self.forms.get(word)
        if found is None:
            forms = (word, *(word[:k] + b"-" for k in OPENINGS if len(word) > k))
            if self.weights is None:
                found = tuple(self.numbers.setdefault(f, len(self.numbers)) for f in forms)
            else:
                found = tuple(self.numbers[f] for f in forms if f in self.numbers)
            if len(self.forms) >= REMEMBERED:
                self.forms.clear()
            self.forms[word] = found
        return found


def terms(text: str | None, known: Terms) -> tuple[np.ndarray, np.ndarray]:
    """The numbers of a text's terms and how often it has each."""
    counts = Counter(words(text))
    found = [known.of(word) for word in counts]
    numbers, which = np.unique(np.fromiter(chain.from_iterable(found), np.int64), return_inverse=True)
    times = np.repeat(np.array(list(counts.values()), np.int64), np.array([len(f) for f in found], np.int64))
    return numbers, np.bincount(which, times, len(numbers))


def unlike(examples: Iterable[tuple[object, str, int]]) -> list[tuple[object, str, int]]:
    """The examples without those that mostly repeat the text of an earlier one, whose chance words would seem telling."""
    seen: set[int] = set()
    kept = []
    for example in examples:
        w = words(example[1])
        sketch = nsmallest(8, {crc32(b" ".join(s)) for s in zip(w, w[1:], w[2:])} or {crc32(b" ".join(w))})
        if 2 * len(seen.intersection(sketch)) < len(sketch):
            kept.append(example)
        seen.update(sketch)
    return kept


@dataclass
class Index:
    """TF-IDF vectors of labelled examples by term, in blocks of similar examples.

    The first terms are the most common ones. ``blocks[b, i]`` has the weights of
    term ``i`` in the examples of block ``b``, and ``most[i, b]`` the greatest of
    them, which bounds what the term can add there. The weights of any other term
    ``i`` and the examples that have it stand from ``starts[i]`` to
    ``starts[i + 1]``. ``idf`` has each term's own weight, which is raised for
    telling terms. ``given`` is the place at which each example was given.

    An example of label ``l`` stands for ``stands_for[l]`` documents. A text like
    none of them is toxic with the chance ``prior``. ``slope`` says how far votes
    move the log odds from there.
    """

    idf: Terms
    blocks: np.ndarray
    most: np.ndarray
    starts: np.ndarray
    owners: np.ndarray
    weights: np.ndarray
    ids: list[object]
    toxic: np.ndarray
    given: np.ndarray
    stands_for: np.ndarray
    prior: float
    slope: float = 1.0


def alike(vectors: np.ndarray, size: int = BLOCK) -> np.ndarray:
    """The numbers of ``vectors``' columns in an order in which each ``size`` of them are similar.

    They are halved again and again along the direction in which they differ most.
    """
    done, open_ = [], [np.arange(vectors.shape[1])]
    while open_:
        part = open_.pop()
        if len(part) <= size:
            done.append(part)
            continue
        apart = vectors[:, part] - vectors[:, part].mean(axis=1, keepdims=True)
        direction = apart[:, 0]
        for _ in range(8):
            direction = apart @ (direction @ apart)
            direction /= np.linalg.norm(direction) or 1
        part = part[np.argsort(direction @ apart, kind="stable")]
        half = -(-len(part) // size) // 2 * size
        open_ += [part[half:], part[:half]]
    return np.concatenate(done)


def _unit(found: tuple[np.ndarray, np.ndarray], idf: Terms) -> dict[int, float]:
    numbers, counts = found
    weights = (1 + np.log(counts)) * idf.weights[numbers]
    return dict(zip(numbers.tolist(), (weights / (np.linalg.norm(weights) or 1)).tolist()))


def telling(toxic: np.ndarray, others: np.ndarray, n_toxic: int, n_others: int) -> np.ndarray:
    """How many times its IDF each term weighs, by the number of toxic and other examples that have it; 1 if it tells nothing."""
    excess = toxic - (toxic + others) * n_toxic / max(1, n_toxic + n_others) - CHANCE
    ratio = (toxic + 0.5) / (n_toxic + 1) / ((others + 0.5) / (n_others + 1))
    return 1 + np.maximum(0, excess) * np.maximum(0, np.log(ratio))


def build(examples: Iterable[tuple[object, str, int]], shares: tuple[float, float] | None = None) -> Index:
    """Index ``(id, text, label)`` rows over all their terms; near copies within a label count once in what is telling.

    ``shares`` says how common either label is where the examples come from, if not as among them.
    """
    examples = list(examples)
    known = Terms()
    found = [terms(text, known) for _, text, _ in examples]
    rows, counts = [f[0] for f in found], [f[1] for f in found]
    numbers = known.numbers
    having, total = np.zeros((2, len(numbers))), [0, 0]
    for label in (0, 1):
        for i, _, _ in unlike((i, text, label) for i, (_, text, l) in enumerate(examples) if int(l) == label):
            having[label, rows[i]] += 1
            total[label] += 1
    factor = telling(having[1], having[0], total[1], total[0])
    weight = (np.log((1 + sum(total)) / (1 + having.sum(axis=0))) + 1) * factor
    among = np.bincount([int(label) for _, _, label in examples], minlength=2)
    stands_for = np.array(shares or among) / max(1, np.sum(shares or among)) * len(examples) / np.maximum(among, 1)
    plain = np.zeros(2)
    for i, (_, _, label) in enumerate(examples):
        plain[int(label)] += stands_for[int(label)] * (not (factor[rows[i]] > 1).any())
        counts[i] = (1 + np.log(counts[i])) * weight[rows[i]]
        counts[i] /= np.linalg.norm(counts[i]) or 1
    term = np.concatenate([np.empty(0, np.int64), *rows])
    owners = np.repeat(np.arange(len(examples)), [len(r) for r in rows])
    weights = np.concatenate([np.empty(0), *counts]).astype(np.float32)
    frequency = np.bincount(term, minlength=len(numbers))
    by_frequency = np.argsort(-frequency, kind="stable")
    place = np.empty_like(by_frequency)
    place[by_frequency] = np.arange(len(numbers))
    term = place[term]
    common = np.zeros(((frequency * COMMON > len(examples)).sum(), len(examples)), np.float32)
    often = term < len(common)
    common[term[often], owners[often]] = weights[often]
    given = alike(common)
    common = np.pad(common[:, given], ((0, 0), (0, -len(examples) % BLOCK))).reshape(len(common), -(-len(examples) // BLOCK), BLOCK)
    order = np.flatnonzero(~often)[np.argsort(term[~often], kind="stable")]
    index = Index(
        Terms(dict(zip(numbers, place.tolist())), weight[by_frequency]),
        np.ascontiguousarray(common.transpose(1, 0, 2)),
        common.max(axis=2),
        np.searchsorted(term[order], np.arange(len(numbers) + 1)),
        np.argsort(given)[owners[order]],
        weights[order],
        [examples[i][0] for i in given],
        np.array([int(examples[i][2]) for i in given], np.int64),
        given,
        stands_for,
        (plain[1] + 0.5) / (sum(plain) + 2),
    )
    vectors = (dict(zip(place[rows[i]].tolist(), counts[i].tolist())) for i in given)
    index.slope = calibrate(index, vectors)
    return index


def nearest(index: Index, vector: dict[int, float], k: int) -> list[tuple[float, int]]:
    """The ``k`` examples of greatest cosine above 0, to six digits, with ties going to the first given.

    Blocks are searched from the greatest bound down, until no other can hold one of them.
    """
    if not vector or not index.ids:
        return []
    rows = np.array(list(vector))
    weights = np.array(list(vector.values()), np.float32)
    often = rows < len(index.most)
    rare, of_rare = rows[~often], weights[~often]
    rows, weights = rows[often], weights[often]
    starts, sizes = index.starts[rare], index.starts[rare + 1] - index.starts[rare]
    at = np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
    scores = np.bincount(index.owners[at], index.weights[at] * np.repeat(of_rare, sizes), index.blocks.shape[0] * BLOCK).reshape(-1, BLOCK)
    bounds = weights @ index.most[rows] + scores.max(axis=1) + 10.0**-DIGITS
    order = np.argsort(-bounds)
    best, which, least, done, step = np.empty(0), np.empty(0, np.int64), 10.0**-DIGITS, 0, 2
    while done < len(order) and bounds[order[done]] >= least:
        chosen = order[done : done + step]
        chosen = chosen[bounds[chosen] >= least]
        found = (scores[chosen] + weights @ index.blocks[chosen[:, None], rows]).round(DIGITS)
        best = np.concatenate([best, found.ravel()])
        which = np.concatenate([which, (chosen[:, None] * BLOCK + np.arange(BLOCK)).ravel()])
        if len(best) > k:
            least = max(least, np.partition(best, -k)[-k])
        kept = best >= least
        best, which = best[kept], which[kept]
        done, step = done + step, 2 * step
    top = np.lexsort((index.given[which], -best))[:k]
    return list(zip(best[top].tolist(), which[top].tolist()))


def _log_odds(index: Index, found: Iterable[tuple[float, int]]) -> tuple[float, float]:
    """The log odds of being toxic without any votes, and how far those of examples move them, weighted by a power of their similarity."""
    votes = PRIOR_SIMILARITY**SHARPNESS * np.array([1 - index.prior, index.prior])
    before = log(votes[1] / votes[0])
    for similarity, i in found:
        votes[index.toxic[i]] += similarity**SHARPNESS * index.stands_for[index.toxic[i]]
    return before, log(votes[1] / votes[0]) - before


def calibrate(index: Index, vectors: Iterable[dict[int, float]]) -> float:
    """The slope with which votes best predict the examples' own labels.

    Each example is predicted twice: as a new text, by the nearest others that
    aren't near copies of it, and as a copy, by all, for a corpus has both. With
    few examples, the slope stays near 1.
    """
    odds = []
    for i, vector in enumerate(vectors):
        found = nearest(index, vector, 4 * NEIGHBOURS)
        others = [(s, j) for s, j in found if j != i and s < NEAR_COPY]
        odds += [(*_log_odds(index, near[:NEIGHBOURS]), index.toxic[i]) for near in (others, found)]
    before, moved, toxic = np.array(odds).reshape(-1, 3).T
    weight = index.stands_for[toxic.astype(int)] / 2
    low, high = 0.0, 10.0
    # The likelihood has one maximum, where its derivative changes sign.
    for _ in range(40):
        slope = (low + high) / 2
        chance = 1 / (1 + np.exp(-before - slope * moved))
        rising = (weight * moved * (toxic - chance)).sum() > slope - 1
        low, high = (slope, high) if rising else (low, slope)
    return slope


def score(index: Index, text: str | None, k: int) -> tuple[float, list[tuple[float, int]]]:
    """How likely a text is toxic by the votes of the nearest examples, and those examples."""
    found = nearest(index, _unit(terms(text, index.idf), index.idf), k)
    before, moved = _log_odds(index, found)
    return 1 / (1 + exp(-before - index.slope * moved)), found


def toxicity(docs: DataFrame, labels: DataFrame, label: str = "toxic", examples: int = EXAMPLES, neighbours: int = NEIGHBOURS) -> DataFrame:
    """One row per document of ``docs`` (``doc_id``, ``text``) with its toxicity from 0 to 1.

    A bounded sample of labelled documents is learned from: ``examples`` of each
    value of ``label`` (0 or 1) in ``labels`` (``doc_id``, ``label``), none of
    them held out. Documents are compared with them by the exact cosine of their
    TF-IDF vectors over all terms of the examples. Terms that toxic examples have
    more often than others weigh more. The nearest ones vote, the more similar
    the more, and the score says how often such votes are right for the labelled
    documents. A document that is like none of the examples gets the score of
    those without telling terms.

    Returns ``doc_id``, ``held_out``, ``score``, ``predicted`` (1 from 0.5 on)
    and ``evidence``, the nearest examples' ids (as strings) with their
    similarity and label.

    Null and empty texts have no terms. Repeated rows are scored alike. Labels
    other than 0 and 1 are left out. Without any labelled example, every score
    is 0.25.
    """
    labels = labels.filter(F.col(label).isin(0, 1))
    known = {r["label"]: r["count"] for r in labels.filter(~held_out()).groupBy(F.col(label).cast("int").alias("label")).count().collect()}
    index = docs.sparkSession.sparkContext.broadcast(build(sample(docs, labels, label, examples), (known.get(0, 0), known.get(1, 0))))
    kind = docs.schema["doc_id"].dataType.simpleString()
    near = pa.list_(pa.struct([("doc_id", pa.string()), ("similarity", pa.float64()), ("label", pa.int32())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores, evidence = [], []
            for text in batch.column("text"):
                value, found = score(index.value, text.as_py(), neighbours)
                scores.append(float(value))
                evidence.append([{"doc_id": str(index.value.ids[i]), "similarity": s, "label": int(index.value.toxic[i])} for s, i in found])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores, pa.float64()), pa.array(evidence, near)], ["doc_id", "score", "evidence"])

    scored = docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, score double, evidence array<struct<doc_id: string, similarity: double, label: int>>")
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "evidence")
