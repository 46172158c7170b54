"""Find and collapse stretches of text that repeat themselves, such as a phrase said over and over."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Texts are searched together until they hold so many bytes; a longer text is searched alone.
PORTION = 2 << 20
#: A run is at least so many words long and repeats its period at least so often.
LEAST_WORDS, LEAST_TIMES = 6, 4
#: Symbols are numbered below this.
SYMBOLS = 1 << 31
#: So many periods are tried at once.
TRIALS = 1 << 22
#: Primes and bases of the two hashes that compare stretches of words.
HASHES = ((2147483647, 1103515245), (2147483629, 69069069))


def _grammar(words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A grammar of the words, made by replacing pairs of symbols that recur by new symbols until none does.

    In each round the more frequent of overlapping pairs wins. Returns one row
    ``(symbol, start, middle, end)`` per place of the text that a new symbol
    derives, the starts of the symbols left at the end, and how often each word
    occurs together with the next one.
    """
    n, fresh = len(words), int(words.max(initial=0)) + 1
    symbol, start, end = words.copy(), np.arange(n), np.arange(1, n + 1)
    left = np.ones(n, bool)
    # Whether a symbol and the next may recur as a pair. A pair that occurs once never recurs later.
    paired = np.arange(n) < n - 1
    rules, together = [np.empty((4, 0), np.int64)], None
    draw = np.random.default_rng(0)
    while True:
        at = np.flatnonzero(paired)
        _, kind, count = np.unique(symbol[at] * SYMBOLS + symbol[at + 1], return_inverse=True, return_counts=True)
        together = np.append(count[kind], 0) if together is None else together
        recurs = count[kind] > 1
        at, kind = at[recurs], kind[recurs]
        if not len(at):
            return np.concatenate(rules, axis=1), np.flatnonzero(left), together
        paired[:] = False
        paired[at] = True
        # Pairs of similar frequency win by lot, so that long repeats are halved, not eaten up from one end.
        rank = ((np.log2(count).astype(np.int64) << 32) + draw.permutation(len(count)))[kind]
        # Of pairs of one symbol with itself, every second one is replaced.
        place = np.arange(len(at))
        again = np.append(False, (np.diff(at) == 1) & (np.diff(kind) == 0))
        rank[(place - np.maximum.accumulate(np.where(again, 0, place))) % 2 == 1] = -1
        beside = np.full(len(symbol) + 2, -1)
        beside[at + 1] = rank
        wins = (rank > beside[at]) & (rank > beside[at + 2])
        at, kind = at[wins], kind[wins]

        symbol[at] = fresh + kind
        fresh += len(count)
        rules.append(np.stack([symbol[at], start[at], start[at + 1], end[at + 1]]))
        left[start[at + 1]] = False
        end[at], paired[at] = end[at + 1], paired[at + 1]
        stays = paired | np.append(False, paired[:-1])
        stays[at + 1] = False
        symbol, start, end, paired = symbol[stays], start[stays], end[stays], paired[stays]


class _Stretches:
    """Compares stretches of words by their hashes."""

    def __init__(self, words: np.ndarray):
        self.sums, self.powers = [], []
        for prime, base in HASHES:
            power = np.ones(1, np.int64)
            while len(power) <= len(words):
                power = np.concatenate([power, power * (int(power[-1]) * base % prime) % prime])
            self.powers.append(power)
            self.sums.append(np.append(0, np.cumsum((words + 1) * power[: len(words)] % prime) % prime))

    def equal(self, a: np.ndarray, b: np.ndarray, length: np.ndarray | int) -> np.ndarray:
        """Whether the stretches at ``a`` and the later ``b`` are the same."""
        same = np.full(len(a), True)
        for (prime, _), sums, power in zip(HASHES, self.sums, self.powers):
            same &= (sums[a + length] - sums[a]) % prime * power[b - a] % prime == (sums[b + length] - sums[b]) % prime
        return same

    def shared(self, a: np.ndarray, b: np.ndarray, most: np.ndarray, way: int) -> np.ndarray:
        """How many words from ``a`` and ``b`` on are the same, at most ``most``; backwards if ``way`` is -1."""
        found = np.zeros(len(a), np.int64)
        for step in 1 << np.arange(int(most.max(initial=0)).bit_length())[::-1]:
            rows = np.flatnonzero(found + step <= most)
            shift = found[rows] if way > 0 else -found[rows] - step
            found[rows] += step * self.equal(a[rows] + shift, b[rows] + shift, step)
        return found


def _crossing(words: np.ndarray, together: np.ndarray, low: np.ndarray, middle: np.ndarray, high: np.ndarray) -> Iterator[tuple]:
    """Node, period, start and end of the runs that lie within a node and cross its middle."""
    stretches = _Stretches(words)
    pairs = words * SYMBOLS + np.append(words[1:], 0)
    # The two words at the middle recur after each period, so they stand in a run at least three times.
    nodes = np.flatnonzero((high - low >= LEAST_WORDS) & (together[middle - 1] >= LEAST_TIMES - 1))
    periods = (high - low)[nodes] // LEAST_TIMES
    parts = np.cumsum(periods) // TRIALS
    for part in np.unique(parts):
        chosen, n = nodes[parts == part], periods[parts == part]
        node = np.repeat(chosen, n)
        period = np.arange(len(node)) - np.repeat(np.cumsum(n) - n, n) + 1
        at, bottom, top = middle[node] - 1, low[node], high[node] - 2
        one, two, back_one, back_two = (
            (at + k * period <= top) & (at + k * period >= bottom) & (pairs[np.clip(at + k * period, bottom, top)] == pairs[at]) for k in (1, 2, -1, -2)
        )
        ahead, behind = np.flatnonzero(one & (two | back_one)), np.flatnonzero(back_one & back_two)
        at = np.concatenate([at[ahead], (at - period)[behind]])
        node, period = (np.concatenate([c[ahead], c[behind]]) for c in (node, period))
        start = at - stretches.shared(at, at + period, at - low[node], -1)
        end = at + period + stretches.shared(at, at + period, high[node] - at - period, 1)
        whole = end - start >= np.maximum(LEAST_WORDS, LEAST_TIMES * period)
        yield node[whole], period[whole], start[whole], end[whole]


def find_runs(words: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """All runs of some texts, as rows ``(start, end, period)`` in the order of start and period.

    ``words`` are the numbers of all texts' words in a row, and ``starts`` tells
    where each text begins. No two texts may share a number.
    """
    if not len(words):
        return np.empty((0, 3), np.int64)
    rules, left, together = _grammar(words)
    symbols, first, times = np.unique(rules[0], return_index=True, return_counts=True)
    places = rules[1][np.argsort(rules[0], kind="stable")]
    # What is left of each text is paired up evenly, so that each of its inner bounds is the middle of one node.
    text = np.searchsorted(left, np.unique(starts[starts < len(words)]))
    bounds = np.append(left, len(words))
    base = np.repeat(text, np.diff(text, append=len(left)))
    inner = np.arange(len(left)) - base
    stop = np.repeat(np.append(text[1:], len(left)), np.diff(text, append=len(left)))
    half = inner & -inner
    top = np.flatnonzero(inner)
    low = np.concatenate([rules[1][first], bounds[(np.arange(len(left)) - half)[top]]])
    middle = np.concatenate([rules[2][first], left[top]])
    high = np.concatenate([rules[3][first], bounds[np.minimum(np.arange(len(left)) + half, stop)[top]]])

    node, period, start, end = (np.concatenate(c) for c in zip(*([np.empty(0, np.int64)] * 4, *_crossing(words, together, low, middle, high))))
    # A symbol's runs occur wherever it is derived.
    times = np.concatenate([times, np.ones(len(top), np.int64)])
    places = np.concatenate([places, low[len(symbols) :]])
    n = times[node]
    row = np.repeat(np.arange(len(node)), n)
    shift = places[np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n) + (np.cumsum(times) - times)[node][row]] - low[node][row]
    start, end, period = start[row] + shift, end[row] + shift, period[row]
    # Parts that a symbol's ends cut off lie within the whole run.
    order = np.lexsort((-end, start, period))
    start, end, period = start[order], end[order], period[order]
    reach = np.maximum.accumulate(period * (len(words) + 1) + end)
    whole = np.diff(reach, prepend=-1) > 0
    start, end, period = start[whole], end[whole], period[whole]
    # Multiples of a run's period give the same run.
    order = np.lexsort((period, end, start))
    runs = np.stack([start, end, period], axis=1)[order]
    runs = runs[np.append(True, (np.diff(runs[:, :2], axis=0) != 0).any(axis=1))[: len(runs)]]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _collapsed(texts: list[bytes]) -> tuple[pa.Array, list[bytes]]:
    split = [text.split() for text in texts]
    starts = np.cumsum([0, *map(len, split)])
    words, named = np.empty(starts[-1], np.int64), 0
    for one, start in zip(split, starts):
        number = {word: i for i, word in enumerate(dict.fromkeys(one), named)}
        words[start : start + len(one)] = np.fromiter(map(number.__getitem__, one), np.int64, len(one))
        named += len(number)
    runs = find_runs(words, starts[:-1])
    start, end, period = runs.T
    change = np.bincount(start + period, minlength=len(words) + 1) - np.bincount(end, minlength=len(words) + 1)
    stays = np.cumsum(change)[: len(words)] == 0
    bounds = np.searchsorted(start, starts)
    for i in np.flatnonzero(np.diff(bounds)):
        split[i] = [split[i][j] for j in np.flatnonzero(stays[starts[i] : starts[i + 1]])]
    text = np.repeat(np.arange(len(texts)), np.diff(bounds))
    columns = [pa.array(c) for c in (start - starts[text], end - start, period)]
    return pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.StructArray.from_arrays(columns, ["start", "length", "period"])), [b" ".join(one) for one in split]


def _portions(texts: pa.Array) -> Iterator[list[bytes]]:
    held, size = [], 0
    for text in texts.cast(pa.binary()).to_pylist():
        if held and size + len(text or b"") > PORTION:
            yield held
            held, size = [], 0
        held.append(text or b"")
        size += len(text or b"")
    if held:
        yield held


def collapse_runs(docs: DataFrame) -> DataFrame:
    """The runs of each document (``doc_id``, ``text``) and its text with each run's period said once.

    Words are what white space (ASCII's) separates. A run is a stretch of at
    least six words that repeats its shortest period of q words at least four
    times, the last time perhaps in part, and that no neighbouring word carries
    on. Returns one row per row of ``docs``: ``doc_id``; ``runs`` with ``start`` (a
    word's number, from 0), ``length`` and ``period`` in words, in the order of
    start and period; and ``text``, the words that no run has after its first q
    ones, with one space between them. Null and blank texts have no runs and
    become empty. Rows that repeat an id are searched each by itself.

    Each text is turned into a grammar whose symbols stand for phrases that
    recur, so runs inside a phrase are looked for once, however often it occurs.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row = 0
            for texts in _portions(batch.column("text")):
                runs, collapsed = _collapsed(texts)
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(row, len(texts)), runs, pa.array(collapsed, pa.binary()).cast(pa.string())], ["doc_id", "runs", "text"])
                row += len(texts)

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, runs array<struct<start: long, length: long, period: long>>, text string")


def run_report(docs: DataFrame) -> DataFrame:
    """What :func:`collapse_runs` finds in each document, in brief.

    ``n_runs``; the ``start``, ``length`` and ``period`` of the run that repeats its
    period most often (then the first, then the one with the shortest period),
    with that number in thousandths, cut off, as ``exponent_milli``; and SHA-256
    digests of all runs (a line ``start,length,period`` for each) and of the
    collapsed text. Without runs the run's columns are null.
    """
    most = F.array_max(F.transform("runs", lambda r: F.struct((r["length"] / r["period"]).alias("times"), (-r["start"]).alias("start"), (-r["period"]).alias("period"), r["length"].alias("length"))))
    lines = F.array_join(F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))), "")
    found = collapse_runs(docs).select("doc_id", "runs", "text", most.alias("most"))
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("most.start")).alias("start"),
        "most.length",
        (-F.col("most.period")).alias("period"),
        F.expr("1000 * most.length div -most.period").alias("exponent_milli"),
        F.sha2(lines.cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("text").cast("binary"), 256).alias("collapsed_sha256"),
    )
