"""Name the language of a text by how few pieces of known text it can be put together from."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlpulse.llm.labelled import held_out, sample

#: Documents sampled from each language, and bytes of them learned from, at most.
EXAMPLES, LEARNED = 64, 30_000
#: Texts are parsed in stretches of this many bytes side by side.
STRETCH = 512
#: About so many characters are parsed together; a longer text is parsed alone.
PORTION = 1 << 20
UNKNOWN = "und"

#: ASCII characters that aren't letters separate words.
_LETTERS = bytes(b if b > 127 or chr(b).isalpha() else 32 for b in range(256))


def letters(text: str | None) -> bytes:
    """A text's lower-case words with one space between them."""
    return b" ".join((text or "").lower().encode("utf-8", "surrogatepass").translate(_LETTERS).split())


def automaton(text: bytes, codes: np.ndarray, width: int) -> np.ndarray:
    """The suffix automaton of ``text`` as a table of ``width`` next states per state; 0 is the start and stands for none."""
    following: list[dict[int, int]] = [{}]
    length, link, last = [0], [-1], 0
    for c in codes[np.frombuffer(text, np.uint8)].tolist():
        new = len(following)
        following.append({})
        length.append(length[last] + 1)
        link.append(0)
        at = last
        while at >= 0 and c not in following[at]:
            following[at][c] = new
            at = link[at]
        if at >= 0:
            old = following[at][c]
            if length[old] == length[at] + 1:
                link[new] = old
            else:
                twin = len(following)
                following.append(dict(following[old]))
                length.append(length[at] + 1)
                link.append(link[old])
                link[old] = link[new] = twin
                while at >= 0 and following[at].get(c) == old:
                    following[at][c] = twin
                    at = link[at]
        last = new
    table = np.zeros((len(following), width), np.int32)
    for state, edges in enumerate(following):
        table[state, list(edges)] = list(edges.values())
    return table.reshape(-1)


@lru_cache(maxsize=2)
def _automata(learned: tuple[bytes, ...]) -> tuple[np.ndarray, int, list[np.ndarray]]:
    """Codes of the bytes that occur (0 for others), how many there are, and each text's automaton."""
    known = sorted(set().union(*learned))
    codes = np.zeros(256, np.int64)
    codes[known] = np.arange(1, len(known) + 1)
    return codes, len(known) + 1, [automaton(t, codes, len(known) + 1) for t in learned]


def phrases(texts: list[bytes], table: np.ndarray, codes: np.ndarray, width: int) -> np.ndarray:
    """Into how many longest matches with the automaton's text each of ``texts`` falls, read from left to right.

    Texts are read in stretches, all of them advancing by one byte at a time
    together. At first each stretch begins a phrase. Then the phrase that the
    stretch before left open is read on, until a phrase begins where one began
    before; from there on both readings are the same.
    """
    sizes = np.array([len(t) for t in texts], np.int64)
    starts = np.cumsum(sizes) - sizes
    n = -(-sizes // STRETCH)
    offset = (np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)) * STRETCH
    start = np.repeat(starts, n) + offset
    stop = np.minimum(start + STRETCH, np.repeat(starts + sizes, n))
    read = codes[np.frombuffer(b"".join(texts), np.uint8)]
    begins = np.zeros(len(read), bool)
    left = np.zeros(len(start), np.int64)

    rows, states = np.arange(len(start)), np.zeros(len(start), np.int64)
    while len(rows):
        reached = []
        at, state, active = start[rows], states, rows
        while len(active):
            c = read[at]
            following = table[state * width + c]
            # The start is only met again after a byte that no learned text has.
            new = (following == 0) | (state == 0)
            same = new & begins[at]
            begins[at] = new
            state, at = np.where(new, table[c], following), at + 1
            ended = ~same & (at == stop[active])
            left[active[ended]] = state[ended]
            reached.append(active[ended])
            goes_on = ~same & ~ended
            at, state, active = at[goes_on], state[goes_on], active[goes_on]
        rows = np.concatenate(reached) + 1
        rows = rows[rows < len(start)]
        rows = rows[offset[rows] > 0]
        states = left[rows - 1]
    total = np.append(0, np.cumsum(begins))
    return total[starts + sizes] - total[starts]


def predict(texts: Iterable[str | None], languages: list[str], learned: tuple[bytes, ...]) -> list[tuple[str, float]]:
    """The language and its score for each text."""
    texts = list(texts)
    lettered = [bool(t) and any(map(str.isalpha, t)) for t in texts]
    read = [letters(t) if ok else b"" for t, ok in zip(texts, lettered)]
    if not languages:
        return [(UNKNOWN, 0.0)] * len(texts)
    codes, width, tables = _automata(learned)
    # The bits that name a phrase's place in the learned text make counts comparable between languages.
    costs = np.array([phrases(read, t, codes, width) * math.log2(len(l) + 2) for t, l in zip(tables, learned)])
    best = costs.argmin(axis=0)
    least = costs.min(axis=0)
    second = np.partition(costs, 1, axis=0)[1] if len(languages) > 1 else 2 * least
    return [(languages[b], float(s / (s + l)) if l else 0.5) if ok else (UNKNOWN, 0.0) for ok, b, l, s in zip(lettered, best, least, second)]


def _shares(texts: list[bytes], most: int) -> bytes:
    """The texts joined, of the longer ones only a part from the middle, so that all have a share in ``most`` bytes."""
    left, share = most, {}
    for i, text in sorted(enumerate(texts), key=lambda t: len(t[1])):
        share[i] = min(len(text), left // (len(texts) - len(share)))
        left -= share[i]
    return b" ".join(text[(len(text) - share[i]) // 2 :][: share[i]] for i, text in enumerate(texts))


def languages(docs: DataFrame, examples: int = EXAMPLES, learned: int = LEARNED) -> DataFrame:
    """One row per document of ``docs`` (``doc_id``, ``text``, ``lang``) with the language its text is written in.

    For each value of ``lang``, up to ``examples`` documents that aren't held out
    are sampled, and about ``learned`` bytes of their letters, shared out among
    them, are indexed in a suffix automaton. A text is cut into the longest phrases that occur there.
    The language that needs the fewest, weighed by the bits a phrase costs, is
    the prediction; ties go to the first language by code point.

    Returns ``doc_id``, ``held_out``, ``lang_pred`` and ``score``, which is 0.5
    if two languages fit alike and nearer to 1 the worse the second one fits.

    Null texts and texts without a letter get ``und`` and score 0, as do all
    texts if none has a language. Null languages aren't learned from. Repeated
    rows are scored alike.
    """
    texts: dict[str, list[bytes]] = defaultdict(list)
    for _, text, lang in sample(docs, docs, "lang", examples):
        texts[lang].append(letters(text))
    joined = {lang: _shares(t, learned) for lang, t in sorted(texts.items())}
    model = docs.sparkSession.sparkContext.broadcast([(lang, t) for lang, t in joined.items() if t])
    kind = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, known = [n for n, _ in model.value], tuple(t for _, t in model.value)
        for batch in batches:
            texts = batch.column("text").to_pylist()
            portion = np.cumsum([len(t or "") for t in texts]) // PORTION
            parts = np.split(np.arange(len(texts)), np.flatnonzero(np.diff(portion)) + 1)
            found = [one for part in parts for one in predict([texts[i] for i in part], names, known)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())],
                ["doc_id", "lang_pred", "score"],
            )

    predicted = docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, lang_pred string, score double")
    return predicted.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
