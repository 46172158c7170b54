"""Token alignment, periodic runs and nearest neighbours against brute-force versions."""

from __future__ import annotations

import os
import random
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from crawlpulse.llm import token_alignment
from crawlpulse.llm.neighbours import nearest
from crawlpulse.llm.periodic_runs import collapse_runs, run_report

BYTE_LEVEL = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
PIECES = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def spans(ids: list[int], lengths: list[int]) -> list[tuple[int, int, int]]:
    ends = np.cumsum(lengths).tolist()
    return [(i, end - n, end) for i, end, n in zip(ids, ends, lengths)]


def aligned(text: str | None):
    """Both sides' tokens with their byte spans, all overlapping pairs and the groups, by comparing everything with everything."""
    import sentencepiece

    if not text or "▁" in text:
        return [], [], [], ""
    encoder = Tokenizer.from_file(BYTE_LEVEL)
    encoder.encode_special_tokens = True
    model = sentencepiece.SentencePieceProcessor(model_file=PIECES)
    ids_a, ids_b = encoder.encode(" " + text, add_special_tokens=False).ids, model.encode(text)
    # A byte-level token has a character per byte.
    a = spans(ids_a, [len(encoder.id_to_token(i)) for i in ids_a])
    b = spans(ids_b, [1 if model.is_byte(i) else len(model.id_to_piece(i).replace("▁", " ").encode()) for i in ids_b])
    links = [(i, j) for i, s, e in a for j, t, f in b if s < f and t < e]
    groups, start = [], 0
    for end in sorted({e for *_, e in a} & {f for *_, f in b}):
        groups.append("|".join(",".join(str(i) for i, s, e in side if start <= s and e <= end) for side in (a, b)))
        start = end
    return ids_a, ids_b, links, ";".join(groups)


@pytest.fixture(scope="module")
def odd_texts(texts):
    return [t and t[:1500] for t in texts] + ["<|endoftext|> and </s> <0x41>", "a ▁ sign", "don't  stop\n\n\tnow 12345", "\0 zero \x1c", "日本語のテキスト"]


@pytest.mark.parametrize("common", [token_alignment.COMMON, 2])
def test_alignment(spark, odd_texts, common, monkeypatch):
    monkeypatch.setattr(token_alignment, "COMMON", common)
    monkeypatch.setattr(token_alignment, "PORTION", 3000)
    docs = spark.createDataFrame([(i, t, "x", 0) for i, t in enumerate(odd_texts)], "doc_id long, text string, links string, a int").repartition(3)
    expected = [aligned(t) for t in odd_texts]
    count = Counter(pair for *_, links, _ in expected for pair in set(links))
    most = {a: max(n for (other, _), n in count.items() if other == a) for a, _ in count}
    found = token_alignment.with_support(token_alignment.align(docs, BYTE_LEVEL, PIECES)).orderBy("doc_id").collect()
    assert [tuple(r) for r in found] == [
        (i, len(a), len(b), groups.count("|"), groups, len(links), sum(count[x] == most[x[0]] for x in links), sum(count[x] for x in links))
        for i, (a, b, links, groups) in enumerate(expected)
    ]


def test_alignment_of_repeated_rows_and_no_rows(spark, no_docs):
    rows = spark.createDataFrame([(1, "one word"), (1, "one word"), (None, "one")], "doc_id long, text string")
    found = token_alignment.with_support(token_alignment.align(rows, BYTE_LEVEL, PIECES)).collect()
    assert sorted((str(r["doc_id"]), r["n_links"], r["count_sum"]) for r in found) == [("1", 2, 5), ("1", 2, 5), ("None", 1, 3)]
    assert token_alignment.with_support(token_alignment.align(no_docs, BYTE_LEVEL, PIECES)).count() == 0


def runs_of(words: list[bytes]) -> list[tuple[int, int, int]]:
    found = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        for end in range(period, len(words) + 1):
            if end == len(words) or words[end] != words[end - period]:
                if end - start >= max(6, 4 * period):
                    found.setdefault((start, end - start), period)
                start = end - period + 1
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda r: (r[0], r[2]))


def repetitive_texts(n: int) -> list[str]:
    """Made-up texts of few different words, most with a phrase repeated somewhere, some with all of it twice."""
    draw, texts = random.Random(3), []
    for _ in range(n):
        letters = "abcdefghi"[: draw.choice((1, 2, 3, 9))]
        words = draw.choices(letters, k=draw.randint(0, 70))
        phrase = draw.choices(letters, k=draw.randint(1, 12))
        at = draw.randint(0, len(words))
        words[at:at] = (phrase * 9)[: int(len(phrase) * draw.uniform(0, 9))]
        texts.append(draw.choice((" ", "\n", " \t")).join(words * draw.choice((1, 1, 2))))
    return texts


def test_runs(spark, texts):
    given = texts + repetitive_texts(400) + ["so on " * 5000, "\x1c \xa0 " * 8]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(given)], "doc_id long, text string, runs string").repartition(3)
    found = collapse_runs(docs).orderBy("doc_id").collect()
    assert len(found) == len(given)
    for text, row in zip(given, found):
        words = (text or "").encode().split()
        runs = runs_of(words) if len(words) < 9000 else [(0, 10000, 2)]
        assert [tuple(r) for r in row["runs"]] == runs
        gone = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert row["text"] == b" ".join(w for i, w in enumerate(words) if i not in gone).decode()


def test_run_report(spark, no_docs):
    rows = [(1, "x " + "a b " * 3 + "y " * 9), (1, "a b c"), (None, None)]
    found = run_report(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(tuple(r)[:6] for r in found if r["n_runs"]) == [(1, 1, 7, 9, 1, 9000)]
    assert [tuple(r)[2:6] for r in found if not r["n_runs"]] == [(None,) * 4] * 2
    assert run_report(no_docs).count() == 0


def vectors_with_copies() -> list[tuple[int, list[float]]]:
    draw = np.random.default_rng(1)
    some = draw.normal(size=(900, 7)) * draw.choice([1e-3, 1, 50], size=(900, 1))
    some[300:600] = some[300] + draw.normal(size=(300, 7)) * 1e-4
    some[600:700] = some[0]
    return [(int(i), row) for i, row in zip(draw.permutation(900), some.tolist())]


@pytest.mark.parametrize("small", [False, True])
def test_nearest(spark, monkeypatch, small):
    if small:
        for name, value in {"QUERY_BYTES": 1500, "SLICE_BYTES": 9000, "TILE": (5, 64), "EXACT": 3}.items():
            monkeypatch.setattr(f"crawlpulse.llm.neighbours.{name}", value)
    rows = vectors_with_copies()
    unusable = [(2000, None), (2020, []), (2040, [0.0] * 7), (2060, [1.0] * 6 + [None]), (2080, [1.0] * 6 + [float("nan")]), (2100, [float("inf")] * 7), (None, [9.0] * 7)]
    vectors = spark.createDataFrame([(i, v, 1) for i, v in rows + unusable + rows[:40]], "vec_id long, embedding array<double>, score int").repartition(4)
    found = {}
    for r in nearest(vectors, vectors.filter("vec_id % 20 = 0"), 6).orderBy("query_id", "rank").collect():
        found.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    by_id = dict(rows)
    assert sorted(found) == list(range(0, 900, 20))
    for query, got in found.items():
        scores = sorted(((float((np.array([by_id[query]]) * np.array([v])).sum(axis=1)[0]), -i) for i, v in rows if i != query), reverse=True)
        assert got == [(-i, score) for score, i in scores[:6]]


def test_nearest_of_few_and_of_different_lengths(spark):
    vectors = spark.createDataFrame([(1, [1.0, 0.0]), (2, [0.5, 0.5]), (3, [1.0]), (4, [-2.0, 0.0])], "vec_id long, embedding array<float>")
    assert [tuple(r) for r in nearest(vectors, vectors.filter("vec_id in (1, 3)"), 5).orderBy("rank").collect()] == [(1, 1, 2, 0.5), (1, 2, 4, -2.0)]
    assert nearest(vectors.limit(0), vectors, 5).count() == 0
