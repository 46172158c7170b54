"""Benchmark hits against a brute-force version; classifiers and language models by held-out accuracy."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from crawlpulse.llm import decontamination, labelled, language, lm_scoring, toxicity
from tests.llm.conftest import prose

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def words(text: str | None) -> list[str]:
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


@pytest.mark.parametrize("crowd", [100_000, 2])
def test_benchmark_hits(spark, docs, texts, crowd):
    items = [(1, " ".join(words(texts[2])[10:40])), (2, texts[7].upper().replace("É", "é")), (3, "the end"), (10, None), (11, "?!"), (None, texts[3]), (12, prose(99, 40))]
    items = [(i, t) for i, t in items]
    expected = []
    for doc_id, text in enumerate(texts):
        w, hit, found = words(text), set(), set()
        for item, content in items:
            v = words(content)
            n = min(13, len(v))
            for a in range(len(v) - n + 1) if v else ():
                for b in range(len(w) - n + 1):
                    if w[b : b + n] == v[a : a + n]:
                        hit.update(range(b, b + n))
                        found.add("" if item is None else str(item))
        expected.append((doc_id, len(w), len(hit), sorted(found)))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    result = decontamination.benchmark_hits(docs, benchmark, crowd=crowd)
    assert sorted((r["doc_id"], r["n_words"], r["n_hit"], r["items"]) for r in result.collect()) == expected
    assert sum(e[2] > 0 for e in expected) > 3


def test_benchmark_hits_of_repeated_rows(spark):
    item = prose(1, 30)
    rows = [(1, item)] * 3 + [(None, f"x {item} y")] * 2 + [(1, "other words")]
    found = decontamination.benchmark_hits(spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame([("a", item)] * 2, "item_id string, text string"))
    assert Counter((r["doc_id"], r["n_hit"], *map(tuple, r["spans"]), *r["items"]) for r in found.collect()) == {
        (1, 30, (0, 30), "a"): 3,
        (None, 30, (1, 31), "a"): 2,
        (1, 0): 1,
    }
    empty = spark.createDataFrame([], "item_id string, text string")
    assert [r["n_hit"] for r in decontamination.benchmark_hits(spark.createDataFrame(rows, "doc_id long, text string"), empty).collect()] == [0] * 6


def test_samples_are_spread_over_all_ids(spark):
    docs = spark.range(20_000).selectExpr("id AS doc_id", "'text' AS text", "id % 2 AS label")
    ids = [doc_id for doc_id, _, _ in labelled.sample(docs, docs, "label", 64)]
    assert len(ids) == 128 and ids == [r[0] for r in labelled.sample(docs.repartition(7), docs, "label", 64)]
    assert all(sum(a <= i < a + 5000 for i in ids) > 12 for a in range(0, 20_000, 5000))


def test_toxicity_on_held_out_documents(spark):
    """The insults are made up for the test."""
    pick = random.Random(1)
    rows = [(i, prose(i, 60) + (f" {pick.choice(('zorgface', 'blatnik'))} " + prose(-i, 9) if i % 4 == 0 else ""), int(i % 4 == 0)) for i in range(600)]
    table = spark.createDataFrame(rows + [(1000, None, None), (1001, "", 0), (1002, "", 7), (None, "zorgface", 1)], "doc_id long, text string, toxic int")
    found = {r["doc_id"]: r for r in toxicity.toxicity(table.select("doc_id", "text"), table.select("doc_id", "toxic")).collect()}
    assert len(found) == 604 and sum(r["held_out"] for r in found.values()) > 80
    assert all(found[i]["predicted"] == label for i, _, label in rows)
    assert found[1000]["predicted"] == found[1001]["predicted"] == 0 and found[None]["predicted"] == 1


def test_copies_of_toxic_examples_without_common_insults(spark):
    """Each toxic example is toxic in words of its own; all are made up for the test."""
    rows = [(i, prose(i, 60) + (f" vrax{i} dro{i}q" if i % 20 == 0 else ""), int(i % 20 == 0)) for i in range(300)]
    copies = [(1000 + i, text) for i, text, label in rows if label]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    docs = table.select("doc_id", "text").union(spark.createDataFrame(copies, "doc_id long, text string"))
    found = {r["doc_id"]: r for r in toxicity.toxicity(docs, table.select("doc_id", "toxic")).collect()}
    learned = [i for i, _, label in rows if label and not found[i]["held_out"]]
    assert len(learned) > 8
    assert all(found[1000 + i]["predicted"] == 1 and found[1000 + i]["evidence"][0]["doc_id"] == str(i) for i in learned)


def test_nearest_examples_are_exact():
    pick = random.Random(2)
    telling = [f"bad{i}" for i in range(30)]
    examples = [(i, prose(i, 20) + " " + " ".join(pick.sample(telling, 8)) if i % 2 else prose(i, 20), i % 2) for i in range(800)]
    index = toxicity.build(examples)
    vectors = [toxicity._unit(toxicity.terms(t, index.idf), index.idf) for _, t, _ in examples]
    by_id = {i: v for (i, _, _), v in zip(examples, vectors)}
    assert len(index.blocks) == 13
    for i in range(0, 800, 20):
        query = by_id[i + i // 20 % 2]
        every = [(-round(sum(w * v.get(t, 0) for t, w in query.items()), 5), i) for i, v in by_id.items()]
        found = toxicity.nearest(index, query, 15)
        assert np.allclose([-s for s, _ in found], [s for s, _ in sorted(every)[:15]], atol=2e-5)
        assert [s for s, _ in found] == [s for s, _ in toxicity.nearest(index, query, 800)[:15]]
        assert {index.ids[j] for _, j in found} <= {j for s, j in every if s <= sorted(every)[14][0] + 2e-5}


def test_scores_say_how_often_labels_are_toxic():
    """A made-up word that is toxic in seven of ten texts."""
    pick = random.Random(5)
    rows = [(i, prose(i, 30) + " zorgface" * (i % 2), int(pick.random() < 0.7 * (i % 2))) for i in range(1200)]
    index = toxicity.build(rows[:900])
    scores = [np.mean([toxicity.score(index, text, 15)[0] for i, text, _ in rows[900:] if i % 2 == odd]) for odd in (0, 1)]
    assert scores[0] < 0.1 and scores[1] == pytest.approx(0.7, abs=0.1)


def test_language_on_held_out_documents(spark):
    """Two invented languages with sounds of their own, in equal parts."""
    sounds = {"xa": ("ka", "ro", "ti", "su"), "xb": ("mel", "vin", "dor", "é")}
    pick = random.Random(3)
    rows = []
    for i in range(200):
        lang = ("xa", "xb")[i % 2]
        rows.append((i, " ".join("".join(pick.choices(sounds[lang], k=3)) for _ in range(pick.randint(3, 400))), lang))
    odd = [(900, None, "xa"), (901, "12 !?", "xa"), (902, "karoti", None), (903, "", None)]
    found = {r["doc_id"]: r for r in language.languages(spark.createDataFrame(rows + odd, "doc_id long, text string, lang string")).collect()}
    assert all(found[i]["lang_pred"] == lang and 0.5 <= found[i]["score"] <= 1 for i, _, lang in rows)
    assert [found[i]["lang_pred"] for i in (900, 901, 902, 903)] == ["und", "und", "xa", "und"]


def greedy(text: bytes, learned: bytes) -> int:
    count, at = 0, 0
    while at < len(text):
        end = at + 1
        while end < len(text) and text[at : end + 1] in learned:
            end += 1
        count, at = count + 1, end
    return count


def test_phrases_are_longest_matches(monkeypatch):
    """Across stretches too, and whatever the text: a text that was learned is one phrase."""
    pick = random.Random(8)
    learned = bytes(pick.choices(b"abc", k=900))
    given = [b"", learned, learned[100:] + b"z" + learned[:333], learned[50:700] * 3, bytes(pick.choices(b"abcz", k=500)), b"abrazcadcad", b"zz"]
    codes, width, tables = language._automata((learned,))
    for stretch in (7, 64, 512):
        monkeypatch.setattr(language, "STRETCH", stretch)
        assert language.phrases(given, tables[0], codes, width).tolist() == [greedy(t, learned) for t in given]
    assert language.phrases([b"", b""], tables[0], codes, width).tolist() == [0, 0]


def test_every_example_has_a_share():
    assert language._shares([b"a" * 90, b"bb", b"c" * 50], 42) == b"a" * 20 + b" bb " + b"c" * 20
    assert language._shares([b"abc", b"d"], 99) == b"abc d"


def test_documents_like_the_target_lose_fewer_bits(spark):
    pick = random.Random(4)
    good, bad = ["red", "green", "blue", "tall"], ["one", "two", "red", "blue"]
    rows = [(i, " ".join(pick.choices(good if i % 2 else bad, k=50))) for i in range(200)] + [(900, None), (901, "unheard words"), (1, "red green")]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    targets = table.select("doc_id").filter((F.col("doc_id") % 2 == 1) & (F.col("doc_id") < 100))
    found = lm_scoring.cross_entropy_difference(table, targets).collect()
    assert len(found) == len(rows)
    assert all((r["score"] < 0) == (r["doc_id"] % 2 == 1) for r in found if 100 <= r["doc_id"] < 200)
    assert [(r["n_words"], r["score"]) for r in found if r["doc_id"] == 900] == [(0, 0.0)]


@pytest.mark.parametrize("piece_bytes, fan_out", [(1 << 20, 256), (5000, 256), (5000, 3)])
def test_losses_count_every_other_document(spark, docs, texts, piece_bytes, fan_out):
    """With all counts in one piece, with one exchange between pieces, and with several."""
    targets = set(range(0, len(texts), 3))
    split = [[None, *(t or "").encode().split()] for t in texts]
    models = []
    for chosen in (targets, set(range(len(texts)))):
        single, pairs = Counter(), Counter()
        for i in chosen:
            single.update(split[i])
            pairs.update(zip(split[i], split[i][1:]))
        models.append((chosen, single, pairs, sum(len(split[i]) - 1 for i in chosen)))
    found = {r["doc_id"]: r for r in lm_scoring.cross_entropy_difference(docs, docs.filter("doc_id % 3 = 0"), piece_bytes, fan_out).collect()}
    assert len(found) == len(texts)
    for i, w in enumerate(split):
        own, own_pairs = Counter(w), Counter(zip(w, w[1:]))
        totals = [0.0, 0.0]
        for v, x in zip(w, w[1:]):
            corpus = max(models[1][1][x] - own[x], 1) / models[1][3]
            for m, (chosen, single, pairs, size) in enumerate(models):
                mine = i in chosen
                p = corpus if m else (single[x] - mine * own[x] + 1000 * corpus) / (size - mine * (len(w) - 1) + 1000)
                before = single[v] - mine * own[v]
                if before:
                    p = 0.7 * (pairs[v, x] - mine * own_pairs[v, x]) / before + 0.3 * p
                totals[m] -= math.log2(p)
        assert found[i]["n_words"] == len(w) - 1
        assert [found[i]["target_loss"], found[i]["background_loss"]] == pytest.approx([t / max(len(w) - 1, 1) for t in totals])


def test_empty_tables(spark, no_docs):
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    benchmark = spark.createDataFrame([], "item_id long, text string")
    assert toxicity.toxicity(no_docs, labels).count() == decontamination.benchmark_hits(no_docs, benchmark).count() == 0
    assert language.languages(no_docs).count() == lm_scoring.cross_entropy_difference(no_docs, labels).count() == 0
