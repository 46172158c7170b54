"""WARC round trips, token ledgers, source mixing and the whole pipeline."""

from __future__ import annotations

import hashlib
import os
from collections import Counter

import pytest

import corpus_pipeline
from crawlpulse.llm import mixing, token_counts, warc
from tests.conftest import data_dir


def test_archives_give_back_every_page(spark, tmp_path):
    """Pages made up for the test; one quotes an archive's own headers."""
    long = "<p>é\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\n\r\n</p>" * 5
    pages = [(1, "http://a/ b", long), (2, None, long), (3, "http://c", "short"), (4, "http://d", "short"), (5, "http://e", None), (6, "http://f", "x\n" * 90_000), (3, "http://c", "short")]
    folder = str(tmp_path / "archive")
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), folder)
    found = {r["metadata"][0].strip(): r for r in warc.captures(warc.read_records(spark, folder)).collect()}
    assert len(found) == 6
    for page_id, _, html in pages:
        r, data = found[f"page-id: {page_id}"], (html or "").encode()
        assert r["response"]["payload_digest"] == f"sha256:{hashlib.sha256(data).hexdigest()}"
        assert r["request"]["type"] == "request"
        if page_id == 2:
            assert (r["response"]["type"], r["response"]["refers_to"]) == ("revisit", found["page-id: 1"]["record_id"])
        else:
            assert (r["response"]["type"], bytes(r["response"]["payload"])) == ("response", data)


def test_token_totals_follow_changes_once(spark, docs, texts, tmp_path):
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    ledger = str(tmp_path / "ledger")
    assert token_counts.totals(spark, ledger).count() == 0
    every = token_counts.tokens(docs, ranks).cache()
    token_counts.commit(token_counts.changes(None, every), ledger, "first")
    token_counts.commit(token_counts.changes(None, every), ledger, "first")
    expected = Counter()
    for r in every.collect():
        expected[r["source"], r["lang"]] += r["tokens"]
    read = lambda: {(r["source"], r["lang"]): (r["documents"], r["tokens"]) for r in token_counts.totals(spark, ledger).collect()}
    assert {k: v[1] for k, v in read().items()} == dict(expected)
    assert sum(v[0] for v in read().values()) == len(texts)
    revised = every.filter("doc_id = 0")
    token_counts.commit(token_counts.changes(revised, revised.selectExpr("source", "lang", "tokenizer", "tokens + 7 AS tokens")), ledger, "revised")
    assert read()["b", "en"][1] == expected["b", "en"] + 7
    token_counts.commit(token_counts.changes(every.filter("source = 'a'"), None), ledger, "deleted")
    assert not any(source == "a" for source, _ in read())


def test_mix_meets_targets(docs, texts):
    rows = mixing.mix(docs, share=1.5).collect()
    assert len(rows) == len(texts) and rows and sorted(map(str, rows)) == sorted(map(str, mixing.mix(docs.repartition(3)).collect()))
    sizes, taken, targets = Counter(), Counter(), {}
    for r in rows:
        assert r["size"] == len((texts[r["doc_id"]] or "").encode().split())
        assert r["taken"] == r["size"] * len(r["positions"]) <= 2 * r["size"] and all(0 <= p <= 1 for p in r["positions"])
        sizes[r["source"]] += r["size"]
        taken[r["source"]] += r["taken"]
        targets[r["source"]] = r["target"]
    left, want, open_ = 1.5 * sum(sizes.values()), Counter(), {"a": 3, "b": 1, "c": 2, None: 3}
    while open_ and left > 1e-9:
        total, excess = sum(open_.values()), 0.0
        for source, weight in list(open_.items()):
            want[source] += left * weight / total
            if want[source] >= 2 * sizes[source]:
                excess += want[source] - 2 * sizes[source]
                want[source] = 2 * sizes[source]
                del open_[source]
        left = excess
    assert targets == pytest.approx(dict(want))
    assert all(abs(taken[s] - targets[s]) <= max(r["size"] for r in rows if r["source"] == s) / 2 + 1 for s in sizes)


def test_repeated_rows_and_missing_ids_in_the_training_order(spark):
    rows = [(1, "one two", "a"), (1, "one two", "a"), (1, "one two", "b"), (2, "three four", "a"), (2, "five six", "a"), (None, "seven eight", "b"), (None, "nine ten", "b")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    places = Counter()
    for r in mixing.mix(docs).collect():
        places[r["doc_id"], r["source"]] += len(r["positions"])
    order = mixing.training_order(docs).collect()
    assert Counter((r["doc_id"], r["source"]) for r in order) == +places and any(r["doc_id"] is None for r in order)
    once = corpus_pipeline.drop_copies(spark, docs, "").collect()
    assert sorted(r["text"] for r in once) == sorted({text for _, text, _ in rows})


def test_pipeline_stages(spark):
    folder = data_dir("sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    before = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, before, folder).cache()
        assert after.columns == docs.columns and 0.8 * before.count() <= after.count() <= before.count(), name
        assert after.exceptAll(before).count() == 0
        before = after
    order = [r["training_position"] for r in corpus_pipeline.mix_sources(spark, before, folder).collect()]
    assert order == sorted(order) and len(order) > before.count()
    assert corpus_pipeline.run(spark, folder).count() == len(order)


def test_pipeline_stages_on_odd_tables(spark, docs, no_docs):
    folder = data_dir("sf0.001")
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, no_docs, folder).count() == 0
        assert set(stage(spark, docs, folder).columns) >= set(docs.columns)


def test_documents_without_an_id_are_judged_like_others(spark, texts):
    folder = data_dir("sf0.001")
    item = max((r["text"] for r in spark.read.parquet(f"{folder}/benchmark.parquet").collect() if r["text"]), key=len)
    rows = [(None, item), (None, texts[2]), (None, None), (5, item), (6, texts[3])]
    docs = spark.createDataFrame([(i, t, "en", "a") for i, t in rows], "doc_id long, text string, lang string, source string")
    left = corpus_pipeline.drop_contaminated(spark, docs, folder).collect()
    assert Counter((r["doc_id"], r["text"]) for r in left) == Counter([rows[1], rows[2], rows[4]])
