"""What the corpus jobs return for a small folder of made-up tables, column by column."""

from __future__ import annotations

import hashlib

import pytest

from crawlpulse.llm import jobs
from tests.llm.conftest import prose
from tests.llm.test_duplicates import remaining


def sha(data: str | bytes) -> str:
    return hashlib.sha256(data if isinstance(data, bytes) else data.encode()).hexdigest()


@pytest.fixture(scope="module")
def folder(spark, docs, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    docs.write.parquet(f"{path}/documents.parquet")
    return path


def test_repeated_passages(spark, folder, texts):
    found = jobs.repeated_passages(spark, folder).orderBy("doc_id").collect()
    kept = {i: r for i, r in enumerate(remaining(texts, 100))}
    assert [(r["n_bytes"], r["n_spans"], r["kept_sha256"]) for r in found] == list(kept.values())
    assert all((r["n_removed"] == 0) == (r["n_spans"] == 0) and r["n_removed"] <= r["n_bytes"] for r in found)
    whole = next(r for r in found if r["doc_id"] == 12)
    assert (whole["n_removed"], whole["kept_sha256"]) == (len(texts[0].encode()), sha(""))


def test_benchmark_contamination(spark, tmp_path):
    words = prose(1, 300).split()
    item, short, other = " ".join(words[:20]), " ".join(words[100:103]), prose(2, 40)
    texts = [" ".join(words), item, f"x {short} y", " ".join(words[7:20] + words[150:300]), " ".join(words[8:20]), None, "?!"]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(9, item), (10, short), (11, other), (12, None)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    found = [tuple(r) for r in jobs.benchmark_contamination(spark, str(tmp_path)).orderBy("doc_id").collect()]
    both, none = sha("10,9"), sha("")
    assert found == [
        (0, 300, 23, 2, both, True),
        (1, 20, 20, 1, sha("9"), True),
        (2, 5, 3, 1, sha("10"), True),
        (3, 163, 13, 1, sha("9"), True),
        (4, 12, 0, 0, none, False),
        (5, 0, 0, 0, none, False),
        (6, 0, 0, 0, none, False),
    ]


def test_page_archive(spark, tmp_path):
    long, short = "<p>é</p>" * 20, "<p>short</p>"
    pages = [(3, "http://a", long), (7, "http://b", long), (None, "http://c", long + "."), (8, "http://d", short), (9, None, short), (10, "http://e", None)]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    table.write.parquet(f"{tmp_path}/pages.parquet")
    expected = {(i, len((h or "").encode()), sha(h or ""), "revisit" if i == 7 else "response", 3 if i == 7 else None) for i, _, h in pages}
    found = jobs.page_archive(spark, str(tmp_path))
    assert found.columns == ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    assert {tuple(r) for r in found.collect()} == expected
    table.limit(0).write.parquet(f"{tmp_path}/none/pages.parquet")
    assert jobs.page_archive(spark, f"{tmp_path}/none").count() == 0
