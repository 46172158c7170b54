"""Exact copies, near duplicates and repeated passages against brute-force versions."""

from __future__ import annotations

import hashlib
from collections import defaultdict

import pytest
import xxhash

from crawlpulse.llm.components import components
from crawlpulse.llm.exact_copies import exact_copies
from crawlpulse.llm.repeats import without_repeats
from crawlpulse.llm.simhash import near_duplicates
from tests.llm.conftest import prose


@pytest.mark.parametrize("least_heavy", [1000, 1])
@pytest.mark.parametrize("keep,best", [("smallest", min), ("largest", max)])
def test_exact_copies(docs, texts, keep, best, least_heavy):
    groups = defaultdict(list)
    for i, t in enumerate(texts):
        groups[t or ""].append(i)
    expected = {i: (best(g), len(g), i == best(g), hashlib.sha256(t.encode()).hexdigest()) for t, g in groups.items() for i in g}
    found = exact_copies(docs, keep, least_heavy=least_heavy).collect()
    assert len(found) == len(texts)
    assert {r["doc_id"]: (r["keep_id"], r["group_size"], r["kept"], r["text_sha256"]) for r in found} == expected


def test_exact_copies_without_ids_and_with_repeated_rows(spark):
    rows = [(None, "a"), (1, "a"), (None, "b"), (2, "c"), (2, "c")]
    found = exact_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r["text"], str(r["keep_id"]), r["group_size"], r["kept"]) for r in found) == [
        ("a", "1", 2, False),
        ("a", "1", 2, True),
        ("b", "None", 1, True),
        ("c", "2", 2, True),
        ("c", "2", 2, True),
    ]


def simhash(text: str | None, k: int) -> int:
    words = (text or "").encode().lower().split()
    grams = [b" ".join(words[i : i + k]) for i in range(max(1, len(words) - k + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(g, 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("distance", [1, 4, 9])
def test_near_duplicates(docs, texts, distance):
    prints = [simhash(t, 4) for t in texts]
    group = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(prints):
            group[i] = min(group[j] for j, b in enumerate(prints) if (a ^ b).bit_count() <= distance)
    found = near_duplicates(docs, 4, distance).collect()
    assert sorted(map(tuple, found)) == [(i, f"{p:016x}", g) for i, (p, g) in enumerate(zip(prints, group))]


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(0, 40)] + [(100, j) for j in range(101, 130)] + [(7, 7), (None, 3), (200, 150)]
    found = {r["node"]: r["root"] for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(1, 41)}, **{j: 100 for j in range(101, 130)}, 200: 150}


def remaining(texts: list[str | None], length: int) -> list[tuple[int, int, str]]:
    seen, result = set(), []
    for t in texts:
        data = (t or "").encode()
        gone = bytearray(len(data))
        for at in range(len(data) - length + 1):
            if data[at : at + length] in seen:
                gone[at : at + length] = b"\1" * length
            seen.add(data[at : at + length])
        left = bytes(b for b, g in zip(data, gone) if not g)
        result.append((len(data), bytes(gone).lstrip(b"\0").count(b"\0\1") + (1 in gone), hashlib.sha256(left).hexdigest()))
    return result


@pytest.mark.parametrize("large", [4096, 1])
@pytest.mark.parametrize("length", [32, 100])
def test_without_repeats(docs, texts, length, large, monkeypatch):
    monkeypatch.setattr("crawlpulse.llm.repeats.LARGE", large)
    found = sorted(without_repeats(docs, length).collect())
    assert [(r["n_bytes"], len(r["removed"]), r["kept_sha256"]) for r in found] == remaining(texts, length)


def test_a_line_in_many_texts_and_texts_of_several_pieces(spark, monkeypatch):
    monkeypatch.setattr("crawlpulse.llm.repeats.LARGE", 10)
    monkeypatch.setattr("crawlpulse.llm.repeats.PIECE", 1000)
    line = "This made-up line of eighty bytes stands in every text, but never with the same."
    made = [prose(i, 30) + line + prose(i + 500, 30) for i in range(60)]
    made += [prose(900, 700) + line + "-" * 300 + made[3], "-" * 2500 + prose(900, 700)[5:], "ab " * 400, made[7][50:] + made[8][:220]]
    found = sorted(without_repeats(spark.createDataFrame(list(enumerate(made)), "doc_id long, text string").repartition(4)).collect())
    assert [(r["n_bytes"], len(r["removed"]), r["kept_sha256"]) for r in found] == remaining(made, 100)


def test_repeated_rows_keep_their_passages(spark):
    text = "".join(map(str, range(200)))
    found = without_repeats(spark.createDataFrame([(1, text), (1, text), (None, text)], "doc_id long, text string")).collect()
    assert sorted((str(r["doc_id"]), len(r["kept"])) for r in found)[:2] == [("1", len(text)), ("1", len(text))]


def test_empty_tables(no_docs):
    assert exact_copies(no_docs).count() == near_duplicates(no_docs, 4, 4).count() == without_repeats(no_docs).count() == 0
