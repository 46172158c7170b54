"""Small made-up document tables, odd rows included."""

from __future__ import annotations

import os
import random

import pytest

ROOT = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
# Spark's Python workers import the package from here.
os.environ["PYTHONPATH"] = os.pathsep.join(filter(None, [ROOT, os.environ.get("PYTHONPATH")]))

SCHEMA = "doc_id long, text string, lang string, source string, kept string, hash long, size string, score string, start long"


def prose(seed: int, words: int) -> str:
    pick = random.Random(seed)
    return " ".join("".join(pick.choice(("ba", "ke", "lo", "mi", "tu", "é")) for _ in range(pick.randint(1, 4))) for _ in range(words))


@pytest.fixture(scope="session")
def texts() -> list[str | None]:
    """Invented texts: copies, near copies, shared passages, periodic and blank ones, null."""
    base = [prose(i, 80) for i in range(12)]
    near = [base[0].replace(" ", "  ", 3), base[1] + " lo", base[2][:-3] + "xyz"]
    shared = [prose(50, 5) + base[3][:180] + prose(51, 5), base[3][40:139], base[3][40:140], base[4][100:350] + base[5][0:250]]
    odd = [None, "", "   ", "a", "ab" * 300, "é" * 70, "The END\t of", prose(60, 6000), "🙂" * 40]
    return base + base[:4] + near + shared + odd + [None, ""]


@pytest.fixture(scope="session")
def docs(spark, texts):
    """The texts with ids, sources and languages, and columns that operators use as names of their own."""
    rows = [(i, t, ("en", "fr", None)[i % 3], ("b", "a", None, "c")[i % 4], "x", i, "y", None, 0) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(5).cache()


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
