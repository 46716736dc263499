from __future__ import annotations

import random

import pytest
from pyspark.sql import SparkSession

VOCABULARY = [f"w{i}" for i in range(400)]


def prose(seed: int, n: int) -> list[str]:
    """Words drawn at random: no two seeds share a long passage."""
    return random.Random(seed).choices(VOCABULARY, k=n)


@pytest.fixture(scope="session")
def texts() -> dict[int | None, str | None]:
    """Invented documents: copies, near copies, a shared passage, and odd texts."""
    base, passage = prose(1, 300), prose(2, 60)
    near = base.copy()
    near[100] = near[200] = "changed"
    rows = {
        1: " ".join(base),
        2: " ".join(near),
        3: "\n".join(base).upper(),
        4: " ".join(prose(3, 120) + passage + prose(4, 40)),
        5: " ".join(prose(5, 20) + passage + prose(6, 200)),
        6: "",
        7: None,
        8: " \t\n ",
        9: "one two three",
        10: "One  two\tthree",
        11: "é 😀 ü",
        12: " ".join(prose(7, 30_000)),
        None: " ".join(base),
    }
    return rows


@pytest.fixture(scope="session")
def docs(spark: SparkSession, texts):
    """The documents with the columns of a corpus, and one whose name operators use themselves."""
    rows = [(i, text, "en", f"s{(i or 0) % 3}" if i != 9 else None, len(text or ""), "mine") for i, text in texts.items()]
    return spark.createDataFrame(rows + rows[:1], "doc_id long, text string, lang string, source string, n_chars long, score string")


@pytest.fixture(scope="session")
def no_docs(docs):
    return docs.limit(0)
