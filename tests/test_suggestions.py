"""Suggestions for mistyped titles against every pair of text and title.  All requests are made up for the test."""

from __future__ import annotations

import random
import unicodedata

import pytest

from ratings_engine.operators.suggest import title_suggestions
from ratings_engine.plans import jobs
from ratings_engine.sources import tables


def key(title: str) -> str:
    return " ".join(unicodedata.normalize("NFKC", title).lower().split())


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def all_pairs(requests, popular: dict[str, int], max_edits: int) -> list[tuple]:
    asked: dict[str, set[int]] = {}
    for request, title in requests:
        if title is not None and title not in popular and key(title):
            asked.setdefault(title, set()).add(request)
    found = []
    for title, ids in asked.items():
        close = [(edits(key(title), key(p)), -n, p) for p, n in popular.items() if abs(len(key(p)) - len(key(title))) <= max_edits]
        best = min((c for c in close if c[0] <= max_edits), default=None)
        if best:
            found.append((title, best[2], best[0], len(ids)))
    return sorted(found)


def mistyped(draw: random.Random, title: str, n: int) -> str:
    for _ in range(n):
        at = draw.randrange(len(title) + 1)
        title = title[:at] + draw.choice(["", "a", "é", "😀", " "]) + title[at + draw.randrange(2) :]
    return title


@pytest.mark.parametrize("max_edits", [0, 1, 2, 3])
def test_suggestions_equal_all_pairs(spark, max_edits):
    draw = random.Random(max_edits)
    names = ["".join(draw.choices("abé ", k=draw.randint(1, 12))) for _ in range(80)] + ["x", "", "  ", "ab", "AB", "The Long Road " * 30, "ﬁne Ärger"]
    popular = {name: draw.randint(1, 5) for name in names}
    texts = [mistyped(draw, draw.choice(names), draw.randint(0, 4)) for _ in range(500)] + [None, "", " ab  ", "FINE ärger"]
    requests = [(i // 2, t) for i, t in enumerate(texts * 2)]
    frame = spark.createDataFrame(requests, "request_id long, title string")
    titles = spark.createDataFrame(list(popular.items()), "title string, n_ratings long")
    assert sorted(tuple(r) for r in title_suggestions(frame, titles, max_edits).collect()) == all_pairs(requests, popular, max_edits)


def test_job_equals_all_pairs(spark, odd):
    popular = {r.title: r.n_ratings for r in jobs.rating_counts(spark, odd).where("n_ratings >= 20").collect()}
    requests = [(r.request_id, r.title) for r in tables.lookup_requests(spark, odd).collect()]
    found = sorted(tuple(r) for r in jobs.title_suggestions(spark, odd, min_ratings=20).collect())
    assert found == all_pairs(requests, popular, 2) and found
