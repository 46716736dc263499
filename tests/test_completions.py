"""Completions of typed texts against every text and title.  All titles are made up for the test."""

from __future__ import annotations

import random

import pytest

from ratings_engine.operators.completions import title_completions
from ratings_engine.plans import jobs
from tests.test_suggestions import key


def every_completion(popular: dict[str, int], n: int) -> list[tuple]:
    offered: dict[str, tuple] = {}
    for title, count in popular.items():
        if key(title):
            offered[key(title)] = min(offered.get(key(title), (1, "")), (-count, title))
    fits: dict[str, set] = {}
    for text, best in offered.items():
        for start in range(len(text)):
            if start == 0 or text[start - 1] == " ":
                for end in range(start + 1, len(text) + 1):
                    if text[end - 1] != " ":
                        fits.setdefault(text[start:end], set()).add(best)
    return sorted((typed, i, title, -fewer) for typed, best in fits.items() for i, (fewer, title) in enumerate(sorted(best)[:n], 1))


@pytest.mark.parametrize("n", [1, 3])
def test_completions_equal_every_text(spark, n):
    draw = random.Random(n)
    names = [" ".join("".join(draw.choices("abé", k=draw.randint(1, 3))) for _ in range(draw.randint(1, 5))) for _ in range(150)]
    names += ["the the the", "The  THE the", "", "  ", "😀 road", "ﬁne Ärger", "fine ärger", "a long way " * 12]
    popular = {name: draw.randint(1, 4) for name in names}
    titles = spark.createDataFrame(list(popular.items()), "title string, n_ratings long")
    assert sorted(tuple(r) for r in title_completions(titles, n).collect()) == every_completion(popular, n)
    assert title_completions(titles.limit(0), n).count() == 0


def test_job_equals_every_text(spark, odd):
    popular = {r.title: r.n_ratings for r in jobs.rating_counts(spark, odd).where("n_ratings >= 40").collect()}
    found = jobs.title_completions(spark, odd, min_ratings=40)
    assert sorted(tuple(r) for r in found.collect()) == every_completion(popular, 10) and popular
