"""Readers with nearly the same ratings against every pair of readers.  All ratings are made up for the test."""

from __future__ import annotations

import random

import pytest

from ratings_engine.operators.profiles import copied_rating_profiles
from ratings_engine.sources import tables


def all_pairs(rows: list[tuple], min_size: int, min_similarity: float) -> list[tuple]:
    profiles: dict[int, set] = {}
    for user, isbn, rating, *_ in rows:
        if rating is not None and rating > 0:
            profiles.setdefault(user, set()).add((isbn, rating))
    profiles = {u: p for u, p in profiles.items() if len(p) >= min_size}
    alike = {u: {v: len(p & q) / len(p | q) for v, q in profiles.items() if v != u and len(p & q) / len(p | q) >= min_similarity} for u, p in profiles.items()}
    found, seen = [], set()
    for user in sorted(alike):
        group, front = set(), [user] if user not in seen and alike[user] else []
        while front:
            u = front.pop()
            if u not in group:
                group.add(u)
                front += alike[u]
        seen |= group
        found += [(u, user, len(group), len(profiles[u]), round(max(alike[u].values()), 9)) for u in group]
    return sorted(found)


@pytest.mark.parametrize("min_size, min_similarity", [(5, 0.8), (1, 0.5), (3, 1.0)])
def test_groups_equal_all_pairs(spark, tmp_path, min_size, min_similarity):
    draw = random.Random(5)
    editions = [str(i) for i in range(300)]
    rows = []
    for family in range(60):
        # Some editions are in nearly every profile, and each family is edited from one list.
        base = [(i, float(draw.randint(1, 3))) for i in draw.sample(editions, draw.randint(2, 40))] + [("hot", 5.0)]
        for member in range(draw.randint(1, 5)):
            own = [r for r in base if draw.random() > 0.1 * (member > 1)] + [(draw.choice(editions), 4.0)] * draw.randint(0, 1)
            rows += [(10 * family + member, *r, None, None) for r in own + own[:2]]
    rows += [(7, "x", None, None, None), (7, "y", 0.0, None, None), *[(u, str(i), 2.0, None, None) for u in (900, 901) for i in range(2000)]]
    found = copied_rating_profiles(spark.createDataFrame(rows, tables.RATINGS_SCHEMA), str(tmp_path), min_size, min_similarity).collect()
    assert sorted((r.user_id, r.group_id, r.group_size, r.profile_size, round(r.similarity, 9)) for r in found) == all_pairs(rows, min_size, min_similarity)
    assert found


def test_no_ratings(spark, tmp_path):
    assert copied_rating_profiles(spark.createDataFrame([], tables.RATINGS_SCHEMA), str(tmp_path)).collect() == []
