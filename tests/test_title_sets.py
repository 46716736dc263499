"""Frequent sets of titles against a count of every set, with and without busy readers."""

from __future__ import annotations

from itertools import combinations

import pytest

from ratings_engine.operators import title_sets


@pytest.mark.parametrize("busy_titles", [5, 500])
def test_sets_match_a_count_of_every_set(spark, tmp_path, busy_titles):
    # Made up for this test: two readers know all nine titles, the others at most five.
    lists = {u: {f"t{(u * j + u // 3) % 9}" for j in range(5)} for u in range(30)} | {u: {f"t{i}" for i in range(9)} for u in (90, 91)}
    rated = spark.createDataFrame([(u, t) for u, ts in lists.items() for t in ts], "user_id bigint, title string")
    want = {}
    for n in range(1, 10):
        for s in combinations(sorted({t for ts in lists.values() for t in ts}), n):
            if (count := sum(set(s) <= ts for ts in lists.values())) >= 6:
                want[s] = count
    found = title_sets.frequent_title_sets(rated, f"{tmp_path}/sets", 6, busy_titles).collect()
    assert {tuple(r.titles): r.n_readers for r in found} == want
    assert len(found) == len(want) and max(map(len, want)) > 2
