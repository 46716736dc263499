"""Title variants against a brute-force grouping in plain Python."""

from __future__ import annotations

import unicodedata

from ratings_engine.plans import jobs
from ratings_engine.sources import tables


def key(title: str) -> str:
    return " ".join(unicodedata.normalize("NFKC", title).lower().split())


def test_variants_match_brute_force(spark, odd):
    rows = tables.books(spark, odd).select("title", "isbn").collect()
    groups: dict[str, tuple[set, set]] = {}
    for r in rows:
        if r.title is None:
            continue
        titles, isbns = groups.setdefault(key(r.title), (set(), set()))
        titles.add(r.title)
        isbns.add(r.isbn)
    want = {k: (len(t), len(i), sorted(t)) for k, (t, i) in groups.items() if len(t) >= 2}
    got = {r.norm_title: (r.n_variants, r.n_isbns, r.variants) for r in jobs.title_variants(spark, odd).collect()}
    assert got == want
    assert want


def test_normal_titles_map_to_themselves(spark, odd):
    for r in jobs.title_variants(spark, odd).collect():
        assert key(r.norm_title) == r.norm_title
