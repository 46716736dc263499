"""Near duplicates, repeated passages and benchmark passages against brute force."""

from __future__ import annotations

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from ratings_engine.llm import decontamination, near_duplicates, repeated_passages
from tests.llm.conftest import prose


def components(texts):
    """Least id reachable over all pairs of similar shingle sets."""
    sets = {}
    for i, text in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(len(words) - 4, 1))} if words else set()
    group = {i: i for i in sets if i is not None}
    for _ in group:
        for a in group:
            for b in group:
                both, either = len(sets[a] & sets[b]), len(sets[a] | sets[b])
                if both and 100 * both >= 75 * either:
                    group[a] = group[b] = min(group[a], group[b])
    return {i: (len(sets[i]), group.get(i)) for i in sets}


def test_near_duplicates_match_all_pairs(docs, texts):
    found = near_duplicates.near_duplicates(docs).collect()
    expected = components({i: t for i, t in texts.items() if i != 12})
    assert len(found) == len(texts) + 1
    for row in found:
        if row.doc_id != 12:
            assert (row.n_shingles, row.component_id) == expected[row.doc_id]
        assert row.kept == (row.doc_id == row.component_id)


def test_a_large_group_of_edited_copies_is_one_group(spark):
    # Each copy is close to the first text only: any two copies differ in twice as many places.
    base = prose(11, 400)
    rows = [(0, " ".join(base))]
    for i in range(1, 40):
        copy = base.copy()
        for k in range(8):
            copy[(i * 37 + k * 50) % 400] = f"edit{i}x{k}"
        rows.append((i, " ".join(copy)))
    found = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert [r.component_id for r in found.select("component_id").distinct().collect()] == [0]


def test_repeated_passages_match_brute_force(docs, texts):
    first, expected = {}, {}
    for i in sorted(i for i in texts if i is not None):
        words = (texts[i] or "").split()
        gone = set()
        for k in range(len(words) - 49):
            if first.setdefault(tuple(words[k : k + 50]), i) < i:
                gone.update(range(k, k + 50))
        expected[i] = (len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone))
    found = repeated_passages.remove_repeated_passages(docs).collect()
    assert len(found) == len(texts) + 1
    for row in found:
        removed = sum(s.end - s.start for s in row.removed)
        if row.doc_id is None:
            assert removed == 0
        else:
            assert (row.n_words, removed, row.text) == expected[row.doc_id]
    assert expected[5][1] == 60


def test_benchmark_passages_with_replaced_words_are_found(spark, docs):
    item = prose(21, 30)
    altered = item.copy()
    for k in (5, 13, 22):
        altered[k] = "other"
    held = {
        101: prose(22, 50) + item + prose(23, 10),
        102: prose(24, 7) + [w.upper() + "," for w in altered],
        103: prose(25, 40) + item[:8] + prose(26, 40),
        104: prose(27, 300),
    }
    rows = docs.select("doc_id", "text").union(spark.createDataFrame([(i, " ".join(w)) for i, w in held.items()], "doc_id long, text string"))
    benchmark = spark.createDataFrame([(1, " ".join(item)), (1, " ".join(item)), (2, None), (3, ""), (None, "x y z")], "item_id long, text string")
    found = {(r.doc_id, r.item_id): (r.n_same, r.start, r.end) for r in decontamination.contaminated(rows, benchmark).collect()}
    assert found == {(101, 1): (30, 50, 80), (102, 1): (27, 7, 37)}
    assert decontamination.contaminated(rows, benchmark.limit(0)).count() == 0


def most_equal(item, words):
    """Most equal words in any stretch of any overlay with at least 12 of them and 75 percent equal."""
    most = 0
    for shift in range(1 - len(item), len(words)):
        same = [0 <= k + shift < len(words) and w == words[k + shift] for k, w in enumerate(item)]
        for a in range(len(item)):
            n = 0
            for b in range(a, len(item)):
                n += same[b]
                if n >= 12 and 4 * n >= 3 * (b - a + 1):
                    most = max(most, n)
    return most


def test_short_benchmark_passages_match_brute_force(spark):
    cases = [(26, range(11, 15))]
    for length, replaced in ((16, 2), (16, 4), (20, 4), (26, 5), (38, 7)):
        cases += [(length, random.Random(length + k).sample(range(length), replaced)) for k in range(8)]
    items, held, expected = [], [], {}
    for i, (length, gone) in enumerate(cases):
        item = prose(1000 + i, length)
        words = prose(2000 + i, 15) + [f"new{k}" if k in gone else w for k, w in enumerate(item)] + prose(3000 + i, 15)
        items.append((i, " ".join(item)))
        held.append((i, " ".join(words)))
        expected[i, i] = most_equal(item, words)
    assert expected[0, 0] == 22 and min(expected.values()) >= 12
    found = decontamination.contaminated(spark.createDataFrame(held, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert {(r.doc_id, r.item_id): r.n_same for r in found.collect()} == expected


def test_empty_tables(no_docs):
    assert near_duplicates.near_duplicates(no_docs).count() == 0
    assert repeated_passages.remove_repeated_passages(no_docs).count() == 0


def test_digest_of_the_kept_words(spark, docs, tmp_path):
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    rows = {r.doc_id: r for r in repeated_passages.documents_without_repeats(spark, str(tmp_path)).where(F.col("doc_id") > 8).collect()}
    assert rows[10].kept_sha256 == hashlib.sha256(b"One two three").hexdigest()


@pytest.mark.parametrize("own", [53, 66, 85])
def test_similar_letters_on_one_form_are_linked(spark, own):
    # 150 pairs of letters share a form of 304 words: all others are 74, 69 or 64 percent alike, each pair 77 percent or more.
    form, rows = prose(51, 304), []
    common = next(c for c in range(own) if 100 * (300 + c) >= 76.5 * (300 + 2 * own - c))
    for pair in range(150):
        shared = [f"p{pair}x{k}" for k in range(common)]
        rows += [(2 * pair + i, " ".join(form + shared + [f"p{pair}y{i}x{k}" for k in range(own - common)])) for i in range(2)]
    found = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in found} == {i: i - i % 2 for i, _ in rows}


def test_control_characters_belong_to_words(spark):
    draw = random.Random(9)
    signs = [chr(c) for c in range(33)] + ["\x7f", "\x85", "\xa0"]
    passage = [f"w{k}{draw.choice(signs)}v" for k in range(60)]
    held = {i: "".join(w + draw.choice(signs) for w in prose(60 + i, 30) + passage + prose(70 + i, 30)) for i in range(6)}
    rows = spark.createDataFrame(list(held.items()), "doc_id long, text string")
    expected = components(held)
    for row in near_duplicates.near_duplicates(rows).collect():
        assert (row.n_shingles, row.component_id) == expected[row.doc_id]
    words = {i: re.findall(r"[^\x20\x09-\x0D]+", t) for i, t in held.items()}
    first: dict[tuple, int] = {}
    for row in sorted(repeated_passages.remove_repeated_passages(rows).collect(), key=lambda r: r.doc_id):
        own, gone = words[row.doc_id], set()
        for k in range(len(own) - 49):
            if first.setdefault(tuple(own[k : k + 50]), row.doc_id) < row.doc_id:
                gone.update(range(k, k + 50))
        assert (row.n_words, row.text) == (len(own), " ".join(w for k, w in enumerate(own) if k not in gone))
