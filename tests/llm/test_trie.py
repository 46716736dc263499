"""The prefix trie of conversations against a plain trie.  All turns are made up for the test."""

from __future__ import annotations

import hashlib
import random

from ratings_engine.llm.prefix_trie import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, node string, depth int"


def plain_trie(rows: list[tuple], extra: list[int]) -> list[tuple]:
    turns: dict[int, list] = {i: [] for i in extra}
    for conv, turn, role, text, *_ in rows:
        if conv is not None:
            turns.setdefault(conv, []).append(((turn is not None, turn or 0), role or "", text or ""))
    paths = {c: [t[1:] for t in sorted(ts)] for c, ts in turns.items()}
    members: dict[tuple, list[int]] = {}
    for conv, path in paths.items():
        for depth in range(len(path) + 1):
            members.setdefault(tuple(path[:depth]), []).append(conv)
    children: dict[tuple, list[tuple]] = {node: [] for node in members}
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        own = (len(members[node]) - 1) * len(node[-1][1]) if node else 0
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        saved[node] = own + sum(saved[c] for c in children[node])
    out = []
    for node, convs in members.items():
        ends = ",".join(str(c) for c in sorted(convs) if len(paths[c]) == len(node))
        parent = min(members[node[:-1]]) if node else -1
        out.append((min(convs), len(node), parent, len(convs), len(children[node]), leaves[node], saved[node], hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out)


def found_trie(frame, conversations=None) -> list[tuple]:
    return sorted(tuple(-1 if v is None else v for v in r) for r in prefix_trie(frame, conversations).collect())


def test_trie_equals_a_plain_one(spark):
    draw = random.Random(1)
    rows = []
    for conv in range(300):
        # Few different texts, so beginnings are shared; one long conversation, which others copy in part.
        length = 70 if conv % 90 == 7 else draw.randint(1, 9)
        rows += [(conv, t, "user" if t % 2 else "assistant", "é😀" * (draw.randint(0, 1) if conv % 90 != 7 else t % 3), "mine", 1) for t in range(length)]
    rows += [(3, None, None, None, None, None), (3, None, "", "", None, None), (None, 1, "user", "lost", None, None), rows[0], rows[0]]
    rows += [(25_000 + i, 0, "user", "same", None, None) for i in range(40)]
    extra = [900, 901, 3]
    ids = spark.createDataFrame([(i,) for i in [*extra, 900]], "conv_id long")
    assert found_trie(spark.createDataFrame(rows, SCHEMA), ids) == plain_trie(rows, extra)


def test_trie_without_turns(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert found_trie(none) == []
    assert found_trie(none, spark.createDataFrame([(8,), (5,)], "conv_id long")) == plain_trie([], [5, 8])
