"""Models: language ID and toxicity by held-out accuracy, language-model scores by brute force."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest

from ratings_engine.llm import language_id, language_model, toxicity
from tests.llm.conftest import prose


def test_language_of_unseen_texts(spark, docs, no_docs):
    draw = random.Random(8)
    sounds = {"xx": ["tha", "ing", "ed", "wh"], "yy": ["eau", "oir", "é", "que"], "zz": ["sch", "ü", "ung", "keit"]}
    text = lambda lang: " ".join("".join(draw.choices(sounds[lang], k=3)) for _ in range(60))
    rows = [(i, text(lang), lang) for i, lang in enumerate(draw.choices(list(sounds), k=300))]
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    net = language_id.train(frame.where("doc_id < 200"))
    found = language_id.identify(frame.where("doc_id >= 200"), net).collect()
    assert sum(r.lang == r.lang_pred for r in found) >= 95
    odd = {r.doc_id: r for r in language_id.identify(docs, net).collect()}
    assert [odd[i].lang_pred for i in (6, 7, 8)] == ["und"] * 3 and odd[11].lang_pred != "und"
    assert language_id.train(no_docs) is None
    assert {r.lang_pred for r in language_id.identify(docs, None).collect()} == {"und"}


def test_toxicity_of_unseen_texts(spark, docs, no_docs):
    # The insult "grmpf" is invented: it has to be learned from the labels.
    draw = random.Random(9)
    rows, labels = [], []
    for i in range(400):
        words, toxic = prose(1000 + i, 60), i % 5 == 0
        for _ in range(4 * toxic):
            words.insert(draw.randrange(60), draw.choice(["grmpf", "idiot"]))
        rows.append((i, " ".join(words)))
        labels.append((i, int(toxic)))
    frame = spark.createDataFrame(rows + [(900, None), (901, "")], "doc_id long, text string")
    known = spark.createDataFrame(labels + [(1, None), (None, 1)], "doc_id long, toxic int")
    found = {r.doc_id: r for r in toxicity.score_toxicity(frame, known.where("doc_id < 300 or doc_id is null")).collect()}
    assert sum(found[i].predicted == (i % 5 == 0) for i in range(300, 400)) >= 97
    assert all(0 <= r.score <= 1 for r in found.values()) and len(found) == 402
    assert {r.score for r in toxicity.score_toxicity(docs, known.limit(0)).collect()} == {0.0}
    assert toxicity.score_toxicity(no_docs, known).count() == 0


def test_insults_with_new_endings_are_found(spark):
    # The stem "grmpfl" is invented; no ending occurs twice.
    rows = []
    for i in range(400):
        words = prose(3000 + i, 60)
        for k in range(4 * (i % 5 == 0)):
            words.insert(13 * k, f"grmpfl{chr(97 + i % 26)}{chr(97 + i // 26)}{chr(97 + k)}")
        rows.append((i, " ".join(words), int(i % 5 == 0)))
    frame = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    found = toxicity.score_toxicity(frame, frame.where("doc_id < 300")).where("doc_id >= 300").collect()
    assert sum(r.predicted == (r.doc_id % 5 == 0) for r in found) >= 97


def test_scores_match_counts_in_memory(docs, texts, no_docs):
    words = {i: (t or "").lower().split() for i, t in texts.items()}
    copies = {i: 2 if i == 1 else 1 for i in words}
    single, pairs = Counter(), Counter()
    for i, w in words.items():
        for _ in range(copies[i]):
            single.update(w)
            pairs.update(zip(w, w[1:]))
    total = sum(single.values())

    def score(w):
        logs = [math.log(single[w[0]] / total)] if w else []
        for a, b in zip(w, w[1:]):
            logs.append(math.log(pairs[a, b] / single[a] if pairs[a, b] > 1 else 0.4 * single[b] / total))
        return sum(logs)

    found = language_model.score_texts(docs).collect()
    assert len(found) == len(texts) + 1
    for row in found:
        assert row.log_score == pytest.approx(score(words[row.doc_id])) and row.n_words == len(words[row.doc_id])
        assert (row.mean_log_score is None) == (row.n_words == 0)
    assert language_model.score_texts(no_docs).count() == 0
