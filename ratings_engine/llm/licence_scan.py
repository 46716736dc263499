"""Licence notices in text, found by their rarest words and where those stand.

Each licence has a notice, kept as a list of word positions.  Of the words of each notice
that a document holds, the ones that the fewest documents hold are looked up first.
Words of one notice that stand in the document as far apart as in the notice
support the same shift; a shift with support is then checked on all words of the notice,
and its key phrase must be there in full.  Documents that lack a word of every key
phrase cannot pass, so they are left out from the start.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ratings_engine.llm.arrays import let, words
from ratings_engine.llm.stored import stored

SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]"
#: Phrases that name a licence by themselves.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
#: Label, opening words of the usual notice, and the phrase in it that must be there.  Whole notices begin with these words.
NOTICES = [
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files", "granted free of charge to any person"),
    ("mit", "Released under the MIT License", "mit license"),
    ("apache", "Licensed under the Apache License, Version 2.0; you may not use this file except in compliance with the License", "apache license version 2"),
    ("apache", "Licensed under the Apache License, Version 2.0", "apache license version 2"),
    ("gpl", "licensed under the GNU General Public License, version 3", "gnu general public license"),
    ("gpl", "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation", "gnu general public license"),
    ("lgpl", "under the terms of the GNU Lesser General Public License as published by the Free Software Foundation", "gnu lesser general public license"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met", "source and binary forms"),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted", "with or without fee"),
    ("mpl", "subject to the terms of the Mozilla Public License, v. 2.0", "mozilla public license"),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0", "cc by nc"),
    ("cc-by-sa", "Licensed under CC BY-SA 4.0", "cc by sa"),
    ("cc-by", "licensed under a Creative Commons Attribution 4.0 International License", "creative commons attribution"),
    ("unlicense", "This is free and unencumbered software released into the public domain", "unencumbered software"),
]
#: Share of a notice's words that must stand in place.
LEAST_SHARE = 0.6
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def notice_words(notices: list[tuple[str, str, str]]) -> list[tuple[int, str, str, int, bool, int]]:
    """Every notice word as (notice, label, word, position, whether it is in the key phrase, words in the notice)."""
    rows = []
    for number, (label, notice, key) in enumerate(notices):
        found, phrase = (re.findall("[a-z0-9]+", text.lower()) for text in (notice, key))
        start = next(i for i in range(len(found)) if found[i : i + len(phrase)] == phrase)
        rows += [(number, label, w, i, start <= i < start + len(phrase), len(found)) for i, w in enumerate(found)]
    return rows


def phrase_places(found: Column) -> Column:
    """Where each phrase starts in an array of words: structs of label and start."""

    def of(phrase: str, label: str) -> Column:
        parts = phrase.split()

        def here(i: Column) -> Column:
            same = F.get(found, i) == parts[0]
            for k, part in enumerate(parts[1:], 1):
                same = same & F.coalesce(F.get(found, i + k) == part, F.lit(False))
            return same

        starts = F.filter(F.sequence(F.lit(0), F.size(found) - 1), here)
        return F.transform(starts, lambda i: F.struct(F.lit(label).alias("label"), i.alias("at")))

    places = F.concat(*(of(*item) for item in PHRASES.items()))
    return F.when(F.array_contains(found, "license"), places).otherwise(F.array().cast("array<struct<label: string, at: int>>"))


def find_licences(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", notices: list[tuple[str, str, str]] = NOTICES) -> DataFrame:
    """``(id, n_words, phrases, notices)`` for every row of ``docs``.

    ``phrases`` has label and first word of each licence name, ``notices`` has label,
    first word and matched share of each licence notice.  Null and empty texts have
    neither.  Rows that repeat an id share their notices; rows with a null id have
    none.  Other columns are ignored.  ``notices`` are the templates to look for, in the
    form of :data:`NOTICES`, of any length.
    """
    spark = docs.sparkSession
    templates = notice_words(notices)
    index = spark.createDataFrame(templates, "notice int, label string, word string, place int, in_key boolean, length int")
    known = sorted({row[2] for row in templates})

    folded = F.translate(text_col, CAPITALS, SMALL)
    hits = lambda w: F.filter(F.transform(w, lambda x, i: F.struct(x.alias("word"), i.alias("at"))), lambda x: x["word"].isin(known))
    seen = let(words(folded, SEPARATORS), lambda w: F.struct(F.size(w).alias("n_words"), phrase_places(w).alias("phrases"), hits(w).alias("hits")))
    rows = stored(docs.select(F.col(id_col).alias("id"), seen.alias("seen")).select("id", "seen.*"), "licence_words")

    has = F.transform("hits", lambda x: x["word"])
    frequency = rows.select(F.explode(F.array_distinct(has)).alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("n_docs"))
    keys = F.array(*(F.array(*(F.lit(w) for w in sorted(set(key.split())))) for _, _, key in notices))
    possible = let(has, lambda own: F.exists(keys, lambda key: F.size(F.array_except(key, own)) == 0))
    held = rows.where(F.col("id").isNotNull() & possible).select("id", F.explode("hits").alias("hit")).select("id", "hit.*").distinct()

    # The index and the word frequencies have one row for each word of the notices above, so they are small.
    placed = held.join(F.broadcast(index), "word").withColumn("shift", F.col("at") - F.col("place"))
    rarity = F.dense_rank().over(Window.partitionBy("id", "notice").orderBy("n_docs", "word"))
    # Two words more than a notice may lack: at least two of them stand in place in every notice that can pass.
    looked_up = placed.join(F.broadcast(frequency), "word").withColumn("rarity", rarity).where(F.col("rarity") <= F.col("length") * (1 - LEAST_SHARE) + 2)
    spot = ["id", "notice", "shift"]
    supported = looked_up.groupBy(*spot).agg(F.count(F.lit(1)).alias("support")).where("support > 1")
    checked = placed.groupBy(*spot, "label", "length").agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("in_key").cast("int")).alias("n_key"))
    sizes = F.array(*(F.lit(len(key.split())) for _, _, key in notices))
    checked = checked.join(supported, spot, "left_semi").withColumn("share", F.col("n") / F.col("length"))
    checked = checked.where((F.col("share") >= LEAST_SHARE) & (F.col("n_key") == F.get(sizes, F.col("notice"))))
    notice = F.struct("label", F.greatest("shift", F.lit(0)).alias("at"), "share")
    quoted = checked.groupBy("id").agg(F.sort_array(F.collect_set(notice)).alias("notices"))
    found = rows.join(quoted, "id", "left")
    none = F.array().cast(quoted.schema["notices"].dataType)
    return found.select(F.col("id").alias(id_col), "n_words", "phrases", F.coalesce("notices", none).alias("notices"))


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which licences every document names or quotes, and where it names them."""
    found = find_licences(spark.read.parquet(f"{data_dir}/documents.parquet"))
    starts = F.transform("phrases", lambda p: p["at"].cast("long"))
    named, quoted = (F.transform(c, lambda x: x["label"]) for c in ("phrases", "notices"))
    joined = lambda labels: F.array_join(F.sort_array(F.array_distinct(labels)), ",")
    share = F.coalesce(F.array_max(F.transform("notices", lambda x: x["share"])), F.lit(0.0))
    return found.select(
        "doc_id",
        F.col("n_words").cast("long").alias("n_words"),
        F.size("phrases").cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        joined(named).alias("base_labels"),
        joined(F.concat(named, quoted)).alias("labels"),
        F.greatest(share, F.when(F.size("phrases") > 0, 0.5).otherwise(0.0)).alias("score"),
    )
