"""The corpus pipeline from end to end on a few invented documents."""

from __future__ import annotations

from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.conftest import prose


def test_every_stage_takes_effect_and_clean_documents_stay(spark, docs, texts, tmp_path):
    # The password is made up for the test.
    secret = spark.createDataFrame([(20, "the password=abc12345 " + texts[4][:200], "en", "s1", 0, "")], docs.schema)
    docs.where("doc_id is not null").union(secret).write.parquet(f"{tmp_path}/documents.parquet")
    item = " ".join(texts[12].split()[500:540])
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    current = spark.read.parquet(f"{tmp_path}/documents.parquet")
    kept = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        current = stage(spark, current, str(tmp_path))
        assert current.columns == docs.columns
        kept.append({r.doc_id for r in current.collect()})
    assert kept[0] == {1, 2, 3, 4, 5, 9, 10, 11, 12, 20}
    assert kept[1] == kept[0] - {2, 3, 10}
    assert kept[2] == kept[3] == kept[1] - {12}
    text = next(r.text for r in current.collect() if r.doc_id == 20)
    assert text.startswith("the [removed] w")
    assert {r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).collect()} <= kept[3]


def test_rows_without_an_id_and_repeated_rows_are_removed(spark, tmp_path):
    item, other = " ".join(prose(41, 40)), " ".join(prose(42, 90))
    rows = [(None, item), (5, other), (5, other), (None, other), (3, other + " end"), (7, "alone"), (7, "alone")]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    single = corpus_pipeline.without_near_duplicates(spark, frame, str(tmp_path))
    assert sorted((r.doc_id or 0, r.text) for r in single.collect()) == [(0, item), (3, other + " end"), (7, "alone")]
    clean = corpus_pipeline.without_benchmark(spark, frame, str(tmp_path))
    assert clean.count() == 6 and clean.where(F.col("text") == item).count() == 0


def test_other_columns_keep_their_names_and_values(spark, tmp_path):
    schema = "doc_id long, text string, lang string, source string, score string, lang_pred string, shard string, row int, text_key int, spans int"
    rows = [(i, f"word{i} " * 30, None if i else "en", "a", f"s{i}", f"l{i}", f"h{i}", i, i, i) for i in range(6)]
    docs = spark.createDataFrame(rows, schema)
    spark.createDataFrame([(1, "x y z")], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        found = stage(spark, docs, str(tmp_path))
        assert found.schema == docs.schema, name
        assert sorted(tuple(r)[4:] for r in found.collect()) == [r[4:] for r in rows]
        assert stage(spark, docs.limit(0), str(tmp_path)).collect() == []
    mixed = corpus_pipeline.mixed(spark, docs, str(tmp_path))
    assert sorted(mixed.columns) == sorted(docs.columns) and {r.score for r in mixed.collect()} <= {r[4] for r in rows}
    assert corpus_pipeline.mixed(spark, docs.limit(0), str(tmp_path)).collect() == []
