"""From raw documents to a training mix, in five stages.

Each stage takes (spark, docs, data_dir) and returns the documents that go on.  Its
result is written as Parquet and read back for the next one, so a lost executor
costs no more than the stage at work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratings_engine.llm import decontamination, language_id, near_duplicates, secret_scan, source_mix
from ratings_engine.llm.stored import free_name, stored


def with_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents in no language, such as those without a letter, and fill in missing languages."""
    # The columns get neutral names meanwhile, so that none is taken for a result.
    names = {column: f"column_{i}" for i, column in enumerate(docs.columns)}
    found = language_id.identify(docs.toDF(*names.values()), language_id.train(docs), names["text"])
    found = found.where(F.col("lang_pred") != language_id.UNDETERMINED)
    found = found.withColumn(names["lang"], F.coalesce(names["lang"], "lang_pred"))
    return found.select(*(F.col(name).alias(column) for column, name in names.items()))


def with_row_key(docs: DataFrame) -> tuple[DataFrame, str]:
    """Add a column that is never null and tells all rows apart but those with the same id and text; also returns its name."""
    name = free_name(docs, "row")
    return docs.withColumn(name, F.xxhash64("doc_id", "text")), name


def without_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one row of each group of near duplicates: the one with the least id, if any has one."""
    keyed, row = with_row_key(docs)
    groups = stored(near_duplicates.near_duplicates(keyed, row).select(row, "component_id"), "row_groups")
    repeated = groups.groupBy(row).count().where("count > 1").select(row)
    linked = groups.where(F.col(row) != F.col("component_id")).select("component_id").distinct()
    members = groups.distinct().join(linked, "component_id", "left_semi")
    named = members.join(keyed.select(row, "doc_id").distinct(), row)
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", row))[row].alias("first")
    copies = members.join(named.groupBy("component_id").agg(first), "component_id").where(F.col(row) != F.col("first")).select(row)
    left = keyed.join(copies, row, "left_anti")
    once = left.join(repeated, row, "left_anti")
    return once.unionByName(left.join(repeated, row, "left_semi").dropDuplicates([row])).select(*docs.columns)


def without_benchmark(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    keyed, row = with_row_key(docs)
    leaks = decontamination.contaminated(keyed, spark.read.parquet(f"{data_dir}/benchmark.parquet"), row).select(row).distinct()
    return keyed.join(leaks, row, "left_anti").select(*docs.columns)


def without_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut secrets out of the texts; every document stays, with its new length if it has a column for that."""
    clean = secret_scan.redact(docs)
    return clean.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else clean


def mixed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Mix the sources to their weights, spread over output shards that a column ``shard`` numbers."""
    return source_mix.mix_sources(docs)


STAGES = [
    ("language ID", with_language),
    ("near duplicates", without_near_duplicates),
    ("benchmark decontamination", without_benchmark),
    ("secret scan", without_secrets),
    ("source mix", mixed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of ``data_dir``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "_"))
    return docs
