"""Mix documents of several sources to target weights, spread evenly over output shards.

Each source gets a share of all words by its weight, but at most three times what it
has.  Its documents are cut into blocks by a hash, the more of them the larger the source
is for its share, so that a block is a small part of the share.  Whole blocks are taken, in
random order, as long as they fit, and single documents of one more block fill the rest; a
source that has to grow is taken in full before any of it repeats.  A splitting tree deals the blocks out: each half of
the shards gets a multivariate-hypergeometric draw of the blocks of all sources, and is
split again.  Every shard then has the mix of the whole, as if all blocks had been
shuffled together, though only a small table of blocks was.  Documents are shuffled
within their shard.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ratings_engine.llm.stored import stored

#: All sources together have about so many blocks, whatever the size of the data, or a few for each source if that is more.
BLOCKS = 1 << 15
WEIGHTS = (1, 2, 3)
MOST_COPIES = 3
SHARDS = 16
#: Most rows of a table of sources or blocks that is sent to every task; they take some 10 MB.
MOST_SENT = 100_000


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def targets(sizes: list[int], weights: list[float]) -> list[float]:
    """Share the sum of ``sizes`` by weight; what a source cannot take goes to the others by weight."""
    found = [0.0] * len(sizes)
    left, open_ = float(sum(sizes)), set(range(len(sizes)))
    while open_:
        unit = left / sum(weights[i] for i in open_)
        full = {i for i in open_ if unit * weights[i] > MOST_COPIES * sizes[i]}
        for i in full or open_:
            found[i] = float(MOST_COPIES * sizes[i]) if full else unit * weights[i]
        left -= sum(found[i] for i in full)
        open_ = open_ - full if full else set()
    return found


def block_counts(sizes: list[int], wanted: list[float]) -> list[int]:
    """How many blocks each source is cut into: in proportion to its size over its target."""
    ratios = [size / target if target else 0.0 for size, target in zip(sizes, wanted)]
    per_target = max(BLOCKS / max(sum(ratios), 1.0), 2.0)
    return [max(round(per_target * ratio), 1) for ratio in ratios]


def draw_blocks(sizes: np.ndarray, target: float, draw: np.random.Generator) -> tuple[list[int], int | None, float]:
    """Blocks to take, in random order: all of them as often as they fit, then each that still fits.

    Then the smallest block that did not fit, if any, and the words still to be taken from it.
    """
    left, taken = target, []
    for _ in range(MOST_COPIES if target else 0):
        over = []
        for block in draw.permutation(len(sizes)).tolist():
            if sizes[block] <= left:
                taken.append(block)
                left -= sizes[block]
            else:
                over.append(block)
        if over:
            return taken, min(over, key=lambda block: sizes[block]), float(left)
    return taken, None, 0.0


def deal(counts: np.ndarray, shards: int, draw: np.random.Generator) -> np.ndarray:
    """How many blocks of each source go to each shard (a row for each shard)."""
    if shards == 1:
        return counts[None, :]
    half = shards // 2
    first = draw.multivariate_hypergeometric(counts, int(counts.sum()) * half // shards, method="marginals")
    return np.concatenate([deal(first, half, draw), deal(counts - first, shards - half, draw)])


def to_join(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """A table for joins: sent to every task if it is small, else shuffled like any other."""
    table = spark.createDataFrame(rows, schema)
    return F.broadcast(table) if len(rows) <= MOST_SENT else table


def plan_mix(docs: DataFrame, text_col: str = "text", source_col: str = "source", id_col: str = "doc_id", shards: int = SHARDS, seed: int = 0) -> DataFrame:
    """Every row of ``docs`` with ``size``, ``source_size``, ``target`` and the ``shards`` that get a copy of it.

    Sources are sorted by code point, null last, and weigh 1, 2 and 3 in turn.  Null and
    empty texts have size 0 and go along with their block, and a source without words has no
    share.  The result depends on the rows and
    the seed only.  The four new columns replace any of these names.  The driver holds a
    row for each source, and some 32,000 for blocks, or a few for each source if that is more.
    A document longer than its source's whole share is not taken.
    """
    spark, kind = docs.sparkSession, docs.schema[source_col].dataType.simpleString()
    place = F.xxhash64(F.col(id_col), F.col(text_col), F.lit(seed))
    rows = stored(docs.select(F.col(source_col).alias("source"), place.alias("_place"), word_count(F.col(text_col)).alias("size")), "mix_sizes")
    found = rows.groupBy("source").agg(F.sum("size").alias("size")).collect()
    found.sort(key=lambda r: (r.source is None, r.source or ""))
    sizes = [row["size"] for row in found]
    wanted = targets(sizes, [WEIGHTS[i % len(WEIGHTS)] for i in range(len(sizes))])
    counts = block_counts(sizes, wanted)
    firsts = np.cumsum([0, *counts]).tolist()
    sources = [(row.source, *rest) for row, *rest in zip(found, firsts, counts, sizes, wanted)]
    cut = to_join(spark, sources, f"_source {kind}, _first long, _count long, source_size long, target double")
    block = F.col("_first") + F.pmod("_place", "_count")

    blocks = rows.join(cut, F.col("source").eqNullSafe(F.col("_source"))).select(block.alias("block"), "_place", "size")
    table: list[list[tuple[int, int]]] = [[] for _ in sources]
    for number, size in sorted(map(tuple, blocks.groupBy("block").agg(F.sum("size")).collect())):
        table[int(np.searchsorted(firsts, number, "right")) - 1].append((number, size))

    draw = np.random.default_rng(seed)
    drawn = [draw_blocks(np.array([s for _, s in own]), t, draw) for own, t in zip(table, wanted)]
    dealt = deal(np.array([len(taken) for taken, _, _ in drawn], np.int64), shards, draw) if drawn else np.zeros((shards, 0), np.int64)
    copies: dict[int, list[int]] = {number: [] for own in table for number, _ in own}
    for i, (taken, _, _) in enumerate(drawn):
        # In order of size, and every shard's places spread evenly: each gets large and small blocks alike.
        order = np.argsort(np.concatenate([(np.arange(n) + draw.random()) / n for n in dealt[:, i] if n] or [[]]))
        for at, shard in zip(sorted(taken, key=lambda at: table[i][at][1]), np.repeat(np.arange(shards), dealt[:, i])[order].tolist()):
            copies[table[i][at][0]].append(shard)

    gaps = {table[i][last][0]: left for i, (_, last, left) in enumerate(drawn) if last is not None}
    opened = blocks.join(to_join(spark, list(gaps.items()), "block long, gap double"), "block").where("size <= gap")
    so_far = F.sum("size").over(Window.partitionBy("block").orderBy("_place"))
    ends = dict(map(tuple, opened.withColumn("so_far", so_far).where("so_far <= gap").groupBy("block").agg(F.max("_place")).collect()))
    plan = [(number, own, gaps.get(number), ends.get(number)) for number, own in copies.items()]
    planned = to_join(spark, plan, "_block long, _shards array<int>, _gap double, _end long")

    new = ["size", "source_size", "target", "shards"]
    kept = docs.drop(*new).withColumns({"size": word_count(docs[text_col]), "_place": place})
    kept = kept.join(cut, F.col(source_col).eqNullSafe(F.col("_source"))).withColumn("_block", block).join(planned, "_block")
    fills = (F.col("size") <= F.col("_gap")) & (F.col("_place") <= F.col("_end"))
    extra = F.array(F.pmod(F.xxhash64("_place"), F.lit(shards)).cast("int"))
    kept = kept.withColumn("shards", F.when(fills, F.concat("_shards", extra)).otherwise(F.col("_shards")))
    return kept.select(*docs.drop(*new).columns, *new)


def mix_sources(docs: DataFrame, text_col: str = "text", source_col: str = "source", id_col: str = "doc_id", shards: int = SHARDS, seed: int = 0) -> DataFrame:
    """The mixed documents: the columns of ``docs``, and ``shard``, which replaces a column of that name.

    Rows are sorted by shard, and at random within it.  A shard larger than a task
    can hold is spread over several.
    """
    row = F.struct(*docs.drop("shard").columns).alias("row")
    keyed = docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"), F.col(text_col).alias("text"), row)
    copies = plan_mix(keyed, "text", "source", "id", shards, seed).select("id", "row", F.posexplode("shards").alias("copy", "shard"))
    return copies.orderBy("shard", F.xxhash64("id", "copy", F.lit(seed + 1))).select("row.*", "shard")


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words the mix takes of every document, with its source's size and target."""
    planned = plan_mix(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return planned.select("doc_id", "size", "source_size", "target", (F.col("size") * F.size("shards")).alias("taken"))
