"""The prefix trie of conversations, with totals of every subtree.

Conversations that begin with the same turns share a node for each shared prefix, so a
trie shows what could be stored, or computed by a model, only once.  A node's own
figures are plain counts over the turns.  Subtree totals need the tree: adding them up
level by level takes as many rounds as the longest conversation has turns, so
they are added up by *centroid decomposition* instead:

1. In every component of the forest, take the lowest node that holds more than half
   of the component's weight: its centroid.
2. The total below the centroid is one aggregate.  It belongs to the centroid and to all nodes
   on the path up to the top of the component, and is added to them at once.
3. Remove the centroid.  What is left are components of at most half the weight,
   for which the same is done, until none is left.

A node's weight is the number of turns in it, so the weight below each node follows from the
turns themselves, and the number of rounds is the logarithm of the number of turns.
Every node is named by two hashes of its turns.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratings_engine.llm.stored import stored

#: Ids joined to one piece of text before a node's ids are hashed.
IDS_A_PIECE = 10_000
TOTALS = ("n_leaves", "saved_tokens")


def prefixes(turns: DataFrame) -> DataFrame:
    """One row for each turn: the node that it leads to, and the node above.

    ``node`` combines the hashes of all turns up to this one with their positions;
    ``rest`` counts the conversation's turns from here on, this one included.
    """
    by_turn = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    hashes = {f"hash_{i}": F.xxhash64(F.lit(i), "depth", "role", "text") for i in range(2)}
    placed = turns.withColumn("depth", F.row_number().over(by_turn).cast("long")).withColumns(hashes)
    placed = placed.select("conv_id", "depth", *hashes, F.length("text").cast("long").alias("tokens"))
    upward = Window.partitionBy("conv_id").orderBy("depth")
    sums = {f"sum_{i}": F.bit_xor(f"hash_{i}").over(upward) for i in range(2)}
    last = F.max("depth").over(Window.partitionBy("conv_id"))
    return placed.withColumns({**sums, "rest": last - F.col("depth") + 1}).select(
        "conv_id",
        "depth",
        "tokens",
        "rest",
        F.struct(*(F.col(s) for s in sums)).alias("node"),
        F.struct(*(F.col(f"sum_{i}").bitwiseXOR(F.col(f"hash_{i}")).alias(f"sum_{i}") for i in range(2))).alias("parent"),
    )


def trie_nodes(paths: DataFrame) -> DataFrame:
    """Every node but the root, with its own figures and the weight of its subtree."""
    nodes = paths.groupBy("node", "parent", "depth").agg(
        F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"), F.first("tokens").alias("tokens"), F.sum("rest").alias("weight")
    )
    children = nodes.where("depth > 1").groupBy(F.col("parent").alias("node")).agg(F.count(F.lit(1)).alias("n_children"))
    return nodes.join(children, "node", "left").withColumn("n_children", F.coalesce("n_children", F.lit(0)))


def subtree_totals(nodes: DataFrame, paths: DataFrame, values: tuple[str, ...] = TOTALS) -> DataFrame:
    """``(node, *values)``: each value summed over the subtree of every node, by centroid decomposition.

    ``nodes`` are the nodes below the root with ``node``, ``depth``, ``conv_id`` (a
    conversation that passes through), ``weight`` (of the subtree) and the values.
    ``paths`` leads from any conversation and depth to a node.
    """
    steps = paths.select(F.col("conv_id"), F.col("depth").alias("step"), F.col("node").alias("reached"), F.col("parent").alias("from"))
    tops = steps.where("step = 1").select("conv_id", F.col("reached").alias("top"))
    left = nodes.select("node", "depth", "conv_id", "weight", *values).join(tops, "conv_id")
    added = []
    while True:
        left = stored(left, "trie_components")
        if left.isEmpty():
            break
        # The nodes with more than half of the weight form a chain, and the centroid ends it.
        whole = left.groupBy("top").agg(F.max("weight").alias("whole"), F.min("depth").alias("first"))
        lowest = F.min_by(F.struct("node", "depth", "conv_id", "weight"), "weight").alias("centroid")
        centroids = left.join(whole, "top").where("2 * weight > whole").groupBy("top").agg(lowest, F.first("first").alias("first"))
        centroids = stored(centroids.select("top", "first", "centroid.*"), "trie_centroids")

        # A node lies below the centroid when its conversation leaves the centroid at that depth.
        cuts = centroids.select("top", F.col("node").alias("cut"), (F.col("depth") + 1).alias("step"))
        below = F.col("from") == F.col("cut")
        parts = left.join(cuts, "top").join(steps, ["conv_id", "step"], "left").withColumn("piece", F.when((F.col("depth") >= F.col("step")) & below, F.col("reached")))
        parts = stored(parts.select(*left.columns, "cut", "piece"), "trie_parts")
        sums = parts.where("piece is not null or node = cut").groupBy("top").agg(*(F.sum(v).alias(v) for v in values))

        upward = centroids.join(sums, "top").select("first", "depth", "conv_id", "weight", *values).join(steps, "conv_id")
        upward = upward.where("step between first and depth").select(F.col("reached").alias("node"), F.col("weight").alias("removed"), *values)
        upward = stored(upward, "trie_sums")
        added.append(upward.select("node", *values))

        rest = parts.where("node != cut").join(upward.select("node", "removed"), "node", "left")
        weight = F.col("weight") - F.coalesce("removed", F.lit(0))
        left = rest.select("conv_id", "node", "depth", weight.alias("weight"), *values, F.coalesce("piece", "top").alias("top"))
    if not added:
        return nodes.select("node", *values)
    every = added[0]
    for more in added[1:]:
        every = every.unionByName(more)
    return every.groupBy("node").agg(*(F.sum(v).alias(v) for v in values))


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hash the pieces of each node in order; they arrive sorted, a node's one after the other."""
    current, digest = None, None
    for batch in batches:
        nodes, texts = [], []
        for node, ids in zip(batch.column("node").to_pylist(), batch.column("ids").to_pylist()):
            if node == current:
                digest.update(b",")
            else:
                if current is not None:
                    nodes.append(current)
                    texts.append(digest.hexdigest())
                current, digest = node, hashlib.sha256()
            digest.update(ids.encode())
        yield pa.RecordBatch.from_arrays([pa.array(nodes, batch.schema.field("node").type), pa.array(texts, pa.string())], names=["node", "ends_sha256"])
        kind = batch.schema.field("node").type
    if current is not None:
        yield pa.RecordBatch.from_arrays([pa.array([current], kind), pa.array([digest.hexdigest()])], names=["node", "ends_sha256"])


def id_digests(ends: DataFrame) -> DataFrame:
    """``(node, ends_sha256)``: the SHA-256 of each node's ``conv_id`` values, ascending and comma-joined.

    Ids are joined in pieces of bounded length first, so a node where very many
    conversations end needs little memory, and few rows reach the task that hashes it.
    """
    piece = F.floor(F.col("conv_id") / F.lit(IDS_A_PIECE)).alias("piece")
    ids = F.transform(F.array_sort(F.collect_list("conv_id")), lambda i: i.cast("string"))
    pieces = ends.groupBy("node", piece).agg(F.array_join(ids, ",").alias("ids"))
    ordered = pieces.repartition("node").sortWithinPartitions("node", "piece").select("node", "ids")
    return ordered.mapInArrow(_digests, ordered.select("node", F.col("ids").alias("ends_sha256")).schema)


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each distinct beginning of the conversations in ``turns``, the empty one included.

    A conversation's turns are ordered by ``turn`` (null first), then role and text; a null
    role or text counts as empty, and repeated rows are turns of their own.  Rows
    without a ``conv_id`` are left out.  ``conversations`` may name further ids in a column ``conv_id``,
    of conversations without any turn.  Without conversations there is no row.

    * ``conv_id``: the least conversation that begins so; ``parent_conv_id``: that of the
      beginning one turn shorter (null for the empty one).
    * ``depth``: turns; ``n_convs``: conversations that begin so; ``n_children``: distinct next turns.
    * ``n_leaves``: beginnings in the subtree that nothing continues.
    * ``saved_tokens``: characters of last turns in the subtree, times the conversations that repeat them.
    * ``ends_sha256``: digest of the ids of the conversations that end here.
    """
    spark = turns.sparkSession
    text = {c: F.coalesce(c, F.lit("")) for c in ("role", "text")}
    given = turns.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id"), "turn", "role", "text").withColumns(text)
    paths = stored(prefixes(given), "conversation_paths")
    nodes = stored(trie_nodes(paths), "trie_nodes")
    own = {"n_leaves": (F.col("n_children") == 0).cast("long"), "saved_tokens": (F.col("n_convs") - 1) * F.col("tokens")}
    totals = stored(subtree_totals(nodes.withColumns(own), paths), "trie_totals")

    ids = paths.where("depth = 1").select("conv_id")
    turnless = paths.select("conv_id").limit(0)
    if conversations is not None:
        turnless = conversations.select(F.col("conv_id").cast("long").alias("conv_id")).where("conv_id is not null").distinct().join(ids, "conv_id", "left_anti")
        turnless = stored(turnless, "turnless_conversations")
    root_key = F.struct(F.lit(0).cast("long").alias("sum_0"), F.lit(0).cast("long").alias("sum_1"))
    ends = paths.where("rest = 1").select("node", "conv_id").unionByName(turnless.select(root_key.alias("node"), "conv_id"))
    digests = id_digests(ends)

    everyone = ids.unionByName(turnless).agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs")).first()
    tops = nodes.where("depth = 1").select("node")
    below = tops.join(totals, "node").agg(F.count(F.lit(1)).alias("n"), *(F.coalesce(F.sum(t), F.lit(0)).alias(t) for t in TOTALS)).first()
    schema = "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long"
    root = [(everyone.conv_id, 0, None, everyone.n_convs, below.n, below.n_leaves or 1, below.saved_tokens)] if everyone.n_convs else []
    root = spark.createDataFrame(root, schema).withColumn("node", root_key)

    above = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("above"))
    deeper = nodes.where("depth > 1").join(above, "parent").drop("parent")
    first = nodes.where("depth = 1").drop("parent").withColumn("above", F.lit(everyone.conv_id).cast("long"))
    found = deeper.unionByName(first).join(totals, "node").withColumnRenamed("above", "parent_conv_id")
    columns = root.columns
    every = found.select(*columns).unionByName(root).join(digests, "node", "left")
    return every.select(*(c for c in columns if c != "node"), F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
