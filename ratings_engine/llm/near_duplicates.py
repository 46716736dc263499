"""Near-duplicate documents, found by one-permutation MinHash and confirmed on whole texts.

A document is the set of its distinct five-word shingles, and two documents are
linked when their sets have a Jaccard similarity of at least 75 percent.

1. One hash of every shingle fills 128 bins with their least values; empty bins
   borrow from full ones by *optimal densification* (Shrivastava, 2017).
   Groups of four bins give 32 keys: documents at the threshold share at least one
   key with a probability above 0.99999.
2. Documents with equal sets are one node, however many copies there are.
3. Nodes sharing a key form a bucket.  A bucket is not expanded into pairs: it
   becomes a star around the member that shares keys with most other documents,
   which is the text that the others were edited from, if there is one.
4. Candidate links are confirmed on the full shingle sets, and connected
   components make the groups.
5. A bucket that still holds several groups may hide links between them, such as
   two similar letters on a form that all its letters share.  There, the
   signatures of members of different groups are compared.  Texts with a possible
   partner meet once more in one task, which compares their full sets and returns
   only as many links as join the groups.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratings_engine.llm.stored import stored
from ratings_engine.llm.words import FOLDED, mix, pieces, sequences, word_hashes
from ratings_engine.operators import clusters
from ratings_engine.sources import store

SHINGLE = 5
PERCENT = 75
BINS = 128
ROWS = 4
#: Most members of a bucket, and most of their shingles, that are compared with as many others in one task.
BLOCK, BLOCK_SHINGLES = 1024, 1 << 20
TASK = ["key", "band", "low", "high"]
EMPTY = np.uint64(0xFFFFFFFFFFFFFFFF)


def shingle_sets(texts: pa.Array, n: int = SHINGLE) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each text, sorted, one text after the other, and where each text's begin.

    A text with one to ``n - 1`` words has its whole word sequence as its only shingle.
    """
    hashes, offsets = word_hashes(texts, FOLDED)
    shingles, _, bounds = sequences(hashes, offsets, n)
    sets = []
    for i in range(len(texts)):
        own = shingles[bounds[i] : bounds[i + 1]]
        if not len(own) and offsets[i] < offsets[i + 1]:
            few = hashes[offsets[i] : offsets[i + 1]]
            own = sequences(few, np.array([0, len(few)]), len(few))[0]
        sets.append(np.unique(own))
    return np.concatenate([np.zeros(0, np.uint64), *sets]), np.concatenate([[0], np.cumsum([len(s) for s in sets], dtype=np.int64)])


def signatures(shingles: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """One-permutation MinHash of each non-empty set: the least value in each bin, empty bins densified."""
    sizes = np.diff(bounds)
    bins = np.full(len(sizes) * BINS, EMPTY)
    slot = np.repeat(np.arange(len(sizes)) * BINS, sizes) + (shingles >> np.uint64(57)).astype(np.int64)
    np.minimum.at(bins, slot, mix(shingles))
    bins = bins.reshape(-1, BINS)
    filled = bins != EMPTY
    row, col = np.nonzero(~filled)
    attempt = 0
    while len(row):
        attempt += 1
        probe = (mix(col.astype(np.uint64) + np.uint64(BINS * attempt)) % np.uint64(BINS)).astype(np.int64)
        hit = filled[row, probe]
        bins[row[hit], col[hit]] = bins[row[hit], probe[hit]]
        row, col = row[~hit], col[~hit]
    return bins


def band_keys(bins: np.ndarray) -> np.ndarray:
    """Bucket keys of each signature: one hash per group of ``ROWS`` bins."""
    groups = bins.reshape(len(bins), -1, ROWS)
    key = np.broadcast_to(np.arange(groups.shape[1], dtype=np.uint64), groups.shape[:2])
    for i in range(ROWS):
        key = mix(key + groups[:, :, i])
    return key.view(np.int64)


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in pieces(batch, "text"):
            shingles, bounds = shingle_sets(part.column("text"))
            sizes = np.diff(bounds)
            some = np.flatnonzero(sizes)
            keys = np.zeros((len(sizes), BINS // ROWS), np.int64)
            short = np.zeros((len(sizes), BINS), np.uint16)
            if len(some):
                bins = signatures(shingles, np.concatenate([bounds[some], bounds[-1:]]))
                keys[some], short[some] = band_keys(bins), bins & np.uint64(0xFFFF)
            total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(shingles, dtype=np.uint64)])
            mixed = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(shingles + np.uint64(1)), dtype=np.uint64)])
            ends = np.arange(0, keys.size + 1, BINS // ROWS, dtype=np.int32)
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("id"),
                    pa.array(sizes),
                    pa.array((total[bounds[1:]] - total[bounds[:-1]]).view(np.int64)),
                    pa.array((mixed[bounds[1:]] - mixed[bounds[:-1]]).view(np.int64)),
                    pa.ListArray.from_arrays(pa.array(ends), pa.array(keys.ravel())),
                    pa.array([row.tobytes() for row in short], pa.binary()),
                ],
                names=["id", "n_shingles", "set_a", "set_b", "keys", "bins"],
            )


def _confirmed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in pieces(batch, "text_u"):
            a, at_a = shingle_sets(part.column("text_u"))
            b, at_b = shingle_sets(part.column("text_v"))
            keep = []
            for i in range(part.num_rows):
                x, y = a[at_a[i] : at_a[i + 1]], b[at_b[i] : at_b[i + 1]]
                common = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * common >= PERCENT * (len(x) + len(y) - common))
            yield part.select(["u", "v"]).filter(pa.array(keep, pa.bool_()))


def confirm(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The candidate pairs ``(u, v)`` whose full shingle sets are similar enough."""
    rows = pairs.join(texts.select(F.col("id").alias("v"), F.col("text").alias("text_v")), "v")
    rows = rows.join(texts.select(F.col("id").alias("u"), F.col("text").alias("text_u")), "u")
    return rows.select("u", "v", "text_u", "text_v").mapInArrow(_confirmed, pairs.select("u", "v").schema)


def _star(members: DataFrame, rank: Column) -> DataFrame:
    """Link the members of a bucket to its member of highest ``rank``."""
    best = F.max(F.struct(rank.alias("rank"), F.col("id").alias("centre")))
    centres = members.groupBy("key").agg(best.alias("best")).select("key", "best.centre")
    edges = members.join(centres, "key").where("id != centre")
    return edges.select(F.least("id", "centre").alias("u"), F.greatest("id", "centre").alias("v")).distinct()


def _possible_partners(key: tuple, members: pa.Table) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For members of a bucket one by one, the later ones of other groups whose signatures allow for a similar set.

    Yields a row number, those of its partners, and the group of every row, which the
    caller may change when groups join.
    """
    band, low, high = (k.as_py() for k in key[1:])
    cluster, block, size = (members.column(c).to_numpy().copy() for c in ("cluster", "block", "n_shingles"))
    bins = np.frombuffer(b"".join(members.column("bins").to_pylist()), np.uint16).reshape(len(cluster), BINS)
    # Equal bins vary around the similarity; four standard deviations below it nothing is missed.
    share = PERCENT / 100
    least = share - 4 * np.sqrt(share * (1 - share) / np.minimum(size, BINS))
    # Every pair of different groups has a member outside the largest one, so those are enough to start from.
    _, own, counts = np.unique(cluster, return_inverse=True, return_counts=True)
    largest = own == counts.argmax()
    for i in np.flatnonzero(~largest):
        rest = (cluster != cluster[i]) & ((low == high) | (block != block[i]))
        rest[:i] &= largest[:i]
        rest = np.flatnonzero(rest)
        same = bins[rest] == bins[i]
        # A pair that shares several buckets is taken from the first.
        first = same.reshape(-1, BINS // ROWS, ROWS).all(axis=2).argmax(axis=1) == band
        yield i, rest[first & (same.mean(axis=1) >= np.minimum(least[rest], least[i]))], cluster


def _with_partners(key: tuple, members: pa.Table) -> pa.Table:
    """The members that have a possible partner."""
    some = np.zeros(len(members), bool)
    for i, near, _ in _possible_partners(key, members):
        some[near] = True
        some[i] |= len(near) > 0
    return members.filter(pa.array(some))


def _joining_links(key: tuple, members: pa.Table) -> pa.Table:
    """Links between similar sets of different groups, until no two groups of the members are left to join."""
    shingles, bounds = shingle_sets(members.column("text").combine_chunks())
    sizes, node = np.diff(bounds), members.column("id").to_numpy()
    links = []
    for i, near, cluster in _possible_partners(key, members):
        own = shingles[bounds[i] : bounds[i + 1]]
        for j in near:
            if cluster[j] != cluster[i] and 100 * min(sizes[i], sizes[j]) >= PERCENT * max(sizes[i], sizes[j]):
                other = shingles[bounds[j] : bounds[j + 1]]
                at = np.minimum(np.searchsorted(own, other), len(own) - 1)
                common = np.count_nonzero(own[at] == other)
                if 100 * common >= PERCENT * (len(own) + len(other) - common):
                    links.append(sorted((node[i], node[j])))
                    cluster[cluster == cluster[j]] = cluster[i]
    u, v = zip(*links) if links else ((), ())
    return pa.table({"u": pa.array(u, pa.int64()), "v": pa.array(v, pa.int64())})


def links_between_groups(members: DataFrame, sketches: DataFrame, texts: DataFrame) -> DataFrame:
    """Links ``(u, v)`` that join different groups with a bucket in common.

    ``members`` holds ``(key, band, id, cluster)``.  Large buckets are cut into blocks,
    and every two blocks meet in a task of their own.
    """
    groups = members.groupBy("key", "band").agg(F.min("cluster").alias("least"), F.max("cluster").alias("most"))
    mixed = members.join(groups.where("least < most").select("key", "band"), ["key", "band"]).join(sketches, "id")
    parts = F.greatest(F.count(F.lit(1)) / F.lit(BLOCK), F.sum("n_shingles") / F.lit(BLOCK_SHINGLES))
    blocks = mixed.groupBy("key", "band").agg(F.ceil(parts).cast("int").alias("blocks"))
    blocked = mixed.join(blocks, ["key", "band"]).withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
    met = blocked.withColumn("with", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    met = met.select("key", "band", F.least("block", "with").alias("low"), F.greatest("block", "with").alias("high"), "block", "id", "cluster", "n_shingles", "bins")
    possible = stored(met.groupBy(*TASK).applyInArrow(_with_partners, met.schema), "possible_partners")
    return possible.join(texts, "id").groupBy(*TASK).applyInArrow(_joining_links, "u long, v long")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, n_shingles, component_id, kept)`` for every row of ``docs``.

    ``component_id`` is the least id of the document's group, and ``kept`` marks
    the document with that id.  A null, empty or blank text has no shingles and is a
    group of its own.  Rows that repeat an id belong to one group and have the
    same ``kept``; a row with a null id is never linked and always kept.
    Ids must be integers; other columns are ignored.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    sketches = stored(texts.mapInArrow(_sketches, "id long, n_shingles long, set_a long, set_b long, keys array<long>, bins binary"), "sketches")
    sets = ["n_shingles", "set_a", "set_b"]
    known = sketches.where("id is not null and n_shingles > 0")
    nodes = known.groupBy(*sets).agg(F.min("id").alias("node"))
    copies = known.select("id", *sets).join(nodes, sets).where(F.col("id") != F.col("node")).select(F.col("node").alias("u"), F.col("id").alias("v"))

    first = known.join(nodes.withColumnRenamed("node", "id"), [*sets, "id"], "left_semi")
    rows = first.select("id", F.posexplode("keys").alias("band", "key")).distinct()
    shared = rows.groupBy("key").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    members = stored(rows.join(shared, "key"), "bucket_members")
    weight = members.groupBy("id").agg(F.sum("size").alias("weight"))
    near = stored(confirm(_star(members.join(weight, "id"), F.col("weight")), texts), "confirmed_links")
    links = near.unionByName(copies)
    groups = _groups(links)

    split = members.join(groups, "id", "left").select("key", "band", "id", F.coalesce("cluster", "id").alias("cluster"))
    signed = first.select("id", "n_shingles", "bins").dropDuplicates(["id"])
    more = stored(links_between_groups(split, signed, texts), "confirmed_links")
    groups = _groups(links.unionByName(more))

    found = sketches.select("id", "n_shingles").join(groups, "id", "left")
    found = found.select(F.col("id").alias(id_col), "n_shingles", F.coalesce("cluster", "id").alias("component_id"))
    return found.withColumn("kept", F.col(id_col).eqNullSafe(F.col("component_id")))


def _groups(links: DataFrame) -> DataFrame:
    """The least id of the group of every document that is linked to a smaller one."""
    folder = f"{store.work_root(links.sparkSession)}/llm/components"
    return clusters.least_members(links, folder).select(F.col("u").alias("id"), F.col("v").alias("cluster"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"))
