"""Bounded-memory estimates: distinct raters per title and the most-rated titles.

* Distinct raters use a HyperLogLog sketch per title (``hll_sketch_agg``),
  which merges partial sketches across tasks, so memory per title is fixed
  however many readers a title has.
* The most-rated titles use a frequent-items sketch (``approx_top_k``), which
  keeps a fixed number of counters per task.  With 10,000 tracked titles an
  estimate is off by less than 0.1% of all rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratings_engine.operators.leaderboards import ranked

HLL_LG_K = 14
TRACKED_TITLES = 10_000


def approx_distinct_raters(rows: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Estimated distinct ``user_id`` per title (relative error about 0.8% at ``lg_k`` 14)."""
    return rows.groupBy("title").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("user_id", lg_k)).cast("double").alias("approx_raters")
    )


def approx_top_titles(rows: DataFrame, n: int = 10, tracked: int = TRACKED_TITLES) -> DataFrame:
    """The ``n`` titles with the largest estimated row counts, in one pass with bounded memory per task."""
    top = rows.agg(F.expr(f"approx_top_k(title, {n}, {tracked})").alias("top")).select(F.inline("top"))
    counts = top.select(F.col("item").alias("title"), F.col("count").alias("est_ratings"))
    order = [F.col("est_ratings").desc(), F.col("title").asc_nulls_last()]
    return ranked(counts, order, n, ["title", "est_ratings"])
