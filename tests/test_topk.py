"""Blocked comparisons: neither the grid nor an index changes results."""

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from recengine.operators.common import bounded_broadcast
from recengine.operators.topk import grid, overlapping_users
from recengine.plans import inputs
from tests.oracle import data_dir


def _rows(df):
    return sorted((r["userId"], r["rank"], r["neighbor_userId"], r["n_common"], round(r["cosine"], 9))
                  for r in df.collect())


def test_grid_grows_with_rows_and_fills_slots(spark):
    slots = spark.sparkContext.defaultParallelism
    chunks, blocks = grid(spark, 10, 10)
    assert chunks * blocks >= slots
    chunks, blocks = grid(spark, 4_000_000, 2_000_000, 400_000, 200_000)
    assert (chunks, blocks) == (max(10, -(-slots // 10)), 10)


def target_pairs(clean: DataFrame, targets: DataFrame) -> DataFrame:
    """(userId, other_userId, n_common, dot, other_sq, target_sq) for every target
    and every other user sharing at least one movie, over the target's movies."""
    t_rows = (clean.join(targets.select("userId").distinct(), "userId", "left_semi")
              .select(F.col("userId").alias("tid"), "movieId", F.col("rating").alias("rt")))
    t_norm = t_rows.groupBy("tid").agg(F.sum(F.col("rt") * F.col("rt")).alias("target_sq"))
    others = clean.select(F.col("userId").alias("uid"), "movieId", F.col("rating").alias("ru"))
    pairs = (others.join(bounded_broadcast(t_rows), "movieId")
             .filter(F.col("uid") != F.col("tid"))
             .groupBy("tid", "uid")
             .agg(F.count(F.lit(1)).alias("n_common"),
                  F.sum(F.col("rt") * F.col("ru")).alias("dot"),
                  F.sum(F.col("ru") * F.col("ru")).alias("other_sq")))
    return (pairs.join(bounded_broadcast(t_norm), "tid")
            .select(F.col("tid").alias("userId"), F.col("uid").alias("other_userId"),
                    "n_common", "dot", "other_sq", "target_sq"))


@pytest.mark.parametrize("hot_rows", [None, 30])
def test_overlaps_equal_join(spark, hot_rows):
    folder = data_dir("sf0.01")
    clean = inputs.clean_ratings(spark, folder)
    targets = inputs.tables(spark, folder).profile_targets()
    got = overlapping_users(clean, targets, 5, rows_per_chunk=2_000, rows_per_block=2_000,
                                  hot_rows=hot_rows)
    den = F.sqrt("target_sq") * F.sqrt("other_sq")
    want = (target_pairs(clean, targets).filter(F.col("n_common") >= 5)
            .select("userId", "other_userId", "n_common",
                    F.when(den == 0, 0.0).otherwise(F.col("dot") / den).alias("cosine")))

    def rows(df):
        return sorted((r[0], r[1], r[2], round(r[3], 9)) for r in df.collect())

    assert rows(got) == rows(want)
    assert len(rows(want)) > 0
