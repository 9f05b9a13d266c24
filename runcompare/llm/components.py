"""Connected components of a large graph by alternating large-star and small-star steps.

Each step joins every node's neighbours to the smallest of them, so paths shorten quickly and no task
holds more than a stream of one node's edges. Every round is written to the session's checkpoint
folder, which ends the lineage and survives lost executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runcompare.operators.ranking import ensure_checkpoint_dir


def _to_smallest(edges: DataFrame, both_ways: bool) -> DataFrame:
    """Link the neighbours of each node (all larger ones, or all smaller ones) to the smallest one."""
    if both_ways:
        around = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = around.groupBy("a").agg(F.min("b").alias("m")).select(
            "a", F.least("a", "m").alias("m"))
        moved = around.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        least = edges.groupBy("a").agg(F.min("b").alias("m"))
        moved = edges.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        moved = moved.where("a > b").union(least.select("a", F.col("m").alias("b")))
    return moved.distinct()


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node of ``edges`` (two long columns).

    Self-links are ignored; a node without any other link is not returned.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    first, second = (F.col(c) for c in edges.columns[:2])
    edges = (edges.select(F.greatest(first, second).alias("a"), F.least(first, second).alias("b"))
             .where("a > b").distinct().checkpoint())
    before = _state(edges)
    while before[0]:
        edges = _to_smallest(_to_smallest(edges, True), False).checkpoint()
        after = _state(edges)
        if after == before:
            break
        before = after
    return (edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .union(edges.select("b", "b").distinct()))
