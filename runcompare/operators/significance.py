"""Is one algorithm really faster than another, or may the difference be chance?

A signed-rank test over the cases that both ran: cases are ranked by how far apart the two are, and the ranks
of the cases that one of them wins are added up. Ranks come from running counts inside fine ranges of the
quotient and over the ranges, so no comparison is sorted in one place, however many cases it has.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from runcompare.functions.columns import value_range
from runcompare.operators.dominance import RANGES
from runcompare.operators.median import middle_value


def signed_ranks(runs: DataFrame, algos: Sequence[str]) -> DataFrame:
    """Per segment and two algorithms: ``case_count, win_count, rank_sum, z`` over the cases where they differ.

    ``runs`` has ``seg_id, case_id, algo`` and a finite ``y`` above 0, each run once. An algorithm counts with
    its median on a case. ``z`` is far from 0 when the difference is no chance: above 0 where ``alg1``, the
    smaller label, is faster.
    """
    labels = sorted(set(algos))
    usual = middle_value(runs, ["seg_id", "case_id", "algo"], "y", value_range(F.col("y"), RANGES))
    cases = usual.groupBy("seg_id", "case_id").agg(
        *(F.max(F.when(F.col("algo") == a, F.col("y"))).alias(f"y{i}") for i, a in enumerate(labels)))
    pairs = cases.select("seg_id", F.inline(F.array(*(
        F.struct(F.lit(a).alias("alg1"), F.lit(b).alias("alg2"), F.col(f"y{i}").alias("y1"), F.col(f"y{j}").alias("y2"))
        for (i, a), (j, b) in combinations(enumerate(labels), 2))))).where("y1 != y2")
    keys = ["seg_id", "alg1", "alg2"]
    quotient = F.greatest("y1", "y2") / F.least("y1", "y2")
    equal = pairs.groupBy(*keys, quotient.alias("q")).agg(
        F.count("*").alias("n"), F.count_if(F.col("y1") > F.col("y2")).alias("wins"))
    # Most quotients are little above 1, where their distance from it tells them apart.
    spread = equal.withColumn("_range", value_range(F.col("q") - 1, RANGES))
    earlier = (Window.unboundedPreceding, -1)
    before = lambda within, by: F.coalesce(F.sum("n").over(within.orderBy(by).rowsBetween(*earlier)), F.lit(0))
    n, wins = F.col("n").cast("double"), F.col("wins")
    ranges = spread.withColumn("_rank", before(Window.partitionBy(*keys, "_range"), "q") + (n + 1) / 2).groupBy(
        *keys, "_range").agg(F.sum("n").alias("n"), F.sum("wins").alias("wins"), F.sum(wins * F.col("_rank")).alias("ranks"),
                             F.sum(n * n * n - n).alias("ties"))
    placed = ranges.withColumn("ranks", F.col("ranks") + wins * before(Window.partitionBy(*keys), "_range"))
    total = placed.groupBy(*keys).agg(F.sum("n").alias("case_count"), F.sum("wins").alias("win_count"),
                                      F.sum("ranks").alias("rank_sum"), F.sum("ties").alias("ties"))
    c = F.col("case_count").cast("double")
    z = (F.col("rank_sum") - c * (c + 1) / 4) / F.sqrt(c * (c + 1) * (2 * c + 1) / 24 - F.col("ties") / 48)
    return total.select(*keys, "case_count", "win_count", "rank_sum", z.alias("z"))
