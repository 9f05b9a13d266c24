"""Approximate summaries for tables too large to summarise exactly.

Quantiles use Spark's ``percentile_approx`` (a mergeable quantile sketch with
bounded rank error), distinct counts use HyperLogLog++ and sampling is an
independent Bernoulli draw per row. All are partial aggregates or narrow
transformations, so none of them gathers a group into one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

QUANTILE_ACCURACY = 10_000  # rank error about 1/10000 of the group size


def speedup_quantiles(pairs_in_segments: DataFrame, segs: DataFrame,
                      qs: Sequence[float] = (0.1, 0.5, 0.9),
                      names: Sequence[str] = ("p10", "p50", "p90")) -> DataFrame:
    """Per segment: the number of non-NULL speedups and approximate quantiles of them."""
    s = pairs_in_segments.where(F.col("speedup").isNotNull())
    q = s.groupBy("seg_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("speedup", list(qs), QUANTILE_ACCURACY).alias("_q"))
    out = segs.join(q, "seg_id", "left")
    return out.select("seg_id", F.coalesce("n", F.lit(0)).cast("long").alias("n"),
                      *[F.col("_q")[i].alias(nm) for i, nm in enumerate(names)])


def distinct_cases(runs_in_segments: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per (segment, algorithm): estimated number of distinct cases (HyperLogLog++)."""
    r = runs_in_segments.where(F.col("algo").isNotNull() & F.col("case_id").isNotNull())
    return r.groupBy("seg_id", "algo").agg(
        F.approx_count_distinct("case_id", rsd).cast("long").alias("cases"))


def equal_count_cuts(runs: DataFrame, qs: Sequence[float] = (0.2, 0.4, 0.6, 0.8)) -> DataFrame:
    """Sizes that split the runs into ranges of about equal run count."""
    q = runs.where(F.col("x").isNotNull()).agg(
        F.percentile_approx("x", list(qs), QUANTILE_ACCURACY).alias("_q"))
    return q.select(F.posexplode("_q").alias("_i", "cut")).select(
        F.element_at(F.array(*[F.lit(float(v)) for v in qs]), F.col("_i") + 1).alias("q"),
        F.col("cut").cast("long").alias("cut"))


def sample_rows(df: DataFrame, fraction: float = 0.01, seed: int = 20240601) -> DataFrame:
    """Each row kept independently with probability ``fraction``."""
    return df.sample(withReplacement=False, fraction=fraction, seed=seed)
