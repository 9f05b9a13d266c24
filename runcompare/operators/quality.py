"""Data-quality reports over a runs table.

Uploads repeat rows, report different sizes for one case, spell labels in
several ways and fail verification at different rates. These reports surface
that before anyone trusts a speedup. All are single-pass aggregates with
map-side partial aggregation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runcompare.functions.columns import normal_label, quoted


def duplicate_runs(table: DataFrame, key: str = "run_id") -> DataFrame:
    """Run ids found in more than one row; ``identical`` when all copies agree in every column.

    Grouping treats NULL as equal to NULL and NaN as equal to NaN, so distinct
    whole rows per id tell whether the copies agree.
    """
    cols = [c for c in table.columns]
    per_row = table.groupBy(*[quoted(c) for c in cols]).agg(F.count(F.lit(1)).alias("_n"))
    return (per_row.groupBy(quoted(key).alias(key))
            .agg(F.sum("_n").alias("copies"), F.count(F.lit(1)).alias("_variants"))
            .where(F.col("copies") > 1)
            .select(key, F.col("copies").cast("long"),
                    (F.col("_variants") == 1).alias("identical")))


def case_size_conflicts(runs: DataFrame) -> DataFrame:
    """Cases whose runs report more than one size."""
    r = runs.where(F.col("case_id").isNotNull() & F.col("x").isNotNull())
    per_size = r.groupBy("case_id", "x").agg(F.count(F.lit(1)).alias("_n"))
    return (per_size.groupBy("case_id").agg(
        F.count(F.lit(1)).alias("size_count"), F.min("x").alias("min_x"),
        F.max("x").alias("max_x"), F.sum("_n").alias("run_count"))
        .where(F.col("size_count") >= 2)
        .select("case_id", F.col("size_count").cast("long"), "min_x", "max_x",
                F.col("run_count").cast("long")))


def label_variants(table: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Labels that differ only in letter case or surrounding white space.

    Each labelled column is unpivoted into ``(column, label)`` rows; labels are
    counted first, so the per-normal-form step sees one row per distinct label.
    """
    stacked = None
    for c in columns:
        part = table.select(F.lit(c).alias("column"), quoted(c).cast("string").alias("label"))
        stacked = part if stacked is None else stacked.unionByName(part)
    counts = (stacked.where(F.col("label").isNotNull())
              .groupBy("column", "label").agg(F.count(F.lit(1)).alias("_n")))
    grouped = counts.groupBy("column", normal_label(F.col("label")).alias("normal")).agg(
        F.array_sort(F.collect_list("label")).alias("labels"),
        F.sum("_n").alias("run_count"))
    return (grouped.where(F.size("labels") >= 2)
            .select("column", "normal", "labels", F.col("run_count").cast("long")))


def failure_rates(runs_in_segments: DataFrame, raw_flag: str = "_flag") -> DataFrame:
    """Per (segment, algorithm): runs, failed runs, runs with an unknown flag, failed share."""
    flag = F.col(raw_flag).cast("double")
    return (runs_in_segments.where(F.col("algo").isNotNull())
            .groupBy("seg_id", "algo").agg(
                F.count(F.lit(1)).alias("run_count"),
                F.count_if(F.coalesce(F.nanvl(flag, F.lit(None).cast("double")) > 0,
                                      F.lit(False))).alias("failed_count"),
                F.count_if(F.col(raw_flag).isNull()).alias("unknown_count"))
            .select("seg_id", "algo", F.col("run_count").cast("long"),
                    F.col("failed_count").cast("long"), F.col("unknown_count").cast("long"),
                    (F.col("failed_count") / F.col("run_count")).alias("failed_ratio")))


def performance_stats(kept: DataFrame) -> DataFrame:
    """Per (segment, algorithm): runs, runs with a metric, and max, min and mean metric."""
    return kept.groupBy("seg_id", "algo").agg(
        F.count(F.lit(1)).cast("long").alias("run_count"),
        F.count("y").cast("long").alias("y_count"),
        F.max("y").alias("max_y"), F.min("y").alias("min_y"),
        F.nanvl(F.avg("y"), F.lit(None).cast("double")).alias("mean_y"))
