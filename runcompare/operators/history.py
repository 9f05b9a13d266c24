"""Runs over time: algorithms that have become slower, uploads unlike the runs before them, and late uploads.

All compare single runs with the usual value of many, so all rest on an exact median that needs no group
in one place.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runcompare.functions.columns import POS_INF, value_range
from runcompare.operators.dominance import RANGES
from runcompare.operators.median import middle_value

SERIES = ("case_id", "algo", "host")


def regressions(runs: DataFrame, least_ratio: float = 0.8) -> DataFrame:
    """Series whose latest run falls below ``least_ratio`` of the median of its earlier runs.

    ``runs`` has ``case_id, algo, host, y, failed_run, recorded_at, run_id`` and the source order ``ord``, each
    run once. A series is the valid runs of one case, algorithm and host in the order of recording.
    """
    valid = runs.where(F.col("case_id").isNotNull() & F.col("algo").isNotNull() & F.col("host").isNotNull()
                       & ~F.col("failed_run") & (F.col("y") > 0) & (F.col("y") < POS_INF))
    last = valid.groupBy(*SERIES).agg(
        F.max_by(F.struct("run_id", "recorded_at", F.col("y").alias("latest_y")), F.struct("recorded_at", "ord", "run_id")).alias("l"),
        (F.count("*") - 1).alias("earlier_count")).select(*SERIES, "l.*", "earlier_count").where("earlier_count > 0")
    # The latest run is taken away from the values again.
    values = valid.select(*SERIES, "y", F.lit(1).alias("w")).unionByName(
        last.select(*SERIES, F.col("latest_y").alias("y"), F.lit(-1).alias("w")))
    usual = middle_value(values, SERIES, "y", value_range(F.col("y"), RANGES), F.col("w")).withColumnRenamed("y", "usual_y")
    return (last.join(usual, list(SERIES)).withColumn("ratio", F.col("latest_y") / F.col("usual_y"))
            .where(F.col("ratio") < least_ratio)
            .select(*SERIES, "run_id", "recorded_at", "latest_y", "earlier_count", "usual_y", "ratio"))


def unlike_history(landed: DataFrame, stored: DataFrame, files: DataFrame, least_ratio: float = 0.8) -> DataFrame:
    """Per file: how its runs compare with the stored runs of the same cases and algorithms.

    ``landed`` has ``file_id, case_id, algo, y`` and ``stored`` the last three, both with a finite ``y`` above 0.
    Returns a row for each of ``files``: ``run_count``, ``known_count`` (runs whose case and algorithm have
    stored runs), ``slow_count`` (those below ``least_ratio`` of the stored median) and ``median_ratio``.
    """
    series = ["case_id", "algo"]
    runs = landed.groupBy("file_id", *series, "y").agg(F.count("*").alias("n"))
    asked = stored.join(landed.select(*series).distinct(), series, "left_semi")
    usual = middle_value(asked, series, "y", value_range(F.col("y"), RANGES)).withColumnRenamed("y", "usual_y")
    compared = runs.join(usual, series, "left").select("file_id", "n", (F.col("y") / F.col("usual_y")).alias("ratio"))
    ratio, n = F.col("ratio"), F.col("n")
    counts = compared.groupBy("file_id").agg(
        F.sum("n").alias("run_count"), F.sum(F.when(ratio.isNotNull(), n)).alias("known_count"),
        F.sum(F.when(ratio < least_ratio, n)).alias("slow_count"))
    middle = middle_value(compared, ["file_id"], "ratio", value_range(ratio, RANGES), n).withColumnRenamed("ratio", "median_ratio")
    return files.select("file_id").join(counts, "file_id", "left").join(middle, "file_id", "left").select(
        "file_id", *(F.coalesce(c, F.lit(0)).alias(c) for c in ("run_count", "known_count", "slow_count")), "median_ratio")


def late_runs(runs: DataFrame, tolerance: timedelta = timedelta(hours=24)) -> DataFrame:
    """Per batch and host: runs recorded more than ``tolerance`` before the median time of their batch.

    ``runs`` has ``batch_id, host, recorded_at``, each run once; a NULL host is a host of its own.
    """
    minute = F.floor(F.unix_micros("recorded_at") / 60_000_000)
    usual = middle_value(runs, ["batch_id"], "recorded_at", minute).withColumnRenamed("recorded_at", "usual_at")
    late = F.when(F.col("recorded_at") < F.col("usual_at") - F.lit(tolerance), F.col("recorded_at"))
    return (runs.join(usual, "batch_id").groupBy("batch_id", "host", "usual_at")
            .agg(F.count("*").alias("run_count"), F.count(late).alias("late_count"), F.min(late).alias("first_late"),
                 F.max(late).alias("last_late")).where("late_count > 0"))
