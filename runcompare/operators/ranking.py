"""Contiguous global positions without pulling rows into one partition.

A ``row_number`` over an unpartitioned window moves every row into a single
task. Here the rows are range-partitioned by the order keys, tagged with
``monotonically_increasing_id`` (partition index in the upper bits, position
inside the partition in the lower bits), and written to the cluster's
checkpoint folder so that a re-run after a lost executor sees the same
partitioning. The per-partition counts are a table with one row per
partition; their running sum gives each partition's offset.
"""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

_LOW_BITS = 33


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    The folder set on the SparkContext or in ``spark.checkpoint.dir`` is used. Without one, a local
    session gets a temporary folder; on a cluster that would lie on one machine, so it is an error.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        if not re.fullmatch(r"local(\[[^\]]*\])?", sc.master):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        folder = tempfile.mkdtemp(prefix="checkpoints-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir() or folder


def staged(df: DataFrame) -> DataFrame:
    """The same rows, written to a new folder among the session's checkpoints and read from there.

    Unlike after ``checkpoint()``, Spark then knows their size when it plans a join with them.
    """
    spark = df.sparkSession
    path = f"{ensure_checkpoint_dir(spark).rstrip('/')}/staged/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.parquet(path)


def with_positions(df: DataFrame, order: Sequence[Column | str], pos: str = "_pos",
                   total: str = "_n") -> DataFrame:
    """Add a 0-based contiguous position in ``order`` and the total row count."""
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    staged = (df.orderBy(*order)
              .withColumn("_mid", F.monotonically_increasing_id())
              .checkpoint(eager=True))
    part = F.shiftright(F.col("_mid"), _LOW_BITS)
    counts = staged.groupBy(part.alias("_p")).agg(F.count("*").alias("_c"))
    # One row per partition of the staged table, so this window is tiny.
    running = Window.orderBy("_p").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        "_p",
        F.coalesce(F.sum("_c").over(running), F.lit(0)).alias("_off"),
        F.sum("_c").over(Window.partitionBy()).alias(total))
    low = F.col("_mid").bitwiseAND(F.lit((1 << _LOW_BITS) - 1))
    return (staged.join(F.broadcast(offsets), part == F.col("_p"))
            .withColumn(pos, F.col("_off") + low)
            .drop("_mid", "_p", "_off"))
