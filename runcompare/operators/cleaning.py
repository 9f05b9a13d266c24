"""One clean runs table: copies removed, label variants merged, one size per case.

What has to change is worked out from counts, as small lookup tables that hold only the labels and cases to
correct. The runs themselves are moved between machines once, to find copies. Both are written before they are
used, so that nothing is computed twice and Spark knows the size of a lookup table when it plans its join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from runcompare.functions.columns import clean_metric, normal_label
from runcompare.operators.ranking import staged


def merge_labels(runs: DataFrame, column: str) -> DataFrame:
    """Write labels that differ only in letter case or outer white space as most runs write them; ties to the smallest."""
    labels = runs.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("_label")).agg(F.count("*").alias("n"))
    usual = F.min_by("_label", F.struct(-F.col("n"), "_label")).over(Window.partitionBy(normal_label(F.col("_label"))))
    changed = staged(labels.select("_label", usual.alias("usual")).where(F.col("_label") != F.col("usual")))
    return (runs.join(changed, F.col(column) == F.col("_label"), "left")
            .withColumn(column, F.coalesce("usual", column)).drop("_label", "usual"))


def one_size_per_case(runs: DataFrame, case: str, size: str) -> DataFrame:
    """Give all runs of a case the size that most of them report, ties to the smallest.

    NULL and NaN do not count; a case without any other size keeps what it has.
    """
    known = F.when(~F.isnan(F.col(size).cast("double")), F.col(size))
    counts = (runs.where(F.col(case).isNotNull()).groupBy(F.col(case).alias("key"), known.alias("_size"))
              .agg(F.count("*").alias("n")))
    order = F.when(F.col("_size").isNotNull(), F.struct(-F.col("n"), "_size"))
    usual = counts.groupBy("key").agg(F.min_by("_size", order).alias("usual"), F.count("*").alias("sizes"))
    # Where all runs agree there is nothing to look up.
    mixed = staged(usual.where((F.col("sizes") > 1) & F.col("usual").isNotNull()).select("key", "usual"))
    return (runs.join(mixed, F.col(case) == F.col("key"), "left")
            .withColumn(size, F.coalesce("usual", size)).drop("key", "usual"))


def clean(runs: DataFrame, case: str, algo: str, sizes: tuple[str, ...], metric: str, run: str) -> DataFrame:
    """The runs table with each run once, merged labels, one size per case and no NaN metric.

    Cleaning the result again changes nothing.
    """
    columns = runs.columns
    out = staged(runs.dropDuplicates([run]))
    for label in (case, algo):
        out = merge_labels(out, label)
    for size in sizes:
        out = one_size_per_case(out, case, size)
    return out.withColumn(metric, clean_metric(F.col(metric))).select(*columns)
