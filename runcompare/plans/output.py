"""Where report jobs write their tables.

A report delivers more than one table (for example the band outline and the
segment statistics). They are written as Parquet under the folder named by
the session setting ``spark.runcompare.report.dir``, or else under a ``reports``
folder inside the cluster's checkpoint folder. Each run gets a fresh
sub-folder, so runs never overwrite each other.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession

from runcompare.operators.ranking import ensure_checkpoint_dir

REPORT_DIR_KEY = "spark.runcompare.report.dir"


def _base_dir(spark: SparkSession) -> str:
    base = spark.conf.get(REPORT_DIR_KEY, None) or ensure_checkpoint_dir(spark).rstrip("/") + "/reports"
    return base.rstrip("/")


def report_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a report."""
    return f"{_base_dir(spark)}/{name}/{uuid.uuid4().hex}"


def store_dir(spark: SparkSession, name: str, source: str) -> str:
    """The folder that keeps what was loaded from ``source``, the same in every run."""
    return f"{_base_dir(spark)}/{name}/{hashlib.sha256(source.rstrip('/').encode()).hexdigest()[:16]}"


def write_tables(spark: SparkSession, name: str, tables: dict[str, DataFrame]) -> dict[str, str]:
    """Write each table under a fresh report folder; return the paths by table name."""
    root = report_dir(spark, name)
    paths = {}
    for table, df in tables.items():
        path = f"{root}/{table}"
        df.write.mode("errorifexists").parquet(path)
        paths[table] = path
    return paths
