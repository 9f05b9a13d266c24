"""Stored runs: landed files are loaded once, whole, and can be loaded again without harm.

A store is a folder with two tables. ``runs`` holds every record of every readable file with its file, its
position there and all its values next to their header, whatever the columns. ``files`` records each file
that was loaded or set aside, and why.

A load reads only files that the record does not have yet, or has in another version (size or modification
time). It writes their runs first and the record last. Runs count only through the record, so a load that
broke off leaves nothing behind that is seen, and a file that landed anew replaces its earlier version.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from runcompare.functions.columns import is_failed
from runcompare.sources import result_files as rf

_VERSION = ["file_id", "modification_time", "length"]
_FILE = ("file_id long, path string, modification_time timestamp, length long, load string, loaded_at timestamp, "
         "status string, reason string, run_count long, failed_count long")
_RUNS = T.StructType([f for f in rf.PARSED_SCHEMA if f.name != "kind"]).add("load", "string").add("kind", "string")


def load(files: DataFrame, store: str) -> None:
    """Load the files of a result-files table that ``store`` does not hold yet; set unreadable ones aside."""
    spark = files.sparkSession
    spark.createDataFrame([], _FILE).write.mode("ignore").parquet(f"{store}/files")
    known = loaded_files(spark, store).select(*_VERSION)
    new = files.join(known, _VERSION, "left_anti")
    if new.select("file_id").isEmpty():
        return
    name = f"load-{uuid.uuid4().hex}"
    rf.parse(new).withColumn("load", F.lit(name)).write.mode("append").partitionBy("load", "kind").parquet(f"{store}/runs")
    written = spark.read.schema(_RUNS).parquet(f"{store}/runs").where(F.col("load") == name)
    failed = (rf.runs_from_records(written, columns=[("failed", "flag")])
              .groupBy("file_id").agg(F.count_if(is_failed(F.col("failed"))).alias("failed_count")))
    (written.where("kind = 'file'").select("file_id", "reason", "record_count")
     .join(files.select("path", *_VERSION), "file_id").join(failed, "file_id", "left")
     .select("file_id", "path", "modification_time", "length", F.lit(name).alias("load"),
             F.current_timestamp().alias("loaded_at"),
             F.when(F.col("reason").isNull(), "loaded").otherwise("quarantined").alias("status"), "reason",
             F.coalesce("record_count", F.lit(0)).alias("run_count"),
             F.coalesce("failed_count", F.lit(0)).alias("failed_count"))
     .write.mode("append").parquet(f"{store}/files"))


def loaded_files(spark: SparkSession, store: str) -> DataFrame:
    """What the store knows of each file, one row per file: its last load, status, reason and counts."""
    record = spark.read.schema(_FILE).parquet(f"{store}/files")
    columns = [c for c in record.columns if c != "file_id"]
    return record.groupBy("file_id").agg(F.max_by(F.struct(*columns), F.struct("loaded_at", "load")).alias("_last")).select(
        "file_id", "_last.*")


def stored_runs(spark: SparkSession, store: str) -> DataFrame:
    """All stored records, in the layout that :func:`result_files.runs_from_records` types by column name."""
    current = loaded_files(spark, store).where("status = 'loaded'").select("file_id", "load")
    runs = spark.read.schema(_RUNS).parquet(f"{store}/runs").where("kind = 'record'")
    return runs.join(current, ["file_id", "load"], "left_semi")
