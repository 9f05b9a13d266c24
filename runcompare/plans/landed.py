"""Jobs over newly landed result files.

The files are parsed once per job (each file one unit of work), the parse is
staged in the checkpoint folder so that its runs and its quarantine list come
from the same pass, and the runs then go through the same head-to-head and
best-of-N operators as the runs table. Source order is ``(file_id,
record_no)``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runcompare.operators import best, history, speedup
from runcompare.operators.ranking import ensure_checkpoint_dir
from runcompare.operators.roles import Roles, bind, drop_failed, measured, select_algorithms
from runcompare.operators.segments import boundaries_from_extent, segments, segments_from_bounds
from runcompare.plans import jobs, reports
from runcompare.plans.output import store_dir, write_tables
from runcompare.sources import result_files as rf
from runcompare.sources import run_store

LANDED_ROLES = Roles(case="csr_mtx", algo="strategy", x="nnz", y="GFLOPS(total_time)",
                     failed="failed", order=("file_id", "record_no"))
LANDED_HOVER = ("nnz/row", "mid calc cost", "mid total cost")
THREAD_ROLES = Roles(case="csr_mtx", algo="strategy", x="threads", y="GFLOPS(total_time)",
                     failed="failed", order=("file_id", "record_no"))
THREAD_CUTS = (4, 16)
# Headers of the landed files next to the columns of the runs table that hold the same.
STORED_NAMES = {"nnz/row": "nnz_per_row", "GFLOPS(total_time)": "gflops_total_time", "mid calc cost": "mid_calc_cost",
                "mid total cost": "mid_total_cost"}
# Stored runs have no file, and a missing value sorts first, so they come before the landed ones.
COMBINED_ROLES = Roles(case="csr_mtx", algo="strategy", x="nnz", y="gflops_total_time", failed="failed",
                       order=("file_id", "record_no", "batch_id", "row_no"))


def files_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return jobs.table(spark, tables_dir, "result_files")


def staged_parse(files: DataFrame) -> DataFrame:
    """Parse every file once and stage the result in the checkpoint folder."""
    ensure_checkpoint_dir(files.sparkSession)
    return rf.parse(files).checkpoint(eager=True)


def file_catalogue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed files with name, format, size and modification time."""
    return rf.catalogue(files_table(spark, tables_dir))


def column_catalogue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per header column of every readable file."""
    return rf.header_columns(rf.parse(files_table(spark, tables_dir), records=False))


def landed_column_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inferred type of every column of every readable file, to offer columns for analysis."""
    return rf.column_types(staged_parse(files_table(spark, tables_dir)))


def unreadable_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine list: files that cannot be read, with the reason."""
    files = files_table(spark, tables_dir)
    return rf.quarantine(rf.parse(files, records=False), files)


def load_landed_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load all landed files into the stored runs of this folder; report what each file holds.

    Files loaded before are not read again, so running the job twice changes nothing.
    """
    files = files_table(spark, tables_dir)
    store = store_dir(spark, "stored_runs", tables_dir)
    run_store.load(files, store)
    return files.select("file_id").join(run_store.loaded_files(spark, store), "file_id").select(
        "file_id", "status", "run_count", "failed_count")


def csv_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed runs of every readable CSV file, further columns in a map."""
    return rf.runs_from_records(rf.parse(files_table(spark, tables_dir)), ("csv",), others="other_fields")


def xlsx_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed runs of every readable workbook, further columns in a map."""
    return rf.runs_from_records(rf.parse(files_table(spark, tables_dir)), ("xlsx",), others="other_fields")


def mixed_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed runs of every readable file, the reader chosen by extension, further columns in a map."""
    return rf.runs_from_records(rf.parse(files_table(spark, tables_dir)), others="other_fields")


def landed_head_to_head_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Head to head of A against B over the runs of all landed files together.

    Writes the statistics, the band outline (ties by A's then B's source order)
    and the quarantine list; returns the statistics.
    """
    files = files_table(spark, tables_dir)
    parsed = staged_parse(files)
    runs = rf.runs_from_records(parsed)
    rep = reports.head_to_head(runs, LANDED_ROLES, jobs.ALG_A, jobs.ALG_B, jobs.CUTS)
    paths = write_tables(spark, "landed_head_to_head", {
        "statistics": rep.stats, "outline": rep.outline(),
        "quarantine": rf.quarantine(parsed, files)})
    return spark.read.parquet(paths["statistics"])


def landed_best_of_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Best of N for the selection over the runs of all landed files together.

    Writes the win share, the performance series, the coverage counts and the
    quarantine list; returns the win share.
    """
    files = files_table(spark, tables_dir)
    parsed = staged_parse(files)
    runs = rf.runs_from_records(parsed)
    rep = reports.best_of(runs, LANDED_ROLES, jobs.SELECTION, jobs.CUTS, keep=LANDED_HOVER)
    paths = write_tables(spark, "landed_best_of", {
        "win_share": rep.win_share, "series": rep.series, "coverage": rep.coverage,
        "quarantine": rf.quarantine(parsed, files)})
    return spark.read.parquet(paths["win_share"]).orderBy("seg_id", "algo")


def best_of_chosen_columns(files: DataFrame, roles: Roles, algos: Sequence[str], cuts: Sequence[int],
                           name: str) -> dict[str, str]:
    """Best of N over the runs of all landed files by columns named by the user.

    Columns are looked up in each file's own header. A readable file without the case, algorithm, size or
    metric column is left out and listed with the column's name; without the flag, none of its runs failed.
    Writes the win share, series, coverage, left-out columns and quarantine list; returns their paths.
    """
    spark = files.sparkSession
    parsed = staged_parse(files)
    lacking = rf.lacking_columns(parsed, [roles.case, roles.algo, roles.x, roles.y])
    columns = [(roles.case, "string"), (roles.algo, "string"), (roles.x, "long"), (roles.y, "double")]
    if roles.failed is not None:
        columns.append((roles.failed, "flag"))
    runs = rf.runs_from_records(parsed.join(lacking, "file_id", "left_anti"), columns=columns)
    rep = reports.best_of(runs, roles, algos, cuts)
    return write_tables(spark, name, {
        "win_share": rep.win_share, "series": rep.series, "coverage": rep.coverage,
        "lacking_columns": lacking, "quarantine": rf.quarantine(parsed, files)})


def threads_best_of_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which selected algorithm wins at which thread count, over the landed files that report threads."""
    paths = best_of_chosen_columns(files_table(spark, tables_dir), THREAD_ROLES, jobs.SELECTION, THREAD_CUTS,
                                   "threads_best_of")
    return spark.read.parquet(paths["win_share"]).orderBy("seg_id", "algo")


def upload_history_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the runs of each readable file compare with the stored runs of the same cases and algorithms.

    A file with a low median ratio or many slow runs is implausible and wants a look before it is loaded.
    """
    parsed = staged_parse(files_table(spark, tables_dir))
    landed = measured(bind(rf.runs_from_records(parsed), LANDED_ROLES, keep=("file_id",)))
    stored = measured(bind(jobs.runs_table(spark, tables_dir), jobs.RUN_ROLES)).dropDuplicates(["run"])
    return history.unlike_history(landed.select("file_id", "case_id", "algo", "y"), stored.select("case_id", "algo", "y"),
                                  rf.readable(parsed))


def refresh_standings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Add the runs of all landed files to the stored ones and show how the selection's standings change.

    Writes the combined runs table and the quarantine list. The combined table has the columns of the stored
    runs, with ``failed`` as a number that may be a fraction, and ``file_id`` and ``record_no`` of landed runs;
    ``COMBINED_ROLES`` reads it.
    """
    files = files_table(spark, tables_dir)
    parsed = staged_parse(files)
    landed = rf.runs_from_records(parsed).withColumnsRenamed(STORED_NAMES)
    stored = jobs.runs_table(spark, tables_dir).withColumn("failed", F.col("failed").cast("double"))
    paths = write_tables(spark, "refreshed_runs", {
        "runs": stored.unionByName(landed, allowMissingColumns=True), "quarantine": rf.quarantine(parsed, files)})
    runs = bind(spark.read.parquet(paths["runs"]), COMBINED_ROLES, keep=("file_id",))
    segs = segments(runs, jobs.CUTS)
    return best.standing_changes(best.kept_runs(runs, segs, jobs.SELECTION), segs, F.col("file_id").isNotNull())


def _segments_per_file(runs: DataFrame, files: DataFrame) -> DataFrame:
    """Segments of each file from its own size extent, or the cuts alone when it has no size."""
    ext = runs.groupBy("file_id").agg(F.min("x").alias("lo"), F.max("x").alias("hi"))
    return segments_from_bounds(files.join(ext, "file_id", "left"),
                                boundaries_from_extent(F.col("lo"), F.col("hi"), jobs.CUTS), carry=["file_id"])


def _in_own_segment(runs: DataFrame, segs: DataFrame) -> DataFrame:
    """Tag runs with the segment of their file that holds their size."""
    own = segs.select(F.col("file_id").alias("_f"), "seg_id", F.col("xstart").alias("_xs"), F.col("xend").alias("_xe"))
    return runs.join(own, (F.col("file_id") == F.col("_f")) & (F.col("x") >= F.col("_xs"))
                     & (F.col("x") < F.col("_xe"))).drop("_f", "_xs", "_xe")


def win_share_per_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Best-of-N win share for each readable file analysed on its own."""
    parsed = staged_parse(files_table(spark, tables_dir))
    runs = bind(rf.runs_from_records(parsed), LANDED_ROLES, keep=("file_id",))
    segs = _segments_per_file(runs, rf.readable(parsed).select("file_id"))
    kept = _in_own_segment(drop_failed(select_algorithms(runs, jobs.SELECTION)).where(
        F.col("case_id").isNotNull()), segs)
    return best.win_share(best.winners_of(kept, within=["file_id"]), segs, within=["file_id"])


def speedup_stats_per_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-segment statistics of A against B for each readable file analysed on its own.

    Each file gets its own segments from its own size extent, or the cuts
    alone when it has no size; pairs form only within a file. Segments join to
    runs on the file id with the range condition, so no file's segments are
    broadcast to every task.
    """
    parsed = staged_parse(files_table(spark, tables_dir))
    runs = bind(rf.runs_from_records(parsed), LANDED_ROLES, keep=("file_id",))
    segs = _segments_per_file(runs, rf.readable(parsed).select("file_id"))
    a = _in_own_segment(speedup.side(runs, jobs.ALG_A), segs).select("file_id", "case_id", "seg_id", "y")
    b = speedup.side(runs, jobs.ALG_B).select("file_id", "case_id", "y")
    st = speedup.speedup_stats(a, b, ["case_id", "file_id"], ["file_id", "seg_id"])
    out = segs.join(st, ["file_id", "seg_id"], "left").select(
        "file_id", "seg_id", F.lit(jobs.ALG_A).alias("alg1"), F.lit(jobs.ALG_B).alias("alg2"),
        "xstart", "xend", "max_speedup", "min_speedup", "mean_speedup", "beat_count",
        "total_count")
    return speedup.finish_stats(out)
