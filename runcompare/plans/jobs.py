"""Named analysis jobs over a folder of tables.

Each job takes ``(spark, tables_dir)``, reads the tables it needs from
``tables_dir/<name>.parquet`` and returns a lazy DataFrame (report jobs also
write their extra tables, see :mod:`runcompare.plans.reports`). The runs table
``perf_runs`` holds one row per run: case ``csr_mtx``, algorithm
``strategy``, size ``nnz``, metric ``gflops_total_time`` (higher is better),
verification flag ``failed`` and source order ``(batch_id, row_no)``.

The parameters below are the standing configuration of the team's
dashboards: the head-to-head pair, the best-of-N selection and the size cuts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from runcompare.functions.columns import NEG_INF, POS_INF, clean_metric
from runcompare.operators import (approx, best, cleaning, history, median, models, quality, scales, significance, speedup,
                                  switch_points)
from runcompare.operators.roles import (Roles, bind, distinct_algorithms, drop_failed, list_algorithms, measured,
                                        select_algorithms)
from runcompare.operators.segments import assign, in_range, segments, size_extent
from runcompare.plans import reports
from runcompare.plans.output import write_tables

ALG_A = "adapt_v2"
ALG_B = "row_scalar"
SELECTION = ("adapt_v2", "row_scalar", "warp_merge", "hyb_split", "nnz_split")
CUTS = (10000, 100000, 1000000, 10000000)
RANGE = (100000, 1000000)

RUN_ROLES = Roles(case="csr_mtx", algo="strategy", x="nnz", y="gflops_total_time",
                  failed="failed", order=("batch_id", "row_no"), run="run_id")
NO_FLAG_ROLES = Roles(case="csr_mtx", algo="strategy", x="nnz", y="gflops_total_time",
                      failed=None, order=("batch_id", "row_no"), run="run_id")
PROFILE_FACTORS = (1, 1.25, 1.5, 2, 4)
HOVER = ("nnz_per_row", "mid_calc_cost", "mid_total_cost")


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def runs_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "perf_runs")


def _runs(spark, tables_dir, roles: Roles = RUN_ROLES, keep=()) -> DataFrame:
    return bind(runs_table(spark, tables_dir), roles, keep=keep)


def _segs(runs: DataFrame) -> DataFrame:
    return segments(runs, CUTS)


# Row filters --------------------------------------------------------------

def valid_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs whose flag is not above zero, all columns unchanged."""
    t = runs_table(spark, tables_dir)
    flag = clean_metric(F.col("failed"))
    return t.where(~F.coalesce(flag > 0, F.lit(False)))


def algorithm_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All runs of algorithm A, label compared exactly."""
    return runs_table(spark, tables_dir).where(F.col("strategy") == ALG_A)


def selected_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All runs of the best-of-N selection."""
    return runs_table(spark, tables_dir).where(F.col("strategy").isin(list(SELECTION)))


def runs_in_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs whose size lies in the half-open range RANGE."""
    return in_range(runs_table(spark, tables_dir), RANGE[0], RANGE[1], x="nnz")


def bound_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The runs projected onto the analysis roles, after checking the role columns exist."""
    t = runs_table(spark, tables_dir)
    r = bind(t, RUN_ROLES, keep=("run_id", "batch_id", "row_no"))
    return r.select("run_id", "batch_id", "row_no", "case_id", "algo", "x", "y", "failed_run")


def performance_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Points of the performance chart for the selection, failed runs removed."""
    runs = _runs(spark, tables_dir, keep=HOVER)
    s = best.series(runs, SELECTION, True, HOVER)
    return s.withColumnRenamed("run", "run_id")


# Segments ---------------------------------------------------------------------

def size_extent_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Smallest and largest size over the whole runs table."""
    return size_extent(runs_table(spark, tables_dir), "nnz")


def segment_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Segments of the standing cuts and the table's size extent."""
    return _segs(_runs(spark, tables_dir))


def segment_assignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every run with a size, tagged with its segment."""
    t = runs_table(spark, tables_dir)
    segs = segments(t, CUTS, x="nnz")
    return assign(t.select("run_id", "batch_id", "row_no", "nnz"), segs, x="nnz").select(
        "run_id", "batch_id", "row_no", "seg_id")


# Head to head -----------------------------------------------------------------

def speedup_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of A and B runs on the same case with their speedup; failed runs removed."""
    return speedup.pairs(_runs(spark, tables_dir), ALG_A, ALG_B, True).drop("ord_a", "ord_b")


def speedup_pairs_no_flag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of A and B runs on the same case, failed runs kept."""
    return speedup.pairs(_runs(spark, tables_dir), ALG_A, ALG_B, False).drop("ord_a", "ord_b")


def speedup_band(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Band edges of each pair's speedup around 1."""
    p = speedup.band(speedup.pairs(_runs(spark, tables_dir), ALG_A, ALG_B, True))
    return p.select("case_id", "x", "speedup", "run_a", "run_b", "upper", "lower")


def speedup_outline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vertices of the band polygon."""
    p = speedup.band(speedup.pairs(_runs(spark, tables_dir), ALG_A, ALG_B, True))
    return speedup.outline(p)


def speedup_range_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Speedup statistics over pairs whose size lies in RANGE."""
    return speedup.range_summary(_runs(spark, tables_dir), ALG_A, ALG_B, RANGE[0], RANGE[1])


def speedup_segment_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-segment speedup statistics of A against B, failed runs excluded."""
    runs = _runs(spark, tables_dir)
    return speedup.segment_stats(runs, ALG_A, ALG_B, _segs(runs), True)


def speedup_segment_stats_no_flag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-segment speedup statistics of A against B with failed runs counted."""
    runs = _runs(spark, tables_dir, NO_FLAG_ROLES)
    return speedup.segment_stats(runs, ALG_A, ALG_B, _segs(runs), False)


def head_to_head_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the outline and statistics tables of A against B; return the statistics."""
    paths = reports.run_head_to_head(spark, runs_table(spark, tables_dir), RUN_ROLES,
                                     ALG_A, ALG_B, CUTS)
    return spark.read.parquet(paths["statistics"])


def all_pairs_speedup_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-segment statistics for every ordered pair of distinct labels, in one pass."""
    all_runs = _runs(spark, tables_dir)
    segs = _segs(all_runs)
    runs = all_runs.where(F.col("algo").isNotNull())
    ok = runs.where(~F.col("failed_run"))
    a_side = assign(ok, segs).select("case_id", "seg_id", F.col("algo").alias("alg1"), "y")
    b_side = ok.select("case_id", F.col("algo").alias("alg2"), "y")
    st = speedup.speedup_stats(a_side, b_side, ["case_id"], ["seg_id", "alg1"], ["alg2"],
                               exclude_equal=("alg1", "alg2"))
    labels = distinct_algorithms(runs)
    combos = (labels.select(F.col("algo").alias("alg1"))
              .join(labels.select(F.col("algo").alias("alg2")), F.col("alg1") != F.col("alg2")))
    grid = combos.crossJoin(F.broadcast(segs))
    out = grid.join(st, ["seg_id", "alg1", "alg2"], "left").select(
        "seg_id", "alg1", "alg2", "xstart", "xend", "max_speedup", "min_speedup",
        "mean_speedup", "beat_count", "total_count")
    return speedup.finish_stats(out)


def speedup_stats_by_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Speedup statistics of A against B within each upload batch."""
    runs = _runs(spark, tables_dir, keep=("batch_id",))
    a_side = speedup.side(runs, ALG_A).select("case_id", "batch_id", "y")
    b_side = speedup.side(runs, ALG_B).select("case_id", "batch_id", "y")
    st = speedup.speedup_stats(a_side, b_side, ["case_id", "batch_id"], ["batch_id"])
    return speedup.finish_stats(st).select("batch_id", *speedup.STAT_COLUMNS)


def _speedup_stats_within(runs: DataFrame, column: str) -> DataFrame:
    """Speedup statistics and exact median of A against B over pairs with the same ``column``, which is not NULL."""
    known = runs.where(F.col(column).isNotNull())
    a_side, b_side = (speedup.side(known, algo).select("case_id", column, "y") for algo in (ALG_A, ALG_B))
    keys = ["case_id", column]
    stats = speedup.finish_stats(speedup.speedup_stats(a_side, b_side, keys, [column]))
    return stats.join(median.median_speedup(a_side, b_side, keys, [column]), column, "left").select(
        column, "max_speedup", "min_speedup", "mean_speedup", "median_speedup", "beat_count", "total_count", "beat_ratio")


def host_speedup_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Speedup statistics of A against B within each benchmark host, to spot machines that disagree."""
    return _speedup_stats_within(_runs(spark, tables_dir, keep=("host",)), "host")


def speedup_trend_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Speedup statistics of A against B within each month of recording (UTC), to follow them over time."""
    runs = _runs(spark, tables_dir, keep=("recorded_at",))
    utc = F.to_utc_timestamp("recorded_at", F.current_timezone())
    return _speedup_stats_within(runs.withColumn("month", F.trunc(utc, "month")), "month")


def top_speedups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten largest speedups of A over B in each segment."""
    runs = _runs(spark, tables_dir)
    return speedup.top_speedups(runs, ALG_A, ALG_B, _segs(runs), 10)


def approx_speedup_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate 10th, 50th and 90th percentile speedup per segment."""
    runs = _runs(spark, tables_dir)
    segs = _segs(runs)
    p = assign(speedup.pairs(runs, ALG_A, ALG_B, True), segs)
    return approx.speedup_quantiles(p, segs)


# Best of N --------------------------------------------------------------------

def _kept(spark, tables_dir, algos=SELECTION, use_flag=True, keep=()):
    runs = _runs(spark, tables_dir, RUN_ROLES if use_flag else NO_FLAG_ROLES, keep=keep)
    segs = _segs(runs)
    return best.kept_runs(runs, segs, algos, use_flag), segs


def best_per_case(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Winner of each case within each segment among the selection, failed runs excluded."""
    kept, _ = _kept(spark, tables_dir)
    return best.winners_of(kept).select("seg_id", "case_id", "best_y", "best_algorithm")


def best_per_case_no_flag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Winner of each case within each segment, failed runs competing."""
    kept, _ = _kept(spark, tables_dir, use_flag=False)
    return best.winners_of(kept).select("seg_id", "case_id", "best_y", "best_algorithm")


def win_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per segment and algorithm: wins, cases with a winner and the share won."""
    kept, segs = _kept(spark, tables_dir)
    return best.win_share(best.winners_of(kept), segs)


def win_share_all_algorithms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Win share when every algorithm label competes."""
    kept, segs = _kept(spark, tables_dir, algos=None)
    return best.win_share(best.winners_of(kept), segs)


def win_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cases each selected algorithm wins per segment."""
    kept, _ = _kept(spark, tables_dir)
    return best.win_counts(best.winners_of(kept))


def win_counts_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Case wins per selected algorithm over all segments together."""
    kept, _ = _kept(spark, tables_dir)
    return best.win_counts(best.winners_of(kept), per_segment=False)


def case_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per segment: cases run by the selection and those lacking the expected run count."""
    kept, segs = _kept(spark, tables_dir)
    return best.coverage(kept, segs, len(set(SELECTION)))


def missing_runs_per_case(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per (segment, case): selected algorithms without a surviving run."""
    kept, _ = _kept(spark, tables_dir)
    return best.missing_runs(kept, SELECTION)


def virtual_best_speedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per segment: speedup of each case's best selected algorithm over the baseline B."""
    kept, segs = _kept(spark, tables_dir)
    return best.virtual_best(kept, segs, ALG_B)


def performance_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each selected algorithm comes close to the best, per segment, to choose a safe default."""
    kept, _ = _kept(spark, tables_dir)
    return best.performance_profile(kept, SELECTION, PROFILE_FACTORS)


def best_of_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write series, win share and coverage tables for the selection; return the win share."""
    paths = reports.run_best_of(spark, runs_table(spark, tables_dir), RUN_ROLES, SELECTION,
                                CUTS, keep=HOVER)
    return spark.read.parquet(paths["win_share"]).orderBy("seg_id", "algo")


def performance_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per algorithm and segment: run count and max, min and mean metric of surviving runs."""
    runs = _runs(spark, tables_dir)
    ok = runs.where(F.col("algo").isNotNull() & ~F.col("failed_run"))
    return quality.performance_stats(assign(ok, _segs(runs)))


def performance_series_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """About one percent of the performance series, each row drawn independently."""
    return approx.sample_rows(performance_series(spark, tables_dir), 0.01)


def approx_distinct_cases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate number of distinct cases per algorithm and segment, failed runs included."""
    runs = _runs(spark, tables_dir)
    return approx.distinct_cases(assign(runs, _segs(runs)))


def equal_count_cuts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sizes that split all runs into five ranges of about equal run count."""
    return approx.equal_count_cuts(_runs(spark, tables_dir))


def greedy_algorithm_portfolio(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Up to five algorithms chosen greedily to hold the winners of most (segment, case) groups."""
    kept, _ = _kept(spark, tables_dir, algos=None)
    # One row per case and algorithm is left before the best of a case is looked for.
    scored = kept.where(F.col("y").isNotNull()).groupBy("seg_id", "case_id", "algo").agg(F.max("y").alias("y"))
    top = F.max("y").over(Window.partitionBy("seg_id", "case_id"))
    tops = (scored.withColumn("_top", top).where(F.col("y") == F.col("_top"))
            .select(F.struct("seg_id", "case_id").alias("g"), "algo"))
    return models.greedy_portfolio(tops, 5)


def best_strategy_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict each held-out case's winning algorithm from its size and nonzeros per row."""
    kept, _ = _kept(spark, tables_dir, keep=("nnz_per_row",))
    win = best.winners_of(kept, carry=("x", "nnz_per_row"))
    ex = win.select("seg_id", "case_id", F.col("best_algorithm").alias("label"),
                    F.col("best_x").cast("double").alias("f_size"),
                    F.col("best_nnz_per_row").alias("f_density"), "best_run")
    ex = ex.where(models.finite_positive(F.col("f_size")) & models.finite_positive(F.col("f_density")))
    return models.strategy_classifier(ex, (F.col("best_run") % 5) == 0)


def gflops_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per algorithm, a least-squares log-linear model of the metric."""
    runs = _runs(spark, tables_dir, keep=("nnz_per_row",))
    return models.gflops_model(runs.where(~F.col("failed_run")))


# Common scales and choices ----------------------------------------------------

def host_speed_factors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How fast each host is on equal work; also writes all runs with the metric divided by their host's factor."""
    table = runs_table(spark, tables_dir)
    runs = measured(bind(table, RUN_ROLES, keep=("host",))).where(F.col("host").isNotNull()).dropDuplicates(["run"])
    factors = scales.host_factors(runs)
    # One row per host, whose number the fit has checked.
    known = F.broadcast(factors.select("host", "factor"))
    metric = F.col("gflops_total_time")
    corrected = (table.join(known, "host", "left")
                 .withColumn("gflops_total_time", metric / F.coalesce("factor", F.lit(1.0))).select(*table.columns))
    paths = write_tables(spark, "host_speed_factors", {"factors": factors, "runs": corrected})
    return spark.read.parquet(paths["factors"])


def algorithm_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The strength of every algorithm on one scale, from who beats whom on each case."""
    runs = drop_failed(_runs(spark, tables_dir))
    return scales.ratings(runs.where("case_id IS NOT NULL AND algo IS NOT NULL AND y IS NOT NULL"))


def algorithm_switch_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Up to five ranges of nonzeros per row, each with the selected algorithm to use there."""
    runs = select_algorithms(drop_failed(_runs(spark, tables_dir, keep=("nnz_per_row",))), SELECTION)
    x = F.col("nnz_per_row")
    kept = runs.where(F.col("case_id").isNotNull() & ~F.isnan(x) & (x > NEG_INF) & (x < POS_INF))
    winners = best.winners_of(kept.withColumn("seg_id", F.lit(0)), carry=["nnz_per_row"])
    return switch_points.switch_points(
        winners.select(F.col("best_nnz_per_row").alias("x"), F.col("best_algorithm").alias("algo")), list(SELECTION))


def speedup_significance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every two selected algorithms and segment: signed-rank test of which is faster."""
    runs = _runs(spark, tables_dir)
    segs = _segs(runs)
    kept = assign(select_algorithms(measured(runs), SELECTION).dropDuplicates(["run"]), segs)
    return significance.signed_ranks(kept, SELECTION).join(F.broadcast(segs), "seg_id").select(
        "seg_id", "alg1", "alg2", "xstart", "xend", "case_count", "win_count", "rank_sum", "z")


# Data quality -------------------------------------------------------------------

def clean_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the runs table without copies, label variants and conflicting sizes; return it."""
    table = cleaning.clean(runs_table(spark, tables_dir), "csr_mtx", "strategy", ("nnz", "nnz_per_row"),
                           "gflops_total_time", "run_id")
    return spark.read.parquet(write_tables(spark, "clean_runs", {"runs": table})["runs"])


def performance_regressions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cases on which an algorithm's latest run on a host is well below its earlier runs there."""
    runs = _runs(spark, tables_dir, keep=("run_id", "host", "recorded_at"))
    return history.regressions(runs.dropDuplicates(["run_id"]))


def late_upload_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs recorded more than a day before the rest of their batch, per batch and host."""
    runs = runs_table(spark, tables_dir).dropDuplicates(["run_id"])
    return history.late_runs(runs.select("batch_id", "host", "recorded_at"))


def duplicate_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run ids found in more than one row, and whether their copies agree."""
    return quality.duplicate_runs(runs_table(spark, tables_dir), "run_id")


def case_size_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cases whose runs report more than one size."""
    return quality.case_size_conflicts(_runs(spark, tables_dir))


def label_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Case and algorithm labels that differ only in letter case or surrounding white space."""
    return quality.label_variants(runs_table(spark, tables_dir), ["csr_mtx", "strategy"])


def failure_rate_by_segment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of failed runs per algorithm and segment."""
    runs = _runs(spark, tables_dir, keep=("failed",)).withColumnRenamed("failed", "_flag")
    return quality.failure_rates(assign(runs, _segs(runs)), "_flag")


def distinct_algorithms_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct algorithm label."""
    return distinct_algorithms(_runs(spark, tables_dir))


def algorithm_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 32 smallest labels offered for selection, ranked."""
    return list_algorithms(_runs(spark, tables_dir), 32)
