"""Best-of-N analysis: which selected algorithm wins each case, and how often.

Runs are filtered per row (selection, failure flag, non-NULL case, size
range) before grouping, so a case whose runs differ in size can have a winner
in several segments. The winner is the highest metric; among equal metrics
the run first in source order (``ord``) wins. Grouping uses aggregates with
map-side partial aggregation, so a case with a very large number of runs is
reduced before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from runcompare.functions.columns import speedup
from runcompare.operators.roles import drop_failed, select_algorithms
from runcompare.operators.segments import assign


def kept_runs(runs: DataFrame, segs: DataFrame | Sequence[int], algos: Sequence[str] | None = None,
              use_flag: bool = True) -> DataFrame:
    """Runs that take part in the contest of a segment (NULL metrics still kept)."""
    out = runs.where(F.col("case_id").isNotNull())
    if algos is not None:
        out = select_algorithms(out, algos)
    else:
        out = out.where(F.col("algo").isNotNull())
    if use_flag:
        out = drop_failed(out)
    return assign(out, segs)


def series(runs: DataFrame, algos: Sequence[str], use_flag: bool = True,
           keep: Sequence[str] = ()) -> DataFrame:
    """Points of the performance chart: surviving runs of the selected algorithms."""
    out = select_algorithms(runs, algos)
    if use_flag:
        out = drop_failed(out)
    return out.select(*(["run"] if "run" in runs.columns else []),
                      "case_id", "algo", "x", "y", *keep)


def winners_of(kept: DataFrame, carry: Sequence[str] = (), within: Sequence[str] = ()) -> DataFrame:
    """Winner per (segment, case) among kept runs with a metric.

    ``carry`` names columns of the winning run to keep, as ``best_<name>``. ``within`` names columns, such
    as the file, within whose values a contest of its own is held.
    """
    scored = kept.where(F.col("y").isNotNull())
    cols = ["y", "algo"] + (["run"] if "run" in kept.columns else []) + list(carry)
    tie = F.col("ord") if "ord" in kept.columns else F.col("algo")
    key = F.struct((-F.col("y")).alias("neg_y"), tie.alias("tie"))
    best = scored.groupBy(*within, "seg_id", "case_id").agg(
        F.min_by(F.struct(*cols), key).alias("_w"))
    out = [*map(F.col, within), F.col("seg_id"), F.col("case_id"), F.col("_w.y").alias("best_y"),
           F.col("_w.algo").alias("best_algorithm")]
    if "run" in cols:
        out.append(F.col("_w.run").alias("best_run"))
    out += [F.col("_w." + c).alias("best_" + c) for c in carry]
    return best.select(*out)


def winners(runs: DataFrame, segs: DataFrame, algos: Sequence[str] | None,
            use_flag: bool = True) -> DataFrame:
    """``seg_id, case_id, best_y, best_algorithm`` (plus ``best_run`` when runs carry one)."""
    return winners_of(kept_runs(runs, segs, algos, use_flag))


def win_counts(win: DataFrame, per_segment: bool = True, within: Sequence[str] = ()) -> DataFrame:
    """Cases won per algorithm, per segment or over all segments together."""
    keys = [*within, "seg_id"] if per_segment else list(within)
    return (win.groupBy(*keys, F.col("best_algorithm").alias("algo"))
            .agg(F.count(F.lit(1)).alias("best_count")))


def win_share(win: DataFrame, segs: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Per segment and winning algorithm: wins, cases with a winner and their ratio.

    With ``within``, the segments carry those columns too and each of their values has its own shares.

    Only algorithms with a win get a row and segments without winners get
    none. The share is a window over the already aggregated counts, which
    have at most one row per segment and algorithm.
    """
    keys = [*within, "seg_id"]
    counts = win_counts(win, within=within)
    total = F.sum("best_count").over(Window.partitionBy(*keys))
    shares = counts.select(*keys, "algo", "best_count", total.alias("total_count"))
    # The segments of one table are few; those of many files are left to the planner.
    return (shares.join(segs if within else F.broadcast(segs), keys)
            .select(*keys, "algo", "xstart", "xend", "best_count",
                    F.col("total_count").cast("long"),
                    (F.col("best_count") / F.col("total_count")).alias("best_ratio")))


def standing_changes(kept: DataFrame, segs: DataFrame, new: Column) -> DataFrame:
    """Per segment and algorithm: cases it wins without the ``new`` runs and with them.

    ``taken_count`` are the cases it wins now that another algorithm won before. Both winners of a case come
    from one aggregate. Algorithms without a win before or after have no row.
    """
    key = F.struct((-F.col("y")).alias("neg_y"), "ord")
    cases = kept.where(F.col("y").isNotNull()).groupBy("seg_id", "case_id").agg(
        F.min_by("algo", F.when(~new, key)).alias("old"), F.min_by("algo", key).alias("now"))
    one, none = F.lit(1), F.lit(0)
    taken = F.when(F.col("old") != F.col("now"), 1).otherwise(0)
    wins = cases.select("seg_id", F.inline(F.array(
        F.struct(F.col("old").alias("algo"), one.alias("before"), none.alias("after"), none.alias("taken")),
        F.struct(F.col("now").alias("algo"), none.alias("before"), one.alias("after"), taken.alias("taken")))))
    counts = wins.where(F.col("algo").isNotNull()).groupBy("seg_id", "algo").agg(
        *(F.sum(c).alias(f"{c}_count") for c in ("before", "after", "taken")))
    share = lambda c: F.coalesce(F.try_divide(F.col(c), F.sum(c).over(Window.partitionBy("seg_id"))), F.lit(0.0))
    return counts.join(F.broadcast(segs), "seg_id").select(
        "seg_id", "algo", "xstart", "xend", "before_count", share("before_count").alias("before_ratio"),
        "after_count", share("after_count").alias("after_ratio"), "taken_count")


def coverage(kept: DataFrame, segs: DataFrame, expected: int) -> DataFrame:
    """Per segment: cases with kept runs and those whose kept row count differs from ``expected``."""
    per_case = kept.groupBy("seg_id", "case_id").agg(F.count(F.lit(1)).alias("n"))
    return coverage_from_counts(per_case, segs, expected)


def coverage_from_counts(per_case: DataFrame, segs: DataFrame, expected: int) -> DataFrame:
    """Coverage from kept row counts ``n`` per (segment, case); empty segments get zeros."""
    per_seg = per_case.groupBy("seg_id").agg(
        F.count(F.lit(1)).alias("case_count"),
        F.count_if(F.col("n") != expected).alias("incomplete_count"))
    return segs.join(per_seg, "seg_id", "left").select(
        "seg_id", "xstart", "xend",
        F.coalesce("case_count", F.lit(0)).cast("long").alias("case_count"),
        F.coalesce("incomplete_count", F.lit(0)).cast("long").alias("incomplete_count"))


def missing_runs(kept: DataFrame, algos: Sequence[str]) -> DataFrame:
    """Per (segment, case) with kept runs: the selected labels without a kept run, if any."""
    wanted = sorted(set(algos))
    per_case = kept.groupBy("seg_id", "case_id").agg(
        F.count(F.lit(1)).alias("run_count"),
        F.collect_set("algo").alias("_have"))
    missing = F.array_sort(F.array_except(F.array(*[F.lit(a) for a in wanted]), F.col("_have")))
    return (per_case.select("seg_id", "case_id", "run_count", missing.alias("missing"))
            .where(F.size("missing") > 0))


def virtual_best(kept: DataFrame, segs: DataFrame, baseline: str) -> DataFrame:
    """Per segment: speedup of each case's winner over the baseline's best run on that case."""
    cases = kept.where(F.col("y").isNotNull()).groupBy("seg_id", "case_id").agg(
        F.max("y").alias("best_y"), F.max(F.when(F.col("algo") == baseline, F.col("y"))).alias("base_y"))
    both = cases.where(F.col("base_y").isNotNull()).select(
        "seg_id", speedup(F.col("best_y"), F.col("base_y")).alias("s"))
    stats = both.groupBy("seg_id").agg(
        F.count(F.lit(1)).alias("case_count"), F.max("s").alias("max_speedup"),
        F.min("s").alias("min_speedup"), F.avg("s").alias("mean_speedup"))
    return segs.join(stats, "seg_id", "left").select(
        "seg_id", F.coalesce("case_count", F.lit(0)).cast("long").alias("case_count"),
        "max_speedup", "min_speedup",
        F.nanvl("mean_speedup", F.lit(None).cast("double")).alias("mean_speedup"))


def performance_profile(kept: DataFrame, algos: Sequence[str], factors: Sequence[float]) -> DataFrame:
    """Per segment, algorithm and factor: cases where the algorithm comes within the factor of the best.

    An algorithm enters with its highest metric on a case. One aggregate per case and one per segment; the
    counts of all algorithms and factors stand side by side until the end.
    """
    labels = list(dict.fromkeys(algos))
    cases = kept.groupBy("seg_id", "case_id").agg(
        F.max("y").alias("best"), *(F.max(F.when(F.col("algo") == a, F.col("y"))).alias(f"y{i}") for i, a in enumerate(labels)))
    near = lambda y, f: (y == F.col("best")) | ((y > 0) & (F.lit(float(f)) * y >= F.col("best")))
    counts = cases.where(F.col("best").isNotNull()).groupBy("seg_id").agg(
        F.count(F.lit(1)).alias("total_count"),
        F.array(*(F.struct(F.lit(a).alias("algo"), F.lit(float(f)).alias("factor"),
                           F.count_if(near(F.col(f"y{i}"), f)).alias("within_count"))
                  for i, a in enumerate(labels) for f in factors)).alias("_rows"))
    return counts.select("seg_id", "total_count", F.inline("_rows")).select(
        "seg_id", "algo", "factor", "within_count", "total_count",
        (F.col("within_count") / F.col("total_count")).alias("within_ratio"))
