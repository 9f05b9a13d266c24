"""Head-to-head analysis of algorithm A against algorithm B.

A pair is one run of A and one run of B on the same case (NULL cases pair with
each other); m runs of A and n of B give m x n pairs. A pair takes A's size,
and its speedup is ``y_a / y_b`` under the rules of
:func:`runcompare.functions.columns.speedup`.

Two kinds of output are built here:

* Pair-level tables (pairs, band, outline), whose size is the number of pairs
  by definition. They use one equi-join on the case. Top speedups join only
  the few runs of each case that can take part in them.
* Statistics (max, min and mean speedup, beat and pair counts), which never
  materialise pairs. For every case the two sides are reduced to a handful of
  aggregates (counts by sign and class, sums, extremes), from which the pair
  counts, the sum of ratios and the extremes over all m x n pairs follow in
  closed form. The one quantity that needs an order, the number of pairs with
  ``y_a / y_b >= 1``, is a running count over the case's runs sorted by metric
  in fine value ranges. Work and shuffle volume are therefore linear in the
  runs, even for a case with a very large number of runs on both sides.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from runcompare.functions.columns import (
    NEG_INF, POS_INF, band_lower, band_upper, speedup)
from runcompare.operators.dominance import count_below, count_group_pairs
from runcompare.operators.ranking import with_positions
from runcompare.operators.roles import drop_failed
from runcompare.operators.segments import assign, in_range

STAT_COLUMNS = ["max_speedup", "min_speedup", "mean_speedup", "beat_count", "total_count",
                "beat_ratio"]


def side(runs: DataFrame, algo: str, use_flag: bool = True) -> DataFrame:
    """Runs of one algorithm (exact label), failed runs removed when the flag is used."""
    out = runs.where(F.col("algo") == F.lit(algo))
    return drop_failed(out) if use_flag else out


def join_null_safe(left: DataFrame, right: DataFrame, keys: Sequence[str],
                   how: str = "inner") -> DataFrame:
    """Equi-join in which NULL keys match each other; Spark still plans it as an equi-join."""
    renamed = right.select(*[F.col(c).alias("_r_" + c) if c in keys else F.col(c)
                             for c in right.columns])
    cond = [left[k].eqNullSafe(renamed["_r_" + k]) for k in keys]
    return left.join(renamed, cond, how).drop(*["_r_" + k for k in keys])


def pairs(runs: DataFrame, a: str, b: str, use_flag: bool = True,
          same: Sequence[str] = ()) -> DataFrame:
    """Every pair of an A run and a B run on the same case (and equal ``same`` columns).

    Output: ``case_id, x, y_a, y_b, speedup, run_a, run_b`` plus ``ord_a, ord_b``
    when the runs carry a source order. Failed runs are removed per side before
    the join, which for an inner join equals dropping pairs with a failed run.
    """
    has_ord = "ord" in runs.columns
    a_cols = [F.col("case_id"), F.col("x"), F.col("y").alias("y_a"), F.col("run").alias("run_a"),
              *[F.col(c) for c in same]]
    b_cols = [F.col("case_id"), F.col("y").alias("y_b"), F.col("run").alias("run_b"),
              *[F.col(c) for c in same]]
    if has_ord:
        a_cols.append(F.col("ord").alias("ord_a"))
        b_cols.append(F.col("ord").alias("ord_b"))
    pa = side(runs, a, use_flag).select(*a_cols)
    pb = side(runs, b, use_flag).select(*b_cols)
    joined = join_null_safe(pa, pb, ["case_id", *same])
    out = ["case_id", "x", "y_a", "y_b", speedup(F.col("y_a"), F.col("y_b")).alias("speedup"),
           "run_a", "run_b", *same]
    if has_ord:
        out += ["ord_a", "ord_b"]
    return joined.select(*out)


def band(pair_df: DataFrame) -> DataFrame:
    """Add the band edges around 1 that the head-to-head chart draws for each pair."""
    return pair_df.withColumn("upper", band_upper(F.col("speedup"))).withColumn(
        "lower", band_lower(F.col("speedup")))


def outline_order(tie: Sequence[str] = ("run_a", "run_b")) -> list[Column]:
    """Order of the band's upper edge: size rising with NULL last, then the tie columns."""
    return [F.col("x").asc_nulls_last(), *[F.col(t).asc_nulls_last() for t in tie]]


def outline(band_df: DataFrame, tie: Sequence[str] = ("run_a", "run_b")) -> DataFrame:
    """Vertices of the band polygon: 2N rows for N pairs.

    Side 0 holds the upper edge in outline order at positions 0..N-1; side 1
    holds the lower edge in exactly the reverse order at positions N..2N-1, so
    positions p and 2N-1-p come from the same pair. Positions come from a
    distributed global rank, one pass, with no union.
    """
    ranked = with_positions(band_df, outline_order(tie), pos="_r", total="_n")
    exploded = ranked.select(
        "*", F.posexplode(F.array("upper", "lower")).alias("side", "value"))
    pos = F.when(F.col("side") == 0, F.col("_r")).otherwise(2 * F.col("_n") - 1 - F.col("_r"))
    return exploded.select(pos.cast("long").alias("pos"), F.col("side").cast("int").alias("side"),
                           "x", "value", "case_id", *tie)


def speedup_parts(a_side: DataFrame, b_side: DataFrame, keys: Sequence[str],
                  a_group: Sequence[str] = (), b_group: Sequence[str] = (),
                  exclude_equal: tuple[str, str] | None = None) -> DataFrame:
    """Additive parts of the speedup statistics over all pairs, without building the pairs.

    ``a_side`` has columns ``keys + a_group + [y]`` and ``b_side`` has
    ``keys + b_group + [y]``; either may carry a ``_w`` column giving each row
    a multiplicity. An A row pairs with every B row whose ``keys`` are equal
    (NULL equals NULL). Output: one row per ``a_group + b_group`` with at least
    one pair and the columns ``total, nonnull, posinf, neginf, fsum, hi, lo,
    beats``; parts of disjoint pair sets combine by sum, max and min.
    ``exclude_equal=(ca, cb)`` skips combinations where the two group columns
    hold the same value (an algorithm against itself).

    Plan: each side reduces per case to counts by sign and class, sums and
    extremes (partial aggregates, so a large case is reduced before the
    shuffle). The number of pairs with ``y_a / y_b >= 1`` follows from the
    positive B values at or below each A value and the negative B values below
    it, which :func:`runcompare.operators.dominance.count_below` counts in fine
    value ranges, whatever the size of a case. With B groups,
    :func:`runcompare.operators.dominance.count_group_pairs` counts them for all
    groups at once, so that no run is repeated for each group it is compared with.
    """
    ga, gb = list(a_group), list(b_group)
    k = F.struct(*[F.col(c) for c in keys]).alias("_k")

    def weight(df: DataFrame) -> Column:
        return (F.col("_w") if "_w" in df.columns else F.lit(1)).cast("long")

    # Copies of a value collapse into one weighted row (map-side partial aggregation), so a
    # case made of many identical runs costs one row per distinct value from here on. Rows
    # with a multiplicity are such counts already.
    def values(df: DataFrame, group: Sequence[str], name: str) -> DataFrame:
        rows = df.select(k, *group, F.col("y").cast("double").alias("y"), weight(df).alias(name))
        return rows if "_w" in df.columns else rows.groupBy("_k", *group, "y").agg(F.sum(name).alias(name))

    a, b = values(a_side, ga, "wa"), values(b_side, gb, "wb")
    inf, ninf = "double('infinity')", "double('-infinity')"
    fin = f"(y is not null and y != {inf} and y != {ninf})"
    a_parts = [
        ("nA", "sum", "wa"), ("aFin", "sum", f"if({fin}, wa, 0L)"), ("aPI", "sum", f"if(y = {inf}, wa, 0L)"),
        ("aNI", "sum", f"if(y = {ninf}, wa, 0L)"), ("aPos", "sum", "if(y > 0, wa, 0L)"),
        ("aNeg", "sum", "if(y < 0, wa, 0L)"), ("aSum", "sum", f"if({fin}, y * wa, null)"),
        ("aMax", "max", "y"), ("aMin", "min", "y")]
    b_parts = [
        ("nB", "sum", "wb"), ("bPF", "sum", f"if({fin} and y > 0, wb, 0L)"),
        ("bNF", "sum", f"if({fin} and y < 0, wb, 0L)"), ("bZ", "sum", "if(y = 0, wb, 0L)"),
        ("bInf", "sum", f"if(y is not null and not {fin}, wb, 0L)"),
        ("bInv", "sum", f"if({fin} and y != 0, wb / y, null)"),
        ("bMinPos", "min", f"if({fin} and y > 0, y, null)"), ("bMaxPos", "max", f"if({fin} and y > 0, y, null)"),
        ("bMaxNeg", "max", f"if({fin} and y < 0, y, null)"), ("bMinNeg", "min", f"if({fin} and y < 0, y, null)")]
    a_nn = "(aFin + aPI + aNI)"
    if gb:
        a_agg, b_agg = (rows.groupBy("_k", *group).agg(*(F.expr(f"{how}({value}) as {name}") for name, how, value in parts))
                        for rows, group, parts in ((a, ga, a_parts), (b, gb, b_parts)))
        per_case, ordered = a_agg.join(b_agg, "_k"), "0L"
    else:
        counted = b.selectExpr("_k", "y", "wb", f"if({fin} and y > 0, wb, 0L) as upto", f"if({fin} and y < 0, wb, 0L) as under")
        per_case = count_below(a, counted, ["_k"], ga, a_parts, b_parts).where("nB > 0")
        ordered = f"upto + {a_nn} * bNF - under"

    def ratio(there: str, y: str, above: str, below: str) -> str:
        """``y`` over the B value that goes with its sign, when there are B values of that kind."""
        return f"if({there} > 0, case when {y} = 0 then 0d when {y} > 0 then {y} / {above} when {y} < 0 then {y} / {below} end, null)"

    zero_b = "case when bZ > 0 and {} > 0 then {} when bZ > 0 and {} > 0 then {} end"
    inf_b = "if(bInf > 0 and aFin > 0, 0d, null)"
    high = [ratio("bPF", "aMax", "bMinPos", "bMaxPos"), ratio("bNF", "aMin", "bMinNeg", "bMaxNeg"),
            zero_b.format("aPos", inf, "aNeg", ninf), inf_b]
    low = [ratio("bPF", "aMin", "bMaxPos", "bMinPos"), ratio("bNF", "aMax", "bMaxNeg", "bMinNeg"),
           zero_b.format("aNeg", ninf, "aPos", inf), inf_b]
    parts = per_case.selectExpr(
        *(f"`{g}`" for g in [*ga, *gb]), "nA * nB as total",
        f"{a_nn} * (bPF + bNF) + (aPos + aNeg) * bZ + aFin * bInf as nonnull",
        "aPI * bPF + aNI * bNF + aPos * bZ as posinf", "aPI * bNF + aNI * bPF + aNeg * bZ as neginf",
        "coalesce(aSum, 0d) * coalesce(bInv, 0d) as fsum",
        f"greatest({', '.join(high)}) as hi", f"least({', '.join(low)}) as lo",
        f"{ordered} + aPos * bZ as beats")
    if gb:
        # Of one sign, the speedup is at least 1 where B's value is not further from zero than A's.
        own = {f"_k{i}": f"_k.`{c}`" for i, c in enumerate(keys)} | {"_positive": "y > 0"}
        sizes = (rows.selectExpr(*(f"{value} as {name}" for name, value in own.items()), *(f"`{g}`" for g in group),
                                 "abs(y) as y", f"{w} as w")
                 for rows, group, w in ((a.where("y != 0"), ga, "wa"), (b.where(f"{fin} and y != 0"), gb, "wb")))
        beats = count_group_pairs(*sizes, list(own), ga, gb).withColumnRenamed("pairs", "beats")
        parts = parts.unionByName(beats, allowMissingColumns=True)
        if exclude_equal is not None:
            ca, cb = exclude_equal
            parts = parts.where(~F.col(ca).eqNullSafe(F.col(cb)))
    return combine_parts(parts, [*ga, *gb])


def combine_parts(parts: DataFrame, group: Sequence[str]) -> DataFrame:
    """Merge additive parts of disjoint pair sets that share a group."""
    counts = [f"sum({c}) as {c}" for c in ("total", "nonnull", "posinf", "neginf", "beats", "fsum")]
    return parts.groupBy(*group).agg(*map(F.expr, [*counts, "max(hi) as hi", "min(lo) as lo"]))


def stats_from_parts(parts: DataFrame, group: Sequence[str]) -> DataFrame:
    """Max, min and mean speedup, beat and pair counts from additive parts.

    The mean is NULL without a non-NULL speedup and when both infinities occur
    (their sum is NaN); otherwise an infinity present makes it that infinity.
    """
    c = F.col
    inf, ninf = F.lit(POS_INF), F.lit(NEG_INF)
    mean = (F.when(c("nonnull") == 0, F.lit(None).cast("double"))
            .when((c("posinf") > 0) & (c("neginf") > 0), F.lit(None).cast("double"))
            .when(c("posinf") > 0, inf).when(c("neginf") > 0, ninf)
            .otherwise(c("fsum") / c("nonnull")))
    return parts.select(*group, c("hi").alias("max_speedup"), c("lo").alias("min_speedup"),
                        mean.alias("mean_speedup"), c("beats").cast("long").alias("beat_count"),
                        c("total").cast("long").alias("total_count"))


def speedup_stats(a_side: DataFrame, b_side: DataFrame, keys: Sequence[str],
                  a_group: Sequence[str] = (), b_group: Sequence[str] = (),
                  exclude_equal: tuple[str, str] | None = None) -> DataFrame:
    """Speedup statistics over all pairs, without building the pairs.

    Output: one row per ``a_group + b_group`` with at least one pair:
    ``max_speedup, min_speedup, mean_speedup, beat_count, total_count``.
    See :func:`speedup_parts` for the inputs.
    """
    parts = speedup_parts(a_side, b_side, keys, a_group, b_group, exclude_equal)
    return stats_from_parts(parts, [*a_group, *b_group])


def finish_stats(df: DataFrame) -> DataFrame:
    """Zero counts for rows without pairs and the beat ratio (0 when there is no pair)."""
    total = F.coalesce(F.col("total_count"), F.lit(0)).cast("long")
    beats = F.coalesce(F.col("beat_count"), F.lit(0)).cast("long")
    return (df.withColumn("beat_count", beats).withColumn("total_count", total)
            .withColumn("beat_ratio", F.when(total > 0, beats / total).otherwise(F.lit(0.0))))


def segment_stats(runs: DataFrame, a: str, b: str, segs: DataFrame,
                  use_flag: bool = True) -> DataFrame:
    """Speedup statistics of A against B for every segment, empty segments included.

    A pair belongs to the segment holding A's size; pairs with a NULL size
    belong to none. The statistics are aggregated first and the small result
    is joined to the segments, so an empty segment costs nothing.
    """
    a_side = assign(side(runs, a, use_flag), segs).select("case_id", "seg_id", "y")
    b_side = side(runs, b, use_flag).select("case_id", "y")
    st = speedup_stats(a_side, b_side, ["case_id"], ["seg_id"])
    out = segs.join(st, "seg_id", "left").select(
        F.col("seg_id").cast("long"), F.lit(a).alias("alg1"), F.lit(b).alias("alg2"),
        "xstart", "xend", "max_speedup", "min_speedup", "mean_speedup", "beat_count",
        "total_count")
    return finish_stats(out)


def stats_of_pairs(pair_df: DataFrame, a: str, b: str, segs: DataFrame) -> DataFrame:
    """The statistics of :func:`segment_stats` from pairs that exist already."""
    s = F.col("speedup")
    st = assign(pair_df.select("x", "speedup"), segs).groupBy("seg_id").agg(
        F.max(s).alias("max_speedup"), F.min(s).alias("min_speedup"),
        F.nanvl(F.avg(s), F.lit(None).cast("double")).alias("mean_speedup"),
        F.count_if(s >= 1).alias("beat_count"), F.count("*").alias("total_count"))
    return finish_stats(segs.join(st, "seg_id", "left").select(
        "seg_id", F.lit(a).alias("alg1"), F.lit(b).alias("alg2"), "xstart", "xend", "max_speedup", "min_speedup",
        "mean_speedup", "beat_count", "total_count"))


def range_summary(runs: DataFrame, a: str, b: str, start: int, end: int,
                  use_flag: bool = True) -> DataFrame:
    """Speedup statistics over the pairs whose size lies in ``[start, end)``; always one row."""
    a_side = in_range(side(runs, a, use_flag), start, end).select("case_id", "y")
    b_side = side(runs, b, use_flag).select("case_id", "y")
    st = speedup_stats(a_side, b_side, ["case_id"])
    one = a_side.sparkSession.range(1).select(
        F.lit(a).alias("alg1"), F.lit(b).alias("alg2"),
        F.lit(start).cast("long").alias("xstart"), F.lit(end).cast("long").alias("xend"))
    return finish_stats(one.crossJoin(st)).select(
        "alg1", "alg2", "xstart", "xend", *STAT_COLUMNS)


def _contenders(rows: DataFrame, within: Sequence[str], k: int) -> DataFrame:
    """Runs of one side that may belong to the ``k`` largest speedups of their ``within`` columns.

    Against any one run of the other side, the speedup only rises, only falls or stays the same over the
    finite values of one sign. So the first ``k`` runs by value either way and by identifier are enough. They
    are taken in two steps, so that many runs of a case are spread over as many tasks.
    """
    y, run = F.col("y"), F.col("run")
    buckets = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    kind = F.signum(y) * F.when(F.abs(y) == POS_INF, 2).otherwise(1)
    left = rows.where(y.isNotNull()).select(
        "*", kind.cast("int").alias("_kind"), F.pmod(F.xxhash64(run), F.lit(buckets)).alias("_salt"))
    for group in ([*within, "_kind", "_salt"], [*within, "_kind"]):
        one = Window.partitionBy(*group)
        places = (F.row_number().over(one.orderBy(*order)) for order in ((y, run), (y.desc(), run), (run,)))
        left = left.withColumn("_place", F.least(*places)).where(F.col("_place") <= k)
    return left.drop("_kind", "_salt", "_place")


def top_speedups(runs: DataFrame, a: str, b: str, segs: DataFrame, k: int = 10, use_flag: bool = True) -> DataFrame:
    """The ``k`` largest speedups of A over B per segment, ties by run_a then run_b.

    Only the runs of each case that can take part in them are paired, a bounded number however many runs the
    case has. The pairs of a segment are ranked in two steps as well.
    """
    columns = ["case_id", "x", "y", "run"]
    first = _contenders(assign(side(runs, a, use_flag).select(*columns), segs), ["case_id", "seg_id"], k)
    second = _contenders(side(runs, b, use_flag).select("case_id", "y", "run"), ["case_id"], k)
    paired = join_null_safe(first.withColumnsRenamed({"y": "y_a", "run": "run_a"}),
                            second.withColumnsRenamed({"y": "y_b", "run": "run_b"}), ["case_id"])
    best = paired.withColumn("speedup", speedup(F.col("y_a"), F.col("y_b"))).where(F.col("speedup").isNotNull())
    buckets = int(runs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    best = best.withColumn("_salt", F.pmod(F.xxhash64("run_a", "run_b"), F.lit(buckets)))
    order = [F.col("speedup").desc(), "run_a", "run_b"]
    for group in (["seg_id", "_salt"], ["seg_id"]):
        place = F.row_number().over(Window.partitionBy(*group).orderBy(*order)).cast("long")
        best = best.withColumn("rank", place).where(F.col("rank") <= k)
    return best.select("seg_id", "rank", "case_id", "x", "speedup", "run_a", "run_b")
