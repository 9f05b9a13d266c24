"""Saved analysis requests: validate them, build their segments, answer them in one job.

A saved request names the columns it uses for case, algorithm, size, metric and
failure flag, its plot type ('speedup' for head to head, 'perf' for best of
N), its algorithms and its cut text. Requests are data: the per-request
parameters (algorithms, cuts) are joined to the runs. Only the column names
must be known when the plan is built, so the job reads the distinct bindings
of the valid requests (a handful of short strings), projects the runs table
under every binding in one scan and answers every request through one
pairing plan and one winner plan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from runcompare.functions.columns import clean_metric, is_failed, parse_cut_text, quoted
from runcompare.operators import best, speedup
from runcompare.operators.ranking import staged
from runcompare.operators.roles import NO_FLAG_NAMES, Roles, check_roles, drop_failed, flag_name
from runcompare.operators.segments import boundaries_from_extent, segments_from_bounds
from runcompare.plans import jobs

ANSWER_COLUMNS = [
    ("request_id", "long"), ("plot_type", "string"), ("seg_id", "long"), ("xstart", "double"),
    ("xend", "double"), ("alg1", "string"), ("alg2", "string"), ("algo", "string"),
    ("max_speedup", "double"), ("min_speedup", "double"), ("mean_speedup", "double"),
    ("beat_count", "long"), ("total_count", "long"), ("beat_ratio", "double"),
    ("best_count", "long"), ("best_ratio", "double")]


def _in(names: Column, value: Column) -> Column:
    return F.coalesce(F.array_contains(names, value), F.lit(False))


def validate(requests: DataFrame, columns: list[str]) -> DataFrame:
    """Add ``valid`` and ``cuts`` to every request.

    Column names must match exactly (letter case and blanks count). The flag
    may be NULL, empty or 'default' (no flag) or an exact column name.
    Unknown algorithm labels and A equal to B do not make a request invalid.
    """
    names = F.array(*[F.lit(c) for c in columns])
    drop = F.col("drop_key")
    flag_ok = drop.isNull() | drop.isin(*NO_FLAG_NAMES) | _in(names, drop)
    plot = F.col("plot_type")
    kind_ok = (F.when(plot == "speedup", F.col("alg_1").isNotNull() & F.col("alg_2").isNotNull())
               .when(plot == "perf", F.col("algs_select").isNotNull()
                     & (F.size("algs_select") >= 1))
               .otherwise(F.lit(False)))
    valid = (_in(names, F.col("mtx_key")) & _in(names, F.col("strategy_key"))
             & _in(names, F.col("x_key")) & _in(names, F.col("y_key")) & flag_ok
             & F.coalesce(kind_ok, F.lit(False)))
    return requests.withColumn("valid", valid).withColumn("cuts", parse_cut_text(F.col("segment_text")))


def column_extents(runs: DataFrame) -> DataFrame:
    """Per numeric column of the runs table: smallest and largest non-NULL, non-NaN value.

    One aggregate pass over the table covers every column; the result has one
    row per numeric column.
    """
    numeric = [f.name for f in runs.schema.fields if isinstance(f.dataType, T.NumericType)]
    if not numeric:
        return runs.sparkSession.createDataFrame([], "col string, lo double, hi double")
    aggs = []
    for i, c in enumerate(numeric):
        v = F.nanvl(F.col(f"`{c}`").cast("double"), F.lit(None).cast("double"))
        aggs += [F.min(v).alias(f"lo{i}"), F.max(v).alias(f"hi{i}")]
    ext = runs.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(c).alias("col"), F.col(f"lo{i}").alias("lo"),
                              F.col(f"hi{i}").alias("hi")) for i, c in enumerate(numeric)])
    return ext.select(F.explode(rows).alias("e")).select("e.col", "e.lo", "e.hi")


def request_segments_of(checked: DataFrame, runs: DataFrame) -> DataFrame:
    """Segments of every valid request from its cuts and its size column's extent."""
    ext = column_extents(runs)
    v = checked.where(F.col("valid")).select("request_id", "x_key", "cuts")
    # The extents have one row per numeric column of the schema, so broadcasting them is bounded.
    with_ext = v.join(F.broadcast(ext), v.x_key == ext.col, "left")
    bounds = boundaries_from_extent(F.col("lo"), F.col("hi"), F.col("cuts"), "double")
    return segments_from_bounds(with_ext, bounds, carry=["request_id"])


def _requests(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    runs = jobs.runs_table(spark, tables_dir)
    reqs = jobs.table(spark, tables_dir, "analysis_requests")
    return validate(reqs, runs.columns), runs


def request_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every saved request with its validity and parsed cuts."""
    checked, _ = _requests(spark, tables_dir)
    return checked.select("request_id", "valid", "cuts")


def request_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Segments of every valid saved request."""
    checked, runs = _requests(spark, tables_dir)
    return request_segments_of(checked, runs)


def _speedup_answers(runs: DataFrame, reqs: DataFrame, segs: DataFrame) -> DataFrame:
    r = reqs.select("request_id", F.col("binding").alias("_bind"), "alg_1", "alg_2")
    ok = drop_failed(runs)
    a = ok.join(r, (ok.binding == r._bind) & (ok.algo == r.alg_1)).select(
        "request_id", "case_id", "x", "y")
    s = segs.select(F.col("request_id").alias("_r"), "seg_id", F.col("xstart").alias("_xs"),
                    F.col("xend").alias("_xe"))
    a = a.join(s, (F.col("request_id") == F.col("_r")) & (F.col("x") >= F.col("_xs"))
               & (F.col("x") < F.col("_xe"))).select("request_id", "case_id", "seg_id", "y")
    b = ok.join(r, (ok.binding == r._bind) & (ok.algo == r.alg_2)).select(
        "request_id", "case_id", "y")
    st = speedup.speedup_stats(a, b, ["request_id", "case_id"], ["request_id", "seg_id"])
    out = (segs.join(r, "request_id").join(st, ["request_id", "seg_id"], "left")
           .select("request_id", F.lit("speedup").alias("plot_type"), "seg_id", "xstart", "xend",
                   F.col("alg_1").alias("alg1"), F.col("alg_2").alias("alg2"),
                   "max_speedup", "min_speedup", "mean_speedup", "beat_count", "total_count"))
    return speedup.finish_stats(out)


def _best_answers(runs: DataFrame, reqs: DataFrame, segs: DataFrame) -> DataFrame:
    sel = F.broadcast(reqs.select("request_id", F.col("binding").alias("_bind"),
                                  F.explode(F.array_distinct("algs_select")).alias("_algo")))
    ok = drop_failed(runs).where(F.col("case_id").isNotNull())
    kept = ok.join(sel, (ok.binding == sel._bind) & (ok.algo == sel._algo)).drop(
        "_algo", "_bind", "binding")
    s = segs.select(F.col("request_id").alias("_r"), "seg_id", F.col("xstart").alias("_xs"),
                    F.col("xend").alias("_xe"))
    kept = kept.join(s, (F.col("request_id") == F.col("_r")) & (F.col("x") >= F.col("_xs"))
                     & (F.col("x") < F.col("_xe"))).drop("_r", "_xs", "_xe")
    scored = kept.where(F.col("y").isNotNull())
    key = F.struct((-F.col("y")).alias("neg_y"), F.col("ord").alias("ord"))
    win = scored.groupBy("request_id", "seg_id", "case_id").agg(
        F.min_by("algo", key).alias("best_algorithm"))
    counts = win.groupBy("request_id", "seg_id", F.col("best_algorithm").alias("algo")).agg(
        F.count(F.lit(1)).alias("best_count"))
    totals = win.groupBy("request_id", "seg_id").agg(F.count(F.lit(1)).alias("total_count"))
    return (counts.join(totals, ["request_id", "seg_id"]).join(segs, ["request_id", "seg_id"])
            .select("request_id", F.lit("perf").alias("plot_type"), "seg_id", "xstart", "xend",
                    "algo", "best_count", "total_count",
                    (F.col("best_count") / F.col("total_count")).alias("best_ratio")))


def _conform(df: DataFrame) -> DataFrame:
    present = set(df.columns)
    return df.select(*[(F.col(n) if n in present else F.lit(None)).cast(t).alias(n)
                       for n, t in ANSWER_COLUMNS])


def bound_for_bindings(table: DataFrame, bindings: list) -> DataFrame:
    """The runs table bound under every distinct column binding, from one scan.

    Each row becomes one row per binding (an exploded array of role structs),
    tagged with the binding id. Case and algorithm become strings and size and
    metric doubles, so that bindings naming columns of different types stack.
    """
    structs = []
    for i, b in enumerate(bindings):
        roles = Roles(case=b["mtx_key"], algo=b["strategy_key"], x=b["x_key"], y=b["y_key"],
                      failed=flag_name(b["drop_key"]), order=("batch_id", "row_no"))
        check_roles(table, roles)
        structs.append(F.struct(
            F.lit(i).cast("int").alias("binding"),
            quoted(roles.case).cast("string").alias("case_id"),
            quoted(roles.algo).cast("string").alias("algo"),
            quoted(roles.x).try_cast("double").alias("x"),
            clean_metric(quoted(roles.y)).alias("y"),
            (is_failed(quoted(roles.failed)) if roles.failed else F.lit(False)).alias("failed_run"),
            F.struct(quoted("batch_id").alias("batch_id"), quoted("row_no").alias("row_no")).alias("ord")))
    return table.select(F.explode(F.array(*structs)).alias("_r")).select("_r.*")


def answer_saved_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Speedup statistics for valid head-to-head requests and win share for best-of-N ones.

    One row per (request, segment) for head-to-head requests, empty segments
    included; one row per (request, segment, winning algorithm) for best-of-N.
    The runs are bound once per distinct column binding and stacked; every
    request then joins its binding's runs, so all requests go through one
    pairing plan and one winner plan.
    """
    checked, table = _requests(spark, tables_dir)
    valid = checked.where(F.col("valid")).withColumn(
        "drop_key", F.coalesce("drop_key", F.lit("")))
    # One row per (request, cut). Requests and segments are staged, so that Spark sees how small they are and
    # sends them to the runs instead of moving the runs under every binding.
    segs = staged(request_segments_of(checked, table))
    key_cols = ["mtx_key", "strategy_key", "x_key", "y_key", "drop_key"]
    bindings = valid.select(*key_cols).distinct().orderBy(*key_cols).collect()
    if not bindings:
        schema = ", ".join(f"{n} {t}" for n, t in ANSWER_COLUMNS)
        return spark.createDataFrame([], schema)
    ids = spark.createDataFrame(
        [(i, *[b[c] for c in key_cols]) for i, b in enumerate(bindings)],
        "binding int, " + ", ".join(f"{c} string" for c in key_cols))
    # One row per distinct binding of the saved requests, a handful of names.
    reqs = staged(valid.join(F.broadcast(ids), key_cols))
    runs = bound_for_bindings(table, bindings)
    speed = _speedup_answers(runs, reqs.where(F.col("plot_type") == "speedup"), segs)
    perf = _best_answers(runs, reqs.where(F.col("plot_type") == "perf"), segs)
    return _conform(speed).unionByName(_conform(perf))
