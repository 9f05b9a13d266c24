"""The pair-free statistics equal an explicit aggregation over every pair.

Random small tables mix positive, negative, zero, infinite, NaN and NULL
metrics, repeated values, NULL cases and many runs per case; the expected answer is
the pair join aggregated directly.
"""

from __future__ import annotations

import math
import random
from collections import defaultdict

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from runcompare.operators import dominance, median, speedup
from runcompare.operators.roles import Roles, bind
from runcompare.operators.segments import segments

SCHEMA = "ord long, case_id string, algo string, x long, y double, failed long"
ROLES = Roles(case="case_id", algo="algo", x="x", y="y", failed="failed", order=("ord",), run="ord")

metric = st.sampled_from([1.0, 2.0, 0.5, 3.0, 0.0, -1.0, -2.0, math.inf, -math.inf,
                          math.nan, None, 2.0, 1.0])
row = st.tuples(st.sampled_from(["c1", "c2", "c3", None]), st.sampled_from(["A", "B", "C"]),
                st.sampled_from([5, 50, 500, None]), metric, st.sampled_from([0, 0, 1, None]))


def brute(pairs):
    s = pairs.select("seg_id", "speedup")
    return s.groupBy("seg_id").agg(
        F.max("speedup").alias("max_speedup"), F.min("speedup").alias("min_speedup"),
        F.nanvl(F.avg("speedup"), F.lit(None).cast("double")).alias("mean_speedup"),
        F.count_if(F.col("speedup") >= 1).alias("beat_count"),
        F.count(F.lit(1)).alias("total_count"))


def close(a, b):
    if a is None or b is None:
        return a is None and b is None
    if math.isinf(a) or math.isinf(b):
        return a == b
    return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)


@settings(max_examples=25, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(row, min_size=1, max_size=40))
def test_pair_free_equals_pairs(spark, rows):
    data = [(i, *r) for i, r in enumerate(rows)]
    runs = bind(spark.createDataFrame(data, SCHEMA), ROLES)
    segs = segments(runs, [20, 200])
    got = {r.seg_id: r for r in
           speedup.segment_stats(runs, "A", "B", segs).collect()}
    from runcompare.operators.segments import assign
    want = {r.seg_id: r for r in brute(assign(speedup.pairs(runs, "A", "B"), segs)).collect()}
    for seg_id, g in got.items():
        w = want.get(seg_id)
        if w is None:
            assert g.total_count == 0 and g.max_speedup is None
            continue
        assert (g.beat_count, g.total_count) == (w.beat_count, w.total_count)
        assert close(g.max_speedup, w.max_speedup), (g, w)
        assert close(g.min_speedup, w.min_speedup), (g, w)
        assert close(g.mean_speedup, w.mean_speedup), (g, w)


@settings(max_examples=10, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(row, min_size=1, max_size=30))
def test_all_label_pairs_equal_single_pairs(spark, rows):
    data = [(i, *r) for i, r in enumerate(rows)]
    runs = bind(spark.createDataFrame(data, SCHEMA), ROLES).where(F.col("algo").isNotNull())
    ok = runs.where(~F.col("failed_run"))
    a_side = ok.select("case_id", F.col("algo").alias("alg1"), "y")
    b_side = ok.select("case_id", F.col("algo").alias("alg2"), "y")
    allp = {(r.alg1, r.alg2): r for r in speedup.speedup_stats(
        a_side, b_side, ["case_id"], ["alg1"], ["alg2"], exclude_equal=("alg1", "alg2")).collect()}
    for (a, b), r in allp.items():
        assert a != b
        one = speedup.speedup_stats(ok.where(F.col("algo") == a).select("case_id", "y"),
                                    ok.where(F.col("algo") == b).select("case_id", "y"),
                                    ["case_id"]).collect()[0]
        assert (r.beat_count, r.total_count) == (one.beat_count, one.total_count)
        assert close(r.max_speedup, one.max_speedup) and close(r.min_speedup, one.min_speedup)


def test_one_large_case_equals_pairs(spark):
    """A case with thousands of close values on both sides, as a smoke test rerun in every batch has."""
    chance = random.Random(2)
    runs = [("c", side, chance.choice([1, -1]) * chance.lognormvariate(0, 0.01)) for side in "ab" for _ in range(1500)]
    a, b = ([(c, y) for c, s, y in runs if s == side] for side in "ab")
    frame = lambda rows: spark.createDataFrame(rows, "case_id string, y double")
    got = speedup.speedup_stats(frame(a), frame(b), ["case_id"]).first()
    assert got.total_count == 1500 ** 2
    assert got.beat_count == sum(x / y >= 1 for _, x in a for _, y in b)


def _speedups(a, b):
    for x in a:
        for y in b:
            if x is None or y is None or math.isinf(x) and math.isinf(y) or x == y == 0:
                continue
            yield x / y if y else math.copysign(math.inf, x)


@pytest.mark.parametrize("few", [3, 100_000])
def test_median_equals_sorted_pairs(spark, monkeypatch, few):
    """Also with a search down to three pairs."""
    monkeypatch.setattr(median, "FEW_PAIRS", few)
    chance = random.Random(9)
    values = {"plain": lambda: chance.lognormvariate(0, 1), "signs": lambda: chance.choice([-2.0, -0.5, 0.1, 3.0, 7.0]),
              "odd": lambda: chance.choice([0.0, math.inf, -math.inf, 1.0, -1.0, None]), "zero": lambda: 0.0,
              "ties": lambda: float(chance.randint(1, 4)), "below": lambda: -chance.random(), "ends": lambda: chance.choice([1e-300, 1e200, 2.0])}
    rows = [(g, f"c{chance.randint(0, 3)}", s, f()) for g, f in values.items() for s in "ab" for _ in range(40)]
    rows += [("one", "c", "a", 3.0), ("one", "c", "b", 2.0), ("alone", "c", "a", 3.0)]
    rows = [(g, c, s, -y if g == "below" and s == "a" else y) for g, c, s, y in rows]
    frame = spark.createDataFrame(rows, "host string, case_id string, side string, y double")
    got = {r.host: r.median_speedup for r in median.median_speedup(
        frame.where("side = 'a'").drop("side"), frame.where("side = 'b'").drop("side"), ["case_id", "host"], ["host"]).collect()}
    sides = defaultdict(list)
    for g, c, s, y in rows:
        sides[g, c, s].append(y)
    for host in [*values, "one"]:
        found = sorted(x for c in ("c", "c0", "c1", "c2", "c3") for x in _speedups(sides[host, c, "a"], sides[host, c, "b"]))
        assert close(got[host], found[(len(found) - 1) // 2] if found else None), host
    assert got.get("alone") is None


@pytest.mark.parametrize("seed", range(3))
def test_top_speedups_equal_sorted_pairs(spark, seed):
    """Few and many runs of a case, zeros, infinities and repeated rows."""
    chance = random.Random(seed)
    odd = [0.0, -0.0, math.inf, -math.inf, None, math.nan, 1.0, -1.0]
    draw = {"c1": lambda: chance.choice(odd), "c2": lambda: -chance.random(), "c3": lambda: chance.lognormvariate(0, 1),
            "c4": lambda: 0.0, None: lambda: chance.choice([1.0, 2.0, -3.0])}
    cases = list(draw)[seed:seed + 3]
    rows = [(i, case, chance.choice("AB"), chance.choice([5, 50, 500]), draw[case](), chance.choice([0, 0, 0, 1]))
            for i, case in enumerate(cases * 60)]
    runs = bind(spark.createDataFrame(rows + rows[:20], SCHEMA).repartition(3), ROLES)
    segs = segments(runs, [20, 200])
    got = [tuple(r) for r in speedup.top_speedups(runs, "A", "B", segs, 4).orderBy("seg_id", "rank").collect()]
    pairs = speedup.pairs(runs, "A", "B").where("speedup IS NOT NULL").collect()
    want = []
    for seg_id, (low, high) in enumerate([(5, 20), (20, 200), (200, 501)]):
        inside = sorted((-p.speedup, p.run_a, p.run_b, p.case_id or "", p.x) for p in pairs if low <= p.x < high)[:4]
        want += [(seg_id, rank, case or None, x, -s, a, b) for rank, (s, a, b, case, x) in enumerate(inside, 1)]
    assert got == want


def test_group_pairs_of_a_key_in_many_tasks(spark):
    """Most rows belong to one key, which is spread over several tasks; the others have few rows or none on a side."""
    chance = random.Random(5)
    rows = [(chance.choice(["big"] * 9 + ["small", "other", None]), chance.choice("ABC"), float(chance.randint(1, 300)),
             chance.randint(1, 3)) for _ in range(3000)]
    frame = spark.createDataFrame(rows, "case_id string, algo string, y double, w long")
    a, b = frame.where("algo != 'C'").withColumnRenamed("algo", "first"), frame.withColumnRenamed("algo", "second")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "70")
    try:
        got = {(r["first"], r["second"]): r.pairs for r in
               dominance.count_group_pairs(a, b, ["case_id"], ["first"], ["second"]).collect()}
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    sides = defaultdict(list)
    for case, algo, y, w in rows:
        sides[case, algo].append((y, w))
    assert got == {(x, z): sum(w * v for case in ("big", "small", "other", None) for y, w in sides[case, x]
                               for u, v in sides[case, z] if u <= y) for x in "AB" for z in "ABC"}


def test_all_label_pairs_move_no_run_once_per_label(spark):
    """Twenty labels of every case: fewer rows are moved between tasks than one for each run and other label."""
    runs = spark.range(20_000).selectExpr("concat('c', id % 500) as case_id", "concat('a', id div 500 % 20) as algo",
                                          "1 + rand(3) as y").localCheckpoint()
    a, b = runs.withColumnRenamed("algo", "alg1"), runs.withColumnRenamed("algo", "alg2")
    stats = speedup.speedup_stats(a, b, ["case_id"], ["alg1"], ["alg2"], exclude_equal=("alg1", "alg2"))
    assert stats.count() == 20 * 19
    stats.collect()
    assert _rows_moved(stats) < 19 * 20_000


def _rows_moved(frame):
    """Rows written by all shuffles of a frame that has been collected."""
    def walk(node):
        name = node.getClass().getSimpleName()
        if name == "AdaptiveSparkPlanExec":
            yield from walk(node.executedPlan())
        elif name.endswith("QueryStageExec"):
            yield from walk(node.plan())
        else:
            if name == "ShuffleExchangeExec":
                yield node.metrics().apply("shuffleRecordsWritten").value()
            for i in range(node.children().size()):
                yield from walk(node.children().apply(i))
    return sum(walk(frame._jdf.queryExecution().executedPlan()))
