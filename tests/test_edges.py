"""Edge rules of segments, pairing, speedup, band and winners."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from runcompare.functions.columns import parse_cut_text
from runcompare.operators import best, speedup
from runcompare.operators.roles import Roles, bind, list_algorithms
from runcompare.operators.segments import assign, segments

SCHEMA = "ord long, case_id string, algo string, x long, y double, failed long"
ROLES = Roles(case="case_id", algo="algo", x="x", y="y", failed="failed", order=("ord",), run="ord")


def runs_of(spark, rows):
    return bind(spark.createDataFrame(rows, SCHEMA), ROLES)


def golden(spark):
    from .test_golden import ROWS
    return runs_of(spark, ROWS)


def test_repeated_and_outer_cuts(spark):
    runs = golden(spark)
    segs = segments(runs, [5, 10, 100, 100, 9000])
    got = [(r.xstart, r.xend) for r in segs.orderBy("seg_id").collect()]
    assert got == [(5, 10), (10, 10), (10, 100), (100, 100), (100, 5001), (5001, 9000)]
    st = speedup.segment_stats(runs, "A", "B", segs, True).orderBy("seg_id").collect()
    assert [r.total_count for r in st] == [0, 0, 2, 0, 2, 0]


def test_no_cuts_and_empty_table(spark):
    assert [(r.xstart, r.xend) for r in segments(golden(spark), []).collect()] == [(10, 5001)]
    empty = runs_of(spark, [])
    assert segments(empty, []).count() == 0
    assert [(r.xstart, r.xend) for r in segments(empty, [5, 7]).collect()] == [(5, 7)]


def test_cut_text(spark):
    texts = [("100; 2.5 -5 1e6 abc 1,000",), ("１００００ 100000",),
             (None,), ("",), ("10000\t100000\n1000000",)]
    df = spark.createDataFrame(texts, "t string")
    got = [r.c for r in df.select(parse_cut_text(F.col("t")).alias("c")).collect()]
    assert got == [[100, 1, 0], [10000, 100000], [], [], [10000, 100000, 1000000]]


def test_nan_metric_and_zero_denominator(spark):
    rows = [(1, "c", "A", 1, 2.0, 0), (2, "c", "B", 1, 1.0, 0), (3, "d", "A", 1, float("nan"), 0),
            (4, "d", "B", 1, 1.0, 0)]
    st = speedup.range_summary(runs_of(spark, rows), "A", "B", 0, 10).collect()[0]
    assert (st.max_speedup, st.min_speedup, st.mean_speedup) == (2.0, 2.0, 2.0)
    assert (st.beat_count, st.total_count) == (1, 2)
    rows = [(1, "c", "A", 1, 3.0, 0), (2, "c", "B", 1, 0.0, 0), (3, "d", "A", 1, 0.0, 0),
            (4, "d", "B", 1, 0.0, 0), (5, "e", "A", 1, 1.0, 0), (6, "e", "B", 1, 2.0, 0)]
    runs = runs_of(spark, rows)
    sp = sorted((r.speedup for r in speedup.pairs(runs, "A", "B").collect()),
                key=lambda v: (v is None, v))
    assert sp == [0.5, math.inf, None]
    st = speedup.range_summary(runs, "A", "B", 0, 10).collect()[0]
    assert st.max_speedup == math.inf and st.mean_speedup == math.inf
    assert (st.beat_count, st.total_count) == (1, 3)


def test_many_to_many_and_a_size(spark):
    rows = [(1, "c", "A", 10, 2.0, 0), (2, "c", "A", 10, 4.0, 0), (3, "c", "B", 500, 1.0, 0),
            (4, "c", "B", 500, 2.0, 0)]
    runs = runs_of(spark, rows)
    p = speedup.pairs(runs, "A", "B").collect()
    assert sorted(r.speedup for r in p) == [1.0, 2.0, 2.0, 4.0]
    assert {r.x for r in p} == {10}
    assert speedup.range_summary(runs, "A", "B", 0, 100).collect()[0].mean_speedup == 2.25


def test_null_cases_pair_but_never_win(spark):
    rows = [(1, None, "A", 10, 2.0, 0), (2, None, "B", 10, 1.0, 0)]
    runs = runs_of(spark, rows)
    assert speedup.pairs(runs, "A", "B").count() == 1
    st = speedup.range_summary(runs, "A", "B", 0, 100).collect()[0]
    assert st.total_count == 1
    segs = segments(runs, [])
    assert best.winners(runs, segs, ["A", "B"]).count() == 0


def test_band_rules(spark):
    df = spark.createDataFrame([(0.0,), (3.0,), (0.5,), (-2.0,), (None,)], "speedup double")
    got = [(r.upper, r.lower) for r in speedup.band(df).collect()]
    assert got == [(1.0, 1.0), (3.0, 1.0), (1.0, 0.5), (1.0, -2.0), (1.0, None)]


def test_winner_per_segment_and_ties(spark):
    rows = [(1, "c", "A", 10, 1.0, 0), (2, "c", "B", 500, 1.0, 0)]
    runs = runs_of(spark, rows)
    w = {r.seg_id: r.best_algorithm
         for r in best.winners(runs, segments(runs, [100]), ["A", "B"]).collect()}
    assert w == {0: "A", 1: "B"}
    rows = [(1, "c", "A", 10, None, 0), (2, "c", "B", 10, 1.0, 0)]
    runs = runs_of(spark, rows)
    assert [r.best_algorithm for r in best.winners(runs, segments(runs, []), ["A", "B"]).collect()] == ["B"]
    rows = [(1, "c", "A", 10, None, 0), (2, "c", "B", 10, None, 0)]
    runs = runs_of(spark, rows)
    segs = segments(runs, [])
    assert best.winners(runs, segs, ["A", "B"]).count() == 0
    kept = best.kept_runs(runs, segs, ["A", "B"])
    assert best.coverage(kept, segs, 2).collect()[0].case_count == 1


def test_incomplete_uses_row_count(spark):
    rows = [(1, "c", "A", 10, 1.0, 0), (2, "c", "A", 10, 2.0, 0), (3, "c", "B", 10, 1.0, 0)]
    runs = runs_of(spark, rows)
    segs = segments(runs, [])
    cov = best.coverage(best.kept_runs(runs, segs, ["A", "B", "C"]), segs, 3).collect()[0]
    assert (cov.case_count, cov.incomplete_count) == (1, 0)


def test_win_share_skips_segments_without_winners(spark):
    runs = golden(spark)
    segs = segments(runs, [100, 1000])
    share = best.win_share(best.winners(runs, segs, ["A", "B"]), segs).collect()
    assert {r.seg_id for r in share} == {0, 1}


def test_algorithm_list_limit_and_order(spark):
    labels = [f"a{i:02d}" for i in range(40)] + ["B", None]
    df = spark.createDataFrame([(i, "c", lab, 1, 1.0, 0) for i, lab in enumerate(labels)], SCHEMA)
    got = list_algorithms(bind(df, ROLES), 32).orderBy("rank").collect()
    assert len(got) == 32 and got[0].algo == "B" and got[1].algo == "a00"
    assert [r.rank for r in got] == list(range(1, 33))


def test_assign_half_open(spark):
    runs = golden(spark)
    segs = segments(runs, [100])
    got = {r.x: r.seg_id for r in assign(runs, segs).collect()}
    assert got[100] == 1 and got[50] == 0 and got[5000] == 1
