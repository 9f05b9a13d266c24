"""A small hand-checked runs table: ties, a size on a boundary, failed winners, a zero speedup."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from runcompare.operators import best, speedup
from runcompare.operators.roles import Roles, bind
from runcompare.operators.segments import segments

ROWS = [
    (1, "m1", "A", 10, 4.0, 0), (2, "m1", "B", 10, 2.0, 0), (3, "m1", "C", 10, 1.0, 0),
    (4, "m2", "B", 50, 3.0, 0), (5, "m2", "A", 50, 3.0, 0), (6, "m2", "C", 50, 1.0, 0),
    (7, "m3", "A", 100, 1.0, 0), (8, "m3", "B", 100, 4.0, 0), (9, "m3", "C", 100, 8.0, 1),
    (10, "m4", "A", 500, 9.0, 1), (11, "m4", "B", 500, 3.0, 0), (12, "m4", "C", 500, 6.0, 0),
    (13, "m5", "A", 800, 0.0, 0), (14, "m5", "B", 800, 5.0, 0), (15, "m6", "C", 5000, 7.0, 0),
]
SCHEMA = "ord long, case_id string, algo string, x long, y double, failed long"
ROLES = Roles(case="case_id", algo="algo", x="x", y="y", failed="failed", order=("ord",), run="ord")
NO_FLAG = Roles(case="case_id", algo="algo", x="x", y="y", order=("ord",), run="ord")


@pytest.fixture(scope="module")
def table(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


def test_boundaries(table):
    segs = segments(bind(table, ROLES), [100, 1000]).orderBy("seg_id").collect()
    assert [(r.seg_id, r.xstart, r.xend) for r in segs] == [(0, 10, 100), (1, 100, 1000),
                                                           (2, 1000, 5001)]


def _stats(table, roles, use_flag):
    runs = bind(table, roles)
    out = speedup.segment_stats(runs, "A", "B", segments(runs, [100, 1000]), use_flag)
    return {r.seg_id: r for r in out.collect()}


def test_speedup_statistics_with_flag(table):
    s = _stats(table, ROLES, True)
    assert (s[0].max_speedup, s[0].min_speedup, s[0].mean_speedup) == (2.0, 1.0, 1.5)
    assert (s[0].beat_count, s[0].total_count, s[0].beat_ratio) == (2, 2, 1.0)
    assert (s[1].max_speedup, s[1].min_speedup, s[1].mean_speedup) == (0.25, 0.0, 0.125)
    assert (s[1].beat_count, s[1].total_count, s[1].beat_ratio) == (0, 2, 0.0)
    assert s[2].max_speedup is None and s[2].mean_speedup is None
    assert (s[2].beat_count, s[2].total_count, s[2].beat_ratio) == (0, 0, 0.0)


def test_speedup_statistics_without_flag(table):
    s = _stats(table, NO_FLAG, False)
    assert (s[1].max_speedup, s[1].min_speedup) == (3.0, 0.0)
    assert math.isclose(s[1].mean_speedup, 1.0833333333333333)
    assert (s[1].beat_count, s[1].total_count) == (1, 3)
    assert math.isclose(s[1].beat_ratio, 1 / 3)


def test_winners_coverage_and_share(table):
    runs = bind(table, ROLES)
    segs = segments(runs, [100, 1000])
    kept = best.kept_runs(runs, segs, ["A", "B", "C"], True)
    win = {(r.seg_id, r.case_id): (r.best_algorithm, r.best_y)
           for r in best.winners_of(kept).collect()}
    assert win == {(0, "m1"): ("A", 4.0), (0, "m2"): ("B", 3.0), (1, "m3"): ("B", 4.0),
                   (1, "m4"): ("C", 6.0), (1, "m5"): ("B", 5.0), (2, "m6"): ("C", 7.0)}
    cov = {r.seg_id: (r.case_count, r.incomplete_count)
           for r in best.coverage(kept, segs, 3).collect()}
    assert cov == {0: (2, 0), 1: (3, 3), 2: (1, 1)}
    share = {(r.seg_id, r.algo): (r.best_count, r.total_count, r.best_ratio)
             for r in best.win_share(best.winners_of(kept), segs).collect()}
    assert share[(0, "A")] == (1, 2, 0.5) and share[(0, "B")] == (1, 2, 0.5)
    assert share[(1, "B")][:2] == (2, 3) and math.isclose(share[(1, "B")][2], 2 / 3)
    assert share[(2, "C")] == (1, 1, 1.0)
    assert len(share) == 5


def test_band_and_outline(table):
    runs = bind(table, ROLES)
    b = speedup.band(speedup.pairs(runs, "A", "B", True))
    got = sorted((r.x, r.upper, r.lower) for r in b.collect())
    assert got == [(10, 2.0, 1.0), (50, 1.0, 1.0), (100, 1.0, 0.25), (800, 1.0, 1.0)]
    out = speedup.outline(b).orderBy("pos").collect()
    assert [r.x for r in out] == [10, 50, 100, 800, 800, 100, 50, 10]
    assert [r.value for r in out] == [2.0, 1.0, 1.0, 1.0, 1.0, 0.25, 1.0, 1.0]
    assert [r.side for r in out] == [0] * 4 + [1] * 4


def test_series(table):
    runs = bind(table, ROLES)
    got = sorted(r.run for r in best.series(runs, ["A", "C"], True).collect())
    assert got == [1, 3, 5, 6, 7, 12, 13, 15]


def test_missing_role_column_is_named(table):
    with pytest.raises(ValueError, match="'Y'"):
        bind(table, Roles(case="case_id", algo="algo", x="x", y="Y"))


def test_role_names_are_exact(table):
    renamed = table.withColumnRenamed("case_id", "Case_ID")
    with pytest.raises(ValueError, match="'case_id'"):
        bind(renamed, ROLES)
    assert bind(renamed, Roles(case="Case_ID", algo="algo", x="x", y="y")).count() == 15


def test_awkward_headers_bind(spark):
    df = spark.createDataFrame([("m", "A", 1, 2.0, 0.5)],
                               "`a.b` string, strategy string, nnz long, "
                               "`GFLOPS(total_time)` double, `nnz/row` double")
    r = bind(df, Roles(case="a.b", algo="strategy", x="nnz", y="GFLOPS(total_time)"),
             keep=["nnz/row"]).collect()[0]
    assert (r.case_id, r.y, r["nnz/row"]) == ("m", 2.0, 0.5)


def test_flag_values(spark):
    rows = [(1, 1.0), (2, 0.5), (3, 0.0), (4, -1.0), (5, None), (6, float("nan"))]
    df = spark.createDataFrame(rows, "id long, f double").withColumn("c", F.lit("m"))
    r = bind(df, Roles(case="c", algo="c", x="id", y="f", failed="f"))
    assert sorted(x.x for x in r.where("failed_run").collect()) == [1, 2]
    bools = spark.createDataFrame([(1, True), (2, False)], "id long, f boolean")
    rb = bind(bools.withColumn("c", F.lit("m")).withColumn("y", F.lit(1.0)),
              Roles(case="c", algo="c", x="id", y="y", failed="f"))
    assert [x.x for x in rb.where("failed_run").collect()] == [1]
