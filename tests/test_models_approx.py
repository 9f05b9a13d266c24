"""Models and approximate summaries against exact or brute-force answers."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
from pyspark.sql import functions as F
from runcompare.operators.roles import Roles, bind
from runcompare.plans import jobs

from .conftest import data_dir


def test_gflops_model_matches_least_squares(spark):
    folder = data_dir("sf0.01")
    got = {r.algo: r for r in jobs.gflops_model(spark, folder).collect()}
    t = spark.read.parquet(f"{folder}/perf_runs.parquet").toPandas()
    ok = (t.strategy.notna() & ~(t.failed.fillna(0) > 0) & (t.nnz > 0) & (t.nnz_per_row > 0)
          & np.isfinite(t.nnz_per_row) & (t.gflops_total_time > 0)
          & np.isfinite(t.gflops_total_time))
    for algo, g in t[ok].groupby("strategy"):
        if len(g) < 3:
            assert algo not in got
            continue
        a = np.column_stack([np.ones(len(g)), np.log(g.nnz.astype(float)), np.log(g.nnz_per_row)])
        coef, *_ = np.linalg.lstsq(a, np.log(g.gflops_total_time), rcond=None)
        r = got[algo]
        assert r.n == len(g)
        assert np.allclose([r.c0, r.c1, r.c2], coef, rtol=1e-6, atol=1e-8)


def test_classifier_beats_majority(spark):
    folder = data_dir("sf0.1")
    pred = jobs.best_strategy_classifier(spark, folder).collect()
    assert len(pred) >= 200
    kept, _ = jobs._kept(spark, folder, keep=("nnz_per_row",))
    from runcompare.operators import best
    win = best.winners_of(kept, carry=("x", "nnz_per_row"))
    train = win.where((F.col("best_run") % 5 != 0) & (F.col("best_x") > 0)
                      & (F.col("best_nnz_per_row") > 0))
    majority = Counter(r.best_algorithm for r in train.select("best_algorithm").collect())
    top = majority.most_common(1)[0][0]
    acc = sum(p.actual == p.predicted for p in pred) / len(pred)
    base = sum(p.actual == top for p in pred) / len(pred)
    assert acc >= base + 0.05, (acc, base)


def test_quantiles_within_rank_error(spark):
    folder = data_dir("sf0.01")
    q = {r.seg_id: r for r in jobs.approx_speedup_quantiles(spark, folder).collect()}
    runs = bind(jobs.runs_table(spark, folder), jobs.RUN_ROLES)
    from runcompare.operators import speedup
    from runcompare.operators.segments import assign
    pairs = assign(speedup.pairs(runs, jobs.ALG_A, jobs.ALG_B), jobs._segs(runs))
    by_seg: dict[int, list] = {}
    for r in pairs.where(F.col("speedup").isNotNull()).collect():
        by_seg.setdefault(r.seg_id, []).append(r.speedup)
    for seg_id, r in q.items():
        vals = sorted(by_seg.get(seg_id, []))
        assert r.n == len(vals)
        for qq, v in ((0.1, r.p10), (0.5, r.p50), (0.9, r.p90)):
            if not vals:
                assert v is None
                continue
            n = len(vals)
            lo = [i + 1 for i, x in enumerate(vals) if x == v]
            target = math.ceil(qq * n)
            assert lo and min(lo) <= target + 0.01 * n + 1 and max(lo) >= target - 0.01 * n - 1


def test_distinct_cases_within_five_percent(spark):
    folder = data_dir("sf0.01")
    got = {(r.seg_id, r.algo): r.cases for r in jobs.approx_distinct_cases(spark, folder).collect()}
    runs = bind(jobs.runs_table(spark, folder), jobs.RUN_ROLES)
    from runcompare.operators.segments import assign
    exact = (assign(runs, jobs._segs(runs)).where(F.col("algo").isNotNull() & F.col("case_id").isNotNull())
             .groupBy("seg_id", "algo").agg(F.countDistinct("case_id").alias("n")).collect())
    assert set(got) == {(r.seg_id, r.algo) for r in exact}
    for r in exact:
        assert abs(got[(r.seg_id, r.algo)] - r.n) <= 0.05 * r.n


def test_equal_count_cuts_positions(spark):
    folder = data_dir("sf0.01")
    cuts = jobs.equal_count_cuts(spark, folder).collect()
    vals = sorted(r.nnz for r in jobs.runs_table(spark, folder).select("nnz").collect()
                  if r.nnz is not None)
    n = len(vals)
    for r in cuts:
        pos = [i + 1 for i, v in enumerate(vals) if v == r.cut]
        assert pos and min(pos) <= r.q * n + 0.01 * n and max(pos) >= r.q * n - 0.01 * n


def test_sample_size_per_algorithm(spark):
    folder = data_dir("sf0.1")
    series = Counter(r.algo for r in jobs.performance_series(spark, folder).select("algo").collect())
    sample = Counter(r.algo for r in jobs.performance_series_sample(spark, folder).select("algo").collect())
    for algo, n in series.items():
        assert abs(sample.get(algo, 0) - 0.01 * n) <= 4 * math.sqrt(0.0099 * n) + 1


def test_portfolio_is_greedy(spark):
    folder = data_dir("sf0.01")
    steps = jobs.greedy_algorithm_portfolio(spark, folder).orderBy("step").collect()
    assert 1 <= len(steps) <= 5
    covered = [s.covered for s in steps]
    assert covered == sorted(covered) and len(set(s.algo for s in steps)) == len(steps)


def test_portfolio_matches_python_greedy(spark):
    """The chosen labels and coverage equal a plain greedy set cover over the collected tops."""
    folder = data_dir("sf0.01")
    got = [(r.step, r.algo, r.covered)
           for r in jobs.greedy_algorithm_portfolio(spark, folder).orderBy("step").collect()]
    kept, _ = jobs._kept(spark, folder, algos=None)
    scored = kept.where(F.col("y").isNotNull()).select("seg_id", "case_id", "algo", "y").collect()
    top: dict = {}
    for r in scored:
        g = (r.seg_id, r.case_id)
        top[g] = max(top.get(g, r.y), r.y)
    reach: dict[str, set] = {}
    for r in scored:
        if r.y == top[(r.seg_id, r.case_id)]:
            reach.setdefault(r.algo, set()).add((r.seg_id, r.case_id))
    covered: set = set()
    want = []
    for step in range(1, 6):
        gains = {a: len(gs - covered) for a, gs in reach.items()
                 if a not in [w[1] for w in want]}
        if not gains or max(gains.values()) == 0:
            break
        best_gain = max(gains.values())
        algo = min(a for a, v in gains.items() if v == best_gain)
        covered |= reach[algo]
        want.append((step, algo, len(covered)))
    assert got == want
