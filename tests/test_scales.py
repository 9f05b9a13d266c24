"""Host factors, ratings and switch points equal plain solutions of the same problem, on made-up runs."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict
from itertools import combinations, combinations_with_replacement, product

import numpy as np
import pytest

from runcompare.operators import scales, switch_points
from runcompare.plans import jobs, output
from tests.compare import same_rows

RUNS = ("run_id long, batch_id long, row_no long, host string, csr_mtx string, strategy string, nnz long, "
        "nnz_per_row double, gflops_total_time double, failed long")


def _tables(spark, folder, rows):
    """A folder with a runs table; ``rows`` lack the first three columns."""
    rows = [(i, i // 7, i % 7, *r) for i, r in enumerate(rows)]
    rows += rows[:5]
    spark.createDataFrame(rows, RUNS).repartition(4).write.parquet(f"{folder}/perf_runs.parquet")
    return str(folder)


def test_host_factors_equal_least_squares(spark, tmp_path, monkeypatch):
    """Two groups of hosts without common work, one host alone, and runs that do not count."""
    chance = random.Random(3)
    speed = {"b1": 1.0, "a2": 2.0, "c3": 0.5, "z1": 1.0, "y2": 3.0, "alone": 1.0}
    shop = {"b1": "m", "a2": "m", "c3": "m", "z1": "n", "y2": "n", "alone": "o"}
    rows = [(h, f"{shop[h]}{chance.randint(0, 3)}", chance.choice("PQ"), 10, 1.0, speed[h] * chance.lognormvariate(0, 0.2), 0)
            for h in speed for _ in range(20)]
    rows += [("b1", "m1", "P", 10, 1.0, y, f) for y, f in ((math.nan, 0), (math.inf, 0), (-1.0, 0), (None, 0), (9.0, 1))]
    rows += [(None, "m1", "P", 10, 1.0, 5.0, 0), ("unseen", None, "P", 10, 1.0, 5.0, 0), ("b1", "m1", None, 10, 1.0, 5.0, None)]
    written = {}
    write = output.write_tables
    monkeypatch.setattr(jobs, "write_tables", lambda *a: written.setdefault("paths", write(*a)))
    folder = _tables(spark, tmp_path, rows)
    got = {r.host: r for r in jobs.host_speed_factors(spark, folder).collect()}

    used = [r for r in rows if r[0] in speed and r[1] and r[2] and not r[6] and r[5] and 0 < r[5] < math.inf]
    names = sorted(speed)
    work = sorted({r[1:3] for r in used})
    equations = np.zeros((len(used), len(work) + len(names)))
    for i, r in enumerate(used):
        equations[i, work.index(r[1:3])] = equations[i, len(work) + names.index(r[0])] = 1
    effect = dict(zip(names, np.linalg.lstsq(equations, np.log([r[5] for r in used]))[0][len(work):]))
    groups = {"a2": ["a2", "b1", "c3"], "y2": ["y2", "z1"], "alone": ["alone"]}
    assert set(got) == set(speed)
    for smallest, hosts in groups.items():
        mean = sum(effect[h] for h in hosts) / len(hosts)
        for h in hosts:
            assert got[h].host_group == smallest and got[h].run_count == sum(r[0] == h for r in used)
            assert math.isclose(got[h].factor, math.exp(effect[h] - mean), rel_tol=1e-9)
    assert got["alone"].factor == 1

    before = spark.read.parquet(f"{folder}/perf_runs.parquet").collect()
    after = spark.read.parquet(written["paths"]["runs"]).collect()
    factor = {h: r.factor for h, r in got.items()}
    wanted = [(*r[:8], r[8] and r[8] / factor.get(r.host, 1), r[9]) for r in before]
    same, why = same_rows([tuple(r) for r in after], wanted)
    assert same, why


def test_too_many_names_are_refused(spark, monkeypatch):
    monkeypatch.setattr(scales, "LARGEST", 2)
    runs = spark.createDataFrame([("c", a, 1.0) for a in "PQR"], "case_id string, algo string, y double")
    with pytest.raises(ValueError, match="more than 2 names"):
        scales.ratings(runs)


def test_ratings_are_the_most_likely(spark, tmp_path):
    chance = random.Random(4)
    ability = {"A": 3, "B": 2, "C": 2, "D": 1, "far": 1, "further": 2}
    rows = []
    for case in range(60):
        field = ["far", "further"] if case % 5 == 0 else chance.sample("ABCD", chance.randint(1, 4))
        rows += [("h", f"m{case}", a, 10, 1.0, float(chance.randint(0, 3) * ability[a]), 0) for a in field for _ in range(2)]
    rows += [("h", "own", "lonely", 10, 1.0, 2.0, None), ("h", "m1", "failed", 10, 1.0, 99.0, 1), ("h", "m1", "nan", 10, 1.0, math.nan, 0),
             ("h", "top", "A", 10, 1.0, math.inf, 0), ("h", "top", "B", 10, 1.0, math.inf, 0), ("h", None, "A", 10, 1.0, 1.0, 0)]
    got = {r.algo: r for r in jobs.algorithm_ratings(spark, _tables(spark, tmp_path, rows)).collect()}

    top = defaultdict(dict)
    for _, case, algo, _, _, y, failed in rows:
        if case and not failed and not math.isnan(y):
            top[case][algo] = max(y, top[case].get(algo, -math.inf))
    wins, matches = Counter(), Counter()
    for field in top.values():
        for a, b in combinations(sorted(field), 2):
            matches[a, b] += 1
            matches[b, a] += 1
            wins[a] += (field[a] > field[b]) + (field[a] == field[b]) / 2
            wins[b] += (field[b] > field[a]) + (field[a] == field[b]) / 2
    assert set(got) == {*ability, "lonely"}
    strength = {a: r.strength for a, r in got.items()}
    for a, r in got.items():
        assert r.win_count == wins[a] and r.match_count == sum(n for (one, _), n in matches.items() if one == a)
        # At the most likely strengths everyone wins as often as expected.
        expected = sum(n * strength[a] / (strength[a] + strength[b]) for (one, b), n in matches.items() if one == a)
        assert math.isclose(expected + 2 * strength[a] / (strength[a] + 1), wins[a] + 1, rel_tol=1e-9)
    assert strength["lonely"] == 1


def _most_won(cases, algos, most):
    """All divisions of few sizes, tried one by one: most cases won, and the fewest ranges that reach it."""
    sizes = sorted({x for x, _ in cases})
    best = (0, 0)
    for n in range(1, most + 1):
        for cuts in combinations_with_replacement(range(len(sizes) + 1), n - 1):
            ends = [0, *cuts, len(sizes)]
            won = sum(max(sum(x in sizes[low:high] and a == algo for x, a in cases) for algo in algos)
                      for low, high in zip(ends, ends[1:]))
            best = max(best, (won, -n))
    return best


@pytest.mark.parametrize("seed", range(4))
def test_switch_points_equal_all_divisions(spark, seed):
    chance = random.Random(seed)
    cases = [(float(chance.randint(-3, 5)), chance.choice("PQR")) for _ in range(25)]
    rows = sorted(switch_points.switch_points(spark.createDataFrame(cases, "x double, algo string").repartition(3),
                                              ["P", "Q", "R"], 3).collect())
    won, ranges = _most_won(cases, "PQR", 3)
    assert (rows[0].most_won, len(rows)) == (won, -ranges) and sum(r.won_count for r in rows) == won
    assert [r.range_id for r in rows] == list(range(len(rows)))
    for r in rows:
        inside = [(x, a) for x, a in cases if r.x_first <= x <= r.x_last]
        assert (r.case_count, r.won_count) == (len(inside), sum(a == r.algo for _, a in inside))
        assert {r.x_first, r.x_last} <= {x for x, _ in inside}
    assert sum(r.case_count for r in rows) == len(cases)


def test_stretches_join_to_the_whole():
    """Summaries of any pieces join to that of all rows."""
    chance = np.random.default_rng(5)
    won = chance.integers(0, 4, (40, 3))
    x = np.arange(40.0)
    whole = {k: v[0] for k, v in switch_points.summarise(x, won, 4).items()}
    for cut, other in product((1, 13, 39), (1, 20)):
        parts = [s for s in np.split(np.arange(40), sorted({cut, other})) if len(s)]
        joined = {}
        for p in parts:
            joined = switch_points.join(joined, switch_points.summarise(x[p], won[p], 4), 4)
        assert max(v[0] for v in joined.values()) == max(whole.values())
        assert all(joined[k][0] >= v for k, v in whole.items() if k in joined)


def test_no_cases_give_no_ranges(spark):
    assert switch_points.switch_points(spark.createDataFrame([], "x double, algo string"), ["P"]).collect() == []
