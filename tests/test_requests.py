"""Saved requests: validity, cut parsing against a plain Python reading, and segments."""

from __future__ import annotations

import re

from runcompare.plans import requests

from .conftest import data_dir


def python_cuts(text):
    if text is None:
        return []
    out = []
    for tok in re.split(r"[;,\s]+", text):
        if tok and tok.isdecimal():
            out.append(int(tok))
    return out


def test_cut_text_matches_python(spark):
    folder = data_dir("sf0.01")
    got = {r.request_id: r.cuts for r in requests.request_validation(spark, folder).collect()}
    texts = spark.read.parquet(f"{folder}/analysis_requests.parquet").select(
        "request_id", "segment_text").collect()
    for r in texts:
        assert got[r.request_id] == python_cuts(r.segment_text), r.segment_text


def test_validity_rules(spark):
    folder = data_dir("odd")
    runs_cols = set(spark.read.parquet(f"{folder}/perf_runs.parquet").columns)
    reqs = {r.request_id: r for r in spark.read.parquet(f"{folder}/analysis_requests.parquet").collect()}
    got = {r.request_id: r.valid for r in requests.request_validation(spark, folder).collect()}
    for rid, r in reqs.items():
        cols_ok = all(k in runs_cols for k in (r.mtx_key, r.strategy_key, r.x_key, r.y_key))
        flag_ok = r.drop_key in (None, "", "default") or r.drop_key in runs_cols
        kind_ok = ((r.plot_type == "speedup" and r.alg_1 is not None and r.alg_2 is not None)
                   or (r.plot_type == "perf" and r.algs_select is not None
                       and len(r.algs_select) >= 1))
        assert got[rid] == (cols_ok and flag_ok and kind_ok), rid


def test_request_segments_cover_extent(spark):
    folder = data_dir("sf0.01")
    segs = requests.request_segments(spark, folder).collect()
    valid = {r.request_id for r in requests.request_validation(spark, folder).collect() if r.valid}
    by_req: dict[int, list] = {}
    for s in segs:
        by_req.setdefault(s.request_id, []).append(s)
    assert set(by_req) <= valid
    for rid, rows in by_req.items():
        rows.sort(key=lambda s: s.seg_id)
        assert [s.seg_id for s in rows] == list(range(len(rows)))
        for a, b in zip(rows, rows[1:]):
            assert a.xend == b.xstart and a.xstart <= a.xend


def test_answers_cover_valid_requests(spark):
    folder = data_dir("sf0.01")
    ans = requests.answer_saved_requests(spark, folder)
    checked = {r.request_id for r in requests.request_validation(spark, folder).collect() if r.valid}
    segs = {r.request_id for r in requests.request_segments(spark, folder).collect()}
    got = {r.request_id for r in ans.select("request_id").distinct().collect()}
    assert got <= checked
    speed = ans.where("plot_type = 'speedup'").collect()
    for r in speed:
        assert r.total_count >= r.beat_count >= 0
    perf = ans.where("plot_type = 'perf'").groupBy("request_id", "seg_id").sum("best_ratio").collect()
    for r in perf:
        assert abs(r["sum(best_ratio)"] - 1.0) < 1e-9
    assert {r.request_id for r in speed} <= segs


def test_speedup_answers_match_pairs_per_request(spark):
    """Each head-to-head answer equals explicit pairs under that request's own columns."""
    from pyspark.sql import functions as F

    from runcompare.operators import speedup
    from runcompare.operators.roles import Roles, bind, flag_name

    folder = data_dir("sf0.01")
    ans = requests.answer_saved_requests(spark, folder).where("plot_type = 'speedup'")
    got = {(r.request_id, r.seg_id): r for r in ans.collect()}
    checked = requests.validate(
        spark.read.parquet(f"{folder}/analysis_requests.parquet"),
        spark.read.parquet(f"{folder}/perf_runs.parquet").columns)
    segs = requests.request_segments(spark, folder)
    table = spark.read.parquet(f"{folder}/perf_runs.parquet")
    reqs = checked.where("valid AND plot_type = 'speedup'").collect()
    assert reqs
    for q in reqs:
        roles = Roles(case=q.mtx_key, algo=q.strategy_key, x=q.x_key, y=q.y_key,
                      failed=flag_name(q.drop_key), run="run_id")
        runs = bind(table, roles).withColumn("x", F.col("x").cast("double")).withColumn(
            "case_id", F.col("case_id").cast("string")).withColumn("algo", F.col("algo").cast("string"))
        p = speedup.pairs(runs, q.alg_1, q.alg_2, roles.failed is not None)
        s = segs.where(F.col("request_id") == q.request_id)
        tagged = p.join(s, (F.col("x") >= F.col("xstart")) & (F.col("x") < F.col("xend")))
        brute = {r.seg_id: r for r in tagged.groupBy("seg_id").agg(
            F.count(F.lit(1)).alias("n"), F.count_if(F.col("speedup") >= 1).alias("beats"),
            F.max("speedup").alias("mx")).collect()}
        for seg in s.collect():
            g = got[(q.request_id, seg.seg_id)]
            b = brute.get(seg.seg_id)
            assert (g.total_count, g.beat_count) == ((b.n, b.beats) if b else (0, 0))
            assert g.max_speedup == (b.mx if b else None)


def test_runs_stay_in_place_to_find_their_requests(spark, capsys):
    # Above the size of the saved requests, below any estimate for a join of the runs.
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    usual = spark.conf.get(threshold)
    spark.conf.set(threshold, "16k")
    try:
        requests.answer_saved_requests(spark, data_dir("sf0.001")).explain()
    finally:
        spark.conf.set(threshold, usual)
    plan = capsys.readouterr().out
    assert re.search(r"BroadcastHashJoin \[[^\]]*binding", plan)
    assert not re.search(r"SortMergeJoin \[[^\]]*binding", plan)
