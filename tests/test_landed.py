"""Landed-file jobs against brute-force versions built from explicit pairs and ranked rows."""

from __future__ import annotations

import math

from pyspark.sql import Window
from pyspark.sql import functions as F

from runcompare.operators import speedup
from runcompare.operators.roles import bind
from runcompare.plans import jobs, landed
from runcompare.sources import result_files as rf

from .conftest import data_dir


def _close(a, b):
    if a is None or b is None:
        return a is None and b is None
    if math.isinf(a) or math.isinf(b):
        return a == b
    return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)


def test_per_file_statistics_match_pairs(spark):
    folder = data_dir("sf0.01")
    got = landed.speedup_stats_per_file(spark, folder)
    files = jobs.table(spark, folder, "result_files")
    runs = bind(rf.runs_from_records(rf.parse(files)), landed.LANDED_ROLES, keep=("file_id",))
    pairs = speedup.pairs(runs, jobs.ALG_A, jobs.ALG_B, True, same=("file_id",))
    segs = got.select(F.col("file_id").alias("_f"), "seg_id", "xstart", "xend")
    tagged = pairs.join(segs, (F.col("file_id") == F.col("_f")) & (F.col("x") >= F.col("xstart"))
                        & (F.col("x") < F.col("xend")))
    brute = {(r.file_id, r.seg_id): r for r in tagged.groupBy("file_id", "seg_id").agg(
        F.max("speedup").alias("mx"), F.min("speedup").alias("mn"),
        F.nanvl(F.avg("speedup"), F.lit(None).cast("double")).alias("mean"),
        F.count_if(F.col("speedup") >= 1).alias("beats"), F.count(F.lit(1)).alias("n")).collect()}
    rows = got.collect()
    readable = files.count() - rf.quarantine(rf.parse(files), files).count()
    assert len({r.file_id for r in rows}) == readable
    for r in rows:
        b = brute.get((r.file_id, r.seg_id))
        if b is None:
            assert r.total_count == 0 and r.max_speedup is None
            continue
        assert (r.beat_count, r.total_count) == (b.beats, b.n)
        assert _close(r.max_speedup, b.mx) and _close(r.min_speedup, b.mn)
        assert _close(r.mean_speedup, b.mean)


def test_landed_win_share_matches_ranked_winners(spark):
    folder = data_dir("sf0.01")
    got = {(r.seg_id, r.algo): r for r in landed.landed_best_of_report(spark, folder).collect()}
    files = jobs.table(spark, folder, "result_files")
    runs = bind(rf.runs_from_records(rf.parse(files)), landed.LANDED_ROLES)
    from runcompare.operators.segments import assign, segments
    segs = segments(runs, jobs.CUTS)
    kept = assign(runs.where(F.col("case_id").isNotNull() & F.col("algo").isin(list(jobs.SELECTION))
                             & ~F.col("failed_run") & F.col("y").isNotNull()), segs)
    w = Window.partitionBy("seg_id", "case_id").orderBy(F.col("y").desc(), F.col("ord").asc())
    win = kept.withColumn("_r", F.row_number().over(w)).where("_r = 1")
    counts = win.groupBy("seg_id", "algo").count().collect()
    totals = {r.seg_id: r["count"] for r in win.groupBy("seg_id").count().collect()}
    assert len(counts) == len(got)
    for c in counts:
        g = got[(c.seg_id, c.algo)]
        assert (g.best_count, g.total_count) == (c["count"], totals[c.seg_id])
