"""Stored runs, column types and analyses by chosen columns, over upload files whose runs are known beforehand."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from datetime import datetime

import pytest

from runcompare.operators.roles import Roles
from runcompare.plans import jobs, landed, output, reports
from runcompare.sources import result_files as rf
from runcompare.sources import run_store
from tests.test_sources import FILES_SCHEMA, _workbook

T0 = datetime(2025, 3, 1)


def _csv(header, rows):
    return "\n".join([",".join(header), *(",".join("" if v is None else str(v) for v in r) for r in rows)]).encode()


def _file(file_id, path, content, at=T0):
    return (file_id, path, at, len(content), content)


def _landed(spark, folder, files):
    spark.createDataFrame(files, FILES_SCHEMA).repartition(3).write.mode("overwrite").parquet(f"{folder}/result_files.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def uploads():
    """Made-up uploads: (header, rows) by file id, with threads in all but file 4 and no flag in file 2."""
    chance = random.Random(11)
    full = ["csr_mtx", "strategy", "nnz", "threads", "GFLOPS(total_time)", "failed"]
    tables = {}
    for file_id in range(1, 6):
        header = [c for c in full if (file_id, c) not in ((4, "threads"), (2, "failed"))]
        if file_id == 3:
            header = header[::-1]
        rows = []
        for _ in range(60):
            run = {"csr_mtx": chance.choice(["m1", "m2", "m3", "m4", None]), "nnz": chance.choice([50, 20_000, 500_000, None]),
                   "strategy": chance.choice([*jobs.SELECTION, "other"]), "threads": chance.choice([1, 4, 8, 16, 32]),
                   "GFLOPS(total_time)": chance.choice([1.5, 2.0, 2.5, None]), "failed": chance.choice([0, 0, 0.5, 1, -1, None])}
            rows.append([run[c] for c in header])
        tables[file_id] = (header, rows)
    return tables


def _files(uploads):
    content = {i: _workbook([h, *r]) if i == 5 else _csv(h, r) for i, (h, r) in uploads.items()}
    return [_file(i, f"/up/{i}.{'xlsx' if i == 5 else 'csv'}", c) for i, c in content.items()] + [_file(9, "/up/9.csv", b"")]


def _runs(uploads):
    return [dict(zip(h, r)) | {"at": (i, n)} for i, (h, rows) in uploads.items() for n, r in enumerate(rows)]


def _win_share(runs, x, cuts):
    """Plain version: rows (seg_id, algo, xstart, xend, best_count, total_count)."""
    sizes = [r[x] for r in runs if r.get(x) is not None]
    bounds = sorted([*cuts, min(sizes), max(sizes) + 1])
    best = {}
    for r in runs:
        if (r["csr_mtx"] is None or r["strategy"] not in jobs.SELECTION or (r.get("failed") or 0) > 0
                or r["GFLOPS(total_time)"] is None or r[x] is None):
            continue
        for seg, (low, high) in enumerate(zip(bounds, bounds[1:])):
            if low <= r[x] < high:
                key, rank = (seg, r["csr_mtx"]), (-r["GFLOPS(total_time)"], r["at"])
                best[key] = min(best.get(key, (rank, r["strategy"])), (rank, r["strategy"]))
    wins = Counter((seg, algo) for (seg, _), (_, algo) in best.items())
    total = Counter(seg for seg, _ in best)
    return {(s, a, bounds[s], bounds[s + 1], n, total[s]) for (s, a), n in wins.items()}


def test_loading_twice_changes_nothing(spark, tmp_path, uploads):
    folder = _landed(spark, tmp_path, _files(uploads))
    wanted = {(i, "loaded", 60, sum((r.get("failed") or 0) > 0 for r in _runs({i: t}))) for i, t in uploads.items()}
    wanted.add((9, "quarantined", 0, 0))
    store = output.store_dir(spark, "stored_runs", folder)
    stored = []
    for _ in range(2):
        assert {tuple(r) for r in landed.load_landed_runs(spark, folder).collect()} == wanted
        stored.append(sorted(map(str, run_store.stored_runs(spark, store).collect())))
    assert stored[0] == stored[1] and len(stored[0]) == 300
    row = run_store.stored_runs(spark, store).where("file_id = 3 and record_no = 7").first()
    assert row["header"] == uploads[3][0]
    assert [v or None for v in row["values"]] == [None if v is None else str(v) for v in uploads[3][1][7]]
    reasons = {r["file_id"]: r["reason"] for r in run_store.loaded_files(spark, store).where("status <> 'loaded'").collect()}
    assert reasons == {9: "empty file"}


def test_new_and_changed_files_are_added(spark, tmp_path):
    store = str(tmp_path / "store")
    first, later = _csv(["a", "a"], [[1, 2]]), datetime(2025, 4, 1)
    frame = lambda *rows: spark.createDataFrame(list(rows), FILES_SCHEMA)
    values = lambda: sorted((r["file_id"], r["values"]) for r in run_store.stored_runs(spark, store).collect())
    run_store.load(frame(_file(1, "/1.csv", first), _file(2, "/2.csv", b"x,y")), store)
    assert values() == [(1, ["1", "2"])]
    run_store.load(frame(_file(1, "/1.csv", _csv(["a", "a"], [[3, 4], [5, 6]]), later), _file(3, "/3.csv", first)), store)
    assert values() == [(1, ["3", "4"]), (1, ["5", "6"]), (3, ["1", "2"])]
    run_store.load(frame(_file(1, "/1.csv", first)), store)
    assert values() == [(1, ["1", "2"]), (3, ["1", "2"])]
    # Runs of a load that broke off before its record was written are not seen.
    rf.parse(frame(_file(4, "/4.csv", first))).selectExpr("*", "'load-broken' as load").write.mode("append").partitionBy(
        "load", "kind").parquet(f"{store}/runs")
    assert values() == [(1, ["1", "2"]), (3, ["1", "2"])]


def test_column_types(spark):
    columns = {
        "whole": (["1", " -2 ", "+3", "NA"], "long"), "wide": (["9223372036854775808", "1", "2", "3"], "double"),
        "real": (["1.0", "2", ".5", "1e-3"], "double"), "endless": (["inf", "-Infinity", "1", "null"], "double"),
        "yes": (["true", "FALSE", "True", ""], "boolean"), "mixed": (["true", "1", "0", "1"], "string"),
        "none": (["", "NaN", "n/a", "-1.#IND"], "double"), "text": (["None", "1", "2", "3"], "string"),
        "digits": (["１２", "1", "2", "3"], "string"), "blank": ([" ", "1", "2", "3"], "string")}
    content = _csv(list(columns), list(zip(*(cells for cells, _ in columns.values()))))
    short = b"a,b,b\n1\n2,x\n"
    book = _workbook([["n", "r", "b", "s"], [1234.0, 1.5, True, "1"], [5, 2.0, False, "x"], [None, None, None, None], [7, 1, True, "NA"]])
    files = [_file(1, "/1.csv", content), _file(2, "/2.csv", b"a,b\n"), _file(3, "/3.csv", short), _file(4, "/4.xlsx", book),
             _file(5, "/5.csv", b"a\n1,2\n")]
    got = defaultdict(list)
    for r in rf.column_types(rf.parse(spark.createDataFrame(files, FILES_SCHEMA))).orderBy("file_id", "position").collect():
        got[r["file_id"]].append(tuple(r)[2:])
    missing = {"whole": 1, "endless": 1, "yes": 1, "none": 4}
    assert got[1] == [(c, t, 4 - missing.get(c, 0), missing.get(c, 0)) for c, (_, t) in columns.items()]
    assert got[2] == [("a", "string", 0, 0), ("b", "string", 0, 0)]
    assert got[3] == [("a", "long", 2, 0), ("b", "string", 1, 1), ("b", "double", 0, 2)]
    assert got[4] == [("n", "long", 3, 0), ("r", "double", 3, 0), ("b", "boolean", 3, 0), ("s", "string", 2, 1)]
    assert 5 not in got


def test_best_of_by_thread_count(spark, tmp_path, uploads):
    folder = _landed(spark, tmp_path, _files(uploads))
    paths = landed.best_of_chosen_columns(landed.files_table(spark, folder), landed.THREAD_ROLES, jobs.SELECTION,
                                          landed.THREAD_CUTS, "threads_test")
    read = lambda name: [tuple(r) for r in spark.read.parquet(paths[name]).collect()]
    wanted = _win_share([r for r in _runs(uploads) if "threads" in r], "threads", landed.THREAD_CUTS)
    assert {r[:6] for r in read("win_share")} == wanted
    assert all(r[6] == r[4] / r[5] for r in read("win_share"))
    assert read("lacking_columns") == [(4, "threads")]
    assert [r[0] for r in read("quarantine")] == [9]
    assert {tuple(r)[:6] for r in landed.threads_best_of_report(spark, folder).collect()} == wanted


def test_both_head_to_head_tables(spark, uploads):
    """Outline and statistics, read back, against pairs built in plain Python."""
    runs = [r | {"place": 100 * r["at"][0] + r["at"][1], "failed": r.get("failed")} for r in _runs(uploads)]
    columns = ["csr_mtx", "strategy", "nnz", "GFLOPS(total_time)", "failed", "place"]
    table = spark.createDataFrame([[r[c] if c != "failed" or r[c] is None else float(r[c]) for c in columns] for r in runs],
                                  "csr_mtx string, strategy string, nnz long, `GFLOPS(total_time)` double, failed double, place long")
    roles = Roles(case="csr_mtx", algo="strategy", x="nnz", y="GFLOPS(total_time)", failed="failed", order=("place",), run="place")
    paths = reports.run_head_to_head(spark, table, roles, "adapt_v2", "row_scalar", [1000])
    side = lambda algo: [r for r in runs if r["strategy"] == algo and (r["failed"] or 0) <= 0]
    y = "GFLOPS(total_time)"
    pairs = [(a["nnz"], a[y] / b[y] if a[y] and b[y] else None, a["place"], b["place"]) for a in side("adapt_v2")
             for b in side("row_scalar") if a["csr_mtx"] == b["csr_mtx"]]
    for low, row in zip((50, 1000), spark.read.parquet(paths["statistics"]).orderBy("seg_id").collect()):
        some = [s for x, s, *_ in pairs if x is not None and (x < 1000) == (low == 50)]
        known = [s for s in some if s is not None]
        assert (row.max_speedup, row.min_speedup, row.beat_count, row.total_count) == (
            max(known), min(known), sum(s >= 1 for s in known), len(some))
        assert row.mean_speedup == pytest.approx(sum(known) / len(known))
    outline = [tuple(r)[1:4] + tuple(r)[5:] for r in spark.read.parquet(paths["outline"]).orderBy("pos").collect()]
    pairs.sort(key=lambda p: (p[0] is None, p[0] or 0, p[2], p[3]))
    upper = [(0, x, max(s or 1, 1), a, b) for x, s, a, b in pairs]
    assert outline == upper + [(1, x, None if s is None else min(s, 1), a, b) for x, s, a, b in reversed(pairs)]


def test_win_share_of_each_file(spark, tmp_path, uploads):
    folder = _landed(spark, tmp_path, _files(uploads))
    got = {tuple(r)[:7] for r in landed.win_share_per_file(spark, folder).collect()}
    assert got == {(i, *row) for i, t in uploads.items() for row in _win_share(_runs({i: t}), "nnz", jobs.CUTS)}


def _stored(spark, folder, seed):
    """Made-up stored runs of the same cases, some rows repeated, as a runs table in ``folder``; also as upload rows."""
    chance = random.Random(seed)
    runs = [{"csr_mtx": chance.choice(["m1", "m2", "m5", None]), "strategy": chance.choice(jobs.SELECTION[:3]),
             "nnz": chance.choice([20, 20_000, 500_000]), "GFLOPS(total_time)": chance.choice([0.0, 1.0, 1.5, 2.0, float("inf"), None]),
             "failed": chance.choice([0, 0, 1, None]), "run_id": n, "at": (0, n)} for n in range(50)]
    runs += [r | {"at": (0, 50 + n)} for n, r in enumerate(runs[:9])]
    spark.createDataFrame([(r["run_id"], 0, r["at"][1], *list(r.values())[:5]) for r in runs],
                          "run_id long, batch_id long, row_no long, csr_mtx string, strategy string, nnz long, "
                          "gflops_total_time double, failed long").repartition(3).write.parquet(f"{folder}/perf_runs.parquet")
    return runs


def test_uploads_against_history(spark, tmp_path, uploads):
    folder = _landed(spark, tmp_path, [*_files(uploads), _file(8, "/up/8.csv", b"csr_mtx,strategy\n")])
    y = "GFLOPS(total_time)"
    counts = lambda r: (r["csr_mtx"] and r["strategy"] and (r.get("failed") or 0) <= 0 and r[y] and 0 < r[y] < float("inf"))
    history = defaultdict(list)
    for run in {r["run_id"]: r for r in _stored(spark, tmp_path, 5)}.values():
        if counts(run):
            history[run["csr_mtx"], run["strategy"]].append(run[y])
    lower_middle = lambda values: sorted(values)[(len(values) - 1) // 2]
    wanted = {(8, 0, 0, 0, None)}
    for i, table in uploads.items():
        runs = [r for r in _runs({i: table}) if counts(r)]
        ratios = [r[y] / lower_middle(history[key]) for r in runs if (key := (r["csr_mtx"], r["strategy"])) in history]
        wanted.add((i, len(runs), len(ratios), sum(q < 0.8 for q in ratios), lower_middle(ratios) if ratios else None))
    assert {tuple(r) for r in landed.upload_history_check(spark, folder).collect()} == wanted


def test_standings_before_and_after(spark, tmp_path, uploads, monkeypatch):
    folder = _landed(spark, tmp_path, _files(uploads))
    stored, new, written = _stored(spark, tmp_path, 6), _runs(uploads), {}
    monkeypatch.setattr(landed, "write_tables", lambda *a: written.setdefault("paths", output.write_tables(*a)))
    got = landed.refresh_standings(spark, folder).collect()

    bounds = sorted([*jobs.CUTS, 20, 500_001])

    def winners(runs):
        best = {}
        for r in runs:
            metric = r["GFLOPS(total_time)"]
            if r["csr_mtx"] and r["strategy"] in jobs.SELECTION and (r.get("failed") or 0) <= 0 and metric is not None and r["nnz"]:
                key, entry = (sum(r["nnz"] >= b for b in bounds) - 1, r["csr_mtx"]), (-metric, r["at"], r["strategy"])
                best[key] = min(best.get(key, entry), entry)
        return {key: algo for key, (_, _, algo) in best.items()}

    before, after = winners(stored), winners(stored + new)
    wins = [Counter((seg, algo) for (seg, _), algo in found.items()) for found in (before, after)]
    totals = [Counter(seg for seg, _ in found) for found in (before, after)]
    taken = Counter((k[0], algo) for k, algo in after.items() if before.get(k, algo) != algo)
    share = lambda n, all_: n / all_ if all_ else 0.0
    assert {tuple(r) for r in got} == {
        (s, a, bounds[s], bounds[s + 1], wins[0][s, a], share(wins[0][s, a], totals[0][s]), wins[1][s, a],
         share(wins[1][s, a], totals[1][s]), taken[s, a]) for s, a in wins[0] | wins[1]}
    assert sum(taken.values()) > 0
    runs = spark.read.parquet(written["paths"]["runs"])
    assert runs.count() == len(stored) + len(new) and runs.where("file_id IS NULL").count() == len(stored)
    assert [r.file_id for r in spark.read.parquet(written["paths"]["quarantine"]).collect()] == [9]
