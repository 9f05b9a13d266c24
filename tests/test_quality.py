"""Data-quality reports against plain Python over the collected labels."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest

from runcompare.plans import jobs

from .conftest import data_dir


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_label_variants_match_python(spark, scale):
    folder = data_dir(scale)
    got = {(r.column, r.normal): (r.labels, r.run_count)
           for r in jobs.label_variants(spark, folder).collect()}
    rows = jobs.runs_table(spark, folder).select("csr_mtx", "strategy").collect()
    want = {}
    for col in ("csr_mtx", "strategy"):
        groups: dict[str, dict[str, int]] = defaultdict(lambda: defaultdict(int))
        for r in rows:
            v = r[col]
            if v is not None:
                groups[v.strip().lower()][v] += 1
        for norm, labels in groups.items():
            if len(labels) >= 2:
                want[(col, norm)] = (sorted(labels), sum(labels.values()))
    assert got == want


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_clean_runs_match_python(spark, scale):
    folder = data_dir(scale)
    rows = {r["run_id"]: r.asDict() for r in jobs.runs_table(spark, folder).collect()}.values()
    # NaN differs from itself.
    known = lambda v: v is not None and v == v
    usual = lambda values: min(Counter(values).items(), key=lambda i: (-i[1], i[0]))[0]
    groups = defaultdict(list)
    for column in ("csr_mtx", "strategy"):
        for r in rows:
            if r[column] is not None:
                groups[column, r[column].strip().lower()].append(r[column])
    spelling = {k: usual(v) for k, v in groups.items()}
    sizes = defaultdict(list)
    for r in rows:
        for column in ("csr_mtx", "strategy"):
            if r[column] is not None:
                r[column] = spelling[column, r[column].strip().lower()]
        for size in ("nnz", "nnz_per_row"):
            if r["csr_mtx"] is not None and known(r[size]):
                sizes[r["csr_mtx"], size].append(r[size])
    sizes = {k: usual(v) for k, v in sizes.items()}
    for r in rows:
        for size in ("nnz", "nnz_per_row"):
            r[size] = sizes.get((r["csr_mtx"], size), r[size])
        r["gflops_total_time"] = r["gflops_total_time"] if known(r["gflops_total_time"]) else None
    cleaned = jobs.clean_runs(spark, folder)
    text = lambda found: sorted(str(tuple(r.values())) for r in found)
    assert text(r.asDict() for r in cleaned.collect()) == text(rows)
    again = jobs.cleaning.clean(cleaned, "csr_mtx", "strategy", ("nnz", "nnz_per_row"), "gflops_total_time", "run_id")
    assert text(r.asDict() for r in again.collect()) == text(rows)


def test_clean_moves_runs_only_to_find_copies(spark, capsys):
    # Made-up runs with two spellings of a label and two sizes of a case.
    runs = spark.createDataFrame(
        [(1, "m1", "fast", 10, 1.0), (2, "m1", "fast", 10, 2.0), (3, "M1 ", "Fast", 11, 3.0), (3, "M1 ", "Fast", 11, 3.0)],
        "run long, c string, a string, x long, y double")
    cleaned = jobs.cleaning.clean(runs, "c", "a", ("x",), "y", "run")
    assert sorted(map(tuple, cleaned.collect())) == [
        (1, "m1", "fast", 10, 1.0), (2, "m1", "fast", 10, 2.0), (3, "m1", "fast", 10, 3.0)]
    cleaned.explain()
    assert "hashpartitioning" not in capsys.readouterr().out
