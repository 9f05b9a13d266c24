"""The manifest, the filter audit and the vector search against plain Python on small made-up tables."""

from __future__ import annotations

import hashlib
import itertools
import math
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from runcompare.llm import filter_audit, merkle, nearest_vectors

DOCS = "doc_id long, source string, lang string, n_chars long, text string, tree string, size long, docs long"


def _sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _leaf(row):
    return _sha(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5]))


def _levels(nodes):
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([_sha(*levels[-1][i:i + 8]) for i in range(0, len(levels[-1]), 8)])
    return levels


def _siblings(levels, at):
    parts = []
    for level in levels[:-1]:
        first = at // 8 * 8
        parts.append((level[first:at], level[at + 1:first + 8]))
        at //= 8
    return parts


def _manifest(rows, found):
    """Expected proof of each row, rows being those of the documents table in any order."""
    languages = sorted({r[2] for r in rows}, key=lambda v: (v is not None, (v or "").encode()))
    groups = {g: sorted((r for r in rows if r[2] == g), key=lambda r: (r[0] is not None, r[0] or 0, bytes.fromhex(_leaf(r))))
              for g in languages}
    trees = {g: _levels([_leaf(r) for r in groups[g]]) for g in languages}
    top = _levels([trees[g][-1][0] for g in languages])
    result = []
    for place, g in enumerate(languages):
        for at, row in enumerate(groups[g]):
            path = _siblings(trees[g], at) + _siblings(top, place)
            now = _leaf(found(row))
            for before, after in path:
                now = _sha(*before, now, *after)
            result.append((row[0], _leaf(row), trees[g][-1][0], top[-1][0],
                           _sha(*(x for before, after in path for x in before + after)), now, now == top[-1][0]))
    return result


@pytest.mark.parametrize("sizes", [{"en": 1}, {"en": 8, None: 3}, {"de": 1300, "en": 9, "fr": 1, "": 65, None: 513},
                                   {f"l{i}": i % 3 + 1 for i in range(70)}])
def test_manifest_matches_plain_trees(spark, tmp_path, sizes):
    rows = [(i * 3, None if i % 7 == 0 else f"s{i % 4}", g, i, None if i % 11 == 0 else f"Text {i} ünï" * (i % 5), "x", 1, 1)
            for i, g in enumerate(g for g, n in sizes.items() for _ in range(n))]
    rows += [rows[-1], (None, "s", rows[0][2], None, "Lost id", "x", 1, 1)]
    random.Random(1).shuffle(rows)
    docs = spark.createDataFrame(rows, DOCS).repartition(5)
    merkle.write(docs, str(tmp_path / "m"), {"text": F.when(F.col("doc_id") % 2 == 0, F.lower("text")).otherwise(F.col("text"))})
    got = [tuple(r) for r in merkle.proofs(*merkle.read(spark, str(tmp_path / "m"))).collect()]
    lowered = lambda r: (*r[:4], r[4].lower() if r[4] and r[0] is not None and r[0] % 2 == 0 else r[4])
    order = lambda r: tuple(str(v) for v in r)
    assert sorted(got, key=order) == sorted(_manifest(rows, lowered), key=order)


def test_manifest_proves_some_leaves_and_an_empty_table(spark, tmp_path):
    rows = [(i, "s", "en" if i % 3 else "de", i, f"Text {i}", "x", 1, 1) for i in range(900)]
    merkle.write(spark.createDataFrame(rows, DOCS), str(tmp_path / "some"))
    leaves, nodes = merkle.read(spark, str(tmp_path / "some"))
    got = merkle.proofs(leaves.where("id % 97 = 5"), nodes).collect()
    wanted = {r[0]: r for r in _manifest(rows, lambda r: r)}
    assert len(got) == 10 and all(tuple(r) == wanted[r["id"]] and r["verified"] for r in got)
    merkle.write(spark.createDataFrame([], DOCS), str(tmp_path / "none"))
    assert merkle.proofs(*merkle.read(spark, str(tmp_path / "none"))).count() == 0


def _failures(rows):
    for doc_id, part, text in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = {"A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words),
                 "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text), "D": bool(re.search(r"[#$%&*|]", text)),
                 "E": any(other < doc_id and (t or "") == text for other, _, t in rows)}
        yield doc_id, part or "", {k for k, v in fails.items() if v}


def test_filter_audit_matches_applying_the_filters(spark):
    chance = random.Random(4)
    base = " ".join(f"word{i}" for i in range(60))
    texts = [None, "", " \n", base, base, base + " #", base.upper(), "word " * 80, base + " wide", "A" * 30_000, base + " X" * 30]
    rows = [(i, chance.choice(["a", "b", None, ""]), chance.choice(texts)) for i in range(150)]
    labels = [(i, chance.choice([0, 1, None]), chance.choice([0, 1])) for i in range(0, 200, 2)]
    docs = spark.createDataFrame([(i, s, t, 1, 2) for i, s, t in rows], "doc_id long, source string, text string, part int, mask int")
    frame = spark.createDataFrame(labels + labels[:5], "doc_id long, quality int, toxic int")
    got = {(r["part"], r["filter_order"], r["step"]): r for r in filter_audit.interactions(
        filter_audit.failure_counts(docs, frame)).collect()}
    good, toxic = {i for i, q, _ in labels if q == 1}, {i for i, _, t in labels if t == 1}
    failed = list(_failures(rows))
    parts = {p for _, p, _ in failed}
    assert len(got) == len(parts) * 600
    total = {}
    for part, order in itertools.product(parts, map("".join, itertools.permutations("ABCDE"))):
        left = {i: f for i, p, f in failed if p == part}
        everything = dict(left)
        for step, letter in enumerate(order, 1):
            gone = {i for i, f in left.items() if letter in f}
            fails = {i for i, f in everything.items() if letter in f}
            unique = {i for i, f in everything.items() if f == {letter}}
            redundant = len(fails - left.keys())
            left = {i: f for i, f in left.items() if i not in gone}
            row = got[part, order, step]
            assert (row["kept"], row["removed"], row["redundant"], row["unique_fails"], row["good_lost"], row["toxic_lost"]) == (
                len(left), len(gone), redundant, len(unique), len(gone & good), len(gone & toxic))
            total[part, letter] = total.get((part, letter), 0) + len(gone)
    assert all(r["shapley"] == total[p, o[s - 1]] for (p, o, s), r in got.items())
    assert filter_audit.interactions(filter_audit.failure_counts(docs.limit(0), frame)).count() == 0


def _best(rows, queries, k):
    usable = {}
    rows = [(i, [math.floor(256 * float(x)) for x in v]) for i, v in rows
            if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    for i, v in rows:
        if i in queries:
            usable[i] = min(v, usable.get(i, v))
    result = set()
    for query, vector in usable.items():
        scores = [(-max(-2 ** 63, min(2 ** 63 - 1, sum(a * b for a, b in zip(vector, v)))), i) for i, v in rows
                  if i != query and len(v) == len(vector)]
        result |= {(query, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:k], 1)}
    return result


def _search(spark, rows, queries, k=5, kind="double"):
    frame = spark.createDataFrame(rows, f"vec_id long, embedding array<{kind}>").withColumn("id", F.lit(1)).repartition(3)
    asked = frame.where(F.col("vec_id").isin(list(queries)))
    return [tuple(r) for r in nearest_vectors.nearest(frame, asked, k).collect()]


@pytest.mark.parametrize("shape", ["spread", "clusters", "copies", "lengths"])
def test_search_matches_all_scores(spark, monkeypatch, shape):
    monkeypatch.setattr(nearest_vectors, "SHARE_VALUES", 1500)
    monkeypatch.setattr(nearest_vectors, "PIVOTS", 12)
    chance = np.random.default_rng(7)
    centers = chance.normal(0, 4 if shape == "clusters" else 0.1, (6, 8))
    vectors = (centers[chance.integers(0, 6, 700)] + chance.normal(0, 0.05, (700, 8))).tolist()
    if shape == "copies":
        vectors[100:500] = [vectors[0]] * 400
    if shape == "lengths":
        vectors = [v[:chance.choice([3, 8])] for v in vectors]
        vectors[20:40] = [[1.0]] * 10 + [[]] * 10
    queries = range(0, 700, 7)
    assert sorted(_search(spark, list(enumerate(vectors)), queries)) == sorted(_best(enumerate(vectors), queries, 5))


def test_search_skips_cells_that_cannot_matter():
    """Far clusters are left out by the bounds alone."""
    pivots = [np.array([1000.0, 0.0]), np.array([0.0, 1000.0])]
    cells = [{"cell": c, "amount": 40, "radius": 10.0, "reach": 1010.0} for c in (0, 1)]
    closest = {c: [(float(i), 10 * c + i) for i in range(6)] for c in (0, 1)}
    needed = nearest_vectors._needed(pivots, cells, cells[:1], closest, 5)
    assert needed[0][1] == {0}


def test_search_with_odd_rows(spark):
    rows = [(0, [1.0, 2.0]), (0, [1.0, 2.0]), (1, None), (2, [1.0, None]), (3, [math.nan, 1.0]), (4, [math.inf, 1.0]),
            (None, [5.0, 5.0]), (5, [1.0, 2.0]), (5, [1.0, 2.0]), (6, [-3.0, 0.1]), (7, [1e30, 1.0]), (8, [1e30, -1e25]),
            (9, [1e12, 3.0]), (10, [1e12, 4.0])]
    assert sorted(_search(spark, rows, range(11), 3)) == sorted(_best(rows, range(11), 3))
    assert _search(spark, [], [1]) == []
    assert _search(spark, [(1, [1.0])], [1], kind="float") == []
