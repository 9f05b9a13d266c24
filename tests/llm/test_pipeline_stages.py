"""Each stage of the corpus pipeline on odd rows: nulls, repeated rows, shared ids, empty tables, further columns."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept string, text_sha256 string, word string"
LONG = " ".join(f"word{i}" for i in range(60))
ITEM = "one two three four five six seven eight nine ten"
# Invented texts.
ROWS = [(1, None), (2, ""), (3, LONG), (3, LONG), (4, LONG), (4, "Another text under the same id"), (5, LONG + " more"),
        (6, "Before " + ITEM + " after"), (7, "A text of its own"), (8, "A text of its own"), (8, "A text of its own"), (9, " \n")]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame([("q1", ITEM), ("q2", None)], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def _kept(spark, tables, stage, rows):
    docs = spark.createDataFrame([(i, t, "en" if i % 2 else None, None, 1, "x", "x", "x") for i, t in rows], SCHEMA)
    out = dict(corpus_pipeline.STAGES)[stage](spark, docs, tables)
    if stage != "token encoding":
        assert out.columns == docs.columns
        assert out.where(F.col("kept") != "x").count() == 0
    return sorted((r["doc_id"], r["text"] or "") for r in out.collect()) if "text" in out.columns else out.collect()


def test_distinct_texts(spark, tables):
    assert _kept(spark, tables, "exact deduplication", ROWS) == sorted(
        [(2, ""), (4, LONG), (4, "Another text under the same id"), (5, LONG + " more"), (6, ROWS[7][1]), (8, "A text of its own"), (9, " \n")])


def test_near_copies_and_passages(spark, tables):
    rows = [r for r in ROWS if r[0] not in (4, 8)][:3] + ROWS[6:9] + ROWS[-1:]
    assert [i for i, _ in _kept(spark, tables, "near-duplicate removal", rows)] == [1, 2, 3, 6, 7, 9]
    assert [i for i, _ in _kept(spark, tables, "benchmark decontamination", rows)] == [1, 2, 3, 5, 7, 9]


def test_languages_and_encoding(spark, tables):
    kept = _kept(spark, tables, "language identification", ROWS)
    # The learned text stays in each of its rows.
    assert {i for i, _ in kept}.isdisjoint({1, 2, 9}) and [i for i, t in kept if t == LONG] == [3, 3, 4]
    encoded = _kept(spark, tables, "token encoding", ROWS)
    assert len(encoded) == len(ROWS) and all(len(r["ids"]) == 2 * 4 for r in encoded if r["doc_id"] in (1, 2))


@pytest.mark.parametrize("stage", [name for name, _ in corpus_pipeline.STAGES])
def test_empty_tables(spark, tables, stage):
    assert _kept(spark, tables, stage, []) == []


def test_few_copies_leave_the_texts_in_place(spark, tables, capsys):
    docs = spark.createDataFrame([(i, t, "en", None, 1, "x", "x", "x") for i, t in ROWS], SCHEMA)
    corpus_pipeline.distinct_texts(spark, docs, tables).explain()
    assert "SortMergeJoin" not in capsys.readouterr().out
