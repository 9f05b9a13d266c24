"""Parsing landed result files: CSV and workbook readers, typing and quarantine."""

from __future__ import annotations

import io
import math
import zipfile
from datetime import datetime

import pytest

from runcompare.plans import landed
from runcompare.sources import result_files as rf

HEADER = "csr_mtx,strategy,nnz,nnz/row,GFLOPS(total_time),mid calc cost,mid total cost,failed"
FILES_SCHEMA = "file_id long, path string, modification_time timestamp, length long, content binary"


def _workbook(rows: list[list[object]]) -> bytes:
    """A minimal workbook whose first sheet holds ``rows``; None leaves a cell out."""
    shared: list[str] = []
    sheet_rows = []
    for r, values in enumerate(rows, start=1):
        cells = []
        for c, v in enumerate(values):
            ref = f"{chr(65 + c)}{r}"
            if v is None:
                continue
            if isinstance(v, bool):
                cells.append(f'<c r="{ref}" t="b"><v>{int(v)}</v></c>')
            elif isinstance(v, (int, float)):
                cells.append(f'<c r="{ref}"><v>{v}</v></c>')
            elif isinstance(v, str) and v.startswith("inline:"):
                cells.append(f'<c r="{ref}" t="inlineStr"><is><t>{v[7:]}</t></is></c>')
            else:
                shared.append(str(v))
                cells.append(f'<c r="{ref}" t="s"><v>{len(shared) - 1}</v></c>')
        sheet_rows.append(f'<row r="{r}">{"".join(cells)}</row>')
    ns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rel_ns = 'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook {ns} {rel_ns}><sheets>'
                   f'<sheet name="runs" sheetId="1" r:id="rId1"/></sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels",
                   '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                   '<Relationship Id="rId1" Target="worksheets/sheet1.xml"/></Relationships>')
        z.writestr("xl/sharedStrings.xml", f'<sst {ns}>'
                   + "".join(f"<si><t>{s}</t></si>" for s in shared) + "</sst>")
        z.writestr("xl/worksheets/sheet1.xml",
                   f'<worksheet {ns}><sheetData>{"".join(sheet_rows)}</sheetData></worksheet>')
    return buf.getvalue()


@pytest.fixture(scope="module")
def files(spark):
    t = datetime(2025, 1, 1)
    # Made-up upload files for the test, including deliberately broken ones.
    csv_ok = ("﻿" + HEADER + "\r\n"
              '"m ""1""",adapt_v2,1234.0,1.5,inf,1,2,0\r\n'
              "m2,row_scalar,NA,N/A,nan,,null,1\r\n"
              "m3,adapt_v2,77,2.5,1.5,1,2\r\n").encode("utf-8")
    header_only = (HEADER + "\n").encode()
    ragged = (HEADER + "\nm,a,1,1,1,1,1,0,extra\n").encode()
    open_quote = (HEADER + '\n"m,a,1,1,1,1,1,0\n').encode()
    bad_utf8 = (HEADER + "\nm\xff,a,1,1,1,1,1,0\n").encode("latin-1")
    book = _workbook([["csr_mtx", "strategy", "nnz", "GFLOPS(total_time)", "failed"],
                      ["w1", "inline:adapt_v2", 10, 2.5, None],
                      ["w2", "row_scalar", None, 1.25, True]])
    rows = [
        (1, "/l/a.csv", t, len(csv_ok), csv_ok),
        (2, "/l/b.CSV", t, len(header_only), header_only),
        (3, "/l/c.csv", t, len(ragged), ragged),
        (4, "/l/d.csv", t, len(open_quote), open_quote),
        (5, "/l/e.csv", t, len(bad_utf8), bad_utf8),
        (6, "/l/f.txt", t, 3, b"a\tb"),
        (7, "/l/g.csv", t, 0, b""),
        (8, "/l/csv_h.xlsx", t, len(book), book),
        (9, "/l/i.xlsx", t, 5, b"PK\x03\x04x"),
    ]
    return spark.createDataFrame(rows, FILES_SCHEMA)


def test_catalogue(files):
    got = {r.file_id: (r.file_name, r.format) for r in rf.catalogue(files).collect()}
    assert got[2] == ("b.CSV", "csv") and got[6] == ("f.txt", None)
    assert got[8] == ("csv_h.xlsx", "xlsx")


def test_quarantine_reasons(files):
    parsed = rf.parse(files)
    bad = {r.file_id: r.reason for r in rf.quarantine(parsed, files).collect()}
    assert set(bad) == {3, 4, 5, 6, 7, 9}
    assert "more fields" in bad[3] and "UTF-8" in bad[5] and "extension" in bad[6]
    assert "empty" in bad[7] and "workbook" in bad[9]


def test_header_catalogue(files):
    cols = rf.header_columns(rf.parse(files)).where("file_id = 1").orderBy("position").collect()
    assert [c.column_name for c in cols] == HEADER.split(",")
    assert rf.header_columns(rf.parse(files)).where("file_id = 2").count() == 8


def test_typed_runs(files):
    runs = {(r.file_id, r.record_no): r for r in rf.runs_from_records(rf.parse(files)).collect()}
    assert set(runs) == {(1, 0), (1, 1), (1, 2), (8, 0), (8, 1)}
    r = runs[(1, 0)]
    assert r.csr_mtx == 'm "1"' and r.nnz == 1234 and math.isinf(r["GFLOPS(total_time)"])
    r = runs[(1, 1)]
    assert r.nnz is None and r["nnz/row"] is None and r["GFLOPS(total_time)"] is None
    assert r["mid calc cost"] is None and r["mid total cost"] is None and r.failed == 1
    assert runs[(1, 2)].failed is None
    w = runs[(8, 0)]
    assert (w.csr_mtx, w.strategy, w.nnz, w["GFLOPS(total_time)"]) == ("w1", "adapt_v2", 10, 2.5)
    assert runs[(8, 1)].nnz is None


def test_round_trip_through_storage(spark, tmp_path):
    """Runs written as CSV and workbook files come back unchanged through the file reader."""
    runs = [("m1", "adapt_v2", 100, 1.5), ("m,2", "row_scalar", 2000, 0.25),
            ('m "3"', "adapt_v2", 30000, 4.0)]
    csv_text = "csr_mtx,strategy,nnz,GFLOPS(total_time)\n" + "".join(
        '"' + c.replace('"', '""') + f'",{a},{n},{y}\n' for c, a, n, y in runs)
    (tmp_path / "upload_1.csv").write_text(csv_text, encoding="utf-8")
    book = _workbook([["csr_mtx", "strategy", "nnz", "GFLOPS(total_time)"],
                      *[list(r) for r in runs]])
    (tmp_path / "upload_2.xlsx").write_bytes(book)
    (tmp_path / "notes.txt").write_text("not a runs file")
    files = rf.read_files(spark, str(tmp_path))
    parsed = rf.parse(files)
    got = sorted((r.csr_mtx, r.strategy, r.nnz, r["GFLOPS(total_time)"])
                 for r in rf.runs_from_records(parsed).collect())
    assert got == sorted(runs + runs)
    bad = [r.path for r in rf.quarantine(parsed, files).collect()]
    assert len(bad) == 1 and bad[0].endswith("notes.txt")
    cat = {r.file_name: r.format for r in rf.catalogue(files).collect()}
    assert cat == {"upload_1.csv": "csv", "upload_2.xlsx": "xlsx", "notes.txt": None}


def _decoded(spark, files):
    rows = [(i, name, datetime(2025, 1, 1), len(c), c) for i, (name, c) in enumerate(files)]
    table = spark.createDataFrame(rows, FILES_SCHEMA)
    parsed = rf.parse(table)
    return (rf.runs_from_records(parsed).orderBy("file_id", "record_no").collect(),
            {r.file_id for r in rf.quarantine(parsed, table).collect()})


def test_failure_flags_keep_booleans_and_fractions(spark):
    text = "csv_mtx,failed\na,True\nb,0.5\nc,false\nd,2\ne,x\n".encode()
    book = _workbook([["csr_mtx", "failed"], ["a", True]])
    runs, bad = _decoded(spark, [("a.csv", text), ("b.xlsx", book)])
    assert [r.failed for r in runs] == [1.0, 0.5, 0.0, 2.0, None, 1.0] and not bad


def test_long_cells_odd_quotes_and_repeated_headers_are_read(spark):
    long = "x" * 200_000
    text = f'csr_mtx,nnz,nnz\n{long},1,2\n"m"x,3,4\n'.encode()
    runs, bad = _decoded(spark, [("a.csv", text)])
    assert [(r.csr_mtx, r.nnz) for r in runs] == [(long, 1), ("mx", 3)] and not bad


def test_damaged_workbooks_never_fail_the_job(spark):
    """Copies of a small workbook, each damaged on purpose at another place."""
    book = _workbook([["csr_mtx", "nnz"], ["a", 1], ["inline:b", 2]])
    damaged = [(f"{i}.xlsx", book[:i] + bytes([book[i] ^ 0xFF]) + book[i + 1:]) for i in range(0, len(book), 7)]
    _, bad = _decoded(spark, damaged)
    assert bad


def test_columns_can_be_named(spark):
    parsed = rf.parse(spark.createDataFrame(
        [(1, "a.csv", datetime(2025, 1, 1), 0, b"matrix,threads\nm,8\n")], FILES_SCHEMA))
    runs = rf.runs_from_records(parsed, columns=[("matrix", "string"), ("threads", "long")]).collect()
    assert [(r.matrix, r.threads) for r in runs] == [("m", 8)]


def test_scans_keep_further_columns(spark, tmp_path):
    content = b"csr_mtx,strategy,threads,note\nm1,a,8,NA\n"
    files = spark.createDataFrame([(1, "/in/a.csv", content)], "file_id long, path string, content binary")
    files.write.parquet(str(tmp_path / "result_files.parquet"))
    for scan in (landed.csv_scan, landed.mixed_scan):
        run = scan(spark, str(tmp_path)).first()
        assert (run.csr_mtx, run.other_fields) == ("m1", {"threads": "8", "note": None})
