"""Landed result files: listing, parsing and quarantine.

A result-files table has one row per landed upload file (``file_id, path,
modification_time, length, content``), as a binary-file listing gives it.
The extension of the file name picks the reader, compared without regard to
case: ``.csv`` is UTF-8 comma-separated text with a header row and doubled
quotes as escapes; ``.xlsx`` is a workbook whose first sheet holds the header
row and the runs. Anything else, an empty file, invalid UTF-8, a record with
more fields than its header, text ending inside quotes or a broken workbook
is unreadable and goes to the quarantine list with the reason.

Decoding runs inside ``mapInPandas``: each file is one unit of work, so the
parse scales with the number of files. The decoder emits strings only; null
tokens and typing are applied afterwards with Spark expressions.
"""

from __future__ import annotations

import csv
import io
import re
import sys
import zipfile
from collections.abc import Iterator, Sequence
from xml.etree import ElementTree

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Cell texts read as missing values: the default missing-value markers of the
# pandas CSV reader, which produced the exports these files come from.
NULL_TOKENS = ("", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
               "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "n/a", "nan", "null")

# Raw export headers of a runs file and the Spark type each is read as.
RUN_COLUMNS = (("csr_mtx", "string"), ("strategy", "string"), ("nnz", "long"),
               ("nnz/row", "double"), ("GFLOPS(total_time)", "double"),
               ("mid calc cost", "double"), ("mid total cost", "double"), ("failed", "flag"))

# Widest sheet a workbook can hold; a cell reference beyond it is damage.
_SHEET_COLUMNS = 16_384
_CHUNK_RECORDS = 10_000
_LAST_LINE = "end of file"

PARSED_SCHEMA = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("kind", T.StringType()),
    T.StructField("format", T.StringType()),
    T.StructField("reason", T.StringType()),
    T.StructField("header", T.ArrayType(T.StringType())),
    T.StructField("record_no", T.LongType()),
    T.StructField("values", T.ArrayType(T.StringType())),
    T.StructField("record_count", T.LongType()),
])

_SHEET_NS = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_REL_NS = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
_PKG_REL_NS = "{http://schemas.openxmlformats.org/package/2006/relationships}"
_CELL_REF = re.compile(r"([A-Z]+)(\d+)")

# Patterns of the cells that a typed column may hold; blanks around numbers do not matter.
_LONG = r"^\s*[+-]?[0-9]+\s*$"
_DOUBLE = r"^\s*[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|(?i:inf|infinity))\s*$"
_BOOLEANS = ("true", "True", "TRUE", "false", "False", "FALSE")


# Executors receive the decoder by value, so they need no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class Unreadable(Exception):
    """A file that cannot be read; the message is the reason."""


def format_of(name_col: Column) -> Column:
    """'csv' or 'xlsx' from the file name's extension (case ignored), else NULL."""
    low = F.lower(name_col)
    return F.when(low.endswith(".csv"), F.lit("csv")).when(low.endswith(".xlsx"), F.lit("xlsx"))


def file_name(path_col: Column) -> Column:
    """The path after its last '/'."""
    return F.regexp_extract(path_col, r"([^/]*)$", 1)


def read_files(spark, paths: str | list[str], recursive: bool = True) -> DataFrame:
    """Landed files straight from storage, in the shape of a result-files table.

    Spark's ``binaryFile`` source lists and reads the files in parallel; the
    file id is a 64-bit hash of the path, so it is stable across runs.
    """
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", str(recursive).lower())
    raw = reader.load(paths if isinstance(paths, list) else [paths])
    return raw.select(F.xxhash64("path").alias("file_id"), "path",
                      F.col("modificationTime").alias("modification_time"), "length", "content")


def catalogue(files: DataFrame) -> DataFrame:
    """One row per file: id, name, format, modification time and size; content is not read."""
    name = file_name(F.col("path"))
    return files.select("file_id", name.alias("file_name"), format_of(name).alias("format"),
                        "modification_time", "length")


def _format_of(path: str) -> str | None:
    low = path.rsplit("/", 1)[-1].lower()
    if low.endswith(".csv"):
        return "csv"
    if low.endswith(".xlsx"):
        return "xlsx"
    return None


def _csv_rows(content: bytes) -> list[list[str]]:
    if not content:
        raise Unreadable("empty file")
    try:
        text = content.decode("utf-8-sig")
    except UnicodeDecodeError as exc:
        raise Unreadable(f"not valid UTF-8 at byte {exc.start}") from None
    csv.field_size_limit(sys.maxsize)
    try:
        rows = [r for r in csv.reader(io.StringIO(f"{text}\n{_LAST_LINE}", newline="")) if r]
    except csv.Error as exc:
        raise Unreadable(f"malformed CSV: {exc}") from None
    # An open quote swallows the line added at the end.
    if rows.pop() != [_LAST_LINE]:
        raise Unreadable("malformed CSV: quote left open")
    return rows


def _col_index(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _number_text(text: str | None) -> str | None:
    """A number cell as text, whole values without a fraction."""
    if text is None or text.lstrip("-").isdigit():
        return text
    value = float(text)
    return str(int(value)) if value.is_integer() and abs(value) < 2 ** 63 else text


def _xlsx_rows(content: bytes) -> list[list[str | None]]:
    if not content:
        raise Unreadable("empty file")
    try:
        return _first_sheet(content)
    except Unreadable:
        raise
    except Exception as exc:  # damage can surface in any layer: archive, compression, XML, references
        raise Unreadable(f"not a valid workbook: {type(exc).__name__}") from None


def _first_sheet(content: bytes) -> list[list[str | None]]:
    with zipfile.ZipFile(io.BytesIO(content)) as zf:
        names = set(zf.namelist())
        book = ElementTree.fromstring(zf.read("xl/workbook.xml"))
        first = book.find(f"{_SHEET_NS}sheets/{_SHEET_NS}sheet")
        if first is None:
            raise Unreadable("workbook has no sheet")
        rel_id = first.get(f"{_REL_NS}id")
        target = "worksheets/sheet1.xml"
        if "xl/_rels/workbook.xml.rels" in names:
            rels = ElementTree.fromstring(zf.read("xl/_rels/workbook.xml.rels"))
            for rel in rels.iter(f"{_PKG_REL_NS}Relationship"):
                if rel.get("Id") == rel_id:
                    target = rel.get("Target", target)
        target = target.lstrip("/")
        sheet_path = target if target.startswith("xl/") else "xl/" + target
        shared: list[str] = []
        if "xl/sharedStrings.xml" in names:
            sst = ElementTree.fromstring(zf.read("xl/sharedStrings.xml"))
            for si in sst.iter(f"{_SHEET_NS}si"):
                shared.append("".join(t.text or "" for t in si.iter(f"{_SHEET_NS}t")))
        sheet = ElementTree.fromstring(zf.read(sheet_path))
    rows: dict[int, dict[int, str | None]] = {}
    for row in sheet.iter(f"{_SHEET_NS}row"):
        r_index = int(row.get("r", len(rows) + 1)) - 1
        cells: dict[int, str | None] = {}
        next_col = 0
        for cell in row.iter(f"{_SHEET_NS}c"):
            ref = cell.get("r")
            m = _CELL_REF.match(ref) if ref else None
            col = _col_index(m.group(1)) if m else next_col
            if col >= _SHEET_COLUMNS:
                raise Unreadable("not a valid workbook: column out of range")
            next_col = col + 1
            kind = cell.get("t", "n")
            v = cell.find(f"{_SHEET_NS}v")
            if kind == "s" and v is not None and v.text is not None:
                value = shared[int(v.text)]
            elif kind == "inlineStr":
                value = "".join(t.text or "" for t in cell.iter(f"{_SHEET_NS}t"))
            elif kind == "b" and v is not None:
                value = "TRUE" if (v.text or "").strip() == "1" else "FALSE"
            elif kind == "n":
                value = _number_text(v.text) if v is not None else None
            else:
                value = v.text if v is not None else None
            cells[col] = value
        if cells:
            rows[r_index] = cells
    out = []
    for r in sorted(rows):
        cells = rows[r]
        width = max(cells) + 1
        out.append([cells.get(i) for i in range(width)])
    return out


def _parse_one(file_id: int, path: str, content: bytes | None) -> list[dict]:
    fmt = _format_of(path)
    try:
        if fmt is None:
            raise Unreadable("extension is neither .csv nor .xlsx")
        rows = _csv_rows(content or b"") if fmt == "csv" else _xlsx_rows(content or b"")
        if not rows:
            raise Unreadable("no header row")
        header = ["" if h is None else h for h in rows[0]]
        if fmt == "xlsx":
            while header and header[-1] == "":
                header.pop()
        records = rows[1:]
        for i, values in enumerate(records):
            if len(values) > len(header):
                extra = values[len(header):]
                if fmt == "xlsx" and all(v in (None, "") for v in extra):
                    records[i] = values[:len(header)]
                else:
                    raise Unreadable(f"record {i} has more fields than the header")
    except Unreadable as exc:
        return [(file_id, "file", fmt, str(exc), None, None, None, None)]
    return [(file_id, "file", fmt, None, header, None, None, len(records))] + [
        (file_id, "record", fmt, None, header, i, values, None) for i, values in enumerate(records)]


def parse(files: DataFrame, records: bool = True) -> DataFrame:
    """File rows (kind 'file': format, reason, header, record_count) and record rows (kind 'record').

    Records are keyed by their file and 0-based ``record_no`` in file order; ``values`` stand in the order
    of the ``header``, and may be fewer. Without ``records`` the files are checked whole all the same.
    """
    names = [f.name for f in PARSED_SCHEMA.fields]

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for fid, path, content in zip(pdf["file_id"], pdf["path"], pdf["content"]):
                rows = _parse_one(int(fid), str(path), content)
                for low in range(0, len(rows) if records else 1, _CHUNK_RECORDS):
                    yield pd.DataFrame(rows[low:low + _CHUNK_RECORDS if records else 1], columns=names)

    return files.select("file_id", "path", "content").mapInPandas(decode, PARSED_SCHEMA)


def readable(parsed: DataFrame) -> DataFrame:
    """The file rows of readable files."""
    return parsed.where((F.col("kind") == "file") & F.col("reason").isNull())


def quarantine(parsed: DataFrame, files: DataFrame) -> DataFrame:
    """Unreadable files with their path and the reason."""
    bad = parsed.where((F.col("kind") == "file") & F.col("reason").isNotNull())
    return bad.select("file_id", "reason").join(files.select("file_id", "path"), "file_id").select(
        "file_id", "path", "reason")


def header_columns(parsed: DataFrame) -> DataFrame:
    """One row per header field of every readable file: file_id, position, column_name."""
    return readable(parsed).select("file_id", F.posexplode("header").alias("position", "column_name")).select(
        "file_id", F.col("position").cast("long"), "column_name")


def column_types(parsed: DataFrame) -> DataFrame:
    """The type of every column of every readable file: the first that fits all its values.

    Returns ``file_id, position, column_name, type`` ('long', 'double', 'boolean' or 'string'),
    ``value_count`` and ``missing_count``. Which types fit is a summary that merges, so a large file is
    summarised by many tasks at once. A column without values is 'double', and 'string' in a file
    without records.
    """
    cells = (parsed.where(F.col("kind") == "record")
             .select("file_id", F.posexplode("values").alias("position", "value"))
             .where(F.col("value").isNotNull() & ~F.col("value").isin(list(NULL_TOKENS))))
    value = F.col("value")
    fits = cells.groupBy("file_id", F.col("position").cast("long").alias("position")).agg(
        F.count("*").alias("value_count"),
        F.every(value.rlike(_LONG) & F.trim(value).try_cast("long").isNotNull()).alias("long"),
        F.every(value.rlike(_DOUBLE)).alias("double"), F.every(value.isin(list(_BOOLEANS))).alias("boolean"))
    columns = readable(parsed).select("file_id", "record_count", F.posexplode("header").alias("position", "column_name"))
    kind = (F.when(F.col("record_count") == 0, "string").when(F.col("value_count").isNull(), "double")
            .when(F.col("long"), "long").when(F.col("double"), "double").when(F.col("boolean"), "boolean")
            .otherwise("string"))
    count = F.coalesce("value_count", F.lit(0))
    return columns.withColumn("position", F.col("position").cast("long")).join(
        fits, ["file_id", "position"], "left").select(
        "file_id", "position", "column_name", kind.alias("type"), count.alias("value_count"),
        (F.col("record_count") - count).alias("missing_count"))


def lacking_columns(parsed: DataFrame, names: Sequence[str]) -> DataFrame:
    """``file_id`` and ``column_name`` for each of ``names`` that a readable file does not have."""
    return (readable(parsed).select("file_id", "header", F.explode(F.array(*map(F.lit, names))).alias("column_name"))
            .where(~F.array_contains("header", F.col("column_name"))).select("file_id", "column_name"))


def _typed(value: Column, dtype: str) -> Column:
    v = F.when(value.isin(list(NULL_TOKENS)), F.lit(None)).otherwise(value)
    if dtype == "string":
        return v
    if dtype == "long":
        as_double = v.try_cast("double")
        integral = F.when(as_double == F.floor(as_double), as_double.try_cast("long"))
        return F.coalesce(v.try_cast("long"), integral)
    if dtype == "flag":
        word = F.lower(v)
        return F.when(word == "true", 1.0).when(word == "false", 0.0).otherwise(v.try_cast("double"))
    return v.try_cast(dtype)


def runs_from_records(parsed: DataFrame, formats: tuple[str, ...] = ("csv", "xlsx"),
                      columns: Sequence[tuple[str, str]] = RUN_COLUMNS, others: str | None = None) -> DataFrame:
    """Typed runs of readable files: ``file_id, record_no`` and the named columns.

    ``columns`` pairs a header with ``string``, ``long``, ``double`` or ``flag`` (a number, or true and
    false as 1 and 0), so files with other headers can be read by naming theirs. ``others`` names a map
    column for the fields under all remaining headers, as strings.
    """
    rec = parsed.where((F.col("kind") == "record") & F.col("format").isin(list(formats)))
    # Of columns with the same name, the first counts.
    cell = lambda name: F.get("values", F.array_position("header", name).cast("int") - 1)
    cols = [_typed(cell(name), dtype).alias(name) for name, dtype in columns]
    if others:
        named = [name for name, _ in columns]
        rest = F.filter(F.array_distinct("header"), lambda name: ~name.isin(named))
        cols.append(F.map_from_arrays(rest, F.transform(rest, lambda name: _typed(cell(name), "string"))).alias(others))
    return rec.select("file_id", "record_no", *cols)
