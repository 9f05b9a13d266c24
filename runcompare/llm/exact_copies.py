"""Exact duplicate texts by Grace hashing.

Texts are dealt out by digest, first over Spark's shuffle partitions and then, inside a task whose
share does not fit its memory budget, over spill files, again and again by further digest bytes,
until each bucket fits one open-addressing table. The table compares complete texts; the digest only
finds the slot. Copies inside one input batch are merged before the shuffle, so a text that makes up
a large part of the table reaches its partition as one row per batch.

Null counts as the empty text, and empty texts are copies of each other. Of equal texts the row with
the largest id stays. A repeated input row counts as a copy of itself. An empty table gives an empty
result. Only the id and text columns are read, so further columns may have any names.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MEMORY_BYTES = 64 << 20
FAN_OUT = 16
_SCHEMA = pa.schema([("digest", pa.binary()), ("text", pa.large_binary()), ("copies", pa.int64()),
                     ("keep_id", pa.int64())])
Record = tuple[bytes, bytes, int, int]


class ContentTable:
    """Open-addressing hash table from complete texts to their count and largest id."""

    def __init__(self) -> None:
        self.slots = np.full(1024, -1, np.int64)
        self.digests: list[bytes] = []
        self.texts: list[bytes] = []
        self.copies: list[int] = []
        self.keep: list[int] = []
        self.size = 0

    def _slot(self, digest: bytes, text: bytes | None) -> int:
        mask = len(self.slots) - 1
        at = int.from_bytes(digest[-8:], "little") & mask
        while (entry := self.slots[at]) >= 0 and (text is None or self.texts[entry] != text):
            at = (at + 1) & mask
        return at

    def add(self, record: Record) -> None:
        digest, text, copies, keep = record
        at = self._slot(digest, text)
        entry = self.slots[at]
        if entry >= 0:
            self.copies[entry] += copies
            self.keep[entry] = max(self.keep[entry], keep)
            return
        self.slots[at] = len(self.texts)
        self.digests.append(digest)
        self.texts.append(text)
        self.copies.append(copies)
        self.keep.append(keep)
        self.size += len(text) + 200
        if 2 * len(self.texts) > len(self.slots):
            self.slots = np.full(2 * len(self.slots), -1, np.int64)
            for i, known in enumerate(self.digests):
                self.slots[self._slot(known, None)] = i

    def records(self) -> Iterator[Record]:
        return zip(self.digests, self.texts, self.copies, self.keep)


def _read(batches: Iterable[pa.RecordBatch]) -> Iterator[Record]:
    for batch in batches:
        for i in range(0, batch.num_rows, 256):
            part = batch.slice(i, 256)
            yield from zip(*(part.column(name).to_pylist() for name in _SCHEMA.names))


def _batches(records: Iterable[Record], size: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    rows, held = [], 0
    for record in records:
        rows.append(record)
        held += len(record[1]) + 64
        if held >= size:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), _SCHEMA)],
                                             schema=_SCHEMA)
            rows, held = [], 0
    if rows:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), _SCHEMA)],
                                         schema=_SCHEMA)


def distinct_contents(records: Iterator[Record], memory: int = MEMORY_BYTES,
                      depth: int = 0) -> Iterator[Record]:
    """Merge equal texts; when the table outgrows ``memory``, split by the digest byte at ``depth``."""
    table = ContentTable()
    for record in records:
        table.add(record)
        if table.size > memory and len(table.texts) > 1 and depth < 24:
            break
    else:
        yield from table.records()
        return
    buckets: list[list[Record]] = [[] for _ in range(FAN_OUT)]
    held = [0] * FAN_OUT
    files = [tempfile.TemporaryFile() for _ in range(FAN_OUT)]
    writers = [pa.ipc.new_stream(f, _SCHEMA) for f in files]

    def flush(b: int) -> None:
        for batch in _batches(buckets[b]):
            writers[b].write_batch(batch)
        buckets[b], held[b] = [], 0

    for source in (table.records(), records):
        for record in source:
            b = record[0][depth] % FAN_OUT
            buckets[b].append(record)
            held[b] += len(record[1]) + 64
            if held[b] > memory // (4 * FAN_OUT):
                flush(b)
    del table
    for b, (file, writer) in enumerate(zip(files, writers)):
        flush(b)
        writer.close()
        file.seek(0)
        yield from distinct_contents(_read(pa.ipc.open_stream(file)), memory, depth + 1)
        file.close()


def copy_groups(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                memory: int = MEMORY_BYTES) -> DataFrame:
    """One row per document: ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``."""
    text = F.coalesce(F.col(text_column), F.lit(""))
    rows = docs.select(F.col(id_column).cast("long").alias("keep_id"), text.cast("binary").alias("text"),
                       F.unhex(F.sha2(text, 256)).alias("digest"))

    def merge_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            table = ContentTable()
            for digest, content, keep in zip(*(batch.column(c) for c in ("digest", "text", "keep_id"))):
                table.add((digest.as_py(), content.as_py(), 1, keep.as_py()))
            yield from _batches(table.records())

    def merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _batches(distinct_contents(_read(batches), memory)):
            yield batch.select(["digest", "copies", "keep_id"])

    merged = rows.mapInArrow(merge_batch, "digest binary, text binary, copies long, keep_id long")
    groups = (merged.repartition("digest")
              .mapInArrow(merge_partition, "digest binary, copies long, keep_id long"))
    ids = docs.select(F.col(id_column).cast("long").alias("doc_id"),
                      F.unhex(F.sha2(text, 256)).alias("digest"))
    return ids.join(groups, "digest").select(
        "doc_id", "keep_id", F.col("copies").alias("group_size"),
        (F.col("doc_id") == F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))
