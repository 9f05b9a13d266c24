"""Tokens per document in flat token files that have no index.

The files are one stream in path order: ids of fixed width, each document closed by an end-of-document
id. Spark's text source cuts large files into ranges, and a task reads only its own. Its line separator is a
byte that the end id has at most at its end, so no cut falls inside an end id. Where a range starts in the
stream is known only from the lengths of all ranges before it; the places that hold the end id's bytes are
therefore noted first, and those between two ids are dropped afterwards. Documents run over the ends of
files and ranges: the stream is summed up in pieces of equal size, and a prefix scan over those sums gives
every piece the number of documents before it and the place of the last end.

Documents without ids count 0. Ids after the last end of the stream are one more document. Bytes that do
not fill an id at the end of a file are an error. An empty folder or empty files give no rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from runcompare.operators.ranking import ensure_checkpoint_dir

PIECE_IDS = 1 << 20


def cut_byte(end: bytes) -> int:
    """A byte after which a stream can be cut without cutting ``end``; the last byte of ``end`` if possible."""
    return next(b for b in (end[-1], *range(1, 128)) if b < 128 and b not in end[:-1])


def places_of(content: bytes, end: bytes) -> np.ndarray:
    """All places of the bytes ``end``, overlapping ones too."""
    data = np.frombuffer(content, np.uint8)
    count = max(len(data) - len(end) + 1, 0)
    found = np.flatnonzero(data[:count] == end[0])
    for i in range(1, len(end)):
        found = found[data[found + i] == end[i]]
    return found


def count_tokens(spark: SparkSession, folder: str, separator: int, dtype: str = "<u2",
                 piece_ids: int = PIECE_IDS) -> DataFrame:
    """``document`` (number in the stream), ``start`` (ids before it) and ``n_tokens``, ends not counted."""
    ensure_checkpoint_dir(spark)
    end = np.array([separator], dtype).tobytes()
    width, cut = len(end), bytes([cut_byte(end)])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, read = None, 0
        for batch in batches:
            path, low = batch.column("path"), batch.column("low").to_numpy()
            named = batch.column("range").to_numpy()
            heads = np.flatnonzero(np.concatenate([[True], named[1:] != named[:-1]])) if len(named) else []
            for first, last in zip(heads, [*heads[1:], len(named)]):
                if named[first] != current:
                    current, read = named[first], 0
                size = batch.column("size")[int(first)].as_py()
                if size % width:
                    raise ValueError(f"{path[int(first)]}: {size} bytes are not whole ids of {width} bytes")
                content = cut.join(batch.column("value").slice(first, last - first).to_pylist()) + cut
                at = places_of(content, end) + read
                read += len(content)
                count = len(at) + 1
                # The last row of each part holds its length instead of a place.
                yield pa.RecordBatch.from_arrays(
                    [pa.array([path[int(first)].as_py()] * count), pa.array(np.full(count, low[first])),
                     pa.array([size] * count), pa.array([*at.tolist(), None], pa.int64()),
                     pa.array([0] * len(at) + [len(content)])], ["path", "low", "size", "at", "length"])

    lines = spark.read.option("lineSep", cut.decode()).text(folder).select(
        F.col("value").cast("binary").alias("value"), F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_block_start").alias("low"), F.col("_metadata.file_size").alias("size"))
    found = (lines.withColumn("range", F.xxhash64("path", "low"))
             .mapInArrow(search, "path string, low long, size long, at long, length long").checkpoint())

    def before(*order: str, within: tuple[str, ...] = ()) -> Window:
        return Window.partitionBy(*within).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)

    # One row per range; a file's last line counts a separator that may not be there.
    ranges = found.groupBy("path", "low").agg(F.sum("length").alias("length"), F.first("size").alias("size"))
    ranges = ranges.withColumn("passed", F.coalesce(F.sum("length").over(before("low", within=("path",))), F.lit(0)))
    ranges = ranges.withColumn("length", F.least("length", F.col("size") - F.col("passed")))
    ranges = ranges.withColumn("before", F.coalesce(F.sum("length").over(before("path", "low")), F.lit(0)))
    byte = F.col("before") + F.col("at")
    ends = (found.where("at is not null").select("path", "low", "at").join(ranges, ["path", "low"])
            .where(byte % width == 0).select((byte / width).cast("long").alias("place"))
            .withColumn("piece", F.floor(F.col("place") / piece_ids)))
    # One row per piece.
    sums = ends.groupBy("piece").agg(F.count("*").alias("closed"), (F.max("place") + 1).alias("open"))
    placed = sums.select("piece", F.coalesce(F.sum("closed").over(before("piece")), F.lit(0)).alias("documents"),
                         F.coalesce(F.max("open").over(before("piece")), F.lit(0)).alias("since"))
    inside = Window.partitionBy("piece").orderBy("place")
    closed = (ends.select("piece", "place", F.row_number().over(inside).alias("number"),
                          (F.lag("place").over(inside) + 1).alias("start")).join(placed, "piece")
              .select((F.col("documents") + F.col("number") - 1).alias("document"),
                      F.coalesce("start", "since").alias("start"), "place")
              .select("document", "start", (F.col("place") - F.col("start")).alias("n_tokens")))
    rest = (sums.agg(F.coalesce(F.sum("closed"), F.lit(0)).alias("document"), F.coalesce(F.max("open"), F.lit(0)).alias("start"))
            .crossJoin(ranges.agg((F.sum("length") / width).cast("long").alias("ids")))
            .select("document", "start", (F.col("ids") - F.col("start")).alias("n_tokens")).where("n_tokens > 0"))
    return closed.union(rest)
