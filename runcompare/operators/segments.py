"""Size segments.

Boundaries are the user's cuts together with the smallest size and the largest
size plus one, sorted with repeats kept. Neighbouring boundaries form half-open
ranges ``xstart <= x < xend``. The segments stay a lazy DataFrame derived from
the runs; they have one row per cut plus one, so broadcasting them is bounded
by the length of the cut list, never by the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _cut_array(cuts: Sequence[int | float] | Column, dtype: str) -> Column:
    if isinstance(cuts, Column):
        return cuts.cast(f"array<{dtype}>")
    if not cuts:
        return F.array().cast(f"array<{dtype}>")
    return F.array(*[F.lit(c).cast(dtype) for c in cuts])


def boundaries_from_extent(lo: Column, hi: Column, cuts: Sequence | Column,
                           dtype: str = "long") -> Column:
    """Sorted boundaries: cuts plus ``lo`` and ``hi + 1``; the cuts alone when there is no extent."""
    ends = F.when(lo.isNotNull() & hi.isNotNull(),
                  F.array(lo.cast(dtype), (hi + F.lit(1).cast(dtype)).cast(dtype)))
    ends = F.coalesce(ends, F.array().cast(f"array<{dtype}>"))
    return F.array_sort(F.concat(_cut_array(cuts, dtype), ends))


def segments_from_bounds(df: DataFrame, bounds: Column, carry: Sequence[str] = ()) -> DataFrame:
    """One row per segment: carried columns, ``seg_id`` from 0, ``xstart``, ``xend``."""
    out = df.select(*carry, bounds.alias("_b"))
    out = out.select(*carry, F.posexplode("_b").alias("seg_id", "xstart"), "_b")
    return (out.where(F.col("seg_id") < F.size("_b") - 1)
            .select(*carry, F.col("seg_id").cast("long").alias("seg_id"), "xstart",
                    F.element_at("_b", F.col("seg_id") + 2).alias("xend")))


def size_extent(runs: DataFrame, x: str = "x") -> DataFrame:
    """Smallest and largest size over all rows, and the exclusive end of the last segment."""
    return runs.agg(F.min(x).alias("min_x"), F.max(x).alias("max_x")).select(
        "min_x", "max_x", (F.col("max_x") + 1).alias("end_x"))


def segments(runs: DataFrame, cuts: Sequence[int] | Column, x: str = "x",
             dtype: str = "long") -> DataFrame:
    """Segments for ``cuts`` and the size extent of ``runs`` (all rows, whatever their flag)."""
    ext = runs.agg(F.min(x).alias("lo"), F.max(x).alias("hi"))
    return segments_from_bounds(ext, boundaries_from_extent(F.col("lo"), F.col("hi"), cuts, dtype))


def fixed_segments(spark, bounds: Sequence[int]) -> DataFrame:
    """Segments from explicit sorted boundaries (used when the extent is known in advance)."""
    arr = F.array(*[F.lit(b).cast("long") for b in bounds]) if bounds else F.array().cast("array<long>")
    return segments_from_bounds(spark.range(1), arr)


def segment_of(x: Column, bounds: Sequence[int]) -> Column:
    """Number of the segment between explicit sorted boundaries that holds a size; NULL when none does."""
    if not bounds:
        return F.lit(None).cast("long")
    passed = sum(F.when(x >= F.lit(b), 1).otherwise(0) for b in bounds)
    return F.when((x >= F.lit(bounds[0])) & (x < F.lit(bounds[-1])), passed - 1).cast("long")


def assign(df: DataFrame, segs: DataFrame | Sequence[int], x: str = "x") -> DataFrame:
    """Tag rows with the segment their size falls in; rows in no segment drop out.

    The segments are broadcast: their row count is the number of cuts plus one. Explicit sorted
    boundaries can be given instead and need no join.
    Empty segments (``xstart = xend``) receive no rows by construction.
    """
    if not isinstance(segs, DataFrame):
        return df.withColumn("seg_id", segment_of(F.col(x), segs)).where(F.col("seg_id").isNotNull())
    s = F.broadcast(segs.select("seg_id", F.col("xstart").alias("_xs"), F.col("xend").alias("_xe")))
    return (df.join(s, (F.col(x) >= F.col("_xs")) & (F.col(x) < F.col("_xe")), "inner")
            .drop("_xs", "_xe"))


def in_range(df: DataFrame, start, end, x: str = "x") -> DataFrame:
    """Rows with ``start <= x < end`` (not ``between``, which includes the end)."""
    return df.where((F.col(x) >= F.lit(start)) & (F.col(x) < F.lit(end)))
