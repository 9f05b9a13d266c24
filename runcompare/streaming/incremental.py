"""Analyses kept current while batches of runs keep arriving.

Runs arrive as Parquet files in a landing folder, one or more files per
upload batch, and are read with Structured Streaming (``readStream``, a fixed
number of files per micro-batch, so batches are taken in arrival order). Each
micro-batch goes through ``foreachBatch`` into a state folder:

* the state after micro-batch ``e`` is written under ``.../epoch=e`` and is
  derived only from the state of ``e - 1`` and the rows of ``e``; a
  micro-batch that is run again after a stop rewrites exactly the same
  folder, and the stream's own checkpoint guarantees every file is in exactly
  one committed micro-batch, so rows are neither lost nor counted twice;
* state merges are order-free (winners break ties by source order, counts
  and pair statistics add), so batches may arrive in any order, including
  runs recorded long before.

The current result is a small computation over the latest committed state
(``*_result`` functions). Each micro-batch publishes it under ``result/epoch=e``,
so readers see it change while the stream runs. Segment boundaries are fixed when the stream starts (they come from the complete
table, see :func:`runcompare.operators.segments.fixed_segments`).
"""

from __future__ import annotations

import re
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runcompare.operators import best, speedup
from runcompare.operators.roles import Roles, bind, drop_failed
from runcompare.operators.segments import fixed_segments, segment_of


@dataclass(frozen=True)
class StreamSetup:
    """Where the stream reads, keeps its checkpoint and writes its state and results.

    ``files_per_trigger`` landed files make one micro-batch (in arrival order). ``trigger`` says when they are
    taken: by default all that have landed, then the stream ends; ``{"processingTime": "1 minute"}`` keeps it
    running.
    """

    source_dir: str
    work_dir: str
    files_per_trigger: int = 1
    trigger: Mapping[str, object] = field(default_factory=lambda: {"availableNow": True})

    @property
    def checkpoint(self) -> str:
        return f"{self.work_dir.rstrip('/')}/checkpoint"

    def state_root(self, name: str) -> str:
        return f"{self.work_dir.rstrip('/')}/state/{name}"

    def state(self, name: str, epoch: int) -> str:
        return f"{self.state_root(name)}/epoch={epoch}"


# The columns of each state. With them known, reading a state starts no job to find them.
_STATES = {
    "winners": "seg_id long, case_id string, y double, ord struct<batch_id:long,row_no:long>, algo string",
    "cases": "seg_id long, case_id string, n long",
    "values": "side string, case_id string, seg_id long, y double, _w long, epoch long",
    "parts": "seg_id long, total long, nonnull long, posinf long, neginf long, fsum double, hi double, lo double, "
             "beats long",
}


def _prior(spark: SparkSession, setup: StreamSetup, name: str, epoch: int) -> DataFrame:
    if epoch == 0:
        return spark.createDataFrame([], _STATES[name])
    return latest_state(spark, setup, name, epoch - 1)


def _write(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").parquet(path)


def published(spark: SparkSession, setup: StreamSetup) -> DataFrame:
    """The results of all micro-batches, each with its ``epoch``."""
    return spark.read.parquet(f"{setup.work_dir.rstrip('/')}/result")


def _run(spark: SparkSession, setup: StreamSetup, handler: Callable[[DataFrame, int], None],
         result: Callable[[int], DataFrame]) -> None:
    def step(batch: DataFrame, epoch: int) -> None:
        handler(batch, epoch)
        _write(result(epoch), f"{setup.work_dir.rstrip('/')}/result/epoch={epoch}")

    schema = spark.read.parquet(setup.source_dir).schema
    stream = (spark.readStream.schema(schema)
              .option("maxFilesPerTrigger", setup.files_per_trigger)
              .parquet(setup.source_dir))
    query = (stream.writeStream.foreachBatch(step)
             .option("checkpointLocation", setup.checkpoint)
             .trigger(**setup.trigger).start())
    query.awaitTermination()


def latest_state(spark: SparkSession, setup: StreamSetup, name: str, epoch: int | None = None) -> DataFrame:
    """The state written by the micro-batch ``epoch``, by default the latest one; no earlier state is read."""
    if epoch is None:
        files = spark.read.parquet(setup.state_root(name)).inputFiles()
        epoch = max(int(re.findall(r"/epoch=(\d+)/", f)[-1]) for f in files)
    return spark.read.schema(_STATES[name]).parquet(setup.state(name, epoch))


# Win counts -------------------------------------------------------------------

def win_counts_stream(spark: SparkSession, setup: StreamSetup, roles: Roles,
                      algos: Sequence[str], bounds: Sequence[int]) -> None:
    """Keep the current best run of every (segment, case) among the selection.

    A later run that beats the best takes the win away, so counts can fall as
    well as rise.
    """
    use_flag = roles.failed is not None

    def handle(batch: DataFrame, epoch: int) -> None:
        kept = best.kept_runs(bind(batch, roles), bounds, algos, use_flag).where(F.col("y").isNotNull())
        new = kept.select("seg_id", "case_id", "y", "ord", "algo")
        both = _prior(spark, setup, "winners", epoch).unionByName(new)
        key = F.struct((-F.col("y")).alias("neg_y"), F.col("ord").alias("ord"))
        state = (both.groupBy("seg_id", "case_id")
                 .agg(F.min_by(F.struct("y", "ord", "algo"), key).alias("w"))
                 .select("seg_id", "case_id", "w.y", "w.ord", "w.algo"))
        _write(state, setup.state("winners", epoch))

    _run(spark, setup, handle, lambda epoch: win_counts_result(spark, setup, epoch))


def win_counts_result(spark: SparkSession, setup: StreamSetup, epoch: int | None = None) -> DataFrame:
    """Current wins per segment and algorithm."""
    return (latest_state(spark, setup, "winners", epoch).groupBy("seg_id", "algo")
            .agg(F.count(F.lit(1)).alias("best_count")))


# Case coverage ----------------------------------------------------------------

def case_coverage_stream(spark: SparkSession, setup: StreamSetup, roles: Roles,
                         algos: Sequence[str], bounds: Sequence[int]) -> None:
    """Keep the kept row count of every (segment, case) for the selection.

    A case can become complete, or stop being complete, as its runs arrive.
    """
    use_flag = roles.failed is not None

    def handle(batch: DataFrame, epoch: int) -> None:
        kept = best.kept_runs(bind(batch, roles), bounds, algos, use_flag)
        new = kept.groupBy("seg_id", "case_id").agg(F.count(F.lit(1)).alias("n"))
        both = _prior(spark, setup, "cases", epoch).unionByName(new)
        state = both.groupBy("seg_id", "case_id").agg(F.sum("n").cast("long").alias("n"))
        _write(state, setup.state("cases", epoch))

    _run(spark, setup, handle, lambda epoch: case_coverage_result(spark, setup, algos, bounds, epoch))


def case_coverage_result(spark: SparkSession, setup: StreamSetup, algos: Sequence[str],
                         bounds: Sequence[int], epoch: int | None = None) -> DataFrame:
    """Current case and incomplete-case counts per segment, empty segments included."""
    return best.coverage_from_counts(latest_state(spark, setup, "cases", epoch),
                                     fixed_segments(spark, bounds), len(set(algos)))


# Speedup statistics -------------------------------------------------------------

def speedup_segment_stats_stream(spark: SparkSession, setup: StreamSetup, roles: Roles,
                                 a: str, b: str, bounds: Sequence[int]) -> None:
    """Keep the additive speedup statistic parts of A against B per segment.

    State: the value counts of A runs per (case, segment, y) and of B runs per
    (case, y), appended per micro-batch, and the statistic parts per segment.
    A micro-batch adds the parts of its new A runs against all B runs and of
    the earlier A runs against its new B runs, restricted to the cases it
    touches, so a late run pairs with every run of the other algorithm whether
    it came before or after it.
    """
    values_root = setup.state_root("values")

    def handle(batch: DataFrame, epoch: int) -> None:
        runs = bind(batch, roles)
        algo, seg = F.col("algo"), segment_of(F.col("x"), bounds)
        sides = F.array_compact(F.array(
            F.when((algo == a) & seg.isNotNull(), F.struct(F.lit("a").alias("side"), seg.alias("seg_id"))),
            F.when(algo == b, F.struct(F.lit("b").alias("side"), F.lit(None).cast("long").alias("seg_id")))))
        new = ((drop_failed(runs) if roles.failed is not None else runs).where(algo.isin(a, b))
               .select("case_id", "y", F.inline(sides))
               .groupBy("side", "case_id", "seg_id", "y").agg(F.count(F.lit(1)).alias("_w")))
        _write(new, setup.state("values", epoch))
        values = spark.read.schema(_STATES["values"]).parquet(values_root).where(F.col("epoch") <= epoch)
        now = F.col("epoch") == epoch
        # Only cases that received runs in this micro-batch gain pairs.
        touched = values.where(now).select(F.col("case_id").alias("_case"))
        vals = values.join(touched, F.col("case_id").eqNullSafe(F.col("_case")), "left_semi")
        # New A runs meet every B run (tag 0); earlier A runs meet the new B runs (tag 1).
        a_side = vals.where("side = 'a'").select("case_id", F.when(now, 0).otherwise(1).alias("_tag"), "seg_id", "y", "_w")
        tags = F.when(now, F.array(F.lit(0), F.lit(1))).otherwise(F.array(F.lit(0)))
        b_side = vals.where("side = 'b'").select("case_id", F.explode(tags).alias("_tag"), "y", "_w")
        fresh = speedup.speedup_parts(a_side, b_side, ["case_id", "_tag"], ["seg_id"])
        prior = _prior(spark, setup, "parts", epoch)
        _write(speedup.combine_parts(prior.unionByName(fresh), ["seg_id"]),
               setup.state("parts", epoch))

    _run(spark, setup, handle, lambda epoch: speedup_segment_stats_result(spark, setup, a, b, bounds, epoch))


def speedup_segment_stats_result(spark: SparkSession, setup: StreamSetup, a: str, b: str,
                                 bounds: Sequence[int], epoch: int | None = None) -> DataFrame:
    """Current per-segment statistics, empty segments included."""
    st = speedup.stats_from_parts(latest_state(spark, setup, "parts", epoch), ["seg_id"])
    out = fixed_segments(spark, bounds).join(st, "seg_id", "left").select(
        "seg_id", F.lit(a).alias("alg1"), F.lit(b).alias("alg2"), "xstart", "xend",
        "max_speedup", "min_speedup", "mean_speedup", "beat_count", "total_count")
    return speedup.finish_stats(out)
