"""Where another algorithm becomes the best choice: dividing cases by size so that most are won in their range.

The best division is found exactly, in one pass over the sorted sizes. A stretch of sizes is summed up by its
best divisions, one for each first and last algorithm and number of ranges; the summaries of neighbouring
stretches join to that of both. So every task divides its own sizes, and the driver joins one small summary
per task.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runcompare.operators.ranking import ensure_checkpoint_dir

# Cases won, and the ranges as (first size, number of the algorithm).
Division = tuple[int, tuple[tuple[float, int], ...]]
Summary = dict[tuple[int, int, int], Division]

# Executors receive the code below by value, so they need no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _add(summary: Summary, won: int, ranges: tuple[tuple[float, int], ...]) -> None:
    key = (ranges[0][1], len(ranges), ranges[-1][1])
    if key not in summary or won > summary[key][0]:
        summary[key] = (won, ranges)


def summarise(x: np.ndarray, won: np.ndarray, most: int) -> Summary:
    """The best divisions of rising sizes into up to ``most`` ranges; ``won`` has a column per algorithm."""
    found: Summary = {}
    upto = won.cumsum(axis=0).astype(float)
    for first in range(won.shape[1]):
        # best[n][i, a]: most cases won up to row i with n switches, the last range being a's.
        best, gain = [np.full(won.shape, -np.inf)], [np.empty(0)]
        best[0][:, first] = upto[:, first]
        for _ in range(min(most, len(x)) - 1):
            gain.append(np.full(won.shape, -np.inf))
            gain[-1][1:] = best[-1][:-1].max(axis=1)[:, None] - upto[:-1]
            best.append(upto + np.maximum.accumulate(gain[-1]))
        for switches, ends in enumerate(best):
            for last in np.flatnonzero(ends[-1] > -np.inf):
                row, algo, ranges = len(x), int(last), []
                for n in range(switches, 0, -1):
                    row = int(gain[n][:row, algo].argmax())
                    ranges.append((float(x[row]), algo))
                    algo = int(best[n - 1][row - 1].argmax())
                _add(found, int(ends[-1, last]), ((float(x[0]), first), *reversed(ranges)))
    return found


def join(left: Summary, right: Summary, most: int) -> Summary:
    """The summary of two neighbouring stretches; a range may go on from one into the other."""
    if not left:
        return right
    found: Summary = {}
    for (_, n, last), (won, ranges) in left.items():
        for (first, m, _), (more, others) in right.items():
            if n + m - (last == first) <= most:
                _add(found, won + more, ranges + others[last == first:])
    return found


def switch_points(winners: DataFrame, algos: list[str], most: int = 5) -> DataFrame:
    """``range_id, x_first, x_last, algo, case_count, won_count, most_won``: at most ``most`` ranges by rising x.

    ``winners`` has one row per case with its finite ``x`` and the ``algo`` that won it. As many cases as
    possible are won by the algorithm of their range; of the best divisions, one with the fewest ranges is
    returned. Cases of equal x stay together. Without cases there are no ranges.
    """
    ensure_checkpoint_dir(winners.sparkSession)
    won = [f"won{i}" for i in range(len(algos))]
    sizes = winners.groupBy("x").agg(
        F.count("*").alias("n"), *(F.count_if(F.col("algo") == a).alias(w) for a, w in zip(algos, won))).checkpoint()

    def divide(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parts = (summarise(b["x"].to_numpy(), b[won].to_numpy(), most) for b in batches if len(b))
        whole = reduce(lambda a, b: join(a, b, most), parts, {})
        yield pd.DataFrame([(ranges[0][0], count, [r[0] for r in ranges], [r[1] for r in ranges])
                            for count, ranges in whole.values()], columns=["x", "won", "starts", "chosen"])

    rows = (sizes.repartitionByRange("x").sortWithinPartitions("x")
            .mapInPandas(divide, "x double, won long, starts array<double>, chosen array<int>").collect())
    stretches: dict[float, Summary] = {}
    for row in rows:
        _add(stretches.setdefault(row.x, {}), row.won, tuple(zip(row.starts, row.chosen)))
    whole = reduce(lambda a, b: join(a, b, most), (stretches[x] for x in sorted(stretches)), {})
    count, ranges = max(whole.values(), key=lambda d: (d[0], -len(d[1])), default=(0, ()))
    number = sum((F.when(F.col("x") >= start, 1).otherwise(0) for start, _ in ranges), F.lit(-1)).cast("long")
    held = F.array(*(F.struct(F.lit(a).alias("algo"), F.col(w).alias("won")) for a, w in zip(algos, won)))
    picks = F.array(*(F.lit(a) for _, a in ranges)).cast("array<int>")
    own = F.get(held, F.get(picks, number.cast("int")))
    return (sizes.select(number.alias("range_id"), "x", "n", own.alias("own"))
            .groupBy("range_id", F.col("own.algo").alias("algo"))
            .agg(F.min("x").alias("x_first"), F.max("x").alias("x_last"), F.sum("n").alias("case_count"),
                 F.sum("own.won").alias("won_count"))
            .select("range_id", "x_first", "x_last", "algo", "case_count", "won_count",
                    F.lit(count).cast("long").alias("most_won")))
