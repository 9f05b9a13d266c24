"""The two analyses a user asks for, each delivering more than one table.

* Head to head: the band outline of A against B and the per-segment speedup
  statistics, both from the same bound and filtered A and B runs.
* Best of N: the performance series, the per-segment win share and the case
  coverage counts, all from the same kept runs.

Both check that the role columns exist before any work.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from runcompare.operators import best, speedup
from runcompare.operators.ranking import ensure_checkpoint_dir
from runcompare.operators.roles import Roles, bind
from runcompare.operators.segments import segments
from runcompare.plans.output import write_tables


@dataclass
class HeadToHead:
    band: DataFrame
    stats: DataFrame
    tie: Sequence[str] = ("run_a", "run_b")

    def outline(self) -> DataFrame:
        """The band outline; its global positions need one staging pass when built."""
        return speedup.outline(self.band, self.tie)


@dataclass
class BestOf:
    series: DataFrame
    win_share: DataFrame
    coverage: DataFrame


def head_to_head(table: DataFrame, roles: Roles, a: str, b: str, cuts: Sequence[int],
                 tie: Sequence[str] = ("run_a", "run_b")) -> HeadToHead:
    """Head-to-head analysis: the pairs are built and staged once, statistics and band follow from them."""
    runs = bind(table, roles)
    ensure_checkpoint_dir(table.sparkSession)
    pairs = speedup.pairs(runs, a, b, roles.failed is not None).checkpoint()
    return HeadToHead(band=speedup.band(pairs), stats=speedup.stats_of_pairs(pairs, a, b, segments(runs, cuts)), tie=tie)


def best_of(table: DataFrame, roles: Roles, algos: Sequence[str], cuts: Sequence[int],
            keep: Sequence[str] = ()) -> BestOf:
    """Lazy best-of-N analysis."""
    runs = bind(table, roles, keep=keep)
    segs = segments(runs, cuts)
    use_flag = roles.failed is not None
    kept = best.kept_runs(runs, segs, algos, use_flag)
    win = best.winners_of(kept)
    share = best.win_share(win, segs).orderBy("seg_id", "algo")
    cov = best.coverage(kept, segs, len(set(algos)))
    return BestOf(series=best.series(runs, algos, use_flag, keep), win_share=share, coverage=cov)


def run_head_to_head(spark: SparkSession, table: DataFrame, roles: Roles, a: str, b: str,
                     cuts: Sequence[int], name: str = "head_to_head",
                     tie: Sequence[str] = ("run_a", "run_b")) -> dict[str, str]:
    """Write the outline and the statistics tables; return their paths."""
    rep = head_to_head(table, roles, a, b, cuts, tie)
    return write_tables(spark, name, {"statistics": rep.stats,
                                      "outline": rep.outline()})


def run_best_of(spark: SparkSession, table: DataFrame, roles: Roles, algos: Sequence[str],
                cuts: Sequence[int], keep: Sequence[str] = (),
                name: str = "best_of") -> dict[str, str]:
    """Write the series, win share and coverage tables; return their paths."""
    rep = best_of(table, roles, algos, cuts, keep)
    return write_tables(spark, name, {"win_share": rep.win_share, "series": rep.series,
                                      "coverage": rep.coverage})
