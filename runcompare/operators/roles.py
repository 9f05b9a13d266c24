"""Binding a runs table to the analysis roles.

A runs table has one row per run of one algorithm on one test case. The user
names which columns play the roles of case, algorithm, size and metric, and
optionally which column flags a failed verification. ``bind`` projects the
table onto those roles so that every later operator works on fixed names:

``case_id``, ``algo``, ``x`` (size), ``y`` (metric, higher is better, NaN read
as NULL), ``failed_run`` (boolean), ``run`` (an identifier used to order ties
and pairs; the source order itself when no identifier column is named) and
``ord`` (source order, used to break ties between winners).
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from runcompare.functions.columns import POS_INF, clean_metric, is_failed, quoted

NO_FLAG_NAMES = ("", "default")


@dataclass(frozen=True)
class Roles:
    """Column names chosen for each role; ``failed=None`` means no failure flag."""

    case: str
    algo: str
    x: str
    y: str
    failed: str | None = None
    order: Sequence[str] = field(default_factory=tuple)
    run: str | None = None

    def required(self) -> list[str]:
        names = [self.case, self.algo, self.x, self.y]
        if self.failed is not None:
            names.append(self.failed)
        names.extend(self.order)
        if self.run is not None:
            names.append(self.run)
        return names


def flag_name(name: str | None) -> str | None:
    """A saved flag setting as a column name: NULL, empty or 'default' mean no flag."""
    if name is None or name in NO_FLAG_NAMES:
        return None
    return name


def check_roles(df: DataFrame, roles: Roles) -> None:
    """Stop with a clear error when a role column is missing.

    Names are compared exactly, so a column that differs only in letter case
    or blanks does not count, even though Spark would resolve it.
    """
    present = set(df.columns)
    missing = [n for n in dict.fromkeys(roles.required()) if n not in present]
    if missing:
        raise ValueError(
            "runs table lacks role column(s) " + ", ".join(repr(m) for m in missing)
            + "; available: " + ", ".join(repr(c) for c in df.columns)
        )


def bind(df: DataFrame, roles: Roles, keep: Iterable[str] = ()) -> DataFrame:
    """Project a runs table onto the roles after checking they exist.

    ``keep`` names extra columns passed through unchanged (hover columns of the
    performance chart, identifiers).
    """
    check_roles(df, roles)
    cols = [
        quoted(roles.case).alias("case_id"),
        quoted(roles.algo).alias("algo"),
        quoted(roles.x).alias("x"),
        clean_metric(quoted(roles.y)).alias("y"),
        (is_failed(quoted(roles.failed)) if roles.failed is not None
         else F.lit(False)).alias("failed_run"),
    ]
    if roles.order:
        cols.append(F.struct(*[quoted(o).alias(o) for o in roles.order]).alias("ord"))
    if roles.run is not None:
        cols.append(quoted(roles.run).alias("run"))
    elif roles.order:
        cols.append(F.struct(*[quoted(o).alias(o) for o in roles.order]).alias("run"))
    for k in keep:
        cols.append(quoted(k).alias(k))
    return df.select(*cols)


def drop_failed(runs: DataFrame) -> DataFrame:
    """Runs whose flag is not above zero."""
    return runs.where(~F.col("failed_run"))


def measured(runs: DataFrame) -> DataFrame:
    """Runs that did not fail, of a known case and algorithm, whose metric is finite and above zero."""
    return drop_failed(runs).where(F.col("case_id").isNotNull() & F.col("algo").isNotNull()
                                   & (F.col("y") > 0) & (F.col("y") < POS_INF))


def select_algorithms(runs: DataFrame, algos: Iterable[str]) -> DataFrame:
    """Runs of the given algorithms, labels compared exactly; NULL never matches."""
    return runs.where(F.col("algo").isin(list(dict.fromkeys(algos))))


def distinct_algorithms(runs: DataFrame) -> DataFrame:
    """Every distinct non-NULL algorithm label."""
    return runs.where(F.col("algo").isNotNull()).select("algo").distinct()


def list_algorithms(runs: DataFrame, limit: int = 32) -> DataFrame:
    """The ``limit`` smallest labels in code-point order, ranked from 1.

    The limit is the feature: the selection widget offers at most this many.
    Spark compares strings by UTF-8 bytes, which is code-point order.
    """
    top = distinct_algorithms(runs).orderBy("algo").limit(limit)
    return top.select(
        F.row_number().over(Window.orderBy("algo")).cast("long").alias("rank"), "algo")
