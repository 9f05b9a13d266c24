"""Exact medians of groups of any size.

:func:`middle_value` takes the middle of plain values. It counts each group's rows in ranges of the value,
so only the rows of one range need to be put in order.

:func:`median_speedup` takes the middle speedup over all pairs, without building the pairs. A search narrows the group down to a range of speedups: each step sets thresholds between the ends of the
range and counts the pairs above each of them, which takes only the runs. Once few pairs are left in the
range, or none that differ in their first twelve digits, those alone are built and the middle one is taken
from them. Groups with few pairs need no search, those with very many only some steps more.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from runcompare.functions.columns import NEG_INF, POS_INF
from runcompare.operators.dominance import count_below
from runcompare.operators.ranking import ensure_checkpoint_dir

THRESHOLDS = 15
# Pairs of a group that are few enough to build, and the narrowest range that is still divided.
FEW_PAIRS = 100_000
NARROW = 1e-12


def middle_value(rows: DataFrame, group: Sequence[str], value: str, within: Column, weight: Column | None = None) -> DataFrame:
    """``value`` per group: the middle one, the lower of two; NULL does not count.

    ``within`` numbers the range that holds the value and never falls as it rises. ``weight`` says how often a
    row counts; rows may take away from others with the same value.
    """
    keys, n = list(group), F.col("_n")
    counts = (rows.where(F.col(value).isNotNull()).groupBy(*keys, value, within.alias("_range"))
              .agg(F.sum(F.lit(1) if weight is None else weight).alias("_n")).where(n > 0))
    each = Window.partitionBy(*keys)
    ranges = counts.groupBy(*keys, "_range").agg(F.sum("_n").alias("_n")).select(
        *keys, "_range", (F.sum("_n").over(each.orderBy("_range")) - n).alias("_before"), n.alias("_in"),
        F.floor((F.sum("_n").over(each) + 1) / 2).alias("_middle"))
    held = ranges.where((F.col("_before") < F.col("_middle")) & (F.col("_middle") <= F.col("_before") + F.col("_in")))
    placed = counts.join(held, [*keys, "_range"]).withColumn(
        "_upto", F.col("_before") + F.sum("_n").over(each.orderBy(value)))
    return placed.where(F.col("_upto") >= F.col("_middle")).groupBy(*keys).agg(F.min(value).alias(value))


def _classes(y: Column) -> dict[str, Column]:
    return {"pos": (y > 0) & (y < POS_INF), "neg": (y < 0) & (y > NEG_INF), "zero": y == 0, "high": y == POS_INF,
            "low": y == NEG_INF}


def _sizes(side: DataFrame, keys: Sequence[str], group: Sequence[str]) -> DataFrame:
    """Distinct values of each key with their number of runs, as sign and size."""
    y = F.col("y").cast("double")
    return (side.where(y.isNotNull()).groupBy(F.struct(*keys).alias("_k"), *group, y.alias("y"))
            .agg(F.count("*").alias("w")).checkpoint())


def _targets(a: DataFrame, b: DataFrame, group: Sequence[str]) -> DataFrame:
    """Per group: where the middle speedup lies among the signs, its rank by size there, and a first range."""
    def counted(side: DataFrame, name: str) -> DataFrame:
        size = F.when((F.col("y") != 0) & (F.abs("y") < POS_INF), F.abs("y"))
        return side.groupBy("_k", *group).agg(
            *(F.coalesce(F.sum(F.when(c, F.col("w"))), F.lit(0)).alias(f"{name}_{k}") for k, c in _classes(F.col("y")).items()),
            F.min(size).alias(f"{name}_min"), F.max(size).alias(f"{name}_max"))

    both = counted(a, "a").join(counted(b, "b").drop(*group), "_k")
    n = lambda name: F.col(name)
    finite_b, endless_b = n("b_pos") + n("b_neg"), n("b_high") + n("b_low")
    pairs = {
        "lowest": n("a_high") * n("b_neg") + n("a_low") * n("b_pos") + (n("a_neg") + n("a_low")) * n("b_zero"),
        "minus": n("a_pos") * n("b_neg") + n("a_neg") * n("b_pos"),
        "none": n("a_zero") * (finite_b + endless_b) + (n("a_pos") + n("a_neg")) * endless_b,
        "plus": n("a_pos") * n("b_pos") + n("a_neg") * n("b_neg"),
        "highest": n("a_high") * n("b_pos") + n("a_low") * n("b_neg") + (n("a_pos") + n("a_high")) * n("b_zero")}
    sums = both.groupBy(*group).agg(
        *(F.sum(c).alias(k) for k, c in pairs.items()), F.min("a_min").alias("a_min"), F.max("a_max").alias("a_max"),
        F.min("b_min").alias("b_min"), F.max("b_max").alias("b_max"))
    middle = F.floor((sum(map(n, pairs)) + 1) / 2)
    before_plus = n("lowest") + n("minus") + n("none")
    minus = (middle > n("lowest")) & (middle <= n("lowest") + n("minus"))
    plus = (middle > before_plus) & (middle <= before_plus + n("plus"))
    fixed = (F.when(middle == 0, F.lit(None).cast("double")).when(middle <= n("lowest"), NEG_INF)
             .when(middle > before_plus + n("plus"), POS_INF).otherwise(0.0))
    tiny, huge = 5e-324, 1.7e308
    return sums.select(
        *group, fixed.alias("fixed"), F.when(plus, 1).when(minus, -1).otherwise(0).alias("sign"),
        # Negative speedups rise as their size falls.
        F.when(plus, middle - before_plus).otherwise(n("lowest") + n("minus") - middle + 1).alias("rank"),
        F.when(plus, n("plus")).otherwise(n("minus")).alias("left"),
        F.greatest(n("a_min") / n("b_max") * (1 - NARROW), F.lit(tiny)).alias("from"),
        F.least(n("a_max") / n("b_min") * (1 + NARROW), F.lit(huge)).alias("to"))


def _open() -> Column:
    return (F.col("left") > FEW_PAIRS) & (F.col("to") > F.col("from") * (1 + NARROW))


def _side(values: DataFrame, state: DataFrame, group: Sequence[str], turn: bool) -> DataFrame:
    """Finite values other than zero by size; ``_s`` matches where the speedup has the sign that is sought."""
    sign = F.signum("y").cast("int") * (F.col("sign") if turn else F.lit(1))
    return (values.where((F.col("y") != 0) & (F.abs("y") < POS_INF)).join(state.where("sign <> 0"), list(group))
            .withColumn("_s", sign).withColumn("y", F.abs("y")))


def _narrowed(a: DataFrame, b: DataFrame, state: DataFrame, group: Sequence[str]) -> DataFrame:
    """One step of the search: the range between two neighbouring thresholds that holds the rank."""
    wide = state.where(_open())
    share = F.col("step") / (THRESHOLDS + 1)
    limit = F.exp(F.log("from") * (1 - share) + F.log("to") * share)
    steps = F.explode(F.sequence(F.lit(1), F.lit(THRESHOLDS))).alias("step")
    asked = _side(a, wide, group, True).select("_k", "_s", *group, "y", "w", "from", "to", steps)
    above = count_below(
        asked.select("_k", "_s", *group, "step", (F.col("y") / limit).alias("y"), F.col("w").alias("wa")),
        _side(b, wide, group, False).select("_k", "_s", "y", F.col("w").alias("upto"), F.lit(0).cast("long").alias("under")),
        ["_k", "_s"], [*group, "step"]).groupBy(*group, "step").agg(F.sum("upto").alias("above"))
    # All pairs of the sign lie above step 0 and below the last one; "over" counts those above the range.
    ends = wide.select(*group, "from", "to", "rank", "left", "over", "all", F.explode(
        F.sequence(F.lit(0), F.lit(THRESHOLDS + 1))).alias("step")).join(above, [*group, "step"], "left")
    count = (F.when(F.col("step") == 0, F.col("over") + F.col("left"))
             .when(F.col("step") > THRESHOLDS, F.col("over")).otherwise(F.coalesce("above", F.lit(0))))
    placed = ends.select("*", count.alias("count"), F.when(F.col("step") == 0, F.col("from")).when(
        F.col("step") > THRESHOLDS, F.col("to")).otherwise(limit).alias("limit"))
    # The value has all - rank pairs above it, so it lies above the last threshold with more than that.
    held = F.col("count") > F.col("all") - F.col("rank")
    found = placed.groupBy(*group).agg(
        F.max(F.when(held, F.struct("step", "limit", "count"))).alias("low"),
        F.min(F.when(~held, F.struct("step", "limit", "count"))).alias("high"))
    moved = state.join(found, list(group), "left")
    new = lambda value, old: F.when(F.col("low").isNull(), F.col(old)).otherwise(value).alias(old)
    return moved.select(*group, "fixed", "sign", "rank", "all", new(F.col("low.count") - F.col("high.count"), "left"),
                        new(F.col("high.count"), "over"), new(F.col("low.limit"), "from"), new(F.col("high.limit"), "to"))


def median_speedup(a_side: DataFrame, b_side: DataFrame, keys: Sequence[str], group: Sequence[str]) -> DataFrame:
    """``median_speedup`` per ``group``: the middle one of all speedups of an A row and a B row with equal ``keys``.

    Both sides have ``keys + [y]``, and ``group`` is part of the keys and never NULL. The lower middle one
    counts if their number is even; -infinity comes first and +infinity last. Pairs without a speedup do not
    count, and a group without any has NULL or no row.
    """
    ensure_checkpoint_dir(a_side.sparkSession)
    a, b = _sizes(a_side, keys, group), _sizes(b_side, keys, group)
    state = (_targets(a, b, group).withColumn("all", F.col("left")).withColumn("over", F.lit(0).cast("long")).checkpoint())
    while not state.where(_open() & (F.col("sign") != 0)).isEmpty():
        state = _narrowed(a, b, state, group).checkpoint()
    # Ranges of sizes about as wide as the range of speedups: partners lie in two or three of them.
    wide = F.greatest(F.log2(F.col("to") / F.col("from")), F.lit(NARROW / math.log(2)))
    place = lambda size: F.floor(F.log2(size) / wide)
    least, most = F.col("y") / F.col("to"), F.col("y") / F.col("from")
    left = _side(a, state, group, True).select(
        "_k", "_s", *group, "sign", "rank", "all", "over", "left", F.col("y").alias("y_a"), F.col("w").alias("w_a"),
        least.alias("least"), most.alias("most"),
        F.explode(F.sequence(place(F.greatest(least, F.lit(5e-324))), place(F.least(most, F.lit(1.7e308))))).alias("_at"))
    right = _side(b, state, group, False).select("_k", "_s", place(F.col("y")).alias("_at"), F.col("y").alias("y_b"),
                                                 F.col("w").alias("w_b"))
    pairs = left.join(right, ["_k", "_s", "_at"]).where((F.col("y_b") > F.col("least")) & (F.col("y_b") <= F.col("most")))
    sizes = pairs.groupBy(*group, "sign", "rank", "all", "over", "left", (F.col("y_a") / F.col("y_b")).alias("size")).agg(
        F.sum(F.col("w_a") * F.col("w_b")).alias("n"))
    upto = F.sum("n").over(Window.partitionBy(*group).orderBy("size"))
    below = F.col("all") - F.col("over") - F.col("left")
    middle = (sizes.withColumn("upto", upto + below).where(F.col("upto") >= F.col("rank"))
              .groupBy(*group).agg(F.min(F.struct("size", "sign")).alias("m")))
    return state.join(middle, list(group), "left").select(
        *group, F.when(F.col("sign") == 0, F.col("fixed")).otherwise(F.col("m.size") * F.col("m.sign")).alias("median_speedup"))
