"""Counting the B rows that lie below each A row, case by case, without pairing them.

The rows of a case are cut into fine value ranges by a fixed function of the value, so that a case of any
size is sorted by many tasks. Inside a range, running counts give the B rows below each A row; across ranges,
running counts over one row per range do. Both cases and ranges need only equality and order, and no step
depends on how many rows a case has.

Where both sides have many groups, such as every algorithm against every other, the rows are sorted across all
tasks instead, and each task keeps a running count for every group of B rows. So no row is repeated per group.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runcompare.functions.columns import value_range

# Ranges for each doubling of the value.
RANGES = 1024
# Name, aggregate and value, both in SQL.
Part = tuple[str, str, str]


def count_below(a: DataFrame, b: DataFrame, keys: Sequence[str], group: Sequence[str] = (),
                parts: Sequence[Part] = (), totals: Sequence[Part] = ()) -> DataFrame:
    """Per ``keys + group``: weighted counts of B rows below the A rows of the same keys.

    ``a`` has ``keys + group + [y, wa]`` and ``b`` has ``keys + [y, upto, under]``. ``upto`` adds ``wa`` times
    the sum of B's ``upto`` over values up to the A value, ``under`` the same over smaller values; rows without
    a value count nothing. ``parts`` are further aggregates of the A rows: name, aggregate and expression, where
    the aggregate of aggregates is the aggregate of all (sum, max, min). ``totals`` are such aggregates of all B
    rows of the same keys; they may use ``b``'s further column ``wb``. Keys without an A row have no row.
    """
    # SQL text: a plan of this size takes seconds to put together from single columns, and streams do it often.
    own = [f"`{c}`" for c in keys]
    grouped, by = [*own, *(f"`{c}`" for c in group)], ", ".join(own)
    rows = a.selectExpr(*grouped, "y", "wa", *(["0L as wb"] if totals else []), "0L as upto", "0L as under",
                        "true as is_a").unionByName(
        b.selectExpr(*own, "y", "0L as wa", *(["wb"] if totals else []), "upto", "under",
                     "false as is_a"), allowMissingColumns=True).withColumn("_range", value_range(F.col("y"), RANGES))
    running = "over (partition by {}, _range order by y, {} rows between unbounded preceding and current row)"
    # Of equal values, B rows come first where they count, and last where they do not.
    ranked = rows.selectExpr("*", f"sum(upto) {running.format(by, 'is_a')} as _upto",
                             f"sum(under) {running.format(by, 'is_a desc')} as _under")
    weight = "if(y is not null, wa, 0L)"
    ranges = ranked.groupBy(*keys, "_range", "is_a", *group).agg(*map(F.expr, [
        f"sum({weight}) as _w", f"sum({weight} * _upto) as _a_upto", f"sum({weight} * _under) as _a_under",
        "sum(upto) as upto", "sum(under) as under",
        *(f"{how}(if(is_a, {value}, null)) as {name}" for name, how, value in parts),
        *(f"{how}(if(is_a, null, {value})) as {name}" for name, how, value in totals)]))
    before = f"over (partition by {by} order by _range range between unbounded preceding and 1 preceding)"
    summed = ranges.selectExpr(
        *grouped, "is_a", *(name for name, _, _ in parts),
        *(f"{how}({name}) over (partition by {by}) as {name}" for name, how, _ in totals),
        f"_a_upto + _w * coalesce(sum(upto) {before}, 0L) as upto",
        f"_a_under + _w * coalesce(sum(under) {before}, 0L) as under")
    return summed.where("is_a").groupBy(*keys, *group).agg(*map(F.expr, [
        "sum(upto) as upto", "sum(under) as under", *(f"{how}({name}) as {name}" for name, how, _ in parts),
        *(f"max({name}) as {name}" for name, _, _ in totals)]))


def count_group_pairs(a: DataFrame, b: DataFrame, keys: Sequence[str], a_group: Sequence[str],
                      b_group: Sequence[str]) -> DataFrame:
    """Per ``a_group + b_group``: ``pairs`` of rows with equal keys whose B value is not above the A value.

    ``a`` has ``keys + a_group + [y, w]`` and ``b`` has ``keys + b_group + [y, w]``, where ``w`` is how often the
    row counts and ``y`` is not NULL. Groups without such a pair have no row. The rows of one key may lie in
    several tasks: each task counts the pairs inside it, and hands on only the sums of its first and last key,
    from which the pairs between tasks are counted in the same way.
    """
    def named(columns: Sequence[str], prefix: str) -> dict[str, str]:
        return {c: f"{prefix}{i}" for i, c in enumerate(columns)}

    key, ga, gb = named(keys, "_key"), named(a_group, "_a"), named(b_group, "_b")
    own, groups = list(key.values()), ["is_a", *ga.values(), *gb.values()]

    def side(rows: DataFrame, group: dict[str, str], is_a: bool) -> DataFrame:
        return rows.select(*(F.col(c).alias(n) for c, n in [*key.items(), *group.items()]),
                           F.col("y").cast("double").alias("y"), F.col("w").cast("long").alias("w"),
                           F.lit(is_a).alias("is_a"))

    rows = side(a, ga, True).unionByName(side(b, gb, False), allowMissingColumns=True).select(
        *own, "y", *groups, "w", F.lit(0).cast("long").alias("pairs"))

    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _count_sorted(batches, len(own), len(ga))

    # Of equal values, B rows come first. Equal values are never split between tasks.
    order = [*own, "y", "is_a"]
    inside = rows.repartitionByRange(*own, "y").sortWithinPartitions(*order).mapInArrow(count, schema)
    edges = inside.groupBy(*own, "y", *groups).agg(F.sum("w").alias("w"), F.sum("pairs").alias("pairs"))
    between = edges.repartition(*own).sortWithinPartitions(*order).mapInArrow(count, schema)
    return between.where("is_a is null").groupBy(
        *(F.col(n).alias(c) for c, n in [*ga.items(), *gb.items()])).agg(F.sum("pairs").alias("pairs"))


def _count_sorted(batches: Iterator[pa.RecordBatch], n_keys: int, n_a: int) -> Iterator[pa.RecordBatch]:
    """Pairs inside one task, as rows without a value, then the sums of its first and last key.

    These sums take the task's number as their value, those of B rows half more, so that they count only for later
    tasks. Rows without a value are pairs counted before and are passed on.
    """
    part = TaskContext.get().partitionId()
    current, held, first = None, Counter(), True

    def output(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    def edge(schema: pa.Schema) -> pa.RecordBatch:
        return output([(*current, part + (0.0 if g[0] else 0.5), *g, n, 0) for g, n in held.items()], schema)

    for batch in batches:
        schema = pa.schema([f.with_nullable(True) for f in batch.schema])
        batch = pa.RecordBatch.from_arrays(batch.columns, schema=schema)
        known = pc.is_valid(batch.column("y"))
        yield batch.filter(pc.invert(known))
        batch = batch.filter(known)
        if batch.num_rows == 0:
            continue
        keys, last = batch.columns[:n_keys], batch.num_rows - 1
        changed = np.zeros(last + 1, bool)
        changed[0] = current is not None and current != tuple(c[0].as_py() for c in keys)
        for c in keys:
            here, before = c.slice(1), c.slice(0, last)
            changed[1:] |= pc.or_(pc.fill_null(pc.not_equal(here, before), False),
                                  pc.xor(pc.is_null(here), pc.is_null(before))).to_numpy(zero_copy_only=False)
        starts = np.flatnonzero(changed)
        weights = batch.column("w").to_numpy()
        codes, names = _numbered(batch.columns[n_keys + 1:-2])
        is_a = np.array([n[0] for n in names])

        def sums(low: int, high: int) -> Counter:
            total = np.zeros(len(names), np.int64)
            np.add.at(total, codes[low:high], weights[low:high])
            return Counter({n: t for n, t in zip(names, total.tolist()) if t})

        # The key that earlier batches began goes on until the first change.
        head = sums(0, starts[0] if len(starts) else last + 1)
        pairs = Counter({(x, y): n * m for x, n in head.items() if x[0] for y, m in held.items() if not y[0]})
        rows = np.flatnonzero(is_a[codes])
        begin = np.concatenate([[0], starts])[np.cumsum(changed)[rows]]
        for number in np.flatnonzero(~is_a):
            running = np.concatenate([[0], np.cumsum(np.where(codes == number, weights, 0))])
            total = np.zeros(len(names), np.int64)
            np.add.at(total, codes[rows], weights[rows] * (running[rows] - running[begin]))
            for at in np.flatnonzero(total):
                pairs[names[at], names[number]] += int(total[at])
        if pairs:
            yield output([(*[None] * (n_keys + 2), *x[1:n_a + 1], *y[n_a + 1:], 0, n) for (x, y), n in pairs.items()],
                         schema)

        if current is None:
            current = tuple(c[0].as_py() for c in keys)
        held.update(head)
        if len(starts):
            if first and held:
                yield edge(schema)
            first, held = False, sums(starts[-1], last + 1)
            current = tuple(c[last].as_py() for c in keys)
    if held:
        yield edge(schema)


def _numbered(columns: Sequence[pa.Array]) -> tuple[np.ndarray, list[tuple]]:
    """A number for each row, equal for equal rows, and the values that each number stands for."""
    codes = np.zeros(len(columns[0]), np.int64)
    for column in columns:
        found = column.dictionary_encode(null_encoding="encode")
        codes = codes * len(found.dictionary) + found.indices.to_numpy()
    _, at, codes = np.unique(codes, return_index=True, return_inverse=True)
    return codes, list(zip(*(c.take(pa.array(at)).to_pylist() for c in columns)))
