"""Exact top-k search by inner product: a Voronoi join of queries and vectors.

Every vector belongs to the nearest of ``PIVOTS`` pivots, which are rows drawn by a hash of their ids. From a
summary of each cell (its reach, and the vectors closest to its pivot) follow two bounds for each cell of
queries: a score that the k-th best is sure to have, and the best score that another cell can offer. Only
cells that can still matter are sent to those queries. Queries and vectors travel in packed blocks, and one
task solves a bounded share of queries against a bounded share of vectors by matrix products, so neither a
large cell nor many equal vectors can fill a task.

A vector's components become whole numbers, ``floor(256 * x)``; scores are exact sums of products, and the
nearest 64-bit number where one is out of range. Equal scores go to the smaller id. A row never finds rows
with its own id; other repeated rows are all found. Of query rows with the same id, the smallest vector
counts. Rows without an id or vector, and vectors with null or non-finite components, take no part; only
vectors of equal length are compared. An empty table gives no rows. Other columns are not read.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from runcompare.operators.ranking import ensure_checkpoint_dir

PIVOTS = 256
# Numbers in a packed block, in the blocks that a packing task holds, and in one task's share of a join.
BLOCK_VALUES, HELD_VALUES, SHARE_VALUES = 1 << 18, 1 << 23, 1 << 22
_OUTSIDE = -1
_LARGEST = np.finfo(np.float64).max
_BLOCK = ("cell int, length int, amount long, radius double, reach double, near array<struct<gap:double,id:long>>, "
          "ids binary, vectors binary")


def _whole(vectors: np.ndarray) -> np.ndarray:
    with np.errstate(over="ignore"):
        return np.clip(np.floor(256.0 * vectors.astype(np.float64)), -_LARGEST, _LARGEST)


def _usable(vectors: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return vectors.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).alias("vector")).where(
        F.col("id").isNotNull() & F.col("vector").isNotNull() & F.forall("vector", finite))


def _blocks(vectors: DataFrame, pivots: list[np.ndarray], k: int) -> DataFrame:
    """Vectors packed by cell, each block with its own summary; cell -1 has lengths that no pivot has."""

    def block(cell: int, ids: np.ndarray, rows: np.ndarray) -> tuple:
        center = pivots[cell] if cell != _OUTSIDE else np.zeros(rows.shape[1])
        with np.errstate(over="ignore"):
            gaps = np.linalg.norm(rows - center, axis=1)
            reach = float(np.linalg.norm(rows, axis=1).max())
        # Whole numbers up to 2 ** 24 fit the shorter type.
        short = np.abs(rows).max(initial=0) <= 2 ** 24
        order = np.argsort(gaps)
        closest = order[np.sort(np.unique(ids[order], return_index=True)[1])[:k + 1]]
        return (cell, rows.shape[1], rows.size, float(gaps.max()), reach,
                [{"gap": gaps[i], "id": ids[i]} for i in closest], ids.tobytes(),
                rows.astype(np.float32 if short else np.float64).tobytes())

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[tuple[int, int], list] = defaultdict(list)
        amount: dict[tuple[int, int], int] = defaultdict(int)

        def emptied(keys: Iterable[tuple[int, int]]) -> Iterator[pa.RecordBatch]:
            for key in keys:
                ids, rows = (np.concatenate(c) for c in zip(*held.pop(key)))
                amount.pop(key)
                step = max(1, BLOCK_VALUES // max(1, rows.shape[1]))
                out = [block(key[1], ids[i:i + step], rows[i:i + step]) for i in range(0, len(ids), step)]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types)], names)

        for batch in batches:
            lengths = pc.list_value_length(batch.column("vector")).to_numpy(zero_copy_only=False)
            for length in np.unique(lengths).tolist():
                part = batch.filter(pa.array(lengths == length))
                ids = part.column("id").to_numpy()
                rows = _whole(part.column("vector").flatten().to_numpy()).reshape(len(ids), length)
                alike = [i for i, p in enumerate(pivots) if len(p) == length]
                cells = np.full(len(ids), _OUTSIDE)
                if alike:
                    centers = np.stack([pivots[i] for i in alike])
                    with np.errstate(over="ignore", invalid="ignore"):
                        cells = np.array(alike)[np.argmin((centers ** 2).sum(1) - 2 * rows @ centers.T, axis=1)]
                for cell in np.unique(cells).tolist():
                    held[length, cell].append((ids[cells == cell], rows[cells == cell]))
                    amount[length, cell] += int((cells == cell).sum()) * length
            yield from emptied([key for key, size in amount.items() if size >= BLOCK_VALUES])
            if sum(amount.values()) > HELD_VALUES:
                yield from emptied(list(held))
        yield from emptied(list(held))

    names = ["cell", "length", "amount", "radius", "reach", "near", "ids", "vectors"]
    types = [pa.int32(), pa.int32(), pa.int64(), pa.float64(), pa.float64(),
             pa.list_(pa.struct([("gap", pa.float64()), ("id", pa.int64())])), pa.binary(), pa.binary()]
    return vectors.mapInArrow(pack, _BLOCK)


def _summaries(blocks: DataFrame) -> list[Row]:
    """One row per cell: how much it holds, its radius around the pivot and its longest vector."""
    return blocks.groupBy("cell").agg(F.sum("amount").alias("amount"), F.max("radius").alias("radius"),
                                      F.max("reach").alias("reach")).orderBy("cell").collect()


def _closest(blocks: DataFrame, k: int) -> dict[int, list[tuple[float, int]]]:
    """By cell, the k + 1 vectors with different ids that are closest to the pivot."""
    each = (blocks.where(F.col("cell") != _OUTSIDE).select("cell", F.explode("near").alias("n"))
            .groupBy("cell", "n.id").agg(F.min("n.gap").alias("gap")))
    rank = F.row_number().over(Window.partitionBy("cell").orderBy("gap", "id"))
    found = defaultdict(list)
    for row in each.withColumn("rank", rank).where(F.col("rank") <= k + 1).collect():
        found[row["cell"]].append((row["gap"], row["id"]))
    return found


def _needed(pivots: list[np.ndarray], cells: list[Row], queries: list[Row],
            closest: dict[int, list[tuple[float, int]]], k: int) -> dict[int, tuple[float, set[int]]]:
    """For each cell of queries: a score that their k-th best reaches, and the cells that may hold one as good."""
    result = {}
    for query in queries:
        if query["cell"] == _OUTSIDE:
            result[_OUTSIDE] = (-np.inf, {_OUTSIDE})
            continue
        own = pivots[query["cell"]]
        others = [c for c in cells if c["cell"] != _OUTSIDE and len(pivots[c["cell"]]) == len(own)]
        if not others:
            result[query["cell"]] = (-np.inf, set())
            continue
        with np.errstate(over="ignore", invalid="ignore"):
            centers = np.stack([pivots[c["cell"]] for c in others])
            inner, spread = centers @ own, query["radius"] * np.linalg.norm(centers, axis=1)
            sure: dict[int, float] = {}
            for cell, middle, apart in zip(others, inner, spread):
                for gap, row_id in closest[cell["cell"]]:
                    score = middle - apart - query["reach"] * gap
                    sure[row_id] = min(score, sure.get(row_id, np.inf))
            reach = np.array([c["reach"] for c in others])
            best = np.minimum(inner + spread + query["reach"] * np.array([c["radius"] for c in others]),
                              query["reach"] * reach)
            # One of the k + 1 may be the query itself. The slack covers rounding.
            least = sorted(sure.values(), reverse=True)[k] if len(sure) > k else -np.inf
            least = min(least, 2.0 ** 62) - 1e-9 * query["reach"] * reach.max() - 1
        least = least if np.isfinite(least) else -np.inf
        result[query["cell"]] = (least, {c["cell"] for c, b in zip(others, best) if not b < least})
    return result


def _shares(cells: list[Row]) -> dict[int, range]:
    """By cell, the shares it is dealt to; small cells share one, a large cell fills several."""
    result, before = {}, 0
    for cell in cells:
        after = before + max(1, cell["amount"])
        result[cell["cell"]] = range(before // SHARE_VALUES, (after - 1) // SHARE_VALUES + 1)
        before = after
    return result


def _dealt(blocks: DataFrame, shares: dict[int, range], own: str, partners: dict[int, set[int]], other: str) -> DataFrame:
    """Every block once for each share of the other side that needs its cell."""
    rows = [(cell, s.start, len(s), sorted(partners[cell])) for cell, s in shares.items() if partners.get(cell)]
    # At most one row per pivot.
    table = blocks.sparkSession.createDataFrame(rows, "cell int, first int, wide int, partners array<int>")
    return (blocks.join(F.broadcast(table), "cell")
            .withColumn(own, F.col("first") + F.pmod(F.xxhash64("ids"), F.col("wide")).cast("int"))
            .select("cell", "length", "ids", "vectors", own, F.explode("partners").alias(other)))


def _exact(queries: np.ndarray, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Both sides in the fastest type that holds all sums of their products exactly."""
    with np.errstate(over="ignore"):
        most = np.linalg.norm(queries.astype(np.float64), axis=1).max() * np.linalg.norm(
            vectors.astype(np.float64), axis=1).max()
    if most < 2 ** 52:
        kind = np.float32 if most < 2 ** 23 else np.float64
        return queries.astype(kind), vectors.astype(kind)
    return tuple(np.array([int(v) for v in m.ravel()], object).reshape(m.shape) for m in (queries, vectors))


def best_scores(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int,
                floor: float = -np.inf) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query id, id and score of each query's ``k`` best vectors that score more than ``floor``."""
    order = np.argsort(ids, kind="stable")
    ids, (queries, vectors) = ids[order], _exact(queries, vectors[order])
    row = np.zeros(0, np.int64)
    found, score = np.zeros(0, np.int64), np.zeros(0, queries.dtype)
    least = np.full(len(queries), floor)
    low, wide = 0, 64
    while low < len(ids):
        some = ids[low:low + wide]
        scores = queries @ vectors[low:low + wide].T
        if scores.dtype == object:
            scores = np.clip(scores, -2 ** 63, 2 ** 63 - 1)
        # Ids rise, so a later vector must score more to count.
        hit = scores > least[:, None]
        hit &= query_ids[:, None] != some
        at, column = np.nonzero(hit)
        if len(at):
            row, found, score = (np.concatenate(c) for c in (
                (row, at), (found, some[column]), (score, scores[at, column])))
            order = np.lexsort((found, -score, row))
            row, found, score = row[order], found[order], score[order]
            rank = np.arange(len(row)) - np.searchsorted(row, row)
            full = rank == k - 1
            reached = score[full].astype(np.float64)
            if score.dtype == object:
                reached = np.nextafter(reached, -np.inf)
            least[row[full]] = np.maximum(least[row[full]], reached)
            row, found, score = (c[rank < k] for c in (row, found, score))
        low, wide = low + wide, min(2 * wide, 4096)
    return query_ids[row], found, score.astype(np.int64)


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 5, id_column: str = "vec_id",
            vector_column: str = "embedding") -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` of the ``k`` best vectors for each query."""
    ensure_checkpoint_dir(vectors.sparkSession)
    rows = _usable(vectors, id_column, vector_column)
    asked = _usable(queries, id_column, vector_column).groupBy("id").agg(F.min("vector").alias("vector"))
    pivots = [_whole(np.array(r["vector"])) for r in rows.orderBy(F.xxhash64("id"), "id").limit(PIVOTS).collect()]
    data, query = _blocks(rows, pivots, k).checkpoint(), _blocks(asked, pivots, k).checkpoint()
    cells, query_cells = _summaries(data), _summaries(query)
    needed = _needed(pivots, cells, query_cells, _closest(data, k), k)
    parts, groups = _shares(cells), _shares(query_cells)
    wanted, wanting = defaultdict(set), defaultdict(set)
    for cell, (_, others) in needed.items():
        for other in others:
            wanted[cell].update(parts[other])
            wanting[other].update(groups[cell])

    def merged(blocks: pa.Table) -> dict[tuple[int, int], tuple[np.ndarray, np.ndarray]]:
        held = defaultdict(list)
        for cell, length, ids, values in zip(*(blocks.column(c).to_pylist() for c in (
                "cell", "length", "ids", "vectors"))):
            ids = np.frombuffer(ids, np.int64)
            kind = np.float32 if len(values) == 4 * length * len(ids) else np.float64
            held[cell, length].append((ids, np.frombuffer(values, kind).reshape(len(ids), length)))
        return {key: tuple(np.concatenate(c) for c in zip(*some)) for key, some in held.items()}

    def solve(asked: pa.Table, given: pa.Table) -> pa.Table:
        have, result = merged(given), [(np.zeros(0, np.int64),) * 3]
        joined: dict[tuple, tuple[np.ndarray, np.ndarray]] = {}
        for (cell, length), (query_ids, values) in merged(asked).items():
            floor, others = needed[cell]
            chosen = tuple(key for key in have if key[0] in others and key[1] == length)
            if chosen and chosen not in joined:
                joined = {chosen: tuple(np.concatenate(c) for c in zip(*(have[key] for key in chosen)))}
            for low in range(0, len(query_ids) if chosen else 0, 1024):
                result.append(best_scores(query_ids[low:low + 1024], values[low:low + 1024], *joined[chosen], k, floor))
        return pa.table([np.concatenate(c) for c in zip(*result)], ["query_id", "vec_id", "score"])

    found = (_dealt(query, groups, "group", wanted, "part").groupBy("group", "part")
             .cogroup(_dealt(data, parts, "part", wanting, "group").groupBy("group", "part"))
             .applyInArrow(solve, "query_id long, vec_id long, score long"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
