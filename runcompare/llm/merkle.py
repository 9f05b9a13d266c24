"""Merkle manifest of a table: one root for all rows, and a proof for each row.

Every row is a leaf, the digest of its columns. Each group of rows (say, a language) has a tree of its own
over its leaves in the order of their ids; the roots of the groups, in the order of their names, are the
leaves of the top tree. A node is the digest of up to ``FAN`` nodes below it.

Trees are built from blocks of neighbouring nodes, ``STEP`` levels at a time, so no task holds more than
one block and a large group is as spread out as many small ones. Proofs are made the same way: a block of
leaves works out which nodes it lacks, all leaves together; those are fetched once, the nodes that the
leaves share are derived from them, and each leaf's own proof is written out from there.

A digest is the SHA-256 of the inputs put one after the other, nodes as lower-case hexadecimal text. In a
leaf, a column is the length of its text in UTF-8 bytes, a colon and the text; null is ``-``. The null
group comes first, and so do null ids; repeated rows are leaves of their own. An empty table has no root
and no proofs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from runcompare.operators.ranking import with_positions

FAN = 8
STEP = 3
BLOCK = FAN ** STEP
TOP = -1
DOCUMENT_COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")
_NODE = "tree long, level int, at long, size long, digest binary"
_PROOF = ("id long, leaf string, subroot string, root string, proof_sha256 string, folded_root string, "
          "verified boolean")


def leaf_digest(columns: Sequence[Column]) -> Column:
    """Digest of a row's columns, as binary."""
    texts = [c.cast("string") for c in columns]
    framed = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.unhex(F.sha2(F.concat(*framed), 256))


def _digest(parts: Sequence[str]) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _grow_block(nodes: pa.Table) -> pa.Table:
    """The levels above one block of neighbouring nodes, as far as the block alone decides them."""
    nodes = nodes.sort_by("at")
    tree, level, at, size = (nodes.column(c)[0].as_py() for c in ("tree", "level", "at", "size"))
    below = [d.hex() for d in nodes.column("digest").to_pylist()]
    rows = []
    for _ in range(STEP):
        if size == 1:
            break
        below = [_digest(below[i:i + FAN]) for i in range(0, len(below), FAN)]
        level, at, size = level + 1, at // FAN, -(-size // FAN)
        rows += [(tree, level, at + i, size, bytes.fromhex(d)) for i, d in enumerate(below)]
    return pa.table([pa.array(c, t) for c, t in zip(zip(*rows), (
        pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()))], ["tree", "level", "at", "size", "digest"])


def _grow(leaves: DataFrame, folder: str, most: int) -> DataFrame:
    """Write all nodes above ``leaves`` (``most`` in the largest tree) and return them with the leaves."""
    nodes, level = leaves, 0
    while most > 1:
        path = f"{folder}/above-{level}"
        (nodes.where((F.col("level") == level) & (F.col("size") > 1))
         .groupBy("tree", F.floor(F.col("at") / BLOCK)).applyInArrow(_grow_block, _NODE).write.parquet(path))
        nodes = nodes.unionByName(leaves.sparkSession.read.schema(_NODE).parquet(path))
        level, most = level + STEP, -(-most // BLOCK)
    return nodes


def write(docs: DataFrame, folder: str, found: dict[str, Column] | None = None,
          columns: Sequence[str] = DOCUMENT_COLUMNS, group: str = "lang", id_column: str = "doc_id") -> None:
    """Write the manifest of ``docs`` below ``folder``: its leaves, and the nodes of all trees.

    ``found`` has, by column, what a later check finds in place of the values in ``docs``; without it, the
    check finds what was there.
    """
    spark = docs.sparkSession
    now = [(found or {}).get(c, F.col(c)) for c in columns]
    (docs.select(F.col(group).cast("string").alias("group"), F.col(id_column).cast("long").alias("id"),
                 leaf_digest([F.col(c) for c in columns]).alias("digest"),
                 (leaf_digest(now) if found else F.lit(None).cast("binary")).alias("found"))
     # Tells repeated rows apart, so that any number of them can be spread out.
     .withColumn("row", F.monotonically_increasing_id()).write.parquet(f"{folder}/rows"))
    rows = with_positions(spark.read.parquet(f"{folder}/rows"), ["group", "id", "digest", "row"], "place", "rows")
    groups = with_positions(rows.groupBy("group").agg(F.min("place").alias("first"), F.count("*").alias("size")),
                            ["first"], "tree", "trees").withColumnRenamed("group", "name")
    (rows.join(groups, F.col("group").eqNullSafe(F.col("name")))
     .select("id", "tree", F.lit(0).alias("level"), (F.col("place") - F.col("first")).alias("at"), "size", "trees",
             "digest", "found").write.parquet(f"{folder}/leaves"))
    leaves = spark.read.parquet(f"{folder}/leaves").select("tree", "level", "at", "size", "digest")
    most, trees = groups.agg(F.coalesce(F.max("size"), F.lit(0)), F.count("*")).first()
    nodes = _grow(leaves, f"{folder}/groups", most)
    roots = nodes.where("size = 1").select(F.lit(TOP).cast("long").alias("tree"), F.lit(0).alias("level"),
                                           F.col("tree").alias("at"), F.lit(trees).cast("long").alias("size"), "digest")
    roots.write.parquet(f"{folder}/roots")
    top = _grow(spark.read.parquet(f"{folder}/roots"), f"{folder}/top", trees)
    nodes.unionByName(top).select("tree", "level", "at", "digest").write.parquet(f"{folder}/nodes")


def _climb(tree: int, at: np.ndarray, size: int, trees: int) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Level by level to the root: tree, level, the places known there, and all places their parents need."""
    for number, known, count in ((tree, np.unique(at), size), (TOP, np.array([tree]), trees)):
        level = 0
        while count > 1:
            parents = np.unique(known // FAN)
            needed = (parents[:, None] * FAN + np.arange(FAN)).ravel()
            yield number, level, known, needed[needed < count]
            known, count, level = parents, -(-count // FAN), level + 1


def _lacking(leaves: pa.Table) -> pa.Table:
    """The nodes that the proofs of a block's leaves need and that its leaves do not give."""
    tree, size, trees = (leaves.column(c)[0].as_py() for c in ("tree", "size", "trees"))
    at = leaves.column("at").to_numpy()
    rows = [(tree, int(at[0]) // BLOCK, number, level, int(place))
            for number, level, known, needed in _climb(tree, at, size, trees)
            for place in np.setdiff1d(needed, known)]
    types = (pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64())
    return pa.table([pa.array([r[i] for r in rows], t) for i, t in enumerate(types)],
                    ["of_tree", "block", "tree", "level", "at"])


def _expand(leaves: pa.Table, fetched: pa.Table) -> pa.Table:
    """Each leaf's proof, and the root that follows from what was found in its place."""
    tree, size, trees = (leaves.column(c)[0].as_py() for c in ("tree", "size", "trees"))
    at = leaves.column("at").to_numpy()
    own = [d.hex() for d in leaves.column("digest").to_pylist()]
    nodes = {(tree, 0, int(place)): digest for place, digest in zip(at, own)}
    nodes.update(zip(zip(*(fetched.column(c).to_pylist() for c in ("tree", "level", "at"))),
                     (d.hex() for d in fetched.column("digest").to_pylist())))
    runs: dict[tuple[int, int, int], list[str]] = {}
    parents: dict[tuple[int, int, int], tuple[int, int, int]] = {}
    subroot = last = (tree, 0, int(at[0]))
    for number, level, known, needed in _climb(tree, at, size, trees):
        if number == TOP and level == 0:
            nodes[TOP, 0, tree] = nodes[last]
            parents[last] = (TOP, 0, tree)
        for parent in np.unique(known // FAN).tolist():
            last = (number, level + 1, parent)
            places = needed[needed // FAN == parent].tolist()
            runs[last] = [nodes[number, level, place] for place in places]
            nodes[last] = _digest(runs[last])
            parents.update(((number, level, place), last) for place in places)
        if number == tree:
            subroot = last
    root = nodes[last]
    beyond: dict[tuple[int, int, int], str] = {}

    def siblings(node: tuple[int, int, int]) -> str:
        """The other nodes of each run on the way from ``node`` to the root."""
        above = parents.get(node)
        if above is None:
            return ""
        if above not in beyond:
            beyond[above] = siblings(above)
        if above not in runs:
            return beyond[above]
        run, i = runs[above], node[2] % FAN
        return "".join(run[:i] + run[i + 1:]) + beyond[above]

    def fold(node: tuple[int, int, int], digest: str) -> str:
        while digest != nodes[node] and node in parents:
            above = parents[node]
            if above in runs:
                run, i = runs[above], node[2] % FAN
                digest = _digest(run[:i] + [digest] + run[i + 1:])
            node = above
        return root if digest == nodes[node] else digest

    places = [(tree, 0, int(place)) for place in at]
    folded = [fold(place, mine if other is None else other.hex())
              for place, mine, other in zip(places, own, leaves.column("found").to_pylist())]
    return pa.table([leaves.column("id"), pa.array(own), pa.array([nodes[subroot]] * len(own)),
                     pa.array([root] * len(own)), pa.array([_digest([siblings(p)]) for p in places]), pa.array(folded),
                     pa.array([f == root for f in folded])],
                    ["id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"])


def read(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """The leaves and the nodes of a manifest."""
    return spark.read.parquet(f"{folder}/leaves"), spark.read.parquet(f"{folder}/nodes")


def proofs(leaves: DataFrame, nodes: DataFrame) -> DataFrame:
    """Prove and check ``leaves``, all or some of those of a manifest, against its root.

    Returns ``id``, ``leaf``, ``subroot`` (its group's root), ``root``, ``proof_sha256`` (digest of the other
    nodes on the way to the root, from below), ``folded_root`` (what the way up gives for the row as it was
    found) and ``verified`` (whether that is the root).
    """
    block = F.floor(F.col("at") / BLOCK).alias("block")
    lacking = leaves.select("tree", "at", "size", "trees").groupBy("tree", block).applyInArrow(
        _lacking, "of_tree long, block long, tree long, level int, at long")
    fetched = lacking.join(nodes, ["tree", "level", "at"])
    return leaves.groupBy("tree", block).cogroup(fetched.groupBy("of_tree", "block")).applyInArrow(_expand, _PROOF)
