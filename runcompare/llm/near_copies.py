"""Near-duplicate documents: exact Jaccard join over word n-grams.

Overlaps are counted by a blocked sparse matrix product of the document by n-gram incidence. Its blocks
are families of documents: those that agree in all six minima of at least one band of random hash
orders, directly or over others. As many bands are taken as leave a pair right at the threshold unseen
with a chance of at most one in a billion, so the product is over a few similar documents instead of
all of them. Inside a family each row of the product gives the overlap counts with all other documents,
and pairs below the bounds that follow from the set sizes are dropped. A large family is cut into parts
of bounded size, each pair of parts being one task, and a task returns the number of links of each
document and only those links that join something new, never all pairs of a group.

Documents with equal sets are one representative throughout.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from runcompare.llm import text as tx
from runcompare.llm.components import components
from runcompare.operators.ranking import ensure_checkpoint_dir

BLOCK_GRAMS = 1 << 20
BAND_ROWS = 6
MISS = 1e-9
_WORDS = tx.word_bytes(tx.SPACES)


def _sets(batch: pa.RecordBatch, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct n-grams of each row's text, hashed to 64 bits, and where each row's set starts."""
    hashes, firsts = tx.words(*tx.flat(batch.column("text")), _WORDS)
    return tx.distinct(*tx.windows(hashes, firsts, width))


def _set_ids(grams: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """A 64-bit name for each set, from the sum of its members and its size."""
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(tx.mixed(grams + np.uint64(1)), dtype=np.uint64)])
    sizes = np.diff(firsts).astype(np.uint64)
    return tx.mixed(total[firsts[1:]] - total[firsts[:-1]] + sizes * np.uint64(0x9E3779B97F4A7C15)).view(np.int64)


def bands_needed(threshold: Fraction, rows: int = BAND_ROWS, miss: float = MISS) -> int:
    """Bands after which a pair right at the threshold stays unseen with a chance of at most ``miss``."""
    return math.ceil(math.log(miss) / math.log1p(-float(threshold) ** rows)) if threshold < 1 else 1


def _band_names(grams: np.ndarray, firsts: np.ndarray, sets: np.ndarray,
                bands: int) -> tuple[np.ndarray, np.ndarray]:
    """(name of a band's minima, set) for every band of every set that is not empty."""
    seeds = np.random.default_rng(11).integers(0, 1 << 32, (2, bands * BAND_ROWS), dtype=np.uint32)
    factors, shifts = seeds[0] | np.uint32(1), seeds[1]
    short = (grams >> np.uint64(32)).astype(np.uint32)
    filled = np.flatnonzero(np.diff(firsts) > 0)
    least = np.full((len(filled), bands * BAND_ROWS), np.uint32(0xFFFFFFFF))
    for row, at in enumerate(filled):
        for low in range(firsts[at], firsts[at + 1], 512):
            hashed = short[low:min(low + 512, firsts[at + 1]), None] * factors
            hashed += shifts
            np.minimum(least[row], hashed.min(0), out=least[row])
    names = np.tile(np.arange(bands, dtype=np.uint64), (len(filled), 1))
    for j in range(BAND_ROWS):
        names = tx.mixed(names * np.uint64(0x9E3779B97F4A7C15) + least[:, j::BAND_ROWS])
    return names.ravel(), np.repeat(sets[filled], bands)


def _merged(names: np.ndarray, sets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Reduce the sets of each band value to the first; the others each share a new value with that first."""
    order = np.lexsort((sets, names))
    names, sets = names[order], sets[order]
    first = np.concatenate([[True], names[1:] != names[:-1]]) if len(names) else np.zeros(0, bool)
    leader = sets[first][np.cumsum(first) - 1]
    pairs = np.unique(np.stack([leader, sets], 1)[(leader != sets)], axis=0)
    link = tx.mixed(tx.mixed(pairs[:, 0].view(np.uint64)) + pairs[:, 1].view(np.uint64))
    return (np.concatenate([names[first], link, link]),
            np.concatenate([sets[first], pairs[:, 0], pairs[:, 1]]))


def links_in_block(grams: np.ndarray, firsts: np.ndarray, side: np.ndarray, across: bool, copies: np.ndarray,
                   threshold: Fraction) -> tuple[list[tuple[int, int]], np.ndarray]:
    """Links between rows of one block pair that join something not yet joined, and each row's linked documents.

    ``side`` holds 0 for rows of the first block and 1 for those of the second; with ``across`` only
    links between the two are sought. A row stands for ``copies`` documents. Each row of the sparse product is one count over the posting lists of the
    row's n-grams.
    """
    sizes = np.diff(firsts)
    count = len(sizes)
    owner = np.repeat(np.arange(count), sizes)
    order = np.argsort(grams, kind="stable")
    ranked, posting = grams[order], owner[order]
    new = np.concatenate([[True], ranked[1:] != ranked[:-1]]) if len(ranked) else np.zeros(0, bool)
    heads = np.concatenate([np.flatnonzero(new), [len(ranked)]])
    column = np.empty(len(grams), np.int64)
    column[order] = np.cumsum(new) - 1
    shared = np.diff(heads) > 1
    up, down = threshold.numerator, threshold.denominator
    label, found, links = np.arange(count), [], np.zeros(count, np.int64)
    for i in range(count):
        if across and side[i]:
            continue
        columns = column[firsts[i]:firsts[i + 1]]
        columns = columns[shared[columns]]
        if not len(columns):
            continue
        overlap = np.bincount(np.concatenate([posting[heads[c]:heads[c + 1]] for c in columns]),
                              minlength=count)
        linked = down * overlap >= up * (sizes[i] + sizes - overlap)
        linked &= (side != side[i]) if across else (np.arange(count) > i)
        links[i] += copies[linked].sum()
        links[linked] += copies[i]
        linked &= label != label[i]
        for j in np.flatnonzero(linked):
            if label[j] != label[i]:
                found.append((i, int(j)))
                label[label == label[j]] = label[i]
    return found, links


def near_copies(docs: DataFrame, width: int = 5, threshold: float | Fraction = Fraction(4, 5),
                id_column: str = "doc_id", text_column: str = "text",
                block_grams: int = BLOCK_GRAMS) -> DataFrame:
    """One row per document: ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links``.

    ``n_shingles`` counts the distinct runs of ``width`` words, A-Z lower-cased; a shorter text is one
    run. Two documents are linked when intersection / union >= ``threshold``; ``component_id`` is the
    smallest id reachable over links, the document's own included; ``n_links`` counts the documents linked directly. Null, empty and blank texts have
    no shingles and are linked with nothing. Equal texts are linked. Other columns are not read.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    threshold = Fraction(threshold).limit_denominator(10_000)
    bands = bands_needed(threshold)
    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run in tx.runs(batches):
            grams, firsts = _sets(run, width)
            yield pa.RecordBatch.from_arrays(
                [run.column("doc_id"), pa.array(np.diff(firsts)), pa.array(_set_ids(grams, firsts))],
                ["doc_id", "n_shingles", "set_id"])

    def minima(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run in tx.runs(batches):
            grams, firsts = _sets(run, width)
            names, sets = _merged(*_band_names(grams, firsts, _set_ids(grams, firsts), bands))
            yield pa.RecordBatch.from_arrays([pa.array(names.view(np.int64)), pa.array(sets)],
                                             ["band", "set_id"])

    described = rows.mapInArrow(describe, "doc_id long, n_shingles long, set_id long").checkpoint()
    sets = (described.where("n_shingles > 0").groupBy("set_id")
            .agg(F.min("doc_id").alias("first_id"), F.first("n_shingles").alias("n_shingles"),
                 F.count("*").alias("copies")))
    same_band = Window.partitionBy("band").orderBy("set_id")
    family = components(
        rows.select("text").mapInArrow(minima, "band long, set_id long")
        .select("set_id", F.first("set_id").over(same_band).alias("leader")).where("set_id <> leader"))
    members = family.select(F.col("node").alias("set_id"), F.col("component").alias("family")).join(sets, "set_id")
    blocks = members.groupBy("family").agg(
        F.ceil(F.sum("n_shingles") / F.lit(block_grams)).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("first_id"), F.col("blocks")).cast("int")
    dealt = (members.join(blocks, "family").withColumn("own", own)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("first_id", "family", "copies", F.least("own", "other").alias("low"),
                     F.greatest("own", "other").alias("high"),
                     (F.col("own") > F.col("other")).cast("int").alias("side")))

    def product(table: pa.Table) -> pa.Table:
        ids, side, copies, low, high = (
            table.column(c).to_numpy() for c in ("first_id", "side", "copies", "low", "high"))
        sets_of = [_sets(run, width) for run in tx.runs(table.combine_chunks().to_batches())]
        grams = np.concatenate([g for g, _ in sets_of])
        firsts = np.concatenate([[0], np.cumsum(np.concatenate([np.diff(f) for _, f in sets_of]))])
        found, links = links_in_block(grams, firsts, side, low[0] != high[0], copies, threshold)
        a, b = (np.array([ids[pair[k]] for pair in found], np.int64) for k in (0, 1))
        # A row without a partner holds the number of links.
        counted = np.flatnonzero(links)
        return pa.table({"a": np.concatenate([a, ids[counted]]),
                         "b": pa.array(b.tolist() + [None] * len(counted), pa.int64()),
                         "n_links": np.concatenate([np.zeros(len(a), np.int64), links[counted]])})

    links = (rows.join(dealt, rows.doc_id == dealt.first_id).drop("doc_id")
             .groupBy("family", "low", "high").applyInArrow(product, "a long, b long, n_links long").checkpoint())
    counts = links.where("b is null").groupBy(F.col("a").alias("first_id")).agg(F.sum("n_links").alias("others"))
    linked = components(links.where("b is not null")).select(F.col("node").alias("first_id"), "component")
    named = sets.join(linked, "first_id", "left").join(counts, "first_id", "left").select(
        "set_id", F.coalesce("component", "first_id").alias("component"),
        (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("n_links"))
    return described.join(named, "set_id", "left").select(
        "doc_id", "n_shingles",
        F.when(F.col("n_shingles") > 0, F.col("component")).otherwise(F.col("doc_id")).alias("component_id"),
        F.when(F.col("n_shingles") > 0, F.col("n_links")).otherwise(0).alias("n_links"))
