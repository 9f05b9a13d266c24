"""Language identification by prediction by partial matching over bytes.

For each language a context tree holds how often each byte followed each context of up to three bytes.
The chance of a byte comes from the longest known context; a byte never seen there pays the escape
probability of that context and is coded one order lower, down to a uniform choice among 256 bytes.
The statistics are frozen after training, so every (context, byte) pair has a fixed code length in
bits, and a text's code length under each language is one table lookup per byte. The language with
the shortest code wins.

Training reads a bounded sample: about ``rows_per_language`` labelled rows of each language, chosen by
a hash of their ids; a null label is not used. Prediction reads only texts.

A null or empty text, or one without any letter, is ``und`` with score 0. Equally short codes go to the
language first in order. Without any labelled row every text is ``und``. Repeated rows are predicted
one by one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runcompare.llm import text as tx

ORDER = 3
ROWS_PER_LANGUAGE = 2000
LEAST_CONTEXT = 8
UNKNOWN = "und"


@dataclass
class ContextModel:
    """Frozen code lengths: ``bits[language, node * width + symbol]``."""

    languages: list[str]
    symbols: np.ndarray
    width: int
    nodes: np.ndarray
    bits: np.ndarray

    def code_lengths(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Bits that each text needs under each language."""
        total = np.zeros((len(offsets) - 1, len(self.languages)))
        filled = np.flatnonzero(np.diff(offsets) > 0)
        if not len(filled):
            return total
        starts = offsets[:-1][filled]
        symbol = self.symbols[data]
        context, before = np.zeros(len(data), np.int32), symbol
        for power in range(ORDER):
            before = np.concatenate([symbol[:1], before[:-1]])
            before[starts] = 0
            context += before * np.int32(self.width ** power)
        at = self.nodes[context] * self.width + symbol
        for k in range(len(self.languages)):
            total[filled, k] = np.add.reduceat(self.bits[k][at], starts, dtype=np.float64)
        return total


def _contexts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Each byte with the three before it in its text (0 before the start), packed in 32 bits."""
    packed, before = data.astype(np.uint32), data
    starts = offsets[:-1][np.diff(offsets) > 0]
    for j in range(1, ORDER + 1):
        before = np.concatenate([data[:1], before[:-1]])
        before[starts] = 0
        packed |= before.astype(np.uint32) << np.uint32(8 * j)
    return packed


def _place(id_column: str) -> Column:
    """A number from 0 up to 1 by a hash of the id, fine enough for any number of rows."""
    return F.shiftrightunsigned(F.xxhash64(id_column), 11) / 2.0 ** 53


def _sample(docs: DataFrame, rows_per_language: int) -> DataFrame:
    """About so many rows of each language, chosen by a hash of the id; one count per language is read first."""
    sizes = {row["label"]: row["count"] for row in docs.groupBy("label").count().collect()}
    if not sizes:
        return docs.select("text", "label")
    share = F.create_map(*(F.lit(v) for label, rows in sizes.items() for v in (label, rows_per_language / rows)))
    return docs.where(_place("doc_id") < share[F.col("label")]).select("text", "label")


def train(docs: DataFrame, label_column: str = "lang", id_column: str = "doc_id",
          text_column: str = "text", rows_per_language: int = ROWS_PER_LANGUAGE) -> ContextModel:
    """Count contexts over the sample in tasks, and turn the counts into code lengths."""
    rows = docs.where(F.col(label_column).isNotNull() & F.col(text_column).isNotNull()).select(
        F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"), F.col(label_column).alias("label"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run in tx.runs(batches):
            labels = run.column("label")
            for language in labels.unique().to_pylist():
                chosen = run.filter(pc.equal(labels, language))
                grams, times = np.unique(_contexts(*tx.flat(chosen.column("text"))), return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([language] * len(grams), pa.string()), pa.array(grams.astype(np.int64)),
                     pa.array(times)], ["label", "gram", "times"])

    counts = (_sample(rows, rows_per_language)
              .mapInArrow(count, "label string, gram long, times long")
              .groupBy("label", "gram").agg(F.sum("times").alias("times")).toArrow())
    return build(counts.column("label").to_pylist(), counts.column("gram").to_numpy(),
                 counts.column("times").to_numpy())


def build(labels: list[str], grams: np.ndarray, times: np.ndarray) -> ContextModel:
    """Code lengths from counts of packed (three-byte context, byte) pairs per language."""
    languages = sorted(set(labels))
    known = np.zeros(256, bool)
    for j in range(ORDER + 1):
        known[(grams >> (8 * j)) & 255] = True
    known[0] = False
    symbols = np.where(known, np.cumsum(known), 0).astype(np.int32)
    width = int(symbols.max()) + 1
    digits = [symbols[(grams >> (8 * j)) & 255].astype(np.int64) for j in range(ORDER + 1)]
    context = sum(d * width ** j for j, d in enumerate(digits[1:]))
    language = np.searchsorted(languages, labels)

    kept = np.bincount(context, times, width ** ORDER) >= LEAST_CONTEXT
    deep = np.flatnonzero(kept)
    nodes = np.arange(width ** ORDER, dtype=np.int32) % width ** 2
    nodes[deep] = width ** 2 + np.arange(len(deep))
    bits = np.empty((len(languages), (width ** 2 + len(deep)) * width), np.float32)
    for k in range(len(languages)):
        own = language == k
        chance = np.full((1, width), 1 / 256)
        for order in range(ORDER + 1):
            if order < ORDER:
                size, at = width ** order, (context % width ** order)[own]
                parent = np.arange(size) % max(1, width ** (order - 1))
                symbol, weight = digits[0][own], times[own]
            else:
                inside = own & kept[context]
                size, at = len(deep), nodes[context[inside]] - width ** 2
                parent, symbol, weight = deep % width ** (order - 1), digits[0][inside], times[inside]
            seen = np.bincount(at * width + symbol, weight, size * width).reshape(size, width)
            total, kinds = seen.sum(1, keepdims=True), (seen > 0).sum(1, keepdims=True)
            lower = chance[parent]
            escape = np.where(total > 0, kinds / np.maximum(total + kinds, 1), 1.0)
            chance = np.where(seen > 0, seen / np.maximum(total + kinds, 1), escape * lower)
            if order == ORDER - 1:
                bits[k, :size * width] = -np.log2(chance).ravel()
        bits[k, width ** (ORDER - 1) * width:] = -np.log2(chance).ravel()
    return ContextModel(languages, symbols, width, nodes, bits)


def _best(trees: ContextModel, column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Index of each text's language (-1: none), its score, and its bits per byte."""
    letters = pc.fill_null(pc.match_substring_regex(column, r"\p{L}"), False).to_numpy(zero_copy_only=False)
    if not trees.languages or not letters.any():
        return np.full(len(column), -1), np.zeros(len(column)), np.full(len(column), np.nan)
    data, offsets = tx.flat(column)
    bits = trees.code_lengths(data, offsets)
    least = bits.min(1)
    odds = 1 / np.exp2(np.maximum(least[:, None] - bits, -1000)).sum(1)
    return (np.where(letters, bits.argmin(1), -1), np.where(letters, odds, 0.0),
            np.where(letters, least / np.maximum(np.diff(offsets), 1), np.nan))


def predict(docs: DataFrame, model: ContextModel, id_column: str = "doc_id",
            text_column: str = "text") -> DataFrame:
    """``doc_id``, ``lang_pred``, ``score`` (0 to 1) and ``bits_per_byte`` under the predicted language."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*shared.value.languages, UNKNOWN], object)
        for run in tx.runs(batches):
            pick, score, rate = _best(shared.value, run.column("text"))
            yield pa.RecordBatch.from_arrays(
                [run.column("doc_id"), pa.array(names[pick], pa.string()), pa.array(score),
                 pa.array(rate, from_pandas=True)], ["doc_id", "lang_pred", "score", "bits_per_byte"])

    return (docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
            .mapInArrow(name, "doc_id long, lang_pred string, score double, bits_per_byte double"))


def in_known_language(docs: DataFrame, model: ContextModel, text_column: str = "text",
                      most_bits: float = 8.0) -> DataFrame:
    """The rows, with all their columns, whose text has letters and is shortened by some language's code.

    A text that needs ``most_bits`` or more per byte under every language is in none of them.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run in tx.runs(batches, text_column):
            pick, _, rate = _best(shared.value, run.column(text_column))
            yield run.filter(pa.array((pick >= 0) & (rate < most_bits)))

    return docs.mapInArrow(keep, docs.schema)


def fold(id_column: str, folds: int) -> Column:
    """A stable fold number from the id, for holding rows out of training."""
    return F.pmod(F.crc32(F.col(id_column).cast("string")), F.lit(folds))
