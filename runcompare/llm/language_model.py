"""Scoring texts with a smoothed word model and a log-bilinear neural model.

Word counts come from all training texts. The neural model predicts the next word from the two tokens before
it, each with its own weights for its position. Every word, however rare, has a cell by its hash, and each of
the ``CLASSES * CLASSES`` cells has a vector as context and one as prediction, so the model's tables keep their
size while its words grow with the corpus. A word's chance is that of its cell's class, times that of the cell
within the class, times the word's share of the cell by its smoothed count. The first two are normalised over
all classes and over all cells of the class by batched matrix products. A cell has room for one unknown word.

Vectors are trained by noise-contrastive estimation: a logistic decision tells each token from ``NOISE`` tokens
drawn from the same batch, for the classes and within each class. Every partition makes one pass over its own
texts from the same start, and each vector is then averaged by how much the partitions learned about it, so
training grows with the corpus and needs no shared state.

A token is a word of bytes other than white space, A-Z lower-cased; each text has one more token, its
end. Null and empty texts consist of that end alone. Rows with the same id are reported as one text.
Without training texts every count is zero. Only the id and text columns are read.
"""

from __future__ import annotations

import copy
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runcompare.llm import text as tx
from runcompare.operators.ranking import ensure_checkpoint_dir

CLASSES = 256
CELLS = CLASSES * CLASSES
WIDTH = 16
NOISE = 4
BATCH = 16_384
RATE = 0.1
# Words whose counts every task holds; those of all other words are joined.
HELD_WORDS = 1 << 18
BLOCK_ROWS = 2048
_MOST = 60.0
_END_WORD = np.uint64(0x1F3D5B79_2468ACE1)
_WORDS = tx.word_bytes(tx.SPACES)
# Rows of the table of vectors: contexts, cells, classes, and the weights of the two positions.
_CELL, _CLASS, _NEAR, _FAR = CELLS, 2 * CELLS, 2 * CELLS + CLASSES, 2 * CELLS + CLASSES + 1


def _tokens(run: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Token hashes of all texts, each text followed by its end, and where each text starts."""
    hashes, firsts = tx.words(*tx.flat(run.column("text")), _WORDS)
    return np.insert(hashes, firsts[1:], _END_WORD), firsts + np.arange(len(firsts))


def _word_counts(docs: DataFrame) -> DataFrame:
    """``word`` (hash) and ``times`` over all texts; each task merges its counts before the shuffle."""

    def merge(held: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
        words, at = np.unique(np.concatenate([w for w, _ in held]), return_inverse=True)
        return words, np.bincount(at, np.concatenate([t for _, t in held])).astype(np.int64)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for run in tx.runs(batches):
            held.append(np.unique(_tokens(run)[0], return_counts=True))
            size += len(held[-1][0])
            if size > 2_000_000:
                held = [merge(held)]
                size = len(held[0][0])
                if size > 1_500_000:
                    yield batch(*held[0])
                    held, size = [], 0
        if held:
            yield batch(*merge(held))

    def batch(words: np.ndarray, times: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(times)], ["word", "times"])

    return (docs.select("text").mapInArrow(count, "word long, times long")
            .groupBy("word").agg(F.sum("times").alias("times")))


class Bilinear:
    """The vectors, and the weight of each cell: the smoothed counts of its words and of one unknown word."""

    def __init__(self, weights: np.ndarray) -> None:
        self.weights = weights
        by_class = weights.reshape(CLASSES, CLASSES)
        self.class_share = (by_class.sum(1) / weights.sum()).astype(np.float32)
        self.cell_share = (by_class / by_class.sum(1, keepdims=True)).astype(np.float32)
        random = np.random.default_rng(5)
        self.values = np.zeros((_FAR + 1, WIDTH), np.float32)
        self.values[:_CELL] = random.normal(0, 0.3, (CELLS, WIDTH))
        self.values[_NEAR], self.values[_FAR] = 1.0, 0.5

    def guess(self, far: np.ndarray, near: np.ndarray) -> np.ndarray:
        """What the two tokens before lead to expect."""
        return self.values[near] * self.values[_NEAR] + self.values[far] * self.values[_FAR]

    def chances(self, far: np.ndarray, near: np.ndarray, cell: np.ndarray) -> np.ndarray:
        """Natural log of the chance of each token's cell after its two tokens."""
        result = np.zeros(len(cell), np.float32)
        order = np.argsort(cell.astype(np.uint16), kind="stable")
        ends = np.searchsorted(cell[order] // CLASSES, np.arange(CLASSES + 1))
        for low in range(0, len(cell), 4096):
            part = order[low:low + 4096]
            result[part] = self._share(self.guess(far[part], near[part]), _CLASS, self.class_share, cell[part] // CLASSES)
        for group, (first, last) in enumerate(zip(ends[:-1], ends[1:])):
            for low in range(first, last, 4096):
                part = order[low:min(last, low + 4096)]
                result[part] += self._share(self.guess(far[part], near[part]), _CELL + group * CLASSES,
                                            self.cell_share[group], cell[part] % CLASSES)
        return result

    def _share(self, guess: np.ndarray, first: int, share: np.ndarray, chosen: np.ndarray) -> np.ndarray:
        scores = guess @ self.values[first:first + CLASSES].T
        np.minimum(scores, _MOST, out=scores)
        own = scores[np.arange(len(chosen)), chosen] + np.log(share[chosen])
        return own - np.log(np.exp(scores, out=scores) @ share)


class Trainer:
    """Steps of noise-contrastive estimation, each vector with its own Adagrad rate."""

    def __init__(self, model: Bilinear) -> None:
        self.model = copy.copy(model)
        self.model.values = model.values.copy()
        self.seen = np.zeros(len(model.values), np.float32)
        self.random = np.random.default_rng(6)

    def _move(self, rows: np.ndarray, ups: np.ndarray) -> None:
        """Add the changes of equal neighbouring rows and follow them."""
        heads = np.flatnonzero(np.concatenate([[True], rows[1:] != rows[:-1]]))
        rows, ups = rows[heads], np.add.reduceat(ups, heads, axis=0)
        self.seen[rows] += np.einsum("ij,ij->i", ups, ups) / WIDTH
        self.model.values[rows] += RATE * ups / np.sqrt(self.seen[rows] + 1e-2)[:, None]

    def _contrast(self, guess: np.ndarray, rows: np.ndarray, others: list[np.ndarray]) -> np.ndarray:
        """Tell each token's row from those of other tokens, named by their places; return the pull on the guess.

        The other tokens follow the counts of their words, so noise and data are compared by the vectors alone.
        """
        vectors = self.model.values[rows]
        odds = np.log(NOISE, dtype=np.float32)
        error = 1 / (1 + np.exp(np.minimum(np.einsum("ij,ij->i", guess, vectors) - odds, _MOST)))
        pull, ups = error[:, None] * vectors, error[:, None] * guess
        for places in others:
            noise = vectors[places]
            error = 1 / (1 + np.exp(np.minimum(odds - np.einsum("ij,ij->i", guess, noise), _MOST)))
            pull -= error[:, None] * noise
            ups[places] -= error[:, None] * guess
        self._move(rows, ups)
        return pull

    def step(self, far: np.ndarray, near: np.ndarray, cell: np.ndarray) -> None:
        order = np.argsort(cell.astype(np.uint16), kind="stable")
        far, near, cell = far[order], near[order], cell[order]
        values, size, at = self.model.values, len(cell), np.arange(len(cell))
        by_near, by_far, a, b = values[_NEAR].copy(), values[_FAR].copy(), values[near], values[far]
        guess = a * by_near + b * by_far
        group = cell // CLASSES
        first = np.searchsorted(group, group)
        wide = np.searchsorted(group, group, side="right") - first
        turns = self.random.random((2, NOISE))
        # Shifts around the batch, and around the tokens of the same class: each token is noise for one other.
        pull = self._contrast(guess, _CLASS + group, [(at + int(t * size)) % size for t in turns[0]])
        pull += self._contrast(guess, _CELL + cell, [first + (at - first + (t * wide).astype(np.int64)) % wide for t in turns[1]])
        slots = np.concatenate([near, far])
        order = np.argsort(slots.astype(np.uint16), kind="stable")
        self._move(slots[order], np.concatenate([pull * by_near, pull * by_far])[order])
        self._move(np.array([_NEAR, _FAR]), np.stack([(pull * a).sum(0), (pull * b).sum(0)]))


def _cells(tokens: np.ndarray) -> np.ndarray:
    return (tokens % np.uint64(CELLS)).astype(np.int64)


def _before(cells: np.ndarray, firsts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Cells of the tokens two and one earlier; before its start a text has ends."""
    end = int(_END_WORD) % CELLS
    near = np.concatenate([[end], cells[:-1]])
    far = np.concatenate([[end], near[:-1]])
    far[firsts[:-1]] = end
    return far, near


def _fit(docs: DataFrame, start: Bilinear) -> Bilinear:
    """Average of the vectors that the partitions reach, each weighted by its gradients there."""
    shared = docs.sparkSession.sparkContext.broadcast(start)

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trainer = Trainer(shared.value)
        for run in tx.runs(batches):
            tokens, firsts = _tokens(run)
            cell = _cells(tokens)
            far, near = _before(cell, firsts)
            mix = trainer.random.permutation(len(cell))
            for low in range(0, len(cell), BATCH):
                rows = mix[low:low + BATCH]
                trainer.step(far[rows], near[rows], cell[rows])
        moved = np.flatnonzero(trainer.seen)
        for rows in np.split(moved, np.flatnonzero(np.diff(moved // BLOCK_ROWS)) + 1):
            if len(rows):
                weight = trainer.seen[rows, None]
                yield record(rows[0] // BLOCK_ROWS, rows % BLOCK_ROWS,
                             np.hstack([weight, weight * trainer.model.values[rows]]))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, rows, values in zip(*(batch.column(c) for c in ("block", "rows", "vectors"))):
                total = sums.setdefault(block.as_py(), np.zeros((BLOCK_ROWS, WIDTH + 1), np.float32))
                total[np.frombuffer(rows.as_buffer(), np.int16)] += np.frombuffer(
                    values.as_buffer(), np.float32).reshape(-1, WIDTH + 1)
        for block, total in sums.items():
            rows = np.flatnonzero(total[:, 0])
            yield record(block, rows, total[rows])

    def record(block: int, rows: np.ndarray, values: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array([int(block)]), pa.array([rows.astype(np.int16).tobytes()]),
             pa.array([values.astype(np.float32).tobytes()])], ["block", "rows", "vectors"])

    schema = "block long, rows binary, vectors binary"
    model = copy.copy(start)
    model.values = start.values.copy()
    for part in docs.select("text").mapInArrow(learn, schema).repartition("block").mapInArrow(add, schema).collect():
        values = np.frombuffer(part["vectors"], np.float32).reshape(-1, WIDTH + 1)
        rows = np.frombuffer(part["rows"], np.int16) + np.int64(part["block"] * BLOCK_ROWS)
        model.values[rows] = values[:, 1:] / values[:, :1]
    return model


def score(docs: DataFrame, training: Column, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Score every text; the rows where ``training`` holds are learned from.

    Returns ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``,
    ``base_score`` (log10 under the smoothed counts) and ``score`` (log10 under the neural model).
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    learned = docs.where(training).select(F.col(text_column).alias("text"))
    counts = _word_counts(learned).checkpoint()
    sums = counts.agg(F.coalesce(F.sum("times"), F.lit(0)).alias("tokens"), F.count("*").alias("kinds")).first()
    held = counts.orderBy(F.desc("times"), "word").limit(HELD_WORDS).toArrow()
    words = held.column("word").to_numpy().view(np.uint64)
    order = np.argsort(words)
    words, times = words[order], held.column("times").to_numpy()[order]
    by_cell = counts.groupBy(F.pmod("word", F.lit(CELLS)).alias("cell")).agg(F.sum(F.col("times") + 0.5).alias("weight")).toArrow()
    weights = np.full(CELLS, 0.5)
    weights[by_cell.column("cell").to_numpy()] += by_cell.column("weight").to_numpy()
    shared = spark.sparkContext.broadcast((words, times, _fit(learned, Bilinear(weights))))
    whole = sums["tokens"] + 0.5 * (sums["kinds"] + 1)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, times, fitted = shared.value
        for run in tx.runs(batches):
            tokens, firsts = _tokens(run)
            cell = _cells(tokens)
            chance = (fitted.chances(*_before(cell, firsts), cell) - np.log(fitted.weights[cell])) / np.log(10)
            at = np.minimum(np.searchsorted(words, tokens), max(len(words) - 1, 0))
            other = words[at] != tokens if len(words) else np.ones(len(tokens), bool)
            count = np.where(other, 0.5, times[at] + 0.5) if len(words) else np.full(len(tokens), 0.5)
            ids = run.column("doc_id").to_numpy()
            each = [np.add.reduceat(v.astype(np.float64), firsts[:-1]) for v in (
                ~other, np.where(other, 0, np.log10(count)), chance)]
            text = np.repeat(np.arange(len(ids)), np.diff(firsts))[other]
            rare = tokens[other]
            order = np.lexsort((rare, text))
            rare, text = rare[order], text[order]
            new = np.ones(len(rare), bool)
            new[1:] = (rare[1:] != rare[:-1]) | (text[1:] != text[:-1])
            heads = np.flatnonzero(new)
            gap = np.zeros(len(heads))
            # A text's own sums travel as a row without occurrences, under a name that spreads them evenly.
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate([ids, ids[text[heads]]])),
                 pa.array(np.concatenate([tx.mixed(ids.view(np.uint64)), rare[heads]]).view(np.int64)),
                 pa.array(np.concatenate([np.zeros(len(ids), np.int64), np.diff(np.append(heads, len(rare)))])),
                 pa.array(np.concatenate([np.diff(firsts), gap.astype(np.int64)])),
                 *(pa.array(np.concatenate([v, gap])) for v in each)],
                ["doc_id", "word", "times", "n_tokens", "known", "base", "model"])

    parts = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text")).mapInArrow(
        measure, "doc_id long, word long, times long, n_tokens long, known double, base double, model double")
    seen = counts.select("word", F.col("times").alias("seen"))
    rare = F.col("times") * F.log10(F.coalesce("seen", F.lit(0)) + 0.5)
    known = F.when(F.col("seen").isNotNull(), F.col("times")).otherwise(0)
    return (parts.join(seen, "word", "left").groupBy("doc_id")
            .agg(F.sum("n_tokens").alias("n_tokens"),
                 (F.sum("known").cast("long") + F.sum(known)).alias("n_known"),
                 (F.sum("base") + F.sum(rare)).alias("base"), F.sum("model").alias("model"))
            # A word's share of its cell is its smoothed count, as in the base score.
            .select("doc_id", "n_tokens", "n_known", F.lit(int(sums["tokens"])).alias("train_tokens"),
                    (F.col("base") - F.col("n_tokens") * float(np.log10(whole))).alias("base_score"),
                    (F.col("base") + F.col("model")).alias("score")))
