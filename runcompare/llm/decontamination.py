"""Benchmark passages inside documents, by a prefix-filtered set join over item-sized windows.

Every run of ``width`` consecutive words of a benchmark item is a window; a shorter item is one window.
A document contains a window only if it contains the window's rarest word, so that one word is the
prefix that has to meet. Words are ordered by how often they occur in all documents. Where a document
word meets a prefix, the place of the word inside the window fixes where the window would start; windows
that would reach beyond the text are dropped, and the rest are compared word by word.

The windows are used in blocks of at most ``block_windows``, each sent to the tasks on its own and
matched against all documents, so memory does not depend on the size of the benchmark.

Null, empty and wordless texts have no words and no hits. Items without words are ignored, and rows that
repeat an item id add their windows to that item. Rows that repeat a document id are reported as one
document. Other columns are not read.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runcompare.llm import text as tx

BLOCK_WINDOWS = 200_000
_ALNUM = b"0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"
_WORDS = tx.word_bytes(bytes(b for b in range(128) if b not in _ALNUM))


@dataclass
class Windows:
    """A block of benchmark windows, sorted by prefix word."""

    items: np.ndarray
    words: np.ndarray
    lengths: np.ndarray
    prefix: np.ndarray
    place: np.ndarray
    filter: np.ndarray

    @classmethod
    def of(cls, items: np.ndarray, words: np.ndarray, lengths: np.ndarray,
           vocabulary: np.ndarray, times: np.ndarray) -> Windows:
        """Choose each window's rarest word; equally rare words go by their hash."""
        rank = np.empty(len(vocabulary), np.int64)
        rank[np.lexsort((vocabulary, times))] = np.arange(len(vocabulary))
        ranks = rank[np.searchsorted(vocabulary, words)]
        ranks[np.arange(words.shape[1]) >= lengths[:, None]] = len(vocabulary)
        place = ranks.argmin(1)
        prefix = words[np.arange(len(words)), place]
        order = np.argsort(prefix, kind="stable")
        near = np.zeros(1 << 16, bool)
        near[prefix & np.uint64(0xFFFF)] = True
        return cls(items[order], words[order], lengths[order], prefix[order], place[order], near)

    def find(self, hashes: np.ndarray, firsts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(word position, window) of every occurrence of a window inside a single text."""
        at = np.flatnonzero(self.filter[hashes & np.uint64(0xFFFF)])
        low = np.searchsorted(self.prefix, hashes[at], side="left")
        many = np.searchsorted(self.prefix, hashes[at], side="right") - low
        starts, found = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for turn in range(int(many.max(initial=0))):
            here = many > turn
            window = low[here] + turn
            start, length = at[here] - self.place[window], self.lengths[window]
            text = np.searchsorted(firsts, at[here], side="right") - 1
            ok = (start >= firsts[text]) & (start + length <= firsts[text + 1])
            start, window, length = start[ok], window[ok], length[ok]
            for j in range(self.words.shape[1]):
                same = (j >= length) | (hashes[np.minimum(start + j, len(hashes) - 1)] == self.words[window, j])
                start, window, length = start[same], window[same], length[same]
            starts.append(start)
            found.append(window)
        return np.concatenate(starts), np.concatenate(found)


def _windows(items: DataFrame, width: int) -> DataFrame:
    """(item_id, words, length) of every window, words as hashes padded with zeros."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run in tx.runs(batches):
            hashes, firsts = tx.words(*tx.flat(run.column("text")), _WORDS)
            for item, a, b in zip(run.column("item_id").to_pylist(), firsts[:-1], firsts[1:]):
                length = min(width, b - a)
                if not length:
                    continue
                rows = np.lib.stride_tricks.sliding_window_view(hashes[a:b], length).view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([item] * len(rows), pa.string()), pa.array(list(rows), pa.list_(pa.int64()))],
                    ["item_id", "words"])

    return items.mapInArrow(cut, "item_id string, words array<long>").distinct()


def _word_counts(docs: DataFrame, vocabulary: np.ndarray) -> np.ndarray:
    """How often each of the given words occurs in all documents."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        near = np.zeros(1 << 16, bool)
        near[known & np.uint64(0xFFFF)] = True
        total = np.zeros(len(known), np.int64)
        for run in tx.runs(batches):
            hashes, _ = tx.words(*tx.flat(run.column("text")), _WORDS)
            hashes = hashes[near[hashes & np.uint64(0xFFFF)]]
            at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
            total += np.bincount(at[known[at] == hashes], minlength=len(known))
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["word", "times"])

    counts = (docs.select("text").mapInArrow(count, "word long, times long")
              .groupBy("word").agg(F.sum("times").alias("times")).toArrow())
    times = np.zeros(len(vocabulary), np.int64)
    times[counts.column("word").to_numpy()] = counts.column("times").to_numpy()
    return times


def _hits(docs: DataFrame, block: Windows) -> DataFrame:
    """Per document: word count, positions of hit words and the items found, for one block of windows."""
    shared = docs.sparkSession.sparkContext.broadcast(block)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows = shared.value
        for run in tx.runs(batches):
            hashes, firsts = tx.words(*tx.flat(run.column("text")), _WORDS)
            starts, found = windows.find(hashes, firsts)
            change = np.zeros(len(hashes) + 1, np.int64)
            np.add.at(change, starts, 1)
            np.add.at(change, starts + windows.lengths[found], -1)
            hit = np.flatnonzero(np.cumsum(change[:-1]) > 0)
            edges = np.searchsorted(hit, firsts)
            text = np.searchsorted(firsts, starts, side="right") - 1
            items: list[list[str]] = [[] for _ in range(run.num_rows)]
            for t, w in np.unique(np.stack([text, found]), axis=1).T:
                items[t].append(windows.items[w])
            within = hit - np.repeat(firsts[:-1], np.diff(edges))
            yield pa.RecordBatch.from_arrays(
                [run.column("doc_id"), pa.array(np.diff(firsts)),
                 pa.ListArray.from_arrays(pa.array(edges.astype(np.int32)), pa.array(within)),
                 pa.array([sorted(set(i)) for i in items], pa.list_(pa.string()))],
                ["doc_id", "n_words", "hits", "items"])

    return docs.mapInArrow(search, "doc_id long, n_words long, hits array<long>, items array<string>")


def contamination(docs: DataFrame, benchmark: DataFrame, width: int = 10, id_column: str = "doc_id",
                  text_column: str = "text", item_column: str = "item_id", item_text_column: str = "text",
                  block_windows: int = BLOCK_WINDOWS) -> DataFrame:
    """Per document: ``doc_id``, ``n_words``, ``n_hit`` words inside benchmark windows, ``items``.

    ``items`` are the ids, as strings in order, of the benchmark items with a window in the text.
    """
    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    windows = _windows(benchmark.where(F.col(item_column).isNotNull()).select(
        F.col(item_column).cast("string").alias("item_id"), F.col(item_text_column).alias("text")), width)
    blocks = max(1, -(-2 * windows.count() // block_windows))
    found = None
    for number in range(blocks):
        part = windows.where(F.pmod(F.xxhash64("item_id", "words"), F.lit(blocks)) == number).toArrow()
        lists = part.column("words").combine_chunks()
        lengths = np.diff(lists.offsets.to_numpy()) if len(lists) else np.zeros(0, np.int64)
        words = np.zeros((len(lists), width), np.uint64)
        words[np.arange(width) < lengths[:, None]] = lists.flatten().to_numpy().view(np.uint64)
        vocabulary = np.unique(words)
        block = Windows.of(np.array(part.column("item_id").to_pylist(), object), words, lengths, vocabulary,
                           _word_counts(rows, vocabulary) if len(vocabulary) else np.zeros(0, np.int64))
        hits = _hits(rows, block)
        found = hits if found is None else found.union(hits)
    return found.groupBy("doc_id").agg(
        F.max("n_words").alias("n_words"),
        F.size(F.array_distinct(F.flatten(F.collect_list("hits")))).cast("long").alias("n_hit"),
        F.sort_array(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"))
