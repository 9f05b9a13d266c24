"""Token ids of a corpus in Simple-8b packed files, and reading them back.

Documents are written in ascending id order, each followed by the end id. A row of the files is a
segment of whole documents: their ids and lengths, the packed 64-bit words, and where each block of
``BLOCK`` ids starts in them. The top four bits of a word select how many ids share the other 60 bits,
from sixty ids of one bit to three of twenty. Selector 15 is the escape: one id of any width alone.
Blocks start at a word of their own, so each can be decoded without what precedes it, and all words
of one selector are decoded together.

Files are written and read by Spark's Parquet source, so they work on any store, and a lost task is
simply written again. Null counts as the empty text, which holds only the end id. Repeated rows are
written one by one; rows of equal id are next to each other in no fixed order. An empty table gives
files without segments. Only the id and text columns are read.
"""

from __future__ import annotations

import os
import re
import string
import uuid
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from runcompare.llm.text import flat, runs
from runcompare.operators.ranking import ensure_checkpoint_dir

COUNTS = (60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3)
ESCAPE = 15
BLOCK = 1 << 16
SEGMENT_IDS = 1 << 20
REMEMBERED_WORDS = 1_000_000
LONGEST = 64  # bytes of a remembered part
RUN_BYTES = 1 << 23
# Parts encoded as one text.
LINES = 1000
LINE = re.compile(r" ?\S+")

# Kinds of bytes; SOLID starts a character that is not white space, and nothing is known of the others.
SPACE, BREAK, LETTER, DIGIT, MARK, QUOTE, SOLID = range(1, 8)
KINDS = bytes(
    SPACE if c == " " else BREAK if c in "\t\n\v\f\r" else LETTER if c in string.ascii_letters else
    DIGIT if c in string.digits else QUOTE if c == "'" else MARK if c in string.punctuation else
    SOLID if c >= "\xc3" and c not in "\xe1\xe2\xe3" else 0 for c in map(chr, range(256)))
LETTERS = np.array([chr(c).isalpha() for c in range(1 << 11)])  # characters of up to two bytes

# Whether a word starts after the first of two neighbouring bytes, or before it, by their kinds.
AFTER, BEFORE = 1, 2


def _starts(a: int, b: int) -> int:
    """Of several white-space characters before a word, the last one stands alone, or joins the word if a space."""
    if a in (SPACE, BREAK):
        return 0 if b < LETTER else BEFORE if a == SPACE else BEFORE | AFTER
    if b in (SPACE, BREAK):
        return AFTER if LETTER <= a <= QUOTE else 0
    return AFTER if LETTER <= a <= MARK and LETTER <= b <= QUOTE and a != b and (a, b) != (MARK, QUOTE) else 0


PAIRS = bytes(_starts(pair >> 3, pair & 7) for pair in range(64)) + bytes(192)


def pack(ids: np.ndarray) -> np.ndarray:
    """One block of ids (below 2**60) as Simple-8b words; the last word is filled up with zeros."""
    count = len(ids)
    padded = np.concatenate([ids.astype(np.uint64), np.zeros(max(COUNTS), np.uint64)])
    take, selector = np.ones(count, np.int64), np.full(count, ESCAPE)
    wide = np.zeros(len(padded) + 1, np.int32)
    for number in range(len(COUNTS) - 1, -1, -1):
        many = COUNTS[number]
        np.cumsum(padded >= np.uint64(1 << (60 // many)), out=wide[1:])
        fits = wide[many:many + count] == wide[:count]
        if not fits.any():
            break
        take[fits], selector[fits] = many, number
    starts, at, steps = [], 0, take.tolist()
    while at < count:
        starts.append(at)
        at += steps[at]
    begin = np.array(starts, np.int64)
    chosen = selector[begin]
    words = chosen.astype(np.uint64) << np.uint64(60)
    for number in np.unique(chosen):
        rows = np.flatnonzero(chosen == number)
        many = 1 if number == ESCAPE else COUNTS[number]
        for j in range(many):
            words[rows] |= padded[begin[rows] + j] << np.uint64(j * (60 // many))
    return words


def unpack(words: np.ndarray, count: int) -> np.ndarray:
    """The first ``count`` ids of a block."""
    chosen = (words >> np.uint64(60)).astype(np.int64)
    many = np.ones(16, np.int64)
    many[:len(COUNTS)] = COUNTS
    begin = np.concatenate([[0], np.cumsum(many[chosen])])
    ids = np.empty(begin[-1], np.uint64)
    for number in np.unique(chosen):
        rows = np.flatnonzero(chosen == number)
        width = 60 // many[number]
        mask = np.uint64((1 << int(width)) - 1)
        for j in range(many[number]):
            ids[begin[rows] + j] = (words[rows] >> np.uint64(j * width)) & mask
    return ids[:count]


class WordIds:
    """Encodes texts by their distinct parts, which byte-level vocabularies encode one by one.

    Texts are cut only where such a vocabulary always starts a new word, whatever else the text holds: at spaces and
    line breaks, and between ASCII marks, digits and letters. What is left in doubt stays in one part. The library
    encodes every part once and many of them together; they are remembered from one call to the next.
    """

    def __init__(self, definition: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core
        self.tokenizer = Tokenizer.from_str(definition)
        self.line_break, = self._encode(["\n"])
        added = [re.escape(token.content.encode()) for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.added = re.compile(b"|".join(added) or b"(?!)")
        self.parts, self.ids = pa.array([], pa.binary()), pa.array([], pa.large_binary())

    def _encode(self, texts: list[str]) -> list[bytes]:
        return [array("I", found.ids).tobytes()
                for found in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _encode_lines(self, parts: list[str]) -> list[bytes]:
        """The ids of parts without line breaks, which never hold the id of one."""
        found = []
        for low in range(0, len(parts), LINES):
            ids, = self._encode(["\n".join(parts[low:low + LINES]) + "\n"])
            ends = np.flatnonzero(np.frombuffer(ids, "<u4") == np.frombuffer(self.line_break, "<u4")) * 4
            found += [ids[a:b] for a, b in zip([0, *(ends[:-1] + 4).tolist()], ends.tolist())]
        return found

    def _learn(self, parts: list[str]) -> list[bytes]:
        lines = [p for p in parts if LINE.fullmatch(p)]
        found = dict(zip(lines, self._encode_lines(lines)))
        others = [p for p in parts if p not in found]
        found.update(zip(others, self._encode(others)))
        return [found[p] for p in parts]

    def _cut(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Where the parts of all texts start."""
        raw = data.tobytes()
        kinds = np.frombuffer(bytearray(raw.translate(KINDS)), np.uint8)
        leads = np.flatnonzero((data >= 0xC3) & (data < 0xE0))
        letters = leads[LETTERS[(data[leads] & 31).astype(np.int64) << 6 | data[leads + 1] & 63]]
        kinds[letters] = kinds[letters + 1] = LETTER
        pairs = np.frombuffer(bytearray((kinds[:-1] << 3 | kinds[1:]).tobytes().translate(PAIRS)), np.uint8)
        inner = offsets[(offsets > 0) & (offsets < len(data))]
        pairs[inner - 1] = 0
        starts = np.zeros(len(data), bool)
        starts[1:] = pairs & AFTER
        starts[:-1] |= (pairs & BEFORE) > 0
        # The library takes added tokens out before it looks for words, so texts with them stay whole.
        added = np.array([match.start() for match in self.added.finditer(raw)], np.int64)
        for text in np.unique(np.searchsorted(offsets, added, side="right")):
            starts[offsets[text - 1]:offsets[text]] = False
        starts[offsets[:-1][np.diff(offsets) > 0]] = True
        return np.flatnonzero(starts)

    def encode(self, texts: list[str] | pa.Array) -> list[np.ndarray]:
        """The ids of each text as unsigned 32-bit integers; null counts as empty."""
        data, offsets = flat(pa.array(texts))
        if len(data) == 0:
            return [np.zeros(0, "<u4")] * len(texts)
        starts = self._cut(data, offsets)
        coded = pa.Array.from_buffers(pa.binary(), len(starts), [
            None, pa.py_buffer(np.append(starts, len(data)).astype(np.int32)), pa.py_buffer(data)]).dictionary_encode()
        place = pc.index_in(coded.dictionary, self.parts)
        new = coded.dictionary.filter(place.is_null())
        learned = pa.array(self._learn(new.cast(pa.string()).to_pylist()), pa.large_binary())
        place = place.fill_null(-1).to_numpy().copy()
        place[place < 0] = len(self.parts) + np.arange(len(new))
        ids = pa.concat_arrays([self.ids, learned])
        met = ids.take(pa.array(place))
        self._remember(pa.concat_arrays([self.parts, new]), ids, coded.dictionary, met)
        found, ends = flat(met.take(coded.indices))
        return np.split(found.view("<u4"), ends[np.searchsorted(starts, offsets[1:-1])] // 4)

    def _remember(self, parts: pa.Array, ids: pa.Array, last_parts: pa.Array, last_ids: pa.Array) -> None:
        """Keep all parts, or only those of the last texts when they are too many; long ones are not kept."""
        if len(parts) > REMEMBERED_WORDS:
            parts, ids = last_parts, last_ids
        short = pc.less_equal(pc.binary_length(parts), LONGEST)
        self.parts, self.ids = parts.filter(short), ids.filter(short)


@lru_cache(maxsize=1)
def word_ids(definition: str) -> WordIds:
    """One tokenizer per worker process, kept between tasks with the words it remembers."""
    return WordIds(definition)


def write(docs: DataFrame, tokenizer_path: str, folder: str, end_id: int = 2, id_column: str = "doc_id",
          text_column: str = "text") -> None:
    """Encode all texts with the ``tokenizers`` library and write them to ``folder``."""
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())

    def segment(ids: list[int], texts: list[np.ndarray], number: int, before: int) -> pa.RecordBatch:
        joined = np.concatenate(texts)
        blocks = [pack(joined[low:low + BLOCK]) for low in range(0, len(joined), BLOCK)]
        starts = np.cumsum([0, *(len(b) for b in blocks[:-1])])
        return pa.RecordBatch.from_arrays(
            [pa.array([TaskContext.get().partitionId()]), pa.array([number]), pa.array([before]),
             pa.array([ids], pa.list_(pa.int64())),
             pa.array([[len(t) for t in texts]], pa.list_(pa.int64())),
             pa.array([starts], pa.list_(pa.int64())), pa.array([np.concatenate(blocks).tobytes()])],
            ["part", "segment", "before", "doc_ids", "lengths", "blocks", "words"])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, end = word_ids(definition.value), np.array([end_id], "<u4")
        ids, texts, held, number, before = [], [], 0, 0, 0
        for run in runs(batches, size=RUN_BYTES):
            encoded = words.encode(run.column("text"))
            for doc_id, text in zip(run.column("doc_id").to_pylist(), encoded):
                ids.append(doc_id)
                texts.append(np.concatenate([text, end]))
                held += len(texts[-1])
                if held >= SEGMENT_IDS:
                    yield segment(ids, texts, number, before)
                    ids, texts, held, number, before = [], [], 0, number + 1, before + held
        if ids:
            yield segment(ids, texts, number, before)

    (docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
     .repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(encode, "part long, segment long, before long, doc_ids array<long>, lengths array<long>, "
                         "blocks array<long>, words binary")
     .write.parquet(folder))


def read(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids_crc32``."""
    files = spark.read.parquet(folder)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                part, before, doc_ids, lengths, blocks, words = (batch.column(c)[row] for c in (
                    "part", "before", "doc_ids", "lengths", "blocks", "words"))
                packed = np.frombuffer(words.as_buffer(), np.uint64)
                lengths, starts = (v.values.to_numpy() for v in (lengths, blocks))
                ends = np.cumsum(lengths)
                ids = np.concatenate([
                    unpack(packed[a:b], min(BLOCK, ends[-1] - k * BLOCK))
                    for k, (a, b) in enumerate(zip(starts, [*starts[1:], len(packed)]))]).astype("<u4")
                sums = [zlib.crc32(ids[e - n:e]) for e, n in zip(ends, lengths)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(ends), part.as_py())), doc_ids.values,
                     pa.array(before.as_py() + ends - lengths), pa.array(lengths), pa.array(sums, pa.int64())],
                    ["part", "doc_id", "start", "n_tokens", "ids_crc32"])

    sizes = files.groupBy("part").agg(
        F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, b: a + b)).alias("ids"))
    # One row per written partition.
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("part", F.coalesce(F.sum("ids").over(earlier), F.lit(0)).alias("offset"))
    documents = files.select("part", "before", "doc_ids", "lengths", "blocks", "words").mapInArrow(
        decode, "part long, doc_id long, start long, n_tokens long, ids_crc32 long")
    return documents.join(offsets, "part").select(
        "doc_id", (F.col("start") + F.col("offset")).alias("start"), "n_tokens", "ids_crc32")


def new_folder(spark: SparkSession, name: str) -> str:
    """A folder of its own for one run, inside the session's checkpoint folder."""
    return f"{ensure_checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"
