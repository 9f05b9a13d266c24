"""SentencePiece byte-pair encoding by a table of last tokens, and decoding.

The encoding of a text is unique, and so is the encoding of each of its prefixes. For every prefix the
table stores the last token of that encoding: of the vocabulary pieces that end there (found by an
automaton over all pieces), it is the one that can stand after the last token of what precedes it. Two
tokens can stand together when merging their joined characters gives back just these two. The ids are
then read from the end of the text backwards.

In vocabularies where the space mark only starts pieces, nothing merges across a space, so each word is
encoded once and remembered. Characters without a piece become their UTF-8 bytes.

Null counts as the empty text, which has only the begin and end ids. Repeated rows are encoded one by
one, and only the id and text columns are read. Models that normalise their input are refused.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = "▁"
REMEMBERED_WORDS = 400_000
_PROBE = "Ａ ﬁ  é\tx"


class PieceCoder(dict):
    """Maps words (with their leading space mark) to their ids, as little-endian unsigned 32-bit bytes."""

    def __init__(self, model: bytes) -> None:
        super().__init__()
        table = sentencepiece.SentencePieceProcessor(model_proto=model)
        if table.normalize(_PROBE).replace(SPACE, " ").strip() != _PROBE:
            raise ValueError("the model changes texts before encoding them")
        size = range(table.get_piece_size())
        self.begin, self.end = table.bos_id(), table.eos_id()
        self.bytes = {int(table.id_to_piece(i)[3:5], 16): i for i in size if table.is_byte(i)}
        plain = [i for i in size
                 if not (table.is_byte(i) or table.is_control(i) or table.is_unknown(i) or table.is_unused(i))]
        self.pieces = {i: table.id_to_piece(i) for i in plain}
        self.ids = {piece: i for i, piece in self.pieces.items()}
        self.scores = {piece: table.get_score(i) for i, piece in self.pieces.items()}
        self.by_word = not any(SPACE in piece.lstrip(SPACE) for piece in self.ids)
        self.automaton = ahocorasick.Automaton()
        for piece, i in self.ids.items():
            self.automaton.add_word(piece, (i, len(piece)))
        self.automaton.make_automaton()
        self.together: dict[tuple[int, int], bool] = {}
        self.spelled = [b""] * len(size)
        for i, piece in self.pieces.items():
            self.spelled[i] = piece.replace(SPACE, " ").encode()
        for value, i in self.bytes.items():
            self.spelled[i] = bytes([value])

    def merged(self, characters: str) -> list[str]:
        """Merge neighbours, best score first and leftmost among equals, until none forms a piece."""
        parts, scores = list(characters), self.scores
        while len(parts) > 1:
            best, at = None, -1
            for i in range(len(parts) - 1):
                score = scores.get(parts[i] + parts[i + 1])
                if score is not None and (best is None or score > best):
                    best, at = score, i
            if best is None:
                break
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def compatible(self, before: int, token: int) -> bool:
        """Whether ``token`` can follow ``before``; a negative id stands for no piece at all."""
        left, right = self.pieces.get(before, ""), self.pieces[token]
        answer = self.merged(left + right) == ([left, right] if left else [right])
        self.together[before, token] = answer
        return answer

    def __missing__(self, word: str) -> bytes:
        last, begins = [-1] * (len(word) + 1), [0] * (len(word) + 1)
        together = self.together
        for end, (token, length) in self.automaton.iter(word):
            end += 1
            if last[end] < 0:
                key = (last[end - length], token)
                if together[key] if key in together else self.compatible(*key):
                    last[end], begins[end] = token, end - length
        ids, at = [], len(word)
        while at:
            if last[at] >= 0:
                ids.append(last[at])
                at = begins[at]
            else:
                at -= 1
                ids.extend(self.bytes[b] for b in reversed(word[at].encode()))
        self[word] = packed = np.array(ids[::-1], "<u4").tobytes()
        return packed

    def encode(self, text: str) -> bytes:
        """The ids of a whole text, without begin and end ids."""
        if not text:
            return b""
        if len(self) > REMEMBERED_WORDS:
            self.clear()
        marked = SPACE + text.replace(" ", SPACE)
        words = re.findall(f"{SPACE}*[^{SPACE}]+|{SPACE}+", marked) if self.by_word else [marked]
        return b"".join(map(self.__getitem__, words))

    def decode(self, ids: bytes) -> str:
        """The text of ids made by ``encode``, with or without begin and end ids."""
        spelled = b"".join(map(self.spelled.__getitem__, np.frombuffer(ids, "<u4").tolist()))
        return spelled[1:].decode("utf-8", "replace")


@lru_cache(maxsize=1)
def coder(model: bytes) -> PieceCoder:
    """One coder per worker process, kept between tasks with the words it remembers."""
    return PieceCoder(model)


def encode_documents(docs: DataFrame, model_path: str, id_column: str = "doc_id",
                     text_column: str = "text") -> DataFrame:
    """``doc_id``, ``ids`` (little-endian unsigned 32-bit, with begin and end ids) and ``decoded``."""
    return _coded(docs, model_path, id_column, text_column,
                  lambda ids, text: (ids, text), "ids binary, decoded string")


def encoding_digests(docs: DataFrame, model_path: str, id_column: str = "doc_id",
                     text_column: str = "text") -> DataFrame:
    """``doc_id``, ``n_tokens``, and the SHA-256 of the ids and of the decoded text."""
    return _coded(docs, model_path, id_column, text_column,
                  lambda ids, text: (len(ids) // 4, hashlib.sha256(ids).hexdigest(),
                                     hashlib.sha256(text.encode()).hexdigest()),
                  "n_tokens long, ids_sha256 string, decoded_sha256 string")


def _coded(docs: DataFrame, model_path: str, id_column: str, text_column: str, describe,
           columns: str) -> DataFrame:
    with open(model_path, "rb") as file:
        model = docs.sparkSession.sparkContext.broadcast(file.read())
    schema = f"doc_id long, {columns}"
    names = [part.split()[0] for part in schema.split(", ")]

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = coder(model.value)
        begin, end = (np.array([i], "<u4").tobytes() for i in (words.begin, words.end))
        for batch in batches:
            for low in range(0, batch.num_rows, 200):
                part = batch.slice(low, 200)
                rows = []
                for text in part.column("text"):
                    ids = begin + words.encode(text.as_py() or "") + end
                    rows.append(describe(ids, words.decode(ids)))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), *(pa.array(list(c)) for c in zip(*rows))], names)

    return (docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
            .mapInArrow(code, schema))
