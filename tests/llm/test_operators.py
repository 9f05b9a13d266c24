"""The corpus operators on small made-up texts: odd rows, empty tables, and brute-force comparisons."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from runcompare.llm import (decontamination, exact_copies, language_id, language_model, near_copies,
                            personal_data, pieces, queries, secret_scan, token_counts, token_files)
from tests.conftest import data_dir

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, word string, digest string, label string"
BASE = " ".join(f"word{i}" for i in range(60))
# Invented texts; the secrets and personal data in them are made up for the test.
TEXTS = [None, "", " \n\t ", "...", "Same text", "Same text", "same text", BASE, BASE + " more", BASE.upper(),
         "日本語 🙂 ünï", "word " * 5000, "a" * 70_000, 'api_key = "Zx9Qw3Er7Ty1Ui5Op" and deadbeefdeadbeef01',
         "write to ann@example.org, call +44 20 7946 0958, card 4111 1111 1111 1111, host 10.0.0.1",
         "iban GB82 WEST 1234 5698 7654 32", " ".join(f"word{i}" for i in range(5, 18))]
ITEMS = [("q1", " ".join(f"word{i}" for i in range(5, 20))), ("q2", "Same text"), ("q3", None), ("q4", "")]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i * 7, t, "en", "s", 1, "x", "x", "x") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, SCHEMA).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="module")
def items(spark):
    return spark.createDataFrame(ITEMS, "item_id string, text string")


def by_id(frame):
    return {row.doc_id: row for row in frame.collect()}


def test_exact_copies(docs, empty):
    got = by_id(exact_copies.copy_groups(docs, memory=2000))
    texts = [t or "" for t in TEXTS]
    for i, text in enumerate(texts):
        same = [7 * j for j, other in enumerate(texts) if other == text]
        row = got[7 * i]
        assert (row.keep_id, row.group_size, row.kept) == (max(same), len(same), 7 * i == max(same))
        assert row.text_sha256 == hashlib.sha256(text.encode()).hexdigest()
    assert exact_copies.copy_groups(empty).count() == 0


def _sets(texts, width):
    found = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        found.append({tuple(words[i:i + width]) for i in range(len(words) - width + 1)} or
                     ({tuple(words)} if words else set()))
    return found


def test_near_copies_match_all_pairs(spark, docs, empty):
    chance = random.Random(3)
    texts = list(TEXTS)
    for _ in range(60):
        words = BASE.split()
        for _ in range(chance.randint(0, 4)):
            words[chance.randrange(60)] = f"new{chance.randrange(40)}"
        texts.append(" ".join(words))
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    sets, root, links = _sets(texts, 4), list(range(len(texts))), [0] * len(texts)

    def find(i):
        while root[i] != i:
            i = root[i]
        return i
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 85 * len(a | b):
                links[i] += 1
                links[j] += 1
                low, high = sorted((find(i), find(j)))
                root[high] = low
    for block in (near_copies.BLOCK_GRAMS, 500):
        got = by_id(near_copies.near_copies(table, 4, Fraction(85, 100), block_grams=block))
        assert [(got[i].n_shingles, got[i].component_id, got[i].n_links) for i in range(len(texts))] == [
            (len(s), find(i), links[i]) for i, s in enumerate(sets)]
    assert near_copies.near_copies(empty).count() == 0


def test_contamination(docs, items, empty):
    got = by_id(decontamination.contamination(docs, items, block_windows=4))
    assert (got[7 * 7].n_words, got[7 * 7].n_hit, got[7 * 7]["items"]) == (60, 15, ["q1"])
    assert got[7 * 9].n_hit == 15 and got[7 * 6]["items"] == ["q2"]
    assert got[7 * 16].n_hit == 13 and got[0].n_words == 0 and got[7 * 3].n_words == 0
    assert decontamination.contamination(docs, items.limit(0)).where("n_hit > 0").count() == 0
    assert decontamination.contamination(empty, items).count() == 0


def test_language_accuracy_on_held_out_rows(spark, docs, empty):
    rows = spark.read.parquet(data_dir("sf0.01") + "/documents.parquet")
    held = language_id.fold("doc_id", 4) == 2
    model = language_id.train(rows.where(~held))
    tested = language_id.predict(rows.where(held), model).join(rows, "doc_id")
    assert tested.where("lang_pred = lang").count() > 0.97 * tested.count()
    odd = by_id(language_id.predict(docs, model))
    assert all((odd[7 * i].lang_pred, odd[7 * i].score) == ("und", 0) for i in range(4))
    assert all(0 <= row.score <= 1 for row in odd.values())
    assert language_id.predict(empty, model).count() == 0
    untrained = language_id.predict(docs, language_id.train(empty))
    assert untrained.where("lang_pred <> 'und'").count() == 0


def test_pieces_equal_the_library(docs, empty):
    path = queries.tokenizer_file(queries.PIECE_MODEL)
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    got = by_id(pieces.encode_documents(docs, path))
    for i, text in enumerate(TEXTS):
        ids = library.encode(text or "", add_bos=True, add_eos=True)
        assert np.frombuffer(got[7 * i].ids, "<u4").tolist() == ids
        assert got[7 * i].decoded == library.decode(ids)
    assert pieces.encoding_digests(empty, path).count() == 0


def test_token_files_round_trip(spark, docs, empty):
    path = queries.tokenizer_file(queries.BYTE_VOCABULARY)
    library, start = Tokenizer.from_file(path), 0
    folder = token_files.new_folder(spark, "test")
    token_files.write(docs, path, folder)
    got = by_id(token_files.read(spark, folder))
    for i, text in enumerate(TEXTS):
        ids = np.array(library.encode(text or "", add_special_tokens=False).ids + [2], "<u4")
        assert (got[7 * i].start, got[7 * i].n_tokens, got[7 * i].ids_crc32) == (start, len(ids), zlib.crc32(ids))
        start += len(ids)
    token_files.write(empty, path, folder + "-empty")
    assert token_files.read(spark, folder + "-empty").count() == 0


def test_joined_words_are_encoded_by_their_parts(monkeypatch):
    """Words run together at marks and line breaks equal the library's ids, but cost it only their parts."""
    monkeypatch.setattr(token_files, "REMEMBERED_WORDS", 300)
    path = queries.tokenizer_file(queries.BYTE_VOCABULARY)
    with open(path, encoding="utf-8") as file:
        words = token_files.WordIds(file.read())
    library = Tokenizer.from_file(path)
    # Invented words and marks.
    parts = ["tree", "Übung", "été", "лес", "x"]
    ends = [".", ",", "###", "", ".\n", "\n", "!?&"]
    texts = [" ".join(["a", *(a + e + b + f for b in parts for f in (".", ",", "$$"))]) for a in parts for e in ends]
    texts += ["it's ½. a\n\nb a.\n b x\t\n y. <|endoftext|>. é\u0301. c.\n", "a\n. b.\n, c_. d7.\ne"]
    for _ in range(2):
        for text in texts:
            assert np.frombuffer(words.encode([text])[0], "<u4").tolist() == library.encode(
                text, add_special_tokens=False).ids, text
    many = token_files.WordIds(library.to_str())
    handed, encode = [], many._encode
    monkeypatch.setattr(many, "_encode", lambda texts: handed.extend(texts) or encode(texts))
    joined = [a + e + b + f for a in parts for b in parts for e in ("\n", ".\n", "###\n") for f in ("", ",", "$$")]
    many.encode(["a " + " ".join(joined)])
    assert len(handed) < 10


def test_odd_characters_are_encoded_as_by_the_library(monkeypatch):
    """Texts are cut into the same words as by the library, whatever characters meet, also at the ends of texts."""
    monkeypatch.setattr(token_files, "REMEMBERED_WORDS", 500)
    library, chance = Tokenizer.from_file(queries.tokenizer_file(queries.BYTE_VOCABULARY)), random.Random(5)
    words = token_files.WordIds(library.to_str())
    # Made up for the test: white space, marks and letters that are easily taken for each other.
    odd = [*" \n\t\r.,'#_7½²aéß×÷л日🙂", *map(chr, (0, 0x1C, 0x7F, 0x85, 0xA0, 0x301, 0x180E, 0x2003, 0x3000, 0xFEFF)),
           " ", " ", "\n", "'s", "'ll", "<|endoftext|>"]
    for letters in (odd, list(" \n\ta's7."), [*map(chr, range(0x800)), *" \n.a7" * 100]):
        for _ in range(100):
            texts = ["".join(chance.choices(letters, k=chance.randint(0, 14))) for _ in range(40)]
            assert [ids.tolist() for ids in words.encode(texts)] == [
                found.ids for found in library.encode_batch(texts, add_special_tokens=False)], texts
    assert [len(ids) for ids in words.encode(pa.array([None, "a", None], pa.string()))] == [0, 1, 0]


def test_the_library_encodes_each_part_once(monkeypatch):
    """Words put together from the same parts, also with digits inside, cost the library only those parts."""
    words = token_files.WordIds(Tokenizer.from_file(queries.tokenizer_file(queries.BYTE_VOCABULARY)).to_str())
    handed, encode = [], words._encode
    monkeypatch.setattr(words, "_encode", lambda texts: handed.extend(texts) or encode(texts))
    parts = ["tree", "leaf", "root", "été", "7", "42"]
    texts = [" ".join(f"{a}.{b}-{c}" for b in parts for c in parts) for a in parts]
    words.encode(texts)
    assert sum(map(len, handed)) < 100
    handed.clear()
    words.encode(texts[::-1])
    assert not handed


def test_packing_any_widths():
    chance = random.Random(4)
    for _ in range(200):
        ids = np.array([chance.getrandbits(chance.choice([0, 1, 2, 5, 10, 16, 21, 32])) for _ in range(
            chance.randint(0, 200))], np.uint64)
        assert (token_files.unpack(token_files.pack(ids), len(ids)) == ids).all()


def test_scores(spark, docs, empty):
    rows = spark.read.parquet(data_dir("sf0.01") + "/documents.parquet")
    held = language_id.fold("doc_id", 5) == 1
    sums = language_model.score(rows, ~held).where(held).agg(F.sum("base_score"), F.sum("score")).first()
    assert sums[1] > sums[0]
    odd = by_id(language_model.score(docs, F.col("doc_id") >= 0))
    assert odd[0].n_tokens == 1 and odd[7 * 7].n_tokens == odd[7 * 7].n_known == 61
    assert all(np.isfinite([r.base_score, r.score]).all() for r in odd.values())
    unlearned = language_model.score(docs, F.lit(False)).collect()
    assert len(unlearned) == len(TEXTS) and all(
        r.n_known == 0 and abs(r.base_score) < 1e-6 for r in unlearned)
    assert language_model.score(empty, F.lit(True)).count() == 0


def test_every_repeated_word_is_learned(spark):
    # Made-up words: 1,500 pairs, all equally frequent, whose second word always follows the first.
    pairs = [(f"first{i}", f"second{i}") for i in range(1500)]
    texts = [" ".join(pair) for pair in pairs] * 40
    tried = [" ".join(pair) for pair in pairs] + [f"{a} {pairs[i - 700][1]}" for i, (a, _) in enumerate(pairs)]
    table = spark.createDataFrame(list(enumerate(texts + tried)), "doc_id long, text string").coalesce(1)
    got = by_id(language_model.score(table, F.col("doc_id") < len(texts)))
    fitting, swapped = (np.array([got[len(texts) + half * 1500 + i].score for i in range(1500)]) for half in (0, 1))
    assert (fitting > swapped).mean() > 0.8


def test_word_chances_sum_to_one():
    model = language_model.Bilinear(np.random.default_rng(2).integers(1, 900, language_model.CELLS) + 0.5)
    model.values[:] = np.random.default_rng(1).normal(0, 1, model.values.shape)
    every = np.arange(language_model.CELLS)
    for far, near in ((0, 1), (3, 60_000)):
        chances = model.chances(np.full(len(every), far), np.full(len(every), near), every)
        assert np.exp(chances.astype(float)).sum() == pytest.approx(1, abs=1e-3)


def test_word_counts_match_plain_python(spark, monkeypatch):
    """Also for words whose counts the tasks do not hold."""
    monkeypatch.setattr(language_model, "HELD_WORDS", 3)
    rows = list(enumerate(TEXTS + ["word1 Word1 new", "unseen " * 3]))
    words = {i: re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) + [None] for i, t in rows}
    times = Counter(w for i, ws in words.items() if i % 3 for w in ws)
    total, kinds = sum(times.values()), len(times)
    got = by_id(language_model.score(spark.createDataFrame(rows, "doc_id long, text string"), F.col("doc_id") % 3 != 0))
    for i, ws in words.items():
        base = sum(math.log10((times[w] + 0.5) / (total + 0.5 * (kinds + 1))) for w in ws)
        assert (got[i].n_tokens, got[i].n_known, got[i].train_tokens) == (len(ws), sum(times[w] > 0 for w in ws), total)
        assert got[i].base_score == pytest.approx(base)


def test_secrets_and_personal_data(spark, docs, empty):
    model = secret_scan.train(secret_scan.labelled_samples(docs))
    got = by_id(secret_scan.scan(docs, model))
    assert [(s.kind, s.match) for s in got[7 * 13].base] == [
        ("assign", 'api_key = "Zx9Qw3Er7Ty1Ui5Op'), ("hex", "deadbeefdeadbeef01")]
    assert not got[0].spans and not got[7 * 7].spans
    found = by_id(personal_data.scan(docs))
    assert [s.kind for s in found[7 * 14].base] == ["email", "phone", "card", "ip"]
    assert [s.kind for s in found[7 * 15].spans] == ["iban"] and not found[7 * 15].base
    for span in found[7 * 14].spans:
        assert TEXTS[14][span.start:span.end] == span.match
    assert found[7 * 14].scores[1] == pytest.approx(0.7)
    assert secret_scan.scan(empty, model).count() == personal_data.scan(empty).count() == 0


def _fixed_spans(text, kinds, checks):
    """Spans of the fixed kinds by plain leftmost search."""
    found = [(m.start(), rank, f"{kind}:{m.start()}:{m.end()}") for rank, (kind, pattern) in enumerate(kinds.items())
             for m in re.finditer(pattern, text) if checks[kind](m)]
    return [span for _, _, span in sorted(found)]


def _luhn(digits):
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def test_fixed_spans_match_plain_search(spark):
    """Made-up texts of the signs that secrets and personal data consist of."""
    chance = random.Random(6)
    parts = ["password", "API_key", "token", ' = "', ":", "AKIA" + "A1" * 8, "AKIA", "deadbeef" * 3, "0123456789abcdef", "Zx9/+_-.=" * 2,
             " ", "\n", "é🙂", "ann", "@", "b-c.org", ".", "1.2.3.4", "255.256.1.1", "4111 1111 1111 1111", "411-1", "+44 (20) 7946", "5", "+", "x"]
    texts = ["".join(chance.choice(parts) for _ in range(chance.randint(1, 40))) for _ in range(1500)]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(8)
    secrets = {"assign": r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
               "access": "AKIA[A-Z0-9]+", "hex": "[0-9a-f]+"}
    long_enough = {"assign": lambda m: len(m[2]) >= 12, "access": lambda m: len(m[0]) >= 18, "hex": lambda m: len(m[0]) >= 16}
    personal = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
                "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    valid = {"email": lambda m: True, "ip": lambda m: all(int(p) <= 255 for p in m[0].split(".")),
             "card": lambda m: 12 <= len(digits(m)) <= 19 and _luhn(digits(m)), "phone": lambda m: 9 <= len(digits(m)) <= 15}
    for found, kinds, checks in ((secret_scan.scan(frame, [0.0] * 128 ** 2), secrets, long_enough),
                                 (personal_data.scan(frame), personal, valid)):
        for i, row in by_id(found).items():
            assert [f"{s.kind}:{s.start}:{s.end}" for s in row.base] == _fixed_spans(texts[i], kinds, checks), texts[i]


def test_very_long_runs_and_many_spans(spark):
    """Times grow with the text: these take hours if they grow with its square."""
    chance = random.Random(1)
    run = "".join(chance.choices("ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnopqrstuvwxyz23456789", k=1_000_000))
    hashes = " ".join(f"{chance.getrandbits(128):032x}" for _ in range(50_000))
    people = " ".join(f"user{i}@example.org" for i in range(100_000))
    frame = spark.createDataFrame([(0, f"data {run} end"), (1, hashes)], "doc_id long, text string").repartition(2)
    got = by_id(secret_scan.scan(frame, [1.0] * 128 ** 2))
    assert [(s.kind, s.start, s.end) for s in got[0].spans] == [("random", 5, 1_000_005)]
    assert len(got[1].base) == len(got[1].spans) == 50_000
    found = personal_data.scan(spark.createDataFrame([(0, people)], "doc_id long, text string")).first()
    assert len(found.base) == 100_000 and people[found.base[-1].start:] == "user99999@example.org"


def test_language_sample_of_very_many_rows(spark, monkeypatch):
    """A share far below one in a million still leaves rows."""
    ids = spark.range(3_000_000).select(language_id._place("id").alias("p"))
    low, high, small = ids.agg(F.min("p"), F.max("p"), F.count_if(F.col("p") < 1e-5)).first()
    assert 0 < low < 1e-5 and 0.99999 < high < 1 and 10 < small < 60


def test_account_numbers_end_by_country(spark):
    # Published sample numbers in made-up sentences.
    german, british = "DE89 3704 0044 0532 0130 00", "GB82 WEST 1234 5698 7654 32"
    texts = [f"{german} BIC COBADEFFXXX", f"{british} Thanks", f"{german} {british}", f"{german} 17 May", f"{german}5"]
    got = by_id(personal_data.scan(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")))
    found = [[s.match for s in got[i].spans if s.kind == "iban"] for i in range(len(texts))]
    assert found == [[german], [british], [german, british], [german], []]


def test_random_strings_are_told_from_identifiers(spark):
    chance = random.Random(5)
    signs = "ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnopqrstuvwxyz23456789"
    keys = ["".join(chance.choice(signs) for _ in range(32)) for _ in range(300)]
    names = ["_".join(chance.sample(["max", "speedup", "total", "count", "value", "index", "user"], 4)) for _ in range(300)]
    model = secret_scan.train(spark.createDataFrame(
        [(k, True) for k in keys[50:]] + [(n, False) for n in names[50:]], "sample string, random boolean"))
    rows = [(i, f"see {t} there") for i, t in enumerate(keys[:50] + [n.replace("_", "-") for n in names[:50]])]
    got = by_id(secret_scan.scan(spark.createDataFrame(rows, "doc_id long, text string"), model))
    assert sum(bool(got[i].spans) for i in range(50)) > 45
    assert sum(bool(got[i].spans) for i in range(50, 100)) < 5


def _token_folder(path, files):
    path.mkdir()
    for i, content in enumerate(files):
        (path / f"part-{i}").write_bytes(content)
    return str(path)


def test_token_counts_across_files(spark, tmp_path):
    stream, end = [5, 6, 2, 2, 7, 8, 9, 1, 4, 2, 3], 2
    cuts = [0, 1, 3, 3, 6, 8, 11]
    files = [np.array(stream[a:b], "<u2").tobytes() for a, b in zip(cuts, cuts[1:])]
    got = token_counts.count_tokens(spark, _token_folder(tmp_path / "some", files), end)
    assert [tuple(r) for r in got.orderBy("document").collect()] == [(0, 0, 2), (1, 3, 0), (2, 4, 5), (3, 10, 1)]
    assert token_counts.count_tokens(spark, _token_folder(tmp_path / "none", [b""]), end).count() == 0


@pytest.mark.parametrize("dtype, end", [("<u2", 2), ("<u2", 0), ("<u4", 2), ("<u2", 65535)])
def test_token_files_are_read_in_ranges(spark, tmp_path, dtype, end):
    chance = np.random.default_rng(8)
    # Ids whose bytes often look like the end id between two ids.
    parts = [chance.choice([0, 1, 2, 255, 512, 513, 65280, 65535], size).astype(dtype) for size in (3000, 1, 5000)]
    folder = _token_folder(tmp_path / "ids", [part.tobytes() for part in parts])
    ids = np.concatenate(parts)
    ends = np.flatnonzero(ids == end)
    starts = np.concatenate([[0], ends + 1])
    wanted = [(i, a, b - a) for i, (a, b) in enumerate(zip(starts, [*ends, len(ids)])) if i < len(ends) or b > a]
    spark.conf.set("spark.sql.files.maxPartitionBytes", "701")
    try:
        assert spark.read.text(folder).rdd.getNumPartitions() > 5
        got = token_counts.count_tokens(spark, folder, end, dtype, piece_ids=100).orderBy("document").collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert [tuple(r) for r in got] == wanted


def test_pipeline_keeps_clean_documents(spark):
    folder = data_dir("sf0.001")
    before = spark.read.parquet(os.path.join(folder, "documents.parquet")).count()
    kept = corpus_pipeline.run(spark, folder)
    assert kept.columns == ["doc_id", "ids", "decoded"]
    assert 0.7 * before < kept.count() < before
