"""Secrets in texts: fixed patterns, and random strings found by two character Markov models.

One model holds how often each character follows each other one in random strings, the other in
ordinary identifiers. A long run of token characters outside the fixed patterns is reported as
``random`` when the log-likelihood ratio of the two models is high enough. Both models are trained from
labelled samples. Everything is DataFrame functions; only the table of character pairs, whose size is
fixed by the alphabet, is read by the driver.

Null counts as the empty text, which has no spans. Repeated rows are reported one by one. Only the id
and text columns are read.
"""

from __future__ import annotations

import math
from collections import Counter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runcompare.llm import spans as sp

ASSIGN = (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = r"AKIA[A-Z0-9]{14,}+"
HEX = r"(?<![0-9a-f])[0-9a-f]{16,}+"
RUN = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}+"
KINDS = {"assign": ASSIGN, "access": ACCESS, "hex": HEX, "random": RUN}
LEAST_RATIO = 12.0
SAMPLE_ROWS = 20_000
BACK_OFF = 10


def labelled_samples(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                     rows: int = SAMPLE_ROWS) -> DataFrame:
    """``sample`` and ``random`` from about ``rows`` documents chosen by a hash of their ids.

    Assigned values and hexadecimal runs are labelled random, words of six or more letters are not.
    """
    total = max(1, docs.count())
    text = F.coalesce(F.col(text_column), F.lit(""))
    chosen = docs.where(F.pmod(F.xxhash64(id_column), F.lit(1_000_000)) * total < rows * 1_000_000).select(
        text.alias("text"))
    keys = F.filter(F.regexp_extract_all("text", F.lit(ASSIGN), F.lit(2)), lambda v: F.length(v) >= 12)
    words = F.regexp_extract_all("text", F.lit(r"(?<![A-Za-z0-9_])[A-Za-z_]{6,}+(?![A-Za-z0-9_])"), F.lit(0))
    return chosen.select(F.explode(F.concat(keys, sp.matches(F.col("text"), HEX))).alias("sample"),
                         F.lit(True).alias("random")).union(
        chosen.select(F.explode(words), F.lit(False)))


def train(samples: DataFrame) -> list[float]:
    """Log-likelihood ratio of every pair of ASCII characters, random against ordinary.

    Rare pairs lean on how often the second character occurs at all.
    """
    signs = F.split("sample", "")
    pairs = (samples.where(F.length("sample") > 1)
             .select("random", F.explode(F.zip_with(F.slice(signs, 1, F.length("sample") - 1), F.slice(
                 signs, 2, F.length("sample") - 1), lambda a, b: F.concat(a, b))).alias("pair"))
             .where(F.col("pair").rlike(r"^[\x21-\x7E]{2}$")).groupBy("random", "pair").count())
    times = {(row["random"], *map(ord, row["pair"])): row["count"] for row in pairs.collect()}
    before, single = Counter(), Counter()
    for (label, a, b), n in times.items():
        before[label, a] += n
        single[label, b] += n
        single[label] += n

    def chance(label: bool, a: int, b: int) -> float:
        alone = (single[label, b] + 0.5) / (single[label] + 47)
        return (times.get((label, a, b), 0) + BACK_OFF * alone) / (before[label, a] + BACK_OFF)

    return [round(math.log(chance(True, a, b) / chance(False, a, b)), 3) for a in range(128) for b in range(128)]


def scan(docs: DataFrame, ratios: list[float], least: float = LEAST_RATIO, id_column: str = "doc_id",
         text_column: str = "text") -> DataFrame:
    """``doc_id``, ``base`` (spans of the fixed patterns) and ``spans`` (those and the random strings).

    Spans are ordered by start, then kind, and hold kind, start, end (exclusive) and the match.
    """
    table = F.split(F.lit(",".join(map(str, ratios))), ",").cast("array<double>")

    def ratio(run):
        start = F.struct(F.lit(0.0).alias("total"), F.lit(None).cast("int").alias("last"))
        step = lambda held, sign: F.struct(
            (held["total"] + F.coalesce(F.get(table, held["last"] * 128 + F.ascii(sign)), F.lit(0.0))).alias("total"),
            F.ascii(sign).alias("last"))
        return F.aggregate(F.split(run, ""), start, step, lambda held: held["total"])

    text = F.coalesce(F.col(text_column), F.lit(""))
    found = docs.select(F.col(id_column).cast("long").alias("doc_id"), text.alias("text")).select(
        "doc_id", "text", *(sp.matches(F.col("text"), p).alias(k) for k, p in KINDS.items()))
    spans = {k: sp.located(F.col("text"), F.col(k), p, k, rank) for rank, (k, p) in enumerate(KINDS.items())}
    value = lambda s: F.regexp_extract(s["match"], ASSIGN, 2)
    based = found.select("doc_id", F.array_sort(F.concat(
        F.filter(spans["assign"], lambda s: F.length(value(s)) >= 12), spans["access"], spans["hex"])).alias("base"),
        F.when(F.exists("random", lambda run: ratio(run) >= least), F.filter(
            spans["random"], lambda s: ratio(s["match"]) >= least)).alias("likely"))
    return based.select("doc_id", "base", F.when(F.col("likely").isNull(), F.col("base")).otherwise(
        sp.apart(F.col("base"), F.col("likely"))).alias("spans"))
