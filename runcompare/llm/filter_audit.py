"""What each text filter removes, at every place in every order of the filters.

Documents that fail the same filters fare alike in every order. So each part of the corpus is first counted
by the set of filters its documents fail, a mask of at most 32 values; copies of a text are merged before
they are compared, so a text that makes up much of the table costs little more than one row a task. Each
mask then folds over the array of all orders, and the arrays of a part are added element by element.

The filters, by letter:

* A: fewer than 50 words.
* B: distinct words are under 65 percent of the words.
* C: capitals A-Z are over 5 percent of the characters.
* D: the text holds one of ``#$%&*|``.
* E: a row with a smaller id has the same text, whether another filter removes that row or not.

Words are runs of characters other than white space. Null counts as the empty text, and a null id as the
smallest one. Rows that repeat an id and a text are no copies of each other. A document without labels is
neither good nor toxic; of repeated labels, any that says so counts. A null part is the empty string. An
empty table gives no rows. Other columns are not read.
"""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

FILTERS = "ABCDE"
LEAST_WORDS = 50
LEAST_DISTINCT_PERCENT = 65
MOST_CAPITALS_PERCENT = 5
SIGNS = "[#$%&*|]"
COUNTS = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost")
_COPY = 1 << FILTERS.index("E")


def _own_failures(text: Column, words: Column) -> Column:
    """Mask of the filters A to D, which look at one text alone."""
    count = F.size(words)
    failures = (count < LEAST_WORDS,
                100 * F.size(F.array_distinct(words)) < LEAST_DISTINCT_PERCENT * count,
                100 * F.regexp_count(text, F.lit("[A-Z]")) > MOST_CAPITALS_PERCENT * F.length(text),
                text.rlike(SIGNS))
    return sum((fails.cast("int") * (1 << i) for i, fails in enumerate(failures)), F.lit(0))


def failure_counts(docs: DataFrame, labels: DataFrame, part_column: str = "source", id_column: str = "doc_id",
                   text_column: str = "text") -> DataFrame:
    """``part``, ``mask`` (the filters failed) and how many ``docs`` do so, ``good`` and ``toxic`` ones among them."""
    read = docs.select(F.col(id_column).alias("id"), F.coalesce(F.col(part_column).cast("string"), F.lit("")).alias("part"),
                       F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    words = F.array_remove(F.split("text", r"[\x20\x09-\x0D]+"), "")
    rows = read.withColumn("words", words).select(
        "id", "part", F.unhex(F.sha2("text", 256)).alias("digest"),
        _own_failures(F.col("text"), F.col("words")).alias("mask"))
    marks = labels.groupBy(F.col("doc_id").alias("id")).agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    kind = ["digest", "part", "mask", "good", "toxic"]
    same = (rows.join(marks, "id", "left").fillna(False, ["good", "toxic"])
            .groupBy("id", *kind).agg(F.count("*").alias("docs")))
    # Copies in the same part with the same labels are one row from here on, with the first of them.
    merged = same.groupBy(*kind).agg(F.sum("docs").alias("docs"), F.min(F.struct("id", "docs")).alias("first"))
    least = F.min(F.struct("first.id")).over(Window.partitionBy("digest"))["id"]
    originals = F.when(F.col("first.id").eqNullSafe(least), F.col("first.docs")).otherwise(0)
    split = merged.select("part", "good", "toxic", "mask", "docs", originals.alias("originals")).select(
        "part", "good", "toxic", F.explode(F.array(
            F.struct("mask", F.col("originals").alias("docs")),
            F.struct((F.col("mask") + _COPY).alias("mask"), (F.col("docs") - F.col("originals")).alias("docs")))).alias("to"))
    docs_of = lambda which: F.sum(F.when(F.col(which), F.col("to.docs")).otherwise(0)).alias(which)
    return (split.where("to.docs > 0").groupBy("part", F.col("to.mask").alias("mask"))
            .agg(F.sum("to.docs").alias("docs"), docs_of("good"), docs_of("toxic")))


def _fold(order: Column) -> Column:
    """What the filters do to the documents of one mask, one struct for each step of ``order``."""
    zero = F.lit(0).cast("long")
    start = F.struct(F.lit(False).alias("gone"), F.array().cast(
        f"array<struct<{','.join(f'{c}:bigint' for c in COUNTS)}>>").alias("steps"))

    def step(held: Column, letter: Column) -> Column:
        bit = F.lit(0)
        for i, name in enumerate(FILTERS):
            bit = F.when(letter == name, F.lit(1 << i)).otherwise(bit)
        fails = F.col("mask").bitwiseAND(bit) != 0
        now = fails & ~held["gone"]
        counts = (F.when(~fails & ~held["gone"], F.col("docs")), F.when(now, F.col("docs")),
                  F.when(fails & held["gone"], F.col("docs")), F.when(F.col("mask") == bit, F.col("docs")),
                  F.when(now, F.col("good")), F.when(now, F.col("toxic")))
        return F.struct((held["gone"] | fails).alias("gone"), F.concat(held["steps"], F.array(
            F.struct(*(c.otherwise(zero).alias(n) for c, n in zip(counts, COUNTS))))).alias("steps"))

    return F.aggregate(F.split(order, ""), start, step, lambda held: held["steps"])


def interactions(counts: DataFrame) -> DataFrame:
    """One row per ``part``, ``filter_order`` and ``step``, zeros included, from :func:`failure_counts`.

    ``kept`` documents are left after the step, ``removed`` ones go in it, ``redundant`` ones fail its
    filter but went earlier, ``unique_fails`` fail no other filter; ``good_lost`` and ``toxic_lost`` are
    among the removed. ``shapley`` adds up what the step's filter removes over all orders.
    """
    orders = F.split(F.lit(",".join(map("".join, permutations(FILTERS)))), ",")
    steps = counts.select("part", F.flatten(F.transform(orders, _fold)).alias("steps"))
    add = lambda a, b: F.struct(*((a[c] + b[c]).alias(c) for c in COUNTS))
    # A part has at most one array for each mask.
    merged = steps.groupBy("part").agg(F.collect_list("steps").alias("all")).select("part", F.aggregate(
        F.slice("all", 2, 1 << len(FILTERS)), F.col("all")[0], lambda held, one: F.zip_with(held, one, add)).alias("steps"))
    rows = merged.select("part", F.posexplode("steps").alias("at", "counts")).select(
        "part", orders[F.floor(F.col("at") / len(FILTERS)).cast("int")].alias("filter_order"),
        (F.col("at") % len(FILTERS) + 1).alias("step"), "counts.*")
    letter = F.substr("filter_order", F.col("step"), F.lit(1))
    return rows.withColumn("shapley", F.sum("removed").over(Window.partitionBy("part", letter)))
