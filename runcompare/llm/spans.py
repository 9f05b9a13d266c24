"""Finding and describing marked stretches of text with column expressions only."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SPAN = "struct<start:int,rank:int,kind:string,end:int,match:string,before:string>"
# Characters before a span that are kept with it.
BEFORE = 40
_BLOCK = 256


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def running(items: Column, state: Column, step: Callable[[Column, Column], Column], out: str) -> Column:
    """Go through an array with a running state; ``step(state, item)`` is a struct of ``state`` and ``out``.

    Returns the array of what comes ``out``, of that type. Results are gathered in blocks, as adding to an
    array copies it; so long arrays take little more than time in proportion.
    """
    start = lambda state, kind: F.struct(state.alias("state"), F.array().cast(f"array<{kind}>").alias("all"))
    add = lambda held, item: once(step(held["state"], item), lambda new: F.struct(
        new["state"].alias("state"), F.concat(held["all"], F.array(new["out"])).alias("all")))
    block = lambda held, part: once(F.aggregate(part, start(held["state"], out), add), lambda new: F.struct(
        new["state"].alias("state"), F.concat(held["all"], F.array(new["all"])).alias("all")))
    parts = lambda items: F.transform(F.sequence(F.lit(0), F.floor((F.size(items) - 1) / _BLOCK).cast("int")),
                                      lambda i: F.slice(items, i * _BLOCK + 1, F.lit(_BLOCK)))
    whole = once(items, lambda items: F.aggregate(parts(items), start(state, f"array<{out}>"), block,
                                                  lambda held: F.flatten(held["all"])))
    return F.when(F.size(items) > 0, whole).otherwise(F.array().cast(f"array<{out}>"))


def matches(text: Column, pattern: str) -> Column:
    """All leftmost non-overlapping matches of ``pattern``."""
    return F.regexp_extract_all(text, F.lit(pattern), F.lit(0))


def located(text: Column, found: Column, pattern: str, kind: str, rank: int) -> Column:
    """Spans of ``found``, the matches of ``pattern``, with places counted in characters.

    The text between the matches comes from splitting by the same pattern; the lengths of both add up
    to the places.
    """
    pairs = F.zip_with(F.slice(F.split(text, pattern, -1), 1, F.size(found)), found,
                       lambda gap, match: F.struct(gap.alias("gap"), match.alias("match")))

    def step(held: Column, pair: Column) -> Column:
        at = held["at"] + F.length(pair["gap"])
        end = at + F.length(pair["match"])
        before = F.right(F.concat(held["tail"], pair["gap"]), F.lit(BEFORE))
        return F.struct(
            F.struct(end.alias("at"), F.right(F.concat(held["tail"], pair["gap"], pair["match"]), F.lit(BEFORE)).alias("tail")).alias("state"),
            F.struct(at.alias("start"), F.lit(rank).alias("rank"), F.lit(kind).alias("kind"), end.alias("end"),
                     pair["match"].alias("match"), before.alias("before")).alias("out"))

    return F.when(F.size(found) > 0, running(pairs, F.struct(F.lit(0).alias("at"), F.lit("").alias("tail")), step, SPAN)).otherwise(
        F.array().cast(f"array<{SPAN}>"))


def apart(fixed: Column, added: Column) -> Column:
    """All ``fixed`` spans in order, with those of ``added`` that overlap none of them."""
    both = F.array_sort(F.concat(F.transform(fixed, lambda s: F.struct(s.alias("span"), F.lit(True).alias("fixed"))),
                                 F.transform(added, lambda s: F.struct(s.alias("span"), F.lit(False).alias("fixed")))))
    mark = f"struct<span:{SPAN},fixed:boolean>"
    keep = lambda item, clear, state: F.struct(state.alias("state"), F.when(
        item["fixed"] | clear, item).alias("out"))
    # First against the fixed spans that start before, then from the end against those that start after.
    forward = running(both, F.lit(0), lambda end, item: keep(item, item["span"]["start"] >= end, F.when(
        item["fixed"], F.greatest(end, item["span"]["end"])).otherwise(end)), mark)
    backward = running(F.reverse(F.filter(forward, lambda s: s.isNotNull())), F.lit(2 ** 31 - 1), lambda start, item: keep(
        item, item["span"]["end"] <= start, F.when(item["fixed"], item["span"]["start"]).otherwise(start)), mark)
    return F.transform(F.reverse(F.filter(backward, lambda s: s.isNotNull())), lambda s: s["span"])


def listed(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))))


def count(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")
