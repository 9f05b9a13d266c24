"""Column expressions shared by every analysis.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation. They carry the value rules of the analyses: how a metric is
cleaned, when a run counts as failed, how a speedup is divided, how the band
around 1 is drawn and how typed cut text is read.
"""

from __future__ import annotations

import sys
import unicodedata
from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F

POS_INF = float("inf")
NEG_INF = float("-inf")


def quoted(name: str) -> Column:
    """Column by its exact name; dots, slashes, spaces and brackets are literal."""
    return F.col("`" + name.replace("`", "``") + "`")


def clean_metric(c: Column) -> Column:
    """Metric as a double with NaN and text that is no number read as NULL; infinities stay."""
    d = c.try_cast("double")
    return F.nanvl(d, F.lit(None).cast("double"))


def is_failed(c: Column) -> Column:
    """True when the flag is above zero; NULL, NaN, zero and negatives give False."""
    d = clean_metric(c)
    return F.coalesce(d > 0, F.lit(False))


def speedup(y_a: Column, y_b: Column) -> Column:
    """y_a / y_b with a guarded zero denominator.

    y_b = 0 gives +infinity for y_a > 0, -infinity for y_a < 0 and NULL for
    y_a = 0. NULL inputs and a NaN quotient (infinity over infinity) give NULL.
    """
    q = (
        F.when(y_b == 0,
               F.when(y_a > 0, F.lit(POS_INF)).when(y_a < 0, F.lit(NEG_INF)))
        .otherwise(y_a / y_b)
    )
    return F.nanvl(q, F.lit(None).cast("double"))


def value_range(y: Column, ranges: int) -> Column:
    """Number of the fine range that holds a value, ``ranges`` for each doubling; it never falls as the value rises.

    NULL is below all values.
    """
    # More than the ranges of the smallest positive double lie below it.
    size = F.floor(F.log2(F.abs(y)) * ranges) + 1100 * ranges
    end = 4000 * ranges
    number = (F.when(y.isNull(), -end - 1).when(y == 0, 0).when(y == POS_INF, end).when(y == NEG_INF, -end)
              .when(y > 0, size).otherwise(-size))
    return number.cast("long")


def band_upper(s: Column) -> Column:
    """Upper band edge: the speedup when above 1, else 1 (a zero speedup means no data)."""
    return F.when(s == 0, F.lit(1.0)).when(s > 1, s).otherwise(F.lit(1.0))


def band_lower(s: Column) -> Column:
    """Lower band edge: the speedup when not above 1, 1 for zero or above 1, NULL for NULL."""
    return F.when(s == 0, F.lit(1.0)).when(s > 1, F.lit(1.0)).otherwise(s)


@lru_cache(maxsize=1)
def _decimal_digit_map() -> tuple[str, str]:
    """Every Unicode decimal digit (category Nd) next to its ASCII value."""
    src, dst = [], []
    for cp in range(sys.maxunicode + 1):
        ch = chr(cp)
        if cp > 0x7F and unicodedata.category(ch) == "Nd":
            src.append(ch)
            dst.append(str(unicodedata.decimal(ch)))
    return "".join(src), "".join(dst)


def parse_cut_text(text: Column) -> Column:
    """Cuts typed as text, as an array of longs in text order with repeats kept.

    The text is split at semicolons, commas and white space. Tokens made only of
    decimal digits (of any script) become integers; other tokens such as '-5',
    '2.5' or '1e6' are ignored, so '1,000' gives 1 and 0. A number too large for
    a long counts as the largest one, which no size exceeds either. NULL or empty
    text gives an empty array.
    """
    src, dst = _decimal_digit_map()
    tokens = F.split(F.coalesce(text, F.lit("")), r"(?U)[;,\s]+")
    digits = F.filter(tokens, lambda t: t.rlike(r"^\p{Nd}+$"))
    return F.transform(digits, lambda t: F.coalesce(F.translate(t, src, dst).try_cast("long"), F.lit(2 ** 63 - 1)))


def normal_label(c: Column) -> Column:
    """Label with Unicode white space trimmed at both ends, then lower-cased."""
    return F.lower(F.regexp_replace(c, r"(?U)^\s+|\s+$", ""))
