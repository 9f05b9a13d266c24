"""Personal data in texts: patterns propose spans, checksums confirm them, nearby words set the score.

E-mail addresses, IP addresses, payment cards (Luhn) and phone numbers are found by fixed rules;
international account numbers (mod 97) are added. Every span gets a score from 0 to 1: what its own form
and checksum are worth, raised when a word for that kind of data stands shortly before it.
Everything is DataFrame functions.

Null counts as the empty text, which has no spans. Repeated rows are reported one by one. Only the id
and text columns are read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runcompare.llm import spans as sp

# The patterns start only where a run of their characters starts, or right after the match before, so
# long runs are read once.
_LOCAL = r"[A-Za-z0-9._%+-]"
EMAIL = rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"
CARD = r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?+[0-9]){11,18}+(?![\x20-]?[0-9])"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
# Characters of an account number by country, so that a match ends where the number ends.
ACCOUNT_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "LY PT ST", 26: "IS TR", 27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HN HU LB NI PL SV",
    29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU"}
ACCOUNT = r"(?<![A-Za-z0-9])(?:{})(?![A-Za-z0-9])".format("|".join(
    rf"(?:{codes.replace(' ', '|')})[0-9]{{2}}(?:\x20?+[A-Z0-9]){{{length - 4}}}"
    for length, codes in ACCOUNT_LENGTHS.items()))
KINDS = {"email": EMAIL, "ip": IP, "card": CARD, "phone": PHONE, "iban": ACCOUNT}
# Worth of a confirmed span alone, and words that raise it when they stand before it.
WORTH = {"email": 0.8, "ip": 0.5, "card": 0.7, "phone": 0.5, "iban": 0.8}
CONTEXT = {"email": "e-?mail|contact|write", "ip": "ip|address|host|server", "card": "card|credit|visa|payment",
           "phone": "phone|tel|call|mobile|fax", "iban": "iban|account|bank|transfer"}
RAISE = 0.2
_BYTE = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]?[0-9])"


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def luhn(number: Column) -> Column:
    """Whether a string of digits passes the Luhn check."""
    def add(total: Column, i: Column) -> Column:
        digit = number.substr(F.length(number) - i, F.lit(1)).cast("int") * (1 + i % 2)
        return total + F.when(digit > 9, digit - 9).otherwise(digit)
    return F.aggregate(F.sequence(F.lit(0), F.length(number) - 1), F.lit(0), add) % 10 == 0


def mod_97(account: Column) -> Column:
    """Whether an international account number without blanks leaves 1 when divided by 97."""
    turned = F.concat(account.substr(F.lit(5), F.length(account)), account.substr(1, 4))
    def add(rest: Column, i: Column) -> Column:
        code = F.ascii(turned.substr(i, F.lit(1)))
        return F.when(code < 58, rest * 10 + code - 48).otherwise(rest * 100 + code - 55) % 97
    return F.aggregate(F.sequence(F.lit(1), F.length(turned)), F.lit(0), add) == 1


def _confirmed(kind: str, spans: Column) -> Column:
    """The spans that pass the check of their kind."""
    return F.filter(spans, lambda span: _passes(kind, span["match"]))


def _passes(kind: str, match: Column) -> Column:
    if kind == "ip":
        return match.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$")
    if kind == "card":
        return luhn(_digits(match))
    if kind == "phone":
        return F.length(_digits(match)).between(9, 15)
    if kind == "iban":
        return mod_97(F.replace(match, F.lit(" "), F.lit("")))
    return F.lit(True)


def scan(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id``, ``base`` (the four fixed kinds), ``spans`` (with account numbers) and their ``scores``.

    Spans are ordered by start, then kind, and hold kind, start, end (exclusive) and the match.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    # A text without the sign that every match needs is not searched.
    needs = {"email": "@", "phone": "+", "ip": "."}
    none = F.array().cast("array<string>")
    find = lambda k, p: (F.when(F.contains("text", F.lit(needs[k])), sp.matches(F.col("text"), p)).otherwise(none)
                         if k in needs else sp.matches(F.col("text"), p))
    found = docs.select(F.col(id_column).cast("long").alias("doc_id"), text.alias("text")).select(
        "doc_id", "text", *(find(k, p).alias(k) for k, p in KINDS.items()))
    kept = {k: _confirmed(k, sp.located(F.col("text"), F.col(k), p, k, rank))
            for rank, (k, p) in enumerate(KINDS.items())}
    based = found.select("doc_id", F.array_sort(F.concat(*(kept[k] for k in list(KINDS)[:4]))).alias("base"),
                         kept["iban"].alias("accounts"))
    whole = based.select("doc_id", "base", F.array_sort(F.concat("base", "accounts")).alias("spans"))

    def worth(span: Column) -> Column:
        before = F.lower(span["before"])
        value = F.lit(0.0)
        for kind, words in CONTEXT.items():
            near = before.rlike(rf"\b(?:{words})\b")
            value = F.when(span["kind"] == kind, WORTH[kind] + F.when(near, RAISE).otherwise(0.0)).otherwise(value)
        return value

    return whole.select("doc_id", "base", "spans", F.transform("spans", worth).alias("scores"))
