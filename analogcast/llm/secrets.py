"""Secrets in whole texts: known forms, and tokens that look drawn at random.

Everything is made of Spark's own functions. A long token is read in the encoding that its characters suggest, and a
battery of tests asks whether it may be random: chi-squared uniformity over the alphabet, the number of runs above and
below its middle, and the correlation of neighbours. Ordinary words and names fail these or are no discovery: a false-
discovery bound for tokens of like length decides how improbable a token must be as text.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ASSIGN = r"""((?i)password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
LONG_TOKEN = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}+"
KINDS = ("assign", "access", "hex", "random")
_SPANS = "array<struct<start:int,rank:int,end:int,value:string>>"

# Encodings by the characters of a token, the first that fits; its symbols in order, and the share of an ordinary
# token's characters that are among them.
_DIGITS, _UPPER, _LOWER = "0123456789", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
ENCODINGS = (
    (r"^[0-9]+$", _DIGITS, 1.0),
    (r"^[0-9a-f]+$", _DIGITS + "abcdef", 0.5),
    (r"^[0-9A-F]+$", _DIGITS + "ABCDEF", 0.5),
    (r"^[A-Z2-7]+=*$", _UPPER + "234567", 1.0),
    (r"^[0-9a-z]+$", _DIGITS + _LOWER, 1.0),
    (r"", _UPPER + _LOWER + _DIGITS + "+/-_", 1.0),
)
# How often two characters of an ordinary token are equal.
TEXT_COINCIDENCE = 0.065
# Standard deviations from randomness that each test of the battery allows.
ALLOWED = 4.0
# Share of false discoveries allowed, and lengths at which a new class of tokens begins.
FALSE_DISCOVERIES = 0.01
LENGTHS = (20, 32, 64)


@dataclass(frozen=True)
class RandomnessCut:
    """For each class of lengths the log10 probability as text at or below which a token is a discovery."""

    by_length: tuple[tuple[int, float], ...] = ()


def _matches(text: Column, pattern: str, rank: int, group: int = 0, least: int = 0) -> Column:
    """Spans of the pattern's matches whose ``group`` has ``least`` characters, found from left to right."""
    p = F.lit(pattern)
    parts = F.arrays_zip(F.split(text, p, -1).alias("before"), F.regexp_extract_all(text, p, F.lit(0)).alias("match"), F.regexp_extract_all(text, p, F.lit(group)).alias("value"))

    def step(acc: Column, x: Column) -> Column:
        start = acc["at"] + F.length(x["before"])
        end = start + F.coalesce(F.length(x["match"]), F.lit(0))
        span = F.array(F.struct(start.alias("start"), F.lit(rank).alias("rank"), end.alias("end"), x["value"].alias("value")))
        return F.struct(end.alias("at"), F.when(F.length(x["value"]) >= least, F.concat(acc["spans"], span)).otherwise(acc["spans"]).alias("spans"))

    none = F.array().cast(_SPANS)
    return F.when(text.rlike(pattern), F.aggregate(parts, F.struct(F.lit(0).alias("at"), none.alias("spans")), step, lambda acc: acc["spans"])).otherwise(none)


def _symbols(token: Column) -> tuple[Column, Column, Column]:
    """The token's symbols as numbers, the size of their alphabet, and the share of text in it."""
    values, size, share = F.lit(None), F.lit(None), F.lit(None)
    body = F.regexp_replace(token, "=", "")
    body = F.when(F.length(body) < 2, "AA").otherwise(body)
    for pattern, alphabet, part in reversed(ENCODINGS):
        fits = token.rlike(pattern)
        own = F.transform(F.split(body, ""), lambda c: F.instr(F.lit(alphabet), c) - 1)
        values, size, share = F.when(fits, own).otherwise(values), F.when(fits, len(alphabet)).otherwise(size), F.when(fits, part).otherwise(share)
    return values, size, share


def _battery(token: Column) -> Column:
    """Whether the tests allow a random token, and the log10 probability of so few equal characters in text."""
    values, size, share = _symbols(token)
    facts = F.transform(F.array(F.struct(values.alias("v"), size.cast("double").alias("k"), share.alias("share"))), _statistics)
    return F.transform(facts, _judged)[0]


def _statistics(x: Column) -> Column:
    v, k = x["v"], x["k"]
    n = F.size(v).cast("double")
    mean = F.aggregate(v, F.lit(0.0), lambda a, s: a + s) / n
    pairs = F.arrays_zip(F.slice(v, 1, F.size(v) - 1).alias("a"), F.slice(v, 2, F.size(v) - 1).alias("b"))
    squares = F.aggregate(F.array_distinct(v), F.lit(0.0), lambda a, s: a + F.pow(F.size(F.filter(v, lambda y: y == s)).cast("double"), F.lit(2.0)))
    high = F.size(F.filter(v, lambda s: s >= k / 2)).cast("double")
    changes = F.size(F.filter(pairs, lambda p: (p["a"] >= k / 2) != (p["b"] >= k / 2))).cast("double")
    spread = F.aggregate(v, F.lit(0.0), lambda a, s: a + (s - mean) * (s - mean))
    serial = F.aggregate(pairs, F.lit(0.0), lambda a, p: a + (p["a"] - mean) * (p["b"] - mean))
    return F.struct(n.alias("n"), k.alias("k"), x["share"].alias("share"), squares.alias("squares"), high.alias("high"), changes.alias("changes"), spread.alias("spread"), serial.alias("serial"))


def _judged(x: Column) -> Column:
    n, k, high = x["n"], x["k"], x["high"]
    low = n - high
    uniform = (k / n * x["squares"] - n - (k - 1)) / F.sqrt(2 * (k - 1) * (1 - 1 / n))
    expected = 2 * high * low / n
    runs = F.abs(x["changes"] - expected) / F.sqrt(F.greatest(expected * (expected - 1) / (n - 1), F.lit(0.25)))
    serial = F.when(x["spread"] > 0, F.abs(x["serial"] / x["spread"] + 1 / n) * F.sqrt(n)).otherwise(F.lit(float("inf")))
    # Equal pairs are about Poisson; the bound of Chernoff on so few of them.
    wanted, equal = n * (n - 1) / 2 * TEXT_COINCIDENCE, (x["squares"] - n) / 2
    few = F.when(equal < wanted, equal - wanted + F.when(equal > 0, equal * F.ln(wanted / equal)).otherwise(0.0)).otherwise(0.0)
    return F.struct(((uniform <= ALLOWED) & (runs <= ALLOWED) & (serial <= ALLOWED)).alias("random"), ((few + n * F.ln(x["share"])) / F.ln(F.lit(10.0))).alias("as_text"))


def _length_class(length: Column) -> Column:
    return F.aggregate(F.array(*map(F.lit, LENGTHS)), F.lit(LENGTHS[0]), lambda a, x: F.when(length >= x, x).otherwise(a))


def fit_randomness_cut(docs: DataFrame, text: str = "text") -> RandomnessCut:
    """The cuts at which the share of false discoveries among all long tokens of ``docs`` stays bounded.

    This is the step-up rule of Benjamini and Hochberg for each class of lengths, on probabilities rounded up to a
    tenth of a power of ten.
    """
    tokens = docs.where(F.col(text).rlike(LONG_TOKEN)).select(F.explode(F.regexp_extract_all(F.col(text), F.lit(LONG_TOKEN), F.lit(0))).alias("token"))
    scored = tokens.select(_length_class(F.length("token")).alias("length"), F.ceil(F.greatest(_battery(F.col("token"))["as_text"], F.lit(-30.0)) * 10).alias("p"))
    cuts: dict[int, float] = {}
    counts: dict[int, list[tuple[int, int]]] = {}
    for r in scored.groupBy("length", "p").count().collect():  # 301 steps for each class at most
        counts.setdefault(r.length, []).append((r.p, r["count"]))
    for length, steps in counts.items():
        total, so_far = sum(n for _, n in steps), 0
        for p, n in sorted(steps):
            so_far += n
            if 10 ** (p / 10) <= FALSE_DISCOVERIES * so_far / total:
                cuts[length] = p / 10
    return RandomnessCut(tuple(sorted(cuts.items())))


def with_secrets(docs: DataFrame, cut: RandomnessCut, text: str = "text") -> DataFrame:
    """``docs`` plus ``secrets``: spans of code points by start, then kind, each with ``kind``, ``start`` and ``end``.

    ``assign`` is a password, token or key with its value of 6 characters or more, ``access`` an access key id of 20 or
    more, ``hex`` a run of 24 or more hexadecimal digits, and ``random`` another long token that passes the tests and
    ``cut``. The first three are found from left to right without overlap, each kind by itself. Null and empty texts
    have no spans. An input column ``secrets`` is replaced.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    base = F.concat(_matches(body, ASSIGN, 0, 2, 6), _matches(body, ACCESS, 1), _matches(body, HEX, 2))
    limit = F.lit(float("-inf"))
    found = docs.withColumns({"secrets": base, "_tokens": _matches(body, LONG_TOKEN, 3)})

    def discovered(t: Column) -> Column:
        bound = limit
        for length, p in cut.by_length:
            bound = F.when(_length_class(t["end"] - t["start"]) == length, p).otherwise(bound)
        apart = ~F.exists("secrets", lambda s: (s["start"] < t["end"]) & (s["end"] > t["start"]))
        return apart & F.transform(F.array(_battery(t["value"])), lambda b: b["random"] & (b["as_text"] <= bound))[0]

    more = F.when(F.size("_tokens") > 0, F.filter("_tokens", discovered)).otherwise(F.col("_tokens"))
    kinds = F.array(*map(F.lit, KINDS))
    spans = F.transform(F.array_sort(F.concat("secrets", more)), lambda s: F.struct(kinds[s["rank"]].alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
    return found.withColumn("secrets", spans).drop("_tokens")


def redacted(text: str | Column, secrets: str | Column, mark: str = "[SECRET]") -> Column:
    """The text with ``mark`` in place of each secret, one for those that overlap. A null text stays null."""
    text, secrets = (F.col(c) if isinstance(c, str) else c for c in (text, secrets))

    def step(acc: Column, s: Column) -> Column:
        new = F.concat(acc["out"], F.substring(text, acc["at"] + 1, s["start"] - acc["at"]), F.lit(mark))
        return F.struct(F.greatest(acc["at"], s["end"]).alias("at"), F.when(s["start"] >= acc["at"], new).otherwise(acc["out"]).alias("out"))

    whole = F.aggregate(secrets, F.struct(F.lit(0).alias("at"), F.lit("").alias("out")), step, lambda acc: F.concat(acc["out"], F.substring(text, acc["at"] + 1, F.length(text))))
    return F.when(F.size(secrets) > 0, whole).otherwise(text)
