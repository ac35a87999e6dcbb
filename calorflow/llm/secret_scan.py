"""Secrets in texts: assignments, access keys, hex strings, and strings that look random.

Everything runs as Spark SQL expressions. Fixed patterns find the first three kinds. For the
fourth, each long string of letters and digits is tested for being random in the encoding it
seems to be in: a chi-squared test of even use of the alphabet, a runs test and a test of serial
correlation, joined by Fisher's method. Strings that fail are dismissed as ordinary. How small a
p-value must be for that is decided for each class of lengths by the false-discovery rule of
Benjamini and Hochberg, so at most a set share of the dismissed strings is expected to be random.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from calorflow.llm.columns import unused
from calorflow.tables import read_table

#: Kind, pattern, group whose length counts, and its least length.
BASE_KINDS = [
    ("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    ("access", r"AKIA[A-Z0-9]{14,}", 0, 18),
    ("hex", r"[0-9a-f]{16,}", 0, 16),
]
RANDOM_KIND, RANDOM_PATTERN = "random", r"[A-Za-z0-9+/_-]{20,}"
#: Shortest length of each class, and the share of random strings among the dismissed.
LENGTH_CLASSES, FALSE_DISMISSALS = [20, 28, 40, 64], 0.05
#: p-values are counted in steps of a tenth of a power of ten.
STEPS, SMALLEST_P = 10, 1e-12

_DIGITS, _UPPER, _LOWER = "0123456789", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Pattern of a whole string and the alphabet of the encoding it shows, the narrowest first.
ENCODINGS = [
    ("^[0-9a-f]+$", _DIGITS + "abcdef"),
    ("^[0-9A-F]+$", _DIGITS + "ABCDEF"),
    ("^[A-Z2-7]+$", _UPPER + "234567"),
    ("^[0-9a-z]+$", _DIGITS + _LOWER),
    ("^[0-9A-Z]+$", _DIGITS + _UPPER),
    ("^[0-9A-Za-z]+$", _DIGITS + _UPPER + _LOWER),
    ("", _DIGITS + _UPPER + _LOWER + "+/_-"),
]
SPAN = "struct<start:int,kind:int,end:int,found:string>"


def _matches(text: Column, pattern: str, kind: int, group: int, least: int) -> Column:
    """Spans of the non-overlapping matches whose group is long enough, in code points.

    The text between matches and the matches alternate, so their lengths give the positions.
    """
    pieces = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("hit"), F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("part"))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{SPAN}>").alias("spans"))

    def step(done: Column, piece: Column) -> Column:
        begin = done["at"] + F.length(piece["gap"])
        end = begin + F.coalesce(F.length(piece["hit"]), F.lit(0))
        span = F.struct(begin.alias("start"), F.lit(kind).alias("kind"), end.alias("end"), piece["hit"].alias("found"))
        return F.struct(end.alias("at"), F.when(F.length(piece["part"]) >= least, F.concat(done["spans"], F.array(span))).otherwise(done["spans"]).alias("spans"))

    return F.when(text.rlike(pattern), F.aggregate(pieces, start, step, lambda done: done["spans"])).otherwise(F.array().cast(f"array<{SPAN}>"))


def _tail(z: Column) -> Column:
    """Chance that a standard normal value exceeds z (Abramowitz and Stegun 7.1.26)."""
    x = F.abs(z) / F.sqrt(F.lit(2.0))
    t = 1 / (1 + 0.3275911 * x)
    half = t * (0.254829592 + t * (-0.284496736 + t * (1.421413741 + t * (-1.453152027 + t * 1.061405429)))) * F.exp(-x * x) / 2
    return F.when(z >= 0, half).otherwise(1 - half)


def randomness(string: Column) -> Column:
    """p-value of a string of ``RANDOM_PATTERN`` being random in its encoding."""
    alphabet = F.lit(ENCODINGS[-1][1])
    for pattern, letters in reversed(ENCODINGS[:-1]):
        alphabet = F.when(string.rlike(pattern), F.lit(letters)).otherwise(alphabet)
    values = F.transform(F.sequence(F.lit(1), F.length(string)), lambda i: F.instr(alphabet, F.substring(string, i, F.lit(1))).cast("double"))
    facts = F.struct(values.alias("v"), F.length(string).cast("double").alias("n"), F.length(alphabet).cast("double").alias("k"))
    with_facts = lambda column, f: F.get(F.transform(F.array(column), f), F.lit(0))
    total = lambda array, f: F.aggregate(array, F.lit(0.0), lambda a, x: a + f(x))

    def sums(s: Column) -> Column:
        v, n, k = s["v"], s["n"], s["k"]
        mean = total(v, lambda x: x) / n
        following = F.arrays_zip(F.slice(v, F.lit(1), F.size(v) - 1).alias("a"), F.slice(v, F.lit(2), F.size(v) - 1).alias("b"))
        half = (k + 1) / 2
        return F.struct(
            n.alias("n"),
            k.alias("k"),
            total(F.array_distinct(v), lambda x: F.pow(F.size(F.filter(v, lambda y: y == x)).cast("double"), F.lit(2.0))).alias("squares"),
            total(v, lambda x: (x > half).cast("double")).alias("high"),
            total(following, lambda p: ((p["a"] > half) != (p["b"] > half)).cast("double")).alias("changes"),
            total(following, lambda p: (p["a"] - mean) * (p["b"] - mean)).alias("products"),
            total(v, lambda x: (x - mean) * (x - mean)).alias("spread"),
        )

    def combined(s: Column) -> Column:
        n, k = s["n"], s["k"]
        even = _tail((k / n * s["squares"] - n - (k - 1)) / F.sqrt(2 * (k - 1) * (n - 1) / n))
        runs = 2 * s["high"] * (n - s["high"]) / n + 1
        turns = F.when(runs > 2, 2 * _tail(F.abs(s["changes"] + 1 - runs) / F.sqrt((runs - 1) * (runs - 2) / (n - 1)))).otherwise(F.lit(SMALLEST_P))
        serial = F.when(s["spread"] > 0, 2 * _tail(F.abs(s["products"] / s["spread"] + 1 / n) * F.sqrt(n))).otherwise(F.lit(SMALLEST_P))
        half = -sum(F.log(F.greatest(p, F.lit(SMALLEST_P))) for p in (even, turns, serial))
        return F.greatest(F.exp(-half) * (1 + half + half * half / 2), F.lit(SMALLEST_P))

    return with_facts(with_facts(facts, sums), combined)


def _step_of(p: Column) -> Column:
    """p-values rounded up to steps; 0 is a p-value of 1."""
    return F.floor(-F.log10(p) * STEPS).cast("int")


def _length_class(string: Column) -> Column:
    return sum((F.length(string) >= n).cast("int") for n in LENGTH_CLASSES)


def _random_candidates(text: Column) -> Column:
    """Long strings with letters and digits; a word without digits is no key."""
    return F.filter(_matches(text, RANDOM_PATTERN, len(BASE_KINDS), 0, 0), lambda s: s["found"].rlike("[0-9]") & s["found"].rlike("[A-Za-z]"))


def dismissal_steps(docs: DataFrame) -> dict[int, int]:
    """For each class of lengths, the step from which on p-values dismiss a string as ordinary.

    The strings of all texts count. They are reduced to a number for each class and step, so what
    reaches the driver does not grow with the texts.
    """
    text = F.col("text").cast("string")
    strings = docs.select(F.explode(_random_candidates(text)).alias("s")).select(_length_class(F.col("s.found")).alias("class"), _step_of(randomness(F.col("s.found"))).alias("step"))
    counts: dict[int, dict[int, int]] = {}
    for row in strings.groupBy("class", "step").count().collect():
        counts.setdefault(row["class"], {})[row["step"]] = row["count"]
    out = {}
    for size, steps in counts.items():
        below, total = 0, sum(steps.values())
        for step in sorted(steps, reverse=True):
            below += steps[step]
            if 10 ** (-step / STEPS) <= FALSE_DISMISSALS * below / total:
                out[size] = step
    return out


def find_secrets(docs: DataFrame, spans: str = "spans") -> DataFrame:
    """``docs`` with a column of the secrets in ``text``: start, kind, end (code points, end
    exclusive) and the string found, by start and then kind.

    ``kind`` counts the kinds of ``BASE_KINDS``; the one after them is a string that looks random and
    lies in no other span. A null or empty text has no secrets. Every row and column stays.
    """
    steps = dismissal_steps(docs)
    text, base, candidates = unused(docs, "whole_text", "base", "candidates")

    def looks_random(s: Column) -> Column:
        limit = F.lit(10**6)
        for size, step in steps.items():
            limit = F.when(_length_class(s["found"]) == size, F.lit(step)).otherwise(limit)
        return (_step_of(randomness(s["found"])) < limit) & ~F.exists(F.col(base), lambda b: (b["start"] <= s["start"]) & (b["end"] >= s["end"]))

    kinds = [_matches(F.col(text), pattern, i, group, least) for i, (_, pattern, group, least) in enumerate(BASE_KINDS)]
    found = docs.withColumn(text, F.coalesce(F.col("text").cast("string"), F.lit(""))).withColumns({base: F.concat(*kinds), candidates: _random_candidates(F.col(text))})
    return found.withColumn(spans, F.array_sort(F.concat(F.col(base), F.filter(candidates, looks_random)))).drop(text, base, candidates)


def mask_secrets(text: Column, spans: Column, mask: str = "[SECRET]") -> Column:
    """The text with each secret, or group of overlapping ones, replaced; a null text stays null."""
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def step(done: Column, s: Column) -> Column:
        fresh = F.concat(done["out"], F.substring(text, done["at"] + 1, s["start"] - done["at"]), F.lit(mask))
        return F.struct(F.greatest(done["at"], s["end"]).alias("at"), F.when((s["start"] >= done["at"]), fresh).otherwise(done["out"]).alias("out"))

    masked = F.aggregate(spans, start, step, lambda done: F.concat(done["out"], F.substring(text, done["at"] + 1, F.length(text))))
    return F.when(F.size(spans) > 0, masked).otherwise(text)


def secret_report(spark: SparkSession, folder: str) -> DataFrame:
    """Scan all ``documents``: secrets of each kind, a digest of the fixed kinds' spans, and all spans."""
    found = find_secrets(read_table(spark, folder, "documents").select("doc_id", "text"))
    names = F.array(*[F.lit(k) for k, *_ in BASE_KINDS], F.lit(RANDOM_KIND))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    base = F.filter("spans", lambda s: s["kind"] < len(BASE_KINDS))
    return found.select("doc_id", *[count(i).alias(f"n_{k}") for i, (k, *_) in enumerate(BASE_KINDS)], F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
