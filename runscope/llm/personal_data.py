"""Personal data in texts: e-mail and IP addresses, card and phone numbers.

Strict patterns with their checks find the standard forms; these always count. Wide
generators add overlapping candidates in other written forms, and boosted trees over the
candidate's format and context decide on them, above a threshold calibrated for each kind.
"""

from __future__ import annotations

import math
import random
import re
from functools import reduce
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.linalg import Vectors
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from runscope.llm.trees import Condition, paths
from runscope.session import ship_package

KINDS = ("email", "ip", "card", "phone")
FIT_TEXTS = 2_000
FIT_PASSAGES = 20_000
PRECISION = 0.99

_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_STRICT = {
    "ip": re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"),
    "card": re.compile(r"[0-9](?:[ -]?[0-9])+"),
    "phone": re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
}
# Other written forms, found generously.
_WIDE = {
    "email": re.compile(r"(?i)(?<![\w.+-])[\w.+-]{1,64}(?:@| ?[\[(] ?at ?[\])] ?| at )[\w-]{1,63}"
                        r"(?:(?:\.| ?[\[(] ?dot ?[\])] ?| dot )[\w-]{2,63}){1,4}"),
    "ip": re.compile(r"(?<![\w.])[0-9]{1,3}(?: ?(?:\[\.\]|\(\.\)|\[dot\]|\(dot\)) ?[0-9]{1,3}){3}(?![\w.])"),
    "card": re.compile(r"(?<![\w.])(?=(?:[^0-9]{0,2}[0-9]){13,19}(?![\w.]))[0-9]{4}(?:[./_ -]{1,2}[0-9]{3,6}){2,4}(?![\w.])"),
    "phone": re.compile(r"(?<![\w.+])(?:00 ?[0-9]{1,3}[ ./-]?)?\(?[0-9]{2,5}\)?(?:[ ./-]{1,2}[0-9]{2,4}){1,4}(?![\w])"),
}
# What every match of the patterns above holds: a digit, an at sign, or one spelled out before a domain.
_WORTH_A_LOOK = r"[0-9@]|(?i:[ \[(] ?at ?[ \])] ?[^ .\[(]+(?:\.[^\s.]| ?[\[(] ?dot ?[\])]| dot ))"
# Texts that may hold a standard form of a kind.
_HINTS = {"email": r"@[A-Za-z0-9-]+\.", "ip": r"[0-9]\.[0-9]+\.[0-9]+\.[0-9]", "card": r"[0-9](?:[ -]?[0-9]){12}", "phone": r"\+[0-9][ ().0-9-]{7}"}
_NEAR_WORDS = {
    "email": re.compile(r"(?i)mail|contact|write|reach|schreib|correo|courriel"),
    "ip": re.compile(r"(?i)\bip\b|host|address|server|login"),
    "card": re.compile(r"(?i)card|visa|credit|debit|payment|karte|carte|tarjeta"),
    "phone": re.compile(r"(?i)phone|tel|call|mobile|fax|cell|anruf|appel|llam"),
}


class Span(NamedTuple):
    kind: str
    start: int
    end: int
    score: float


def passes_luhn(digits: str) -> bool:
    """The check digit rule of payment cards."""
    total = 0
    for i, d in enumerate(map(int, reversed(digits))):
        total += d if i % 2 == 0 else sum(divmod(2 * d, 10))
    return total % 10 == 0


def _digits(text: str) -> str:
    return re.sub(r"[^0-9]+", "", text)


def _sound(kind: str, text: str) -> bool:
    if kind == "ip":
        return all(len(p.lstrip("0")) <= 3 and int(p[-4:]) <= 255 for p in text.split("."))
    digits = _digits(text)
    return 13 <= len(digits) <= 19 and passes_luhn(digits) if kind == "card" else 9 <= len(digits) <= 15


def strict_spans(text: str) -> list[Span]:
    """Standard forms, leftmost first and without overlaps within a kind; matches that fail their check are dropped."""
    spans, done = [], 0
    at = text.find("@")
    while at >= 0:
        # The part before the sign is read backwards, so that long words cost no more than their length.
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        if start < at and (m := _DOMAIN.match(text, at + 1)):
            spans.append(Span("email", start, m.end(), 1.0))
            done = m.end()
        at = text.find("@", max(at + 1, done))
    for kind, pattern in _STRICT.items():
        spans += [Span(kind, *m.span(), 1.0) for m in pattern.finditer(text) if _sound(kind, m[0])]
    return spans


def features(kind: str, text: str, start: int, end: int) -> list[float]:
    """Format and context of a candidate as numbers."""
    own, before, after = text[start:end], text[max(0, start - 30):start], text[end:end + 15]
    digits = _digits(own)
    groups = [len(g) for g in re.findall(r"[0-9]+", own)] or [0]
    return [
        *(float(kind == k) for k in KINDS), float(len(own)), float(len(digits)), float(len(groups)), float(max(groups)), float(min(groups)),
        float(groups[0]), float(groups[-1]), float(len(set(re.sub(r"[0-9]+", "", own)))), float("(" in own), float("[" in own), float("@" in own),
        float("/" in own), float(bool(re.search(r"(?i)[\[(] ?(at|dot) ?[\])]| dot ", own))), float(bool(digits) and passes_luhn(digits)),
        float(all(int(g) <= 255 for g in re.findall(r"[0-9]{1,9}", own))), float(bool(re.match(r"(19|20)[0-9]{2}\b", own) or re.search(r"\b(19|20)[0-9]{2}$", own))),
        float(bool(_NEAR_WORDS[kind].search(before) or _NEAR_WORDS[kind].search(after))), float(after[:1] in ("%", "$", "€", "°")),
    ]


class BoostedSpans:
    """Boosted trees as plain rules, with the score from which each kind counts."""

    def __init__(self, trees: list[tuple[float, list[tuple[tuple[Condition, ...], float]]]], thresholds: dict[str, float]):
        self.trees, self.thresholds = trees, thresholds

    def score(self, values: list[float]) -> float:
        margin = 0.0
        for weight, rules in self.trees:
            margin += weight * next(p for rule, p in rules if all((values[c.feature] <= c.bound) == c.low for c in rule))
        return 1 / (1 + math.exp(-2 * margin))

    def spans(self, text: str) -> list[Span]:
        """Strict spans, and the best of the other candidates that overlap nothing chosen before."""
        found = strict_spans(text)
        more = []
        for kind, pattern in _WIDE.items():
            for m in pattern.finditer(text):
                if not any(s.start < m.end() and m.start() < s.end for s in found):
                    score = self.score(features(kind, text, *m.span()))
                    if score >= self.thresholds[kind]:
                        more.append(Span(kind, *m.span(), score))
        added: list[Span] = []
        for span in sorted(more, key=lambda s: (-s.score, s.start, s.kind)):
            if not any(s.start < span.end and span.start < s.end for s in added):
                added.append(span)
        return sorted(found + added, key=lambda s: (KINDS.index(s.kind), s.start))


def other_forms(kind: str, text: str, pick: random.Random) -> tuple[str, str]:
    """A found address or number in another written form, and a lookalike that is none."""
    digits = _digits(text)
    if kind == "email":
        name, _, domain = text.partition("@")
        at, dot = pick.choice([(" (at) ", " (dot) "), (" [at] ", " [dot] "), ("(at)", "."), (" at ", " dot "), ("[at]", "[dot]")])
        return name + at + domain.replace(".", dot), f"{pick.choice(['look', 'was', 'ran'])} at {pick.choice(['noon.then', 'home.they', 'once.it'])}"
    if kind == "ip":
        dot = pick.choice(["[.]", "(.)", "[dot]"])
        return text.replace(".", dot), dot.join(str(pick.randint(256, 999)) for _ in range(4))
    if kind == "card":
        sign = pick.choice([".", "/", "_", "  "])
        cut = lambda d: sign.join(d[i:i + 4] for i in range(0, len(d), 4))
        return cut(digits), cut(digits[:-1] + str((int(digits[-1]) + pick.randint(1, 9)) % 10))
    a, b, c = digits[-10:-7], digits[-7:-4], digits[-4:]
    day, month, year = f"{pick.randint(1, 28):02}", f"{pick.randint(1, 12):02}", str(pick.randint(1950, 2035))
    return (pick.choice([f"({a}) {b}-{c}", f"{a}-{b}-{c}", f"{a}.{b}.{c}", f"00{digits[:-10] or 1} {a} {b} {c}"]),
            pick.choice([f"{year}-{month}-{day}", f"{day}.{month}.{year}", f"{day}/{month}/{year}", f"{pick.randint(10, 99)}-{pick.randint(10, 99)}",
                         f"{pick.randint(10, 999)} {pick.randint(100, 999)}", f"{year}-{int(year) + 1}", f"{pick.randint(10, 99)}.{pick.randint(10, 99)}"]))


def _examples_of(texts: DataFrame, id_col: str, text_col: str) -> list[str]:
    """Passages with digits or at signs from about ``FIT_TEXTS`` texts, as many for a rare kind as for a frequent one.

    The texts are picked by a hash where they are; only short passages travel, ``FIT_PASSAGES`` at most.
    """
    rows = texts.select(F.col(text_col).alias("text"), F.xxhash64(F.col(id_col), F.col(text_col)).alias("place"),
                        *[F.col(text_col).rlike(p).alias(kind) for kind, p in _HINTS.items()])
    counts = rows.agg(*[F.count_if(F.col(kind)).alias(kind) for kind in KINDS]).first()
    # The hash is spread evenly over 64 bits, so a bound on it picks a share of the texts.
    bound = lambda n: min(int(FIT_TEXTS / len(KINDS) / max(1, n) * 2 ** 64), 2 ** 64 - 1) - 2 ** 63
    picked = reduce(Column.__or__, [F.col(kind) & (F.col("place") <= F.lit(bound(counts[kind]))) for kind in KINDS])
    passages = rows.where(picked).select(F.explode(F.expr("regexp_extract_all(text, '(?s).{0,40}[0-9@][^\\\\n]{0,60}', 0)")).alias("passage"))
    return [r["passage"] for r in passages.orderBy(F.xxhash64("passage"), "passage").limit(FIT_PASSAGES).collect()]


def fit(spark: SparkSession, texts: DataFrame, text_col: str = "text", id_col: str = "doc_id") -> BoostedSpans:
    """Learn from strict finds of ``FIT_TEXTS`` texts, put into other written forms, and from lookalikes.

    A quarter of the examples calibrates the thresholds: below the lowest score down to which
    ``PRECISION`` of a kind's candidates are right, halfway to the next. A kind without examples adds nothing.
    """
    pick = random.Random(7)
    examples = []
    for part in _examples_of(texts, id_col, text_col):
        for kind, start, end, _ in strict_spans(part):
            for form, label in zip(other_forms(kind, part[start:end], pick), (1.0, 0.0)):
                changed = part[:start] + form + part[end:]
                stop = start + len(form)
                # What another kind's generator makes of this form is wrong, whatever the form is.
                examples += [(label * (k == kind and m.start() <= start and m.end() >= stop), k, features(k, changed, *m.span()))
                             for k, wide in _WIDE.items() for m in wide.finditer(changed) if m.start() < stop and m.end() > start]
    never = dict.fromkeys(KINDS, 2.0)
    pick.shuffle(examples)
    kept, held = examples[len(examples) // 4:], examples[:len(examples) // 4]
    if len({e[0] for e in kept}) < 2:
        return BoostedSpans([], never)
    data = spark.createDataFrame([(y, Vectors.dense(x)) for y, _, x in kept], ["label", "features"]).coalesce(1).cache()
    model = GBTClassifier(maxIter=15, maxDepth=4, stepSize=0.3, seed=7).fit(data)
    data.unpersist()
    found = BoostedSpans([(w, paths(t)) for w, t in zip(model.treeWeights, model.trees)], never)
    for kind in KINDS:
        scores = sorted(((found.score(x), y) for y, k, x in held if k == kind), reverse=True)
        right = 0.0
        for n, (score, label) in enumerate(scores, 1):
            right += label
            below = scores[n][0] if n < len(scores) else 0.0
            if below < score and right / n >= PRECISION and score >= 0.5:
                found.thresholds[kind] = max(0.5, (score + below) / 2)
    return found


def personal_spans(spark: SparkSession, text: Column, model: BoostedSpans) -> Column:
    """An array of (kind, start, end, score) for each whole text, by kind and start; empty for null.

    Positions count code points, the end is exclusive. A score of 1 marks a standard form.
    """
    ship_package(spark)
    shared = spark.sparkContext.broadcast(model)
    span = T.StructType([T.StructField("kind", T.StringType()), T.StructField("start", T.IntegerType()),
                         T.StructField("end", T.IntegerType()), T.StructField("score", T.DoubleType())])
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())]))

    @F.arrow_udf(T.ArrayType(span))
    def find(texts: pa.Array) -> pa.Array:
        look = pc.fill_null(pc.match_substring_regex(texts, _WORTH_A_LOOK), False).to_pylist()
        return pa.array([[s._asdict() for s in shared.value.spans(texts[i].as_py())] if yes else [] for i, yes in enumerate(look)], kind)

    return find(text)


def redacted(text: Column, spans: Column) -> Column:
    """``text`` with every span replaced by its kind in brackets; overlapping spans are merged."""
    by_place = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
    start = F.struct(F.lit("").alias("done"), F.lit(0).alias("at"))
    step = lambda acc, s: F.when(s["start"] >= acc["at"], F.struct(
        F.concat(acc["done"], F.substring(text, acc["at"] + 1, s["start"] - acc["at"]), F.lit("["), F.upper(s["kind"]), F.lit("]")).alias("done"),
        s["end"].alias("at"))).otherwise(F.struct(acc["done"].alias("done"), F.greatest(acc["at"], s["end"]).alias("at")))
    return F.when(F.size(spans) == 0, text).otherwise(F.aggregate(
        by_place, start, step, lambda acc: F.concat(acc["done"], F.substring(text, acc["at"] + 1, F.length(text)))))
