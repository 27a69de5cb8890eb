"""What each of several filters removes from a corpus, alone, in every order, and as a fair share.

How filters overlap is known once it is counted how many documents each combination of
them fails. That count has two to the number of filters rows for each part of the
corpus, whatever its size, and everything else follows from it:

- the removals of a *coalition*, the documents that at least one of its filters fails;
- the removals of a step of any order, the difference between two coalitions;
- each filter's Shapley value, its removals averaged over all orders. It is the solution
  of a weighted least squares problem with one constraint, solved here in fractions.
"""

from __future__ import annotations

from fractions import Fraction
from itertools import permutations
from math import comb, factorial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from runscope.llm.chunks import slices, string_bytes
from runscope.llm.digest_index import text_digest
from runscope.llm.groups import stored
from runscope.session import ship_package

MARKS = "[#$%&*|]"
SLICE_BYTES = 256 << 10


def _solved(rows: list[list[Fraction]]) -> list[list[Fraction]]:
    """The right-hand sides of a square system of equations after Gauss-Jordan elimination."""
    n = len(rows)
    for i in range(n):
        pivot = next(r for r in range(i, n) if rows[r][i])
        rows[i], rows[pivot] = rows[pivot], rows[i]
        rows[i] = [x / rows[i][i] for x in rows[i]]
        for r in range(n):
            if r != i and rows[r][i]:
                rows[r] = [a - rows[r][i] * b for a, b in zip(rows[r], rows[i])]
    return [row[n:] for row in rows]


def shapley_coefficients(n: int) -> list[list[int]]:
    """For each of ``n`` filters, the factor of every coalition's removals in its Shapley value times ``n!``.

    The values x minimise the sum over coalitions S of weight(S) * (removals(S) - sum of x in S)^2,
    where all x must add up to the removals of all filters. The equations depend on ``n`` alone and
    are linear in the removals, so they are solved once, with a unit vector for each coalition, and
    the solution then holds for every part of the corpus. Coalitions are numbered by their bits.
    """
    if n == 1:
        return [[0, 1]]
    everyone = 2 ** n - 1
    weight = {s: Fraction(n - 1, comb(n, s.bit_count()) * s.bit_count() * (n - s.bit_count())) for s in range(1, everyone)}
    within = lambda s, i: s >> i & 1
    rows = []
    for i in range(n):
        left = [sum((w for s, w in weight.items() if within(s, i) and within(s, j)), Fraction(0)) for j in range(n)]
        right = [weight[s] if s in weight and within(s, i) else Fraction(0) for s in range(everyone + 1)]
        rows.append([*left, Fraction(1), *right])
    rows.append([Fraction(1)] * n + [Fraction(0)] * (everyone + 1) + [Fraction(1)])
    factors = [[x * factorial(n) for x in row] for row in _solved(rows)[:n]]
    assert all(x.denominator == 1 for row in factors for x in row)
    return [[int(x) for x in row] for row in factors]


def coalition_removals(combinations: DataFrame, n: int, part: str, counts: list[str]) -> DataFrame:
    """For every part and coalition of ``n`` filters, the sums of ``counts`` over what the coalition removes.

    ``combinations`` has the filters that a group of documents fails as the bits of ``failed``.
    """
    removed = lambda c: F.sum(F.when(F.col("failed").bitwiseAND(F.col("coalition")) != 0, F.col(c)).otherwise(0)).alias(c)
    every = F.explode(F.sequence(F.lit(0), F.lit(2 ** n - 1))).alias("coalition")
    return combinations.select("*", every).groupBy(part, "coalition").agg(*map(removed, counts))


def step_report(spark: SparkSession, combinations: DataFrame, names: str, part: str = "part") -> DataFrame:
    """What every step of every order of the filters ``names`` (a letter each) removes.

    ``combinations`` has one or more rows for each ``part`` and set of failed filters (the bits of
    ``failed``, the first letter lowest), with the long counts ``documents``, ``good`` and ``toxic``.
    Returns one row for each part, order and step, see ``filter_interactions``.
    """
    n, everyone = len(names), 2 ** len(names) - 1
    steps, shares = [], []
    for order in permutations(range(n)):
        before = 0
        for k, i in enumerate(order):
            steps.append(("".join(names[j] for j in order), k + 1, i, before, before | 1 << i))
            before |= 1 << i
    for i, factors in enumerate(shapley_coefficients(n)):
        shares += [(i, s, x) for s, x in enumerate(factors)]
    # Both tables depend on the number of filters alone.
    steps = F.broadcast(spark.createDataFrame(steps, "filter_order string, step int, filter int, before int, after int"))
    shares = F.broadcast(spark.createDataFrame(shares, "filter int, coalition int, factor long"))

    combinations = combinations.groupBy(part, "failed").agg(*[F.sum(c).alias(c) for c in ("documents", "good", "toxic")])
    removals = coalition_removals(combinations, n, part, ["documents", "good", "toxic"])
    sizes = combinations.groupBy(part).agg(F.sum("documents").alias("size"))
    fair = removals.join(shares, "coalition").groupBy(part, "filter").agg(F.sum(F.col("factor") * F.col("documents")).alias("shapley"))
    alone = lambda s: F.max(F.when(F.col("coalition") == s, F.col("documents")))
    bits = [1 << i for i in range(n)]
    singles = removals.groupBy(part).agg(
        F.array(*map(alone, bits)).alias("fails"),
        F.array(*[alone(everyone) - alone(everyone - b) for b in bits]).alias("unique"))

    done = removals.select(part, F.col("coalition").alias("before"), F.struct("documents", "good", "toxic").alias("earlier"))
    then = removals.select(part, F.col("coalition").alias("after"), F.struct("documents", "good", "toxic").alias("until"))
    rows = (done.join(steps, "before").join(then, [part, "after"]).join(sizes, part).join(singles, part)
            .join(fair, [part, "filter"]))
    removed = F.col("until.documents") - F.col("earlier.documents")
    return rows.select(
        part, "filter_order", "step", (F.col("size") - F.col("until.documents")).alias("kept"), removed.alias("removed"),
        (F.get("fails", F.col("filter")) - removed).alias("redundant"), F.get("unique", F.col("filter")).alias("unique_fails"),
        (F.col("until.good") - F.col("earlier.good")).alias("good_lost"),
        (F.col("until.toxic") - F.col("earlier.toxic")).alias("toxic_lost"), "shapley")


def _failed_bits(texts: pa.Array) -> np.ndarray:
    """The text filters that each text fails: 1 short, 2 repetitive, 4 shouting, 8 marks."""
    words = pc.ascii_split_whitespace(texts)
    flat, of_text = words.flatten(), pc.list_parent_indices(words)
    real = pc.not_equal(flat, "")
    numbers = flat.filter(real).dictionary_encode().indices.cast(pa.int64()).to_numpy()
    of_text = of_text.filter(real).to_numpy().astype(np.int64)
    different = pc.unique(pa.array(of_text << 32 | numbers)).to_numpy() >> 32
    n_words, n_different = (np.bincount(x, minlength=len(texts)) for x in (of_text, different))

    ends, raw = string_bytes(texts)
    capitals = np.searchsorted(np.flatnonzero(raw - np.uint8(ord("A")) < 26), ends)
    length = pc.utf8_length(texts).to_numpy().astype(np.int64)
    marked = pc.match_substring_regex(texts, MARKS).to_numpy(zero_copy_only=False)
    rules = [n_words < 100, 100 * n_different < 80 * n_words, 100 * np.diff(capitals) > 10 * length, marked]
    return sum(rule.astype(np.int32) << i for i, rule in enumerate(rules))


@F.arrow_udf(T.IntegerType())
def text_failures(texts: pa.Array) -> pa.Array:
    """The text filters that a text fails, as bits; null counts as empty."""
    return pa.array(np.concatenate([np.zeros(0, np.int32), *map(_failed_bits, slices(texts, SLICE_BYTES))]))


def failed_combinations(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                        part_col: str = "lang") -> DataFrame:
    """Documents counted by part and by the set of filters that they fail, ready for ``step_report``.

    The fifth filter fails a text that a smaller id has too, wherever in the table. Equal texts fail
    the same text filters, so they are first counted together: only one row for each text, part and
    label is compared with the smallest id of its text, however often the text occurs.
    """
    ship_package(docs.sparkSession)
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(part_col).cast("string"), F.lit("")).alias("part"),
                       text_failures(text_col).alias("failed"), text_digest(F.col(text_col)).alias("digest"))
    marked = lambda c: F.coalesce(F.max(F.col(c) == 1), F.lit(False)).alias(c)
    known = labels.select(F.col(id_col).alias("id"), "quality", "toxic").groupBy("id").agg(marked("quality"), marked("toxic"))
    kinds = ["digest", "part", "failed", "quality", "toxic"]
    single = (rows.join(known, "id", "left").fillna(False, ["quality", "toxic"])
              .groupBy("id", *kinds).agg(F.count("*").alias("n")))
    # A null id isn't smaller than any other and has none smaller.
    alike = single.groupBy(*kinds).agg(
        F.sum("n").alias("n"), F.min(F.when(F.col("id").isNotNull(), F.struct("id", "n"))).alias("first"),
        F.coalesce(F.sum(F.when(F.col("id").isNull(), F.col("n"))), F.lit(0)).alias("no_id"))
    texts = alike.groupBy("digest").agg(F.min("first.id").alias("smallest"),
                                        F.collect_list(F.struct(*kinds[1:], "n", "first", "no_id")).alias("alike"))
    each = texts.select("smallest", F.inline("alike"))
    original = F.col("no_id") + F.when(F.col("first.id") == F.col("smallest"), F.col("first.n")).otherwise(0)
    split = F.inline(F.array(F.struct(F.col("failed").alias("failed"), original.alias("documents")),
                             F.struct(F.col("failed").bitwiseOR(16).alias("failed"), (F.col("n") - original).alias("documents"))))
    counted = each.select("part", "quality", "toxic", split).where("documents > 0")
    of = lambda c: F.when(F.col(c), F.col("documents")).otherwise(0)
    return (counted.select("part", "failed", "documents", of("quality").alias("good"), of("toxic").alias("toxic"))
            .groupBy("part", "failed").agg(*[F.sum(c).alias(c) for c in ("documents", "good", "toxic")]))


def filter_interactions(spark: SparkSession, docs: DataFrame, labels: DataFrame, id_col: str = "doc_id",
                        text_col: str = "text", part_col: str = "lang") -> DataFrame:
    """How five filters act on each part of a corpus in each of their 120 orders.

    The filters remove a text that has under 100 words (A), under 80 % distinct words (B), over 10 %
    capital letters A-Z (C), one of ``#$%&*|`` (D), or that a smaller id has too (E).

    Returns for each ``part`` (value of ``part_col``), ``filter_order`` and ``step``: documents
    ``kept`` after it and ``removed`` by it, ``redundant`` (fail its filter, but were removed
    earlier), ``unique_fails`` (fail no other filter), ``good_lost`` and ``toxic_lost`` (removed here
    and labelled so), and ``shapley`` (removed by its filter, summed over all orders).

    A null text counts as empty and a null part as the empty string. Repeated rows count each; rows
    that repeat the smallest id of a text aren't copies of it. A row without an id is no copy and
    has no copies. A document is good or toxic if any of its labels says so. An empty table gives
    no rows. Other columns are ignored.
    """
    counted = stored(spark, failed_combinations(docs, labels, id_col, text_col, part_col), "failed-combinations")
    return step_report(spark, counted, "ABCDE")
