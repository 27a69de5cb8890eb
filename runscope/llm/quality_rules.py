"""A text quality classifier made of a few readable rules.

Shallow trees over text statistics propose conjunctive rules; a lasso logistic regression
keeps those that help and weighs them. The result is one Spark column expression, so all
documents are scored without leaving the JVM.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from runscope.llm.groups import sampled, stored
from runscope.llm.trees import Condition, paths

FIT_ROWS = 20_000


def statistics(text: Column) -> dict[str, Column]:
    """What the rules look at. Shares are of characters or words; an empty text has zeros."""
    text = F.coalesce(text, F.lit(""))
    words, lines = F.split(F.trim(text), r"\s+"), F.split(text, "\n")
    chars = F.greatest(F.length(text), F.lit(1))
    n_words = F.greatest(F.size(words), F.lit(1))
    without = lambda pattern: F.length(F.regexp_replace(text, pattern, ""))
    return {
        "words": F.log1p(F.size(words).cast("double")),
        "word_length": F.length(text) / n_words,
        "distinct_words": F.size(F.array_distinct(words)) / n_words,
        "distinct_lines": F.size(F.array_distinct(lines)) / F.size(lines),
        "words_per_line": F.log1p(n_words / F.size(lines)),
        "symbols": without(r"[\p{L}\p{N}\s]+") / chars,
        "capitals": 1 - without(r"\p{Lu}+") / chars,
        "stops": (F.length(text) - F.length(F.replace(text, F.lit("."), F.lit("")))) / n_words,
        "bars": (F.length(text) - F.length(F.replace(text, F.lit("|"), F.lit("")))) / n_words,
    }


@dataclass
class QualityRules:
    """Rules over named statistics: the log odds of good quality are a weighted sum."""

    names: list[str]
    intercept: float
    rules: list[tuple[tuple[Condition, ...], float]]

    def describe(self) -> list[str]:
        """The rules as text, strongest first."""
        return [f"{weight:+.3f} if " + " and ".join(f"{self.names[c.feature]} {'<=' if c.low else '>'} {c.bound:g}" for c in rule)
                for rule, weight in sorted(self.rules, key=lambda r: -abs(r[1]))]

    def score(self, stats: Column) -> Column:
        """Probability of good quality from a struct of statistics."""
        values = [stats[name] for name in self.names]
        odds = sum((F.when(holds(rule, values), F.lit(weight)).otherwise(F.lit(0.0)) for rule, weight in self.rules), F.lit(self.intercept))
        return 1 / (1 + F.exp(-odds))


def holds(rule: tuple[Condition, ...], values: list[Column]) -> Column:
    tests = [values[c.feature] <= c.bound if c.low else values[c.feature] > c.bound for c in rule]
    return reduce(lambda a, b: a & b, tests)


def fit(spark: SparkSession, labelled: DataFrame, text_col: str = "text", label_col: str = "quality",
        id_col: str = "doc_id", trees: int = 12, depth: int = 3, penalty: float = 0.002) -> QualityRules:
    """Learn rules from texts labelled 0 or 1; rows without a label are left out.

    At most about ``FIT_ROWS`` rows are used, picked by a hash of their id. With only one
    class, or no rows at all, the score is that class's share for every text (0.5 without rows).
    """
    rows = labelled.where(F.col(label_col).isNotNull())
    count = rows.count()
    rows = sampled(rows, count, FIT_ROWS, id_col)
    stats = statistics(F.col(text_col))
    names = list(stats)
    data = stored(spark, rows.select(F.col(label_col).cast("double").alias("label"), F.struct(
        *[c.cast("double").alias(n) for n, c in stats.items()]).alias("stats")), "quality-fit").coalesce(4)
    classes = {r["label"]: r["count"] for r in data.groupBy("label").count().collect()}
    if count and not classes:
        raise ValueError(f"none of {count} labelled rows was drawn to learn from: is {id_col} the same in all?")
    if len(classes) < 2:
        return QualityRules(names, {1.0: 30.0, 0.0: -30.0}.get(next(iter(classes), None), 0.0), [])

    values = [F.col("stats")[n] for n in names]
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=7, subsamplingRate=0.7, featureSubsetStrategy="onethird").fit(
        data.select("label", array_to_vector(F.array(*values)).alias("features")))
    # Every node's path is a rule, not only a leaf's.
    rules = sorted({path[:k] for tree in forest.trees for path, _ in paths(tree) for k in range(1, len(path) + 1)})
    marks = data.select("label", array_to_vector(F.array(*[holds(r, values).cast("double") for r in rules])).alias("features"))
    lasso = LogisticRegression(elasticNetParam=1.0, regParam=penalty, standardization=False, maxIter=60).fit(stored_vectors(spark, marks))
    weights = [float(w) for w in lasso.coefficients.toArray()]
    return QualityRules(names, float(lasso.intercept), [(r, w) for r, w in zip(rules, weights) if w])


def stored_vectors(spark: SparkSession, rows: DataFrame) -> DataFrame:
    return stored(spark, rows, "quality-rules").coalesce(4)


def with_score(docs: DataFrame, rules: QualityRules, text_col: str = "text", name: str = "score") -> DataFrame:
    """``docs`` with the probability of good quality of each whole text; null counts as empty.

    Spark repeats the work on a text for every use of the score, a filter included, so store it first.
    """
    stats = F.struct(*[c.cast("double").alias(n) for n, c in statistics(F.col(text_col)).items()])
    unused = "stats" + "_" * max(map(len, docs.columns))
    return docs.withColumn(unused, stats).withColumn(name, rules.score(F.col(unused))).drop(unused)
