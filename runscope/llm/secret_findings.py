"""Secrets in texts: wide candidate search, then a random forest that drops false positives.

Everything runs as column expressions. A candidate is a long run of letters, digits and
base-64 signs with at least one digit in it, anywhere in a word. The forest looks at its
length, how often its characters change kind, how much of it dictionary words cover, the
path it was found under and the words beside it.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from runscope.llm.groups import sampled, stored

SHORTEST = 12
# Characters on each side of a candidate in which words about it count.
BESIDE = 100
# Words that announce a credential, and words that announce a stand-in for one.
CREDENTIAL_WORDS = r"(?i)(pass|pwd|secret|token|key|auth|credential|bearer)"
PLACEHOLDER_WORDS = r"(?i)(example|sample|dummy|placeholder|test|fixture|mock|changeme)"
# Published shapes of access keys: cloud key ids, forge tokens, chat tokens, payment keys.
KNOWN_FORMATS = r"^((AKIA|ASIA)[A-Z0-9]{16}|gh[pousr]_[A-Za-z0-9]{36}|xox[abprs]-[A-Za-z0-9-]{10,}|[sr]k_live_[A-Za-z0-9]{16,})$"
FIT_FINDINGS = 20_000
DICTIONARY_WORDS = 5_000
FEATURES = ["length", "changes", "digits", "capitals", "hexadecimal", "covered", "announced", "placeholder", "path"]


def candidates(texts: DataFrame, id_col: str, text_col: str, path_col: str) -> DataFrame:
    """One row for each suspicious run of characters: id, place, value and the text beside it.

    ``word`` is the place of its word in the text, ``run`` its place among the long runs of that word.
    """
    words = F.split(F.coalesce(F.col(text_col), F.lit("")), r"\s+")
    at = F.filter(F.transform("words", lambda w, i: F.when((F.length(w) >= SHORTEST) & w.rlike(r"\d"), i)), lambda i: i.isNotNull())
    near = lambda i: F.coalesce(F.get("words", i), F.lit(""))
    place = lambda i: F.struct(i.alias("word"), near(i).alias("whole"), F.right(F.concat_ws(" ", near(i - 2), near(i - 1)), F.lit(BESIDE)).alias("before"),
                               F.left(near(i + 1), F.lit(BESIDE)).alias("after"))
    # Only so much text beside a run is kept that a long word with many runs doesn't grow with their square.
    run, beside = r"[A-Za-z0-9+/_\-]{%d,}" % SHORTEST, r"(?s)(?=(.{0,%d}))" % BESIDE
    every = lambda text, pattern: F.regexp_extract_all(text, F.lit(pattern), F.lit(1))
    # Text before a run is what follows it when the word is read backwards.
    ahead = F.reverse(F.transform(every(F.reverse("whole"), run + beside), F.reverse))
    runs = F.arrays_zip(every(F.col("whole"), f"({run}=*)").alias("value"), ahead.alias("ahead"), every(F.col("whole"), f"{run}=*{beside}").alias("behind"))
    return (texts.select(F.col(id_col).alias("id"), F.coalesce(F.col(path_col).cast("string"), F.lit("")).alias("path"), words.alias("words"))
            .withColumn("at", at).where(F.size("at") > 0)
            .select("id", "path", F.inline(F.transform("at", place)))
            .select("id", "path", "word", "before", "after", F.posexplode(runs).alias("run", "found"))
            .select("id", "path", "word", "run", "found.value", F.concat_ws(" ", "before", "found.ahead").alias("before"),
                    F.concat_ws(" ", "found.behind", "after").alias("after"))
            .where(F.col("value").rlike(r"\d")))


def dictionary(texts: DataFrame, text_col: str) -> DataFrame:
    """The ``DICTIONARY_WORDS`` most frequent plain words of all texts.

    Letters next to digits are no word, so that pieces of keys don't count as known. Words are first
    tallied by the size of their count (a few hundred sizes), so that only words which can be among the
    most frequent are sorted, however many partitions there are.
    """
    counts = (texts.select(F.explode(F.split(F.lower(text_col), r"[^\p{L}\d]+")).alias("piece")).where(F.col("piece").rlike(r"^\p{L}{3,}$"))
              .groupBy("piece").count().withColumn("size", F.floor(8 * F.log2("count"))))
    larger = F.sum("words").over(Window.orderBy(F.desc("size"))) - F.col("words")
    sizes = counts.groupBy("size").agg(F.count("*").alias("words")).withColumn("larger", larger).where(F.col("larger") < DICTIONARY_WORDS)
    return (counts.join(F.broadcast(sizes.select("size")), "size").orderBy(F.desc("count"), "piece").limit(DICTIONARY_WORDS).select("piece"))


def with_features(found: DataFrame, words: DataFrame) -> DataFrame:
    """Add the forest's inputs to candidates. ``words`` has at most ``DICTIONARY_WORDS`` rows."""
    value = F.col("value")
    share = lambda pattern: 1 - F.length(F.regexp_replace(value, pattern, "")) / F.length(value)
    kinds = F.regexp_replace(F.regexp_replace(F.regexp_replace(value, "[a-z]+", "á"), "[A-Z]+", "Á"), "[0-9]+", "9")
    pieces = (found.select("value").distinct().select("value", F.explode(F.split(F.lower("value"), "[^a-z]+")).alias("piece"))
              .join(F.broadcast(words), "piece").groupBy("value").agg(F.sum(F.length("piece")).alias("known")))
    beside = F.concat_ws(" ", "before", "after")
    return found.join(pieces, "value", "left").select(
        "*", F.length(value).cast("double").alias("length"), (F.length(kinds) / F.length(value)).alias("changes"),
        share("[0-9]+").alias("digits"), share("[A-Z]+").alias("capitals"), share("[0-9a-f]+|[0-9A-F]+").alias("hexadecimal"),
        (F.coalesce("known", F.lit(0)) / F.length(value)).alias("covered"),
        beside.rlike(CREDENTIAL_WORDS).cast("double").alias("announced"), beside.rlike(PLACEHOLDER_WORDS).cast("double").alias("placeholder"),
        F.col("path").rlike(PLACEHOLDER_WORDS).cast("double").alias("in_test_path")).withColumnRenamed("path", "found_in").withColumnRenamed("in_test_path", "path")


def labelled_by_format() -> Column:
    """1 for a sure secret, 0 for a sure false positive, null for the others.

    Sure secrets are published key formats and announced hexadecimal strings. Stand-ins, words, dates and
    numbers are none, nor are hexadecimal ids that nothing announces. Other random strings can be either.
    """
    mixed = r"(?=[A-Za-z]*[0-9])(?=[0-9]*[A-Za-z])[A-Za-z0-9]{%d}" % SHORTEST
    random = F.col("value").rlike(mixed) & (F.col("covered") < 0.5)
    open_case = random & ((F.col("announced") == 1) | ~F.col("value").rlike("^[0-9A-Fa-f-]+$"))
    sure = F.col("value").rlike(KNOWN_FORMATS) | ((F.col("announced") == 1) & (F.col("hexadecimal") == 1) & (F.col("digits") < 1))
    return F.when(F.col("placeholder") == 1, 0.0).when(sure, 1.0).when(~open_case, 0.0)


def with_other_forms(labelled: DataFrame, words: DataFrame) -> DataFrame:
    """Add made-up keys in upper and lower case where a credential is announced, as sure secrets.

    Published formats and hexadecimal strings alone would teach the forest that keys have no other form.
    """
    chance = F.xxhash64("value", "id", "word", "run")
    key = F.left(F.base64(F.unhex(F.sha2(chance.cast("string").cast("binary"), 256))), (F.pmod(chance, F.lit(25)) + 20).cast("int"))
    made = labelled.where("announced = 1 AND placeholder = 0").select(
        "id", F.col("found_in").alias("path"), "word", "run", F.when(chance % 2 == 0, key).otherwise(F.lower(key)).alias("value"), "before", "after")
    return labelled.unionByName(with_features(made, words).withColumn("label", F.lit(1.0)))


def fit(spark: SparkSession, findings: DataFrame) -> RandomForestClassificationModel | None:
    """Train on findings with features and a ``label`` (1 secret, 0 false positive), about ``FIT_FINDINGS`` at most.

    Findings without a label are left out. Returns None when there are none to learn from.
    """
    findings = findings.where(F.col("label").isNotNull())
    count = findings.count()
    if not count:
        return None
    part = sampled(findings, count, FIT_FINDINGS, "id", "word", "run", "value")
    data = stored(spark, part.select("label", array_to_vector(F.array(*FEATURES)).alias("features")), "findings").coalesce(4)
    if not data.head(1):
        raise ValueError(f"none of {count} labelled findings was drawn to learn from")
    return RandomForestClassifier(numTrees=40, maxDepth=6, seed=7).fit(data)


def secrets(spark: SparkSession, texts: DataFrame, id_col: str = "doc_id", text_col: str = "text", path_col: str = "source",
            label: Column | None = None, threshold: float = 0.5) -> DataFrame:
    """Find secrets in whole texts.

    Returns one row for each finding: ``id_col``, ``word`` (its place among the white-space separated
    words, from 0), ``run`` (its place among the long runs of that word), ``value``, ``found_in`` (the path) and ``score``. ``label`` marks reviewed findings from
    the candidates' columns, null where open; by default sure cases teach the forest. Null and empty texts have no findings, repeated
    rows each have theirs, and without candidates the result is empty.
    """
    words = stored(spark, dictionary(texts, text_col), "dictionary")
    found = stored(spark, candidates(texts, id_col, text_col, path_col), "candidates")
    seen = stored(spark, with_features(found, words), "candidate-features")
    labelled = seen.withColumn("label", labelled_by_format() if label is None else label)
    model = fit(spark, with_other_forms(labelled, words) if label is None else labelled)
    if model is None:
        scored = seen.withColumn("score", F.lit(0.0))
    elif model.numClasses < 2:
        scored = seen.withColumn("score", F.lit(0.0))
    else:
        scored = model.transform(seen.withColumn("features", array_to_vector(F.array(*FEATURES)))).withColumn(
            "score", F.get(vector_to_array("probability"), F.lit(1)))
    return scored.where(F.col("score") >= threshold).select(F.col("id").alias(id_col), "word", "run", "value", "found_in", "score")
