"""Turning the landed documents into packed training sequences, stage by stage.

Each stage gets what the one before kept, as a stored table, and all but the last return
the columns of ``documents``. Run it with ``spark-submit corpus_pipeline.py TABLES OUTPUT``.
"""

from __future__ import annotations

import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runscope.llm import digest_index, jobs, ngram_join, packing, personal_data, quality_rules
from runscope.llm.groups import stored


def good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality rules don't reject; the rules are learned from the labelled ones."""
    rules = jobs.fitted_quality_rules(spark, tables_dir)
    # Stored with the score, so that the filter doesn't compute it again.
    rows = docs.select(F.struct("*").alias("doc"), F.col("text"))
    scored = stored(spark, quality_rules.with_score(rows, rules).drop("text"), "scored")
    return scored.where(F.col("score") >= jobs.GOOD_QUALITY).select("doc.*")


def distinct_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document for each text: the one with the largest id."""
    return digest_index.deduplicated(spark, docs)


def distinct_contents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near copies: the one with the smallest id."""
    # Versions of a text can share an id, so a row is known by its id and its text.
    keyed = docs.select(F.struct("*").alias("doc"), "text", F.struct("doc_id", digest_index.text_digest(F.col("text")).alias("digest")).alias("row"))
    kept = ngram_join.near_duplicates(spark, keyed, "row").where("kept").select(F.col("row").alias("kept"))
    same = keyed["row.doc_id"].eqNullSafe(F.col("kept.doc_id")) & keyed["row.digest"].eqNullSafe(F.col("kept.digest"))
    return keyed.join(kept, same, "left_semi").select("doc.*")


def without_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with personal data replaced by its kind in brackets."""
    model = personal_data.fit(spark, docs)
    found = docs.select(F.struct("*").alias("doc"), personal_data.personal_spans(spark, F.col("text"), model).alias("spans"))
    clean = found.select("doc.*", personal_data.redacted(F.col("doc.text"), F.col("spans")).alias("clean_text"))
    return clean.select(*[{"text": F.col("clean_text").alias("text"), "n_chars": F.length("clean_text").cast("long").alias("n_chars")}.get(c, F.col(f"`{c}`"))
                          for c in docs.columns])


def sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pieces of documents in sequences of 4,096 tokens, with their token ids."""
    return packing.packed(spark, docs, jobs.vocabulary("word_bpe_49k.json"))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality", good_quality),
    ("exact copies", distinct_texts),
    ("near copies", distinct_contents),
    ("personal data", without_personal_data),
    ("packing", sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; each result is stored before the next reads it."""
    docs = jobs.documents(spark, tables_dir)
    for name, stage in STAGES:
        docs = stored(spark, stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs


if __name__ == "__main__":
    run(SparkSession.builder.appName("corpus-pipeline").getOrCreate(), sys.argv[1]).write.parquet(sys.argv[2])
