"""The operators applied to the corpus tables of a folder, one function for each result."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from runscope.llm import (backoff_model, byte_bpe, digest_index, filter_audit, fingerprints, middle_filling, ngram_join, packing, personal_data, quality_rules,
                          secret_findings, token_counts, vector_join)
from runscope.session import fresh_output_dir


def vocabulary(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/documents.parquet")


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 1,024 tokens."""
    text = F.coalesce("text", F.lit(""))
    counted = documents(spark, tables_dir).select(
        "doc_id", F.octet_length(text).cast("long").alias("n_bytes"),
        token_counts.token_count(spark, text, vocabulary("byte_bpe_50k.json")).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > 1024)


def document_encodings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the bytes they decode to."""
    coded = documents(spark, tables_dir).select(
        "doc_id", byte_bpe.encoded(spark, F.col("text"), vocabulary("byte_bpe_50k.tiktoken")).alias("coded"))
    return coded.select(
        "doc_id", F.size("coded.ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("coded.ids").cast("array<string>"), " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("coded.decoded", 256).alias("decoded_sha256"))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every piece of every document in sequences of 4,096 tokens, with a checksum of its ids."""
    pieces = packing.packed(spark, documents(spark, tables_dir), vocabulary("word_bpe_49k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset", "source")


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, which one of the documents with the same text stays."""
    index = digest_index.DigestIndex(spark, fresh_output_dir(spark, "digest-index"))
    return index.add(documents(spark, tables_dir)).select(
        "doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document: its group of near copies, its number of links and whether it stays."""
    return ngram_join.near_duplicates(spark, documents(spark, tables_dir))


def near_duplicate_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every embedding: its links to others of its label, its group and whether it stays."""
    return vector_join.near_vectors(spark, spark.read.parquet(f"{tables_dir}/embeddings.parquet"))


def _held_out(folds: int, fold: int) -> Column:
    """Rows kept from training: a stable share of all ids."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == fold


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log probability of every document under a word model that has not seen a seventh of them."""
    return backoff_model.scored(spark, documents(spark, tables_dir), _held_out(7, 2))


GOOD_QUALITY = 0.3


def fitted_quality_rules(spark: SparkSession, tables_dir: str) -> quality_rules.QualityRules:
    """Rules learned from the labelled documents, a fifth of all ids held out."""
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").select("doc_id", "quality")
    return quality_rules.fit(spark, documents(spark, tables_dir).select("doc_id", "text").where(~_held_out(5, 0)).join(labels, "doc_id"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, and whether it is good enough to keep."""
    scored = quality_rules.with_score(documents(spark, tables_dir).select("doc_id", "text"), fitted_quality_rules(spark, tables_dir))
    return scored.select("doc_id", _held_out(5, 0).alias("held_out"), "score",
                         (F.col("score") >= GOOD_QUALITY).cast("int").alias("predicted"))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every secret found in the documents, by document and place, as a digest and its length."""
    found = secret_findings.secrets(spark, documents(spark, tables_dir))
    return found.select("doc_id", "word", "run", F.length("value").alias("length"), F.sha2("value", 256).alias("value_sha256"), "score")


def _joined(spans: Column) -> Column:
    """Spans as kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document: counts and places of standard forms, and all spans."""
    docs = documents(spark, tables_dir).select("doc_id", "text")
    model = personal_data.fit(spark, docs)
    found = docs.select("doc_id", personal_data.personal_spans(spark, F.col("text"), model).alias("found"))
    standard = F.filter("found", lambda s: s["score"] == 1.0)
    count = lambda kind: F.size(F.filter(standard, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, personal_data.KINDS),
                        F.sha2(_joined(standard).cast("binary"), 256).alias("base_sha256"), _joined(F.col("found")).alias("spans"))


def document_filter_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What five filters remove from the documents of each language, step by step in every order."""
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    return filter_audit.filter_interactions(spark, documents(spark, tables_dir), labels)


def document_middles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How every document is cut for filling in its middle, with digests of the result and of the text rebuilt from it."""
    moved = documents(spark, tables_dir).select("doc_id", middle_filling.middle_last(F.col("text"), F.col("doc_id")).alias("moved"))
    digest = lambda text: F.sha2(text.cast("binary"), 256)
    return moved.select("doc_id", "moved.n", "moved.form", "moved.prefix_chars", "moved.middle_chars",
                        digest(F.col("moved.output")).alias("output_sha256"),
                        digest(middle_filling.original(F.col("moved.output"), F.col("moved.form"))).alias("restored_sha256"))


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's similarity digest, beside that of the text with half of it replaced."""
    known = fingerprints.edit_resistance(spark, documents(spark, tables_dir))
    return known.select("doc_id", F.length("text").cast("long").alias("n_chars"), F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
                        F.base64("digest").alias("fingerprint"), F.base64("edited_digest").alias("edited_fingerprint"),
                        "near_edited", "near_next")
