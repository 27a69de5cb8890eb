"""Exact deduplication against a persistent index of text digests.

The index is a table bucketed and sorted by digest. A new batch is reduced to one
row for each digest, anti-joined with the index bucket by bucket, and what is new
is appended, so no batch compares more than digests with earlier ones.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from runscope.llm.groups import join_group, stored
from runscope.session import fresh_output_dir


def text_digest(text: Column) -> Column:
    """SHA-256 of the unchanged text in UTF-8; null counts as the empty text."""
    return F.unhex(F.sha2(F.coalesce(text, F.lit("")).cast("binary"), 256))


class DigestIndex:
    """Digests seen so far, stored as Parquet files in ``path`` on a shared file system.

    ``buckets`` is fixed when the folder is first used; take about one for each
    10 million distinct texts expected. Opening the same folder later, also from
    another session, continues the index. One writer at a time.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int = 64, id_type: str = "bigint"):
        self.spark, self.buckets = spark, buckets
        self.table = f"digest_index_{uuid.uuid4().hex[:12]}"
        spark.sql(f"CREATE TABLE {self.table} (digest BINARY, keep_id {id_type}) USING parquet "
                  f"CLUSTERED BY (digest) SORTED BY (digest) INTO {int(buckets)} BUCKETS LOCATION '{path}'")

    def read(self) -> DataFrame:
        return self.spark.table(self.table)

    def add(self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
        """Append the texts that are new, and say for every row whether it stays.

        Returns ``id_col``, ``digest`` (SHA-256 of the unchanged text in UTF-8), ``row`` (a number
        unique to each input row), ``keep_id``, ``group_size`` (rows of this batch with that text)
        and ``kept``. Of equal texts the row with the largest id stays, or the one that the index
        already names. Null counts as the empty text; of repeated rows one stays; a null id stays
        only where no other row has the text. An empty table gives no rows and leaves the index.
        """
        out = fresh_output_dir(self.spark, "digests")
        docs.select(
            F.col(id_col).alias("id"), F.monotonically_increasing_id().alias("row"),
            text_digest(F.col(text_col)).alias("digest"),
        ).write.parquet(f"{out}/rows")
        rows = self.spark.read.parquet(f"{out}/rows")
        last = F.max(F.struct("id", "row"))
        (rows.groupBy("digest").agg(last.alias("last"), F.count("*").alias("group_size"))
         .select("digest", "last", "group_size").write.parquet(f"{out}/texts"))
        texts = self.spark.read.parquet(f"{out}/texts")

        known = self.read().withColumnRenamed("keep_id", "known_id")
        states = texts.join(known.hint("merge"), "digest", "left").select(
            "digest", "group_size", F.col("last.row").alias("last_row"),
            F.coalesce("known_id", "last.id").alias("keep_id"),
            (F.col("known_id").isNull() | (F.col("known_id") == F.col("last.id"))).alias("names_last"))
        states.write.parquet(f"{out}/states")

        new = texts.join(self.read().hint("merge"), "digest", "left_anti")
        (new.select("digest", F.col("last.id").alias("keep_id"))
         .repartition(self.buckets, "digest").write.insertInto(self.table))

        decided = join_group(rows, self.spark.read.parquet(f"{out}/states"), "digest", "group_size")
        return decided.select(
            F.col("id").alias(id_col), "row", "digest", "keep_id", "group_size",
            (F.col("names_last") & (F.col("row") == F.col("last_row"))).alias("kept"))


def deduplicated(spark: SparkSession, docs: DataFrame, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that stay within one batch, with all their columns.

    One row stays for each text, also where a whole row is repeated. ``docs`` must be a
    stored table: it is read again to fetch the rows that stay.
    """
    index = DigestIndex(spark, fresh_output_dir(spark, "digest-index"), id_type=dict(docs.dtypes)[id_col])
    kept = stored(spark, index.add(docs, id_col, text_col).where(F.col(id_col).eqNullSafe(F.col("keep_id")))
                  .groupBy("digest").agg(F.first("keep_id").alias("_kept_id"), F.count("*").alias("_rows"))
                  .withColumnRenamed("digest", "_kept_digest"), "kept-texts")
    marked = docs.withColumn("_digest", text_digest(F.col(text_col)))
    same = marked[id_col].eqNullSafe(F.col("_kept_id")) & (F.col("_digest") == F.col("_kept_digest"))
    single = marked.join(kept.where("_rows = 1"), same, "left_semi")
    repeated = marked.join(kept.where("_rows > 1"), same, "left_semi").dropDuplicates(["_digest"])
    return single.unionByName(repeated).drop("_digest")
