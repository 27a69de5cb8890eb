"""Packing documents into fixed token windows at target proportions of their sources.

Deficit round-robin over one queue for each source, in closed form. A source that is
owed a share ``p`` of the tokens sends its next ``quantum`` of them whenever the whole
stream has moved on by ``quantum / p``. So a quantum's place in its own queue, divided
by the source's share, is the moment at which the round-robin would send it. Ordering
by that moment carries every deficit across windows and partitions without a loop
over them, and a running sum of lengths gives each quantum its window.
"""

from __future__ import annotations

import os
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from runscope.llm.chunks import slices, string_bytes
from runscope.session import fresh_output_dir, ship_package

ROWS_PER_BUCKET = 50_000
TOKENS_PER_BIN = 1 << 24
CACHED_WORDS = 600_000
SLICE_BYTES = 4 << 20
# Letters, then ASCII punctuation without the apostrophe, which can open a part such as 's.
# The one letter that isn't a letter alone in lower case is left out.
STEM_AND_TAIL = r"^(?P<stem>[^\P{L}\x{130}]+)(?P<tail>[!-&(-/:-@\[-`{-~]*)$"


class WordIds:
    """Token ids by a ``tokenizers`` vocabulary that drops white space.

    Such a vocabulary never looks across white space, so each distinct word is encoded once and
    looked up from then on, for all words of a batch at once.
    """

    def __init__(self, vocabulary_json: str, end_id: int):
        self.vocabulary_json, self.end_id = vocabulary_json, end_id
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_str(vocabulary_json)
        self.kind = np.dtype("<u2" if max(end_id, *self.tokenizer.get_vocab().values()) < 1 << 16 else "<u4")
        self._forget()

        # Each part of a word ends in a token that says so.
        self.closing = np.array([(self.tokenizer.id_to_token(i) or "").endswith("</w>") for i in range(max(self.tokenizer.get_vocab().values()) + 1)])
        self._forget()

    def _forget(self):
        self.words = pa.array([], pa.string())
        self.ids = pa.array([], pa.list_(pa.from_numpy_dtype(self.kind)))

    def __reduce__(self):
        return WordIds, (self.vocabulary_json, self.end_id)

    def _each(self, words: pa.Array) -> pa.ListArray:
        """The ids of each word, one by one."""
        found = [e.ids for e in self.tokenizer.encode_batch_fast(words.to_pylist(), add_special_tokens=False)]
        ends = np.cumsum([0, *map(len, found)])
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.fromiter(chain.from_iterable(found), self.kind, ends[-1])))

    def _stems(self, stems: pa.Array) -> pa.ListArray:
        """The ids of words of letters, encoded as one text: each of them is a single part, so it ends where a part ends."""
        ids = np.array(self.tokenizer.encode(" ".join(stems.to_pylist()), add_special_tokens=False).ids, self.kind)
        ends = np.append(0, np.flatnonzero(self.closing[ids]) + 1)
        if len(ends) != len(stems) + 1:
            return self._each(stems)
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids))

    def _encode(self, words: pa.Array) -> pa.ListArray:
        """The ids of each word. Most are letters with some punctuation, which the vocabulary always separates."""
        parts = pc.extract_regex(words, STEM_AND_TAIL)
        plain = parts.is_valid()
        stems = pc.ascii_lower(pc.struct_field(parts, "stem").filter(plain)).dictionary_encode()
        tails = pc.struct_field(parts, "tail").filter(plain).dictionary_encode()
        known = pa.concat_arrays([self._stems(stems.dictionary), self._each(tails.dictionary)])
        both = np.stack([stems.indices.to_numpy(), tails.indices.to_numpy() + len(stems.dictionary)], axis=1).ravel()
        joined = known.take(pa.array(both))
        joined = pa.ListArray.from_arrays(joined.offsets.take(pa.array(np.arange(0, len(both) + 1, 2))), joined.values)
        order = np.argsort(np.argsort(~plain.to_numpy(zero_copy_only=False), kind="stable"), kind="stable")
        return pa.concat_arrays([joined, self._each(words.filter(pc.invert(plain)))]).take(pa.array(order))

    def _places(self, words: pa.Array) -> pa.Array:
        """Where each of some distinct words stands in ``self.words``, after learning the new ones."""
        at = pc.index_in(words, self.words)
        if at.null_count and len(self.words) + at.null_count > CACHED_WORDS:
            self._forget()
            at = pa.nulls(len(words), pa.int32())
        new, before = at.is_null(), len(self.words)
        if at.null_count:
            missing = words.filter(new)
            self.words, self.ids = pa.concat_arrays([self.words, missing]), pa.concat_arrays([self.ids, self._encode(missing)])
            at = pc.replace_with_mask(at, new, pa.array(np.arange(before, len(self.words)), pa.int32()))
        return at

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, each text closed by the end id, and how many each text has."""
        lists = pc.ascii_split_whitespace(texts)
        last_word = np.cumsum(pc.list_value_length(lists).to_numpy(zero_copy_only=False), dtype=np.int64)
        words = lists.flatten().dictionary_encode()
        places = self._places(words.dictionary)
        found = self.ids.take(places.take(words.indices))
        ends = np.append(0, np.cumsum(pc.list_value_length(found).to_numpy(zero_copy_only=False), dtype=np.int64))[last_word]
        return np.insert(found.flatten().to_numpy(), ends, self.kind.type(self.end_id)), np.diff(ends, prepend=0) + 1


def binary_pieces(ids: np.ndarray, lengths: np.ndarray) -> pa.BinaryArray:
    """Consecutive pieces of ``ids`` of the given lengths, as bytes."""
    ends = np.append(0, np.cumsum(lengths * ids.dtype.itemsize)).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(lengths), [None, pa.py_buffer(ends), pa.py_buffer(np.ascontiguousarray(ids))])


def tokenized(spark: SparkSession, docs: DataFrame, words: Broadcast,
              id_col: str, text_col: str, source_col: str) -> DataFrame:
    """Store the ids of every document once, with a number for each row."""
    kind = T.StructType([T.StructField("n", T.LongType()), T.StructField("data", T.BinaryType())])

    @F.arrow_udf(kind)
    def encode(texts: pa.Array) -> pa.Array:
        done = [pa.StructArray.from_arrays([pa.array(sizes), binary_pieces(ids, sizes)], ["n", "data"])
                for ids, sizes in map(words.value.encode, slices(texts, SLICE_BYTES))]
        return pa.concat_arrays(done) if done else pa.array([], pa.struct([("n", pa.int64()), ("data", pa.binary())]))

    out = fresh_output_dir(spark, "token-ids") + "/rows"
    (docs.select(F.col(id_col).alias("id"), F.col(source_col).cast("string").alias("source"), encode(F.col(text_col)).alias("ids"))
     .select(F.monotonically_increasing_id().alias("row"), "id", "source", "ids.n", "ids.data")
     .write.option("compression", "zstd").parquet(out))
    return spark.read.parquet(out)


def _before(rows: DataFrame, group: list[Column | str], part: str, order: list[str], length: str, name: str) -> DataFrame:
    """Add ``name``: the sum of ``length`` over all earlier rows, summed by part and then over parts."""
    parts = rows.groupBy(*group, part).agg(F.sum(length).alias("_sum"))
    over = Window.partitionBy(*group).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select(*group, part, F.coalesce(F.sum("_sum").over(over), F.lit(0)).alias("_earlier"))
    inside = Window.partitionBy(*group, part).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (rows.withColumn("_inside", F.coalesce(F.sum(length).over(inside), F.lit(0)))
            .join(parts, [*group, part]).withColumn(name, F.col("_earlier") + F.col("_inside"))
            .drop("_earlier", "_inside"))


def layout(spark: SparkSession, lengths: DataFrame, window: int, quantum: int,
           proportions: dict[str, float]) -> DataFrame:
    """Where each piece of each document goes, from (row, source, n) alone."""
    queues = lengths.groupBy("source").agg(F.sum("n").alias("queued"))
    share = F.col("queued").cast("double")
    if proportions:
        given = F.create_map(*[F.lit(x) for pair in proportions.items() for x in pair])
        share = F.coalesce(given[F.col("source")], F.lit(min(proportions.values())))
    queues = queues.withColumn("share", share)
    count, total = lengths.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    last = queues.agg(F.max(F.col("queued") / F.col("share"))).first()[0] or 1.0

    buckets, bins = count // ROWS_PER_BUCKET + 1, total // TOKENS_PER_BIN + 1
    queued = _before(lengths.withColumn("bucket", F.pmod(F.xxhash64("row"), F.lit(buckets))),
                     ["source"], "bucket", ["row"], "n", "place")
    quanta = (queued.join(queues.select("source", "share"), "source")
              .select("row", "source", "share", "place", "n",
                      F.explode(F.sequence(F.lit(0).cast("long"), F.col("n") - 1, F.lit(quantum).cast("long"))).alias("start"))
              .withColumn("length", F.least(F.lit(quantum), F.col("n") - F.col("start")))
              .withColumn("moment", (F.col("place") + F.col("start") + F.col("length") / 2) / F.col("share"))
              .withColumn("bin", F.least(F.floor(F.col("moment") / last * bins), F.lit(bins - 1)))
              .select("row", "start", "length", "moment", "bin"))
    placed = _before(quanta, [], "bin", ["moment", "row", "start"], "length", "at")

    # After the last full window, one sequence for each power of two in the rest: no padding.
    full, rest, tail = total - total % window, total % window, []
    for bit in reversed(range(window.bit_length())):
        if rest >> bit & 1:
            tail.append(total - rest % (1 << (bit + 1)))
    end = F.col("at") + F.col("length")
    heads = F.transform(F.sequence(F.floor(F.col("at") / window), F.floor((end - 1) / window)), lambda k: k * window)
    tails = F.filter(F.array(*[F.lit(t).cast("long") for t in tail]).cast("array<bigint>"),
                     lambda t: (t > F.col("at")) & (t < end))
    cuts = F.array_sort(F.array_distinct(F.transform(F.concat(heads, tails), lambda k: F.greatest(k, F.col("at")))))
    cut = (placed.withColumn("cuts", cuts)
           .select("row", "start", "at", end.alias("end"), "cuts", F.posexplode("cuts").alias("i", "from"))
           .withColumn("to", F.coalesce(F.get("cuts", F.col("i") + 1), F.col("end"))))
    begun = F.filter(F.array(*[F.lit(t).cast("long") for t in tail]).cast("array<bigint>"), lambda t: t <= F.col("from"))
    in_tail = F.col("from") >= full
    return cut.select(
        "row", (F.col("start") + F.col("from") - F.col("at")).alias("start"), (F.col("to") - F.col("from")).alias("length"),
        F.when(in_tail, F.lit(full // window) + F.size(begun) - 1).otherwise(F.floor(F.col("from") / window)).cast("long").alias("sequence_id"),
        F.when(in_tail, F.col("from") - F.array_max(begun)).otherwise(F.col("from") % window).cast("long").alias("offset"))


def packed(spark: SparkSession, docs: DataFrame, vocabulary_path: str, end_id: int = 2, window: int = 4096,
           quantum: int = 1024, proportions: dict[str, float] | None = None, id_col: str = "doc_id",
           text_col: str = "text", source_col: str = "source") -> DataFrame:
    """Pack all documents into sequences of ``window`` tokens (a power of two).

    ``proportions`` gives the target share of each source; by default a source's share of all
    tokens, so that no queue runs dry early. When one does, the others share its place; sources
    that are not named get the smallest share given. At every point of the stream a source is at
    most one ``quantum`` from its share; smaller quanta mix more finely and cut more documents.

    Returns one row for each piece: ``id_col``, ``source``, ``doc_tokens``, ``start``, ``length``,
    ``sequence_id``, ``offset`` and ``ids`` (little-endian unsigned 32-bit). Every document ends in
    ``end_id``, so null and empty texts have one token. Every id lies in one piece. Repeated rows
    are packed as often as they occur, and a null source is a source of its own.
    """
    ship_package(spark)
    with open(vocabulary_path, encoding="utf-8") as f:
        words = spark.sparkContext.broadcast(WordIds(f.read(), end_id))
    tokens = tokenized(spark, docs, words, id_col, text_col, source_col)
    # A null source has a queue of its own, beside that of the empty name.
    queue = F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("source")
    named = {f"={source}": share for source, share in (proportions or {}).items()}
    pieces = (layout(spark, tokens.select("row", queue, "n"), window, quantum, named)
              .groupBy("row").agg(F.array_sort(F.collect_list(F.struct("start", "length", "sequence_id", "offset"))).alias("pieces")))

    @F.arrow_udf(T.ArrayType(T.BinaryType()))
    def cut(data: pa.Array, lengths: pa.Array) -> pa.Array:
        # The pieces of a document follow each other without a gap, and so do the documents.
        ids = string_bytes(data)[1].view(words.value.kind).astype("<u4")
        sizes = np.append(0, np.cumsum(pc.list_value_length(lengths).to_numpy(zero_copy_only=False)))
        return pa.ListArray.from_arrays(pa.array(sizes, pa.int32()), binary_pieces(ids, lengths.flatten().to_numpy()))

    return (tokens.join(pieces, "row")
            .select("id", "source", "n", "pieces", cut("data", "pieces.length").alias("ids"))
            .select("id", "source", "n", F.explode(F.arrays_zip("pieces", "ids")).alias("p"))
            .select(F.col("id").alias(id_col), "source", F.col("n").alias("doc_tokens"), "p.pieces.start", "p.pieces.length",
                    "p.pieces.sequence_id", "p.pieces.offset", "p.ids"))
