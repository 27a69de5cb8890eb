"""Near-duplicate texts: a Jaccard join on word n-grams with banded MinHash signatures.

Texts with the same words are one class from the start. Classes that agree in a band
of their signature meet in a bucket, where the full n-gram sets decide. A bucket gives
back link counts and a spanning forest, never its pairs, so a group of thousands of
near copies costs thousands of rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from runscope.llm.chunks import slices
from runscope.llm.groups import components, join_group, stored
from runscope.session import ship_package

MAX_HASHES = 128
BLOCK_ROWS = 1000
_MIX = np.uint64(0x9E3779B97F4A7C15)


def choose_bands(similarity: float, recall: float, max_hashes: int = MAX_HASHES) -> tuple[int, int]:
    """(bands, rows): the longest bands with which a pair at ``similarity`` meets with at least ``recall``."""
    best = None
    for rows in range(1, max_hashes + 1):
        alike = similarity ** rows
        bands = 1 if alike >= recall else math.ceil(math.log(1 - recall) / math.log(1 - alike))
        if bands * rows > max_hashes:
            break
        best = bands, rows
    if best is None:
        raise ValueError("no banding reaches this recall within the allowed number of hashes")
    return best


def _mixed(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit numbers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def ngram_hashes(texts: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    """(ends, hashes): the 64-bit hash of every run of ``n`` words, text by text.

    Words are lower-cased and parted by ASCII white space. A text of fewer words
    has one n-gram of all of them, and none when it has no words.
    """
    import xxhash

    words = pc.ascii_split_whitespace(pc.utf8_lower(texts))
    sizes = pc.list_value_length(words).to_numpy(zero_copy_only=False).astype(np.int64)
    flat = words.flatten().dictionary_encode()
    codes = np.fromiter((xxhash.xxh3_64_intdigest(w) if w else 0 for w in flat.dictionary.to_pylist()),
                        np.uint64, len(flat.dictionary))[flat.indices.to_numpy()]
    owner = np.repeat(np.arange(len(sizes)), sizes)[codes != 0]
    codes = codes[codes != 0]
    sizes = np.bincount(owner, minlength=len(sizes))
    starts = np.cumsum(sizes) - sizes
    hashes = np.zeros(len(codes), np.uint64)
    place = np.arange(len(codes)) - starts[owner]
    for k in range(n):
        use = place + k < sizes[owner]
        at = np.flatnonzero(use)
        hashes[at] = _mixed(hashes[at] * _MIX + codes[at + k])
    keep = (place == 0) | (place + n <= sizes[owner])
    return np.cumsum(np.bincount(owner[keep], minlength=len(sizes))), hashes[keep]


def _signatures(texts: pa.Array, n: int, bands: int, rows: int) -> pa.Array:
    """A 128-bit digest of the n-grams in order, and one hash for each band, for each text."""
    seeds = _mixed(np.arange(1, bands * rows + 1, dtype=np.uint64) * _MIX)
    digests, keys = [], []
    for part in slices(texts, 4 << 20):
        ends, hashes = ngram_hashes(part, n)
        starts = np.append(0, ends[:-1])
        full = np.flatnonzero(ends > starts)
        place = np.arange(len(hashes)) - np.repeat(starts, ends - starts)
        sums = np.zeros((len(part), 2), np.uint64)
        out = np.zeros((len(part), bands), np.uint64)
        if len(full):
            for j in range(2):
                salted = _mixed(hashes + _mixed(place.astype(np.uint64) * np.uint64(2) + np.uint64(j)))
                sums[full, j] = np.add.reduceat(salted, starts[full])
            for b in range(bands):
                for seed in seeds[b * rows:(b + 1) * rows]:
                    low = np.minimum.reduceat((hashes ^ seed) * _MIX, starts[full])
                    out[full, b] = _mixed(out[full, b] * _MIX + low)
        digests.append(sums)
        keys.append(out)
    digests = np.concatenate(digests) if digests else np.zeros((0, 2), np.uint64)
    keys = np.concatenate(keys).view(np.int64) if keys else np.zeros((0, bands), np.int64)
    filled = digests.any(axis=1)
    lists = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(filled * bands)), pa.int32()), pa.array(keys[filled].ravel()))
    return pa.StructArray.from_arrays([pa.array([d.tobytes() for d in digests], pa.binary()), lists], ["digest", "bands"])


def _linked(texts: pa.Array, keys: np.ndarray, band: int, left: np.ndarray, right: np.ndarray,
            n: int, similarity: float) -> Iterator[tuple[int, np.ndarray]]:
    """For each row of ``left``: the rows of ``right`` that are similar enough and first meet in this band."""
    ends, hashes = ngram_hashes(texts, n)
    owner = np.repeat(np.arange(len(texts)), np.diff(np.append(0, ends)))
    order = np.lexsort((owner, hashes))
    hashes, owner = hashes[order], owner[order]
    fresh = np.append(True, (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1]))
    hashes, owner = hashes[fresh], owner[fresh]
    sizes = np.bincount(owner, minlength=len(texts))
    # One run of owners for each n-gram; a row's shared n-grams are the runs it is in.
    run = np.cumsum(np.append(True, hashes[1:] != hashes[:-1])) - 1
    first = np.append(np.flatnonzero(np.append(True, np.diff(run) > 0)), len(run))
    mine = np.argsort(owner, kind="stable")
    begins = np.cumsum(sizes) - sizes
    allowed = np.zeros(len(texts), bool)
    allowed[right] = True
    for i in left:
        runs = run[mine[begins[i]:begins[i] + sizes[i]]]
        a, lengths = first[runs], first[runs + 1] - first[runs]
        at = np.repeat(a - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())
        common = np.bincount(owner[at], minlength=len(texts))
        alike = allowed & (common / (sizes[i] + sizes - common) >= similarity)
        alike[i] = False
        found = np.flatnonzero(alike)
        if band:
            found = found[~(keys[found, :band] == keys[i, :band]).any(axis=1)]
        yield int(i), found


def near_duplicates(spark: SparkSession, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    n: int = 5, similarity: float = 0.8, recall: float = 0.999) -> DataFrame:
    """Link documents whose sets of word ``n``-grams have a Jaccard similarity of ``similarity`` or more.

    Returns one row for each input row: ``id_col``, ``component_id`` (the smallest id reachable by
    links, itself included), ``n_links`` (other rows linked directly) and ``kept`` (one row of each
    component). Links are verified on the full sets; ``recall`` is the chance that a pair exactly at
    ``similarity`` is found, and closer pairs are found more surely. Texts without words, null ones
    included, link with nothing. Repeated rows link with each other, and one of them is kept.
    """
    ship_package(spark)
    bands, rows = choose_bands(similarity, recall)
    kind = T.StructType([T.StructField("digest", T.BinaryType()), T.StructField("bands", T.ArrayType(T.LongType()))])
    sign = F.arrow_udf(lambda texts: _signatures(texts, n, bands, rows), kind)

    # A text's number is its place in the order of ids, so that the smallest number is the smallest id.
    signed = stored(spark, docs.select(F.col(id_col).alias("id"), F.monotonically_increasing_id().alias("row"),
                                       F.col(text_col).alias("text"), sign(F.col(text_col)).alias("s"))
                    .select("id", "row", "text", "s.digest", "s.bands"), "signed")
    wordy = signed.where(F.size("bands") > 0)
    classes = stored(spark, wordy.groupBy("digest").agg(
        F.min(F.struct("id", "row", "bands")).alias("first"), F.count("*").alias("size"))
        .select("digest", F.struct("first.id", "first.row").alias("node"), "first.bands", "size"), "classes")

    # Buckets with two classes or more; of buckets with the same classes the first band's is enough.
    member = classes.select("node", "size", F.posexplode("bands").alias("band", "bucket"))
    same = [F.bit_xor(F.xxhash64("node", F.lit(k))).alias(f"h{k}") for k in (0, 1)]
    buckets = (member.groupBy("bucket").agg(F.min("band").alias("band"), F.count("*").alias("n"), *same)
               .where("n > 1").groupBy("n", "h0", "h1").agg(F.min(F.struct("band", "bucket")).alias("b"))
               .select("b.band", "b.bucket", "n"))
    members = join_group(member.drop("band"), stored(spark, buckets, "buckets"), "bucket", "n")
    # A large bucket is cut into blocks, and each pair of blocks is a task of its own.
    blocks = F.ceil(F.col("n") / BLOCK_ROWS).cast("int")
    members = (members.withColumn("blocks", blocks).withColumn("block", F.pmod(F.xxhash64("node"), "blocks").cast("int"))
               .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
               .select("node", "size", "band", "block",
                       F.concat_ws(":", "bucket", F.least("block", "other"), F.greatest("block", "other")).alias("task")))
    wanted = members.groupBy("node", "size").agg(F.collect_list(F.struct("task", "band", "block")).alias("tasks"))
    tasks = (signed.select("row", "text", "bands").join(wanted.withColumn("row", F.col("node.row")), "row")
             .select("node", "size", "text", "bands", F.explode("tasks").alias("t"))
             .select("t.task", "t.band", "t.block", "node", "size", "text", "bands"))

    node = next(f for f in classes.schema if f.name == "node").dataType
    found_type = T.StructType([T.StructField("a", node), T.StructField("b", node), T.StructField("n", T.LongType())])

    def compare(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        nodes, block = table["node"].to_pylist(), table["block"].to_numpy()
        keys = np.array(table["bands"].to_pylist(), np.int64)
        size, texts = table["size"].to_numpy(), table["text"].combine_chunks()
        low = np.flatnonzero(block == block.min())
        high = low if block.min() == block.max() else np.flatnonzero(block == block.max())
        counts, parent, out = np.zeros(len(nodes), np.int64), list(range(len(nodes))), []

        def root(i: int) -> int:
            while parent[i] != i:
                parent[i] = i = parent[parent[i]]
            return i

        for i, partners in _linked(texts, keys, table["band"][0].as_py(), low, high, n, similarity):
            counts[i] += size[partners].sum()
            if high is not low:
                counts[partners] += size[i]
            for j in partners.tolist():
                if (a := root(i)) != (b := root(j)):
                    parent[a] = b
                    out.append({"a": nodes[i], "b": nodes[j], "n": 0})
        out += [{"a": nodes[i], "b": None, "n": int(counts[i])} for i in np.flatnonzero(counts)]
        node_type = table.schema.field("node").type
        arrow_type = pa.struct([("a", node_type), ("b", node_type), ("n", pa.int64())])
        return pa.Table.from_batches([pa.RecordBatch.from_struct_array(pa.array(out, arrow_type))])

    found = stored(spark, tasks.groupBy("task").applyInArrow(compare, found_type), "links")
    joined = components(spark, found.where("b IS NOT NULL").select("a", "b"))
    counted = found.where("b IS NULL").groupBy(F.col("a").alias("node")).agg(F.sum("n").alias("others"))
    texts = stored(spark, classes.select("digest", "node", "size").join(counted, "node", "left").join(joined, "node", "left")
                   .select("digest", "size", F.coalesce("component", "node").alias("component"),
                           (F.coalesce("others", F.lit(0)) + F.col("size") - 1).alias("n_links")), "texts")
    alone = signed.where(F.size("bands") == 0).select(
        "id", F.col("id").alias("component_id"), F.lit(0).cast("long").alias("n_links"), F.lit(True).alias("kept"))
    return (join_group(signed.where(F.size("bands") > 0).select("id", "row", "digest"), texts, "digest", "size")
            .select("id", F.col("component.id").alias("component_id"), "n_links",
                    (F.struct("id", "row") == F.col("component")).alias("kept"))
            .unionByName(alone).withColumnRenamed("id", id_col))
