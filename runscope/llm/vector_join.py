"""Near-duplicate embeddings: a cosine join through a product-quantised inverted index.

Every vector lies in the list of its nearest coarse centre and is coded, subspace by
subspace, as that centre plus a quantised residual. Two geometric bounds make the search
complete instead of likely:

* Unit vectors with cosine ``c`` are ``r = sqrt(2 - 2c)`` apart. A vector's links lie only in
  lists whose dividing plane with its own list is at most ``r`` away, so those are the probes.
* A code is a known distance ``e`` from its vector. A candidate whose table-lookup distance
  exceeds ``r + e`` can't link, so only the others are compared exactly.

Neighbouring lists lie together in blocks of a label, and each pair of blocks that can hold a link
is searched by one task. So a vector travels once for each block it probes, not for each list.
"""

from __future__ import annotations

import math
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from runscope.llm.groups import components, join_group, stored
from runscope.session import ship_package

FIT_ROWS = 20_000
LIST_ROWS = 500
# A block of a label has at most so many vectors, and so many bytes of them.
BLOCK_ROWS = 1 << 15
BLOCK_BYTES = 32 << 20
ROUNDING = 1e-6
# Vectors placed, vectors searched for, and distances looked up at a time.
PLACED = 2048
QUERIES = 4096
LOOKUPS = 1 << 20


def centres(points: np.ndarray, k: int, turns: int = 8) -> np.ndarray:
    """``k`` k-means centres of a sample, fewer if it has fewer distinct points."""
    start = np.unique(points, axis=0)
    found = start[np.random.default_rng(7).permutation(len(start))[:k]]
    for _ in range(turns):
        nearest = _squared(points, found).argmin(axis=1)
        sums = np.zeros_like(found)
        np.add.at(sums, nearest, points)
        sizes = np.bincount(nearest, minlength=len(found))
        found = np.where(sizes[:, None] > 0, sums / np.maximum(sizes, 1)[:, None], found)
    return found


def _squared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.maximum((a * a).sum(1)[:, None] - 2 * a @ b.T + (b * b).sum(1), 0)


class ProductQuantiser:
    """Coarse centres and residual codebooks, fitted on a bounded sample of unit vectors."""

    def __init__(self, sample: np.ndarray, lists: int, subspaces: int, codes: int):
        found = centres(sample, lists)
        # Similar lists get neighbouring numbers.
        self.coarse = found[_squared(found, centres(found, math.isqrt(len(found)))).argmin(axis=1).argsort(kind="stable")]
        self.parts = np.array_split(np.arange(sample.shape[1]), min(subspaces, sample.shape[1]))
        rest = sample - self.coarse[_squared(sample, self.coarse).argmin(axis=1)]
        self.books = [centres(np.ascontiguousarray(rest[:, p]), codes) for p in self.parts]

    @cached_property
    def apart(self) -> np.ndarray:
        """Distances between the coarse centres."""
        return np.sqrt(_squared(self.coarse, self.coarse))

    def encode(self, vectors: np.ndarray, lists: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(codes, distance between each vector and its code)."""
        rest = vectors - self.coarse[lists]
        codes = np.stack([_squared(rest[:, p], b).argmin(axis=1) for p, b in zip(self.parts, self.books)], axis=1)
        return codes.astype(np.uint8), np.sqrt(((rest - self.decode(codes)) ** 2).sum(axis=1))

    def decode(self, codes: np.ndarray) -> np.ndarray:
        """The residuals that codes stand for."""
        return np.concatenate([b[codes[:, j]] for j, b in enumerate(self.books)], axis=1)

    def probes(self, far: np.ndarray, own: np.ndarray, lists: np.ndarray, radius: float, rounding: float) -> np.ndarray:
        """Whether each of ``lists`` can hold a vector within ``radius`` of each vector.

        ``far`` has the squared distances from each vector to all centres, ``own`` each vector's list.
        """
        nearest = far[np.arange(len(far)), own]
        return far[:, lists] - nearest[:, None] <= 2 * (radius + rounding) * self.apart[own][:, lists] + rounding

    def tables(self, queries: np.ndarray) -> list[np.ndarray]:
        """For each subspace, the product of every code with every query."""
        return [(b @ queries[:, p].T).astype(np.float32) for p, b in zip(self.parts, self.books)]


class Shelves:
    """How the lists of one label are cut into blocks of about equal size; a long list spans several."""

    def __init__(self, held: np.ndarray, blocks: int):
        self.ends, self.blocks = np.append(0, np.cumsum(held)), blocks
        edges = self._block(self.ends)
        at = np.arange(blocks)
        self.spans = ((at >= edges[:-1, None]) & (at <= edges[1:, None]) & (held[:, None] > 0)).astype(np.float32)

    def _block(self, place: np.ndarray) -> np.ndarray:
        return np.minimum(place * self.blocks // self.ends[-1], self.blocks - 1).astype(np.int64)

    def pairs(self, own: np.ndarray, spread: np.ndarray, probes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(vector, its block, other block) for each pair of blocks in which a vector can have links."""
        block = self._block(self.ends[own] + spread * (self.ends[own + 1] - self.ends[own]))
        reached = probes.astype(np.float32) @ self.spans > 0
        reached[np.arange(len(own)), block] = True
        vector, other = np.nonzero(reached)
        return vector, block[vector], other


def _merge(group: np.ndarray, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Groups after joining those of ``a`` and ``b`` pair by pair, and the pairs that suffice for it."""
    picked, left = [], np.arange(len(a))
    while len(left := left[group[a[left]] != group[b[left]]]):
        one, two = group[a[left]], group[b[left]]
        # Each group hangs on one smaller group, so there is no circle.
        high, first = np.unique(np.maximum(one, two), return_index=True)
        above = np.arange(len(group))
        above[high] = np.minimum(one, two)[first]
        while (above[above] != above).any():
            above = above[above]
        group = above[group]
        picked.append(left[first])
    return group, picked


def _units(vectors: pa.Array, size: int) -> np.ndarray:
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, size)
    largest = np.abs(flat).max(axis=1, keepdims=True)
    flat = flat / largest
    return flat / np.sqrt((flat * flat).sum(axis=1, keepdims=True))


def near_vectors(spark: SparkSession, vectors: DataFrame, cosine: float = 0.93, id_col: str = "vec_id",
                 vector_col: str = "embedding", label_col: str = "label", subspaces: int = 8,
                 codes: int = 64) -> DataFrame:
    """Link vectors of the same label whose cosine, in double precision, is ``cosine`` or more.

    Returns one row for each input row: ``id_col``, ``n_links`` (other rows linked directly),
    ``component_id`` (smallest id reachable by links, itself included) and ``kept`` (it is that one).
    Null labels, null, empty and all-zero vectors, and those with a null or non-finite component link
    with nothing; so do vectors of different lengths. Equal vectors are one class from the start.
    The quantiser is fitted on at most ``FIT_ROWS`` vectors; every vector is indexed and searched.
    """
    ship_package(spark)
    v = F.col(vector_col)
    sound = F.coalesce(F.col(label_col).isNotNull() & F.exists(v, lambda x: x != 0) & F.forall(
        v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False))
    # Single precision is kept as it is: the same values in half the bytes.
    kind = "float" if vectors.schema[vector_col].dataType.elementType == T.FloatType() else "double"
    rows = vectors.select(
        F.col(id_col).alias("id"), F.struct(F.col(label_col).alias("label"), F.size(v).alias("length")).alias("group"),
        F.when(sound, F.transform(v, lambda x: x.cast(kind) + F.lit(0.0).cast(kind))).alias("vector"))
    rows = rows.withColumn("digest", F.when(F.col("vector").isNotNull(), F.unhex(F.sha2(F.concat_ws(
        ",", F.to_json("group"), F.array_join(F.col("vector").cast("array<string>"), ",")).cast("binary"), 256))))
    classes = stored(spark, rows.where("vector IS NOT NULL").groupBy("digest").agg(
        F.min("id").alias("node"), F.count("*").alias("size"), F.first("group").alias("group"),
        F.first("vector").alias("vector")), "classes")
    rows = stored(spark, rows.select("id", "digest"), "digests")

    links = None
    for length, count in sorted((r[0], r[1]) for r in classes.groupBy("group.length").count().collect()):
        found = _links(spark, classes.where(F.col("group.length") == length), length, count, cosine, subspaces, codes)
        links = found if links is None else links.unionByName(found)
    alone = rows.where("digest IS NULL").select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    if links is None:
        return _named(alone, id_col)
    links = stored(spark, links, "links")
    joined = components(spark, links.where("b IS NOT NULL").select("a", "b"))
    counted = links.where("b IS NULL").groupBy(F.col("a").alias("node")).agg(F.sum("n").alias("others"))
    states = stored(spark, classes.select("digest", "node", "size").join(counted, "node", "left").join(joined, "node", "left")
                    .select("digest", "size", F.coalesce("component", "node").alias("component_id"),
                            (F.coalesce("others", F.lit(0)) + F.col("size") - 1).alias("n_links")), "states")
    return _named(join_group(rows.where("digest IS NOT NULL"), states, "digest", "size")
                  .select("id", "n_links", "component_id").unionByName(alone), id_col)


def _named(rows: DataFrame, id_col: str) -> DataFrame:
    return rows.withColumn("kept", F.col("id") == F.col("component_id")).withColumnRenamed("id", id_col)


def _links(spark: SparkSession, classes: DataFrame, length: int, count: int, cosine: float, subspaces: int,
           codes: int) -> DataFrame:
    """Link counts (a, null, n) and a spanning forest (a, b, 0) over classes of vectors of one length."""
    sample = classes.select("vector").sample(min(1.0, FIT_ROWS / count), seed=7).limit(FIT_ROWS).toArrow()["vector"].combine_chunks()
    if not len(sample):
        sample = classes.select("vector").limit(FIT_ROWS).toArrow()["vector"].combine_chunks()
    index = spark.sparkContext.broadcast(ProductQuantiser(
        _units(sample, length), max(1, min(int(math.sqrt(count)), count // LIST_ROWS)), subspaces, codes))
    radius = math.sqrt(max(0.0, 2 - 2 * cosine))
    # How far a product of two unit vectors in single precision can be off.
    margin = (length + 8) * 2.0 ** -23
    placed = classes.select(F.to_json(F.struct("group.label")).alias("label"), "node", "size", "vector",
                            (F.pmod(F.xxhash64("node", "digest"), F.lit(1 << 20)) / (1 << 20)).alias("spread"))

    # Only labels of more than one block need a plan; there are fewer of them than blocks.
    most = max(1, min(BLOCK_ROWS, BLOCK_BYTES // (4 * length)))
    large = placed.groupBy("label").count().where(F.col("count") > most).select("label")

    def assign(batches):
        for batch in batches:
            for part in (batch.slice(i, PLACED) for i in range(0, batch.num_rows, PLACED)):
                own = _squared(_units(part["vector"], length), index.value.coarse).argmin(axis=1)
                yield pa.RecordBatch.from_arrays([part["label"], pa.array(own, pa.int32())], ["label", "own"])

    held = {}
    for label, own, n in (placed.join(F.broadcast(large), "label").select("label", "vector")
                          .mapInArrow(assign, "label string, own int").groupBy("label", "own").count().collect()):
        held.setdefault(label, np.zeros(len(index.value.coarse), np.int64))[own] = n
    shelves = spark.sparkContext.broadcast({label: Shelves(n, -(-int(n.sum()) // most)) for label, n in held.items()})

    def deal(batches):
        """Each vector once for every pair of blocks in which it can have links."""
        pq = index.value
        every = np.arange(len(pq.coarse))
        for batch in batches:
            for part in (batch.slice(i, PLACED) for i in range(0, batch.num_rows, PLACED)):
                unit = _units(part["vector"], length)
                far = _squared(unit, pq.coarse)
                own = far.argmin(axis=1)
                codes, error = pq.encode(unit, own)
                labels = part["label"].dictionary_encode()
                number, spread = labels.indices.to_numpy(), part["spread"].to_numpy()
                dealt = []
                for i, label in enumerate(labels.dictionary.to_pylist()):
                    at = np.flatnonzero(number == i)
                    if label in shelves.value:
                        vector, block, other = shelves.value[label].pairs(
                            own[at], spread[at], pq.probes(far[at], own[at], every, radius, ROUNDING))
                        dealt.append((at[vector], block, other))
                    else:
                        dealt.append((at, np.zeros(len(at), np.int64), np.zeros(len(at), np.int64)))
                vector, block, other = map(np.concatenate, zip(*dealt))
                out = part.select(["label", "node", "size", "vector"]).take(pa.array(vector))
                yield pa.RecordBatch.from_arrays(
                    [*out.columns, pa.array(np.minimum(block, other), pa.int32()), pa.array(np.maximum(block, other), pa.int32()),
                     pa.array(np.sign(block - other), pa.int32()), pa.array(own[vector], pa.int32()),
                     pa.array([c.tobytes() for c in codes[vector]], pa.binary()), pa.array(error[vector])],
                    ["label", "node", "size", "vector", "low", "high", "side", "own", "codes", "error"])

    def search(table: pa.Table) -> pa.Table:
        pq, table = index.value, table.combine_chunks()
        table = table.take(pa.array(np.argsort(table["own"].to_numpy(), kind="stable")))
        nodes = table["node"].combine_chunks()
        size, side, own = (table[c].to_numpy() for c in ("size", "side", "own"))
        exact = table["vector"].combine_chunks()
        unit = np.concatenate([_units(exact.slice(i, QUERIES), length).astype(np.float32) for i in range(0, len(exact), QUERIES)])
        codes = np.frombuffer(b"".join(table["codes"].to_pylist()), np.uint8).reshape(len(unit), -1)
        reach = (radius + table["error"].to_numpy() + ROUNDING) ** 2 + 8 * margin
        # Squared distance to a code: that to the centre, plus this, minus twice the product with the code's residual.
        shift = np.concatenate([(r * (r + 2 * pq.coarse[own[i:i + QUERIES]])).sum(axis=1) for i in range(0, len(unit), QUERIES)
                                for r in [pq.decode(codes[i:i + QUERIES])]])
        # Rows with the same id are one node.
        number = nodes.dictionary_encode(null_encoding="encode").indices.to_numpy()
        group, others, edges = np.arange(len(nodes)), np.zeros(len(nodes), np.int64), []

        # Within a block each pair is looked at once, from its earlier row.
        within = not side[0]
        asking, held = (np.arange(len(side)),) * 2 if within else (np.flatnonzero(side < 0), np.flatnonzero(side > 0))
        starts = np.flatnonzero(np.diff(own[held], prepend=-1))
        for tile in (asking[i:i + QUERIES] for i in range(0, len(asking) if len(held) else 0, QUERIES)):
            queries = unit[tile]
            far = _squared(queries.astype(np.float64), pq.coarse)
            probed = pq.probes(far, own[tile], own[held[starts]], radius, ROUNDING)
            tables = pq.tables(queries)
            for k, members in enumerate(np.split(held, starts[1:])):
                if within:
                    members = members[members > tile[0]]
                asks = np.flatnonzero(probed[:, k])
                if not len(asks) or not len(members):
                    continue
                own_tables = tables if len(asks) == len(tile) else [t[:, asks] for t in tables]
                centre, step = far[asks, own[members[0]]].astype(np.float32), max(1, LOOKUPS // len(asks))
                for some in (members[i:i + step] for i in range(0, len(members), step)):
                    product = own_tables[0][codes[some, 0]]
                    for j in range(1, len(own_tables)):
                        product += own_tables[j][codes[some, j]]
                    near = centre - 2 * product <= (reach[some] - shift[some]).astype(np.float32)[:, None]
                    h, q = some[near.any(axis=1)], tile[asks[near.any(axis=0)]]
                    cosines = unit[h] @ unit[q].T
                    i, j = np.nonzero(cosines >= cosine - margin)
                    sure, h, q = cosines[i, j] >= cosine + margin, h[i], q[j]
                    if len(close := np.flatnonzero(~sure)):
                        one, two = (_units(exact.take(pa.array(x[close])), length) for x in (h, q))
                        sure[close] = np.einsum("ij,ij->i", one, two) >= cosine
                    sure &= number[h] != number[q]
                    if within:
                        sure &= q < h
                    h, q = h[sure], q[sure]
                    np.add.at(others, h, size[q])
                    np.add.at(others, q, size[h])
                    group, picked = _merge(group, number[h], number[q])
                    edges += [(h[p], q[p]) for p in picked]
        linked = np.flatnonzero(others)
        a, b = map(np.concatenate, zip(*edges)) if edges else (linked[:0],) * 2
        return pa.table({"a": nodes.take(pa.array(np.append(linked, a))),
                         "b": pa.concat_arrays([pa.nulls(len(linked), nodes.type), nodes.take(pa.array(b))]),
                         "n": np.append(others[linked], np.zeros(len(a), np.int64))})

    node, vector = (dict(classes.dtypes)[c] for c in ("node", "vector"))
    dealt = placed.mapInArrow(deal, f"label string, node {node}, size long, vector {vector}, low int, high int, side int, "
                                    "own int, codes binary, error double")
    return dealt.groupBy("label", "low", "high").applyInArrow(search, f"a {node}, b {node}, n long")
