"""A Katz back-off language model over words, trained and evaluated block by block.

A block holds some megabytes of text as word numbers. It asks tables that are
partitioned by key for the totals of its distinct n-grams and contexts, each key once,
and gets numbers back in the order of its questions. What crosses the network is thus one
short key for each distinct n-gram of a block, and no frequent word gathers in one task.

Counts up to ``MAX_DISCOUNTED`` are discounted by Good-Turing; what that frees in a context
goes to the words not seen there, in proportion to their probability one order below:

    P(w | h) = d(c(h, w)) c(h, w) / c(h)   if c(h, w) > 0
               a(h) P(w | shorter h)        otherwise

``a(h)`` is computed from all words seen after ``h``, so each context sums to one over the
words of the training texts and one outcome for all unknown words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from runscope.llm.chunks import expand, slices, squeeze
from runscope.llm.groups import bucketed, stored
from runscope.session import ship_package

MAX_DISCOUNTED = 5
BLOCK_BYTES = 6 << 20
BUCKET_BYTES = 24 << 20
BYTES_PER_PART = 12 << 20
END, BEGIN = np.uint64(1), np.uint64(2)
_MIX = np.uint64(0x9E3779B97F4A7C15)


def _chained(context: np.ndarray, word: np.ndarray) -> np.ndarray:
    """64-bit keys of n-grams from those of their contexts and last words."""
    x = context * _MIX + word
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Block:
    """Word keys of the texts of one block, each text closed by the end token."""

    def __init__(self, row: dict):
        self.sizes = expand(row["sizes"], np.int32).astype(np.int64)
        self.trained = np.repeat(~expand(row["held_out"], np.bool_), self.sizes)
        self.first = np.cumsum(self.sizes) - self.sizes
        self.grams = [expand(row["words"], np.uint64)[expand(row["codes"], np.int32)]]
        self.contexts = [None]

    def order(self, k: int) -> np.ndarray:
        """The key of the k-gram that ends at each position."""
        while len(self.grams) < k:
            context = np.roll(self.grams[-1], 1)
            context[self.first] = BEGIN
            self.contexts.append(context)
            self.grams.append(_chained(context, self.grams[0]))
        return self.grams[k - 1]

    def context(self, k: int) -> np.ndarray:
        self.order(k)
        return self.contexts[k - 1]


def blocks(spark: SparkSession, docs: DataFrame, held_out: Column, id_col: str, text_col: str, buckets: int) -> DataFrame:
    """Store the texts as blocks of word numbers, which then stay where they are."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import xxhash
        made, waiting, size = 0, [], 0

        def block() -> pa.RecordBatch:
            nonlocal made, waiting, size
            texts = pa.concat_arrays([t for t, _, _ in waiting])
            words = pc.ascii_split_whitespace(pc.ascii_lower(texts))
            lengths = pc.list_value_length(words).to_numpy(zero_copy_only=False).astype(np.int64)
            flat = words.flatten().dictionary_encode()
            # The keys 0 to 2 are taken: no word, the end of a text and its beginning.
            keys = np.array([max(3, xxhash.xxh3_64_intdigest(w)) if w else 0 for w in flat.dictionary.to_pylist()] + [1], np.uint64)
            codes = flat.indices.to_numpy()
            real = keys[codes] != 0
            lengths = np.bincount(np.repeat(np.arange(len(lengths)), lengths)[real], minlength=len(lengths))
            codes = np.insert(codes[real], np.cumsum(lengths), len(keys) - 1).astype(np.int32)
            out = {"block": (TaskContext.get().partitionId() << 32) + made,
                   "ids": pa.concat_arrays([i for _, i, _ in waiting]).to_pylist(),
                   "held_out": squeeze(np.concatenate([h for _, _, h in waiting])),
                   "sizes": squeeze((lengths + 1).astype(np.int32)), "words": squeeze(keys), "codes": squeeze(codes)}
            made, waiting, size = made + 1, [], 0
            return pa.RecordBatch.from_pylist([out], pa.schema(
                [("block", pa.int64()), ("ids", pa.list_(id_type)), *((k, pa.binary()) for k in ("held_out", "sizes", "words", "codes"))]))

        for batch in batches:
            at, id_type = 0, batch["id"].type
            held = batch["held_out"].to_numpy(zero_copy_only=False).astype(bool)
            for texts in slices(batch["text"], BLOCK_BYTES):
                waiting.append((texts, batch["id"].slice(at, len(texts)), held[at:at + len(texts)]))
                at, size = at + len(texts), size + texts.nbytes
                if size >= BLOCK_BYTES:
                    yield block()
        if waiting:
            yield block()

    wanted = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"), F.coalesce(held_out, F.lit(False)).alias("held_out"))
    kind = dict(wanted.dtypes)["id"]
    return bucketed(spark, wanted.mapInArrow(
        cut, f"block long, ids array<{kind}>, held_out binary, sizes binary, words binary, codes binary"), "word-blocks", "block", buckets)


def _asked(block: int, keys: np.ndarray, values: list[np.ndarray], parts: int) -> pa.RecordBatch:
    """One row for each part of the key space: sorted distinct keys and a block's sums for them."""
    part = (keys >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)
    ends = np.searchsorted(part, np.arange(parts + 1, dtype=np.uint64))
    rows = [(p, a, b) for p, (a, b) in enumerate(zip(ends[:-1], ends[1:])) if b > a]
    return pa.RecordBatch.from_pydict({
        "part": pa.array([r[0] for r in rows], pa.int32()), "block": pa.array([block] * len(rows), pa.int64()),
        "keys": pa.array([squeeze(keys[a:b]) for _, a, b in rows], pa.binary()),
        "values": pa.array([[squeeze(v[a:b]) for v in values] for _, a, b in rows], pa.list_(pa.binary()))})


ASKED = "part int, block long, keys binary, values array<binary>"
ANSWERED = "kind int, part int, block long, answers array<binary>, tallies array<long>"


def _answer(spark: SparkSession, asked: DataFrame, kind: int, counts: bool) -> DataFrame:
    """Sum the values of equal keys over all blocks and answer every block in its own order.

    For counts, the second answer marks one block that holds the key in training, and ``tallies``
    has the sum, the number of keys and how many keys have each count.
    """
    def total(table: pa.Table) -> pa.Table:
        given = [(expand(r["keys"], np.uint64), [expand(v, np.int32 if counts else np.float64) for v in r["values"]])
                 for r in table.select(["keys", "values"]).to_pylist()]
        keys, place = np.unique(np.concatenate([k for k, _ in given]), return_inverse=True)
        sums = [np.bincount(place, np.concatenate(column), minlength=len(keys)) for column in zip(*(v for _, v in given))]
        ends, tallies = np.cumsum([0, *(len(k) for k, _ in given)]), None
        if counts:
            seen = np.concatenate([v[0] for _, v in given]) > 0
            owner = np.full(len(keys), -1)
            held = np.flatnonzero(seen)[::-1]
            owner[place[held]] = held
            answers = [sums[0].astype(np.int64)[place], owner[place] == np.arange(len(place))]
            small = np.bincount(np.minimum(sums[0], MAX_DISCOUNTED + 2).astype(np.int64), minlength=MAX_DISCOUNTED + 3)
            tallies = [int(sums[0].sum()), int((sums[0] > 0).sum()), *small[1:MAX_DISCOUNTED + 2].tolist()]
        else:
            answers = [s[place] for s in sums]
        part = table["part"][0].as_py()
        out = [{"kind": kind, "part": part, "block": b, "answers": [squeeze(a[i:j]) for a in answers], "tallies": None}
               for b, i, j in zip(table["block"].to_pylist(), ends[:-1], ends[1:])]
        out[0]["tallies"] = tallies
        return pa.Table.from_pylist(out, pa.schema([("kind", pa.int32()), ("part", pa.int32()), ("block", pa.int64()),
                                                    ("answers", pa.list_(pa.binary())), ("tallies", pa.list_(pa.int64()))]))

    return stored(spark, asked.groupBy("part").applyInArrow(total, ANSWERED), "model-table")


def discounts(seen: list[int]) -> np.ndarray:
    """d(0) to d(MAX_DISCOUNTED) from the number of n-grams with each count from 1 upwards.

    A count for which the corpus gives no valid Good-Turing ratio loses a half instead.
    """
    r = np.arange(1, MAX_DISCOUNTED + 1)
    n = np.array(seen, float)
    with np.errstate(all="ignore"):
        cut = (MAX_DISCOUNTED + 1) * n[MAX_DISCOUNTED] / n[0]
        d = ((r + 1) * n[1:] / (r * n[:-1]) - cut) / (1 - cut)
    return np.append(1.0, np.where((d > 0) & (d < 1), d, (r - 0.5) / r))


class Model:
    """What every block needs to know of the whole: sizes and discounts of each order."""

    def __init__(self):
        self.tokens = self.words = 0
        self.discount: list[np.ndarray] = []
        self.unknown = 1.0

    def learn(self, answers: DataFrame) -> None:
        sums = answers.where("tallies IS NOT NULL").select(
            [F.sum(F.get("tallies", F.lit(i))) for i in range(MAX_DISCOUNTED + 3)]).first()
        seen = [int(x or 0) for x in sums]
        self.discount.append(discounts(seen[2:]))
        if len(self.discount) == 1:
            self.tokens, self.words = seen[:2]
            r = np.arange(1, MAX_DISCOUNTED + 1)
            freed = float((np.array(seen[2:-1]) * r * (1 - self.discount[0][1:])).sum())
            # With nothing to discount, one more token is taken as seen.
            self.total = self.tokens + (freed == 0)
            self.unknown = (freed or 1.0) / self.total

    def kept(self, k: int, counts: np.ndarray) -> np.ndarray:
        """Discounted counts of order ``k``."""
        return counts * np.where(counts <= MAX_DISCOUNTED, self.discount[k - 1][np.minimum(counts, MAX_DISCOUNTED)], 1.0)


def _probabilities(block: Block, order: int, model: Model, answers: dict[int, list[np.ndarray]]) -> np.ndarray:
    """P of each token given the ``order - 1`` tokens before it."""
    _, place = np.unique(block.order(order), return_inverse=True)
    counts = answers[order][0][place]
    if order == 1:
        return np.where(counts > 0, model.kept(1, counts) / model.total, model.unknown)
    _, place = np.unique(block.context(order), return_inverse=True)
    seen, kept, below = (a[place] for a in answers[-order])
    nothing_freed = kept >= seen - 1e-9
    total = np.maximum(seen + nothing_freed, 1.0)
    weight = np.where(seen > 0, (1 - kept / total) / np.maximum(1 - below, 1e-300), 1.0)
    return np.where(counts > 0, model.kept(order, counts) / total,
                    weight * _probabilities(block, order - 1, model, answers))


def _released(table: pa.Table) -> pa.Table:
    """Give unused memory back: a Python worker lives on for the next block."""
    pa.default_memory_pool().release_unused()
    return table


def _answers(table: pa.Table) -> dict[int, list[np.ndarray]]:
    """Answers by kind (order of an n-gram; of a context, negative), joined over the parts."""
    out: dict[int, list[np.ndarray]] = {}
    rows = sorted(table.select(["kind", "part", "answers"]).to_pylist(), key=lambda r: (r["kind"], r["part"]))
    for kind in {r["kind"] for r in rows}:
        types = (np.int64, np.bool_) if kind > 0 else (np.float64,) * 3
        out[kind] = [np.concatenate([expand(r["answers"][i], t) for r in rows if r["kind"] == kind]) for i, t in enumerate(types)]
    return out


def scored(spark: SparkSession, docs: DataFrame, held_out: Column, order: int = 2, id_col: str = "doc_id",
           text_col: str = "text") -> DataFrame:
    """Score whole texts by a Katz model of ``order`` learned from the rows where ``held_out`` isn't true.

    Words are parted by ASCII white space with A-Z lower-cased; every text ends in one end token, so a
    null or empty text has one token. Returns one row for each input row: ``id_col``, ``held_out``,
    ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``, ``train_words`` (distinct ones),
    ``base_score`` (log10 probability under add-one word frequencies) and ``score`` (log10 probability
    under the model). With no training rows every token is the unknown outcome.
    """
    ship_package(spark)
    size = docs.select(F.coalesce(F.sum(F.octet_length(text_col)), F.lit(0))).first()[0]
    texts = blocks(spark, docs, held_out, id_col, text_col, size // BUCKET_BYTES + 16)
    parts, model = size // BYTES_PER_PART + 64, Model()

    def ask_counts(k: int):
        def ask(batches):
            for batch in batches:
                for row in batch.to_pylist():
                    block = Block(row)
                    keys, place = np.unique(block.order(k), return_inverse=True)
                    yield _asked(row["block"], keys, [np.bincount(place, block.trained, len(keys)).astype(np.int32)], parts)
        return ask

    def ask_contexts(k: int, model: Model):
        def ask(left: pa.Table, right: pa.Table) -> pa.Table:
            row, answers = left.to_pylist()[0], _answers(right)
            block = Block(row)
            _, at, place = np.unique(block.order(k), return_index=True, return_inverse=True)
            counts, mine = answers[k]
            below = _probabilities(block, k - 1, model, answers)[at[mine]]
            contexts, where = np.unique(block.context(k), return_inverse=True)
            sums = [np.bincount(where[at[mine]], v, len(contexts)) for v in (counts[mine], model.kept(k, counts[mine]), below)]
            return _released(pa.Table.from_batches([_asked(row["block"], contexts, sums, parts)]))
        return ask

    known = None
    for k in range(1, order + 1):
        counts = _answer(spark, texts.mapInArrow(ask_counts(k), ASKED), k, True)
        model.learn(counts)
        known = counts if known is None else known.unionByName(counts)
        if k > 1:
            asked = texts.groupBy("block").cogroup(known.groupBy("block")).applyInArrow(ask_contexts(k, model), ASKED)
            known = known.unionByName(_answer(spark, asked, -k, False))

    def score(left: pa.Table, right: pa.Table) -> pa.Table:
        row, answers = left.to_pylist()[0], _answers(right)
        block = Block(row)
        _, place = np.unique(block.order(1), return_inverse=True)
        counts = answers[1][0][place]
        per_text = lambda values: np.add.reduceat(values, block.first)
        n = len(row["ids"])
        return _released(pa.Table.from_arrays([
            pa.array(row["ids"], left.schema.field("ids").type.value_type), pa.array(expand(row["held_out"], np.bool_)),
            pa.array(block.sizes), pa.array(per_text((counts > 0).astype(np.int64))),
            pa.array(np.full(n, model.tokens)), pa.array(np.full(n, model.words)),
            pa.array(per_text(np.log10((counts + 1) / (model.tokens + model.words + 1)))),
            pa.array(per_text(np.log10(_probabilities(block, order, model, answers))))],
            ["id", "held_out", "n_tokens", "n_known", "train_tokens", "train_words", "base_score", "score"]))

    kind = dict(docs.dtypes)[id_col]
    return texts.groupBy("block").cogroup(known.groupBy("block")).applyInArrow(
        score, f"id {kind}, held_out boolean, n_tokens long, n_known long, train_tokens long, train_words long, "
               "base_score double, score double").withColumnRenamed("id", id_col)
