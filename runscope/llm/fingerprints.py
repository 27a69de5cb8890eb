"""Similarity digests of documents: their least probable passages, kept in chained Bloom filters.

Every window of ``WINDOW`` bytes has an entropy. How often each entropy occurs in the whole
corpus says how improbable a window is, and a window that is the most improbable one of enough
neighbourhoods becomes a feature. Features go into a chain of small Bloom filters, a new one
whenever the last is full. So a digest grows with its text, and two digests tell without the
texts how much of the smaller one is found in the other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from runscope.llm.chunks import slices, string_bytes
from runscope.llm.groups import with_next
from runscope.session import ship_package

WINDOW = 16          # bytes of a feature
NEIGHBOURS = 32      # windows among which the most improbable one is sought
POPULAR = 8          # neighbourhoods that a window must win
FILTER_BITS = 1024
FEATURE_BITS = 4     # bits set by each feature
FILTER_FEATURES = 64
LEVELS = 1000        # steps of the entropy scale
BLOCK = 1 << 18      # bytes worked on at a time

_GAP = 2 * max(WINDOW, NEIGHBOURS)
_PLACES = 1 << (BLOCK + 2 * _GAP).bit_length()
_COUNTS = np.arange(WINDOW + 1)
# c * log2(c) in whole numbers, so that a window's entropy doesn't depend on what came before it.
_PARTS = np.round(_COUNTS * np.log2(np.maximum(_COUNTS, 1)) * 2 ** 20).astype(np.int64)
_GAIN = np.append(np.diff(_PARTS), 0)


def entropy_levels(raw: np.ndarray) -> np.ndarray:
    """Entropy of every window of ``raw``, from 0 (one byte repeated) to ``LEVELS`` (all different)."""
    earlier, later = np.zeros((2, len(raw)), np.uint8)
    for lag in range(1, WINDOW):
        same = (raw[lag:] == raw[:-lag]).view(np.uint8)
        earlier[lag:] += same
        later[:-lag] += same
    # A window that moves on by one byte loses its first and gains the one after it.
    first = _PARTS[np.bincount(raw[:WINDOW], minlength=1)].sum()
    parts = np.cumsum(np.append(first, _GAIN[earlier[WINDOW:]] - _GAIN[later[:-WINDOW]]))
    return LEVELS - (parts * (LEVELS / _PARTS[WINDOW])).astype(np.int32)


def _spread(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bytes of all texts with gaps around them, the first window of each text and the end of its windows.

    The gaps are wide enough that no window and no neighbourhood knows the text next to it. A text
    shorter than a window has one window, filled up with zeros.
    """
    gap, ends = bytes(_GAP), string_bytes(texts)[0]
    sizes, starts = np.diff(ends), ends[:-1] + _GAP * np.arange(1, len(texts) + 1)
    spread = np.frombuffer(gap.join([b"", *texts.cast(pa.binary()).to_pylist(), b""]), np.uint8)
    return spread, starts, starts + np.where(sizes > 0, np.maximum(sizes - WINDOW + 1, 1), 0)


def _windows(texts: pa.Array) -> Iterator[tuple[np.ndarray, int, int, np.ndarray, np.ndarray]]:
    """Blocks of windows: the bytes of all texts, a block's begin and end, and the levels and validity around it."""
    spread, starts, stops = _spread(texts)
    inside = np.zeros(len(spread) + 1, np.int8)
    np.add.at(inside, starts, 1)
    np.subtract.at(inside, stops, 1)
    inside = np.cumsum(inside[:-1], dtype=np.int8).view(bool)
    for begin in range(_GAP // 2, len(spread) - _GAP // 2, BLOCK):
        end = min(begin + BLOCK, len(spread) - _GAP // 2)
        around = slice(begin - NEIGHBOURS + 1, min(end + NEIGHBOURS - 1, len(spread) - WINDOW + 1))
        yield spread, begin, end, entropy_levels(spread[around.start:around.stop + WINDOW - 1]), inside[around]


def entropy_ranks(spark: SparkSession, docs: DataFrame, text_col: str = "text") -> np.ndarray:
    """For each entropy level its place from the rarest to the most frequent in all texts."""
    ship_package(spark)

    def counted(batches):
        for batch in batches:
            total = np.zeros(LEVELS + 1, np.int64)
            for part in slices(batch.column(0), BLOCK):
                for _, begin, end, levels, inside in _windows(part):
                    own = slice(NEIGHBOURS - 1, NEIGHBOURS - 1 + end - begin)
                    total += np.bincount(levels[own][inside[own][:len(levels[own])]], minlength=LEVELS + 1)
            found = np.flatnonzero(total)
            yield pa.record_batch([pa.array(found, pa.int32()), pa.array(total[found])], ["level", "n"])

    rows = (docs.select(F.col(text_col).cast("string")).mapInArrow(counted, "level int, n long")
            .groupBy("level").agg(F.sum("n").alias("n")).collect())
    counts = np.zeros(LEVELS + 1, np.int64)
    for level, n in rows:
        counts[level] = n
    ranks = np.empty(LEVELS + 1, np.int32)
    ranks[np.argsort(counts, kind="stable")] = np.arange(LEVELS + 1)
    return ranks


def _features(texts: pa.Array, ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(text, 64-bit hash) of every feature, in the order of the texts."""
    places, hashes = [], []
    for spread, begin, end, levels, inside in _windows(texts):
        best = np.where(inside[:len(levels)], ranks[levels], LEVELS + 1).astype(np.int32) * _PLACES + np.arange(len(levels), dtype=np.int32)
        width = 1
        while width < NEIGHBOURS:
            step = min(width, NEIGHBOURS - width)
            best = np.minimum(best[:-step], best[step:])
            width += step
        winners = best[best < (LEVELS + 1) * _PLACES] % _PLACES
        at = np.flatnonzero(np.bincount(winners) >= POPULAR) + begin - NEIGHBOURS + 1
        at = at[(at >= begin) & (at < end)]
        words = np.lib.stride_tricks.sliding_window_view(spread, WINDOW)[at].view("<u8")
        mixed = np.zeros(len(at), np.uint64)
        for word in words.T:
            mixed = (mixed ^ word) * np.uint64(0x9E3779B97F4A7C15)
            mixed ^= mixed >> np.uint64(32)
        places.append(at)
        hashes.append(mixed)
    starts = _spread(texts)[1]
    return np.searchsorted(starts, np.concatenate(places), side="right") - 1, np.concatenate(hashes)


def digests(texts: pa.Array, ranks: np.ndarray) -> list[bytes]:
    """The filters of each text, one after another; none for an empty text."""
    out = []
    for part in slices(texts, BLOCK):
        owner, hashes = _features(part, ranks)
        # A repeated passage counts once.
        order = np.lexsort((np.arange(len(owner)), hashes, owner))
        new = np.ones(len(owner), bool)
        new[order[1:]] = (hashes[order[1:]] != hashes[order[:-1]]) | (owner[order[1:]] != owner[order[:-1]])
        owner, hashes = owner[new], hashes[new]
        features = np.bincount(owner, minlength=len(part))
        chain = -(-features // FILTER_FEATURES)
        first = np.cumsum(chain) - chain
        place = first[owner] + (np.arange(len(owner)) - (np.cumsum(features) - features)[owner]) // FILTER_FEATURES
        bits = np.zeros((chain.sum(), FILTER_BITS), bool)
        for i in range(FEATURE_BITS):
            bits[place, (hashes >> np.uint64(12 * i + 8)) % np.uint64(FILTER_BITS)] = True
        data, size = np.packbits(bits, axis=1).tobytes(), FILTER_BITS // 8
        out += [data[a * size:(a + n) * size] for a, n in zip(first.tolist(), chain.tolist())]
    return out


def likeness(a: bytes, b: bytes) -> float:
    """How much of the smaller digest is found in the other, from 0 to 1; 1 for equal ones.

    Each filter of the smaller digest is held against all of the other. The bits that it shares with
    the best of them, less those shared by chance, are divided by the most that it could share.
    """
    if a == b:
        return 1.0
    if not a or not b:
        return 0.0
    few, many = (np.frombuffer(x, "<u8").reshape(-1, FILTER_BITS // 64) for x in (a, b))
    few_set, many_set = (np.bitwise_count(x).sum(axis=1, dtype=np.int64) for x in (few, many))
    if (few_set.sum(), a) > (many_set.sum(), b):
        few, many, few_set, many_set = many, few, many_set, few_set
    shared = 0.0
    for bits, n in zip(few, few_set):
        both = np.bitwise_count(many & bits).sum(axis=1, dtype=np.int64)
        chance = n * many_set / FILTER_BITS
        shared += n * max(0.0, ((both - chance) / (n - chance)).max())
    return float(min(1.0, shared / few_set.sum()))


def fingerprint(text: Column, ranks: np.ndarray) -> Column:
    """The digest of a text as binary, by ``ranks`` of ``entropy_ranks``; a null text counts as empty."""
    @F.arrow_udf(T.BinaryType())
    def build(texts: pa.Array) -> pa.Array:
        return pa.array(digests(texts, ranks), pa.binary())

    return build(text)


def similarity(a: Column, b: Column) -> Column:
    """``likeness`` of two digests."""
    @F.arrow_udf(T.DoubleType())
    def compare(left: pa.Array, right: pa.Array) -> pa.Array:
        return pa.array(map(likeness, left.to_pylist(), right.to_pylist()), pa.float64(), size=len(left))

    return compare(a, b)


def half_replaced(text: Column, other: Column) -> Column:
    """``text`` with its second half replaced by the beginning of ``other``, in code points."""
    half = F.floor(F.length(text) / 2).cast("int")
    return F.concat(F.substring(text, 1, F.length(text) - half), F.substring(other, 1, half))


def edit_resistance(spark: SparkSession, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """How well digests know a text again after half of it was replaced, and tell it from another.

    The new half is the beginning of the next document by ``id_col``; after the last comes the first.
    Returns ``id_col``, ``text`` and ``edited``, their digests ``digest`` and ``edited_digest``,
    ``near_edited`` and ``near_next`` (likeness to the edited text's and the next document's digest).

    A null text counts as empty. Rows without an id come first, and rows of one id follow each other
    by text. A document alone in its table is its own next one. An empty table gives no rows.
    """
    ranks = entropy_ranks(spark, docs, text_col)
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    rows = with_next(spark, rows.withColumn("digest", fingerprint(F.col("text"), ranks)), "id", ["text", "digest"])
    edited = (rows.select("id", "text", half_replaced(F.col("text"), F.col("next_text")).alias("edited"), "digest", "next_digest")
              .withColumn("edited_digest", fingerprint(F.col("edited"), ranks)))
    return edited.select(F.col("id").alias(id_col), "text", "edited", "digest", "edited_digest",
                         similarity(F.col("digest"), F.col("edited_digest")).alias("near_edited"),
                         similarity(F.col("digest"), F.col("next_digest")).alias("near_next"))
