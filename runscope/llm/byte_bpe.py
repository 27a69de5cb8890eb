"""Byte-level BPE encoding and decoding with a table of ranked byte strings.

Each piece of the split pattern is merged with a segment tree over its byte
positions. A leaf holds the rank of the pair that starts there, the root the
leftmost lowest one, so a merge costs a few logarithmic point updates even in a
piece of a million bytes.
"""

from __future__ import annotations

import base64

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from runscope.llm.chunks import SPLIT_PATTERN, BoundedCache, distinct_chunks, slices
from runscope.session import ship_package

NO_PAIR = 1 << 62


def merge_bytes(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Ids of one piece: lowest-ranked neighbours merge first, leftmost on ties."""
    if (known := ranks.get(piece)) is not None:
        return [known]
    n = len(piece)
    width = 1 << (n - 1).bit_length()
    after, before = list(range(1, n + 2)), list(range(-1, n))
    # Rank and position in one number, so that min() finds the leftmost lowest.
    tree = [NO_PAIR] * (2 * width)
    for i in range(n - 1):
        if (rank := ranks.get(piece[i:i + 2])) is not None:
            tree[width + i] = rank * width + i
    for node in range(width - 1, 0, -1):
        a, b = tree[2 * node], tree[2 * node + 1]
        tree[node] = a if a < b else b

    def update(i: int, value: int) -> None:
        node = width + i
        tree[node] = value
        while node > 1:
            a, b = tree[node], tree[node ^ 1]
            node >>= 1
            low = a if a < b else b
            if tree[node] == low:
                return
            tree[node] = low

    def pair(i: int) -> int:
        j = after[i]
        if j >= n or (rank := ranks.get(piece[i:after[j]])) is None:
            return NO_PAIR
        return rank * width + i

    while tree[1] != NO_PAIR:
        i = tree[1] % width
        j = after[i]
        after[i] = k = after[j]
        before[k] = i
        update(j, NO_PAIR)
        update(i, pair(i))
        if (h := before[i]) >= 0:
            update(h, pair(h))
    ids, i = [], 0
    while i < n:
        ids.append(ranks[piece[i:after[i]]])
        i = after[i]
    return ids


def read_ranks(path: str) -> dict[bytes, int]:
    """Ranks from a file with one base64 byte string and its rank on each line."""
    with open(path, "rb") as f:
        return {base64.b64decode(a): int(b) for a, b in (line.split() for line in f if line.strip())}


class ByteBpe:
    """Encodes and decodes Arrow batches by one table of ranks."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self._prepare()

    def _prepare(self):
        self.pieces = regex.compile(SPLIT_PATTERN).findall
        self.merged = BoundedCache(lambda piece: merge_bytes(piece.encode(), self.ranks))
        strings = [None] * (max(self.ranks.values()) + 1)
        for string, i in self.ranks.items():
            strings[i] = string
        self.strings = pa.array(strings, pa.binary())

    def __getstate__(self):
        return self.ranks

    def __setstate__(self, ranks):
        self.__init__(ranks)

    def encode(self, text: str) -> list[int]:
        return [i for piece in self.pieces(text) for i in self.merged[piece]]

    def encode_all(self, texts: pa.Array) -> pa.Array:
        """A list of ids for each text."""
        out = []
        for part in slices(texts):
            first, numbers, chunks = distinct_chunks(part)
            ids = pa.array(map(self.encode, chunks), pa.list_(pa.int32()), size=len(chunks))
            ids = ids.take(pa.array(numbers))
            # Lists of chunks side by side: a text's ids end where its last chunk ends.
            offsets = ids.offsets.to_numpy()[np.append(first, len(numbers))]
            out.append(pa.ListArray.from_arrays(pa.array(offsets), ids.values))
        return pa.concat_arrays(out) if out else pa.array([], pa.list_(pa.int32()))

    def decode_all(self, ids: pa.Array) -> pa.Array:
        """The bytes that each list of ids stands for."""
        flat = self.strings.take(ids.flatten())
        ends = np.append(0, np.cumsum(pa.compute.list_value_length(ids).to_numpy(zero_copy_only=False)))
        offsets = flat.cast(pa.large_binary()).buffers()[1]
        starts = np.frombuffer(offsets, np.int64)[ends.astype(np.int64)] if len(flat) else np.zeros(len(ends), np.int64)
        data = flat.buffers()[2] or pa.py_buffer(b"")
        return pa.Array.from_buffers(pa.large_binary(), len(ids), [None, pa.py_buffer(starts.tobytes()), data]).cast(pa.binary())


def encoded(spark: SparkSession, text: Column, ranks_path: str) -> Column:
    """``ids`` (array of int) and ``decoded`` (the bytes those ids give back) of each text.

    Whole texts are encoded without special tokens: a string such as an
    end-of-text mark is plain text. A null text counts as empty: no ids, no bytes.
    """
    ship_package(spark)
    bpe = spark.sparkContext.broadcast(ByteBpe(read_ranks(ranks_path)))
    kind = T.StructType([T.StructField("ids", T.ArrayType(T.IntegerType(), False), False),
                         T.StructField("decoded", T.BinaryType(), False)])

    @F.arrow_udf(kind)
    def encode(texts: pa.Array) -> pa.Array:
        ids = bpe.value.encode_all(texts)
        return pa.StructArray.from_arrays([ids, bpe.value.decode_all(ids)], ["ids", "decoded"])

    return encode(text)
