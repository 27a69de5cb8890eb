"""Token counts of whole texts for a byte-level BPE vocabulary.

Most pieces of a text are vocabulary strings that encode alone as one token.
Which ones do is proved once, by merging every vocabulary string from its
bytes. Those pieces are counted by a set lookup; only the rest is merged.
"""

from __future__ import annotations

import heapq
import json

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from runscope.llm.chunks import SPLIT_PATTERN, BoundedCache, distinct_chunks, slices
from runscope.session import ship_package


def byte_letters() -> list[str]:
    """The letter that stands for each byte in byte-level vocabulary files.

    Visible Latin-1 bytes stand for themselves; the others take the code points
    from 256 upwards, in order.
    """
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(256, 512))
    return [chr(b if b in visible else next(spare)) for b in range(256)]


def merged_length(symbols: list[int], merges: dict[int, tuple[int, int]]) -> int:
    """Number of tokens left after merging, lowest rank first and leftmost on ties."""
    n = len(symbols)
    after, before = list(range(1, n + 1)), list(range(-1, n - 1))
    queue = [(m[0], i) for i in range(n - 1) if (m := merges.get(symbols[i] << 20 | symbols[i + 1]))]
    heapq.heapify(queue)
    left = n
    while queue:
        rank, i = heapq.heappop(queue)
        j = after[i]
        if symbols[i] < 0 or j >= n:
            continue
        found = merges.get(symbols[i] << 20 | symbols[j])
        if not found or found[0] != rank:
            continue
        symbols[i], symbols[j] = found[1], -1
        left -= 1
        after[i] = k = after[j]
        if k < n:
            before[k] = i
            if m := merges.get(symbols[i] << 20 | symbols[k]):
                heapq.heappush(queue, (m[0], i))
        if (h := before[i]) >= 0 and (m := merges.get(symbols[h] << 20 | symbols[i])):
            heapq.heappush(queue, (m[0], h))
    return left


class TokenCounter:
    """Counts tokens by a vocabulary given as the text of its JSON file."""

    def __init__(self, vocabulary_json: str):
        spec = json.loads(vocabulary_json)
        ids = spec["model"]["vocab"]
        self.special = tuple(t["content"] for t in spec["added_tokens"])
        letters = byte_letters()
        self.byte_ids = [ids[x] for x in letters]
        self.merges = {}
        for rank, pair in enumerate(spec["model"]["merges"]):
            a, b = pair.split(" ") if isinstance(pair, str) else pair
            self.merges[ids[a] << 20 | ids[b]] = (rank, ids[a + b])
        to_byte = {x: b for b, x in enumerate(letters)}
        self.single = set()
        for string in ids:
            if string in self.special:
                continue
            raw = bytes(to_byte[x] for x in string)
            if merged_length([self.byte_ids[b] for b in raw], self.merges) == 1:
                self.single.add(raw.decode("utf-8", "replace"))
        self._prepare()

    def _prepare(self):
        self.pieces = regex.compile(SPLIT_PATTERN).findall
        self.at_special = regex.compile("|".join(map(regex.escape, self.special)) or r"(?!)")
        self.merged = BoundedCache(self._merge)

    def __getstate__(self):
        return {k: self.__dict__[k] for k in ("special", "byte_ids", "merges", "single")}

    def __setstate__(self, state):
        self.__dict__.update(state)
        self._prepare()

    def _merge(self, piece: str) -> int:
        return merged_length([self.byte_ids[b] for b in piece.encode()], self.merges)

    def count(self, text: str) -> int:
        """Tokens of one text; a special string inside it is one token."""
        parts = self.at_special.split(text) if self.special else [text]
        total = len(parts) - 1
        for part in parts:
            for piece in self.pieces(part):
                total += 1 if piece in self.single else self.merged[piece]
        return total

    def count_all(self, texts: pa.Array) -> pa.Array:
        out = [np.empty(0, np.int64)]
        for part in slices(texts):
            first, numbers, chunks = distinct_chunks(part, self.special)
            counts = np.fromiter(map(self.count, chunks), np.int64, len(chunks))
            out.append(np.add.reduceat(counts[numbers], first))
        return pa.array(np.concatenate(out))


def token_count(spark: SparkSession, text: Column, vocabulary_path: str) -> Column:
    """Number of tokens of each text as a long, never null; a null text has none.

    Whole texts are counted, whatever their length, without begin or end tokens.
    """
    ship_package(spark)
    with open(vocabulary_path, encoding="utf-8") as f:
        counter = spark.sparkContext.broadcast(TokenCounter(f.read()))

    @F.arrow_udf(T.LongType())
    def count(texts: pa.Array) -> pa.Array:
        return counter.value.count_all(texts)

    return count(text)
