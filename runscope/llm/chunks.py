"""Cutting batches of texts into chunks that repeat, so that Python looks at each once.

A byte-level split pattern never lets a piece run past a single space that is
followed by a visible character. Cutting there is therefore exact, Arrow does it
in C++, and the few distinct chunks of a batch stand for its millions of words.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The split pattern of the public byte-level vocabularies.
SPLIT_PATTERN = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+"""
                 r"""| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
SLICE_BYTES = 16 << 20
CACHE_ENTRIES = 600_000

_SPACE_RUN = (r" [\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}"
              r"\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]")
_BEFORE_WORD = re.compile(r" (?=\S)")


def slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Consecutive parts of ``texts`` of about ``max_bytes`` each; null becomes empty."""
    texts = pc.fill_null(texts, "")
    ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64))
    start = 0
    while start < len(texts):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + max_bytes, side="right")))
        yield texts.slice(start, stop - start)
        start = stop


def string_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Where each text ends in the bytes of all (one offset more than texts, from 0), and those bytes, uncopied."""
    _, offsets, data = texts.buffers()
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    ends = np.frombuffer(offsets, kind)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    return ends - ends[0], np.frombuffer(data or b"", np.uint8)[ends[0]:ends[-1]]


def distinct_chunks(texts: pa.Array, whole: tuple[str, ...] = ()) -> tuple[np.ndarray, np.ndarray, list[str]]:
    """(first chunk of each text, chunk number of each position, distinct chunks).

    Chunks carry their leading space. A text that holds one of the strings in
    ``whole`` stays one chunk.
    """
    odd = pc.match_substring_regex(texts, _SPACE_RUN)
    for string in whole:
        odd = pc.or_(odd, pc.match_substring(texts, string))
    odd = odd.to_numpy(zero_copy_only=False)
    lists = pc.split_pattern(texts.filter(pa.array(~odd)), " ")
    if odd.any():
        rest = [[t] if any(s in t for s in whole) else _BEFORE_WORD.split(t)
                for t in texts.filter(pa.array(odd)).to_pylist()]
        order = np.empty(len(texts), np.int64)
        order[np.concatenate([np.flatnonzero(~odd), np.flatnonzero(odd)])] = np.arange(len(texts))
        lists = pa.concat_arrays([lists, pa.array(rest, lists.type)]).take(pa.array(order))
    sizes = pc.list_value_length(lists).to_numpy(zero_copy_only=False).astype(np.int64)
    first = np.cumsum(sizes) - sizes
    flat = lists.flatten()
    later, opening = flat.dictionary_encode(), flat.take(pa.array(first)).dictionary_encode()
    numbers = later.indices.to_numpy().astype(np.int64)
    numbers[first] = opening.indices.to_numpy() + len(later.dictionary)
    chunks = [" " + c for c in later.dictionary.to_pylist()] + opening.dictionary.to_pylist()
    return first, numbers, chunks


class BoundedCache(dict):
    """A memo of ``compute`` that starts anew when it has ``CACHE_ENTRIES`` entries."""

    def __init__(self, compute):
        super().__init__()
        self.compute = compute

    def __missing__(self, key):
        value = self.compute(key)
        if len(key) <= 64:
            if len(self) >= CACHE_ENTRIES:
                self.clear()
            self[key] = value
        return value


def squeeze(numbers: np.ndarray) -> bytes:
    """Numbers as bytes sorted by significance, compressed: small, sorted and repeated ones shrink most."""
    raw = np.ascontiguousarray(numbers)
    planes = np.ascontiguousarray(raw.view(np.uint8).reshape(-1, raw.dtype.itemsize).T)
    return len(raw).to_bytes(8, "little") + pa.compress(planes.tobytes(), codec="zstd", asbytes=True)


def expand(data: bytes, dtype) -> np.ndarray:
    """The numbers that ``squeeze`` was given."""
    n, width = int.from_bytes(data[:8], "little"), np.dtype(dtype).itemsize
    planes = np.frombuffer(pa.decompress(data[8:], n * width, codec="zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(width, n).T).view(dtype).ravel()
