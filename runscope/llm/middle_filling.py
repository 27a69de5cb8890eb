"""Moving the middle of documents to their end, so that a model learns to fill gaps.

A text is a row of units: words of letters, and single other characters. Two cuts
between units give a prefix, a middle and a suffix. Each batch is one Arrow
pipeline over all units of its texts at once, without a loop over texts.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from runscope.llm.chunks import slices, string_bytes
from runscope.session import ship_package

PREFIX, SUFFIX, MIDDLE = MARKS = "<P>", "<S>", "<M>"
SLICE_BYTES = 2 << 20
DRAW = T.ArrayType(T.LongType())
MOVED = T.StructType([T.StructField("n", T.LongType()), T.StructField("form", T.StringType()),
                      T.StructField("prefix_chars", T.LongType()), T.StructField("middle_chars", T.LongType()),
                      T.StructField("output", T.StringType())])


def units(texts: pa.Array) -> pa.ListArray:
    """Each text as a list of its units, which share the bytes of ``texts``."""
    ends, raw = string_bytes(texts)
    letter = (raw | 0x20) - np.uint8(ord("a")) < 26
    begins = (raw & 0xC0) != 0x80
    begins[1:] &= ~(letter[1:] & letter[:-1])
    begins[ends[:-1][ends[:-1] < len(raw)]] = True
    starts = np.flatnonzero(begins)
    offsets = np.append(starts, len(raw)).astype(np.int32)
    flat = pa.StringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(raw))
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(starts, ends).astype(np.int32)), flat)


def _rebuilt(flat: pa.Array, parents: np.ndarray, role: np.ndarray, count: int) -> pa.Array:
    """The units with ``role`` joined to one string for each of ``count`` texts."""
    ends = np.append(0, np.cumsum(np.bincount(parents[role], minlength=count)))
    return pc.binary_join(pa.ListArray.from_arrays(pa.array(ends, pa.int32()), flat.filter(pa.array(role))), "")


def _moved(texts: pa.Array, draws: np.ndarray, plain_percent: int, suffix_first_percent: int) -> pa.StructArray:
    lists = units(texts)
    n = pc.list_value_length(lists).to_numpy(zero_copy_only=False).astype(np.int64)
    marked = np.zeros(len(texts), bool)
    for mark in MARKS:
        marked |= pc.match_substring(texts, mark).to_numpy(zero_copy_only=False)
    plain = marked | (n == 0) | (draws[:, 2] % 100 >= 100 - plain_percent)
    suffix_first = draws[:, 3] % 100 < suffix_first_percent
    cuts = np.sort(draws[:, :2] % (n + 1)[:, None], axis=1)

    flat, parents = lists.flatten(), pc.list_parent_indices(lists).to_numpy()
    ordinal = np.arange(len(flat)) - (np.cumsum(n) - n)[parents]
    after_prefix, after_middle = ordinal >= cuts[parents, 0], ordinal >= cuts[parents, 1]
    prefix, middle, suffix = (_rebuilt(flat, parents, role, len(texts))
                              for role in (~after_prefix, after_prefix & ~after_middle, after_middle))
    join = lambda *parts: pc.binary_join_element_wise(*parts, "")
    output = pc.case_when(
        pa.StructArray.from_arrays([pa.array(plain), pa.array(suffix_first)], ["plain", "spm"]), texts,
        join(SUFFIX, suffix, PREFIX, prefix, MIDDLE, middle), join(PREFIX, prefix, SUFFIX, suffix, MIDDLE, middle))
    form = pa.array(np.where(plain, "plain", np.where(suffix_first, "spm", "psm")), pa.string())
    length = lambda part: pc.if_else(pa.array(plain), None, pc.utf8_length(part).cast(pa.int64()))
    return pa.StructArray.from_arrays([pa.array(n), form, length(prefix), length(middle), output], [f.name for f in MOVED])


def draws(key: Column, seed: int = 1) -> Column:
    """Four numbers below 2^32 from a digest of ``seed`` and ``key``: the same on every run and cluster."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))).cast("binary"), 256)
    return F.array(*[F.conv(F.substring(digest, 1 + 8 * i, 8), 16, 10).cast("long") for i in range(4)])


def middle_last(text: Column, key: Column, plain_percent: int = 10, suffix_first_percent: int = 20, seed: int = 1) -> Column:
    """A text with its middle moved behind its suffix, marked so that it can be undone.

    A struct: ``n`` (units), ``form``, ``prefix_chars`` and ``middle_chars`` (null if plain) and
    ``output``. Form ``psm`` is ``<P>`` prefix ``<S>`` suffix ``<M>`` middle, ``spm`` has the suffix with
    its mark first, and ``plain`` is the text itself: ``plain_percent`` of all texts, empty ones and
    those that hold one of the marks. The cuts follow from ``seed`` and ``key`` alone, so repeated
    rows give equal results. A null text counts as empty, a null key as an empty one. Python works on
    about 2 MB of texts at a time, or on one longer text.
    """
    @F.arrow_udf(MOVED)
    def move(texts: pa.Array, drawn: pa.Array) -> pa.Array:
        numbers, done, out = drawn.flatten().to_numpy().reshape(-1, 4), 0, []
        for part in slices(texts, SLICE_BYTES):
            out.append(_moved(part, numbers[done:done + len(part)], plain_percent, suffix_first_percent))
            done += len(part)
        return pa.concat_arrays(out) if out else pa.array([], move.returnType)

    ship_package(SparkSession.active())
    return move(text, draws(key, seed))


def original(output: Column, form: Column) -> Column:
    """The text that ``middle_last`` was given, from its ``output`` and ``form`` alone.

    A text with marks of its own is always plain. In any other no mark can arise where a part meets
    a mark, so splitting at the marks gives the parts back.
    """
    @F.arrow_udf(T.StringType())
    def restore(outputs: pa.Array, forms: pa.Array) -> pa.Array:
        moved = pc.not_equal(forms, "plain")
        parts = pc.split_pattern_regex(outputs.filter(moved), "<[PSM]>")
        first, second, middle = (pc.list_element(parts, i) for i in (1, 2, 3))
        suffix_first = pc.equal(forms.filter(moved), "spm")
        whole = pc.binary_join_element_wise(
            pc.if_else(suffix_first, second, first), middle, pc.if_else(suffix_first, first, second), "")
        return pc.replace_with_mask(outputs, moved, whole)

    return restore(output, form)
