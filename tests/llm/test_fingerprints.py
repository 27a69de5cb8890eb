"""Similarity digests against slow counting, on copies, edits and odd texts."""

import hashlib
import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from runscope.llm import fingerprints, groups, jobs
from tests.llm.rows import COLUMNS, documents

RANKS = np.arange(fingerprints.LEVELS + 1, dtype=np.int32)


def test_entropies_equal_counting_each_window():
    pick = random.Random(4)
    raw = bytes(pick.choices(b"aaaabcdefg \n", k=400)) + b"z" * 60
    levels = fingerprints.entropy_levels(np.frombuffer(raw, np.uint8))
    size = fingerprints.WINDOW
    assert len(levels) == len(raw) - size + 1
    for at, level in enumerate(levels):
        entropy = -sum(c / size * math.log2(c / size) for c in Counter(raw[at:at + size]).values())
        assert abs(level - 1000 * entropy / math.log2(size)) <= 1


def test_a_digest_knows_nothing_of_other_texts_or_blocks(monkeypatch):
    texts = [t or "" for _, t, *_ in documents()]
    alone = [fingerprints.digests(pa.array([t]), RANKS)[0] for t in texts]
    assert fingerprints.digests(pa.array(texts), RANKS) == alone
    monkeypatch.setattr(fingerprints, "BLOCK", 1000)
    assert fingerprints.digests(pa.array(texts), RANKS) == alone
    assert all(bool(d) == bool(t) for t, d in zip(texts, alone))


def test_likeness_follows_the_shared_part():
    pick = random.Random(9)
    words = lambda n: " ".join("".join(pick.choices("abcdefghijklmnop", k=6)) for _ in range(n))
    base = words(600)
    size = len(base)
    for kept in (0.0, 0.25, 0.5, 0.75, 1.0):
        other = base[:int(size * kept)] + words(600)[int(size * kept):]
        a, b = fingerprints.digests(pa.array([base, other]), RANKS)
        assert fingerprints.likeness(a, b) == fingerprints.likeness(b, a) == pytest.approx(kept, abs=0.12)
    assert fingerprints.likeness(b"", b"") == 1.0 and fingerprints.likeness(b"", a) == 0.0


def test_the_next_row_is_found_across_ranges(spark):
    rows = [(i * 7 % 1000, f"text {i}") for i in range(1000)] + [(None, "none"), (5, "again"), (5, "again")]
    got = groups.with_next(spark, spark.createDataFrame(rows, "id long, text string").repartition(5), "id", ["text"]).collect()
    order = sorted(rows, key=lambda r: (r[0] is not None, r))
    assert sorted((r.id is not None, r.id, r.text, r.next_text) for r in got if r.id is not None) == sorted(
        (True, *a, b[1]) for a, b in zip(order[1:], order[2:] + order[:1]))
    assert [r.next_text for r in got if r.id is None] == [order[1][1]]


def test_edited_texts_and_their_likeness(spark, tmp_path):
    docs = documents(300)
    spark.createDataFrame(docs, COLUMNS).repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    rows = {r.doc_id: r for r in jobs.document_fingerprints(spark, str(tmp_path)).collect()}
    texts = [t or "" for _, t, *_ in docs]
    assert len(rows) == len(docs)
    same = {}
    for (i, *_), text, other in zip(docs, texts, texts[1:] + texts[:1]):
        half = len(text) // 2
        edited = text[:len(text) - half] + other[:half]
        assert rows[i].n_chars == len(text)
        assert rows[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert same.setdefault(text, rows[i].fingerprint) == rows[i].fingerprint
        assert 0 <= rows[i].near_edited <= 1 and 0 <= rows[i].near_next <= 1
        assert text != other or rows[i].near_next == 1
        assert text != edited or rows[i].near_edited == 1


def test_an_empty_table_and_a_single_document(spark):
    assert fingerprints.edit_resistance(spark, spark.createDataFrame([], COLUMNS)).count() == 0
    [row] = fingerprints.edit_resistance(spark, spark.createDataFrame([(1, "abcd", "", "", 0, "")], COLUMNS)).collect()
    assert (row.edited, row.near_next) == ("abab", 1.0)
