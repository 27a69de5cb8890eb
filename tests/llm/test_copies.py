"""Exact and near copies of texts and vectors against brute force."""

import hashlib
import math
from collections import defaultdict

import numpy as np
import pytest

import corpus_pipeline
from runscope.llm import digest_index, groups, ngram_join, vector_join
from runscope.session import fresh_output_dir
from tests.llm.rows import COLUMNS, documents, near_copies


def smallest_reachable(nodes, linked):
    parent = {n: n for n in nodes}

    def root(n):
        while parent[n] != n:
            n = parent[n]
        return n
    for a, b in linked:
        a, b = root(a), root(b)
        parent[max(a, b)] = min(a, b)
    return {n: root(n) for n in nodes}


def test_the_largest_id_of_equal_texts_stays(spark):
    rows = documents()
    index = digest_index.DigestIndex(spark, fresh_output_dir(spark, "index"), buckets=4)
    same = defaultdict(list)
    for doc_id, text, *_ in rows:
        same[text or ""].append(doc_id)
    got = index.add(spark.createDataFrame(rows, COLUMNS)).collect()
    assert len(got) == len(rows)
    texts = {r[0]: r[1] or "" for r in rows}
    for r in got:
        ids = same[texts[r.doc_id]]
        assert (r.keep_id, r.group_size, r.kept) == (max(ids), len(ids), r.doc_id == max(ids))
        assert bytes(r.digest) == hashlib.sha256(texts[r.doc_id].encode()).digest()


def test_a_later_batch_keeps_only_texts_the_index_has_not_seen(spark):
    path = fresh_output_dir(spark, "index")
    first = digest_index.DigestIndex(spark, path, buckets=4)
    first.add(spark.createDataFrame([(1, "a"), (2, "b")], "doc_id long, text string"))
    again = digest_index.DigestIndex(spark, path, buckets=4)
    got = again.add(spark.createDataFrame([(3, "b"), (4, "c"), (4, "c")], "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.keep_id, r.kept) for r in got) == [(3, 2, False), (4, 4, False), (4, 4, True)]
    assert again.read().count() == 3
    assert again.add(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_one_row_of_each_text_stays_with_its_columns(spark):
    rows = [(1, "a", "x"), (2, "a", "y"), (2, "a", "y"), (3, "b", "z"), (3, "c", "z"), (None, None, "n"), (None, "", "n"), (4, "c", "w")]
    docs = groups.stored(spark, spark.createDataFrame(rows, "doc_id long, text string, digest string"), "documents")
    got = digest_index.deduplicated(spark, docs)
    assert got.columns == docs.columns
    assert sorted((r.doc_id or 0, r.text or "", r.digest) for r in got.collect()) == [(0, "", "n"), (2, "a", "y"), (3, "b", "z"), (4, "c", "w")]


def test_components_name_the_smallest_node(spark):
    edges = [(i, i + 1) for i in range(1, 30)] + [(50, 40), (41, 40), (7, 7), (60, 61), (60, 61)]
    got = dict(groups.components(spark, spark.createDataFrame(edges, "a long, b long")).collect())
    want = smallest_reachable({n for e in edges for n in e if e[0] != e[1]}, edges)
    assert got == want
    assert groups.components(spark, spark.createDataFrame([], "a long, b long")).count() == 0


@pytest.mark.parametrize("block", [1000, 3])
def test_near_copies_equal_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(ngram_join, "BLOCK_ROWS", block)
    rows = near_copies()
    sets = {}
    for i, text in rows:
        words = (text or "").lower().split()
        sets[i] = {tuple(words[j:j + 5]) for j in range(max(1, len(words) - 4))} if words else set()
    linked = [(a, b) for a in sets for b in sets if a < b and sets[a] | sets[b] and len(sets[a] & sets[b]) / len(sets[a] | sets[b]) >= 0.8]
    want = smallest_reachable(sets, linked)
    got = ngram_join.near_duplicates(spark, spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: (r.component_id, r.n_links, r.kept) for r in got} == {
        i: (want[i], sum(i in pair for pair in linked), want[i] == i) for i in sets}


def test_bands_reach_the_recall():
    bands, rows = ngram_join.choose_bands(0.8, 0.999)
    assert bands * rows <= ngram_join.MAX_HASHES and 1 - (1 - 0.8 ** rows) ** bands >= 0.999


def test_near_copies_of_an_empty_table(spark):
    assert ngram_join.near_duplicates(spark, spark.createDataFrame([], "doc_id long, text string")).count() == 0


@pytest.mark.parametrize("block", [4000, 7])
def test_vector_links_equal_brute_force(spark, monkeypatch, block):
    import random
    monkeypatch.setattr(vector_join, "BLOCK_ROWS", block)
    monkeypatch.setattr(vector_join, "LIST_ROWS", 10)
    pick = random.Random(2)
    rows = []
    for centre in ([pick.gauss(0, 1) for _ in range(8)] for _ in range(12)):
        rows += [(len(rows) + k, pick.choice([1, 2]), [x + pick.gauss(0, 0.25) for x in centre]) for k in range(10)]
    rows += [(200, 1, rows[0][2]), (201, 1, None), (202, 1, [0.0] * 8), (203, None, rows[0][2]), (204, 1, [math.nan] * 8),
             (205, 1, [None] * 8), (206, 2, [1e200] + [0.0] * 7), (207, 1, []), (208, 1, rows[0][2][:3])]
    sound = {i: (label, v) for i, label, v in rows if label and v and all(x is not None and math.isfinite(x) for x in v) and any(v)}

    def cosine(a, b):
        a, b = ([x / max(map(abs, v)) for x in v] for v in (a, b))
        return sum(x * y for x, y in zip(a, b)) / math.hypot(*a) / math.hypot(*b)
    linked = [(i, j) for i in sound for j in sound if i < j and sound[i][0] == sound[j][0] and len(sound[i][1]) == len(sound[j][1])
              and cosine(sound[i][1], sound[j][1]) >= 0.93]
    want = smallest_reachable([r[0] for r in rows], linked)
    got = vector_join.near_vectors(spark, spark.createDataFrame(rows, "vec_id long, label int, embedding array<double>")).collect()
    assert linked and {r.vec_id: (r.n_links, r.component_id, r.kept) for r in got} == {
        i: (sum(i in pair for pair in linked), want[i], want[i] == i) for i, _, _ in rows}


def test_a_vector_travels_once_for_each_block_it_probes():
    held = np.array([5, 0, 70, 5, 20])
    own = np.repeat(np.arange(5), held)
    probes = np.ones((100, 5), bool)
    probes[:5] = [True, False, False, False, False]
    vector, block, other = vector_join.Shelves(held, 4).pairs(own, np.linspace(0, 0.99, 100), probes)
    assert len(vector) == 5 + 95 * 4
    assert set(other[vector < 5]) == {0} and set(other[vector == 50]) == {0, 1, 2, 3}
    assert max(np.bincount(block[block == other])) <= 40


def test_near_copies_with_the_same_id_leave_one(spark):
    words = [f"w{i}" for i in range(100)]
    rows = [(i, " ".join([*words, last])) for i in (7, None) for last in ("one", "two")]
    rows += [(7, "something else entirely is written here")]
    docs = groups.stored(spark, spark.createDataFrame(rows, "doc_id long, text string"), "documents")
    kept = corpus_pipeline.distinct_contents(spark, docs, "").collect()
    assert len(kept) == 2 and (7, rows[-1][1]) in map(tuple, kept)
