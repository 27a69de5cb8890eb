"""The filter audit against applying the filters one after another."""

import re
from collections import Counter
from itertools import permutations
from math import factorial

from runscope.llm import filter_audit
from tests.llm.rows import COLUMNS, documents

LABELS = "doc_id long, quality int, toxic int, text string"


def brute_force(docs, labels):
    """Every order, filter after filter, document after document."""
    good = {i for i, q, *_ in labels if q == 1 and i is not None}
    toxic = {i for i, _, t, *_ in labels if t == 1 and i is not None}
    smallest = {}
    for i, text, *_ in docs:
        if i is not None:
            smallest[text or ""] = min(i, smallest.get(text or "", i))
    fails = []
    for i, text, lang, *_ in docs:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        bad = {"A": len(words) < 100, "B": 100 * len(set(words)) < 80 * len(words),
               "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text), "D": bool(re.search(r"[#$%&*|]", text)),
               "E": i is not None and smallest[text] < i}
        fails.append((i, lang or "", {f for f, b in bad.items() if b}))
    rows, shares = {}, Counter()
    for part in {p for _, p, _ in fails}:
        for order in permutations("ABCDE"):
            left = [(i, f) for i, p, f in fails if p == part]
            everything = left
            for step, letter in enumerate(order, 1):
                out = [(i, f) for i, f in left if letter in f]
                left = [(i, f) for i, f in left if letter not in f]
                shares[part, letter] += len(out)
                rows[part, "".join(order), step] = (
                    len(left), len(out), sum(letter in f for _, f in everything) - len(out),
                    sum(f == {letter} for _, f in everything), sum(i in good for i, _ in out), sum(i in toxic for i, _ in out))
    return {k: (*v, shares[k[0], k[1][k[2] - 1]]) for k, v in rows.items()}


def test_every_order_equals_filtering_step_by_step(spark):
    docs = [(i, t, ["en", None, "", "de"][i % 4], *rest) for i, t, _, *rest in documents(60)]
    docs += [(900, "A B C " * 50, "de", None, 0, ""), (901, "costs $5 " + "word " * 120, "en", None, 0, ""), (3, None, "xx", None, 0, "")]
    docs += [docs[0], docs[0], (None, docs[0][1], "en", None, 0, ""), (None, None, None, None, None, None)]
    docs += [(1000 + i, " ".join(f"w{j}" for j in range(150)), "en", None, 0, "") for i in range(30)]
    labels = [(i * 3, i % 2, int(i % 5 == 0), "clash") for i in range(50)] + [(0, 1, None, ""), (0, 1, 1, ""), (1001, 1, 1, ""), (None, 1, 1, "")]
    got = filter_audit.filter_interactions(spark, spark.createDataFrame(docs, COLUMNS).repartition(3), spark.createDataFrame(labels, LABELS))
    want = brute_force(docs, labels)
    rows = got.collect()
    assert len(rows) == len(want) == 600 * 4
    assert {(r.part, r.filter_order, r.step): tuple(r)[3:] for r in rows} == want


def test_shapley_factors_follow_the_orders():
    for n in range(1, 6):
        for i, factors in enumerate(filter_audit.shapley_coefficients(n)):
            for s, factor in enumerate(factors):
                size = s.bit_count()
                # A coalition comes just before, or just after, filter i in so many orders.
                want = factorial(size - 1) * factorial(n - size) if s >> i & 1 else -factorial(size) * factorial(n - size - 1)
                assert factor == want or s == 0 and factor == 0


def test_an_empty_corpus_gives_no_rows(spark):
    assert filter_audit.filter_interactions(spark, spark.createDataFrame([], COLUMNS), spark.createDataFrame([], LABELS)).count() == 0
