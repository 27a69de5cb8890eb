"""Language model, quality rules, personal data and secrets on small made-up texts."""

import math
import random
import re
from collections import Counter

import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark.sql import functions as F

from runscope.llm import backoff_model, personal_data, quality_rules, secret_findings
from tests.llm.rows import COLUMNS, documents


@pytest.mark.parametrize("order", [2, 3])
def test_scores_equal_a_direct_evaluation_and_contexts_sum_to_one(spark, monkeypatch, order):
    monkeypatch.setattr(backoff_model, "BLOCK_BYTES", 2000)
    rows = documents()
    held = {r[0]: r[0] % 7 == 0 for r in rows}
    tokens = {r[0]: [*re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), r[1] or "")), 0] for r in rows}
    # What each token follows: up to ``order - 1`` tokens, the first of them the beginning (1) of the text.
    steps = lambda t: [(tuple([1, *t][max(0, i + 2 - order):i + 1]), w) for i, w in enumerate(t)]
    ones = Counter(w for i, t in tokens.items() if not held[i] for w in t)
    grams = {k: Counter((h[1 - k:], w) for i, t in tokens.items() if not held[i] for h, w in steps(t)) for k in range(2, order + 1)}
    total, words = sum(ones.values()), len(ones)
    cut = {k: backoff_model.discounts([Counter(c.values())[r] for r in range(1, 7)]) for k, c in {1: ones, **grams}.items()}
    keep = lambda k, c: c * (cut[k][c] if c <= backoff_model.MAX_DISCOUNTED else 1)
    freed = total - sum(keep(1, c) for c in ones.values())
    seen = {}
    for k, counts in grams.items():
        for (h, w), c in counts.items():
            seen.setdefault((k, h), {})[w] = c
    below = {}

    def p(h, w, k=order):
        if k == 1:
            return keep(1, ones[w]) / total if w in ones else freed / total
        after = seen.get((k, h[1 - k:]))
        if not after:
            return p(h, w, k - 1)
        n, kept = sum(after.values()), sum(keep(k, c) for c in after.values())
        n += kept >= n - 1e-9
        if w in after:
            return keep(k, after[w]) / n
        if (k, h[1 - k:]) not in below:
            below[k, h[1 - k:]] = sum(p(h, v, k - 1) for v in after)
        return (1 - kept / n) * p(h, w, k - 1) / (1 - below[k, h[1 - k:]])
    for k, h in [x for x in seen if x[0] == order][:6]:
        assert sum(p(h, w) for w in [*ones, "no such word"]) == pytest.approx(1)
    got = backoff_model.scored(spark, spark.createDataFrame(rows, COLUMNS).repartition(3), F.col("doc_id") % 7 == 0, order).collect()
    assert len(got) == len(rows)
    for r in got:
        t = tokens[r.doc_id]
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (held[r.doc_id], len(t), sum(w in ones for w in t), total)
        assert r.base_score == pytest.approx(sum(math.log10((ones[w] + 1) / (total + words + 1)) for w in t))
        assert r.score == pytest.approx(sum(math.log10(p(h, w)) for h, w in steps(t)))


def test_scores_without_rows_or_without_training_rows(spark):
    none = spark.createDataFrame([], COLUMNS)
    assert backoff_model.scored(spark, none, F.lit(False)).count() == 0
    row = backoff_model.scored(spark, spark.createDataFrame([(1, "a b")], "doc_id long, text string"), F.lit(True)).first()
    assert (row.n_tokens, row.n_known, row.train_tokens) == (3, 0, 0) and math.isfinite(row.score)


def test_quality_rules_separate_held_out_texts(spark):
    # Made-up labels: sentences are good, a word repeated over and over isn't.
    pick = random.Random(4)
    word = lambda: "".join(pick.choices("aeioudstrn", k=pick.randint(2, 8)))
    good = lambda: " ".join(word() for _ in range(50)).capitalize() + "."
    rows = [(i, good() if i % 2 else f"{word()} " * 50, i % 2) for i in range(300)] + [(300, None, 1), (301, "x", None)]
    data = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    rules = quality_rules.fit(spark, data.where("doc_id < 200 OR doc_id >= 300"))
    scored = quality_rules.with_score(data, rules).collect()
    assert len(scored) == len(rows) and all(0 <= r.score <= 1 for r in scored)
    assert all((r.score >= 0.5) == r.quality for r in scored if 200 <= r.doc_id < 300)
    assert rules.describe()
    assert quality_rules.with_score(data, quality_rules.fit(spark, data.limit(0))).first().score == 0.5


def plain_spans(text):
    digits = lambda s: re.sub(r"\D", "", s)
    checks = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(int(x) <= 255 for x in s.split("."))),
        "card": (r"[0-9]([ -]?[0-9])+", lambda s: 13 <= len(digits(s)) <= 19 and personal_data.passes_luhn(digits(s))),
        "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda s: 9 <= len(digits(s)) <= 15)}
    return [(kind, *m.span()) for kind, (pattern, sound) in checks.items() for m in re.finditer(pattern, text) if sound(m[0])]


def test_strict_spans_equal_the_plain_patterns():
    pick = random.Random(6)
    parts = ["a", "@", ".", "1", "25", "+", "-", " ", "(", ")", "%", "b.c", "@x.y", "4111111111111111", "1.2.3.4"]
    for _ in range(5000):
        text = "".join(pick.choices(parts, k=pick.randint(1, 20)))
        assert [s[:3] for s in personal_data.strict_spans(text)] == plain_spans(text), text


def test_other_written_forms_are_learned_and_lookalikes_left(spark):
    # Made-up addresses and numbers.
    pick = random.Random(8)
    number = lambda k: "".join(pick.choices("0123456789", k=k))
    rows = [(i, f"write to n{number(3)}@mail{i}.example.com or +1 ({number(3)}) 555-{number(4)} and 10.{i % 250}.3.4 with 4111111111111111") for i in range(400)]
    model = personal_data.fit(spark, spark.createDataFrame(rows, "doc_id long, text string"))
    texts = ["é (555) 123-4567 now", "pay 4111.1111.1111.1111", "born 1990-02-03", None, "", "mail a@b.cd"]
    data = spark.createDataFrame([(t,) for t in texts], "text string")
    found = data.select("text", personal_data.personal_spans(spark, F.col("text"), model).alias("spans"))
    clean = [r[0] for r in found.select(personal_data.redacted(F.col("text"), F.col("spans"))).collect()]
    assert clean == ["é [PHONE] now", "pay [CARD]", "born 1990-02-03", None, "", "mail [EMAIL]"]
    assert personal_data.fit(spark, data.selectExpr("1 AS doc_id", "text").limit(0)).spans("a@b.cd")[0].kind == "email"


def test_no_text_is_skipped_and_rare_kinds_are_learned(spark):
    # Made-up addresses and numbers: many e-mails, few phone numbers.
    rows = [(i, f"please write an e-mail to user{i}@mail{i % 7}.example.com today") for i in range(4000)]
    rows += [(i, f"call the phone +49 30 {i} {i * 7 % 9000 + 1000} now") for i in range(4000, 4120)]
    model = personal_data.fit(spark, spark.createDataFrame(rows, "doc_id long, text string"))
    assert model.thresholds["phone"] < 1 and model.thresholds["email"] < 1
    pick = random.Random(11)
    parts = ["jane", " at ", " (at) ", "[ AT ]", "example", ".", " dot ", "[dot]", "com", " ", "look", "\n", "é", "-", "at"]
    texts = ["write to jane at example.com"] + ["".join(pick.choices(parts, k=pick.randint(1, 12))) for _ in range(3000)]
    matching = [any(wide.search(t) for wide in personal_data._WIDE.values()) for t in texts]
    assert matching[0] and sum(matching) > 50
    looked_at = pc.match_substring_regex(pa.array(texts), personal_data._WORTH_A_LOOK).to_pylist()
    assert [t for t, m, look in zip(texts, matching, looked_at) if m and not look] == []
    # A digit at the end of a text is no part of any span, so it changes none.
    pairs = spark.createDataFrame([(t, t + " \n 7") for t in texts], "text string, longer string")
    found = pairs.select("text", *[personal_data.personal_spans(spark, F.col(c), model).alias(f"in_{c}") for c in ("text", "longer")]).collect()
    assert [r.text for r in found if r.in_text != r.in_longer] == []


def test_secrets_are_found_and_card_numbers_left(spark):
    # Made-up credentials.
    pick = random.Random(9)
    code = lambda letters, k: "".join(pick.choices(letters, k=k))
    rows = []
    for i in range(200):
        text = [f'the token = "{code("0123456789abcdef", 40)}" here', f"key AKIA{code('ABCDEFGH234567', 16)} there", f"paid with 4{code('0123456789', 15)} then", None][i % 4]
        rows.append((i, text, "notes"))
    found = secret_findings.secrets(spark, spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    assert sorted(r.doc_id for r in found) == [i for i in range(200) if i % 4 < 2]
    assert {r.word for r in found if r.doc_id % 4 == 0} == {3}
    assert secret_findings.secrets(spark, spark.createDataFrame([], "doc_id long, text string, source string")).count() == 0


def test_every_secret_of_a_word_is_found(spark):
    # Made-up credentials.
    pick = random.Random(5)
    code = lambda: "".join(pick.choices("0123456789abcdef", k=40))
    forms = ['{{"token":"{0}","user":"bob"}}', "https://h/x?token={0}&page=2", "token:{0}@host", "token={0}&secret={1};", "the build {0} is done"]
    keys = [(code(), code()) for _ in range(200)]
    rows = [(i, forms[i % 5].format(*k), "notes") for i, k in enumerate(keys)]
    found = secret_findings.secrets(spark, spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    want = [(i, n, k[n]) for i, k in enumerate(keys) for n in range([1, 1, 1, 2, 0][i % 5])]
    assert sorted((r.doc_id, r.run, r.value) for r in found) == want


def test_text_beside_a_run_is_kept(spark):
    # Made-up credentials.
    rows = [(1, "a b c äö=abcdefghijkl1==;key:ABCDEFGHIJKL2! d e", None)]
    found = secret_findings.candidates(spark.createDataFrame(rows, "doc_id long, text string, source string"), "doc_id", "text", "source").collect()
    assert [(r.word, r.run, r.value, r.before, r.after) for r in found] == [
        (3, 0, "abcdefghijkl1==", "b c äö=", ";key:ABCDEFGHIJKL2! d"), (3, 1, "ABCDEFGHIJKL2", "b c äö=abcdefghijkl1==;key:", "! d")]


def test_announced_keys_of_any_form_are_found(spark):
    # Made-up credentials.
    pick = random.Random(3)
    code = lambda letters, k: "".join(pick.choices(letters, k=k)) + "7"
    hexadecimal, mixed = "0123456789abcdef", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
    forms = [lambda: f"the token = {code(hexadecimal, 39)} here", lambda: f"my password = {code(mixed, 31)} here", lambda: f"see commit {code(hexadecimal, 39)} there",
             lambda: f"secret plans of /{pick.randint(1990, 2030)}/long-road-home there", lambda: f"paid with 4{code('0123456789', 14)} then"]
    rows = [(i, forms[i % 5](), "notes") for i in range(300)]
    found = secret_findings.secrets(spark, spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    assert sorted(r.doc_id for r in found) == [i for i in range(300) if i % 5 < 2]


def test_a_small_share_of_many_labelled_rows_still_teaches(spark, monkeypatch):
    monkeypatch.setattr(quality_rules, "FIT_ROWS", 9)
    rows = spark.range(100_000).select(F.col("id").alias("doc_id"), F.lit("a b").alias("text"), F.lit(0).alias("quality"))
    assert quality_rules.fit(spark, rows).intercept == -30
    with pytest.raises(ValueError, match="none of 100000"):
        quality_rules.fit(spark, rows.withColumn("doc_id", F.lit(1)))


def test_the_dictionary_counts_words_of_all_texts(spark, monkeypatch):
    monkeypatch.setattr(secret_findings, "DICTIONARY_WORDS", 1)
    texts = spark.range(6000).select(F.when(F.col("id") < 2500, "lone " * 2).otherwise("often").alias("text"))
    rare = texts.unionByName(spark.range(1).select(F.lit("seldom " * 9000).alias("text")))
    assert [r.piece for r in secret_findings.dictionary(rare, "text").collect()] == ["seldom"]


def test_the_dictionary_holds_the_most_frequent_words(spark, monkeypatch):
    monkeypatch.setattr(secret_findings, "DICTIONARY_WORDS", 20)
    pick = random.Random(8)
    words = ["".join(pick.choices("abcdeé", k=4)) for _ in range(60)]
    texts = [" ".join(pick.choices(words, range(60), k=40)).title() + " x9abc ab" for _ in range(50)] + ["", None]
    counts = Counter(w for t in texts for w in re.findall(r"[^\W\d_]+", (t or "").lower()) if len(w) > 2 and w != "abc")
    best = sorted(counts, key=lambda w: (-counts[w], w))[:20]
    rows = spark.createDataFrame([(t,) for t in texts], "text string").repartition(5)
    assert sorted(r.piece for r in secret_findings.dictionary(rows, "text").collect()) == sorted(best)
    assert secret_findings.dictionary(rows.limit(0), "text").count() == 0
