"""Middles moved to the end, against plain string code and back again."""

import hashlib
import random
import re

from pyspark.sql import functions as F

from runscope.llm import middle_filling
from tests.llm.rows import COLUMNS, documents


def moved(doc_id, text):
    """One text by regular expressions and slices."""
    text = text or ""
    units = re.findall("[A-Za-z]+|[^A-Za-z]", text)
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * i:8 * i + 8], 16) for i in range(4)]
    a, b = sorted(x % (len(units) + 1) for x in h[:2])
    prefix, middle, suffix = ("".join(part) for part in (units[:a], units[a:b], units[b:]))
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return len(units), "plain", None, None, text
    if h[3] % 100 < 20:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_outputs_equal_plain_string_code_and_can_be_undone(spark):
    pick = random.Random(2)
    parts = ["<", ">", "P", "S>", "<M", "a", "Zebra", "é", "漢", "🙂", " ", "\n", "\0", "42", "[`{@"]
    rows = documents() + [(5000 + i, "".join(pick.choices(parts, k=pick.randint(0, 30))), "", "", 0, "") for i in range(600)]
    rows += [(7, "mine <P> and <S>", "", "", 0, ""), (8, "<S", "", "", 0, ""), (None, "no id at all", "", "", 0, ""), rows[0]]
    docs = spark.createDataFrame(rows, COLUMNS).repartition(3)
    done = docs.select("doc_id", "text", middle_filling.middle_last(F.col("text"), F.col("doc_id")).alias("m"))
    done = done.select("*", middle_filling.original(F.col("m.output"), F.col("m.form")).alias("back")).collect()
    assert {r.m.form for r in done} == {"plain", "psm", "spm"}
    for r in done:
        assert tuple(r.m) == moved(r.doc_id, r.text)
        assert r.back == (r.text or "")


def test_long_batches_are_worked_on_in_parts(spark):
    texts = [(i, "word and " * (i * 40)) for i in range(50)]
    rows = spark.createDataFrame(texts, "doc_id long, text string").coalesce(1)
    whole = rows.select("doc_id", middle_filling.middle_last(F.col("text"), F.col("doc_id")).alias("m")).collect()
    assert sum(len(t) for _, t in texts) < middle_filling.SLICE_BYTES
    bigger = rows.select("doc_id", F.repeat("text", F.lit(20)).alias("text"))
    for r, (i, t) in zip(bigger.select("doc_id", middle_filling.middle_last(F.col("text"), F.col("doc_id")).alias("m")).collect(), texts):
        assert tuple(r.m) == moved(i, t * 20)
    assert [tuple(r.m) for r in whole] == [moved(i, t) for i, t in texts]


def test_an_empty_table_gives_no_rows(spark):
    none = spark.createDataFrame([], COLUMNS)
    assert none.select(middle_filling.middle_last(F.col("text"), F.col("doc_id"))).count() == 0
