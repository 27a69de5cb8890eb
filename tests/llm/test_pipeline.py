"""The whole corpus pipeline on a few built documents."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

corpus_pipeline = pytest.importorskip("corpus_pipeline")
tokenizers = pytest.importorskip("tokenizers")
FOLDER = os.environ.get("TOKENIZER_DIR")
pytestmark = pytest.mark.skipif(not FOLDER, reason="TOKENIZER_DIR is not set")

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, _stats string, row string"


def prose(seed: int, n: int = 80) -> str:
    return " ".join(f"word{(seed * 31 + i * i) % 997}" for i in range(n))


def write_tables(spark, folder, texts):
    rows = [(i, t, "en", ["web", None, "books"][i % 3], len(t or ""), "clash", "clash") for i, t in texts]
    spark.createDataFrame(rows, SCHEMA).repartition(2).write.parquet(f"{folder}/documents.parquet")
    labels = [(i, int("%%%" not in (t or "%%%"))) for i, t in texts if i < 120]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{folder}/labels.parquet")


def test_each_stage_takes_effect(spark, tmp_path):
    # Made-up documents: prose, junk, copies and an address.
    good = [(i, prose(i)) for i in range(60)]
    junk = [(i, "%%% " * 60 + str(i)) for i in range(60, 130)]
    near = prose(1).replace("word1 ", "changed ", 1)
    more = [(200, prose(0)), (201, near + " end"), (202, prose(900) + " write to ann@example.com soon"), (202, prose(901))]
    write_tables(spark, tmp_path, good + junk + more)
    docs, kept = corpus_pipeline.jobs.documents(spark, str(tmp_path)), {}
    for name, stage in corpus_pipeline.STAGES:
        before, docs = docs.columns, corpus_pipeline.stored(spark, stage(spark, docs, str(tmp_path)), name.replace(" ", "-"))
        kept[name] = docs
        assert name == "packing" or docs.columns == before
    ids = lambda name: sorted(r[0] for r in kept[name].select("doc_id").collect())
    assert ids("quality") == [*range(60), 200, 201, 202, 202]
    assert ids("exact copies") == [*range(1, 60), 200, 201, 202, 202]
    assert ids("near copies") == [*range(1, 60), 200, 202, 202]
    texts = {(r.doc_id, r.text) for r in kept["personal data"].collect()}
    assert (202, prose(900) + " write to [EMAIL] soon") in texts and (202, prose(901)) in texts
    library = tokenizers.Tokenizer.from_file(os.path.join(FOLDER, "word_bpe_49k.json"))
    want = sorted([*library.encode(t, add_special_tokens=False).ids, 2] for _, t in texts)
    whole = kept["packing"].groupBy("doc_id", "doc_tokens").agg(F.array_sort(F.collect_list(F.struct("start", "ids"))).alias("p")).collect()
    single = {r.doc_id: np.frombuffer(b"".join(p.ids for p in r.p), "<u4").tolist() for r in whole if r.doc_id != 202}
    assert all(ids in want for ids in single.values()) and len(single) == 60


def test_empty_tables_pass_through(spark, tmp_path):
    write = lambda schema, name: spark.createDataFrame([], schema).write.parquet(f"{tmp_path}/{name}.parquet")
    write(SCHEMA, "documents")
    write("doc_id long, quality int", "labels")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
