"""Token counts, encoding and packing against the public tokenizer libraries."""

import os
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from runscope.llm import byte_bpe, chunks, packing, token_counts
from tests.llm.rows import COLUMNS, documents

tokenizers, tiktoken = pytest.importorskip("tokenizers"), pytest.importorskip("tiktoken")
FOLDER = os.environ.get("TOKENIZER_DIR")
pytestmark = pytest.mark.skipif(not FOLDER, reason="TOKENIZER_DIR is not set")


def vocabulary(name):
    return os.path.join(FOLDER, name)


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(documents(), COLUMNS).repartition(3)


def random_texts():
    pick = random.Random(1)
    parts = [" ", "  ", "\n", "a", "The", "<|endoftext|>", "é", "́", "漢", "　", "\x1c", "'re", "12", "!!", "🙂"]
    return ["".join(pick.choices(parts, k=pick.randint(0, 25))) for _ in range(800)]


def test_token_counts_equal_the_library(spark, docs):
    library = tokenizers.Tokenizer.from_file(vocabulary("byte_bpe_50k.json"))
    rows = docs.union(spark.createDataFrame([(0, t, "", "", 0, "") for t in random_texts()], COLUMNS))
    for text, n in rows.select("text", token_counts.token_count(spark, F.col("text"), vocabulary("byte_bpe_50k.json"))).collect():
        assert n == len(library.encode(text or "", add_special_tokens=False).ids), repr(text)[:80]


def test_encoding_equals_the_library_and_decodes_to_the_text(spark, docs):
    path = vocabulary("byte_bpe_50k.tiktoken")
    library = tiktoken.Encoding("own", pat_str=chunks.SPLIT_PATTERN, mergeable_ranks=byte_bpe.read_ranks(path), special_tokens={})
    rows = docs.union(spark.createDataFrame([(0, t, "", "", 0, "") for t in random_texts()], COLUMNS))
    for text, coded in rows.select("text", byte_bpe.encoded(spark, F.col("text"), path)).collect():
        assert coded.ids == library.encode_ordinary(text or "")
        assert bytes(coded.decoded) == (text or "").encode()


def test_a_long_piece_merges_in_reasonable_time():
    ranks = {bytes([b]): b for b in range(256)} | {b"ab": 256, b"abab": 257}
    assert byte_bpe.merge_bytes(b"ab" * 50_000, ranks) == [257] * 25_000


def test_packing_places_every_id_once_without_padding(spark, docs):
    rows = packing.packed(spark, docs, vocabulary("word_bpe_49k.json"), window=256, quantum=64).collect()
    library = tokenizers.Tokenizer.from_file(vocabulary("word_bpe_49k.json"))
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append(r)
    for doc_id, text, *_ in documents():
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 2]
        got = sorted(pieces[doc_id], key=lambda r: r.start)
        assert np.concatenate([np.frombuffer(r.ids, "<u4") for r in got]).tolist() == ids
        assert [r.start for r in got] == np.cumsum([0, *(r.length for r in got)])[:-1].tolist()
        assert {r.doc_tokens for r in got} == {len(ids)}
    for number in range(len(sequences)):
        at = 0
        for r in sorted(sequences[number], key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at == 256 or number >= len(rows) // 256 and at & (at - 1) == 0


def test_sources_keep_to_their_shares_in_every_window(spark):
    rows = [(i, "word " * 50, "en", "big" if i % 4 else "small", 0, "") for i in range(400)]
    pieces = packing.packed(spark, spark.createDataFrame(rows, COLUMNS), vocabulary("word_bpe_49k.json"), window=512, quantum=32).collect()
    small, total = 0, sum(r.length for r in pieces)
    by_window = defaultdict(int)
    for r in pieces:
        by_window[r.sequence_id] += r.length * (r.source == "small")
    for number in range(total // 512):
        small += by_window[number]
        # The deficit carried into the next window never exceeds a quantum of each source.
        assert abs(small - (number + 1) * 512 / 4) <= 64


def test_empty_tables_pack_and_count_to_nothing(spark):
    none = spark.createDataFrame([], COLUMNS)
    assert packing.packed(spark, none, vocabulary("word_bpe_49k.json")).count() == 0
    assert none.select(token_counts.token_count(spark, F.col("text"), vocabulary("byte_bpe_50k.json"))).count() == 0
