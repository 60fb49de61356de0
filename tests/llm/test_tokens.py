"""Tokenizers against their libraries, the token store, and exact search."""

import os
import random
import zlib

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tablewright.llm import piece_bpe, search, token_store

FOLDER = os.environ["TOKENIZER_DIR"]
TEXTS = [
    "Hello, World!  It's 3.14 ... don't", None, "", "  two  spaces ", "Çà É́ İstanbul ΟΔΟΣ ▁x▁▁y", "a\x1cb\x1fc\x85d\xa0e f",
    "<|endoftext|>x <|ENDOFTEXT|> </s><unk>", "\U0001f600 日本語 \x00", "tion, Tion. TION!? " * 500, "x" * 3000, "same", "same", "\n\n\t",
    " 5 apples", " \nx", " ", " 日本", " a b ",
]


def test_piece_ids_and_texts_equal_the_library(spark):
    with open(f"{FOLDER}/piece_bpe_32k.model", "rb") as f:
        model = f.read()
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "id long, text string").withColumn("decoded", F.lit(1))
    for r in piece_bpe.decode_pieces(piece_bpe.encode_pieces(docs, model), model).collect():
        expected = library.encode(TEXTS[r.id] or "")
        assert r.piece_ids == expected
        assert r.decoded == library.decode(expected)


def test_stored_tokens_equal_the_library(spark, scratch):
    with open(f"{FOLDER}/word_bpe_49k.json", encoding="utf-8") as f:
        tokenizer = f.read()
    library = Tokenizer.from_str(tokenizer)
    docs = spark.createDataFrame([(i * 3, t, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, shard string")
    token_store.write_tokens(docs.repartition(4), f"{scratch}/tokens", tokenizer, end_id=2)
    start = 0
    for r, text in zip(token_store.read_tokens(spark, f"{scratch}/tokens").orderBy("doc_id").collect(), TEXTS, strict=True):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 2]
        assert (r.start, r.n_tokens, r.tokens, r.crc32) == (start, len(ids), ids, zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)


def test_wavelet_matrix_answers_like_the_list():
    draw = random.Random(2)
    ids = [draw.choice((0, 1, 5, 6, 1023, 700)) for _ in range(3000)]
    matrix = token_store.WaveletMatrix.build(np.array(ids, np.uint16), 10)
    assert matrix.decode().tolist() == ids
    assert [matrix[k] for k in range(0, 3000, 97)] == ids[::97]
    for value in (0, 6, 1023, 2, 5000):
        places = [k for k, x in enumerate(ids) if x == value]
        assert matrix.count(value) == len(places)
        assert matrix.count(value, 600, 2000) == sum(600 <= k < 2000 for k in places)
        assert [matrix.select(value, k) for k in range(0, len(places), 50)] == places[::50]
    empty = token_store.WaveletMatrix.build(np.zeros(0, np.uint16), 10)
    assert empty.count(3) == 0 and len(empty.decode()) == 0
    with pytest.raises(IndexError):
        empty[0]


@pytest.mark.parametrize("block_rows", [50, 8192])
def test_top_k_is_exact_with_ties(spark, block_rows):
    draw = np.random.default_rng(3)
    vectors = [draw.normal(0, 0.2, 6).tolist() for _ in range(150)] + [[0.5] * 6] * 60
    odd = [None, [], [None] * 6, [float("nan")] * 6, [1.0, 2.0]]
    rows = spark.createDataFrame(list(enumerate(vectors + odd)), "vec_id long, embedding array<double>")
    table = rows.select("vec_id", search.quantize("embedding").alias("vector"))
    got = {}
    for r in search.exact_top_k(table, table.filter("vec_id % 20 = 0"), block_rows=block_rows, query_block_rows=5).collect():
        got.setdefault(r.query_id, {})[r["rank"]] = (r.vec_id, r.score)
    whole = np.floor(np.array(vectors) * 256).astype(int)
    for q in range(0, len(vectors), 20):
        scores = whole @ whole[q]
        best = sorted((-s, i) for i, s in enumerate(scores.tolist()) if i != q)[:5]
        assert got.pop(q) == {k: (i, -s) for k, (s, i) in enumerate(best, 1)}
    assert not got
    assert search.exact_top_k(table.limit(0), table).count() == 0
