"""Very long texts take time in proportion to their length, and workers need no package."""

import os
import random
import subprocess
import sys
import time

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece

from tablewright.llm import pii, secrets, text
from tablewright.llm.piece_bpe import PieceCodec

FOLDER = os.environ["TOKENIZER_DIR"]


def test_a_million_characters_without_a_space_encode_as_in_the_library():
    with open(f"{FOLDER}/piece_bpe_32k.model", "rb") as f:
        model = f.read()
    codec = PieceCodec(model, check=False)
    word = "".join(random.Random(1).choices("etaoinshrdlu", k=1_000_000))
    start = time.time()
    (ids,) = codec.encode([word])
    assert time.time() - start < 60
    assert ids.tolist() == sentencepiece.SentencePieceProcessor(model_proto=model).encode(word)


def test_both_agendas_give_the_same_pieces():
    with open(f"{FOLDER}/piece_bpe_32k.model", "rb") as f:
        codec = PieceCodec(f.read())
    draw = random.Random(2)
    for _ in range(2000):
        chunk = "▁" + "".join(draw.choices("aaabettionsé日-", k=draw.randrange(40)))
        assert codec._merge_short(chunk) == codec._merge_long(chunk)


def test_a_hundred_thousand_identifiers_in_one_text():
    # made-up addresses and one disguised by a look-alike letter
    many = " ".join(f"u{i}@a.example" for i in range(100_000)) + " jо@a.example"
    start = time.time()
    found = pii.text_spans(many)
    assert time.time() - start < 60
    assert len(found) == 100_001 and [s[3] for s in found].count(False) == 1


def test_a_hundred_thousand_secrets_in_one_text(spark):
    # made-up passwords
    many = " ".join(f"é token={i:06d}" for i in range(100_000))
    table = spark.createDataFrame([(1, many)], "doc_id long, text string")
    start = time.time()
    (row,) = secrets.find_secrets(table).collect()
    assert time.time() - start < 60
    assert [(s.kind, s.start, s.end) for s in row.secrets[::9973]] == [("assign", 15 * i + 2, 15 * i + 14) for i in range(0, 100_000, 9973)]


def test_long_words_made_to_collide_have_different_hashes():
    # the two words swap a and b by the parity of the position's ones, so power sums agree
    first = "".join("ab"[i.bit_count() % 2] for i in range(1024))
    second = first.translate(str.maketrans("ab", "ba"))
    hashes, _ = text.word_hashes(pa.array([first, second, first]))
    assert hashes[0] == hashes[2] != hashes[1]
    assert len(np.unique(text.word_hashes(pa.array(["a", "b", "ab", "ba"]))[0])) == 4


SCRIPT = """
import os, sys
sys.path.insert(0, sys.argv[1])
from pyspark.sql import SparkSession
spark = SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").config("spark.sql.shuffle.partitions", "2").getOrCreate()
spark.sparkContext.setCheckpointDir(sys.argv[2])
def importable(batches):
    import importlib.util
    for _ in batches:
        yield __import__("pandas").DataFrame({"x": [importlib.util.find_spec("tablewright") is not None]})
assert not spark.range(1).mapInPandas(importable, "x boolean").first().x
from tablewright.llm import jobs
for job in (jobs.stored_tokens, jobs.encoded_documents, jobs.toxicity_scores, jobs.document_languages, jobs.benchmark_matches, jobs.archived_pages, jobs.whitened_vectors):
    assert job(spark, sys.argv[3]).count() > 0, job
print("all jobs ran")
"""


def test_workers_need_no_package_on_their_path(small, scratch):
    root = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    done = subprocess.run([sys.executable, "-c", SCRIPT, root, scratch, small], cwd=scratch, env=env, capture_output=True, text=True, timeout=600)
    assert "all jobs ran" in done.stdout, done.stderr[-3000:]
