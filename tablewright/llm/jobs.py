"""Corpus jobs over stored tables: ``job(spark, tables_dir)`` reads the tables it needs
and returns one row per document (or per answer)."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm import (
    decontaminate, language, pii, piece_bpe, ranked_search, repeats, search, secrets, similar, token_store, toxicity, warc, whitening,
)


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def with_checkpoints(spark: SparkSession) -> None:
    """Let ``checkpoint()`` write to the session's shared folder."""
    context = spark.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(spark.conf.get("spark.checkpoint.dir"))


def sha(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def fold(divisor: int) -> Column:
    """Stable fold of a document, from the checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % divisor


def spans_text(spans: Column) -> Column:
    """kind:start:end of all spans, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")


def count_kind(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s.kind == kind)).cast("long")


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document repeat 10-word passages of benchmark items."""
    with_checkpoints(spark)
    found = decontaminate.find_contamination(read(spark, tables_dir, "documents"), read(spark, tables_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        sha(F.array_join("items", ",")).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )


def stored_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the token ids of all documents as shards, and tell where each document lies in
    them as read back.  The tokenizer file is in the folder named by TOKENIZER_DIR."""
    with_checkpoints(spark)
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        tokenizer = f.read()
    path = f"{spark.sparkContext.getCheckpointDir()}/tokens-{uuid.uuid4().hex}"
    token_store.write_tokens(read(spark, tables_dir, "documents"), path, tokenizer, end_id=2)
    return token_store.read_tokens(spark, path, tokens=False).withColumnRenamed("crc32", "ids_crc32")


def piece_vocabulary() -> bytes:
    """The vocabulary file in the folder named by TOKENIZER_DIR."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        return f.read()


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Checksums of each document's piece ids and of the text they decode to."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "text")
    return piece_bpe.encode_pieces(docs, piece_vocabulary(), decode=True).select(
        "doc_id", F.size("piece_ids").cast("long").alias("n_tokens"),
        sha(F.array_join(F.col("piece_ids").cast("array<string>"), ",")).alias("ids_sha256"), sha(F.col("decoded")).alias("decoded_sha256"),
    )


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their 4-word shingles."""
    with_checkpoints(spark)
    return similar.near_duplicates(read(spark, tables_dir, "documents"), width=4, percent=85)


def unrepeated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without the 35-word passages that occur again."""
    return repeats.remove_repeats(read(spark, tables_dir, "documents"), width=35).select(
        "doc_id", "n_words", "n_removed", sha(F.col("text")).alias("kept_sha256")
    )


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five best matches of every fiftieth embedding among all others."""
    vectors = read(spark, tables_dir, "embeddings").select("vec_id", search.quantize("embedding").alias("vector"))
    return search.exact_top_k(vectors, vectors.filter("vec_id % 50 = 0"), k=5).select("query_id", "rank", "vec_id", "score")


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A toxicity score for each document, learned from four fifths of the labels."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "text")
    labels = read(spark, tables_dir, "labels").select("doc_id", "toxic").filter(fold(5) != 0)
    model = toxicity.fit_toxicity(docs.join(labels, "doc_id"))
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", (fold(5) == 0).alias("held_out"), F.col("toxicity").alias("score"), (F.col("toxicity") >= 0.5).cast("int").alias("predicted")
    )


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document holds e-mail and IP addresses, card and phone numbers."""
    found = pii.find_pii(read(spark, tables_dir, "documents").select("doc_id", "text"))
    plain = F.filter("pii_spans", lambda s: s.plain)
    return found.select(
        "doc_id", *(count_kind(plain, kind).alias(f"n_{kind}") for kind in pii.KINDS),
        sha(spans_text(plain)).alias("base_sha256"), spans_text(F.col("pii_spans")).alias("spans"),
    )


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of each document, learned from three quarters of the stored ones."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    model = language.fit_language(docs.filter(fold(4) != 2))
    return language.identify_language(docs.select("doc_id", "text"), model).select(
        "doc_id", (fold(4) == 2).alias("held_out"), F.col("language").alias("lang_pred"), F.col("language_score").alias("score")
    )


def exposed_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document holds passwords, access keys, hex strings or random strings."""
    with_checkpoints(spark)
    found = secrets.find_secrets(read(spark, tables_dir, "documents"))
    plain = F.filter("secrets", lambda s: s.kind != "random")
    return found.select(
        "doc_id", *(count_kind(plain, kind).alias(f"n_{kind}") for kind in secrets.KINDS[:3]),
        sha(spans_text(plain)).alias("base_sha256"), spans_text(F.col("secrets")).alias("spans"),
    )


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all stored pages as web archives, and tell how each was archived as read back."""
    with_checkpoints(spark)
    path = f"{spark.sparkContext.getCheckpointDir()}/archives-{uuid.uuid4().hex}"
    warc.write_warc(read(spark, tables_dir, "pages"), path)
    return warc.read_warc(spark, path).select(F.col("id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to")


def benchmark_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that match the text of each benchmark item best."""
    with_checkpoints(spark)
    return ranked_search.search_ranked(read(spark, tables_dir, "documents"), read(spark, tables_dir, "benchmark"))


def whitened_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each embedding's position along the four components of most variance."""
    with_checkpoints(spark)
    vectors = read(spark, tables_dir, "embeddings").select("vec_id", search.quantize("embedding").alias("vector")).filter("vector IS NOT NULL")
    model = whitening.fit_whitening(vectors, components=4)
    if model is None:
        return spark.createDataFrame([], "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double")
    explained = F.array(*map(F.lit, model.explained))
    return whitening.whiten(vectors, model).select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), F.col("deviation").try_cast("long").alias("deviation"),
        "whitened", F.get(explained, "at").alias("explained"), F.lit(model.identity_error).alias("identity_error"),
    )
