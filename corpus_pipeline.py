"""Prepare the stored documents for language-model training, stage by stage.

Each stage takes what the one before it kept.  ``run`` writes every stage's result below the
session's shared folder, so that a later stage never repeats the work of an earlier one.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm import decontaminate, jobs, pii, piece_bpe, similar, toxicity


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the model learned from the stored labels doesn't find toxic."""
    labels = jobs.read(spark, tables_dir, "labels").select("doc_id", "toxic")
    model = toxicity.fit_toxicity(docs.select("doc_id", "text").join(labels, "doc_id"))
    return toxicity.score_toxicity(docs, model).filter("toxicity < 0.5").select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document, the one with the smallest id, of each group of near-duplicates: 5-word
    shingles, similarity 0.8 or more."""
    jobs.with_checkpoints(spark)
    others = similar.near_duplicates(docs).filter("component_id != doc_id").select("doc_id")
    return docs.join(others, "doc_id", "left_anti").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without a 10-word passage of a benchmark item.  Shorter items occur in clean
    documents too, so they drop none."""
    jobs.with_checkpoints(spark)
    items = jobs.read(spark, tables_dir, "benchmark").filter(F.size(decontaminate.words("text")) >= 10)
    found = decontaminate.find_contamination(docs, items, width=10)
    return docs.join(found.filter("n_hit > 0").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def redact_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with personal data replaced by its kind and the length set anew."""
    return pii.redact_pii(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Piece ids of each document, and whether they decode to its text again."""
    coded = piece_bpe.encode_pieces(docs, jobs.piece_vocabulary(), decode=True)
    return coded.select(
        "doc_id", "lang", "source", "piece_ids", F.size("piece_ids").alias("n_tokens"),
        (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("lossless"),
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("personal_data", redact_personal_data),
    ("encoding", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The result of the last stage over the stored documents."""
    jobs.with_checkpoints(spark)
    folder = f"{spark.sparkContext.getCheckpointDir()}/corpus-{uuid.uuid4().hex}"
    docs = jobs.read(spark, tables_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
