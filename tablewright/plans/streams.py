"""Streaming jobs over the stored tables, run until all available input is processed.

Each job keeps its checkpoint and output in a run folder; running the same query
again with that checkpoint resumes from the saved progress.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablewright.operators import forms as V
from tablewright.operators import learn as ML
from tablewright.operators import lookup as L
from tablewright.plans import pricing, training
from tablewright.session import new_run_dir
from tablewright.sources.sinks import committed, write_table
from tablewright.sources.tables import read_table, too_large_to_broadcast
from tablewright.streaming import jobs as S

SNAPSHOT_COLUMNS = ["page_id", "source", "page_type", "url", "snapshot_ts", "ingested_ts", "status", "html"]


def snapshot_ingest_stream(spark: SparkSession, tables_dir: str, run: str | None = None) -> DataFrame:
    """Land captures as a stream into a table with one row per page_id."""
    run = run or new_run_dir(spark, "snapshot_ingest")
    query = S.snapshot_ingest(S.read_stream(spark, tables_dir, "snapshots"), f"{run}/landed", f"{run}/checkpoint")
    S.run_until_done(query)
    return spark.read.parquet(f"{run}/landed").select(*SNAPSHOT_COLUMNS)


def refresh_stream(spark: SparkSession, tables_dir: str, run: str | None = None) -> DataFrame:
    """The refresh as a stream: history after every capture received so far."""
    run = run or new_run_dir(spark, "refresh_stream")
    query = S.refresh_stream(S.read_stream(spark, tables_dir, "snapshots"), f"{run}/out", f"{run}/checkpoint")
    S.run_until_done(query)
    return S.current_history(spark, f"{run}/out")


def lookup_requests_stream(spark: SparkSession, tables_dir: str, run: str | None = None) -> DataFrame:
    """Answer lookup requests as they arrive, each request once."""
    run = run or new_run_dir(spark, "lookup_stream")
    firsts = write_table(
        L.first_invoice_per_order(L.open_invoices(read_table(spark, tables_dir, "customer_txns"))),
        f"{run}/first_invoices",
    )
    stream = S.read_stream(spark, tables_dir, "lookup_requests")
    S.run_until_done(S.lookup_requests_stream(stream, too_large_to_broadcast(firsts), f"{run}/out", f"{run}/checkpoint"))
    return S.read_batches(
        spark, f"{run}/out/answers", "request_id bigint, order_number bigint, invoice_number string, found boolean"
    )


def score_student_forms_stream(spark: SparkSession, tables_dir: str, run: str | None = None) -> DataFrame:
    """Score student forms as they arrive with the saved classifier, each form once."""
    run = run or new_run_dir(spark, "student_forms_stream")
    if not committed(spark, f"{run}/training/evaluation"):  # a stream that resumes keeps its model
        training.train_evaluate(spark, tables_dir, f"{run}/training")
    model = ML.load_model(f"{run}/training/model")
    stream = S.read_stream(spark, tables_dir, "student_forms")
    query = S.score_forms_stream(
        stream, V.STUDENT_FORM, lambda b: training.score_forms(b, model), f"{run}/out", f"{run}/checkpoint"
    )
    S.run_until_done(query)
    return S.read_batches(spark, f"{run}/out/answers", "form_id bigint, valid boolean, prediction int, result string")


def score_house_forms_stream(spark: SparkSession, tables_dir: str, run: str | None = None) -> DataFrame:
    """Price house forms as they arrive with the saved price model, each form once."""
    run = run or new_run_dir(spark, "house_forms_stream")
    if not committed(spark, f"{run}/training/evaluation"):  # a stream that resumes keeps its model
        pricing.fit_price(spark, tables_dir, f"{run}/training")
    model = ML.load_model(f"{run}/training/model")
    stream = S.read_stream(spark, tables_dir, "house_forms")
    query = S.score_forms_stream(
        stream, V.HOUSE_FORM, lambda b: pricing.score_checked(b, model), f"{run}/out", f"{run}/checkpoint"
    )
    S.run_until_done(query)
    return S.read_batches(
        spark, f"{run}/out/answers", "form_id bigint, valid boolean, prediction_label double, price_text string"
    )
