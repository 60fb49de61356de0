"""Incremental jobs on Structured Streaming.

Sources are file streams over stored tables or landing folders.  Progress lives in
the query's checkpoint location, so a stopped job resumes where it left off.

Exactly-once output uses two patterns:

* the Parquet file sink, whose commit log makes each micro-batch appear once;
* ``foreachBatch`` sinks that write each batch to its own ``batch_id=<n>`` folder.
  A batch that is re-run after a failure sees the same input and the same
  de-duplication state, so it rewrites the same rows; a batch whose folder is
  already committed is skipped.

De-duplication of replayed rows (``dropDuplicates`` on the row id) keeps the seen
ids in the state store; ``session.build_session`` selects the RocksDB state store
provider, which keeps large id sets on local disk.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.operators import forms as V
from tablewright.operators import history as H
from tablewright.operators import lookup as L
from tablewright.operators import pages as P
from tablewright.sources.sinks import path_exists
from tablewright.sources.tables import SCHEMAS

HISTORY_SCHEMA = (
    "source string, month string, slot int, Model string, Sales string, "
    "snapshot_ts timestamp_ntz, page_id bigint"
)


# Each batch loads and saves the whole de-duplication state and may read a lookup table, so
# batches are bounded by their size: their number must not grow with the number of files.
BATCH_BYTES = 1 << 30


def read_stream(spark: SparkSession, tables_dir: str, name: str, bytes_per_batch: int = BATCH_BYTES) -> DataFrame:
    """A file stream of stored table ``name`` (a file or a folder of part files) with
    its declared schema; files are taken oldest first, up to ``bytes_per_batch`` at a time."""
    root = tables_dir.rstrip("/")
    return (
        spark.readStream.schema(SCHEMAS[name])
        .option("maxBytesPerTrigger", bytes_per_batch)
        .option("basePath", root)
        .parquet(f"{root}/{name}.parque[t]")
    )


def read_landing(spark: SparkSession, landing: str, name: str, files_per_batch: int = 1) -> DataFrame:
    """A file stream over a landing folder into which files of table ``name`` arrive."""
    return spark.readStream.schema(SCHEMAS[name]).option("maxFilesPerTrigger", files_per_batch).parquet(landing)


def _committed(spark: SparkSession, path: str) -> bool:
    return path_exists(spark, f"{path}/_SUCCESS")


def write_batch(df: DataFrame, root: str, batch_id: int) -> None:
    """Commit one micro-batch's rows under ``root/batch_id=<n>`` unless already committed."""
    target = f"{root}/batch_id={batch_id}"
    if not _committed(df.sparkSession, target):
        df.write.mode("overwrite").parquet(target)


def read_batches(spark: SparkSession, root: str, schema: str) -> DataFrame:
    """All committed batches under ``root``; empty (with ``schema``) before the first."""
    empty = spark.createDataFrame([], schema)
    if not path_exists(spark, root):
        return empty
    return spark.read.parquet(root).select(*empty.columns)


def run_until_done(query) -> None:
    """Wait for an available-now query and surface its failure, if any."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"streaming query failed: {error}")


# -- landing captures ------------------------------------------------------------------

def snapshot_ingest(stream: DataFrame, out: str, checkpoint: str):
    """Land captures into a de-duplicated Parquet table (one row per page_id)."""
    return (
        stream.dropDuplicates(["page_id"])
        .writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start(out)
    )


# -- incremental refresh ---------------------------------------------------------------

def refresh_batch(spark: SparkSession, out: str) -> Callable[[DataFrame, int], None]:
    """foreachBatch body: parse the batch once, quarantine its rejected pages and keep the
    newest block of each month it touches.  Other months aren't read or written."""
    def apply(batch: DataFrame, batch_id: int) -> None:
        parsed = P.parse_pages(batch).persist()
        write_batch(P.reject_malformed_pages(parsed), f"{out}/quarantine", batch_id)
        write_batch(H.build_history(parsed, "month"), f"{out}/history", batch_id)
        parsed.unpersist()
    return apply


def refresh_stream(stream: DataFrame, out: str, checkpoint: str):
    return (
        stream.writeStream.foreachBatch(refresh_batch(stream.sparkSession, out))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def current_history(spark: SparkSession, out: str) -> DataFrame:
    """The history after all committed batches (empty before the first): each month's newest
    block.  That is a maximum, so older or replayed captures change nothing and the batch
    boundaries don't matter."""
    return H.newest_slots(read_batches(spark, f"{out}/history", HISTORY_SCHEMA))


# -- answers and scores ----------------------------------------------------------------

def _answer_sink(out: str, answers: Callable[[DataFrame], DataFrame], rejected: Callable[[DataFrame], DataFrame]):
    def apply(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        write_batch(rejected(batch), f"{out}/quarantine", batch_id)
        write_batch(answers(batch), f"{out}/answers", batch_id)
        batch.unpersist()
    return apply


def lookup_requests_stream(stream: DataFrame, firsts: DataFrame, out: str, checkpoint: str):
    """Answer requests as they arrive against a committed first-invoice table."""
    keys = L.clean_lookup_keys(stream)
    sink = _answer_sink(
        out,
        answers=lambda b: L.invoice_lookup(b, firsts),
        rejected=lambda b: b.filter(F.col("status") != "ok"),
    )
    return (
        keys.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
        .trigger(availableNow=True).start()
    )


def score_forms_stream(stream: DataFrame, fields, score: Callable[[DataFrame], DataFrame], out: str, checkpoint: str):
    """Validate forms as they arrive (repeats dropped in the state store) and score the
    valid ones with a model loaded once by the caller."""
    checked = V.validate_forms(stream, fields)
    sink = _answer_sink(out, answers=score, rejected=lambda b: b.filter(~F.col("valid")))
    return (
        checked.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
        .trigger(availableNow=True).start()
    )
