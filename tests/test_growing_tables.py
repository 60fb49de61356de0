"""Steps whose files, tasks and batches must not multiply as the stored tables grow.  All rows
are made up for the tests or copied from the small tables."""

import glob

import pytest
from pyspark.sql import functions as F

from tablewright.plans import lookup, streams
from tablewright.sources.sinks import export_json, publish


def made_up_exports(spark, n):
    return spark.range(n * 10).repartition(16).select(
        F.concat(F.lit("state/book"), (F.col("id") % n).cast("string")).alias("workbook"), F.lit("data.json").alias("export_name"),
        F.col("id").cast("int").alias("position"), F.lit("{}").alias("record"),
    )


def test_an_export_has_one_file_for_each_small_folder(spark, scratch):
    export_json(made_up_exports(spark, 20), f"{scratch}/export")
    assert len(glob.glob(f"{scratch}/export/*/*/part-*")) == 20


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [
     lookup.compare_answer_lists,
])
def test_stored_tables_are_not_broadcast_by_the_size_of_their_files(spark, small, job):
    text = plan(job(spark, small))
    assert "SortMergeJoin" in text and "BroadcastHashJoin" not in text


def test_exports_are_copied_by_several_tasks(spark, scratch):
    export_json(made_up_exports(spark, 20), f"{scratch}/export")
    outcome = publish(spark, f"{scratch}/export", ("workbook", "export_name"), f"{scratch}/primary", f"{scratch}/mirror")
    assert outcome.filter("status = 'ok'").count() == 40
    assert len(outcome.inputFiles()) > 1


@pytest.mark.parametrize(("job", "tables"), [
    (streams.lookup_requests_stream, ["lookup_requests", "customer_txns"]),
    (streams.snapshot_ingest_stream, ["snapshots"]),
    (streams.score_house_forms_stream, ["house_forms", "houses"]),
    (streams.score_student_forms_stream, ["student_forms", "students"]),
    (streams.refresh_stream, ["snapshots"]),
])
def test_small_files_arrive_in_one_batch(spark, small, scratch, job, tables):
    for name in tables:
        spark.read.parquet(f"{small}/{name}.parquet").repartition(3).write.parquet(f"{scratch}/{name}.parquet")
    assert job(spark, scratch, f"{scratch}/run").count() > 0
    assert len(glob.glob(f"{scratch}/run/checkpoint/commits/[0-9]*")) == 1
