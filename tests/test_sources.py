"""The validating reader and the sinks."""

import json
import os

import pytest
from pyspark.sql import functions as F

from tablewright.sources import sinks
from tablewright.sources.sinks import export_json, publish
from tablewright.sources.tables import SchemaMismatch, read_table


def test_reader_fails_on_a_type_change(spark, small, scratch):
    stored = spark.read.parquet(f"{small}/students.parquet")
    stored.withColumn("Attendance", F.col("Attendance").cast("string")).write.parquet(f"{scratch}/students.parquet")
    with pytest.raises(SchemaMismatch):
        read_table(spark, scratch, "students")


def test_reader_fails_on_a_missing_column(spark, small, scratch):
    spark.read.parquet(f"{small}/houses.parquet").drop("Price").write.parquet(f"{scratch}/houses.parquet")
    with pytest.raises(SchemaMismatch):
        read_table(spark, scratch, "houses")


def test_export_and_publish_copy_primary_then_mirror(spark, scratch):
    # made-up records for the test
    records = spark.createDataFrame(
        [("w1", "top20.json", 0, '{"a":1,"b":null}'), ("w1", "top20.json", 1, '{"a":2,"b":"x/y"}'),
         ("w2", "data.json", 0, '{"c":true}')],
        "workbook string, export_name string, position int, record string",
    )
    export_json(records, f"{scratch}/export")
    status = publish(spark, f"{scratch}/export", ("workbook", "export_name"), f"{scratch}/primary", f"{scratch}/mirror")
    got = {(r.workbook, r.export_name, r.target): (r.status, r.attempts) for r in status.collect()}
    assert got == {
        ("w1", "top20.json", "primary"): ("ok", 1), ("w1", "top20.json", "mirror"): ("ok", 1),
        ("w2", "data.json", "primary"): ("ok", 1), ("w2", "data.json", "mirror"): ("ok", 1),
    }
    lines = spark.read.text(f"{scratch}/mirror").filter("workbook = 'w1'").collect()
    parsed = sorted((json.loads(r.value)["position"], json.loads(r.value)["record"]) for r in lines)
    assert parsed == [(0, {"a": 1, "b": None}), (1, {"a": 2, "b": "x/y"})]
    assert os.path.isdir(f"{scratch}/primary")


def test_failed_primary_skips_the_mirror(spark, scratch):
    # a made-up export whose primary target is an existing plain file, so every copy fails
    records = spark.createDataFrame([("w1", "top20.json", 0, "{}")], "workbook string, export_name string, position int, record string")
    export_json(records, f"{scratch}/export")
    blocker = f"{scratch}/blocked"
    with open(blocker, "w") as fh:
        fh.write("not a folder")
    status = publish(spark, f"{scratch}/export", ("workbook", "export_name"), f"{blocker}/primary", f"{scratch}/mirror")
    got = {r.target: (r.status, r.attempts) for r in status.collect()}
    assert got == {"primary": ("failed", 3), "mirror": ("skipped", 0)}
    assert not os.path.exists(f"{scratch}/mirror")


def test_publish_leaves_an_existing_target_untouched(spark, scratch):
    # made-up export and a pre-existing primary folder
    records = spark.createDataFrame([("w1", "top20.json", 0, "{}")], "workbook string, export_name string, position int, record string")
    export_json(records, f"{scratch}/export")
    os.makedirs(f"{scratch}/primary")
    with open(f"{scratch}/primary/keep.txt", "w") as fh:
        fh.write("kept")
    status = publish(spark, f"{scratch}/export", ("workbook", "export_name"), f"{scratch}/primary", f"{scratch}/mirror")
    assert {r.target: r.status for r in status.collect()} == {"primary": "failed", "mirror": "skipped"}
    assert open(f"{scratch}/primary/keep.txt").read() == "kept"


def test_a_failing_file_leaves_the_others_alone(spark, scratch, monkeypatch):
    # made-up exports; a folder stands where the second one's file would go
    records = spark.createDataFrame([(w, "top20.json", 0, "{}") for w in ("w1", "w2")], "workbook string, export_name string, position int, record string")
    export_json(records, f"{scratch}/export")
    monkeypatch.setattr(sinks, "path_exists", lambda spark, path: False)
    os.makedirs(f"{scratch}/primary")
    with open(f"{scratch}/primary/workbook=w2", "w") as f:
        f.write("in the way")
    status = sinks.publish(spark, f"{scratch}/export", ("workbook", "export_name"), f"{scratch}/primary", f"{scratch}/mirror", attempts=2)
    got = {(r.workbook, r.target): (r.status, r.attempts) for r in status.collect()}
    assert got == {("w1", "primary"): ("ok", 1), ("w1", "mirror"): ("ok", 1), ("w2", "primary"): ("failed", 2), ("w2", "mirror"): ("skipped", 0)}
