"""Streams over a landing folder: several batches, a stop and a restart."""

import os

from pyspark.sql import Window
from pyspark.sql import functions as F

from helpers import rows_of
from tablewright.operators import history as H
from tablewright.operators import pages as P
from tablewright.sources.tables import read_table
from tablewright.streaming import jobs as S


def land(df, landing, name, parts):
    """Write ``df`` into ``landing`` as one file per arrival-order part."""
    ordered = df.withColumn("_part", F.ntile(parts).over(Window.orderBy("ingested_ts", "page_id")))
    for i in range(1, parts + 1):
        ordered.filter(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(f"{landing}/{name}-{i:03d}")


def test_refresh_stream_equals_batch_refresh_across_restarts(spark, small, scratch):
    snapshots = read_table(spark, small, "snapshots")
    staging = f"{scratch}/staging"
    land(snapshots, staging, "part", 4)
    landing, out, ck = f"{scratch}/landing", f"{scratch}/out", f"{scratch}/checkpoint"
    parts = sorted(os.listdir(staging))
    os.makedirs(landing)
    for batch in (parts[:2], parts[2:]):
        for p in batch:
            spark.read.parquet(f"{staging}/{p}").coalesce(1).write.parquet(f"{landing}/{p}")
        query = S.refresh_stream(S.read_landing(spark, f"{landing}/*", "snapshots"), out, ck)
        S.run_until_done(query)
    # replaying the first part again as a new file changes nothing
    spark.read.parquet(f"{staging}/{parts[0]}").write.parquet(f"{landing}/replay")
    S.run_until_done(S.refresh_stream(S.read_landing(spark, f"{landing}/*", "snapshots"), out, ck))
    streamed = S.current_history(spark, out)
    batch = H.build_history(P.parse_pages(snapshots), "month").select(*H.HISTORY_COLUMNS)
    assert rows_of(streamed) == rows_of(batch)


def test_ingest_stream_lands_each_page_once(spark, small, scratch):
    snapshots = read_table(spark, small, "snapshots")
    landing = f"{scratch}/landing"
    land(snapshots, landing, "part", 3)
    out, ck = f"{scratch}/landed", f"{scratch}/ck"
    S.run_until_done(S.snapshot_ingest(S.read_landing(spark, f"{landing}/*", "snapshots"), out, ck))
    snapshots.coalesce(1).write.parquet(f"{landing}/replay")
    S.run_until_done(S.snapshot_ingest(S.read_landing(spark, f"{landing}/*", "snapshots"), out, ck))
    landed = spark.read.parquet(out)
    assert landed.count() == snapshots.select("page_id").distinct().count()
    assert rows_of(landed.select(*snapshots.columns)) == rows_of(snapshots.dropDuplicates(["page_id"]))


def test_readers_before_any_batch(spark, scratch):
    assert S.current_history(spark, f"{scratch}/nothing").count() == 0
    empty = S.read_batches(spark, f"{scratch}/nothing", "form_id bigint, valid boolean")
    assert empty.columns == ["form_id", "valid"] and empty.count() == 0


def test_lookup_stream_answers_each_request_once_across_restarts(spark, small, scratch):
    from tablewright.operators import lookup as L

    requests = read_table(spark, small, "lookup_requests")
    firsts = L.first_invoice_per_order(L.open_invoices(read_table(spark, small, "customer_txns")))
    ordered = requests.withColumn("_part", F.ntile(2).over(Window.orderBy("requested_ts", "request_id")))
    landing, out, ck = f"{scratch}/landing", f"{scratch}/out", f"{scratch}/ck"
    for part in (1, 2):
        ordered.filter(F.col("_part") == part).drop("_part").coalesce(1).write.parquet(f"{landing}/part-{part}")
        S.run_until_done(S.lookup_requests_stream(S.read_landing(spark, f"{landing}/*", "lookup_requests"), firsts, out, ck))
    requests.coalesce(1).write.parquet(f"{landing}/replay")
    S.run_until_done(S.lookup_requests_stream(S.read_landing(spark, f"{landing}/*", "lookup_requests"), firsts, out, ck))
    streamed = S.read_batches(spark, f"{out}/answers", "request_id bigint, order_number bigint, invoice_number string, found boolean")
    batch = L.invoice_lookup(L.clean_lookup_keys(requests), firsts)
    assert rows_of(streamed) == rows_of(batch)
