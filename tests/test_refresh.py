"""The whole refresh: committed tables are the same on a rerun, and every step's
output is consistent with the others."""

from pyspark.sql import functions as F

from helpers import rows_of
from tablewright.operators import history as H
from tablewright.operators import pages as P
from tablewright.plans import ranking
from tablewright.sources.tables import read_table


def test_refresh_rerun_gives_the_same_tables(spark, small):
    first = ranking.refresh(spark, small)
    second = ranking.refresh(spark, small)
    for name in ("quarantine", "top20", "today", "history", "exports"):
        assert rows_of(first[name]) == rows_of(second[name]), name
    statuses = {(r.target, r.status) for r in second["publish"].collect()}
    assert statuses == {("primary", "ok"), ("mirror", "ok")}


def test_refresh_history_equals_the_direct_history(spark, small):
    out = ranking.refresh(spark, small)
    direct = H.build_history(P.parse_pages(read_table(spark, small, "snapshots")), "month")
    assert rows_of(out["history"]) == rows_of(direct.select(*H.HISTORY_COLUMNS))
    sources = {r.source for r in out["history"].select("source").distinct().collect()}
    exported = {r.source for r in out["exports"].select("source").distinct().collect()}
    assert sources <= exported
    per_source = out["history"].groupBy("source", "month").agg(F.count("*").alias("n"))
    assert {r.n for r in per_source.collect()} == {20}
