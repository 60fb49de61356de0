"""Exports of stored workbooks after a refresh, lookup misses, and form drift."""

import json

import pytest
from pyspark.sql import functions as F

from helpers import ranking_page, snapshots_df, ts
from tablewright.operators import lookup as L
from tablewright.plans import drift, lookup, ranking
from tablewright.sources.tables import SCHEMAS


@pytest.fixture()
def tables(spark, scratch):
    """A made-up workbook with an old month, and a newer page of January."""
    book = "state/a.example.org/top20.xlsx"
    cells = [(book, "Data", 1, 3, "February"), (book, "Data", 3, 3, "Old"), (book, "Data", 3, 4, "7"), (book, "Today", 1, 1, "h"), (book, "Today", 2, 1, "kept")]
    spark.createDataFrame([(*c, "s") for c in cells], SCHEMAS["workbook_cells"]).write.parquet(f"{scratch}/workbook_cells.parquet")
    page = (1, "a.example.org", "top20", ts(3), ts(3), 200, ranking_page([("1", "New", "5")]))
    snapshots_df(spark, [page]).write.parquet(f"{scratch}/snapshots.parquet")
    return scratch


def test_exports_keep_stored_months_and_sheets(spark, tables):
    records = {}
    for r in ranking.export_refreshed_json(spark, tables).collect():
        records.setdefault(r.export_name, {})[r.position] = json.loads(r.record)
    slot = next(r for r in records["data.json"].values() if r.get("January") == "New")
    assert slot["February"] == "Old"
    assert [r["h"] for r in records["today.json"].values()] == ["kept"]


def test_a_missing_month_column_stops_the_refresh(spark, tables):
    with pytest.raises(ValueError, match="March.*a.example.org"):
        ranking.refresh(spark, tables, month="March")


def test_every_request_is_found_or_explained(spark, small):
    found = lookup.invoice_lookup(spark, small)
    missed = lookup.explain_lookup_misses(spark, small)
    assert found.count() == found.filter("found").count() + missed.count()
    assert found.filter("NOT found").join(missed, "request_id", "left_anti").count() == 0
    txns = [(1, "TF", 1, "A", False), (2, "XX", 2, "B", True), (3, "TF", 3, None, True), (4, "TF", 4, "C", True)]
    table = spark.createDataFrame([(*t, 1) for t in txns], "txn_id long, company_id string, order_number long, invoice_number string, unmatched boolean, line_seq int")
    keys = spark.createDataFrame([(n, n, "ok") for n in range(1, 6)] + [(6, None, "empty")], "request_id long, order_number long, status string")
    reasons = {r.request_id: r.reason for r in L.explain_misses(keys, table).collect()}
    assert reasons == {1: "settled", 2: "other_company", 3: "no_invoice_number", 5: "unknown_order", 6: "bad_key"}


def test_drift_counts_forms_outside_the_training_range(spark, small):
    trained = spark.createDataFrame([(3,), (5,)], "x long")
    forms = spark.createDataFrame([(1,), (4,), (9,), (9,)], "x long")
    (row,) = drift.compare_features("m", trained, forms, ["x"]).collect()
    assert tuple(row) == ("m", "x", 2, 3, 5, 4.0, 4, 5.75, 1, 2)
    (row,) = drift.compare_features("m", trained.limit(0), forms.limit(0), ["x"]).collect()
    assert tuple(row) == ("m", "x", 0, None, None, None, 0, None, 0, 0)
    assert drift.form_training_drift(spark, small).select(F.count("*")).first()[0] == 6
