"""Workbook cells: month headers, schema inference and JSON export, on made-up cells."""

import json

import pytest

from tablewright.operators import workbooks as W
from tablewright.sources.tables import SCHEMAS

# Every workbook and cell below is made up for the tests.


def cells(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["workbook_cells"])


def test_month_columns_leftmost_and_exact(spark):
    df = cells(spark, [
        ("a.xlsx", "Data", 1, 5, "March", "s"), ("a.xlsx", "Data", 1, 9, "March", "s"),
        ("b.xlsx", "Data", 1, 1, "march", "s"), ("b.xlsx", "Data", 1, 3, "May ", "s"),
        ("c.xlsx", "Top20", 1, 1, "Rank", "s"),
    ])
    assert {(r.workbook, r.month, r.col) for r in W.locate_month_columns(df).collect()} == {("a.xlsx", "March", 5)}
    errors = {(r.workbook, r.month): r.near_match for r in W.month_header_errors(df).collect()}
    assert ("a.xlsx", "March") not in errors and errors[("a.xlsx", "April")] is False
    assert errors[("b.xlsx", "March")] is True and errors[("b.xlsx", "May")] is True
    assert sum(1 for k in errors if k[0] == "c.xlsx") == 12


def test_seeded_history_reads_rows_3_to_22(spark):
    df = cells(spark, [
        ("a.xlsx", "Data", 1, 3, "June", "s"), ("a.xlsx", "Data", 2, 3, "Modell", "s"),
        ("a.xlsx", "Data", 3, 3, "Alpha", "s"), ("a.xlsx", "Data", 3, 4, "1 234", "s"),
        ("a.xlsx", "Data", 22, 3, "Omega", "s"), ("a.xlsx", "Data", 23, 3, "beyond", "s"),
    ])
    got = {r.slot: (r.Model, r.Sales) for r in W.seed_history_from_workbooks(df).collect()}
    assert len(got) == 20 and got[1] == ("Alpha", "1 234") and got[20] == ("Omega", None) and got[2] == (None, None)


@pytest.fixture()
def summary(spark):
    return cells(spark, [
        ("w.xlsx", "Summary", 1, 1, "k", "s"), ("w.xlsx", "Summary", 1, 3, "v", "s"), ("w.xlsx", "Summary", 1, 4, "v", "s"),
        ("w.xlsx", "Summary", 1, 5, "t", "s"), ("w.xlsx", "Summary", 1, 6, "f", "s"),
        ("w.xlsx", "Summary", 2, 1, "a", "s"), ("w.xlsx", "Summary", 2, 2, "1", "n"), ("w.xlsx", "Summary", 2, 3, "1 234", "s"),
        ("w.xlsx", "Summary", 2, 4, "2.5", "n"), ("w.xlsx", "Summary", 2, 5, "TRUE", "b"), ("w.xlsx", "Summary", 2, 6, "NA", "e"),
        ("w.xlsx", "Summary", 3, 2, "", "s"),
        ("w.xlsx", "Summary", 4, 1, "b/c", "s"), ("w.xlsx", "Summary", 4, 2, "2", "n"), ("w.xlsx", "Summary", 4, 3, "7", "n"),
        ("w.xlsx", "Summary", 4, 4, "3", "n"), ("w.xlsx", "Summary", 4, 5, "FALSE", "b"),
        ("w.xlsx", "Top20", 1, 1, "Rank", "s"),
    ])


def test_schema_names_and_types(summary):
    got = {(r.sheet, r.col): (r.name, r.type) for r in W.infer_sheet_schema(summary).collect()}
    assert got == {
        ("Summary", 1): ("k", "string"), ("Summary", 2): ("Unnamed: 1", "bigint"), ("Summary", 3): ("v", "string"),
        ("Summary", 4): ("v.1", "double"), ("Summary", 5): ("t", "boolean"), ("Summary", 6): ("f", "string"),
        ("Top20", 1): ("Rank", "string"),
    }
    sizes = {r.sheet: (r.n_columns, r.n_rows) for r in W.workbook_ingest(summary).collect()}
    assert sizes == {"Summary": (6, 3), "Top20": (1, 0)}


def test_export_keeps_nulls_and_blank_rows(summary):
    rows = {(r.export_name, r.position): json.loads(r.record) for r in W.export_tables_json(summary).collect()}
    assert set(rows) == {("summary.json", 0), ("summary.json", 1), ("summary.json", 2)}
    assert rows[("summary.json", 0)] == {"k": "a", "Unnamed: 1": 1, "v": "1 234", "v.1": 2.5, "t": True, "f": None}
    assert rows[("summary.json", 1)] == {"k": None, "Unnamed: 1": None, "v": None, "v.1": None, "t": None, "f": None}
    assert rows[("summary.json", 2)] == {"k": "b/c", "Unnamed: 1": 2, "v": "7", "v.1": 3.0, "t": False, "f": None}


def test_top20_block_reads_b65_to_c84(spark):
    df = cells(spark, [("w.xlsx", "Top20", 65, 2, "Alpha", "s"), ("w.xlsx", "Top20", 65, 3, "", "s"),
                       ("w.xlsx", "Top20", 84, 3, "9", "n"), ("w.xlsx", "Top20", 85, 2, "no", "s")])
    got = {r.slot: (r.Model, r.Sales) for r in W.workbook_top20_block(df).collect()}
    assert len(got) == 20 and got[1] == ("Alpha", "") and got[20] == (None, "9")
