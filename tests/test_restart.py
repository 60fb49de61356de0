"""Jobs called again with the folder of an earlier run, and tables with unusual values."""

import json

import pytest

from helpers import ranking_page, rows_of, snapshots_df, ts
from tablewright.functions.markup import scan_page
from tablewright.operators import lookup as L
from tablewright.operators import workbooks as W
from tablewright.plans import ranking, streams
from tablewright.sources.sinks import write_table
from tablewright.sources.tables import SCHEMAS


@pytest.mark.parametrize("job", [streams.lookup_requests_stream, streams.score_student_forms_stream, streams.score_house_forms_stream])
def test_a_stream_resumes_without_repeats(spark, small, scratch, job):
    first = rows_of(job(spark, small, run=f"{scratch}/run"))
    assert first and max(first.values()) == 1
    assert rows_of(job(spark, small, run=f"{scratch}/run")) == first


def test_a_refresh_resumes_in_its_folder(spark, small, scratch):
    first = ranking.refresh(spark, small, run=f"{scratch}/run")
    again = ranking.refresh(spark, small, run=f"{scratch}/run")
    for name in ("history", "exports", "publish"):
        assert rows_of(again[name]) == rows_of(first[name])


def test_sources_stay_text_and_empty_results_have_columns(spark, scratch):
    # a made-up source whose name looks like a number, and no daily page at all
    page = (1, "0123", "top20", ts(3), ts(3), 200, ranking_page([("1", "A", "5")]))
    snapshots_df(spark, [page]).write.parquet(f"{scratch}/snapshots.parquet")
    assert {r.source for r in ranking.top20_sheet_state(spark, scratch).collect()} == {"0123"}
    assert ranking.today_sheet_state(spark, scratch).count() == 0
    empty = spark.createDataFrame([], "k string, v int")
    assert write_table(empty, f"{scratch}/empty", ["k"]).columns == ["k", "v"]


def test_exported_records_keep_unusual_values(spark):
    # made-up cells: line separators in a text, and numbers beyond their types
    values = {"text": "a b\u0085c", "count": "12345678901234567890", "size": "1e999"}
    cells = [("w", "S", row, col, text, "s") for col, (name, value) in enumerate(values.items(), 1) for row, text in ((1, name), (2, value))]
    (row,) = W.export_tables_json(spark.createDataFrame(cells, SCHEMAS["workbook_cells"])).collect()
    record = json.loads(row.record, parse_float=str)
    assert record == {"text": "a b\u0085c", "count": 12345678901234567890, "size": "1e999"}


def test_a_text_node_with_a_bare_bracket_is_one_text():
    table = "<table><tr><th>h</th></tr><tr><td> a < b <b> c </b></td></tr></table>"
    assert scan_page(table * 3)["third_rows"][-1] == ["a < bc"]


@pytest.mark.parametrize("body, rows", [('[{"invoiceNumber":"A"}]', 1), ('[{"invoiceNumber":"A"}] ]', 0), ('[{"invoiceNumber":"A"}], [1', 0), ("[1] x", 0)])
def test_only_complete_bodies_are_decoded(spark, body, rows):
    responses = spark.createDataFrame([(1, 1, 200, body, ts(1))], SCHEMAS["lookup_responses"])
    assert L.decode_lookup_responses(responses).count() == rows
