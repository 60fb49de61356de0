"""Ranking and daily pages through the Spark operators, on small made-up captures."""

import pytest
from pyspark.sql import functions as F

from helpers import ranking_page, snapshots_df, ts
from tablewright.operators import history as H
from tablewright.operators import pages as P
from tablewright.sources.tables import read_table

# All sources, models and pages below are made up for the tests.
SRC = "stats.example.net"


def block_rows(n, tag):
    return [(str(i), f"{tag} {i}", f"{i * 10}") for i in range(1, n + 1)]


@pytest.fixture(scope="module")
def captures(spark):
    pages = [
        (1, SRC, "top20", ts(5, 3), ts(5, 3), 200, ranking_page(block_rows(20, "A"))),
        (2, SRC, "top20", ts(20, 3), ts(20, 3), 200, ranking_page(block_rows(7, "B"))),
        (2, SRC, "top20", ts(20, 3), ts(20, 3), 200, ranking_page(block_rows(7, "B"))),  # replayed copy
        (3, SRC, "top20", ts(10, 3), ts(25, 3), 200, ranking_page(block_rows(20, "Late"))),  # older, arrives later
        (4, SRC, "top20", ts(1, 4), ts(1, 4), 500, None),
        (5, SRC, "top20", ts(2, 4), ts(2, 4), 200, ranking_page(block_rows(20, "W")[:19] + [("20", "W 20", "1", "x")])),
        (6, SRC, "top20", ts(3, 4), ts(3, 4), 200, ranking_page(block_rows(20, "N"), container='class="row"')),
        (7, SRC, "top20", ts(4, 5, 2023), ts(4, 5, 2023), 200, ranking_page(block_rows(20, "Y23"))),
        (8, SRC, "top20", ts(4, 5, 2024), ts(4, 5, 2024), 200, ranking_page(block_rows(20, "Y24"))),
        (9, SRC, "today", ts(6, 3), ts(6, 3), 200,
         "<body><table></table><table></table><table><tr><th>a</th><th>b</th><th>c</th></tr>"
         "<tr><td>x</td><td>1</td></tr><tr><td>Alpha <b>One</b></td></tr></table></body>"),
        (10, SRC, "today", ts(7, 3), ts(7, 3), 200,
         "<body><table></table><table></table><table><tr><th>a</th></tr><tr><td>x</td><td>1</td></tr></table></body>"),
        (11, SRC, "today", ts(8, 3), ts(8, 3), 404, None),
        (12, "other.example.net", "today", ts(8, 3), ts(8, 3), 200,
         "<body><table></table><table></table><table><tr><td>h</td></tr><tr><td>x</td><td>1</td></tr>"
         "<tr><td>y</td></tr></table></body>"),
        (13, SRC, "today", ts(9, 3), ts(9, 3), 200, "<body><table></table><table></table></body>"),
    ]
    return P.parse_pages(snapshots_df(spark, pages)).cache()


def test_reject_reasons(captures):
    got = {r.page_id: r.reason for r in P.reject_malformed_pages(captures).collect()}
    assert got == {4: "status", 5: "width", 6: "no_container", 10: "too_wide", 11: "status", 13: "few_tables"}


def test_container_rows_keep_header_rows_in_place(captures):
    rows = P.extract_top20_rows(captures).filter("page_id = 1").orderBy("row_pos").collect()
    assert [r.row_pos for r in rows] == list(range(1, 84))
    header_rows = [r.row_pos for r in rows if r.Rank is None and r.Model is None and r.Sales is None]
    assert header_rows == [21, 42, 63]


def test_block_is_the_fourth_table_and_short_blocks_are_null(captures):
    block = {(r.page_id, r.slot): (r.Model, r.Sales) for r in P.current_month_block(captures).collect()}
    assert block[(1, 1)] == ("A 1", "10") and block[(1, 20)] == ("A 20", "200")
    assert block[(2, 7)] == ("B 7", "70") and block[(2, 8)] == (None, None)
    assert len([k for k in block if k[0] == 2]) == 20


def test_history_latest_snapshot_wins_and_late_older_changes_nothing(captures):
    hist = H.build_history(captures, "month")
    march = {r.slot: (r.Model, r.page_id) for r in hist.filter("month = 'March'").collect()}
    assert len(march) == 20
    assert march[1] == ("B 1", 2) and march[8] == (None, 2) and march[20] == (None, 2)
    may = {r.page_id for r in hist.filter("month = 'May'").collect()}
    assert may == {8}  # the same month a year later replaces the earlier year
    assert hist.filter("month = 'April'").count() == 0  # failed and invalid pages never change history


def test_history_is_independent_of_duplicates_and_order(spark, captures):
    once = H.build_history(captures, "month")
    twice = H.build_history(captures.unionByName(captures).repartition(3), "month")
    assert sorted(once.collect()) == sorted(twice.collect())


def test_year_month_history_keeps_both_years(captures):
    hist = H.build_history(captures, "year_month")
    assert {r.year_month for r in hist.select("year_month").distinct().collect()} == {"2024-03", "2023-05", "2024-05"}


def test_change_log_matches_arrival_order(captures):
    log = {r.page_id: (r.replaced_page_id, r.changed_slots) for r in H.history_change_log(captures).collect()}
    # page 1 arrives first; page 2 replaces it; page 3 is older and arrives later, so it never wins
    assert log[1] == (None, 20)
    assert log[2] == (1, 20)
    assert 3 not in log
    assert log[7] == (None, 20) and log[8] == (7, 20)


def test_today_rows_pad_with_headers_and_without(captures):
    rows = sorted((r.page_id, r.row_pos, r.col_pos, r.header, r.value) for r in P.extract_today_rows(captures).collect())
    assert rows == [
        (9, 1, 0, "a", "x"), (9, 1, 1, "b", "1"), (9, 1, 2, "c", ""),
        (9, 2, 0, "a", "AlphaOne"), (9, 2, 1, "b", ""), (9, 2, 2, "c", ""),
        (12, 1, 0, "0", "x"), (12, 1, 1, "1", "1"), (12, 2, 0, "0", "y"), (12, 2, 1, "1", None),
    ]


def test_sheet_states_keep_the_latest_valid_page(captures):
    top = P.top20_sheet_state(captures).select("source", "page_id").distinct().collect()
    assert [(r.source, r.page_id) for r in top] == [(SRC, 8)]
    today = {r.source: r.page_id for r in P.today_sheet_state(captures).select("source", "page_id").distinct().collect()}
    assert today == {SRC: 9, "other.example.net": 12}


def test_strict_policy_fails_on_a_failed_ranking_capture(spark, captures):
    frame = snapshots_df(spark, [(4, SRC, "top20", ts(1, 4), ts(1, 4), 500, None)])
    with pytest.raises(RuntimeError):
        P.route_by_status(frame, "strict")
    routed = P.route_by_status(frame, "skip").collect()
    assert [(r.page_id, r.accepted) for r in routed] == [(4, False)]


def test_month_report_layout(captures):
    report = H.month_report(H.build_history(captures, "month"))
    assert report.columns[:4] == ["source", "slot", "January_Model", "January_Sales"]
    assert report.columns[-1] == "December_Sales" and len(report.columns) == 26
    row = report.filter(F.col("slot") == 1).first()
    assert row.March_Model == "B 1" and row.May_Model == "Y24 1" and row.January_Model is None


def test_units_total_sums_over_sources(spark):
    # made-up series rows for the test
    series = spark.createDataFrame(
        [("a", "2024-01", 1, "X", 10), ("b", "2024-01", 3, "X", None), ("b", "2024-01", 2, "X", 5),
         ("a", "2024-01", 2, "Y", None)],
        "source string, year_month string, slot int, Model string, units bigint",
    )
    got = {r.Model: (r.units, r.sources, r.best_slot) for r in H.model_month_units_total(series).collect()}
    assert got == {"X": (15, 2, 1), "Y": (None, 1, 2)}


def test_general_extraction_on_stored_web_pages(spark, data_dir):
    pages = spark.read.parquet(f"{data_dir}/sf0.01/pages.parquet")
    rows = P.extract_rows(pages, "body > nav", "li", "a")
    assert rows.count() == 1413
    assert P.extract_table(pages).count() == 0


def test_selector_forms():
    from tablewright.functions.markup import Selector, scan_page

    page = "<body><nav><ul><li><a>A</a> <a>B</a></li><li>x</li></ul></nav><div><nav><li>no</li></nav></div></body>"
    assert scan_page(page, Selector.parse("body > nav", "li", "a"))["container_rows"] == [["A", "B"], []]
    # a row is not its own descendant, so an li row has no li cells
    assert scan_page(page, Selector.parse("div > nav", "li", "li"))["container_rows"] == [[]]
    with pytest.raises(ValueError):
        Selector.parse("a > b > c")


def test_daily_tables_align_under_fixed_columns(spark):
    # made-up daily tables of one source whose headers changed
    def page(n, headers, *rows):
        head = "".join(f"<th>{h}</th>" for h in headers)
        body = "".join("<tr>" + "".join(f"<td>{c}</td>" for c in r) + "</tr>" for r in rows)
        return (n, "a", "today", ts(n), ts(n), 200, f"<body><table></table><table></table><table><tr>{head}</tr>{body}</table></body>")
    pages = [page(3, ["Model", "Year", "Day"], ["x", "7", "1"]), page(1, ["Model", "Day"], ["y", "2"], ["z"]), page(2, ["Model", "Model"], ["u"]),
             page(4, ["Model", ""], ["u"]), page(5, [], ["p", "q"]), page(6, ["New"])]
    parsed = P.parse_pages(snapshots_df(spark, pages))
    columns = P.today_columns(parsed)
    assert columns.first().columns == ["Model", "Day", "Year", "0", "1", "New"]
    got = {(r.page_id, r.row_pos): r.cells for r in P.align_today_tables(parsed, columns).collect()}
    none = [None] * 3
    assert got == {(3, 1): ["x", "1", "7", *none], (1, 1): ["y", "2", None, *none], (1, 2): ["z", "", None, *none], (5, 1): [*none, "p", "q", None]}
    assert {r.page_id for r in P.unclear_today_tables(parsed).collect()} == {2, 4}


def test_aligned_cells_equal_the_extracted_ones(spark, data_dir):
    from tablewright.plans import ranking

    tables = f"{data_dir}/sf0.01"
    cells, pages = {}, {}
    for r in ranking.extract_today_rows(spark, tables).collect():
        pages.setdefault(r.page_id, {})[r.col_pos] = r.header
        cells.setdefault((r.page_id, r.row_pos), {})[r.header] = r.value
    unclear = {p for p, names in pages.items() if "" in names.values() or len(set(names.values())) < len(names)}
    columns = {r.source: r.columns for r in P.today_columns(P.parse_pages(read_table(spark, tables, "snapshots"), "today")).collect()}
    got = {(r.page_id, r.row_pos): {c: v for c, v in zip(columns[r.source], r.cells, strict=True) if c in pages[r.page_id].values()}
           for r in ranking.align_today_tables(spark, tables).collect()}
    assert got == {k: v for k, v in cells.items() if k[0] not in unclear}
