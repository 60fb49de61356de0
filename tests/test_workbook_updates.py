"""Updates of stored workbooks: against the rules applied cell by cell, from run to run."""

import pytest

from helpers import ranking_page, rows_of, snapshots_df, ts
from tablewright.operators import workbooks as W
from tablewright.plans import ranking
from tablewright.sources.tables import SCHEMAS


def addressed(cells):
    return {(c.workbook, c.sheet, c.row, c.col): c.value for c in cells if c.value is not None}


BOOKS = {name: f"state/{name}.example.org/top20.xlsx" for name in "abcd"}


@pytest.fixture()
def tables(spark, scratch):
    """Made-up workbooks: a with a ranking, b without a column for the month, c without a
    valid page, d whose newest page has a container without rows."""
    cells = [(b, *c, "s") for b in BOOKS.values() for c in [
        ("Data", 1, 3, "March"), ("Data", 2, 3, "Modell"), ("Data", 3, 3, "Old"), ("Data", 4, 4, "8"), ("Data", 3, 5, "beside"), ("Data", 23, 3, "below"),
        ("Top20", 1, 1, "Rank"), ("Top20", 2, 2, "Old"), ("Today", 2, 1, "kept"), ("Notes", 1, 1, "hand-written")]]
    cells = [(*c[:4], "march" if c[0] == BOOKS["b"] and c[4] == "March" else c[4], "s") for c in cells]
    spark.createDataFrame(cells, SCHEMAS["workbook_cells"]).write.parquet(f"{scratch}/workbook_cells.parquet")
    page = lambda n, name, html, status=200: (n, f"{name}.example.org", "top20", ts(3, month=3), ts(3, month=3), status, html)
    empty = '<body><div class="row justify-content-center"></div></body>'
    pages = [page(1, "a", ranking_page([("1", "New", "5")])), page(2, "b", ranking_page([("1", "New", "5")])), page(3, "c", "", 500), page(4, "d", empty)]
    snapshots_df(spark, pages).write.parquet(f"{scratch}/snapshots.parquet")
    return scratch


def test_the_refresh_carries_its_tables_to_the_next_run(spark, tables, scratch):
    state = f"{tables}/state"
    first = ranking.refresh(spark, tables, state=state)
    assert {r.source for r in first["top20"].collect()} == {"a.example.org", "b.example.org"}
    # next run: only a newer failed page of a, a late one of b, and a source without a workbook
    late = (6, "b.example.org", "top20", ts(1, month=3), ts(9, month=3), 200, ranking_page([("1", "Late", "1")]))
    new = (7, "e.example.org", "top20", ts(5, month=4), ts(5, month=4), 200, ranking_page([("1", "First", "3")]))
    import os
    os.makedirs(f"{scratch}/next")
    snapshots_df(spark, [(5, "a.example.org", "top20", ts(9, month=3), ts(9, month=3), 404, None), late, new]).write.parquet(f"{scratch}/next/snapshots.parquet")
    spark.read.parquet(f"{tables}/workbook_cells.parquet").write.parquet(f"{scratch}/next/workbook_cells.parquet")
    second = ranking.refresh(spark, f"{scratch}/next", state=state)
    kept = lambda out, name, source: rows_of(out[name].filter(f"source = '{source}.example.org'"))
    for source in "ab":
        for name in ("top20", "history"):
            assert kept(second, name, source) == kept(first, name, source)
    before, after = addressed(first["workbooks"].collect()), addressed(second["workbooks"].collect())
    assert {k: v for k, v in after.items() if "/e." not in k[0]} == before
    assert after["state/e.example.org/top20.xlsx", "Data", 3, 7] == "First"


def test_archived_months_get_their_year_from_the_copy(spark):
    # made-up copies of two years; the last one has no real date
    def copy(day, **months):
        name = f"state/a/archive/top20-{day}.xlsx"
        for i, (month, models) in enumerate(months.items()):
            yield (name, "Data", 1, 2 * i + 1, month, "s")
            for slot, model in enumerate(models):
                yield (name, "Data", 3 + slot, 2 * i + 1, model, "s")
    rows = [*copy("2023-05-01", March=["old"], May=["may 23"], June=["june 22"]), *copy("2024-03-10", March=["mar 24", None, "x"], April=["apr 23"], May=[None], June=["june 23"]),
            *copy("2024-13-01", March=["never"])]
    got = {}
    for r in W.history_from_archives(spark.createDataFrame(rows, SCHEMAS["workbook_cells"])).collect():
        got.setdefault(r.year_month, {})[r.slot] = r.Model
    assert {k: v[1] for k, v in got.items()} == {"2023-03": "old", "2023-05": "may 23", "2022-06": "june 22", "2024-03": "mar 24", "2023-04": "apr 23", "2023-06": "june 23"}
    assert got["2024-03"][2] is None and got["2024-03"][3] == "x" and len(got["2024-03"]) == 20
