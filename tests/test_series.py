"""Rankings over months, years and days, and outages, on made-up captures."""

import datetime as dt
import re
from collections import defaultdict

import pandas as pd
import pytest

from helpers import ranking_page, snapshots_df, ts
from tablewright.operators import history as H
from tablewright.operators import pages as P
from tablewright.plans import ranking

A, B = "a.example.net", "b.example.net"


def table(*models):
    return [(str(k), name, units) for k, (name, units) in enumerate(models, 1)] + [("", "", "")] * (20 - len(models))


def day_page(*rows):
    body = "".join("<tr>" + "".join(f"<td>{c}</td>" for c in row) + "</tr>" for row in rows)
    return f"<body><table></table><table></table><table><tr><th>m</th><th>n</th></tr>{body}</table></body>"


def test_later_pages_settle_a_month_and_years_are_ranked(spark):
    empty = [("", "", "")] * 20
    january = ranking_page(table(("X", "5"), ("Y", "1,000")), [empty, empty, table(("X", "7"))])
    march = ranking_page(table(("X", "?")), [table(("Y", "9")), table(("X", "1 100"), ("Y", "1100")), table(("Z", "2"))])
    pages = [(1, A, "top20", ts(31), ts(31), 200, january), (2, A, "top20", ts(31, 3), ts(31, 3), 200, march)]
    settled = H.settled_month_history(P.parse_pages(snapshots_df(spark, pages + pages[:1])))
    got = {(r.year_month, r.slot): (r.Model, r.Sales, r.page_id, r.settled) for r in settled.collect()}
    assert len(got) == 20 * len({month for month, _ in got})
    assert got["2024-01", 1] == ("X", "1 100", 2, True) and got["2024-01", 2] == ("Y", "1100", 2, True)
    assert got["2023-12", 1] == ("Y", "9", 2, True) and got["2024-03", 1] == ("X", "?", 2, False)
    years = {(r.year, r.Model): (r.units, r.months, r.place, r.previous_units) for r in H.yearly_model_ranking(settled).collect() if r.Model}
    assert years == {
        (2023, "Y"): (9, 1, 1, None), (2024, "X"): (1100, 2, 1, None), (2024, "Y"): (1100, 1, 1, 9), (2024, "Z"): (2, 1, 3, None),
    }


def test_daily_counts_come_from_the_last_page_of_a_day(spark):
    pages = [
        (1, A, "today", ts(1, hour=8), ts(1), 200, day_page(("X", "1"))),
        (2, A, "today", ts(1, hour=9), ts(1), 200, day_page(("X", "1,002"), ("Total", "-"), ("X", "3"), ("Y",))),
        (3, A, "today", ts(1, hour=10), ts(1), 500, None),
        (4, B, "today", ts(2), ts(2), 200, day_page()),
    ]
    got = sorted(tuple(r) for r in P.daily_model_series(P.parse_pages(snapshots_df(spark, pages))).collect())
    assert got == [(A, dt.date(2024, 1, 1), 1, "X", 1002, 2), (A, dt.date(2024, 1, 1), 3, "X", 3, 2)]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_outages_equal_a_walk_over_the_captures(spark, data_dir, folder):
    tables = f"{data_dir}/{folder}"
    reasons = {r.page_id: r.reason for r in ranking.reject_malformed_pages(spark, tables).collect()}
    captures = pd.read_parquet(f"{tables}/snapshots.parquet", columns=["page_id", "source", "page_type", "snapshot_ts"]).drop_duplicates("page_id")
    expected, state = {}, defaultdict(lambda: None)
    for r in captures.sort_values(["snapshot_ts", "page_id"]).itertuples():
        key = (r.source, r.page_type)
        if r.page_id not in reasons:
            if state[key]:
                state[key][-1] = r.snapshot_ts
            state[key] = None
            continue
        if state[key] is None:
            state[key] = expected[r.page_id] = [*key, r.snapshot_ts, r.snapshot_ts, 0, set(), None]
        run = state[key]
        run[3], run[4] = r.snapshot_ts, run[4] + 1
        run[5].add(reasons[r.page_id])
    got = {r.first_page_id: [r.source, r.page_type, r.started_ts, r.last_failed_ts, r.pages, r.reasons, r.recovered_ts]
           for r in ranking.source_outages(spark, tables).collect()}
    assert got == {k: [*v[:5], sorted(v[5]), v[6]] for k, v in expected.items()}
    assert sum(v[4] for v in got.values()) == len(reasons)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_new_registrations_and_daily_places_equal_a_walk_over_the_pages(spark, data_dir, folder):
    tables = f"{data_dir}/{folder}"
    captures = pd.read_parquet(f"{tables}/snapshots.parquet", columns=["page_id", "source", "snapshot_ts"]).drop_duplicates("page_id")
    page = {r.page_id: (r.source, r.snapshot_ts) for r in captures.itertuples()}
    number = lambda text: int(t) if text is not None and (t := re.sub(r"[\s,]", "", text)).isascii() and t.isdigit() else None
    blocks = defaultdict(dict)
    for r in ranking.current_month_block(spark, tables).collect():
        blocks[r.page_id][r.slot] = (r.Model, number(r.Sales))

    newest = {page[i]: i for i in sorted(blocks)}
    last, expected = {}, {}
    for (source, at), i in sorted(newest.items()):
        for slot, (model, units) in sorted(blocks[i].items()):
            if model is None or units is None or (i, model) in expected:
                continue
            since, before = last.get((source, model, at.year, at.month), (dt.datetime(at.year, at.month, 1), 0))
            expected[i, model] = (source, at, units, since, units - before)
            last[source, model, at.year, at.month] = (at, units)
    got = ranking.new_registrations(spark, tables).collect()
    assert {(r.page_id, r.Model): tuple(r[2:]) for r in got} == expected and len(got) == len(expected)

    places = {(r.source, r.day, r.position): r for r in ranking.daily_counts_in_ranking(spark, tables).collect()}
    daily = ranking.daily_model_series(spark, tables).collect()
    assert len(places) == len(daily) > 0
    bare = lambda text: "".join(text.split())
    for r in daily:
        at = page[r.page_id][1]
        seen = [(t, i) for i in blocks for s, t in [page[i]] if s == r.source and t <= at and (t.year, t.month) == (at.year, at.month)]
        i = max(seen)[1] if seen else None
        match = next(((s, m, u) for s, (m, u) in sorted(blocks.get(i, {}).items()) if m is not None and bare(m) == bare(r.Model)), (None,) * 3)
        found = places[r.source, r.day, r.position]
        assert tuple(found[3:]) == (r.Model, r.units, i, *match)
