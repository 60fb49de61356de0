"""Shared helpers: made-up capture pages and order-insensitive comparison."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

from tablewright.sources.tables import SCHEMAS

TABLES = [t for t in SCHEMAS if t != "pages"] + ["pages"]


def ts(day: int, month: int = 1, year: int = 2024, hour: int = 12) -> dt.datetime:
    return dt.datetime(year, month, day, hour, 0, 0)


def ranking_table(rows, header=("#", "Model", "Sales")):
    head = "<tr>" + "".join(f"<th>{h}</th>" for h in header) + "</tr>"
    body = "".join("<tr>" + "".join(f"<td>{c}</td>" for c in r) + "</tr>" for r in rows)
    return f"<table>{head}{body}</table>"


def ranking_page(current, earlier=None, container='class="row justify-content-center"', extra_body=""):
    """A made-up ranking page: three earlier tables, then the current month's table."""
    earlier = earlier if earlier is not None else [[(str(i), f"Old {i}", str(100 - i)) for i in range(1, 21)]] * 3
    tables = "".join(ranking_table(t) for t in earlier) + ranking_table(current)
    return f"<html><head><script>var t='<tr><td>x</td></tr>';</script></head><body>{extra_body}<div {container}>{tables}</div></body></html>"


def snapshot_rows(pages):
    """Rows for the snapshots schema from (page_id, source, page_type, snapshot_ts, ingested_ts, status, html)."""
    return [(pid, src, kind, f"https://{src}/", snap, ing, status, html) for pid, src, kind, snap, ing, status, html in pages]


def snapshots_df(spark, pages):
    return spark.createDataFrame(snapshot_rows(pages), SCHEMAS["snapshots"])


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def rows_of(df):
    return Counter(tuple(_norm(x) for x in r) for r in df.collect())


def duck_rows(tables_dir: str, sql: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    res = con.execute(sql)
    cols = [c[0] for c in res.description]
    return Counter(tuple(_norm(x) for x in r) for r in res.fetchall()), cols
