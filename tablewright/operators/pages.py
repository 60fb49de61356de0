"""Page operators: status routing, one HTML pass per capture, and the tables the
ranking and daily pages yield.

Plan shape.  Captures are filtered and projected before the Python pass (Catalyst
cannot push anything through ``mapInPandas``), and only status-200 bodies are sent
to it.  Pages are dealt evenly to tasks (see :func:`spread_for_python`), whose number grows
with the data.  Replayed copies (equal ``page_id``) are collapsed on the compact parse
result.  Everything after the pass is built-in array expressions.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions.markup import Selector, scan_page
from tablewright.functions.text import parse_units

PARSED_SCHEMA = (
    "page_id bigint, source string, page_type string, snapshot_ts timestamp_ntz, "
    "ingested_ts timestamp_ntz, status int, has_html boolean, has_container boolean, "
    "container_rows array<array<string>>, n_tables int, "
    "third_headers array<string>, third_rows array<array<string>>"
)

# Sheet row of the first slot of the current-month block is 65; sheet row is
# row_pos + 1, so slot s sits at row_pos 63 + s.
BLOCK_FIRST_ROW_POS = 64
BLOCK_SLOTS = 20
TOP20_COLUMNS = ("Rank", "Model", "Sales")
TASK_BYTES = 256 << 20
UNKNOWN_BYTES = 1 << 56  # Spark's estimate for input that it can't measure is larger


def distinct_pages(snapshots: DataFrame) -> DataFrame:
    """Collapse replayed copies: rows with equal ``page_id`` are copies."""
    return snapshots.dropDuplicates(["page_id"])


def route_by_status(snapshots: DataFrame, policy: str = "skip") -> DataFrame:
    """One row per page_id: page_id, page_type, status, accepted.

    ``accepted`` is true exactly when the status is 200 and there is a body.  Under
    ``strict`` the call fails when a top20 capture has a 4xx or 5xx status.
    """
    pages = distinct_pages(
        snapshots.select("page_id", "page_type", "status", F.col("html").isNotNull().alias("has_html"))
    )
    if policy == "strict":
        failed = pages.filter((F.col("page_type") == "top20") & F.col("status").between(400, 599))
        if not failed.isEmpty():
            raise RuntimeError("strict policy: a top20 capture failed with a 4xx or 5xx status")
    elif policy != "skip":
        raise ValueError(f"unknown policy {policy!r}")
    accepted = (F.col("status") == 200) & F.col("has_html")
    return pages.select("page_id", "page_type", "status", accepted.alias("accepted"))


def _scan_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        has_container, rows, n_tables, headers, third = [], [], [], [], []
        for html, page_type in zip(pdf["html"], pdf["page_type"]):
            if html is None:
                has_container.append(None)
                rows.append(None)
                n_tables.append(None)
                headers.append(None)
                third.append(None)
                continue
            found = scan_page(html)
            has_container.append(found["has_container"])
            n_tables.append(found["n_tables"])
            if page_type == "top20":
                rows.append(found["container_rows"])
                headers.append(None)
                third.append(None)
            else:
                rows.append(None)
                headers.append(found["third_headers"])
                third.append(found["third_rows"])
        yield pd.DataFrame({
            "page_id": pdf["page_id"],
            "source": pdf["source"],
            "page_type": pdf["page_type"],
            "snapshot_ts": pdf["snapshot_ts"],
            "ingested_ts": pdf["ingested_ts"],
            "status": pdf["status"],
            "has_html": pdf["has_html"],
            "has_container": pd.Series(has_container, dtype=object),
            "container_rows": pd.Series(rows, dtype=object),
            "n_tables": pd.Series(n_tables, dtype="Int32"),
            "third_headers": pd.Series(headers, dtype=object),
            "third_rows": pd.Series(third, dtype=object),
        })


def parse_pages(snapshots: DataFrame, page_type: str | None = None, collapse: bool = True) -> DataFrame:
    """One row per capture with the page's rows and layout flags.

    Only status-200 bodies are parsed; other captures keep their identity and status
    so that they can be reported.  ``page_type`` restricts the pass to one kind of
    page (the filter runs before the Python pass).  With ``collapse`` replayed copies
    are reduced to one row per page_id; consumers that take a maximum over pages are
    unaffected by copies and skip that shuffle.
    """
    if page_type is not None:
        snapshots = snapshots.filter(F.col("page_type") == page_type)
    projected = snapshots.select(
        "page_id", "source", "page_type", "snapshot_ts", "ingested_ts", "status",
        F.col("html").isNotNull().alias("has_html"),
        F.when(F.col("status") == 200, F.col("html")).alias("html"),
    )
    parsed = spread_for_python(projected).mapInPandas(_scan_batches, PARSED_SCHEMA)
    return distinct_pages(parsed) if collapse else parsed


def spread_for_python(df: DataFrame) -> DataFrame:
    """Deal the rows evenly to tasks: as many as the session shuffles to, and more for input
    that would give a task over ``TASK_BYTES``.

    Parsing a page takes far longer than moving it, and neither large files nor many
    copies of one page may leave the pass to a few tasks.  Spark sorts the rows first, so
    a task that runs again sees the same ones.
    """
    size = int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
    needed = -(-size // TASK_BYTES) if size < UNKNOWN_BYTES else 1
    return df.repartition(max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), needed))


# -- any stored documents ----------------------------------------------------------

DOCUMENT_SCHEMA = (
    "page_id bigint, has_container boolean, container_rows array<array<string>>, "
    "n_tables int, third_headers array<string>, third_rows array<array<string>>"
)


def scan_documents(pages: DataFrame, selector: Selector) -> DataFrame:
    """One HTML pass over any (page_id, html) table with a given container selector."""
    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            found = [scan_page(h, selector) if h is not None else None for h in pdf["html"]]
            yield pd.DataFrame({
                "page_id": pdf["page_id"],
                "has_container": pd.Series([f and f["has_container"] for f in found], dtype=object),
                "container_rows": pd.Series([f and f["container_rows"] for f in found], dtype=object),
                "n_tables": pd.Series([f and f["n_tables"] for f in found], dtype="Int32"),
                "third_headers": pd.Series([f and f["third_headers"] for f in found], dtype=object),
                "third_rows": pd.Series([f and f["third_rows"] for f in found], dtype=object),
            })
    return spread_for_python(pages.select("page_id", "html")).mapInPandas(scan, DOCUMENT_SCHEMA)


def extract_rows(
    pages: DataFrame,
    selector: str = "body > div.row.justify-content-center",
    row_tag: str = "tr",
    cell_tag: str = "td",
) -> DataFrame:
    """Every ``row_tag`` below the first element matching ``selector``, in document
    order: page_id, row_pos (0-based, the first row included), cells (texts of the
    row's ``cell_tag`` descendants, joined then stripped).  Pages without a match give
    no rows."""
    scanned = scan_documents(pages, Selector.parse(selector, row_tag, cell_tag))
    return scanned.filter(F.col("has_container")).select(
        "page_id", F.posexplode("container_rows").alias("row_pos", "cells")
    ).select("page_id", F.col("row_pos").cast("int").alias("row_pos"), "cells")


def extract_table(pages: DataFrame) -> DataFrame:
    """Rows of the third table of each document (nested tables count): page_id,
    row_pos (0-based tr index), cells (every text node stripped, then joined).
    Documents with fewer than three tables give nothing."""
    scanned = scan_documents(pages, Selector("table"))
    return scanned.filter(F.col("n_tables") >= 3).select(
        "page_id", F.posexplode("third_rows").alias("row_pos", "cells")
    ).select("page_id", F.col("row_pos").cast("int").alias("row_pos"), "cells")


# -- layout predicates over parsed pages (all Column expressions) -----------

def _accepted() -> Column:
    return (F.col("status") == 200) & F.col("has_html")


def _body_rows(rows: str) -> Column:
    """Every row except the first (row_pos 0)."""
    return F.filter(F.col(rows), lambda r, i: i > 0)


def top20_width() -> Column:
    """Cells in the widest container row after the first; 0 when there is none."""
    return F.coalesce(F.array_max(F.transform(_body_rows("container_rows"), lambda r: F.size(r))), F.lit(0))


def top20_valid() -> Column:
    """Status 200 with a body, a container, and a widest body row of exactly 3 cells, or
    no body row at all."""
    return (
        (F.col("page_type") == "top20") & _accepted() & F.col("has_container")
        & ((top20_width() == 3) | (F.size(_body_rows("container_rows")) == 0))
    )


def today_too_wide() -> Column:
    """The third table has th headers and a body row with more td cells than that."""
    n_headers = F.size(F.col("third_headers"))
    return (n_headers > 0) & F.exists(_body_rows("third_rows"), lambda r: F.size(r) > n_headers)


def today_has_table() -> Column:
    return (F.col("page_type") == "today") & _accepted() & (F.col("n_tables") >= 3)


def today_yields() -> Column:
    """A daily page that yields a table: accepted, three tables, no over-long row."""
    return today_has_table() & ~today_too_wide()


def reject_reason() -> Column:
    """First applicable reason a capture yields neither a ranking nor a daily table."""
    top20 = F.col("page_type") == "top20"
    today = F.col("page_type") == "today"
    return (
        F.when(~_accepted(), "status")
        .when(top20 & ~F.col("has_container"), "no_container")
        .when(top20 & ~top20_width().isin(0, 3), "width")
        .when(today & (F.col("n_tables") < 3), "few_tables")
        .when(today & today_too_wide(), "too_wide")
    )


def reject_malformed_pages(parsed: DataFrame) -> DataFrame:
    """One row per rejected page_id: page_id, source, page_type, snapshot_ts, reason."""
    return (
        parsed.withColumn("reason", reject_reason())
        .filter(F.col("reason").isNotNull())
        .select("page_id", "source", "page_type", "snapshot_ts", "reason")
    )


# -- ranking pages -------------------------------------------------------------

def extract_container_rows(parsed: DataFrame) -> DataFrame:
    """Every tr of the ranking container: page_id, row_pos (0-based), cells."""
    pages = parsed.filter((F.col("page_type") == "top20") & _accepted() & F.col("has_container"))
    return pages.select(
        "page_id", F.posexplode("container_rows").alias("row_pos", "cells")
    ).select("page_id", F.col("row_pos").cast("int").alias("row_pos"), "cells")


def bind_top20(rows: Column) -> Column:
    """Container rows after the first as structs of row_pos and Rank, Model, Sales."""
    return F.transform(
        _body_rows_expr(rows),
        lambda r: F.struct(
            r["pos"].alias("row_pos"),
            *[F.get(r["cells"], i).alias(name) for i, name in enumerate(TOP20_COLUMNS)],
        ),
    )


def _body_rows_expr(rows: Column) -> Column:
    with_pos = F.transform(rows, lambda r, i: F.struct(i.alias("pos"), r.alias("cells")))
    return F.filter(with_pos, lambda r: r["pos"] > 0)


def extract_top20_rows(parsed: DataFrame) -> DataFrame:
    """Rank, Model and Sales of every container row after the first, valid pages only."""
    pages = parsed.filter(top20_valid())
    return pages.select("page_id", F.inline(bind_top20(F.col("container_rows")))).select(
        "page_id", "row_pos", *TOP20_COLUMNS
    )


def block_slots(rows: Column, first: int = BLOCK_FIRST_ROW_POS) -> Column:
    """The 20 slots of the page's block that starts at row ``first`` (by default the current
    month's) as an array of (slot, Model, Sales)."""
    return F.transform(
        F.sequence(F.lit(1), F.lit(BLOCK_SLOTS)),
        lambda s: F.struct(
            s.alias("slot"),
            F.get(F.get(rows, s + (first - 1)), 1).alias("Model"),
            F.get(F.get(rows, s + (first - 1)), 2).alias("Sales"),
        ),
    )


def valid_blocks(parsed: DataFrame) -> DataFrame:
    """Valid ranking pages with their identity and ``block``, the 20-slot array."""
    return parsed.filter(top20_valid()).select(
        "page_id", "source", "snapshot_ts", "ingested_ts",
        block_slots(F.col("container_rows")).alias("block"),
    )


def current_month_block(parsed: DataFrame) -> DataFrame:
    """Exactly 20 rows per valid page: page_id, slot, Model, Sales."""
    return valid_blocks(parsed).select("page_id", F.inline("block"))


def top20_sheet_state(parsed: DataFrame) -> DataFrame:
    """Per source, the rows of its latest valid ranking page (ties: larger page_id).

    The winner is a ``max`` over a struct that carries the page's rows, so partial
    aggregation keeps one candidate per source per task and no join is needed.
    """
    page = F.struct("snapshot_ts", "page_id", F.col("container_rows").alias("rows"))
    return top20_rows(parsed.filter(top20_valid()).groupBy("source").agg(F.max(page).alias("ranking")))


def top20_rows(pages: DataFrame) -> DataFrame:
    """The Top20 table of each source from its page ``ranking`` (snapshot_ts, page_id, rows)."""
    return pages.select("source", "ranking.page_id", "ranking.snapshot_ts", F.inline(bind_top20(F.col("ranking.rows"))))


# -- daily pages -----------------------------------------------------------------

def today_cells(headers: Column, rows: Column) -> Column:
    """Long-form cells of a daily table: (row_pos, col_pos, header, value).

    With headers, rows are padded with '' to the header count.  Without, names are
    '0', '1', ... up to the widest row and short rows are padded with null.
    """
    body = _body_rows_expr(rows)
    n_headers = F.size(headers)
    width = F.coalesce(F.array_max(F.transform(body, lambda r: F.size(r["cells"]))), F.lit(0))
    n_cols = F.when(n_headers > 0, n_headers).otherwise(width)
    positions = F.transform(F.array_repeat(F.lit(0), n_cols), lambda x, i: i)
    per_row = F.transform(
        body,
        lambda r: F.transform(
            positions,
            lambda c: F.struct(
                r["pos"].alias("row_pos"),
                c.alias("col_pos"),
                F.when(n_headers > 0, F.get(headers, c)).otherwise(c.cast("string")).alias("header"),
                F.when(n_headers > 0, F.coalesce(F.get(r["cells"], c), F.lit(""))).otherwise(
                    F.get(r["cells"], c)
                ).alias("value"),
            ),
        ),
    )
    return F.flatten(per_row)


def extract_today_rows(parsed: DataFrame) -> DataFrame:
    """Long form of the third table of each yielding daily page."""
    pages = parsed.filter(today_yields())
    return pages.select("page_id", F.inline(today_cells(F.col("third_headers"), F.col("third_rows"))))


def today_headers(parsed: DataFrame) -> DataFrame:
    """Every th of the third table: page_id, source, col_pos, header."""
    pages = parsed.filter(today_has_table())
    return pages.select(
        "page_id", "source", F.posexplode("third_headers").alias("col_pos", "header")
    ).select("page_id", "source", F.col("col_pos").cast("int").alias("col_pos"), "header")


def today_header_versions(parsed: DataFrame) -> DataFrame:
    """Distinct header lists per source with page counts and first and last capture."""
    return (
        parsed.filter(today_has_table())
        .groupBy("source", F.col("third_headers").alias("headers"))
        .agg(
            F.count("*").alias("pages"),
            F.min("snapshot_ts").alias("first_seen"),
            F.max("snapshot_ts").alias("last_seen"),
        )
    )


def today_sheet_state(parsed: DataFrame) -> DataFrame:
    """Per source, the daily table of its latest yielding page; failed pages change nothing."""
    page = F.struct("snapshot_ts", "page_id", F.col("third_headers").alias("headers"), F.col("third_rows").alias("rows"))
    return today_rows(parsed.filter(today_yields()).groupBy("source").agg(F.max(page).alias("today")))


def today_rows(pages: DataFrame) -> DataFrame:
    """The Today table of each source, in long form, from its page ``today`` (snapshot_ts,
    page_id, headers, rows)."""
    return pages.select("source", "today.page_id", F.inline(today_cells(F.col("today.headers"), F.col("today.rows"))))


def daily_model_series(parsed: DataFrame) -> DataFrame:
    """The counts of each source's last yielding daily page of a day: source, day, position,
    Model, units, page_id.

    The first cell of a row names the model and the second holds its count; rows without
    a whole number there, such as headings, are left out.
    """
    latest = (
        parsed.filter(today_yields())
        .groupBy("source", F.to_date("snapshot_ts").alias("day"))
        .agg(F.max(F.struct("snapshot_ts", "page_id", "third_rows")).alias("w"))
    )
    rows = latest.select("source", "day", "w.page_id", F.inline(_body_rows_expr(F.col("w.third_rows"))))
    return rows.select(
        "source", "day", F.col("pos").cast("int").alias("position"), F.get("cells", F.lit(0)).alias("Model"),
        parse_units(F.get("cells", F.lit(1))).alias("units"), "page_id",
    ).filter(F.col("units").isNotNull())


def _clear_names(names: Column) -> Column:
    return ~F.array_contains(names, "") & (F.size(F.array_distinct(names)) == F.size(names))


def table_names(headers: Column, rows: Column) -> Column:
    """The column names of a daily table: its headers, or '0', '1', ... up to the widest row."""
    width = F.coalesce(F.array_max(F.transform(_body_rows_expr(rows), lambda r: F.size(r["cells"]))), F.lit(0))
    return F.when(F.size(headers) > 0, headers).otherwise(F.transform(F.array_repeat(F.lit(""), width), lambda _, i: i.cast("string")))


def today_columns(parsed: DataFrame) -> DataFrame:
    """source, columns: the names of all daily tables of a source whose names are clear (none
    empty, none twice), in the order in which they first appeared."""
    pages = parsed.filter(today_yields()).withColumn("names", table_names(F.col("third_headers"), F.col("third_rows"))).filter(_clear_names(F.col("names")))
    # few header lists, so names are counted once for each list and not for each page
    first = pages.groupBy("source", "names").agg(F.min(F.struct("snapshot_ts", "page_id")).alias("at"))
    named = first.select("source", "at", F.posexplode("names").alias("place", "name")).groupBy("source", "name").agg(F.min(F.struct("at", "place")).alias("at"))
    return named.groupBy("source").agg(F.transform(F.array_sort(F.collect_list(F.struct("at", "name"))), lambda c: c["name"]).alias("columns"))


def align_today_tables(parsed: DataFrame, columns: DataFrame) -> DataFrame:
    """The rows of all daily tables with clear names: page_id, row_pos, source and cells, one
    for each of the source's ``columns``; null where the page lacks the column."""
    names = table_names(F.col("third_headers"), F.col("third_rows"))
    pages = parsed.filter(today_yields()).withColumn("names", names).filter(_clear_names(F.col("names"))).join(columns, "source")
    places = F.transform("columns", lambda c: F.array_position("names", c).cast("int"))
    rows = pages.withColumn("places", places).select(
        "page_id", "source", "places", (F.size("third_headers") > 0).alias("_padded"), F.inline(_body_rows_expr(F.col("third_rows")))
    )
    cell = lambda at: F.when(at > 0, F.coalesce(F.get("cells", at - 1), F.when(F.col("_padded"), "")))
    return rows.select("page_id", F.col("pos").cast("int").alias("row_pos"), "source", F.transform("places", cell).alias("cells"))


def unclear_today_tables(parsed: DataFrame) -> DataFrame:
    """Daily tables with an empty or a repeated name: page_id, source, snapshot_ts, headers."""
    pages = parsed.filter(today_yields()).filter(~_clear_names(table_names(F.col("third_headers"), F.col("third_rows"))))
    return pages.select("page_id", "source", "snapshot_ts", F.col("third_headers").alias("headers"))
