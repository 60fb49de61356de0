"""Jobs over stored captures of ranking and daily pages.

Every job reads ``snapshots`` through the validating reader.  Jobs that keep state
commit it below a fresh run folder of the session's shared checkpoint directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.operators import history as H
from tablewright.operators import pages as P
from tablewright.operators import updates as U
from tablewright.operators import workbooks as W
from tablewright.session import new_run_dir
from tablewright.sources.sinks import committed, export_json, publish, read_export, write_table
from tablewright.sources.tables import read_table
from tablewright.sources.versions import VersionedTables


def _snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "snapshots")


def _parsed(spark: SparkSession, tables_dir: str, page_type: str | None = None, collapse: bool = True) -> DataFrame:
    return P.parse_pages(_snapshots(spark, tables_dir), page_type, collapse)


def _rankings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed ranking pages for jobs that take a maximum over pages (copies are harmless)."""
    return _parsed(spark, tables_dir, "top20", collapse=False)


def load_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Captures with the declared schema, one row per page_id; fails on a schema mismatch."""
    return P.distinct_pages(_snapshots(spark, tables_dir))


def route_by_status(spark: SparkSession, tables_dir: str, policy: str = "skip") -> DataFrame:
    """Accepted versus failed captures by HTTP status; the failed ones are also
    committed as a report table."""
    routed = write_table(P.route_by_status(_snapshots(spark, tables_dir), policy), f"{new_run_dir(spark, 'routing')}/routed")
    write_table(routed.filter(~F.col("accepted")), f"{new_run_dir(spark, 'routing')}/failed_captures")
    return routed


def reject_malformed_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine table of captures that yield neither a ranking nor a daily table."""
    run = new_run_dir(spark, "quarantine")
    return write_table(P.reject_malformed_pages(_parsed(spark, tables_dir)), f"{run}/rejected_pages")


def extract_nav_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Navigation entries of every stored web page: each li below the first nav
    directly under body, with the texts of its links (page_id, row_pos, cells)."""
    return P.extract_rows(read_table(spark, tables_dir, "pages"), "body > nav", "li", "a")


def extract_container_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every tr below the ranking container of each accepted ranking page, as cell texts."""
    return P.extract_container_rows(_parsed(spark, tables_dir, "top20"))


def extract_top20_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rank, Model and Sales of every container row after the first, valid ranking pages only."""
    return P.extract_top20_rows(_parsed(spark, tables_dir, "top20"))


def current_month_block(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 current-month slots (sheet rows 65-84, Model and Sales) of every valid ranking page."""
    return P.current_month_block(_parsed(spark, tables_dir, "top20"))


def extract_today_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The third table of each daily page in long form, header names taken from the page."""
    return P.extract_today_rows(_parsed(spark, tables_dir, "today"))


def today_headers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every th of the third table of each accepted daily page, in document order."""
    return P.today_headers(_parsed(spark, tables_dir, "today"))


def today_header_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct header lists per source with page counts and first and last capture time."""
    return P.today_header_versions(_parsed(spark, tables_dir, "today"))


def align_today_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All daily tables of each source as one table with fixed columns.  The names of the
    columns and the pages with unclear headers are committed next to it."""
    run = new_run_dir(spark, "aligned_today")
    parsed = write_table(_parsed(spark, tables_dir, "today"), f"{run}/parsed")
    write_table(P.unclear_today_tables(parsed), f"{run}/unclear")
    columns = write_table(P.today_columns(parsed), f"{run}/columns")
    return write_table(P.align_today_tables(parsed, columns), f"{run}/rows")


def top20_sheet_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replace each source's Top20 table with its latest valid page's rows."""
    path = f"{new_run_dir(spark, 'top20_state')}/top20"
    return write_table(P.top20_sheet_state(_rankings(spark, tables_dir)), path, ["source"])


def today_sheet_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replace each source's Today table unless its latest daily pages failed."""
    path = f"{new_run_dir(spark, 'today_state')}/today"
    state = P.today_sheet_state(_parsed(spark, tables_dir, "today", collapse=False))
    return write_table(state, path, ["source"])


def build_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The month-keyed history from all captures (no stored state)."""
    return H.build_history(_rankings(spark, tables_dir), "month")


def history_backfill_year_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full history keyed by year and month, written partitioned by source and year_month."""
    path = f"{new_run_dir(spark, 'history_year_month')}/history"
    hist = H.build_history(_rankings(spark, tables_dir), "year_month")
    return write_table(hist, path, ["source", "year_month"]).select(
        "source", "year_month", "slot", "Model", "Sales", "snapshot_ts", "page_id"
    )


def month_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The history laid out as the wide Data sheet: a Model/Sales column pair per month."""
    return H.month_report(build_history(spark, tables_dir))


def history_short_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Months of the history with fewer than 20 filled slots, for review."""
    return H.history_short_months(build_history(spark, tables_dir))


def model_month_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each listed model's slot and parsed registration count per source and year_month."""
    return H.model_month_series(H.build_history(_rankings(spark, tables_dir), "year_month"))


def model_month_units_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Registrations per model and calendar month summed over every source."""
    return H.model_month_units_total(model_month_series(spark, tables_dir))


def rank_movements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Movements against the previous month.  The series is committed first: the
    self-join would otherwise plan (and run) the HTML pass once per side."""
    series = write_table(model_month_series(spark, tables_dir), f"{new_run_dir(spark, 'rank_movements')}/series")
    return H.rank_movements(series)


def history_change_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every arrival of a ranking page that replaced its month, with the slots it changed."""
    return H.history_change_log(write_table(_parsed(spark, tables_dir, "top20"), f"{new_run_dir(spark, 'change_log')}/parsed"))


def settled_month_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each month's ranking from the latest page that still lists it."""
    return H.settled_month_history(_rankings(spark, tables_dir))


def yearly_model_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each source's models by registrations over the year, with those of the year before."""
    return H.yearly_model_ranking(settled_month_history(spark, tables_dir))


def daily_model_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily counts per model of each source, one page a day."""
    return P.daily_model_series(_parsed(spark, tables_dir, "today", collapse=False))


def daily_counts_in_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily counts per model next to its place in the month's ranking of that time."""
    return H.daily_counts_in_ranking(write_table(_parsed(spark, tables_dir), f"{new_run_dir(spark, 'daily_places')}/parsed"))


def new_registrations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New registrations of each model between one ranking page and the next."""
    return H.new_registrations(_rankings(spark, tables_dir))


def source_outages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Periods in which a source's captures yielded nothing, and when it recovered."""
    outcomes = _parsed(spark, tables_dir).select("page_id", "source", "page_type", "snapshot_ts", P.reject_reason().alias("reason"))
    return H.source_outages(write_table(outcomes, f"{new_run_dir(spark, 'outages')}/outcomes"))


def late_snapshot_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Captures that arrived after a newer capture of the same source and page type."""
    pages = P.distinct_pages(
        _snapshots(spark, tables_dir).select("page_id", "source", "page_type", "snapshot_ts", "ingested_ts")
    )
    return H.late_snapshot_audit(pages)


def snapshot_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Arrived, replayed, accepted and rejected captures per source and page type."""
    keys = ["source", "page_type"]
    arrived = _snapshots(spark, tables_dir).groupBy(*keys).agg(F.count("*").alias("rows"))
    reason = F.col("reason")
    outcomes = _parsed(spark, tables_dir).withColumn("reason", P.reject_reason()).groupBy(*keys).agg(
        F.count("*").alias("captures"),
        F.count(reason).alias("rejected"),
        F.count(F.when(reason == "status", 1)).alias("failed_status"),
        F.count(F.when(reason != "status", 1)).alias("bad_layout"),
    )
    return arrived.join(outcomes, keys).select(
        *keys, "rows", "captures", (F.col("rows") - F.col("captures")).alias("replayed"),
        (F.col("captures") - F.col("rejected")).alias("accepted"), "rejected", "failed_status", "bad_layout",
    )


def approx_distinct_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct Model strings per source (HyperLogLog++, 2% relative error)."""
    parsed = _rankings(spark, tables_dir).filter(P.top20_valid())
    models = parsed.select("source", F.inline(P.bind_top20(F.col("container_rows")))).filter(
        F.col("Model").isNotNull()
    )
    return models.groupBy("source").agg(
        F.approx_count_distinct("Model", rsd=0.02).cast("double").alias("models_estimate")
    )


# -- the whole refresh -------------------------------------------------------------

def today_sheet_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each source's current Today table as JSON records, with header names made unique
    and column types inferred as a re-read sheet gives them: source, position, record."""
    latest = U.latest_pages(_parsed(spark, tables_dir, "today", collapse=False)).filter("today IS NOT NULL")
    sheet = latest.select(F.col("source").alias("workbook"), F.lit("Today").alias("sheet"), F.inline(U.today_sheet(F.col("today.headers"), F.col("today.rows"))))
    cells = write_table(sheet.withColumn("kind", F.lit("s")), f"{new_run_dir(spark, 'today_records')}/cells")
    return W.export_tables_json(cells).select(F.col("workbook").alias("source"), "position", "record")


def _refreshed_state(store: VersionedTables, stored_cells: DataFrame, parsed: DataFrame, run: str) -> dict[str, DataFrame]:
    """The tables of ``store`` after the captures in ``parsed``, whatever it held before.

    A source keeps its newest page of each kind, so a failed page changes nothing and a valid
    page without rows empties the table.  A month keeps its newest block.  Workbooks change
    cell by cell; a source without one gets a new one, and a month without a column a new
    column.
    """
    pages, history, cells = (store.read(name) for name in ("pages", "history", "workbooks"))
    latest = U.latest_pages(parsed)
    if pages is not None:
        latest = latest.unionByName(pages).groupBy("source").agg(F.max("ranking").alias("ranking"), F.max("today").alias("today"))
    latest = write_table(latest, f"{run}/pages")
    months = H.build_history(parsed, "month")
    months = write_table(months if history is None else H.merge_history(history, months), f"{run}/months")

    cells = stored_cells.filter(F.col("workbook").rlike(W.CURRENT_WORKBOOK)) if cells is None else cells
    known = cells.select(F.regexp_extract("workbook", W.CURRENT_WORKBOOK, 1).alias("source")).distinct()
    cells = cells.unionByName(U.blank_workbooks(latest.select("source").join(known, "source", "left_anti")))
    ranked = months.select(F.format_string("state/%s/top20.xlsx", "source").alias("workbook"), "month")
    cells = write_table(U.add_month_columns(cells, ranked), f"{run}/before")
    updates = U.plan_updates(cells, latest)
    columns = W.locate_month_columns(cells).withColumn("source", F.regexp_extract("workbook", W.CURRENT_WORKBOOK, 1))
    # a month whose newest page came in an earlier run stays as that run left it
    blocks = H.winning_blocks(parsed, "month").join(months.select("source", "month", "page_id").distinct(), ["source", "month", "page_id"], "left_semi")
    blocks = blocks.join(columns, ["source", "month"]).select("workbook", "col", "snapshot_ts", "page_id", "block")
    return {"pages": latest, "history": months, "workbooks": U.apply_updates(cells, updates, blocks)}


def refresh(
    spark: SparkSession, tables_dir: str, run: str | None = None, month: str | None = None, state: str | None = None,
) -> dict[str, DataFrame]:
    """The whole refresh over all stored captures.

    Steps: parse every capture once; quarantine rejected pages; replace the Top20 and Today
    tables per source, the month-keyed history and the workbooks in one commit to ``state``;
    export the workbooks as JSON records; publish to the primary target, then the mirror.
    Returns the committed tables by name.  A refresh that was stopped goes on where it was
    when it is called again with its ``run`` folder.

    ``state`` is the folder that carries the tables from one run to the next; without it the
    refresh starts from the stored workbooks alone.  With ``month``, the name of the current
    month, a workbook without a column for it stops the refresh.
    """
    cells = read_table(spark, tables_dir, "workbook_cells")
    if month:
        W.require_month_header(cells.filter(F.col("workbook").rlike(W.CURRENT_WORKBOOK)), month)
    run = run or new_run_dir(spark, "refresh")
    store = VersionedTables(spark, state or f"{run}/state")
    parsed = write_table(_parsed(spark, tables_dir), f"{run}/parsed")
    quarantine = write_table(P.reject_malformed_pages(parsed), f"{run}/quarantine")
    if store.current()["run"] != run:
        store.commit(_refreshed_state(store, cells, parsed, run), run)
    pages, workbooks = store.read("pages"), store.read("workbooks")

    source = F.regexp_extract("workbook", W.CURRENT_WORKBOOK, 1)
    by = ("source", "export_name")
    if not committed(spark, f"{run}/export"):
        exports = W.export_tables_json(workbooks.filter(F.col("sheet").isin("Top20", "Today", "Data")))
        export_json(exports.withColumn("source", source), f"{run}/export", by)
    if committed(spark, f"{run}/publish"):
        status = spark.read.parquet(f"{run}/publish")
    else:
        status = write_table(publish(spark, f"{run}/export", by, f"{run}/primary", f"{run}/mirror"), f"{run}/publish")
    return {
        "parsed": parsed, "quarantine": quarantine, "top20": P.top20_rows(pages), "today": P.today_rows(pages),
        "history": store.read("history").select(*H.HISTORY_COLUMNS), "workbooks": workbooks,
        "exports": read_export(spark, f"{run}/export", by), "publish": status,
    }


def daily_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the whole refresh and return the committed history."""
    return refresh(spark, tables_dir)["history"]


def refresh_publish_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the refresh and return its publish status: source, export_name, target,
    status, attempts, error."""
    return refresh(spark, tables_dir)["publish"]


def export_refreshed_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the refresh and return the exported records: source, export_name, position, record."""
    out = refresh(spark, tables_dir)
    lines = out["exports"]
    parsed = F.from_json("value", "position int, record string")
    return lines.select("source", "export_name", parsed.alias("j")).select(
        "source", "export_name", "j.position", "j.record"
    )


# -- reference SQL (DuckDB dialect) over the stored tables, registered as views -----

LOAD_SNAPSHOTS_SQL = "SELECT DISTINCT * FROM snapshots"

ROUTE_BY_STATUS_SQL = """
SELECT DISTINCT page_id, page_type, status, status = 200 AND html IS NOT NULL AS accepted FROM snapshots
"""

LATE_SNAPSHOT_AUDIT_SQL = """
WITH p AS (SELECT DISTINCT page_id, source, page_type, snapshot_ts, ingested_ts FROM snapshots)
SELECT a.page_id, a.source, a.page_type, a.snapshot_ts, a.ingested_ts,
       CAST(floor(date_diff('microsecond', a.snapshot_ts, a.ingested_ts) / 1000000.0) AS BIGINT) AS lag_seconds
FROM p a
WHERE EXISTS (SELECT 1 FROM p b WHERE b.source = a.source AND b.page_type = a.page_type
              AND b.snapshot_ts > a.snapshot_ts AND b.ingested_ts < a.ingested_ts)
"""
