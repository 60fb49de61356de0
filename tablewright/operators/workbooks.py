"""Stored workbooks as a cell table: sheet schemas, typed tables, JSON export, and the
monthly history block layout of the Data and Top20 sheets.

Input is the long ``cells`` table (workbook, sheet, row, col, value, kind), one row
per address.  Every operator is a set of aggregations and equi-joins on
(workbook, sheet[, row][, col]); no sheet is ever gathered into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewright.functions.text import MONTHS, export_name

# Cell texts a spreadsheet reader treats as missing.
NA_TOKENS = ["", "NA", "N/A", "NULL", "null", "NaN", "nan", "#N/A", "None"]
_INT = r"^[+-]?[0-9]+\z"
_DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
SHEET = ["workbook", "sheet"]
# Rows of the Data sheet: row 1 month names, row 2 sub-headers, slots from row 3.
DATA_FIRST_SLOT_ROW = 3
# Sheet rows 65-84 of Top20 hold the current-month block; Model in B, Sales in C.
TOP20_BLOCK_FIRST_ROW, TOP20_MODEL_COL, TOP20_SALES_COL = 65, 2, 3
SLOTS = 20


def missing_as_null(value: Column) -> Column:
    return F.when(~value.isin(*NA_TOKENS), value)


def sheet_extent(cells: DataFrame) -> DataFrame:
    """Per sheet: n_columns (largest col with a non-null value) and last_row (largest
    row with a non-null value); 0 when the sheet has no value at all."""
    has = F.col("value").isNotNull()
    return cells.groupBy(*SHEET).agg(
        F.coalesce(F.max(F.when(has, F.col("col"))), F.lit(0)).alias("n_columns"),
        F.coalesce(F.max(F.when(has, F.col("row"))), F.lit(0)).alias("last_row"),
    )


def infer_sheet_schema(cells: DataFrame) -> DataFrame:
    """workbook, sheet, col, name, type for every column 1..n_columns of every sheet.

    Names come from row 1 ('Unnamed: <col-1>' when blank, '.1', '.2' ... appended to
    repeats in column order).  Types look at rows 2 and below after missing tokens
    become null: boolean (every value of kind b), bigint (every value a signed
    integer), double (every value a decimal number, some not integers), else string.
    """
    extent = sheet_extent(cells).filter(F.col("n_columns") > 0)
    columns = extent.select(*SHEET, F.explode(F.sequence(F.lit(1), F.col("n_columns"))).alias("col"))
    header = cells.filter(F.col("row") == 1).select(*SHEET, "col", F.col("value").alias("_h"))
    base = F.when(F.col("_h").isNull() | (F.col("_h") == ""), F.concat(F.lit("Unnamed: "), (F.col("col") - 1).cast("string"))).otherwise(F.col("_h"))
    named = columns.join(header, [*SHEET, "col"], "left").withColumn("_base", base)
    nth = F.row_number().over(Window.partitionBy(*SHEET, "_base").orderBy("col")) - 1
    named = named.withColumn("name", F.when(nth == 0, F.col("_base")).otherwise(F.concat("_base", F.lit("."), nth.cast("string"))))

    v = missing_as_null(F.col("value"))
    body = cells.filter(F.col("row") >= 2).select(*SHEET, "col", v.alias("v"), "kind")
    stats = body.groupBy(*SHEET, "col").agg(
        F.count("v").alias("_n"),
        F.count(F.when(F.col("v").isNotNull() & (F.col("kind") == "b"), 1)).alias("_b"),
        F.count(F.when(F.col("v").rlike(_INT), 1)).alias("_i"),
        F.count(F.when(F.col("v").rlike(_DECIMAL), 1)).alias("_d"),
    )
    n, b, i, d = (F.coalesce(F.col(c), F.lit(0)) for c in ("_n", "_b", "_i", "_d"))
    dtype = (
        F.when(n == 0, "string").when(b == n, "boolean").when(i == n, "bigint")
        .when((d == n) & (i < n), "double").otherwise("string")
    )
    return named.join(stats, [*SHEET, "col"], "left").select(*SHEET, "col", "name", dtype.alias("type"))


def workbook_ingest(cells: DataFrame) -> DataFrame:
    """workbook, sheet, n_columns and n_rows (data rows 2..last non-null row)."""
    return sheet_extent(cells).select(
        *SHEET, F.col("n_columns").cast("int").alias("n_columns"),
        F.greatest(F.col("last_row") - 1, F.lit(0)).cast("bigint").alias("n_rows"),
    )


def _data_rows(cells: DataFrame) -> DataFrame:
    """Every data row 2..last_row of every sheet, blank rows included."""
    extent = sheet_extent(cells).filter(F.col("last_row") >= 2)
    return extent.select(*SHEET, F.explode(F.sequence(F.lit(2), F.col("last_row"))).alias("row"))


def _typed_cells(cells: DataFrame, schema: DataFrame) -> DataFrame:
    v = missing_as_null(F.col("value"))
    body = cells.filter(F.col("row") >= 2).select(*SHEET, "row", "col", v.alias("v"))
    return body.join(schema, [*SHEET, "col"])


def sheet_rows(cells: DataFrame, schema: DataFrame) -> DataFrame:
    """The data rows 2..last_row of every sheet: workbook, sheet, row, types (those of its
    columns in order) and texts (column to cell text).  Blank rows have no texts."""
    types = F.transform(F.array_sort(F.collect_list(F.struct("col", "type"))), lambda c: c["type"])
    filled = _typed_cells(cells, schema).filter("v IS NOT NULL").groupBy(*SHEET, "row").agg(
        F.map_from_entries(F.collect_list(F.struct("col", "v"))).alias("texts")
    )
    return _data_rows(cells).join(schema.groupBy(*SHEET).agg(types.alias("types")), SHEET).join(filled, [*SHEET, "row"], "left")


def typed_rows(rows: DataFrame, types: list[str]) -> DataFrame:
    """Rows of :func:`sheet_rows` with the column types ``types`` as a table: workbook, sheet,
    row, c1, c2, ... and unfit, the texts of whole numbers beyond 64 bits by their column."""
    def typed(col: int, kind: str) -> Column:
        text = F.element_at("texts", F.lit(col))
        return (_as_boolean(text) if kind == "boolean" else text.try_cast(kind)).alias(f"c{col}")

    whole = F.array(*(F.lit(i) for i, kind in enumerate(types, 1) if kind == "bigint")).cast("array<int>")
    unfit = F.map_filter("texts", lambda col, text: F.array_contains(whole, col) & text.try_cast("bigint").isNull())
    return rows.select(*SHEET, "row", *(typed(i, kind) for i, kind in enumerate(types, 1)), unfit.alias("unfit"))


def _as_boolean(v: Column) -> Column:
    return F.when(v.isNull(), None).otherwise(~F.upper(v).isin("FALSE", "0", "0.0"))


def json_string(c: Column) -> Column:
    """A JSON string literal of ``c`` (quotes and escapes included)."""
    record = F.to_json(F.struct(c.alias("v")))  # {"v":...}
    return F.substr(record, F.lit(6), F.length(record) - 6)


def json_value(v: Column, dtype: Column) -> Column:
    """The JSON text of a cell for its column type; 'null' for missing values."""
    # numbers beyond the type's range keep their own text, without a plus or leading zeros
    plain = F.regexp_replace(v, r"^\+?(-?)0*(?=[0-9])", "$1")
    double = v.try_cast("double")
    text = (
        F.when(dtype == "bigint", F.coalesce(v.try_cast("bigint").cast("string"), plain))
        .when(dtype == "double", F.when(F.abs(double) < float("inf"), double.cast("string")).otherwise(F.when(v.rlike("[0-9]"), plain)))
        .when(dtype == "boolean", F.when(_as_boolean(v), "true").otherwise("false"))
        .otherwise(json_string(v))
    )
    return F.when(v.isNull(), F.lit("null")).otherwise(F.coalesce(text, F.lit("null")))


def export_tables_json(cells: DataFrame) -> DataFrame:
    """workbook, export_name, position (sheet row - 2) and record (a JSON object with
    every column of the sheet, typed, nulls written out)."""
    schema = infer_sheet_schema(cells)
    fields = _typed_cells(cells, schema).select(
        *SHEET, "row", F.struct("col", json_value(F.col("v"), F.col("type")).alias("j")).alias("f")
    )
    per_row = fields.groupBy(*SHEET, "row").agg(F.map_from_entries(F.collect_list("f")).alias("_values"))
    layout = schema.groupBy(*SHEET).agg(F.sort_array(F.collect_list(F.struct("col", "name"))).alias("_columns"))
    rows = _data_rows(cells).join(layout, SHEET).join(per_row, [*SHEET, "row"], "left")
    pairs = F.transform(
        "_columns",
        lambda c: F.concat(json_string(c["name"]), F.lit(":"), F.coalesce(F.element_at("_values", c["col"]), F.lit("null"))),
    )
    record = F.concat(F.lit("{"), F.array_join(pairs, ","), F.lit("}"))
    return rows.select(
        "workbook", export_name("sheet").alias("export_name"),
        (F.col("row") - 2).cast("int").alias("position"), record.alias("record"),
    )


# -- monthly history layout ----------------------------------------------------------

def locate_month_columns(cells: DataFrame, sheet: str = "Data") -> DataFrame:
    """workbook, month, col: leftmost row-1 cell equal to the month name exactly."""
    return (
        cells.filter((F.col("sheet") == sheet) & (F.col("row") == 1) & F.col("value").isin(*MONTHS))
        .groupBy("workbook", F.col("value").alias("month"))
        .agg(F.min("col").alias("col"))
    )


def _months() -> Column:
    return F.explode(F.array(*[F.lit(m) for m in MONTHS]))


def month_header_errors(cells: DataFrame, sheet: str = "Data") -> DataFrame:
    """workbook, month, near_match for every month a workbook's Data sheet lacks."""
    wanted = cells.select("workbook").distinct().select("workbook", _months().alias("month"))
    found = locate_month_columns(cells, sheet).select("workbook", "month")
    near = (
        cells.filter((F.col("sheet") == sheet) & (F.col("row") == 1) & F.col("value").isNotNull())
        .select("workbook", F.lower(F.trim("value")).alias("_folded"))
        .distinct()
        .withColumn("near_match", F.lit(True))
    )
    missing = wanted.join(found, ["workbook", "month"], "left_anti")
    return missing.join(
        near, (missing["workbook"] == near["workbook"]) & (F.lower(missing["month"]) == near["_folded"]), "left"
    ).select(missing["workbook"], "month", F.coalesce("near_match", F.lit(False)).alias("near_match"))


def require_month_header(cells: DataFrame, month: str) -> None:
    """Raise an error if the Data sheet of any workbook has no header ``month``.  The error
    gives their number and the first of them."""
    lacking = month_header_errors(cells).filter(F.col("month") == month)
    found = lacking.agg(F.count("*").alias("n"), F.min("workbook").alias("first")).first()
    if found.n:
        raise ValueError(f"no column for {month} in the Data sheet of {found.n} workbooks, the first of them {found.first}")


def _slot_grid(keys: DataFrame) -> DataFrame:
    return keys.select("*", F.explode(F.sequence(F.lit(1), F.lit(SLOTS))).alias("slot"))


def seed_history_from_workbooks(cells: DataFrame, sheet: str = "Data") -> DataFrame:
    """workbook, month, slot, Model, Sales read from each located month column pair."""
    grid = _slot_grid(locate_month_columns(cells, sheet)).withColumn("row", F.col("slot") + (DATA_FIRST_SLOT_ROW - 1))
    data = cells.filter(
        (F.col("sheet") == sheet) & F.col("row").between(DATA_FIRST_SLOT_ROW, DATA_FIRST_SLOT_ROW + SLOTS - 1)
    ).select("workbook", "row", "col", "value")
    model = data.select("workbook", "row", "col", F.col("value").alias("Model"))
    sales = data.select("workbook", "row", (F.col("col") - 1).alias("col"), F.col("value").alias("Sales"))
    return (
        grid.join(model, ["workbook", "row", "col"], "left")
        .join(sales, ["workbook", "row", "col"], "left")
        .select("workbook", "month", "slot", "Model", "Sales")
    )


def workbook_top20_block(cells: DataFrame, sheet: str = "Top20") -> DataFrame:
    """workbook, slot, Model (column B) and Sales (column C) of rows 65-84."""
    top = cells.filter(F.col("sheet") == sheet)
    grid = _slot_grid(top.select("workbook").distinct()).withColumn("row", F.col("slot") + (TOP20_BLOCK_FIRST_ROW - 1))
    block = top.filter(F.col("row").between(TOP20_BLOCK_FIRST_ROW, TOP20_BLOCK_FIRST_ROW + SLOTS - 1))
    model = block.filter(F.col("col") == TOP20_MODEL_COL).select("workbook", "row", F.col("value").alias("Model"))
    sales = block.filter(F.col("col") == TOP20_SALES_COL).select("workbook", "row", F.col("value").alias("Sales"))
    return (
        grid.join(model, ["workbook", "row"], "left")
        .join(sales, ["workbook", "row"], "left")
        .select("workbook", "slot", "Model", "Sales")
    )


CURRENT_WORKBOOK = r"^state/([^/]+)/top20\.xlsx\z"
DATED_WORKBOOK = r"^state/([^/]+)/archive/top20-([0-9]{4}-[0-9]{2}-[0-9]{2})\.xlsx\z"


def current_workbook_history(cells: DataFrame) -> DataFrame:
    """Seeded history of each source's current workbook: source, month, slot, Model, Sales."""
    current = cells.filter(F.col("workbook").rlike(CURRENT_WORKBOOK))
    seeded = seed_history_from_workbooks(current)
    return seeded.select(
        F.regexp_extract("workbook", CURRENT_WORKBOOK, 1).alias("source"), "month", "slot", "Model", "Sales"
    )


def workbook_history_drift(stored: DataFrame, rebuilt: DataFrame) -> DataFrame:
    """Slots present in both histories whose Model differs (null is a value)."""
    return (
        stored.select("source", "month", "slot", F.col("Model").alias("workbook_model"))
        .join(rebuilt.select("source", "month", "slot", F.col("Model").alias("page_model")), ["source", "month", "slot"])
        .filter(~F.col("workbook_model").eqNullSafe(F.col("page_model")))
    )


# -- dated copies ----------------------------------------------------------------------

def dated_copies(cells: DataFrame) -> DataFrame:
    """The cells of the dated workbook copies, with their source and copied_on."""
    day = F.regexp_extract("workbook", DATED_WORKBOOK, 2).try_cast("date")
    return cells.withColumn("copied_on", day).filter("copied_on IS NOT NULL").withColumn("source", F.regexp_extract("workbook", DATED_WORKBOOK, 1))


def history_from_archives(cells: DataFrame) -> DataFrame:
    """Monthly rankings by calendar month, from dated copies: source, year_month, slot, Model,
    Sales and workbook.

    A month name in a copy stands for the last month of that name that had begun by the date
    of the copy.  The latest copy that lists a model for a month gives all of its 20 slots.
    """
    seeded = dated_copies(seed_history_from_workbooks(cells.filter(F.col("workbook").rlike(DATED_WORKBOOK))))
    number = F.array_position(F.array(*map(F.lit, MONTHS)), F.col("month"))
    year = F.year("copied_on") - (number > F.month("copied_on")).cast("int")
    months = seeded.groupBy("source", "workbook", "copied_on", F.format_string("%04d-%02d", year, number).alias("year_month")).agg(
        F.array_sort(F.collect_list(F.struct("slot", "Model", "Sales"))).alias("slots")
    )
    listed = months.filter(F.exists("slots", lambda s: s["Model"].isNotNull()))
    latest = listed.groupBy("source", "year_month").agg(F.max(F.struct("copied_on", "workbook", "slots")).alias("w"))
    return latest.select("source", "year_month", F.inline("w.slots"), "w.workbook")


def workbook_copy_changes(cells: DataFrame) -> DataFrame:
    """Cells whose value differs between a copy of a source's workbook and the copy before it:
    workbook, sheet, row, col, previous_workbook, old_value and new_value.

    The dated copies come in the order of their dates, then the current workbook.  A missing
    cell counts as null.
    """
    current = F.regexp_extract("workbook", CURRENT_WORKBOOK, 1)
    copies = dated_copies(cells.select("workbook").distinct()).unionByName(
        cells.select("workbook").distinct().select("workbook", F.lit(None).cast("date").alias("copied_on"), current.alias("source")).filter("source != ''")
    )
    in_order = Window.partitionBy("source").orderBy(F.asc_nulls_last("copied_on"))
    copies = copies.select("workbook", F.lag("workbook").over(in_order).alias("before"), F.lead("workbook").over(in_order).alias("after"))
    # each cell is new to its own copy and old to the next one
    sides = cells.filter("value IS NOT NULL").join(copies, "workbook").select("sheet", "row", "col", F.inline(F.array(
        F.struct(F.col("workbook"), F.col("before").alias("previous_workbook"), F.lit(None).cast("string").alias("old_value"), F.col("value").alias("new_value")),
        F.struct(F.col("after").alias("workbook"), F.col("workbook").alias("previous_workbook"), F.col("value").alias("old_value"), F.lit(None).cast("string").alias("new_value")),
    )))
    # dealt out first: texts are aggregated by sorting, and one compressed file may hold all cells
    sides = sides.filter("workbook IS NOT NULL AND previous_workbook IS NOT NULL").repartition("workbook", "sheet", "row", "col")
    compared = sides.groupBy("workbook", "sheet", "row", "col", "previous_workbook").agg(
        F.max("old_value").alias("old_value"), F.max("new_value").alias("new_value")
    )
    return compared.filter(~F.col("old_value").eqNullSafe(F.col("new_value")))
