"""Order-to-invoice lookup as table operations.

A lookup answers an order number with the invoice number of the order's first open
transaction of one company.  Over tables this is: filter at the scan, reduce the
open transactions to one row per order (``min`` of a struct, partially aggregated
so the standing order that holds a large share of the rows costs no more than any
other), then a left join of all requests at once.  The join side grows with the
number of orders, so adaptive execution chooses the strategy from runtime sizes.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions.text import strip_text

_BIGINT_DIGITS = r"^[0-9]+$"


def clean_lookup_keys(requests: DataFrame) -> DataFrame:
    """request_id, order_key, clean_key, status ('ok', 'empty', 'not_a_number'), order_number."""
    clean = F.col("clean_key")
    # ASCII digits only; try_cast gives null beyond the 64-bit range.
    number = F.when(clean.rlike(_BIGINT_DIGITS), clean.try_cast("bigint"))
    status = F.when(clean == "", "empty").when(F.col("order_number").isNull(), "not_a_number").otherwise("ok")
    return (
        requests.dropDuplicates(["request_id"])
        .select("request_id", "order_key", strip_text("order_key").alias("clean_key"))
        .withColumn("order_number", number)
        .withColumn("status", status)
        .select("request_id", "order_key", "clean_key", "status", "order_number")
    )


def open_invoices(txns: DataFrame, company: str = "TF", order_number: int | None = None) -> DataFrame:
    """Open transactions of one company: txn_id, order_number, line_seq, invoice_number.

    Company is compared exactly; ``unmatched`` must be true (null is not).  The
    filters run before de-duplication so they reach the Parquet scan.
    """
    cond = (F.col("company_id") == F.lit(company)) & (F.col("unmatched") == F.lit(True))
    if order_number is not None:
        cond = cond & (F.col("order_number") == F.lit(order_number))
    return (
        txns.filter(cond)
        .select("txn_id", "order_number", "line_seq", "invoice_number")
        .dropDuplicates(["txn_id"])
    )


def _lookup_order() -> Column:
    """Lookup order within an order: line_seq, then invoice_number (null first), then txn_id."""
    return F.struct("line_seq", "invoice_number", "txn_id")


def first_invoice_per_order(open_rows: DataFrame) -> DataFrame:
    """order_number, invoice_number of the first open row ('' when it is null), n_open."""
    return (
        open_rows.filter(F.col("order_number").isNotNull())
        .groupBy("order_number")
        .agg(F.min(_lookup_order()).alias("first"), F.count("*").alias("n_open"))
        .select(
            "order_number",
            F.coalesce(F.col("first.invoice_number"), F.lit("")).alias("invoice_number"),
            "n_open",
        )
    )


def invoice_lookup(keys: DataFrame, firsts: DataFrame) -> DataFrame:
    """Answer every request: request_id, order_number, invoice_number ('' if none), found.

    Rejected requests have no order number and are answered without the join, which
    adaptive execution splits where many requests name one order.
    """
    accepted = F.col("status") == "ok"
    answers = firsts.select("order_number", F.col("invoice_number").alias("_answer"))
    joined = keys.filter(accepted).join(answers, "order_number", "left")
    rest = keys.filter(~F.coalesce(accepted, F.lit(False))).withColumn("_answer", F.lit(None).cast("string"))
    invoice = F.coalesce(F.col("_answer"), F.lit(""))
    return joined.unionByName(rest).select(
        "request_id", "order_number", invoice.alias("invoice_number"), (invoice != "").alias("found")
    )


def explain_misses(keys: DataFrame, txns: DataFrame, company: str = "TF") -> DataFrame:
    """Why a request found no invoice: request_id, order_number and reason, the first that
    applies of 'bad_key', 'unknown_order', 'other_company', 'settled' and
    'no_invoice_number'.  Requests that found one are left out."""
    own = F.col("company_id") == company
    still_open = own & F.coalesce(F.col("unmatched"), F.lit(False))
    orders = txns.filter(F.col("order_number").isNotNull()).groupBy("order_number").agg(
        F.max(own).alias("_own"), F.max(still_open).alias("_open"), F.min(F.when(still_open, _lookup_order())).alias("_first"),
    )
    accepted = F.coalesce(F.col("status") == "ok", F.lit(False))
    reason = (
        F.when(F.col("_own").isNull(), "unknown_order").when(~F.col("_own"), "other_company").when(~F.col("_open"), "settled")
        .when(F.coalesce("_first.invoice_number", F.lit("")) == "", "no_invoice_number")
    )
    looked_up = keys.filter(accepted).join(orders, "order_number", "left").select("request_id", "order_number", reason.alias("reason"))
    rejected = keys.filter(~accepted).select("request_id", "order_number", F.lit("bad_key").alias("reason"))
    return looked_up.filter("reason IS NOT NULL").unionByName(rejected)


def orders_without_invoice(txns: DataFrame, company: str = "TF") -> DataFrame:
    """Orders with transactions but no open row of the company: order_number, n_txns."""
    is_open = F.coalesce((F.col("company_id") == F.lit(company)) & (F.col("unmatched") == F.lit(True)), F.lit(False))
    return (
        txns.filter(F.col("order_number").isNotNull())
        .select("txn_id", "order_number", is_open.alias("_open"))
        .dropDuplicates(["txn_id"])
        .groupBy("order_number")
        .agg(F.count("*").alias("n_txns"), F.max("_open").alias("_any_open"))
        .filter(~F.col("_any_open"))
        .select("order_number", "n_txns")
    )


def orders_with_multiple_invoices(open_rows: DataFrame) -> DataFrame:
    """Orders with two or more open rows, with every invoice number in lookup order."""
    grouped = (
        open_rows.filter(F.col("order_number").isNotNull())
        .groupBy("order_number")
        .agg(F.count("*").alias("n_open"), F.sort_array(F.collect_list(_lookup_order())).alias("_rows"))
        .filter(F.col("n_open") >= 2)
    )
    invoices = F.transform("_rows", lambda r: r["invoice_number"])
    return grouped.select(
        "order_number", "n_open", invoices.alias("invoices"),
        F.size(F.array_distinct(F.filter(invoices, lambda x: x.isNotNull()))).cast("bigint").alias("distinct_invoices"),
    )


# -- stored service responses ------------------------------------------------------

def _parsed_body() -> Column:
    """The body as a variant, or null when it is not one complete JSON document.

    Spark's parser stops after the first value, so a body with text after it
    (``[1] x``) would parse.  Such a body fails inside an array or an object."""
    body = F.col("body")
    alone = F.try_parse_json(F.concat(F.lit("["), body, F.lit("]"))).isNotNull()
    named = F.try_parse_json(F.concat(F.lit('{"b":'), body, F.lit("}"))).isNotNull()
    return F.when(alone & named, F.try_parse_json(body))


def _as_array(v: Column) -> Column:
    return F.try_variant_get(v, "$", "array<variant>")


def _as_object(v: Column) -> Column:
    return F.try_variant_get(v, "$", "map<string,variant>")


class _Number(str):
    """A number of a JSON document, as it is written there."""


def _elements(body: str | None) -> tuple[str | None, list[tuple[bool, str | None]] | None]:
    """(reason, None) for a body that is no JSON array, else (None, has_field and invoice
    number of each element).  The last of repeated keys counts."""
    if body is None:
        return "null_body", None

    def refuse(name: str):
        raise ValueError(name)  # NaN and infinities aren't JSON

    try:
        found = json.loads(body, parse_int=_Number, parse_float=_Number, parse_constant=refuse)
    except (ValueError, RecursionError):
        return "bad_json", None
    if not isinstance(found, list):
        return "not_list", None
    values = [(isinstance(e, dict) and "invoiceNumber" in e, e.get("invoiceNumber") if isinstance(e, dict) else None) for e in found]
    # half of a surrogate pair can't be stored
    return None, [(has, v.encode("utf-8", "replace").decode() if isinstance(v, str) else None) for has, v in values]


def decode_bodies(responses: DataFrame) -> DataFrame:
    """response_id, request_id, status, reason and elements of each status-200 response, see
    :func:`decode_lookup_responses` and :func:`undecodable_responses`."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            decoded = [_elements(body) for body in batch.pop("body")]
            batch["reason"] = pd.Series([reason for reason, _ in decoded], dtype=object, index=batch.index)
            elements = [found and [{"has_field": has, "invoice_number": value} for has, value in found] for _, found in decoded]
            yield batch.assign(elements=pd.Series(elements, dtype=object, index=batch.index))

    answered = responses.filter(F.col("status") == 200).select("response_id", "request_id", "status", "body")
    schema = "response_id long, request_id long, status int, reason string, elements array<struct<has_field:boolean,invoice_number:string>>"
    return answered.mapInPandas(run, schema)


def decode_lookup_responses(responses: DataFrame) -> DataFrame:
    """One row per element of each status-200 response whose body is a JSON array:
    response_id, request_id, position, has_field, invoice_number (a string's text, or a number
    as it is written in the body)."""
    rows = decode_bodies(responses).select("response_id", "request_id", F.posexplode("elements").alias("position", "e"))
    return rows.select("response_id", "request_id", F.col("position").cast("int").alias("position"), "e.has_field", "e.invoice_number")


def undecodable_responses(responses: DataFrame) -> DataFrame:
    """Status-200 responses whose body is null, not JSON, or not a top-level array."""
    return decode_bodies(responses).filter("reason IS NOT NULL").select("response_id", "request_id", "status", "reason")


def _decoded(responses: DataFrame, *keep: str) -> DataFrame:
    """Responses with the body parsed once into staged columns: ``_v`` (the document),
    ``_arr`` (its elements when it is an array).  Each stage is its own projection, so
    the parse is not repeated for every expression that reads it."""
    parsed = responses.select(*keep, "status", "body", _parsed_body().alias("_v"))
    return parsed.select("*", _as_array(F.col("_v")).alias("_arr"))


def lookup_from_responses(responses: DataFrame) -> DataFrame:
    """The answer of each stored response: response_id, request_id, outcome, invoice_number.

    Only the first array element counts; there is no fall-through to later ones.
    """
    staged = _decoded(responses, "response_id", "request_id")
    staged = staged.select("*", _as_object(F.get(F.col("_arr"), 0)).alias("_first"))
    staged = staged.select("*", F.element_at(F.col("_first"), F.lit("invoiceNumber")).alias("_value"))
    v, arr, first, value = F.col("_v"), F.col("_arr"), F.col("_first"), F.col("_value")
    outcome = (
        F.when(F.col("status") != 200, "http_error")
        .when(v.isNull(), "bad_json")
        .when(arr.isNull(), "not_list")
        .when(F.size(arr) == 0, "empty")
        .when(first.isNull() | ~F.map_contains_key(first, "invoiceNumber"), "no_field")
        .when(F.is_variant_null(value), "null_field")
        .when(F.schema_of_variant(value) == "STRING", "found")
        .otherwise("no_field")
    )
    staged = staged.select("response_id", "request_id", "_value", outcome.alias("outcome"))
    invoice = F.when(F.col("outcome") == "http_error", F.lit(None).cast("string")).when(
        F.col("outcome") == "found", F.try_variant_get(F.col("_value"), "$", "string")
    ).otherwise(F.lit(""))
    return staged.select("response_id", "request_id", "outcome", invoice.alias("invoice_number"))


def reconcile_lookup_responses(answers: DataFrame, computed: DataFrame) -> DataFrame:
    """Requests whose stored service answer differs from the table's answer."""
    stored = answers.filter(F.col("outcome") != "http_error").select(
        "request_id", F.col("invoice_number").alias("response_invoice"), "outcome"
    )
    table = computed.select("request_id", F.col("invoice_number").alias("table_invoice"))
    return (
        stored.join(table, "request_id")
        .filter(~F.col("response_invoice").eqNullSafe(F.col("table_invoice")))
        .select("request_id", "response_invoice", "table_invoice", "outcome")
    )


def txn_quality_report(txns: DataFrame) -> DataFrame:
    """Per stored company_id: rows, distinct txns, repeats and missing-value counts."""
    per_txn = txns.groupBy("company_id", "txn_id").agg(
        F.count("*").alias("_copies"),
        F.max(F.col("order_number").isNull().cast("int")).alias("_null_order"),
        F.max(F.col("invoice_number").isNull().cast("int")).alias("_null_invoice"),
        F.max((F.col("invoice_number") == "").cast("int")).alias("_blank_invoice"),
        F.max(F.col("unmatched").isNull().cast("int")).alias("_null_unmatched"),
        F.max((F.col("unmatched") == F.lit(True)).cast("int")).alias("_open"),
    )
    return per_txn.groupBy("company_id").agg(
        F.sum("_copies").alias("rows"),
        F.count("*").alias("txns"),
        (F.sum("_copies") - F.count("*")).alias("repeated"),
        F.sum("_null_order").cast("bigint").alias("null_order"),
        F.sum("_null_invoice").cast("bigint").alias("null_invoice"),
        F.coalesce(F.sum("_blank_invoice"), F.lit(0)).cast("bigint").alias("blank_invoice"),
        F.sum("_null_unmatched").cast("bigint").alias("null_unmatched"),
        F.coalesce(F.sum("_open"), F.lit(0)).cast("bigint").alias("open"),
    )


def compare_answer_lists(responses: DataFrame, keys: DataFrame, open_rows: DataFrame) -> DataFrame:
    """Every decoded answer list against the open invoices of its order: response_id,
    request_id, order_number, n_answered, n_open, only_answered, only_open and result ('same',
    'reordered' or 'different').

    Equal entries pair up one to one wherever they stand, and null is an entry.  Pairs are
    counted per distinct entry, so a busy order isn't listed once for each answer.  The order
    of entries is compared only where an answer is as long as the list, so no list is
    gathered that is longer than a stored answer.
    """
    values = F.transform("elements", lambda e: e["invoice_number"])
    answers = decode_bodies(responses).filter("elements IS NOT NULL").select("response_id", "request_id", values.alias("answered"))
    open_rows = open_rows.filter("order_number IS NOT NULL")
    sizes = open_rows.groupBy("order_number").agg(F.count("*").alias("n_open"))
    asked = (
        answers.join(keys.select("request_id", "order_number"), "request_id", "left").join(sizes, "order_number", "left")
        .withColumn("n_answered", F.size("answered").cast("bigint")).withColumn("n_open", F.coalesce("n_open", F.lit(0)))
    )
    entries = asked.filter("n_open > 0").select("response_id", "order_number", F.explode("answered").alias("entry"))
    entries = entries.groupBy("response_id", "order_number", "entry").agg(F.count("*").alias("there"))
    listed = open_rows.groupBy(F.col("order_number").alias("order"), "invoice_number").agg(F.count("*").alias("here"))
    same_entry = (F.col("order_number") == F.col("order")) & F.col("entry").eqNullSafe(F.col("invoice_number"))
    paired = entries.join(listed, same_entry).groupBy("response_id").agg(F.sum(F.least("there", "here")).alias("paired"))

    as_long = asked.filter("n_answered = n_open").select("order_number").distinct()
    lists = open_rows.join(as_long, "order_number", "left_semi").groupBy("order_number").agg(
        F.transform(F.array_sort(F.collect_list(_lookup_order())), lambda r: r["invoice_number"]).alias("opened")
    ).hint("merge")  # no broadcast: the size of compressed files says little about the lists
    left = F.col("n_answered") + F.col("n_open") - 2 * F.col("paired")
    result = F.when(left > 0, "different").when((F.col("n_open") == 0) | (F.col("answered") == F.col("opened")), "same").otherwise("reordered")
    return asked.join(paired, "response_id", "left").join(lists, "order_number", "left").withColumn("paired", F.coalesce("paired", F.lit(0))).select(
        "response_id", "request_id", "order_number", "n_answered", "n_open", (F.col("n_answered") - F.col("paired")).alias("only_answered"),
        (F.col("n_open") - F.col("paired")).alias("only_open"), result.alias("result"),
    )
