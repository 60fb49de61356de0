"""Invoice lookup jobs over the transaction ledger, typed requests and stored responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablewright.operators import lookup as L
from tablewright.session import new_run_dir
from tablewright.sources.sinks import write_table
from tablewright.sources.tables import read_table, too_large_to_broadcast


def _open(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.open_invoices(too_large_to_broadcast(read_table(spark, tables_dir, "customer_txns")))


def _keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.clean_lookup_keys(too_large_to_broadcast(read_table(spark, tables_dir, "lookup_requests")))


def clean_lookup_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned keys; rejected keys are also committed to a quarantine table."""
    keys = _keys(spark, tables_dir)
    run = new_run_dir(spark, "lookup_keys")
    write_table(keys.filter(keys.status != "ok"), f"{run}/rejected_keys")
    return keys


def open_invoices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Open transactions of company TF: txn_id, order_number, line_seq, invoice_number."""
    return _open(spark, tables_dir)


def first_invoice_per_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first open TF invoice number of every order and its count of open rows."""
    return L.first_invoice_per_order(_open(spark, tables_dir))


def invoice_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Answer every request; rejected keys are quarantined and answers committed."""
    run = new_run_dir(spark, "invoice_lookup")
    keys = write_table(_keys(spark, tables_dir), f"{run}/keys")
    write_table(keys.filter(keys.status != "ok"), f"{run}/rejected_keys")
    answers = L.invoice_lookup(keys, L.first_invoice_per_order(_open(spark, tables_dir)))
    return write_table(answers, f"{run}/answers")


def explain_lookup_misses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Why each request without an invoice found none, so that the key or the ledger can be
    corrected."""
    return L.explain_misses(_keys(spark, tables_dir), read_table(spark, tables_dir, "customer_txns"))


def decode_lookup_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded response elements; undecodable bodies are written to a report table."""
    responses = read_table(spark, tables_dir, "lookup_responses")
    write_table(L.undecodable_responses(responses), f"{new_run_dir(spark, 'responses')}/undecodable")
    return L.decode_lookup_responses(responses)


def lookup_from_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The answer each stored service response gives, with its outcome."""
    return L.lookup_from_responses(read_table(spark, tables_dir, "lookup_responses"))


def reconcile_lookup_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests whose stored service answer differs from the ledger's answer."""
    answers = lookup_from_responses(spark, tables_dir)
    computed = L.invoice_lookup(_keys(spark, tables_dir), L.first_invoice_per_order(_open(spark, tables_dir)))
    return L.reconcile_lookup_responses(answers, computed)


def compare_answer_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored service answers against the open invoices of their orders, entry by entry."""
    responses = read_table(spark, tables_dir, "lookup_responses")
    return L.compare_answer_lists(responses, _keys(spark, tables_dir), _open(spark, tables_dir))


def orders_without_invoice(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders with transactions but no open TF invoice, so their lookup is empty."""
    return L.orders_without_invoice(read_table(spark, tables_dir, "customer_txns"))


def orders_with_multiple_invoices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders with several open TF invoices, listed in lookup order."""
    return L.orders_with_multiple_invoices(_open(spark, tables_dir))


def txn_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per stored company code: rows, repeats and missing order and invoice numbers."""
    return L.txn_quality_report(read_table(spark, tables_dir, "customer_txns"))


# -- reference SQL (DuckDB dialect) over the stored tables, registered as views -----

# Unicode whitespace as a regular-expression class for engines whose \s is ASCII only.
_WS = r"[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"

CLEAN_LOOKUP_KEYS_SQL = rf"""
WITH r AS (SELECT DISTINCT request_id, order_key FROM lookup_requests),
c AS (SELECT request_id, order_key,
             regexp_replace(order_key, '^{_WS}+|{_WS}+$', '', 'g') AS clean_key FROM r)
SELECT request_id, order_key, clean_key,
       CASE WHEN clean_key = '' THEN 'empty'
            WHEN NOT regexp_full_match(clean_key, '[0-9]+') OR TRY_CAST(clean_key AS BIGINT) IS NULL
            THEN 'not_a_number' ELSE 'ok' END AS status,
       CASE WHEN regexp_full_match(clean_key, '[0-9]+') THEN TRY_CAST(clean_key AS BIGINT) END AS order_number
FROM c
"""

OPEN_INVOICES_SQL = """
SELECT DISTINCT txn_id, order_number, line_seq, invoice_number
FROM customer_txns WHERE company_id = 'TF' AND unmatched
"""

FIRST_INVOICE_PER_ORDER_SQL = f"""
WITH o AS ({OPEN_INVOICES_SQL}),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY order_number
                               ORDER BY line_seq, invoice_number NULLS FIRST, txn_id) AS rn,
         count(*) OVER (PARTITION BY order_number) AS n_open
  FROM o WHERE order_number IS NOT NULL)
SELECT order_number, coalesce(invoice_number, '') AS invoice_number, n_open FROM ranked WHERE rn = 1
"""

INVOICE_LOOKUP_SQL = f"""
WITH k AS ({CLEAN_LOOKUP_KEYS_SQL}), f AS ({FIRST_INVOICE_PER_ORDER_SQL})
SELECT k.request_id, k.order_number,
       CASE WHEN k.status = 'ok' THEN coalesce(f.invoice_number, '') ELSE '' END AS invoice_number,
       (CASE WHEN k.status = 'ok' THEN coalesce(f.invoice_number, '') ELSE '' END) <> '' AS found
FROM k LEFT JOIN f ON k.order_number = f.order_number
"""

ORDERS_WITHOUT_INVOICE_SQL = f"""
WITH t AS (SELECT DISTINCT txn_id, order_number FROM customer_txns WHERE order_number IS NOT NULL),
o AS ({OPEN_INVOICES_SQL})
SELECT order_number, count(*) AS n_txns FROM t
WHERE order_number NOT IN (SELECT order_number FROM o WHERE order_number IS NOT NULL)
GROUP BY order_number
"""

ORDERS_WITH_MULTIPLE_INVOICES_SQL = f"""
WITH o AS ({OPEN_INVOICES_SQL})
SELECT order_number, count(*) AS n_open,
       list(invoice_number ORDER BY line_seq, invoice_number NULLS FIRST, txn_id) AS invoices,
       count(DISTINCT invoice_number) AS distinct_invoices
FROM o WHERE order_number IS NOT NULL GROUP BY order_number HAVING count(*) >= 2
"""

TXN_QUALITY_REPORT_SQL = """
WITH d AS (SELECT DISTINCT * FROM customer_txns),
raw AS (SELECT company_id, count(*) AS rows FROM customer_txns GROUP BY company_id)
SELECT raw.company_id, raw.rows, count(*) AS txns, raw.rows - count(*) AS repeated,
       count(*) FILTER (WHERE order_number IS NULL) AS null_order,
       count(*) FILTER (WHERE invoice_number IS NULL) AS null_invoice,
       count(*) FILTER (WHERE invoice_number = '') AS blank_invoice,
       count(*) FILTER (WHERE unmatched IS NULL) AS null_unmatched,
       count(*) FILTER (WHERE unmatched) AS open
FROM d JOIN raw USING (company_id) GROUP BY raw.company_id, raw.rows
"""

LOOKUP_FROM_RESPONSES_SQL = """
WITH r AS (SELECT *, CASE WHEN body IS NOT NULL AND json_valid(body) THEN body::JSON END AS j FROM lookup_responses),
o AS (
  SELECT response_id, request_id, j,
         CASE WHEN status <> 200 THEN 'http_error'
              WHEN j IS NULL THEN 'bad_json'
              WHEN json_type(j) <> 'ARRAY' THEN 'not_list'
              WHEN json_array_length(j) = 0 THEN 'empty'
              WHEN json_type(j, '$[0]') <> 'OBJECT' OR json_type(j, '$[0].invoiceNumber') IS NULL THEN 'no_field'
              WHEN json_type(j, '$[0].invoiceNumber') = 'NULL' THEN 'null_field'
              WHEN json_type(j, '$[0].invoiceNumber') = 'VARCHAR' THEN 'found'
              ELSE 'no_field' END AS outcome
  FROM r)
SELECT response_id, request_id, outcome,
       CASE WHEN outcome = 'http_error' THEN NULL WHEN outcome = 'found' THEN j ->> '$[0].invoiceNumber'
            ELSE '' END AS invoice_number
FROM o
"""

RECONCILE_LOOKUP_RESPONSES_SQL = f"""
WITH a AS ({LOOKUP_FROM_RESPONSES_SQL}), t AS ({INVOICE_LOOKUP_SQL})
SELECT a.request_id, a.invoice_number AS response_invoice, t.invoice_number AS table_invoice, a.outcome
FROM a JOIN t ON a.request_id = t.request_id
WHERE a.outcome <> 'http_error' AND a.invoice_number IS DISTINCT FROM t.invoice_number
"""

DECODE_LOOKUP_RESPONSES_SQL = """
WITH a AS (
  SELECT response_id, request_id, body::JSON AS j FROM lookup_responses
  WHERE status = 200 AND body IS NOT NULL AND json_valid(body) AND json_type(body::JSON) = 'ARRAY'),
e AS (SELECT response_id, request_id, j, unnest(range(json_array_length(j)::BIGINT)) AS position FROM a),
p AS (SELECT *, '$[' || position || ']' AS elem, '$[' || position || '].invoiceNumber' AS field FROM e)
SELECT response_id, request_id, CAST(position AS INTEGER) AS position,
       coalesce(json_type(j, elem) = 'OBJECT' AND json_type(j, field) IS NOT NULL, false) AS has_field,
       CASE WHEN json_type(j, elem) <> 'OBJECT' THEN NULL
            WHEN json_type(j, field) = 'VARCHAR' THEN j ->> field
            WHEN json_type(j, field) IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN json_extract(j, field)::VARCHAR
            END AS invoice_number
FROM p
"""

# 'v' before each text keeps a null apart from a text
COMPARE_ANSWER_LISTS_SQL = f"""
WITH d AS ({DECODE_LOOKUP_RESPONSES_SQL}), k AS ({CLEAN_LOOKUP_KEYS_SQL}), o AS ({OPEN_INVOICES_SQL}),
r AS (SELECT response_id, request_id FROM lookup_responses
      WHERE status = 200 AND body IS NOT NULL AND json_valid(body) AND json_type(body::JSON) = 'ARRAY'),
a AS (SELECT response_id, list(coalesce('v' || invoice_number, '') ORDER BY position) AS x FROM d GROUP BY response_id),
q AS (SELECT order_number, list(coalesce('v' || invoice_number, '') ORDER BY line_seq, invoice_number NULLS FIRST, txn_id) AS y
      FROM o WHERE order_number IS NOT NULL GROUP BY order_number),
b AS (SELECT r.response_id, r.request_id, k.order_number, coalesce(a.x, []) AS x, coalesce(q.y, []) AS y
      FROM r LEFT JOIN a USING (response_id) LEFT JOIN k ON k.request_id = r.request_id LEFT JOIN q ON q.order_number = k.order_number),
p AS (SELECT *, CAST(coalesce(list_sum(list_transform(list_distinct(x), lambda e:
          least(len(list_filter(x, lambda f: f = e)), len(list_filter(y, lambda f: f = e))))), 0) AS BIGINT) AS paired FROM b)
SELECT response_id, request_id, order_number, len(x) AS n_answered, len(y) AS n_open, len(x) - paired AS only_answered,
       len(y) - paired AS only_open,
       CASE WHEN x = y THEN 'same' WHEN len(x) = paired AND len(y) = paired THEN 'reordered' ELSE 'different' END AS result
FROM p
"""
