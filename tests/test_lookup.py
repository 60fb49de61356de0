"""Lookup semantics on small made-up ledgers, keys and service bodies."""

import datetime as dt

from helpers import rows_of
from tablewright.operators import lookup as L
from tablewright.sources.tables import SCHEMAS

# Every key, ledger row and response body below is made up for the tests.


def test_key_cleaning(spark):
    keys = spark.createDataFrame(
        [(1, " 0123\t", None), (2, " 　", None), (3, "SO-12", None), (4, "99999999999999999999", None),
         (5, " 42\n", None), (1, " 0123\t", None)],
        SCHEMAS["lookup_requests"],
    )
    got = {r.request_id: (r.clean_key, r.status, r.order_number) for r in L.clean_lookup_keys(keys).collect()}
    assert got == {
        1: ("0123", "ok", 123), 2: ("", "empty", None), 3: ("SO-12", "not_a_number", None),
        4: ("99999999999999999999", "not_a_number", None), 5: ("42", "ok", 42),
    }


def _txns(spark, rows):
    return spark.createDataFrame(
        [(i, c, o, inv, u, seq, None, 1.0) for i, c, o, inv, u, seq in rows], SCHEMAS["customer_txns"]
    )


def test_first_open_invoice_and_no_fall_through(spark):
    txns = _txns(spark, [
        (1, "TF", 10, "B", True, 2), (2, "TF", 10, "A", True, 2), (3, "TF", 10, "Z", True, 1),
        (4, "tf", 11, "X", True, 1), (5, " TF", 11, "Y", True, 1), (6, "TF", 12, None, True, 1),
        (7, "TF", 12, "C", True, 1), (8, "TF", 13, "D", None, 1), (9, "TF", 13, "E", False, 1),
        (3, "TF", 10, "Z", True, 1),
    ])
    firsts = {r.order_number: (r.invoice_number, r.n_open) for r in L.first_invoice_per_order(L.open_invoices(txns)).collect()}
    assert firsts == {10: ("Z", 3), 12: ("", 2)}
    multi = {r.order_number: (r.invoices, r.distinct_invoices) for r in L.orders_with_multiple_invoices(L.open_invoices(txns)).collect()}
    assert multi == {10: (["Z", "A", "B"], 3), 12: ([None, "C"], 1)}
    without = {r.order_number: r.n_txns for r in L.orders_without_invoice(txns).collect()}
    assert without == {11: 2, 13: 2}


def test_response_outcomes(spark):
    bodies = [
        (1, 200, '[{"invoiceNumber":"A"},{"invoiceNumber":"B"}]'), (2, 200, "[]"),
        (3, 200, '{"invoiceNumber":"A"}'), (4, 200, '[{},{"invoiceNumber":"B"}]'),
        (5, 200, '[{"invoiceNumber":null}]'), (6, 200, '[{"invoiceNumber":"A"'),
        (7, 500, "<html>error</html>"), (8, 401, None), (9, 200, '[{"invoiceNumber":"a\\u00e9\\/b","x":1}]'),
        (10, 200, None), (11, 200, '[{"invoiceNumber":"A"}] trailing'), (12, 200, ' [{"invoiceNumber":"C"}] \n'),
    ]
    df = spark.createDataFrame([(i, i, s, b, None) for i, s, b in bodies], SCHEMAS["lookup_responses"])
    got = {r.response_id: (r.outcome, r.invoice_number) for r in L.lookup_from_responses(df).collect()}
    assert got == {
        1: ("found", "A"), 2: ("empty", ""), 3: ("not_list", ""), 4: ("no_field", ""), 5: ("null_field", ""),
        6: ("bad_json", ""), 7: ("http_error", None), 8: ("http_error", None), 9: ("found", "aé/b"),
        10: ("bad_json", ""), 11: ("bad_json", ""), 12: ("found", "C"),
    }
    decoded = rows_of(L.decode_lookup_responses(df))
    assert decoded == rows_of(spark.createDataFrame(
        [(1, 1, 0, True, "A"), (1, 1, 1, True, "B"), (4, 4, 0, False, None), (4, 4, 1, True, "B"),
         (5, 5, 0, True, None), (9, 9, 0, True, "aé/b"), (12, 12, 0, True, "C")],
        "response_id long, request_id long, position int, has_field boolean, invoice_number string",
    ))
    assert {r.response_id for r in L.undecodable_responses(df).collect()} == {3, 6, 10, 11}


def test_lookup_answers_every_request(spark):
    keys = L.clean_lookup_keys(spark.createDataFrame(
        [(1, "10", None), (2, " ", None), (3, "12", None), (4, "77", None), (5, "10", None)], SCHEMAS["lookup_requests"]
    ))
    txns = _txns(spark, [(1, "TF", 10, "A", True, 1), (2, "TF", 12, None, True, 1)])
    got = {r.request_id: (r.invoice_number, r.found) for r in L.invoice_lookup(keys, L.first_invoice_per_order(L.open_invoices(txns))).collect()}
    assert got == {1: ("A", True), 2: ("", False), 3: ("", False), 4: ("", False), 5: ("A", True)}


def test_decoded_numbers_keep_their_text(spark):
    # made-up bodies
    body = '[{"invoiceNumber": 1.50}, {"invoiceNumber": 1e3}, {"invoiceNumber": "a", "invoiceNumber": "z\\u00e9"}, {"invoiceNumber": true}, {"x": 1}, 7]'
    bodies = [(1, 200, body), (2, 200, "[NaN]"), (3, 200, None), (4, 200, "{}"), (5, 500, "[1]"), (6, 200, "[" * 100_000)]
    responses = spark.createDataFrame([(i, i, status, b, dt.datetime(2024, 1, 1)) for i, status, b in bodies], SCHEMAS["lookup_responses"])
    got = [(r.position, r.has_field, r.invoice_number) for r in L.decode_lookup_responses(responses).orderBy("position").collect()]
    assert got == [(0, True, "1.50"), (1, True, "1e3"), (2, True, "zé"), (3, True, None), (4, False, None), (5, False, None)]
    assert {r.response_id: r.reason for r in L.undecodable_responses(responses).collect()} == {2: "bad_json", 3: "null_body", 4: "not_list", 6: "bad_json"}
