"""Declared schemas of the stored tables and a reader that enforces them.

Every job reads its inputs through :func:`read_table`.  The reader checks the
schema of *all* files (``mergeSchema`` reads only Parquet footers, in a distributed
job) against the declaration and fails on any difference, so a bad file stops the
job instead of producing rows with silently missing columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_L, _S, _I, _D, _B = T.LongType(), T.StringType(), T.IntegerType(), T.DoubleType(), T.BooleanType()
_TS = T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, T.StructType] = {
    "snapshots": _schema(
        ("page_id", _L), ("source", _S), ("page_type", _S), ("url", _S),
        ("snapshot_ts", _TS), ("ingested_ts", _TS), ("status", _I), ("html", _S),
    ),
    "workbook_cells": _schema(
        ("workbook", _S), ("sheet", _S), ("row", _I), ("col", _I), ("value", _S), ("kind", _S),
    ),
    "customer_txns": _schema(
        ("txn_id", _L), ("company_id", _S), ("order_number", _L), ("invoice_number", _S),
        ("unmatched", _B), ("line_seq", _I), ("posted_ts", _TS), ("amount", _D),
    ),
    "lookup_requests": _schema(("request_id", _L), ("order_key", _S), ("requested_ts", _TS)),
    "lookup_responses": _schema(
        ("response_id", _L), ("request_id", _L), ("status", _I), ("body", _S), ("received_ts", _TS),
    ),
    "students": _schema(
        ("student_id", _L), ("Attendance", _L), ("Assignment_Scores", _L), ("Midterm_Scores", _L),
    ),
    "student_forms": _schema(
        ("form_id", _L), ("submitted_ts", _TS), ("Attendance", _L),
        ("Assignment_Scores", _L), ("Midterm_Scores", _L),
    ),
    "houses": _schema(("house_id", _L), ("Size", _L), ("Bedrooms", _L), ("Age", _L), ("Price", _D)),
    "pages": _schema(("page_id", _L), ("url", _S), ("html", _S)),
    "house_forms": _schema(
        ("form_id", _L), ("submitted_ts", _TS), ("Size", _L), ("Bedrooms", _L), ("Age", _L),
    ),
}


class SchemaMismatch(ValueError):
    """Raised when stored files do not carry the declared columns and types."""


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def check_schema(found: T.StructType, declared: T.StructType, what: str) -> None:
    """Fail unless ``found`` has exactly the declared column names and types, in order."""
    got = [(f.name, f.dataType.simpleString()) for f in found.fields]
    want = [(f.name, f.dataType.simpleString()) for f in declared.fields]
    if got != want:
        raise SchemaMismatch(f"{what}: stored schema {got} differs from declared {want}")


def too_large_to_broadcast(df: DataFrame) -> DataFrame:
    """``df``, to be joined by a shuffle.  Stored tables are compressed up to a hundredfold: by the
    size of their files Spark would take millions of rows for a small table and gather them on
    the driver for a broadcast."""
    return df.hint("merge")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read a stored table with its declared schema, failing on any mismatch."""
    declared = SCHEMAS[name]
    path = table_path(tables_dir, name)
    stored = spark.read.option("mergeSchema", "true").parquet(path).schema
    check_schema(stored, declared, path)
    return spark.read.schema(declared).parquet(path)
