"""Ordered scans that stay distributed when one key is hot.

``prior_max`` gives every row the maximum of a value over the rows of its key that
come strictly earlier in a unique order.  A single window partitioned by the key
would put a hot key (one source holding a large share of the captures) into one
task.  Instead the rows are cut into ranges of equal size along key and order: a window
runs inside each (key, range), one row per range summarises it, a small window over
those summaries carries the maximum across ranges, and a join adds the carry back.
This is the two-level parallel prefix scan; however many rows share a key or a moment,
no task gets more than a range of them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewright.session import new_run_dir
from tablewright.sources.sinks import write_table


def prior_max(df: DataFrame, keys: Sequence[str], order: Sequence[str], value: Column, out: str) -> DataFrame:
    """Add column ``out``: max of ``value`` over earlier rows of the same ``keys``.

    ``order`` must be unique within ``keys``.  Rows with no earlier row get null.  Finding
    the ranges reads ``df`` once more, so a costly ``df`` should be a stored table.
    """
    keys = list(keys)
    ranges = df.repartitionByRange(*keys, *order).withColumn("_range", F.spark_partition_id()).withColumn("_value", value)
    # stored, since another run of the plan could cut the ranges elsewhere
    staged = write_table(ranges, f"{new_run_dir(df.sparkSession, 'ranges')}/rows")
    part = [*keys, "_range"]
    inside = Window.partitionBy(*part).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    local = staged.withColumn("_local", F.max("_value").over(inside))
    summary = staged.groupBy(*part).agg(F.max("_value").alias("_range_max"))
    across = Window.partitionBy(*keys).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    carry = summary.select(*part, F.max("_range_max").over(across).alias("_carry"))
    return (
        local.join(carry, part, "left")
        .withColumn(out, F.greatest("_carry", "_local"))
        .drop("_range", "_value", "_local", "_carry")
    )
