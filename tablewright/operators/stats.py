"""Profiling aggregates: describe, value counts, head, conflicting record versions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

QUARTILES = (0.25, 0.5, 0.75)


def describe(df: DataFrame, cols: Sequence[str], approx: bool = False, accuracy: int = 10_000) -> DataFrame:
    """One row per column: column, count, mean, std (n-1), min, q25, q50, q75, max.

    All statistics come from one aggregation pass.  Exact quartiles interpolate
    between order statistics at p(n-1) (Spark's ``percentile`` keeps a value-to-count
    map, so its memory grows with the number of distinct values).  With
    ``approx=True`` quartiles are ``percentile_approx`` values whose rank is within
    n/accuracy of the exact rank.
    """
    aggs = []
    for c in cols:
        x = F.col(c).cast("double")
        q = (
            F.percentile_approx(x, list(QUARTILES), accuracy)
            if approx
            else F.percentile(x, F.array(*[F.lit(p) for p in QUARTILES]))
        )
        aggs.append(
            F.struct(
                F.lit(c).alias("column"), F.count(x).alias("count"), F.avg(x).alias("mean"),
                F.stddev_samp(x).alias("std"), F.min(x).alias("min"), q.alias("_q"), F.max(x).alias("max"),
            ).alias(c)
        )
    one = df.agg(F.array(*aggs).alias("_cols"))
    return one.select(F.inline("_cols")).select(
        "column", "count", "mean", "std", "min",
        *[F.get(F.col("_q"), i).cast("double").alias(f"q{int(p * 100)}") for i, p in enumerate(QUARTILES)],
        "max",
    )


def value_counts(df: DataFrame, col: str, out: str = "n") -> DataFrame:
    """Frequency of each non-null value, most frequent first (ties by value)."""
    return (
        df.filter(F.col(col).isNotNull())
        .groupBy(col)
        .agg(F.count("*").alias(out))
        .orderBy(F.col(out).desc(), F.col(col).asc())
    )


def head(df: DataFrame, order_by: Sequence[str], n: int = 5) -> DataFrame:
    """The first ``n`` rows in the given order, nulls first (a top-k, not a full sort)."""
    return df.orderBy(*[F.col(c).asc_nulls_first() for c in order_by]).limit(n)


def record_conflicts(df: DataFrame, key: str, cols: Sequence[str], table: str) -> DataFrame:
    """Ids stored as two or more distinct rows, with the columns that differ.

    A column differs unless all versions hold the same non-null value or all are
    null; this is decided with count/min/max, so no distinct aggregate is needed.
    """
    versions = df.select(key, *cols).distinct()
    aggs = [F.count("*").alias("n_versions")]
    for c in cols:
        aggs += [F.count(c).alias(f"_n_{c}"), F.min(c).alias(f"_lo_{c}"), F.max(c).alias(f"_hi_{c}")]
    grouped = versions.groupBy(key).agg(*aggs).filter(F.col("n_versions") >= 2)
    differs = []
    for c in cols:
        same = (F.col(f"_n_{c}") == 0) | (
            (F.col(f"_n_{c}") == F.col("n_versions")) & (F.col(f"_lo_{c}") == F.col(f"_hi_{c}"))
        )
        differs.append(F.when(~same, F.lit(c)))
    return grouped.select(
        F.lit(table).alias("source_table"), F.col(key).alias("id"), "n_versions",
        F.filter(F.array(*differs), lambda x: x.isNotNull()).alias("differing"),
    )
