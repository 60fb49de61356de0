"""Comparison of submitted forms with the records that the models learned from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.operators import forms as V
from tablewright.plans import pricing, training
from tablewright.sources.tables import read_table


def compare_features(model: str, trained: DataFrame, forms: DataFrame, features: list[str]) -> DataFrame:
    """One row per feature: its range and mean in the training records, its mean in the
    forms, and how many forms lie outside that range.  Both sides are reduced to one row
    of aggregates first, or to counts per value."""
    long = lambda df: df.select(F.inline(F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast("bigint").alias("v")) for f in features])))
    value = F.col("v")
    known = long(trained).groupBy("feature").agg(
        F.count("v").alias("n_training"), F.min("v").alias("training_min"), F.max("v").alias("training_max"), F.avg("v").alias("training_mean")
    )
    asked = long(forms).groupBy("feature", "v").agg(F.count("*").alias("n"))
    names = trained.sparkSession.createDataFrame([(model, f) for f in features], "model string, feature string")
    outside = lambda test: F.coalesce(F.sum(F.when(test, F.col("n"))), F.lit(0))
    keys = ["model", "feature", "n_training", "training_min", "training_max", "training_mean"]
    return (
        names.join(known, "feature", "left").join(asked, "feature", "left").fillna(0, ["n_training"]).groupBy(*keys)
        .agg(
            F.coalesce(F.sum("n"), F.lit(0)).alias("n_forms"), (F.sum(value * F.col("n")) / F.sum("n")).alias("form_mean"),
            outside(value < F.col("training_min")).alias("forms_below"), outside(value > F.col("training_max")).alias("forms_above"),
        )
    )


def form_training_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often the student and house forms hold values that their model never saw."""
    valid = lambda table, fields: V.validate_forms(read_table(spark, tables_dir, table), fields).filter("valid")
    students = compare_features(
        "pass_fail", training.split_students(spark, tables_dir), valid("student_forms", V.STUDENT_FORM), [f.name for f in V.STUDENT_FORM]
    )
    houses = compare_features(
        "price", pricing.training_rows(read_table(spark, tables_dir, "houses")), valid("house_forms", V.HOUSE_FORM), [f.name for f in V.HOUSE_FORM]
    )
    return students.unionByName(houses)
