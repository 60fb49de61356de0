"""House price jobs: validate forms, fit and save the price model, price and format."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.text import format_currency
from tablewright.operators import forms as V
from tablewright.operators import learn as ML
from tablewright.session import new_run_dir
from tablewright.sources.sinks import write_table
from tablewright.sources.tables import read_table

FEATURES = ML.HOUSE_FEATURES
# A linear price model: intercept, then weights for Size, Bedrooms and Age.
EXAMPLE_MODEL = (50000.0, (150.0, 10000.0, -1000.0))


def _checked(spark: SparkSession, tables_dir: str) -> DataFrame:
    return V.validate_forms(read_table(spark, tables_dir, "house_forms"), V.HOUSE_FORM)


def validate_house_forms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Checked forms; invalid ones are also committed to a quarantine table."""
    checked = _checked(spark, tables_dir)
    write_table(checked.filter(~F.col("valid")), f"{new_run_dir(spark, 'house_forms')}/invalid")
    return checked


def price_forms(checked: DataFrame, intercept: float, weights) -> DataFrame:
    """prediction_label = b + w . (Size, Bedrooms, Age) for every valid form."""
    return checked.filter(F.col("valid")).select(
        "form_id", ML.linear_score(intercept, weights, FEATURES).alias("prediction_label")
    )


def predict_house_prices(spark: SparkSession, tables_dir: str, model=EXAMPLE_MODEL) -> DataFrame:
    """Price every valid house form with a given linear model (default: the example model)."""
    intercept, weights = model
    return price_forms(_checked(spark, tables_dir), intercept, weights)


def format_price_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted prices as dollar text with thousands separators and two decimals."""
    priced = predict_house_prices(spark, tables_dir)
    return priced.select("form_id", "prediction_label", format_currency("prediction_label").alias("price_text"))


def training_rows(houses: DataFrame) -> DataFrame:
    """Distinct labelled houses inside the form limits."""
    complete = houses.distinct().filter(
        F.col("Price").isNotNull() & F.col("Size").isNotNull() & F.col("Bedrooms").isNotNull() & F.col("Age").isNotNull()
    )
    inside = F.lit(True)
    for field in V.HOUSE_FORM:
        inside = inside & field.within(F.col(field.name))
    return complete.filter(inside)


def fit_price(spark: SparkSession, tables_dir: str, run: str | None = None) -> tuple[DataFrame, str]:
    """Fit on a seeded split, evaluate on the hold-out, save.  Returns metrics and model path."""
    run = run or new_run_dir(spark, "price_fit")
    rows = training_rows(read_table(spark, tables_dir, "houses"))
    split = write_table(ML.exact_split(rows, ("house_id", *FEATURES, "Price"), 0.2, 42), f"{run}/split")
    model = ML.fit_regressor(split.filter(F.col("split") == "train"), FEATURES, "Price")
    model_path = f"{run}/model"
    ML.save_model(model, model_path)
    scored = ML.predict_with_model(model, split)
    test = F.col("split") == "test"
    err = F.col("prediction") - F.col("Price")
    summary = scored.agg(
        F.count(F.when(~test, 1)).alias("n_train"),
        F.count(F.when(test, 1)).alias("n_test"),
        F.sqrt(F.avg(F.when(test, err * err))).alias("rmse"),
        F.avg(F.when(test, F.abs(err))).alias("mae"),
    )
    return write_table(summary, f"{run}/evaluation"), model_path


def fit_price_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit, evaluate on a seeded hold-out, and save the house price model."""
    return fit_price(spark, tables_dir)[0]


def choose_price_model(houses: DataFrame, run: str) -> tuple[DataFrame, str]:
    """Cross-validate all kinds of price model, then fit the best on all records and save it.
    Returns the comparison and the path of the model."""
    rows = write_table(training_rows(houses), f"{run}/records")
    kinds = ML.regressors(FEATURES, "Price")
    compared = write_table(ML.cross_validate(rows, kinds, "house_id", "Price"), f"{run}/comparison")
    best = compared.filter("chosen").first().model
    ML.save_model(kinds[best].fit(rows), f"{run}/model")
    return compared, f"{run}/model"


def select_price_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How well each kind of price model predicts houses it hasn't seen; the best one is saved."""
    return choose_price_model(read_table(spark, tables_dir, "houses"), new_run_dir(spark, "price_choice"))[0]


def score_checked(checked: DataFrame, model) -> DataFrame:
    """form_id, valid, prediction_label and price_text (both null when invalid).

    A narrow map, so it also runs inside a streaming query."""
    scored = ML.predict_with_model(model, checked)
    price = F.when(F.col("valid"), F.col("prediction").cast("double"))
    return scored.select("form_id", "valid", price.alias("prediction_label")).withColumn(
        "price_text", format_currency("prediction_label")
    )


def score_house_forms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit and save the price model, load it in this job, and price every form."""
    run = new_run_dir(spark, "house_scoring")
    _, model_path = fit_price(spark, tables_dir, f"{run}/training")
    model = ML.load_model(model_path)
    checked = _checked(spark, tables_dir)
    write_table(checked.filter(~F.col("valid")), f"{run}/invalid_forms")
    return score_checked(checked, model)


# -- reference SQL (DuckDB dialect) over the stored tables, registered as views -----

VALIDATE_HOUSE_FORMS_SQL = """
WITH f AS (SELECT DISTINCT form_id, coalesce(Size, 500) AS Size, coalesce(Bedrooms, 1) AS Bedrooms,
                  coalesce(Age, 0) AS Age FROM house_forms),
v AS (SELECT *, list_filter([
        CASE WHEN NOT (Size BETWEEN 500 AND 3500 AND (Size - 500) % 50 = 0) THEN 'Size' END,
        CASE WHEN Bedrooms NOT BETWEEN 1 AND 5 THEN 'Bedrooms' END,
        CASE WHEN Age NOT BETWEEN 0 AND 30 THEN 'Age' END], lambda x: x IS NOT NULL) AS violations
      FROM f)
SELECT form_id, Size, Bedrooms, Age, len(violations) = 0 AS valid, violations FROM v
"""

PREDICT_HOUSE_PRICES_SQL = f"""
SELECT form_id, 50000.0 + 150.0 * Size + 10000.0 * Bedrooms - 1000.0 * Age AS prediction_label
FROM ({VALIDATE_HOUSE_FORMS_SQL}) WHERE valid
"""

FORMAT_PRICE_LABELS_SQL = f"""
SELECT form_id, prediction_label, '$' || format('{{:,.2f}}', prediction_label) AS price_text
FROM ({PREDICT_HOUSE_PRICES_SQL})
"""
