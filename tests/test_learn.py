"""Labels, profiles, exact splits, fitted models and form checks."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablewright.functions.text import format_currency
from tablewright.operators import forms as V
from tablewright.operators import learn as ML
from tablewright.operators import stats as S
from tablewright.plans import pricing, training


def test_threshold_boundaries(spark):
    # made-up student records at the pass thresholds
    df = spark.createDataFrame(
        [(1, 70, 50, 50), (2, 69, 50, 50), (3, 70, 49, 50), (4, 70, 50, 49), (5, None, 90, 90)],
        "student_id long, Attendance long, Assignment_Scores long, Midterm_Scores long",
    )
    got = {r.student_id: r.Pass_Fail for r in ML.label_students(df).collect()}
    assert got == {1: 1, 2: 0, 3: 0, 4: 0, 5: None}


def test_generated_values_follow_the_seeded_hash(spark):
    ids = spark.createDataFrame([(0,), (1,), (2,), (2,)], "student_id long")
    got = {r.student_id: (r.Attendance, r.Assignment_Scores, r.Midterm_Scores) for r in ML.generate_students(ids).collect()}
    assert got == {0: (68, 47, 2), 1: (68, 19, 94), 2: (50, 68, 51)}


def test_describe_interpolates_quartiles(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,)], "x double")
    row = S.describe(df, ["x"]).first()
    assert (row.q25, row.q50, row.q75) == (1.75, 2.5, 4.75)
    assert row["count"] == 4 and math.isclose(row.std, np.std([1, 2, 3, 10], ddof=1))
    one = S.describe(spark.createDataFrame([(5.0,)], "x double"), ["x"]).first()
    assert one.std is None and one.q50 == 5.0


@pytest.mark.parametrize("n", [1, 5, 1499, 1500])
def test_split_is_exact_disjoint_and_partition_independent(spark, n):
    df = spark.range(n).select(F.col("id").alias("k"), (F.col("id") % 7).alias("v"))
    a = ML.exact_split(df, ["k"], 0.2, 42)
    b = ML.exact_split(df.repartition(5).orderBy(F.rand(1)), ["k"], 0.2, 42)
    rows_a = {r.k: r.split for r in a.collect()}
    assert len(rows_a) == n
    assert sum(1 for s in rows_a.values() if s == "test") == math.ceil(0.2 * n)
    assert rows_a == {r.k: r.split for r in b.collect()}


def _newton(X, y, C):
    """Independent solution of sum(log-loss) + ||w||^2 / (2C), intercept unpenalised."""
    Xb = np.hstack([np.ones((len(X), 1)), X])
    beta = np.zeros(Xb.shape[1])
    penalty = np.diag([0.0] + [1.0 / C] * X.shape[1])
    for _ in range(100):
        p = 1.0 / (1.0 + np.exp(-Xb @ beta))
        grad = Xb.T @ (p - y) + penalty @ beta
        hess = Xb.T @ (Xb * (p * (1 - p))[:, None]) + penalty
        step = np.linalg.solve(hess, grad)
        beta -= step
        if np.max(np.abs(step)) < 1e-12:
            break
    return beta


def test_classifier_matches_independent_solution(spark, small):
    split = training.split_rows(training.label_students(spark, small))
    train = split.filter("split = 'train'")
    model = ML.fit_classifier(train, ML.STUDENT_FEATURES, "Pass_Fail", C=1.0)
    got = np.array([c for _, c in ML.coefficients(model, ML.STUDENT_FEATURES)])
    pdf = train.toPandas()
    want = _newton(pdf[list(ML.STUDENT_FEATURES)].to_numpy(float), pdf["Pass_Fail"].to_numpy(float), 1.0)
    assert np.allclose(got, want, rtol=1e-3, atol=1e-6)
    (_, b), *w = ML.coefficients(model, ML.STUDENT_FEATURES)
    by_coefficients = ML.predict_class(split, b, [x for _, x in w], ML.STUDENT_FEATURES)
    by_model = ML.predict_with_model(model, split, "p_model")
    joined = by_coefficients.join(by_model.select(*training.KEY, "p_model"), list(training.KEY))
    assert joined.filter(F.col("prediction") != F.col("p_model").cast("int")).count() == 0


def test_accuracy_and_confusion_example(spark):
    df = spark.createDataFrame([(0, 0), (0, 0), (1, 0), (1, 1)], "label int, pred int")
    acc = ML.accuracy(df, "label", "pred").first()
    assert (acc.n, acc.correct, acc.accuracy) == (4, 3, 0.75)
    cm = {(r.actual, r.predicted): (r.actual_name, r.predicted_name, r.n)
          for r in ML.confusion_matrix(df, "label", "pred", training.CLASS_NAMES).collect()}
    assert cm == {(0, 0): ("Fail", "Fail", 2), (0, 1): ("Fail", "Pass", 0), (1, 0): ("Pass", "Fail", 1), (1, 1): ("Pass", "Pass", 1)}


def test_currency_rounds_the_binary_value_half_even(spark):
    df = spark.createDataFrame([(0.125,), (2.675,), (-1234.5,), (1234567.891,), (None,)], "x double")
    got = [r.t for r in df.select(format_currency("x").alias("t")).collect()]
    assert got == ["$0.12", "$2.67", "$-1,234.50", "$1,234,567.89", None]


def test_house_form_limits_and_defaults(spark):
    # made-up form submissions around the limits
    forms = spark.createDataFrame(
        [(1, None, 525, 0, 31), (2, None, None, None, None), (3, None, 3500, 5, 30), (4, None, 499, 6, -1)],
        "form_id long, submitted_ts timestamp_ntz, Size long, Bedrooms long, Age long",
    )
    got = {r.form_id: (r.Size, r.Bedrooms, r.Age, r.valid, r.violations) for r in V.validate_forms(forms, V.HOUSE_FORM).collect()}
    assert got == {
        1: (525, 0, 31, False, ["Size", "Bedrooms", "Age"]), 2: (500, 1, 0, True, []),
        3: (3500, 5, 30, True, []), 4: (499, 6, -1, False, ["Size", "Bedrooms", "Age"]),
    }


def test_model_roundtrip_and_training_quality(spark, data_dir):
    rows = training.model_roundtrip(spark, f"{data_dir}/sf0.01")
    assert rows.filter(F.col("prediction_saved") != F.col("prediction_loaded")).count() == 0
    result = training.train_evaluate_pass_fail(spark, f"{data_dir}/sf0.01").first()
    assert result.tn + result.fp + result.fn + result.tp == result.n_test
    assert result.accuracy >= max(result.tn + result.fp, result.fn + result.tp) / result.n_test


def test_units_parsing(spark):
    from tablewright.functions.text import parse_units

    # made-up registration counts in the formats sources use
    df = spark.createDataFrame([("1234",), ("1,234",), ("1 234",), ("1 234",), ("1 234",), ("1\t234",),
                                ("12a",), ("",), (None,), ("99999999999999999999",)], "s string")
    got = [r.u for r in df.select(parse_units("s").alias("u")).collect()]
    assert got == [1234, 1234, 1234, 1234, 1234, None, None, None, None, None]


def test_record_json_keeps_nulls_and_export_names(spark):
    import json

    from tablewright.functions.text import decode_label, export_name, record_json

    df = spark.createDataFrame([("Top20", 1, None), ("Data", None, "x")], "sheet string, a int, b string")
    rows = df.select(export_name("sheet").alias("n"), record_json("a", "b").alias("r")).collect()
    assert [(r.n, json.loads(r.r)) for r in rows] == [("top20.json", {"a": 1, "b": None}), ("data.json", {"a": None, "b": "x"})]
    labels = spark.createDataFrame([(1,), (0,), (None,)], "p int").select(decode_label("p").alias("t")).collect()
    assert [r.t for r in labels] == ["PASS", "FAIL", None]


def test_approximate_quartiles_stay_within_the_rank_bound(spark, data_dir):
    tables = f"{data_dir}/sf0.01"
    labelled = training.label_students(spark, tables).toPandas()
    exact = {r.column: r for r in training.describe_students(spark, tables).collect()}
    for r in training.describe_students_approx(spark, tables).collect():
        values = sorted(labelled[r.column].dropna().astype(float))
        n = len(values)
        assert (r["count"], r.min, r.max) == (exact[r.column]["count"], exact[r.column].min, exact[r.column].max)
        assert math.isclose(r.mean, exact[r.column].mean, rel_tol=1e-9)
        for p, q in ((0.25, r.q25), (0.5, r.q50), (0.75, r.q75)):
            assert q in values
            ranks = [i for i, v in enumerate(values) if v == q]
            target = p * (n - 1)
            assert min(abs(i - target) for i in ranks) <= 0.01 * n


def test_price_model_quality_on_the_hold_out(spark, data_dir):
    from tablewright.plans import pricing

    tables = f"{data_dir}/sf0.01"
    result = pricing.fit_price_model(spark, tables).first()
    houses = pricing.training_rows(spark.read.parquet(f"{tables}/houses.parquet"))
    n = houses.count()
    assert result.n_test == math.ceil(0.2 * n) and result.n_train == n - result.n_test
    spread = houses.agg(F.stddev("Price")).first()[0]
    assert result.mae <= result.rmse <= spread / 4


def test_the_split_ignores_features(spark):
    ids = spark.range(500).withColumnRenamed("id", "k")
    parts = [{r.k: r.split for r in ML.exact_split(ids.withColumn("x", x), ["k", "x"], 0.2, 42).collect()} for x in (F.lit(1), F.rand(3))]
    assert parts[0] == parts[1] and list(parts[0].values()).count("test") == 100


def test_scores_worked_out_by_hand(spark, scratch):
    # made-up model: 1 - 0.5 a + 2 b, and prices 1000 + 2 Size exactly
    rows = spark.createDataFrame([(4.0, 0.5), (4.0, 0.6), (0.0, None)], "a double, b double")
    found = ML.predict_class(rows, 1.0, [-0.5, 2.0], ["a", "b"]).collect()
    assert [(r.score and round(r.score, 9), r.prediction) for r in found] == [(0.0, 0), (0.2, 1), (None, None)]
    houses = spark.createDataFrame([(size, 1 + size % 3, size % 7, 1000.0 + 2 * size) for size in range(500, 3500, 50)], "Size long, Bedrooms long, Age long, Price double")
    ML.save_model(ML.fit_regressor(houses, pricing.FEATURES, "Price"), f"{scratch}/model")
    forms = spark.createDataFrame([(1, 1000, 2, 3, True), (2, 99, 2, 3, False)], "form_id long, Size long, Bedrooms long, Age long, valid boolean")
    priced = {r.form_id: (r.prediction_label and round(r.prediction_label, 4), r.price_text) for r in pricing.score_checked(forms, ML.load_model(f"{scratch}/model")).collect()}
    assert priced == {1: (3000.0, "$3,000.00"), 2: (None, None)}


def test_the_best_price_model_is_chosen_and_saved(spark, scratch):
    # made-up houses whose price depends on a product of features
    rows = [(i, 500 + i * 37 % 3000 // 50 * 50, 1 + i % 5, i * 7 % 31) for i in range(400)]
    houses = spark.createDataFrame([(*r, float(r[1] * r[2])) for r in rows], "house_id long, Size long, Bedrooms long, Age long, Price double")
    compared, path = pricing.choose_price_model(houses.unionByName(houses.limit(9)), f"{scratch}/run")
    got = {r.model: r for r in compared.collect()}
    assert [name for name, r in got.items() if r.chosen] == ["quadratic"] and {r.n for r in got.values()} == {400}
    assert got["quadratic"].r2 > 0.999 > got["linear"].r2 and got["mean"].r2 < 0
    priced = ML.predict_with_model(ML.load_model(path), houses).select(F.max(F.abs(F.col("prediction") - F.col("Price")))).first()[0]
    assert priced < 1
