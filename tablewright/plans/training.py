"""Pass/fail classifier jobs: label, profile, split, fit, evaluate, save and score."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.text import decode_label
from tablewright.operators import forms as V
from tablewright.operators import learn as ML
from tablewright.operators import stats as S
from tablewright.session import new_run_dir
from tablewright.sources.sinks import write_table
from tablewright.sources.tables import read_table

FEATURES = ML.STUDENT_FEATURES
LABEL = "Pass_Fail"
KEY = ("student_id", *FEATURES)
CLASS_NAMES = {0: "Fail", 1: "Pass"}


def _labelled(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ML.label_students(read_table(spark, tables_dir, "students"))


def generate_students(spark: SparkSession, tables_dir: str, seed: int = 42) -> DataFrame:
    """Seeded stand-in features and labels for every stored student id."""
    return ML.generate_students(read_table(spark, tables_dir, "students"), seed)


def label_students(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct stored student rows with the pass/fail label by the three minimums."""
    return _labelled(spark, tables_dir)


def describe_students(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, mean, sample deviation, min, quartiles and max of every labelled column."""
    return S.describe(_labelled(spark, tables_dir), [*FEATURES, LABEL])


def describe_students_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The student profile with approximate quartiles, for very large tables."""
    return S.describe(_labelled(spark, tables_dir), [*FEATURES, LABEL], approx=True)


def pass_fail_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many labelled records pass and fail, most frequent first."""
    return S.value_counts(_labelled(spark, tables_dir), LABEL)


def first_students(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first five labelled student records by id."""
    return S.head(_labelled(spark, tables_dir), KEY, 5)


def split_rows(labelled: DataFrame, test_size: float = 0.2, seed: int = 42) -> DataFrame:
    """Complete labelled rows tagged 'train' or 'test' by the exact seeded split."""
    usable = labelled.filter(F.col(FEATURES[0]).isNotNull() & F.col(FEATURES[1]).isNotNull() & F.col(FEATURES[2]).isNotNull())
    return ML.exact_split(usable, KEY, test_size, seed)


def split_students(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The seeded exact split of the complete labelled student rows."""
    return split_rows(_labelled(spark, tables_dir))


def split_shape(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and feature count of the train and test splits."""
    return ML.split_shape(split_students(spark, tables_dir), len(FEATURES))


def _committed_split(spark: SparkSession, tables_dir: str, run: str) -> DataFrame:
    return write_table(split_rows(_labelled(spark, tables_dir)), f"{run}/split")


def fit_pass_fail_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit on the train split, save the model, return (term, coefficient) rows."""
    run = new_run_dir(spark, "pass_fail_fit")
    split = _committed_split(spark, tables_dir, run)
    model = ML.fit_classifier(split.filter(F.col("split") == "train"), FEATURES, LABEL, C=1.0)
    ML.save_model(model, f"{run}/model")
    return spark.createDataFrame(ML.coefficients(model, FEATURES), "term string, coefficient double")


def _fitted(spark: SparkSession, tables_dir: str):
    run = new_run_dir(spark, "pass_fail_predict")
    split = _committed_split(spark, tables_dir, run)
    model = ML.fit_classifier(split.filter(F.col("split") == "train"), FEATURES, LABEL, C=1.0)
    return split, model, run


def predict_pass_fail(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decision value and class of every split row, from the fitted coefficients."""
    split, model, _ = _fitted(spark, tables_dir)
    (_, b), *weights = ML.coefficients(model, FEATURES)
    scored = ML.predict_class(split, b, [w for _, w in weights], FEATURES)
    return scored.select(*KEY, "score", "prediction")


def _scored_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    split, model, _ = _fitted(spark, tables_dir)
    (_, b), *weights = ML.coefficients(model, FEATURES)
    return ML.predict_class(split, b, [w for _, w in weights], FEATURES)


def pass_fail_accuracy(spark: SparkSession, tables_dir: str, split: str = "test") -> DataFrame:
    """Share of a split's records whose predicted class equals the label."""
    part = _scored_split(spark, tables_dir).filter(F.col("split") == split)
    return ML.accuracy(part, LABEL, "prediction").select(F.lit(split).alias("split"), "n", "correct", "accuracy")


def pass_fail_confusion(spark: SparkSession, tables_dir: str, split: str = "test") -> DataFrame:
    """Counts of a split by actual and predicted class, empty cells included."""
    part = _scored_split(spark, tables_dir).filter(F.col("split") == split)
    return ML.confusion_matrix(part, LABEL, "prediction", CLASS_NAMES)


def train_evaluate(spark: SparkSession, tables_dir: str, run: str | None = None) -> tuple[DataFrame, str]:
    """The whole training job.  Returns the one-row evaluation and the saved model path."""
    run = run or new_run_dir(spark, "pass_fail_train")
    split = _committed_split(spark, tables_dir, run)
    model = ML.fit_classifier(split.filter(F.col("split") == "train"), FEATURES, LABEL, C=1.0)
    model_path = f"{run}/model"
    ML.save_model(model, model_path)
    scored = ML.predict_with_model(model, split).withColumn("prediction", F.col("prediction").cast("int"))
    a, p, t = F.col(LABEL), F.col("prediction"), F.col("split") == "test"
    summary = scored.agg(
        F.count(F.when(~t, 1)).alias("n_train"),
        F.count(F.when(t, 1)).alias("n_test"),
        F.count(F.when(t & (a == p), 1)).alias("_correct"),
        F.count(F.when(t & (a == 0) & (p == 0), 1)).alias("tn"),
        F.count(F.when(t & (a == 0) & (p == 1), 1)).alias("fp"),
        F.count(F.when(t & (a == 1) & (p == 0), 1)).alias("fn"),
        F.count(F.when(t & (a == 1) & (p == 1), 1)).alias("tp"),
    )
    result = summary.select(
        "n_train", "n_test",
        F.when(F.col("n_test") > 0, F.col("_correct") / F.col("n_test")).alias("accuracy"),
        "tn", "fp", "fn", "tp",
    )
    return write_table(result, f"{run}/evaluation"), model_path


def train_evaluate_pass_fail(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole training job: label, split, fit, evaluate on test, save the model."""
    return train_evaluate(spark, tables_dir)[0]


def model_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every split row with the fitted model and with its saved-and-loaded copy."""
    split, model, run = _fitted(spark, tables_dir)
    ML.save_model(model, f"{run}/model")
    loaded = ML.load_model(f"{run}/model")
    before = ML.predict_with_model(model, split.select(*KEY), "prediction_saved")
    after = ML.predict_with_model(loaded, before, "prediction_loaded")
    return after.select(
        *KEY, F.col("prediction_saved").cast("int").alias("prediction_saved"),
        F.col("prediction_loaded").cast("int").alias("prediction_loaded"),
    )


def validate_student_forms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Checked forms; invalid ones are also committed to a quarantine table."""
    checked = V.validate_forms(read_table(spark, tables_dir, "student_forms"), V.STUDENT_FORM)
    write_table(checked.filter(~F.col("valid")), f"{new_run_dir(spark, 'student_forms')}/invalid")
    return checked


def score_forms(checked: DataFrame, model) -> DataFrame:
    """form_id, valid, prediction (null when invalid) and result PASS/FAIL.

    Scoring is a narrow map with no join, so it also runs inside a streaming query.
    """
    scored = ML.predict_with_model(model, checked)
    prediction = F.when(F.col("valid"), F.col("prediction").cast("int"))
    return scored.select("form_id", "valid", prediction.alias("prediction")).withColumn(
        "result", decode_label("prediction")
    )


def score_student_forms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train and save the model, then load it in this job and score every form."""
    run = new_run_dir(spark, "student_scoring")
    _, model_path = train_evaluate(spark, tables_dir, f"{run}/training")
    model = ML.load_model(model_path)
    checked = V.validate_forms(read_table(spark, tables_dir, "student_forms"), V.STUDENT_FORM)
    write_table(checked.filter(~F.col("valid")), f"{run}/invalid_forms")
    return score_forms(checked, model)


def record_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Student and house ids stored as conflicting rows, with the differing columns."""
    students = S.record_conflicts(read_table(spark, tables_dir, "students"), "student_id", FEATURES, "students")
    houses = S.record_conflicts(
        read_table(spark, tables_dir, "houses"), "house_id", ("Size", "Bedrooms", "Age", "Price"), "houses"
    )
    return students.unionByName(houses)


# -- reference SQL (DuckDB dialect) over the stored tables, registered as views -----

LABEL_STUDENTS_SQL = """
SELECT student_id, Attendance, Assignment_Scores, Midterm_Scores,
       CAST(CASE WHEN Attendance IS NULL OR Assignment_Scores IS NULL OR Midterm_Scores IS NULL THEN NULL
                 WHEN Attendance >= 70 AND Assignment_Scores >= 50 AND Midterm_Scores >= 50 THEN 1
                 ELSE 0 END AS INTEGER) AS Pass_Fail
FROM (SELECT DISTINCT * FROM students)
"""

GENERATE_STUDENTS_SQL = """
WITH ids AS (SELECT DISTINCT student_id FROM students),
g AS (
  SELECT student_id,
         50 + ('0x' || substr(md5('42:Attendance:' || student_id), 1, 8))::BIGINT % 50 AS Attendance,
         0 + ('0x' || substr(md5('42:Assignment_Scores:' || student_id), 1, 8))::BIGINT % 100 AS Assignment_Scores,
         0 + ('0x' || substr(md5('42:Midterm_Scores:' || student_id), 1, 8))::BIGINT % 100 AS Midterm_Scores
  FROM ids)
SELECT *, CAST(CASE WHEN Attendance >= 70 AND Assignment_Scores >= 50 AND Midterm_Scores >= 50
                    THEN 1 ELSE 0 END AS INTEGER) AS Pass_Fail
FROM g
"""

DESCRIBE_STUDENTS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS "column", count({c}) AS "count", avg({c}::DOUBLE) AS mean, stddev_samp({c}::DOUBLE) AS std,
       min({c})::DOUBLE AS "min", quantile_cont({c}::DOUBLE, 0.25) AS q25, quantile_cont({c}::DOUBLE, 0.5) AS q50,
       quantile_cont({c}::DOUBLE, 0.75) AS q75, max({c})::DOUBLE AS "max"
FROM ({LABEL_STUDENTS_SQL})"""
    for c in ("Attendance", "Assignment_Scores", "Midterm_Scores", "Pass_Fail")
)

PASS_FAIL_COUNTS_SQL = f"""
SELECT Pass_Fail, count(*) AS n FROM ({LABEL_STUDENTS_SQL})
WHERE Pass_Fail IS NOT NULL GROUP BY Pass_Fail ORDER BY n DESC, Pass_Fail
"""

FIRST_STUDENTS_SQL = f"""
SELECT * FROM ({LABEL_STUDENTS_SQL})
ORDER BY student_id, Attendance NULLS FIRST, Assignment_Scores NULLS FIRST, Midterm_Scores NULLS FIRST
LIMIT 5
"""

SPLIT_SHAPE_SQL = f"""
WITH n AS (SELECT count(*) AS n FROM ({LABEL_STUDENTS_SQL})
           WHERE Attendance IS NOT NULL AND Assignment_Scores IS NOT NULL AND Midterm_Scores IS NOT NULL)
SELECT 'train' AS split, n - CAST(ceil(0.2 * n) AS BIGINT) AS n_rows, 3 AS n_features FROM n
UNION ALL
SELECT 'test', CAST(ceil(0.2 * n) AS BIGINT), 3 FROM n
"""

VALIDATE_STUDENT_FORMS_SQL = """
WITH f AS (SELECT DISTINCT form_id, coalesce(Attendance, 50) AS Attendance,
                  coalesce(Assignment_Scores, 50) AS Assignment_Scores,
                  coalesce(Midterm_Scores, 50) AS Midterm_Scores FROM student_forms),
v AS (SELECT *, list_filter([
        CASE WHEN Attendance NOT BETWEEN 0 AND 100 THEN 'Attendance' END,
        CASE WHEN Assignment_Scores NOT BETWEEN 0 AND 100 THEN 'Assignment_Scores' END,
        CASE WHEN Midterm_Scores NOT BETWEEN 0 AND 100 THEN 'Midterm_Scores' END], lambda x: x IS NOT NULL) AS violations
      FROM f)
SELECT form_id, Attendance, Assignment_Scores, Midterm_Scores, len(violations) = 0 AS valid, violations FROM v
"""

RECORD_CONFLICTS_SQL = """
WITH s AS (SELECT DISTINCT * FROM students), h AS (SELECT DISTINCT * FROM houses),
sd AS (
  SELECT student_id AS id, count(*) AS n_versions,
         count(DISTINCT Attendance) + max(CASE WHEN Attendance IS NULL THEN 1 ELSE 0 END) > 1 AS a,
         count(DISTINCT Assignment_Scores) + max(CASE WHEN Assignment_Scores IS NULL THEN 1 ELSE 0 END) > 1 AS b,
         count(DISTINCT Midterm_Scores) + max(CASE WHEN Midterm_Scores IS NULL THEN 1 ELSE 0 END) > 1 AS c
  FROM s GROUP BY student_id HAVING count(*) >= 2),
hd AS (
  SELECT house_id AS id, count(*) AS n_versions,
         count(DISTINCT Size) + max(CASE WHEN Size IS NULL THEN 1 ELSE 0 END) > 1 AS a,
         count(DISTINCT Bedrooms) + max(CASE WHEN Bedrooms IS NULL THEN 1 ELSE 0 END) > 1 AS b,
         count(DISTINCT Age) + max(CASE WHEN Age IS NULL THEN 1 ELSE 0 END) > 1 AS c,
         count(DISTINCT Price) + max(CASE WHEN Price IS NULL THEN 1 ELSE 0 END) > 1 AS d
  FROM h GROUP BY house_id HAVING count(*) >= 2)
SELECT 'students' AS source_table, id, n_versions,
       list_filter([CASE WHEN a THEN 'Attendance' END, CASE WHEN b THEN 'Assignment_Scores' END,
                    CASE WHEN c THEN 'Midterm_Scores' END], lambda x: x IS NOT NULL) AS differing FROM sd
UNION ALL
SELECT 'houses', id, n_versions,
       list_filter([CASE WHEN a THEN 'Size' END, CASE WHEN b THEN 'Bedrooms' END, CASE WHEN c THEN 'Age' END,
                    CASE WHEN d THEN 'Price' END], lambda x: x IS NOT NULL) FROM hd
"""
