"""Tabular learning on Spark: labels, seeded data, exact splits, MLlib fits, scoring.

Split.  The test set must hold exactly ceil(test_size * n) rows chosen by a seeded
pseudo-random function of their ids.  Each row gets a 64-bit hash of (seed, id); the
rows with the smallest hashes are the test set.  Instead of a global sort, rows are
counted per hash prefix (a bounded table of 2**16 buckets, broadcast), the bucket
holding the cut is found from running counts, and only that one bucket is ranked.

Fits.  ``fit_classifier`` minimises sum(log-loss) + ||w||^2 / (2C) with an
unpenalised intercept, which is MLlib's objective with regParam = 1 / (C * n),
no elastic net and no feature standardisation.  Each L-BFGS iteration is one
distributed gradient aggregation; only the coefficients live on the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import PolynomialExpansion, VectorAssembler
from pyspark.ml.regression import DecisionTreeRegressor, LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

STUDENT_FEATURES = ("Attendance", "Assignment_Scores", "Midterm_Scores")
# Generated feature ranges [low, high): attendance 50-99, both scores 0-99.
STUDENT_RANGES = {"Attendance": (50, 100), "Assignment_Scores": (0, 100), "Midterm_Scores": (0, 100)}
# Pass minimums, inclusive: attendance 70, both scores 50.
PASS_MINIMUMS = {"Attendance": 70, "Assignment_Scores": 50, "Midterm_Scores": 50}
HOUSE_FEATURES = ("Size", "Bedrooms", "Age")
SPLIT_BUCKET_BITS = 16


def seeded_uniform(seed: int, name: str, key: Column, low: int, high: int) -> Column:
    """low + (h mod (high - low)), h the first 8 hex digits of md5('<seed>:<name>:<key>')."""
    text = F.concat(F.lit(f"{seed}:{name}:"), key.cast("string"))
    h = F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")
    return (F.lit(low) + F.pmod(h, F.lit(high - low))).cast("bigint")


def pass_fail(minimums: dict[str, int] = PASS_MINIMUMS) -> Column:
    """1 when every feature meets its minimum, 0 when one fails, null when one is missing."""
    checks = [F.col(c) >= F.lit(m) for c, m in minimums.items()]
    all_pass = checks[0]
    for c in checks[1:]:
        all_pass = all_pass & c
    known = F.lit(True)
    for c in minimums:
        known = known & F.col(c).isNotNull()
    return F.when(known, F.when(all_pass, 1).otherwise(0)).cast("int")


def generate_students(ids: DataFrame, seed: int = 42, key: str = "student_id") -> DataFrame:
    """Seeded stand-in features for every distinct id, with the pass/fail label."""
    base = ids.select(key).distinct()
    feats = [seeded_uniform(seed, c, F.col(key), lo, hi).alias(c) for c, (lo, hi) in STUDENT_RANGES.items()]
    return base.select(key, *feats).withColumn("Pass_Fail", pass_fail())


def label_students(students: DataFrame) -> DataFrame:
    """Distinct stored rows with the threshold label."""
    return students.distinct().withColumn("Pass_Fail", pass_fail())


def exact_split(
    df: DataFrame,
    key_cols: Sequence[str],
    test_size: float = 0.2,
    seed: int = 42,
    out: str = "split",
) -> DataFrame:
    """Tag every row 'test' or 'train'; exactly ceil(test_size * n) rows are 'test'.

    The choice depends only on the seed and the first of ``key_cols``, the id, so it is the
    same for any partitioning or row order and tells nothing about features or labels.  The
    other key columns put rows that share an id in order; together they identify a row.
    """
    h = F.xxhash64(F.lit(seed), F.col(key_cols[0]))
    staged = df.withColumn("_h", h).withColumn("_b", F.shiftrightunsigned("_h", 64 - SPLIT_BUCKET_BITS))
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    before = Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    # At most 2**16 rows whatever the data size, so this window and the broadcast are bounded.
    buckets = (
        staged.groupBy("_b").agg(F.count("*").alias("_n"))
        .withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0)))
        .withColumn("_k", F.ceil(F.lit(test_size) * F.sum("_n").over(everything)))
    )
    joined = staged.join(F.broadcast(buckets), "_b")
    whole = F.when(F.col("_before") + F.col("_n") <= F.col("_k"), "test").when(F.col("_before") >= F.col("_k"), "train")
    decided = joined.filter(whole.isNotNull()).withColumn(out, whole)
    in_cut = Window.partitionBy("_b").orderBy("_h", *key_cols)
    cut = (
        joined.filter(whole.isNull())
        .withColumn("_rank", F.row_number().over(in_cut))
        .withColumn(out, F.when(F.col("_before") + F.col("_rank") <= F.col("_k"), "test").otherwise("train"))
        .drop("_rank")
    )
    return decided.unionByName(cut).drop("_h", "_b", "_n", "_before", "_k")


def split_shape(split: DataFrame, n_features: int, out: str = "split") -> DataFrame:
    """Rows per split ('train', 'test'; empty splits included) and the feature count."""
    counts = split.groupBy(out).agg(F.count("*").alias("n_rows"))
    names = split.sparkSession.createDataFrame([("train",), ("test",)], f"{out} string")
    return names.join(counts, out, "left").select(
        out, F.coalesce("n_rows", F.lit(0)).alias("n_rows"), F.lit(n_features).alias("n_features")
    )


def fit_classifier(
    train: DataFrame,
    features: Sequence[str],
    label: str,
    C: float = 1.0,
    max_iter: int = 1000,
    tol: float = 1e-10,
) -> PipelineModel:
    """Binary logistic regression with L2 penalty ||w||^2 / (2C) on unscaled features."""
    n = train.count()
    if n == 0:
        raise ValueError("cannot fit a classifier on an empty training set")
    assembler = VectorAssembler(inputCols=list(features), outputCol="features")
    lr = LogisticRegression(
        featuresCol="features", labelCol="label", family="binomial", regParam=1.0 / (C * n),
        elasticNetParam=0.0, standardization=False, fitIntercept=True, maxIter=max_iter, tol=tol,
    )
    data = train.withColumn("label", F.col(label).cast("double"))
    return Pipeline(stages=[assembler, lr]).fit(data)


def fit_regressor(train: DataFrame, features: Sequence[str], label: str) -> PipelineModel:
    """Ordinary least squares (normal equations: one distributed pass for X'X, X'y)."""
    assembler = VectorAssembler(inputCols=list(features), outputCol="features")
    lin = LinearRegression(featuresCol="features", labelCol="label", solver="normal", regParam=0.0)
    data = train.withColumn("label", F.col(label).cast("double"))
    return Pipeline(stages=[assembler, lin]).fit(data)


def regressors(features: Sequence[str], label: str) -> dict[str, Pipeline]:
    """Kinds of regression model by name: 'mean' (a tree without a branch), 'linear',
    'quadratic' (squares and products of the features too) and 'tree'."""
    gather = VectorAssembler(inputCols=list(features), outputCol="features")
    squares = PolynomialExpansion(degree=2, inputCol="features", outputCol="expanded")
    linear = lambda column: LinearRegression(featuresCol=column, labelCol=label, solver="normal", regParam=0.0)
    tree = lambda depth: DecisionTreeRegressor(featuresCol="features", labelCol=label, maxDepth=depth, minInstancesPerNode=5, seed=42)
    return {
        "linear": Pipeline(stages=[gather, linear("features")]), "mean": Pipeline(stages=[gather, tree(0)]),
        "quadratic": Pipeline(stages=[gather, squares, linear("expanded")]), "tree": Pipeline(stages=[gather, tree(8)]),
    }


def cross_validate(rows: DataFrame, kinds: dict[str, Pipeline], key: str, label: str, folds: int = 5, seed: int = 42) -> DataFrame:
    """model, n, rmse, mae, r2 and chosen for each of ``kinds``, over predictions of all ``rows``.

    The rows fall into seeded folds by their ``key``, and each is predicted by models fitted on
    the other folds.  ``chosen`` marks the smallest rmse, of equal ones the first name.  The
    folds are read many times, so ``rows`` should be a stored table.
    """
    rows = rows.withColumn("_fold", F.pmod(F.xxhash64(F.lit(seed), key), F.lit(folds)))
    present = [r[0] for r in rows.select("_fold").distinct().sort("_fold").collect()]
    if len(present) < 2:
        raise ValueError("too few rows for a fold to learn from")
    predicted = None
    for fold in present:
        train, part = rows.filter(F.col("_fold") != fold), rows.filter(F.col("_fold") == fold).select(key, label, "_fold", *_inputs(kinds))
        for name, kind in kinds.items():
            part = kind.fit(train).transform(part).select(*part.columns, F.col("prediction").alias(f"_{name}"))
        predicted = part if predicted is None else predicted.unionByName(part)
    error = lambda name: F.col(f"_{name}") - F.col(label)
    spread = F.var_pop(label)
    scores = [F.struct(
        F.lit(name).alias("model"), F.count("*").alias("n"), F.sqrt(F.avg(error(name) ** 2)).alias("rmse"), F.avg(F.abs(error(name))).alias("mae"),
        F.when(spread > 0, 1 - F.avg(error(name) ** 2) / spread).alias("r2"),
    ) for name in kinds]
    best = lambda s: F.struct(s["rmse"], s["model"])
    table = predicted.agg(F.array(*scores).alias("s")).withColumn("best", F.array_min(F.transform("s", best)))
    return table.select("best", F.inline("s")).select("model", "n", "rmse", "mae", "r2", (F.col("model") == F.col("best.model")).alias("chosen"))


def _inputs(kinds: dict[str, Pipeline]) -> list[str]:
    return sorted({c for kind in kinds.values() for c in kind.getStages()[0].getInputCols()})


def coefficients(model: PipelineModel, features: Sequence[str]) -> list[tuple[str, float]]:
    """(term, coefficient) pairs: the intercept, then each feature in order."""
    last = model.stages[-1]
    weights = last.coefficients.toArray().tolist()
    return [("intercept", float(last.intercept))] + list(zip(features, map(float, weights)))


def linear_score(intercept: float, weights: Sequence[float], features: Sequence[str]) -> Column:
    """b + sum(w_i * x_i) over unscaled features, in the given order."""
    score = F.lit(float(intercept))
    for w, c in zip(weights, features):
        score = score + F.lit(float(w)) * F.col(c).cast("double")
    return score


def predict_class(df: DataFrame, intercept: float, weights: Sequence[float], features: Sequence[str]) -> DataFrame:
    """Adds score and prediction (1 when score > 0, else 0)."""
    score = linear_score(intercept, weights, features)
    return df.withColumn("score", score).withColumn("prediction", (F.col("score") > 0).cast("int"))


def predict_with_model(model: PipelineModel, df: DataFrame, out: str = "prediction") -> DataFrame:
    """The model's prediction for every row, as column ``out``; input columns are kept."""
    scored = model.transform(df)
    drop = [c for c in ("features", "rawPrediction", "probability") if c in scored.columns and c not in df.columns]
    return scored.withColumnRenamed("prediction", "_prediction").drop(*drop).withColumnRenamed("_prediction", out)


def accuracy(df: DataFrame, label: str, prediction: str) -> DataFrame:
    """n, correct and correct / n (null when n is 0)."""
    return df.agg(
        F.count("*").alias("n"),
        F.count(F.when(F.col(label) == F.col(prediction), 1)).alias("correct"),
    ).withColumn("accuracy", F.when(F.col("n") > 0, F.col("correct") / F.col("n")))


def confusion_matrix(df: DataFrame, label: str, prediction: str, names: dict[int, str]) -> DataFrame:
    """Counts for every (actual, predicted) pair of ``names``, zero cells included."""
    counts = df.groupBy(F.col(label).alias("actual"), F.col(prediction).alias("predicted")).agg(
        F.count("*").alias("n")
    )
    grid = df.sparkSession.createDataFrame(
        [(a, p, names[a], names[p]) for a in names for p in names],
        "actual int, predicted int, actual_name string, predicted_name string",
    )
    return grid.join(counts, ["actual", "predicted"], "left").select(
        "actual", "predicted", "actual_name", "predicted_name", F.coalesce("n", F.lit(0)).alias("n")
    )


def save_model(model: PipelineModel, path: str) -> None:
    """Save a fitted pipeline to a new path (an existing one is an error)."""
    model.write().save(path)


def load_model(path: str) -> PipelineModel:
    return PipelineModel.load(path)
