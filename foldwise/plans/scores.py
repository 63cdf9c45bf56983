"""Jobs over stored model outputs: predictions from scores, metrics per data
set, algorithm and fold, fold means and result tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from foldwise.functions import exprs as X
from foldwise.operators import metrics as M
from foldwise.operators.selection import mean_over_folds as fold_means
from foldwise.sources.tables import AIRFOIL_FEATURES, read_table

GROUP = ["data_set", "algorithm", "fold_id"]


def _scores(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "model_scores")


def classification_rows(spark: SparkSession, folder: str) -> DataFrame:
    s = _scores(spark, folder).filter(F.col("task").isin("binary", "multiclass") & F.col("label").isNotNull())
    return s.withColumn("prediction", M.stored_prediction())


def fold_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    return M.accuracy(classification_rows(spark, folder), GROUP)


# SQL pieces: the stored prediction of a classification row and its correctness
PREDICTION_SQL = """
CASE WHEN task = 'binary' THEN
       CASE WHEN score IS NULL OR isnan(score) THEN NULL WHEN score > 0 THEN 1.0 ELSE 0.0 END
     WHEN task = 'multiclass' THEN
       CASE WHEN scores IS NULL OR len(scores) = 0
                 OR len(list_filter(scores, lambda x: x IS NULL OR isnan(x))) > 0 THEN NULL
            ELSE (list_position(scores, list_max(scores)) - 1)::DOUBLE END
END"""
CORRECT_SQL = f"CASE WHEN ({PREDICTION_SQL}) = label THEN 1.0 ELSE 0.0 END"


def accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Share of correct class predictions per data set, algorithm and fold."""
    return fold_accuracy(spark, folder).select(*GROUP, "n_rows", "accuracy")


ACCURACY_SQL = f"""
SELECT data_set, algorithm, fold_id, count(*) AS n_rows, avg({CORRECT_SQL}) AS accuracy
FROM model_scores WHERE task IN ('binary', 'multiclass') AND label IS NOT NULL
GROUP BY ALL
"""


def mean_squared_error(spark: SparkSession, folder: str) -> DataFrame:
    """Mean squared residual of regression predictions; null/NaN scores counted apart."""
    reg = _scores(spark, folder).filter((F.col("task") == "regression") & F.col("label").isNotNull())
    return M.mean_squared_error(reg, GROUP, prediction="score")


MEAN_SQUARED_ERROR_SQL = """
SELECT data_set, algorithm, fold_id,
       count(*) FILTER (WHERE score IS NOT NULL AND NOT isnan(score)) AS n_rows,
       count(*) FILTER (WHERE score IS NULL OR isnan(score)) AS n_invalid,
       avg(power(score - label, 2)) FILTER (WHERE score IS NOT NULL AND NOT isnan(score)) AS mse
FROM model_scores WHERE task = 'regression' AND label IS NOT NULL
GROUP BY ALL
"""


def _valid_regression(spark: SparkSession, folder: str) -> DataFrame:
    s = F.col("score")
    return _scores(spark, folder).filter(
        (F.col("task") == "regression") & F.col("label").isNotNull() & s.isNotNull() & ~F.isnan(s)
    )


def r2_score(spark: SparkSession, folder: str) -> DataFrame:
    """Coefficient of determination per data set, algorithm and fold."""
    return M.r2_score(_valid_regression(spark, folder), GROUP, prediction="score")


R2_SCORE_SQL = """
SELECT data_set, algorithm, fold_id,
       CASE WHEN var_pop(label) > 0 THEN 1 - avg(power(score - label, 2)) / var_pop(label) END AS r2
FROM model_scores
WHERE task = 'regression' AND label IS NOT NULL AND score IS NOT NULL AND NOT isnan(score)
GROUP BY ALL
"""


def _valid_binary(spark: SparkSession, folder: str) -> DataFrame:
    s = F.col("score")
    return _scores(spark, folder).filter(
        (F.col("task") == "binary") & F.col("label").isin(0.0, 1.0) & s.isNotNull() & ~F.isnan(s)
    )


VALID_BINARY_SQL = ("task = 'binary' AND label IN (0, 1) AND score IS NOT NULL AND NOT isnan(score)")
# log(1 + exp(-y z)) with y = 2t - 1, exact for large |z|
LOGISTIC_LOSS_ROW_SQL = "(greatest(score, 0) - score * label + ln(1 + exp(-abs(score))))"


def logistic_loss(spark: SparkSession, folder: str) -> DataFrame:
    """Mean logistic loss of binary logits, stable for extreme logits."""
    return M.mean_loss(_valid_binary(spark, folder), GROUP, X.logistic_loss("score", "label"))


LOGISTIC_LOSS_SQL = f"""
SELECT data_set, algorithm, fold_id, count(*) AS n_rows, avg({LOGISTIC_LOSS_ROW_SQL}) AS loss
FROM model_scores WHERE {VALID_BINARY_SQL} GROUP BY ALL
"""


def binary_cross_entropy(spark: SparkSession, folder: str) -> DataFrame:
    """Mean binary cross-entropy of sigmoid probabilities, each log floored at -100."""
    p = X.sigmoid("score")
    return M.mean_loss(_valid_binary(spark, folder), GROUP, X.binary_cross_entropy(p, "label"))


BINARY_CROSS_ENTROPY_SQL = f"""
WITH p AS (SELECT data_set, algorithm, fold_id, label, 1 / (1 + exp(-score)) AS p
           FROM model_scores WHERE {VALID_BINARY_SQL})
SELECT data_set, algorithm, fold_id, count(*) AS n_rows,
  avg(-(label * CASE WHEN p <= 0 THEN -100 ELSE greatest(ln(p), -100) END
        + (1 - label) * CASE WHEN 1 - p <= 0 THEN -100 ELSE greatest(ln(1 - p), -100) END)) AS loss
FROM p GROUP BY ALL
"""


def softmax_cross_entropy(spark: SparkSession, folder: str) -> DataFrame:
    """Mean softmax cross-entropy of multiclass scores."""
    s, y = F.col("scores"), F.col("label")
    rows = _scores(spark, folder).filter(
        (F.col("task") == "multiclass") & s.isNotNull() & (F.size(s) > 0) & ~X.has_bad_element(s)
        & y.isNotNull() & (y == F.floor(y)) & (y >= 0) & (y <= F.size(s) - 1)
    )
    return M.mean_loss(rows, GROUP, X.softmax_cross_entropy("scores", "label"))


SOFTMAX_CROSS_ENTROPY_SQL = """
WITH r AS (
  SELECT data_set, algorithm, fold_id, scores, label::INTEGER AS y, list_max(scores) AS m
  FROM model_scores
  WHERE task = 'multiclass' AND scores IS NOT NULL AND len(scores) > 0
    AND len(list_filter(scores, lambda x: x IS NULL OR isnan(x))) = 0
    AND label IS NOT NULL AND label = floor(label) AND label >= 0 AND label <= len(scores) - 1)
SELECT data_set, algorithm, fold_id, count(*) AS n_rows,
  avg(m + ln(list_sum(list_transform(scores, lambda x: exp(x - m)))) - scores[y + 1]) AS loss
FROM r GROUP BY ALL
"""


def batch_mean_loss(spark: SparkSession, folder: str) -> DataFrame:
    """Mean of per-batch (64 rows in score_id order) logistic losses against
    the per-row mean, per data set, algorithm and fold."""
    return M.batch_mean_loss(_valid_binary(spark, folder), GROUP, X.logistic_loss("score", "label"), 64,
                             "score_id")


BATCH_MEAN_LOSS_SQL = f"""
WITH r AS (
  SELECT data_set, algorithm, fold_id, {LOGISTIC_LOSS_ROW_SQL} AS loss,
         (row_number() OVER (PARTITION BY data_set, algorithm, fold_id ORDER BY score_id) - 1) // 64 AS b
  FROM model_scores WHERE {VALID_BINARY_SQL}),
b AS (SELECT data_set, algorithm, fold_id, b, avg(loss) AS m, sum(loss) AS s, count(*) AS n FROM r GROUP BY ALL)
SELECT data_set, algorithm, fold_id, count(*)::INTEGER AS n_batches, avg(m) AS batch_mean_loss,
       sum(s) / sum(n) AS row_mean_loss
FROM b GROUP BY ALL
"""


def mean_over_folds(spark: SparkSession, folder: str) -> DataFrame:
    """Unweighted mean of fold accuracies per data set and algorithm."""
    means = fold_means(fold_accuracy(spark, folder), ["data_set", "algorithm"], "accuracy", out="mean_accuracy")
    return means.select("data_set", "algorithm", "n_folds", "mean_accuracy")


MEAN_OVER_FOLDS_SQL = f"""
SELECT data_set, algorithm, count(*)::INTEGER AS n_folds, avg(acc) AS mean_accuracy FROM (
  SELECT data_set, algorithm, fold_id, avg({CORRECT_SQL}) AS acc
  FROM model_scores WHERE task IN ('binary', 'multiclass') AND label IS NOT NULL GROUP BY ALL)
GROUP BY ALL
"""


def class_confusion(spark: SparkSession, folder: str) -> DataFrame:
    """How often each model predicts which class for rows of each label, over all
    folds; rows without a usable score have a null prediction."""
    rows = classification_rows(spark, folder).filter(~F.isnan("label"))
    truth = ["data_set", "algorithm", "label"]
    counts = rows.groupBy(*truth, "prediction").agg(F.count(F.lit(1)).alias("n_rows"))
    return counts.withColumn("share", F.col("n_rows") / F.sum("n_rows").over(Window.partitionBy(*truth)))


CLASS_CONFUSION_SQL = f"""
WITH counts AS (
  SELECT data_set, algorithm, label, {PREDICTION_SQL} AS prediction, count(*) AS n_rows
  FROM model_scores WHERE task IN ('binary', 'multiclass') AND label IS NOT NULL AND NOT isnan(label)
  GROUP BY ALL)
SELECT *, n_rows / sum(n_rows) OVER (PARTITION BY data_set, algorithm, label) AS share FROM counts
"""


def predict_binary(spark: SparkSession, folder: str) -> DataFrame:
    """Probability and 0/1 class of every binary score (strict 0.5 threshold)."""
    s = F.col("score")
    bad = s.isNull() | F.isnan(s)
    rows = _scores(spark, folder).filter(F.col("task") == "binary")
    return rows.select(
        "score_id", F.when(bad, F.lit(None)).otherwise(X.sigmoid(s)).alias("probability"),
        X.binary_prediction(s).alias("prediction"),
    )


PREDICT_BINARY_SQL = """
SELECT score_id,
       CASE WHEN score IS NULL OR isnan(score) THEN NULL ELSE 1 / (1 + exp(-score)) END AS probability,
       CASE WHEN score IS NULL OR isnan(score) THEN NULL WHEN score > 0 THEN 1.0 ELSE 0.0 END AS prediction
FROM model_scores WHERE task = 'binary'
"""


def predict_multiclass(spark: SparkSession, folder: str) -> DataFrame:
    """Position of the largest score (first on a tie) of every multiclass output."""
    rows = _scores(spark, folder).filter(F.col("task") == "multiclass")
    return rows.select("score_id", "label", X.argmax_first("scores").alias("prediction"))


PREDICT_MULTICLASS_SQL = """
SELECT score_id, label,
  CASE WHEN scores IS NULL OR len(scores) = 0
            OR len(list_filter(scores, lambda x: x IS NULL OR isnan(x))) > 0 THEN NULL
       ELSE (list_position(scores, list_max(scores)) - 1)::DOUBLE END AS prediction
FROM model_scores WHERE task = 'multiclass'
"""


def fold_results(spark: SparkSession, folder: str) -> DataFrame:
    """Long results table: fold accuracy of classifiers and fold MSE of
    regressors, appended by column name."""
    acc = fold_accuracy(spark, folder).select(
        "data_set", "fold_id", "algorithm", F.lit("accuracy").alias("metric"), F.col("accuracy").alias("value")
    )
    mse = M.mean_squared_error(_valid_regression(spark, folder), GROUP, prediction="score").select(
        "data_set", "fold_id", "algorithm", F.lit("mse").alias("metric"), F.col("mse").alias("value")
    )
    return acc.unionByName(mse, allowMissingColumns=True)


def union_results(spark: SparkSession, folder: str) -> DataFrame:
    """Fold accuracy of classifiers and fold MSE of regressors from stored
    scores, appended into one long results table."""
    return fold_results(spark, folder)


UNION_RESULTS_SQL = f"""
SELECT data_set, fold_id, algorithm, 'accuracy' AS metric, avg({CORRECT_SQL}) AS value
FROM model_scores WHERE task IN ('binary', 'multiclass') AND label IS NOT NULL GROUP BY ALL
UNION ALL
SELECT data_set, fold_id, algorithm, 'mse', avg(power(score - label, 2))
FROM model_scores
WHERE task = 'regression' AND label IS NOT NULL AND score IS NOT NULL AND NOT isnan(score)
GROUP BY ALL
"""


def summary_table(spark: SparkSession, folder: str) -> DataFrame:
    """One row per data set and algorithm (key ``data_set_algorithm``) with the
    fold-mean accuracy or squared error."""
    res = fold_results(spark, folder)
    wide = res.groupBy("data_set", "algorithm").pivot("metric", ["accuracy", "mse"]).avg("value")
    return wide.select(F.concat_ws("_", "data_set", "algorithm").alias("key"), "accuracy", "mse")


SUMMARY_TABLE_SQL = f"""
WITH r AS ({UNION_RESULTS_SQL})
SELECT data_set || '_' || algorithm AS key,
       avg(value) FILTER (WHERE metric = 'accuracy') AS accuracy,
       avg(value) FILTER (WHERE metric = 'mse') AS mse
FROM r GROUP BY data_set, algorithm
"""

# Fixed linear scorer over the airfoil inputs (frequency_hz, attack_deg,
# chord_m, velocity_ms, thickness_m) and its intercept.
DECISION_WEIGHTS = [0.001, -0.3, -20.0, 0.1, -500.0]
DECISION_INTERCEPT = 125.0


def decision_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Raw linear score of every airfoil measurement under fixed weights; a
    null feature gives a null score."""
    air = read_table(spark, folder, "airfoil_tests")
    feats = X.double_array(AIRFOIL_FEATURES)
    return air.select(
        F.col("test_id").alias("row_id"),
        (F.lit(DECISION_INTERCEPT) + X.dot(feats, DECISION_WEIGHTS)).alias("score"),
    )


DECISION_SCORES_SQL = """
SELECT test_id AS row_id,
  125.0 + 0.001 * frequency_hz + (-0.3) * attack_deg + (-20.0) * chord_m + 0.1 * velocity_ms
        + (-500.0) * thickness_m AS score
FROM airfoil_tests
"""
