"""Metrics over predictions: per-row expressions aggregated by optional
grouping columns.  Every metric is an ``avg``/``sum`` aggregate, so Spark runs
it as a partial aggregate on each partition and a final merge per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldwise.functions import exprs as X
from foldwise.operators.ranking import rank_by_key


def stored_prediction(task: str | Column = "task", score: str = "score", scores: str = "scores") -> Column:
    """Class predicted by a stored model output: a binary logit above 0 is
    class 1; a multiclass row takes the first position of its largest score.
    A null/NaN score or a bad score array gives null."""
    t = F.col(task) if isinstance(task, str) else task
    return F.when(t == "binary", X.binary_prediction(score)).when(t == "multiclass", X.argmax_first(scores))


def correct(prediction: str | Column, label: str | Column = "label") -> Column:
    """1.0 when the prediction equals the label; a null prediction is wrong."""
    p, y = X.col(prediction), X.col(label)
    return F.when(p.isNotNull() & (p == y), F.lit(1.0)).otherwise(F.lit(0.0))


def accuracy(pred: DataFrame, by: Sequence[str], prediction: str = "prediction", label: str = "label",
             percent: bool = False) -> DataFrame:
    scale = 100.0 if percent else 1.0
    return pred.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n_rows"),
        (F.avg(correct(prediction, label)) * F.lit(scale)).alias("accuracy"),
    )


def mean_squared_error(pred: DataFrame, by: Sequence[str], prediction: str = "prediction",
                       label: str = "label") -> DataFrame:
    """MSE over rows with a valid prediction; invalid (null/NaN) rows are counted apart."""
    p = F.col(prediction)
    valid = p.isNotNull() & ~F.isnan(p)
    return pred.groupBy(*by).agg(
        F.count_if(valid).alias("n_rows"),
        F.count_if(~valid).alias("n_invalid"),
        F.avg(F.when(valid, F.pow(p - F.col(label), 2))).alias("mse"),
    )


def r2_score(pred: DataFrame, by: Sequence[str], prediction: str = "prediction", label: str = "label") -> DataFrame:
    """``1 - MSE / population variance of the label``; null when the variance is 0."""
    agg = pred.groupBy(*by).agg(
        F.avg(F.pow(F.col(prediction) - F.col(label), 2)).alias("_mse"), F.var_pop(label).alias("_var")
    )
    return agg.select(*by, F.when(F.col("_var") > 0, F.lit(1.0) - F.col("_mse") / F.col("_var")).alias("r2"))


def mean_loss(pred: DataFrame, by: Sequence[str], loss: Column, name: str = "loss") -> DataFrame:
    return pred.groupBy(*by).agg(F.count(F.lit(1)).alias("n_rows"), F.avg(loss).alias(name))


def batch_mean_loss(rows: DataFrame, by: Sequence[str], loss: Column, batch_size: int,
                    order: str) -> DataFrame:
    """Unweighted mean of per-batch mean losses next to the per-row mean.

    Batches are consecutive runs of ``batch_size`` rows in ``order`` within
    each group (ranked without a single-partition window).
    """
    ranked = rank_by_key(rows.withColumn("_loss", loss), order, by, "_rank", "_n")
    batches = ranked.withColumn("_batch", F.floor(F.col("_rank") / batch_size)).groupBy(*by, "_batch").agg(
        F.avg("_loss").alias("_bmean"), F.sum("_loss").alias("_bsum"), F.count(F.lit(1)).alias("_bn")
    )
    return batches.groupBy(*by).agg(
        F.count(F.lit(1)).cast("int").alias("n_batches"),
        F.avg("_bmean").alias("batch_mean_loss"),
        (F.sum("_bsum") / F.sum("_bn")).alias("row_mean_loss"),
    )
