"""Model selection helpers: fold means, best setting, best epoch, parameter grids."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from foldwise.functions.exprs import is_finite


def best_flag(score: str | Column, by: Sequence[str], tie: Sequence[str | Column],
              maximize: bool = False, decimals: int = 9) -> Column:
    """True on exactly one row per ``by`` group: the best score rounded to
    ``decimals`` (so summation order cannot pick the winner), then the first
    row in ``tie`` order.  A null, NaN or infinite score never beats a finite one."""
    s = F.col(score) if isinstance(score, str) else score
    key = F.when(is_finite(s), F.round(s, decimals) * (-1.0 if maximize else 1.0))
    w = Window.partitionBy(*by) if by else Window.partitionBy(F.lit(0))
    w = w.orderBy(key.asc_nulls_last(), *[F.col(t) if isinstance(t, str) else t for t in tie])
    return F.row_number().over(w) == 1


def mean_over_folds(df: DataFrame, by: Sequence[str], value: str = "value",
                    fold_col: str = "fold_id", out: str = "mean_value") -> DataFrame:
    """Unweighted mean of per-fold values per setting, with the fold count."""
    return df.groupBy(*by).agg(
        F.avg(value).alias(out), F.countDistinct(fold_col).cast("int").alias("n_folds")
    )


def best_epoch(history: DataFrame, by: Sequence[str], loss: str = "loss", epoch: str = "epoch") -> DataFrame:
    """Row of least finite loss per group, the earliest epoch on a tie.

    Returns ``by..., best_epoch, best_loss``.
    """
    finite = history.filter(is_finite(loss))
    return finite.groupBy(*by).agg(
        F.min_by(F.col(epoch), F.struct(F.col(loss), F.col(epoch))).alias("best_epoch"),
        F.min(loss).alias("best_loss"),
    )


def param_grid(spark: SparkSession, **families: dict[str, Sequence]) -> DataFrame:
    """Product of settings within each family, union of families, numbered in a
    stable order from 1.  Columns a family does not use are null."""
    rows = []
    names: list[str] = []
    for family, settings in families.items():
        combos: list[dict] = [{}]
        for key, values in settings.items():
            if key not in names:
                names.append(key)
            combos = [dict(c, **{key: v}) for c in combos for v in values]
        rows.extend((family, c) for c in combos)
    data = [
        (i + 1, fam, *[c.get(n) for n in names]) for i, (fam, c) in enumerate(rows)
    ]
    return spark.createDataFrame(data, ["param_id", "family", *names])


def grid_search(rows: DataFrame, estimator, grid: list, evaluator, fold_col: str = "fold_id",
                parallelism: int = 4):
    """Score every setting of ``grid`` on every fold of ``rows`` with any
    Spark ML ``estimator``, average per setting, pick the best and refit on
    all rows.

    ``rows`` carries the estimator's input columns and an integer
    ``fold_col`` numbered from 0 (for example from ``kfold_shuffled``), so the
    folds are the repeatable ones of this package rather than random splits.
    Returns ``(scores, best_model)`` where ``scores`` has ``param_id,
    mean_metric, sd_metric, is_best`` (the first setting wins a tie).
    """
    from pyspark.ml.tuning import CrossValidator

    k = int(rows.agg(F.max(fold_col)).first()[0]) + 1
    cv = CrossValidator(estimator=estimator, estimatorParamMaps=grid, evaluator=evaluator, numFolds=k,
                        foldCol=fold_col, parallelism=parallelism)
    model = cv.fit(rows)
    larger = evaluator.isLargerBetter()
    sds = list(getattr(model, "stdMetrics", None) or [None] * len(grid))
    data = [(i + 1, float(m), None if s is None else float(s)) for i, (m, s) in enumerate(zip(model.avgMetrics, sds))]
    spark = rows.sparkSession
    scores = spark.createDataFrame(data, "param_id int, mean_metric double, sd_metric double")
    scores = scores.withColumn("is_best", best_flag("mean_metric", [], ["param_id"], maximize=larger))
    return scores, model.bestModel
