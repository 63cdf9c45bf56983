"""Feature scaling and imputation.

Statistics are partial/final aggregates (map-side combine), so only one small
row per group crosses the network, and the fitted parameters travel back to
the rows by a broadcast join of that small table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import functions as F

from foldwise.operators.ranking import BUCKETS


def _safe_scale(sd: Column) -> Column:
    """A zero or undefined deviation counts as 1."""
    return F.when(sd.isNull() | F.isnan(sd) | (sd == 0), F.lit(1.0)).otherwise(sd)


def feature_stats(df: DataFrame, d: int | None = None, by: Sequence[str] = (), sample: bool = False,
                  features: str = "features") -> DataFrame:
    """Per-position mean and deviation: ``by..., _mean array, _scale array``.

    One ``Summarizer`` aggregate per group (a single vector buffer, merged
    map-side) gives count, mean and sample variance; ``sample`` keeps the
    n - 1 divisor, otherwise the population divisor n is used.  A zero or
    undefined deviation becomes 1.  ``d`` is accepted for symmetry with
    other scalers; the width comes from the data.
    """
    keys = list(by) or ["_g"]
    if not by:
        df = df.withColumn("_g", F.lit(0))
    summary = Summarizer.metrics("mean", "variance", "count").summary(array_to_vector(features))
    agg = df.groupBy(*keys).agg(summary.alias("_s"))
    n = F.col("_s.count").cast("double")
    factor = F.lit(1.0) if sample else F.when(n > 0, (n - 1) / n).otherwise(F.lit(0.0))
    var = vector_to_array(F.col("_s.variance"))
    scale = F.transform(var, lambda v: _safe_scale(F.sqrt(F.greatest(v * factor, F.lit(0.0)))))
    return agg.select(*keys, vector_to_array(F.col("_s.mean")).alias("_mean"), scale.alias("_scale"))


def apply_scaling(df: DataFrame, stats: DataFrame, by: Sequence[str] = (), features: str = "features") -> DataFrame:
    """``(x - mean) / scale`` element-wise, with stats joined on ``by``
    (one small row per group, broadcast).  Without groups the single row of
    statistics is inlined as literal arrays."""
    keys = list(by)
    if keys:
        joined = df.join(F.broadcast(stats), keys)
    else:
        row = stats.select("_mean", "_scale").first()
        joined = df.withColumn("_mean", F.array(*[F.lit(float(v)) for v in row["_mean"]])).withColumn(
            "_scale", F.array(*[F.lit(float(v)) for v in row["_scale"]]))
    scaled = F.zip_with(
        F.zip_with(F.col(features), F.col("_mean"), lambda x, m: x - m), F.col("_scale"), lambda x, s: x / s
    )
    return joined.withColumn(features, scaled).drop("_mean", "_scale")


def standardize_sample(df: DataFrame, d: int, features: str = "features") -> DataFrame:
    """z-score every position over the whole table with the sample deviation."""
    return apply_scaling(df, feature_stats(df, d, sample=True, features=features), features=features)


def standardize_by_fold(df: DataFrame, d: int, k: int, fold_col: str = "fold_id",
                        scale_label: bool = False) -> DataFrame:
    """For each fold f, scale every row by the mean and population deviation
    of the rows outside f (its training rows).

    Returns one row per fold and input row: ``fold_col`` is the fold whose
    statistics were used, ``set_name`` is 'test' for the fold's own rows and
    'train' otherwise.  Training statistics come from one aggregate over rows
    replicated to the folds they train for.
    """
    folds = F.explode(F.sequence(F.lit(0), F.lit(k - 1)))
    train_copies = df.withColumn("_for", folds).filter(F.col("_for") != F.col(fold_col))
    stats = feature_stats(train_copies, d, by=["_for"])
    if scale_label:
        lab = train_copies.groupBy("_for").agg(
            F.avg("label").alias("_lmean"), _safe_scale(F.stddev_pop("label")).alias("_lscale")
        )
        stats = stats.join(lab, "_for")
    rows = df.withColumn("_for", folds)
    out = apply_scaling(rows, stats.drop("_lmean", "_lscale") if scale_label else stats, by=["_for"])
    if scale_label:
        out = out.join(F.broadcast(stats.select("_for", "_lmean", "_lscale")), "_for").withColumn(
            "label", (F.col("label") - F.col("_lmean")) / F.col("_lscale")
        ).drop("_lmean", "_lscale")
    return out.withColumn(
        "set_name", F.when(F.col("_for") == F.col(fold_col), "test").otherwise("train")
    ).drop(fold_col).withColumnRenamed("_for", fold_col)


def standardize_column(df: DataFrame, column: str, out: str) -> DataFrame:
    """Population z-score of one column over the whole table (deviation 0 -> 1)."""
    m, s = df.agg(F.avg(column), _safe_scale(F.stddev_pop(column))).first()
    return df.withColumn(out, (F.col(column) - F.lit(m)) / F.lit(s))


def _long_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return df.select(
        F.explode(F.array(*[
            F.struct(F.lit(c).alias("column"), F.col(c).cast("double").alias("value")) for c in columns
        ])).alias("_cv")
    ).select("_cv.column", "_cv.value").filter(F.col("value").isNotNull())


def exact_medians(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Exact median of each column (mean of the two middle values for an even
    count): ``column, median``; all-null columns are absent.

    No task ever holds a whole column: a histogram of equal-width value buckets
    locates the bucket holding each middle rank, and only that bucket's
    distinct values (with their counts, so a heavily repeated value is one row)
    are ordered to read off the exact value.
    """
    long = _long_values(df, columns)
    bounds = long.groupBy("column").agg(
        F.count(F.lit(1)).alias("_n"), F.min("value").alias("_lo"), F.max("value").alias("_hi")
    )
    span = F.col("_hi") - F.col("_lo")
    bucket = F.when(span == 0, F.lit(0)).otherwise(
        F.least(F.floor((F.col("value") - F.col("_lo")) / span * F.lit(float(BUCKETS))), F.lit(BUCKETS - 1))
    ).cast("long")
    with_bucket = long.join(F.broadcast(bounds), "column").withColumn("_b", bucket)
    hist = with_bucket.groupBy("column", "_b", "_n").agg(F.count(F.lit(1)).alias("_c"))
    w = Window.partitionBy("column").orderBy("_b")
    hist = hist.withColumn("_end", F.sum("_c").over(w)).withColumn("_start", F.col("_end") - F.col("_c"))
    # middle ranks (0-based) (n-1) div 2 and n div 2
    targets = hist.select(
        "column", "_b", "_start", "_end",
        F.explode(F.array(F.floor((F.col("_n") - 1) / 2), F.floor(F.col("_n") / 2))).alias("_t"),
    ).filter((F.col("_t") >= F.col("_start")) & (F.col("_t") < F.col("_end")))
    wanted = targets.select("column", "_b").distinct()
    cand = with_bucket.join(F.broadcast(wanted), ["column", "_b"]).groupBy("column", "_b", "value").agg(
        F.count(F.lit(1)).alias("_vc")
    )
    wv = Window.partitionBy("column", "_b").orderBy("value")
    cand = cand.withColumn("_vend", F.sum("_vc").over(wv)).withColumn("_vstart", F.col("_vend") - F.col("_vc"))
    picked = cand.join(targets, ["column", "_b"]).filter(
        (F.col("_t") - F.col("_start") >= F.col("_vstart")) & (F.col("_t") - F.col("_start") < F.col("_vend"))
    )
    return picked.groupBy("column").agg(F.avg("value").alias("median"))


def approx_medians(df: DataFrame, columns: Sequence[str], accuracy: int = 10000) -> DataFrame:
    """Approximate median per column from mergeable quantile sketches
    (rank error about n / accuracy): ``column, median``."""
    long = _long_values(df, columns)
    return long.groupBy("column").agg(F.percentile_approx("value", 0.5, accuracy).alias("median"))


def impute(df: DataFrame, key: str, columns: Sequence[str], fills: DataFrame) -> DataFrame:
    """Replace nulls with the per-column fill value and drop columns with no
    fill value (entirely missing).  ``fills`` (one row per column) is small."""
    values = {r["column"]: r["median"] for r in fills.collect()}
    kept = [c for c in columns if c in values]
    return df.select(
        key, *[F.coalesce(F.col(c).cast("double"), F.lit(float(values[c]))).alias(c) for c in kept]
    )
