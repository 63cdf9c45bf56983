"""Column expressions shared by the operators: array arithmetic, link
functions, numerically stable losses and predictions.  All are built-in Spark
expressions, so they run in the JVM next to the data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def double_array(cols: Sequence[str | Column]) -> Column:
    """Pack columns into one ``array<double>``; a null value stays a null element."""
    return F.array(*[col(c).cast("double") for c in cols])


def has_null_element(arr: str | Column) -> Column:
    return F.exists(col(arr), lambda x: x.isNull())


def has_bad_element(arr: str | Column) -> Column:
    """True when an element is null or NaN."""
    return F.exists(col(arr), lambda x: x.isNull() | F.isnan(x))


def dot(arr: str | Column, weights: Sequence[float]) -> Column:
    """``sum_j arr[j] * weights[j]``, summed left to right."""
    w = F.array(*[F.lit(float(v)) for v in weights])
    return F.aggregate(F.zip_with(col(arr), w, lambda x, y: x * y), F.lit(0.0), lambda acc, x: acc + x)


def sq_distance(a: str | Column, b: str | Column) -> Column:
    """Squared Euclidean distance of two equal-length arrays, summed left to right."""
    return F.aggregate(
        F.zip_with(col(a), col(b), lambda x, y: (x - y) * (x - y)), F.lit(0.0), lambda acc, x: acc + x
    )


def sigmoid(z: str | Column) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-col(z)))


def is_finite(x: str | Column) -> Column:
    c = col(x)
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


def logistic_loss(z: str | Column, t: str | Column) -> Column:
    """``log(1 + exp(-y z))`` with ``y = 2t - 1``, exact for large ``|z|``:
    ``max(z, 0) - z t + log1p(exp(-|z|))``."""
    zc, tc = col(z), col(t)
    return F.greatest(zc, F.lit(0.0)) - zc * tc + F.log1p(F.exp(-F.abs(zc)))


def floored_log(p: Column) -> Column:
    """``max(ln p, -100)`` with ``ln 0`` read as minus infinity."""
    return F.when(p <= 0, F.lit(-100.0)).otherwise(F.greatest(F.log(p), F.lit(-100.0)))


def binary_cross_entropy(p: str | Column, t: str | Column) -> Column:
    pc, tc = col(p), col(t)
    return -(tc * floored_log(pc) + (F.lit(1.0) - tc) * floored_log(F.lit(1.0) - pc))


def log_sum_exp(arr: str | Column) -> Column:
    a = col(arr)
    m = F.array_max(a)
    return m + F.log(F.aggregate(a, F.lit(0.0), lambda acc, x: acc + F.exp(x - m)))


def softmax_cross_entropy(scores: str | Column, label: str | Column) -> Column:
    """``logsumexp(scores) - scores[label]`` for a 0-based integer label."""
    return log_sum_exp(scores) - F.element_at(col(scores), col(label).cast("int") + 1)


def argmax_first(arr: str | Column) -> Column:
    """0-based position of the largest element, the first on a tie; null for a
    null or empty array or one holding a null or NaN."""
    a = col(arr)
    bad = a.isNull() | (F.size(a) < 1) | has_bad_element(a)
    return F.when(bad, F.lit(None)).otherwise(
        (F.array_position(a, F.array_max(a)) - 1).cast("double")
    )


def binary_prediction(score: str | Column) -> Column:
    """Class 1 when the logit is strictly above 0 (probability above 0.5);
    null for a null or NaN score, so a broken score never becomes class 1."""
    s = col(score)
    return F.when(s.isNull() | F.isnan(s), F.lit(None)).otherwise(
        F.when(s > 0, F.lit(1.0)).otherwise(F.lit(0.0))
    )


def clean_set_name(c: str | Column = "set_name") -> Column:
    return F.lower(F.trim(col(c)))
