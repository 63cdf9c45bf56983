"""Row and column preparation: dropping columns, filtering classes, separating
the label, packing features, label encodings and pixel reshaping."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from foldwise.functions.exprs import double_array


def missing_counts(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per column: ``column_name, position, null_count, kept``.

    A NaN in a floating column counts as missing.  A single aggregate
    computes every count; the result is reshaped with ``unpivot``.
    """
    cols = list(columns or df.columns)
    types = dict(df.dtypes)
    exprs = []
    for c in cols:
        cond = F.col(c).isNull()
        if types[c] in ("double", "float"):
            cond = cond | F.isnan(F.col(c))
        exprs.append(F.count_if(cond).alias(c))
    wide = df.agg(*exprs)
    long = wide.unpivot([], cols, "column_name", "null_count")
    positions = df.sparkSession.createDataFrame(
        [(c, df.columns.index(c)) for c in cols], "column_name string, position int"
    )
    return long.join(F.broadcast(positions), "column_name").select(
        "column_name", "position", F.col("null_count").cast("long"),
        (F.col("null_count") == 0).alias("kept"),
    )


def drop_columns(df: DataFrame, columns: Sequence[str | int]) -> DataFrame:
    """Drop columns by name or position; negative positions count from the end.
    Naming a column that does not exist is an error."""
    names = []
    for c in columns:
        if isinstance(c, int):
            if not -len(df.columns) <= c < len(df.columns):
                raise ValueError(f"no column at position {c}")
            names.append(df.columns[c])
        else:
            if c not in df.columns:
                raise ValueError(f"no column named {c!r}")
            names.append(c)
    return df.drop(*names)


def filter_labels(df: DataFrame, label: str, classes: Sequence[float]) -> DataFrame:
    """Rows whose label equals one of ``classes``; null labels are left out."""
    return df.filter(F.col(label).isin(*[float(c) for c in classes]))


def split_features_label(df: DataFrame, label: str | int, key: str) -> DataFrame:
    """``row_id, features, label`` with the label taken by name or position
    (negative counts from the end) and every other non-key column a feature."""
    label_name = df.columns[label] if isinstance(label, int) else label
    if label_name not in df.columns:
        raise ValueError(f"no label column {label!r}")
    features = [c for c in df.columns if c not in (label_name, key)]
    return df.select(
        F.col(key).alias("row_id"), double_array(features).alias("features"),
        F.col(label_name).cast("double").alias("label"),
    )


def assemble_features(df: DataFrame, key: str, columns: Sequence[str], label: str) -> DataFrame:
    """Pack ``columns`` (as doubles, nulls kept as null elements) into one array."""
    return df.select(
        F.col(key).alias("row_id"), double_array(columns).alias("features"),
        F.col(label).cast("double").alias("label"),
    )


def encode_binary_labels(df: DataFrame, label: str = "label", positive: float = 1.0) -> DataFrame:
    """Add ``signed_label`` (+1/-1) and ``binary_label`` (1/0) for the positive class.
    Each row is mapped once from the stored label."""
    is_pos = F.col(label) == F.lit(positive)
    return df.withColumn("signed_label", F.when(is_pos, 1.0).otherwise(-1.0)).withColumn(
        "binary_label", F.when(is_pos, 1.0).otherwise(0.0)
    )


def zero_base_labels(df: DataFrame, label: str = "label", out: str = "class_index") -> DataFrame:
    """Shift labels by one global minimum so the smallest class becomes 0.
    The minimum is one aggregate; its value is inlined into the shift."""
    low = df.agg(F.min(label)).first()[0]
    return df.withColumn(out, (F.col(label) - F.lit(low)).cast("int"))


def add_intercept(df: DataFrame, features: str = "features") -> DataFrame:
    """Put a constant 1 in front of each feature vector."""
    return df.withColumn(features, F.array_prepend(F.col(features), F.lit(1.0)))


def class_pair_tasks(df: DataFrame, pairs: dict[str, tuple[float, float]], task_prefix: str | None = None,
                     label: str = "label") -> DataFrame:
    """One binary task per named class pair ``(a, b)``: a -> 0, b -> 1.

    A row whose class is in several pairs appears once per task.  The pair
    table is tiny (two rows per pair), so the equi-join broadcasts it.
    """
    spark = df.sparkSession
    rows = []
    for name, (a, b) in pairs.items():
        rows += [(name, float(a), 0.0), (name, float(b), 1.0)]
    table = spark.createDataFrame(rows, "task string, _class double, _target double")
    joined = df.join(F.broadcast(table), F.col(label) == F.col("_class"))
    task = F.col("task") if task_prefix is None else F.concat(F.col(task_prefix), F.col("task"))
    return joined.withColumn("task", task).withColumn(label, F.col("_target")).drop("_class", "_target")


def pixels_long(df: DataFrame, side: int, key: str = "row_id", label: str = "label",
                pixels: str = "features") -> DataFrame:
    """One row per pixel: ``observation, label, row, col, intensity`` with the
    first stored line drawn at the top (``row = side - 1 - i div side``)."""
    exploded = df.select(F.col(key).alias("observation"), F.col(label).alias("label"),
                         F.posexplode(pixels).alias("_i", "intensity"))
    return exploded.select(
        "observation", "label",
        (F.lit(side - 1) - F.floor(F.col("_i") / side)).cast("int").alias("row"),
        (F.col("_i") % side).cast("int").alias("col"),
        "intensity",
    )


def first_rows(df: DataFrame, order: str, n: int, offset: int = 0, position: str = "position") -> DataFrame:
    """The first ``n`` rows in ``order`` after ``offset``, numbered from 0.

    ``orderBy(...).limit(n)`` plans as a distributed top-k; the numbering
    window then sees at most ``n`` rows.
    """
    taken = df.orderBy(order)
    taken = (taken.offset(offset) if offset else taken).limit(n)
    return taken.withColumn(position, (F.row_number().over(Window.orderBy(order)) - 1).cast("int"))

