"""Data-set specs: how each raw table becomes labelled rows.

A labelled table has the columns ``row_id long, features array<double>,
label double``.  Each spec is one lazy plan over its raw table: read with the
declared schema, validate, de-duplicate, select features and label.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.functions.exprs import double_array, has_null_element
from foldwise.session import spread
from foldwise.sources.tables import (
    AIRFOIL_FEATURES, AIRFOIL_LABEL, FIRE_FEATURES, FIRE_LABEL, SPAM_FEATURES, read_table,
)

IMAGE_SIDE = 16
IMAGE_PIXELS = IMAGE_SIDE * IMAGE_SIDE


def digit_is_valid(digit: str | Column = "digit") -> Column:
    d = F.col(digit) if isinstance(digit, str) else digit
    return d.isNotNull() & ~F.isnan(d) & (d == F.floor(d)) & (d >= 0) & (d <= 9)


def pixels_are_valid(pixels: str | Column = "pixels") -> Column:
    p = F.col(pixels) if isinstance(pixels, str) else pixels
    return p.isNotNull() & (F.size(p) == IMAGE_PIXELS) & ~has_null_element(p)


def scan_is_usable() -> Column:
    return digit_is_valid() & pixels_are_valid()


def usable_scans(spark: SparkSession, folder: str, source: str | None = None) -> DataFrame:
    """Digit scans with a whole label 0..9 and 256 non-null pixels, one row per
    scan_id.  Copies of a scan are identical, so filtering first is equivalent
    and leaves less to shuffle for the de-duplication."""
    scans = read_table(spark, folder, "digit_scans")
    if source is not None:
        scans = scans.filter(F.col("source") == source)
    return scans.filter(scan_is_usable()).dropDuplicates(["scan_id"])


def scans_labelled(scans: DataFrame) -> DataFrame:
    return scans.select(
        F.col("scan_id").alias("row_id"), F.col("pixels").alias("features"),
        F.col("digit").alias("label"),
    )


def complete_columns(df: DataFrame, columns: list[str]) -> list[str]:
    """Columns with no missing value (null, or NaN in a floating column) in any row.

    One aggregate computes every column's missing count; only those counts
    (one number per column) reach the driver.
    """
    types = dict(df.dtypes)

    def missing(c: str) -> Column:
        cond = F.col(c).isNull()
        if types[c] in ("double", "float"):
            cond = cond | F.isnan(F.col(c))
        return F.count_if(cond)

    row = df.agg(*[missing(c).alias(c) for c in columns]).first()
    return [c for c in columns if row[c] == 0]


def spam_feature_columns(spark: SparkSession, folder: str) -> list[str]:
    return complete_columns(read_table(spark, folder, "spam_features"), SPAM_FEATURES)


def spam_labelled(spark: SparkSession, folder: str, columns: list[str] | None = None) -> DataFrame:
    spam = spread(read_table(spark, folder, "spam_features"), "msg_id")
    cols = spam_feature_columns(spark, folder) if columns is None else columns
    return spam.select(
        F.col("msg_id").alias("row_id"), double_array(cols).alias("features"),
        F.col("is_spam").cast("double").alias("label"),
    )


def complete_rows(df: DataFrame, columns: list[str]) -> DataFrame:
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).isNotNull()
    return df.filter(cond)


def fire_labelled(spark: SparkSession, folder: str) -> DataFrame:
    fire = complete_rows(spread(read_table(spark, folder, "fire_events"), "fire_id"), FIRE_FEATURES + [FIRE_LABEL])
    return fire.select(
        F.col("fire_id").alias("row_id"), double_array(FIRE_FEATURES).alias("features"),
        F.col(FIRE_LABEL).alias("label"),
    )


def airfoil_labelled(spark: SparkSession, folder: str) -> DataFrame:
    air = complete_rows(spread(read_table(spark, folder, "airfoil_tests"), "test_id"), AIRFOIL_FEATURES + [AIRFOIL_LABEL])
    return air.select(
        F.col("test_id").alias("row_id"), double_array(AIRFOIL_FEATURES).alias("features"),
        F.col(AIRFOIL_LABEL).alias("label"),
    )


def digits_labelled(spark: SparkSession, folder: str, source: str | None = "train") -> DataFrame:
    return scans_labelled(usable_scans(spark, folder, source))


@dataclass(frozen=True)
class DatasetSpec:
    """One named data set: the loader that turns a folder into labelled rows."""

    name: str
    loader: object
    task: str
    n_features: int | None = None
    options: dict = field(default_factory=dict)

    def load(self, spark: SparkSession, folder: str) -> DataFrame:
        return self.loader(spark, folder, **self.options)


DATASETS = {
    "digits": DatasetSpec("digits", digits_labelled, "multiclass", IMAGE_PIXELS),
    "spam": DatasetSpec("spam", spam_labelled, "binary"),
    "fire": DatasetSpec("fire", fire_labelled, "regression", len(FIRE_FEATURES)),
    "airfoil": DatasetSpec("airfoil", airfoil_labelled, "regression", len(AIRFOIL_FEATURES)),
}


def load_datasets(spark: SparkSession, folder: str, names=("digits", "spam", "fire", "airfoil")) -> DataFrame:
    """All named data sets as one table ``data_set, row_id, features, label``."""
    out = None
    for name in names:
        part = DATASETS[name].load(spark, folder).select(
            F.lit(name).alias("data_set"), "row_id", "features", "label"
        )
        out = part if out is None else out.unionByName(part)
    return out


def digits_pair(spark: SparkSession, folder: str, negative: float, positive: float,
                source: str | None = "train") -> DataFrame:
    """Usable scans of two digits as a binary task: ``negative`` -> 0, ``positive`` -> 1."""
    scans = usable_scans(spark, folder, source).filter(F.col("digit").isin(negative, positive))
    return scans.select(
        F.col("scan_id").alias("row_id"), F.col("pixels").alias("features"),
        F.when(F.col("digit") == positive, F.lit(1.0)).otherwise(F.lit(0.0)).alias("label"),
    )


# ---------------------------------------------------------------------------
# The same data sets in DuckDB SQL (common table expressions), used by the
# reference SQL of the queries to check the Spark plans on small tables.

# usable digit scans: whole label 0..9, 256 non-null pixels, one row per scan_id
USABLE_SCANS_SQL = """
usable AS (
  SELECT scan_id, any_value(writer_id) AS writer_id, any_value(source) AS source,
         any_value(digit) AS digit, any_value(pixels) AS pixels,
         any_value(scanned_at) AS scanned_at
  FROM digit_scans
  WHERE digit IS NOT NULL AND NOT isnan(digit) AND digit = floor(digit) AND digit BETWEEN 0 AND 9
    AND pixels IS NOT NULL AND len(pixels) = 256
    AND len(list_filter(pixels, lambda x: x IS NULL)) = 0
  GROUP BY scan_id)"""

# spam rows with the feature columns that hold no missing value; the two
# columns allowed to hold nulls are kept only when they hold none
SPAM_ROWS_SQL = """
spam_kept AS (
  SELECT count(*) FILTER (WHERE char_freq_3 IS NULL OR isnan(char_freq_3)) = 0 AS keep_c3,
         count(*) FILTER (WHERE capital_run_max IS NULL) = 0 AS keep_max
  FROM spam_features),
spam_rows AS (
  SELECT msg_id AS row_id, CAST(is_spam AS DOUBLE) AS label,
    list_concat(
      [word_freq_00, word_freq_01, word_freq_02, word_freq_03, word_freq_04, word_freq_05,
       word_freq_06, word_freq_07, word_freq_08, word_freq_09, word_freq_10, word_freq_11,
       word_freq_12, word_freq_13, word_freq_14, word_freq_15, word_freq_16, word_freq_17,
       word_freq_18, word_freq_19, word_freq_20, word_freq_21, word_freq_22, word_freq_23,
       word_freq_24, word_freq_25, word_freq_26, word_freq_27, word_freq_28, word_freq_29,
       word_freq_30, word_freq_31, word_freq_32, word_freq_33, word_freq_34, word_freq_35,
       word_freq_36, word_freq_37, word_freq_38, word_freq_39, word_freq_40, word_freq_41,
       word_freq_42, word_freq_43, word_freq_44, word_freq_45, word_freq_46, word_freq_47,
       char_freq_0, char_freq_1, char_freq_2]::DOUBLE[],
      CASE WHEN keep_c3 THEN [char_freq_3]::DOUBLE[] ELSE []::DOUBLE[] END,
      [char_freq_4, char_freq_5, capital_run_avg]::DOUBLE[],
      CASE WHEN keep_max THEN [capital_run_max]::DOUBLE[] ELSE []::DOUBLE[] END,
      [capital_run_total]::DOUBLE[]) AS features
  FROM spam_features, spam_kept)"""

# complete wildfire rows: ten numeric features and the burned area
FIRE_ROWS_SQL = """
fire_rows AS (
  SELECT fire_id AS row_id, burned_ha AS label,
    [grid_x, grid_y, fine_fuel_code, duff_code, drought_code, spread_index, temp_c,
     humidity_pct, wind_kmh, rain_mm]::DOUBLE[] AS features
  FROM fire_events
  WHERE grid_x IS NOT NULL AND grid_y IS NOT NULL AND fine_fuel_code IS NOT NULL
    AND duff_code IS NOT NULL AND drought_code IS NOT NULL AND spread_index IS NOT NULL
    AND temp_c IS NOT NULL AND humidity_pct IS NOT NULL AND wind_kmh IS NOT NULL
    AND rain_mm IS NOT NULL AND burned_ha IS NOT NULL)"""

# complete airfoil rows: five features and the sound level
AIRFOIL_ROWS_SQL = """
airfoil_rows AS (
  SELECT test_id AS row_id, sound_level_db AS label,
    [frequency_hz, attack_deg, chord_m, velocity_ms, thickness_m]::DOUBLE[] AS features
  FROM airfoil_tests
  WHERE frequency_hz IS NOT NULL AND attack_deg IS NOT NULL AND chord_m IS NOT NULL
    AND velocity_ms IS NOT NULL AND thickness_m IS NOT NULL AND sound_level_db IS NOT NULL)"""


def fold_sql(hash_seed: str | None, k: int, partition: str = "", id_col: str = "row_id") -> str:
    """Select-list items adding ``fold_id`` to rows ranked by (hash, id) or by id."""
    order = (f"('0x' || substr(md5('{hash_seed}:' || {id_col}::VARCHAR), 1, 15))::BIGINT, {id_col}"
             if hash_seed is not None else id_col)
    part = f"PARTITION BY {partition}" if partition else ""
    r = f"(row_number() OVER ({part} ORDER BY {order}) - 1)"
    n = f"(count(*) OVER ({part}))"
    base = f"({n} // {k})"
    rem = f"({n} % {k})"
    big = f"({rem} * ({base} + 1))"
    return (f"CAST(CASE WHEN {r} < {big} THEN {r} // ({base} + 1) "
            f"ELSE {rem} + ({r} - {big}) // greatest({base}, 1) END AS INTEGER)")


# Euclidean distance of two lists, squares summed left to right
def distance_sql(a: str, b: str) -> str:
    return (f"sqrt(list_reduce(list_transform(list_zip({a}, {b}), "
            f"lambda p: (p[1] - p[2]) * (p[1] - p[2])), lambda s, x: s + x))")
