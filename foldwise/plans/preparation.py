"""Preparation jobs over the raw tables: shapes, column drops, label
handling, feature packing, scaling, imputation and data-set profiles.

Each job takes ``(spark, folder)`` and returns a DataFrame; the ``*_SQL``
constants state the same result in DuckDB SQL over the raw tables.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from foldwise.operators import features as feat
from foldwise.operators import prepare
from foldwise.operators.ranking import kfold_by_hash
from foldwise.plans.datasets import (
    AIRFOIL_ROWS_SQL, FIRE_ROWS_SQL, SPAM_ROWS_SQL, USABLE_SCANS_SQL, airfoil_labelled,
    fire_labelled, fold_sql, load_datasets, spam_feature_columns, spam_labelled, usable_scans,
)
from foldwise.session import job_dir
from foldwise.sources.sinks import write_partitioned
from foldwise.sources.tables import (
    AIRFOIL_FEATURES, AIRFOIL_LABEL, FIRE_FEATURES, FIRE_LABEL, read_table,
)

LOG = logging.getLogger(__name__)

SHAPE_TABLES = ["digit_scans", "spam_features", "fire_events", "airfoil_tests", "loss_log",
                "model_scores", "param_settings"]


def table_shape(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, top-level columns and distinct first-column values of each raw table."""
    out = None
    for name in SHAPE_TABLES:
        df = read_table(spark, folder, name)
        part = df.agg(
            F.count(F.lit(1)).alias("n_rows"), F.count_distinct(F.col(df.columns[0])).alias("n_distinct_ids")
        ).select(F.lit(name).alias("table_name"), "n_rows", F.lit(len(df.columns)).alias("n_columns"),
                 "n_distinct_ids")
        out = part if out is None else out.unionByName(part)
    return out


TABLE_SHAPE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, count(*) AS n_rows, "
    f"(SELECT count(*) FROM information_schema.columns WHERE table_name = '{t}')::INTEGER AS n_columns, "
    f"count(DISTINCT {c}) AS n_distinct_ids FROM {t}"
    for t, c in [("digit_scans", "scan_id"), ("spam_features", "msg_id"), ("fire_events", "fire_id"),
                 ("airfoil_tests", "test_id"), ("loss_log", "event_id"), ("model_scores", "score_id"),
                 ("param_settings", "param_id")]
)


def drop_null_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Missing-value count per spam column and whether it survives a drop of
    every column holding any missing value."""
    return prepare.missing_counts(read_table(spark, folder, "spam_features"))


DROP_NULL_COLUMNS_SQL = """
WITH counts AS (
  UNPIVOT (SELECT sum(CASE WHEN COLUMNS(*) IS NULL OR isnan(COLUMNS(*)::DOUBLE) THEN 1 ELSE 0 END)
           FROM spam_features)
  ON COLUMNS(*) INTO NAME column_name VALUE null_count)
SELECT c.column_name, (i.ordinal_position - 1)::INTEGER AS position, c.null_count::BIGINT AS null_count,
       c.null_count = 0 AS kept
FROM counts c JOIN information_schema.columns i
  ON i.table_name = 'spam_features' AND i.column_name = c.column_name
"""


def drop_named_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Wildfire reports without the non-numeric month and weekday columns."""
    return prepare.drop_columns(read_table(spark, folder, "fire_events"), ["month", "weekday"])


DROP_NAMED_COLUMNS_SQL = "SELECT * EXCLUDE (month, weekday) FROM fire_events"


def filter_digit_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Raw digit scans labelled exactly 0 or 1, every column and repeat kept."""
    return prepare.filter_labels(read_table(spark, folder, "digit_scans"), "digit", [0, 1])


FILTER_DIGIT_CLASSES_SQL = "SELECT * FROM digit_scans WHERE digit IN (0, 1)"


def split_features_label(spark: SparkSession, folder: str) -> DataFrame:
    """Spam rows with the last column as label and all other non-key columns
    as features (nulls kept as null elements)."""
    return prepare.split_features_label(read_table(spark, folder, "spam_features"), -1, "msg_id")


SPLIT_FEATURES_LABEL_SQL = """
SELECT msg_id AS row_id,
  [word_freq_00, word_freq_01, word_freq_02, word_freq_03, word_freq_04, word_freq_05,
   word_freq_06, word_freq_07, word_freq_08, word_freq_09, word_freq_10, word_freq_11,
   word_freq_12, word_freq_13, word_freq_14, word_freq_15, word_freq_16, word_freq_17,
   word_freq_18, word_freq_19, word_freq_20, word_freq_21, word_freq_22, word_freq_23,
   word_freq_24, word_freq_25, word_freq_26, word_freq_27, word_freq_28, word_freq_29,
   word_freq_30, word_freq_31, word_freq_32, word_freq_33, word_freq_34, word_freq_35,
   word_freq_36, word_freq_37, word_freq_38, word_freq_39, word_freq_40, word_freq_41,
   word_freq_42, word_freq_43, word_freq_44, word_freq_45, word_freq_46, word_freq_47,
   char_freq_0, char_freq_1, char_freq_2, char_freq_3, char_freq_4, char_freq_5,
   capital_run_avg, capital_run_max, capital_run_total]::DOUBLE[] AS features,
  is_spam::DOUBLE AS label
FROM spam_features
"""


def assemble_feature_vector(spark: SparkSession, folder: str) -> DataFrame:
    """Airfoil inputs packed into one double array per row (nulls kept)."""
    air = read_table(spark, folder, "airfoil_tests")
    return prepare.assemble_features(air, "test_id", AIRFOIL_FEATURES, AIRFOIL_LABEL)


ASSEMBLE_FEATURE_VECTOR_SQL = """
SELECT test_id AS row_id,
  [frequency_hz, attack_deg, chord_m, velocity_ms, thickness_m]::DOUBLE[] AS features,
  sound_level_db AS label
FROM airfoil_tests
"""


def encode_signed_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Spam label as +1/-1 for margin losses and 1/0 for likelihood losses."""
    spam = read_table(spark, folder, "spam_features").select(
        F.col("msg_id").alias("row_id"), F.col("is_spam").cast("double").alias("label")
    )
    return prepare.encode_binary_labels(spam, "label", 1.0)


ENCODE_SIGNED_LABELS_SQL = """
SELECT msg_id AS row_id, is_spam::DOUBLE AS label,
       CASE WHEN is_spam = 1 THEN 1.0 ELSE -1.0 END::DOUBLE AS signed_label,
       CASE WHEN is_spam = 1 THEN 1.0 ELSE 0.0 END::DOUBLE AS binary_label
FROM spam_features
"""


def zero_base_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Usable scans of digits 3 and up with labels shifted so the smallest is 0."""
    scans = usable_scans(spark, folder).filter(F.col("digit") >= 3).select(
        F.col("scan_id").alias("row_id"), F.col("digit").alias("label")
    )
    return prepare.zero_base_labels(scans, "label", "class_index")


ZERO_BASE_LABELS_SQL = f"""
WITH {USABLE_SCANS_SQL}
SELECT scan_id AS row_id, digit AS label,
       (digit - min(digit) OVER ())::INTEGER AS class_index
FROM usable WHERE digit >= 3
"""


def add_intercept(spark: SparkSession, folder: str) -> DataFrame:
    """Complete airfoil rows with a constant 1 before the five features."""
    return prepare.add_intercept(airfoil_labelled(spark, folder))


ADD_INTERCEPT_SQL = f"""
WITH {AIRFOIL_ROWS_SQL}
SELECT row_id, list_prepend(1.0::DOUBLE, features) AS features, label FROM airfoil_rows
"""

# Binary tasks per scan source: digits (0, 1) and (7, 1); the first maps to 0.
CLASS_PAIRS = {"01": (0.0, 1.0), "71": (7.0, 1.0)}


def class_pair_tasks(spark: SparkSession, folder: str) -> DataFrame:
    """One binary task per scan source and class pair; a scan of digit 1
    belongs to both tasks of its source."""
    scans = usable_scans(spark, folder).select(
        F.col("scan_id").alias("row_id"), F.col("pixels").alias("features"),
        F.col("digit").alias("label"), "source",
    )
    tasks = prepare.class_pair_tasks(scans, CLASS_PAIRS, task_prefix="source")
    return tasks.select("task", "row_id", "features", "label")


CLASS_PAIR_TASKS_SQL = f"""
WITH {USABLE_SCANS_SQL}
SELECT source || '01' AS task, scan_id AS row_id, pixels AS features,
       CASE WHEN digit = 1 THEN 1.0 ELSE 0.0 END::DOUBLE AS label
FROM usable WHERE digit IN (0, 1)
UNION ALL
SELECT source || '71', scan_id, pixels, CASE WHEN digit = 1 THEN 1.0 ELSE 0.0 END::DOUBLE
FROM usable WHERE digit IN (7, 1)
"""


def digit_pixels_long(spark: SparkSession, folder: str) -> DataFrame:
    """One row per pixel of every usable scan, with image row (top line
    highest) and column."""
    scans = usable_scans(spark, folder).select(
        F.col("scan_id").alias("row_id"), F.col("digit").alias("label"), F.col("pixels").alias("features")
    )
    return prepare.pixels_long(scans, 16)


DIGIT_PIXELS_LONG_SQL = f"""
WITH {USABLE_SCANS_SQL}
SELECT scan_id AS observation, digit AS label, (15 - (i - 1) // 16)::INTEGER AS row,
       ((i - 1) % 16)::INTEGER AS col, pixels[i] AS intensity
FROM usable, range(1, 257) r(i)
"""

IMPUTE_COLUMNS = FIRE_FEATURES + [FIRE_LABEL]


def impute_median(spark: SparkSession, folder: str) -> DataFrame:
    """Wildfire measurements with nulls replaced by each column's exact median;
    entirely missing columns are dropped."""
    fire = read_table(spark, folder, "fire_events")
    return feat.impute(fire, "fire_id", IMPUTE_COLUMNS, feat.exact_medians(fire, IMPUTE_COLUMNS))


IMPUTE_MEDIAN_SQL = "SELECT fire_id, " + ", ".join(
    f"coalesce({c}::DOUBLE, (SELECT median({c}::DOUBLE) FROM fire_events)) AS {c}" for c in IMPUTE_COLUMNS
) + " FROM fire_events"


def impute_median_approx(spark: SparkSession, folder: str) -> DataFrame:
    """As ``impute_median`` with sketch-based medians, for very large tables."""
    fire = read_table(spark, folder, "fire_events")
    return feat.impute(fire, "fire_id", IMPUTE_COLUMNS, feat.approx_medians(fire, IMPUTE_COLUMNS))


def standardize_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Spam features scaled to mean 0 and sample deviation 1 over all rows."""
    cols = spam_feature_columns(spark, folder)
    return feat.standardize_sample(spam_labelled(spark, folder, cols), len(cols))


STANDARDIZE_SAMPLE_SQL = f"""
WITH {SPAM_ROWS_SQL},
long AS (SELECT row_id, label, i, features[i] AS x FROM spam_rows, range(1, len(features) + 1) r(i)),
stats AS (SELECT i, avg(x) AS m,
                 CASE WHEN stddev_samp(x) IS NULL OR stddev_samp(x) = 0 THEN 1 ELSE stddev_samp(x) END AS s
          FROM long GROUP BY i)
SELECT row_id, list((x - m) / s ORDER BY i) AS features, any_value(label) AS label
FROM long JOIN stats USING (i) GROUP BY row_id
"""


def standardize_by_fold(spark: SparkSession, folder: str) -> DataFrame:
    """Airfoil features scaled, for each of 3 folds, by the statistics of that
    fold's training rows; every row appears once per fold."""
    rows = kfold_by_hash(airfoil_labelled(spark, folder), "row_id", 3, 42)
    scaled = feat.standardize_by_fold(rows, len(AIRFOIL_FEATURES), 3)
    return scaled.select("fold_id", "row_id", "set_name", "features", "label")


STANDARDIZE_BY_FOLD_SQL = f"""
WITH {AIRFOIL_ROWS_SQL},
folded AS (SELECT *, {fold_sql('42', 3)} AS fold_id FROM airfoil_rows),
long AS (SELECT row_id, fold_id, label, i, features[i] AS x FROM folded, range(1, 6) r(i)),
stats AS (SELECT f.f, l.i, avg(l.x) AS m,
                 CASE WHEN stddev_pop(l.x) = 0 THEN 1 ELSE stddev_pop(l.x) END AS s
          FROM long l, range(3) f(f) WHERE l.fold_id <> f.f GROUP BY f.f, l.i)
SELECT s.f::INTEGER AS fold_id, l.row_id,
       CASE WHEN l.fold_id = s.f THEN 'test' ELSE 'train' END AS set_name,
       list((l.x - s.m) / s.s ORDER BY l.i) AS features, any_value(l.label) AS label
FROM long l JOIN stats s ON l.i = s.i
GROUP BY s.f, l.row_id, l.fold_id
"""


def standardize_target(spark: SparkSession, folder: str) -> DataFrame:
    """Burned area of complete wildfire rows scaled to mean 0 and population
    deviation 1."""
    rows = fire_labelled(spark, folder).select("row_id", "label")
    return feat.standardize_column(rows, "label", "scaled_label")


STANDARDIZE_TARGET_SQL = f"""
WITH {FIRE_ROWS_SQL}
SELECT row_id, label,
  (label - avg(label) OVER ()) / CASE WHEN stddev_pop(label) OVER () = 0 THEN 1
                                      ELSE stddev_pop(label) OVER () END AS scaled_label
FROM fire_rows
"""


def load_labelled_datasets(spark: SparkSession, folder: str) -> DataFrame:
    """The four data sets as one labelled table keyed by data set and row."""
    return load_datasets(spark, folder)


LOAD_LABELLED_DATASETS_SQL = f"""
WITH {USABLE_SCANS_SQL}, {SPAM_ROWS_SQL}, {FIRE_ROWS_SQL}, {AIRFOIL_ROWS_SQL}
SELECT 'digits' AS data_set, scan_id AS row_id, pixels AS features, digit AS label
FROM usable WHERE source = 'train'
UNION ALL SELECT 'spam', row_id, features, label FROM spam_rows
UNION ALL SELECT 'fire', row_id, features, label FROM fire_rows
UNION ALL SELECT 'airfoil', row_id, features, label FROM airfoil_rows
"""


def attach_labels_report(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Documents paired with their quality label by key, and a report of keys
    found on one side only (``side, n_unmatched``)."""
    docs = read_table(spark, folder, "documents").select("doc_id", "n_chars")
    labels = read_table(spark, folder, "labels").select("doc_id", "quality")
    paired = docs.join(labels, "doc_id", "inner").select(
        F.col("doc_id").alias("row_id"), F.array(F.col("n_chars").cast("double")).alias("features"),
        F.col("quality").cast("double").alias("label"),
    )
    unmatched = docs.join(labels, "doc_id", "left_anti").select(F.lit("features").alias("side")).unionByName(
        labels.join(docs, "doc_id", "left_anti").select(F.lit("labels").alias("side"))
    ).groupBy("side").agg(F.count(F.lit(1)).alias("n_unmatched"))
    return paired, unmatched


def attach_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Documents paired with their labels; the counts of keys found on one
    side only are written next to the job's output and logged."""
    paired, unmatched = attach_labels_report(spark, folder)
    target = job_dir(spark, "attach_labels")
    write_partitioned(unmatched, f"{target}/unmatched")
    counts = {r["side"]: r["n_unmatched"] for r in spark.read.parquet(f"{target}/unmatched").collect()}
    LOG.info("keys without a partner: %d feature rows, %d labels", counts.get("features", 0),
             counts.get("labels", 0))
    return paired


ATTACH_LABELS_SQL = """
SELECT d.doc_id AS row_id, [d.n_chars::DOUBLE] AS features, l.quality::DOUBLE AS label
FROM documents d JOIN labels l USING (doc_id)
"""


def take_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The ten distinct scans with the smallest scan_id, numbered from 0."""
    scans = read_table(spark, folder, "digit_scans").dropDuplicates(["scan_id"])
    taken = prepare.first_rows(scans, "scan_id", 10)
    return taken.select("position", "scan_id", "writer_id", "source", "digit", "pixels", "scanned_at",
                        "received_at")


TAKE_ROWS_SQL = """
SELECT (row_number() OVER (ORDER BY scan_id) - 1)::INTEGER AS position, * FROM (
  SELECT DISTINCT * FROM digit_scans ORDER BY scan_id LIMIT 10)
"""


def dataset_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, features, classes and label spread of each labelled data set."""
    rows = load_datasets(spark, folder)
    classes = F.when(F.col("data_set").isin("digits", "spam"), F.count_distinct("label").cast("int"))
    return rows.groupBy("data_set").agg(
        F.count(F.lit(1)).alias("n_rows"), F.max(F.size("features")).cast("int").alias("n_features"),
        classes.alias("n_classes"), F.avg("label").alias("label_mean"),
        F.stddev_pop("label").alias("label_sd"),
    )


DATASET_PROFILE_SQL = f"""
WITH {USABLE_SCANS_SQL}, {SPAM_ROWS_SQL}, {FIRE_ROWS_SQL}, {AIRFOIL_ROWS_SQL},
all_rows AS (
  SELECT 'digits' AS data_set, pixels AS features, digit AS label FROM usable WHERE source = 'train'
  UNION ALL SELECT 'spam', features, label FROM spam_rows
  UNION ALL SELECT 'fire', features, label FROM fire_rows
  UNION ALL SELECT 'airfoil', features, label FROM airfoil_rows)
SELECT data_set, count(*) AS n_rows, max(len(features))::INTEGER AS n_features,
       CASE WHEN data_set IN ('digits', 'spam') THEN count(DISTINCT label)::INTEGER END AS n_classes,
       avg(label) AS label_mean, stddev_pop(label) AS label_sd
FROM all_rows GROUP BY data_set
"""


def label_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Class frequencies per data set, commonest first, with the class count."""
    digits = usable_scans(spark, folder).select(F.lit("digits").alias("data_set"), F.col("digit").alias("label"))
    spam = read_table(spark, folder, "spam_features").select(
        F.lit("spam").alias("data_set"), F.col("is_spam").cast("double").alias("label")
    )
    counts = digits.unionByName(spam).groupBy("data_set", "label").agg(F.count(F.lit(1)).alias("n_rows"))
    per_set = Window.partitionBy("data_set")
    order = Window.partitionBy("data_set").orderBy(F.col("n_rows").desc(), F.col("label"))
    return counts.select(
        "data_set", "label", "n_rows",
        (F.col("n_rows") / F.sum("n_rows").over(per_set)).alias("share"),
        F.count(F.lit(1)).over(per_set).cast("int").alias("n_classes"),
        F.row_number().over(order).cast("int").alias("rank"),
    )


LABEL_COUNTS_SQL = f"""
WITH {USABLE_SCANS_SQL},
lab AS (SELECT 'digits' AS data_set, digit AS label FROM usable
        UNION ALL SELECT 'spam', is_spam::DOUBLE FROM spam_features),
c AS (SELECT data_set, label, count(*) AS n_rows FROM lab GROUP BY ALL)
SELECT data_set, label, n_rows, n_rows / sum(n_rows) OVER (PARTITION BY data_set) AS share,
       (count(*) OVER (PARTITION BY data_set))::INTEGER AS n_classes,
       (row_number() OVER (PARTITION BY data_set ORDER BY n_rows DESC, label))::INTEGER AS rank
FROM c
"""


def fold_balance_report(spark: SparkSession, folder: str) -> DataFrame:
    """Training scans per shuffled fold and class, with each fold's size."""
    scans = usable_scans(spark, folder, "train").select(F.col("scan_id").alias("row_id"),
                                                        F.col("digit").alias("label"))
    folded = kfold_by_hash(scans, "row_id", 3, 42)
    counts = folded.groupBy("fold_id", "label").agg(F.count(F.lit(1)).alias("n_rows"))
    return counts.withColumn("fold_rows", F.sum("n_rows").over(Window.partitionBy("fold_id")))


FOLD_BALANCE_REPORT_SQL = f"""
WITH {USABLE_SCANS_SQL},
folded AS (SELECT scan_id, digit, {fold_sql('42', 3, id_col='scan_id')} AS fold_id
           FROM usable WHERE source = 'train')
SELECT fold_id, digit AS label, count(*) AS n_rows,
       sum(count(*)) OVER (PARTITION BY fold_id)::BIGINT AS fold_rows
FROM folded GROUP BY fold_id, digit
"""
