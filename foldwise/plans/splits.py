"""Split jobs: shuffled, contiguous and stratified folds, holdouts, nested
splits and mini-batch numbering.  Every assignment depends only on row ids
and seeds, so it is the same on any partitioning of the input."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.operators import splits
from foldwise.plans.datasets import USABLE_SCANS_SQL, fire_labelled, fold_sql, usable_scans
from foldwise.sources.tables import read_table


def kfold_shuffled(spark: SparkSession, folder: str) -> DataFrame:
    """Three seeded pseudo-random folds of near-equal size over spam messages."""
    spam = read_table(spark, folder, "spam_features").select(F.col("msg_id").alias("row_id"))
    return splits.kfold_shuffled(spam, 3, 42).select("row_id", "fold_id")


KFOLD_SHUFFLED_SQL = f"SELECT msg_id AS row_id, {fold_sql('42', 3, id_col='msg_id')} AS fold_id FROM spam_features"


def kfold_contiguous(spark: SparkSession, folder: str) -> DataFrame:
    """Three folds of consecutive airfoil measurements in key order."""
    air = read_table(spark, folder, "airfoil_tests").select(F.col("test_id").alias("row_id"))
    return splits.kfold_contiguous(air, 3).select("row_id", "fold_id")


KFOLD_CONTIGUOUS_SQL = f"SELECT test_id AS row_id, {fold_sql(None, 3, id_col='test_id')} AS fold_id FROM airfoil_tests"


def kfold_stratified(spark: SparkSession, folder: str) -> DataFrame:
    """Five folds of training scans that keep each class's share."""
    scans = usable_scans(spark, folder, "train").select(
        F.col("scan_id").alias("row_id"), F.col("digit").alias("label")
    )
    return splits.kfold_stratified(scans, 5).select("row_id", "label", "fold_id")


KFOLD_STRATIFIED_SQL = f"""
WITH {USABLE_SCANS_SQL}
SELECT scan_id AS row_id, digit AS label, {fold_sql(None, 5, 'digit', id_col='scan_id')} AS fold_id
FROM usable WHERE source = 'train'
"""


def holdout_split(spark: SparkSession, folder: str) -> DataFrame:
    """A repeatable fifth (rounded up) of complete wildfire rows held out as 'test'."""
    rows = fire_labelled(spark, folder).select("row_id")
    return splits.holdout_split(rows, 0.2, 42).select("row_id", "set_name")


HOLDOUT_SPLIT_SQL = """
WITH fire AS (
  SELECT fire_id FROM fire_events
  WHERE grid_x IS NOT NULL AND grid_y IS NOT NULL AND fine_fuel_code IS NOT NULL
    AND duff_code IS NOT NULL AND drought_code IS NOT NULL AND spread_index IS NOT NULL
    AND temp_c IS NOT NULL AND humidity_pct IS NOT NULL AND wind_kmh IS NOT NULL
    AND rain_mm IS NOT NULL AND burned_ha IS NOT NULL)
SELECT fire_id AS row_id,
  CASE WHEN row_number() OVER (ORDER BY ('0x' || substr(md5('42:' || fire_id::VARCHAR), 1, 15))::BIGINT, fire_id)
            <= ceil(0.2 * count(*) OVER ()) THEN 'test' ELSE 'train' END AS set_name
FROM fire
"""


def nested_split(spark: SparkSession, folder: str) -> DataFrame:
    """Test / validation / subtrain marks of every spam row for each of 3
    outer folds (seed 42) and 3 inner folds (seed 472)."""
    spam = read_table(spark, folder, "spam_features").select(F.col("msg_id").alias("row_id"))
    return splits.nested_split(spam, 3, 3, 42, 472).select("outer_fold", "inner_fold", "row_id", "set_name")


NESTED_SPLIT_SQL = f"""
WITH outer_ AS (SELECT msg_id AS row_id, {fold_sql('42', 3, id_col='msg_id')} AS fold FROM spam_features),
inner_ AS (
  SELECT o.o AS outer_fold, r.row_id,
         {fold_sql('472', 3, 'o.o', id_col='r.row_id')} AS ifold
  FROM outer_ r, range(3) o(o) WHERE r.fold <> o.o)
SELECT o.o::INTEGER AS outer_fold, i.i::INTEGER AS inner_fold, r.row_id,
  CASE WHEN r.fold = o.o THEN 'test' WHEN n.ifold = i.i THEN 'validation' ELSE 'subtrain' END AS set_name
FROM outer_ r CROSS JOIN range(3) o(o) CROSS JOIN range(3) i(i)
LEFT JOIN inner_ n ON n.outer_fold = o.o AND n.row_id = r.row_id
"""


def assign_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Mini-batch numbers of 64 spam rows for epochs 1 to 3, reshuffled per epoch."""
    spam = read_table(spark, folder, "spam_features").select(F.col("msg_id").alias("row_id"))
    return splits.assign_batches(spam, 64, epochs=[1, 2, 3]).select("epoch", "row_id", "batch_id")


ASSIGN_BATCHES_SQL = """
SELECT e.e::INTEGER AS epoch, msg_id AS row_id,
  ((row_number() OVER (PARTITION BY e.e ORDER BY
      ('0x' || substr(md5(e.e::VARCHAR || ':' || msg_id::VARCHAR), 1, 15))::BIGINT, msg_id) - 1) // 64)::INTEGER
    AS batch_id
FROM spam_features, range(1, 4) e(e)
"""
