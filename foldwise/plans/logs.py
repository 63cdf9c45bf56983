"""Jobs over the training-loss log: cleaning, best epochs, curve summaries,
reshaping for plots, divergence reports and partitioned result folders.

The log holds exact resends (same event_id, every column equal), set names in
mixed case with stray spaces, and NaN/infinite losses from diverged runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.functions import exprs as X
from foldwise.operators.selection import best_epoch as best_epoch_of
from foldwise.operators.selection import best_flag
from foldwise.session import job_dir
from foldwise.sources.tables import SCHEMAS, read_table
from foldwise.streaming import tables

LOG_COLUMNS = [f.name for f in SCHEMAS["loss_log"].fields]
CURVE_KEY = ["run_id", "fold_id", "epoch", "set_name"]


def clean_log(log: DataFrame) -> DataFrame:
    """One row per event_id with the set name trimmed and lower-cased."""
    return log.dropDuplicates(["event_id"]).withColumn("set_name", X.clean_set_name("set_name"))


def read_clean_log(spark: SparkSession, folder: str) -> DataFrame:
    return clean_log(read_table(spark, folder, "loss_log"))


def latest_per_point(log: DataFrame) -> DataFrame:
    """For each run, fold, epoch and set keep the event logged last (then the
    largest event_id).  An aggregate with ``max_by``, not a window, so no
    group is sorted."""
    rest = [c for c in log.columns if c not in CURVE_KEY]
    picked = log.groupBy(*CURVE_KEY).agg(
        F.max_by(F.struct(*rest), F.struct("logged_at", "event_id")).alias("_e")
    )
    return picked.select(*CURVE_KEY, "_e.*")


CLEAN_LOG_SQL = """
clean AS (
  SELECT event_id, any_value(run_id) AS run_id, any_value(data_set) AS data_set,
         any_value(algorithm) AS algorithm, any_value(param_id) AS param_id,
         any_value(fold_id) AS fold_id, any_value(epoch) AS epoch,
         lower(trim(any_value(set_name))) AS set_name, any_value(loss) AS loss,
         any_value(logged_at) AS logged_at, any_value(arrived_at) AS arrived_at
  FROM loss_log GROUP BY event_id)"""

LATEST_SQL = """
latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY run_id, fold_id, epoch, set_name
                                 ORDER BY logged_at DESC, event_id DESC) AS _r
    FROM clean) WHERE _r = 1)"""

FINITE_SQL = "loss IS NOT NULL AND NOT isnan(loss) AND NOT isinf(loss)"


def best_epoch(spark: SparkSession, folder: str) -> DataFrame:
    """Epoch of least finite validation loss per logged run and fold."""
    val = read_clean_log(spark, folder).filter(F.col("set_name") == "validation")
    best = best_epoch_of(val, ["run_id", "fold_id"])
    runs = val.groupBy("run_id").agg(F.first("data_set").alias("data_set"), F.first("algorithm").alias("algorithm"))
    return best.join(runs, "run_id").select(
        "run_id", "fold_id", "data_set", "algorithm", F.col("best_epoch").cast("int"), "best_loss"
    )


BEST_EPOCH_SQL = f"""
WITH {CLEAN_LOG_SQL}
SELECT run_id, fold_id, any_value(data_set) AS data_set, any_value(algorithm) AS algorithm,
       arg_min(epoch, (loss, epoch)) AS best_epoch, min(loss) AS best_loss
FROM clean WHERE set_name = 'validation' AND {FINITE_SQL}
GROUP BY run_id, fold_id
"""


def best_params(spark: SparkSession, folder: str) -> DataFrame:
    """Per data set and algorithm, the logged setting with the least mean
    (over folds) best validation loss."""
    val = read_clean_log(spark, folder).filter(
        F.col("param_id").isNotNull() & (F.col("set_name") == "validation") & X.is_finite("loss")
    )
    folds = val.groupBy("data_set", "algorithm", "param_id", "run_id", "fold_id").agg(F.min("loss").alias("_fs"))
    per = folds.groupBy("data_set", "algorithm", "param_id").agg(
        F.count(F.lit(1)).cast("int").alias("n_folds"), F.avg("_fs").alias("mean_loss")
    )
    return per.withColumn("is_best", best_flag("mean_loss", ["data_set", "algorithm"], ["param_id"]))


BEST_PARAMS_SQL = f"""
WITH {CLEAN_LOG_SQL},
f AS (SELECT data_set, algorithm, param_id, run_id, fold_id, min(loss) AS fs
      FROM clean WHERE param_id IS NOT NULL AND set_name = 'validation' AND {FINITE_SQL} GROUP BY ALL),
p AS (SELECT data_set, algorithm, param_id, count(*)::INTEGER AS n_folds, avg(fs) AS mean_loss FROM f GROUP BY ALL)
SELECT *, row_number() OVER (PARTITION BY data_set, algorithm ORDER BY round(mean_loss, 9), param_id) = 1
          AS is_best
FROM p
"""


def curve_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Mean and population deviation of the logged loss across folds, per
    run, epoch and set."""
    pts = latest_per_point(read_clean_log(spark, folder)).filter(X.is_finite("loss"))
    return pts.groupBy("run_id", "epoch", "set_name").agg(
        F.first("data_set").alias("data_set"), F.first("algorithm").alias("algorithm"),
        F.count(F.lit(1)).cast("int").alias("n_folds"), F.avg("loss").alias("mean_loss"),
        F.stddev_pop("loss").alias("sd_loss"),
    ).select("run_id", "data_set", "algorithm", "epoch", "set_name", "n_folds", "mean_loss", "sd_loss")


CURVE_SUMMARY_SQL = f"""
WITH {CLEAN_LOG_SQL}, {LATEST_SQL}
SELECT run_id, any_value(data_set) AS data_set, any_value(algorithm) AS algorithm, epoch, set_name,
       count(*)::INTEGER AS n_folds, avg(loss) AS mean_loss, stddev_pop(loss) AS sd_loss
FROM latest WHERE {FINITE_SQL}
GROUP BY run_id, epoch, set_name
"""


def explode_losses(spark: SparkSession, folder: str) -> DataFrame:
    """Subtrain and validation loss side by side, one row per run, fold and
    epoch (paired by epoch, never crossed)."""
    pts = latest_per_point(read_clean_log(spark, folder)).filter(
        F.col("set_name").isin("subtrain", "validation")
    )
    wide = pts.groupBy("run_id", "fold_id", "epoch").agg(
        F.first(F.when(F.col("set_name") == "subtrain", F.col("loss")), ignorenulls=True).alias("subtrain_loss"),
        F.first(F.when(F.col("set_name") == "validation", F.col("loss")), ignorenulls=True).alias("validation_loss"),
    )
    return wide.select("run_id", "fold_id", "epoch", "subtrain_loss", "validation_loss")


EXPLODE_LOSSES_SQL = f"""
WITH {CLEAN_LOG_SQL}, {LATEST_SQL}
SELECT run_id, fold_id, epoch,
       any_value(loss) FILTER (WHERE set_name = 'subtrain') AS subtrain_loss,
       any_value(loss) FILTER (WHERE set_name = 'validation') AS validation_loss
FROM latest WHERE set_name IN ('subtrain', 'validation')
GROUP BY run_id, fold_id, epoch
"""


def unpivot_losses(spark: SparkSession, folder: str) -> DataFrame:
    """The cleaned log as long ``(run, fold, epoch, type, loss)`` rows."""
    pts = latest_per_point(read_clean_log(spark, folder)).filter(
        F.col("set_name").isin("subtrain", "validation")
    )
    return pts.select("run_id", "fold_id", "epoch", F.col("set_name").alias("type"), "loss")


UNPIVOT_LOSSES_SQL = f"""
WITH {CLEAN_LOG_SQL}, {LATEST_SQL}
SELECT run_id, fold_id, epoch, set_name AS type, loss
FROM latest WHERE set_name IN ('subtrain', 'validation')
"""


def diverged_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Training folds whose loss became NaN or infinite: first bad epoch,
    count of bad events and the last finite validation loss before it."""
    log = read_clean_log(spark, folder)
    loss = F.col("loss")
    bad = loss.isNotNull() & (F.isnan(loss) | (F.abs(loss) == F.lit(float("inf"))))
    flagged = log.withColumn("_bad", bad)
    firsts = flagged.filter("_bad").groupBy("run_id", "fold_id").agg(
        F.min("epoch").alias("first_bad_epoch"), F.count_distinct("event_id").alias("n_bad"),
        F.first("data_set").alias("data_set"), F.first("algorithm").alias("algorithm"),
    )
    good = flagged.filter((F.col("set_name") == "validation") & X.is_finite("loss")).select(
        "run_id", "fold_id", "epoch", "loss", "logged_at", "event_id"
    )
    before = good.join(firsts.select("run_id", "fold_id", "first_bad_epoch"), ["run_id", "fold_id"]).filter(
        F.col("epoch") < F.col("first_bad_epoch")
    ).groupBy("run_id", "fold_id").agg(
        F.max_by("loss", F.struct("epoch", "logged_at", "event_id")).alias("last_good_loss")
    )
    return firsts.join(before, ["run_id", "fold_id"], "left").select(
        "run_id", "fold_id", "data_set", "algorithm", F.col("first_bad_epoch").cast("int"), "n_bad",
        "last_good_loss",
    )


DIVERGED_RUNS_SQL = f"""
WITH {CLEAN_LOG_SQL},
b AS (SELECT run_id, fold_id, any_value(data_set) AS data_set, any_value(algorithm) AS algorithm,
             min(epoch) AS first_bad_epoch, count(DISTINCT event_id) AS n_bad
      FROM clean WHERE loss IS NOT NULL AND (isnan(loss) OR isinf(loss)) GROUP BY run_id, fold_id),
g AS (SELECT c.run_id, c.fold_id, arg_max(c.loss, (c.epoch, c.logged_at, c.event_id)) AS last_good_loss
      FROM clean c JOIN b USING (run_id, fold_id)
      WHERE c.set_name = 'validation' AND c.loss IS NOT NULL AND NOT isnan(c.loss) AND NOT isinf(c.loss)
        AND c.epoch < b.first_bad_epoch
      GROUP BY c.run_id, c.fold_id)
SELECT b.run_id, b.fold_id, data_set, algorithm, first_bad_epoch::INTEGER AS first_bad_epoch, n_bad,
       last_good_loss
FROM b LEFT JOIN g USING (run_id, fold_id)
"""


def write_results_partitioned(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """The cleaned training log written partitioned by data set and read back.

    A rerun into the same ``target`` replaces the result for readers of ``tables.latest``."""
    written = tables.replace(read_clean_log(spark, folder), target or job_dir(spark, "loss_log_results"), "data_set")
    return written.select(*LOG_COLUMNS)


WRITE_RESULTS_PARTITIONED_SQL = f"WITH {CLEAN_LOG_SQL} SELECT * FROM clean"
