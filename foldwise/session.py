"""Session helpers: a local session for development and tests, shipping the
package to Python workers, and the shared working folder for written tables."""

from __future__ import annotations

import os
import tempfile
import threading
import uuid
import zipfile

from pyspark.sql import DataFrame, SparkSession

_PACKAGE_DIR = os.path.dirname(os.path.abspath(__file__))
_SHIP_LOCK = threading.Lock()


def local_session(cores: int = 8, partitions: int = 8, app: str = "foldwise") -> SparkSession:
    """A local session with the settings the jobs expect (UTC, AQE, Arrow, no UI)."""
    spark = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(partitions))
        .config("spark.default.parallelism", str(partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "16g")
        .config("spark.python.worker.reuse", "true")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .config("spark.executorEnv.OPENBLAS_NUM_THREADS", "1")
        .config("spark.executorEnv.OMP_NUM_THREADS", "1")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def ship_package(spark: SparkSession) -> None:
    """Make ``foldwise`` importable on the Python workers.

    Kernels passed to ``mapInArrow``/``applyInPandas`` are pickled by module
    reference, so workers must import this package even when the driver was
    started from another directory.  The zip is built once per session.
    """
    with _SHIP_LOCK:
        _ship_once(spark)


def _ship_once(spark: SparkSession) -> None:
    conf = spark.sparkContext.getConf()
    key = "spark.foldwise.shipped"
    if spark.conf.get(key, "false") == "true" or conf.get(key, "false") == "true":
        return
    folder = tempfile.mkdtemp(prefix="foldwise-pyfiles-")
    path = os.path.join(folder, "foldwise.zip")
    with zipfile.ZipFile(path, "w", zipfile.ZIP_DEFLATED) as zf:
        root = os.path.dirname(_PACKAGE_DIR)
        for dirpath, _dirs, files in os.walk(_PACKAGE_DIR):
            if "__pycache__" in dirpath:
                continue
            for name in files:
                if name.endswith((".py", ".sql")):
                    full = os.path.join(dirpath, name)
                    zf.write(full, os.path.relpath(full, root))
    spark.sparkContext.addPyFile(path)
    spark.conf.set(key, "true")


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and written tables.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    Only a local-mode session without a setting gets a fresh folder of its own;
    a cluster session must name one.  The context's checkpoint folder is set
    once, from this value, when it has none.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    current = sc._jsc.sc().getCheckpointDir()
    if not configured and current.isDefined():
        return current.get()
    if not configured:
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder shared by the cluster")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="foldwise-shared-"))
        return sc._jsc.sc().getCheckpointDir().get()
    if not current.isDefined():
        sc.setCheckpointDir(configured)
    return configured


def job_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared folder for one run of one job."""
    base = shared_dir(spark).rstrip("/")
    return f"{base}/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the shared checkpoint folder and cut its lineage.

    Used where one intermediate (folds, scaled rows) feeds several branches:
    later stages read the written blocks instead of re-running the ranking
    windows and joins, and a lost executor re-reads them instead of
    recomputing the whole plan.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def join_rows(left: DataFrame, right: DataFrame, on: str | list[str], how: str = "inner") -> DataFrame:
    """Join of two tables that both grow with the input, by a shuffle of both.

    Left to itself, Spark sends a side that it takes for small through the driver to every task.
    """
    return left.join(right.hint("merge"), on, how)


def task_slots(spark: SparkSession) -> int:
    """Tasks that the session can run at the same time."""
    context = spark.sparkContext._jsc.sc()
    return max(1, context.maxNumConcurrentTasks(context.resourceProfileManager().defaultResourceProfile()))


def spread(table: DataFrame, key: str) -> DataFrame:
    """``table``, a plain scan, dealt to all task slots by ``key`` if it has fewer partitions.

    A small file is read by one task, which would also do all work up to the next shuffle.
    """
    slots = task_slots(table.sparkSession)
    return table if table.rdd.getNumPartitions() >= slots else table.repartition(slots, key)
