"""Exact nearest neighbours that skip what cannot be near.

``neighbors.knn_join`` compares every query with every training row.  Here training rows are
dealt to cells, each around one of a few rows picked as pivots.  By the triangle inequality a
query's distances to the pivots bound its distances to all rows:

* A cell's k-th row from its pivot lies within (query to pivot) + (pivot to that row), so the k
  nearest rows do too.  The least such sum over the cells is the query's reach.
* No row of a cell is nearer than (query to pivot) - (radius of the cell).  Cells beyond the
  reach are skipped.

Each query is sent to the other cells only.  Data in clusters leaves few of them; where all
distances are alike, as in many dimensions, nearly all remain, and ``knn_join`` costs less.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from foldwise.functions.threads import single_threaded_blas
from foldwise.operators.neighbors import DEFAULT_BLOCK_ROWS, _knn_kernel, _stack
from foldwise.session import materialize, ship_package

# Training rows a pivot stands for on average, and the most pivots there are.
CELL_ROWS, MOST_PIVOTS = 256, 512
# Rows whose distances to all pivots are held at once.
ROWS_AT_ONCE = 1024
# Share by which bounds are widened, well above the rounding of distances.
SLACK = 1e-6


def _distances(rows: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Distances to the pivots, summed from differences: products would lose small ones."""
    out = np.empty((len(rows), len(pivots)))
    for i, pivot in enumerate(pivots):
        out[:, i] = np.sqrt(((rows - pivot) ** 2).sum(axis=1))
    return out


def _pick(train: DataFrame) -> np.ndarray:
    """Features of different training rows, chosen by a hash of their ids."""
    wanted = min(MOST_PIVOTS, -(-train.count() // CELL_ROWS))
    rows = train.select("features", F.xxhash64(F.lit("pivot"), "neighbor_id").alias("place")).orderBy("place").limit(wanted)
    return np.unique(np.array([r["features"] for r in rows.collect()], dtype=np.float64), axis=0)


def _cells(train: DataFrame, pivots: np.ndarray, k: int, by: Sequence[str]) -> tuple[DataFrame, pd.DataFrame]:
    """Training rows with the cell of each, and each cell's rows, radius and nearest ``k`` distances
    by the value that excludes them."""
    def place(batches):
        for batch in batches:
            for s in range(0, len(batch), ROWS_AT_ONCE):
                part = batch.iloc[s:s + ROWS_AT_ONCE]
                away = _distances(_stack(part["features"]), pivots)
                yield part.assign(cell=away.argmin(axis=1).astype(np.int32), away=away.min(axis=1))

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in train.schema.fields)
    placed = materialize(train.mapInPandas(place, f"{schema}, cell int, away double"))
    first = F.row_number().over(Window.partitionBy(*by, "cell", "kept_apart", "deal").orderBy("away"))
    # Large cells are dealt out first, so that no task sorts one whole.
    near = placed.withColumn("deal", F.pmod(F.xxhash64("neighbor_id"), F.lit(64))).withColumn("_n", first)
    about = near.groupBy(*by, "cell", "kept_apart").agg(
        F.count("*").alias("rows"), F.max("away").alias("radius"),
        F.slice(F.sort_array(F.collect_list(F.when(F.col("_n") <= k, F.col("away")))), 1, k).alias("nearest"))
    return placed, about.toPandas()


def _needed(about: pd.DataFrame, pivots: np.ndarray, k: int, by: Sequence[str]):
    """For each query the cells that may hold one of its ``k`` nearest rows."""
    def cells_of(key: tuple, apart) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        own = about
        for name, value in zip(by, key):
            own = own[own[name] == value]
        own = own[own["kept_apart"] != apart]
        cells, reach, radius = [], [], []
        for cell, part in own.groupby("cell"):
            near = np.sort(np.concatenate(part["nearest"].to_list()))
            cells.append(cell)
            reach.append(near[k - 1] if len(near) >= k else np.inf)
            radius.append(part["radius"].max())
        return np.array(cells, dtype=int), np.array(reach), np.array(radius)

    def choose(batches):
        single_threaded_blas()
        known: dict = {}
        for batch in batches:
            found = np.full(len(batch), None, dtype=object)
            at = np.arange(len(batch))
            for key, part in batch.assign(_at=at).groupby([*by, "kept_apart"]):
                if key not in known:
                    known[key] = cells_of(key[:-1], key[-1])
                cells, reach, radius = known[key]
                for s in range(0, len(part) if len(cells) else 0, ROWS_AT_ONCE):
                    some = part.iloc[s:s + ROWS_AT_ONCE]
                    away = _distances(_stack(some["features"]), pivots[cells])
                    limit = (away + reach).min(axis=1, keepdims=True)
                    wanted = away - radius <= limit + SLACK * (1 + away)
                    for i, row in zip(some["_at"], wanted):
                        found[i] = cells[row].tolist()
            yield batch.assign(cells=found)

    return choose


def pruned_knn_join(queries: DataFrame, train: DataFrame, k: int, by: Sequence[str] = (), exclude: str | None = None,
                    block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """The result of ``neighbors.knn_join`` for the same arguments.

    The driver keeps a few numbers for each cell of each ``by`` group and excluded value, so
    these should be few.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    spark = queries.sparkSession
    ship_package(spark)
    keys = list(by)
    apart = lambda other: (F.col(exclude) if exclude else F.lit(other)).cast("int").alias("kept_apart")
    q = queries.select(*keys, "query_id", "features", apart(-1))
    t = materialize(train.select(*keys, "neighbor_id", "features", F.col("neighbor_label").cast("double"), apart(-2)))
    pivots = _pick(t)
    kinds = {f.name: f.dataType.simpleString() for f in q.schema.fields}
    result = "".join(f"`{c}` {kinds[c]}, " for c in keys) + "query_id long, neighbor_id long, distance double, neighbor_label double"
    if not len(pivots):
        return spark.createDataFrame([], result).withColumn("rank", F.lit(1)).select(
            *keys, "query_id", "neighbor_id", "rank", "distance", "neighbor_label")
    placed, about = _cells(t, pivots, k, keys)
    schema = ", ".join(f"`{c}` {kind}" for c, kind in kinds.items())
    wanted = materialize(q.mapInPandas(_needed(about, pivots, k, keys), f"{schema}, cells array<int>").withColumn(
        "cell", F.explode("cells")).drop("cells"))
    # Blocks bound what a task holds on either side, also where one cell has most rows.
    own = [*keys, "cell"]
    blocks = wanted.groupBy(*own).agg(F.ceil(F.count("*") / F.lit(block_rows)).alias("_bq")).join(
        placed.groupBy(*own).agg(F.ceil(F.count("*") / F.lit(block_rows)).alias("_bt")), own)
    blocks = F.broadcast(blocks)  # a row for each cell, as the driver's table
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))
    left = wanted.join(blocks, own).withColumn("_q", F.expr("pmod(xxhash64(query_id), _bq)")).withColumn("_t", every("_bt"))
    right = placed.join(blocks, own).withColumn("_t", F.expr("pmod(xxhash64(neighbor_id), _bt)")).withColumn("_q", every("_bq"))
    kernel, by_cell = _knn_kernel(k, keys, "kept_apart"), [*own, "_q", "_t"]
    local = left.drop("_bq", "_bt").groupBy(*by_cell).cogroup(right.drop("_bq", "_bt", "away").groupBy(*by_cell)).applyInPandas(
        lambda key, a, b: kernel(key[:len(keys)], a, b), result)
    rank = F.row_number().over(Window.partitionBy(*keys, "query_id").orderBy("distance", "neighbor_id"))
    return local.withColumn("rank", rank.cast("int")).where(F.col("rank") <= k).select(
        *keys, "query_id", "neighbor_id", "rank", "distance", "neighbor_label")
