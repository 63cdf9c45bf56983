"""Groups vectors around centroids, comparing short approximations before full vectors.

Components are scaled and rounded down to integers.  Beside each vector its approximation is
stored: the cell, of ``CELLS`` for each dimension, that a component lies in.  A round makes two
lookup tables for each centroid: the least and the greatest squared distance that a component
in each cell can add.  Their sums over the dimensions enclose the distance to the centroid.
Where one centroid's interval ends below all others, the vector belongs there; only for the
other vectors are full distances computed, and only to the centroids whose intervals overlap.

Cells are narrow where components are frequent.  Their limits come from ``SAMPLE`` vectors, so
the outermost cells are open: vectors beyond the sample's range are always compared in full.

The first centroids are the vectors whose keys have the smallest hashes.  Each round replaces
a centroid by the mean of its vectors, rounded down; one without vectors stays.  Ties go to the
smaller number.  All sums are exact.

Vectors that are null, of another size, or hold a null or non-finite component take no part.
Repeated rows count each time.  Scaled components beyond ``LARGEST`` count as that.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldwise.session import job_dir, materialize, ship_package

CELLS = 64
SAMPLE = 10_000
LARGEST = 1 << 24
# Vectors that are compared at once.
ROWS = 4096
ADDED = ("cluster", "distance", "cluster_inertia", "inertia", "centroid")


def scaled(vectors: DataFrame, key: str, vector: str, size: int, scale: int) -> DataFrame:
    """(key, vector) of the rows that take part, in integers."""
    column = F.col(f"`{vector}`")
    values = F.transform(column, lambda x: F.floor(F.greatest(F.least(
        x.cast("double") * scale, F.lit(float(LARGEST))), F.lit(-float(LARGEST)))).cast("int"))
    whole = F.forall(column, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return vectors.where((F.size(column) == size) & whole).select(F.col(f"`{key}`").alias("key"), values.alias("vector"))


def _matrix(column: pa.ChunkedArray | pa.Array, size: int) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy().reshape(-1, size)


def cell_limits(values: np.ndarray) -> np.ndarray:
    """First value of every cell but the lowest, for one dimension.

    Cells hold equal shares of the cube root of the frequencies, which keeps the squared
    width small on average.  The first and the last cell lie outside ``values``.
    """
    values, counts = np.unique(values.astype(np.int64), return_counts=True)
    shares = np.cumsum(np.cbrt(counts))
    cell = np.ceil(shares / shares[-1] * (CELLS - 2) - 1e-9)
    firsts = values[np.flatnonzero(np.diff(cell, prepend=0))]
    return np.concatenate([firsts, np.full(CELLS - 1 - len(firsts), values[-1] + 1)])


def distance_tables(limits: np.ndarray, centroid: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Least and greatest squared distance to ``centroid`` by dimension and cell."""
    edge = np.full((len(limits), 1), np.inf)
    low = np.concatenate([-edge, limits], axis=1) - centroid[:, None]
    high = np.concatenate([limits - 1, edge], axis=1) - centroid[:, None]
    return np.maximum(0, np.maximum(low, -high)) ** 2, np.maximum(np.abs(low), np.abs(high)) ** 2


def nearest(cells: np.ndarray, vectors: np.ndarray, limits: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """The nearest centroid of each vector, the first one on a tie."""
    place = cells + np.arange(cells.shape[1]) * CELLS
    least, greatest = np.empty((len(centroids), len(cells))), np.full(len(cells), np.inf)
    for at, centroid in enumerate(centroids):
        near, far = distance_tables(limits, centroid)
        least[at] = near.ravel()[place].sum(axis=1)
        greatest = np.minimum(greatest, far.ravel()[place].sum(axis=1))
    possible = least <= greatest
    found = possible.argmax(axis=0)
    unsure = possible.sum(axis=0) > 1
    row, at = np.nonzero(possible.T & unsure[:, None])  # fetch these vectors, for these centroids
    distances = np.full(possible.T.shape, np.iinfo(np.int64).max)
    distances[row, at] = ((vectors[row].astype(np.int64) - centroids[at]) ** 2).sum(axis=1)
    found[unsure] = distances[unsure].argmin(axis=1)
    return found


def _assigned(batches: Iterable[pa.RecordBatch], limits: np.ndarray, centroids: np.ndarray) -> Iterator[tuple]:
    """(batch, vectors, clusters) of at most ``ROWS`` rows each."""
    for whole in batches:
        for first in range(0, len(whole), ROWS):
            batch = whole.slice(first, ROWS)
            vectors = _matrix(batch.column("vector"), limits.shape[0])
            cells = np.frombuffer(b"".join(batch.column("cells").to_pylist()), dtype=np.uint8)
            yield batch, vectors, nearest(cells.reshape(vectors.shape), vectors, limits, centroids)


def with_cells(rows: DataFrame, size: int) -> tuple[DataFrame, np.ndarray]:
    """``rows`` written with the cells of each vector, and the limits of the cells."""
    share = F.pmod(F.xxhash64(F.lit("cells"), "key"), F.lit(1 << 30)) / F.lit(1 << 30)
    sample = rows.where(share < SAMPLE / max(1, rows.count()))

    def cut(table: pa.Table) -> pa.Table:
        return pa.table({"limits": [np.concatenate([cell_limits(x) for x in _matrix(table.column("vector"), size).T])]})

    found = sample.groupBy().applyInArrow(cut, "limits array<long>").first()
    # Without a sample all cells are open, and vectors are compared in full.
    limits = np.array(found["limits"]).reshape(size, -1) if found else np.zeros((size, CELLS - 1), dtype=np.int64)

    def place(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = _matrix(batch.column("vector"), size)
            cells = np.stack([np.searchsorted(own, x, side="right") for own, x in zip(limits, vectors.T)], axis=1)
            cells = pa.array([x.tobytes() for x in cells.astype(np.uint8)], pa.binary())
            yield pa.RecordBatch.from_arrays([*batch.columns, cells], ["key", "vector", "cells"])

    schema = f"key {rows.schema['key'].dataType.simpleString()}, vector array<int>, cells binary"
    path = job_dir(rows.sparkSession, "vector-cells")
    rows.mapInArrow(place, schema).write.parquet(path)
    return rows.sparkSession.read.parquet(path), limits


def moved(table: DataFrame, limits: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """``centroids`` replaced by the means of their vectors, rounded down."""
    def add_up(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((len(centroids), limits.shape[0] + 1), dtype=np.int64)  # the last column counts
        for _, vectors, clusters in _assigned(batches, limits, centroids):
            order = np.argsort(clusters, kind="stable")
            present, first, count = np.unique(clusters[order], return_index=True, return_counts=True)
            if len(present):
                sums[present, :-1] += np.add.reduceat(vectors[order], first, axis=0, dtype=np.int64)
                sums[present, -1] += count
        yield pa.RecordBatch.from_pydict({"cluster": np.arange(len(sums), dtype=np.int32), "sums": list(sums)})

    parts = table.mapInArrow(add_up, "cluster int, sums array<long>").select("cluster", F.posexplode("sums"))
    sums = np.zeros((len(centroids), limits.shape[0] + 1), dtype=np.int64)
    for cluster, at, total in parts.groupBy("cluster", "pos").agg(F.sum("col")).collect():
        sums[cluster, at] = total
    count = sums[:, -1:]
    return np.where(count > 0, sums[:, :-1] // np.maximum(1, count), centroids)


def cluster_vectors(vectors: DataFrame, clusters: int, rounds: int, size: int, scale: int, seed: int = 1,
                    key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """One row per vector that takes part: its key, ``cluster``, squared ``distance`` to the
    cluster's ``centroid``, and these distances added up over the cluster (``cluster_inertia``)
    and over all vectors (``inertia``).

    There are fewer clusters if there are fewer vectors than ``clusters``.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    rows = scaled(vectors, key, vector, size, scale)
    table, limits = with_cells(rows, size)
    first = table.orderBy(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("key").cast("string")), 256), "vector")
    centroids = np.array([r["vector"] for r in first.select("vector").limit(clusters).collect()],
                         dtype=np.int64).reshape(-1, size)
    for _ in range(rounds if len(centroids) else 0):
        centroids = moved(table, limits, centroids)

    def measure(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, own, found in _assigned(batches, limits, centroids):
            distance = ((own - centroids[found]) ** 2).sum(axis=1)
            yield pa.RecordBatch.from_arrays([batch.column("key"), pa.array(found, pa.int32()), pa.array(distance)],
                                             ["key", "cluster", "distance"])

    schema = f"key {table.schema['key'].dataType.simpleString()}, cluster int, distance long"
    found = materialize(table.mapInArrow(measure, schema))
    sums = dict(found.groupBy("cluster").agg(F.sum("distance")).collect())
    about = [(at, sums[at], sum(sums.values()), centroids[at].tolist()) for at in sorted(sums)]
    about = spark.createDataFrame(about, "cluster int, cluster_inertia long, inertia long, centroid array<long>")
    return found.join(F.broadcast(about), "cluster").select(F.col("key").alias(key), *ADDED)
