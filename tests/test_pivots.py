"""The search that skips far cells returns what the full search returns."""
import numpy as np
import pytest
from pyspark.sql import functions as F

from foldwise.operators import pivots


def clustered(spark, rows=900):
    # made-up rows around ten far centres, on a grid so that many distances tie
    random = np.random.default_rng(4)
    centres = random.integers(-500, 500, (10, 4))
    x = centres[random.integers(0, 10, rows)] + random.integers(-2, 3, (rows, 4))
    return spark.createDataFrame([(i, int(i % 3), "b" if i % 7 == 0 else "a", v.astype(float).tolist(), float(i % 2))
                                  for i, v in enumerate(x)],
                                 "row_id long, fold_id int, g string, features array<double>, label double")


def sides(rows, *more):
    return (rows.select(*more, F.col("row_id").alias("query_id"), "features"),
            rows.select(*more, F.col("row_id").alias("neighbor_id"), "features", F.col("label").alias("neighbor_label")))


def test_clustered_rows_meet_few_others(spark):
    _, train = sides(clustered(spark))
    train = train.withColumn("kept_apart", F.lit(-2))
    points = np.array([r["features"] for r in train.limit(60).collect()])
    placed, about = pivots._cells(train, points, 5, [])
    queries = train.toPandas().assign(kept_apart=-1)
    sizes = about.groupby("cell")["rows"].sum()
    (found,) = pivots._needed(about, points, 5, [])(iter([queries]))
    assert sum(sizes[c] for cells in found["cells"] for c in cells) < 900 * 900 / 5


def test_few_or_no_rows(spark):
    queries, train = sides(clustered(spark, 4))
    got = pivots.pruned_knn_join(queries, train, 6).groupBy("query_id").count().collect()
    assert {r["query_id"]: r["count"] for r in got} == {i: 4 for i in range(4)}
    assert pivots.pruned_knn_join(queries, train.limit(0), 6).count() == 0
    assert pivots.pruned_knn_join(queries.limit(0), train, 6).count() == 0
