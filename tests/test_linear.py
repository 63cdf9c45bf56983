import numpy as np


def test_grid_search_takes_any_estimator(spark):
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.evaluation import MulticlassClassificationEvaluator
    from pyspark.ml.functions import array_to_vector
    from pyspark.ml.tuning import ParamGridBuilder

    from foldwise.operators.ranking import kfold_by_hash
    from foldwise.operators.selection import grid_search

    rng = np.random.default_rng(3)
    x = rng.normal(size=(90, 2))
    y = (x[:, 0] > 0).astype(float)
    rows = spark.createDataFrame([(i, x[i].tolist(), float(y[i])) for i in range(90)],
                                 "row_id long, features array<double>, label double")
    folded = kfold_by_hash(rows, "row_id", 3).withColumn("features", array_to_vector("features"))
    lr = LogisticRegression(maxIter=20)
    grid = ParamGridBuilder().addGrid(lr.regParam, [10.0, 0.0]).build()
    scores, best = grid_search(folded, lr, grid, MulticlassClassificationEvaluator(metricName="accuracy"))
    got = {r["param_id"]: r for r in scores.collect()}
    assert got[2]["mean_metric"] >= got[1]["mean_metric"] and got[2]["is_best"]
    assert best.getRegParam() == 0.0
