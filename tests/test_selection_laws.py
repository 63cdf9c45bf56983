"""Searches choose by their training rows alone, and report what they chose."""

import os

from pyspark.sql import functions as F
from foldwise.operators import training
from foldwise.plans import networks


def test_tuned_epochs_come_with_a_model_that_predicts(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    for fit in (networks.fit_epochs_kfold, networks.fit_epochs_holdout):
        table, model = fit(spark, folder)
        assert table.count() in (3, 200)
        width = model.specs[0].layers[0]
        rows = spark.range(5).select(F.lit(0).alias("model"), F.col("id").alias("row_id"),
                                     F.array_repeat(F.col("id") / 5, width).alias("features"))
        assert all(len(r["output"]) == 1 for r in training.predict(rows, model).collect())
