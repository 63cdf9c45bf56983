"""foldwise: labelled-data preparation, model fitting and cross-validated model
comparison, expressed as Spark DataFrame jobs.

Sub-packages:

* ``sources``   - readers for the raw tables and delimited text, result writers.
* ``functions`` - column expressions (fold hashes, array arithmetic, losses).
* ``operators`` - reusable table operators: ranking and folds, preparation,
  scaling, exact nearest neighbours, metrics, reshaping, linear solvers and the
  network trainer.
* ``plans``     - the named jobs: each takes ``(spark, folder)`` and returns a
  DataFrame.
* ``streaming`` - incremental jobs over arriving log, scan and score data.
"""

__version__ = "0.1.0"
