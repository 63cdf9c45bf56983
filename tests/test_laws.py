"""Jobs whose outputs are not fixed numbers, checked by brute force or by the
held-out laws they must satisfy."""

import os

import duckdb
import numpy as np
import pytest

from foldwise.plans import networks


@pytest.fixture(scope="module")
def mid(data_root):
    return os.path.join(data_root, "sf0.01")


def _acc(rows):
    return np.mean([r["prediction"] == r["label"] for r in rows])


def test_multiclass_network_beats_the_commonest_digit(spark, mid):
    rows = networks.mlp_multiclass(spark, mid).collect()
    labels = [r["label"] for r in rows]
    commonest = max(labels.count(v) for v in set(labels)) / len(labels)
    assert _acc(rows) > commonest
    per_fold = networks.multiclass_mlp_cv(spark, mid).collect()
    acc = {(r["fold_id"], r["algorithm"]): r["accuracy"] for r in per_fold}
    assert all(acc[(f, "mlp")] > acc[(f, "featureless")] for f in range(3))
