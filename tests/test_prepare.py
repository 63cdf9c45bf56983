import math

from pyspark.sql import functions as F

from foldwise.functions import exprs as X
from foldwise.operators import features as feat
from foldwise.operators import metrics as M
from foldwise.operators import prepare


def test_exact_median_and_all_null_column(spark):
    df = spark.createDataFrame([(1, 1.0, None), (2, 2.0, None), (3, 3.0, None), (4, 4.0, None), (5, None, None)],
                               "id long, a double, b double")
    med = {r["column"]: r["median"] for r in feat.exact_medians(df, ["a", "b"]).collect()}
    assert med == {"a": 2.5}
    out = feat.impute(df, "id", ["a", "b"], feat.exact_medians(df, ["a", "b"]))
    assert out.columns == ["id", "a"]
    assert out.filter("id = 5").first()["a"] == 2.5


def test_exact_median_with_a_heavy_repeated_value(spark):
    vals = [0.0] * 50 + [float(i) for i in range(1, 52)]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(vals)], "id long, a double")
    got = feat.exact_medians(df, ["a"]).first()["median"]
    srt = sorted(vals)
    n = len(srt)
    expected = srt[n // 2] if n % 2 else (srt[n // 2 - 1] + srt[n // 2]) / 2
    assert got == expected


def test_standardisation_divisors(spark):
    df = spark.createDataFrame([(1, [1.0, 5.0]), (2, [2.0, 5.0]), (3, [3.0, 5.0])], "row_id long, features array<double>")
    sample = {r["row_id"]: r["features"] for r in feat.standardize_sample(df, 2).collect()}
    assert sample[1] == [-1.0, 0.0] and sample[3] == [1.0, 0.0]
    stats = feat.feature_stats(df, 2)
    pop = {r["row_id"]: r["features"] for r in feat.apply_scaling(df, stats).collect()}
    assert abs(pop[1][0] + 1.224745) < 1e-6 and pop[2][1] == 0.0


def test_pixels_are_flipped_vertically(spark):
    df = spark.createDataFrame([(7, 1.0, [0.1, 0.2, 0.3, 0.4])], "row_id long, label double, features array<double>")
    got = {(r["row"], r["col"]): r["intensity"] for r in prepare.pixels_long(df, 2).collect()}
    assert got == {(1, 0): 0.1, (1, 1): 0.2, (0, 0): 0.3, (0, 1): 0.4}


def test_drop_columns_by_position_and_name(spark):
    df = spark.createDataFrame([(1, 2, 3, 4, 5)], "a int, b int, c int, d int, e int")
    assert prepare.drop_columns(df, [-2, -1]).columns == prepare.drop_columns(df, ["d", "e"]).columns
    try:
        prepare.drop_columns(df, ["zz"])
    except ValueError:
        pass
    else:
        raise AssertionError("unknown column accepted")


def test_losses_and_predictions(spark):
    df = spark.createDataFrame([(0.0, 1.0), (1000.0, 0.0), (0.3, 1.0)], "z double, t double")
    rows = df.select(X.logistic_loss("z", "t").alias("l"), X.binary_prediction("z").alias("p")).collect()
    assert abs(rows[0]["l"] - 0.693147) < 1e-6 and rows[1]["l"] == 1000.0
    assert [r["p"] for r in rows] == [0.0, 1.0, 1.0]
    p0 = spark.createDataFrame([(0.0, 1.0)], "p double, t double")
    assert p0.select(X.binary_cross_entropy("p", "t")).first()[0] == 100.0
    sm = spark.createDataFrame([([0.5] * 5, 2.0)], "s array<double>, y double")
    assert abs(sm.select(X.softmax_cross_entropy("s", "y")).first()[0] - math.log(5)) < 1e-9
    nan = spark.createDataFrame([(float("nan"),), (None,)], "z double")
    assert [r[0] for r in nan.select(X.binary_prediction("z")).collect()] == [None, None]


def test_batch_mean_differs_from_row_mean(spark):
    df = spark.createDataFrame([(1, 1.0), (2, 1.0), (3, 4.0)], "id long, loss double")
    out = M.batch_mean_loss(df.withColumn("g", F.lit(0)), ["g"], F.col("loss"), 2, "id").first()
    assert out["batch_mean_loss"] == 2.5 and out["row_mean_loss"] == 2.0 and out["n_batches"] == 2


def test_rounded_vote_is_half_to_even(spark):
    df = spark.createDataFrame([(0.5,), (2.5,), (1.5,)], "m double")
    assert [r[0] for r in df.select(F.bround("m", 0)).collect()] == [0.0, 2.0, 2.0]


def test_medians_against_numpy(spark):
    import numpy as np

    rng = np.random.default_rng(11)
    a = np.round(rng.normal(size=501), 1)  # rounding makes many repeated values
    b = np.where(rng.random(501) < 0.5, 0.0, rng.exponential(3.0, size=501))
    rows = [(i, float(a[i]), None if i % 7 == 0 else float(b[i])) for i in range(501)]
    df = spark.createDataFrame(rows, "id long, a double, b double")
    exact = {r["column"]: r["median"] for r in feat.exact_medians(df, ["a", "b"]).collect()}
    bb = np.array([b[i] for i in range(501) if i % 7])
    assert exact["a"] == float(np.median(a)) and abs(exact["b"] - float(np.median(bb))) < 1e-12
    approx = {r["column"]: r["median"] for r in feat.approx_medians(df, ["a", "b"]).collect()}
    for col, vals in (("a", a), ("b", bb)):
        srt = np.sort(vals)
        n = len(srt)
        ranks = np.flatnonzero(srt == approx[col]) + 1
        assert ranks.size and np.min(np.abs(ranks - (n + 1) / 2)) <= max(1, 0.001 * n)
