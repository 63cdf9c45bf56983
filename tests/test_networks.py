import numpy as np
from pyspark.sql import functions as F
from foldwise.operators import networks as N
from foldwise.operators import training as TR


def _numeric_grad(spec, params, x, y, k, idx, eps=1e-6):
    flat = params[k].ravel()
    old = flat[idx]
    flat[idx] = old + eps
    fp = N.loss_value(spec, N.forward(spec, params, x), y)
    flat[idx] = old - eps
    fm = N.loss_value(spec, N.forward(spec, params, x), y)
    flat[idx] = old
    return (fp - fm) / (2 * eps)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    specs = [N.NetSpec(layers=(4, 5, 3, 1), loss="bce", seed=1),
             N.NetSpec(layers=(4, 6, 3), loss="softmax", seed=2),
             N.NetSpec(layers=(4, 5, 5, 1), relu=(False, True), loss="mse", seed=3)]
    for spec in specs:
        params = N.init_params(spec)
        x = rng.normal(size=(6, 16 if isinstance(spec, N.ConvSpec) else 4))
        y = rng.integers(0, 3 if spec.loss == "softmax" else 2, size=6).astype(float)
        _, grads = N.gradients(spec, params, x, y)
        for k in range(len(params)):
            for idx in range(min(params[k].size, 4)):
                assert abs(_numeric_grad(spec, params, x, y, k, idx) - grads[k].ravel()[idx]) < 1e-6


def test_conv_gradients_match_finite_differences_in_single_precision():
    rng = np.random.default_rng(1)
    spec = N.conv_spec(4, 4, channels=(1, 2, 3), hidden=5, loss="bce", seed=4)
    params = N.init_params(spec)
    x = rng.normal(size=(6, 16))
    y = np.array([0, 1, 0, 1, 1, 0], dtype=float)
    _, grads = N.gradients(spec, params, x, y)
    for k in range(len(params)):
        for idx in range(min(params[k].size, 3)):
            num = _numeric_grad(spec, params, x, y, k, idx, eps=1e-3)
            assert abs(num - grads[k].ravel()[idx]) < 1e-4 + 1e-2 * abs(num)


def test_training_equals_a_sequential_loop(spark):
    rng = np.random.default_rng(5)
    x = rng.normal(size=(50, 3))
    y = (x[:, 0] > 0).astype(float)
    spec = N.NetSpec(layers=(3, 4, 1), loss="bce", lr=0.1, batch_size=8, epochs=3, seed=9)
    rows = spark.createDataFrame([(0, "train", i, x[i].tolist(), float(y[i])) for i in range(50)],
                                 "model int, set_name string, row_id long, features array<double>, label double")
    trained = TR.train(rows.repartition(4), {0: spec}, record=False)
    params = N.init_params(spec)
    state = N.init_state(spec, params)
    N.run_epochs(spec, params, state, x, y, np.arange(50), 1, 3)
    for a, b in zip(trained.params[0], params):
        assert np.allclose(a, b, atol=1e-12)


def test_a_bounded_share_of_the_rows_still_learns(spark):
    # made-up learnable data for the test: the label is the sign of the first feature
    rng = np.random.default_rng(6)
    x = rng.normal(size=(600, 4))
    y = (x[:, 0] > 0).astype(float)
    rows = spark.createDataFrame(
        [(0, "train" if i < 500 else "test", i, x[i].tolist(), float(y[i])) for i in range(600)],
        "model int, set_name string, row_id long, features array<double>, label double")
    spec = N.NetSpec(layers=(4, 8, 1), loss="bce", lr=0.1, batch_size=16, epochs=5, seed=2)
    trained = TR.train(rows.filter("set_name = 'train'"), {0: spec}, record=True, fit_rows=250)
    pred = TR.predict(rows.filter("set_name = 'test'"), trained).join(rows.select("row_id", "label"), "row_id")
    acc = pred.select(F.avg(((F.col("output")[0] > 0).cast("double") == F.col("label")).cast("double"))).first()[0]
    assert acc > 0.85
    assert trained.history.count() == 5


def test_settings_share_rows_by_data_key(spark):
    # made-up data for the test; two settings trained on the rows of one key
    rng = np.random.default_rng(8)
    x = rng.normal(size=(80, 3))
    y = (x[:, 1] > 0).astype(float)
    rows = spark.createDataFrame([(0, "train", i, x[i].tolist(), float(y[i])) for i in range(80)],
                                 "model int, set_name string, row_id long, features array<double>, label double")
    specs = {5: N.NetSpec(layers=(3, 4, 1), loss="bce", lr=0.1, batch_size=8, epochs=2, seed=1),
             6: N.NetSpec(layers=(3, 4, 1), loss="bce", optimizer="adam", lr=0.01, batch_size=8, epochs=2, seed=2)}
    trained = TR.train(rows, specs, record=True, data_of={5: 0, 6: 0})
    for m in specs:
        params = N.init_params(specs[m])
        state = N.init_state(specs[m], params)
        N.run_epochs(specs[m], params, state, x, y, np.arange(80), 1, 2)
        for a, b in zip(trained.params[m], params):
            assert np.allclose(a, b, atol=1e-12)
    assert trained.history.count() == 4


def small_rows(spark, rng, n, held_out):
    # made-up data for the test
    x = rng.normal(size=(n, 3))
    y = x @ [1.0, -2.0, 0.5] + np.abs(x[:, 0])
    rows = spark.createDataFrame([(0, "validation" if i >= n - held_out else "train", i, x[i].tolist(), float(y[i]))
                                  for i in range(n)],
                                 "model int, set_name string, row_id long, features array<double>, label double")
    return x, y, rows


def test_losses_cover_all_rows_whatever_is_fitted(spark, monkeypatch):
    monkeypatch.setattr(TR, "SCORED_ROWS", 70)
    monkeypatch.setattr(TR, "SCORED_WEIGHTS", 300)
    x, y, rows = small_rows(spark, np.random.default_rng(7), 300, 120)
    spec = N.NetSpec(layers=(3, 4, 1), loss="mse", lr=0.02, batch_size=8, epochs=3, seed=9)
    specs = {4: spec, 5: TR.with_epochs(spec, 2)}
    trained = TR.train(rows, specs, fit_rows=60, data_of={4: 0, 5: 0})
    chosen = TR.bounded_rows(rows.where("set_name = 'train'"), ["model"], "row_id", 60).select("row_id").collect()
    ids = np.array(sorted(r["row_id"] for r in chosen))
    assert 30 < len(ids) < 100
    params, expected = N.init_params(spec), {}
    for epoch in (1, 2, 3):
        N.run_epochs(spec, params, N.init_state(spec, params), x[ids], y[ids], ids, epoch, 1)
        for name, part in (("train", slice(0, 180)), ("validation", slice(180, None))):
            loss = N.loss_value(spec, N.forward(spec, params, x[part]), y[part])
            expected |= {(m, epoch, name): loss for m in specs if epoch <= specs[m].epochs}
    got = {(r["model"], r["epoch"], r["set_name"]): r["loss"] for r in trained.history.collect()}
    assert got.keys() == expected.keys() and all(np.isclose(got[k], expected[k]) for k in got)


def test_regressions_descend_over_all_rows(spark, monkeypatch):
    x, y, rows = small_rows(spark, np.random.default_rng(8), 200, 0)
    spec = N.NetSpec(layers=(3, 6, 1), loss="mse", lr=0.02, batch_size=8, epochs=12, seed=3)
    ids = np.arange(200)
    single = N.init_params(spec)
    N.run_epochs(spec, single, N.init_state(spec, single), x, y, ids, 1, 12)
    one_block = TR.train(rows, {0: spec}, record=False, all_rows=True).params[0]
    assert all(np.allclose(a, b, atol=1e-12) for a, b in zip(one_block, single))
    # four blocks, averaged in each round by their number of rows
    blocks = {r["row_id"]: r["b"] for r in rows.selectExpr("row_id", "pmod(xxhash64(row_id), 4) b").collect()}
    members = [np.array([i for i in ids if blocks[i] == b]) for b in range(4)]
    mean = N.flatten(N.init_params(spec))
    monkeypatch.setattr(TR, "ROUNDS", 3)
    for first in (1, 5, 9):
        ends = []
        for own in members:
            params = N.unflatten(spec, mean)
            N.run_epochs(spec, params, N.init_state(spec, params), x[own], y[own], own, first, 4)
            ends.append(N.flatten(params))
        mean = np.average(ends, axis=0, weights=[len(own) for own in members])
    several = TR.train(rows.repartition(3), {0: spec}, record=True, fit_rows=50, all_rows=True)
    assert np.allclose(N.flatten(several.params[0]), mean, atol=1e-12)
    assert several.history.count() == 12
