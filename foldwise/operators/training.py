"""Training many small networks on Spark.

Rows carry a ``model`` key (a fold, an inner fold, a setting, or any mix),
so one Spark job advances every model of a search together.

``train`` fits each model in one task (``groupBy(model).applyInPandas``) by exact
sequential mini-batch steps through all epochs.  What a task holds is bounded by
``fit_rows``: that many training rows of a model are taken, chosen by a hash of
their ids, or all rows where there are fewer.  With ``all_rows`` every training row is
used instead: blocks of at most ``fit_rows`` rows descend side by side, and their weights
are averaged ``ROUNDS`` times on the way.  A model with one block takes plain steps.

Losses and predictions cover every row.  The weights after each epoch are kept, and the
rows of all sets are scored with them block by block.

Only parameter-sized values travel to the driver; rows never do.  Every fit
starts from fresh weights drawn from its spec's seed, so a lost task re-runs
to the same result.
"""

from __future__ import annotations

from dataclasses import replace

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldwise.operators import networks as N
from foldwise.operators.splits import bounded_rows
from foldwise.functions.threads import blas_threads, single_threaded_blas, task_threads
from foldwise.session import materialize, ship_package

# Training rows that one task holds.
FIT_ROWS = 100_000
# Times that the blocks of a model are averaged.
ROUNDS = 10
# Rows, and bytes of weights, that are scored together.
SCORED_ROWS, SCORED_WEIGHTS = 16_384, 1 << 26

HISTORY_SCHEMA = "model int, epoch int, set_name string, loss double"
_WEIGHTS = "model int, epoch int, n long, weights binary"


def _stack(series: pd.Series, d: int | None = None) -> np.ndarray:
    if len(series) == 0:
        return np.zeros((0, d or 0))
    return np.stack([np.asarray(v, dtype=np.float64) for v in series.to_numpy()])


def _number(spec: N.NetSpec) -> type:
    """Convolutions compute in single precision, so their weights are kept in it."""
    return np.float32 if isinstance(spec, N.ConvSpec) else np.float64


def _read_weights(spec: N.NetSpec, data: bytes) -> list[np.ndarray]:
    return N.unflatten(spec, np.frombuffer(data, dtype=_number(spec)).astype(np.float64))


class Trained:
    """Result of ``train``: fitted parameters per model and the loss history."""

    def __init__(self, specs: dict, params: dict, history: DataFrame):
        self.specs, self.params, self.history = specs, params, history


def _fit_kernel(specs: dict, epochs: dict, starts: dict, record: bool, threads: int = 1):
    """Steps through the ``epochs`` (first, last) of each model from its weights in ``starts``."""
    def kernel(pdf: pd.DataFrame) -> pd.DataFrame:
        blas_threads(threads)
        model = int(pdf["model"].iloc[0])
        spec, (first, last) = specs[model], epochs[model]
        pdf = pdf.sort_values("row_id", kind="stable")
        x, y, ids = _stack(pdf["features"]), pdf["label"].to_numpy(np.float64), pdf["row_id"].to_numpy(np.int64)
        params = [p.copy() for p in starts[model]] if model in starts else N.init_params(spec)
        state, kept = N.init_state(spec, params), []
        for epoch in range(first, last + 1):
            N.run_epochs(spec, params, state, x, y, ids, epoch, 1)
            if record or epoch == last:
                kept.append((model, epoch, len(y), N.flatten(params).astype(_number(spec)).tobytes()))
        return pd.DataFrame(kept, columns=["model", "epoch", "n", "weights"])

    return kernel


def _average_kernel(specs: dict):
    def kernel(pdf: pd.DataFrame) -> pd.DataFrame:
        number = _number(specs[int(pdf["model"].iloc[0])])
        weights = np.stack([np.frombuffer(w, dtype=number) for w in pdf["weights"]])
        mean = np.average(weights, axis=0, weights=pdf["n"]) if len(weights) > 1 else weights[0]
        return pdf.head(1).assign(n=pdf["n"].sum(), weights=[mean.astype(number).tobytes()])

    return kernel


def _loss_kernel(specs: dict):
    """Summed losses of a block of rows under every set of weights sent along."""
    def kernel(rows: pd.DataFrame, weights: pd.DataFrame) -> pd.DataFrame:
        single_threaded_blas()
        found = []
        sets = {name: (_stack(part["features"]), part["label"].to_numpy(np.float64))
                for name, part in rows.groupby("set_name")}
        for model, epoch, data in zip(weights["fit"], weights["epoch"], weights["weights"]):
            params = _read_weights(specs[model], data)
            for name, (x, y) in sets.items():
                with np.errstate(over="ignore", invalid="ignore"):
                    loss = N.loss_value(specs[model], N.forward_chunked(specs[model], params, x), y)
                found.append((model, epoch, name, loss * len(y), len(y)))
        return pd.DataFrame(found, columns=["model", "epoch", "set_name", "total", "n"])

    return kernel


def set_losses(rows: DataFrame, weights: DataFrame, specs: dict, data_of: dict) -> DataFrame:
    """Mean loss over all rows of every set after each epoch: ``model, epoch, set_name, loss``.

    ``weights`` has a row for each model and epoch.  Rows are dealt to blocks, and each block
    meets all weights of its models, in parts if these are large.
    """
    spark = rows.sparkSession
    size: dict[int, int] = {}
    for m, key in data_of.items():
        one = sum(int(np.prod(shape)) for shape in N.param_shapes(specs[m])) * np.dtype(_number(specs[m])).itemsize
        size[key] = size.get(key, 0) + one * specs[m].epochs
    parts = spark.createDataFrame([(k, -(-n // SCORED_WEIGHTS)) for k, n in size.items()], "model int, parts long")
    counts = rows.groupBy("model").agg(F.ceil(F.count("*") / F.lit(SCORED_ROWS)).alias("blocks")).join(parts, "model")
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))
    left = rows.join(F.broadcast(counts), "model").withColumn("block", F.expr("pmod(xxhash64(row_id), blocks)")) \
        .withColumn("part", every("parts")).select("model", "block", "part", "set_name", "features", "label")
    keys = spark.createDataFrame([(m, k) for m, k in data_of.items()], "fit int, model int")
    right = weights.withColumnRenamed("model", "fit").join(F.broadcast(keys), "fit").join(F.broadcast(counts), "model") \
        .withColumn("part", F.expr("pmod(xxhash64(fit, epoch), parts)")).withColumn("block", every("blocks")) \
        .select("model", "block", "part", "fit", "epoch", "weights")
    by = ["model", "block", "part"]
    sums = left.groupBy(*by).cogroup(right.groupBy(*by)).applyInPandas(
        _loss_kernel(specs), "model int, epoch int, set_name string, total double, n long")
    return sums.groupBy("model", "epoch", "set_name").agg((F.sum("total") / F.sum("n")).alias("loss"))


def train(rows: DataFrame, specs: dict, train_set: str = "train", record: bool = True,
          fit_rows: int = FIT_ROWS, data_of: dict | None = None, all_rows: bool = False) -> Trained:
    """Train one network per ``model`` key.

    ``rows``: ``model int, set_name string, row_id long, features
    array<double>, label double``; rows whose set is ``train_set`` are
    fitted, and with ``record`` the mean loss over all rows of every set is given for
    each epoch (``history``: ``model, epoch, set_name, loss``).  About ``fit_rows``
    training rows of a model are fitted, or all of them with ``all_rows``; the memory of
    optimisers other than plain descent then starts anew in each round.

    With ``data_of`` (model -> data key) the ``model`` column of ``rows``
    holds data keys instead, and every model trains on the rows of its key.
    """
    spark = rows.sparkSession
    ship_package(spark)
    data_of = {int(m): int(k) for m, k in (data_of or {m: m for m in specs}).items()}
    rows = rows.select("model", "set_name", "row_id", "features", F.col("label").cast("double"))
    rows = materialize(rows) if record or all_rows else rows
    fitted = rows.where(F.col("set_name") == train_set)
    if all_rows:
        sizes = fitted.groupBy("model").agg(F.ceil(F.count("*") / F.lit(fit_rows)).alias("blocks"))
        fitted = fitted.join(F.broadcast(sizes), "model").withColumn("block", F.expr("pmod(xxhash64(row_id), blocks)"))
    else:
        fitted = bounded_rows(fitted, ["model"], "row_id", fit_rows).withColumn("block", F.lit(0))
    pairs = spark.createDataFrame(list(data_of.items()), "_m int, model int")
    fitted = fitted.join(F.broadcast(pairs), "model").drop("model").withColumnRenamed("_m", "model")
    rounds = ROUNDS if all_rows else 1
    weights, params = None, {}
    for turn in range(rounds):
        epochs = {m: (s.epochs * turn // rounds + 1, s.epochs * (turn + 1) // rounds) for m, s in specs.items()}
        kernel = _fit_kernel(specs, epochs, params, record, task_threads(spark, len(specs)))
        out = fitted.groupBy("model", "block").applyInPandas(kernel, _WEIGHTS)
        if all_rows:
            out = out.groupBy("model", "epoch").applyInPandas(_average_kernel(specs), _WEIGHTS)
        out = out.persist()
        weights = out if weights is None else weights.unionByName(out)
        last = F.max_by("weights", "epoch").alias("weights")
        params |= {r["model"]: _read_weights(specs[r["model"]], r["weights"])
                   for r in out.groupBy("model").agg(last).collect()}
    missing = set(specs) - set(params)
    if missing:
        raise ValueError(f"models without training rows: {sorted(missing)}")
    history = set_losses(rows, weights, specs, data_of).persist() if record else spark.createDataFrame([], HISTORY_SCHEMA)
    return Trained(specs, params, history)


def _predict_kernel(specs: dict, params: dict):
    def kernel(batches):
        single_threaded_blas()
        for pdf in batches:
            outs = []
            for model, part in pdf.groupby("model"):
                spec = specs[int(model)]
                x = _stack(part["features"], spec.layers[0])
                with np.errstate(over="ignore", invalid="ignore"):
                    out = N.forward_chunked(spec, params[int(model)], x)
                outs.append(pd.DataFrame({"model": int(model), "row_id": part["row_id"].to_numpy(np.int64),
                                          "output": list(out)}))
            if outs:
                yield pd.concat(outs, ignore_index=True)

    return kernel


def predict(rows: DataFrame, trained: Trained) -> DataFrame:
    """Raw network outputs for ``model, row_id, features`` rows with the
    fitted parameters (shipped to the tasks with the function):
    ``model, row_id, output array<double>``."""
    ship_package(rows.sparkSession)
    schema = "model int, row_id long, output array<double>"
    return rows.select("model", "row_id", "features").mapInPandas(
        _predict_kernel(trained.specs, trained.params), schema
    )


def with_epochs(spec: N.NetSpec, epochs: int) -> N.NetSpec:
    return replace(spec, epochs=int(epochs))
