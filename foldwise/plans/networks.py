"""Network jobs: binary, regression and multiclass networks under
cross-validation, and searches over epochs, depth and optimiser settings.

Every fold (and every setting) is one ``model`` key, so a whole search is
one training job.  Scalers are fitted on each fold's training rows; test rows
are scored after training and never reach a fit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from foldwise.operators import features as feat
from foldwise.operators import training as TR
from foldwise.operators.affine import train_regressors
from foldwise.operators.baselines import featureless_class_by_fold
from foldwise.operators.grids import BinaryNetworks, Family, FittedFamily, NeighborMeans, NeighborVotes, search_grid
from foldwise.operators.networks import NetSpec
from foldwise.operators.ranking import kfold_by_hash
from foldwise.operators.selection import best_epoch, best_flag
from foldwise.operators.splits import holdout_split
from foldwise.plans.datasets import (
    SPAM_ROWS_SQL, airfoil_labelled, digits_labelled, distance_sql, fold_sql, spam_feature_columns, spam_labelled,
)
from foldwise.plans.neighbors import WEIGHTED_SQL
from foldwise.session import join_rows, materialize
from foldwise.sources.tables import read_table

SEED = 42


OPTIMIZER_STEPS = 50


def optimizer_spec(setting: Row, d: int, fold: int) -> NetSpec:
    """A full-batch d-100-100-1 network with a stored optimiser setting."""
    return NetSpec(layers=(d, 100, 100, 1), loss="bce", optimizer="adam" if setting["opt_name"] == "adam" else "sgd",
                   lr=setting["lr"], momentum=setting["momentum"] or 0.0, beta1=setting["beta1"] or 0.9,
                   beta2=setting["beta2"] or 0.999, batch_size=None, epochs=OPTIMIZER_STEPS, seed=SEED + fold)


def depth_spec(setting: Row, d: int, fold: int) -> NetSpec:
    """The width-10 network with a stored number of hidden layers."""
    return fixed_width_spec(d, setting["hidden_layers"], SEED + fold, lr=setting["lr"],
                            batch_size=setting["batch_size"], epochs=setting["max_epochs"])


def budget_spec(setting: Row, d: int, fold: int) -> NetSpec:
    """The network of ``mlp_binary`` with a stored number of epochs."""
    return mlp_spec(d, SEED + fold, epochs=setting["max_epochs"])


def spam_folds(spark: SparkSession, folder: str, k: int = 3) -> tuple[DataFrame, int]:
    cols = spam_feature_columns(spark, folder)
    return materialize(kfold_by_hash(spam_labelled(spark, folder, cols), "row_id", k, SEED)), len(cols)


def fold_models(scaled: DataFrame, train_name: str = "train", other_name: str = "test") -> DataFrame:
    """Training rows of each fold as ``model = fold_id`` rows for the trainer."""
    return scaled.select(
        F.col("fold_id").cast("int").alias("model"),
        F.when(F.col("set_name") == "train", train_name).otherwise(other_name).alias("set_name"),
        "row_id", "features", "label",
    )


def binary_predictions(scaled: DataFrame, specs: dict, record: bool = False) -> DataFrame:
    """Train one binary network per fold on its training rows; predict its
    test rows: ``fold_id, row_id, label, prediction`` (logit above 0)."""
    rows = materialize(fold_models(scaled))
    trained = TR.train(rows.filter(F.col("set_name") == "train"), specs, record=record)
    test = rows.filter(F.col("set_name") == "test")
    out = join_rows(TR.predict(test, trained), test.select("model", "row_id", "label"), ["model", "row_id"])
    return out.select(
        F.col("model").alias("fold_id"), "row_id", "label",
        F.when(F.col("output")[0] > 0, 1.0).otherwise(0.0).alias("prediction"),
    )


def mlp_spec(d: int, seed: int, **kw) -> NetSpec:
    base = dict(layers=(d, 64, 32, 1), loss="bce", lr=0.03, batch_size=32, epochs=20, seed=seed)
    base.update(kw)
    return NetSpec(**base)


def fixed_width_spec(d: int, hidden_layers: int, seed: int, **kw) -> NetSpec:
    """d -> 10 without activation, ``hidden_layers`` x (10 -> 10, ReLU), 10 -> 1."""
    layers = (d, 10) + (10,) * hidden_layers + (1,)
    relu = (False,) + (True,) * hidden_layers
    base = dict(layers=layers, relu=relu, loss="bce", lr=0.01, batch_size=64, epochs=20, seed=seed)
    base.update(kw)
    return NetSpec(**base)


def mlp_binary(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out spam predictions of a d-64-32-1 ReLU network trained by plain
    mini-batch SGD per fold (fresh seeded weights per fold)."""
    folded, d = spam_folds(spark, folder)
    scaled = feat.standardize_by_fold(folded, d, 3)
    return binary_predictions(scaled, {f: mlp_spec(d, SEED + f) for f in range(3)})


def mlp_fixed_width(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out spam predictions of the width-10 network with 3 hidden layers."""
    folded, d = spam_folds(spark, folder)
    scaled = feat.standardize_by_fold(folded, d, 3)
    return binary_predictions(scaled, {f: fixed_width_spec(d, 3, SEED + f) for f in range(3)})


def mlp_with_optimizer(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out spam predictions of a d-100-100-1 network trained full-batch by
    Adam for 100 steps per fold."""
    folded, d = spam_folds(spark, folder)
    scaled = feat.standardize_by_fold(folded, d, 3)
    specs = {f: NetSpec(layers=(d, 100, 100, 1), loss="bce", optimizer="adam", lr=0.001, batch_size=None,
                        epochs=100, seed=SEED + f) for f in range(3)}
    return binary_predictions(scaled, specs)


# Who fits the settings of each family of the stored grid.
GRID_FAMILIES: dict[str, Family] = {
    "knn_classifier": NeighborVotes(),
    "knn_regressor": NeighborMeans(),
    "optimizer": BinaryNetworks(optimizer_spec, ["opt_name", "lr"]),
    "depth": BinaryNetworks(depth_spec, ["hidden_layers", "max_epochs", "batch_size", "lr"]),
    "epoch_budget": BinaryNetworks(budget_spec, ["max_epochs"]),
}


def regression_predictions(scaled: DataFrame, specs: dict) -> DataFrame:
    rows = materialize(fold_models(scaled))
    trained = train_regressors(rows.filter(F.col("set_name") == "train"), specs, record=False)
    test = rows.filter(F.col("set_name") == "test")
    out = join_rows(TR.predict(test, trained), test.select("model", "row_id", "label"), ["model", "row_id"])
    return out.select(F.col("model").alias("fold_id"), "row_id", "label", F.col("output")[0].alias("prediction"))


def linear_sgd(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out airfoil predictions (scaled units) of one affine layer fitted
    by mini-batch SGD on squared loss per fold."""
    folded = kfold_by_hash(airfoil_labelled(spark, folder), "row_id", 3, SEED)
    scaled = feat.standardize_by_fold(folded, 5, 3, scale_label=True)
    specs = {f: NetSpec(layers=(5, 1), loss="mse", lr=1e-4, batch_size=10, epochs=200, seed=SEED + f)
             for f in range(3)}
    return regression_predictions(scaled, specs)


def mlp_regressor(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out airfoil predictions (scaled units) of a d-100-10-1 ReLU network
    trained on squared error per fold."""
    folded = kfold_by_hash(airfoil_labelled(spark, folder), "row_id", 3, SEED)
    scaled = feat.standardize_by_fold(folded, 5, 3, scale_label=True)
    specs = {f: NetSpec(layers=(5, 100, 10, 1), loss="mse", lr=1e-4, batch_size=10, epochs=200, seed=SEED + f)
             for f in range(3)}
    return regression_predictions(scaled, specs)


def digit_network(train: DataFrame) -> tuple[TR.Trained, float]:
    """A 256-100-10 softmax network trained on labelled scans, as model 0, and the smallest
    label, by which labels are shifted."""
    shift = train.agg(F.min("label")).first()[0]
    rows = train.select(F.lit(0).alias("model"), F.lit("train").alias("set_name"), "row_id", "features",
                        (F.col("label") - F.lit(shift)).alias("label"))
    spec = NetSpec(layers=(256, 100, 10), loss="softmax", lr=0.01, batch_size=64, epochs=20, seed=SEED)
    return TR.train(rows, {0: spec}, record=False), shift


def mlp_multiclass(spark: SparkSession, folder: str) -> DataFrame:
    """Ten-class predictions for test scans from a 256-100-10 softmax network
    trained on the training scans (labels shifted once so the smallest is 0)."""
    trained, shift = digit_network(digits_labelled(spark, folder, "train"))
    test = digits_labelled(spark, folder, "test")
    out = TR.predict(test.select(F.lit(0).alias("model"), "row_id", "features"), trained)
    pred = F.array_position(F.col("output"), F.array_max("output")) - 1 + F.lit(shift)
    return join_rows(out, test.select("row_id", "label"), "row_id").select(
        "row_id", "label", pred.cast("double").alias("prediction")
    )


def _validation_history(scaled: DataFrame, specs: dict) -> DataFrame:
    """Train each fold's model on its training rows, logging the whole
    validation-fold loss after every epoch."""
    rows = fold_models(scaled, "train", "validation")
    return TR.train(rows, specs, record=True).history


def tune_epoch_budget(spark: SparkSession, folder: str) -> DataFrame:
    """Epoch budget (10, 20 or 30) by validation loss averaged over all epochs
    up to the budget and all 3 folds; one run to the largest budget serves all."""
    settings = read_table(spark, folder, "param_settings").filter(F.col("family") == "epoch_budget").select(
        "param_id", "max_epochs")
    # a budget without an epoch count cannot be scored; it is reported with a null score
    budgets = [(r["param_id"], r["max_epochs"]) for r in settings.collect() if r["max_epochs"]]
    top = max(b for _, b in budgets)
    folded, d = spam_folds(spark, folder)
    scaled = materialize(feat.standardize_by_fold(folded, d, 3))
    hist = _validation_history(scaled, {f: mlp_spec(d, SEED + f, epochs=top) for f in range(3)})
    grid = F.array(*[F.struct(F.lit(p).alias("param_id"), F.lit(b).alias("max_epochs")) for p, b in budgets])
    # every validation loss counts toward each budget that includes its epoch
    val = hist.filter(F.col("set_name") == "validation").withColumn(
        "_b", F.explode(F.filter(grid, lambda b: b["max_epochs"] >= F.col("epoch"))))
    scored = val.groupBy(F.col("_b.param_id").alias("param_id")).agg(F.avg("loss").alias("score"))
    out = settings.join(scored, "param_id", "left")
    return out.withColumn("is_best", best_flag("score", [], ["max_epochs", "param_id"]))


def epochs_of_least_loss(folded: DataFrame, d: int, epochs: int = 30) -> tuple[DataFrame, int]:
    """The epoch of least validation loss of each of 3 folds (``model, best_epoch, best_loss``)
    and their mean, rounded half to even, for the network of ``mlp_binary``."""
    scaled = feat.standardize_by_fold(folded, d, 3)
    hist = _validation_history(scaled, {f: mlp_spec(d, SEED + f, epochs=epochs) for f in range(3)})
    best = best_epoch(hist.filter(F.col("set_name") == "validation"), ["model"]).persist()
    return best, int(best.agg(F.bround(F.avg("best_epoch"), 0)).first()[0])


def tune_epochs_kfold(spark: SparkSession, folder: str) -> DataFrame:
    """Best validation epoch of each fold (30 epochs) and the refit epoch
    count: their mean rounded half to even."""
    return fit_epochs_kfold(spark, folder)[0]


def fit_epochs_kfold(spark: SparkSession, folder: str) -> tuple[DataFrame, TR.Trained]:
    """The table of ``tune_epochs_kfold`` and the network refitted on all rows from
    fresh weights, as model 0 for ``operators.training.predict``."""
    folded, d = spam_folds(spark, folder)
    best, chosen = epochs_of_least_loss(folded, d)
    all_rows = feat.standardize_by_fold(folded.withColumn("fold_id", F.lit(-1)), d, 1).select(
        F.lit(0).alias("model"), F.lit("train").alias("set_name"), "row_id", "features", "label"
    )
    refit = TR.train(all_rows, {0: mlp_spec(d, SEED, epochs=max(chosen, 1))}, record=False)
    return best.select(F.col("model").alias("fold_id"), F.col("best_epoch").cast("int"), "best_loss",
                       F.lit(chosen).cast("int").alias("chosen_epochs")), refit


def tune_epochs_holdout(spark: SparkSession, folder: str) -> DataFrame:
    """Subtrain and validation loss of a d-10-10-1 network over 100 epochs on
    an 80/20 split; ``is_best`` marks the validation epoch of least loss."""
    return fit_epochs_holdout(spark, folder)[0]


def fit_epochs_holdout(spark: SparkSession, folder: str) -> tuple[DataFrame, TR.Trained]:
    """The table of ``tune_epochs_holdout`` and the network refitted on all rows for the
    best epoch count, as model 0 for ``operators.training.predict``."""
    cols = spam_feature_columns(spark, folder)
    d = len(cols)
    rows = holdout_split(spam_labelled(spark, folder, cols), 0.2, SEED, test_name="validation",
                         train_name="subtrain")
    stats = feat.feature_stats(rows.filter(F.col("set_name") == "subtrain"), d)
    scaled = feat.apply_scaling(rows, stats).select(F.lit(0).alias("model"), "set_name", "row_id", "features",
                                                    "label")
    spec = NetSpec(layers=(d, 10, 10, 1), loss="bce", lr=0.01, batch_size=32, epochs=100, seed=SEED)
    hist = TR.train(scaled, {0: spec}, train_set="subtrain", record=True).history.persist()
    flagged = hist.withColumn(
        "is_best", best_flag(F.when(F.col("set_name") == "validation", F.col("loss")), [],
                             [F.col("set_name").desc(), "epoch"]) & (F.col("set_name") == "validation")
    )
    best = flagged.filter("is_best").first()
    refit_rows = feat.standardize_by_fold(rows.withColumn("fold_id", F.lit(-1)), d, 1).select(
        F.lit(0).alias("model"), F.lit("train").alias("set_name"), "row_id", "features", "label"
    )
    refit = TR.train(refit_rows, {0: TR.with_epochs(spec, best["epoch"] if best else spec.epochs)}, record=False)
    return flagged.select(F.col("epoch").cast("int"), "set_name", "loss", "is_best"), refit


def tune_depth(spark: SparkSession, folder: str) -> DataFrame:
    """Hidden-layer count of the width-10 network by 2-fold validation loss
    after the last epoch, every depth and fold trained in one job."""
    settings = read_table(spark, folder, "param_settings").filter(F.col("family") == "depth")
    needed = ("hidden_layers", "max_epochs", "batch_size", "lr")
    grid = [g for g in settings.collect() if all(g[c] is not None for c in needed)]
    folded, d = spam_folds(spark, folder, 2)
    scaled = materialize(feat.standardize_by_fold(folded, d, 2))
    specs, keys = {}, {}
    for g in grid:
        for f in range(2):
            m = len(keys)
            keys[m] = (g["param_id"], g["hidden_layers"], f)
            specs[m] = depth_spec(g, d, f)
    rows = fold_models(scaled, "train", "validation")
    hist = TR.train(rows, specs, record=True, data_of={m: k[2] for m, k in keys.items()}).history
    last = {m: s.epochs for m, s in specs.items()}
    key_df = spark.createDataFrame([(m, *keys[m], last[m]) for m in keys],
                                   "model int, param_id int, hidden_layers int, fold int, last int")
    final = hist.join(F.broadcast(key_df), "model").filter(
        (F.col("set_name") == "validation") & (F.col("epoch") == F.col("last"))
    )
    scores = final.groupBy("param_id").agg(F.avg("loss").alias("mean_validation_loss"))
    out = settings.select("param_id", "hidden_layers").join(scores, "param_id", "left")
    return out.withColumn("is_best", best_flag("mean_validation_loss", [], ["hidden_layers", "param_id"]))


def tune_optimizer(spark: SparkSession, folder: str) -> DataFrame:
    """Fifteen momentum-SGD and Adam settings scored on their own by 3-fold
    final validation loss of a full-batch d-100-100-1 network (50 steps)."""
    grid = read_table(spark, folder, "param_settings").filter(F.col("family") == "optimizer")
    settings = [g for g in grid.collect() if g["lr"] is not None and g["opt_name"] in ("sgd", "adam")]
    folded, d = spam_folds(spark, folder)
    scaled = materialize(feat.standardize_by_fold(folded, d, 3))
    specs, keys = {}, {}
    base = fold_models(scaled, "train", "validation")
    pieces = []
    for g in settings:
        for f in range(3):
            m = len(keys)
            keys[m] = (g["param_id"], f)
            specs[m] = optimizer_spec(g, d, f)
            pieces.append((m, f))
    hist = TR.train(base, specs, record=True, data_of=dict(pieces)).history
    key_df = spark.createDataFrame([(m, p, f) for m, (p, f) in keys.items()], "model int, param_id int, fold int")
    final = hist.filter((F.col("set_name") == "validation") & (F.col("epoch") == OPTIMIZER_STEPS)).join(
        F.broadcast(key_df), "model")
    scores = final.groupBy("param_id").agg(F.avg("loss").alias("mean_validation_loss"))
    out = grid.join(scores, "param_id", "left").select("param_id", "opt_name", "lr", "momentum", "beta1", "beta2",
                                                       "mean_validation_loss")
    return out.withColumn("is_best", best_flag("mean_validation_loss", [], ["param_id"]))


def grid_search_report(spark: SparkSession, folder: str) -> DataFrame:
    """Spam accuracy of every setting of the stored grid, whatever kind of model it belongs to,
    on 3 folds; ``is_best`` marks each kind's best setting."""
    return fit_stored_grid(spark, folder)[0]


def fit_stored_grid(spark: SparkSession, folder: str,
                    families: dict[str, Family] = GRID_FAMILIES) -> tuple[DataFrame, dict[str, FittedFamily]]:
    """The table of ``grid_search_report`` and, by family, its best setting refitted on all
    rows as fold 0."""
    folded, d = spam_folds(spark, folder)
    whole = feat.standardize_by_fold(folded.withColumn("fold_id", F.lit(-1)), d, 1)
    report, models = search_grid(feat.standardize_by_fold(folded, d, 3), whole,
                                 read_table(spark, folder, "param_settings"), families)
    return report.select("param_id", "family", F.col("fold_id").alias("validation_fold"), "accuracy", "is_best"), models


# What grid_search_report finds for neighbour settings.
NEIGHBOR_GRID_SQL = f"""
WITH {SPAM_ROWS_SQL},
folded AS (SELECT *, {fold_sql(str(SEED), 3)} AS fold_id FROM spam_rows),
long AS (SELECT row_id, fold_id, label, unnest(features) AS x, generate_subscripts(features, 1) AS i FROM folded),
scale AS (SELECT f.f, i, avg(x) AS m, CASE WHEN stddev_pop(x) = 0 THEN 1 ELSE stddev_pop(x) END AS s
          FROM long, range(3) f(f) WHERE fold_id <> f.f GROUP BY ALL),
scaled AS (SELECT f, row_id, any_value(fold_id) AS fold_id, any_value(label) AS label, list((x - m) / s ORDER BY i) AS features
           FROM long JOIN scale USING (i) GROUP BY f, row_id),
nb AS (SELECT * FROM (
  SELECT q.f, q.row_id AS query_id, q.label, c.label AS neighbor_label, {distance_sql('q.features', 'c.features')} AS distance,
         row_number() OVER (PARTITION BY q.row_id ORDER BY {distance_sql('q.features', 'c.features')}, c.row_id) AS rank
  FROM scaled q JOIN scaled c ON q.f = c.f AND q.fold_id = q.f AND c.fold_id <> c.f) WHERE rank <= 20),
votes AS (SELECT param_id, family, f, query_id, any_value(label) AS label,
                 arg_min(neighbor_label, (-n, neighbor_label)) AS prediction
          FROM (SELECT param_id, family, f, query_id, neighbor_label, any_value(label) AS label, count(*) AS n
                FROM nb JOIN param_settings ON rank <= n_neighbors WHERE family = 'knn_classifier' GROUP BY ALL)
          GROUP BY ALL),
means AS (SELECT param_id, family, f, query_id, any_value(label) AS label, round_even(
                 CASE WHEN any_value(weights) = 'uniform' THEN avg(neighbor_label) ELSE {WEIGHTED_SQL} END, 0) AS prediction
          FROM nb JOIN param_settings ON rank <= n_neighbors WHERE family = 'knn_regressor' GROUP BY ALL),
scores AS (SELECT param_id, family, f, avg((prediction = label)::INT::DOUBLE) AS accuracy
           FROM (SELECT * FROM votes UNION ALL SELECT * FROM means) GROUP BY ALL),
best AS (SELECT param_id, row_number() OVER (PARTITION BY family ORDER BY round(avg(accuracy), 9) DESC, param_id) = 1 AS is_best
         FROM scores GROUP BY param_id, family)
SELECT param_id, family, f::INTEGER AS validation_fold, accuracy, is_best FROM scores JOIN best USING (param_id)
"""


def multiclass_mlp_cv(spark: SparkSession, folder: str) -> DataFrame:
    """Per-fold test accuracy of a ten-class softmax network (epochs chosen
    by 3 inner folds of each training fold) against the featureless baseline."""
    digits = materialize(kfold_by_hash(digits_labelled(spark, folder, "train"), "row_id", 3, SEED))
    fl = featureless_class_by_fold(digits)
    fl_acc = digits.join(F.broadcast(fl), "fold_id").groupBy("fold_id").agg(
        F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("accuracy")
    ).withColumn("algorithm", F.lit("featureless"))
    copies = digits.withColumn("outer", F.explode(F.sequence(F.lit(0), F.lit(2)))).filter(
        F.col("outer") != F.col("fold_id"))
    inner = kfold_by_hash(copies, "row_id", 3, 472, by=["outer"], fold_col="inner_fold")
    inner_rows = inner.withColumn("_i", F.explode(F.sequence(F.lit(0), F.lit(2)))).select(
        (F.col("outer") * 3 + F.col("_i")).cast("int").alias("model"),
        F.when(F.col("inner_fold") == F.col("_i"), "validation").otherwise("train").alias("set_name"),
        "row_id", "features", "label",
    )
    spec = NetSpec(layers=(256, 100, 10), loss="softmax", lr=0.01, batch_size=64, epochs=50, seed=SEED)
    hist = TR.train(inner_rows, {m: spec for m in range(9)}, record=True).history
    best = best_epoch(hist.filter(F.col("set_name") == "validation"), ["model"])
    refit_epochs = best.groupBy((F.floor(F.col("model") / 3)).alias("outer")).agg(
        F.bround(F.avg("best_epoch"), 0).alias("e")).collect()
    specs = {int(r["outer"]): TR.with_epochs(spec, max(int(r["e"]), 1)) for r in refit_epochs}
    refit_rows = copies.select(F.col("outer").cast("int").alias("model"), F.lit("train").alias("set_name"),
                               "row_id", "features", "label")
    trained = TR.train(refit_rows, specs, record=False)
    test = digits.select(F.col("fold_id").cast("int").alias("model"), "row_id", "features", "label")
    out = join_rows(TR.predict(test, trained), test.select("model", "row_id", "label"), ["model", "row_id"])
    pred = (F.array_position(F.col("output"), F.array_max("output")) - 1).cast("double")
    mlp_acc = out.groupBy(F.col("model").alias("fold_id")).agg(
        F.avg((pred == F.col("label")).cast("double")).alias("accuracy")
    ).withColumn("algorithm", F.lit("mlp"))
    return fl_acc.unionByName(mlp_acc).select(F.col("fold_id").cast("int"), "algorithm", "accuracy")
