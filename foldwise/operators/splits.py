"""Split operators: folds, holdouts, nested splits and mini-batches.

Folds and holdouts come from cut keys and batches from the distributed global rank of
``foldwise.operators.ranking``, so no step gathers a table into one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldwise.operators.ranking import cut, kfold_by_hash, kfold_by_key, rank_by_hash, rank_by_key
from foldwise.session import join_rows


def kfold_shuffled(df: DataFrame, k: int, seed=42, id_col: str = "row_id", by: Sequence[str] = ()) -> DataFrame:
    if k < 2:
        raise ValueError("k must be at least 2")
    return kfold_by_hash(df, id_col, k, seed, by)


def kfold_contiguous(df: DataFrame, k: int, id_col: str = "row_id", by: Sequence[str] = ()) -> DataFrame:
    if k < 2:
        raise ValueError("k must be at least 2")
    return kfold_by_key(df, id_col, k, by)


def kfold_stratified(df: DataFrame, k: int, id_col: str = "row_id", label: str = "label",
                     by: Sequence[str] = ()) -> DataFrame:
    """Cut each class (ranked by id) into k consecutive folds."""
    if k < 2:
        raise ValueError("k must be at least 2")
    return kfold_by_key(df, id_col, k, list(by) + [label])


def holdout_split(df: DataFrame, test_size: float = 0.2, seed=42, id_col: str = "row_id",
                  by: Sequence[str] = (), test_name: str = "test", train_name: str = "train") -> DataFrame:
    """The first ``ceil(n * test_size)`` rows in hash order are held out."""
    if not 0 < test_size <= 1:
        raise ValueError("test_size must be above 0 and at most 1")
    halves = cut(df, id_col, lambda n: F.array(F.ceil(n * F.lit(test_size)).cast("long")), seed, by, "_half")
    return halves.withColumn("set_name", F.when(F.col("_half") == 0, test_name).otherwise(train_name)).drop("_half")


def nested_split(df: DataFrame, outer: int, inner: int, outer_seed=42, inner_seed=472,
                 id_col: str = "row_id") -> DataFrame:
    """For each outer fold o and inner fold i, mark every row 'test' (in o),
    'validation' (in inner fold i of o's training rows) or 'subtrain'."""
    folded = kfold_by_hash(df, id_col, outer, outer_seed, fold_col="_outer")
    copies = folded.withColumn("outer_fold", F.explode(F.sequence(F.lit(0), F.lit(outer - 1))))
    train = copies.filter(F.col("_outer") != F.col("outer_fold"))
    inner_folds = kfold_by_hash(train, id_col, inner, inner_seed, by=["outer_fold"], fold_col="_inner")
    marked = join_rows(copies, inner_folds.select(id_col, "outer_fold", "_inner"), [id_col, "outer_fold"], "left")
    out = marked.withColumn("inner_fold", F.explode(F.sequence(F.lit(0), F.lit(inner - 1))))
    set_name = (
        F.when(F.col("_outer") == F.col("outer_fold"), "test")
        .when(F.col("_inner") == F.col("inner_fold"), "validation")
        .otherwise("subtrain")
    )
    return out.withColumn("set_name", set_name).drop("_outer", "_inner")


def assign_batches(df: DataFrame, batch_size: int, epochs: Sequence[int] = (1,), shuffle: bool = True,
                   id_col: str = "row_id", by: Sequence[str] = ()) -> DataFrame:
    """Mini-batch number of every row in every epoch (``rank div batch_size``).

    Shuffled batches rank rows by the hash of ``epoch:id``, so each epoch has
    its own order; otherwise rows go in id order.  The last batch keeps the
    remainder.
    """
    per_epoch = df.withColumn("epoch", F.explode(F.array(*[F.lit(int(e)) for e in epochs])))
    keys = list(by) + ["epoch"]
    if shuffle:
        ranked = rank_by_hash(per_epoch, id_col, F.col("epoch"), keys, "_rank", "_n")
    else:
        ranked = rank_by_key(per_epoch, id_col, keys, "_rank", "_n")
    return ranked.withColumn("batch_id", F.floor(F.col("_rank") / batch_size).cast("int")).drop("_rank", "_n")



def bounded_rows(rows: DataFrame, by: Sequence[str], id_col: str, limit: int) -> DataFrame:
    """About ``limit`` rows of each ``by`` group, chosen by a hash of ``id_col``; all
    rows of a group that has no more.  The same ids are taken from every group of a size."""
    sizes = rows.groupBy(*by).agg(F.count(F.lit(1)).alias("_size"))
    place = F.pmod(F.xxhash64(F.lit("bounded"), F.col(id_col)), F.lit(1 << 30)) / F.lit(1 << 30)
    return rows.join(F.broadcast(sizes), list(by)).where(place < F.lit(limit) / F.col("_size")).drop("_size")
