from pyspark.sql import functions as F

from foldwise.operators import splits
from foldwise.operators.ranking import fold_of_rank, global_rank, kfold_by_hash, kfold_by_key, rank_by_hash, rank_by_key
from foldwise.session import join_rows


def test_fold_sizes_follow_the_longer_first_rule(spark):
    df = spark.range(10).withColumnRenamed("id", "row_id")
    sizes = sorted(r["count"] for r in kfold_by_hash(df, "row_id", 3).groupBy("fold_id").count().collect())
    assert sizes == [3, 3, 4]
    by_fold = {r["fold_id"]: r["count"] for r in kfold_by_key(df, "row_id", 3).groupBy("fold_id").count().collect()}
    assert by_fold == {0: 4, 1: 3, 2: 3}


def test_contiguous_folds_are_consecutive_ids(spark):
    df = spark.range(100, 110).withColumnRenamed("id", "row_id")
    got = {r["row_id"]: r["fold_id"] for r in kfold_by_key(df, "row_id", 3).collect()}
    assert [got[i] for i in range(100, 110)] == [0, 0, 0, 0, 1, 1, 1, 2, 2, 2]


def test_assignment_does_not_depend_on_partitioning(spark):
    df = spark.range(0, 5000, 7).withColumnRenamed("id", "row_id")
    a = {r["row_id"]: r["fold_id"] for r in kfold_by_hash(df.repartition(1), "row_id", 5).collect()}
    b = {r["row_id"]: r["fold_id"] for r in kfold_by_hash(df.repartition(13), "row_id", 5).collect()}
    assert a == b


def test_hash_rank_matches_a_plain_sort(spark):
    import hashlib

    ids = list(range(1, 400, 3))
    df = spark.createDataFrame([(i,) for i in ids], "row_id long")
    ranked = {r["row_id"]: r["rank"] for r in rank_by_hash(df, "row_id", 42).collect()}

    def h(i):
        return int(hashlib.md5(f"42:{i}".encode()).hexdigest()[:15], 16)

    expected = {i: r for r, i in enumerate(sorted(ids, key=lambda i: (h(i), i)))}
    assert ranked == expected


def test_known_hash_value(spark):
    from foldwise.functions.hashing import fold_hash

    row = spark.range(1).select(fold_hash(42, F.lit(7)).alias("h")).first()
    assert row["h"] == 378345120718761312


def test_stratified_folds_keep_class_shares(spark):
    rows = [(i, float(i % 3 == 0)) for i in range(90)]
    df = spark.createDataFrame(rows, "row_id long, label double")
    out = splits.kfold_stratified(df, 5)
    counts = {(r["fold_id"], r["label"]): r["count"] for r in out.groupBy("fold_id", "label").count().collect()}
    assert all(counts[(f, 1.0)] == 6 and counts[(f, 0.0)] == 12 for f in range(5))


def test_holdout_takes_the_ceiling(spark):
    df = spark.range(11).withColumnRenamed("id", "row_id")
    held = splits.holdout_split(df, 0.2, 42).filter(F.col("set_name") == "test").count()
    assert held == 3


def test_fold_of_rank_with_fewer_rows_than_folds(spark):
    df = spark.createDataFrame([(0, 2), (1, 2)], "r long, n long")
    got = [r["f"] for r in df.select(fold_of_rank(F.col("r"), F.col("n"), 3).alias("f")).collect()]
    assert got == [0, 1]


def test_nested_split_marks_each_row_nine_times(spark):
    df = spark.range(30).withColumnRenamed("id", "row_id")
    out = splits.nested_split(df, 3, 3)
    assert out.count() == 270
    per = out.groupBy("outer_fold", "inner_fold", "set_name").count().collect()
    tests = {(r["outer_fold"], r["inner_fold"]): r["count"] for r in per if r["set_name"] == "test"}
    assert set(tests.values()) == {10}
    vals = [r["count"] for r in per if r["set_name"] == "validation"]
    assert sorted(set(vals)) == [6, 7]


def test_batches_keep_the_short_last_batch(spark):
    df = spark.range(10).withColumnRenamed("id", "row_id")
    out = splits.assign_batches(df, 4, epochs=[1, 2])
    sizes = sorted(r["count"] for r in out.filter("epoch = 1").groupBy("batch_id").count().collect())
    assert sizes == [2, 4, 4]
    e1 = {r["row_id"]: r["batch_id"] for r in out.filter("epoch = 1").collect()}
    e2 = {r["row_id"]: r["batch_id"] for r in out.filter("epoch = 2").collect()}
    assert e1 != e2


def test_contiguous_folds_with_huge_id_gaps(spark):
    ids = [1, 2, 3, 10 ** 12, 10 ** 12 + 1, 5 * 10 ** 17, 5 * 10 ** 17 + 3]
    df = spark.createDataFrame([(i,) for i in ids], "row_id long")
    got = {r["row_id"]: r["fold_id"] for r in kfold_by_key(df, "row_id", 3).collect()}
    assert [got[i] for i in ids] == [0, 0, 0, 1, 1, 2, 2]


def test_parameter_grid_product_within_and_union_across_families(spark):
    from foldwise.operators.selection import param_grid

    grid = param_grid(spark, sgd={"lr": [1e-4, 1e-3], "momentum": [0.1, 0.5]}, adam={"lr": [1e-3], "beta1": [0.9]})
    rows = grid.orderBy("param_id").collect()
    assert [r["param_id"] for r in rows] == [1, 2, 3, 4, 5]
    assert [(r["family"], r["lr"], r["momentum"]) for r in rows[:4]] == [
        ("sgd", 1e-4, 0.1), ("sgd", 1e-4, 0.5), ("sgd", 1e-3, 0.1), ("sgd", 1e-3, 0.5)]
    assert rows[4]["family"] == "adam" and rows[4]["momentum"] is None and rows[4]["beta1"] == 0.9


def test_clustered_ids_are_spread_over_many_buckets(spark):
    from foldwise.operators.ranking import rank_by_key

    # two tight clusters of ids very far apart
    ids = list(range(1, 301)) + list(range(10 ** 17, 10 ** 17 + 300))
    df = spark.createDataFrame([(i,) for i in ids], "row_id long")
    ranked = {r["row_id"]: r["rank"] for r in rank_by_key(df, "row_id").collect()}
    assert [ranked[i] for i in ids] == list(range(600))


def test_bounded_rows_take_small_groups_whole(spark):
    from foldwise.operators.splits import bounded_rows

    rows = spark.range(5000).selectExpr("id AS row_id", "CASE WHEN id < 300 THEN 'small' ELSE 'large' END AS part")
    got = {r["part"]: r["count"] for r in bounded_rows(rows, ["part"], "row_id", 500).groupBy("part").count().collect()}
    assert got["small"] == 300 and 400 < got["large"] < 600


def test_folds_by_cut_keys_match_ranks(spark):
    ids = [i * i % 7919 for i in range(1, 700)] + [10**15, -(10**12)]
    rows = [(i, g, "wide") for i in sorted(set(ids)) for g in ("a", "b", None) if g != "b" or i % 50 == 0] + [(1, "c", "wide")]
    df = spark.createDataFrame(rows, "row_id long, g string, payload string")
    for k in (2, 5, 40):
        for by in ([], ["g"]):
            source = df if by else df.where("g = 'a'")
            for folds, ranks in ((kfold_by_hash(source, "row_id", k, 7, by), rank_by_hash(source, "row_id", 7, by)),
                                 (kfold_by_key(source, "row_id", k, by), rank_by_key(source, "row_id", by))):
                expected = ranks.select("row_id", "g", fold_of_rank(F.col("rank"), F.col("n_rows"), k).alias("fold_id"))
                got = folds.select("row_id", "g", "fold_id")
                assert sorted(map(tuple, got.collect())) == sorted(map(tuple, expected.collect()))


def test_wide_columns_are_not_shuffled_for_folds(spark):
    df = spark.range(5_000).selectExpr("id AS row_id", "id % 3 AS g", "repeat('x', 100) AS payload")
    for folds in (kfold_by_hash(df, "row_id", 3, 1, ["g"]), kfold_by_key(df, "row_id", 3), kfold_by_key(df, "row_id", 3, ["g"])):
        plan = folds._jdf.queryExecution().executedPlan().toString()
        assert "Window" not in plan and "hashpartitioning" not in plan and "payload" in plan


def test_repeated_ids_share_a_fold_and_empty_tables_stay_empty(spark):
    df = spark.createDataFrame([(i // 3,) for i in range(30)], "row_id long")
    pairs = {(r["row_id"], r["fold_id"]) for r in kfold_by_hash(df, "row_id", 4).collect()}
    assert len(pairs) == 10
    assert kfold_by_hash(df.limit(0), "row_id", 4).count() == 0 == kfold_by_key(df.limit(0), "row_id", 4).count()


def test_tables_of_rows_are_not_sent_through_the_driver(spark):
    rows = spark.range(1_000).selectExpr("id AS row_id", "id % 3 AS g")
    pairs = join_rows(rows, rows.selectExpr("row_id", "g", "row_id * 2 AS twice"), ["g", "row_id"])
    for df in (pairs, rank_by_hash(rows, "row_id", 1, ["g"]), rank_by_key(rows, "row_id", ["g"])):
        assert df.count() == 1_000
        assert "SortMergeJoin" in df._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" not in pairs._jdf.queryExecution().executedPlan().toString()


def test_rows_ranked_in_one_task_are_bounded(spark):
    rows = spark.range(20_000).selectExpr("id AS row_id")
    ranked = global_rank(rows, ["row_id"], F.expr("row_id div 10"), task_rows=1_000)
    assert ranked.where("rank <> row_id").count() == 0
    held = ranked.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
    assert held < 2_000
