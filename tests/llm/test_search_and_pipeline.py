"""The exact search against brute force, and the stages of the pipeline on the small tables."""
import numpy as np

import corpus_pipeline
from foldwise.llm import exact_search


def test_search_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(exact_search, "CANDIDATES", 40)
    monkeypatch.setattr(exact_search, "QUERIES", 3)
    random = np.random.default_rng(1)
    vectors = {i: (random.integers(-3, 4, 6) / 8).tolist() for i in range(150)}  # coarse, so scores tie
    odd = {200: None, 201: [0.5, None, 0.0], 202: [float("nan")] * 6, 203: [float("inf")] * 6, 204: []}
    rows = [(i, v, 7) for i, v in [*vectors.items(), *odd.items(), (3, vectors[3])]]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, score int")
    got = exact_search.top_k(table, table.where("vec_id % 50 = 0"), 5).collect()
    whole = {i: np.floor(256 * np.array(v)).astype(int) for i, v in vectors.items()} | {204: np.zeros(6, dtype=int)}
    expected = []
    for q in (0, 50, 100):
        best = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:5]
        expected += [(q, rank, i, -s) for rank, (s, i) in enumerate(best, 1)]
    assert sorted(tuple(r) for r in got) == sorted(expected)
    assert exact_search.top_k(table.limit(0), table.limit(0), 5).count() == 0


def test_pipeline_stages(spark, small, scratch):
    docs = spark.read.parquet(f"{small}/documents.parquet")
    columns, counts = docs.columns, [docs.count()]
    for position, (_, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        stage(spark, docs, small).write.parquet(f"{scratch}/{position}")
        docs = spark.read.parquet(f"{scratch}/{position}")
        assert docs.columns == columns
        counts.append(docs.count())
    assert counts[0] > counts[1] == counts[2] >= counts[3] == counts[4] > 0
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, small)
    assert packed.select("doc_id").distinct().count() == counts[-1]


def test_line_stage_cuts_long_passages_spread_over_sources(spark):
    # made-up passages for the test
    passage, rare = (" ".join(f"{name}{i}" for i in range(52)) for name in ("shared", "rare"))
    rows = [(i, f"own text {i}" + (f"\n{passage}" if i // 4 % 20 == 0 else "") + (f"\n{rare}" if i // 4 % 100 == 1 else ""),
             f"s{i % 4}", 0) for i in range(800)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, n_chars long")
    got = {r["doc_id"]: r for r in corpus_pipeline.cut_boilerplate(spark, docs, "").collect()}
    assert len(got) == 800 and all(r["n_chars"] == len(r["text"]) for r in got.values())
    assert not any(passage in r["text"] for r in got.values())  # on 5 percent of each source
    assert sum(rare in r["text"] for r in got.values()) == 8  # on 1 percent of each source
