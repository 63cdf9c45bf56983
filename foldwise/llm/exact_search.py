"""Exact top-k search by inner product, term at a time.

Vectors are quantised to integers.  A block of candidates is stored by term: for
each dimension, the positions with a non-zero weight and those weights.  A query
walks through its own non-zero terms and adds weight times posting to a dense array
of scores, one per candidate.  The best of each block are selected by partition and
merged per query.

Vectors that are null or hold a null or non-finite component take no part.  A row
never finds rows of its own id; ties go to the smaller id.  Rows that repeat id and
vector count once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from foldwise.session import materialize, ship_package

SCALE = 256
# Rows of a candidate and of a query block; each pair of blocks is one unit of work.
CANDIDATES, QUERIES = 16_384, 4_096
# Queries whose score arrays are held at once.
ROWS_AT_ONCE = 256

HITS = "query_id long, vec_id long, score long"


def quantised(vectors: DataFrame, key: str, vector: str) -> DataFrame:
    """(id, terms) of the rows that can take part, repeated rows once."""
    values = F.transform(F.col(f"`{vector}`"), lambda x: x.cast("double"))
    whole = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return vectors.where(F.col(f"`{vector}`").isNotNull() & whole & F.col(f"`{key}`").isNotNull()).select(
        F.col(f"`{key}`").cast("long").alias("id"),
        F.transform(values, lambda x: F.floor(x * SCALE).cast("long")).alias("terms")).distinct()


def matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Ids and terms as arrays; shorter vectors are filled up with zeros."""
    terms = table.column("terms").combine_chunks()
    lengths = terms.value_lengths().to_numpy(zero_copy_only=False)
    rows = np.zeros((len(terms), lengths.max(initial=0)), dtype=np.int64)
    rows[np.arange(rows.shape[1]) < lengths[:, None]] = terms.flatten().to_numpy()
    return table.column("id").to_numpy(), rows


def best_of_block(queries: tuple, candidates: tuple, k: int) -> Iterator[tuple[np.ndarray, ...]]:
    """The k best candidates of the block for each query, as arrays of (query, id, score)."""
    ids, weights = candidates
    order = np.argsort(ids, kind="stable")  # so that ties are found in the order of ids
    ids, weights = ids[order], weights[order]
    postings = [(at, weights[at, term]) for term in range(weights.shape[1]) for at in [np.flatnonzero(weights[:, term])]]
    for first in range(0, len(queries[0]), ROWS_AT_ONCE):
        names, rows = (x[first:first + ROWS_AT_ONCE] for x in queries)
        scores = np.zeros((len(ids), len(names)), dtype=np.int64)
        for term, (at, posting) in enumerate(postings[:rows.shape[1]]):
            asked = np.flatnonzero(rows[:, term])
            if len(asked) == len(names) and len(at) == len(ids):
                scores += posting[:, None] * rows[:, term]
            elif len(asked) and len(at):
                scores[np.ix_(at, asked)] += posting[:, None] * rows[asked, term]
        for column, name in enumerate(names):
            own = scores[:, column]
            allowed = np.flatnonzero(ids != name)
            if len(allowed) > k:
                limit = np.partition(own[allowed], len(allowed) - k)[len(allowed) - k]
                above = allowed[own[allowed] > limit]
                allowed = np.concatenate([above, allowed[own[allowed] == limit][:k - len(above)]])
            yield np.full(len(allowed), name), ids[allowed], own[allowed]


def top_k(vectors: DataFrame, queries: DataFrame, k: int, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` highest scores of each query.

    Both sides are cut into blocks by a hash of the id and every pair of blocks is
    compared, so a row is sent once for each block of the other side.
    """
    ship_package(vectors.sparkSession)
    rows, asked = materialize(quantised(vectors, key, vector)), materialize(quantised(queries, key, vector))
    row_blocks, query_blocks = (-(-df.count() // most) or 1 for df, most in ((rows, CANDIDATES), (asked, QUERIES)))
    own = lambda n: F.pmod(F.xxhash64("id"), F.lit(n))
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))
    left = asked.select("id", "terms", own(query_blocks).alias("q"), every(row_blocks).alias("c"))
    right = rows.select("id", "terms", own(row_blocks).alias("c"), every(query_blocks).alias("q"))

    def search(wanted: pa.Table, block: pa.Table) -> pa.Table:
        found = list(best_of_block(matrix(wanted), matrix(block), k)) if len(wanted) and len(block) else []
        columns = [np.concatenate(x) for x in zip(*found)] or [np.array([], dtype=np.int64)] * 3
        return pa.table(dict(zip(("query_id", "vec_id", "score"), columns)))

    hits = left.groupBy("q", "c").cogroup(right.groupBy("q", "c")).applyInArrow(search, HITS)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return hits.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
