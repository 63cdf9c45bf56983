"""Repeatable pseudo-random keys for folds, holdouts and batch order.

``fold_hash(seed, id)`` is the first 15 hex digits of ``md5('<seed>:<id>')``
read as a base-16 integer (60 bits, so it fits a signed bigint).  It depends on
the row's id only, never on row order or partitioning, which is what makes a
split repeatable on any cluster layout.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HASH_BITS = 60


def fold_hash(seed, id_col: str | Column) -> Column:
    """Hash key of ``id_col`` under ``seed`` (an int or a column)."""
    ident = F.col(id_col) if isinstance(id_col, str) else id_col
    seed_col = seed if isinstance(seed, Column) else F.lit(str(seed))
    text = F.concat(seed_col.cast("string"), F.lit(":"), ident.cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 15), 16, 10).cast("bigint")


def fold_hash_sql(seed_sql: str, id_sql: str) -> str:
    """The same key in DuckDB SQL, for oracle queries."""
    return f"('0x' || substr(md5(({seed_sql})::varchar || ':' || ({id_sql})::varchar), 1, 15))::bigint"
