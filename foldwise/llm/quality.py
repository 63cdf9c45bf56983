"""Document quality rules: fixed limits plus robust outliers per language and source.

Every document gets a vector of transformed text statistics.  For each
(language, source) group a minimum-covariance-determinant estimate is searched
by concentration steps: keep the most central share of the group, re-estimate
mean and covariance from it, repeat.  Several starts are refined side by side, and the
one whose covariance has the least determinant is taken.  Documents whose Mahalanobis distance from
that estimate exceeds a chi-squared limit are rejected.  Everything is built-in
DataFrame functions; groups are only ever aggregated, never gathered.

Nulls and edge cases: a null or blank text has no words and fails the fixed
limits; null languages and sources form groups of their own; a group with fewer
than ``MIN_GROUP`` usable documents is judged by the estimate of its whole language,
and only by the fixed limits if that has too few as well.  Repeated rows are judged row by row.
"""

from __future__ import annotations

import math
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldwise.session import materialize

# Words end at these characters: space, tab, line feed, vertical tab, form feed, return.
BLANKS = " \t\n\x0b\f\r"
SYMBOLS = "[#*$%&|<>]"
WINDOW = 5

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20

FEATURES = ["word_length", "symbol_share", "line_repeats", "word_repeats"]
# Standard deviation below which differences in a feature are not told apart.  Shares
# are zero for most documents, so their central part has no spread of its own.
SPREAD_FLOOR = {"word_length": 0.05, "symbol_share": 0.1, "line_repeats": 0.15, "word_repeats": 0.15}
CENTRAL_SHARE = 0.75
STEPS = 3
# Starts from disjoint random parts of a group, besides the one from its medians.
RANDOM_STARTS = 3
MIN_GROUP = 20
TAIL = 1e-6


def words_of(text: Column) -> Column:
    """The words of ``text`` as an array; null and blank texts have none."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(BLANKS))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, "[ \\x09-\\x0D]+"))


def _next(column: Column) -> Column:
    """The array without its first element."""
    return F.slice(column, 2, F.greatest(F.size(column), F.lit(1)))


def _repeated_words(windows: Column) -> Column:
    """Words covered by windows whose hash occurs at least twice.

    Sorting (hash, position) pairs puts equal windows side by side; the start
    positions found that way, in order, cover ``WINDOW`` words each less overlap.
    """
    ranked = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    starts = F.sort_array(F.array_distinct(F.flatten(F.filter(
        F.zip_with(ranked, _next(ranked), lambda a, b: F.when(a.h == b.h, F.array(a.i, b.i))),
        lambda pair: pair.isNotNull()))))
    covered = F.zip_with(starts, _next(starts), lambda a, b: F.least(F.lit(WINDOW), F.coalesce(b - a, F.lit(WINDOW))))
    return F.aggregate(covered, F.lit(0), lambda total, n: total + n)


def with_statistics(docs: DataFrame, text: str = "text", name: str = "stats") -> DataFrame:
    """``docs`` with one struct column ``name``: n_words, word_chars, n_symbols,
    n_dup_lines, n_repeat_words and base_failed.

    Write the result before filtering on it: a filter is pushed below the
    projections here and would split the text again for every word.
    """
    every = [F.col(f"row.`{c}`").alias(c) for c in docs.columns if c != name]
    body = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
                       F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("body"))
    body = body.select("row", "body", words_of(F.col("body")).alias("words"),
                       F.filter(F.split("body", "\n"), lambda x: F.btrim(x, F.lit(BLANKS)) != "").alias("lines"))
    # Windows cut short by the end of the text have fewer words, so they repeat nothing.
    body = body.select("row", "body", "words", "lines", F.transform("words", lambda word, i: F.xxhash64(
        word, *[F.get(F.col("words"), i + k) for k in range(1, WINDOW)])).alias("windows"))
    body = body.select(
        "row", F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("body", F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.when(F.size(F.array_distinct("windows")) < F.size("windows"), _repeated_words(F.col("windows")))
        .otherwise(0).cast("long").alias("n_repeat_words"))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    return body.select(*every, F.struct(
        "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", failed.alias("base_failed")).alias(name))


def features(stats: str = "stats") -> dict[str, Column]:
    """The transformed statistics; none depends on the length of the document."""
    n = F.greatest(F.col(f"{stats}.n_words"), F.lit(1)).cast("double")
    return {
        # Smoothed by 50 words of 5 characters, as the mean of a few words says little.
        "word_length": F.log1p((F.col(f"{stats}.word_chars") + 250) / (n + 50)),
        "symbol_share": F.log1p(F.col(f"{stats}.n_symbols") / n),
        "line_repeats": F.log1p(10 * F.col(f"{stats}.n_dup_lines") / n),
        "word_repeats": F.log1p(F.col(f"{stats}.n_repeat_words") / n),
    }


def chi_squared_share(limit: float, dof: int) -> float:
    """P(X <= limit) for an even number of degrees of freedom."""
    half = limit / 2
    return 1 - math.exp(-half) * sum(half**k / math.factorial(k) for k in range(dof // 2))


def chi_squared_limit(share: float, dof: int) -> float:
    low, high = 0.0, 1000.0
    for _ in range(200):
        middle = (low + high) / 2
        low, high = (middle, high) if chi_squared_share(middle, dof) < share else (low, middle)
    return high


def _estimate(central: DataFrame, scale: float) -> DataFrame:
    """Mean, inverse Cholesky factor and half the log-determinant of the covariance, and
    the documents, of each group and start."""
    pairs = list(combinations_with_replacement(range(len(FEATURES)), 2))
    out = central.groupBy("group", "start").agg(
        F.count("*").alias("n"), *[F.avg(x).alias(f"m{i}") for i, x in enumerate(FEATURES)],
        *[F.avg(F.col(FEATURES[i]) * F.col(FEATURES[j])).alias(f"c{j}{i}") for i, j in pairs])
    for i, j in pairs:
        floor = SPREAD_FLOOR[FEATURES[i]] ** 2 if i == j else 0.0
        spread = scale * (F.col(f"c{j}{i}") - F.col(f"m{i}") * F.col(f"m{j}"))
        out = out.withColumn(f"c{j}{i}", (F.greatest(spread, F.lit(0.0)) if i == j else spread) + floor)
    size = len(FEATURES)
    for j in range(size):
        for i in range(j, size):
            rest = F.col(f"c{i}{j}") - sum((F.col(f"l{i}{k}") * F.col(f"l{j}{k}") for k in range(j)), F.lit(0.0))
            out = out.withColumn(f"l{i}{j}", F.sqrt(rest) if i == j else rest / F.col(f"l{j}{j}"))
    for j in range(size):
        for i in range(j, size):
            rest = F.lit(1.0 if i == j else 0.0) - sum(
                (F.col(f"l{i}{k}") * F.col(f"v{k}{j}") for k in range(j, i)), F.lit(0.0))
            out = out.withColumn(f"v{i}{j}", rest / F.col(f"l{i}{i}"))
    return out.select("group", "start", "n", sum(F.log(f"l{i}{i}") for i in range(size)).alias("spread"),
                      F.array(*[f"m{i}" for i in range(size)]).alias("center"),
                      F.array(*[F.array(*[F.col(f"v{i}{j}") for j in range(i + 1)]) for i in range(size)])
                      .alias("whitening"))


def squared_distance(columns: dict[str, Column]) -> Column:
    """Squared Mahalanobis distance from ``center`` under ``whitening``."""
    away = [columns[x] - F.col("center")[i] for i, x in enumerate(FEATURES)]
    total = F.lit(0.0)
    for i in range(len(FEATURES)):
        part = sum((F.col("whitening")[i][j] * away[j] for j in range(i + 1)), F.lit(0.0))
        total = total + part * part
    return total


def _groups() -> list[Column]:
    """Names of a document's own group and of that of its language; nulls have a name too."""
    return [F.to_json(F.struct("lang", "source")), F.concat(F.lit("all "), F.to_json(F.struct("lang")))]


def fit_groups(points: DataFrame) -> DataFrame:
    """From the ``points`` that pass the fixed limits: (group, center, whitening).

    Quantiles come from mergeable sketches and moments from partial sums, so a group of any
    size is summarised where its rows lie.
    """
    points = points.where("not base_failed").select(*FEATURES, F.explode(F.array(*_groups())).alias("group"))
    dof = len(FEATURES)
    limit = chi_squared_limit(CENTRAL_SHARE, dof)
    scale = CENTRAL_SHARE / chi_squared_share(limit, dof + 2)
    floors = F.array(*[F.array(*[F.lit(1 / SPREAD_FLOOR[x] if i == j else 0.0) for j in range(i + 1)])
                       for i, x in enumerate(FEATURES)])
    model = points.groupBy("group").agg(
        F.array(*[F.percentile_approx(x, 0.5, 1000) for x in FEATURES]).alias("center")).select(
        "group", F.lit(0).alias("start"), "center", floors.alias("whitening"))
    parts = points.withColumn("start", (1 + F.pmod(F.xxhash64(*FEATURES), F.lit(RANDOM_STARTS))).cast("int"))
    model = materialize(model.unionByName(_estimate(parts, 1.0).drop("n", "spread")))
    distance = squared_distance({x: F.col(x) for x in FEATURES})
    for _ in range(STEPS):
        ranked = points.join(model, "group").select("group", "start", *FEATURES, distance.alias("distance"))
        edge = ranked.groupBy("group", "start").agg(F.percentile_approx("distance", CENTRAL_SHARE, 1000).alias("edge"))
        model = materialize(_estimate(ranked.join(edge, ["group", "start"]).where("distance <= edge"), scale))
    best = F.min_by(F.struct("center", "whitening"), F.struct("spread", "start")).alias("best")
    return materialize(model.where(F.col("n") >= MIN_GROUP * CENTRAL_SHARE).groupBy("group").agg(best).select(
        "group", "best.center", "best.whitening"))


def judge(docs: DataFrame, model: DataFrame, stats: str = "stats", verdict: str = "kept") -> DataFrame:
    """``docs`` (with lang, source and ``stats``) plus a boolean column ``verdict``."""
    columns = [F.col(f"row.`{c}`").alias(c) for c in docs.columns if c != verdict]
    own, language = _groups()
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), own.alias("group"),
                       language.alias("language"),
                       F.struct(*[v.alias(k) for k, v in features(stats).items()]).alias("point"))
    far = squared_distance({x: F.col(f"point.{x}") for x in FEATURES}) > chi_squared_limit(1 - TAIL, len(FEATURES))
    wider = model.select(F.col("group").alias("language"), F.struct("center", "whitening").alias("wider"))
    joined = rows.join(model, "group", "left").join(wider, "language", "left").select(
        "row", "point", *[F.coalesce(x, f"wider.{x}").alias(x) for x in ("center", "whitening")])
    # One expression over both sides of the join, so that no part of it moves below the join.
    return joined.select(
        *columns, F.when(F.coalesce(far, F.lit(False)), False).otherwise(~F.col(f"row.{stats}.base_failed"))
        .alias(verdict))


def points_of(with_stats: DataFrame, stats: str = "stats") -> DataFrame:
    """Language, source, features and ``base_failed`` of each document."""
    return with_stats.select("lang", "source", f"{stats}.base_failed",
                             *[v.alias(k) for k, v in features(stats).items()])


def quality_report(docs: DataFrame, doc_id: str = "doc_id") -> DataFrame:
    """One row per document: its statistics, ``base_failed`` and ``kept``."""
    stats = materialize(with_statistics(docs.select(F.col(doc_id).alias("doc_id"), "text", "lang", "source"))
                        .select("doc_id", "lang", "source", "stats"))
    return judge(stats, fit_groups(points_of(stats))).select("doc_id", "stats.*", "kept")


def keep_good(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that pass, with their columns unchanged.

    The statistics are computed once to fit the groups and once more to filter,
    which costs less than carrying whole texts through a join on a row key.
    """
    slim = docs.select("text", "lang", "source")
    model = fit_groups(materialize(points_of(with_statistics(slim))))
    # A name that no column of the documents has.
    stats, verdict = (max(docs.columns, key=len) + x for x in ("_stats", "_kept"))
    judged = judge(with_statistics(docs, name=stats), model, stats=stats, verdict=verdict)
    return judged.where(F.col(f"`{verdict}`")).select(*[F.col(f"`{c}`") for c in docs.columns])
