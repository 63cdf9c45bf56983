"""Names the language of texts, first by family, then among the languages of that family.

Families are read off the labelled texts: each language is joined with the one whose profile
of letter groups is most like its own.  A linear support vector machine is trained for every
two families and for every two languages of a family, each as one group of a Spark job.  A
text goes to the family that wins most duels against the others, then to the language that
does so within the family.

A text is described by how often it holds each group of one to four bytes of UTF-8, hashed to
``WIDTH`` cells, over its whole length.  Case, digits, blanks and signs make no difference.

Texts that are null or hold no letter have no language: ``und``, with a score of 0.  The score
of others is the least certainty, from 0 to 1, of the duels of the chosen family and language.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldwise.functions.threads import single_threaded_blas
from foldwise.operators.splits import bounded_rows
from foldwise.session import materialize, ship_package

UNKNOWN = "und"
# Labelled texts that each side of a duel is trained on, at most (about).
SAMPLE = 500
WIDTH_BITS = 12
WIDTH = 1 << WIDTH_BITS
GROUPS = (1, 2, 3, 4)
# Texts and bytes that are described at once; a longer text is taken whole.
TEXTS, SLICE = 512, 1 << 20

# Penalty of the margins, passes over the rows, and how fast certainty grows with the margin.
PENALTY, PASSES, STEEPNESS = 10.0, 30, 4.0

LETTERS = np.full(256, 32, dtype=np.uint8)
LETTERS[128:] = np.arange(128, 256)
LETTERS[97:123] = LETTERS[65:91] = np.arange(97, 123)


def _described(texts: list[str]) -> np.ndarray:
    data = [text.lower().encode() for text in texts]
    sizes = np.array([len(x) + 1 for x in data])
    flat = LETTERS[np.frombuffer(b" ".join(data) + b" ", dtype=np.uint8)]
    row = np.repeat(np.arange(len(texts)), sizes)
    kept = np.ones(len(flat), dtype=bool)
    kept[1:] = (flat[1:] != 32) | (flat[:-1] != 32)  # one blank for a run of them
    flat, row = flat[kept].astype(np.uint32), row[kept]
    counts = np.zeros(len(texts) * WIDTH)
    group = np.zeros(len(flat), dtype=np.uint32)
    for size in GROUPS:
        group = (group[:len(flat) - size + 1] << np.uint32(8)) | flat[size - 1:]
        cell = (group * np.uint32(2654435761) + np.uint32(size * 40503) * group) >> np.uint32(32 - WIDTH_BITS)
        own = row[:len(cell)] == row[size - 1:]
        counts += np.bincount((row[:len(cell)] * WIDTH + cell)[own], minlength=len(counts))
    counts = counts.reshape(len(texts), WIDTH)
    return np.sqrt(counts / np.maximum(1, counts.sum(axis=1, keepdims=True)))


def described(texts: Iterable[str]) -> Iterator[np.ndarray]:
    """Rows of length 1 that describe the texts, for consecutive groups of texts."""
    part, size = [], 0
    for text in texts:
        part.append(text)
        size += len(text)
        if len(part) >= TEXTS or size >= SLICE:
            yield _described(part)
            part, size = [], 0
    if part:
        yield _described(part)


def separate(rows: np.ndarray, sides: np.ndarray) -> np.ndarray:
    """Weights, the last one for a constant, of the linear support vector machine that
    separates ``rows`` of side 1 from those of side -1 (squared hinge loss, dual coordinate
    descent in a fixed order)."""
    rows = np.column_stack([rows, np.ones(len(rows))])
    weights, dual = np.zeros(rows.shape[1]), np.zeros(len(rows))
    curve = np.einsum("ij,ij->i", rows, rows) + 0.5 / PENALTY
    order = np.random.default_rng(1)
    for _ in range(PASSES):
        for i in order.permutation(len(rows)):
            slope = sides[i] * (rows[i] @ weights) - 1 + dual[i] * 0.5 / PENALTY
            new = max(0.0, dual[i] - slope / curve[i])
            weights += (new - dual[i]) * sides[i] * rows[i]
            dual[i] = new
    return weights


def families_of(profiles: dict[str, np.ndarray]) -> list[list[str]]:
    """Groups of languages, each joined with the language whose profile is most like its own."""
    names = sorted(profiles)
    family = {name: {name} for name in names}
    for name in names:
        others = [x for x in names if x != name]
        if others:
            joined = family[name] | family[max(others, key=lambda x: float(profiles[x] @ profiles[name]))]
            family.update(dict.fromkeys(joined, joined))
    return sorted({tuple(sorted(group)) for group in family.values()})


@dataclass(frozen=True)
class LanguageModel:
    """Families of languages, and a row of weights for every duel.

    A duel is (family or -1, first, second): between two families, or between two languages
    of a family, by their places.
    """

    families: list[tuple[str, ...]]
    duels: list[tuple[int, int, int]]
    weights: np.ndarray

    def _winners(self, margins: np.ndarray, level: int, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Who wins the duels of ``level``, and the least margin of the winner."""
        own = np.full((len(margins), size, size), np.inf)
        for column, (where, one, other) in enumerate(self.duels):
            if where == level:
                own[:, one, other], own[:, other, one] = margins[:, column], -margins[:, column]
        wins = (own > 0).sum(axis=2) + np.tanh(own.min(axis=2, initial=np.inf)) / 4  # the second part breaks ties
        best = wins.argmax(axis=1)
        return best, own[np.arange(len(own)), best].min(axis=1)

    def predict(self, texts: Iterable[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Languages and scores of the texts, for consecutive groups of texts."""
        for rows in described(texts):
            margins = rows @ self.weights[:, :-1].T + self.weights[:, -1]
            family, margin = self._winners(margins, -1, len(self.families))
            names = np.empty(len(rows), dtype=object)
            for at in np.unique(family):
                own = np.flatnonzero(family == at)
                language, inner = self._winners(margins[own], at, len(self.families[at]))
                names[own] = np.array(self.families[at], dtype=object)[language]
                margin[own] = np.minimum(margin[own], inner)
            yield names, 1 / (1 + np.exp(-STEEPNESS * np.clip(margin, -100, 100)))


def has_letter(text: Column) -> Column:
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def learn_languages(labelled: DataFrame, key: str = "doc_id", text: str = "text", language: str = "lang",
                    sample: int = SAMPLE) -> LanguageModel:
    """Train on about ``sample`` texts a language, chosen by a hash of ``key``.

    Rows without a language or without a letter teach nothing.  Only the profile of each
    language and the weights of each duel come to the driver.
    """
    ship_package(labelled.sparkSession)
    rows = labelled.select(F.col(f"`{key}`").alias("key"), F.col(f"`{language}`").alias("name"),
                           F.col(f"`{text}`").alias("text")).where(F.col("name").isNotNull())
    rows = materialize(bounded_rows(rows, ["name"], "key", sample).where(has_letter(F.col("text"))))

    def profile(table: pa.Table) -> pa.Table:
        total = sum(part.sum(axis=0) for part in described(table.column("text").to_pylist()))
        return pa.table({"name": table.column("name")[:1], "profile": [total / np.linalg.norm(total)]})

    profiles = rows.groupBy("name").applyInArrow(profile, "name string, profile array<double>").collect()
    families = families_of({r["name"]: np.array(r["profile"]) for r in profiles})
    duels = [(-1, *pair) for pair in combinations(range(len(families)), 2)]
    duels += [(at, *pair) for at, names in enumerate(families) for pair in combinations(range(len(names)), 2)]
    if not duels:
        return LanguageModel(families, [], np.zeros((0, WIDTH + 1)))
    # Which language is on which side of which duel, and the share of its texts that takes part.
    sides = []
    for duel, (where, one, other) in enumerate(duels):
        for side, place in ((1, one), (-1, other)):
            names = families[place] if where < 0 else [families[where][place]]
            sides += [(duel, name, side, 1 / len(names)) for name in names]
    sides = labelled.sparkSession.createDataFrame(sides, "duel int, name string, side int, share double")
    drawn = F.pmod(F.xxhash64(F.lit("side"), "key"), F.lit(1 << 30)) / F.lit(1 << 30)
    taught = rows.join(F.broadcast(sides), "name").where(drawn < F.col("share")).select("duel", "side", "key", "text")

    def train(table: pa.Table) -> pa.Table:
        single_threaded_blas()
        table = table.sort_by([("key", "ascending"), ("side", "ascending")])
        weights = separate(np.concatenate(list(described(table.column("text").to_pylist()))),
                           table.column("side").to_numpy())
        return pa.table({"duel": table.column("duel")[:1], "weights": [weights]})

    weights = np.zeros((len(duels), WIDTH + 1))
    for row in taught.groupBy("duel").applyInArrow(train, "duel int, weights array<double>").collect():
        weights[row["duel"]] = row["weights"]
    return LanguageModel(families, duels, weights)


def predict_languages(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``; columns of these names are replaced."""
    ship_package(docs.sparkSession)

    @F.pandas_udf("lang_pred string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        single_threaded_blas()
        for batch in batches:
            names, scores = np.full(len(batch), UNKNOWN, dtype=object), np.zeros(len(batch))
            readable = np.flatnonzero(batch.notna().to_numpy())
            if len(readable) and model.families:
                found = list(model.predict(batch.iloc[readable]))
                names[readable], scores[readable] = (np.concatenate(x) for x in zip(*found))
            yield pd.DataFrame({"lang_pred": names, "score": scores})

    kept = [F.col(f"`{c}`") for c in docs.columns if c not in ("lang_pred", "score")]
    readable = F.when(has_letter(F.col(f"`{text}`")), F.col(f"`{text}`"))
    return docs.select(*kept, predict(readable).alias("score")).select(*kept, "score.*")
