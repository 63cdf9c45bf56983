"""Finds every stretch of text that repeats itself word by word, such as a looping scrape
or a model that got stuck, and cuts it back to its first round.

A run is a stretch of words with smallest period q that holds at least ``TIMES`` periods and
that no neighbouring word extends.  Periods below ``FIRST_SCALE`` are found by comparing each
word with the one q places before it.  Longer ones are found scale by scale, for periods from
t to 2t - 1 with t = 4, 8, 16 and so on:

* Every t words in a row have a hash.  A position is selected if its hash, or that of the
  position t words on, is the least among the t + 1 hashes between them.  The choice depends
  on the next 2t words alone, so equal contexts are selected alike wherever they stand.
* Inside regions with a period of t / 4 or less, hashes would be selected everywhere or
  nowhere.  Such regions are already known as runs of a smaller scale and take no part.
* Any other stretch of 3t - 1 words holds a selected position.  So a run of a period of this
  scale holds one with room for the same context a period later, and the nearest two equal
  contexts are just the period apart.  Each such pair is extended, word by word, in both ways.

Null and blank texts have no words and no runs.  Words are separated by space and the control
characters 9 to 13 and compared exactly, in upper and lower case.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldwise.llm.words import BASE, mix
from foldwise.session import ship_package

# Least number of periods and of words in a run.
TIMES, LEAST_WORDS = 4, 6
FIRST_SCALE = 4
# Bytes of text that are searched at once; a longer text is taken whole.
SLICE = 1 << 20

NO_NAME = np.uint64(2**64 - 1)
RUNS = "array<struct<start:long,length:long,period:long>>"


def _direct_runs(words: np.ndarray, period: int) -> np.ndarray:
    """(start, length, period) of all stretches that keep a small ``period``."""
    same = np.zeros(max(0, len(words) - period) + 2, dtype=np.int8)
    same[1:-1] = words[period:] == words[:-period]
    first, last = np.flatnonzero(np.diff(same)).reshape(-1, 2).T
    length = last - first + period
    return np.stack([first, length, np.full(len(first), period)], axis=1)[length >= TIMES * period]


def _matching(words: np.ndarray, at: int, period: int, step: int) -> int:
    """How many places in a row, from ``at`` on in direction ``step``, equal the word a period later."""
    found, size = 0, 64
    while True:
        low, high = (at + found, at + found + size) if step > 0 else (at - found - size + 1, at - found + 1)
        low, high = max(0, low), min(high, len(words) - period)
        if low >= high:
            return found
        differs = np.flatnonzero((words[low:high] != words[low + period:high + period])[::step])
        if len(differs):
            return found + int(differs[0])
        found, size = found + high - low, size * 2


def _extended(words: np.ndarray, starts: np.ndarray, periods: np.ndarray) -> np.ndarray:
    """The stretches that hold the proposed pairs (a start and its period), each once."""
    found, end, last = [], -1, 0
    for at in np.lexsort((starts, periods)):
        start, period = int(starts[at]), int(periods[at])
        if period == last and start + period < end:
            continue  # inside the stretch found before
        first = start - _matching(words, start - 1, period, -1)
        end, last = start + _matching(words, start, period, 1) + period, period
        if end - first >= TIMES * period:
            found.append((first, end - first, period))
    return np.array(found, dtype=np.int64).reshape(-1, 3)


def _selected(names: np.ndarray, quiet: np.ndarray, scale: int) -> np.ndarray:
    """Positions whose name, or that ``scale`` places on, is the least from one to the other."""
    names = np.where(quiet, NO_NAME, names)
    least, width = names, 1
    while width < scale:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    least = np.minimum(least[:-1], names[scale:])
    return np.flatnonzero((least != NO_NAME) & ((least == names[:-scale]) | (least == names[scale:])))


def find_runs(words: np.ndarray, longest: int) -> np.ndarray:
    """All runs of ``words`` as rows (start, length, period) by start, then period.

    ``words`` holds a number for each word, and between two texts one that occurs nowhere
    else; ``longest`` is the number of words of the longest text.
    """
    runs = np.concatenate([_direct_runs(words, q) for q in range(1, FIRST_SCALE)])
    names, width, scale = mix(words.astype(np.uint64) * np.uint64(BASE) + np.uint64(1)), 1, FIRST_SCALE
    while TIMES * scale <= longest:
        while width <= scale:  # names of twice as many words
            previous, names = names, mix(names[:-width] * np.uint64(3) + mix(names[width:]))
            width *= 2
        start, length, period = runs[(runs[:, 2] <= scale // 4) & (runs[:, 1] >= scale)].T
        border = np.zeros(len(previous) + 1, dtype=np.int32)
        np.add.at(border, start, 1)
        np.add.at(border, start + length - scale + 1, -1)
        at = _selected(previous, np.cumsum(border[:-1]) > 0, scale)
        contexts = names[at]
        order = np.argsort(contexts, kind="stable")
        one, next_one = at[order[:-1]], at[order[1:]]
        apart = next_one - one
        pairs = (contexts[order[:-1]] == contexts[order[1:]]) & (apart >= scale) & (apart < 2 * scale)
        runs = np.concatenate([runs, _extended(words, one[pairs], apart[pairs])])
        scale *= 2
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    # A stretch that keeps a period also keeps its multiples: the smallest counts.
    smallest = np.ones(len(runs), dtype=bool)
    smallest[1:] = (runs[1:, :2] != runs[:-1, :2]).any(axis=1)
    runs = runs[smallest & (runs[:, 1] >= LEAST_WORDS)]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _slices(texts: Iterable[bytes | None]) -> Iterator[list[list[bytes]]]:
    """The words of each text, in lists of texts of about ``SLICE`` bytes."""
    part, size = [], 0
    for text in texts:
        part.append((text or b"").split())
        size += len(text or b"")
        if size >= SLICE:
            yield part
            part, size = [], 0
    yield part


def repeats_of(texts: Iterable[bytes | None]) -> Iterator[tuple[np.ndarray, bytes]]:
    """For each UTF-8 text its runs and its words without the repeated rounds."""
    for part in _slices(texts):
        numbers: defaultdict[bytes, int] = defaultdict(lambda: len(numbers))
        sizes = np.array([len(words) for words in part], dtype=np.int64)
        ends = np.cumsum(sizes + 1)  # a border follows each text
        flat = np.empty(int(ends[-1]) if len(part) else 0, dtype=np.int64)
        is_word = np.ones(len(flat), dtype=bool)
        is_word[ends - 1] = False
        flat[is_word] = np.fromiter((numbers[w] for words in part for w in words), np.int64, int(sizes.sum()))
        flat[~is_word] = -1 - np.arange(len(part))
        runs = find_runs(flat, int(sizes.max(initial=0)))
        firsts = ends - sizes - 1
        bounds = np.searchsorted(runs[:, 0], [*firsts, len(flat)])
        for words, first, low, high in zip(part, firsts, bounds, bounds[1:]):
            own = runs[low:high] - [first, 0, 0]
            if len(own):
                border = np.zeros(len(words) + 1, dtype=np.int64)
                np.add.at(border, own[:, 0] + own[:, 2], 1)
                np.add.at(border, own[:, 0] + own[:, 1], -1)
                words = [words[i] for i in np.flatnonzero(np.cumsum(border[:-1]) == 0)]
            yield own, b" ".join(words)


def collapse_repeats(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with ``runs``, the repeating stretches of ``text`` as an array of (start,
    length, period) in words, and ``collapsed``, the words that are left when each run keeps
    its first period only, joined by blanks.

    Columns of these names are replaced; all rows stay.  A null text counts as empty.
    """
    ship_package(docs.sparkSession)

    @F.pandas_udf(f"runs {RUNS}, collapsed binary")
    def collapse(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = list(repeats_of(batch))
            yield pd.DataFrame({
                "runs": pd.Series([[dict(zip(("start", "length", "period"), r)) for r in runs.tolist()]
                                   for runs, _ in found], dtype=object),
                "collapsed": pd.Series([left for _, left in found], dtype=object)})

    kept = [F.col(f"`{c}`") for c in docs.columns if c not in ("runs", "collapsed")]
    return docs.select(*kept, collapse(F.col(f"`{text}`").cast("binary")).alias("runs")).select(
        *kept, F.col("runs.runs").alias("runs"), F.col("runs.collapsed").cast("string").alias("collapsed"))
