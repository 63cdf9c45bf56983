"""Repeating stretches against a direct search of every period."""
import hashlib

import numpy as np
import pytest

from foldwise.llm import repetition
from foldwise.llm.queries import repetition_report


def runs_of(words):
    """(start, length, period) of every run, by trying all periods."""
    found = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            if end > start and length >= max(6, 4 * period):
                found.setdefault((start, length), period)
            start = max(end, start + 1)
    return sorted((start, length, period) for (start, length), period in found.items())


def collapsed(words, runs):
    gone = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


@pytest.mark.parametrize("seed,slice_bytes", [(1, 1 << 20), (2, 200), (3, 1 << 20)])
def test_runs_match_a_direct_search(monkeypatch, seed, slice_bytes):
    monkeypatch.setattr(repetition, "SLICE", slice_bytes)
    random, texts = np.random.default_rng(seed), []
    for _ in range(300):
        parts = [np.zeros(0, dtype=int)]
        for _ in range(random.integers(0, 6)):
            base = random.integers(0, random.integers(1, 50), random.integers(1, 40))
            if random.random() < 0.4:  # a loop within a loop
                base = np.concatenate([np.tile(base[:random.integers(1, 4)], 9), base])
            looped = np.tile(base, random.integers(1, 8))
            parts.append(looped[:len(looped) - random.integers(0, len(base))])
        texts.append(" ".join(map(str, np.concatenate(parts))).encode())
    total = 0
    for text, (runs, left) in zip(texts, repetition.repeats_of(texts), strict=True):
        words = text.decode().split()
        expected = runs_of(words)
        assert [tuple(r) for r in runs.tolist()] == expected
        assert left.decode() == collapsed(words, expected)
        total += len(expected)
    assert total > 300


def test_report_on_odd_texts(spark):
    verse = " ".join(f"v{i}" for i in range(700))
    texts = [None, "", " \n\t ", "a a a a a", "a a a a a a", "A a A a A a A a", "la di la di la di la di da",
             " ".join([verse] * 5), "É x " * 6, "one two"]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate([*texts, texts[4]])], "doc_id long, text string, runs int")
    rows = {r["doc_id"]: r for r in repetition_report(docs).collect()}
    assert len(rows) == 11 and rows[10][1:] == rows[4][1:]
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    for i, text in enumerate(texts):
        words = [w.decode() for w in (text or "").encode().split()]  # a no-break space separates nothing
        expected = runs_of(words)
        best = min(((-length, start, period) for start, length, period in expected), default=None)
        longest = (best[1], -best[0], best[2], -1000 * best[0] // best[2]) if best else (None,) * 4
        assert tuple(rows[i])[1:] == (len(expected), *longest, digest("".join(f"{s},{n},{p}\n" for s, n, p in expected)),
                                      digest(collapsed(words, expected)))
    assert rows[7]["period"] == 700 and rows[7]["exponent_milli"] == 5000
    assert repetition_report(docs.limit(0)).count() == 0


def test_other_columns_stay(spark):
    docs = spark.createDataFrame([("x " * 8, "old", 5)], "text string, collapsed string, n int")
    got = repetition.collapse_repeats(docs)
    assert got.columns == ["text", "n", "runs", "collapsed"]
    assert got.first()["collapsed"] == "x" and got.first()["n"] == 5
