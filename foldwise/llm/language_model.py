"""Scoring text by a weighted backoff automaton over smoothed word n-grams.

A state is a context: the last two words, the last word, or none.  An arc leads from a
state over a word to the state of the longest context seen in training, and weighs the
word's smoothed probability there.  A word without an arc takes the failure arc to the
state of the context without its first word, at a cost.  A text is scored by one walk from
left to right that carries the state and adds up the weights' logarithms.

The counts of a whole corpus fit no task, and no task needs them: a block of documents
only meets its own n-grams.  Each block lists its distinct n-grams with their counts in
its training documents; lists are added up by ranges of n-gram hashes; each block gets back
the totals of what it listed, and builds the part of the automaton that its texts can reach.
Blocks and ranges grow in number with the corpus, not in size.

Null and blank texts hold only the end token.  Repeated rows count as often as they occur.
An empty table has no scores.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldwise.llm.words import mix, word_hashes
from foldwise.session import ship_package, task_slots

END = 0x5851F42D4C957F2D
NEXT = 0xD6E8FEB86659FD93
# Longest n-grams counted: a word and the two before it.
ORDER = 3
# Added to every count of a single token.
ADDED = 0.1
# Weight of a shorter context's estimate, in occurrences of the longer context.
BACKOFF = 64.0
# Text of one block, and tokens whose part of the automaton is built at once.
BLOCK_BYTES = 8 << 20
WALK_TOKENS = 50_000
# Longer n-grams are told apart by so many bits more than the corpus has bytes: whatever its
# size, fewer than one in 2**18 shares its count with another.  Words keep 61 bits.
SPARE_BITS = 18


def tokens_of(texts: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all tokens, an end after the words of each text, and tokens per text."""
    hashes, counts = [np.array([], dtype=np.uint64)], [np.array([], dtype=np.int64)]
    for chunk in texts.chunks:
        for h, c in word_hashes(chunk):
            hashes.append(np.insert(h, np.cumsum(c), np.uint64(END)))
            counts.append(c + 1)
    return np.concatenate(hashes), np.concatenate(counts)


def grams_of(tokens: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Hashes of the n-grams that end at each token, a row per length, and for each length the
    tokens that have enough others before them in their text."""
    place = np.arange(len(tokens)) - np.repeat(np.cumsum(counts) - counts, counts)
    grams, ends = np.zeros((ORDER, len(tokens)), dtype=np.uint64), [np.arange(len(tokens))]
    grams[0] = tokens
    for n in range(1, ORDER):
        at = np.flatnonzero(place >= n)
        grams[n, at] = mix(grams[n - 1, at - 1] * np.uint64(NEXT) + tokens[at])
        ends.append(at)
    return grams, ends


def names_of(grams: np.ndarray, ends: list[np.ndarray], cut: int) -> np.ndarray:
    """Numbers that name the n-grams: words in the top eighth of the range, longer ones
    below it with their last ``cut`` bits cleared."""
    longer = np.concatenate([g[at] for g, at in zip(grams[1:], ends[1:])])
    longer = (longer - (longer >> np.uint64(3))) >> np.uint64(cut) << np.uint64(cut)
    return np.concatenate([(grams[0] >> np.uint64(3)) | np.uint64(7 << 61), longer])


def shrink(numbers: np.ndarray) -> bytes:
    """64-bit numbers, compressed with equal bytes of all numbers side by side."""
    return zstandard.compress(numbers.astype("<u8").view(np.uint8).reshape(-1, 8).T.tobytes(), 1)


def grow(data: bytes) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(data), dtype=np.uint8).reshape(8, -1).T.copy().view("<u8").ravel()


class Automaton:
    """States and arcs that the given texts can reach.

    ``seen`` holds the training count of the n-gram of each length that ends at each token,
    ``single`` the probability of each token without context.
    """

    def __init__(self, grams: np.ndarray, ends: list[np.ndarray], seen: np.ndarray, single: np.ndarray):
        words, self.words = np.unique(grams[0], return_inverse=True)
        self.width, size = len(words), grams.shape[1]
        # State of each context that ends at a token; state 0 has no context.
        states, failures, costs = [np.zeros(size, dtype=np.int64)], [np.zeros(1, dtype=np.int64)], [np.zeros(1)]
        for n in range(1, ORDER):
            at = ends[n - 1][seen[n - 1, ends[n - 1]] > 0]
            _, one, which = np.unique(grams[n - 1, at], return_index=True, return_inverse=True)
            state = states[-1].copy()  # an unseen context counts as the shorter one
            state[at] = sum(map(len, failures)) + which
            failures.append(states[-1][at[one]])
            costs.append(np.log10(BACKOFF / (seen[n - 1, at[one]] + BACKOFF)))
            states.append(state)
        keys, weights, targets, likely = [], [], [], single.copy()
        for n in range(ORDER):
            at = ends[n]
            if n:
                likely[at] = (seen[n, at] + BACKOFF * likely[at]) / (seen[n - 1, at - 1] + BACKOFF)
                at = at[seen[n, at] > 0]
            if n + 1 < ORDER:  # over a longer n-gram that was seen, no walk fails down to this arc
                at = at[seen[n + 1, at] == 0]
            source = states[n][at - 1] if n else np.zeros(len(at), dtype=np.int64)
            keys.append(source * self.width + self.words[at])
            weights.append(np.log10(likely[at]))
            targets.append(states[min(n + 1, ORDER - 1)][at])
        self.failures, self.costs = np.concatenate(failures).tolist(), np.concatenate(costs).tolist()
        self.weights, self.targets = np.concatenate(weights).tolist(), np.concatenate(targets).tolist()
        self.arcs = dict(zip(np.concatenate(keys).tolist(), range(len(self.weights))))

    def walk(self, counts: np.ndarray) -> Iterator[float]:
        """Log-probability of each text, given the tokens per text."""
        arcs, width, weights, targets = self.arcs.get, self.width, self.weights, self.targets
        failures, costs, words, begin = self.failures, self.costs, self.words.tolist(), 0
        for count in counts.tolist():
            state, total = 0, 0.0
            for word in words[begin:begin + count]:
                arc = arcs(state * width + word)
                while arc is None:
                    total += costs[state]
                    state = failures[state]
                    arc = arcs(state * width + word)
                total += weights[arc]
                state = targets[arc]
            begin += count
            yield total


def walk_texts(tokens: np.ndarray, counts: np.ndarray, seen: np.ndarray, single: np.ndarray) -> list[float]:
    """Log-probability of each text, some texts at a time."""
    ends, scores, text = np.cumsum(counts), [], 0
    while text < len(counts):
        begin = ends[text] - counts[text]
        stop = max(text + 1, int(np.searchsorted(ends, begin + WALK_TOKENS, side="right")))
        part, own = slice(begin, ends[stop - 1]), counts[text:stop]
        scores.extend(Automaton(*grams_of(tokens[part], own), seen[:, part], single[part]).walk(own))
        text = stop
    return scores


def corpus_totals(docs: DataFrame) -> tuple[int, int, int]:
    """From (text, held_out): bytes of all texts, training tokens and distinct training tokens."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            train = batch.filter(pc.invert(batch.column("held_out"))).column("text")
            words, counts = [np.array([END], dtype=np.uint64)], [np.array([len(train)])]
            for hashes, _ in word_hashes(train):
                distinct, often = np.unique(hashes, return_counts=True)
                words.append(distinct)
                counts.append(often)
            distinct, at = np.unique(np.concatenate(words), return_inverse=True)
            often = np.bincount(at, weights=np.concatenate(counts)).astype(np.int64)
            yield pa.RecordBatch.from_pydict({"word": distinct.view(np.int64), "seen": often})

    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    words = docs.mapInArrow(count, "word long, seen long").groupBy("word").agg(F.sum("seen").alias("seen"))
    tokens, vocabulary = words.where("seen > 0").agg(F.sum("seen"), F.count("*")).first()
    return size, tokens or 0, vocabulary


def score_documents(docs: DataFrame, held_out: Column, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: key, held_out, n_tokens, n_known, train_tokens, base_score
    (single tokens with ``ADDED`` smoothing) and score (the automaton), in log10.

    Documents where ``held_out`` is true take no part in training.
    """
    spark = docs.sparkSession
    ship_package(spark)
    rows = docs.select(F.col(f"`{key}`").alias("key"), F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("text"),
                       F.coalesce(held_out, F.lit(False)).alias("held_out"))
    size, trained, vocabulary = corpus_totals(rows.select("text", "held_out"))
    parts = max(2 * task_slots(spark), -(-size // BLOCK_BYTES))
    cut = max(0, 64 - SPARE_BITS - int(size).bit_length())
    blocks = rows.withColumn("block", F.pmod(F.xxhash64("key", "text"), F.lit(parts)))
    borders = np.array([(i << 64) // parts for i in range(1, parts)], dtype=np.uint64)

    def listing(table: pa.Table) -> pa.Table:
        """The distinct n-grams of a block with their training counts, one row per hash range."""
        tokens, counts = tokens_of(table.column("text"))
        train = np.repeat(~table.column("held_out").to_numpy(), counts)
        grams, ends = grams_of(tokens, counts)
        distinct, place = np.unique(names_of(grams, ends, cut), return_inverse=True)
        own = np.bincount(place, weights=np.concatenate([train[at] for at in ends])).astype(np.uint64)
        edges = [0, *np.searchsorted(distinct, borders).tolist(), len(distinct)]
        cells = [(i, a, b) for i, (a, b) in enumerate(zip(edges, edges[1:])) if a < b]
        return pa.table({
            "block": pa.array([table.column("block")[0].as_py()] * len(cells), pa.int64()),
            "range": pa.array([i for i, _, _ in cells], pa.int64()),
            "grams": pa.array([shrink(np.diff(distinct[a:b], prepend=np.uint64(0))) for _, a, b in cells], pa.binary()),
            "own": pa.array([shrink(own[a:b]) for _, a, b in cells], pa.binary())})

    def add_up(table: pa.Table) -> pa.Table:
        """For each block the totals of its n-grams in this range."""
        listed = [np.cumsum(grow(x), dtype=np.uint64) for x in table.column("grams").to_pylist()]
        own = np.concatenate([grow(x) for x in table.column("own").to_pylist()])
        _, at = np.unique(np.concatenate(listed), return_inverse=True)
        sums = np.bincount(at, weights=own)[at]
        shares = np.split(sums, np.cumsum([len(x) for x in listed])[:-1])
        return pa.table({"block": table.column("block"), "range": table.column("range"),
                         "seen": pa.array([shrink(x) for x in shares], pa.binary())})

    def traverse(table: pa.Table, totals: pa.Table) -> pa.Table:
        listed = np.concatenate([grow(x) for x in totals.sort_by("range").column("seen").to_pylist()])
        tokens, counts = tokens_of(table.column("text"))
        grams, ends = grams_of(tokens, counts)
        _, place = np.unique(names_of(grams, ends, cut), return_inverse=True)
        seen = np.zeros(grams.shape)
        for row, at, own in zip(seen, ends, np.split(place, np.cumsum([len(at) for at in ends])[:-1])):
            row[at] = listed[own]
        single = (seen[0] + ADDED) / (trained + ADDED * (vocabulary + 1))
        add = lambda values: np.add.reduceat(values, np.cumsum(counts) - counts)
        return pa.table({
            "key": table.column("key"), "held_out": table.column("held_out"), "n_tokens": counts,
            "n_known": add((seen[0] > 0).astype(np.int64)), "train_tokens": np.full(len(counts), trained),
            "base_score": add(np.log10(single)), "score": walk_texts(tokens, counts, seen, single)})

    listed = blocks.groupBy("block").applyInArrow(listing, "block long, range long, grams binary, own binary")
    totals = listed.groupBy("range").applyInArrow(add_up, "block long, range long, seen binary")
    kind = docs.schema[key].dataType.simpleString()
    return blocks.groupBy("block").cogroup(totals.groupBy("block")).applyInArrow(
        traverse, f"key {kind}, held_out boolean, n_tokens long, n_known long, train_tokens long, "
                  "base_score double, score double").withColumnRenamed("key", key)
