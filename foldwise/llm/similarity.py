"""Exact similarity join of documents by the Jaccard similarity of their word n-grams.

Sets are compared within bands of similar size.  In a band, n-grams are hashed into
segments; two sets that are similar enough differ in few n-grams, so by the pigeonhole
principle some segment is equal in both, or differs by one n-gram.  The content of each
segment is an index key, and for some segments so is their content without any one
n-gram.  How many segments there are and how many get such deletions is chosen per
band by the expected number of keys.

A segment with too few n-grams makes a poor key, as many documents share it.  There
are therefore spare segments, and such keys are left out as long as the spare ones
make up for them; a document with more of them is indexed again under another hash.

N-grams that a notable share of all documents contain are left out of the segments,
or one popular passage would make its documents candidates of each other.  What
remains of two similar sets differs no more than the whole sets do, so no link is
lost.  A document with too few other n-grams is indexed by its rarest ones.

Most documents share a key by chance.  A sketch of each set, its n-grams counted in
``CELLS`` cells, gives an upper bound of any intersection, so documents with a common key
are candidates only if their sketches allow them to be similar.

Candidates that are connected form groups.  A large group is split by set size and then
into blocks; intersections are counted exactly over an inverted list.  Documents with
equal sets are one class throughout, so copies are never paired with each other.

Null and blank texts have no n-grams and link with nothing.  A text with fewer words
than an n-gram has all its words as its only one.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldwise.llm.words import mix, word_hashes
from foldwise.session import job_dir, materialize, ship_package

ORDER = 0xD6E8FEB86659FD93
# Hash functions tried before a document is indexed by its single n-grams.
TRIES = 6
# An n-gram is common if about this share of all documents contain it.
COMMON_SHARE = 1e-4
# Bits of the filters for common n-grams and for classes that have a candidate.
FILTER_BITS = 1 << 26
BITMAP = 1 << 15
# Classes of a candidate group that one task compares with as many others.
BLOCK = 4096
# Cells in which a sketch counts the n-grams of a set.
CELLS = 256
# N-grams whose index keys are made at once.
GRAMS = 1 << 18
EIGHTHS = np.append(np.arange(8, dtype=np.uint64) << np.uint64(61), np.uint64(2**64 - 1))


def shingles(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    """The distinct word n-grams of each text as sorted 64-bit hashes."""
    for hashes, counts in word_hashes(texts):
        rolled = np.full(len(hashes), words, dtype=np.uint64)
        for k in range(words):
            rolled[:len(hashes) - k] = rolled[:len(hashes) - k] * np.uint64(ORDER) + hashes[k:]
        rolled = mix(rolled)
        end = 0
        for count in counts.tolist():
            start, end = end, end + count
            if 0 < count < words:
                short = count
                for h in hashes[start:end].tolist():
                    short = (short * ORDER + h) % (1 << 64)
                yield mix(np.array([short], dtype=np.uint64))
            else:
                yield np.unique(rolled[start:max(start, end - words + 1)])


def in_groups(sets: Iterable[np.ndarray]) -> Iterator[list[np.ndarray]]:
    """Consecutive sets with about ``GRAMS`` n-grams together."""
    part, size = [], 0
    for grams in sets:
        part.append(grams)
        size += len(grams)
        if size >= GRAMS:
            yield part
            part, size = [], 0
    if part:
        yield part


def class_ids(sets: list[np.ndarray]) -> np.ndarray:
    """One number per set, the same for equal sets (as signed, for Spark)."""
    return np.array([mix(mix(s ^ np.uint64(ORDER)).sum(keepdims=True) + np.uint64(len(s)))[0] for s in sets],
                    dtype=np.uint64).view(np.int64)


class Bands:
    """Size bands and the segments of each, for a similarity of ``percent`` / 100."""

    def __init__(self, percent: int):
        self.percent, self.tops = percent, [1]

    def of(self, size: int) -> int:
        """The band that holds sets of ``size``."""
        while self.tops[-1] < size:
            self.tops.append(max(self.tops[-1] + 1, self.tops[-1] * 100 // self.percent))
        return int(np.searchsorted(self.tops, size))

    def wanted(self, size: int) -> range:
        """The bands of a set and of the larger sets that it can be similar to."""
        return range(self.of(size), self.of(size * 100 // self.percent) + 1)

    @lru_cache(maxsize=None)
    def plan(self, band: int) -> tuple[int, int, int, int] | None:
        """(segments, those with deletions, spare weight, n-grams a key needs) with the
        fewest expected keys; None if only equal sets are similar."""
        top = self.tops[band]
        differ = (100 - self.percent) * 2 * top // (100 + self.percent)
        if not differ:
            return None
        smallest = max(1, (self.tops[band - 1] + 1) * self.percent // 100)
        best = (math.inf, None)
        for needed in (2, 1):
            for segments in sorted({math.ceil((differ + 1) * x / 40) for x in range(20, 81)}):
                for deletions in range(segments + 1) if differ < 12 else (0,):
                    spare = segments + deletions - differ - 1
                    if spare < 0:
                        continue
                    mean = smallest / segments
                    below = lambda n: sum(math.exp(-mean) * mean**i / math.factorial(i) for i in range(n))
                    if segments == 1:
                        below = lambda n: float(smallest < n)
                    poor, poor_deleted = below(needed), below(needed + 1)
                    lost = (segments - deletions) * poor + 2 * deletions * poor_deleted
                    spread = math.sqrt((segments - deletions) * poor * (1 - poor)
                                       + 4 * deletions * poor_deleted * (1 - poor_deleted)) + 1e-9
                    again = 0.5 * math.erfc((spare + 0.5 - lost) / spread / math.sqrt(2))
                    if again < 0.5:
                        # Keys of few n-grams are shared by chance and cost comparisons.
                        chance = 1 + (6 / mean) ** 2
                        best = min(best, (chance * (segments + deletions * mean) / (1 - again),
                                          (segments, deletions, spare, needed)))
            if best[1]:
                break
        return best[1] or (1, 0, -1, 1)


def segment_keys(grams: np.ndarray, owners: np.ndarray, count: int, plan: tuple, salt: int):
    """Keys of ``count`` sets under one hash: (keys, owner of each, sets that need another hash)."""
    segments, deletions, spare, needed = plan
    hashes = mix(grams + np.uint64(salt))
    segment = ((hashes >> np.uint64(32)) * np.uint64(segments) >> np.uint64(32)).astype(np.int64)
    cell = owners * segments + segment
    sizes = np.bincount(cell, minlength=count * segments)
    sums = np.zeros(count * segments, dtype=np.uint64)
    np.add.at(sums, cell, hashes)
    deleted = np.arange(segments) < deletions
    poor = sizes.reshape(count, segments) < needed + deleted
    again = (poor * (1 + deleted)).sum(axis=1) > spare
    name = mix(np.arange(segments, dtype=np.uint64) + np.uint64(salt))
    full = np.flatnonzero(sizes >= needed)
    keys, of = [mix(sums[full] + name[full % segments])], [full // segments]
    if deletions:
        less = (segment < deletions) & (sizes[cell] > needed)
        keys.append(mix(sums[cell[less]] - hashes[less] + name[segment[less]]))
        of.append(owners[less])
    return np.concatenate(keys), np.concatenate(of), again


def in_filter(bits: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Whether the bit of each id is set."""
    place = ids.view(np.uint64) % np.uint64(FILTER_BITS)
    return (bits[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


def rarest(grams: np.ndarray, common: np.ndarray, percent: int) -> np.ndarray:
    """So many n-grams, common ones last, that similar sets have one of theirs in common."""
    order = np.lexsort((mix(grams), common))
    return grams[order[:len(grams) - -(-len(grams) * percent // 100) + 1]]


def index_keys(sets: list[np.ndarray], bands: Bands, bits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All index keys of ``sets`` and the position of the set that each belongs to.

    ``bits`` is a filter of common n-grams; any filter gives complete results."""
    common = [in_filter(bits, grams) for grams in sets]
    rest = [grams[~often] for grams, often in zip(sets, common)]
    members: dict[int, list[int]] = {}
    for i, grams in enumerate(sets):
        for band in bands.wanted(len(grams)) if len(grams) else ():
            members.setdefault(band, []).append(i)
    keys, owners = [np.array([], dtype=np.uint64)], [np.array([], dtype=np.int64)]
    for band, chosen in members.items():
        plan, chosen = bands.plan(band), np.array(chosen)
        for attempt in range(TRIES + 1 if plan else 0):
            used = [rarest(sets[i], common[i], bands.percent) if attempt == TRIES else rest[i] for i in chosen]
            grams = np.concatenate(used)
            owner = np.repeat(np.arange(len(chosen)), [len(x) for x in used])
            salt = (band * (TRIES + 1) + attempt + 1) * ORDER % (1 << 64)
            if attempt == TRIES:
                keys.append(mix(grams + np.uint64(salt)))
                owners.append(chosen[owner])
                break
            found, of, again = segment_keys(grams, owner, len(chosen), plan, salt)
            keys.append(found)
            owners.append(chosen[of])
            chosen = chosen[again]
            if not len(chosen):
                break
    return np.concatenate(keys), np.concatenate(owners)


def sketch(grams: np.ndarray) -> np.ndarray:
    """How many n-grams fall into each cell, 255 at most."""
    cells = (grams % np.uint64(CELLS)).astype(np.int64)
    return np.minimum(np.bincount(cells, minlength=CELLS), 255).astype(np.uint8)


def sharing(keys: np.ndarray, classes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(name of a group, class in it) for each group of classes with a common key.

    Groups of the same classes have the same name and are given once."""
    order = np.lexsort((classes, keys))
    keys, classes = keys[order], classes[order]
    fresh = np.ones(len(keys), dtype=bool)
    fresh[1:] = (keys[1:] != keys[:-1]) | (classes[1:] != classes[:-1])
    keys, classes = keys[fresh], classes[fresh]
    starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.array([], np.int64)
    sizes = np.diff(np.append(starts, len(keys)))
    several = np.repeat(sizes > 1, sizes)
    classes, sizes = classes[several], sizes[sizes > 1]
    if not len(sizes):
        return np.array([], dtype=np.int64), classes
    names = mix(np.add.reduceat(mix(classes.view(np.uint64)), np.cumsum(sizes) - sizes)).view(np.int64)
    once = np.zeros(len(names), dtype=bool)
    once[np.unique(names, return_index=True)[1]] = True
    return np.repeat(names[once], sizes[once]), classes[np.repeat(once, sizes)]


def possible_pairs(sketches: np.ndarray, sizes: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Pairs of positions that connect all sets whose sketches allow them to be similar."""
    hidden = sizes - sketches.sum(axis=1, dtype=np.int64)  # n-grams beyond 255 in a cell
    pairs, rest = [], np.arange(len(sizes))
    while len(rest) > 1:
        reached, rest = [rest[0]], rest[1:]
        while reached and len(rest):
            i = reached.pop()
            most = np.minimum(sketches[rest], sketches[i]).sum(axis=1, dtype=np.int64) + np.minimum(hidden[rest], hidden[i])
            near = 100 * most >= percent * (sizes[rest] + sizes[i] - most)
            pairs.extend((i, j) for j in rest[near])
            reached.extend(rest[near])
            rest = rest[~near]
    return pairs


def stars(pairs: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """(smallest node, other node) for each group that ``pairs`` connect.

    Groups settled where they are found leave short paths to follow between tasks."""
    parent: dict[int, int] = {}

    def root(node: int) -> int:
        while parent.setdefault(node, node) != node:
            parent[node] = node = parent[parent[node]]
        return node

    for a, b in pairs:
        low, high = sorted((root(a), root(b)))
        parent[high] = low
    return [(root(node), node) for node in list(parent) if root(node) != node]


def similar_pairs(sets: list[np.ndarray], side: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Enough pairs of similar sets to connect all that are linked, by exact counts.

    If ``side`` has two values, only sets of different sides are compared.
    """
    lengths = np.array([len(s) for s in sets])
    grams, at, often = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(len(sets)), lengths)
    useful = often[at] > 1
    at, owner = at[useful], owner[useful]
    order = np.argsort(at, kind="stable")
    lists, ends = owner[order], np.cumsum(np.bincount(at, minlength=len(grams)))
    starts = np.concatenate([[0], ends[:-1]])
    borders = np.searchsorted(owner, np.arange(len(sets) + 1))
    parent = list(range(len(sets)))

    def root(i: int) -> int:
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    two, links = side.min() != side.max(), []
    for i in range(len(sets)):
        mine = at[borders[i]:borders[i + 1]]
        if not len(mine) or two and side[i] != side.min():
            continue
        size = ends[mine] - starts[mine]
        inside = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
        common = np.bincount(lists[np.repeat(starts[mine], size) + inside], minlength=len(sets))
        near = 100 * common >= percent * (lengths + lengths[i] - common)
        near &= side != side[i] if two else np.arange(len(sets)) > i
        for j in np.flatnonzero(near).tolist():
            a, b = root(i), root(j)
            if a != b:
                parent[b] = a
                links.append((i, j))
    return links


def _stored(table: DataFrame) -> DataFrame:
    """``table`` from new files, whose true size plans can rely on; estimates would grow with each merge."""
    path = job_dir(table.sparkSession, "links")
    table.write.parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)


def components(links: DataFrame) -> DataFrame:
    """(node, root): the smallest node that each node of ``links`` (a, b) is connected to.

    Each node is merged into its smallest neighbour, and the links between merged nodes,
    which are far fewer, are followed in the same way.
    """
    ends = F.explode(F.array(*[F.struct(F.col(x).alias("node"), F.col(y).alias("near")) for x, y in ("ab", "ba")]))
    both = _stored(links.select(ends.alias("end")).select("end.*").where("node <> near").distinct())
    merged = _stored(both.groupBy("node").agg(F.min("near").alias("near")).select(
        "node", F.least("node", "near").alias("root")))
    if both.isEmpty():
        return merged
    into = lambda end, root: merged.select(F.col("node").alias(end), F.col("root").alias(root))
    above = components(both.where("node < near").join(into("node", "a"), "node").join(into("near", "b"), "near").select("a", "b"))
    return _stored(merged.join(above.select(F.col("node").alias("root"), F.col("root").alias("top")), "root", "left")
                       .select("node", F.coalesce("top", "root").alias("root")))


def _filter(ids: DataFrame) -> np.ndarray:
    """A bit for each value of the column ``id`` modulo ``FILTER_BITS``: 8 MB for any number of ids."""
    # A signed remainder equals that of the unsigned number, as 2**64 is a multiple of FILTER_BITS.
    place = F.pmod(F.col("id"), F.lit(FILTER_BITS))
    maps = ids.groupBy((place / BITMAP).cast("int").alias("map")).agg(
        F.bitmap_construct_agg((place % BITMAP).cast("int")).alias("bits")).collect()
    bits = np.zeros((FILTER_BITS // BITMAP, BITMAP // 8), dtype=np.uint8)
    for row in maps:
        bits[row["map"]] = np.frombuffer(row["bits"], dtype=np.uint8)
    return bits.reshape(-1)


def _common_grams(texts: DataFrame, words: int, documents: int) -> np.ndarray:
    """A filter of the n-grams that ``COMMON_SHARE`` of all documents contain.

    Each task counts by lossy counting: after every batch, n-grams seen no more than
    once a batch are forgotten, so its memory does not grow with its documents.
    """
    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grams, counts, seen = np.array([], dtype=np.uint64), np.array([], dtype=np.int64), 0
        for number, batch in enumerate(batches):
            sets = list(shingles(batch.column(0), words))
            if not sets:
                continue
            seen += len(sets)
            _, first = np.unique(class_ids(sets), return_index=True)
            # An eighth of all hashes at a time; only n-grams seen twice or known before are of use.
            cuts, parts = [np.searchsorted(sets[i], EIGHTHS) for i in first], []
            for part in range(8):
                one, often = np.unique(np.concatenate([sets[i][cut[part]:cut[part + 1]] for i, cut in zip(first, cuts)]),
                                       return_counts=True)
                useful = (often > 1) | np.isin(one, grams, assume_unique=True)
                parts.append((one[useful], often[useful]))
            fresh, often = map(np.concatenate, zip(*parts))
            known = np.isin(fresh, grams, assume_unique=True)
            counts[np.searchsorted(grams, fresh[known])] += often[known]
            new = ~known & (often > 1)
            grams, counts = np.concatenate([grams, fresh[new]]), np.concatenate([counts, often[new] + number])
            order = np.argsort(grams)
            order = order[counts[order] > number + 1]
            grams, counts = grams[order], counts[order]
        often = counts >= COMMON_SHARE * seen
        yield pa.RecordBatch.from_arrays([pa.array(grams[often].view(np.int64)), pa.array(counts[often])],
                                         names=["id", "documents"])

    counted = texts.mapInArrow(tally, "id long, documents long").groupBy("id").agg(F.sum("documents").alias("n"))
    return _filter(counted.where(F.col("n") >= COMMON_SHARE * documents))


def _candidates(texts: DataFrame, known: DataFrame, words: int, percent: int, common: np.ndarray) -> DataFrame:
    """Pairs of classes (a, b) that connect all classes with a common index key that can be similar.

    ``known`` has the columns node, n_shingles and sketch, once for each class."""
    buckets = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bands = Bands(percent)
        for batch in batches:
            found, seen = [], np.array([], dtype=np.int64)
            for sets in in_groups(shingles(batch.column(0), words)):
                classes, first = np.unique(class_ids(sets), return_index=True)
                new = ~np.isin(classes, seen)
                classes, first, seen = classes[new], first[new], np.concatenate([seen, classes[new]])
                keys, owners = index_keys([sets[i] for i in first], bands, common)
                found.append((keys, classes[owners]))
            pa.default_memory_pool().release_unused()
            if not sum(len(keys) for keys, _ in found):
                continue
            keys, owners = map(np.concatenate, zip(*found))
            order = np.argsort(keys)
            keys, owners = keys[order], owners[order]
            # Keys are sorted, so a bucket is a range of them.
            ends = np.searchsorted(keys, [(i << 64) // buckets for i in range(1, buckets)]).tolist()
            parts = list(zip([0, *ends], [*ends, len(keys)]))
            yield pa.RecordBatch.from_arrays([
                pa.array(range(buckets), type=pa.int32()),
                pa.array([keys[a:b].tobytes() for a, b in parts], type=pa.binary()),
                pa.array([owners[a:b].tobytes() for a, b in parts], type=pa.binary()),
            ], names=["bucket", "keys", "owners"])

    def match(table: pa.Table) -> pa.Table:
        read = lambda name, kind: np.frombuffer(b"".join(table.column(name).to_pylist()), dtype=kind)
        groups, nodes = sharing(read("keys", np.uint64), read("owners", np.int64))
        return pa.table({"group": groups, "node": nodes})

    def check(table: pa.Table) -> pa.Table:
        nodes, sizes = table.column("node").to_numpy(), table.column("n_shingles").to_numpy()
        sketches = np.frombuffer(b"".join(table.column("sketch").to_pylist()), dtype=np.uint8).reshape(-1, CELLS)
        groups = table.column("groups").combine_chunks()
        names, at = groups.flatten().to_numpy(), np.repeat(np.arange(len(nodes)), groups.value_lengths().to_numpy())
        order = np.argsort(names, kind="stable")
        borders = np.flatnonzero(np.diff(names[order])) + 1
        pairs = [(members[i], members[j]) for members in np.split(at[order], borders)
                 for i, j in possible_pairs(sketches[members], sizes[members], percent)]
        pairs = np.array(stars(nodes[np.array(pairs, dtype=np.int64).reshape(-1, 2)].tolist()), dtype=np.int64).reshape(-1, 2)
        return pa.table({"a": pairs[:, 0], "b": pairs[:, 1]})

    indexed = texts.mapInArrow(index, "bucket int, keys binary, owners binary")
    shared = indexed.groupBy("bucket").applyInArrow(match, "group long, node long").distinct()
    dealt = shared.groupBy(F.pmod("group", F.lit(buckets)).alias("task"), "node").agg(F.collect_list("group").alias("groups"))
    return dealt.join(known, "node").groupBy("task").applyInArrow(check, "a long, b long").distinct()


def _links(texts: DataFrame, groups: DataFrame, words: int, percent: int) -> DataFrame:
    """Pairs (a, b) of similar classes that connect all linked classes of each candidate group.

    ``groups`` has the columns node, root and n_shingles."""
    tasks = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bits = _filter(groups.select(F.col("node").alias("id")))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = list(shingles(batch.column(0), words))
            classes, first = np.unique(class_ids(sets), return_index=True) if sets else (np.array([], np.int64), [])
            chosen = np.flatnonzero(in_filter(bits, classes))
            yield pa.RecordBatch.from_arrays([pa.array(classes[chosen], type=pa.int64()), pa.array(
                [sets[first[i]].tobytes() for i in chosen], type=pa.binary())], names=["node", "grams"])

    # A large group is split by size into powers of two.  A set also joins the next part
    # if it can be similar to sets there.
    sizes = groups.groupBy("root").agg((F.count("*") > BLOCK).alias("large"))
    power = lambda size: F.length(F.bin(size))
    parts = F.when(F.col("large"), F.sequence(power(F.col("n_shingles")), power(
        F.floor(F.col("n_shingles") * 100 / percent)))).otherwise(F.array(F.lit(0)))
    split = groups.join(sizes, "root").select("node", "root", F.explode(parts).alias("part"))
    blocks = split.groupBy("root", "part").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    split = split.join(blocks, ["root", "part"]).groupBy("node").agg(
        F.collect_list(F.struct("root", "part", "blocks")).alias("places"))
    sets = texts.mapInArrow(read, "node long, grams binary").dropDuplicates(["node"])
    placed = sets.join(split, "node").select("node", "grams", F.explode("places").alias("place")).select(
        "node", "grams", "place.*").withColumn("own", F.pmod(F.xxhash64("node"), "blocks"))
    # A part of several blocks is compared block by block; small parts share a task.
    paired = placed.select(
        "node", "grams", "own", F.when(F.col("blocks") > 1, F.xxhash64("root", "part")).otherwise(
            F.pmod(F.xxhash64("root", "part"), F.lit(tasks))).alias("task"), (F.col("blocks") > 1).alias("large"),
        F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("other"))
    paired = paired.select("node", "grams", "own", "task", "large", F.least("own", "other").alias("low"),
                           F.greatest("own", "other").alias("high"))

    def compare(table: pa.Table) -> pa.Table:
        sets = [np.frombuffer(x, dtype=np.uint64) for x in table.column("grams").to_pylist()]
        nodes = table.column("node").to_numpy()
        found = np.array(similar_pairs(sets, table.column("own").to_numpy(), percent), dtype=np.int64).reshape(-1, 2)
        found = np.array(stars(nodes[found].tolist()), dtype=np.int64).reshape(-1, 2)
        return pa.table({"a": found[:, 0], "b": found[:, 1]})

    return paired.groupBy("large", "task", "low", "high").applyInArrow(compare, "a long, b long")


def similar_documents(docs: DataFrame, words: int, percent: int, key: str = "doc_id",
                      text: str = "text") -> DataFrame:
    """One row per document: key, ``n_shingles`` and ``component_id``, the smallest key
    reachable over pairs of similarity ``percent`` / 100 or more."""
    ship_package(docs.sparkSession)
    texts = docs.select(F.col(f"`{text}`").alias("text"))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = list(shingles(batch.column(1), words))
            sizes = pa.array([len(s) for s in sets], type=pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), sizes, pa.array(
                class_ids(sets), type=pa.int64(), mask=np.array([not len(s) for s in sets], dtype=bool)), pa.array(
                [sketch(s).tobytes() for s in sets], type=pa.binary())], names=["key", "n_shingles", "node", "sketch"])

    kind = docs.schema[key].dataType.simpleString()
    known = materialize(docs.select(F.col(f"`{key}`").alias("key"), F.col(f"`{text}`").alias("text")).mapInArrow(
        describe, f"key {kind}, n_shingles long, node long, sketch binary"))
    common = _common_grams(texts, words, known.count())
    sketched = known.select("node", "n_shingles", "sketch").dropDuplicates(["node"])
    groups = components(_candidates(texts, sketched, words, percent, common)).join(
        known.select("node", "n_shingles").distinct(), "node")
    roots = components(_links(texts, groups, words, percent))
    classes = known.where("node is not null").groupBy("node").agg(F.min("key").alias("least")).join(
        roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    named = classes.select("node", "root").join(
        classes.groupBy("root").agg(F.min("least").alias("component_id")), "root").select("node", "component_id")
    return known.join(named, "node", "left").select(
        F.col("key").alias(key), "n_shingles", F.coalesce("component_id", "key").alias("component_id"))
