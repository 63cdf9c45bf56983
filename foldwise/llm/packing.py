"""Packing documents into training sequences with a bounded number of open windows.

Each partition keeps a fixed number of windows open.  A document that is longer
than a window fills whole sequences first; what is left of it goes to the window
that it fits best.  If it fits none and no more may open, the fullest window is
filled up with its first tokens and emitted.  Windows left open at the end move on,
with their tokens, to be merged across partitions, many partitions to one task at
a time, until one window is left.  That one is cut into sequences whose lengths
are powers of two, which need no padding.

A null text is empty: a document of its end token alone.  Rows that repeat a key
are packed like others.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldwise.llm.pieces import read_model, word_ids
from foldwise.session import materialize, ship_package

WINDOW_TOKENS = 4096
OPEN_WINDOWS = 16
# Partitions whose leftover windows one task merges.
MERGED = 256

PIECE = "start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, ids binary"


class Window:
    def __init__(self):
        self.used, self.pieces = 0, []

    def add(self, key, start: int, total: int, ids: memoryview) -> None:
        self.pieces.append((key, start, total, ids))
        self.used += len(ids) // 4


class Packer:
    """Places pieces of documents and collects rows of finished and left windows."""

    def __init__(self, first_id: int, size: int, keep_ids: bool, windows: int = OPEN_WINDOWS):
        self.next_id, self.size, self.keep_ids, self.most = first_id, size, keep_ids, windows
        self.open: list[Window] = []
        self.rows: list[tuple] = []

    def emit(self, pieces: Iterable[tuple], done: bool = True) -> None:
        offset = 0
        for key, start, total, ids in pieces:
            length = len(ids) // 4
            self.rows.append((key, start, length, zlib.crc32(ids), total, self.next_id if done else -1, offset,
                              bytes(ids) if self.keep_ids or not done else None))
            offset += length
        self.next_id += done

    def place(self, key, start: int, total: int, ids: memoryview) -> None:
        while len(ids) // 4 >= self.size:
            self.emit([(key, start, total, ids[:4 * self.size])])
            start, ids = start + self.size, ids[4 * self.size:]
        while len(ids):
            length = len(ids) // 4
            fitting = [w for w in self.open if self.size - w.used >= length]
            if fitting or len(self.open) < self.most:
                if not fitting:
                    self.open.append(Window())
                window = max(fitting, key=lambda w: w.used) if fitting else self.open[-1]
                room = length
            else:
                window = max(self.open, key=lambda w: w.used)
                room = self.size - window.used
            window.add(key, start, total, ids[:4 * room])
            start, ids = start + room, ids[4 * room:]
            if window.used == self.size:
                self.open.remove(window)
                self.emit(window.pieces)

    def merge_left(self) -> list[tuple]:
        """Pour the open windows into each other; the pieces of the one that stays open."""
        left, self.open, self.most = self.open, [], 1
        for window in sorted(left, key=lambda w: -w.used):
            for piece in window.pieces:
                self.place(*piece)
        return [piece for window in self.open for piece in window.pieces]

    def finish(self) -> None:
        """Cut the last window into sequences whose lengths are powers of two."""
        pieces = self.merge_left()
        self.open = []
        left = sum(len(p[3]) // 4 for p in pieces)
        while left:
            room = length = 1 << (left.bit_length() - 1)
            sequence = []
            while room:
                key, start, total, ids = pieces[0]
                taken = min(room, len(ids) // 4)
                sequence.append((key, start, total, ids[:4 * taken]))
                room -= taken
                if taken == len(ids) // 4:
                    pieces.pop(0)
                else:
                    pieces[0] = (key, start + taken, total, ids[4 * taken:])
            self.emit(sequence)
            left -= length

    def take_rows(self) -> list[tuple]:
        rows, self.rows = self.rows, []
        return rows


def sequence_base(level: int, task: int) -> int:
    """First sequence id of a task: 8 bits for the level, 24 for the task, 31 for its sequences."""
    return level << 55 | task << 31


def _table(rows: list[tuple], part: int, key_type: pa.DataType) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [[]] * 8
    types = [key_type, *[pa.int64()] * 6, pa.binary()]
    names = ["key", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "ids"]
    return pa.RecordBatch.from_arrays(
        [pa.array(c, type=t) for c, t in zip(columns, types)] + [pa.array([part] * len(rows), type=pa.int64())],
        names=[*names, "part"])


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int, key: str = "doc_id", text: str = "text",
                   size: int = WINDOW_TOKENS, keep_ids: bool = False) -> DataFrame:
    """One row per piece: its document's key, ``start`` (tokens of the document before
    it), ``length``, ``ids_crc32``, ``doc_tokens``, and its place by ``sequence_id`` and
    ``offset``.  With ``keep_ids`` also ``ids``, four bytes per token id (little-endian).

    ``tokenizer`` is the path of a tokenizer.json that drops white space; ``end_id``
    closes each document.
    """
    ship_package(docs.sparkSession)
    model, end = read_model(tokenizer), np.array([end_id], dtype="<u4").tobytes()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get().partitionId()
        packer, encode, kind = Packer(sequence_base(0, task), size, keep_ids), word_ids(model), None
        for batch in batches:
            kind = batch.column(0).type
            for name, ids in zip(batch.column(0).to_pylist(), encode(batch.column(1).to_pylist())):
                packer.place(name, 0, len(ids) // 4 + 1, memoryview(ids + end))
            yield _table(packer.take_rows(), task, kind)
        if kind:
            packer.emit(packer.merge_left(), done=False)
            yield _table(packer.take_rows(), task, kind)

    key_type = docs.schema[key].dataType.simpleString()
    schema = f"key {key_type}, {PIECE}, part long"
    # Written before the leftovers are read, so that a lost task cannot pack them in another order.
    packed = materialize(docs.select(F.col(f"`{key}`").alias("key"), F.col(f"`{text}`").alias("text"))
                         .mapInArrow(pack, schema))
    parts, level = [packed.where("sequence_id >= 0")], 0
    left = packed.where("sequence_id < 0")
    last = left.agg(F.max("part")).first()[0]
    while last is not None:
        level, last = level + 1, last // MERGED
        merged = materialize(_merge_windows(left, level, last == 0, size, keep_ids, schema))
        parts.append(merged.where("sequence_id >= 0"))
        left = merged.where("sequence_id < 0")
        if last == 0:
            break
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.select(F.col("key").alias(key), "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset",
                      *["ids"] * keep_ids)


def _merge_windows(left: DataFrame, level: int, final: bool, size: int, keep_ids: bool, schema: str) -> DataFrame:
    """Merge the leftover windows of ``MERGED`` parts at a time."""
    def merge(group: tuple, table: pa.Table) -> pa.Table:
        task, packer = group[0].as_py(), None
        packer = Packer(sequence_base(level, task), size, keep_ids)
        rows = table.sort_by([("part", "ascending"), ("offset", "ascending")])
        for name, start, total, ids in zip(*(rows.column(c).to_pylist() for c in ("key", "start", "doc_tokens", "ids"))):
            packer.place(name, start, total, memoryview(ids))
        if final:
            packer.finish()
        else:
            packer.emit(packer.merge_left(), done=False)
        return pa.Table.from_batches([_table(packer.take_rows(), task, table.column("key").type)])

    return left.groupBy((F.col("part") / MERGED).cast("long").alias("task")).applyInArrow(merge, schema)
