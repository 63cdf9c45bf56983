"""Byte-pair encoding and decoding with a segment tree over adjacent pair ranks.

The leaves of the tree hold the merge rank of each pair of neighbouring symbols,
ties broken by position, so its root names the leftmost pair of lowest rank.  A
merge changes three leaves and the nodes above them; encoding ends when the root
holds no pair.  The trees of many words are kept side by side in one array and
advance together, one merge per word and pass.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldwise.llm.pieces import SpacedPieces, read_model
from foldwise.session import ship_package

# How byte-level tokenizers cut text into words before merging.
WORD = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
NO_PAIR = np.iinfo(np.int64).max
# Leaves of the trees that advance together.
TREE_CELLS = 1 << 19


def byte_characters() -> list[str]:
    """The character that stands for each byte in vocabulary files: itself if it
    is visible, else the next free one from code point 256 on."""
    visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
    free = iter(range(256, 512))
    return [chr(b if b in visible else next(free)) for b in range(256)]


class BytePairCoder:
    """Encodes and decodes by the vocabulary and merges of a tokenizer.json text."""

    def __init__(self, model: str):
        spec = json.loads(model)
        vocab, merges = spec["model"]["vocab"], spec["model"]["merges"]
        merges = [m if isinstance(m, list) else m.split(" ") for m in merges]
        special = {x["content"]: x["id"] for x in spec["added_tokens"]}
        characters = byte_characters()
        self.byte_ids = np.array([vocab[c] for c in characters])
        self.size = max([*vocab.values(), *special.values()]) + 1
        pairs = np.array([vocab[a] * self.size + vocab[b] for a, b in merges])
        self.ranks = np.argsort(pairs, kind="stable")
        self.pairs = pairs[self.ranks]
        self.merged = np.array([vocab[a + b] for a, b in merges])
        self.special = special
        self.special_split = regex.compile("(" + "|".join(map(regex.escape, sorted(special, key=len, reverse=True))) + ")") \
            if special else None
        to_byte = {c: b for b, c in enumerate(characters)}
        self.token_bytes = [b""] * self.size
        for token, i in vocab.items():
            self.token_bytes[i] = bytes(to_byte[c] for c in token) if all(c in to_byte for c in token) else token.encode()
        for token, i in special.items():
            self.token_bytes[i] = token.encode()

    def pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Merge rank of each pair; ``NO_PAIR`` where there is none or a side is -1."""
        wanted = np.where((left < 0) | (right < 0), -1, left * self.size + right)
        at = np.minimum(np.searchsorted(self.pairs, wanted), len(self.pairs) - 1)
        return np.where(self.pairs[at] == wanted, self.ranks[at], NO_PAIR)

    def merge(self, words: list[bytes], width: int) -> list[bytes]:
        """Ids of words of at most ``width`` bytes (a power of two), all at once."""
        count, row = len(words), width + 1  # each row ends in a symbol that pairs with nothing
        lengths = np.fromiter(map(len, words), dtype=np.int64, count=count)
        inside = np.arange(row) < lengths[:, None]
        symbols = np.full((count, row), -1, dtype=np.int64)
        symbols[inside] = self.byte_ids[np.frombuffer(b"".join(words), dtype=np.uint8)]
        tree = np.full((count, 2 * width), NO_PAIR, dtype=np.int64)
        ranks = self.pair_ranks(symbols[:, :-1], symbols[:, 1:])
        tree[:, width:] = np.where(ranks == NO_PAIR, NO_PAIR, ranks * width + np.arange(width))
        level = width
        while level > 1:
            tree[:, level // 2:level] = np.minimum(tree[:, level:2 * level:2], tree[:, level + 1:2 * level:2])
            level //= 2
        after = np.tile(np.minimum(np.arange(1, row + 1), width), count)
        before = np.tile(np.concatenate([[width], np.arange(row - 1)]), count)
        symbols, tree = symbols.reshape(-1), tree.reshape(-1)
        live = np.arange(count)
        while True:
            root = tree[live * 2 * width + 1]
            open_ = root != NO_PAIR
            live, root = live[open_], root[open_]
            if not len(live):
                break
            base, rank, at = live * row, root // width, root % width
            gone = after[base + at]
            following, previous = after[base + gone], before[base + at]
            symbols[base + at], symbols[base + gone] = self.merged[rank], -1
            after[base + at], before[base + following] = following, at
            symbols_at = symbols[base + at]
            right = self.pair_ranks(symbols_at, symbols[base + following])
            left = self.pair_ranks(symbols[base + previous], symbols_at)
            leaves = np.concatenate([gone, at, np.where(previous == width, gone, previous)])
            values = np.concatenate([np.full(len(live), NO_PAIR), np.where(right == NO_PAIR, NO_PAIR, right * width + at),
                                     np.where(left == NO_PAIR, NO_PAIR, left * width + previous)])
            trees, node = np.tile(live * 2 * width, 3), leaves + width
            tree[trees + node] = values
            while node[0] > 1:
                node = node // 2
                tree[trees + node] = np.minimum(tree[trees + 2 * node], tree[trees + 2 * node + 1])
        kept = symbols.reshape(count, row)
        ends = np.cumsum((kept >= 0).sum(axis=1)) * 4
        ids = kept[kept >= 0].astype("<u4").tobytes()
        return [ids[a:b] for a, b in zip([0, *ends[:-1].tolist()], ends.tolist())]

    def encode_words(self, words: list[bytes]) -> dict[bytes, bytes]:
        """Ids of each word, in groups of similar length."""
        groups: dict[int, list[bytes]] = {}
        for word in words:
            groups.setdefault(1 << max(1, (len(word) - 1).bit_length()), []).append(word)
        found: dict[bytes, bytes] = {}
        for width, group in groups.items():
            step = max(1, TREE_CELLS // width)
            for i in range(0, len(group), step):
                found.update(zip(group[i:i + step], self.merge(group[i:i + step], width)))
        return found

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text, four bytes per id; special tokens in it stand for themselves."""
        cut = []
        for text in texts:
            parts = self.special_split.split(text) if self.special_split and "<" in text else [text]
            cut.append([x if i % 2 else [w.encode() for w in WORD.findall(x)] for i, x in enumerate(parts)])
        ids = self.encode_words(list({w for parts in cut for words in parts[::2] for w in words}))
        single = {token: np.array([i], dtype="<u4").tobytes() for token, i in self.special.items()}
        return [b"".join(single[x] if i % 2 else b"".join(map(ids.__getitem__, x)) for i, x in enumerate(parts))
                for parts in cut]

    def decode(self, ids: bytes) -> str:
        """The text of ``ids``; bytes that form no character become U+FFFD."""
        tokens = map(self.token_bytes.__getitem__, np.frombuffer(ids, dtype="<u4").tolist())
        return b"".join(tokens).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def coder(model: str) -> tuple[BytePairCoder, SpacedPieces]:
    """A worker's coder for ``model`` and its memory of encoded pieces."""
    own = BytePairCoder(model)
    return own, SpacedPieces(own.encode)


def code_documents(docs: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: its key, ``ids`` (four bytes per token id, little-endian)
    and ``decoded``, the text made from those ids again.

    ``tokenizer`` is the path of a byte-level tokenizer.json.  Null texts are empty;
    special tokens inside a text are recognised and none are added.
    """
    ship_package(docs.sparkSession)
    model = read_model(tokenizer)

    @F.pandas_udf("ids binary, decoded string")
    def code(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        own, pieces = coder(model)
        for batch in batches:
            ids = list(pieces(batch))
            yield pd.DataFrame({"ids": ids, "decoded": [own.decode(x) for x in ids]})

    return docs.select(F.col(f"`{key}`").alias(key), code(F.col(f"`{text}`")).alias("coded")).select(key, "coded.*")
