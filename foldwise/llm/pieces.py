"""Fast tokenization of running text by remembering the ids of its pieces.

Both kinds of tokenizer used here treat white space as a border, so a text can be
cut there without changing its tokens.  Frequent pieces are then encoded once per
worker instead of once per occurrence.  Token ids are passed as bytes, four per
id (little-endian), which join and slice quickly.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Callable, Iterable
from functools import lru_cache

# Distinct pieces that a worker remembers (250 bytes each) before it starts anew, and characters of
# text that are cut at once.
REMEMBERED, CHUNK = 1_000_000, 1 << 20

Encode = Callable[[list[str]], list[bytes]]


def read_model(path: str) -> str:
    """The text of a tokenizer.json, which tasks get along with their code."""
    with open(path, encoding="utf-8") as file:
        return file.read()


@lru_cache(maxsize=4)
def library_encoder(model: str) -> Encode:
    """Ids of the tokenizers library for the text of a tokenizer.json file."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # one task has one core
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(model)
    tokenizer.no_padding()
    tokenizer.no_truncation()
    return lambda texts: [array("I", x.ids).tobytes()
                          for x in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]


def chunks(texts: Iterable[str | None]) -> Iterable[list[str]]:
    """The texts (null: empty) in lists of about ``CHUNK`` characters."""
    part, size = [], 0
    for text in texts:
        part.append(text or "")
        size += len(part[-1])
        if size >= CHUNK:
            yield part
            part, size = [], 0
    yield part


class Memory(dict):
    """Ids by piece; a piece that is not known reads as None and is noted in ``new``."""

    def __init__(self, *known):
        super().__init__(*known)
        self.new: list[str] = []

    def __missing__(self, piece: str) -> None:
        self.new.append(piece)

    def take_new(self) -> list[str]:
        new, self.new = list(set(self.new)), []
        return new

    def fill(self, ids: list[bytes | None], pieces: list[str]) -> bool:
        """Look up again what was new; False if a piece has no ids of its own."""
        at = -1
        try:
            while True:
                at = ids.index(None, at + 1)
                ids[at] = self[pieces[at]]
                if ids[at] is None:
                    return False
        except ValueError:  # none is left
            return True


class WordPieces:
    """For tokenizers that drop white space: every blank is a border."""

    def __init__(self, encode: Encode):
        self.encode, self.known = encode, Memory({"": b""})

    def __call__(self, texts: Iterable[str | None]) -> Iterable[bytes]:
        for part in chunks(texts):
            if len(self.known) > REMEMBERED:
                self.known = Memory({"": b""})
            cut = [text.replace("\n", " ").split(" ") for text in part]
            found = [list(map(self.known.__getitem__, pieces)) for pieces in cut]
            new = self.known.take_new()
            self.known.update(zip(new, self.encode(new)))
            for ids, pieces in zip(found, cut):
                self.known.fill(ids, pieces)
                yield b"".join(ids)


class SpacedPieces:
    """For byte-level tokenizers, where a word's token holds the blank before it.

    A text is cut before each blank and line feed that has other characters on
    both sides.  Texts with runs of white space, or white space at an end, are
    encoded whole, as such runs are split by what follows them.
    """

    def __init__(self, encode: Encode):
        self.encode, self.known, self.first = encode, Memory(), Memory()

    def learn(self) -> None:
        """Encode the new pieces; those that touch further white space get None."""
        safe = []
        for piece in self.known.take_new():
            word = piece[1:] if piece[:1] == "\n" else piece
            if word and not word[0].isspace() and not word[-1].isspace():
                safe.append(piece)
            else:
                self.known[piece] = None
        self.known.update(zip(safe, self.encode([x if x[0] == "\n" else " " + x for x in safe])))
        new = self.first.take_new()
        self.first.update(zip(new, self.encode(new)))

    def __call__(self, texts: Iterable[str | None]) -> Iterable[bytes]:
        for part in chunks(texts):
            if len(self.known) > REMEMBERED:
                self.known, self.first = Memory(), Memory()
            cut = [text.replace("\n", " \n").split(" ") for text in part]
            found = [list(map(self.known.__getitem__, pieces)) for pieces in cut]
            starts = [self.first[pieces[0]] for pieces in cut]
            self.learn()
            for text, pieces, ids, start in zip(part, cut, found, starts):
                if self.known.fill(ids, pieces):
                    ids[0] = self.first[pieces[0]] if start is None else start
                    yield b"".join(ids)
                else:
                    yield self.encode([text])[0]


@lru_cache(maxsize=4)
def word_ids(model: str) -> WordPieces:
    """A worker's memory of words for a tokenizer.json text that drops white space."""
    return WordPieces(library_encoder(model))


@lru_cache(maxsize=4)
def spaced_ids(model: str) -> SpacedPieces:
    """A worker's memory of words for a byte-level tokenizer.json text."""
    return SpacedPieces(library_encoder(model))
