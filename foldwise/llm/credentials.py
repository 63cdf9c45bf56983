"""Secrets in text: known forms, and incompressible strings in sensitive context.

Known forms are assignments to a sensitive name, access key ids and long
hexadecimal strings.  Further strings are judged by novelty: a candidate near a
sensitive word is compressed together with the text around it, by zstandard
primed with a dictionary of common identifiers.  Names and words cost few bytes
beyond their surroundings; generated credentials cost nearly their entropy.
A long word that is new to its surroundings also costs much there, so candidates
without digits must be long in a second code too, which spells common words cheaply.

A null text is an empty one and holds nothing.  Spans count code points, the end
excluded, and texts are read whole.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldwise.session import ship_package

KINDS = ["assign", "access", "hex", "novel"]
SPANS = "array<struct<kind:string,start:int,end:int>>"

ASSIGN = re.compile(
    r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ASSIGN_NAMES = ("passw", "secret", "token", "key")
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{32,}")

CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{16,}")
NUMBER = re.compile(r"(?<![A-Za-z0-9])[0-9]+(?![A-Za-z0-9])")
SENSITIVE = re.compile(
    r"passw|passphrase|pwd|secret|token|credential|private|signature|bearer|authoriz|cookie|session|"
    r"(?:api|access|auth|encryption|license|signing)[ _-]?key", re.I | re.A)
# Characters before a candidate that are searched for a sensitive word, and those on
# either side that it is compressed with.
REACH, AROUND = 48, 256
# Compressed bytes that each character must add: random base-16 text needs 0.5.
NOVELTY = 0.45
# Bits a character that candidates without digits must cost by their letter pairs:
# words and names need about 4, random letters over 6.
SPELLED = 5.3

IDENTIFIERS = (
    "import from return function class public private static const string number boolean integer value values "
    "index length self this null true false none default config settings environment application connection "
    "database username password secret token access_key api_key client_id client_secret authorization bearer "
    "session cookie request response header content-type application/json charset utf-8 http https www localhost "
    "example.com github.com version package dependencies install license copyright description author name title "
    "created_at updated_at timestamp datetime 2023-01-01T00:00:00 0123456789 abcdefghijklmnopqrstuvwxyz "
    "ABCDEFGHIJKLMNOPQRSTUVWXYZ get set put post delete update select insert where order limit")
# Words whose letter pairs stand for those of common languages and of program text.
SPELLING = (
    "the of and to in is that for it as was with be by on not he his but at are this have from or had an they which "
    "one you were all her she there would their we him been has when who will no more if out so said what up its "
    "about than into them can only other time new some could these two may first then do any like my now over such "
    "our man me even most made after also did many off before must well back through years where much your way down "
    "should because long each just those people how too little state good very make world still own see men work here "
    "get both between life being under never day same another know while last might us great old year come since "
    "against go came right used take three information international development management organization "
    "administration communication responsibility application configuration authentication authorization environment "
    "relationship understanding characteristic representation implementation requirements specification "
    "transformation approximately particularly unfortunately nevertheless simultaneously recommendation documentation "
    "acknowledgement independent comprehensive productive proportion interdisciplinary psychological philosophical "
    "technological electromagnetic photographer experimental establishment government request response session token "
    "secret password credential private public access key provider factory manager service client server handler "
    "context default connection database settings value object function method property attribute parameter argument "
    "index length array string number boolean integer double buffer stream reader writer parser builder controller "
    "repository exception error message event listener callback thread process system file path directory output "
    "input format version update delete insert select create remove append replace check validate initialize register "
    "execute schedule expire refresh cookie header body query filter sort group join merge split batch partition "
    "window column table schema frame der die und den von zu das mit sich des auf für ist im dem nicht ein eine als "
    "auch es an werden aus er hat dass sie nach wird bei einer um am sind noch wie einem über einen so zum war haben "
    "nur oder aber vor zur bis mehr durch man sein wurde gesellschaft versicherung bundes ausbildung geschwindigkeit "
    "rechtsschutz verwaltung wissenschaft entwicklung möglichkeit le la les de des et en un une du que est pour qui "
    "dans par plus pas au sur ne se ce il sont avec son mais comme ou elle leur nous vous tout fait être deux même "
    "aussi développement gouvernement établissement administration constitutionnellement el los las que por con para "
    "una su al lo como más pero sus ya este sí porque esta entre cuando muy sin sobre también hasta hay donde quien "
    "desde todo durante responsabilidad desarrollo información ")
_COMPRESSOR = None


def _letters(text: str) -> str:
    """``text`` in lower case with one blank around each word; capitals begin words."""
    return re.sub(r"[^a-z]+", " ", f" {re.sub(r'(?<=[a-z])(?=[A-Z])', ' ', text)} ".lower())


def _pair_bits() -> dict[tuple[str, str], float]:
    known = _letters(SPELLING)
    pairs, firsts = Counter(zip(known, known[1:])), Counter(known[:-1])
    signs = " abcdefghijklmnopqrstuvwxyz"
    return {(a, b): -math.log2((pairs[a, b] + 0.3) / (firsts[a] + 0.3 * len(signs))) for a in signs for b in signs}


PAIR_BITS = _pair_bits()


def spelled_bits(candidate: str) -> float:
    """Length of ``candidate`` in a code for the letter pairs of common words."""
    letters = _letters(candidate)
    return sum(map(PAIR_BITS.__getitem__, zip(letters, letters[1:])))


def added_bytes(before: str, candidate: str, after: str) -> int:
    """Compressed size that ``candidate`` adds to the text around it."""
    global _COMPRESSOR
    if _COMPRESSOR is None:
        known = zstandard.ZstdCompressionDict(IDENTIFIERS.encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        _COMPRESSOR = zstandard.ZstdCompressor(level=9, dict_data=known, write_content_size=False)
    size = lambda text: len(_COMPRESSOR.compress(text.encode("utf-8", "replace")))
    return size(before + candidate + after) - size(before + after)


def known_spans(text: str) -> list[tuple[str, int, int]]:
    """Non-overlapping matches of each known form."""
    found = []
    lower = text.lower()
    if any(name in lower for name in ASSIGN_NAMES):
        found += [("assign", m.start(), m.end()) for m in ASSIGN.finditer(text) if len(m[1]) >= 8]
    found += [("access", m.start(), m.end()) for m in ACCESS.finditer(text) if m.end() - m.start() >= 16]
    found += [("hex", m.start(), m.end()) for m in HEX.finditer(text)]
    return found


def _union(spans: list[tuple[str, int, int]]) -> list[tuple[int, int]]:
    """The places that ``spans`` cover, in order and apart from each other."""
    found: list[tuple[int, int]] = []
    for _, start, end in sorted(spans, key=lambda s: s[1]):
        if found and start <= found[-1][1]:
            found[-1] = (found[-1][0], max(end, found[-1][1]))
        else:
            found.append((start, end))
    return found


def _plain(candidate: str) -> bool:
    """Whether words and numbers that stand apart make up ``candidate``, as in a dated file name."""
    words = NUMBER.sub("", candidate)
    return not any(c.isdigit() for c in words) and spelled_bits(words) <= SPELLED * len(words)


def novel_spans(text: str, known: list[tuple[str, int, int]]) -> list[tuple[str, int, int]]:
    """Incompressible strings near a sensitive word that no known form covers.

    Copies of a string are taken out of its surroundings, or each would make the other look
    known."""
    found, covered, at = [], _union(known), 0
    for m in CANDIDATE.finditer(text):
        start, end = m.span()
        while at < len(covered) and covered[at][1] <= start:
            at += 1
        if at < len(covered) and covered[at][0] < end:
            continue
        if not SENSITIVE.search(text, max(0, start - REACH), start) or _plain(m[0]):
            continue
        reach = AROUND + end - start
        before = text[max(0, start - reach):start].replace(m[0], " ")[-AROUND:]
        after = text[end:end + reach].replace(m[0], " ")[:AROUND]
        if added_bytes(before, m[0], after) >= NOVELTY * (end - start):
            found.append(("novel", start, end))
    return found


def find_secrets(text: str | None) -> list[tuple[str, int, int]]:
    """All (kind, start, end) of ``text`` by start, then in the order of ``KINDS``."""
    if not text:
        return []
    known = known_spans(text)
    return sorted(known + novel_spans(text, known), key=lambda s: (s[1], KINDS.index(s[0])))


def masked(text: str | None, mask: str = "[secret]") -> str | None:
    """``text`` with each run of overlapping spans replaced by ``mask``."""
    parts, last = [], 0
    for _, start, end in find_secrets(text):
        if start >= last:
            parts += [text[last:start], mask]
        last = max(last, end)
    return "".join([*parts, text[last:]]) if parts else text


def secret_spans(text: Column) -> Column:
    """The secrets of a text column as an array of (kind, start, end)."""
    @F.pandas_udf(SPANS)
    def spans(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([[dict(zip(("kind", "start", "end"), s)) for s in find_secrets(t)] for t in batch],
                            dtype=object)

    return spans(text)


def mask_secrets(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with the secrets in ``text`` masked; rows and other columns are unchanged."""
    ship_package(docs.sparkSession)

    @F.pandas_udf("string")
    def mask(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([masked(t) for t in batch], dtype=object)

    return docs.withColumn(text, mask(F.col(f"`{text}`")))


def scan_secrets(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: its key and ``secrets``, an array of (kind, start, end)."""
    ship_package(docs.sparkSession)
    return docs.select(F.col(f"`{key}`").alias(key), secret_spans(F.col(f"`{text}`")).alias("secrets"))
