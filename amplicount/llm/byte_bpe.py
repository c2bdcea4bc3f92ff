"""Byte-level BPE: whole texts to token ids and back.

A text is cut by a split pattern, and each piece is encoded by itself. In a BPE
encoding, every prefix of a piece has exactly one last token that fits the
encoding of what stands before it. ``Piece`` stores that token for each
prefix: of the tokens that end there, the one that fits. Walking back from the end
gives the ids. So appending bytes leaves all stored tokens as
they are, and after an edit only the tokens near it are worked out again.

Equal stretches of text are encoded once and then looked up. Null and empty texts
have no ids. Repeated rows are each encoded.
"""

from __future__ import annotations

import base64
import functools
import math
from array import array
from collections.abc import Callable, Iterable, Iterator

import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from amplicount.llm.common import wrapped

#: English contractions, then runs of letters, of digits and of other marks, each with
#: one blank before it, then white space.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
_CUT, _OTHER_BLANK = regex.compile(r" (?=\S)"), regex.compile(r" (?!\S)")
#: Encoded stretches, encoded pieces, and results of each kind about tokens, that a worker process keeps.
MAX_STRETCHES = 500_000
MAX_RESULTS = 1_000_000


class _Lookup(dict):
    """Results of a function of one key, kept until there are too many."""

    def __init__(self, function: Callable):
        self.function = function

    def __missing__(self, key):
        if len(self) >= MAX_RESULTS:
            self.clear()
        result = self[key] = self.function(key)
        return result


class BytePairs:
    """A vocabulary of byte strings, in the order in which BPE merges them."""

    def __init__(self, tokens: list[bytes]):
        self.tokens, self.sizes = tokens, list(map(len, tokens))
        self.ids = {token: i for i, token in enumerate(tokens)}
        self.longest = max(self.sizes)
        # The two tokens that merge into each longer one. One without stands for whole pieces only.
        self.parts: dict[int, tuple[int, int]] = {}
        for i, token in enumerate(tokens):
            self._take_apart(i, token)
        #: What has been read, as far back as it begins a token, numbered; and the longest token at its end.
        self.begun, self.top = [b""], [-1]
        self.number = {t[:n]: None for t in tokens for n in range(1, len(t) + 1)} | {b"": 0}
        self.step = _Lookup(lambda key: self._read(self.begun[key >> 8] + bytes([key & 255])))
        self.shorter = _Lookup(lambda token: self._ending(tokens[token][1:]))
        #: Whether two tokens, as first * 2**32 + second, are the encoding of their bytes together.
        self.fits = _Lookup(lambda pair: self._meet(pair >> 32, pair & 0xFFFFFFFF))

    def _read(self, data: bytes) -> int:
        while data not in self.number:
            data = data[1:]
        if self.number[data] is None:
            self.number[data] = len(self.begun)
            self.begun.append(data)
            self.top.append(self._ending(data))
        return self.number[data]

    def _ending(self, data: bytes) -> int:
        """The longest token at the end of ``data``."""
        while len(data) > 1 and self.ids.get(data) not in self.parts:
            data = data[1:]
        return self.ids[data]

    def _take_apart(self, i: int, token: bytes) -> None:
        for at in range(1, len(token)):
            a, b = self.ids.get(token[:at], i), self.ids.get(token[at:], i)
            if a < i and b < i and self._meet(a, b, i):
                self.parts[i] = a, b
                return

    def _meet(self, a: int, b: int, until: float = math.inf) -> bool:
        """Whether no merge crosses the border between ``a`` and ``b`` before ``until``.

        Goes back in time: of the two tokens at the border, the later one is
        taken apart. A merge across the border would have come first if it ranks
        before the merges that used up its two tokens; of equal ones, the left
        comes first.
        """
        a_used, b_used = until, until - 1
        while True:
            across = self.ids.get(self.tokens[a] + self.tokens[b])
            if across is not None and across < a_used and across <= b_used:
                return False
            if a in self.parts and (a > b or b not in self.parts):
                a_used, a = a, self.parts[a][1]
            elif b in self.parts:
                b_used, b = b, self.parts[b][0]
            else:
                return True


class Piece:
    """Bytes, with the last token of the encoding of each of their prefixes.

    ``last[i]`` belongs to the first i + 1 bytes, and ``begun[i]`` is what the
    first i bytes end in that begins a token.
    """

    def __init__(self, pairs: BytePairs):
        self.pairs, self.data, self.last, self.begun = pairs, b"", [], [0]

    def append(self, more: bytes) -> None:
        """Add bytes; what is stored stays as it is."""
        pairs, last, states = self.pairs, self.last, self.begun
        step, top, shorter, sizes, fits = pairs.step, pairs.top, pairs.shorter, pairs.sizes, pairs.fits
        begun = states[-1]
        for at, byte in enumerate(more, len(last)):
            begun = step[begun << 8 | byte]
            token = top[begun]
            while (before := at - sizes[token]) >= 0 and not fits[last[before] << 32 | token]:
                token = shorter[token]
            last.append(token)
            states.append(begun)
        self.data += more

    def keep(self, size: int) -> None:
        """Drop all but the first ``size`` bytes."""
        self.data = self.data[:size]
        del self.last[size:], self.begun[size + 1:]

    def edit(self, at: int, cut: int, new: bytes) -> None:
        """Put ``new`` in the place of ``cut`` bytes at ``at``.

        Once as many last tokens behind the edit as the longest token has bytes
        are the old ones, all others are too.
        """
        after, last, begun = self.data[at + cut:], self.last[at + cut:], self.begun[at + cut + 1:]
        self.keep(at)
        self.append(new)
        size = self.pairs.longest
        for done in range(0, len(after), size):
            self.append(after[done:done + size])
            if self.last[-size:] == last[done:done + size]:
                self.data += after[done + size:]
                self.last += last[done + size:]
                self.begun += begun[done + size:]
                return

    def become(self, data: bytes) -> None:
        """Turn into ``data``, from the first byte that differs."""
        same = min(len(data), len(self.data))
        while data[:same] != self.data[:same]:
            same -= 1
        self.keep(same)
        self.append(data[same:])

    def ids(self) -> list[int]:
        """The encoding, from its end to its beginning and turned round."""
        whole = self.pairs.ids.get(self.data)
        if whole is not None:
            return [whole]
        ids, at, last, sizes = [], len(self.last) - 1, self.last, self.pairs.sizes
        while at >= 0:
            ids.append(token := last[at])
            at -= sizes[token]
        ids.reverse()
        return ids


class TextEncoder:
    """Ids of whole texts, as little-endian unsigned 32-bit numbers.

    A blank before a visible character always begins a piece. So a text is cut at
    these blanks first, and what stands between them is encoded once. New pieces
    are encoded in sorted order, each from where it differs from the one before.
    """

    def __init__(self, ranks: bytes, split: str = SPLIT):
        lines = sorted((int(rank), base64.b64decode(token)) for token, rank in map(bytes.split, ranks.splitlines()))
        self.pairs = BytePairs([token for _, token in lines])
        self.pieces = regex.compile(split)
        self.known: dict[str, bytes] = {}
        self.coded: dict[bytes, bytes] = {}

    def _encode(self, stretches: Iterable[str]) -> Iterator[bytes]:
        cut = [tuple([p.encode() for p in self.pieces.findall(s)]) for s in stretches]
        piece, ids = Piece(self.pairs), self.coded
        new = {p for own in cut for p in own}
        if len(ids) + len(new) > MAX_STRETCHES:
            ids.clear()
        for data in sorted(new.difference(ids)):
            piece.become(data)
            ids[data] = array("I", piece.ids()).tobytes()
        return (b"".join(map(ids.__getitem__, own)) for own in cut)

    def ids(self, texts: Iterable[str | None]) -> list[bytes]:
        cut = [_CUT.split(t) if _OTHER_BLANK.search(t) else t.split(" ") for t in (t or "" for t in texts)]
        known, new = self.known, set()
        for _, *rest in cut:
            new.update(rest)
        fresh = new.difference(known)
        if len(known) + len(fresh) > MAX_STRETCHES:
            known.clear()
            fresh = new
        known.update(zip(fresh, self._encode([" " + s for s in fresh]), strict=True))
        firsts = self._encode([first for first, *_ in cut])
        return [first + b"".join(map(known.__getitem__, rest)) for first, (_, *rest) in zip(firsts, cut, strict=True)]

    def text(self, ids: bytes | None) -> bytes:
        return b"".join(map(self.pairs.tokens.__getitem__, array("I", ids or b"")))


@functools.lru_cache(1)
def _encoder(ranks: bytes, split: str) -> TextEncoder:
    """A worker process keeps its encoder from task to task."""
    return TextEncoder(ranks, split)


def _columns(ranks: str, split: str):
    """The functions that encode and decode a column, for the rank file at ``ranks``.

    The session reads the file once and sends it to the tasks.
    """
    with open(ranks, "rb") as f:
        sent = SparkSession.active().sparkContext.broadcast(f.read())

    @F.pandas_udf("binary")
    def encode(text: pd.Series) -> pd.Series:
        return pd.Series(_encoder(sent.value, split).ids(text), dtype=object)

    @F.pandas_udf("binary")
    def decode(ids: pd.Series) -> pd.Series:
        return ids.map(_encoder(sent.value, split).text)

    return encode, decode


def encode(docs: DataFrame, ranks: str, text: str = "text", split: str = SPLIT) -> DataFrame:
    """Rows of ``docs`` under ``row``, with ``ids``: little-endian unsigned 32-bit numbers."""
    return wrapped(docs, ids=_columns(ranks, split)[0](F.col(text)))


def decode(encoded: DataFrame, ranks: str, ids: str = "ids") -> DataFrame:
    """All columns, and the ``bytes`` that the ids stand for."""
    return encoded.select("*", _columns(ranks, SPLIT)[1](F.col(ids)).alias("bytes"))
