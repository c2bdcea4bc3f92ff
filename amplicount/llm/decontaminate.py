"""Find and remove passages of benchmark items in training documents.

A generalised suffix automaton holds the normalised words of all items. The
words of a document stream through it, and the automaton's state gives the
longest passage ending at each word that any item has too. Where that is at
least a window (``window`` words, or a whole item of fewer), the window's words
are hit. A document is contaminated when hits reach ``max_share`` of its words.

Words are runs of ASCII letters and digits (in lower case) and of non-ASCII
characters. Null and empty texts have no words, items without words match
nothing, equal items both count, and an empty benchmark hits nothing. The
automaton of at most ``MAX_CHARS`` characters of items is sent to the tasks; a
larger benchmark is matched in blocks, one pass over the documents each.
"""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from amplicount.llm.common import PLAIN_WORDS, wrapped
from amplicount.session import materialize

#: Benchmark text per automaton: its states take some hundred times as many bytes at most.
MAX_CHARS = 2_000_000
_WORD = re.compile(rb"[^ ]+")


class PassageAutomaton:
    """Suffix automaton over the words of all items, with the items of each window."""

    def __init__(self, items: list[tuple[int, str | None]], window: int = 13):
        self.vocabulary: dict[bytes, int] = {}
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        texts = []
        for item, text in items:
            words = (text or "").encode("utf-8", "replace").translate(PLAIN_WORDS).split()
            ids = [self.vocabulary.setdefault(w, len(self.vocabulary)) for w in words]
            if ids:
                texts.append((item, ids))
                self._add(ids)
        #: Items by (state of a window, its length).
        self.items: dict[tuple[int, int], set[int]] = defaultdict(set)
        self.sizes = sorted({min(window, len(ids)) for _, ids in texts}, reverse=True)
        for item, ids in texts:
            size = min(window, len(ids))
            for end, state, length in self._walk(ids):
                if length >= size and end + 1 >= size:
                    self.items[self._suffix(state, size), size].add(item)

    def _add(self, ids: list[int]) -> None:
        """Extend the automaton by one item, starting again from its root."""
        nxt, link, length = self.next, self.link, self.length

        def split(p: int, c: int, q: int) -> int:
            copy = len(nxt)
            nxt.append(dict(nxt[q]))
            link.append(link[q])
            length.append(length[p] + 1)
            link[q] = copy
            while p >= 0 and nxt[p].get(c) == q:
                nxt[p][c] = copy
                p = link[p]
            return copy

        last = 0
        for c in ids:
            if (q := nxt[last].get(c)) is not None:
                last = q if length[q] == length[last] + 1 else split(last, c, q)
                continue
            new, p = len(nxt), last
            nxt.append({})
            link.append(0)
            length.append(length[last] + 1)
            while p >= 0 and c not in nxt[p]:
                nxt[p][c] = new
                p = link[p]
            if p >= 0:
                q = nxt[p][c]
                link[new] = q if length[q] == length[p] + 1 else split(p, c, q)
            last = new

    def _walk(self, ids: list[int]):
        """(position, state, length) of the longest known passage ending at each word."""
        nxt, link, length = self.next, self.link, self.length
        state = size = 0
        for i, c in enumerate(ids):
            while state and c not in nxt[state]:
                state = link[state]
                size = length[state]
            if (to := nxt[state].get(c)) is not None:
                state, size = to, size + 1
            yield i, state, size

    def _suffix(self, state: int, size: int) -> int:
        """The state that holds the last ``size`` words of a passage in ``state``."""
        while self.length[self.link[state]] >= size:
            state = self.link[state]
        return state

    def match(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[int]]:
        """Hit word ranges (start, end), merged, and the items whose windows occur."""
        if not self.sizes:
            return [], set()
        ids = np.fromiter(map(self.vocabulary.get, words, [-1] * len(words)), np.int64, len(words))
        # A window lies within a run of words that items have.
        edges = np.flatnonzero(np.diff(np.concatenate([[0], ids >= 0, [0]]).astype(np.int8)))
        hits: list[tuple[int, int]] = []
        items: set[int] = set()
        for start, end in edges.reshape(-1, 2)[(edges[1::2] - edges[::2]) >= self.sizes[-1]].tolist():
            for i, state, length in self._walk(ids[start:end].tolist()):
                for size in self.sizes:
                    if size > length:
                        continue
                    state = self._suffix(state, size)
                    if own := self.items.get((state, size)):
                        items |= own
                        a, b = start + i + 1 - size, start + i + 1
                        while hits and hits[-1][1] >= a:
                            a = min(a, hits.pop()[0])
                        hits.append((a, b))
        return hits, items


#: The id under which items without one are reported.
NO_ID = -1
_FOUND = "n_words long, hits array<struct<start:long,end:long>>, items array<long>"


def _finder(sent: Broadcast):
    """A column function that matches texts with a broadcast automaton.

    Marked nondeterministic, as a filter on its result would else run it twice.
    """

    @F.pandas_udf(_FOUND)
    def find(text: pd.Series) -> pd.DataFrame:
        rows = []
        for t in text:
            words = (t or "").encode("utf-8", "replace").translate(PLAIN_WORDS).split()
            hits, items = sent.value.match(words)
            rows.append((len(words), [{"start": a, "end": b} for a, b in hits], sorted(items)))
        return pd.DataFrame(rows, columns=["n_words", "hits", "items"])

    return find.asNondeterministic()


def _covered(ranges) -> int:
    """Words in at least one of the hit ranges."""
    total = upto = 0
    for a, b in sorted((r["start"], r["end"]) for r in ranges):
        total += max(0, b - max(a, upto))
        upto = max(upto, b)
    return total


def _contaminated(max_share: float) -> Column:
    return (F.col("n_hit") > 0) & (F.col("n_hit") >= F.lit(max_share) * F.col("n_words"))


def find_passages(docs: DataFrame, benchmark: DataFrame, window: int = 13, max_chars: int = MAX_CHARS) -> DataFrame:
    """Rows of ``docs`` under ``row``, with n_words, hit word ranges and the ids of found items."""
    size = benchmark.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = -(-size // max_chars) or 1
    out = wrapped(docs, text=docs["text"])
    for block in range(blocks):
        own = benchmark.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        own = own.select(F.coalesce("item_id", F.lit(NO_ID)), "text")
        sent = docs.sparkSession.sparkContext.broadcast(PassageAutomaton([tuple(r) for r in own.collect()], window))
        find = _finder(sent)
        out = out.withColumn("now", find("text"))
        if block:
            both = lambda c: F.array_distinct(F.concat(f"found.{c}", f"now.{c}"))
            out = out.withColumn("now", F.struct("now.n_words", both("hits").alias("hits"), both("items").alias("items")))
        out = out.select("row", "text", F.col("now").alias("found"))
        if block < blocks - 1:  # one automaton in memory at a time
            out = materialize(out)
    return out.select("row", "found.*")


def judged(found: DataFrame, max_share: float = 0.05) -> DataFrame:
    """Adds n_hit, n_items, items_sha256 and ``contaminated`` to found passages."""

    @F.pandas_udf("n_hit long, items_sha256 string")
    def digest(hits: pd.Series, items: pd.Series) -> pd.DataFrame:
        names = [",".join(sorted(map(str, x))) for x in items]
        return pd.DataFrame({"n_hit": [_covered(h) for h in hits],
                             "items_sha256": [hashlib.sha256(x.encode()).hexdigest() for x in names]})

    out = found.withColumn("d", digest("hits", "items")).select("*", "d.*", F.size("items").cast("long").alias("n_items"))
    return out.drop("d").withColumn("contaminated", _contaminated(max_share))


def remove_passages(docs: DataFrame, benchmark: DataFrame, window: int = 13, max_share: float = 0.05) -> DataFrame:
    """``docs`` without contaminated documents, and without hit passages in the others."""

    @F.pandas_udf("n_hit long, text string")
    def cut(text: pd.Series, hits: pd.Series) -> pd.DataFrame:
        def one(t: str, ranges) -> str:
            raw = t.encode("utf-8", "replace")
            words = [m.span() for m in _WORD.finditer(raw.translate(PLAIN_WORDS))]
            parts, at = [], 0
            for a, b in sorted((r["start"], r["end"]) for r in ranges):
                parts.append(raw[at:max(at, words[a][0])])
                at = max(at, words[b - 1][1])
            return b"".join([*parts, raw[at:]]).decode("utf-8", "replace")

        left = [t if t is None or not len(h) else one(t, h) for t, h in zip(text, hits, strict=True)]
        return pd.DataFrame({"n_hit": [_covered(h) for h in hits], "text": pd.Series(left, dtype=object)})

    rows = find_passages(docs, benchmark, window)
    rows = rows.select("row", "n_words", cut.asNondeterministic()("row.text", "hits").alias("rest"))
    rows = rows.select("row", "n_words", "rest.*").where(~_contaminated(max_share))
    return rows.select(F.col("row").withField("text", F.col("text")).alias("row")).select("row.*")
