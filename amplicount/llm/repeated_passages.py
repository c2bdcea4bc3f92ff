"""Remove passages that an earlier document holds word for word.

A window is ``window`` consecutive words. The window's minimiser is the least
hash of the word groups in it; neighbouring windows mostly share it, and such a
run of windows travels as one packed string to the minimiser's bucket. There
the strings are cut into windows again and sorted, which brings equal windows
together and gives the smallest document id of each. A word goes if a window
over it also starts in a document with a smaller id.

Two steps keep the traffic small: minimisers that only one document has are
left out by a bitmap of fixed size (a false hit costs traffic, never results),
and equal strings become one before the shuffle. Buckets whose different strings
hold more than ``max_bucket`` windows are dealt out by window instead, so none
grows with the corpus or with a phrase that a document repeats.

Null and empty texts have no words. Rows with the same id never remove each
other's words; rows without an id come after all others.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from amplicount.llm.common import row_key, sortable_id, wrapped
from amplicount.operators.joins import small_side
from amplicount.session import materialize

#: Words of a group whose hash may be a minimiser: long enough to be rare.
GROUP = 8
#: Bits of the bitmap of shared minimisers: 16 MB at any size of the corpus.
BITS = 27
_ODD = np.random.default_rng(1).integers(1 << 62, size=GROUP + 1).astype(np.uint64) * np.uint64(2) + np.uint64(1)


def minimiser_runs(words: list[bytes], window: int) -> tuple[np.ndarray, np.ndarray]:
    """(starts, minimisers) of the runs of windows that share one; starts end with the window count."""
    n = len(words) - window + 1
    if n < 1:
        return np.zeros(1, np.int64), np.zeros(0, np.int64)
    group = min(GROUP, window)
    h = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    g = sum(h[j:len(h) - group + 1 + j] * _ODD[j] for j in range(group))
    g = (g ^ (g >> np.uint64(31))) * _ODD[GROUP]
    span, reach = 1, window - group + 1
    while 2 * span <= reach:
        g = np.minimum(g[:-span], g[span:])
        span *= 2
    least = np.minimum(g[:n], g[reach - span:reach - span + n]).view(np.int64)
    starts = np.flatnonzero(np.concatenate([[True], least[1:] != least[:-1]]))
    return np.append(starts, n), least[starts]


def _runs(docs: DataFrame, window: int, schema: str, rows: Callable) -> DataFrame:
    """A row for each run of windows of each document, as ``rows`` makes them."""

    def split(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for doc, key, text in zip(batch["id"].tolist(), batch["key"].tolist(), batch["text"], strict=True):
                words = (text or "").encode("utf-8", "replace").split()
                starts, least = minimiser_runs(words, window)
                out += rows(doc, key, words, starts.tolist(), least)
            yield pd.DataFrame(out, columns=[c.split()[0] for c in schema.split(", ")])

    return docs.select(sortable_id().alias("id"), row_key().alias("key"), "text").mapInPandas(split, schema)


def _packed(words: list[bytes], a: int, b: int, window: int) -> bytes:
    return b" ".join(words[a:b + window - 1])


def _shared_bitmap(runs: DataFrame) -> np.ndarray:
    """A bit for each hash slot in which two documents have minimisers."""
    slot = F.col("least").bitwiseAND((1 << BITS) - 1)
    shared = runs.groupBy(slot.alias("slot")).agg(F.min("id").alias("a"), F.max("id").alias("b")).where("a < b")
    parts = (shared.groupBy(F.shiftright("slot", 15).alias("part"))
             .agg(F.bitmap_construct_agg(F.col("slot").bitwiseAND(32767)).alias("bits")).collect())
    bits = np.zeros(1 << (BITS - 3), np.uint8)
    for part, own in parts:  # at most 4096 rows of 4 kB
        bits[part * 4096:(part + 1) * 4096] = np.frombuffer(own, np.uint8)
    return bits


def _cut(packed: bytes, window: int) -> Iterator[bytes]:
    ends = [i for i, c in enumerate(packed) if c == 32] + [len(packed)]
    starts = [0, *(e + 1 for e in ends[:-1])]
    return (packed[a:b] for a, b in zip(starts, ends[window - 1:], strict=False))


_FIRSTS = "least long, run long, firsts array<struct<a:long,b:long,first:long>>"


def _first_documents(strings: DataFrame, crowded: DataFrame, window: int) -> DataFrame:
    """The smallest document id of each window, by ranges of windows of each string.

    Strings of the minimisers in ``crowded`` are dealt out by window.
    """

    def ranges(firsts: list[int]) -> list[dict]:
        out: list[dict] = []
        for i, first in enumerate(firsts):
            if out and out[-1]["first"] == first:
                out[-1]["b"] = i + 1
            else:
                out.append({"a": i, "b": i + 1, "first": first})
        return out

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def bucket(least: int, rows: list[tuple]) -> list[tuple]:
            if len(rows) == 1 and rows[0][2] == rows[0][3]:
                return []  # one document
            windows = sorted((w, first, r, i) for r, (_, packed, first, _) in enumerate(rows)
                             for i, w in enumerate(_cut(packed, window)))
            firsts: list[dict[int, int]] = [{} for _ in rows]
            seen, first = None, 0
            for w, own, r, i in windows:  # of equal windows, the smallest id comes first
                if w != seen:
                    seen, first = w, own
                firsts[r][i] = first
            return [(least, run, ranges([own[i] for i in range(len(own))]))
                    for (run, _, _, _), own in zip(rows, firsts, strict=True)]

        held, least = [], None
        for batch in batches:
            out = []
            for at, *row in batch.itertuples(index=False):
                if at != least:
                    out += bucket(least, held) if held else []
                    held, least = [], at
                held.append(tuple(row))
            yield pd.DataFrame(out, columns=["least", "run", "firsts"])
        yield pd.DataFrame(bucket(least, held) if held else [], columns=["least", "run", "firsts"])

    @F.pandas_udf("array<binary>")
    def window_hashes(packed: pd.Series) -> pd.Series:
        return pd.Series([[xxhash.xxh3_128_digest(w) for w in _cut(p, window)] for p in packed])

    few = small_side(crowded, 200_000)
    usual = strings.join(few, "least", "left_anti").select("least", "run", "packed", "first", "last")
    usual = usual.repartition("least").sortWithinPartitions("least").mapInPandas(count, _FIRSTS)
    if crowded.isEmpty():
        return usual
    alone = strings.join(few, "least", "left_semi").select(
        "least", "run", "first", F.posexplode(window_hashes("packed")).alias("a", "w"))
    least_id = alone.groupBy("w").agg(F.min("first").alias("least_id"))
    each = F.struct(F.col("a").cast("long").alias("a"), (F.col("a") + 1).cast("long").alias("b"),
                    F.col("least_id").alias("first"))
    return usual.union(alone.join(least_id, "w").groupBy("least", "run").agg(F.collect_list(each).alias("firsts")))


def repeated_ranges(docs: DataFrame, window: int = 50, max_bucket: int = 100_000) -> DataFrame:
    """(key, gone): word ranges of each row that an earlier document holds too."""

    def names(doc, key, words, starts, least):
        runs = [xxhash.xxh64_intdigest(_packed(words, a, b, window), 42) for a, b in pairwise(starts)]
        return [(doc, key, a, m, run - (run >> 63 << 64), b - a)
                for (a, b), m, run in zip(pairwise(starts), least.tolist(), runs, strict=True)]

    runs = materialize(_runs(docs, window, "id long, key long, start long, least long, run long, windows long", names))
    sent = docs.sparkSession.sparkContext.broadcast(_shared_bitmap(runs))

    def strings(doc, key, words, starts, least):
        slot = least & ((1 << BITS) - 1)
        shared = sent.value[slot >> 3] >> (slot & 7).astype(np.uint8) & 1
        return [(doc, least[i], _packed(words, starts[i], starts[i + 1], window)) for i in np.flatnonzero(shared).tolist()]

    packed = _runs(docs, window, "id long, least long, packed binary", strings)
    packed = packed.groupBy("least", "packed").agg(F.min("id").alias("first"), F.max("id").alias("last"))
    packed = packed.select("*", F.xxhash64("packed").alias("run"))
    crowded = (runs.select("least", "run", "windows").distinct().groupBy("least").agg(F.sum("windows").alias("windows"))
               .where(F.col("windows") > max_bucket).select("least"))
    firsts = _first_documents(packed, materialize(crowded), window)
    earlier = F.filter("firsts", lambda r: r["first"] < F.col("id"))
    gone = F.transform(earlier, lambda r: F.struct((F.col("start") + r["a"]).alias("start"),
                                                   (F.col("start") + r["b"] + window - 1).alias("end")))
    return (runs.join(firsts, ["least", "run"]).select("key", gone.alias("gone")).where(F.size("gone") > 0)
            .groupBy("key").agg(F.flatten(F.collect_list("gone")).alias("gone")))


def remove_repeats(docs: DataFrame, window: int = 50) -> DataFrame:
    """Rows of ``docs`` under ``row``, with n_words, n_removed and the words kept, blank-joined."""

    @F.pandas_udf("n_words long, n_removed long, text string")
    def cut(text: pd.Series, gone: pd.Series) -> pd.DataFrame:
        rows = []
        for t, ranges in zip(text, gone, strict=True):
            words = (t or "").encode("utf-8", "replace").split()
            kept, at = [], 0
            for a, b in sorted((r["start"], r["end"]) for r in ranges) if ranges is not None else ():
                kept += words[at:a]
                at = max(at, b)
            kept += words[at:]
            rows.append((len(words), len(words) - len(kept), b" ".join(kept).decode()))
        return pd.DataFrame(rows, columns=["n_words", "n_removed", "text"])

    rows = wrapped(docs, key=row_key(), text=F.col("text")).join(repeated_ranges(docs, window), "key", "left")
    return rows.select("row", cut("text", "gone").alias("cut")).select("row", "cut.*")
