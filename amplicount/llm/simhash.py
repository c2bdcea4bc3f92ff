"""Near-duplicates by SimHash fingerprints, linked within a bit distance.

The fingerprint of a text has a bit set where over half of the hashes of its
word shingles have it. Distinct fingerprints that differ in at most
``max_bits`` bits are found with BK-trees: the children of a node are keyed by
their Hamming distance to it, and a search follows only the edges within the
radius of the searched one's own distance.

Two fingerprints within k bits agree in one of k + 1 blocks of bits. So each
fingerprint goes to one shard per block, and a tree covers one shard. A shard
with more than ``max_shard`` fingerprints is dealt out again over blocks of its
remaining bits, which loses no link, so no tree grows with the corpus. A shard
returns links to the first member of each group it finds, not all pairs.

Null and empty texts have the fingerprint zero and are linked like any other.
A row without an id never names a group that has an id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from amplicount.llm.common import row_key, sortable_id, wrapped
from amplicount.llm.components import components
from amplicount.session import materialize

_BYTE_BITS = ((np.arange(256)[:, None] >> np.arange(8)) & 1).astype(np.int64)
_CHUNK = 1 << 20
#: Searches that run side by side in a task.
_SEARCHES = 4096


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """The 64-bit SimHash of a whole text, as a signed long."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined, size = b" ".join(words), min(shingle, len(words))
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = np.concatenate([[0], ends[:-size]])
    ends, n = ends[size - 1:] - 1, len(words) - size + 1
    ones = np.zeros(64, np.int64)
    digest = xxhash.xxh64_intdigest
    for at in range(0, n, _CHUNK):
        spans = zip(starts[at:at + _CHUNK].tolist(), ends[at:at + _CHUNK].tolist(), strict=True)
        hashes = np.array([digest(joined[a:b], 42) for a, b in spans], "<u8")
        cells = hashes.view(np.uint8).reshape(-1, 8) + np.arange(8) * 256
        counts = np.bincount(cells.ravel(), minlength=2048).reshape(8, 256)
        ones += (counts @ _BYTE_BITS).ravel()
    bits = np.packbits(2 * ones > n, bitorder="little")
    return int(bits.view("<i8")[0])


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """(id, key, fp) of every row."""

    @F.pandas_udf("long")
    def fp(text: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle) for t in text], dtype="int64")

    return docs.select(sortable_id().alias("id"), row_key().alias("key"), fp("text").alias("fp"))


def bk_groups(fps: np.ndarray, shard: np.ndarray, max_bits: int) -> np.ndarray:
    """For each fingerprint, the index of the first one of its group within its shard.

    Builds one BK-tree per shard, all of them a level at a time, then runs all
    searches side by side.
    """
    n = len(fps)
    node_of = np.full(n, -1)      # parent in the tree
    edge = np.zeros(n, np.int64)  # distance to it
    _, roots, group = np.unique(shard, return_index=True, return_inverse=True)
    root_of, left = roots[group], np.arange(n)
    while len(left):
        # The first of each group is a node; the others go below it, by their distance.
        _, first, back = np.unique(group, return_index=True, return_inverse=True)
        top = left[first][back]
        below = left != top
        left, top = left[below], top[below]
        node_of[left], edge[left] = top, np.bitwise_count(fps[left] ^ fps[top])
        group = top * 65 + edge[left]
    inner = np.flatnonzero(node_of >= 0)
    child_key = node_of[inner] * 65 + edge[inner]
    order = np.argsort(child_key, kind="stable")
    inner, child_key = inner[order], child_key[order]

    label = np.arange(n)

    def find(x: np.ndarray) -> np.ndarray:
        while True:
            up = label[x]
            if np.array_equal(up, x):
                return x
            label[x] = label[up]
            x = up

    for at in range(0, n, _SEARCHES):
        query = np.arange(at, min(n, at + _SEARCHES))
        node = root_of[query]
        while len(query):
            far = np.bitwise_count(fps[query] ^ fps[node]).astype(np.int64)
            near = (far <= max_bits) & (query != node)
            a, b = query[near], node[near]
            while len(a):
                a, b = find(a), find(b)
                apart = a != b
                a, b = a[apart], b[apart]
                np.minimum.at(label, np.maximum(a, b), np.minimum(a, b))
            lo = np.searchsorted(child_key, node * 65 + np.maximum(far - max_bits, 0))
            hi = np.searchsorted(child_key, node * 65 + np.minimum(far + max_bits, 64), side="right")
            many = hi - lo
            step = np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many)
            query, node = np.repeat(query, many), inner[np.repeat(lo, many) + step]
    return find(label.copy())


def _deal(rows: DataFrame, width: int, blocks: int) -> tuple[DataFrame, int]:
    """Each row once per block of its remaining bits, keyed by the block's value."""
    size = -(-width // blocks)

    def part(i: int) -> Column:
        low = i * size
        wide = min(size, width - low)
        value = F.shiftrightunsigned("rest", low).bitwiseAND((1 << wide) - 1)
        over = F.lit(0).cast("long") if low + wide >= 64 else F.shiftleft(F.shiftrightunsigned("rest", low + wide), low)
        under = F.col("rest").bitwiseAND((1 << low) - 1)
        return F.struct(F.xxhash64("shard", F.lit(i), value).alias("shard"), over.bitwiseOR(under).alias("rest"))

    parts = [part(i) for i in range(blocks) if i * size < width]
    least = min(size, width - (len(parts) - 1) * size)
    return rows.select("fp", F.explode(F.array(*parts)).alias("p")).select("fp", "p.*"), width - least


def links(fps: DataFrame, max_bits: int = 3, max_shard: int = 4_000) -> DataFrame:
    """Links (a, b) that join all distinct fingerprints within ``max_bits`` bits into groups."""

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def groups(rows: pd.DataFrame) -> pd.DataFrame:
            fp = rows["fp"].to_numpy()
            to = fp[bk_groups(fp.view(np.uint64), rows["shard"].to_numpy(), max_bits)]
            return pd.DataFrame({"a": fp, "b": to})[fp != to]

        held = None
        for batch in batches:
            held = batch if held is None else pd.concat([held, batch], ignore_index=True)
            open_shard = held["shard"].iloc[-1] if len(held) else None
            done = held["shard"] != open_shard
            if done.sum() >= 50_000:  # a shard may go on in the next batch
                yield groups(held[done].reset_index(drop=True))
                held = held[~done].reset_index(drop=True)
        if held is not None and len(held):
            yield groups(held)

    blocks = max_bits + 1
    rows, width = _deal(fps.select("fp", F.lit(0).cast("long").alias("shard"), F.col("fp").alias("rest")), 64, blocks)
    ready = []
    while True:
        sizes = rows.groupBy("shard").count().where(F.col("count") > max_shard).select("shard")
        large = materialize(sizes)
        # What remains holds at most two to the power of its width distinct values.
        if 2**width <= max_shard or large.isEmpty():
            ready.append(rows)
            break
        ready.append(rows.join(large, "shard", "left_anti").select("fp", "shard", "rest"))
        rows, width = _deal(rows.join(large, "shard", "left_semi"), width, blocks)
    found = None
    for part in ready:
        one = (part.select("shard", "fp").repartition("shard").sortWithinPartitions("shard", "fp")
               .mapInPandas(search, "a long, b long"))
        found = one if found is None else found.union(one)
    return found


def near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = 3) -> DataFrame:
    """(id, key, fp, first_id, first_key): each row with the first row of its group."""
    rows = materialize(fingerprints(docs, shingle))
    by_fp = materialize(rows.groupBy("fp").agg(F.min(F.struct("id", "key")).alias("first")))
    roots = components(links(by_fp, max_bits))
    named = by_fp.join(roots.withColumnRenamed("node", "fp"), "fp", "left").withColumn("root", F.coalesce("root", "fp"))
    linked = roots.select("root").distinct()
    # Only groups of several fingerprints need a common first row.
    shared = (named.join(linked, "root", "left_semi").groupBy("root").agg(F.min("first").alias("group_first")))
    named = named.join(shared, "root", "left").select("fp", F.coalesce("group_first", "first").alias("first"))
    return rows.join(named, "fp").select(
        "id", "key", "fp", F.col("first.id").alias("first_id"), F.col("first.key").alias("first_key"))


def keep_first(docs: DataFrame, shingle: int = 3, max_bits: int = 3) -> DataFrame:
    """The rows of ``docs``, one of each group of near-duplicates: that of the smallest id."""
    first = near_duplicates(docs, shingle, max_bits).select(F.col("first_key").alias("key")).distinct()
    rows = wrapped(docs, key=row_key()).join(first, "key", "left_semi")
    return rows.dropDuplicates(["key"]).select("row.*")
