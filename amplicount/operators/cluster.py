"""Alternative clustering by Hamming distance, and per-cluster base profiles.

``hamming_cluster``: within a sample, barcodes of equal length at Hamming
distance <= d are linked. Each barcode, in visit order (count descending, then
byte order), joins the cluster of its best-ranked earlier neighbour unless a
size test keeps them apart: the Poisson gate of the main corrector (the
neighbour must be abundant enough for this barcode to be its error). Roots
are found by pointer jumping.

Barcodes within distance d share at least two of the ``d + 2`` pieces that each
is cut into, so only barcodes with two equal pieces are compared. Where more
than ``CROWDED`` barcodes share their pieces, pairs would grow with the square
of their number. These barcodes emit *masked keys* instead: themselves with d
positions replaced by a wildcard, for every choice of positions. Two
equal-length barcodes are within distance d exactly when they share such a key,
and per key only the best-ranked holder is looked up. A key's holders differ
only at the masked positions, so no key group exceeds |alphabet|^d barcodes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from amplicount.functions.poisson import min_parent_table
from amplicount.operators.correct import find_roots
from amplicount.operators.joins import small_side
from amplicount.session import materialize

MASK = "\u0001"
#: Barcodes that share two pieces are compared with each other up to this number.
CROWDED = 200


def masked_keys(barcode: F.Column, d: int) -> F.Column:
    """All copies of ``barcode`` with ``d`` positions masked (d = 1 or 2)."""
    n = F.length(barcode)
    if d <= 0:
        return F.array(barcode)
    if d == 1:
        return F.transform(F.sequence(F.lit(1), n),
                           lambda i: F.overlay(barcode, F.lit(MASK), i, F.lit(1)))
    if d == 2:
        pairs = F.flatten(F.transform(
            F.sequence(F.lit(1), n - 1),
            lambda i: F.transform(F.sequence(i + 1, n),
                                  lambda j: F.overlay(F.overlay(barcode, F.lit(MASK), i, F.lit(1)),
                                                      F.lit(MASK), j, F.lit(1)))))
        return F.when(n >= 2, pairs).otherwise(F.array(F.repeat(F.lit(MASK), n)))
    raise ValueError("d must be 0, 1 or 2")


def piece_pairs(barcode: F.Column, d: int) -> F.Column:
    """Hashes of each pair of the ``d + 2`` pieces that a barcode is cut into.

    ``d`` differences leave at least two pieces equal, so barcodes of one
    length within distance ``d`` share a hash.
    """
    n, k = F.length(barcode), d + 2
    at = [F.floor(n * i / k).cast("int") for i in range(k + 1)]
    piece = [barcode.substr(a + 1, b - a) for a, b in zip(at, at[1:])]
    return F.array(*[F.xxhash64(n, F.lit(i), F.lit(j), piece[i], piece[j]) for i in range(k) for j in range(i + 1, k)])


def within(a: F.Column, b: F.Column, d: int) -> F.Column:
    """Whether two texts of one length differ in at most ``d`` positions."""
    other = F.filter(F.sequence(F.lit(1), F.length(a)), lambda i: a.substr(i, F.lit(1)) != b.substr(i, F.lit(1)))
    # The edit distance is never larger, and much faster to test.
    return (F.length(a) == F.length(b)) & (F.levenshtein(a, b, d) >= 0) & (F.size(other) <= d)


def _ranked() -> F.Column:
    """Sorts barcodes in visit order."""
    return F.struct((-F.col("count")).alias("neg"), F.col("barcode").alias("b"))


def _compared(pieces: DataFrame, d: int, g: list[str]) -> DataFrame:
    """(keys..., barcode, best): per piece, the best-ranked earlier neighbour among barcodes that share it."""
    # A window and not a join of the pieces with themselves, which would shuffle them twice more.
    before = Window.partitionBy(*g, "piece").orderBy(_ranked()).rowsBetween(Window.unboundedPreceding, -1)
    # Dealt out first, so that what the window ranks by is not shuffled beside the barcodes.
    earlier = pieces.repartition(*g, "piece").select(*g, "barcode", "count", F.collect_list(_ranked()).over(before).alias("earlier"))
    near = F.filter("earlier", lambda x: (x < _ranked()) & within(F.col("barcode"), x["b"], d))
    return earlier.where(F.size("earlier") > 0).select(*g, "barcode", F.get(near, F.lit(0)).alias("best")).where(
        F.col("best").isNotNull())


def _by_masked_keys(bc: DataFrame, d: int, g: list[str]) -> DataFrame:
    """(keys..., barcode, best): the best-ranked holder of each masked key, if it is earlier."""
    kx = bc.select(*g, "barcode", "count", F.length("barcode").alias("len"),
                   F.explode(masked_keys(F.col("barcode"), d)).alias("key"))
    best_per_key = kx.groupBy(*g, "len", "key").agg(F.min(_ranked()).alias("best"))
    return kx.join(best_per_key, g + ["len", "key"]).where(F.col("best") < _ranked()).select(*g, "barcode", "best")


def hamming_cluster(counts: DataFrame, d: int = 2, rate: float = 0.1, keys=("sample_id",),
                    crowded: int = CROWDED) -> DataFrame:
    """Members: (keys..., barcode, count, parent, cluster, depth)."""
    g = list(keys)
    bc = counts.select(*g, "barcode", F.col("count").cast("long").alias("count"))
    # Stored, as counting the pieces, comparing the barcodes and the members all read it.
    bc = materialize(bc.join(F.broadcast(min_parent_table(bc, rate)), "count"))
    pieces = bc.select(*g, "barcode", "count", F.explode(piece_pairs(F.col("barcode"), d)).alias("piece"))
    # Few pieces are crowded, so the others are told from them without shuffling all barcodes for it.
    full = small_side(materialize(pieces.groupBy(*g, "piece").agg(F.count(F.lit(1)).alias("holders")).where(
        F.col("holders") > crowded).select(*g, "piece")))
    many = pieces.join(full, g + ["piece"], "left_semi").select(*g, "barcode", "count").distinct()
    near = _compared(pieces.join(full, g + ["piece"], "left_anti"), d, g).union(_by_masked_keys(many, d, g))
    # Stored, as the parents and the members both read it: the comparison is the costly part.
    cand = materialize(near.groupBy(*g, "barcode").agg(F.min("best").alias("best")))
    t = bc.join(cand, g + ["barcode"], "left").withColumn(
        "parent", F.when((-F.col("best.neg")) >= F.col("min_parent"), F.col("best.b")))
    roots, _ = find_roots(t.where(F.col("parent").isNotNull()).select(*g, "barcode", "parent"), g)
    t = materialize(t.join(roots, g + ["barcode"], "left"))
    return t.select(*g, "barcode", "count", "parent",
                    F.coalesce("root", "barcode").alias("cluster"),
                    F.coalesce("depth", F.lit(0)).cast("int").alias("depth"))


def cluster_members(members: DataFrame, keys=("sample_id",)) -> DataFrame:
    """(keys..., barcode, count, center): every barcode with the center of its cluster."""
    return members.select(*keys, "barcode", "count", F.col("cluster").alias("center"))


def cluster_summary(members: DataFrame, keys=("sample_id",)) -> DataFrame:
    """Per cluster: members and reads."""
    return members.groupBy(*keys, "cluster").agg(
        F.count(F.lit(1)).alias("members"), F.sum("count").cast("long").alias("reads"))


def cluster_quality(members: DataFrame, keys=("sample_id",)) -> DataFrame:
    """Per (cluster, position, base): read-weighted counts, with consensus and entropy.

    entropy is the Shannon entropy (bits) of the position's base distribution;
    consensus is the most frequent base (ties: smallest base).
    """
    g = list(keys)
    bases = members.select(*g, "cluster", "count",
                           F.posexplode(F.split(F.col("barcode"), "")).alias("position", "base")) \
        .where(F.col("base") != "")
    per_base = bases.groupBy(*g, "cluster", "position", "base").agg(
        F.sum("count").cast("long").alias("base_count"))
    # A position has few bases, so they are held together and no join is needed.
    per_pos = per_base.groupBy(*g, "cluster", "position").agg(
        F.sum("base_count").alias("_total"),
        F.array_sort(F.collect_list(F.struct((-F.col("base_count")).alias("neg"), F.col("base").alias("b")))).alias("_bases"))
    share = lambda x: -x["neg"] / F.col("_total")
    entropy = F.aggregate("_bases", F.lit(0.0), lambda acc, x: acc - share(x) * F.log2(share(x)))
    return per_pos.select(*g, "cluster", "position", F.col("_bases")[0]["b"].alias("consensus"), entropy.alias("entropy"),
                          F.explode("_bases").alias("_base")).select(
        *g, "cluster", "position", F.col("_base.b").alias("base"), (-F.col("_base.neg")).alias("base_count"), "consensus", "entropy")
