"""Barcode error correction as a distributed job.

The rule is a greedy pass per sample: visit barcodes by count descending
(then byte order); a barcode's *keys* are itself and its single-character
deletions; a key belongs to the first *registered* barcode that had it; the
only candidate tested is the best-ranked owner of any of the barcode's keys;
it becomes the parent if ``P(Poisson(rate * parent count) >= count) > 0.05``.
With a parent a barcode is 'corrected' to the root centroid (depth and
Levenshtein distance within ``max_edits``) or an 'excluded error'; without
one it is a 'centroid' (count >= ``min_centroid``) or 'excluded low count'.
Everything but low-count exclusions is registered, so excluded errors can be
parents too.

The pass looks sequential, but it has a set-based fixpoint:

* The owner of a shared key is the best-ranked registered holder, so the
  tested candidate is simply the best-ranked registered *earlier neighbour*.
* A barcode with ``count >= min_centroid`` is always registered, and so is
  everything ranked before it; its candidate needs no iteration.
* A low-count barcode is registered iff some registered earlier neighbour
  has ``count >= min_parent(count)`` (the best one then passes too). That is
  monotone in the registered set and follows rank, so iterating from the
  high-count barcodes reaches the unique answer. Each round joins only the
  barcodes registered in the previous round (semi-naive evaluation).

Data flow: per-sample counts -> deletion keys exploded (at most L+1 rows per
distinct barcode), keys held by a single barcode dropped, hash-partitioned on
(sample, key) once and checkpointed. A key's holders are the key plus its
single insertions, so no key group is large even when a sample holds a third
of all rows; nothing is ever grouped by sample alone, and no pairs are
listed. Parents and roots come from per-key minima and pointer jumping
(log2(depth) self-joins), never from a driver-side loop over rows; the
driver only sees one count per round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from amplicount.functions.dna import deletion_keys
from amplicount.functions.poisson import min_parent_table
from amplicount.session import materialize

CENTROID = "centroid"
CORRECTED = "corrected"
EXCLUDED_ERROR = "excluded error"
EXCLUDED_LOW = "excluded low count"


def _earlier(c1, b1, c2, b2):
    """(c1, b1) is visited before (c2, b2): higher count, then smaller barcode."""
    return (c1 > c2) | ((c1 == c2) & (b1 < b2))


def deletion_key_table(counts: DataFrame, keys=("sample_id",)) -> DataFrame:
    """(keys..., barcode, del_key) over distinct (keys..., barcode)."""
    g = list(keys)
    return counts.select(*g, "barcode").distinct().select(
        *g, "barcode", F.explode(deletion_keys("barcode")).alias("del_key")).distinct()


def deletion_neighbors(counts: DataFrame, keys=("sample_id",)) -> DataFrame:
    """Ordered pairs of distinct barcodes of a group sharing a deletion key.

    This lists pairs because pairs are the answer; the correction itself
    never does. A key's holders are bounded by (key length + 1) x alphabet.
    """
    g = list(keys)
    k = deletion_key_table(counts, keys)
    a = k.select(*g, "del_key", "barcode")
    b = k.select(*g, "del_key", F.col("barcode").alias("neighbor"))
    # The planner doesn't see that a barcode has some thirty keys: judged by the stored counts, it would broadcast them.
    return (
        a.join(b.hint("merge"), g + ["del_key"]).where(F.col("barcode") != F.col("neighbor"))
        .groupBy(*g, "barcode", "neighbor").agg(F.count(F.lit(1)).cast("int").alias("shared_keys"))
    )


def _prepare(counts: DataFrame, g: list[str], rate: float):
    bc = counts.select(*g, "barcode", F.col("count").cast("long").alias("count"))
    thresholds = min_parent_table(bc, rate)
    # One row per distinct count value: fewer than sqrt(2 * total reads) rows.
    bc = bc.join(F.broadcast(thresholds), "count")
    kx = bc.select(*g, "barcode", "count", "min_parent",
                   F.explode(deletion_keys("barcode")).alias("key"))
    # Holders of a key are the key itself and its single insertions, at most
    # (len + 1) x alphabet + 1 barcodes, so no key group is large. Keys with
    # one holder link nothing and are dropped; the (sample, key) partitioning
    # made here is reused by every later join on the key.
    kx = kx.repartition(*g, "key")
    holders = F.count(F.lit(1)).over(Window.partitionBy(*g, "key"))
    shared = kx.withColumn("holders", holders).where(F.col("holders") >= 2).drop("holders")
    return bc, materialize(shared)


def _delta_keys(barcodes: DataFrame, g: list[str]) -> DataFrame:
    return barcodes.select(*g, F.col("barcode").alias("p_barcode"), F.col("count").alias("p_count"),
                           F.explode(deletion_keys("barcode")).alias("key"))


def _register_low(shared: DataFrame, g: list[str], min_centroid: int, higher: tuple[int, DataFrame] | None = None):
    """Fixpoint: low-count barcodes that some registered earlier neighbour absorbs.

    ``higher`` is a higher threshold with the result for it. What was registered there
    stays registered, so only barcodes that the lower threshold adds are joined.
    """
    low = shared.where(F.col("count") < min_centroid)
    first = shared.where(F.col("count") >= min_centroid)
    registered = shared.select(*g, "barcode", "count").where(F.lit(False))
    if higher:
        above, known = higher
        first = first.where(F.col("count") < above).join(known, g + ["barcode"], "left_anti")
        registered = known.where(F.col("count") < min_centroid)
    delta = first.select(*g, "key", F.col("barcode").alias("p_barcode"), F.col("count").alias("p_count"))
    rounds = 0
    while True:
        hits = (
            low.join(delta, g + ["key"])
            .where(_earlier(F.col("p_count"), F.col("p_barcode"), F.col("count"), F.col("barcode")))
            .where(F.col("p_count") >= F.col("min_parent"))
            .select(*g, "barcode", "count").distinct()
        )
        new = materialize(hits.join(registered, g + ["barcode"], "left_anti"))
        rounds += 1
        if new.isEmpty():
            break
        # A union of checkpointed rounds: its lineage stays one scan per round.
        registered = registered.unionByName(new)
        delta = _delta_keys(new, g)
    return registered, rounds


def _best_candidates(bc: DataFrame, shared: DataFrame, registered_low: DataFrame,
                     g: list[str], min_centroid: int) -> DataFrame:
    """Per barcode: the best-ranked registered earlier neighbour (if any)."""
    reg_keys = shared.where(F.col("count") >= min_centroid).select(
        *g, "key", F.col("barcode").alias("p_barcode"), F.col("count").alias("p_count")
    ).unionByName(_delta_keys(registered_low, g).select(*g, "key", "p_barcode", "p_count"))
    best_per_key = reg_keys.groupBy(*g, "key").agg(
        F.min(F.struct((-F.col("p_count")).alias("neg"), F.col("p_barcode").alias("b"))).alias("best"))
    own = F.struct((-F.col("count")).alias("neg"), F.col("barcode").alias("b"))
    return (
        shared.join(best_per_key, g + ["key"]).where(F.col("best") < own)
        .groupBy(*g, "barcode").agg(F.min("best").alias("best"))
        .select(*g, "barcode", F.col("best.b").alias("candidate"),
                (-F.col("best.neg")).alias("candidate_count"))
    )


def find_roots(edges: DataFrame, g: list[str]):
    """Pointer jumping: (keys, barcode, root, depth) for every barcode with a parent."""
    e = materialize(edges.select(*g, "barcode", F.col("parent").alias("anc"), F.lit(1).alias("dist")))
    rounds = 0
    while True:
        nxt = e.select(*g, F.col("barcode").alias("anc"), F.col("anc").alias("anc2"),
                       F.col("dist").alias("dist2"))
        j = e.join(nxt, g + ["anc"], "left")
        moved = F.col("anc2").isNotNull()
        e2 = materialize(j.select(*g, "barcode", F.coalesce("anc2", "anc").alias("anc"),
                           (F.col("dist") + F.coalesce("dist2", F.lit(0))).alias("dist"),
                           moved.alias("moved")))
        rounds += 1
        if e2.where("moved").isEmpty():
            return e2.select(*g, "barcode", F.col("anc").alias("root"), F.col("dist").alias("depth")), rounds
        e = e2.drop("moved")


def correction_table(counts: DataFrame, min_centroid: int = 2, max_edits: int = 3,
                     rate: float = 0.1, keys=("sample_id",)) -> DataFrame:
    """Every barcode with its candidate, parent, depth, root, status and centroid.

    ``counts`` must hold one row per (keys..., barcode). Columns: keys...,
    barcode, count, candidate, candidate_count, passed, parent, depth, root,
    status, corrected.
    """
    g = list(keys)
    bc, shared = _prepare(counts, g, rate)
    registered_low, _ = _register_low(shared, g, min_centroid)
    return _judged(bc, shared, registered_low, g, min_centroid, max_edits)


def _judged(bc: DataFrame, shared: DataFrame, registered_low: DataFrame, g: list[str],
            min_centroid: int, max_edits: int) -> DataFrame:
    """The columns of ``correction_table``, once it is known which barcodes are registered."""
    # Stored, as the parents and the table both read it.
    cand = materialize(_best_candidates(bc, shared, registered_low, g, min_centroid))
    t = bc.join(cand, g + ["barcode"], "left").withColumn(
        "passed",
        F.when(F.col("candidate").isNotNull(), F.col("candidate_count") >= F.col("min_parent")),
    ).withColumn("parent", F.when(F.col("passed"), F.col("candidate")))
    roots, _ = find_roots(t.where(F.col("parent").isNotNull()).select(*g, "barcode", "parent"), g)
    t = t.join(roots, g + ["barcode"], "left")
    has_parent = F.col("parent").isNotNull()
    close = F.levenshtein(F.col("root"), F.col("barcode"), max_edits) >= 0
    status = (
        F.when(has_parent & (F.col("depth") <= max_edits) & close, F.lit(CORRECTED))
        .when(has_parent, F.lit(EXCLUDED_ERROR))
        .when(F.col("count") >= min_centroid, F.lit(CENTROID))
        .otherwise(F.lit(EXCLUDED_LOW))
    )
    t = t.withColumn("status", status).withColumn(
        "depth", F.when(has_parent, F.col("depth")).when(F.col("status") == CENTROID, F.lit(0))
    ).withColumn(
        "corrected",
        F.when(F.col("status") == CENTROID, F.col("barcode"))
        .when(F.col("status") == CORRECTED, F.col("root")),
    )
    return materialize(t.select(*g, "barcode", "count", "candidate", "candidate_count", "passed",
                         "parent", F.col("depth").cast("int").alias("depth"), "root",
                         "status", "corrected"))


def correction_map(table: DataFrame, keys=("sample_id",)) -> DataFrame:
    """(keys..., barcode, count, status, corrected) from ``correction_table``."""
    return table.select(*keys, "barcode", "count", "status", "corrected")


def best_parent(table: DataFrame, keys=("sample_id",)) -> DataFrame:
    """Barcodes that had a tested candidate, with the Poisson verdict."""
    return table.where(F.col("candidate").isNotNull()).select(
        *keys, "barcode", "candidate", "candidate_count", "passed")


def error_forest(table: DataFrame, keys=("sample_id",)) -> DataFrame:
    """Registered barcodes with parent (null for centroids) and depth."""
    return table.where(F.col("status") != EXCLUDED_LOW).select(
        *keys, "barcode", "count", "parent",
        F.coalesce(F.col("depth"), F.lit(0)).cast("int").alias("depth"))


def corrected_counts(cmap: DataFrame, keys=("sample_id",)) -> DataFrame:
    """Counts folded onto centroids; both excluded classes dropped."""
    return (
        cmap.where(F.col("status").isin(CENTROID, CORRECTED))
        .groupBy(*keys, F.col("corrected").alias("barcode"))
        .agg(F.sum("count").cast("long").alias("count"))
    )


def corrected_with_low_count(cmap: DataFrame, keys=("sample_id",)) -> DataFrame:
    """Corrected counts plus low-count barcodes under their own sequence."""
    target = F.when(F.col("status") == EXCLUDED_LOW, F.col("barcode")).otherwise(F.col("corrected"))
    return (
        cmap.where(F.col("status") != EXCLUDED_ERROR)
        .groupBy(*keys, target.alias("barcode"))
        .agg(F.sum("count").cast("long").alias("count"))
    )


CORRECTION_FIGURES = [
    "nUnique", "nReads", "nTrueBCs", "nCorrected", "readsUsed", "readsTrueBCs",
    "readsCorrected", "nExcludedLowCount", "readsExcludedLowCount", "nExcludedError",
    "readsExcludedError",
]


def correction_stats(cmap: DataFrame, keys=("sample_id",)) -> DataFrame:
    """Per group: barcodes and reads kept, corrected and excluded.

    ``nTrueBCs`` is a distinct count of centroids; it is taken as the number
    of (group, centroid) groups of the kept rows, so no global distinct
    aggregation is needed.
    """
    g = list(keys)
    kept = F.col("status").isin(CENTROID, CORRECTED)
    same = kept & (F.col("barcode") == F.col("corrected"))
    diff = kept & (F.col("barcode") != F.col("corrected"))
    cnt = F.col("count")

    def s(cond):
        return F.coalesce(F.sum(F.when(cond, cnt)), F.lit(0)).cast("long")

    per = cmap.groupBy(*g).agg(
        F.count(F.lit(1)).alias("nUnique"),
        F.sum(cnt).cast("long").alias("nReads"),
        F.count_if(diff).alias("nCorrected"),
        s(kept).alias("readsUsed"),
        s(same).alias("readsTrueBCs"),
        s(diff).alias("readsCorrected"),
        F.count_if(F.col("status") == EXCLUDED_LOW).alias("nExcludedLowCount"),
        s(F.col("status") == EXCLUDED_LOW).alias("readsExcludedLowCount"),
        F.count_if(F.col("status") == EXCLUDED_ERROR).alias("nExcludedError"),
        s(F.col("status") == EXCLUDED_ERROR).alias("readsExcludedError"),
    )
    trues = (cmap.where(kept).select(*g, "corrected").distinct()
             .groupBy(*g).agg(F.count(F.lit(1)).alias("nTrueBCs")))
    out = per.join(trues, g, "left").withColumn("nTrueBCs", F.coalesce("nTrueBCs", F.lit(0)).cast("long"))
    return out.select(*g, *CORRECTION_FIGURES)


def correct_counts(counts: DataFrame, min_centroid: int = 2, max_edits: int = 3,
                   rate: float = 0.1, keys=("sample_id",)) -> DataFrame:
    """Shorthand: aggregated counts -> correction map."""
    return correction_map(correction_table(counts, min_centroid, max_edits, rate, keys), keys)


def correction_sweep(counts: DataFrame, min_centroids=(1, 2, 5), max_edits: int = 3,
                     rate: float = 0.1, keys=("sample_id",)) -> DataFrame:
    """``correction_stats`` for several centroid thresholds, stacked.

    The deletion keys are built once, and each threshold starts from what the next higher one registered.
    """
    g = list(keys)
    bc, shared = _prepare(counts, g, rate)
    out = higher = None
    for mc in sorted(set(int(x) for x in min_centroids), reverse=True):
        registered_low, _ = _register_low(shared, g, mc, higher)
        higher = mc, registered_low
        st = correction_stats(_judged(bc, shared, registered_low, g, mc, max_edits), keys)
        st = st.select(*keys, F.lit(mc).alias("min_centroid"), *CORRECTION_FIGURES)
        out = st if out is None else out.unionByName(st)
    return out


# DuckDB SQL stating the same result (checked by the tests): the deletion neighbourhood and the similarity join.
DELETION_KEYS_CTE = """
bcs AS (SELECT DISTINCT sample_id, barcode FROM bc_tallies),
dk AS (SELECT DISTINCT sample_id, barcode, unnest(CASE WHEN length(barcode) = 0 THEN [''] ELSE
         list_concat([barcode], list_transform(range(1, length(barcode) + 1),
                     lambda i: substr(barcode, 1, i - 1) || substr(barcode, i + 1))) END) AS del_key
       FROM bcs)
"""

DELETION_KEYS_SQL = "WITH " + DELETION_KEYS_CTE + "SELECT sample_id, barcode, del_key FROM dk"

DELETION_NEIGHBORS_SQL = "WITH " + DELETION_KEYS_CTE + """
SELECT a.sample_id, a.barcode, b.barcode AS neighbor, count(*)::INT AS shared_keys
FROM dk a JOIN dk b ON a.sample_id = b.sample_id AND a.del_key = b.del_key AND a.barcode <> b.barcode
GROUP BY a.sample_id, a.barcode, b.barcode
"""
