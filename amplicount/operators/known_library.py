"""Identify barcodes with those of a known library.

The library is a deeply sequenced sample. A barcode of another sample counts for the
library barcode at the smallest Levenshtein distance, up to ``max_edits``.

Neighbours are found by equal pieces. A library barcode is cut into ``max_edits + 1``
pieces; ``max_edits`` edits leave at least one whole, and it moves by no more than the
edits before it and those after it allow. So each barcode is looked up under a few dozen
pieces, and only those that share one are compared. Barcodes that the library
holds verbatim need no search. A piece that very many barcodes share makes a
skewed join, which the adaptive planner splits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from amplicount.operators import correct as C
from amplicount.operators.joins import small_side
from amplicount.session import materialize


def _piece(text: Column, length: Column, i: int, pieces: int, shift: int = 0) -> Column:
    """Hash of what ``text`` has where a barcode of ``length`` has its piece ``i``, moved by ``shift``; null beyond its ends."""
    start, end = (F.floor(length * k / pieces).cast("int") for k in (i, i + 1))
    inside = (length >= 0) & (start + shift >= 0) & (end + shift <= F.length(text))
    return F.when(inside, F.xxhash64(length, F.lit(i), text.substr(start + shift + 1, end - start)))


def own_pieces(barcode: Column, max_edits: int) -> Column:
    return F.array(*[_piece(barcode, F.length(barcode), i, max_edits + 1) for i in range(max_edits + 1)])


def possible_pieces(barcode: Column, max_edits: int) -> Column:
    """The pieces of all barcodes within ``max_edits``: one of them is among ``own_pieces`` of each."""
    found = []
    for longer in range(-max_edits, max_edits + 1):
        for i in range(max_edits + 1):
            after = max_edits - i
            for shift in range(max(-i, longer - after), min(i, longer + after) + 1):
                found.append(_piece(barcode, F.length(barcode) - longer, i, max_edits + 1, shift))
    return F.array_compact(F.array(*found))


def nearest(barcodes: DataFrame, library: DataFrame, max_edits: int = 3) -> DataFrame:
    """(barcode, known): each barcode with its library barcode; those without one are left out.

    Ties go to the larger library count, then to the smaller barcode.
    """
    known = materialize(library.select(F.col("barcode").alias("known"), F.col("count").alias("weight")))
    same = known.select(F.col("known").alias("barcode"), "known")
    rest = barcodes.select("barcode").distinct().join(same, "barcode", "left_anti")
    # The planner doesn't see that a barcode has dozens of pieces: judged by the stored counts, it would broadcast them.
    pairs = rest.select("barcode", F.explode(possible_pieces(F.col("barcode"), max_edits)).alias("piece")).hint("merge").join(
        known.select("known", "weight", F.explode(own_pieces(F.col("known"), max_edits)).alias("piece")), "piece")
    pairs = pairs.withColumn("edits", F.levenshtein("barcode", "known", max_edits)).where("edits >= 0")
    best = pairs.groupBy("barcode").agg(F.min(F.struct("edits", -F.col("weight"), "known")).alias("best"))
    return best.select("barcode", "best.known").union(same)


def known_library_run(counts: DataFrame, library: str | None = None, max_edits: int = 3, min_centroid: int = 2,
                      rate: float = 0.1) -> tuple[DataFrame, DataFrame]:
    """Counts of all samples in terms of one sample's corrected barcodes.

    ``library`` names that sample; without it, the one with the most reads is taken. Returns
    (sample_id, barcode, n, exact_n, freq) and, per sample, (sample_id, matched, unmatched) reads.
    """
    if library is None:
        first = counts.groupBy("sample_id").agg(F.sum("count").alias("n")).orderBy(F.desc("n"), "sample_id").first()
        library = first.sample_id if first else None
    own = F.col("sample_id") == F.lit(library)
    true = C.corrected_counts(C.correct_counts(counts.where(own), min_centroid, max_edits, rate))
    others = counts.where(~own)
    found = materialize(others.join(nearest(others, true, max_edits), "barcode", "left"))
    reads = lambda kept: F.coalesce(F.sum(F.when(kept, F.col("count"))), F.lit(0))
    matched = F.col("known").isNotNull()
    report = materialize(found.groupBy("sample_id").agg(reads(matched).alias("matched"), reads(~matched).alias("unmatched")))
    sums = found.where(matched).groupBy("sample_id", "known").agg(
        F.sum("count").alias("n"), reads(F.col("barcode") == F.col("known")).alias("exact_n"))
    return sums.join(small_side(report), "sample_id").select(
        "sample_id", F.col("known").alias("barcode"), "n", "exact_n", (F.col("n") / F.col("matched")).alias("freq")), report
