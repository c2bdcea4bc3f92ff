"""Run-wide reports: per-sample summary, long form for charts, stacking runs."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from amplicount.operators import correct as C

SUMMARY_COLUMNS = ["sample_id", "total_reads", "barcodes_extracted", "barcodes_passed",
                   "pct_barcodes", "unique_barcodes", "true_barcodes", "barcodes_corrected"]

READ_METRICS = ["total_reads", "barcodes_extracted", "barcodes_passed"]
BARCODE_METRICS = ["unique_barcodes", "true_barcodes", "barcodes_corrected"]


def sample_summary(read_stats: DataFrame, barcode_stats: DataFrame,
                   correction_stats: DataFrame | None) -> DataFrame:
    """One row per sample with read statistics.

    total_reads is mate 1's read count; pct_barcodes = 100 x passed / total.
    With correction, unique/true/corrected barcode numbers come from the
    correction statistics (0 for samples without counts); without, null.
    """
    samples = read_stats.select("sample_id").distinct()
    m1 = read_stats.where(F.col("mate") == 1).select("sample_id", F.col("num_seqs").alias("total_reads"))
    st = barcode_stats.groupBy("sample_id").agg(
        F.sum(F.when(F.col("stage") == "extracted", F.col("num_seqs"))).alias("barcodes_extracted"),
        F.sum(F.when(F.col("stage") == "filtered", F.col("num_seqs"))).alias("barcodes_passed"),
    )
    s = samples.join(m1, "sample_id", "left").join(st, "sample_id", "left")
    total = F.coalesce("total_reads", F.lit(0)).cast("long")
    passed = F.coalesce("barcodes_passed", F.lit(0)).cast("long")
    s = s.select(
        "sample_id", total.alias("total_reads"),
        F.coalesce("barcodes_extracted", F.lit(0)).cast("long").alias("barcodes_extracted"),
        passed.alias("barcodes_passed"),
        F.when(total > 0, F.lit(100.0) * passed / total).alias("pct_barcodes"),
    )
    if correction_stats is None:
        nul = F.lit(None).cast("long")
        return s.select("*", nul.alias("unique_barcodes"), nul.alias("true_barcodes"),
                        nul.alias("barcodes_corrected"))
    cs = correction_stats.select(
        "sample_id", F.col("nUnique").alias("unique_barcodes"),
        F.col("nTrueBCs").alias("true_barcodes"), F.col("nCorrected").alias("barcodes_corrected"))
    s = s.join(cs, "sample_id", "left")
    return s.select(*SUMMARY_COLUMNS[:5],
                    *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in BARCODE_METRICS])


def stats_long(summary: DataFrame) -> DataFrame:
    """(sample_id, metric_group, variable, metric_value) for non-null metrics."""
    metrics = READ_METRICS + BARCODE_METRICS
    long = summary.select("sample_id", *[F.col(c).cast("double") for c in metrics]).unpivot(
        "sample_id", metrics, "variable", "metric_value")
    group = F.when(F.col("variable").isin(*READ_METRICS), F.lit("reads")).otherwise(F.lit("barcodes"))
    return long.where(F.col("metric_value").isNotNull()).select(
        "sample_id", group.alias("metric_group"), "variable", "metric_value")


def all_stats(summaries: list[DataFrame]) -> DataFrame:
    """Stack per-sample summaries by column name; missing columns are null."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), summaries)


def summary_from_run(out: dict[str, DataFrame]) -> DataFrame:
    """``sample_summary`` from the tables of ``plans.run.run``."""
    return sample_summary(out["read_stats"], out["barcode_stats"], out.get("correction_stats"))


def all_barcodes_freq(freqs: DataFrame) -> DataFrame:
    """Every sample's frequency rows, keyed by cutoff first (one table per cutoff)."""
    return freqs.select("cutoff", "sample_id", "barcode", "n", "freq")


def all_uniq_barcodes(freqs: DataFrame) -> DataFrame:
    """(cutoff, sample_id, num_uniq_bc) across all samples."""
    return freqs.groupBy("cutoff", "sample_id").agg(F.count(F.lit(1)).alias("num_uniq_bc"))


def corrected_freqs(counts: DataFrame, cutoffs=2, min_centroid: int = 2, max_edits: int = 3,
                    rate: float = 0.1) -> DataFrame:
    """Stored counts to corrected frequencies above the cutoffs."""
    from amplicount.operators import counting

    cmap = C.correct_counts(counts, min_centroid, max_edits, rate)
    return counting.freq_cutoff(counting.barcode_freq(C.corrected_counts(cmap)), cutoffs)
