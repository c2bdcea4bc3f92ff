"""Frequencies, cutoffs, histograms, ranks and cross-sample views of counts.

Per-sample totals are a small aggregate joined back (Spark broadcasts it when
its measured size allows); nothing here windows over a whole sample, because
one sample may hold a third of all rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from amplicount.operators.joins import small_side
from amplicount.functions.dna import is_acgt


def as_cutoffs(cutoffs) -> list[int]:
    """One integer or a list of them; repeats collapse, order kept sorted."""
    if isinstance(cutoffs, (int,)):
        return [int(cutoffs)]
    return sorted({int(c) for c in cutoffs})


def alphabet_filter(counts: DataFrame) -> DataFrame:
    """Counts whose barcode is non-empty and only upper-case A, C, G, T."""
    return counts.where(is_acgt("barcode"))


def barcode_freq(counts: DataFrame, keys=("sample_id",)) -> DataFrame:
    """(keys..., barcode, n, freq): each barcode's share of its sample."""
    g = list(keys)
    totals = counts.groupBy(*g).agg(F.sum("count").alias("_total"))
    # A broadcast of the totals leaves a sample with many barcodes where it lies.
    return counts.join(small_side(totals), g).select(
        *g, "barcode", F.col("count").cast("long").alias("n"),
        F.try_divide(F.col("count").cast("double"), F.col("_total").cast("double")).alias("freq"),
    )


def freq_cutoff(freqs: DataFrame, cutoffs=2) -> DataFrame:
    """Rows with n >= cutoff, for each cutoff; frequencies not renormalised."""
    cs = as_cutoffs(cutoffs)
    cut = F.explode(F.array(*[F.lit(c) for c in cs])).alias("cutoff")
    return freqs.select("*", cut).where(F.col("n") >= F.col("cutoff")).select(
        "sample_id", F.col("cutoff").cast("int").alias("cutoff"), "barcode", "n", "freq")


def unique_barcodes(cut: DataFrame) -> DataFrame:
    """(sample_id, cutoff, num_uniq_bc) from ``freq_cutoff`` rows."""
    return cut.groupBy("sample_id", "cutoff").agg(F.count(F.lit(1)).alias("num_uniq_bc"))


def cutoff_cross(counts: DataFrame, cutoffs=(2,)) -> DataFrame:
    """Every sample with counts paired with every distinct cutoff."""
    cs = as_cutoffs(cutoffs)
    return counts.select("sample_id").distinct().select(
        "sample_id", F.explode(F.array(*[F.lit(c).cast("int") for c in cs])).alias("cutoff"))


def count_histogram(cut: DataFrame, width: int = 10) -> DataFrame:
    """(sample_id, bin, barcodes, reads) with bin = floor(n / width)."""
    return cut.groupBy("sample_id", F.floor(F.col("n") / width).cast("long").alias("bin")).agg(
        F.count(F.lit(1)).alias("barcodes"), F.sum("n").cast("long").alias("reads"))


def library_evenness(counts: DataFrame) -> DataFrame:
    """How many barcodes each sample holds and how evenly its reads spread over them.

    ``effective_barcodes`` is the exponential of the Shannon entropy, and
    ``barcodes_50`` and ``barcodes_90`` are the fewest barcodes that hold half
    and nine tenths of the reads. All comes from the number of barcodes per
    distinct count: N reads have fewer than sqrt(2N) of these, so the window over
    a sample stays small however many barcodes it holds.
    """
    by_count = counts.groupBy("sample_id", F.col("count").alias("n")).agg(F.count(F.lit(1)).alias("k"))
    sample = Window.partitionBy("sample_id")
    above = sample.orderBy(F.desc("n")).rowsBetween(Window.unboundedPreceding, -1)
    steps = by_count.select(
        "*", F.sum(F.col("n") * F.col("k")).over(sample).alias("total"),
        F.coalesce(F.sum(F.col("n") * F.col("k")).over(above), F.lit(0)).alias("reads_above"),
        F.coalesce(F.sum("k").over(above), F.lit(0)).alias("barcodes_above"))
    p = F.col("n") / F.col("total")

    def fewest(percent: int):
        missing = F.col("total") * percent - F.col("reads_above") * 100
        here = F.expr(f"(total * {percent} - reads_above * 100 + n * 100 - 1) div (n * 100)")
        return F.min(F.when((missing > 0) & (here <= F.col("k")), F.col("barcodes_above") + here))

    return steps.groupBy("sample_id").agg(
        F.sum("k").alias("barcodes"), F.max("total").alias("reads"),
        F.sum(F.when(F.col("n") == 1, F.col("k")).otherwise(0)).alias("singletons"),
        F.max(p).alias("top_share"), F.sum(-F.col("k") * p * F.log(p)).alias("entropy"),
        fewest(50).alias("barcodes_50"), fewest(90).alias("barcodes_90"),
    ).select(
        "sample_id", "barcodes", "reads", "singletons", "top_share",
        F.exp("entropy").alias("effective_barcodes"),
        F.when(F.col("barcodes") > 1, F.col("entropy") / F.log("barcodes")).alias("evenness"),
        "barcodes_50", "barcodes_90")


def sequencing_saturation(counts: DataFrame, steps: int = 10) -> DataFrame:
    """(sample_id, tenth, reads, expected_barcodes): distinct barcodes expected among fewer reads.

    Of N reads, r are drawn without replacement. A barcode of n reads is missed with the
    chance C(N - n, r) / C(N, r), the product of 1 - r / (N - i) for i below n. Beyond
    ``8000`` factors of at most 0.9 it is 0 to any precision. Barcodes of equal counts are taken together.
    """
    by_count = counts.groupBy("sample_id", F.col("count").alias("n")).agg(F.count(F.lit(1)).alias("k"))
    total = F.sum(F.col("n") * F.col("k")).over(Window.partitionBy("sample_id"))
    rows = by_count.withColumn("total", total).select("*", F.explode(F.sequence(F.lit(1), F.lit(steps))).alias("tenth"))
    rows = rows.withColumn("reads", F.expr(f"total * tenth div {steps}"))
    missed = F.aggregate(F.sequence(F.lit(0).cast("long"), F.least(F.col("n"), F.lit(8000)) - 1), F.lit(0.0),
                         lambda sum, i: sum + F.log1p(-F.col("reads") / (F.col("total") - i)))
    seen = F.when(F.col("n") > F.col("total") - F.col("reads"), 1.0).otherwise(-F.expm1(missed))
    return rows.groupBy("sample_id", "tenth", "reads").agg(F.sum(F.col("k") * seen).alias("expected_barcodes"))


def histogram_sample_count(hist: DataFrame) -> DataFrame:
    """Number of distinct samples in a histogram (for chart layout)."""
    return hist.agg(F.count_distinct("sample_id").alias("samples"))


def rank_within_groups(df: DataFrame, group: list[str], order: list, name: str = "rank_no",
                       partitions: int | None = None) -> DataFrame:
    """Dense 1..n numbering per group without putting a group in one task.

    Rows are range-partitioned on (group, order) — sampling splits even a huge
    group over many tasks — and numbered within each task; a tiny table of
    per-(task, group) sizes gives each task's offset for that group. The
    range-partitioned data is checkpointed so both uses see the same layout.
    """
    from amplicount.session import materialize

    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order_cols = [F.col(g) for g in group] + list(order)
    placed = materialize(df.repartitionByRange(n, *order_cols).sortWithinPartitions(*order_cols)
                  .withColumn("_part", F.spark_partition_id()))
    local = F.row_number().over(Window.partitionBy("_part", *group).orderBy(*order))
    sizes = placed.groupBy("_part", *group).agg(F.count(F.lit(1)).alias("_size"))
    before = Window.partitionBy(*group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("_offset", F.coalesce(F.sum("_size").over(before), F.lit(0))).drop("_size")
    return placed.withColumn("_local", local).join(offsets, ["_part", *group]).withColumn(
        name, (F.col("_local") + F.col("_offset")).cast("long")).drop("_part", "_local", "_offset")


def ranked_counts(counts: DataFrame) -> DataFrame:
    """(sample_id, rank_no, barcode, count): 1.. by count desc, then barcode."""
    r = rank_within_groups(counts.select("sample_id", "barcode", "count"), ["sample_id"],
                           [F.col("count").desc(), F.col("barcode").asc()])
    return r.select("sample_id", "rank_no", "barcode", "count")


def barcode_sharing(counts: DataFrame) -> DataFrame:
    """Per barcode: samples holding it, total reads, the top sample and its count."""
    top = F.min(F.struct((-F.col("count")).alias("neg"), F.col("sample_id").alias("s")))
    agg = counts.groupBy("barcode").agg(
        F.count(F.lit(1)).alias("samples"), F.sum("count").cast("long").alias("total_count"),
        top.alias("top"))
    return agg.select("barcode", "samples", "total_count", F.col("top.s").alias("top_sample"),
                      (-F.col("top.neg")).cast("long").alias("top_count"))


def nonempty_samples(counts: DataFrame) -> DataFrame:
    """(sample_id, barcodes, reads) for samples with at least one count row."""
    return counts.groupBy("sample_id").agg(
        F.count(F.lit(1)).alias("barcodes"), F.sum("count").cast("long").alias("reads"))


def dropped_samples(sheet: DataFrame, counts: DataFrame, reads: DataFrame) -> DataFrame:
    """Sheet samples without counted barcodes, with their intake read count."""
    samples = sheet.select("sample_id").distinct()
    dropped = samples.join(counts.select("sample_id").distinct(), "sample_id", "left_anti")
    n = reads.groupBy("sample_id").agg(F.count(F.lit(1)).alias("reads_in"))
    return dropped.join(n, "sample_id", "left").select(
        "sample_id", F.coalesce("reads_in", F.lit(0)).cast("long").alias("reads_in"))


# DuckDB SQL stating the same result (checked by the tests): frequencies and cutoffs over stored counts, at the
# default parameters (cutoff 2; histogram cutoff 5 and width 10).
COUNTS_CTE = """
c AS (SELECT sample_id, barcode, sum(count)::BIGINT AS n FROM bc_tallies GROUP BY sample_id, barcode),
fr AS (SELECT sample_id, barcode, n, n / sum(n) OVER (PARTITION BY sample_id) AS freq FROM c)
"""

ALPHABET_FILTER_SQL = "WITH " + COUNTS_CTE + (
    "SELECT sample_id, barcode, n AS count FROM c WHERE regexp_full_match(barcode, '[ACGT]+')")

BARCODE_FREQ_SQL = "WITH " + COUNTS_CTE + "SELECT sample_id, barcode, n, freq FROM fr"

FREQ_CUTOFF_SQL = "WITH " + COUNTS_CTE + (
    "SELECT sample_id, 2 AS cutoff, barcode, n, freq FROM fr WHERE n >= 2")

UNIQUE_BARCODES_SQL = "WITH " + COUNTS_CTE + (
    "SELECT sample_id, 2 AS cutoff, count(*)::BIGINT AS num_uniq_bc FROM fr WHERE n >= 2 GROUP BY sample_id")

COUNT_HISTOGRAM_SQL = "WITH " + COUNTS_CTE + """
SELECT sample_id, floor(n / 10)::BIGINT AS bin, count(*)::BIGINT AS barcodes, sum(n)::BIGINT AS reads
FROM fr WHERE n >= 5 GROUP BY sample_id, floor(n / 10)
"""

CUTOFF_CROSS_SQL = "SELECT DISTINCT sample_id, 2 AS cutoff FROM bc_tallies"
