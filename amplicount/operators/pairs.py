"""Read pairs: mate pairing, quality filtering, overlap merging and reports.

Reads come from ``read_intake``. Pairing, the pair-wise quality rule and the
merge all key on (sample_id, read_id); ``intake_by_pair`` partitions the
intake on that key once, so the mate self-join and the per-pair window below
run without another shuffle. Overlap search and merging are Arrow-batched
NumPy (``functions.overlap``) applied as a narrow map, after every filter and
projection has been pushed ahead of it.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from amplicount.functions import overlap as ov
from amplicount.functions.dna import gc_count, n_count, qual_at_least, qual_below
from amplicount.sources.reads import read_intake
from amplicount.sources.samplesheet import samplesheet_scan

PAIR_KEY = ["sample_id", "read_id"]


def intake_by_pair(seq_reads: DataFrame, sheet: DataFrame) -> DataFrame:
    """``read_intake``, which comes hash-partitioned by (sample_id, read_id)."""
    return read_intake(seq_reads, sheet)


def sample_modes(sheet: DataFrame) -> DataFrame:
    """(sample_id, paired): a sample is paired when its sheet line has r2."""
    from amplicount.operators.joins import small_side

    return small_side(samplesheet_scan(sheet).select("sample_id", F.col("r2").isNotNull().alias("paired")))


def pair_mates(reads: DataFrame) -> DataFrame:
    """(sample_id, read_id, seq1, qual1, seq2, qual2) for reads with both mates."""
    # A window and not a join of both mates, which would compute, shuffle and sort the reads twice.
    first = F.when(F.col("mate") == 1, F.struct("seq", "qual"))
    mates = reads.where(F.col("sample_id").isNotNull() & F.col("read_id").isNotNull()).select(
        *PAIR_KEY, "mate", "seq", "qual", F.collect_list(first).over(Window.partitionBy(*PAIR_KEY)).alias("first"))
    return mates.where(F.col("mate") == 2).select(*PAIR_KEY, F.explode("first").alias("first"), "seq", "qual").select(
        *PAIR_KEY, F.col("first.seq").alias("seq1"), F.col("first.qual").alias("qual1"),
        F.col("seq").alias("seq2"), F.col("qual").alias("qual2"))


def orphan_mates(reads: DataFrame) -> DataFrame:
    """Per sample, reads whose other mate is missing: (sample_id, orphan_reads)."""
    w = Window.partitionBy(*PAIR_KEY)
    return (
        reads.select(*PAIR_KEY, "mate")
        .withColumn("mates", F.count(F.lit(1)).over(w))
        .where(F.col("mates") < 2)
        .groupBy("sample_id").agg(F.count(F.lit(1)).alias("orphan_reads"))
    )


def read_checks(reads: DataFrame, q: int = 15, max_low_pct: float = 40,
                max_n: int = 5, min_len: int = 15) -> DataFrame:
    """Adds ``fail`` = 'short' | 'n' | 'quality' | null, checked in that order."""
    length = F.length("seq")
    low = qual_below("qual", q)
    return reads.withColumn(
        "fail",
        F.when(length < min_len, F.lit("short"))
        .when(n_count("seq") > max_n, F.lit("n"))
        .when(F.col("qual").isNotNull() & (low * 100 > F.lit(max_low_pct) * length),
              F.lit("quality")),
    )


def quality_filter(reads: DataFrame, sheet: DataFrame, q: int = 15, max_low_pct: float = 40,
                   max_n: int = 5, min_len: int = 15, keep_flags: bool = False) -> DataFrame:
    """Drop short, N-rich and low-quality reads.

    In paired samples a read survives only if both mates exist and pass; in
    single-end samples passing mate-1 reads survive. The both-mates rule is a
    window over (sample_id, read_id), which the intake partitioning already
    satisfies.
    """
    checked = read_checks(reads, q, max_low_pct, max_n, min_len).join(
        sample_modes(sheet), "sample_id")
    w = Window.partitionBy(*PAIR_KEY)
    passing = F.sum(F.when(F.col("fail").isNull() & F.col("mate").isin(1, 2), 1).otherwise(0)).over(w)
    mates = F.count(F.lit(1)).over(w)
    kept = checked.withColumn(
        "kept",
        F.when(F.col("paired"), (passing == 2) & (mates == 2) & F.col("mate").isin(1, 2))
        .otherwise((F.col("mate") == 1) & F.col("fail").isNull()),
    )
    if keep_flags:
        return kept
    return kept.where("kept").select("sample_id", "read_id", "mate", "seq", "qual")


def read_stats(reads: DataFrame) -> DataFrame:
    """Per (sample_id, mate): num_seqs, sum_len, min_len, avg_len, max_len."""
    length = F.length("seq")
    return reads.groupBy("sample_id", "mate").agg(
        F.count(F.lit(1)).alias("num_seqs"),
        F.sum(length).cast("long").alias("sum_len"),
        F.min(length).cast("int").alias("min_len"),
        F.avg(length).cast("double").alias("avg_len"),
        F.max(length).cast("int").alias("max_len"),
    )


def read_position_report(reads: DataFrame, sheet: DataFrame) -> DataFrame:
    """Base counts and mean quality at every position, before and after the quality filter.

    Reads are flagged once. Positions are summed before the shuffle, so it grows with
    samples and positions, not with reads.
    """
    flagged = quality_filter(reads, sheet, keep_flags=True)
    bases = F.arrays_zip(F.split("seq", "").alias("base"), F.coalesce(F.split("qual", ""), F.array().cast("array<string>")).alias("q"))
    each = flagged.where("seq != ''").select("sample_id", "mate", "kept", F.posexplode(bases).alias("at", "x"))
    each = each.select("sample_id", "mate", "kept", (F.col("at") + 1).alias("position"), F.lower("x.base").alias("base"),
                       (F.ascii("x.q") - 33).alias("quality")).where("base != ''")
    counted = [F.count_if(F.col("base") == b).alias(b) for b in "acgtn"]
    sums = each.groupBy("sample_id", "mate", "kept", "position").agg(
        F.count("*").alias("reads"), *counted, F.sum("quality").alias("quality"), F.count("quality").alias("rated"))
    stages = F.explode(F.when(F.col("kept"), F.array(F.lit("before"), F.lit("after"))).otherwise(F.array(F.lit("before"))))
    return sums.withColumn("stage", stages).groupBy("sample_id", "mate", "stage", "position").agg(
        *[F.sum(c).alias(c) for c in ("reads", *"acgtn")], F.try_divide(F.sum("quality"), F.sum("rated")).alias("mean_quality"))


def read_qc_report(reads: DataFrame, sheet: DataFrame, q: int = 15, max_low_pct: float = 40,
                   max_n: int = 5, min_len: int = 15) -> DataFrame:
    """Per sample quality before and after the quality filter, and drop reasons.

    One pass: every intake read is flagged once, and all figures are
    conditional sums of a single per-sample aggregation (partial on the map
    side, so a huge sample costs no more than its share of tasks).
    """
    f = quality_filter(reads, sheet, q, max_low_pct, max_n, min_len, keep_flags=True)
    length = F.length("seq")
    qlen = F.when(F.col("qual").isNotNull(), F.length("qual")).otherwise(0)
    q20 = F.coalesce(qual_at_least("qual", 20), F.lit(0))
    q30 = F.coalesce(qual_at_least("qual", 30), F.lit(0))
    gc = gc_count("seq")
    after = F.col("kept")

    def both(name, expr):
        return [F.sum(expr).cast("long").alias(f"{name}_before"),
                F.sum(F.when(after, expr).otherwise(0)).cast("long").alias(f"{name}_after")]

    agg = f.groupBy("sample_id").agg(
        F.count(F.lit(1)).alias("reads_before"),
        F.count_if(after).alias("reads_after"),
        *both("bases", length), *both("qbases", qlen), *both("q20", q20),
        *both("q30", q30), *both("gc", gc),
        F.count_if(F.col("fail") == "short").alias("failed_short"),
        F.count_if(F.col("fail") == "n").alias("failed_n"),
        F.count_if(F.col("fail") == "quality").alias("failed_quality"),
    )

    def rate(num, den):
        return F.when(F.col(den) > 0, F.col(num) / F.col(den))

    return agg.select(
        "sample_id", "reads_before", "reads_after", "bases_before", "bases_after",
        rate("q20_before", "qbases_before").alias("q20_rate_before"),
        rate("q20_after", "qbases_after").alias("q20_rate_after"),
        rate("q30_before", "qbases_before").alias("q30_rate_before"),
        rate("q30_after", "qbases_after").alias("q30_rate_after"),
        rate("gc_before", "bases_before").alias("gc_rate_before"),
        rate("gc_after", "bases_after").alias("gc_rate_after"),
        "failed_short", "failed_n", "failed_quality",
    )


def _merge_udf(min_overlap: int, max_diff: int, max_diff_pct: float):
    @pandas_udf("struct<seq:string,qual:string,offset:int>")
    def merge(seq1: pd.Series, qual1: pd.Series, seq2: pd.Series, qual2: pd.Series) -> pd.DataFrame:
        q1, q2 = (list(q.where(q.notna(), None)) for q in (qual1, qual2))
        seqs, quals, offs = ov.merge_batch(list(seq1), q1, list(seq2), q2,
                                           min_overlap, max_diff, max_diff_pct)
        offset = pd.Series(offs, dtype="Int64").mask(offs == ov.NO_OFFSET).astype("Int32")
        return pd.DataFrame({"seq": seqs, "qual": quals, "offset": offset})
    # Marked non-deterministic only so the optimizer never copies the call
    # into both the filter and the projection that read its result.
    return merge.asNondeterministic()


def merge_pairs(pairs: DataFrame, min_overlap: int = 30, max_diff: int = 5,
                max_diff_pct: float = 20.0) -> DataFrame:
    """Merge overlapping mates into one read; pairs that do not overlap drop out."""
    m = _merge_udf(min_overlap, max_diff, max_diff_pct)
    merged = pairs.select(*PAIR_KEY, m("seq1", "qual1", "seq2", "qual2").alias("m"))
    return merged.where(F.col("m.seq").isNotNull()).select(
        *PAIR_KEY, F.col("m.seq").alias("seq"), F.col("m.qual").alias("qual"))


def filtered_pairs(seq_reads: DataFrame, sheet: DataFrame, **qf) -> DataFrame:
    """Pairs of paired samples whose mates both passed the quality filter."""
    reads = intake_by_pair(seq_reads, sheet)
    return pair_mates(quality_filter(reads, sheet, **qf))


def merged_reads(seq_reads: DataFrame, sheet: DataFrame, **kw) -> DataFrame:
    """Quality filter, pair and merge: the paired path's reads."""
    return merge_pairs(filtered_pairs(seq_reads, sheet), **kw)


def trim_pairs(pairs: DataFrame, min_overlap: int = 30, max_diff: int = 5,
               max_diff_pct: float = 20.0, poly_g: int = 10) -> DataFrame:
    """Cut adapter read-through and poly-G tails.

    When the mates overlap past each other's start (insert shorter than the
    reads) both are cut to the insert. Then trailing runs of ``poly_g`` or
    more G (two-colour instrument no-signal) are removed, with their qualities.
    """

    @pandas_udf("int")
    def offset(seq1: pd.Series, seq2: pd.Series) -> pd.Series:
        offs = ov.find_offsets(list(seq1), list(seq2), min_overlap, max_diff, max_diff_pct)
        return pd.Series([None if o == ov.NO_OFFSET else int(o) for o in offs], dtype="Int32")

    o = pairs.withColumn("offset", offset.asNondeterministic()("seq1", "seq2"))
    through = F.col("offset") < 0
    insert = F.length("seq2") + F.col("offset")
    cut1 = F.when(through, F.least(F.length("seq1"), insert)).otherwise(F.length("seq1"))
    cut2 = F.when(through, insert).otherwise(F.length("seq2"))
    t = o.select(
        *PAIR_KEY,
        F.substring("seq1", 1, cut1).alias("seq1"), F.substring("qual1", 1, cut1).alias("qual1"),
        F.substring("seq2", 1, cut2).alias("seq2"), F.substring("qual2", 1, cut2).alias("qual2"),
        (F.col("offset").isNotNull() & through).alias("adapter_trimmed"),
    )
    tail = f"G{{{poly_g},}}$"
    keep1 = F.length(F.regexp_replace("seq1", tail, ""))
    keep2 = F.length(F.regexp_replace("seq2", tail, ""))
    return t.select(
        *PAIR_KEY,
        F.substring("seq1", 1, keep1).alias("seq1"), F.substring("qual1", 1, keep1).alias("qual1"),
        F.substring("seq2", 1, keep2).alias("seq2"), F.substring("qual2", 1, keep2).alias("qual2"),
        "adapter_trimmed",
        ((F.length("seq1") - keep1) + (F.length("seq2") - keep2)).alias("poly_g_trimmed"),
    )


def overlap_correct(pairs: DataFrame, min_overlap: int = 30, max_diff: int = 5,
                    max_diff_pct: float = 20.0, hi_q: int = 30, lo_q: int = 14) -> DataFrame:
    """Correct overlap mismatches from the better-quality mate.

    A base of quality >= hi_q replaces the other mate's base of quality
    <= lo_q (and its quality). Pairs without an overlap pass unchanged.
    """

    @pandas_udf("struct<seq1:string,qual1:string,seq2:string,qual2:string,corrected:int>")
    def correct(seq1: pd.Series, qual1: pd.Series, seq2: pd.Series, qual2: pd.Series) -> pd.DataFrame:
        s1, s2 = list(seq1), list(seq2)
        q1 = [None if pd.isna(x) else x for x in qual1]
        q2 = [None if pd.isna(x) else x for x in qual2]
        offs = ov.find_offsets(s1, s2, min_overlap, max_diff, max_diff_pct)
        rows = []
        for a, qa, b, qb, o in zip(s1, q1, s2, q2, offs):
            if o == ov.NO_OFFSET:
                rows.append((a, qa, b, qb, 0))
            else:
                rows.append(ov.correct_one(a, qa, b, qb, int(o), hi_q, lo_q))
        return pd.DataFrame(rows, columns=["seq1", "qual1", "seq2", "qual2", "corrected"])

    c = pairs.select(*PAIR_KEY, correct.asNondeterministic()("seq1", "qual1", "seq2", "qual2").alias("c"))
    return c.select(*PAIR_KEY, "c.seq1", "c.qual1", "c.seq2", "c.qual2",
                    F.col("c.corrected").alias("corrected_bases"))


def merged_pair_report(seq_reads: DataFrame, sheet: DataFrame) -> DataFrame:
    """Per paired sample: pairs, orphans, pairs passing the filter, merged reads."""
    reads = intake_by_pair(seq_reads, sheet)
    paired = sample_modes(sheet).where("paired").select("sample_id")
    reads = reads.join(paired, "sample_id", "left_semi")
    samples = reads.groupBy("sample_id").agg(F.count(F.lit(1)).alias("_n"))
    pairs = pair_mates(reads).groupBy("sample_id").agg(F.count(F.lit(1)).alias("pairs"))
    orphans = orphan_mates(reads)
    kept = pair_mates(quality_filter(reads, sheet))
    passed = kept.groupBy("sample_id").agg(F.count(F.lit(1)).alias("passed_filter"))
    merged = merge_pairs(kept).groupBy("sample_id").agg(
        F.count(F.lit(1)).alias("merged"), F.sum(F.length("seq")).cast("long").alias("merged_bases"))
    out = (samples.join(pairs, "sample_id", "left").join(orphans, "sample_id", "left")
           .join(passed, "sample_id", "left").join(merged, "sample_id", "left"))

    def z(c):
        return F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)

    return out.select(
        "sample_id", z("pairs"), z("orphan_reads"), z("passed_filter"), z("merged"),
        z("merged_bases"),
        F.when(F.col("merged") > 0, F.col("merged_bases") / F.col("merged")).alias("mean_merged_len"),
    )


def _with_intake(body: str) -> str:
    from amplicount.sources.reads import INTAKE_CTE

    return "WITH " + INTAKE_CTE + body


# DuckDB SQL stating the same result (checked by the tests): pairing, filtering and statistics.
PAIR_MATES_SQL = _with_intake("""
SELECT a.sample_id, a.read_id, a.seq AS seq1, a.qual AS qual1, b.seq AS seq2, b.qual AS qual2
FROM intake a JOIN intake b ON a.sample_id = b.sample_id AND a.read_id = b.read_id
WHERE a.mate = 1 AND b.mate = 2
""")

QUALITY_CTE = r""",
chk AS (SELECT i.*, CASE
          WHEN length(seq) < 15 THEN 'short'
          WHEN length(seq) - length(regexp_replace(seq, '[Nn]', '', 'g')) > 5 THEN 'n'
          WHEN qual IS NOT NULL AND
               (length(qual) - length(regexp_replace(qual, '[\x{0}-\x{2F}]', '', 'g'))) * 100 > 40 * length(seq)
            THEN 'quality' END AS fail
        FROM intake i),
modes AS (SELECT DISTINCT sample_id, r2 IS NOT NULL AS paired FROM sample_sheet),
flagged AS (SELECT c.*, m.paired,
              sum(CASE WHEN fail IS NULL AND mate IN (1, 2) THEN 1 ELSE 0 END)
                OVER (PARTITION BY c.sample_id, c.read_id) AS passing,
              count(*) OVER (PARTITION BY c.sample_id, c.read_id) AS mates
            FROM chk c JOIN modes m USING (sample_id)),
qf AS (SELECT *, CASE WHEN paired THEN passing = 2 AND mates = 2 AND mate IN (1, 2)
                      ELSE mate = 1 AND fail IS NULL END AS kept FROM flagged)
"""

QUALITY_FILTER_SQL = _with_intake(QUALITY_CTE + "SELECT sample_id, read_id, mate, seq, qual FROM qf WHERE kept")

READ_STATS_SQL = _with_intake("""
SELECT sample_id, mate, count(*)::BIGINT AS num_seqs, sum(length(seq))::BIGINT AS sum_len,
       min(length(seq))::INT AS min_len, avg(length(seq))::DOUBLE AS avg_len, max(length(seq))::INT AS max_len
FROM intake GROUP BY sample_id, mate
""")

READ_QC_REPORT_SQL = _with_intake(QUALITY_CTE + r""",
q AS (SELECT *, length(seq) AS blen, CASE WHEN qual IS NULL THEN 0 ELSE length(qual) END AS qlen,
             coalesce(length(regexp_replace(qual, '[\x{0}-\x{34}]', '', 'g')), 0) AS q20,
             coalesce(length(regexp_replace(qual, '[\x{0}-\x{3E}]', '', 'g')), 0) AS q30,
             length(seq) - length(regexp_replace(seq, '[GCgc]', '', 'g')) AS gc FROM qf),
agg AS (SELECT sample_id, count(*) AS rb, count(*) FILTER (WHERE kept) AS ra,
               sum(blen) AS bb, coalesce(sum(blen) FILTER (WHERE kept), 0) AS ba,
               sum(qlen) AS qb, coalesce(sum(qlen) FILTER (WHERE kept), 0) AS qa,
               sum(q20) AS q20b, coalesce(sum(q20) FILTER (WHERE kept), 0) AS q20a,
               sum(q30) AS q30b, coalesce(sum(q30) FILTER (WHERE kept), 0) AS q30a,
               sum(gc) AS gcb, coalesce(sum(gc) FILTER (WHERE kept), 0) AS gca,
               count(*) FILTER (WHERE fail = 'short') AS fs, count(*) FILTER (WHERE fail = 'n') AS fn,
               count(*) FILTER (WHERE fail = 'quality') AS fq
        FROM q GROUP BY sample_id)
SELECT sample_id, rb::BIGINT AS reads_before, ra::BIGINT AS reads_after, bb::BIGINT AS bases_before,
       ba::BIGINT AS bases_after,
       CASE WHEN qb > 0 THEN q20b / qb END AS q20_rate_before, CASE WHEN qa > 0 THEN q20a / qa END AS q20_rate_after,
       CASE WHEN qb > 0 THEN q30b / qb END AS q30_rate_before, CASE WHEN qa > 0 THEN q30a / qa END AS q30_rate_after,
       CASE WHEN bb > 0 THEN gcb / bb END AS gc_rate_before, CASE WHEN ba > 0 THEN gca / ba END AS gc_rate_after,
       fs::BIGINT AS failed_short, fn::BIGINT AS failed_n, fq::BIGINT AS failed_quality
FROM agg
""")
