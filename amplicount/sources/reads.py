"""Read intake: raw read records to a clean table of distinct reads.

Raw records arrive with repeats (re-delivered chunks), reads of samples that
are not on the sheet, malformed records whose quality string does not match
the sequence, and mate suffixes on read names. ``read_intake`` keeps one
well-formed record per (sample_id, read_id, mate); ``quarantine_bad_records``
keeps what it rejects, with the reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from amplicount.functions.dna import strip_mate_suffix

READ_KEY = ["sample_id", "read_id", "mate"]
READ_COLUMNS = ["sample_id", "read_id", "mate", "seq", "qual", "lane", "source_file"]


def known_samples(sheet: DataFrame) -> DataFrame:
    """Distinct sample ids of the sheet (a small side for semi joins)."""
    return sheet.select("sample_id").where(F.col("sample_id").isNotNull()).distinct()


def _well_formed(df: DataFrame):
    return F.col("qual").isNull() | (F.length("qual") == F.length("seq"))


def read_intake(seq_reads: DataFrame, sheet: DataFrame) -> DataFrame:
    """Distinct, well-formed reads of samples on the sheet.

    When several records share (sample_id, read_id, mate) the one that landed
    first wins, then the smaller sequence, then the smaller quality (nulls
    last): a ``min`` over a struct.

    Records are hash-partitioned on (sample_id, read_id) straight after the
    scan, and the choice is made there in one pass. Repeats are rare, so a
    map-side partial aggregate would only add a sort; and the partitioning is
    the one mate pairing and the per-pair quality rule need, so they add no
    shuffle. The key is the read, never the sample alone, so one huge sample
    spreads over all tasks.
    """
    from amplicount.operators.joins import small_side

    recs = (
        seq_reads.join(small_side(known_samples(sheet)), "sample_id", "left_semi")
        .where(_well_formed(seq_reads))
        .select(
            "sample_id", strip_mate_suffix("read_id").alias("read_id"), "mate",
            "landed_at", "seq", "qual", "lane", "source_file",
        )
        .repartition("sample_id", "read_id")
    )
    rec = F.struct("landed_at", "seq", F.col("qual").isNull().alias("qual_null"), "qual",
                   "lane", "source_file")
    best = recs.groupBy(*READ_KEY).agg(F.min(rec).alias("rec"))
    return best.select(
        *READ_KEY,
        F.col("rec.seq").alias("seq"),
        F.col("rec.qual").alias("qual"),
        F.col("rec.lane").alias("lane"),
        F.col("rec.source_file").alias("source_file"),
    )


def quarantine_bad_records(seq_reads: DataFrame, sheet: DataFrame) -> DataFrame:
    """Records ``read_intake`` rejects, one row per (read key, reason).

    reason is 'unknown_sample' for samples absent from the sheet, else
    'malformed' when the quality length differs from the sequence length.
    """
    from amplicount.operators.joins import small_side

    known = small_side(known_samples(sheet).withColumn("_known", F.lit(True)))
    tagged = seq_reads.join(known, "sample_id", "left").select(
        "sample_id",
        strip_mate_suffix("read_id").alias("read_id"),
        "mate",
        F.when(F.col("_known").isNull(), F.lit("unknown_sample"))
        .when(F.col("qual").isNotNull() & (F.length("qual") != F.length("seq")), F.lit("malformed"))
        .alias("reason"),
        "source_file",
        F.length("seq").alias("seq_len"),
        F.length("qual").alias("qual_len"),
    ).where(F.col("reason").isNotNull())
    return tagged.groupBy("sample_id", "read_id", "mate", "reason").agg(
        F.min(F.struct("source_file", "seq_len", "qual_len")).alias("r")
    ).select(
        "sample_id", "read_id", "mate", "reason",
        F.col("r.source_file").alias("source_file"),
        F.col("r.seq_len").cast("int").alias("seq_len"),
        F.col("r.qual_len").cast("int").alias("qual_len"),
    )


def duplicate_read_report(seq_reads: DataFrame) -> DataFrame:
    """Per sample: rows, distinct rows, repeats, distinct reads, late rows.

    A row is late when it landed more than 24 hours after the first row of
    its sample. The raw rows are shuffled once, on (sample_id, read_id,
    mate); both the exact-row grouping and the per-read grouping reuse that
    partitioning, and the per-sample totals are tiny partial aggregates.
    """
    from amplicount.operators.joins import small_side

    cols = ["sample_id", "read_id", "mate", "seq", "qual", "lane", "source_file", "landed_at"]
    first_landed = seq_reads.groupBy("sample_id").agg(F.min("landed_at").alias("first_landed"))
    by_read = seq_reads.select(*cols).repartition("sample_id", "read_id", "mate")
    exact = by_read.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"))
    exact = exact.join(small_side(first_landed), "sample_id").withColumn(
        "late",
        (F.col("landed_at") > F.col("first_landed") + F.expr("INTERVAL 24 HOURS")).cast("long"),
    )
    per_read = exact.groupBy("sample_id", "read_id", "mate").agg(
        F.sum("copies").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.sum(F.col("late") * F.col("copies")).alias("late_rows"),
    )
    return per_read.groupBy("sample_id").agg(
        F.sum("rows").alias("row_count"),
        F.sum("distinct_rows").alias("distinct_rows"),
        F.count(F.lit(1)).alias("distinct_reads"),
        F.sum("late_rows").alias("late_rows"),
    ).select(
        "sample_id", "row_count", "distinct_rows",
        (F.col("row_count") - F.col("distinct_rows")).alias("repeated_rows"),
        "distinct_reads", "late_rows",
    )


# DuckDB SQL (tables as views) for the intake rules, checked by the tests; shared by the
# checks of every query that starts from clean reads.
INTAKE_CTE = r"""
known AS (SELECT DISTINCT sample_id FROM sample_sheet WHERE sample_id IS NOT NULL),
recs AS (
  SELECT sample_id, regexp_replace(read_id, '/[12]$', '') AS read_id, mate, seq, qual, lane,
         source_file, landed_at
  FROM seq_reads
  WHERE sample_id IN (SELECT sample_id FROM known)
    AND (qual IS NULL OR length(qual) = length(seq))),
intake AS (
  SELECT sample_id, read_id, mate, seq, qual, lane, source_file FROM (
    SELECT *, row_number() OVER (PARTITION BY sample_id, read_id, mate
                                 ORDER BY landed_at, seq, qual NULLS LAST, lane, source_file) AS rn
    FROM recs) WHERE rn = 1)
"""

READ_INTAKE_SQL = "WITH " + INTAKE_CTE + """
SELECT sample_id, read_id, mate, seq, qual, lane, source_file FROM intake
"""

QUARANTINE_BAD_RECORDS_SQL = r"""
WITH known AS (SELECT DISTINCT sample_id FROM sample_sheet WHERE sample_id IS NOT NULL),
tagged AS (
  SELECT sample_id, regexp_replace(read_id, '/[12]$', '') AS read_id, mate,
         CASE WHEN sample_id NOT IN (SELECT sample_id FROM known) THEN 'unknown_sample'
              WHEN qual IS NOT NULL AND length(qual) <> length(seq) THEN 'malformed' END AS reason,
         source_file, length(seq)::INT AS seq_len, length(qual)::INT AS qual_len
  FROM seq_reads)
SELECT sample_id, read_id, mate, reason,
       min({'f': source_file, 's': seq_len, 'q': qual_len}).f AS source_file,
       min({'f': source_file, 's': seq_len, 'q': qual_len}).s AS seq_len,
       min({'f': source_file, 's': seq_len, 'q': qual_len}).q AS qual_len
FROM tagged WHERE reason IS NOT NULL GROUP BY sample_id, read_id, mate, reason
"""

DUPLICATE_READ_REPORT_SQL = r"""
WITH first_landed AS (SELECT sample_id, min(landed_at) AS fl FROM seq_reads GROUP BY sample_id),
exact AS (SELECT sample_id, read_id, mate, seq, qual, lane, source_file, landed_at, count(*) AS copies
          FROM seq_reads GROUP BY ALL)
SELECT e.sample_id, sum(copies)::BIGINT AS row_count, count(*)::BIGINT AS distinct_rows,
       (sum(copies) - count(*))::BIGINT AS repeated_rows,
       count(DISTINCT (read_id, mate))::BIGINT AS distinct_reads,
       sum(CASE WHEN landed_at > fl + INTERVAL 24 HOURS THEN copies ELSE 0 END)::BIGINT AS late_rows
FROM exact e JOIN first_landed USING (sample_id) GROUP BY e.sample_id
"""
