"""The run manifest: one validated row per sample, and the inputs it lacks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from amplicount.sources.sequence_files import path_below


class MissingInputsError(RuntimeError):
    """Raised when a run is asked to start while inputs are absent."""


def read_sheets(spark: SparkSession, folder: str, name: str = "samples.csv") -> DataFrame:
    """(sheet, sample_id, r1, r2, construct): the lines of every sheet below a folder.

    A sheet is a CSV file with the header id,r1,r2,construct; ``sheet`` is its path from the folder.
    """
    lines = (spark.read.schema("id string, r1 string, r2 string, construct string")
             .option("header", "true").option("enforceSchema", "false")
             .option("recursiveFileLookup", "true").option("pathGlobFilter", name).csv(folder))
    uri = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    return lines.select(path_below(spark, folder, uri).alias("sheet"), F.col("id").alias("sample_id"), "r1", "r2", "construct")


def samplesheet_scan(sheet: DataFrame, paired: bool = True) -> DataFrame:
    """One row per sample of the manifest.

    Exactly repeated lines collapse. Two different lines for one sample make
    the job fail: the check is a ``raise_error`` inside the plan, so it runs
    on the executors with the rest of the query rather than as a separate
    driver-side pass. In single-end mode ``r2`` is blanked.
    """
    lines = sheet.select("sample_id", "r1", "r2", "construct").distinct()
    per_sample = lines.groupBy("sample_id").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.min(F.struct("r1", "r2", "construct")).alias("line"),
    )
    checked = per_sample.select(
        "sample_id",
        F.when(
            F.col("n_lines") > 1,
            F.raise_error(F.concat(F.lit("conflicting sample sheet lines for sample "),
                                   F.col("sample_id"))),
        ).alias("_conflict"),
        "line",
    )
    # The check rides on the key column, so no projection can prune it away.
    return checked.select(
        F.coalesce(F.col("_conflict").cast("string"), F.col("sample_id")).alias("sample_id"),
        F.col("line.r1").alias("r1"),
        (F.col("line.r2") if paired else F.lit(None).cast("string")).alias("r2"),
        F.col("line.construct").alias("construct"),
        F.lit(bool(paired)).alias("paired"),
    )


def missing_inputs(sheet: DataFrame, seq_reads: DataFrame, constructs: DataFrame,
                   paired: bool = True) -> DataFrame:
    """Every input the run needs that is absent: (sample_id, role, path).

    A read file counts as present when some read record came from exactly
    that path. Only the ``source_file`` column of the reads is scanned, and
    it is reduced to distinct paths map-side before the shuffle.
    """
    lines = sheet.select("sample_id", "r1", "r2", "construct").distinct()
    roles = [F.struct(F.lit("r1").alias("role"), F.col("r1").alias("path"))]
    if paired:
        roles.append(F.struct(F.lit("r2").alias("role"), F.col("r2").alias("path")))
    files = lines.select("sample_id", F.explode(F.array(*roles)).alias("x")).select(
        "sample_id", "x.role", "x.path"
    )
    present = seq_reads.select(F.col("source_file").alias("path")).distinct()
    missing_files = files.join(present, "path", "left_anti")

    known = constructs.select(F.col("construct").alias("path")).distinct()
    missing_constructs = (
        lines.select("sample_id", F.lit("construct").alias("role"), F.col("construct").alias("path"))
        .join(known, "path", "left_anti")
    )
    return (
        missing_files.select("sample_id", "role", "path")
        .unionByName(missing_constructs.select("sample_id", "role", "path"))
        .groupBy("sample_id", "role")
        .agg(F.min("path").alias("path"))
    )


def check_inputs(sheet: DataFrame, seq_reads: DataFrame, constructs: DataFrame,
                 paired: bool = True) -> list[tuple[str, str, str]]:
    """Raise ``MissingInputsError`` if anything is missing; return nothing then.

    The message has the number of missing items and names up to 20.
    """
    missing = missing_inputs(sheet, seq_reads, constructs, paired)
    if found := missing.count():
        listed = ", ".join(f"{r.sample_id}:{r.role}={r.path}" for r in missing.take(20))
        raise MissingInputsError(f"{found} missing input(s), such as {listed}")
    return []


# DuckDB SQL stating the same result (checked by the tests): for the default paired mode.
SAMPLESHEET_SCAN_SQL = """
SELECT DISTINCT sample_id, r1, r2, construct, true AS paired FROM sample_sheet
"""

MISSING_INPUTS_SQL = """
WITH lines AS (SELECT DISTINCT sample_id, r1, r2, construct FROM sample_sheet),
present AS (SELECT DISTINCT source_file AS p FROM seq_reads),
files AS (SELECT sample_id, 'r1' AS role, r1 AS path FROM lines
          UNION ALL SELECT sample_id, 'r2', r2 FROM lines),
miss AS (SELECT * FROM files WHERE path IS NULL OR path NOT IN (SELECT p FROM present)
         UNION ALL
         SELECT sample_id, 'construct', construct FROM lines
         WHERE construct IS NULL OR construct NOT IN (SELECT construct FROM constructs))
SELECT sample_id, role, min(path) AS path FROM miss GROUP BY sample_id, role
"""
