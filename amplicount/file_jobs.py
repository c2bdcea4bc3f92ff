"""Jobs that start from files in folders instead of tables.

A run folder holds sample sheets (``samples.csv``) and read files, at any depth;
the sheets name the read files by their paths from that folder. Results are written under ``outdir``, by
default a new folder under the session's shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from amplicount import jobs
from amplicount.operators import compare
from amplicount.operators import correct as C
from amplicount.operators.counting import rank_within_groups
from amplicount.operators.joins import small_side
from amplicount.operators.multicolumn import multi_column_stats, write_stats_log
from amplicount.plans import report as RP
from amplicount.plans.run import RunParams, run, sample_counts, usable_sheet
from amplicount.session import ensure_checkpoint_dir, ship_package, stored, work_dir
from amplicount.sources.counts import count_table_scan, read_count_files
from amplicount.sources.samplesheet import read_sheets, samplesheet_scan
from amplicount.sources.sequence_files import files_below, sequence_scan
from amplicount.sources.sinks import write_files, write_table
from amplicount.sources.tables import read_table


def _ready(spark: SparkSession) -> None:
    ship_package(spark)
    ensure_checkpoint_dir(spark)


def load_reads(spark: SparkSession, folder: str, strict: bool = False, outdir: str | None = None) -> DataFrame:
    """The reads of every sequence file below a folder; rejected files are listed in ``outdir``."""
    _ready(spark)
    reads, rejected = sequence_scan(spark, folder, strict)
    write_table(rejected, f"{outdir or work_dir(spark, 'reads')}/rejected_files")
    return reads.select("path", "read_id", "seq", "qual")


def _delivered(spark: SparkSession, folder: str, sheet: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The sheet's reads as records of its samples, and the files that can be read."""
    reads, rejected = sequence_scan(spark, folder)
    files = files_below(spark, folder).join(rejected, "path", "left_anti").select(F.col("path").alias("source_file"))
    mates = F.array(*[F.struct(F.lit(i).alias("mate"), F.col(f"r{i}").alias("path")) for i in (1, 2)])
    listed = sheet.select("sample_id", F.inline(mates)).where("path is not null")
    records = reads.join(small_side(listed), "path").select(
        "sample_id", "read_id", "mate", "seq", "qual", F.lit(None).cast("int").alias("lane"),
        F.col("path").alias("source_file"), F.lit(None).cast("timestamp").alias("landed_at"))
    return records, files


def run_from_files(spark: SparkSession, folder: str, constructs: DataFrame, paired: bool = True,
                   strict: bool = False, outdir: str | None = None) -> DataFrame:
    """The whole run from sample sheets and read files: corrected barcode frequencies per sample.

    All sheets form one run. Samples that lack a file or construct, or whose file is
    rejected, are skipped and listed as missing inputs; with ``strict`` they stop the run.
    """
    _ready(spark)
    sheet = stored(samplesheet_scan(read_sheets(spark, folder), paired), "sheet")
    records, files = _delivered(spark, folder, sheet)
    return run(sheet, records, constructs, RunParams(paired=paired, strict=strict),
               outdir=outdir or work_dir(spark, "run"), files=files)["freqs"]


def stats_across_runs(spark: SparkSession, tables: str, folder: str, outdir: str | None = None) -> DataFrame:
    """The sample summaries of many runs, stacked although their columns differ.

    The run over the tables has figures of the error correction; each sheet below ``folder`` is one more run, of mate-1
    reads without correction. All of these are computed together, with the sheet as
    part of the sample's name, so runs don't mix and their number adds no jobs.
    """
    _ready(spark)
    out = outdir or work_dir(spark, "stats")
    write_table(jobs.sample_summary(spark, tables), f"{out}/summary/run=sample_sheet")
    constructs = read_table(spark, tables, "constructs")
    lines = read_sheets(spark, folder).withColumn("sample_id", F.concat_ws("\n", "sheet", "sample_id"))
    sheet = stored(samplesheet_scan(lines, paired=False), "sheet")
    records, files = _delivered(spark, folder, sheet)
    params = RunParams(paired=False, correct=False, strict=False)
    counted = sample_counts(records, usable_sheet(sheet, files, constructs, params)[0], constructs, params)
    summary = RP.sample_summary(counted["read_stats"], counted["barcode_stats"], None)
    name = F.split("sample_id", "\n", 2)
    summary = summary.select(name[0].alias("run"), name[1].alias("sample_id"), *RP.SUMMARY_COLUMNS[1:5])
    write_table(summary, f"{out}/summaries", partition_by=["run"])

    types = "sample_id string, total_reads long, barcodes_extracted long, barcodes_passed long, pct_barcodes double"
    main = spark.read.schema(f"{types}, unique_barcodes long, true_barcodes long, barcodes_corrected long")
    main = main.option("header", "true").csv(f"{out}/summary/run=sample_sheet").withColumn("run", F.lit("sample_sheet"))
    others = spark.read.schema(f"{types}, run string").option("header", "true").csv(f"{out}/summaries")
    stacked = RP.all_stats([main, others]).select("run", *RP.SUMMARY_COLUMNS)
    write_table(stacked, f"{out}/all_stats")
    return stacked


def pooled_correct(spark: SparkSession, path: str, outdir: str | None = None) -> DataFrame:
    """A CSV count table of all samples (sample_id, barcode, count), corrected as one.

    Written are the corrected table, as CSV, and a JSON log of parameters and figures.
    """
    _ready(spark)
    table = spark.read.option("header", "true").csv(path).select("sample_id", "barcode", F.col("count").cast("long").alias("count"))
    out, params = outdir or work_dir(spark, "pooled"), {"min_centroid": 2, "max_edits": 3, "rate": 0.1}
    corrected = stored(compare.pooled_correct(table, **params), "pooled")
    write_table(corrected, f"{out}/corrected")
    write_stats_log(multi_column_stats(table, ["barcode"], "count", **params), f"{out}/log", params)
    return corrected


def correct_count_files(spark: SparkSession, folder: str, outdir: str | None = None, min_centroid: int = 2,
                        max_edits: int = 3, rate: float = 0.1) -> DataFrame:
    """The correction of each sample's count file: the lines of its three result files.

    Count files have lines of barcode, tab and count, in a folder named after the sample.
    Written are, under ``<outdir>/<sample>/``, barcodes_corrected.tsv, barcodes_corrected_low_count.tsv
    (both from the highest count down) and correct_stats.csv.
    """
    _ready(spark)
    cmap = C.correct_counts(count_table_scan(read_count_files(spark, folder)), min_centroid, max_edits, rate)

    def counts(name: str, table: DataFrame) -> DataFrame:
        ranked = rank_within_groups(table, ["sample_id"], [F.col("count").desc(), F.col("barcode")], "line_no")
        return ranked.select("sample_id", F.lit(name).alias("file_name"), "line_no", F.concat_ws("\t", "barcode", "count").alias("line"))

    figures = C.correction_stats(cmap).select("sample_id", F.posexplode(F.array(
        F.lit(",".join(C.CORRECTION_FIGURES)), F.concat_ws(",", *C.CORRECTION_FIGURES))).alias("at", "line"))
    lines = stored(
        counts("barcodes_corrected.tsv", C.corrected_counts(cmap))
        .union(counts("barcodes_corrected_low_count.tsv", C.corrected_with_low_count(cmap)))
        .union(figures.select("sample_id", F.lit("correct_stats.csv"), (F.col("at") + 1).cast("long"), "line")), "corrected")
    file = F.concat_ws("/", "sample_id", "file_name")
    write_files(lines.select(file.alias("file"), "line_no", "line"), outdir or work_dir(spark, "corrected"), ["line_no"])
    return lines
