"""Sinks: FASTQ/FASTA text and the published output folder layout.

Text outputs are one file per sample and mate, such as ``<sample>_R1.fastq``.
Result tables are CSV (header, one folder per sample and cutoff) plus a JSON
log of the run parameters.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from dataclasses import asdict

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from amplicount.sources import store
from amplicount.sources.sequence_files import files_below, open_filesystem


def fastq_export(reads: DataFrame) -> DataFrame:
    """(sample_id, mate, read_id, record) with the 4-line FASTQ record.

    Reads without qualities (FASTA input) cannot be FASTQ and are left out.
    """
    rec = F.concat_ws("\n", F.concat(F.lit("@"), F.col("read_id")), F.col("seq"), F.lit("+"), F.col("qual"))
    return reads.where(F.col("qual").isNotNull()).select("sample_id", "mate", "read_id", rec.alias("record"))


def fasta_export(reads: DataFrame) -> DataFrame:
    """(sample_id, mate, read_id, record) with the 2-line FASTA record."""
    rec = F.concat(F.lit(">"), F.col("read_id"), F.lit("\n"), F.col("seq"))
    return reads.select("sample_id", "mate", "read_id", rec.alias("record"))


def clustered(df: DataFrame, keys: list, tasks: int | None = None) -> DataFrame:
    """Range-partition and sort on ``keys`` before a partitioned write.

    Each task then holds a contiguous slice of the key space and writes one
    file per partition value it holds (files ~ tasks + values, not their
    product), while sampling still splits one huge sample over many tasks. Spark
    chooses how many by the size of the rows unless ``tasks`` is given.
    """
    cols = [F.col(k) if isinstance(k, str) else k for k in keys]
    number = [] if tasks is None else [tasks]
    return df.repartitionByRange(*number, *cols).sortWithinPartitions(*cols)


def _join_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Copy the parts of each file, in order, into one file that then gets its name."""
    for batch in batches:
        for file in batch.to_pylist():
            filesystem, target = open_filesystem(file["target"])
            filesystem.create_dir(target.rpartition("/")[0], recursive=True)
            unfinished = f"{target}.{uuid.uuid4().hex}"
            with filesystem.open_output_stream(unfinished) as out:
                for part in file["parts"]:
                    with filesystem.open_input_stream(open_filesystem(part)[1], compression="gzip") as f:
                        while block := f.read(8 << 20):
                            out.write(block)
            filesystem.move(unfinished, target)
        yield batch.select(["target"])


def write_files(lines: DataFrame, path: str, order: list[str]) -> None:
    """Write text ``lines`` (file, line, and the ``order`` columns) as one file each under ``path``.

    Many tasks write sorted parts, so no file's lines are sorted in one task. The
    compressed parts are then joined by unpacking them as streams, a task for each file.
    """
    spark, parts = lines.sparkSession, f"{path.rstrip('/')}/_parts"
    clustered(lines, ["file", *order]).select("file", "line").write.partitionBy("file").option("compression", "gzip").text(parts)
    found = files_below(spark, parts).where(F.col("path").startswith("file="))
    name = F.url_decode(F.replace(F.regexp_extract("path", "^file=([^/]*)/", 1), F.lit("+"), F.lit("%2B")))
    files = found.groupBy(F.concat(F.lit(f"{path.rstrip('/')}/"), name).alias("target")).agg(F.array_sort(F.collect_list("uri")).alias("parts"))
    tasks = 4 * spark.sparkContext.defaultParallelism
    files.repartition(tasks).mapInArrow(_join_parts, "target string").count()
    store.delete(spark, parts)


def write_records(records: DataFrame, path: str, suffix: str) -> None:
    """Write each sample's and mate's ``record`` texts as one file, in read order."""
    file = F.concat("sample_id", F.lit("_R"), "mate", F.lit(suffix))
    write_files(records.select(file.alias("file"), F.col("record").alias("line"), "read_id"), path, ["read_id"])


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None,
                sort_by: list | None = None) -> None:
    """CSV with header; optionally one folder per partition value, rows sorted.

    Sorting uses range partitioning, so a large sample's rows are spread over
    several ordered part files instead of one task. Folders take longer to write
    than a few rows in each, so they are dealt out whatever the size of the table.
    """
    if sort_by or partition_by:
        tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")) if partition_by else None
        df = clustered(df, [F.col(c) for c in (partition_by or [])] + list(sort_by or []), tasks)
    w = df.write.mode("errorifexists").option("header", "true")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.csv(path)


def write_log(spark, params: dict, path: str) -> None:
    """The run parameters as a one-line JSON log."""
    spark.createDataFrame([(json.dumps(params, sort_keys=True, default=str),)], "value string") \
        .coalesce(1).write.mode("errorifexists").text(path)


def publish_run(out: dict[str, DataFrame], outdir: str, params) -> list[tuple[str, str]]:
    """Write a run's tables into ``outdir``; returns (table, path) pairs."""
    from amplicount.plans.report import summary_from_run

    d = outdir.rstrip("/")
    written = []

    def put(name, df, **kw):
        write_table(df, f"{d}/{name}", **kw)
        written.append((name, f"{d}/{name}"))

    put("missing_inputs", out["missing_inputs"])
    put("read_stats", out["read_stats"], partition_by=["sample_id", "mate"])
    put("barcode_stats", out["barcode_stats"], partition_by=["sample_id"])
    put("extraction_report", out["extraction_report"], partition_by=["sample_id"])
    put("barcode_counts", out["counts"], partition_by=["sample_id"], sort_by=[F.col("barcode")])
    if "correction_stats" in out:
        put("correction_stats", out["correction_stats"], partition_by=["sample_id"])
        put("corrected_counts", out["corrected_counts"], partition_by=["sample_id"],
            sort_by=[F.col("count").desc(), F.col("barcode")])
    put("freqs", out["freqs"], partition_by=["cutoff", "sample_id"])
    put("uniq", out["uniq"], partition_by=["cutoff", "sample_id"])
    summary = summary_from_run(out)
    put("summary", summary, partition_by=["sample_id"])
    put("all_stats", summary)
    put("all_barcodes_freq", out["freqs"].select("cutoff", "sample_id", "barcode", "n", "freq"),
        partition_by=["cutoff"])
    put("all_uniq_barcodes", out["uniq"].select("cutoff", "sample_id", "num_uniq_bc"),
        partition_by=["cutoff"])
    spark = out["counts"].sparkSession
    p = asdict(params) if hasattr(params, "__dataclass_fields__") else dict(params)
    write_log(spark, p, f"{d}/run_log")
    written.append(("run_log", f"{d}/run_log"))
    return written


def publish_results(sheet: DataFrame, seq_reads: DataFrame, constructs: DataFrame, outdir: str,
                    params=None) -> DataFrame:
    """Run and publish everything; returns a manifest (table, path)."""
    from amplicount.plans.run import RunParams, run

    params = params or RunParams(strict=False)
    out = run(sheet, seq_reads, constructs, params, outdir=None)
    written = publish_run(out, outdir, params)
    return sheet.sparkSession.createDataFrame(written, "table string, path string")


def _export_sql(record: str, where: str) -> str:
    from amplicount.sources.reads import INTAKE_CTE

    return "WITH " + INTAKE_CTE + f"SELECT sample_id, mate, read_id, {record} AS record FROM intake {where}"


# DuckDB SQL stating the same result (checked by the tests): the text records.
FASTQ_EXPORT_SQL = _export_sql("'@' || read_id || chr(10) || seq || chr(10) || '+' || chr(10) || qual",
                               "WHERE qual IS NOT NULL")
FASTA_EXPORT_SQL = _export_sql("'>' || read_id || chr(10) || seq", "")
