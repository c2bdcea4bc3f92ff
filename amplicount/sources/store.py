"""Committed outputs on a shared file system.

Stored results are written as immutable attempt folders. An attempt counts
only once its ``_COMMITTED`` marker exists, and the marker is written after
all of the attempt's data, so a reader never sees a partial attempt: a job
that dies mid-write leaves an unmarked folder that later runs ignore.

File-system calls go through Hadoop's ``FileSystem`` (via the session), so
the same code works on HDFS, object stores and local disks.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from amplicount.operators.joins import small_side

MARKER = "_COMMITTED"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def touch(spark: SparkSession, path: str) -> None:
    fs, p = _fs(spark, path)
    fs.create(p, True).close()


def delete(spark: SparkSession, path: str) -> None:
    """Remove a folder that the caller has made."""
    fs, p = _fs(spark, path)
    fs.delete(p, True)


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath()) for s in fs.listStatus(p) if s.isDirectory())


def committed_attempts(spark: SparkSession, root: str) -> list[str]:
    """Attempt folders under ``root`` that carry the commit marker, oldest first."""
    return [d for d in list_dirs(spark, root)
            if d.rsplit("/", 1)[-1].startswith("attempt=") and exists(spark, f"{d}/{MARKER}")]


def new_attempt(root: str) -> str:
    """A fresh attempt folder name; names sort by creation order."""
    import time

    return f"{root.rstrip('/')}/attempt={int(time.time() * 1e6):020d}-{uuid.uuid4().hex[:8]}"


def commit_attempt(spark: SparkSession, attempt: str, data: DataFrame | None,
                   samples: DataFrame, partition_by: str = "sample_id") -> None:
    """Write an attempt: its data, the samples it completes, then the marker.

    Rows are gathered by sample, so that few tasks write to each sample's folder; a large sample takes several.
    """
    if data is not None:
        data.repartitionByRange(partition_by, F.xxhash64(*data.columns)).write.mode("errorifexists").partitionBy(partition_by).parquet(f"{attempt}/data")
    samples.select("sample_id").distinct().write.mode("errorifexists").parquet(f"{attempt}/done")
    touch(spark, f"{attempt}/{MARKER}")


def done_samples(spark: SparkSession, root: str) -> DataFrame:
    """Samples completed by any committed attempt under ``root``."""
    parts = committed_attempts(spark, root)
    if not parts:
        return spark.createDataFrame([], "sample_id string")
    return spark.read.parquet(*[f"{a}/done" for a in parts]).select("sample_id").distinct()


def read_committed(spark: SparkSession, root: str, schema: str) -> DataFrame:
    """Every sample's rows from the newest committed attempt that completed it (empty with ``schema``).

    Runs that overlap may both commit a sample; it still appears once. The
    schema is given explicitly so the partition column keeps its type (a
    sample named '007' stays a string).
    """
    parts = [a for a in committed_attempts(spark, root) if exists(spark, f"{a}/data")]
    cols = [c.strip().split(" ")[0] for c in schema.split(",")]
    rows = spark.createDataFrame([], f"{schema}, attempt int")
    done = spark.createDataFrame([], "sample_id string, attempt int")
    for i, a in enumerate(parts):
        rows = rows.unionByName(spark.read.schema(schema).parquet(f"{a}/data").select(*cols, F.lit(i).alias("attempt")))
        done = done.unionByName(spark.read.parquet(f"{a}/done").select("sample_id", F.lit(i).alias("attempt")))
    if len(parts) > 1:
        newest = done.groupBy("sample_id").agg(F.max("attempt").alias("attempt"))
        rows = rows.join(small_side(newest), ["sample_id", "attempt"], "left_semi")
    return rows.select(*cols)
