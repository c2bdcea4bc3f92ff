"""Stored barcode count tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def count_table_scan(tallies: DataFrame) -> DataFrame:
    """One count per (sample_id, barcode): the lines of count files add up.

    Barcodes are compared exactly (case-sensitive, no trimming).
    """
    return tallies.groupBy("sample_id", "barcode").agg(F.sum("count").cast("long").alias("count"))


def read_count_files(spark, path: str, sep: str = "\t") -> DataFrame:
    """Headerless ``barcode<TAB>count`` files, one per sample.

    The sample is the name of the file's parent folder
    (``<root>/<sample>/counts.tsv``, or ``<root>/sample_id=<sample>/...`` as
    Spark's partitioned writers name it), taken from the file metadata column.
    """
    df = (
        spark.read.schema("barcode string, count long").option("sep", sep).option("quote", "")
        .option("header", "false").option("recursiveFileLookup", "true").csv(path)
    )
    plain = lambda c: F.url_decode(F.replace(c, F.lit("+"), F.lit("%2B")))
    folder = plain(F.element_at(F.split(F.col("_metadata.file_path"), "/"), -2))
    sample = F.when(folder.startswith("sample_id="), plain(F.substring(folder, 11, 1 << 20))).otherwise(folder)
    return df.select(sample.alias("sample_id"), F.coalesce("barcode", F.lit("")).alias("barcode"), "count")


# DuckDB SQL stating the same result (checked by the tests): the stored-count scan.
COUNT_TABLE_SCAN_SQL = """
SELECT sample_id, barcode, sum(count)::BIGINT AS count FROM bc_tallies GROUP BY sample_id, barcode
"""
