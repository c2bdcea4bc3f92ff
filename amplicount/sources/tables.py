"""Loading the input tables.

Every job takes DataFrames; these helpers only turn a folder of Parquet
tables into them. Column selection and filters written downstream are
pushed into the Parquet scan by Catalyst.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

TABLE_NAMES = (
    "sample_sheet", "constructs", "seq_reads", "bc_tallies",
    "dual_tallies", "alignments", "ring_anchors", "ring_reads",
)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One Parquet table ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


@dataclass
class Tables:
    """Lazy access to the tables of one folder."""

    spark: SparkSession
    folder: str

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLE_NAMES:
            return read_table(self.spark, self.folder, name)
        raise AttributeError(name)
