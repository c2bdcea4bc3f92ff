"""Helpers shared by the corpus operations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from amplicount.session import ensure_checkpoint_dir, ship_package

#: ASCII letters in lower case and digits stay, other ASCII characters become
#: blanks, and bytes of non-ASCII characters stay.
PLAIN_WORDS = bytes(
    ord(chr(b).lower()) if b >= 128 or chr(b).isalnum() else 32 for b in range(128)
) + bytes(range(128, 256))

#: Arrow batches end at this size, so that tasks with long texts stay small.
BATCH_BYTES = 8 << 20


def prepare(spark: SparkSession) -> None:
    """Ready a session: package on the workers, checkpoint folder, bounded Arrow batches."""
    ship_package(spark)
    ensure_checkpoint_dir(spark)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "2000")
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """One table of a folder, with the session made ready."""
    prepare(spark)
    return spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet")


def wrapped(docs: DataFrame, **columns: Column) -> DataFrame:
    """Every row as one struct ``row`` beside the named columns.

    Operations work on the columns they name and return ``row.*``, so the
    columns of a caller's table can't clash with theirs.
    """
    return docs.select(F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("row"),
                       *[c.alias(k) for k, c in columns.items()])


def row_key(doc_id: str = "doc_id", text: str = "text") -> Column:
    """A key under which only equal (doc_id, text) rows meet, also without an id."""
    return F.xxhash64(F.col(doc_id), F.col(text))


def sortable_id(doc_id: str = "doc_id") -> Column:
    """The id as a long; rows without one sort after all others."""
    return F.coalesce(F.col(doc_id).cast("long"), F.lit((1 << 63) - 1))
