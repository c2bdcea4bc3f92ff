"""From raw documents to packed training sequences, in five stages.

Run as ``run(spark, folder)``, where the folder holds the Parquet tables
``documents``, ``labels`` and ``benchmark``. Each stage's result is written
under the session's checkpoint folder and read again by the next, so a lost
executor costs no more than the stage that runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from amplicount.llm import queries
from amplicount.llm.common import read
from amplicount.session import work_dir

STAGES = [
    ("quality classifier", queries.keep_good),
    ("line dedup", queries.drop_boilerplate),
    ("near-duplicates", queries.keep_first_copies),
    ("benchmark decontamination", queries.drop_benchmark),
    ("best-fit packing", queries.pack_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The packed sequences of a folder's documents."""
    docs = read(spark, sf_dir, "documents")
    folder = work_dir(spark, "corpus")
    for n, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{n}")
        docs = spark.read.parquet(f"{folder}/{n}")
    return docs
