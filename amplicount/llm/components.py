"""Connected components of a link table, as Spark jobs.

Alternating star steps: each round links every node's neighbours to the
smallest one around it, first over all neighbours, then over the smaller ones.
Rounds grow with the logarithm of a component's width, and no step gathers a
node's neighbours in one row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from amplicount.session import materialize


def _links(df: DataFrame) -> DataFrame:
    return df.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _toward_smallest(links: DataFrame, every: bool) -> DataFrame:
    around = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b"))) if every else links
    least = around.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
    ends = around.where("b > a") if every else around
    moved = ends.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return _links(moved if every else moved.union(least))


def components(links: DataFrame) -> DataFrame:
    """(node, root): the smallest node of its component, for every node but the roots.

    ``links`` holds two columns of longs, in either direction, repeats allowed.
    """
    a, b = links.columns
    now = materialize(_links(links.select(F.col(a).alias("a"), F.col(b).alias("b")).dropna()))
    state = None
    while True:
        new = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if new == state or not new[0]:
            return now.select(F.col("a").alias("node"), F.col("b").alias("root"))
        state = new
        now = materialize(_toward_smallest(_toward_smallest(now, True), False))
