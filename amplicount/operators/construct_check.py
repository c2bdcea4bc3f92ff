"""Which construct do a sample's reads come from, whatever the sheet says?

Every read is tried against the flanks of every construct, on both strands. The
constructs are taken in blocks, so that a task holds a bounded number of them; one
block is the rule, and the reads are scanned once for each.
"""

from __future__ import annotations

from itertools import batched

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from amplicount.functions.align import holds_flanks
from amplicount.functions.overlap import revcomp_str
from amplicount.operators.constructs import linked_template

#: Constructs tried in one scan of the reads.
BLOCK = 1000
SCHEMA = "sample_id string, construct string, reads long, matched long"


def _matching(flanks: list[tuple[str, str]], error_rate: float):
    """A function from reads to the positions of the flanks that they hold."""
    places: dict[tuple[str, str], list[int]] = {}
    for i, pair in enumerate(flanks):
        places.setdefault(pair, []).append(i)

    @F.pandas_udf("array<int>")
    def matching(seq: pd.Series) -> pd.Series:
        reads = seq.tolist()
        strands = reads + [revcomp_str(r) for r in reads]
        found: list[list[int]] = [[] for _ in reads]
        for (up, dn), where in places.items():
            hit = holds_flanks(strands, up, dn, error_rate).reshape(2, -1).any(axis=0)
            for r in np.flatnonzero(hit):
                found[r].extend(where)
        return pd.Series(found, dtype=object)

    return matching


def construct_check(reads: DataFrame, sheet: DataFrame, constructs: DataFrame, error_rate: float = 0.1) -> DataFrame:
    """(sample_id, construct, listed, reads, matched, best) for every sample and construct with two flanks.

    ``reads`` are intake reads, of which the first mates count. ``listed`` tells whether the sheet gives the
    sample this construct, ``best`` whether no other matches more of its reads.
    """
    first = reads.where(F.col("mate") == 1).select("sample_id", "seq")
    out = reads.sparkSession.createDataFrame([], SCHEMA)
    for block in batched(linked_template(constructs).toLocalIterator(), BLOCK):
        held = _matching([(c.up, c.dn) for c in block], error_rate)("seq")
        # Position -1 counts the reads themselves.
        tally = first.select("sample_id", F.explode(F.concat(F.array(F.lit(-1)), held)).alias("at")).groupBy("sample_id", "at").count()
        each = tally.groupBy("sample_id").agg(F.map_from_entries(F.collect_list(F.struct("at", "count"))).alias("n"))
        each = each.select("sample_id", "n", F.posexplode(F.lit([c.construct for c in block])).alias("at", "construct"))
        out = out.union(each.select("sample_id", "construct", F.try_element_at("n", F.lit(-1)).alias("reads"),
                                    F.coalesce(F.try_element_at("n", F.col("at")), F.lit(0)).alias("matched")))
    listed = sheet.select("sample_id", "construct", F.lit(True).alias("listed")).distinct()
    most = F.max("matched").over(Window.partitionBy("sample_id"))
    return out.withColumn("best", (F.col("matched") > 0) & (F.col("matched") == most)).join(
        listed, ["sample_id", "construct"], "left").select(
        "sample_id", "construct", F.coalesce("listed", F.lit(False)).alias("listed"), "reads", "matched", "best")


def wrong_constructs(check: DataFrame, sheet: DataFrame) -> DataFrame:
    """Samples whose listed construct isn't a best one: (sample_id, construct, best), with the best ones in one string."""
    best = check.groupBy("sample_id").agg(F.sort_array(F.collect_set(F.when(F.col("best"), F.col("construct")))).alias("best"))
    lines = sheet.select("sample_id", "construct").distinct().join(best, "sample_id")
    wrong = lines.where(~F.coalesce(F.array_contains("best", F.col("construct")), F.lit(False)))
    return wrong.withColumn("best", F.array_join("best", ", "))
