"""Alignments projected onto their reference.

The alignment is written out as one text in which a bar closes each reference
position: an aligned base is followed by a bar, an inserted one isn't, and a
deletion is bars alone. Cut at the bars, the text gives the bases of each
position.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _written(state: Column, op: Column) -> Column:
    """The text so far and the place in the read, after one CIGAR operation."""
    size = F.greatest(F.coalesce(op["len"], F.lit(0)), F.lit(0)).cast("int")
    own = F.substring(F.col("seq"), (state["at"] + 1).cast("int"), size)
    aligned = op["op"].isin("M", "=", "X")
    bars = F.when(aligned, size - F.length(own)).when(op["op"] == "D", size).otherwise(0)
    bases = F.when(aligned, F.regexp_replace(own, "(.)", "$1|")).when(op["op"] == "I", own).otherwise("")
    return F.struct((state["at"] + F.when(aligned | op["op"].isin("I", "S"), size).otherwise(0)).cast("int").alias("at"),
                    F.concat(state["text"], bases, F.repeat(F.lit("|"), bars.cast("int"))).alias("text"))


def cigar_project(alignments: DataFrame) -> DataFrame:
    """(aln_id, sample_id, read_id, bases): ``ref_len`` strings per alignment."""
    ahead = F.repeat(F.lit("|"), F.greatest(F.col("r_st") - 1, F.lit(0)).cast("int"))
    start = F.struct((F.col("q_st") - 1).cast("int").alias("at"), ahead.alias("text"))
    text = F.aggregate("cigar", start, _written, lambda state: state["text"])
    spare = F.array_repeat(F.lit(""), F.greatest(F.col("ref_len"), F.lit(0)))
    before = F.greatest(F.lit(1) - F.col("r_st"), F.lit(0))  # positions ahead of the reference
    bases = F.slice(F.concat(F.split(text, r"\|", -1), spare), before + 1, F.greatest(F.col("ref_len"), F.lit(0)))
    return alignments.select("aln_id", "sample_id", "read_id", bases.alias("bases"))


def alignment_consensus(alignments: DataFrame) -> DataFrame:
    """(sample_id, ref_len, ref_pos, depth, consensus, consensus_count) of every covered position.

    An alignment covers the positions from its first base to its last; one in between
    without a base is a deletion and counts as ''. The most frequent string is the
    consensus, of equally frequent ones the smallest. Only covered stretches are listed, and
    equal strings are counted before the shuffle, so deep positions cost no more than others.
    """
    written = cigar_project(alignments).select("sample_id", "bases", F.array_join("bases", "|").alias("text"))
    ahead = F.length("text") - F.length(F.ltrim("text", F.lit("|")))
    behind = F.length("text") - F.length(F.rtrim("text", F.lit("|")))
    size = F.when(F.btrim("text", F.lit("|")) == "", 0).otherwise(F.size("bases") - ahead - behind)
    covered = written.select("sample_id", F.size("bases").alias("ref_len"), (ahead + 1).alias("first"),
                             F.slice("bases", ahead + 1, size).alias("own"))
    each = covered.select("sample_id", "ref_len", "first", F.posexplode("own").alias("at", "base"))
    position = ["sample_id", "ref_len", "ref_pos"]
    found = each.withColumn("ref_pos", F.col("first") + F.col("at")).groupBy(*position, "base").agg(F.count("*").alias("n"))
    best = F.min(F.struct((-F.col("n")).alias("less"), "base"))
    return found.groupBy(*position).agg(F.sum("n").alias("depth"), best.alias("best")).select(
        *position, "depth", F.col("best.base").alias("consensus"), (-F.col("best.less")).alias("consensus_count"))


def construct_variants(consensus: DataFrame, constructs: DataFrame) -> DataFrame:
    """Positions where a sample's consensus differs from the map of a construct of that length.

    Letter case doesn't matter, and the barcode site (N) is skipped. ``features``
    names the features of the construct that hold the position.
    """
    maps = constructs.select("construct", "seq", "features", F.length("seq").alias("ref_len"))
    rows = consensus.join(maps, "ref_len").withColumn("expected", F.substring("seq", F.col("ref_pos"), F.lit(1)))
    differs = (F.upper("expected") != "N") & (F.upper("expected") != F.upper("consensus"))
    kind = F.when(F.col("consensus") == "", "deletion").when(F.length("consensus") > 1, "insertion").otherwise("substitution")
    holding = F.filter("features", lambda f: (f["start"] < F.col("ref_pos")) & (F.col("ref_pos") <= f["end"]) & f["name"].isNotNull())
    names = F.coalesce(F.transform(holding, lambda f: f["name"]), F.array().cast("array<string>"))
    return rows.where(differs).select("sample_id", "construct", "ref_pos", "expected", "consensus", kind.alias("kind"),
                                      "depth", "consensus_count", names.alias("features"))
