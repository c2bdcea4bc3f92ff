"""Circular plasmid reads: rotate each read to its sample's anchor origin.

The anchor's first ten 20-mers each vote for a rotation: the position where
the k-mer is found minus where it sits in the anchor, modulo the read length.
With enough votes the read is rotated to the upper median vote; otherwise the
reverse complement is tried, and failing that the read is left as it is.
Everything is built-in column expressions over one broadcast of the (small,
fixed) anchor table, so each read is handled in place with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from amplicount.functions.dna import revcomp
from amplicount.operators.joins import small_side


def _votes(seq: F.Column, anchor: F.Column, k: int, n_kmers: int) -> F.Column:
    length = F.length(seq)
    votes = []
    for i in range(n_kmers):
        kmer = F.substring(anchor, k * i + 1, k)
        pos = F.instr(seq, kmer)
        votes.append(F.when((pos > 0) & (length > 0), F.pmod(pos - 1 - k * i, length)))
    return F.filter(F.array(*votes), lambda v: v.isNotNull())


def _rotate(seq: F.Column, votes: F.Column) -> F.Column:
    v = F.element_at(F.array_sort(votes), F.floor(F.size(votes) / 2).cast("int") + 1)
    return F.concat(F.substring(seq, v + 1, F.length(seq)), F.substring(seq, F.lit(1), v))


def reorient_circular(reads: DataFrame, anchors: DataFrame, min_anchor: int = 200, k: int = 20,
                      n_kmers: int = 10, min_votes: int = 5) -> DataFrame:
    """(sample_id, read_id, seq, status) with status forward|reverse|unchanged|no_anchor."""
    a = anchors.select("sample_id", F.col("orientation_seq").alias("anchor"))
    r = reads.join(small_side(a), "sample_id", "left")
    seq = F.col("seq")
    rc = revcomp(seq)
    fv = _votes(seq, F.col("anchor"), k, n_kmers)
    rv = _votes(rc, F.col("anchor"), k, n_kmers)
    has_anchor = F.col("anchor").isNotNull() & (F.length("anchor") >= min_anchor)
    staged = r.select("sample_id", "read_id", "seq", has_anchor.alias("ok"),
                      F.when(has_anchor, fv).alias("fv"), F.when(has_anchor, rv).alias("rv"),
                      F.when(has_anchor, rc).alias("rc"))
    fwd = F.col("ok") & (F.size("fv") >= min_votes)
    rev = F.col("ok") & (F.size("rv") >= min_votes)
    return staged.select(
        "sample_id", "read_id",
        F.when(fwd, _rotate(F.col("seq"), F.col("fv")))
        .when(rev, _rotate(F.col("rc"), F.col("rv"))).otherwise(F.col("seq")).alias("seq"),
        F.when(~F.col("ok"), F.lit("no_anchor")).when(fwd, F.lit("forward")).when(rev, F.lit("reverse"))
        .otherwise(F.lit("unchanged")).alias("status"),
    )


def short_anchors(anchors: DataFrame, min_anchor: int = 200) -> DataFrame:
    """Anchors too short to give ten 20-mers: (sample_id, anchor_len)."""
    return anchors.select("sample_id", F.length("orientation_seq").alias("anchor_len")).where(
        F.col("anchor_len") < min_anchor)


def _votes_sql(s: str) -> str:
    terms = ", ".join(
        f"CASE WHEN length({s}) > 0 AND instr({s}, substr(anchor, {20 * i + 1}, 20)) > 0 THEN "
        f"((instr({s}, substr(anchor, {20 * i + 1}, 20)) - 1 - {20 * i}) % length({s}) + length({s})) "
        f"% length({s}) END" for i in range(10))
    return f"list_sort(list_filter([{terms}], lambda v: v IS NOT NULL))"


# DuckDB SQL stating the same result (checked by the tests): the rotation at the defaults (200-base anchors,
# ten 20-mers, five votes).
REORIENT_CIRCULAR_SQL = f"""
WITH r AS (SELECT rr.sample_id, rr.read_id, rr.seq, a.orientation_seq AS anchor,
                  reverse(translate(rr.seq, 'ACGT', 'TGCA')) AS rc
           FROM ring_reads rr LEFT JOIN ring_anchors a USING (sample_id)),
v AS (SELECT *, anchor IS NOT NULL AND length(anchor) >= 200 AS ok,
             {_votes_sql("seq")} AS fv, {_votes_sql("rc")} AS rv FROM r),
p AS (SELECT *, fv[floor(len(fv) / 2)::INT + 1] AS f, rv[floor(len(rv) / 2)::INT + 1] AS b FROM v)
SELECT sample_id, read_id,
       CASE WHEN ok AND len(fv) >= 5 THEN substr(seq, f + 1) || substr(seq, 1, f)
            WHEN ok AND len(rv) >= 5 THEN substr(rc, b + 1) || substr(rc, 1, b)
            ELSE seq END AS seq,
       CASE WHEN NOT ok THEN 'no_anchor' WHEN len(fv) >= 5 THEN 'forward' WHEN len(rv) >= 5 THEN 'reverse'
            ELSE 'unchanged' END AS status
FROM p
"""
