"""Circular read rotation and CIGAR projection."""

import random

from amplicount.functions.overlap import revcomp_str
from amplicount.operators import alignments, rings


def test_cigar_example(spark):
    df = spark.createDataFrame(
        [(1, "s", "r", "ACGTAC", 8, 1, 2, [(2, "M"), (1, "I"), (1, "M"), (1, "D"), (2, "M")]),
         (2, "s", "r2", "ACGT", 3, 1, 1, [(0, "M"), (2, "S"), (1, "N"), (2, "M")])],
        "aln_id long, sample_id string, read_id string, seq string, ref_len int, q_st int, r_st int, "
        "cigar array<struct<len:int,op:string>>")
    got = {r.aln_id: r.bases for r in alignments.cigar_project(df).collect()}
    assert got[1] == ["", "A", "C", "GT", "", "A", "C", ""]
    assert got[2] == ["G", "T", ""]


def test_rotation(spark):
    rng = random.Random(7)
    while True:  # a made-up 300-base plasmid with no repeated 20-mer
        ref = "".join(rng.choice("ACGT") for _ in range(300))
        kmers = [ref[i:i + 20] for i in range(281)]
        if len(set(kmers)) == len(kmers):
            break
    anchors = spark.createDataFrame([("s", ref[:200]), ("short", ref[:150])], "sample_id string, orientation_seq string")
    rotated = ref[37:] + ref[:37]
    reads = spark.createDataFrame(
        [("s", "f", rotated), ("s", "r", revcomp_str(rotated)), ("s", "u", "ACGT" * 75),
         ("short", "x", rotated), ("none", "y", rotated)],
        "sample_id string, read_id string, seq string")
    got = {r.read_id: (r.seq, r.status) for r in rings.reorient_circular(reads, anchors).collect()}
    assert got["f"] == (ref, "forward")
    assert got["r"] == (ref, "reverse")
    assert got["u"] == ("ACGT" * 75, "unchanged")
    assert got["x"][1] == "no_anchor" and got["y"][1] == "no_anchor"
    assert [r.sample_id for r in rings.short_anchors(anchors).collect()] == ["short"]
