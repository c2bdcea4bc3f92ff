"""Pairs whose mates differ in length keep every base of the insert."""

import random

from amplicount.functions.overlap import merge_batch
from amplicount.operators.pairs import trim_pairs




def revcomp(s):
    return s[::-1].translate(str.maketrans("ACGT", "TGCA"))


def insert(n, seed=3):
    return "".join(random.Random(seed).choices("ACGT", k=n))


def test_merge_keeps_the_end_of_mate_1_when_mate_2_ends_inside_it():
    dna = insert(100)
    (seq,), (qual,), _ = merge_batch([dna], ["I" * 100], [revcomp(dna[20:70])], ["F" * 50])
    assert seq == dna
    assert len(qual) == 100 and qual.endswith("I" * 30)


def test_merge_appends_what_mate_2_has_beyond_mate_1():
    dna = insert(130)
    (seq,), (qual,), _ = merge_batch([dna[:100]], ["I" * 100], [revcomp(dna[60:])], ["F" * 70])
    assert seq == dna
    assert qual[100:] == "F" * 30


def test_trim_keeps_the_insert_of_mate_2_when_mate_1_is_shorter(spark):
    dna, adapter = insert(80) + "C", "TTTTACTTTT"
    mate_2 = revcomp(dna) + adapter
    rows = [("s", "r", dna[:60], "I" * 60, mate_2, "F" * len(mate_2))]
    pairs = spark.createDataFrame(rows, "sample_id string, read_id string, seq1 string, qual1 string, seq2 string, qual2 string")
    got = trim_pairs(pairs).first()
    assert (got.seq1, got.seq2, len(got.qual2)) == (dna[:60], revcomp(dna), 81)
