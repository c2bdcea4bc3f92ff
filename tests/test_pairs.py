"""Pair merging and quality filtering against hand-traced cases and a brute force."""

import os
import random

from amplicount.functions.overlap import merge_batch, revcomp_str
from amplicount.operators import pairs

UP = "GATTACAGGCTC"
BC = "ACGTTGCAAGCTACGTTGCA"
DN = "CCTAGGTTAACG"
FRAG = UP + BC + DN  # 44 bases, made up


def _pair(r1, r2, q1=None, q2=None):
    return r1, q1 or "I" * len(r1), r2, q2 or "I" * len(r2)


def test_merge_cases():
    r1 = FRAG[:38]
    r2 = revcomp_str(FRAG[-38:])
    seqs, _, _ = merge_batch(*[list(x) for x in zip(_pair(r1, r2))])
    assert seqs == [FRAG]
    # one wrong low-quality base in mate 1 inside the overlap is fixed from mate 2
    bad = r1[:20] + ("A" if r1[20] != "A" else "C") + r1[21:]
    q1 = "I" * 20 + "#" + "I" * 17
    seqs, quals, _ = merge_batch([bad], [q1], [r2], ["I" * 38])
    assert seqs == [FRAG] and quals[0][20] == "I"
    # 36-base mates overlap by 28 < 30: not merged
    seqs, _, _ = merge_batch([FRAG[:36]], ["I" * 36], [revcomp_str(FRAG[-36:])], ["I" * 36])
    assert seqs == [None]


def brute_offset(a, b_raw, min_ov=30, max_diff=5, pct=20.0):
    b = revcomp_str(b_raw)
    order = list(range(0, len(a))) + [-s for s in range(1, len(b))]
    for s in order:
        if s >= 0:
            ov = min(len(a) - s, len(b))
            pairs_ = zip(a[s:s + ov], b[:ov])
        else:
            ov = min(len(a), len(b) + s)
            pairs_ = zip(a[:ov], b[-s:-s + ov])
        if ov < min_ov:
            continue
        mm = sum(x != y for x, y in pairs_)
        if mm <= max_diff and mm * 100 <= pct * ov:
            return s
    return None


def test_offsets_match_brute_force(spark, data_root):
    from amplicount.functions.overlap import NO_OFFSET, find_offsets
    from amplicount.sources.tables import Tables

    t = Tables(spark, os.path.join(data_root, "sf0.001"))
    prs = pairs.pair_mates(pairs.intake_by_pair(t.seq_reads, t.sample_sheet)).collect()
    offs = find_offsets([p.seq1 for p in prs], [p.seq2 for p in prs])
    for p, o in zip(prs, offs):
        want = brute_offset(p.seq1, p.seq2)
        assert (None if o == NO_OFFSET else int(o)) == want


def test_repetitive_mates_match_brute_force():
    """Reads of one or two bases look alike at many offsets, and overlaps may be longer than one comparison."""
    from amplicount.functions.overlap import NO_OFFSET, find_offsets

    rng = random.Random(3)
    text = lambda bases, n: "".join(rng.choices(bases, k=n))
    mates = [(text(bases, rng.randint(0, 90)), text(bases, rng.randint(0, 90)))  # made up
             for bases in ("G", "AG", "AAAAAN", "AAAAAAAAAC") for _ in range(40)]
    for limits in ((30, 5, 20.0), (40, 2, 20.0), (12, 5, 10.0)):
        offs = find_offsets([a for a, _ in mates], [b for _, b in mates], *limits)
        assert [None if o == NO_OFFSET else int(o) for o in offs] == [brute_offset(a, b, *limits) for a, b in mates]


def test_quality_filter_pair_rule(spark):
    rows = [
        ("p", "a", 1, "ACGT" * 10, "I" * 40), ("p", "a", 2, "ACGT" * 10, "I" * 40),
        ("p", "b", 1, "ACGT" * 10, "I" * 40), ("p", "b", 2, "NNNNNN" + "ACGT" * 8, "I" * 38),
        ("p", "c", 1, "ACGT" * 10, "I" * 40),
        ("s", "d", 1, "ACGT" * 10, "#" * 40), ("s", "e", 1, "ACGT" * 10, None),
        ("s", "f", 1, "ACG", "III"),
    ]
    reads = spark.createDataFrame(rows, "sample_id string, read_id string, mate int, seq string, qual string")
    sheet = spark.createDataFrame([("p", "x", "y", "c"), ("s", "x", None, "c")],
                                  "sample_id string, r1 string, r2 string, construct string")
    kept = sorted((r.sample_id, r.read_id, r.mate) for r in pairs.quality_filter(reads, sheet).collect())
    assert kept == [("p", "a", 1), ("p", "a", 2), ("s", "e", 1)]


def test_mates_are_paired_without_a_join(spark):
    rows = [("p", "a", 1, "AC", "II"), ("p", "a", 2, "GT", None), ("p", "a", 2, "GG", "II"), ("p", "b", 1, "AC", "II"),
            ("p", None, 1, "AC", "II"), ("p", None, 2, "GT", "II"), ("p", "c", 2, "GT", "II"), ("p", "d", 1, None, None), ("p", "d", 2, "GT", "II")]
    mates = pairs.pair_mates(spark.createDataFrame(rows, "sample_id string, read_id string, mate int, seq string, qual string"))
    assert {tuple(r) for r in mates.collect()} == {
        ("p", "a", "AC", "II", "GT", None), ("p", "a", "AC", "II", "GG", "II"), ("p", "d", None, None, "GT", "II")}
    assert "Join" not in mates._jdf.queryExecution().toString()
