"""Adapter/poly-G trimming, overlap correction and the two-region extractor."""

from amplicount.functions.overlap import revcomp_str
from amplicount.operators import extract, pairs

UP = "GATTACAGGCTC"
BC = "ACGTTGCAAGCTACGTTGCA"
DN = "CCTAGGTTAACG"
FRAG = UP + BC + DN  # 44 made-up bases


def _pairs(spark, rows):
    return spark.createDataFrame(
        rows, "sample_id string, read_id string, seq1 string, qual1 string, seq2 string, qual2 string")


def test_trim_read_through_and_poly_g(spark):
    adapter = "AGATCGGAAGAGC"
    r1 = FRAG + adapter[:10]          # the insert is shorter than the reads
    r2 = revcomp_str(FRAG) + "TTTTTTTTTT"
    r3 = "ACGT" * 10 + "G" * 12       # a two-colour no-signal tail
    rows = [("s", "a", r1, "I" * len(r1), r2, "I" * len(r2)),
            ("s", "b", r3, "I" * len(r3), revcomp_str(r3[:40]), "I" * 40)]
    got = {r.read_id: r for r in pairs.trim_pairs(_pairs(spark, rows)).collect()}
    assert got["a"].seq1 == FRAG and got["a"].seq2 == revcomp_str(FRAG) and got["a"].adapter_trimmed
    assert got["b"].seq1 == "ACGT" * 10 and len(got["b"].qual1) == 40 and got["b"].poly_g_trimmed >= 12


def test_overlap_correct_fixes_low_quality_base(spark):
    r1 = FRAG[:38]
    r2 = revcomp_str(FRAG[-38:])
    wrong = "A" if r1[20] != "A" else "C"
    bad = r1[:20] + wrong + r1[21:]
    q1 = "I" * 20 + "#" + "I" * 17
    rows = [("s", "a", bad, q1, r2, "I" * 38)]
    got = pairs.overlap_correct(_pairs(spark, rows)).collect()[0]
    assert got.seq1 == r1 and got.qual1 == "I" * 38 and got.corrected_bases == 1
    assert got.seq2 == r2


def test_pattern_extract(spark):
    # A made-up construct whose flanks end/start with the anchors GGCTC / CCTAG.
    seq = UP + "N" * 20 + DN
    constructs = spark.createDataFrame(
        [("c", seq, [("BARCODEUP", 0, 12, 1), ("BARCODEDN", 32, 44, 1)])],
        "construct string, seq string, features array<struct<name:string,start:int,end:int,strand:int>>")
    sheet = spark.createDataFrame([("s", "r1", None, "c")], "sample_id string, r1 string, r2 string, construct string")
    a, b = "ACGT" * 5, "TGCA" * 5
    fwd = "AA" + "GGCTC" + a + "TT" + b + "CCTAG" + "AA"
    one_sub = "GGATC" + a + "TT" + b + "CCTAG"
    rev = revcomp_str(fwd)
    two_subs = "GAATC" + a + "TT" + b + "CCTAG"
    reads = spark.createDataFrame([("s", f"r{i}", 1, s) for i, s in enumerate([fwd, one_sub, rev, two_subs])],
                                  "sample_id string, read_id string, mate int, seq string")
    got = {r.read_id: (r.bc1, r.bc2, r.strand) for r in extract.pattern_extract(reads, sheet, constructs).collect()}
    assert got["r0"] == (a, b, "+")
    assert got["r1"] == (a, b, "+")
    assert got["r2"] == (a, b, "-")
    assert "r3" not in got
