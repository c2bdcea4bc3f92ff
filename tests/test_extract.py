"""Barcode extraction: hand-traced reads and a brute-force comparison."""

import os


from amplicount.functions import align
from amplicount.functions.overlap import revcomp_str
from amplicount.operators import constructs, extract

# Made-up 12-base flanks and a 20-base barcode.
UP = "GATTACAGGCTC"
BC = "ACGTTGCAAGCTACGTTGCA"
DN = "CCTAGGTTAACG"


def _reads_df(spark, seqs):
    rows = [("s1", f"r{i}", s, "I" * len(s), UP, DN) for i, s in enumerate(seqs)]
    return spark.createDataFrame(rows, "sample_id string, read_id string, seq string, qual string, up string, dn string")


def test_hand_traced_reads(spark):
    seqs = {
        "exact": "TT" + UP + BC + DN + "AA",
        "one_sub": "GATTACTGGCTC" + BC + DN,
        "one_del": "GATTCAGGCTC" + BC + DN,
        "two_subs": "GTTTACTGGCTC" + BC + DN,
        "reverse": "CGTTAACCTAGGTGCAACGTAGCTTGCAACGTGAGCCTGTAATC",
        "dn_3": UP + BC + "CCT",
        "dn_2": UP + BC + "CC",
    }
    names = list(seqs)
    out = {r.read_id: r for r in extract.extract_barcodes(_reads_df(spark, list(seqs.values()))).collect()}
    got = {names[int(k[1:])]: (r.barcode, r.strand) for k, r in out.items()}
    assert got["exact"] == (BC, "+")
    assert got["one_sub"] == (BC, "+")
    assert got["one_del"] == (BC, "+")
    assert got["reverse"] == (BC, "-")
    assert got["dn_3"] == (BC, "+")
    assert "two_subs" not in got and "dn_2" not in got


def test_insert_lengths_and_length_filter(spark):
    inserts = {n: ("ACGT" * 20)[:n] for n in (19, 20, 60, 61)}
    df = _reads_df(spark, [UP + s + DN for s in inserts.values()])
    ex = extract.extract_barcodes(df)
    assert sorted(len(r.barcode) for r in ex.collect()) == [19, 20, 60, 61]
    kept = sorted(len(r.barcode) for r in extract.length_filter(ex).collect())
    assert kept == [20, 60]


def test_flanks_and_templates(spark):
    # A made-up construct: UP, 20 N, DN, with a decoy feature name.
    seq = UP + "N" * 20 + DN
    feats = [("BARCODEUP", 0, 12, 1), ("myBARCODEUP", 12, 20, 1), ("BARCODEDN", 32, 44, None)]
    df = spark.createDataFrame(
        [("c1", seq, feats), ("c2", seq, [("BARCODEUP", 0, 12, 1)])],
        "construct string, seq string, features array<struct<name:string,start:int,end:int,strand:int>>")
    t = {r.construct: r.template for r in constructs.linked_template(df).collect()}
    assert t == {"c1": UP + "..." + DN}
    p = {r.construct: r.pattern for r in constructs.spacer_template(df, "TT").collect()}
    assert p == {"c1": "GGCTC[20]TT[20]CCTAG"}
    assert [r.construct for r in constructs.template_errors(df).collect()] == ["c2"]


def test_matches_plain_aligner_on_real_reads(spark, data_root):
    """Exact fast path + batched aligner == the aligner alone on every read."""
    folder = os.path.join(data_root, "sf0.001")
    from amplicount.sources.tables import Tables

    t = Tables(spark, folder)
    reads = extract.with_templates(extract.extraction_reads(t.seq_reads, t.sample_sheet, paired=False),
                                   t.sample_sheet, t.constructs)
    rows = reads.collect()
    got = {(r.sample_id, r.read_id): (r.barcode, r.strand)
           for r in extract.extract_barcodes(reads).collect()}
    want = {}
    for r in rows:
        fwd, rev = r.seq, revcomp_str(r.seq)
        fs, fa, fb = align.linked_search([fwd], r.up, r.dn, 0.1, 3)
        rs, ra, rb = align.linked_search([rev], r.up, r.dn, 0.1, 3)
        if fs[0] is not None and (rs[0] is None or fs[0] >= rs[0]):
            want[(r.sample_id, r.read_id)] = (fwd[fa[0]:fb[0]], "+")
        elif rs[0] is not None:
            want[(r.sample_id, r.read_id)] = (rev[ra[0]:rb[0]], "-")
    assert got == want


def test_verbatim_search_turns_each_read_once(spark):
    found = extract.extract_barcodes(_reads_df(spark, [UP + BC + DN, revcomp_str(UP + BC + DN)]))
    assert {(r.barcode, r.strand) for r in found.collect()} == {(BC, "+"), (BC, "-")}
    assert found._jdf.queryExecution().optimizedPlan().toString().count("translate(") == 1
