"""Reads against all constructs, and barcodes against a known library, compared with plain Python."""

import os
import random
from collections import Counter, defaultdict

import pytest

from amplicount import jobs
from amplicount.functions.align import IUPAC, holds_flanks
from amplicount.operators import known_library
from amplicount.operators.construct_check import construct_check, wrong_constructs
from amplicount.sources.tables import Tables


@pytest.fixture(params=["sf0.001", "odd"])
def folder(data_root, request):
    return os.path.join(data_root, request.param)


def edits(a, b, same=str.__eq__):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (not same(x, y))))
    return row[-1]


def changed(rng, text, times, letters="ACGT"):
    for _ in range(times):
        i = rng.randrange(len(text) + 1)
        text = text[:i] + rng.choice(["", rng.choice(letters)]) + text[i + rng.randrange(2):]
    return text


def test_flanks_with_edits():
    rng = random.Random(3)
    bases = lambda n: "".join(rng.choices("ACGT", k=n))
    fits = lambda code, base: base in IUPAC[code]
    reads, want = ["", "AC"], [False, False]
    up, dn = bases(9) + "N", bases(11)
    for _ in range(150):
        read = bases(4) + changed(rng, up.replace("N", "T"), rng.randrange(3), "ACGTN") + bases(3) + changed(rng, dn, rng.randrange(3), "ACGTN") + bases(2)
        cut = lambda flank, a, b: edits(flank, read[a:b], fits) <= len(flank) // 10
        spans = lambda flank, least: [(a, b) for a in range(least, len(read)) for b in range(a + len(flank) - 1, min(a + len(flank) + 1, len(read)) + 1) if cut(flank, a, b)]
        ends = [b for _, b in spans(up, 0)]
        reads.append(read)
        want.append(bool(ends) and bool(spans(dn, min(ends))))
    assert 20 < sum(want) < 140
    assert holds_flanks(reads, up, dn, 0.1).tolist() == want


def test_construct_check(spark, folder):
    t = Tables(spark, folder)
    got = {(r.sample_id, r.construct): r for r in jobs.construct_check(spark, folder).collect()}
    names = {r.construct for r in jobs.linked_template(spark, folder).collect()}
    reads = Counter(r.sample_id for r in jobs.read_intake(spark, folder).where("mate = 1").select("sample_id").collect())
    lines = {tuple(r) for r in t.sample_sheet.select("sample_id", "construct").collect()}
    assert set(got) == {(s, c) for s in reads for c in names}
    for (sample, construct), r in got.items():
        assert (r.reads, r.listed) == (reads[sample], (sample, construct) in lines)
        assert r.best == (0 < r.matched == max(got[sample, c].matched for c in names))


def test_wrong_construct_is_reported(spark):
    # Made-up constructs and reads: the sheet gives both samples construct a, but s2 holds the flanks of b.
    feature = "array<struct<name: string, start: int, end: int>>"
    constructs = spark.createDataFrame([
        ("a", "ACGTTGCAAC" + "TT" + "GGATCCATTA", [("BARCODEUP", 0, 10), ("BARCODEDN", 12, 22)]),
        ("b", "CCTTAAGGTC" + "TT" + "TGTGACACGA", [("BARCODEUP", 0, 10), ("BARCODEDN", 12, 22)])], f"construct string, seq string, features {feature}")
    sheet = spark.createDataFrame([("s1", "a"), ("s2", "a")], "sample_id string, construct string")
    reads = spark.createDataFrame([
        ("s1", 1, "TTACGTTGCAACGGGGATCCATTA"), ("s1", 1, "TAATGGATCCCCGTTGCAACGTAA"), ("s1", 2, "CCTTAAGGTCATGTGACACGA"),
        ("s2", 1, "CCTTAAGGTCATGTGTCACGA"), ("s2", 1, "")], "sample_id string, mate int, seq string")
    check = construct_check(reads, sheet, constructs)
    assert sorted(tuple(r) for r in check.collect()) == [
        ("s1", "a", True, 2, 2, True), ("s1", "b", False, 2, 0, False), ("s2", "a", True, 2, 0, False), ("s2", "b", False, 2, 1, True)]
    assert [tuple(r) for r in wrong_constructs(check, sheet).collect()] == [("s2", "a", "b")]
    assert construct_check(reads, sheet, constructs.where("false")).count() == 0


def test_nearest_library_barcodes(spark):
    rng = random.Random(5)
    library = {"".join(rng.choices("ACGT", k=rng.choice([0, 1, 3, 6, 7, 8, 20]))): rng.randrange(1, 4) for _ in range(120)}
    barcodes = {changed(rng, b, rng.randrange(5), "ACGTN") for b in library for _ in range(4)} | {"", "N", "GGGGGGGGGGGGGG"}
    want = {}
    for b in barcodes:
        best = min((edits(b, k), -n, k) for k, n in library.items())
        if best[0] <= 3:
            want[b] = best[2]
    got = known_library.nearest(spark.createDataFrame([(b,) for b in barcodes], "barcode string"),
                                spark.createDataFrame(list(library.items()), "barcode string, count long"))
    assert {r.barcode: r.known for r in got.collect() if r.barcode in barcodes} == want


def test_run_known_library(spark, folder):
    counts = jobs.barcode_counts(spark, folder)
    rows = counts.collect()
    reads = Counter()
    for r in rows:
        reads[r.sample_id] += r["count"]
    library = min(reads, key=lambda s: (-reads[s], s))
    freqs, report = known_library.known_library_run(counts)
    own = known_library.C.corrected_counts(known_library.C.correct_counts(counts.where(counts.sample_id == library))).collect()
    known = {r.barcode: r["count"] for r in own}
    want, left = defaultdict(lambda: [0, 0]), Counter()
    near = known_library.F.levenshtein("barcode", "known", 3)
    pairs = defaultdict(list)
    every = spark.createDataFrame([(b,) for b in known], "known string")
    for r in counts.where(counts.sample_id != library).select("barcode").distinct().crossJoin(every).withColumn("d", near).where("d >= 0").collect():
        pairs[r.barcode].append((r.d, -known[r.known], r.known))
    for r in rows:
        if r.sample_id == library:
            continue
        if r.barcode not in pairs:
            left[r.sample_id] += r["count"]
            continue
        d, _, name = min(pairs[r.barcode])
        want[r.sample_id, name][0] += r["count"]
        want[r.sample_id, name][1] += r["count"] * (d == 0)
    got = freqs.collect()
    assert {(r.sample_id, r.barcode): [r.n, r.exact_n] for r in got} == want
    matched = Counter()
    for r in got:
        matched[r.sample_id] += r.n
    assert all(r.freq == pytest.approx(r.n / matched[r.sample_id]) for r in got)
    assert {r.sample_id: (r.matched, r.unmatched) for r in report.collect()} == {s: (matched[s], left[s]) for s in reads if s != library}
