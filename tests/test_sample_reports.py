"""Consensus, comparisons of samples, saturation, read positions and cluster members, against plain Python."""

import os
from collections import Counter, defaultdict
from math import comb

import pytest

from amplicount import jobs
from amplicount.functions.poisson import min_parent_table
from amplicount.operators import alignments, cluster, counting, pairs
from amplicount.sources.tables import read_table


@pytest.fixture(params=["sf0.001", "odd"])
def folder(data_root, request):
    return os.path.join(data_root, request.param)


def near(got, want):
    """The same keys, and numbers equal but for rounding."""
    assert got.keys() == want.keys()
    for key, row in want.items():
        assert [x is None for x in got[key]] == [x is None for x in row], key
        assert [x or 0 for x in got[key]] == pytest.approx([x or 0 for x in row], rel=1e-9, abs=1e-12), key


def piled(rows):
    """{(sample_id, ref_len, ref_pos): Counter of strings}, base by base."""
    piles = defaultdict(Counter)
    for a in rows:
        bases, q, r = defaultdict(str), a.q_st - 1, a.r_st - 1
        for op in a.cigar:
            for _ in range(op.len or 0):
                if op.op in ("M", "=", "X", "I"):
                    bases[r] += a.seq[q:q + 1]
                q += op.op in ("M", "=", "X", "I", "S")
                r += op.op in ("M", "=", "X", "D")
        held = [p for p, b in bases.items() if b and 0 <= p < a.ref_len]
        for p in range(min(held), max(held) + 1) if held else ():
            piles[a.sample_id, a.ref_len, p + 1][bases[p]] += 1
    return piles


def test_consensus_and_variants(spark, folder):
    # Made-up alignments with bases ahead of the reference and behind it, no bases, and unusual operations.
    odd = [(i, "s", "r", "ACGTACGTAC", 8 if ops else 1, 1, start, ops) for i, (start, ops) in enumerate([
        (2, [(2, "M"), (1, "I"), (1, "M"), (1, "D"), (2, "M")]), (-1, [(6, "M")]), (6, [(9, "M")]), (1, [(5, "D")]), (1, []),
        (3, [(0, "M"), (2, "S"), (2, "H"), (2, "="), (3, "N"), (2, "D"), (1, "X")])])]
    given = read_table(spark, folder, "alignments")
    for rows in (given, spark.createDataFrame([(*a[:-1], [{"len": n, "op": o} for n, o in a[-1]]) for a in odd],
                                              given.select("aln_id", "sample_id", "read_id", "seq", "ref_len", "q_st", "r_st", "cigar").schema)):
        want = {}
        for key, pile in piled(rows.collect()).items():
            best = min(pile, key=lambda b: (-pile[b], b))
            want[key] = (pile.total(), best, pile[best])
        found = alignments.alignment_consensus(rows)
        assert {tuple(r[:3]): tuple(r[3:]) for r in found.collect()} == want
        variants = []
        constructs = read_table(spark, folder, "constructs")
        for c in constructs.collect():
            for (sample, size, at), (depth, base, n) in want.items():
                if size == len(c.seq) and c.seq[at - 1].upper() not in ("N", base.upper()):
                    kind = "deletion" if not base else "insertion" if len(base) > 1 else "substitution"
                    names = [f.name for f in c.features if f.start < at <= f.end and f.name is not None]
                    variants.append((sample, c.construct, at, c.seq[at - 1], base, kind, depth, n, names))
        assert sorted(map(tuple, alignments.construct_variants(found, constructs).collect())) == sorted(variants)


def test_saturation(spark):
    own = {"a": [1, 1, 2, 5, 40, 400], "b": [1], "c": [3, 3]}
    counts = spark.createDataFrame([(s, str(i), n) for s, ns in own.items() for i, n in enumerate(ns)], "sample_id string, barcode string, count long")
    want = {}
    for s, ns in own.items():
        total = sum(ns)
        for tenth in range(1, 11):
            r = total * tenth // 10
            want[s, tenth] = (r, sum(1 - comb(total - n, r) / comb(total, r) for n in ns))
    near({tuple(r[:2]): tuple(r[2:]) for r in counting.sequencing_saturation(counts).collect()}, want)
    large = spark.createDataFrame([("d", "x", 10**10), ("d", "y", 1)], "sample_id string, barcode string, count long")
    assert [r.expected_barcodes for r in counting.sequencing_saturation(large).orderBy("tenth").collect()] == pytest.approx([1 + t / 10 for t in range(1, 11)])


def test_read_positions(spark, folder):
    reads, sheet = jobs.read_intake(spark, folder), read_table(spark, folder, "sample_sheet")
    want = defaultdict(lambda: [0] * 8)
    for stage, rows in (("before", reads), ("after", pairs.quality_filter(reads, sheet))):
        for r in rows.collect():
            for i, base in enumerate(r.seq):
                sums = want[r.sample_id, r.mate, stage, i + 1]
                sums[0] += 1
                if base.lower() in "acgtn":
                    sums[1 + "acgtn".index(base.lower())] += 1
                if r.qual is not None:
                    sums[6] += ord(r.qual[i]) - 33
                    sums[7] += 1
    want = {k: (*s[:6], s[6] / s[7] if s[7] else None) for k, s in want.items()}
    near({tuple(r[:4]): tuple(r[4:]) for r in pairs.read_position_report(reads, sheet).collect()}, want)


def test_cluster_members(spark, folder):
    tallies = jobs.count_table_scan(spark, folder).select("sample_id", "barcode", "count")
    short = spark.createDataFrame([("short", b, n) for b, n in [("A", 90), ("C", 2), ("AC", 50), ("GT", 3), ("", 7)]], tallies.schema)
    counts = tallies.union(short)
    least = {r["count"]: r.min_parent for r in min_parent_table(counts, 0.1).collect()}
    own, want = defaultdict(list), {}
    for r in counts.collect():
        own[r.sample_id].append((-r["count"], r.barcode))
    for sample, ranked in own.items():
        center, alike = {}, defaultdict(list)
        for less, b in sorted(ranked):
            parent = next(((n, c) for n, c in alike[len(b)] if sum(x != y for x, y in zip(b, c)) <= 2), None)
            alike[len(b)].append((-less, b))
            center[b] = center[parent[1]] if parent and parent[0] >= least[-less] else b
            want[sample, b] = (-less, center[b])
    got = cluster.cluster_members(cluster.hamming_cluster(counts))
    assert {tuple(r[:2]): tuple(r[2:]) for r in got.collect()} == want
