"""Hamming clustering against a brute force, and per-cluster base profiles."""

import random

from amplicount.functions.poisson import min_parent
from amplicount.operators import cluster
from counted import counted


def brute_parents(counts, d=2):
    order = sorted(counts, key=lambda b: (-counts[b], b))
    rank = {b: i for i, b in enumerate(order)}
    parents = {}
    for b in counts:
        near = [a for a in counts if len(a) == len(b) and rank[a] < rank[b]
                and sum(x != y for x, y in zip(a, b)) <= d]
        if near:
            best = min(near, key=lambda a: rank[a])
            if counts[best] >= min_parent(counts[b]):
                parents[b] = best
    return parents


def test_parents_match_brute_force(spark):
    rng = random.Random(3)
    roots = ["".join(rng.choice("ACGT") for _ in range(8)) for _ in range(3)]
    counts = {}
    for _ in range(60):
        b = list(rng.choice(roots))
        for _ in range(rng.randint(0, 3)):
            b[rng.randrange(len(b))] = rng.choice("ACGT")
        s = "".join(b)
        counts[s] = counts.get(s, 0) + rng.choice([1, 1, 2, 5, 30])
    df = spark.createDataFrame([("s", b, c) for b, c in counts.items()],
                               "sample_id string, barcode string, count long")
    members = cluster.hamming_cluster(df).collect()
    got = {r.barcode: r.parent for r in members if r.parent is not None}
    assert got == brute_parents(counts)
    by = {r.barcode: r for r in members}
    for r in members:
        root = r.barcode
        while by[root].parent is not None:
            root = by[root].parent
        assert r.cluster == root


def test_cluster_quality(spark):
    members = spark.createDataFrame(
        [("s", "AC", 3, "AC"), ("s", "AG", 1, "AC")],
        "sample_id string, barcode string, count long, cluster string")
    q = {(r.position, r.base): (r.base_count, r.consensus, round(r.entropy, 6))
         for r in cluster.cluster_quality(members).collect()}
    assert q[(0, "A")] == (4, "A", 0.0)
    assert q[(1, "C")][0:2] == (3, "C") and q[(1, "G")][0] == 1
    assert abs(q[(1, "C")][2] - 0.811278) < 1e-6


def test_crowded_pieces_give_the_same_parents(spark):
    rng = random.Random(5)
    counts = {"".join(rng.choice("AC") for _ in range(7)) + "GT": rng.choice([1, 2, 9, 40]) for _ in range(80)}
    df = spark.createDataFrame([("s", b, c) for b, c in counts.items()], "sample_id string, barcode string, count long")
    for crowded in (1, 8, 1000):  # all by masked keys, some, none
        members = cluster.hamming_cluster(df, crowded=crowded).collect()
        assert {r.barcode: r.parent for r in members if r.parent is not None} == brute_parents(counts)


def test_barcodes_that_share_few_pieces_emit_no_masked_keys(spark, monkeypatch):
    seen = []
    by_keys = cluster._by_masked_keys
    monkeypatch.setattr(cluster, "_by_masked_keys", lambda bc, d, g: seen.append(bc.count()) or by_keys(bc, d, g))
    df = spark.createDataFrame([("s", "ACGTACGTAC", 50), ("s", "ACGTACGTAA", 1)], "sample_id string, barcode string, count long")
    assert {r.cluster for r in cluster.hamming_cluster(df).collect()} == {"ACGTACGTAC"} and seen == [0]


def test_cluster_quality_needs_no_join(spark):
    members = spark.createDataFrame([("s", "AC", 3, "AC")], "sample_id string, barcode string, count long, cluster string")
    assert "Join" not in cluster.cluster_quality(members)._jdf.queryExecution().toString()


def test_neighbours_are_compared_once(spark, monkeypatch):
    seen, compared = [], cluster._compared

    def counting(pieces, d, g):
        near, n = counted(compared(pieces, d, g))
        seen.append(n)
        return near

    monkeypatch.setattr(cluster, "_compared", counting)
    df = spark.createDataFrame([("s", "ACGTACGT", 50), ("s", "ACGTACGA", 1)], "sample_id string, barcode string, count long")
    assert {r.cluster for r in cluster.hamming_cluster(df).collect()} == {"ACGTACGT"}
    assert [n.value for n in seen] == [3]  # the pieces that both share


def test_neighbours_are_found_without_joining_the_pieces(spark):
    pieces = spark.createDataFrame([("s", "ACGTACGT", 50, 7), ("s", "ACGTACGA", 1, 7), ("s", "ACGAAAGA", 9, 7)],
                                   "sample_id string, barcode string, count long, piece long")
    near = cluster._compared(pieces, 2, ["sample_id"])
    assert [(r.barcode, r.best.b) for r in near.collect()] == [("ACGTACGA", "ACGTACGT")]
    assert "Join" not in near._jdf.queryExecution().toString()
