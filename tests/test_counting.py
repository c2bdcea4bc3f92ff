"""Ranks, frequencies and sharing over made-up count tables."""

import itertools
import math
import random

from amplicount.operators import counting as N


def test_ranks_span_partitions(spark):
    rng = random.Random(5)
    rows = [("hot", f"B{i:05d}", rng.choice([1, 2, 2, 3, 10, 50])) for i in range(3000)]
    rows += [("small", f"S{i}", i % 4 + 1) for i in range(7)]
    df = spark.createDataFrame(rows, "sample_id string, barcode string, count long")
    got = N.rank_within_groups(df, ["sample_id"], [df["count"].desc(), df["barcode"].asc()],
                               partitions=16).collect()
    for sample in ("hot", "small"):
        mine = sorted((r.rank_no, r.barcode) for r in got if r.sample_id == sample)
        want = sorted(((-c, b) for s, b, c in rows if s == sample))
        assert [b for _, b in mine] == [b for _, b in want]
        assert [k for k, _ in mine] == list(range(1, len(want) + 1))


def test_freq_and_cutoffs(spark):
    df = spark.createDataFrame([("a", "X", 3), ("a", "Y", 1), ("b", "Z", 4)],
                               "sample_id string, barcode string, count long")
    f = {(r.sample_id, r.barcode): r.freq for r in N.barcode_freq(df).collect()}
    assert f == {("a", "X"): 0.75, ("a", "Y"): 0.25, ("b", "Z"): 1.0}
    cut = N.freq_cutoff(N.barcode_freq(df), [2, 2, 4])
    assert sorted((r.sample_id, r.cutoff, r.barcode) for r in cut.collect()) == [
        ("a", 2, "X"), ("b", 2, "Z"), ("b", 4, "Z")]
    uniq = sorted(tuple(r) for r in N.unique_barcodes(cut).collect())
    assert uniq == [("a", 2, 1), ("b", 2, 1), ("b", 4, 1)]


def test_barcode_sharing(spark):
    df = spark.createDataFrame([("a", "X", 3), ("b", "X", 3), ("c", "X", 1), ("a", "Y", 2)],
                               "sample_id string, barcode string, count long")
    got = {r.barcode: tuple(r)[1:] for r in N.barcode_sharing(df).collect()}
    assert got == {"X": (3, 7, "a", 3), "Y": (1, 2, "a", 2)}


def test_library_evenness(spark):
    rng = random.Random(3)
    samples = {"one": [7], "even": [4] * 10, "mixed": [rng.choice([1, 1, 2, 5, 40]) for _ in range(200)]}
    df = spark.createDataFrame([(s, f"B{i}", n) for s, ns in samples.items() for i, n in enumerate(ns)],
                               "sample_id string, barcode string, count long")
    got = {r.sample_id: r for r in N.library_evenness(df).collect()}
    for sample, ns in samples.items():
        r, total = got[sample], sum(ns)
        sums = list(itertools.accumulate(sorted(ns, reverse=True)))
        entropy = -sum(n / total * math.log(n / total) for n in ns)
        assert (r.barcodes, r.reads, r.singletons) == (len(ns), total, ns.count(1))
        assert r.barcodes_50 == 1 + sum(100 * s < 50 * total for s in sums)
        assert r.barcodes_90 == 1 + sum(100 * s < 90 * total for s in sums)
        assert math.isclose(r.top_share, max(ns) / total) and math.isclose(r.effective_barcodes, math.exp(entropy))
        assert r.evenness is None if len(ns) == 1 else math.isclose(r.evenness, entropy / math.log(len(ns)))
