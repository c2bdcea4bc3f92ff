"""Error correction: hand-traced fixture, invariants and a sequential oracle."""

import random

from hypothesis import given, settings, strategies as st

from amplicount.functions.poisson import min_parent
from amplicount.operators import correct as C
from counted import counted
from greedy_oracle import greedy_correct, poisson_ge

# Thirteen made-up barcodes with hand-traced outcomes (defaults 2, 3, 0.1).
FIXTURE = {
    "A": ("ACGTTGCAAGCT", 100, "centroid", "ACGTTGCAAGCT"),
    "K": ("CATGACTGTCAG", 50, "centroid", "CATGACTGTCAG"),
    "C": ("TCGTTGCAAGCT", 40, "centroid", "TCGTTGCAAGCT"),
    "B": ("ACGTTGCAAGCA", 8, "corrected", "ACGTTGCAAGCT"),
    "L": ("ATGACTGTCAGT", 4, "corrected", "CATGACTGTCAG"),
    "J": ("ACGTTGCAGCT", 3, "corrected", "ACGTTGCAAGCT"),
    "D": ("ACGTTGCTAGCA", 2, "corrected", "ACGTTGCAAGCT"),
    "E": ("ACGTAGCTAGCA", 1, "corrected", "ACGTTGCAAGCT"),
    "F": ("AGGTAGCTAGCA", 1, "excluded error", None),
    "G": ("AGGTAGCTATCA", 1, "excluded error", None),
    "H": ("GGGGCCCCAAAA", 1, "excluded low count", None),
    "I": ("GGGGCCCCAAAT", 1, "excluded low count", None),
    "M": ("TGACTGTCAGTA", 1, "excluded error", None),
}


def fixture_counts(spark, sample="s1"):
    rows = [(sample, bc, n) for bc, n, _, _ in FIXTURE.values()]
    return spark.createDataFrame(rows, "sample_id string, barcode string, count long")


def test_min_parent_examples():
    assert [min_parent(c) for c in (1, 2, 3, 4, 5, 10, 100)] == [1, 4, 9, 14, 20, 55, 842]
    for c in (1, 2, 7, 30):
        m = min_parent(c)
        assert poisson_ge(c, 0.1 * m) > 0.05
        assert m == 1 or poisson_ge(c, 0.1 * (m - 1)) <= 0.05


def test_deletion_keys(spark):
    df = spark.createDataFrame([("s", "AAT"), ("s", "ACTG"), ("s", "")], "sample_id string, barcode string")
    got = {(r.barcode, r.del_key) for r in C.deletion_key_table(df).collect()}
    assert {k for b, k in got if b == "AAT"} == {"AAT", "AT", "AA"}
    assert {k for b, k in got if b == "ACTG"} == {"ACTG", "CTG", "ATG", "ACG", "ACT"}
    assert {k for b, k in got if b == ""} == {""}


def test_fixture_statuses(spark):
    table = C.correction_table(fixture_counts(spark))
    got = {r.barcode: (r.status, r.corrected) for r in table.collect()}
    for label, (bc, _, status, corrected) in FIXTURE.items():
        assert got[bc] == (status, corrected), label
    forest = {r.barcode: (r.parent, r.depth) for r in C.error_forest(table).collect()}
    assert forest["AGGTAGCTATCA"] == ("AGGTAGCTAGCA", 5)
    assert "GGGGCCCCAAAA" not in forest


def test_fixture_counts_and_stats(spark):
    cmap = C.correction_map(C.correction_table(fixture_counts(spark)))
    cc = {r.barcode: r["count"] for r in C.corrected_counts(cmap).collect()}
    assert cc == {"ACGTTGCAAGCT": 114, "CATGACTGTCAG": 54, "TCGTTGCAAGCT": 40}
    low = {r.barcode: r["count"] for r in C.corrected_with_low_count(cmap).collect()}
    assert low["GGGGCCCCAAAA"] == 1 and low["GGGGCCCCAAAT"] == 1 and len(low) == 5
    s = C.correction_stats(cmap).collect()[0].asDict()
    assert s == {"sample_id": "s1", "nUnique": 13, "nReads": 213, "nTrueBCs": 3, "nCorrected": 5,
                 "readsUsed": 208, "readsTrueBCs": 190, "readsCorrected": 18,
                 "nExcludedLowCount": 2, "readsExcludedLowCount": 2, "nExcludedError": 3,
                 "readsExcludedError": 3}


def test_min_centroid_one_keeps_singletons(spark):
    table = C.correction_table(fixture_counts(spark), min_centroid=1)
    got = {r.barcode: (r.status, r.corrected) for r in table.collect()}
    assert got["GGGGCCCCAAAA"] == ("centroid", "GGGGCCCCAAAA")
    assert got["GGGGCCCCAAAT"] == ("corrected", "GGGGCCCCAAAA")


def test_samples_are_independent(spark):
    both = fixture_counts(spark, "s1").unionByName(fixture_counts(spark, "s2"))
    one = fixture_counts(spark, "s1")
    a = sorted((r.barcode, r.status, r.corrected) for r in C.correct_counts(both).where("sample_id='s2'").collect())
    b = sorted((r.barcode, r.status, r.corrected) for r in C.correct_counts(one).collect())
    assert a == b


def _compare_with_oracle(spark, counts, min_centroid):
    rows = [("s", b, c) for b, c in counts.items()]
    df = spark.createDataFrame(rows, "sample_id string, barcode string, count long")
    table = C.correction_table(df, min_centroid=min_centroid)
    got = {r.barcode: (r.status, r.corrected, r.parent, r.depth, r.candidate) for r in table.collect()}
    want = greedy_correct(counts, min_centroid=min_centroid)
    assert got == want


def test_singleton_chain_needs_rounds(spark):
    # A chain of made-up singletons, each one edit from the previous one and
    # ranked after it, hanging off one abundant centroid.
    counts = {"AAAAAAAA": 50, "AAAAAAAC": 1, "AAAAAACC": 1, "AAAAACCC": 1, "AAAACCCC": 1,
              "AAACCCCC": 1, "CCCCCCCC": 1}
    _compare_with_oracle(spark, counts, 2)


def test_tied_parents(spark):
    counts = {"ACGTAC": 10, "ACGTAG": 10, "ACGTAT": 1, "ACGTAA": 1}
    _compare_with_oracle(spark, counts, 2)


@settings(max_examples=12, deadline=None)
@given(st.integers(min_value=0, max_value=10 ** 6), st.sampled_from([1, 2, 5]))
def test_random_tables_match_oracle(spark, seed, min_centroid):
    rng = random.Random(seed)
    alphabet = "ACG"
    roots = ["".join(rng.choice(alphabet) for _ in range(rng.randint(3, 6))) for _ in range(4)]
    counts = {}
    for _ in range(rng.randint(5, 40)):
        b = list(rng.choice(roots))
        for _ in range(rng.randint(0, 2)):
            op = rng.random()
            pos = rng.randrange(len(b) + 1)
            if op < 0.4 and b:
                b[min(pos, len(b) - 1)] = rng.choice(alphabet)
            elif op < 0.7 and len(b) > 1:
                del b[min(pos, len(b) - 1)]
            else:
                b.insert(pos, rng.choice(alphabet))
        s = "".join(b)
        counts[s] = counts.get(s, 0) + rng.choice([1, 1, 1, 2, 3, 5, 20, 60])
    _compare_with_oracle(spark, counts, min_centroid)


def test_sweep_rows(spark):
    sw = C.correction_sweep(fixture_counts(spark), (1, 2, 5)).collect()
    assert sorted(r.min_centroid for r in sw) == [1, 2, 5]
    for r in sw:
        assert r.nReads == r.readsUsed + r.readsExcludedLowCount + r.readsExcludedError
        assert r.readsUsed == r.readsTrueBCs + r.readsCorrected
    assert [r.nExcludedLowCount for r in sw if r.min_centroid == 1] == [0]


def test_sweep_equals_separate_corrections(spark):
    rng = random.Random(11)
    counts = {}
    for _ in range(250):
        b = rng.choice(list(counts)) if counts and rng.random() < 0.8 else "".join(rng.choices("AC", k=9))
        i = rng.randrange(len(b) + 1)
        b = b[:i] + rng.choice(["", "A", "G"]) + b[i + rng.randrange(2):]
        counts[b] = rng.choice([1, 1, 2, 3, 4, 6, 30, 90])
    df = spark.createDataFrame([("s", b, n) for b, n in counts.items()], "sample_id string, barcode string, count long")
    got = {r.min_centroid: tuple(r)[2:] for r in C.correction_sweep(df, (2, 4, 7)).collect()}
    for threshold, figures in got.items():
        assert figures == tuple(C.correction_stats(C.correct_counts(df, threshold)).first())[1:]
    assert got[2] != got[7]


def test_deletion_neighbors_symmetric(spark):
    df = fixture_counts(spark)
    pairs = {(r.barcode, r.neighbor) for r in C.deletion_neighbors(df).collect()}
    assert pairs and all((b, a) in pairs for a, b in pairs)
    assert ("ACGTTGCAAGCT", "ACGTTGCAGCT") in pairs


def test_candidates_are_computed_once(spark, monkeypatch):
    seen, best = [], C._best_candidates

    def counting(*args):
        found, n = counted(best(*args))
        seen.append((n, found.count(), n.value))
        return found

    monkeypatch.setattr(C, "_best_candidates", counting)
    C.correction_table(fixture_counts(spark)).collect()
    (n, rows, before), = seen
    assert rows > 0 and n.value - before == rows
