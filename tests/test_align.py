"""The batched flank aligner against a brute force over all read substrings."""

import math
import random

import numpy as np
from hypothesis import given, settings, strategies as st

from amplicount.functions import align


def global_best(flank, sub, k):
    """Best score of aligning all of ``flank`` to all of ``sub`` with <= k edits."""
    m, n = len(flank), len(sub)
    # dp[i][j] = {edits: best score}
    dp = [[{} for _ in range(n + 1)] for _ in range(m + 1)]
    dp[0][0][0] = 0

    def put(cell, e, v):
        if e <= k and (e not in cell or cell[e] < v):
            cell[e] = v

    for i in range(m + 1):
        for j in range(n + 1):
            for e, v in list(dp[i][j].items()):
                if i < m and j < n:
                    same = align._MATCH[ord(flank[i]), ord(sub[j])]
                    put(dp[i + 1][j + 1], e + (0 if same else 1), v + (1 if same else -1))
                if i < m:
                    put(dp[i + 1][j], e + 1, v - 2)
                if j < n:
                    put(dp[i][j + 1], e + 1, v - 2)
    cell = dp[m][n]
    return max(cell.values()) if cell else None


def brute(read, flank, rate, min_overlap, upstream):
    m, n = len(flank), len(read)
    cands = []
    for p in range(n + 1):
        for q in range(p, n + 1):
            s = global_best(flank, read[p:q], math.floor(rate * m + 1e-9))
            if s is not None:
                cands.append((s, p, q))
    for L in range(min_overlap, m):
        part = flank[m - L:] if upstream else flank[:L]
        k = math.floor(rate * L + 1e-9)
        rng = [(0, q) for q in range(n + 1)] if upstream else [(p, n) for p in range(n + 1)]
        for p, q in rng:
            s = global_best(part, read[p:q], k)
            if s is not None:
                cands.append((s, p, q))
    if not cands:
        return None
    return min(cands, key=lambda c: (-c[0], c[1], c[2]))


@settings(max_examples=400, deadline=None)
@given(st.text("ACG", min_size=0, max_size=11), st.text("ACGN", min_size=3, max_size=7),
       st.sampled_from([0.1, 0.2, 0.34]), st.sampled_from([1, 2, 3]))
def test_downstream_matches_brute_force(read, flank, rate, min_overlap):
    s, a, b = align.find_downstream([read], flank, rate, min_overlap)
    want = brute(read, flank, rate, min_overlap, upstream=False)
    got = None if s[0] <= align.NEG // 2 else (int(s[0]), int(a[0]), int(b[0]))
    assert got == want


@settings(max_examples=400, deadline=None)
@given(st.text("ACG", min_size=0, max_size=11), st.text("ACGN", min_size=3, max_size=7),
       st.sampled_from([0.1, 0.2, 0.34]), st.sampled_from([1, 2, 3]))
def test_upstream_matches_brute_force(read, flank, rate, min_overlap):
    s, a, b = align.find_upstream([read], flank, rate, min_overlap)
    want = brute(read, flank, rate, min_overlap, upstream=True)
    got = None if s[0] <= align.NEG // 2 else (int(s[0]), int(a[0]), int(b[0]))
    assert got == want


@settings(max_examples=30, deadline=None)
@given(st.text("ACGT", min_size=15, max_size=32), st.text("ACGT", min_size=8, max_size=10),
       st.sampled_from([0.1, 0.2]), st.booleans())
def test_long_reads_with_and_without_seeds(read, flank, rate, upstream):
    # Longer made-up reads, mostly without any flank piece, so the narrowed
    # end-only search is the one that runs.
    fn = align.find_upstream if upstream else align.find_downstream
    s, a, b = fn([read], flank, rate, 3)
    want = brute(read, flank, rate, 3, upstream=upstream)
    got = None if s[0] <= align.NEG // 2 else (int(s[0]), int(a[0]), int(b[0]))
    assert got == want


def test_long_read_with_a_flank_error():
    up, dn, barcode = "ACGTTGCAAGGCTTACCGAT", "GGATCCTTAGCATTCGGCAA", "TTTTTCCCCCTTTTTCCCCC"
    read = "T" * 100_000 + up[:9] + "C" + up[10:] + barcode + dn + "T" * 500
    short = "TT" + up + barcode + dn
    _, begins, ends = align.linked_search([short, read, short], up, dn, 0.1, 3)
    assert [r[a:b] for r, a, b in zip([short, read, short], begins, ends)] == [barcode] * 3


def test_narrow_keys_give_the_matches_of_wide_ones(monkeypatch):
    rng = random.Random(11)
    text = lambda n: "".join(rng.choice("ACGT") for _ in range(n))
    assert np.dtype(align.NARROW[0]).itemsize < np.dtype(align.WIDE[0]).itemsize
    for size, rate in ((6, 1.0), (20, 0.1), (20, 0.3), (align.SHORT, 0.1)):
        flank = text(size)
        reads = [text(rng.randrange(9)) + flank[:cut] + text(rng.randrange(9)) + flank[cut + gap:]
                 for cut, gap in ((rng.randrange(size), rng.randrange(3)) for _ in range(40))] + ["", "A"]
        R, n = align.pack(reads)
        for left in (True, False):
            got = []
            for short in (align.SHORT, 0):
                with monkeypatch.context() as m:
                    m.setattr(align, "SHORT", short)
                    got.append(align.align_hanging_end(R, n, flank, rate, 3, left))
            assert all((a == b).all() for a, b in zip(*got))
