"""Vectorised read-pair overlap search.

Mate 2 is reverse-complemented (``b``) and slid along mate 1 (``a``):
``b[0]`` sits under ``a[s]``. Offsets are tried in the order 0, 1, 2, ...
and then -1, -2, ...; the first offset whose overlap is long enough and has
few enough mismatches wins. The first bases of an overlap already tell most
offsets out: two bits a base, up to 32 of them are compared as one number, for
every offset of a block of pairs at once. Only what is left is compared whole.
"""

from __future__ import annotations

import numpy as np

_COMP = np.arange(256, dtype=np.uint8)
for _x, _y in zip(b"ACGT", b"TGCA"):
    _COMP[_x] = _y

NO_OFFSET = np.iinfo(np.int64).min

# Characters of both mates, padding included, that one pass works on: bounds its memory to a few MB.
BLOCK = 1 << 17


def revcomp_str(s: str) -> str:
    """Reverse complement of upper-case A, C, G, T; other characters kept."""
    return bytes(_COMP[np.frombuffer(s.encode("latin-1"), dtype=np.uint8)][::-1]).decode("latin-1")


def _pack(strings: list[str], reverse: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Strings, each backwards if asked, to a zero-padded uint8 matrix and their lengths."""
    step = -1 if reverse else 1
    lens = np.fromiter((len(s) for s in strings), dtype=np.int64, count=len(strings))
    out = np.zeros((len(strings), max(int(lens.max(initial=0)), 1)), dtype=np.uint8)
    # All strings in a row, read backwards, are the reversed strings from the last to the first.
    text = np.frombuffer("".join(strings).encode("latin-1"), dtype=np.uint8)[::step]
    out[np.arange(out.shape[1]) < lens[::step, None]] = text
    return out[::step], lens


def _blocks(seq1: list[str], seq2: list[str]):
    """Slices of consecutive pairs that hold at most ``BLOCK`` characters when padded."""
    begin = longest = 0
    for i, (a, b) in enumerate(zip(seq1, seq2)):
        longest = max(longest, len(a) + len(b))
        if i > begin and (i + 1 - begin) * longest > BLOCK:
            yield slice(begin, i)
            begin, longest = i, len(a) + len(b)
    if seq1:
        yield slice(begin, len(seq1))


def _windows(M: np.ndarray, k: int) -> np.ndarray:
    """The ``k`` characters from every column on as one number, in two bits each that tell A, C, G and T apart."""
    w = np.zeros((len(M), M.shape[1] + 31), dtype=np.uint64)
    w[:, :M.shape[1]] = (M >> 1) & 3
    for step in (1, 2, 4, 8, 16):
        w = w[:, :-step] | (w[:, step:] << np.uint64(2 * step))
    return w & np.uint64((1 << 2 * k) - 1)


def _differing(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many characters of two windows differ; never more than differ in the strings."""
    x = a ^ b
    return np.bitwise_count((x | (x >> np.uint64(1))) & np.uint64(0x5555555555555555))


def _offsets(A: np.ndarray, la: np.ndarray, B: np.ndarray, lb: np.ndarray, min_overlap: int,
             max_diff: int, max_diff_pct: float) -> np.ndarray:
    """``find_offsets`` of one block of packed mates, the second reverse-complemented."""
    k = max(min(min_overlap, 32), 0)
    wa, wb = _windows(A, k), _windows(B, k)
    ahead, behind = np.arange(A.shape[1], dtype=np.int32), np.arange(1, B.shape[1], dtype=np.int32)
    order = np.concatenate([ahead, -behind])
    # The last offset either way that leaves both mates long enough an overlap, if any does.
    long = (la >= min_overlap) & (lb >= min_overlap)
    last_a, last_b = (np.where(long, n - min_overlap, -1).astype(np.int32)[:, None] for n in (la, lb))
    maybe = np.concatenate([(_differing(wa, wb[:, :1]) <= max_diff) & (ahead <= last_a),
                            (_differing(wb[:, 1:], wa[:, :1]) <= max_diff) & (behind <= last_b)], axis=1)
    result = np.full(len(A), NO_OFFSET, dtype=np.int64)
    tries = order[np.nonzero(maybe)[1]]  # pair after pair, each in the order of trying
    end = np.cumsum(maybe.sum(axis=1))
    at = np.concatenate([[0], end[:-1]])
    rows = np.flatnonzero(at < end)
    while rows.size:
        s = tries[at[rows]]
        a0, b0 = np.maximum(s, 0), np.maximum(-s, 0)
        n = np.minimum(la[rows] - a0, lb[rows] - b0)
        j = np.arange(n.max())
        differ = (A[rows[:, None], np.minimum(a0[:, None] + j, A.shape[1] - 1)]
                  != B[rows[:, None], np.minimum(b0[:, None] + j, B.shape[1] - 1)])
        mm = (differ & (j < n[:, None])).sum(axis=1)
        ok = (mm <= max_diff) & (mm * 100.0 <= max_diff_pct * n)
        result[rows[ok]] = s[ok]
        at[rows] += 1
        rows = rows[~ok & (at[rows] < end[rows])]
    return result


def _packed_mates(seq1: list[str], seq2: list[str]):
    A, la = _pack(seq1)
    B, lb = _pack(seq2, reverse=True)
    return A, la, _COMP[B], lb


def find_offsets(seq1: list[str], seq2: list[str], min_overlap: int = 30, max_diff: int = 5,
                 max_diff_pct: float = 20.0) -> np.ndarray:
    """First acceptable offset per pair (int64), or ``NO_OFFSET`` when none exists."""
    return np.concatenate([np.zeros(0, np.int64)] + [
        _offsets(*_packed_mates(seq1[x], seq2[x]), min_overlap, max_diff, max_diff_pct) for x in _blocks(seq1, seq2)])


def _strings(M: np.ndarray, lens: np.ndarray) -> list[str]:
    """The first ``lens`` characters of each row."""
    text = M[np.arange(M.shape[1]) < lens[:, None]].tobytes().decode("latin-1")
    ends = np.cumsum(lens).tolist()
    return [text[a:b] for a, b in zip([0, *ends], ends)]


def _merge_block(seq1: list[str], qual1: list, seq2: list[str], qual2: list, *limits):
    """``merge_batch`` of one block of pairs."""
    A, la, B, lb = _packed_mates(seq1, seq2)
    offs = _offsets(A, la, B, lb, *limits)
    merged = np.flatnonzero(offs != NO_OFFSET)
    seqs, quals = [None] * len(seq1), [None] * len(seq1)
    if merged.size == 0:
        return seqs, quals, offs
    rated = np.array([qual1[i] is not None and qual2[i] is not None and len(qual1[i]) == la[i] and len(qual2[i]) == lb[i]
                      for i in merged])
    QA, _ = _pack([qual1[i] if r else "" for i, r in zip(merged, rated)])
    QB, _ = _pack([qual2[i] if r else "" for i, r in zip(merged, rated)], reverse=True)
    s, la, lb = offs[merged], la[merged], lb[merged]
    size = np.where(s >= 0, np.maximum(la, s + lb), np.minimum(la, s + lb))
    i = np.arange(size.max())
    j = i - s[:, None]

    def at(M, rows, cols):
        return M[rows[:, None], np.clip(cols, 0, M.shape[1] - 1)]

    own = np.arange(len(merged))
    a, b, qa, qb = at(A, merged, i), at(B, merged, j), at(QA, own, i), at(QB, own, j)
    in_a, in_b = i < la[:, None], (j >= 0) & (j < lb[:, None])
    take_b = in_b & (~in_a | (rated[:, None] & (a != b) & (qb > qa)))
    for x, seq, qual, r in zip(merged.tolist(), _strings(np.where(take_b, b, a), size),
                               _strings(np.where(take_b, qb, qa), size), rated.tolist()):
        seqs[x], quals[x] = seq, qual if r else None
    return seqs, quals, offs


def merge_batch(seq1, qual1, seq2, qual2, min_overlap=30, max_diff=5, max_diff_pct=20.0):
    """Lists (seq, qual, offset) for a batch; seq is None when not merged.

    For an offset s >= 0: all of mate 1, followed by the part of mate 2 beyond it. For
    s < 0: the overlap only (adapter read-through removed). At a mismatch inside the
    overlap the base with the higher quality wins, mate 1 on ties.
    """
    seqs, quals, offs = [], [], [np.zeros(0, np.int64)]
    for x in _blocks(seq1, seq2):
        seq, qual, off = _merge_block(seq1[x], qual1[x], seq2[x], qual2[x], min_overlap, max_diff, max_diff_pct)
        seqs += seq
        quals += qual
        offs.append(off)
    return seqs, quals, np.concatenate(offs)


def correct_one(a: str, qa: str | None, s2: str, q2: str | None, s: int,
                hi_q: int = 30, lo_q: int = 14):
    """Overlap correction of one pair at offset ``s``.

    At an overlap mismatch, a base of quality >= hi_q replaces the mate's
    base of quality <= lo_q, with its quality. Returns the corrected mates in
    their own orientation and the number of bases changed.
    """
    if qa is None or q2 is None or len(qa) != len(a) or len(q2) != len(s2):
        return a, qa, s2, q2, 0
    la, lb = len(a), len(s2)
    if s >= 0:
        a0, b0, ov = s, 0, min(la - s, lb)
    else:
        a0, b0, ov = 0, -s, min(la, lb + s)
    av = np.frombuffer(a.encode("latin-1"), dtype=np.uint8).copy()
    qav = np.frombuffer(qa.encode("latin-1"), dtype=np.uint8).copy()
    # b is mate 2 reverse-complemented; index j of b is index lb-1-j of mate 2.
    m2 = np.frombuffer(s2.encode("latin-1"), dtype=np.uint8).copy()
    q2v = np.frombuffer(q2.encode("latin-1"), dtype=np.uint8).copy()
    j = np.arange(b0, b0 + ov)
    i = np.arange(a0, a0 + ov)
    m2_idx = lb - 1 - j
    bv = _COMP[m2[m2_idx]]
    qbv = q2v[m2_idx]
    sa = qav[i].astype(np.int32) - 33
    sb = qbv.astype(np.int32) - 33
    diff = av[i] != bv
    fix_a = diff & (sb >= hi_q) & (sa <= lo_q)
    fix_b = diff & (sa >= hi_q) & (sb <= lo_q)
    av[i[fix_a]] = bv[fix_a]
    qav[i[fix_a]] = qbv[fix_a]
    m2[m2_idx[fix_b]] = _COMP[av[i[fix_b]]]
    q2v[m2_idx[fix_b]] = qav[i[fix_b]]
    n = int(fix_a.sum() + fix_b.sum())
    return (bytes(av).decode("latin-1"), bytes(qav).decode("latin-1"),
            bytes(m2).decode("latin-1"), bytes(q2v).decode("latin-1"), n)
