"""Approximate flank search: semi-global alignment, vectorised over a batch.

Rules (the linked-adapter search used for barcode extraction):

* Substitutions and indels are allowed. A match of a flank may hold at most
  ``floor(error_rate * aligned flank length)`` edits.
* Score: match +1, mismatch -1, insertion or deletion -2. The best score
  wins, then the leftmost match (smallest start, then smallest end).
* The upstream flank may hang off the read's start, the downstream flank off
  its end, when at least ``min_overlap`` flank bases align.
* IUPAC codes in a flank are wildcards; every read character, 'N' and lower
  case included, must equal one of the bases the flank code allows.

The dynamic programme keeps one layer per edit count (0..k), so the edit limit
is exact rather than a heuristic. Rows follow the flank; all reads of the
batch and all read positions are one NumPy array per layer, so Python loops
only over ``len(flank) * (k + 1)`` steps per batch.
"""

from __future__ import annotations

import math

import numpy as np

NEG = -(10 ** 6)

# IUPAC nucleotide codes and the bases each one stands for.
IUPAC = {
    "A": "A", "C": "C", "G": "G", "T": "T", "U": "T",
    "R": "AG", "Y": "CT", "S": "CG", "W": "AT", "K": "GT", "M": "AC",
    "B": "CGT", "D": "AGT", "H": "ACT", "V": "ACG", "N": "ACGT",
}

_MATCH = np.zeros((256, 256), dtype=bool)
for _code in range(256):
    _MATCH[_code, _code] = True
for _code, _bases in IUPAC.items():
    _MATCH[ord(_code), :] = False
    for _b in _bases:
        _MATCH[ord(_code), ord(_b)] = True
_MATCH[0, :] = False
_MATCH[:, 0] = False


def pack(strings: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Strings to a zero-padded uint8 matrix and their lengths."""
    n = len(strings)
    lens = np.fromiter((len(s) for s in strings), dtype=np.int64, count=n)
    width = max(int(lens.max()) if n else 0, 1)
    out = np.zeros((n, width), dtype=np.uint8)
    for i, s in enumerate(strings):
        if s:
            out[i, : len(s)] = np.frombuffer(s.encode("latin-1"), dtype=np.uint8)
    return out, lens


# Packed keys are score * 2**shift + tie, with 0 <= tie < 2**shift: (dtype, shift, key of no match). Strings are
# shorter than 2**shift. Keys of half the width take half the time and memory, and hold the scores of flanks up to SHORT.
NARROW = (np.int32, 20, -(1 << 30))
WIDE = (np.int64, 32, -(1 << 60))
SHORT = 128


def align_hanging_end(R: np.ndarray, n: np.ndarray, flank: str, error_rate: float,
                      min_overlap: int, prefer_left: bool = True):
    """Best match of ``flank`` in each read; the flank may hang off the read end.

    ``R`` is the padded read matrix and ``n`` the read lengths. A full match
    may sit anywhere; a partial match is a flank prefix of at least
    ``min_overlap`` bases ending exactly at the read end. Returns arrays
    (score, start, end) with score ``NEG`` where nothing matches. Ties go to
    the smallest start then end (``prefer_left``) or the largest.

    Each cell holds one packed key of score and ``tie``, where ``tie`` encodes
    the match start so that a plain ``maximum`` picks the better score and,
    among equal scores, the preferred start.
    """
    B, W = R.shape
    m = len(flank)
    cols = W + 1
    rows = np.arange(B)
    best = (np.full(B, NEG, np.int64), np.zeros(B, np.int64), np.zeros(B, np.int64))
    if m == 0 or B == 0:
        return best
    k_full = int(math.floor(error_rate * m + 1e-9))
    K = k_full + 1
    span = m + K + 1
    fb = flank.encode("latin-1")
    colidx = np.arange(cols, dtype=np.int64)
    dtype, shift, no_key = NARROW if m <= SHORT and cols < 1 << NARROW[1] else WIDE
    one, no_match = dtype(1 << shift), dtype(no_key)
    lowest = (no_key >> shift) // 2  # any score of a match is above
    tie0 = ((1 << shift) - 1 - colidx) if prefer_left else colidx

    def unpack(key):
        key = key.astype(np.int64)
        tie = key & ((1 << shift) - 1)
        return key >> shift, ((1 << shift) - 1 - tie) if prefer_left else tie

    def rank(score, start, end):
        # Larger is better: score first, then the tie rule on (start, end). A match
        # is shorter than ``span``, so its length orders what starts or ends alike.
        if prefer_left:
            return score * (span * cols) - (start * span + end - start)
        return score * (span * cols) + end * span - (end - start)

    best_rank = np.full(B, np.iinfo(np.int64).min, dtype=np.int64)

    def offer(score, start, end, ok):
        nonlocal best_rank, best
        r = np.where(ok & (score > lowest), rank(score, start, end), np.iinfo(np.int64).min)
        upd = r > best_rank
        best_rank = np.where(upd, r, best_rank)
        best = tuple(np.where(upd, new, old) for new, old in zip((score, start, end), best))

    S = np.full((K, B, cols), no_match, dtype=dtype)
    S[0] = tie0[None, :]
    matches = {code: _MATCH[code][R] for code in set(fb)}
    for i in range(1, m + 1):
        match = matches[fb[i - 1]]
        NS = np.empty_like(S)
        NS[0, :, 0] = no_match
        NS[0, :, 1:] = np.where(match, S[0][:, :-1] + one, no_match)
        for e in range(1, K):
            cur = S[e - 1] - 2 * one
            diag = np.where(match, S[e][:, :-1] + one, S[e - 1][:, :-1] - one)
            np.maximum(cur[:, 1:], diag, out=cur[:, 1:])
            if i < m:
                np.maximum(cur[:, 1:], NS[e - 1][:, :-1] - 2 * one, out=cur[:, 1:])
            np.maximum(cur, no_match, out=NS[e])
        S = NS
        if min_overlap <= i < m:
            k = int(math.floor(error_rate * i + 1e-9))
            for e in range(k + 1):
                sc, st = unpack(S[e][rows, n])
                offer(sc, st, n, np.ones(B, dtype=bool))
    valid_col = colidx[None, :] <= n[:, None]
    for e in range(K):
        score, st = unpack(S[e])
        key = np.where(valid_col & (score > lowest), rank(score, st, colidx[None, :]),
                       np.iinfo(np.int64).min)
        j = key.argmax(axis=1)
        offer(score[rows, j], st[rows, j], j.astype(np.int64), valid_col[rows, j])
    return best


def _seeded(reads: list[str], flank: str, k: int) -> np.ndarray:
    """Reads that may hold a full match of ``flank`` with at most ``k`` edits.

    Pigeonhole: cut the flank into k+1 pieces; k edits spoil at most k of
    them, so a full match keeps one piece verbatim. Reads without any piece
    can only hold partial matches at their ends. Flanks with IUPAC codes are
    not filtered.
    """
    if not flank or set(flank) - set("ACGT"):
        return np.ones(len(reads), dtype=bool)
    cuts = np.linspace(0, len(flank), k + 2).round().astype(int)
    pieces = [flank[a:b] for a, b in zip(cuts[:-1], cuts[1:]) if b > a]
    return np.fromiter((any(p in r for p in pieces) for r in reads), dtype=bool, count=len(reads))


def _search(reads: list[str], flank: str, error_rate: float, min_overlap: int, upstream: bool):
    """(score, start, end) per read; seedless reads only scan their flank-side end."""
    n = len(reads)
    score = np.full(n, NEG, np.int64)
    st = np.zeros(n, np.int64)
    en = np.zeros(n, np.int64)
    k = int(math.floor(error_rate * len(flank) + 1e-9))
    seeded = _seeded(reads, flank, k)
    span = len(flank) - 1 + k  # the longest read stretch a partial match can cover
    for mask, narrow in ((seeded, False), (~seeded, True)):
        idx = np.flatnonzero(mask)
        if idx.size == 0:
            continue
        if upstream:
            sub = [reads[i][:span] if narrow else reads[i] for i in idx]
            R, lens = pack([r[::-1] for r in sub])
            sc, a, b = align_hanging_end(R, lens, flank[::-1], error_rate, min_overlap, prefer_left=False)
            a, b = lens - b, lens - a
        else:
            offs = np.array([max(len(reads[i]) - span, 0) if narrow else 0 for i in idx], dtype=np.int64)
            sub = [reads[i][o:] for i, o in zip(idx, offs)]
            R, lens = pack(sub)
            sc, a, b = align_hanging_end(R, lens, flank, error_rate, min_overlap, prefer_left=True)
            a, b = a + offs, b + offs
        score[idx], st[idx], en[idx] = sc, a, b
    return score, st, en


def find_upstream(reads: list[str], flank: str, error_rate: float, min_overlap: int):
    """Best match of an upstream flank; it may hang off the read start.

    Solved as a downstream search on reversed strings, with the tie rule
    mirrored so that the leftmost match in the original read still wins.
    """
    return _search(reads, flank, error_rate, min_overlap, upstream=True)


def find_downstream(reads: list[str], flank: str, error_rate: float, min_overlap: int):
    """Best match of a downstream flank; it may hang off the read end."""
    return _search(reads, flank, error_rate, min_overlap, upstream=False)


# Characters aligned per NumPy pass, padding included: bounds a Python worker's
# memory to a few tens of MB whatever the Arrow batch size and read lengths. A
# longer read is aligned alone.
CHUNK = 1 << 18


def _chunks(reads: list[str]):
    """Consecutive reads whose padded matrix has at most ``CHUNK`` characters."""
    begin = longest = 0
    for i, read in enumerate(reads):
        longest = max(longest, len(read))
        if i > begin and (i + 1 - begin) * longest > CHUNK:
            yield reads[begin:i]
            begin, longest = i, len(read)
    yield reads[begin:]


def linked_search(reads: list[str], up: str, dn: str, error_rate: float, min_overlap: int):
    """Find ``up``, then ``dn`` in the rest of each read.

    Returns lists (total score or None, barcode start, barcode end).
    """
    out: tuple[list, list, list] = ([], [], [])
    for chunk in _chunks(reads):
        for acc, got in zip(out, _linked_search(chunk, up, dn, error_rate, min_overlap)):
            acc.extend(got)
    return out


def _linked_search(reads: list[str], up: str, dn: str, error_rate: float, min_overlap: int):
    us, _, ue = find_upstream(reads, up, error_rate, min_overlap)
    found = us > NEG // 2
    rests = [r[int(e):] if f else "" for r, e, f in zip(reads, ue, found)]
    ds, dst, _ = find_downstream(rests, dn, error_rate, min_overlap)
    out_score, out_a, out_b = [], [], []
    for f, s1, e1, s2, st2 in zip(found, us, ue, ds, dst):
        if f and s2 > NEG // 2:
            out_score.append(int(s1 + s2))
            out_a.append(int(e1))
            out_b.append(int(e1 + st2))
        else:
            out_score.append(None)
            out_a.append(None)
            out_b.append(None)
    return out_score, out_a, out_b


def _first_end(reads: list[str], flank: str, edits: int) -> np.ndarray:
    """Per read, where the first stretch within ``edits`` of the whole flank ends, or -1."""
    R, n = pack(reads)
    at = np.arange(R.shape[1] + 1, dtype=np.int32)
    cost = np.zeros((len(reads), len(at)), np.int32)  # of the flank so far, by where it ends
    for i, code in enumerate(flank.encode("latin-1"), 1):
        step = np.minimum(cost[:, :-1] + ~_MATCH[code][R], cost[:, 1:] + 1)
        cost = np.concatenate([np.full((len(reads), 1), i, np.int32), step], axis=1)
        cost = np.minimum.accumulate(cost - at, axis=1) + at  # bases that only the read has
    found = (cost <= edits) & (at <= n[:, None])
    return np.where(found.any(axis=1), found.argmax(axis=1), -1)


def holds_flanks(reads: list[str], up: str, dn: str, error_rate: float) -> np.ndarray:
    """Which reads hold the whole of ``up`` and, after its end, the whole of ``dn``.

    Each flank may differ by ``floor(error_rate * length)`` substitutions, insertions and deletions.
    """
    k_up, k_dn = (int(math.floor(error_rate * len(f) + 1e-9)) for f in (up, dn))
    found = _seeded(reads, up, k_up) & _seeded(reads, dn, k_dn)
    maybe = np.flatnonzero(found)
    done = 0
    for chunk in _chunks([reads[i] for i in maybe]):
        ends = _first_end(chunk, up, k_up)
        rests = [r[e:] if e >= 0 else "" for r, e in zip(chunk, ends)]
        found[maybe[done:done + len(chunk)]] = (ends >= 0) & (_first_end(rests, dn, k_dn) >= 0)
        done += len(chunk)
    return found
