"""A plain sequential version of the correction rule, for comparison in tests.

Written straight from the rule: one pass in visit order with dictionaries.
It shares no code with the Spark job.
"""

import math


def poisson_ge(c, lam):
    """P(X >= c), X ~ Poisson(lam), by summing the probability mass below c."""
    if c <= 0:
        return 1.0
    below = sum(math.exp(-lam + k * math.log(lam) - math.lgamma(k + 1)) for k in range(c)) if lam > 0 else 1.0
    return 1.0 - below


def levenshtein(a, b):
    prev = list(range(len(b) + 1))
    for i, ca in enumerate(a, 1):
        cur = [i]
        for j, cb in enumerate(b, 1):
            cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
        prev = cur
    return prev[-1]


def greedy_correct(counts, min_centroid=2, max_edits=3, rate=0.1):
    """counts: {barcode: count}. Returns {barcode: (status, corrected, parent, depth, cand)}."""
    order = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))
    owner = {}
    node = {}
    out = {}
    for bc, c in order:
        keys = {bc} | {bc[:i] + bc[i + 1:] for i in range(len(bc))}
        cands = {owner[k] for k in keys if k in owner}
        parent, depth, cand = None, 0, None
        if cands:
            cand = min(cands, key=lambda b: (-counts[b], b))
            if poisson_ge(c, rate * counts[cand]) > 0.05:
                parent = cand
                depth = node[cand][1] + 1
        if parent is not None:
            root = parent
            while node[root][0] is not None:
                root = node[root][0]
            if depth <= max_edits and levenshtein(root, bc) <= max_edits:
                out[bc] = ("corrected", root, parent, depth, cand)
            else:
                out[bc] = ("excluded error", None, parent, depth, cand)
        elif c >= min_centroid:
            out[bc] = ("centroid", bc, None, 0, cand)
        else:
            out[bc] = ("excluded low count", None, None, None, cand)
        if out[bc][0] != "excluded low count":
            node[bc] = (parent, depth)
            for k in keys:
                owner.setdefault(k, bc)
    return out
