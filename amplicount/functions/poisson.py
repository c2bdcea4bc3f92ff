"""Poisson error gate of the correction pass.

A barcode seen ``c`` times is accepted as an error of a parent seen ``p``
times when ``P(X >= c) > alpha`` for ``X ~ Poisson(rate * p)``. The tail grows
with ``p``, so the gate is a threshold on the parent's count: the smallest
``p`` that passes, ``min_parent(c)``. It is computed once per distinct count
value (a small table: N reads have fewer than sqrt(2N) distinct counts)
rather than once per barcode.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

ALPHA = 0.05


def poisson_tail(c: int, lam: float) -> float:
    """P(X >= c) for X ~ Poisson(lam): the regularised lower gamma P(c, lam).

    Series for lam < c + 1, continued fraction (modified Lentz) otherwise,
    both in log space so large counts neither underflow nor overflow.
    """
    if c <= 0:
        return 1.0
    if lam <= 0:
        return 0.0
    a = float(c)
    log_pre = -lam + a * math.log(lam) - math.lgamma(a)
    if lam < a + 1.0:
        term = 1.0 / a
        total = term
        n = 1
        while True:
            term *= lam / (a + n)
            total += term
            if term < total * 1e-16:
                break
            n += 1
        return min(1.0, math.exp(log_pre + math.log(total)))
    tiny = 1e-300
    b = lam + 1.0 - a
    cf = 1.0 / tiny
    d = 1.0 / b
    h = d
    i = 1
    while True:
        an = -i * (i - a)
        b += 2.0
        d = an * d + b
        d = tiny if abs(d) < tiny else d
        cf = b + an / cf
        cf = tiny if abs(cf) < tiny else cf
        d = 1.0 / d
        delta = d * cf
        h *= delta
        if abs(delta - 1.0) < 1e-15:  # a few roundings
            break
        i += 1
    q = math.exp(log_pre + math.log(h))
    return max(0.0, 1.0 - q)


def min_parent(c: int, rate: float = 0.1, alpha: float = ALPHA) -> int:
    """Smallest integer parent count p >= 1 with P(Poisson(rate*p) >= c) > alpha."""
    if poisson_tail(c, rate * 1) > alpha:
        return 1
    lo, hi = 1, max(2, int(math.ceil(c / rate)) + 1)
    while poisson_tail(c, rate * hi) <= alpha:
        hi *= 2
    # invariant: lo fails, hi passes
    while hi - lo > 1:
        mid = (lo + hi) // 2
        if poisson_tail(c, rate * mid) > alpha:
            hi = mid
        else:
            lo = mid
    return hi


def min_parent_table(counts: DataFrame, rate: float = 0.1, alpha: float = ALPHA,
                     count_col: str = "count") -> DataFrame:
    """(count, min_parent) for every distinct value of ``count_col``.

    The per-value search runs in an Arrow-batched UDF over the distinct values
    only, spread over tasks like any other column.
    """

    @pandas_udf("long")
    def threshold(c: pd.Series) -> pd.Series:
        return c.map(lambda v: min_parent(int(v), rate, alpha)).astype("int64")

    distinct = counts.select(F.col(count_col).cast("long").alias("count")).distinct()
    return distinct.select("count", threshold("count").alias("min_parent"))
