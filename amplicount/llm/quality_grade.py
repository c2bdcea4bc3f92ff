"""Grade documents with an ordinal (cumulative-link) regression on hashed text.

Grades run from 0 (harmful) over 1 (junk) to 2 (good). One weight per hashed
feature gives a document a score; ordered thresholds turn the score into
``P(grade >= k)`` for every k. The model is fitted on a bounded sample of the
graded documents (``max_rows``), every document is scored over its whole text.

Features are the distinct words of a text, how many of them begin alike, and a
few measures of its form (share of symbols, of capitals, of repeated word
pairs). Counts and measures come in steps: a text has every step up to its own,
so that rare high values share what the lower ones have learned.
A null or empty text has no words and gets the grade its form implies; rows
with equal texts get equal grades; ungraded documents are never used to fit.
An empty set of grades gives a model that keeps everything.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from amplicount.llm.common import PLAIN_WORDS, wrapped

#: Hashed features; a power of two.
BUCKETS = 1 << 18
#: Documents whose features the fit works on at a time, which bounds its memory.
BLOCK = 1000
SYMBOLS = b"#*$%&|<>!"
#: Bytes of a word's beginning that count as a stem, and the steps of such a count.
STEMS = (4, 6, 8)
STEM_STEPS = 5
_CAPITALS = bytes(range(65, 91))


def text_features(text: str | None) -> np.ndarray:
    """The distinct hashed features of a whole text."""
    raw = (text or "").encode("utf-8", "replace")
    words = raw.translate(PLAIN_WORDS).split()
    size, n = max(1, len(raw)), max(1, len(words))
    form = (
        ("symbols", (len(raw) - len(raw.translate(None, SYMBOLS))) / size * 40),
        ("capitals", (len(raw) - len(raw.translate(None, _CAPITALS))) / size * 20),
        ("pairs", (len(words) - len(set(zip(words, words[1:] + [b""], strict=False)))) / n * 20),
        ("words", np.log2(n)),
    )
    own = set(words)
    stems = Counter(w[:k] for k in STEMS for w in own if len(w) > k)
    keys = [*own, *(b"%s-%d" % (stem, i) for stem, many in stems.items() for i in range(min(many, STEM_STEPS))),
            *(f"{k}={i} ".encode() for k, v in form for i in range(int(min(v, 20)) + 1))]
    found = np.fromiter(map(xxhash.xxh32_intdigest, keys), np.int64, len(keys))
    return np.unique(found & (BUCKETS - 1))


@dataclass
class GradeModel:
    """Weights by feature, and a threshold below each grade but the first."""

    weights: np.ndarray
    thresholds: np.ndarray

    def tails(self, score: np.ndarray) -> np.ndarray:
        """``P(grade >= k)`` for k = 1, 2, ..., a row per score."""
        return 1 / (1 + np.exp(np.clip(self.thresholds[None, :] - score[:, None], -50, 50)))


def fit_ordinal(features: list[np.ndarray], grades: np.ndarray, n_grades: int = 3,
                min_documents: int = 5, penalty: float = 1e-3, steps: int = 150) -> GradeModel:
    """Fit shared weights and ordered thresholds by gradient steps on the whole sample.

    Features seen in fewer than ``min_documents`` documents get no weight.
    """
    if not len(features):
        return GradeModel(np.zeros(BUCKETS, np.float32), np.full(n_grades - 1, -50.0))
    n, y = len(features), np.asarray(grades, np.int64)
    starts = range(0, n, BLOCK)
    seen = sum(np.bincount(np.concatenate(features[at:at + BLOCK]), minlength=BUCKETS) for at in starts)
    used = np.flatnonzero(seen >= min_documents)
    place = np.full(BUCKETS, -1, np.int32)
    place[used] = np.arange(len(used))
    blocks = []  # (document in the block, place of its feature), for each feature in use
    for at in starts:
        own = features[at:at + BLOCK]
        cols = place[np.concatenate(own)]
        rows = np.repeat(np.arange(len(own), dtype=np.uint16), [len(f) for f in own])
        blocks.append((rows[cols >= 0], cols[cols >= 0]))
    # Parameters: weights, the first threshold, and the log gaps above it.
    p = np.zeros(len(used) + n_grades - 1)
    p[len(used)] = -2.0
    m, v = np.zeros_like(p), np.zeros_like(p)
    sigmoid = lambda x: 1 / (1 + np.exp(-np.clip(x, -50, 50)))
    for step in range(1, steps + 1):
        w, first, gaps = p[: len(used)], p[len(used)], np.exp(p[len(used) + 1:])
        cuts = np.concatenate([[-np.inf], first + np.concatenate([[0], np.cumsum(gaps)]), [np.inf]])
        score = np.concatenate([np.bincount(rows, w[cols], min(BLOCK, n - at))
                                for at, (rows, cols) in zip(starts, blocks, strict=True)])
        hi, lo = sigmoid(cuts[y + 1] - score), sigmoid(cuts[y] - score)
        hi, lo = np.where(y == n_grades - 1, 1.0, hi), np.where(y == 0, 0.0, lo)
        own = np.maximum(hi - lo, 1e-9)
        d_hi, d_lo = hi * (1 - hi) / own, lo * (1 - lo) / own  # of the log likelihood, by each cut
        by_cut = np.bincount(y + 1, d_hi, n_grades + 1)[1:n_grades] - np.bincount(y, d_lo, n_grades + 1)[1:n_grades]
        g = np.empty_like(p)
        pull = d_hi - d_lo
        g[: len(used)] = penalty * w + sum(np.bincount(cols, pull[at:at + BLOCK][rows], len(used))
                                           for at, (rows, cols) in zip(starts, blocks, strict=True)) / n
        g[len(used)] = -by_cut.sum() / n
        g[len(used) + 1:] = [-by_cut[k + 1:].sum() * gaps[k] / n for k in range(n_grades - 2)]
        m, v = 0.9 * m + 0.1 * g, 0.99 * v + 0.01 * g * g
        p -= 0.05 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
    weights = np.zeros(BUCKETS, np.float32)
    weights[used] = p[: len(used)]
    return GradeModel(weights, p[len(used)] + np.concatenate([[0], np.cumsum(np.exp(p[len(used) + 1:]))]))


def graded(labels: DataFrame) -> DataFrame:
    """Grades from quality and toxicity marks: 0 toxic, 1 poor, 2 good; one per document."""
    grade = F.when(F.col("toxic") == 1, 0).when(F.col("quality") == 0, 1).when(F.col("quality") == 1, 2)
    return labels.groupBy("doc_id").agg(F.min(grade).alias("grade")).dropna()


def fit(docs: DataFrame, grades: DataFrame, max_rows: int = 20_000) -> GradeModel:
    """Fit on at most about ``max_rows`` graded documents, chosen by a hash of the id."""
    rows = grades.count()
    chosen = grades.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(1e6 * min(1, max_rows / max(1, rows))))
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")

    def features(batches):
        for b in batches:
            found = [text_features(t).astype(np.int32).tobytes() for t in b["text"]]
            yield pd.DataFrame({"grade": b["grade"], "features": found})

    # Bounded: max_rows documents, four bytes for each distinct word of theirs.
    got = sample.mapInPandas(features, "grade int, features binary").toPandas()
    return fit_ordinal([np.frombuffer(x, np.int32) for x in got["features"]], got["grade"].to_numpy())


def grade_documents(docs: DataFrame, model: GradeModel, min_good: float = 0.5) -> DataFrame:
    """The rows of ``docs`` with ``graded``: expected grade, tails and the decision.

    ``graded.kept`` is true where the best grade has at least the probability
    ``min_good``. All columns of ``docs`` stay, under ``row``.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)  # a megabyte, at any size of the corpus

    @F.pandas_udf("expected_grade double, p_not_toxic double, p_good double, kept boolean")
    def score(text: pd.Series) -> pd.DataFrame:
        m = sent.value
        tails = m.tails(np.array([m.weights[text_features(t)].sum() for t in text], np.float64))
        return pd.DataFrame({"expected_grade": tails.sum(1), "p_not_toxic": tails[:, 0],
                             "p_good": tails[:, -1], "kept": tails[:, -1] >= min_good})

    return wrapped(docs, graded=score(docs["text"]))
