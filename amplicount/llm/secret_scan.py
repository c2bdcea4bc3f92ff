"""Scan texts for secrets, with a trigram index that rules texts out.

From each rule's pattern follows a Boolean query: the groups of three letters
that any match must hold. Postings say which documents hold which of these
trigrams; intersecting them gives each rule's candidates, and only these are
searched with the pattern. A rule whose pattern demands no trigram is run on
every document.

A null text is searched as an empty one and holds nothing. Equal rows have
equal findings. Trigrams ignore case, so they never rule out a match.
"""

from __future__ import annotations

import re
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from amplicount.llm.common import row_key, wrapped
from amplicount.llm.spans import joined, labelled, matches

#: The patterns of each kind of secret, in order of precedence in reports.
RULES = {
    "assign": r"""(?i)(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?[A-Za-z0-9+/_.=-]+""",
    "access": r"AKIA[A-Z0-9]{12,}",
    "hex": r"(?<![0-9a-f])[0-9a-f]{32,}",
    "private_key": r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----",
    "bearer": r"(?i)bearer\x20+[A-Za-z0-9._~+/-]{20,}",
    "web_token": r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}",
    "host_login": r"://[^\x00-\x20/:@]{1,}+:[^\x00-\x20/:@]{3,}+@",
}
#: An assigned value counts from this length.
MIN_VALUE = 8
_VALUE = r"""^[^:=]*[:=]\x20*["']?"""


def trigram_query(pattern: str, most: int = 64) -> list[frozenset[str]]:
    """Alternatives of trigrams, of which any match holds one whole set.

    An empty set means that the pattern demands no trigram.
    """
    parser = re._parser  # the standard library's own view of a pattern

    def literals(tree) -> list[tuple[str, ...]]:
        """Alternatives of the pieces of fixed text in a match; "" breaks them."""
        ways: list[tuple[str, ...]] = [()]
        for op, arg in tree:
            name = str(op)
            if name == "LITERAL":
                new = [(chr(arg).lower(),)]
            elif name == "SUBPATTERN":
                new = literals(arg[-1])
            elif name == "BRANCH":
                new = [w for branch in arg[1] for w in literals(branch)]
            elif name in ("MAX_REPEAT", "MIN_REPEAT", "POSSESSIVE_REPEAT") and arg[0]:
                new = [("", *w, "") for w in literals(arg[2])]
            elif name in ("ASSERT", "ASSERT_NOT", "AT"):
                new = [()]
            else:
                new = [("",)]
            ways = [a + b for a, b in product(ways, new)]
            if len(ways) > most:
                return [("",)]
        return ways

    out = set()
    for way in literals(parser.parse(pattern)):
        texts = "".join(c or "\0" for c in way).split("\0")
        out.add(frozenset(t[i:i + 3] for t in texts for i in range(len(t) - 2)))
    return [frozenset()] if frozenset() in out else sorted(out, key=sorted)


def candidates(docs: DataFrame, rules: dict[str, str], text: str = "text") -> DataFrame:
    """(key, rules): the rules whose trigrams a row holds."""
    wanted = [(rule, n, t, len(way)) for rule, pattern in rules.items()
              for n, way in enumerate(trigram_query(pattern)) for t in sorted(way)]
    trigrams = F.array(*[F.lit(t) for t in sorted({w[2] for w in wanted})])
    held = docs.select(row_key(text=text).alias("key"), F.lower(text).alias("low")).where("low is not null")
    postings = held.select("key", F.explode(F.filter(trigrams, lambda t: F.contains("low", t))).alias("trigram")).distinct()
    query = docs.sparkSession.createDataFrame(wanted, "rule string, way int, trigram string, size int")
    hit = postings.join(F.broadcast(query), "trigram").groupBy("key", "rule", "way", "size").count()
    return hit.where("count = size").groupBy("key").agg(F.collect_set("rule").alias("rules"))


def find_secrets(docs: DataFrame, rules: dict[str, str] = RULES, text: str = "text") -> DataFrame:
    """Rows of ``docs`` under ``row``, with an array of spans for each rule."""
    everywhere = [r for r, p in rules.items() if trigram_query(p) == [frozenset()]]
    indexed = {r: p for r, p in rules.items() if r not in everywhere}
    rows = wrapped(docs, key=row_key(text=text), text=F.coalesce(F.col(text), F.lit("")))
    if indexed:
        rows = rows.join(candidates(docs, indexed, text), "key", "left")
    found = {}
    for rule, pattern in rules.items():
        spans = matches(F.col("text"), pattern)
        if rule == "assign":  # a short value ends the match all the same
            spans = F.filter(spans, lambda s: F.length(F.regexp_replace(s["match"], _VALUE, "")) >= MIN_VALUE)
        none = F.array().cast("array<struct<start:long,end:long,match:string,before:string,after:string>>")
        maybe = F.lit(True) if rule in everywhere else F.array_contains("rules", rule)
        found[rule] = F.when(maybe, spans).otherwise(none)
    return rows.select("row", *[c.alias(r) for r, c in found.items()])


def report(found: DataFrame, base: list[str], rules: dict[str, str] = RULES) -> DataFrame:
    """Counts of the base rules' spans, a digest of them, and all spans as text."""
    of = lambda names: labelled({n: F.col(n) for n in names})
    return found.select("row.doc_id", *[F.size(n).cast("long").alias(f"n_{n}") for n in base],
                        F.sha2(joined(of(base), base), 256).alias("base_sha256"),
                        joined(of(rules), list(rules)).alias("spans"))
