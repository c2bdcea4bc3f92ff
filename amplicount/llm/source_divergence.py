"""How far the sources of a language differ in their words.

Equal texts of a language are collapsed into one row with the number of copies in
each source, so a text is cut into words once however often it was copied. A
word then counts for a source as often as the text holds it, times the copies.
Each task adds up what it has seen before anything is shuffled.

A language keeps the terms that stand in at least ``min_docs`` of its documents.
A source's share of a term is 1 + floor(10^9 (count + 5) / (all counts + 5 V)),
for V kept terms. Two sources differ by the sum of the differences of their shares
over all kept terms, also those that neither holds. That sum is worked out from the terms
that they hold: first as if no term were shared, then put right for the shared ones.

Terms are runs of ASCII letters, in lower case, and of characters beyond ASCII.
Null texts, languages and sources are read as empty. A source without terms, or in
a language without any, is reported like others. Repeated rows count as copies.
All arithmetic is in whole numbers.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from amplicount.session import materialize

#: ASCII letters in lower case and the bytes of characters beyond ASCII stay; other ASCII characters become blanks.
LETTERS = bytes(b if b >= 128 else ord(chr(b).lower()) if chr(b).isalpha() else 32 for b in range(256))
#: Counted terms that a task holds before it passes them on.
MAX_HELD = 500_000


def collapse(docs: DataFrame) -> DataFrame:
    """(lang, digest, text, copies): each text of a language with its copies by source.

    Copies are counted by digest, so that a text is shuffled once, and only one copy from a task.
    """
    rows = docs.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    rows = rows.withColumn("digest", F.md5("text"))
    texts = rows.groupBy("lang", "digest").agg(F.first("text").alias("text"))
    copies = rows.groupBy("lang", "digest", "source").agg(F.count("*").alias("n"))
    copies = copies.groupBy("lang", "digest").agg(F.collect_list(F.struct("source", "n")).alias("copies"))
    return texts.join(copies, ["lang", "digest"])


def _count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    uses, docs = Counter(), Counter()

    def held() -> pd.DataFrame:
        out = pd.DataFrame([(*key, n, docs[key]) for key, n in uses.items()], columns=["lang", "source", "term", "count", "docs"])
        uses.clear()
        docs.clear()
        return out.assign(term=out["term"].map(bytes.decode))

    for batch in batches:
        for lang, text, copies in zip(batch["lang"], batch["text"], batch["copies"], strict=True):
            terms = Counter(text.encode().translate(LETTERS).split(b" "))
            del terms[b""]
            for own in copies:
                source, n = own["source"], own["n"]
                for term, times in terms.items():
                    key = lang, source, term
                    uses[key] += times * n
                    docs[key] += n
            if len(uses) > MAX_HELD:
                yield held()
    yield held()


def term_counts(collapsed: DataFrame, min_docs: int) -> DataFrame:
    """(lang, source, term, count, all): uses of each kept term by the source and by its language."""
    found = collapsed.mapInPandas(_count, "lang string, source string, term string, count long, docs long")
    # A task passes on one row for a term and source, so no term makes a large group.
    found = (found.repartition("lang", "term").groupBy("lang", "term", "source")
             .agg(F.sum("count").alias("count"), F.sum("docs").alias("docs")))
    term = Window.partitionBy("term", "lang")  # sorted by term first, which tells rows apart sooner
    found = found.select("lang", "source", "term", "count", F.sum("count").over(term).alias("all"), F.sum("docs").over(term).alias("docs"))
    return found.where(F.col("docs") >= min_docs).drop("docs")


def _share(count: Column, total: Column, size: Column) -> Column:
    """The share of a term, exact also where the product exceeds a long."""
    top = (count + 5).cast("decimal(20,0)") * F.lit(10**9).cast("decimal(10,0)")
    return F.when(size > 0, F.call_function("div", top, (total + 5 * size).cast("decimal(20,0)")) + 1).cast("long")


def divergence(docs: DataFrame, min_docs: int = 30, top: int = 50) -> DataFrame:
    """(lang, source, part, item, value, rank).

    Part ``pair`` has every other source of the language, the most different first;
    part ``term`` the ``top`` terms that the source uses more than its language does.
    """
    counts = materialize(term_counts(collapse(docs), min_docs))
    langs = (counts.select("lang", "term", "all").distinct()
             .groupBy("lang").agg(F.count("*").alias("size"), F.sum("all").alias("lang_total")))
    totals = counts.groupBy("lang", "source").agg(F.sum("count").alias("total"), F.count("*").alias("held"))
    names = docs.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("lang", "source")]).distinct()
    size, total = F.coalesce("size", F.lit(0)), F.coalesce("total", F.lit(0))
    groups = materialize(names.join(totals, ["lang", "source"], "left").join(langs, "lang", "left").select(
        "lang", "source", total.alias("total"), F.coalesce("held", F.lit(0)).alias("held"), size.alias("size"), "lang_total",
        F.coalesce(_share(F.lit(0), total, size), F.lit(0)).alias("none")))  # the share of a term it lacks
    shares = materialize(counts.join(groups, ["lang", "source"]).select(
        "lang", "source", "term", "none", _share(F.col("count"), F.col("total"), F.col("size")).alias("p"),
        _share(F.col("all"), F.col("lang_total"), F.col("size")).alias("q")))

    other = groups.select("lang", F.col("source").alias("item"), F.col("none").alias("item_none"), F.col("held").alias("item_held"))
    pairs = groups.join(other, "lang").where("source != item")
    # Terms of one source against the share that the other has of terms it lacks; equal shares are taken together.
    alone = (shares.groupBy("lang", "source", "p").agg(F.count("*").alias("n")).join(other, "lang").where("source != item")
             .groupBy("lang", "source", "item").agg(F.sum(F.col("n") * F.abs(F.col("p") - F.col("item_none"))).alias("alone")))
    back = alone.select("lang", F.col("item").alias("source"), F.col("source").alias("item"), F.col("alone").alias("back"))
    a, b = shares.drop("q"), shares.select("lang", "term", F.col("source").alias("item"), F.col("p").alias("r"), F.col("none").alias("item_none"))
    right = (F.abs(F.col("p") - F.col("r")) - F.abs(F.col("p") - F.col("item_none"))
             - F.abs(F.col("r") - F.col("none")) + F.abs(F.col("none") - F.col("item_none")))
    shared = a.join(b, ["lang", "term"]).where("source != item").groupBy("lang", "source", "item").agg(F.sum(right).alias("shared"))
    lacking = (F.col("size") - F.col("held") - F.col("item_held")) * F.abs(F.col("none") - F.col("item_none"))
    key = ["lang", "source", "item"]
    pairs = pairs.join(alone, key, "left").join(back, key, "left").join(shared, key, "left").select(
        *key, (lacking + sum(F.coalesce(c, F.lit(0)) for c in ("alone", "back", "shared"))).alias("value"))

    terms = shares.where("p > q").select("lang", "source", F.col("term").alias("item"), (F.col("p") - F.col("q")).alias("value"))
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))

    def part(name: str, rows: DataFrame) -> DataFrame:
        return rows.select("lang", "source", F.lit(name).alias("part"), "item", F.col("value").cast("long").alias("value"), rank.alias("rank"))

    return part("pair", pairs).union(part("term", terms).where(F.col("rank") <= top))


# DuckDB SQL for the same result at the default parameters, checked by the tests: every kept term for every source.
SOURCE_DIVERGENCE_SQL = r"""
WITH d AS (SELECT row_number() OVER () AS id, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
                  translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text FROM documents),
t AS (SELECT id, lang, source, unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM d),
kept AS (SELECT lang, term, count(*) AS n FROM t GROUP BY lang, term HAVING count(DISTINCT id) >= 30),
size AS (SELECT lang, count(*) AS v, sum(n) AS total FROM kept GROUP BY lang),
own AS (SELECT lang, source, term, count(*) AS n FROM t JOIN kept USING (lang, term) GROUP BY ALL),
groups AS (SELECT DISTINCT lang, source FROM d),
total AS (SELECT lang, source, coalesce(sum(n), 0) AS total FROM groups LEFT JOIN own USING (lang, source) GROUP BY ALL),
p AS (SELECT g.lang, g.source, k.term, coalesce(o.n, 0) AS n,
             1 + 1000000000::HUGEINT * (coalesce(o.n, 0) + 5) // (g.total + 5 * s.v)::HUGEINT AS p,
             1 + 1000000000::HUGEINT * (k.n + 5) // (s.total + 5 * s.v)::HUGEINT AS q
      FROM total g JOIN kept k USING (lang) JOIN size s USING (lang) LEFT JOIN own o USING (lang, source, term)),
pairs AS (SELECT a.lang, a.source, b.source AS item FROM groups a JOIN groups b ON a.lang = b.lang AND a.source <> b.source),
far AS (SELECT a.lang, a.source, b.source AS item, sum(abs(a.p - b.p)) AS value
        FROM p a JOIN p b ON a.lang = b.lang AND a.term = b.term AND a.source <> b.source GROUP BY ALL),
found AS (SELECT lang, source, 'pair' AS part, item, coalesce(value, 0)::BIGINT AS value FROM pairs LEFT JOIN far USING (lang, source, item)
          UNION ALL SELECT lang, source, 'term', term, (p - q)::BIGINT FROM p WHERE n > 0 AND p > q),
ranked AS (SELECT *, row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item)::INT AS rank FROM found)
SELECT * FROM ranked WHERE part = 'pair' OR rank <= 50
"""
