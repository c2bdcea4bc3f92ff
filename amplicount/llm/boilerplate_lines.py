"""Remove lines that repeat across many distinct sites.

Per hash of a line, a HyperLogLog sketch holds the sites where it occurs;
sketches merge by aggregation. Where the estimate is too close to the limit to
decide, the distinct sites are counted exactly. A line on at least
``min_sites`` sites is boilerplate and goes from every document, however much
of the document that is, unless it belongs to a document that was copied whole.
Copies are for near-duplicate removal to judge.

Lines of a copied document have the same neighbours on most of their sites, from
the document's start to its end. A notice, of one line or many, has other text
before or after it from page to page; the lines that travel with the one at its
edge go too. A block of ``article`` lines or more that looks like a notice may be an article which
each site puts in a frame of its own. It stays in the document with the smallest id
and goes from the others, so nothing is lost.

A line is what stands between newlines, without white space at its ends; blank lines are neither counted nor
removed, and are no neighbours. A null text stays null and an empty one empty. Rows without a site
don't count towards the spread but are cleaned. Repeated rows are each cleaned.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from amplicount.llm.common import row_key, sortable_id, wrapped
from amplicount.operators.joins import small_side
from amplicount.session import materialize

#: Sketches of 2**12 registers have a standard error of 1.6 %.
LOG_REGISTERS = 12
ERROR = 1.04 / 2 ** (LOG_REGISTERS / 2)
#: Hashes up to this number (a few MB) may be broadcast; more are shuffled.
MAX_SENT = 200_000


def _line_list(text: str) -> Column:
    return F.split(F.col(text), "\n", -1)


def _bare(line: Column) -> Column:
    return F.btrim(line, F.lit(" \t\r\x0b\x0c"))


def boilerplate(lines: DataFrame, min_sites: int) -> DataFrame:
    """Hashes of the lines that occur on at least ``min_sites`` sites; needs line, site."""
    spread = lines.groupBy("line").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("site", LOG_REGISTERS)).alias("sites"))
    low, high = min_sites * (1 - 4 * ERROR) - 0.5, min_sites * (1 + 4 * ERROR) + 0.5
    spread = materialize(spread.where(F.col("sites") >= low))
    near = spread.where(F.col("sites") < high).select("line")
    exact = (lines.join(small_side(near, MAX_SENT), "line").select("line", "site").distinct()
             .groupBy("line").agg(F.count("site").alias("sites")))
    return spread.where(F.col("sites") >= high).union(exact.where(F.col("sites") >= min_sites)).select("line")


def _usual(hits: DataFrame, side: str) -> DataFrame:
    """Per line, the neighbour on one side that it has on most of its sites, or null.

    A site counts for the neighbour that most of the line's places there have.
    """
    def most(of: DataFrame, *by: str) -> DataFrame:
        top = F.max(F.when(F.col(side).isNotNull(), F.struct("n", side)))
        return (of.groupBy(*by).agg(F.sum("n").alias("all"), top.alias("top"))
                .select(*by, F.when(2 * F.col("top.n") > F.col("all"), F.col(f"top.{side}")).alias(side)))

    places = hits.where("site is not null").groupBy("line", "site", side).agg(F.count("*").alias("n"))
    return most(most(places, "line", "site").groupBy("line", side).agg(F.count("*").alias("n")), "line")


def notices(hits: DataFrame, article: int) -> DataFrame:
    """The lines that don't belong to copied documents, and the key of the document that keeps them, if any.

    Needs id, key, site, at, line, before, after.
    """
    usual = materialize(_usual(hits, "before").join(_usual(hits, "after"), "line")
                        .select("line", F.col("before").alias("left"), F.col("after").alias("right")))
    rows = hits.select("id", "key", "at", "line").distinct().join(small_side(usual, MAX_SENT), "line")
    doc = Window.partitionBy("key").orderBy("at")
    last = lambda c: F.lag(c).over(doc)
    tied = (last("at") == F.col("at") - 1) & (last("line") == F.col("left")) & (last("right") == F.col("line"))
    rows = rows.withColumn("first", F.when(tied, 0).otherwise(1)).withColumn("block", F.sum("first").over(doc))
    blocks = rows.groupBy("key", "block").agg(
        F.max(F.col("left").isNull() | F.col("right").isNull()).alias("edge"), F.collect_set("line").alias("lines"), F.first("id").alias("id"))
    found = blocks.select("id", "key", "edge", (F.size("lines") >= article).alias("long"), F.explode("lines").alias("line"))
    keeper = F.min(F.when(F.col("long"), F.struct("id", "key")))["key"]
    return found.groupBy("line").agg(F.max("edge").alias("edge"), keeper.alias("keeper")).where("edge").drop("edge")


def remove_boilerplate(docs: DataFrame, min_sites: int = 10, site: str = "source", text: str = "text",
                       article: int = 10) -> DataFrame:
    """Rows of ``docs`` under ``row``, with the cleaned ``text``, ``n_lines`` and ``n_removed``."""
    full = F.filter(_line_list(text), lambda l: _bare(l) != "")
    own = docs.select(sortable_id().alias("id"), row_key(text=text).alias("key"), F.col(site).alias("site"),
                      F.transform(full, lambda l: F.xxhash64(_bare(l))).alias("lines"))
    beside = lambda at: F.coalesce(F.when(at >= 0, F.get("lines", at)), F.lit(0))  # 0: the document's start or end
    each = F.transform("lines", lambda l, i: F.struct(
        i.alias("at"), l.alias("line"), beside(i - 1).alias("before"), beside(i + 1).alias("after")))
    lines = materialize(own.select("id", "key", "site", F.inline(each)))
    found = materialize(boilerplate(lines, min_sites))
    hits = materialize(lines.join(small_side(found, MAX_SENT), "line"))
    gone = (hits.join(small_side(materialize(notices(hits, article)), MAX_SENT), "line")
            .where(~F.col("key").eqNullSafe(F.col("keeper"))).groupBy("key").agg(F.collect_set("line").alias("gone")))
    kept = F.filter("lines", lambda l: ~F.array_contains("gone", F.xxhash64(_bare(l))) | (_bare(l) == ""))
    rows = wrapped(docs, key=row_key(text=text), old=F.col(text)).join(gone, "key", "left")
    rows = rows.withColumn("lines", F.split("old", "\n", -1))
    rows = rows.select("row", "old", "lines", F.when(F.col("gone").isNull(), F.col("lines")).otherwise(kept).alias("kept"))
    count = lambda c: F.when(F.col("old").isNull(), 0).otherwise(F.size(c)).cast("long")
    return rows.select("row", F.array_join("kept", "\n").alias("text"), count("lines").alias("n_lines"),
                       (count("lines") - count("kept")).alias("n_removed"))
