"""Allow or block page addresses, by given rules and by rules mined from them.

A given rule names a host and the beginning of a path; it fits the host and all
its subdomains, and the longest fitting rule decides. For the other pages,
FP-growth mines which combinations of address tokens go with which verdict,
from the pages that the given rules decide. Tokens that occur in exactly the same of these
pages count as one, which any of them stands for; else a long address that
many pages share would give a rule for each subset of its words. Rules with enough support and
confidence are matched through an inverted index from token to rule; the most
confident one that a page's tokens hold decides. Without any, a page is allowed.

A null address, or one without ``://``, has an empty host and path and no tokens.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from amplicount.llm.common import wrapped
from amplicount.operators.joins import small_side
from amplicount.session import materialize


@dataclass(frozen=True)
class UrlRule:
    """A verdict for a host and its subdomains, under the beginning of a path."""

    host: str
    path: str
    verdict: str


def host_and_path(url: Column) -> tuple[Column, Column]:
    rest = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1), F.lit(""))
    host = F.regexp_extract(rest, "^[^/?#]*", 0)
    lower = F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return lower, F.regexp_extract(rest, "(?s)^[^/?#]*([^?#]*)", 1)


def tokens(host: Column, path: Column) -> Column:
    """Host labels, and path pieces without their numbers."""
    labels = F.transform(F.split(host, r"\."), lambda x: F.concat(F.lit("host:"), x))
    pieces = F.transform(F.split(F.regexp_replace(path, "[0-9]+", "0"), "[/._-]+"), lambda x: F.concat(F.lit("path:"), x))
    return F.array_sort(F.array_distinct(F.filter(F.concat(labels, pieces), lambda x: ~x.endswith(":"))))


def _given(pages: DataFrame, rules: list[UrlRule]) -> DataFrame:
    """Adds ``rule`` and ``given``, of the longest fitting rule, to host and path."""
    fitting = [F.when(((F.col("host") == r.host) | F.endswith("host", F.lit("." + r.host))) & F.startswith("path", F.lit(r.path)),
                      F.struct(F.lit(len(r.host + r.path)).alias("size"), F.lit(len(r.host)).alias("host_size"),
                               F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("given"))) for r in rules]
    best = F.array_max(F.array_compact(F.array(*fitting))) if rules else F.lit(None).cast("struct<rule:string,given:string>")
    return pages.withColumn("best", best).select("*", "best.rule", "best.given").drop("best")


def items_of(sets: DataFrame) -> DataFrame:
    """(token, item): tokens of the same sets have one item, the first of them."""
    held = sets.select(F.xxhash64("tokens", "given").alias("set"), F.explode("tokens").alias("token"))
    # Two sums of different hashes tell which sets a token is in, without listing them.
    where = [F.sum(F.xxhash64(F.lit(i), "set").cast("decimal(38,0)")).alias(f"h{i}") for i in range(2)]
    alike = held.groupBy("token").agg(F.count("*").alias("n"), *where)
    first = alike.groupBy("n", "h0", "h1").agg(F.min("token").alias("item"))
    return alike.join(first, ["n", "h0", "h1"]).select("token", "item")


def _as_items(sets: DataFrame, items: DataFrame) -> DataFrame:
    """(set_id, items) of sets of tokens, without tokens that no decided page has."""
    held = sets.select("set_id", F.explode("tokens").alias("token")).join(small_side(items, 100_000), "token")
    return held.groupBy("set_id").agg(F.collect_set("item").alias("items"))


def mined_rules(decided: DataFrame, min_support: float, min_confidence: float) -> DataFrame:
    """(rule_id, antecedent, verdict, confidence) from sets of items with their verdicts."""
    baskets = decided.select(F.array_append("items", F.concat(F.lit("verdict:"), "given")).alias("items"))
    model = FPGrowth(minSupport=min_support, minConfidence=min_confidence).fit(baskets)
    found = model.associationRules.where(F.startswith(F.col("consequent")[0], F.lit("verdict:")))
    found = found.where(~F.exists("antecedent", lambda x: F.startswith(x, F.lit("verdict:"))))
    return found.select(F.xxhash64("antecedent", "consequent").alias("rule_id"), "antecedent",
                        F.substring(F.col("consequent")[0], 9, 100).alias("verdict"), "confidence", "support")


def judge_urls(pages: DataFrame, rules: list[UrlRule], url: str = "url", default: str = "allow",
               min_support: float = 0.01, min_confidence: float = 0.9) -> DataFrame:
    """Rows of ``pages`` under ``row``, with host, path, rule and verdict."""
    host, path = host_and_path(F.col(url))
    own = wrapped(pages.select("*"), host=host, path=path)
    own = _given(own, rules).withColumn("tokens", tokens(F.col("host"), F.col("path")))
    # Equal sets of tokens are judged once, however many pages have them.
    sets = materialize(own.groupBy("tokens", "given").count())
    open_sets = sets.where("given is null and size(tokens) > 0").select("tokens", F.xxhash64("tokens").alias("set_id"))
    known = sets.where("given is not null").withColumn("set_id", F.xxhash64("tokens", "given"))
    if known.isEmpty():
        return own.select("row", "host", "path", "rule", F.coalesce("given", F.lit(default)).alias("verdict"))
    items = materialize(items_of(known))
    # A row for each page again, as support and confidence count pages.
    decided = known.join(_as_items(known, items), "set_id").select("given", "items", F.explode(F.expr("sequence(1, count)")))
    mined = materialize(mined_rules(decided, min_support, min_confidence))
    index = mined.select("rule_id", F.size("antecedent").alias("size"), "verdict", "confidence", F.explode("antecedent").alias("item"))
    held = _as_items(open_sets, items).select("set_id", F.explode("items").alias("item")).join(small_side(index, 100_000), "item")
    hit = held.groupBy("set_id", "rule_id", "size", "verdict", "confidence").count().where("count = size")
    best = hit.groupBy("set_id").agg(F.max(F.struct("confidence", "size", "verdict")).alias("best"))
    judged = open_sets.join(best, "set_id").select("tokens", F.col("best.verdict").alias("mined"))
    out = own.join(small_side(judged, 100_000), "tokens", "left")
    return out.select("row", "host", "path", "rule", F.coalesce("given", "mined", F.lit(default)).alias("verdict"))
