"""Verdicts that are mined from the pages of given rules."""

import time

from amplicount.llm.url_rules import UrlRule, judge_urls

RULES = [UrlRule("good.org", "/", "allow"), UrlRule("bad.org", "/", "block")]


def verdicts(spark, urls):
    pages = spark.createDataFrame([(i, u, "clash") for i, u in enumerate(urls)], "page_id long, url string, host string")
    return {r.url: r.verdict for r in judge_urls(pages, RULES).select("row.url", "verdict").collect()}


def test_mined_verdicts(spark):
    # Made-up addresses: "casino" goes with blocked pages, "news" with both kinds.
    given = [f"http://bad.org/casino/page{i}" for i in range(50)] + [f"http://good.org/news/page{i}" for i in range(50)]
    given += [f"http://bad.org/news/casino-{i}" for i in range(30)]
    got = verdicts(spark, [*given, "http://other.net/casino/x", "http://other.net/news/x", "http://else.net/", None, "no address"])
    assert [got[u] for u in ("http://other.net/casino/x", "http://other.net/news/x", "http://else.net/", None, "no address")] == [
        "block", "allow", "allow", "allow", "allow"]


def test_long_shared_addresses(spark):
    slug = "-".join(f"word{chr(97 + i)}" for i in range(26)) + "-and-even-more-of-them"
    started = time.monotonic()
    got = verdicts(spark, [f"http://bad.org/{slug}/{i}" for i in range(300)] + ["http://good.org/a", "http://other.net/wordc"])
    assert got["http://other.net/wordc"] == "block"  # any of the shared words stands for all
    assert time.monotonic() - started < 60
