"""Where a pattern matches in a text, as plain column expressions.

Positions count code points from 0, ends are exclusive. Patterns must not match
the empty string. They are written so that matching takes time in proportion
to the text: possessive repeats, and starts only where a run begins.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def matches(text: Column, pattern: str, before: int = 30, after: int = 10) -> Column:
    """Leftmost non-overlapping matches: array of (start, end, match, before, after)."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    between = F.split(text, pattern, -1)
    parts = F.transform(found, lambda m, i: F.struct(
        m.alias("match"), F.get(between, i).alias("gap"), F.get(between, i + 1).alias("next")))
    return placed(parts, before, after)


def placed(parts: Column, before: int, after: int) -> Column:
    """Matches with the text between them, given their positions."""
    empty = F.array().cast("array<struct<start:long,end:long,match:string,before:string,after:string>>")
    start = F.struct(F.lit(0).cast("long").alias("at"), empty.alias("out"))

    def step(acc: Column, p: Column) -> Column:
        a = acc["at"] + F.length(p["gap"])
        b = a + F.length(p["match"])
        one = F.struct(a.alias("start"), b.alias("end"), p["match"].alias("match"),
                       F.right(p["gap"], F.lit(before)).alias("before"), F.left(p["next"], F.lit(after)).alias("after"))
        return F.struct(b.alias("at"), F.array_append(acc["out"], one).alias("out"))

    return F.aggregate(parts, start, step, lambda acc: acc["out"])


def digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def labelled(kinds: dict[str, Column]) -> Column:
    """All kinds' spans in one array of (start, kind, end), in order of start, then of the kinds."""
    def of(k: int, spans: Column) -> Column:
        return F.transform(spans, lambda s: F.struct(s["start"].alias("start"), F.lit(k).alias("kind"), s["end"].alias("end")))

    return F.array_sort(F.concat(*[of(k, spans) for k, spans in enumerate(kinds.values())]))


def joined(spans: Column, names: list[str]) -> Column:
    """``kind:start:end`` of each span, comma-joined."""
    names_col = F.array(*map(F.lit, names))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(names_col, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")
