"""Boilerplate lines, quality grades, and the pipeline's stages on whole tables and odd rows."""

import os
from collections import Counter, defaultdict
from itertools import pairwise

import pytest

import corpus_pipeline
import plain
from amplicount.llm import boilerplate_lines, decontaminate, quality_grade, simhash

DOCS = "doc_id long, text string, source string, key string, line int"
WHITE = " \t\r\x0b\x0c"
NO_ID = 1 << 63
PASSAGE = " ".join(f"item{i}" for i in range(15))


def usual(places):
    """What most of the sites mostly have, of {site: [neighbours]}, or None."""
    def most(values):
        value, n = Counter(values).most_common(1)[0]
        return value if 2 * n > len(values) else None

    return most([most(own) for own in places.values()])


def without_boilerplate(docs, min_sites, article=10):
    """(doc_id, text, n_lines, n_removed) of each row, by counting the sites and neighbours of every line."""
    sites, before, after = defaultdict(set), defaultdict(lambda: defaultdict(list)), defaultdict(lambda: defaultdict(list))
    full = [["^", *(x.strip(WHITE) for x in (text or "").split("\n") if x.strip(WHITE)), "$"] for _, text, _ in docs]
    for (_, _, site), lines in zip(docs, full, strict=True):
        for a, line, b in zip(lines, lines[1:], lines[2:], strict=False):
            if site is not None:
                sites[line].add(site)
                before[line][site].append(a)
                after[line][site].append(b)
    common = {x for x, own in sites.items() if len(own) >= min_sites}
    left, right = ({x: usual(of[x]) for x in common} for of in (before, after))
    gone = {x for x in common if left[x] is None or right[x] is None}
    pairs = {(a, b) for lines in full for a, b in pairwise(lines) if {a, b} <= common and right[a] == b and left[b] == a}
    while more := {x for pair in pairs if gone & set(pair) for x in pair} - gone:
        gone |= more
    keeper = {}  # of lines in long blocks, the first document
    for (doc, *_), lines in zip(docs, full, strict=True):
        blocks = [[]]
        for a, x in pairwise(lines):
            if not (a in common and x in common and right[a] == x and left[x] == a):
                blocks.append([])
            blocks[-1].append(x)
        for x in {x for own in blocks if len(set(own)) >= article for x in own}:
            keeper[x] = min(keeper.get(x, NO_ID), NO_ID if doc is None else doc)
    for doc, text, _ in docs:
        lines = [] if text is None else text.split("\n")
        kept = [x for x in lines if x.strip(WHITE) not in gone or keeper.get(x.strip(WHITE)) == (NO_ID if doc is None else doc)]
        yield doc, None if text is None else "\n".join(kept), len(lines), len(lines) - len(kept)


@pytest.fixture(scope="module")
def odd(spark):
    """Rows made up for the test, with columns named like those of the operations."""
    own = "a text of its own that is long enough to stay"
    rows = [(i, f"{own} {i}\nshared line\n\n{own}", f"s{i}") for i in range(6)]
    rows += [(6, None, "s1"), (7, "", None), (8, "shared line", "s2"), (9, " \n\n ", "s3"), (None, f"{own}\nshared line", None)]
    rows += [rows[0], (11, "one site only\n" * 9 + own * 9, "s1"), (12, "word " * 100_000 + "\nshared line", "s1")]
    return spark.createDataFrame([(*r, "clash", 1) for r in rows], DOCS).repartition(3)


def test_boilerplate_lines(spark, odd, sf001):
    for docs, min_sites in ((odd, 4), (spark.read.parquet(f"{sf001}/documents.parquet"), 3)):
        rows = [tuple(r) for r in docs.select("doc_id", "text", "source").collect()]
        out = boilerplate_lines.remove_boilerplate(docs, min_sites)
        got = Counter(tuple(r) for r in out.select("row.doc_id", "text", "n_lines", "n_removed").collect())
        assert got == Counter(without_boilerplate(rows, min_sites))
        assert any(r[3] for r in got)
    assert boilerplate_lines.remove_boilerplate(odd.limit(0)).count() == 0


def test_notices_go_and_copies_stay(spark):
    notice = "All rights reserved by the owner of this page.\nNo part may be copied.\nAsk first.\nThank you."
    story = [f"line {i} of a story that many sites have" for i in range(6)]
    rows = [(i, f"page {i}\n{notice}", f"s{i}") for i in range(12)]  # most of each page is the notice
    rows += [(20 + i, "\n".join(story), f"s{i}") for i in range(12)]
    rows += [(40, "\n".join([*story[:3], "changed", *story[4:]]), "s1"), (41, notice, "s2")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = {r.doc_id: (r.text, r.n_removed) for r in boilerplate_lines.remove_boilerplate(docs).select("row.doc_id", "text", "n_removed").collect()}
    assert got == {d: (f"page {d}", 4) if d < 20 else (t, 0) for d, t, _ in rows} | {41: ("", 4)}


def test_an_article_in_many_frames_stays_once(spark):
    story = [f"line {i} of a story that many sites have" for i in range(30)]
    rows = [(i, "\r\n".join(["Share this page", f"{i} above", "", *story, f"{i} below"]), f"s{i}") for i in range(12)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(4)
    got = {r.doc_id: r.text for r in boilerplate_lines.remove_boilerplate(docs).select("row.doc_id", "text").collect()}
    assert got == {i: "\n".join([f"{i} above\r", "\r", *[f"{x}\r" for x in story if i == 0], f"{i} below"]) for i in range(12)}


def test_grades_of_held_out_documents(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.1/documents.parquet")
    grades = quality_grade.graded(spark.read.parquet(f"{data_root}/sf0.1/labels.parquet"))
    model = quality_grade.fit(docs, grades.where("doc_id % 2 = 0"))
    assert (model.thresholds[1:] >= model.thresholds[:-1]).all()
    out = quality_grade.grade_documents(docs, model).select("row.doc_id", "graded.kept")
    rows = out.join(grades.where("doc_id % 2 = 1"), "doc_id").collect()
    kept = {g: sum(r.kept for r in rows if r.grade == g) / sum(r.grade == g for r in rows) for g in (0, 1, 2)}
    assert kept[2] >= 0.98 and kept[0] <= 0.2 and kept[1] <= 0.3, kept


def test_grades_of_odd_rows(spark, odd):
    none = spark.createDataFrame([], "doc_id long, grade int")
    out = quality_grade.grade_documents(odd, quality_grade.fit(odd, none)).select("row.*", "graded.kept")
    assert out.columns == [*odd.columns, "kept"]
    assert [r.kept for r in out.collect()] == [True] * odd.count()


def test_benchmark_passages_are_cut(spark):
    clean = " ".join(f"own{i}" for i in range(500))
    docs = spark.createDataFrame([(1, clean), (2, f"{clean}. {PASSAGE.upper()}! {clean}"), (3, f"few words {PASSAGE}"), (4, None), (5, "")],
                                 "doc_id long, text string")
    items = spark.createDataFrame([(1, PASSAGE), (2, None), (None, PASSAGE), (None, None)], "item_id long, text string")
    found = decontaminate.judged(decontaminate.find_passages(docs, items)).select("row.doc_id", "items", "n_items").collect()
    assert {r.doc_id: (r.items, r.n_items) for r in found} == {i: ([-1, 1], 2) if i in (2, 3) else ([], 0) for i in range(1, 6)}
    got = {r.doc_id: r.text for r in decontaminate.remove_passages(docs, items).collect()}
    assert got == {1: clean, 2: f"{clean}. ! {clean}", 4: None, 5: ""}


def test_first_of_near_duplicates_stays(spark, odd):
    rows = [tuple(r) for r in odd.select("doc_id", "text").where("doc_id is not null").collect()]
    first = {root for _, root in plain.near_groups(rows).values()}
    got = simhash.keep_first(odd.where("doc_id is not null"))
    assert got.columns == odd.columns
    assert sorted(r.doc_id for r in got.collect()) == sorted(first)


def test_pipeline(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    packed = corpus_pipeline.run(spark, sf001).collect()
    assert {r.doc_id for r in packed} < {r.doc_id for r in docs.select("doc_id").collect()}
    used = defaultdict(list)
    for r in packed:
        used[r.sequence_id].append((r.offset, r.length))
    for places in used.values():
        places.sort()
        assert [a for a, _ in places] == [sum(n for _, n in places[:i]) for i in range(len(places))]
        assert sum(n for _, n in places) <= 4096
