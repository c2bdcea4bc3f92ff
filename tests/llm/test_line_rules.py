"""Which lines go, and which documents are kept."""

import pytest

from amplicount.llm.line_rules import LineRules, clean_lines, failing_rule

# Made-up lines of web pages.
PROSE = ["The river rose by two metres during the night, and the bridge was closed.",
         "By morning most of the water had gone, but the road stayed under mud.",
         "Nobody was hurt."]
MENU = ["Home", "About us", "Our services", "", "News", "Cart", "Contact"]


@pytest.mark.parametrize("line, rule", [
    (PROSE[0], None), ("Home | News | Sport | Weather", "navigation"), ("$$$ WIN!! ### NOW!! %%%", "punctuation"),
    ("BUY THIS NOW OR NEVER", "punctuation"), ("go go go go go go go go go", "boilerplate"),
    ("Copyright 2021 Example Ltd", "boilerplate"), ("© 2019 Beispiel GmbH. Alle Rechte vorbehalten", "boilerplate"),
    ("She held the copyright of both books.", None)])
def test_rule_of_a_line(line, rule):
    assert failing_rule(line.encode(), LineRules()) == rule


def test_verdicts_and_texts(spark):
    four = MENU[:2] + ["News", "Cart"]
    wrapped = ["河水在夜里上涨了两米。", "桥被封闭了。"] * 3
    listed = ["- two eggs", "- flour", "- sugar", "- butter", "- some salt", "- milk"]
    texts = {
        "menu": (MENU + PROSE, True, [""] + PROSE),
        "mostly menu": (MENU * 5 + PROSE[:1] + ["He left."], False, None),
        "short list of names": (four + PROSE, True, four + PROSE),
        "ingredients": (listed + PROSE, True, listed + PROSE),
        "Chinese sentences": (wrapped + PROSE, True, wrapped + PROSE),
        "notice": (PROSE + ["Follow us on every channel"], True, PROSE),
        "too short": (PROSE[2:], False, PROSE[2:]),
        "empty": ([""], False, [""]),
    }
    docs = spark.createDataFrame([(k, "\n".join(v[0])) for k, v in texts.items()] + [("null", None)], "doc_id string, text string")
    got = {r.row.doc_id: r for r in clean_lines(docs).collect()}
    assert not got["null"].kept and got["null"].text == ""
    for name, (_, kept, text) in texts.items():
        assert got[name].kept == kept, name
        assert text is None or got[name].text == "\n".join(text), name
