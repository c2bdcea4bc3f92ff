"""Clean documents line by line, then judge what is left.

Each line is tried against rules of punctuation, navigation and boilerplate;
lines that fail go. So do menus: runs of short lines that begin like a title and end
without a mark. A document that loses too much of its text this way is
rejected, as is one that is too short or repeats itself (see ``base_failed``).

A null text has no lines and words and is rejected as too short. Equal texts
get equal verdicts. Blank lines neither fail nor count.
"""

from __future__ import annotations

import operator
import re
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from amplicount.llm.common import wrapped

_SYMBOLS = b"#*$%&|<>"
_MARKED = re.compile(rb"(?:[#*$%&|<>]{2}|!!|\?\?)\S*")
_SEPARATORS = {b"|", b">", b"<", b"\xc2\xbb", b"\xe2\x80\xba", b"\xc2\xb7", b"-", b"/"}
#: Phrases of notices that sites put round their texts.
BOILERPLATE = re.compile(
    rb"all rights reserved|terms of (use|service)|privacy policy|cookie policy|accept cookies|"
    rb"enable javascript|skip to (main )?content|click here|sign up for our newsletter|lorem ipsum|"
    rb"copyright (\xc2\xa9 ?)?(19|20)\d\d|\xc2\xa9 ?(19|20)\d\d|powered by wordpress|follow us on|share (this )?on (facebook|twitter)|"
    rb"back to top|subscribe to our|todos los derechos reservados|pol\xc3\xadtica de privacidad|tous droits r\xc3\xa9serv\xc3\xa9s|"
    rb"politique de confidentialit\xc3\xa9|alle rechte vorbehalten|datenschutzerkl\xc3\xa4rung", re.IGNORECASE)
#: A menu's entry: a capital or a letter beyond ASCII first, no mark that ends a sentence or clause last.
_ENTRY = re.compile(rb"[A-Z\xc3-\xf4].*(?<![.!?:;,])(?<!\xe3\x80[\x81\x82])(?<!\xef\xbc[\x81\x8c\x9a\x9b\x9f])", re.DOTALL)


@dataclass(frozen=True)
class LineRules:
    """Limits of the rules; shares are of a line's words, or of a document's characters."""

    max_symbol_words: float = 0.3    # words with symbols or doubled marks
    max_separators: float = 0.2      # words that are separators, as between navigation links
    max_stutter: float = 0.5         # words that the next one repeats, in lines of 8 words and more
    max_capitals: float = 0.6        # capitals among characters, in lines of 4 words and more
    notice_words: int = 30           # longer lines aren't searched for notices
    menu_lines: int = 5              # entries in a row that make a menu
    entry_words: int = 4
    entry_bytes: int = 40
    min_kept: float = 0.5            # characters that a document must keep
    min_words: int = 20
    max_repeated: float = 0.3        # words in repeated windows of 8 words


def failing_rule(line: bytes, rules: LineRules) -> str | None:
    """The rule that a line with words fails, if any."""
    words = line.split()
    n = len(words)
    if n >= 3 and sum(w in _SEPARATORS for w in words[1:]) > rules.max_separators * n:  # the first may begin a list's item
        return "navigation"
    marks = len(line) - len(line.translate(None, _SYMBOLS + b"!?"))
    if marks > 2 * rules.max_symbol_words * n and len(_MARKED.findall(line)) > rules.max_symbol_words * n:
        return "punctuation"
    if n >= 4 and len(line) - len(line.translate(None, bytes(range(65, 91)))) > rules.max_capitals * len(line):
        return "punctuation"
    if n >= 8 and sum(map(operator.eq, words, words[1:])) > rules.max_stutter * n:
        return "boilerplate"
    return "boilerplate" if n <= rules.notice_words and BOILERPLATE.search(line) else None


def menu_lines(lines: list[bytes], rules: LineRules) -> set[int]:
    """Places of the lines that belong to menus. Blank lines between entries don't end a menu."""
    found: set[int] = set()
    run: list[int] = []
    for i, line in enumerate([*lines, b"."]):
        bare = line.strip()
        if not bare:
            continue
        if len(bare) <= rules.entry_bytes and _ENTRY.fullmatch(bare) and len(bare.split()) <= rules.entry_words:
            run.append(i)
            continue
        if len(run) >= rules.menu_lines:
            found.update(run)
        run = []
    return found


def repeated_words(words: list[bytes], size: int = 8) -> int:
    """Words inside windows of ``size`` words that occur twice or more."""
    names: dict[bytes, int] = {}
    ids = np.fromiter((names.setdefault(w, len(names)) for w in words), np.int64, len(words))
    width, many = 1, None
    while width < size and len(ids) > width:
        # Pairs of windows give windows of twice the width, under new numbers.
        pairs = ids[:-width] * (len(words) + 1) + ids[width:]
        values, ids, many = np.unique(pairs, return_inverse=True, return_counts=True)
        width *= 2
        if len(values) == len(pairs):
            return 0  # none repeats, so no longer one does
    if many is None or width < size:
        return 0
    inside = np.zeros(len(words) + 1, np.int64)
    starts = np.flatnonzero(many[ids] > 1)
    np.add.at(inside, starts, 1)
    np.add.at(inside, starts + size, -1)
    return int((np.cumsum(inside) > 0).sum())


def judge(text: str | None, rules: LineRules) -> tuple:
    """All figures of a document, its verdict and its cleaned text."""
    raw = (text or "").encode("utf-8", "replace")
    words = raw.split()
    n, chars = len(words), len(text or "") - len(raw) + len(raw.translate(None, b" \t\n\v\f\r"))
    seen: set[bytes] = set()
    again, kept, total, left = 0, [], 0, 0
    lines = raw.split(b"\n")
    menus = menu_lines(lines, rules)
    for i, line in enumerate(lines):
        if not line.split():
            kept.append(line)
            continue
        again += line in seen
        seen.add(line)
        total += len(line)
        if i not in menus and failing_rule(line, rules) is None:
            kept.append(line)
            left += len(line)
    repeats = repeated_words(words)
    failed = n < rules.min_words or 100 * repeats > round(100 * rules.max_repeated) * n
    good = not failed and left >= rules.min_kept * total
    symbols = len(raw) - len(raw.translate(None, _SYMBOLS))
    return n, chars, symbols, again, repeats, failed, good, b"\n".join(kept).decode()


def clean_lines(docs: DataFrame, rules: LineRules = LineRules()) -> DataFrame:
    """Rows of ``docs`` under ``row``, with figures, verdict and cleaned ``text``."""
    names = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean, kept boolean, text string"

    @F.pandas_udf(names)
    def run(text: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([judge(t, rules) for t in text], columns=[x.split()[0] for x in names.split(", ")])

    return wrapped(docs, judged=run(docs["text"])).select("row", "judged.*")
