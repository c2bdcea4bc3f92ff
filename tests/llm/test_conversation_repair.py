"""Conversation repair against a plain search for the cheapest edits."""

import hashlib
import heapq
import random

from amplicount.llm import conversation_repair

MESSAGES = "conv_id long, turn long, role string, text string, audit string"
FITS = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("u", "a"): "a", ("a", "u"): "u"}


def cheapest(messages):
    """(cost, edits, lines) of a conversation of (role, text, fault), by trying the cheapest way on first."""
    ways, seen = [(0, "", 0, "", ())], set()
    while ways:
        cost, edits, at, last, lines = heapq.heappop(ways)
        if at == len(messages) and last in ("", "a"):
            return cost, edits, lines
        if (at, last) in seen:
            continue
        seen.add((at, last))
        role = "assistant" if last == "u" else "user"
        heapq.heappush(ways, (cost + 3, edits + "I", at, role[0], (*lines, f"{role}:")))
        if at < len(messages):
            own, text, fault = messages[at]
            heapq.heappush(ways, (cost + 4, edits + "D", at + 1, last, lines))
            if fault in ("", "truncated"):
                more = 3 * bool(fault)
                heapq.heappush(ways, (cost + 3 + more, edits + "R", at + 1, role[0], (*lines, f"{role}:{text}")))
                if (last, own[:1]) in FITS:
                    heapq.heappush(ways, (cost + more, edits + "K", at + 1, own[:1], (*lines, f"{own}:{text}")))


def reported(own):
    """The report on one conversation of (turn, role, text)."""
    own = sorted(((t, r or "", x or "") for t, r, x in own), key=lambda m: (m[0] is not None, m[0] or 0, m[1], m[2]))
    messages, seen = [], set()
    for _, role, text in own:
        end = text.rstrip(conversation_repair.WHITE_SPACE)[-1:]
        fault = "blank" if not end else "duplicate" if (role, text) in seen else "" if end in ".!?" else "truncated"
        seen.add((role, text))
        messages.append((role, text, fault))
    turns = {t for t, _, _ in own if t is not None}
    gaps = max(turns) - min(turns) + 1 - len(turns) if turns else 0
    faults = [f for _, _, f in messages]
    illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(messages, messages[1:]))
    cost, edits, lines = cheapest(messages)
    return (gaps, *map(faults.count, ("blank", "duplicate", "truncated")), illegal, cost, edits,
            hashlib.sha256("\n".join(lines).encode()).hexdigest())


def test_edits_are_the_cheapest(spark):
    # Made-up turns with all kinds of faults, nulls, repeated rows and ids beyond a double's precision.
    pick = random.Random(7).choice
    base, convs = 1 << 60, {}
    for conv in [None, *range(base, base + 600)]:
        size = pick(range(12)) if conv != base else 3000
        convs[conv] = [(pick([*range(9), None]), pick(["system", "user", "user", "assistant", "assistant", "tool", None]),
                        pick(["Yes.", "No!", "why", "and \n", " \t", "", None, "Well?  "])) for _ in range(size)]
    rows = [(conv, *m, "clash") for conv, own in convs.items() for m in own]
    docs = spark.createDataFrame(rows, MESSAGES).repartition(5)
    names = spark.createDataFrame([(c,) for c in convs], "conv_id long")
    got = {r[0]: tuple(r[1:]) for r in conversation_repair.report(docs, names).collect()}
    assert got == {conv: reported(own) for conv, own in convs.items()}


def test_no_conversations(spark):
    assert conversation_repair.report(spark.createDataFrame([], MESSAGES)).count() == 0


def test_repaired_messages(spark):
    # Made-up turns: a question asked twice, and an answer given by the wrong role.
    rows = [(1, 0, "user", "What?", ""), (1, 1, "user", "What?", ""), (1, 2, "user", "That.", "")]
    docs = spark.createDataFrame(rows, MESSAGES)
    got = conversation_repair.repair(docs, conversation_repair.audit(docs)).collect()
    assert [tuple(r) for r in got] == [(1, 0, "user", "What?"), (1, 1, "assistant", "That.")]
