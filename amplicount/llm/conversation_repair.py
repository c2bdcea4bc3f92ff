"""Audit and repair the structure of conversations with the cheapest edits.

A sound conversation has an optional system message, then turns of user and
assistant, or nothing. Its messages are taken by turn (null first), then by role and text.
A message is faulty if it is blank, repeats an earlier one of the conversation
(same role and text), or ends without an end mark. Edits, with their cost:

* Keep a message that fits: 0.
* Rerole it to user or assistant: 3.
* Delete it: 4. Blank and repeated messages must go.
* Insert an empty message of user or assistant: 3.

A truncated message that stays costs 3 more. Of equally cheap ways, the one whose
initials come first in ASCII order is taken.

What the cheapest edits are depends on the faults and roles alone. They are written as one sign a
message, and the conversations' signs are sorted from their ends. So they form an
automaton with shared endings: each of its nodes, which stands for an ending, is worked out
once for each state of the grammar, and all conversations that end alike start from it.
Only the nodes of the present ending are held.

No conversation is gathered in memory: messages are sorted and streamed, and only the
signs of one conversation are held, a byte a message. Null roles and texts are read
as empty. Messages without a conv_id form one conversation. A conversation
without messages has no faults and no edits.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from amplicount.session import materialize

WHITE_SPACE = " \t\n\x0b\f\r"
FIGURES = ["gaps", "blank", "duplicate", "truncated", "illegal"]
SOUND = {"su", "ua", "au"}
#: States of the grammar: at the start, and after a message of system, user or assistant.
START, SYSTEM, USER, ASSISTANT = range(4)
KEPT = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
#: The state after the one message, of user or assistant, that may be put next.
NEXT = [USER, USER, ASSISTANT, USER]
ROLE = {USER: "user", ASSISTANT: "assistant"}
#: Costs and first edits, by state, where no messages are left.
END = (0, 6, 3, 0), ".II."
ORDER = ["turn", "role", "beginning", "digest"]

Node = tuple[tuple[int, ...], str]


def _messages(rows: DataFrame) -> DataFrame:
    text = F.coalesce("text", F.lit(""))
    return rows.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), text.alias("text"),
                       F.substring(text, 1, 64).alias("beginning"), F.md5(text).alias("digest"))


def _signs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """(conv_id, figures..., signs) of each conversation, from its sorted messages."""
    rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns), strict=True))
    for conv, own in groupby(rows, key=lambda row: row[0]):
        first = last = None
        turns, before, illegal, signs = 0, None, 0, bytearray()
        faults = dict.fromkeys(("blank", "duplicate", "truncated", ""), 0)
        for _, turn, initial, fault in own:
            if fault is None:  # names the conversation only
                continue
            if turn is not None and turn != last:
                first, last, turns = turn if first is None else first, turn, turns + 1
            faults[fault] += 1
            illegal += before is not None and before + initial not in SOUND
            before = initial
            sign = initial if initial and initial in "sua" else "o"
            signs += b"x" if fault in ("blank", "duplicate") else (sign.upper() if fault else sign).encode()
        gaps = last - first + 1 - turns if turns else 0
        yield conv, gaps, faults["blank"], faults["duplicate"], faults["truncated"], illegal, signs.decode()


def _node(sign: str, after: Node) -> Node:
    """Cost and first edit, by state, of an ending that begins with ``sign``."""
    costs, edits = [0] * 4, [""] * 4
    more, left = 3 * sign.isupper(), after[0]
    for state in range(4):
        ways = [(4 + left[state], "D")]
        if sign != "x":
            ways.append((3 + more + left[NEXT[state]], "R"))
            if (kept := KEPT.get((state, sign.lower()))) is not None:
                ways.append((more + left[kept], "K"))
        costs[state], edits[state] = min(ways)
    user, assistant = costs[USER], costs[ASSISTANT]  # two inserts in a row are never cheapest in these states
    for state, then in ((USER, assistant), (ASSISTANT, user)):
        costs[state], edits[state] = min((costs[state], edits[state]), (3 + then, "I"))
    for state in (START, SYSTEM):
        costs[state], edits[state] = min((costs[state], edits[state]), (3 + costs[USER], "I"))
    return tuple(costs), "".join(edits)


def _path(nodes: list[Node], ending: str) -> str:
    """The edits from the last node on; ``ending`` has the signs from the end."""
    at, state, path = len(nodes) - 1, START, []
    while (edit := nodes[at][1][state]) != ".":
        path.append(edit)
        if edit != "I":
            at -= 1
        if edit == "K":
            state = KEPT[state, ending[at].lower()]
        elif edit != "D":
            state = NEXT[state]
    return "".join(path)


def _plans(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """(columns..., cost, audit) of rows sorted by their last column, the signs from the end."""
    nodes, before, path = [END], "", ""
    for batch in batches:
        for *row, ending in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if ending != before or not path:
                same, most = 0, min(len(ending), len(before))
                while same < most and ending[same] == before[same]:
                    same += 1
                del nodes[same + 1:]
                for sign in ending[same:]:
                    nodes.append(_node(sign, nodes[-1]))
                before, path = ending, _path(nodes, ending)
            yield *row, nodes[-1][0][START], path


def _edited(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """(conv_id, place, role, text) of what the edits leave of each conversation, in order."""
    rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns), strict=True))
    for conv, own in groupby(rows, key=lambda row: row[0]):
        edits, state, place = iter(next(own)[1]), START, 0
        for edit in edits:
            role, text = "", ""
            if edit != "I":
                _, _, role, text = next(own)
            if edit == "D":
                continue
            state = KEPT[state, role[0]] if edit == "K" else NEXT[state]
            yield conv, place, role if edit == "K" else ROLE[state], text
            place += 1


def _hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns), strict=True))
    for conv, own in groupby(rows, key=lambda row: row[0]):
        digest = hashlib.sha256()
        for _, place, role, text in own:
            digest.update(f"{chr(10) if place else ''}{role}:{text}".encode())
        yield conv, digest.hexdigest()


def _streamed(rows: DataFrame, function, columns: str) -> DataFrame:
    """``function`` over the rows of each partition; a first column conv_id is put before ``columns``."""
    schema = StructType([rows.schema["conv_id"], *StructType.fromDDL(columns)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema

        types, held, size = to_arrow_schema(schema), [], 0

        def batch() -> pa.RecordBatch:
            columns = zip(*held, strict=True) if held else [()] * len(types)
            return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, types, strict=True)], schema=types)

        for row in function(batches):
            held.append(row)
            size += 100 + len(row[-1])
            if size > 4 << 20:
                yield batch()
                held, size = [], 0
        yield batch()

    return rows.mapInArrow(run, schema)


def audit(rows: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """(conv_id, gaps, blank, duplicate, truncated, illegal, cost, audit) of every conversation.

    ``gaps`` counts the turns missing between the first and the last, ``illegal``
    the neighbours whose roles don't follow each other, and ``audit`` has the initials of the
    edits. ``conversations`` may name conv_ids to report even without messages.
    """
    own = _messages(rows)
    end = F.right(F.rtrim("text", F.lit(WHITE_SPACE)), F.lit(1))
    again = F.row_number().over(Window.partitionBy("conv_id", "role", "digest").orderBy("turn"))
    own = own.select("conv_id", *ORDER, end.alias("end")).withColumn("again", again)
    fault = (F.when(F.col("end") == "", "blank").when(F.col("again") > 1, "duplicate")
             .when(F.col("end").isin(".", "!", "?"), "").otherwise("truncated"))
    own = own.select("conv_id", *ORDER, "again", F.substring("role", 1, 1).alias("initial"), fault.alias("fault"))
    if conversations is not None:
        own = own.unionByName(conversations.select("conv_id").distinct(), allowMissingColumns=True)
    own = own.repartition("conv_id").sortWithinPartitions("conv_id", *ORDER, "again").select("conv_id", "turn", "initial", "fault")
    figures = ", ".join(f"{f} long" for f in FIGURES)
    signs = materialize(_streamed(own, _signs, f"{figures}, signs string")).withColumn("ending", F.reverse("signs")).drop("signs")
    # With the conv_id, conversations of the same signs spread over several tasks.
    alike = signs.repartitionByRange("ending", "conv_id").sortWithinPartitions("ending")
    return _streamed(alike, _plans, f"{figures}, cost long, audit string")


def repair(rows: DataFrame, audits: DataFrame) -> DataFrame:
    """(conv_id, place, role, text): the messages after the edits of ``audit``.

    The messages of a conversation stand together and in order.
    """
    steps = _messages(rows).withColumn("audit", F.lit(None).cast("string")).withColumn("message", F.lit(1))
    steps = steps.unionByName(audits.select("conv_id", "audit", F.lit(0).alias("message")), allowMissingColumns=True)
    steps = steps.repartition("conv_id").sortWithinPartitions("conv_id", "message", *ORDER)
    return _streamed(steps.select("conv_id", "audit", "role", "text"), _edited, "place long, role string, text string")


def report(rows: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """``audit`` with the SHA-256 of each repaired conversation, as lines of role:text."""
    audits = materialize(audit(rows, conversations))
    hashes = _streamed(repair(rows, audits), _hashed, "repaired_sha256 string").withColumnRenamed("conv_id", "conv")
    nothing = F.lit(hashlib.sha256().hexdigest())
    return audits.join(hashes, F.col("conv_id").eqNullSafe(F.col("conv")), "left").select(
        *audits.columns, F.coalesce("repaired_sha256", nothing).alias("repaired_sha256"))
