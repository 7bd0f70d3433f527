"""The cheapest edits that give a logged conversation its regular structure.

A conversation should be an optional system turn and then user and assistant
turns by turns.  Seen from its end, what a damaged one costs depends only on
the signature of the turns still to come: one letter for the role and fault of
each.  Conversations with equal endings share them, so their signatures are
sorted from the end and form an automaton in which every distinct ending is
one node.  A node holds, for each state of the grammar, the least cost up to
the end and the first edit on the way there; it is worked out once, however
many conversations pass through it.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

#: The characters that count as white space.
BLANKS = " \t\n\v\f\r"
#: What stands last in a finished text.
STOPS = (".", "!", "?")
KEEP, REROLE, DELETE, INSERT, UNFINISHED = 0, 1, 2, 5, 5

#: States of the grammar: at the start, and after a system, a user and an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
#: The turn that each state asks for, and the state after it.
WANTED = {START: ("user", USER), SYSTEM: ("user", USER), USER: ("assistant", ASSISTANT), ASSISTANT: ("user", USER)}


class Step(NamedTuple):
    """The best way from one state to the end: its ``cost``, its place (``rank``) among the audits of
    all states in alphabetical order, its first ``edits`` and the state ``after`` them."""

    cost: int
    rank: int
    edits: str
    after: int


#: The node of the empty ending: a conversation that stops early gets the turns it lacks.
END = (Step(0, 0, "", START), Step(2 * INSERT, 2, "II", ASSISTANT), Step(INSERT, 1, "I", ASSISTANT),
       Step(0, 0, "", ASSISTANT))


def node(letter: str, ending: tuple[Step, ...]) -> tuple[Step, ...]:
    """The node of a turn before ``ending``.

    ``letter`` is x for a turn that has to go, else the initial of its role, a
    capital if its text is unfinished.
    """
    extra = UNFINISHED if letter.isupper() else 0
    best = []
    for state in range(4):
        ways, at, before = [], state, ""
        for inserted in range(3):  # two new turns lead to every state that can be reached
            cost, (wanted, following) = inserted * INSERT, WANTED[at]
            ways.append((cost + DELETE + ending[at].cost, before + "D", ending[at].rank, at))
            if letter != "x":
                ways.append((cost + extra + REROLE + ending[following].cost, before + "R", ending[following].rank, following))
                kept = SYSTEM if at == START and letter in "sS" else following if letter.lower() == wanted[0] else None
                if kept is not None:
                    ways.append((cost + extra + KEEP + ending[kept].cost, before + "K", ending[kept].rank, kept))
            at, before = following, before + "I"
        best.append(min(ways))
    order = sorted({way[1:3] for way in best})  # no edits begin with other ones, so this is the order of the audits
    return tuple(Step(cost, order.index((edits, rank)), edits, after) for cost, edits, rank, after in best)


class Repair(NamedTuple):
    """``turns`` names the turns of the result: the index of an old one, a new role, or both."""

    cost: int
    audit: str
    turns: list[dict]


def read(nodes: list[tuple[Step, ...]]) -> Repair:
    """The repair of a conversation from its ``nodes``, the one of the empty ending first."""
    state, audit, turns = START, [], []
    for index, steps in enumerate(reversed(nodes)):
        step = steps[state]
        for edit in step.edits:
            if edit == "D":
                continue
            role, following = WANTED[state]
            if edit == "K":
                role, following = None, step.after
            turns.append({"at": None if edit == "I" else index, "role": role})
            state = following
        audit.append(step.edits)
    return Repair(nodes[-1][START].cost, "".join(audit), turns)


class Automaton:
    """The endings of the last signature, as nodes from its end on.

    Of signatures that come sorted from their ends no ending is worked out twice.
    """

    def __init__(self) -> None:
        self._nodes, self._ending, self._found = [END], "", read([END])

    def repair(self, signature: str) -> Repair:
        turned = signature[::-1]
        if turned != self._ending:
            shared = len(os.path.commonprefix([self._ending, turned]))
            del self._nodes[shared + 1:]
            for letter in turned[shared:]:
                self._nodes.append(node(letter, self._nodes[-1]))
            self._ending, self._found = turned, read(self._nodes)
        return self._found


def signed(turns: DataFrame) -> DataFrame:
    """One row for each conversation: its faults, ``turns`` in order and their ``signature``."""
    rows = turns.select("conv_id", F.col("turn").cast("long").alias("turn"),
                        *(F.coalesce(F.col(c).cast("string"), F.lit(" ")).alias(c) for c in ("role", "text")))
    # Everything below goes by conversation, so this is the only shuffle of the texts.
    rows = rows.repartition("conv_id").withColumn(
        "copy", F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("turn")))
    ending = F.expr("right(rtrim(' \\t\\n\\u000b\\f\\r', text), 1)")
    initial = F.expr("left(role, 1)")
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text", "copy")
    fault = F.when(ending == "", "blank").when(F.col("copy") > 1, "duplicate").when(~ending.isin(*STOPS), "truncated")
    known = F.when(initial.isin("s", "u", "a"), initial).otherwise("o")
    placed = rows.withColumns({"fault": fault, "initial": initial}).withColumns({
        "letter": F.when(F.col("fault").isin("blank", "duplicate"), "x").when(F.col("fault") == "truncated", F.upper(known))
        .otherwise(known),
        "place": F.row_number().over(order),
        "illegal": ~F.concat(F.lag("initial").over(order), "initial").isin("su", "ua", "au"),
        "new_turn": F.col("turn").isNotNull() & ~F.col("turn").eqNullSafe(F.lag("turn").over(order))})
    return placed.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_if("new_turn"), F.lit(0)).alias("gaps"),
        *(F.count_if(F.col("fault") == f).alias(f) for f in ("blank", "duplicate", "truncated")),
        F.count_if("illegal").alias("illegal"),
        F.sort_array(F.collect_list(F.struct("place", "role", "text", "letter"))).alias("turns")).withColumn(
        "signature", F.array_join("turns.letter", ""))


def repair(turns: DataFrame) -> DataFrame:
    """Every conversation of ``turns`` with its faults and its cheapest repair.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns
    are ignored.  Turns stand by number, missing numbers first, and by role and
    text within a number.  A missing role or text counts as one space, and turns
    without ``conv_id`` form one conversation.

    A turn without characters other than white space is ``blank``, one whose
    role and text occurred earlier ``duplicate``, and one that does not end in a
    full stop, exclamation or question mark ``truncated``; the first fault
    counts.  ``gaps`` counts missing turn numbers, ``illegal`` neighbours whose
    roles may not follow each other.

    ``audit`` lists the edits in order: K keeps a turn, R gives it the role
    wanted there, D deletes it and I inserts an empty one.  ``cost`` is their
    least sum, and of equally cheap audits the first in alphabetical order
    is taken.  ``repaired`` holds the resulting turns.
    """
    found = signed(turns)
    turned = F.reverse("signature")
    # The second key parts conversations with the same signature, so a common one is spread over tasks.
    dealt = found.repartitionByRange(turned, "conv_id").sortWithinPartitions(turned)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = Automaton()
        for batch in batches:
            done = [automaton.repair(s) for s in batch.column("signature").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([r.cost for r in done], pa.int64()), pa.array([r.audit for r in done], pa.string()),
                 pa.array([r.turns for r in done], pa.list_(pa.struct([("at", pa.int32()), ("role", pa.string())])))],
                [*batch.schema.names, "cost", "audit", "edits"])

    edits = ArrayType(StructType().add("at", "integer").add("role", "string"))
    schema = StructType([*found.schema]).add("cost", "long").add("audit", "string").add("edits", edits)
    repaired = dealt.mapInArrow(rows, schema)
    return repaired.select(
        "conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit",
        F.expr("transform(edits, e -> struct(coalesce(e.role, turns[e.at].role) as role,"
               " if(e.at is null, '', turns[e.at].text) as text))").alias("repaired"))
