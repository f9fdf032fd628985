"""Cheapest repair of damaged conversations, found by an auction over prices.

A repaired conversation is empty, or an optional system turn followed by one or
more exchanges of a user turn and an assistant turn. Edits go through the turns
in order: Keep costs 0, Rerole and Insert 3, Delete 4. Blank and duplicate turns
must be deleted; a truncated turn that stays costs 3 more.

Positions between turns, times who spoke last, form a lattice whose arcs are
edits. From the last turn to the first, each node bids for its way on: a path
extends along the cheapest arc while its end's price allows that, and else
contracts after raising the price. The prices end as the exact cost to the end,
so the arcs that they leave tight are those of cheapest repairs. The repair taken
follows the tight arcs whose initials (D, I, K, R) come first in ASCII order.

Turns are read in the order of turn (nulls first), role and text. A null role or
text reads as one space. Rows equal in role and text to an earlier one of their
conversation are duplicates, repeated rows included. A role other than system,
user and assistant counts by its first letter. Extra columns are ignored. A
conversation streams through one task, which keeps a few bytes for each turn; texts
of long conversations wait in a scratch file of that task. The digest and the list
of edits follow the order of turns, so a conversation cannot be dealt out further.
"""

from __future__ import annotations

import hashlib
import tempfile
from collections.abc import Iterator
from functools import cache
from itertools import pairwise
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, _parse_datatype_string

SPACE = " \t\n\v\f\r"
ENDS = ".!?"
LEGAL_PAIRS = {"su", "ua", "au"}

REROLE, INSERT, DELETE, CUT_SHORT = 3, 3, 4, 3

#: Who spoke last.
NOBODY, SYSTEM, USER, ASSISTANT = range(4)
SPOKEN = {
    (NOBODY, "s"): SYSTEM,
    (NOBODY, "u"): USER,
    (SYSTEM, "u"): USER,
    (USER, "a"): ASSISTANT,
    (ASSISTANT, "u"): USER,
}
#: Who speaks after whom, where an edit may choose.
NEXT = {NOBODY: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
ROLES = {USER: "user", ASSISTANT: "assistant"}

#: Texts of a conversation up to this many bytes stay in memory.
MEMORY_BYTES = 8 << 20

REPORT = """gaps long, blank long, duplicate long, truncated long, illegal long, cost long,
    audit string, repaired_sha256 string"""
TURNS = "position long, edit string, role string, text string"


class Turn(NamedTuple):
    """What the edits of a turn depend on; ``END`` stands after the last one."""

    initial: str
    fault: str


END = Turn("", "end")


class Arc(NamedTuple):
    edit: str
    cost: int
    last: int
    moves_on: bool


@cache
def _arcs(turn: Turn, last: int) -> list[Arc]:
    """The edits possible before ``turn`` when ``last`` spoke last, by initial."""
    insert = Arc("I", INSERT, NEXT[last], False)
    if turn == END:
        return [Arc("", 0, last, True), insert] if last in (NOBODY, ASSISTANT) else [insert]
    arcs = [Arc("D", DELETE, last, True), insert]
    if turn.fault in ("", "truncated"):
        more = CUT_SHORT if turn.fault else 0
        spoken = SPOKEN.get((last, turn.initial)) if turn.initial else last
        if spoken is not None:
            arcs.append(Arc("K", more, spoken, True))
        arcs.append(Arc("R", REROLE + more, NEXT[last], True))
    return arcs


@cache
def settle(turn: Turn, after: tuple[int, ...]) -> tuple[tuple[int, ...], int, tuple[Arc, ...]]:
    """The prices before ``turn``, given those after it, and each node's first tight arc.

    Prices come as differences to the least, which comes second.
    """
    prices = [min(after)] * len(NEXT)

    def bid(arc: Arc) -> int:
        return arc.cost + (after if arc.moves_on else prices)[arc.last]

    for origin in NEXT:
        path = [origin]
        while True:
            end = path[-1]
            best = min(_arcs(turn, end), key=bid)
            if bid(best) > prices[end]:
                prices[end] = bid(best)
                if len(path) > 1:
                    path.pop()
            elif best.moves_on:
                break
            else:
                path.append(best.last)
    tight = tuple(
        next(arc for arc in _arcs(turn, last) if bid(arc) == prices[last]) for last in NEXT
    )
    least = min(prices)
    return tuple(price - least for price in prices), least, tight


def cheapest_edits(turns: list[Turn]) -> tuple[int, Iterator[Arc]]:
    """The cost of the cheapest repair, and its edits in order."""
    prices, cost, choices = (0,) * len(NEXT), 0, []
    for turn in (END, *reversed(turns)):
        prices, least, tight = settle(turn, prices)
        cost += least
        choices.append(tight)

    def follow() -> Iterator[Arc]:
        last = NOBODY
        while choices:
            arc = choices[-1][last]
            if arc.edit:
                yield arc
            last = arc.last
            if arc.moves_on:
                choices.pop()

    return cost + prices[NOBODY], follow()


class Conversation:
    """The turns of one conversation, taken in one after the other."""

    def __init__(self, conv_id):
        self.conv_id = conv_id
        self.turns: list[Turn] = []
        self.roles: list[str] = []
        self.sizes: list[int] = []
        self.texts = tempfile.SpooledTemporaryFile(MEMORY_BYTES)
        self.seen: set[bytes] = set()
        self.numbers, self.first, self.last = 0, None, None

    def add(self, number: int | None, role: str | None, text: str | None) -> None:
        role, text = " " if role is None else role, " " if text is None else text
        if number is not None and number != self.last:
            self.numbers += 1
            self.first = number if self.first is None else self.first
            self.last = number
        data = text.encode()
        key = hashlib.blake2b(f"{len(role)}:{role}".encode() + data, digest_size=16).digest()
        visible = text.rstrip(SPACE)
        fault = ""
        if not visible:
            fault = "blank"
        elif key in self.seen:
            fault = "duplicate"
        elif visible[-1] not in ENDS:
            fault = "truncated"
        self.seen.add(key)
        self.turns.append(Turn(role[:1], fault))
        self.roles.append(role)
        self.sizes.append(len(data))
        self.texts.write(data)

    def repaired(self, edits: Iterator[Arc]) -> Iterator[tuple[str, str, str]]:
        """Each edit's initial with the role and text of the turn that it concerns."""
        self.texts.seek(0)
        place = 0
        for arc in edits:
            role, text = ROLES.get(arc.last, ""), ""
            if arc.moves_on:
                text = self.texts.read(self.sizes[place]).decode()
                role = role if arc.edit == "R" else self.roles[place]
                place += 1
            yield arc.edit, role, text

    def edited_turns(self) -> Iterator[tuple]:
        _, edits = cheapest_edits(self.turns)
        for position, edited in enumerate(self.repaired(edits)):
            yield self.conv_id, position, *edited

    def report(self) -> Iterator[tuple]:
        cost, edits = cheapest_edits(self.turns)
        digest, audit, joint = hashlib.sha256(), [], ""
        for edit, role, text in self.repaired(edits):
            audit.append(edit)
            if edit != "D":
                digest.update(f"{joint}{role}:{text}".encode())
                joint = "\n"
        faults = [turn.fault for turn in self.turns]
        pairs = (a.initial + b.initial for a, b in pairwise(self.turns))
        yield (
            self.conv_id,
            self.last - self.first + 1 - self.numbers if self.numbers else 0,
            *(faults.count(fault) for fault in ("blank", "duplicate", "truncated")),
            sum(pair not in LEGAL_PAIRS for pair in pairs),
            cost,
            "".join(audit),
            digest.hexdigest(),
        )


def _conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[Conversation]:
    current = None
    for batch in batches:
        for conv_id, *turn in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            if current is None or conv_id != current.conv_id:
                if current:
                    yield current
                current = Conversation(conv_id)
            current.add(*turn)
    if current:
        yield current


def _each_conversation(rows: DataFrame, columns: str, results) -> DataFrame:
    """Rows that ``results`` gives for each conversation, under conv_id and ``columns``."""
    turns = rows.select("conv_id", F.col("turn").cast("long"), "role", "text")
    schema = StructType(
        [StructField("conv_id", turns.schema["conv_id"].dataType), *_parse_datatype_string(columns)]
    )

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema

        arrow, held, size = to_arrow_schema(schema), [], 0
        for conversation in _conversations(batches):
            for row in results(conversation):
                held.append(row)
                size += 100 + len(row[-1])
                if size > MEMORY_BYTES:
                    yield _batch(held, arrow)
                    held, size = [], 0
        yield _batch(held, arrow)

    return (
        turns.repartition("conv_id")
        .sortWithinPartitions("conv_id", "turn", "role", "text")
        .mapInArrow(repair, schema)
    )


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows, strict=True) if rows else [[] for _ in schema]
    return pa.RecordBatch.from_arrays(
        [pa.array(values, field.type) for values, field in zip(columns, schema, strict=True)],
        schema=schema,
    )


def edited_turns(rows: DataFrame) -> DataFrame:
    """Every edit of every conversation, with the role and text that its turn ends with.

    ``rows`` has conv_id, turn, role and text. Deleted turns (edit D) carry what they held.
    """
    return _each_conversation(rows, TURNS, Conversation.edited_turns)


def repair_reports(rows: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row for each conv_id of ``conversations``: its faults, and its cheapest repair.

    * gaps: numbers missing between the first and the last turn
    * blank, duplicate, truncated: turns by their first fault
    * illegal: adjacent turns whose roles cannot follow each other
    * cost, audit: the repair's cost and the initials of its edits
    * repaired_sha256: of the repaired turns as ``role:text``, joined by newlines

    A conversation without rows has zeros, no edits and the digest of nothing.
    """
    found = _each_conversation(rows, REPORT, Conversation.report)
    ids = conversations.select(F.col("conv_id").alias("asked")).distinct()
    missing = {"audit": F.lit(""), "repaired_sha256": F.sha2(F.lit(""), 256)}
    return ids.join(found, F.col("asked").eqNullSafe(F.col("conv_id")), "left").select(
        F.col("asked").alias("conv_id"),
        *(F.coalesce(name, missing.get(name, F.lit(0))).alias(name) for name in found.columns[1:]),
    )
