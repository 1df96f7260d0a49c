"""Repair the structure of conversations with the fewest edits.

A well-formed conversation has an optional system turn and then pairs of a user's and
an assistant's turn; it may also be empty.  Roles are told apart by their first letter:
s, u or a.  To get there, a turn is kept (0), given the role user or assistant (2) or
deleted (3), or an empty turn of a user or assistant is inserted (2).  Blank and repeated
turns must be deleted; a turn that stops in mid-sentence costs 1 more if it stays.

The cheapest edits follow from costs computed backward: what a turn and all after it
cost from each state of the repaired turns.  These costs are stored at checkpoints only,
between blocks that grow from the end of a conversation to its start.  Walking forward,
each block's costs are computed again from its checkpoint.  Of the edits that reach the
lowest cost, the one whose letter comes first is taken: D, I, K or R.  Both ways, turns
stream through in sorted order, so memory grows with the square root of a conversation.

Turns are taken by number, null first; those of equal number by role, then text.  A null
role or text counts as empty, and an empty role can't be kept.  Exactly repeated rows are
repeated turns.  Rows without a ``conv_id`` form one conversation.  Texts may have any
length.  An empty table has no conversations.  Other columns are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Turns in the last block of a conversation; the k-th from the end has k times as many.
BLOCK = 64
#: Edits and text, in characters, that are handed on at a time.
BATCH_ROWS, BATCH_CHARACTERS = 10_000, 4_000_000

SPACES = " \t\n\x0b\f\r"
ROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 2, 3, 2, 1
NEVER = 1 << 40

#: States of the repaired turns: none yet, after system, after user, after assistant.
START, SYSTEM, USER, ASSISTANT = STATES = range(4)
#: The role that a turn may get in each state; the state is then that role's.
WANTED = {START: "user", SYSTEM: "user", USER: "assistant", ASSISTANT: "user"}
AFTER = {"user": USER, "assistant": ASSISTANT}
LEGAL = ("su", "ua", "au")

Costs = tuple[int, ...]
EDIT_FIELDS = ("edit", "turn", "role", "text", "fault", "repaired_role")
COUNTS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")


def _fault(copy: Column) -> Column:
    """What is wrong with a turn that is the ``copy``-th of its role and text."""
    said = F.rtrim("text", F.lit(SPACES))
    return (F.when(said == "", "blank").when(copy > 1, "duplicate")
            .when(~F.right(said, F.lit(1)).isin(".", "!", "?"), "truncated"))


def turn_edits(state: int, initial: str, fault: str | None) -> tuple[tuple[str, int, int], ...]:
    """Letter, cost and next state of what can be done with a turn."""
    edits = [("D", DELETE_COST, state)]
    if fault not in ("blank", "duplicate"):
        stays, wanted = TRUNCATED_COST if fault else 0, WANTED[state]
        if initial == wanted[0]:
            edits.append(("K", stays, AFTER[wanted]))
        elif initial == "s" and state == START:
            edits.append(("K", stays, SYSTEM))
        edits.append(("R", ROLE_COST + stays, AFTER[wanted]))
    return tuple(edits)


def _with_inserts(costs: list[int]) -> Costs:
    """The costs from each state if turns may be inserted first."""
    then = {USER: min(costs[USER], INSERT_COST + costs[ASSISTANT]),
            ASSISTANT: min(costs[ASSISTANT], INSERT_COST + costs[USER])}
    return tuple(min(costs[s], INSERT_COST + then[AFTER[WANTED[s]]]) for s in STATES)


END = _with_inserts([0, NEVER, NEVER, 0])


def costs_before(initial: str, fault: str | None, after: Costs) -> Costs:
    """What a turn and all after it cost from each state, given the costs ``after`` it."""
    return _with_inserts([min(cost + after[then] for _, cost, then in turn_edits(s, initial, fault))
                          for s in STATES])


class Checkpoints:
    """Costs behind each block of a conversation, taken from its last turn to its first."""

    def __init__(self):
        self.costs, self.stored, self.sizes = END, [], []

    def add(self, initial: str, fault: str | None) -> None:
        if not self.sizes or self.sizes[-1] == BLOCK * len(self.sizes):
            self.stored.append(self.costs)
            self.sizes.append(0)
        self.sizes[-1] += 1
        self.costs = costs_before(initial, fault, self.costs)


def _edits(block: list[tuple], after: Costs, state: int, last: bool) -> tuple[list[tuple], int]:
    """Edits of a block's turns, as ``EDIT_FIELDS``, and the state they lead to."""
    costs = [after]
    for _, role, _, fault in reversed(block):
        costs.append(costs_before(role[:1], fault, costs[-1]))
    edits = []

    def insert() -> None:
        nonlocal state
        edits.append(("I", None, None, "", None, WANTED[state]))
        state = AFTER[WANTED[state]]

    for turn, role, text, fault in block:
        here, then = costs.pop(), costs[-1]
        while True:
            letter, follows = min(((letter, s) for letter, cost, s in turn_edits(state, role[:1], fault)
                                   if cost + then[s] == here[state]), default=("Z", state))
            if letter == "D" or INSERT_COST + here[AFTER[WANTED[state]]] != here[state]:
                break
            insert()
        edits.append((letter, turn, role, text, fault, {"D": None, "K": role, "R": WANTED[state]}[letter]))
        state = follows
    while last and after[state]:
        insert()
    return edits, state


def _turns(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns), strict=True)


def _repair(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Edits of conversations whose turns come twice: last to first, then first to last."""
    conv, saved, block, state = None, None, [], START
    for conv_id, place, turn, role, text, fault in _turns(batches):
        if place < 0:
            if saved is None or conv_id != conv:
                conv, saved, block, state = conv_id, Checkpoints(), [], START
            saved.add(role[:1], fault)
            continue
        block.append((turn, role, text, fault))
        if len(block) == saved.sizes[-1]:
            saved.sizes.pop()
            edits, state = _edits(block, saved.stored.pop(), state, not saved.sizes)
            block = []
            for edit in edits:
                yield conv_id, *edit


def _batched(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """``rows`` as record batches of bounded size; strings count by their length."""
    some, size = [], 0
    for row in rows:
        some.append(row)
        size += sum(len(x) for x in row if isinstance(x, str))
        if len(some) == BATCH_ROWS or size > BATCH_CHARACTERS:
            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, x)) for x in some], schema)
            some, size = [], 0
    if some:
        yield pa.RecordBatch.from_pylist([dict(zip(schema.names, x)) for x in some], schema)


def _arrow(kind: str) -> pa.DataType:
    return {"bigint": pa.int64(), "int": pa.int32()}.get(kind, pa.string())


def repaired_turns(turns: DataFrame) -> DataFrame:
    """The cheapest edits of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    One row per turn, and per inserted one, in the conversation's order: ``edit`` is its
    letter, ``fault`` blank, duplicate, truncated or null, and ``repaired_role`` the role
    afterwards, null if deleted.  Inserted turns have no ``turn`` and no ``role``.
    """
    kind = turns.schema["conv_id"].dataType.simpleString()
    if kind not in ("bigint", "int"):
        kind = "string"
    turns = turns.select(F.col("conv_id").cast(kind), F.col("turn").cast("bigint"), *(
        F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")))
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    copies = Window.partitionBy("conv_id", "role", "text").orderBy("place")
    back = F.col("backward")
    both_ways = (turns.withColumn("place", F.row_number().over(order).cast("bigint"))
                 .withColumn("fault", _fault(F.row_number().over(copies)))
                 .withColumn("backward", F.explode(F.array(F.lit(True), F.lit(False))))
                 .select("conv_id", F.when(back, -F.col("place")).otherwise(F.col("place")).alias("place"),
                         "turn", "role", F.when(~back, F.col("text")).alias("text"), "fault")
                 .sortWithinPartitions("conv_id", "place"))
    schema = pa.schema([("conv_id", _arrow(kind)), *(
        (name, pa.int64() if name == "turn" else pa.string()) for name in EDIT_FIELDS)])
    return both_ways.mapInArrow(
        lambda batches: _batched(_repair(batches), schema),
        f"conv_id {kind}, edit string, turn bigint, role string, text string, fault string, "
        "repaired_role string")


class Report:
    """Figures of one conversation, summed up as its edits stream by."""

    def __init__(self):
        self.counts = dict.fromkeys(COUNTS, 0)
        self.letters: list[str] = []
        self.digest = hashlib.sha256()
        self.kept = 0
        self.turn = self.initial = None

    def add(self, edit: str, turn: int | None, role: str | None, text: str, fault: str | None,
            repaired_role: str | None) -> None:
        self.letters.append(edit)
        if edit != "I":
            if fault:
                self.counts[fault] += 1
            if self.initial is not None and self.initial + role[:1] not in LEGAL:
                self.counts["illegal"] += 1
            self.initial = role[:1]
            if turn is not None:
                if self.turn is not None:
                    self.counts["gaps"] += max(turn - self.turn - 1, 0)
                self.turn = turn
        stays = TRUNCATED_COST if fault == "truncated" and edit != "D" else 0
        self.counts["cost"] += stays + {"D": DELETE_COST, "I": INSERT_COST, "K": 0, "R": ROLE_COST}[edit]
        if repaired_role is not None:
            line = f"{repaired_role}:{text}".encode()
            self.digest.update(b"\n" + line if self.kept else line)
            self.kept += 1

    def row(self) -> tuple:
        return *self.counts.values(), "".join(self.letters), self.digest.hexdigest()


def _reports(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    conv, report = None, None
    for conv_id, *edit in _turns(batches):
        if report is None or conv_id != conv:
            if report:
                yield conv, *report.row()
            conv, report = conv_id, Report()
        report.add(*edit)
    if report:
        yield conv, *report.row()


def structure_reports(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per conversation: its faults, its cheapest repair and a digest of the result.

    ``gaps`` counts the turn numbers missing between the first and the last, ``illegal``
    neighbours whose roles can't follow each other.  ``audit`` has the letters of all edits
    and ``repaired_sha256`` the digest of the repaired lines ``role:text``.

    Conversations of the table ``conversations`` (``conv_id``) without any turns are listed
    too, with zeros and an empty repair.
    """
    edits = repaired_turns(turns)
    kind = edits.schema["conv_id"].dataType.simpleString()
    schema = pa.schema([("conv_id", _arrow(kind)), *((c, pa.int64()) for c in COUNTS),
                        ("audit", pa.string()), ("repaired_sha256", pa.string())])
    # Edits of a conversation stay together and in order, as nothing is shuffled in between.
    reports = edits.mapInArrow(
        lambda batches: _batched(_reports(batches), schema),
        f"conv_id {kind}, {''.join(f'{c} bigint, ' for c in COUNTS)}audit string, repaired_sha256 string")
    if conversations is None:
        return reports
    every = conversations.select(F.col("conv_id").cast(kind).alias("_conv")).distinct()
    return every.join(reports, F.col("_conv").eqNullSafe(F.col("conv_id")), "left").select(
        F.col("_conv").alias("conv_id"), *(F.coalesce(c, F.lit(0)).alias(c) for c in COUNTS),
        F.coalesce("audit", F.lit("")).alias("audit"),
        F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"))
