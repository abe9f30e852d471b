"""Cheapest repair of conversations whose turns are lost, repeated, blank or mislabelled.

A sound conversation is empty, or has pairs of a user and an assistant turn after at
most one system turn. Turns can be kept, given another role, deleted, or inserted
without text. Which edits cost least is found by weighted interval parsing with a
grammar in Chomsky normal form: symbol ``p q`` stands for a stretch that leads from
place ``p`` of the order to place ``q``, and each rule ``p q -> p r, r q`` joins two
neighbouring stretches. A cell holds the least (cost, audit) of each symbol, and
inserted turns are part of the cells of single turns.

Every stretch can be cut at any inner point, as the symbols name all places there. So
one cut for each span is enough, and spans double in length from one step to the next.
The same holds between tasks: a long conversation is parsed in pieces, whose cells are
then joined.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airlake.sources.tables import stored

#: Places: 0 before the first turn, 1 after a system turn, 2 after a user turn, 3 after an assistant turn.
STEPS = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (2, "a"): 3, (3, "u"): 2}
PLACES = range(4)
FINAL = (0, 3)
NAMES = {"u": "user", "a": "assistant"}
RELABEL, DELETE, INSERT, KEEP_TRUNCATED = 2, 3, 2, 1

Cell = dict[tuple[int, int], tuple[int, str]]


def join_cells(left: Cell, right: Cell) -> Cell:
    """Least (cost, audit) of each symbol over two neighbouring spans."""
    found: Cell = {}
    for (p, r), (cost, audit) in left.items():
        for q in PLACES:
            if after := right.get((r, q)):
                new = (cost + after[0], audit + after[1])
                if (p, q) not in found or new < found[p, q]:
                    found[p, q] = new
    return found


def _insertions() -> Cell:
    """Cells of an empty span: nothing, or the fewest inserted turns from place to place."""
    closure: Cell = {(p, p): (0, "") for p in PLACES}
    one: Cell = {(p, q): (INSERT, "I") for (p, role), q in STEPS.items() if role != "s"}
    for _ in PLACES:
        closure = join_cells(closure, one | {(p, p): (0, "") for p in PLACES})
    return closure


INSERTIONS = _insertions()


def turn_cell(role: str, droppable: bool, truncated: bool) -> Cell:
    """Cell of one turn with the initial ``role``, with insertions before and after it."""
    cell: Cell = {(p, p): (DELETE, "D") for p in PLACES}
    if not droppable:
        more = KEEP_TRUNCATED * truncated
        for (p, expected), q in STEPS.items():
            if expected == role:
                cell[p, q] = (more, "K")
            elif expected != "s":
                cell[p, q] = (more + RELABEL, "R")
    return join_cells(join_cells(INSERTIONS, cell), INSERTIONS)


#: Cells of all kinds of turns; a role that is none of the three can only be changed.
TURN_CELLS = {(r, d, t): turn_cell(r, d, t) for r in ("s", "u", "a", "") for d in (False, True) for t in (False, True)}


def parse(cells: list[Cell]) -> Cell:
    """Cell of the whole span, joined bottom-up from spans of doubling length."""
    while len(cells) > 1:
        joined = [join_cells(a, b) for a, b in zip(cells[::2], cells[1::2], strict=False)]
        cells = joined + cells[len(joined) * 2 :]
    return cells[0] if cells else INSERTIONS


ALLOWED = {"su", "ua", "au"}
CELLS = pa.list_(pa.struct([("p", pa.int32()), ("q", pa.int32()), ("cost", pa.int64()), ("audit", pa.string())]))
PIECE = (
    "conversation long, first long, opening string, closing string, illegal long, "
    "cells array<struct<p: int, q: int, cost: long, audit: string>>"
)


def _parse_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each run of turns of a conversation in this task: its cells, its first
    and last role, and the neighbours whose roles cannot follow each other."""
    current, first, roles, cells = None, 0, [], []

    def piece() -> tuple:
        illegal = sum(a + b not in ALLOWED for a, b in zip(roles, roles[1:], strict=False))
        table = [{"p": p, "q": q, "cost": c, "audit": a} for (p, q), (c, a) in parse(cells).items()]
        return current, first, roles[0], roles[-1], illegal, table

    def rows(done: list[tuple]) -> pa.RecordBatch:
        kinds = (pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64(), CELLS)
        names = ["conversation", "first", "opening", "closing", "illegal", "cells"]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*done, strict=True), kinds, strict=True)], names=names)

    for batch in batches:
        done = []
        for conversation, place, role, droppable, truncated in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if conversation != current:
                if cells:
                    done.append(piece())
                current, first, roles, cells = conversation, place, [], []
            roles.append(role)
            cells.append(TURN_CELLS[role, droppable, truncated])
        if done:
            yield rows(done)
    if cells:
        yield rows([piece()])


def _join_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cheapest edits of each conversation, from its pieces in order."""
    current, whole, illegal, before = None, {}, 0, None

    def best() -> tuple:
        return current, illegal, *min(whole[0, q] for q in FINAL)

    def rows(done: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done, strict=True)], names=["conversation", "illegal", "cost", "audit"])

    for batch in batches:
        done = []
        for conversation, _, opening, closing, inside, cells in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if conversation != current:
                if current is not None:
                    done.append(best())
                current, whole, illegal, before = conversation, {(0, 0): (0, "")}, 0, None
            illegal += inside + (before is not None and before + opening not in ALLOWED)
            before = closing
            whole = join_cells(whole, {(c["p"], c["q"]): (c["cost"], c["audit"]) for c in cells})
        if done:
            yield rows(done)
    if current is not None:
        yield rows([best()])


def _apply_edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repaired turns of each conversation; a row with its audit comes before its turns."""
    names = ["conversation", "place", "role", "text"]
    audit, at, last, number = "", 0, "", 0
    for batch in batches:
        out = []

        def insert() -> None:
            nonlocal at, last, number
            while at < len(audit) and audit[at] == "I":
                last = "a" if last == "u" else "u"
                out.append((conversation, number, NAMES[last], ""))
                at, number = at + 1, number + 1

        for conversation, edits, role, text in zip(*(batch.column(c).to_pylist() for c in ("conversation", "audit", "role", "text")), strict=True):
            if edits is not None:
                audit, at, last, number = edits, 0, "", 0
                insert()
                continue
            edit = audit[at]
            at += 1
            if edit != "D":
                last = role[:1] if edit == "K" else "a" if last == "u" else "u"
                out.append((conversation, number, role if edit == "K" else NAMES[last], text))
                number += 1
            insert()
        if out:
            kinds = (pa.int64(), pa.int64(), pa.string(), pa.string())
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out, strict=True), kinds, strict=True)], names=names)


def ordered_turns(turns: DataFrame) -> DataFrame:
    """Turns with the faults of each, numbered in order over all tasks.

    The order within a conversation is by turn (nulls first), then role and text. Each
    turn has the first fault that it shows: ``blank`` (only white space), ``duplicate``
    (role and text came before) or ``truncated`` (does not end with a full stop, ``!``
    or ``?``). Nulls in role and text count as one space. Conversations are split
    over tasks by turn and the beginning of the text, so one long conversation is no
    single task's work.
    """
    rows = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), *(F.coalesce(F.col(c).cast("string"), F.lit(" ")).alias(c) for c in ("role", "text")))
    placed = stored(
        rows.repartitionByRange("conv_id", "turn", "role", F.substring("text", 1, 32))
        .sortWithinPartitions("conv_id", "turn", "role", "text")
        .withColumn("place", F.monotonically_increasing_id()),
        "ordered-turns",
    )
    same = ["conv_id", "role", "text_hash"]
    hashed = placed.select("conv_id", "role", F.sha2(F.col("text").cast("binary"), 256).alias("text_hash"), "place")
    repeated = hashed.groupBy(*same).agg(F.min("place").alias("kept"), F.count("*").alias("n")).where("n > 1")
    copies = hashed.alias("h").join(
        repeated.alias("r"), F.expr(" and ".join(f"h.{c} <=> r.{c}" for c in same))
    ).where("place > kept").select("place", F.lit(True).alias("copy"))
    space = r"\x20\x09-\x0D"
    fault = (
        F.when(~F.col("text").rlike(f"[^{space}]"), "blank")
        .when(F.col("copy"), "duplicate")
        .when(~F.col("text").rlike(rf"[.!?][{space}]*\z"), "truncated")
    )
    return stored(placed.join(copies, "place", "left").select("conv_id", "turn", "place", "role", "text", fault.alias("fault")), "faulty-turns")


def _initial(role: Column) -> Column:
    first = F.substring(role, 1, 1)
    return F.when(first.isin("s", "u", "a"), first).otherwise("")


def conversation_faults(turns: DataFrame) -> DataFrame:
    """Counts of each kind of fault by conversation, from ``ordered_turns``; ``gaps`` are
    turn numbers missing between the smallest and the largest."""
    by_turn = turns.groupBy("conv_id", "turn").agg(*(F.count_if(F.col("fault") == f).alias(f) for f in ("blank", "duplicate", "truncated")))
    gaps = F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count("turn"), F.lit(0)).alias("gaps")
    return by_turn.groupBy("conv_id").agg(gaps, *(F.sum(f).alias(f) for f in ("blank", "duplicate", "truncated")))


def repair_conversations(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Cheapest repair of every conversation of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    Returns a report with one row for each conversation, and the repaired turns
    (``conv_id``, ``place`` from 0, ``role``, ``text``), which lie in order within their
    tasks. The report has the counts of ``conversation_faults``, the neighbours whose
    roles cannot follow each other (``illegal``), the least ``cost`` and its ``audit``: the initials of Keep, Relabel (R), Delete and Insert in order, the
    smallest of equally cheap ones. Blank and repeated turns must be deleted. Turns
    without conv_id form one conversation. An empty table gives empty results.
    """
    found = ordered_turns(turns)
    # A conversation is named by the place of its first turn, so ids of any type and nulls work.
    names = stored(found.groupBy("conv_id").agg(F.min("place").alias("conversation")), "conversations")
    named = found.alias("t").join(names.alias("n"), F.expr("t.conv_id <=> n.conv_id")).select("n.conversation", "t.place", "t.role", "t.text", "t.fault")
    marked = named.select(
        "conversation", "place", _initial(F.col("role")).alias("role"),
        F.coalesce(F.col("fault").isin("blank", "duplicate"), F.lit(False)).alias("droppable"), F.coalesce(F.col("fault") == "truncated", F.lit(False)).alias("truncated"),
    )
    pieces = marked.repartitionByRange("place").sortWithinPartitions("place").mapInArrow(_parse_pieces, PIECE)
    edits = stored(
        pieces.repartition("conversation").sortWithinPartitions("conversation", "first").mapInArrow(_join_pieces, "conversation long, illegal long, cost long, audit string"),
        "conversation-edits",
    )
    report = conversation_faults(found).alias("f").join(names.alias("n"), F.expr("f.conv_id <=> n.conv_id")).select("n.conversation", "f.*").join(edits, "conversation")
    heads = edits.select("conversation", F.lit(-1).cast("long").alias("place"), "audit", F.lit(None).cast("string").alias("role"), F.lit(None).cast("string").alias("text"))
    lines = named.select("conversation", "place", F.lit(None).cast("string").alias("audit"), "role", "text")
    repaired = (
        heads.union(lines)
        .repartition("conversation")
        .sortWithinPartitions("conversation", "place")
        .mapInArrow(_apply_edits, "conversation long, place long, role string, text string")
    )
    return report, repaired
