"""Repairing the structure of damaged conversations at the least cost.

A sound conversation is an optional system turn, then user and assistant turns in pairs.
Turns may be kept, given another role, deleted or inserted, each at a price; blank and
repeated turns must go. Finding the cheapest edits compares, after every turn, the costs
of four states: nothing yet, and after a system, a user or an assistant turn.

Only the differences between the four costs matter, and few different ones can occur.
With turns reduced to nine symbols, the effect of every block of a few symbols on every
such set of differences is worked out once. A conversation is then read from its end, one
table lookup per block. The costs between the turns of a block are looked up again when
its edits are traced from the start, so among equally cheap edits the first in order win.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.sources.scratch import materialize

SPACES = " \t\n\x0b\f\r"
KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 2, 3, 2, 1
BLOCK_TURNS = 4

# States: nothing yet, after a system turn, after a user turn, after an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
#: The state that a user or assistant turn, given or inserted, leads to from each state.
_TURN = (USER, USER, ASSISTANT, USER)
_ROLES = {USER: "user", ASSISTANT: "assistant"}
#: A conversation may end in START or ASSISTANT; else turns must be inserted.
_AT_END = (0, 2 * INSERT_COST, INSERT_COST, 0)

#: Symbol 0 is a turn that must go; else 1 + 2 * (place of its initial) + (1 if truncated).
INITIALS = "sua"
SYMBOLS = 1 + 2 * (len(INITIALS) + 1)


def _kept_state(symbol: int, state: int) -> int | None:
    """The state after keeping a turn, or None where its role does not fit."""
    role = (symbol - 1) // 2
    if role == 0:
        return SYSTEM if state == START else None
    return _TURN[state] if role < 3 and _TURN[state] == (USER, ASSISTANT)[role - 1] else None


def _choices(symbol: int, state: int, after: tuple[int, ...]) -> Iterator[tuple[str, int, int]]:
    """Edits that use up a turn, in the order of their letters: (edit, state, cost to the end)."""
    yield DELETE, state, DELETE_COST + after[state]
    if symbol:
        truncated = TRUNCATED_COST * ((symbol - 1) % 2)
        kept = _kept_state(symbol, state)
        if kept is not None:
            yield KEEP, kept, truncated + after[kept]
        yield REROLE, _TURN[state], truncated + REROLE_COST + after[_TURN[state]]


def _before(symbol: int, after: tuple[int, ...]) -> tuple[int, ...]:
    """Least cost to the end from each state before a turn, given those after it."""
    costs = [min(cost for _, _, cost in _choices(symbol, state, after)) for state in range(4)]
    for _ in range(3):
        costs = [min(cost, INSERT_COST + costs[_TURN[state]]) for state, cost in enumerate(costs)]
    return tuple(costs)


class _Tables:
    """Transitions between cost differences, for single turns and for blocks."""

    def __init__(self, block_turns: int):
        self.vectors = [_AT_END]
        number, steps, added = {_AT_END: 0}, [], []
        for vector in self.vectors:  # grows while new ones are found
            for symbol in range(SYMBOLS):
                costs = _before(symbol, vector)
                least = min(costs)
                costs = tuple(c - least for c in costs)
                if costs not in number:
                    number[costs] = len(self.vectors)
                    self.vectors.append(costs)
                steps.append(number[costs])
                added.append(least)
        self.step = np.array(steps).reshape(-1, SYMBOLS)
        self.added = np.array(added).reshape(-1, SYMBOLS)
        # Blocks are numbered by their symbols as digits, the first one highest.
        self.block_turns, self.block, self.block_added = block_turns, self.step, self.added
        for _ in range(block_turns - 1):
            self.block_added = (self.added[self.block] + self.block_added[:, None, :].transpose(0, 2, 1)).transpose(0, 2, 1).reshape(len(self.vectors), -1)
            self.block = self.step[self.block].transpose(0, 2, 1).reshape(len(self.vectors), -1)
        self.digits = SYMBOLS ** np.arange(block_turns - 1, -1, -1)
        self.expanded = lru_cache(maxsize=1 << 16)(self._expanded)
        self.edits = lru_cache(maxsize=1 << 16)(self._edits)

    def _expanded(self, block: int, after: int) -> tuple[int, ...]:
        """The numbers of the cost differences after each turn of a block, last turn first looked up."""
        found = [after]
        for _ in range(self.block_turns - 1):
            block, symbol = divmod(block, SYMBOLS)
            found.append(int(self.step[found[-1], symbol]))
        return tuple(reversed(found))

    def _edits(self, symbol: int, state: int, after: int) -> tuple[tuple[tuple[str, int], ...], int]:
        """The first in order of the cheapest edits up to the one that uses up a turn, as
        (edit, state after it), and the state reached."""
        vector, made = self.vectors[after], []
        costs = _before(symbol, vector)
        while True:
            options = [(DELETE_COST + vector[state] == costs[state], DELETE, state),
                       (INSERT_COST + costs[_TURN[state]] == costs[state], INSERT, _TURN[state])]
            options += [(cost == costs[state], edit, to) for edit, to, cost in _choices(symbol, state, vector) if edit != DELETE]
            edit, state = next((edit, to) for cheapest, edit, to in options if cheapest)
            made.append((edit, state))
            if edit != INSERT:
                return tuple(made), state


@lru_cache(maxsize=4)
def _tables(block_turns: int) -> _Tables:
    return _Tables(block_turns)


def cheapest_edits(symbols: np.ndarray, block_turns: int = BLOCK_TURNS) -> tuple[int, list[tuple[str, int, int]]]:
    """Total cost of repairing a conversation and its edits in order, as (edit, index of
    the turn or -1 for an inserted one, state after it)."""
    tables = _tables(block_turns)
    loose = len(symbols) % block_turns
    blocks = (symbols[loose:].reshape(-1, block_turns) @ tables.digits).tolist()
    after, total, ends = 0, 0, []
    for block in reversed(blocks):
        ends.append(after)
        total += int(tables.block_added[after, block])
        after = int(tables.block[after, block])
    first = []
    for symbol in symbols[:loose][::-1].tolist():
        first.append(after)
        total += int(tables.added[after, symbol])
        after = int(tables.step[after, symbol])
    total += tables.vectors[after][START]

    edits, state, index = [], START, 0

    def trace(after: int) -> None:
        nonlocal state, index
        made, state = tables.edits(int(symbols[index]), state, after)
        edits.extend((edit, -1 if edit == INSERT else index, to) for edit, to in made)
        index += 1

    for after in reversed(first):
        trace(after)
    for block, end in zip(blocks, reversed(ends)):
        for after in tables.expanded(block, end):
            trace(after)
    while _AT_END[state]:
        state = _TURN[state]
        edits.append((INSERT, -1, state))
    return total, edits


def _conversations(batches: Iterator[pa.RecordBatch], place: str) -> Iterator[pa.Table]:
    """Whole conversations from sorted batches; each starts where `place` is 1."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        starts = np.flatnonzero(batch.column(place).to_numpy() == 1)
        if len(starts):
            held.append(batch.slice(0, starts[-1]))
            if sum(b.num_rows for b in held):
                yield pa.Table.from_batches(held)
            held = []
            batch = batch.slice(starts[-1])
        held.append(batch)
    if sum(b.num_rows for b in held):
        yield pa.Table.from_batches(held)


def _plan(block_turns: int):
    def run(batches):
        for turns in _conversations(batches, "place"):
            symbols = turns["symbol"].to_numpy()
            starts = np.flatnonzero(turns["place"].to_numpy() == 1).tolist()
            source, steps, edits, places, roles = [], [], [], [], []
            for start, end in zip(starts, [*starts[1:], len(symbols)]):
                _, made = cheapest_edits(symbols[start:end], block_turns)
                source += [start] * len(made)
                steps += range(1, len(made) + 1)
                edits += [edit for edit, _, _ in made]
                places += [index + 1 if index >= 0 else None for _, index, _ in made]
                roles += [_ROLES[state] if edit in (INSERT, REROLE) else None for edit, _, state in made]
            table = pa.table({"conv_id": turns["conv_id"].take(pa.array(source, pa.int64())), "step": pa.array(steps, pa.int64()),
                              "edit": pa.array(edits, pa.string()), "place": pa.array(places, pa.int64()), "new_role": pa.array(roles, pa.string())})
            yield from table.to_batches(max_chunksize=10_000)

    return run


def faulty_turns(turns: DataFrame) -> DataFrame:
    """Number the turns of each conversation and name the first fault of each.

    Reads `conv_id`, `turn`, `role` and `text`. Turns are in order of `turn`, nulls first,
    then role and text. Null role and text count as empty. Returns these columns with
    `place` (from 1) and `fault`: `blank` (only white space), `duplicate` (an earlier turn
    has the same role and text), `truncated` (does not end with `.`, `!` or `?`) or null.
    """
    turns = turns.select("conv_id", "turn", F.coalesce(F.col("role").cast("string"), F.lit("")).alias("role"),
                         F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    placed = turns.withColumn("place", F.row_number().over(Window.partitionBy("conv_id").orderBy("turn", "role", "text")).cast("bigint"))
    # Texts are compared by digest, so that long ones are not sorted again.
    copies = Window.partitionBy("conv_id", "role", F.sha2(F.col("text").cast("binary"), 256)).orderBy("place")
    end = F.rtrim("text", F.lit(SPACES))
    fault = (F.when(end == "", "blank").when(F.row_number().over(copies) > 1, "duplicate")
             .when(~F.right(end, F.lit(1)).isin(".", "!", "?"), "truncated"))
    return placed.withColumn("fault", fault)


def _symbol() -> Column:
    initial = F.instr(F.lit(INITIALS), F.substring("role", 1, 1))
    role = F.when((F.col("role") == "") | (initial == 0), len(INITIALS)).otherwise(initial - 1)
    gone = F.coalesce(F.col("fault").isin("blank", "duplicate"), F.lit(False))
    return F.when(gone, 0).otherwise(1 + 2 * role + F.col("fault").isNotNull().cast("int")).cast("bigint")


def repair_edits(faulty: DataFrame, block_turns: int = BLOCK_TURNS) -> DataFrame:
    """The cheapest edits that make each conversation sound, one row each.

    Takes the result of `faulty_turns`. Returns `conv_id`, `step` (from 1), `edit` (K keep,
    R give another role, D delete, I insert an empty turn), `role`, `text`, `fault` and
    `cost`. Without the deleted rows these are the turns of the repaired conversation.
    A task works on one conversation's roles and faults at a time, without the texts.
    """
    plan = (faulty.select("conv_id", "place", _symbol().alias("symbol")).repartition("conv_id").sortWithinPartitions("conv_id", "place")
            .mapInArrow(_plan(block_turns), f"conv_id {dict(faulty.dtypes)['conv_id']}, step long, edit string, place long, new_role string"))
    texts = faulty.select(F.col("conv_id").alias("_conv_id"), F.col("place").alias("_place"), "role", "text", "fault")
    edits = plan.join(texts, F.col("conv_id").eqNullSafe(F.col("_conv_id")) & (F.col("place") == F.col("_place")), "left")
    price = (F.when(F.col("edit") == DELETE, DELETE_COST).when(F.col("edit") == INSERT, INSERT_COST)
             .otherwise(F.when(F.col("edit") == REROLE, REROLE_COST).otherwise(0) + F.when(F.col("fault") == "truncated", TRUNCATED_COST).otherwise(0)))
    return edits.select("conv_id", "step", "edit", F.coalesce("new_role", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text"),
                        "fault", price.cast("bigint").alias("cost"))


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Edits and digest of each repaired conversation, one turn in memory at a time."""
    names = ["conv_id", "audit", "repaired_sha256"]
    conv_id, audit, digest, empty = None, [], None, True
    row = lambda: pa.record_batch([conv_id, pa.array(["".join(audit)]), pa.array([digest.hexdigest()])], names=names)
    for batch in batches:
        for i, (step, edit, role, text) in enumerate(zip(*(batch.column(c).to_pylist() for c in ("step", "edit", "role", "text")))):
            if step == 1:
                if digest:
                    yield row()
                conv_id, audit, digest, empty = batch.column("conv_id").slice(i, 1), [], hashlib.sha256(), True
            audit.append(edit)
            if edit != DELETE:
                digest.update(("" if empty else "\n").encode() + f"{role}:{text}".encode())
                empty = False
    if digest:
        yield row()


def repair_report(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """What is wrong with each conversation, and its cheapest repair.

    Takes turns as `faulty_turns` does. `conversations` may list, in `conv_id`, further
    conversations to report on, as those that lost all their turns; they get zeros, an
    empty audit and the digest of an empty text. Rows with a null conv_id are one
    conversation. Returns per conversation: `gaps` (turn numbers missing between the
    smallest and the largest), the number of `blank`, `duplicate` and `truncated` turns,
    `illegal` (neighbours whose roles cannot follow each other), `cost`, `audit` (the
    letters of the edits) and `repaired_sha256` (digest of the lines `role:text`).
    """
    faulty = materialize(faulty_turns(turns), "turns")
    edits = materialize(repair_edits(faulty), "edits")
    pair = F.concat(F.substring(F.lag("role").over(Window.partitionBy("conv_id").orderBy("place")), 1, 1), F.substring("role", 1, 1))
    counted = lambda fault: F.count_if(F.col("fault") == fault).alias(fault)
    # Distinct turn numbers are counted by rows that differ from the one before, in order.
    new_turn = ~F.col("turn").eqNullSafe(F.lag("turn").over(Window.partitionBy("conv_id").orderBy("place"))) & F.col("turn").isNotNull()
    faults = (faulty.select("conv_id", "turn", "fault", pair.alias("pair"), new_turn.alias("new_turn")).groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_if("new_turn"), F.lit(0)).cast("bigint").alias("gaps"),
        counted("blank"), counted("duplicate"), counted("truncated"), F.count_if(~F.col("pair").isin("su", "ua", "au")).alias("illegal")))
    costs = edits.groupBy("conv_id").agg(F.sum("cost").alias("cost"))
    digests = (edits.select("conv_id", "step", "edit", "role", "text").repartition("conv_id").sortWithinPartitions("conv_id", "step")
               .mapInArrow(_digests, f"conv_id {dict(faulty.dtypes)['conv_id']}, audit string, repaired_sha256 string"))
    listed = faulty.select("conv_id")
    if conversations is not None:
        listed = listed.unionByName(conversations.select("conv_id"))
    report = listed.distinct()
    for part in (faults, costs, digests):
        part = part.withColumnRenamed("conv_id", "_conv_id")
        report = report.join(part, F.col("conv_id").eqNullSafe(F.col("_conv_id")), "left").drop("_conv_id")
    nothing = {name: 0 for name in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")}
    return report.fillna({**nothing, "audit": "", "repaired_sha256": hashlib.sha256().hexdigest()})
