"""Repair of conversations by the cheapest edits that make their turns alternate.

A well-formed conversation is empty, or an optional system turn followed by pairs of a user's and an assistant's turn.
Turns are kept, given another role or deleted, and empty turns are inserted. The least cost from every turn on is found
backwards; only the costs at about the square root of all places are stored, and the stretch between two of them is
computed again while the edits are read off forwards. So a conversation of any length needs one byte for each turn.
"""

from __future__ import annotations

import pickle
import tempfile
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = r"\x20\x09-\x0D"
KEEP, REROLE, DELETE, INSERT = "KRDI"
COSTS = {KEEP: 0, REROLE: 2, DELETE: 3, INSERT: 2}
#: Added for a turn that breaks off and stays.
TRUNCATED_COST = 1
#: Fault of a turn by number.
FAULTS = ("", "blank", "duplicate", "truncated")
BLANK, DUPLICATE, TRUNCATED = 1, 2, 3

#: Where a conversation stands: nothing yet, after the system's, a user's or an assistant's turn.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
#: The turn that may follow (besides a system turn at the beginning), and where a conversation may end.
NEXT = (USER, USER, ASSISTANT, USER)
ENDS = (True, False, False, True)
ROLES = {USER: "user", ASSISTANT: "assistant"}
INITIALS = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
#: Characters of a conversation that are held in memory; more wait in a temporary file of the task.
HELD_CHARS = 16 << 20
#: Characters and rows that are handed back to Spark at once.
BATCH_CHARS, BATCH_ROWS = 4 << 20, 5000

REPAIRED = "conv_id {id}, place long, edit string, fault string, turn long, role string, text string, new_role string, cost long"


def after_row(state: int, edit: str, code: int) -> int | None:
    """Where ``edit`` of a turn leads from ``state``; None if it isn't allowed. A code is 4 x fault + role."""
    fault, role = divmod(code, 4)
    if edit == DELETE:
        return state
    if fault in (BLANK, DUPLICATE):
        return None
    if edit == REROLE:
        return NEXT[state]
    return role if role and (role == NEXT[state] or (role == SYSTEM and state == NOTHING)) else None


def with_inserts(costs: list[int]) -> tuple[int, ...]:
    """Least costs by state when empty turns may be inserted first."""
    best = list(costs)
    for _ in range(3):
        best = [min(best[s], COSTS[INSERT] + best[NEXT[s]]) for s in range(4)]
    return tuple(best)


def price(edit: str, code: int) -> int:
    return COSTS[edit] + (TRUNCATED_COST if code // 4 == TRUNCATED and edit != DELETE else 0)


#: Least costs after the last turn.
LAST = with_inserts([0 if end else 1 << 40 for end in ENDS])


def before_row(later: tuple[int, ...], code: int, known: dict) -> tuple[int, ...]:
    """Least costs by state before a turn, from those after it. Differences between costs take few values, so they are kept."""
    low = min(later)
    key = (*(c - low for c in later), code)
    if key not in known:
        known[key] = with_inserts([min(price(e, code) + key[to] for e in (KEEP, REROLE, DELETE) if (to := after_row(s, e, code)) is not None)
                                   for s in range(4)])
    return tuple(c + low for c in known[key])


def cheapest_edits(codes: bytes | bytearray) -> Iterator[tuple[str, int, int]]:
    """(edit, state it leads to, its cost) in order; of equally cheap sequences, the first one in ASCII order."""
    n, known = len(codes), {}
    step = max(1, int(n ** 0.5))
    stored, costs = {n: LAST}, LAST
    for i in range(n - 1, -1, -1):
        costs = before_row(costs, codes[i], known)
        if i % step == 0:
            stored[i] = costs
    state = NOTHING
    for start in range(0, n, step):
        end = min(start + step, n)
        block = [stored[end]]
        for i in range(end - 1, start, -1):
            block.append(before_row(block[-1], codes[i], known))
        block = [stored[start], *reversed(block)]
        for i in range(start, end):
            here, later, edit = block[i - start], block[i - start + 1], INSERT
            while edit == INSERT:
                for edit in (DELETE, INSERT, KEEP, REROLE):
                    to = NEXT[state] if edit == INSERT else after_row(state, edit, codes[i])
                    paid = COSTS[INSERT] if edit == INSERT else price(edit, codes[i])
                    if to is not None and paid + (here if edit == INSERT else later)[to] == here[state]:
                        break
                yield edit, to, paid
                state = to
    while not ENDS[state]:
        state = NEXT[state]
        yield INSERT, state, COSTS[INSERT]


class Waiting:
    """The turns of one conversation: a byte for each in memory; their texts wait in a file of the task once they are long."""

    def __init__(self, conv_id):
        self.conv_id, self.codes, self.rows, self.size, self.file = conv_id, bytearray(), [], 0, None

    def add(self, row: tuple, code: int) -> None:
        self.codes.append(code)
        self.rows.append(row)
        self.size += len(row[-1])
        if self.size > HELD_CHARS:
            self.file = self.file or tempfile.TemporaryFile()
            pickle.dump(self.rows, self.file)
            self.rows, self.size = [], 0

    def turns(self) -> Iterator[tuple]:
        if self.file:
            end = self.file.tell()
            self.file.seek(0)
            while self.file.tell() < end:
                yield from pickle.load(self.file)
            self.file.close()
        yield from self.rows

    def edits(self) -> Iterator[tuple]:
        turns, at = self.turns(), 0
        for place, (edit, state, cost) in enumerate(cheapest_edits(self.codes)):
            if edit == INSERT:
                yield self.conv_id, place, edit, None, None, None, "", ROLES[state], cost
                continue
            turn, role, text = next(turns)
            new = None if edit == DELETE else role if edit == KEEP else ROLES[state]
            yield self.conv_id, place, edit, FAULTS[self.codes[at] // 4], turn, role, text, new, cost
            at += 1


def repaired(turns: DataFrame) -> DataFrame:
    """The edits of every conversation in ``turns`` (conv_id, turn, role, text; other columns are left out), in order.

    One row for each edit: conv_id, place (from 0), edit (``K``eep, ``R``erole, ``D``elete, ``I``nsert), fault (empty if
    none), the turn, role and text it had (an inserted turn has an empty text only), new_role (null if deleted), cost. The repaired
    conversation is its rows with a new_role. Rows of a conversation come together and in order within a partition.

    Turns are taken by number, nulls first, then by role and text. Their first fault counts: ``blank`` (white space
    only), ``duplicate`` (an earlier turn has the same role and text) or ``truncated`` (does not end in ``.``, ``!`` or
    ``?``). Blank and duplicate turns must go. Null roles and texts count as one space, so a turn without text is blank
    and one without role has to get one. A role counts by its first letter. A conversation that needs no edit and has
    no turns has no rows.
    """
    text, role = (F.coalesce(F.col(c).cast("string"), F.lit(" ")) for c in ("text", "role"))
    rows = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), role.alias("role"), text.alias("text"))
    rows = rows.withColumn("hash", F.sha2("text", 256))
    # Texts that a conversation holds more than once; copies shrink to one row before they are moved.
    first = (rows.groupBy(F.col("conv_id").alias("of_id"), F.col("role").alias("of_role"), F.col("hash").alias("of_hash"))
             .agg(F.min(F.struct("turn")).alias("first"), F.count("*").alias("n")).where("n > 1"))
    same = F.col("conv_id").eqNullSafe(F.col("of_id")) & (F.col("role") == F.col("of_role")) & (F.col("hash") == F.col("of_hash"))
    again = F.coalesce(F.struct("turn") > F.col("first"), F.lit(False))
    fault = (F.when(~F.col("text").rlike(f"[^{SPACE}]"), BLANK).when(F.col("again"), DUPLICATE)
             .when(~F.col("text").rlike(rf"[.!?][{SPACE}]*\z"), TRUNCATED).otherwise(0))
    initial = F.coalesce(*[F.when(F.col("role").startswith(letter), state) for letter, state in INITIALS.items()], F.lit(0))
    marked = (rows.join(first, same, "left").withColumn("again", again)
              .select("conv_id", "turn", "role", "text", (4 * fault + initial).cast("int").alias("code")))
    ordered = marked.repartition("conv_id").sortWithinPartitions("conv_id", F.col("turn").asc_nulls_first(), "role", "text")
    schema = REPAIRED.format(id=turns.schema["conv_id"].dataType.simpleString())

    return ordered.mapInArrow(repair, schema)


def conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[Waiting]:
    """Gather sorted (conv_id, turn, role, text, code) rows by conversation."""
    waiting, before = None, None
    for batch in batches:
        for conv_id, *row, code in zip(*[column.to_pylist() for column in batch.columns]):
            if waiting is None or waiting.conv_id != conv_id:
                if waiting:
                    yield waiting
                waiting, before = Waiting(conv_id), None
            # A copy with the same number stands right behind its original.
            if row == before and code // 4 != BLANK:
                code = 4 * DUPLICATE + code % 4
            waiting.add(tuple(row), code)
            before = row
    if waiting:
        yield waiting


def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    out, size = [], 0
    for conversation in conversations(batches):
        for row in conversation.edits():
            out.append(row)
            size += len(row[6])
            if size > BATCH_CHARS or len(out) >= BATCH_ROWS:
                yield as_batch(out)
                out, size = [], 0
    if out:
        yield as_batch(out)


def as_batch(rows: list[tuple]) -> pa.RecordBatch:
    columns = ["conv_id", "place", "edit", "fault", "turn", "role", "text", "new_role", "cost"]
    whole = {"place", "turn", "cost"}
    return pa.RecordBatch.from_arrays(
        [pa.array(values, pa.int64() if name in whole else None if name == "conv_id" else pa.string()) for name, values in zip(columns, zip(*rows))],
        names=columns)
