"""Conversations brought into the form (system?, user, assistant, user, assistant, ...) by the cheapest edits.

Each conversation goes to one task, sorted by turn, and streams through it. For each role that the repaired
conversation may end with so far, the task carries the least cost and the order of the edits that lead there.
Few such states exist, so the step from one to the next is worked out once and then looked up. What stays of a
turn is the number of its step; once the last turn is read, these numbers lead back along the cheapest edits.
Turns of a long conversation wait for that on the local disk together with their steps.
"""

from __future__ import annotations

import hashlib
import tempfile
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: What a repaired conversation may consist of so far: nothing, a system turn, or turns that end with the user or
#: the assistant; and where the initial of a further role leads.
EMPTY, SYSTEM, USER, ASSISTANT = range(4)
FOLLOWS = {EMPTY: {"s": SYSTEM, "u": USER}, SYSTEM: {"u": USER}, USER: {"a": ASSISTANT}, ASSISTANT: {"u": USER}}
ROLE = {USER: "user", ASSISTANT: "assistant"}
#: Costs of the edits Delete, Insert and Rerole (Keep is free), and of a truncated turn that stays.
DELETE, INSERT, REROLE, TRUNCATED = 3, 2, 2, 1
#: No state needs more edits than this to catch up with any other, so dearer ones are given up.
CATCH_UP = 2 * INSERT + DELETE
INITIALS = "sua"
MUST_GO = 0
SPILL_BYTES = 16 << 20
OUT_ROWS = 4096
SPACES = " \t\n\x0b\x0c\r"


def insertions(state: int, count: int) -> tuple[list[tuple[str, str]], int]:
    """The edits that insert so many turns after a state, and the state that they lead to."""
    edits = []
    for _ in range(count):
        state = next(x for initial, x in FOLLOWS[state].items() if initial != "s")
        edits.append(("I", ROLE[state]))
    return edits, state


class Steps:
    """The cheapest edits up to a turn for each state, extended turn by turn.

    A front has for each state None or (cost above the least one, place in the alphabetical order of the edits).
    Among equally cheap edits the alphabetically first win. Edits up to the same turn are never the
    beginning of one another, as each ends with the edit of that turn, so their order stays when they go on.
    """

    START = ((0, 0), None, None, None)

    def __init__(self) -> None:
        self.known: dict[tuple, int] = {}
        self.fronts: list[tuple] = []
        self.came_from: list[tuple] = []
        self.edits: list[tuple[int, list[tuple[str, str | None]]]] = []

    def options(self, state: int, kind: int) -> Iterator[tuple[int, int, list[tuple[str, str | None]]]]:
        """Ways to deal with a turn of a kind after a state: (cost, next state, edits)."""
        for count in range(3):
            before, at = insertions(state, count)
            yield count * INSERT + DELETE, at, [*before, ("D", None)]
            if kind != MUST_GO:
                initial, truncated = divmod(kind - 1, 2)
                kept = FOLLOWS[at].get(INITIALS[initial]) if initial < len(INITIALS) else None
                if kept is not None:
                    yield count * INSERT + truncated * TRUNCATED, kept, [*before, ("K", None)]
                [(_, role)], changed = insertions(at, 1)
                yield count * INSERT + REROLE + truncated * TRUNCATED, changed, [*before, ("R", role)]

    def take(self, front: tuple, kind: int) -> int:
        """The number of the step that a turn of this kind makes from a front."""
        step = self.known.get((front, kind))
        if step is None:
            best: dict[int, tuple] = {}
            for state, reached in enumerate(front):
                for cost, after, edits in self.options(state, kind) if reached else ():
                    way = (reached[0] + cost, (reached[1], "".join(x for x, _ in edits)), state, edits)
                    best[after] = min(best.get(after, way), way, key=lambda x: x[:2])
            least = min(x[0] for x in best.values())
            best = {after: x for after, x in best.items() if x[0] <= least + CATCH_UP}
            order = sorted(x[1] for x in best.values())
            step = self.known[front, kind] = len(self.fronts)
            self.fronts.append(tuple((best[x][0] - least, order.index(best[x][1])) if x in best else None for x in range(4)))
            came_from = []
            for after in range(4):
                came_from.append(len(self.edits) if after in best else None)
                if after in best:
                    self.edits.append(best[after][2:])
            self.came_from.append(tuple(came_from))
        return step

    def ending(self, front: tuple) -> tuple[int, list[tuple[str, str]]]:
        """The state with the cheapest way to an allowed end, and the turns to insert there."""
        counts = {EMPTY: 0, SYSTEM: 2, USER: 1, ASSISTANT: 0}
        state = min((x for x in counts if front[x]), key=lambda x: (front[x][0] + counts[x] * INSERT, front[x][1]))
        return state, insertions(state, counts[state])[0]


class Waiting:
    """The turns of one conversation with their steps, on the local disk when they are many."""

    def __init__(self) -> None:
        self.rows: list[pa.RecordBatch] = []
        self.size, self.file, self.writer = 0, None, None

    def add(self, rows: pa.RecordBatch) -> None:
        self.rows.append(rows)
        self.size += rows.nbytes
        if self.size > SPILL_BYTES:
            if self.file is None:
                self.file = tempfile.TemporaryFile()
                self.writer = pa.ipc.new_file(self.file, rows.schema)
            self._write()

    def _write(self) -> None:
        for rows in self.rows:
            self.writer.write_batch(rows)
        self.rows, self.size = [], 0

    def close(self) -> tuple[int, object]:
        """The number of batches, and a function that reads one of them."""
        if self.file is None:
            return len(self.rows), self.rows.__getitem__
        self._write()
        self.writer.close()
        self.file.seek(0)
        reader = pa.ipc.open_file(self.file)
        return reader.num_record_batches, reader.get_batch


class Output:
    """Edited turns, gathered into batches of some thousand rows."""

    def __init__(self) -> None:
        self.clear()

    def clear(self) -> None:
        self.rows, self.count, self.place, self.edit, self.role = [], 0, [], [], []

    def add(self, rows: pa.RecordBatch, edits: list[list[tuple[str, str | None]]]) -> None:
        for at, some in enumerate(edits, self.count):
            for edit, role in some:
                self.place.append(at)
                self.edit.append(edit)
                self.role.append(role)
        self.rows.append(rows)
        self.count += rows.num_rows

    def batch(self) -> pa.RecordBatch:
        rows, place = pa.Table.from_batches(self.rows), np.array(self.place)
        inserted = np.array([x == "I" for x in self.edit])
        own = rows.take(pa.array(place, mask=inserted))
        columns = [rows.column("conv_id").take(pa.array(place)), own.column("turn"), pa.array(self.edit), pc.coalesce(pa.array(self.role, pa.string()), own.column("role")),
                   pc.fill_null(own.column("text"), ""), own.column("role"), own.column("fault")]
        self.clear()
        names = ["conv_id", "turn", "edit", "role", "text", "old_role", "fault"]
        return pa.RecordBatch.from_arrays([x.combine_chunks() if isinstance(x, pa.ChunkedArray) else x for x in columns], names=names)


def _cheapest_edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The edited turns of conversations that come one after another."""
    steps, out = Steps(), Output()
    conversation, waiting, front = None, None, steps.START

    def finished() -> Iterator[pa.RecordBatch]:
        count, read = waiting.close()
        state, last = steps.ending(front)
        chosen = []
        for i in reversed(range(count)):
            own = []
            for step in read(i).column("step").to_pylist()[::-1]:
                own.append(steps.came_from[step][state])
                state = steps.edits[own[-1]][0]
            chosen.append(np.array(own[::-1], np.int16))
        for i, own in enumerate(reversed(chosen)):
            edits = [steps.edits[x][1] for x in own.tolist()]
            if i == count - 1:
                edits[-1] = edits[-1] + last
            out.add(read(i), edits)
            if out.count >= OUT_ROWS:
                yield out.batch()

    for batch in batches:
        ids, kinds = batch.column("conv_id").to_pylist(), batch.column("kind").to_pylist()
        starts = [i for i in range(len(ids)) if not i or ids[i] != ids[i - 1]]
        for start, end in zip(starts, [*starts[1:], len(ids)], strict=True):
            if waiting is None or ids[start] != conversation:
                if waiting is not None:
                    yield from finished()
                conversation, waiting, front = ids[start], Waiting(), steps.START
            own = []
            for kind in kinds[start:end]:
                own.append(steps.take(front, kind))
                front = steps.fronts[own[-1]]
            waiting.add(pa.RecordBatch.from_arrays([*batch.slice(start, end - start).columns, pa.array(own, pa.int16())], names=[*batch.schema.names, "step"]))
    if waiting is not None:
        yield from finished()
    if out.count:
        yield out.batch()


def repaired_turns(turns: DataFrame) -> DataFrame:
    """Every turn with its fault and the edit that repairs its conversation, inserted turns included.

    Takes ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored. Turns count in the order of
    ``turn``, null ones first, ties by role and text. A null role or text counts as empty; turns with a null
    conv_id make one conversation.

    Returns conv_id, turn (null for inserted ones), edit, role and text as repaired, old_role and fault, with the
    turns of a conversation in order and in one partition. Faults: ``blank`` (no text but white space),
    ``duplicate`` (role and text came before in the conversation) or ``truncated`` (doesn't end with ``.``, ``!``
    or ``?``). Edits: ``K`` keeps a turn, ``R`` makes it the user's or the assistant's, ``D`` deletes it, as blank
    and repeated ones must be, and ``I`` inserts an empty one. Without the deleted ones, turns begin with the
    system's, if there is one, and then alternate from user to assistant; or none is left. Roles count by their first letter.
    """
    text = F.coalesce("text", F.lit(""))
    rows = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), text.alias("text")).repartition("conv_id")
    end = F.right(F.rtrim("text", F.lit(SPACES)), F.lit(1))
    copy = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("turn"))
    fault = F.when(end == "", "blank").when(F.col("copy") > 1, "duplicate").when(~end.isin(*".!?"), "truncated")
    initial = F.position(F.left("role", F.lit(1)), F.lit(INITIALS))
    kind = (F.when(F.col("fault").isin("blank", "duplicate"), MUST_GO)
            .otherwise(1 + 2 * F.when((F.col("role") == "") | (initial == 0), len(INITIALS)).otherwise(initial - 1) + (F.col("fault").isNotNull()).cast("int")))
    ordered = (rows.withColumn("copy", copy).withColumn("fault", fault).withColumn("kind", kind.cast("int"))
               .sortWithinPartitions("conv_id", "turn", "role", "text", "copy").drop("copy"))
    kinds = {x.name: x.dataType.simpleString() for x in turns.select("conv_id", "turn").schema}
    return ordered.mapInArrow(_cheapest_edits, f"conv_id {kinds['conv_id']}, turn {kinds['turn']}, edit string, role string, text string, old_role string, fault string")


class Summary:
    """Counts over one conversation's edited turns, and the digest of what remains of it."""

    def __init__(self, conversation: int | None) -> None:
        self.conversation, self.digest, self.empty = conversation, hashlib.sha256(), True
        self.faults = {"blank": 0, "duplicate": 0, "truncated": 0}
        self.first = self.last = self.initial = None
        self.turns = self.illegal = self.cost = 0
        self.edits: list[str] = []

    def add(self, turn: int | None, edit: str, role: str, text: str, old_role: str | None, fault: str | None) -> None:
        self.edits.append(edit)
        self.cost += {"K": 0, "R": REROLE, "D": DELETE, "I": INSERT}[edit] + (TRUNCATED if fault == "truncated" and edit != "D" else 0)
        if fault:
            self.faults[fault] += 1
        if edit != "D":
            self.digest.update(f"{'' if self.empty else chr(10)}{role}:{text}".encode())
            self.empty = False
        if edit != "I":
            if self.initial is not None and self.initial + old_role[:1] not in ("su", "ua", "au"):
                self.illegal += 1
            self.initial = old_role[:1]
            if turn is not None and turn != self.last:
                self.first = turn if self.first is None else self.first
                self.last, self.turns = turn, self.turns + 1

    def row(self) -> tuple:
        gaps = 0 if self.first is None else self.last - self.first + 1 - self.turns
        return (self.conversation, gaps, *self.faults.values(), self.illegal, self.cost, "".join(self.edits), self.digest.hexdigest())


def _summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    current = schema = None

    def rows(done: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(x, field.type) for x, field in zip(zip(*done, strict=True), schema, strict=True)], schema=schema)

    for batch in batches:
        schema = schema or pa.schema([batch.schema.field("conv_id"), *((x, pa.int64()) for x in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")),
                                      ("audit", pa.string()), ("repaired_sha256", pa.string())])
        done = []
        for conversation, *turn in zip(*(x.to_pylist() for x in batch.columns), strict=True):
            if current is None or current.conversation != conversation:
                if current:
                    done.append(current.row())
                current = Summary(conversation)
            current.add(*turn)
        if done:
            yield rows(done)
    if current:
        yield rows([current.row()])


def repair_summary(repaired: DataFrame) -> DataFrame:
    """One row for each conversation of what ``repaired_turns`` returns, which must not be shuffled before.

    gaps (turn numbers missing between the first and the last), the number of blank, duplicate and truncated
    turns, illegal (neighbouring roles that may not follow each other), the cost of all edits, audit (their
    letters in order) and repaired_sha256, the digest of the repaired ``role:text`` lines.
    """
    kind = repaired.schema["conv_id"].dataType.simpleString()
    return repaired.mapInArrow(_summaries, f"conv_id {kind}, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string")
