"""Repair of conversations whose turns are missing, empty, repeated or out of order.

A sound conversation has at most one system message, then user and assistant in
turn, and ends with the assistant.  Rows are kept, given another role or deleted,
and empty rows are inserted, each at a cost; of all edits that make a conversation
sound, the cheapest are applied.  Equally cheap ones are told apart by their
letters (``D``, ``I``, ``K``, ``R``) in order: the least string wins.

Both rules are one number.  Its high digits are the cost, its low digits the
letters from left to right, three bits each, with zeros where a string has
ended.  An edit put before those of the rows after it moves their letters one
digit down.  So the plain minimum over the few paths through the roles decides,
from the last row to the first.  Long conversations are solved in blocks, whose
numbers start from the bare costs of what follows; after any letter the role that
must come next is fixed, so blocks can't end in a tie.

A task reads its conversations in order and holds one byte a row of them, never
their texts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DELETE, INSERT, KEEP, RENAME = "DIKR"
COST = {DELETE: 3, INSERT: 2, KEEP: 0, RENAME: 2}
CUT_SHORT = 1  # cost of leaving a row that breaks off
ROLES = {"u": "user", "a": "assistant"}
BLOCK = 256

# After nothing, a system, a user and an assistant message: the role that may be
# put next, and where each kept role leads.
NEXT = "uuau"
AFTER = {"s": 1, "u": 2, "a": 3}
KEPT = ({"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2})
ENDS = (0, 3)

BITS = 3
DIGIT = {letter: number for number, letter in enumerate("DIKR", 1)}
NEVER = 1 << 60

# A row as one byte: its role's initial, whether it must go, whether it breaks off.
GONE, SHORT = 4, 8


def row_code(initial: str, gone: bool, short: bool) -> int:
    return AFTER.get(initial, 0) | GONE * gone | SHORT * short


def weigh(rows: bytes, after: list[int], last: bool) -> tuple[list[int], int]:
    """The least number from each state before ``rows``, and the bits of its letters.

    ``after`` has the costs from each state behind them.  Rows can be inserted
    before each row, and after the ``last`` one.
    """
    width = BITS * (3 * len(rows) + 2)
    low = (1 << width) - 1

    def put(letter: str, more: int, rest: int) -> int:
        return ((rest >> width) + COST[letter] + more << width) | DIGIT[letter] << width - BITS | (rest & low) >> BITS

    def inserted(now: list[int]) -> list[int]:
        best = now
        for _ in range(2):  # more never pays
            best = [min(own, put(INSERT, 0, best[AFTER[role]])) for own, role in zip(now, NEXT)]
        return best

    now = [cost << width for cost in after]
    if last:
        now = inserted(now)
    for row in reversed(rows):
        short = CUT_SHORT * bool(row & SHORT)
        choices = [[put(DELETE, 0, now[state])] for state in range(4)]
        if not row & GONE:
            for state, role in enumerate(NEXT):
                choices[state].append(put(RENAME, short, now[AFTER[role]]))
                choices[state] += [put(KEEP, short, now[to]) for to in KEPT[state].values() if to == row & 3]
        now = inserted([min(c) for c in choices])
    return now, width


def letters(number: int, width: int) -> str:
    """The letters in a number's low digits."""
    digits = [number >> at & 7 for at in range(width - BITS, -1, -BITS)]
    return "".join(" DIKR"[d] for d in digits if d)


def follow(state: int, edits: str, rows: bytes) -> int:
    """The state after ``edits`` of ``rows``."""
    left = iter(rows)
    for letter in edits:
        row = next(left) if letter != INSERT else 0
        state = state if letter == DELETE else row & 3 if letter == KEEP else AFTER[NEXT[state]]
    return state


def cheapest_edits(rows: bytes) -> tuple[int, str]:
    """Cost and letters of the edits that make a conversation sound."""
    blocks = [rows[at : at + BLOCK] for at in range(0, len(rows), BLOCK)] or [b""]
    after, solved = [0 if state in ENDS else NEVER for state in range(4)], []
    for number, block in enumerate(reversed(blocks)):
        numbers, width = weigh(block, after, last=number == 0)
        after = [n >> width for n in numbers]
        solved.append((numbers, width))
    state, edits = 0, []
    for block, (numbers, width) in zip(blocks, reversed(solved)):
        edits.append(letters(numbers[state], width))
        state = follow(state, edits[-1], block)
    return after[0], "".join(edits)


@dataclass
class Repair:
    """One conversation: first its rows' codes, then their texts in the same order."""

    rows: bytearray = field(default_factory=bytearray)
    audit: str | None = None
    cost: int = 0
    at: int = 0
    state: int = 0

    def sound(self, role: str | None, text: str | None) -> Iterator[tuple[str, str, str]]:
        """What becomes of the next row: ``edit, role, text`` of the rows that
        take its place.  Without a role, those behind the last row."""
        if self.audit is None:
            self.cost, self.audit = cheapest_edits(bytes(self.rows))
        while self.at < len(self.audit):
            letter = self.audit[self.at]
            if letter != INSERT and role is None:
                return
            self.at += 1
            if letter == KEEP:
                self.state = AFTER[role[0]]
                yield letter, role, text
            elif letter != DELETE:
                wanted = NEXT[self.state]
                self.state = AFTER[wanted]
                yield letter, ROLES[wanted], text if letter == RENAME else ""
            if letter != INSERT:
                return


def in_order(rows: DataFrame, key: str, turn: str, role: str, text: str) -> DataFrame:
    """``key, turn, role, text, code`` so that each conversation lies in one
    partition, first all its codes and then all its texts, by turn.

    ``code`` has the row's first fault; rows with texts have none.
    """
    given = rows.select(F.col(key).alias("key"), F.col(turn).alias("turn"), *[F.coalesce(c, F.lit(" ")).alias(n) for c, n in ((role, "role"), (text, "text"))])
    by_turn = [F.col("turn").asc_nulls_first(), "role", "text"]
    own = given.repartition("key").withColumn("place", F.row_number().over(Window.partitionBy("key").orderBy(*by_turn)))
    own = own.withColumn("times", F.row_number().over(Window.partitionBy("key", "role", "text").orderBy("place")))
    last = F.substring(F.rtrim(F.col("text"), F.lit(" \t\n\v\f\r")), -1, 1)
    fault = F.when(last == "", "blank").when(F.col("times") > 1, "duplicate").when(~last.isin(".", "!", "?"), "truncated").otherwise("")
    nothing = F.lit(None).cast("string")
    twice = F.explode(F.array(F.struct(fault.alias("fault"), nothing.alias("text")), F.struct(nothing.alias("fault"), F.col("text").alias("text"))))
    both = own.select("key", "turn", "role", "place", twice.alias("own")).select("key", "turn", "role", "place", "own.*")
    return both.sortWithinPartitions(F.col("key"), F.col("fault").isNull(), F.col("place"))


REPORT = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"
SOUND_PAIRS = {"su", "ua", "au"}


@dataclass
class Report:
    """Counts of a conversation's faults, and the digest of what it becomes."""

    repair: Repair = field(default_factory=Repair)
    faults: dict[str, int] = field(default_factory=lambda: dict.fromkeys(("blank", "duplicate", "truncated", ""), 0))
    turns: list[int] = field(default_factory=lambda: [0, 0, 0])  # distinct, least, greatest
    illegal: int = 0
    before: str | None = None
    digest: object = field(default_factory=hashlib.sha256)
    parted: bytes = b""

    def describe(self, turn: int | None, role: str, fault: str) -> None:
        self.faults[fault] += 1
        self.illegal += self.before is not None and self.before + role[:1] not in SOUND_PAIRS
        self.before = role[:1]
        if turn is not None and (not self.turns[0] or turn != self.turns[2]):
            self.turns = [self.turns[0] + 1, self.turns[1] if self.turns[0] else turn, turn]
        self.repair.rows.append(row_code(role[:1], fault in ("blank", "duplicate"), fault == "truncated"))

    def write(self, role: str | None, text: str | None) -> None:
        for _, role_now, text_now in self.repair.sound(role, text):
            self.digest.update(self.parted + f"{role_now}:{text_now}".encode())
            self.parted = b"\n"

    def close(self) -> tuple:
        self.write(None, None)
        count, least, greatest = self.turns
        faults = [self.faults[f] for f in ("blank", "duplicate", "truncated")]
        return (greatest - least + 1 - count if count else 0, *faults, self.illegal, self.repair.cost, self.repair.audit, self.digest.hexdigest())


def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[object, list]]:
    """Each row of :func:`in_order` as its key and the other values."""
    for batch in batches:
        yield from zip(batch["key"].to_pylist(), zip(*(batch[n].to_pylist() for n in ("turn", "role", "fault", "text"))))


def reports(rows: DataFrame, key: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """A row for each conversation: its faults, the cheapest edits and a digest.

    Rows are taken by turn, null first, equal ones by role and text; a null role
    or text counts as one space.  A row's first fault counts: ``blank``,
    ``duplicate`` of an earlier role and text, or ``truncated``, without a final
    ``.``, ``!`` or ``?``.  The first two kinds must be deleted.  ``gaps`` are
    turns missing between the first and last, ``illegal`` are neighbours whose
    roles can't follow each other, ``audit`` has the edits' letters, and
    ``repaired_sha256`` is taken of the repaired ``role:text`` lines.  An empty
    table has no conversations; null keys are one.
    """
    ordered = in_order(rows, key, turn, role, text)
    kind = ordered.schema["key"].dataType.simpleString()

    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["key", *(f.split()[0] for f in REPORT.split(", "))]
        types = None
        own, report, done = None, None, []

        def packed() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*done), types)], names)

        def typed() -> Iterator[pa.RecordBatch]:
            nonlocal types
            for batch in batches:
                types = [batch.schema.field("key").type, *[pa.int64()] * 6, pa.string(), pa.string()]
                yield batch

        for at, (turn, role, fault, text) in walk(typed()):
            if report is None or at != own:
                if report:
                    done.append((own, *report.close()))
                    if len(done) == 5000:
                        yield packed()
                        done = []
                own, report = at, Report()
            if fault is None:
                report.write(role, text)
            else:
                report.describe(turn, role, fault)
        if report:
            done.append((own, *report.close()))
            yield packed()

    return ordered.mapInArrow(judged, f"key {kind}, {REPORT}").withColumnRenamed("key", key)


def repaired(rows: DataFrame, key: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """The rows of the repaired conversations: ``key, place, edit, role, text``.

    ``place`` counts from 0; ``edit`` tells whether a row was kept, given another
    role or inserted.  Orders and faults are those of :func:`reports`.
    """
    ordered = in_order(rows, key, turn, role, text)
    kind = ordered.schema["key"].dataType.simpleString()

    def mended(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, repair, place = None, None, 0

        def rows_for(role: str | None, text: str | None) -> list[tuple]:
            nonlocal place
            made = []
            for edit, role_now, text_now in repair.sound(role, text):
                made.append((own, place, edit, role_now, text_now))
                place += 1
            return made

        for batch in batches:
            made = []
            for at, (_, role, fault, text) in walk([batch]):
                if repair is None or at != own:
                    made += rows_for(None, None) if repair else []
                    own, repair, place = at, Repair(), 0
                if fault is None:
                    made += rows_for(role, text)
                else:
                    repair.rows.append(row_code(role[:1], fault in ("blank", "duplicate"), fault == "truncated"))
            key_type = batch.schema.field("key").type
            yield table(made, key_type)
        if repair:
            yield table(rows_for(None, None), key_type)

    def table(made: list[tuple], key_type: pa.DataType) -> pa.RecordBatch:
        types = [key_type, pa.int64(), pa.string(), pa.string(), pa.string()]
        columns = list(zip(*made)) or [()] * len(types)
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["key", "place", "edit", "role", "text"])

    return ordered.mapInArrow(mended, f"key {kind}, place long, edit string, role string, text string").withColumnRenamed("key", key)
