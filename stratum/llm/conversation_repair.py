"""Cheapest repair of the turn structure of damaged conversations.

A sound conversation is empty, or an optional system turn followed by pairs of a user and
an assistant turn. Blank, repeated and cut-off turns, gaps and roles out of order are
counted, and the cheapest edits that restore the structure are found by dynamic
programming over four states (nothing yet, system said, user said, assistant said).

Conversations of any length pass through the workers as sorted streams:

1. From the last turn to the first, the cost of completing the conversation is carried
   from state to state and across Arrow batches. What remains of each turn are two bytes:
   the best edit in each state, and the turn's fault. They are stored in blocks.
2. From the first turn to the last, each block arrives just before the turns it covers,
   and the edits are read off and applied.

A worker holds one batch of turns and one block, however long a conversation is. Texts are
shuffled once; the first pass sees only their digests.
"""

from __future__ import annotations

import hashlib
from collections import Counter, deque
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import count, groupby, islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stratum.plans.joins import materialize

# Turns whose edits are stored together.
BLOCK_TURNS = 1 << 13
# Rows handed back to Spark at a time.
ROWS_OUT = 1000
# In alphabetical order, which decides between equally cheap edits.
EDITS = "DIKR"
DELETE, INSERT, KEEP, REROLE = EDITS
COSTS = {DELETE: 3, INSERT: 2, KEEP: 0, REROLE: 2}
CUT_OFF_COST = 1
FAULTS = (None, "blank", "duplicate", "truncated")
SOUND, BLANK, DUPLICATE, TRUNCATED = range(4)
WHITE_SPACE = " \t\n\x0b\f\r"

START, SYSTEM, USER, ASSISTANT = range(4)
# State after a turn of each role initial, where the structure allows one.
_NEXT = {
    (START, "s"): SYSTEM,
    (START, "u"): USER,
    (SYSTEM, "u"): USER,
    (USER, "a"): ASSISTANT,
    (ASSISTANT, "u"): USER,
}
# The role that may follow in each state, and the state it leads to; a system turn is never made up.
_EXPECTED = {START: ("user", USER), SYSTEM: ("user", USER), USER: ("assistant", ASSISTANT), ASSISTANT: ("user", USER)}
# Cost of ending in each state, by inserting what is missing.
_AT_END = (0, 2 * COSTS[INSERT], COSTS[INSERT], 0)
# Order of the turns of a conversation; the text decides between turns of one number and role.
_PLACE = ("turn", "role", "start", "digest")


@lru_cache(maxsize=None)
def _best_edits(ahead: tuple[int, ...], initial: str, fault: int) -> tuple[tuple[int, ...], int]:
    """Cost from each state before a turn, given those after it, and the best edits, two bits each.

    Costs are relative to the lowest, so there are few different calls. Of equally cheap
    edits the alphabetically first is taken, which makes the whole sequence of edits least.
    """
    options: list[dict[str, int]] = []
    for state in range(4):
        found = {DELETE: COSTS[DELETE] + ahead[state]}
        if fault not in (BLANK, DUPLICATE):
            extra = CUT_OFF_COST if fault == TRUNCATED else 0
            found[REROLE] = COSTS[REROLE] + extra + ahead[_EXPECTED[state][1]]
            if (state, initial) in _NEXT:
                found[KEEP] = extra + ahead[_NEXT[state, initial]]
        options.append(found)
    cost = [min(found.values()) for found in options]
    for _ in range(3):  # an insertion leads to another state before the same turn
        cost = [min(c, COSTS[INSERT] + cost[_EXPECTED[s][1]]) for s, c in enumerate(cost)]
    code = 0
    for state, found in enumerate(options):
        found[INSERT] = COSTS[INSERT] + cost[_EXPECTED[state][1]]
        best = min(edit for edit, value in found.items() if value == cost[state])
        code |= EDITS.index(best) << (2 * state)
    least = min(cost)
    return tuple(c - least for c in cost), code


def _initial(role: str) -> str:
    return role[:1] if role[:1] in ("s", "u", "a") else ""


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*[column.to_pylist() for column in batch.columns])


def _batches(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    while part := list(islice(rows, ROWS_OUT)):
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*part), schema)], schema=schema)


def _plan_edits(turns: Iterator[tuple]) -> Iterator[tuple]:
    """Blocks of edits for (conv_id, place, fault) in reverse order, each with the place of its first turn."""
    before, ahead, edits = None, _AT_END, []
    for conv_id, *place, fault in turns:
        if edits and (conv_id != before[0] or len(edits) == BLOCK_TURNS):
            yield (*before, b"".join(reversed(edits)))
            edits = []
        if before is None or conv_id != before[0]:
            ahead = _AT_END
        ahead, code = _best_edits(ahead, _initial(place[1]), fault)
        edits.append(bytes((code, fault)))
        before = (conv_id, *place)
    if edits:
        yield (*before, b"".join(reversed(edits)))


def _apply_edits(records: Iterator[tuple]) -> Iterator[tuple]:
    """Edits of all conversations in order, from (conv_id, turn, role, text, edits) records.

    A record holds a turn or a block of edits, which comes no later than its first turn.
    Yields conv_id, step, edit, fault, turn and said_by of the given turn, role and text.
    """
    for conv_id, group in groupby(records, key=lambda r: r[0]):
        state, steps, codes = START, count(), deque()

        def insertion() -> tuple:
            return conv_id, next(steps), INSERT, None, None, None, _EXPECTED[state][0], ""

        for _, turn, role, text, edits in group:
            if edits is not None:
                codes.append(iter(edits))
                continue
            while (code := next(codes[0], None)) is None:
                codes.popleft()
            fault = next(codes[0])
            while (edit := EDITS[code >> (2 * state) & 3]) == INSERT:
                yield insertion()
                state = _EXPECTED[state][1]
            new_role = role
            if edit == KEEP:
                state = _NEXT[state, _initial(role)]
            elif edit == REROLE:
                new_role, state = _EXPECTED[state]
            yield conv_id, next(steps), edit, FAULTS[fault], turn, role, new_role, text
        while state in (SYSTEM, USER):
            yield insertion()
            state = _EXPECTED[state][1]


def _reports(edits: Iterator[tuple]) -> Iterator[tuple]:
    """One row of counts, edits and checksum per conversation, from its edits in order."""
    for conv_id, group in groupby(edits, key=lambda e: e[0]):
        faults, cost, illegal, audit = Counter(), 0, 0, bytearray()
        turns, first, last, speaker = 0, None, None, None
        sha, kept = hashlib.sha256(), 0
        for _, _, edit, fault, turn, said_by, role, text in group:
            audit += edit.encode()
            cost += COSTS[edit]
            if edit != INSERT:
                faults[fault] += 1
                illegal += speaker is not None and speaker + said_by[:1] not in ("su", "ua", "au")
                speaker = said_by[:1]
            if turn is not None and turn != last:
                turns, last, first = turns + 1, turn, turn if first is None else first
            if edit != DELETE:
                cost += CUT_OFF_COST * (fault == "truncated")
                sha.update(f"{chr(10) if kept else ''}{role}:{text}".encode())
                kept += 1
        gaps = last - first + 1 - turns if turns else 0
        counts = [faults[fault] for fault in FAULTS[1:]]
        yield conv_id, gaps, *counts, illegal, cost, audit.decode(), sha.hexdigest()


_BLOCKS = pa.schema(
    [("conv_id", pa.string()), ("turn", pa.int64()), ("role", pa.string()), ("start", pa.string())]
    + [("digest", pa.binary()), ("edits", pa.binary())]
)
_EDITED = pa.schema(
    [("conv_id", pa.string()), ("step", pa.int64()), ("edit", pa.string()), ("fault", pa.string())]
    + [("turn", pa.int64()), ("said_by", pa.string()), ("role", pa.string()), ("text", pa.string())]
)
_REPORT = pa.schema(
    [("conv_id", pa.string())]
    + [(name, pa.int64()) for name in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
    + [("audit", pa.string()), ("repaired_sha256", pa.string())]
)
_DDL = {pa.string(): "string", pa.int64(): "long", pa.binary(): "binary"}


def _mapped(df: DataFrame, work: Callable[[Iterator[tuple]], Iterator[tuple]], schema: pa.Schema) -> DataFrame:
    """The sorted rows of each partition as one stream through ``work``."""
    ddl = ", ".join(f"{f.name} {_DDL[f.type]}" for f in schema)
    return df.mapInArrow(lambda batches: _batches(work(_rows(batches)), schema), ddl)


def _planned(turns: DataFrame) -> DataFrame:
    """All turns with the blocks of edits that cover them, sorted for :func:`_apply_edits`."""
    text = F.coalesce("text", F.lit(""))
    said = turns.select(
        F.col("conv_id").cast("string").alias("conv_id"),
        F.col("turn").cast("long").alias("turn"),
        F.coalesce("role", F.lit("")).alias("role"),
        F.substring(text, 1, 32).alias("start"),
        F.unhex(F.sha2(text, 256)).alias("digest"),
        text.alias("text"),
    )
    bare = F.rtrim(F.col("text"), F.lit(WHITE_SPACE))
    light = said.select("conv_id", *_PLACE, (bare == "").alias("blank"), (~F.right(bare, F.lit(1)).isin(*".!?")).alias("open"))
    alike = Window.partitionBy("conv_id", "role", "digest").orderBy(F.col("turn").asc_nulls_first())
    copies = light.repartition("conv_id").withColumn("copy", F.row_number().over(alike))
    fault = F.when(F.col("blank"), BLANK).when(F.col("copy") > 1, DUPLICATE).when(F.col("open"), TRUNCATED).otherwise(SOUND)
    from_last = [F.col("turn").desc_nulls_last(), *[F.col(c).desc() for c in (*_PLACE[1:], "copy")]]
    backwards = copies.withColumn("fault", fault).sortWithinPartitions("conv_id", *from_last)
    blocks = materialize(_mapped(backwards.select("conv_id", *_PLACE, "fault"), _plan_edits, _BLOCKS))

    nothing: Column = F.lit(None)
    both = said.withColumn("edits", nothing.cast("binary")).unionByName(blocks.withColumn("text", nothing.cast("string")))
    from_first = [F.col("turn").asc_nulls_first(), *_PLACE[1:], F.col("edits").isNull()]
    return both.repartition("conv_id").sortWithinPartitions("conv_id", *from_first).select("conv_id", "turn", "role", "text", "edits")


def repair_turns(turns: DataFrame) -> DataFrame:
    """Every edit that repairs the conversations of ``turns`` (conv_id, turn, role, text).

    Returns conv_id, step (from 0), edit (K keep, R change the role, D delete, I insert),
    fault (blank, duplicate, truncated or null), turn and said_by as given (null for
    inserted turns), and role and text as repaired. Without the deleted ones the rows are
    the repaired conversations.

    Turns follow their number, nulls first, then role and text; null roles and texts count
    as empty, repeated rows as duplicates. Rows without a conv_id form one conversation.
    Other columns do not matter, and an empty table gives no rows.
    """
    edited = _mapped(_planned(turns), _apply_edits, _EDITED)
    return edited.withColumn("conv_id", F.col("conv_id").cast(turns.schema["conv_id"].dataType))


def repair_report(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Per conversation, its faults, the cheapest edits and a checksum of the repaired turns.

    Returns conv_id, gaps (turn numbers missing between the first and the last), blank,
    duplicate, truncated, illegal (neighbours whose roles may not follow each other), cost,
    audit (the edits' initials) and repaired_sha256 (of ``role:text`` lines).
    ``conversations`` (conv_id) adds conversations of which no turn is left. See
    :func:`repair_turns` for how turns are read.
    """
    found = _mapped(_planned(turns), lambda records: _reports(_apply_edits(records)), _REPORT)
    found = found.withColumn("conv_id", F.col("conv_id").cast(turns.schema["conv_id"].dataType))
    if conversations is None:
        return found
    ids = conversations.select("conv_id").distinct()
    known = ids.join(found.withColumnRenamed("conv_id", "found_id"), F.col("conv_id").eqNullSafe(F.col("found_id")), "left")
    empty = {"audit": "", "repaired_sha256": hashlib.sha256().hexdigest()}
    return known.select("conv_id", *[F.coalesce(f.name, F.lit(empty.get(f.name, 0))).alias(f.name) for f in _REPORT if f.name != "conv_id"])
