"""Repairs damaged conversations with the fewest and cheapest edits.

A sound conversation is empty, or an optional system turn followed by pairs of a user turn and
an assistant turn. Turns may be kept, given another role, deleted or inserted, each at a cost
(:data:`COSTS`). Blank turns and turns that repeat an earlier one must go, and a turn that
breaks off costs more when it stays.

The cheapest edits come from the cost of finishing from each of four states, row by row from the
last one to the first. Less its smallest entry, such a vector of four costs takes few values, so
the way of the Four Russians applies: a table made once holds the vector before every block of
``BLOCK`` rows, for each vector behind it and all possible contents. Rows then go by in blocks,
one lookup each. To trace the edits, a stretch of blocks is expanded backward from the vector
behind it, which tells at every row which edits are part of a cheapest repair; of these the first
in the alphabet is taken, so ties don't depend on anything else.

A conversation is never held whole. It passes twice through one task: its last row first, as one
digit per row, leaving the vector behind every stretch; then its first row first, with texts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeload.llm.tables import saved
from lakeload.llm.words import BLANKS, WORD

#: Costs of an edit; a turn that breaks off adds "broken" unless it is deleted.
COSTS = {"K": 0, "R": 1, "D": 2, "I": 5, "broken": 5}

#: States: nothing yet, after the system turn, after a user turn, after an assistant turn.
START, OPENED, ASKED, ANSWERED = range(4)
#: The role that a new or changed turn gets in each state, and the state behind it.
WANTED = ("user", "user", "assistant", "user")
BEHIND = (ASKED, ASKED, ANSWERED, ASKED)
#: State behind a kept turn, by state and initial of the role.
KEPT = ({"s": OPENED, "u": ASKED}, {"u": ASKED}, {"a": ANSWERED}, {"u": ASKED})
#: Edits behind the last row, by state.
ENDING = ("", "II", "I", "")

#: A row as a digit: 0 no row, 1 must go, 2 to 5 sound and 6 to 9 broken off, by initial.
INITIALS = ("s", "u", "a", "")
DIGITS, BLOCK, STRETCH = 10, 4, 4096


def _before(after: tuple[int, ...], digit: int) -> tuple[tuple[int, ...], list[str]]:
    """Cost of finishing from each state before a row, given those behind it, and the edits
    that lead over the row, first in the alphabet among the cheapest."""
    if digit == 0:
        return after, [""] * 4
    initial = INITIALS[(digit - 2) % 4] if digit > 1 else ""
    stays = COSTS["broken"] if digit > 5 else 0
    edits = []
    for state in range(4):
        options = {"D": COSTS["D"] + after[state]}
        if digit > 1:
            options["R"] = COSTS["R"] + stays + after[BEHIND[state]]
            if initial in KEPT[state]:
                options["K"] = COSTS["K"] + stays + after[KEPT[state][initial]]
        edits.append(options)
    cost = [min(o.values()) for o in edits]
    for _ in range(4):  # inserted turns may follow each other
        cost = [min(cost[s], COSTS["I"] + cost[BEHIND[s]]) for s in range(4)]
    for state in range(4):
        edits[state]["I"] = COSTS["I"] + cost[BEHIND[state]]

    def first(state: int) -> str:
        edit = min(e for e, c in edits[state].items() if c == cost[state])
        return edit + first(BEHIND[state]) if edit == "I" else edit

    return tuple(cost), [first(state) for state in range(4)]


@cache
def tables() -> tuple[np.ndarray, np.ndarray, list[list[list[str]]]]:
    """The vectors before a row and before a block, as numbers, by the number of the vector
    behind and the digit or digits; and the edits over a row. Number 0 is the end."""
    end = tuple(COSTS["I"] * len(edits) for edits in ENDING)
    number, todo, single, edits = {end: 0}, [end], [], []
    for vector in todo:  # grows while it is read
        row, ways = [], []
        for digit in range(DIGITS):
            cost, way = _before(vector, digit)
            cost = tuple(c - min(cost) for c in cost)
            if cost not in number:
                number[cost] = len(todo)
                todo.append(cost)
            row.append(number[cost])
            ways.append(way)
        single.append(row)
        edits.append(ways)
    single = np.array(single)
    block = np.arange(len(single))[:, None]
    for _ in range(BLOCK):  # one more row in front of the block each time
        block = single[block].transpose(0, 2, 1).reshape(len(single), -1)
    return single, block, edits


def vector_before(digits: bytes, after: int) -> int:
    """Number of the vector before these rows, block by block from the last."""
    block = tables()[1]
    rows = np.frombuffer(digits.rjust(-(-len(digits) // BLOCK) * BLOCK, b"\0"), np.uint8).reshape(-1, BLOCK)
    for code in (rows @ DIGITS ** np.arange(BLOCK - 1, -1, -1))[::-1].tolist():
        after = block[after, code]
    return int(after)


def ways_over(digits: bytes, after: int) -> list[list[str]]:
    """For each of these rows, the edits that lead over it from each state."""
    single, _, edits = tables()
    ways = []
    for digit in reversed(digits):
        ways.append(edits[after][digit])
        after = single[after, digit]
    return ways[::-1]


def _digit(role: Column, text: Column, repeated: Column) -> Column:
    initial = F.substring(role, 1, 1)
    by_role = F.when(initial == "s", 0).when(initial == "u", 1).when(initial == "a", 2).otherwise(3)
    broken = ~text.rlike(r"[.!?][ \t-\r]*\z")
    return F.when(repeated | ~text.rlike(WORD), 1).otherwise(by_role + F.when(broken, 6).otherwise(2)).cast("int")


def _stretches(rows: DataFrame) -> DataFrame:
    """conv_id, pos of the first row, digits and the vector behind, for every stretch."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv, first, digits, after, done = None, None, bytearray(), 0, []
        for batch in batches:
            for key, pos, digit in zip(*(c.to_pylist() for c in batch.columns)):
                if digits and (key != conv or len(digits) == STRETCH):
                    held = bytes(reversed(digits))
                    done.append((conv, first, held, after))
                    after = vector_before(held, after) if key == conv else 0
                    digits = bytearray()
                conv, first = key, pos
                digits.append(digit)
            yield batch_of(done)
            done = []
        if digits:
            yield batch_of([(conv, first, bytes(reversed(digits)), after)])

    schema = pa.schema([("conv_id", pa.int64()), ("pos", pa.int64()), ("digits", pa.binary()), ("after", pa.int32())])

    def batch_of(found: list[tuple]) -> pa.RecordBatch:
        columns = zip(*found) if found else [[]] * 4
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, schema.types)], schema=schema)

    last_first = rows.repartition("conv_id").sortWithinPartitions("conv_id", F.desc("pos"))
    return last_first.mapInArrow(run, "conv_id long, pos long, digits binary, after int")


REPAIRED = (
    "conv_id long, turn long, fault string, edit string, role string, text string, old_role string"
)


def repaired(turns: DataFrame) -> DataFrame:
    """The edits of the cheapest repair of every conversation, sorted by conversation within
    partitions and in order.

    ``turns`` has conv_id, turn, role and text; other columns are left out. Rows are taken by
    turn (null first), then role and text. Null roles and texts count as empty, and rows without
    conv_id form one conversation.

    One row per edit: K (kept), R (other role), D (deleted), I (inserted, with neither turn nor
    old role). ``role`` and ``text`` are those of the repaired conversation, null for a deleted
    turn. ``fault`` is the first of blank, duplicate (role and text as in an earlier row) and
    truncated (the last word doesn't end in ``.``, ``!`` or ``?``) that applies to the old row.
    """
    rows = turns.select(
        F.col("conv_id").cast("long"), F.col("turn").cast("long"),
        *[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")],
    )
    order = ["conv_id", "turn", "role"]
    # Partition bounds are chosen from samples on the driver, which needn't see whole texts.
    dealt = rows.repartitionByRange(*order, F.substring("text", 1, 40)).sortWithinPartitions(*order, "text")
    rows = saved(dealt.withColumn("pos", F.monotonically_increasing_id()), "ordered-turns")

    first = rows.groupBy("conv_id", "role", F.unhex(F.sha2("text", 256))).agg(F.min("pos").alias("pos"))
    marked = rows.join(first.select("pos", F.lit(True).alias("first")), "pos", "left")
    digits = marked.select("conv_id", "pos", _digit(F.col("role"), F.col("text"), F.col("first").isNull()).alias("digit"))
    plans = _stretches(digits)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv, state, ways, last = object(), START, iter(()), None
        names = [c.split()[0] for c in REPAIRED.split(", ")]
        types = [pa.int64(), pa.int64(), *[pa.string()] * 5]

        def ending() -> list[tuple]:
            roles = {"I": ("assistant",), "II": ("user", "assistant"), "": ()}[ENDING[state]]
            return [(conv, None, None, "I", role, "", None) for role in roles]

        for batch in batches:
            out = []
            for key, turn, role, text, held, after in zip(*(c.to_pylist() for c in batch.columns)):
                if key != conv:
                    out += ending()
                    conv, state = key, START
                if held is not None:
                    ways = iter(zip(held, ways_over(held, after)))
                    continue
                digit, way = next(ways)
                fault = None if 2 <= digit <= 5 else "truncated" if digit > 5 else "duplicate" if text.strip(BLANKS) else "blank"
                for edit in way[state]:
                    if edit == "D":
                        out.append((conv, turn, fault, edit, None, None, role))
                        continue
                    new = role if edit == "K" else WANTED[state]
                    state = KEPT[state][role[:1]] if edit == "K" else BEHIND[state]
                    out.append((conv, None, None, edit, new, "", None) if edit == "I" else (conv, turn, fault, edit, new, text, role))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out) if out else [[]] * 7, types)], names)
        out = ending()
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out) if out else [[]] * 7, types)], names)

    none = lambda kind, *names: [F.lit(None).cast(kind).alias(n) for n in names]
    both = plans.select("conv_id", "pos", *none("long", "turn"), *none("string", "role", "text"), "digits", "after").unionByName(
        rows.select("conv_id", "pos", "turn", "role", "text", *none("binary", "digits"), *none("int", "after"))
    )
    in_order = both.repartition("conv_id").sortWithinPartitions("conv_id", "pos", F.col("digits").isNull())
    return in_order.drop("pos").mapInArrow(run, REPAIRED)


SUMMARY = (
    "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, "
    "audit string, repaired_sha256 string"
)


def summed_up(edits: DataFrame) -> DataFrame:
    """One row per conversation of :func:`repaired`, whose rows are taken as they lie.

    ``gaps`` counts turn numbers missing between the first and the last, ``illegal`` neighbours
    that may not follow each other in the old conversation, ``audit`` strings the edits
    together, and ``repaired_sha256`` is the digest of the repaired turns.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [c.split()[0] for c in SUMMARY.split(", ")]
        types = [pa.int64()] * 7 + [pa.string()] * 2
        conv, now = object(), None

        def close() -> tuple:
            gaps = now["high"] - now["low"] + 1 - now["turns"] if now["turns"] else 0
            faults = [now[k] for k in ("blank", "duplicate", "truncated", "illegal", "cost")]
            return (conv, gaps, *faults, "".join(now["audit"]), now["digest"].hexdigest())

        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows) if rows else [[]] * 9, types)], names)

        for batch in batches:
            done = []
            for key, turn, fault, edit, role, text, old in zip(*(c.to_pylist() for c in batch.columns)):
                if key != conv:
                    if now:
                        done.append(close())
                    conv = key
                    now = dict.fromkeys(("blank", "duplicate", "truncated", "illegal", "cost", "turns"), 0)
                    now |= {"low": None, "high": None, "before": None, "audit": [], "digest": hashlib.sha256(), "some": False}
                if edit != "I":
                    if turn is not None and turn != now["high"]:
                        now["low"] = turn if now["low"] is None else now["low"]
                        now["high"], now["turns"] = turn, now["turns"] + 1
                    if now["before"] is not None and now["before"] + old[:1] not in ("su", "ua", "au"):
                        now["illegal"] += 1
                    now["before"] = old[:1]
                    if fault:
                        now[fault] += 1
                now["cost"] += COSTS[edit] + (COSTS["broken"] if fault == "truncated" and edit != "D" else 0)
                now["audit"].append(edit)
                if edit != "D":
                    now["digest"].update(("\n" * now["some"] + f"{role}:{text}").encode())
                    now["some"] = True
            yield batch_of(done)
        if now:
            yield batch_of([close()])

    return edits.mapInArrow(run, SUMMARY)


def repair_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """What was wrong with every conversation and how it is repaired.

    Returns one row for each distinct conv_id of ``conversations``; those without a row in
    ``turns`` have zeros, no edits and the digest of an empty text.
    """
    found = summed_up(repaired(turns)).withColumnRenamed("conv_id", "_conv")
    ids = conversations.select(F.col("conv_id").cast("long")).distinct()
    whole = ids.join(found, F.col("conv_id").eqNullSafe(F.col("_conv")), "left").drop("_conv")
    missing = {name: 0 for name in whole.columns[1:-2]}
    return whole.na.fill(missing | {"audit": "", "repaired_sha256": hashlib.sha256().hexdigest()})
