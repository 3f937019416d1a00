"""Repairs conversations whose turns are missing, repeated, blank, cut off or mislabelled.

A good conversation has an optional system message and then pairs of a user and an
assistant message. Every row is kept, gets another role, or is deleted, and the
cheapest edits are found with one of four states between rows: nothing yet, or after
a system, user or assistant message.

Putting in an empty message (cost 5) is never cheapest: deleting the message that it
would pair with, and if nothing else is left the system message too, costs 4 at most.
So an edit is one letter a row, and edits of equal cost compare letter by letter.

The edits come from divide and conquer in linear space. Costs forwards from the start
and backwards from the end meet in the middle, the cheapest state there is fixed, and
both halves are solved alone. Very long conversations lie in several blocks of rows.
A block's costs between any two states are a small table, so the same search first
fixes the states between blocks and each block is then solved in a task of its own.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from setlens.storage import stored

RELABEL, DELETE, CUT_OFF = 1, 2, 5
SPACES = " \t\n\x0b\f\r"
#: Rows of a block, as a power of two.
BLOCK_BITS = 14

START, SYSTEM, USER, ASSISTANT = range(4)
COMPLETE = (START, ASSISTANT)
#: What a row is, as a letter from "A" on: its role (the place here), plus four times its fault.
ROLES = "sua"
FINE, BLANK, DUPLICATE, TRUNCATED = range(4)
#: States that may come before a message of each role, by the state after it.
_BEFORE = {SYSTEM: (START,), USER: (START, SYSTEM, ASSISTANT), ASSISTANT: (USER,)}
EMPTY_HASH = hashlib.sha256(b"").hexdigest()

#: ``(state before, state after, cost, order)``. Steps with the same state before compare by ``order``.
Moves = tuple[tuple[int, int, int, int], ...]


def _row_moves(letter: str) -> tuple[dict[tuple[int, int], str], Moves]:
    """A row's edit for each pair of states, and what the edits cost."""
    fault, role = divmod(ord(letter) - 65, 4)
    edits = {(state, state): ("D", DELETE) for state in range(4)}
    if fault in (FINE, TRUNCATED):
        extra = CUT_OFF if fault == TRUNCATED else 0
        for after, befores in _BEFORE.items():
            for before in befores:
                if after == role + 1:
                    edits[before, after] = ("K", extra)
                elif after != SYSTEM:
                    edits[before, after] = ("R", RELABEL + extra)
    moves = tuple((*states, cost, ord(edit)) for states, (edit, cost) in edits.items())
    return {states: edit for states, (edit, _) in edits.items()}, moves


_ROWS = {chr(65 + i): _row_moves(chr(65 + i)) for i in range(16)}


def _forward(steps: list[Moves], entry: int) -> dict[int, tuple[int, int]]:
    """Each reachable state's least cost, and the rank of its edits among those of the other states."""
    best = {entry: (0, 0)}
    for moves in steps:
        reached: dict[int, tuple[int, int, int]] = {}
        for before, after, cost, order in moves:
            if before in best:
                option = (best[before][0] + cost, best[before][1], order)
                if after not in reached or option < reached[after]:
                    reached[after] = option
        ranked = sorted(reached, key=lambda state: reached[state][1:])
        best = {state: (reached[state][0], rank) for rank, state in enumerate(ranked)}
    return best


def _backward(steps: list[Moves], leave: int) -> dict[int, int]:
    """Each state's least cost to end in the state ``leave``."""
    best = {leave: 0}
    for moves in reversed(steps):
        reached: dict[int, int] = {}
        for before, after, cost, _ in moves:
            if after in best:
                reached[before] = min(best[after] + cost, reached.get(before, best[after] + cost))
        best = reached
    return best


def crossings(steps: list[Moves], entry: int, leave: int) -> list[int]:
    """The state after each step of the cheapest way from ``entry`` to ``leave``; of equal ones the first by order."""
    if len(steps) == 1:
        return [leave]
    left, right = steps[: len(steps) // 2], steps[len(steps) // 2 :]
    there, back = _forward(left, entry), _backward(right, leave)
    middle = min((cost + back[state], rank, state) for state, (cost, rank) in there.items() if state in back)[2]
    return crossings(left, entry, middle) + crossings(right, middle, leave)


def _end(steps: list[Moves], entry: int) -> int:
    there = _forward(steps, entry)
    return min((there[state], state) for state in COMPLETE if state in there)[1]


@lru_cache(maxsize=50_000)
def _solved(letters: str, entry: int, leave: int | None) -> tuple[str, int, bytes]:
    """``(edits, cost, roles)`` of a block; ``roles`` has the state after each row, 0 if it is deleted."""
    steps = [_ROWS[x][1] for x in letters]
    if leave is None:
        leave = _end(steps, entry)
    cost = _forward(steps, entry)[leave][0]
    edits, roles, before = [], bytearray(), entry
    for letter, after in zip(letters, crossings(steps, entry, leave)):
        edits.append(_ROWS[letter][0][before, after])
        roles.append(0 if edits[-1] == "D" else after)
        before = after
    return "".join(edits), cost, bytes(roles)


def cheapest_edits(letters: str) -> tuple[str, int]:
    """The edits of a whole conversation, one of K, R and D a row, and their cost."""
    return _solved(letters, START, None)[:2] if letters else ("", 0)


def _solve_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        letters, entries, leaves = (batch.column(c).to_pylist() for c in ("letters", "entry", "leave"))
        found = [_solved(*block) for block in zip(letters, entries, leaves)]
        runs = batch.column("runs")
        lengths = pc.utf8_length(runs.flatten().field("letters")).to_numpy(zero_copy_only=False)
        roles = np.frombuffer(b"".join(x[2] for x in found), np.uint8)[np.cumsum(lengths) - lengths]  # only a run's first row can stay
        new = [pa.array([x[0] for x in found], pa.string()), pa.array([x[1] for x in found], pa.int64())]
        offsets = np.concatenate(([0], np.cumsum(pc.list_value_length(runs).to_numpy(zero_copy_only=False))))
        new.append(pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(roles, pa.int32())))
        kept = [batch.column(c) for c in ("conv_id", "block", "letters", "runs")]
        yield pa.RecordBatch.from_arrays([*kept, *new], ["conv_id", "block", "letters", "runs", "edits", "cost", "roles"])


def _block_costs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each way through a block: states, cost, and the order among ways from the same state."""
    for batch in batches:
        rows = []
        for conv_id, block, letters in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "block", "letters"))):
            steps = [_ROWS[x][1] for x in letters]
            ways = {entry: _forward(steps, entry) for entry in range(4)}
            rows += [(conv_id, block, a, b, *way) for a, found in ways.items() for b, way in found.items()]
        names = ["conv_id", "block", "before", "after", "cost", "rank"]
        columns = zip(*rows) if rows else [[]] * len(names)
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names)


def _fix_block_states(ways: pd.DataFrame) -> pd.DataFrame:
    """The states before and after each block of one conversation."""
    ways = ways.sort_values(["block", "before", "after"])
    blocks, steps = [], []
    for block, own in ways.groupby("block"):
        blocks.append(block)
        steps.append(tuple(own[["before", "after", "cost", "rank"]].itertuples(index=False, name=None)))
    leaves = crossings(steps, START, _end(steps, START))
    return pd.DataFrame({"conv_id": ways["conv_id"].iloc[0], "block": blocks, "entry": [START, *leaves[:-1]], "leave": leaves})


def _runs(rows: DataFrame) -> DataFrame:
    """``conv_id, place, letters``: equal rows of a turn together, a letter for each of them."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    last = F.substring(F.rtrim(text, F.lit(SPACES)), -1, 1)
    known = F.instr(F.lit(ROLES), F.substring(role, 1, 1))
    role_no = F.when((F.length(role) > 0) & (known > 0), known - 1).otherwise(3)
    fault = F.when(last == "", BLANK).when(last.isin(".", "!", "?"), FINE).otherwise(TRUNCATED)
    runs = rows.select("conv_id", _place(role, text).alias("place"), role_no.alias("role_no"), fault.alias("fault"))
    runs = stored(runs.groupBy("conv_id", "place", "role_no", "fault").agg(F.count(F.lit(1)).cast("int").alias("n")), "turns")

    turn = F.struct(F.isnotnull("place.turn").alias("known"), "place.turn")  # rows without a turn come first
    several = runs.groupBy(F.col("conv_id").alias("_conv"), F.col("place.key").alias("_key")).agg(
        F.min(turn).alias("_first"), F.count(F.lit(1)).alias("_n")
    )
    same = F.col("conv_id").eqNullSafe(F.col("_conv")) & (F.col("place.key") == F.col("_key"))
    runs = runs.join(several.where("_n > 1"), same, "left")

    def letters(fault: Column | int, times: Column | int) -> Column:
        return F.repeat(F.char(65 + F.col("role_no") + 4 * fault), times)

    first = F.col("_first").isNull() | F.col("place.turn").eqNullSafe(F.col("_first.turn"))
    written = (
        F.when(F.col("fault") == BLANK, letters(F.lit(BLANK), F.col("n")))
        .when(first, F.concat(letters(F.col("fault"), F.lit(1)), letters(F.lit(DUPLICATE), F.col("n") - 1)))
        .otherwise(letters(F.lit(DUPLICATE), F.col("n")))
    )
    return runs.select("conv_id", "place", written.alias("letters"))


def _place(role: Column, text: Column) -> Column:
    """Where a row stands in its conversation: by turn, then role and text. ``key`` tells role and text apart."""
    key = F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text)))
    return F.struct(F.col("turn").cast("long").alias("turn"), role.alias("role"), F.substring(text, 1, 32).alias("head"), key.alias("key"))


def _blocks(runs: DataFrame) -> DataFrame:
    """``conv_id, block, letters, runs``: at most ``2**BLOCK_BITS`` runs of one conversation in their order."""
    ordered = runs.repartitionByRange("conv_id", "place").sortWithinPartitions("conv_id", "place")
    numbered = ordered.withColumn("at", F.monotonically_increasing_id())
    block = F.shiftright("at", BLOCK_BITS).alias("block")
    listed = F.array_sort(F.collect_list(F.struct("at", "place", "letters")))
    found = numbered.groupBy("conv_id", block).agg(listed.alias("runs"))
    return stored(found.withColumn("letters", F.array_join("runs.letters", "")), "conversation-blocks")


def _hash_messages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The hash of each conversation's messages. A message's new role is the row before its text."""
    nothing = object()
    conversation, state, role = nothing, None, None
    for batch in batches:
        done = []
        for conv_id, new_role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "new_role", "text"))):
            if conv_id != conversation:
                if state is not None:
                    done.append((conversation, state.hexdigest()))
                conversation, state, role = conv_id, None, None
            if new_role is not None:
                role = new_role
            elif role is not None:
                if state is None:
                    state = hashlib.sha256()
                else:
                    state.update(b"\n")
                state.update(f"{role}:{text}".encode())
                role = None
        columns = list(zip(*done)) or [[], []]
        yield pa.RecordBatch.from_arrays([pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.string())], ["conv_id", "repaired_sha256"])
    if state is not None:
        yield pa.RecordBatch.from_arrays([pa.array([conversation], pa.int64()), pa.array([state.hexdigest()])], ["conv_id", "repaired_sha256"])


def _edited(rows: DataFrame) -> DataFrame:
    """Blocks with their edits, stored."""
    blocks = _blocks(_runs(rows))
    split = blocks.groupBy(F.col("conv_id").alias("_conv")).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select("_conv")
    ways = blocks.join(split, F.col("conv_id").eqNullSafe(F.col("_conv")), "left_semi").select("conv_id", "block", "letters")
    ways = ways.mapInArrow(_block_costs, "conv_id long, block long, before long, after long, cost long, rank long")
    fixed = ways.groupBy("conv_id").applyInPandas(_fix_block_states, "conv_id long, block long, entry long, leave long")
    fixed = fixed.select(F.col("conv_id").alias("_conv"), F.col("block").alias("_block"), "entry", "leave")
    same = F.col("conv_id").eqNullSafe(F.col("_conv")) & (F.col("block") == F.col("_block"))
    known = blocks.join(fixed, same, "left").select("conv_id", "block", "letters", "runs", F.coalesce("entry", F.lit(START)).alias("entry"), "leave")
    runs = blocks.schema["runs"].dataType.simpleString()
    schema = f"conv_id long, block long, letters string, runs {runs}, edits string, cost long, roles array<int>"
    return stored(known.mapInArrow(_solve_blocks, schema), "conversation-edits")


def repaired_messages(rows: DataFrame, edited: DataFrame) -> DataFrame:
    """``conv_id, place, new_role, text``: each remaining message as two rows, first its new role, then its text."""
    kept = F.filter(F.arrays_zip(F.col("runs.place").alias("place"), F.col("roles").alias("state")), lambda r: r["state"] > 0)
    kept = edited.select("conv_id", F.inline(kept))
    letter = F.substring(F.lit(ROLES), F.col("state"), F.lit(1))
    role = F.when(letter == F.substring("place.role", 1, 1), F.col("place.role")).when(letter == "u", "user").otherwise("assistant")
    roles = kept.select("conv_id", "place", role.alias("new_role"), F.lit(None).cast("string").alias("text"))
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    texts = rows.select("conv_id", _place(role, text).alias("place"), F.lit(None).cast("string").alias("new_role"), text.alias("text"))
    return roles.unionByName(texts)


def _count(letters: str, fault: int) -> Column:
    own = "".join(chr(65 + 4 * fault + role) for role in range(4))
    return F.length(letters) - F.length(F.translate(letters, own, ""))


def _totals(edited: DataFrame) -> DataFrame:
    """``_id`` and all results but the hash; a block also looks at the end of the one before."""
    turns = F.array_compact("runs.place.turn")
    each = edited.select(
        "conv_id", "block", "edits", "cost",
        F.array_min(turns).alias("low"), F.array_max(turns).alias("high"), F.size(F.array_distinct(turns)).alias("turns"),
        *[_count("letters", fault).alias(name) for name, fault in (("blank", BLANK), ("duplicate", DUPLICATE), ("truncated", TRUNCATED))],
        F.translate("letters", "".join(chr(65 + i) for i in range(16)), (ROLES + "-") * 4).alias("roles"),
    )
    before = Window.partitionBy("conv_id").orderBy("block")
    each = each.withColumn("joined", F.concat(F.coalesce(F.lag(F.substring("roles", -1, 1)).over(before), F.lit("")), "roles"))
    each = each.withColumn("again", F.coalesce((F.lag("high").over(before) == F.col("low")).cast("int"), F.lit(0)))
    illegal = F.length("joined") - 1 - F.regexp_count("joined", F.lit("(?=su|ua|au)"))
    missing = F.max("high") - F.min("low") + 1 - F.sum(F.col("turns") - F.col("again"))
    return each.groupBy(F.col("conv_id").alias("_id")).agg(
        F.coalesce(missing, F.lit(0)).cast("long").alias("gaps"),
        *[F.sum(c).cast("long").alias(c) for c in ("blank", "duplicate", "truncated")],
        F.sum(illegal).cast("long").alias("illegal"),
        F.sum("cost").alias("cost"),
        F.array_join(F.array_sort(F.collect_list(F.struct("block", "edits")))["edits"], "").alias("audit"),
    )


def repair_conversations(rows: DataFrame) -> DataFrame:
    """A row for each conversation of ``rows`` (conv_id, turn, role, text) with its faults and its repair.

    ``gaps`` counts the turns missing between the first and the last one. A row's first fault
    counts: ``blank``, ``duplicate`` (role and text seen earlier) or ``truncated`` (doesn't end in
    a full stop, question or exclamation mark). ``illegal`` counts neighbours whose roles can't
    follow each other. ``audit`` has a letter for each row, Keep, Relabel or Delete, and ``cost`` is
    what these edits cost. ``repaired_sha256`` is the hash of the remaining ``role:text``, one a line.

    Rows are taken by turn, those without one first, then by role and text (its first 32
    characters, then its hash). Null roles and texts count as empty, a null conv_id names a
    conversation of its own, and repeated rows are duplicates. One task reads all remaining texts
    of a conversation for its hash, but never holds them together.
    """
    rows = rows.select(F.col("conv_id").cast("long"), "turn", "role", "text")
    edited = _edited(rows)
    messages = repaired_messages(rows, edited).repartition("conv_id")
    ordered = messages.sortWithinPartitions("conv_id", "place", F.isnotnull("text")).select("conv_id", "new_role", "text")
    hashes = ordered.mapInArrow(_hash_messages, "conv_id long, repaired_sha256 string")
    joined = _totals(edited).join(hashes, F.col("_id").eqNullSafe(F.col("conv_id")), "left")
    columns = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"]
    return joined.select(F.col("_id").alias("conv_id"), *columns, F.coalesce("repaired_sha256", F.lit(EMPTY_HASH)).alias("repaired_sha256"))
