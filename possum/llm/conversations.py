"""Repairing the structure of conversations: an optional system turn, then user and assistant in turn.

Turns may be kept (K), given another role (R, to user or assistant) or deleted (D), and empty turns may be inserted (I).
Each edit has a price. The repair is the cheapest list of edits, and of several the one whose letters come first.

It is found by iterative-deepening A*: a depth-first search that tries the edits in the order of their letters, under a
bound on the total price that rises until a way fits. States that failed are remembered with the budget they had. Long
conversations are searched in blocks from the end, so each search is short and knows exactly what the turns behind
its block will cost.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from possum.llm.common import in_order, staged

KEEP_CUT, INSERT, REROLE, DELETE = 1, 2, 2, 3
# What the turns so far end with: nothing yet, a system turn, a user turn or an assistant turn.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
# The turn that an inserted or changed turn becomes, and the turns that may be kept, with what they lead to.
NEXT = (USER, USER, ASSISTANT, USER)
KEPT = ({"s": SYSTEM, "u": USER}, {"u": USER}, {"a": ASSISTANT}, {"u": USER})
ROLES = {USER: "user", ASSISTANT: "assistant"}
# Edits that complete a conversation after its last turn.
ENDINGS = ("", "II", "I", "")
BLOCK = 32
INK = r"[^\x20\x09-\x0D]"


@lru_cache(maxsize=200_000)
def search(initials: str, faults: str, behind: tuple[int, ...], start: int) -> tuple[int, str, int]:
    """Price, edits and last state of the cheapest way through a block that begins in state ``start``.

    ``initials`` and ``faults`` have a letter per turn; ``behind`` is what follows the block costs from each state on.
    """
    size = len(initials)
    least = [min(behind)] * (size + 1)
    for i in reversed(range(size)):
        least[i] = least[i + 1] + (DELETE if faults[i] in "bd" else KEEP_CUT if faults[i] == "t" else 0)
    failed: dict[tuple[int, int], int] = {}
    over: list[int] = []

    def visit(i: int, state: int, budget: int) -> tuple[str, int] | None:
        if i == size:
            if behind[state] <= budget:
                return "", state
            over.append(behind[state] - budget)
            return None
        if least[i] > budget:
            over.append(least[i] - budget)
            return None
        if failed.get((i, state), -1) >= budget:
            return None
        steps = [("D", i + 1, state, DELETE), ("I", i, NEXT[state], INSERT)]
        if faults[i] not in "bd":
            cut = KEEP_CUT if faults[i] == "t" else 0
            if initials[i] in KEPT[state]:
                steps.append(("K", i + 1, KEPT[state][initials[i]], cut))
            steps.append(("R", i + 1, NEXT[state], REROLE + cut))
        for letter, row, then, price in steps:
            if found := visit(row, then, budget - price):
                return letter + found[0], found[1]
        failed[i, state] = budget
        return None

    bound = least[0]
    while not (found := visit(0, start, bound)):
        bound, over = bound + min(over), []
    return bound, *found


def cheapest_edits(initials: str, faults: str) -> tuple[int, str]:
    """Price and letters of the edits that repair a conversation.

    ``initials``: s, u, a, or x for any other role. ``faults``: b (blank) and d (duplicate) must be deleted, t
    (truncated) costs extra if it stays, and a full stop stands for none.
    """
    behind, total = (0, 2 * INSERT, INSERT, 0), 0
    blocks = [(initials[i:i + BLOCK], faults[i:i + BLOCK]) for i in range(0, len(initials), BLOCK)]
    after = []
    for block in reversed(blocks[1:]):
        after.append(behind)
        prices = [search(*block, behind, state)[0] for state in range(4)]
        total += min(prices)
        behind = tuple(p - min(prices) for p in prices)
    after.append(behind)
    edits, state = [], NOTHING
    for block in blocks:
        price, letters, end = search(*block, after.pop(), state)
        if not edits:
            total += price
        edits.append(letters)
        state = end
    return total, "".join(edits) + ENDINGS[state]


def marked(turns: DataFrame) -> DataFrame:
    """``turns`` (``conv_id``, ``turn``, ``role``, ``text``) as a written table with their place and first fault.

    Turns stand by ``turn``, nulls first, and where that is equal by role and text. New columns: ``_conv`` (the id, or a
    name for none), ``_rank``, ``_initial`` and ``_fault``, as ``cheapest_edits`` takes them. Null texts are blank.
    """
    named = turns.select("conv_id", "turn", "role", "text",
                         F.coalesce(F.concat(F.lit("="), F.col("conv_id").cast("string")), F.lit("")).alias("_conv"))
    initial, last = F.substring("role", 1, 1), F.regexp_extract("text", rf"({INK})[\x20\x09-\x0D]*\z", 1)
    rows = in_order(named, "_conv", ["turn", "role", "text"]).withColumns({
        "_initial": F.when(initial.isin("s", "u", "a"), initial).otherwise("x"),
        "_same": F.xxhash64(F.col("role").isNull(), "role", F.col("text").isNull(), "text"),
        "_fault": F.when(F.coalesce(last, F.lit("")) == "", "b").when(~last.isin(".", "!", "?"), "t").otherwise(".")})
    repeated = rows.groupBy("_conv", "_same").agg(F.min("_rank").alias("_first"), F.count(F.lit(1)).alias("_n")) \
        .where("_n > 1").drop("_n")
    again = (F.col("_fault") != "b") & (F.col("_rank") > F.col("_first"))
    found = rows.join(repeated, ["_conv", "_same"], "left").withColumn(
        "_fault", F.when(again, "d").otherwise(F.col("_fault")))
    return staged(found.drop("_same", "_first"), "marked-turns")


def _letters(rows: DataFrame) -> DataFrame:
    """``initials`` and ``faults`` of every ``_conv``, joined in blocks first, so that a long conversation is shared out."""
    def joined(column: str, by: str) -> Column:
        parts = F.array_sort(F.collect_list(F.struct(by, column)))
        return F.array_join(F.transform(parts, lambda x: x[column]), "").alias(column)

    blocks = rows.groupBy("_conv", F.floor(F.col("_rank") / 4096).alias("_block")).agg(
        joined("_initial", "_rank"), joined("_fault", "_rank"))
    return blocks.groupBy("_conv").agg(joined("_initial", "_block"), joined("_fault", "_block"))


def audited(rows: DataFrame) -> DataFrame:
    """One row per conversation of ``rows`` (from ``marked``): its faults and the edits that repair it, as a written table.

    Columns: ``_conv``, ``conv_id``, ``gaps`` (turn numbers missing between the first and the last), ``blank``, ``duplicate`` and
    ``truncated`` (turns by first fault), ``illegal`` (neighbours whose roles do not follow each other), ``cost`` and
    ``audit`` (the letters of the edits), and ``_initial``.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            found = [cheapest_edits(i, f) for i, f in zip(b.column(1).to_pylist(), b.column(2).to_pylist())]
            yield pa.RecordBatch.from_arrays(
                [b.column(0), b.column(1), pa.array([c for c, _ in found], pa.int64()),
                 pa.array([a for _, a in found], pa.string())], ["_conv", "_initial", "cost", "audit"])

    def count(fault: str) -> Column:
        return F.count(F.when(F.col("_fault") == fault, 1))

    gaps = F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")
    counts = rows.groupBy("_conv", "conv_id").agg(
        F.coalesce(gaps, F.lit(0)).cast("long").alias("gaps"), count("b").alias("blank"), count("d").alias("duplicate"),
        count("t").alias("truncated"))
    edits = _letters(rows).mapInArrow(run, "_conv string, _initial string, cost long, audit string")
    follow = F.regexp_count("_initial", F.lit("(?=su|ua|au)"))
    return staged(counts.join(edits, "_conv").withColumn(
        "illegal", (F.length("_initial") - 1 - follow).cast("long")), "conversation-audits")


def repaired(rows: DataFrame, audits: DataFrame) -> DataFrame:
    """The turns of every repaired conversation, from ``marked`` rows and their ``audited`` edits.

    Columns: ``conv_id``, ``position`` (0, 1, 2, ... with gaps where turns were deleted), ``edit``, ``turn`` (null if inserted),
    ``role`` and ``text`` (empty if inserted).
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for conv, initials, audit in zip(*(c.to_pylist() for c in b.columns)):
                out, state, row = [], NOTHING, 0
                for position, edit in enumerate(audit):
                    if edit == "K":
                        state = KEPT[state][initials[row]]
                    elif edit != "D":
                        state = NEXT[state]
                    if edit != "D":
                        out.append((position, edit, None if edit == "I" else row, None if edit == "K" else ROLES[state]))
                    row += edit != "I"
                for at in range(0, len(out), 10_000):
                    part = list(zip(*out[at:at + 10_000]))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([conv] * len(part[0]), pa.string()), pa.array(part[0], pa.int64()),
                         pa.array(part[1], pa.string()), pa.array(part[2], pa.int64()), pa.array(part[3], pa.string())],
                        ["_conv", "position", "edit", "_rank", "_role"])

    steps = audits.select("_conv", "_initial", "audit").mapInArrow(
        run, "_conv string, position long, edit string, _rank long, _role string")
    return steps.join(rows.select("_conv", "_rank", "turn", "role", "text"), ["_conv", "_rank"], "left").select(
        F.when(F.col("_conv") != "", F.substring("_conv", 2, 2 ** 31 - 1)).cast(rows.schema["conv_id"].dataType)
        .alias("conv_id"), "position", "edit", "turn", F.coalesce("_role", "role").alias("role"),
        F.when(F.col("edit") == "I", "").otherwise(F.col("text")).alias("text"))


def digests(turns: DataFrame) -> DataFrame:
    """``conv_id`` and ``repaired_sha256`` over the lines ``role:text`` of ``repaired`` turns.

    Such a digest needs all turns in a row, so one task reads a conversation, turn by turn and never as a whole.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state = None, None
        for b in batches:
            ids, found = [], []
            for conv, line in zip(b.column(0).to_pylist(), b.column(1)):
                if state is None or conv != current:
                    if state is not None:
                        ids.append(current)
                        found.append(state.hexdigest())
                    current, state = conv, sha256()
                else:
                    state.update(b"\n")
                state.update(line.as_buffer())
            yield pa.RecordBatch.from_arrays([pa.array(ids, b.schema.types[0]), pa.array(found, pa.string())],
                                             ["conv_id", "repaired_sha256"])
        if state is not None:
            yield pa.RecordBatch.from_arrays([pa.array([current], b.schema.types[0]), pa.array([state.hexdigest()])],
                                             ["conv_id", "repaired_sha256"])

    line = F.concat(F.coalesce("role", F.lit("")), F.lit(":"), F.coalesce("text", F.lit(""))).cast("binary")
    rows = turns.select("conv_id", line.alias("line"), "position").repartition("conv_id") \
        .sortWithinPartitions("conv_id", "position").select("conv_id", "line")
    kind = f"conv_id {turns.schema['conv_id'].dataType.simpleString()}, repaired_sha256 string"
    return rows.mapInArrow(run, kind)
