"""Repairing the turn structure of conversations with the fewest, cheapest edits.

A well-formed conversation may start with a system turn and then alternates user
and assistant turns, ending with an assistant.  Repair keeps, re-roles, deletes and
inserts turns at least cost.  What a prefix of edits leaves open is one of four
states (nothing yet, after system, after user, after assistant), so the cheapest
repair is found by divide and conquer (Hirschberg, 1975): cost vectors over the four
states run forward over the first half and backward over the second, they meet at
the cheapest state between the halves, and each half is solved on its own.  Memory
stays linear in the turns.

On Spark the same division spreads a long conversation over tasks: blocks of turns
give 4 x 4 cost tables, the states between blocks are chosen from the tables alone,
and every block is then repaired by itself.  Texts are not moved until the edits are
known.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from functools import lru_cache

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from vintner.plans.scans import ordered_scan

#: Turns in one block. An edit string of 2 GB, the longest Spark can hold, has fewer than 300,000 blocks.
BLOCK_TURNS = 8192
BLANKS = r"\x20\x09-\x0D"

REROLE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3
START, SYSTEM, USER, ASSISTANT = STATES = range(4)
#: The state after keeping a turn of each role.
KEPT = {"s": {START: SYSTEM}, "u": {START: USER, SYSTEM: USER, ASSISTANT: USER}, "a": {USER: ASSISTANT}, "x": {}}
#: The state after writing a turn of the one role that fits.
WRITTEN = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
ROLE_NAMES = {USER: "user", ASSISTANT: "assistant"}
#: Turns still to insert at the end.
MISSING = {START: 0, SYSTEM: 2, USER: 1, ASSISTANT: 0}
#: Codes of turns (role initial; x: any other): complete, truncated, to be deleted.
ROLES, CUT, DOOMED = "suax", "SUAX", "1234"

Step = Sequence[Sequence[tuple | None]]


@lru_cache(maxsize=None)
def turn_edits(code: str) -> Step:
    """For each state before and after a turn: the least cost and its first edits in text order, or None."""
    role = ROLES[(ROLES + CUT + DOOMED).index(code) % 4]
    extra = TRUNCATED if code in CUT else 0
    table: list[list[tuple | None]] = [[None] * 4 for _ in STATES]
    for before in STATES:
        state, lead = before, ""
        for _ in range(3):  # after at most two inserted turns
            options = [("D", state, DELETE)]
            if code not in DOOMED:
                options.append(("R", WRITTEN[state], REROLE + extra))
                if state in KEPT[role]:
                    options.append(("K", KEPT[role][state], extra))
            for edit, after, cost in options:
                offer = (cost + INSERT * len(lead), lead + edit)
                table[before][after] = min(table[before][after] or offer, offer)
            state, lead = WRITTEN[state], lead + "I"
    return table


def advance(front: list[tuple | None], step: Step) -> list[tuple | None]:
    """Forward vector after one more step: per state the least cost, and its rank among the states' edit strings.

    Strings that lead to different states differ before either ends, so ranks alone order them whatever follows.
    """
    best: dict[int, tuple] = {}
    for before, at in enumerate(front):
        for after, edits in enumerate(step[before]) if at else ():
            if edits:
                offer = (at[0] + edits[0], at[1], edits[1])
                best[after] = min(best.get(after, offer), offer)
    order = sorted(best, key=lambda q: best[q][1:])
    return [(best[q][0], order.index(q)) if q in best else None for q in STATES]


def forward(steps: Sequence[Step], start: int) -> list[tuple | None]:
    front: list[tuple | None] = [(0, 0) if q == start else None for q in STATES]
    for step in steps:
        front = advance(front, step)
    return front


def backward(steps: Sequence[Step], end: int) -> list[float]:
    """Least cost from each state before the steps to ``end`` after them."""
    back = [0.0 if q == end else float("inf") for q in STATES]
    for step in reversed(steps):
        back = [min((e[0] + back[q] for q, e in enumerate(step[p]) if e), default=float("inf")) for p in STATES]
    return back


def crossings(steps: Sequence[Step], start: int, end: int) -> list[int]:
    """The state after every step on the cheapest way from ``start`` to ``end``, the first in text order among equals."""
    if len(steps) < 2:
        return [end] * len(steps)
    half = len(steps) // 2
    front, back = forward(steps[:half], start), backward(steps[half:], end)
    cross = min((at[0] + back[q], at[1], q) for q, at in enumerate(front) if at)[2]
    return crossings(steps[:half], start, cross) + crossings(steps[half:], cross, end)


def last_state(front: list[tuple | None]) -> tuple[int, int]:
    """The cheapest state to end in, and the whole cost."""
    cost, _, state = min((at[0] + INSERT * MISSING[q], at[1], q) for q, at in enumerate(front) if at)
    return state, cost


@lru_cache(maxsize=1 << 15)
def _block_table(codes: str) -> list[int]:
    """Costs and ranks of a block from each state to each other as 32 numbers; -1 where there is no way."""
    steps = [turn_edits(c) for c in codes]
    return [x for p in STATES for at in forward(steps, p) for x in (at or (-1, -1))]


def _as_step(table: Sequence[int]) -> Step:
    pairs = [(int(c), int(r)) if c >= 0 else None for c, r in zip(table[::2], table[1::2], strict=True)]
    return [pairs[4 * p : 4 * p + 4] for p in STATES]


@lru_cache(maxsize=1 << 15)
def _block_edits(codes: str, start: int, end: int, last: bool) -> list[tuple]:
    """Every edit of a block as (turn within the block, edit, role it writes)."""
    edits, state = [], start
    for at, (code, after) in enumerate(zip(codes, crossings([turn_edits(c) for c in codes], start, end), strict=True)):
        for edit in turn_edits(code)[state][after][1]:
            state = WRITTEN[state] if edit in "IR" else after
            edits.append((at, edit, ROLE_NAMES[state] if edit in "IR" else None))
    for _ in range(MISSING[state] if last else 0):
        state = WRITTEN[state]
        edits.append((len(codes) - 1, "I", ROLE_NAMES[state]))
    return edits


@F.pandas_udf(T.ArrayType(T.LongType()))
def block_table(codes: pd.Series) -> pd.Series:
    return codes.map(_block_table)


@F.pandas_udf(T.StructType().add("cost", T.LongType()).add("states", T.ArrayType(T.IntegerType())))
def block_states(tables: pd.Series) -> pd.DataFrame:
    """The states before the first, between and after the last of a conversation's blocks."""
    found = []
    for blocks in tables:
        steps = [_as_step(t) for t in blocks]
        end, cost = last_state(forward(steps, START))
        found.append((cost, [START, *crossings(steps, START, end)]))
    return pd.DataFrame(found, columns=["cost", "states"])


@F.pandas_udf(T.ArrayType(T.StructType().add("turn", T.IntegerType()).add("edit", T.StringType()).add("role", T.StringType())))
def block_edits(codes: pd.Series, start: pd.Series, end: pd.Series, last: pd.Series) -> pd.Series:
    return pd.Series([_block_edits(*x) for x in zip(codes, start, end, last, strict=True)], dtype=object)


def _digest() -> Column:
    return F.unhex(F.sha2(F.concat_ws("\0", F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))), 256))


def judged_turns(conversations: DataFrame) -> DataFrame:
    """Every turn without its text: conversation, place, and what is wrong with it.

    ``place`` counts from 1 by ``turn`` (nulls first; ties by role, then text hash).
    ``fault`` is the first that holds: ``blank`` (nothing but white space), ``duplicate``
    (role and text stood earlier in the conversation), ``truncated`` (no ``.``, ``!`` or
    ``?`` at the end), or null.
    """
    text = F.coalesce("text", F.lit(""))
    narrow = conversations.select(
        F.struct("conv_id").alias("conversation"), "turn", F.coalesce("role", F.lit("")).alias("role"), _digest().alias("digest"),
        (~text.rlike(f"[^{BLANKS}]")).alias("blank"), text.rlike(rf"[.!?][{BLANKS}]*\z").alias("ended"),
    )
    placed = ordered_scan(narrow, "conversation", [F.col("turn").asc_nulls_first(), F.col("role"), F.col("digest")], number_as="place")
    first = placed.groupBy("conversation", "digest").agg(F.min("place").alias("first"))
    fault = F.when(F.col("blank"), "blank").when(F.col("place") > F.col("first"), "duplicate").when(~F.col("ended"), "truncated")
    return placed.join(first, ["conversation", "digest"]).select("conversation", "turn", "role", "digest", "place", fault.alias("fault"))


def turn_blocks(judged: DataFrame) -> DataFrame:
    """The turns of each conversation as strings of one code each, in blocks of ``BLOCK_TURNS``."""
    initial = F.substring("role", 1, 1)
    at = F.when(initial.isin("s", "u", "a"), F.instr(F.lit(ROLES), initial)).otherwise(4)
    codes = F.when(F.col("fault").isin("blank", "duplicate"), F.lit(DOOMED)).when(F.col("fault") == "truncated", F.lit(CUT)).otherwise(F.lit(ROLES))
    coded = judged.select(
        "conversation", F.floor((F.col("place") - 1) / BLOCK_TURNS).cast("int").alias("block"), "place", codes.substr(at, F.lit(1)).alias("code")
    )
    ordered = F.sort_array(F.collect_list(F.struct("place", "code")))
    return coded.groupBy("conversation", "block").agg(F.array_join(F.transform(ordered, lambda x: x["code"]), "").alias("codes"))


def repairs(blocks: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The least cost of each conversation, and its edits: ``place``, ``step`` (their order), ``edit`` and the ``role`` it writes."""
    tables = blocks.select("conversation", F.struct("block", block_table("codes").alias("table")).alias("b"))
    met = tables.groupBy("conversation").agg(F.transform(F.sort_array(F.collect_list("b")), lambda x: x["table"]).alias("tables"))
    met = met.select("conversation", block_states("tables").alias("s")).select("conversation", "s.cost", "s.states")
    count = F.size("states") - 1
    ends = met.select(
        "conversation",
        F.inline(F.transform(F.sequence(F.lit(0), count - 1), lambda i: F.struct(
            i.alias("block"), F.get("states", i).alias("start"), F.get("states", i + 1).alias("end"), (i == count - 1).alias("last")))),
    )
    edits = blocks.join(ends, ["conversation", "block"]).select(
        "conversation", "block", F.posexplode(block_edits("codes", "start", "end", "last")).alias("step", "e")
    )
    place = F.col("block").cast("long") * BLOCK_TURNS + F.col("e.turn") + 1
    return met.select("conversation", "cost"), edits.select("conversation", place.alias("place"), "step", "e.edit", "e.role")


def repaired_turns(conversations: DataFrame, judged: DataFrame, edits: DataFrame) -> DataFrame:
    """The turns that remain: ``conversation``, ``place``, ``step``, ``role``, ``text`` (empty where inserted).

    A turn that stays is the first with its role and text, so that pair finds its text again.
    """
    written = edits.where("edit != 'D'").withColumnRenamed("role", "new_role")
    inserted = written.where("edit = 'I'").select("conversation", "place", "step", F.col("new_role").alias("role"), F.lit("").alias("text"))
    kept = written.where("edit != 'I'").join(judged.drop("turn", "fault"), ["conversation", "place"])
    texts = conversations.select(F.struct("conv_id").alias("conversation"), _digest().alias("digest"), "text").dropDuplicates(["conversation", "digest"])
    kept = kept.join(texts, ["conversation", "digest"]).select("conversation", "place", "step", F.coalesce("new_role", "role").alias("role"), "text")
    return kept.unionByName(inserted)


def text_digests(turns: DataFrame) -> DataFrame:
    """SHA-256 of every conversation's ``role:text`` lines; texts stream through in order and are never held together."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state = None, None
        for batch in batches:
            done = []
            for key, line in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                if key != current or state is None:
                    if state is not None:
                        done.append((current, state.hexdigest()))
                    current, state = key, hashlib.sha256()
                else:
                    state.update(b"\n")
                state.update(line.as_buffer())
            yield pa.RecordBatch.from_pylist([{"conv_id": k["conv_id"], "sha256": s} for k, s in done], schema)
        if state is not None:
            yield pa.RecordBatch.from_pylist([{"conv_id": current["conv_id"], "sha256": state.hexdigest()}], schema)

    lines = turns.repartition("conversation").sortWithinPartitions("conversation", "place", "step")
    lines = lines.select("conversation", F.concat("role", F.lit(":"), F.coalesce("text", F.lit(""))).alias("line"))
    fields = lines.select("conversation.conv_id", F.col("line").alias("sha256")).schema
    schema = to_arrow_schema(fields)
    return lines.mapInArrow(run, fields)


def repair_report(conversations: DataFrame) -> DataFrame:
    """One row per conversation: its faults, the cheapest edits and a digest of the repaired turns.

    ``gaps`` counts the turn numbers missing between the least and the greatest;
    ``blank``, ``duplicate`` and ``truncated`` count turns by first fault; ``illegal``
    counts neighbours that do not follow each other (system-user, user-assistant,
    assistant-user); ``audit`` lists the edits (Keep, Rerole, Delete, Insert).  Null roles
    and texts read as empty; turns without a number come first; rows without a ``conv_id``
    form one conversation; repeated rows are duplicates.  Other columns are ignored, and
    an empty table gives an empty result.
    """
    judged = judged_turns(conversations).checkpoint()
    blocks = turn_blocks(judged).checkpoint()
    cost, edits = repairs(blocks)
    edits = edits.checkpoint()
    faults = [F.count(F.when(F.col("fault") == f, 1)).alias(f) for f in ("blank", "duplicate", "truncated")]
    span = F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")
    counts = judged.groupBy("conversation").agg(F.coalesce(span, F.lit(0)).cast("long").alias("gaps"))
    counts = counts.join(judged.groupBy("conversation").agg(*faults), "conversation")
    whole = blocks.groupBy("conversation").agg(
        F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("block", "codes"))), lambda x: x["codes"]), "").alias("codes"))
    roles = F.translate("codes", CUT + DOOMED, ROLES * 2)
    # Every legal pair is found by its first turn, so pairs that overlap all count.
    legal = F.regexp_count(roles, F.lit("s(?=u)|u(?=a)|a(?=u)"))
    illegal = whole.select("conversation", (F.length("codes") - 1 - legal).cast("long").alias("illegal"))
    audits = edits.groupBy("conversation").agg(
        F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("place", "step", "edit"))), lambda x: x["edit"]), "").alias("audit"))
    digests = text_digests(repaired_turns(conversations, judged, edits)).select(F.struct("conv_id").alias("conversation"), F.col("sha256").alias("repaired_sha256"))
    out = counts
    for part in (illegal, cost, audits):
        out = out.join(part, "conversation")
    nothing = F.lit(hashlib.sha256().hexdigest())
    return out.join(digests, "conversation", "left").select(
        "conversation.conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit",
        F.coalesce("repaired_sha256", nothing).alias("repaired_sha256"),
    )
