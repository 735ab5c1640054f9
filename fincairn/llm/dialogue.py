"""Repair conversations whose turns are missing, doubled, cut off or in the wrong order, with the fewest edits.

A sound conversation is an optional system turn followed by pairs of a user and an assistant turn.  Turns are
kept, given another role, deleted, or inserted; every edit has a cost, and the cheapest sequence is a shortest
path through four states (nothing yet, after the system turn, after a user turn, after an assistant turn).

A conversation of n turns is cut into blocks of about the square root of n.  The costs that remain from each
state are kept at block borders only; inside a block they are computed again while it is walked forward.
Blocks are rows of a table, so one endless conversation is the work of many tasks:

1. each block becomes a small table of costs from every state to every state;
2. these are folded from the last block to the first, which gives the costs at the borders;
3. each block is walked from every state it may be entered in;
4. the walks are chained from the first block to the last.
"""

from __future__ import annotations

from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

from fincairn.operators.ordering import consecutive_row_number

SPACE = " \t\n\x0b\x0c\r"
RETAG, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5
#: Costs from here on mean that there is no way.
NEVER = 1 << 40

START, SYSTEM, USER, ASSISTANT = range(4)
STATES = (START, SYSTEM, USER, ASSISTANT)
#: The state after a new or changed turn: an assistant's after a user's, a user's after anything else.
ALTERNATE = (USER, USER, ASSISTANT, USER)
#: The state after keeping a turn of each role, where that is allowed.
KEEP = {"s": {START: SYSTEM}, "u": {START: USER, SYSTEM: USER, ASSISTANT: USER}, "a": {USER: ASSISTANT}}
SOUND_END = (0, NEVER, NEVER, 0)
SOUND_PAIRS = {"su", "ua", "au"}


def _with_inserts(costs: list[int]) -> tuple[int, ...]:
    for _ in range(2):  # two inserted turns reach every state that inserts can reach
        costs = [min(costs[s], costs[ALTERNATE[s]] + INSERT) for s in STATES]
    return tuple(min(c, NEVER) for c in costs)


@lru_cache(maxsize=100_000)
def _step(role: str, fault: str, after: tuple[int, ...]) -> tuple[int, ...]:
    """The least cost from each state before a turn, given those after it."""
    costs = []
    for state in STATES:
        best = after[state] + DELETE
        if fault != "d":
            extra = TRUNCATED if fault == "t" else 0
            best = min(best, after[ALTERNATE[state]] + RETAG + extra)
            if (kept := KEEP.get(role, {}).get(state)) is not None:
                best = min(best, after[kept] + extra)
        costs.append(best)
    return _with_inserts(costs)


def costs_before(role: str, fault: str, after: tuple[int, ...]) -> tuple[int, ...]:
    """As ``_step``, with costs counted from the least one, so that long conversations meet few distinct cases."""
    least = min(after)
    near = _step(role, fault, tuple(c - least if c < NEVER else NEVER for c in after))
    return tuple(c + least if c < NEVER else NEVER for c in near)


def block_costs(roles: str, faults: str) -> list[int]:
    """The least cost of a block from each state to each state, row by row."""
    columns = []
    for goal in STATES:
        costs = tuple(0 if state == goal else NEVER for state in STATES)
        for role, fault in zip(reversed(roles), reversed(faults), strict=True):
            costs = costs_before(role, fault, costs)
        columns.append(costs)
    return [columns[goal][state] for state in STATES for goal in STATES]


def border_costs(blocks: list[list[int]]) -> list[tuple[int, ...]]:
    """The costs that remain at the start of each block and at the end of the conversation."""
    borders = [_with_inserts(list(SOUND_END))]
    for table in reversed(blocks):
        after = borders[-1]
        borders.append(tuple(min(min(table[4 * s + g] + after[g] for g in STATES), NEVER) for s in STATES))
    return borders[::-1]


def walk(roles: str, faults: str, state: int, end: tuple[int, ...], last: bool) -> tuple[str, str, int]:
    """(edits, resulting roles, state afterwards) of the cheapest way through a block, entered in ``state``.

    Edits are D(elete), I(nsert), K(eep) and R(ole changed); of equally cheap ways the alphabetically first is
    taken.  The resulting role of a deleted turn is '-'.  Turns inserted at the very end belong to the last block.
    """
    costs = [end]
    for role, fault in zip(reversed(roles), reversed(faults), strict=True):
        costs.append(costs_before(role, fault, costs[-1]))
    costs.reverse()
    edits, result, at = [], [], 0
    while at < len(roles) or (last and state not in (START, ASSISTANT)):
        here, other = costs[at][state], ALTERNATE[state]
        after = costs[at + 1] if at < len(roles) else None
        if after and here == after[state] + DELETE:
            edit, role, target = "D", "-", state
        elif here == costs[at][other] + INSERT:
            edit, role, target = "I", "u" if other == USER else "a", other
        else:
            extra = TRUNCATED if faults[at] == "t" else 0
            kept = KEEP.get(roles[at], {}).get(state)
            if kept is not None and here == after[kept] + extra:
                edit, role, target = "K", roles[at], kept
            else:
                edit, role, target = "R", "u" if other == USER else "a", other
        edits.append(edit)
        result.append(role)
        state, at = target, at + (edit != "I")
    return "".join(edits), "".join(result), state


def judged_turns(turns: DataFrame, conversation: str, turn: str, role: str, text: str) -> DataFrame:
    """(conv, turn, role, text, n, fault, initial): turns numbered in order over all conversations, with their first fault.

    Faults are b(lank), d(uplicate of an earlier turn with that role) and t(runcated: no final mark); '-' is none.
    """
    rows = turns.where(F.col(conversation).isNotNull()).select(
        F.col(conversation).alias("conv"), F.col(turn).alias("turn"),
        F.coalesce(F.col(role).cast("string"), F.lit(" ")).alias("role"), F.coalesce(F.col(text), F.lit(" ")).alias("text"))
    rows = consecutive_row_number(rows, ["conv", "turn", "role", "text"], "n").withColumn("key", F.md5("text"))
    first = rows.groupBy("conv", "role", "key").agg(F.min("n").alias("first"), F.count("*").alias("times")).where("times > 1").drop("times")
    core = F.btrim("text", F.lit(SPACE))
    fault = (
        F.when(core == "", "b").when(F.col("n") > F.col("first"), "d")
        .when(~F.substring(core, -1, 1).isin(".", "!", "?"), "t").otherwise("-"))
    return rows.join(first, ["conv", "role", "key"], "left").select(
        "conv", "turn", "role", "text", "n", fault.alias("fault"), F.rpad(F.substring("role", 1, 1), 1, " ").alias("initial"))


def _mapped(frame: DataFrame, schema: str, work) -> DataFrame:
    """The rows, as tuples, that ``work`` yields for each row (a dict) of the frame."""
    declared = DataType.fromDDL(schema)
    arrow = to_arrow_schema(declared)

    def run(batches):
        for batch in batches:
            found = [dict(zip(arrow.names, result, strict=True)) for row in batch.to_pylist() for result in work(row)]
            yield pa.RecordBatch.from_pylist(found, arrow)

    return frame.mapInArrow(run, declared)


def repair_plan(judged: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The cheapest edits of every conversation, as (summary, edits).

    ``summary``: conv, cost, illegal (neighbours that may not follow each other) and audit, the edits' initials.
    ``edits``: conv, n (the turn edited, or the one that an inserted turn precedes), place among inserted ones,
    edit and the resulting role's initial.
    """
    kind = judged.schema["conv"].dataType.simpleString()
    lengths = judged.groupBy("conv").agg(F.min("n").alias("start"), F.ceil(F.sqrt(F.count("*"))).alias("size"))
    turn = F.struct("n", "initial", "fault")
    blocks = (
        judged.join(lengths, "conv").withColumn("block", F.floor((F.col("n") - F.col("start")) / F.col("size")))
        .groupBy("conv", "block").agg(F.array_sort(F.collect_list(turn)).alias("turns"))
        .select("conv", "block", F.col("turns")[0]["n"].alias("n"), F.array_join("turns.initial", "").alias("roles"),
                F.translate(F.array_join("turns.fault", ""), "b", "d").alias("faults"))
        .checkpoint()
    )

    def summarise(row):
        roles = row["roles"]
        wrong = sum(roles[i : i + 2] not in SOUND_PAIRS for i in range(len(roles) - 1))
        yield row["conv"], row["block"], block_costs(roles, row["faults"]), wrong, roles[0] + roles[-1]

    def fold(row):
        blocks = row["blocks"]
        borders = border_costs([b["costs"] for b in blocks])
        between = sum(a["ends"][1] + b["ends"][0] not in SOUND_PAIRS for a, b in zip(blocks, blocks[1:]))
        last = len(blocks) - 1
        steps = [{"block": b["block"], "end": list(borders[i + 1]), "last": i == last} for i, b in enumerate(blocks)]
        yield row["conv"], borders[0][START], between + sum(b["wrong"] for b in blocks), steps

    def walks(row):
        found = [walk(row["roles"], row["faults"], state, tuple(row["end"]), row["last"]) for state in STATES]
        yield row["conv"], row["block"], row["n"], [{"edits": e, "roles": r, "state": s} for e, r, s in found]

    def chain(row):
        state, steps = START, []
        for block in row["blocks"]:
            way = block["ways"][state]
            steps.append({"n": block["n"], "edits": way["edits"], "roles": way["roles"]})
            state = way["state"]
        yield row["conv"], "".join(s["edits"] for s in steps), steps

    def spread(row):
        n, place = row["n"], 0
        for edit, role in zip(row["edits"], row["roles"], strict=True):
            yield row["conv"], n, place, edit, role
            n, place = (n, place + 1) if edit == "I" else (n + 1, 0)

    def in_order(frame, *columns):
        return frame.groupBy("conv").agg(F.array_sort(F.collect_list(F.struct("block", *columns))).alias("blocks"))

    costs = _mapped(blocks, f"conv {kind}, block bigint, costs array<bigint>, wrong bigint, ends string", summarise)
    folded = _mapped(in_order(costs, "costs", "wrong", "ends"),
                     f"conv {kind}, cost bigint, illegal bigint, steps array<struct<block:bigint,end:array<bigint>,last:boolean>>", fold).checkpoint()
    ends = folded.select("conv", F.inline("steps"))
    ways = _mapped(blocks.join(ends, ["conv", "block"]),
                   f"conv {kind}, block bigint, n bigint, ways array<struct<edits:string,roles:string,state:int>>", walks)
    chained = _mapped(in_order(ways, "n", "ways"),
                      f"conv {kind}, audit string, steps array<struct<n:bigint,edits:string,roles:string>>", chain).checkpoint()
    edits = _mapped(chained.select("conv", F.inline("steps")), f"conv {kind}, n bigint, place int, edit string, role string", spread)
    return folded.drop("steps").join(chained.drop("steps"), "conv"), edits


def _repaired(judged: DataFrame, edits: DataFrame) -> DataFrame:
    """(conv, n, place, edit, role, text) of the turns that the edits leave."""
    new_role = F.when(F.col("new") == "u", "user").otherwise("assistant")
    left = edits.where("edit <> 'D'").withColumnRenamed("role", "new")
    old = judged.select("n", "role", "text")
    changed = left.where("edit <> 'I'").join(old, "n").withColumn("role", F.when(F.col("edit") == "K", F.col("role")).otherwise(new_role))
    added = left.where("edit = 'I'").select("*", new_role.alias("role"), F.lit("").alias("text"))
    return changed.unionByName(added).drop("new")


def repair_conversations(
    turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text"
) -> DataFrame:
    """The repaired turns: conversation, ``position`` (ascending, with gaps), ``edit``, role and text.

    Turns are taken by ``turn`` (nulls first), then by role and text.  Blank and repeated turns go.  Inserted
    turns have an empty text.  A null role or text counts as one space; rows without a conversation are left
    out, and so are conversations of which no turn remains.
    """
    judged = judged_turns(turns, conversation, turn, role, text).checkpoint()
    _, edits = repair_plan(judged)
    position = F.struct("n", "place").alias("position")
    return _repaired(judged, edits).select(F.col("conv").alias(conversation), position, "edit", F.col("role").alias(role), F.col("text").alias(text))


def repair_report(
    turns: DataFrame, conversations: DataFrame | None = None, conversation: str = "conv_id", turn: str = "turn",
    role: str = "role", text: str = "text",
) -> DataFrame:
    """Per conversation: its faults, the cost and initials of the cheapest edits, and a digest of what they leave.

    ``gaps`` counts missing turn numbers, ``blank``, ``duplicate`` and ``truncated`` turns by their first fault,
    ``illegal`` neighbours that may not follow each other.  ``conversations`` may list further ones that have no
    turns left; they count as empty.  The rules are those of ``repair_conversations``.
    """
    judged = judged_turns(turns, conversation, turn, role, text).checkpoint()
    counts = judged.groupBy("conv").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.countDistinct("turn"), F.lit(0)).cast("long").alias("gaps"),
        *[F.count_if(F.col("fault") == fault[0]).alias(fault) for fault in ("blank", "duplicate", "truncated")])
    summary, edits = repair_plan(judged)
    lines = F.struct("n", "place", F.concat_ws(":", "role", "text").alias("line"))
    digests = _repaired(judged, edits).groupBy("conv").agg(
        F.sha2(F.array_join(F.array_sort(F.collect_list(lines))["line"], "\n").cast("binary"), 256).alias("repaired_sha256"))
    every = judged.select("conv").distinct()
    if conversations is not None:
        every = every.union(conversations.where(F.col(conversation).isNotNull()).select(conversation)).distinct()
    found = every.join(counts, "conv", "left").join(summary, "conv", "left").join(digests, "conv", "left")
    numbers = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    return found.select(
        F.col("conv").alias(conversation), *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in numbers],
        F.coalesce("audit", F.lit("")).alias("audit"),
        F.coalesce("repaired_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("repaired_sha256"))
