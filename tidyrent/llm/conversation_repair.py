"""Repair the structure of conversations by their cheapest edits.

A repaired conversation is empty, or starts with the system if at all and then
alternates between user and assistant, who has the last word. Turns may be kept,
given another role or deleted, and empty turns inserted. The cheapest edits are
a shortest path over a lattice of turns and expected roles, which an auction
finds: nodes have prices, and a path is extended where the prices allow it or
else contracted while a price rises. The final prices show which steps lie on a
cheapest path; of several such paths the alphabetically first one is taken.

Long conversations are searched in blocks of turns, whose results are combined.
"""

from __future__ import annotations

from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidyrent.llm.tables import store
from tidyrent.session import ship_package

KEEP, DELETE, RENAME, INSERT = "K", "D", "R", "I"
RENAME_COST, DELETE_COST, INSERT_COST = 1, 2, 5
# What it costs to leave in a turn that breaks off.
TRUNCATED_COST = 5
# What was written last decides which role may follow: its initial, and the
# state it leads to.
START, SYSTEM, USER, ASSISTANT = range(4)
FOLLOWS = ({"s": SYSTEM, "u": USER}, {"u": USER}, {"a": ASSISTANT}, {"u": USER})
NAMES = {USER: "user", ASSISTANT: "assistant"}
# Edits that complete a conversation after its last turn.
ENDINGS = ("", INSERT + INSERT, INSERT, "")
LEGAL = ("su", "ua", "au")
# A block holds at most two to this power of turns.
BLOCK_BITS = 5
NOT_SPACE = r"[^\x20\x09-\x0D]"

# (edit, cost, next node)
Arc = tuple[str, int, int]


def arcs(turns: str) -> list[list[Arc]]:
    """The steps from each node in alphabetical order of their edits; node 4 * i
    + state stands before turn i. Each turn is two letters: its role's initial,
    and its fault (b blank, d duplicate, t truncated, or a dot)."""
    out = []
    for i in range(len(turns) // 2):
        role, fault = turns[2 * i], turns[2 * i + 1]
        left_in = TRUNCATED_COST if fault == "t" else 0
        for state, follows in enumerate(FOLLOWS):
            written = next(s for s in follows.values() if s in NAMES)
            steps = [(DELETE, DELETE_COST, 4 * i + 4 + state), (INSERT, INSERT_COST, 4 * i + written)]
            if fault not in "bd":
                if role in follows:
                    steps.append((KEEP, left_in, 4 * i + 4 + follows[role]))
                steps.append((RENAME, RENAME_COST + left_in, 4 * i + 4 + written))
            out.append(steps)
    return out


def first_prices(out: list[list[Arc]], end: int, never: int) -> list[int]:
    """What the turns from each node on cost at least; `never` for the states
    after all turns that are not the wanted end."""
    prices, rest = [0 if state == end else never for state in range(4)], 0
    for i in range(len(out) // 4 - 1, -1, -1):
        rest += min(cost for steps in out[4 * i : 4 * i + 4] for _, cost, after in steps if after >= 4 * i + 4)
        prices = [rest] * 4 + prices
    return prices


def cheapest(out: list[list[Arc]], start: int, end: int, prices: list[int], never: int) -> tuple[int, str] | None:
    """Cost and edits of the cheapest path from a state before the turns to one
    after them; None if no path leads there.

    No price ever exceeds a step's cost plus the next node's price, so prices
    bound what a path costs, and one whose steps all match them is cheapest.
    Prices are raised in place and hold for other starts too.
    """
    goal, path = len(out) + end, [start]
    while path[-1] != goal:
        node, least, next_ = path[-1], never, None
        for _, cost, after in out[node] if node < len(out) else ():
            if cost + prices[after] < least:
                least, next_ = cost + prices[after], after
        if next_ is not None and prices[node] == least:
            path.append(next_)
            continue
        prices[node] = least
        if len(path) > 1:
            path.pop()
        elif next_ is None:
            return None
    # Follow the alphabetically first steps that match the prices; step back
    # from nodes where they do not lead to the goal.
    path, edits, lost = [start], [], set()
    while path[-1] != goal:
        node = path[-1]
        steps = out[node] if node < len(out) else []
        step = next((s for s in steps if s[2] not in lost and prices[node] == s[1] + prices[s[2]]), None)
        if step:
            edits.append(step[0])
            path.append(step[2])
        else:
            lost.add(path.pop())
            edits.pop()
    return prices[start] - prices[goal], "".join(edits)


@lru_cache(maxsize=1 << 16)
def block_paths(turns: str, starts: tuple[int, ...]) -> list[dict[int, tuple[int, str]]]:
    """The cheapest path from each of the states to each state over a block of
    turns, where there is one."""
    out = arcs(turns)
    # More than any cheapest path costs: turns deleted, one kept, two inserted.
    never = DELETE_COST * (len(turns) // 2) + TRUNCATED_COST + 2 * INSERT_COST + 1
    found = [{} for _ in range(4)]
    for end in range(4):
        prices = first_prices(out, end, never)
        for start in starts:
            path = cheapest(out, start, end, prices, never)
            if path:
                found[start][end] = path
    return found


def combine(blocks: list[str]) -> tuple[int, list[str]]:
    """Cost and edits, block by block, of the cheapest repair of a conversation.

    Edits of a block end with one for its last turn, so those that lead to
    different states differ before either ends, and the alphabetically first
    edits of a block begin the first ones of the conversation.
    """
    paths = [block_paths(turns, tuple(range(4)) if i else (START,)) for i, turns in enumerate(blocks)]
    never = float("inf")
    to_go = [[len(ending) * INSERT_COST for ending in ENDINGS]]
    for block in reversed(paths):
        to_go.append([min([never, *[cost + to_go[-1][end] for end, (cost, _) in ends.items()]]) for ends in block])
    cost, state, edits = to_go[-1][START], START, []
    for i, block in enumerate(paths):
        here, rest, last = to_go[-1 - i], to_go[-2 - i], i == len(paths) - 1
        found, state = min((letters + (ENDINGS[end] if last else ""), end)
                           for end, (own, letters) in block[state].items() if own + rest[end] == here[state])
        edits.append(found)
    return cost, edits


def written_turns(blocks: list[str], places: list[list[int]], edits: list[str]) -> list[dict]:
    """What a repaired conversation consists of: each turn's place in the table
    (None: inserted) and its new role (None: unchanged)."""
    state, written = START, []
    for turns, own, block_edits in zip(blocks, places, edits):
        i = 0
        for edit in block_edits:
            if edit != DELETE:
                follows = FOLLOWS[state]
                state = follows[turns[2 * i]] if edit == KEEP else next(s for s in follows.values() if s in NAMES)
                written.append({"place": None if edit == INSERT else own[i], "role": None if edit == KEEP else NAMES[state]})
            i += edit != INSERT
    return written


def ordered_turns(turns: DataFrame) -> DataFrame:
    """All turns with place, which numbers them by conversation and turn, and
    stores them in that order."""
    blank = F.lit(" ")
    rows = turns.select("conv_id", "turn", F.coalesce("role", blank).alias("role"), F.coalesce("text", blank).alias("text"))
    # The last key lets repeated rows be dealt out to several tasks.
    by = rows.withColumn("row", F.monotonically_increasing_id()).orderBy("conv_id", "turn", "role", "text", "row").drop("row")
    return store(by.withColumn("place", F.monotonically_increasing_id()), "ordered-turns")


def _faults(rows: DataFrame) -> DataFrame:
    """(conv_id, place, state): each turn's initial and first fault."""
    said = F.md5(F.concat_ws("\n", F.length("role"), "role", "text"))
    first = rows.groupBy("conv_id", said).agg(F.min("place").alias("place")).select("place", F.lit(True).alias("first"))
    initial = F.substring("role", 1, 1)
    slim = rows.select(
        "conv_id", "place", F.when(initial.isin("s", "u", "a"), initial).otherwise("?").alias("initial"),
        (~F.col("text").rlike(NOT_SPACE)).alias("blank"),
        (~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z")).alias("truncated"))
    fault = F.when(F.col("blank"), "b").when(F.col("first").isNull(), "d").when(F.col("truncated"), "t").otherwise(".")
    return slim.join(first, "place", "left").select("conv_id", "place", F.concat("initial", fault).alias("state"))


def _count(letters: Column, wanted: str) -> Column:
    return F.size(F.filter(letters, lambda s: F.substring(s, 2, 1) == wanted)).cast("long")


def plan_repairs(rows: DataFrame) -> DataFrame:
    """One row for each conversation of ordered turns: blank, duplicate and
    truncated turns (each counts once, as the first of these), gaps in the turn
    numbers, illegal successions of roles, and cost, audit (the edits' letters)
    and written (the turns of the repaired conversation)."""
    ship_package(rows.sparkSession)

    @F.arrow_udf("struct<cost long, audit string, written array<struct<place long, role string>>>")
    def repaired(conversations: pa.Array) -> pa.Array:
        found = []
        for conversation in conversations.to_pylist():
            blocks, places = (["".join(b["states"]) for b in conversation], [b["places"] for b in conversation])
            cost, edits = combine(blocks)
            found.append({"cost": cost, "audit": "".join(edits), "written": written_turns(blocks, places, edits)})
        return pa.array(found, pa.struct([("cost", pa.int64()), ("audit", pa.string()), (
            "written", pa.list_(pa.struct([("place", pa.int64()), ("role", pa.string())])))]))

    turn = F.sort_array(F.collect_list(F.struct("place", "state")))
    blocks = _faults(rows).groupBy("conv_id", F.shiftright("place", BLOCK_BITS).alias("block")).agg(turn.alias("turns"))
    block = F.struct("block", F.col("turns.place").alias("places"), F.col("turns.state").alias("states"))
    whole = blocks.groupBy("conv_id").agg(F.sort_array(F.collect_list(block)).alias("blocks"))
    states = F.flatten(F.col("blocks.states"))
    follow = F.zip_with(states, F.slice(states, 2, F.size(states)), lambda a, b: F.concat(F.substring(a, 1, 1), F.substring(b, 1, 1)))
    planned = whole.select(
        "conv_id", _count(states, "b").alias("blank"), _count(states, "d").alias("duplicate"),
        _count(states, "t").alias("truncated"),
        F.size(F.filter(follow, lambda pair: ~pair.isin(*LEGAL))).cast("long").alias("illegal"),
        repaired(F.col("blocks")).alias("repair"))
    numbers = rows.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).cast("long").alias("gaps"))
    own = numbers.withColumnRenamed("conv_id", "_conv")
    joined = planned.join(own, F.col("conv_id").eqNullSafe(F.col("_conv")))
    return store(joined.select("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "repair.*"), "repairs")


def repaired_turns(rows: DataFrame, repairs: DataFrame) -> DataFrame:
    """(conv_id, position, role, text): the turns of all repaired conversations,
    numbered from 0; inserted ones have empty text."""
    written = repairs.select("conv_id", F.posexplode("written").alias("position", "turn"))
    kept = rows.select("place", F.col("role").alias("given"), "text")
    found = written.join(kept, F.col("turn.place") == F.col("place"), "left")
    return found.select("conv_id", "position", F.coalesce("turn.role", "given").alias("role"), F.coalesce("text", F.lit("")).alias("text"))


def repair_conversations(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Find the cheapest repair of each conversation: its report, as plan_repairs
    describes it, and the repaired turns.

    turns: conv_id, turn, role, text and any others. Turns are taken by number,
    missing ones first, and equal numbers by role and text. A missing role or
    text counts as one space, rows without conv_id as one conversation. Blank and
    repeated turns are always deleted. A conversation may be of any length: its
    texts never meet in one task.
    """
    rows = ordered_turns(turns)
    repairs = plan_repairs(rows)
    return repairs.drop("written"), repaired_turns(rows, repairs)
