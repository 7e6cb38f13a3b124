"""Cut a corpus into shards of near-equal size that never split equal texts."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidyrent.llm.tables import add_results, byte_count, store

# Bytes that a stored row takes besides its text.
ROW_BYTES = 16
# The first look at the ordered groups is by this many leading bits of their
# key; each closer look adds FINER_BITS.
COARSE_BITS, FINER_BITS = 16, 8
# Rows of one shard are numbered in this many independent parts.
PARTS = 1024


@dataclass
class Runs:
    """Neighbouring groups in key order: first key, bytes and groups of each run."""

    start: np.ndarray
    size: np.ndarray
    groups: np.ndarray

    @property
    def ends(self) -> np.ndarray:
        return np.concatenate([[0], np.cumsum(self.size)])


def fill(ends: np.ndarray, capacity: int, shards: int) -> np.ndarray:
    """Greedy cuts: each shard takes runs as long as they fit. The last cut
    reaches the end exactly when the capacity is feasible."""
    cuts = [0]
    for _ in range(shards):
        cuts.append(int(np.searchsorted(ends, ends[cuts[-1]] + capacity, "right")) - 1)
    return np.array(cuts)


def smallest_capacity(ends: np.ndarray, shards: int) -> int:
    """The smallest capacity whose greedy cuts need no more than `shards`."""
    low, high = -(-int(ends[-1]) // shards), int(ends[-1])
    while low < high:
        middle = (low + high) // 2
        if fill(ends, middle, shards)[-1] == len(ends) - 1:
            high = middle
        else:
            low = middle + 1
    return low


def undecided(runs: Runs, capacity: int, shards: int) -> np.ndarray:
    """Runs of several groups inside which the best cuts might fall.

    The true optimum lies between `low` and `capacity`. Greedy cuts move right
    as the capacity grows, so those made of whole runs at `low` and those that
    may also fall inside runs at `capacity` enclose every true cut.
    """
    ends, several = runs.ends, runs.groups > 1
    low = max(-(-int(ends[-1]) // shards), int(runs.size[~several].max(initial=0)))
    blocking = several & (runs.size > low)
    if blocking.any():
        return blocking
    marked = np.zeros(len(runs.size), bool)
    at = 0
    for left in ends[fill(ends, low, shards)[1:]]:
        at = min(at + capacity, int(ends[-1]))
        run = min(int(np.searchsorted(ends, at, "right")) - 1, len(runs.size) - 1)
        if not several[run] and at < ends[-1]:
            at = int(ends[run])
        marked |= several & (ends[1:] > left) & (ends[:-1] < at)
    return marked


def even_cuts(ends: np.ndarray, capacity: int, shards: int) -> np.ndarray:
    """Cuts within the capacity, each as near to an equal share as it allows."""
    last = len(ends) - 1
    backwards = fill(int(ends[-1]) - ends[::-1], capacity, shards)
    earliest = last - backwards[::-1]
    cuts = [0]
    for k in range(1, shards + 1):
        furthest = int(np.searchsorted(ends, ends[cuts[-1]] + capacity, "right")) - 1
        share = ends[cuts[-1]] + (ends[-1] - ends[cuts[-1]]) / (shards - k + 1)
        near = int(np.searchsorted(ends, share))
        if near > 0 and (near > last or share - ends[near - 1] <= ends[near] - share):
            near -= 1
        cuts.append(min(max(near, int(earliest[k]), cuts[-1]), furthest))
    return np.array(cuts)


def _runs(groups: DataFrame, bits: int, within: tuple[int, list[int]] | None = None) -> dict[int, tuple[int, int]]:
    """Bytes and number of groups by the first `bits` bits of the key, over all
    groups or those that share given shorter prefixes."""
    if within:
        groups = groups.filter(F.shiftright("key", 64 - within[0]).isin(within[1]))
    rows = groups.groupBy(F.shiftright("key", 64 - bits).alias("prefix")).agg(
        F.sum("size").alias("size"), F.count(F.lit(1)).alias("groups")).collect()
    return {r["prefix"] << (64 - bits): (r["size"], r["groups"]) for r in rows}


def plan_shards(groups: DataFrame, shards: int) -> tuple[list[int], list[int]]:
    """Cut keys, and the keys of groups that fill a shard alone.

    groups: (key, size), one row per group of equal texts. A group larger than
    an equal share takes a shard of its own (fewer than `shards` can be). The
    others are cut in key order at the smallest feasible capacity. The driver
    sees run totals only, first of 2^16 runs; runs in which a cut may fall are
    looked at closer until the cuts are exact, so what it holds does not grow
    with the data.
    """
    total = groups.agg(F.sum("size")).first()[0] or 0
    alone: list[int] = []
    for row in groups.orderBy(F.desc("size"), "key").limit(shards - 1).collect():
        if row["size"] * (shards - len(alone)) <= total:
            break
        alone.append(row["key"])
        total -= row["size"]
    rest, left = groups.filter(~F.col("key").isin(alone)) if alone else groups, shards - len(alone)
    bits, found = COARSE_BITS, _runs(rest, COARSE_BITS)
    depth = dict.fromkeys(found, bits)
    while found:
        starts = sorted(found)
        runs = Runs(np.array(starts, object), np.array([found[s][0] for s in starts], np.int64),
                    np.array([found[s][1] for s in starts]))
        capacity = smallest_capacity(runs.ends, left)
        closer = [starts[i] for i in np.flatnonzero(undecided(runs, capacity, left))]
        if not closer or min(depth[s] for s in closer) >= 64:
            cuts = even_cuts(runs.ends, capacity, left)[1:-1]
            ceiling = 1 << 63
            return [int(starts[c]) if c < len(starts) else ceiling for c in cuts], alone
        bits = min(depth[s] for s in closer)
        now = [s for s in closer if depth[s] == bits]
        finer = _runs(rest, bits + FINER_BITS, (bits, [s >> (64 - bits) for s in now]))
        for s in now:
            del found[s], depth[s]
        found.update(finer)
        depth.update(dict.fromkeys(finer, bits + FINER_BITS))
    return [], alone


def shard_of(key: Column, cuts: list[int], alone: list[int]) -> Column:
    """The shard of a group's key under a plan."""
    reachable = [c for c in cuts if c < 1 << 63]
    shard = F.lit(0)
    if reachable:
        shard = F.size(F.filter(F.array(*[F.lit(c).cast("long") for c in reachable]), lambda c: c <= key))
    for i, k in enumerate(alone):
        shard = F.when(key == k, F.lit(len(cuts) + 1 + i)).otherwise(shard)
    return shard.cast("int")


def shard_corpus(docs: DataFrame, shards: int = 40) -> DataFrame:
    """Add size, shard (0 to shards - 1) and slot to every document.

    size is the text's UTF-8 bytes plus a fixed 16 per row. Equal texts, null
    ones among them, stay in one shard. Shard sizes are as equal as that
    allows; shards stay empty where there are fewer groups than shards. slot
    numbers the rows of a shard from 0 without gaps. Rows and other columns
    stay; input columns with the added names are replaced.
    """
    sized = add_results(docs, {"size": byte_count(F.col("text")) + ROW_BYTES,
                               "_key": F.xxhash64("text", F.col("text").isNull())})
    groups = store(sized.groupBy(F.col("_key").alias("key")).agg(F.sum("size").alias("size")), "shard-groups")
    cuts, alone = plan_shards(groups, shards)
    placed = add_results(sized, {
        "shard": shard_of(F.col("_key"), cuts, alone),
        "_part": F.pmod(F.xxhash64("doc_id", "_key"), F.lit(PARTS)).cast("int"),
    })
    counts = placed.groupBy("shard", "_part").agg(F.count(F.lit(1)).alias("_rows"))
    earlier = Window.partitionBy("shard").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = store(counts.select(
        F.col("shard").alias("_s"), F.col("_part").alias("_p"),
        F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_first")), "shard-offsets")
    within = Window.partitionBy("shard", "_part").orderBy("doc_id", "_key")
    numbered = placed.withColumn("_at", F.row_number().over(within) - 1).join(
        offsets, (F.col("shard") == F.col("_s")) & (F.col("_part") == F.col("_p")))
    return add_results(numbered, {"slot": F.col("_first") + F.col("_at")}).drop(
        "_key", "_part", "_s", "_p", "_first", "_at")
