"""Find near-copies of documents by fingerprints that differ in few bits."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidyrent.llm.tables import add_results, store
from tidyrent.plans.components import connected_components
from tidyrent.session import ship_package

SHINGLE, MAX_DISTANCE, SEED = 4, 4, 42
# Shingles whose bits are counted at once.
COUNTED = 1 << 15
HALF = np.uint64(32)
LOW_HALF = np.uint64((1 << 32) - 1)


def fingerprint(text: bytes | None, shingle: int = SHINGLE) -> int:
    """The 64-bit SimHash of a text: A-Z lower-cased, split at ASCII white
    space, every run of `shingle` words hashed by XXH64. A bit is set if it is
    in over half the hashes. Fewer words make one shingle, none the value 0."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    if len(words) > shingle:
        starts, ends = starts[: 1 - shingle or None], ends[shingle - 1 :]
    else:
        starts, ends = starts[:1], ends[-1:]
    digest, view = xxhash.xxh64_intdigest, memoryview(joined)
    ones = np.zeros(64, np.int64)
    for i in range(0, len(starts), COUNTED):
        spans = zip(starts[i : i + COUNTED].tolist(), ends[i : i + COUNTED].tolist())
        hashes = np.array([digest(view[s:e], SEED) for s, e in spans], ">u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(starts)).view(">u8")[0])


def fingerprints(docs: DataFrame, shingle: int = SHINGLE) -> DataFrame:
    """Replace text by print, the fingerprint as a signed long."""
    ship_package(docs.sparkSession)

    @F.arrow_udf("long")
    def prints(texts: pa.Array) -> pa.Array:
        found = [fingerprint(t.as_buffer().to_pybytes() if t.is_valid else None, shingle)
                 for t in texts.cast(pa.binary())]
        return pa.array(np.array(found, np.uint64).view(np.int64))

    return add_results(docs, {"print": prints(F.col("text"))}).drop("text")


def ball_keys(prints: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Table keys under which prints within a distance meet; (key, row) pairs.

    If two prints differ in `distance` bits at most, their upper halves differ
    in r = distance // 2 at most, or else their lower halves in distance - r -
    1. Each half is filed under its own value and, where two bits may differ,
    under all values one bit away, so that both prints reach the value between
    them. Where only one bit may differ, parities differ, and it is enough
    that odd halves enumerate their neighbours.
    """
    keys, rows = [], []
    flips = np.concatenate([[0], 1 << np.arange(32)]).astype(np.uint64)
    upper = distance // 2
    for side, (half, allowed) in enumerate(((prints >> HALF, upper), (prints & LOW_HALF, distance - upper - 1))):
        if allowed < 0:
            continue
        near = np.zeros(len(half), bool) if allowed == 0 else np.ones(len(half), bool)
        if allowed == 1:
            near = np.bitwise_count(half) % 2 == 1
        tag = np.uint64(side << 32)
        keys += [half[~near] | tag, ((half[near, None] ^ flips) | tag).ravel()]
        rows += [np.flatnonzero(~near), np.repeat(np.flatnonzero(near), len(flips))]
    return np.concatenate(keys), np.concatenate(rows)


def links_within(prints: np.ndarray, distance: int) -> list[tuple[int, int]]:
    """Links that connect all prints of one table entry that are connected by
    full distances within `distance`. Each print is reached once, so there are
    fewer links than prints however many pairs are near each other."""
    found, waiting = [], prints
    while len(waiting) > 1:
        frontier, waiting = [waiting[0]], waiting[1:]
        while frontier and len(waiting):
            print_ = frontier.pop()
            near = np.bitwise_count(waiting ^ print_) <= distance
            if near.any():
                reached, waiting = waiting[near], waiting[~near]
                found += [(print_, other) for other in reached]
                frontier.extend(reached)
    return found


def _entries(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Sorted (key, print) rows in pieces that end where a key ends."""
    keys, prints = [], []
    for batch in batches:
        key = batch.column(0).to_numpy()
        print_ = batch.column(1).to_numpy().view(np.uint64)
        cut = int(np.searchsorted(key, key[-1])) if len(key) else 0
        if cut or keys and len(key) and keys[-1][-1] != key[0]:
            yield np.concatenate([*keys, key[:cut]]), np.concatenate([*prints, print_[:cut]])
            keys, prints = [], []
        keys.append(key[cut:])
        prints.append(print_[cut:])
    if keys:
        yield np.concatenate(keys), np.concatenate(prints)


def near_links(prints: DataFrame, distance: int = MAX_DISTANCE) -> DataFrame:
    """Links (a, b) that connect distinct prints wherever a chain of prints at
    most `distance` bits apart does.

    Every print is filed in a table under small Hamming balls around its two
    halves; the prints of an entry are then verified by their full distance.
    A task reads one entry at a time, 8 bytes for each of its prints.
    """
    if not 0 <= distance <= 5:
        raise ValueError("distance must be 0 to 5")

    def filed(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, 10_000):
                own = batch.column(0)[start : start + 10_000].to_numpy().view(np.uint64)
                keys, rows = ball_keys(own, distance)
                yield pa.record_batch({"key": keys.view(np.int64), "print": own[rows].view(np.int64)})

    def verified(batches):
        for keys, own in _entries(batches):
            edges = np.flatnonzero(np.diff(keys)) + 1
            bounds = np.concatenate([[0], edges, [len(keys)]])
            sizes = np.diff(bounds)
            pairs = bounds[:-1][sizes == 2]
            a, b = own[pairs], own[pairs + 1]
            near = np.bitwise_count(a ^ b) <= distance
            more = [link for i in np.flatnonzero(sizes > 2)
                    for link in links_within(own[bounds[i] : bounds[i + 1]], distance)]
            rest = np.array(more, np.uint64).reshape(-1, 2)
            yield pa.record_batch({"a": np.concatenate([a[near], rest[:, 0]]).view(np.int64),
                                   "b": np.concatenate([b[near], rest[:, 1]]).view(np.int64)})

    table = prints.select("print").distinct().mapInArrow(filed, "key long, print long")
    return table.repartition("key").sortWithinPartitions("key").mapInArrow(verified, "a long, b long")


def _print_groups(marked: DataFrame, distance: int) -> DataFrame:
    """(print, first, root): each print's smallest doc_id, and the print that
    stands for its group."""
    smallest = marked.groupBy("print").agg(F.min("doc_id").alias("first"))
    roots = connected_components(near_links(marked, distance))
    placed = smallest.join(roots, F.col("print") == F.col("node"), "left").select(
        "print", "first", F.coalesce("component", "print").alias("root"))
    return store(placed, "simhash-groups")


def near_duplicates(docs: DataFrame, shingle: int = SHINGLE, distance: int = MAX_DISTANCE) -> DataFrame:
    """Group documents linked by fingerprints `distance` bits apart or fewer.

    docs: doc_id, text and any others. Replaces text by fingerprint (16 hex
    digits) and component_id: the smallest doc_id that links lead to, its own
    included; null only if no document of the group has an id. Null, empty and
    blank texts have the fingerprint 0 and are linked like any other. Every
    row stays, repeated ones too.
    """
    marked = store(fingerprints(docs, shingle), "simhash-prints")
    placed = _print_groups(marked, distance)
    groups = placed.groupBy("root").agg(F.min("first").alias("_component"))
    by_print = store(placed.join(groups, "root").select(F.col("print").alias("_print"), "_component"), "simhash-members")
    joined = marked.join(by_print, F.col("print") == F.col("_print"))
    return add_results(joined, {
        "fingerprint": F.lower(F.lpad(F.hex("print"), 16, "0")),
        "component_id": F.col("_component"),
    }).drop("print", "_print", "_component")


def drop_near_duplicates(docs: DataFrame, shingle: int = SHINGLE, distance: int = MAX_DISTANCE) -> DataFrame:
    """Keep one document of each group of near-copies, with all its columns:
    the one with the group's smallest doc_id. Of repeated rows with that id one
    stays; a group without any id keeps one row too."""
    columns = docs.columns
    whole = docs.select("doc_id", F.xxhash64(*[docs[f"`{c}`"] for c in columns]).alias("_row"), "text")
    marked = store(fingerprints(whole, shingle), "simhash-prints")
    first = marked.groupBy("print").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "_row")).alias("kept"))
    # Grouped by print, as ids may be missing or shared by different texts.
    chosen = first.join(_print_groups(marked, distance), "print").groupBy("root").agg(F.min("kept").alias("kept"))
    kept = store(chosen.select(F.col("kept._row").alias("_kept")), "simhash-kept")
    rows = docs.withColumn("_row", F.xxhash64(*[docs[f"`{c}`"] for c in columns]))
    once = rows.join(kept, F.col("_row") == F.col("_kept"), "left_semi")
    return once.dropDuplicates(["_row"]).select(*[F.col(f"`{c}`") for c in columns])
