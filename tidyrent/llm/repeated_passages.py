"""Remove passages of a fixed length that occur more than once in a corpus.

A suffix array would rank every position by the string that starts there,
doubling the strings' length until ranks are unique or the length is reached.
Here only some positions are ranked at first. Each window of `LENGTH` bytes
is represented by the run of `GRAM` bytes inside it with the smallest hash, its
anchor, so equal windows have equal anchors at equal places. Spark sorts the
anchors' ranks; unique ones go, which settles most windows. The others are
ranked again by a longer string: all windows of one anchor together. Where even
that repeats, all these windows do. What remains are the anchors at the edges
of repeated passages. Their windows are ranked in runs, by the string that a
run's windows share: a run goes once that is unique or all its windows repeat,
and is cut into shorter runs, which share longer strings, otherwise.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidyrent.llm.tables import add_results, byte_count, store
from tidyrent.llm.tokens import INVERSE, hash_slices, mix, powers, running_sums, text_blocks
from tidyrent.session import ship_package

LENGTH, GRAM = 200, 48
WIDTH = LENGTH - GRAM + 1
# Windows handled at once.
PIECE = 1 << 20
# A place packs an anchor's first window, the bytes from there to the anchor,
# and its number of windows; the last two take a byte each.
BYTE = 8
# Lengths of the runs in which the windows at the edges are ranked.
RUNS = (64, 16, 4, 1)
# Size of the filter that spares documents a shuffle, in 64-bit words.
FILTER_WORDS = 1 << 19


def string_hashes(sums: np.ndarray, length: int) -> np.ndarray:
    """Hashes of all strings of one length, from the running sums."""
    return mix((sums[length:] - sums[:-length]) * powers(INVERSE, len(sums))[: len(sums) - length])


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of each run of `width` values."""
    blocks = -(-len(values) // width)
    padded = np.full(blocks * width, np.iinfo(np.uint64).max, np.uint64)
    padded[: len(values)] = values
    table = padded.reshape(blocks, width)
    ahead = np.minimum.accumulate(table, axis=1).ravel()
    back = np.minimum.accumulate(table[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(back[: len(values) - width + 1], ahead[width - 1 : len(values)])


def anchors(data: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, ...]:
    """Anchors of the windows of a block of texts.

    Returns the anchor's hash, the hash of all that its windows cover, its row
    and its place. Of equal smallest hashes in a window the first counts.
    """
    found = []
    for low in range(0, max(1, len(data) - LENGTH + 1), PIECE):
        piece = data[low : low + PIECE + LENGTH - 1]
        if len(piece) < LENGTH:
            break
        grams = string_hashes(running_sums(piece), GRAM)
        at = np.arange(len(grams), dtype=np.uint64)
        ranked = grams >> np.uint64(24) << np.uint64(24) | at
        owner = (sliding_minimum(ranked, WIDTH) & np.uint64((1 << 24) - 1)).astype(np.int64)
        window = np.arange(len(owner))
        row = np.searchsorted(rows, window + low, "right") - 1
        inside = window + low + LENGTH <= rows[row + 1]
        window, owner, row = window[inside], owner[inside], row[inside]
        if not len(window):
            continue
        new = np.append(True, np.diff(owner) != 0)
        first = np.flatnonzero(new)
        count = np.diff(np.append(first, len(window)))
        start, own = window[first], owner[first]
        whole = hash_slices(piece, start, start + count - 1 + LENGTH)
        shape = (own - start) << BYTE | count
        found.append((grams[own], mix(whole + shape.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)), row[first],
                      (start + low - rows[row[first]]) << 2 * BYTE | shape))
    if not found:
        return tuple(np.zeros(0, np.int64) for _ in range(4))
    return tuple(np.concatenate(column) for column in zip(*found))


def rank_anchors(docs: DataFrame) -> DataFrame:
    """(gram, cover, doc, place) of every anchor; docs has doc and text."""

    def find(batches):
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for row, data, rows in text_blocks(batch.column(1)):
                gram, cover, own, place = anchors(data, rows)
                yield pa.record_batch({
                    "gram": gram.view(np.int64), "cover": cover.view(np.int64),
                    "doc": ids[row + own], "place": place})

    return docs.select("doc", "text").mapInArrow(find, "gram long, cover long, doc long, place long")


def possibly_in(keys: DataFrame, column: Column) -> Column:
    """True for all values among the keys and few others. The filter has a
    fixed size, whatever the number of keys; a full one passes everything."""
    key = F.col(keys.columns[0])
    word = F.pmod(key, F.lit(FILTER_WORDS)).cast("int")
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.shiftrightunsigned(key, 58).cast("int"))
    rows = keys.groupBy(word.alias("word")).agg(F.bit_or(bit).alias("bits")).toPandas()
    words = np.zeros(FILTER_WORDS, np.int64)
    words[rows["word"].to_numpy(np.int64)] = rows["bits"].to_numpy(np.int64)
    shared = keys.sparkSession.sparkContext.broadcast(words)

    @F.arrow_udf("boolean")
    def likely(values: pa.Array) -> pa.Array:
        own = values.to_numpy(zero_copy_only=False)
        bits = shared.value[own % FILTER_WORDS].view(np.uint64) >> (own.view(np.uint64) >> np.uint64(58))
        return pa.array((bits & np.uint64(1)).astype(bool))

    return likely(column)


def _unpacked(place: Column) -> tuple[Column, Column, Column]:
    """First window, bytes from there to the anchor, and number of windows."""
    low_byte = F.lit((1 << BYTE) - 1)
    return F.shiftright(place, 2 * BYTE), F.shiftright(place, BYTE).bitwiseAND(low_byte), place.bitwiseAND(low_byte)


def covered_texts(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """The bytes that the windows of the wanted anchors cover, each read from
    one document; wanted has gram, cover, copies, doc and place.

    A window is named by how far before the anchor it starts; low and high are
    the least and greatest such distance.
    """
    own = store(wanted.groupBy("doc").agg(F.collect_list(F.struct("gram", "cover", "copies", "place")).alias("own")),
                "passage-edges")
    likely = docs.filter(possibly_in(own.select("doc"), F.col("doc"))).select("doc", F.col("text").cast("binary").alias("text"))
    start, high, count = _unpacked(F.col("a.place"))
    return likely.dropDuplicates(["doc"]).join(own, "doc").select("text", F.explode("own").alias("a")).select(
        "a.gram", "a.cover", "a.copies", (high - count + 1).alias("low"), high.alias("high"),
        F.substring("text", (start + 1).cast("int"), (count + LENGTH - 1).cast("int")).alias("bytes"))


def cut_runs(texts: DataFrame, length: int) -> DataFrame:
    """Cut runs of windows at multiples of a length, so that the runs of all
    surroundings of an anchor line up. Adds core, a hash of what all windows
    between two cuts share, and whole, a hash of all that the run covers."""
    cuts = texts.withColumn("part", F.explode(F.sequence(F.floor(F.col("low") / length), F.floor(F.col("high") / length))))
    low, high = F.greatest("low", F.col("part") * length), F.least("high", (F.col("part") + 1) * length - 1)
    runs = cuts.select(
        "gram", "cover", "copies", "part", low.alias("low"), high.alias("high"),
        F.substring("bytes", (F.col("high") - high + 1).cast("int"), (high - low + LENGTH).cast("int")).alias("bytes"))
    shared = F.substring("bytes", (F.col("high") - F.col("part") * length + 1).cast("int"), F.lit(LENGTH - length + 1))
    return runs.withColumn("core", F.xxhash64("gram", "part", shared)).withColumn(
        "whole", F.xxhash64("gram", "low", "high", "bytes")).drop("part")


def repeated_runs(texts: DataFrame) -> DataFrame:
    """(gram, cover, low, high) of runs of repeated windows, for covers that
    occur once. Equal runs are merged before they are cut further, so an anchor
    in many surroundings gives a few rows for each and meets in no one task."""
    found = []
    for length in RUNS:
        runs = cut_runs(texts, length)
        kinds = store(runs.groupBy("core", "whole", "gram", "low", "high").agg(
            F.sum("copies").alias("copies"), F.min("cover").alias("cover"), F.min("bytes").alias("bytes")), "passage-runs")
        again = store(kinds.filter("copies > 1").select("whole"), "passage-repeats")
        found.append(runs.filter("copies = 1").join(again, "whole", "left_semi").select("gram", "cover", "low", "high"))
        if length > 1:
            unsettled = kinds.groupBy("core").agg(F.count(F.lit(1)).alias("kinds"), F.min("copies").alias("least")).filter(
                "kinds > 1 and least = 1").select("core")
            texts = store(kinds.join(store(unsettled, "passage-cores"), "core", "left_semi").drop("core", "whole"), "passage-cut")
    return reduce(DataFrame.union, found)


def repeated_windows(docs: DataFrame) -> DataFrame:
    """(doc, found): per document its runs of repeated windows, each packed as
    the first window and the number of windows."""
    ranked = rank_anchors(docs)
    shared = ranked.groupBy("gram").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("gram")
    again = store(ranked.join(store(shared, "passage-grams"), "gram", "left_semi"), "passage-anchors")

    covers = store(again.groupBy("gram", "cover").agg(
        F.count(F.lit(1)).alias("copies"), F.min(F.struct("doc", "place")).alias("at")), "passage-covers")
    mixed = covers.groupBy("gram").agg(F.count(F.lit(1)).alias("kinds"), F.min("copies").alias("least")).filter(
        "kinds > 1 and least = 1").select("gram")
    texts = store(covered_texts(docs, covers.join(store(mixed, "passage-mixed"), "gram", "left_semi").select(
        "gram", "cover", "copies", "at.*")), "passage-covered")

    nothing = F.lit(None).cast("long")
    wholly = covers.filter("copies > 1").select("gram", "cover", nothing.alias("low"), nothing.alias("high"))
    settled = store(wholly.union(repeated_runs(texts)), "passage-settled")
    start, left, count = _unpacked(F.col("place"))
    first, many = F.coalesce(start + left - F.col("high"), start), F.coalesce(F.col("high") - F.col("low") + 1, count)
    return again.join(settled, ["gram", "cover"]).groupBy("doc").agg(
        F.collect_set(F.shiftleft(first, BYTE).bitwiseOR(many)).alias("found"))


def _spans(size: int, found: list[int]) -> np.ndarray:
    """Bounds of the maximal runs of bytes inside repeated windows."""
    runs = np.array(found, np.int64)
    first, many = runs >> BYTE, runs & ((1 << BYTE) - 1)
    edges = np.bincount(first, minlength=size + 1) - np.bincount(first + many - 1 + LENGTH, minlength=size + 1)
    covered = np.cumsum(edges[:-1]) > 0
    return np.flatnonzero(np.diff(np.concatenate([[False], covered, [False]]).astype(np.int8))).reshape(-1, 2)


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """Cut every byte inside a string of LENGTH bytes that also starts at
    another place of the corpus, the same document included.

    Adds removed (start and end of each maximal run, in UTF-8 bytes of the
    text) and kept (the remaining bytes; they may cut a character). Strings
    never cross documents and are judged on the whole input, so all copies of
    a passage go. Null texts count as empty. Rows and other columns stay; input
    columns with the added names are replaced.
    """
    ship_package(docs.sparkSession)
    marked = add_results(docs, {"_doc": F.xxhash64("doc_id", "text")})
    long = marked.filter(byte_count(F.col("text")) >= LENGTH).select(F.col("_doc").alias("doc"), "text")
    found = store(repeated_windows(long).select(F.col("doc").alias("_doc"), F.col("found").alias("_found")), "passage-found")

    @F.arrow_udf("struct<removed: array<struct<start: long, end: long>>, kept: binary>")
    def cut(texts: pa.Array, founds: pa.Array) -> pa.Array:
        removed, kept = [], []
        for text, own in zip(texts, founds):
            data = (text.as_py() or "").encode()
            spans = _spans(len(data), own.as_py() or []).tolist()
            removed.append([{"start": s, "end": e} for s, e in spans])
            bounds = [0, *(x for span in spans for x in span), len(data)]
            kept.append(b"".join(data[s:e] for s, e in zip(bounds[::2], bounds[1::2])))
        span = pa.struct([("start", pa.int64()), ("end", pa.int64())])
        return pa.StructArray.from_arrays([pa.array(removed, pa.list_(span)), pa.array(kept, pa.binary())], ["removed", "kept"])

    looked_up = marked.withColumn("_likely", possibly_in(found.select("_doc"), F.col("_doc")))
    touched = looked_up.filter("_likely").join(found, "_doc", "left").withColumn("_cut", cut("text", "_found"))
    nothing = F.array().cast("array<struct<start: bigint, end: bigint>>")
    parts = [
        add_results(touched, {"removed": F.col("_cut.removed"), "kept": F.col("_cut.kept")}),
        add_results(looked_up.filter(~F.col("_likely")), {
            "removed": nothing, "kept": F.coalesce("text", F.lit("")).cast("binary")}),
    ]
    return parts[0].drop("_found", "_cut").unionByName(parts[1]).drop("_doc", "_likely")
