"""Encode whole texts as the ids of a byte-level BPE tokenizer, and back.

A text of up to PIECE characters is encoded where it lies. A longer one is cut
into halves of halves, which are encoded in parallel tasks; the halves' ids are
then joined pairwise, re-encoding a growing window around each join until both
sides agree with it.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidyrent.llm.tables import add_results
from tidyrent.session import ship_package

# Characters of a text that one task encodes at once.
PIECE = 1 << 15
# Bytes re-encoded on each side of a join at first, and bytes of old ids that a
# window must reproduce at each end. What splits a text at some place (a
# contraction, the end of white space, a special token) lies within so many bytes.
WINDOW, MARGIN = 64, 32
# Characters handled at once.
BLOCK = 1 << 18

# How byte-level tokenizers split a text before they merge bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class Codec:
    """A tokenizer's vocabulary, for texts that are encoded in parts."""

    def __init__(self, definition: str):
        described = json.loads(definition)
        # The vocabulary writes each byte as one character: those that Latin-1
        # shows as themselves, the others as U+0100 and up.
        shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        hidden = [b for b in range(256) if b not in shown]
        symbols = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}
        vocabulary, special = described["model"]["vocab"], {t["content"]: t["id"] for t in described["added_tokens"]}
        pairs = (pair.split(" ") if isinstance(pair, str) else pair for pair in described["model"]["merges"])
        # Single bytes, then what pairs of tokens merge into, in the order of the merges.
        tokens = list(dict.fromkeys([*symbols, *map("".join, pairs)]))
        written = [bytes(symbols[c] for c in token) for token in tokens]
        self.merges = tiktoken.Encoding(
            "merges", pat_str=SPLIT, mergeable_ranks={token: rank for rank, token in enumerate(written)},
            special_tokens={token: len(tokens) + i for i, token in enumerate(special)})
        self.ids = np.array([*(vocabulary[token] for token in tokens), *special.values()], np.int32)
        self.bytes_of = [b""] * (int(self.ids.max()) + 1)
        for i, token in zip(self.ids.tolist(), [*written, *(token.encode() for token in special)]):
            self.bytes_of[i] = token
        self.sizes = np.array([len(b) for b in self.bytes_of], np.int64)
        # Tokens that do not begin inside a character.
        self.opens = np.array([not b or b[0] & 0xC0 != 0x80 for b in self.bytes_of])

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of whole texts."""
        return [self.ids[self.merges.encode_to_numpy(text, allowed_special="all")] for text in texts]

    def decode(self, ids: np.ndarray) -> str:
        """The text of ids; bytes that form no character become U+FFFD."""
        return b"".join(map(self.bytes_of.__getitem__, ids.tolist())).decode(errors="replace")

    def join(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The ids of two texts written one after the other, from those of each.

        Whether a text is split at some place, and whether two neighbouring
        tokens stay apart, depends on the bytes and tokens next to it only. So
        once a window's outer tokens are those of the halves, every two
        neighbours in the result are neighbours in a correct encoding.
        """
        size = WINDOW
        while True:
            first, last = self._reach(left[::-1], size, False), self._reach(right, size, True)
            old_left, old_right = left[len(left) - first :], right[:last]
            window = self.encode([self.decode(np.concatenate([old_left, old_right]))])[0]
            if (first == len(left) or self._agree(old_left, window)) and (
                    last == len(right) or self._agree(old_right[::-1], window[::-1])):
                return np.concatenate([left[: len(left) - first], window, right[last:]])
            size *= 2

    def _reach(self, ids: np.ndarray, size: int, ahead: bool) -> int:
        """How many ids from a join make a window of `size` bytes or more that
        cuts no character; all, if none does."""
        start = 0
        while start < len(ids):
            part = ids[start : start + 4 * size]
            before = self.sizes[ids[:start]].sum() if start else 0
            whole = np.append(self.opens[ids[start + 1 : start + len(part) + 1]], True)[: len(part)] if ahead else self.opens[part]
            fits = np.flatnonzero((before + np.cumsum(self.sizes[part]) >= size) & whole)
            if len(fits):
                return start + int(fits[0]) + 1
            start += len(part)
        return len(ids)

    def _agree(self, old: np.ndarray, window: np.ndarray) -> bool:
        """Whether the first ids are the same for MARGIN bytes."""
        n = min(len(old), len(window))
        different = np.flatnonzero(old[:n] != window[:n])
        return self.sizes[old[: different[0] if len(different) else n]].sum() >= MARGIN

    def join_all(self, parts: list[np.ndarray]) -> np.ndarray:
        """Join neighbours, then the results, until one is left."""
        while len(parts) > 1:
            parts = [self.join(*parts[i : i + 2]) if i + 1 < len(parts) else parts[i] for i in range(0, len(parts), 2)]
        return parts[0]


@lru_cache(maxsize=2)
def _codec(definition: str) -> Codec:
    return Codec(definition)


def codec_source(spark: SparkSession, tokenizer_file: str) -> Callable[[], Codec]:
    """Read a tokenizer's file here and make its codec available in all tasks."""
    ship_package(spark)
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = spark.sparkContext.broadcast(file.read())
    return lambda: _codec(definition.value)


def halves(text: str, piece: int = PIECE) -> list[str]:
    """Cut a text in the middle, and its parts again while they are longer."""
    depth = max(0, (max(1, len(text)) - 1) // piece).bit_length()
    bounds = [len(text) * i >> depth for i in range((1 << depth) + 1)]
    return [text[a:b] for a, b in zip(bounds, bounds[1:])]


def _lists(rows: list[np.ndarray]) -> pa.Array:
    offsets = np.concatenate([[0], np.cumsum([len(row) for row in rows])]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, pa.array(np.concatenate([np.empty(0, np.int32), *rows])))


def _blocks(texts: pa.Array):
    """Texts (null: empty), about BLOCK characters at a time."""
    block, size = [], 0
    for text in texts:
        block.append(text.as_py() or "")
        size += len(block[-1])
        if size >= BLOCK:
            yield block
            block, size = [], 0
    yield block


def encode_texts(docs: DataFrame, tokenizer_file: str, piece: int = PIECE) -> DataFrame:
    """Add ids: those that the tokenizer gives each whole text, special tokens
    written in a text included.

    docs: text and any others. tokenizer_file describes a byte-level BPE
    tokenizer as JSON. Null and empty texts have no ids; every row stays, also
    repeated ones. Equal long texts are encoded once.
    """
    codec = codec_source(docs.sparkSession, tokenizer_file)

    # Not deterministic for the planner, which then never runs it twice a row.
    @F.arrow_udf("array<int>")
    def encoded(texts: pa.Array) -> pa.Array:
        return _lists([ids for block in _blocks(texts) for ids in codec().encode(block)])

    def cut(batches):
        for batch in batches:
            for key, text in zip(batch.column("_key"), batch.column("text")):
                parts = halves(text.as_py(), piece)
                for i in range(0, len(parts), 64):
                    some = parts[i : i + 64]
                    yield pa.record_batch({"_key": pa.array([key.as_py()] * len(some), pa.string()),
                                           "place": pa.array(range(i, i + len(some)), pa.int32()), "part": some})

    @F.arrow_udf("array<int>")
    def joined(texts: pa.Array) -> pa.Array:
        return _lists([
            codec().join_all([part.values.to_numpy() for part in text.values.field("ids")]) for text in texts])

    long = F.coalesce(F.length("text") > piece, F.lit(False))
    short = add_results(docs.filter(~long), {"ids": encoded.asNondeterministic()(F.col("text"))})
    keyed = docs.filter(long).withColumn("_key", F.sha2("text", 256))
    parts = keyed.select("_key", "text").mapInArrow(cut, "_key string, place int, part string")
    once = parts.dropDuplicates(["_key", "place"]).select("_key", "place", encoded(F.col("part")).alias("ids"))
    whole = once.groupBy("_key").agg(F.sort_array(F.collect_list(F.struct("place", "ids"))).alias("parts")).select(
        F.col("_key").alias("_text"), joined(F.col("parts")).alias("_ids"))
    found = keyed.join(whole, F.col("_key") == F.col("_text"))
    return short.unionByName(add_results(found, {"ids": F.col("_ids")}).drop("_key", "_text", "_ids"))


def decode_ids(encoded: DataFrame, tokenizer_file: str) -> DataFrame:
    """Add decoded: the text of each row's ids; empty for none or null."""
    codec = codec_source(encoded.sparkSession, tokenizer_file)

    @F.arrow_udf("string")
    def decoded(rows: pa.Array) -> pa.Array:
        return pa.array([codec().decode(row.values.to_numpy()) if row.is_valid else "" for row in rows], pa.string())

    return add_results(encoded, {"decoded": decoded(F.col("ids"))})
