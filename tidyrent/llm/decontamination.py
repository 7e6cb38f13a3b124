"""Find passages of benchmark items inside training documents."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidyrent.llm.tables import add_results
from tidyrent.llm.tokens import byte_classes, hash_slices, lower_ascii, text_blocks, token_bounds
from tidyrent.session import ship_package

# Words are runs of ASCII letters and digits and of characters beyond ASCII.
WORD_BYTES = byte_classes(0, letters=2, digits=2, high=2)
WINDOW = 10
# How far a word may be from its place in a window for a proximity match.
SLOP = 2
# Bytes of benchmark text that one pass over the documents looks up.
PASS_BYTES = 32 << 20


@dataclass
class Phrases:
    """Windows of benchmark words as numbers of a sorted table of terms."""

    terms: np.ndarray
    spelled: list[bytes]
    windows: np.ndarray
    lengths: np.ndarray
    items: np.ndarray
    names: list[str]


def split_words(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Blocks of whole texts as words: first row's number, lower-cased bytes,
    starts and ends of the words, and the number of each row's first word."""
    for row, data, rows in text_blocks(texts):
        data = lower_ascii(data)
        yield row, data, *token_bounds(data, rows, WORD_BYTES)


def phrases(items: list[tuple[object, str]], window: int = WINDOW) -> Phrases:
    """All windows of the items; an item of fewer words is one window."""
    windows, lengths, owners, spelled = [], [], [], {}
    names = sorted({str(i) for i, _ in items})
    place = {name: i for i, name in enumerate(names)}
    for name, text in items:
        for _, data, starts, ends, _ in split_words(pa.array([text], pa.string())):
            hashes = hash_slices(data, starts, ends)
            spelled.update(zip(hashes.tolist(), (data[s:e].tobytes() for s, e in zip(starts, ends))))
            for i in range(max(1, len(hashes) - window + 1) if len(hashes) else 0):
                part = hashes[i : i + window]
                lengths.append(len(part))
                windows.append(np.pad(part, (0, window - len(part))))
                owners.append(place[str(name)])
    terms = np.array(sorted(spelled), np.uint64)
    table = np.searchsorted(terms, np.array(windows, np.uint64).reshape(-1, window)).astype(np.int32)
    return Phrases(terms, [spelled[t] for t in terms.tolist()], table, np.array(lengths, np.int32),
                   np.array(owners, np.int64), names)


class Postings:
    """Positional inverted index of one block of documents: for each benchmark
    term the ascending positions of its occurrences."""

    def __init__(self, words: np.ndarray, terms: np.ndarray):
        at = np.searchsorted(terms, words)
        at[at == len(terms)] = 0
        self.places = np.flatnonzero(terms[at] == words) if len(terms) else np.zeros(0, np.int64)
        self.step = np.int64(len(words) + 1)
        self.keys = np.sort(at[self.places] * self.step + self.places)
        self.first = np.searchsorted(self.keys, np.arange(len(terms) + 1) * self.step)
        self.count = np.diff(self.first)

    def shifted(self, terms: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where phrases would start, from the lists of one term of each:
        (phrase, start) for every posting."""
        sizes = self.count[terms]
        phrase = np.repeat(np.arange(len(terms)), sizes)
        within = np.arange(len(phrase)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        keys = self.keys[self.first[terms][phrase] + within]
        return phrase, keys - terms[phrase] * self.step - offsets[phrase]

    def distance(self, terms: np.ndarray, places: np.ndarray) -> np.ndarray:
        """Words between each place and the nearest posting of its term."""
        wanted = terms * self.step + places
        after = np.searchsorted(self.keys, wanted)
        right = self.keys[np.minimum(after, len(self.keys) - 1)]
        left = self.keys[np.maximum(after - 1, 0)]
        gaps = [np.where(k // self.step == terms, np.abs(k - wanted), self.step) for k in (left, right)]
        return np.minimum(*gaps)


def find_phrases(index: Postings, wanted: Phrases, slop: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Intersect offset-adjusted posting lists, the rarest term's first.

    Returns (window, start, exact) for places where each word of a window has
    a posting within `slop` words of its place; exact ones are whole phrases.
    """
    inside = np.arange(wanted.windows.shape[1]) < wanted.lengths[:, None]
    counts = np.where(inside, index.count[wanted.windows], np.iinfo(np.int64).max)
    alive = np.flatnonzero(counts.min(axis=1, initial=np.iinfo(np.int64).max) > 0)
    order = np.argsort(counts[alive], axis=1, kind="stable")
    terms = wanted.windows[alive].astype(np.int64)
    rows = np.arange(len(alive))
    phrase, start = index.shifted(terms[rows, order[:, 0]], order[:, 0])
    furthest = np.zeros(len(start), np.int64)
    for k in range(1, order.shape[1]):
        place = order[phrase, k]
        used = inside[alive[phrase], place]
        gap = np.where(used, index.distance(terms[phrase, place], start + place), 0)
        near = gap <= slop
        phrase, start, furthest = phrase[near], start[near], np.maximum(furthest, gap)[near]
    return alive[phrase], start, furthest == 0


def _matches(texts: pa.Array, wanted: Phrases, slop: int) -> Iterator[tuple[int, list[np.ndarray], list[np.ndarray], list[set]]]:
    """Per row: number of words, hit word positions, exact and near items."""
    for row, data, starts, ends, first in split_words(texts):
        words = hash_slices(data, starts, ends)
        window, start, exact = find_phrases(Postings(words, wanted.terms), wanted, slop)
        row_of = np.searchsorted(first, start, "right") - 1
        length = wanted.lengths[window]
        within = (start >= 0) & (start + length <= first[np.clip(row_of, 0, len(first) - 2) + 1])
        window, start, exact, row_of, length = (x[within] for x in (window, start, exact, row_of, length))
        hits = [set() for _ in range(len(first) - 1)]
        items, near = [set() for _ in hits], [set() for _ in hits]
        for w, s, e, r, n in zip(window.tolist(), start.tolist(), exact.tolist(), row_of.tolist(), length.tolist()):
            if e and all(data[starts[s + i] : ends[s + i]].tobytes() == wanted.spelled[wanted.windows[w, i]] for i in range(n)):
                hits[r].update(range(s - int(first[r]), s - int(first[r]) + n))
                items[r].add(int(wanted.items[w]))
            else:
                near[r].add(int(wanted.items[w]))
        yield row, np.diff(first).tolist(), hits, items, near


RESULT = "n_words long, hits array<int>, items array<string>, near_items array<string>"


def match_benchmark(docs: DataFrame, items: list[tuple[object, str]], window: int = WINDOW, slop: int = SLOP) -> DataFrame:
    """Add match: (n_words, hits, items, near_items) against one set of items.

    hits are the positions of words inside any occurrence of a window, items
    the items with occurring windows, near_items those whose windows occur
    only with words up to `slop` places off.
    """
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(phrases(items, window))

    @F.arrow_udf(RESULT)
    def match(texts: pa.Array) -> pa.Array:
        wanted, columns = shared.value, ([], [], [], [])
        for _, words, hits, exact, near in _matches(texts, wanted, slop):
            columns[0].extend(words)
            columns[1].extend(sorted(h) for h in hits)
            columns[2].extend([wanted.names[i] for i in sorted(e)] for e in exact)
            columns[3].extend([wanted.names[i] for i in sorted(n - e)] for n, e in zip(near, exact))
        kinds = (pa.int64(), pa.list_(pa.int32()), pa.list_(pa.string()), pa.list_(pa.string()))
        return pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                          ["n_words", "hits", "items", "near_items"])

    return add_results(docs, {"match": match(F.col("text"))})


def passes(benchmark: DataFrame) -> Iterator[list[tuple[object, str]]]:
    """The benchmark's (item_id, text) in sets of at most PASS_BYTES of text,
    or one item; the driver and the tasks hold one set at a time."""
    held, size = [], 0
    for item in benchmark.filter(F.col("text").isNotNull()).select("item_id", "text").toLocalIterator():
        if held and size + len(item.text) > PASS_BYTES:
            yield held
            held, size = [], 0
        held.append((item.item_id, item.text))
        size += len(item.text)
    yield held


def find_contamination(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, slop: int = SLOP) -> DataFrame:
    """Add n_words, n_hit, items, near_items and contaminated to each document.

    Words are lower-cased runs of ASCII letters, digits and characters beyond
    ASCII. Each block of documents gets a positional index of the benchmark's
    terms, in which the windows are looked up; documents are never shuffled.
    n_hit counts words inside an occurrence of any window, items lists the ids
    (as text) with occurring windows. Null texts have no words, items without
    words no windows; a null item_id reads 'None'. Rows and other columns stay;
    input columns with the added names are replaced.
    """
    found = docs
    nothing = F.array().cast("array<string>")
    found = add_results(found, {"_hits": F.array().cast("array<int>"), "items": nothing, "near_items": nothing})
    for items in passes(benchmark):
        found = match_benchmark(found, items, window, slop)
        found = add_results(found, {
            "n_words": F.col("match.n_words"),
            "_hits": F.array_union("_hits", "match.hits"),
            "items": F.array_union("items", "match.items"),
            "near_items": F.array_union("near_items", "match.near_items"),
        }).drop("match")
    return add_results(found, {
        "n_hit": F.size("_hits").cast("long"),
        "items": F.array_sort("items"),
        "near_items": F.array_sort(F.array_except("near_items", "items")),
        "contaminated": F.size("_hits") > 0,
    }).drop("_hits")
