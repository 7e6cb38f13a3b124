"""Keep or drop documents by plain counts and a model of word and letter runs."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidyrent.llm.tables import add_results, labelled_texts
from tidyrent.llm.tokens import byte_classes, hash_slices, mix, text_blocks, token_bounds
from tidyrent.session import ship_package

WORD_BYTES = byte_classes(2, space=0)
SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
NEWLINE = 10
# Limits on the counts: words at least, and the share of repeated words.
LEAST_WORDS, MOST_REPEATED = 50, 0.5
# Documents with a lower probability of good quality go.
LEAST_QUALITY = 0.3
FEATURE_BITS = 16
TRAINING_ROWS, EPOCHS, RATE = 4000, 10, 0.5


def repeated_words(ids: np.ndarray) -> int:
    """Words inside 3-word windows that occur twice or more in the text."""
    if len(ids) < 4:
        return 0
    _, pairs = np.unique(ids[:-1] * (ids.max() + 1) + ids[1:], return_inverse=True)
    _, windows, counts = np.unique(pairs[:-1] * (ids.max() + 1) + ids[2:], return_inverse=True, return_counts=True)
    again = np.zeros(len(ids) + 2, bool)
    again[2:-2] = counts[windows] > 1
    return int((again[2:] | again[1:-1] | again[:-2]).sum())


def repeated_lines(lines: list[bytes]) -> int:
    """Lines with a word that equal an earlier line."""
    spoken = [line for line in lines if line.strip()]
    return len(spoken) - len(set(spoken))


def count_text(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[int, ...]:
    """n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words of one
    text, from its bytes and the bounds of its words."""
    raw = data.tobytes()
    numbers: dict[bytes, int] = {}
    ids = np.array([numbers.setdefault(raw[s:e], len(numbers)) for s, e in zip(starts.tolist(), ends.tolist())], np.int64)
    space = WORD_BYTES[data] == 0
    chars = len(data) - int(space.sum()) - int(((data & 0xC0) == 0x80).sum())
    return len(starts), chars, int(SYMBOLS[data].sum()), repeated_lines(raw.split(b"\n")), repeated_words(ids)


def features(data: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashed features of one text: words, pairs of words and runs of three
    bytes, each kind in its own part of the table, and the root of each
    feature's share of its kind."""
    shift = np.uint64(64 - FEATURE_BITS)
    wide = data.astype(np.uint64)
    runs = wide[:-2] << np.uint64(16) | wide[1:-1] << np.uint64(8) | wide[2:]
    kinds = [words, mix(words[:-1] * np.uint64(3) + words[1:]), mix(runs + np.uint64(1))]
    places, values = [], []
    for n, kind in enumerate(kinds):
        if len(kind):
            counts = np.bincount((kind >> shift).astype(np.int64), minlength=1 << FEATURE_BITS)
            used = np.flatnonzero(counts)
            share = np.sqrt(counts[used] / len(kind))
            places.append(used + (n << FEATURE_BITS))
            values.append(share.astype(np.float32))
    if not places:
        return np.zeros(0, np.int64), np.zeros(0, np.float32)
    return np.concatenate(places), np.concatenate(values)


def _texts(texts: pa.Array):
    """Bytes, starts, ends and word hashes of each text of a column."""
    for _, data, rows in text_blocks(texts):
        starts, ends, first = token_bounds(data, rows, WORD_BYTES)
        words = hash_slices(data, starts, ends)
        for i in range(len(rows) - 1):
            own = slice(first[i], first[i + 1])
            yield data[rows[i] : rows[i + 1]], starts[own] - rows[i], ends[own] - rows[i], words[own]


def train(rows: list[tuple[np.ndarray, np.ndarray, int]]) -> tuple[np.ndarray, float, float, float]:
    """Logistic regression by AdaGrad, then a line through its logits that
    calibrates them on every fifth row, which it did not learn from. Returns
    weights, intercept, slope and shift."""
    rng = np.random.default_rng(5)
    weights, past = np.zeros(3 << FEATURE_BITS), np.full(3 << FEATURE_BITS, 1e-3)
    intercept = 0.0
    learn, held = [r for i, r in enumerate(rows) if i % 5], rows[::5]
    for _ in range(EPOCHS if learn else 0):
        for i in rng.permutation(len(learn)):
            places, values, label = learn[i]
            error = 1 / (1 + np.exp(-np.clip(weights[places] @ values + intercept, -30, 30))) - label
            slope = error * values
            past[places] += slope**2
            weights[places] -= RATE * slope / np.sqrt(past[places])
            intercept -= 0.01 * error
    slope, shift = 1.0, 0.0
    if held and len({r[2] for r in held}) == 2:
        logits = np.array([weights[p] @ v + intercept for p, v, _ in held])
        labels = np.array([r[2] for r in held], np.float64)
        for _ in range(500):
            error = 1 / (1 + np.exp(-np.clip(slope * logits + shift, -30, 30))) - labels
            slope -= 0.05 * float(np.mean(error * logits) + 0.01 * (slope - 1))
            shift -= 0.05 * float(np.mean(error))
    return weights, intercept, slope, shift


def apply_rules(docs: DataFrame, labels: DataFrame, label: str = "quality", limit: int = TRAINING_ROWS,
                least_quality: float = LEAST_QUALITY) -> DataFrame:
    """Add counts, quality and the verdicts base_failed and kept.

    Counts: n_words, word_chars (characters in words), n_symbols (of
    #*$%&|<>), n_dup_lines (lines with a word that equal an earlier one) and
    n_repeat_words (words in 3-word windows found twice or more). A document
    fails the base rules with fewer than 50 words or over half of them
    repeated. It is kept if it passes and its calibrated probability of label 1
    is `least_quality` or more. The model learns from about `limit` labelled
    documents at most. Null texts count as empty. Rows and other columns stay;
    input columns with the added names are replaced.
    """
    ship_package(docs.sparkSession)
    context = docs.sparkSession.sparkContext

    @F.arrow_udf("struct<places: array<int>, amounts: array<float>>")
    def hashed(texts: pa.Array) -> pa.Array:
        found = [features(data, words) for data, _, _, words in _texts(texts)]
        return pa.StructArray.from_arrays([
            pa.array([p for p, _ in found], pa.list_(pa.int32())), pa.array([v for _, v in found], pa.list_(pa.float32())),
        ], ["places", "amounts"])

    learned = labelled_texts(docs, labels, label, limit).select(
        "doc_id", hashed(F.col("text")).alias("f"), "label").orderBy("doc_id").select("f.*", "label")
    table = learned.toArrow()
    places, amounts = ([x.values.to_numpy() for x in table[c]] for c in ("places", "amounts"))
    rows = list(zip(places, amounts, table["label"].to_pylist()))
    model = context.broadcast(train(rows))
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

    @F.arrow_udf("struct<" + ", ".join(f"{n}: long" for n in names) + ", quality: double>")
    def judge(texts: pa.Array) -> pa.Array:
        weights, intercept, slope, shift = model.value
        counts, scores = [], []
        for data, starts, ends, words in _texts(texts):
            counts.append(count_text(data, starts, ends))
            places, amounts = features(data, words)
            scores.append(slope * (weights[places] @ amounts + intercept) + shift)
        columns = [pa.array(c, pa.int64()) for c in zip(*counts)] if counts else [pa.array([], pa.int64())] * len(names)
        quality = 1 / (1 + np.exp(-np.clip(np.array(scores, np.float64), -30, 30)))
        return pa.StructArray.from_arrays([*columns, pa.array(quality)], [*names, "quality"])

    judged = add_results(docs, {"_judged": judge(F.col("text"))})
    failed = (F.col("_judged.n_words") < LEAST_WORDS) | (
        F.col("_judged.n_repeat_words") > MOST_REPEATED * F.col("_judged.n_words"))
    return add_results(judged, {
        **{n: F.col(f"_judged.{n}") for n in [*names, "quality"]},
        "base_failed": failed,
        "kept": ~failed & (F.col("_judged.quality") >= least_quality),
    }).drop("_judged")
