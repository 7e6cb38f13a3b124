"""Score texts by how well each word can be guessed from its neighbours.

A small network predicts every word from the two words on either side. It
learns from all windows of the corpus. Documents are dealt out by a hash to
parts of like size, and the parts to a few rounds: in a round every part trains
from the same parameters, and the averages are those of the next round. So the
scores do not depend on how many tasks do the work. Rare words share
outputs of the network; a word's part of its output comes from a table with the
counts of all words, so that every word has its own probability.
"""

from __future__ import annotations

from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidyrent.llm.tables import add_results, store
from tidyrent.llm.tokens import BASE, byte_classes, hash_slices, mix, text_blocks, token_bounds
from tidyrent.session import ship_package

WORD_BYTES = byte_classes(1, space=0, letters=2, high=2, digits=3)
# Words are guessed in two steps: one of GROUPS groups, then one of its
# members. The commonest words have an entry each; the others share SHARED.
GROUPS, MEMBERS, SHARED = 32, 32, 64
ENTRIES = GROUPS * MEMBERS
EDGE = ENTRIES
OFFSETS = (-2, -1, 1, 2)
HIDDEN, BATCH, RATE = 16, 4096, 0.1
# Rounds of training, about how many words a part has, and how many are taken at once.
ROUNDS, PART_WORDS, TAKEN = 4, 1 << 19, 1 << 17
SHAPES = [(len(OFFSETS), ENTRIES + 1, HIDDEN), (HIDDEN, GROUPS), (GROUPS,), (GROUPS, HIDDEN, MEMBERS), (GROUPS, MEMBERS)]


def _words(texts: pa.Array):
    """First row's number, word hashes and each row's first word, by block."""
    for row, data, rows in text_blocks(texts):
        starts, ends, first = token_bounds(data, rows, WORD_BYTES)
        yield row, hash_slices(data, starts, ends), first


def count_words(docs: DataFrame) -> DataFrame:
    """(word, n): the hash and the count of every word of all texts."""

    def count(batches):
        for batch in batches:
            for _, words, _ in _words(batch.column(0)):
                own, counts = np.unique(words, return_counts=True)
                yield pa.record_batch({"word": own.view(np.int64), "n": counts.astype(np.int64)})

    counts = docs.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return store(counts, "word-counts")


def common_words(counts: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the commonest words, ascending, and the entry of each."""
    top = counts.orderBy(F.desc("n"), "word").limit(ENTRIES - SHARED).toPandas()
    words = top["word"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(words)
    return words[order], order


def shared_sizes(counts: DataFrame, known: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """For each shared entry the counts of its words, each raised by one, and
    one more for words that are not in the table."""
    sums = counts.groupBy(F.col("word").bitwiseAND(SHARED - 1).alias("entry")).agg(F.sum(F.col("n") + 1).alias("n"))
    sizes = np.ones(SHARED)
    for row in sums.collect():
        sizes[row.entry] += row.n
    common = counts.sparkSession.createDataFrame([(int(w),) for w in known[0].view(np.int64)], "word long")
    for row in counts.join(F.broadcast(common), "word").collect():
        sizes[row.word % SHARED] -= row.n + 1
    return sizes


def entries(words: np.ndarray, known: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """The entry of every word."""
    hashes, places = known
    shared = ENTRIES - SHARED + (words % np.uint64(SHARED)).astype(np.int64)
    if not len(hashes):
        return shared.astype(np.int16)
    at = np.minimum(np.searchsorted(hashes, words), len(hashes) - 1)
    return np.where(hashes[at] == words, places[at], shared).astype(np.int16)


def windows(words: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The entries around each word; EDGE beyond its text."""
    row = np.repeat(np.arange(len(first) - 1), np.diff(first))
    place = np.arange(len(words))
    around = np.full((len(OFFSETS), len(words)), EDGE, np.int16)
    for k, offset in enumerate(OFFSETS):
        at = place + offset
        inside = (at >= first[row]) & (at < first[row + 1])
        around[k, inside] = words[at[inside]]
    return around


def start() -> list[np.ndarray]:
    """The parameters that the first round starts from."""
    rng = np.random.default_rng(3)
    return [(rng.normal(0, 0.3, s) if len(s) > 1 and s != SHAPES[4] else np.zeros(s)).astype(np.float32) for s in SHAPES]


def _log_softmax(x: np.ndarray) -> np.ndarray:
    x = np.clip(x, -60, 60)
    return x - np.log(np.exp(x) @ np.ones((x.shape[1], 1), np.float32))


def guess(net: list[np.ndarray], around: np.ndarray, group: np.ndarray, member: np.ndarray):
    """Hidden values and log-probabilities of all groups and of the members of
    each word's group. The words must be in order of their groups."""
    hidden = np.tanh(sum(net[0][k].take(around[k], axis=0) for k in range(len(OFFSETS))))
    groups = _log_softmax(hidden @ net[1] + net[2])
    bounds = np.searchsorted(group, np.arange(GROUPS + 1))
    members = np.empty((len(group), MEMBERS), np.float32)
    for g in range(GROUPS):
        own = slice(bounds[g], bounds[g + 1])
        members[own] = hidden[own] @ net[3][g] + net[4][g]
    return hidden, groups, _log_softmax(members), bounds


def learn(net: list[np.ndarray], past: list[np.ndarray], around: np.ndarray, words: np.ndarray) -> None:
    """One AdaGrad step on a batch of windows."""
    order = np.argsort(words, kind="stable")
    around, words = around[:, order], words[order]
    group, member = words // MEMBERS, words % MEMBERS
    rows = np.arange(len(words))
    hidden, groups, members, bounds = guess(net, around, group, member)
    off_group, off_member = np.exp(groups), np.exp(members)
    off_group[rows, group] -= 1
    off_member[rows, member] -= 1
    slopes = [None, hidden.T @ off_group, off_group.sum(axis=0), np.zeros(SHAPES[3], np.float32), np.zeros(SHAPES[4], np.float32)]
    back = off_group @ net[1].T
    for g in range(GROUPS):
        own = slice(bounds[g], bounds[g + 1])
        slopes[3][g], slopes[4][g] = hidden[own].T @ off_member[own], off_member[own].sum(axis=0)
        back[own] += off_member[own] @ net[3][g].T
    back *= 1 - hidden**2
    for k in range(len(OFFSETS)):
        by_entry = np.argsort(around[k], kind="stable")
        ordered = around[k][by_entry]
        firsts = np.flatnonzero(np.diff(ordered, prepend=-1))
        used = ordered[firsts]
        slope = np.add.reduceat(back[by_entry], firsts, axis=0) / len(words)
        past[0][k][used] += slope**2
        net[0][k][used] -= RATE * slope / np.sqrt(past[0][k][used])
    for i in range(1, 5):
        slope = slopes[i] / len(words)
        past[i] += slope**2
        net[i] -= RATE * slope / np.sqrt(past[i])


def dealt_out(docs: DataFrame, known: tuple[np.ndarray, np.ndarray], parts: int) -> DataFrame:
    """(round, part, key, entries): the entries of each text's words as 16-bit
    integers, in one of `parts` parts of one of ROUNDS rounds."""

    def encode(batches):
        for batch in batches:
            for row, hashes, first in _words(batch.column(1)):
                keys = batch.column(0).to_numpy()[row : row + len(first) - 1]
                # Repeated rows have one key; their places among each other spread them.
                order = np.argsort(keys, kind="stable")
                ordered, at = keys[order], np.arange(len(keys))
                again = np.empty(len(keys), np.uint64)
                again[order] = at - np.searchsorted(ordered, ordered)
                place = (mix(keys.view(np.uint64) + again * np.uint64(BASE)) % np.uint64(ROUNDS * parts)).astype(np.int64)
                data = pa.py_buffer(entries(hashes, known).tobytes())
                texts = pa.Array.from_buffers(pa.binary(), len(keys), [None, pa.py_buffer((2 * first).astype(np.int32).tobytes()), data])
                yield pa.record_batch({"round": (place % ROUNDS).astype(np.int32), "part": place // ROUNDS, "key": keys, "entries": texts})

    # Not all types can be hashed; text always can.
    columns = [F.col(f"`{name}`") for name, kind in docs.dtypes if "map<" not in kind and "variant" not in kind]
    keyed = docs.select(F.xxhash64(*columns).alias("key"), "text")
    return store(keyed.mapInArrow(encode, "round int, part long, key long, entries binary"), "word-entries")


def _pieces(batches):
    """(part, texts): each part's texts in their order, about TAKEN words at a time."""
    part, held, size = None, [], 0
    for batch in batches:
        for own, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            if held and (own != part or size >= TAKEN):
                yield part, held
                held, size = [], 0
            part = own
            held.append(np.frombuffer(text.as_buffer(), np.int16))
            size += len(held[-1])
    if held:
        yield part, held


def _flat(arrays: list[np.ndarray]) -> np.ndarray:
    return np.concatenate([a.ravel() for a in arrays])


def _shaped(values: np.ndarray) -> list[np.ndarray]:
    parts = np.split(values.astype(np.float32), np.cumsum([int(np.prod(s)) for s in SHAPES])[:-1])
    return [p.reshape(s) for p, s in zip(parts, SHAPES)]


def train_round(texts: DataFrame, tasks: int, net: list[np.ndarray], past: list[np.ndarray]):
    """The parameters and the sums of squared slopes after every part of texts
    has trained from net and past, averaged by the parts' numbers of words. A
    task returns one sum, so what reaches the driver does not grow."""
    common = texts.sparkSession.sparkContext.broadcast((net, past))

    def train(batches):
        total, seen = 0.0, 0
        for _, pieces in groupby(_pieces(batches), key=lambda piece: piece[0]):
            net, past = ([a.copy() for a in arrays] for arrays in common.value)
            own = 0
            for _, held in pieces:
                words = np.concatenate(held)
                around = windows(words, np.concatenate([[0], np.cumsum([len(h) for h in held])]))
                mixed = np.random.default_rng(len(words)).permutation(len(words))
                for i in range(0, len(words), BATCH):
                    learn(net, past, around[:, mixed[i : i + BATCH]], words[mixed[i : i + BATCH]])
                own += len(words)
            total, seen = total + own * _flat([*net, *past]).astype(np.float64), seen + own
        if seen:
            yield pa.record_batch({"place": np.arange(len(total), dtype=np.int32), "value": total, "seen": np.full(len(total), seen)})

    dealt = texts.repartitionById(tasks, F.pmod("part", F.lit(tasks)).cast("int")).sortWithinPartitions("part", "key")
    sums = dealt.select("part", "entries").mapInArrow(train, "place int, value double, seen long")
    mean = sums.groupBy("place").agg((F.sum("value") / F.sum("seen")).alias("value")).toPandas().sort_values("place")
    if mean.empty:
        return net, past
    values = np.split(mean["value"].to_numpy(), 2)
    return _shaped(values[0]), _shaped(values[1])


def fit(docs: DataFrame, counts: DataFrame | None = None) -> tuple[tuple[np.ndarray, np.ndarray], list[np.ndarray]]:
    """The common words and the network, learnt from every window of docs.
    counts: their count_words, if already taken. The number of parts grows with
    the words, and each document trains once."""
    ship_package(docs.sparkSession)
    counts = count_words(docs) if counts is None else counts
    known = common_words(counts)
    words = counts.agg(F.sum("n")).first()[0] or 0
    parts = max(1, round(words / (ROUNDS * PART_WORDS)))
    texts = dealt_out(docs, known, parts)
    tasks = min(parts, 4 * docs.sparkSession.sparkContext.defaultParallelism)
    net, past = start(), [np.full(s, 1e-6, np.float32) for s in SHAPES]
    for i in range(ROUNDS):
        net, past = train_round(texts.filter(F.col("round") == i), tasks, net, past)
    return known, net


def _score_block(first: np.ndarray, words: np.ndarray, net: list[np.ndarray]) -> np.ndarray:
    """The sum of the log-probabilities of each text's entries."""
    around, logs = windows(words, first), np.zeros(len(words))
    for i in range(0, len(words), 8 * BATCH):
        order = i + np.argsort(words[i : i + 8 * BATCH], kind="stable")
        group, member = words[order] // MEMBERS, words[order] % MEMBERS
        _, groups, members, _ = guess(net, around[:, order], group, member)
        each = np.arange(len(order))
        logs[order] = groups[each, group] + members[each, member]
    total = np.concatenate([[0], np.cumsum(logs)])
    return total[first[1:]] - total[first[:-1]]


def score_texts(texts: pa.Array, known, net: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Words, and the sum of the log-probabilities of their entries, of each text."""
    sizes, sums = np.zeros(len(texts), np.int64), np.zeros(len(texts))
    for row, hashes, first in _words(texts):
        sizes[row : row + len(first) - 1] = np.diff(first)
        sums[row : row + len(first) - 1] = _score_block(first, entries(hashes, known), net)
    return sizes, sums


def rare_words(hashes: np.ndarray, first: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each text's distinct words in shared entries: row, hash and count."""
    rare = np.flatnonzero(words >= ENTRIES - SHARED)
    row = np.searchsorted(first, rare, "right") - 1
    both = mix(hashes[rare] + row.astype(np.uint64) * np.uint64(BASE))
    _, at, counts = np.unique(both, return_index=True, return_counts=True)
    return row[at], hashes[rare[at]], counts


def score_pseudo_likelihood(docs: DataFrame, corpus: DataFrame | None = None) -> DataFrame:
    """Add n_tokens, log_likelihood (summed over the tokens, each predicted
    from both sides) and mean_log_likelihood (null without tokens).

    The model is learnt from the texts of corpus, or of docs themselves. A
    word's probability is that of its entry times the word's share of it.
    Null and empty texts have no tokens and the sum 0. Rows and other columns
    stay; input columns with the added names are replaced.
    """
    corpus = docs if corpus is None else corpus
    ship_package(docs.sparkSession)
    counts = count_words(corpus)
    known, net = fit(corpus, counts)
    model = docs.sparkSession.sparkContext.broadcast((known, net, np.log(shared_sizes(counts, known))))

    def score(batches):
        """One row for each text, filed under its own key, and one for each of
        its rare words, filed under the word."""
        known, net, sizes = model.value
        for batch in batches:
            keys = batch.column(0).to_numpy()
            for start, hashes, first in _words(batch.column(1)):
                own, words = keys[start : start + len(first) - 1], entries(hashes, known)
                row, rare, n = rare_words(hashes, first, words)
                total = _score_block(first, words, net)
                total -= np.bincount(row, n * sizes[(rare % np.uint64(SHARED)).astype(np.int64)], len(own))
                none = np.zeros(len(row))
                yield pa.record_batch({
                    "key": np.concatenate([own, own[row]]), "word": np.concatenate([own, rare.view(np.int64)]),
                    "times": np.concatenate([np.zeros(len(own), np.int32), n.astype(np.int32)]),
                    "tokens": pa.array(np.concatenate([np.diff(first), none.astype(np.int64)]), mask=np.arange(len(own) + len(row)) >= len(own)),
                    "total": np.concatenate([total, none])})

    # Equal texts have equal scores, so results are kept by a hash of the text.
    key = F.xxhash64("text")
    parts = docs.select(key.alias("key"), "text").mapInArrow(score, "key long, word long, times int, tokens long, total double")
    seen = F.log(F.coalesce("n", F.lit(0)) + 1.0)
    # count("tokens") is the number of texts with the key.
    scores = store(parts.join(counts, "word", "left").groupBy("key").agg(
        F.max("tokens").alias("_n"),
        (F.sum(F.col("total") + F.col("times") * seen) / F.count("tokens")).alias("_total")), "text-scores")
    scored = docs.withColumn("_text_key", key).join(scores.withColumnRenamed("key", "_text_key"), "_text_key")
    return add_results(scored, {
        "n_tokens": F.col("_n"), "log_likelihood": F.col("_total"),
        "mean_log_likelihood": F.when(F.col("_n") > 0, F.col("_total") / F.col("_n")),
    }).drop("_text_key", "_n", "_total")
