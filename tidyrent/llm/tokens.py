"""Hash the tokens of whole Arrow columns of text with array operations.

Texts stay as the UTF-8 bytes that Arrow holds. Tokens are found from a table
of byte classes, and a token's hash comes from running sums of its bytes times
powers of a base, so no Python code runs per token.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
# Bytes hashed at once, and bytes of whole texts handled at once.
SPAN, BLOCK = 1 << 18, 1 << 20

_powers: dict[int, np.ndarray] = {}


def powers(base: int, size: int) -> np.ndarray:
    """base ** 0, 1, ... modulo 2^64, at least `size` of them."""
    known = _powers.get(base)
    if known is None or len(known) < size:
        factors = np.full(max(size, SPAN + 1), base, np.uint64)
        factors[0] = 1
        known = _powers[base] = np.multiply.accumulate(factors)
    return known


def mix(h: np.ndarray) -> np.ndarray:
    """Spread a hash over all 64 bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def running_sums(data: np.ndarray) -> np.ndarray:
    """sums[i]: the hash sum of the first i bytes."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers(BASE, len(data))[: len(data)], out=sums[1:])
    return sums


def hash_slices(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of data[start:end] for ascending, non-overlapping slices."""
    out = np.empty(len(starts), np.uint64)
    first = 0
    while first < len(starts):
        last = max(first + 1, int(np.searchsorted(starts, starts[first] + SPAN)))
        low = int(starts[first])
        sums = running_sums(data[low : int(ends[last - 1])])
        s, e = starts[first:last] - low, ends[first:last] - low
        out[first:last] = (sums[e] - sums[s]) * powers(INVERSE, int(s[-1]) + 1)[s]
        first = last
    return mix(out)


def text_blocks(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Split a column into blocks of about BLOCK bytes of whole texts.

    Yields the first row's number, the bytes, and the rows' bounds in them.
    Nulls are empty texts.
    """
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    row = 0
    while row < len(texts):
        last = max(row + 1, int(np.searchsorted(bounds, bounds[row] + BLOCK, "right")) - 1)
        yield row, data[bounds[row] : bounds[last]], bounds[row : last + 1] - bounds[row]
        row = last


def token_bounds(data: np.ndarray, rows: np.ndarray, classes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the tokens of a block, and each row's first token.

    classes gives each byte's class: 0 separates tokens, 1 makes a token of
    each byte, and runs of any other class are tokens. rows bounds the texts,
    which also ends tokens. The last entry of the row bounds is the number of
    tokens.
    """
    kind = classes[data]
    new = np.ones(len(data), bool)
    if len(data):
        new[1:] = (kind[1:] != kind[:-1]) | (kind[1:] == 1)
        new[rows[:-1][rows[:-1] < len(data)]] = True
    edges = np.append(np.flatnonzero(new), len(data))
    token = kind[edges[:-1]] > 0
    starts, ends = edges[:-1][token], edges[1:][token]
    return starts, ends, np.searchsorted(starts, rows)


def byte_classes(default: int, **groups: int) -> np.ndarray:
    """A class table: `default`, then space, letters, digits and high (bytes of
    characters beyond ASCII) as named."""
    table = np.full(256, default, np.uint8)
    members = {
        "space": b"\x20\x09\x0a\x0b\x0c\x0d",
        "letters": bytes(range(65, 91)) + bytes(range(97, 123)),
        "digits": bytes(range(48, 58)),
        "high": bytes(range(128, 256)),
    }
    for name, kind in groups.items():
        table[list(members[name])] = kind
    return table


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """The bytes with A-Z lower-cased."""
    return np.where((data >= 65) & (data <= 90), data + np.uint8(32), data)
