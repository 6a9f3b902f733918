"""Hashes of the words and byte ranges of many texts at once, in numpy."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

U = np.uint64
BASE = 0x9E3779B97F4A7C15 | 1
INVERSE = pow(BASE, -1, 1 << 64)
SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64 bits so that every input bit moves every output bit."""
    x = (x ^ (x >> U(30))) * U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> U(27))) * U(0x94D049BB133111EB)
    return x ^ (x >> U(31))


#: A random number for each byte, and the same with A-Z read as a-z.
BYTES = mix(np.arange(1, 257, dtype=U) * U(BASE))
LOWER = BYTES.copy()
LOWER[65:91] = LOWER[97:123]


@lru_cache(maxsize=4)
def _powers(n: int, base: int) -> np.ndarray:
    out = np.full(n, U(base))
    out[0] = 1
    return np.multiply.accumulate(out)


def powers(n: int, base: int = BASE) -> np.ndarray:
    """base ** 0 ... base ** (n - 1), modulo 2 ** 64."""
    return _powers(1 << max(20, (n - 1).bit_length()), base)[:n]


def prefix_hashes(data: np.ndarray, values: np.ndarray) -> np.ndarray:
    """``out[i]``: a polynomial hash of the first i bytes."""
    out = np.zeros(len(data) + 1, U)
    np.cumsum(values[data] * powers(len(data)), out=out[1:])
    return out


def range_hashes(prefix: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hashes of byte ranges, equal for equal bytes wherever they stand."""
    return (prefix[end] - prefix[start]) * powers(len(prefix), INVERSE)[start]


def text_slices(texts: pa.Array, most_bytes: int = 1 << 20) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Parts of a column of texts, of ``most_bytes`` or one text each.

    Yields the first row's number, the bytes, and where each text begins in
    them (with the end of the last). Null counts as the empty text.
    """
    texts = texts.fill_null("").cast(pa.large_binary())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + most_bytes, "right")) - 1)
        end = min(end, len(texts))
        yield row, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


def word_ranges(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each word (separated by ASCII white space or the end of its text) begins and ends."""
    inside = np.zeros(len(data) + 1, bool)
    inside[:-1] = ~SPACE[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    cut = offsets[1:-1]
    begins[cut] |= inside[cut]  # a text's first word does not continue the text before it
    start = np.flatnonzero(begins)
    ends = np.flatnonzero(~inside)
    end = ends[np.searchsorted(ends, start)] if len(start) else start
    end = np.minimum(end, offsets[np.searchsorted(offsets, start, "right")]) if len(start) else end
    return start, end


def word_hashes(
    data: np.ndarray, offsets: np.ndarray, values: np.ndarray = LOWER
) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words (by default with A-Z as a-z), and the number of the
    first word of each text (with the end of the last)."""
    start, end = word_ranges(data, offsets)
    hashes = mix(range_hashes(prefix_hashes(data, values), start, end) + U(1) * (end - start).astype(U))
    return hashes, np.searchsorted(start, offsets)
