"""Finding stretches of text that repeat themselves, and collapsing them to one period.

A run is a stretch of words with period q (words q apart are equal) of at least two
periods and ``SHORTEST`` words that no neighbouring word extends. Runs are read off the
suffix order of each text: neighbouring suffixes are united by decreasing length of their
common prefix, and each class keeps its positions in order. When two positions i < j
become neighbours in a class at common prefix l, and j - i is at most l, then the text
has period j - i from i to j + l. No smaller period holds there, as it would have put a
position between them. Keeping those that cannot be extended to the left gives every run
exactly once. Texts in which no six words occur twice hold no run and end there.

Each text is judged whole and by itself, so the work is split by rows alone. Null and
empty texts have no words and no runs. Repeated rows are judged each for itself.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from vitrine.llm.expressions import packed
from vitrine.llm.hashing import BYTES, U, mix, powers, text_slices, word_hashes, word_ranges

#: The fewest words of a run.
SHORTEST = 12
#: Two equal suffixes of a run share at least this many words.
SHARED = SHORTEST // 2

RUN = "struct<start: bigint, length: bigint, period: bigint>"


def _suffix_order(names: np.ndarray) -> np.ndarray:
    """Positions sorted by what follows them, by prefix doubling of the still equal ones."""
    n = len(names)
    order = np.argsort(names, kind="stable")
    rank = np.empty(n, np.int64)
    active, keys, reach = np.arange(n), names[order], 1
    while len(active):
        new = np.ones(len(active) + 1, bool)
        new[1:-1] = keys[1:] != keys[:-1]
        first = np.flatnonzero(new)
        rank[order[active]] = np.repeat(active[first[:-1]], np.diff(first))
        active = active[~(new[:-1] & new[1:])]
        at = order[active]
        after = at + reach
        following = np.where(after < n, rank[np.minimum(after, n - 1)] + 1, 0)
        keys = rank[at] * (n + 1) + following
        turn = np.argsort(keys, kind="stable")
        order[active], keys, reach = at[turn], keys[turn], 2 * reach
    return order


def _common_prefixes(names: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many words the suffixes at ``a`` and ``b`` share, by binary search on prefix hashes."""
    n = len(names)
    weights = powers(n + 1)
    prefix = np.zeros(n + 1, U)
    np.cumsum(mix(names) * weights[:n], out=prefix[1:])
    a, b = np.minimum(a, b), np.maximum(a, b)
    shift = weights[b - a]
    low, high = np.zeros(len(a), np.int64), n - b
    while np.any(low < high):
        middle = (low + high + 1) // 2
        equal = (prefix[a + middle] - prefix[a]) * shift == prefix[b + middle] - prefix[b]
        low, high = np.where(equal, middle, low), np.where(equal, high, middle - 1)
    return low


def _neighbours(pairs: Iterator[tuple[int, int, int]]) -> Iterator[tuple[int, int, int]]:
    """Positions (i, j) that become neighbours in a class, with the common prefix at which they do.

    ``pairs``: (common prefix, position, position), longest prefix first.
    """
    members: dict[int, list[int]] = {}
    owner: dict[int, int] = {}
    after: dict[int, int] = {}
    changed: dict[int, int | None] = {}
    level = 0

    def root(x: int) -> int:
        while (up := owner.setdefault(x, x)) != x:
            owner[x] = owner[up]
            x = owner[up]
        return x

    def settled() -> Iterator[tuple[int, int, int]]:
        # Unions at one level have no order, so only what stands after all of them counts.
        for i, before in changed.items():
            j = after.get(i)
            if j is not None and j != before:
                yield i, j, level
        changed.clear()

    for shared, a, b in pairs:
        if shared != level:
            yield from settled()
            level = shared
        a, b = root(a), root(b)
        large, small = members.get(a) or [a], members.get(b) or [b]
        if len(large) < len(small):
            a, b, large, small = b, a, small, large
        if len(small) <= 64:
            for x in small:
                insort(large, x)
        else:
            large.extend(small)
            large.sort()
        last = len(large) - 1
        for x in small:
            i = bisect_left(large, x)
            if i:
                changed.setdefault(large[i - 1], after.get(large[i - 1]))
                after[large[i - 1]] = x
            if i < last:
                changed.setdefault(x, after.get(x))
                after[x] = large[i + 1]
        owner[b], members[a] = a, large
        members.pop(b, None)
    yield from settled()


def find_runs(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Rows (start, length, period) of all runs, by start and then period.

    ``hashes``: one for each word; ``first``: the number of each text's first word, with
    the end of the last. No run crosses from one text to the next.
    """
    none = np.zeros((0, 3), np.int64)
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    own = mix(hashes + mix(text.astype(U) + U(1)))  # equal words of different texts differ
    if len(own) < SHORTEST:
        return none
    grams = np.zeros(len(own) - SHARED + 1, U)
    for k in range(SHARED):
        grams = mix(grams) + own[k : len(grams) + k]
    order = np.argsort(grams, kind="stable")
    again = order[1:][grams[order[1:]] == grams[order[:-1]]]
    repeating = np.zeros(len(first) - 1, bool)
    repeating[text[again]] = True
    chosen = np.flatnonzero(repeating[text])
    if not len(chosen):
        return none
    names = own[chosen]
    order = _suffix_order(names)
    a, b = order[:-1], order[1:]
    near = names[a] == names[b]
    a, b = a[near], b[near]
    shared = _common_prefixes(names, a, b)
    turn = np.flatnonzero(shared >= SHARED)
    turn = turn[np.argsort(-shared[turn], kind="stable")]
    seeds = [
        (i, j - i + level, j - i)
        for i, j, level in _neighbours(zip(shared[turn].tolist(), a[turn].tolist(), b[turn].tolist()))
        if j - i <= level and j - i + level >= SHORTEST
    ]
    if not seeds:
        return none
    runs = np.array(seeds, np.int64)
    start, period = runs[:, 0], runs[:, 2]
    runs = runs[(start == 0) | (names[start - 1] != names[start - 1 + period])]
    runs[:, 0] = chosen[runs[:, 0]]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _judge(column: str):
    """Arrow batches (row) to (row, n_words, runs, collapsed_text)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in text_slices(pc.struct_field(batch.column("row"), column)):
                start, end = word_ranges(data, offsets)
                hashes, first = word_hashes(data, offsets, BYTES)
                runs = find_runs(hashes, first)
                dropped = np.zeros(len(start) + 1, np.int64)
                np.add.at(dropped, runs[:, 0] + runs[:, 2], 1)
                np.add.at(dropped, runs[:, 0] + runs[:, 1], -1)
                kept = np.cumsum(dropped)[:-1] == 0
                part = batch.slice(row, len(offsets) - 1)
                at = np.searchsorted(runs[:, 0], first)
                numbers = runs.copy()
                numbers[:, 0] -= first[np.searchsorted(first, runs[:, 0], "right") - 1]
                found = pa.StructArray.from_arrays(
                    [pa.array(numbers[:, k]) for k in range(3)], names=["start", "length", "period"]
                )
                made = [
                    part.column("row"),
                    pa.array(np.diff(first)),
                    pa.ListArray.from_arrays(pa.array(at, pa.int32()), found),
                    _joined(data, start[kept], end[kept], np.concatenate([[0], np.cumsum(kept)])[first]),
                ]
                yield pa.RecordBatch.from_arrays(made, names=["row", "n_words", "runs", "collapsed_text"])

    return run


def _joined(data: np.ndarray, start: np.ndarray, end: np.ndarray, first: np.ndarray) -> pa.Array:
    """The words of each text joined by one space."""
    sizes = end - start + 1
    ends = np.cumsum(sizes)
    whole = np.full(int(ends[-1]) if len(ends) else 0, 32, np.uint8)
    shift = np.repeat(start - (ends - sizes), sizes)
    source = np.arange(len(whole)) + shift
    letters = np.ones(len(whole), bool)
    letters[ends - 1] = False
    whole[letters] = data[source[letters]]
    bounds = np.concatenate([[0], ends])[first]
    raw = whole.tobytes()
    return pa.array(
        [raw[a : max(a, b - 1)].decode() for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist())], pa.string()
    )


def collapse_runs(docs: DataFrame, text: str = "text") -> DataFrame:
    """Find the runs of every text and drop all of each but its first period.

    Returns the input row as ``row``, ``n_words``, ``runs`` (by start, then period; ``start``
    is a word's number from 0) and ``collapsed_text``: the words left, joined by one space. A
    word goes if any run holds it after that run's first period.
    """
    rows = docs.select(packed(docs).alias("row"))
    made = StructType.fromDDL(f"n_words bigint, runs array<{RUN}>, collapsed_text string")
    return rows.mapInArrow(_judge(text), StructType([StructField("row", rows.schema["row"].dataType), *made]))
