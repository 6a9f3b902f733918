"""Removing byte strings that occur more than once, by sorting suffixes.

Every 200-byte string that also starts elsewhere is removed, all its occurrences
and overlaps included. Comparing all suffixes of a corpus is out of reach, so they
are first narrowed down:

1. Every 200-byte window has an anchor, the 100-byte gram in it with the least
   hash. Equal windows have equal anchors at the same place, so windows whose
   anchor's gram is unique are unique. Neighbouring windows with one anchor form a
   span.
2. Spans with equal bytes settle all their windows at once.
3. What is left are different spans around equal grams. They meet in one task,
   which sorts their suffixes by a merge sort: prefix polynomial hashes and a binary
   search find how far two suffixes agree, and the next byte orders them.
   Neighbours that agree for 200 bytes are compared byte by byte.

A gram that more than ``LARGE`` different spans surround is settled by grouping the
windows themselves, spread over all tasks. Bit maps of a fixed size keep texts and
grams without repeats out of the shuffles; they let through a few too many, which
the joins drop.

Null and empty texts have no bytes. Repeated rows are copies of each other. Results
are found once per distinct text and joined to every row that has it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.llm.expressions import numbers, plain
from vitrine.llm.hashing import BYTES, U, mix, prefix_hashes, range_hashes, text_slices
from vitrine.session import stored

LENGTH, GRAM = 200, 100
LARGE = 2000
MAP_BITS = 26
OTHER = mix(BYTES + U(7))


def bit_map(values: DataFrame) -> np.ndarray:
    """Which hashes (column ``x``, long) occur, by their last ``MAP_BITS`` bits: 8 MB, however many there are."""
    place = F.col("x").bitwiseAND(F.lit((1 << MAP_BITS) - 1)) + 1
    parts = values.select(place.alias("p")).groupBy(F.bitmap_bucket_number("p").alias("part"))
    bits = np.zeros(1 << (MAP_BITS - 3), np.uint8)
    for row in parts.agg(F.bitmap_construct_agg(F.bitmap_bit_position("p")).alias("bits")).toLocalIterator():
        bits[(row.part - 1) * 4096 : row.part * 4096] = np.frombuffer(row.bits, np.uint8)
    return bits


def among(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    place = hashes.astype(np.int64) & ((1 << MAP_BITS) - 1)
    return (bits[place >> 3] >> (place & 7).astype(np.uint8)) & 1 == 1


def least_of_neighbours(x: np.ndarray, width: int) -> np.ndarray:
    """``out[i] = min(x[i : i + width])`` for every whole window."""
    n = len(x) - width + 1
    blocks = np.full(-(-len(x) // width) * width, U(2**64 - 1))
    blocks[: len(x)] = x
    blocks = blocks.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    behind = np.minimum.accumulate(blocks, axis=1).ravel()
    return np.minimum(ahead[:n], behind[width - 1 : width - 1 + n])


def spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """The spans of several texts: text number, start, number of windows, anchor, hash of its gram."""
    if len(data) < LENGTH:
        return (np.zeros(0, np.int64),) * 4 + (np.zeros(0, U),)
    prefix = prefix_hashes(data, BYTES)
    at = np.arange(len(data) - GRAM + 1)
    grams = mix(range_hashes(prefix, at, at + GRAM))
    ranked = (grams & ~U(2**32 - 1)) | at.astype(U)
    anchor = (least_of_neighbours(ranked, LENGTH - GRAM + 1) & U(2**32 - 1)).astype(np.int64)
    start = np.arange(len(anchor))
    text = np.searchsorted(offsets, start, "right") - 1
    inside = start + LENGTH <= offsets[text + 1]
    start, anchor, text = start[inside], anchor[inside], text[inside]
    first = np.flatnonzero(np.r_[True, (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1])][: len(start)])
    count = np.diff(np.r_[first, len(start)])
    return text[first], start[first], count, anchor[first], grams[anchor[first]]


def _grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for _, data, offsets in text_slices(batch.column("text")):
            yield pa.RecordBatch.from_arrays([pa.array(spans(data, offsets)[4].view(np.int64))], names=["gram"])


def _repeated_spans(bits: np.ndarray):
    """Arrow batches (key, text) to the spans whose gram is in the bit map."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column("key")
            for row, data, offsets in text_slices(batch.column("text")):
                text, start, count, anchor, gram = (x for x in spans(data, offsets))
                own = among(bits, gram)
                text, start, count, anchor, gram = text[own], start[own], count[own], anchor[own], gram[own]
                whole = mix(range_hashes(prefix_hashes(data, OTHER), start, start + count + LENGTH - 1) + count.astype(U))
                columns = [
                    keys.take(pa.array(text + row)),
                    pa.array(gram.view(np.int64)),
                    pa.array(whole.view(np.int64)),
                    pa.array(start - offsets[text]),
                    pa.array(count.astype(np.int32)),
                    pa.array((anchor - start).astype(np.int32)),
                ]
                yield pa.RecordBatch.from_arrays(columns, names=["key", "gram", "span", "start", "n", "anchor"])

    return run


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Arrow batches (text, wanted spans) to the bytes of each span."""
    for batch in batches:
        for text, wanted in zip(batch.column("text"), batch.column("wanted")):
            data, rows = text.as_py().encode(), wanted.as_py()
            names = ["gram", "span", "n", "anchor"]
            columns = [pa.array([w[c] for w in rows], pa.int64()) for c in names]
            parts = pa.array([data[w["start"] : w["start"] + w["n"] + LENGTH - 1] for w in rows], pa.binary())
            yield pa.RecordBatch.from_arrays([*columns, parts], names=[*names, "bytes"])


class Suffixes:
    """Suffixes of one text, compared by prefix hashes over their first ``LENGTH`` bytes."""

    def __init__(self, data: np.ndarray):
        self.data, self.prefix = data, prefix_hashes(data, BYTES)

    def agree(self, x: np.ndarray, y: np.ndarray, n: np.ndarray) -> np.ndarray:
        return range_hashes(self.prefix, x, x + n) == range_hashes(self.prefix, y, y + n)

    def common(self, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        """How many bytes two suffixes share, by binary search."""
        low, high = np.zeros(len(x), np.int64), np.full(len(x), LENGTH)
        while (low < high).any():
            middle = (low + high + 1) // 2
            same = self.agree(x, y, middle)
            low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
        return low

    def before(self, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        """Does suffix x stand before suffix y? Not if they agree."""
        n = self.common(x, y)
        last = np.minimum(n, LENGTH - 1)
        return (n < LENGTH) & (self.data[x + last] < self.data[y + last])

    def sort(self, suffixes: np.ndarray, group: np.ndarray) -> np.ndarray:
        """Merge sort of the suffixes within groups, which stand together; all merges of a level at once."""
        order = suffixes.copy()
        first = np.searchsorted(group, group)
        end = np.searchsorted(group, group, "right")
        place = np.arange(len(order)) - first
        width = 1
        while width < (end - first).max(initial=0):
            left = place // width % 2 == 0
            other = first + (place // width + np.where(left, 1, -1)) * width
            low = np.minimum(other, end)
            start, high = low.copy(), np.minimum(other + width, end)
            # Each suffix counts those of the neighbouring run that go before it.
            while (busy := np.flatnonzero(low < high)).size:
                middle = (low[busy] + high[busy]) // 2
                mine, theirs = order[busy], order[middle]
                from_left = left[busy]
                ahead = self.before(np.where(from_left, theirs, mine), np.where(from_left, mine, theirs))
                ahead = np.where(from_left, ahead, ~ahead)
                low[busy], high[busy] = np.where(ahead, middle + 1, low[busy]), np.where(ahead, high[busy], middle)
            run = first + place // (2 * width) * (2 * width)
            moved = np.empty_like(order)
            moved[run + place % width + (low - start)] = order
            order, width = moved, 2 * width
        return order

    def equal(self, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        """Whether ``LENGTH`` bytes are the same: hashes first, then the bytes."""
        same = self.agree(x, y, np.full(len(x), LENGTH))
        reach = np.arange(LENGTH)
        for part in np.array_split(np.flatnonzero(same), len(x) // 10_000 + 1):
            same[part] = (self.data[x[part, None] + reach] == self.data[y[part, None] + reach]).all(axis=1)
        return same


def repeated_windows(gram: np.ndarray, n: np.ndarray, anchor: np.ndarray, parts: list[bytes]) -> list[np.ndarray]:
    """For each span, which of its windows also stand in another span of the same gram."""
    data = np.frombuffer(b"".join(parts), np.uint8)
    begin = np.r_[0, np.cumsum([len(p) for p in parts])][:-1].astype(np.int64)
    owner = np.repeat(np.arange(len(parts)), n)
    index = np.arange(len(owner)) - np.repeat(np.cumsum(n) - n, n)
    # Equal windows have their anchor at the same distance, so only those are sorted together.
    distance = anchor[owner] - index
    order = np.lexsort((distance, gram[owner]))
    owner, index, distance = owner[order], index[order], distance[order]
    group = np.cumsum(np.r_[0, (np.diff(distance) != 0) | (np.diff(gram[owner]) != 0)])
    suffixes = begin[owner] + index
    text = Suffixes(data)
    ordered = text.sort(suffixes, group)
    near = text.equal(ordered[:-1], ordered[1:]) & (group[:-1] == group[1:])
    found = np.zeros(len(data), bool)
    found[ordered[:-1][near]] = found[ordered[1:][near]] = True
    return [np.flatnonzero(found[b : b + k]) for b, k in zip(begin, n)]


def _settle(batches: Iterator[pa.RecordBatch], most_bytes: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Arrow batches of spans, sorted by gram, to their repeated windows."""

    def settled(table: pa.Table) -> pa.RecordBatch:
        gram, n, anchor = (table.column(c).to_numpy() for c in ("gram", "n", "anchor"))
        windows = repeated_windows(gram, n, anchor, table.column("bytes").to_pylist())
        columns = [table.column("gram").combine_chunks(), table.column("span").combine_chunks()]
        made = pa.array([w.astype(np.int32) for w in windows], pa.list_(pa.int32()))
        return pa.RecordBatch.from_arrays([*columns, made], names=["gram", "span", "windows"])

    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        for at in range(0, len(batch), 2000):
            waiting.append(batch.slice(at, 2000))
            if sum(b.nbytes for b in waiting) > most_bytes:
                table = pa.Table.from_batches(waiting).combine_chunks()
                gram = table.column("gram").to_numpy()
                whole = int(np.searchsorted(gram, gram[-1]))  # the last gram may go on
                if whole:
                    yield settled(table.slice(0, whole))
                    waiting = table.slice(whole).to_batches()
    if waiting:
        yield settled(pa.Table.from_batches(waiting))


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Arrow batches (key, text, starts of repeated windows) to what stays of each text."""
    for batch in batches:
        rows = []
        for key, text, runs in zip(batch.column("key"), batch.column("text"), batch.column("runs")):
            data, steps = np.frombuffer(text.as_py().encode(), np.uint8), None
            steps = np.zeros(len(data) + 1, np.int64)
            for run in runs.as_py():
                start, windows = run["start"], run["windows"]
                begin = start + (np.arange(run["n"]) if windows is None else np.array(windows, np.int64))
                np.add.at(steps, begin, 1)
                np.add.at(steps, begin + LENGTH, -1)
            gone = np.cumsum(steps[:-1]) > 0
            count = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
            rows.append((key.as_py(), data[~gone].tobytes(), int(gone.sum()), count))
        columns = zip(*rows) if rows else [[]] * 4
        types = [pa.binary(), pa.binary(), pa.int64(), pa.int64()]
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(columns, types)], names=["key", "kept", "n_removed", "n_spans"]
        )


def _low_bits(key: str) -> Column:
    """The last 56 bits of a binary key, as a number."""
    return F.conv(F.substring(F.hex(key), 19, 14), 16, 10).cast("long")


def _with_keys(texts: DataFrame, chosen: DataFrame) -> DataFrame:
    """``chosen`` with each one's text; texts that are not in its bit map never reach the shuffle."""
    bits = bit_map(chosen.select(_low_bits("key").alias("x")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            low = np.array([int.from_bytes(k[-7:], "big") for k in batch.column("key").to_pylist()], np.int64)
            yield batch.filter(pa.array(among(bits, low), pa.bool_()))

    return texts.mapInArrow(run, "key binary, text string").dropDuplicates(["key"]).join(chosen, "key")


def remove_repeats(docs: DataFrame, text: str = "text") -> DataFrame:
    """What stays of each text that holds repeated strings.

    Returns a row per such distinct text: ``key`` (its MD5), ``kept`` (bytes),
    ``n_removed`` and ``n_spans``. All other texts stay whole.
    """
    texts = docs.select(plain(f"`{text}`").alias("text")).filter(F.octet_length("text") >= LENGTH)
    texts = texts.select(F.unhex(F.md5("text")).alias("key"), "text")
    grams = texts.select("text").mapInArrow(_grams, "gram long")
    repeated = bit_map(grams.groupBy("gram").count().filter("count > 1").select(F.col("gram").alias("x")))
    found = stored(
        texts.mapInArrow(_repeated_spans(repeated), "key binary, gram long, span long, start long, n int, anchor int"),
        "spans",
    )
    classes = found.groupBy("gram", "span").agg(
        F.count("*").alias("copies"), F.min(F.struct("key", "start", "n", "anchor")).alias("at")
    )
    classes = stored(classes, "span-classes")
    around = classes.groupBy("gram").agg(F.count("*").alias("spans"), F.min("copies").alias("least"))
    mixed = stored(around.filter("spans > 1 and least = 1").select("gram", "spans"), "mixed-grams")

    wanted = classes.join(mixed, "gram").select("gram", "span", "at.*")
    listed = wanted.groupBy("key").agg(F.collect_list(F.struct("gram", "span", "start", "n", "anchor")).alias("wanted"))
    cut = _with_keys(texts, stored(listed, "wanted-spans")).select("text", "wanted")
    pieces = stored(cut.mapInArrow(_cut, "gram long, span long, n long, anchor long, bytes binary"), "span-bytes")
    pieces = pieces.join(mixed, "gram")
    small = pieces.filter(F.col("spans") <= LARGE).select("gram", "span", "n", "anchor", "bytes")
    compared = small.repartition("gram").sortWithinPartitions("gram").mapInArrow(
        _settle, "gram long, span long, windows array<int>"
    )
    windows = pieces.filter(F.col("spans") > LARGE).select(
        "gram", "span", "bytes", F.explode(numbers(F.col("n").cast("int"))).alias("i")
    )
    window = F.substring(F.col("bytes"), F.col("i") + 1, F.lit(LENGTH))
    windows = windows.select("gram", "span", "i", F.unhex(F.md5(window)).alias("window"))
    twice = stored(windows.groupBy("window").count().filter("count > 1").select("window"), "repeated-windows")
    grouped = windows.join(twice, "window").groupBy("gram", "span").agg(F.collect_list("i").alias("windows"))
    settled = stored(compared.union(grouped).filter(F.size("windows") > 0), "settled-spans")

    copied = classes.filter("copies > 1").select("gram", "span", F.lit(None).cast("array<int>").alias("windows"))
    single = settled.join(classes.filter("copies = 1").select("gram", "span"), ["gram", "span"])
    results = stored(copied.unionByName(single), "repeated-spans")
    runs = found.join(results, ["gram", "span"]).groupBy("key").agg(
        F.collect_set(F.struct("start", "n", "windows")).alias("runs")
    )
    marked = _with_keys(texts, stored(runs, "repeated-runs")).select("key", "text", "runs")
    return marked.mapInArrow(_remove, "key binary, kept binary, n_removed long, n_spans long")
