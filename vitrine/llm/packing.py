"""Packing documents into training sequences by length patterns.

How the documents' lengths fit together is planned on their histogram, which has
a row per length however many documents there are. Patterns of two and three
lengths that fill a sequence exactly are enumerated, non-negative least squares
finds how often to use each, the counts are rounded down, and best fit, longest
first, packs the rest. Each document then looks its place up by its length and its
rank among the documents of that length.

Null and empty texts are documents of the end token alone. Repeated rows and ids
are packed row by row. Only documents longer than a sequence are cut.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrine.llm.tokens import tokenizer_file, word_tokens
from vitrine.session import stored

#: A plan's row: documents of ``length`` with ranks from ``rank`` on go, ``each``
#: to a sequence, to the sequences from ``sequence`` on, at ``offset``.
RUN = ["length", "rank", "sequence", "offset", "each"]


def exact_patterns(histogram: np.ndarray, middles: int = 24) -> np.ndarray:
    """Rows of three lengths (the third may be 0) that add up to the capacity.

    All pairs, and for every longest length the ``middles`` most frequent second
    ones whose rest occurs.
    """
    full = len(histogram) - 1
    lengths = np.flatnonzero(histogram)
    rest = full - lengths
    pairs = [(a, b, 0) for a, b in zip(lengths, rest) if a >= b > 0 and histogram[b]]
    triples = []
    common = lengths[np.argsort(-histogram[lengths], kind="stable")]
    for a in lengths:
        left = full - a - common
        fits = common[(common <= a) & (left > 0) & (left <= common) & (histogram[np.maximum(left, 0)] > 0)]
        triples += [(a, b, full - a - b) for b in fits[:middles]]
    return np.array(pairs + triples, np.int64).reshape(-1, 3)


def repeat_counts(patterns: np.ndarray, histogram: np.ndarray, steps: int = 300) -> np.ndarray:
    """Non-negative least squares by projected gradient steps: how often to use each pattern."""
    use = np.zeros(len(patterns))
    target = histogram.astype(float)
    target[0] = 0
    filled = patterns > 0
    degree = np.bincount(patterns[filled], minlength=len(target))
    step = 1 / np.maximum(degree[patterns].max(axis=1) * 3, 1)
    for _ in range(steps):
        made = np.bincount(patterns.ravel(), np.repeat(use, 3) * filled.ravel(), len(target))
        use = np.maximum(use + step * ((target - made)[patterns] * filled).sum(axis=1), 0)
    return use


def plan(histogram: np.ndarray) -> tuple[np.ndarray, int]:
    """Runs (columns ``RUN``) that place every document, and the number of sequences.

    ``histogram[n]``: documents of length n; its last place is the capacity. Where
    patterns leave lengths that fit badly, as few documents can, best fit packs all.
    """
    patterns = exact_patterns(histogram)
    return min(_planned(histogram, patterns), _planned(histogram, patterns[:0]), key=lambda made: made[1])


def _planned(histogram: np.ndarray, patterns: np.ndarray) -> tuple[np.ndarray, int]:
    full = len(histogram) - 1
    left, done = histogram.astype(np.int64), np.zeros(len(histogram), np.int64)
    runs: list[tuple[int, int, int, int, int]] = []
    sequences = 0

    def place(length: int, count: int, sequence: int, offset: int, each: int) -> None:
        runs.append((length, int(done[length]), sequence, offset, each))
        done[length] += count
        left[length] -= count

    for pattern, use in zip(patterns.tolist(), repeat_counts(patterns, histogram)) if len(patterns) else []:
        need = {n: pattern.count(n) for n in pattern if n}
        times = min(int(use), *(int(left[n]) // k for n, k in need.items()))
        if times > 0:
            offset = 0
            for n, k in need.items():
                place(n, times * k, sequences, offset, k)
                offset += n * k
            sequences += times

    # Open sequences by free space: runs of neighbours (first, number) that are filled alike.
    spaces: list[int] = []
    open_runs: dict[int, list[tuple[int, int]]] = {}

    def leave(space: int, first: int, number: int) -> None:
        if space and number:
            if space not in open_runs:
                insort(spaces, space)
                open_runs[space] = []
            open_runs[space].append((first, number))

    for length in range(full, 0, -1):
        while left[length]:
            at = bisect_left(spaces, length)
            if at < len(spaces):
                space = spaces[at]
                first, number = open_runs[space].pop()
                if not open_runs[space]:
                    del open_runs[space], spaces[at]
            else:
                space, first, number = full, sequences, -(-int(left[length]) // (full // length))
                sequences += number
            each = space // length
            whole = min(number, int(left[length]) // each)
            if whole:
                place(length, whole * each, first, full - space, each)
                leave(space - each * length, first, whole)
            if whole < number:
                some = int(left[length]) if left[length] < each else 0
                if some:
                    place(length, some, first + whole, full - space, each)
                    leave(space - some * length, first + whole, 1)
                leave(space, first + whole + bool(some), number - whole - bool(some))
    return np.array(runs, np.int64).reshape(-1, len(RUN)), sequences


def _pieces(path: str, capacity: int, end: int):
    """Arrow batches (id, text) to the pieces of each document, numbered by length within the task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, task = word_tokens(path), TaskContext.get().partitionId()
        seen = [0] * (capacity + 1)
        tail = np.array([end], "<u4").tobytes()
        for batch in batches:
            rows = []
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = tokens.encode(text.as_py()) + tail
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at : at + 4 * capacity]
                    n = len(part) // 4
                    rows.append((doc, piece, at // 4, n, zlib.crc32(part), task, seen[n]))
                    seen[n] += 1
            types = [batch.schema.types[0], pa.int32(), *[pa.int64()] * 3, pa.int32(), pa.int64()]
            columns = zip(*rows) if rows else [[]] * len(types)
            names = ["doc_id", "piece", "start", "length", "ids_crc32", "task", "place"]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=names)

    return run


def _places(runs: np.ndarray):
    """Arrow batches of pieces with their rank among those of their length, to their sequence and offset."""
    runs = runs[np.lexsort((runs[:, 1], runs[:, 0]))]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        starts = np.searchsorted(runs[:, 0], np.arange(runs[-1, 0] + 2)) if len(runs) else None
        for batch in batches:
            length, rank = (batch.column(n).to_numpy(zero_copy_only=False) for n in ("length", "rank"))
            at = np.empty(len(length), np.int64)
            for n in np.unique(length):
                own = length == n
                first, last = starts[n], starts[n + 1]
                at[own] = first + np.searchsorted(runs[first:last, 1], rank[own], "right") - 1
            _, base, sequence, offset, each = runs[at].T
            made = [sequence + (rank - base) // each, offset + (rank - base) % each * length]
            kept = batch.drop_columns(["rank"])
            yield pa.RecordBatch.from_arrays(
                [*kept.columns, *map(pa.array, made)], names=[*kept.schema.names, "sequence_id", "offset"]
            )

    return run


def pack(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    capacity: int = 4096,
    end: int = 1,
    tokenizer: str | None = None,
) -> DataFrame:
    """Pack all documents into sequences of at most ``capacity`` tokens.

    ``tokenizer``: a vocabulary file of the lower-casing word tokenizer. Returns a
    row per piece: ``doc_id``, ``piece``, ``start`` (its first token's place in
    the document), ``length``, ``ids_crc32``, ``sequence_id`` and ``offset``.
    """
    source = docs.select(F.col(f"`{doc_id}`").alias("doc_id"), F.col(f"`{text}`").alias("text"))
    kind = source.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, piece int, start long, length long, ids_crc32 long"
    path = tokenizer or tokenizer_file("word_bpe_49k.json")
    pieces = stored(
        source.mapInArrow(_pieces(path, capacity, end), f"{schema}, task int, place long"), "pieces"
    )
    counts = stored(pieces.groupBy("task", "length").agg(F.count("*").alias("n")), "piece-counts")
    histogram = np.zeros(capacity + 1, np.int64)
    for row in counts.groupBy("length").agg(F.sum("n").alias("n")).collect():  # a row per length
        histogram[row.length] = row.n
    runs, _ = plan(histogram)
    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    firsts = stored(
        counts.select("task", "length", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first")), "first-ranks"
    )
    ranked = pieces.join(firsts, ["task", "length"]).select(
        "doc_id", "piece", "start", "length", "ids_crc32", (F.col("first") + F.col("place")).alias("rank")
    )
    return ranked.mapInArrow(_places(runs), f"{schema}, sequence_id long, offset long")
