"""Near-duplicate embeddings through an inverted multi-index.

Each half of a vector has its own codebook, and a pair of codewords names a cell of their
product grid. Every vector lies in the cell of its nearest codewords. From each vector a
multi-sequence traversal visits the cells of the grid in order of distance, and either of two
vectors may find the other. It goes so far that ``RECALL`` of the pairs at the least wanted
cosine meet, which is measured on made-up partners of a sample; pairs with a higher cosine are
closer and missed more rarely. Vectors that meet are compared exactly, in double precision, so
no link falls below the wanted cosine.

The codebooks come from up to ``SAMPLE`` vectors picked by a hash; all vectors are indexed.
Equal vectors form one class that takes part once. Large cells are compared in blocks of
``BLOCK`` vectors, every block with every other, so no task holds a whole cell and no vector
is left out. A block returns one row for each vector, never its pairs.

Vectors that are null, empty or all zero, or hold null or non-finite components, link with
nothing. A shorter vector counts as if zeros followed. Repeated rows are vectors of their own.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heappop, heappush
from math import ceil, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.llm.components import components
from vitrine.llm.expressions import numbers
from vitrine.session import stored

SAMPLE, RECALL = 20_000, 0.95
#: Vectors in a cell on average, and most codewords of a half.
CELL, CODEWORDS = 1024, 1024
BLOCK, ROWS = 2048, 256

BOTH, RESIDENT, VISITOR = 0, 1, 2


def unit_vectors(column: pa.Array, size: int) -> np.ndarray:
    """Vectors as rows of length one, with zeros up to ``size``."""
    lengths = np.diff(column.offsets.to_numpy())
    values = column.flatten().to_numpy(zero_copy_only=False).astype(float)
    out = np.zeros((len(column), size))
    out[np.arange(size) < lengths[:, None]] = values
    out /= np.abs(out).max(axis=1, keepdims=True)
    return out / np.linalg.norm(out, axis=1, keepdims=True)


def _distances(x: np.ndarray, codewords: np.ndarray) -> np.ndarray:
    """Squared distances of rows from codewords."""
    return np.maximum((x**2).sum(1)[:, None] + (codewords**2).sum(1) - 2 * x @ codewords.T, 0)


def _codebook(x: np.ndarray, count: int, turns: int = 10) -> np.ndarray:
    """``count`` codewords of the rows by k-means."""
    words = x[np.random.default_rng(7).permutation(len(x))[:count]].copy()
    for _ in range(turns):
        nearest = _distances(x, words).argmin(1)
        sizes = np.bincount(nearest, minlength=len(words))
        sums = np.zeros_like(words)
        np.add.at(sums, nearest, x)
        words[sizes > 0] = sums[sizes > 0] / sizes[sizes > 0, None]
    return words


class Grid:
    """The codebooks of both halves, and how far beyond its own cell a vector looks."""

    def __init__(self, sample: np.ndarray, codewords: int, cosine: float):
        self.size = sample.shape[1]
        self.half = self.size // 2
        self.books = [_codebook(half, codewords) for half in (sample[:, : self.half], sample[:, self.half :])]
        noise = np.random.default_rng(11).normal(size=sample.shape)
        noise -= (noise * sample).sum(1, keepdims=True) * sample
        noise /= np.maximum(np.linalg.norm(noise, axis=1, keepdims=True), 1e-300)
        partners = cosine * sample + sqrt(1 - cosine**2) * noise
        pairs = list(zip(self.distances(sample), self.distances(partners)))
        beyond = lambda d, cell: d[np.arange(len(d)), cell.argmin(1)] - d.min(1)
        either = np.minimum(sum(beyond(x, y) for x, y in pairs), sum(beyond(y, x) for x, y in pairs))
        self.reach = float(np.quantile(either, RECALL))

    def distances(self, x: np.ndarray) -> list[np.ndarray]:
        return [_distances(part, book) for part, book in zip((x[:, : self.half], x[:, self.half :]), self.books)]

    def visits(self, x: np.ndarray) -> list[list[int]]:
        """The cells each vector visits, its own first."""
        a, b = self.distances(x)
        width = len(self.books[1])
        order = [np.argsort(d, axis=1) for d in (a, b)]
        near = [np.take_along_axis(d, o, 1) for d, o in zip((a, b), order)]
        return [
            [int(i) * width + int(j) for i, j in self._traverse(*rows)]
            for rows in zip(near[0], near[1], order[0], order[1])
        ]

    def _traverse(self, a: np.ndarray, b: np.ndarray, rows: np.ndarray, columns: np.ndarray) -> Iterator[tuple]:
        """Pairs of codewords by the sum of their distances, from two lists sorted by distance."""
        limit = a[0] + b[0] + self.reach
        waiting = [(a[0] + b[0], 0, 0)]
        while waiting:
            _, i, j = heappop(waiting)
            yield rows[i], columns[j]
            if j + 1 < len(b) and a[i] + b[j + 1] <= limit:
                heappush(waiting, (a[i] + b[j + 1], i, j + 1))
            if j == 0 and i + 1 < len(a) and a[i + 1] + b[0] <= limit:
                heappush(waiting, (a[i + 1] + b[0], i + 1, 0))


def _index(grid: Grid):
    """Arrow batches (key, weight, vector) to the same with the cells each vector visits."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                cells = grid.visits(unit_vectors(batch.column("vector"), grid.size))
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns, pa.array(cells, pa.list_(pa.int32()))], names=[*batch.schema.names, "cells"]
                )

    return run


def _roots(count: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The least member that each of ``count`` members reaches by the links (a, b)."""
    root = np.arange(count)
    while True:
        least = root.copy()
        np.minimum.at(least, a, root[b])
        np.minimum.at(least, b, root[a])
        least = least[least]
        if np.array_equal(least, root):
            return root
        root = least


def _compare(size: int, cosine: float):
    """One block of a cell: (key, n_links, root) for each vector that has a link in it."""

    def run(block: pa.Table) -> pa.Table:
        block = block.combine_chunks().sort_by("key")
        keys, role = block["key"].to_numpy(), block["role"].to_numpy()
        home, cell = block["home"].to_numpy(), block["cell"][0].as_py()
        x = unit_vectors(block["vector"].combine_chunks(), size)
        visiting, resident = np.flatnonzero(role != RESIDENT), np.flatnonzero(role != VISITOR)
        cells = block["cells"].combine_chunks()
        seen = np.repeat(np.arange(len(keys)), np.diff(cells.offsets.to_numpy())) << 32 | cells.flatten().to_numpy()
        seen = np.unique(seen)
        weight = block["weight"].to_numpy()
        links, edges = np.zeros(len(keys), np.int64), []
        for start in range(0, len(visiting), ROWS):
            rows = visiting[start : start + ROWS]
            v, r = np.nonzero(x[rows] @ x[resident].T >= cosine)
            v, r = rows[v], resident[r]
            once = (home[v] != cell) | (keys[v] < keys[r])
            v, r = v[once], r[once]
            # A pair of two cells that visit each other is found in both; the lower one counts it.
            wanted = r << 32 | home[v]
            both = seen[np.minimum(np.searchsorted(seen, wanted), len(seen) - 1)] == wanted
            once = ~both | (cell <= home[v])
            v, r = v[once], r[once]
            links += np.bincount(v, weight[r], len(keys)).astype(np.int64)
            links += np.bincount(r, weight[v], len(keys)).astype(np.int64)
            if len(v):
                edges.append(_roots(len(keys), v, r))
        root = np.arange(len(keys))
        for one in edges:
            root = _roots(len(keys), np.concatenate([root, one]), np.tile(np.arange(len(keys)), 2))
        linked = np.flatnonzero(links)
        return pa.table({"key": keys[linked], "n_links": links[linked], "root": keys[root[linked]]})

    return run


def _usable(vector: Column) -> Column:
    """Whether a vector has a direction."""
    odd = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(~odd & F.exists(vector, lambda x: x != 0), F.lit(False))


def _blocks(indexed: DataFrame) -> DataFrame:
    """Each vector in every block of each cell it visits; ``block`` and ``other`` number the blocks' sides."""
    visits = indexed.select(F.explode("cells").alias("cell"), F.get("cells", F.lit(0)).alias("home"))
    sizes = visits.groupBy("cell").agg(F.count("*").alias("v"), F.count_if(F.col("cell") == F.col("home")).alias("r"))
    split = lambda n: F.ceil(F.col(n) / BLOCK).cast("int").alias(n)
    large = stored(sizes.filter((F.col("v") > BLOCK) & (F.col("r") > 0)).select("cell", split("r"), split("v")), "large-cells")
    empty = stored(sizes.filter("r = 0").select("cell"), "empty-cells")
    each = indexed.select("*", F.explode("cells").alias("cell"), F.get("cells", F.lit(0)).alias("home"))
    each = each.join(empty, "cell", "left_anti").join(large, "cell", "left")
    r, v = F.coalesce("r", F.lit(1)), F.coalesce("v", F.lit(1))
    row, column = F.pmod(F.xxhash64("key"), r).cast("int"), F.pmod(F.xxhash64("key", F.lit(1)), v).cast("int")
    place = lambda i, j, role: F.struct(i.alias("block"), j.alias("other"), role.alias("role"))
    in_column = F.transform(
        numbers(r), lambda i: place(i, column, F.when((F.col("cell") == F.col("home")) & (i == row), BOTH).otherwise(VISITOR))
    )
    in_row = F.filter(F.transform(numbers(v), lambda j: place(row, j, F.lit(RESIDENT))), lambda p: p["other"] != column)
    places = F.when(F.col("cell") == F.col("home"), F.concat(in_column, in_row)).otherwise(in_column)
    placed = each.select("key", "weight", "vector", "cells", "cell", "home", F.inline(places))
    return placed.withColumn("cells", F.when(F.col("role") != VISITOR, F.col("cells")))  # only needed there


def near_embeddings(
    vectors: DataFrame, vec_id: str = "vec_id", vector: str = "embedding", cosine: float = 0.9
) -> DataFrame:
    """Groups of vectors that links of at least ``cosine`` connect.

    Returns a row per vector: ``vec_id``, ``n_links`` (other vectors linked directly) and
    ``component_id``, the smallest id in its group.
    """
    source = vectors.select(F.col(f"`{vec_id}`").alias("vec_id"), F.col(f"`{vector}`").alias("vector"))
    usable = source.filter(_usable(F.col("vector")))
    merged = usable.groupBy("vector").agg(F.min("vec_id").alias("first_id"), F.count("*").alias("weight"))
    classes = stored(merged.select(F.monotonically_increasing_id().alias("key"), "*"), "vector-classes")
    count, size = classes.agg(F.count("*"), F.max(F.size("vector"))).first()
    alone = source.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    if not count:
        return alone
    sample = classes.select("vector").orderBy(F.xxhash64("vector"), "vector").limit(SAMPLE).toArrow()["vector"]
    codewords = min(CODEWORDS, ceil(sqrt(count / CELL)))
    grid = Grid(unit_vectors(sample.combine_chunks(), size), codewords, cosine)
    schema = f"key long, weight long, vector {classes.schema['vector'].dataType.simpleString()}, cells array<int>"
    indexed = stored(classes.select("key", "weight", "vector").mapInArrow(_index(grid), schema), "indexed-vectors")
    found = stored(
        _blocks(indexed).groupBy("cell", "block", "other").applyInArrow(
            _compare(size, cosine), "key long, n_links long, root long"
        ),
        "linked-vectors",
        instead_of=indexed,
    )
    groups = components(found.select(F.col("key").alias("a"), F.col("root").alias("b"))).withColumnRenamed("node", "key")
    links = found.groupBy("key").agg(F.sum("n_links").alias("links"))
    named = classes.join(links, "key", "left").join(groups, "key", "left")
    named = stored(named.withColumn("root", F.coalesce("root", "key")), "named-vectors")
    least = named.groupBy("root").agg(F.min("first_id").alias("component_id"))
    total = F.coalesce("links", F.lit(0)) + F.col("weight") - 1
    judged = stored(named.join(least, "root").select("vector", total.alias("n_links"), "component_id"), "judged-vectors")
    known = source.join(judged, "vector", "left")
    return known.select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.when(F.col("n_links").isNotNull(), F.col("component_id")).otherwise(F.col("vec_id")).alias("component_id"),
    )
