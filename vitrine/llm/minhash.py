"""Near-duplicate documents by fast similarity sketching.

A document is the set of its shingles: four consecutive words each, lower-cased
in A-Z. Its sketch has 128 coordinates. In every round each shingle is hashed
into one bin, and a bin keeps its least value, earlier rounds first; the last
128 rounds put all shingles into one given bin each. So every coordinate of every
set is filled, most sets need a round or two, and two sketches agree in a
coordinate with the probability of the sets' similarity. 32 bands of four
coordinates propose pairs, whose similarity is then computed on the full sets.

Documents with equal sets form one class, which takes part once. Buckets of up
to 32 classes propose all their pairs. In larger ones every class is first paired
with the bucket's centre. Where up to 32 classes then stay outside the bucket's
main group, they meet all of its members; more are split by further bands until
none are left. So the pairs grow with the members, never with their square.

Null and empty texts have no shingles and are linked with nothing. Documents
with one id but different texts are judged by text. A null id is never the
name of a group that has another.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.llm.banding import similar_groups
from vitrine.llm.hashing import U, mix, text_slices, word_hashes
from vitrine.session import stored

COORDINATES, ROWS = 128, 4


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """The distinct hashed shingles of a text's word hashes, sorted."""
    if not len(words):
        return words
    reach = min(size, len(words))
    total = np.full(len(words) - reach + 1, U(reach))
    for k in range(reach):
        total = mix(total) + words[k : len(words) - reach + 1 + k]
    return np.unique(mix(total))


def sketch(items: np.ndarray) -> np.ndarray:
    """The sketch of a set of hashes (not empty)."""
    t = COORDINATES
    out = np.full(t, U(2**64 - 1))
    step = max(1, min(t, 8 * t // len(items)))
    for first in range(0, 2 * t, step):
        rounds = np.arange(first, min(first + step, 2 * t), dtype=U)[:, None]
        h = mix(items[None, :] + mix(rounds + U(1)))
        bins = np.where(rounds < t, h >> U(57), rounds - U(t)).astype(np.int64)
        np.minimum.at(out, bins.ravel(), ((rounds << U(56)) | (h & U(2**56 - 1))).ravel())
        if out.max() < U(2**64 - 1):
            break
    return out


def band_hashes(coordinates: np.ndarray) -> np.ndarray:
    rows = coordinates.reshape(-1, ROWS)
    total = np.arange(len(rows), dtype=U)
    for k in range(ROWS):
        total = mix(total + U(1)) + rows[:, k]
    return mix(total)


def _sketches(size: int):
    """Arrow batches (text) to (text, key, n_shingles, bands)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in text_slices(batch.column("text")):
                hashes, first = word_hashes(data, offsets)
                keys, counts, bands = [], [], []
                for a, b in zip(first[:-1], first[1:]):
                    items = shingles(hashes[a:b], size)
                    counts.append(len(items))
                    keys.append(np.array([mix(items).sum(), mix(items ^ U(0x5555)).sum()], U).tobytes())
                    bands.append(band_hashes(sketch(items)).view(np.int64) if len(items) else None)
                part = batch.slice(row, len(counts))
                made = [pa.array(keys, pa.binary()), pa.array(counts, pa.int64()), pa.array(bands, pa.list_(pa.int64()))]
                yield pa.RecordBatch.from_arrays([*part.columns, *made], names=[*part.schema.names, *NEW])

    return run


NEW = ["key", "n_shingles", "bands"]


def _similar(size: int, percent: int):
    """Arrow batches (a, b, text_a, text_b) to the pairs (a, b) that are similar."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = []
            for name in ("text_a", "text_b"):
                own = []
                for _, data, offsets in text_slices(batch.column(name)):
                    hashes, first = word_hashes(data, offsets)
                    own += [shingles(hashes[a:b], size) for a, b in zip(first[:-1], first[1:])]
                sets.append(own)
            keep = []
            for x, y in zip(*sets):
                common = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * common >= percent * (len(x) + len(y) - common))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return run


def near_duplicates(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", size: int = 4, percent: int = 80
) -> DataFrame:
    """Groups of documents that links of at least ``percent`` Jaccard similarity connect.

    ``size``: words in a shingle. Returns per document ``doc_id``,
    ``n_shingles`` and ``component_id``, the smallest id in its group.
    """
    source = docs.select(F.col(f"`{doc_id}`").alias("doc_id"), F.col(f"`{text}`").alias("text"))
    schema = f"doc_id {source.schema['doc_id'].dataType.simpleString()}, text string, "
    sketched = stored(
        source.mapInArrow(_sketches(size), schema + "key binary, n_shingles long, bands array<long>"), "sketches"
    )
    filled = sketched.filter("n_shingles > 0")
    classes = stored(
        filled.groupBy("key").agg(F.min("doc_id").alias("first_id"), F.any_value("bands").alias("bands")), "classes"
    )

    def similar(pairs: DataFrame) -> DataFrame:
        involved = pairs.select("a").union(pairs.select("b")).distinct().withColumnRenamed("a", "key")
        texts = stored(filled.select("key", "text").join(involved, "key").dropDuplicates(["key"]), "texts")
        both = pairs.join(texts.toDF("a", "text_a"), "a").join(texts.toDF("b", "text_b"), "b")
        return both.mapInArrow(_similar(size, percent), "a binary, b binary")

    roots = similar_groups(classes, similar)
    named = classes.select("key", "first_id").join(roots.withColumnRenamed("node", "key"), "key", "left")
    named = stored(named.withColumn("root", F.coalesce("root", "key")), "named")
    least = stored(named.groupBy("root").agg(F.min("first_id").alias("component_id")), "least-ids")
    groups = stored(named.join(least, "root").select("key", "component_id"), "groups")
    return sketched.select("doc_id", "n_shingles", "key").join(groups, "key", "left").select(
        "doc_id",
        "n_shingles",
        F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"),
    )
