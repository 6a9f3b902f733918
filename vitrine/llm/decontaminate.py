"""Which documents hold passages of a benchmark: winnowed fingerprints, joined and extended.

Both sides hash every five consecutive words and keep the smallest hash of
every six neighbours, so any ten words in a row that a document shares with a
benchmark item leave the same fingerprint on both. The join of fingerprints
finds the places; each is extended to the ten-word windows around it, and a
window counts only if its words are equal. Items of fewer than ten words are one
window, matched whole. Built from DataFrame functions only.

Null and empty texts have no words, match nothing and are returned clean.
Repeated documents each get their row. An item without an id counts as a hit
but is not listed; an item listed twice counts once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.llm.expressions import gram_hashes, let, lower_ascii, numbers, packed, plain, text_key
from vitrine.session import stored

GRAM, WINDOW = 5, 10
#: Everything but digits, letters and characters beyond ASCII separates words.
SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def benchmark_words(text: Column) -> Column:
    return F.filter(F.split(lower_ascii(text), SEPARATORS), lambda w: w != "")


def _winnowed(grams: Column) -> Column:
    """The smallest hash of every six neighbours."""
    for by in (1, 2, 2):  # the least of two, four, then six from each place on
        grams = let(grams, lambda g: F.transform(g, lambda x, i: F.least(x, F.get(g, i + by))))
    return let(grams, lambda g: F.slice(g, F.lit(1), F.greatest(F.size(g) - (WINDOW - GRAM), F.lit(0))))


def _prints(words: Column, short: list[int]) -> Column:
    """A text's fingerprints; ``short``: the lengths of items that are one window."""
    return F.array_distinct(F.concat(_winnowed(gram_hashes(words, GRAM)), *[gram_hashes(words, n) for n in short]))


def _windows(words: Column, starts: Column, length: Column | int) -> Column:
    """The windows of ``length`` words at ``starts``."""
    size = F.lit(length).cast("int")
    window = lambda w, i: F.array_join(F.slice(w, i + 1, size), " ")
    return let(
        words,
        lambda w: F.transform(
            starts, lambda i: F.struct(i.alias("start"), size.alias("length"), window(w, i).alias("window"))
        ),
    )


def _places(grams: Column, shared: Column) -> Column:
    """Where the hashes stand that are among the shared ones."""
    at = lambda s: F.transform(grams, lambda g, i: F.when(F.array_contains(s, g), i))
    return F.filter(let(shared, at), lambda i: i.isNotNull())


def _union_length(runs: Column) -> Column:
    """Places covered by runs (start, length), sorted by start."""
    zero = F.struct(F.lit(0).alias("end"), F.lit(0).cast("long").alias("total"))

    def add(state: Column, run: Column) -> Column:
        end = run["start"] + run["length"]
        fresh = F.greatest(end - F.greatest(state["end"], run["start"]), F.lit(0))
        return F.struct(F.greatest(end, state["end"]).alias("end"), (state["total"] + fresh).alias("total"))

    return F.aggregate(runs, zero, add, lambda state: state["total"])


def find(
    docs: DataFrame, items: DataFrame, text: str = "text", item_id: str = "item_id", item_text: str = "text"
) -> DataFrame:
    """Returns the input row as ``row`` with ``n_words``, ``n_hit`` (words inside
    a shared window) and ``items`` (ids of the items, sorted as strings)."""
    tests = items.select(
        F.col(f"`{item_id}`").cast("string").alias("item"), benchmark_words(plain(f"`{item_text}`")).alias("words")
    ).filter(F.size("words") > 0)
    n = F.size("words")
    short = sorted(r.n for r in tests.filter(n < WINDOW).select(n.alias("n")).distinct().collect())
    length = F.least(n, F.lit(WINDOW))
    windows = (
        tests.select("item", F.explode(_windows(F.col("words"), numbers(n - length + 1), length)).alias("w"))
        .groupBy("w.window", "w.length")
        .agg(F.collect_set("item").alias("items"))
    )
    prints = tests.filter(n >= WINDOW).select(F.explode(_prints(F.col("words"), [])).alias("print"))
    for k in short:
        prints = prints.union(tests.filter(n == k).select(F.explode(gram_hashes(F.col("words"), k))))

    keyed = docs.select(packed(docs).alias("row"), plain(f"`{text}`").alias("text"))
    keyed = keyed.select("row", "text", *text_key(F.col("text")))
    split = keyed.select("key1", "key2", benchmark_words(F.col("text")).alias("words"))
    marks = split.select("key1", "key2", F.explode(_prints(F.col("words"), short)).alias("print"))
    places = stored(
        marks.join(prints.distinct(), "print").groupBy("key1", "key2").agg(F.collect_set("print").alias("shared")),
        "shared-passages",
    )

    # The texts with shared fingerprints, once each: extend every place to its windows.
    suspects = (
        keyed.select("key1", "key2", "text")
        .join(places.select("key1", "key2"), ["key1", "key2"], "left_semi")
        .dropDuplicates(["key1", "key2"])
        .join(places, ["key1", "key2"])
    )
    split = suspects.select("key1", "key2", "shared", benchmark_words(F.col("text")).alias("words"))
    words = F.col("words")
    around = F.transform(
        _places(gram_hashes(words, GRAM), F.col("shared")),
        lambda i: F.sequence(F.greatest(i - (WINDOW - GRAM), F.lit(0)), i),
    )
    last = F.size(words) - WINDOW
    starts = F.filter(F.array_distinct(F.flatten(around)), lambda i: i <= last)
    candidates = F.concat(
        _windows(words, starts, WINDOW),
        *[_windows(words, _places(gram_hashes(words, k), F.col("shared")), k) for k in short],
    )
    hits = (
        split.select("key1", "key2", F.explode(candidates).alias("w"))
        .select("key1", "key2", "w.*")
        .join(windows, ["window", "length"])
        .groupBy("key1", "key2")
        .agg(
            F.sort_array(F.collect_set(F.struct("start", "length"))).alias("runs"),
            F.sort_array(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"),
        )
        .select("key1", "key2", _union_length(F.col("runs")).alias("n_hit"), "items")
    )
    hits = stored(hits, "contaminated")
    counted = keyed.select(
        "row", "key1", "key2", let(F.split("text", SEPARATORS), lambda w: F.size(w) - _edges(w)).alias("n_words")
    )
    return counted.join(hits, ["key1", "key2"], "left").select(
        "row",
        F.col("n_words").cast("long").alias("n_words"),
        F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
    )


def _edges(pieces: Column) -> Column:
    """Empty pieces that splitting leaves before the first and after the last word."""
    first, last = F.get(pieces, F.lit(0)) == "", F.element_at(pieces, -1) == ""
    return F.when(F.size(pieces) == 1, first.cast("int")).otherwise(first.cast("int") + last.cast("int"))
