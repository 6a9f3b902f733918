"""Words of a corpus that differ by one letter, and the usual form of each.

Two words are near if one inserted, deleted or replaced character (code point) turns one
into the other. Of such a pair one word contributes its two halves as chunks, the other
all its grams at places within one of a chunk's: a single edit leaves one half as it is
and at most moves it by one. The edit then falls into the other half, to which the same
rule applies again. Doing that ``HALVINGS`` times turns each key into the word without one
small part, so that few words share a key even in a vocabulary of many similar words. Pairs
with equal keys are verified by their edit distance. Built from DataFrame functions only.

The form of a word is the near word that occurs most often, if that is at least
``RATIO`` times as often; ties go to the first in code-point order. Its root is where
following forms ends. Null texts hold no words; repeated rows count again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.llm.expressions import lower_ascii, numbers
from vitrine.session import stored

#: Letters that words are made of: Latin ones with the accents of Western Europe.
LETTERS = "[A-Za-z\\u00C0-\\u00FF]+"
LEAST_LENGTH, LEAST_COUNT, RATIO = 5, 3, 2
HALVINGS = 3


def word_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """Each word of the texts, with A-Z in lower case, and how often it occurs (n)."""
    found = docs.select(F.explode(F.regexp_extract_all(F.col(f"`{text}`"), F.lit(LETTERS), F.lit(0))).alias("word"))
    return found.groupBy(lower_ascii(F.col("word")).alias("word")).agg(F.count("*").alias("n"))


def _parts(size: Column) -> Column:
    """Where a word of ``size`` letters is cut by halving it again and again: parts (x, y) that are not empty."""
    many = 2**HALVINGS
    cut = lambda i: F.floor(i * size / many).cast("int")
    return F.filter(
        F.transform(numbers(F.lit(many)), lambda i: F.struct(cut(i).alias("x"), cut(i + 1).alias("y"))),
        lambda part: part["y"] > part["x"],
    )


def _keys(words: DataFrame, extra: int) -> DataFrame:
    """A row for each part of each word: what a word that is ``extra`` letters shorter keeps if the part changes."""
    size = F.char_length("word") - extra
    each = words.select("word", "n", size.alias("size"), F.inline(_parts(size)))
    rest = F.concat(
        F.substr("word", F.lit(1), F.col("x")), F.lit("\t"), F.substr("word", F.col("y") + extra + 1, F.lit(1 << 20))
    )
    return each.select("word", "n", "x", "y", F.xxhash64("size", rest).alias("key"))


def near_words(words: DataFrame) -> DataFrame:
    """All pairs of near words: ``words`` holds distinct (word, n); returns (word, other, other_n), both ways.

    Every pair is found once: a replaced letter lies in one part, and where an inserted one
    fits several parts, the last of them counts.
    """
    own = stored(_keys(words, 0), "word-keys")
    a = own.select("key", F.col("word").alias("a"), F.col("n").alias("a_n"), "y")
    same = a.join(own.select("key", F.col("word").alias("b"), F.col("n").alias("b_n")), "key").filter("a < b")
    longer = _keys(words, 1).select("key", F.col("word").alias("b"), F.col("n").alias("b_n"))
    last = (F.substr("a", F.lit(1), F.col("y")) != F.substr("b", F.lit(1), F.col("y"))) | (
        F.col("y") == F.char_length("a")
    )
    pairs = same.unionByName(a.join(longer, "key").filter(last)).filter(F.levenshtein("a", "b", 1) == 1)
    pairs = stored(pairs.select("a", "a_n", "b", "b_n"), "near-words", instead_of=own)
    ways = F.array(
        F.struct(F.col("a").alias("word"), F.col("b").alias("other"), F.col("b_n").alias("other_n")),
        F.struct(F.col("b").alias("word"), F.col("a").alias("other"), F.col("a_n").alias("other_n")),
    )
    return pairs.select(F.inline(ways))


def _roots(forms: DataFrame) -> DataFrame:
    """Where following ``forms`` (word, form) from each word ends, as ``root``.

    Each pass doubles the steps taken. Counts at least double from a word to its form, so
    no chain has more than 63 steps.
    """
    reached = stored(forms.select("word", F.col("form").alias("root")), "word-roots")
    while True:
        ahead = reached.select(F.col("word").alias("root"), F.col("root").alias("further"))
        moved = reached.join(ahead, "root", "left").select(
            "word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")
        )
        reached = stored(moved, "word-roots", instead_of=reached)
        if reached.filter("moved").isEmpty():
            return reached.drop("moved")


def spelling_variants(docs: DataFrame, text: str = "text") -> DataFrame:
    """Words of ``LEAST_LENGTH`` letters and ``LEAST_COUNT`` occurrences or more, with their usual form.

    Returns ``word``, ``form`` (null if it is the usual form itself), ``root``, ``n``,
    ``n_near`` (its near words) and ``form_n`` (how often the form occurs).
    """
    counted = word_counts(docs, text).filter((F.char_length("word") >= LEAST_LENGTH) & (F.col("n") >= LEAST_COUNT))
    words = stored(counted, "words")
    most = F.min(F.struct((-F.col("other_n")).alias("less"), "other"))
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), most.alias("most"))
    usual = -F.col("most.less") >= RATIO * F.col("n")
    judged = stored(
        words.join(near, "word", "left").select(
            "word",
            "n",
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(usual, F.col("most.other")).alias("form"),
            F.when(usual, -F.col("most.less")).alias("form_n"),
        ),
        "near-words",
        instead_of=words,
    )
    roots = _roots(judged.filter("form is not null"))
    return judged.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
