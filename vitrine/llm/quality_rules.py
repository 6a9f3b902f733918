"""Line-first cleaning: judge every line, drop the failing ones, then judge the document.

A line fails when it reads like navigation (items between separators), like
boilerplate (cookie notices, licence lines), is shouted, or holds no end of a
sentence. A document is rejected when too much of its text
goes with the failing lines, when it has too few words or too many symbols, or
when it repeats itself. Built from DataFrame functions only.

Null and empty texts have no words and are rejected. Repeated rows are judged
one by one, alike.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.llm.expressions import SPACES, covered, gram_hashes, let, packed, plain, words

#: Phrases of lines that belong to the page, not to its text.
BOILERPLATE = (
    "all rights reserved",
    "cookie",
    "enable javascript",
    "licensed under",
    "lorem ipsum",
    "privacy policy",
    "released under",
    "sign up",
    "terms of service",
    "terms of use",
)
#: Marks that end a sentence in other scripts, such as the danda and the Arabic, Armenian, Ethiopic and wide full stops.
OTHER_ENDS = (
    r"[\u0589\u061D-\u061F\u06D4\u0700-\u0702\u07F9\u0964\u0965\u0F0D\u0F0E\u104A\u104B\u1362\u1367\u1368\u166E"
    r"\u17D4\u17D5\u1803\u1809\u1C7E\u1C7F\u203C\u203D\u2047-\u2049\u3002\uA4FF\uA60E\uA9C8\uA9C9\uABEB\uFE52\uFE56\uFE57"
    r"\uFF01\uFF0E\uFF1F\uFF61]"
)
SYMBOLS = "[#*$%&|<>]"
REPEAT_WINDOW = 8


def line_fails(line: Column) -> Column:
    """True for a line that is navigation, boilerplate, shouted, or holds no end of a sentence."""
    punctuated = line.contains(".") | line.contains("?") | line.contains("!") | line.contains("…")
    punctuated = punctuated | line.rlike(OTHER_ENDS)
    separators = F.length(line) - F.length(F.replace(line, F.lit(" | "), F.lit("  ")))
    navigation = line.contains(" | ") & (separators >= 3) & (separators * 40 >= F.length(line))
    shouts = F.length(line) - F.length(F.replace(line, F.lit("!!"), F.lit("!")))
    shouted = line.contains("!!") & (shouts * 20 >= F.length(line))
    boilerplate = (F.octet_length(line) <= 100) & line.rlike("(?i)" + "|".join(BOILERPLATE))
    return ~punctuated | navigation | shouted | boilerplate


def has_word(line: Column) -> Column:
    return F.btrim(line, F.lit(SPACES)) != ""


def clean_lines(text: Column) -> Column:
    """The text without its failing lines; lines without words stay."""
    kept = F.filter(F.split(text, "\n"), lambda line: ~(has_word(line) & line_fails(line)))
    return F.array_join(kept, "\n")


def _repeated_words(hashes: Column) -> Column:
    """Words inside windows that occur twice or more, from the windows' hashes in text order."""

    def by_neighbours(ordered: Column) -> Column:
        same = F.filter(
            ordered,
            lambda x, i: (F.get(ordered, i + 1)["hash"] == x["hash"])
            | ((i > 0) & (F.get(ordered, F.greatest(i - 1, F.lit(0)))["hash"] == x["hash"])),
        )
        return let(F.sort_array(F.transform(same, lambda x: x["at"])), lambda at: covered(at, REPEAT_WINDOW))

    ordered = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))
    return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0).cast("long")).otherwise(
        let(ordered, by_neighbours)
    )


def assess(
    docs: DataFrame,
    text: str = "text",
    min_words: int = 20,
    max_repeated: int = 30,
    max_symbols: int = 30,
    max_lost: int = 60,
) -> DataFrame:
    """Judge every document.

    ``max_repeated`` is the percentage of words in repeated windows of eight
    words, ``max_symbols`` the number of symbols for each hundred words and
    ``max_lost`` the percentage of characters in failing lines, above which a
    document is rejected. Returns the input row as ``row`` with
    ``clean_text``, the counts, ``base_failed`` and ``kept``.
    """
    source = docs.select(packed(docs).alias("row"), plain(f"`{text}`").alias("text"))
    split = source.select("row", "text", words(F.col("text")).alias("words"))
    n = F.size("words")
    windows = split.select("*", gram_hashes(F.col("words"), REPEAT_WINDOW).alias("windows"))
    lines = F.filter(F.split("text", "\n"), has_word)
    counted = windows.select(
        "row",
        "text",
        clean_lines(F.col("text")).alias("clean_text"),
        n.cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        _repeated_words(F.col("windows")).alias("n_repeat_words"),
    )
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeated * F.col("n_words"))
    noisy = 100 * F.col("n_symbols") > max_symbols * F.col("n_words")
    lost = 100 * (F.length("text") - F.length("clean_text")) > max_lost * F.length("text")
    return counted.select(
        "row",
        "clean_text",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        failed.alias("base_failed"),
        (~failed & ~noisy & ~lost).alias("kept"),
    )
