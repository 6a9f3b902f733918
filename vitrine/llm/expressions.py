"""Column expressions on text that several operators share."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: ASCII white space: what separates words.
SPACES = " \t\n\x0b\f\r"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often it is used.

    A lambda should see arrays only through this: an outer column named inside
    a lambda may be replaced by its expression, which then runs per element.
    """
    return F.element_at(F.transform(F.array(value), body), 1)


def plain(text: str | Column) -> Column:
    """The text, with null as the empty text."""
    return F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))


def words(text: Column) -> Column:
    """Maximal runs of characters other than ASCII white space."""
    return let(
        F.btrim(text, F.lit(SPACES)),
        lambda t: F.when(t == "", F.array().cast("array<string>")).otherwise(F.split(t, f"[{SPACES}]+")),
    )


def lower_ascii(text: Column) -> Column:
    """A-Z in lower case; every other character as it is."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        F.translate(text, upper, upper.lower())
    )


def text_key(text: Column) -> list[Column]:
    """128 bits that stand for a text: equal texts share them, different ones do not."""
    return [F.xxhash64(text).alias("key1"), F.xxhash64(F.lit("second"), text).alias("key2")]


def numbers(n: Column) -> Column:
    """0 to n - 1; nothing if n is not positive."""
    return F.when(n > 0, F.sequence(F.lit(0), F.greatest(n - 1, F.lit(0)))).otherwise(F.array().cast("array<int>"))


def gram_hashes(tokens: Column, length: int) -> Column:
    """A hash for each place where ``length`` consecutive tokens begin."""

    def extended(hashes: Column, reach: int, by: int) -> Column:
        # From hashes of ``reach`` tokens to hashes of ``reach + by``, by <= reach.
        return let(hashes, lambda h: F.transform(h, lambda x, i: F.xxhash64(x, F.get(h, i + by))))

    hashes, reach = F.transform(tokens, lambda token: F.xxhash64(token)), 1
    while reach < length:
        by = min(reach, length - reach)
        hashes, reach = extended(hashes, reach, by), reach + by
    return let(hashes, lambda h: F.slice(h, F.lit(1), F.greatest(F.size(h) - (length - 1), F.lit(0))))


def covered(starts: Column, length: int) -> Column:
    """How many positions the runs of ``length`` beginning at sorted ``starts`` cover."""
    steps = F.transform(
        starts, lambda p, i: F.least(F.coalesce(F.get(starts, i + 1) - p, F.lit(length)), F.lit(length))
    )
    return F.aggregate(steps, F.lit(0).cast("long"), lambda total, n: total + n)


def packed(df: DataFrame) -> Column:
    """The whole input row as one struct, so that its names cannot clash."""
    return F.struct(*[F.col(f"`{name}`") for name in df.columns])
