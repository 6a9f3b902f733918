"""Ranking without moving every row into one partition.

``rank() OVER (ORDER BY v DESC)`` with no ``PARTITION BY`` makes Spark send
all rows to a single task. ``global_rank_desc`` computes the same numbers
(1 + rows with a strictly larger value; ties share a rank, then a gap) in a
distributed way:

1. Count rows per distinct value. Map-side partial aggregation collapses a
   hot value to one row per task before the shuffle.
2. Cut the distinct values into ranges of about equal size, with boundaries
   from ``percentile_approx`` evaluated as a scalar subquery (no driver
   round trip; a fixed number of doubles).
3. Total the rows per range (one row per range) and prefix-sum them: the
   rows in all higher ranges.
4. Inside each range, a windowed running sum gives the rows with larger
   values in the same range. Each window partition holds about
   ``distinct values / ranges`` rows.
5. Join the rank of each distinct value back to the rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_N = "_vitrine_rows"
_B = "_vitrine_range"
_BEFORE = "_vitrine_before"
_OFF = "_vitrine_offset"


def _range_index(value: Column, bounds: Column) -> Column:
    """Range of a value when ranges are numbered from the largest values down.

    ``bounds`` is an ascending array of cut points; the index is the number
    of cut points strictly above the value, so equal values share a range and
    larger values get smaller indexes. Nulls sort first, in range -1.
    """
    v = value.cast("double")
    above = F.size(F.filter(bounds, lambda q: q > v))
    return F.when(value.isNull(), F.lit(-1)).otherwise(F.coalesce(above, F.lit(0)))


def global_rank_desc(
    df: DataFrame, value: str, out: str, ranges: int | None = None, accuracy: int = 10000
) -> DataFrame:
    """Add ``out`` = 1 + rows of ``df`` with a strictly larger ``value``.

    Nulls sort first (as in a descending SQL order) and rank 1. The result is
    the input rows with one extra ``LongType`` column, in no particular order.
    ``ranges``: how many tasks can rank at once, by default one per shuffle partition.
    """
    ranges = ranges or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    counts = df.groupBy(value).agg(F.count(F.lit(1)).alias(_N))
    cuts = [i / ranges for i in range(1, ranges)]
    bounds = counts.select(
        F.percentile_approx(F.col(value).cast("double"), cuts, accuracy)
    ).scalar()
    # The cut points are bound to a column first: a subquery may not sit
    # inside the higher-order function that compares against them.
    counts = (
        counts.withColumn("_vitrine_cuts", bounds)
        .withColumn(_B, _range_index(F.col(value), F.col("_vitrine_cuts")))
        .drop("_vitrine_cuts")
    )

    per_range = counts.groupBy(_B).agg(F.sum(_N).alias(_N))
    # One row per range: a fixed, small table, so a single-partition window is fine.
    higher = Window.orderBy(_B).rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_range.select(_B, F.coalesce(F.sum(_N).over(higher), F.lit(0)).alias(_OFF))

    larger_in_range = (
        Window.partitionBy(_B)
        .orderBy(F.col(value).desc_nulls_first())
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    ranked = (
        counts.withColumn(_BEFORE, F.coalesce(F.sum(_N).over(larger_in_range), F.lit(0)))
        .join(offsets, _B)
        .select(
            F.col(value).alias("_vitrine_value"),
            (F.col(_OFF) + F.col(_BEFORE) + F.lit(1)).cast("long").alias(out),
        )
    )
    joined = df.join(ranked, df[value].eqNullSafe(ranked["_vitrine_value"]), "inner")
    return joined.drop("_vitrine_value")


def rank_within_desc(df: DataFrame, group: str, value: str, out: str) -> DataFrame:
    """``rank()`` of ``value`` descending within each ``group`` (nulls first)."""
    w = Window.partitionBy(group).orderBy(F.col(value).desc_nulls_first())
    return df.withColumn(out, F.rank().over(w).cast("long"))


def top_k_within(df: DataFrame, group: str, value: str, out: str, k: int) -> DataFrame:
    """Rows whose rank within their group is at most ``k`` (ties kept).

    The filter on a ranking window lets Spark insert a partial group limit
    before the shuffle, so a hot group sends at most ``k`` rows (plus ties)
    per task across the network.
    """
    return rank_within_desc(df, group, value, out).where(F.col(out) <= k)
