"""Money as exact decimals.

Prices arrive as doubles. Summing or rounding doubles gives results that
depend on partition order and miss exact ties, so every price becomes a
``DECIMAL(18,4)``: Spark casts a double through its shortest decimal form and
rounds half away from zero, which is exactly the conformed definition.
Revenue is quantity times unit price as ``DECIMAL(38,4)``, exact, and sums of
revenue stay ``DECIMAL(38,4)``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

MONEY = DecimalType(18, 4)
REVENUE = DecimalType(38, 4)
ROUNDED = DecimalType(18, 2)

#: SQL text of the same conversions, used where a definition must be SQL
#: (persistent views) and for the column expressions below.
MONEY_SQL = "CAST({col} AS DECIMAL(18,4))"
REVENUE_SQL = "CAST(CAST({qty} AS DECIMAL(20,0)) * CAST({price} AS DECIMAL(18,4)) AS DECIMAL(38,4))"


def money(col: str | Column) -> Column:
    """A double price as ``DECIMAL(18,4)`` (shortest form, half away from zero)."""
    return F.col(col).cast(MONEY) if isinstance(col, str) else col.cast(MONEY)


def revenue(qty: str | Column, price: str | Column) -> Column:
    """Exact ``qty * price`` as ``DECIMAL(38,4)``; negative for returns."""
    q = F.col(qty) if isinstance(qty, str) else qty
    p = F.col(price) if isinstance(price, str) else price
    return (q.cast(DecimalType(20, 0)) * p.cast(MONEY)).cast(REVENUE)


def round_money(col: Column) -> Column:
    """Round half away from zero to cents, as ``DECIMAL(18,2)``."""
    return F.round(col, 2).cast(ROUNDED)


def exact_mean(total: Column, count: Column) -> Column:
    """``total / count`` as a decimal with 14 places, for rounding to cents.

    ``avg`` of a decimal keeps only four extra places, and rounding that to
    cents can cross a half-cent boundary; dividing the exact sum keeps enough
    places that rounding to cents is exact for any realistic row count.
    """
    return total.cast(DecimalType(28, 4)) / count.cast(DecimalType(20, 0))


def share_percent(part: Column, whole: Column) -> Column:
    """``100 * part / whole`` as a double; a zero ``whole`` fails under ANSI."""
    return F.lit(100.0) * part.cast("double") / whole.cast("double")


def ratio(total: Column, count: Column) -> Column:
    """A decimal total over a count, as a double mean."""
    return total.cast("double") / count.cast("double")


def percent_diff(diff: Column, base: Column) -> Column:
    """``100 * diff / base`` rounded half away from zero to 2 places.

    Both are taken as whole ten-thousandths, so the division is exact for
    prices of any size. A zero ``base`` fails under ANSI.
    """
    whole = lambda x: (F.abs(x) * 10000).cast(DecimalType(23, 0))
    twice = F.lit(2).cast(DecimalType(1, 0))
    hundredths = F.call_function(
        "div", whole(diff) * F.lit(20000).cast(DecimalType(5, 0)) + whole(base), whole(base) * twice
    )
    sign = F.when((diff < 0) != (base < 0), F.lit(-1)).otherwise(F.lit(1))
    return (hundredths * sign * F.lit("0.01").cast(DecimalType(2, 2))).cast(ROUNDED)
