"""Calendar parts and labels for the date dimension.

Month and weekday names are English and right-padded with spaces to nine
characters, the width of the longest name, so labels line up in reports.
Weekdays count from Sunday = 0 to Saturday = 6; the week number is the ISO
week while the year stays the calendar year, so 2027-01-01 is week 53 of
2027.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NAME_WIDTH = 9


def month_start(col: str | Column) -> Column:
    """First day of the month of a date or timestamp, as a date."""
    c = F.col(col) if isinstance(col, str) else col
    return F.trunc(F.to_date(c), "month")


def weekday_sunday_zero(d: Column) -> Column:
    """Day of week with Sunday = 0 and Saturday = 6."""
    return (F.dayofweek(d) - 1).cast("int")


def calendar_columns(d: Column) -> list[Column]:
    """The dimension's columns for a date column ``d``, in output order."""
    dow = weekday_sunday_zero(d)
    return [
        d.alias("dt_data"),
        F.year(d).cast("int").alias("nr_ano"),
        F.quarter(d).cast("int").alias("nr_trimestre"),
        F.month(d).cast("int").alias("nr_mes"),
        F.rpad(F.date_format(d, "MMMM"), NAME_WIDTH, " ").alias("nm_mes"),
        F.weekofyear(d).cast("int").alias("nr_semana"),
        F.dayofmonth(d).cast("int").alias("nr_dia"),
        dow.alias("nr_dia_semana"),
        F.rpad(F.date_format(d, "EEEE"), NAME_WIDTH, " ").alias("nm_dia_semana"),
        dow.isin(0, 6).alias("flg_fim_de_semana"),
        F.concat(F.lit("T"), F.quarter(d).cast("string"), F.lit("/"), F.year(d).cast("string")).alias(
            "nm_trimestre"
        ),
        F.date_format(d, "MM/yyyy").alias("nm_mes_ano"),
    ]
