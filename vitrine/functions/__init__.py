"""Column expressions shared by the operators: money, time and calendar parts."""

from vitrine.functions.calendar import calendar_columns, month_start
from vitrine.functions.money import MONEY, REVENUE, money, revenue, share_percent
from vitrine.functions.timestamps import to_timestamp_ntz

__all__ = [
    "MONEY",
    "REVENUE",
    "calendar_columns",
    "money",
    "month_start",
    "revenue",
    "share_percent",
    "to_timestamp_ntz",
]
