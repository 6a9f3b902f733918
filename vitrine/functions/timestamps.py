"""Event times.

All times arrive as text such as ``2025-01-01 10:00:00`` or
``2025-01-01T10:00:00``. They become ``TIMESTAMP_NTZ`` so that the session
time zone can never move a sale to another day. Under ANSI mode a text that
is not a timestamp fails the job instead of silently turning into null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TIMESTAMP_SQL = "CAST({col} AS TIMESTAMP_NTZ)"


def to_timestamp_ntz(col: str | Column) -> Column:
    """Parse event-time text (space or ``T`` separator) as ``TIMESTAMP_NTZ``."""
    c = F.col(col) if isinstance(col, str) else col
    return c.cast("timestamp_ntz")
