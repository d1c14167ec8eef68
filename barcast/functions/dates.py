"""Parsing of delivered date text.

Delivered files carry the trading date as text, either ``YYYY-MM-DD`` or
``YYYY-MM-DD HH:MM:SS`` (one form per file). Junk such as ``N/A``, empty text,
impossible dates (``2023-02-30``, ``0000-00-00 00:00:00``) or NULL must not fail a
job: it becomes NULL and the row is kept.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted shapes: a date, optionally followed by one space and a 24-hour time
# (hours 00-23, minutes and seconds 00-59). Year 0000 is not a calendar year.
DATE_TEXT_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?\z"


def coerce_timestamp(text: Column | str) -> Column:
    """Parse date text to TIMESTAMP_NTZ; anything not a valid date (and time) is NULL.

    The shape is checked first, so no lenient form (ISO ``T``, single-digit fields,
    surrounding spaces) slips through; ``try_cast`` then rejects invalid calendar
    values without raising under ANSI mode.
    """
    c = F.col(text) if isinstance(text, str) else text
    if_shaped = F.when(c.rlike(DATE_TEXT_PATTERN) & ~c.startswith("0000"), c)
    return if_shaped.try_cast("timestamp_ntz")
