"""Typed parsing of feed text: dates, times, counts, prices, years.

Every parser returns NULL instead of raising, so a malformed value can be told
apart from an empty one by the caller (``value is not null and parsed is null``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Feed formats: a date is yyyy-M-d; a time carries a date, a time of day and 1-6 fraction digits.
DATE_PATTERN = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"
TIME_PATTERN = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}\.[0-9]{1,6}\z"
COUNT_PATTERN = r"^[0-9]+\z"
PRICE_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# Telemetry event time: yyyy-MM-dd HH:mm:ss with an optional 1-6 digit fraction.
EVENT_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_date(s: str | Column) -> Column:
    """yyyy-M-d text to a date; NULL when malformed or not a calendar date."""
    c = _col(s)
    return F.when(c.rlike(DATE_PATTERN), c.try_cast("date"))


def parse_time(s: str | Column) -> Column:
    """Feed time text to a wall-clock ``timestamp_ntz``, with no time zone applied.

    A cast (not a formatted parse) is used on purpose: a formatted parse goes
    through the session zone and would move times inside a daylight-saving gap.
    """
    c = _col(s)
    return F.when(c.rlike(TIME_PATTERN), c.try_cast("timestamp_ntz"))


def parse_count(s: str | Column, dtype: str = "int") -> Column:
    """Digits-only text to an integer; NULL for anything else or on overflow."""
    c = _col(s)
    return F.when(c.rlike(COUNT_PATTERN), c.try_cast(dtype))


def parse_price(s: str | Column, dtype: str = "decimal(10,2)") -> Column:
    """Decimal text to ``dtype``, rounding half up; NULL when malformed or too large."""
    c = _col(s)
    return F.when(c.rlike(PRICE_PATTERN), c.try_cast(dtype))


def coerce_timestamp(s: str | Column) -> Column:
    """Telemetry event time: text in the frame format becomes that wall-clock time, else NULL.

    Any other text, epoch seconds included, becomes NULL rather than a guess.
    """
    c = _col(s)
    return F.when(c.rlike(EVENT_TIME_PATTERN), c.try_cast("timestamp_ntz"))


# Stands behind a JSON text to show that the parser has read all of it.
_END = "end of the text \u2403"


def parse_json_object(text: str | Column, fields: str) -> Column:
    """The named ``fields`` (``name TYPE, ...``) of a text that is one whole JSON object, else NULL.

    A missing field is NULL; of repeated keys the last one counts.  A JSON parser stops after the first
    value and ignores what follows, so the text is read as one element of an array that goes on behind it.
    """
    c = _col(text)
    array = F.concat(F.lit("["), c, F.lit(f',{{"_end":"{_END}"}}]'))
    read = F.from_json(array, f"ARRAY<STRUCT<{fields}, _end STRING>>", {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"})
    whole = (F.size(read) == 2) & (F.get(read, 1)["_end"] == _END) & ~c.contains(_END)
    return F.when(c.rlike(r"^\s*\{") & whole, F.get(read, 0))


def is_json_object(text: str | Column) -> Column:
    """Whether the text is one whole JSON object; NULL counts as no."""
    return parse_json_object(text, "_any STRING").isNotNull()


def decade(year: str | Column) -> Column:
    """Year text (surrounding spaces allowed) to its decade, e.g. '1987' -> 1980; NULL if not a whole number."""
    y = F.trim(_col(year)).try_cast("int")
    return (F.floor(y / F.lit(10)) * F.lit(10)).cast("int")
