"""Parsing of manually entered dates, and date arithmetic that is independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    dayofmonth,
    floor,
    get,
    hour,
    minute,
    regexp_replace,
    second,
    sort_array,
    split,
    try_make_timestamp_ntz,
    when,
)

MAX_YEAR = 2199
SECONDS_PER_DAY = 86_400

_YEAR = "((?:19|20|21)[0-9]{2})"
_FIELD = "([0-9]{1,2})"
_TIME = "[0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}"
_PLAIN_DATE = rf"^{_YEAR}-{_FIELD}-{_FIELD}\z"

# Match one date in a list (year first or day first), or else the rest of the string. Matching item by item avoids
# a stack overflow on long lists. The replacement puts the year first and reduces invalid input to dashes.
_DATE = f"{_YEAR}[-/]{_FIELD}[-/]{_FIELD}|{_FIELD}[-/]{_FIELD}[-/]{_YEAR}"
_ITEM_OR_REST = rf" *+(?:{_DATE})(?: *( {_TIME}))? *+(e|\z)|(?s:.+)"
_YEAR_FIRST_REPLACEMENT = "$1$6-$2$5-$3$4$7$8"


def read_date(text: Column) -> Column:
    """Parse a date string as ``timestamp_ntz``, returning null if it is invalid.

    Accepts year-month-day or day-month-year, separated by ``-`` or ``/``, with an optional time of day.
    For multiple dates joined by ``e`` ("and"), returns the latest, or null if any of them is invalid.
    """
    normalised = regexp_replace(text, _ITEM_OR_REST, _YEAR_FIRST_REPLACEMENT)
    timestamps = split(normalised, "e").try_cast("array<timestamp_ntz>")
    all_valid = get(sort_array(timestamps), 0).isNotNull()
    return (
        when(text.rlike(_PLAIN_DATE), text.try_cast("timestamp_ntz"))
        .when(~text.contains("e"), normalised.try_cast("timestamp_ntz"))
        .when(all_valid, array_max(timestamps))
    )


def seconds_between(start: Column, end: Column) -> Column:
    """Return the number of whole seconds from ``start`` to ``end``."""
    return (end - start).cast("long")


def days_between(start: Column, end: Column) -> Column:
    """Return the number of 24-hour days from ``start`` to ``end``, rounded toward negative infinity."""
    return floor(seconds_between(start, end) / SECONDS_PER_DAY).cast("int")


def in_year(moment: Column, year: Column) -> Column:
    """Replace the year of a timestamp, returning null if ``year`` exceeds ``MAX_YEAR``.

    29 February always becomes 28 February, so the result does not depend on the new year being a leap year.
    """
    month, day = F.month(moment), dayofmonth(moment)
    day = when((month == 2) & (day == 29), 28).otherwise(day)
    shifted = try_make_timestamp_ntz(
        year, month, day, hour(moment), minute(moment), second(moment)
    )
    return when(year <= MAX_YEAR, shifted)
