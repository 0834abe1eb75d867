"""Strict date parsing and week buckets.

Each parser validates the format with a regex and relies on a cast to reject invalid dates. This is
faster than a datetime pattern and returns null instead of raising under any session settings.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from ticketgrid.config import WeekRule

ISO_DATE = r"(?!0000)\d\d\d\d-\d\d-\d\d"
HOUR_AND_MINUTE = r"(?:[01]\d|2[0-3]):[0-5]\d"

# English month abbreviations, in calendar order.
MONTHS = [
    "jan",
    "feb",
    "mar",
    "apr",
    "may",
    "jun",
    "jul",
    "aug",
    "sep",
    "oct",
    "nov",
    "dec",
]


def iso_date(text: Column) -> Column:
    """Parse a ``yyyy-MM-dd`` date, returning null if invalid."""
    return F.when(text.rlike(rf"^{ISO_DATE}\z"), text.try_cast("date"))


def compact_date(text: Column) -> Column:
    """Parse a ``yyyyMMdd`` date, returning null if invalid."""
    iso_text = F.concat_ws("-", text.substr(1, 4), text.substr(5, 2), text.substr(7, 2))
    return F.when(text.rlike(r"^(?!0000)\d{8}\z"), iso_text.try_cast("date"))


def date_of_local_time(text: Column) -> Column:
    """Extract the date from a local ``yyyy-MM-ddTHH:mm`` timestamp, returning null if invalid."""
    return F.when(
        text.rlike(rf"^{ISO_DATE}T{HOUR_AND_MINUTE}\z"), text.try_cast("date")
    )


def parse_month_day(year: Column, text: Column) -> Column:
    """Parse text like ``Jan 05`` or ``jAN 5 (observed)`` as a date in `year`; null if invalid."""
    pattern = r"^([A-Za-z]{3}) (\d{1,2})(?: |\z)"
    month = F.array_position(F.lit(MONTHS), F.lower(F.regexp_extract(text, pattern, 1)))
    day = F.regexp_extract(text, pattern, 2)
    return F.when(month > 0, F.concat_ws("-", year, month, day).try_cast("date"))


def format_month(day: Column) -> Column:
    """Format a date as ``yyyy-MM``."""
    return day.cast("string").substr(1, 7)


def week_start(day: Column, week: WeekRule = "sun_sat") -> Column:
    """Return the Monday that identifies a date's week.

    Weeks run Sunday to Saturday by default, so a Sunday maps to the following Monday. ISO weeks run
    Monday to Sunday.
    """
    if week not in ("sun_sat", "iso"):
        raise ValueError(f"week must be 'sun_sat' or 'iso', got {week!r}")
    return F.next_day(F.date_sub(day, 6 if week == "sun_sat" else 7), "Mon")
