"""Date and time expressions that are independent of the Spark session time zone."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    concat,
    date_from_unix_date,
    date_sub,
    datediff,
    floor,
    greatest,
    last_day,
    least,
    lit,
    lpad,
    substring,
    try_to_date,
    try_to_timestamp,
    unix_seconds,
    when,
)

from winnowry.functions.core import ColumnOrName, as_column

SECONDS_PER_DAY = 86_400
MAX_HOLIDAY_DISTANCE = 3000

_HOUR_MINUTE_PATTERN = r"(?:[01]\d|2[0-3]):[0-5]\d"
_ISO_TIMESTAMP_PATTERN = rf"\A\d{{4}}-\d\d-\d\dT{_HOUR_MINUTE_PATTERN}:[0-5]\d(?:\.\d++)?(?:Z|[+-]{_HOUR_MINUTE_PATTERN})?\z"


def epoch_seconds(text: ColumnOrName, formats: Sequence[str] = ()) -> Column:
    """Parse an ISO 8601 string to integer epoch seconds, assuming UTC if it has no time zone.

    Other strings fall back to ``formats``, which are Spark datetime patterns that must include a time zone.
    Returns null if no format matches.
    """
    text = as_column(text)
    has_zone = text.endswith("Z") | substring(text, -6, 1).isin("+", "-")
    text_with_zone = concat(text, when(has_zone, "").otherwise("Z"))
    iso_timestamp = when(
        text.rlike(_ISO_TIMESTAMP_PATTERN), text_with_zone.try_cast("timestamp_ltz")
    )
    return unix_seconds(
        coalesce(iso_timestamp, *(try_to_timestamp(text, lit(fmt)) for fmt in formats))
    )


def utc_day(seconds: ColumnOrName) -> Column:
    """Convert epoch seconds to a UTC date."""
    return date_from_unix_date(floor(as_column(seconds) / SECONDS_PER_DAY).cast("int"))


def calendar_date(year: ColumnOrName, month: ColumnOrName, day: ColumnOrName) -> Column:
    """Build a date from year, month and day, returning null if it is invalid."""
    date_string = concat(lpad(year, 4, "0"), lit("-"), month, lit("-"), day)
    return when(as_column(year).between(1, 9999), date_string.try_cast("date"))


def parse_date(text: ColumnOrName, pattern: str = "MM/dd/yyyy") -> Column:
    """Parse a date string using ``pattern``, returning null if it is invalid."""
    return try_to_date(text, pattern)


def date_key(year: ColumnOrName, month: ColumnOrName, day: ColumnOrName) -> Column:
    """Format year, month and day as a sortable ``yyyyMMdd`` string."""
    return concat(lpad(year, 4, "0"), lpad(month, 2, "0"), lpad(day, 2, "0"))


def hour_of_hhmm(hhmm: ColumnOrName) -> Column:
    """Extract the hour from an unpadded HHMM number: 5 gives 0, 1130 gives 11 and 2400 gives 24."""
    return floor(as_column(hhmm) / 100).cast("int")


def period_days(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the signed days component of the period between two dates, excluding whole years and months."""
    start, end = as_column(start), as_column(end)
    start_day, end_day = F.day(start), F.day(end)
    day_diff = end_day - start_day
    days_in_previous_month = F.day(date_sub(end, end_day))
    return (
        when(
            (end > start) & (day_diff < 0),
            greatest(day_diff + days_in_previous_month, end_day),
        )
        .when((end < start) & (day_diff > 0), day_diff - F.day(last_day(end)))
        .otherwise(day_diff)
    )


def days_from_holiday(
    day: ColumnOrName, holidays: Sequence[date], mode: str = "period"
) -> Column:
    """Return the number of days to the nearest past or future holiday.

    Mode ``days`` counts calendar days. Mode ``period`` ignores whole months, so 25 January is 0 days
    from 25 December; the delay models are defined on that measure.
    """
    distance_fn = {"period": period_days, "days": datediff}[mode]
    holiday_dates = lit([holiday.isoformat() for holiday in holidays]).cast(
        "array<date>"
    )
    return aggregate(
        holiday_dates,
        lit(MAX_HOLIDAY_DISTANCE),
        lambda min_distance, holiday: least(
            min_distance, F.abs(distance_fn(holiday, day))
        ),
    )
