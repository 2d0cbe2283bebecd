"""Calendar and route features for flights, and delay statistics by feature."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    replace,
    when,
)

from winnowry.functions.dates import date_key, days_from_holiday, hour_of_hhmm
from winnowry.sources.delimited import parse_flights
from winnowry.sources.parsing import accepted

DEFAULT_ORIGIN = "ORD"
DELAY_THRESHOLD_MINUTES = 15
FLIGHT_FEATURES = ["month", "day", "weekday", "hour", "distance", "holiday_days"]

# Holidays used by the delay models, as MM-DD dates keyed by year.
_HOLIDAY_CALENDAR = {
    2007: "01-01 01-15 02-19 05-28 06-07 07-04 09-03 10-08 11-11 11-22 12-25",
    2008: "01-01 01-21 02-18 05-22 05-26 07-04 09-01 10-13 11-11 11-27 12-25",
}
HOLIDAYS = tuple(
    date.fromisoformat(f"{year}-{day}")
    for year, days in _HOLIDAY_CALENDAR.items()
    for day in days.split()
)


def _departed_from(origin: str | None) -> Column:
    origin_col = col("origin")
    return (col("cancelled") == "0") & (
        origin_col.isNotNull() if origin is None else origin_col == origin
    )


def filter_departures(
    flights_df: DataFrame, origin: str | None = DEFAULT_ORIGIN
) -> DataFrame:
    """Return flights that departed from ``origin`` with a known delay. None matches any non-null origin."""
    return flights_df.filter(_departed_from(origin)).filter("dep_delay IS NOT NULL")


def parse_departures(
    lines_df: DataFrame, origin: str | None = DEFAULT_ORIGIN
) -> DataFrame:
    """Parse raw CSV lines and apply ``filter_departures``. Lines without ``origin`` are dropped before parsing."""
    if origin is not None:
        lines_df = lines_df.filter(
            replace("line", lit('"')).contains(origin.replace('"', ""))
        )
    return filter_departures(accepted(parse_flights(lines_df)), origin)


def reject_missing_delays(
    validated_df: DataFrame, origin: str | None = DEFAULT_ORIGIN
) -> DataFrame:
    """Mark departures from ``origin`` with a null delay as rejected, since they cannot be labeled."""
    missing_delay_reason = when(
        _departed_from(origin) & col("dep_delay").isNull(), "no_delay"
    )
    return validated_df.withColumn("reason", coalesce("reason", missing_delay_reason))


def with_holiday_distance(
    flights_df: DataFrame, output_col: str, holidays: Sequence[date], mode: str
) -> DataFrame:
    """Add ``days_from_holiday`` as ``output_col``.

    Dates in the holidays' years use a broadcast lookup table. Other dates are computed per row.
    """
    years = sorted({holiday.year for holiday in holidays})
    days_df = flights_df.sparkSession.range(366, numPartitions=1).select(
        explode(lit(years).cast("array<int>")).alias("year"),
        col("id").cast("int").alias("day"),
    )
    dates_df = days_df.selectExpr(
        "year", "make_date(year, 1, 1) + day AS flight_date"
    ).filter("year(flight_date) = year")
    calendar_df = dates_df.select(
        "flight_date",
        days_from_holiday("flight_date", holidays, mode).alias(output_col),
    )
    joined_df = flights_df.join(broadcast(calendar_df), "flight_date", "left")
    return joined_df.withColumn(
        output_col,
        coalesce(output_col, days_from_holiday("flight_date", holidays, mode)),
    )


def build_departure_features(
    flights_df: DataFrame,
    keep: Sequence[str] = (),
    holidays: Sequence[date] = HOLIDAYS,
    delay_threshold_minutes: float = DELAY_THRESHOLD_MINUTES,
) -> DataFrame:
    """Build the late-departure ``label`` and the six model features, preceded by the passthrough ``keep`` columns."""
    return with_holiday_distance(flights_df, "holiday_days", holidays, "period").select(
        *keep,
        "line_id",
        date_key("year", "month", "day").alias("date_key"),
        "year",
        "dep_delay",
        (col("dep_delay") >= delay_threshold_minutes).cast("double").alias("label"),
        "month",
        "day",
        "weekday",
        hour_of_hhmm("dep_time").alias("hour"),
        "distance",
        "holiday_days",
    )


def build_holiday_calendar(
    flights_df: DataFrame, holidays: Sequence[date] = HOLIDAYS
) -> DataFrame:
    """Return each flight date's distance from a holiday, both as the model feature and in calendar days."""
    return (
        flights_df.select("flight_date")
        .distinct()
        .withColumn(
            "holiday_days", days_from_holiday("flight_date", holidays, "period")
        )
        .withColumn("true_days", days_from_holiday("flight_date", holidays, "days"))
    )


def compute_delay_profile(
    flights_df: DataFrame, holidays: Sequence[date] = HOLIDAYS
) -> DataFrame:
    """Aggregate departure delays per origin by month, weekday, hour and calendar days from a holiday."""
    enriched_df = with_holiday_distance(
        flights_df, "true_days", holidays, "days"
    ).withColumn("hour", hour_of_hhmm("dep_time"))
    factors_df = enriched_df.unpivot(
        ["origin", "dep_delay"],
        ["month", "weekday", "hour", "true_days"],
        "factor",
        "value",
    )
    n_delayed = count_if(col("dep_delay") >= DELAY_THRESHOLD_MINUTES)
    return factors_df.groupBy("origin", "factor", "value").agg(
        count("*").alias("n_flights"),
        n_delayed.alias("n_delayed"),
        (n_delayed / count("*")).alias("delayed_share"),
        avg("dep_delay").alias("mean_delay"),
    )
