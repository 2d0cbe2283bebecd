"""Jobs for flight ingestion, feature engineering and delay analysis."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, when

from winnowry.models.scaling import Scaling
from winnowry.operators.drift import compute_feature_drift
from winnowry.operators.flights import (
    FLIGHT_FEATURES,
    HOLIDAYS,
    DEFAULT_ORIGIN,
    compute_delay_profile,
    build_departure_features,
    filter_departures,
    parse_departures,
    build_holiday_calendar,
    reject_missing_delays,
)
from winnowry.operators.ordering import preview
from winnowry.operators.sketches import estimate_quantiles
from winnowry.operators.splits import assign_period_split, split_train_test
from winnowry.sources.delimited import parse_flights
from winnowry.sources.parsing import accepted
from winnowry.sources.sinks import (
    resolve_output_path,
    resolve_quarantine_path,
    quarantining,
    quarantine_rejected_lines,
    write_table,
)
from winnowry.sources.tables import FLIGHT_LINES, read_table
from winnowry.workspace import checkpoint

__all__ = [
    "approx_delay_quantiles",
    "delay_feature_drift",
    "delay_rates",
    "flight_features",
    "holiday_distance",
    "load_flights",
    "preview_departures",
    "standardize_flights",
]

TRAIN_YEAR = 2007


def read_departures(
    spark: SparkSession, source: str, origin: str | None, numbered: bool = True
) -> DataFrame:
    """Read departures with a known delay from ``origin``, or from all airports if it is None."""
    return parse_departures(read_table(spark, source, FLIGHT_LINES, numbered), origin)


def select_train_test_years(features: DataFrame, train_year: int) -> DataFrame:
    """Select ``train_year`` for training and the following year for testing, and checkpoint the result."""
    return checkpoint(assign_period_split(features, "year", train_year, train_year + 1))


def load_flights(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    year: int | None = None,
    strict: bool = False,
) -> DataFrame:
    """Load the nine relevant fields of CSV flight records into a table partitioned by year.

    If ``year`` is set, only that partition is overwritten and lines from other years are rejected. Rejected
    lines are written to a quarantine directory next to ``output``.
    """
    output = resolve_output_path(spark, source, output)
    quarantine_path = resolve_quarantine_path(spark, source, output)
    validated = parse_flights(read_table(spark, source, FLIGHT_LINES))
    if year is None:
        with quarantining(validated, f"{quarantine_path}/load=all", strict) as flights:
            return write_table(flights, output, partition_by=["year"])
    validated = validated.withColumn(
        "reason", coalesce("reason", when(col("year") != year, "other_year"))
    )
    with quarantining(validated, f"{quarantine_path}/load={year}", strict) as flights:
        partition_df = write_table(flights.drop("year"), f"{output}/year={year}")
        return partition_df.withColumn("year", lit(year)).select(*flights.columns)


def holiday_distance(
    spark: SparkSession, source: str, holidays: Sequence[date] = HOLIDAYS
) -> DataFrame:
    """Compute each flight date's distance to the nearest holiday, both as the model feature and in calendar days."""
    return build_holiday_calendar(
        accepted(
            parse_flights(read_table(spark, source, FLIGHT_LINES, numbered=False))
        ),
        holidays,
    )


def flight_features(
    spark: SparkSession,
    source: str,
    quarantine: str | None = None,
    origin: str = DEFAULT_ORIGIN,
    strict: bool = False,
    holidays: Sequence[date] = HOLIDAYS,
) -> DataFrame:
    """Build the late-departure label and six features for each flight departing from ``origin``.

    Invalid lines and departures with a missing delay are quarantined.
    """
    validated = reject_missing_delays(
        parse_flights(read_table(spark, source, FLIGHT_LINES)), origin
    )
    origin_or_rejected = validated.filter(
        col("reason").isNotNull() | (col("origin") == origin)
    )
    flights = quarantine_rejected_lines(
        origin_or_rejected, resolve_output_path(spark, source, quarantine), strict
    )
    return build_departure_features(
        filter_departures(flights, origin), holidays=holidays
    )


def standardize_flights(
    spark: SparkSession,
    source: str,
    origin: str = DEFAULT_ORIGIN,
    train_year: int = TRAIN_YEAR,
    holidays: Sequence[date] = HOLIDAYS,
) -> DataFrame:
    """Standardize training- and test-year features to z-scores, fitting the scaler on the training year only."""
    examples = select_train_test_years(
        build_departure_features(
            read_departures(spark, source, origin), holidays=holidays
        ),
        train_year,
    )
    train, _ = split_train_test(examples)
    scaler = Scaling.fit(train, FLIGHT_FEATURES)
    return scaler.standardize(
        examples.select("line_id", "split", "label", *FLIGHT_FEATURES)
    )


def delay_feature_drift(
    spark: SparkSession,
    source: str,
    origin: str = DEFAULT_ORIGIN,
    train_year: int = TRAIN_YEAR,
    test_year: int | None = None,
    holidays: Sequence[date] = HOLIDAYS,
) -> DataFrame:
    """Measure drift in each feature and in the late-departure rate between the training and test years.

    ``test_year`` defaults to the year after ``train_year``.
    """
    features = build_departure_features(
        read_departures(spark, source, origin, numbered=False), holidays=holidays
    )
    examples = checkpoint(
        assign_period_split(features, "year", train_year, test_year or train_year + 1)
    )
    return compute_feature_drift(examples, [*FLIGHT_FEATURES, "label"])


def preview_departures(
    spark: SparkSession,
    source: str,
    origin: str = DEFAULT_ORIGIN,
    year: int = TRAIN_YEAR,
    n: int = 5,
    holidays: Sequence[date] = HOLIDAYS,
) -> DataFrame:
    """Return the first ``n`` feature rows of ``year`` as a deterministic preview of a large training input."""
    flights = read_departures(spark, source, origin).filter(col("year") == year)
    return build_departure_features(preview(flights, ["line_id"], n), holidays=holidays)


def delay_rates(
    spark: SparkSession, source: str, holidays: Sequence[date] = HOLIDAYS
) -> DataFrame:
    """Compute each airport's late-departure rate by month, weekday, hour and holiday proximity."""
    return compute_delay_profile(
        read_departures(spark, source, origin=None, numbered=False), holidays
    )


def approx_delay_quantiles(spark: SparkSession, source: str) -> DataFrame:
    """Compute approximate departure delay quantiles per airport and year."""
    flights = read_departures(spark, source, origin=None, numbered=False)
    return estimate_quantiles(flights, ["origin", "year"], "dep_delay", "n_flights")
