"""Parsers for flower, passenger, flight and lexicon records in delimited text, one record per line."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr, get, split, substring_index

from winnowry.functions.dates import calendar_date
from winnowry.functions.numbers import finite_number, whole_number
from winnowry.functions.text import parse_csv_fields
from winnowry.sources.parsing import with_pushdown_barrier


class Field(NamedTuple):
    """A column in a delimited file: its zero-based position, name and type (``string``, ``int`` or ``double``)."""

    position: int
    name: str
    type: str = "string"


FLOWER_SCHEMA = (
    Field(0, "sepal_l", "double"),
    Field(1, "sepal_w", "double"),
    Field(2, "petal_l", "double"),
    Field(3, "petal_w", "double"),
    Field(4, "species"),
)
PASSENGER_SCHEMA = (
    Field(0, "survived", "int"),
    Field(1, "pclass", "double"),
    Field(2, "name"),
    Field(3, "sex"),
    Field(4, "age", "double"),
    Field(5, "sibsp", "double"),
    Field(6, "parch"),
    Field(7, "ticket"),
    Field(8, "fare"),
    Field(9, "cabin"),
    Field(10, "embarked"),
)
FLIGHT_SCHEMA = (
    Field(0, "year", "int"),
    Field(1, "month", "int"),
    Field(2, "day", "int"),
    Field(3, "weekday", "int"),
    Field(5, "dep_time", "int"),
    Field(15, "dep_delay", "double"),
    Field(16, "origin"),
    Field(18, "distance", "double"),
    Field(21, "cancelled"),
)
LEXICON_SCHEMA = (Field(0, "term"), Field(1, "score", "int"))

FLIGHT_HEADER = "Year"

_NUMERIC_PARSERS = {"int": whole_number, "double": finite_number}


def with_typed_fields(records: DataFrame, schema: Sequence[Field]) -> DataFrame:
    """Extract the columns in ``schema`` from the ``fields`` array. Empty or unparseable values become null."""
    numeric_columns = {
        field.name: _NUMERIC_PARSERS[field.type](expr(f"get(fields, {field.position})"))
        for field in schema
        if field.type != "string"
    }
    string_exprs = [
        f"nullif(get(fields, {field.position}), '') AS `{field.name}`"
        for field in schema
        if field.type == "string"
    ]
    return (
        with_pushdown_barrier(records, **numeric_columns)
        if numeric_columns
        else records
    ).selectExpr("*", *string_exprs)


def _validate_rows(
    typed_df: DataFrame,
    leading_columns: Sequence[str],
    schema: Sequence[Field],
    **rules: str,
) -> DataFrame:
    """Set ``reason`` to each row's first failed rule. ``rules`` maps rejection reasons to required SQL conditions."""
    rules = {
        "unreadable": "line IS NOT NULL",
        "unclosed_quote": "fields IS NOT NULL",
        "too_few_fields": f"size(fields) > {max(field.position for field in schema)}",
        **rules,
    }
    when_clauses = " ".join(
        f"WHEN ({condition}) IS NOT TRUE THEN '{reason}'"
        for reason, condition in rules.items()
    )
    return typed_df.selectExpr(
        *leading_columns,
        *(field.name for field in schema),
        f"CASE {when_clauses} END AS reason",
    )


def parse_flowers(lines: DataFrame) -> DataFrame:
    """Parse and validate unquoted CSV flower measurements. Empty lines are skipped."""
    records = with_pushdown_barrier(
        lines.filter("NOT line <=> ''"), fields=split("line", ",")
    )
    return _validate_rows(
        with_typed_fields(records, FLOWER_SCHEMA),
        lines.columns,
        FLOWER_SCHEMA,
        bad_measure="sepal_l >= 0 AND sepal_w >= 0 AND petal_l >= 0 AND petal_w >= 0",
        no_species="species IS NOT NULL",
    )


def parse_passengers(lines: DataFrame) -> DataFrame:
    """Parse and validate quoted CSV passenger records. Age is optional, but must be numeric if present."""
    records = with_pushdown_barrier(lines, fields=parse_csv_fields("line"))
    return _validate_rows(
        with_typed_fields(records, [*PASSENGER_SCHEMA, Field(4, "age_text")]),
        lines.columns,
        PASSENGER_SCHEMA,
        bad_label="survived IN (0, 1)",
        bad_number="pclass IS NOT NULL AND sibsp IS NOT NULL",
        bad_age="age IS NOT NULL OR age_text IS NULL",
    )


def parse_flights(lines: DataFrame) -> DataFrame:
    """Parse and validate nine fields of wide CSV flight records. Header lines are skipped wherever they appear."""
    first_field = get(
        coalesce("fields", parse_csv_fields(substring_index("line", ",", 1))), 0
    )
    records = with_pushdown_barrier(lines, fields=parse_csv_fields("line")).filter(
        ~first_field.eqNullSafe(FLIGHT_HEADER)
    )
    typed_df = with_typed_fields(records, FLIGHT_SCHEMA)
    return _validate_rows(
        with_pushdown_barrier(
            typed_df, flight_date=calendar_date("year", "month", "day")
        ),
        [*lines.columns, "flight_date"],
        FLIGHT_SCHEMA,
        bad_date="flight_date IS NOT NULL AND weekday IS NOT NULL",
        bad_time="dep_time BETWEEN 0 AND 2400",
        bad_distance="distance IS NOT NULL",
    )


def parse_lexicon(lines: DataFrame) -> DataFrame:
    """Parse and validate tab-separated terms and integer scores. Quotes are treated as literal characters."""
    records = with_pushdown_barrier(lines, fields=split("line", "\t"))
    return _validate_rows(
        with_typed_fields(records, LEXICON_SCHEMA),
        lines.columns,
        LEXICON_SCHEMA,
        no_term="term IS NOT NULL",
        bad_score="score IS NOT NULL",
    )
