"""Shared helpers for the line parsers.

A parser returns *validated lines*: the input columns, the typed fields, and a ``reason`` that is null
unless the line is rejected. A malformed line therefore never fails a job.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, expr, inline, struct

REJECTED_SCHEMA = "line_id BIGINT, reason STRING, line STRING"


def with_pushdown_barrier(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns behind a predicate pushdown barrier, so that filters do not recompute them.

    Catalyst inlines a projected expression into every filter that it pushes down, but it does not push a filter
    through the generator that produces the column.
    """
    columns_struct = struct(*(column.alias(name) for name, column in columns.items()))
    return df.select("*", inline(array(columns_struct)))


def accepted(validated_df: DataFrame) -> DataFrame:
    """Return the typed rows of the lines that passed validation."""
    return validated_df.filter("reason IS NULL").drop("line", "reason")


def refused(validated_df: DataFrame) -> DataFrame:
    """Return the rejected lines with their raw text and rejection reason."""
    return validated_df.filter("reason IS NOT NULL").select("line_id", "reason", "line")


def clear_accepted_raw_text(validated_df: DataFrame) -> DataFrame:
    """Null out the raw text of accepted lines to make the DataFrame cheaper to persist."""
    return validated_df.withColumn(
        "line", expr("CASE WHEN reason IS NOT NULL THEN line END")
    )
