"""Expressions for tokenizing and parsing text, and for formatting job output."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    concat,
    concat_ws,
    format_string,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    replace,
    split,
    struct,
    transform,
    when,
)

from winnowry.functions.core import ColumnOrName, as_column, let

_WORD_PATTERN = r"[\p{L}\p{Nd}'-]+"
_QUOTED_CONTENT_PATTERN = r'(?:[^"]++|"")*+'
_CSV_FIELD_PATTERN = rf'\G((?:"{_QUOTED_CONTENT_PATTERN}"|(?!"))[^,]*+),'
_QUOTED_FIELD_PATTERN = rf'(?s)\A"({_QUOTED_CONTENT_PATTERN})"(.*)'


def words(text: ColumnOrName) -> Column:
    """Split text into lowercase tokens of letters, digits, apostrophes and hyphens. Null yields an empty array."""
    return regexp_extract_all(lower(coalesce(text, lit(""))), lit(_WORD_PATTERN), 0)


def _unquote(field: Column) -> Column:
    content = replace(
        regexp_extract(field, _QUOTED_FIELD_PATTERN, 1), lit('""'), lit('"')
    )
    suffix = regexp_extract(field, _QUOTED_FIELD_PATTERN, 2)
    return when(field.startswith('"'), concat(content, suffix)).otherwise(field)


def parse_csv_fields(line: ColumnOrName) -> Column:
    """Parse a CSV record into an array of fields, returning null if it has an unclosed quote.

    ``from_csv`` cannot detect unclosed quotes or distinguish a missing field from an empty one.
    """
    line = as_column(line)
    raw_fields = regexp_extract_all(concat(line, lit(",")), lit(_CSV_FIELD_PATTERN), 1)
    parsed_fields = let(
        raw_fields,
        lambda raw: when(concat_ws(",", raw) == line, transform(raw, _unquote)),
    )
    return when(line.contains('"'), parsed_fields).otherwise(split(line, ","))


def event_key(user: ColumnOrName, ts: ColumnOrName, session: ColumnOrName) -> Column:
    """Build a ``user,time,session`` key, padding the time so a user's keys sort chronologically as strings."""
    return format_string("%s,%10d,%s", user, ts, session)


def parse_event_key(key: ColumnOrName) -> Column:
    """Parse an ``event_key`` into a struct of ``user_id``, ``ts`` and ``session_id``."""
    pattern = r"(?s)\A(.*?),(?=[ \d-]{10}) *(-?\d+),(.*)"
    return struct(
        regexp_extract(key, pattern, 1).alias("user_id"),
        regexp_extract(key, pattern, 2).try_cast("long").alias("ts"),
        regexp_extract(key, pattern, 3).alias("session_id"),
    )


def format_item_list(items: ColumnOrName) -> Column:
    """Join title ids with commas, without escaping."""
    return array_join(items, ",")


def parse_item_list(text: ColumnOrName) -> Column:
    """Split the output of ``format_item_list`` into title ids. An empty string yields an empty array."""
    return when(as_column(text) == "", array()).otherwise(split(text, ","))


def format_summary_line(
    user: ColumnOrName,
    start: ColumnOrName,
    end: ColumnOrName,
    kid: ColumnOrName,
    items: ColumnOrName,
) -> Column:
    """Format a summary as ``user,start,end<TAB>kid,items``. A null user or kid flag is rendered as ``null``."""
    return format_string(
        "%s,%010d,%010d\t%s,%s", user, start, end, kid, format_item_list(items)
    )


def format_metrics_report(
    precision: ColumnOrName,
    recall: ColumnOrName,
    f1: ColumnOrName,
    accuracy: ColumnOrName,
) -> Column:
    """Format precision, recall, F1 and accuracy on one line, each to two decimal places."""
    formatted_metrics = (
        coalesce(as_column(metric).cast("decimal(3, 2)").cast("string"), lit("null"))
        for metric in (precision, recall, f1, accuracy)
    )
    return format_string(
        "precision = %s, recall = %s, F1 = %s, accuracy = %s", *formatted_metrics
    )
