"""Jobs that build the sentiment lexicon and score messages with it."""

from pyspark.sql import DataFrame, SparkSession

from winnowry.operators.lexicon import TermMatcher, build_polarity_buckets
from winnowry.sources.delimited import parse_lexicon
from winnowry.sources.parsing import accepted
from winnowry.sources.sinks import resolve_output_path, quarantine_rejected_lines
from winnowry.sources.tables import (
    LEXICON_EXTRAS,
    LEXICON_LINES,
    MESSAGES,
    find_table,
    read_table,
    require_table,
)
from winnowry.workspace import create_small_dataframe

__all__ = ["build_lexicon", "lexicon_term_usage", "load_lexicon", "message_sentiment"]


def _read_extra_terms(
    spark: SparkSession, source: str, extras_path: str | None = None
) -> DataFrame:
    path = extras_path or find_table(spark, source, LEXICON_EXTRAS)
    return (
        read_table(spark, path, LEXICON_EXTRAS)
        if path
        else create_small_dataframe(spark, [], LEXICON_EXTRAS.schema)
    )


def _read_message_texts(spark: SparkSession, source: str) -> DataFrame:
    return read_table(spark, require_table(spark, source, MESSAGES), MESSAGES).select(
        "message_id", "text"
    )


def load_lexicon_matcher(spark: SparkSession, source: str) -> TermMatcher:
    """Build a ``TermMatcher`` from the lexicon in the ``source`` data directory."""
    terms = accepted(
        parse_lexicon(
            read_table(
                spark, require_table(spark, source, LEXICON_LINES), LEXICON_LINES
            )
        )
    )
    return TermMatcher(build_polarity_buckets(terms, _read_extra_terms(spark, source)))


def load_lexicon(
    spark: SparkSession,
    source: str,
    quarantine: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Parse a tab-separated lexicon into terms and integer scores, and quarantine invalid lines."""
    validated = parse_lexicon(read_table(spark, source, LEXICON_LINES))
    return quarantine_rejected_lines(
        validated, resolve_output_path(spark, source, quarantine), strict
    )


def build_lexicon(
    spark: SparkSession,
    source: str,
    extras: str | None = None,
    quarantine: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Group scored terms into four polarity buckets and add manually curated extra terms.

    Extra terms are read from ``extras`` if it is set, otherwise from the data directory if it contains any.
    """
    if extras and quarantine:
        resolve_output_path(spark, extras, quarantine)
    return build_polarity_buckets(
        load_lexicon(spark, source, quarantine, strict),
        _read_extra_terms(spark, source, extras),
    )


def message_sentiment(spark: SparkSession, source: str) -> DataFrame:
    """Count lexicon matches by polarity in each message, including multi-word phrases."""
    return load_lexicon_matcher(spark, source).score(_read_message_texts(spark, source))


def lexicon_term_usage(spark: SparkSession, source: str) -> DataFrame:
    """Count occurrences of each lexicon term across messages, including terms with no matches."""
    return load_lexicon_matcher(spark, source).usage(_read_message_texts(spark, source))
