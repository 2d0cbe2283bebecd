"""Counts that distinguish prose from low-quality text, as column expressions over whole texts. No shuffle is needed."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    concat,
    concat_ws,
    get,
    least,
    lit,
    octet_length,
    regexp_count,
    regexp_extract_all,
    replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from winnowry.functions.core import let
from winnowry.llm.words import WORD_PATTERN, text_or_empty, extract_words

REPEAT_WINDOW = 8

_PUNCT_OR_DIGIT_PATTERN = r"[\p{Punct}0-9]"
_SHORT_WORD_BYTES = 3


def text_signals(column: str = "text") -> Column:
    """Return a struct of quality signal counts, all 0 for a null text.

    ``word_chars`` counts the code points in words. ``n_dup_lines`` counts the non-blank lines that duplicate an
    earlier line. ``n_repeat_words`` counts the words in eight-word windows that occur more than once in the text.
    Marks are ASCII digits and punctuation: ``n_mark_runs`` counts runs such as ``!!`` or ``###``.
    ``n_short_words`` counts words of up to three bytes, which in prose are function words, and
    ``n_lone_marks`` counts the short words that consist only of marks, such as menu separators.
    """
    text = text_or_empty(column)
    parts = struct(
        extract_words(column).alias("words"),
        F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)).alias(
            "lines"
        ),
        array_join(
            regexp_extract_all(text, lit(f"{_PUNCT_OR_DIGIT_PATTERN}+"), 0), " "
        ).alias("marks"),
    )

    def count_matches(source: Column, pattern: str) -> Column:
        return regexp_count(source, lit(pattern))

    def build_signals(
        words: Column, lines: Column, marks: Column, short_words: Column
    ) -> Column:
        counts = {
            "n_words": size(words),
            "word_chars": F.length(array_join(words, "")),
            "n_distinct_words": size(array_distinct(words)),
            "n_repeat_words": _count_repeated_words(words),
            "n_short_words": size(short_words),
            "n_lines": size(lines),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_capitals": count_matches(text, r"\p{Lu}"),
            "n_marks": F.length(replace(marks, lit(" "))),
            "n_symbols": count_matches(marks, "[#*$%&|<>]"),
            "n_mark_runs": count_matches(marks, "[!?#*$%&|<>=~^_]{2,}"),
            "n_lone_marks": count_matches(
                concat(lit(" "), array_join(short_words, "  "), lit(" ")),
                f" {_PUNCT_OR_DIGIT_PATTERN}+ ",
            ),
        }
        return struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    def with_short_words(parsed: Column) -> Column:
        short_words_expr = F.filter(
            parsed.words, lambda word: octet_length(word) <= _SHORT_WORD_BYTES
        )
        return let(
            short_words_expr,
            lambda short_words: build_signals(
                parsed.words, parsed.lines, parsed.marks, short_words
            ),
        )

    return let(parts, with_short_words)


def _count_repeated_words(words: Column) -> Column:
    starts = sequence(lit(1), size(words) - (REPEAT_WINDOW - 1))

    def build_window(start: Column) -> Column:
        return struct(
            concat_ws(" ", F.slice(words, start, REPEAT_WINDOW)).alias("text"),
            start.alias("place"),
        )

    n_covered = let(
        let(sort_array(transform(starts, build_window)), _repeated_window_positions),
        _count_covered_words,
    )
    # Most texts have no duplicate window hashes and can skip the exact comparison.
    may_repeat = size(array_distinct(_window_hashes(words))) < size(words) - (
        REPEAT_WINDOW - 1
    )
    return (
        when(size(words) <= REPEAT_WINDOW, 0).when(may_repeat, n_covered).otherwise(0)
    )


def _window_hashes(words: Column) -> Column:
    """Hash each window by combining single-word hashes into hashes of two, four and then eight words."""

    def combine_pairs(hashes: Column, length: int) -> Column:
        shifted = F.slice(hashes, length + 1, size(hashes))
        return transform(
            shifted, lambda right_hash, index: xxhash64(hashes[index], right_hash)
        )

    hashes = transform(words, lambda word: xxhash64(word))
    for level in range(REPEAT_WINDOW.bit_length() - 1):
        hashes = let(
            hashes, lambda previous_hashes: combine_pairs(previous_hashes, 1 << level)
        )
    return hashes


def _repeated_window_positions(ordered: Column) -> Column:
    """Return the ascending positions of repeated windows, given an array of windows sorted by text."""

    def is_repeated(window: Column, index: Column) -> Column:
        return (window.text == get(ordered, index - 1).text) | (
            window.text == get(ordered, index + 1).text
        )

    return sort_array(F.filter(ordered, is_repeated).place)


def _count_covered_words(places: Column) -> Column:
    # The first window has no predecessor, and ``least`` ignores the resulting null.
    increments = transform(
        places,
        lambda position, index: least(
            position - get(places, index - 1), lit(REPEAT_WINDOW)
        ),
    )
    return aggregate(increments, lit(0), lambda acc, x: acc + x)
