import hashlib
import random
from collections import Counter

import pytest

from tests.llm.corpus import (
    documents,
    edge_case_rows,
    generate_text,
    repeated_word_positions,
    collect_row_counts,
    with_conflicting_columns,
    words,
)
from winnowry.llm.jobs import dedup_passages, read_corpus_table
from winnowry.llm.passages import drop_repeated_passages, remove_repeated_passages
from winnowry.llm.phrase_automaton import phrase_coverage_mask


def expected_removals(rows, window):
    """Yield the id, word count, removed word positions and remaining words of each row."""
    for (doc_id, text), removed in zip(
        rows, repeated_word_positions([text for _, text in rows], window)
    ):
        remaining_words = tuple(
            word for pos, word in enumerate(words(text)) if pos not in removed
        )
        yield doc_id, len(words(text)), tuple(sorted(removed)), remaining_words


def assert_matches_reference(spark, rows, window, shard_bytes):
    result = remove_repeated_passages(
        with_conflicting_columns(documents(spark, rows)), window, shard_bytes
    ).collect()
    positions = [
        tuple(pos for span in row.removed for pos in range(*span)) for row in result
    ]
    actual = (
        (row.doc_id, row.n_words, removed, tuple(words(row.text)))
        for row, removed in zip(result, positions)
    )
    assert Counter(actual) == Counter(expected_removals(rows, window))
    assert all(
        row.n_removed == len(removed) and row.shard == {"own": "shard"}
        for row, removed in zip(result, positions)
    )


def test_phrases_match_whole_words_within_one_text():
    mask = phrase_coverage_mask(
        [b"a b c d", b"xa b c", b"", b"d a\n b"], [b"a b", b"c  d"]
    )
    assert mask.astype(int).tolist() == [1, 1, 1, 1, 0, 0, 0, 0, 1, 1]


def test_injected_passages_and_edge_cases_match_reference(spark):
    shared = words(generate_text("shared", 200))
    rows = [
        (
            n,
            f"{generate_text(n, 50)} {' '.join(shared[4 * n : 4 * n + 30 + n])} {generate_text(-n, n)}",
        )
        for n in range(1, 20)
    ]
    rows += [
        (40, "\t".join(shared[150:185])),
        (41, "  ".join(shared[150:185])),
        (42, " ".join(shared[151:185])),
    ]
    rows += [(50, "la " * 35), (51, "li " * 36), (52, "one two three " * 500)]
    rows += [(53, f"{generate_text(0, 40)} and {generate_text(0, 40)}")]
    # Long words that differ only in the middle have colliding anchors, so only exact comparison distinguishes them.
    rows += [
        (60 + n, " ".join(f"beginning{n}the-end-{pos}" for pos in range(50)))
        for n in range(2)
    ]
    assert_matches_reference(spark, rows + edge_case_rows(), 35, shard_bytes=2000)


@pytest.mark.parametrize("window", [1, 9])
def test_skewed_anchors_from_small_vocabulary(spark, no_broadcast, window):
    rng = random.Random(window)
    texts = (
        rng.choices(
            ["a", "b", "c", "d", f"r{n}"], [9, 5, 2, 1, 0.2], k=rng.randrange(60)
        )
        for n in range(300)
    )
    assert_matches_reference(
        spark, list(enumerate(map(" ".join, texts))), window, shard_bytes=1000
    )


def test_preserves_whitespace_in_remaining_text(spark):
    rows = [
        (1, " keep\tthis\nx y z\nand  this\n"),
        (2, "also that x y z "),
        (3, "x y z"),
        (4, None),
        (5, " "),
    ]
    docs = documents(spark, rows).selectExpr("doc_id", "text", "'own' AS n_words")
    assert sorted(map(tuple, drop_repeated_passages(docs, 3).collect())) == [
        (1, " keep\tthis\nand  this\n", "own"),
        (2, "also that", "own"),
        (4, None, "own"),
        (5, " ", "own"),
    ]


def test_dedup_passages_matches_brute_force(spark, data):
    rows = read_corpus_table(spark, data).select("doc_id", "text").collect()
    assert collect_row_counts(dedup_passages(spark, data)) == Counter(
        (
            doc_id,
            n_words,
            len(removed),
            hashlib.sha256(" ".join(remaining_words).encode()).hexdigest(),
        )
        for doc_id, n_words, removed, remaining_words in expected_removals(rows, 35)
    )


def test_empty_input(spark):
    result = remove_repeated_passages(
        documents(spark, []).selectExpr("text", "1 AS N_Words")
    )
    assert (result.columns, result.collect()) == (
        ["text", "n_words", "n_removed", "removed"],
        [],
    )
