import pytest

from winnowry.operators.lexicon import TermMatcher
from winnowry.plans.sentiment import build_lexicon

LEXICON = [
    ("positive", "good"),
    ("positive", "GOOD "),
    ("very_positive", "good"),
    ("negative", "not good"),
    ("very_negative", "ha ha"),
    ("negative", "naïve"),
    ("negative", "?!"),
]


def create_matcher(spark):
    return TermMatcher(spark.createDataFrame(LEXICON, "bucket STRING, term STRING"))


@pytest.mark.parametrize("broadcast", [True, False])
def test_counts_phrases_overlapping_matches_and_multi_bucket_terms(
    spark, request, broadcast
):
    if not broadcast:
        request.getfixturevalue("no_broadcast")
    # Synthetic chat messages.
    texts = ["Not...\tGOOD", "ha ha ha not", "goodness good-ish naive", None, "  "]
    messages_df = spark.createDataFrame(
        list(enumerate(texts)), "message_id BIGINT, text STRING"
    )
    assert sorted(create_matcher(spark).score(messages_df).collect()) == [
        (0, 2, 0, 1, 1, 1, 1),
        (1, 4, 2, 0, 0, 0, -2),
        (2, 3, 0, 0, 0, 0, 0),
        (3, 0, 0, 0, 0, 0, 0),
        (4, 0, 0, 0, 0, 0, 0),
    ]
    assert sorted(create_matcher(spark).usage(messages_df).collect()) == [
        ("negative", "naïve", 0, 0),
        ("negative", "not good", 1, 1),
        ("positive", "good", 1, 1),
        ("very_negative", "ha ha", 2, 1),
        ("very_positive", "good", 1, 1),
    ]


def test_scores_very_long_text_without_truncation(spark):
    messages_df = spark.range(1).selectExpr(
        "id AS message_id", "concat(repeat('ha ', 500000 + int(id)), 'naïve') AS text"
    )
    assert create_matcher(spark).score(messages_df).collect() == [
        (0, 500_001, 499_999, 1, 0, 0, -500_000)
    ]


def test_build_lexicon_adds_only_explicitly_provided_extras(spark, tmp_path):
    # The terms are synthetic.
    words_path = tmp_path / "words.txt"
    extras_path = tmp_path / "extras.txt"
    words_path.write_text("glimmy\t3\nflurb\t0\nzontic\t6")
    assert build_lexicon(spark, str(words_path)).collect() == [
        ("positive", "glimmy", True, False)
    ]
    extras_path.write_text(
        "positive\tglimmy\nvery_positive\tglimmy\nnegative\tflurb\nneutral\tother\n"
    )
    assert sorted(
        build_lexicon(spark, str(words_path), str(extras_path)).collect()
    ) == [
        ("negative", "flurb", False, True),
        ("positive", "glimmy", True, True),
        ("very_positive", "glimmy", False, True),
    ]
