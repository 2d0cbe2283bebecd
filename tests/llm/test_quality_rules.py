import random
import re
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
from tests.support import executed_plan
from winnowry.llm.jobs import read_corpus_table, vote_on_quality
from winnowry.llm.label_model import ABSTAIN, BAD, GOOD, fit_label_model
from winnowry.llm.quality_rules import drop_low_quality, score_quality
from winnowry.llm.quality_signals import text_signals


def expected_base_signals(text):
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    n_repeats = len(repeated_word_positions([text], 8)[0])
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    failed = len(tokens) < 20 or 100 * n_repeats > 30 * len(tokens)
    return (
        len(tokens),
        len("".join(tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeats,
        failed,
    )


def test_signals_match_brute_force(spark):
    rng = random.Random(0)
    fragments = ["a ", "a ", "a ", "a ", "a\t", "b\n", "<é|🙂>\r\n", " \n"]
    rows = [
        (i, "".join(rng.choices(fragments, k=i))) for i in range(120)
    ] + edge_case_rows()
    rows += [
        (
            200 + extra,
            f"{generate_text(1, 9)} {generate_text(2, 41 + extra)} {generate_text(1, 9)}",
        )
        for extra in range(2)
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    scored_df = score_quality(docs)
    columns = (
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    )
    assert collect_row_counts(scored_df, *columns) == Counter(
        (doc_id, *expected_base_signals(text)) for doc_id, text in rows
    )
    assert scored_df.filter("kept IS NULL OR kept AND base_failed").isEmpty()
    assert not re.search(
        "Python|Arrow|Exchange",
        executed_plan(docs.select(text_signals())) + executed_plan(scored_df),
    )


def test_label_model_recovers_accuracies_without_labels():
    rng = random.Random(1)
    good_accuracies = (0.99, 0.95, 0.9, 0.7, 0.97)
    bad_accuracies = (0.6, 0.8, 0.5, 0.9, 0.3)

    def sample_votes():
        label, accuracies = (
            (GOOD, good_accuracies) if rng.random() < 0.7 else (BAD, bad_accuracies)
        )
        return tuple(
            rng.choices([ABSTAIN, label, -label], [0.25, accuracy, 1 - accuracy])[0]
            for accuracy in accuracies
        )

    model = fit_label_model(Counter(sample_votes() for _ in range(40_000)), 5)
    assert (model.good_share, *model.on_good, *model.on_bad) == pytest.approx(
        (0.7, *good_accuracies, *bad_accuracies), abs=0.02
    )
    assert model.posterior([ABSTAIN] * 5) == pytest.approx(model.good_share)


def test_unreliable_rule_alone_does_not_drop_documents(spark):
    # Synthetic data: good texts, a third of them uppercase, and low-quality texts full of symbols.
    good_rows = [
        (i, generate_text(i, 80).upper() if i % 3 == 0 else generate_text(i, 80))
        for i in range(300)
    ]
    bad_rows = [(i, generate_text(i, 80).replace(" ", "### ")) for i in range(300, 360)]
    docs = with_conflicting_columns(documents(spark, good_rows + bad_rows))
    filtered_df = drop_low_quality(docs)
    assert filtered_df.columns == docs.columns
    assert collect_row_counts(filtered_df, "doc_id", "text") == Counter(good_rows)
    assert score_quality(docs).filter("doc_id = 3").first().objections == ["capitals"]


def test_keeps_all_documents_in_clean_corpus(spark):
    assert (
        drop_low_quality(
            documents(spark, [(n, generate_text(n, 20 + 5 * n)) for n in range(100)])
        ).count()
        == 100
    )


def test_predictions_agree_with_held_out_labels(spark, data):
    labels = read_corpus_table(spark, data, "labels")
    scored_df = (
        vote_on_quality(spark, data).filter("NOT base_failed").join(labels, "doc_id")
    )
    keep_rates = dict(
        scored_df.selectExpr("quality", "int(kept) AS kept")
        .groupBy("quality")
        .avg("kept")
        .collect()
    )
    assert keep_rates[1] > 0.99 and keep_rates[0] < 0.05


def test_empty_input(spark):
    assert drop_low_quality(documents(spark, [])).collect() == []
