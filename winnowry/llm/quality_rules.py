"""Quality filtering by weak supervision, using only built-in DataFrame functions.

Each rule is a labelling function that votes good, votes bad or abstains. A label model estimates each rule's
accuracy from the whole corpus, and a document is kept if it is likely to be good. A single outlying metric
therefore does not reject a document, as it would if every rule had to pass.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_compact, col, expr, struct, when

from winnowry.llm.label_model import ABSTAIN, BAD, GOOD, LabelModel, fit_label_model
from winnowry.llm.quality_signals import text_signals
from winnowry.workspace import materialize

# The model is fitted on one count per vote pattern, and there can be up to 3 ** len(rules) patterns.
MAX_RULES = 12

BASE_FAILURE_CONDITION = "n_words < 20 OR 100 * n_repeat_words > 30 * n_words"


@dataclass(frozen=True)
class Rule:
    """Votes on ``measure``, a SQL expression over ``text_signals``. Abstains between its thresholds and on null."""

    name: str
    measure: str
    good_up_to: float
    bad_from: float

    def vote(self) -> Column:
        measure = expr(self.measure)
        return (
            when(measure <= self.good_up_to, GOOD)
            .when(measure >= self.bad_from, BAD)
            .otherwise(ABSTAIN)
        )


RULES = (
    Rule("symbols", "try_divide(n_symbols, n_words)", 0.02, 0.1),
    Rule("marks", "try_divide(n_marks, word_chars)", 0.08, 0.3),
    Rule("mark_runs", "try_divide(n_mark_runs, n_words)", 0.005, 0.05),
    Rule("lone_marks", "try_divide(n_lone_marks, n_words)", 0.03, 0.2),
    Rule("capitals", "try_divide(n_capitals, word_chars)", 0.1, 0.3),
    Rule(
        "few_short_words",
        "1 - try_divide(n_short_words - n_lone_marks, n_words)",
        0.85,
        0.95,
    ),
    Rule("repeated_lines", "try_divide(n_dup_lines, n_lines)", 0.1, 0.5),
    Rule("repeated_windows", "try_divide(n_repeat_words, n_words)", 0.1, 0.3),
    Rule(
        "small_vocabulary",
        "1 - try_divide(ln(n_distinct_words), ln(n_words))",
        0.2,
        0.4,
    ),
    Rule("odd_word_length", "abs(log2(try_divide(word_chars, 5 * n_words)))", 0.6, 1.0),
)


def score_quality(
    documents: DataFrame, rules: Sequence[Rule] = RULES, min_probability: float = 0.5
) -> DataFrame:
    """Return each ``doc_id, text`` row's signals, ``objections`` (rules that voted bad) and ``quality_probability``.

    A text with fewer than 20 words, or with over 30% of its words in repeated windows, is flagged ``base_failed``.
    Any other text is ``kept`` if its probability is at least ``min_probability``.

    Null and empty texts have no words and fail; long texts are measured in full. Duplicate rows and rows with a
    null id are scored normally and all contribute to the fit. Other columns are ignored, and empty input produces
    empty output.
    """
    return _score_documents(documents, col("doc_id"), rules, min_probability)


def drop_low_quality(
    documents: DataFrame, rules: Sequence[Rule] = RULES, min_probability: float = 0.5
) -> DataFrame:
    """Return the rows that ``score_quality`` marks as kept, with all their original columns."""
    return (
        _score_documents(documents, struct("*").alias("row"), rules, min_probability)
        .filter("kept")
        .select("row.*")
    )


def fit_rules(signals: DataFrame, rules: Sequence[Rule] = RULES) -> LabelModel:
    """Estimate the rules' accuracies from their votes on all rows of ``text_signals``."""
    if not 0 < len(rules) <= MAX_RULES:
        raise ValueError(f"Give from 1 to {MAX_RULES} rules.")
    pattern_counts = signals.groupBy(_rule_votes(rules)).count().collect()
    return fit_label_model(
        {tuple(votes): count for votes, count in pattern_counts}, len(rules)
    )


def _rule_votes(rules: Sequence[Rule]) -> Column:
    return array(*(rule.vote() for rule in rules))


def _score_documents(
    documents: DataFrame,
    passthrough_column: Column,
    rules: Sequence[Rule],
    min_probability: float,
) -> DataFrame:
    nested_signals = materialize(
        documents.select(passthrough_column, text_signals().alias("signals"))
    )
    signals = nested_signals.select(nested_signals.columns[0], "signals.*")
    probability = fit_rules(signals, rules).posterior_column(_rule_votes(rules))
    failed_rules = array_compact(
        array(*(when(rule.vote() == BAD, rule.name) for rule in rules))
    )
    scored = signals.withColumns(
        {
            "objections": failed_rules,
            "quality_probability": probability,
            "base_failed": expr(BASE_FAILURE_CONDITION),
        }
    )
    return scored.withColumn(
        "kept", ~col("base_failed") & (col("quality_probability") >= min_probability)
    )
