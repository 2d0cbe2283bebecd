"""How far to trust each of several voting rules, learned from their agreement alone (Dawid and Skene, 1979).

A document is good or bad, and given that, the rules that vote on it do so independently. A rule has one accuracy
on good documents and another on bad ones, since a rule against one kind of junk passes the other kinds. An
abstention says nothing.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import get, lit, tanh

GOOD, ABSTAIN, BAD = 1, 0, -1

# What is believed before any votes are seen, and how many documents that belief is worth.
_PRIOR_GOOD_SHARE = 0.8
_PRIOR_ON_GOOD = 0.99
_PRIOR_ON_BAD = 0.4
_PRIOR_WEIGHT = 20
_TOLERANCE = 1e-9


@dataclass(frozen=True)
class LabelModel:
    """``on_good[rule]`` and ``on_bad[rule]`` are the chances that its vote on such a document is right."""

    good_share: float
    on_good: tuple[float, ...]
    on_bad: tuple[float, ...]

    def evidence(self, rule: int, vote: int) -> float:
        """What a vote adds to the log odds of being good. A rule that is no better than chance adds nothing."""
        if vote == GOOD:
            return max(0.0, math.log(self.on_good[rule] / (1 - self.on_bad[rule])))
        if vote == BAD:
            return min(0.0, math.log((1 - self.on_good[rule]) / self.on_bad[rule]))
        return 0.0

    @property
    def prior_log_odds(self) -> float:
        return math.log(self.good_share / (1 - self.good_share))

    def posterior(self, votes: Sequence[int]) -> float:
        log_odds = self.prior_log_odds + sum(
            self.evidence(rule, vote) for rule, vote in enumerate(votes)
        )
        return (1 + math.tanh(log_odds / 2)) / 2

    def posterior_column(self, votes: Column) -> Column:
        """``posterior`` of an array column."""
        terms = (
            get(
                lit([self.evidence(rule, vote) for vote in (BAD, ABSTAIN, GOOD)]),
                votes[rule] - BAD,
            )
            for rule in range(len(self.on_good))
        )
        return (1 + tanh(sum(terms, lit(self.prior_log_odds)) / 2)) / 2


def fit_label_model(
    patterns: Mapping[tuple[int, ...], int], n_rules: int, max_steps: int = 500
) -> LabelModel:
    """Run expectation-maximisation on the number of documents with each pattern of votes."""
    model = LabelModel(
        _PRIOR_GOOD_SHARE, (_PRIOR_ON_GOOD,) * n_rules, (_PRIOR_ON_BAD,) * n_rules
    )
    for _ in range(max_steps):
        good = {
            votes: count * model.posterior(votes) for votes, count in patterns.items()
        }
        bad = {votes: count - good[votes] for votes, count in patterns.items()}
        before, model = model, LabelModel(
            _smoothed_rate(
                math.fsum(good.values()), math.fsum(bad.values()), _PRIOR_GOOD_SHARE
            ),
            tuple(
                _estimate_rule_accuracy(good, rule, GOOD, _PRIOR_ON_GOOD)
                for rule in range(n_rules)
            ),
            tuple(
                _estimate_rule_accuracy(bad, rule, BAD, _PRIOR_ON_BAD)
                for rule in range(n_rules)
            ),
        )
        if (
            math.dist(_flatten_parameters(before), _flatten_parameters(model))
            < _TOLERANCE
        ):
            break
    return model


def _flatten_parameters(model: LabelModel) -> tuple[float, ...]:
    return model.good_share, *model.on_good, *model.on_bad


def _estimate_rule_accuracy(
    documents: Mapping[tuple[int, ...], float], rule: int, truth: int, prior: float
) -> float:
    right = math.fsum(
        count for votes, count in documents.items() if votes[rule] == truth
    )
    wrong = math.fsum(
        count for votes, count in documents.items() if votes[rule] == -truth
    )
    return _smoothed_rate(right, wrong, prior)


def _smoothed_rate(hits: float, misses: float, prior: float) -> float:
    return (hits + _PRIOR_WEIGHT * prior) / (hits + misses + _PRIOR_WEIGHT)
