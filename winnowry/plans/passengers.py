"""Jobs that load ship passenger records and train survival classifiers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, least, when

from winnowry.models.bayes import cross_validate
from winnowry.models.holdout import holdout_accuracy, holdout_predictions
from winnowry.operators.passengers import (
    PASSENGER_FEATURES,
    compute_survival_profile,
    with_passenger_features,
)
from winnowry.operators.splits import assign_random_split, assign_folds
from winnowry.sources.delimited import parse_passengers
from winnowry.sources.parsing import accepted
from winnowry.sources.sinks import resolve_output_path, quarantine_rejected_lines
from winnowry.sources.tables import PASSENGER_LINES, read_table
from winnowry.workspace import checkpoint

__all__ = [
    "classify_survival",
    "cross_validate_survival",
    "load_passengers",
    "passenger_features",
    "survival_predictions",
    "survival_rates",
]

_EXAMPLE_COLUMNS = ["line_id", "label", *PASSENGER_FEATURES]


def _read_validated_passengers(spark: SparkSession, source: str) -> DataFrame:
    return parse_passengers(read_table(spark, source, PASSENGER_LINES))


def _read_validated_examples(spark: SparkSession, source: str) -> DataFrame:
    """Build passenger features and also reject rows with negative values, which Naive Bayes does not support."""
    negative_feature_reason = when(least(*PASSENGER_FEATURES) < 0, "negative_feature")
    features = with_passenger_features(_read_validated_passengers(spark, source))
    return features.select(
        *_EXAMPLE_COLUMNS,
        "line",
        coalesce("reason", negative_feature_reason).alias("reason")
    )


def load_passengers(
    spark: SparkSession,
    source: str,
    quarantine: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Parse quoted CSV passenger records into typed, validated columns, and quarantine invalid lines."""
    return quarantine_rejected_lines(
        _read_validated_passengers(spark, source),
        resolve_output_path(spark, source, quarantine),
        strict,
    )


def passenger_features(spark: SparkSession, source: str) -> DataFrame:
    """Derive the survival label and four features, treating children as a separate group and imputing missing ages."""
    return with_passenger_features(
        accepted(_read_validated_passengers(spark, source))
    ).select(*_EXAMPLE_COLUMNS)


def survival_rates(spark: SparkSession, source: str) -> DataFrame:
    """Compute survival rates by class and group, and count passengers classed as children due to a missing age."""
    return compute_survival_profile(accepted(_read_validated_passengers(spark, source)))


def survival_predictions(spark: SparkSession, source: str) -> DataFrame:
    """Predict survival for each held-out passenger with Naive Bayes and a decision tree."""
    examples = checkpoint(
        assign_random_split(accepted(_read_validated_examples(spark, source)))
    )
    predictions, _ = holdout_predictions(examples, PASSENGER_FEATURES, "label")
    return predictions.select("line_id", "label", "bayes_prediction", "tree_prediction")


def classify_survival(
    spark: SparkSession,
    source: str,
    quarantine: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Train Naive Bayes and a decision tree on raw passenger records, and report holdout accuracy."""
    examples = quarantine_rejected_lines(
        _read_validated_examples(spark, source),
        resolve_output_path(spark, source, quarantine),
        strict,
    )
    return holdout_accuracy(assign_random_split(examples), PASSENGER_FEATURES, "label")


def cross_validate_survival(
    spark: SparkSession, source: str, folds: int = 5
) -> DataFrame:
    """Run k-fold cross-validation to measure the stability of the Naive Bayes survival model's accuracy."""
    examples = checkpoint(
        assign_folds(accepted(_read_validated_examples(spark, source)), folds)
    )
    return cross_validate(examples, PASSENGER_FEATURES, "label")
