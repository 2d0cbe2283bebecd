"""Jobs that load flower measurements and train species classifiers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, get, lit, posexplode

from winnowry.models.bayes import fit_naive_bayes
from winnowry.models.holdout import holdout_accuracy, holdout_predictions
from winnowry.operators.labels import encode_labels, build_label_index
from winnowry.operators.splits import (
    DEFAULT_SEED,
    assign_random_split,
    split_train_test,
)
from winnowry.sources.delimited import parse_flowers
from winnowry.sources.parsing import accepted
from winnowry.sources.sinks import resolve_output_path, quarantine_rejected_lines
from winnowry.sources.tables import FLOWER_LINES, read_table
from winnowry.workspace import checkpoint

__all__ = [
    "classify_species",
    "flower_features",
    "label_dictionary",
    "load_flowers",
    "random_split",
    "species_bayes_model",
    "species_predictions",
]

FLOWER_FEATURES = ["petal_l", "petal_w", "sepal_l", "sepal_w"]


def _read_flowers(spark: SparkSession, source: str) -> DataFrame:
    return accepted(parse_flowers(read_table(spark, source, FLOWER_LINES)))


def load_flowers(
    spark: SparkSession,
    source: str,
    quarantine: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Parse headerless CSV into four measurements and a species name, and quarantine invalid lines."""
    validated = parse_flowers(read_table(spark, source, FLOWER_LINES))
    return quarantine_rejected_lines(
        validated, resolve_output_path(spark, source, quarantine), strict
    )


def label_dictionary(spark: SparkSession, source: str) -> DataFrame:
    """Build an index of species, ordered by name, for encoding and decoding labels."""
    return build_label_index(_read_flowers(spark, source), "species")


def flower_features(spark: SparkSession, source: str) -> DataFrame:
    """Build an encoded label and a feature vector for each flower, with petal measurements first."""
    flowers = checkpoint(_read_flowers(spark, source))
    labelled = encode_labels(flowers, build_label_index(flowers, "species"), "species")
    return labelled.select(
        "line_id", "label", array(*FLOWER_FEATURES).alias("features")
    )


def random_split(
    spark: SparkSession, source: str, train_percent: int = 60, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Assign flowers to a train/test split that is deterministic across runs and clusters."""
    return assign_random_split(
        _read_flowers(spark, source).select("line_id", "species"),
        "line_id",
        train_percent,
        seed,
    )


def species_bayes_model(
    spark: SparkSession, source: str, smoothing: float = 1.0
) -> DataFrame:
    """Fit multinomial Naive Bayes on the training split and return the model parameters."""
    train, _ = split_train_test(assign_random_split(_read_flowers(spark, source)))
    class_params = fit_naive_bayes(train, FLOWER_FEATURES, "species", smoothing).classes
    return class_params.select(
        "*", posexplode("log_likelihoods").alias("place", "log_likelihood")
    ).select(
        col("label").alias("species"),
        get(lit(FLOWER_FEATURES), "place").alias("feature"),
        "n_rows",
        "log_prior",
        "log_likelihood",
    )


def species_predictions(spark: SparkSession, source: str) -> DataFrame:
    """Predict the species of each held-out flower with Naive Bayes and a decision tree."""
    predictions, _ = holdout_predictions(
        checkpoint(assign_random_split(_read_flowers(spark, source))),
        FLOWER_FEATURES,
        "species",
    )
    return predictions.selectExpr(
        "line_id",
        "species",
        "bayes_prediction AS bayes_species",
        "tree_prediction AS tree_species",
    )


def classify_species(
    spark: SparkSession,
    source: str,
    quarantine: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Train Naive Bayes and a decision tree on raw flower measurements, and report holdout accuracy."""
    flowers = load_flowers(spark, source, quarantine, strict)
    return holdout_accuracy(assign_random_split(flowers), FLOWER_FEATURES, "species")
