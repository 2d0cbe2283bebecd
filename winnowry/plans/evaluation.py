"""Jobs that evaluate classifiers from a log of their predictions."""

from pyspark.sql import DataFrame, SparkSession

from winnowry.operators.metrics import (
    accuracy,
    compute_confusion_matrix,
    compute_confusion_counts,
    with_binary_metrics,
)
from winnowry.sources.tables import PREDICTION_LOG, read_table

__all__ = ["binary_metrics", "confusion_matrix", "model_accuracy"]


def model_accuracy(spark: SparkSession, source: str) -> DataFrame:
    """Compute each classifier's accuracy, for any number of classes."""
    return accuracy(read_table(spark, source, PREDICTION_LOG))


def confusion_matrix(spark: SparkSession, source: str) -> DataFrame:
    """Compute each classifier's confusion matrix as counts by true and predicted class."""
    return compute_confusion_matrix(read_table(spark, source, PREDICTION_LOG))


def binary_metrics(spark: SparkSession, source: str) -> DataFrame:
    """Compute each classifier's confusion counts, precision, recall, F1 and accuracy, with a report line."""
    return with_binary_metrics(
        compute_confusion_counts(read_table(spark, source, PREDICTION_LOG))
    )
