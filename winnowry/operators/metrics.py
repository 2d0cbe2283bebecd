"""Classification metrics over ``model``, ``prediction`` and ``label`` columns, each in one aggregation pass."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, try_divide

from winnowry.functions.text import format_metrics_report

_IS_VALID_PREDICTION_SQL = (
    "(nanvl(prediction, NULL) IS NOT NULL AND nanvl(label, NULL) IS NOT NULL)"
)
_OUTCOMES = {"tp": (1, 1), "tn": (0, 0), "fp": (1, 0), "fn": (0, 1)}


def accuracy(predictions_df: DataFrame) -> DataFrame:
    """Compute accuracy per model. Rows with a null or NaN prediction or label are counted as skipped."""
    return (
        predictions_df.filter("model IS NOT NULL")
        .groupBy("model")
        .agg(
            expr(f"count_if({_IS_VALID_PREDICTION_SQL}) AS n_rows"),
            expr(f"count_if(NOT {_IS_VALID_PREDICTION_SQL}) AS n_skipped"),
            expr(
                f"count_if({_IS_VALID_PREDICTION_SQL} AND prediction = label) AS n_correct"
            ),
        )
        .withColumn("accuracy", try_divide("n_correct", "n_rows"))
    )


def compute_confusion_matrix(predictions_df: DataFrame) -> DataFrame:
    """Return the non-empty cells of each model's confusion matrix, with each cell's share of its true class."""
    valid_df = predictions_df.filter(
        f"model IS NOT NULL AND {_IS_VALID_PREDICTION_SQL}"
    )
    cells_df = valid_df.groupBy("model", "label", "prediction").agg(
        count("*").alias("n_rows")
    )
    return cells_df.withColumn(
        "label_share",
        col("n_rows") / F.sum("n_rows").over(Window.partitionBy("model", "label")),
    )


def _confusion_count_exprs(prediction_col: str) -> list[str]:
    return [
        f"count_if({prediction_col} = {prediction} AND label = {label}) AS {name}"
        for name, (prediction, label) in _OUTCOMES.items()
    ]


def compute_confusion_counts(predictions_df: DataFrame) -> DataFrame:
    """Count ``tp``, ``tn``, ``fp`` and ``fn`` per model, with class 1 as positive. Non-binary values are ignored."""
    return (
        predictions_df.filter("model IS NOT NULL")
        .groupBy("model")
        .agg(*map(expr, _confusion_count_exprs("prediction")))
    )


def compute_confusion_counts_by_column(
    scored_df: DataFrame, prediction_cols: Mapping[str, str]
) -> DataFrame:
    """Like ``compute_confusion_counts``, but with one prediction column per model. Empty input gives zero counts."""
    model_structs = (
        f"struct('{model}' AS model, {', '.join(_confusion_count_exprs(column))})"
        for model, column in prediction_cols.items()
    )
    return scored_df.selectExpr(
        f"array({', '.join(model_structs)}) AS models"
    ).selectExpr("inline(models)")


def compute_confusion_counts_by_threshold(
    scored_df: DataFrame, n_bins: int
) -> DataFrame:
    """Compute confusion counts at thresholds ``1 / n_bins`` apart, predicting 1 where ``probability`` exceeds each."""
    bins_df = scored_df.groupBy(
        expr(f"ceil(probability * {n_bins}) AS band"), "label"
    ).agg(count("*").alias("n"))
    count_exprs = (
        expr(
            f"sum(IF(int(band > step) = {prediction} AND label = {label}, n, 0)) AS {name}"
        )
        for name, (prediction, label) in _OUTCOMES.items()
    )
    exploded_df = bins_df.selectExpr("*", f"explode(sequence(1, {n_bins - 1})) AS step")
    return exploded_df.groupBy(expr(f"step / {n_bins} AS threshold")).agg(*count_exprs)


def with_binary_metrics(counts_df: DataFrame) -> DataFrame:
    """Add precision, recall, F1, accuracy and a ``report`` string to confusion counts. Undefined metrics are null."""
    return (
        counts_df.selectExpr(
            "*",
            "try_divide(tp, tp + fp) AS precision",
            "try_divide(tp, tp + fn) AS recall",
        )
        .selectExpr(
            "*",
            "try_divide(2 * precision * recall, precision + recall) AS f1",
            "try_divide(tp + tn, tp + tn + fp + fn) AS accuracy",
        )
        .withColumn(
            "report", format_metrics_report("precision", "recall", "f1", "accuracy")
        )
    )
