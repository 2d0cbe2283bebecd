"""Jobs that train departure delay models on one year of flights and evaluate them on the following year."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from winnowry.functions.algebra import sigmoid
from winnowry.models.binary import PREDICTION_COLUMNS, BinaryModels
from winnowry.models.grouped_logistic import fit_by_group
from winnowry.models.trees import MAX_DEPTH, compare_depths, fit_tree
from winnowry.operators.flights import (
    FLIGHT_FEATURES,
    HOLIDAYS,
    DEFAULT_ORIGIN,
    build_departure_features,
)
from winnowry.operators.metrics import (
    compute_confusion_counts_by_column,
    compute_confusion_counts_by_threshold,
    with_binary_metrics,
)
from winnowry.operators.splits import assign_random_split, split_train_test
from winnowry.plans.flights import (
    TRAIN_YEAR,
    flight_features,
    read_departures,
    select_train_test_years,
)
from winnowry.sources.sinks import resolve_output_path
from winnowry.workspace import checkpoint, create_small_dataframe

__all__ = [
    "delay_logistic_model",
    "delay_models_by_origin",
    "delay_svm_model",
    "delay_threshold_curve",
    "delay_tree_model",
    "predict_delays",
    "score_departures",
    "tune_delay_tree",
]

_WEIGHT_SCHEMA = "feature STRING, weight DOUBLE, loss DOUBLE, n_train BIGINT"
_NODE_SCHEMA = "node_id BIGINT, feature STRING, threshold DOUBLE, n_rows BIGINT, n_delayed BIGINT, prediction DOUBLE"
_SCORE_COLUMNS = [
    "logistic_margin",
    "logistic_prediction",
    "svm_margin",
    "svm_prediction",
    "tree_prediction",
]


def _load_features(
    spark: SparkSession, source: str, origin: str, holidays: Sequence[date]
) -> DataFrame:
    return build_departure_features(
        read_departures(spark, source, origin), holidays=holidays
    )


def _checkpoint_year(features: DataFrame, year: int) -> DataFrame:
    return checkpoint(features.filter(col("year") == year))


def _score_test_set(models: BinaryModels | None, test_df: DataFrame) -> DataFrame:
    """Score the test set, or return an empty DataFrame if there was no training data."""
    return (
        models.score(test_df)
        if models
        else test_df.limit(0).withColumns({name: lit(0.0) for name in _SCORE_COLUMNS})
    )


def _get_linear_weights(model_name: str, train_df: DataFrame) -> DataFrame:
    models = BinaryModels.fit(train_df, FLIGHT_FEATURES, [model_name])
    return (
        models.weight_table(model_name, train_df)
        if models
        else create_small_dataframe(train_df.sparkSession, [], _WEIGHT_SCHEMA)
    )


def predict_delays(
    spark: SparkSession,
    source: str,
    quarantine: str | None = None,
    origin: str = DEFAULT_ORIGIN,
    train_year: int = TRAIN_YEAR,
    strict: bool = False,
    holidays: Sequence[date] = HOLIDAYS,
) -> DataFrame:
    """Train three delay classifiers from raw flight records, then print and return their held-out year metrics."""
    features = flight_features(spark, source, quarantine, origin, strict, holidays)
    train_df, test_df = split_train_test(select_train_test_years(features, train_year))
    models = BinaryModels.fit(train_df, FLIGHT_FEATURES)
    confusion_counts = compute_confusion_counts_by_column(
        _score_test_set(models, test_df), PREDICTION_COLUMNS
    )
    counts_with_totals = confusion_counts.selectExpr(
        "model",
        f"bigint({models.n_train if models else 0}) AS n_train",
        "tp + tn + fp + fn AS n_test",
        "tp + fn AS n_delayed",
        *confusion_counts.columns[1:],
    )
    metrics = checkpoint(with_binary_metrics(counts_with_totals.filter("n_train > 0")))
    for model_name, report in metrics.select("model", "report").collect():
        print(f"{model_name}: {report}")
    return metrics


def delay_logistic_model(
    spark: SparkSession,
    source: str,
    origin: str = DEFAULT_ORIGIN,
    train_year: int = TRAIN_YEAR,
    holidays: Sequence[date] = HOLIDAYS,
) -> DataFrame:
    """Train logistic regression on scaled features, without intercept or regularization, and return its weights."""
    return _get_linear_weights(
        "logistic",
        _checkpoint_year(_load_features(spark, source, origin, holidays), train_year),
    )


def delay_svm_model(
    spark: SparkSession,
    source: str,
    origin: str = DEFAULT_ORIGIN,
    train_year: int = TRAIN_YEAR,
    holidays: Sequence[date] = HOLIDAYS,
) -> DataFrame:
    """Train a linear support vector classifier on scaled features, and return its weights."""
    return _get_linear_weights(
        "svm",
        _checkpoint_year(_load_features(spark, source, origin, holidays), train_year),
    )


def delay_threshold_curve(
    spark: SparkSession,
    source: str,
    origin: str = DEFAULT_ORIGIN,
    train_year: int = TRAIN_YEAR,
    steps: int = 20,
    holidays: Sequence[date] = HOLIDAYS,
) -> DataFrame:
    """Compute the logistic model's precision and recall at each decision threshold on the held-out year.

    The model has no intercept, so at 0.5 it predicts a delay for about half of all departures, regardless of
    the actual delay rate.
    """
    train_df, test_df = split_train_test(
        select_train_test_years(
            _load_features(spark, source, origin, holidays), train_year
        )
    )
    models = BinaryModels.fit(train_df, FLIGHT_FEATURES, ["logistic"])
    scored_df = _score_test_set(models, test_df).withColumn(
        "probability", sigmoid(col("logistic_margin"))
    )
    return with_binary_metrics(compute_confusion_counts_by_threshold(scored_df, steps))


def delay_tree_model(
    spark: SparkSession,
    source: str,
    origin: str = DEFAULT_ORIGIN,
    train_year: int = TRAIN_YEAR,
    max_depth: int = MAX_DEPTH,
    holidays: Sequence[date] = HOLIDAYS,
) -> DataFrame:
    """Train a decision tree and return its nodes as rules.

    Node ``i`` sends departures whose ``feature`` is at most ``threshold`` to node ``2i``, the rest to ``2i + 1``.
    """
    train_df = _checkpoint_year(
        _load_features(spark, source, origin, holidays), train_year
    )
    n_rows = train_df.count()
    nodes = (
        fit_tree(train_df, FLIGHT_FEATURES, "label", 2, n_rows, max_depth).nodes(spark)
        if n_rows
        else []
    )
    rules = [
        (
            node.node_id,
            node.feature,
            node.threshold,
            sum(node.class_counts),
            node.class_counts[1],
            node.prediction,
        )
        for node in nodes
    ]
    return create_small_dataframe(spark, rules, _NODE_SCHEMA)


def tune_delay_tree(
    spark: SparkSession,
    source: str,
    origin: str = DEFAULT_ORIGIN,
    train_year: int = TRAIN_YEAR,
    holidays: Sequence[date] = HOLIDAYS,
) -> DataFrame:
    """Tune the decision tree's depth on a validation set, and compare each depth with a majority-class baseline."""
    train_df, test_df = split_train_test(
        select_train_test_years(
            _load_features(spark, source, origin, holidays), train_year
        )
    )
    fit_df, validation_df = split_train_test(assign_random_split(train_df))
    return compare_depths(
        fit_df, validation_df, test_df, FLIGHT_FEATURES, range(2, MAX_DEPTH + 1, 2)
    )


def score_departures(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    origin: str = DEFAULT_ORIGIN,
    train_year: int = TRAIN_YEAR,
    holidays: Sequence[date] = HOLIDAYS,
) -> DataFrame:
    """Save the fitted scaler and the three models to ``output``, reload them and score the held-out year."""
    output = resolve_output_path(spark, source, output)
    train_df, test_df = split_train_test(
        select_train_test_years(
            _load_features(spark, source, origin, holidays), train_year
        )
    )
    models = BinaryModels.fit(train_df, FLIGHT_FEATURES)
    if models:
        models.save(spark, output)
        models = BinaryModels.load(spark, output)
    return _score_test_set(models, test_df).select("line_id", "label", *_SCORE_COLUMNS)


def delay_models_by_origin(
    spark: SparkSession,
    source: str,
    train_year: int = TRAIN_YEAR,
    min_rows_per_label: int = 20,
    holidays: Sequence[date] = HOLIDAYS,
) -> DataFrame:
    """Train and evaluate a separate logistic model for each airport with enough delayed and on-time flights."""
    features = build_departure_features(
        read_departures(spark, source, origin=None), keep=["origin"], holidays=holidays
    )
    return fit_by_group(
        select_train_test_years(features, train_year),
        "origin",
        FLIGHT_FEATURES,
        min_rows_per_label,
    )
