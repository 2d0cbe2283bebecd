"""Streaming inference for flight delays."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from winnowry import filesystem
from winnowry.functions.algebra import sigmoid
from winnowry.models.binary import BinaryModels
from winnowry.operators.flights import (
    FLIGHT_FEATURES,
    HOLIDAYS,
    DEFAULT_ORIGIN,
    build_departure_features,
    parse_departures,
)
from winnowry.plans.flights import TRAIN_YEAR
from winnowry.sources.sinks import resolve_output_path
from winnowry.sources.tables import FLIGHT_LINES, read_table, stream_table
from winnowry.streaming.runner import append_to_table, checkpoint_path
from winnowry.workspace import checkpoint, create_small_dataframe

__all__ = ["stream_score_departures"]

_SCORE_SCHEMA = "line_id BIGINT, date_key STRING, label DOUBLE, probability DOUBLE, prediction DOUBLE"


def stream_score_departures(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    interval: str | None = None,
    origin: str = DEFAULT_ORIGIN,
    train_year: int = TRAIN_YEAR,
    holidays: Sequence[date] = HOLIDAYS,
) -> DataFrame:
    """Train a logistic delay model on ``train_year``, then score the next year's departures into a table as a stream.

    The model is saved before the stream first starts, and a resumed stream loads it instead of retraining.
    """
    output = resolve_output_path(spark, source, output)
    model_path = f"{output}/model"

    def build_features(lines_df: DataFrame, year: int) -> DataFrame:
        return build_departure_features(
            parse_departures(lines_df, origin).filter(col("year") == year),
            holidays=holidays,
        )

    if filesystem.exists(spark, checkpoint_path(output)):
        models = BinaryModels.load(spark, model_path)
    else:
        train_df = checkpoint(
            build_features(read_table(spark, source, FLIGHT_LINES), train_year)
        )
        models = BinaryModels.fit(train_df, FLIGHT_FEATURES, ["logistic"])
        if models is None:
            return create_small_dataframe(spark, [], _SCORE_SCHEMA)
        models.save(spark, model_path)

    features_df = build_features(
        stream_table(spark, source, FLIGHT_LINES), train_year + 1
    )
    scores_df = features_df.select(
        "line_id",
        "date_key",
        "label",
        sigmoid(models.margin("logistic")).alias("probability"),
    )
    predictions_df = scores_df.withColumn(
        "prediction", expr("double(probability > 0.5)")
    )
    return append_to_table(predictions_df, output, "scores", interval)
