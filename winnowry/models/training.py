"""Shared utilities for model training."""

import math
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col

# Trainers run a job per iteration and exchange statistics per partition, so tiny partitions only add overhead.
MIN_ROWS_PER_PARTITION = 25_000


def coalesce_small_partitions(df: DataFrame, n_rows: int) -> DataFrame:
    return df.coalesce(max(1, math.ceil(n_rows / MIN_ROWS_PER_PARTITION)))


def feature_vector(features: Sequence[str]) -> Column:
    """Assemble numeric columns into a dense vector in which every feature is treated as continuous."""
    return array_to_vector(array(*features).cast("array<double>"))


def labelled_vectors(
    train: DataFrame, features: Sequence[str], label: str, n_classes: int, n_rows: int
) -> DataFrame:
    """Return the ``features`` and ``label`` columns expected by ``pyspark.ml``.

    The label metadata declares the number of classes, so Spark doesn't scan for them or miss any absent from the data.
    """
    label_metadata = {"ml_attr": {"type": "nominal", "num_vals": max(n_classes, 2)}}
    return coalesce_small_partitions(train, n_rows).select(
        feature_vector(features).alias("features"),
        col(label).cast("double").alias("label", metadata=label_metadata),
    )


def train_concurrently(
    spark: SparkSession, trainers: Sequence[Callable[[], Any]]
) -> list:
    """Run trainers in parallel threads, so that one's tasks use the idle time between another's iterations."""
    with ThreadPoolExecutor(len(trainers)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(trainer))
            for trainer in trainers
        ]
        return [future.result() for future in futures]
