"""Feature distribution drift between training and test data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, broadcast, col, count, expr, when

from winnowry.functions.algebra import sample_deviation
from winnowry.operators.ordering import with_exclusive_prefix_sums
from winnowry.workspace import checkpoint, create_small_dataframe

_SPLIT_NAMES = ("train", "test")


def compute_feature_drift(examples: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return one row of drift metrics per feature, even if ``examples`` is empty.

    ``examples`` should be materialized and have a ``split`` column. ``mean_shift`` is measured in training
    standard deviations, and ``max_gap`` is the Kolmogorov-Smirnov distance.
    """
    values = examples.select("split", *(col(name).cast("double") for name in features))
    values = values.unpivot("split", list(features), "feature", "value")
    split_values = values.withColumns(
        {split: when(col("split") == split, col("value")) for split in _SPLIT_NAMES}
    )
    counts = [count(split).alias(f"n_{split}") for split in _SPLIT_NAMES]

    feature_names = create_small_dataframe(
        examples.sparkSession, [[name] for name in features], "feature STRING"
    )
    moments = checkpoint(
        split_values.unionByName(feature_names, allowMissingColumns=True)
        .groupBy("feature")
        .agg(
            *counts,
            *(avg(split).alias(f"{split}_mean") for split in _SPLIT_NAMES),
            *(
                sample_deviation(split).alias(f"{split}_deviation")
                for split in _SPLIT_NAMES
            ),
        )
    )
    histogram = checkpoint(split_values.groupBy("feature", "value").agg(*counts))
    cumulative = with_exclusive_prefix_sums(
        histogram, ["feature"], ["value"], train="n_train", test="n_test"
    ).selectExpr("feature", "train + n_train AS train", "test + n_test AS test")
    ks_distance = expr(
        "max(abs(try_divide(train, n_train) - try_divide(test, n_test))) AS max_gap"
    )
    ks_by_feature = (
        cumulative.join(broadcast(moments), "feature")
        .groupBy("feature")
        .agg(ks_distance)
    )
    mean_shift = expr("try_divide(test_mean - train_mean, train_deviation)")
    return moments.withColumn("mean_shift", mean_shift).join(
        ks_by_feature, "feature", "left"
    )
