"""K-means clustering for data with many duplicate feature vectors, such as action counts."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, count, expr, lit

from winnowry.models.training import train_concurrently, coalesce_small_partitions
from winnowry.operators.splits import DEFAULT_SEED
from winnowry.workspace import checkpoint

# Random initialization picks k distinct points even when there are barely k available;
# k-means|| spreads the centroids better when there are many points.
_INIT_MODES = ("k-means||", "k-means||", "random", "random", "random")
_MAX_ITERATIONS = 100
_CENTROID_TOLERANCE = 2e-3


def cluster_rows(df: DataFrame, k: int, n_dimensions: int) -> DataFrame:
    """Add a zero-based ``cluster`` and the ``distance`` to its centroid.

    ``df`` should be materialized and have an array column ``point``. K-means runs on the distinct points,
    weighted by row count, and the lowest-cost model from several initializations is used.
    """
    distinct_df = checkpoint(df.groupBy("point").agg(count("*").alias("weight")))
    n_points = distinct_df.count()
    if min(k, n_points) < 2:
        df, distinct_df = (
            frame.withColumn("cluster", lit(0)) for frame in (df, distinct_df)
        )
    else:
        df, distinct_df = (
            frame.withColumn("features", array_to_vector("point"))
            for frame in (df, distinct_df)
        )
        params = {
            "weightCol": "weight",
            "predictionCol": "cluster",
            "maxIter": _MAX_ITERATIONS,
        }
        estimators = [
            KMeans(
                k=min(k, n_points),
                initMode=mode,
                seed=DEFAULT_SEED + index,
                tol=_CENTROID_TOLERANCE,
                **params,
            )
            for index, mode in enumerate(_INIT_MODES)
        ]
        points = coalesce_small_partitions(distinct_df, n_points)
        models = train_concurrently(
            df.sparkSession,
            [partial(estimator.fit, points) for estimator in estimators],
        )
        best_model = min(models, key=lambda model: model.summary.trainingCost)
        df, distinct_df = best_model.transform(df).drop(
            "features"
        ), best_model.transform(distinct_df)

    axes = range(n_dimensions)
    centroid_sql = ", ".join(
        f"sum(weight * point[{axis}]) / sum(weight)" for axis in axes
    )
    centroids = distinct_df.groupBy("cluster").agg(
        expr(f"array({centroid_sql}) AS mean")
    )
    squared_distance = " + ".join(
        f"pow(point[{axis}] - mean[{axis}], 2)" for axis in axes
    )
    # The centroid table has one row per cluster, so it is safe to broadcast.
    with_centroids = df.join(broadcast(centroids), "cluster")
    return with_centroids.withColumn(
        "distance", expr(f"sqrt({squared_distance})")
    ).drop("mean")
