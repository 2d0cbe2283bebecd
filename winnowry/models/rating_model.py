"""Baseline rating prediction from user and title biases."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, expr, greatest, least, lit, zeroifnull

from winnowry.operators.joins import lookup_join
from winnowry.operators.ratings import STARS
from winnowry.workspace import checkpoint

_NEUTRAL_RATING = 3.0
_MIN_DAMPING = 2.0
_MAX_DAMPING = 25.0


@dataclass(frozen=True)
class RatingModel:
    """Predicts a rating as the global mean plus a title bias and a user bias."""

    mean: float
    title_biases: DataFrame
    user_biases: DataFrame

    def predict(self, pairs: DataFrame) -> DataFrame:
        """Add ``predicted`` to ``user_id`` and ``item`` pairs. Unseen users and titles get a bias of zero."""
        with_biases = lookup_join(
            lookup_join(pairs, self.title_biases, ["item"], "left"),
            self.user_biases,
            ["user_id"],
            "left",
        )
        estimate = zeroifnull("item_bias") + zeroifnull("user_id_bias") + self.mean
        clamped = least(greatest(estimate, lit(min(STARS))), lit(max(STARS)))
        return with_biases.select(*pairs.columns, clamped.alias("predicted"))


def fit_rating_model(ratings: DataFrame, n_iterations: int = 2) -> RatingModel:
    """Fit the biases to materialized ratings by alternating least squares.

    Each iteration after the first corrects a title's bias for the biases of the users who rated it.
    """
    mean = ratings.agg(avg("rating")).first()[0] or _NEUTRAL_RATING
    centred = ratings.withColumn("residual", col("rating") - mean)

    def subtract_biases(biases: DataFrame) -> DataFrame:
        key, bias_col = biases.columns
        return lookup_join(centred, biases, [key]).withColumn(
            "residual", col("residual") - col(bias_col)
        )

    title_biases = _damped_means(centred, "item")
    user_biases = _damped_means(subtract_biases(title_biases), "user_id")
    for _ in range(1, n_iterations):
        title_biases = _damped_means(subtract_biases(user_biases), "item")
        user_biases = _damped_means(subtract_biases(title_biases), "user_id")
    return RatingModel(mean, title_biases, user_biases)


def _damped_means(df: DataFrame, key: str) -> DataFrame:
    """Return each key's mean ``residual``, shrunk towards zero by adding a damping term to its count.

    The damping is estimated as the ratio of within-key to between-key variance, clamped to a fixed range.
    """
    key_stats = checkpoint(
        df.groupBy(key).agg(
            expr("count(*) AS n"),
            expr("sum(residual) AS total"),
            expr("sum(residual * residual) AS squares"),
        )
    )
    explained_ss = "sum(total * total / n)"
    within_var = f"try_divide(sum(squares) - {explained_ss}, sum(n) - count(*))"
    between_var = f"greatest(({explained_ss} - count(*) * {within_var}) / sum(n), 0)"
    ratio = key_stats.selectExpr(
        f"coalesce(try_divide({within_var}, {between_var}), {_MAX_DAMPING}D)"
    ).first()[0]
    damping = min(max(ratio, _MIN_DAMPING), _MAX_DAMPING)
    return key_stats.select(
        key, (col("total") / (col("n") + damping)).alias(f"{key}_bias")
    )
