"""Feature standardization using the mean and sample standard deviation of the training data."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, avg, expr

from winnowry.functions.algebra import sample_deviation


@dataclass(frozen=True)
class Scaling:
    """Per-feature means and standard deviations for computing z-scores.

    A feature with no variance in training, including when there are fewer than two rows, always scales to 0.
    """

    features: Sequence[str]
    means: Sequence[float | None]
    deviations: Sequence[float | None]

    @classmethod
    def fit(cls, train: DataFrame, features: Sequence[str]) -> "Scaling":
        return cls(features, *train.agg(*feature_moments(features)).first())

    def z_scores(self) -> dict[str, Column]:
        return {
            name: expr(f"(`{name}` - ({mean!r}D)) / {stddev!r}D" if stddev else "0D")
            for name, mean, stddev in zip(self.features, self.means, self.deviations)
        }

    def standardize(self, df: DataFrame) -> DataFrame:
        """Replace the feature columns with their z-scores."""
        return df.withColumns(self.z_scores())


def feature_moments(features: Sequence[str]) -> list[Column]:
    """Return the ``means`` and ``deviations`` aggregate expressions, each an array in feature order."""
    return [
        array(*map(avg, features)).alias("means"),
        array(*map(sample_deviation, features)).alias("deviations"),
    ]
