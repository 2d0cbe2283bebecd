"""Jobs that classify child versus adult viewing for accounts, titles and unlabeled sessions."""

from pyspark.sql import DataFrame, SparkSession

from winnowry.models.audience import predict_kid_sessions, propagate_kid_scores
from winnowry.operators.archive import (
    aggregate_account_audiences,
    build_final_baskets,
    aggregate_title_audiences,
)
from winnowry.plans.archive import read_archived_sessions

__all__ = [
    "audience_propagation",
    "classify_kid_sessions",
    "title_audience",
    "user_audience",
]


def user_audience(spark: SparkSession, source: str) -> DataFrame:
    """Report whether each account is used by children, adults or both, along with its last known audience."""
    return aggregate_account_audiences(
        build_final_baskets(read_archived_sessions(spark, source))
    )


def title_audience(spark: SparkSession, source: str) -> DataFrame:
    """Compute the share of each title's audience that is labeled as children."""
    return aggregate_title_audiences(
        build_final_baskets(read_archived_sessions(spark, source))
    )


def classify_kid_sessions(spark: SparkSession, source: str) -> DataFrame:
    """Train a classifier on the titles of labeled sessions, and predict the child flag for unlabeled sessions."""
    return predict_kid_sessions(
        build_final_baskets(read_archived_sessions(spark, source))
    )


def audience_propagation(
    spark: SparkSession, source: str, passes: int = 10
) -> DataFrame:
    """Score sessions and titles by propagating known child and adult labels through shared titles."""
    return propagate_kid_scores(
        build_final_baskets(read_archived_sessions(spark, source)), passes
    )
