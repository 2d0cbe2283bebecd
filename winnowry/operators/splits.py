"""Deterministic train/test splits that are reproducible across runs and clusters."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, when

DEFAULT_SEED = 13


def draw(key_col: str, seed: int = DEFAULT_SEED) -> Column:
    """Return a deterministic pseudorandom integer per row: the first 32 bits of the MD5 digest of ``seed:key``."""
    return expr(f"bigint(conv(left(md5(concat('{seed}:', `{key_col}`)), 8), 16, 10))")


def assign_random_split(
    df: DataFrame,
    key_col: str = "line_id",
    train_percent: int = 60,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add a ``split`` column (``train`` or ``test``) based only on a seeded hash of each row's key."""
    return df.withColumn(
        "split",
        when(draw(key_col, seed) % 100 < train_percent, "train").otherwise("test"),
    )


def assign_folds(
    df: DataFrame, n_folds: int, key_col: str = "line_id", seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add a zero-based ``fold`` column based only on a seeded hash of each row's key."""
    return df.withColumn("fold", (draw(key_col, seed) % n_folds).cast("int"))


def assign_period_split(
    df: DataFrame, period_col: str, train_period: int, test_period: int
) -> DataFrame:
    """Filter to the train and test periods, and add the corresponding ``split`` column."""
    period = col(period_col)
    return df.filter(period.isin(train_period, test_period)).withColumn(
        "split", when(period == train_period, "train").otherwise("test")
    )


def split_train_test(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    return df.filter("split = 'train'"), df.filter("split = 'test'")
