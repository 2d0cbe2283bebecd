"""Multinomial Naive Bayes on non-negative features, for any number of classes.

Training is a single aggregation of counts and feature sums per class, and the model is kept as a DataFrame.
Because the sums are additive, the models for all cross-validation folds are also computed in a single pass.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, col, count_if, expr, get, lit, ln

from winnowry.operators.joins import lookup_join
from winnowry.operators.ordering import with_row_number
from winnowry.workspace import checkpoint

CLASSES_PER_BLOCK = 1024


@dataclass(frozen=True)
class NaiveBayesModel:
    """Naive Bayes parameters for each ``fold``. A model fitted without cross-validation uses fold 0.

    ``classes`` holds each class's ``label``, ``number`` (its index in label order), ``n_rows``, ``log_prior`` and
    ``log_likelihoods``. ``n_rows`` is the training row count per fold, and ``n_classes`` is the largest class
    count of any fold.
    """

    features: Sequence[str]
    classes: DataFrame
    n_rows: dict[int, int]
    n_classes: int

    def predict(
        self, df: DataFrame, classes_per_block: int = CLASSES_PER_BLOCK
    ) -> DataFrame:
        """Add ``bayes_prediction``, the highest-scoring label, breaking ties by the smallest label.

        If ``df`` has a ``fold`` column, each row is scored by that fold's model. Classes are scored in blocks
        of ``classes_per_block``.
        """
        df = df if "fold" in df.columns else df.withColumn("fold", lit(0))
        blocks = self.classes.groupBy(
            "fold", expr(f"number DIV {classes_per_block} AS block")
        )
        blocks = checkpoint(
            blocks.agg(
                expr(
                    "collect_list(struct(label, log_prior, log_likelihoods)) AS classes"
                )
            )
        )
        n_blocks = math.ceil(self.n_classes / classes_per_block)
        terms = " + ".join(
            f"`{name}` * c.log_likelihoods[{i}]" for i, name in enumerate(self.features)
        )
        best = expr(
            f"array_min(transform(classes, c -> struct(-(c.log_prior + {terms}) AS cost, c.label AS label)))"
        )

        def join_class_blocks(input_df: DataFrame) -> DataFrame:
            exploded = input_df.selectExpr(
                "*", f"explode(sequence(0L, {max(n_blocks, 1) - 1}L)) AS block"
            )
            return lookup_join(exploded, blocks, ["fold", "block"])

        if n_blocks <= 1:
            return join_class_blocks(df).select(
                *df.columns, best["label"].alias("bayes_prediction")
            )
        join_keys = ["fold", *self.features]
        grouped = join_class_blocks(df.select(*join_keys).distinct()).groupBy(
            *join_keys
        )
        return lookup_join(
            df,
            checkpoint(grouped.agg(F.min(best)["label"].alias("bayes_prediction"))),
            join_keys,
        )


def fit_naive_bayes(
    train: DataFrame, features: Sequence[str], label: str, smoothing: float = 1.0
) -> NaiveBayesModel:
    df = train.select(
        lit(0).alias("fold"),
        col(label).alias("label"),
        lit(1).alias("n_rows"),
        *features,
    )
    return _fit(df, features, smoothing)


def cross_validate(
    examples: DataFrame, features: Sequence[str], label: str, smoothing: float = 1.0
) -> DataFrame:
    """Return the accuracy on each ``fold`` of the materialized examples, training on all the other folds."""
    totals = _aggregate_class_totals(
        examples.withColumns({"label": col(label), "n_rows": lit(1)}), features
    )
    last_fold = totals.agg(F.max("fold")).first()[0] or 0
    other_folds = expr(f"explode(array_remove(sequence(0, {last_fold}), fold))")
    models = _fit(totals.withColumn("fold", other_folds), features, smoothing)
    n_train = get(
        lit([models.n_rows.get(fold, 0) for fold in range(last_fold + 1)]), "fold"
    )
    predictions_by_fold = models.predict(examples).groupBy("fold")
    return predictions_by_fold.agg(
        n_train.cast("long").alias("n_train"),
        F.count("*").alias("n_test"),
        count_if(col("bayes_prediction") == col(label)).alias("n_correct"),
    ).withColumn("accuracy", expr("n_correct / n_test"))


def _aggregate_class_totals(df: DataFrame, features: Sequence[str]) -> DataFrame:
    return checkpoint(
        df.groupBy("fold", "label").agg(
            *(F.sum(name).alias(name) for name in ("n_rows", *features))
        )
    )


def _fit(df: DataFrame, features: Sequence[str], smoothing: float) -> NaiveBayesModel:
    totals = _aggregate_class_totals(df, features)
    # One row per fold, so it is safe to collect and broadcast.
    fold_stats = totals.groupBy("fold").agg(
        F.sum("n_rows").alias("all_rows"), F.count("*").alias("n_classes")
    )
    fold_rows = fold_stats.collect()
    smoothed_counts = [col(name) + smoothing for name in features]
    numbered = with_row_number(totals, ["fold"], ["label"], "place")
    classes = numbered.join(broadcast(fold_stats), "fold").select(
        "fold",
        "label",
        (col("place") - 1).alias("number"),
        "n_rows",
        ln(
            (col("n_rows") + smoothing)
            / (col("all_rows") + smoothing * col("n_classes"))
        ).alias("log_prior"),
        array(*(ln(count / sum(smoothed_counts)) for count in smoothed_counts)).alias(
            "log_likelihoods"
        ),
    )
    n_classes = max((row.n_classes for row in fold_rows), default=0)
    return NaiveBayesModel(
        features,
        checkpoint(classes),
        {row.fold: row.all_rows for row in fold_rows},
        n_classes,
    )
