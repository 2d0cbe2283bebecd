"""Holdout evaluation of Naive Bayes and a decision tree on the same train/test split."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from winnowry.models.bayes import fit_naive_bayes
from winnowry.models.trees import fit_tree
from winnowry.operators.joins import fits_broadcast, lookup_join
from winnowry.operators.splits import split_train_test


def holdout_predictions(
    examples: DataFrame, features: Sequence[str], label: str
) -> tuple[DataFrame, int]:
    """Return the test rows with ``bayes_prediction`` and ``tree_prediction``, and the training row count.

    ``examples`` should be materialized. Predictions are values of ``label`` seen in training, so the result is
    empty if there are no training rows.
    """
    train, test = split_train_test(examples)
    bayes = fit_naive_bayes(train, features, label)
    if not bayes.n_classes:
        return (
            test.limit(0).withColumns(
                {"bayes_prediction": col(label), "tree_prediction": col(label)}
            ),
            0,
        )
    label_index = bayes.classes.select("label", col("number").cast("double"))
    can_broadcast, (n_train,) = fits_broadcast(label_index), bayes.n_rows.values()
    encoded = lookup_join(
        train, label_index.toDF(label, "class_number"), [label], small=can_broadcast
    )
    tree = fit_tree(encoded, features, "class_number", bayes.n_classes, n_train)
    scored = tree.predict(bayes.predict(test)).withColumnRenamed(
        "tree_prediction", "class_number"
    )
    return (
        lookup_join(
            scored,
            label_index.toDF("tree_prediction", "class_number"),
            ["class_number"],
            small=can_broadcast,
        ),
        n_train,
    )


def holdout_accuracy(
    examples: DataFrame, features: Sequence[str], label: str
) -> DataFrame:
    """Return each model's correct prediction count and test accuracy. Accuracy is null if the test set is empty."""
    scored, n_train = holdout_predictions(examples, features, label)
    totals = scored.selectExpr(
        "count(*) AS n_test",
        f"count_if(bayes_prediction = `{label}`) AS naive_bayes",
        f"count_if(tree_prediction = `{label}`) AS decision_tree",
    )
    model_counts = totals.unpivot(
        "n_test", ["naive_bayes", "decision_tree"], "model", "n_correct"
    )
    return model_counts.selectExpr(
        "model",
        f"bigint({n_train}) AS n_train",
        "n_test",
        "n_correct",
        "try_divide(n_correct, n_test) AS accuracy",
    ).filter("n_train > 0")
