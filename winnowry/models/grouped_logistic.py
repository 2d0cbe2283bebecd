"""Per-group logistic regression, with all groups fitted simultaneously by Newton's method.

Each iteration is a single aggregation of the loss, gradient and Hessian per group. A group's rows are never
collected in one place, so groups may be heavily skewed. The weights are kept in a DataFrame, so there may be
any number of groups.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr

from winnowry.functions.algebra import logistic_loss, sigmoid, solve_positive_definite
from winnowry.models.binary import MAX_ITERATIONS
from winnowry.models.scaling import feature_moments
from winnowry.operators.joins import fits_broadcast, lookup_join
from winnowry.operators.splits import split_train_test
from winnowry.workspace import checkpoint

# A group has converged when the next step is expected to reduce its loss by less than this fraction,
# or when its loss is negligible (the classes are effectively separated).
_TOLERANCE = 1e-5
_NEGLIGIBLE_LOSS = 1e-6
# Keeps the Hessian invertible when a feature is constant or duplicates another.
_RIDGE = 1e-10


def fit_by_group(
    examples: DataFrame,
    group_col: str,
    features: Sequence[str],
    min_rows_per_label: int,
) -> DataFrame:
    """Fit one model per group of the materialized examples and return its weights, training loss and test accuracy.

    The weights apply to features standardized within the group.
    """
    moments = checkpoint(
        _training_moments(examples, group_col, features, min_rows_per_label)
    )
    can_broadcast = fits_broadcast(moments)
    z_scores = (
        f"coalesce(try_divide(`{name}` - means[{i}], deviations[{i}]), 0) AS x{i}"
        for i, name in enumerate(features)
    )
    scaled = lookup_join(
        examples, moments, [group_col], small=can_broadcast
    ).selectExpr(group_col, "line_id", "split", "label", *z_scores)
    train, test = split_train_test(scaled)

    n_features = len(features)
    models = _fit_newton(
        checkpoint(train),
        moments.select(group_col, "n_train"),
        group_col,
        n_features,
        can_broadcast,
    )
    test_metrics = (
        lookup_join(
            test, models.select(group_col, "weights"), [group_col], small=can_broadcast
        )
        .groupBy(group_col)
        .agg(
            count("*").alias("n_test"),
            avg(
                ((_margin("weights", n_features) > 0) == (col("label") == 1)).cast(
                    "double"
                )
            ).alias("accuracy"),
        )
    )
    return models.join(test_metrics, group_col, "left").selectExpr(
        group_col,
        "n_train",
        "coalesce(n_test, 0) AS n_test",
        "weights",
        "loss",
        "accuracy",
    )


def _training_moments(
    examples: DataFrame, group_col: str, features: Sequence[str], min_rows: int
) -> DataFrame:
    train, _ = split_train_test(examples)
    moments = train.groupBy(group_col).agg(
        count("*").alias("n_train"),
        F.sum("label").alias("n_positive"),
        *feature_moments(features),
    )
    return moments.filter(f"least(n_positive, n_train - n_positive) >= {min_rows}")


def _margin(weights_col: str, n_features: int) -> Column:
    return expr(" + ".join(f"{weights_col}[{i}] * x{i}" for i in range(n_features)))


def _fit_newton(
    train: DataFrame,
    groups: DataFrame,
    group_col: str,
    n_features: int,
    can_broadcast: bool,
) -> DataFrame:
    """Return each group's best ``weights`` and their ``loss``, halving the step when a ``trial`` increases the loss."""
    zeros = f"array_repeat(0D, {n_features})"
    state = groups.selectExpr(
        "*",
        f"{zeros} AS weights",
        "double('inf') AS loss",
        f"{zeros} AS trial",
        "false AS done",
    )
    for _ in range(MAX_ITERATIONS):
        trials = lookup_join(
            train,
            state.filter("NOT done").select(group_col, "trial"),
            [group_col],
            small=can_broadcast,
        )
        steps = _loss_and_derivatives(trials, group_col, n_features).withColumn(
            "step", solve_positive_definite("hessian", "gradient")
        )
        expected_decrease = "aggregate(zip_with(gradient, step, (g, s) -> g * s), 0D, (sum, x) -> sum + x) / 2"
        converged = f"({expected_decrease} <= {_TOLERANCE} * trial_loss OR trial_loss < {_NEGLIGIBLE_LOSS})"
        evaluated = state.join(steps, group_col, "left").selectExpr(
            "*", "(trial_loss <= loss) IS TRUE AS better"
        )
        state = checkpoint(
            evaluated.selectExpr(
                *groups.columns,
                "IF(better, trial, weights) AS weights",
                "IF(better, trial_loss, loss) AS loss",
                "IF(better, zip_with(trial, step, (w, s) -> w - s), zip_with(trial, weights, (t, w) -> (t + w) / 2))"
                " AS trial",
                f"done OR (better AND {converged}) AS done",
            )
        )
        if state.filter("NOT done").isEmpty():
            break
    return state


def _loss_and_derivatives(
    trials: DataFrame, group_col: str, n_features: int
) -> DataFrame:
    """Compute each group's mean loss, gradient and Hessian at the ``trial`` weights."""
    indices = range(n_features)
    scored = trials.withColumn("margin", _margin("trial", n_features)).withColumn(
        "p", sigmoid(col("margin"))
    )

    def hessian_entry(i: int, j: int) -> str:
        return f"sum(p * (1 - p) * x{min(i, j)} * x{max(i, j)}) / count(*) + {_RIDGE * (i == j)}"

    gradient = ", ".join(f"sum((p - label) * x{i}) / count(*)" for i in indices)
    hessian = ", ".join(
        f"array({', '.join(hessian_entry(i, j) for j in indices)})" for i in indices
    )
    return scored.groupBy(group_col).agg(
        avg(logistic_loss(col("margin"), col("label"))).alias("trial_loss"),
        expr(f"array({gradient}) AS gradient"),
        expr(f"array({hessian}) AS hessian"),
    )
