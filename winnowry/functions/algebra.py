"""Math expressions on scalars and small arrays, for statistics and linear models."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import exp, expr, greatest, lit, log1p


def sample_deviation(column: str) -> Column:
    """Compute ``stddev_samp``, returning exactly 0 for constant values.

    Merging partial aggregates can otherwise leave a small floating-point error.
    """
    return expr(f"stddev_samp(`{column}`) * int(min(`{column}`) < max(`{column}`))")


def sigmoid(margin: Column) -> Column:
    return 1 / (1 + exp(-margin))


def _signed_margin(margin: Column, label: Column) -> Column:
    return margin * (2 * label - 1)


def logistic_loss(margin: Column, label: Column) -> Column:
    """Compute ``ln(1 + exp(-y * margin))`` without overflow, mapping a 0/1 label to ``y`` of -1/+1."""
    return greatest(-_signed_margin(margin, label), lit(0.0)) + log1p(
        exp(-F.abs(margin))
    )


def hinge_loss(margin: Column, label: Column) -> Column:
    """Compute ``max(0, 1 - y * margin)``, mapping a 0/1 label to ``y`` of -1/+1."""
    return greatest(1 - _signed_margin(margin, label), lit(0.0))


def solve_positive_definite(matrix: str, vector: str) -> Column:
    """Solve ``matrix @ x = vector`` by Gauss-Jordan elimination. Both arguments are array column names."""
    augmented_sql = f"zip_with({matrix}, {vector}, (equation, value) -> concat(equation, array(value)))"
    elimination_sql = """transform(system, (equation, i) -> IF(i = k, equation,
        zip_with(equation, system[k], (own, pivot) -> own - pivot * equation[k] / system[k][k])))"""
    diagonal_sql = f"aggregate(sequence(0, size({vector}) - 1), {augmented_sql}, (system, k) -> {elimination_sql})"
    return expr(
        f"transform({diagonal_sql}, (equation, i) -> element_at(equation, -1) / equation[i])"
    )
