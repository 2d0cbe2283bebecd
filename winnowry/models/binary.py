"""Three binary classifiers trained on the same data: logistic regression, a linear SVM and a decision tree.

The linear models have no intercept and use standardized features; the tree uses the raw features. A trained
linear model is represented only by its weights and is scored with a plain column expression.
"""

import operator
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.ml.classification import (
    DecisionTreeClassificationModel,
    LogisticRegression,
)
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, explode, expr, lit, map_from_arrays

from winnowry.functions.algebra import hinge_loss, logistic_loss
from winnowry.models.scaling import Scaling
from winnowry.models.svm import fit_svm
from winnowry.models.training import labelled_vectors, train_concurrently
from winnowry.models.trees import Tree, fit_tree
from winnowry.workspace import create_small_dataframe

MAX_ITERATIONS = 100

# Prediction column name for each model.
PREDICTION_COLUMNS = {
    "logistic": "logistic_prediction",
    "svm": "svm_prediction",
    "decision_tree": "tree_prediction",
}

_LOSS_FUNCTIONS = {"logistic": logistic_loss, "svm": hinge_loss}
_L2_PENALTIES = {"logistic": 0.0, "svm": 1.0}

_PARAMETER_SCHEMA = (
    "n_train BIGINT, features ARRAY<STRING>, means ARRAY<DOUBLE>, deviations ARRAY<DOUBLE>, "
    "weights MAP<STRING, ARRAY<DOUBLE>>, has_tree BOOLEAN"
)


def _fit_logistic(
    train: DataFrame, features: Sequence[str], n_rows: int
) -> list[float]:
    estimator = LogisticRegression(
        regParam=_L2_PENALTIES["logistic"],
        maxIter=MAX_ITERATIONS,
        fitIntercept=False,
        standardization=False,
    )
    return (
        estimator.fit(labelled_vectors(train, features, "label", 2, n_rows))
        .coefficients.toArray()
        .tolist()
    )


@dataclass(frozen=True)
class BinaryModels:
    """Trained binary classifiers and the feature scaling fitted on their training data."""

    n_train: int
    scaling: Scaling
    weights: dict[str, list[float]]
    tree: Tree | None

    @classmethod
    def fit(
        cls,
        train: DataFrame,
        features: Sequence[str],
        model_names: Sequence[str] = tuple(PREDICTION_COLUMNS),
    ) -> "BinaryModels | None":
        """Fit the scaling and the named models, or return None if ``train`` is empty.

        ``train`` should be materialized and have a ``label`` of 0 or 1.
        """
        n_train = train.count()
        if n_train == 0:
            return None
        scaling = Scaling.fit(train, features)
        scaled = scaling.standardize(train)
        trainers = {
            "logistic": lambda: _fit_logistic(scaled, features, n_train),
            "svm": lambda: fit_svm(
                scaled, features, n_train, _L2_PENALTIES["svm"], MAX_ITERATIONS
            ),
            "decision_tree": lambda: fit_tree(train, features, "label", 2, n_train),
        }
        models = dict(
            zip(
                model_names,
                train_concurrently(
                    train.sparkSession, [trainers[name] for name in model_names]
                ),
            )
        )
        tree = models.pop("decision_tree", None)
        return cls(n_train, scaling, models, tree)

    def save(self, spark: SparkSession, path: str) -> None:
        """Overwrite the models under ``path``. The parameters are written last because ``load`` reads them first."""
        if self.tree:
            self.tree.model.write().overwrite().save(f"{path}/decision_tree")
        scaling = self.scaling
        row = (
            self.n_train,
            scaling.features,
            scaling.means,
            scaling.deviations,
            self.weights,
            bool(self.tree),
        )
        create_small_dataframe(spark, [row], _PARAMETER_SCHEMA).write.json(
            f"{path}/parameters", mode="overwrite"
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "BinaryModels":
        (params,) = spark.read.json(
            f"{path}/parameters", _PARAMETER_SCHEMA, mode="FAILFAST"
        ).collect()
        tree = None
        if params.has_tree:
            tree = Tree(
                params.features,
                DecisionTreeClassificationModel.load(f"{path}/decision_tree"),
            )
        return cls(
            params.n_train,
            Scaling(params.features, params.means, params.deviations),
            params.weights,
            tree,
        )

    def margin(self, model_name: str) -> Column:
        """Return a linear model's margin: the dot product of its weights and the feature z-scores."""
        terms = zip(self.scaling.z_scores().values(), self.weights[model_name])
        return reduce(operator.add, (z_score * weight for z_score, weight in terms))

    def score(self, df: DataFrame) -> DataFrame:
        """Add each model's prediction, and ``<name>_margin`` for linear models, to a batch or streaming DataFrame."""
        df = df.withColumns(
            {f"{name}_margin": self.margin(name) for name in self.weights}
        )
        df = df.withColumns(
            {
                PREDICTION_COLUMNS[name]: expr(f"double({name}_margin > 0)")
                for name in self.weights
            }
        )
        return self.tree.predict(df) if self.tree else df

    def weight_table(self, model_name: str, train: DataFrame) -> DataFrame:
        """Return a linear model's weight for each feature, with its regularized loss on the training data."""
        weights = self.weights[model_name]
        penalty = _L2_PENALTIES[model_name] * sum(weight**2 for weight in weights) / 2
        metrics = train.withColumn("margin", self.margin(model_name)).agg(
            (
                avg(_LOSS_FUNCTIONS[model_name](col("margin"), col("label"))) + penalty
            ).alias("loss"),
            count("*").alias("n_train"),
        )
        weights_by_feature = map_from_arrays(
            lit(list(self.scaling.features)), lit(weights)
        )
        return metrics.select(
            explode(weights_by_feature).alias("feature", "weight"), "loss", "n_train"
        )
