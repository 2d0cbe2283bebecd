"""Gini decision trees on continuous features: training, rule extraction and depth selection."""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

from pyspark.ml.classification import (
    DecisionTreeClassificationModel,
    DecisionTreeClassifier,
)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from winnowry.models.training import feature_vector, labelled_vectors
from winnowry.operators.splits import DEFAULT_SEED
from winnowry.workspace import new_scratch_path, create_small_dataframe

MAX_DEPTH = 10
MAX_BINS = 100

# Set above floating-point noise so that every split actually reduces impurity.
_MIN_GAIN = 1e-12

_DEPTH_REPORT_SCHEMA = (
    "max_depth INT, n_fit BIGINT, n_valid BIGINT, valid_accuracy DOUBLE, test_accuracy DOUBLE, "
    "baseline_accuracy DOUBLE, chosen BOOLEAN"
)


class Node(NamedTuple):
    """A tree node. Node ``i`` routes rows with ``feature <= threshold`` to node ``2i`` and the rest to ``2i + 1``."""

    node_id: int
    feature: str | None
    threshold: float | None
    class_counts: list[int]

    @property
    def prediction(self) -> float:
        """The majority class of the node's training rows, with ties broken by the smallest class index."""
        return float(self.class_counts.index(max(self.class_counts)))


class Tree(NamedTuple):
    """A fitted decision tree and its feature names."""

    features: Sequence[str]
    model: DecisionTreeClassificationModel

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``tree_prediction`` and ``leaf``, the left-to-right index of the row's leaf."""
        return self.model.transform(
            df.withColumn("features", feature_vector(self.features))
        ).drop("features")

    def nodes(self, spark: SparkSession) -> list[Node]:
        """Return all nodes in preorder. PySpark only exposes the tree structure through the saved model data."""
        path = new_scratch_path(spark)
        self.model.save(path)
        saved_nodes = {
            row.id: row for row in spark.read.parquet(f"{path}/data").collect()
        }

        def walk(saved_id: int, node_id: int) -> Iterator[Node]:
            row = saved_nodes[saved_id]
            counts = [int(count) for count in row.impurityStats]
            if row.leftChild < 0:
                yield Node(node_id, None, None, counts)
                return
            yield Node(
                node_id,
                self.features[row.split.featureIndex],
                row.split.leftCategoriesOrThreshold[0],
                counts,
            )
            yield from walk(row.leftChild, 2 * node_id)
            yield from walk(row.rightChild, 2 * node_id + 1)

        return list(walk(0, 1))


def fit_tree(
    train: DataFrame,
    features: Sequence[str],
    label: str,
    n_classes: int,
    n_rows: int,
    max_depth: int = MAX_DEPTH,
    max_bins: int = MAX_BINS,
) -> Tree:
    """Fit a tree on ``n_rows`` materialized rows (at least one) whose ``label`` is a zero-based class index."""
    estimator = DecisionTreeClassifier(
        predictionCol="tree_prediction",
        leafCol="leaf",
        rawPredictionCol="",
        probabilityCol="",
        impurity="gini",
        maxDepth=max_depth,
        maxBins=max_bins,
        minInfoGain=_MIN_GAIN,
        seed=DEFAULT_SEED,
    )
    return Tree(
        features,
        estimator.fit(labelled_vectors(train, features, label, n_classes, n_rows)),
    )


def compare_depths(
    train: DataFrame,
    validation: DataFrame,
    test: DataFrame,
    features: Sequence[str],
    depths: Sequence[int],
) -> DataFrame:
    """Report the accuracy of a binary classification tree at each maximum depth, with a majority-class baseline.

    A shallower greedy tree is a truncation of the deepest one, so only one tree is fitted. The held-out rows
    are counted once per leaf and label, and each depth is evaluated from those few thousand counts.
    """
    spark, n_fit = train.sparkSession, train.count()
    if n_fit == 0:
        return create_small_dataframe(spark, [], _DEPTH_REPORT_SCHEMA)
    tree = fit_tree(train, features, "label", 2, n_fit, max(depths))
    nodes = {node.node_id: node for node in tree.nodes(spark)}
    leaf_ids = [node.node_id for node in nodes.values() if node.feature is None]
    held_out = validation.withColumn("is_test", lit(False)).unionByName(
        test.withColumn("is_test", lit(True))
    )
    leaf_counts = (
        tree.predict(held_out)
        .groupBy("is_test", "leaf", "label")
        .agg(F.count("*").alias("n"))
        .collect()
    )

    def predict_at_depth(leaf: float, depth: int) -> float:
        leaf_id = leaf_ids[int(leaf)]
        levels_to_prune = max(leaf_id.bit_length() - 1 - depth, 0)
        return nodes[leaf_id >> levels_to_prune].prediction

    def accuracy(is_test: bool, depth: int) -> float | None:
        split_counts = [row for row in leaf_counts if row.is_test == is_test]
        n_correct = sum(
            row.n
            for row in split_counts
            if predict_at_depth(row.leaf, depth) == row.label
        )
        return n_correct / sum(row.n for row in split_counts) if split_counts else None

    n_valid = sum(row.n for row in leaf_counts if not row.is_test)
    best_depth = max(sorted(depths), key=lambda depth: accuracy(False, depth) or 0.0)
    report_rows = [
        (
            depth,
            n_fit,
            n_valid,
            accuracy(False, depth),
            accuracy(True, depth),
            accuracy(True, 0),
            depth == best_depth,
        )
        for depth in depths
    ]
    return create_small_dataframe(spark, report_rows, _DEPTH_REPORT_SCHEMA)
