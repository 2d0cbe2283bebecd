"""Tests for the flower and passenger classifiers and the evaluation metrics."""

import pytest

from tests import learners
from tests.learners import column, is_train, to_feature_matrix
from tests.support import append_rows, assert_same_rows, reference_rows, collect_dicts
from winnowry import catalog
from winnowry.models.bayes import fit_naive_bayes
from winnowry.operators.metrics import with_binary_metrics
from winnowry.operators.passengers import PASSENGER_FEATURES
from winnowry.plans.flowers import (
    FLOWER_FEATURES,
    classify_species,
    species_bayes_model,
    species_predictions,
)
from winnowry.plans.passengers import (
    classify_survival,
    cross_validate_survival,
    survival_predictions,
)

TRAIN_IDS = [line_id for line_id in range(100) if is_train(line_id)]
TEST_IDS = [line_id for line_id in range(100) if not is_train(line_id)]


def assert_classifier_results(
    examples, feature_cols, label_col, predictions_df, report_df
):
    examples = sorted(examples, key=lambda row: row["line_id"])
    train, test = (
        [row for row in examples if is_train(row["line_id"]) == in_train]
        for in_train in (True, False)
    )
    model_inputs = (
        to_feature_matrix(train, feature_cols),
        column(train, label_col),
        to_feature_matrix(test, feature_cols),
    )
    y_true = column(test, label_col)
    line_ids, labels, bayes_pred, tree_pred = map(
        list, zip(*sorted(predictions_df.collect()))
    )

    assert (line_ids, labels) == (list(column(test, "line_id")), list(y_true))
    assert bayes_pred == list(learners.naive_bayes(*model_inputs))
    assert (y_true == tree_pred).mean() == pytest.approx(
        (y_true == learners.reference_tree_predictions(*model_inputs)).mean(), abs=0.03
    )
    assert sorted(report_df.collect()) == [
        (
            model,
            len(train),
            len(test),
            (y_true == y_pred).sum(),
            (y_true == y_pred).mean(),
        )
        for model, y_pred in (("decision_tree", tree_pred), ("naive_bayes", bayes_pred))
    ]


def test_species_classifiers_match_reference(spark, data):
    flowers = reference_rows(data, "load_flowers")
    report_df = classify_species(spark, data)
    assert_classifier_results(
        flowers, FLOWER_FEATURES, "species", species_predictions(spark, data), report_df
    )


def test_survival_classifiers_match_reference(spark, data, tmp_path):
    passengers = reference_rows(data, "passenger_features")
    valid_rows = [
        row for row in passengers if min(row[name] for name in PASSENGER_FEATURES) >= 0
    ]
    report_df = classify_survival(spark, data, f"{tmp_path}/bad")
    assert_classifier_results(
        valid_rows,
        PASSENGER_FEATURES,
        "label",
        survival_predictions(spark, data),
        report_df,
    )
    rejected_df = spark.read.parquet(f"{tmp_path}/bad").filter(
        "reason = 'negative_feature'"
    )
    assert rejected_df.count() == len(passengers) - len(valid_rows) > 0


def test_single_training_row_determines_predicted_species(spark, tmp_path):
    data_dir = append_rows(
        tmp_path,
        "flower_lines",
        [(TRAIN_IDS[0], "1,1,1,1,z"), (TEST_IDS[0], "2,0,2,2,a")],
    )
    assert species_predictions(spark, data_dir).collect() == [
        (TEST_IDS[0], "a", "z", "z")
    ]


def test_ties_are_broken_by_label_sort_order(spark, tmp_path):
    lines = [
        (TRAIN_IDS[0], "1,1,1,1,b"),
        (TRAIN_IDS[1], "1,1,1,1,B"),
        (TEST_IDS[0], "2,0,2,2,b"),
    ]
    assert species_predictions(
        spark, append_rows(tmp_path, "flower_lines", lines)
    ).first()[2:] == ("B", "B")


def test_handles_empty_train_or_test_split(spark, tmp_path):
    train_only_dir = append_rows(
        tmp_path / "train", "flower_lines", [(TRAIN_IDS[0], "1,1,1,1,a")]
    )
    assert [row[1:] for row in classify_species(spark, train_only_dir).collect()] == [
        (1, 0, 0, None)
    ] * 2
    test_only_dir = append_rows(
        tmp_path / "test", "flower_lines", [(TEST_IDS[0], "1,1,1,1,a")]
    )
    assert classify_species(spark, test_only_dir).collect() == []


@pytest.mark.parametrize("n_rows", [1, 4])
def test_cross_validation_with_empty_folds_and_classes(spark, tmp_path, n_rows):
    lines = [
        (line_id, f"{min(line_id, 1)},3,A,male,{20 + line_id},0,0,T,1,,S")
        for line_id in range(n_rows)
    ]
    data_dir = append_rows(tmp_path, "passenger_lines", lines)
    assert_same_rows(
        cross_validate_survival(spark, data_dir),
        reference_rows(data_dir, "cross_validate_survival"),
    )


def test_binary_metrics_from_known_counts(spark):
    counts = [(61518, 136688, 103206, 33918), (0, 1, 0, 7), (0, 0, 3, 3)]
    counts_df = spark.createDataFrame(counts, ["tp", "tn", "fp", "fn"])
    known, never_positive, always_wrong = collect_dicts(with_binary_metrics(counts_df))
    metrics = [known[name] for name in ("precision", "recall", "f1", "accuracy")]
    assert metrics == pytest.approx([0.373461, 0.644600, 0.472924, 0.591077], abs=1e-6)
    assert (
        known["report"] == "precision = 0.37, recall = 0.64, F1 = 0.47, accuracy = 0.59"
    )
    assert (
        never_positive["report"]
        == "precision = null, recall = 0.00, F1 = null, accuracy = 0.13"
    )
    assert always_wrong["f1"] is None


@pytest.mark.parametrize(
    "name", ["model_accuracy", "confusion_matrix", "binary_metrics"]
)
def test_metrics_skip_nulls_and_nans(spark, tmp_path, name):
    values = [0.0, -0.0, 1.0, 2.0, None, float("nan")]
    rows = [
        (1, model, prediction, label)
        for model in ("a", "A", None)
        for prediction in values
        for label in values
    ]
    data_dir = append_rows(
        tmp_path, "prediction_log", [*rows, (2, "unlabelled", 1.0, None)]
    )
    assert_same_rows(
        catalog.discover_jobs()[name](spark, data_dir), reference_rows(data_dir, name)
    )


def test_naive_bayes_supports_high_cardinality_labels(spark, tmp_path):
    line_ids = [line_id for line_id in range(30_000) if is_train(line_id)][:12_000]
    data_dir = append_rows(
        tmp_path,
        "flower_lines",
        [(line_id, f"1,2,3,{line_id},s{line_id}") for line_id in line_ids],
    )
    assert species_bayes_model(spark, data_dir).count() == 48_000


def test_predictions_are_independent_of_class_block_size(spark):
    df = spark.range(60).selectExpr(
        "id", "string(id % 11) AS kind", "double(id % 11) AS x", "double(id % 7) AS y"
    )
    model = fit_naive_bayes(df, ["x", "y"], "kind")
    assert_same_rows(
        model.predict(df, classes_per_block=3), collect_dicts(model.predict(df))
    )
