import numpy as np
import pytest

from tests import learners
from tests.learners import column, is_train, to_feature_matrix
from tests.support import append_lines, reference_rows, make_flight, collect_dicts
from winnowry.models.binary import BinaryModels
from winnowry.models.grouped_logistic import fit_by_group
from winnowry.models.scaling import Scaling
from winnowry.models.svm import fit_svm
from winnowry.operators.flights import FLIGHT_FEATURES
from winnowry.plans import delays
from winnowry.plans.flights import standardize_flights
from winnowry.workspace import checkpoint

LINEAR_MODELS = {
    "logistic": (
        delays.delay_logistic_model,
        learners.logistic_objective,
        learners.best_logistic_weights,
    ),
    "svm": (delays.delay_svm_model, learners.svm_objective, learners.best_svm_weights),
}


def features_and_labels(rows):
    rows = sorted(rows, key=lambda row: row["line_id"])
    return to_feature_matrix(rows, FLIGHT_FEATURES), column(rows, "label")


@pytest.fixture(scope="module")
def scaled(data):
    rows = reference_rows(data, "standardize_flights")
    return {
        split: features_and_labels([row for row in rows if row["split"] == split])
        for split in ("train", "test")
    }


@pytest.fixture(scope="module")
def years(data):
    rows = reference_rows(data, "flight_features")
    return {
        year: features_and_labels([row for row in rows if row["year"] == year])
        for year in (2007, 2008)
    }


@pytest.mark.parametrize("name", LINEAR_MODELS)
def test_linear_models_converge_to_minimum_loss(spark, data, scaled, name):
    job, objective, best_weights = LINEAR_MODELS[name]
    x, y = scaled["train"]
    rows = collect_dicts(job(spark, data))
    assert list(column(rows, "feature")) == FLIGHT_FEATURES
    assert set(column(rows, "n_train")) == {len(y)}
    assert column(rows, "loss") == pytest.approx(
        objective(x, y, column(rows, "weight"))
    )
    assert rows[0]["loss"] <= 1.0001 * objective(x, y, best_weights(x, y))


@pytest.mark.parametrize(
    ("n_copies", "label", "strength"),
    [(0, 0, 5), (300, 1, 1), (300, 0, 3), (600, 1, 1)],
)
def test_svm_converges_quickly_with_duplicate_points_on_margin(
    spark, n_copies, label, strength
):
    rng = np.random.default_rng(n_copies)
    x = rng.normal(size=(900, 6))
    y = (rng.logistic(size=900) < strength * x[:, 0] - 1).astype(float)
    x[:n_copies], y[:n_copies] = 1.5 * x[0], label
    x = (x - x.mean(axis=0)) / x.std(axis=0)
    train_df = spark.createDataFrame(
        np.column_stack([x, y]).tolist(), [*FLIGHT_FEATURES, "label"]
    )
    weights = np.array(
        fit_svm(
            checkpoint(train_df), FLIGHT_FEATURES, len(y), penalty=1.0, max_passes=25
        )
    )
    min_loss = learners.svm_objective(x, y, learners.best_svm_weights(x, y))
    assert learners.svm_objective(x, y, weights) <= 1.00001 * min_loss


def test_tree_nodes_are_consistent_with_training_data(spark, data, years):
    def impurity(labels):
        return labels.sum() * (1 - labels.mean())

    x, y = years[2007]
    node_masks = {1: np.ones(len(y), dtype=bool)}
    n_correct = 0
    for node in sorted(delays.delay_tree_model(spark, data).collect()):
        mask = node_masks.pop(node.node_id)
        assert node.node_id < 2048
        assert (node.n_rows, node.n_delayed, node.prediction) == (
            mask.sum(),
            y[mask].sum(),
            y[mask].mean() > 0.5,
        )
        if node.feature is None:
            n_correct += (y[mask] == node.prediction).sum()
            continue
        left_mask = x[:, FLIGHT_FEATURES.index(node.feature)] <= node.threshold
        node_masks |= {
            2 * node.node_id: mask & left_mask,
            2 * node.node_id + 1: mask & ~left_mask,
        }
        assert impurity(y[mask & left_mask]) + impurity(
            y[mask & ~left_mask]
        ) < impurity(y[mask])
    assert not node_masks
    assert (
        n_correct / len(y)
        >= (learners.reference_tree_predictions(x, y, x) == y).mean() - 0.03
    )


def test_saved_model_scores_match_retrained_model_reports(
    spark, data, scaled, years, tmp_path, capsys
):
    scores = sorted(
        collect_dicts(delays.score_departures(spark, data, f"{tmp_path}/models")),
        key=lambda row: row["line_id"],
    )
    saved_models, (x, y) = (
        BinaryModels.load(spark, f"{tmp_path}/models"),
        scaled["test"],
    )
    for name in LINEAR_MODELS:
        assert column(scores, f"{name}_margin") == pytest.approx(
            x @ saved_models.weights[name]
        )
        assert list(column(scores, f"{name}_prediction")) == list(
            x @ saved_models.weights[name] > 0
        )
    reference_pred = learners.reference_tree_predictions(*years[2007], years[2008][0])
    assert (column(scores, "tree_prediction") == y).mean() == pytest.approx(
        (reference_pred == y).mean(), abs=0.04
    )

    reports = delays.predict_delays(spark, data).collect()
    assert capsys.readouterr().out.splitlines() == [
        f"{row.model}: {row.report}" for row in reports
    ]
    assert {row.model for row in reports} == {"logistic", "svm", "decision_tree"}
    for row in reports:
        y_pred = column(scores, delays.PREDICTION_COLUMNS[row.model])
        assert (row.n_train, row.n_test, row.n_delayed) == (
            len(scaled["train"][1]),
            len(y),
            y.sum(),
        )
        assert (row.tp, row.fp, row.accuracy) == (
            y_pred @ y,
            y_pred @ (1 - y),
            (y_pred == y).mean(),
        )


def test_tuning_accuracy_matches_reference_tree_at_each_depth(spark, large_data):
    rows = collect_dicts(delays.flight_features(spark, large_data))
    train, validation = (
        features_and_labels(
            [
                row
                for row in rows
                if row["year"] == 2007 and is_train(row["line_id"]) == in_train
            ]
        )
        for in_train in (True, False)
    )
    test = features_and_labels([row for row in rows if row["year"] == 2008])
    results = sorted(delays.tune_delay_tree(spark, large_data).collect())
    assert [row.max_depth for row in results] == [2, 4, 6, 8, 10]
    assert [row for row in results if row.chosen] == [
        max(results, key=lambda row: row.valid_accuracy)
    ]
    for row in results:
        assert (row.n_fit, row.n_valid) == (len(train[1]), len(validation[1]))
        assert row.baseline_accuracy == (test[1] == (train[1].mean() > 0.5)).mean()
        for accuracy, (x, y) in (
            (row.valid_accuracy, validation),
            (row.test_accuracy, test),
        ):
            assert accuracy == pytest.approx(
                (
                    learners.reference_tree_predictions(*train, x, row.max_depth) == y
                ).mean(),
                abs=0.02,
            )


@pytest.mark.parametrize("delays_in_2007", [[30], [0, 0, 0], [30, 30]])
def test_handles_single_class_and_constant_features(spark, tmp_path, delays_in_2007):
    lines = [
        *(make_flight(delay=delay) for delay in delays_in_2007),
        make_flight("2008,3,4", delay=20),
    ]
    (row,) = delays.score_departures(
        spark, append_lines(tmp_path, "flight_lines", lines)
    ).collect()
    assert row[1:] == (1.0, 0.0, 0.0, 0.0, 0.0, float(delays_in_2007[0] > 0))


def test_handles_linearly_separable_training_data(spark, tmp_path):
    lines = [make_flight(time=100 * hour, delay=2 * hour) for hour in range(16)]
    data_dir = append_lines(tmp_path, "flight_lines", lines)
    logistic_rows = collect_dicts(delays.delay_logistic_model(spark, data_dir))
    assert logistic_rows[0]["loss"] < 0.01
    assert [row["feature"] for row in logistic_rows if row["weight"]] == ["hour"]
    x, y = features_and_labels(reference_rows(data_dir, "standardize_flights"))
    min_loss = learners.svm_objective(x, y, learners.best_svm_weights(x, y))
    assert delays.delay_svm_model(spark, data_dir).first().loss <= 1.001 * min_loss


def test_handles_missing_training_year(spark, tmp_path):
    data_dir = append_lines(tmp_path, "flight_lines", [make_flight("2008,3,4")])
    assert standardize_flights(spark, data_dir).collect() == [(1, "test", *[0.0] * 7)]
    assert (
        delays.score_departures(spark, data_dir).collect()
        == delays.predict_delays(spark, data_dir).collect()
        == []
    )


@pytest.mark.parametrize("broadcast", [True, False])
def test_fits_optimal_model_per_group(spark, request, broadcast):
    if not broadcast:
        request.getfixturevalue("no_broadcast")
    rng, groups = np.random.default_rng(1), {}
    group_specs = [
        ("hub", 3000, 0.3),
        ("steep", 200, 2),
        ("flat", 100, 1),
        ("twin", 100, 1),
        ("few", 30, 1),
    ]
    for name, n_rows, strength in group_specs:
        x = rng.normal(size=(n_rows, 3))
        x[:, 2] = {"flat": 0.1, "twin": x[:, 1]}.get(name, x[:, 2])
        groups[name] = x * 50 + 7, (
            rng.logistic(size=n_rows) < strength * x[:, 0]
        ).astype(float)
    rows = [
        (
            name,
            line_id,
            "test" if name == "hub" and line_id < 500 else "train",
            label,
            *features,
        )
        for name, (x, y) in groups.items()
        for line_id, (features, label) in enumerate(zip(x.tolist(), y.tolist()))
    ]
    examples_df = spark.createDataFrame(
        rows, ["name", "line_id", "split", "label", "a", "b", "c"]
    )

    models = {
        row.name: row
        for row in fit_by_group(examples_df, "name", ["a", "b", "c"], 20).collect()
    }
    assert models.keys() == groups.keys() - {"few"}
    assert (
        models["flat"].weights[2],
        models["flat"].n_test,
        models["flat"].accuracy,
    ) == (0, 0, None)
    for name, model in models.items():
        (x, y), n_test = groups[name], model.n_test
        stddevs = x[n_test:].std(axis=0, ddof=1)
        z = (x - x[n_test:].mean(axis=0)) / np.where(stddevs > 1e-9, stddevs, np.inf)
        train = z[n_test:], y[n_test:]
        assert model.loss == pytest.approx(
            learners.logistic_objective(*train, model.weights)
        )
        assert model.loss <= 1.0001 * learners.logistic_objective(
            *train, learners.best_logistic_weights(*train)
        )
        if n_test:
            assert model.accuracy == pytest.approx(
                ((z @ model.weights > 0) == y)[:n_test].mean()
            )


def test_per_origin_model_matches_reference_for_hub_airport(spark, data, scaled):
    (hub_model,) = (
        delays.delay_models_by_origin(spark, data).filter("origin = 'ORD'").collect()
    )
    assert (hub_model.n_train, hub_model.n_test) == (
        len(scaled["train"][1]),
        len(scaled["test"][1]),
    )
    assert hub_model.weights == pytest.approx(
        learners.best_logistic_weights(*scaled["train"]), abs=0.01
    )


def test_threshold_curve_reports_confusion_counts_per_threshold(spark, data, scaled):
    x, y = scaled["test"]
    probabilities = 1 / (
        1
        + np.exp(
            -x
            @ column(collect_dicts(delays.delay_logistic_model(spark, data)), "weight")
        )
    )
    curve = sorted(delays.delay_threshold_curve(spark, data).collect())
    assert [row.threshold for row in curve] == [step / 20 for step in range(1, 20)]
    for row in curve:
        y_pred = probabilities > row.threshold
        assert (row.tp, row.fp, row.fn, row.tn) == (
            y_pred @ y,
            y_pred @ (1 - y),
            ~y_pred @ y,
            ~y_pred @ (1 - y),
        )


def test_constant_feature_scales_to_zero_regardless_of_partitioning(spark):
    features = [f"x{tenths}" for tenths in range(1, 30)]
    df = spark.range(47, numPartitions=13).selectExpr(
        *(f"0 * id + {name[1:]} / 10 AS {name}" for name in features)
    )
    assert Scaling.fit(df, features).standardize(df).distinct().collect() == [
        (0.0,) * len(features)
    ]
