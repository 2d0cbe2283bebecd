"""Single-node reference implementations used as baselines for the distributed ML algorithms."""

import hashlib

import numpy as np


def is_train(line_id):
    return int(hashlib.md5(f"13:{line_id}".encode()).hexdigest()[:8], 16) % 100 < 60


def to_feature_matrix(rows, columns):
    return np.array([[row[name] for name in columns] for row in rows], dtype=float)


def column(rows, name):
    return np.array([row[name] for row in rows])


def naive_bayes(x, y, x_test):
    classes = sorted(set(y))
    scores = []
    for label in classes:
        smoothed_counts = x[y == label].sum(axis=0) + 1
        scores.append(
            np.log((y == label).sum() + 1)
            + x_test @ np.log(smoothed_counts / smoothed_counts.sum())
        )
    return np.array(classes)[np.argmax(scores, axis=0)]


def reference_tree_predictions(x, y, x_test, max_depth=10):
    """Fit a Gini decision tree with exhaustive split search and return its predictions for ``x_test``."""
    classes, class_indices = np.unique(y, return_inverse=True)
    one_hot = np.eye(len(classes))[class_indices]
    class_counts = one_hot.sum(axis=0)
    best_purity, best_split = (class_counts**2).sum() / len(y) + 1e-9, None
    for feature in range(x.shape[1] if max_depth else 0):
        order = np.argsort(x[:, feature])
        values, left_counts = x[order, feature], one_hot[order].cumsum(axis=0)[:-1]
        purity = sum(
            (counts**2).sum(axis=1) / counts.sum(axis=1)
            for counts in (left_counts, class_counts - left_counts)
        )
        purity = np.where(values[:-1] < values[1:], purity, 0)
        if len(purity) and purity.max() > best_purity:
            best_purity, best_split = purity.max(), (
                feature,
                values[purity.argmax() : purity.argmax() + 2].mean(),
            )
    predictions = np.full(len(x_test), classes[class_counts.argmax()], dtype=y.dtype)
    if best_split:
        left_mask, test_left_mask = (
            rows[:, best_split[0]] <= best_split[1] for rows in (x, x_test)
        )
        for mask, test_mask in (
            (left_mask, test_left_mask),
            (~left_mask, ~test_left_mask),
        ):
            predictions[test_mask] = reference_tree_predictions(
                x[mask], y[mask], x_test[test_mask], max_depth - 1
            )
    return predictions


def logistic_objective(x, y, weights):
    return np.logaddexp(0, -(2 * y - 1) * (x @ weights)).mean()


def best_logistic_weights(x, y):
    weights = np.zeros(x.shape[1])
    for _ in range(3000):
        weights -= x.T @ (1 / (1 + np.exp(-x @ weights)) - y) / len(y)
    return weights


def svm_objective(x, y, weights):
    return np.maximum(0, 1 - (2 * y - 1) * (x @ weights)).mean() + weights @ weights / 2


def best_svm_weights(x, y):
    signed_x = x * (2 * y - 1)[:, None]
    weights = np.zeros(x.shape[1])
    for step in range(1, 3000):
        weights -= (
            weights - signed_x[signed_x @ weights < 1].sum(axis=0) / len(y)
        ) / step
    return weights


def best_k_means_cost(points, k, n_init=10):
    rng = np.random.default_rng(1)
    unique_points = np.unique(points, axis=0)
    costs = []
    for _ in range(n_init):
        centroids = rng.choice(unique_points, k, replace=False)
        for _ in range(100):
            distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
            assignments = distances.argmin(axis=1)
            centroids = np.array(
                [
                    points[assignments == cluster].mean(axis=0)
                    for cluster in np.unique(assignments)
                ]
            )
        costs.append(distances.min(axis=1).sum())
    return min(costs)
