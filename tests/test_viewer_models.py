"""Tests for audience scores, session clusters, rating predictions and recommendations."""

import json
import random

import numpy as np
import pytest

from tests import learners
from tests.support import (
    append_lines,
    assert_same_rows,
    reference_rows,
    run_reference_query,
)
from winnowry.plans.archive import STYLE_COLLECTIONS, cluster_sessions
from winnowry.plans.audience import audience_propagation, classify_kid_sessions


def write_session_archive(data_dir, records):
    lines = [
        json.dumps({"user": "7", "session": str(index)} | record)
        for index, record in enumerate(records)
    ]
    return append_lines(data_dir, "session_lines", lines)


def reference_propagated_scores(data_dir, passes):
    edges = run_reference_query(data_dir, "engaged_titles").to_pandas()
    labels = edges.groupby("line_id").kid.first().astype(float)
    session_scores = labels.fillna(0.5)
    for _ in range(passes):
        title_scores = edges.line_id.map(session_scores).groupby(edges["item"]).mean()
        session_scores = labels.fillna(
            edges["item"].map(title_scores).groupby(edges.line_id).mean()
        )
    nodes = [
        ("session", str(line_id), not np.isnan(labels[line_id]), score)
        for line_id, score in session_scores.items()
    ]
    nodes += [("title", item, False, score) for item, score in title_scores.items()]
    return [
        dict(zip(["node_type", "node_id", "known", "kid_score"], node))
        for node in nodes
    ]


def test_propagation_matches_reference_implementation(spark, data):
    assert_same_rows(
        audience_propagation(spark, data), reference_propagated_scores(data, 10)
    )


def test_propagation_without_broadcast_joins(spark, data, no_broadcast):
    assert_same_rows(
        audience_propagation(spark, data, passes=3),
        reference_propagated_scores(data, 3),
    )


def test_very_long_session_has_valid_probability(spark, tmp_path):
    cartoons, dramas = (
        {f"{genre}{index}": "0" for index in range(3000)} for genre in "cd"
    )
    records = [{"kid": True, "played": cartoons}, {"kid": False, "played": dramas}]
    records += [
        {"played": cartoons},
        {"played": dramas},
        {"played": {"unseen": "0"}},
        {},
    ]
    predictions = sorted(
        classify_kid_sessions(spark, write_session_archive(tmp_path, records))
        .drop("user_id")
        .collect()
    )
    assert predictions == [
        (3, 3000, 1.0, True),
        (4, 3000, 0.0, False),
        (5, 0, 0.5, False),
    ]


def test_clustering_cost_is_close_to_best_k_means_restart(spark, data):
    records = sorted(
        reference_rows(data, "final_records"), key=lambda row: row["line_id"]
    )
    points = np.log1p(
        [[len(record[name]) for name in STYLE_COLLECTIONS] for record in records]
    )
    line_ids, _, clusters, distances = map(
        np.array, zip(*sorted(cluster_sessions(spark, data).collect()))
    )
    centroids = np.array(
        [points[clusters == cluster].mean(axis=0) for cluster in range(4)]
    )
    centroid_distances = np.linalg.norm(points[:, None] - centroids, axis=2)

    assert list(line_ids) == [record["line_id"] for record in records]
    assert distances == pytest.approx(
        centroid_distances[np.arange(len(points)), clusters]
    )
    assert (centroid_distances.argmin(axis=1) == clusters).mean() >= 0.99
    assert (distances**2).sum() <= 1.1 * learners.best_k_means_cost(points, 4)


@pytest.mark.parametrize("n_styles", [1, 3, 4])
def test_one_cluster_per_style_with_at_most_k_styles(spark, tmp_path, n_styles):
    records = [{"hover": ["1"] * size} for size in [*range(n_styles), *[0] * 50]]
    rows = cluster_sessions(spark, write_session_archive(tmp_path, records)).collect()
    assert {row.cluster for row in rows} == set(range(n_styles))
    assert max(row.distance for row in rows) < 1e-9
