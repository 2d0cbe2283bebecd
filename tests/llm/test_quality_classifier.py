import math
from collections import Counter

import numpy as np
import pytest

from tests.llm.corpus import (
    documents,
    edge_case_rows,
    generate_text,
    collect_row_counts,
    with_conflicting_columns,
)
from winnowry.llm.jobs import (
    CLEAN_PROSE,
    JUNK,
    TOXIC,
    labels_to_grades,
    read_corpus_table,
)
from winnowry.llm.ordinal import SparseRows, fit_ordinal
from winnowry.llm.quality_classifier import (
    TrainingConfig,
    fit_quality_classifier,
    predict_quality_grades,
)

RATINGS_SCHEMA = "doc_id BIGINT, grade DOUBLE"


def test_fit_ordinal_recovers_weights_and_thresholds():
    rng = np.random.default_rng(0)
    weights = np.array([2, -1, 0.5])
    thresholds = np.array([-2, -0.5, 0, 1.5])
    dense = rng.standard_normal((30_000, 3))
    grades = 1.0 + thresholds.searchsorted(
        dense @ weights + rng.logistic(size=len(dense))
    )
    features = SparseRows(*np.nonzero(dense), dense.ravel(), len(dense))
    model = fit_ordinal(features, grades, 3, penalty=0.01, max_steps=100)
    assert model.weights == pytest.approx(weights, abs=0.05)
    assert model.thresholds == pytest.approx(thresholds, abs=0.05)

    tail_probs = model.tails(features)
    assert (np.diff(tail_probs) <= 0).all()
    assert tail_probs.mean(0) == pytest.approx(
        [np.mean(grades >= grade) for grade in range(1, 7)], abs=0.005
    )
    assert model.expected_grades(tail_probs).mean() == pytest.approx(
        grades.mean(), abs=0.01
    )


def test_predicts_grades_of_held_out_documents(spark, large_data):
    docs = read_corpus_table(spark, large_data)
    ratings = labels_to_grades(read_corpus_table(spark, large_data, "labels"))
    model = fit_quality_classifier(docs, ratings.filter("doc_id % 4 > 0"))
    held_out_df = predict_quality_grades(docs, model, CLEAN_PROSE).join(
        ratings.filter("doc_id % 4 = 0"), "doc_id"
    )
    by_grade = held_out_df.selectExpr(
        "grade", "expected_grade", "int(kept) AS kept"
    ).groupBy("grade")
    mean_grades, keep_rates = zip(
        *(row[1:] for row in sorted(by_grade.avg("expected_grade", "kept").collect()))
    )
    assert mean_grades == pytest.approx([TOXIC, JUNK, CLEAN_PROSE], abs=0.3)
    assert (
        keep_rates[JUNK] < 0.05
        and keep_rates[TOXIC] < 0.03
        and keep_rates[CLEAN_PROSE] > 0.97
    )


def test_toxic_text_gets_lowest_grade_regardless_of_quality(spark):
    grades = {
        (1, 1): TOXIC,
        (0, 1): TOXIC,
        (None, 1): TOXIC,
        (0, 0): JUNK,
        (1, 0): CLEAN_PROSE,
    }
    grades |= {(None, 0): None, (0, None): None, (1, None): None}
    rows = [(doc_id, *label_values) for doc_id, label_values in enumerate(grades)]
    labels = spark.createDataFrame(rows, "doc_id BIGINT, quality INT, toxic INT")
    assert collect_row_counts(labels_to_grades(labels)) == Counter(
        enumerate(grades.values())
    )


def test_handles_edge_case_documents_and_ratings(spark):
    rows = [
        (i, f"{['spam', 'plain', 'superb'][i % 3]} {generate_text(i, 5)}")
        for i in range(120)
    ]
    docs = with_conflicting_columns(documents(spark, rows + edge_case_rows()))
    ratings = [(i, 10.0 * (i % 3)) for i in range(90)]
    ratings += [
        (0, 0.0),
        (0, 77.0),
        (None, 5.0),
        (1, None),
        (91, math.nan),
        (555, 99.0),
        (9001, 0.0),
        (9007, 10.0),
    ]
    model = fit_quality_classifier(
        docs,
        with_conflicting_columns(spark.createDataFrame(ratings, RATINGS_SCHEMA)),
        TrainingConfig(hash_bits=14),
    )
    assert model.grades.tolist() == [0, 10, 20]

    predictions = predict_quality_grades(docs, model, min_grade=15).collect()
    assert Counter(row.doc_id for row in predictions) == Counter(
        doc_id for doc_id, _ in rows + edge_case_rows()
    )
    assert all(
        0 <= row.expected_grade <= 20 and 0 <= row.tail_probability <= 1
        for row in predictions
    )
    assert {row.doc_id for row in predictions if row.kept} & set(range(120)) == set(
        range(2, 120, 3)
    )


def test_single_class_and_empty_training_data(spark):
    docs = documents(spark, [(1, "a"), (2, "b")])
    ratings = spark.createDataFrame([(1, 3.0), (2, 4.0)], RATINGS_SCHEMA)
    model = fit_quality_classifier(docs, ratings, TrainingConfig(max_rows=1))
    (grade,) = model.grades
    assert set(collect_row_counts(predict_quality_grades(docs, model, 5))) == {
        (1, grade, 0, False),
        (2, grade, 0, False),
    }
    assert predict_quality_grades(documents(spark, []), model, 5).collect() == []
    assert fit_quality_classifier(documents(spark, []), ratings) is None
    assert set(collect_row_counts(predict_quality_grades(docs, None, 5))) == {
        (1, None, None, True),
        (2, None, None, True),
    }
