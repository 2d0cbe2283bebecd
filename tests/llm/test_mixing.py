from collections import Counter, defaultdict

import pytest

from tests.llm.corpus import (
    documents,
    edge_case_rows,
    generate_text,
    collect_row_counts,
    with_conflicting_columns,
    words,
)
from winnowry.llm.mixing import MixConfig, allocate_targets, mix_documents, plan_mix

RECIPE = MixConfig((5, 2, 1), budget=1.5, max_epochs=2)
SOURCES = ("web", "web", "web", "Zines", "books", "", "éditions", None)
ROWS = [*((i, generate_text(i, 1 + i % 90)) for i in range(400)), *edge_case_rows()]


@pytest.mark.parametrize(
    "budget, expected",
    [
        (0.008, [5, 2, 1, 0, 0]),
        # The first source is capped immediately; the second only after receiving its share of the excess.
        (0.5, [20, 200, 280, 0, 0]),
        (9, [20, 200, 1600, 0, 0]),
        (0, [0, 0, 0, 0, 0]),
    ],
)
def test_redistributes_excess_until_no_source_exceeds_cap(spark, budget, expected):
    rows = [(0, 10, 5.0), (1, 100, 2.0), (2, 800, 1.0), (3, 0, 5.0), (4, 90, 0.0)]
    sources_df = (
        spark.createDataFrame(rows, "place INT, source_size BIGINT, weight DOUBLE")
        .coalesce(1)
        .cache()
    )
    assert [
        row.target for row in sorted(allocate_targets(sources_df, budget, 2).collect())
    ] == pytest.approx(expected)
    sources_df.unpersist()


def test_sources_meet_targets_with_whole_documents(spark, tiny_slices, no_broadcast):
    plan = plan_mix(
        with_conflicting_columns(documents(spark, ROWS, SOURCES)), RECIPE
    ).collect()
    assert Counter((row.doc_id, row.size) for row in plan) == Counter(
        (doc_id, len(words(text))) for doc_id, text in ROWS
    )
    by_source = defaultdict(list)
    for row in plan:
        by_source[row.source].append(row)

    weights = {"": 5, "Zines": 2, "books": 1, "web": 5, "éditions": 2, None: 1}
    words_per_weight = max(
        rows[0].target / weights[source] for source, rows in by_source.items()
    )
    assert sum(rows[0].target for rows in by_source.values()) == pytest.approx(
        1.5 * sum(row.size for row in plan)
    )
    for source, rows in by_source.items():
        size = sum(row.size for row in rows)
        target = rows[0].target
        assert rows[0].source_size == size and target == pytest.approx(
            min(words_per_weight * weights[source], 2 * size)
        )
        assert (
            abs(sum(row.taken for row in rows) - target)
            <= max(row.size for row in rows) / 2
        )
        assert all(row.taken == row.repetitions * row.size for row in rows)
        assert {row.repetitions for row in rows} <= {
            target // size,
            min(target // size + 1, 2),
        }


def test_mix_matches_plan_and_depends_on_seed(spark, no_broadcast):
    docs = with_conflicting_columns(documents(spark, ROWS, SOURCES))
    config = MixConfig({"web": 1, None: 3}, budget=0.2)
    planned_counts = Counter()
    for row in plan_mix(docs, config).collect():
        planned_counts[row.doc_id, row.source] += row.repetitions
    mixed_df = mix_documents(docs.repartition(3), config)
    assert mixed_df.columns == docs.columns
    assert collect_row_counts(mixed_df, "doc_id", "source") == +planned_counts
    assert {source for _, source in +planned_counts} == {"web", None}
    assert (
        collect_row_counts(
            mix_documents(docs, MixConfig(config.weights, 0.2, seed=1)),
            "doc_id",
            "source",
        )
        != +planned_counts
    )


def test_partial_epoch_samples_large_source_in_hash_order(spark):
    docs = spark.range(9000).selectExpr(
        "id AS doc_id", "string(id % 9 > 0) AS source", "repeat('a ', id % 7) AS text"
    )
    hashed_rows = docs.selectExpr(
        "xxhash64(0, doc_id, text)", "doc_id", "source"
    ).collect()
    plan = {
        row.doc_id: row
        for row in plan_mix(docs, MixConfig((1, 5), budget=0.37)).collect()
    }
    expected, cumulative_words = {}, Counter()
    for _, doc_id, source in sorted(hashed_rows):
        expected[doc_id] = int(
            cumulative_words[source] + plan[doc_id].size / 2 < plan[doc_id].target
        )
        cumulative_words[source] += plan[doc_id].size
    assert {doc_id: row.repetitions for doc_id, row in plan.items()} == expected


def test_empty_input_and_null_text(spark):
    assert mix_documents(documents(spark, []), RECIPE).collect() == []
    assert collect_row_counts(
        plan_mix(documents(spark, [(1, None)]), RECIPE), "size", "target", "taken"
    ) == {(0, 0, 0): 1}


def test_config_rejects_invalid_weights_and_budget():
    for args in ([()], [(1, -1)], [(1,), -1]):
        with pytest.raises(ValueError):
            MixConfig(*args)
