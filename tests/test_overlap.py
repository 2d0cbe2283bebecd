import random
from collections import Counter, defaultdict
from itertools import permutations

import pytest

from winnowry.operators.components import connected_components
from winnowry.operators.overlap import find_similar_titles, cluster_titles_by_overlap
from winnowry.workspace import materialize


def random_baskets(seed, n_long=3):
    rng = random.Random(seed)
    titles = [f"t{i}" for i in range(120)]
    short_baskets = [rng.sample(titles[:70], rng.randrange(4)) for _ in range(150)]
    long_baskets = [rng.sample(titles, rng.randint(20, 90)) for _ in range(n_long)]
    return [
        sorted(basket)
        for basket in (
            *short_baskets,
            *short_baskets[:30],
            *long_baskets,
            long_baskets[0],
            ["alone"],
        )
    ]


def brute_force_pairs(baskets):
    item_counts = Counter(item for basket in baskets for item in basket)
    pair_counts = Counter(
        pair for basket in baskets for pair in permutations(basket, 2)
    )
    return [
        (a, b, n, n / (item_counts[a] + item_counts[b] - n))
        for (a, b), n in pair_counts.items()
    ]


def components(nodes, edges):
    component_by_node = {node: {node} for node in nodes}
    for a, b in edges:
        merged = component_by_node[a] | component_by_node[b]
        component_by_node.update(dict.fromkeys(merged, merged))
    return component_by_node


def frame(spark, baskets):
    return spark.createDataFrame(
        [(basket,) for basket in baskets], "items ARRAY<STRING>"
    )


def assert_nearest_titles(spark, baskets, n, short_basket):
    neighbors = defaultdict(list)
    for item, other_item, n_shared, similarity in sorted(
        brute_force_pairs(baskets), key=lambda p: (-p[3], -p[2], p[1])
    ):
        neighbors[item].append(
            (item, len(neighbors[item]) + 1, other_item, n_shared, similarity)
        )
    expected = sorted(row for rows in neighbors.values() for row in rows[:n])
    assert (
        sorted(find_similar_titles(frame(spark, baskets), n, short_basket).collect())
        == expected
    )


@pytest.mark.parametrize("short_basket", [1, 8, 1000])
def test_similar_titles_match_brute_force(spark, short_basket):
    assert_nearest_titles(spark, random_baskets(short_basket), 3, short_basket)


def test_similar_titles_without_broadcast_joins(spark, no_broadcast):
    assert_nearest_titles(spark, random_baskets(2), 10, 8)


def test_similar_titles_with_many_distinct_long_baskets(spark):
    assert_nearest_titles(spark, random_baskets(4, n_long=20), 2, 8)


@pytest.mark.parametrize("min_similarity, n_long", [(0.2, 3), (0.6, 3), (0.6, 20)])
def test_clusters_match_brute_force(spark, min_similarity, n_long):
    baskets = random_baskets(3, n_long)
    edges = [
        (a, b)
        for a, b, n_shared, similarity in brute_force_pairs(baskets)
        if n_shared >= 2 and similarity >= min_similarity
    ]
    clusters = components({item for basket in baskets for item in basket}, edges)
    result_df = cluster_titles_by_overlap(
        frame(spark, baskets), 2, min_similarity, short_basket=8
    )
    assert sorted(result_df.collect()) == sorted(
        (item, min(cluster), len(cluster)) for item, cluster in clusters.items()
    )


def test_very_large_sessions_avoid_pair_explosion(spark):
    large_baskets_df = spark.range(2).selectExpr(
        "sort_array(transform(sequence(id, 50000), x -> string(x))) AS items"
    )
    similar_df = find_similar_titles(large_baskets_df, 2)
    assert similar_df.count() == 2 * 50_001
    assert sorted(similar_df.filter("item = '0'").collect()) == [
        ("0", 1, "1", 1, 0.5),
        ("0", 2, "10", 1, 0.5),
    ]


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(1)
    path_nodes = rng.sample(range(300), 300)
    edges = [
        *zip(path_nodes, path_nodes[1:]),
        *((500, leaf) for leaf in range(400, 600)),
    ]
    edges += [
        (rng.randrange(1000, 1200), rng.randrange(1000, 1200)) for _ in range(120)
    ]
    component_by_node = components({node for edge in edges for node in edge}, edges)
    result_df = connected_components(
        spark.createDataFrame(edges, "a INT, b INT"), "a", "b"
    )
    expected = [
        (node, min(component))
        for node, component in component_by_node.items()
        if node != min(component)
    ]
    assert sorted(result_df.collect()) == sorted(expected)


def test_irrelevant_pairs_are_pruned_before_materialization(spark, monkeypatch):
    materialized_dfs = []

    def spy_materialize(pairs_df):
        materialized_dfs.append(materialize(pairs_df))
        return materialized_dfs[-1]

    monkeypatch.setattr("winnowry.operators.overlap.materialize", spy_materialize)
    titles = [f"{i:02d}" for i in range(20)]
    frequent_pairs = [titles[start : start + 2] for start in range(0, 20, 2)]
    baskets = [*frequent_pairs * 9, titles, [*titles, "extra"]]
    baskets_df = spark.createDataFrame(
        [(items,) for items in baskets], "items ARRAY<STRING>"
    )
    find_similar_titles(baskets_df, n=1, short_basket=20)
    cluster_titles_by_overlap(baskets_df, short_basket=20)
    for pairs_df in materialized_dfs:
        assert sorted(
            sorted((row.item, row.other_item)) for row in pairs_df.collect()
        ) == sorted(frequent_pairs * 2)
    assert len(materialized_dfs) == 2
