import random
from collections import Counter

import numpy as np
import pytest

from tests.llm.corpus import (
    connected_components,
    documents,
    fingerprint,
    edge_case_rows,
    generate_text,
    collect_row_counts,
    with_conflicting_columns,
)
from winnowry.llm.bktree import build_tree, hamming_distance, search_tree
from winnowry.llm.disjoint_sets import DisjointSets
from winnowry.llm.jobs import dedup_fingerprints
from winnowry.llm.simhash import (
    SimHashConfig,
    block_masks,
    drop_near_duplicates,
    find_fingerprint_edges,
)


def near(one, other):
    return ((one ^ other) % 2**64).bit_count() <= 3


def clustered_fingerprints():
    """Generate random fingerprints, chains with up to four bit flips per step, and a cluster varying in only 12 bits."""
    rng = random.Random(1)
    values = [rng.getrandbits(64) for _ in range(300)]
    for _ in range(600):
        values.append(
            rng.choice(values)
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 4)))
        )
    values += [values[0] ^ rng.getrandbits(12) << 52 for _ in range(400)]
    return np.unique(np.array(values, np.uint64)).view(np.int64)


def test_bk_tree_search_matches_brute_force():
    values = clustered_fingerprints()
    parents = build_tree(values)
    edge_counts = Counter(
        zip(parents[1:], hamming_distance(values[1:], values[parents[1:]]))
    )
    assert max(edge_counts.values()) == 1
    actual_pairs = sorted(
        pair
        for level in search_tree(values, parents, values, 3)
        for pair in zip(*level)
    )
    assert actual_pairs == list(
        zip(*np.nonzero(hamming_distance(values[:, None], values[None, :]) <= 3))
    )


@pytest.mark.parametrize("n_shards, n_masks", [(1, 4), (10**6, 10), (10**9, 20)])
def test_near_duplicates_match_under_at_least_one_block_mask(n_shards, n_masks):
    masks = block_masks(n_shards, 3)
    rng = random.Random(2)
    assert len(masks) == n_masks
    for _ in range(2000):
        flipped_bits = sum(1 << bit for bit in rng.sample(range(64), 3))
        assert any(mask & flipped_bits == 0 for mask in masks)


def test_disjoint_sets_merge_shuffled_chain():
    order = np.random.default_rng(0).permutation(1000)
    sets = DisjointSets(1001)
    sets.union(order[:-1], order[1:])
    assert sets.roots().tolist() == [0] * 1000 + [1000]


def test_skewed_shards_preserve_connected_components(spark, no_broadcast):
    values = clustered_fingerprints().tolist()
    df = spark.createDataFrame([(value,) for value in values], "fingerprint BIGINT")
    edges = {
        frozenset(edge)
        for edge in find_fingerprint_edges(df, SimHashConfig(tree_size=16)).collect()
    }
    assert connected_components(
        values, lambda *pair: frozenset(pair) in edges
    ) == connected_components(values, near)


@pytest.fixture(scope="module")
def corpus():
    """Return rows with exact and near duplicates, their fingerprints, the clusters and each row's cluster minimum id."""
    rows = [
        (i, f"{generate_text(i % 10, 300)} {generate_text(i, i // 10)}")
        for i in range(1, 80)
    ]
    rows += [
        (100, generate_text(1, 300).replace("k", "K")),
        (None, generate_text(2, 300)),
        *edge_case_rows(),
    ]
    fingerprints = [fingerprint(text) for _, text in rows]
    clusters = connected_components(fingerprints, near)
    non_null_pairs = [
        (doc_id, fp)
        for (doc_id, _), fp in zip(rows, fingerprints)
        if doc_id is not None
    ]
    min_ids = [
        min(
            (doc_id for doc_id, other_fp in non_null_pairs if other_fp in clusters[fp]),
            default=None,
        )
        for fp in fingerprints
    ]
    return rows, fingerprints, clusters, min_ids


def test_clusters_match_brute_force(spark, corpus, tmp_path):
    rows, fingerprints, clusters, min_ids = corpus
    with_conflicting_columns(documents(spark, rows)).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    expected = Counter(
        (doc_id, f"{fp:016x}", min_id)
        for (doc_id, _), fp, min_id in zip(rows, fingerprints, min_ids)
    )
    assert collect_row_counts(dedup_fingerprints(spark, str(tmp_path))) == expected
    assert max(map(len, clusters.values())) > 2


def test_keeps_one_row_per_cluster(spark, corpus):
    rows, fingerprints, clusters, min_ids = corpus
    docs = with_conflicting_columns(documents(spark, rows))
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    expected = Counter(
        {(clusters[fp], min_id) for fp, min_id in zip(fingerprints, min_ids)}
    )
    assert (
        Counter(
            (clusters[fingerprint(row.text)], row.doc_id)
            for row in deduped_df.collect()
        )
        == expected
    )


def test_removes_exact_duplicates_across_partitions(spark, no_broadcast):
    distinct_rows = [(i, generate_text(i, 100)) for i in range(1, 20)] + [
        (None, generate_text("unnamed", 100)),
        (0, None),
    ]
    rows = (
        distinct_rows
        + [distinct_rows[0], *distinct_rows[-2:], (50, distinct_rows[1][1])] * 40
    )
    deduped_df = drop_near_duplicates(documents(spark, rows))
    assert collect_row_counts(deduped_df.select("doc_id", "text")) == Counter(
        distinct_rows
    )


def test_empty_input(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []
