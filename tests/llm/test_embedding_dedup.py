import math

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import connected_components, with_conflicting_columns
from winnowry.llm.embedding_dedup import find_near_duplicate_vectors
from winnowry.llm.hnsw import build_graph
from winnowry.llm.vector_shards import GraphSearchConfig, IndexedShard, index_shard

SCHEMA = "vec_id BIGINT, embedding ARRAY<DOUBLE>"


def l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def results(spark, rows, config=GraphSearchConfig()):
    output_rows = find_near_duplicate_vectors(
        with_conflicting_columns(spark.createDataFrame(rows, SCHEMA)), config
    ).collect()
    assert len(output_rows) == len({vec_id for vec_id, _ in rows})
    return {
        row.vec_id: (row.n_links, row.component_id, row.kept) for row in output_rows
    }


def test_hnsw_builds_layers_and_finds_nearest_neighbours():
    vectors = l2_normalize(np.random.default_rng(0).standard_normal((3200, 24))).astype(
        np.float32
    )
    indexed, queries = vectors[:3000], vectors[3000:]
    graph, node_ids = build_graph(indexed, degree=16, beam=48, join_cosine=0.95)
    assert node_ids.tolist() == list(range(3000))
    assert [len(layer) for layer in graph.layers] == [3000, 256, 16]
    approximate = graph.search(queries, 32)[0][:, :10]
    exact = np.argsort(-queries @ indexed.T)[:, :10]
    assert (
        np.mean(
            [
                np.isin(expected, actual).mean()
                for expected, actual in zip(exact, approximate)
            ]
        )
        > 0.95
    )


def test_low_recall_increases_beam_width():
    vectors = np.random.default_rng(1).standard_normal((2000, 48))
    ids = np.arange(2000)
    config = GraphSearchConfig(beam=1, degree=4)
    table = pa.table(
        {
            "vec_id": ids,
            "draw": ids,
            "copies": np.ones_like(ids),
            "vector": list(vectors),
        }
    )
    beam, recall = IndexedShard(index_shard(table, config), config).audited_beam(
        l2_normalize(vectors)
    )
    assert 1 < beam < 2000 and recall >= config.min_recall


@pytest.mark.parametrize(
    "shard_rows", [450, 330, 290], ids=["one wave", "odd ring", "even ring"]
)
def test_edges_and_components_match_brute_force(spark, shard_rows):
    rng = np.random.default_rng(2)
    uniform = l2_normalize(rng.standard_normal((1200, 32)))
    near_threshold = uniform[:300] + 0.058 * rng.standard_normal((300, 32))
    dense_cluster = uniform[300] + 0.03 * rng.standard_normal((700, 32))
    chain = [
        np.pad([math.cos(0.3 * step), math.sin(0.3 * step)], (0, 30))
        for step in range(12)
    ]
    vectors = rng.permutation(
        np.vstack(
            [
                uniform,
                near_threshold,
                dense_cluster,
                chain,
                dense_cluster[:5],
                [uniform[1]] * 50,
            ]
        )
    )

    adjacency = l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.95
    components = connected_components(range(len(vectors)), lambda i, j: adjacency[i, j])
    expected = {
        vec_id: (adjacency[vec_id].sum() - 1, min(members), vec_id == min(members))
        for vec_id, members in components.items()
    }
    assert (
        results(
            spark,
            list(enumerate(vectors.tolist())),
            GraphSearchConfig(shard_rows=shard_rows),
        )
        == expected
    )


def test_invalid_vectors_have_no_edges(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
        [1.0, -math.inf],
    ]
    rows = [
        *enumerate(invalid_vectors * 2),
        (None, [1.0, 1.0]),
        (30, [1.0, 1.0, 0.0]),
        (31, [-1.0, -1.0]),
    ]
    singletons = {vec_id: (0, vec_id, True) for vec_id, _ in rows}
    rows += [
        (20, [1e300, 1e300]),
        (21, [1e-300, 1e-300]),
        (22, [1.0, 1.0]),
        (22, [1.0, 1.0]),
        (22, None),
    ]
    rows += [(40, [2.0]), (41, [3.0])]
    duplicates = {
        20: (2, 20, True),
        21: (2, 20, False),
        22: (2, 20, False),
        40: (1, 40, True),
        41: (1, 40, False),
    }
    assert results(spark, rows) == singletons | duplicates


def test_empty_input(spark):
    assert results(spark, []) == {}
