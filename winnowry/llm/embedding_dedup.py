"""Detect near-duplicate embeddings using one HNSW index per shard.

Exact duplicates are indexed once. Distinct vectors are hash-partitioned into shards by id, so a large cluster of near
duplicates cannot skew a single task. Every vector queries every shard: each task takes a pair of shards, audits recall
and searches in both directions, then verifies the candidates from either direction. Tasks emit link counts and one
edge per vector, never the full list of pairs.

Shard pairs are scheduled in rounds, each covering a few offsets on a ring of shards. A round shuffles a fixed number
of index replicas regardless of the shard count, and its results are compacted to one materialized row per linked
vector before the next round starts.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, explode, expr, lit, pmod
from pyspark.sql.types import StructType

from winnowry.llm.disjoint_sets import DisjointSets
from winnowry.llm.vector_shards import (
    GraphSearchConfig,
    IndexedShard,
    find_candidate_pairs,
    index_shard,
    verify_candidate_pairs,
)
from winnowry.operators.components import connected_components
from winnowry.operators.joins import lookup_join
from winnowry.workspace import materialize, materialized

# Four shards yield ten tasks, enough to keep a small cluster busy.
_MIN_SHARDS = 4
_SHARD_OFFSETS_PER_ROUND = 3

_IS_VALID_EMBEDDING = """
    exists(embedding, x -> x <> 0)
    AND forall(embedding, x -> x IS NOT NULL AND abs(x) < double('Infinity'))
"""
_SEARCH_RESULT_SCHEMA = (
    "vec_id BIGINT, n_links BIGINT, linked_to BIGINT, beam BIGINT, audit_recall DOUBLE"
)


def find_near_duplicate_vectors(
    embeddings: DataFrame, config: GraphSearchConfig = GraphSearchConfig()
) -> DataFrame:
    """Return ``vec_id, n_links, component_id, kept`` for each id in a ``vec_id, embedding`` DataFrame.

    ``n_links`` is the number of other vectors found that meet the similarity threshold; pairs below it are never
    linked. ``component_id`` is the smallest id in the connected component, and that vector is marked ``kept``.
    ``widest_beam`` and ``audit_recall`` report the maximum beam width and minimum audited recall across the run.

    Null, empty and all-zero vectors are never linked, nor are vectors with null or non-finite elements. Vectors of
    different dimensions are not linked to each other. Rows are deduplicated by id, keeping the smallest valid vector.
    Rows with a null id collapse into one unlinked row. Other columns are ignored, and empty input gives empty output.
    """
    vectors = materialize(
        embeddings.groupBy("vec_id").agg(
            expr(f"min(IF({_IS_VALID_EMBEDDING}, embedding, NULL)) AS vector")
        )
    )
    vectors = vectors.selectExpr("bigint(vec_id) AS vec_id", "vector")
    valid_vectors = vectors.dropna()
    distinct_vectors = materialize(
        valid_vectors.groupBy("vector").agg(
            F.min("vec_id").alias("vec_id"), count("*").alias("copies")
        )
    )

    results = _search_all_shards(distinct_vectors, config)
    max_beam, min_recall = results.agg(F.max("beam"), F.min("audit_recall")).first()
    linked_nodes = results.selectExpr(
        "vec_id AS node", "n_links", "linked_to AS component"
    )

    duplicate_groups = distinct_vectors.filter("copies > 1").withColumnRenamed(
        "vec_id", "first_copy"
    )
    exact_duplicates = materialize(
        lookup_join(
            valid_vectors, duplicate_groups, ["vector"], salt_by=["vec_id"]
        ).drop("vector")
    )
    nodes = (
        vectors.drop("vector")
        .join(exact_duplicates, "vec_id", "left")
        .withColumn("node", coalesce("first_copy", "vec_id"))
    )
    return lookup_join(nodes, linked_nodes, ["node"], "left").select(
        "vec_id",
        expr("coalesce(n_links, 0) + coalesce(copies, 1) - 1 AS n_links"),
        expr("coalesce(component, node) AS component_id"),
        expr("coalesce(component, node) <=> vec_id AS kept"),
        lit(max_beam).cast("long").alias("widest_beam"),
        lit(min_recall).cast("double").alias("audit_recall"),
    )


def _search_all_shards(
    distinct_vectors: DataFrame, config: GraphSearchConfig
) -> DataFrame:
    n_vectors, n_bytes = distinct_vectors.selectExpr(
        "count(*)", "8 * zeroifnull(sum(size(vector)))"
    ).first()
    n_shards = max(
        _MIN_SHARDS,
        math.ceil(n_vectors / config.shard_rows),
        math.ceil(n_bytes / config.shard_bytes),
    )
    sharded = distinct_vectors.selectExpr(
        "*", "size(vector) AS length", f"xxhash64({config.seed}, vec_id) AS draw"
    )
    sharded = sharded.withColumn("shard", pmod("draw", n_shards).cast("int"))
    schema = StructType(
        [
            *sharded.schema.toNullable(),
            *StructType.fromDDL("node BIGINT, edges ARRAY<INT>"),
        ]
    )
    shards = sharded.repartitionById(n_shards, "shard").groupBy("shard", "length")

    with materialized(
        shards.applyInArrow(lambda table: index_shard(table, config), schema)
    ) as graphs:
        results, offsets = None, range(n_shards // 2 + 1)
        for start in offsets[::_SHARD_OFFSETS_PER_ROUND]:
            round_df = _run_search_round(
                graphs,
                n_shards,
                offsets[start : start + _SHARD_OFFSETS_PER_ROUND],
                config,
            )
            with materialized(round_df) as round_results:
                results = _compact_results(
                    round_results
                    if results is None
                    else round_results.unionByName(results)
                )
        return results


def _run_search_round(
    graphs: DataFrame, n_shards: int, offsets: range, config: GraphSearchConfig
) -> DataFrame:
    """Run one search task for each pair of shards whose ring distance is in ``offsets``."""
    steps = sorted(
        {step % n_shards for offset in offsets for step in (offset, -offset)}
    )
    replicas = graphs.withColumn("step", explode(lit(steps)))
    replicas = replicas.withColumn("partner", expr(f"(shard + step) % {n_shards}"))
    # Both shards must compute the same pair id, so derive it from the one with the shorter forward distance to the other.
    anchor_shard = f"IF(2 * step < {n_shards} OR (2 * step = {n_shards} AND shard < partner), shard, partner)"
    pair_id = expr(
        f"(least(step, {n_shards} - step) - {offsets.start}) * {n_shards} + {anchor_shard}"
    )
    n_pairs = n_shards * (len(steps) + (0 in steps)) // 2
    shard_pairs = replicas.withColumn("meeting", pair_id).repartitionById(
        n_pairs, "meeting"
    )
    return shard_pairs.groupBy("meeting", "length").applyInArrow(
        lambda table: _search_shard_pair(table, config), _SEARCH_RESULT_SCHEMA
    )


def _compact_results(results: DataFrame) -> DataFrame:
    """Aggregate results to one row per vector, linked to its component id, plus one row of worst-case audit metrics."""
    totals = results.groupBy("vec_id").agg(
        F.sum("n_links").alias("n_links"),
        F.max("beam").alias("beam"),
        F.min("audit_recall").alias("audit_recall"),
    )
    components = connected_components(results, "vec_id", "linked_to").toDF(
        "vec_id", "linked_to"
    )
    return materialize(totals.join(components, "vec_id", "left"))


def _search_shard_pair(table: pa.Table, config: GraphSearchConfig) -> pa.Table:
    """Search between two shards, or within one. Return one row per linked vector, plus one row of audit metrics."""
    shard_ids = sorted({table["shard"][0].as_py(), table["partner"][0].as_py()})
    shard_tables = [
        table.filter(pc.equal(table["shard"], shard_id)) for shard_id in shard_ids
    ]
    if not all(map(len, shard_tables)):
        return _build_result_table(
            *np.zeros((3, 0), np.int64), beam=config.beam, recall=1.0
        )
    shards = [IndexedShard(shard_table, config) for shard_table in shard_tables]
    left, right = shards[0], shards[-1]

    directions = list(zip(shards, reversed(shards)))
    beams, recalls = zip(
        *(target.audited_beam(query.vectors) for query, target in directions)
    )
    candidates = [
        find_candidate_pairs(query, target, beam)
        for (query, target), beam in zip(directions, beams)
    ]
    pair_arrays = [candidates[0], candidates[-1][:, ::-1]]
    if left is right:
        pair_arrays = [pairs[pairs[:, 0] != pairs[:, 1]] for pairs in pair_arrays]
        pair_arrays.append(np.flatnonzero(left.sizes > 1).repeat(2).reshape(-1, 2))

    ids = np.concatenate([shard.ids for shard in shards])
    copy_counts = np.concatenate([shard.copies for shard in shards])
    n_links = np.zeros(len(ids), np.int64)
    components = DisjointSets(len(ids))
    for left_idx, right_idx in verify_candidate_pairs(
        left, right, np.unique(np.concatenate(pair_arrays), axis=0)
    ):
        right_idx = right_idx + len(ids) - len(right)
        is_canonical = left_idx < right_idx
        left_idx = left_idx[is_canonical]
        right_idx = right_idx[is_canonical]
        np.add.at(n_links, left_idx, copy_counts[right_idx])
        np.add.at(n_links, right_idx, copy_counts[left_idx])
        components.union(left_idx, right_idx)
    is_linked = n_links > 0
    return _build_result_table(
        ids[is_linked],
        n_links[is_linked],
        ids[components.roots()[is_linked]],
        max(beams),
        min(recalls),
    )


def _build_result_table(
    ids: np.ndarray,
    n_links: np.ndarray,
    linked_to: np.ndarray,
    beam: int,
    recall: float,
) -> pa.Table:
    links = pa.table({"vec_id": ids, "n_links": n_links, "linked_to": linked_to})
    audit = pa.table({"beam": [beam], "audit_recall": [recall]})
    return pa.concat_tables([links, audit], promote_options="default")
