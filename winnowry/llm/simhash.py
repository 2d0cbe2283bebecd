"""Near-duplicate document detection using SimHash fingerprints and sharded BK-trees.

Fingerprints within Hamming distance r match on all but at most r of any set of bit blocks (Manku, Jain and Das
Sarma, 2007). Each distinct fingerprint is assigned to one shard per combination of matching blocks, so every
near-duplicate pair shares at least one shard. Each shard is indexed as one BK-tree, or several if it is large, and
queried with its own fingerprints. No connection is missed, and each search emits at most one edge per fingerprint,
regardless of how many matches it finds.
"""

import functools
import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    isnull,
    pmod,
    sha1,
    spark_partition_id,
    struct,
    unhex,
    xxhash64,
)

from winnowry.llm.bktree import FINGERPRINT_BITS, build_tree, search_tree
from winnowry.llm.disjoint_sets import DisjointSets
from winnowry.llm.words import text_bytes
from winnowry.operators.components import connected_components
from winnowry.operators.joins import lookup_join
from winnowry.workspace import materialize, materialized, get_shuffle_task_count

_SHINGLES_PER_CHUNK = 32_768
_SHARDS_PER_FULL_TREE = 8
_MAX_BLOCK_CHOICES = 64


@dataclass(frozen=True)
class SimHashConfig:
    """Settings for fingerprints of ``shingle_words``-word shingles, which match within Hamming distance ``max_distance``.

    ``tree_size`` is the approximate maximum number of fingerprints per tree. It only affects how work is partitioned.
    """

    shingle_words: int = 3
    max_distance: int = 3
    seed: int = 42
    tree_size: int = 1024

    def __post_init__(self):
        if (
            self.shingle_words < 1
            or self.tree_size < 1
            or not 0 <= self.max_distance < FINGERPRINT_BITS
        ):
            raise ValueError(
                f"Shingles and trees must not be empty, and the distance must be below {FINGERPRINT_BITS}."
            )

    def fingerprint(self, text: bytes) -> int:
        """Return a text's SimHash as a signed integer: the bits set in over half of its shingles' XXH64 hashes.

        ASCII letters are lowercased. A text shorter than a shingle is one shingle, and a text with no words hashes to zero.
        """
        words = text.lower().split()
        shingle_length = min(self.shingle_words, len(words))
        shingles = map(
            b" ".join,
            zip(*(islice(words, offset, None) for offset in range(shingle_length))),
        )
        hashes = map(xxhash.xxh64_digest, shingles, repeat(self.seed))
        bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
        while digests := b"".join(islice(hashes, _SHINGLES_PER_CHUNK)):
            bit_counts += (
                np.unpackbits(np.frombuffer(digests, np.uint8))
                .reshape(-1, FINGERPRINT_BITS)
                .sum(0, np.uint16)
            )
        return int.from_bytes(
            np.packbits(2 * bit_counts > len(words) - shingle_length + 1).tobytes(),
            signed=True,
        )

    def column(self) -> Column:
        @arrow_udf("long")
        def compute_fingerprints(texts: pa.Array) -> pa.Array:
            return pa.array(
                [self.fingerprint(text.as_py()) for text in texts], pa.int64()
            )

        return compute_fingerprints(text_bytes()).alias("fingerprint")


def find_near_duplicate_groups(
    documents: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, the smallest id in its connected component.

    Null and empty texts have fingerprint zero and are matched normally; long texts are hashed in full. Duplicate
    rows are preserved, and rows with the same id are each grouped by their own text. Rows with a null id are also
    matched, but ``component_id`` is null only if every id in the group is null. Other columns are ignored, and
    empty input produces empty output.
    """
    fingerprints = materialize(documents.select("doc_id", config.column()))
    return _with_group_minimum(fingerprints, "doc_id", config).selectExpr(
        "doc_id", "fingerprint", "minimum AS component_id"
    )


def drop_near_duplicates(
    documents: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Keep exactly one row, with all its columns, from each group found by ``find_near_duplicate_groups``.

    The row with the smallest id is kept, nulls last, with ties broken by the smallest text digest. Rows with the same
    id and text are deduplicated to one. ``documents`` should be materialized: it is re-read to avoid writing a copy
    of the texts.
    """
    digest = unhex(sha1("text")).alias("digest")
    row_key = struct(isnull("doc_id").alias("unnamed"), "doc_id", digest).alias(
        "identity"
    )
    key_counts = materialize(
        documents.select(row_key, config.column())
        .groupBy("identity", "fingerprint")
        .count()
    )
    grouped = _with_group_minimum(key_counts, "identity", config).withColumn(
        "leads", expr("identity = minimum")
    )
    duplicate_keys = materialize(
        grouped.filter("count > 1 OR NOT leads").select("identity", "leads")
    )

    # Duplicate rows differ only in their source partition, so salt by partition id to spread them across tasks.
    rows = documents.select(
        row_key, struct("*").alias("row"), spark_partition_id().alias("origin")
    )
    flagged = lookup_join(
        rows, duplicate_keys, ["identity"], "left", salt_by=["origin"]
    )
    deduplicated = flagged.filter("leads IS NULL")
    if not duplicate_keys.filter("leads").isEmpty():
        deduplicated = deduplicated.unionByName(
            flagged.filter("leads").dropDuplicates(["identity"])
        )
    return deduplicated.select("row.*")


def find_fingerprint_edges(fingerprints: DataFrame, config: SimHashConfig) -> DataFrame:
    """Return ``one, other`` edges with the same connected components as the full set of near-duplicate pairs.

    ``fingerprints`` must be materialized and distinct.
    """
    trees = materialize(_build_shard_trees(fingerprints, config))
    # A pair only needs to be found from one side, so fingerprints query their own tree and the shard's earlier trees.
    queries = trees.selectExpr(
        "shard",
        "fingerprints AS queries",
        "tree AS home",
        "explode(sequence(0, tree)) AS tree",
    )
    queries = queries.repartition(
        get_shuffle_task_count(trees.sparkSession), "shard", "home", "tree"
    )
    searches = lookup_join(queries, trees, ["shard", "tree"], salt_by=["home"]).select(
        "queries", "fingerprints", "parents"
    )
    return searches.mapInArrow(
        functools.partial(_search_trees, config.max_distance),
        "one BIGINT, other BIGINT",
    )


def block_masks(n_shards: int, max_distance: int) -> list[int]:
    """Return signed bit masks such that any two fingerprints within ``max_distance`` are equal under at least one.

    Using more blocks gives wider masks, which can distinguish more shards, but also increases the number of masks.
    """
    n_blocks = max_distance + 1
    while (
        FINGERPRINT_BITS * (n_blocks - max_distance) // n_blocks < n_shards.bit_length()
    ):
        if (
            n_blocks == FINGERPRINT_BITS
            or math.comb(n_blocks + 1, max_distance) > _MAX_BLOCK_CHOICES
        ):
            break
        n_blocks += 1
    blocks = [
        sum(1 << bit for bit in range(block, FINGERPRINT_BITS, n_blocks))
        for block in range(n_blocks)
    ]
    masks = (
        sum(selected_blocks)
        for selected_blocks in combinations(blocks, n_blocks - max_distance)
    )
    return [
        int.from_bytes(mask.to_bytes(FINGERPRINT_BITS // 8), signed=True)
        for mask in masks
    ]


def _with_group_minimum(df: DataFrame, column: str, config: SimHashConfig) -> DataFrame:
    """Add the ``minimum`` of ``column`` over each row's near-duplicate group. Identical fingerprints share one graph node."""
    with materialized(
        df.groupBy("fingerprint").agg(F.min(column).alias("minimum"))
    ) as nodes:
        components = connected_components(
            find_fingerprint_edges(nodes, config), "one", "other"
        )
        joined = nodes.join(
            components.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
        )
        members = materialize(
            joined.withColumn("component", coalesce("component", "fingerprint"))
        )
    component_minima = materialize(
        members.groupBy("component").agg(F.min("minimum").alias("minimum"))
    )
    fingerprint_minima = materialize(
        lookup_join(members.drop("minimum"), component_minima, ["component"]).drop(
            "component"
        )
    )
    return lookup_join(df, fingerprint_minima, ["fingerprint"])


def _build_shard_trees(fingerprints: DataFrame, config: SimHashConfig) -> DataFrame:
    n_shards = 1 + _SHARDS_PER_FULL_TREE * fingerprints.count() // config.tree_size
    shard_ids = (
        pmod(xxhash64(col("fingerprint").bitwiseAND(mask)), n_shards)
        + mask_index * n_shards
        for mask_index, mask in enumerate(block_masks(n_shards, config.max_distance))
    )
    sharded = fingerprints.select(
        "fingerprint", explode(array(*shard_ids)).alias("shard")
    )
    tree_counts = sharded.groupBy("shard").agg(
        ceil(count("*") / config.tree_size).alias("n_trees")
    )
    sharded = lookup_join(
        sharded, materialize(tree_counts.filter("n_trees > 1")), ["shard"], "left"
    )
    trees = sharded.groupBy(
        "shard",
        expr("pmod(xxhash64(shard, fingerprint), coalesce(n_trees, 1)) AS tree"),
    )

    @arrow_udf("array<int>")
    def build_parent_arrays(members: pa.Array) -> pa.Array:
        return pa.array(
            [build_tree(tree_members.values.to_numpy()) for tree_members in members],
            pa.list_(pa.int32()),
        )

    members = trees.agg(expr("sort_array(collect_list(fingerprint)) AS fingerprints"))
    return members.withColumn("parents", build_parent_arrays("fingerprints"))


def _search_trees(
    radius: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in zip(*batch.columns):
            queries, fingerprints, parents = (cell.values.to_numpy() for cell in row)
            nodes = np.union1d(queries, fingerprints)
            disjoint_sets = DisjointSets(len(nodes))
            query_nodes = nodes.searchsorted(queries)
            tree_nodes = nodes.searchsorted(fingerprints)
            for query_indices, match_indices in search_tree(
                fingerprints, parents, queries, radius
            ):
                disjoint_sets.union(
                    query_nodes[query_indices], tree_nodes[match_indices]
                )
            roots = nodes[disjoint_sets.roots()]
            if (is_non_root := roots != nodes).any():
                yield pa.record_batch(
                    {"one": nodes[is_non_root], "other": roots[is_non_root]}
                )
