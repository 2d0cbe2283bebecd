"""Exact session overlap between titles, without generating every title pair of a long session.

Identical baskets are deduplicated and weighted by their count. In a basket of at most ``short_basket`` titles,
each title forms a bounded number of pairs, and the pair counts are partially aggregated before the shuffle.

Long baskets are not expanded into title pairs. Titles that occur in exactly the same long baskets form an
equivalence class (the ``twins`` column), and the contribution of long baskets to a pair depends only on its
two classes. Within a class, a title's nearest neighbors are the least popular members, unless short baskets
add further overlap. Each class therefore supplies only its few least popular titles as candidates, without
missing any title's nearest neighbors.

Class pairs are pruned when their session counts cannot reach the similarity lower bound (``floor``): either the
edge threshold or the similarity that a title's top neighbors already reach in short baskets. Class overlaps are
aggregated without being materialized. A short-basket pair is materialized only if it would reach the lower
bound by sharing the maximum possible number of long baskets.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, lit

from winnowry.operators.components import connected_components
from winnowry.operators.joins import fits_broadcast, lookup_join
from winnowry.operators.ordering import get_top_n_rows
from winnowry.workspace import checkpoint, materialize, get_shuffle_task_count

MAX_SHORT_BASKET_SIZE = 128


def find_similar_titles(
    baskets: DataFrame, n: int = 10, short_basket: int = MAX_SHORT_BASKET_SIZE
) -> DataFrame:
    """Return each title's top ``n`` neighbors by Jaccard similarity of sessions, breaking ties by ``n_shared``."""
    _, pairs = _build_titles_and_candidate_pairs(baskets, n, short_basket)
    scored_pairs = pairs.withColumn("similarity", expr("n_shared / n_either"))
    top_pairs = get_top_n_rows(
        scored_pairs, ["item"], [desc("similarity"), desc("n_shared"), "other_item"], n
    )
    return top_pairs.select("item", "rank", "other_item", "n_shared", "similarity")


def cluster_titles_by_overlap(
    baskets: DataFrame,
    min_shared: int = 2,
    min_similarity: float = 0.2,
    short_basket: int = MAX_SHORT_BASKET_SIZE,
) -> DataFrame:
    """Group titles into connected components of the overlap graph, using the smallest title as the group ID.

    If two titles are connected by long baskets alone, each is also connected to the least popular title in the
    other's equivalence class, and those two to each other. One neighbor per class therefore preserves connectivity.
    """
    titles, pairs = _build_titles_and_candidate_pairs(
        baskets, 1, short_basket, min_shared, min_similarity
    )
    edges = pairs.filter(
        (col("n_shared") >= min_shared)
        & (expr("n_shared / n_either") >= min_similarity)
    )
    components = connected_components(edges, "item", "other_item").toDF(
        "item", "group_id"
    )
    group_sizes = checkpoint(
        components.groupBy("group_id").agg(expr("count(*) + 1 AS group_size"))
    )
    assignments = titles.join(components, "item", "left").selectExpr(
        "item", "coalesce(group_id, item) AS group_id"
    )
    return lookup_join(assignments, group_sizes, ["group_id"], "left").selectExpr(
        "item", "group_id", "coalesce(group_size, 1) AS group_size"
    )


def _with_other_prefix(df: DataFrame) -> DataFrame:
    return df.toDF(*(f"other_{name}" for name in df.columns))


def _build_titles_and_candidate_pairs(
    baskets: DataFrame,
    n_neighbors: int,
    short_basket: int,
    min_shared: int = 1,
    min_similarity: float | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Return all title profiles, and candidate pairs with exact ``n_shared`` and ``n_either`` counts.

    The candidates include each title's top ``n_neighbors``. If ``min_similarity`` is set, they include the top
    neighbors from every equivalence class that reaches that threshold.
    """
    weighted_baskets = (
        baskets.filter("size(items) > 0")
        .groupBy("items")
        .agg(count("*").alias("weight"))
    )
    long_basket_sql = f"CASE WHEN size(items) > {short_basket} THEN sha2(to_json(items), 256) END AS long_basket"
    distinct_baskets = checkpoint(weighted_baskets.selectExpr("*", long_basket_sql))
    titles = checkpoint(_build_title_profiles(distinct_baskets))
    can_broadcast = fits_broadcast(titles)

    def with_profiles(pairs: DataFrame) -> DataFrame:
        return lookup_join(
            lookup_join(pairs, titles, ["item"], small=can_broadcast),
            _with_other_prefix(titles),
            ["other_item"],
            small=can_broadcast,
        )

    pairs = with_profiles(
        _count_short_basket_pairs(distinct_baskets.filter("long_basket IS NULL"))
    )
    long_baskets = distinct_baskets.filter("long_basket IS NOT NULL")
    if not long_baskets.isEmpty():
        lower_bounds = _with_similarity_lower_bounds(
            titles, pairs, n_neighbors, min_similarity
        )
        pairs = lookup_join(
            pairs, lower_bounds.select("item", "floor"), ["item"], small=can_broadcast
        )
        pairs = materialize(_prune_candidate_pairs(pairs, min_shared))
        memberships = _build_class_memberships(long_baskets, titles, short_basket)
        eligible_titles = lower_bounds.filter(col("n_long") >= max(min_shared, 1))
        candidates = _find_long_basket_candidates(
            eligible_titles, memberships, n_neighbors, min_shared
        )
        if min_similarity is None:
            order_by = [
                expr(_jaccard_sql("n_shared")).desc(),
                desc("n_shared"),
                "other_item",
            ]
            candidates = get_top_n_rows(candidates, ["item"], order_by, n_neighbors)
        pairs = (
            _add_long_basket_counts(pairs, memberships)
            .unionByName(candidates, allowMissingColumns=True)
            .groupBy("item", "other_item", "n_sessions", "other_n_sessions")
            .agg(F.max("n_shared").alias("n_shared"))
        )
    return titles, pairs.selectExpr(
        "item",
        "other_item",
        "n_shared",
        "n_sessions + other_n_sessions - n_shared AS n_either",
    )


def _build_title_profiles(baskets: DataFrame) -> DataFrame:
    """Compute each title's session counts and class key ``twins``, a 128-bit hash of its long baskets, if any."""
    hash_exprs = (
        f"bit_xor(xxhash64({salt}, long_basket)) FILTER (WHERE long_basket IS NOT NULL)"
        for salt in (0, 1)
    )
    fingerprint_sql = " || '-' || ".join(
        f"hex({hash_expr})" for hash_expr in hash_exprs
    )
    return (
        baskets.selectExpr("weight", "long_basket", "explode(items) AS item")
        .groupBy("item")
        .agg(
            expr("sum(weight) AS n_sessions"),
            expr("sum(weight) FILTER (WHERE long_basket IS NOT NULL) AS n_long"),
            expr(f"{fingerprint_sql} AS twins"),
        )
    )


def _count_short_basket_pairs(baskets: DataFrame) -> DataFrame:
    pair_counts = (
        baskets.selectExpr("weight", "items", "posexplode(items) AS (place, low)")
        .selectExpr(
            "weight", "low", "explode(slice(items, place + 2, size(items))) AS high"
        )
        .groupBy("low", "high")
        .agg(expr("sum(weight) AS n_shared"))
    )
    return pair_counts.selectExpr(
        "stack(2, low, high, high, low) AS (item, other_item)", "n_shared"
    )


def _jaccard_sql(intersection_sql: str) -> str:
    return (
        f"({intersection_sql}) / (n_sessions + other_n_sessions - ({intersection_sql}))"
    )


def _build_class_memberships(
    long_baskets: DataFrame, titles: DataFrame, tile_size: int
) -> DataFrame:
    """Return one row per long basket and equivalence class that occurs in it."""
    basket_items = long_baskets.selectExpr(
        "long_basket",
        "weight",
        f"ceil(size(items) / {tile_size}) AS n_tiles",
        "explode(items) AS item",
    )
    return checkpoint(
        lookup_join(basket_items, titles.select("item", "twins"), ["item"])
        .drop("item")
        .distinct()
    )


def _with_similarity_lower_bounds(
    titles: DataFrame,
    short_pairs: DataFrame,
    n_neighbors: int,
    min_similarity: float | None,
) -> DataFrame:
    """Add ``floor``, the similarity below which a title's candidates can be pruned.

    Short-basket similarity is a valid lower bound because long baskets can only increase it.
    """
    if min_similarity is not None:
        return titles.withColumn("floor", lit(float(min_similarity)))
    scores = short_pairs.selectExpr("item", f"{_jaccard_sql('n_shared')} AS floor")
    nth_best_scores = get_top_n_rows(
        scores, ["item"], [desc("floor")], n_neighbors
    ).filter(col("rank") == n_neighbors)
    return checkpoint(
        titles.join(nth_best_scores.drop("rank"), "item", "left").fillna({"floor": 0.0})
    )


def _prune_candidate_pairs(short_pairs: DataFrame, min_shared: int) -> DataFrame:
    """Keep the pairs that could reach both ``floor`` and ``min_shared`` once long baskets are counted."""
    max_shared_sql = "n_shared + least(zeroifnull(n_long), zeroifnull(other_n_long))"
    return (
        short_pairs.filter(expr(max_shared_sql) >= min_shared)
        .filter(f"{_jaccard_sql(max_shared_sql)} >= floor")
        .drop("floor")
    )


def _add_long_basket_counts(
    short_pairs: DataFrame, memberships: DataFrame
) -> DataFrame:
    """Add long-basket overlap to each short-basket pair's count, joining via the baskets of the rarer class."""
    sorted_classes_sql = "sort_array(array(struct(n_long, twins), struct(other_n_long AS n_long, other_twins AS twins)))"
    keyed_pairs = short_pairs.selectExpr(
        "*",
        f"{sorted_classes_sql}[0].twins AS rarer",
        f"{sorted_classes_sql}[1].twins AS commoner",
    )
    class_pairs = keyed_pairs.select("rarer", "commoner").dropna().distinct()
    rarer_class_baskets = class_pairs.join(
        memberships.withColumnRenamed("twins", "rarer"), "rarer"
    )
    shared_baskets = rarer_class_baskets.join(
        memberships.selectExpr("twins AS commoner", "long_basket"),
        ["commoner", "long_basket"],
    )
    long_basket_counts = shared_baskets.groupBy("rarer", "commoner").agg(
        F.sum("weight").alias("added")
    )
    joined_pairs = lookup_join(
        keyed_pairs, checkpoint(long_basket_counts), ["rarer", "commoner"], "left"
    )
    return joined_pairs.withColumn("n_shared", expr("n_shared + coalesce(added, 0)"))


def _find_long_basket_candidates(
    titles: DataFrame, memberships: DataFrame, n_neighbors: int, min_shared: int
) -> DataFrame:
    """Find candidates that reach a title's ``floor`` on long baskets alone, using a tiled self-join of classes."""
    classes = titles.groupBy("twins", "n_long").agg(
        *(F.min(name).alias(name) for name in ("n_sessions", "floor"))
    )
    tiles = checkpoint(
        lookup_join(memberships, checkpoint(classes), ["twins"])
        .groupBy(
            "long_basket",
            "weight",
            "n_tiles",
            expr("pmod(hash(twins), n_tiles) AS tile"),
        )
        .agg(expr("collect_list(struct(twins, n_long, n_sessions, floor)) AS classes"))
    )
    replicated_tiles = tiles.selectExpr(
        "long_basket", "classes AS others", "explode(sequence(0, n_tiles - 1)) AS tile"
    )
    overlaps = (
        tiles.repartition(
            get_shuffle_task_count(tiles.sparkSession), "long_basket", "tile"
        )
        .join(replicated_tiles.hint("merge"), ["long_basket", "tile"])
        .selectExpr("weight", "others", "inline(classes)")
        .selectExpr(
            "*",
            "inline(others) AS (other_twins, other_n_long, other_n_sessions, other_floor)",
        )
        .filter(f"{_jaccard_sql('least(n_long, other_n_long)')} >= floor")
        .groupBy("twins", "other_twins")
        .agg(F.sum("weight").alias("n_shared"))
        .filter(col("n_shared") >= min_shared)
    )
    # Take one extra row, because a title may itself be among the least popular of its own class.
    least_popular = get_top_n_rows(
        titles, ["twins"], ["n_sessions", "item"], n_neighbors + 1
    )
    representatives = checkpoint(
        _with_other_prefix(least_popular.select("twins", "item", "n_sessions"))
    )
    candidates = overlaps.join(representatives, "other_twins").join(titles, "twins")
    return candidates.filter(
        f"item <> other_item AND {_jaccard_sql('n_shared')} >= floor"
    )
