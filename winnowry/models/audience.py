"""Infer whether a child was watching from the titles in a session's basket."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, zeroifnull

from winnowry.functions.algebra import sigmoid
from winnowry.operators.joins import fits_broadcast, lookup_join
from winnowry.workspace import checkpoint

_UNKNOWN_SCORE = 0.5
_PASSES_PER_CHECKPOINT = 3


def _checkpoint_sessions(baskets: DataFrame) -> DataFrame:
    return checkpoint(
        baskets.filter("size(items) > 0").select("line_id", "user_id", "kid", "items")
    )


def _title_counts(sessions: DataFrame) -> DataFrame:
    session_items = sessions.selectExpr("kid", "explode(items) AS item")
    return checkpoint(
        session_items.groupBy("item").agg(
            expr("count_if(kid) AS n_kid"),
            expr("count_if(NOT kid) AS n_adult"),
            expr("count(*) AS n_sessions"),
        )
    )


def predict_kid_sessions(baskets: DataFrame) -> DataFrame:
    """Train Naive Bayes on the labeled sessions and predict the probability of a child for each unlabeled one.

    Evidence is summed as log odds to avoid underflow in long sessions. Titles unseen in training are ignored.
    """
    sessions = _checkpoint_sessions(baskets)
    labeled = sessions.filter("kid IS NOT NULL")
    title_counts = _title_counts(labeled)
    n_titles = title_counts.count()
    totals = labeled.selectExpr(
        "count_if(kid) AS kid_sessions",
        "count_if(NOT kid) AS adult_sessions",
        "coalesce(sum(size(items)) FILTER (WHERE kid), 0) AS kid_links",
        "coalesce(sum(size(items)) FILTER (WHERE NOT kid), 0) AS adult_links",
    ).first()
    title_log_odds = title_counts.selectExpr(
        "item",
        f"ln((n_kid + 1) / {totals.kid_links + n_titles}) - ln((n_adult + 1) / {totals.adult_links + n_titles})"
        " AS log_odds",
    )
    prior_log_odds = math.log((totals.kid_sessions + 1) / (totals.adult_sessions + 1))
    unlabeled_items = sessions.filter("kid IS NULL").selectExpr(
        "line_id", "user_id", "explode(items) AS item"
    )
    return (
        lookup_join(unlabeled_items, title_log_odds, ["item"], "left")
        .groupBy("line_id", "user_id")
        .agg(
            count("log_odds").alias("n_known"),
            sigmoid(zeroifnull(F.sum("log_odds")) + prior_log_odds).alias(
                "kid_probability"
            ),
        )
        .withColumn("predicted_kid", col("kid_probability") > 0.5)
    )


def propagate_kid_scores(baskets: DataFrame, passes: int = 10) -> DataFrame:
    """Run label propagation on the bipartite session-title graph, and score every node from 0 to 1.

    Each pass sets every title to the mean score of its sessions, then every unlabeled session to the mean score
    of its titles. Labeled sessions are fixed, so they are pre-aggregated into counts per title. Unlabeled sessions
    with identical baskets always get the same score, so they are deduplicated and weighted by their count.
    """
    sessions = _checkpoint_sessions(baskets)
    title_counts = _title_counts(sessions)
    can_broadcast = fits_broadcast(title_counts)
    unlabeled = sessions.filter("kid IS NULL")
    distinct_baskets = unlabeled.groupBy("items").agg(
        F.min("line_id").alias("basket"), count("*").alias("weight")
    )
    edges = distinct_baskets.selectExpr("basket", "weight", "explode(items) AS item")
    edges = checkpoint(
        lookup_join(edges, title_counts, ["item"], small=can_broadcast)
    ).repartition("basket")

    initial_scores = title_counts.selectExpr(
        "item",
        f"(n_kid + {_UNKNOWN_SCORE}D * (n_sessions - n_kid - n_adult)) / n_sessions AS score",
    )
    current_scores = initial_scores
    for iteration in range(1, passes):
        basket_score = avg("score").over(Window.partitionBy("basket"))
        current_scores = (
            lookup_join(edges, current_scores, ["item"], "left", can_broadcast)
            .withColumn("basket_score", basket_score)
            .groupBy("item")
            .agg(
                expr(
                    "(max(n_kid) + sum(weight * basket_score)) / max(n_sessions) AS score"
                )
            )
        )
        if iteration % _PASSES_PER_CHECKPOINT == 0 or iteration == passes - 1:
            current_scores = checkpoint(current_scores)
    title_scores = current_scores.unionByName(
        initial_scores.join(current_scores, "item", "left_anti")
    )

    unlabeled_edges = unlabeled.selectExpr("line_id", "explode(items) AS item")
    scored_edges = lookup_join(
        unlabeled_edges, current_scores, ["item"], small=can_broadcast
    )
    unlabeled_scores = scored_edges.groupBy("line_id").agg(avg("score").alias("score"))
    nodes = (
        sessions.filter("kid IS NOT NULL").selectExpr(
            "'session'", "string(line_id)", "true", "double(kid)"
        ),
        unlabeled_scores.selectExpr("'session'", "string(line_id)", "false", "score"),
        title_scores.selectExpr("'title'", "item", "false", "score"),
    )
    return (
        nodes[0]
        .union(nodes[1])
        .union(nodes[2])
        .toDF("node_type", "node_id", "known", "kid_score")
    )
