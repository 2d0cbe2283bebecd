"""Build a sentiment lexicon with four polarity buckets and match its terms in text."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, expr, size

from winnowry.functions.text import words
from winnowry.operators.joins import fits_broadcast, lookup_join
from winnowry.workspace import checkpoint

# Inclusive score range of each bucket.
BUCKETS = {
    "very_negative": (-5, -4),
    "negative": (-3, -1),
    "positive": (1, 3),
    "very_positive": (4, 5),
}
BUCKET_COUNT_COLUMNS = [f"n_{bucket}" for bucket in BUCKETS]
NET_SENTIMENT_SQL = "n_positive + n_very_positive - n_negative - n_very_negative"


def build_polarity_buckets(
    scored_terms_df: DataFrame, extra_terms_df: DataFrame
) -> DataFrame:
    """Return distinct (bucket, term) pairs, flagged by source: the scored list, the extra terms or both.

    A term may belong to several buckets. A score of 0 maps to no bucket.
    """
    when_clauses = " ".join(
        f"WHEN score BETWEEN {low} AND {high} THEN '{name}'"
        for name, (low, high) in BUCKETS.items()
    )
    bucketed_df = scored_terms_df.selectExpr(
        f"CASE {when_clauses} END AS bucket", "term", "true AS listed"
    )
    return (
        bucketed_df.unionByName(
            extra_terms_df.selectExpr("bucket", "term", "false AS listed")
        )
        .filter(col("bucket").isin(*BUCKETS) & (col("term") != ""))
        .groupBy("bucket", "term")
        .agg(
            expr("bool_or(listed) AS in_list"), expr("bool_or(NOT listed) AS in_extras")
        )
    )


class TermMatcher:
    """Finds all occurrences of lexicon terms in text, including multi-word phrases and overlapping matches.

    Each token is joined to the terms that start with it, and phrases are verified against the following tokens,
    so the cost is linear in the text length. The lexicon is prepared once and can be reused across batches.
    """

    def __init__(self, lexicon_df: DataFrame):
        tokenized_df = lexicon_df.select(
            "bucket", words("term").alias("term_words")
        ).filter("size(term_words) > 0")
        self._terms = checkpoint(
            tokenized_df.distinct().selectExpr("*", "get(term_words, 0) AS word")
        )
        self._small = fits_broadcast(self._terms)
        self._longest = self._terms.agg(F.max(size("term_words"))).first()[0] or 1

    def score(self, messages_df: DataFrame) -> DataFrame:
        """Return each message's word count, match count per bucket and net sentiment (``balance``).

        All columns except ``text`` form the message key. Messages with the same key and word count are
        merged and their matches summed.
        """
        keys = [name for name in messages_df.columns if name != "text"]
        count_exprs = (
            expr(f"count_if(matches AND bucket = '{bucket}') AS n_{bucket}")
            for bucket in BUCKETS
        )
        scores_df = (
            self._candidates(messages_df, "left")
            .groupBy(*keys, "n_words")
            .agg(*count_exprs)
        )
        return scores_df.withColumn("balance", expr(NET_SENTIMENT_SQL))

    def usage(self, messages_df: DataFrame) -> DataFrame:
        """Count matches and distinct matching messages per bucket and term, including unmatched terms."""
        term_keys = ["bucket", "term_words"]
        match_counts_df = (
            self._candidates(messages_df.select("message_id", "text"), "inner")
            .filter("matches")
            .groupBy(*term_keys)
            .agg(
                count("*").alias("n_matches"),
                count_distinct("message_id").alias("n_messages"),
            )
        )
        return self._terms.join(match_counts_df, term_keys, "left").selectExpr(
            "bucket",
            "array_join(term_words, ' ') AS term",
            "coalesce(n_matches, 0) AS n_matches",
            "coalesce(n_messages, 0) AS n_messages",
        )

    def _candidates(self, messages_df: DataFrame, how: str) -> DataFrame:
        keys = [name for name in messages_df.columns if name != "text"]
        tokens_df = (
            messages_df.select(*keys, words("text").alias("words"))
            .selectExpr("*", "posexplode_outer(words) AS (place, word)")
            .selectExpr(
                *keys,
                "bigint(size(words)) AS n_words",
                "place",
                "coalesce(word, '') AS word",
                f"slice(words, place + 1, {self._longest}) AS ahead",
            )
        )
        candidates_df = lookup_join(tokens_df, self._terms, ["word"], how, self._small)
        return candidates_df.withColumn(
            "matches",
            expr(
                "bucket IS NOT NULL AND slice(ahead, 1, array_size(term_words)) = term_words"
            ),
        )
