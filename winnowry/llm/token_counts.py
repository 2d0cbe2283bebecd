"""Compute exact token statistics in a single pass over the corpus.

Documents are aggregated into a histogram of token counts. A corpus of T tokens has at most about sqrt(2T) distinct
lengths, so the histogram is small, and all length statistics can be derived from its suffix sums.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, expr, lit

from winnowry.llm.batches import split_batches
from winnowry.llm.tokenizer import ENCODE_BATCH_BYTES, Tokenizer
from winnowry.llm.words import text_bytes
from winnowry.operators.ordering import with_exclusive_prefix_sums
from winnowry.workspace import materialize


def encoded_lengths(documents: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Return ``doc_id, n_tokens`` for every row. Null or empty texts have 0 tokens; long texts are not truncated."""

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = tokenizer.encoder()
        for batch in split_batches(batches, "text", ENCODE_BATCH_BYTES):
            lengths = np.diff(encode(batch["text"].to_pylist()).bounds)
            yield pa.record_batch({"doc_id": batch["doc_id"], "n_tokens": lengths})

    texts = documents.select(col("doc_id").cast("long"), text_bytes())
    return texts.mapInArrow(count_tokens, "doc_id BIGINT, n_tokens BIGINT")


def length_histogram(documents: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Return a materialized histogram with ``n_documents`` for each distinct length ``n_tokens``.

    ``documents_at_least`` and ``tokens_at_least`` are cumulative sums over this length and all longer ones.
    ``quantile`` is the fraction of documents with at most this length, and ``truncated_tokens`` is how many of
    ``total_tokens`` remain after truncating every document to this length.

    All rows are counted, including duplicates and rows with a null id; null and empty texts have length 0. Other
    columns are ignored, and empty input produces an empty result.
    """
    counts = (
        encoded_lengths(documents, tokenizer)
        .groupBy("n_tokens")
        .agg(count("*").alias("n_documents"))
    )
    counts = materialize(
        counts.selectExpr(
            "*", "n_tokens * n_documents AS tokens", "-n_tokens AS longest_first"
        )
    )
    n_documents, n_tokens = counts.selectExpr(
        "zeroifnull(sum(n_documents))", "zeroifnull(sum(tokens))"
    ).first()
    cumulative = with_exclusive_prefix_sums(
        counts,
        [],
        ["longest_first"],
        longer_documents="n_documents",
        longer_tokens="tokens",
    )
    return materialize(
        cumulative.selectExpr(
            "n_tokens",
            "n_documents",
            "longer_documents + n_documents AS documents_at_least",
            "longer_tokens + tokens AS tokens_at_least",
            f"try_divide({n_documents}L - longer_documents, {n_documents}L) AS quantile",
            f"{n_tokens}L - longer_tokens + n_tokens * longer_documents AS truncated_tokens",
            f"{n_documents}L AS total_documents",
            f"{n_tokens}L AS total_tokens",
        )
    )


def length_quantiles(histogram: DataFrame, probabilities: Sequence[float]) -> DataFrame:
    """Return ``share, n_tokens``: the smallest length whose cumulative share of documents reaches each probability."""
    exploded = histogram.withColumn(
        "share", explode(lit([float(p) for p in probabilities]))
    )
    return (
        exploded.filter("quantile >= share")
        .groupBy("share")
        .agg(F.min("n_tokens").alias("n_tokens"))
    )


def truncation_totals(histogram: DataFrame, limits: Sequence[int]) -> DataFrame:
    """Return ``context_limit, documents_cut, tokens_kept, tokens_lost`` for truncation at each limit."""
    exploded = histogram.withColumn(
        "context_limit", explode(lit(list(limits)).cast("array<long>"))
    )
    over_limit = exploded.groupBy("context_limit", "total_tokens").agg(
        expr(
            "max(IF(n_tokens > context_limit, documents_at_least, 0)) AS documents_cut"
        ),
        expr("max(IF(n_tokens > context_limit, tokens_at_least, 0)) AS their_tokens"),
    )
    tokens_lost_sql = "(their_tokens - context_limit * documents_cut)"
    return over_limit.selectExpr(
        "context_limit",
        "documents_cut",
        f"total_tokens - {tokens_lost_sql} AS tokens_kept",
        f"{tokens_lost_sql} AS tokens_lost",
    )
