"""Pack documents into training sequences so that similar documents share a context window.

Each document's hashed bag of words is projected to a few dimensions and mapped onto a Hilbert curve, which gives
a locality-preserving sort key. The documents' tokens are concatenated in that order and split at every multiple
of the sequence length, so only the final sequence needs padding.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    concat,
    expr,
    lit,
    monotonically_increasing_id,
    rpad,
    xxhash64,
)

from winnowry.llm.batches import split_batches, concat_ranges
from winnowry.llm.hilbert import hilbert_index
from winnowry.llm.tokenizer import ENCODE_BATCH_BYTES, Tokenizer
from winnowry.llm.words import Words, hashed_term_counts, text_bytes
from winnowry.operators.ordering import with_row_number, with_exclusive_prefix_sums
from winnowry.workspace import materialize

TOKEN_ID_DTYPE = np.dtype("<u4")

_SEGMENT_SCHEMA = (
    "doc_id BIGINT, repetition BIGINT, curve_key BIGINT, doc_tokens BIGINT, "
    "start BIGINT, length BIGINT, sequence_id BIGINT, offset BIGINT, token_ids BINARY"
)


@dataclass(frozen=True)
class HilbertCurve:
    """A Hilbert curve over a seeded random projection of ``2 ** hash_bits`` word hash buckets."""

    dimensions: int = 6
    bits: int = 10
    hash_bits: int = 16
    seed: int = 0

    def directions(self) -> np.ndarray:
        return np.random.default_rng(self.seed).standard_normal(
            (self.dimensions, 1 << self.hash_bits)
        )

    def keys(self, texts: Sequence[bytes], directions: np.ndarray) -> np.ndarray:
        words = Words([text.lower() for text in texts])
        rows, buckets, counts = hashed_term_counts(
            words.owner, words.hashes(), self.hash_bits
        )
        values = counts / np.sqrt(np.bincount(rows, counts**2))[rows]
        points = np.column_stack(
            [
                np.bincount(rows, values * direction[buckets], len(texts))
                for direction in directions
            ]
        )
        # Projected unit vectors are standard normal, so a logistic approximation of the CDF spreads them evenly over the grid.
        grid_coords = (1 << self.bits) / (1 + np.exp(-1.702 * points))
        return hilbert_index(np.minimum(grid_coords, (1 << self.bits) - 1), self.bits)


def pack_along_curve(
    documents: DataFrame,
    tokenizer: Tokenizer,
    sequence_length: int = 1024,
    end_id: int = 0,
    curve: HilbertCurve = HilbertCurve(),
) -> DataFrame:
    """Split ``doc_id, text`` rows into segments that fill consecutive sequences, numbered from 0.

    Each document is encoded as its token ids followed by ``end_id``, for a total of ``doc_tokens``. A segment holds
    ``length`` tokens beginning at ``start``, as little-endian uint32 ``token_ids``, and is placed at ``offset`` in
    ``sequence_id``. The result is independent of the input partitioning.

    A null or empty text is encoded as just ``end_id``, and a long text spans as many sequences as it needs. Ties on
    the curve key are broken by ``doc_id``, nulls first. A duplicate row is packed again with the next ``repetition``
    number. Each repetition gets its own pass along the curve, which keeps copies of a document apart. Other
    columns are ignored, and empty input produces empty output.
    """
    if sequence_length < 1:
        raise ValueError("A sequence must hold at least one token.")
    storage_dtype = (
        np.dtype("<u2")
        if max(tokenizer.n_ids - 1, end_id) < 1 << 16
        else TOKEN_ID_DTYPE
    )
    encoded = materialize(
        _encode_documents(documents, tokenizer, end_id, curve, storage_dtype)
    )
    # Sort only keys and lengths. The token ids are shuffled once, in the join with their positions.
    numbered = materialize(
        with_row_number(encoded.drop("ids"), ["row_hash"], ["serial"], "repetition")
    )
    positions = with_exclusive_prefix_sums(
        numbered,
        [],
        ["repetition", "curve_key", "doc_id", "row_hash"],
        position="doc_tokens",
    )

    def segment_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _split_into_segments(batch, sequence_length, storage_dtype)
            for batch in split_batches(batches, "ids")
        )

    return positions.join(encoded.select("serial", "ids"), "serial").mapInArrow(
        segment_batches, _SEGMENT_SCHEMA
    )


def assemble_sequences(
    segments: DataFrame, sequence_length: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Concatenate segments into ``sequence_id, n_tokens, doc_ids, offsets, token_ids``, padded to ``sequence_length``.

    ``offsets`` holds the start position of each entry in ``doc_ids``, for building attention masks.
    """
    padding = lit(np.array([pad_id], TOKEN_ID_DTYPE).tobytes())
    sorted_segments = expr(
        "sort_array(collect_list(struct(offset, doc_id, token_ids))) AS parts"
    )
    sequences = segments.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_segments
    )
    token_ids = aggregate(
        "parts.token_ids", lit(b""), lambda acc, segment: concat(acc, segment)
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        col("parts.doc_id").alias("doc_ids"),
        col("parts.offset").alias("offsets"),
        rpad(token_ids, sequence_length * TOKEN_ID_DTYPE.itemsize, padding).alias(
            "token_ids"
        ),
    )


def _encode_documents(
    documents: DataFrame,
    tokenizer: Tokenizer,
    end_id: int,
    curve: HilbertCurve,
    storage_dtype: np.dtype,
) -> DataFrame:
    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = tokenizer.encoder()
        directions = curve.directions()
        end_token_bytes = np.array([end_id], storage_dtype).tobytes()
        for batch in split_batches(batches, "text", ENCODE_BATCH_BYTES):
            token_ids, offsets = encode(batch["text"].to_pylist())
            curve_keys = [
                curve.keys(chunk["text"].to_pylist(), directions)
                for chunk in split_batches([batch], "text")
            ]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "row_hash": batch["row_hash"],
                    "curve_key": np.concatenate(curve_keys),
                    "doc_tokens": np.diff(offsets) + 1,
                    "ids": [
                        tokens.tobytes() + end_token_bytes
                        for tokens in np.split(
                            token_ids.astype(storage_dtype), offsets[1:-1]
                        )
                    ],
                }
            )

    rows = documents.select(
        col("doc_id").cast("long"),
        xxhash64("doc_id", "text").alias("row_hash"),
        text_bytes(),
    )
    encoded = rows.mapInArrow(
        encode_batches,
        "doc_id BIGINT, row_hash BIGINT, curve_key BIGINT, doc_tokens BIGINT, ids BINARY",
    )
    return encoded.withColumn("serial", monotonically_increasing_id())


def _split_into_segments(
    batch: pa.RecordBatch, sequence_length: int, storage_dtype: np.dtype
) -> pa.RecordBatch:
    doc_starts = batch["position"].to_numpy()
    doc_ends = doc_starts + batch["doc_tokens"].to_numpy()
    n_segments = (doc_ends - 1) // sequence_length - doc_starts // sequence_length + 1
    doc_indices = np.repeat(np.arange(len(batch)), n_segments)
    sequence_ids = concat_ranges(doc_starts // sequence_length, n_segments)
    segment_starts = np.maximum(doc_starts[doc_indices], sequence_ids * sequence_length)
    lengths = (
        np.minimum(doc_ends[doc_indices], (sequence_ids + 1) * sequence_length)
        - segment_starts
    )

    token_ids = np.frombuffer(b"".join(batch["ids"].to_pylist()), storage_dtype).astype(
        TOKEN_ID_DTYPE
    )
    return pa.record_batch(
        {
            **{
                name: batch[name].take(doc_indices)
                for name in ("doc_id", "repetition", "curve_key", "doc_tokens")
            },
            "start": segment_starts - doc_starts[doc_indices],
            "length": lengths,
            "sequence_id": sequence_ids,
            "offset": segment_starts % sequence_length,
            "token_ids": [
                segment.tobytes()
                for segment in np.split(token_ids, np.cumsum(lengths)[:-1])
            ],
        }
    )
