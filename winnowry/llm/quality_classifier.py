"""Predict document quality grades with an ordinal regression model trained on a rated subset.

Each text is represented by hashed features: its words and word stems, its word shape frequencies, and its binned
length and repetition rate. All grades share one weight vector, so every rating informs every threshold, and the
probability of reaching a higher grade never exceeds that of reaching a lower one.
"""

import functools
import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    explode,
    expr,
    greatest,
    lit,
    when,
    xxhash64,
)

from winnowry.llm.batches import to_list_array, split_batches
from winnowry.llm.ordinal import OrdinalModel, SparseRows, fit_ordinal
from winnowry.llm.words import (
    NORMALIZATION_TABLE,
    Words,
    hashed_term_counts,
    mix64,
    text_bytes,
)
from winnowry.workspace import materialized

_STEM_BYTES = (5, 7)
# A term that occurs once in a text of typical length has a feature value of 1.
_TYPICAL_WORDS = 300
_LENGTH_DAMPING = 0.4
_MAX_TERM_VALUE = 3
# Scale the shape frequencies (below 1) and the two binned features to be comparable with a text's many term features.
_SHAPE_SCALE, _BAND_VALUE = 10, 3.0
_REPETITION_BANDS = 5
_TRIGRAM_HASH_BITS = 32
# A word shape preserves punctuation and reduces other bytes to their class: lowercase, uppercase or digit.
_LOWERCASE_BYTES = string.ascii_lowercase.encode() + bytes(range(0x80, 0x100))
_WORD_SHAPE_TABLE = bytes.maketrans(
    _LOWERCASE_BYTES + (string.ascii_uppercase + string.digits).encode(),
    b"a" * len(_LOWERCASE_BYTES)
    + b"A" * len(string.ascii_uppercase)
    + b"0" * len(string.digits),
)

_SparseEntries = tuple[np.ndarray, np.ndarray, np.ndarray]


@dataclass(frozen=True)
class TrainingConfig:
    """Settings for training on at most ``max_rows`` rated documents, sampled by hashing ``seed`` and their ids.

    A hash bucket gets a weight only if the likelihood-ratio statistic between its presence and the grade reaches
    ``min_evidence``, and the stronger the association, the less its weight is penalised. Otherwise the model would
    overfit to a text's many rare words instead of learning its few informative ones.
    """

    max_rows: int = 20_000
    hash_bits: int = 20
    min_evidence: float = 14.0
    penalty: float = 1.0
    max_steps: int = 300
    seed: int = 0


def extract_text_features(texts: Sequence[bytes], hash_bits: int) -> SparseRows:
    """Return the term, word shape and binned features as sparse entries sorted by row."""
    words = Words([text.translate(NORMALIZATION_TABLE) for text in texts])
    hashes = words.hashes()
    feature_groups = [
        _terms(words, hashes, hash_bits),
        _word_shape_features(texts, hash_bits),
        _binned_features(words, hashes, hash_bits),
    ]
    rows, buckets, values = map(np.concatenate, zip(*feature_groups))
    order = np.argsort(rows, kind="stable")
    return SparseRows(rows[order], buckets[order], values[order], len(texts))


def _terms(words: Words, hashes: np.ndarray, hash_bits: int) -> _SparseEntries:
    """Weight words and stems by roughly the square root of their frequency, capped so function words don't dominate."""
    term_hashes = [hashes, *map(words.hashes, _STEM_BYTES)]
    rows, buckets, counts = hashed_term_counts(
        np.tile(words.owner, len(term_hashes)), np.concatenate(term_hashes), hash_bits
    )
    length_norm = (
        _TYPICAL_WORDS / np.maximum(words.counts, _TYPICAL_WORDS / 10)
    ) ** _LENGTH_DAMPING
    return (
        rows,
        buckets,
        np.minimum(np.sqrt(counts) * length_norm[rows], _MAX_TERM_VALUE),
    )


def _word_shape_features(texts: Sequence[bytes], hash_bits: int) -> _SparseEntries:
    """Weight word shapes by the square root of their frequency, both in full and without lowercase letters to ignore length."""
    full_shapes, short_shapes = (
        Words([text.translate(_WORD_SHAPE_TABLE, deleted_bytes) for text in texts])
        for deleted_bytes in (b"", _LOWERCASE_BYTES)
    )
    shape_hashes = mix64(np.concatenate([full_shapes.hashes(), ~short_shapes.hashes()]))
    rows, buckets, counts = hashed_term_counts(
        np.concatenate([full_shapes.owner, short_shapes.owner]), shape_hashes, hash_bits
    )
    return rows, buckets, _SHAPE_SCALE * np.sqrt(counts / full_shapes.counts[rows])


def _binned_features(
    words: Words, hashes: np.ndarray, hash_bits: int
) -> _SparseEntries:
    """Return two binned features per text: its log length and its fraction of repeated word trigrams."""
    text_indices = np.arange(len(words.counts))
    starts = words.window_starts(3)
    trigram_hashes = (
        mix64(mix64(hashes[starts]) + hashes[starts + 1]) + hashes[starts + 2]
    )
    rows, _, trigram_counts = hashed_term_counts(
        words.owner[starts], trigram_hashes, _TRIGRAM_HASH_BITS
    )
    repetition_bins = (
        _REPETITION_BANDS
        * np.bincount(rows, trigram_counts - 1, len(text_indices))
        // np.maximum(words.counts, 1)
    )
    bins = np.concatenate(
        [repetition_bins, _REPETITION_BANDS + np.log2(1 + words.counts)]
    ).astype(np.uint64)
    rows, buckets, counts = hashed_term_counts(
        np.tile(text_indices, 2), mix64(~bins), hash_bits
    )
    return rows, buckets, _BAND_VALUE * counts


def fit_quality_classifier(
    documents: DataFrame, ratings: DataFrame, config: TrainingConfig = TrainingConfig()
) -> OrdinalModel | None:
    """Fit a model on ``doc_id, text`` and ``doc_id, grade``. Grades can be any numbers; the fit uses only their order.

    Multiple ratings of a document are reduced to their lower median, and rows with the same id are deduplicated to
    the minimum text. Ratings that contain a null or match no document are ignored. Returns ``None`` if no ratings
    remain. If there is only one distinct grade, the model always predicts it.
    """
    valid_ratings = ratings.selectExpr("doc_id", "double(grade) AS grade").dropna()
    median = expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY grade) AS grade")
    labels = (
        valid_ratings.groupBy("doc_id")
        .agg(median)
        .join(documents.select("doc_id").distinct(), "doc_id")
    )
    sample = labels.orderBy(xxhash64(lit(config.seed), "doc_id"), "doc_id").limit(
        config.max_rows
    )
    texts = documents.select("doc_id", text_bytes()).join(broadcast(sample), "doc_id")
    texts = texts.groupBy(col("doc_id").cast("long"), "grade").agg(
        F.min("text").alias("text")
    )

    def featurize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text"):
            rows, columns, values, n_rows = extract_text_features(
                batch["text"].to_pylist(), config.hash_bits
            )
            feature_arrays = (
                to_list_array(rows, array, n_rows)
                for array in (columns.astype(np.int32), values.astype(np.float32))
            )
            yield pa.record_batch(
                [batch["doc_id"], batch["grade"], *feature_arrays],
                ["doc_id", "grade", "columns", "values"],
            )

    schema = "doc_id BIGINT, grade DOUBLE, columns ARRAY<INT>, values ARRAY<FLOAT>"
    with materialized(texts.mapInArrow(featurize, schema)) as examples:
        buckets, evidence = _select_informative_buckets(examples, config.min_evidence)
        table = (
            examples.mapInArrow(functools.partial(_filter_buckets, buckets), schema)
            .toArrow()
            .sort_by("doc_id")
        )
    if not len(table):
        return None
    columns, values = (
        pc.list_flatten(table[name]).to_numpy() for name in ("columns", "values")
    )
    rows = pc.list_parent_indices(table["columns"]).to_numpy()
    # Scaling a feature up is equivalent to penalising its weight less.
    feature_indices = buckets.searchsorted(columns)
    scales = np.sqrt(evidence / config.min_evidence)
    features = SparseRows(
        rows, feature_indices, values * scales[feature_indices], len(table)
    )
    model = fit_ordinal(
        features,
        table["grade"].to_numpy(),
        len(buckets),
        config.penalty,
        config.max_steps,
    )
    return replace(
        model,
        weights=np.bincount(buckets, model.weights * scales, 1 << config.hash_bits),
    )


def _select_informative_buckets(
    examples: DataFrame, min_evidence: float
) -> tuple[np.ndarray, np.ndarray]:
    n_rows = max(examples.count(), 1)
    grade_priors = examples.groupBy("grade").agg((count("*") / n_rows).alias("share"))
    counts = (
        examples.select("grade", explode("columns").alias("bucket"))
        .groupBy("bucket", "grade")
        .count()
    )
    # Safe to broadcast: there are no more distinct grades than sampled documents.
    counts_by_bucket = counts.join(broadcast(grade_priors), "grade").groupBy("bucket")
    # Always keep buckets present in most texts: their signal is in their value, which a presence test cannot detect.
    evidence_floor = when(2 * F.sum("count") > n_rows, min_evidence)
    statistic = expr(
        "2 * (sum(count * ln(count / share)) - sum(count) * ln(sum(count)))"
    )
    evidence = greatest(statistic, evidence_floor).alias("evidence")
    selected = (
        counts_by_bucket.agg(evidence)
        .filter(col("evidence") >= min_evidence)
        .toArrow()
        .sort_by("bucket")
    )
    return selected["bucket"].to_numpy(), selected["evidence"].to_numpy()


def _filter_buckets(
    buckets: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        is_selected = pc.is_in(batch["columns"].flatten(), pa.array(buckets))
        rows = pc.list_parent_indices(batch["columns"]).filter(is_selected).to_numpy()
        feature_arrays = (
            to_list_array(rows, batch[name].flatten().filter(is_selected), len(batch))
            for name in ("columns", "values")
        )
        yield pa.record_batch(
            [batch["doc_id"], batch["grade"], *feature_arrays], batch.schema.names
        )


def predict_quality_grades(
    documents: DataFrame,
    model: OrdinalModel | None,
    min_grade: float,
    min_probability: float = 0.5,
) -> DataFrame:
    """Return ``doc_id, expected_grade, tail_probability, kept`` for each row.

    ``tail_probability`` is the probability that the grade is at least ``min_grade``, and a row is kept if that
    reaches ``min_probability``. If ``model`` is ``None``, both scores are null and every row is kept.

    Null and empty texts are scored as having no words, and long texts are scored in full. Duplicate rows and rows
    with a null id are scored normally. Other columns are ignored, and empty input produces empty output.
    """
    texts = documents.select(col("doc_id").cast("long"), text_bytes())
    if model is None:
        null_scores = (
            "double(NULL) AS expected_grade",
            "double(NULL) AS tail_probability",
        )
        return texts.selectExpr("doc_id", *null_scores, "true AS kept")
    hash_bits = len(model.weights).bit_length() - 1
    min_grade_index = model.grades.searchsorted(min_grade)

    def predict_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text"):
            tail_probabilities = model.tails(
                extract_text_features(batch["text"].to_pylist(), hash_bits)
            )
            columns = [
                batch["doc_id"],
                model.expected_grades(tail_probabilities),
                tail_probabilities[:, min_grade_index],
            ]
            yield pa.record_batch(
                columns, ["doc_id", "expected_grade", "tail_probability"]
            )

    predictions = texts.mapInArrow(
        predict_batches, "doc_id BIGINT, expected_grade DOUBLE, tail_probability DOUBLE"
    )
    return predictions.withColumn("kept", col("tail_probability") >= min_probability)
