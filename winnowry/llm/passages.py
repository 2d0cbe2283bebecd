"""Exact passage deduplication: remove every passage that occurs more than once in a corpus.

1. Split the documents into fixed-size shards and count their anchors. Only the span around a repeated anchor can
   be part of a duplicate passage.
2. Group those candidate spans by anchor and compare them word by word to verify the duplicates. Each span is
   shuffled once per shard, without positions, regardless of how often it occurs in that shard.
3. For each shard, build an Aho-Corasick automaton from its verified passages and scan all of the shard's documents
   to locate every occurrence.

Automaton size is bounded by shard size, nothing is broadcast, and hashes only determine where text is compared.
"""

import functools
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, struct
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from winnowry.llm.anchors import compute_anchored_spans
from winnowry.llm.batches import (
    to_list_array,
    split_batches,
    concat_ranges,
    run_starts,
    run_bounds,
)
from winnowry.llm.phrase_automaton import phrase_coverage_mask
from winnowry.llm.words import Words
from winnowry.operators.joins import lookup_join
from winnowry.workspace import materialize, materialized, get_shuffle_task_count

REPORT_SCHEMA = "n_words BIGINT, n_removed BIGINT, removed ARRAY<STRUCT<start: BIGINT, end: BIGINT>>"
REPORT_COLUMNS = ("n_words", "n_removed", "removed")

# Bounds on the number of spans compared in one group.
_MIN_GROUP, _MAX_GROUP = 256, 16_384
_GROUPS_PER_TASK = 4

_SPAN_SCHEMA = pa.schema(
    {
        "shard": pa.int64(),
        "anchor": pa.int64(),
        "text": pa.binary(),
        "copies": pa.int64(),
    }
)


def remove_repeated_passages(
    documents: DataFrame, window: int = 35, shard_bytes: int = 256 * 1024
) -> DataFrame:
    """Remove from ``text`` every run of ``window`` consecutive words that also occurs at another position.

    All occurrences are removed, including repeats within one document. Windows are matched against the original
    input and never span documents. Matching ignores whitespace differences, and the remaining text keeps its
    original whitespace. Every row is returned with its other columns, plus ``n_words``, ``n_removed`` and the
    ``removed`` word ranges; these three replace any existing columns with the same names.

    Null texts stay null, texts shorter than a window are unchanged, and long texts are searched in full. Duplicate
    rows count as repeats of each other. No id column is required, and empty input produces empty output.
    """
    report = _deduplicate_passages(documents, window, shard_bytes)
    passthrough_columns = (
        name for name in documents.columns if name.lower() not in REPORT_COLUMNS
    )
    return report.select(
        *(col("row")[name].alias(name) for name in passthrough_columns), *REPORT_COLUMNS
    )


def drop_repeated_passages(
    documents: DataFrame, window: int = 35, shard_bytes: int = 256 * 1024
) -> DataFrame:
    """Like ``remove_repeated_passages``, but return only the input columns and drop rows whose words were all removed."""
    return (
        _deduplicate_passages(documents, window, shard_bytes)
        .where("n_removed = 0 OR n_removed < n_words")
        .select("row.*")
    )


def _deduplicate_passages(
    documents: DataFrame, window: int, shard_bytes: int
) -> DataFrame:
    if window < 1:
        raise ValueError("A window must hold at least one word.")
    row_without_text = struct("*").withField("text", lit("")).alias("row")
    rows = documents.select(row_without_text, col("text").cast("binary"))
    schema = _extend_schema(
        rows, "shard BIGINT, anchors ARRAY<STRUCT<anchor: BIGINT, n_places: BIGINT>>"
    )
    sharded = materialize(
        rows.mapInArrow(
            functools.partial(_shard_and_anchor, window, shard_bytes), schema
        )
    )

    passages = _find_repeated_passages(sharded, window)
    shards = (
        sharded.select("shard", "row", "text")
        .groupBy("shard")
        .cogroup(passages.groupBy("shard"))
    )
    report = shards.applyInArrow(
        _remove_shard_passages, _extend_schema(rows, REPORT_SCHEMA)
    )
    return report.withColumn(
        "row", col("row").withField("text", col("text").cast("string"))
    )


def _find_repeated_passages(sharded: DataFrame, window: int) -> DataFrame:
    """Return ``shard, text`` passages that consist of repeated windows and together cover all of them in each shard."""
    anchors = sharded.selectExpr("shard", "inline(anchors)")
    anchor_counts = anchors.groupBy("anchor").agg(F.sum("n_places").alias("total"))
    with materialized(anchor_counts.where("total > 1")) as repeated_anchors:
        n_occurrences = repeated_anchors.agg(F.sum("total")).first()[0] or 0
        target_group_size = n_occurrences // (
            _GROUPS_PER_TASK * get_shuffle_task_count(sharded.sparkSession)
        )
        group_size = min(max(target_group_size, _MIN_GROUP), _MAX_GROUP)
        hot_flags = repeated_anchors.selectExpr(
            "anchor", f"total > {group_size} AS hot"
        )
        candidate_anchors = materialize(
            lookup_join(anchors.drop("n_places"), hot_flags, ["anchor"])
        )

    shards = (
        sharded.select("shard", "text")
        .groupBy("shard")
        .cogroup(candidate_anchors.groupBy("shard"))
    )
    candidate_spans = shards.applyInArrow(
        lambda shard, candidates: _extract_candidate_spans(window, shard, candidates),
        from_arrow_schema(_SPAN_SCHEMA),
    )
    with materialized(candidate_spans) as spans:
        # Hot anchors are too frequent for one task, so their spans arrive as individual windows for Spark to count.
        hot_windows = spans.where("anchor IS NULL")
        repeated_windows = materialize(
            hot_windows.groupBy("text")
            .agg(F.sum("copies").alias("total"))
            .where("total > 1")
        )
        hot_passages = lookup_join(
            hot_windows.select("shard", "text"),
            repeated_windows.select("text"),
            ["text"],
            salt_by=["shard"],
        )

        anchored_spans = spans.where("anchor IS NOT NULL")
        grouped = anchored_spans.withColumn(
            "anchor", pmod("anchor", 1 + n_occurrences // group_size)
        ).groupBy("anchor")
        verified_passages = grouped.applyInArrow(
            lambda group: _verify_repeated_windows(window, group),
            "shard BIGINT, text BINARY",
        )
        return materialize(verified_passages.unionByName(hot_passages))


def _extend_schema(df: DataFrame, columns_ddl: str) -> StructType:
    return StructType([*df.schema.toNullable(), *StructType.fromDDL(columns_ddl)])


def _get_text_bytes(rows: pa.Table | pa.RecordBatch) -> list[bytes]:
    return rows["text"].fill_null(b"").to_pylist()


def _shard_and_anchor(
    window: int, shard_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for shard, batch in enumerate(
        split_batches(batches, "text", shard_bytes),
        TaskContext.get().partitionId() << 32,
    ):
        words = Words(_get_text_bytes(batch))
        spans = compute_anchored_spans(words, window)
        anchors = pa.StructArray.from_arrays(
            [spans.anchor, spans.n_places], ["anchor", "n_places"]
        )
        batch = batch.append_column("shard", pa.repeat(shard, len(batch)))
        yield batch.append_column(
            "anchors", to_list_array(words.owner[spans.first], anchors, len(batch))
        )


def _extract_candidate_spans(
    window: int, shard: pa.Table, candidates: pa.Table
) -> pa.Table:
    """Return a shard's distinct spans with a repeated anchor. Spans with a hot anchor become null-anchor windows."""
    words = Words(_get_text_bytes(shard))
    anchors, span_starts, n_windows, _ = compute_anchored_spans(words, window)
    is_hot = np.isin(anchors, candidates.filter(candidates["hot"])["anchor"].to_numpy())
    keep_whole = np.isin(anchors, candidates["anchor"].to_numpy()) & ~is_hot

    span_counts = Counter(
        zip(
            anchors[keep_whole].tolist(),
            words.spans(
                span_starts[keep_whole],
                (span_starts + n_windows + window - 1)[keep_whole],
            ),
        )
    )
    window_starts = concat_ranges(span_starts[is_hot], n_windows[is_hot])
    for text, count in Counter(
        words.spans(window_starts, window_starts + window)
    ).items():
        span_counts[None, b" ".join(text.split())] += count
    columns = [
        [anchor for anchor, _ in span_counts],
        [text for _, text in span_counts],
        list(span_counts.values()),
    ]
    return pa.table(
        [pa.repeat(shard["shard"][0], len(span_counts)), *columns], schema=_SPAN_SCHEMA
    )


def _verify_repeated_windows(window: int, spans: pa.Table) -> pa.Table:
    """Compare the windows in a group of candidate spans and return each span's runs of repeated windows."""
    encoded_spans = spans["text"].combine_chunks().dictionary_encode()
    span_counts = np.bincount(
        encoded_spans.indices.to_numpy(), spans["copies"].to_numpy()
    )
    words = Words(encoded_spans.dictionary.to_pylist())
    window_starts = words.window_starts(window)

    word_ids = np.lib.stride_tricks.sliding_window_view(words.numbers(), window)[
        window_starts
    ]
    windows = pa.Array.from_buffers(
        pa.binary(word_ids.itemsize * window),
        len(window_starts),
        [None, pa.py_buffer(word_ids)],
    )
    window_ids = windows.dictionary_encode().indices.to_numpy()
    repeated_starts = window_starts[
        np.bincount(window_ids, span_counts[words.owner[window_starts]])[window_ids] > 1
    ]

    run_offsets = run_starts(
        repeated_starts - np.arange(len(repeated_starts)), words.owner[repeated_starts]
    )
    passage_starts = repeated_starts[run_offsets]
    passages = pa.array(
        words.spans(
            passage_starts,
            passage_starts
            + np.diff(run_offsets, append=len(repeated_starts))
            + window
            - 1,
        ),
        pa.binary(),
    )
    passages_by_span = to_list_array(
        words.owner[passage_starts], passages, len(span_counts)
    ).take(encoded_spans.indices)
    return pa.table(
        {
            "shard": spans["shard"].take(pc.list_parent_indices(passages_by_span)),
            "text": passages_by_span.flatten(),
        }
    )


def _remove_shard_passages(shard: pa.Table, passages: pa.Table) -> pa.Table:
    texts = _get_text_bytes(shard)
    words = Words(texts)
    is_covered = phrase_coverage_mask(texts, passages["text"].unique().to_pylist())
    bounds = np.append(run_starts(is_covered, words.owner), len(words))
    is_removed = is_covered[bounds[:-1]]
    starts = bounds[:-1][is_removed]
    ends = bounds[1:][is_removed]
    doc_indices = words.owner[starts]

    cleaned_texts = shard["text"].to_pylist()
    for begin, end in run_bounds(doc_indices):
        cleaned_texts[doc_indices[begin]] = _remove_word_ranges(
            words, doc_indices[begin], starts[begin:end], ends[begin:end]
        )
    removed_ranges = pa.StructArray.from_arrays(
        [starts - words.first[doc_indices], ends - words.first[doc_indices]],
        ["start", "end"],
    )
    return pa.table(
        {
            "row": shard["row"],
            "text": pa.array(cleaned_texts, pa.binary()),
            "n_words": words.counts,
            "n_removed": np.bincount(words.owner[is_covered], minlength=len(texts)),
            "removed": to_list_array(doc_indices, removed_ranges, len(texts)),
        }
    )


def _remove_word_ranges(
    words: Words, doc_index: int, starts: np.ndarray, ends: np.ndarray
) -> bytes:
    """Remove word ranges from a text, each with its trailing whitespace, or its leading whitespace if it ends the text."""
    parts, cursor = [], words.text_starts[doc_index]
    for start, end in zip(starts, ends):
        parts.append(words.data[cursor : words.starts[start]])
        if end == words.first[doc_index + 1]:
            return b"".join(parts).rstrip()
        cursor = words.starts[end]
    return b"".join([*parts, words.data[cursor : words.text_starts[doc_index + 1] - 1]])
