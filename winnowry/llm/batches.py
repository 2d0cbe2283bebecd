"""Helpers for converting between Arrow batches and NumPy arrays within tasks, in size-bounded chunks."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 512 * 1024


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks with at most ``max_bytes`` of ``column`` data, not counting each chunk's last row."""
    for batch in batches:
        lengths = (
            pc.binary_length(batch[column]).fill_null(0).to_numpy().astype(np.int64)
        )
        for start, end in run_bounds((np.cumsum(lengths) - lengths) // max_bytes):
            yield batch.slice(start, end - start)


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of identical rows across the equal-length ``columns``."""
    is_run_start = np.ones(len(columns[0]), bool)
    is_run_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_run_start)


def run_bounds(*columns: np.ndarray) -> Iterator[tuple[int, int]]:
    """Return the start and exclusive end index of each run of identical rows across ``columns``."""
    return pairwise([*run_starts(*columns).tolist(), len(columns[0])])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length pair."""
    return np.arange(lengths.sum()) + np.repeat(
        starts - (np.cumsum(lengths) - lengths), lengths
    )


def to_list_array(
    row_indices: np.ndarray, values: np.ndarray | pa.Array, n_rows: int
) -> pa.ListArray:
    """Group ``values`` into ``n_rows`` lists by ``row_indices``, which must be sorted in ascending order."""
    return pa.ListArray.from_arrays(
        np.searchsorted(row_indices, np.arange(n_rows + 1)).astype(np.int32), values
    )
