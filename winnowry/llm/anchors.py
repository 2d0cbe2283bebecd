"""Select anchor hashes (minimizers) for each text, so that identical word windows always share an anchor.

A window's anchor is the minimum hash of its word n-grams, as in winnowing (Schleimer, Wilkerson and Aiken,
2003). Adjacent windows usually share an anchor, so there are far fewer anchors than windows, and a window whose
anchor occurs at only one position cannot have a duplicate.
"""

from typing import NamedTuple

import numpy as np

from winnowry.llm.batches import run_starts
from winnowry.llm.words import Words, mix64

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_POSITION_MASK = np.uint64(0xFFFFFFFF)


class WindowSpans(NamedTuple):
    """Spans of consecutive windows that share an ``anchor``.

    Each span starts at word index ``first`` and covers ``n_windows`` windows. ``n_places`` is the number of
    distinct anchor positions it adds to those of the preceding spans.
    """

    anchor: np.ndarray
    first: np.ndarray
    n_windows: np.ndarray
    n_places: np.ndarray


def compute_anchored_spans(words: Words, window_size: int) -> WindowSpans:
    """Group the windows of each text into spans of consecutive windows with the same anchor."""
    starts = words.window_starts(window_size)
    if not len(starts):
        return WindowSpans(starts, starts, starts, starts)
    ngram_size = (window_size + 2) // 3
    hashes = _rolling_hashes(words.hashes(), ngram_size)
    anchor_positions = _sliding_argmin(hashes, window_size - ngram_size + 1)[starts]
    anchors = hashes[anchor_positions].view(np.int64)
    span_starts = run_starts(anchors, words.owner[starts])
    bounds = np.append(span_starts, len(starts))
    return WindowSpans(
        anchors[span_starts],
        starts[span_starts],
        np.diff(bounds),
        np.diff(run_starts(anchor_positions).searchsorted(bounds)),
    )


def _rolling_hashes(word_hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    hashes = np.zeros(len(word_hashes) - ngram_size + 1, np.uint64)
    for offset in range(ngram_size):
        hashes *= _HASH_MULTIPLIER
        hashes += word_hashes[offset : offset + len(hashes)]
    return mix64(hashes)


def _sliding_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the position of the minimum in each sliding window of ``width`` hashes.

    Only the upper 32 bits are compared, and ties resolve to the first position.
    """
    keys = hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        keys = np.minimum(keys[:-step], keys[step:])
        current_width = current_width + step
    return (keys & _POSITION_MASK).astype(np.int64)
