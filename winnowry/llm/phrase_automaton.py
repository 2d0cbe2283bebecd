"""Word-level multi-phrase matching over batches of texts, using an Aho-Corasick automaton."""

from collections.abc import Sequence
from itertools import chain, pairwise

import ahocorasick
import numpy as np

from winnowry.llm.words import Words

# State transitions are searched linearly, so each word is encoded as two symbols, the first from a small alphabet.
_FIRST_ALPHABET_SIZE = 32
_TEXT_SEPARATOR = "\x01\x01"


def phrase_coverage_mask(
    texts: Sequence[bytes], phrases: Sequence[bytes]
) -> np.ndarray:
    """Return a boolean mask over the concatenated words of ``texts``, true where a word is part of a phrase match.

    Phrases match whole words, regardless of the whitespace between them. A match never spans two texts.
    """
    words = Words([*texts, *phrases])
    n_words = words.first[len(texts)]
    if not phrases:
        return np.zeros(n_words, bool)
    encoded = _encode_as_symbols(words)

    automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
    for phrase in encoded[len(texts) :]:
        automaton.add_word(phrase)
    automaton.make_automaton()

    stream = _TEXT_SEPARATOR.join(encoded[: len(texts)])
    last_symbol_indices, match_lengths = (
        np.fromiter(chain.from_iterable(automaton.iter(stream)), np.int64)
        .reshape(-1, 2)
        .T
    )
    # Each text separator occupies one word position in the stream.
    word_positions = np.arange(n_words) + words.owner[:n_words]
    match_ends = word_positions.searchsorted(last_symbol_indices // 2) + 1
    coverage_deltas = np.bincount(
        match_ends - match_lengths // 2, minlength=n_words + 1
    ) - np.bincount(match_ends, minlength=n_words + 1)
    return np.cumsum(coverage_deltas)[:-1] > 0


def _encode_as_symbols(words: Words) -> list[str]:
    """Encode each text as two symbols per word. The two alphabets are disjoint, so a match cannot start mid-word."""
    second, first = np.divmod(words.numbers(), _FIRST_ALPHABET_SIZE)
    symbols = np.column_stack([first + 2, second + 2 + _FIRST_ALPHABET_SIZE]).astype(
        "<u4"
    )
    encoded = symbols.tobytes().decode("utf-32-le", "surrogatepass")
    return [
        encoded[2 * start : 2 * end] for start, end in pairwise(words.first.tolist())
    ]
