"""Encode text to token ids using a ``tokenizers`` definition file. The file is read on the driver, not on executors."""

import json
import os
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
import tokenizers

from winnowry.llm.batches import concat_ranges

DEFAULT_TOKENIZER_FILE = "byte_bpe_50k.json"
# Words are deduplicated within a batch, so larger batches save more encoding work.
ENCODE_BATCH_BYTES = 8 * 1024 * 1024

# The regex that the byte-level pre-tokenizer uses to split text before applying BPE merges.
_BYTE_LEVEL_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# This separator cannot occur inside a word, because the text would be split at its space.
_WORD_SEPARATOR = "< >"


class EncodedTexts(NamedTuple):
    """The concatenated token ids of a batch of texts. Text ``t`` is ``ids[bounds[t]:bounds[t + 1]]``."""

    ids: np.ndarray
    bounds: np.ndarray


@dataclass(frozen=True)
class Tokenizer:
    """Produces the same ids as ``tokenizers``, adding no special tokens and treating any in the input as plain text.

    For plain byte-level BPE, a much faster path encodes each distinct word once with ``tiktoken``, using ``ranks``.
    """

    definition: str
    n_ids: int
    ranks: dict[bytes, int] | None

    @classmethod
    def load(cls, path: str | None = None) -> "Tokenizer":
        """Load a tokenizer definition, by default ``byte_bpe_50k.json`` in the ``TOKENIZER_DIR`` directory."""
        file = (
            Path(path)
            if path
            else Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER_FILE)
        )
        hf_tokenizer = tokenizers.Tokenizer.from_file(str(file))
        hf_tokenizer.no_truncation()
        hf_tokenizer.no_padding()
        definition = hf_tokenizer.to_str()
        return cls(
            definition,
            max(hf_tokenizer.get_vocab().values()) + 1,
            _byte_ranks(json.loads(definition)),
        )

    def encoder(self) -> Callable[[Sequence[bytes]], EncodedTexts]:
        """Build a function that encodes UTF-8 texts. Setup takes time, so call this once per task."""
        if self.ranks is None:
            return self._encode_whole
        encoding = tiktoken.Encoding(
            "bpe",
            pat_str=_BYTE_LEVEL_PATTERN,
            mergeable_ranks=self.ranks,
            special_tokens={_WORD_SEPARATOR: self.n_ids},
        )

        def encode(texts: Sequence[bytes]) -> EncodedTexts:
            words, word_offsets = _split_words(texts)
            delimited = pc.binary_join_element_wise(
                words.dictionary, *pa.array(["", _WORD_SEPARATOR], pa.large_binary())
            )
            try:
                vocabulary = (
                    delimited.buffers()[2].to_pybytes().decode(errors="replace")
                )
                ids = encoding.encode_to_numpy(vocabulary, allowed_special="all")
            except ValueError:
                # tiktoken's regex engine overflows its stack on about a million consecutive whitespace characters.
                return self._encode_whole(texts)
            ends = np.flatnonzero(ids == self.n_ids)
            word_ids = words.indices.to_numpy()
            lengths = (np.diff(ends, prepend=-1) - 1)[word_ids]
            return EncodedTexts(
                ids[concat_ranges(ends[word_ids] - lengths, lengths)],
                np.append(0, np.cumsum(lengths))[word_offsets],
            )

        return encode

    def _encode_whole(self, texts: Sequence[bytes]) -> EncodedTexts:
        hf_tokenizer = tokenizers.Tokenizer.from_str(self.definition)
        hf_tokenizer.encode_special_tokens = True
        ids = [
            np.uint32(
                hf_tokenizer.encode(
                    text.decode(errors="replace"), add_special_tokens=False
                ).ids
            )
            for text in texts
        ]
        return EncodedTexts(np.concatenate(ids), np.cumsum([0, *map(len, ids)]))


def _split_words(texts: Sequence[bytes]) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split texts into independently encodable words, and return them with the word offset of each text.

    The pre-tokenizer always splits before a space that is adjacent to a printable non-space character.
    """
    data = np.frombuffer(b"".join(texts), np.uint8)
    text_starts = np.cumsum([0, *map(len, texts)])
    is_printable = (data > 0x20) & (data < 0x7F)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-2] = (data[1:-1] == 0x20) & (is_printable[:-2] | is_printable[2:])
    is_boundary[text_starts - 1] = False
    is_boundary[text_starts] = True
    boundaries = np.flatnonzero(is_boundary)
    words = pa.Array.from_buffers(
        pa.large_binary(),
        len(boundaries) - 1,
        [None, pa.py_buffer(boundaries), pa.py_buffer(data)],
    )
    return words.dictionary_encode(), boundaries.searchsorted(text_starts)


def _byte_ranks(definition: dict) -> dict[bytes, int] | None:
    """Map token bytes to ids, or return None unless the definition is a plain byte-level BPE with ids in merge order."""
    model = definition["model"]
    pre_tokenizer = definition["pre_tokenizer"] or {}
    is_plain_bpe = (
        (model["type"], pre_tokenizer.get("type")) == ("BPE", "ByteLevel")
        and pre_tokenizer["use_regex"]
        and not (pre_tokenizer["add_prefix_space"] or definition["normalizer"])
        and not (
            model["dropout"]
            or model["continuing_subword_prefix"]
            or model["end_of_word_suffix"]
        )
        and all(token["special"] for token in definition["added_tokens"])
    )
    if not is_plain_bpe:
        return None
    # Byte-level vocabularies map printable non-space bytes to themselves, and the rest to code points from U+0100 up.
    printable = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != 0x20
    ]
    non_printable = sorted(set(range(256)) - set(printable))
    char_to_byte = {chr(byte): byte for byte in printable} | {
        chr(256 + index): byte for index, byte in enumerate(non_printable)
    }
    vocab = model["vocab"]
    merged_tokens = ["".join(pair) for pair in model["merges"]]
    merged_ids = [vocab[token] for token in merged_tokens]
    if merged_ids != sorted(set(merged_ids)) or not char_to_byte.keys() <= vocab.keys():
        return None
    return {
        bytes(map(char_to_byte.get, token)): vocab[token]
        for token in (*char_to_byte, *merged_tokens)
    }
