"""Word tokenization and hashing. Words are delimited by ASCII whitespace, and null text is treated as empty."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, regexp_extract_all

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Lowercases ASCII letters and replaces non-alphanumeric ASCII characters with spaces.
NORMALIZATION_TABLE = bytes(
    code if code > 0x7F or chr(code).isalnum() else 0x20 for code in range(256)
).lower()


def text_or_empty(column: str = "text") -> Column:
    return coalesce(column, lit(""))


def text_bytes(column: str = "text") -> Column:
    return text_or_empty(column).cast("binary").alias(column)


def extract_words(column: str = "text") -> Column:
    return regexp_extract_all(text_or_empty(column), lit(WORD_PATTERN), 0)


def normalized_words(text: bytes) -> list[bytes]:
    """Split text into runs of alphanumeric and non-ASCII characters, lowercasing ASCII letters."""
    return text.translate(NORMALIZATION_TABLE).split()


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function on 64-bit integers."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


class Words:
    """The words of a batch of UTF-8 texts, indexed across the batch and stored without per-word Python objects.

    Word ``i`` is ``data[starts[i]:ends[i]]`` and belongs to text ``owner[i]``. Text ``t`` starts at byte
    ``text_starts[t]`` and contains the words in ``[first[t], first[t + 1])``.
    """

    def __init__(self, texts: Sequence[bytes]):
        self.data = b" ".join([b"", *texts, b" " * 8])
        self._bytes = np.frombuffer(self.data, np.uint8)
        self._blank = (self._bytes == 0x20) | (
            (self._bytes >= 0x09) & (self._bytes <= 0x0D)
        )
        boundaries = np.flatnonzero(self._blank[1:] != self._blank[:-1]) + 1
        self.starts = boundaries[0::2]
        self.ends = boundaries[1::2]
        self.text_starts = np.cumsum([1, *(len(text) + 1 for text in texts)])
        self.first = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(self.first)
        self.owner = np.repeat(np.arange(len(texts)), self.counts)

    def __len__(self) -> int:
        return len(self.starts)

    def hashes(self, max_bytes: int | None = None) -> np.ndarray:
        """Return a fast hash of each word, or of its first ``max_bytes`` bytes.

        Only the length and the first and last eight bytes are hashed, so different words can collide.
        """
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        ends = (
            np.minimum(self.ends, self.starts + max_bytes) if max_bytes else self.ends
        )
        lengths = (ends - self.starts).astype(np.uint64)
        hashes = mix64(
            (uint64_view[self.starts] << (64 - 8 * np.minimum(lengths, 8))) + lengths
        )
        long_words = np.flatnonzero(lengths > 8)
        hashes[long_words] = mix64(
            hashes[long_words] ^ uint64_view[ends[long_words] - 8]
        )
        return hashes

    def numbers(self) -> np.ndarray:
        """Dictionary-encode the words as zero-based ids. Within this batch, only identical words share an id."""
        offsets = np.concatenate([[0], np.cumsum(self.ends - self.starts)])
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(self._bytes[~self._blank])]
        return (
            pa.Array.from_buffers(pa.large_binary(), len(self), buffers)
            .dictionary_encode()
            .indices.to_numpy()
        )

    def window_starts(self, length: int) -> np.ndarray:
        """Return the start index of every window of ``length`` consecutive words within a single text."""
        end_text_ids = self.owner[length - 1 :]
        return np.flatnonzero(self.owner[: len(end_text_ids)] == end_text_ids)

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> list[bytes]:
        """Return the text of each word range ``[starts[i], ends[i])``, preserving whitespace between words."""
        return [
            self.data[a:b]
            for a, b in zip(self.starts[starts].tolist(), self.ends[ends - 1].tolist())
        ]


def hashed_term_counts(
    row_ids: np.ndarray, hashes: np.ndarray, bits: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Count each row's terms in ``2 ** bits`` hash buckets. Return ``row, bucket, count``, sorted by row and bucket."""
    buckets = (hashes >> np.uint64(64 - bits)).astype(np.int64)
    packed_keys, counts = np.unique(row_ids << bits | buckets, return_counts=True)
    return packed_keys >> bits, packed_keys & ((1 << bits) - 1), counts
