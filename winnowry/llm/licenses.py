"""Detect license texts and notices in documents using templates whose mandatory wording must match exactly."""

import re
from collections.abc import Iterator, Mapping, Sequence
from importlib import resources

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import from_arrow_schema

from winnowry.llm.batches import split_batches
from winnowry.llm.template_automaton import Template
from winnowry.llm.words import normalized_words, text_bytes

# Phrases that identify a license anywhere in a document, mapped to their labels.
KEY_PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

_HEADING_PATTERN = re.compile(r"^== (\S+)$", re.MULTILINE)
_MATCH_LIST_TYPE = pa.list_(
    pa.struct({"label": pa.string(), "start": pa.int64(), "end": pa.int64()})
)
_SCAN_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "n_words": pa.int64(),
        "mentions": _MATCH_LIST_TYPE,
        "matches": _MATCH_LIST_TYPE,
        "score": pa.float64(),
    }
)

LicenseMatch = tuple[str, int, int]


def parse_templates(text: str) -> list[Template]:
    """Parse templates from text in which each follows a ``== LABEL`` heading. Several templates may share a label."""
    _, *parts = _HEADING_PATTERN.split(text)
    return [Template(label, markup) for label, markup in zip(parts[0::2], parts[1::2])]


def load_standard_templates() -> list[Template]:
    """Load the bundled templates for the full texts, file headers and one-line notices of common open licenses."""
    files = sorted(
        resources.files(__package__).joinpath("license_templates").iterdir(),
        key=lambda file: file.name,
    )
    return [
        template
        for file in files
        for template in parse_templates(file.read_text(encoding="utf-8"))
    ]


def find_licenses(
    documents: DataFrame,
    templates: Sequence[Template] | None = None,
    phrases: Mapping[str, str] = KEY_PHRASES,
) -> DataFrame:
    """Return ``doc_id, n_words, mentions, matches, score`` for each row of a ``doc_id, text`` DataFrame.

    Words are runs of digits, letters and non-ASCII characters. ``mentions`` contains every occurrence of the
    ``phrases``. ``matches`` contains the spans matched by ``templates``, with overlapping spans of the same label
    merged. Both are sorted arrays of ``label, start, end`` with zero-based word offsets. ``score`` is the fraction
    of words covered by matches: near 1 for a license file, low for a page with a notice.

    Null and empty texts have no mentions or matches and score 0; long texts are not truncated. Duplicate rows and
    rows with a null id are scanned like any other. Other columns are ignored, and empty input gives empty output.
    """
    templates = load_standard_templates() if templates is None else templates
    phrase_templates = [Template(label, phrase) for phrase, label in phrases.items()]

    def scan_text(text: bytes) -> tuple:
        words = normalized_words(text)
        vocabulary = set(words)
        matches = _merge_matches(_match_templates(templates, words, vocabulary))
        covered_spans = _merge_matches([("", start, end) for _, start, end in matches])
        score = sum(end - start for _, start, end in covered_spans) / max(len(words), 1)
        return (
            len(words),
            _match_templates(phrase_templates, words, vocabulary),
            matches,
            score,
        )

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text"):
            yield pa.record_batch(
                [batch["doc_id"], *zip(*map(scan_text, batch["text"].to_pylist()))],
                schema=_SCAN_SCHEMA,
            )

    texts = documents.select(col("doc_id").cast("long"), text_bytes())
    return texts.mapInArrow(scan_batches, from_arrow_schema(_SCAN_SCHEMA))


def _match_templates(
    templates: Sequence[Template], words: Sequence[bytes], vocabulary: set[bytes]
) -> list[LicenseMatch]:
    # A template cannot match a text that lacks one of its mandatory words, so most texts skip every automaton.
    candidates = (
        template for template in templates if template.mandatory <= vocabulary
    )
    return sorted(
        (template.label, *span)
        for template in candidates
        for span in template.matches(words)
    )


def _merge_matches(matches: Sequence[LicenseMatch]) -> list[LicenseMatch]:
    merged = []
    for label, start, end in sorted(matches):
        if merged and merged[-1][0] == label and start < merged[-1][2]:
            _, start, prev_end = merged.pop()
            end = max(end, prev_end)
        merged.append((label, start, end))
    return merged
