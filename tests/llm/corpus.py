"""Small synthetic corpora and pure-Python reference implementations of the operators."""

import random
import re
from collections import Counter

import xxhash

SCHEMA = "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row",
    "key",
    "serial",
    "shard",
    "rank",
    "draw",
    "size",
    "kept",
    "fingerprint",
    "signals",
    "ids",
    "a.b c",
)


def generate_text(seed, n_words):
    """Generate seeded random pseudo-words, split into sentences and lines."""
    rng = random.Random(seed)
    syllables = [
        "ka",
        "lo",
        "min",
        "e",
        "tru",
        "sä",
        "on",
        "be",
        "ri",
        "us",
        "wa",
        "ne",
    ]
    words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )
    return "".join(
        word + rng.choices([" ", ". ", ".\n"], [30, 2, 1])[0] for word in words
    ).strip()


def edge_case_rows():
    """Return rows covering null, empty, blank and very long texts, unusual whitespace, duplicates and null ids."""
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\r\n\x0b\x0c"),
        (9004, generate_text("long", 30_000)),
        (9005, "x" * 50_000),
        (9006, "no break wide \x00 nul \x1c ÄB İ 🙂 <|endoftext|>"),
        (9007, generate_text("twice", 60)),
        (9007, generate_text("twice", 60)),
        (9008, generate_text("one", 40)),
        (9008, generate_text("other", 40)),
        (None, generate_text("nameless", 50)),
        (None, None),
        (-(2**63), "two words"),
    ]


def documents(spark, rows, sources=("web", "books", None)):
    """Build a documents DataFrame from (id, text) rows, assigning sources round-robin by id."""
    records = [
        (
            doc_id,
            text,
            None,
            sources[(doc_id or 0) % len(sources)],
            text and len(text) or None,
        )
        for doc_id, text in rows
    ]
    return spark.createDataFrame(records, SCHEMA)


def with_conflicting_columns(df):
    return df.selectExpr(
        "*", *(f"map('own', '{name}') AS `{name}`" for name in CONFLICTING_COLUMNS)
    )


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text):
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def repeated_word_positions(texts, window):
    """Return, for each text, the word positions covered by n-grams that occur more than once across all texts."""
    ngrams_by_text = [
        list(zip(*(words(text)[offset:] for offset in range(window)))) for text in texts
    ]
    counts = Counter(ngram for ngrams in ngrams_by_text for ngram in ngrams)
    return [
        {
            pos
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for pos in range(start, start + window)
        }
        for ngrams in ngrams_by_text
    ]


def fingerprint(text):
    tokens = words(lower_ascii(text))
    shingles = (
        [tokens[start : start + 3] for start in range(max(len(tokens) - 2, 1))]
        if tokens
        else []
    )
    hashes = [
        xxhash.xxh64(" ".join(shingle).encode(), seed=42).intdigest()
        for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def connected_components(nodes, has_edge):
    """Map each node to its connected component, using brute-force pairwise comparison."""
    components, unvisited = {}, set(nodes)
    while unvisited:
        component = [unvisited.pop()]
        for node in component:
            neighbours = {other for other in unvisited if has_edge(node, other)}
            unvisited -= neighbours
            component.extend(neighbours)
        components |= dict.fromkeys(component, frozenset(component))
    return components


def collect_row_counts(df, *columns):
    return Counter(map(tuple, df.select(*columns or df.columns).collect()))
