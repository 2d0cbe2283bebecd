import math
import os
from itertools import product

import numpy as np
import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    documents,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from winnowry.llm.token_counts import (
    length_histogram,
    length_quantiles,
    truncation_totals,
)
from winnowry.llm.tokenizer import Tokenizer

TEXT_FRAGMENTS = [
    " ",
    " ",
    "  ",
    "\n",
    "\u00a0",
    "é",
    "'s",
    "'LL",
    "the",
    "<|endoftext|>",
    "007",
    "< >",
    "<",
    ">",
]


def encode_to_lists(encoder, texts):
    ids, offsets = encoder([text.encode() for text in texts])
    return [token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])]


@pytest.fixture(scope="module")
def fast_encoder(tokenizer):
    assert tokenizer.ranks is not None
    return tokenizer.encoder()


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.text(max_size=6) | st.sampled_from(TEXT_FRAGMENTS)).map("".join),
        min_size=1,
    )
)
def test_fast_encoder_matches_tokenizers_library(fast_encoder, true_ids, texts):
    assert encode_to_lists(fast_encoder, texts) == list(map(true_ids, texts))


def test_fast_encoder_handles_edge_case_fragment_combinations(fast_encoder, true_ids):
    texts = list(map("".join, product(sorted({"", *TEXT_FRAGMENTS}), repeat=4)))
    assert encode_to_lists(fast_encoder, texts) == list(map(true_ids, texts))


def test_fast_encoder_handles_long_whitespace_run(fast_encoder, true_ids):
    texts = [" " * 1_100_000 + "end", ""]
    assert encode_to_lists(fast_encoder, texts) == list(map(true_ids, texts))


def test_other_tokenizer_types_fall_back_to_library():
    path = f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"
    loaded = Tokenizer.load(path)
    reference = tokenizers.Tokenizer.from_file(path)
    text = generate_text(1, 50).title()
    assert loaded.ranks is None
    assert encode_to_lists(loaded.encoder(), [text]) == [
        reference.encode(text, add_special_tokens=False).ids
    ]


def test_histogram_quantiles_and_truncation_totals_match_direct_counts(
    spark, tokenizer, true_ids, tiny_slices
):
    rows = [
        *((i, generate_text(i % 70, i % 70)) for i in range(100)),
        *edge_case_rows(),
    ]
    lengths = sorted(len(true_ids(text)) for _, text in rows)
    histogram = length_histogram(
        with_conflicting_columns(documents(spark, rows)), tokenizer
    )

    assert sorted(map(tuple, histogram.collect())) == [
        (
            length,
            lengths.count(length),
            sum(n_tokens >= length for n_tokens in lengths),
            sum(n_tokens for n_tokens in lengths if n_tokens >= length),
            sum(n_tokens <= length for n_tokens in lengths) / len(rows),
            sum(min(n_tokens, length) for n_tokens in lengths),
            len(rows),
            sum(lengths),
        )
        for length in sorted(set(lengths))
    ]
    quantiles = [0, 0.25, 0.5, 0.99, 1]
    limits = [0, 1, 50, 1024, 10**10]
    assert dict(length_quantiles(histogram, quantiles).collect()) == {
        quantile: lengths[max(math.ceil(quantile * len(rows)), 1) - 1]
        for quantile in quantiles
    }
    assert sorted(map(tuple, truncation_totals(histogram, limits).collect())) == [
        (
            limit,
            sum(n_tokens > limit for n_tokens in lengths),
            sum(min(n_tokens, limit) for n_tokens in lengths),
            sum(max(n_tokens - limit, 0) for n_tokens in lengths),
        )
        for limit in limits
    ]


def test_empty_corpus_returns_no_rows(spark, tokenizer):
    histogram = length_histogram(documents(spark, []), tokenizer)
    assert histogram.collect() == length_quantiles(histogram, [0.5]).collect() == []
