import struct
import zlib
from collections import Counter, defaultdict
from itertools import pairwise, product

import numpy as np
import pytest

from tests.llm.corpus import (
    documents,
    edge_case_rows,
    generate_text,
    collect_row_counts,
    with_conflicting_columns,
)
from winnowry.llm.hilbert import hilbert_index
from winnowry.llm.jobs import pack_documents, read_corpus_table
from winnowry.llm.packing import assemble_sequences, pack_along_curve


def unpack_token_ids(data):
    return struct.unpack(f"<{len(data) // 4}I", data)


@pytest.mark.parametrize("dimensions, bits", [(1, 4), (2, 4), (3, 3), (6, 2)])
def test_hilbert_curve_visits_every_cell_once_in_unit_steps(dimensions, bits):
    cells = np.array(list(product(range(2**bits), repeat=dimensions)))
    index = hilbert_index(cells, bits)
    assert sorted(index) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(index)], axis=0)).sum(1) == 1).all()


def test_segments_contain_every_token_once_and_fill_sequences(
    spark, tokenizer, true_ids, tiny_slices
):
    rows = [*((i, generate_text(i, 3 * i)) for i in range(60)), *edge_case_rows()]
    packed_df = pack_along_curve(
        with_conflicting_columns(documents(spark, rows)),
        tokenizer,
        sequence_length=128,
        end_id=7,
    )
    segments = packed_df.orderBy("sequence_id", "offset").collect()

    tokens_by_doc, position = defaultdict(tuple), 0
    for segment in segments:
        doc_key = (
            segment.doc_id,
            segment.curve_key,
            segment.repetition,
            segment.doc_tokens,
        )
        assert (segment.sequence_id, segment.offset) == divmod(position, 128)
        assert (
            segment.start == len(tokens_by_doc[doc_key])
            and 0 < segment.length <= 128 - segment.offset
        )
        tokens_by_doc[doc_key] += unpack_token_ids(segment.token_ids)
        position += segment.length
    expected = Counter((doc_id, (*true_ids(text), 7)) for doc_id, text in rows)
    assert (
        Counter((doc_key[0], ids) for doc_key, ids in tokens_by_doc.items()) == expected
    )
    assert all(doc_key[-1] == len(ids) for doc_key, ids in tokens_by_doc.items())
    sort_keys = [(segment.repetition, segment.curve_key) for segment in segments]
    assert sort_keys == sorted(sort_keys) and sort_keys[-1][0] == 2

    sequences = (
        assemble_sequences(packed_df, 128, pad_id=9).orderBy("sequence_id").collect()
    )
    padding = struct.pack("<I", 9) * (-position % 128)
    assert (
        b"".join(row.token_ids for row in sequences)
        == b"".join(row.token_ids for row in segments) + padding
    )
    assert [doc_id for row in sequences for doc_id in row.doc_ids] == [
        segment.doc_id for segment in segments
    ]


def test_packing_is_independent_of_partitioning_and_breaks_ties_by_id(spark, tokenizer):
    docs = documents(spark, [(i, generate_text(i % 3, 20)) for i in range(30)])
    first_df, second_df = (
        pack_along_curve(docs.repartition(n), tokenizer, 64, end_id=70_000)
        for n in (1, 3)
    )
    assert collect_row_counts(first_df) == collect_row_counts(second_df)
    segments = first_df.orderBy("sequence_id", "offset").collect()
    assert [(segment.curve_key, segment.doc_id) for segment in segments] == sorted(
        (s.curve_key, s.doc_id) for s in segments
    )
    assert unpack_token_ids(segments[-1].token_ids)[-1] == 70_000


def test_packing_clusters_by_language_and_checksums_match(spark, data, true_ids):
    docs = {row.doc_id: row for row in read_corpus_table(spark, data).collect()}
    segments = pack_documents(spark, data).orderBy("sequence_id", "offset").collect()
    for segment in segments[::10]:
        ids = [*true_ids(docs[segment.doc_id].text), 0][
            segment.start : segment.start + segment.length
        ]
        assert segment.ids_crc32 == zlib.crc32(struct.pack(f"<{len(ids)}I", *ids))

    languages = [
        docs[segment.doc_id].lang for segment in segments if segment.start == 0
    ]
    random_baseline = sum(
        (count / len(docs)) ** 2 for count in Counter(languages).values()
    )
    assert len(languages) == len(docs)
    assert (
        np.mean([left == right for left, right in pairwise(languages)])
        > random_baseline + 0.2
    )


def test_empty_input(spark, tokenizer):
    assert (
        assemble_sequences(pack_along_curve(documents(spark, []), tokenizer)).collect()
        == []
    )
