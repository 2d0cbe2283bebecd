from collections import Counter

import corpus_pipeline
from tests.llm.corpus import (
    documents,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
    words,
)
from winnowry.workspace import materialize


def test_each_stage_produces_expected_output(spark, true_ids):
    passage = generate_text("passage", 60)
    clean_texts = {i: generate_text(i, 400) for i in range(30)}
    dirty_texts = {
        100: clean_texts[1],
        101: clean_texts[2].replace(" ", "  ").replace("ka", "Ka"),
        102: f"{generate_text(102, 200)}\n{passage}",
        103: f"{passage}\n{generate_text(103, 200)}",
        104: passage,
        105: generate_text(105, 200).replace(" ", "$$$ "),
    }
    docs = with_conflicting_columns(
        documents(
            spark, [*clean_texts.items(), *dirty_texts.items(), *edge_case_rows()]
        )
    )
    outputs = [docs]
    for _, stage in corpus_pipeline.STAGES:
        outputs.append(materialize(stage(spark, outputs[-1], "")))
    assert all(output.columns == docs.columns for output in outputs[:-1])
    filtered, doc_deduped, passage_deduped, mixed, segments = (
        output.collect() for output in outputs[1:]
    )

    def count_ids(rows):
        return Counter(row.doc_id for row in rows)

    assert count_ids(filtered) == Counter(
        [*clean_texts, 100, 101, 102, 103, 104, 9004, 9007, 9007, 9008, 9008, None]
    )
    assert count_ids(filtered) - count_ids(doc_deduped) == Counter([100, 101, 9007])
    assert count_ids(doc_deduped) - count_ids(passage_deduped) == Counter([104])
    texts = {row.doc_id: row.text for row in passage_deduped}
    assert (
        texts.items()
        >= {
            **clean_texts,
            102: generate_text(102, 200),
            103: generate_text(103, 200),
        }.items()
    )
    assert all(
        row.n_chars == len(row.text) and row.row == {"own": "row"}
        for row in passage_deduped
    )

    n_deduped_words, n_mixed_words = (
        sum(len(words(row.text)) for row in rows) for rows in (passage_deduped, mixed)
    )
    assert abs(n_mixed_words - 1.5 * n_deduped_words) <= len(words(texts[9004])) / 2
    assert max(Counter(row.text for row in mixed).values()) == 2
    assert count_ids(
        segment for segment in segments if segment.start == 0
    ) == count_ids(mixed)
    assert sum(segment.length for segment in segments) == sum(
        len(true_ids(row.text)) + 1 for row in mixed
    )


def test_empty_input(spark, tmp_path):
    documents(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
