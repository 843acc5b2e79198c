"""Tests that each pipeline stage handles its target documents and leaves clean documents unchanged."""

import corpus_pipeline
from starwright.llm.corpus import read_corpus_table
from starwright.sources.scratch import materialize
from tests.llm import brute_force
from tests.llm.support import (
    assert_leading_columns_equal,
    replace_random_words,
    prose,
    write_corpus,
)
from tests.support import rows_of

ROWS = [
    *((doc_id, prose(doc_id, 100)) for doc_id in range(1, 7)),
    (1, prose(1, 100)),
    (10, None),
    (11, "ha " * 100),
    (12, replace_random_words(prose(2, 100), 0, 1)),
    (13, f"{prose(13)} {prose(99, 20)}"),
    (14, f"{prose(14)} jo@example.com"),
]


def test_each_stage_produces_expected_output(spark, tmp_path):
    corpus_dir = write_corpus(spark, tmp_path, ROWS, [(1, prose(99, 20))])
    docs = read_corpus_table(spark, corpus_dir, "documents")
    input_dtypes, doc_ids_by_stage = docs.dtypes, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, corpus_dir))
        assert docs.dtypes == input_dtypes
        doc_ids_by_stage.append([doc_id for (doc_id,) in rows_of(docs, "doc_id")])
    clean_ids = [1, 2, 3, 4, 5, 6]
    assert doc_ids_by_stage == [
        [1, *clean_ids, 12, 13, 14],
        [*clean_ids, 13, 14],
        [*clean_ids, 14],
        [*clean_ids, 14],
    ]

    expected = [*ROWS[:6], (14, f"{prose(14)} [EMAIL]")]
    assert rows_of(docs, "doc_id", "text", "n_chars") == [
        (*row, len(row[1])) for row in expected
    ]
    assert_leading_columns_equal(
        corpus_pipeline.encode(spark, docs, corpus_dir),
        brute_force.round_trips(expected),
    )


def test_empty_corpus_produces_no_tokens(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [])).isEmpty()
