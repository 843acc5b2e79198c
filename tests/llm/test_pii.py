"""Tests for pattern-based and tagger-based PII detection. All personal data here is synthetic."""

import random
from dataclasses import replace

import numpy as np

from starwright.llm import queries
from starwright.llm.corpus import read_corpus_table
from starwright.llm.pii import (
    PATTERN_KINDS,
    detect_pii,
    redact_pii,
    starter_tagger,
    train_tagger,
)
from starwright.llm.pii_examples import generate_labelled_examples
from starwright.operators.sizing import local_table
from tests.llm import brute_force
from tests.llm.support import (
    assert_leading_columns_equal,
    documents,
    prose,
    write_corpus,
)
from tests.support import rows_of


def get_model_spans(docs, model=None):
    detections = detect_pii(docs, model).select("doc_id", "pii").collect()
    return {
        (doc_id, *span)
        for doc_id, spans in detections
        for span in spans
        if span.kind not in PATTERN_KINDS
    }


def test_overlapping_patterns_match_brute_force(spark, tmp_path):
    fragments = [
        "a",
        "@",
        "b.c",
        ".",
        "-",
        "_",
        " ",
        "+",
        "(",
        "1",
        "256",
        "0.0",
        "007.",
        "4111 1111",
        "11111111",
        "😀",
    ]
    rows = [
        (doc_id, "".join(random.Random(doc_id).choices(fragments, k=150)))
        for doc_id in range(300)
    ]
    rows += [(300, "a@b.c_d@e.f 1.2.3.4.5.6.7.8 4111-1111-1111-1111 +1 (555) 010-0199")]
    corpus_dir = write_corpus(spark, tmp_path, rows)
    assert_leading_columns_equal(
        queries.personal_data(spark, corpus_dir), brute_force.personal_data(rows)
    )


def test_skip_edges_propagate_name_label_to_distant_and_similar_mentions(spark):
    later_mentions = f"{prose(1, 500)}. That week Varga went home. It rained, and VÁRGA'S dog stayed."
    texts = [f"Yesterday Dr. Varga opened the clinic. {later_mentions}", later_mentions]
    docs = documents(spark, enumerate(texts)).coalesce(1)
    model = starter_tagger()

    def detect_names(tagger):
        return [
            (doc_id, texts[doc_id][start:end])
            for doc_id, _, start, end in sorted(get_model_spans(docs, tagger))
        ]

    assert detect_names(model) == [(0, "Varga"), (0, "Varga"), (0, "VÁRGA")]
    assert detect_names(replace(model, skip=np.zeros_like(model.skip))) == [
        (0, "Varga")
    ]


def test_held_out_precision_and_recall(spark):
    schema = "text string, pii array<struct<kind: string, start: int, end: int>>"
    model = train_tagger(
        local_table(
            spark, [*generate_labelled_examples(1200, seed=1), (None, None)], schema
        ),
        max_texts=1000,
    )
    held_out = generate_labelled_examples(300, seed=2)
    predicted = get_model_spans(
        documents(spark, enumerate(text for text, _ in held_out)), model
    )
    expected = {
        (doc_id, *span) for doc_id, (_, spans) in enumerate(held_out) for span in spans
    }
    assert len(predicted & expected) / len(predicted) > 0.95
    assert len(predicted & expected) / len(expected) > 0.85


def test_tagger_has_no_false_positives_on_text_without_names(spark, data_dir):
    assert not get_model_spans(
        read_corpus_table(spark, f"{data_dir}/sf0.01", "documents")
    )


def test_redaction_preserves_non_pii_content(spark):
    long_runs = "a" * 300_000 + " " + "1" * 300_000 + ".1.1.1 "
    texts = [
        "é mail jo@10.0.0.1, or call +1 555 010 0199.",
        "we met Mrs. Okafor there",
        None,
        "",
        long_runs + "a@b.c",
    ]
    expected = [
        "é mail [EMAIL], or call [PHONE].",
        "we met Mrs. [NAME] there",
        None,
        "",
        long_runs + "[EMAIL]",
    ]
    redacted_df = redact_pii(documents(spark, enumerate(texts)))
    assert rows_of(redacted_df) == rows_of(documents(spark, enumerate(expected)))
