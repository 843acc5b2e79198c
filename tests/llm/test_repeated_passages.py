"""Tests that prefix doubling removes exactly the repeated bytes, both within a task and across tasks."""

import random

import pytest
from pyspark.sql import functions as F

from starwright.llm.repeated_passages import doubling_offsets, remove_repeated_passages
from tests.llm import brute_force
from tests.llm.support import assert_leading_columns_equal, documents, prose
from tests.support import rows_of


def make_overlapping_fragments(seed):
    """Concatenate random substrings of a fixed text, so that many distinct fragments share the same anchors."""
    rng = random.Random(seed)
    base_text = prose(0, 30) + "ab" * 40
    starts = [rng.randrange(len(base_text)) for _ in range(4)]
    return "".join(
        base_text[start : start + rng.randint(20, 70)] + rng.choice(["", "é", "xy"])
        for start in starts
    )


@pytest.mark.parametrize(
    ("length", "task_fragments"), [(50, 1000), (50, 20), (16, 1000), (67, 1000)]
)
def test_overlapping_fragments_match_brute_force(
    spark, as_if_large, length, task_fragments
):
    rows = [(seed * 37 % 150, make_overlapping_fragments(seed)) for seed in range(150)]
    result = remove_repeated_passages(documents(spark, rows), length, task_fragments)
    report = result.select(
        "doc_id", "n_bytes", "n_removed", F.size("removed"), F.sha2("kept", 256)
    )
    assert_leading_columns_equal(report, brute_force.repeated_passages(rows, length))


def test_threshold_counts_bytes_and_matches_do_not_cross_document_boundaries(spark):
    text = "".join(map(chr, range(48, 97)))
    rows = [
        (1, text + "é"),
        (2, "!" + text + "è"),
        (3, text),
        (4, text[:25]),
        (5, text[25:] + "é"),
    ]
    result = rows_of(
        remove_repeated_passages(documents(spark, rows).coalesce(1)),
        "doc_id",
        "removed",
        "kept",
    )
    assert result.pop(1) == (2, [(1, 51)], b"!\xa8")
    assert result == [
        (doc_id, [], doc_text.encode()) for doc_id, doc_text in rows if doc_id != 2
    ]


def test_offsets_double_up_to_threshold():
    assert [doubling_offsets(length) for length in (16, 50, 200)] == [
        [8],
        [8, 16, 18],
        [8, 16, 32, 64, 72],
    ]
