"""Tests that each corpus report matches its brute-force reference on realistic, edge-case and empty tables."""

import pytest

from starwright.llm import queries
from tests.llm import brute_force
from tests.llm.support import (
    EDGE_CASE_ROWS,
    UNIQUE_ROWS,
    assert_leading_columns_equal,
    prose,
    read_rows,
    write_corpus,
)
from tests.support import get_physical_plan

BENCHMARK_ITEMS = [
    (10, prose(1, 20)),
    (9, prose(1, 13)),
    (9, "ONE!"),
    (2, "ha, ha"),
    (3, None),
    (4, "?"),
    (None, prose(4, 5)),
]


@pytest.fixture(scope="module", params=["realistic", "odd", "empty"])
def corpus(request, spark, data_dir, tmp_path_factory):
    if request.param == "realistic":
        return f"{data_dir}/sf0.01"
    rows, items = (
        (EDGE_CASE_ROWS, BENCHMARK_ITEMS) if request.param == "odd" else ([], [])
    )
    return write_corpus(spark, tmp_path_factory.mktemp(request.param), rows, items)


@pytest.mark.parametrize(
    ("query", "expected"),
    [
        (queries.bpe_round_trip, brute_force.round_trips),
        (queries.leaked_secrets, brute_force.secrets),
        (queries.personal_data, brute_force.personal_data),
        (queries.quality_verdicts, brute_force.quality_measures),
        (queries.repeated_passages, brute_force.repeated_passages),
        (queries.near_duplicate_groups, brute_force.near_duplicates),
    ],
)
def test_report_matches_brute_force(spark, corpus, query, expected):
    assert_leading_columns_equal(
        query(spark, corpus), expected(read_rows(corpus, "documents", "doc_id", "text"))
    )


def test_contamination_matches_brute_force(spark, corpus):
    docs = read_rows(corpus, "documents", "doc_id", "text")
    items = read_rows(corpus, "benchmark", "item_id", "text")
    assert_leading_columns_equal(
        queries.benchmark_contamination(spark, corpus),
        brute_force.compute_contamination(docs, items),
    )


@pytest.mark.parametrize("rows", [UNIQUE_ROWS, []], ids=["odd", "empty"])
def test_token_stream_matches_brute_force(spark, tmp_path, rows):
    assert_leading_columns_equal(
        queries.token_stream(spark, write_corpus(spark, tmp_path, rows)),
        brute_force.token_stream(rows),
    )


def test_secret_scan_has_no_python_udfs_or_shuffles(spark, data_dir):
    plan = get_physical_plan(queries.leaked_secrets(spark, f"{data_dir}/sf0.001"))
    assert not any(node in plan for node in ("Python", "Arrow", "Exchange"))
