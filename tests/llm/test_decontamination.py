"""Tests that benchmark passages are detected at any position and near matches are ignored."""

from starwright.llm import decontamination
from starwright.llm.decontamination import drop_contaminated, find_contamination
from starwright.operators.sizing import local_table
from tests.llm.support import documents, prose
from tests.support import rows_of

BENCHMARK_WORDS = [f"w{i}" for i in range(15)]


def make_passage(start, end):
    return " ".join(BENCHMARK_WORDS[start:end])


def test_finds_spans_and_items_with_saturated_filter_and_broadcast_disabled(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(decontamination, "MAX_FILTER_CELLS", 1)
    benchmark_df = local_table(
        spark,
        [("b", make_passage(0, 15)), ("a", make_passage(2, 15))],
        "item_id string, text string",
    )
    rows = [
        (1, make_passage(0, 13).upper().replace(" ", "--")),
        (2, f"x {make_passage(0, 15)} y {make_passage(2, 15)}"),
        (3, make_passage(0, 12)),
        (4, f"{make_passage(0, 6)} other {make_passage(7, 15)}"),
        *((doc_id, make_passage(2, 15)) for doc_id in range(5, 200)),
    ]
    actual = rows_of(
        find_contamination(documents(spark, rows), benchmark_df),
        "doc_id",
        "spans",
        "items",
    )
    assert actual[:4] == [
        (1, [(0, 13)], ["b"]),
        (2, [(1, 16), (17, 30)], ["a", "b"]),
        (3, [], []),
        (4, [], []),
    ]
    assert actual[4:] == [(doc_id, [(0, 13)], ["a", "b"]) for doc_id in range(5, 200)]


def test_drops_documents_with_at_least_five_percent_contaminated_words(spark):
    benchmark_df = local_table(
        spark, [(1, make_passage(0, 13))], "item_id long, text string"
    )
    docs = documents(
        spark,
        [
            (n_words, f"{make_passage(0, 13)} {prose(0, n_words - 13)}")
            for n_words in (260, 261)
        ]
        + [(1, None)],
    )
    decontaminated_df = drop_contaminated(docs, benchmark_df)
    assert decontaminated_df.columns == docs.columns
    assert rows_of(decontaminated_df, "doc_id") == [(1,), (261,)]
