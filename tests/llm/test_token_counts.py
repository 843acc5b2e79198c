"""Tests that incremental token totals match a full recount, even with replayed or interrupted batches."""

from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from starwright.llm.token_counts import TokenRollup
from starwright.llm.tokenizing import open_tokenizer
from starwright.operators.sizing import local_table
from starwright.sources import store
from tests.llm.brute_force import token_ids
from tests.llm.support import prose
from tests.support import sort_rows, rows_of

WORDS = "word_bpe_49k.json"
BYTES = "byte_bpe_50k.json"


def commit(spark, location, batch_id, rows, deletions=(), names=(WORDS,)):
    change_rows = [
        *((*row, None) for row in rows),
        *((doc_id, None, None, None, True) for doc_id in deletions),
    ]
    changes_df = local_table(
        spark,
        change_rows,
        "doc_id long, source string, lang string, text string, deleted boolean",
    )
    changes_df = changes_df.withColumns(
        {"n_tokens": F.lit("extra"), "counts": F.lit("extra")}
    ).coalesce(1)
    return TokenRollup(spark, location).commit(
        batch_id, changes_df, [open_tokenizer(name) for name in names]
    )


def compute_expected_counts(rows_by_tokenizer):
    totals = defaultdict(int)
    for tokenizer_name, rows in rows_by_tokenizer.items():
        for _, source, lang, text in rows:
            counts = np.array(
                [1, len(token_ids(text, tokenizer_name)), len((text or "").encode())]
            )
            totals[source, lang, open_tokenizer(tokenizer_name).version] += counts
    return sort_rows((*group_key, *sums.tolist()) for group_key, sums in totals.items())


def test_totals_reflect_inserts_updates_and_deletes(spark, location):
    rollup = TokenRollup(spark, location)
    first_batch = [
        (1, "a", "en", prose(1)),
        (2, "a", "en", None),
        (3, None, None, ""),
        (4, "b", "fr", prose(4, 20_000)),
    ]
    duplicate_and_null_id_rows = [
        first_batch[0],
        (1, "a", "en", "shorter"),
        (None, "a", "en", "no id"),
    ]
    assert commit(
        spark,
        location,
        "first",
        first_batch + duplicate_and_null_id_rows,
        names=(WORDS, BYTES),
    )
    assert rows_of(rollup.totals()) == compute_expected_counts(
        {WORDS: first_batch, BYTES: first_batch}
    )

    second_batch = [(1, "c", "de", prose(5)), first_batch[1], (5, None, "en", "new")]
    assert commit(
        spark, location, "second", [*second_batch, first_batch[3]], deletions=[4, 99]
    )
    expected = compute_expected_counts(
        {WORDS: [*second_batch, first_batch[2]], BYTES: first_batch[:3]}
    )
    assert rows_of(rollup.totals()) == expected
    assert store.open_snapshot(spark, location).read("ledger").count() == 8 + 5

    assert not commit(spark, location, "first", first_batch)
    rollup.compact()
    assert store.open_snapshot(spark, location).read("ledger").count() == 7
    assert commit(spark, location, "empty", [])
    assert rows_of(rollup.totals()) == expected


def test_interrupted_batch_is_counted_once_on_retry(spark, location, monkeypatch):
    def raise_interrupted(*_):
        raise InterruptedError

    rows = [(1, "a", "en", "some words")]
    commit(spark, location, "empty", [])
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(store, "create_text", raise_interrupted)
        commit(spark, location, "batch", rows)
    assert TokenRollup(spark, location).totals().isEmpty()
    assert commit(spark, location, "batch", rows)
    assert rows_of(TokenRollup(spark, location).totals()) == compute_expected_counts(
        {WORDS: rows}
    )
