"""Tests that queries on wavelet matrices, and on token shards built from them, match the raw sequence."""

from pathlib import Path

import numpy as np
import pytest
import zstandard

from starwright.llm.token_shards import write_token_shards
from starwright.llm.tokenizing import open_tokenizer
from starwright.llm.wavelet import WaveletMatrix
from starwright.sources.store import open_snapshot
from tests.llm.brute_force import token_ids
from tests.llm.support import EDGE_CASE_ROWS, documents
from tests.support import sort_rows, rows_of


@pytest.mark.parametrize("length", [0, 1, 63, 64, 65, 70_000])
@pytest.mark.parametrize("limit", [1, 7, 256, 2**17])
def test_wavelet_matrix_matches_source_sequence(length, limit):
    values = np.random.default_rng(length).integers(0, limit, length)
    matrix = WaveletMatrix.from_bytes(WaveletMatrix.of(values).to_bytes())
    assert (
        matrix.values().tolist()
        == matrix.access(np.arange(length)).tolist()
        == values.tolist()
    )
    for value in [-1, 0, 2 * limit, *values[:10].tolist()]:
        positions = np.flatnonzero(values == value).tolist()
        assert (matrix.count(value), matrix.occurrences(value).tolist()) == (
            len(positions),
            positions,
        )


def test_deserialization_rejects_corrupted_data():
    data = bytearray(
        WaveletMatrix.of(np.random.default_rng(0).integers(0, 999, 999)).to_bytes()
    )
    data[200] ^= 1
    with pytest.raises(zstandard.ZstdError):
        WaveletMatrix.from_bytes(bytes(data))


def test_shards_return_documents_ranges_counts_and_occurrences(spark, location):
    tokenizer = open_tokenizer("word_bpe_49k.json")
    shards = write_token_shards(
        documents(spark, EDGE_CASE_ROWS),
        location,
        tokenizer,
        end_id=2,
        shard_tokens=500,
    )
    snapshot = open_snapshot(spark, location)
    assert (
        len(list(Path(snapshot.paths("shards")[0]).glob("*.parquet")))
        == snapshot.read("index").count()
        > 3
    )

    docs = rows_of(shards.documents(), "start", "doc_id", "ids")
    assert sort_rows(doc[1:] for doc in docs) == sort_rows(
        (doc_id, [*token_ids(text), 2]) for doc_id, text in EDGE_CASE_ROWS
    )
    assert [doc[1:2] for doc in docs] == sort_rows(row[:1] for row in EDGE_CASE_ROWS)
    token_rows = [
        (start + offset, doc_id, offset, token)
        for start, doc_id, ids in docs
        for offset, token in enumerate(ids)
    ]
    assert [row[0] for row in token_rows] == list(range(len(token_rows)))

    assert rows_of(shards.tokens_between(700, 3000)) == [
        (row[0], row[3]) for row in token_rows[700:3000]
    ]
    end_token_positions = [row[:3] for row in token_rows if row[3] == 2]
    assert rows_of(shards.occurrences(2)) == end_token_positions
    assert rows_of(shards.count([2, 70_000])) == [
        (2, len(end_token_positions)),
        (70_000, 0),
    ]
