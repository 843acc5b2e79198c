"""Tests that near-duplicate groups are exact, even when LSH buckets are too large for a single task."""

import numpy as np
import pyarrow as pa
import pytest

from starwright.llm.minhash import DIGEST_DTYPE, Similarity
from starwright.llm.near_duplicates import drop_near_duplicates, group_near_duplicates
from tests.llm import brute_force
from tests.llm.support import (
    assert_leading_columns_equal,
    documents,
    replace_random_words,
    prose,
)
from tests.support import rows_of


def make_numbered_words(start, end, prefix="w"):
    return " ".join(f"{prefix}{i}" for i in range(start, end))


def test_large_groups_spanning_many_blocks_match_brute_force(spark, as_if_large):
    similar_rows = [
        (doc_id, replace_random_words(prose(0, 120), doc_id, 1 + doc_id % 4))
        for doc_id in range(90)
    ]
    duplicate_rows = [(doc_id, prose(1)) for doc_id in range(100, 160)]
    groups = group_near_duplicates(
        documents(spark, similar_rows + duplicate_rows), Similarity(4), block_texts=4
    )
    assert_leading_columns_equal(
        groups.drop("text_hash"),
        brute_force.near_duplicates(similar_rows + duplicate_rows),
    )


def test_threshold_is_exact_and_grouping_is_transitive(spark):
    transitive_matches = [
        (3, make_numbered_words(0, 104)),
        (2, make_numbered_words(0, 84)),
        (1, make_numbered_words(0, 68)),
    ]
    below_threshold = [
        (4, make_numbered_words(0, 104, "v")),
        (5, make_numbered_words(0, 83, "v")),
    ]
    docs = documents(
        spark,
        [
            *transitive_matches,
            *below_threshold,
            below_threshold[0],
            (6, None),
            (7, None),
        ],
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert rows_of(deduplicated_df, "doc_id") == [(1,), (4,), (5,), (6,), (7,)]


@pytest.mark.parametrize(("shared", "survivors"), [(80, 500), (35, 0)])
def test_pruning_keeps_pairs_at_threshold_and_drops_dissimilar_pairs(shared, survivors):
    similarity = Similarity(shingle_words=1)
    texts = [
        make_numbered_words(0, n_words, f"p{pair_id}w")
        for pair_id in range(500)
        for n_words in (100, shared)
    ]
    signatures = np.frombuffer(
        b"".join(similarity.sketch(pa.array(texts))[2]), DIGEST_DTYPE
    ).reshape(1000, -1)
    jaccard_estimates = (signatures[::2] == signatures[1::2]).mean(axis=1)
    assert jaccard_estimates.mean() == pytest.approx(shared / 100, abs=0.01)
    assert jaccard_estimates.var() == pytest.approx(
        shared * (100 - shared) / 100**2 / similarity.hashes, rel=0.25
    )
    left_indices, _ = similarity.plausible(
        signatures, np.arange(0, 1000, 2), np.arange(1, 1000, 2)
    )
    assert len(left_indices) == survivors
