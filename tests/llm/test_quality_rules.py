"""Tests that quality rules flag low-quality documents and hosts are blocked only with sufficient evidence."""

import random

import pytest
from pyspark.sql import functions as F

from starwright.llm.corpus import read_corpus_table
from starwright.llm.quality_rules import (
    apply_rules,
    estimate_beta_prior,
    extract_domain,
    drop_low_quality,
)
from starwright.operators.sizing import local_table
from tests.llm.support import prose
from tests.support import get_physical_plan, rows_of


def test_blocks_low_quality_host_but_not_host_with_small_sample(spark, as_if_large):
    counts_by_url = {f"https://site{i}.example/": (18, 2) for i in range(20)}
    counts_by_url |= {
        "http://WWW.Spam.example/a": (2, 40),
        "http://spam.example/b": (3, 55),
        "http://small.example": (1, 2),
    }
    counts_by_url |= {None: (1, 30), "not a url": (1, 30)}
    pages = [
        (url, text)
        for url, (n_good, n_bad) in counts_by_url.items()
        for text in [prose(0)] * n_good + ["junk"] * n_bad
    ]
    docs = local_table(
        spark,
        [(doc_id, *page) for doc_id, page in enumerate(pages)],
        "doc_id long, url string, text string",
    )
    retained_counts = dict(
        drop_low_quality(docs, host=extract_domain("url"))
        .groupBy("url")
        .count()
        .collect()
    )
    assert retained_counts == {
        url: n_good
        for url, (n_good, _) in counts_by_url.items()
        if "spam" not in str(url).lower()
    }


def test_recovers_beta_prior_from_skewed_host_sizes(spark):
    rng = random.Random(0)
    host_counts = [
        (n_docs, rng.binomialvariate(n_docs, rng.betavariate(4, 16)))
        for n_docs in [5, 30, 200, 100_000] * 1000
    ]
    assert estimate_beta_prior(
        local_table(spark, host_counts, "n_docs long, n_failed long")
    ) == pytest.approx((0.2, 20), rel=0.15)


def test_rules_agree_with_quality_labels(spark, data_dir):
    docs, labels = (
        read_corpus_table(spark, f"{data_dir}/sf0.01", name)
        for name in ("documents", "labels")
    )
    evaluated_df = apply_rules(docs)
    assert not any(
        node in get_physical_plan(evaluated_df)
        for node in ("Python", "Arrow", "Exchange")
    )
    matches_label = (F.size("failed_rules") == 0) == (F.col("quality") == 1)
    [(accuracy,)] = rows_of(
        evaluated_df.join(labels, "doc_id")
        .filter("n_words >= 50")
        .agg(F.avg(matches_label.cast("int")))
    )
    assert accuracy > 0.98
