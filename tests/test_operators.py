"""Test the generic operators against plain Python references, covering the code paths for large and skewed tables."""

import random
import statistics
from collections import Counter
from fractions import Fraction
from itertools import accumulate, combinations, groupby, product

import pytest
from pyspark.sql import functions as F

from starwright.operators.clipping import BINS_PER_LOG_UNIT, sigma_clip
from starwright.operators.components import connected_components
from starwright.operators.concurrency import run_concurrently
from starwright.operators.keys import (
    find_duplicates,
    prune_by_key_ranges,
    count_primary_key_violations,
    filter_by_keys,
)
from starwright.operators.numbering import (
    MAX_LITERAL_BLOCKS,
    MAX_SPARSE_BLOCKS,
    number_rows,
    running_total,
)
from starwright.operators.ordered import (
    OrderedGroups,
    lead_value,
    last_non_null,
    lag_value,
    running_sum,
    with_row_number,
)
from starwright.operators.similarity import find_similar_texts
from starwright.operators.sizing import collect_if_at_most, local_table
from starwright.operators.skew import KeyCensus, join_lookup_tables
from starwright.sources.scratch import materialize
from starwright.sources.store import range_partitioned_layout, publish
from tests.brute_force import components, edit_distance
from tests.support import sort_rows, get_physical_plan, rows_of, settings

AQE_DISABLED_SETTINGS = {"spark.sql.adaptive.enabled": "false"}


@pytest.mark.parametrize(
    "keys",
    [
        [],
        [
            -(2**63),
            -65537,
            -65536,
            -4097,
            -4096,
            -1,
            0,
            4095,
            4096,
            65535,
            65536,
            2**63 - 1,
        ],
        random.Random(1).sample(range(300_000), 2000),
        random.Random(2).sample(range(-(2**61), 2**61), 2 * MAX_LITERAL_BLOCKS),
    ],
    ids=["none", "edges", "dense", "scattered"],
)
def test_numbering_follows_key_order(spark, keys):
    df = local_table(
        spark, [(key, key % 3) for key in keys], "key long, weight long"
    ).repartition(5)
    numbered = running_total(
        number_rows(df, "key", "number", start=10), "key", F.col("weight"), "total"
    )
    sorted_keys = sorted(keys)
    expected = zip(
        sorted_keys,
        range(10, 10 + len(keys)),
        accumulate(key % 3 for key in sorted_keys),
    )
    assert rows_of(numbered, "key", "number", "total") == list(expected)
    assert "SinglePartition" not in get_physical_plan(numbered)


def test_hashed_keys_are_numbered_in_slices(spark):
    keys = random.Random(3).sample(range(-(2**61), 2**61), MAX_SPARSE_BLOCKS + 1)
    numbered = number_rows(
        local_table(spark, zip(keys), "key long"), "key", "number", start=10
    )
    assert rows_of(numbered, "number", "key") == list(enumerate(sorted(keys), 10))
    assert "hashpartitioning(_slice" in get_physical_plan(numbered)


def test_numbering_rejects_null_keys(spark):
    with pytest.raises(ValueError, match="null"):
        number_rows(local_table(spark, [(1,), (None,)], "key long"), "key", "number")


@pytest.mark.parametrize("extra", [[], [-1], [63, 63], [2**63 - 1], [None]])
def test_finds_duplicates_among_sequential_keys(spark, as_if_large, extra):
    keys = [*range(-130, 130), -(2**63), 2**63 - 1, *extra]
    df = local_table(spark, zip(keys), "key long")
    duplicates = [(key, count) for key, count in Counter(keys).items() if count > 1]
    assert rows_of(find_duplicates(df, ["key"])) == duplicates
    assert rows_of(count_primary_key_violations(df, "key")) == (
        [(None, 1)] if None in extra else duplicates
    )
    assert ("Exchange" in get_physical_plan(find_duplicates(df, ["key"]))) == bool(
        duplicates
    )


def test_lookup_salts_hot_and_null_keys_without_changing_the_result(spark, as_if_large):
    key = F.when(F.col("id") % 3 == 0, 7).when(F.col("id") % 3 == 1, F.col("id"))
    df = spark.range(9000).withColumn("key", key)
    lookup = spark.range(5000).selectExpr("id AS key", "-id AS value")
    with settings(spark, AQE_DISABLED_SETTINGS):
        joined = (
            join_lookup_tables(df, {"key": lookup}, spread_by=["id"])
            .withColumn("task", F.spark_partition_id())
            .collect()
        )
    assert sort_rows((row.id, row.value) for row in joined) == rows_of(
        df.join(lookup, "key", "left"), "id", "value"
    )
    assert max(Counter(row.task for row in joined).values()) < 9000 / 4


@pytest.mark.parametrize(
    ("members", "width", "broadcast"),
    [(400, 5, True), (400, 100, False), (2000, 0, False)],
)
def test_lookup_broadcasts_only_when_measured_size_fits(
    spark, members, width, broadcast
):
    df = spark.range(9000).selectExpr("id", "id % 3 AS key")
    lookup = spark.range(members).selectExpr(
        "id AS key", f"rpad(id, {width}, '.') AS text"
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1000"}):
        joined = join_lookup_tables(df, {"key": lookup}, spread_by=["id"])
        assert (
            ("_salt" not in get_physical_plan(joined))
            == ("SortMergeJoin" not in get_physical_plan(joined))
            == broadcast
        )
        assert joined.dropna().count() == 9000


def test_single_sample_finds_hot_keys_in_multiple_columns(spark):
    df = spark.range(2_000_000).selectExpr(
        "if(id % 3 = 0, 7, id) AS a", "if(id % 2 = 0, NULL, string(id)) AS b"
    )
    key_stats = KeyCensus.of(df, ["a", "b"])
    assert key_stats.rows == pytest.approx(2_000_000, rel=0.1)
    hot_keys = [
        dict(key_stats.salts(key).filter("_slices > 1").collect()) for key in "ab"
    ]
    assert hot_keys == [
        {7: pytest.approx(64 / 3, rel=0.2)},
        {None: pytest.approx(64 / 2, rel=0.2)},
    ]


def test_key_filter_prunes_scan_of_range_partitioned_table(
    spark, location, as_if_large
):
    with publish(spark, location) as publication:
        publication.replace_table(
            "t",
            spark.range(400_000).selectExpr("id DIV 2 AS key", "id"),
            range_partitioned_layout("key"),
        )
    table = publication.current.read("t")
    key_values = [-(2**63), 5, 5, 90_000, None, *range(199_000, 201_000)]
    keys = local_table(spark, zip(key_values), "key long")
    assert rows_of(filter_by_keys(table, keys)) == rows_of(
        table.join(keys, "key", "left_semi")
    )

    pruned = prune_by_key_ranges(table, keys)
    pruned.collect()
    scan = pruned._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() < 400_000 / 20


def test_ordered_groups_match_sequential_scan_when_sliced(spark, as_if_large):
    rng = random.Random(3)
    rows = [
        (
            rng.choice([None, "hot", f"cold {rng.randrange(200)}"]),
            rng.choice([None, 0, 0, n]),
            n,
            mark,
        )
        for n, mark in enumerate(rng.choices([None, 1, 2], weights=[200, 1, 1], k=3000))
    ]
    df = local_table(spark, rows, "key string, time long, id long, mark long")
    groups = OrderedGroups(materialize(df), ["key"], ["time", "id"])
    window_ops = {
        "before": lag_value(F.col("id")),
        "after": lead_value(F.col("id")),
        "known": last_non_null(F.col("mark")),
    }
    result = groups.add(
        groups.add(groups.rows, **window_ops), total=running_sum(F.col("id"))
    )

    expected = []
    for _, group_rows in groupby(sort_rows(rows), key=lambda row: row[0]):
        _, _, ids, marks = zip(*group_rows)
        forward_filled = accumulate(
            marks, lambda last, mark: last if mark is None else mark
        )
        expected += zip(
            ids, [None, *ids], [*ids[1:], None], forward_filled, accumulate(ids)
        )
    assert rows_of(result, "id", *window_ops, "total") == sort_rows(expected)
    assert (
        groups.rows.groupBy("key", "_slice").count().agg(F.max("count")).first()[0]
        < 200
    )


def test_row_number_over_one_large_group_avoids_single_partition(spark, as_if_large):
    numbered = with_row_number(
        spark.range(2000).withColumn("text", F.col("id").cast("string")),
        [],
        ["text"],
        "place",
    )
    assert rows_of(numbered, "place", "text") == list(
        enumerate(sorted(map(str, range(2000))), 1)
    )
    assert "hashpartitioning(_slice" in get_physical_plan(numbered)


@pytest.mark.parametrize("large", [False, True])
def test_connected_components_of_chain_star_and_random_graphs(spark, request, large):
    if large:
        request.getfixturevalue("as_if_large")
    rng = random.Random(5)
    edges = [(n, n + 1) for n in range(300)] + [(1500, n) for n in range(1000, 1500)]
    edges += [(-1, -1), (-(2**63), 2**63 - 1)]
    edges += [
        (rng.randrange(2000, 2400), rng.randrange(2000, 2400)) for _ in range(250)
    ]
    assert rows_of(
        connected_components(local_table(spark, edges * 2, "a long, b long"))
    ) == components(edges)


@pytest.mark.parametrize(
    ("max_edits", "max_per_segment"), [(1, 10_000), (2, 10_000), (2, 6), (2, 0), (3, 6)]
)
def test_similar_texts_finds_all_pairs_within_edit_distance(
    spark, max_edits, max_per_segment
):
    rng = random.Random(6)
    texts = {
        "".join(letters) for size in range(4) for letters in product("a🌿", repeat=size)
    }
    # Add variants of a synthetic name with random typos.
    for _ in range(140):
        letters = list("maría 🌿lopez")
        for _ in range(rng.randrange(4)):
            pos = rng.randrange(len(letters))
            letters[pos : pos + rng.randrange(2)] = rng.choice(["", "a", "é"])
        texts.add("".join(letters))
    rows = [(rng.randrange(2), text) for text in sorted(texts)]
    expected = [
        (left_block, left_text, right_text, distance)
        for (left_block, left_text), (right_block, right_text) in combinations(rows, 2)
        if left_block == right_block
        and (distance := edit_distance(left_text, right_text)) <= max_edits
    ]
    actual = find_similar_texts(
        local_table(spark, rows, "block int, text string"), max_edits, max_per_segment
    )
    assert rows_of(actual) == sort_rows(expected)


@pytest.mark.parametrize(
    "cells_per_e_fold", [BINS_PER_LOG_UNIT, 2], ids=["fine", "coarse"]
)
def test_sigma_clipping_is_exact(spark, cells_per_e_fold):
    rng = random.Random(7)
    groups = {
        "skewed": [int(rng.lognormvariate(8, 1)) + 1 for _ in range(300)]
        + [10**7, 10**10 - 1],
        "low tail": [1, *range(10**9, 10**9 + 40)],
        "exactly three deviations": [7, 13, *[10] * 17],
        "equal": [5, 5, 5],
        "single": [42],
    }
    rows = [
        (row_id, name, value)
        for name, values in groups.items()
        for row_id, value in enumerate(values)
    ]
    clipped = sigma_clip(
        local_table(spark, rows, "id long, group string, value long"),
        3,
        cells_per_e_fold,
    ).collect()
    assert sorted(row.group for row in clipped) == sorted(groups)
    for name, *stats in clipped:
        remaining, iterations = [Fraction(value) for value in groups[name]], 0
        while len(remaining) > 1:
            mean, variance = statistics.mean(remaining), statistics.variance(remaining)
            inliers = [
                value for value in remaining if (value - mean) ** 2 <= 9 * variance
            ]
            if len(inliers) == len(remaining):
                break
            remaining, iterations = inliers, iterations + 1
        stddev = (
            pytest.approx(statistics.stdev(remaining)) if len(remaining) > 1 else None
        )
        mean = pytest.approx(float(statistics.mean(remaining)))
        assert stats == [
            len(groups[name]),
            len(remaining),
            iterations,
            min(remaining),
            max(remaining),
            mean,
            stddev,
        ]


def test_bounded_collect_returns_none_above_row_limit(spark):
    assert len(collect_if_at_most(spark.range(5), 5)) == 5
    assert collect_if_at_most(spark.range(6), 5) is None


def test_concurrent_actions_preserve_order_and_propagate_errors(spark):
    assert run_concurrently(spark, [spark.range(3).count, spark.range(1).count]) == [
        3,
        1,
    ]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, [spark.range(3).count, lambda: 1 / 0])
