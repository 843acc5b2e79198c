"""Test that broadcast sizes and the rows sorted per task stay bounded as tables grow."""

import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from starwright import schemas
from starwright.operators.numbering import number_rows
from starwright.operators.sizing import (
    TASK_ROWS_SETTING,
    fits_broadcast,
    prepare_join_inputs,
    is_small,
    local_table,
)
from starwright.operators.skew import join_lookup_tables, salted_join
from starwright.sources.store import open_snapshot, publish
from starwright.sources.tables import conform_to_schema
from starwright.warehouse.merges import merge_orders
from tests.support import get_physical_plan, rows_of, settings


@pytest.mark.parametrize(("members", "fits"), [(100_000, True), (1_000_000, False)])
def test_broadcast_is_limited_by_hash_table_size(spark, members, fits):
    id_mapping = spark.range(members).selectExpr("id AS customer_id", "id AS person_id")
    assert fits_broadcast(id_mapping, max_rows=members) == fits


def test_broadcast_size_counts_nested_numeric_fields_at_full_width(spark):
    baselines = spark.range(250).selectExpr(
        "id", "struct(1L, 2L, 4L) AS quantity", "struct(1L, 3L, 9L) AS price"
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1000"}):
        assert not fits_broadcast(baselines, max_rows=250)
        assert fits_broadcast(baselines.limit(200), max_rows=250)


def max_rows_per_task(df):
    """Return the largest per-task row count in the final stage, hashing every column to prevent column pruning."""
    tasks = df.groupBy(F.spark_partition_id()).agg(
        F.count("*").alias("rows"), F.max(F.xxhash64(*df.columns))
    )
    return max(task.rows for task in tasks.collect())


@pytest.mark.parametrize(
    "key", ["id", "if(id % 3 = 0, 7, nullif(id % 5000, 0))"], ids=["even", "hot"]
)
def test_shuffled_lookup_bounds_rows_per_task(spark, as_if_large, key):
    df = spark.range(20_000).selectExpr("id", f"{key} AS key")
    lookup = spark.range(4000).selectExpr("id AS key", "-id AS value")
    with settings(spark, {TASK_ROWS_SETTING: "1000"}):
        joined = join_lookup_tables(df, {"key": lookup}, spread_by=["id"])
        assert max_rows_per_task(joined) < 2000
        assert get_physical_plan(joined).count("Exchange hashpartitioning") == 2
        assert rows_of(joined, "id", "value") == rows_of(
            df.join(lookup, "key", "left"), "id", "value"
        )


def test_numbering_bounds_rows_per_task(spark):
    with settings(spark, {TASK_ROWS_SETTING: "1000"}):
        numbered = number_rows(spark.range(0, 4_000_000, 200), "id", "number")
        assert max_rows_per_task(numbered) < 2000
        assert rows_of(numbered, "number", "id") == list(
            enumerate(range(0, 4_000_000, 200), 1)
        )


def make_single_day_orders(spark):
    lines = spark.range(10_000, 30_000).selectExpr(
        "id",
        "NULL AS customer_id",
        "NULL AS product_id",
        "1 AS quantity",
        "2 AS unit_price",
    )
    return conform_to_schema(
        lines.withColumn("ordered_at", F.lit("2024-05-01")), schemas.ORDERS
    )


def max_rows_per_fact_file(location):
    return max(
        pq.read_metadata(file).num_rows
        for file in Path(location, "fact_orders").rglob("*.parquet")
    )


def test_filtering_many_deleted_rows_bounds_rows_per_task(spark, location, as_if_large):
    with publish(spark, location) as publication:
        publication.replace_table("t", spark.range(30_000))
        publication.revise_rows("t", spark.range(10_000), spark.range(5))
    with settings(spark, {TASK_ROWS_SETTING: "1000"}):
        df = publication.current.read("t")
        assert max_rows_per_task(df) < 2000
        assert rows_of(df) == list(zip([*range(5), *range(10_000, 30_000)]))


@pytest.fixture(scope="module")
def underestimated(spark, tmp_path_factory):
    """Return a table of one million keys whose files are small enough for Spark to auto-broadcast it."""
    path = str(tmp_path_factory.mktemp("keys") / "table")
    spark.range(1_000_000).toDF("key").write.parquet(path)
    df = spark.read.parquet(path)
    assert is_small(df)
    return df


def test_lookup_does_not_broadcast_underestimated_table(spark, underestimated):
    df = spark.range(4_000_000).selectExpr("id", "id AS key")
    joined = join_lookup_tables(
        df, {"key": underestimated.withColumn("found", F.lit(1))}, spread_by=["id"]
    )
    assert "BroadcastExchange" not in get_physical_plan(joined)
    assert tuple(joined.agg(F.count("*"), F.sum("found")).first()) == (
        4_000_000,
        1_000_000,
    )


def test_join_does_not_broadcast_underestimated_table(spark, underestimated):
    left, right = prepare_join_inputs(
        spark.range(999_990, 1_000_002).toDF("key"), underestimated, ["key"]
    )
    unmatched = left.join(right, "key", "left_anti")
    assert rows_of(unmatched) == [(1_000_000,), (1_000_001,)]
    assert "BroadcastExchange" not in get_physical_plan(unmatched)


def test_hot_keys_are_broadcast_as_plain_integers_and_nulls_are_still_salted(
    spark, as_if_large
):
    df = spark.range(20_000).selectExpr("id", "if(id % 2 = 0, 7L, NULL) AS key")
    lookup = local_table(spark, [(7, 1), (None, 2)], "key long, value int")
    salts = local_table(spark, [(7, 400), (None, 400)], "key long, salts long")
    with settings(spark, {TASK_ROWS_SETTING: "1000"}):
        joined = salted_join(df, lookup, salts, ["id"], 20_000)
        assert re.search(
            r"HashedRelationBroadcastMode\(List\(input\[0, bigint, \w+]\)",
            get_physical_plan(joined),
        )
        assert max_rows_per_task(joined) < 2000
        assert rows_of(joined, "id", "value") == rows_of(
            df.join(lookup, "key", "left"), "id", "value"
        )


def test_underestimated_deleted_keys_are_not_broadcast(spark, location):
    with publish(spark, location) as publication:
        publication.replace_table("t", spark.range(1_000_003))
        publication.revise_rows("t", spark.range(1_000_000), spark.range(2))
    assert is_small(publication.current.read("t_withdrawn"))
    df = publication.current.read("t")
    assert rows_of(df) == list(zip([0, 1, *range(1_000_000, 1_000_003)]))
    assert "BroadcastExchange" not in get_physical_plan(df)
