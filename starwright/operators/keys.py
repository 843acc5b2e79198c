"""Duplicate checks, orphan checks and key filters. Counts are aggregated before joins, reducing a hot key to one row."""

from collections.abc import Sequence
from functools import reduce
from itertools import pairwise
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from starwright.functions.values import named
from starwright.operators.sizing import (
    collect_if_at_most,
    is_small,
    materialize_for_reuse,
)
from starwright.operators.skew import join_lookup_tables

MAX_KEY_BLOCKS = 4_096
MAX_KEY_RANGES = 128

_BLOCK_BITS = (10, 22)


def find_duplicates(
    df: DataFrame, keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return duplicate keys with their ``occurrences`` and any ``extra_aggs``. Keys containing nulls are ignored."""
    non_null_df = df.filter(reduce(and_, (named(key).isNotNull() for key in keys)))
    if len(keys) == 1:
        non_null_df = _skip_if_unique(non_null_df, keys[0])
    counts_df = non_null_df.groupBy(*map(named, keys)).agg(
        F.count("*").alias("occurrences"), *extra_aggs
    )
    return counts_df.filter(F.col("occurrences") > 1)


def count_primary_key_violations(df: DataFrame, key: str) -> DataFrame:
    """Return each null or duplicate primary key value as ``key``, with its row count as ``rows``."""
    return _count_rows_per_key(_skip_if_unique(df, key), key).filter(
        F.col("key").isNull() | (F.col("rows") > 1)
    )


def count_orphans(
    child_df: DataFrame, foreign_key: str, parent_df: DataFrame, primary_key: str
) -> DataFrame:
    """Return each non-null foreign key missing from the parent as ``key``, with its row count as ``rows``."""
    counts_df = _count_rows_per_key(child_df, foreign_key).filter(
        F.col("key").isNotNull()
    )
    return counts_df.join(
        parent_df.select(named(primary_key).alias("key")), "key", "left_anti"
    )


def find_orphans(
    child_df: DataFrame,
    foreign_key: str,
    parent_df: DataFrame,
    primary_key: str,
    row_key: str = "id",
) -> DataFrame:
    """Return child rows whose non-null foreign key has no match in the parent. Parent keys must be unique."""
    parent_keys_df = parent_df.select(
        named(primary_key).alias(foreign_key), F.lit(True).alias("_found")
    )
    joined_df = join_lookup_tables(
        child_df.filter(named(foreign_key).isNotNull()),
        {foreign_key: parent_keys_df},
        spread_by=[row_key],
    )
    return joined_df.filter(F.col("_found").isNull()).select(
        *map(named, child_df.columns)
    )


def filter_by_keys(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Semi-join a stored table on the single integer column of ``keys_df``. Both sides may have duplicate keys."""
    key = keys_df.columns[0]
    distinct_keys_df = materialize_for_reuse(keys_df.dropna().distinct())
    pruned_df = prune_by_key_ranges(df, distinct_keys_df)
    if is_small(distinct_keys_df):
        return pruned_df.join(distinct_keys_df, key, "left_semi").select(*df.columns)
    joined_df = join_lookup_tables(
        pruned_df,
        {key: distinct_keys_df.withColumn("_wanted", F.lit(True))},
        spread_by=df.columns,
    )
    return joined_df.filter("_wanted").select(*df.columns)


def prune_by_key_ranges(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Filter ``df`` to a few ranges covering the single integer column of ``keys_df``, unless it is too scattered.

    Predicate pushdown then skips Parquet files and pages outside the ranges: most of them, if sorted by the key.
    """
    key = keys_df.columns[0]
    for bits in () if is_small(df) else _BLOCK_BITS:
        bounds_df = (
            keys_df.dropna()
            .groupBy(F.shiftright(key, bits))
            .agg(F.min(key), F.max(key))
        )
        if (blocks := collect_if_at_most(bounds_df, MAX_KEY_BLOCKS)) is None:
            continue
        if not blocks:
            return df.limit(0)
        _, lows, highs = zip(*sorted(blocks))
        widest_gaps = sorted(range(1, len(lows)), key=lambda i: highs[i - 1] - lows[i])[
            : MAX_KEY_RANGES - 1
        ]
        ranges = [
            (lows[start], highs[end - 1])
            for start, end in pairwise([0, *sorted(widest_gaps), len(lows)])
        ]
        return df.filter(_build_range_predicate(key, ranges))
    return df


def _build_range_predicate(key: str, ranges: Sequence[tuple[int, int]]) -> str:
    """Build a SQL predicate that tests membership in sorted ranges by binary search."""
    in_bounds = f"`{key}` >= {ranges[0][0]}L AND `{key}` <= {ranges[-1][1]}L"
    mid = len(ranges) // 2
    return (
        f"{in_bounds} AND ({_build_range_predicate(key, ranges[:mid])} OR {_build_range_predicate(key, ranges[mid:])})"
        if mid
        else in_bounds
    )


def _skip_if_unique(df: DataFrame, key: str) -> DataFrame:
    """Return no rows if a cheap pre-check proves a large table's integer key unique and non-null, otherwise ``df``.

    Sequential ids are dense, so packing them into 64-bit bitmaps shuffles far fewer rows than grouping by id.
    """
    if not isinstance(df.schema[key].dataType, IntegralType) or is_small(df):
        return df
    buckets = df.select(named(key).alias("key")).groupBy(F.shiftright("key", 6))
    is_unique = F.expr(
        "count(*) <=> bit_count(bit_or(shiftleft(1L, key & 63))) AS is_sound"
    )
    return (
        df.limit(0)
        if buckets.agg(is_unique).filter("NOT is_sound").count() == 0
        else df
    )


def _count_rows_per_key(df: DataFrame, key: str) -> DataFrame:
    return df.groupBy(named(key).alias("key")).agg(F.count("*").alias("rows"))
