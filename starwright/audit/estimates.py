"""Low-cost approximate profiling for very large tables. Each task emits a fixed-size sketch instead of raw values."""

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starwright.audit.profile import profile_tables, select_columns_by_type
from starwright.functions.values import SCALAR_TYPES, named
from starwright.operators.reshape import UnpivotedTable, aggregate_to_rows
from starwright.operators.sizing import limit_sketch_partitions
from starwright.sources.tables import Tables

# A sketch keeps the 2^14 smallest hashes: exact up to that many values, then a standard error of 0.8%.
SKETCH_BITS = 14
MIN_FREQUENCY_RATIO = 0.01


def distinct_counts(tables: Tables) -> DataFrame:
    """Return the exact non-null count and approximate distinct count of each scalar column.

    Uses a theta sketch, whose estimate is independent of row order and partitioning.
    """

    def build_aggregates(column: str) -> dict[str, object]:
        value = named(column)
        sketch = F.theta_sketch_agg(
            F.when(value.isNotNull(), F.xxhash64(value)), SKETCH_BITS
        )
        approx_distinct = F.least(F.theta_sketch_estimate(sketch), F.count(value))
        return {
            "column_name": column,
            "non_null": F.count(value),
            "approx_distinct": approx_distinct,
        }

    scalar_tables = select_columns_by_type(tables, SCALAR_TYPES)
    return profile_tables(
        scalar_tables,
        lambda df: aggregate_to_rows(
            limit_sketch_partitions(df), map(build_aggregates, df.columns)
        ),
    )


def frequent_values(tables: Tables, share: float = MIN_FREQUENCY_RATIO) -> DataFrame:
    """Return the values that occur in at least ``share`` of a scalar column's non-null rows, with their counts.

    A Misra-Gries summary produces a bounded candidate set with no false negatives, and a second pass
    counts only those candidates.
    """
    return profile_tables(
        select_columns_by_type(tables, SCALAR_TYPES),
        partial(_frequent_values, share=share),
    )


def _frequent_values(df: DataFrame, share: float) -> DataFrame:
    unpivoted = UnpivotedTable(df)
    value_hash = F.xxhash64("position", *unpivoted.slots)
    candidates = _find_frequent_candidates(df, share).rows.select(
        value_hash.alias("listed"), unpivoted.value().alias("candidate")
    )
    candidates = F.broadcast(candidates.distinct())
    # Keep non-candidate values as one group per column so that the column's non-null total is exact.
    counts = (
        unpivoted.rows.join(candidates, value_hash == F.col("listed"), "left")
        .groupBy("position", "listed")
        .count()
    )
    return (
        counts.withColumn(
            "non_null", F.sum("count").over(Window.partitionBy("position"))
        )
        .filter(F.col("count") / F.col("non_null") >= share)
        .join(candidates, "listed")
        .select(
            unpivoted.column_name().alias("column_name"),
            unpivoted.text(F.col("candidate")).alias("value"),
            F.col("count").alias("approx_count"),
            "non_null",
        )
    )


def _find_frequent_candidates(df: DataFrame, share: float) -> UnpivotedTable:
    """Return at most ``2 / share`` candidates per column, including all values with frequency of at least ``share``."""
    aliases = [f"c{position}" for position in range(len(df.columns))]
    summary = (
        limit_sketch_partitions(df.toDF(*aliases))
        .freqItems(aliases, support=share / 2)
        .toDF(*aliases)
    )
    return UnpivotedTable(summary.select(F.inline(F.arrays_zip(*aliases))))
