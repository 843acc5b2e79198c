"""Hot key detection and skew-aware joins.

Sampling only determines how work is partitioned. It never affects results.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cache, partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starwright.operators.reshape import build_struct_array
from starwright.operators.sizing import (
    estimated_bytes,
    fits_broadcast,
    repartition_for_sort,
    prefilter_for_join,
    fits_broadcast_by_estimate,
)

MIN_SLICE_ROWS_SETTING = "spark.starwright.minSliceRows"
DEFAULT_MIN_SLICE_ROWS = 1_000
MAX_SLICES = 16_384
SLICES_PER_PARTITION = 8
SAMPLED_PER_SLICE = 16

# A large broadcast is only worthwhile if it avoids shuffling several times as many rows.
MIN_ROWS_PER_BROADCAST_ROW = 3

# Deliberately high: underestimating the row count only makes the sample larger than needed.
_ESTIMATED_ROW_BYTES = 128


def slice_sample(df: DataFrame, row_count: int) -> DataFrame | None:
    """Take a bounded sample of about ``SAMPLED_PER_SLICE`` rows per slice from a table of ``row_count`` rows.

    A slice is the maximum number of rows that a single key should send to one task. Returns None
    if the whole table fits in one slice.
    """
    slice_rows = _rows_per_slice(df, row_count)
    if row_count <= slice_rows:
        return None
    return df.sample(fraction=min(1.0, SAMPLED_PER_SLICE / slice_rows), seed=0)


@dataclass(frozen=True)
class KeyCensus:
    """Sampled skew statistics: a table's estimated row count and the slice counts of its most frequent keys."""

    rows: float
    slice_rows: float
    hottest: DataFrame

    @classmethod
    def of(cls, df: DataFrame, keys: Sequence[str]) -> "KeyCensus":
        """Sample all key columns in one pass. Falls back to an exact row count only if Spark's estimate was far too high."""
        key_structs = build_struct_array(
            [{"_of": None}, *({"_of": key, key: F.col(key)} for key in keys)]
        )
        min_sample_size = SAMPLED_PER_SLICE * _slice_count(df)
        for get_row_count in (
            lambda: estimated_bytes(df) // _ESTIMATED_ROW_BYTES,
            df.count,
        ):
            fraction = min(1.0, 2 * min_sample_size / max(get_row_count(), 1))
            key_counts = (
                df.select(*keys)
                .sample(fraction, seed=0)
                .select(F.inline(key_structs))
                .groupBy("_of", *keys)
                .count()
            )
            top_keys = (
                key_counts.orderBy(F.desc("count"))
                .limit(len(keys) * _slice_count(df) + 1)
                .toArrow()
            )
            sample_size = top_keys["count"][0].as_py() if top_keys.num_rows else 0
            if fraction == 1 or sample_size >= min_sample_size:
                break
        slice_rows = _rows_per_slice(df, sample_size / fraction)
        num_slices = F.ceil(F.col("count") / (fraction * slice_rows))
        top_keys = df.sparkSession.createDataFrame(
            top_keys, key_counts.schema
        ).withColumn("_slices", num_slices)
        return cls(sample_size / fraction, slice_rows, top_keys)

    def salts(self, key: str) -> DataFrame:
        """Return the most frequent values of ``key`` and the number of salt buckets each needs."""
        return self.hottest.filter(F.col("_of") == key).select(key, "_slices")


def join_lookup_tables(
    df: DataFrame,
    lookup_tables: Mapping[str, DataFrame],
    spread_by: Sequence[str],
    keys_df: DataFrame | None = None,
) -> DataFrame:
    """Left-join ``df`` to each of ``lookup_tables``, a mapping from join key to table, handling key skew.

    A lookup table is broadcast only if it passes a size check, and is prefiltered by the keys of ``df``
    if there are few. Otherwise rows with a hot key (including null) are salted with a hash of the
    ``spread_by`` columns, which should distinguish them, and only the lookup rows for hot keys are replicated.
    Pass ``keys_df`` to sample it instead of ``df`` when it has the same keys and is cheaper to compute.
    """
    large_table_keys = [
        key
        for key, lookup_df in lookup_tables.items()
        if not fits_broadcast_by_estimate(lookup_df)
    ]
    joined_df = df
    get_key_stats = cache(
        partial(KeyCensus.of, df if keys_df is None else keys_df, large_table_keys)
    )
    for key, lookup_df in lookup_tables.items():
        if key not in large_table_keys:
            joined_df = joined_df.join(lookup_df, key, "left")
        elif (
            fits_broadcast_by_estimate(df.select(key))
            or get_key_stats().rows <= get_key_stats().slice_rows
        ):
            joined_df = joined_df.join(
                prefilter_for_join(lookup_df, df, key), key, "left"
            )
        elif fits_broadcast(
            lookup_df, max_rows=get_key_stats().rows // MIN_ROWS_PER_BROADCAST_ROW
        ):
            joined_df = joined_df.join(F.broadcast(lookup_df), key, "left")
        else:
            joined_df = salted_join(
                joined_df,
                lookup_df,
                get_key_stats().salts(key),
                spread_by,
                get_key_stats().rows,
            )
    return joined_df


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    salt_counts: DataFrame,
    spread_by: Sequence[str],
    row_count: float = 0,
) -> DataFrame:
    """Left-join ``df`` to ``lookup_df``, salting the hot keys.

    The first column of ``salt_counts`` is the join key and the second is its number of salt buckets.
    The hottest keys are collected eagerly so that both sides use the same bounded list. All other keys
    are joined unsalted. Passing an approximate ``row_count`` for ``df`` bounds the rows per task and
    prevents Spark from broadcasting ``lookup_df`` based on its own size estimate.
    """

    def left_join(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
        left = repartition_for_sort(left, keys, row_count)
        right = repartition_for_sort(right, keys, row_count)
        return left.join(right.hint("merge") if row_count else right, keys, "left")

    key = salt_counts.columns[0]
    top_keys_df = (
        salt_counts.toDF("_hot_key", "_salts")
        .filter("_salts > 1")
        .orderBy(F.desc("_salts"))
        .limit(MAX_SLICES)
    )
    top_keys_arrow = top_keys_df.toArrow()
    if not top_keys_arrow.num_rows:
        return left_join(df, lookup_df, [key])
    hot_keys = F.broadcast(
        df.sparkSession.createDataFrame(top_keys_arrow, top_keys_df.schema)
    )
    # Handle null keys separately: a null-safe join would allocate a memory page of up to 64 MB for a few integers.
    null_salt_count = max(
        (
            row["_salts"]
            for row in top_keys_arrow.to_pylist()
            if row["_hot_key"] is None
        ),
        default=1,
    )

    def with_salt(input_df: DataFrame, salt: Column) -> DataFrame:
        joined_df = input_df.join(hot_keys, F.col(key) == F.col("_hot_key"), "left")
        return joined_df.withColumn("_salt", salt).drop("_hot_key", "_salts")

    salt_count = F.when(F.isnull(key), null_salt_count).otherwise(
        F.coalesce("_salts", F.lit(1))
    )
    salted_df = with_salt(df, F.pmod(F.xxhash64(*spread_by), salt_count))
    replicated_df = with_salt(
        lookup_df, F.explode(F.sequence(F.lit(0), salt_count - 1))
    )
    return left_join(salted_df, replicated_df, [key, "_salt"]).drop("_salt")


def _slice_count(df: DataFrame) -> int:
    return min(
        MAX_SLICES,
        SLICES_PER_PARTITION
        * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )


def _rows_per_slice(df: DataFrame, row_count: float) -> float:
    return max(
        row_count / _slice_count(df),
        int(
            df.sparkSession.conf.get(
                MIN_SLICE_ROWS_SETTING, str(DEFAULT_MIN_SLICE_ROWS)
            )
        ),
    )
