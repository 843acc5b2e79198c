"""DataFrame size checks and size-based broadcast, partitioning and materialization helpers."""

import math
from collections.abc import Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import BooleanType, DataType, NumericType, StructType

from starwright.functions.values import TEMPORAL_TYPES, named
from starwright.sources.scratch import materialize

MAX_SKETCHING_TASKS = 10_000

TASK_ROWS_SETTING = "spark.starwright.taskRows"
DEFAULT_TASK_ROWS = 500_000

# The session's broadcast threshold is low because it applies to estimates based on compressed files.
# A measured size may exceed it by this factor.
MEASURED_SIZE_ALLOWANCE = 20
# Size limit for the built hash table. One process builds all of a job's broadcasts and holds them in memory at once.
MAX_BROADCAST_BYTES = 40 * 2**20
_BYTES_PER_ROW = 16
_BYTES_PER_FIELD = 8
# A hash table uses two to four 16-byte slots per key.
_INDEX_BYTES_PER_ROW = 48


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for ``df`` in bytes. Does not trigger a job."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def is_small(df: DataFrame) -> bool:
    """Check whether the estimated size of ``df`` is within the session's broadcast threshold. Does not trigger a job."""
    return estimated_bytes(df) <= _broadcast_threshold(df)


def fits_broadcast_by_estimate(df: DataFrame) -> bool:
    """Check whether ``df`` is safe to broadcast based on its estimated size alone. Does not trigger a job.

    The limit is conservative because the estimate is a fraction of the compressed file size, so the keys
    of millions of rows can fall under a typical broadcast threshold.
    """
    return estimated_bytes(df) <= min(
        _broadcast_threshold(df), MAX_BROADCAST_BYTES // MEASURED_SIZE_ALLOWANCE
    )


def fits_broadcast(df: DataFrame, max_rows: float = math.inf) -> bool:
    """Check whether ``df`` is safe to broadcast by measuring its row count and size in bytes."""
    scaled_threshold = MEASURED_SIZE_ALLOWANCE * _broadcast_threshold(df)
    if scaled_threshold < 0:
        return False
    row_count = df.count()
    max_bytes = min(
        scaled_threshold, MAX_BROADCAST_BYTES - row_count * _INDEX_BYTES_PER_ROW
    )
    fields = [
        nested_field
        for field in df.schema
        for nested_field in _iter_nested_fields(named(field.name), field.dataType)
    ]
    fixed_bytes = row_count * (_BYTES_PER_ROW + _BYTES_PER_FIELD * len(fields))
    if row_count > max_rows or fixed_bytes > max_bytes:
        return False
    fixed_size_types = (NumericType, BooleanType, StructType, *TEMPORAL_TYPES)
    lengths = [
        F.sum(F.octet_length(column.cast("string")))
        for column, data_type in fields
        if not isinstance(data_type, fixed_size_types)
    ]
    return (
        not lengths
        or fixed_bytes + sum(length or 0 for length in df.agg(*lengths).first())
        <= max_bytes
    )


def materialize_for_reuse(df: DataFrame) -> DataFrame:
    """Materialize ``df`` for multiple passes, unless it is small enough that recomputing is cheaper."""
    return df if is_small(df) else materialize(df)


def prefilter_for_join(
    lookup_df: DataFrame, probe_df: DataFrame, key: str
) -> DataFrame:
    """Semi-join ``lookup_df`` to the key column of ``probe_df``, if that is small, so a later join shuffles fewer rows."""
    keys_df = probe_df.select(key)
    return lookup_df.join(keys_df, key, "left_semi") if is_small(keys_df) else lookup_df


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a small DataFrame across all cores. Spark would otherwise use one task, regardless of per-row cost."""
    return (
        df.repartition(df.sparkSession.sparkContext.defaultParallelism)
        if is_small(df)
        else df
    )


def get_sort_partition_count(spark: SparkSession, row_count: float) -> int | None:
    """Return a partition count that bounds the rows per sort task, or None if Spark's default is sufficient.

    Spark sizes tasks by compressed bytes, which understates the memory that narrow rows need,
    and never exceeds ``spark.sql.shuffle.partitions``.
    """
    num_partitions = math.ceil(
        row_count / int(spark.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))
    )
    min_partitions = min(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    return num_partitions if num_partitions > min_partitions else None


def repartition_for_sort(
    df: DataFrame, keys: Sequence[str], row_count: float
) -> DataFrame:
    """Repartition ``df`` by ``keys``, if needed, for a join or window over about ``row_count`` rows.

    This replaces the shuffle that the join or window would otherwise perform.
    """
    num_partitions = get_sort_partition_count(df.sparkSession, row_count)
    return df.repartition(num_partitions, *map(named, keys)) if num_partitions else df


def prepare_join_inputs(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Prepare two materialized DataFrames for a join on ``keys``. Assumes there are no hot keys.

    ``lookup_df`` is broadcast if that is safe. Otherwise a sort-merge join with bounded partition sizes
    is used, regardless of Spark's estimates.
    """
    if fits_broadcast_by_estimate(lookup_df):
        return df, lookup_df
    if fits_broadcast(lookup_df):
        return df, F.broadcast(lookup_df)
    row_count = max(df.count(), lookup_df.count())
    return repartition_for_sort(df, keys, row_count), repartition_for_sort(
        lookup_df, keys, row_count
    ).hint("merge")


def limit_sketch_partitions(df: DataFrame) -> DataFrame:
    """Cap the partition count of ``df``, because a single task merges the sketches from all partitions."""
    return df.coalesce(MAX_SKETCHING_TASKS)


def collect_if_at_most(df: DataFrame, max_rows: int) -> list[Row] | None:
    """Collect all rows of ``df``, or return None if there are more than ``max_rows``."""
    rows = df.take(max_rows + 1)
    return rows if len(rows) <= max_rows else None


def collect_to_local_table(limited_df: DataFrame) -> DataFrame:
    """Collect ``limited_df`` to the driver and return it as a local DataFrame. The input must be bounded by a limit."""
    return limited_df.sparkSession.createDataFrame(
        limited_df.toArrow(), limited_df.schema
    )


def local_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame from literal rows. Uses Arrow so the plan needs no Python workers."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def _iter_nested_fields(
    column: Column, data_type: DataType
) -> Iterator[tuple[Column, DataType]]:
    """Yield a column and its data type, then recurse into its fields if it is a struct."""
    yield column, data_type
    if isinstance(data_type, StructType):
        for field in data_type:
            yield from _iter_nested_fields(column[field.name], field.dataType)


def _broadcast_threshold(df: DataFrame) -> int:
    """Return the session's auto-broadcast threshold in bytes, which is negative if it is disabled."""
    return (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
