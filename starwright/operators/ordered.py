"""Window functions over skewed groups that may be too large for one task.

Sampling identifies oversized groups and the boundaries at which to split them into slices. The window is
evaluated within each slice, and one summary row per slice propagates state across slice boundaries.
Normal-sized groups use a regular window.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from starwright.operators.sizing import is_small
from starwright.operators.skew import SAMPLED_PER_SLICE, slice_sample

_MICROSECOND_TIMESTAMP_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}


@dataclass(frozen=True)
class SlicedWindowFunction:
    """A window function decomposed so that it can be evaluated per slice and then combined."""

    within_slice: Callable[[WindowSpec], Column]
    slice_summary: Callable[[Column], Column]
    across_slices: Callable[[Column, WindowSpec], Column]
    combine: Callable[[Column, Column], Column] = F.coalesce


def lag_value(value: Column) -> SlicedWindowFunction:
    """Return the previous row's value. Values must be non-null; wrap nullable values in a struct."""
    return SlicedWindowFunction(
        lambda window: F.lag(value).over(window),
        lambda sort_key: F.max_by(value, sort_key),
        lambda summary, window: F.lag(summary).over(window),
    )


def lead_value(value: Column) -> SlicedWindowFunction:
    """Return the next row's value. Values must be non-null; wrap nullable values in a struct."""
    return SlicedWindowFunction(
        lambda window: F.lead(value).over(window),
        lambda sort_key: F.min_by(value, sort_key),
        lambda summary, window: F.lead(summary).over(window),
    )


def last_non_null(value: Column) -> SlicedWindowFunction:
    """Forward-fill with the last non-null value up to and including the current row."""
    return SlicedWindowFunction(
        lambda window: F.last(value, ignorenulls=True).over(
            _cumulative_frame(window, 0)
        ),
        lambda sort_key: F.max_by(value, F.when(value.isNotNull(), sort_key)),
        lambda summary, window: F.last(summary, ignorenulls=True).over(
            _cumulative_frame(window, -1)
        ),
    )


def running_sum(value: Column) -> SlicedWindowFunction:
    """Compute the cumulative sum up to and including the current row. Values must be non-null."""
    return SlicedWindowFunction(
        lambda window: F.sum(value).over(_cumulative_frame(window, 0)),
        lambda _: F.sum(value),
        lambda summary, window: F.sum(summary).over(_cumulative_frame(window, -1)),
        lambda local_sum, offset: local_sum + F.coalesce(offset, F.lit(0)),
    )


class OrderedGroups:
    """A window over ``df``, partitioned by ``keys`` (a single group if empty) and sorted ascending by ``order``.

    Rows of a group that tie on ``order`` must be interchangeable. A large ``df`` is scanned several
    times, so pass a materialized DataFrame rather than an expensive plan.
    """

    def __init__(self, df: DataFrame, keys: Sequence[str], order: Sequence[str]):
        self._keys = list(keys)
        self._order = list(order)
        keyed_df = df.withColumn(
            "_place", F.struct(F.xxhash64(F.lit(0), *keys).alias("_group"), *order)
        )
        # Without keys, all rows would go to a single task, so count them rather than rely on the size estimate.
        slice_cols = (
            {} if keys and is_small(df) else _plan_slices(keyed_df.select("_place"))
        )
        self._is_sliced = bool(slice_cols)
        self.rows = keyed_df.withColumns(slice_cols).drop("_place")
        self._window = Window.partitionBy(
            [*keys, "_slice"] if slice_cols else self._keys
        ).orderBy(*order)

    def add(self, df: DataFrame, **window_funcs: SlicedWindowFunction) -> DataFrame:
        """Add one column per window function to ``df``, which must be ``rows`` or a filtered or extended version of it.

        Successive calls share one shuffle, as long as the helper columns in ``rows`` are kept.
        """
        windowed_df = df.withColumns(
            {
                name: func.within_slice(self._window)
                for name, func in window_funcs.items()
            }
        )
        if not self._is_sliced:
            return windowed_df
        # Safe to broadcast: there is one row per slice of an oversized group, bounded by the sample size.
        carryover_df = F.broadcast(self._carried(df, window_funcs))
        join_condition = [
            F.col(name).eqNullSafe(F.col("_of")[name])
            for name in [*self._keys, "_slice"]
        ]
        combined_cols = {
            name: func.combine(F.col(name), F.col("_carried")[name])
            for name, func in window_funcs.items()
        }
        return (
            windowed_df.join(carryover_df, join_condition, "left")
            .withColumns(combined_cols)
            .drop("_of", "_carried")
        )

    def _carried(
        self, sliced_df: DataFrame, window_funcs: dict[str, SlicedWindowFunction]
    ) -> DataFrame:
        """Compute the state carried over to each slice from the other slices of its group."""
        sort_key = F.struct(*self._order)
        summaries_df = (
            sliced_df.filter("_oversized")
            .groupBy(*self._keys, "_slice")
            .agg(
                *(
                    func.slice_summary(sort_key).alias(name)
                    for name, func in window_funcs.items()
                )
            )
        )
        window = Window.partitionBy(*self._keys).orderBy("_slice")
        carryover_cols = (
            func.across_slices(F.col(name), window).alias(name)
            for name, func in window_funcs.items()
        )
        return summaries_df.select(
            F.struct(*self._keys, "_slice").alias("_of"),
            F.struct(*carryover_cols).alias("_carried"),
        )


def with_row_number(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], output_col: str
) -> DataFrame:
    """Add ``output_col`` with the 1-based row number within each group."""
    groups = OrderedGroups(df, keys, order)
    return groups.add(groups.rows, **{output_col: running_sum(F.lit(1))}).drop(
        "_oversized", "_slice"
    )


def _plan_slices(sort_keys_df: DataFrame) -> dict[str, Column]:
    """Derive the ``_oversized`` flag and ``_slice`` index from ``_place``. Return no columns if no group is oversized."""
    sample_df = slice_sample(sort_keys_df, sort_keys_df.count())
    if sample_df is None:
        return {}
    sort_key = F.col("_place")
    group_hash = F.col("_place._group")
    boundary_rows = (
        sample_df.withColumn(
            "rank",
            F.row_number().over(Window.partitionBy(group_hash).orderBy(sort_key)),
        )
        .filter(F.col("rank") % SAMPLED_PER_SLICE == 0)
        .select(
            group_hash.alias("group"),
            F.to_json(sort_key, _MICROSECOND_TIMESTAMP_OPTIONS).alias("json"),
        )
        .collect()
    )
    if not boundary_rows:
        return {}
    boundaries_json = F.lit(f"[{','.join(row.json for row in boundary_rows)}]")
    boundaries = F.sort_array(
        F.from_json(
            boundaries_json,
            ArrayType(sort_keys_df.schema["_place"].dataType),
            _MICROSECOND_TIMESTAMP_OPTIONS,
        )
    )
    is_oversized = group_hash.isin(*{row.group for row in boundary_rows})
    return {
        "_oversized": is_oversized,
        "_slice": F.when(
            is_oversized, _bisect_right(boundaries, len(boundary_rows), sort_key)
        ),
    }


def _cumulative_frame(window: WindowSpec, frame_end: int) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, frame_end)


def _bisect_right(sorted_array: Column, size: int, value: Column) -> Column:
    """Count the elements of a sorted array that are at most ``value``, using binary search."""
    strides = F.lit([1 << bit for bit in reversed(range(size.bit_length()))])

    def advance(count: Column, stride: Column) -> Column:
        return F.when(
            F.get(sorted_array, count + stride - 1) <= value, count + stride
        ).otherwise(count)

    return F.aggregate(strides, F.lit(0), advance)
