"""Per-group sigma clipping, using exact arithmetic and few passes over the data.

Each pass aggregates a group's values into narrow logarithmic bins. The bin count is bounded by the
range of the data type, not the row count. One task then clips a group iteratively while the bounds fall
between bins. A group only needs another pass if a bound falls inside a bin.
"""

from bisect import bisect_left, bisect_right
from collections.abc import Callable
from itertools import accumulate
from math import isqrt

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starwright.operators.reshape import union_all
from starwright.operators.skew import join_lookup_tables
from starwright.sources.scratch import materialize

# Values below 10^10 fall into fewer than 500,000 bins.
BINS_PER_LOG_UNIT = 20_000

_CLIP_RESULT_SCHEMA = "group string, count long, kept long, rounds long, low long, high long, mean double, stddev double, done boolean"


def sigma_clip(
    df: DataFrame, sigmas: int = 3, bins_per_log_unit: int = BINS_PER_LOG_UNIT
) -> DataFrame:
    """Remove values more than ``sigmas`` sample standard deviations from their group's mean, until convergence.

    Expects an ``id``, a string ``group`` and a positive integer ``value`` of up to ten digits. Returns one row
    per group with its initial ``count``, the number ``kept``, the number of ``rounds`` that removed outliers,
    and the ``low``, ``high``, ``mean`` and ``stddev`` of the retained values.
    """
    converged_dfs = []
    remaining_df = df.withColumns(
        {"count": F.lit(None).cast("long"), "rounds": F.lit(0)}
    )
    while True:
        bins_df = _aggregate_log_bins(remaining_df, bins_per_log_unit)
        result_df = materialize(
            bins_df.groupBy("group").applyInArrow(
                _make_clip_function(sigmas), _CLIP_RESULT_SCHEMA
            )
        )
        converged_dfs.append(result_df.filter("done").drop("done"))
        pending_df = result_df.filter("NOT done").select(
            "group", "count", "rounds", "low", "high"
        )
        if pending_df.isEmpty():
            return union_all(converged_dfs)
        remaining_df = join_lookup_tables(
            df, {"group": pending_df}, spread_by=["id"]
        ).filter("value BETWEEN low AND high")


def _aggregate_log_bins(df: DataFrame, bins_per_log_unit: int) -> DataFrame:
    decimal_value = F.col("value").cast("decimal(14,0)")
    return df.groupBy(
        "group",
        "count",
        "rounds",
        F.floor(F.log("value") * bins_per_log_unit).alias("cell"),
    ).agg(
        F.min("value").alias("low"),
        F.max("value").alias("high"),
        F.count("*").alias("size"),
        F.sum(decimal_value).alias("total"),
        F.sum(decimal_value * decimal_value).alias("squares"),
    )


def _make_clip_function(sigmas: int) -> Callable[[pa.Table], pa.Table]:
    """Build the grouped map function. Closures are pickled by value, so executors need not import this package."""

    def clip_group(table: pa.Table) -> pa.Table:
        bins = table.sort_by("low").to_pydict()
        lows, highs = bins["low"], bins["high"]
        prefix_sums = [
            list(accumulate(map(int, bins[name]), initial=0))
            for name in ("size", "total", "squares")
        ]
        start, end, rounds = 0, len(lows), bins["rounds"][0]
        while True:
            count, total, sum_squares = (
                sums[end] - sums[start] for sums in prefix_sums
            )
            variance_numerator = count * sum_squares - total**2
            # A value x is retained if |count * x - total| <= threshold.
            threshold = isqrt(
                sigmas**2 * count * variance_numerator // max(count - 1, 1)
            )
            low = max(lows[start], -((threshold - total) // count))
            high = min(highs[end - 1], (total + threshold) // count)
            converged = (low, high) == (lows[start], highs[end - 1])
            if converged:
                break
            rounds += 1
            start, end = bisect_left(highs, low), bisect_right(lows, high)
            if lows[start] < low or highs[end - 1] > high:
                break
        result = {
            "group": bins["group"][:1],
            "count": [bins["count"][0] or prefix_sums[0][-1]],
            "kept": [count],
            "rounds": [rounds],
            "low": [low],
            "high": [high],
            "mean": [total / count],
            "stddev": pa.array(
                [
                    (
                        (variance_numerator / (count * (count - 1))) ** 0.5
                        if count > 1
                        else None
                    )
                ],
                pa.float64(),
            ),
            "done": [converged],
        }
        return pa.table(result)

    return clip_group
