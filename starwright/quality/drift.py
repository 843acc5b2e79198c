"""Unit price drift detection, which catches errors even when every individual value looks valid."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starwright.functions.dates import month_start
from starwright.warehouse.views import Warehouse

# Inclusive upper bounds of the price bins. Nulls, negatives and prices above the last edge each get an extra bin.
BIN_EDGES = (0, 10, 100, 1_000, 10_000)
NUM_BINS = len(BIN_EDGES) + 3

# Added to every bin count so that an empty bin does not make the population stability index infinite.
SMOOTHING = 0.5


def price_drift(warehouse: Warehouse, baseline_year: int) -> DataFrame:
    """Compute the population stability index (PSI) of each order month's unit prices against a baseline year."""
    price = F.col("unit_price")
    price_bin = F.coalesce(
        1
        + (price >= 0).cast("int")
        + sum((price > edge).cast("int") for edge in BIN_EDGES),
        F.lit(0),
    )
    monthly_counts = (
        warehouse.lines()
        .filter(F.col("order_date").isNotNull())
        .select(
            month_start(F.col("order_date")).alias("month_start"),
            price_bin.alias("bin"),
        )
        .groupBy("month_start")
        .agg(
            F.count("*").alias("lines"),
            *(F.count_if(F.col("bin") == n).alias(f"bin_{n}") for n in range(NUM_BINS)),
        )
    )

    def sum_over_baseline(count_column: str) -> Column:
        """Sum a count column over the baseline year. The unpartitioned window holds only one row per month."""
        baseline_count = F.when(
            F.year("month_start") == baseline_year, F.col(count_column)
        ).otherwise(0)
        return F.sum(baseline_count).over(Window.partitionBy())

    def compute_psi_term(count_column: str) -> Column:
        actual = _smoothed_proportion(F.col(count_column), F.col("lines"))
        expected = _smoothed_proportion(
            sum_over_baseline(count_column), sum_over_baseline("lines")
        )
        return (actual - expected) * F.log(actual / expected)

    return monthly_counts.select(
        "month_start",
        "lines",
        sum(compute_psi_term(f"bin_{n}") for n in range(NUM_BINS)).alias("drift"),
    )


def _smoothed_proportion(count: Column, total: Column) -> Column:
    return (count + SMOOTHING) / (total + SMOOTHING * NUM_BINS)
