"""Sales aggregations shared by the reports.

Order lines are pre-aggregated by key before joining a dimension, so a skewed customer or product key
contributes only one row to the join.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starwright.functions.amounts import amount_or_zero, is_positive_line, revenue
from starwright.warehouse.views import Warehouse


def get_positive_lines(
    warehouse: Warehouse, start: date | None = None, end: date | None = None
) -> DataFrame:
    """Return the order lines that count towards revenue."""
    return warehouse.lines(start, end).filter(is_positive_line())


def aggregate_sales(lines: DataFrame, *keys: Column | str) -> DataFrame:
    """Group by ``keys``, counting all ``lines`` and summing ``revenue`` over the positive ones."""
    return lines.groupBy(*keys).agg(
        F.count("*").alias("lines"), revenue().alias("revenue")
    )


def roll_up_sales(sales: DataFrame, *keys: Column | str) -> DataFrame:
    """Roll up the output of ``aggregate_sales`` to a coarser grain."""
    return sales.groupBy(*keys).agg(
        F.sum("lines").alias("lines"), F.sum("revenue").alias("revenue")
    )


def with_spend(customers: DataFrame, lines: DataFrame) -> DataFrame:
    """Add ``orders`` (line count) and ``total_spent``. Both are zero for customers with no order lines."""
    joined_df = customers.join(
        aggregate_sales(lines, "customer_key"), "customer_key", "left"
    )
    totals = {
        "orders": F.coalesce("lines", F.lit(0)),
        "total_spent": amount_or_zero("revenue"),
    }
    return joined_df.withColumns(totals).drop("lines", "revenue")
