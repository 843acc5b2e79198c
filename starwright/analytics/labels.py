"""Row-level data-quality flags and value tiers for products, order lines and customers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starwright.analytics.totals import with_spend
from starwright.functions.flags import ERROR, WARNING, Flag, flag_counts, flag_names
from starwright.functions.text import empty_as_null, strip
from starwright.operators.sizing import materialize_for_reuse
from starwright.operators.skew import join_lookup_tables
from starwright.warehouse.views import Warehouse

HIGH_SPEND = 10_000
LARGE_LINE = 50_000


def flag_products(warehouse: Warehouse) -> DataFrame:
    """Return each product's quality flags (CLEAN if none) with error and warning counts."""
    price = F.col("list_price")
    flags = [
        Flag("NULL price", WARNING, price.isNull()),
        Flag("NEG price", ERROR, price < 0),
        Flag("ZERO price", WARNING, price == 0),
        Flag("NEG stock", ERROR, F.col("stock") < 0),
        Flag("NULL sku", WARNING, _is_missing(F.col("sku"))),
        Flag("NULL name", WARNING, _is_missing(F.col("name"))),
    ]
    flag_cols = {
        "flags": F.coalesce(empty_as_null(flag_names(flags)), F.lit("CLEAN")),
        **flag_counts(flags),
    }
    return warehouse.live_products.withColumns(flag_cols).select(
        "product_id", *flag_cols
    )


def flag_order_lines(warehouse: Warehouse, flag_unmatched: bool = False) -> DataFrame:
    """Return each order line's quality flags, error and warning counts, and value band.

    UNKNOWN cust flags a customer with a missing name. Lines with no matching customer are displayed
    under the name Unknown, so they are flagged only if ``flag_unmatched`` is set.
    """
    customer_flags = warehouse.customers.select(
        "customer_key", _is_missing(strip(F.col("full_name"))).alias("nameless")
    )
    if not flag_unmatched:
        # Only the few customers with missing names are needed, and they can be broadcast even if the dimension cannot.
        customer_flags = materialize_for_reuse(customer_flags.filter("nameless"))
    flags = [
        Flag("NEG qty", ERROR, F.col("quantity") < 0),
        Flag("ZERO qty", WARNING, F.col("quantity") == 0),
        Flag("NEG price", ERROR, F.col("unit_price") < 0),
        Flag("UNKNOWN cust", ERROR, F.coalesce("nameless", F.lit(flag_unmatched))),
        Flag("NO DATE", WARNING, F.col("order_date").isNull()),
    ]
    flag_cols = {"flags": flag_names(flags), **flag_counts(flags)}
    lines = join_lookup_tables(
        warehouse.lines(), {"customer_key": customer_flags}, spread_by=["order_id"]
    ).withColumns(flag_cols)
    return lines.select(
        "order_id",
        *flag_cols,
        "line_total",
        value_band(F.col("line_total")).alias("band"),
    )


def customer_spend_tiers(warehouse: Warehouse) -> DataFrame:
    """Return each customer's line count, total spend and spend tier."""
    customer_spend = with_spend(warehouse.live_customers, warehouse.lines())
    return customer_spend.select(
        "customer_id",
        "orders",
        "total_spent",
        spend_tier(F.col("total_spent")).alias("tier"),
    )


def spend_tier(total_spent: Column) -> Column:
    """Classify total spend as high, active or none."""
    return (
        F.when(total_spent > HIGH_SPEND, "high")
        .when(total_spent > 0, "active")
        .otherwise("none")
    )


def value_band(line_total: Column) -> Column:
    """Classify a line total as negative, large or normal. Null totals are normal."""
    return (
        F.when(line_total < 0, "negative")
        .when(line_total > LARGE_LINE, "large")
        .otherwise("normal")
    )


def _is_missing(text: Column) -> Column:
    return F.coalesce(text, F.lit("")) == ""
