"""Queries for the four dashboard panels.

Each panel excludes different order lines, so their totals differ; ``revenue.reconcile_panels`` shows by how much.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starwright.analytics.totals import (
    get_positive_lines,
    roll_up_sales,
    aggregate_sales,
)
from starwright.functions.amounts import revenue
from starwright.functions.dates import month_start
from starwright.functions.text import category_label
from starwright.operators.ordered import with_row_number
from starwright.operators.reshape import build_struct_array, union_all
from starwright.schemas import AMOUNT
from starwright.sources.scratch import Scratch
from starwright.sources.store import JSON_RECORDS, Snapshot, publish
from starwright.warehouse.views import Warehouse

CHART_START = date(2022, 1, 1)
LEADERBOARD_SIZE = 10


def aggregate_customer_sales(warehouse: Warehouse) -> DataFrame:
    """Aggregate ``lines``, ``positive_lines`` and ``revenue`` by customer key. Shared by two panels."""
    count_exprs = F.count("*").alias("lines"), F.count_if(
        F.col("line_total") > 0
    ).alias("positive_lines")
    return (
        warehouse.lines()
        .groupBy("customer_key")
        .agg(*count_exprs, revenue().alias("revenue"))
    )


def compute_kpis(warehouse: Warehouse, sales: DataFrame | None = None) -> DataFrame:
    """Return one row of KPIs: line count, revenue, known customers with orders, and products priced above zero.

    Revenue is null only if there are no order lines.
    """
    known_customers = warehouse.live_customers.select(
        "customer_key", F.lit(True).alias("is_customer")
    )
    customer_sales = (sales or aggregate_customer_sales(warehouse)).join(
        known_customers, "customer_key", "left"
    )
    priced_products = warehouse.live_products.filter(F.col("list_price") > 0).select(
        F.lit(True).alias("is_product")
    )
    return customer_sales.unionByName(priced_products, allowMissingColumns=True).agg(
        F.coalesce(F.sum("lines"), F.lit(0)).alias("total_orders"),
        F.sum("revenue").alias("total_revenue"),
        F.count("is_customer").alias("active_customers"),
        F.count("is_product").alias("total_products"),
    )


def revenue_by_category(warehouse: Warehouse) -> DataFrame:
    """Return revenue from known products by raw category, highest first.

    Labels are applied after grouping, so null and blank categories produce separate Uncategorised rows.
    """
    product_sales = aggregate_sales(get_positive_lines(warehouse), "product_key").join(
        warehouse.products, "product_key"
    )
    return (
        roll_up_sales(product_sales, "category")
        .select(
            category_label(F.col("category")).alias("category"),
            "revenue",
            F.col("lines").alias("orders"),
        )
        .orderBy(F.desc("revenue"), "category", "orders")
    )


def orders_over_time(
    warehouse: Warehouse, as_of: date, start: date = CHART_START
) -> DataFrame:
    """Return the positive line count and revenue per month from ``start`` to ``as_of``, in chronological order."""
    monthly_sales = aggregate_sales(
        get_positive_lines(warehouse, start, as_of),
        month_start(F.col("order_date")).alias("month"),
    )
    return monthly_sales.select(
        F.year("month").cast("short").alias("year"),
        F.month("month").cast("short").alias("month_number"),
        F.date_format("month", "MMMM").alias("month_name"),
        F.col("lines").alias("order_count"),
        "revenue",
    ).orderBy("year", "month_number")


def top_customers(
    warehouse: Warehouse, limit: int = LEADERBOARD_SIZE, sales: DataFrame | None = None
) -> DataFrame:
    """Return the top known customers by spend, ranked from 1. ``orders`` counts positive lines only."""
    sort_order = [F.desc("revenue"), F.asc("customer_id")]
    customer_sales = (sales or aggregate_customer_sales(warehouse)).filter(
        "positive_lines > 0"
    )
    top_spenders = (
        customer_sales.join(warehouse.live_customers, "customer_key")
        .orderBy(*sort_order)
        .limit(limit)
    )
    return top_spenders.select(
        F.row_number().over(Window.orderBy(*sort_order)).alias("rank"),
        "customer_id",
        "full_name",
        "country",
        F.col("positive_lines").alias("orders"),
        F.col("revenue").alias("total_spent"),
    )


def publish_dashboard(warehouse: Warehouse, as_of: date, location: str) -> Snapshot:
    """Compute all panels from one warehouse snapshot and overwrite the published JSON records."""
    with Scratch(warehouse.spark) as scratch, publish(
        warehouse.spark, location
    ) as publication:
        sales = scratch.materialize(aggregate_customer_sales(warehouse))
        panels = {
            "kpis": compute_kpis(warehouse, sales),
            "categories": revenue_by_category(warehouse),
            "months": orders_over_time(warehouse, as_of),
            "customers": top_customers(warehouse, sales=sales),
        }
        publication.replace_tables(panels, JSON_RECORDS)
    return publication.current


def combine_panels(dashboard: Snapshot) -> DataFrame:
    """Union all published panels into one DataFrame with columns panel, ordinal, label, tally and amount."""
    kpi_structs = build_struct_array(
        {
            "ordinal": ordinal,
            "label": name,
            "tally": None if name == "total_revenue" else F.col(name),
            "amount": F.col(name) if name == "total_revenue" else None,
        }
        for ordinal, name in enumerate(
            ("total_orders", "total_revenue", "active_customers", "total_products"), 1
        )
    )
    categories = dashboard.read("categories").withColumn("shortfall", -F.col("revenue"))
    categories = with_row_number(
        categories, [], ["shortfall", "category", "orders"], "ordinal"
    )
    months = with_row_number(
        dashboard.read("months"), [], ["year", "month_number"], "ordinal"
    )
    year_month = F.format_string("%04d-%02d", "year", "month_number")
    return union_all(
        [
            to_panel_rows(
                "kpis",
                dashboard.read("kpis").select(F.inline(kpi_structs)),
                "ordinal",
                "label",
                "tally",
                "amount",
            ),
            to_panel_rows(
                "categories", categories, "ordinal", "category", "orders", "revenue"
            ),
            to_panel_rows(
                "months", months, "ordinal", year_month, "order_count", "revenue"
            ),
            to_panel_rows(
                "customers",
                dashboard.read("customers"),
                "rank",
                "full_name",
                "orders",
                "total_spent",
            ),
        ]
    )


def to_panel_rows(
    panel: str,
    df: DataFrame,
    ordinal_col: str,
    label_col: Column | str,
    count_col: str,
    amount_col: str,
) -> DataFrame:
    """Project a ranked DataFrame onto the output schema of ``combine_panels``."""
    columns = (
        F.lit(panel),
        F.col(ordinal_col).cast("int"),
        label_col,
        count_col,
        F.col(amount_col).cast(AMOUNT),
    )
    return df.select(*columns).toDF("panel", "ordinal", "label", "tally", "amount")
