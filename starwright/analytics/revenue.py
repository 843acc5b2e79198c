"""Additional revenue reports: reconciliation, subtotals, growth, daily sales and active customer estimates."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starwright.analytics.dashboard import CHART_START
from starwright.analytics.totals import (
    get_positive_lines,
    roll_up_sales,
    aggregate_sales,
)
from starwright.functions.amounts import amount_or_zero
from starwright.functions.dates import month_label, month_start
from starwright.functions.text import category_label
from starwright.operators.reshape import aggregate_to_rows
from starwright.sources.store import publish
from starwright.warehouse.views import Warehouse

# 2^14 registers: about 8 KB per month and a standard error below 1%.
SKETCH_BITS = 14
CUSTOMER_SKETCHES = "monthly_customer_sketches"


def reconcile_panels(
    warehouse: Warehouse, as_of: date, start: date = CHART_START
) -> DataFrame:
    """Return the revenue each dashboard panel includes and excludes, broken down by exclusion reason."""
    order_date = F.col("order_date")
    has_product = F.col("known_product")
    has_customer = F.col("known_customer")
    date_bucket = (
        F.when(order_date.isNull(), "undated")
        .when(order_date < start, "too_early")
        .when(order_date > as_of, "future")
    )
    lines = warehouse.describe(get_positive_lines(warehouse), customer=[], product=[])
    sales = aggregate_sales(
        lines,
        has_product,
        has_customer,
        date_bucket.otherwise("counted").alias("timing"),
    )
    buckets = [
        ("categories", "counted", has_product),
        ("categories", "unknown_product", ~has_product),
        ("customers", "counted", has_customer),
        ("customers", "unknown_customer", ~has_customer),
        *(
            ("months", name, F.col("timing") == name)
            for name in ("counted", "undated", "too_early", "future")
        ),
    ]
    return aggregate_to_rows(
        sales,
        (
            {
                "panel": panel,
                "bucket": bucket,
                "lines": F.coalesce(F.sum(F.when(condition, F.col("lines"))), F.lit(0)),
                "revenue": amount_or_zero(F.sum(F.when(condition, F.col("revenue")))),
            }
            for panel, bucket, condition in buckets
        ),
    )


def build_revenue_cube(warehouse: Warehouse) -> DataFrame:
    """Build a cube of line count, revenue and exact distinct customers by year, country and category.

    ``rolled_up`` is the grouping id bitmask: 4 for year, 2 for country and 1 for category. Marking each
    customer's first row per year, per category and overall turns the distinct counts into sums, so
    only the finest-grain aggregates, not the order lines, are expanded into the eight grouping sets.
    """
    lines = warehouse.describe(get_positive_lines(warehouse), product=["category"])
    group_cols = F.year("order_date").cast("short").alias("year"), category_label(
        F.col("category")
    ).alias("category")
    customer_sales = aggregate_sales(lines, "customer_key", *group_cols).repartition(
        "customer_key"
    )
    countries = warehouse.customers.select("customer_key", "customer_id", "country")
    sales_with_country = customer_sales.join(countries, "customer_key", "left")

    def mark_first_row(*partition_cols: str, order_by: Sequence[str]) -> Column:
        is_first = (
            F.row_number().over(
                Window.partitionBy("customer_key", *partition_cols).orderBy(*order_by)
            )
            == 1
        )
        return F.when(is_first, F.col("customer_id"))

    markers = {
        "in_cell": F.col("customer_id"),
        "in_year": mark_first_row("year", order_by=["category"]),
        "overall": mark_first_row(order_by=["year", "category"]),
        "in_category": mark_first_row("category", order_by=["year"]),
    }
    cube_cols = ("year", "country", "category")
    totals = F.sum("lines").alias("lines"), F.sum("revenue").alias("revenue")
    base_aggregates = (
        sales_with_country.withColumns(markers)
        .groupBy(*cube_cols)
        .agg(*totals, *(F.count(name).alias(name) for name in markers))
    )

    all_years = F.grouping("year") == 1
    all_categories = F.grouping("category") == 1
    customer_count = (
        F.when(all_years & all_categories, F.sum("overall"))
        .when(all_years, F.sum("in_category"))
        .when(all_categories, F.sum("in_year"))
        .otherwise(F.sum("in_cell"))
    )
    cube = base_aggregates.cube(*cube_cols).agg(
        F.grouping_id().cast("int").alias("rolled_up"),
        *totals,
        customer_count.alias("customers")
    )
    return cube.select("rolled_up", *cube_cols, "lines", "revenue", "customers")


def category_growth(
    warehouse: Warehouse, as_of: date, start: date = CHART_START
) -> DataFrame:
    """Return monthly revenue and growth per category label, with prior-month, prior-year and year-to-date revenue."""
    lines = get_positive_lines(warehouse, start, as_of)
    product_sales = aggregate_sales(
        lines, "product_key", month_start(F.col("order_date")).alias("month_start")
    )
    categories = warehouse.products.select(
        "product_key", category_label(F.col("category")).alias("category")
    )
    monthly_sales = roll_up_sales(
        product_sales.join(categories, "product_key"), "category", "month_start"
    )

    month_window = Window.partitionBy("category").orderBy(
        F.year("month_start") * 12 + F.month("month_start")
    )
    ytd_window = Window.partitionBy("category", F.year("month_start")).orderBy(
        "month_start"
    )

    def lag_revenue(months: int) -> Column:
        return F.max("revenue").over(month_window.rangeBetween(-months, -months))

    comparison_df = monthly_sales.select(
        "category",
        "month_start",
        "revenue",
        lag_revenue(1).alias("previous_month_revenue"),
        lag_revenue(12).alias("previous_year_revenue"),
        F.sum("revenue").over(ytd_window).alias("year_to_date"),
    )
    prev_revenue = F.col("previous_month_revenue")
    return comparison_df.withColumn(
        "growth",
        (F.col("revenue") - prev_revenue).cast("double") / prev_revenue.cast("double"),
    )


def daily_sales(warehouse: Warehouse, start: date, end: date) -> DataFrame:
    """Return daily line count, revenue and distinct known customers for a date range, including days with no sales."""
    known_customers = warehouse.customers.select(
        "customer_key", F.lit(True).alias("is_known")
    )
    daily_totals = (
        aggregate_sales(
            warehouse.lines(start, end),
            "customer_key",
            F.col("order_date").alias("full_date"),
        )
        .join(known_customers, "customer_key", "left")
        .groupBy("full_date")
        .agg(
            F.sum("lines").alias("lines"),
            F.sum("revenue").alias("revenue"),
            F.count("is_known").alias("known"),
        )
    )
    calendar_df = warehouse.calendar().filter(F.col("full_date").between(start, end))
    return calendar_df.join(daily_totals, "full_date", "left").select(
        "full_date",
        "is_weekend",
        F.coalesce("lines", F.lit(0)).alias("lines"),
        amount_or_zero("revenue").alias("revenue"),
        F.coalesce("known", F.lit(0)).alias("active_customers"),
    )


def store_customer_sketches(
    warehouse: Warehouse, as_of: date, location: str, start: date = CHART_START
) -> DataFrame:
    """Write and return each month's line count and HyperLogLog sketch of known customers."""
    lines = warehouse.describe(warehouse.lines(start, as_of), customer=[]).filter(
        "known_customer"
    )
    sketches = lines.groupBy(month_start(F.col("order_date")).alias("month_start")).agg(
        F.count("*").alias("lines"),
        F.hll_sketch_agg("customer_key", SKETCH_BITS).alias("customers"),
    )
    with publish(warehouse.spark, location) as publication:
        publication.replace_table(CUSTOMER_SKETCHES, sketches)
    return publication.current.read(CUSTOMER_SKETCHES)


def estimate_active_customers(sketches: DataFrame) -> DataFrame:
    """Estimate distinct customers per month, per year and overall using only the monthly sketches."""
    month = F.col("month_start")
    periods = F.explode(
        F.array(month_label(month), F.date_format(month, "yyyy"), F.lit("all"))
    )
    estimate = F.hll_sketch_estimate(F.hll_union_agg("customers"))
    return (
        sketches.withColumn("period", periods)
        .groupBy("period")
        .agg(F.sum("lines").alias("lines"), estimate.alias("approx_customers"))
    )
