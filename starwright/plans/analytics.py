"""Dashboard, example search, row labeling and revenue report jobs that read directly from the source tables."""

from pyspark.sql import DataFrame, SparkSession

from starwright.analytics import dashboard, labels, revenue, search
from starwright.plans.settings import AS_OF, PRODUCT_SEARCH
from starwright.sources.scratch import new_scratch_path
from starwright.warehouse.views import SourceWarehouse


def dashboard_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the four dashboard KPIs."""
    return dashboard.compute_kpis(SourceWarehouse.at(spark, folder))


def revenue_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Return revenue and the count of positive-total order lines per product category, highest revenue first."""
    return dashboard.revenue_by_category(SourceWarehouse.at(spark, folder))


def orders_over_time(spark: SparkSession, folder: str) -> DataFrame:
    """Return revenue and the count of positive-total order lines per month since 2022."""
    return dashboard.orders_over_time(SourceWarehouse.at(spark, folder), AS_OF)


def top_customers(spark: SparkSession, folder: str) -> DataFrame:
    """The ten customers who spent most."""
    return dashboard.top_customers(SourceWarehouse.at(spark, folder))


def dashboard_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Publish all four panels as JSON and read them back as a single DataFrame."""
    published = dashboard.publish_dashboard(
        SourceWarehouse.at(spark, folder), AS_OF, new_scratch_path(spark)
    )
    return dashboard.combine_panels(published)


def search_filter_options(spark: SparkSession, folder: str) -> DataFrame:
    """Return the countries and categories available as search filters."""
    return search.get_filter_options(SourceWarehouse.at(spark, folder))


def search_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 50 customers by spend in country XA whose name or email contains "vel"."""
    return search.search_customers(
        SourceWarehouse.at(spark, folder), "VEL", country="XA", limit=50
    )


def search_products(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 50 most ordered audio products whose name or SKU matches a wildcard pattern."""
    return search.search_products(
        SourceWarehouse.at(spark, folder), *PRODUCT_SEARCH, limit=50
    )


def search_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest 100 order lines of 2024 whose customer, product or SKU contains "now".

    Unknown customers and products are included in the search.
    """
    return search.search_orders(
        SourceWarehouse.at(spark, folder), "NOW", "2024-01-01", "2024-12-31", limit=100
    )


def flag_products(spark: SparkSession, folder: str) -> DataFrame:
    """Flag data quality issues for each product."""
    return labels.flag_products(SourceWarehouse.at(spark, folder))


def flag_order_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Flag data quality issues and assign a value band for each order line."""
    return labels.flag_order_lines(SourceWarehouse.at(spark, folder))


def customer_spend_tiers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the order line count, total spend and spend tier for each customer."""
    return labels.customer_spend_tiers(SourceWarehouse.at(spark, folder))


def reconcile_dashboard_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile the differences in total revenue between dashboard panels."""
    return revenue.reconcile_panels(SourceWarehouse.at(spark, folder), AS_OF)


def revenue_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate order lines, revenue and distinct customers by year, country and category, with all subtotals."""
    return revenue.build_revenue_cube(SourceWarehouse.at(spark, folder))


def category_revenue_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Return monthly revenue per category with month-over-month, year-over-year and year-to-date figures."""
    return revenue.category_growth(SourceWarehouse.at(spark, folder), AS_OF)


def approx_active_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Write monthly customer sketches and use them to estimate active customers per period."""
    sketches = revenue.store_customer_sketches(
        SourceWarehouse.at(spark, folder), AS_OF, new_scratch_path(spark)
    )
    return revenue.estimate_active_customers(sketches)
