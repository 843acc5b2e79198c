"""Batch and streaming jobs that apply change feeds to tables initialized from the source data."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starwright.analytics.dashboard import (
    to_panel_rows,
    combine_panels,
    publish_dashboard,
)
from starwright.analytics.search import search_products
from starwright.operators.reshape import union_all
from starwright.operators.skew import join_lookup_tables
from starwright.plans.settings import FEED_END, PRODUCT_SEARCH
from starwright.quality.checks import warehouse_findings
from starwright.sources.scratch import new_scratch_path
from starwright.sources.store import open_snapshot, publish
from starwright.sources.tables import read_source, read_table
from starwright.streaming import monitors, orders
from starwright.streaming.feeds import replay_table
from starwright.warehouse import history, merges
from starwright.warehouse.dimension_updates import CUSTOMER_DIMENSION, PRODUCT_DIMENSION
from starwright.warehouse.dimensions import (
    build_customer_dimension,
    build_product_dimension,
)
from starwright.warehouse.fact_updates import append_facts
from starwright.warehouse.facts import FACT_COLUMNS
from starwright.warehouse.inspection import load_summary
from starwright.warehouse.load import load_star
from starwright.warehouse.star import LATE_CUSTOMERS, read_star
from starwright.warehouse.views import StoredWarehouse


def append_orders_with_new_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Append the feed's new order lines to a copy of the orders table and return them with their sequential IDs."""
    location = _write_tables(spark, orders=read_table(spark, folder, "src_orders"))
    merges.append_orders(read_table(spark, folder, "order_feed"), location)
    appended = (
        open_snapshot(spark, location)
        .read("orders")
        .filter(F.col("feed_id").isNotNull())
    )
    return appended.select(
        "id",
        "feed_id",
        "customer_id",
        "product_id",
        "quantity",
        "unit_price",
        "ordered_at",
    )


def upsert_dim_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the customer feed into the customer dimension and return the updated table."""
    location = _write_tables(
        spark,
        dim_customer=build_customer_dimension(
            read_table(spark, folder, "src_customers")
        ),
    )
    merges.upsert_dimension(
        CUSTOMER_DIMENSION, read_table(spark, folder, "customer_feed"), location
    )
    return open_snapshot(spark, location).read("dim_customer")


def upsert_dim_product(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the product feed into the product dimension and return the updated table."""
    location = _write_tables(
        spark,
        dim_product=build_product_dimension(read_table(spark, folder, "src_products")),
    )
    merges.upsert_dimension(
        PRODUCT_DIMENSION, read_table(spark, folder, "product_feed"), location
    )
    return open_snapshot(spark, location).read("dim_product")


def merge_fact_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the order feed's inserts, updates and deletes into the fact table and return the result."""
    location = _write_star_schema(spark, folder)
    merges.merge_orders(read_table(spark, folder, "order_feed"), location)
    return open_snapshot(spark, location).read("fact_orders").select(*FACT_COLUMNS)


def rekey_late_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Rekey facts from the Unknown member to their late-arriving customers and return the affected rows."""
    location = _write_tables(
        spark,
        dim_customer=build_customer_dimension(
            read_table(spark, folder, "src_customers")
        ),
    )
    with publish(spark, location) as publication:
        append_facts(
            publication, read_table(spark, folder, "src_orders"), [CUSTOMER_DIMENSION]
        )
    merges.rekey_late_customers(read_table(spark, folder, "customer_feed"), location)
    snapshot = open_snapshot(spark, location)
    rekeyed = snapshot.read("fact_orders").filter(
        "unmatched_customer_id IS NOT NULL AND customer_sk > 0"
    )
    with_arrivals = join_lookup_tables(
        rekeyed, {"customer_sk": snapshot.read(LATE_CUSTOMERS)}, spread_by=["order_id"]
    )
    return with_arrivals.select("order_id", "customer_id", "customer_sk", "arrived_at")


def apply_change_feeds(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all three change feeds to the warehouse in one step and return a per-table load summary."""
    return load_summary(read_star(spark, _write_merged_star_schema(spark, folder)))


def serve_merged_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all three feeds, then return the dashboard, the 24 quality checks and a product search as panel rows."""
    warehouse = StoredWarehouse.at(spark, _write_merged_star_schema(spark, folder))
    findings = warehouse_findings(warehouse, FEED_END).withColumn("amount", F.lit(None))
    rank = F.row_number().over(Window.orderBy(F.desc("orders"), "product_id"))
    search_results = search_products(warehouse, *PRODUCT_SEARCH).withColumn(
        "ordinal", rank
    )
    return union_all(
        [
            combine_panels(
                publish_dashboard(warehouse, FEED_END, new_scratch_path(spark))
            ),
            to_panel_rows(
                "checks", findings, "ordinal", "check_name", "affected", "amount"
            ),
            to_panel_rows(
                "product_search",
                search_results,
                "ordinal",
                "name",
                "orders",
                "list_price",
            ),
        ]
    )


def dim_product_history(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return the SCD Type 2 product history, with a validity interval for each version."""
    products, feed = (
        read_table(spark, folder, name) for name in ("src_products", "product_feed")
    )
    return history.store_product_history(products, feed, new_scratch_path(spark))


def price_mismatch_at_order_time(spark: SparkSession, folder: str) -> DataFrame:
    """Return order lines from the feed whose unit price differs from the list price as of the order time."""
    tables = (
        read_table(spark, folder, name)
        for name in ("src_products", "product_feed", "order_feed")
    )
    return history.find_price_mismatches_at_order_time(*tables)


def stream_fact_load(spark: SparkSession, folder: str) -> DataFrame:
    """Stream all source order lines into the fact table and return the result."""
    location = _write_tables(
        spark,
        dim_customer=build_customer_dimension(
            read_table(spark, folder, "src_customers")
        ),
        dim_product=build_product_dimension(read_table(spark, folder, "src_products")),
    )
    query = orders.load_facts(replay_table(spark, folder, "src_orders"), location)
    return _await_stream_and_read(spark, query, location, "fact_orders").select(
        *FACT_COLUMNS
    )


def stream_monthly_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the order feed and return the updated monthly revenue aggregates."""
    location = new_scratch_path(spark)
    feed = replay_table(spark, folder, "order_feed")
    query = orders.track_monthly_revenue(
        read_table(spark, folder, "src_orders"), feed, location, FEED_END
    )
    return _await_stream_and_read(spark, query, location, orders.MONTHLY_REVENUE)


def stream_daily_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the order feed and return daily record and defect counts."""
    location = new_scratch_path(spark)
    feed = replay_table(spark, folder, "order_feed")
    query = monitors.monitor_daily_quality(feed, location)
    return _await_stream_and_read(spark, query, location, monitors.DAILY_QUALITY)


def stream_duplicate_emails(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the customer feed and return emails currently or previously used by another customer."""
    location = new_scratch_path(spark)
    feed = replay_table(spark, folder, "customer_feed")
    query = monitors.monitor_duplicate_emails(
        read_table(spark, folder, "src_customers"), feed, location
    )
    return _await_stream_and_read(spark, query, location, monitors.EMAIL_ALERTS)


def stream_orders_before_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Return streamed order changes that arrive before their customer, marked as resolved or orphaned."""
    location = new_scratch_path(spark)
    feeds = (
        replay_table(spark, folder, name) for name in ("customer_feed", "order_feed")
    )
    query = monitors.monitor_orders_before_customer(
        read_table(spark, folder, "src_customers"), *feeds, location
    )
    return _await_stream_and_read(spark, query, location, monitors.EARLY_ORDERS)


def _write_tables(spark: SparkSession, **tables: DataFrame) -> str:
    location = new_scratch_path(spark)
    with publish(spark, location) as publication:
        publication.replace_tables(tables)
    return location


def _write_star_schema(spark: SparkSession, folder: str) -> str:
    location = new_scratch_path(spark)
    load_star(read_source(spark, folder), location)
    return location


def _write_merged_star_schema(spark: SparkSession, folder: str) -> str:
    location = _write_star_schema(spark, folder)
    feeds = (
        read_table(spark, folder, name)
        for name in ("customer_feed", "product_feed", "order_feed")
    )
    merges.apply_feeds(*feeds, location)
    return location


def _await_stream_and_read(
    spark: SparkSession, query: StreamingQuery, location: str, table: str
) -> DataFrame:
    query.awaitTermination()
    return open_snapshot(spark, location).read(table)
