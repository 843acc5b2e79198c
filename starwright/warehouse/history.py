"""Product history (SCD Type 2) and point-in-time list price lookups.

Feeds can be heavily skewed toward one product, so window operations use ``OrderedGroups``.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starwright.functions.amounts import prices_differ
from starwright.operators.changes import (
    ENTRY_COLUMNS,
    ENTRY_ORDER,
    get_latest_changes,
    filter_upserts,
)
from starwright.operators.ordered import (
    OrderedGroups,
    lead_value,
    last_non_null,
    lag_value,
    running_sum,
)
from starwright.operators.sizing import materialize_for_reuse
from starwright.sources.store import publish

TRACKED_COLUMNS = ("sku", "name", "category", "price")
HISTORY_TABLE = "dim_product_history"


def build_product_history(products: DataFrame, feed: DataFrame) -> DataFrame:
    """Build an SCD Type 2 table with one row per version of a product's tracked columns.

    The source row is version 1, with a null ``valid_from``. A delete closes the current version without
    opening a new one. Change records that leave the tracked columns unchanged are ignored.
    """
    events = materialize_for_reuse(
        _build_product_events(products, feed, TRACKED_COLUMNS)
    )
    timeline = OrderedGroups(events, ["product_id"], ENTRY_ORDER)

    state = F.struct(
        F.when(~F.col("deleted"), F.struct(*TRACKED_COLUMNS)).alias("values")
    )
    with_previous_state = timeline.add(timeline.rows, earlier=lag_value(state))
    changes = with_previous_state.filter(
        ~state["values"].eqNullSafe(F.col("earlier.values"))
    )
    versions = timeline.add(
        changes,
        version=running_sum((~F.col("deleted")).cast("int")),
        valid_to=lead_value(F.struct("changed_at")),
    )
    return filter_upserts(versions).select(
        "product_id",
        F.col("version").cast("int"),
        "sku",
        "name",
        "category",
        F.col("price").alias("list_price"),
        F.col("changed_at").alias("valid_from"),
        F.col("valid_to.changed_at").alias("valid_to"),
        F.col("valid_to").isNull().alias("is_current"),
    )


def store_product_history(
    products: DataFrame, feed: DataFrame, location: str
) -> DataFrame:
    """Rebuild the history from the source and its full change feed, overwrite the stored table and return it."""
    with publish(products.sparkSession, location) as publication:
        publication.replace_table(HISTORY_TABLE, build_product_history(products, feed))
    return publication.current.read(HISTORY_TABLE)


def with_price_at_order_time(
    orders: DataFrame, products: DataFrame, feed: DataFrame
) -> DataFrame:
    """Add ``list_price`` and ``priced_at`` as of order time, dropping lines with a null product or timestamp.

    This as-of join unions prices and order lines into one timeline per product and forward-fills the
    price, which avoids joining every line to every earlier price change.
    """
    price_events = _build_product_events(products, feed, ["price"]).select(
        "product_id",
        F.col("changed_at").alias("at"),
        F.lit(False).alias("is_line"),
        F.col("change_id").alias("tie_breaker"),
        F.struct(
            F.when(~F.col("deleted"), F.col("price")).alias("list_price"),
            F.col("changed_at").alias("priced_at"),
        ).alias("pricing"),
    )
    order_events = orders.dropna(subset=["product_id", "ordered_at"]).select(
        "product_id",
        F.col("ordered_at").alias("at"),
        F.lit(True).alias("is_line"),
        F.col("id").alias("tie_breaker"),
        F.struct("*").alias("line"),
    )
    events = materialize_for_reuse(
        price_events.unionByName(order_events, allowMissingColumns=True)
    )
    timeline = OrderedGroups(events, ["product_id"], ["at", "is_line", "tie_breaker"])
    priced_events = timeline.add(
        timeline.rows, in_force=last_non_null(F.col("pricing"))
    )
    return priced_events.filter("is_line").select("line.*", "in_force.*")


def find_price_mismatches_at_order_time(
    products: DataFrame, product_feed: DataFrame, order_feed: DataFrame
) -> DataFrame:
    """Return the feed's latest non-deleted order lines whose unit price differs from the list price at order time."""
    latest_changes = get_latest_changes(
        order_feed.select(*ENTRY_COLUMNS, "product_id", "ordered_at", "unit_price")
    )
    orders = filter_upserts(latest_changes).select(
        "id", "product_id", "ordered_at", "unit_price"
    )
    priced_orders = with_price_at_order_time(
        orders, products, product_feed
    ).withColumnRenamed("id", "order_id")
    unit_price = F.col("unit_price")
    list_price = F.col("list_price")
    return priced_orders.filter(prices_differ(unit_price, list_price)).withColumn(
        "difference", unit_price - list_price
    )


def _build_product_events(
    products: DataFrame, feed: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Union the deduplicated feed with the source rows, whose null ``changed_at`` makes them sort first."""
    changes = feed.select(*ENTRY_COLUMNS, *columns).distinct()
    initial_rows = products.select("id", F.lit(False).alias("deleted"), *columns)
    return changes.unionByName(
        initial_rows, allowMissingColumns=True
    ).withColumnRenamed("id", "product_id")
