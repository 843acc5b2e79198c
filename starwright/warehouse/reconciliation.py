"""Row-level reconciliation of a stored warehouse against its source."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright import schemas
from starwright.functions.dates import date_key
from starwright.operators.reshape import labelled_union
from starwright.operators.sizing import repartition_for_sort
from starwright.operators.skew import join_lookup_tables
from starwright.sources.store import Snapshot, publish
from starwright.sources.tables import Source, read_source
from starwright.warehouse.dimensions import UNKNOWN_KEY, filter_active_members
from starwright.warehouse.star import Star, read_star

DIFFERENCES = "differences"
DIFFERENCE_COUNTS = "difference_counts"


def reconcile(
    spark: SparkSession,
    source_location: str,
    warehouse_location: str,
    output_location: str,
) -> Snapshot:
    """Publish the ``differences`` table for a source and a warehouse, along with counts per table and status."""
    differences = find_differences(
        read_source(spark, source_location), read_star(spark, warehouse_location)
    )
    with publish(spark, output_location) as publication:
        publication.replace_table(DIFFERENCES, differences)
        by_status = publication.current.read(DIFFERENCES).groupBy(
            "table_name", "status"
        )
        publication.replace_table(
            DIFFERENCE_COUNTS, by_status.agg(F.count("*").alias("row_count"))
        )
    return publication.current


def find_differences(source: Source, star: Star) -> DataFrame:
    """Return one row per ``table_name`` and ``id`` that is missing, extra or changed in the star schema.

    Only values that a load preserves are compared: order dates without the time of day, and foreign keys
    only where they match a parent row. Soft-deleted dimension members are treated as absent.
    """
    star = replace(
        star,
        dim_customer=filter_active_members(star.dim_customer),
        dim_product=filter_active_members(star.dim_product),
    )
    customers = star.dim_customer.filter(
        F.col("customer_sk") != UNKNOWN_KEY
    ).withColumnRenamed("customer_id", "id")
    products = star.dim_product.filter(F.col("product_sk") != UNKNOWN_KEY)
    products = products.withColumnsRenamed({"product_id": "id", "list_price": "price"})
    line_count = _max_row_count(source.orders, star.fact_orders)
    differences_by_table = {
        "dim_customer": compare_rows(
            source.customers, customers, _max_row_count(source.customers, customers)
        ),
        "dim_product": compare_rows(
            source.products.drop("created_at"),
            products,
            _max_row_count(source.products, products),
        ),
        "fact_orders": compare_rows(
            _normalize_source_orders(source), _normalize_fact_orders(star), line_count
        ),
    }
    return labelled_union("table_name", differences_by_table)


def compare_rows(
    expected: DataFrame, actual: DataFrame, row_count: int = 0
) -> DataFrame:
    """Return the ``id``, ``status`` and ``differing`` column names of each mismatched row.

    Only the columns of ``expected`` are compared. ``row_count`` is the approximate size of the larger
    input and is used to limit partition size.
    """
    expected = repartition_for_sort(expected, ["id"], row_count)
    actual = repartition_for_sort(actual, ["id"], row_count)
    columns = expected.drop("id").columns
    left, right = F.col("wanted"), F.col("stored")
    joined = expected.select("id", F.struct(*columns).alias("wanted")).join(
        actual.select("id", F.struct(*columns).alias("stored")), "id", "full"
    )
    status = (
        F.when(right.isNull(), "missing")
        .when(left.isNull(), "extra")
        .otherwise("changed")
    )
    differing_columns = F.concat_ws(
        "|", *(F.when(~left[name].eqNullSafe(right[name]), name) for name in columns)
    )
    return joined.filter(~left.eqNullSafe(right)).select(
        "id",
        status.alias("status"),
        F.when(status == "changed", differing_columns).alias("differing"),
    )


def _max_row_count(*tables: DataFrame) -> int:
    return max(table.count() for table in tables)


def _normalize_source_orders(source: Source) -> DataFrame:
    parents = {"customer_id": source.customers, "product_id": source.products}
    lookups = {
        key: parent.selectExpr(f"id AS {key}", f"id AS known_{key}")
        for key, parent in parents.items()
    }
    overrides = {key: F.col(f"known_{key}") for key in parents} | {
        "ordered_at": date_key(F.col("ordered_at"))
    }
    return (
        join_lookup_tables(source.orders, lookups, spread_by=["id"])
        .withColumns(overrides)
        .select(*schemas.ORDERS.names)
    )


def _normalize_fact_orders(star: Star) -> DataFrame:
    lookups = {
        "customer_sk": star.dim_customer.select("customer_sk", "customer_id"),
        "product_sk": star.dim_product.select("product_sk", "product_id"),
    }
    order_lines = join_lookup_tables(star.fact_orders, lookups, spread_by=["order_id"])
    return order_lines.withColumnsRenamed({"order_id": "id", "date_sk": "ordered_at"})
