"""Search queries for customers, products and order lines.

Filters are combined with AND, and missing or empty filters are ignored. Text search is a case-insensitive
substring match that supports the wildcards ``%`` and ``_``. Ties are broken by ascending id. Deleted
dimension members are excluded, but their order lines are still returned with the members' names.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starwright.analytics.totals import with_spend
from starwright.functions.text import any_contains
from starwright.operators.ordered import with_row_number
from starwright.operators.reshape import union_all
from starwright.operators.sizing import (
    collect_to_local_table,
    local_table,
    prefilter_for_join,
    materialize_for_reuse,
)
from starwright.operators.skew import join_lookup_tables
from starwright.sources.scratch import scratch_scope
from starwright.warehouse.dimensions import UNKNOWN_CUSTOMER, UNKNOWN_PRODUCT
from starwright.warehouse.views import Warehouse

DEFAULT_MEMBER_RESULTS = 50
MAX_MEMBER_RESULTS = 200
DEFAULT_LINE_RESULTS = 100
MAX_LINE_RESULTS = 500


def get_filter_options(warehouse: Warehouse) -> DataFrame:
    """Return the distinct countries and categories available as search filters, numbered in sorted order."""
    options_df = union_all(
        dim_df.select(F.lit(column).alias("list_name"), F.col(column).alias("value"))
        for dim_df, column in (
            (warehouse.live_customers, "country"),
            (warehouse.live_products, "category"),
        )
    )
    numbered_df = with_row_number(
        materialize_for_reuse(options_df.dropna().distinct()),
        ["list_name"],
        ["value"],
        "ordinal",
    )
    return numbered_df.withColumn("ordinal", F.col("ordinal").cast("int"))


def search_customers(
    warehouse: Warehouse,
    text: str | None = None,
    country: str | None = None,
    limit: int = DEFAULT_MEMBER_RESULTS,
) -> DataFrame:
    """Search customers by name or email and exact country, adding line count and spend, highest spend first."""
    _check_limit(limit, MAX_MEMBER_RESULTS)
    sort_order = [F.desc("total_spent"), F.asc("customer_id")]
    with scratch_scope(warehouse.spark):
        matches = filter_dimension(
            warehouse.live_customers, text, ["full_name", "email"], "country", country
        )
        lines = prefilter_for_join(warehouse.lines(), matches, "customer_key")
        results = collect_to_local_table(
            with_spend(matches, lines).orderBy(*sort_order).limit(limit)
        )
    results_with_sk = warehouse.with_surrogate_key(
        results, warehouse.customers, "customer_key", "customer_sk"
    )
    output_cols = "customer_sk customer_id full_name email phone country signup_date orders total_spent".split()
    return results_with_sk.select(*output_cols).orderBy(*sort_order).limit(limit)


def search_products(
    warehouse: Warehouse,
    text: str | None = None,
    category: str | None = None,
    limit: int = DEFAULT_MEMBER_RESULTS,
) -> DataFrame:
    """Search products by name or SKU and exact category, adding line count, most ordered first."""
    _check_limit(limit, MAX_MEMBER_RESULTS)
    sort_order = [F.desc("orders"), F.asc("product_id")]
    with scratch_scope(warehouse.spark):
        matches = filter_dimension(
            warehouse.live_products, text, ["name", "sku"], "category", category
        )
        lines = prefilter_for_join(warehouse.lines(), matches, "product_key")
        counts = lines.groupBy("product_key").agg(F.count("*").alias("orders"))
        results = collect_to_local_table(
            matches.join(counts, "product_key", "left")
            .fillna({"orders": 0})
            .orderBy(*sort_order)
            .limit(limit)
        )
    results_with_sk = warehouse.with_surrogate_key(
        results, warehouse.products, "product_key", "product_sk"
    )
    output_cols = (
        "product_sk product_id sku name category list_price stock orders".split()
    )
    return results_with_sk.select(*output_cols).orderBy(*sort_order).limit(limit)


def search_orders(
    warehouse: Warehouse,
    text: str | None = None,
    date_from: date | str | None = None,
    date_to: date | str | None = None,
    limit: int = DEFAULT_LINE_RESULTS,
) -> DataFrame:
    """Search order lines by customer name, product name or SKU within an inclusive date range.

    Results are sorted newest first, with null dates last. Lines with an unknown dimension member use
    the sentinel row's labels, so searching for "unknown" finds them.
    """
    _check_limit(limit, MAX_LINE_RESULTS)
    lines = warehouse.lines(_parse_date(date_from), _parse_date(date_to))
    sort_order = [F.desc_nulls_last("order_date"), F.asc("order_id")]
    with scratch_scope(warehouse.spark):
        results = collect_to_local_table(
            (_filter_lines_by_text(warehouse, lines, text) if text else lines)
            .orderBy(*sort_order)
            .limit(limit)
        )
    return _join_dimension_names(warehouse, results).orderBy(*sort_order).limit(limit)


def get_order_details(warehouse: Warehouse) -> DataFrame:
    """Return all order lines with their customer and product attributes."""
    return _join_dimension_names(warehouse, warehouse.lines())


def filter_dimension(
    dim_df: DataFrame,
    text: str | None,
    search_cols: list[str],
    filter_col: str,
    filter_value: str | None,
) -> DataFrame:
    """Return rows where any of ``search_cols`` contains ``text`` and ``filter_col`` equals ``filter_value``."""
    if filter_value:
        dim_df = dim_df.filter(F.col(filter_col) == filter_value)
    return (
        materialize_for_reuse(dim_df.filter(any_contains(text, *search_cols)))
        if text
        else dim_df
    )


def _filter_lines_by_text(
    warehouse: Warehouse, lines: DataFrame, text: str
) -> DataFrame:
    """Return the order lines whose customer or product matches ``text``.

    Only the keys of matching dimension members are joined, and they are usually few enough to
    broadcast. If the unknown member matches, all keys are needed to identify the lines that map to it.
    """
    lookup_tables, any_match = {}, F.lit(False)
    for key, dim_df, search_cols, unknown_member in (
        ("customer_key", warehouse.customers, ["full_name"], UNKNOWN_CUSTOMER),
        ("product_key", warehouse.products, ["name", "sku"], UNKNOWN_PRODUCT),
    ):
        is_match = F.coalesce(any_contains(text, *search_cols), F.lit(False)).alias(
            f"{key}_matches"
        )
        sentinel_df = local_table(
            warehouse.spark,
            [unknown_member.values()],
            dim_df.select(*unknown_member).schema,
        )
        [(unknown_matches,)] = sentinel_df.select(is_match).collect()
        match_flags = dim_df.select(key, is_match)
        lookup_tables[key] = (
            match_flags
            if unknown_matches
            else materialize_for_reuse(match_flags.filter(f"{key}_matches"))
        )
        any_match |= F.coalesce(f"{key}_matches", F.lit(unknown_matches))
    return (
        join_lookup_tables(lines, lookup_tables, spread_by=["order_id"])
        .filter(any_match)
        .select(*lines.columns)
    )


def _join_dimension_names(warehouse: Warehouse, lines: DataFrame) -> DataFrame:
    lines = warehouse.describe(
        lines, customer=["full_name", "country"], product=["name", "sku", "category"]
    )
    return lines.select(
        "order_id",
        F.col("full_name").alias("customer"),
        "country",
        F.col("name").alias("product"),
        "sku",
        "category",
        "order_date",
        "quantity",
        "unit_price",
        "line_total",
    )


def _check_limit(limit: int, maximum: int) -> None:
    if not 0 <= limit <= maximum:
        raise ValueError(f"The limit must be from 0 to {maximum}, got {limit}")


def _parse_date(value: date | str | None) -> date | None:
    if not value:
        return None
    return date.fromisoformat(value) if isinstance(value, str) else value
