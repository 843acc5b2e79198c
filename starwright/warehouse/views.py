"""Read-only warehouse views for reports, searches and data quality checks.

Consumers need a join key between dimensions and order lines, but rarely depend on which one. A stored
star schema joins on surrogate keys. The source can be queried instead using its natural keys, which
gives the same results without first assigning surrogate keys and writing every row.
"""

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from datetime import date
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.functions.amounts import line_total
from starwright.functions.dates import (
    NO_DATE_KEY,
    date_key,
    date_from_key,
    date_literal,
    year_from_key,
)
from starwright.operators.skew import join_lookup_tables
from starwright.sources.tables import Source, read_source
from starwright.warehouse.dimensions import (
    UNKNOWN_CUSTOMER,
    UNKNOWN_KEY,
    UNKNOWN_PRODUCT,
    build_calendar_for_orders,
    customer_members,
    filter_active_members,
    product_members,
)
from starwright.warehouse.star import ORDER_YEAR, Star, read_star


class Warehouse(ABC):
    """A snapshot of the shop's data. Sentinel members are excluded from every table.

    ``customers`` and ``products`` have their dimension's attributes and a ``customer_key`` or
    ``product_key``. An order line with an unmatched key maps to the unknown member. Both tables include
    soft-deleted members, which historical lines still reference; use ``live_customers`` and
    ``live_products`` to count or list members.
    """

    spark: SparkSession
    customers: DataFrame
    products: DataFrame

    @property
    def live_customers(self) -> DataFrame:
        """Customers that have not been soft-deleted."""
        return filter_active_members(self.customers)

    @property
    def live_products(self) -> DataFrame:
        """Products that have not been soft-deleted."""
        return filter_active_members(self.products)

    @abstractmethod
    def calendar(self) -> DataFrame:
        """Return the date dimension, with one row per day."""

    @abstractmethod
    def lines(self, start: date | None = None, end: date | None = None) -> DataFrame:
        """Return order lines from ``start`` to ``end`` inclusive. Setting either bound excludes undated lines.

        The result includes at least order_id, customer_key, product_key, order_date, quantity, unit_price
        and line_total.
        """

    @abstractmethod
    def with_surrogate_key(
        self, page: DataFrame, members: DataFrame, key: str, output_column: str
    ) -> DataFrame:
        """Add the surrogate key as ``output_column`` to a fetched ``page`` of ``customers`` or ``products``."""

    def describe(
        self,
        order_lines: DataFrame,
        customer: Sequence[str] | None = None,
        product: Sequence[str] | None = None,
    ) -> DataFrame:
        """Enrich order lines with the given customer and product attributes, defaulting to the unknown member's.

        Passing an attribute list, even an empty one, also adds the ``known_customer`` or ``known_product`` flag.
        """
        dimensions = []
        if customer is not None:
            dimensions.append(("customer", self.customers, customer, UNKNOWN_CUSTOMER))
        if product is not None:
            dimensions.append(("product", self.products, product, UNKNOWN_PRODUCT))
        lookups, fallbacks = {}, {}
        for dimension, members, attributes, defaults in dimensions:
            match_flag = f"known_{dimension}"
            lookups[f"{dimension}_key"] = members.select(
                f"{dimension}_key", *attributes, F.lit(True).alias(match_flag)
            )
            fallbacks |= _build_fallback_columns(
                match_flag,
                {name: defaults[name] for name in attributes if name in defaults},
            )
        return join_lookup_tables(
            order_lines, lookups, spread_by=["order_id"]
        ).withColumns(fallbacks)


class SourceWarehouse(Warehouse):
    """A view over the source tables that exposes the same data as a standard load without running one."""

    def __init__(self, source: Source):
        self._source = source
        self.spark = source.spark

    @classmethod
    def at(cls, spark: SparkSession, location: str) -> "SourceWarehouse":
        """Create a view of the source database stored at ``location``."""
        return cls(read_source(spark, location))

    @cached_property
    def customers(self) -> DataFrame:
        return customer_members(self._source.customers).withColumn(
            "customer_key", F.col("customer_id")
        )

    @cached_property
    def products(self) -> DataFrame:
        return product_members(self._source.products).withColumn(
            "product_key", F.col("product_id")
        )

    def calendar(self) -> DataFrame:
        return build_calendar_for_orders(self._source.orders).filter(
            F.col("date_sk") != NO_DATE_KEY
        )

    def lines(self, start: date | None = None, end: date | None = None) -> DataFrame:
        """Return order lines as in ``Warehouse.lines``, also keeping the original source columns."""
        order_lines = self._source.orders.withColumns(
            {
                "order_id": F.col("id"),
                "customer_key": F.col("customer_id"),
                "product_key": F.col("product_id"),
                "order_date": F.col("ordered_at").cast("date"),
                "line_total": line_total(),
            }
        )
        if start is not None:
            order_lines = order_lines.filter(F.col("order_date") >= date_literal(start))
        return (
            order_lines
            if end is None
            else order_lines.filter(F.col("order_date") <= date_literal(end))
        )

    def with_surrogate_key(
        self, page: DataFrame, members: DataFrame, key: str, output_column: str
    ) -> DataFrame:
        """Derive each surrogate key as the member's rank by id, using one aggregation for the whole page."""
        rank_entries = ", ".join(
            f"{member_id}L, count_if({key} <= {member_id}L)"
            for (member_id,) in page.select(key).collect()
        )
        surrogate_key = (
            members.agg(F.expr(f"map({rank_entries})")).scalar()[F.col(key)]
            if rank_entries
            else F.col(key)
        )
        return page.withColumn(output_column, surrogate_key)


class StoredWarehouse(Warehouse):
    """A view over a stored star schema.

    Date filters prune the fact table's year partitions and skip out-of-range days within the remaining files.
    """

    def __init__(self, star: Star):
        self._star = star
        self.spark = star.fact_orders.sparkSession
        self.customers = _exclude_unknown_member(
            star.dim_customer, "customer_sk", "customer_key"
        )
        self.products = _exclude_unknown_member(
            star.dim_product, "product_sk", "product_key"
        )

    @classmethod
    def at(cls, spark: SparkSession, location: str) -> "StoredWarehouse":
        """Open the warehouse at ``location`` as of its last completed load."""
        return cls(read_star(spark, location))

    def calendar(self) -> DataFrame:
        return self._star.dim_date.filter(F.col("date_sk") != NO_DATE_KEY)

    def lines(self, start: date | None = None, end: date | None = None) -> DataFrame:
        facts = self._star.fact_orders
        if start is not None or end is not None:
            start_key = F.lit(0) if start is None else date_key(date_literal(start))
            facts = facts.filter(
                (F.col("date_sk") >= start_key)
                & (F.col(ORDER_YEAR) >= year_from_key(start_key))
            )
        if end is not None:
            end_key = date_key(date_literal(end))
            facts = facts.filter(
                (F.col("date_sk") <= end_key)
                & (F.col(ORDER_YEAR) <= year_from_key(end_key))
            )
        renamed = facts.withColumnsRenamed(
            {"customer_sk": "customer_key", "product_sk": "product_key"}
        )
        return renamed.withColumn("order_date", date_from_key(F.col("date_sk")))

    def with_surrogate_key(
        self, page: DataFrame, members: DataFrame, key: str, output_column: str
    ) -> DataFrame:
        return page.withColumn(output_column, F.col(key))


def _exclude_unknown_member(
    dimension: DataFrame, surrogate_key: str, join_key: str
) -> DataFrame:
    return dimension.filter(F.col(surrogate_key) != UNKNOWN_KEY).withColumnRenamed(
        surrogate_key, join_key
    )


def _build_fallback_columns(
    match_flag: str, defaults: Mapping[str, str]
) -> dict[str, Column]:
    is_unmatched = F.col(match_flag).isNull()
    fallbacks = {
        name: F.when(is_unmatched, default).otherwise(F.col(name))
        for name, default in defaults.items()
    }
    return {match_flag: ~is_unmatched, **fallbacks}
