"""The calendar, customer and product dimensions. Dirty values pass through unchanged."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.functions.dates import NO_DATE_KEY, NO_DATE_LABEL, date_key
from starwright.functions.text import full_name, joined_name
from starwright.operators.numbering import number_rows

CALENDAR_START = date(2020, 1, 1)
CALENDAR_END = date(2031, 12, 31)
PADDED_NAME_WIDTH = 9

# Sentinel members for missing or unmatched keys. Attributes not listed here are null.
UNKNOWN_KEY = 0
UNKNOWN_CUSTOMER = {"full_name": "Unknown"}
UNKNOWN_CUSTOMER_WITH_PARTS = {
    "first_name": "Unknown",
    "last_name": "Unknown",
    "full_name": "Unknown",
}
UNKNOWN_PRODUCT = {"sku": "UNKNOWN", "name": "Unknown Product", "category": "Unknown"}
NO_DATE_ATTRIBUTES = {"day_name": NO_DATE_LABEL, "month_name": NO_DATE_LABEL}

_SUNDAY, _SATURDAY = 1, 7


def add_sentinel(
    dimension: DataFrame, key: str, key_value: int, attributes: Mapping[str, object]
) -> DataFrame:
    """Add a sentinel member with the given key and attributes, and null in every other column."""
    values = {key: key_value, **attributes}
    columns = (
        F.lit(value).cast(dimension.schema[name].dataType).alias(name)
        for name, value in values.items()
    )
    sentinel = dimension.sparkSession.range(1, numPartitions=1).select(*columns)
    return dimension.unionByName(sentinel, allowMissingColumns=True)


def build_calendar(
    spark: SparkSession,
    start: date = CALENDAR_START,
    end: date = CALENDAR_END,
    padded_names: bool = False,
) -> DataFrame:
    """Build the calendar dimension from ``start`` to ``end``, inclusive."""
    if end < start:
        raise ValueError(
            f"The calendar cannot end on {end}, before its start on {start}"
        )
    return _generate_calendar(
        spark.range(1, numPartitions=1), F.lit(start), F.lit(end), padded_names
    )


def build_calendar_for_orders(
    orders: DataFrame, padded_names: bool = False
) -> DataFrame:
    """Build the calendar dimension, extending the default range by whole years to cover every ``ordered_at``."""
    date_bounds = orders.agg(
        F.min("ordered_at").alias("earliest"), F.max("ordered_at").alias("latest")
    )
    start = F.least(
        F.make_date(F.year("earliest"), F.lit(1), F.lit(1)), F.lit(CALENDAR_START)
    )
    end = F.greatest(
        F.make_date(F.year("latest"), F.lit(12), F.lit(31)), F.lit(CALENDAR_END)
    )
    return _generate_calendar(date_bounds, start, end, padded_names)


def extend_calendar(dim_date: DataFrame, orders: DataFrame) -> DataFrame:
    """Extend a calendar dimension by whole years to cover ``orders``, preserving day and month name padding."""
    is_padded = not dim_date.filter(F.col("day_name").endswith(" ")).isEmpty()
    existing_dates = dim_date.select(
        F.col("full_date").cast("timestamp_ntz").alias("ordered_at")
    )
    return build_calendar_for_orders(
        existing_dates.unionByName(orders.select("ordered_at")), is_padded
    )


def customer_members(
    customers: DataFrame, strip_names: bool = True, extra: Sequence[str] = ()
) -> DataFrame:
    """Map source customers to the dimension's columns plus any ``extra`` columns, without a surrogate key."""
    build_full_name = full_name if strip_names else joined_name
    return customers.select(
        F.col("id").alias("customer_id"),
        "first_name",
        "last_name",
        build_full_name(F.col("first_name"), F.col("last_name")).alias("full_name"),
        "email",
        "phone",
        "birthdate",
        "signup_date",
        "country",
        *extra,
    )


def product_members(products: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Map source products to the dimension's columns plus any ``extra`` columns, without a surrogate key."""
    return products.selectExpr(
        "id AS product_id",
        "sku",
        "name",
        "category",
        "price AS list_price",
        "stock",
        *extra,
    )


def filter_active_members(members: DataFrame) -> DataFrame:
    """Return the members that have not been soft-deleted."""
    return (
        members.filter("NOT is_deleted") if "is_deleted" in members.columns else members
    )


def build_customer_dimension(
    customers: DataFrame, strip_names: bool = True
) -> DataFrame:
    """Build one member per source customer, with surrogate keys 1 to N in id order, plus the Unknown member.

    If ``strip_names`` is false, the full name is trimmed only of leading and trailing spaces and may
    be empty, and the Unknown member also has a first and a last name.
    """
    members = with_surrogate_key(
        customer_members(customers, strip_names), "customer_id", "customer_sk"
    )
    unknown_attributes = (
        UNKNOWN_CUSTOMER if strip_names else UNKNOWN_CUSTOMER_WITH_PARTS
    )
    return add_sentinel(members, "customer_sk", UNKNOWN_KEY, unknown_attributes)


def build_product_dimension(products: DataFrame) -> DataFrame:
    """Build one member per source product, with surrogate keys 1 to N in id order, plus the Unknown member."""
    members = with_surrogate_key(product_members(products), "product_id", "product_sk")
    return add_sentinel(members, "product_sk", UNKNOWN_KEY, UNKNOWN_PRODUCT)


def with_surrogate_key(
    df: DataFrame, natural_key: str, surrogate_key: str, start: int = 1
) -> DataFrame:
    """Prepend a surrogate key column, numbered consecutively from ``start`` in natural key order."""
    return number_rows(df, natural_key, surrogate_key, start).select(
        surrogate_key, *df.columns
    )


def _generate_calendar(
    single_row_df: DataFrame, start: Column, end: Column, padded_names: bool
) -> DataFrame:
    day = F.col("full_date")

    def format_name(pattern: str) -> Column:
        text = F.date_format(day, pattern)
        return F.rpad(text, PADDED_NAME_WIDTH, " ") if padded_names else text

    days = single_row_df.select(
        F.explode(F.sequence(start, end)).alias("full_date")
    ).select(
        date_key(day).alias("date_sk"),
        day,
        F.dayofweek(day).cast("short").alias("day_of_week"),
        format_name("EEEE").alias("day_name"),
        F.dayofmonth(day).cast("short").alias("day_of_month"),
        F.dayofyear(day).cast("short").alias("day_of_year"),
        F.weekofyear(day).cast("short").alias("week_of_year"),
        F.month(day).cast("short").alias("month_number"),
        format_name("MMMM").alias("month_name"),
        F.quarter(day).cast("short").alias("quarter"),
        F.year(day).cast("short").alias("year"),
        F.dayofweek(day).isin(_SUNDAY, _SATURDAY).alias("is_weekend"),
    )
    return add_sentinel(days, "date_sk", NO_DATE_KEY, NO_DATE_ATTRIBUTES)
