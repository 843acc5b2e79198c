"""Generate a synthetic shop database with data quality defects.

Every value is a function of the seed and the row id, so the output is independent of partitioning,
and customers and products are generated without a shuffle.
"""

from collections.abc import Callable, Sequence
from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright import schemas
from starwright.functions.draws import Draw
from starwright.operators.concurrency import run_concurrently
from starwright.operators.numbering import number_rows
from starwright.operators.reshape import with_computed_columns
from starwright.sources.store import publish
from starwright.sources.tables import Source, conform_to_schema, read_source
from starwright.synth import defects, vocabulary
from starwright.synth.defects import Defect
from starwright.synth.inject import choose_defect, orphan_key_defect, apply_defects
from starwright.warehouse.load import refresh_warehouse
from starwright.warehouse.star import Star

DEFAULT_CUSTOMERS = 200
DEFAULT_SEED = 42

# Product and order table sizes, and the ranges of clean values.
MIN_PRODUCTS = 20
CUSTOMERS_PER_PRODUCT = 3
ORDERS_PER_CUSTOMER = 3
AGE_RANGE = (18, 80)
FIRST_SIGNUP_DATE = date(2020, 1, 1)
FIRST_ORDER_DATE = date(2022, 1, 1)
LIST_PRICE_RANGE = (Decimal("0.99"), Decimal("1999.99"))
FALLBACK_PRICE_RANGE = (Decimal(1), Decimal(200))
STOCK_RANGE = (0, 500)
QUANTITY_RANGE = (1, 20)

ROWS_PER_TASK = 2_000_000
MIN_ROWS_PER_TASK = 10_000

# Attempts to sample a clean donor row. With 1/6 of rows dirty, the chance that all fail is under one in a million.
_DONOR_TRIES = 8


def generate_customers(
    spark: SparkSession, rows: int, seed: int, as_of: date
) -> DataFrame:
    """Generate customers with ids 1 to ``rows``, including null, duplicate, malformed and out-of-range values."""
    draw = Draw(seed, F.col("id"))["customers"]

    def generate_names(row_draw: Draw) -> tuple[Column, Column]:
        return row_draw["first_name"].choice(vocabulary.FIRST_NAMES), row_draw[
            "last_name"
        ].choice(vocabulary.LAST_NAMES)

    def generate_email(row_draw: Draw) -> Column:
        local_part = F.lower(F.concat_ws(".", *generate_names(row_draw), row_draw.key))
        return F.concat(
            local_part, F.lit("@"), row_draw["email"].choice(vocabulary.EMAIL_DOMAINS)
        )

    first_name, last_name = generate_names(draw)
    max_birthdate, min_birthdate = (_years_before(as_of, age) for age in AGE_RANGE)
    email_defects = defects.malformed_email_defects(defects.MALFORMED_EMAIL_RATE)
    with_email = _add_column_with_duplicates(
        _generate_ids(spark, rows),
        draw,
        "email",
        generate_email,
        defects.DUPLICATE_EMAIL_RATE,
        email_defects,
    )
    customers = with_email.select(
        "id",
        _apply_column_defects(draw, "first_name", first_name),
        _apply_column_defects(draw, "last_name", last_name),
        "email",
        _apply_column_defects(
            draw,
            "phone",
            F.concat(F.lit("+999 "), draw["phone"].integer(10**8, 10**9 - 1)),
        ),
        _apply_column_defects(
            draw,
            "birthdate",
            draw["birthdate"].day(min_birthdate, max_birthdate),
            defects.FAR_FUTURE_DEFECT,
            defects.FAR_PAST_DEFECT,
        ),
        _apply_column_defects(
            draw,
            "signup_date",
            draw["signup_date"].day(FIRST_SIGNUP_DATE, as_of),
            defects.FAR_FUTURE_DEFECT,
        ),
        _apply_column_defects(
            draw, "country", draw["country"].choice(vocabulary.COUNTRIES)
        ),
    )
    return conform_to_schema(customers, schemas.CUSTOMERS)


def generate_products(
    spark: SparkSession, rows: int, seed: int, as_of: date
) -> DataFrame:
    """Generate products with ids 1 to ``rows``, created on ``as_of``, including invalid SKUs, prices and stock."""
    draw = Draw(seed, F.col("id"))["products"]

    def generate_sku(row_draw: Draw) -> Column:
        number = row_draw.key.cast("string")
        return F.concat(
            F.lit("SKU-"), F.lpad(number, F.greatest(F.length(number), F.lit(4)), "0")
        )

    name = F.concat_ws(
        " ",
        draw["style"].choice(vocabulary.PRODUCT_STYLES),
        draw["material"].choice(vocabulary.PRODUCT_MATERIALS),
        draw["item"].choice(vocabulary.PRODUCT_ITEMS),
    )
    products = _add_column_with_duplicates(
        _generate_ids(spark, rows),
        draw,
        "sku",
        generate_sku,
        defects.DUPLICATE_SKU_RATE,
    ).select(
        "id",
        "sku",
        _apply_column_defects(draw, "name", name),
        _apply_column_defects(
            draw, "category", draw["category"].choice(vocabulary.CATEGORIES)
        ),
        _apply_column_defects(
            draw,
            "price",
            draw["price"].decimal(*LIST_PRICE_RANGE),
            *defects.LIST_PRICE_DEFECTS,
        ),
        _apply_column_defects(
            draw, "stock", draw["stock"].integer(*STOCK_RANGE), *defects.STOCK_DEFECTS
        ),
        F.lit(as_of).alias("created_at"),
    )
    return conform_to_schema(products, schemas.PRODUCTS)


def generate_orders(
    customers: DataFrame, products: DataFrame, rows: int, seed: int, as_of: date
) -> DataFrame:
    """Generate order lines with ids 1 to ``rows``, including orphaned keys and invalid amounts and dates.

    Customers and products are sampled uniformly by row number, so the joins have no hot keys.
    """
    spark = customers.sparkSession
    draw = Draw(seed, F.col("id"))["orders"]
    customer_lookup, customer_count, product_lookup, product_count, orphan_defect = (
        run_concurrently(
            spark,
            [
                lambda: number_rows(
                    customers.selectExpr("id AS customer_id"), "customer_id", "buyer"
                ),
                customers.count,
                lambda: number_rows(
                    products.selectExpr("id AS product_id", "price"),
                    "product_id",
                    "good",
                ),
                products.count,
                lambda: orphan_key_defect(defects.ORPHAN_RATE, customers.select("id")),
            ],
        )
    )
    join_keys = {
        "buyer": draw["buyer"].integer(1, max(customer_count, 1)),
        "good": draw["good"].integer(1, max(product_count, 1)),
    }
    lines = (
        _generate_ids(spark, rows)
        .withColumns(join_keys)
        .join(customer_lookup, "buyer", "left")
        .join(product_lookup, "good", "left")
    )
    lines = lines.withColumn(
        "product_id", _apply_column_defects(draw, "product_id", F.col("product_id"))
    )
    has_list_price = F.col("product_id").isNotNull() & (F.col("price") != 0)
    price = F.when(has_list_price, F.col("price")).otherwise(
        draw["unit_price"].decimal(*FALLBACK_PRICE_RANGE)
    )
    future_date_defect = defects.near_future(defects.FUTURE_ORDER_RATE, as_of)
    return lines.select(
        "id",
        _apply_column_defects(draw, "customer_id", F.col("customer_id"), orphan_defect),
        "product_id",
        _apply_column_defects(
            draw,
            "quantity",
            draw["quantity"].integer(*QUANTITY_RANGE).cast("int"),
            *defects.QUANTITY_DEFECTS,
        ),
        _apply_column_defects(
            draw,
            "unit_price",
            price.cast(defects.SCALED_PRICE_TYPE),
            *defects.UNIT_PRICE_DEFECTS,
        ),
        _apply_column_defects(
            draw,
            "ordered_at",
            draw["ordered_at"].time(FIRST_ORDER_DATE, as_of),
            future_date_defect,
        ),
    )


def generate_source(
    spark: SparkSession,
    location: str,
    as_of: date,
    rows: int = DEFAULT_CUSTOMERS,
    seed: int = DEFAULT_SEED,
) -> Source:
    """Overwrite the source database at ``location`` with ``rows`` customers and proportional products and orders."""
    product_count = max(MIN_PRODUCTS, rows // CUSTOMERS_PER_PRODUCT)
    parent_tables = {
        "customers": generate_customers(spark, rows, seed, as_of),
        "products": generate_products(spark, product_count, seed, as_of),
    }
    with publish(spark, location) as publication:
        publication.replace_tables(parent_tables)
        orders = generate_orders(
            *map(publication.current.read, parent_tables),
            ORDERS_PER_CUSTOMER * rows,
            seed,
            as_of,
        )
        publication.replace_table("orders", conform_to_schema(orders, schemas.ORDERS))
    return read_source(spark, location)


def seed_warehouse(
    spark: SparkSession,
    source_location: str,
    warehouse_location: str,
    as_of: date,
    rows: int = DEFAULT_CUSTOMERS,
    seed: int = DEFAULT_SEED,
) -> tuple[Source, Star]:
    """Generate a source database and, only if that succeeds, load the warehouse from it."""
    source = generate_source(spark, source_location, as_of, rows, seed)
    return source, refresh_warehouse(spark, source_location, warehouse_location)


def _generate_ids(spark: SparkSession, rows: int) -> DataFrame:
    if rows < 0:
        raise ValueError(f"Cannot generate {rows} rows")
    num_partitions = max(
        min(spark.sparkContext.defaultParallelism, rows // MIN_ROWS_PER_TASK),
        rows // ROWS_PER_TASK,
        1,
    )
    return spark.range(1, rows + 1, numPartitions=num_partitions)


def _apply_column_defects(
    draw: Draw, column: str, clean_value: Column, *extra_defects: Defect
) -> Column:
    """Apply the column's default null rate, if any, and ``extra_defects`` to a clean value."""
    null_defects = (
        [defects.null_defect(defects.NULL_RATES[column])]
        if column in defects.NULL_RATES
        else []
    )
    return apply_defects(
        clean_value, [*null_defects, *extra_defects], draw[column]["defect"]
    ).alias(column)


def _add_column_with_duplicates(
    ids: DataFrame,
    draw: Draw,
    column: str,
    generate_value: Callable[[Draw], Column],
    duplicate_rate: float,
    extra_defects: Sequence[Defect] = (),
) -> DataFrame:
    """Add a nominally unique column in which some rows duplicate a clean row with a smaller id (the donor).

    A row's value and defect are determined by its id, so a duplicate can sample smaller ids until it
    finds a clean one and recompute that value without a join. If all attempts fail, it falls back to
    the first clean row, or keeps its own value if no clean row precedes it.
    """
    duplicate_defect = Defect("duplicate", duplicate_rate, lambda value, _: value)
    all_defects = [
        defects.null_defect(defects.NULL_RATES[column]),
        duplicate_defect,
        *extra_defects,
    ]
    defect_draw = draw[column]["defect"]
    row_id = F.col("id")
    candidate_ids = (
        defect_draw[f"donor {attempt}"].integer(1, F.greatest(row_id - 1, F.lit(1)))
        for attempt in range(_DONOR_TRIES)
    )
    defect_rate = sum(defect.rate for defect in all_defects)
    first_clean_row = ids.filter(~defect_draw.chance(defect_rate)).first()
    fallback_id = (
        F.least(row_id, F.lit(first_clean_row.id)) if first_clean_row else row_id
    )
    donor_id = F.coalesce(
        *(
            F.when(~defect_draw.for_key(candidate).chance(defect_rate), candidate)
            for candidate in candidate_ids
        ),
        fallback_id,
    )
    with_source_id = ids.withColumn(
        "owner",
        F.when(
            choose_defect(all_defects, defect_draw) == duplicate_defect.name, donor_id
        ).otherwise(row_id),
    )
    with_value = with_computed_columns(
        with_source_id, {column: generate_value(draw.for_key(F.col("owner")))}
    )
    return with_value.select(
        "id", apply_defects(F.col(column), all_defects, defect_draw).alias(column)
    )


def _years_before(day: date, years: int) -> date:
    is_leap_day = (day.month, day.day) == (2, 29)
    return date(day.year - years, day.month, day.day - is_leap_day)
