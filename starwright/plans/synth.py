"""Jobs that generate synthetic data sized to match the extract, or inject known defects into the extract."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.audit.profile import completeness
from starwright.operators.reshape import labelled_union, row_counts
from starwright.plans.settings import AS_OF, SEED
from starwright.sources.scratch import new_scratch_path
from starwright.sources.tables import read_table
from starwright.synth import defects, drill, generate, inject
from starwright.warehouse.inspection import dangling_facts


def generate_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Generate synthetic customers, matching the extract's customer count."""
    return generate.generate_customers(
        spark, read_table(spark, folder, "src_customers").count(), SEED, AS_OF
    )


def generate_products(spark: SparkSession, folder: str) -> DataFrame:
    """Generate synthetic products, matching the extract's product count."""
    return generate.generate_products(
        spark, read_table(spark, folder, "src_products").count(), SEED, AS_OF
    )


def generate_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Generate three synthetic order lines per customer, using the extract's customers and products."""
    customers, products = (
        read_table(spark, folder, name) for name in ("src_customers", "src_products")
    )
    return generate.generate_orders(
        customers,
        products,
        generate.ORDERS_PER_CUSTOMER * customers.count(),
        SEED,
        AS_OF,
    )


def generate_dirty_source(spark: SparkSession, folder: str) -> DataFrame:
    """Write a synthetic source database with the extract's customer count and return its row and null counts."""
    num_customers = read_table(spark, folder, "src_customers").count()
    source = generate.generate_source(
        spark, new_scratch_path(spark), AS_OF, num_customers, SEED
    )
    return completeness(source.tables(prefix="")).drop("null_pct")


def seed_and_build_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Write a synthetic source database, load a warehouse from it, and return row counts for all seven tables."""
    num_customers = read_table(spark, folder, "src_customers").count()
    source, star = generate.seed_warehouse(
        spark,
        new_scratch_path(spark),
        new_scratch_path(spark),
        AS_OF,
        num_customers,
        SEED,
    )
    dangling_count = F.when(
        F.col("table_name") == "fact_orders",
        dangling_facts(star).agg(F.count("*")).scalar(),
    )
    return row_counts(source.tables(prefix="") | star.tables()).withColumn(
        "dangling_keys", dangling_count
    )


def inject_nulls(spark: SparkSession, folder: str) -> DataFrame:
    """Return customer emails and phones alongside copies with 8% and 2% set to null, respectively."""
    customers = read_table(spark, folder, "src_customers").select(
        "id", "email", "phone"
    )
    for column in ("email", "phone"):
        customers = inject.inject_nulls(
            customers, column, defects.NULL_RATES[column], SEED, into=f"dirty_{column}"
        )
    return customers


def inject_bad_emails(spark: SparkSession, folder: str) -> DataFrame:
    """Return customer emails alongside a copy with 4% malformed, labelled by defect type."""
    emails = read_table(spark, folder, "src_customers").select("id", "email")
    rate = defects.MALFORMED_EMAIL_RATE
    return inject.inject_bad_emails(
        emails, "email", rate, SEED, into="dirty_email", label="defect"
    )


def inject_duplicate_skus(spark: SparkSession, folder: str) -> DataFrame:
    """Return product SKUs alongside a copy in which 5% duplicate an earlier product's SKU."""
    skus = read_table(spark, folder, "src_products").select("id", "sku")
    return inject.inject_duplicates(
        skus, "sku", defects.DUPLICATE_SKU_RATE, SEED, into="dirty_sku"
    )


def inject_numeric_defects(spark: SparkSession, folder: str) -> DataFrame:
    """Return order quantities and prices alongside copies with zero, negative, outlier and rescaled values."""
    lines = read_table(spark, folder, "src_orders").select(
        "id", "quantity", "unit_price"
    )
    quantity_defects = defects.QUANTITY_DEFECTS
    price_defects = defects.UNIT_PRICE_DEFECTS
    lines = inject.inject_defects(
        lines,
        "quantity",
        quantity_defects,
        SEED,
        into="dirty_quantity",
        label="quantity_defect",
    )
    return inject.inject_defects(
        lines,
        "unit_price",
        price_defects,
        SEED,
        into="dirty_price",
        label="price_defect",
    )


def inject_date_defects(spark: SparkSession, folder: str) -> DataFrame:
    """Return birthdates, signup dates and order timestamps alongside copies with out-of-range values."""
    customers, orders = (
        read_table(spark, folder, name) for name in ("src_customers", "src_orders")
    )
    injection_specs = {
        "birthdate": (customers, [defects.FAR_FUTURE_DEFECT, defects.FAR_PAST_DEFECT]),
        "signup_date": (customers, [defects.FAR_FUTURE_DEFECT]),
        "ordered_at": (orders, [defects.near_future(defects.FUTURE_ORDER_RATE, AS_OF)]),
    }
    dirty_dfs = {
        column: inject.inject_defects(
            df, column, column_defects, SEED, into="dirty", label="defect"
        ).select(
            "id",
            F.col(column).cast("timestamp_ntz").alias("original"),
            F.col("dirty").cast("timestamp_ntz"),
            "defect",
        )
        for column, (df, column_defects) in injection_specs.items()
    }
    return labelled_union("column_name", dirty_dfs)


def inject_orphan_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Return order line customer ids alongside a copy with 4% of the valid ids replaced by orphan keys."""
    lines = read_table(spark, folder, "src_orders").select("id", "customer_id")
    customer_ids = read_table(spark, folder, "src_customers").select("id")
    dirty_df = inject.inject_orphans(
        lines,
        "customer_id",
        customer_ids,
        defects.ORPHAN_RATE,
        SEED,
        into="dirty_customer_id",
        label="injected",
    )
    return dirty_df.withColumn("injected", F.col("injected").isNotNull())


def audit_finds_injected_defects(spark: SparkSession, folder: str) -> DataFrame:
    """Inject five defect types into a stored copy of the order lines and count detected and missed defects."""
    orders, customers = (
        read_table(spark, folder, name) for name in ("src_orders", "src_customers")
    )
    injected = drill.inject_order_defects(
        orders, customers, AS_OF, SEED, new_scratch_path(spark)
    )
    return drill.evaluate_defect_detection(orders, customers, AS_OF, injected)
