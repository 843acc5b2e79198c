"""Jobs for the seven-step data quality audit, detailed results per step, and additional source profiling."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.audit import estimates, outliers, profile, validity
from starwright.audit.relations import (
    Comparison,
    Relationship,
    find_mismatches,
    key_containment,
)
from starwright.audit.run import FINDINGS, publish_audit
from starwright.audit.spec import (
    ORDER_CUSTOMER,
    ORDER_PRICE,
    ORDER_PRODUCT,
    SHOP_AMOUNTS,
    infer_spec,
    shop_spec,
)
from starwright.audit.suggest import describe_rule, suggest_rules
from starwright.operators.concurrency import run_concurrently
from starwright.operators.keys import find_duplicates, find_orphans
from starwright.operators.reshape import labelled_union, union_all
from starwright.plans.settings import AS_OF
from starwright.sources.scratch import new_scratch_path
from starwright.sources.tables import (
    SOURCE_PREFIX,
    Tables,
    discover_tables,
    read_source,
    read_table,
)

# Wholesale database settings. The audit has no other configuration specific to this database.
WHOLESALE_TABLES = ("customer", "orders", "lineitem", "part", "events")
LINE_PART = Relationship("lineitem", "l_partkey", "part", "p_partkey")
WHOLESALE_RELATIONSHIPS = (
    Relationship("orders", "o_custkey", "customer", "c_custkey"),
    Relationship("lineitem", "l_orderkey", "orders", "o_orderkey"),
    LINE_PART,
)
WHOLESALE_COMPARISONS = (
    Comparison(LINE_PART, "l_extendedprice", "p_retailprice", times="l_quantity"),
)

_VALUE_TYPE = "decimal(12,2)"
_FENCE_TYPE = "decimal(18,5)"


def source_audit_report(spark: SparkSession, folder: str) -> DataFrame:
    """Audit the shop's source tables, publish the results with both reports, and return the findings."""
    return publish_audit(
        _load_shop_tables(spark, folder),
        shop_spec(AS_OF),
        new_scratch_path(spark),
        html=True,
    ).read(FINDINGS)


def audit_other_database(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the same audit for the wholesale tables, inferring checks from column types and names."""
    tables = discover_tables(spark, folder, WHOLESALE_TABLES)
    spec = infer_spec(tables, AS_OF, WHOLESALE_RELATIONSHIPS, WHOLESALE_COMPARISONS)
    return publish_audit(tables, spec, new_scratch_path(spark)).read(FINDINGS)


def discover_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Step 1: List the columns, data types and row counts of the source tables."""
    return profile.describe_schema(_load_shop_tables(spark, folder))


def profile_completeness(spark: SparkSession, folder: str) -> DataFrame:
    """Step 2: Count the nulls in each column."""
    return profile.completeness(_load_shop_tables(spark, folder))


def find_duplicate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Step 3: Find duplicate emails and SKUs, with the minimum and maximum row ID for each."""

    def find_column_duplicates(table: str, column: str) -> DataFrame:
        id_aggregates = F.min("id").alias("first_id"), F.max("id").alias("last_id")
        duplicates_df = find_duplicates(
            read_table(spark, folder, table), [column], *id_aggregates
        )
        return duplicates_df.withColumnRenamed(column, "value").select(
            F.lit(column).alias("column_name"), "*"
        )

    key_columns = {"src_customers": "email", "src_products": "sku"}
    return labelled_union(
        "table_name",
        {
            table: find_column_duplicates(table, column)
            for table, column in key_columns.items()
        },
    )


def check_value_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Step 4: Count negative amounts and out-of-range dates per column."""
    tables = read_source(spark, folder).tables()
    specs = shop_spec(AS_OF).tables
    counts = {
        name: validity.check_ranges(df, specs[name].ranges)
        for name, df in tables.items()
    }
    return labelled_union("table_name", counts)


def find_outliers_by_fences(spark: SparkSession, folder: str) -> DataFrame:
    """Step 4: Find amounts outside their column's IQR fences, using exact quartiles."""
    outliers_df = _report_on_amount_columns(spark, folder, outliers.find_outliers)
    return _cast_columns(
        outliers_df, value=_VALUE_TYPE, lower_fence=_FENCE_TYPE, upper_fence=_FENCE_TYPE
    )


def find_outliers_by_zscore(spark: SparkSession, folder: str) -> DataFrame:
    """Step 4: Find amounts more than three standard deviations from their column's mean."""
    outliers_df = _report_on_amount_columns(
        spark, folder, partial(outliers.find_outliers, method=outliers.z_score_limits)
    )
    return _cast_columns(outliers_df, value=_VALUE_TYPE)


def find_malformed_emails(spark: SparkSession, folder: str) -> DataFrame:
    """Step 5: Find customers with a malformed email address."""
    customers = read_table(spark, folder, "src_customers")
    return customers.filter(validity.is_malformed_email(F.col("email"))).select(
        "id", "email"
    )


def find_bad_phone_numbers(spark: SparkSession, folder: str) -> DataFrame:
    """Step 5: Find customers whose phone number has too few or too many digits."""
    customers = read_table(spark, folder, "src_customers")
    phone = F.col("phone")
    invalid_df = customers.filter(validity.is_bad_phone(phone))
    return invalid_df.select(
        "id", phone, validity.digit_count(phone).alias("digit_count")
    )


def find_odd_skus(spark: SparkSession, folder: str) -> DataFrame:
    """Step 5: Find products whose SKU does not match the standard pattern."""
    return (
        read_table(spark, folder, "src_products")
        .filter(validity.is_odd_sku(F.col("sku")))
        .select("id", "sku")
    )


def find_orphan_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Step 6: Find order line foreign keys with no matching customer or product."""
    tables = read_source(spark, folder).tables()

    def find_orphan_keys(relationship: Relationship) -> DataFrame:
        orphans = find_orphans(
            tables[relationship.table],
            relationship.column,
            tables[relationship.parent_table],
            relationship.parent_column,
        )
        return orphans.select(
            "id", F.lit(relationship.column), relationship.column
        ).toDF("order_id", "column_name", "missing_id")

    return union_all(map(find_orphan_keys, [ORDER_CUSTOMER, ORDER_PRODUCT]))


def find_price_mismatches(spark: SparkSession, folder: str) -> DataFrame:
    """Step 7: Find order lines whose unit price differs from the product's list price by more than 1.00."""
    tables = {
        name: read_table(spark, folder, name) for name in ("src_orders", "src_products")
    }
    mismatches_df = find_mismatches(tables, ORDER_PRICE)
    return mismatches_df.selectExpr(
        "id AS order_id",
        "product_id",
        "unit_price",
        "expected AS list_price",
        "difference",
    )


def profile_column_values(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the exact distinct count, minimum, maximum and mode of each column."""
    return profile.column_values(_load_shop_tables(spark, folder))


def profile_text_shapes(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the format patterns in each text column to help identify anomalies."""
    return profile.profile_text_patterns(
        discover_tables(spark, folder, ["src_customers", "src_products"])
    )


def discover_foreign_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find foreign key candidates by measuring each integer column's containment in the keys of other tables."""
    return key_containment(_load_shop_tables(spark, folder))


def approx_distinct_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the distinct count of each column."""
    return estimates.distinct_counts(_load_shop_tables(spark, folder))


def approx_frequent_values(spark: SparkSession, folder: str) -> DataFrame:
    """Find frequent values, such as placeholders and hot keys, that make up at least 1% of a column."""
    return estimates.frequent_values(_load_shop_tables(spark, folder))


def approx_outlier_fences(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the quartiles of each amount column and count the values outside the resulting IQR fences."""
    return _cast_columns(
        _report_on_amount_columns(spark, folder, outliers.estimated_fences),
        q1=_VALUE_TYPE,
        median=_VALUE_TYPE,
        q3=_VALUE_TYPE,
    )


def suggest_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Infer key, range, allowed-value and pattern rules from the data, with a severity for each."""
    rules = suggest_rules(_load_shop_tables(spark, folder), AS_OF).withColumn(
        "parameter", describe_rule()
    )
    return rules.select(
        "table_name",
        "column_name",
        "kind",
        "parameter",
        "severity",
        "affected",
        "affected_share",
    )


def _load_shop_tables(spark: SparkSession, folder: str) -> Tables:
    return discover_tables(spark, folder, [f"{SOURCE_PREFIX}*"])


def _report_on_amount_columns(
    spark: SparkSession,
    folder: str,
    report: Callable[[DataFrame, Sequence[str]], DataFrame],
) -> DataFrame:
    report_jobs = (
        partial(report, read_table(spark, folder, table), columns)
        for table, columns in SHOP_AMOUNTS.items()
    )
    return labelled_union(
        "table_name", dict(zip(SHOP_AMOUNTS, run_concurrently(spark, report_jobs)))
    )


def _cast_columns(df: DataFrame, **column_types: str) -> DataFrame:
    return df.withColumns(
        {name: F.col(name).cast(data_type) for name, data_type in column_types.items()}
    )
