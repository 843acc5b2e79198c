"""Data quality jobs: warehouse checks, user-defined rules and defect reports."""

from pyspark.sql import DataFrame, SparkSession

from starwright.operators.reshape import labelled_union
from starwright.plans.settings import AS_OF, SEED
from starwright.quality import checks, defects
from starwright.quality.drift import price_drift
from starwright.quality.rules import run_rules
from starwright.sources.scratch import new_scratch_path
from starwright.sources.tables import read_source, read_table
from starwright.warehouse.load import DATABASE_RULES
from starwright.warehouse.views import SourceWarehouse

SAMPLE_FRACTION = 0.1
BASELINE_YEAR = 2022


def customer_quality_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Run the eight quality checks on the customer dimension."""
    customers = SourceWarehouse.at(spark, folder).customers
    return checks.run_checks(
        "dim_customer", customers, checks.customer_checks(AS_OF)
    ).drop("ordinal")


def product_quality_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Run the six quality checks on the product dimension."""
    products = SourceWarehouse.at(spark, folder).products
    return checks.run_checks("dim_product", products, checks.product_checks()).drop(
        "ordinal"
    )


def order_quality_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Run the eight quality checks on the order fact table."""
    order_lines = defects.enrich_lines_for_checks(SourceWarehouse.at(spark, folder))
    return checks.run_checks(
        "fact_orders", order_lines, checks.order_checks(AS_OF)
    ).drop("ordinal")


def calendar_padding_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Run the two calendar checks on the padded date dimension built by the database loader."""
    calendar = DATABASE_RULES.calendar(read_table(spark, folder, "src_orders"))
    return checks.run_checks(
        "dim_date", calendar.dropna(subset="full_date"), checks.calendar_checks()
    ).drop("ordinal")


def warehouse_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the findings and summaries of all 24 quality checks, and return the findings."""
    report = checks.publish_quality_report(
        SourceWarehouse.at(spark, folder), AS_OF, new_scratch_path(spark)
    )
    return report.read("findings")


def quality_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate the results of all 24 quality checks into a single summary row."""
    return checks.summarize(
        checks.warehouse_findings(SourceWarehouse.at(spark, folder), AS_OF)
    )


def quality_by_table(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate the results of all 24 quality checks into pass and fail counts per table."""
    return checks.summarize_by_table(
        checks.warehouse_findings(SourceWarehouse.at(spark, folder), AS_OF)
    )


def run_user_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate the user-defined rules and report each as passed, failed or invalid."""
    results = run_rules(
        read_table(spark, folder, "check_rules"), read_source(spark, folder).tables()
    )
    return results.drop("bound", "allowed")


def quarantine_bad_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Write the accepted and quarantined order lines, and return each line's disposition and defects."""
    snapshot = defects.quarantine_orders(
        read_source(spark, folder), AS_OF, new_scratch_path(spark)
    )
    order_lines = labelled_union(
        "disposition",
        {name: snapshot.read(name) for name in (defects.ACCEPTED, defects.QUARANTINED)},
    )
    return order_lines.selectExpr(
        "id AS order_id", "defects", "errors", "warnings", "disposition"
    )


def order_defect_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Return the monthly rate of each order defect."""
    return defects.defect_trend(SourceWarehouse.at(spark, folder), AS_OF)


def revenue_by_defect_set(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate reported revenue by combination of defects."""
    return defects.revenue_by_defect_set(SourceWarehouse.at(spark, folder), AS_OF)


def sampled_defect_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate defect rates from a reproducible 10% sample of order lines."""
    return defects.sampled_defect_rates(
        SourceWarehouse.at(spark, folder), AS_OF, SAMPLE_FRACTION, SEED
    )


def price_distribution_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Measure the drift of each month's unit price distribution from the 2022 baseline."""
    return price_drift(SourceWarehouse.at(spark, folder), BASELINE_YEAR)
