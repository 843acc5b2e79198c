"""The 24 warehouse data quality checks and their summaries.

All row-level checks on a table run in a single scan. Sentinel and deleted dimension members are
excluded, and a row can fail more than one check.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starwright.functions.dates import MIN_PLAUSIBLE_DATE
from starwright.functions.flags import ERROR, WARNING, Flag, pass_or_fail
from starwright.functions.text import is_email
from starwright.operators.keys import find_duplicates
from starwright.operators.reshape import aggregate_to_rows, union_all
from starwright.quality.defects import enrich_lines_for_checks, order_defects
from starwright.sources.store import JSON_RECORDS, Snapshot, publish
from starwright.warehouse.views import Warehouse

# Maps each order line defect to the check name used in reports.
ORDER_CHECK_NAMES = {
    "negative_quantity": "Negative quantity",
    "zero_quantity": "Zero quantity",
    "negative_price": "Negative unit price",
    "unknown_customer": "Unknown customer (orphaned FK)",
    "unknown_product": "Unknown product (orphaned FK)",
    "no_date": "No date (NULL ordered_at)",
    "future_date": "Future order date",
    "price_mismatch": "Price vs list price mismatch >$1",
}


@dataclass(frozen=True)
class DuplicateValuesCheck:
    """A uniqueness check that counts distinct duplicated values rather than rows."""

    name: str
    severity: str
    column: str


Check = Flag | DuplicateValuesCheck


def customer_checks(as_of: date) -> list[Check]:
    """Return the checks for the customer dimension."""
    email = F.col("email")
    birthdate = F.col("birthdate")
    return [
        Flag("NULL email", WARNING, email.isNull()),
        Flag("Bad email format", ERROR, ~is_email(email)),
        DuplicateValuesCheck("Duplicate emails", ERROR, "email"),
        Flag("Future birthdate", ERROR, birthdate > as_of),
        Flag("Birthdate before 1900", ERROR, birthdate < MIN_PLAUSIBLE_DATE),
        Flag("Future signup date", ERROR, F.col("signup_date") > as_of),
        Flag("NULL country", WARNING, F.col("country").isNull()),
        Flag("NULL first_name", WARNING, F.col("first_name").isNull()),
    ]


def product_checks() -> list[Check]:
    """Return the checks for the product dimension."""
    return [
        Flag("Negative list price", ERROR, F.col("list_price") < 0),
        Flag("Zero list price", WARNING, F.col("list_price") == 0),
        Flag("Negative stock", ERROR, F.col("stock") < 0),
        DuplicateValuesCheck("Duplicate SKUs", ERROR, "sku"),
        Flag("NULL SKU", WARNING, F.col("sku").isNull()),
        Flag("NULL name", WARNING, F.col("name").isNull()),
    ]


def order_checks(as_of: date) -> list[Check]:
    """Return the checks for the order fact table."""
    return [
        Flag(ORDER_CHECK_NAMES[defect.name], defect.severity, defect.condition)
        for defect in order_defects(as_of)
    ]


def calendar_checks() -> list[Check]:
    """Return the checks for the date dimension, which detect names padded to a fixed width by the loader."""
    return [
        Flag(f"Padded {column} (ETL defect)", WARNING, F.col(column) != F.trim(column))
        for column in ("day_name", "month_name")
    ]


def run_checks(
    table_name: str, df: DataFrame, checks: Sequence[Check], first_ordinal: int = 1
) -> DataFrame:
    """Return one row per check, including passing checks: ordinal, table_name, check_name, severity and affected."""

    def build_finding(
        ordinal: int, check: Check, affected: Column
    ) -> dict[str, object]:
        labels = {
            "ordinal": ordinal,
            "table_name": table_name,
            "check_name": check.name,
            "severity": check.severity,
        }
        return {**labels, "affected": affected}

    row_findings, duplicate_findings = [], []
    for ordinal, check in enumerate(checks, first_ordinal):
        if isinstance(check, Flag):
            row_findings.append(
                build_finding(ordinal, check, F.count_if(check.condition))
            )
        else:
            duplicate_findings.append(
                aggregate_to_rows(
                    find_duplicates(df, [check.column]),
                    [build_finding(ordinal, check, F.count("*"))],
                )
            )
    return union_all(
        [aggregate_to_rows(df, row_findings), *duplicate_findings]
        if row_findings
        else duplicate_findings
    )


def warehouse_findings(warehouse: Warehouse, as_of: date) -> DataFrame:
    """Run all warehouse checks and return the findings with a PASS or FAIL status."""
    findings, ordinal = [], 1
    for table_name, df, checks in (
        ("dim_customer", warehouse.live_customers, customer_checks(as_of)),
        ("dim_product", warehouse.live_products, product_checks()),
        ("fact_orders", enrich_lines_for_checks(warehouse), order_checks(as_of)),
        ("dim_date", warehouse.calendar(), calendar_checks()),
    ):
        findings.append(run_checks(table_name, df, checks, ordinal))
        ordinal += len(checks)
    return union_all(findings).withColumn("status", pass_or_fail(F.col("affected")))


def summarize(findings: DataFrame) -> DataFrame:
    """Return a one-row summary. The error and warning counts include all defined checks, passing or failing."""
    severity = F.col("severity")
    affected = F.col("affected")

    def sum_affected(*severities: str) -> Column:
        return F.coalesce(F.sum(F.when(severity.isin(*severities), affected)), F.lit(0))

    return findings.agg(
        F.count_if(severity == ERROR).alias("error_count"),
        F.count_if(severity == WARNING).alias("warning_count"),
        F.count_if(affected == 0).alias("clean_count"),
        F.count("*").alias("total_checks"),
        sum_affected(ERROR).alias("error_rows"),
        sum_affected(WARNING).alias("warning_rows"),
        sum_affected(ERROR, WARNING).alias("total_issue_rows"),
    )


def summarize_by_table(findings: DataFrame) -> DataFrame:
    """Count failing checks by severity, passing checks and total checks for each table."""
    severity = F.col("severity")
    is_failing = F.col("affected") > 0
    return findings.groupBy("table_name").agg(
        F.count_if(is_failing & (severity == ERROR)).alias("errors"),
        F.count_if(is_failing & (severity == WARNING)).alias("warnings"),
        F.count_if(~is_failing).alias("passes"),
        F.count("*").alias("checks"),
    )


def publish_quality_report(
    warehouse: Warehouse, as_of: date, location: str
) -> Snapshot:
    """Publish ``findings``, ``summary`` and ``by_table`` as JSON records, replacing the previous tables."""
    with publish(warehouse.spark, location) as publication:
        publication.replace_table(
            "findings", warehouse_findings(warehouse, as_of), JSON_RECORDS
        )
        findings = publication.current.read("findings")
        summaries = {
            "summary": summarize(findings),
            "by_table": summarize_by_table(findings),
        }
        publication.replace_tables(summaries, JSON_RECORDS)
    return publication.current
