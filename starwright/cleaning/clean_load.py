"""Clean the source and load a star schema, with an audit trail of repaired, merged and quarantined rows."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright import schemas
from starwright.cleaning.duplicates import find_duplicate_orders
from starwright.cleaning.emails import repair_emails
from starwright.cleaning.identity import (
    ACCOUNT_PEOPLE,
    resolve_person_ids,
    latest_attribute_aggregates,
)
from starwright.functions.flags import flag_counts, flag_names
from starwright.operators.concurrency import run_concurrently
from starwright.operators.skew import join_lookup_tables
from starwright.quality.checks import warehouse_findings
from starwright.quality.defects import (
    QUARANTINED,
    enrich_lines_for_checks,
    order_defects,
)
from starwright.sources.scratch import materialize, scratch_scope
from starwright.sources.store import Snapshot, publish
from starwright.sources.tables import Source, conform_to_schema, read_source
from starwright.warehouse.constraints import KEY_CONSTRAINTS, enforce
from starwright.warehouse.load import build_star
from starwright.warehouse.star import write_star
from starwright.warehouse.views import SourceWarehouse, StoredWarehouse

REPEAT = "repeat"
LOADED = "loaded"

QUARANTINED_ORDERS = "set_aside_orders"
FINDINGS_BEFORE = "findings_before"
FINDINGS_AFTER = "findings_after"


def clean_and_load(
    spark: SparkSession, source_location: str, location: str, as_of: date
) -> Snapshot:
    """Atomically replace the warehouse with deduplicated customers and valid order lines.

    Emails are repaired, and each person's accounts are merged into one customer. Lines that are duplicates
    or fail a check of severity ERROR are written unchanged to ``set_aside_orders`` with the reason.
    ``account_people`` and the 24 checks' ``findings_before`` and ``findings_after`` are published
    alongside the star schema.
    """
    source = read_source(spark, source_location)
    accounts = repair_emails(source.customers).withColumns(
        {"email": F.col("clean_email"), "customer_id": F.col("id")}
    )
    with scratch_scope(spark) as scratch:
        person_mapping, lines = run_concurrently(
            spark,
            [
                lambda: materialize(resolve_person_ids(accounts)),
                lambda: materialize(_classify_lines(source, as_of)),
            ],
        )
        is_loaded = F.col("disposition") == LOADED
        resolved_lines = join_lookup_tables(
            lines.filter(is_loaded), {"customer_id": person_mapping}, spread_by=["id"]
        )
        orders = conform_to_schema(
            resolved_lines.withColumn("customer_id", F.col("person_id")), schemas.ORDERS
        )
        cleaned_source = Source.of(
            materialize(_merge_accounts(accounts, person_mapping)),
            source.products,
            materialize(orders),
        )
        star = build_star(cleaned_source, scratch)
        enforce(star.tables(), KEY_CONSTRAINTS)
        with publish(spark, location) as publication:
            write_star(star, publication)
            publication.replace_tables(
                {
                    ACCOUNT_PEOPLE: person_mapping,
                    QUARANTINED_ORDERS: lines.filter(~is_loaded),
                    FINDINGS_BEFORE: warehouse_findings(SourceWarehouse(source), as_of),
                    FINDINGS_AFTER: warehouse_findings(StoredWarehouse(star), as_of),
                }
            )
    return publication.current


def get_line_dispositions(snapshot: Snapshot) -> DataFrame:
    """Return every source line's ``disposition``, plus the surrogate keys, person and total for loaded lines."""
    people = snapshot.read("dim_customer").selectExpr(
        "customer_sk", "customer_id AS person_id", "email"
    )
    facts = join_lookup_tables(
        snapshot.read("fact_orders"), {"customer_sk": people}, spread_by=["order_sk"]
    )
    output_columns = (
        "order_sk customer_sk person_id email product_sk date_sk line_total".split()
    )
    loaded = facts.select(
        "order_id", F.lit(LOADED).alias("disposition"), *output_columns
    )
    quarantined = snapshot.read(QUARANTINED_ORDERS).selectExpr(
        "id AS order_id", "disposition"
    )
    return loaded.unionByName(quarantined, allowMissingColumns=True)


def _classify_lines(source: Source, as_of: date) -> DataFrame:
    """Return the source lines with their ``disposition``, ``defects`` and, for duplicates, ``original_id``."""
    defects = order_defects(as_of)
    duplicates = find_duplicate_orders(source.orders).select("order_id", "original_id")
    lines = enrich_lines_for_checks(SourceWarehouse(source)).join(
        duplicates, "order_id", "left"
    )
    disposition = (
        F.when(F.col("original_id").isNotNull(), REPEAT)
        .when(flag_counts(defects)["errors"] > 0, QUARANTINED)
        .otherwise(LOADED)
    )
    audit_columns = (
        disposition.alias("disposition"),
        flag_names(defects).alias("defects"),
        "original_id",
    )
    return lines.select(*schemas.ORDERS.names, *audit_columns)


def _merge_accounts(accounts: DataFrame, person_mapping: DataFrame) -> DataFrame:
    """Merge accounts into one customer row per person, keeping their shared birthdate and earliest signup date."""
    earliest_dates = (F.min(name).alias(name) for name in ("birthdate", "signup_date"))
    people = (
        accounts.join(person_mapping, "customer_id")
        .groupBy("person_id")
        .agg(*latest_attribute_aggregates(), *earliest_dates)
    )
    return conform_to_schema(
        people.withColumnRenamed("person_id", "id"), schemas.CUSTOMERS
    )
