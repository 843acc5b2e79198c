"""Validate the data quality checks by injecting known defects into a copy of the orders and measuring detection."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starwright import schemas
from starwright.functions.draws import Draw
from starwright.operators.reshape import aggregate_to_rows
from starwright.operators.skew import join_lookup_tables
from starwright.sources.store import Snapshot, publish
from starwright.sources.tables import conform_to_schema
from starwright.synth.defects import Defect, constant_defect, null_defect, near_future
from starwright.synth.inject import inject_defects, orphan_key_defect

DIRTY_ORDERS = "dirty_orders"


def inject_order_defects(
    orders: DataFrame, customers: DataFrame, as_of: date, seed: int, location: str
) -> Snapshot:
    """Publish a copy of the order lines with injected defects, flagged per row in an added ``planted`` column.

    Each defect is injected independently, and only into rows that do not already have it.
    """
    injection_plan = {
        "zero_quantity": ("quantity", constant_defect("zero", 0.05, 0)),
        "negative_price": (
            "unit_price",
            Defect("negative", 0.05, _make_price_negative),
        ),
        "orphan_customer": (
            "customer_id",
            orphan_key_defect(0.04, customers.select("id")),
        ),
        "no_product": ("product_id", null_defect(0.04)),
        "future_date": ("ordered_at", near_future(0.04, as_of)),
    }
    lines = _join_customers_for_checks(orders, customers)
    checks = _build_defect_checks(as_of)
    for name, (column, defect) in injection_plan.items():
        lines = inject_defects(
            lines, column, [defect], seed, eligible=~checks[name], label=name
        )
    injected_flags = F.struct(
        *(F.col(name).isNotNull().alias(name) for name in injection_plan)
    )
    with publish(orders.sparkSession, location) as publication:
        publication.replace_table(
            DIRTY_ORDERS,
            conform_to_schema(lines, schemas.ORDERS, injected_flags.alias("planted")),
        )
    return publication.current


def evaluate_defect_detection(
    orders: DataFrame, customers: DataFrame, as_of: date, dirty_snapshot: Snapshot
) -> DataFrame:
    """Count, per defect, the rows detected before and after injection and the injected rows the checks missed."""
    checks = _build_defect_checks(as_of)
    detected_flags = F.struct(*(check.alias(name) for name, check in checks.items()))
    before = _join_customers_for_checks(orders, customers).select(
        detected_flags.alias("before")
    )
    after = _join_customers_for_checks(
        dirty_snapshot.read(DIRTY_ORDERS), customers
    ).select("planted", detected_flags.alias("after"))
    combined = after.unionByName(before, allowMissingColumns=True)
    return aggregate_to_rows(
        combined,
        (
            {
                "defect": name,
                "found_before": F.count_if(f"before.{name}"),
                "eligible": F.count_if(~F.col(f"before.{name}")),
                "injected": F.count_if(f"planted.{name}"),
                "found_after": F.count_if(f"after.{name}"),
                "missed": F.count_if(
                    F.col(f"planted.{name}") & ~F.col(f"after.{name}")
                ),
            }
            for name in checks
        ),
    )


def _make_price_negative(price: Column, _: Draw) -> Column:
    return F.when(price > 0, -price).otherwise(-1)


def _join_customers_for_checks(orders: DataFrame, customers: DataFrame) -> DataFrame:
    customer_lookup = customers.select(
        F.col("id").alias("customer_id"), F.lit(True).alias("is_known")
    )
    return join_lookup_tables(
        orders, {"customer_id": customer_lookup}, spread_by=["id"]
    )


def _build_defect_checks(as_of: date) -> dict[str, Column]:
    """Build a non-null, row-level predicate per defect for the output of ``_join_customers_for_checks``."""
    conditions = {
        "zero_quantity": F.col("quantity") == 0,
        "negative_price": F.col("unit_price") < 0,
        "orphan_customer": F.col("customer_id").isNotNull()
        & F.col("is_known").isNull(),
        "no_product": F.col("product_id").isNull(),
        "future_date": F.col("ordered_at").cast("date") > as_of,
    }
    return {
        name: F.coalesce(condition, F.lit(False))
        for name, condition in conditions.items()
    }
