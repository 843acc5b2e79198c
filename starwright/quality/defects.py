"""Definitions and reports for the eight order line defects."""

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starwright import schemas
from starwright.analytics.totals import aggregate_sales
from starwright.functions.amounts import prices_differ
from starwright.functions.dates import NO_DATE_LABEL, month_label, month_start
from starwright.functions.draws import Draw
from starwright.functions.flags import ERROR, WARNING, Flag, flag_counts, flag_names
from starwright.operators.reshape import aggregate_to_rows, build_struct_array
from starwright.sources.store import Snapshot, publish
from starwright.sources.tables import Source
from starwright.warehouse.views import SourceWarehouse, Warehouse

ACCEPTED = "accepted"
QUARANTINED = "quarantined"

# Z-score for a two-sided 95% confidence interval.
Z_95 = 1.96


def order_defects(as_of: date) -> list[Flag]:
    """Return the defect flags to evaluate on the output of ``enrich_lines_for_checks``."""
    quantity = F.col("quantity")
    unit_price = F.col("unit_price")
    order_date = F.col("order_date")
    return [
        Flag("negative_quantity", ERROR, quantity < 0),
        Flag("zero_quantity", WARNING, quantity == 0),
        Flag("negative_price", ERROR, unit_price < 0),
        Flag("unknown_customer", ERROR, ~F.col("known_customer")),
        Flag("unknown_product", ERROR, ~F.col("known_product")),
        Flag("no_date", WARNING, order_date.isNull()),
        Flag("future_date", ERROR, order_date > as_of),
        Flag("price_mismatch", ERROR, prices_differ(unit_price, F.col("list_price"))),
    ]


def enrich_lines_for_checks(
    warehouse: Warehouse, lines: DataFrame | None = None
) -> DataFrame:
    """Add the customer and product columns required by the defect checks to ``lines`` (default: all lines)."""
    return warehouse.describe(
        warehouse.lines() if lines is None else lines,
        customer=[],
        product=["list_price"],
    )


def quarantine_orders(source: Source, as_of: date, location: str) -> Snapshot:
    """Replace the ``accepted`` and ``quarantined`` tables with the unmodified source lines and their defects.

    Lines with at least one error are quarantined; lines with only warnings are accepted.
    """
    defects = order_defects(as_of)
    defect_columns = {"defects": flag_names(defects), **flag_counts(defects)}
    lines = (
        enrich_lines_for_checks(SourceWarehouse(source))
        .withColumns(defect_columns)
        .select(*schemas.ORDERS.names, *defect_columns)
    )
    target_table = F.when(F.col("errors") > 0, QUARANTINED).otherwise(ACCEPTED)
    with publish(source.spark, location) as publication:
        publication.split_into_tables(
            lines, target_table, {ACCEPTED: lines.columns, QUARANTINED: lines.columns}
        )
    return publication.current


def defect_trend(warehouse: Warehouse, as_of: date) -> DataFrame:
    """Compute each defect's rate per order month and overall, to show when data quality degraded."""
    counts = build_struct_array(
        {"defect": flag.name, "affected": F.count_if(flag.condition)}
        for flag in order_defects(as_of)
    )
    monthly_counts = (
        enrich_lines_for_checks(warehouse)
        .groupBy(month_start(F.col("order_date")).alias("month"))
        .agg(F.count("*").alias("lines"), counts.alias("counts"))
        .select("month", "lines", F.inline("counts"))
    )
    defect_window = Window.partitionBy("defect")
    return monthly_counts.select(
        F.coalesce(month_label(F.col("month")), F.lit(NO_DATE_LABEL)).alias(
            "order_month"
        ),
        "defect",
        "lines",
        "affected",
        (F.col("affected") / F.col("lines")).alias("rate"),
        (
            F.sum("affected").over(defect_window) / F.sum("lines").over(defect_window)
        ).alias("overall_rate"),
    )


def revenue_by_defect_set(warehouse: Warehouse, as_of: date) -> DataFrame:
    """Aggregate line counts and revenue by defect combination (at most 256 groups)."""
    defects = order_defects(as_of)
    bitmask = sum(
        flag.raised.cast("int") * (1 << bit) for bit, flag in enumerate(defects)
    )
    sales = aggregate_sales(
        enrich_lines_for_checks(warehouse), bitmask.alias("combination")
    )
    decoded_flags = [
        replace(flag, condition=F.getbit("combination", F.lit(bit)) == 1)
        for bit, flag in enumerate(defects)
    ]
    total_revenue = F.sum("revenue").over(Window.partitionBy())
    return sales.select(
        F.when(F.col("combination") == 0, "clean")
        .otherwise(flag_names(decoded_flags))
        .alias("defects"),
        "lines",
        "revenue",
        F.try_divide(
            F.col("revenue").cast("double"), total_revenue.cast("double")
        ).alias("revenue_share"),
    )


def sampled_defect_rates(
    warehouse: Warehouse, as_of: date, fraction: float, seed: int
) -> DataFrame:
    """Estimate defect rates and 95% margins of error from a reproducible sample. Only sampled lines are joined."""
    lines = warehouse.lines()
    sample = enrich_lines_for_checks(
        warehouse,
        lines.filter(Draw(seed, F.col("order_id"))["audit sample"].chance(fraction)),
    )
    counts = (
        {
            "defect": flag.name,
            "sampled_rows": F.count("*"),
            "sampled_affected": F.count_if(flag.condition),
        }
        for flag in order_defects(as_of)
    )
    rate = F.try_divide("sampled_affected", "sampled_rows")
    return aggregate_to_rows(sample, counts).select(
        "defect",
        lines.agg(F.count("*")).scalar().alias("total_rows"),
        "sampled_rows",
        "sampled_affected",
        rate.alias("rate"),
        (Z_95 * F.sqrt(F.try_divide(rate * (1 - rate), "sampled_rows"))).alias(
            "margin"
        ),
    )
