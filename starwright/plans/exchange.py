"""Jobs that ingest raw CSV and JSON data and export order lines."""

from pyspark.sql import DataFrame, SparkSession

from starwright import schemas
from starwright.analytics.export import export_order_lines, read_export
from starwright.sources.raw_lines import (
    get_line_statuses,
    load_lines,
    parse_csv_lines,
    parse_json_lines,
)
from starwright.sources.scratch import new_scratch_path
from starwright.sources.tables import read_table
from starwright.warehouse.views import SourceWarehouse


def ingest_order_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the raw order CSV, quarantine invalid records and return each line's load status."""
    parsed = parse_csv_lines(read_table(spark, folder, "order_csv"), schemas.ORDERS)
    return get_line_statuses(
        load_lines(parsed, schemas.ORDERS, new_scratch_path(spark))
    )


def ingest_customer_json(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the raw customer JSON, quarantine invalid records and return each line's load status."""
    parsed = parse_json_lines(
        read_table(spark, folder, "customer_json"),
        schemas.CUSTOMERS,
        schemas.CUSTOMER_WIDTHS,
    )
    return get_line_statuses(
        load_lines(parsed, schemas.CUSTOMERS, new_scratch_path(spark))
    )


def export_order_lines_json(spark: SparkSession, folder: str) -> DataFrame:
    """Export all order lines with customer and product attributes as JSON, and return the exported records."""
    return read_export(
        export_order_lines(SourceWarehouse.at(spark, folder), new_scratch_path(spark))
    )
