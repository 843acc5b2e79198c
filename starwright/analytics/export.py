"""Export order lines as JSON records for downstream systems."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starwright.analytics.search import get_order_details
from starwright.sources.store import JSON_RECORDS, Snapshot, publish
from starwright.warehouse.views import Warehouse

ORDER_LINES = "order_lines"


def export_order_lines(warehouse: Warehouse, location: str) -> Snapshot:
    """Overwrite the export with one JSON object per order line, using numeric amounts, ISO dates and explicit nulls."""
    with publish(warehouse.spark, location) as publication:
        publication.replace_table(
            ORDER_LINES, get_order_details(warehouse), JSON_RECORDS
        )
    return publication.current


def read_export(export: Snapshot, table_name: str = ORDER_LINES) -> DataFrame:
    """Read exported records with their declared schema, adding each JSON object's number of keys as ``key_count``."""
    raw_df = export.spark.read.text(export.paths(table_name))
    record = F.from_json("value", export.schema(table_name), JSON_RECORDS.options)
    parsed_df = raw_df.select(
        record.alias("record"), F.size(F.json_object_keys("value")).alias("key_count")
    )
    return parsed_df.select("record.*", "key_count")
