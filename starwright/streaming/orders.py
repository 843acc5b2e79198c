"""Streaming updates to the order fact table and the monthly revenue aggregate."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starwright.analytics.dashboard import CHART_START
from starwright.functions.amounts import is_positive_line, line_total
from starwright.operators.changes import ENTRY_ORDER, get_latest_changes, latest_change
from starwright.operators.keys import filter_by_keys
from starwright.schemas import AMOUNT
from starwright.sources.scratch import materialize
from starwright.sources.store import (
    Publication,
    range_partitioned_layout,
    open_snapshot,
    publish,
)
from starwright.streaming.feeds import publish_batches
from starwright.warehouse.fact_updates import append_facts

MONTHLY_REVENUE = "monthly_revenue"
LINE_SALES = "line_sales"


def load_facts(
    orders: DataFrame, location: str, interval: str | None = None
) -> StreamingQuery:
    """Stream new order lines into ``fact_orders``, resolving surrogate keys from the dimensions at ``location``."""
    return publish_batches(
        orders, location, "fact_load", append_facts, interval, compact_every=None
    )


def track_monthly_revenue(
    orders: DataFrame,
    feed: DataFrame,
    location: str,
    end: date,
    start: date = CHART_START,
    interval: str | None = None,
) -> StreamingQuery:
    """Incrementally maintain ``monthly_revenue`` from an initial ``orders`` snapshot and a change feed.

    ``orders`` is read once to store each line's revenue contribution, sorted by id. Each micro-batch
    looks up only the affected lines, retracts their previous contributions and adds the new ones.
    """
    is_in_scope = is_positive_line() & F.col("ordered_at").cast("date").between(
        start, end
    )
    if MONTHLY_REVENUE not in open_snapshot(orders.sparkSession, location).tables:
        null_ordering_columns = (
            F.lit(None).cast(feed.schema[name].dataType).alias(name)
            for name in ENTRY_ORDER
        )
        initial_sales = orders.filter(is_in_scope).select(
            "id", *null_ordering_columns, _sale_struct().alias("sale")
        )
        with publish(orders.sparkSession, location) as publication:
            publication.replace_table(
                LINE_SALES, initial_sales, range_partitioned_layout("id")
            )
            monthly_totals = _aggregate_by_month(
                _to_signed_deltas(publication.current.read(LINE_SALES), "sale", 1)
            )
            publication.replace_table(MONTHLY_REVENUE, monthly_totals)

    def process_batch(publication: Publication, batch: DataFrame) -> None:
        incoming = batch.select(
            "id",
            *ENTRY_ORDER,
            F.when(~F.col("deleted") & is_in_scope, _sale_struct()).alias("sale"),
        )
        changes = materialize(
            _get_latest_changes(
                publication.current.read(LINE_SALES),
                materialize(get_latest_changes(incoming)),
            )
        )
        deltas = _to_signed_deltas(changes, "sale", 1).unionByName(
            _to_signed_deltas(changes, "earlier_sale", -1)
        )
        monthly_totals = _aggregate_by_month(
            publication.current.read(MONTHLY_REVENUE).unionByName(deltas)
        )
        publication.replace_table(MONTHLY_REVENUE, monthly_totals)
        publication.append_rows(
            LINE_SALES,
            changes.select(*incoming.columns),
            range_partitioned_layout("id"),
        )

    return publish_batches(feed, location, MONTHLY_REVENUE, process_batch, interval)


def _sale_struct() -> Column:
    """Build a struct of an order line's year, month and revenue amount."""
    year, month = (
        date_part("ordered_at").cast("short") for date_part in (F.year, F.month)
    )
    return F.struct(
        year.alias("year"), month.alias("month_number"), line_total().alias("amount")
    )


def _get_latest_changes(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return incoming changes that are now the latest for their line, with the ``earlier_sale`` they replace.

    Rows from the initial snapshot have no change timestamp, so they sort before all feed entries.
    """
    matched = filter_by_keys(existing, incoming.select("id"))
    entries = matched.withColumn("is_known", F.lit(True)).unionByName(
        incoming, allowMissingColumns=True
    )
    entry_columns = [*ENTRY_ORDER, "sale"]
    latest = latest_change(entry_columns)
    previous = latest_change(entry_columns, among=F.col("is_known"))
    lines = entries.groupBy("id").agg(latest.alias("now"), previous.alias("earlier"))
    changed = lines.filter(
        ~F.col("now.change_id").eqNullSafe(F.col("earlier.change_id"))
    )
    return changed.select("id", "now.*", F.col("earlier.sale").alias("earlier_sale"))


def _to_signed_deltas(lines: DataFrame, sale_column: str, sign: int) -> DataFrame:
    sales = lines.filter(F.col(sale_column).isNotNull()).select(f"{sale_column}.*")
    return sales.selectExpr(
        "year", "month_number", f"{sign} AS order_count", f"{sign} * amount AS revenue"
    )


def _aggregate_by_month(deltas: DataFrame) -> DataFrame:
    sums = F.sum("order_count").alias("order_count"), F.sum("revenue").cast(
        AMOUNT
    ).alias("revenue")
    return (
        deltas.groupBy("year", "month_number")
        .agg(*sums)
        .filter(F.col("order_count") > 0)
    )
