"""Incremental loads that apply change feeds (CDC) to stored tables.

Each job publishes its tables atomically, so a failure leaves the previous state intact, and rerunning it
with the same feed is idempotent. Change records may arrive out of order and across any number of runs.
A job writes only the rows that its feed changes; ``store.compact`` periodically compacts these deltas.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starwright import schemas
from starwright.operators.changes import (
    ENTRY_ORDER,
    get_earliest_changes,
    filter_upserts,
)
from starwright.operators.concurrency import run_concurrently
from starwright.operators.keys import filter_by_keys
from starwright.operators.numbering import get_max_row_number
from starwright.operators.ordered import with_row_number
from starwright.operators.sizing import prefilter_for_join
from starwright.sources.scratch import materialize, scratch_scope
from starwright.sources.store import Publication, range_partitioned_layout, publish
from starwright.warehouse.dimension_updates import (
    CUSTOMER_DIMENSION,
    PRODUCT_DIMENSION,
    Dimension,
    add_new_members,
    upsert_members,
)
from starwright.warehouse.fact_updates import FACT_TABLE, merge_facts, rekey_facts
from starwright.warehouse.star import CHANGE_LOGS, LATE_CUSTOMERS


def append_orders(feed: DataFrame, location: str) -> None:
    """Append the feed's new order lines to the stored source table ``orders``, assigning the next serial ids.

    The earliest non-delete record for each id is used. Its original id is stored as ``feed_id``,
    which is used to deduplicate replayed batches.
    """
    with scratch_scope(feed.sparkSession), publish(
        feed.sparkSession, location
    ) as publication:
        stored_orders = publication.current.read("orders")
        dedup_key = (
            F.coalesce("feed_id", "id")
            if "feed_id" in stored_orders.columns
            else F.col("id")
        )
        incoming_orders = get_earliest_changes(filter_upserts(feed)).withColumnRenamed(
            "id", "feed_id"
        )
        existing_ids = prefilter_for_join(
            stored_orders.select(dedup_key.alias("id")), feed, "id"
        ).toDF("feed_id")
        new_orders = materialize(
            incoming_orders.join(existing_ids, "feed_id", "left_anti")
        )
        serial_id = F.col("position") + get_max_row_number(stored_orders, "id")
        numbered_orders = with_row_number(
            new_orders, [], ENTRY_ORDER, "position"
        ).withColumn("id", serial_id)
        publication.append_rows(
            "orders", numbered_orders.select(*schemas.ORDERS.names, "feed_id")
        )


def upsert_dimension(dimension: Dimension, feed: DataFrame, location: str) -> None:
    """Upsert a feed into its stored dimension (SCD Type 1), overwriting attributes and preserving surrogate keys."""
    with scratch_scope(feed.sparkSession), publish(
        feed.sparkSession, location
    ) as publication:
        _upsert(publication, dimension, feed)


def rekey_late_customers(feed: DataFrame, location: str) -> None:
    """Insert late-arriving customers into the dimension and ``late_customers``, then rekey their fact rows."""
    with scratch_scope(feed.sparkSession), publish(
        feed.sparkSession, location
    ) as publication:
        add_new_members(publication, CUSTOMER_DIMENSION, feed, log=LATE_CUSTOMERS)
        rekey_facts(publication, [CUSTOMER_DIMENSION])


def merge_orders(feed: DataFrame, location: str) -> None:
    """Apply order line inserts, updates and deletes to the stored fact table."""
    with scratch_scope(feed.sparkSession), publish(
        feed.sparkSession, location
    ) as publication:
        merge_facts(
            publication, _log_and_include_prior_entries(publication, FACT_TABLE, feed)
        )


def apply_feeds(
    customer_feed: DataFrame,
    product_feed: DataFrame,
    order_feed: DataFrame,
    location: str,
) -> None:
    """Apply new customer, product and order changes to the warehouse in one atomic update.

    Dimensions are merged first so that new order lines can resolve keys for new members.
    """
    spark = order_feed.sparkSession
    with scratch_scope(spark), publish(spark, location) as publication:
        *_, order_changes = run_concurrently(
            spark,
            [
                partial(_upsert, publication, CUSTOMER_DIMENSION, customer_feed),
                partial(_upsert, publication, PRODUCT_DIMENSION, product_feed),
                partial(
                    _log_and_include_prior_entries, publication, FACT_TABLE, order_feed
                ),
            ],
        )
        rekey_facts(publication)
        merge_facts(publication, order_changes)


def _upsert(publication: Publication, dimension: Dimension, feed: DataFrame) -> None:
    upsert_members(
        publication,
        dimension,
        _log_and_include_prior_entries(publication, dimension.table, feed),
    )


def _log_and_include_prior_entries(
    publication: Publication, table: str, feed: DataFrame
) -> DataFrame:
    """Append new changes to the change log and return them with previously logged changes for the same ids.

    Including the logged changes prevents a late-arriving record from overwriting a newer one.
    """
    log_table = CHANGE_LOGS[table]
    layout = range_partitioned_layout("id", "change_id")
    incoming = materialize(feed.distinct())
    if log_table not in publication.current.tables:
        publication.append_rows(log_table, incoming, layout)
        return incoming
    prior_changes = materialize(
        filter_by_keys(publication.current.read(log_table), incoming.select("id"))
    )
    new_changes = materialize(incoming.join(prior_changes, "change_id", "left_anti"))
    publication.append_rows(log_table, new_changes, layout)
    return materialize(
        new_changes.unionByName(filter_by_keys(prior_changes, new_changes.select("id")))
    )
