"""Streaming data quality monitors for the change feeds.

The monitors never drop late data, so they use no watermarks, and results do not depend on arrival
order or batch boundaries. State is stored by key; each micro-batch looks up its own keys and writes
only the rows that it changes.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starwright.operators.changes import filter_upserts
from starwright.operators.keys import filter_by_keys
from starwright.operators.skew import join_lookup_tables
from starwright.sources.scratch import materialize
from starwright.sources.store import (
    Publication,
    range_partitioned_layout,
    open_snapshot,
    publish,
)
from starwright.streaming.feeds import publish_batches, state_on_disk

DAILY_QUALITY = "daily_quality"
EMAIL_ALERTS = "email_alerts"
EMAIL_USES = "email_uses"
EMAIL_COUNTS = "email_tallies"
EARLY_ORDERS = "orders_before_customer"
CUSTOMER_ARRIVALS = "customer_arrivals"


def monitor_daily_quality(
    feed: DataFrame, location: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain ``daily_quality``: daily event and defect counts for the order feed, ignoring redeliveries.

    Change ids stay in the state store indefinitely, because a duplicate can arrive at any time. The state is an
    aggregate, so duplicates are combined before the shuffle. An event is new if it has appeared in only one batch.
    """
    feed_date = F.col("changed_at").cast("date")
    defects = {
        "negative_quantity": F.col("quantity") < 0,
        "zero_quantity": F.col("quantity") == 0,
        "negative_price": F.col("unit_price") < 0,
        "no_customer": F.col("customer_id").isNull(),
        "no_product": F.col("product_id").isNull(),
        "no_date": F.col("ordered_at").isNull(),
        "future_date": F.col("ordered_at").cast("date") > feed_date,
    }
    flags = (defect.alias(name) for name, defect in defects.items())
    events = (
        filter_upserts(feed)
        .select(
            "change_id",
            feed_date.alias("feed_date"),
            *flags,
            F.current_timestamp().alias("batch_time")
        )
        .groupBy("change_id", "feed_date", *defects)
        .agg((F.min("batch_time") == F.max("batch_time")).alias("is_new"))
    )

    def process_batch(publication: Publication, batch_df: DataFrame) -> None:
        defect_counts = (F.count_if(name).alias(name) for name in defects)
        batch_counts = (
            batch_df.filter("is_new")
            .groupBy("feed_date")
            .agg(F.count("*").alias("entries"), *defect_counts)
        )
        by_date = (
            publication.current.read_or(DAILY_QUALITY, like=batch_counts)
            .unionByName(batch_counts)
            .groupBy("feed_date")
        )
        publication.replace_table(
            DAILY_QUALITY,
            by_date.agg(*(F.sum(name).alias(name) for name in ["entries", *defects])),
        )

    with state_on_disk(feed.sparkSession):
        return publish_batches(events, location, DAILY_QUALITY, process_batch, interval)


def monitor_duplicate_emails(
    customers: DataFrame, feed: DataFrame, location: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain ``email_alerts``: emails in the customer feed that have ever been used by two or more ids.

    ``email_uses`` tracks the (email, id) pairs already seen, and ``email_tallies`` stores one pre-aggregated
    row per email and batch. Recounting therefore reads only a few rows, however many ids share an email.
    """
    hash_columns = {
        "use_hash": F.xxhash64("email", "id"),
        "email_hash": F.xxhash64("email"),
    }
    min_aggs = F.min("first_id").alias("first_id"), F.min("first_fed_at").alias(
        "first_fed_at"
    )

    def append_email_state(publication: Publication, pairs: DataFrame) -> None:
        new_pairs = pairs.filter("is_new").select("use_hash", "email", "id")
        publication.append_rows(
            EMAIL_USES, new_pairs, range_partitioned_layout("use_hash")
        )
        by_email = pairs.withColumnRenamed("id", "first_id").groupBy(
            "email_hash", "email"
        )
        email_counts = by_email.agg(F.count_if("is_new").alias("holders"), *min_aggs)
        publication.append_rows(
            EMAIL_COUNTS, email_counts, range_partitioned_layout("email_hash")
        )

    if EMAIL_USES not in open_snapshot(customers.sparkSession, location).tables:
        initial_pairs = customers.selectExpr(
            "email",
            "id",
            "CAST(NULL AS timestamp_ntz) AS first_fed_at",
            "true AS is_new",
        )
        with publish(customers.sparkSession, location) as publication:
            append_email_state(
                publication,
                initial_pairs.dropna(subset="email").withColumns(hash_columns),
            )

    def process_batch(publication: Publication, batch_df: DataFrame) -> None:
        batch_pairs = materialize(
            batch_df.groupBy("email", "id").agg(
                F.min("changed_at").alias("first_fed_at")
            )
        )
        batch_pairs = batch_pairs.withColumns(hash_columns)
        existing_pairs = filter_by_keys(
            publication.current.read(EMAIL_USES), batch_pairs.select("use_hash")
        )
        flagged_pairs = batch_pairs.join(
            existing_pairs.selectExpr("email", "id", "false AS is_new"),
            ["email", "id"],
            "left",
        )
        append_email_state(
            publication, materialize(flagged_pairs.fillna({"is_new": True}))
        )

        email_counts = filter_by_keys(
            publication.current.read(EMAIL_COUNTS), batch_pairs.select("email_hash")
        )
        totals = email_counts.groupBy("email").agg(
            F.sum("holders").alias("holders"), *min_aggs
        )
        alerts = materialize(totals.filter("holders > 1 AND first_fed_at IS NOT NULL"))
        publication.revise_rows(EMAIL_ALERTS, alerts.select("email"), alerts)

    events = (
        filter_upserts(feed).select("email", "id", "changed_at").dropna(subset="email")
    )
    return publish_batches(events, location, EMAIL_ALERTS, process_batch, interval)


def monitor_orders_before_customer(
    customers: DataFrame,
    customer_feed: DataFrame,
    order_feed: DataFrame,
    location: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain ``orders_before_customer``: order events that occurred before their customer existed.

    A finding has status orphan until its customer arrives, then resolved. A late event can only
    move the customer's arrival time earlier, so a finding that it clears never reappears.
    """
    if CUSTOMER_ARRIVALS not in open_snapshot(customers.sparkSession, location).tables:
        initial_arrivals = customers.selectExpr(
            "id AS customer_id", "CAST(NULL AS timestamp_ntz) AS arrived_at"
        )
        with publish(customers.sparkSession, location) as publication:
            publication.append_rows(
                CUSTOMER_ARRIVALS,
                initial_arrivals,
                range_partitioned_layout("customer_id"),
            )

    def process_batch(publication: Publication, batch_df: DataFrame) -> None:
        batch_df = materialize(batch_df.dropna(subset="customer_id").distinct())
        is_order = F.col("order_id").isNotNull()
        batch_arrivals = (
            batch_df.filter(~is_order)
            .groupBy("customer_id")
            .agg(F.min("arrived_at").alias("arrived_at"))
        )
        publication.append_rows(
            CUSTOMER_ARRIVALS, batch_arrivals, range_partitioned_layout("customer_id")
        )
        arrivals = filter_by_keys(
            publication.current.read(CUSTOMER_ARRIVALS), batch_df.select("customer_id")
        )

        stored_findings = publication.current.read_or(
            EARLY_ORDERS, like=batch_df.withColumn("status", F.lit(""))
        )
        previous_findings = materialize(
            filter_by_keys(
                stored_findings, batch_df.filter(~is_order).select("customer_id")
            )
        )
        order_events = (
            batch_df.filter(is_order)
            .select(*orders.columns)
            .union(previous_findings.select(*orders.columns))
        )
        current_findings = materialize(
            _find_orders_before_customer(order_events, arrivals)
        )
        upserts = materialize(current_findings.subtract(previous_findings))
        stale_keys = (
            previous_findings.subtract(current_findings)
            .union(upserts)
            .select("change_id")
            .distinct()
        )
        publication.revise_rows(
            EARLY_ORDERS,
            stale_keys,
            upserts,
            range_partitioned_layout("customer_id", "change_id"),
        )

    orders = filter_upserts(order_feed).selectExpr(
        "change_id", "id AS order_id", "customer_id", "changed_at"
    )
    signups = filter_upserts(customer_feed).selectExpr(
        "id AS customer_id", "changed_at AS arrived_at"
    )
    events = orders.unionByName(signups, allowMissingColumns=True)
    return publish_batches(events, location, EARLY_ORDERS, process_batch, interval)


def _find_orders_before_customer(
    order_events: DataFrame, arrivals: DataFrame
) -> DataFrame:
    """Return order events that precede their customer. Customers already in the source have a null arrival time."""
    arrived_at = F.col("arrived_at")
    arrival_aggs = F.min(arrived_at).alias("arrived_at"), F.bool_or(
        arrived_at.isNull()
    ).alias("in_source")
    first_arrivals = materialize(arrivals.groupBy("customer_id").agg(*arrival_aggs))
    joined_df = join_lookup_tables(
        order_events, {"customer_id": first_arrivals}, spread_by=["change_id"]
    ).filter("in_source IS NOT TRUE")
    status = F.when(arrived_at.isNull(), "orphan").when(
        arrived_at > F.col("changed_at"), "resolved"
    )
    return joined_df.select(
        *order_events.columns, arrived_at, status.alias("status")
    ).dropna(subset="status")
