"""Tests that streams handle late and duplicate events, and restart without losing or duplicating rows."""

from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from starwright import schemas
from starwright.plans.changes import stream_fact_load
from starwright.plans.warehouse_sql import FACT_ORDERS
from starwright.sources import store
from starwright.sources.store import open_snapshot
from starwright.sources.tables import read_source, read_table
from starwright.streaming import monitors, orders
from starwright.streaming.feeds import publish_batches, read_feed, replay_table
from tests.small_shop import make_customer, feed, make_order_line, small_source
from tests.support import (
    assert_matches_sql,
    collect_column,
    rows_of,
    list_scratch_folders,
    count_stored_rows,
)


class LandingFolder:
    """A streaming source folder where each delivery is written as one file and read as one micro-batch."""

    def __init__(self, spark, folder, schema):
        Path(folder).mkdir()
        self.spark = spark
        self.folder = str(folder)
        self.schema = schema

    def deliver_rows(self, df):
        df.coalesce(1).write.mode("append").parquet(self.folder)

    def deliver(self, *changes):
        self.deliver_rows(feed(self.spark, self.schema, *changes))

    def stream(self):
        return read_feed(self.spark, self.folder, self.schema, files_per_batch=1)


@pytest.fixture
def order_inbox(spark, tmp_path):
    return LandingFolder(spark, tmp_path / "orders", schemas.ORDER_FEED)


@pytest.fixture
def customer_inbox(spark, tmp_path):
    return LandingFolder(spark, tmp_path / "customers", schemas.CUSTOMER_FEED)


@pytest.fixture(params=["before publishing", "after publishing"])
def run_with_a_stop(request, monkeypatch):
    """Return a runner that injects a failure into a query's first micro-batch, then restarts the query."""
    create_text = store.create_text

    def fail_on_batch_commit(spark, file, marker):
        is_batch = "_batch" in marker
        if request.param == "after publishing" or not is_batch:
            create_text(spark, file, marker)
        if is_batch:
            raise InterruptedError

    def run(start_query):
        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            patch.setattr(store, "create_text", fail_on_batch_commit)
            start_query().awaitTermination()
        start_query().awaitTermination()

    return run


def test_streamed_fact_table_matches_batch_build(spark, extract):
    facts = stream_fact_load(spark, extract)
    assert_matches_sql(
        facts.drop("order_sk"),
        f"SELECT * EXCLUDE (order_sk) FROM ({FACT_ORDERS})",
        extract,
    )
    assert rows_of(facts, "order_sk") == list(zip(range(1, facts.count() + 1)))


@pytest.mark.parametrize(("files", "batches"), [(1, 4), (8, 4), (5, 5)])
def test_replay_emits_all_rows_across_multiple_batches(
    spark, shop, tmp_path, location, files, batches
):
    order_feed = read_table(spark, shop, "order_feed")
    batch_sizes = []
    order_feed.repartition(files).write.parquet(f"{tmp_path}/order_feed.parquet")
    stream = replay_table(spark, str(tmp_path), "order_feed", batches=4)
    publish_batches(
        stream,
        location,
        "sizes",
        lambda _, batch_df: batch_sizes.append(batch_df.count()),
    ).awaitTermination()
    assert (len(batch_sizes), sum(batch_sizes)) == (batches, order_feed.count())


def test_replay_preserves_arrival_order_and_sink_is_compacted(spark, shop, location):
    batches = []

    def append_to_log(publication, batch_df):
        batches.append(collect_column(batch_df, "change_id"))
        publication.append_rows("log", batch_df)

    publish_batches(
        replay_table(spark, shop, "order_feed"),
        location,
        "log",
        append_to_log,
        compact_every=2,
    ).awaitTermination()
    expected_ids = iter(
        collect_column(read_table(spark, shop, "order_feed"), "change_id")
    )
    assert all(
        sorted(batch) == sorted(next(expected_ids) for _ in batch) for batch in batches
    )
    snapshot = open_snapshot(spark, location)
    assert (len(batches), len(snapshot.paths("log")), snapshot.read("log").count()) == (
        3,
        2,
        sum(map(len, batches)),
    )


@pytest.mark.parametrize("stream", ["revenue", "emails", "early orders"])
def test_small_incremental_batch_does_not_rescan_source_or_rewrite_results(
    spark, data_dir, customer_inbox, order_inbox, location, as_if_large, stream
):
    source_dir = f"{data_dir}/sf0.001"

    def process_available_batches(source_filter):
        source = read_source(spark, source_dir)
        order_lines = source.orders.filter(source_filter)
        customers = source.customers.filter(source_filter)
        customer_stream = customer_inbox.stream()
        order_stream = order_inbox.stream()
        {
            "revenue": lambda: orders.track_monthly_revenue(
                order_lines, order_stream, location, date(2025, 9, 30)
            ),
            "emails": lambda: monitors.monitor_duplicate_emails(
                customers, customer_stream, location
            ),
            "early orders": lambda: monitors.monitor_orders_before_customer(
                customers, customer_stream, order_stream, location
            ),
        }[stream]().awaitTermination()

    customer_inbox.deliver_rows(read_table(spark, source_dir, "customer_feed"))
    order_inbox.deliver_rows(read_table(spark, source_dir, "order_feed"))
    process_available_batches(F.lit(True))
    rows_before = count_stored_rows(location)
    scratch_before = list_scratch_folders(spark)
    revenue_row_count = count_stored_rows(Path(location, orders.MONTHLY_REVENUE))

    customer_inbox.deliver(
        (1, make_customer(-7, "x@example.com")), (2, make_customer(-8, "x@example.com"))
    )
    order_inbox.deliver((3, make_order_line(-1, customer_id=-9)))
    process_available_batches(
        F.raise_error("The source must not be read again").isNull()
    )
    revenue_row_count = (
        count_stored_rows(Path(location, orders.MONTHLY_REVENUE)) - revenue_row_count
    )
    assert 0 < count_stored_rows(location) - rows_before - revenue_row_count <= 5
    assert list_scratch_folders(spark) == scratch_before


def test_interval_trigger_keeps_processing_new_files(spark, order_inbox, location):
    unthrottled_stream = read_feed(spark, order_inbox.folder, schemas.ORDER_FEED)
    query = monitors.monitor_daily_quality(
        unthrottled_stream, location, interval="100 milliseconds"
    )
    try:
        for day in (1, 2):
            order_inbox.deliver((day, make_order_line(day)))
            query.processAllAvailable()
            assert (
                open_snapshot(spark, location).read(monitors.DAILY_QUALITY).count()
                == day
            )
        assert "rocksdb" in query.lastProgress.json
    finally:
        query.stop()


def test_monthly_revenue_applies_corrections_and_ignores_stale_updates(
    spark, order_inbox, location, run_with_a_stop
):
    def start_query():
        order_lines = small_source(spark).orders
        return orders.track_monthly_revenue(
            order_lines, order_inbox.stream(), location, date(2025, 9, 30)
        )

    date_correction = (5, make_order_line(103, ordered_at=datetime(2025, 8, 1)))
    order_inbox.deliver(date_correction, (6, 104))
    start_query().awaitTermination()
    order_inbox.deliver(
        date_correction,
        (2, make_order_line(103, quantity=9)),
        (3, make_order_line(104)),
        (7, make_order_line(200, quantity=2)),
    )
    run_with_a_stop(start_query)
    monthly_revenue = rows_of(
        open_snapshot(spark, location).read(orders.MONTHLY_REVENUE)
    )
    assert monthly_revenue == [(2022, 1, 1, 20), (2025, 7, 2, 70), (2025, 8, 1, 10)]


def test_daily_quality_deduplicates_redelivered_events(
    spark, order_inbox, location, run_with_a_stop
):
    order_inbox.deliver((20, make_order_line(1, quantity=0)), (21, 1))
    order_inbox.deliver(
        (20, make_order_line(1, quantity=0)), (1, make_order_line(2, customer_id=None))
    )
    run_with_a_stop(
        lambda: monitors.monitor_daily_quality(order_inbox.stream(), location)
    )
    daily_quality = open_snapshot(spark, location).read(monitors.DAILY_QUALITY)
    expected = [(date(2025, 7, 1), 1, 0, 1), (date(2025, 7, 20), 1, 1, 0)]
    assert (
        rows_of(daily_quality, "feed_date", "entries", "zero_quantity", "no_customer")
        == expected
    )


def test_duplicate_email_monitor_matches_historical_emails(
    spark, customer_inbox, location, run_with_a_stop
):
    customer_inbox.deliver(
        (5, make_customer(7, "x@example.com")),
        (6, make_customer(7, "y@example.com")),
        (7, 7),
    )
    customer_inbox.deliver(
        (2, make_customer(8, "x@example.com")),
        (9, make_customer(50, "ADA@example.com")),
    )
    customers = small_source(spark).customers
    run_with_a_stop(
        lambda: monitors.monitor_duplicate_emails(
            customers, customer_inbox.stream(), location
        )
    )
    alerts = rows_of(open_snapshot(spark, location).read(monitors.EMAIL_ALERTS))
    assert alerts == [("x@example.com", 2, 7, datetime(2025, 7, 2))]


def test_late_arriving_customers_resolve_or_clear_orphans(
    spark, customer_inbox, order_inbox, location, run_with_a_stop
):
    def start_query():
        streams = customer_inbox.stream(), order_inbox.stream()
        return monitors.monitor_orders_before_customer(
            small_source(spark).customers, *streams, location
        )

    def collect_statuses():
        return rows_of(
            open_snapshot(spark, location).read(monitors.EARLY_ORDERS),
            "customer_id",
            "status",
        )

    order_events = [
        (10, make_order_line(1, 71)),
        (11, make_order_line(2, 72)),
        (12, make_order_line(3, 73)),
        (13, make_order_line(4, 10)),
    ]
    order_inbox.deliver(*order_events)
    start_query().awaitTermination()
    assert collect_statuses() == [(71, "orphan"), (72, "orphan"), (73, "orphan")]

    customer_inbox.deliver((20, make_customer(71)), (21, make_customer(72)))
    customer_inbox.deliver((11, make_customer(72)))
    order_inbox.deliver(*order_events)
    run_with_a_stop(start_query)
    assert collect_statuses() == [(71, "resolved"), (73, "orphan")]
