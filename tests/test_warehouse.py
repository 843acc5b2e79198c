"""Tests for loading, validating and updating the stored star schema."""

import sqlite3
from dataclasses import replace
from datetime import date

import pytest

from starwright import schemas
from starwright.analytics import search
from starwright.sources.store import compact, open_snapshot, publish
from starwright.warehouse import merges
from starwright.warehouse.dimensions import build_calendar
from tests.small_shop import (
    CUSTOMERS,
    ORDERS,
    PRODUCTS,
    feed,
    make_order_line,
    small_source,
)
from tests.support import rows_of


def collect_tables(spark, location):
    snapshot = open_snapshot(spark, location)
    return {name: rows_of(snapshot.read(name)) for name in snapshot.tables}


def test_calendar_uses_iso_weeks_with_calendar_years(spark):
    calendar_rows = rows_of(
        build_calendar(spark, date(2021, 1, 3), date(2021, 1, 3), padded_names=True)
    )
    assert calendar_rows == [
        (
            -1,
            None,
            None,
            "No Date",
            None,
            None,
            None,
            None,
            "No Date",
            None,
            None,
            None,
        ),
        (
            20210103,
            date(2021, 1, 3),
            1,
            "Sunday   ",
            3,
            3,
            53,
            1,
            "January  ",
            1,
            2021,
            True,
        ),
    ]


def test_append_orders_distinguishes_feed_ids_from_serial_ids(spark, location):
    with publish(spark, location) as publication:
        publication.replace_table("orders", small_source(spark).orders)
    original_files = set(open_snapshot(spark, location).read("orders").inputFiles())
    batch = [
        (1, make_order_line(900)),
        (2, make_order_line(800)),
        (3, make_order_line(101)),
    ]
    merges.append_orders(feed(spark, schemas.ORDER_FEED, *batch), location)
    merges.append_orders(
        feed(spark, schemas.ORDER_FEED, *batch, (4, make_order_line(110))), location
    )

    orders = open_snapshot(spark, location).read("orders")
    assert rows_of(orders.filter("id > 108"), "id", "feed_id") == [
        (109, None),
        (110, 900),
        (111, 800),
        (112, 110),
    ]
    assert original_files <= set(orders.inputFiles())
