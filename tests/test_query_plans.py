"""Test the physical plan properties that matter at scale: scans, shuffles and Python execution."""

import re

import pytest

from starwright.analytics.search import filter_dimension
from starwright.plans import analytics, cleaning, quality, synth
from starwright.warehouse.views import SourceWarehouse
from tests.support import get_physical_plan, list_scratch_folders, settings


def test_hot_customer_key_is_salted_when_dimension_is_too_large_to_broadcast(
    spark, shop, request
):
    assert "_salt" not in get_physical_plan(analytics.flag_order_lines(spark, shop))
    request.getfixturevalue("as_if_large")
    assert re.search(
        r"hashpartitioning\(customer_key#\w+, _salt",
        get_physical_plan(analytics.flag_order_lines(spark, shop)),
    )


def test_filters_and_projections_are_pushed_down(spark, shop):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        monthly_plan = get_physical_plan(analytics.orders_over_time(spark, shop))
        customers = SourceWarehouse.at(spark, shop).customers
        search_plan = get_physical_plan(
            filter_dimension(customers, "vel", ["full_name", "email"], "country", "XA")
        )
    assert "GreaterThanOrEqual(ordered_at,2022-01-01T00:00)" in monthly_plan
    assert (
        "ReadSchema: struct<quantity:int,unit_price:decimal(10,2),ordered_at:timestamp_ntz>"
        in monthly_plan
    )
    assert "EqualTo(country,XA)" in search_plan


@pytest.mark.parametrize(
    "job",
    [
        synth.generate_customers,
        synth.generate_products,
        synth.generate_orders,
        cleaning.score_order_anomalies,
    ],
)
def test_filters_on_computed_columns_compile_without_codegen_fallback(spark, shop, job):
    with settings(spark, {"spark.sql.codegen.fallback": "false"}):
        result = job(spark, shop)
        assert (
            result.filter(
                " AND ".join(f"string({name}) != 'x'" for name in result.columns)
            ).count()
            > 0
        )


@pytest.mark.parametrize(
    "job",
    [analytics.search_customers, analytics.search_products, analytics.search_orders],
)
def test_searches_skip_dimension_numbering_and_leave_no_scratch_tables(
    spark, shop, as_if_large, job
):
    folders_before = list_scratch_folders(spark)
    assert "Window" not in get_physical_plan(job(spark, shop))
    assert list_scratch_folders(spark) == folders_before


def test_order_checks_share_a_single_scan(spark, shop):
    assert (
        get_physical_plan(quality.order_quality_checks(spark, shop)).count(
            "src_orders.parquet"
        )
        == 1
    )
