"""Tests for dashboard panels, search, labels and checks on the small shop's source tables and stored star schema."""

import pytest

from starwright.analytics import dashboard, labels, search
from starwright.plans.analytics import approx_active_customers
from starwright.plans.analytics_sql import EXACT_ACTIVE_CUSTOMERS
from starwright.quality import checks
from starwright.warehouse.dimensions import build_calendar
from starwright.warehouse.views import SourceWarehouse
from tests.small_shop import make_order_line, small_source
from tests.support import collect_column, duck, rows_of


@pytest.fixture(scope="module", params=["source", "stored"])
def warehouse(request, spark, stored):
    return stored if request.param == "stored" else SourceWarehouse(small_source(spark))


@pytest.mark.parametrize(
    ("orders", "expected"),
    [([], (0, None, 0, 2)), ([make_order_line(1, quantity=-1)], (1, 0, 1, 2))],
)
def test_revenue_is_null_only_without_order_lines(spark, orders, expected):
    assert dashboard.compute_kpis(
        SourceWarehouse(small_source(spark, orders=orders))
    ).collect() == [expected]


def test_padded_names_fail_both_calendar_checks(spark):
    findings = checks.run_checks(
        "dim_date", build_calendar(spark, padded_names=True), checks.calendar_checks()
    )
    assert collect_column(findings, "affected") == [3756, 4023]


def test_approx_active_customers_is_within_tolerance(spark, extract):
    estimates = rows_of(approx_active_customers(spark, extract))
    exact_counts = sorted(duck(extract).sql(EXACT_ACTIVE_CUSTOMERS).fetchall())
    assert estimates == [
        (period, n_lines, pytest.approx(count, rel=0.05, abs=2))
        for period, n_lines, count in exact_counts
    ]
