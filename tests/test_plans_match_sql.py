"""Test that every job expressible in SQL returns the same columns, types and rows as its DuckDB reference query."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from starwright.plans import (
    analytics,
    analytics_sql,
    audit,
    audit_sql,
    changes,
    changes_sql,
    cleaning,
    cleaning_sql,
    exchange,
    exchange_sql,
    quality,
    quality_sql,
)
from starwright.sources.scratch import materialize
from tests.support import EXTRACT_SETTINGS, assert_matches_sql, settings

JOBS_AND_SQL = {
    exchange.ingest_order_csv: exchange_sql.ORDER_CSV_OUTCOMES,
    exchange.export_order_lines_json: exchange_sql.EXPORTED_LINES,
    analytics.dashboard_kpis: analytics_sql.KPIS,
    analytics.revenue_by_category: analytics_sql.REVENUE_BY_CATEGORY,
    analytics.orders_over_time: analytics_sql.MONTHLY_ORDERS,
    analytics.top_customers: analytics_sql.TOP_CUSTOMERS,
    analytics.dashboard_refresh: analytics_sql.DASHBOARD_PANELS,
    analytics.search_filter_options: analytics_sql.FILTER_OPTIONS,
    analytics.search_customers: analytics_sql.CUSTOMER_SEARCH_RESULTS,
    analytics.search_products: analytics_sql.PRODUCT_SEARCH_RESULTS,
    analytics.search_orders: analytics_sql.ORDER_SEARCH_RESULTS,
    analytics.flag_products: analytics_sql.PRODUCT_FLAGS,
    analytics.flag_order_lines: analytics_sql.ORDER_LINE_FLAGS,
    analytics.customer_spend_tiers: analytics_sql.SPEND_TIERS,
    analytics.reconcile_dashboard_revenue: analytics_sql.PANEL_RECONCILIATION,
    analytics.revenue_cube: analytics_sql.REVENUE_CUBE,
    analytics.category_revenue_growth: analytics_sql.CATEGORY_GROWTH,
    quality.customer_quality_checks: quality_sql.CUSTOMER_FINDINGS,
    quality.product_quality_checks: quality_sql.PRODUCT_FINDINGS,
    quality.order_quality_checks: quality_sql.ORDER_FINDINGS,
    quality.calendar_padding_checks: quality_sql.PADDED_CALENDAR_FINDINGS,
    quality.warehouse_quality_report: quality_sql.WAREHOUSE_FINDINGS,
    quality.quality_summary: quality_sql.FINDINGS_SUMMARY,
    quality.quality_by_table: quality_sql.FINDINGS_BY_TABLE,
    quality.run_user_rules: quality_sql.RULE_RESULTS,
    quality.quarantine_bad_orders: quality_sql.LINE_DISPOSITIONS,
    quality.order_defect_trend: quality_sql.DEFECT_TREND,
    quality.revenue_by_defect_set: quality_sql.DEFECT_SET_REVENUE,
    quality.price_distribution_drift: quality_sql.PRICE_DRIFT,
    audit.source_audit_report: audit_sql.SOURCE_FINDINGS,
    audit.audit_other_database: audit_sql.WHOLESALE_FINDINGS,
    audit.discover_schema: audit_sql.COLUMN_LISTING,
    audit.profile_completeness: audit_sql.COMPLETENESS,
    audit.find_duplicate_keys: audit_sql.DUPLICATE_KEYS,
    audit.check_value_ranges: audit_sql.VALUE_RANGES,
    audit.find_outliers_by_fences: audit_sql.FENCE_OUTLIERS,
    audit.find_outliers_by_zscore: audit_sql.Z_SCORE_OUTLIERS,
    audit.find_malformed_emails: audit_sql.MALFORMED_EMAILS,
    audit.find_bad_phone_numbers: audit_sql.INVALID_PHONES,
    audit.find_odd_skus: audit_sql.MALFORMED_SKUS,
    audit.find_orphan_orders: audit_sql.ORPHAN_ORDERS,
    audit.find_price_mismatches: audit_sql.PRICE_MISMATCHES,
    audit.profile_column_values: audit_sql.COLUMN_VALUES,
    audit.profile_text_shapes: audit_sql.TEXT_PATTERN_PROFILE,
    audit.discover_foreign_keys: audit_sql.KEY_CONTAINMENT,
    audit.approx_frequent_values: audit_sql.FREQUENT_VALUES,
    changes.append_orders_with_new_ids: changes_sql.APPENDED_ORDERS,
    changes.upsert_dim_customer: changes_sql.MERGED_CUSTOMERS,
    changes.upsert_dim_product: changes_sql.MERGED_PRODUCTS,
    changes.merge_fact_orders: changes_sql.MERGED_FACTS,
    changes.rekey_late_customers: changes_sql.REKEYED_FACTS,
    changes.apply_change_feeds: changes_sql.UPDATED_SUMMARY,
    changes.serve_merged_warehouse: changes_sql.MERGED_PANELS,
    changes.dim_product_history: changes_sql.PRODUCT_HISTORY,
    changes.price_mismatch_at_order_time: changes_sql.MISMATCHES_AT_ORDER_TIME,
    changes.stream_monthly_revenue: changes_sql.CURRENT_MONTHLY_REVENUE,
    changes.stream_daily_quality: changes_sql.DAILY_FEED_QUALITY,
    changes.stream_duplicate_emails: changes_sql.SHARED_EMAILS,
    changes.stream_orders_before_customer: changes_sql.ORDERS_BEFORE_CUSTOMER,
    cleaning.repair_customer_emails: cleaning_sql.REPAIRED_EMAILS,
    cleaning.find_double_submitted_orders: cleaning_sql.DOUBLE_SUBMITTED_ORDERS,
    cleaning.find_near_duplicate_customers: cleaning_sql.NEAR_DUPLICATE_CUSTOMERS,
}


@pytest.fixture(scope="module")
def results(request, spark, extracts):
    """Yield a future for the materialized result of each selected job on each extract.

    Small jobs spend most of their time waiting, so several run concurrently.
    """

    def run_job(job, name):
        session = spark.newSession()
        with settings(session, EXTRACT_SETTINGS[name]):
            return materialize(job(session, extracts[name]))

    selected_cases = (
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    )
    pool = ThreadPoolExecutor(4)
    yield {
        (case["job"], case["name"]): pool.submit(run_job, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", EXTRACT_SETTINGS)
@pytest.mark.parametrize("job", JOBS_AND_SQL, ids=lambda job: job.__name__)
def test_job_matches_sql(results, extracts, job, name):
    assert_matches_sql(results[job, name].result(), JOBS_AND_SQL[job], extracts[name])
