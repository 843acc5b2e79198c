"""Tests for auditing arbitrary tables: profiling reports, approximate statistics, and user-defined and suggested rules."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from starwright.audit import estimates, profile
from starwright.audit.suggest import suggest_rules
from starwright.operators.sizing import local_table
from starwright.plans import audit as audit_plans
from starwright.plans.quality import order_defect_trend, sampled_defect_rates
from starwright.quality.rules import run_rules
from starwright.sources.tables import discover_tables, read_source
from tests.small_shop import AS_OF, small_source
from tests.support import assert_count_within_tolerance, collect_column, duck, rows_of

SPECIAL_CHARS_NAME = "a.b|<c> `d`"


@pytest.fixture
def unfamiliar(spark):
    rows = [
        (n, "someone@example.com", 1.0, [n], date(2020, 1, 1), True, n % 3)
        for n in range(20)
    ]
    rows += [
        (0, "nobody", -500.0, None, date(1800, 1, 1), None, 9),
        (None, None, float("nan"), [], None, False, None),
    ]
    schema = "key long, workEmail string, odd double, tags array<long>, day date, flag boolean, team int"
    people_df = local_table(spark, rows, schema).withColumnsRenamed(
        {"odd": SPECIAL_CHARS_NAME, "team": "team.id"}
    )
    return {"people": people_df, "teams": spark.range(3)}


@pytest.mark.parametrize(
    "report",
    [
        profile.describe_schema,
        profile.completeness,
        profile.column_values,
        estimates.distinct_counts,
        estimates.frequent_values,
        lambda tables: suggest_rules(tables, AS_OF),
    ],
)
def test_profiles_handle_unusual_column_names_and_types(unfamiliar, report):
    assert SPECIAL_CHARS_NAME in collect_column(report(unfamiliar), "column_name")


def test_discovers_tables_in_directory(spark, extracts, tmp_path):
    assert {"src_orders", "events"} <= set(discover_tables(spark, extracts["empty"]))
    with pytest.raises(FileNotFoundError):
        discover_tables(spark, str(tmp_path))


def test_distinct_estimates_are_within_tolerance(spark, extract):
    rows = audit_plans.approx_distinct_profile(spark, extract).collect()
    assert len(rows) == 21
    for table, column, non_null_count, estimate in rows:
        exact_sql = f"SELECT count({column}), count(DISTINCT {column}) FROM {table}"
        [(exact_non_null, exact_distinct)] = duck(extract).sql(exact_sql).fetchall()
        assert (non_null_count, estimate) == (
            exact_non_null,
            pytest.approx(exact_distinct, rel=0.05, abs=2),
        )
        assert min(non_null_count, 1) <= estimate <= non_null_count


def test_distinct_estimates_do_not_depend_on_partitioning(spark):
    df = spark.range(300_000).selectExpr("id DIV 2 AS value")
    single_partition, multi_partition = (
        rows_of(estimates.distinct_counts({"t": df.repartition(n)})) for n in (1, 7)
    )
    assert single_partition == multi_partition


def test_finds_frequent_value_in_mostly_null_column(spark):
    sparse_df = spark.range(200_000).selectExpr(
        "CASE WHEN id % 5000 = 0 THEN -1 WHEN id % 50 = 0 THEN id END AS value"
    )
    assert rows_of(estimates.frequent_values({"t": sparse_df})) == [
        ("t", "value", "-1", 40, 4000)
    ]


def test_approx_quartiles_have_bounded_rank_error_and_exact_outlier_counts(
    spark, extract
):
    rows = audit_plans.approx_outlier_fences(spark, extract).collect()
    assert len(rows) == 4
    for table, column, non_null_count, q1, median, q3, n_below, n_above in rows:
        source_rows = duck(extract).sql(f"SELECT {column} FROM {table}").fetchall()
        values = [value for (value,) in source_rows if value is not None]
        assert non_null_count == len(values)
        if not values:
            assert (q1, median, q3, n_below, n_above) == (None, None, None, 0, 0)
            continue
        rank_tolerance, fence_offset = non_null_count / 1000 + 1, Decimal("1.5") * (
            q3 - q1
        )
        for quantile, estimate in ((0.25, q1), (0.5, median), (0.75, q3)):
            first_rank = sorted(values).index(estimate) + 1
            assert (
                first_rank - rank_tolerance
                <= quantile * non_null_count
                <= first_rank + values.count(estimate) - 1 + rank_tolerance
            )
        assert (n_below, n_above) == (
            sum(v < q1 - fence_offset for v in values),
            sum(v > q3 + fence_offset for v in values),
        )


def test_sampled_defect_rates_approximate_full_table_rates(spark, extract):
    exact_counts = dict(
        order_defect_trend(spark, extract).groupBy("defect").sum("affected").collect()
    )
    rows = sampled_defect_rates(spark, extract).collect()
    assert [row.total_rows for row in rows] == [
        read_source(spark, extract).orders.count()
    ] * 8
    for defect, n_total, n_sampled, n_affected, rate, margin in rows:
        assert_count_within_tolerance(n_sampled, n_total / 10)
        assert_count_within_tolerance(n_affected, exact_counts.get(defect, 0) / 10)
        expected = (
            (n_affected / n_sampled, 1.96 * (rate * (1 - rate) / n_sampled) ** 0.5)
            if n_sampled
            else (None, None)
        )
        assert (rate, margin) == pytest.approx(expected)


def test_regex_date_and_foreign_key_rules(spark):
    rules = [
        (1, "src_products", "sku", "matches", "SKU-[0-9]+", None, None, None),
        (2, "src_products", "sku", "matches", "SKU-[", None, None, None),
        (3, "src_orders", "ordered_at", "not_after", None, AS_OF, None, None),
        (
            4,
            "src_customers",
            "birthdate",
            "not_before",
            None,
            date(1900, 1, 1),
            None,
            None,
        ),
        (5, "src_orders", "product_id", "refers_to", None, None, "src_products", "id"),
        (6, "src_orders", "product_id", "refers_to", None, None, "src_products", "sku"),
        (7, "src_orders", "quantity", "not_after", None, AS_OF, None, None),
    ]
    base_schema = "rule_id long, table_name string, column_name string, kind string, pattern string, day date"
    rules_df = local_table(
        spark, rules, f"{base_schema}, parent_table string, parent_column string"
    )
    results_df = run_rules(rules_df, small_source(spark).tables())
    assert rows_of(results_df, "rule_id", "affected") == list(
        enumerate([1, None, 1, 1, 1, None, None], 1)
    )


def test_runs_large_rule_set_with_duplicates(spark, monkeypatch):
    monkeypatch.setattr("starwright.quality.rules.RULES_PER_PLAN", 150)
    rules = [(n, "t", "id", "max", Decimal(n % 250)) for n in range(120_000)]
    schema = "rule_id long, table_name string, column_name string, kind string, bound decimal"
    results_df = run_rules(local_table(spark, rules, schema), {"t": spark.range(250)})
    assert rows_of(results_df, "rule_id", "affected") == [
        (n, 249 - n % 250) for n in range(120_000)
    ]


def test_allowed_values_and_foreign_key_inference_thresholds_are_configurable(spark):
    tables = {
        "t": spark.range(3000).selectExpr("id % 50 AS x", "'v' || id % 150 AS code"),
        "u": spark.range(50),
    }

    def get_suggested_kinds(**thresholds):
        return {"one_of", "refers_to"} & set(
            collect_column(suggest_rules(tables, AS_OF, **thresholds), "kind")
        )

    assert (
        get_suggested_kinds(),
        get_suggested_kinds(max_listed_values=150, min_referring_values=50),
    ) == (set(), {"one_of", "refers_to"})


def test_suggested_rules_match_shop_constraints_and_are_runnable(spark, shop):
    tables = read_source(spark, shop).tables()
    suggested_df = suggest_rules(tables, AS_OF)
    rules = {(row.column_name, row.kind): row for row in suggested_df.collect()}
    parent_tables = {
        column: row.parent_table
        for (column, kind), row in rules.items()
        if kind == "refers_to"
    }
    assert parent_tables == {
        "customer_id": "src_customers",
        "product_id": "src_products",
    }
    assert rules["id", "unique"].severity == "ERROR"
    assert (
        rules["price", "min"].bound == 0
        and 20 <= rules["quantity", "max"].bound < 10_000
    )
    assert "Audio" in rules["category", "one_of"].allowed
    assert {
        ("email", "unique"),
        ("sku", "matches"),
        ("ordered_at", "not_after"),
    } <= set(rules)
    assert not {
        ("quantity", "unique"),
        ("email", "one_of"),
        ("id", "max"),
        ("name", "unique"),
    } & set(rules)
    names_df = local_table(spark, [("Zoë",), ("Иван",)], "name string")
    assert (
        names_df.filter(
            F.col("name").rlike(f"^(?:{rules['first_name', 'matches'].pattern})$")
        ).count()
        == 2
    )

    results_df = run_rules(suggested_df.drop("affected"), tables)
    assert rows_of(results_df, "rule_id", "affected") == rows_of(
        suggested_df, "rule_id", "affected"
    )


def test_suggested_rules_have_low_violation_rate_on_every_extract(spark, extract):
    assert all(
        row.affected_share <= 0.12
        for row in audit_plans.suggest_quality_rules(spark, extract).collect()
    )
