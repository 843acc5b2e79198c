"""Tests that generated and injected defects match their expected rates and ranges, and are deterministic per seed."""

import re
import statistics
from collections import Counter
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from starwright.functions.text import EMAIL_PATTERN
from starwright.operators.reshape import row_counts
from starwright.operators.sizing import local_table
from starwright.plans import synth
from starwright.sources.store import open_snapshot
from starwright.sources.tables import read_source, read_table
from starwright.synth import generate, inject
from starwright.synth.vocabulary import CATEGORIES
from tests.small_shop import AS_OF, small_source
from tests.support import (
    assert_count_within_tolerance,
    collect_column,
    get_physical_plan,
    rows_of,
)

ROW_COUNT = 30_000


def assert_rates(labels, **rates):
    """Assert that each named label occurs at its expected rate and all remaining labels are None."""
    counts = Counter(labels)
    assert set(counts) <= {None, *rates}
    for label, rate in rates.items():
        assert_count_within_tolerance(counts[label], rate * counts.total())


def assert_value_distribution(values, default_range, null=0.0, **buckets):
    """Assert the rates of nulls and each ``(rate, low, high)`` bucket; other values must be in ``default_range``."""

    def classify(value):
        if value is None:
            return "null"
        all_buckets = {None: (0, *default_range), **buckets}
        return next(
            (
                name
                for name, (_, low, high) in all_buckets.items()
                if low <= value <= high
            ),
            "stray",
        )

    rates = {name: rate for name, (rate, _, _) in buckets.items()}
    assert_rates(map(classify, values), **rates, **({"null": null} if null else {}))


def test_generated_customers(spark):
    df = generate.generate_customers(spark, ROW_COUNT, 42, AS_OF)
    (
        ids,
        first_names,
        last_names,
        emails,
        phones,
        birthdates,
        signup_dates,
        countries,
    ) = zip(*rows_of(df))
    assert ids == tuple(range(1, ROW_COUNT + 1))
    assert "Exchange" not in get_physical_plan(df)
    for values, rate in (
        (first_names, 0.03),
        (last_names, 0.03),
        (countries, 0.03),
        (phones, 0.02),
    ):
        assert_count_within_tolerance(values.count(None), rate * ROW_COUNT)
    assert_count_within_tolerance(
        list(zip(first_names, last_names)).count((None, None)), 0.03 * 0.03 * ROW_COUNT
    )
    assert all(
        8 <= sum(map(str.isdigit, phone)) <= 15 for phone in filter(None, phones)
    )

    far_future = (0.02, date(2099, 12, 31), date(2099, 12, 31))
    far_past = (0.02, date(1880, 1, 1), date(1880, 1, 1) + timedelta(3650))
    assert_value_distribution(
        birthdates,
        (date(1945, 6, 30), date(2007, 6, 30)),
        future=far_future,
        past=far_past,
    )
    assert_value_distribution(
        signup_dates, (date(2020, 1, 1), AS_OF), future=far_future
    )

    seen, labels = set(), []
    for email in emails:
        if email is None:
            labels.append("null")
        elif re.fullmatch(EMAIL_PATTERN, email):
            labels.append("copy" if email in seen else None)
            seen.add(email)
        else:
            defect_patterns = {
                "no_at": "-at-",
                "double_at": "@@",
                "spaces": " @ ",
                "no_domain": "@$",
            }
            labels.append(
                next(
                    name
                    for name, pattern in defect_patterns.items()
                    if re.search(pattern, email)
                )
            )
    assert_rates(
        labels,
        null=0.08,
        copy=0.04,
        no_at=0.01,
        double_at=0.01,
        spaces=0.01,
        no_domain=0.01,
    )


def test_generated_products(spark):
    products = generate.generate_products(spark, ROW_COUNT, 42, AS_OF)
    ids, skus, names, categories, prices, stock_levels, created_timestamps = zip(
        *rows_of(products)
    )
    donor_ids = {
        product_id: int(sku[4:])
        for product_id, sku in zip(ids, skus)
        if sku not in (None, f"SKU-{product_id:04d}")
    }
    assert all(
        donor_id < product_id and skus[donor_id - 1] == skus[product_id - 1]
        for product_id, donor_id in donor_ids.items()
    )
    for count in (len(donor_ids), skus.count(None), names.count(None)):
        assert_count_within_tolerance(count, 0.05 * ROW_COUNT)
    assert_rates(categories, **dict.fromkeys(CATEGORIES, 0.97 / 8))
    assert_value_distribution(
        prices,
        (Decimal("0.99"), Decimal("1999.99")),
        null=0.05,
        negative=(0.05, -100, Decimal("-0.01")),
        zero=(0.05, 0, 0),
        extreme=(0.02, 50_000, 999_999),
    )
    assert_value_distribution(stock_levels, (0, 500), negative=(0.05, -50, -1))
    assert (min(stock_levels), max(stock_levels), set(created_timestamps)) == (
        -50,
        500,
        {datetime(2025, 6, 30)},
    )


def test_generated_orders(spark):
    source = small_source(spark)
    order_lines = generate.generate_orders(
        source.customers, source.products, ROW_COUNT, 42, AS_OF
    ).collect()
    ids, customer_ids, product_ids, quantities, _, timestamps = zip(*order_lines)
    assert sorted(ids) == list(range(1, ROW_COUNT + 1))
    assert_value_distribution(
        customer_ids,
        (20, 50),
        null=0.04,
        first=(0.92 / 5, 10, 10),
        orphan=(0.04, 51, 2**63),
    )
    assert_value_distribution(product_ids, (1, 4), null=0.04, last=(0.96 / 5, 5, 5))
    assert_value_distribution(
        quantities,
        (1, 20),
        zero=(0.05, 0, 0),
        negative=(0.05, -20, -1),
        extreme=(0.02, 10_000, 99_999),
    )
    future = (0.04, datetime(2025, 7, 1), datetime(2030, 6, 30))
    assert_value_distribution(
        timestamps,
        (datetime(2022, 1, 1), datetime(2025, 6, 30, 23, 59, 59)),
        null=0.03,
        future=future,
    )

    def get_unit_prices(*selected_product_ids):
        return [
            line.unit_price
            for line in order_lines
            if line.product_id in selected_product_ids
        ]

    assert_value_distribution(
        get_unit_prices(1), (10, 10), negated=(0.05, -20, -1), inflated=(0.05, 50, 200)
    )
    assert_value_distribution(
        get_unit_prices(2),
        (-20, -20),
        negated=(0.05, 2, 40),
        inflated=(0.05, -400, -100),
    )
    for unpriced_product_id in (3, 4, None):
        assert_value_distribution(
            get_unit_prices(unpriced_product_id),
            (1, 4000),
            negated=(0.05, -400, Decimal("-0.1")),
        )
        assert 80 < statistics.median(get_unit_prices(unpriced_product_id)) < 120


def test_generated_source_depends_on_seed_not_partitioning(
    spark, location, monkeypatch
):
    def generate_tables(seed):
        return list(
            map(
                rows_of,
                generate.generate_source(spark, location, AS_OF, 90, seed)
                .tables()
                .values(),
            )
        )

    baseline = generate_tables(1)
    monkeypatch.setattr(generate, "ROWS_PER_TASK", 20)
    assert generate_tables(1) == baseline
    assert [len(table) for table in baseline] == [90, 30, 270]
    assert all(table != other for table, other in zip(baseline, generate_tables(2)))


def test_seed_warehouse_writes_default_row_counts_to_shared_location(spark, location):
    _, star = generate.seed_warehouse(spark, location, location, AS_OF)
    counts = dict(
        row_counts(read_source(spark, location).tables() | star.tables()).collect()
    )
    assert list(counts.values()) == [200, 66, 600, 4384, 201, 67, 600]


def test_seed_warehouse_aborts_when_source_generation_fails(spark, tmp_path):
    with pytest.raises(ValueError):
        generate.seed_warehouse(
            spark, f"{tmp_path}/source", f"{tmp_path}/star", AS_OF, rows=-1
        )
    assert not open_snapshot(spark, f"{tmp_path}/star").tables


def test_seeded_row_counts_scale_with_extract(spark, extract):
    customer_count = read_table(spark, extract, "src_customers").count()
    product_count = max(20, customer_count // 3)
    assert rows_of(synth.seed_and_build_warehouse(spark, extract)) == [
        ("customers", customer_count, None),
        ("dim_customer", customer_count + 1, None),
        ("dim_date", 4384, None),
        ("dim_product", product_count + 1, None),
        ("fact_orders", 3 * customer_count, 0),
        ("orders", 3 * customer_count, None),
        ("products", product_count, None),
    ]


def test_generators_match_extract_size_and_schema(spark, extract):
    customers, products, orders = read_source(spark, extract).tables().values()
    for generator, source_df in (
        (synth.generate_customers, customers),
        (synth.generate_products, products),
    ):
        assert (
            generator(spark, extract).dtypes,
            len(generator(spark, extract).collect()),
        ) == (source_df.dtypes, source_df.count())
    order_lines = synth.generate_orders(spark, extract)
    assert dict(order_lines.dtypes) == {
        **dict(orders.dtypes),
        "unit_price": "decimal(12,2)",
    }
    assert len(order_lines.collect()) == 3 * customers.count()


def test_stored_source_has_expected_null_rates(spark, shop):
    null_percentages = {
        "phone": 2,
        "email": 8,
        "sku": 5,
        "name": 5,
        "price": 5,
        "customer_id": 4,
        "product_id": 4,
    }
    null_percentages |= dict.fromkeys(
        ["first_name", "last_name", "country", "category", "ordered_at"], 3
    )
    report = synth.generate_dirty_source(spark, shop).collect()
    assert len(report) == 21
    assert {row.column_name for row in report if row.null_count} == set(
        null_percentages
    )
    for row in report:
        assert_count_within_tolerance(
            row.null_count,
            null_percentages.get(row.column_name, 0) * row.row_count / 100,
        )


def test_injected_nulls(spark, extract):
    rows = synth.inject_nulls(spark, extract).collect()
    for column, rate in (("email", 0.08), ("phone", 0.02)):
        assert all(row[f"dirty_{column}"] in (None, row[column]) for row in rows)
        null_flags = [
            row[f"dirty_{column}"] is None for row in rows if row[column] is not None
        ]
        assert_count_within_tolerance(sum(null_flags), rate * len(null_flags))
    dirty_pairs = [
        (row.dirty_email, row.dirty_phone)
        for row in rows
        if None not in (row.email, row.phone)
    ]
    assert_count_within_tolerance(
        dirty_pairs.count((None, None)), 0.08 * 0.02 * len(dirty_pairs)
    )


def test_duplicate_falls_back_to_first_clean_row_when_attempts_are_exhausted(
    spark, monkeypatch
):
    monkeypatch.setattr(generate, "_DONOR_TRIES", 0)
    email_counts = Counter(
        filter(
            None,
            collect_column(
                generate.generate_customers(spark, 5000, 42, AS_OF), "email"
            ),
        )
    )
    [duplicate_count] = [count for count in email_counts.values() if count > 1]
    assert_count_within_tolerance(duplicate_count, 0.04 * 5000)


def test_injected_malformed_emails(spark, extract):
    defect_transforms = {
        None: lambda email: email,
        "no_at": lambda email: email.replace("@", "-at-"),
        "no_domain": lambda email: email[: email.index("@") + 1],
        "double_at": lambda email: email.replace("@", "@@"),
        "spaces": lambda email: email.replace("@", " @ "),
    }
    rows = synth.inject_bad_emails(spark, extract).collect()
    assert all(
        row.dirty_email == defect_transforms[row.defect](row.email) for row in rows
    )
    assert all("@" in row.email for row in rows if row.defect)
    assert_rates(
        (row.defect for row in rows if "@" in (row.email or "")),
        **dict.fromkeys(filter(None, defect_transforms), 0.01),
    )


def test_injected_duplicates_copy_earlier_unmodified_row(spark, extract):
    rows_by_id = {
        row.id: row for row in synth.inject_duplicate_skus(spark, extract).collect()
    }
    assert len(rows_by_id) == read_table(spark, extract, "src_products").count()
    for row in rows_by_id.values():
        donor = rows_by_id.get(row.donor_id, row)
        assert row.dirty_sku == donor.sku and donor.donor_id is None
        assert donor is row or (donor.id < row.id and donor.sku is not None)
    assert_count_within_tolerance(
        sum(row.donor_id is not None for row in rows_by_id.values()),
        0.05 * len(rows_by_id),
    )


def test_inject_duplicates_skips_rows_without_eligible_donor(spark):
    df = local_table(
        spark, [(1, None), (2, "a"), (3, None), (4, "b")], "id long, sku string"
    )
    expected = [(1, None, None), (2, "a", None), (3, "a", 2), (4, "a", 2)]
    assert rows_of(inject.inject_duplicates(df, "sku", 1.0, seed=1)) == expected


def test_donors_are_sampled_uniformly_from_earlier_rows(spark):
    df = spark.range(1, ROW_COUNT).selectExpr("id", "string(id) AS sku")
    duplicates = inject.inject_duplicates(df, "sku", 0.2, seed=1).dropna().collect()
    quartiles = (f"quarter {4 * row.donor_id // row.id}" for row in duplicates)
    assert_rates(quartiles, **{f"quarter {n}": 0.25 for n in range(4)})


def test_injected_numeric_defects(spark, extract):
    df = synth.inject_numeric_defects(spark, extract)
    assert [dtype for _, dtype in df.dtypes[3:]] == [
        "int",
        "string",
        "decimal(12,2)",
        "string",
    ]
    quantity_ranges = {
        "zero": range(1),
        "negative": range(-20, 0),
        "extreme": range(10_000, 100_000),
    }
    price_factors = {"negated": (-2, Decimal("-0.1")), "inflated": (5, 20)}
    rows = df.collect()
    for row in rows:
        assert row.dirty_quantity in quantity_ranges.get(
            row.quantity_defect, [row.quantity]
        )
        if row.price_defect:
            low, high = sorted(
                row.unit_price * factor for factor in price_factors[row.price_defect]
            )
            assert low - Decimal("0.005") <= row.dirty_price <= high + Decimal("0.005")
        else:
            assert row.dirty_price == row.unit_price
    assert all(row.dirty_quantity is None for row in rows if row.quantity is None)
    rows_with_quantity = [row for row in rows if row.quantity is not None]
    assert_rates(
        (row.quantity_defect for row in rows_with_quantity),
        zero=0.05,
        negative=0.05,
        extreme=0.02,
    )
    assert_rates(
        (row.price_defect for row in rows if row.unit_price is not None),
        negated=0.05,
        inflated=0.05,
    )


def test_injected_date_defects(spark, extract):
    date_ranges = {
        "far_future": (datetime(2099, 12, 31), datetime(2099, 12, 31)),
        "far_past": (datetime(1880, 1, 1), datetime(1880, 1, 1) + timedelta(3650)),
        "near_future": (datetime(2025, 7, 1), datetime(2030, 6, 30)),
    }
    rows = synth.inject_date_defects(spark, extract).collect()
    assert all(
        date_ranges[row.defect][0] <= row.dirty <= date_ranges[row.defect][1]
        and row.original
        for row in rows
        if row.defect
    )
    assert all(row.dirty == row.original for row in rows if not row.defect)
    for column, rates in {
        "birthdate": {"far_future": 0.02, "far_past": 0.02},
        "signup_date": {"far_future": 0.02},
        "ordered_at": {"near_future": 0.04},
    }.items():
        assert_rates(
            (row.defect for row in rows if row.column_name == column and row.original),
            **rates,
        )


def test_injected_orphan_keys(spark, extract):
    customer_ids = set(
        collect_column(read_table(spark, extract, "src_customers"), "id")
    )
    rows = synth.inject_orphan_keys(spark, extract).collect()
    for row in rows:
        if row.injected:
            assert row.customer_id in customer_ids and row.dirty_customer_id not in {
                None,
                *customer_ids,
            }
        else:
            assert row.dirty_customer_id == row.customer_id
    assert_count_within_tolerance(
        sum(row.injected for row in rows),
        0.04 * sum(row.customer_id in customer_ids for row in rows),
    )


@pytest.mark.parametrize("ids", [[1, 2**63 - 1], [-(2**63), 1 - 2**63, 2**63 - 1]])
def test_inject_orphans_handles_ids_at_int64_bounds(spark, ids):
    df = local_table(spark, zip(ids, ids), "id long, parent long")
    dirty_df = inject.inject_orphans(df, "parent", df.select("id"), 1.0, seed=1)
    assert not {None, *ids} & set(collect_column(dirty_df, "parent"))


def test_injection_depends_on_seed_not_partitioning(spark):
    def collect_dirty_rows(seed, num_partitions):
        df = (
            spark.range(500).selectExpr("id", "id AS value").repartition(num_partitions)
        )
        return rows_of(inject.inject_nulls(df, "value", 0.3, seed))

    assert (
        collect_dirty_rows(1, 1) == collect_dirty_rows(1, 7) != collect_dirty_rows(2, 7)
    )


@pytest.mark.parametrize("rate", [-0.1, 1.1])
def test_injection_rejects_out_of_range_rates(spark, rate):
    with pytest.raises(ValueError):
        inject.inject_nulls(spark.range(1), "id", rate, seed=1)


def test_audit_detects_all_injected_defects(spark, extract):
    rates = dict.fromkeys(["zero_quantity", "negative_price"], 0.05)
    rates |= dict.fromkeys(["orphan_customer", "no_product", "future_date"], 0.04)
    results = synth.audit_finds_injected_defects(spark, extract).collect()
    order_line_count = read_table(spark, extract, "src_orders").count()
    assert [row.defect for row in results] == list(rates)
    for row in results:
        assert (row.missed, row.found_after) == (0, row.found_before + row.injected)
        assert row.found_before + row.eligible == order_line_count
        assert_count_within_tolerance(row.injected, rates[row.defect] * row.eligible)
