"""Test identity resolution against brute-force references and evaluate the trained models on holdout data."""

import math
import random
import re
import statistics
from collections import Counter, defaultdict
from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from starwright.cleaning import (
    anomalies,
    categories,
    clean_load,
    duplicates,
    emails,
    matching,
)
from starwright.functions.text import EMAIL_PATTERN
from starwright.plans import cleaning, cleaning_sql, quality_sql, warehouse_sql
from starwright.sources.tables import Source, read_source, read_table
from tests.brute_force import components
from tests.small_shop import AS_OF, make_customer, small_source
from tests.support import (
    LARGE_DATA_SETTINGS,
    duck,
    sort_rows,
    get_physical_plan,
    rows_of,
    settings,
)


def compute_expected_clusters(customers, same_birthdate):
    first_id_by_contact = {}
    edges = [(row.id, row.id) for row in customers]
    for row in customers:
        digits = re.sub("[^0-9]", "", row.phone or "")
        contacts = [digits] if 8 <= len(digits) <= 15 and int(digits) else []
        contacts += (
            [row.email.lower()] if re.fullmatch(EMAIL_PATTERN, row.email or "") else []
        )
        if same_birthdate:
            contacts = [
                (contact, row.birthdate) for contact in contacts if row.birthdate
            ]
        edges += [
            (row.id, first_id_by_contact.setdefault(contact, row.id))
            for contact in contacts
        ]
    return components(edges)


def test_identity_clusters(spark, extract):
    expected = compute_expected_clusters(
        read_table(spark, extract, "src_customers").collect(), same_birthdate=False
    )
    assert rows_of(cleaning.customer_identity_clusters(spark, extract)) == expected


def test_merged_customers(spark, extract):
    source = read_source(spark, extract)
    accounts = {row.id: row for row in source.customers.collect()}
    totals_by_account = defaultdict(list)
    accounts_by_person = defaultdict(list)
    for line in source.orders.collect():
        totals_by_account[line.customer_id].append(
            max((line.quantity or 0) * (line.unit_price or 0), 0)
        )
    for account_id, person_id, _ in reversed(
        compute_expected_clusters(accounts.values(), same_birthdate=True)
    ):
        accounts_by_person[person_id].append(accounts[account_id])

    expected = []
    for person_id, newest_first in accounts_by_person.items():
        attributes = [
            next((row[name] for row in newest_first if row[name] is not None), None)
            for name in ("first_name", "last_name", "email", "phone", "country")
        ]
        line_totals = [
            total for row in newest_first for total in totals_by_account[row.id]
        ]
        expected.append(
            (
                person_id,
                len(newest_first),
                *attributes,
                len(line_totals),
                sum(line_totals),
            )
        )
    assert rows_of(cleaning.merge_duplicate_customers(spark, extract)) == sort_rows(
        expected
    )


def test_clean_load_accounts_for_every_line_and_passes_error_checks(
    spark, extract, location
):
    def run_sql(query):
        return duck(extract).sql(query).fetchall()

    repaired_sql = f"SELECT id, clean_email, phone, birthdate FROM src_customers JOIN ({cleaning_sql.REPAIRED_EMAILS})"
    accounts = [
        Row("id", "email", "phone", "birthdate")(*row)
        for row in run_sql(f"{repaired_sql} USING (id) ORDER BY id")
    ]
    person_by_account = {
        account_id: person_id
        for account_id, person_id, _ in compute_expected_clusters(
            accounts, same_birthdate=True
        )
    }
    surrogate_keys = {
        person_id: key
        for key, person_id in enumerate(sorted(set(person_by_account.values())), 1)
    }
    latest_emails = {
        person_by_account[row.id]: row.email for row in accounts if row.email
    }
    rejected = dict(
        run_sql(
            f"SELECT order_id, disposition FROM ({quality_sql.LINE_DISPOSITIONS}) WHERE errors > 0"
        )
    )
    rejected |= dict(
        run_sql(
            f"SELECT order_id, 'repeat' FROM ({cleaning_sql.DOUBLE_SUBMITTED_ORDERS})"
        )
    )
    facts_sql = f"SELECT id, customer_id, product_sk, date_sk, line_total FROM ({warehouse_sql.FACT_ORDERS})"
    loaded = [
        row
        for row in run_sql(f"{facts_sql} JOIN src_orders ON id = order_id ORDER BY id")
        if row[0] not in rejected
    ]
    expected = [(*rejection, *[None] * 7) for rejection in rejected.items()]
    for order_sk, (order_id, account_id, *rest) in enumerate(loaded, 1):
        person_id = person_by_account[account_id]
        expected.append(
            (
                order_id,
                "loaded",
                order_sk,
                surrogate_keys[person_id],
                person_id,
                latest_emails.get(person_id),
                *rest,
            )
        )

    cleaned = clean_load.clean_and_load(spark, extract, location, AS_OF)
    assert rows_of(clean_load.get_line_dispositions(cleaned)) == sort_rows(expected)
    assert rows_of(cleaned.read(clean_load.FINDINGS_BEFORE)) == sort_rows(
        run_sql(quality_sql.WAREHOUSE_FINDINGS)
    )
    errors = cleaned.read(clean_load.FINDINGS_AFTER).filter(
        "table_name = 'fact_orders' AND severity = 'ERROR'"
    )
    assert rows_of(errors, "affected") == [(0,)] * 6


def test_near_duplicate_join_salts_skewed_names(spark, as_if_large):
    last_name = "if(id < 1200, 'Ng', 'Ngo') AS last_name"
    accounts = spark.range(1203).selectExpr(
        "id", "'Ada' AS first_name", last_name, "DATE '1990-01-01' AS birthdate"
    )
    pairs = duplicates.near_duplicate_customers(accounts, AS_OF)
    assert rows_of(pairs.groupBy("distance").count()) == [
        (0, 1200 * 1199 // 2 + 3),
        (1, 3 * 1200),
    ]
    assert "_salt" in get_physical_plan(pairs)


def test_clipped_price_ranges_contain_no_outliers(spark, extract):
    prices = defaultdict(list)
    for row in read_table(spark, extract, "src_products").filter("price > 0").collect():
        prices[(row.category or "").strip(" ") or "Uncategorised"].append(row.price)
    ranges = cleaning.clip_price_outliers(spark, extract).collect()
    assert {row.category: row.products for row in ranges} == {
        name: len(values) for name, values in prices.items()
    }
    for row in ranges:
        inliers = [
            float(price)
            for price in prices[row.category]
            if row.min_price <= price <= row.max_price
        ]
        assert (row.kept, row.mean_price) == (
            len(inliers),
            pytest.approx(statistics.mean(inliers)),
        )
        assert (
            len(inliers) == 1
            or max(abs(price - row.mean_price) for price in inliers)
            <= 3 * row.stddev_price
        )


def test_email_repair_is_idempotent(spark, extracts):
    once = emails.repair_emails(read_table(spark, extracts["odd"], "src_customers"))
    twice = emails.repair_emails(once.selectExpr("id", "clean_email AS email"))
    assert rows_of(twice, "id", "clean_email") == rows_of(once, "id", "clean_email")


def test_every_product_gets_a_label_from_the_training_set(spark, extract):
    rows = cleaning.predict_missing_category(spark, extract).collect()
    train_labels = {row.label for row in rows if row.role == "train"}
    assert len(rows) == read_table(spark, extract, "src_products").count()
    for row in rows:
        assert row.role == (
            "fill"
            if row.label is None
            else "test" if row.product_id % 5 == 0 else "train"
        )
        assert row.predicted in train_labels and 0 <= row.confidence <= 1


@pytest.mark.parametrize(("scale", "accuracy"), [("sf0.01", 0.5), ("sf0.1", 0.75)])
def test_category_accuracy_on_holdout_products(spark, data_dir, scale, accuracy):
    predictions = categories.predict_categories(
        read_table(spark, f"{data_dir}/{scale}", "src_products")
    )
    assert (
        categories.evaluate_holdout_accuracy(predictions).first().accuracy >= accuracy
    )


def test_many_singleton_labels_do_not_degrade_accuracy_or_calibration(spark, data_dir):
    products = read_table(spark, f"{data_dir}/sf0.1", "src_products")
    copies = (
        products.orderBy("id")
        .limit(10_000)
        .withColumn("id", F.explode(F.expr("array(-5 * id - 1, -5 * id - 2)")))
    )
    predictions = categories.predict_categories(
        products.union(copies.withColumn("category", F.expr("'stray' || id")))
    )
    train_labels = predictions.filter("role = 'train'").selectExpr("label AS predicted")
    assert predictions.join(train_labels, "predicted", "left_anti").isEmpty()
    accuracy = categories.evaluate_holdout_accuracy(predictions).first().accuracy
    assert accuracy >= 0.8
    assert predictions.filter("role = 'test'").agg(F.avg("confidence")).first()[
        0
    ] == pytest.approx(accuracy, abs=0.03)


def make_skewed_catalogue():
    """Generate (id, name, category, price) rows: 300 categories of 1 to 120 products with a mostly shared vocabulary."""
    rng = random.Random(0)
    words = [first + second for first in "abcdefghijkl" for second in "mnopqrstuv"]
    rows = [(None, None, None), ("unheard of", None, 1e9), (" ".join(words), None, 3.0)]
    for category_id in range(300):
        item = rng.choice(words[12:])
        styles = rng.sample(words[:12], 3)
        price = 3.0 * 2 ** rng.randrange(4)
        for _ in range(max(120 // (category_id + 1), 1 + category_id % 8)):
            name = " ".join(
                rng.sample([item, *styles, rng.choice(words)], rng.randrange(5))
            )
            rows.append((name, f"kind {category_id}", price * rng.choice([1, 1, 2])))
    return [(product_id, *row) for product_id, row in enumerate(rows)]


def predict_labels_brute_force(rows):
    """Score every label with naive Bayes and return the (predicted label, confidence) for each product id."""
    terms = {
        key: {*(name or "").split(), price and math.floor(math.log2(price))}
        for key, name, _, price in rows
    }
    train_labels = {key: label for key, _, label, _ in rows if label and key % 5}
    label_counts = Counter(train_labels.values())
    term_counts = Counter(term for key in train_labels for term in terms[key])
    term_label_counts = Counter(
        (term, label) for key, label in train_labels.items() for term in terms[key]
    )

    def compute_cost(key, label):
        is_own_label = train_labels.get(key) == label
        cost = -round(1000 * math.log(label_counts[label] - is_own_label))
        for term in (
            term for term in terms[key] if term_counts[term] > (key in train_labels)
        ):
            smoothing = (
                categories.SMOOTHING_ROWS * term_counts[term] / len(train_labels)
            )
            cost += round(
                1000
                * math.log1p(
                    (label_counts[label] - is_own_label) / categories.SMOOTHING_ROWS
                )
            )
            cost -= round(
                1000
                * math.log1p(
                    (term_label_counts[term, label] - is_own_label) / smoothing
                )
            )
        return cost

    predictions, hits_by_bin = {}, defaultdict(list)
    for key in terms:
        costs = sorted(
            (compute_cost(key, label), label)
            for label in label_counts
            if label_counts[label] > (train_labels.get(key) == label)
        )
        best, margin = costs[0][1], (costs[1][0] - costs[0][0]) / 1000
        predictions[key] = (
            best,
            1 / (1 + math.exp(-margin)),
            (bin_hits := hits_by_bin[min(int(2 * margin), 12)]),
        )
        if label_counts[train_labels.get(key)] > 1:
            bin_hits.append(best == train_labels[key])
    return {
        key: (best, (sum(bin_hits) + prior) / (len(bin_hits) + 1))
        for key, (best, prior, bin_hits) in predictions.items()
    }


@pytest.mark.parametrize(
    "plan", [{}, LARGE_DATA_SETTINGS], ids=["small", "as_if_large"]
)
def test_predictions_match_brute_force_for_many_imbalanced_categories(spark, plan):
    rows = make_skewed_catalogue()
    products = spark.createDataFrame(
        rows, "id long, name string, category string, price double"
    )
    with settings(spark, plan):
        actual = categories.predict_categories(products).orderBy("product_id").collect()
    labels, confidences = zip(*predict_labels_brute_force(rows).values(), strict=True)
    assert tuple(row.predicted for row in actual) == labels
    assert tuple(row.confidence for row in actual) == pytest.approx(confidences)


def test_holdout_labels_and_partitioning_do_not_change_predictions(spark, shop):
    products = read_table(spark, shop, "src_products")
    relabelled = products.withColumn(
        "category", F.expr("if(id % 5 = 0, 'Other', category)")
    ).repartition(5)
    first, second = (
        categories.predict_categories(df).drop("label", "role")
        for df in (products, relabelled)
    )
    assert rows_of(first) == rows_of(second)


@pytest.mark.parametrize(
    ("product_id", "expected"), [(5, (None, None)), (6, ("toys", 1.0))]
)
def test_category_prediction_with_zero_or_one_training_label(
    spark, product_id, expected
):
    products = small_source(
        spark, products=[(product_id, None, None, "Toys", None, None, None)]
    ).products
    assert rows_of(
        categories.predict_categories(products), "predicted", "confidence"
    ) == [expected]


def test_every_pair_of_known_accounts_gets_a_score(spark, extract):
    known_ids = {
        row.id for row in read_table(spark, extract, "src_customers").collect()
    }
    reviews = read_table(spark, extract, "match_reviews").collect()
    scored = cleaning.learn_customer_matching(spark, extract).collect()
    expected = sort_rows(
        (row.review_id, row.same_person)
        for row in reviews
        if {row.left_id, row.right_id} <= known_ids
    )
    assert sort_rows(row[:2] for row in scored) == expected
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in scored
    )


@pytest.mark.parametrize(("scale", "accuracy"), [("sf0.01", 0.8), ("sf0.1", 0.88)])
def test_matching_accuracy_on_holdout_pairs(spark, data_dir, scale, accuracy):
    metrics = matching.evaluate_holdout_metrics(
        cleaning.learn_customer_matching(spark, f"{data_dir}/{scale}")
    ).first()
    assert min(metrics.accuracy, metrics.precision, metrics.recall) >= accuracy


def test_scores_ignore_pair_order_and_holdout_labels(spark, shop):
    reviews, customers = (
        read_table(spark, shop, name) for name in ("match_reviews", "src_customers")
    )
    flipped_label = "if(review_id % 5 = 0, NOT same_person, same_person) AS same_person"
    swapped = reviews.selectExpr(
        "review_id", "right_id AS left_id", "left_id AS right_id", flipped_label
    ).repartition(3)
    first, second = (
        matching.score_pairs(pairs, customers, AS_OF) for pairs in (reviews, swapped)
    )
    assert rows_of(first, "review_id", "score") == rows_of(second, "review_id", "score")


def test_every_line_gets_a_finite_anomaly_score(spark, extract):
    scores = cleaning.score_order_anomalies(spark, extract).filter(
        "score BETWEEN 0 AND 1e6"
    )
    assert rows_of(scores, "order_id") == rows_of(
        read_source(spark, extract).orders, "id"
    )


def test_extreme_outliers_do_not_mask_moderate_outliers(spark, shop):
    source = read_source(spark, shop)
    is_injected = F.col("id") % 200 == 0
    orders = source.orders.withColumn(
        "quantity", F.when(is_injected, 200).otherwise(F.col("quantity"))
    )
    scores = anomalies.score_orders(
        Source.of(source.customers, source.products, orders), AS_OF
    )
    prices = source.products.selectExpr("id AS product_id", "price")
    lines = orders.join(scores, F.col("id") == F.col("order_id")).join(
        prices, "product_id", "left"
    )
    is_clean = F.expr("defects = '' AND quantity <= 20 AND price BETWEEN 1 AND 2000")
    is_inflated = F.expr("price > 0 AND unit_price BETWEEN 5 * price AND 20 * price")
    anomaly_rates = (
        F.avg(F.when(condition, F.col("is_anomaly").cast("int")))
        for condition in (is_injected, is_inflated, is_clean)
    )
    injected_recall, inflated_recall, false_positive_rate = lines.agg(
        *anomaly_rates
    ).first()
    assert (
        injected_recall >= 0.9 and inflated_recall >= 0.9 and false_positive_rate < 0.01
    )


def test_quantity_anomalies_use_per_product_baselines(spark):
    def make_order(order_id, product_id, quantity):
        return (
            order_id,
            order_id % 20,
            product_id,
            quantity,
            Decimal(10),
            datetime(2024, 1, 1),
        )

    small_orders = [make_order(n, 1, 1 + n % 2) for n in range(200)]
    bulk_orders = [make_order(n, 2, 80 + n % 40) for n in range(200, 400)]
    source = small_source(
        spark,
        customers=[make_customer(key) for key in range(20)],
        products=[(key, None, None, None, Decimal(10), None, None) for key in (1, 2)],
        orders=[
            *small_orders,
            *bulk_orders,
            make_order(998, 1, 100),
            make_order(999, 2, 1),
        ],
    )
    flagged = anomalies.score_orders(source, AS_OF).filter("is_anomaly")
    assert rows_of(flagged, "order_id", "reason", "defects") == [
        (998, "quantity", ""),
        (999, "quantity", ""),
    ]
