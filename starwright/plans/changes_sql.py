"""DuckDB SQL queries that reproduce the final results of the merge and streaming jobs."""

from starwright.plans.analytics_sql import DASHBOARD_PANELS
from starwright.plans.quality_sql import WAREHOUSE_FINDINGS
from starwright.plans.shared_sql import (
    AS_OF,
    DATE_KEY,
    FULL_NAME,
    LINE_TOTAL,
    WITH_LINES,
    last_entries,
)

_ENTRY_COLUMNS = "change_id, changed_at, deleted"

_CURRENT_ORDERS = f"""(
    SELECT * FROM src_orders ANTI JOIN order_feed USING (id)
    UNION ALL SELECT * EXCLUDE ({_ENTRY_COLUMNS}) FROM {last_entries("order_feed")} WHERE NOT deleted
)"""

APPENDED_ORDERS = """
SELECT (SELECT coalesce(max(id), 0) FROM src_orders) + row_number() OVER (ORDER BY changed_at, change_id) AS id,
       feed_id, customer_id, product_id, quantity, unit_price, ordered_at
FROM (
    SELECT *, id AS feed_id FROM order_feed ANTI JOIN src_orders USING (id) WHERE NOT deleted
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY changed_at, change_id) = 1
)
"""


def _merged_dimension_sql(
    entity: str, attributes: str, sentinel_attributes: str
) -> str:
    return f"""
    WITH upserts AS (SELECT * FROM {entity}_feed WHERE NOT deleted),
    members AS (
        SELECT * FROM src_{entity}s ANTI JOIN upserts USING (id)
        UNION ALL SELECT * EXCLUDE ({_ENTRY_COLUMNS}) FROM {last_entries("upserts")}
    )
    SELECT row_number() OVER (ORDER BY id NOT IN (SELECT id FROM src_{entity}s), id) AS {entity}_sk,
           id AS {entity}_id, {attributes},
           id IN (SELECT id FROM {last_entries(f"{entity}_feed")} WHERE deleted) AS is_deleted
    FROM members
    UNION ALL BY NAME SELECT 0 AS {entity}_sk, {sentinel_attributes}, false AS is_deleted
    """


MERGED_CUSTOMERS = _merged_dimension_sql(
    "customer",
    f"first_name, last_name, {FULL_NAME} AS full_name, email, phone, birthdate, signup_date, country",
    "'Unknown' AS full_name",
)

MERGED_PRODUCTS = _merged_dimension_sql(
    "product",
    "sku, name, category, price AS list_price, stock",
    "'UNKNOWN' AS sku, 'Unknown Product' AS name, 'Unknown' AS category",
)

MERGED_FACTS = f"""{WITH_LINES}, merged AS {_CURRENT_ORDERS},
keys AS (
    SELECT id, row_number() OVER (ORDER BY min(is_new), id) AS order_sk
    FROM (SELECT id, 0 AS is_new FROM src_orders UNION ALL SELECT id, 1 FROM merged) GROUP BY id
)
SELECT order_sk, id AS order_id, coalesce(customer_sk, 0) AS customer_sk, coalesce(product_sk, 0) AS product_sk,
       {DATE_KEY} AS date_sk, quantity, unit_price, {LINE_TOTAL} AS line_total
FROM merged JOIN keys USING (id) LEFT JOIN customers USING (customer_id) LEFT JOIN products USING (product_id)
"""

UPDATED_SUMMARY = f"""
WITH customers AS ({MERGED_CUSTOMERS}), products AS ({MERGED_PRODUCTS}), lines AS {_CURRENT_ORDERS},
span AS (
    SELECT make_date(least(2020, year(min(ordered_at))), 1, 1) AS first_day,
           make_date(greatest(2031, year(max(ordered_at))), 12, 31) AS last_day
    FROM (SELECT ordered_at FROM src_orders UNION ALL SELECT ordered_at FROM lines)
)
SELECT 'dim_date' AS table_name, last_day - first_day + 2 AS row_count, -1::BIGINT AS min_key,
       strftime(last_day, '%Y%m%d')::BIGINT AS max_key,
       (SELECT count(*) FROM lines WHERE ordered_at IS NULL) AS sentinel_facts, NULL::DECIMAL(38, 2) AS total_amount
FROM span
UNION ALL
SELECT 'dim_customer', count(*), 0, max(customer_sk),
       (SELECT count(*) FROM lines ANTI JOIN customers USING (customer_id)), NULL
FROM customers
UNION ALL
SELECT 'dim_product', count(*), 0, max(product_sk),
       (SELECT count(*) FROM lines ANTI JOIN products USING (product_id)), NULL
FROM products
UNION ALL
SELECT 'fact_orders', count(*), min(order_sk), max(order_sk), NULL, sum(line_total) FROM ({MERGED_FACTS})
"""

# Replaces WITH_LINES once the feeds are applied. Order lines of soft-deleted customers get a NULL
# customer_sk, so they are neither counted as orphans nor attributed to an active customer.
_WITH_MERGED_LINES = f"""
WITH all_customers AS ({MERGED_CUSTOMERS}), all_products AS ({MERGED_PRODUCTS}),
customers AS (SELECT * FROM all_customers WHERE customer_sk > 0 AND NOT is_deleted),
products AS (SELECT * FROM all_products WHERE product_sk > 0 AND NOT is_deleted),
lines AS (
    SELECT customer_id, product_id, quantity, unit_price, ordered_at, ordered_at::DATE AS order_date,
           {LINE_TOTAL} AS line_total, if(c.is_deleted, NULL, coalesce(customer_sk, 0)) AS customer_sk,
           coalesce(product_sk, 0) AS product_sk, full_name AS customer, country, category, list_price
    FROM {_CURRENT_ORDERS} LEFT JOIN all_customers c USING (customer_id) LEFT JOIN all_products USING (product_id)
)"""


def _rewrite_for_merged_tables(sql: str) -> str:
    return sql.replace(WITH_LINES, "").replace(AS_OF, "DATE '2025-09-30'")


MERGED_PANELS = f"""{_WITH_MERGED_LINES}, found AS (
    SELECT *, (SELECT count(*) FROM lines WHERE lines.product_id = p.product_id) AS orders
    FROM products p WHERE category = 'Audio' AND (name ILIKE '%k%5_%' OR sku ILIKE '%k%5_%')
    ORDER BY orders DESC, product_id LIMIT 50
)
{_rewrite_for_merged_tables(DASHBOARD_PANELS)}
UNION ALL SELECT 'checks', ordinal, check_name, affected, NULL FROM ({_rewrite_for_merged_tables(WAREHOUSE_FINDINGS)})
UNION ALL
SELECT 'product_search', (row_number() OVER (ORDER BY orders DESC, product_id))::INT, name, orders, list_price
FROM found
"""

_CUSTOMER_ARRIVALS = """(
    SELECT id AS customer_id, min(changed_at) AS arrived_at,
           (SELECT count(*) FROM src_customers) + row_number() OVER (ORDER BY id) AS customer_sk
    FROM customer_feed ANTI JOIN src_customers USING (id) WHERE NOT deleted GROUP BY id
)"""

REKEYED_FACTS = f"""
SELECT id AS order_id, customer_id, customer_sk, arrived_at FROM src_orders JOIN {_CUSTOMER_ARRIVALS} USING (customer_id)
"""

PRODUCT_HISTORY = """
WITH events AS (
    SELECT *, if(deleted, NULL, [sku, name, category, price::VARCHAR]) AS state
    FROM (SELECT DISTINCT * FROM product_feed UNION ALL BY NAME SELECT *, false AS deleted FROM src_products)
), changes AS (
    SELECT * FROM events
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY id ORDER BY changed_at NULLS FIRST, change_id)
)
SELECT id AS product_id, (count(state) OVER timeline)::INT AS version, sku, name, category, price AS list_price,
       changed_at AS valid_from, lead(changed_at) OVER timeline AS valid_to, valid_to IS NULL AS is_current
FROM changes
WINDOW timeline AS (PARTITION BY id ORDER BY changed_at NULLS FIRST, change_id)
QUALIFY NOT deleted
"""

MISMATCHES_AT_ORDER_TIME = f"""
SELECT * FROM (
    SELECT o.id AS order_id, o.product_id, o.ordered_at, o.unit_price,
           CASE WHEN f.id IS NULL THEN p.price WHEN NOT f.deleted THEN f.price END AS list_price,
           f.changed_at AS priced_at, o.unit_price - list_price AS difference
    FROM {last_entries("order_feed")} o
    LEFT JOIN src_products p ON p.id = o.product_id
    LEFT JOIN product_feed f ON f.id = o.product_id AND f.changed_at <= o.ordered_at
    WHERE NOT o.deleted AND o.ordered_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY o.id ORDER BY f.changed_at DESC, f.change_id DESC) = 1
)
WHERE abs(difference) > 1
"""

CURRENT_MONTHLY_REVENUE = f"""
SELECT year(ordered_at)::SMALLINT AS year, month(ordered_at)::SMALLINT AS month_number, count(*) AS order_count,
       sum({LINE_TOTAL}) AS revenue
FROM {_CURRENT_ORDERS} WHERE {LINE_TOTAL} > 0 AND ordered_at::DATE BETWEEN '2022-01-01' AND '2025-09-30'
GROUP BY ALL
"""

DAILY_FEED_QUALITY = """
SELECT changed_at::DATE AS feed_date, count(*) AS entries, count(*) FILTER (quantity < 0) AS negative_quantity,
       count(*) FILTER (quantity = 0) AS zero_quantity, count(*) FILTER (unit_price < 0) AS negative_price,
       entries - count(customer_id) AS no_customer, entries - count(product_id) AS no_product,
       entries - count(ordered_at) AS no_date, count(*) FILTER (ordered_at::DATE > changed_at::DATE) AS future_date
FROM (SELECT DISTINCT * FROM order_feed WHERE NOT deleted) GROUP BY feed_date
"""

SHARED_EMAILS = """
SELECT email, count(DISTINCT id) AS holders, min(id) AS first_id, min(changed_at) AS first_fed_at
FROM (SELECT * FROM customer_feed WHERE NOT deleted UNION ALL BY NAME SELECT * FROM src_customers)
WHERE email IS NOT NULL GROUP BY email HAVING holders > 1 AND first_fed_at IS NOT NULL
"""

ORDERS_BEFORE_CUSTOMER = f"""
SELECT DISTINCT change_id, id AS order_id, customer_id, changed_at, arrived_at,
       if(arrived_at IS NULL, 'orphan', 'resolved') AS status
FROM order_feed LEFT JOIN {_CUSTOMER_ARRIVALS} USING (customer_id)
WHERE NOT deleted AND customer_id IS NOT NULL AND customer_id NOT IN (SELECT id FROM src_customers)
  AND (arrived_at IS NULL OR arrived_at > changed_at)
"""
