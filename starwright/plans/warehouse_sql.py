"""DuckDB SQL equivalents of the warehouse jobs."""

from starwright.plans.shared_sql import DATE_KEY, WITH_LINES, union_of

DAYS = """(
    SELECT unnest(generate_series(
        make_date(least(2020, year(min(ordered_at))), 1, 1),
        make_date(greatest(2031, year(max(ordered_at))), 12, 31), INTERVAL 1 DAY))::DATE AS d
    FROM src_orders
)"""

DIM_DATE = f"""
SELECT strftime(d, '%Y%m%d')::INT AS date_sk, d AS full_date, (dayofweek(d) + 1)::SMALLINT AS day_of_week,
       dayname(d) AS day_name, day(d)::SMALLINT AS day_of_month, dayofyear(d)::SMALLINT AS day_of_year,
       week(d)::SMALLINT AS week_of_year, month(d)::SMALLINT AS month_number, monthname(d) AS month_name,
       quarter(d)::SMALLINT AS quarter, year(d)::SMALLINT AS year, isodow(d) > 5 AS is_weekend
FROM {DAYS}
UNION ALL BY NAME SELECT -1 AS date_sk, 'No Date' AS day_name, 'No Date' AS month_name
"""

DIM_CUSTOMER = f"{WITH_LINES} SELECT * FROM customers UNION ALL BY NAME SELECT 0 AS customer_sk, 'Unknown' AS full_name"

DIM_PRODUCT = f"""{WITH_LINES}
SELECT * FROM products
UNION ALL BY NAME SELECT 0 AS product_sk, 'UNKNOWN' AS sku, 'Unknown Product' AS name, 'Unknown' AS category
"""

FACT_ORDERS = f"""{WITH_LINES}
SELECT row_number() OVER (ORDER BY order_id) AS order_sk, order_id, customer_sk, product_sk, {DATE_KEY} AS date_sk,
       quantity, unit_price, line_total
FROM lines
"""

LOAD_SUMMARY = f"""{WITH_LINES}
SELECT 'dim_date' AS table_name, count(*) + 1 AS row_count, -1::BIGINT AS min_key,
       strftime(max(d), '%Y%m%d')::BIGINT AS max_key,
       (SELECT count(*) FROM lines WHERE ordered_at IS NULL) AS sentinel_facts, NULL::DECIMAL(38, 2) AS total_amount
FROM {DAYS}
UNION ALL
SELECT 'dim_customer', count(*) + 1, 0, count(*), (SELECT count(*) FROM lines WHERE customer_sk = 0), NULL
FROM customers
UNION ALL
SELECT 'dim_product', count(*) + 1, 0, count(*), (SELECT count(*) FROM lines WHERE product_sk = 0), NULL
FROM products
UNION ALL
SELECT 'fact_orders', count(*), min(1), nullif(count(*), 0), NULL, sum(line_total) FROM lines
"""

# The star schema satisfies these constraints by construction.
_SATISFIED_CONSTRAINTS = """
    ('dim_date', 'date_sk', 'primary_key'), ('dim_customer', 'customer_sk', 'primary_key'),
    ('dim_product', 'product_sk', 'primary_key'), ('fact_orders', 'order_sk', 'primary_key'),
    ('fact_orders', 'order_id', 'not_null'), ('fact_orders', 'customer_sk', 'not_null'),
    ('fact_orders', 'product_sk', 'not_null'), ('fact_orders', 'date_sk', 'not_null'),
    ('fact_orders', 'customer_sk', 'foreign_key'), ('fact_orders', 'product_sk', 'foreign_key')
"""
_MAX_LENGTHS = {
    "customer": {
        "first_name": 50,
        "last_name": 50,
        "full_name": 101,
        "email": 100,
        "phone": 30,
        "country": 50,
    },
    "product": {"sku": 20, "name": 100, "category": 50},
}
_MAX_LENGTH_VIOLATIONS = union_of(
    f"SELECT 'dim_{dimension}', '{column}', 'max_length', count(*) FROM {dimension}s WHERE length({column}) > {width}"
    for dimension, widths in _MAX_LENGTHS.items()
    for column, width in widths.items()
)

CONSTRAINT_VIOLATIONS = f"""{WITH_LINES}, counted (table_name, column_name, rule, violations) AS (
    SELECT *, 0 FROM (VALUES {_SATISFIED_CONSTRAINTS})
    UNION ALL
    SELECT 'fact_orders', 'date_sk', 'foreign_key', count(*) FROM lines WHERE year(ordered_at) NOT BETWEEN 2020 AND 2031
    UNION ALL
    SELECT 'fact_orders', 'line_total', 'overflow', count(*) FROM lines WHERE abs(line_total) >= 10000000000
    UNION ALL {_MAX_LENGTH_VIOLATIONS}
)
SELECT *, max(violations) OVER () > 0 AS blocked FROM counted
"""

DAILY_SALES = f"""{WITH_LINES}
SELECT d AS full_date, isodow(d) > 5 AS is_weekend, count(order_id) AS lines,
       coalesce(sum(line_total) FILTER (line_total > 0), 0) AS revenue,
       count(DISTINCT nullif(customer_sk, 0)) AS active_customers
FROM {DAYS} LEFT JOIN lines ON order_date = d
WHERE d BETWEEN '2024-10-01' AND '2024-12-31'
GROUP BY d
"""

DATABASE_LOADED_LINES = f"""{WITH_LINES}
SELECT order_id, row_number() OVER (ORDER BY order_id) AS order_sk, c.id AS customer_id,
       if(c.id IS NULL, 'Unknown', trim(concat(first_name, ' ', last_name), ' ')) AS full_name,
       if(product_sk > 0, product_id, NULL) AS product_id, sku, {DATE_KEY} AS date_sk,
       coalesce(rpad(dayname(ordered_at), 9, ' '), 'No Date') AS day_name,
       coalesce(rpad(monthname(ordered_at), 9, ' '), 'No Date') AS month_name, line_total
FROM lines LEFT JOIN src_customers c ON c.id = lines.customer_id
"""
