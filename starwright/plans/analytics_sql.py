"""DuckDB reference queries for the dashboard, search, labeling and revenue jobs."""

from starwright.plans.shared_sql import AS_OF, CATEGORY_LABEL, WITH_LINES

_CHART_DATE_FILTER = f"order_date BETWEEN '2022-01-01' AND {AS_OF}"

KPIS = f"""{WITH_LINES}
SELECT count(*) AS total_orders, sum(if(line_total > 0, line_total, 0)) AS total_revenue,
       count(DISTINCT nullif(customer_sk, 0)) AS active_customers,
       (SELECT count(*) FROM products WHERE list_price > 0) AS total_products
FROM lines
"""

REVENUE_BY_CATEGORY = f"""{WITH_LINES}
SELECT {CATEGORY_LABEL} AS category, sum(line_total) AS revenue, count(*) AS orders
FROM lines WHERE line_total > 0 AND product_sk > 0
GROUP BY lines.category ORDER BY revenue DESC
"""

MONTHLY_ORDERS = f"""{WITH_LINES}
SELECT year(order_date)::SMALLINT AS year, month(order_date)::SMALLINT AS month_number,
       monthname(order_date) AS month_name, count(*) AS order_count, sum(line_total) AS revenue
FROM lines WHERE line_total > 0 AND {_CHART_DATE_FILTER}
GROUP BY ALL ORDER BY year, month_number
"""

TOP_CUSTOMERS = f"""{WITH_LINES}
SELECT (row_number() OVER (ORDER BY sum(line_total) DESC, customer_id))::INT AS rank, customer_id,
       customer AS full_name, country, count(*) AS orders, sum(line_total) AS total_spent
FROM lines WHERE line_total > 0 AND customer_sk > 0
GROUP BY customer_id, customer, country ORDER BY rank LIMIT 10
"""

DASHBOARD_PANELS = f"""
SELECT 'kpis' AS panel, unnest([1, 2, 3, 4]) AS ordinal,
       unnest(['total_orders', 'total_revenue', 'active_customers', 'total_products']) AS label,
       unnest([total_orders, NULL, active_customers, total_products]) AS tally,
       unnest([NULL, total_revenue, NULL, NULL]) AS amount
FROM ({KPIS})
UNION ALL
SELECT 'categories', (row_number() OVER (ORDER BY revenue DESC, category, orders))::INT, category, orders, revenue
FROM ({REVENUE_BY_CATEGORY})
UNION ALL
SELECT 'months', (row_number() OVER (ORDER BY year, month_number))::INT, printf('%04d-%02d', year, month_number),
       order_count, revenue
FROM ({MONTHLY_ORDERS})
UNION ALL
SELECT 'customers', rank, full_name, orders, total_spent FROM ({TOP_CUSTOMERS})
"""

FILTER_OPTIONS = """
SELECT *, (row_number() OVER (PARTITION BY list_name ORDER BY value))::INT AS ordinal
FROM (
    SELECT 'country' AS list_name, country AS value FROM src_customers
    UNION SELECT 'category', category FROM src_products
)
WHERE value IS NOT NULL
"""

_WITH_SPEND = f"""{WITH_LINES}, spend AS (
    SELECT c.customer_id, count(order_id) AS orders,
           coalesce(sum(line_total) FILTER (line_total > 0), 0) AS total_spent
    FROM customers c LEFT JOIN lines USING (customer_id) GROUP BY ALL
)"""

CUSTOMER_SEARCH_RESULTS = f"""{_WITH_SPEND}
SELECT customer_sk, customer_id, full_name, email, phone, country, signup_date, orders, total_spent
FROM customers JOIN spend USING (customer_id)
WHERE country = 'XA' AND (full_name ILIKE '%VEL%' OR email ILIKE '%VEL%')
ORDER BY total_spent DESC, customer_id LIMIT 50
"""

PRODUCT_SEARCH_RESULTS = f"""{WITH_LINES}
SELECT *, (SELECT count(*) FROM src_orders o WHERE o.product_id = p.product_id) AS orders
FROM products p WHERE category = 'Audio' AND (name ILIKE '%k%5_%' OR sku ILIKE '%k%5_%')
ORDER BY orders DESC, product_id LIMIT 50
"""

ORDER_SEARCH_RESULTS = f"""{WITH_LINES}
SELECT order_id, customer, country, product, sku, category, order_date, quantity, unit_price, line_total
FROM lines WHERE year(order_date) = 2024 AND (customer ILIKE '%NOW%' OR product ILIKE '%NOW%' OR sku ILIKE '%NOW%')
ORDER BY order_date DESC, order_id LIMIT 100
"""

PRODUCT_FLAGS = """
SELECT id AS product_id, if(raised = '', 'CLEAN', raised) AS flags,
       len(regexp_extract_all(raised, 'NEG'))::INT AS errors,
       len(regexp_extract_all(raised, 'NULL|ZERO'))::INT AS warnings
FROM (
    SELECT id, concat_ws('|',
        CASE WHEN price IS NULL THEN 'NULL price' WHEN price < 0 THEN 'NEG price' WHEN price = 0 THEN 'ZERO price' END,
        if(stock < 0, 'NEG stock', NULL), if(sku <> '', NULL, 'NULL sku'), if(name <> '', NULL, 'NULL name')) AS raised
    FROM src_products
)
"""

ORDER_LINE_FLAGS = f"""{WITH_LINES}
SELECT order_id,
       concat_ws('|', if(quantity < 0, 'NEG qty', NULL), if(quantity = 0, 'ZERO qty', NULL),
                 if(unit_price < 0, 'NEG price', NULL), if(customer IS NULL, 'UNKNOWN cust', NULL),
                 if(ordered_at IS NULL, 'NO DATE', NULL)) AS flags,
       len(regexp_extract_all(flags, 'NEG|UNKNOWN'))::INT AS errors,
       len(regexp_extract_all(flags, 'ZERO|DATE'))::INT AS warnings, line_total,
       CASE WHEN line_total < 0 THEN 'negative' WHEN line_total > 50000 THEN 'large' ELSE 'normal' END AS band
FROM lines
"""

SPEND_TIERS = f"""{_WITH_SPEND}
SELECT *, CASE WHEN total_spent > 10000 THEN 'high' WHEN total_spent > 0 THEN 'active' ELSE 'none' END AS tier
FROM spend
"""

PANEL_RECONCILIATION = f"""{WITH_LINES}, sorted AS (
    SELECT line_total, unnest(['categories', 'customers', 'months']) AS panel, unnest([
        if(product_sk > 0, 'counted', 'unknown_product'), if(customer_sk > 0, 'counted', 'unknown_customer'),
        CASE WHEN order_date IS NULL THEN 'undated' WHEN order_date < '2022-01-01' THEN 'too_early'
             WHEN order_date > {AS_OF} THEN 'future' ELSE 'counted' END]) AS bucket
    FROM lines WHERE line_total > 0
), buckets (panel, bucket) AS (
    VALUES ('categories', 'counted'), ('categories', 'unknown_product'), ('customers', 'counted'),
           ('customers', 'unknown_customer'), ('months', 'counted'), ('months', 'undated'), ('months', 'too_early'),
           ('months', 'future')
)
SELECT panel, bucket, count(line_total) AS lines, coalesce(sum(line_total), 0) AS revenue
FROM buckets LEFT JOIN sorted USING (panel, bucket) GROUP BY ALL
"""

REVENUE_CUBE = f"""{WITH_LINES}
SELECT grouping(year, country, category)::INT AS rolled_up, year, country, category, count(*) AS lines,
       sum(line_total) AS revenue, count(DISTINCT nullif(customer_sk, 0)) AS customers
FROM (
    SELECT year(order_date)::SMALLINT AS year, country, {CATEGORY_LABEL} AS category, line_total, customer_sk
    FROM lines WHERE line_total > 0
)
GROUP BY CUBE (year, country, category) HAVING count(*) > 0
"""

CATEGORY_GROWTH = f"""{WITH_LINES}, months AS (
    SELECT {CATEGORY_LABEL} AS category, date_trunc('month', order_date)::DATE AS month_start,
           sum(line_total) AS revenue
    FROM lines WHERE line_total > 0 AND product_sk > 0 AND {_CHART_DATE_FILTER} GROUP BY 1, 2
)
SELECT m.*, pm.revenue AS previous_month_revenue, py.revenue AS previous_year_revenue,
       sum(m.revenue) OVER (PARTITION BY m.category, year(m.month_start) ORDER BY m.month_start) AS year_to_date,
       (m.revenue - pm.revenue)::DOUBLE / pm.revenue::DOUBLE AS growth
FROM months m
LEFT JOIN months pm ON pm.category = m.category AND pm.month_start = m.month_start - INTERVAL 1 MONTH
LEFT JOIN months py ON py.category = m.category AND py.month_start = m.month_start - INTERVAL 1 YEAR
"""

# Exact counts to compare with the sketch-based estimates.
EXACT_ACTIVE_CUSTOMERS = f"""{WITH_LINES}
SELECT period, count(*) AS lines, count(DISTINCT customer_id) AS customers
FROM (
    SELECT customer_id, unnest([strftime(order_date, '%Y-%m'), strftime(order_date, '%Y'), 'all']) AS period
    FROM lines WHERE customer_sk > 0 AND {_CHART_DATE_FILTER}
)
GROUP BY period
"""
