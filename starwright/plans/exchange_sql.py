"""DuckDB SQL equivalents of the ingestion and export jobs."""

from starwright.plans.shared_sql import WITH_LINES

_DEDUPLICATED_VERDICT = """if(
    verdict = 'loaded' AND line_id > min(line_id) OVER (PARTITION BY verdict, TRY_CAST(id AS BIGINT)),
    'repeated_id', verdict)"""

ORDER_CSV_OUTCOMES = rf"""
WITH fields AS (
    SELECT line_id, raw_line, string_split(raw_line, ',') AS f, f[1] AS id FROM order_csv
), judged AS (
    SELECT *, CASE
        WHEN raw_line = 'id,customer_id,product_id,quantity,unit_price,ordered_at' THEN 'header'
        WHEN raw_line IS NULL OR len(f) <> 6 THEN 'field_count'
        WHEN NOT regexp_full_match(
            raw_line, '((-?\d{{1,18}})?,){{3}}(-?\d{{1,9}})?,(-?\d{{1,8}}(\.\d\d?)?)?,(\d{{4}}-[-\d :]{{14}})?')
            OR f[6] <> coalesce(strftime(TRY_CAST(f[6] AS TIMESTAMP), '%Y-%m-%d %H:%M:%S'), '')
            OR f[6] LIKE '0000%' THEN 'bad_value'
        WHEN id = '' THEN 'no_id'
        ELSE 'loaded' END AS verdict
    FROM fields
), decided AS (
    SELECT line_id, {_DEDUPLICATED_VERDICT} AS status, if(status = 'loaded', f, NULL) AS v FROM judged
)
SELECT line_id, status, TRY_CAST(v[1] AS BIGINT) AS id, TRY_CAST(v[2] AS BIGINT) AS customer_id,
       TRY_CAST(v[3] AS BIGINT) AS product_id, TRY_CAST(v[4] AS INT) AS quantity,
       TRY_CAST(v[5] AS DECIMAL(10, 2)) AS unit_price, TRY_CAST(v[6] AS TIMESTAMP) AS ordered_at
FROM decided
"""

EXPORTED_LINES = f"""{WITH_LINES}
SELECT order_id, customer, country, product, sku, category, order_date, quantity, unit_price, line_total,
       10 AS key_count
FROM lines
"""
