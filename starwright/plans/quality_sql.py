"""DuckDB SQL equivalents of the data quality check and defect jobs."""

from starwright.plans.shared_sql import (
    AS_OF,
    IS_EMAIL,
    SOURCE_COLUMNS,
    WITH_LINES,
    union_of,
)
from starwright.plans.warehouse_sql import DAYS


def _duplicate_values_sql(column: str, table: str) -> str:
    return f"(SELECT {column} FROM {table} GROUP BY ALL HAVING count({column}) > 1)"


# Check name -> (severity, FROM clause selecting the violations to count).
_CUSTOMER_CHECKS = {
    "NULL email": ("WARNING", "customers WHERE email IS NULL"),
    "Bad email format": ("ERROR", f"customers WHERE NOT {IS_EMAIL}"),
    "Duplicate emails": ("ERROR", _duplicate_values_sql("email", "customers")),
    "Future birthdate": ("ERROR", f"customers WHERE birthdate > {AS_OF}"),
    "Birthdate before 1900": ("ERROR", "customers WHERE year(birthdate) < 1900"),
    "Future signup date": ("ERROR", f"customers WHERE signup_date > {AS_OF}"),
    "NULL country": ("WARNING", "customers WHERE country IS NULL"),
    "NULL first_name": ("WARNING", "customers WHERE first_name IS NULL"),
}
_PRODUCT_CHECKS = {
    "Negative list price": ("ERROR", "products WHERE list_price < 0"),
    "Zero list price": ("WARNING", "products WHERE list_price = 0"),
    "Negative stock": ("ERROR", "products WHERE stock < 0"),
    "Duplicate SKUs": ("ERROR", _duplicate_values_sql("sku", "products")),
    "NULL SKU": ("WARNING", "products WHERE sku IS NULL"),
    "NULL name": ("WARNING", "products WHERE name IS NULL"),
}
_ORDER_CHECKS = {
    "Negative quantity": ("ERROR", "lines WHERE quantity < 0"),
    "Zero quantity": ("WARNING", "lines WHERE quantity = 0"),
    "Negative unit price": ("ERROR", "lines WHERE unit_price < 0"),
    "Unknown customer (orphaned FK)": ("ERROR", "lines WHERE customer_sk = 0"),
    "Unknown product (orphaned FK)": ("ERROR", "lines WHERE product_sk = 0"),
    "No date (NULL ordered_at)": ("WARNING", "lines WHERE ordered_at IS NULL"),
    "Future order date": ("ERROR", f"lines WHERE order_date > {AS_OF}"),
    "Price vs list price mismatch >$1": (
        "ERROR",
        "lines WHERE abs(unit_price - list_price) > 1",
    ),
}
_PADDED_CALENDAR_CHECKS = {
    "Padded day_name (ETL defect)": ("WARNING", f"{DAYS} WHERE length(dayname(d)) < 9"),
    "Padded month_name (ETL defect)": (
        "WARNING",
        f"{DAYS} WHERE length(monthname(d)) < 9",
    ),
}
_PLAIN_CALENDAR_CHECKS = dict.fromkeys(_PADDED_CALENDAR_CHECKS, ("WARNING", "range(0)"))


def _findings_sql(**tables: dict[str, tuple[str, str]]) -> str:
    checks = [
        (table, name, *check)
        for table, by_name in tables.items()
        for name, check in by_name.items()
    ]
    return WITH_LINES + union_of(
        f"""SELECT {ordinal} AS ordinal, '{table}' AS table_name, '{name}' AS check_name, '{severity}' AS severity,
                   count(*) AS affected FROM {from_clause}"""
        for ordinal, (table, name, severity, from_clause) in enumerate(checks, 1)
    )


CUSTOMER_FINDINGS = (
    f"SELECT * EXCLUDE (ordinal) FROM ({_findings_sql(dim_customer=_CUSTOMER_CHECKS)})"
)
PRODUCT_FINDINGS = (
    f"SELECT * EXCLUDE (ordinal) FROM ({_findings_sql(dim_product=_PRODUCT_CHECKS)})"
)
ORDER_FINDINGS = (
    f"SELECT * EXCLUDE (ordinal) FROM ({_findings_sql(fact_orders=_ORDER_CHECKS)})"
)
PADDED_CALENDAR_FINDINGS = f"SELECT * EXCLUDE (ordinal) FROM ({_findings_sql(dim_date=_PADDED_CALENDAR_CHECKS)})"

_ALL_FINDINGS = _findings_sql(
    dim_customer=_CUSTOMER_CHECKS,
    dim_product=_PRODUCT_CHECKS,
    fact_orders=_ORDER_CHECKS,
    dim_date=_PLAIN_CALENDAR_CHECKS,
)

WAREHOUSE_FINDINGS = (
    f"SELECT *, if(affected = 0, 'PASS', 'FAIL') AS status FROM ({_ALL_FINDINGS})"
)

FINDINGS_SUMMARY = f"""
SELECT count(*) FILTER (severity = 'ERROR') AS error_count, count(*) FILTER (severity = 'WARNING') AS warning_count,
       count(*) FILTER (affected = 0) AS clean_count, count(*) AS total_checks,
       (sum(affected) FILTER (severity = 'ERROR'))::BIGINT AS error_rows,
       (sum(affected) FILTER (severity = 'WARNING'))::BIGINT AS warning_rows, sum(affected)::BIGINT AS total_issue_rows
FROM ({_ALL_FINDINGS})
"""

FINDINGS_BY_TABLE = f"""
SELECT table_name, count(*) FILTER (affected > 0 AND severity = 'ERROR') AS errors,
       count(*) FILTER (affected > 0 AND severity = 'WARNING') AS warnings,
       count(*) FILTER (affected = 0) AS passes, count(*) AS checks
FROM ({_ALL_FINDINGS}) GROUP BY table_name
"""

_UNPIVOTED_VALUES = union_of(
    f"SELECT '{table}' AS table_name, '{column}' AS column_name, {column}::VARCHAR AS value FROM {table}"
    for table, columns in SOURCE_COLUMNS.items()
    for column in columns
)
_TYPES = union_of(
    f"SELECT '{table}' AS table_name, column_name, column_type FROM (DESCRIBE {table})"
    for table in SOURCE_COLUMNS
)

RULE_RESULTS = f"""
WITH cells AS (SELECT *, count(*) AS n FROM ({_UNPIVOTED_VALUES}) GROUP BY ALL),
valid AS (
    SELECT * FROM check_rules JOIN ({_TYPES}) USING (table_name, column_name)
    WHERE kind IN ('not_null', 'unique')
       OR kind IN ('min', 'max') AND bound IS NOT NULL AND regexp_matches(column_type, 'INT|DECIMAL')
       OR kind = 'max_length' AND bound IS NOT NULL AND column_type = 'VARCHAR'
       OR kind = 'one_of' AND allowed IS NOT NULL AND column_type = 'VARCHAR'
), counted AS (
    SELECT rule_id, coalesce(sum(if(kind = 'unique', 1, n)) FILTER (CASE
        WHEN value IS NULL THEN kind = 'not_null' AND n > 0
        WHEN kind = 'unique' THEN n > 1
        WHEN kind = 'min' THEN TRY_CAST(value AS DECIMAL(38, 2)) < bound
        WHEN kind = 'max' THEN TRY_CAST(value AS DECIMAL(38, 2)) > bound
        WHEN kind = 'max_length' THEN length(value) > bound
        WHEN kind = 'one_of' THEN NOT list_contains(allowed, value) END), 0)::BIGINT AS affected
    FROM valid LEFT JOIN cells USING (table_name, column_name) GROUP BY rule_id
)
SELECT rule_id, table_name, column_name, kind, severity, affected,
       CASE WHEN affected IS NULL THEN 'INVALID' WHEN affected = 0 THEN 'PASS' ELSE 'FAIL' END AS status
FROM check_rules LEFT JOIN counted USING (rule_id)
"""

_DEFECTS = {
    "negative_quantity": "quantity < 0",
    "zero_quantity": "quantity = 0",
    "negative_price": "unit_price < 0",
    "unknown_customer": "customer_sk = 0",
    "unknown_product": "product_sk = 0",
    "no_date": "ordered_at IS NULL",
    "future_date": f"order_date > {AS_OF}",
    "price_mismatch": "abs(unit_price - list_price) > 1",
}
_DEFECT_NAMES = ", ".join(
    f"if({condition}, '{name}', NULL)" for name, condition in _DEFECTS.items()
)
_WITH_DEFECTS = f"{WITH_LINES}, judged AS (SELECT *, concat_ws('|', {_DEFECT_NAMES}) AS defects FROM lines)"

LINE_DISPOSITIONS = f"""{_WITH_DEFECTS}
SELECT order_id, defects, len(regexp_extract_all(defects, 'negative|unknown|future|mismatch'))::INT AS errors,
       len(regexp_extract_all(defects, 'zero_quantity|no_date'))::INT AS warnings,
       if(errors > 0, 'quarantined', 'accepted') AS disposition
FROM judged
"""

DEFECT_TREND = f"""{_WITH_DEFECTS}, counted AS (
    SELECT coalesce(strftime(order_date, '%Y-%m'), 'No Date') AS order_month, defect, count(*) AS lines,
           count(*) FILTER (contains(defects, defect)) AS affected
    FROM (SELECT order_date, defects, unnest({list(_DEFECTS)}) AS defect FROM judged) GROUP BY ALL
)
SELECT *, affected / lines AS rate,
       sum(affected) OVER (PARTITION BY defect) / sum(lines) OVER (PARTITION BY defect) AS overall_rate
FROM counted
"""

DEFECT_SET_REVENUE = f"""{_WITH_DEFECTS}
SELECT *, revenue::DOUBLE / nullif(sum(revenue) OVER (), 0)::DOUBLE AS revenue_share
FROM (
    SELECT if(defects = '', 'clean', defects) AS defects, count(*) AS lines,
           sum(if(line_total > 0, line_total, 0)) AS revenue
    FROM judged GROUP BY 1
)
"""

PRICE_DRIFT = """
WITH binned AS (
    SELECT date_trunc('month', ordered_at)::DATE AS month_start, count(*) AS n, CASE
        WHEN unit_price IS NULL THEN 0 WHEN unit_price < 0 THEN 1 WHEN unit_price = 0 THEN 2
        WHEN unit_price <= 10 THEN 3 WHEN unit_price <= 100 THEN 4 WHEN unit_price <= 1000 THEN 5
        WHEN unit_price <= 10000 THEN 6 ELSE 7 END AS bin
    FROM src_orders WHERE ordered_at IS NOT NULL GROUP BY ALL
), grid AS (
    SELECT month_start, bin, coalesce(n, 0) AS n, if(year(month_start) = 2022, coalesce(n, 0), 0) AS base
    FROM (SELECT DISTINCT month_start, unnest(range(8)) AS bin FROM binned) LEFT JOIN binned USING (month_start, bin)
), shares AS (
    SELECT month_start, n, (n + 0.5)::DOUBLE / (sum(n) OVER (PARTITION BY month_start) + 4) AS p,
           (sum(base) OVER (PARTITION BY bin))::DOUBLE / (sum(base) OVER () + 4) + 0.5 / (sum(base) OVER () + 4) AS q
    FROM grid
)
SELECT month_start, sum(n)::BIGINT AS lines, sum((p - q) * ln(p / q)) AS drift FROM shares GROUP BY month_start
"""
