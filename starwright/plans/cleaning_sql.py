"""DuckDB SQL equivalents of the email repair and duplicate detection jobs."""

from starwright.plans.shared_sql import AS_OF, FULL_NAME, IS_EMAIL, LINE_TOTAL

REPAIRED_EMAILS = rf"""
WITH attempts AS (
    SELECT id, email AS original, {IS_EMAIL} AS was_valid, regexp_replace(email, '[ \t\r\n]', '', 'g') AS compact,
           regexp_replace(if(contains(compact, '@'), compact, replace(compact, '-at-', '@')), '@+', '@', 'g') AS attempt
    FROM src_customers
)
SELECT id, original AS email, if(is_valid, lower(attempt), NULL) AS clean_email,
       CASE WHEN original IS NULL THEN 'missing' WHEN was_valid THEN 'valid' WHEN is_valid THEN 'repaired'
            ELSE 'unrepairable' END AS status
FROM (SELECT *, {IS_EMAIL} AS is_valid FROM (SELECT *, attempt AS email FROM attempts))
"""

DOUBLE_SUBMITTED_ORDERS = f"""
WITH spaced AS (
    SELECT *, coalesce(ordered_at > lag(ordered_at) OVER alike + INTERVAL 60 SECONDS, true) AS opens
    FROM src_orders WHERE customer_id IS NOT NULL AND product_id IS NOT NULL AND ordered_at IS NOT NULL
    WINDOW alike AS (PARTITION BY customer_id, product_id, quantity, unit_price ORDER BY ordered_at, id)
)
SELECT id AS order_id,
       last_value(if(opens, id, NULL) IGNORE NULLS)
           OVER (PARTITION BY customer_id, product_id, quantity, unit_price ORDER BY ordered_at, id) AS original_id,
       {LINE_TOTAL} AS line_total
FROM spaced QUALIFY NOT opens
"""

# Compares every pair that shares a birthdate, which is only feasible on test data.
NEAR_DUPLICATE_CUSTOMERS = f"""
WITH names AS (
    SELECT id, birthdate, lower({FULL_NAME}) AS name FROM src_customers WHERE birthdate BETWEEN '1900-01-01' AND {AS_OF}
), pairs AS (
    SELECT a.id AS left_id, b.id AS right_id, birthdate, string_split(a.name, '') AS one,
           string_split(b.name, '') AS other, list_distinct(one || other) AS letters
    FROM names a JOIN names b USING (birthdate) WHERE a.id < b.id
)
-- DuckDB counts edits in bytes, so each code point is first replaced by a single one.
SELECT left_id, right_id, birthdate, levenshtein(
    array_to_string([chr(list_position(letters, letter)) FOR letter IN one], ''),
    array_to_string([chr(list_position(letters, letter)) FOR letter IN other], ''))::INT AS distance
FROM pairs WHERE distance <= 2
"""
