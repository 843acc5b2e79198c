"""DuckDB SQL equivalents of the audit and profiling jobs."""

from starwright.plans.shared_sql import (
    AS_OF,
    IS_EMAIL,
    IS_SKU,
    PHONE_DIGITS,
    SOURCE_COLUMNS,
    union_of,
)

_COLUMNS = [
    (table, column) for table, columns in SOURCE_COLUMNS.items() for column in columns
]
_AMOUNT_COLUMNS = [
    (table, column)
    for table, column in _COLUMNS
    if column in ("price", "stock", "quantity", "unit_price")
]


def _label_columns_sql(table: str, column: str) -> str:
    return f"'{table}' AS table_name, '{column}' AS column_name"


def _cast_to_text_sql(column: str, expr: str) -> str:
    return (
        f"strftime({expr}, '%Y-%m-%d %H:%M:%S.%f')"
        if column.endswith("_at")
        else f"({expr})::VARCHAR"
    )


_TYPED_COLUMNS = union_of(
    f"""SELECT '{table}' AS table_name, column_name, (row_number() OVER ())::INT AS ordinal,
               CASE column_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int'
                    WHEN 'TIMESTAMP' THEN 'timestamp_ntz' ELSE lower(column_type) END AS data_type
        FROM (DESCRIBE {table})"""
    for table in SOURCE_COLUMNS
)
_ROW_COUNTS = union_of(
    f"SELECT '{name}' AS table_name, count(*) AS row_count FROM {name}"
    for name in SOURCE_COLUMNS
)

COLUMN_LISTING = (
    f"SELECT * FROM ({_TYPED_COLUMNS}) JOIN ({_ROW_COUNTS}) USING (table_name)"
)

COMPLETENESS = union_of(
    f"""SELECT {_label_columns_sql(table, column)}, count(*) AS row_count, count(*) - count({column}) AS null_count,
               100 * null_count / nullif(row_count, 0) AS null_pct FROM {table}"""
    for table, column in _COLUMNS
)

DUPLICATE_KEYS = union_of(
    f"""SELECT {_label_columns_sql(table, column)}, {column} AS value, count(*) AS occurrences, min(id) AS first_id,
               max(id) AS last_id FROM {table} GROUP BY {column} HAVING count({column}) > 1"""
    for table, column in (("src_customers", "email"), ("src_products", "sku"))
)

_RANGES = [
    *((table, column, f"{column} < 0", "false") for table, column in _AMOUNT_COLUMNS),
    ("src_customers", "birthdate", "year(birthdate) < 1900", f"birthdate > {AS_OF}"),
    ("src_customers", "signup_date", "false", f"signup_date > {AS_OF}"),
    ("src_orders", "ordered_at", "false", f"ordered_at::DATE > {AS_OF}"),
]

VALUE_RANGES = union_of(
    f"""SELECT {_label_columns_sql(table, column)}, count({column}) AS checked, count(*) FILTER ({below}) AS below,
               count(*) FILTER ({above}) AS above FROM {table}"""
    for table, column, below, above in _RANGES
)

FENCE_OUTLIERS = union_of(
    f"""SELECT {_label_columns_sql(table, column)}, id, {column}::DECIMAL(12, 2) AS value,
               (2.5 * q[1] - 1.5 * q[2])::DECIMAL(18, 5) AS lower_fence,
               (2.5 * q[2] - 1.5 * q[1])::DECIMAL(18, 5) AS upper_fence
        FROM (SELECT *, (SELECT quantile_cont({column}::DECIMAL(18, 5), [0.25, 0.75]) FROM {table}) AS q FROM {table})
        WHERE value NOT BETWEEN lower_fence AND upper_fence"""
    for table, column in _AMOUNT_COLUMNS
)

Z_SCORE_OUTLIERS = union_of(
    f"""SELECT {_label_columns_sql(table, column)}, id, {column}::DECIMAL(12, 2) AS value,
               ({column} - avg({column}) OVER ()) / nullif(stddev_samp({column}) OVER (), 0) AS z_score
        FROM {table} QUALIFY abs(z_score) > 3"""
    for table, column in _AMOUNT_COLUMNS
)

MALFORMED_EMAILS = f"SELECT id, email FROM src_customers WHERE NOT {IS_EMAIL}"

INVALID_PHONES = f"""
SELECT id, phone, length({PHONE_DIGITS})::INT AS digit_count FROM src_customers WHERE digit_count NOT BETWEEN 8 AND 15
"""

MALFORMED_SKUS = f"SELECT id, sku FROM src_products WHERE NOT {IS_SKU}"

ORPHAN_ORDERS = union_of(
    f"""SELECT o.id AS order_id, '{parent}_id' AS column_name, {parent}_id AS missing_id
        FROM src_orders o ANTI JOIN src_{parent}s p ON p.id = {parent}_id WHERE {parent}_id IS NOT NULL"""
    for parent in ("customer", "product")
)

PRICE_MISMATCHES = """
SELECT o.id AS order_id, product_id, unit_price, price AS list_price, unit_price - price AS difference
FROM src_orders o JOIN src_products p ON p.id = product_id WHERE abs(unit_price - price) > 1
"""

COLUMN_VALUES = union_of(
    f"""SELECT {_label_columns_sql(table, column)}, count(*) AS distinct_count, {_cast_to_text_sql(column, "min(v)")} AS min_value,
               {_cast_to_text_sql(column, "max(v)")} AS max_value, {_cast_to_text_sql(column, "first(v ORDER BY n DESC, v)")} AS top_value,
               coalesce(max(n), 0) AS top_count
        FROM (SELECT {column} AS v, count(*) AS n FROM {table} WHERE v IS NOT NULL GROUP BY v)"""
    for table, column in _COLUMNS
)

FREQUENT_VALUES = union_of(
    f"""SELECT {_label_columns_sql(table, column)}, {_cast_to_text_sql(column, column)} AS value, count(*) AS approx_count,
               (sum(count(*)) OVER ())::BIGINT AS non_null
        FROM {table} WHERE {column} IS NOT NULL GROUP BY {column} QUALIFY 100 * approx_count >= non_null"""
    for table, column in _COLUMNS
)

_TEXT_COLUMNS = (
    "first_name",
    "last_name",
    "email",
    "phone",
    "country",
    "sku",
    "name",
    "category",
)

TEXT_PATTERN_PROFILE = union_of(
    f"""SELECT {_label_columns_sql(table, column)},
               regexp_replace(regexp_replace(regexp_replace(
                   {column}, '[a-z]+', 'a', 'g'), '[A-Z]+', 'A', 'g'), '[0-9]+', '9', 'g') AS shape,
               count(*) AS occurrences, count(*) / sum(count(*)) OVER () AS share, min({column}) AS example
        FROM {table} WHERE {column} IS NOT NULL GROUP BY shape"""
    for table, column in _COLUMNS
    if column in _TEXT_COLUMNS
)

_INTEGER_COLUMNS = [
    (table, column)
    for table, column in _COLUMNS
    if column.endswith(("id", "stock", "quantity"))
]

KEY_CONTAINMENT = union_of(
    f"""SELECT '{table}' AS child_table, '{column}' AS child_column, '{parent}' AS parent_table,
               '{key}' AS parent_column, count(v) AS child_rows, count(v) FILTER (found) AS matched_rows,
               count(DISTINCT v) AS child_values, count(DISTINCT v) FILTER (found) AS matched_values,
               matched_values / nullif(child_values, 0) AS coverage
        FROM (SELECT c.{column} AS v, c.{column} IN (SELECT p.{key} FROM {parent} p) AS found FROM {table} c)
        HAVING (SELECT count(*) > 0 AND count(*) = count(DISTINCT {key}) FROM {parent})"""
    for table, column in _INTEGER_COLUMNS
    for parent, key in _INTEGER_COLUMNS
    if parent != table
)

_CHECK_STEP_AND_SEVERITY = {
    "row_count": (1, "INFO"),
    "nulls": (2, "WARNING"),
    "duplicates": (3, "ERROR"),
    "range": (4, "ERROR"),
    "outliers": (4, "INFO"),
    "format": (5, "ERROR"),
    "orphans": (6, "ERROR"),
    "mismatch": (7, "ERROR"),
}


def _finding_sql(check: str, table: str, column: str, from_clause: str) -> str:
    step, severity = _CHECK_STEP_AND_SEVERITY[check]
    return f"""SELECT {step} AS step, {_label_columns_sql(table, column)}, '{check}' AS check_name, '{severity}' AS severity,
                      count(*) AS affected FROM {from_clause}"""


def _basic_findings(columns_by_table: dict[str, tuple[str, ...]]) -> list[str]:
    """Build row count, null and duplicate key queries, using each table's first column as its key."""
    findings = []
    for table, columns in columns_by_table.items():
        duplicate_keys = f"(SELECT 1 FROM {table} GROUP BY {columns[0]} HAVING count({columns[0]}) > 1)"
        findings += [
            _finding_sql("row_count", table, "*", table),
            _finding_sql("duplicates", table, columns[0], duplicate_keys),
        ]
        findings += [
            _finding_sql("nulls", table, column, f"{table} WHERE {column} IS NULL")
            for column in columns
        ]
    return findings


def _finding_from_listing(check: str, table: str, column: str, listing_sql: str) -> str:
    return _finding_sql(
        check,
        table,
        column,
        f"({listing_sql}) listing WHERE listing.column_name = '{column}'",
    )


SOURCE_FINDINGS = union_of(
    [
        *_basic_findings(SOURCE_COLUMNS),
        _finding_from_listing("duplicates", "src_customers", "email", DUPLICATE_KEYS),
        _finding_from_listing("duplicates", "src_products", "sku", DUPLICATE_KEYS),
        *(
            _finding_sql("range", table, column, f"{table} WHERE {below} OR {above}")
            for table, column, below, above in _RANGES
        ),
        *(
            _finding_from_listing("outliers", table, column, FENCE_OUTLIERS)
            for table, column in _AMOUNT_COLUMNS
        ),
        _finding_sql("format", "src_customers", "email", f"({MALFORMED_EMAILS})"),
        _finding_sql("format", "src_customers", "phone", f"({INVALID_PHONES})"),
        _finding_sql("format", "src_products", "sku", f"({MALFORMED_SKUS})"),
        _finding_from_listing("orphans", "src_orders", "customer_id", ORPHAN_ORDERS),
        _finding_from_listing("orphans", "src_orders", "product_id", ORPHAN_ORDERS),
        _finding_sql("mismatch", "src_orders", "unit_price", f"({PRICE_MISMATCHES})"),
    ]
)

# Columns of each wholesale table, grouped by type: (integer, floating-point, timestamp, text).
_WHOLESALE_COLUMNS = {
    "customer": ("c_custkey c_nationkey", "c_acctbal", "", "c_name c_mktsegment"),
    "orders": (
        "o_orderkey o_custkey",
        "o_totalprice",
        "o_orderdate",
        "o_orderstatus o_orderpriority",
    ),
    "lineitem": (
        "l_orderkey l_partkey l_suppkey l_linenumber",
        "l_quantity l_extendedprice l_discount l_tax",
        "l_shipdate",
        "l_returnflag l_linestatus",
    ),
    "part": ("p_partkey p_size", "p_retailprice", "", "p_name p_brand p_type"),
    "events": ("event_id user_id", "value", "ts", "event_type props"),
}


def _typed_findings(
    table: str, int_columns: str, float_columns: str, timestamp_columns: str, _: str
) -> list[str]:
    findings = [
        _finding_sql("range", table, column, f"{table} WHERE {column} < 0")
        for column in int_columns.split()
    ]
    for column in float_columns.split():
        finite_rows = f"{table} WHERE isfinite({column})"
        is_outlier = f"abs({column} - avg({column}) OVER ()) > 3 * nullif(stddev_samp({column}) OVER (), 0)"
        findings.append(
            _finding_sql("range", table, column, f"{finite_rows} AND {column} < 0")
        )
        findings.append(
            _finding_sql(
                "outliers",
                table,
                column,
                f"(SELECT 1 FROM {finite_rows} QUALIFY {is_outlier})",
            )
        )
    for column in timestamp_columns.split():
        out_of_range_rows = (
            f"{table} WHERE {column}::DATE NOT BETWEEN '1900-01-01' AND {AS_OF}"
        )
        findings.append(_finding_sql("range", table, column, out_of_range_rows))
    return findings


def _orphan_finding_sql(table: str, column: str, parent: str, key: str) -> str:
    return _finding_sql(
        "orphans",
        table,
        column,
        f"{table} ANTI JOIN {parent} ON {column} = {key} WHERE {column} NOTNULL",
    )


_WRONG_EXTENDED_PRICES = """lineitem JOIN part ON l_partkey = p_partkey
    WHERE isfinite(l_extendedprice) AND isfinite(l_quantity) AND isfinite(p_retailprice)
      AND abs(l_extendedprice - l_quantity * p_retailprice) > 1"""

WHOLESALE_FINDINGS = union_of(
    [
        *_basic_findings(
            {
                table: tuple(" ".join(column_groups).split())
                for table, column_groups in _WHOLESALE_COLUMNS.items()
            }
        ),
        *(
            finding
            for table, column_groups in _WHOLESALE_COLUMNS.items()
            for finding in _typed_findings(table, *column_groups)
        ),
        _orphan_finding_sql("orders", "o_custkey", "customer", "c_custkey"),
        _orphan_finding_sql("lineitem", "l_orderkey", "orders", "o_orderkey"),
        _orphan_finding_sql("lineitem", "l_partkey", "part", "p_partkey"),
        _finding_sql("mismatch", "lineitem", "l_extendedprice", _WRONG_EXTENDED_PRICES),
    ]
)
