"""Suggest data quality rules for an undocumented database.

Candidate rules are derived from column profiles and validated against the full dataset; those with a low
violation rate are kept. The result is a rule table that ``quality.rules.run_rules`` can run on later loads.
Every profile collected here has a bounded number of rows per column.
"""

import math
import re
from collections import defaultdict
from collections.abc import Iterable
from dataclasses import astuple
from datetime import date, timedelta
from decimal import Decimal
from functools import partial

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, NumericType, StringType

from starwright.audit.estimates import distinct_counts, frequent_values
from starwright.audit.profile import profile_text_patterns, select_columns_by_type
from starwright.audit.relations import key_containment
from starwright.functions.flags import ERROR, INFO, WARNING
from starwright.functions.values import (
    TEMPORAL_TYPES,
    columns_of_type,
    named,
    sanitize_column,
)
from starwright.operators.concurrency import run_concurrently
from starwright.operators.quantiles import exact_quantiles
from starwright.operators.reshape import row_counts
from starwright.operators.sizing import local_table
from starwright.quality.rules import Rule, run_rules
from starwright.sources.tables import Tables, get_session

# Maximum violation rate on the current data for each severity. Rules above every threshold are not suggested.
MAX_VIOLATION_RATES = {ERROR: 0.0, WARNING: 0.05, INFO: 0.12}

MIN_KEY_DISTINCT_RATIO = 0.85
MIN_KEY_MATCH_RATIO = 0.85
MIN_ALLOWED_VALUE_RATIO = 0.002
MAX_ALLOWED_VALUES = 100
MIN_FOREIGN_KEY_VALUES = 100
FREE_TEXT_RATIO = 0.5
MIN_PATTERN_RATIO = 0.02
TYPICAL_RANGE_QUANTILES = (Decimal("0.05"), Decimal("0.95"))

_RULE_SCHEMA = (
    "rule_id long, table_name string, column_name string, kind string, bound decimal(38,2), allowed array<string>, "
    "pattern string, day date, parent_table string, parent_column string"
)
_PATTERN_SYMBOL_REGEXES = {"A": r"\p{Lu}+", "a": r"[\p{Ll}\p{Lo}\p{M}]+", "9": "[0-9]+"}
_EPOCH = date(1970, 1, 1)


def suggest_rules(
    tables: Tables,
    as_of: date,
    max_listed_values: int = MAX_ALLOWED_VALUES,
    min_referring_values: int = MIN_FOREIGN_KEY_VALUES,
) -> DataFrame:
    """Suggest key, range, allowed-value and pattern rules, with severity based on the current violation rate.

    Allowed-value lists need manual review, so those longer than ``max_listed_values`` are not suggested.
    Small integers match any sequential key, so a column whose name does not match a parent table
    needs at least ``min_referring_values`` distinct values to be treated as a foreign key.
    """
    spark = get_session(tables)
    shapes = _find_common_patterns(tables)
    tasks = [
        partial(_suggest_uniqueness_rules, tables, shapes),
        partial(_suggest_foreign_key_rules, tables, min_referring_values),
    ]
    if select_columns_by_type(tables, StringType):
        tasks.append(partial(_suggest_allowed_value_rules, tables, max_listed_values))
    candidates = [
        rule for rules in run_concurrently(spark, tasks) for rule in rules
    ] + _suggest_pattern_rules(shapes)

    keys = {
        (rule.table_name, rule.column_name)
        for rule in candidates
        if rule.kind in ("unique", "refers_to")
    }
    tasks = [
        partial(_suggest_range_rules, name, df, keys, as_of)
        for name, df in tables.items()
    ]
    candidates += [rule for rules in run_concurrently(spark, tasks) for rule in rules]
    candidates += [
        Rule(name, column, "not_null")
        for name, df in tables.items()
        for column in df.columns
    ]
    candidates.sort(key=lambda rule: (rule.table_name, rule.column_name, rule.kind))

    rules = local_table(
        spark,
        ((rule_id, *astuple(rule)) for rule_id, rule in enumerate(candidates, 1)),
        _RULE_SCHEMA,
    )
    violation_rate = F.try_divide("affected", "row_count")
    severity = F.coalesce(
        *(
            F.when(violation_rate <= max_rate, level)
            for level, max_rate in MAX_VIOLATION_RATES.items()
        )
    )
    results_df = run_rules(rules, tables).join(
        F.broadcast(row_counts(tables)), "table_name"
    )
    classified_df = results_df.select(
        *rules.columns,
        severity.alias("severity"),
        "affected",
        violation_rate.alias("affected_share"),
    )
    return classified_df.dropna(subset="severity")


def describe_rule() -> Column:
    """Format a suggested rule's parameter as readable text, or null if the rule kind has no parameter."""
    parent = F.concat("parent_table", F.lit("."), "parent_column")
    bound, day = (F.col(name).cast("string") for name in ("bound", "day"))
    return F.coalesce(bound, F.to_json("allowed"), "pattern", day, parent)


def _suggest_uniqueness_rules(
    tables: Tables, shapes: dict[tuple, list[Row]]
) -> list[Rule]:
    """Suggest uniqueness rules for integer and string columns with few duplicates, excluding free text."""

    def is_free_text(*column: str) -> bool:
        common_patterns = shapes.get(column, [])
        multiword_share = sum(
            row.share for row in common_patterns if re.search("a [Aa]", row.shape)
        )
        return multiword_share > FREE_TEXT_RATIO * sum(
            row.share for row in common_patterns
        )

    key_candidates = select_columns_by_type(tables, (IntegralType, StringType))
    return [
        Rule(row.table_name, row.column_name, "unique")
        for row in (distinct_counts(key_candidates).collect() if key_candidates else [])
        if row.approx_distinct > MIN_KEY_DISTINCT_RATIO * row.non_null
        and not is_free_text(row.table_name, row.column_name)
    ]


def _suggest_foreign_key_rules(tables: Tables, min_values: int) -> list[Rule]:
    """Suggest foreign key rules for columns whose values mostly match another table's key.

    Sequential IDs of unrelated tables also overlap, so a parent table that matches the column name is
    preferred. A name match is required if the child column is itself unique.
    """

    def matches_parent_name(row: Row) -> bool:
        stems = re.findall(
            "[a-z]{3,}", re.sub("(key|id)$", "", row.child_column.lower())
        )
        return any(stem in row.parent_table.lower() for stem in stems)

    candidates = (
        key_containment(tables)
        .filter(F.col("matched_rows") > MIN_KEY_MATCH_RATIO * F.col("child_rows"))
        .collect()
    )
    rules = []
    for column, rows in _group_by_column(
        candidates, "child_table", "child_column"
    ).items():
        best = max(
            rows,
            key=lambda row: (
                matches_parent_name(row),
                row.coverage,
                row.parent_table,
                row.parent_column,
            ),
        )
        if (
            matches_parent_name(best)
            or best.child_values < best.child_rows
            and best.child_values >= min_values
        ):
            rules.append(
                Rule(
                    *column,
                    "refers_to",
                    parent_table=best.parent_table,
                    parent_column=best.parent_column,
                )
            )
    return rules


def _suggest_allowed_value_rules(tables: Tables, max_values: int) -> list[Rule]:
    """Suggest allowed-value lists from each string column's frequent values, using their most common spelling."""
    frequent_df = frequent_values(
        select_columns_by_type(tables, StringType), MIN_ALLOWED_VALUE_RATIO
    ).filter("approx_count > 1")
    rules = []
    for column, rows in _group_by_column(frequent_df.collect()).items():
        rows_by_frequency = sorted(rows, key=lambda row: (row.approx_count, row.value))
        canonical_values = {
            row.value.strip().casefold(): row.value
            for row in rows_by_frequency
            if row.value.strip()
        }
        if len(canonical_values) <= max_values:
            rules.append(
                Rule(
                    *column, "one_of", allowed=tuple(sorted(canonical_values.values()))
                )
            )
    return rules


def _find_common_patterns(tables: Tables) -> dict[tuple, list[Row]]:
    """Return the common patterns of each string column, recognizing letters from any Unicode script."""

    def normalize_letters(text: Column) -> Column:
        return F.regexp_replace(
            F.regexp_replace(text, _PATTERN_SYMBOL_REGEXES["A"], "A"),
            _PATTERN_SYMBOL_REGEXES["a"],
            "a",
        )

    normalized_tables = {
        name: df.select(
            *(normalize_letters(named(column)).alias(column) for column in df.columns)
        )
        for name, df in select_columns_by_type(tables, StringType).items()
    }
    is_common = (F.col("share") >= MIN_PATTERN_RATIO) & (F.col("shape") != "")
    return _group_by_column(
        profile_text_patterns(normalized_tables).filter(is_common).collect()
        if normalized_tables
        else []
    )


def _suggest_pattern_rules(shapes: dict[tuple, list[Row]]) -> list[Rule]:
    """Suggest regex rules requiring values to match one of their column's common patterns."""

    def to_regex(shape: str) -> str:
        return "".join(
            _PATTERN_SYMBOL_REGEXES.get(symbol) or re.escape(symbol) for symbol in shape
        )

    return [
        Rule(
            *column,
            "matches",
            pattern="|".join(sorted(to_regex(row.shape) for row in rows)),
        )
        for column, rows in shapes.items()
    ]


def _suggest_range_rules(
    table: str, df: DataFrame, keys: set[tuple[str, str]], as_of: date
) -> list[Rule]:
    """Suggest bounds for non-key numeric columns, string lengths and dates, with a margin around the typical range."""
    numeric_columns = [
        column
        for column in columns_of_type(df, NumericType)
        if (table, column) not in keys
    ]
    string_columns = columns_of_type(df, StringType)
    temporal_columns = columns_of_type(df, TEMPORAL_TYPES)
    measures_df = df.select(
        *(sanitize_column(df, column).alias(column) for column in numeric_columns),
        *(F.length(named(column)).alias(column) for column in string_columns),
        *(
            F.unix_date(named(column).cast("date")).alias(column)
            for column in temporal_columns
        ),
    )
    rules = []
    for column, (low, high) in exact_quantiles(
        measures_df, TYPICAL_RANGE_QUANTILES
    ).items():
        if column in numeric_columns:
            rules += [
                Rule(table, column, "min", Decimal(0)),
                Rule(table, column, "max", _round_up(2 * abs(high))),
            ]
        elif column in string_columns:
            rules.append(
                Rule(
                    table,
                    column,
                    "max_length",
                    _round_up(high if low == high else 2 * high),
                )
            )
        else:
            first_year = (_EPOCH + timedelta(int(low))).year - math.ceil(
                (high - low) / 2 / 365
            )
            min_date = date(max(first_year, date.min.year), 1, 1)
            rules += [
                Rule(table, column, "not_before", day=min_date),
                Rule(table, column, "not_after", day=as_of),
            ]
    return rules


def _round_up(number: Decimal) -> Decimal:
    """Round up to the nearest value in the series 1, 2, 5, 10, 20, 50 and so on."""
    magnitude = Decimal(10) ** max(number.adjusted(), 0)
    return next(
        step * magnitude for step in (1, 2, 5, 10) if step * magnitude >= number
    )


def _group_by_column(
    rows: Iterable[Row], table: str = "table_name", column: str = "column_name"
) -> dict[tuple, list[Row]]:
    groups = defaultdict(list)
    for row in rows:
        groups[row[table], row[column]].append(row)
    return groups
