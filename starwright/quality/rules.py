"""Evaluation of user-defined data quality rules stored in a table.

Each rule specifies a table, a column and a kind. Some kinds require additional rule columns:

==========================  ===================================
not_null, unique            (none)
min, max, max_length        bound
one_of                      allowed
matches                     pattern
not_before, not_after       day
refers_to                   parent_table and parent_column
==========================  ===================================

Rules that cannot be applied to the tables are reported as INVALID; the remaining rules still run.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, fields
from datetime import date
from decimal import Decimal
from itertools import islice

from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, NumericType, StringType

from starwright.functions.dates import date_literal
from starwright.functions.flags import pass_or_fail
from starwright.functions.text import is_full_match
from starwright.functions.values import (
    SCALAR_TYPES,
    TEMPORAL_TYPES,
    named,
    sanitize_column,
)
from starwright.operators.keys import count_orphans, find_duplicates
from starwright.operators.reshape import aggregate_to_rows, union_all
from starwright.operators.sizing import local_table
from starwright.sources.scratch import materialize
from starwright.sources.tables import Tables, get_session

# Each rule adds expressions to the query plan, so large rule sets are split across several plans and scans.
RULES_PER_PLAN = 1_000
RULES_PER_PASS = 100

_KEY_TYPES = (NumericType, StringType)


@dataclass(frozen=True)
class Rule:
    """A rule definition. Rules with identical definitions are evaluated only once."""

    table_name: str | None
    column_name: str | None
    kind: str | None
    bound: Decimal | None = None
    allowed: tuple[str | None, ...] | None = None
    pattern: str | None = None
    day: date | None = None
    parent_table: str | None = None
    parent_column: str | None = None


def run_rules(rules: DataFrame, tables: Tables) -> DataFrame:
    """Evaluate each rule and add its ``affected`` row count and ``status`` (PASS, FAIL or INVALID).

    A unique rule counts duplicated values rather than rows. Nulls violate only not_null rules.
    Row-level rules on the same table share scans.
    """
    rule_columns = [field.name for field in fields(Rule) if field.name in rules.columns]
    hashed_rules = rules.withColumn("_test", F.md5(F.to_json(F.struct(*rule_columns))))
    batches = _batch_distinct_rules(
        hashed_rules.select("_test", *rule_columns).distinct()
    )
    counts = [materialize(_count_violations(batch, tables)) for batch in batches]
    results = hashed_rules.join(
        union_all([_empty_counts(tables), *counts]), "_test", "left"
    ).drop("_test")
    return results.withColumn(
        "status", F.coalesce(pass_or_fail(F.col("affected")), F.lit("INVALID"))
    )


def _batch_distinct_rules(rules: DataFrame) -> Iterator[dict[str, Rule]]:
    """Yield batches of up to ``RULES_PER_PLAN`` rules, keyed by the hash of their definition."""

    def to_hashable(value):
        return tuple(value) if isinstance(value, list) else value

    rows = rules.toLocalIterator()
    while batch := list(islice(rows, RULES_PER_PLAN)):
        yield {
            rule_hash: Rule(**dict(zip(rules.columns[1:], map(to_hashable, values))))
            for rule_hash, *values in batch
        }


def _count_violations(rules: dict[str, Rule], tables: Tables) -> DataFrame:
    """Return the ``affected`` count for each valid rule."""
    counts = [_empty_counts(tables)]
    row_aggs_by_table = defaultdict(list)
    for rule_hash, rule in rules.items():
        if _column_type(tables, rule.table_name, rule.column_name) is None:
            continue
        if (
            is_violation := _row_violation_condition(tables[rule.table_name], rule)
        ) is not None:
            row_aggs_by_table[rule.table_name].append(
                {"_test": rule_hash, "affected": F.count_if(is_violation)}
            )
        elif (violations := _count_violations_by_value(tables, rule)) is not None:
            counts.append(
                aggregate_to_rows(
                    violations,
                    [
                        {
                            "_test": rule_hash,
                            "affected": F.coalesce(F.sum("affected"), F.lit(0)),
                        }
                    ],
                )
            )
    for table_name, aggs in row_aggs_by_table.items():
        offsets = range(0, len(aggs), RULES_PER_PASS)
        counts += [
            aggregate_to_rows(
                tables[table_name], aggs[offset : offset + RULES_PER_PASS]
            )
            for offset in offsets
        ]
    return union_all(counts)


def _empty_counts(tables: Tables) -> DataFrame:
    return local_table(get_session(tables), [], "_test string, affected long")


def _column_type(
    tables: Tables, table: str | None, column: str | None
) -> DataType | None:
    return (
        tables[table].schema[column].dataType
        if table in tables and column in tables[table].columns
        else None
    )


def _row_violation_condition(df: DataFrame, rule: Rule) -> Column | None:
    """Return a predicate matching rows that violate the rule, or None if it is not a valid row-level rule."""
    value = sanitize_column(df, rule.column_name)
    data_type = df.schema[rule.column_name].dataType
    match rule.kind, data_type:
        case "not_null", _:
            return named(rule.column_name).isNull()
        case "min", NumericType() if rule.bound is not None:
            return value < rule.bound
        case "max", NumericType() if rule.bound is not None:
            return value > rule.bound
        case "max_length", StringType() if rule.bound is not None:
            return F.length(value) > rule.bound
        case "one_of", StringType() if rule.allowed is not None:
            return value.isNotNull() & ~value.isin(
                [option for option in rule.allowed if option is not None]
            )
        case "matches", StringType() if rule.pattern is not None and _is_valid_regex(
            df, rule.pattern
        ):
            return ~is_full_match(value, rule.pattern)
        case "not_before", _ if (
            isinstance(data_type, TEMPORAL_TYPES) and rule.day is not None
        ):
            return value.cast("date") < date_literal(rule.day)
        case "not_after", _ if (
            isinstance(data_type, TEMPORAL_TYPES) and rule.day is not None
        ):
            return value.cast("date") > date_literal(rule.day)
    return None


def _count_violations_by_value(tables: Tables, rule: Rule) -> DataFrame | None:
    """Return the ``affected`` count per violating value, or None if the rule is not a valid cross-row rule."""
    df = tables[rule.table_name]
    data_type = _column_type(tables, rule.table_name, rule.column_name)
    if rule.kind == "unique" and isinstance(data_type, SCALAR_TYPES):
        return find_duplicates(df, [rule.column_name]).select(
            F.lit(1).alias("affected")
        )
    parent_type = _column_type(tables, rule.parent_table, rule.parent_column)
    can_join = any(
        isinstance(data_type, key_type) and isinstance(parent_type, key_type)
        for key_type in _KEY_TYPES
    )
    if rule.kind == "refers_to" and can_join:
        orphans = count_orphans(
            df, rule.column_name, tables[rule.parent_table], rule.parent_column
        )
        return orphans.withColumnRenamed("rows", "affected")
    return None


def _is_valid_regex(df: DataFrame, pattern: str) -> bool:
    try:
        local_table(df.sparkSession, [[""]], "text string").select(
            is_full_match(F.col("text"), pattern)
        ).collect()
    except PySparkException:
        return False
    return True
