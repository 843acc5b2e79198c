"""Detect duplicates that key constraints miss: resubmitted order lines and accounts with near-identical names."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starwright.functions.amounts import line_total
from starwright.functions.dates import MIN_PLAUSIBLE_DATE
from starwright.functions.text import full_name
from starwright.operators.ordered import (
    OrderedGroups,
    lead_value,
    last_non_null,
    lag_value,
)
from starwright.operators.similarity import find_similar_texts
from starwright.operators.sizing import repartition_if_small, materialize_for_reuse
from starwright.operators.skew import join_lookup_tables, salted_join
from starwright.sources.scratch import materialize

DUPLICATE_WINDOW_SECONDS = 60
MAX_NAME_EDITS = 2

_DUPLICATE_KEY_COLUMNS = ("customer_id", "product_id", "quantity", "unit_price")
_ACCOUNTS_PER_TASK = 500


def find_duplicate_orders(
    orders: DataFrame, window_seconds: int = DUPLICATE_WINDOW_SECONDS
) -> DataFrame:
    """Return duplicate order lines, each with the id of the first line in its session as ``original_id``.

    A line is a duplicate if it follows one with the same customer, product, quantity and price within
    ``window_seconds``. A session continues until the gap between such lines exceeds that window.
    """
    lines = orders.dropna(subset=["customer_id", "product_id", "ordered_at"])
    ordered_at = F.col("ordered_at")
    max_gap = F.lit(window_seconds).cast("interval second")
    key_groups = OrderedGroups(lines, _DUPLICATE_KEY_COLUMNS, ["ordered_at", "id"])
    with_adjacent_times = key_groups.add(
        key_groups.rows,
        previous_at=lag_value(ordered_at),
        next_at=lead_value(ordered_at),
    )
    flagged = with_adjacent_times.withColumn(
        "repeats",
        F.coalesce(ordered_at - F.col("previous_at") <= max_gap, F.lit(False)),
    )
    session_lines = flagged.filter(
        F.col("repeats") | (F.col("next_at") - ordered_at <= max_gap)
    ).select(*lines.columns, "repeats")

    session_groups = OrderedGroups(
        materialize_for_reuse(session_lines),
        _DUPLICATE_KEY_COLUMNS,
        ["ordered_at", "id"],
    )
    with_original_id = session_groups.add(
        session_groups.rows,
        original_id=last_non_null(F.when(~F.col("repeats"), F.col("id"))),
    )
    duplicates = with_original_id.filter("repeats").withColumnRenamed("id", "order_id")
    return duplicates.select(
        "order_id", "original_id", line_total().alias("line_total")
    )


def near_duplicate_customers(
    customers: DataFrame, as_of: date, max_edits: int = MAX_NAME_EDITS
) -> DataFrame:
    """Return all account pairs with the same plausible birthdate and lowercase names within ``max_edits`` edits.

    Fuzzy matching runs once per distinct name, and only the matches are expanded into account pairs.
    """
    name = F.lower(full_name(F.col("first_name"), F.col("last_name")))
    valid_customers = customers.filter(
        F.col("birthdate").between(MIN_PLAUSIBLE_DATE, as_of)
    )
    accounts = materialize_for_reuse(
        valid_customers.select(
            "id", F.col("birthdate").alias("block"), name.alias("text")
        ).dropna()
    )
    name_counts = materialize(
        accounts.groupBy("block", "text").agg(F.count("*").alias("holders"))
    )
    exact_matches = name_counts.filter("holders > 1").selectExpr(
        "block", "text", "text AS other_text", "0 AS distance"
    )
    matches = find_similar_texts(name_counts.drop("holders"), max_edits).unionByName(
        exact_matches
    )
    return _expand_account_pairs(accounts, name_counts, materialize(matches))


def _expand_account_pairs(
    accounts: DataFrame, name_counts: DataFrame, matches: DataFrame
) -> DataFrame:
    """Expand each pair of matching names into all pairs of accounts with those names."""
    name_key, other_name_key = (
        F.struct("block", F.col(column).alias("text"))
        for column in ("text", "other_text")
    )
    accounts_by_name = accounts.select(name_key.alias("name"), "id")
    name_pairs = matches.select(
        name_key.alias("name"), other_name_key.alias("partner"), "distance"
    )
    matched = join_lookup_tables(
        accounts_by_name, {"name": name_pairs}, spread_by=["id"]
    ).dropna(subset="distance")
    probe_accounts = repartition_if_small(
        materialize(matched.selectExpr("partner AS name", "id", "distance"))
    )

    # The pair count is quadratic in the accounts per name, so even a rare name may need salting across several tasks.
    salt_counts = name_counts.select(
        name_key.alias("name"), F.ceil(F.col("holders") / _ACCOUNTS_PER_TASK)
    )
    pairs = salted_join(
        probe_accounts,
        accounts_by_name.withColumnRenamed("id", "other_id"),
        salt_counts,
        spread_by=["id"],
    )
    return pairs.filter(
        (F.col("distance") > 0) | (F.col("id") < F.col("other_id"))
    ).select(
        F.least("id", "other_id").alias("left_id"),
        F.greatest("id", "other_id").alias("right_id"),
        F.col("name.block").alias("birthdate"),
        "distance",
    )
