"""Incremental fact table updates within a publication. Only changed rows are written."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starwright.operators.changes import get_latest_changes, filter_upserts
from starwright.operators.keys import prune_by_key_ranges, filter_by_keys
from starwright.operators.numbering import get_max_row_number
from starwright.operators.skew import join_lookup_tables
from starwright.sources.scratch import materialize
from starwright.sources.store import Publication, Snapshot
from starwright.warehouse.dimension_updates import DIMENSIONS, Dimension
from starwright.warehouse.dimensions import extend_calendar
from starwright.warehouse.facts import number_lines, order_facts, resolve_lines
from starwright.warehouse.star import (
    AWAITS_MEMBER,
    FACT_LAYOUT,
    LAST_ORDER_KEY,
    arrange_facts,
)

FACT_TABLE = "fact_orders"


def append_facts(
    publication: Publication,
    orders: DataFrame,
    dimensions: Sequence[Dimension] = DIMENSIONS,
) -> None:
    """Append new order lines to the fact table, assigning the next surrogate keys."""
    snapshot = publication.current
    high_water_mark = _get_order_key_high_water_mark(snapshot)
    row_count = orders.count()
    facts = order_facts(
        orders, _prune_dimensions(orders, snapshot, dimensions), high_water_mark + 1
    )
    publication.append_rows(FACT_TABLE, arrange_facts(facts), FACT_LAYOUT, row_count)
    publication.notes[LAST_ORDER_KEY] = high_water_mark + row_count
    _extend_stored_calendar(publication, orders)


def merge_facts(publication: Publication, feed: DataFrame) -> None:
    """Apply the latest change per order id as a delete, update or insert. Updated rows keep their surrogate keys."""
    snapshot = publication.current
    high_water_mark = _get_order_key_high_water_mark(snapshot)
    existing_keys = snapshot.read(FACT_TABLE).select(
        F.col("order_id").alias("id"), "order_sk"
    )
    changes = materialize(
        get_latest_changes(feed).join(
            filter_by_keys(existing_keys, feed.select("id")), "id", "left"
        )
    )
    upserts = filter_upserts(changes)
    is_existing = F.col("order_sk").isNotNull()
    lines = upserts.filter(is_existing).unionByName(
        number_lines(upserts.filter(~is_existing), high_water_mark + 1)
    )
    facts = materialize(
        resolve_lines(lines, _prune_dimensions(upserts, snapshot, DIMENSIONS), upserts)
    )

    stale_keys = changes.filter(is_existing).select("order_sk")
    publication.revise_rows(
        FACT_TABLE, stale_keys, arrange_facts(facts), FACT_LAYOUT, facts.count()
    )
    publication.notes[LAST_ORDER_KEY] = max(
        high_water_mark, get_max_row_number(facts, "order_sk")
    )
    _extend_stored_calendar(publication, upserts)


def rekey_facts(
    publication: Publication, dimensions: Sequence[Dimension] = DIMENSIONS
) -> None:
    """Reassign facts from the Unknown member to late-arriving customer or product dimension members."""
    snapshot = publication.current
    lookups, updates = {}, {}
    for dimension in dimensions:
        join_key, surrogate_key = (
            f"unmatched_{dimension.natural_key}",
            dimension.surrogate_key,
        )
        lookups[join_key] = (
            snapshot.read(dimension.table)
            .select(dimension.natural_key, surrogate_key)
            .toDF(join_key, f"found_{surrogate_key}")
        )
        updates[surrogate_key] = F.coalesce(f"found_{surrogate_key}", surrogate_key)
    has_key_change = reduce(
        or_,
        (update != F.col(surrogate_key) for surrogate_key, update in updates.items()),
    )

    unmatched = snapshot.read(FACT_TABLE).filter(AWAITS_MEMBER)
    resolved = join_lookup_tables(unmatched, lookups, spread_by=["order_id"]).filter(
        has_key_change
    )
    rekeyed = materialize(resolved.withColumns(updates).select(*unmatched.columns))
    publication.revise_rows(
        FACT_TABLE,
        rekeyed.select("order_sk"),
        arrange_facts(rekeyed),
        FACT_LAYOUT,
        rekeyed.count(),
    )


def _prune_dimensions(
    orders: DataFrame, snapshot: Snapshot, dimensions: Sequence[Dimension]
) -> list[DataFrame]:
    """Read each dimension, pruned to the natural key ranges referenced by ``orders``."""
    return [
        prune_by_key_ranges(
            snapshot.read(dimension.table), orders.select(dimension.natural_key)
        )
        for dimension in dimensions
    ]


def _get_order_key_high_water_mark(snapshot: Snapshot) -> int:
    """Return the highest ``order_sk`` ever assigned, which can exceed the table's current maximum after deletes."""
    if LAST_ORDER_KEY in snapshot.notes:
        return snapshot.notes[LAST_ORDER_KEY]
    return (
        get_max_row_number(snapshot.read(FACT_TABLE), "order_sk")
        if FACT_TABLE in snapshot.tables
        else 0
    )


def _extend_stored_calendar(publication: Publication, orders: DataFrame) -> None:
    """Extend ``dim_date`` if it exists and any order date falls outside its range."""
    if "dim_date" not in publication.current.tables:
        return
    calendar = publication.current.read("dim_date")
    min_date, max_date = (
        calendar.agg(agg_func("full_date")).scalar() for agg_func in (F.min, F.max)
    )
    if not orders.filter(
        ~F.col("ordered_at").cast("date").between(min_date, max_date)
    ).isEmpty():
        publication.replace_table("dim_date", extend_calendar(calendar, orders))
