"""Incremental dimension updates within a publication. Members are never hard-deleted and surrogate keys are stable."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starwright.operators.changes import ENTRY_COLUMNS, latest_change
from starwright.operators.keys import filter_by_keys
from starwright.operators.numbering import get_max_row_number
from starwright.sources.scratch import materialize
from starwright.sources.store import Publication
from starwright.warehouse.dimensions import (
    customer_members,
    product_members,
    with_surrogate_key,
)
from starwright.warehouse.star import DIMENSION_LAYOUT


@dataclass(frozen=True)
class Dimension:
    """A dimension's table name, key columns and transformation from source rows to members."""

    table: str
    natural_key: str
    surrogate_key: str
    members: Callable[..., DataFrame]


CUSTOMER_DIMENSION = Dimension(
    "dim_customer", "customer_id", "customer_sk", customer_members
)
PRODUCT_DIMENSION = Dimension(
    "dim_product", "product_id", "product_sk", product_members
)
DIMENSIONS = (CUSTOMER_DIMENSION, PRODUCT_DIMENSION)


def upsert_members(
    publication: Publication, dimension: Dimension, feed: DataFrame
) -> None:
    """Upsert the latest attributes from the change feed (SCD Type 1), assigning the next surrogate keys to new ids.

    Deleted members are soft-deleted with ``is_deleted`` because facts still reference them. Only the
    members in the feed are written.
    """
    existing = publication.current.read(dimension.table)
    if "is_deleted" not in existing.columns:
        existing = existing.withColumn("is_deleted", F.lit(False))
    key = dimension.natural_key
    incoming = F.col("fed")
    attributes = [
        name
        for name in existing.columns
        if name not in (key, dimension.surrogate_key, "is_deleted")
    ]
    updates = {
        name: F.when(incoming["arrived_at"].isNotNull(), incoming[name]).otherwise(
            F.col(name)
        )
        for name in attributes
    }
    updates["is_deleted"] = F.coalesce(incoming["is_deleted"], F.col("is_deleted"))

    changes = materialize(_get_latest_changes(dimension, feed))
    matched = materialize(filter_by_keys(existing, changes.select(key)))
    updated = matched.join(
        changes.select(key, F.struct("*").alias("fed")), key
    ).withColumns(updates)
    new_members = _build_new_members(dimension, changes, existing, matched)
    upserts = materialize(
        updated.select(*existing.columns).unionByName(
            new_members.select(*existing.columns)
        )
    )
    publication.revise_rows(
        dimension.table,
        matched.select(dimension.surrogate_key),
        upserts,
        DIMENSION_LAYOUT,
    )


def add_new_members(
    publication: Publication, dimension: Dimension, feed: DataFrame, log: str
) -> None:
    """Insert the feed's new ids without updating existing members, and record arrival times in the ``log`` table."""
    existing = publication.current.read(dimension.table)
    changes = materialize(_get_latest_changes(dimension, feed))
    new_members = _build_new_members(
        dimension,
        changes,
        existing,
        filter_by_keys(existing, changes.select(dimension.natural_key)),
    )
    publication.append_rows(
        dimension.table, new_members.select(*existing.columns), DIMENSION_LAYOUT
    )
    publication.append_rows(
        log,
        new_members.select(
            dimension.natural_key, dimension.surrogate_key, "arrived_at"
        ),
    )


def _get_latest_changes(dimension: Dimension, feed: DataFrame) -> DataFrame:
    """Return each id's latest attributes, ``is_deleted`` and ``arrived_at`` (null if the id has only deletes)."""
    is_upsert = ~F.col("deleted")
    changes = feed.groupBy("id").agg(
        latest_change(
            [name for name in feed.columns if name not in ENTRY_COLUMNS],
            among=is_upsert,
        ).alias("details"),
        latest_change(["deleted"])["deleted"].alias("is_deleted"),
        F.min(F.when(is_upsert, F.col("changed_at"))).alias("arrived_at"),
    )
    return dimension.members(
        changes.select("*", "details.*"), extra=["is_deleted", "arrived_at"]
    )


def _build_new_members(
    dimension: Dimension, changes: DataFrame, existing: DataFrame, matched: DataFrame
) -> DataFrame:
    key = dimension.natural_key
    new_members = changes.dropna(subset="arrived_at").join(matched, key, "left_anti")
    next_surrogate_key = get_max_row_number(existing, dimension.surrogate_key) + 1
    return with_surrogate_key(
        materialize(new_members), key, dimension.surrogate_key, next_surrogate_key
    )
