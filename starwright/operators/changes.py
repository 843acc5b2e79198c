"""Helpers for change data capture (CDC) feeds with late-arriving and duplicate records.

Changes are ordered by ``changed_at``, then ``change_id``. Records are selected with aggregates, so a
hot key is partially aggregated before the shuffle, and redelivered duplicates do not affect the result.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ENTRY_ORDER = ("changed_at", "change_id")
ENTRY_COLUMNS = (*ENTRY_ORDER, "deleted", "id")


def latest_change(columns: Sequence[str], among: Column | None = None) -> Column:
    """Build an aggregate returning ``columns`` of the latest change as a struct, optionally filtered by ``among``."""
    sort_key = F.struct(*ENTRY_ORDER)
    return F.max_by(
        F.struct(*columns), sort_key if among is None else F.when(among, sort_key)
    )


def get_latest_changes(changes_df: DataFrame) -> DataFrame:
    """Return the latest change record for each id."""
    return (
        changes_df.groupBy("id")
        .agg(latest_change(_payload_columns(changes_df)).alias("entry"))
        .select("id", "entry.*")
    )


def get_earliest_changes(changes_df: DataFrame) -> DataFrame:
    """Return the earliest change record for each id."""
    earliest = F.min_by(F.struct(*_payload_columns(changes_df)), F.struct(*ENTRY_ORDER))
    return changes_df.groupBy("id").agg(earliest.alias("entry")).select("id", "entry.*")


def filter_upserts(changes_df: DataFrame) -> DataFrame:
    """Return the insert and update records, dropping deletes."""
    return changes_df.filter(~F.col("deleted"))


def _payload_columns(changes_df: DataFrame) -> list[str]:
    return [column for column in changes_df.columns if column != "id"]
