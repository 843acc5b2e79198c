"""Inject data quality defects into existing tables.

Row selection is deterministic: it depends only on the seed, the column and each row's unique key.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starwright.functions.draws import Draw
from starwright.operators.numbering import running_total
from starwright.operators.sizing import materialize_for_reuse
from starwright.operators.skew import join_lookup_tables
from starwright.synth.defects import Defect, malformed_email_defects, null_defect

ORPHAN_ID_RANGE_SIZE = 10_000

_MIN_ID, _MAX_ID = -(2**63), 2**63 - 1


def choose_defect(defects: Sequence[Defect], draw: Draw) -> Column:
    """Return the name of the defect selected for each row, or null. Defects are mutually exclusive."""
    return draw.one_of(
        [(defect.rate, F.lit(defect.name)) for defect in defects], otherwise=F.lit(None)
    )


def apply_defects(value: Column, defects: Sequence[Defect], draw: Draw) -> Column:
    """Apply the defect that ``choose_defect`` selects for the same draw, if any, to the value."""
    return draw.one_of(
        [(defect.rate, defect.spoil(value, draw[defect.name])) for defect in defects],
        otherwise=value,
    )


def inject_defects(
    df: DataFrame,
    column: str,
    defects: Sequence[Defect],
    seed: int,
    *,
    key: str = "id",
    eligible: Column | None = None,
    into: str | None = None,
    label: str | None = None,
) -> DataFrame:
    """Inject defects at their configured rates into a column's ``eligible`` values (non-null by default).

    The column is overwritten unless ``into`` names an output column. ``label`` adds a column of defect names.
    """
    value = F.col(column)
    draw = Draw(seed, F.col(key))["inject"][column][defects[0].name]
    eligible = value.isNotNull() if eligible is None else eligible
    columns = {
        into
        or column: F.when(eligible, apply_defects(value, defects, draw)).otherwise(
            value
        )
    }
    if label:
        columns[label] = F.when(eligible, choose_defect(defects, draw))
    return df.withColumns(columns)


def inject_nulls(
    df: DataFrame, column: str, rate: float, seed: int, **options
) -> DataFrame:
    """Set values to null at the given rate. ``options`` are passed to ``inject_defects``."""
    return inject_defects(df, column, [null_defect(rate)], seed, **options)


def inject_bad_emails(
    df: DataFrame, column: str, rate: float, seed: int, **options
) -> DataFrame:
    """Corrupt email addresses that contain an ``@``. ``options`` are passed to ``inject_defects``."""
    return inject_defects(
        df,
        column,
        malformed_email_defects(rate),
        seed,
        eligible=F.col(column).contains("@"),
        **options,
    )


def inject_orphans(
    df: DataFrame,
    column: str,
    parent_ids: DataFrame,
    rate: float,
    seed: int,
    key: str = "id",
    **options,
) -> DataFrame:
    """Replace valid foreign keys with ids absent from the single-column ``parent_ids``.

    ``options`` are passed to ``inject_defects``.
    """
    flagged = join_lookup_tables(
        df,
        {column: parent_ids.toDF(column).withColumn("_matched", F.lit(True))},
        spread_by=[key],
    )
    rows = flagged.select(*df.columns, "_matched")
    defects = [orphan_key_defect(rate, parent_ids)]
    return inject_defects(
        rows, column, defects, seed, key=key, eligible=F.col("_matched"), **options
    ).drop("_matched")


def inject_duplicates(
    df: DataFrame,
    column: str,
    rate: float,
    seed: int,
    key: str = "id",
    into: str | None = None,
) -> DataFrame:
    """Create duplicates by copying values from donor rows, recording each donor's key as ``donor_id``.

    A donor is any row with a smaller key whose value is non-null and not overwritten. Donors are
    numbered in key order, so each target row samples an index up to the count of preceding donors.
    """
    value = F.col(column)
    draw = Draw(seed, F.col(key))["inject"][column]["duplicate"]
    min_donor_key = df.filter(value.isNotNull()).agg(F.min(key)).first()[0]
    is_target = (
        F.lit(False)
        if min_donor_key is None
        else draw.chance(rate) & (F.col(key) > min_donor_key)
    )
    is_donor = value.isNotNull() & ~is_target

    with_donor_count = materialize_for_reuse(
        running_total(df, key, is_donor.cast("long"), "_donors")
    )
    donors = (
        with_donor_count.filter(is_donor)
        .select("_donors", value, key)
        .toDF("_pick", "_copy", "_donor")
    )
    targets = with_donor_count.filter(is_target).withColumn(
        "_pick", draw["donor"].integer(1, F.col("_donors"))
    )
    duplicates = join_lookup_tables(targets, {"_pick": donors}, spread_by=[key]).select(
        *df.columns, "_copy", "_donor"
    )
    combined = df.filter(~is_target).unionByName(duplicates, allowMissingColumns=True)
    result = combined.withColumns(
        {into or column: F.coalesce("_copy", value), "donor_id": F.col("_donor")}
    )
    return result.drop("_copy", "_donor")


def orphan_key_defect(rate: float, parent_ids: DataFrame) -> Defect:
    """Return a defect that replaces a foreign key with an id absent from the single-column ``parent_ids``."""
    low, high = _find_unused_id_range(
        parent_ids.toDF("id").select(F.col("id").cast("long"))
    )
    return Defect("orphan", rate, lambda _, draw: draw.integer(low, high))


def _find_unused_id_range(ids: DataFrame) -> tuple[int, int]:
    """Find a range of unused 64-bit ids, trying above the maximum, then below the minimum, then the first gap."""
    min_id, max_id = ids.agg(F.min("id"), F.max("id")).fillna(0).first()
    if max_id <= _MAX_ID - ORPHAN_ID_RANGE_SIZE:
        return max_id + 1, max_id + ORPHAN_ID_RANGE_SIZE
    if min_id >= _MIN_ID + ORPHAN_ID_RANGE_SIZE:
        return min_id - ORPHAN_ID_RANGE_SIZE, min_id - 1
    next_ids = ids.select(F.try_add("id", F.lit(1)).alias("id"))
    unused_id = next_ids.join(ids, "id", "left_anti").agg(F.min("id")).first()[0]
    return unused_id, unused_id
