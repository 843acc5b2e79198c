"""Consecutive row numbers and running totals ordered by a unique integer key, without a global sort.

Keys that differ only in their low 12 bits form a block, so a block has at most 4,096 rows regardless
of the key distribution. A row's running total is the sum of all preceding blocks plus a window sum within
its own block, and block totals are computed recursively. Sparse keys, such as hashes, would produce nearly
one block per row, so they are range-partitioned at fixed, sampled boundaries instead. Results are
deterministic across task retries.
"""

from itertools import accumulate

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from starwright.operators.ordered import OrderedGroups, running_sum
from starwright.operators.sizing import (
    collect_if_at_most,
    repartition_for_sort,
    materialize_for_reuse,
)

BLOCK_BITS = 12
MAX_LITERAL_BLOCKS = 256
MIN_ROWS_PER_BLOCK = 8
MAX_SPARSE_BLOCKS = 10_000


def number_rows(df: DataFrame, key: str, output_col: str, start: int = 1) -> DataFrame:
    """Add ``output_col`` with consecutive row numbers from ``start``, in ascending order of ``key``."""
    return running_total(df, key, F.lit(1), output_col, initial=start - 1)


def get_max_row_number(df: DataFrame, column: str) -> int:
    """Return the highest row number in ``column``, or 0 if ``df`` is empty."""
    return df.agg(F.coalesce(F.max(column), F.lit(0))).first()[0]


def running_total(
    df: DataFrame, key: str, weight: Column, output_col: str, initial: int = 0
) -> DataFrame:
    """Add ``output_col`` with ``initial`` plus the cumulative sum of the integer ``weight``, including the current row.

    Blocks are aggregated eagerly, so ``df`` must return the same rows when it is re-evaluated.
    """
    rows_df = df.withColumn("_block", F.shiftright(F.col(key).cast("long"), BLOCK_BITS))
    block_aggs = F.sum(weight).alias("weight"), F.count("*").alias("rows")
    blocks_df = materialize_for_reuse(
        rows_df.groupBy(F.col("_block").alias("block")).agg(*block_aggs)
    )
    window = (
        Window.partitionBy("_block")
        .orderBy(key)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    block_running_sum = F.sum(weight).over(window)

    collected_blocks = collect_if_at_most(blocks_df, MAX_LITERAL_BLOCKS)
    if collected_blocks is None:
        block_count, row_count, null_count = blocks_df.agg(
            F.count("*"), F.sum("rows"), F.count_if(F.isnull("block"))
        ).first()
        if not null_count and block_count > max(
            MAX_SPARSE_BLOCKS, row_count / MIN_ROWS_PER_BLOCK
        ):
            groups = OrderedGroups(df, [], [key])
            rows_df = groups.add(groups.rows, **{output_col: running_sum(weight)})
            return rows_df.withColumn(output_col, initial + F.col(output_col)).drop(
                "_oversized", "_slice"
            )
        rows_df = repartition_for_sort(rows_df, ["_block"], row_count).withColumn(
            output_col, block_running_sum
        )
        totals_df = running_total(blocks_df, "block", F.col("weight"), "total")
        rows_df = rows_df.join(
            totals_df.selectExpr("block AS _block", "total - weight AS _offset"),
            "_block",
            "left",
        )
    else:
        rows_df = rows_df.withColumn(output_col, block_running_sum).withColumn(
            "_offset", _build_offset_map(collected_blocks)[F.col("_block")]
        )
    return rows_df.withColumn(
        output_col, initial + F.col("_offset") + F.col(output_col)
    ).drop("_block", "_offset")


def _build_offset_map(blocks: list[Row]) -> Column:
    """Build a map literal from each block to the total weight of all preceding blocks."""
    if any(row.block is None for row in blocks):
        raise ValueError("Rows cannot be numbered by a key that is null")
    blocks = sorted(blocks)
    offsets = accumulate((row.weight for row in blocks), initial=0)
    entries = ", ".join(
        f"{row.block}L, {offset}L" for row, offset in zip(blocks, offsets)
    )
    return F.expr(f"map({entries})").cast("map<long, long>")
