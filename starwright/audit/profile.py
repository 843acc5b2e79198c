"""Exact data profiling: schemas, null counts, value statistics and text patterns."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from starwright.functions.text import shape
from starwright.functions.values import SCALAR_TYPES, columns_of_type, named
from starwright.operators.reshape import (
    UnpivotedTable,
    labelled_union,
    aggregate_to_rows,
)
from starwright.sources.tables import Tables


def profile_tables(
    tables: Tables, profile_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``profile_fn`` to each table and union the results with a leading ``table_name`` column."""
    return labelled_union(
        "table_name", {name: profile_fn(df) for name, df in tables.items()}
    )


def select_columns_by_type(tables: Tables, types: type | tuple[type, ...]) -> Tables:
    """Select the columns of the given types from each table, omitting tables that have none."""
    columns_by_table = {name: columns_of_type(df, types) for name, df in tables.items()}
    return {
        name: tables[name].select(*map(named, columns))
        for name, columns in columns_by_table.items()
        if columns
    }


def describe_schema(tables: Tables) -> DataFrame:
    """Return each column's position and data type, along with its table's row count."""

    def describe_table(df: DataFrame) -> DataFrame:
        row_count = F.count("*")
        return aggregate_to_rows(
            df,
            (
                {
                    "column_name": field.name,
                    "ordinal": n,
                    "data_type": field.dataType.simpleString(),
                    "row_count": row_count,
                }
                for n, field in enumerate(df.schema, 1)
            ),
        )

    return profile_tables(tables, describe_table)


def completeness(tables: Tables) -> DataFrame:
    """Return each column's null count and null percentage."""

    def count_nulls(df: DataFrame) -> DataFrame:
        null_counts = {name: F.count_if(named(name).isNull()) for name in df.columns}
        rows = (
            {"column_name": name, "row_count": F.count("*"), "null_count": count}
            for name, count in null_counts.items()
        )
        return aggregate_to_rows(df, rows)

    return profile_tables(tables, count_nulls).withColumn(
        "null_pct", F.try_divide(100.0 * F.col("null_count"), "row_count")
    )


def column_values(tables: Tables) -> DataFrame:
    """Return each scalar column's distinct count, minimum, maximum and most frequent value.

    Frequency ties are broken by choosing the smallest value.
    """

    def summarize(df: DataFrame) -> DataFrame:
        unpivoted = UnpivotedTable(df)
        min_max_exprs = (
            F.struct(*(agg_fn(slot).alias(slot) for slot in unpivoted.slots))
            for agg_fn in (F.min, F.max)
        )
        by_frequency = (
            unpivoted.counted()
            .groupBy("position", "occurrences")
            .agg(F.count("*"), *min_max_exprs)
        )
        column_stats = (
            by_frequency.toDF("position", "occurrences", "values", "least", "greatest")
            .groupBy("position")
            .agg(
                F.sum("values").alias("distinct_count"),
                F.min("least").alias("least"),
                F.max("greatest").alias("greatest"),
                F.max_by("least", "occurrences").alias("top"),
                F.max("occurrences").alias("top_count"),
            )
        )
        # column_stats has one row per column, so it is safe to broadcast, but omits columns with no non-null values.
        positions = df.sparkSession.range(len(df.columns), numPartitions=1).toDF(
            "position"
        )
        return positions.join(F.broadcast(column_stats), "position", "left").select(
            unpivoted.column_name().alias("column_name"),
            F.coalesce("distinct_count", F.lit(0)).alias("distinct_count"),
            unpivoted.text(F.col("least")).alias("min_value"),
            unpivoted.text(F.col("greatest")).alias("max_value"),
            unpivoted.text(F.col("top")).alias("top_value"),
            F.coalesce("top_count", F.lit(0)).alias("top_count"),
        )

    return profile_tables(select_columns_by_type(tables, SCALAR_TYPES), summarize)


def profile_text_patterns(tables: Tables) -> DataFrame:
    """Return the text patterns in each string column, with their frequency and smallest example value."""
    values_df = profile_tables(
        select_columns_by_type(tables, StringType),
        lambda df: df.unpivot([], None, "column_name", "value"),
    )
    key_cols = ["table_name", "column_name"]
    pattern_counts = (
        values_df.dropna()
        .groupBy(*key_cols, shape(F.col("value")).alias("shape"))
        .agg(F.count("*").alias("occurrences"), F.min("value").alias("example"))
    )
    # One row per column, so it is safe to broadcast.
    non_null_counts = values_df.groupBy(*key_cols).agg(
        F.count("value").alias("non_null")
    )
    share = (F.col("occurrences") / F.col("non_null")).alias("share")
    return pattern_counts.join(F.broadcast(non_null_counts), key_cols).select(
        *key_cols, "shape", "occurrences", share, "example"
    )
