"""Unpivot columns into rows, so that many metrics or columns can be processed in a single table scan."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starwright.functions.values import format_value


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name. They must all have the same columns."""
    return reduce(DataFrame.unionByName, dfs)


def labelled_union(label_col: str, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union the tables, prepending a ``label_col`` column with each row's source table name."""
    return union_all(
        df.select(F.lit(name).alias(label_col), "*") for name, df in tables.items()
    )


def build_struct_array(rows: Iterable[Mapping[str, object]]) -> Column:
    """Build an array of structs for ``inline``. Values may be columns or literals; missing fields are null."""
    rows = list(rows)
    field_names = dict.fromkeys(name for row in rows for name in row)
    return F.array(
        *(
            F.struct(*(F.lit(row.get(name)).alias(name) for name in field_names))
            for row in rows
        )
    )


def with_computed_columns(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add large expressions as new columns that are evaluated only once.

    With ``withColumns``, a downstream filter would inline them at every reference until codegen fails to compile.
    """
    return df.select("*", F.inline(build_struct_array([columns])))


def aggregate_to_rows(df: DataFrame, rows: Iterable[Mapping[str, object]]) -> DataFrame:
    """Aggregate ``df`` in one pass into the given rows of literals and aggregates, even if it is empty."""
    return df.agg(build_struct_array(rows).alias("rows")).select(F.inline("rows"))


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the ``table_name`` and ``row_count`` of each table."""
    return union_all(
        aggregate_to_rows(df, [{"table_name": name, "row_count": F.count("*")}])
        for name, df in tables.items()
    )


class UnpivotedTable:
    """A table with columns of any type, unpivoted to one row per value. Nulls and NaNs are dropped.

    ``rows`` has the source column's ``position`` and one slot column per data type, only one of which is set.
    This preserves each type's equality and ordering, and only reported values are converted to strings.
    """

    def __init__(self, df: DataFrame):
        self._columns = df.columns
        types = [field.dataType for field in df.schema]
        self.slots = {
            f"slot_{index}": data_type
            for index, data_type in enumerate(dict.fromkeys(types))
        }

        def build_slot_expr(slot: str) -> str:
            cases = (
                f"WHEN {n} THEN c{n}"
                for n, data_type in enumerate(types)
                if data_type == self.slots[slot]
            )
            return f"CASE position {' '.join(cases)} END AS {slot}"

        self.rows = (
            df.toDF(*(f"c{n}" for n in range(len(types))))
            .withColumn(
                "position", F.explode(F.sequence(F.lit(0), F.lit(len(types) - 1)))
            )
            .selectExpr("position", *map(build_slot_expr, self.slots))
            .dropna(how="all", subset=list(self.slots))
        )

    def counted(self) -> DataFrame:
        """Return value counts: one row per column and distinct value, with its ``occurrences``."""
        return self.rows.groupBy("position", *self.slots).agg(
            F.count("*").alias("occurrences")
        )

    def column_name(self) -> Column:
        """Return the name of each row's source column."""
        return F.lit(self._columns)[F.col("position")]

    def value(self) -> Column:
        """Return the slots as a struct with the same sort order as the source column."""
        return F.struct(*self.slots)

    def text(self, value: Column) -> Column:
        """Format a struct of slots as a string for profile reports."""
        return F.coalesce(
            *(
                format_value(value[slot], data_type)
                for slot, data_type in self.slots.items()
            )
        )
