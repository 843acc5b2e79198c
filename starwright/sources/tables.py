"""Read the shop's source tables with their declared schemas, and discover tables in other databases."""

from collections.abc import Callable, Mapping, Sequence
from fnmatch import fnmatchcase
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starwright import schemas
from starwright.sources.files import list_names
from starwright.sources.store import open_snapshot

Tables = Mapping[str, DataFrame]

_SUFFIX = ".parquet"

SOURCE_PREFIX = "src_"
SOURCE_SCHEMAS = {
    "customers": schemas.CUSTOMERS,
    "products": schemas.PRODUCTS,
    "orders": schemas.ORDERS,
}

# Tables in an extract directory, each stored as a Parquet file or directory named NAME.parquet.
EXTRACT_SCHEMAS = {
    "src_customers": schemas.CUSTOMERS,
    "src_products": schemas.PRODUCTS,
    "src_orders": schemas.ORDERS,
    "customer_feed": schemas.CUSTOMER_FEED,
    "product_feed": schemas.PRODUCT_FEED,
    "order_feed": schemas.ORDER_FEED,
    "order_csv": schemas.RAW_LINES,
    "customer_json": schemas.RAW_LINES,
    "match_reviews": schemas.MATCH_REVIEWS,
    "check_rules": schemas.CHECK_RULES,
}


class Source:
    """The shop's operational database. Each ``id`` is unique; no other constraints are enforced.

    Tables are opened lazily, since even listing the files of a large table is slow.
    """

    def __init__(self, spark: SparkSession, open_table: Callable[[str], DataFrame]):
        self.spark = spark
        self._table = cache(open_table)

    @classmethod
    def of(
        cls, customers: DataFrame, products: DataFrame, orders: DataFrame
    ) -> "Source":
        """Create a source from existing DataFrames."""
        return cls(
            orders.sparkSession,
            {"customers": customers, "products": products, "orders": orders}.get,
        )

    @property
    def customers(self) -> DataFrame:
        """One row per customer account."""
        return self._table("customers")

    @property
    def products(self) -> DataFrame:
        """One row per product."""
        return self._table("products")

    @property
    def orders(self) -> DataFrame:
        """One row per order line."""
        return self._table("orders")

    def tables(self, prefix: str = SOURCE_PREFIX) -> dict[str, DataFrame]:
        """Return all three tables by name. The default prefix matches the names used in extracts, audits and rules."""
        return {prefix + name: self._table(name) for name in SOURCE_SCHEMAS}


def conform_to_schema(
    df: DataFrame, schema: StructType, *extra_columns: Column
) -> DataFrame:
    """Select and cast the schema's columns in order, followed by any ``extra_columns``."""
    return df.select(
        *(F.col(field.name).cast(field.dataType) for field in schema), *extra_columns
    )


def table_path(extract_dir: str, name: str) -> str:
    """Return the path of a table in an extract directory."""
    return f"{extract_dir.rstrip('/')}/{name}{_SUFFIX}"


def read_table(spark: SparkSession, extract_dir: str, name: str) -> DataFrame:
    """Read a table from an extract directory using its declared schema."""
    return spark.read.schema(EXTRACT_SCHEMAS[name]).parquet(
        table_path(extract_dir, name)
    )


def read_source(spark: SparkSession, location: str) -> Source:
    """Open the source database from an extract directory or a published location."""
    snapshot = open_snapshot(spark, location)
    if snapshot.tables:
        return Source(
            spark,
            lambda name: conform_to_schema(snapshot.read(name), SOURCE_SCHEMAS[name]),
        )
    return Source(spark, lambda name: read_table(spark, location, SOURCE_PREFIX + name))


def discover_tables(
    spark: SparkSession, location: str, patterns: Sequence[str] = ("*",)
) -> dict[str, DataFrame]:
    """Read the matching tables from any directory or published location using their stored schemas.

    ``patterns`` are table names or glob patterns, and each must match at least one table.
    """
    snapshot = open_snapshot(spark, location)
    file_stems = (
        name.removesuffix(_SUFFIX)
        for name in list_names(spark, location)
        if name.endswith(_SUFFIX)
    )
    available_names, matched_names = list(snapshot.tables or file_stems), []
    for pattern in patterns:
        matches = [name for name in available_names if fnmatchcase(name, pattern)]
        if not matches:
            raise FileNotFoundError(f"No table at {location} matches {pattern}")
        matched_names += matches
    if snapshot.tables:
        return {name: snapshot.read(name) for name in matched_names}
    return {
        name: spark.read.parquet(table_path(location, name)) for name in matched_names
    }


def catalog_tables(spark: SparkSession, database: str) -> dict[str, DataFrame]:
    """Read the tables of a database in any Spark catalog, including a JDBC catalog."""
    table_rows = (
        spark.sql(f"SHOW TABLES IN {database}").filter("NOT isTemporary").collect()
    )
    if not table_rows:
        raise FileNotFoundError(f"No tables in {database}")
    return {
        row.tableName: spark.table(f"{database}.`{row.tableName}`")
        for row in table_rows
    }


def get_session(tables: Tables) -> SparkSession:
    """Return the SparkSession that the tables belong to."""
    return next(iter(tables.values())).sparkSession
