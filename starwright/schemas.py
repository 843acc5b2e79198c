"""Declared schemas of the shop's source tables, change feeds and side inputs."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

ID = LongType()
TEXT = StringType()
TIME = TimestampNTZType()
PRICE = DecimalType(10, 2)
LINE_TOTAL = DecimalType(20, 2)
AMOUNT = DecimalType(38, 2)


def schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def change_feed_schema(table_schema: StructType) -> StructType:
    """Build a table's change feed schema. Each record is either a delete or a full after-image of the row."""
    return StructType(
        schema(change_id=ID, changed_at=TIME, deleted=BooleanType()).fields
        + table_schema.fields
    )


CUSTOMERS = schema(
    id=ID,
    first_name=TEXT,
    last_name=TEXT,
    email=TEXT,
    phone=TEXT,
    birthdate=DateType(),
    signup_date=DateType(),
    country=TEXT,
)
PRODUCTS = schema(
    id=ID,
    sku=TEXT,
    name=TEXT,
    category=TEXT,
    price=PRICE,
    stock=IntegerType(),
    created_at=TIME,
)
ORDERS = schema(
    id=ID,
    customer_id=ID,
    product_id=ID,
    quantity=IntegerType(),
    unit_price=PRICE,
    ordered_at=TIME,
)

CUSTOMER_FEED = change_feed_schema(CUSTOMERS)
PRODUCT_FEED = change_feed_schema(PRODUCTS)
ORDER_FEED = change_feed_schema(ORDERS)

RAW_LINES = schema(line_id=ID, file_name=TEXT, raw_line=TEXT)
MATCH_REVIEWS = schema(review_id=ID, left_id=ID, right_id=ID, same_person=BooleanType())
CHECK_RULES = schema(
    rule_id=ID,
    table_name=TEXT,
    column_name=TEXT,
    kind=TEXT,
    bound=PRICE,
    allowed=ArrayType(TEXT),
    severity=TEXT,
)

# Maximum lengths of the string columns, in code points.
CUSTOMER_WIDTHS = {
    "first_name": 50,
    "last_name": 50,
    "email": 100,
    "phone": 30,
    "country": 50,
}
PRODUCT_WIDTHS = {"sku": 20, "name": 100, "category": 50}
