"""Small shop dataset of 19 synthetic rows, with expected results calculated by hand."""

from datetime import date, datetime
from decimal import Decimal

from starwright import schemas
from starwright.operators.sizing import local_table
from starwright.sources.tables import Source

AS_OF = date(2025, 6, 30)

CUSTOMERS = [
    (
        10,
        "Ada",
        "Ng",
        "ada@example.com",
        "0400000010",
        date(1990, 5, 1),
        date(2021, 1, 1),
        "AU",
    ),
    (
        20,
        None,
        "Lee",
        "ada@example.com",
        None,
        date(2099, 12, 31),
        date(2022, 2, 2),
        "NZ",
    ),
    (
        30,
        None,
        None,
        "cy@@example.com",
        "12345",
        date(1885, 3, 3),
        date(2099, 12, 31),
        None,
    ),
    (40, "Di", None, None, "0400000040", date(1900, 1, 1), AS_OF, "AU"),
    (
        50,
        "Ada",
        "Ng",
        "ADA@example.com",
        "0400000050",
        date(1980, 1, 1),
        date(2020, 1, 1),
        "AU",
    ),
]
PRODUCTS = [
    (1, "SKU-0001", "Kettle", "Kitchen", Decimal("10.00"), 5, None),
    (2, "SKU-0001", "Desk", None, Decimal("-20.00"), -1, None),
    (3, None, None, "", Decimal("0.00"), 0, None),
    (4, "sku_4", "Ball", "Toys", None, None, None),
    (5, "SKU-0005", "Kite", "Toys", Decimal("7.50"), 3, None),
]
ORDERS = [
    (101, 10, 1, 2, Decimal("10.00"), datetime(2022, 1, 1)),
    (102, 10, 1, 0, Decimal("11.00"), datetime(2022, 1, 15, 9)),
    (103, 20, 2, -3, Decimal("-20.00"), datetime(2024, 2, 29, 9)),
    (104, 99999, 1, 1, Decimal("11.01"), datetime(2025, 6, 30, 23, 59, 59)),
    (105, None, None, 4, Decimal("5.00"), None),
    (106, 30, 3, 1, Decimal("50.00"), datetime(2025, 7, 1)),
    (107, 50, 4, 2, Decimal("10.00"), datetime(2021, 12, 31, 23, 59, 59)),
    (108, 10, 777, None, Decimal("3.00"), datetime(2023, 3, 3, 9)),
    (109, 10, 1, -1, Decimal("10.00"), datetime(2022, 1, 20, 9)),
]


def small_source(spark, customers=CUSTOMERS, products=PRODUCTS, orders=ORDERS):
    """Build a Source from the small shop dataset, optionally overriding any table's rows."""
    return Source.of(
        local_table(spark, customers, schemas.CUSTOMERS),
        local_table(spark, products, schemas.PRODUCTS),
        local_table(spark, orders, schemas.ORDERS),
    )


def feed(spark, schema, *changes):
    """Build a change feed from (day, row to upsert or id to delete) pairs. The day of July 2025 is also the change id."""
    n_attribute_columns = len(schema) - 4
    change_rows = [
        (
            day,
            datetime(2025, 7, day),
            *(
                (True, payload, *[None] * n_attribute_columns)
                if isinstance(payload, int)
                else (False, *payload)
            ),
        )
        for day, payload in changes
    ]
    return local_table(spark, change_rows, schema)


def make_customer(customer_id, email=None, last_name="New"):
    """Build a minimal customer row with only an id, a last name and an optional email."""
    return customer_id, None, last_name, email, None, None, None, None


def make_order_line(
    order_id, customer_id=10, quantity=1, ordered_at=datetime(2025, 7, 1), product_id=1
):
    """Build an order line with a unit price of 10.00."""
    return order_id, customer_id, product_id, quantity, Decimal(10), ordered_at
