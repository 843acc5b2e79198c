"""Generators for small test extracts that cover edge cases. All data is synthetic."""

import json
import random
from datetime import date, datetime, timedelta
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from starwright.sources.tables import EXTRACT_SCHEMAS

NAN, INFINITY = float("nan"), float("inf")

# Synthetic customer and product values, most of them intentionally invalid.
NAMES = [
    None,
    "",
    " ",
    "\t",
    "\xa0Vela　",
    "vel\n",
    "Ada",
    "ADA",
    "Adda",
    "Zoë",
    "Zoe",
    "Ян",
    "A",
    "🌿x",
    "N" * 60,
]
EMAILS = [
    None,
    "",
    "a@b.c",
    "a@b.zz\n",
    " a@b.zz",
    "a@@b.zz",
    "a-at-b.zz",
    "a-at--at-b.zz",
    "a @ b.zz",
    "a@",
]
PHONES = [
    None,
    "",
    "1234567",
    "12345678",
    "1234-5678",
    "000000000",
    "９９９９９９９９９",
    "1" * 15,
    "1" * 16,
    "call me",
]
BIRTHDATES = [
    None,
    date(1899, 12, 31),
    date(1900, 1, 1),
    date(1990, 5, 1),
    date(2025, 6, 30),
    date(2025, 7, 1),
]
COUNTRIES = [None, "", "XA", "XA", "xa", " XA", "Île", "Ａ", "🌿"]
SKUS = [
    None,
    "",
    " ",
    "SKU-123",
    "SKU-1234\n",
    "sku-1234",
    "SKU-1254",
    "UNKNOWN",
    "SKU-" + "5" * 20,
]
PRODUCT_NAMES = [
    None,
    "",
    "Snow Kettle",
    'Say "5%" \\ k_5',
    "K\n5\n",
    "k5",
    "Ünknown 🌿",
    "Desk 55",
    "x" * 101,
]
CATEGORIES = [
    None,
    "",
    " ",
    "Audio",
    "Audio",
    "Audio ",
    "audio",
    "Audio\t",
    "Unknown",
    "Uncategorised",
    "Toys",
]
PRICES = [
    None,
    *map(
        Decimal,
        [
            "0",
            "-20",
            "0.01",
            "9",
            "10",
            "10",
            "11",
            "11.01",
            "100",
            "1000",
            "10000",
            "10000.01",
        ],
    ),
]
QUANTITIES = [None, 0, -3, 1, 1, 2, 5, 20]
TIMES = [
    None,
    datetime(2019, 12, 31, 23, 59, 59, 999999),
    datetime(2021, 12, 31, 23, 59, 59, 999999),
    datetime(2022, 1, 1),
    datetime(2023, 1, 31, 0, 0, 0, 500000),
    datetime(2024, 1, 1),
    datetime(2024, 3, 10, 2, 30),
    datetime(2024, 10, 1),
    datetime(2024, 12, 31, 23, 59, 59),
    datetime(2025, 6, 30, 23, 59, 59, 999999),
    datetime(2025, 7, 1),
    datetime(2025, 9, 30, 23, 59, 59),
    datetime(2033, 1, 1),
]
NULLABLE_BOOLEANS = [None, True, False]
FEED_START = datetime(2025, 7, 1)

# Synthetic export lines, most of them intentionally malformed.
CSV_LINES = [
    None,
    "",
    ",,,,,",
    "id,customer_id,product_id,quantity,unit_price,ordered_at",
    "ID,customer_id,product_id,quantity,unit_price,ordered_at",
    "1,2,3,4,5",
    "1,2,3,4,5,,",
    "7,,,,1.234,",
    "007,,,,,",
    "7,-0,3,-4,-5.5,2024-03-10 02:30:00",
    "8,+1,,,,",
    "8, 1,,,,",
    "8,１,,,,",
    "8,,,1000000000,,",
    "8,,,,1.,",
    "8,,,,123456789,",
    "8,,,,,2023-02-29 00:00:00",
    "8,,,,,2023-01-01 24:00:00",
    "8,,,,,2023-01-01 23:59:60",
    "8,,,,,2023-01-01T00:00:00",
    "8,,,,,2023-01-01 00:00:00\n",
    "8,,,,,0000-01-01 00:00:00",
    ",x,,,,",
    "1000000000000000000,,,,,",
    "999999999999999999,,,999999999,99999999.99,1500-02-28 23:59:59",
]
JSON_LINES = [
    None,
    "",
    " ",
    "null",
    "5",
    '"text"',
    "{}",
    '[{"id": 1}]',
    '{"id": 1',
    '{"id": 1} x',
    '{"id": 1}]',
    '{"id": 1}, {"id": 2}',
    '{"id": 1}{"id": 2}',
    '{"id": 1,}',
    "{'id': 1}",
    '{"id": 01}',
    '{"id": 1, "x": NaN}',
    '{"id": 1, "email": "a\tb"}',
    '{"ID": 1}',
    '{"id": null}',
    '{"id": "1"}',
    '{"id": 1.0}',
    '{"id": 1e2}',
    '{"id": true}',
    '{"id": 9223372036854775808}',
    '{"id": -9223372036854775808}',
    '{"phone": 5}',
    '{"id": 2, "phone": ["5"]}',
    '{"id": 2, "email": {}}',
    '{"id": 2, "birthdate": "2023-02-29"}',
    '{"id": 2, "birthdate": "2023-2-1"}',
    '{"id": 2, "birthdate": ""}',
    '{"id": 2, "signup_date": "2023-02-01 00:00:00"}',
    json.dumps({"id": 2, "phone": "1" * 31}),
    json.dumps(
        {
            "id": 2,
            "first_name": "🌿" * 50,
            "last_name": ' "a"\\\n',
            "email": "",
            "birthdate": "1500-01-01",
        }
    ),
    ' {"\\u0069d": 2, "extra": {"id": "x"}, "country": null}\t',
    '{"id": 3, "Email": 5, "country": "null"}',
]


def write_table(directory, name, rows, schema=None):
    """Write row tuples as one Parquet table of an extract."""
    schema = schema or to_arrow_schema(EXTRACT_SCHEMAS[name])
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )
    pq.write_table(table, f"{directory}/{name}.parquet")


def write_empty_extract(directory):
    """Write an extract in which every table is empty."""
    for name in EXTRACT_SCHEMAS:
        write_table(directory, name, [])
    _write_wholesale(directory, random.Random(0), 0)


def write_edge_case_extract(directory, seed):
    """Write an extract with boundary values in every column.

    Ids are spread across the 64-bit range, and hot keys account for a third of the rows.
    """
    rng = random.Random(seed)
    pick = rng.choice

    def generate_ids(count):
        ids = {
            rng.randrange(-(2**bits), 2**bits)
            for bits in (8, 17, 33, 62)
            for _ in range(count // 4)
        }
        return rng.sample(sorted(ids | {0, -1}), len(ids | {0, -1}))

    def pick_skewed(keys):
        return keys[0] if rng.random() < 1 / 3 else pick(keys)

    customer_ids = generate_ids(240)
    product_ids = generate_ids(80)
    order_ids = generate_ids(1600)

    def make_customer():
        email = pick(
            [
                pick(EMAILS),
                "desk@shop.test",
                f"{pick('uU')}{rng.randrange(90)}@vel.test",
            ]
        )
        phone = pick([pick(PHONES), f"(999) 555-{rng.randrange(200):04d}"])
        return (
            pick(NAMES),
            pick(NAMES),
            email,
            phone,
            pick(BIRTHDATES),
            pick(BIRTHDATES),
            pick(COUNTRIES),
        )

    def make_product():
        price = pick([*PRICES * 3, Decimal("99999999.99")])
        return (
            pick(SKUS),
            pick(PRODUCT_NAMES),
            pick(CATEGORIES),
            price,
            pick(QUANTITIES),
            pick(TIMES),
        )

    def make_restocked_product():
        return "SKU-0001", None, "Toys", pick(PRICES[:3]), pick(QUANTITIES), None

    def make_order():
        recent_ts = FEED_START + timedelta(
            minutes=rng.randrange(600), microseconds=pick([0, 0, 1])
        )
        if rng.random() < 1 / 3:
            return customer_ids[0], product_ids[0], 1, Decimal(10), recent_ts
        amounts = pick(
            [(pick(QUANTITIES), pick(PRICES))] * 99
            + [(-(2**31), Decimal("-99999999.99"))]
        )
        return (
            pick_skewed([None, *customer_ids]),
            pick([*product_ids, None, None]),
            *amounts,
            pick([*TIMES, recent_ts, recent_ts]),
        )

    def make_feed(keys, count, row_factories):
        changes = []
        for change_id in rng.sample(range(10 * count), count):
            changed_at = FEED_START + timedelta(hours=pick_skewed(range(40)))
            changes.append(
                (
                    change_id,
                    changed_at,
                    rng.random() < 0.2,
                    pick_skewed(keys),
                    *pick(row_factories)(),
                )
            )
        return rng.sample(changes + changes[: count // 5], count + count // 5)

    def make_export_lines(texts):
        line_ids = rng.sample(order_ids, len(order_ids))
        return [
            (line_id, "export.txt", text) for line_id, text in zip(line_ids, texts * 3)
        ]

    tables = {
        "src_customers": [(key, *make_customer()) for key in customer_ids[:200]],
        "src_products": [(key, *make_product()) for key in product_ids[:65]],
        "src_orders": [(key, *make_order()) for key in order_ids[:1200]],
        "customer_feed": make_feed(customer_ids[::-1], 240, [make_customer]),
        "product_feed": make_feed(
            product_ids,
            400,
            [make_product, make_restocked_product, make_restocked_product],
        ),
        "order_feed": make_feed(order_ids[1000:], 900, [make_order]),
        "order_csv": make_export_lines(CSV_LINES),
        "customer_json": make_export_lines(JSON_LINES),
        "match_reviews": [
            (n, pick_skewed(customer_ids), pick(customer_ids), pick(NULLABLE_BOOLEANS))
            for n in range(-9, 90)
        ],
        "check_rules": [
            (rule_id, *rule, pick([None, "ERROR"]))
            for rule_id, rule in zip(order_ids, _generate_quality_rules())
        ],
    }
    for name, rows in tables.items():
        write_table(directory, name, rows)
    _write_wholesale(directory, rng, 200)


def _generate_quality_rules():
    yield from (
        (table, column, rule_type, bound, allowed_values)
        for table, column in (
            ("src_products", "category"),
            ("src_orders", "quantity"),
            ("src_orders", "ordered_at"),
        )
        for rule_type in (
            "not_null",
            "unique",
            "min",
            "max",
            "max_length",
            "one_of",
            "UNIQUE",
            None,
        )
        for bound, allowed_values in (
            (None, None),
            (Decimal("1.50"), ["Audio", None]),
            (Decimal(5), []),
        )
    )
    for table, column in (
        (None, "id"),
        ("src_orders", None),
        ("src_orders", "ID"),
        ("order_feed", "id"),
    ):
        yield table, column, "not_null", None, None
    yield "src_orders", "id", "min", Decimal(0), None


def _write_wholesale(directory, rng, row_count):
    type_specs = {
        "key": (pa.int64(), None),
        "int": (pa.int64(), [None, -1, 1, 1, 2, 3, 999]),
        "float": (
            pa.float64(),
            [None, NAN, INFINITY, -INFINITY, -0.0, -1.0, 500.0, *[1.0, 2.0, 3.0] * 12],
        ),
        "time": (
            pa.timestamp("us"),
            [*TIMES, datetime(1899, 12, 31, 23, 59), datetime(1900, 1, 1)],
        ),
        "text": (pa.string(), NAMES),
    }
    table_specs = {
        "customer": "c_custkey:key c_name:text c_nationkey:int c_acctbal:float c_mktsegment:text",
        "orders": "o_orderkey:key o_custkey:int o_orderstatus:text o_totalprice:float o_orderdate:time "
        "o_orderpriority:text",
        "lineitem": "l_orderkey:int l_partkey:int l_suppkey:int l_linenumber:int l_quantity:float "
        "l_extendedprice:float l_discount:float l_tax:float l_returnflag:text l_linestatus:text l_shipdate:time",
        "part": "p_partkey:key p_name:text p_brand:text p_type:text p_size:int p_retailprice:float",
        "events": "event_id:int ts:time user_id:int event_type:text value:float props:text",
    }
    for name, spec in table_specs.items():
        columns = {
            column: type_specs[type_name]
            for column, type_name in (field.split(":") for field in spec.split())
        }
        rows = [
            [rng.choice(values) if values else key for _, values in columns.values()]
            for key in range(row_count)
        ]
        write_table(
            directory,
            name,
            rows,
            pa.schema({column: dtype for column, (dtype, _) in columns.items()}),
        )
