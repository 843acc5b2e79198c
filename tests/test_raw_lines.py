"""Test JSON ingestion against Python's json parser, and check the tables that CSV and JSON ingestion write."""

import json
import re
from datetime import date

from starwright import schemas
from starwright.operators.sizing import local_table
from starwright.plans.exchange import ingest_customer_json
from starwright.sources.raw_lines import (
    LOADED,
    QUARANTINE,
    load_lines,
    parse_csv_lines,
    parse_json_lines,
)
from starwright.sources.tables import read_table
from tests.support import rows_of


def refuse(_):
    raise ValueError


def parse_expected_value(name, value):
    if value is None:
        return None
    if name == "id":
        return (
            value if type(value) is int and -(2**63) <= value < 2**63 else refuse(value)
        )
    if type(value) is not str:
        refuse(value)
    if name.endswith("date"):
        return (
            date.fromisoformat(value)
            if re.fullmatch(r"\d{4}-\d\d-\d\d", value)
            else refuse(value)
        )
    return value


def compute_expected_outcome(text):
    try:
        record = json.loads(text or "", parse_constant=refuse)
    except ValueError:
        record = None
    if not isinstance(record, dict):
        return "malformed", None
    try:
        values = {
            name: parse_expected_value(name, record.get(name))
            for name in schemas.CUSTOMERS.names
        }
    except ValueError:
        return "bad_value", None
    if values["id"] is None:
        return "no_id", None
    if any(
        len(values[name] or "") > width
        for name, width in schemas.CUSTOMER_WIDTHS.items()
    ):
        return "too_long", None
    return "loaded", tuple(values.values())


def test_json_ingestion_matches_strict_parser(spark, extract):
    expected, loaded_ids = [], set()
    for line_id, _, text in rows_of(read_table(spark, extract, "customer_json")):
        status, values = compute_expected_outcome(text)
        if values and values[0] in loaded_ids:
            status, values = "repeated_id", None
        elif values:
            loaded_ids.add(values[0])
        expected.append((line_id, status, *(values or [None] * 8)))
    outcomes = ingest_customer_json(spark, extract)
    assert outcomes.schema.fields[2:] == schemas.CUSTOMERS.fields
    assert rows_of(outcomes) == expected


def test_json_parser_handles_long_numbers_long_keys_and_deep_nesting(spark):
    digits = "7" * 5_000
    nested_json = "[" * 50_000 + '{"a": "]"}' + "]" * 50_000
    statuses = {
        f'{{"id": 1, "x": {digits}, "email": "\\u00e9\\"["}}': "loaded",
        f'{{"id": 1, "x": {nested_json}}}': "loaded",
        f'{{"id": 1, "{"k" * 60_000}": 0.{digits}}}': "loaded",
        f'{{"id": {digits}}}': "bad_value",
        f'{{"id": 1.{digits}}}': "bad_value",
        f'{{"id": 1, "email": {nested_json}}}': "bad_value",
        f'{{"x": {digits}}}': "no_id",
        f'{{"id": 1, "x": {digits}, "email": "{digits}"}}': "too_long",
        f'{{"id": 1, "x": {nested_json[:-1]}}}': "malformed",
        f'{{"id": 1, "x": {digits}, "y": [NaN]}}': "malformed",
        f'{{"id": 1, "x": {digits}}} {{}}': "malformed",
        nested_json: "malformed",
    }
    lines = local_table(
        spark,
        [(n, "made-up.json", text) for n, text in enumerate(statuses)],
        schemas.RAW_LINES,
    )
    parsed = rows_of(
        parse_json_lines(lines, schemas.CUSTOMERS, schemas.CUSTOMER_WIDTHS),
        "line_id",
        "status",
        "email",
    )
    assert [status for _, status, _ in parsed] == list(statuses.values())
    assert parsed[0][2] == 'é"['


def test_quarantine_preserves_file_and_text_and_rerun_overwrites_both_tables(
    spark, extracts, location
):
    lines = read_table(spark, extracts["odd"], "order_csv")
    for _ in range(2):
        snapshot = load_lines(
            parse_csv_lines(lines, schemas.ORDERS), schemas.ORDERS, location
        )
    assert rows_of(snapshot.read(LOADED), "id") == [(7,), (999999999999999999,)]
    rejected = lines.join(snapshot.read(LOADED), "line_id", "left_anti")
    assert rows_of(snapshot.read(QUARANTINE).drop("status")) == rows_of(rejected)
