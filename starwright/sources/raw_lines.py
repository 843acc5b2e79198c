"""Load raw CSV and JSON exports against a declared schema, recording a reason for every rejected line.

Spark's built-in readers are too permissive for this: they trim, coerce and ignore trailing text. Here each
field is validated as text and cast only if it is valid.
"""

import json
import re
from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from operator import or_

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    IntegralType,
    LongType,
    StringType,
    StructType,
    TimestampNTZType,
)

from starwright.functions.text import is_full_match
from starwright.operators.sizing import repartition_if_small, materialize_for_reuse
from starwright.operators.skew import join_lookup_tables
from starwright.sources.scratch import Scratch
from starwright.sources.store import Snapshot, publish

LOADED = "loaded"
QUARANTINE = "quarantine"

# Spark's JSON parser rejects very long numbers or keys and very deep nesting. Lines this short cannot hit those limits.
_SHORT_LINE_MAX_LENGTH = 1_000

_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = r"(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"


def parse_csv_lines(lines: DataFrame, schema: StructType) -> DataFrame:
    """Parse unquoted CSV lines, adding the schema's columns and a ``status``. Empty fields become null.

    The status is the first match among header, field_count, bad_value, no_id and loaded.
    """
    fields = F.col("_fields")
    raw_values = {
        field.name: F.get(fields, index) for index, field in enumerate(schema)
    }
    typed_values = {
        field.name: _cast_text_value(raw_values[field.name], field.dataType)
        for field in schema
    }
    typed_df = (
        repartition_if_small(lines)
        .withColumn("_fields", F.split("raw_line", ","))
        .withColumns(typed_values)
    )
    cast_failures = (
        (text != "") & F.col(name).isNull() for name, text in raw_values.items()
    )
    status = (
        F.when(F.col("raw_line") == ",".join(schema.names), "header")
        .when(~F.array_size(fields).eqNullSafe(len(schema)), "field_count")
        .when(reduce(or_, cast_failures), "bad_value")
        .when(F.col("id").isNull(), "no_id")
        .otherwise(LOADED)
    )
    return typed_df.withColumn("status", status).drop("_fields")


def parse_json_lines(
    lines: DataFrame, schema: StructType, max_lengths: Mapping[str, int]
) -> DataFrame:
    """Parse one JSON object per line, adding the schema's columns and a ``status``.

    Integer columns must be JSON integers and all others JSON strings. The status is the first match
    among malformed, bad_value, no_id, too_long and loaded.
    """
    members = F.col("_members")
    needs_fallback = F.when(
        F.octet_length("raw_line") > _SHORT_LINE_MAX_LENGTH,
        F.isnull(_parse_with_hash_sentinel("raw_line")),
    ).otherwise(False)
    truncated_json = _make_json_truncator(
        schema.names, longest=max([_SHORT_LINE_MAX_LENGTH, *max_lengths.values()])
    )("raw_line")
    native_df = repartition_if_small(lines.filter(~needs_fallback)).withColumn(
        "_json", F.col("raw_line")
    )
    typed_df = _with_json_members(
        native_df.union(
            lines.filter(needs_fallback).withColumn("_json", truncated_json)
        )
    ).withColumns(
        {
            field.name: _cast_json_value(members[field.name], field.dataType)
            for field in schema
        }
    )
    cast_failures = (
        (members[name]["kind"] != "VOID") & F.col(name).isNull()
        for name in schema.names
    )
    length_violations = (
        F.length(name) > max_length for name, max_length in max_lengths.items()
    )
    status = (
        F.when(members.isNull(), "malformed")
        .when(reduce(or_, cast_failures), "bad_value")
        .when(F.col("id").isNull(), "no_id")
        .when(reduce(or_, length_violations, F.lit(False)), "too_long")
        .otherwise(LOADED)
    )
    return typed_df.withColumn("status", status).drop("_members")


def load_lines(parsed_df: DataFrame, schema: StructType, location: str) -> Snapshot:
    """Replace the ``loaded`` and ``quarantine`` tables with the parsed lines.

    Valid lines are deduplicated by id: the earliest is loaded and the rest are quarantined as repeated_id.
    """
    spark = parsed_df.sparkSession
    is_loaded = F.col("status") == LOADED
    with Scratch(spark) as scratch, publish(spark, location) as publication:
        lines = scratch.materialize(parsed_df)
        duplicate_ids = (
            lines.filter(is_loaded)
            .groupBy("id")
            .agg(F.min("line_id").alias("first_line"), F.count("*").alias("lines"))
            .filter(F.col("lines") > 1)
        )
        joined_df = join_lookup_tables(
            lines,
            {"id": materialize_for_reuse(duplicate_ids.drop("lines"))},
            spread_by=["line_id"],
        )
        is_duplicate = is_loaded & (F.col("line_id") > F.col("first_line"))
        classified_df = joined_df.withColumn(
            "status", F.when(is_duplicate, "repeated_id").otherwise(F.col("status"))
        )
        rejected_text = F.when(~is_loaded, F.col("raw_line")).alias("raw_line")
        publication.split_into_tables(
            classified_df.select(
                "line_id", "file_name", rejected_text, "status", *schema.names
            ),
            route=F.when(is_loaded, LOADED).otherwise(QUARANTINE),
            tables={
                LOADED: ["line_id", *schema.names],
                QUARANTINE: ["line_id", "file_name", "raw_line", "status"],
            },
        )
    return publication.current


def get_line_statuses(snapshot: Snapshot) -> DataFrame:
    """Return every input line's status, along with its typed values if it was loaded."""
    loaded_df = snapshot.read(LOADED)
    accepted_df = loaded_df.select(
        "line_id", F.lit(LOADED).alias("status"), *loaded_df.columns[1:]
    )
    return accepted_df.unionByName(
        snapshot.read(QUARANTINE).select("line_id", "status"), allowMissingColumns=True
    )


def _with_json_members(lines: DataFrame) -> DataFrame:
    """Add ``_members``, a map of key to ``kind`` and ``text``. It is null unless ``_json`` is a single JSON object."""
    is_fully_parsed = F.try_variant_get("_wrapped", "$[1]", "long") == F.xxhash64(
        "_json"
    )
    members = F.when(
        is_fully_parsed, F.try_variant_get("_wrapped", "$[0]", "map<string, variant>")
    )
    member_structs = F.transform_values(
        members,
        lambda _, value: F.struct(
            F.schema_of_variant(value).alias("kind"), value.cast("string").alias("text")
        ),
    )
    return (
        lines.withColumn("_wrapped", _parse_with_hash_sentinel("_json"))
        .withColumn("_members", member_structs)
        .drop("_wrapped", "_json")
    )


def _parse_with_hash_sentinel(column: str) -> Column:
    """Parse JSON text wrapped in an array that ends with the text's hash, a sentinel the text cannot contain.

    The parser stops after the first value, so the sentinel is needed to detect trailing content.
    """
    return F.try_parse_json(
        F.concat(
            F.lit("["),
            column,
            F.lit(","),
            F.xxhash64(column).cast("string"),
            F.lit("]"),
        )
    )


def _make_json_truncator(keys: Sequence[str], longest: int) -> Callable[[str], Column]:
    """Build a UDF that truncates a JSON object of any size without changing its status. Other input yields null.

    The UDF is a closure, so it is serialized by value and workers do not need to import this package.
    """
    token_pattern = re.compile(r'"(?:[^"\\]++|\\.)*+"?|[][{}]|[^][{}"]+', re.DOTALL)

    def parse_tokens(tokens: list[str]) -> object:
        """Parse JSON, rejecting NaN and infinities. Integers keep 21 characters, enough to detect 64-bit overflow."""
        return json.loads(
            "".join(tokens),
            parse_int=lambda n: int(n[:21]),
            parse_float=bool,
            parse_constant=int,
        )

    def truncate_line(line: str) -> str | None:
        stack = [[]]
        try:
            for token in token_pattern.findall(line):
                if token in ("[", "{"):
                    stack.append([])
                stack[-1].append(token)
                if token in ("]", "}") and len(stack) > 2:
                    parse_tokens(stack.pop())
                    stack[-1].append("[]")
            record = parse_tokens(stack[0] + stack[1]) if len(stack) == 2 else None
        except ValueError:
            return None
        if not isinstance(record, dict):
            return None
        items = ((key, record.get(key)) for key in keys)
        return json.dumps(
            {
                key: value[: longest + 1] if isinstance(value, str) else value
                for key, value in items
            }
        )

    @F.arrow_udf("string")
    def truncate_lines(lines: pa.Array) -> pa.Array:
        return pa.array(map(truncate_line, lines.to_pylist()), pa.string())

    return truncate_lines


def _cast_json_value(value: Column, data_type: DataType) -> Column:
    """Cast a JSON value to ``data_type``, returning null if it is missing or has the wrong JSON type."""
    if isinstance(data_type, IntegralType):
        return F.when(value["kind"] == "BIGINT", value["text"].try_cast(data_type))
    text = F.when(value["kind"] == "STRING", value["text"])
    return (
        text if isinstance(data_type, StringType) else _cast_text_value(text, data_type)
    )


def _cast_text_value(text: Column, data_type: DataType) -> Column:
    """Cast text to ``data_type``, returning null unless it matches that type's required format."""
    return F.when(
        is_full_match(text, _get_format_pattern(data_type)), text.try_cast(data_type)
    )


def _get_format_pattern(data_type: DataType) -> str:
    match data_type:
        case LongType():
            return r"-?[0-9]{1,18}"
        case IntegerType():
            return r"-?[0-9]{1,9}"
        case DecimalType(precision=precision, scale=scale) if 0 < scale < precision:
            return rf"-?[0-9]{{1,{precision - scale}}}(?:\.[0-9]{{1,{scale}}})?"
        case DateType():
            return _DATE_PATTERN
        case TimestampNTZType():
            return f"{_DATE_PATTERN} {_TIME_PATTERN}"
        case StringType():
            return r"(?s).+"
    raise TypeError(
        f"Columns of type {data_type.simpleString()} cannot be read from raw lines"
    )
