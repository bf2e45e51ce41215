"""Parsing and validation of raw catalogue lines, each holding one product as a JSON object."""

import json
import re
import sys

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat,
    from_json,
    get,
    isnotnull,
    lit,
    map_contains_key,
    when,
    xxhash64,
)

from lotkeeper.functions.domains import is_valid, build_rejection_reason
from lotkeeper.rules import ACTIVE
from lotkeeper.tables import MONEY, PRODUCTS, TIME

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

PRODUCT_FIELDS = ("name", "description", "price", "status", "registered_at")

_PRICE_PATTERN = r"^-?\d{1,8}(\.\d{1,2})?\z"
_TIMESTAMP_PATTERN = r"^(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"
_UNQUOTED_VALUE_PATTERN = r'"\s*:\s*[^"n\s]'
_JSON_SEPARATOR_PATTERN = re.compile(r"[\s,:]*")
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse each line into product fields, an ``outcome`` and, unless ``added``, a ``reason``.

    A missing ``status`` defaults to active and a missing ``registered_at`` to ``received_at``, but
    explicit nulls are preserved. The fields of a ``malformed`` or ``invalid`` line are null.
    """
    fields = col("fields")

    def field_or_default(name: str, default: Column, parsed: Column) -> Column:
        return when(map_contains_key(fields, name), parsed).otherwise(default)

    registered_at = _null_unless_matches(
        fields["registered_at"], _TIMESTAMP_PATTERN
    ).try_cast(TIME)
    product_columns = {
        "name": fields["name"],
        "description": fields["description"],
        "price": _null_unless_matches(fields["price"], _PRICE_PATTERN).try_cast(MONEY),
        "status": field_or_default("status", lit(ACTIVE), fields["status"]),
        "registered_at": field_or_default(
            "registered_at", col("received_at"), registered_at
        ),
    }
    reason = when(fields.isNull(), "payload: malformed")
    for name in ("price", "registered_at"):
        reason = reason.when(
            fields[name].isNotNull() & col(name).isNull(), f"{name}: unreadable"
        )
    outcome = (
        when(is_valid(), "added")
        .when(fields.isNull(), "malformed")
        .otherwise("invalid")
    )
    return (
        _parse_payload(lines)
        .withColumns(product_columns)
        .withColumn(
            "reason", reason.otherwise(build_rejection_reason(PRODUCTS, ["product_id"]))
        )
        .withColumns({name: when(is_valid(), col(name)) for name in PRODUCT_FIELDS})
        .withColumn("outcome", outcome)
        .drop("fields")
    )


def _parse_payload(lines: DataFrame) -> DataFrame:
    """Parse the payload into the string map ``fields``; null unless it is exactly one JSON object."""

    @arrow_udf("string")
    def quote_values(payloads: pa.Array) -> pa.Array:
        return pa.array(
            [text and _quote_json_values(text) for text in payloads.to_pylist()],
            pa.string(),
        )

    # Spark ignores anything after the first JSON value. Wrapping the payload in an array that must
    # end with its checksum makes trailing content fail the parse instead.
    checksum = xxhash64("payload").cast("string")
    wrapped = concat(lit("["), "payload", lit(',{"seal":"'), checksum, lit('"}]'))
    values = col("values")
    payload = col("payload")
    # Spark also normalizes unquoted values, such as 1.50 to 1.5, so the few lines that contain any
    # are reparsed with those values quoted.
    quoted_payload = quote_values(
        when(isnotnull("fields") & payload.rlike(_UNQUOTED_VALUE_PATTERN), payload)
    )
    return (
        lines.withColumn(
            "values",
            from_json(wrapped, "array<map<string,string>>", _STRICT_JSON_OPTIONS),
        )
        .withColumn("fields", when(get(values, 1)["seal"] == checksum, get(values, 0)))
        .withColumn(
            "fields",
            coalesce(from_json(quoted_payload, "map<string,string>"), "fields"),
        )
        .drop("values")
    )


def _quote_json_values(payload: str) -> str:
    """Quote each unquoted, non-null top-level value of a valid JSON object, preserving its raw text."""
    decoder = json.JSONDecoder(parse_int=str)
    offset = payload.index("{") + 1
    parts = [payload[:offset]]
    while payload[start := _JSON_SEPARATOR_PATTERN.match(payload, offset).end()] != "}":
        _, end = decoder.raw_decode(payload, start)
        token = payload[start:end]
        parts += [
            payload[offset:start],
            token if token[0] in '"n' else json.dumps(token),
        ]
        offset = end
    return "".join([*parts, "}"])


def _null_unless_matches(text: Column, pattern: str) -> Column:
    return when(text.rlike(pattern), text)
