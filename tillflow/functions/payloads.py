"""Column expressions for parsing JSON payloads and ISO-8601 timestamps."""

from __future__ import annotations

import secrets
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    create_map,
    expr,
    from_json,
    get,
    lit,
    overlay,
    regexp_extract,
    schema_of_variant,
    size,
    substring_index,
    transform,
    when,
)

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
# Randomized so that producers cannot spoof the sentinel in a payload.
_SENTINEL_KEY = f"_end_{secrets.token_hex(8)}"
# Maps Spark variant types to JSON type names. All unlisted types are numbers.
_JSON_TYPES = {
    "STRING": "string",
    "BOOLEAN": "boolean",
    "VOID": "null",
    "OBJECT": "object",
    "ARRAY": "array",
}

# Matches an ISO-8601 date with an optional time (group 1), followed by an optional zone offset (group 2).
_ISO_8601_PATTERN = r"^\s*(\d{4}-\d\d-\d\d(?:[T ]\d\d(?::\d\d(?::\d\d(?:\.\d+)?)?)?)?)\s*(Z|[+-]\d\d(?::?\d\d)?|)\s*$"
_TIMESTAMP_TEMPLATE = "0000-00-00T00:00:00"


def parse_json_fields(json_col: str, fields: Mapping[str, str]) -> Column:
    """Parse top-level keys into a struct, or return null if the input is not exactly one complete JSON object.

    ``fields`` maps each key to a Spark type. A type mismatch nulls only the affected field. The
    struct ends with an internal sentinel field that callers should ignore.
    """
    fields_ddl = "".join(
        f"`{name}` {data_type}, " for name, data_type in fields.items()
    )
    return _parse_single_object(
        json_col, f"struct<{fields_ddl}{_SENTINEL_KEY} boolean>"
    )


def parse_json_map(json_col: str) -> Column:
    """Parse all top-level keys into a map of variants, or return null if the input is not one complete JSON object."""
    return _parse_single_object(json_col, "map<string, variant>")


def _parse_single_object(json_col: str, object_type: str) -> Column:
    """Parse a single JSON object, returning null if there is trailing content.

    Spark's parser stops after the first value and ignores the rest. The payload is therefore wrapped
    in an array and followed by a sentinel, which is parsed as the second element only if the payload
    has no trailing content.
    """
    wrapped_json = expr(f"""concat('[', {json_col}, ',{{"{_SENTINEL_KEY}":true}}]')""")
    parsed = from_json(wrapped_json, f"array<{object_type}>", _STRICT_JSON_OPTIONS)

    def unwrap_if_valid(items: Column) -> Column:
        return when(
            (size(items) == 2) & get(items, 1)[_SENTINEL_KEY].isNotNull(), get(items, 0)
        )

    # Bind the array to a lambda variable so the JSON is parsed once rather than once per reference.
    return transform(array(parsed), unwrap_if_valid)[0]


def json_type(variant: Column | str) -> Column:
    """Return the JSON type of a variant: string, number, boolean, null, object or array."""
    type_map = create_map(
        *(lit(type_name) for entry in _JSON_TYPES.items() for type_name in entry)
    )
    return coalesce(
        type_map[substring_index(schema_of_variant(variant), "<", 1)], lit("number")
    )


def parse_iso_timestamp(column: str) -> Column:
    """Parse an ISO-8601 date or datetime, defaulting to UTC if it has no offset. Return null for invalid input.

    A plain cast would use the session time zone and interpret "10:15:00" as a time today and "123456" as a year.
    """
    local_datetime = regexp_extract(expr(column), _ISO_8601_PATTERN, 1)
    zone = regexp_extract(expr(column), _ISO_8601_PATTERN, 2)
    padded_datetime = overlay(lit(_TIMESTAMP_TEMPLATE), local_datetime, 1)
    zone_or_utc = overlay(lit("Z"), zone, 1)
    return concat(padded_datetime, zone_or_utc).try_cast("timestamp")
