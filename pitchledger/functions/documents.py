"""SQL expressions for parsing JSON payloads and extracting values from the resulting `document` column.

A document is a two-element `variant` array: the parsed payload and its checksum. Paths are relative to the
payload; a missing path or incompatible type yields null. Extracting a value as `variant` copies it, so request
the final data type directly.
"""

from __future__ import annotations

from pitchledger.functions.parsing import sql_literal


def parse_document(payload: str) -> str:
    """Parse `payload` into a document, yielding null unless it is exactly one JSON value.

    Spark's parser ignores trailing content after the first value. To detect it, the payload is wrapped in an
    array with its checksum, which parses as the second element only if there is no trailing content.
    """
    parsed_expr = (
        f"try_parse_json(concat('[', {payload}, ',', xxhash64({payload}), ']'))"
    )
    checksum_matches = (
        f"try_variant_get(sealed, '$[1]', 'bigint') = xxhash64({payload})"
    )
    return f"get(filter(array({parsed_expr}), sealed -> {checksum_matches}), 0)"


def value_at(path: str, data_type: str = "variant") -> str:
    """Extract the value at `path` as the SQL type `data_type`."""
    return f"try_variant_get(document, '$[0]{path.removeprefix('$')}', {sql_literal(data_type)})"


def array_at(path: str, element_type: str = "variant") -> str:
    """Extract the array at `path`, casting its elements to `element_type`."""
    return value_at(path, f"array<{element_type}>")


def array_length(path: str) -> str:
    """Count the elements of the array at `path`. Casting records to boolean avoids reading their contents."""
    return f"array_size({array_at(path, 'boolean')})"


def member_count(path: str) -> str:
    """Count the keys of the object at `path`."""
    return f"array_size(map_keys({value_at(path, 'map<string, boolean>')}))"


def any_has_field(path: str, field: str) -> str:
    """Check whether any record in the array at `path` contains `field`, even with a null value.

    The first record usually has the field, so it is checked first to short-circuit the scan.
    """
    records = array_at(path, f"struct<{field}: variant>")
    return f"({value_at(f'{path}[0].{field}')} IS NOT NULL OR exists({records}, one -> one.{field} IS NOT NULL))"


def first_flagged_gameweek(flag: str) -> str:
    """Extract the id of the first gameweek in a bootstrap document, in array order, whose `flag` is true."""
    gameweeks = array_at("$.events", f"struct<id: string, {flag}: string>")
    return f"try_cast(get(filter({gameweeks}, week -> week.{flag} = 'true'), 0).id AS bigint)"
