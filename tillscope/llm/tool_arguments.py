"""Strict parsing, JSON Schema validation and canonical serialization of tool call arguments."""

import json
import operator
from collections.abc import Iterator, Mapping
from typing import Any

# An object with only this key references another call's result. Its value is that call's ID.
RESULT_KEY = "$result"

Schema = Mapping[str, Any] | bool

_TYPES = {
    "null": [type(None)],
    "boolean": [bool],
    "integer": [int],
    "number": [int, float],
    "string": [str],
    "array": [list],
    "object": [dict],
}

# Maps each JSON Schema limit keyword to (applicable type, measure function, comparison operator).
_LIMITS = {
    "minimum": ("number", operator.pos, operator.ge),
    "maximum": ("number", operator.pos, operator.le),
    "minLength": ("string", len, operator.ge),
    "maxLength": ("string", len, operator.le),
    "minItems": ("array", len, operator.ge),
    "maxItems": ("array", len, operator.le),
}
_KEYWORDS = {
    "type",
    "enum",
    "properties",
    "required",
    "additionalProperties",
    "items",
    *_LIMITS,
}
_ANNOTATIONS = {"$schema", "title", "description", "default", "examples", "format"}


def canonical_json(value: Any) -> str:
    """Serialize ``value`` as compact JSON with sorted keys and minimal escaping."""
    return json.dumps(
        value,
        sort_keys=True,
        separators=(",", ":"),
        ensure_ascii=False,
        allow_nan=False,
    )


def _parse_json_object(pairs: list[tuple[str, Any]]) -> dict:
    if len(members := dict(pairs)) < len(pairs):
        raise ValueError("A key is repeated")
    return members


def _parse_json_number(text: str) -> int | float:
    number = float(text)
    return int(number) if number.is_integer() and abs(number) < 2**53 else number


def parse_arguments(text: str | None) -> dict | None:
    """Parse a JSON object, normalizing 1.0 to 1. Return ``{}`` for null or empty text and None for invalid input."""
    try:
        arguments = json.loads(
            text or "{}",
            object_pairs_hook=_parse_json_object,
            parse_float=_parse_json_number,
        )
        canonical_json(arguments).encode()
    except (ValueError, RecursionError):
        return None
    return arguments if isinstance(arguments, dict) else None


def _is_reference(value: Any) -> bool:
    return (
        isinstance(value, dict)
        and len(value) == 1
        and isinstance(value.get(RESULT_KEY), str)
    )


def referenced_calls(arguments: Any) -> list[str]:
    """Return the sorted IDs of the calls whose results are referenced in ``arguments``."""
    call_ids, stack = set(), [arguments]
    while stack:
        if _is_reference(value := stack.pop()):
            call_ids.add(value[RESULT_KEY])
        elif isinstance(value, dict | list):
            stack.extend(value.values() if isinstance(value, dict) else value)
    return sorted(call_ids)


def check_schema_supported(schema: Schema) -> None:
    """Raise ValueError if the schema has a keyword that ``find_schema_violations`` would silently ignore."""
    if isinstance(schema, bool):
        return
    if unsupported := schema.keys() - _KEYWORDS - _ANNOTATIONS:
        raise ValueError(
            f"Unsupported keywords in a tool's schema: {', '.join(sorted(unsupported))}"
        )
    nested_schemas = [
        schema.get("items", True),
        schema.get("additionalProperties", True),
    ]
    for subschema in [*schema.get("properties", {}).values(), *nested_schemas]:
        check_schema_supported(subschema)


def find_schema_violations(
    value: Any, schema: Schema, path: str = "$"
) -> Iterator[str]:
    """Yield the JSON path and failing keyword of each schema violation. Result references match any type."""
    if schema is False:
        yield f"{path} unexpected"
    if isinstance(schema, bool) or _is_reference(value):
        return
    types = schema.get("type", list(_TYPES))
    if not any(
        type(value) in _TYPES[type_name]
        for type_name in ([types] if isinstance(types, str) else types)
    ):
        yield f"{path} type"
    options = schema.get("enum", [value])
    if not any(
        value == option and isinstance(value, bool) == isinstance(option, bool)
        for option in options
    ):
        yield f"{path} enum"
    for keyword, (type_name, measure, compare) in _LIMITS.items():
        if (
            keyword in schema
            and type(value) in _TYPES[type_name]
            and not compare(measure(value), schema[keyword])
        ):
            yield f"{path} {keyword}"
    if isinstance(value, list):
        for index, item in enumerate(value):
            yield from find_schema_violations(
                item, schema.get("items", True), f"{path}[{index}]"
            )
    if isinstance(value, dict):
        yield from (
            f"{path}.{key} required"
            for key in schema.get("required", ())
            if key not in value
        )
        for key in sorted(value):
            subschema = schema.get("properties", {}).get(
                key, schema.get("additionalProperties", True)
            )
            yield from find_schema_violations(value[key], subschema, f"{path}.{key}")
