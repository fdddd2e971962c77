"""Strict parsing, canonical serialization and schema validation for JSON tool arguments."""

from __future__ import annotations

import json
import math
import operator
import re
from collections.abc import Iterator, Mapping

_TYPES = {
    "null": (type(None),),
    "boolean": (bool,),
    "integer": (int,),
    "number": (int, float),
    "string": (str,),
    "array": (list,),
    "object": (dict,),
}

# JSON Schema keyword -> (value type it applies to, validation predicate).
_LIMITS = {
    "minimum": ("number", operator.ge),
    "maximum": ("number", operator.le),
    "exclusiveMinimum": ("number", operator.gt),
    "exclusiveMaximum": ("number", operator.lt),
    "minLength": ("string", lambda value, limit: len(value) >= limit),
    "maxLength": ("string", lambda value, limit: len(value) <= limit),
    "pattern": ("string", lambda value, pattern: re.search(pattern, value)),
    "minItems": ("array", lambda value, limit: len(value) >= limit),
    "maxItems": ("array", lambda value, limit: len(value) <= limit),
}
_STRUCTURE_KEYWORDS = {"type", "enum", "const", "anyOf", "items"}
_OBJECT_KEYWORDS = {"properties", "required", "additionalProperties"}
_ANNOTATION_KEYWORDS = {
    "$schema",
    "title",
    "description",
    "default",
    "examples",
    "format",
}

Schema = Mapping | bool


def _parse_number(text: str) -> int | float:
    value = float(text)
    if not math.isfinite(value):
        raise ValueError(f"{text} is not a finite number")
    return int(value) if value.is_integer() and abs(value) < 2**53 else value


def _build_object(pairs: list[tuple[str, object]]) -> dict:
    members = dict(pairs)
    if len(members) < len(pairs):
        raise ValueError("A key is repeated")
    return members


def parse(text: str) -> object:
    """Parse JSON, rejecting duplicate keys and non-finite numbers. ``2.0`` is parsed as ``2``."""
    return json.loads(
        text,
        parse_float=_parse_number,
        parse_constant=_parse_number,
        object_pairs_hook=_build_object,
    )


def canonical(value: object) -> str:
    """Serialize to canonical JSON: sorted keys, no extra whitespace and minimal escaping."""
    return json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False)


def require_supported(schema: Schema) -> None:
    """Raise if the schema uses a keyword that ``find_violations`` would silently ignore."""
    if isinstance(schema, bool):
        return
    if (
        unsupported := schema.keys()
        - _LIMITS.keys()
        - _STRUCTURE_KEYWORDS
        - _OBJECT_KEYWORDS
        - _ANNOTATION_KEYWORDS
    ):
        raise ValueError(f"Unsupported schema keywords: {sorted(unsupported)}")
    element_schemas = (
        schema.get(keyword, True) for keyword in ("items", "additionalProperties")
    )
    for subschema in (
        *element_schemas,
        *schema.get("anyOf", ()),
        *schema.get("properties", {}).values(),
    ):
        require_supported(subschema)


def _violated_keywords(value: object, schema: Mapping) -> Iterator[str]:
    types = schema.get("type", list(_TYPES))
    if not any(
        type(value) in _TYPES[name]
        for name in ([types] if type(types) is str else types)
    ):
        yield "type"
    for keyword, allowed in (
        ("enum", schema.get("enum")),
        ("const", [schema.get("const")]),
    ):
        if keyword in schema and canonical(value) not in map(
            canonical, parse(canonical(allowed))
        ):
            yield keyword
    if "anyOf" in schema and all(
        any(find_violations(value, option)) for option in schema["anyOf"]
    ):
        yield "anyOf"
    for keyword, (type_name, predicate) in _LIMITS.items():
        if (
            keyword in schema
            and type(value) in _TYPES[type_name]
            and not predicate(value, schema[keyword])
        ):
            yield keyword


def find_violations(value: object, schema: Schema, path: str = "$") -> Iterator[str]:
    """Yield each JSON Schema violation in a parsed value, formatted as ``path: keyword``."""
    if isinstance(schema, bool):
        yield from [] if schema else [f"{path}: not allowed"]
        return
    yield from (f"{path}: {keyword}" for keyword in _violated_keywords(value, schema))
    if isinstance(value, list):
        for index, item in enumerate(value):
            yield from find_violations(
                item, schema.get("items", True), f"{path}[{index}]"
            )
    if isinstance(value, dict):
        yield from (
            f"{path}.{k}: required"
            for k in schema.get("required", ())
            if k not in value
        )
        properties = schema.get("properties", {})
        additional = schema.get("additionalProperties", True)
        for key in sorted(value):
            yield from find_violations(
                value[key], properties.get(key, additional), f"{path}.{key}"
            )
