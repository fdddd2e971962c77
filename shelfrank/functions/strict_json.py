"""Strict (RFC 8259), type-aware JSON parsing with Spark's built-in parser.

``from_json`` ignores text after the first value and returns numbers and objects as strings, while
the variant functions reject duplicate keys. Each document is therefore converted to a *node*: the
same JSON with a marker prefixed to every string. When a node is parsed as text, the first character
distinguishes strings from other types. For duplicate keys, the last value takes precedence.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    array_join,
    btrim,
    coalesce,
    concat,
    concat_ws,
    from_json,
    json_object_keys,
    length,
    lit,
    map_entries,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    struct,
    substr,
    to_json,
    transform,
    when,
)

_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_STRING_TOKEN = r'(?s)"((?:[^"\\]++|\\.)*+"?)'
_MARKER = "_"


def _trim_whitespace(text: Column) -> Column:
    return btrim(text, lit(" \t\r\n"))


def is_object(text: Column) -> Column:
    """Return true if ``text`` is exactly one JSON object, otherwise false.

    Wrapping the text in an array makes trailing content a parse error. Input that closes the array
    early would bypass this check, so the array must also grow when an element is appended.
    """

    def parsed_size(suffix: str) -> Column:
        wrapped = concat(lit("["), text, lit(suffix))
        return size(from_json(wrapped, "array<struct<>>", _STRICT))

    is_single_object = (
        _trim_whitespace(text).startswith("{")
        & (parsed_size("]") == 1)
        & (parsed_size(",{}]") == 2)
    )
    return coalesce(is_single_object, lit(False))


def object_span(text: Column) -> Column:
    """Extract the substring from the first ``{`` to the last ``}``, or null if there is none."""
    return nullif(regexp_extract(text, r"(?s)\A[^{]*+(\{.*\})", 1), lit(""))


def parse_object(text: Column) -> Column:
    """Convert ``text`` to a node if it is exactly one JSON object; otherwise return null."""
    return when(
        is_object(text),
        regexp_replace(_trim_whitespace(text), _STRING_TOKEN, f'"{_MARKER}$1'),
    )


def get_fields(node: Column, *names: str) -> Column:
    """Return an object's named members as a struct of nodes; null for non-objects."""
    marked_fields = ", ".join(f"`{_MARKER}{name}`: string" for name in names)
    output_fields = ", ".join(f"`{name}`: string" for name in names)
    parsed = from_json(node, f"struct<{marked_fields}>", _STRICT).cast(
        f"struct<{output_fields}>"
    )
    return when(node.startswith("{"), parsed)


def get_members(node: Column) -> Column:
    """Return an object's ``(key, value node)`` pairs, duplicates included; null for non-objects."""
    pairs = transform(
        map_entries(from_json(node, "map<string, string>", _STRICT)),
        lambda pair: pair.withField("key", as_string(pair["key"])),
    )
    return when(node.startswith("{"), pairs)


def deduplicate_members(pairs: Column) -> Column:
    """Deduplicate the pairs from ``get_members`` by key, keeping the last occurrence."""
    return F.filter(
        pairs,
        lambda pair, i: ~array_contains(
            F.slice(pairs["key"], i + 2, size(pairs)), pair["key"]
        ),
    )


def elements(node: Column) -> Column:
    """Return an array's elements as nodes; null for non-arrays."""
    return when(node.startswith("["), from_json(node, "array<string>", _STRICT))


def as_string(node: Column) -> Column:
    """Return the unescaped value of a string node; null for other types."""
    return when(node.startswith(_MARKER), substr(node, lit(len(_MARKER) + 1)))


def as_number(node: Column) -> Column:
    """Cast a number node to double; null for other types, including numeric strings."""
    return node.try_cast("double")


def as_integer(node: Column) -> Column:
    """Cast a number node with no decimal point or exponent to bigint; otherwise return null."""
    return node.try_cast("bigint")


def _split_raw_members(body: Column) -> Column:
    """Split a single-line object body on commas outside strings, arrays and nested objects."""

    def consume_token(state: Column, token: Column) -> Column:
        depth_delta = (
            when(token.isin("{", "["), 1).when(token.isin("}", "]"), -1).otherwise(0)
        )
        output_token = when((state["depth"] == 0) & (token == ","), "\n").otherwise(
            token
        )
        next_state = state.withField("depth", state["depth"] + depth_delta)
        return next_state.withField("text", concat(state["text"], output_token))

    tokens = regexp_extract_all(body, lit(rf'{_STRING_TOKEN}|[^"{{}}\[\],]++|.'), 0)
    initial_state = struct(lit(0).alias("depth"), lit("").alias("text"))
    return split(aggregate(tokens, initial_state, consume_token)["text"], "\n")


def with_members(
    document: Column, upsert_cols: Sequence[str], if_absent: str
) -> Column:
    """Collapse a JSON object to one line and append the named columns as members.

    ``upsert_cols`` replace top-level members of the same name, while the ``if_absent`` column is
    added only if its key is missing. Everything else is preserved verbatim. Removing line breaks is
    safe because strict JSON only allows unescaped ones between tokens.
    """

    def strip_braces(text: Column) -> Column:
        return substr(text, lit(2), length(text) - 2)

    def serialize(*names: str) -> Column:
        return strip_braces(to_json(struct(*names), {"ignoreNullFields": "false"}))

    def may_have_key(*names: str) -> Column:
        return document.rlike(rf'"(?:{"|".join(names)})"|\\u00[5-7]')

    def should_keep(member: Column) -> Column:
        return ~json_object_keys(concat(lit("{"), member, lit("}")))[0].isin(
            *upsert_cols
        )

    members = strip_braces(
        replace(replace(_trim_whitespace(document), lit("\n")), lit("\r"))
    )
    filtered = array_join(F.filter(_split_raw_members(members), should_keep), ",")
    retained = when(may_have_key(*upsert_cols), filtered).otherwise(members)
    is_present = may_have_key(if_absent) & array_contains(
        json_object_keys(document), if_absent
    )
    merged = concat_ws(
        ",", retained, when(~is_present, serialize(if_absent)), serialize(*upsert_cols)
    )
    return concat(lit("{"), merged, lit("}"))
