"""Convert chat logs with tool calls into ordered, validated transcripts in canonical JSON.

A log has one row per message: ``conv_id``, ``turn``, ``role``, ``text``, ``tool_calls`` (a list of
``id``, ``name`` and ``arguments`` as JSON text) and, when the role is ``tool``, the
``tool_call_id`` it responds to. Arguments reference the result of another call as ``${id}``. Logs
list parallel calls in arbitrary order and results in arrival order. In a transcript, each call
comes after its dependencies and is followed by its result.
"""

from __future__ import annotations

import heapq
import re
from collections import defaultdict
from collections.abc import Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    explode,
    expr,
    lit,
    make_valid_utf8,
    posexplode,
    size,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from shelfrank.llm import json_values
from shelfrank.llm.arrays import python_values
from shelfrank.llm.frames import stored
from shelfrank.operators.skew import Groups, join_lookup

Tools = Mapping[str, json_values.Schema]

_REFERENCE = re.compile(r"\$\{([^{}\"]+)\}")
_CALLS_SCHEMA = "array<struct<id string, name string, arguments string>>"
_VALIDATED_CALLS_SCHEMA = (
    "array<struct<call_id string, name string, arguments string, needs array<string>,"
    " problem string>>"
)


def _validate_call(call: dict, tools: Tools) -> dict:
    """Return the call with canonical arguments, referenced IDs and its first validation error."""
    try:
        value = json_values.parse(call.get("arguments") or "{}")
        arguments = json_values.canonical(value).encode().decode()
        violation = next(
            json_values.find_violations(value, tools.get(call.get("name"), True)), None
        )
        problem = violation and f"invalid arguments at {violation}"
    except (ValueError, RecursionError):
        arguments, problem = (
            json_values.canonical(call["arguments"]),
            "malformed arguments",
        )
    return {
        "call_id": call.get("id"),
        "name": call.get("name"),
        "arguments": arguments,
        "needs": sorted(set(_REFERENCE.findall(arguments))),
        "problem": problem if call.get("name") in tools else "unknown tool",
    }


def order_calls(calls: list[dict | None], tools: Tools) -> list[dict]:
    """Validate one message's calls and sort them topologically, breaking ties by input order.

    Calls that are in a cycle or depend on one come last. ``needs`` keeps only the IDs from outside
    this message.
    """
    validated = [_validate_call(call, tools) for call in calls if call is not None]
    first_index = {
        call["call_id"]: i for i, call in reversed(list(enumerate(validated)))
    }
    dependents = defaultdict(list)
    in_degree = [0] * len(validated)
    for i, call in enumerate(validated):
        for dep_id in first_index.keys() & call["needs"]:
            dependents[first_index[dep_id]].append(i)
            in_degree[i] += 1
        call["needs"] = [
            dep_id for dep_id in call["needs"] if dep_id not in first_index
        ]

    ordered = []
    ready = [i for i, count in enumerate(in_degree) if not count]
    while ready:
        i = heapq.heappop(ready)
        ordered.append(validated[i])
        for dependent in dependents[i]:
            in_degree[dependent] -= 1
            if not in_degree[dependent]:
                heapq.heappush(ready, dependent)
    blocked = [call for call, count in zip(validated, in_degree, strict=True) if count]
    return ordered + [call | {"problem": "circular reference"} for call in blocked]


def _valid_messages(log: DataFrame) -> DataFrame:
    """Drop rows with a null ``conv_id`` and add the sort key ``place`` (turn, content hash, 0)."""
    optional = {"tool_calls": _CALLS_SCHEMA, "tool_call_id": "string"}
    missing = {
        c: lit(None).cast(dtype)
        for c, dtype in optional.items()
        if c not in log.columns
    }
    aliases = {"role": "role", "text": "body", "tool_call_id": "call_id"}
    string_cols = (
        make_valid_utf8(col(c).cast("string")).alias(alias)
        for c, alias in aliases.items()
    )
    messages = log.withColumns(missing).select(
        "conv_id", "turn", "tool_calls", *string_cols
    )
    content_hash = xxhash64(to_json(struct("tool_calls", *aliases.values()))).alias(
        "message"
    )
    sort_key = struct("turn", content_hash, lit(0).alias("step"))
    return messages.dropna(subset="conv_id").withColumn("place", sort_key)


def _explode_calls(messages: DataFrame, tools: Tools) -> DataFrame:
    """Return one row per call. Calls get odd ``step`` values, reserving the next for the result."""
    spark_type = DataType.fromDDL(_VALIDATED_CALLS_SCHEMA)
    arrow_type = to_arrow_type(spark_type)

    @arrow_udf(spark_type)
    def order_calls_udf(batch: pa.Array) -> pa.Array:
        return pa.array(
            [order_calls(calls or [], tools) for calls in batch.to_pylist()], arrow_type
        )

    messages_with_calls = messages.where(size("tool_calls") > 0)
    exploded = messages_with_calls.select(
        "conv_id",
        "place",
        posexplode(order_calls_udf("tool_calls")).alias("at", "call"),
    )
    sort_key = col("place").withField("step", 2 * col("at") + 1).alias("place")
    return exploded.select("conv_id", sort_key, "call.*").withColumnRenamed(
        "arguments", "body"
    )


def _with_join_key(df: DataFrame) -> DataFrame:
    return df.withColumn("key", struct("conv_id", "call_id"))


def _build_call_lookup(calls: DataFrame, results: DataFrame) -> DataFrame:
    """Build a lookup table keyed by conversation and call ID.

    ``asked`` and ``answered`` hold the sort keys of the first call and the first result.
    """
    call_keys = _with_join_key(calls).selectExpr("key", "place AS asked")
    result_keys = _with_join_key(results).selectExpr("key", "place AS answered")
    occurrences = call_keys.unionByName(result_keys, allowMissingColumns=True).where(
        "key.call_id IS NOT NULL"
    )
    return occurrences.groupBy("key").agg(
        *(F.min(c).alias(c) for c in ("asked", "answered"))
    )


def _join_call_lookup(df: DataFrame, call_lookup: DataFrame) -> DataFrame:
    return join_lookup(
        _with_join_key(df), call_lookup.hint("shuffle_hash"), "key", "left"
    )


def _find_unresolved_calls(calls: DataFrame, call_lookup: DataFrame) -> DataFrame:
    """Return the sort keys of calls that reference an ID with no earlier call."""
    references = calls.select("conv_id", "place", explode("needs").alias("call_id"))
    unresolved = _join_call_lookup(references, call_lookup).where(
        "(asked < place) IS NOT TRUE"
    )
    return unresolved.select(
        "conv_id", "place", lit(True).alias("unresolved")
    ).distinct()


def _match_calls_to_results(calls: DataFrame, results: DataFrame) -> DataFrame:
    """Union calls and results, set ``problem``, and position each valid result after its call."""
    call_lookup = stored(_build_call_lookup(calls, results))
    calls = calls.join(
        stored(_find_unresolved_calls(calls, call_lookup)), ["conv_id", "place"], "left"
    )
    events = calls.withColumn("kind", lit("call")).unionByName(
        results.withColumn("kind", lit("result")), allowMissingColumns=True
    )

    sort_key = col("place")
    first_call = col("asked")
    first_result = col("answered")
    in_order = struct("asked.turn") <= struct("answered.turn")
    is_paired = first_call.isNotNull() & first_result.isNotNull() & in_order
    call_problem = coalesce(
        col("problem"),
        when(col("call_id").isNull(), "missing id")
        .when(sort_key != first_call, "repeated id")
        .when(col("unresolved"), "unresolved reference")
        .when(~is_paired, "no result"),
    )
    result_problem = when(sort_key != first_result, "repeated result").when(
        ~is_paired, "no call"
    )
    is_call = col("kind") == "call"
    after_call = first_call.withField("step", first_call["step"] + 1)
    return _join_call_lookup(events, call_lookup).withColumns(
        {
            "problem": when(is_call, call_problem).otherwise(result_problem),
            "place": when(~is_call & result_problem.isNull(), after_call).otherwise(
                sort_key
            ),
        }
    )


def _event_json(
    kind: str, role: str | None, call_id: str | None, name: str | None, body: str | None
) -> str:
    if kind == "message":
        return json_values.canonical({"role": role, "content": body})
    if kind == "result":
        return json_values.canonical(
            {"role": role, "call_id": call_id, "content": body}
        )
    # The arguments are already canonical JSON and their key sorts first, so they can be prepended.
    other_fields = json_values.canonical(
        {"role": "assistant", "call_id": call_id, "name": name}
    )
    return f'{{"arguments":{body},{other_fields[1:]}'


def _serialize_events(*columns: pa.Array) -> pa.Array:
    return pa.array(map(_event_json, *map(python_values, columns)), pa.string())


def link_tool_calls(log: DataFrame, tools: Tools) -> DataFrame:
    """Link tool calls to their results and return one row per event.

    The output has ``conv_id``, a 1-based ``position``, ``kind``, ``problem`` and ``json``.
    ``kind`` is ``message``, ``call`` or ``result``. ``tools`` maps each tool's name to the JSON
    Schema of its arguments. Invalid events are kept and flagged in ``problem``:

    - calls: ``unknown tool``, ``malformed arguments``, ``invalid arguments at ...``,
      ``circular reference``, ``missing id``, ``repeated id``, ``unresolved reference`` (to a call
      not made in an earlier turn) or ``no result``;
    - results: ``repeated result`` or ``no call`` (no preceding call). These keep their own turn.

    Only the first call and first result with a given ID are paired. Rows with a null ``conv_id``
    are dropped, and identical rows are deduplicated. Null turns sort first, and messages in the
    same turn are ordered by content hash. A null role or text is serialized as null. The two tool
    columns are optional, and extra columns are ignored.

    ``log`` is scanned several times without being materialized, so it must be deterministic. Plain
    messages bypass the join. Conversations too large for one task are sorted by range partitioning.
    """
    for schema in tools.values():
        json_values.require_supported(schema)
    messages = _valid_messages(log)
    is_result = col("role").eqNullSafe("tool")
    calls = stored(_explode_calls(messages, tools))
    chat_messages = messages.where(~is_result).withColumn("kind", lit("message"))
    events = _match_calls_to_results(calls, messages.where(is_result)).unionByName(
        chat_messages, allowMissingColumns=True
    )
    # Serialize before ranking: applying this UDF afterwards would make Spark lose the partitioning.
    serialized = arrow_udf(_serialize_events, "string")(
        "kind", "role", "call_id", "name", "body"
    )
    events = events.select(
        "conv_id", "place", "kind", "problem", serialized.alias("json")
    )

    groups = Groups.measure(
        messages.select("conv_id").union(calls.select("conv_id")), "conv_id"
    )
    if groups.oversized is None:
        # Duplicates are rare, so defer deduplication until the shuffle that ranking needs anyway.
        events = events.repartition("conv_id")
    ranked = groups.with_rank(events.distinct(), "position", "place")
    return ranked.select("conv_id", "position", "kind", "problem", "json")


def build_transcripts(events: DataFrame, events_per_part: int = 1000) -> DataFrame:
    """Aggregate events into JSON arrays, with ``n_events``, ``n_calls`` and ``problems``.

    Each conversation yields one row per ``events_per_part`` events, numbered by ``part`` from 0.
    """
    part = expr(f"(position - 1) div {events_per_part:d}").alias("part")
    parts = events.groupBy("conv_id", part).agg(
        F.count("*").alias("n_events"),
        count_if(col("kind") == "call").alias("n_calls"),
        sort_array(collect_list(struct("position", "problem", "json"))).alias("events"),
    )
    json_array = concat(lit("["), array_join("events.json", ","), lit("]"))
    output_cols = {"problems": array_join("events.problem", "; "), "json": json_array}
    return parts.withColumns(output_cols).drop("events")
