import json
from graphlib import CycleError, TopologicalSorter

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from shelfrank.llm import json_values, tool_calls
from shelfrank.session import MAX_GROUP_ROWS_KEY
from tests.llm.support import with_extra_columns
from tests.support import collect_rows, session_settings

# All conversations and tools in this file are synthetic test data.
TOOL_SCHEMAS = {
    "echo": True,
    "add": {
        "type": "object",
        "properties": {
            "terms": {"type": "array", "items": {"type": "integer"}, "minItems": 2}
        },
        "required": ["terms"],
        "additionalProperties": False,
    },
}

TOOL_CALL_TYPE = pa.struct({"id": "string", "name": "string", "arguments": "string"})
LOG_SCHEMA = pa.schema(
    {"conv_id": "int64", "turn": "int64", "role": "string", "text": "string"}
    | {"tool_calls": pa.list_(TOOL_CALL_TYPE), "tool_call_id": "string"}
)


def make_tool_call(call_id, arguments="{}", name="echo"):
    return {"id": call_id, "name": name, "arguments": arguments}


def make_assistant_message(*calls):
    return {"role": "assistant", "tool_calls": list(calls)}


def make_tool_response(call_id, text="done"):
    return {"role": "tool", "tool_call_id": call_id, "text": text}


def make_conversation(conv_id, *messages):
    return [
        {"conv_id": conv_id, "turn": turn, **message}
        for turn, message in enumerate(messages)
    ]


def make_log_df(spark, rows):
    return spark.createDataFrame(pa.Table.from_pylist(rows, LOG_SCHEMA))


def test_results_follow_their_calls_in_dependency_order(spark):
    rows = make_conversation(
        1,
        {"role": "user", "text": 'Grüß "dich"\n\x1f'},
        make_assistant_message(
            make_tool_call("b", '{ "z": "${a}", "y": 1.50 }'),
            make_tool_call("a", '{"terms":[1.0, 2e0]}', "add"),
        ),
        make_tool_response("b", "echoed"),
        make_tool_response("a", "3"),
    )
    log_df = with_extra_columns(
        make_log_df(spark, rows[::-1] + rows), "key", "place", "json", "position"
    )
    assert collect_rows(
        tool_calls.build_transcripts(tool_calls.link_tool_calls(log_df, TOOL_SCHEMAS))
    ) == [
        {
            "conv_id": 1,
            "part": 0,
            "n_events": 6,
            "n_calls": 2,
            "problems": "",
            "json": '[{"content":"Grüß \\"dich\\"\\n\\u001f","role":"user"},'
            '{"content":null,"role":"assistant"},'
            '{"arguments":{"terms":[1,2]},"call_id":"a","name":"add","role":"assistant"},'
            '{"call_id":"a","content":"3","role":"tool"},'
            '{"arguments":{"y":1.5,"z":"${a}"},"call_id":"b","name":"echo","role":"assistant"},'
            '{"call_id":"b","content":"echoed","role":"tool"}]',
        }
    ]


def test_reports_all_validation_errors_without_dropping_events(spark):
    malformed = [
        '{"a": 1, "a": 2}',
        "[NaN]",
        "1e999",
        '"\\ud800"',
        "[" * 100_000,
        "{'a': 1}",
    ]
    cases = [
        (
            [
                make_assistant_message(make_tool_call("a", name="other")),
                make_tool_response("a"),
            ],
            ["unknown tool"],
        ),
        *(
            (
                [
                    make_assistant_message(make_tool_call("a", text)),
                    make_tool_response("a"),
                ],
                ["malformed arguments"],
            )
            for text in malformed
        ),
        (
            [
                make_assistant_message(make_tool_call("a", None, "add")),
                make_tool_response("a"),
            ],
            ["invalid arguments at $.terms: required"],
        ),
        (
            [
                make_assistant_message(make_tool_call("a", '"${a}"'), None),
                make_tool_response("a"),
            ],
            ["circular reference"],
        ),
        (
            [make_assistant_message(make_tool_call(None)), make_tool_response(None)],
            ["missing id", "no call"],
        ),
        (
            [
                make_assistant_message(make_tool_call("a")),
                make_tool_response("a"),
                make_assistant_message(make_tool_call("a")),
            ],
            ["repeated id"],
        ),
        (
            [
                make_assistant_message(make_tool_call("a")),
                make_tool_response("a"),
                make_tool_response("a", "again"),
            ],
            ["repeated result"],
        ),
        (
            [make_tool_response("a"), make_assistant_message(make_tool_call("a"))],
            ["no call", "no result"],
        ),
        (
            [
                make_assistant_message(make_tool_call("a", '"${b}"')),
                make_assistant_message(make_tool_call("b")),
                make_tool_response("b"),
            ],
            ["unresolved reference"],
        ),
        (
            [
                make_assistant_message(make_tool_call("a")),
                make_tool_response("a"),
                make_assistant_message(make_tool_call("b", '"${a}"')),
                make_tool_response("b"),
            ],
            [],
        ),
        (
            [
                make_assistant_message(make_tool_call("a")) | {"turn": None},
                make_tool_response("a"),
            ],
            [],
        ),
        ([{}, {"turn": 0, "text": "x" * 10**6}], []),
    ]
    rows = [
        row
        for conv_id, (messages, _) in enumerate(cases)
        for row in make_conversation(conv_id, *messages)
    ]
    log_df = make_log_df(spark, rows + make_conversation(None, make_tool_response("a")))

    events = sorted(
        collect_rows(tool_calls.link_tool_calls(log_df, TOOL_SCHEMAS)),
        key=lambda e: e["position"],
    )

    for conv_id, (_, expected_errors) in enumerate(cases):
        assert [
            e["problem"] for e in events if e["conv_id"] == conv_id and e["problem"]
        ] == expected_errors
    n_calls = sum(
        call is not None for row in rows for call in row.get("tool_calls", ())
    )
    assert len(events) == len(rows) + n_calls


def test_splits_large_conversation_into_ordered_parts(spark):
    messages = [
        message
        for i in range(50)
        for message in (
            make_assistant_message(make_tool_call(f"c{i}")),
            make_tool_response(f"c{i}"),
        )
    ]
    log_df = make_log_df(
        spark,
        2 * make_conversation(1, *messages)
        + 30 * make_conversation(2, {"role": "user"}),
    )
    with session_settings(spark, {MAX_GROUP_ROWS_KEY: 10}):
        parts = collect_rows(
            tool_calls.build_transcripts(
                tool_calls.link_tool_calls(log_df, TOOL_SCHEMAS), 60
            )
        )
    parts.sort(key=lambda part: (part["conv_id"], part["part"]))
    assert [part["n_events"] for part in parts] == [60, 60, 30, 1]
    call_ids = [
        event.get("call_id") for part in parts[:3] for event in json.loads(part["json"])
    ]
    assert call_ids == [
        call_id for i in range(50) for call_id in (None, f"c{i}", f"c{i}")
    ]


def test_handles_missing_tool_columns_and_empty_input(spark):
    log_df = make_log_df(
        spark, make_conversation(1, {"role": "user", "text": "hi"})
    ).drop("tool_calls", "tool_call_id")
    (event,) = collect_rows(tool_calls.link_tool_calls(log_df, {}))
    assert event["json"] == '{"content":"hi","role":"user"}'
    assert (
        collect_rows(
            tool_calls.build_transcripts(
                tool_calls.link_tool_calls(log_df.limit(0), {})
            )
        )
        == []
    )


@given(st.lists(st.sets(st.integers(0, 5), max_size=2), min_size=6, max_size=6))
def test_sorts_calls_topologically_and_detects_cycles(dependencies):
    calls = [
        make_tool_call(str(i), json.dumps([f"${{{dep}}}" for dep in deps]))
        for i, deps in enumerate(dependencies)
    ]
    ordered = tool_calls.order_calls(calls, TOOL_SCHEMAS)
    valid_ids = [int(call["call_id"]) for call in ordered if not call["problem"]]
    assert len(ordered) == 6 and all(
        dependencies[call_id] <= set(valid_ids[:i])
        for i, call_id in enumerate(valid_ids)
    )
    if len(valid_ids) < 6:
        with pytest.raises(CycleError):
            TopologicalSorter(dict(enumerate(dependencies))).prepare()


@pytest.mark.parametrize(
    ("value", "schema", "broken"),
    [
        (
            {"terms": [1, True], "x": 0},
            TOOL_SCHEMAS["add"],
            ["$.terms[1]: type", "$.x: not allowed"],
        ),
        ({"terms": [1]}, TOOL_SCHEMAS["add"], ["$.terms: minItems"]),
        (True, {"enum": [1, "a"]}, ["$: enum"]),
        (1, {"const": 1.0, "type": ["null", "number"], "maxLength": 0}, []),
        (5, {"anyOf": [{"type": "string"}, {"exclusiveMaximum": 5}]}, ["$: anyOf"]),
        ("abc", {"pattern": "^b", "maxLength": 2}, ["$: maxLength", "$: pattern"]),
    ],
)
def test_schema_violations(value, schema, broken):
    assert list(json_values.find_violations(value, schema)) == broken


def test_rejects_unsupported_schema_keywords():
    with pytest.raises(ValueError, match="oneOf"):
        json_values.require_supported({"properties": {"a": {"items": {"oneOf": []}}}})
