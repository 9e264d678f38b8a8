"""Tests for linking, ordering, validating and serialising tool calls. All chat turns are synthetic."""

import json
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from tallymill.llm import queries
from tallymill.llm.chat import format_chats
from tallymill.llm.tool_calls import (
    canonical_json,
    matches_schema,
    parse_tool_calls,
    validate_schema_keywords,
)
from tests.llm.support import make_corpus_df

TOOL_SCHEMAS = {
    "add": {
        "type": "object",
        "properties": {"a": {"type": "integer"}, "note": {"type": "string"}},
        "required": ["a"],
        "additionalProperties": False,
    }
}


def call(call_id, *dependencies, name="add", **arguments):
    fields = {
        "name": name,
        "id": call_id,
        "arguments": arguments or {"a": 1},
        "depends_on": dependencies,
    }
    return f"<tool_call> {json.dumps(fields)}\n</tool_call>"


def make_assistant_message(*parts):
    return "assistant", "".join(parts)


def result(call_id, content="done"):
    return "tool", json.dumps({"id": call_id, "content": content})


CHATS = {
    "": [
        make_assistant_message(call("a")),
        result("a"),
        make_assistant_message(call("b", "a")),
        result("b"),
    ],
    "unknown_role": [("robot", "hello"), (None, None)],
    "malformed_call": [
        make_assistant_message('<tool_call>{"id": "a", "name": "add"</tool_call>')
    ],
    "malformed_result": [("tool", '{"id": "a", "content": 1} x'), ("tool", None)],
    "unknown_tool": [make_assistant_message(call("a", name="divide")), result("a")],
    "invalid_arguments": [make_assistant_message(call("a", a="one")), result("a")],
    "cyclic_dependency": [
        make_assistant_message(call("a", "b"), call("b", "a")),
        result("a"),
        result("b"),
    ],
    "unknown_dependency": [
        make_assistant_message(call("a", "b")),
        result("a"),
        make_assistant_message(call("b")),
        result("b"),
    ],
    "unanswered_call": [make_assistant_message(call("a"))],
    "orphan_result": [result("a")],
    "repeated_id": [make_assistant_message(call("a")), *[result("a")] * 50],
}


def get_message_labels(transcript):
    def get_label(message):
        if "tool_calls" in message:
            return "call " + message["tool_calls"][0]["id"]
        if "tool_call_id" in message:
            return "result " + message["tool_call_id"]
        return message["content"]

    return [get_label(message) for message in json.loads(transcript)["messages"]]


def test_reports_validation_errors_without_dropping_messages(split_spark):
    chats = list(CHATS.values())
    rows = [
        (conv_id, turn, *message)
        for conv_id, chat in enumerate(chats)
        for turn, message in enumerate(chat)
    ]
    formatted = sorted(
        format_chats(
            make_corpus_df(split_spark, "conversations", rows), TOOL_SCHEMAS
        ).collect()
    )
    assert [" ".join(row.problems) for row in formatted] == list(CHATS)
    assert [row.n_messages for row in formatted] == [4, 2, 1, 2, 2, 2, 4, 4, 1, 1, 51]
    assert all(
        row.transcript == canonical_json(json.loads(row.transcript))
        for row in formatted
    )


def test_orders_calls_by_dependency_and_pairs_them_with_results(spark):
    calls = [call("c", "b"), call("a", note="</tool_call>", a=2.0), call("b", "a")]
    rows = [
        (1, 0, *result("c", {"z": 1.0, "é": [None]})),
        (1, 1, " User ", "Sum it."),
        (1, 2, *make_assistant_message("Sure.", *calls)),
        (1, 3, *make_assistant_message("It is 3.")),
        (1, None, *result("a")),
        (1, 5, *result("b")),
    ]
    (chat,) = format_chats(
        make_corpus_df(spark, "conversations", rows), TOOL_SCHEMAS
    ).collect()
    tool_labels = [
        f"{kind} {call_id}" for call_id in "abc" for kind in ("call", "result")
    ]
    assert get_message_labels(chat.transcript) == [
        "Sum it.",
        "Sure.",
        *tool_labels,
        "It is 3.",
    ]
    assert (chat.n_calls, chat.problems) == (3, [])
    messages = json.loads(chat.transcript)["messages"]
    assert (
        messages[2]["tool_calls"][0]["function"]["arguments"]
        == '{"a":2,"note":"</tool_call>"}'
    )
    assert messages[7] == {
        "content": '{"z":1,"é":[null]}',
        "role": "tool",
        "tool_call_id": "c",
    }


def test_splits_long_conversations_even_with_null_or_duplicate_turns(split_spark):
    rows = [(None, turn, "user", str(turn)) for turn in range(25)]
    rows += [(2, None, "user", "again")] * 21 + [
        (2, 4, "user", "x" * 10**6),
        (2, 4, "system", ""),
    ]
    parts = defaultdict(dict)
    turns_df = make_corpus_df(split_spark, "conversations", rows)
    for row in format_chats(turns_df, {}, part_messages=10).collect():
        parts[row.conv_id][row.part] = get_message_labels(row.transcript)
    expected = {None: list(map(str, range(25))), 2: ["", "x" * 10**6, *["again"] * 21]}
    for conv_id, messages in expected.items():
        assert parts[conv_id] == {
            part: messages[10 * part : 10 * part + 10] for part in range(3)
        }


def test_plain_conversations_round_trip_unchanged(corpus, answer):
    expected = defaultdict(list)
    for row in (
        pq.read_table(f"{corpus[1]}/conversations.parquet").sort_by("turn").to_pylist()
    ):
        expected[row["conv_id"]].append({"content": row["text"], "role": row["role"]})
    actual = answer(queries.chat_transcripts)
    assert {
        row.conv_id: json.loads(row.transcript)["messages"] for row in actual
    } == expected


@pytest.mark.parametrize(
    ("schema", "valid", "invalid"),
    [
        ({"type": "integer"}, 3, True),
        ({"type": ["number", "null"], "maximum": 2}, None, 2.5),
        ({"minimum": 1}, 1, 0),
        ({"enum": [1, "a"]}, "a", True),
        ({"items": {"type": "string"}}, ["a"], ["a", 1]),
        ({"required": ["a"]}, {"a": None}, {}),
        ({"additionalProperties": {"type": "boolean"}}, {"a": False}, {"a": 0}),
    ],
)
def test_schema_keywords(schema, valid, invalid):
    assert matches_schema(valid, schema) and not matches_schema(invalid, schema)


def test_rejects_unsupported_schema_keywords():
    with pytest.raises(ValueError, match="oneOf"):
        validate_schema_keywords({"properties": {"a": {"items": {"oneOf": []}}}})


@pytest.mark.parametrize("value", ["NaN", "1e999", '"\\ud800"', "[" * 100_000], ids=len)
def test_flags_invalid_json_values_as_malformed_calls(value):
    text = f'<tool_call>{{"id": "a", "name": "add", "arguments": {{"a": {value}}}}}</tool_call>'
    assert parse_tool_calls(text, TOOL_SCHEMAS) == [
        {"content": text, "problem": "malformed_call"}
    ]
