"""Parse the tool calls or the tool result in a chat message.

An assistant calls tools with blocks like the following, where `depends_on` is optional:

    <tool_call>{"id": "b", "name": "convert", "arguments": {...}, "depends_on": ["a"]}</tool_call>

A message with the role `tool` holds the result of one call, as `{"id": "b", "content": ...}`.
"""

import heapq
import json
import re
from collections.abc import Mapping
from typing import Any

CALL_TAG = "<tool_call>"

Schemas = Mapping[str, Mapping[str, Any]]

_CALL_START = re.compile(rf"{CALL_TAG}\s*")
_CALL_END = re.compile(r"\s*</tool_call>")

# Maps JSON Schema types to the Python types of parsed values.
_TYPES = {
    "object": (dict,),
    "array": (list,),
    "string": (str,),
    "integer": (int,),
    "number": (int, float),
    "boolean": (bool,),
    "null": (type(None),),
}
# JSON Schema keywords that `matches_schema` checks, plus annotation-only keywords.
_SUPPORTED_KEYWORDS = {
    "type",
    "enum",
    "minimum",
    "maximum",
    "items",
    "properties",
    "required",
    "additionalProperties",
    "title",
    "description",
    "default",
}


def _parse_number(text: str) -> int | float:
    """Parse a JSON number, normalizing 2, 2.0 and 2e0 to the same value."""
    number = float(text)
    return int(number) if number.is_integer() and abs(number) < 2**53 else number


_DECODER = json.JSONDecoder(parse_float=_parse_number)


def canonical_json(value: Any) -> str:
    """Serialize to compact JSON with sorted keys. Raise ValueError if not valid JSON or UTF-8."""
    options = {"sort_keys": True, "ensure_ascii": False, "allow_nan": False}
    return json.dumps(value, separators=(",", ":"), **options).encode().decode()


def validate_schema_keywords(schema: Mapping[str, Any]) -> None:
    """Raise ValueError if the schema has a keyword that would silently go unchecked."""
    if unsupported := schema.keys() - _SUPPORTED_KEYWORDS:
        raise ValueError(
            f"unsupported schema keywords: {', '.join(sorted(unsupported))}"
        )
    properties = schema.get("properties", {}).values()
    for subschema in (
        *properties,
        schema.get("items"),
        schema.get("additionalProperties"),
    ):
        if isinstance(subschema, Mapping):
            validate_schema_keywords(subschema)


def matches_schema(value: Any, schema: Mapping[str, Any] | bool) -> bool:
    """Return whether a parsed JSON value is valid under the schema."""
    if isinstance(schema, bool):
        return schema
    type_names = schema.get("type", list(_TYPES))
    if not any(
        type(value) in _TYPES[name]
        for name in ([type_names] if type(type_names) is str else type_names)
    ):
        return False
    if "enum" in schema and canonical_json(value) not in map(
        canonical_json, schema["enum"]
    ):
        return False
    if type(value) is dict:
        properties = schema.get("properties", {})
        additional = schema.get("additionalProperties", True)
        has_required = all(name in value for name in schema.get("required", ()))
        return has_required and all(
            matches_schema(value[key], properties.get(key, additional)) for key in value
        )
    if type(value) is list:
        return all(matches_schema(item, schema.get("items", True)) for item in value)
    if type(value) in _TYPES["number"]:
        return schema.get("minimum", value) <= value <= schema.get("maximum", value)
    return True


def parse_tool_result(text: str | None) -> list[dict]:
    """Parse a tool message into a single event. Non-string content becomes canonical JSON."""
    stripped = (text or "").strip()
    result, end = _parse_object(stripped, 0)
    if (
        end != len(stripped)
        or not isinstance(result.get("id"), str)
        or "content" not in result
    ):
        return [{"content": text or "", "problem": "malformed_result"}]
    content = result["content"]
    content = content if isinstance(content, str) else canonical_json(content)
    return [{"call_id": result["id"], "content": content}]


def parse_tool_calls(text: str, schemas: Schemas) -> list[dict]:
    """Parse an assistant message into events: its text, if any, then its calls in dependency order.

    An unparseable block stays in the text event, which is flagged as `malformed_call`.
    """
    text_parts, calls, cursor = [], [], 0
    for open_tag in _CALL_START.finditer(text):
        if open_tag.start() < cursor:
            continue
        call, end = _parse_object(text, open_tag.end())
        if _is_valid_call(call) and (close_tag := _CALL_END.match(text, end)):
            text_parts.append(text[cursor : open_tag.start()])
            calls.append(_build_call_event(call, schemas))
            cursor = close_tag.end()
    content = "".join([*text_parts, text[cursor:]]).strip()
    text_event = {
        "content": content,
        "problem": "malformed_call" if CALL_TAG in content else None,
    }
    return ([text_event] if content else []) + _topological_sort(calls)


def _parse_object(text: str, start: int) -> tuple[dict, int]:
    """Return the JSON object at `start` and its end offset, or `({}, start)` if there is none."""
    try:
        value, end = _DECODER.raw_decode(text, start)
        canonical_json(value)
    except (ValueError, RecursionError):
        return {}, start
    return (value, end) if isinstance(value, dict) else ({}, start)


def _is_valid_call(call: dict) -> bool:
    dependencies = call.get("depends_on", [])
    return isinstance(dependencies, list) and all(
        isinstance(name, str)
        for name in (call.get("id"), call.get("name"), *dependencies)
    )


def _build_call_event(call: dict, schemas: Schemas) -> dict:
    arguments = call.get("arguments", {})
    problem = None
    if call["name"] not in schemas:
        problem = "unknown_tool"
    elif not matches_schema(arguments, schemas[call["name"]]):
        problem = "invalid_arguments"
    return {
        "call_id": call["id"],
        "tool": call["name"],
        "arguments": canonical_json(arguments),
        "needs": sorted(set(call.get("depends_on", []))),
        "problem": problem,
    }


def _topological_sort(calls: list[dict]) -> list[dict]:
    """Sort with Kahn's algorithm, breaking ties by input order. Calls blocked by cycles go last.

    Updates each call's `needs` in place to keep only the ids that must come from earlier messages.
    """
    dependants: dict[str, list[int]] = {call["call_id"]: [] for call in calls}
    in_degrees = []
    for i, call in enumerate(calls):
        local_deps = [dep_id for dep_id in call["needs"] if dep_id in dependants]
        call["needs"] = [dep_id for dep_id in call["needs"] if dep_id not in dependants]
        in_degrees.append(len(local_deps))
        for dep_id in local_deps:
            dependants[dep_id].append(i)
    ready = [i for i, degree in enumerate(in_degrees) if not degree]
    ordered = []
    while ready:
        ordered.append(calls[heapq.heappop(ready)])
        for i in dependants.pop(ordered[-1]["call_id"], ()):
            in_degrees[i] -= 1
            if not in_degrees[i]:
                heapq.heappush(ready, i)
    unresolved = [
        {**call, "problem": "cyclic_dependency"}
        for call, degree in zip(calls, in_degrees)
        if degree
    ]
    return ordered + unresolved
