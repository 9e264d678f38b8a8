"""JSON parsing is consistent across responses, listings and ticks. Malformed JSON is synthetic."""

from tallymill.functions.jsonvalues import json_integer
from tallymill.services.responses import with_record
from tallymill.streaming.ticks import ticks
from tests.support import table, collect_sorted_tuples


def make_json_variants(document: str) -> list[str]:
    """Return three valid variants of a JSON object, then invalid ones with trailing content."""
    with_duplicate_keys = '{"x": 1, "x": {"y": [{"z": 1, "z": 2}]}, ' + document[1:]
    suffixes = (
        " <html>{}",
        " junk }",
        "}",
        "]",
        ", {}",
        document,
        ', "1"] x',
        '], "seal": [',
    )
    return [
        document,
        f" {document}\r\n",
        with_duplicate_keys,
        *(document + suffix for suffix in suffixes),
    ]


def test_responses_use_last_duplicate_key_and_reject_trailing_content(spark):
    bodies = make_json_variants('{"cases": 1, "cases": 5}')
    rows = [
        {"call_id": i, "success": True, "body": body} for i, body in enumerate(bodies)
    ]
    parsed_df = with_record(table(spark.newSession(), "api_calls", rows)).dropna(
        subset="record"
    )
    cases_df = parsed_df.select("call_id", json_integer("record", "$.cases"))
    assert collect_sorted_tuples(cases_df) == [(0, 5), (1, 5), (2, 5)]


def test_ticks_use_last_duplicate_key_and_reject_trailing_content(spark):
    def make_payload(first, last):
        price = f'{{"current": {first}, "current": {last}, "changePercent": 0, "change": "none"}}'
        return f'{{"timestamp": "2025-06-26T10:00:00", "price": {price}}}'

    payloads = [
        *make_json_variants(make_payload('"text"', 7)),
        make_payload(7, '"text"'),
        make_payload(7, "null"),
    ]
    rows = [
        {"message_id": i, "message_key": "A", "payload": p}
        for i, p in enumerate(payloads)
    ]
    accepted_df = ticks(table(spark.newSession(), "price_ticks", rows))
    assert collect_sorted_tuples(accepted_df, "message_id", "price") == [
        (0, 7),
        (1, 7),
        (2, 7),
    ]
