"""Convert logged chat turns into canonical JSON transcripts with linked, validated tool calls.

Each call becomes a separate message, ordered after its dependencies and immediately followed by
its result, regardless of where the result was logged. Nothing is dropped: invalid messages stay
in the transcript and are reported in its `problems` column.

| Problem | Meaning |
| --- | --- |
| `unknown_role` | the role is null or not one of ROLES |
| `malformed_call`, `malformed_result` | the text does not match the format defined in `tool_calls` |
| `unknown_tool`, `invalid_arguments` | the call has no schema, or fails schema validation |
| `cyclic_dependency` | calls in the same message form a dependency cycle |
| `unknown_dependency` | a call depends on one that is not in the same or an earlier message |
| `unanswered_call`, `orphan_result` | the conversation has no matching result or call with that id |
| `repeated_id` | the conversation has multiple calls, or multiple results, with that id |
"""

from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tallymill.functions.columns import record
from tallymill.functions.numbers import floor_div
from tallymill.llm import tool_calls, workers
from tallymill.llm.corpus import null_to_empty
from tallymill.llm.tool_calls import Schemas
from tallymill.llm.workers import Batches
from tallymill.operators.ordering import POSITION, order_rows
from tallymill.operators.reshape import union_by_name
from tallymill.operators.skew import skew_join
from tallymill.plans.scratch import materialize

ROLES = ("system", "user", "assistant", "tool")

_EVENT_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "place": pa.struct(
            {"turn": pa.int64(), "role": pa.int64(), "content": pa.int64()}
        ),
        "role": pa.string(),
        "step": pa.int32(),
        "content": pa.string(),
        "call_id": pa.string(),
        "tool": pa.string(),
        "arguments": pa.string(),
        "needs": pa.list_(pa.string()),
        "problem": pa.string(),
    }
)
_MAX_POSITION = 2**63 - 1


def format_chats(
    turns: DataFrame, schemas: Schemas, part_messages: int = 256
) -> DataFrame:
    """Build transcripts from `conv_id`, `turn`, `role` and `text` rows.

    `schemas` is keyed by tool name. Returns `conv_id`, `part`, `n_messages`, `n_calls`, `problems`
    and `transcript`, a compact JSON object with sorted keys. Each conversation is split into rows
    of at most `part_messages` messages, numbered from part 0, so it need not fit in a single task.

    Roles are trimmed and lowercased, and null text is treated as empty. Null turns sort last, with
    ties broken by role and then by a hash of the text. Duplicate rows are kept. Rows with a null
    `conv_id` form one conversation. Empty input returns no rows, and other columns are ignored.
    """
    for schema in schemas.values():
        tool_calls.validate_schema_keywords(schema)
    role = F.lower(F.trim(null_to_empty("role")))
    text = F.make_valid_utf8(null_to_empty("text"))
    sort_key = record(
        turn=F.coalesce(F.col("turn").cast("long"), F.lit(_MAX_POSITION)),
        role=F.array_position(F.lit(list(ROLES)), role),
        content=F.xxhash64(text),
    )
    normalized = turns.select(
        F.col("conv_id").cast("long"),
        sort_key.alias("place"),
        role.alias("role"),
        text.alias("text"),
    )
    role = F.col("role")
    has_call = F.col("text").contains(tool_calls.CALL_TAG)
    uses_tools = (role == "tool") | ((role == "assistant") & has_call)
    plain_messages = normalized.filter(~uses_tools).select(
        "conv_id",
        record(place="place", step=F.lit(0), is_answer=F.lit(False)).alias("order"),
        F.to_json(record(content="text", role="role")).alias("json"),
        F.lit(False).alias("is_call"),
        F.array_compact(F.array(F.when(~role.isin(*ROLES), "unknown_role"))).alias(
            "problems"
        ),
    )
    parse = partial(_parse_events, dict(schemas))
    events = workers.map_batches(
        normalized.filter(uses_tools), parse, from_arrow_schema(_EVENT_SCHEMA)
    )
    tool_messages = materialize(
        _link_calls_to_results(materialize(events, "tool-events")), "linked-events"
    )
    return _build_transcripts(plain_messages.unionByName(tool_messages), part_messages)


def _parse_events(schemas: Schemas, batches: Batches) -> Batches:
    for batch in batches:
        events = []
        for turn in workers.iter_rows([batch]):
            if turn["role"] == "tool":
                parsed = tool_calls.parse_tool_result(turn["text"])
            else:
                parsed = tool_calls.parse_tool_calls(turn["text"], schemas)
            events += [
                {**turn, **event, "step": step} for step, event in enumerate(parsed)
            ]
        yield pa.RecordBatch.from_pylist(events, _EVENT_SCHEMA)


def _link_calls_to_results(events: DataFrame) -> DataFrame:
    """Hash-join calls and results on call id, and order each result after its first call.

    Events are aggregated by id first, so duplicate ids cannot cause join fan-out.
    """
    is_call = F.col("tool").isNotNull()
    is_result = F.col("call_id").isNotNull() & ~is_call
    event_position = F.struct("place", "step")
    call_stats = (
        events.filter(F.col("call_id").isNotNull())
        .groupBy("conv_id", "call_id")
        .agg(
            F.count_if(is_call).alias("calls"),
            F.count_if(is_result).alias("results"),
            F.min(F.when(is_call, event_position)).alias("first_call"),
        )
    )
    call_stats = materialize(call_stats, "call-ids").hint("shuffle_hash")

    def join_call_stats(df: DataFrame) -> DataFrame:
        return skew_join(df, call_stats, ["conv_id", "call_id"], nulls_match=True)

    sort_position = F.coalesce(F.when(is_result, F.col("first_call")), event_position)
    problems = F.array(
        "problem",
        F.when(is_call & (F.col("results") == 0), "unanswered_call"),
        F.when(is_result & (F.col("calls") == 0), "orphan_result"),
        F.when(F.greatest("calls", "results") > 1, "repeated_id"),
    )
    messages = join_call_stats(events).select(
        "conv_id",
        sort_position.withField("is_answer", is_result).alias("order"),
        _event_json(is_call, is_result).alias("json"),
        is_call.alias("is_call"),
        F.array_compact(problems).alias("problems"),
    )
    dependencies = events.select(
        "conv_id", "place", "step", F.explode("needs").alias("call_id")
    )
    is_met = F.coalesce(F.col("first_call.place") < F.col("place"), F.lit(False))
    sort_key = event_position.withField("is_answer", F.lit(False)).alias("order")
    unmet = (
        join_call_stats(dependencies)
        .filter(~is_met)
        .select("conv_id", sort_key)
        .distinct()
    )
    unmet = materialize(
        unmet.withColumn("unmet", F.lit("unknown_dependency")), "unmet-needs"
    )
    return (
        skew_join(messages, unmet, ["conv_id", "order"], nulls_match=True)
        .withColumn(
            "problems", F.array_compact(F.array_append("problems", F.col("unmet")))
        )
        .drop("unmet")
    )


def _event_json(is_call: Column, is_result: Column) -> Column:
    function = record(arguments="arguments", name="tool")
    call = record(function=function, id="call_id", type=F.lit("function"))
    message = record(
        content="content",
        role="role",
        tool_call_id=F.when(is_result, F.col("call_id")),
        tool_calls=F.when(is_call, F.array(call)),
    )
    return F.to_json(message, {"ignoreNullFields": "true"})


def _build_transcripts(messages: DataFrame, part_messages: int) -> DataFrame:
    """Aggregate messages into one transcript per conversation part.

    Single-part conversations need one shuffle; only longer ones are range-sorted and split.
    """
    long_chats = (
        messages.groupBy("conv_id").count().filter(F.col("count") > part_messages)
    )
    with_counts = skew_join(
        messages, materialize(long_chats, "long-chats"), ["conv_id"], nulls_match=True
    )
    is_long = F.col("count").isNotNull()
    ordered = order_rows(
        with_counts.filter(is_long), ["order", F.xxhash64("json")], within=["conv_id"]
    )
    part = floor_div(F.col("number") - 1, part_messages)
    multipart = (
        ordered.numbered("number")
        .rows.withColumn("part", part)
        .drop("number", POSITION)
    )
    message = record(order="order", tie=F.xxhash64("json"), json="json")
    sorted_json = F.sort_array(F.collect_list(message))["json"]
    return (
        union_by_name(
            [
                with_counts.filter(~is_long).withColumn("part", F.lit(0).cast("long")),
                multipart,
            ]
        )
        .groupBy("conv_id", "part")
        .agg(
            F.count("*").alias("n_messages"),
            F.count_if("is_call").alias("n_calls"),
            F.sort_array(F.array_distinct(F.flatten(F.collect_list("problems")))).alias(
                "problems"
            ),
            F.format_string('{"messages":[%s]}', F.concat_ws(",", sorted_json)).alias(
                "transcript"
            ),
        )
    )
