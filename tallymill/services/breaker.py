"""Replay a call log through a circuit breaker without processing a whole service in one task.

A breaker is stateful, which would normally require a sequential replay. However, given a failure
that leaves it open, the next such failure is deterministic: the trial call if it fails, otherwise
the next failure streak to reach the threshold. Every failure can therefore be linked to its
successor in parallel. The actual state history is the chain of links from a service's first streak
to reach the threshold, and the decisions for all other calls are derived from that chain.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tallymill.functions.columns import record
from tallymill.functions.dates import duration
from tallymill.operators.chains import find_reachable_nodes
from tallymill.operators.ordering import POSITION, OrderedRows, order_rows
from tallymill.operators.reshape import union_by_name
from tallymill.plans.scratch import materialize, short_lived_scratch
from tallymill.sources.stored import StoredTable

OPEN, CLOSED = "OPEN", "CLOSED"
FAILURE_THRESHOLD = 5
RESET_TIMEOUT = timedelta(seconds=60)


def replay_breaker(
    calls: DataFrame,
    threshold: int = FAILURE_THRESHOLD,
    reset_timeout: timedelta = RESET_TIMEOUT,
) -> DataFrame:
    """Return each call with the breaker's `decision` and the resulting `failure_count` and state.

    A closed breaker marks every call 'allowed' and opens after `threshold` consecutive failures.
    An open breaker marks calls 'rejected', regardless of their logged outcome, until
    `reset_timeout` after the last counted failure. The next call is a 'trial' (half-open): success
    closes the breaker, while failure keeps it open and increments the count.
    """
    if threshold < 1 or reset_timeout < timedelta(0):
        raise ValueError(
            "the threshold must be positive and the wait must not be negative"
        )
    ordered_calls = _with_failure_streaks(calls, threshold)
    links = _with_start_flags(
        _build_failure_links(ordered_calls, threshold, reset_timeout),
        ordered_calls.count,
    )
    transitions = _state_transitions(
        links.join(find_reachable_nodes(links), "node", "left_semi"), threshold
    )
    transitions = materialize(transitions, "breaker-changes")

    transition = F.when(
        F.col("decision").isNotNull(), F.struct(POSITION, "failure_count")
    )
    with_transitions = ordered_calls.transform(
        lambda df: df.join(transitions, POSITION, "left")
    )
    last_failure_count = F.col("last_change.failure_count")
    is_open = last_failure_count > 0
    return with_transitions.running(last_change=("max", transition)).rows.select(
        "call_id",
        "api_name",
        "called_at",
        F.coalesce("decision", F.when(is_open, "rejected").otherwise("allowed")).alias(
            "decision"
        ),
        F.when(is_open, last_failure_count)
        .otherwise(F.col("streak"))
        .alias("failure_count"),
        F.when(is_open, OPEN).otherwise(CLOSED).alias("state_after"),
    )


def run_breaker_replay(
    calls: DataFrame,
    output_dir: str,
    threshold: int = FAILURE_THRESHOLD,
    reset_timeout: timedelta = RESET_TIMEOUT,
) -> DataFrame:
    """Write and return `breaker_decisions`, appending breakers left open to `breaker_alerts`."""
    spark = calls.sparkSession
    decisions_table = StoredTable(spark, f"{output_dir}/breaker_decisions")
    with short_lived_scratch(spark):
        decisions = decisions_table.replace(
            replay_breaker(calls, threshold, reset_timeout)
        )
    last_call = F.max(F.struct("called_at", "call_id", "failure_count", "state_after"))
    last_calls = decisions.groupBy("api_name").agg(last_call.alias("last"))
    final_states = last_calls.select("api_name", "last.*")
    alerts_table = StoredTable(spark, f"{output_dir}/breaker_alerts")
    alerts_table.append(final_states.filter(F.col("state_after") == OPEN))
    return decisions


def _with_failure_streaks(calls: DataFrame, threshold: int) -> OrderedRows:
    """Order calls and add `streak`, the consecutive logged failure count capped at `threshold`."""

    def build_streak_columns(window: WindowSpec) -> dict[str, Column]:
        position = F.col(POSITION)
        lookback_window = window.rowsBetween(1 - threshold, Window.currentRow)
        last_success = F.max(F.when(F.col("success"), position)).over(lookback_window)
        return {
            "streak": F.coalesce(
                position - last_success, F.count("*").over(lookback_window)
            ),
            "is_first": F.lag(position).over(window).isNull(),
        }

    call_outcomes = calls.select("api_name", "called_at", "call_id", "success")
    ordered_calls = order_rows(
        call_outcomes, ["called_at", "call_id"], within=["api_name"]
    )
    return ordered_calls.moving(threshold, build_streak_columns).transform(
        lambda df: materialize(df, "streaks")
    )


def _build_failure_links(
    ordered_calls: OrderedRows, threshold: int, reset_timeout: timedelta
) -> DataFrame:
    """Return one `node` per failure, with its `trial` call and its successor as `target`.

    Each service's first call also produces a root node, with a negated position, that links to the
    first streak to reach the threshold. Nodes are interleaved with the calls, each just before its
    earliest eligible trial call, so a reverse scan can find its successor.
    """
    position = F.col(POSITION)
    node = F.col("node")
    call = F.col("call")
    calls = ordered_calls.rows.select(
        "api_name", "called_at", position.alias("call"), "success", "streak"
    )
    failure_nodes = ordered_calls.rows.filter(~F.col("success")).select(
        "api_name",
        (F.col("called_at") + duration(reset_timeout)).alias("called_at"),
        (position + 1).alias("call"),
        position.alias("node"),
    )
    root_nodes = ordered_calls.rows.filter("is_first").select(
        "api_name", "called_at", position.alias("call"), (-position).alias("node")
    )
    reverse_order = [F.desc("called_at"), call.desc(), node.isNotNull()]
    with_next_calls = order_rows(
        union_by_name([calls, failure_nodes, root_nodes]),
        reverse_order,
        ordered_calls.within,
    ).running(
        next_call=("min", F.when(node.isNull(), call)),
        next_success=("min", F.when(F.col("success"), call)),
        next_full_streak=("min", F.when(F.col("streak") == threshold, call)),
    )
    next_succeeds = F.equal_null("next_call", "next_success")
    has_trial = (node > 0) & F.isnotnull("next_call")
    trial = F.when(has_trial, record(call="next_call", success=next_succeeds))
    target = F.when(has_trial & ~next_succeeds, F.col("next_call")).otherwise(
        F.col("next_full_streak")
    )
    links = with_next_calls.rows.select(
        "api_name", node, trial.alias("trial"), target.alias("target")
    )
    return materialize(links.filter(node.isNotNull()), "links")


def _with_start_flags(links: DataFrame, call_count: int) -> DataFrame:
    """Set `start` on root nodes and on failures that no earlier link skips.

    The actual chain must pass through these failures, so only the short segments between them need
    traversal. Each node has an entry event, which reads the maximum target of earlier links, and
    an exit event, which contributes its own target.
    """
    node = F.col("node")
    is_leaving = F.col("is_leaving")
    events = links.withColumn("is_leaving", F.explode(F.lit([False, True])))
    # Reserve four positions per call: entry and exit for a root node, then for a failure node.
    event_position = (
        F.abs(node) * 4 + (node > 0).cast("int") * 2 + is_leaving.cast("int")
    )
    ordered_events = OrderedRows(
        events.withColumn(POSITION, event_position), 4 * call_count + 3, ("api_name",)
    )
    exit_target = F.when(is_leaving, F.coalesce("target", F.lit(call_count + 1)))
    with_max_target = ordered_events.running(furthest=("max", exit_target)).rows
    is_start = (node < 0) | (F.col("furthest") == node)
    flagged_links = with_max_target.filter(~is_leaving).select(
        *links.columns, is_start.alias("start")
    )
    return materialize(flagged_links, "starts")


def _state_transitions(chain: DataFrame, threshold: int) -> DataFrame:
    """Return the calls that open the breaker, keep it open or close it, keyed by `position`."""

    def build_trial_flag(window: WindowSpec) -> dict[str, Column]:
        return {"is_trial": F.lag("trial.success").over(window).eqNullSafe(False)}

    ordered_nodes = order_rows(chain, ["node"], within=["api_name"])
    open_position = F.when(~F.col("is_trial"), F.col(POSITION))
    with_opened_at = (
        ordered_nodes.moving(1, build_trial_flag)
        .running(opened_at=("max", open_position))
        .rows
    )
    failures = with_opened_at.filter(F.col("node") > 0).select(
        F.col("node").alias(POSITION),
        F.when(F.col("is_trial"), "trial").otherwise("allowed").alias("decision"),
        (F.col(POSITION) - F.col("opened_at") + threshold).alias("failure_count"),
    )
    successful_trials = ordered_nodes.rows.filter("trial.success")
    recoveries = successful_trials.select("trial.call", F.lit("trial"), F.lit(0))
    return failures.unionByName(recoveries.toDF(*failures.columns))
