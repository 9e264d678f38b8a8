"""Define expectation suites, store them as JSON, and validate tables against them.

All rules in a suite are evaluated in one aggregation; only `unique` adds a scan of its column.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass, field
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.functions.columns import record, collect_sorted_list
from tallymill.functions.numbers import percent
from tallymill.functions.text import has_content, matches
from tallymill.operators.profile import duplicate_key_stats
from tallymill.operators.reshape import merge_summaries
from tallymill.sources import files

# Row-level checks. Null values are skipped.
_VALUE_CHECKS: Mapping[str, Callable[..., Column]] = {
    "in_set": lambda value, values: value.isin(values),
    "between": lambda value, low, high: value.between(low, high),
    "length_between": lambda value, low, high: F.length(value).between(low, high),
    "matches": matches,
    "does_not_match": lambda value, pattern: ~matches(value, pattern),
    "not_blank": has_content,
}
_COLUMN_RULES = (*_VALUE_CHECKS, "not_null", "unique", "mean_between")
_TABLE_RULES = ("row_count_between", "columns_are")


@dataclass(frozen=True)
class Expectation:
    """A validation rule. `mostly` is the minimum percentage of checked values that must pass.

    The `low` and `high` bounds are inclusive. `in_set` takes `values`, `columns_are` takes
    `columns`, and the two regex rules take a `pattern` that is matched against the entire string.
    """

    kind: str
    column: str | None = None
    arguments: Mapping[str, Any] = field(default_factory=dict)
    mostly: float = 100

    def __post_init__(self) -> None:
        if self.kind not in (_TABLE_RULES if self.column is None else _COLUMN_RULES):
            raise ValueError(
                f"no rule {self.kind!r} for {self.column or 'a whole table'}"
            )


def expect(
    kind: str, column: str | None = None, mostly: float = 100, **arguments: Any
) -> Expectation:
    """Create an Expectation, e.g. `expect("between", "year", low=1900, high=2025)`."""
    return Expectation(kind, column, arguments, mostly)


def save_suite(spark: SparkSession, suite: Sequence[Expectation], path: str) -> None:
    """Write the suite to a new JSON file."""
    files.write_json_file(spark, path, [asdict(rule) for rule in suite])


def load_suite(spark: SparkSession, path: str) -> list[Expectation]:
    """Load a suite from a JSON file written by `save_suite`."""
    return [Expectation(**rule) for rule in files.read_json_file(spark, path)]


def validate(df: DataFrame, suite: Sequence[Expectation]) -> DataFrame:
    """Validate a DataFrame against a suite and return one result row per rule, numbered from 1.

    Row-level rules report `checked` and `unexpected` counts, and pass if there is nothing to
    check. Other rules report an `observed` value. A rule on a missing column fails.
    """
    applicable_rules = {
        f"rule_{rule_no}": rule
        for rule_no, rule in enumerate(suite, start=1)
        if rule.column is None or rule.column in df.columns
    }
    agg_exprs = [
        _rule_aggregates(rule).alias(name) for name, rule in applicable_rules.items()
    ]
    metrics_df = df.agg(F.count("*").alias("row_count"), *agg_exprs)
    unique_keys = {
        f"{name}_key": [rule.column]
        for name, rule in applicable_rules.items()
        if rule.kind == "unique"
    }
    if unique_keys:
        metrics_df = merge_summaries(metrics_df, duplicate_key_stats(df, unique_keys))

    results = []
    for rule_no, rule in enumerate(suite, start=1):
        name = f"rule_{rule_no}"
        result_cols = (
            _rule_results(rule, name, df.columns) if name in applicable_rules else {}
        )
        results.append(
            record(
                rule_no=F.lit(rule_no),
                kind=F.lit(rule.kind),
                column_name=F.lit(rule.column).cast("string"),
                checked=result_cols.get("checked", F.lit(None)).cast("long"),
                unexpected=result_cols.get("unexpected", F.lit(None)).cast("long"),
                observed=result_cols.get("observed", F.lit(None)).cast("string"),
                success=result_cols.get("success", F.lit(None)).eqNullSafe(True),
            )
        )
    return metrics_df.select(F.inline(F.array(*results)))


def validation_report(results_df: DataFrame) -> DataFrame:
    """Summarize `validate` results in one row, with pass/fail counts and failure details."""
    success = F.col("success")
    return results_df.agg(
        F.count_if(success).alias("passed_rules"),
        F.count_if(~success).alias("failed_rules"),
        percent(F.count_if(success), F.count("*")).alias("success_percent"),
        collect_sorted_list(F.when(~success, F.struct(*results_df.columns))).alias(
            "failures"
        ),
    )


def _rule_aggregates(rule: Expectation) -> Column:
    """Return a struct of the aggregates needed to evaluate a rule."""
    if rule.column is None:
        return record(rows=F.count("*"))
    value = F.col(rule.column)
    if rule.kind == "mean_between":
        return record(mean=F.avg(value))
    if rule.kind == "not_null":
        return record(checked=F.count("*"), unexpected=F.count_if(value.isNull()))
    if rule.kind == "unique":
        return record(checked=F.count(value))
    is_valid = _VALUE_CHECKS[rule.kind](value, **rule.arguments)
    return record(checked=F.count(value), unexpected=F.count_if(~is_valid))


def _rule_results(
    rule: Expectation, name: str, columns: list[str]
) -> dict[str, Column]:
    """Build a rule's result columns from the `_rule_aggregates` struct in column `name`."""
    metrics = F.col(name)
    if rule.kind == "columns_are":
        success = columns == list(rule.arguments["columns"])
        return {"observed": F.lit(", ".join(columns)), "success": F.lit(success)}
    if rule.kind in ("row_count_between", "mean_between"):
        observed = metrics["mean" if rule.column else "rows"]
        success = observed.between(rule.arguments["low"], rule.arguments["high"])
        return {"observed": observed, "success": success}
    checked = metrics["checked"]
    is_unique_rule = rule.kind == "unique"
    unexpected = (
        F.col(f"{name}_key.complete_copies")
        if is_unique_rule
        else metrics["unexpected"]
    )
    success = (checked - unexpected) * 100 >= checked * rule.mostly
    return {"checked": checked, "unexpected": unexpected, "success": success}
