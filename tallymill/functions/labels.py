"""Map thresholds and codes to labels."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallymill.functions.columns import ColumnOrName, as_column

Label = str | int


def first_match(rules: Mapping[Label, Column], default: Label | None = None) -> Column:
    """Return the label of the first matching rule. Null conditions are treated as false."""
    (label, condition), *remaining_rules = rules.items()
    case_expr = F.when(condition, label)
    for label, condition in remaining_rules:
        case_expr = case_expr.when(condition, label)
    return case_expr.otherwise(default)


def label_by_lower_bound(
    value: ColumnOrName,
    lower_bounds: Mapping[Label, float],
    default: Label | None = None,
) -> Column:
    """Return the first label where `value >= bound`. Bounds must be in descending order."""
    value = as_column(value)
    return first_match(
        {label: value >= bound for label, bound in lower_bounds.items()}, default
    )


def label_by_upper_bound(
    value: ColumnOrName,
    upper_bounds: Mapping[Label, float],
    default: Label | None = None,
) -> Column:
    """Return the first label where `value <= bound`. Bounds must be in ascending order."""
    value = as_column(value)
    return first_match(
        {label: value <= bound for label, bound in upper_bounds.items()}, default
    )


def map_code_to_name(
    code: ColumnOrName, names: Mapping[int, str], default: str | None = None
) -> Column:
    """Look up the name for a code, returning `default` for unknown or null codes."""
    lookup_map = F.map_from_arrays(F.lit(list(names)), F.lit(list(names.values())))
    return F.coalesce(F.try_element_at(lookup_map, as_column(code)), F.lit(default))


def matching_labels(rules: Mapping[Label, Column]) -> Column:
    """Return the labels of all matching rules as an array, in rule order."""
    return F.array_compact(
        F.array(*[F.when(condition, label) for label, condition in rules.items()])
    )
