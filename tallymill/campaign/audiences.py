"""Select campaign audiences using conditions and a scoring formula supplied at runtime."""

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.campaign.features import CAMPAIGN_YEAR, age
from tallymill.functions.labels import matching_labels
from tallymill.operators.reshape import nullify_non_finite, require_columns


def select_audiences(
    profiles: DataFrame,
    conditions: Mapping[str, str],
    sql_params: Mapping[str, Any],
    score_formula: str,
    year: int = CAMPAIGN_YEAR,
) -> DataFrame:
    """Return one scored row per audience and matching profile.

    `conditions` and `score_formula` are Spark SQL expressions over the profile columns and `age`,
    which is derived if missing. They are interpolated into the query, so they must come from a
    trusted source. Named parameter markers such as `:least_income` are bound to `sql_params`,
    whose values are never parsed as SQL and may come from untrusted input.
    """
    require_columns(profiles, ["person_id", "income"])
    if "age" not in profiles.columns:
        require_columns(profiles, ["year_birth"])
        profiles = profiles.withColumn("age", age(year))
    predicates_sql = ", ".join(f"({condition})" for condition in conditions.values())
    select_sql = f"array({predicates_sql}) AS meets, CAST(({score_formula}) AS DOUBLE) AS value_score"
    escaped_sql = select_sql.replace("{", "{{").replace("}", "}}")
    scored_df = profiles.sparkSession.sql(
        f"SELECT person_id, income, age, {escaped_sql} FROM {{profiles}}",
        args=dict(sql_params),
        profiles=nullify_non_finite(profiles),
    )
    audiences = matching_labels(
        {name: F.col("meets")[i] for i, name in enumerate(conditions)}
    )
    return scored_df.select(
        F.explode(audiences).alias("audience"),
        "person_id",
        "income",
        "age",
        "value_score",
    )
