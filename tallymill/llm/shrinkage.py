"""Empirical Bayes shrinkage of group rates toward their parent's rate.

Group rates are modeled as draws from a beta distribution centered on the parent's rate. The prior
strength (alpha + beta) is estimated across all groups by the method of moments: the more the
groups vary beyond sampling noise, the weaker the prior.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MIN_STRENGTH = 2.0
MAX_STRENGTH = 1_000.0


@dataclass(frozen=True)
class BetaPrior:
    """A beta distribution parameterized by its mean and strength (effective sample size)."""

    mean: float
    strength: float


def sufficient_stats(value: Column) -> list[Column]:
    """Return exact, order-independent `n`, `total` and `squares` aggregates of values in [0, 1]."""
    value = value.cast("decimal(7,6)")
    return [
        F.count("*").alias("n"),
        F.sum(value).alias("total"),
        F.sum(value * value).alias("squares"),
    ]


def merge_sufficient_stats() -> list[Column]:
    """Return aggregates that sum sufficient statistics across groups."""
    return [F.sum(name).alias(name) for name in ("n", "total", "squares")]


def fit_prior(group_stats: DataFrame, parent: str | None = None) -> BetaPrior:
    """Estimate the overall mean and prior strength from per-group sufficient statistics.

    If `parent` is omitted, all groups share one parent. The strength is the ratio of the
    within-group variance to the variance between true group rates, clamped to
    [MIN_STRENGTH, MAX_STRENGTH]. It is MAX_STRENGTH if the groups differ only by sampling noise,
    or are too few or too small to estimate it.
    """
    n = F.col("n").cast("double")
    total = F.col("total").cast("double")
    parent_stats = group_stats.groupBy(*([parent] if parent else [])).agg(
        *merge_sufficient_stats(),
        F.count("*").alias("groups"),
        F.sum(total * total / n).alias("explained"),
        F.sum(n * n).alias("n_squared"),
    )
    anova = parent_stats.agg(
        F.try_divide(F.sum(total), F.sum(n)).alias("mean"),
        F.sum(F.col("squares") - F.col("explained")).alias("within"),
        F.sum(n - F.col("groups")).alias("within_freedom"),
        F.sum(F.col("explained") - total * total / n).alias("between"),
        F.sum(F.col("groups") - 1).alias("between_freedom"),
        F.sum(n - F.col("n_squared") / n).alias("exposure"),
    ).first()
    mean = 0.5 if anova.mean is None else anova.mean
    if not anova.within_freedom or not anova.between_freedom:
        return BetaPrior(mean, MAX_STRENGTH)
    within_var = anova.within / anova.within_freedom
    between_var = (anova.between - anova.between_freedom * within_var) / anova.exposure
    strength = (
        round(within_var / between_var, 6) if between_var > 1e-12 else MAX_STRENGTH
    )
    return BetaPrior(mean, min(MAX_STRENGTH, max(MIN_STRENGTH, strength)))


def posterior_mean(
    total: Column, n: Column, prior_mean: Column, strength: float
) -> Column:
    """Return the posterior mean of a rate observed as `total` out of `n`."""
    return (total.cast("double") + strength * prior_mean) / (n + strength)
