"""Churn prediction: the probability that a customer makes no purchase within the horizon.

Customer features are computed as of several snapshot dates, one horizon apart. The earlier
snapshots, whose labels are known by the cutoff, train a logistic regression, which then scores
the snapshot at the cutoff. Purchases after the cutoff therefore never leak into the model.
"""

from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.functions.columns import sum_columns
from tallymill.plans.scratch import materialize
from tallymill.sales.customers import purchase_days

LOOK_BACK_DAYS = (30, 90, 180, 365)


def churn_probabilities(
    lines: DataFrame,
    customers: DataFrame,
    cutoff: date,
    horizon_days: int = 90,
    training_snapshots: int = 4,
) -> DataFrame:
    """Return the churn probability and actual label for each customer who had bought by the cutoff.

    `churned` is only meaningful once the lines cover the horizon. If the training data has only
    one class, every customer gets the smoothed churn rate. `training_snapshots` caps the labelled
    rows per customer; each row summarizes the customer's full history up to its snapshot date.
    """
    snapshot_dates = [
        cutoff - timedelta(days=horizon_days * i) for i in range(training_snapshots + 1)
    ]
    snapshots = _build_snapshots(
        purchase_days(lines, customers), snapshot_dates, horizon_days
    )
    snapshots = materialize(snapshots, "churn")
    probability = _fit_model(snapshots.filter(F.col("snapshot") < cutoff))
    return snapshots.filter(F.col("snapshot") == cutoff).select(
        "customer_id",
        "days_since_last_purchase",
        "churned",
        probability.alias("churn_probability"),
    )


def _fit_model(training_data: DataFrame) -> Column:
    """Fit the model and return it as a column expression, so scoring uses whole-stage codegen."""
    row_count, churned_count = training_data.agg(
        F.count("*"), F.count_if("churned")
    ).first()
    if churned_count in (0, row_count):
        return F.lit((churned_count + 1) / (row_count + 2))
    features = _features()
    examples = training_data.select(
        array_to_vector(F.array(*features)).alias("features"),
        F.col("churned").cast("double").alias("label"),
    )
    # Light L2 regularization keeps the weights finite on tiny inputs and weakens as the data grows.
    model = LogisticRegression(regParam=1 / row_count, maxIter=25, tol=1e-4).fit(
        examples
    )
    weights = model.coefficients.toArray().tolist()
    log_odds = sum_columns(
        feature * weight for feature, weight in zip(features, weights)
    )
    return 1 / (1 + F.exp(-(log_odds + model.intercept)))


def _build_snapshots(
    purchases: DataFrame, snapshot_dates: list[date], horizon_days: int
) -> DataFrame:
    """Build one labelled feature row per snapshot date and customer who had bought by that date."""
    age_days = F.datediff("snapshot", "sale_date")
    days_ago = F.when(age_days >= 0, age_days)
    return (
        purchases.withColumn("snapshot", F.explode(F.lit(snapshot_dates)))
        .groupBy("customer_id", "snapshot")
        .agg(
            F.min(days_ago).alias("days_since_last_purchase"),
            F.max(days_ago).alias("days_since_first_purchase"),
            F.count(days_ago).alias("visits"),
            *[
                F.count_if(days_ago < days).alias(f"visits_{days}")
                for days in LOOK_BACK_DAYS
            ],
            (F.count_if(age_days.between(-horizon_days, -1)) == 0).alias("churned"),
        )
        .filter(F.col("visits") > 0)
    )


def _features() -> list[Column]:
    recency = F.col("days_since_last_purchase")
    tenure = F.col("days_since_first_purchase")
    # Based on the customer's historical visit rate; adding 30 days smooths it for a single visit.
    missed_visits = recency * F.col("visits") / (tenure - recency + 30)
    count_columns = ["visits", *[f"visits_{days}" for days in LOOK_BACK_DAYS]]
    return [
        F.sqrt(recency),
        *[F.log1p(value) for value in (tenure, missed_visits, *count_columns)],
    ]
