"""Daily net revenue forecast from a smoothed weekly level and day-of-week seasonality."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallymill.functions.numbers import money_sum, or_zero
from tallymill.operators.reshape import union_by_name

# Gives the day-of-week seasonality weights a half-life of about six months.
SHAPE_DECAY = 0.975
# In back-tests, slower decay did no better on average and worse after a change of season.
WEEKLY_DECAY = 0.3
HORIZON_DAYS = 28


def revenue_forecast(
    lines: DataFrame, cutoff: date, horizon_days: int = HORIZON_DAYS
) -> DataFrame:
    """Return the forecast, naive baseline and actual revenue for each day of the horizon.

    Uses all history up to the cutoff, with weights that decay exponentially by week: slowly for
    each weekday's share of revenue, to average out noise, and quickly for the weekly revenue
    level, to track seasonal changes. The baseline repeats the last week before the cutoff.
    Lines after the cutoff only populate `actual_revenue`. The windows hold one row per day.
    """
    sale_date = F.col("sale_date")
    offsets = lines.sparkSession.range(1, horizon_days + 1, numPartitions=1)
    forecast_dates = offsets.select(
        F.date_add(F.lit(cutoff), offsets.id.cast("int")).alias("sale_date")
    )
    sales = lines.filter(sale_date <= cutoff + timedelta(days=horizon_days)).select(
        sale_date, "net_amount"
    )
    daily = (
        union_by_name([sales, forecast_dates])
        .groupBy(sale_date)
        .agg(money_sum("net_amount").alias("revenue"))
    )

    is_past = sale_date <= cutoff
    past_revenue = F.when(is_past, F.col("revenue").cast("double"))
    age_weeks = F.when(is_past, F.floor(F.datediff(F.lit(cutoff), sale_date) / 7))
    global_window = Window.partitionBy()
    weekday_window = Window.partitionBy(F.weekday(sale_date))
    weighted_sum = F.sum(past_revenue * F.pow(WEEKLY_DECAY, age_weeks)).over(
        global_window
    )
    total_weight = (
        1 - F.pow(WEEKLY_DECAY, F.max(age_weeks).over(global_window) + 1)
    ) / (1 - WEEKLY_DECAY)
    decayed = past_revenue * F.pow(SHAPE_DECAY, age_weeks)
    weekday_share = F.try_divide(
        F.sum(decayed).over(weekday_window), F.sum(decayed).over(global_window)
    )
    last_week_revenue = F.max(F.when(age_weeks == 0, F.col("revenue"))).over(
        weekday_window
    )
    return daily.select(
        sale_date.alias("forecast_date"),
        or_zero("revenue").alias("actual_revenue"),
        or_zero(last_week_revenue).alias("baseline_revenue"),
        F.greatest(weekday_share * weighted_sum / total_weight, F.lit(0.0)).alias(
            "forecast_revenue"
        ),
    ).filter(F.col("forecast_date") > cutoff)
