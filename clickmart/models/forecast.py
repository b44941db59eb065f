"""Hourly traffic forecasting."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    coalesce,
    col,
    datediff,
    hour,
    lit,
    median,
    percentile,
    to_date,
    weekday,
)

from clickmart.functions.numbers import safe_divide
from clickmart.functions.times import EPOCH, at_hour
from clickmart.plans.audience import hourly_clicks
from clickmart.plans.clickstream import Clickstream
from clickmart.session import materialize

# Each day's weight in the traffic level decays with a one-week half-life. Weights are integers, at least 1.
_HALF_LIFE_DAYS = 7
_LATEST_WEIGHT = 2**20


def hourly_traffic_forecast(
    clickstream: Clickstream, start: date, hours: int = 168
) -> DataFrame:
    """Return actual and forecast distinct clicks for each of the `hours` from `start`, fitted on earlier days.

    The forecast is the product of the weekday baseline, the level (recent traffic relative to its baseline) and the
    hour's mean share of daily traffic. The first two are medians, so they are robust to a single outage or campaign.
    """
    calendar_columns = {
        "day": to_date("dt_hour"),
        "weekday": weekday("dt_hour"),
        "hour": hour("dt_hour"),
    }
    actuals = materialize(hourly_clicks(clickstream))
    history = actuals.withColumns(calendar_columns).where(
        (col("day") > EPOCH.date()) & (col("day") < start)
    )
    daily = materialize(
        history.groupBy("day", "weekday")
        .agg(F.sum("click_cnt").alias("total"))
        .withColumn("usual", median("total").over(Window.partitionBy("weekday")))
    )

    age_days = datediff(
        F.max("day").over(Window.partitionBy(lit(0))), "day"
    )  # single partition: one row per day
    weighted_days = daily.withColumn(
        "weight", ceil(_LATEST_WEIGHT * F.pow(0.5, age_days / _HALF_LIFE_DAYS))
    )
    level = weighted_days.agg(
        percentile(safe_divide("total", "usual"), 0.5, col("weight"))
    ).scalar()
    baseline = coalesce("usual", daily.agg(median("total")).scalar())
    hour_shares = (
        history.join(daily, "day")
        .groupBy("hour")
        .agg(avg(safe_divide("click_cnt", "total")).alias("hour_share"))
    )

    horizon = actuals.sparkSession.range(hours, numPartitions=1)
    return (
        horizon.select(at_hour(lit(start), col("id").cast("int")).alias("dt_hour"))
        .withColumns(calendar_columns)
        .join(actuals, "dt_hour", "left")
        .join(daily.select("weekday", "usual").distinct(), "weekday", "left")
        .join(hour_shares, "hour", "left")
        .select(
            "dt_hour",
            "click_cnt",
            (level * baseline * col("hour_share")).alias("forecast"),
        )
        .fillna(0)
    )
