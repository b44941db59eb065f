"""Reports on audience size and trends over time.

Window functions here run on rows pre-aggregated by week, day or hour, so partition size is bounded by the date
range regardless of traffic volume.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    date_add,
    datediff,
    explode,
    greatest,
    hour,
    lead,
    least,
    lit,
    map_from_entries,
    median,
    sequence,
    struct,
    to_date,
    trunc,
    try_element_at,
    when,
    zeroifnull,
)

from clickmart.functions.numbers import safe_divide
from clickmart.functions.times import at_hour, has_timestamp
from clickmart.plans.clickstream import Clickstream, aggregate_click_activity


def weekly_retention(clickstream: Clickstream) -> DataFrame:
    """Compute weekly active users, buyers and retention for each cohort of users first seen in the same week."""
    user_weeks = (
        aggregate_click_activity(
            clickstream.timed_views, trunc("event_date", "week").alias("week")
        )
        .join(clickstream.users, "click_id")
        .groupBy("user_custom_id", "week")
        .agg(bool_or(col("confirm_page") > 0).alias("bought"))
        .withColumn(
            "cohort_week", F.min("week").over(Window.partitionBy("user_custom_id"))
        )
    )
    week_no = (datediff("week", "cohort_week") / 7).cast("int")
    cohort_size = F.max("user_cnt").over(Window.partitionBy("cohort_week"))
    return (
        user_weeks.groupBy("cohort_week", week_no.alias("week_no"))
        .agg(count("*").alias("user_cnt"), count_if("bought").alias("buyer_cnt"))
        .withColumn("retention", safe_divide("user_cnt", cohort_size))
    )


def rolling_active_users(
    clickstream: Clickstream, window_days: Sequence[int] = (1, 7, 28)
) -> DataFrame:
    """For each day with activity, return the exact distinct user count over each trailing window in `window_days`.

    On any date, a user is counted only through their latest active day. Active days are therefore aggregated by the
    gap to the user's next one, and those counts, rather than individual users, are exploded over the following dates.
    """
    click_days = (
        clickstream.events.where(has_timestamp())
        .select("click_id", "event_date")
        .distinct()
    )
    user_days = (
        click_days.join(clickstream.users, "click_id")
        .select("user_custom_id", "event_date")
        .distinct()
    )
    next_day = lead("event_date").over(
        Window.partitionBy("user_custom_id").orderBy("event_date")
    )
    gaps = user_days.withColumn(
        "gap", least(datediff(next_day, "event_date"), lit(max(window_days)))
    )

    age = col("age")
    user_counts = [
        F.sum(when(age < days, col("count"))).alias(f"users_{days}d")
        for days in window_days
    ]
    return (
        gaps.groupBy("event_date", "gap")
        .count()
        .withColumn("age", explode(sequence(lit(0), col("gap") - 1)))
        .groupBy(date_add("event_date", age).alias("event_date"))
        .agg(bool_or(age == 0).alias("is_active"), *user_counts)
        .where("is_active")
        .drop("is_active")
    )


def hourly_clicks(clickstream: Clickstream) -> DataFrame:
    """Count distinct clicks (`click_cnt`) per `dt_hour` on every date with events, filling empty hours with 0."""
    hourly_counts = (
        clickstream.events.where(has_timestamp())
        .groupBy("dt_hour")
        .agg(count_distinct("click_id").alias("click_cnt"))
    )
    days = hourly_counts.groupBy(to_date("dt_hour").alias("day")).agg(
        map_from_entries(collect_list(struct(hour("dt_hour"), "click_cnt"))).alias(
            "by_hour"
        )
    )
    return days.withColumn("hour", explode(sequence(lit(0), lit(23)))).select(
        at_hour(col("day"), col("hour")).alias("dt_hour"),
        zeroifnull(try_element_at("by_hour", "hour")).alias("click_cnt"),
    )


def hourly_traffic_anomalies(
    clickstream: Clickstream, threshold: float = 5.0
) -> DataFrame:
    """Score each hour using the hour-of-day median and median absolute deviation, both robust to outages and spikes."""
    hour_of_day_window = Window.partitionBy("hour")
    deviation = col("click_cnt") - col("usual")
    return (
        hourly_clicks(clickstream)
        .withColumn("hour", hour("dt_hour"))
        .withColumn("usual", median("click_cnt").over(hour_of_day_window))
        .withColumn("spread", median(F.abs(deviation)).over(hour_of_day_window))
        .withColumn("score", deviation / greatest("spread", lit(1.0)))
        .withColumn("is_anomaly", F.abs("score") > threshold)
        .drop("hour")
    )
