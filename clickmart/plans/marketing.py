"""Traffic source and conversion attribution reports."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, struct, when

from clickmart.functions.numbers import safe_divide, sum_columns
from clickmart.functions.text import extract_host
from clickmart.operators.joins import lookup_join
from clickmart.operators.sequences import with_running_aggregates
from clickmart.plans.clickstream import Clickstream, aggregate_click_activity
from clickmart.session import materialize


def campaign_conversion(clickstream: Clickstream) -> DataFrame:
    """Return click, bounce and conversion counts and the conversion rate per landing campaign."""
    utm_columns = ("utm_source", "utm_medium", "utm_campaign")
    return (
        clickstream.clicks(*utm_columns)
        .groupBy(*utm_columns)
        .agg(
            count("*").alias("click_cnt"),
            count_if(col("view_cnt") == 1).alias("bounce_cnt"),
            count_if("converted").alias("converted_cnt"),
        )
        .withColumn("conversion_rate", safe_divide("converted_cnt", "click_cnt"))
    )


def referrer_hosts(clickstream: Clickstream) -> DataFrame:
    """Count views, clicks and converted clicks per referrer host."""
    activity = aggregate_click_activity(
        clickstream.views, extract_host("referer_url").alias("referer_host")
    )
    referrals = materialize(
        activity.select("click_id", "referer_host", "view_cnt", "confirm_page")
    )
    converted_clicks = referrals.where(col("confirm_page") > 0).select(
        "click_id", lit(True).alias("converted")
    )
    return (
        lookup_join(referrals, converted_clicks.distinct(), "click_id", "left")
        .groupBy("referer_host")
        .agg(
            *sum_columns("view_cnt"),
            count("*").alias("click_cnt"),
            count("converted").alias("converted_cnt")
        )
    )


def multi_touch_attribution(
    clickstream: Clickstream, lookback: timedelta = timedelta(days=30)
) -> DataFrame:
    """Attribute conversions to sources using first-touch, last-touch and linear models.

    A conversion's touchpoints are its own click and the user's earlier clicks within `lookback`. Joining them to
    the conversion would be quadratic in the number of clicks on a shared account. Instead, a per-user running sum
    adds the credit per touchpoint at the start of each lookback window and subtracts it after the conversion.
    """
    clicks = clickstream.clicks("utm_source").join(clickstream.users, "click_id")
    clicks = materialize(
        clicks.select(
            "user_custom_id", "started_at", "click_id", "utm_source", "converted"
        )
    )
    conversions = materialize(_find_conversions(clicks, lookback))

    # Decimals cancel exactly, so a click outside every lookback window gets exactly zero credit.
    touch_credit = (1 / col("touch_cnt")).cast("decimal(28,24)")
    increments = conversions.select(
        "user_custom_id", _lookback_start(lookback), touch_credit.alias("step")
    )
    decrements = conversions.select(
        "user_custom_id", "started_at", "click_id", (-touch_credit).alias("step")
    )
    timeline = clicks.unionByName(increments, allowMissingColumns=True).unionByName(
        decrements, allowMissingColumns=True
    )
    # Nulls sort first: increments (null click_id) precede same-time clicks, and a click (null step) precedes its decrement.
    credits = (
        with_running_aggregates(
            timeline,
            "user_custom_id",
            ["started_at", "click_id", "step"],
            credit=(F.sum, col("step")),
        )
        .where(col("step").isNull() & (col("credit") > 0))
        .groupBy("utm_source")
        .agg(
            count_if("converted").alias("last_touch_cnt"),
            F.sum("credit").cast("double").alias("linear_credit"),
        )
    )
    first_touches = conversions.groupBy(col("first_source").alias("utm_source")).agg(
        count("*").alias("first_touch_cnt")
    )
    return first_touches.join(credits, "utm_source", "right").fillna(
        {"first_touch_cnt": 0}
    )


def _lookback_start(lookback: timedelta) -> Column:
    return (col("started_at") - lit(lookback)).alias("started_at")


def _find_conversions(clicks: DataFrame, lookback: timedelta) -> DataFrame:
    """Return converted clicks with their touchpoint count (`touch_cnt`) and first-touch source (`first_source`).

    A marker row is inserted at the start of each lookback window. In reverse time order, the clicks between a
    conversion and its marker are its touchpoints, and the last one scanned is the first touch.
    """
    conversion_id = when(col("converted"), col("click_id")).alias("conversion_id")
    markers = clicks.where("converted").select(
        "user_custom_id", _lookback_start(lookback), conversion_id
    )
    timeline = clicks.select("*", conversion_id).unionByName(
        markers, allowMissingColumns=True
    )
    is_click = col("click_id").isNotNull()
    running_aggregates = with_running_aggregates(
        timeline,
        "user_custom_id",
        ["started_at", "click_id"],
        backwards=True,
        passed_cnt=(F.sum, is_click.cast("bigint")),
        earliest=(
            F.min,
            when(is_click, struct("started_at", "click_id", "utm_source")),
        ),
    )
    return (
        running_aggregates.where(col("conversion_id").isNotNull())
        .groupBy("user_custom_id", col("conversion_id").alias("click_id"))
        .agg(
            F.max("started_at").alias("started_at"),
            (F.max("passed_cnt") - F.min("passed_cnt") + 1).alias("touch_cnt"),
            F.min("earliest")["utm_source"].alias("first_source"),
        )
    )
