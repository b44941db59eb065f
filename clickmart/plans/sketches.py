"""Approximate aggregations using fixed-size sketches, for when exact distinct counts and quantiles are too expensive.

Each task shuffles one sketch per group instead of the raw values.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    least,
    lit,
    percentile_approx,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    trunc,
    xxhash64,
)

from clickmart.feeds import DEVICE, LOCATION
from clickmart.functions.numbers import safe_divide, sum_columns
from clickmart.functions.times import seconds_between
from clickmart.operators.pairs import tiled_self_join
from clickmart.operators.relational import approx_top_k
from clickmart.plans.clickstream import Clickstream
from clickmart.session import materialize

# Sketches have 2**14 slots, for a standard error of about 0.8%.
SKETCH_BITS = 14

_SKETCHES_PER_TILE = 16
_QUANTILE_ACCURACY = 10_000


def _user_hash() -> Column:
    """Hash the user ID. Sketches skip empty strings, but an empty ID must still count as a user."""
    return xxhash64("user_custom_id")


def _user_sketch() -> Column:
    return hll_sketch_agg(_user_hash(), SKETCH_BITS).alias("users")


def _estimate_user_union() -> Column:
    return hll_sketch_estimate(hll_union_agg("users"))


def approx_user_share_by_source(clickstream: Clickstream) -> DataFrame:
    """Estimate each source's distinct users and share of all users, using one HyperLogLog sketch per source."""
    sketches = materialize(
        clickstream.device_activity("utm_source")
        .groupBy("utm_source")
        .agg(_user_sketch())
    )
    return (
        sketches.withColumn(
            "user_total_cnt", sketches.agg(_estimate_user_union()).scalar()
        )
        .withColumn("user_cnt", least(hll_sketch_estimate("users"), "user_total_cnt"))
        .select(
            "utm_source",
            "user_cnt",
            "user_total_cnt",
            safe_divide("user_cnt", "user_total_cnt").alias("share"),
        )
    )


def daily_reach(clickstream: Clickstream) -> DataFrame:
    """Return the exact `view_cnt` and a `users` sketch (up to about 16 KiB) per `event_date` and `utm_source`."""
    visits = clickstream.device_activity("event_date", "utm_source")
    return visits.groupBy("event_date", "utm_source").agg(
        *sum_columns("view_cnt"), _user_sketch()
    )


def reach_rollup(daily_df: DataFrame) -> DataFrame:
    """Roll up the output of `daily_reach` into views and estimated users per source by day, week and month."""
    day = col("event_date")
    periods = {"day": day, "week": trunc(day, "week"), "month": trunc(day, "month")}
    return (
        daily_df.withColumns(periods)
        .unpivot(
            ["utm_source", "view_cnt", "users"], list(periods), "grain", "period_start"
        )
        .groupBy("grain", "period_start", "utm_source")
        .agg(*sum_columns("view_cnt"), _estimate_user_union().alias("user_cnt"))
    )


def approx_source_overlap(clickstream: Clickstream) -> DataFrame:
    """Estimate the user union and intersection sizes for each pair of sources, using one theta sketch per source.

    Only the sketches are self-joined, one pair per output row, so users with many sources cause no join fan-out.
    """
    user_sketch = theta_sketch_agg(_user_hash(), SKETCH_BITS).alias("users")
    sketches = materialize(
        clickstream.device_activity("utm_source").groupBy("utm_source").agg(user_sketch)
    )
    pairs = tiled_self_join(
        sketches, [], ["utm_source", "users"], lit(sketches.count()), _SKETCHES_PER_TILE
    )
    union_cnt = theta_sketch_estimate(theta_union("a.users", "b.users", SKETCH_BITS))
    intersection_cnt = theta_sketch_estimate(theta_intersection("a.users", "b.users"))
    return pairs.select(
        col("a.utm_source").alias("source_a"),
        col("b.utm_source").alias("source_b"),
        union_cnt.alias("either_cnt"),
        least(intersection_cnt, union_cnt).alias("both_cnt"),
    )


def approx_frequent_urls(
    clickstream: Clickstream, min_share: float = 0.002
) -> DataFrame:
    """Return every URL with at least `min_share` of all events, and none with less than half that share.

    A frequent-items sketch tracking n URLs has a count error below 3.5 / n of all events. The sketch is sized to keep
    the error under a tenth of `min_share`, and the threshold is set halfway between the two bounds.
    """
    top_urls = approx_top_k(
        clickstream.current(LOCATION),
        "page_url",
        math.ceil(2 / min_share),
        math.ceil(35 / min_share),
    )
    frequent_urls = top_urls.where(col("count") >= 0.75 * min_share * col("total_cnt"))
    return frequent_urls.toDF("page_url", "event_cnt", "total_cnt")


def approx_time_to_purchase(clickstream: Clickstream) -> DataFrame:
    """Estimate the p50, p90 and p99 seconds from landing to first confirmation for each device type."""
    percentiles = (50, 90, 99)
    seconds_to_purchase = seconds_between(col("started_at"), col("confirmed_at"))
    quantiles = percentile_approx(
        seconds_to_purchase, [pct / 100 for pct in percentiles], _QUANTILE_ACCURACY
    )
    return (
        clickstream.clicks()
        .where("converted")
        .join(clickstream.current(DEVICE), "click_id")
        .groupBy("device_type")
        .agg(count("*").alias("click_cnt"), quantiles.alias("quantiles"))
        .withColumns(
            {
                f"p{pct}_seconds": col("quantiles")[index]
                for index, pct in enumerate(percentiles)
            }
        )
        .drop("quantiles")
    )
