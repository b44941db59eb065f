"""Session reports based on the sequence of page views within each click."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    lit,
    sort_array,
    to_date,
    when,
)

from clickmart.feeds import DEVICE
from clickmart.functions.numbers import safe_divide
from clickmart.functions.pages import (
    CART,
    PAYMENT,
    is_confirmation,
    is_page,
    is_product,
)
from clickmart.functions.times import has_timestamp, seconds_between
from clickmart.operators.joins import lookup_join, salted_lookup_join
from clickmart.operators.sequences import (
    max_sliding_window_count,
    with_next_value,
    with_running_aggregates,
)
from clickmart.plans.clickstream import (
    VIEW_ORDER,
    Clickstream,
    aggregate_click_activity,
    view_position,
)
from clickmart.session import materialize

_VIEW_SEQUENCE_COLUMNS = ("click_id", *VIEW_ORDER, "page_url_path")


def click_summary(clickstream: Clickstream) -> DataFrame:
    """Return one row per click with its user, start and end times, landing and exit pages, and activity counts."""
    clicks = clickstream.timed_views.groupBy("click_id").agg(
        F.min(view_position("page_url_path", "utm_source")).alias("first"),
        F.max(view_position("page_url_path")).alias("last"),
        count("*").alias("view_cnt"),
        count_distinct(when(is_product(), col("page_url_path"))).alias("product_cnt"),
        count_if(is_confirmation()).alias("confirm_cnt"),
    )
    return clicks.join(clickstream.current(DEVICE), "click_id", "left").select(
        "click_id",
        "user_custom_id",
        col("first.event_timestamp").alias("started_at"),
        col("last.event_timestamp").alias("ended_at"),
        col("first.page_url_path").alias("landing_path"),
        col("last.page_url_path").alias("exit_path"),
        "first.utm_source",
        "view_cnt",
        "product_cnt",
        "confirm_cnt",
    )


def ordered_click_funnel(clickstream: Clickstream) -> DataFrame:
    """Count clicks per start date that reach the product, cart, payment and confirmation steps in order.

    Uses two aggregations to avoid sorting each click's views. A click completes the funnel if the first cart view
    after its first product view precedes the last payment view before its last confirmation.
    """
    views = materialize(clickstream.timed_views.select(*_VIEW_SEQUENCE_COLUMNS))
    position = view_position()
    clicks = materialize(
        views.groupBy("click_id").agg(
            to_date(F.min("event_timestamp")).alias("start_date"),
            F.min(when(is_product(), position)).alias("first_product"),
            F.max(when(is_confirmation(), position)).alias("last_confirmation"),
        )
    )
    checkouts = (
        salted_lookup_join(
            views.where(is_page(CART) | is_page(PAYMENT)),
            clicks,
            "click_id",
            ["event_id"],
        )
        .where(position > col("first_product"))
        .groupBy("click_id", "start_date")
        .agg(
            F.min(when(is_page(CART), position)).alias("cart"),
            F.max(when(is_page(PAYMENT), position)).alias("payment"),
            F.max(
                when(is_page(PAYMENT) & (position < col("last_confirmation")), position)
            ).alias("confirmed_payment"),
        )
    )
    entry_counts = clicks.groupBy("start_date").agg(
        count("*").alias("click_cnt"), count("first_product").alias("product_cnt")
    )
    checkout_counts = checkouts.groupBy("start_date").agg(
        count("cart").alias("cart_cnt"),
        count_if(col("cart") < col("payment")).alias("payment_cnt"),
        count_if(col("cart") < col("confirmed_payment")).alias("confirm_cnt"),
    )
    return entry_counts.join(checkout_counts, "start_date", "left").fillna(0)


def last_product_before_confirmation(clickstream: Clickstream) -> DataFrame:
    """Return each confirmation with the last preceding product view in its click and the gap in seconds."""
    views = materialize(
        clickstream.timed_views.where(is_product() | is_confirmation()).select(
            *_VIEW_SEQUENCE_COLUMNS
        )
    )
    product_position = when(is_product(), view_position("page_url_path"))
    return (
        with_running_aggregates(
            views, "click_id", VIEW_ORDER, product=(F.max, product_position)
        )
        .where(is_confirmation())
        .select(
            "event_id",
            "click_id",
            col("event_timestamp").alias("confirmed_at"),
            col("product.event_id").alias("product_event_id"),
            "product.page_url_path",
            seconds_between(
                col("product.event_timestamp"), col("event_timestamp")
            ).alias("gap_seconds"),
        )
    )


def abandoned_carts(
    clickstream: Clickstream, recovery_window: timedelta = timedelta(days=7)
) -> DataFrame:
    """Return clicks whose last cart was never confirmed, with the products viewed before it and the recovery time.

    `recovered_at` is the time of the user's next confirmation within `recovery_window`, if any. An abandoned click
    has no confirmation after its last cart view, so that confirmation belongs to another click.
    """
    views = materialize(
        clickstream.timed_views.where(
            is_product() | is_page(CART) | is_confirmation()
        ).select(*_VIEW_SEQUENCE_COLUMNS)
    )
    last_steps = (
        views.where(~is_product())
        .groupBy("click_id")
        .agg(F.max(view_position("page_url_path")).alias("last"))
    )
    last_carts = last_steps.select("click_id", "last.*").where(is_page(CART))
    abandoned_clicks = last_carts.select("click_id", view_position().alias("cart"))
    viewed_products = (
        lookup_join(views.where(is_product()), abandoned_clicks, "click_id")
        .where(view_position() < col("cart"))
        .select("click_id", "page_url_path")
        .distinct()
        .groupBy("click_id")
        .agg(
            sort_array(collect_list("page_url_path")).alias("products")
        )  # Bounded by the output size
    )
    carts = (
        abandoned_clicks.join(viewed_products, "click_id", "left")
        .join(clickstream.current(DEVICE), "click_id", "left")
        .select(
            "click_id",
            "user_custom_id",
            col("cart.event_timestamp").alias("time"),
            coalesce("products", array()).alias("products"),
            lit(True).alias("is_cart"),
        )
    )
    orders = lookup_join(
        views.where(is_confirmation()), clickstream.users, "click_id"
    ).select(
        "user_custom_id",
        col("event_timestamp").alias("time"),
        lit(False).alias("is_cart"),
    )

    timeline = materialize(carts.unionByName(orders, allowMissingColumns=True))
    event_time = col("time")
    next_order_time = col("next_order")
    recovered_at = when(
        next_order_time <= event_time + lit(recovery_window), next_order_time
    )
    next_order_agg = (F.min, when(~col("is_cart"), event_time))
    return (
        with_running_aggregates(
            timeline,
            "user_custom_id",
            ["time", "is_cart"],
            backwards=True,
            next_order=next_order_agg,
        )
        .where("is_cart")
        .select(
            "click_id",
            "user_custom_id",
            event_time.alias("cart_at"),
            "products",
            recovered_at.alias("recovered_at"),
        )
    )


def count_page_transitions(clickstream: Clickstream) -> DataFrame:
    """Count transitions (`move_cnt`) from `from_path` to `to_path`. A null `to_path` marks an exit."""
    views = materialize(
        clickstream.timed_views.select(*_VIEW_SEQUENCE_COLUMNS)
    ).withColumnRenamed("page_url_path", "from_path")
    transitions = with_next_value(
        views, "click_id", VIEW_ORDER, "to_path", col("from_path")
    )
    return materialize(
        transitions.groupBy("from_path", "to_path").agg(count("*").alias("move_cnt"))
    )


def page_transitions(clickstream: Clickstream) -> DataFrame:
    """Return the result of `count_page_transitions` with each row's `share` of all transitions from its page."""
    transitions = count_page_transitions(clickstream)
    totals = transitions.groupBy("from_path").agg(F.sum("move_cnt").alias("view_cnt"))
    return (
        lookup_join(transitions, totals, "from_path")
        .withColumn("share", safe_divide("move_cnt", "view_cnt"))
        .drop("view_cnt")
    )


def automated_clicks(
    clickstream: Clickstream,
    min_views: int = 20,
    window_duration: timedelta = timedelta(seconds=60),
) -> DataFrame:
    """Return clicks with at least `min_views` views within `window_duration` and the purchases they add to the marts."""
    views = materialize(clickstream.views.select(*_VIEW_SEQUENCE_COLUMNS))
    purchase_cnt = col("product_page") * col("confirm_page")
    candidate_clicks = materialize(
        aggregate_click_activity(views)
        .where(col("view_cnt") >= min_views)
        .select("click_id", "view_cnt", purchase_cnt.alias("purchase_cnt"))
    )
    candidate_views = salted_lookup_join(
        views.where(has_timestamp()), candidate_clicks, "click_id", ["event_id"]
    )
    counts_by_timestamp = materialize(
        candidate_views.groupBy("click_id", "event_timestamp").count()
    )
    peak_counts = max_sliding_window_count(
        counts_by_timestamp, "click_id", "event_timestamp", "count", window_duration
    )
    return peak_counts.where(col("peak_cnt") >= min_views).join(
        candidate_clicks, "click_id"
    )
