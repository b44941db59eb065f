"""Purchase and buyer reports that supplement the nine marts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, when

from clickmart.feeds import DEVICE, GEO
from clickmart.functions.numbers import safe_divide, round_half_even, sum_columns
from clickmart.functions.pages import is_confirmation, product_name
from clickmart.operators.pairs import find_frequent_pairs
from clickmart.operators.relational import distinct_counts, top_k_per_group
from clickmart.plans.clickstream import VIEW_ORDER, Clickstream
from clickmart.plans.marts import (
    PLATFORM,
    TOP_PAGES,
    count_purchases,
    hourly_funnel_by_platform,
)
from clickmart.session import materialize


def confirmed_clicks(clickstream: Clickstream) -> DataFrame:
    """Count confirmation page views per converted click. This count weights the click's product views."""
    return (
        clickstream.views.where(is_confirmation())
        .groupBy("click_id")
        .agg(count("*").alias("confirm_cnt"))
    )


def attributed_purchases(clickstream: Clickstream) -> DataFrame:
    """Return the weighted product views that count as purchases. These are the fact rows for every purchase mart."""
    return clickstream.purchased_views("utm_source", "utm_campaign").select(
        "event_id",
        "click_id",
        "event_timestamp",
        "page_url_path",
        product_name().alias("product"),
        "utm_source",
        "utm_campaign",
        "purchase_cnt",
    )


def unique_purchases(clickstream: Clickstream) -> DataFrame:
    """Deduplicate purchases to the earliest per user and product. Intended for products bought only once."""
    purchases = clickstream.purchased_views(joined=[DEVICE])
    first_purchases = top_k_per_group(
        purchases, ["user_custom_id", "page_url_path"], VIEW_ORDER, 1
    )
    return first_purchases.select(
        "user_custom_id", "page_url_path", "event_id", "click_id", "event_timestamp"
    )


def lead_ratio(clickstream: Clickstream) -> DataFrame:
    """Return the ratio of confirmations to product views per hour and platform.

    The ratio can exceed 1 and is null when there are no product views.
    """
    funnel = hourly_funnel_by_platform(clickstream).select(
        "dt_hour", *PLATFORM, "product_page", "confirm_page"
    )
    return funnel.withColumn(
        "lead_ratio", round_half_even(safe_divide("confirm_page", "product_page"), 2)
    )


def buyer_share_by_segment(clickstream: Clickstream) -> DataFrame:
    """Return the share of all buyers in each source, browser, device type and region."""
    segments = (
        clickstream.purchases(
            "utm_source", "browser_name", joined=[DEVICE, GEO], how="left"
        )
        .where(col("user_custom_id").isNotNull())
        .fillna({"geo_region_name": ""})
        .unpivot(
            "user_custom_id",
            ["utm_source", *PLATFORM, "geo_region_name"],
            "dimension",
            "segment",
        )
    )
    counts = distinct_counts(
        segments,
        ["dimension", "segment"],
        "user_custom_id",
        "buyer_cnt",
        "buyer_total_cnt",
    )
    return counts.withColumn("share", safe_divide("buyer_cnt", "buyer_total_cnt"))


def purchase_segment_cube(clickstream: Clickstream) -> DataFrame:
    """Count purchases and distinct buyers over a cube of source, browser and mobile flag. Null means "all"."""
    return (
        clickstream.purchases("utm_source", "browser_name", joined=[DEVICE])
        .cube("utm_source", "browser_name", "device_is_mobile")
        .agg(
            *sum_columns("purchase_cnt"),
            count_distinct("user_custom_id").alias("buyer_cnt")
        )
    )


def top_pages_within_platform(
    clickstream: Clickstream, k: int = TOP_PAGES
) -> DataFrame:
    """Return the top `k` product pages by purchase count within each browser and device type."""
    counts = count_purchases(
        clickstream.purchases("browser_name", joined=[DEVICE]),
        *PLATFORM,
        "page_url_path"
    )
    top_pages = top_k_per_group(
        counts, PLATFORM, ["user_buy_cnt DESC", "page_url_path"], k, "page_rank"
    )
    return top_pages.select(*PLATFORM, "page_rank", "page_url_path", "user_buy_cnt")


def purchase_reconciliation(clickstream: Clickstream) -> DataFrame:
    """Reconcile each product page's purchase counts across marts, with the underlying view, click and buyer counts."""
    has_device = col("user_custom_id").isNotNull()
    has_device_and_geo = has_device & col("geo_region_name").isNotNull()
    return (
        clickstream.purchases(joined=[DEVICE, GEO], how="left")
        .groupBy("page_url_path")
        .agg(
            F.sum("purchase_cnt").alias("purchase_cnt"),
            F.sum(when(has_device, col("purchase_cnt")).otherwise(0)).alias(
                "with_device_cnt"
            ),
            F.sum(when(has_device_and_geo, col("purchase_cnt")).otherwise(0)).alias(
                "with_geo_cnt"
            ),
            F.sum("view_cnt").alias("view_cnt"),
            count("*").alias("click_cnt"),
            count_distinct("user_custom_id").alias("buyer_cnt"),
        )
    )


def products_bought_together(clickstream: Clickstream) -> DataFrame:
    """Return product pairs bought together in at least two clicks, with their lift."""
    baskets = materialize(
        clickstream.purchases()
        .select("click_id", "page_url_path")
        .toDF("basket", "item")
    )
    basket_cnt = baskets.agg(count_distinct("basket")).scalar()
    lift = (
        col("pair_cnt").cast("double")
        * basket_cnt
        / (col("a_cnt").cast("double") * col("b_cnt"))
    )
    return (
        find_frequent_pairs(baskets)
        .withColumnsRenamed({"a": "path_a", "b": "path_b"})
        .withColumn("lift", lift)
    )
